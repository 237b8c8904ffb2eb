"""Detect personal data (PII) with regex rules and bootstrapped context patterns. No Python runs on the executors.

Addresses and numbers in known formats are the seeds. Their surrounding words form patterns such as ``call me at _``.
A pattern that mostly matches seeds is trusted, as are the other identifiers it matches, wherever they occur. Those
identifiers in turn support further patterns, so formats beyond the known ones are learned from the corpus itself.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    forall,
    get,
    inline,
    left,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    zeroifnull,
)

from tillcast.llm.bootstrap import BootstrapConfig
from tillcast.llm.documents import eval_once, text_or_empty
from tillcast.llm.joins import join_salted
from tillcast.sources.outputs import OutputStore
from tillcast.sources.scratch import materialize, scratch_scope

# Number of characters on each side of a match to search for context words.
CONTEXT_CHARACTERS = 64

# Shorter tokens that contain digits are typically years, prices or version numbers.
MIN_IDENTIFIER_LENGTH = 6


@dataclass(frozen=True)
class SpanRule:
    """Detection rule for one span kind: the leftmost non-overlapping ``pattern`` matches that pass ``is_valid``."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        # The Luhn algorithm doubles every second digit from the right and sums the digits of the result.
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    digits = _extract_digits(value)
    checksum = aggregate(
        transform(split(reverse(digits), ""), luhn_value),
        lit(0),
        lambda acc, x: acc + x,
    )
    return when(length(digits).between(14, 19), checksum % 10 == 0).otherwise(False)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


# Matches are anchored to the start of a character run or the end of the previous match (\G), and groups are possessive.
# This finds the same matches as the naive patterns, but in linear time and with no risk of a stack overflow.
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
SEED_RULES = (
    SpanRule(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        Column.isNotNull,
    ),
    SpanRule(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address
    ),
    SpanRule("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    SpanRule("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number),
)

# Alphanumeric runs joined by single separators, or by spaces and parentheses between digits. Requires a digit or an @.
_TOKEN_START = r"(?<![\pL0-9])(?<![\pL0-9][._/-])\+?(?=(?:\pL++[._/-]?)*+[0-9@])@?"
CANDIDATE_RULE = SpanRule(
    "identifier",
    rf"{_TOKEN_START}[\pL0-9]++(?:(?:[._/@-]|(?<=[0-9])[ ()]{{1,2}}(?=[0-9]))[\pL0-9]++)*+",
    lambda value: length(value) >= MIN_IDENTIFIER_LENGTH,
)
SPAN_RULES = (*SEED_RULES, CANDIDATE_RULE)


def find_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return ``doc_id`` and the personal data ``spans`` for each input row, with spans sorted by start, then by rule.

    A span has a ``kind``, ``start`` and ``end`` offsets (zero-based code points, end exclusive), a ``value`` and a
    ``confidence``. ``SEED_RULES`` matches are always reported, have a confidence of 1, and may overlap each other.
    An ``identifier`` span never overlaps a seed and includes the context ``pattern`` that supports it.

    Other columns are never read, whatever their names. Null or empty texts have no spans, duplicate rows get identical
    spans and add no evidence, and empty input returns no rows. Texts of any length are scanned in full, in linear time
    and using a few times their size in memory. Texts are read once and never shuffled.
    """
    output_store = OutputStore(docs.sparkSession)
    with scratch_scope():
        indexed = docs.select(
            "doc_id", text_or_empty(), monotonically_increasing_id().alias("serial")
        )
        # Every rule requires a digit or an @, so this prefilter skips the five regex searches for most texts.
        matches = when(
            col("text").rlike("[0-9@]"),
            concat(*map(_extract_matches, range(len(SPAN_RULES)))),
        )
        scanned = materialize(
            indexed.select("doc_id", "serial", matches.alias("matches"))
        )
        mentions = materialize(_extract_mentions(scanned))

        pairs = mentions.select(
            explode("patterns").alias("pattern"), "instance", "is_seed"
        )
        edges = materialize(
            pairs.groupBy("pattern", "instance").agg(
                bool_or("is_seed").alias("is_seed")
            )
        )
        discovered = join_salted(
            mentions.where("not is_seed"),
            bootstrap.trusted_instances(edges),
            "instance",
        )
        seeds = mentions.where("is_seed").withColumn("confidence", lit(1.0))
        spans = _collect_spans_by_text(
            seeds.unionByName(discovered, allowMissingColumns=True)
        )
        result = scanned.join(spans, "serial", "left").select(
            "doc_id", coalesce("spans", array()).alias("spans")
        )
        return output_store.store("spans", result)


def _extract_matches(form: int) -> Column:
    """Extract one rule's matches. Spark returns no offsets, so each records the length of the preceding ``gap``."""
    pattern = SPAN_RULES[form].pattern

    def build_matches(values: Column, gaps: Column) -> Column:
        def build_match(value: Column, index: Column) -> Column:
            return struct(
                lit(form).alias("form"),
                index.alias("number"),
                length(gaps[index]).alias("gap"),
                value.alias("value"),
                right(gaps[index], lit(CONTEXT_CHARACTERS)).alias("before"),
                left(gaps[index + 1], lit(CONTEXT_CHARACTERS)).alias("after"),
            )

        return transform(values, build_match)

    def with_gaps(values: Column) -> Column:
        return eval_once(
            when(size(values) > 0, split("text", pattern)),
            lambda gaps: build_matches(values, gaps),
        )

    return eval_once(regexp_extract_all("text", lit(pattern), 0), with_gaps)


def _extract_mentions(scanned: DataFrame) -> DataFrame:
    """Return valid seeds and the candidates that overlap no seed, with offsets, ``instance`` and ``patterns``."""
    value, is_seed = col("value"), col("is_seed")
    end = F.sum(col("gap") + length(value)).over(
        Window.partitionBy("serial", "form").orderBy("number")
    )
    is_valid = coalesce(
        *(
            when(col("form") == index, rule.is_valid(value))
            for index, rule in enumerate(SPAN_RULES)
        )
    )
    # Order seeds by first character and candidates by last, so a candidate's frame includes every seed it may overlap.
    sweep_window = Window.partitionBy("serial").orderBy(
        when(is_seed, col("start")).otherwise(col("end") - 1)
    )
    return (
        scanned.select("serial", inline("matches"))
        .repartition("serial")
        .withColumn("end", end)
        .where(is_valid)
        .withColumns(
            {
                "start": col("end") - length(value),
                "is_seed": col("form") < len(SEED_RULES),
            }
        )
        .withColumn(
            "seeds_reach",
            zeroifnull(F.max(when(is_seed, col("end"))).over(sweep_window)),
        )
        .where(is_seed | (col("seeds_reach") <= col("start")))
        .select(
            "serial",
            "form",
            "start",
            "end",
            "value",
            "is_seed",
            lower(value).alias("instance"),
            _context_patterns(),
        )
    )


def _context_patterns() -> Column:
    """Build a match's context patterns: the previous word, the previous two words, and the previous and next words.

    Case and punctuation are ignored.
    """
    before, after = (
        regexp_extract_all(lower(side), lit(r"[\pL\pM\pN]+"), 0)
        for side in ("before", "after")
    )
    one_word = concat(try_element_at(before, lit(-1)), lit(" _"))
    space = lit(" ")
    two_word = concat(try_element_at(before, lit(-2)), space, one_word), concat(
        one_word, space, get(after, 0)
    )
    return array_compact(array(one_word, *two_word)).alias("patterns")


def _collect_spans_by_text(mentions: DataFrame) -> DataFrame:
    kind = lit([rule.kind for rule in SPAN_RULES])[col("form")]
    span = struct(kind.alias("kind"), "start", "end", "value", "confidence", "pattern")
    sorted_spans = sort_array(
        collect_list(struct("start", "form", span.alias("span")))
    )["span"]
    return mentions.groupBy("serial").agg(sorted_spans.alias("spans"))
