"""Exact deduplication by tree-merging sorted runs of digests, using only built-in Spark functions."""

from __future__ import annotations

import math
import string
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    conv,
    count,
    flatten,
    floor,
    get,
    inline,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    translate,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tillcast.errors import DataCheckError
from tillcast.llm.documents import DOC_KEY, content_hash, eval_once, text_or_empty
from tillcast.llm.joins import GroupTable, join_to_documents
from tillcast.sources.scratch import materialize_with_metrics

PREFIX_BYTES = 6


def exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    fan_in: int = 16,
    digests_per_run: int = 256,
) -> DataFrame:
    """Group documents whose texts are identical after lowercasing A-Z, and select one to keep per group.

    Each input partition sorts its digests into runs. In each round of a binomial tree of radix ``fan_in``, the runs
    of that many partitions are merged into one, retaining the preferred id for each digest. Entries are merged only
    if their length and a second checksum also match. Digests are range-partitioned with one tree per range, so a run
    has about ``digests_per_run`` entries at any corpus size, and a large duplicate group takes up a single entry.
    Finally, each group's texts are compared byte by byte, so a hash collision raises an error instead of losing data.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. Null and
    empty texts form one group. Exactly one row per group is kept: the one with the smallest or largest id, according
    to ``keep``, or one such row if that id is duplicated. A row with a null id is kept only if all ids are null.

    Other columns are ignored regardless of name, and empty input produces no rows. Texts are never truncated;
    hashing and comparing one takes a few times its size in memory.
    """
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")
    fingerprinted = docs.select(
        "doc_id",
        content_hash(),
        eval_once(_ascii_lower_text(), fingerprint).alias("print"),
        spark_partition_id().alias("holder"),
        monotonically_increasing_id().alias("serial"),
    )
    rows, (row_count, max_partition_id) = materialize_with_metrics(
        fingerprinted, count("*"), F.max("holder")
    )
    runs = _build_sorted_runs(
        rows, keep, ranges=max(1, math.ceil(row_count / digests_per_run))
    )
    groups = GroupTable.store(
        _tree_merge_runs(runs, max_partition_id, fan_in).where("group_size > 1"),
        "print",
    )
    _check_hash_collisions(
        docs, groups.join(rows).select(*DOC_KEY).distinct(), groups.count
    )

    is_unique = col("group_size").isNull()
    return groups.join(rows, "left").select(
        "doc_id",
        when(is_unique, col("doc_id")).otherwise(col("best.doc_id")).alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (is_unique | (col("serial") == col("best.serial"))).alias("kept"),
        lower(F.hex("print.digest")).alias("text_sha256"),
    )


def fingerprint(text: Column) -> Column:
    """Return the text's SHA-256 ``digest``, plus its length and an independent checksum to guard against collisions."""
    return struct(
        unhex(sha2(text, 256)).alias("digest"),
        octet_length(text).alias("n_bytes"),
        xxhash64(text).alias("checksum"),
    )


def _ascii_lower_text() -> Column:
    """Lowercase only A-Z in the text. ``lower`` is much faster than ``translate``, but correct only for pure ASCII."""
    text = text_or_empty()
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def _build_sorted_runs(rows: DataFrame, keep: str, ranges: int) -> DataFrame:
    """Build a sorted ``run`` of (fingerprint, ``best`` row, ``group_size``) entries per partition and digest range."""
    range_width = 256**PREFIX_BYTES // ranges
    prefix = conv(F.hex(substring("print.digest", 1, PREFIX_BYTES)), 16, 10).cast(
        "long"
    )

    # The row with the smallest rank is kept. Bitwise NOT reverses the id order without risking overflow.
    rank = col("doc_id") if keep == "smallest" else bitwise_not("doc_id")
    sort_key = struct(
        rank.isNull().alias("lacks_id"), rank.alias("rank"), "serial", "doc_id"
    )
    return (
        rows.groupBy("holder", "print")
        .agg(F.min(sort_key).alias("best"), count("*").alias("group_size"))
        .groupBy("holder", floor(prefix / range_width).alias("range"))
        .agg(
            sort_array(collect_list(struct("print", "best", "group_size"))).alias("run")
        )
    )


def _tree_merge_runs(
    runs: DataFrame, max_partition_id: int | None, fan_in: int
) -> DataFrame:
    """Merge runs ``fan_in`` at a time until one remains per digest range, and return their entries as rows."""
    while max_partition_id:
        # Spark sorts structs with Timsort, which merges presorted runs instead of sorting them from scratch.
        merged = sort_array(flatten(collect_list("run")))
        by_parent = runs.groupBy(floor(col("holder") / fan_in).alias("holder"), "range")
        runs = by_parent.agg(eval_once(merged, _merge_duplicate_entries).alias("run"))
        max_partition_id //= fan_in
    return runs.select(inline("run"))


def _merge_duplicate_entries(run: Column) -> Column:
    """Deduplicate a sorted run by fingerprint, keeping the first entry of each group and summing ``group_size``."""
    indices = sequence(lit(0), size(run) - 1)
    starts = F.filter(
        indices, lambda i: ~get(run, i - 1)["print"].eqNullSafe(run[i]["print"])
    )

    def merge_group(start: Column, next_start: Column) -> Column:
        entries = F.slice(run, start + 1, coalesce(next_start, size(run)) - start)
        group_size = aggregate(
            entries, lit(0).cast("long"), lambda acc, entry: acc + entry["group_size"]
        )
        return run[start].withField("group_size", group_size)

    return eval_once(
        starts,
        lambda offsets: zip_with(
            offsets, F.slice(offsets, 2, size(offsets)), merge_group
        ),
    )


def _check_hash_collisions(
    docs: DataFrame, duplicate_keys: DataFrame, groups: int
) -> None:
    """Raise ``DataCheckError`` if a duplicate group contains different texts.

    Equal texts always share a group, so it is enough to compare the number of distinct texts with that of groups.
    """
    text_count = (
        join_to_documents(docs.select("doc_id", "text"), duplicate_keys, "inner")
        .select(_ascii_lower_text())
        .distinct()
        .count()
    )
    if text_count != groups:
        raise DataCheckError(f"{text_count} different texts share {groups} digests")
