"""Word-based language identification that backs off to progressively shorter character n-grams for unknown words.

Follows Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language Identification" (2016).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    get,
    left,
    length,
    lit,
    log10,
    map_from_entries,
    max_by,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from tillcast.errors import DataCheckError
from tillcast.llm.documents import (
    DOC_KEY,
    SLICE_BYTES,
    BroadcastModel,
    add_arrow_columns,
    content_hash,
    map_partition_slices,
    text_or_empty,
)
from tillcast.llm.joins import GroupTable, join_to_documents, join_salted
from tillcast.llm.words import (
    BoundedCache,
    TokenizedTexts,
    segment_sums,
    aggregate_counts,
)
from tillcast.sources.scratch import (
    materialize,
    materialize_with_metrics,
    create_literal_df,
)

UNDETERMINED_LANG = "und"
WHOLE_WORD_GRAM_SIZE = 0

# Broadcast model limits. There is one four-byte cell per entry and language.
MAX_MODEL_CELLS = 50_000_000
MAX_MODEL_ENTRIES = 3_000_000

# Use smaller slices for words, since their n-grams take many times more memory than the words themselves.
WORD_SLICE_BYTES = SLICE_BYTES // 32


@dataclass(frozen=True)
class CommonEntries:
    """The broadcast part of the model. ``rows[n]`` maps each common n-gram (word for n = 0) to its row in ``gains``.

    A gain is the log10 of an entry's smoothed relative frequency in a language, minus that of an unseen entry.
    """

    languages: list[str]
    rows: list[dict[str, int]]
    gains: np.ndarray

    def _common_grams(self, word: str) -> tuple[int, list[int], list[str]]:
        """Return the size and rows of the word's longest common n-grams, plus unmatched n-grams at least that long."""
        padded, unmatched_grams = f" {word} ", []
        for size in range(len(self.rows) - 1, 0, -1):
            vocab = self.rows[size]
            grams = [
                padded[start : start + size] for start in range(len(padded) - size + 1)
            ]
            unmatched_grams += [gram for gram in grams if gram not in vocab]
            if matched_rows := [vocab[gram] for gram in grams if gram in vocab]:
                return size, matched_rows, unmatched_grams
        return 0, [], unmatched_grams

    def look_up(self, texts: pa.Array) -> list:
        """For each text, return whether it has a letter, the summed gains of its common words, and its other words."""
        words = TokenizedTexts.terms(texts)
        rows = self._memo(words.distinct).to_numpy()
        word_gains = np.zeros((len(rows), len(self.languages)), np.float32)
        word_gains[rows >= 0] = self.gains[rows[rows >= 0]]
        unmatched_indices = np.flatnonzero(
            ((rows < 0) & _has_letter(words.distinct))[words.codes]
        )
        offsets = np.searchsorted(unmatched_indices, words.offsets)
        unmatched_words = pa.ListArray.from_arrays(
            offsets, words.distinct.take(words.codes[unmatched_indices])
        )
        return [
            _has_letter(texts),
            _to_list_array([words.totals(gains) for gains in word_gains.T]),
            unmatched_words,
        ]

    def back_off(self, words: pa.Array) -> list:
        """Apply :meth:`_common_grams` to each word, counting matches and summing their gains. Empty words have none."""
        sizes, matched_rows, unmatched_grams = zip(
            *(
                self._common_grams(word) if word else (0, [], [])
                for word in words.to_pylist()
            )
        )
        counts = np.fromiter(map(len, matched_rows), np.int64)
        rows = np.fromiter(chain.from_iterable(matched_rows), np.int64)
        offsets = np.append(0, counts.cumsum())
        return [
            sizes,
            counts,
            _to_list_array(
                [segment_sums(gains[rows], offsets) for gains in self.gains.T]
            ),
            unmatched_grams,
        ]

    @cached_property
    def _memo(self) -> BoundedCache:
        vocab = self.rows[WHOLE_WORD_GRAM_SIZE]
        return BoundedCache(
            lambda words: pa.array(
                [vocab.get(word, -1) for word in words.to_pylist()], pa.int32()
            )
        )


@dataclass(frozen=True)
class LanguageProfiles(CommonEntries):
    """The full model. ``rare`` is a stored table of all other entries, with ``size`` (n), ``entry`` and ``gains``."""

    rare: DataFrame | None

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score``, the predicted language's likelihood normalized over all languages.

        Predictions depend only on the text. A text that is null or has no letters gets ``und`` with a score of 0, as
        does every text if the model has no languages. Ties are broken by language name, ascending. Existing columns
        with those two names are replaced and all others are passed through. Empty input produces no rows.
        """
        return join_to_documents(docs, self.predict(docs).dropDuplicates(list(DOC_KEY)))

    def predict(self, docs: DataFrame) -> DataFrame:
        """Like :meth:`transform`, but keep only ``doc_id`` and ``content_hash`` of each row to avoid shuffling text.

        Common entries are broadcast, and all other words are looked up with a join.
        """
        keyed_docs = docs.select(
            "doc_id",
            content_hash(),
            "text",
            monotonically_increasing_id().alias("serial"),
        )
        if not self.languages:
            return keyed_docs.select(
                *DOC_KEY,
                lit(UNDETERMINED_LANG).alias("lang_pred"),
                lit(0.0).alias("score"),
            )
        common_model = BroadcastModel(
            docs.sparkSession, CommonEntries(self.languages, self.rows, self.gains)
        )
        schema = "has_letter boolean, common array<double>, others array<string>"
        partial_scores = materialize(
            add_arrow_columns(
                keyed_docs, lambda texts: common_model.value.look_up(texts), schema
            ).drop("text")
        )
        unmatched_words = partial_scores.select(
            "serial", explode("others").alias("word")
        )
        unmatched_gains = (
            self._word_gains(unmatched_words, common_model)
            .join(unmatched_words)
            .groupBy("serial")
            .agg(self._summed_gains())
        )

        max_total = array_max("totals")
        language = get(
            lit(self.languages), array_position("totals", max_total).cast("int") - 1
        )
        score = 1 / aggregate(
            "totals", lit(0.0), lambda acc, total: acc + F.pow(10.0, total - max_total)
        )
        return (
            partial_scores.join(unmatched_gains, "serial", "left")
            .withColumn(
                "totals",
                coalesce(zip_with("common", "gains", lambda x, y: x + y), "common"),
            )
            .select(
                *DOC_KEY,
                when(col("has_letter"), language)
                .otherwise(UNDETERMINED_LANG)
                .alias("lang_pred"),
                when(col("has_letter"), score).otherwise(0.0).alias("score"),
            )
        )

    def _word_gains(
        self, words: DataFrame, common_model: BroadcastModel[CommonEntries]
    ) -> GroupTable:
        """Look up ``gains`` for each distinct word, backing off to the mean over its longest known n-grams."""
        is_word = col("size") == WHOLE_WORD_GRAM_SIZE
        is_known = col("own").isNotNull()
        rare_words = self.rare.where(is_word).select(
            col("entry").alias("word"), col("gains").alias("own")
        )
        distinct_words = (
            words.groupBy("word")
            .agg(count("*").alias("group_size"))
            .join(rare_words, "word", "left")
        )
        schema = "size int, count long, gains array<double>, grams array<string>"
        unknown_word = when(is_known, "").otherwise(col("word"))
        scored_words = materialize(
            add_arrow_columns(
                distinct_words,
                lambda part: common_model.value.back_off(part),
                schema,
                unknown_word,
                WORD_SLICE_BYTES,
            )
            .withColumns(
                {
                    "gains": coalesce("own", "gains"),
                    "count": when(is_known, 1).otherwise(col("count")),
                }
            )
            .drop("own")
        )
        grams = scored_words.select(
            "word", "group_size", lit(1).alias("count"), explode("grams").alias("entry")
        )
        # Salt the join: every word in a script unseen in training looks up that script's n-grams, creating hot keys.
        rare_grams = join_salted(grams, self.rare.where(~is_word), "entry").drop(
            "entry"
        )
        mean_gains = F.transform("gains", lambda gain: gain / col("count"))
        word_gains = (
            scored_words.drop("grams")
            .where(col("count") > 0)
            .unionByName(rare_grams)
            .groupBy("word", "group_size", "size")
            .agg(self._summed_gains(), F.sum("count").alias("count"))
            .groupBy("word", "group_size")
            .agg(max_by(mean_gains, "size").alias("gains"))
        )
        return GroupTable.store(word_gains, "word")

    def _summed_gains(self) -> Column:
        return array(
            *(F.sum(col("gains")[i]) for i in range(len(self.languages)))
        ).alias("gains")


def fit_language_profiles(
    docs: DataFrame,
    longest_gram: int = 4,
    min_share: float = 1e-6,
    smoothing: float = 1e-7,
) -> LanguageProfiles:
    """Fit language profiles from the word and n-gram counts of all documents with a non-null ``lang``.

    Words are lowercased alphanumeric sequences with at least one letter. Each word or n-gram is weighted by its
    relative frequency among the language's entries of the same kind, plus ``smoothing``; an unseen entry gets only
    ``smoothing``. Scores therefore depend on relative frequencies alone, not on corpus size.

    Entries with a relative frequency of at least ``min_share`` in any language are broadcast, and the rest stay in a
    table. This bounds the broadcast size on any corpus without affecting scores. Only ``lang`` and ``text`` are read,
    regardless of other column names. Null and empty texts contribute nothing, long texts are not truncated, duplicate
    rows are counted each time, and empty input produces a model with no languages.
    """
    labelled = docs.where(col("lang").isNotNull()).select("lang", text_or_empty())
    partial_counts = map_partition_slices(
        labelled,
        lambda batches: aggregate_counts(map(_count_words, batches)),
        "lang string, entry string, count long",
    )
    word_counts = materialize(
        partial_counts.groupBy("lang", "entry").agg(F.sum("count").alias("count"))
    )
    counts = word_counts.withColumn("size", lit(WHOLE_WORD_GRAM_SIZE)).unionByName(
        materialize(_count_ngrams(word_counts, longest_gram))
    )

    totals = counts.groupBy("lang", "size").agg(F.sum("count").alias("total")).collect()
    languages = sorted({row.lang for row in totals})
    if not languages:
        return LanguageProfiles([], [{}], np.zeros((0, 0), np.float32), None)
    totals_df = create_literal_df(
        docs.sparkSession, totals, "lang string, size int, total long"
    )

    relative_freq = col("count") / col("total")
    gains_by_language = map_from_entries(
        collect_list(struct("lang", log10(relative_freq / smoothing + 1)))
    )
    entries, (common_count,) = materialize_with_metrics(
        counts.join(broadcast(totals_df), ["lang", "size"])
        .groupBy("size", "entry")
        .agg(
            gains_by_language.alias("by_language"),
            (F.max(relative_freq) >= min_share).alias("is_common"),
        ),
        count_if("is_common"),
    )
    if (
        common_count > MAX_MODEL_ENTRIES
        or common_count * len(languages) > MAX_MODEL_CELLS
    ):
        raise DataCheckError(
            f"{common_count} entries in {len(languages)} languages are too many to broadcast; raise min_share"
        )
    gains = F.transform(
        lit(languages).cast("array<string>"),
        lambda lang: zeroifnull(col("by_language")[lang]),
    )
    common = entries.where("is_common").select(
        "size", "entry", gains.cast("array<float>").alias("gains")
    )
    rare = entries.where(~col("is_common")).select(
        "size", "entry", gains.alias("gains")
    )
    return _build_profiles(languages, common.toArrow(), rare, longest_gram)


def _to_list_array(columns: list[np.ndarray]) -> pa.Array:
    """Combine equal-length columns into a list array with one list per row."""
    values = np.column_stack(columns).ravel()
    return pa.ListArray.from_arrays(np.arange(0, len(values) + 1, len(columns)), values)


def _has_letter(strings: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(strings, r"\pL").to_numpy(zero_copy_only=False)


def _count_words(part: pa.RecordBatch) -> pa.Table:
    words = TokenizedTexts.terms(part["text"])
    languages = part["lang"].dictionary_encode()
    vocab_size = max(1, len(words.distinct))
    pair_codes = (
        np.repeat(
            languages.indices.to_numpy().astype(np.int64) * vocab_size, words.counts
        )
        + words.codes
    )
    unique_codes, counts = np.unique(
        pair_codes[_has_letter(words.distinct)[words.codes]], return_counts=True
    )
    lang_codes, word_codes = np.divmod(unique_codes, vocab_size)
    return pa.table(
        {
            "lang": languages.dictionary.take(lang_codes),
            "entry": words.distinct.take(word_codes),
            "count": counts,
        }
    )


def _count_ngrams(word_counts: DataFrame, longest_gram: int) -> DataFrame:
    """Count the n-grams of each distinct space-padded word, weighted by the word's count.

    A single pass over the word extracts only the longest n-gram at each position. Shorter n-grams are their prefixes.
    """
    padded = concat(lit(" "), "entry", lit(" "))
    total_count = F.sum("count").alias("count")
    longest_grams = regexp_extract_all(padded, lit(f"(?=(.{{1,{longest_gram}}}))."))
    return (
        word_counts.select(
            "lang", "count", explode_outer(longest_grams).alias("longest")
        )
        .groupBy("lang", "longest")
        .agg(total_count)
        .withColumn("size", explode(sequence(lit(1), length("longest"))))
        .groupBy("lang", "size", left("longest", "size").alias("entry"))
        .agg(total_count)
        .where(col("entry") != " ")
    )


def _build_profiles(
    languages: list[str], common: pa.Table, rare: DataFrame, longest_gram: int
) -> LanguageProfiles:
    rows: list[dict[str, int]] = [{} for _ in range(longest_gram + 1)]
    for row_index, (size, entry) in enumerate(
        zip(common["size"].to_numpy().tolist(), common["entry"].to_numpy())
    ):
        rows[size][entry] = row_index
    gains = (
        pc.list_flatten(common["gains"]).to_numpy().reshape(len(common), len(languages))
    )
    return LanguageProfiles(languages, rows, gains, rare)
