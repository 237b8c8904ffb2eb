"""Mine collocations per language: frequent phrases whose parts co-occur far more often than expected by chance.

The first pass over the corpus uses hashes to find all candidate frequent phrases. The second pass counts only those
candidates, by exact text. Every subphrase of a frequent phrase is also frequent, so these counts suffice for scoring.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    call_function,
    coalesce,
    col,
    create_map,
    explode,
    isnull,
    lit,
    regexp_count,
    sequence,
    split,
    struct,
    when,
)

from tillcast.llm.decontamination import SeedBloomFilter
from tillcast.llm.documents import BroadcastModel, map_partition_slices, text_or_empty
from tillcast.llm.frequent_keys import KeySpace
from tillcast.llm.joins import GroupTable, join_salted
from tillcast.llm.language_id import UNDETERMINED_LANG
from tillcast.llm.words import (
    HASH_BASE,
    TokenizedTexts,
    hash_strings,
    to_string_buffers,
    from_string_buffers,
    aggregate_counts,
)
from tillcast.operators.ordering import add_row_number
from tillcast.sources.outputs import OutputStore
from tillcast.sources.scratch import materialize, scratch_scope

# Phrases never span these characters.
BREAK_CHARS = ".,;:!?\n\x0b\x0c\r"
WORD_PATTERN = f"[^ \t{BREAK_CHARS}]+"
SCORE_SCALE = 1_000

# Each second-pass task shuffles a count for nearly every frequent phrase, so tasks are kept large to limit the shuffle.
WORDS_PER_COUNTING_TASK = 50_000_000

_NORMALIZATION_TABLE = bytes.maketrans(
    BREAK_CHARS.encode(), b"\n" * len(BREAK_CHARS)
).lower()


def score_collocations(
    docs: DataFrame, min_count: int = 100, longest: int = 5, absorb_pct: int = 100
) -> DataFrame:
    """Score all phrases of 2 to ``longest`` words that occur at least ``min_count`` times in a language.

    Texts are lowercased (ASCII only), split into clauses on ``BREAK_CHARS``, and tokenized on spaces and tabs. All
    occurrences within a clause count, including overlapping ones. Returns ``lang``, ``phrase``, the phrase count ``a``,
    the counts ``l`` and ``r`` of its left and right parts, the language's word count ``n``, and ``score``, the exact
    floor of ``1000 a n / (l r)``. The parts come from the lowest-scoring split, with ties going to the first. A phrase
    is dropped if a longer phrase containing it, dropped or not, has at least ``absorb_pct`` percent of its count.

    Only ``text`` and ``lang`` are read, so other column names cannot conflict. A null ``lang`` becomes ``und``, null or
    empty texts are ignored, duplicate rows are counted each time, and empty input yields no rows. Each text is
    processed whole regardless of length, using about 40 times its size in memory.
    """
    if min_count < 1 or longest < 2:
        raise ValueError("min_count must be positive, and longest at least 2")
    texts = docs.select(
        coalesce("lang", lit(UNDETERMINED_LANG)).alias("lang"), text_or_empty()
    )
    output_store = OutputStore(docs.sparkSession)
    with scratch_scope():
        word_counts = texts.groupBy("lang").agg(
            F.sum(regexp_count("text", lit(WORD_PATTERN))).alias("group_size")
        )
        lang_totals = GroupTable.store(word_counts, "lang")
        key_space = KeySpace.for_mass(docs.sparkSession, longest * lang_totals.members)
        num_tasks = max(
            docs.sparkSession.sparkContext.defaultParallelism,
            lang_totals.members / WORDS_PER_COUNTING_TASK,
        )
        counts = materialize(
            _count_frequent_phrases(
                texts, key_space, min_count, longest, math.ceil(num_tasks)
            )
        )
        candidates = lang_totals.join(
            _add_related_phrase_counts(counts, longest)
        ).withColumnRenamed("group_size", "n")
        not_subsumed = isnull("longer") | (100 * col("longer") < absorb_pct * col("a"))
        scored = candidates.where(not_subsumed).withColumn(
            "cut", _min_score_split(longest)
        )
        return output_store.store(
            "scored",
            scored.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"),
        )


def top_collocations(scored: DataFrame, top_n: int = 2_000) -> DataFrame:
    """Return the ``top_n`` rows of :func:`score_collocations` per language, with their ``rank``.

    Rows are ordered by descending score, descending count, then phrase in byte order. The sort is distributed, so no
    single task receives all phrases of a large language.
    """
    sort_keys = {"by_score": -col("score"), "by_count": -col("a")}
    ranked = add_row_number(
        scored.withColumns(sort_keys), [*sort_keys, "phrase"], by=["lang"]
    ).where(col("position") <= top_n)
    return ranked.select(
        "lang", col("position").alias("rank"), *scored.drop("lang").columns
    )


@dataclass(frozen=True)
class _WordBatch:
    """The flattened words of a batch of texts, each with its language.

    ``room`` is the number of words remaining in each word's clause, including the word itself.
    """

    words: TokenizedTexts
    languages: pa.Array
    language_of: np.ndarray
    room: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> _WordBatch:
        data, offsets = to_string_buffers(batch["text"])
        clauses = pc.split_pattern(
            from_string_buffers(
                data.tobytes().translate(_NORMALIZATION_TABLE), offsets
            ),
            "\n",
        )
        words = TokenizedTexts.split(clauses.values)
        languages = batch["lang"].dictionary_encode()
        lang_ids = np.repeat(
            languages.indices.to_numpy(),
            np.diff(words.offsets[clauses.offsets.to_numpy()]),
        )
        remaining_words = np.repeat(words.offsets[1:], words.counts) - np.arange(
            len(words.codes)
        )
        return cls(words, languages.dictionary, lang_ids, remaining_words)

    def phrase_hashes(self, longest: int) -> np.ndarray:
        """Return a hash of the language and words for every occurrence of a phrase of 1 to ``longest`` words."""
        word_hashes = self.words.hashes()
        prefix_hashes = hash_strings(self.languages)[self.language_of]
        hashes_by_length = []
        for offset in range(longest):
            next_hashes = word_hashes[offset:]
            prefix_hashes = prefix_hashes[: len(next_hashes)] * HASH_BASE + next_hashes
            hashes_by_length.append(
                prefix_hashes[self.room[: len(prefix_hashes)] > offset]
            )
        return np.concatenate(hashes_by_length)

    def phrase_counts(
        self,
        longest: int,
        key_space: KeySpace,
        select_indices: Callable[[np.ndarray], np.ndarray],
    ) -> Iterator[pa.Table]:
        """For each length, yield counts of the phrases whose keys pass ``select_indices``. Only those are extended.

        Phrases are identified by the ids of their prefix and last word, which, unlike hashes, cannot collide.
        """
        word_hashes = hash_strings(self.words.distinct)
        hashes = hash_strings(self.languages)
        starts = np.arange(len(self.room))
        prefix_ids = self.language_of
        languages = self.languages
        phrases = None
        for offset in range(longest):
            packed_ids = (
                prefix_ids.astype(np.int64) << 32 | self.words.codes[starts + offset]
            )
            encoded = pa.array(packed_ids).dictionary_encode()
            phrase_ids, (prefix, word) = encoded.indices.to_numpy(), np.divmod(
                encoded.dictionary.to_numpy(), 1 << 32
            )
            hashes = hashes[prefix] * HASH_BASE + word_hashes[word]
            selected = select_indices(key_space.keys(hashes))

            last_words = self.words.distinct.take(word[selected])
            phrases = (
                pc.binary_join_element_wise(
                    phrases.take(prefix[selected]), last_words, " "
                )
                if offset
                else last_words
            )
            hashes = hashes[selected]
            languages = languages.take(prefix[selected])
            yield pa.table(
                {
                    "lang": languages,
                    "phrase": phrases,
                    "count": np.bincount(phrase_ids)[selected],
                }
            )

            new_ids = np.full(len(prefix), -1)
            new_ids[selected] = np.arange(len(selected))
            can_extend = (new_ids[phrase_ids] >= 0) & (self.room[starts] > offset + 1)
            starts = starts[can_extend]
            prefix_ids = new_ids[phrase_ids[can_extend]]


def _count_frequent_phrases(
    texts: DataFrame, key_space: KeySpace, min_count: int, longest: int, num_tasks: int
) -> DataFrame:
    """Return the exact ``count`` of each frequent ``phrase`` per ``lang``, including single words.

    Counting runs in at most ``num_tasks`` tasks. The first-pass candidate set grows with the corpus, so it is broadcast
    as a bounded-size Bloom filter, which has no false negatives. As the filter fills up, more rare phrases are counted
    as false positives and then removed by ``min_count``.
    """
    candidate_keys = materialize(
        key_space.survivors(
            texts, lambda batch: _WordBatch.of(batch).phrase_hashes(longest), min_count
        )
    )
    bloom_filter = BroadcastModel(
        texts.sparkSession, SeedBloomFilter.of(candidate_keys.toDF("seed"))
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
        batch_counts = (
            _WordBatch.of(batch).phrase_counts(
                longest, key_space, bloom_filter.value.places_passing
            )
            for batch in batches
        )
        return aggregate_counts(table for tables in batch_counts for table in tables)

    return (
        map_partition_slices(
            texts.coalesce(num_tasks),
            count_partition,
            "lang string, phrase string, count long",
        )
        .groupBy("lang", "phrase")
        .agg(F.sum("count").alias("count"))
        .where(col("count") >= min_count)
    )


def _add_related_phrase_counts(counts: DataFrame, longest: int) -> DataFrame:
    """Return each multi-word phrase with its count ``a``, its parts' counts, and the top superphrase count ``longer``.

    Only superphrases that start or end with the phrase need checking, since every other superphrase contains one.
    """
    words, split_pos = col("words"), col("cut")
    parts_by_side = create_map(
        lit("l"),
        F.slice(words, 1, split_pos),
        lit("r"),
        F.slice(words, split_pos + 1, longest),
    )
    parts = (
        counts.select(
            "phrase",
            "lang",
            col("count").alias("a"),
            split("phrase", " ").alias("words"),
        )
        .where(F.size(words) > 1)
        .withColumn("cut", explode(sequence(lit(1), F.size(words) - 1)))
        .select(
            "phrase", "lang", "a", "cut", explode(parts_by_side).alias("side", "part")
        )
        .withColumn("part", struct("lang", array_join("part", " ").alias("phrase")))
    )
    part_counts = join_salted(
        parts, counts.select(struct("lang", "phrase").alias("part"), "count"), "part"
    )
    superphrase_counts = parts.select("part.*", col("a").alias("longer")).where(
        col("phrase").contains(" ")
    )
    part_count_aggs = (
        F.max(when((split_pos == size) & (col("side") == side), col("count"))).alias(
            f"{side}_{size}"
        )
        for size in range(1, longest)
        for side in "lr"
    )
    combined = part_counts.drop("part").unionByName(
        superphrase_counts, allowMissingColumns=True
    )
    return combined.groupBy("lang", "phrase").agg(
        F.max("a").alias("a"), F.max("longer").alias("longer"), *part_count_aggs
    )


def _min_score_split(longest: int) -> Column:
    """Return a struct with the ``score``, ``l`` and ``r`` of the lowest-scoring split."""

    def score_split(size: int) -> Column:
        left_count = col(f"l_{size}")
        right_count = col(f"r_{size}")
        sort_fields = score(col("a"), left_count, right_count, col("n")).alias(
            "score"
        ), lit(size).alias("size")
        return when(
            left_count.isNotNull(),
            struct(*sort_fields, left_count.alias("l"), right_count.alias("r")),
        )

    return array_min(array(*map(score_split, range(1, longest))))


def score(
    phrase_count: Column, left_count: Column, right_count: Column, total_words: Column
) -> Column:
    """Return the lift (observed over expected co-occurrences) in thousandths. Decimals avoid 64-bit overflow."""
    decimal_type = "decimal(19,0)"
    return call_function(
        "div",
        phrase_count.cast(decimal_type) * total_words * SCORE_SCALE,
        left_count.cast(decimal_type) * right_count,
    )
