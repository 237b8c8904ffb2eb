"""Detect documents that leak benchmark items, even when an item's passages have been reordered.

A single corpus scan keeps only the excerpts whose seeds (n-grams of ``min_match`` tokens) pass a size-bounded Bloom
filter. These seeds are then joined with those of the benchmark, which may be of any size. Each candidate
document-item pair is tiled using only the spans of the document that contain the item's seeds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    arrow_udf,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    get,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillcast.llm.documents import (
    DOC_KEY,
    BroadcastModel,
    add_arrow_columns,
    content_hash,
    text_or_empty,
)
from tillcast.llm.joins import (
    GroupTable,
    join_to_documents,
    join_on_doc_key,
    join_salted,
)
from tillcast.llm.tiling import Excerpt, Tile
from tillcast.llm.words import TokenizedTexts, split_by_offsets, rolling_hashes
from tillcast.session import ship_with_tasks, get_shuffle_partitions
from tillcast.sources.outputs import OutputStore
from tillcast.sources.scratch import materialize, scratch_scope

# Cap the Bloom filter at 2**21 cells of 64 bits each (16 MB).
MAX_CELL_BITS = 21
CELLS_PER_SEED = 16

# Minimum target size of an item batch in tokens, so that items are batched even when the excerpt is short.
MIN_BUNDLE_TOKENS = 20_000

TILE_TYPE = pa.struct(dict.fromkeys(Tile._fields, pa.int32()))


def leaks(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Return the document-item pairs whose tiles cover at least ``min_coverage`` of the benchmark item's tokens.

    Tokens are lowercased alphanumeric sequences, so matching ignores case, punctuation and line breaks. A tile has at
    least ``min_match`` tokens. Returns ``doc_id``, ``content_hash``, ``item_id``, ``coverage`` and ``tiles``, once per
    pair even with duplicate input rows. A text or item that is null or shorter than a tile matches nothing. Different
    texts with the same ``item_id`` are checked separately, and a null ``item_id`` is reported as null.

    Other columns are ignored regardless of name, and empty input produces no rows. Texts are never truncated;
    searching one takes a few tens of times its size in memory.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    output_store = OutputStore(docs.sparkSession)
    with scratch_scope():
        items = _hash_benchmark_items(benchmark, min_match)
        seed_filter = BroadcastModel(
            docs.sparkSession,
            SeedBloomFilter.of(items.select(explode("seeds").alias("seed"))),
        )
        scanned = add_arrow_columns(
            docs.select("doc_id", content_hash(), "text"),
            lambda texts: _extract_excerpts(texts, seed_filter.value, min_match),
            "places array<int>, tokens array<long>, seeds array<long>",
        )
        distinct_excerpts = scanned.where(size("seeds") > 0).drop("text").distinct()
        excerpts = materialize(
            distinct_excerpts.withColumn("excerpt", monotonically_increasing_id())
        )

        seed = explode(array_distinct("seeds")).alias("seed")
        doc_seeds = excerpts.select(
            "excerpt", size("tokens").alias("excerpt_tokens"), seed
        )
        seed_matches = join_salted(
            doc_seeds, _prefix_filter_seeds(items, min_match, min_coverage), "seed"
        )
        tiled = _tiled(
            _batch_candidate_items(
                materialize(seed_matches.drop("seed").distinct()), items, excerpts
            ),
            min_match,
        )
        return output_store.store("leaks", tiled.where(col("coverage") >= min_coverage))


def contamination_report(docs: DataFrame, leaks_df: DataFrame) -> DataFrame:
    """Summarize :func:`leaks` per input row as ``doc_id``, ``contaminated``, ``item_ids`` and maximum ``coverage``.

    A clean document has no items and a coverage of 0.
    """
    item_ids = array_distinct(sort_array(collect_list(struct("item_id")))["item_id"])
    leaks_by_doc = leaks_df.groupBy(*DOC_KEY).agg(
        item_ids.alias("item_ids"), F.max("coverage").alias("coverage")
    )
    return join_on_doc_key(
        docs.select("doc_id", content_hash()), leaks_by_doc, how="left"
    ).select(
        "doc_id",
        col("coverage").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("coverage", lit(0.0)).alias("coverage"),
    )


def drop_contaminated(docs: DataFrame, leaks_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that do not appear in the output of :func:`leaks`."""
    return join_to_documents(docs, leaks_df.select(*DOC_KEY).distinct(), "left_anti")


@dataclass(frozen=True)
class SeedBloomFilter:
    """A blocked Bloom filter over seeds, with no false negatives.

    A seed's top bits select a cell, and two other bit fields select the bits within that cell.
    """

    cells: np.ndarray
    shift: int

    BIT_FIELDS = (24, 30)

    @classmethod
    def of(cls, seeds: DataFrame) -> SeedBloomFilter:
        """Build the filter from the ``seed`` column on the executors, collecting only the cells to the driver."""
        cell_bits = min(
            MAX_CELL_BITS, (seeds.count() * CELLS_PER_SEED + 1).bit_length()
        )
        first_mask, second_mask = (
            expr(f"shiftleft(1L, int(shiftright(seed, {offset}) & 63))")
            for offset in cls.BIT_FIELDS
        )
        by_cell = seeds.groupBy(
            shiftrightunsigned("seed", 64 - cell_bits).alias("cell")
        )
        used_cells = by_cell.agg(
            bit_or(first_mask.bitwiseOR(second_mask)).alias("bits")
        ).toArrow()
        cells = np.zeros(1 << cell_bits, np.int64)
        cells[used_cells["cell"].to_numpy()] = used_cells["bits"].to_numpy()
        return cls(cells.view(np.uint64), 64 - cell_bits)

    def places_passing(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of the seeds that may occur in the benchmark."""
        cells = self.cells[(seeds >> self.shift).view(np.int64)]
        indices = np.flatnonzero(cells)
        first_probe, second_probe = (
            cells[indices] >> (seeds[indices] >> offset & 63)
            for offset in self.BIT_FIELDS
        )
        return indices[first_probe & second_probe & 1 == 1]


def _hash_benchmark_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    """Deduplicate the items, assign each a surrogate ``item`` id, and hash their ``tokens`` and ``seeds``."""

    def hash_texts(texts: pa.Array) -> list[list[np.ndarray]]:
        words = TokenizedTexts.terms(texts)
        tokens = split_by_offsets(words.hashes(), words.offsets)
        seeds = [rolling_hashes(hashes, min_match) for hashes in tokens]
        return [
            [hashes.view(np.int64) for hashes in column] for column in (tokens, seeds)
        ]

    distinct_items = benchmark.select("item_id", text_or_empty()).distinct()
    hashed_items = add_arrow_columns(
        distinct_items, hash_texts, "tokens array<long>, seeds array<long>"
    )
    return materialize(
        hashed_items.drop("text").withColumn("item", monotonically_increasing_id())
    )


def _prefix_filter_seeds(
    items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Drop each item's most frequent benchmark seeds, as long as together they cannot reach ``min_coverage``.

    Any document that reaches the threshold must contain one of the remaining seeds, so no match is lost. This keeps
    an instruction shared by all items from pairing a document with every item.
    """
    positions = items.select(
        "item",
        "seeds",
        size("tokens").alias("n_tokens"),
        posexplode("tokens").alias("at", "_"),
    )
    seeds = positions.select("item", "n_tokens", "at", get("seeds", "at").alias("seed"))
    seed_starts = seeds.where("seed is not null")
    trailing_tokens = seeds.where("seed is null")
    with_counts = join_salted(seed_starts, seed_starts.groupBy("seed").count(), "seed")

    covering_window = (
        Window.partitionBy("item").orderBy("at").rowsBetween(1 - min_match, 0)
    )
    share_covered = row_number().over(
        Window.partitionBy("item").orderBy(desc("commonest"))
    ) / col("n_tokens")
    count_limit = F.max(
        when(col("share_covered") >= min_coverage, col("commonest"))
    ).over(Window.partitionBy("item"))
    return (
        with_counts.unionByName(trailing_tokens, allowMissingColumns=True)
        .withColumn("commonest", F.max("count").over(covering_window))
        .withColumn("share_covered", share_covered)
        .withColumn("limit", count_limit)
        .where(col("count") <= col("limit"))
        .select("item", "n_tokens", "seed")
        .distinct()
    )


def _extract_excerpts(
    texts: pa.Array, seed_filter: SeedBloomFilter, min_match: int
) -> list[pa.ListArray]:
    """For each text, return the positions and hashes of the tokens in seeds that pass the filter, and those seeds."""
    words = TokenizedTexts.terms(texts)
    hashes = words.hashes()
    text_indices = words.owners
    seeds = rolling_hashes(hashes, min_match)
    starts = seed_filter.places_passing(seeds)
    starts = starts[text_indices[starts] == text_indices[starts + min_match - 1]]
    covered = np.unique(starts[:, None] + np.arange(min_match))

    def group_by_text(positions: np.ndarray, values: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            np.searchsorted(positions, words.offsets), values.view(np.int64)
        )

    local_positions = covered - words.offsets[text_indices[covered]]
    return [
        group_by_text(covered, local_positions),
        group_by_text(covered, hashes[covered]),
        group_by_text(starts, seeds[starts]),
    ]


def _batch_candidate_items(
    pairs: DataFrame, items: DataFrame, excerpts: DataFrame
) -> DataFrame:
    """Group each excerpt's candidate ``items`` into batches and replicate the excerpt once per batch.

    A batch has about as many tokens as the excerpt. The replicas therefore never exceed the items in size, even for a
    page that quotes an entire benchmark, and a short text with very many candidates is spread across many tasks.
    """
    batch_tokens = greatest(F.max("excerpt_tokens"), lit(MIN_BUNDLE_TOKENS))
    batch_counts = GroupTable.of(
        pairs, "excerpt", ceil(F.sum("n_tokens") / batch_tokens).alias("bundles")
    )
    assignments = batch_counts.join(pairs).select(
        "excerpt", "item", pmod(xxhash64("item"), col("bundles")).alias("bundle")
    )
    item_batches = (
        join_salted(assignments, items.select("item", "item_id", "tokens"), "item")
        .repartition(get_shuffle_partitions(pairs.sparkSession), "excerpt", "bundle")
        .groupBy("excerpt", "bundle")
        .agg(collect_list(struct("item_id", "tokens")).alias("items"))
    )
    replicas = batch_counts.join(excerpts).withColumn(
        "bundle", explode(sequence(lit(0), col("bundles") - 1))
    )
    return item_batches.join(replicas, ["excerpt", "bundle"]).select(
        *DOC_KEY, "items", "places", "tokens"
    )


def _tiled(bundles: DataFrame, min_match: int) -> DataFrame:
    """Compute ``coverage`` and ``tiles`` for every item in every batch."""

    def compute_tiles(
        items: pa.Array, positions: pa.Array, tokens: pa.Array
    ) -> pa.Array:
        tiles = []
        for item_batch, *excerpt_fields in zip(items, positions, tokens):
            excerpt = Excerpt(
                *(field.values.to_numpy() for field in excerpt_fields), min_match
            )
            tiles.append(
                [excerpt.tiles(item.values.to_numpy()) for item in item_batch.values]
            )
        return pa.array(tiles, pa.list_(pa.list_(TILE_TYPE)))

    tiles_udf = arrow_udf(
        ship_with_tasks(compute_tiles),
        "array<array<struct<item_start: int, doc_start: int, length: int>>>",
    )
    covered_tokens = aggregate("tiles.length", lit(0), lambda acc, length: acc + length)
    return (
        bundles.withColumn(
            "tiles", tiles_udf.asNondeterministic()("items.tokens", "places", "tokens")
        )
        .select(*DOC_KEY, inline(arrays_zip("items", "tiles")))
        .select(
            *DOC_KEY,
            "items.item_id",
            (covered_tokens / size("items.tokens")).alias("coverage"),
            "tiles",
        )
    )
