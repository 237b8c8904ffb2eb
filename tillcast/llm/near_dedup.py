"""Near-duplicate detection using an inverted index of bottom-k sketches, verified against full shingle sets.

1. Sketch every text, and pick one representative for each group of exact duplicates.
2. Matching texts share most of their sketch values, and hence at least one of the rarest few. Only those are indexed,
   so a phrase common to many unrelated texts does not produce a posting list.
3. Pick the most central text of each posting list as its hub, and merge lists with the same hub into a neighbourhood.
   Every pair that can match shares a neighbourhood; candidate pairs are never materialized.
4. Split each neighbourhood into blocks of bounded size, each including the hub. Within a block, filter pairs by the
   sketch of their union and verify them by exact Jaccard similarity. This resolves a near-duplicate group of any size.
5. If a multi-block neighbourhood still has texts outside the hub's component, such as pages built from one template,
   split it with an exact prefix filter on the full shingle sets and repeat step 4 on the sub-neighbourhoods.
6. Compare any texts still outside their hub's component with all others in their sub-neighbourhood, block by block,
   so that no match is missed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillcast.llm.components import connected_components
from tillcast.llm.documents import (
    DOC_KEY,
    add_arrow_columns,
    content_hash,
    doc_id_sort_key,
    unique_column_name,
)
from tillcast.llm.joins import GroupTable, join_to_documents, join_salted
from tillcast.llm.sketches import SimilarityConfig
from tillcast.session import ship_with_tasks, get_shuffle_partitions
from tillcast.sources.outputs import OutputStore
from tillcast.sources.scratch import materialize, scratch_scope

BLOCK_MEMBER_COLUMNS = ("hub", "node", "label", "n_shingles")


@dataclass(frozen=True)
class BlockSize:
    """Approximate limits on how much one task compares at once. They bound memory use and never affect results."""

    texts: int = 256
    shingles: int = 200_000

    def blocks(self, condition: Column) -> Column:
        """Return an aggregate expression for the number of blocks needed by the rows matching ``condition``."""
        n_texts = count_if(condition)
        n_shingles = F.sum(when(condition, col("n_shingles")))
        return least(
            n_texts, ceil(greatest(n_texts / self.texts, n_shingles / self.shingles))
        )


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: BlockSize = BlockSize(),
) -> DataFrame:
    """Group documents that match under ``similarity``, directly or transitively.

    Returns one row per input row: ``doc_id``, ``content_hash``, ``n_shingles``, ``component_id`` (the group's smallest
    id, or null if all its ids are null), ``group_size`` and ``kept``, which flags that first document. Ties between
    different texts with the same id are broken by content hash, and duplicate rows all get the same flag. A text that
    is null or has no words has no shingles and matches nothing, not even an identical text.

    Other columns are ignored regardless of name, and empty input produces empty output. Texts are never truncated,
    and sketching and comparing one takes tens of times its size in memory.
    """
    keyed_docs = docs.select(
        "doc_id", content_hash(), "text", monotonically_increasing_id().alias("node")
    )
    sketched = add_arrow_columns(
        keyed_docs,
        similarity.describe,
        "digest binary, n_shingles long, sketch array<long>",
    )
    output_store = OutputStore(docs.sparkSession)
    with scratch_scope():
        rows = materialize(sketched.drop("text"))
        exact_duplicates = GroupTable.repeated(
            rows.where("n_shingles > 0"), "digest", F.min("node").alias("original")
        )
        members = _build_neighbourhoods(
            _build_rare_postings(rows, exact_duplicates, similarity)
        )
        candidate_keys = rows.join(members, "node", "left_semi").select(
            *DOC_KEY, "node"
        )
        texts = materialize(
            join_to_documents(
                docs.select("doc_id", "text"), candidate_keys, "inner"
            ).select("node", "text")
        )
        components = _find_components(members, texts, similarity, block_size)
        labelled = output_store.store(
            "placed", _label_all_rows(rows, exact_duplicates, components)
        )
    return _assign_group_ids(labelled)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one unchanged row per near-duplicate group, even if the group's first row occurs repeatedly."""
    kept_col = unique_column_name(docs, "_kept")
    hash_col = unique_column_name(docs, "_content")
    duplicates = find_near_duplicates(docs, similarity).where("group_size > 1")
    key_counts = duplicates.groupBy(*DOC_KEY, col("kept").alias(kept_col)).count()
    affected_keys = materialize(
        key_counts.where(~col(kept_col) | (col("count") > 1)).drop("count")
    )
    repeated_rows = join_to_documents(
        docs, affected_keys.where(kept_col), "left_semi"
    ).withColumn(hash_col, content_hash())
    return join_to_documents(docs, affected_keys, "left_anti").union(
        repeated_rows.dropDuplicates(["doc_id", hash_col]).drop(hash_col)
    )


def _build_rare_postings(
    rows: DataFrame, exact_duplicates: GroupTable, similarity: SimilarityConfig
) -> DataFrame:
    """Build inverted index postings from each representative's rarest sketch values that also occur in other sketches.

    Prefix filtering: a text that must share ``min_overlap`` values with a match can omit its ``min_overlap - 1`` most
    frequent values.
    """
    postings = rows.select("node", explode("sketch").alias("value"))
    postings_by_node = (
        GroupTable.repeated(postings, "value").join(postings).groupBy("node")
    )
    shared_values = postings_by_node.agg(
        _collect_values_by_frequency(), F.sum("group_size").alias("centrality")
    )

    size = col("n_shingles")
    percent = similarity.percent
    max_unshared = floor(size * (100 - percent) / percent)
    full_sketch_overlap = greatest(
        similarity.sketch_size - max_unshared, lit(similarity.least_overlap)
    )
    min_overlap = least(ceil(size * percent / 100), full_sketch_overlap)
    prefix = F.slice(
        "values", 1, greatest(F.size("values") - min_overlap + 1, lit(0)).cast("int")
    )
    representatives = exact_duplicates.join(rows.drop("sketch"), "left").where(
        "coalesce(original, node) = node"
    )
    rare_postings = representatives.join(shared_values, "node").select(
        "node", "n_shingles", "centrality", explode(prefix).alias("value")
    )
    return materialize(rare_postings)


def _build_neighbourhoods(postings: DataFrame) -> DataFrame:
    """Return the distinct members (``node``, ``n_shingles``) of each ``hub``'s posting lists, including the hub."""
    posting_lists = GroupTable.repeated(
        postings, "value", F.max(struct("centrality", "node"))["node"].alias("hub")
    )
    return materialize(
        posting_lists.join(postings).select("hub", "node", "n_shingles").distinct()
    )


def _find_components(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_size: BlockSize,
) -> DataFrame:
    """Return the connected components formed by all matches within the neighbourhoods."""

    def update_components(
        seats: DataFrame, prior_components: DataFrame | None
    ) -> DataFrame:
        edges = _compare_blocks(seats, texts, similarity)
        return connected_components(
            edges
            if prior_components is None
            else edges.union(prior_components.select("node", "component"))
        )

    def run_hub_pass(
        labelled: DataFrame, prior_components: DataFrame | None
    ) -> tuple[DataFrame, DataFrame | None]:
        hubs = GroupTable.of(
            labelled, "hub", block_size.blocks(lit(True)).alias("blocks")
        )
        new_components = update_components(
            _assign_hub_blocks(hubs.join(labelled)), prior_components
        )
        return new_components, _find_unresolved_members(
            labelled.drop("label"), hubs, new_components
        )

    components, unresolved = run_hub_pass(
        members.withColumn("label", col("node")), None
    )
    if unresolved is not None:
        sub_neighbourhoods = _build_neighbourhoods(
            _build_exact_postings(unresolved, texts, similarity)
        )
        components, unresolved = run_hub_pass(
            _join_component_labels(sub_neighbourhoods, components, "node", "label"),
            components,
        )
    return (
        components
        if unresolved is None
        else update_components(
            _assign_unmatched_blocks(unresolved, block_size), components
        )
    )


def _find_unresolved_members(
    members: DataFrame, hubs: GroupTable, components: DataFrame
) -> DataFrame | None:
    """Return the labelled members of multi-block neighbourhoods that still span multiple components, or None."""
    large_hubs = GroupTable.store(
        _join_component_labels(
            hubs.table.where("blocks > 1"), components, "hub", "hub_label"
        ),
        "hub",
    )
    if not large_hubs.count:
        return None
    labelled_members = materialize(
        _join_component_labels(large_hubs.join(members), components, "node", "label")
    )
    unresolved_hubs = GroupTable.of(labelled_members.where("label != hub_label"), "hub")
    return unresolved_hubs.join(labelled_members) if unresolved_hubs.count else None


def _build_exact_postings(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build inverted index postings from full shingle sets.

    Any two matching members of a neighbourhood share a posting list, unless they already have the same label.

    Uses the prefix and position filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
    (WWW 2008). Shingles are ordered by ascending frequency, with all of the hub's shingles collapsed into one final
    ``value``, so template text is never shuffled. The overlap of two texts is at most the ``remaining`` shingles of
    each from their first common value onward. This bounds the size of a match in that posting list, and a text is
    pruned from every list with no candidate within the bound.
    """

    def add_non_hub_shingles(tile: pa.Table) -> pa.Table:
        shingles = pa.array(
            similarity.beyond_first(tile["text"].combine_chunks()), pa.list_(pa.int64())
        )
        return tile.select(
            ["hub", "node", "label", "n_shingles", "block"]
        ).append_column("own", shingles)

    schema = (
        "hub long, node long, label long, n_shingles long, block long, own array<long>"
    )
    block_members = _in_tiles(
        _assign_hub_blocks(members), texts, add_non_hub_shingles, schema
    )
    shingled = materialize(block_members.where("node != hub or block = 0"))
    non_hub_values = shingled.withColumn("own", explode("own")).select(
        "hub", "node", xxhash64("hub", "own").alias("value")
    )
    shared_values = (
        GroupTable.repeated(non_hub_values, "value")
        .join(non_hub_values)
        .groupBy("hub", "node")
        .agg(_collect_values_by_frequency())
    )

    size = col("n_shingles")
    percent = similarity.percent
    values = coalesce("values", array())
    ordered_values = posexplode(array_append(values, xxhash64("hub"))).alias(
        "place", "value"
    )
    remaining = col("shared") - col("place")
    postings = materialize(
        shingled.join(shared_values, ["hub", "node"], "left")
        .select(
            "node",
            "label",
            size,
            (size - F.size("own") + F.size(values)).alias("shared"),
            ordered_values,
        )
        .where(100 * remaining >= percent * size)
        .withColumns(
            {
                "centrality": remaining / size,
                "largest_partner": floor(remaining * (100 + percent) / percent) - size,
            }
        )
    )
    size_bounds = F.min(size).alias("smallest"), F.max("largest_partner").alias(
        "largest"
    )
    posting_lists = GroupTable.of(
        postings,
        "value",
        *size_bounds,
        (F.min("label") < F.max("label")).alias("is_open"),
        having="is_open",
    )
    candidates = posting_lists.join(postings).where(
        "largest_partner >= smallest and n_shingles <= largest"
    )
    return materialize(candidates.select("node", size, "centrality", "value"))


def _collect_values_by_frequency() -> Column:
    return sort_array(collect_list(struct("group_size", "value")))["value"].alias(
        "values"
    )


def _assign_hub_blocks(members: DataFrame) -> DataFrame:
    """Hash-partition each neighbourhood into its ``blocks``, replicating the hub to every block."""
    all_blocks = sequence(lit(0), col("blocks") - 1)
    assigned_blocks = when(col("node") == col("hub"), all_blocks).otherwise(
        array(_hash_block_id("blocks"))
    )
    return members.select(
        *BLOCK_MEMBER_COLUMNS, explode(assigned_blocks).alias("block")
    ).withColumn("partner", col("block"))


def _assign_unmatched_blocks(members: DataFrame, block_size: BlockSize) -> DataFrame:
    """Pair each block of unmatched texts (those outside their hub's component) with every block in the neighbourhood."""
    is_unmatched = col("label") != col("hub_label")
    n_unmatched_blocks = col("stray_blocks")
    block_counts = (
        block_size.blocks(is_unmatched).alias("stray_blocks"),
        block_size.blocks(~is_unmatched).alias("hub_blocks"),
    )
    with_block_counts = GroupTable.of(
        members, "hub", *block_counts, having="stray_blocks > 0"
    ).join(members)
    block = when(is_unmatched, _hash_block_id("stray_blocks")).otherwise(
        n_unmatched_blocks + _hash_block_id("hub_blocks")
    )
    partner_blocks = sequence(
        lit(0),
        when(is_unmatched, n_unmatched_blocks + col("hub_blocks")).otherwise(
            n_unmatched_blocks
        )
        - 1,
    )
    return with_block_counts.select(
        *BLOCK_MEMBER_COLUMNS,
        block.alias("block"),
        explode(partner_blocks).alias("partner"),
    )


def _hash_block_id(block_count_col: str) -> Column:
    return pmod(xxhash64("hub", "node"), col(block_count_col))


def _compare_blocks(
    seats: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each ``block`` with its ``partner`` block, and return edges that connect the labels of matching texts."""

    def find_edges(tile: pa.Table) -> pa.Table:
        labels = tile["label"].to_numpy()
        blocks = tile["block"].to_numpy()
        merged_labels = similarity.connect(
            tile["text"].combine_chunks(), labels, blocks == blocks.min()
        )
        return pa.table(
            {
                "node": labels[merged_labels != labels],
                "other": merged_labels[merged_labels != labels],
            }
        )

    return _in_tiles(seats, texts, find_edges, "node long, other long")


def _in_tiles(
    seats: DataFrame,
    texts: DataFrame,
    work: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Join the block assignments in ``seats`` to their texts, and apply ``work`` to each tile.

    A tile holds the rows of one ``block`` and its ``partner`` block, with the hub sorted first.
    """

    def apply_hub_first(tile: pa.Table) -> pa.Table:
        return work(
            tile.take(
                np.argsort(
                    tile["node"].to_numpy() != tile["hub"].to_numpy(), kind="stable"
                )
            )
        )

    block_pair = struct(
        least("block", "partner").alias("low"),
        greatest("block", "partner").alias("high"),
    )
    # Salt the join: a hub is replicated to every block of its neighbourhood, which can make it a hot key.
    with_texts = join_salted(
        seats.select(block_pair.alias("pair"), *BLOCK_MEMBER_COLUMNS, "block"),
        texts,
        "node",
    )
    # Set the partition count explicitly: near-duplicates compress so well that AQE would coalesce too much into one task.
    repartitioned = with_texts.repartition(
        get_shuffle_partitions(seats.sparkSession), "hub", "pair"
    )
    return repartitioned.groupBy("hub", "pair").applyInArrow(
        ship_with_tasks(apply_hub_first), schema
    )


def _join_component_labels(
    rows: DataFrame, components: DataFrame, node: str, name: str
) -> DataFrame:
    """Add a column ``name`` with the component of the id in column ``node``, defaulting to the id itself."""
    joined = rows.join(components.withColumnRenamed("node", node), node, "left")
    return joined.withColumn(name, coalesce("component", node)).drop("component")


def _label_all_rows(
    rows: DataFrame, exact_duplicates: GroupTable, components: DataFrame
) -> DataFrame:
    """Assign every row its component ``label``. Exact duplicates inherit the label of their representative."""
    representatives = GroupTable.store(
        _join_component_labels(
            exact_duplicates.table, components, "original", "inherited"
        ),
        "digest",
    )
    labelled = _join_component_labels(
        representatives.join(rows, "left"), components, "node", "own"
    )
    return labelled.select(
        *DOC_KEY, "n_shingles", coalesce("inherited", "own").alias("label")
    )


def _assign_group_ids(labelled: DataFrame) -> DataFrame:
    """Use each component's first document as its ``component_id``, and flag that document as ``kept``."""
    sort_key = doc_id_sort_key("content_hash")
    first_key = coalesce("first", sort_key)
    return (
        GroupTable.repeated(labelled, "label", F.min(sort_key).alias("first"))
        .join(labelled, "left")
        .select(
            *DOC_KEY,
            "n_shingles",
            first_key["doc_id"].alias("component_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            (first_key == sort_key).alias("kept"),
        )
    )
