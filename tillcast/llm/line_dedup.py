"""Deduplicate repeated chunks of lines, and long passages that chunking misses, using only built-in Spark functions."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    explode,
    flatten,
    inline,
    inline_outer,
    lag,
    lead,
    lit,
    posexplode,
    regexp_count,
    row_number,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillcast.llm.documents import (
    DOC_KEY,
    content_hash,
    doc_id_sort_key,
    eval_once,
    text_or_empty,
)
from tillcast.llm.joins import GroupTable, join_to_documents, join_on_doc_key
from tillcast.sources.outputs import OutputStore
from tillcast.sources.scratch import materialize, scratch_scope

# Repeated passages with more words than this are removed regardless of chunk boundaries.
PASSAGE_WORDS = 50


def remove_repeated_chunks(docs: DataFrame, min_lines: int = 2) -> DataFrame:
    """Split texts into content-defined chunks of lines and remove all but the first occurrence of each chunk.

    A chunk ends at a local minimum of the rolling hash over adjacent line hashes, and at any line that is unique in
    the corpus, since no repeated chunk can contain such a line. A chunk has at least ``min_lines`` non-blank lines
    and includes any blank lines between them. Chunks with equal hashes are compared byte by byte, and the first
    occurrence by ``doc_id`` and line number is kept.

    Chunk boundaries near the ends of a passage depend on the surrounding lines, and a single line is never a chunk. To
    catch every long passage, a second pass deduplicates the shortest runs of lines with over ``PASSAGE_WORDS`` words
    in the same way. Shorter repeats are removed only by chunk matching.

    Returns every input row with duplicates removed from ``text``, and adds ``removed_lines`` and ``removed_spans``.
    Spans never overlap. Each holds its zero-based ``first`` and ``last`` line and a ``by_chunk`` flag, which is false
    for passage matches. Lines are split on line feeds. A text with nothing to remove, including null, is unchanged; a
    fully removed text becomes empty. A short line that repeats in isolation is kept. Rows with the same id and text
    are treated as one document: they are not duplicates of each other and get the same result.

    Existing columns named like the two added columns are overwritten, and all others are passed through. Empty input
    produces empty output. Texts are never truncated, and processing one takes a few times its size in memory.
    """
    if min_lines < 2:
        raise ValueError("A chunk has at least two lines")
    texts = docs.select("doc_id", "text")
    output_store = OutputStore(docs.sparkSession)
    with scratch_scope():
        duplicate_lines = materialize(_find_duplicate_lines(texts))
        chunks = materialize(
            _find_duplicate_spans(texts, _build_chunks(duplicate_lines, min_lines))
        )
        passages = _find_duplicate_spans(
            texts, _drop_contained_spans(_build_passages(duplicate_lines), chunks)
        )
        removed_spans = output_store.store(
            "removed",
            _collect_spans_by_document(
                _build_disjoint_spans(chunks, passages), "removed_spans"
            ),
        )

    spans = col("removed_spans")
    deduped_text = when(spans.isNull(), col("text")).otherwise(
        eval_once(_split_lines(), lambda lines: _remove_spans(lines, spans))
    )
    line_count = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + _span_length(span)
    )
    return (
        join_to_documents(docs, removed_spans)
        .withColumns({"text": deduped_text, "removed_spans": coalesce(spans, array())})
        .withColumn("removed_lines", line_count)
    )


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _span_length(span: Column) -> Column:
    return span["last"] - span["first"] + 1


def _find_duplicate_lines(texts: DataFrame) -> DataFrame:
    """Return the lines whose hash occurs more than once. ``place`` is the index among a text's non-blank lines.

    ``words`` is capped at ``PASSAGE_WORDS + 1``, at which point a line is a passage by itself.
    """

    def summarize_line(line: Column, line_number: Column) -> Column:
        is_long = line.rlike(rf"^\s*+(?:\S++\s++){{{PASSAGE_WORDS}}}\S")
        word_count = (
            when(is_long, PASSAGE_WORDS + 1)
            .otherwise(regexp_count(line, lit(r"\S++")))
            .alias("words")
        )
        return when(
            line.rlike(r"\S"),
            struct(
                line_number.alias("number"),
                xxhash64(line).alias("line_hash"),
                word_count,
            ),
        )

    line_summaries = array_compact(transform(_split_lines(), summarize_line)).alias(
        "outline"
    )
    doc_summaries = materialize(
        texts.select("doc_id", content_hash(), line_summaries).distinct()
    )
    lines = doc_summaries.select(
        *DOC_KEY, posexplode("outline").alias("place", "line")
    ).select(*DOC_KEY, "place", "line.*")
    return GroupTable.repeated(lines, "line_hash").join(lines).drop("group_size")


def _assign_run_ids(lines: DataFrame) -> DataFrame:
    """Assign the same ``run`` id to consecutive duplicate lines (gaps and islands)."""
    return lines.withColumn(
        "run",
        col("place") - row_number().over(Window.partitionBy(*DOC_KEY).orderBy("place")),
    )


def _build_chunks(lines: DataFrame, min_lines: int) -> DataFrame:
    """Split runs of consecutive duplicate lines into chunks, and return each chunk's ``span`` and ``chunk_hash``."""
    run_window = Window.partitionBy(*DOC_KEY, "run").orderBy("place")

    # Cyclic polynomial hash of each pair of adjacent lines; null at the end of a run.
    rotated_hash = shiftleft("line_hash", 1).bitwiseOR(
        shiftrightunsigned("line_hash", 63)
    )
    rolling_hash = rotated_hash.bitwiseXOR(lead("line_hash").over(run_window))
    # A boundary requires all neighbouring hashes to be non-null and strictly larger, so no chunk is too short.
    neighbour_hashes = [
        shift_fn("rolling", offset).over(run_window)
        for offset in range(1, min_lines)
        for shift_fn in (lag, lead)
    ]
    is_boundary = reduce(
        operator.and_, (col("rolling") < neighbour for neighbour in neighbour_hashes)
    )

    span = struct(F.min("number").alias("first"), F.max("number").alias("last"))
    ordered_hashes = sort_array(collect_list(struct("place", "line_hash")))["line_hash"]
    return (
        _assign_run_ids(lines)
        .withColumn("rolling", rolling_hash)
        .withColumn("is_cut", is_boundary)
        .withColumn(
            "chunk",
            count_if("is_cut").over(
                run_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .groupBy(*DOC_KEY, "run", "chunk")
        .agg(
            span.alias("span"),
            xxhash64(ordered_hashes).alias("chunk_hash"),
            count("*").alias("n_lines"),
        )
        .where(col("n_lines") >= min_lines)
        .select(*DOC_KEY, "span", "chunk_hash")
    )


def _build_passages(lines: DataFrame) -> DataFrame:
    """Return the ``span`` and ``chunk_hash`` of the shortest passages over ``PASSAGE_WORDS`` words.

    Each line yields up to two: one starting and one ending there. Together they cover every line of a longer passage.
    Each line has at least one word, so the window frames are bounded.
    """
    run_window = Window.partitionBy(*DOC_KEY, "run")
    forward_frame = run_window.orderBy("words_before").rangeBetween(0, PASSAGE_WORDS)
    backward_frame = run_window.orderBy("words_so_far").rangeBetween(-PASSAGE_WORDS, 0)

    def build_passage(frame: WindowSpec) -> Column:
        span = struct(
            F.min("number").over(frame).alias("first"),
            F.max("number").over(frame).alias("last"),
        )
        chunk_hash = xxhash64(collect_list("line_hash").over(frame)).alias("chunk_hash")
        return when(
            F.sum("words").over(frame) > PASSAGE_WORDS,
            struct(span.alias("span"), chunk_hash),
        )

    return (
        _assign_run_ids(lines)
        .withColumn("words_so_far", F.sum("words").over(run_window.orderBy("place")))
        .withColumn("words_before", col("words_so_far") - col("words"))
        .withColumn(
            "both", array(build_passage(forward_frame), build_passage(backward_frame))
        )
        .select(*DOC_KEY, inline("both"))
        .where(col("span").isNotNull())
        .distinct()
    )


def _drop_contained_spans(
    candidates: DataFrame, removed_chunks: DataFrame
) -> DataFrame:
    """Drop candidates contained in a single removed chunk: they are already removed and cannot be first occurrences."""
    chunk_ends = removed_chunks.withColumn("removed_to", col("span.last"))
    last_removed_line = F.max("removed_to").over(
        Window.partitionBy(*DOC_KEY).orderBy("span.first")
    )
    return (
        candidates.unionByName(chunk_ends, allowMissingColumns=True)
        .withColumn("removed_to", coalesce(last_removed_line, lit(-1)))
        .where(col("span.last") > col("removed_to"))
        .drop("removed_to")
    )


def _find_duplicate_spans(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the ``span`` of each exact duplicate among the candidates, unless it overlaps the first occurrence."""
    stored_candidates = materialize(candidates)
    hash_matches = materialize(
        GroupTable.repeated(stored_candidates, "chunk_hash")
        .join(stored_candidates)
        .drop("group_size")
    )
    first_occurrences = _find_first_occurrences(texts, hash_matches).withColumn(
        "kept_to", col("span.last")
    )
    last_kept_line = F.max("kept_to").over(
        Window.partitionBy(*DOC_KEY, "chunk_hash").orderBy("span")
    )
    return (
        join_on_doc_key(hash_matches, first_occurrences, ["span"], "left")
        .withColumn("kept_to", coalesce(last_kept_line, lit(-1)))
        .where(col("span.first") > col("kept_to"))
        .select(*DOC_KEY, "span")
    )


def _build_disjoint_spans(chunks: DataFrame, passages: DataFrame) -> DataFrame:
    """Return one ``span`` per chunk, and one per range of lines covered by passages but not by chunks."""
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("line")
    line = col("line")

    def to_boundary_events(spans: DataFrame, delta_col: str) -> DataFrame:
        deltas = create_map("span.first", lit(1), col("span.last") + 1, lit(-1))
        return spans.select(*DOC_KEY, explode(deltas).alias("line", delta_col))

    by_chunk = when(F.sum("chunks").over(doc_window) > 0, True).when(
        F.sum("passages").over(doc_window) > 0, False
    )
    span = struct(
        line.alias("first"), (lead(line).over(doc_window) - 1).alias("last"), "by_chunk"
    )
    return (
        to_boundary_events(chunks, "chunks")
        .unionByName(to_boundary_events(passages, "passages"), allowMissingColumns=True)
        .withColumn("by_chunk", by_chunk)
        .withColumn("until_here", lag("by_chunk").over(doc_window))
        .where("chunks = 1 or by_chunk is distinct from until_here")
        .select(*DOC_KEY, span.alias("span"))
        .where("span.by_chunk is not null and span.first <= span.last")
    )


def _collect_spans_by_document(spans: DataFrame, output_col: str) -> DataFrame:
    return spans.groupBy(*DOC_KEY).agg(
        sort_array(collect_list("span")).alias(output_col)
    )


def _find_first_occurrences(texts: DataFrame, hash_matches: DataFrame) -> DataFrame:
    """Group spans by exact content and return the first of each group.

    With partial aggregation, each task shuffles only its own first occurrence of each group.
    """

    def extract_contents(lines: Column) -> Column:
        def extract_span(span: Column) -> Column:
            content = array_join(
                F.slice(lines, span["first"] + 1, _span_length(span)), "\n"
            )
            return struct(span.alias("span"), content.alias("content"))

        return transform("spans", extract_span)

    return (
        join_to_documents(
            texts, _collect_spans_by_document(hash_matches, "spans"), "inner"
        )
        .select(
            "doc_id",
            content_hash(),
            eval_once(_split_lines(), extract_contents).alias("chunks"),
        )
        .select(*DOC_KEY, inline_outer("chunks"))
        .groupBy("content")
        .agg(F.min(doc_id_sort_key("content_hash", "span")).alias("first"))
        .select("first.doc_id", "first.content_hash", "first.span")
    )


def _remove_spans(lines: Column, spans: Column) -> Column:
    """Rebuild the text from the lines outside ``spans``, which must be sorted."""
    starts = array_prepend(transform(spans, lambda span: span["last"] + 1), 0)
    ends = array_append(spans["first"], size(lines))
    segments = zip_with(
        starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
    )
    return array_join(flatten(segments), "\n")
