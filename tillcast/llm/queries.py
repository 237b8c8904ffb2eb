"""Corpus jobs. Each applies one operator, with its production settings, to a full table in a data directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tillcast.llm.collocations import score_collocations, top_collocations
from tillcast.llm.conversations import repair_conversations
from tillcast.llm.decontamination import contamination_report, leaks
from tillcast.llm.documents import DOC_KEY, read_corpus_table
from tillcast.llm.exact_dedup import exact_duplicates
from tillcast.llm.joins import join_on_doc_key
from tillcast.llm.language_id import fit_language_profiles
from tillcast.llm.line_dedup import remove_repeated_chunks
from tillcast.llm.lm_scoring import attention_scores
from tillcast.llm.mixing import plan_mix, assign_cyclic_weights
from tillcast.llm.near_dedup import find_near_duplicates
from tillcast.llm.personal_data import CANDIDATE_RULE, SEED_RULES, find_personal_data
from tillcast.llm.quality import QualityModel, fit_quality_model
from tillcast.llm.sketches import SimilarityConfig
from tillcast.llm.subwords import read_tokenizer
from tillcast.llm.token_counts import count_tokens
from tillcast.llm.token_files import read_token_documents, write_token_files
from tillcast.llm.word_baseline import word_baseline_scores
from tillcast.session import run_concurrently
from tillcast.sources.outputs import OutputStore
from tillcast.sources.scratch import create_scratch_dir

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 1
CONTEXT_TOKENS = 1024

# Weights are assigned to sources round-robin. The mix targets 1.5x the corpus size and uses each document at most twice.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_REPEATS = 2


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove chunks of lines that already occur in an earlier document, and report what was removed."""
    return remove_repeated_chunks(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )


def lm_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score each text's likelihood under an attention model and a word baseline, holding out a seventh from both."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(2, of=7)
    scoring_jobs = [
        partial(word_baseline_scores, docs, ~held_out),
        partial(
            attention_scores,
            docs,
            ~held_out,
            read_tokenizer(WORD_TOKENIZER, tokenizer_dir),
        ),
    ]
    baseline, scores = run_concurrently(spark, scoring_jobs)
    return join_on_doc_key(baseline, scores.dropDuplicates(list(DOC_KEY))).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
        "perplexity",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of copies and words that each document contributes to the training mix."""
    return plan_production_mix(_read_documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each text is to be labelled good, holding out the labels of a third of the documents."""
    docs = _read_documents(spark, data_dir)
    scored = fit_production_quality_model(docs, data_dir).transform(docs)
    return scored.select("doc_id", _is_quality_held_out(), "score", "predicted")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document leaks items from the ``benchmark`` table, and which ones."""
    docs = _read_documents(spark, data_dir)
    return contamination_report(
        docs, leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    )


def token_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Export all texts to token files, then read them back and return each document's offset and checksum."""
    return export_and_verify(
        _read_documents(spark, data_dir), output_dir, tokenizer_dir
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case. The newest document (largest id) in each group is kept."""
    return exact_duplicates(_read_documents(spark, data_dir), keep="largest")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's language with a model trained on the labelled texts, holding out a fifth of the documents."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(0, of=5)
    return (
        fit_language_profiles(docs.where(~held_out))
        .predict(docs)
        .select("doc_id", held_out, "lang_pred", "score")
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates at 80% Jaccard similarity of four-word shingles. The smallest id in each group is kept."""
    groups = find_near_duplicates(
        _read_documents(spark, data_dir), SimilarityConfig(shingle_words=4, percent=80)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept", "group_size")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each text, and flag texts that exceed the context window."""
    counts = count_tokens(
        _read_documents(spark, data_dir), read_tokenizer(BYTE_TOKENIZER, tokenizer_dir)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def conversation_repairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each conversation's validation errors and the minimum-cost edits that fix its role order.

    Reads ``conversations``. If ``output_dir`` is set, the edited messages are written there as ``repaired_conversations``.
    """
    repairs = repair_conversations(read_corpus_table(spark, data_dir, "conversations"))
    if output_dir:
        OutputStore(spark, output_dir).store(
            "repaired_conversations", repairs.messages()
        )
    return repairs.report()


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language, among phrases of two to five words seen at least 100 times."""
    return top_collocations(
        score_collocations(
            _read_documents(spark, data_dir), min_count=100, longest=5, absorb_pct=100
        ),
        2_000,
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate email and IP addresses, card and phone numbers, and identifiers that appear in similar contexts.

    ``spans`` lists each span as ``kind:start:end``. ``base_sha256`` hashes that list for the first four kinds only.
    """

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_spans(rule.kind) for rule in SEED_RULES),
        sha2(
            format_spans(
                F.filter("spans", lambda span: span.kind != CANDIDATE_RULE.kind)
            ),
            256,
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(CANDIDATE_RULE.kind),
    )


def fit_production_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on ``docs`` and the ``labels`` table in ``data_dir``, excluding held-out labels."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return fit_quality_model(docs, labels.where(~_is_quality_held_out()))


def plan_production_mix(docs: DataFrame) -> DataFrame:
    """Plan the training mix for ``docs`` using the production source weights."""
    return plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_SHARE, MAX_REPEATS
    )


def export_and_verify(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, read them back, and return ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    Without ``output_dir``, the files are written to shared scratch space and kept until the application ends.
    """
    export_dir = output_dir or create_scratch_dir(docs.sparkSession)
    write_token_files(
        docs, export_dir, read_tokenizer(WORD_TOKENIZER, tokenizer_dir), EOS_TOKEN_ID
    )
    exported = read_token_documents(docs.sparkSession, export_dir)
    return exported.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _is_held_out(fold: int, of: int) -> Column:
    """Flag rows as ``held_out`` if the CRC32 of the id string modulo ``of`` is ``fold``. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold).alias("held_out")


def _is_quality_held_out() -> Column:
    return _is_held_out(1, of=3)
