"""Corpus pipeline: quality filtering, near-deduplication, benchmark decontamination, source mixing and tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``labels`` and
``benchmark`` tables. All stages but the last return rows of ``docs`` with their schema and values unchanged, regardless
of any extra columns or their names. Every stage processes texts of any length without truncation, distinguishes rows
with null or duplicate ids by their text, and returns empty output for empty input. Null text handling is documented
per stage.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from tillcast.cli import main
from tillcast.llm.decontamination import drop_contaminated, leaks
from tillcast.llm.documents import read_corpus_table
from tillcast.llm.mixing import apply_mix
from tillcast.llm.near_dedup import drop_near_duplicates
from tillcast.llm.queries import (
    export_and_verify,
    plan_production_mix,
    fit_production_quality_model,
)
from tillcast.llm.sketches import SimilarityConfig
from tillcast.sources.outputs import OutputStore


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier. Null text is scored as empty; without labels, all rows are kept."""
    return fit_production_quality_model(docs, sf_dir).accepted(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Texts without words are always kept."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing at least half of a benchmark item. Null or empty texts and items never match."""
    return drop_contaminated(
        docs, leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample rows to the target source weights, preserving ids. Null counts as its own source."""
    return apply_mix(docs, plan_production_mix(docs))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the token files and list each row as read back. Null or empty text encodes to just the end token id."""
    return export_and_verify(docs, output_dir)


STAGES = [
    ("quality", keep_good_quality),
    ("near_dedup", keep_one_per_group),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_export", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet under the stage name and reading it back.

    Token files are written to ``<output_dir>/tokens``. Without ``output_dir``, all outputs are temporary and last only
    for the lifetime of the application.
    """
    outputs = OutputStore(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    *selection_stages, (export_name, export_stage) = STAGES
    for name, stage in selection_stages:
        docs = outputs.store(name, stage(spark, docs, sf_dir))
    return outputs.store(
        export_name, export_stage(spark, docs, sf_dir, outputs.path("tokens"))
    )


if __name__ == "__main__":
    sys.exit(main(jobs={"run": run}))
