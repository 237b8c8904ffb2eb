"""Test the corpus jobs on sample data, empty tables, and tables with nulls and conflicting column names."""

import os
import zlib

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import struct, to_json
from tokenizers import Tokenizer

from tests.helpers import assert_same_rows, to_pandas
from tests.llm.corpora import EDGE_CASE_ROWS, collect_by_doc_id, write_corpus
from tillcast import cli
from tillcast.jobs import discover_jobs
from tillcast.llm import queries, queries_sql

JOBS = discover_jobs(queries)
PER_DOCUMENT_JOBS = {
    name: job
    for name, job in JOBS.items()
    if name not in ("conversation_repairs", "phrase_collocations")
}


@pytest.fixture(scope="module")
def docs(larger_dir):
    table = pd.read_parquet(f"{larger_dir}/documents.parquet")
    return table.assign(
        checksum=[zlib.crc32(str(doc_id).encode()) for doc_id in table.doc_id]
    )


def run_sql(statement, **tables):
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(statement))


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.exact_dedup, queries_sql.EXACT_COPY_GROUPS),
        (queries.near_dedup, queries_sql.NEAR_COPY_GROUPS),
    ],
    ids=["exact", "near"],
)
def test_dedup_jobs_match_reference_sql(spark, larger_dir, docs, job, statement):
    assert_same_rows(
        job(spark, larger_dir).toArrow(), run_sql(statement, documents=docs)
    )


def test_baseline_matches_reference_sql_and_model_generalizes_to_held_out_texts(
    spark, larger_dir, docs
):
    actual = queries.lm_scores(spark, larger_dir).toArrow()
    expected = run_sql(
        queries_sql.WORD_BASELINE,
        documents=docs,
        training_ids=docs[docs.checksum % 7 != 2],
    )
    assert_same_rows(actual.select(expected.column_names), expected)
    held_out = actual.to_pandas().query("held_out")
    assert set(held_out.doc_id) == set(docs.doc_id[docs.checksum % 7 == 2])
    # A subword unigram model would have a perplexity of about 300.
    assert held_out.perplexity.median() < 150


def test_quality_scores_predict_held_out_labels(spark, larger_dir, docs):
    actual = to_pandas(queries.quality_scores(spark, larger_dir)).merge(docs)
    assert (
        actual.held_out.equals(actual.checksum % 3 == 1)
        and (actual.predicted == (actual.score >= 0.5)).all()
    )
    test_set = actual.query("held_out").merge(
        pd.read_parquet(f"{larger_dir}/labels.parquet")
    )
    assert (test_set.predicted == test_set.quality).groupby(
        test_set.quality
    ).mean().min() >= 0.9


def test_language_id_predicts_held_out_languages(spark, larger_dir, docs):
    actual = to_pandas(queries.language_id(spark, larger_dir)).merge(docs)
    assert actual.held_out.equals(actual.checksum % 5 == 0)
    assert (actual.lang_pred == actual.lang)[actual.held_out].mean() >= 0.98


def test_contamination_flags_exactly_the_documents_containing_benchmark_items(
    spark, larger_dir, docs
):
    benchmark_items = pd.read_parquet(f"{larger_dir}/benchmark.parquet").text
    expected_ids = {
        doc_id
        for doc_id, text in zip(docs.doc_id, docs.text)
        if any(item in text for item in benchmark_items)
    }
    actual = to_pandas(queries.benchmark_contamination(spark, larger_dir))
    assert expected_ids and set(actual.doc_id[actual.contaminated]) == expected_ids


def test_document_checksum_is_crc32_of_token_ids(spark, tmp_path, word_tokenizer):
    rows = EDGE_CASE_ROWS[:9]
    reference_tokenizer = Tokenizer.from_str(word_tokenizer)
    ids_by_doc = {
        doc_id: [
            *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]
        for doc_id, text, *_ in rows
    }
    actual = collect_by_doc_id(
        queries.token_export(spark, write_corpus(tmp_path, rows)), "ids_crc32"
    )
    assert actual == {
        doc_id: zlib.crc32(np.array(token_ids, "<u4").tobytes())
        for doc_id, token_ids in ids_by_doc.items()
    }


def test_over_limit_flags_texts_longer_than_1024_tokens(spark, tmp_path):
    rows = [
        (num_tokens, " a" * num_tokens, None, None) for num_tokens in (0, 1_024, 1_025)
    ]
    result_df = queries.token_counts(spark, write_corpus(tmp_path, rows)).select(
        "n_tokens", "over_limit"
    )
    assert sorted(result_df.collect()) == [(0, False), (1_024, False), (1_025, True)]


def test_cli_writes_token_files_to_output_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda master: spark)
    options = [
        "--input",
        write_corpus(tmp_path, EDGE_CASE_ROWS[:4]),
        "--tokenizer-dir",
        os.environ["TOKENIZER_DIR"],
    ]
    assert (
        cli.main(["token_export", *options, "--output", str(tmp_path / "tokens")], JOBS)
        == 0
    )
    assert (
        pd.read_parquet(tmp_path / "tokens/manifest").n_documents.sum() == 4
        and len(JOBS) == 13
    )


@pytest.mark.parametrize("job", PER_DOCUMENT_JOBS.values(), ids=PER_DOCUMENT_JOBS)
@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_returns_one_row_per_document_despite_conflicting_column_names(
    spark, tmp_path, job, rows
):
    actual = (
        job(spark, write_corpus(tmp_path, rows))
        .select("doc_id", to_json(struct("*")).alias("all"))
        .collect()
    )
    assert sorted(str(row.doc_id) for row in actual) == sorted(
        str(row[0]) for row in rows
    )
    assert not any("clash" in row.all for row in actual)
