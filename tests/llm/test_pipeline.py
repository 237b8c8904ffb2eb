"""Test that each pipeline stage takes effect and that every stage handles empty and edge-case inputs."""

import pandas as pd
import pytest

import corpus_pipeline
from tests.helpers import to_pandas
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    LEAKED_ITEM,
    EDGE_CASE_ROWS,
    generate_text,
    write_corpus,
)


def run(spark, base_dir, rows, labels):
    """Run the pipeline and return its result along with the persisted output of each intermediate stage."""
    result = to_pandas(
        corpus_pipeline.run(
            spark, write_corpus(base_dir, rows, labels), str(base_dir / "out")
        )
    )
    return result, [
        pd.read_parquet(base_dir / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    clean = {doc_id: generate_text(doc_id, 80) for doc_id in range(60)}
    # Deliberately corrupted texts.
    low_quality = {
        doc_id: generate_text(doc_id, 80).replace(" ", "### ")
        for doc_id in range(100, 130)
    }
    duplicates = {200: clean[1], 201: f"{clean[2]} more"}
    contaminated = {300: f"{generate_text(300, 40)} {LEAKED_ITEM}"}
    rows = [
        (doc_id, text, "en", f"s{doc_id % 2}")
        for doc_id, text in (clean | low_quality | duplicates | contaminated).items()
    ]
    labels = [(doc_id, int(doc_id in clean)) for doc_id in clean | low_quality]
    tokens, (quality_filtered, deduplicated, decontaminated, mixed) = run(
        spark, tmp_path, rows, labels
    )

    assert sorted(quality_filtered.doc_id) == [*clean, *duplicates, *contaminated]
    assert sorted(deduplicated.doc_id) == [*clean, *contaminated]
    assert sorted(decontaminated.doc_id) == [*clean]
    assert mixed.source.value_counts().to_dict() == {"s0": 60, "s1": 30}
    assert list(tokens.sort_values("start").doc_id) == sorted(mixed.doc_id)
    assert list((tmp_path / "out/tokens/shards").glob("*/*.arrow"))


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_all_columns_pass_through_unchanged(spark, tmp_path, rows):
    tokens, stage_outputs = run(spark, tmp_path, rows, labels=[])
    for output in stage_outputs:
        assert list(output.columns) == [
            "doc_id",
            "text",
            "lang",
            "source",
            *CONFLICTING_COLUMNS,
        ]
        assert (output[CONFLICTING_COLUMNS] == "clash").all(axis=None)
    assert (
        len(stage_outputs[0]) == len(rows)
        and len(tokens) == len(stage_outputs[-1])
        and bool(len(tokens)) == bool(rows)
    )
