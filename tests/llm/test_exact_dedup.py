"""Test exact deduplication against an in-memory grouping by text."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import left, lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    count_rows_by,
    make_documents_df,
    ascii_lower,
)
from tillcast.errors import DataCheckError
from tillcast.llm import exact_dedup
from tillcast.llm.exact_dedup import exact_duplicates


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_multi_round_tree_merge_finds_all_groups_without_python_udfs(
    spark, plans_behind, keep, choose
):
    rng = random.Random(3)
    text_pool = [
        *EDGE_CASE_TEXTS,
        "Same",
        "sAME",
        "same ",
        "Éa",
        "éa",
        "ÉA",
        *map(str, range(60)),
        *["hot"] * 40,
    ]
    rows = [
        (doc_id, rng.choice(text_pool))
        for doc_id in [-(2**63), 2**63 - 1, *range(-20, 300)]
    ]
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[ascii_lower(text)].append(doc_id)
    expected = [
        (
            doc_id,
            choose(ids),
            len(ids),
            doc_id == choose(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]
    result_df = exact_duplicates(
        make_documents_df(spark, rows, partitions=11),
        keep,
        fan_in=2,
        digests_per_run=20,
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)
    assert not re.findall("Python|Arrow|Pandas", plans_behind(result_df))


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    rows = [(None, "a"), (2, "a"), (2, "A"), (None, "b"), (None, "b"), (2, "c")]
    actual = count_rows_by(
        exact_duplicates(make_documents_df(spark, rows)),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    )
    assert set(actual) == {
        (None, 2, 3, False),
        (2, 2, 3, True),
        (2, 2, 3, False),
        (None, None, 2, True),
        (None, None, 2, False),
        (2, 2, 1, True),
    }


def test_hash_collision_raises_instead_of_dropping_text(spark, monkeypatch):
    original_fingerprint = exact_dedup.fingerprint
    monkeypatch.setattr(
        exact_dedup,
        "fingerprint",
        lambda text: original_fingerprint(left(text, lit(1))),
    )
    with pytest.raises(DataCheckError, match="2 different texts share 1 digests"):
        exact_duplicates(make_documents_df(spark, [(1, "ab"), (2, "ac"), (3, "b")]))
