"""Test conversation repair against a brute-force search over edit scripts. All chat turns are synthetic."""

import random
from collections import defaultdict
from dataclasses import astuple
from itertools import product

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.helpers import get_formatted_plan
from tests.llm import plain_conversations as plain
from tillcast.llm import queries
from tillcast.llm.conversations import repair_conversations
from tillcast.llm.role_edits import EditCosts, RoleEditor
from tillcast.sources.scratch import create_literal_df

SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = [
    "user",
    "user",
    "assistant",
    "assistant",
    "system",
    "agent",
    "User",
    "tool",
    "",
    None,
]
TEXTS = ["Hi.", "Why?\n ", "cut off", "Done! 😀", "ünï!", "a.\xa0", " \t\x0b", "", None]
CONFLICTING_COLUMNS = [
    "key",
    "segment",
    "position",
    "group_size",
    "fault",
    "cost",
    "audit",
    "state",
    "first",
    "dotted.name",
]
SYMBOL_RUNS = st.lists(
    st.builds(str.__mul__, st.sampled_from("suaoSUAOx"), st.integers(1, 21)),
    min_size=1,
    max_size=6,
)


def brute_force_cost_and_audit(symbols, costs=EditCosts()):
    faults = (
        "blank" if symbol == "x" else "truncated" if symbol.isupper() else None
        for symbol in symbols
    )
    messages = [
        (0, symbol.lower(), "", fault) for symbol, fault in zip(symbols, faults)
    ]
    return plain.brute_force_repair(messages, *astuple(costs))[:2]


def test_short_conversations_get_lexicographically_first_min_cost_audit():
    editor = RoleEditor(EditCosts())
    for symbols in (
        "".join(letters)
        for length in range(1, 5)
        for letters in product("suaoSUAOx", repeat=length)
    ):
        assert editor.repair(symbols)[:2] == brute_force_cost_and_audit(
            symbols
        ), symbols


@settings(deadline=None, max_examples=150)
@given(
    SYMBOL_RUNS,
    st.builds(
        EditCosts,
        st.integers(0, 5),
        st.integers(0, 5),
        st.integers(1, 5),
        st.integers(0, 5),
    ),
)
def test_repair_matches_brute_force_for_any_run_lengths_and_costs(runs, costs):
    assert RoleEditor(costs).repair("".join(runs))[:2] == brute_force_cost_and_audit(
        "".join(runs), costs
    )


def test_repair_work_is_logarithmic_in_run_length():
    editor = RoleEditor(EditCosts())
    assert editor.repair("s" + "u" * 200_000)[:2] == (300_000, "K" + "KR" * 100_000)
    assert (
        editor._power.cache_info().misses < 20
        and editor._unroll.cache_info().misses < 100
    )


@pytest.fixture(scope="module")
def conversations():
    """Return short conversations with every fault type, and long ones with tied turns, duplicates or only blanks."""
    rng = random.Random(11)

    def make_message(turns):
        text = rng.choice([*TEXTS, *(f"Line {rng.random()}." for _ in TEXTS)])
        return rng.choice([None, *turns]), rng.choice(ROLES), text

    short_conversations = {
        conv_id: [make_message(range(-2, 9)) for _ in range(rng.randint(1, 9))]
        for conv_id in range(150)
    }
    return short_conversations | {
        None: [make_message(range(40)) for _ in range(60)],
        200: [make_message(range(900)) for _ in range(700)],
        201: [(3, "user", "Again.")] * 300,
        202: [(None, "user", " ")] * 20,
        203: [(0, "user", "word " * 300_000 + "end."), (5, "assistant", "Yes.")],
    }


@pytest.mark.parametrize("segment_size", [1_024, 4])
def test_reports_and_messages_are_independent_of_segment_size(
    spark, conversations, segment_size
):
    rows = [
        (conv_id, *row)
        for conv_id, conv_rows in conversations.items()
        for row in conv_rows
    ]
    messages_df = (
        create_literal_df(spark, rows, SCHEMA)
        .repartition(5)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("clash")))
    )
    repairs = repair_conversations(messages_df, segment_size=segment_size)
    report = {row.conv_id: row[1:] for row in repairs.report().collect()}
    assert report == {
        conv_id: plain.report(conv_rows) for conv_id, conv_rows in conversations.items()
    }

    repaired = defaultdict(list)
    for row in repairs.messages().orderBy("segment", "place").collect():
        repaired[row.conv_id].append((row.role, row.text))
        assert row.place < 2 * segment_size + 2
    for conv_id, conv_rows in conversations.items():
        assert (
            repaired[conv_id]
            == plain.brute_force_repair(plain.sort_and_flag_messages(conv_rows))[2]
        )


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (0, "system", "Be brief."),
        (1, "user", "Hi."),
        (1, "user", "Hi."),
        (4, "user", "Hello"),
        (5, "user", ""),
    ]
    repairs = repair_conversations(
        create_literal_df(spark, [(7, *row) for row in rows], SCHEMA)
    )
    assert repairs.report().first()[:8] == (7, 2, 1, 1, 1, 3, 14, "KKDRD")
    assert repairs.messages().select("turn", "role").collect() == [
        (0, "system"),
        (1, "user"),
        (4, "assistant"),
    ]


def test_empty_input_returns_empty_results(spark):
    repairs = repair_conversations(create_literal_df(spark, [], SCHEMA))
    assert repairs.report().collect() == repairs.messages().collect() == []


def test_typical_conversations_require_one_shuffle(spark, sample_dir):
    report_df = queries.conversation_repairs(spark, sample_dir)
    assert get_formatted_plan(report_df).count(") Exchange") == 1
    assert (
        report_df.count()
        == pd.read_parquet(f"{sample_dir}/conversations.parquet").conv_id.nunique()
    )
