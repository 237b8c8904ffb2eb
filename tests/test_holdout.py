"""Tests for the chronological holdout split, which avoids a global sort."""

import re
from datetime import date, timedelta

import pytest

from tests.helpers import assert_same_rows
from tillcast.operators.split import split_fraction
from tillcast.sources.scratch import create_literal_df

DAYS = [date(2017, 7, 1) + timedelta(offset) for offset in range(30)]


@pytest.mark.parametrize("percent", [0, 15, 50, 80, 100])
def test_split_is_identical_with_and_without_row_numbers(spark, percent):
    rows = [
        (day, shop, group)
        for shop in (2, None, 1)
        for day in (*DAYS[:3], None)
        for group in (1, None)
    ]
    df = create_literal_df(spark, rows, "day date, shop bigint, group int")
    unnumbered_df, numbered_df = (
        split_fraction(df, df.columns, percent, with_row_numbers)
        for with_row_numbers in (False, True)
    )
    assert unnumbered_df.where("split = 'train'").count() == 24 * percent // 100
    assert_same_rows(unnumbered_df.toArrow(), numbered_df.drop("position").toArrow())
