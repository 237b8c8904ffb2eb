"""Tests for the command-line interface."""

from datetime import date

import pandas as pd
import pytest

from tests.helpers import read_csv_folder
from tillcast import cli
from tillcast.jobs import get_all_jobs


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda master: spark)


def parse(command_line):
    return cli.build_parser(get_all_jobs()).parse_args(
        [*command_line.split(), "--input", "raw"]
    )


def test_job_writes_result_to_parquet(sample_dir, tmp_path):
    assert (
        cli.main(
            [
                "sorted_table_ends",
                "--input",
                sample_dir,
                "--rows",
                "3",
                "--result",
                f"{tmp_path}/ends",
            ]
        )
        == 0
    )
    assert len(pd.read_parquet(tmp_path / "ends")) == 6


def test_forecast_uses_custom_splits_and_amount_column(sample_dir, tmp_path):
    splits = "2014-01-01..2015-12-31,2016-01-01..2016-12-31,2017-01-01..2017-01-14"
    options = [
        "--input",
        sample_dir,
        "--output",
        str(tmp_path),
        "--splits",
        splits,
        "--amount",
        "Sales",
    ]
    assert cli.main(["linear_forecast_submission", *options]) == 0
    submission = read_csv_folder(tmp_path / "forecasts/linear", dtype=str)
    assert list(submission.columns) == ["shop_id", "id", "Sales"]
    assert len(submission) and submission.id.str[:6].between("170101", "170114").all()


@pytest.mark.parametrize(
    ("validation", "complaint"),
    [
        ("2015-12-31..2016-12-31", "must end before the validation"),
        ("2016-12-31..2016-01-01", "ends before it starts"),
    ],
)
def test_rejects_overlapping_or_reversed_periods(capsys, validation, complaint):
    splits = f"2014-01-01..2015-12-31,{validation},2017-01-01..2017-01-14"
    assert (
        cli.main(["forecast_horizon_replay", "--input", "raw", "--splits", splits]) == 1
    )
    assert complaint in capsys.readouterr().err


def test_help_lists_all_jobs():
    help_tokens = cli.build_parser(get_all_jobs()).format_help().split()
    assert all(name in help_tokens for name in get_all_jobs())
