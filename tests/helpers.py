"""Test helpers for building input tables, querying them with DuckDB, and comparing results."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from tillcast.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def to_arrow_table(table_name, rows):
    """Convert tuples to an Arrow table using the declared schema of the named raw table."""
    columns = [column.split() for column in SCHEMAS[table_name].split(",")]
    schema = pa.schema(
        [(column, ARROW_TYPES[type_name]) for column, type_name in columns]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder, **rows_by_table):
    """Write all raw tables to a folder as Parquet. Tables with no rows supplied are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, rows_by_table.get(name, [])),
            f"{folder}/{name}.parquet",
        )
    return str(folder)


def run_sql(data_dir, statement, **tables):
    """Run a SQL statement on the Parquet tables in ``data_dir`` and any supplied tables, returning an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem not in tables:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(statement))


def run_sql_to_pandas(data_dir, statement):
    """Run a SQL statement and return the result as a pandas DataFrame."""
    return run_sql(data_dir, statement).to_pandas()


def to_pandas(df):
    """Convert a Spark DataFrame to pandas via Arrow."""
    return df.toArrow().to_pandas()


def get_formatted_plan(df):
    """Return the output of ``df.explain("formatted")`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def read_csv_folder(folder, **options):
    """Read the CSV files in a Spark output folder into one pandas DataFrame, in filename order."""
    return pd.concat(
        [pd.read_csv(path, **options) for path in sorted(Path(folder).glob("*.csv"))],
        ignore_index=True,
    )


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same schema and rows, ignoring order and within float tolerance."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    expected = expected.select(actual.column_names)
    assert [_normalize_type(field.type) for field in actual.schema] == [
        _normalize_type(field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        _assert_same_values(name, actual[name], expected[name])


def _normalize_type(arrow_type):
    return (
        f"list of {arrow_type.value_type}"
        if pa.types.is_list(arrow_type)
        else str(arrow_type)
    )


def _sort_rows(table):
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_same_values(name, actual, expected):
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), err_msg=f"nulls of {name}"
    )
    if pa.types.is_list(actual.type):
        _assert_same_values(
            name, pc.list_value_length(actual), pc.list_value_length(expected)
        )
        _assert_same_values(name, pc.list_flatten(actual), pc.list_flatten(expected))
    elif pa.types.is_floating(actual.type):
        tolerance = 1e-6 if actual.type == pa.float32() else 1e-9
        np.testing.assert_allclose(
            actual.drop_null(), expected.drop_null(), tolerance, tolerance, False, name
        )
    else:
        np.testing.assert_array_equal(
            actual.drop_null(), expected.drop_null(), err_msg=name
        )
