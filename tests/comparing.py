"""Helpers for building small DataFrames and comparing Spark results with DuckDB."""

import math
import sys
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.plans.catalog import QUERIES


def get_reference_sql(query_name):
    """Return the DuckDB reference SQL defined in the query's module, or None."""
    return getattr(
        sys.modules[QUERIES[query_name].__module__], f"{query_name.upper()}_SQL", None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]

# Queries that guarantee a row order, mapped to the columns used to verify it.
ORDERED_BY = {
    "order_export": ("date", "order_id", "sku"),
    "sales_summary": ("channel", "seller"),
    "channel_margin": ("channel",),
    "conversion_funnel": ("stage",),
    "check_repeated_keys": ("external_id",),
}


def connect(folder):
    """Open an in-memory DuckDB with a view for each Parquet file or directory in `folder`."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def make_df(spark, rows, ddl):
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_rows(df):
    """Collect a DataFrame's rows as tuples, preserving their order."""
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row):
    exact = [
        (value is None, value)
        for value in row
        if not isinstance(value, float | Decimal)
    ]
    rounded = [
        round(float(value), 4) for value in row if isinstance(value, float | Decimal)
    ]
    return repr(exact), rounded


def _values_match(got, expected):
    if isinstance(got, float) and isinstance(expected, float):
        return math.isclose(got, expected, rel_tol=1e-11, abs_tol=1e-7)
    return type(got) is type(expected) and got == expected


def assert_same_rows(got, expected):
    """Assert that values and types match, ignoring row order and allowing a float tolerance."""
    assert len(got) == len(expected)
    for got_row, expected_row in zip(
        sorted(got, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(got_row) == len(expected_row) and all(
            map(_values_match, got_row, expected_row)
        ), f"{got_row} != {expected_row}"


def assert_matches_sql(df, query_name, folder):
    """Assert that `df` has the columns and rows returned by the query's reference SQL."""
    with connect(folder) as connection:
        result = connection.execute(get_reference_sql(query_name))
        assert df.columns == [column[0] for column in result.description]
        got = collect_rows(df)
        expected = result.fetchall()
    assert_same_rows(got, expected)
    for position in map(df.columns.index, ORDERED_BY.get(query_name, ())):
        assert [row[position] for row in got] == [row[position] for row in expected]
