"""Helpers for building small test tables and comparing query results."""

import math
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from runledger.plans.sql import load_statement
from runledger.sources.feeds import SCHEMAS, RunFeeds

START = datetime(2025, 3, 18, tzinfo=UTC)


def at_minute(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def make_table(spark: SparkSession, name: str, rows=()) -> DataFrame:
    return make_df(spark, SCHEMAS[name], rows)


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), schema).coalesce(2)


def make_feeds(spark: SparkSession, **rows_by_feed) -> RunFeeds:
    return RunFeeds(
        *(
            make_table(spark, name, rows_by_feed.get(name, ()))
            for name in RunFeeds._fields
        )
    )


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    return (result if isinstance(result, pa.Table) else result.toArrow()).to_pylist()


def collect_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in ascending order, nulls first."""
    rows = [tuple(record.values()) for record in collect_records(result)]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        connection.create_function("decode_gbk", _decode_gbk, ["BLOB"], "VARCHAR")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def run_reference_query(data_dir: str, name: str) -> pa.Table:
    return run_sql(data_dir, load_statement(name))


def assert_same_table(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and allowing float tolerance."""
    actual = actual_df.toArrow()
    assert _columns(actual) == _columns(expected)
    float_cols = [
        field.name for field in expected.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in expected.column_names if name not in float_cols]
    actual_rows, expected_rows = (
        Counter(collect_sorted_tuples(table.select(exact_cols)))
        for table in (actual, expected)
    )
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:3]}\nmissing: {missing[:3]}"
    actual_floats, expected_floats = (
        [
            math.nan if value is None else value
            for row in collect_sorted_tuples(table.select(exact_cols + float_cols))
            for value in row[len(exact_cols) :]
        ]
        for table in (actual, expected)
    )
    assert actual_floats == pytest.approx(expected_floats, rel=1e-9, nan_ok=True)


def _decode_gbk(content: bytes) -> str:
    return bytes(content).decode("gbk", "replace")


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]
