"""Helpers for writing DataFrame code with SQL expressions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr


def literal(text: str) -> str:
    """Quote text as a SQL string literal, escaping ``$`` to prevent variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def literals(texts: Iterable[str]) -> str:
    return ", ".join(literal(text) for text in texts)


def identifier(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def create_single_row_df(
    spark: SparkSession, column_types: Mapping[str, str], **values: object
) -> DataFrame:
    """Create a single-row DataFrame without a Python worker. Columns without a value are null."""
    columns = ", ".join(
        f"CAST(:{name} AS {data_type}) AS {name}"
        for name, data_type in column_types.items()
    )
    return spark.sql(f"SELECT {columns}", args=dict.fromkeys(column_types) | values)


def aggregate_by(df: DataFrame, keys: Sequence[str], *aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute ``aggregates``, both given as SQL expressions."""
    return df.groupBy(*map(expr, keys)).agg(*map(expr, aggregates))


def top_row_per_key(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Return the full row with the highest ``precedence`` for each key.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    """
    value_columns = ", ".join(name for name in df.columns if name not in keys)
    top_row_expr = (
        f"max_by(struct({value_columns}), struct({', '.join(precedence)})) AS _winner"
    )
    return aggregate_by(df, keys, top_row_expr).selectExpr(
        *(name if name in keys else f"_winner.{name}" for name in df.columns)
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
