"""Data profile: row and non-null counts of every column of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """table_name, column_name, n_rows, non_null: one scan, one aggregate.

    ``count(col)`` counts non-null values (NaN and '' included); the single
    wide aggregate row is turned into one row per column with ``stack``.
    """
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("__n"),
                  *[F.count(F.col(f"`{c}`")).alias(f"__c{i}") for i, c in enumerate(cols)])
    pairs = ", ".join(f"'{c.lower()}', __c{i}" for i, c in enumerate(cols))
    return wide.selectExpr(
        f"'{table_name}' AS table_name", "__n AS n_rows",
        f"stack({len(cols)}, {pairs}) AS (column_name, non_null)") \
        .select("table_name", "column_name", F.col("n_rows").cast("bigint"),
                F.col("non_null").cast("bigint"))
