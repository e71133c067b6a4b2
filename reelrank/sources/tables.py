"""The raw tables of the workload, read as parquet with their declared columns.

Each table lives in ``<folder>/<name>.parquet``. Only the declared columns are
selected, so Catalyst prunes everything else at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared columns of each raw table, in stored order.
RAW_TABLES: dict[str, tuple[str, ...]] = {
    "films": ("movie_id", "title", "genres"),
    "movie_ratings": ("user_id", "movie_id", "rating", "rated_at", "logged_at"),
    "movie_tags": ("user_id", "movie_id", "tag", "tagged_at"),
    "watch_lists": ("list_id", "title", "my_rating"),
    "lookup_responses": ("title", "body", "fetched_at"),
    "link_dump": ("line_no", "line"),
}

RATINGS_DDL = ("user_id BIGINT, movie_id BIGINT, rating DOUBLE, "
               "rated_at TIMESTAMP, logged_at TIMESTAMP")
WATCH_LIST_DDL = "list_id BIGINT, title STRING, my_rating INT"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``folder``, keeping its declared columns."""
    df = spark.read.parquet(table_path(folder, name))
    cols = RAW_TABLES.get(name)
    return df.select(*cols) if cols else df


def films(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "films")


def movie_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movie_ratings")


def movie_tags(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movie_tags")


def watch_lists(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "watch_lists")


def lookup_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lookup_responses")


def link_dump(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "link_dump")
