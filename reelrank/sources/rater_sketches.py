"""Stored sketches of who rated each film on each day.

Users can't be added up over days, as one user may rate a film on several. A HyperLogLog
sketch can: the union of the sketches of any days estimates their distinct users, in a
few KB a film and day however many rated it. A union counts nothing twice, so new log
rows are only appended, and late or re-delivered ones need no care.

The table has movie_id, day, raters (the sketch) and, as its partitions, year. A film has
a row a day for each part of the log that was added.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ratings import valid_rows

LOG2_REGISTERS = 14  # a standard error of 0.8%
_SKETCHES = "movie_id BIGINT, day DATE, raters BINARY, year INT"


def day_sketches(log: DataFrame) -> DataFrame:
    """movie_id, day and raters of the log's valid rows, combined in each task first."""
    return (valid_rows(log).groupBy("movie_id", F.to_date("rated_at").alias("day"))
            .agg(F.hll_sketch_agg("user_id", LOG2_REGISTERS).alias("raters")))


def add_raters(log: DataFrame, table: str) -> None:
    """Add a part of the rating log to ``table``, which is made if missing."""
    (day_sketches(log).withColumn("year", F.year("day")).hint("rebalance", "year")
     .sortWithinPartitions("year", "day").write.mode("append").partitionBy("year").parquet(table))


def read_sketches(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(_SKETCHES).parquet(table)


def between(first: date | None, last: date | None) -> Column:
    """Whether a row's day lies between two days, both included; None leaves a side open."""
    wanted = F.lit(True)
    if first is not None:
        wanted &= (F.col("year") >= first.year) & (F.col("day") >= F.lit(first))
    if last is not None:
        wanted &= (F.col("year") <= last.year) & (F.col("day") <= F.lit(last))
    return wanted


def count_raters(sketches: DataFrame, **periods: Column) -> DataFrame:
    """movie_id and, for each named period, about how many users rated the film in it.

    A period is a condition on the sketches' rows, such as :func:`between`. Only the
    sketches of days in one of the periods are read.
    """
    any_period = F.lit(False)
    for period in periods.values():
        any_period |= period
    return sketches.where(any_period).groupBy("movie_id").agg(*(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(F.when(period, F.col("raters")))), F.lit(0))
        .alias(name) for name, period in periods.items()))
