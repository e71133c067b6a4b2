"""A stored table of current ratings that is merged into, not rewritten.

Rows lie in buckets by user and film. A merge writes new files for the buckets whose
ratings it changes, then adds a line for each to the table's manifest, so a reader sees
a merge whole or not at all and no file that it may have open is ever touched:

``data/<merge>/bucket=N``  user_id, movie_id, rating, rated_at and events, the distinct
                           ratings that the user ever gave the film, oldest first
``manifest``               merge_no, bucket, folder, buckets: where each bucket now lies

Files of earlier merges stay until the owner of the table removes them. Merges into one
table must not run at the same time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ratings import clean_ratings, merge_events
from ..session import checkpoint_dir

BUCKETS = 16  # of a new table; a bucket should hold a few million pairs at most

_EVENTS = "events ARRAY<STRUCT<rated_at: TIMESTAMP, logged_at: TIMESTAMP, rating: DOUBLE>>"
_ROWS = f"user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at TIMESTAMP, {_EVENTS}"
_MANIFEST = "merge_no BIGINT, bucket INT, folder STRING, buckets INT"


def _places(spark: SparkSession, table: str) -> dict[int, tuple]:
    """merge_no, folder and number of buckets by bucket, or nothing for a new table."""
    try:
        lines = spark.read.schema(_MANIFEST).parquet(f"{table}/manifest")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    newest = lines.groupBy("bucket").agg(F.max(F.struct("merge_no", "folder", "buckets")).alias("at"))
    return {r.bucket: tuple(r["at"]) for r in newest.collect()}  # a row per bucket


def _read(spark: SparkSession, table: str, places: dict[int, tuple]) -> DataFrame:
    paths = [f"{table}/data/{folder}/bucket={bucket}" for bucket, (_, folder, _) in places.items()]
    return spark.read.schema(_ROWS).parquet(*paths) if paths else spark.createDataFrame([], _ROWS)


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("user_id", "movie_id"), F.lit(buckets)).cast("int")


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """user_id, movie_id, rating, rated_at and n_events, the distinct ratings so far."""
    return _read(spark, table, _places(spark, table)).select(
        "user_id", "movie_id", "rating", "rated_at", F.size("events").cast("long").alias("n_events"))


def merge_log(log: DataFrame, table: str, buckets: int = BUCKETS) -> int:
    """Merge the valid rows of a rating log into ``table``, which is made if missing.

    A newer rating replaces an older one, whatever the order of merges, and rows that
    the table has seen change nothing. Returns the number of buckets written.
    """
    spark = log.sparkSession
    checkpoint_dir(spark)
    places = _places(spark, table)
    buckets = next(iter(places.values()))[2] if places else buckets
    events = clean_ratings(log)
    if places:
        known = _read(spark, table, places).select("user_id", "movie_id", F.inline("events"))
        events = events.join(known, events.columns, "left_anti").checkpoint()
        changed = {r[0] for r in events.select(_bucket(buckets)).distinct().collect()}
        if not changed:
            return 0
        places = {bucket: at for bucket, at in places.items() if bucket in changed}
    folder, merge_no = uuid.uuid4().hex, max((at[0] for at in places.values()), default=0) + 1
    (merge_events(_read(spark, table, places), events).withColumn("bucket", _bucket(buckets))
     .hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{table}/data/{folder}"))
    try:
        written = [r[0] for r in spark.read.parquet(f"{table}/data/{folder}").select("bucket").distinct().collect()]
    except AnalysisException as empty:  # a log without valid rows leaves no bucket
        if empty.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        written = []
    lines = [(merge_no, bucket, folder, buckets) for bucket in written]
    spark.createDataFrame(lines, _MANIFEST).coalesce(1).write.mode("append").parquet(f"{table}/manifest")
    return len(written)
