"""Streaming jobs: current-ratings upsert, daily counts, title matching.

Exactly-once results come from two Spark guarantees: a file source replays a
batch with the same rows after a restart, and the file sink records committed
batches. ``foreachBatch`` writes are at-least-once, so the tables they feed
are merged with an idempotent, order-independent rule (a maximum or a
minimum) when read: a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.ratings import (TWO_DAYS_MICROS, delay_micros, is_valid,
                                 reject_reason, utc_day)
from ..functions.text import match_title
from ..operators.ratings import LOG_COLUMNS, PAIR
from ..session import new_run_dir
from ..sources import tables as T

# Watermark delay of the daily counts: the two-day allowance plus an hour of
# slack. The watermark follows the earlier of a row's two times. That is never
# ahead of the log, however far in the future a rating is dated, and at most the
# allowance behind it, so an on-time row is never behind the watermark.
WATERMARK_DELAY = "49 hours"


def _trigger(writer, once: bool, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    if once:
        return writer.trigger(once=True)
    return writer


def rating_stream(spark: SparkSession, source: str,
                  max_files: int | None = None) -> DataFrame:
    """The rating log as a stream of parquet files in ``source``."""
    reader = spark.readStream.schema(T.RATINGS_DDL)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source).select(*LOG_COLUMNS)


def watch_list_stream(spark: SparkSession, source: str,
                      max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(T.WATCH_LIST_DDL)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source).select("list_id", "title", "my_rating")


# --- current ratings -----------------------------------------------------------

def start_current_ratings(stream: DataFrame, table_dir: str, checkpoint: str,
                          once: bool = False, available_now: bool = True
                          ) -> list[StreamingQuery]:
    """Upsert valid rows into the current-ratings table at ``table_dir`` and
    quarantine invalid ones; returns the two running queries.

    Each batch is reduced to one winner per (user_id, movie_id) and appended
    to the table's change files; :func:`read_current_ratings` keeps the
    greatest (rated_at, logged_at, rating) per pair, so an older rating that
    arrives late never replaces a newer one, and replays are harmless.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        winners = (batch.where(is_valid())
                   .groupBy(*PAIR)
                   .agg(F.max(F.struct("rated_at", "logged_at", "rating")).alias("w"))
                   .select(*PAIR, "w.rating", "w.rated_at", "w.logged_at",
                           F.lit(batch_id).cast("bigint").alias("batch_id")))
        winners.write.mode("append").parquet(f"{table_dir}/changes")

    upserts = _trigger(stream.writeStream.foreachBatch(upsert)
                       .option("checkpointLocation", f"{checkpoint}/upsert"),
                       once, available_now).start()
    rejects = (stream.select(*LOG_COLUMNS, reject_reason().alias("reason"))
               .where(F.col("reason").isNotNull()))
    quarantine = _trigger(rejects.writeStream.format("parquet")
                          .option("checkpointLocation", f"{checkpoint}/quarantine")
                          .option("path", f"{table_dir}/quarantine"),
                          once, available_now).start()
    return [upserts, quarantine]


_CHANGES_DDL = ("user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at TIMESTAMP, "
                "logged_at TIMESTAMP, batch_id BIGINT")


def _newer_than_snapshot(spark: SparkSession, changes: DataFrame,
                         snapshot: str | None) -> tuple[DataFrame, DataFrame | None]:
    """Change rows after the snapshot's last batch, and the snapshot rows.

    The batch filter reaches the parquet scan, so folded change files are
    skipped by their statistics. Because merges are idempotent, a change
    also present in the snapshot would do no harm either.
    """
    if snapshot is None:
        return changes, None
    snap = spark.read.schema(changes.schema).parquet(snapshot)
    last = snap.agg(F.max("batch_id")).first()[0]
    if last is None:
        return changes, snap
    return changes.where(F.col("batch_id") > F.lit(last)), snap


def _fold_current(rows: DataFrame) -> DataFrame:
    return (rows.groupBy(*PAIR)
            .agg(F.max(F.struct("rated_at", "logged_at", "rating")).alias("w"),
                 F.max("batch_id").alias("batch_id"))
            .select(*PAIR, "w.rating", "w.rated_at", "w.logged_at", "batch_id"))


def _current_rows(spark: SparkSession, table_dir: str, snapshot: str | None) -> DataFrame:
    changes = spark.read.schema(_CHANGES_DDL).parquet(f"{table_dir}/changes")
    newer, snap = _newer_than_snapshot(spark, changes, snapshot)
    return newer if snap is None else snap.unionByName(newer)


def read_current_ratings(spark: SparkSession, table_dir: str,
                         snapshot: str | None = None) -> DataFrame:
    """The current-ratings table: the greatest (rated_at, logged_at, rating)
    per pair over the change files (after ``snapshot``, if given) and the
    snapshot."""
    return _fold_current(_current_rows(spark, table_dir, snapshot)) \
        .select(*PAIR, "rating", "rated_at")


def compact_current_ratings(spark: SparkSession, table_dir: str, snapshot_dir: str,
                            previous: str | None = None) -> str:
    """Fold the change files (and an earlier snapshot) into one row per pair,
    written to the new folder ``snapshot_dir``; readers given it skip the
    change files it covers. Nothing is deleted."""
    _fold_current(_current_rows(spark, table_dir, previous)) \
        .write.mode("errorifexists").parquet(snapshot_dir)
    return snapshot_dir


def read_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir}/quarantine")


def _await(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def run_current_ratings(spark: SparkSession, source: str, work: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Process every file now in the log folder ``source`` (restarting from
    the checkpoint in ``work`` if there is one) and return the table."""
    work = work or new_run_dir(spark, "stream_current_ratings")
    _await(start_current_ratings(rating_stream(spark, source, max_files),
                                 f"{work}/table", f"{work}/checkpoint"))
    return read_current_ratings(spark, f"{work}/table")


# --- daily counts --------------------------------------------------------------

def start_daily_counts(stream: DataFrame, out_dir: str, checkpoint: str,
                       allowance_micros: int = TWO_DAYS_MICROS,
                       once: bool = False, available_now: bool = True
                       ) -> list[StreamingQuery]:
    """Count and mean of distinct valid rating events per movie and UTC day.

    A row counts when it reached the log within the allowance of when it was
    given; later rows go to the ``late`` side output. Copies are dropped
    with watermarked deduplication so the dedup state stays bounded, and the
    per-day windows are finalised by the watermark. Aggregates leave in
    update mode, one per window of event time; a day's result is the sum of the
    latest value of each window.
    """
    valid = stream.where(is_valid()).withColumn("delay", delay_micros())
    on_time = valid.where(F.col("delay") <= F.lit(allowance_micros)).drop("delay")
    late = valid.where(F.col("delay") > F.lit(allowance_micros))

    counts = (on_time.withColumn("event_at", F.least("rated_at", "logged_at"))
              .withWatermark("event_at", WATERMARK_DELAY)
              .dropDuplicates([*LOG_COLUMNS, "event_at"])
              .groupBy("movie_id", utc_day(F.col("rated_at")).alias("day"),
                       F.window("event_at", "1 day").alias("win"))
              .agg(F.count("*").alias("n_ratings"), F.sum("rating").alias("total")))

    def save(batch: DataFrame, batch_id: int) -> None:
        (batch.select("movie_id", "day", F.col("win.start").alias("window_start"),
                      "n_ratings", "total",
                      F.lit(batch_id).cast("bigint").alias("batch_id"))
              .write.mode("append").parquet(f"{out_dir}/counts"))

    counting = _trigger(counts.writeStream.outputMode("update").foreachBatch(save)
                        .option("checkpointLocation", f"{checkpoint}/counts"),
                        once, available_now).start()
    late_rows = (late.withWatermark("logged_at", WATERMARK_DELAY)
                 .dropDuplicates(list(LOG_COLUMNS))
                 .select(*LOG_COLUMNS,
                         F.floor(F.col("delay") / F.lit(1_000_000)).cast("bigint")
                          .alias("delay_seconds")))
    side = _trigger(late_rows.writeStream.format("parquet")
                    .option("checkpointLocation", f"{checkpoint}/late")
                    .option("path", f"{out_dir}/late"), once, available_now).start()
    return [counting, side]


def read_daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Count and mean per (movie_id, day): its windows' latest aggregates, summed."""
    rows = spark.read.schema(
        "movie_id BIGINT, day DATE, window_start TIMESTAMP, n_ratings BIGINT, total DOUBLE, "
        "batch_id BIGINT").parquet(f"{out_dir}/counts")
    latest = (rows.groupBy("movie_id", "day", "window_start")
              .agg(F.max(F.struct("batch_id", "n_ratings", "total")).alias("w")))
    return (latest.groupBy("movie_id", "day")
            .agg(F.sum("w.n_ratings").alias("n_ratings"), F.sum("w.total").alias("total"))
            .select("movie_id", "day", "n_ratings",
                    (F.col("total") / F.col("n_ratings")).alias("mean_rating")))


def read_late_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/late")


def run_daily_movie_counts(spark: SparkSession, source: str, work: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Process every file now in the log folder ``source`` and return the
    daily counts; the late rows are in ``<work>/out/late``."""
    work = work or new_run_dir(spark, "stream_daily_movie_counts")
    _await(start_daily_counts(rating_stream(spark, source, max_files), f"{work}/out",
                              f"{work}/checkpoint"))
    return read_daily_counts(spark, f"{work}/out")


# --- title matching --------------------------------------------------------------

def start_title_matching(stream: DataFrame, films: DataFrame, table_dir: str,
                         checkpoint: str, once: bool = False,
                         available_now: bool = True) -> StreamingQuery:
    """Match arriving watch-list entries to the catalog and upsert per
    (list_id, title) the smallest matching movie_id and greatest rating.

    The catalog is a static table joined to each batch; the planner
    broadcasts it only when its measured size is under the broadcast limit.
    """
    catalog = (films.select("movie_id", match_title(F.col("title")).alias("match_title"))
               .where(F.col("match_title").isNotNull()))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        watched = batch.where(~F.col("my_rating").eqNullSafe(F.lit(0))
                              & F.col("title").isNotNull())
        matched = watched.join(catalog, watched["title"] == catalog["match_title"])
        (matched.groupBy("list_id", "title")
                .agg(F.min("movie_id").alias("movie_id"),
                     F.max("my_rating").alias("rating"))
                .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
                .write.mode("append").parquet(f"{table_dir}/changes"))

    return _trigger(stream.writeStream.foreachBatch(upsert)
                    .option("checkpointLocation", checkpoint),
                    once, available_now).start()


_MATCH_CHANGES_DDL = ("list_id BIGINT, title STRING, movie_id BIGINT, rating INT, "
                      "batch_id BIGINT")


def _fold_matches(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("list_id", "title")
            .agg(F.min("movie_id").alias("movie_id"), F.max("rating").alias("rating"),
                 F.max("batch_id").alias("batch_id"))
            .select("list_id", "title", "movie_id", "rating", "batch_id"))


def _match_rows(spark: SparkSession, table_dir: str, snapshot: str | None) -> DataFrame:
    changes = spark.read.schema(_MATCH_CHANGES_DDL).parquet(f"{table_dir}/changes")
    newer, snap = _newer_than_snapshot(spark, changes, snapshot)
    return newer if snap is None else snap.unionByName(newer)


def read_title_matches(spark: SparkSession, table_dir: str,
                       snapshot: str | None = None) -> DataFrame:
    """Matched ratings per (list_id, title): the smallest movie_id and the
    greatest rating over the change files (after ``snapshot``) and the
    snapshot."""
    return _fold_matches(_match_rows(spark, table_dir, snapshot)) \
        .select("movie_id", "title", "list_id", "rating")


def compact_title_matches(spark: SparkSession, table_dir: str, snapshot_dir: str,
                          previous: str | None = None) -> str:
    """Fold the change files (and an earlier snapshot) into the new folder
    ``snapshot_dir``; readers given it skip the change files it covers."""
    _fold_matches(_match_rows(spark, table_dir, previous)) \
        .write.mode("errorifexists").parquet(snapshot_dir)
    return snapshot_dir


def run_title_matching(spark: SparkSession, source: str, films: DataFrame,
                       work: str | None = None, max_files: int | None = None) -> DataFrame:
    """Process every watch-list file now in ``source`` against ``films`` and
    return the matched ratings."""
    work = work or new_run_dir(spark, "stream_title_matching")
    q = start_title_matching(watch_list_stream(spark, source, max_files), films,
                             f"{work}/table", f"{work}/checkpoint")
    _await([q])
    return read_title_matches(spark, f"{work}/table")
