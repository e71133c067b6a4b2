"""Rating-log cleaning: validation, quarantine, copies, current ratings.

The log is the largest table and is keyed by (user_id, movie_id). One movie
may hold a large share of all rows, and a faulty producer may re-deliver one
row many times, so every grouping here is a partial-then-final aggregate:
copies and per-key rows collapse inside each task before anything is
shuffled, and no task ever receives all rows of a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ratings import (STAR_VALUES, TWO_DAYS_MICROS, delay_micros,
                                 is_valid, pair_bucket, reject_reason)

LOG_COLUMNS = ("user_id", "movie_id", "rating", "rated_at", "logged_at")
PAIR = ("user_id", "movie_id")


def rating_rejects(log: DataFrame) -> DataFrame:
    """Rows failing validation with the first check they fail; repeats kept."""
    return (log.select(*LOG_COLUMNS, reject_reason().alias("reason"))
               .where(F.col("reason").isNotNull()))


def valid_rows(log: DataFrame) -> DataFrame:
    """Rows passing validation, repeats kept."""
    return log.select(*LOG_COLUMNS).where(is_valid())


def clean_ratings(log: DataFrame) -> DataFrame:
    """Distinct valid rows: exact re-delivered copies count once.

    Re-ratings differ in some column and all stay. The deduplication is a
    grouped aggregate on all five columns, so copies collapse map-side.
    """
    return valid_rows(log).dropDuplicates(list(LOG_COLUMNS))


def current_ratings(log: DataFrame) -> DataFrame:
    """Latest valid rating per (user_id, movie_id), with the number of
    distinct valid rows of the pair.

    The winner is the row with the greatest (rated_at, logged_at, rating),
    which makes the merge order-independent and idempotent. Spark plans the
    distinct count in two steps: rows are first combined per (pair, row) in
    each task - re-delivered copies collapse there - and shuffled on that
    key, then combined per pair and shuffled on the pair, so the second
    exchange carries at most one partial row per pair and task.
    """
    winner = F.max(F.struct("rated_at", "logged_at", "rating"))
    distinct_rows = F.count_distinct(F.struct("rated_at", "logged_at", "rating"))
    return (valid_rows(log)
            .groupBy(*PAIR)
            .agg(winner.alias("w"), distinct_rows.alias("n_events"))
            .select(*PAIR, F.col("w.rating").alias("rating"),
                    F.col("w.rated_at").alias("rated_at"), "n_events"))


def user_activity_profile(log: DataFrame) -> DataFrame:
    """Per user: films with a current rating, distinct valid rating events,
    films re-rated, mean current rating, and first and last rating time.

    Heavy raters dominate ALS blocks and top-N exclusion lists, so this is
    the first thing to look at before tuning. Both the per-pair and the
    per-user steps combine map-side, so a very active user costs one partial
    row per task.
    """
    pairs = (valid_rows(log).groupBy(*PAIR)
             .agg(F.max(F.struct("rated_at", "logged_at", "rating")).alias("w"),
                  F.count_distinct(F.struct("rated_at", "logged_at", "rating")).alias("events"),
                  F.min("rated_at").alias("first_at")))
    return pairs.groupBy("user_id").agg(
        F.count("*").alias("n_films"),
        F.sum("events").alias("n_events"),
        F.count(F.when(F.col("events") > 1, 1)).alias("n_rerated"),
        F.avg("w.rating").alias("mean_rating"),
        F.min("first_at").alias("first_rated_at"),
        F.max("w.rated_at").alias("last_rated_at"))


def merge_events(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Add rating events (rows of the log) to ``stored`` current ratings.

    ``stored`` has user_id, movie_id, rating, rated_at and events, the pair's distinct
    ratings from the oldest to the current one. Because the current one is a maximum,
    merging rows twice, or in any order, gives the same table.
    """
    new = (events.groupBy(*PAIR)
           .agg(F.collect_set(F.struct("rated_at", "logged_at", "rating")).alias("events")))
    both = (stored.select(*PAIR, "events").unionByName(new).groupBy(*PAIR)
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("events")))).alias("events")))
    current = F.element_at("events", -1)
    return both.select(*PAIR, current["rating"].alias("rating"),
                       current["rated_at"].alias("rated_at"), "events")


def late_rows(log: DataFrame, allowance_micros: int = TWO_DAYS_MICROS) -> DataFrame:
    """Distinct valid rows that reached the log more than the allowance after
    they were given, with the delay in whole seconds."""
    d = delay_micros()
    return (clean_ratings(log)
            .where(d > F.lit(allowance_micros))
            .select(*LOG_COLUMNS,
                    F.floor(d / F.lit(1_000_000)).cast("bigint").alias("delay_seconds")))


def split_ratings(ratings: DataFrame, weights=(6, 2, 2),
                  names=("train", "validation", "test"), seed: int = 0) -> DataFrame:
    """Label each (user, movie) row with a split by hashing the pair.

    Unlike ``randomSplit`` this gives the same rows for the same seed on any
    partitioning, needs no shuffle and accepts integer weights.
    """
    if len(weights) != len(names) or min(weights) <= 0:
        raise ValueError("one positive weight per split name is required")
    b = pair_bucket(seed, sum(weights))
    label = None
    upper = 0
    for w, name in zip(weights, names):
        upper += w
        label = (F.when(b < upper, F.lit(name)) if label is None
                 else label.when(b < upper, F.lit(name)))
    return ratings.withColumn("split", label)


def movie_rating_stats(current: DataFrame, films: DataFrame) -> DataFrame:
    """Per-movie count, mean, sample deviation and count of high ratings, with
    the catalog title (null for films missing from the catalog).

    The aggregate runs partial-then-final, so a very popular movie costs one
    partial row per task before the shuffle.
    """
    stats = current.groupBy("movie_id").agg(
        F.count("rating").alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
        F.stddev_samp("rating").alias("stddev_rating"),
        F.count(F.when(F.col("rating") >= 4.0, 1)).alias("n_high"))
    titles = films.select("movie_id", "title")
    return (stats.join(titles, "movie_id", "left")
                 .select("movie_id", "title", "n_ratings", "mean_rating",
                         F.when(F.col("n_ratings") > 1, F.col("stddev_rating"))
                          .alias("stddev_rating"),
                         "n_high"))


def approx_distinct_raters(log: DataFrame, log2_registers: int = 14) -> DataFrame:
    """HyperLogLog estimate of the distinct users with a valid rating of
    each movie. The sketch merges partially per task, so a hot movie never
    gathers its users in one place; 2^14 registers keep the 5% bound at six
    standard errors. A movie with few users has a sketch of a few bytes, and a task
    holds the sketches of few movies at once, however many there are."""
    return (valid_rows(log).groupBy("movie_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(log2_registers)))
                 .alias("approx_users")))


def median_rating(current: DataFrame) -> DataFrame:
    """Lower median of each movie's current ratings.

    Valid ratings take only the ten star values, so one grouped aggregate of
    ten conditional counts per movie (combined map-side, one shuffle) gives
    the exact lower median: the smallest star whose running count reaches
    ceil(n/2). That is exact, bounded per movie and cheaper than a quantile
    sketch.
    """
    counts = [F.count(F.when(F.col("rating") == F.lit(s), 1)).alias(f"c{i}")
              for i, s in enumerate(STAR_VALUES)]
    per_movie = current.groupBy("movie_id").agg(*counts)
    n = sum((F.col(f"c{i}") for i in range(len(STAR_VALUES))), F.lit(0))
    half = F.ceil(n / F.lit(2))
    running = F.lit(0)
    median = None
    for i, s in enumerate(STAR_VALUES):
        running = running + F.col(f"c{i}")
        median = (F.when(running >= half, F.lit(s)) if median is None
                  else median.when(running >= half, F.lit(s)))
    return per_movie.where(n > 0).select("movie_id", median.alias("approx_median"))

