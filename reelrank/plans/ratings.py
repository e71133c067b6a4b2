"""Jobs over the public rating log: cleaning, current ratings and statistics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ratings as R
from ..operators.profile import profile_columns as _profile
from ..operators.titles import attach_titles
from ..session import new_run_dir
from ..sources import delimited as D
from ..sources import tables as T
from ..sources.rater_sketches import add_raters, between, count_raters, read_sketches
from ..sources.rating_table import merge_log, read_current


def current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current ratings (user_id, movie_id, rating, rated_at, n_events)."""
    return R.current_ratings(T.movie_ratings(spark, tables_dir))


def ingest_ratings(spark: SparkSession, tables_dir: str,
                   out_dir: str | None = None) -> DataFrame:
    """Validate the log, write distinct valid rows as the ratings table and
    invalid rows with their reason as the quarantine; return the clean table.
    """
    log = T.movie_ratings(spark, tables_dir)
    out = out_dir or new_run_dir(spark, "ingest_ratings")
    R.clean_ratings(log).write.mode("errorifexists").parquet(f"{out}/ratings")
    R.rating_rejects(log).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/ratings")


def rating_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.rating_rejects(T.movie_ratings(spark, tables_dir))


def current_ratings(spark: SparkSession, tables_dir: str,
                    table_dir: str | None = None) -> DataFrame:
    """Merge the log into the stored current-ratings table and return the table.

    ``table_dir`` is a new table by default. Merging the same log again changes nothing.
    """
    table = table_dir or new_run_dir(spark, "current_ratings")
    merge_log(T.movie_ratings(spark, tables_dir), table)
    return read_current(spark, table)


def ratings_from_csv(spark: SparkSession, ratings_path: str, films_path: str) -> DataFrame:
    """Current ratings with film titles, from a rating log and a catalog that come as
    header CSV files. Title is null where the catalog lacks the film or its title."""
    log = D.read_csv(spark, ratings_path, T.RATINGS_DDL, line_breaks=False)
    films = D.read_csv(spark, films_path, "movie_id BIGINT, title STRING")
    return attach_titles(R.current_ratings(log), films).select(
        "user_id", "movie_id", "rating", "title")


def late_rating_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.late_rows(T.movie_ratings(spark, tables_dir))


def movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.movie_rating_stats(current(spark, tables_dir).select("movie_id", "rating"),
                                T.films(spark, tables_dir))


def approx_distinct_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.approx_distinct_raters(T.movie_ratings(spark, tables_dir))


def recent_raters(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """About how many users rated each film in the log's last 30 days, in its last 365
    and ever, to tell films on the rise from old favourites.

    The log is added to the stored day sketches in ``table_dir``, a new table by default,
    and the counts are answered from those alone.
    """
    table = table_dir or new_run_dir(spark, "rater_sketches")
    add_raters(T.movie_ratings(spark, tables_dir), table)
    sketches = read_sketches(spark, table)
    last = sketches.agg(F.max("day")).first()[0]

    def days(n: int):
        return between(last and last - timedelta(days=n - 1), last)
    return count_raters(sketches, last_30_days=days(30), last_365_days=days(365), ever=F.lit(True))


def approx_median_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.median_rating(current(spark, tables_dir).select("movie_id", "rating"))


def user_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.user_activity_profile(T.movie_ratings(spark, tables_dir))


def split_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = current(spark, tables_dir).select("user_id", "movie_id", "rating")
    return R.split_ratings(cur, (6, 2, 2), ("train", "validation", "test"), seed=0)


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and non-null counts of every column of the six raw tables."""
    out = None
    for name in T.RAW_TABLES:
        one = _profile(T.read_table(spark, tables_dir, name), name)
        out = one if out is None else out.unionByName(one)
    return out


# --- reference SQL (DuckDB dialect, raw tables as views by name) -------------

_VALID_SQL = """valid AS (
  SELECT user_id, movie_id, rating, rated_at, logged_at FROM movie_ratings
  WHERE movie_id IS NOT NULL AND rated_at IS NOT NULL
    AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0))"""

_CURRENT_SQL = _VALID_SQL + """,
distinct_valid AS (SELECT DISTINCT * FROM valid),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY rated_at DESC, logged_at DESC, rating DESC) AS rn,
         count(*) OVER (PARTITION BY user_id, movie_id) AS n_events
  FROM distinct_valid),
current AS (SELECT user_id, movie_id, rating, rated_at, n_events FROM ranked WHERE rn = 1)"""

CURRENT_RATINGS_SQL = "WITH " + _CURRENT_SQL + """
SELECT user_id, movie_id, rating, rated_at, n_events FROM current"""

INGEST_RATINGS_SQL = "WITH " + _VALID_SQL + """
SELECT DISTINCT user_id, movie_id, rating, rated_at, logged_at FROM valid"""

RATING_REJECTS_SQL = """
SELECT * FROM (
  SELECT user_id, movie_id, rating, rated_at, logged_at,
         CASE WHEN movie_id IS NULL THEN 'missing_movie'
              WHEN rating IS NULL THEN 'missing_rating'
              WHEN rated_at IS NULL THEN 'missing_time'
              WHEN rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
                THEN 'rating_out_of_range' END AS reason
  FROM movie_ratings) WHERE reason IS NOT NULL"""

LATE_RATING_ROWS_SQL = "WITH " + _VALID_SQL + """
SELECT DISTINCT user_id, movie_id, rating, rated_at, logged_at,
       CAST(floor((epoch_us(logged_at) - epoch_us(rated_at)) / 1000000) AS BIGINT)
         AS delay_seconds
FROM valid WHERE epoch_us(logged_at) - epoch_us(rated_at) > 172800000000"""

SPLIT_RATINGS_SQL = "WITH " + _CURRENT_SQL + """,
hashed AS (
  SELECT user_id, movie_id, rating,
         CAST(('0x' || substr(md5('0:' || CAST(user_id AS VARCHAR) || ':'
                                  || CAST(movie_id AS VARCHAR)), 1, 8)) AS BIGINT) % 10 AS b
  FROM current)
SELECT user_id, movie_id, rating,
       CASE WHEN b < 6 THEN 'train' WHEN b < 8 THEN 'validation' ELSE 'test' END AS split
FROM hashed"""

MOVIE_RATING_STATS_SQL = "WITH " + _CURRENT_SQL + """
SELECT c.movie_id, f.title, count(*) AS n_ratings, avg(c.rating) AS mean_rating,
       stddev_samp(c.rating) AS stddev_rating,
       count(*) FILTER (WHERE c.rating >= 4.0) AS n_high
FROM current c LEFT JOIN films f ON c.movie_id = f.movie_id
GROUP BY c.movie_id, f.title"""

APPROX_MEDIAN_RATING_SQL = "WITH " + _CURRENT_SQL + """,
ordered AS (
  SELECT movie_id, rating,
         row_number() OVER (PARTITION BY movie_id ORDER BY rating) AS p,
         count(*) OVER (PARTITION BY movie_id) AS n
  FROM current)
SELECT movie_id, rating AS approx_median FROM ordered WHERE p = CAST(ceil(n / 2.0) AS BIGINT)"""


def _profile_sql() -> str:
    from ..sources.tables import RAW_TABLES
    parts = [f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
             f"count(*) AS n_rows, count({c}) AS non_null FROM {t}"
             for t, cols in RAW_TABLES.items() for c in cols]
    return "\nUNION ALL ".join(parts)


PROFILE_COLUMNS_SQL = _profile_sql()

STREAM_CURRENT_RATINGS_SQL = "WITH " + _CURRENT_SQL + """
SELECT user_id, movie_id, rating, rated_at FROM current"""

STREAM_DAILY_MOVIE_COUNTS_SQL = "WITH " + _VALID_SQL + """
SELECT movie_id,
       DATE '1970-01-01' + CAST(floor(epoch_us(rated_at) / 86400000000) AS INTEGER) AS day,
       count(*) AS n_ratings, avg(rating) AS mean_rating
FROM (SELECT DISTINCT * FROM valid)
WHERE epoch_us(logged_at) - epoch_us(rated_at) <= 172800000000
GROUP BY 1, 2"""

USER_ACTIVITY_PROFILE_SQL = "WITH " + _CURRENT_SQL + """,
firsts AS (SELECT user_id, min(rated_at) AS first_rated_at FROM valid GROUP BY user_id)
SELECT c.user_id, count(*) AS n_films, sum(c.n_events) AS n_events,
       count(*) FILTER (WHERE c.n_events > 1) AS n_rerated, avg(c.rating) AS mean_rating,
       min(f.first_rated_at) AS first_rated_at, max(c.rated_at) AS last_rated_at
FROM current c JOIN firsts f USING (user_id) GROUP BY c.user_id"""
