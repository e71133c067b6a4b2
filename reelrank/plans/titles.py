"""Jobs that turn title-keyed watch lists into catalog ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import titles as TI
from ..operators.linkage import recover_titles
from ..session import new_run_dir
from ..sources import delimited as D
from ..sources import tables as T

DEFAULT_TITLE = "Meridian of Glass"
RATED_DDL = "movie_id BIGINT, title STRING, list_id BIGINT, rating INT"
RATED_IDS_DDL = "movie_id BIGINT, list_id BIGINT, rating INT"


def rated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TI.prepare_title_ratings(T.watch_lists(spark, tables_dir), T.films(spark, tables_dir))


def prepare_title_ratings(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Match every list to the catalog, write the rows as CSV with titles (folder
    ``with_title``) and without (``ids_only``), and return what the first then holds.

    A rerun replaces earlier output; ``read_newest_csv`` reads either folder.
    """
    out = out_dir or new_run_dir(spark, "prepare_title_ratings")
    rows = rated(spark, tables_dir)
    D.replace_csv(rows.select("movie_id", "title", "list_id", "rating"), f"{out}/with_title")
    D.replace_csv(rows.select("movie_id", "list_id", "rating"), f"{out}/ids_only")
    return D.read_newest_csv(spark, f"{out}/with_title", RATED_DDL)


def filter_watched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TI.filter_watched(T.watch_lists(spark, tables_dir))


def strip_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TI.strip_year(T.films(spark, tables_dir))


def match_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TI.match_titles(T.watch_lists(spark, tables_dir), T.films(spark, tables_dir))


def duplicate_title_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    joined = match_titles(spark, tables_dir)
    return TI.duplicate_title_matches(joined).select(
        "movie_id", "title", "list_id", "rating", F.col("ord").cast("int"))


def unmatched_watched_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TI.unmatched_watched_titles(T.watch_lists(spark, tables_dir),
                                       T.films(spark, tables_dir))


def suggest_title_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films that unmatched watched titles most likely mean."""
    return TI.suggest_title_matches(T.watch_lists(spark, tables_dir), T.films(spark, tables_dir))


def recover_misremembered_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films that unmatched watched titles mean although words are misspelt, missing,
    added or in another order, each with the probability that it is the right one."""
    return recover_titles(T.watch_lists(spark, tables_dir), T.films(spark, tables_dir))


def title_match_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TI.title_match_summary(T.watch_lists(spark, tables_dir), T.films(spark, tables_dir))


def lookup_title(spark: SparkSession, tables_dir: str,
                 title: str | None = DEFAULT_TITLE) -> DataFrame:
    return TI.lookup_title(T.films(spark, tables_dir), title)


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TI.rating_histogram(T.watch_lists(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return TI.preview_rows(T.films(spark, tables_dir), n)


def catalog_csv_roundtrip(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Write the catalog as header CSV, replacing what an earlier run wrote, and read it
    back with its schema."""
    out = out_dir or new_run_dir(spark, "catalog_csv")
    D.replace_csv(T.films(spark, tables_dir), out)
    return D.read_newest_csv(spark, out, "movie_id BIGINT, title STRING, genres STRING")


def metadata_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TI.metadata_requests(rated(spark, tables_dir))


# --- reference SQL (DuckDB dialect, raw tables as views by name) -------------

_MATCHED_SQL = r"""catalog AS (
  SELECT movie_id, regexp_replace(title, ' \([0-9]{4}\)', '', 'g') AS match_title
  FROM films WHERE title IS NOT NULL),
watched AS (SELECT * FROM watch_lists WHERE my_rating IS DISTINCT FROM 0),
joined AS (
  SELECT c.movie_id, w.title, w.list_id, w.my_rating AS rating
  FROM watched w JOIN catalog c ON w.title = c.match_title)"""

MATCH_TITLES_SQL = "WITH " + _MATCHED_SQL + """
SELECT movie_id, title, list_id, rating FROM joined"""

PREPARE_TITLE_RATINGS_SQL = "WITH " + _MATCHED_SQL + """
SELECT min(movie_id) AS movie_id, title, list_id, max(rating) AS rating
FROM joined GROUP BY list_id, title"""

DUPLICATE_TITLE_MATCHES_SQL = "WITH " + _MATCHED_SQL + """
SELECT * FROM (
  SELECT movie_id, title, list_id, rating,
         CAST(row_number() OVER (PARTITION BY list_id, title
                                 ORDER BY movie_id, rating DESC NULLS LAST) AS INTEGER) AS ord
  FROM joined) WHERE ord >= 2"""

UNMATCHED_WATCHED_TITLES_SQL = "WITH " + _MATCHED_SQL + """
SELECT list_id, title, count(*) AS n_entries FROM watched w
WHERE w.title IS NULL OR NOT EXISTS (SELECT 1 FROM catalog c WHERE c.match_title = w.title)
GROUP BY list_id, title"""

_FOLDED = r"""regexp_replace(trim(regexp_replace(lower({}), ' +', ' ', 'g'), ' '),
                       '^(.*), (the|an|a)$', '\2 \1', 's')"""

SUGGEST_TITLE_MATCHES_SQL = "WITH " + _MATCHED_SQL + f""",
unmatched AS (
  SELECT list_id, title, max(my_rating) AS rating, {_FOLDED.format("title")} AS typed
  FROM watched w WHERE title IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM catalog c WHERE c.match_title = w.title)
  GROUP BY list_id, title),
named AS (SELECT movie_id, {_FOLDED.format("match_title")} AS named FROM catalog),
sized AS (
  SELECT u.*, n.*, greatest(length(typed), length(named)) AS size
  FROM unmatched u JOIN named n ON abs(length(typed) - length(named)) <= 1),
near AS (  -- alike before and after one character (levenshtein() would count bytes)
  SELECT *, CASE WHEN typed = named THEN 0 ELSE 1 END AS distance FROM sized
  WHERE typed = named OR len(list_filter(range(size), lambda i:
    left(typed, i) = left(named, i)
    AND right(typed, size - 1 - i) = right(named, size - 1 - i))) > 0)
SELECT list_id, n.title, rating, n.movie_id, f.title AS film_title, CAST(distance AS INTEGER) AS distance
FROM (SELECT *, row_number() OVER (PARTITION BY list_id, title ORDER BY distance, movie_id) AS rn
      FROM near) n
JOIN films f ON f.movie_id = n.movie_id WHERE rn = 1"""

TITLE_MATCH_SUMMARY_SQL = "WITH " + _MATCHED_SQL + """,
per_title AS (SELECT list_id, title, count(*) AS rows, count(DISTINCT movie_id) AS films
              FROM joined GROUP BY list_id, title),
per_list AS (SELECT list_id, sum(rows) AS n_joined, count(*) AS n_titles,
                    count(*) FILTER (WHERE films > 1) AS n_ambiguous
             FROM per_title GROUP BY list_id),
entries AS (SELECT list_id, count(*) AS n_entries,
                   count(*) FILTER (WHERE my_rating IS DISTINCT FROM 0) AS n_watched
            FROM watch_lists GROUP BY list_id)
SELECT e.list_id, e.n_entries, e.n_watched,
       CAST(coalesce(p.n_joined, 0) AS BIGINT) AS n_joined,
       CAST(coalesce(p.n_titles, 0) AS BIGINT) AS n_titles,
       CAST(coalesce(p.n_ambiguous, 0) AS BIGINT) AS n_ambiguous
FROM entries e LEFT JOIN per_list p USING (list_id)"""

FILTER_WATCHED_SQL = """
SELECT list_id, title, my_rating FROM watch_lists WHERE my_rating IS DISTINCT FROM 0"""

STRIP_YEAR_SQL = r"""
SELECT movie_id, title, regexp_replace(title, ' \([0-9]{4}\)', '', 'g') AS match_title
FROM films"""

LOOKUP_TITLE_SQL = r"""
SELECT * FROM (
  SELECT movie_id, title, regexp_replace(title, ' \([0-9]{4}\)', '', 'g') AS match_title
  FROM films) WHERE match_title = 'Meridian of Glass'"""

RATING_HISTOGRAM_SQL = """
SELECT my_rating, count(*) AS n_entries, count(DISTINCT list_id) AS n_lists
FROM watch_lists GROUP BY my_rating"""

PREVIEW_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY movie_id) AS INTEGER) AS pos, movie_id, title, genres
FROM films ORDER BY movie_id LIMIT 5"""

CATALOG_CSV_ROUNDTRIP_SQL = "SELECT movie_id, title, genres FROM films"
