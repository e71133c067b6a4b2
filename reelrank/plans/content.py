"""Jobs that enrich rated films with plots and tags and rank titles by
plot similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.text import ENGLISH_STOP_WORDS
from ..operators import content as C
from ..operators import ratings as R
from ..operators import tags as TG
from ..operators import titles as TI
from ..session import new_run_dir, written
from ..sources import delimited as D
from ..sources import tables as T
from .ratings import CURRENT_RATINGS_SQL
from .titles import rated

ENRICHED_DDL = "movie_id BIGINT, title STRING, list_id BIGINT, rating INT, plot STRING"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One document per looked-up title: its latest plot (may be null)."""
    return C.latest_plot_per_title(T.lookup_responses(spark, tables_dir))


def keywords(spark: SparkSession, tables_dir: str, stop_words=None) -> DataFrame:
    return C.extract_keywords(documents(spark, tables_dir), stop_words)


def counts(spark: SparkSession, tables_dir: str, stop_words=None) -> DataFrame:
    return C.term_counts(keywords(spark, tables_dir, stop_words))


def extract_plot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.extract_plot(T.lookup_responses(spark, tables_dir))


def latest_plot_per_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents(spark, tables_dir)


def enrich(rated_rows: DataFrame, responses: DataFrame) -> DataFrame:
    """Attach the latest plot of each row's title; row count unchanged."""
    plots = written(C.latest_plot_per_title(responses).select("title", "plot"), "latest_plots")
    return rated_rows.join(plots, "title", "left").select(
        "movie_id", "title", "list_id", "rating", "plot")


def enrich_rated_plots(spark: SparkSession, tables_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Enrich the matched ratings with plots, write the UTF-8 tab-separated
    file with header and the lookup parameters, and return the rows read
    back from the file."""
    out = out_dir or new_run_dir(spark, "enrich_rated_plots")
    rows = rated(spark, tables_dir)
    TI.metadata_requests(rows).write.mode("errorifexists").parquet(f"{out}/requests")
    D.write_tsv(enrich(rows, T.lookup_responses(spark, tables_dir)), f"{out}/enriched")
    return D.read_tsv(spark, f"{out}/enriched", ENRICHED_DDL)


def word_degrees(spark: SparkSession, tables_dir: str, stop_words=None) -> DataFrame:
    return C.word_degrees(documents(spark, tables_dir), stop_words)


def extract_keywords(spark: SparkSession, tables_dir: str, stop_words=None) -> DataFrame:
    return keywords(spark, tables_dir, stop_words)


def build_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.build_vocabulary(counts(spark, tables_dir))


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts(spark, tables_dir)


def cosine_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.cosine_pairs(counts(spark, tables_dir))


def similar_titles(spark: SparkSession, tables_dir: str, q: str | None = None,
                   k: int = C.K) -> DataFrame:
    return C.similar_titles(counts(spark, tables_dir), documents(spark, tables_dir), q, k)


def similar_titles_all(spark: SparkSession, tables_dir: str, k: int = C.K) -> DataFrame:
    return C.similar_titles_all(counts(spark, tables_dir), documents(spark, tables_dir), k)


def approx_similar_pairs(spark: SparkSession, tables_dir: str,
                         threshold: float = 0.5) -> DataFrame:
    return C.approx_similar_pairs(counts(spark, tables_dir), threshold)


def tag_similar_titles(spark: SparkSession, tables_dir: str, k: int = C.K) -> DataFrame:
    """For every movie with tags, the k films whose tag documents are most
    alike by cosine of their tag-term counts (ties and zero-score fill as in
    similar_titles_all, ordered by movie_id)."""
    tags = T.movie_tags(spark, tables_dir).where("tag IS NOT NULL")
    return C.similar_titles_all(C.tag_term_counts(tags), tags.select("movie_id"), k, key="movie_id",
                                query_col="movie_id", match_col="similar_movie_id")


def recommend_by_plot(spark: SparkSession, tables_dir: str, k: int = C.K) -> DataFrame:
    """Unwatched titles whose plots resemble those of the films each list rated."""
    watched = TI.filter_watched(T.watch_lists(spark, tables_dir))
    return C.recommend_by_plot(rated(spark, tables_dir), watched, counts(spark, tables_dir), k)


def co_rated_films(spark: SparkSession, tables_dir: str, k: int = C.K) -> DataFrame:
    """Viewers also rated: the films rated most alike by the same users."""
    return C.co_rated_films(R.current_ratings(T.movie_ratings(spark, tables_dir)), k)


def join_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TG.join_tags(rated(spark, tables_dir), T.movie_tags(spark, tables_dir))


def collapse_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TG.collapse_tags(T.movie_tags(spark, tables_dir))


# --- reference SQL (DuckDB dialect, raw tables as views by name) -------------

def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


_STOPS = _sql_list(ENGLISH_STOP_WORDS)

_DOCS_SQL = """latest AS (
  SELECT title, body, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY title ORDER BY fetched_at DESC, body DESC) AS rn
    FROM lookup_responses) WHERE rn = 1),
docs AS (
  SELECT title, fetched_at,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                   AND json_type(body, '$.Plot') = 'VARCHAR'
              THEN json_extract_string(body, '$.Plot') END AS plot
  FROM latest)"""

_KEYWORDS_SQL = _DOCS_SQL + r""",
word_list AS (
  SELECT title, regexp_extract_all(lower(plot), '[\p{L}\p{N}_]+') AS ws FROM docs),
word_rows AS (
  SELECT title, unnest(ws) AS w, unnest(generate_series(1, len(ws))) AS i FROM word_list),
first_seen AS (
  SELECT title, w, min(i) AS i FROM word_rows
  WHERE w NOT IN (""" + _STOPS + r""") GROUP BY title, w),
keywords AS (
  SELECT d.title, coalesce(string_agg(f.w, ' ' ORDER BY f.i), '') AS keywords
  FROM docs d LEFT JOIN first_seen f USING (title) GROUP BY d.title),
term_list AS (
  SELECT title, regexp_extract_all(lower(keywords), '[\p{L}\p{N}_]{2,}') AS ts FROM keywords),
counts AS (
  SELECT title, term, count(*) AS n
  FROM (SELECT title, unnest(ts) AS term FROM term_list) GROUP BY title, term)"""

_COSINE_SQL = _KEYWORDS_SQL + """,
norms AS (SELECT title, sum(n * n) AS ss FROM counts GROUP BY title),
unit AS (SELECT c.title, c.term, c.n, m.ss FROM counts c JOIN norms m USING (title)),
pairs AS (
  SELECT a.title AS title_a, b.title AS title_b,
         least(CAST(sum(a.n * b.n) AS DOUBLE)
               / sqrt(CAST(max(a.ss) AS DOUBLE) * CAST(max(b.ss) AS DOUBLE)), 1.0) AS score
  FROM unit a JOIN unit b ON a.term = b.term AND a.title < b.title
  GROUP BY a.title, b.title)"""

EXTRACT_PLOT_SQL = """
SELECT title, fetched_at,
       CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                 AND json_type(body, '$.Plot') = 'VARCHAR'
            THEN json_extract_string(body, '$.Plot') END AS plot
FROM lookup_responses"""

LATEST_PLOT_PER_TITLE_SQL = "WITH " + _DOCS_SQL + """
SELECT title, plot, fetched_at FROM docs"""

EXTRACT_KEYWORDS_SQL = "WITH " + _KEYWORDS_SQL + """
SELECT title, keywords FROM keywords"""

TERM_COUNTS_SQL = "WITH " + _KEYWORDS_SQL + """
SELECT title, term, n FROM counts"""

BUILD_VOCABULARY_SQL = "WITH " + _KEYWORDS_SQL + """
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index, df
FROM (SELECT term, count(DISTINCT title) AS df FROM counts GROUP BY term)"""

WORD_DEGREES_SQL = "WITH " + _DOCS_SQL + r""",
tok_list AS (
  SELECT title, regexp_extract_all(lower(plot), '[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s]+') AS ts
  FROM docs WHERE plot IS NOT NULL),
toks AS (SELECT title, unnest(ts) AS t, unnest(generate_series(1, len(ts))) AS i
         FROM tok_list),
flagged AS (
  SELECT title, t, i,
         CASE WHEN regexp_full_match(t, '[\p{L}\p{N}_]+')
                   AND t NOT IN (""" + _STOPS + r""") THEN 0 ELSE 1 END AS brk
  FROM toks),
phrased AS (
  SELECT title, t, brk,
         sum(brk) OVER (PARTITION BY title ORDER BY i ROWS UNBOUNDED PRECEDING) AS phrase
  FROM flagged),
words AS (
  SELECT title, t, count(*) OVER (PARTITION BY title, phrase) AS len
  FROM phrased WHERE brk = 0)
SELECT title, t AS word, CAST(sum(len) AS BIGINT) AS degree FROM words GROUP BY title, t"""

COSINE_PAIRS_SQL = "WITH " + _COSINE_SQL + """
SELECT title_a, title_b, score FROM pairs WHERE score > 0"""

APPROX_SIMILAR_PAIRS_SQL = "WITH " + _COSINE_SQL + """
SELECT title_a, title_b, score FROM pairs WHERE score >= 0.5"""

SIMILAR_TITLES_ALL_SQL = "WITH " + _COSINE_SQL + """,
titles AS (SELECT DISTINCT title FROM docs),
scored AS (
  SELECT q.title AS query_title, t.title, coalesce(p1.score, p2.score, 0.0) AS score
  FROM titles q JOIN titles t ON q.title <> t.title
  LEFT JOIN pairs p1 ON p1.title_a = q.title AND p1.title_b = t.title
  LEFT JOIN pairs p2 ON p2.title_a = t.title AND p2.title_b = q.title),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_title
                               ORDER BY round(score, 6) DESC, title) AS rank
  FROM scored)
SELECT query_title, CAST(rank AS INTEGER) AS rank, title, score FROM ranked WHERE rank <= 10"""

SIMILAR_TITLES_SQL = "WITH " + _COSINE_SQL + """,
q AS (SELECT min(title) AS title FROM counts),
titles AS (SELECT DISTINCT title FROM docs),
scored AS (
  SELECT t.title, coalesce(p1.score, p2.score, 0.0) AS score
  FROM titles t CROSS JOIN q
  LEFT JOIN pairs p1 ON p1.title_a = q.title AND p1.title_b = t.title
  LEFT JOIN pairs p2 ON p2.title_a = t.title AND p2.title_b = q.title
  WHERE t.title <> q.title)
SELECT CAST(row_number() OVER (ORDER BY round(score, 6) DESC, title) AS INTEGER) AS rank,
       title, score
FROM scored ORDER BY round(score, 6) DESC, title LIMIT 10"""

_RATED_SQL = r"""catalog AS (
  SELECT movie_id, regexp_replace(title, ' \([0-9]{4}\)', '', 'g') AS match_title
  FROM films WHERE title IS NOT NULL),
watched AS (SELECT * FROM watch_lists WHERE my_rating IS DISTINCT FROM 0),
rated AS (
  SELECT min(c.movie_id) AS movie_id, w.title, w.list_id, max(w.my_rating) AS rating
  FROM watched w JOIN catalog c ON w.title = c.match_title GROUP BY w.list_id, w.title)"""

ENRICH_RATED_PLOTS_SQL = "WITH " + _DOCS_SQL + ", " + _RATED_SQL + """
SELECT r.movie_id, r.title, r.list_id, r.rating, d.plot
FROM rated r LEFT JOIN docs d ON r.title = d.title"""

JOIN_TAGS_SQL = "WITH " + _RATED_SQL + """
SELECT r.movie_id, r.title, r.list_id, r.rating, t.tag
FROM rated r JOIN movie_tags t ON r.movie_id = t.movie_id"""

RECOMMEND_BY_PLOT_SQL = "WITH " + _KEYWORDS_SQL + ", " + _RATED_SQL + """,
profile AS (SELECT r.list_id, c.term, sum(r.rating * c.n) AS n
            FROM rated r JOIN counts c USING (title) WHERE r.rating IS NOT NULL
            GROUP BY r.list_id, c.term),
list_norms AS (SELECT list_id, sum(n * n) AS ss FROM profile GROUP BY list_id),
title_norms AS (SELECT title, sum(n * n) AS ss FROM counts GROUP BY title),
dots AS (SELECT p.list_id, c.title, sum(p.n * c.n) AS dot
         FROM profile p JOIN counts c USING (term) GROUP BY p.list_id, c.title),
scored AS (
  SELECT d.list_id, d.title,
         least(CAST(dot AS DOUBLE) / sqrt(CAST(l.ss AS DOUBLE) * CAST(t.ss AS DOUBLE)), 1.0) AS score
  FROM dots d JOIN list_norms l USING (list_id) JOIN title_norms t USING (title)
  WHERE NOT EXISTS (SELECT 1 FROM watched w WHERE w.list_id = d.list_id AND w.title = d.title)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY list_id ORDER BY round(score, 6) DESC, title) AS rank
  FROM scored WHERE score > 0)
SELECT list_id, CAST(rank AS INTEGER) AS rank, title, score FROM ranked WHERE rank <= 10"""

CO_RATED_FILMS_SQL = "WITH current AS (" + CURRENT_RATINGS_SQL + """),
norms AS (SELECT movie_id, sum(rating * rating) AS ss FROM current GROUP BY movie_id),
pairs AS (
  SELECT a.movie_id, b.movie_id AS similar_movie_id, count(*) AS n_common,
         sum(a.rating * b.rating) AS dot
  FROM current a JOIN current b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
  GROUP BY a.movie_id, b.movie_id),
scored AS (
  SELECT p.*, least(dot / sqrt(x.ss * y.ss), 1.0) AS score
  FROM pairs p JOIN norms x ON x.movie_id = p.movie_id
  JOIN norms y ON y.movie_id = p.similar_movie_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY movie_id
                               ORDER BY round(score, 6) DESC, similar_movie_id) AS rank
  FROM scored)
SELECT movie_id, CAST(rank AS INTEGER) AS rank, similar_movie_id, n_common, score
FROM ranked WHERE rank <= 10"""

COLLAPSE_TAGS_SQL = """
SELECT movie_id, count(*) AS n_tags,
       string_agg(tag, ' ' ORDER BY tagged_at, user_id, tag) AS tags
FROM movie_tags WHERE tag IS NOT NULL GROUP BY movie_id"""

TAG_SIMILAR_TITLES_SQL = r"""WITH tagged AS (
  SELECT movie_id, regexp_extract_all(lower(tag), '[\p{L}\p{N}_]{2,}') AS ts
  FROM movie_tags WHERE tag IS NOT NULL),
counts AS (
  SELECT movie_id, term, count(*) AS n
  FROM (SELECT movie_id, unnest(ts) AS term FROM tagged)
  WHERE term NOT IN (""" + _STOPS + r""") GROUP BY movie_id, term),
norms AS (SELECT movie_id, sum(n * n) AS ss FROM counts GROUP BY movie_id),
unit AS (SELECT c.movie_id, c.term, c.n, m.ss FROM counts c JOIN norms m USING (movie_id)),
pairs AS (
  SELECT a.movie_id AS a, b.movie_id AS b,
         least(CAST(sum(a.n * b.n) AS DOUBLE)
               / sqrt(CAST(max(a.ss) AS DOUBLE) * CAST(max(b.ss) AS DOUBLE)), 1.0) AS score
  FROM unit a JOIN unit b ON a.term = b.term AND a.movie_id < b.movie_id
  GROUP BY a.movie_id, b.movie_id),
films AS (SELECT DISTINCT movie_id FROM tagged),
scored AS (
  SELECT q.movie_id, t.movie_id AS similar_movie_id,
         coalesce(p1.score, p2.score, 0.0) AS score
  FROM films q JOIN films t ON q.movie_id <> t.movie_id
  LEFT JOIN pairs p1 ON p1.a = q.movie_id AND p1.b = t.movie_id
  LEFT JOIN pairs p2 ON p2.a = t.movie_id AND p2.b = q.movie_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY movie_id
                               ORDER BY round(score, 6) DESC, similar_movie_id) AS rank
  FROM scored)
SELECT movie_id, CAST(rank AS INTEGER) AS rank, similar_movie_id, score
FROM ranked WHERE rank <= 10"""
