"""Matching title-keyed watch lists to the catalog.

A watch list names films the way a person types them ("The Harbor"); the
catalog writes "Harbor, The (1990)". Matching is exact on the catalog title
with its ' (dddd)' years removed, as the lists were built that way; the
diagnostics in this module show what that rule leaves unmatched or
ambiguous.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import fold_title, match_title
from ..session import written

NOT_WATCHED = 0


def filter_watched(lists: DataFrame, sentinel: int = NOT_WATCHED) -> DataFrame:
    """Entries the person has watched: rating not ``sentinel``; a missing
    rating counts as watched."""
    return lists.where(~F.col("my_rating").eqNullSafe(F.lit(sentinel)))


def strip_year(films: DataFrame) -> DataFrame:
    """Each movie with its match title (years written ' (dddd)' removed)."""
    return films.select("movie_id", "title",
                        match_title(F.col("title")).alias("match_title"))


def lookup_title(films: DataFrame, title: str | None) -> DataFrame:
    """Films whose match title equals ``title`` exactly."""
    matched = strip_year(films)
    if title is None:
        return matched.where(F.lit(False))
    return matched.where(F.col("match_title") == F.lit(title))


def match_titles(lists: DataFrame, films: DataFrame) -> DataFrame:
    """Every (watched entry, movie) pair with equal title and match title.

    An entry fans out to every namesake; null titles never match. The
    catalog side is keyed by match title, so the equi-join is a plain hash or
    broadcast join chosen by the planner from the catalog's actual size.
    """
    catalog = strip_year(films).where(F.col("match_title").isNotNull())
    watched = filter_watched(lists).where(F.col("title").isNotNull())
    return (watched.join(catalog.select("movie_id", "match_title"),
                         watched["title"] == catalog["match_title"], "inner")
                   .select("movie_id", "title", "list_id",
                           F.col("my_rating").alias("rating")))


def prepare_title_ratings(lists: DataFrame, films: DataFrame) -> DataFrame:
    """One rating per (list_id, title): the namesake with the smallest
    movie_id, rated with the greatest rating the list gives that title.

    A grouped aggregate (partial, then final) instead of a window: a hot
    title costs one partial row per task.
    """
    joined = match_titles(lists, films)
    return (joined.groupBy("list_id", "title")
                  .agg(F.min("movie_id").alias("movie_id"),
                       F.max("rating").alias("rating"))
                  .select("movie_id", "title", "list_id", "rating"))


def duplicate_title_matches(joined: DataFrame) -> DataFrame:
    """Joined rows beyond the first of each (list_id, title), with their
    1-based position by movie_id, then rating descending, nulls last."""
    w = Window.partitionBy("list_id", "title").orderBy(
        F.col("movie_id").asc(), F.col("rating").desc_nulls_last())
    return (joined.withColumn("ord", F.row_number().over(w))
                  .where(F.col("ord") >= 2))


def unmatched_watched_titles(lists: DataFrame, films: DataFrame) -> DataFrame:
    """Watched entries whose title is null or equals no match title, counted
    per (list_id, title).

    Entries are counted before they meet the catalog, and no step after that needs
    them by title, so a title that very many lists hold is split over tasks.
    """
    catalog = strip_year(films).where(F.col("match_title").isNotNull())
    watched = filter_watched(lists).groupBy("list_id", "title").agg(F.count("*").alias("n_entries"))
    return (watched.join(catalog.select(F.col("match_title").alias("title")), "title", "left_anti")
            .select("list_id", "title", "n_entries"))


def one_edit_keys(text: Column) -> Column:
    """Hashes of ``text`` and of all texts made by leaving out one character.

    Two texts at most one edit apart have a key in common.
    """
    shorter = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.xxhash64(
        F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))))
    return F.array_distinct(F.concat(
        F.array(F.xxhash64(text)), F.when(F.length(text) > 0, shorter).otherwise(F.array())))


def suggest_title_matches(lists: DataFrame, films: DataFrame) -> DataFrame:
    """For unmatched watched titles: the film whose folded title is nearest, at most
    one edit away (ties: smaller movie_id), with the list's greatest rating.

    Each distinct folded text is compared once, and only with texts that share a key
    of :func:`one_edit_keys`, so common titles and common words cost nothing extra.
    """
    catalog = strip_year(films).where(F.col("match_title").isNotNull())
    unmatched = (filter_watched(lists).where(F.col("title").isNotNull())
                 .join(catalog.select(F.col("match_title").alias("title")), "title", "left_anti")
                 .groupBy("list_id", "title").agg(F.max("my_rating").alias("rating"))
                 .withColumn("typed", fold_title(F.col("title"))))
    named = (catalog.groupBy(fold_title(F.col("match_title")).alias("named"))
             .agg(F.min(F.struct("movie_id", "title")).alias("film")))
    near = (unmatched.select("typed").distinct()
            .withColumn("key", F.explode(one_edit_keys(F.col("typed"))))
            .join(named.withColumn("key", F.explode(one_edit_keys(F.col("named")))), "key")
            .withColumn("distance", F.levenshtein("typed", "named"))
            .where(F.col("distance") <= 1)
            .groupBy("typed").agg(F.min(F.struct("distance", "film")).alias("best")))
    return (unmatched.join(written(near, "near_titles"), "typed")
            .select("list_id", "title", "rating", F.col("best.film.movie_id").alias("movie_id"),
                    F.col("best.film.title").alias("film_title"),
                    F.col("best.distance").cast("int").alias("distance")))


def unwatched_titles(lists: DataFrame, films: DataFrame) -> DataFrame:
    """list_id, title, movie_id of the titles that a list only marks as not watched
    yet, for those in the catalog (the namesake with the smallest movie_id)."""
    catalog = strip_year(films).select("movie_id", "match_title")
    return (lists.join(catalog, lists["title"] == catalog["match_title"])
            .groupBy("list_id", "title")
            .agg(F.min("movie_id").alias("movie_id"),
                 F.bool_and(F.col("my_rating").eqNullSafe(F.lit(NOT_WATCHED))).alias("unwatched"))
            .where("unwatched").drop("unwatched"))


def title_match_summary(lists: DataFrame, films: DataFrame) -> DataFrame:
    """Per list: entries, watched entries, joined rows, distinct joined titles
    and titles matching more than one movie."""
    entries = lists.groupBy("list_id").agg(
        F.count("*").alias("n_entries"),
        F.count(F.when(~F.col("my_rating").eqNullSafe(F.lit(NOT_WATCHED)), 1))
         .alias("n_watched"))
    per_title = (match_titles(lists, films)
                 .groupBy("list_id", "title")
                 .agg(F.count("*").alias("rows"),
                      F.count_distinct("movie_id").alias("films")))
    joined = per_title.groupBy("list_id").agg(
        F.sum("rows").alias("n_joined"),
        F.count("*").alias("n_titles"),
        F.count(F.when(F.col("films") > 1, 1)).alias("n_ambiguous"))
    return (entries.join(joined, "list_id", "left")
                   .select("list_id", "n_entries", "n_watched",
                           *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                             for c in ("n_joined", "n_titles", "n_ambiguous")]))


def rating_histogram(lists: DataFrame) -> DataFrame:
    """Entries and distinct lists at each personal rating, null included."""
    return lists.groupBy("my_rating").agg(
        F.count("*").alias("n_entries"),
        F.count_distinct("list_id").alias("n_lists"))


def preview_rows(films: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` catalog rows with the smallest movie_id, numbered 1..n.

    ``orderBy(...).limit(n)`` plans as a top-k (TakeOrderedAndProject): each
    task keeps n rows, so no full sort happens.
    """
    top = films.orderBy("movie_id").limit(n)
    w = Window.orderBy("movie_id")
    return top.select(F.row_number().over(w).cast("int").alias("pos"),
                      "movie_id", "title", "genres")


def attach_titles(results: DataFrame, films: DataFrame) -> DataFrame:
    """Add the catalog title to result rows keyed by movie_id; rows whose
    movie is missing from the catalog keep a null title."""
    return results.join(films.select("movie_id", "title"), "movie_id", "left")


def metadata_requests(rated: DataFrame) -> DataFrame:
    """One lookup parameter per distinct title, form-encoded exactly once."""
    from ..functions.text import form_encode
    return (rated.select("title").distinct()
                 .select("title", form_encode(F.col("title")).alias("param")))
