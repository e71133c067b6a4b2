"""Jobs that train, tune, store and apply ALS models on current ratings."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import als as A
from ..operators import ratings as R
from ..operators import titles as TI
from ..operators.vectors import nearest, top_matches
from ..operators.indexing import global_index, rank_within
from ..operators.resampling import rmse_intervals
from ..session import new_run_dir, written
from ..sources import tables as T
from ..operators.titles import attach_titles
from .titles import rated

_log = logging.getLogger(__name__)

RANKS = (4, 8, 12)
NEW_USER = 0
PERSONAL_SCALE = 0.5


def _current(spark, tables_dir) -> DataFrame:
    return R.current_ratings(T.movie_ratings(spark, tables_dir)) \
            .select("user_id", "movie_id", "rating")


def tuning_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 6:2:2 split of current ratings, stored: every fit and score of a sweep
    reads it, so it is computed once."""
    return written(R.split_ratings(_current(spark, tables_dir)), "tuning_split")


def _part(split: DataFrame, name: str) -> DataFrame:
    return split.where(F.col("split") == name).drop("split")


def train_als(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user and movie vector of a rank-10 model on current ratings."""
    return A.factor_table(A.fit_als(written(_current(spark, tables_dir), "current_ratings"), rank=10))


def _validation_scores(split: DataFrame, rank: int, which: str = "validation"):
    fitted = A.fit_als(_part(split, "train"), rank=rank)
    return fitted, A.predict(fitted, _part(split, which), "drop")


def predict_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = tuning_split(spark, tables_dir)
    _, scored = _validation_scores(split, 8)
    return scored.select("user_id", "movie_id", "rating", "prediction")


def holdout_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = tuning_split(spark, tables_dir)
    _, scored = _validation_scores(split, 8)
    n_all = _part(split, "validation").count()
    err = A.rmse(scored).first()
    return spark.createDataFrame(
        [(int(err["n"]), int(n_all - err["n"]), err["rmse"])],
        "n_scored bigint, n_dropped bigint, rmse double")


def sweep(split: DataFrame, ranks=RANKS):
    """Fit each rank on 'train' and score 'validation'; return the rows
    (rank, n_scored, rmse) and the fitted models by rank."""
    rows, models = [], {}
    for rank in ranks:
        fitted, scored = _validation_scores(split, rank)
        err = A.rmse(scored).first()
        rows.append((rank, int(err["n"]), err["rmse"]))
        models[rank] = fitted
    return rows, models


def sweep_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, _ = sweep(tuning_split(spark, tables_dir))
    return spark.createDataFrame(rows, "rank int, n_scored bigint, rmse double")


def best_rank(rows) -> tuple[int, float] | None:
    """Lowest finite error; the earlier candidate wins a tie."""
    finite = [(r, e) for r, _, e in rows if e is not None and e == e]
    if not finite:
        return None
    return min(finite, key=lambda t: t[1])


def tune_als_ranks(spark: SparkSession, tables_dir: str,
                   out_dir: str | None = None) -> DataFrame:
    """Pick the rank by validation error, refit it on 'train' and report its test error.

    The validation error of every rank is written as the table ``rank_errors``
    (rank, n_scored, rmse) under ``out_dir``, a fresh folder by default.
    """
    split = tuning_split(spark, tables_dir)
    rows, _ = sweep(split)
    out = out_dir or new_run_dir(spark, "tune_als_ranks")
    spark.createDataFrame(rows, "rank int, n_scored bigint, rmse double") \
        .write.parquet(f"{out}/rank_errors")
    chosen = best_rank(rows)
    if chosen is None:
        raise ValueError("no rank gave a finite validation error")
    rank, val_rmse = chosen
    n_val = next(n for r, n, _ in rows if r == rank)
    refitted = A.fit_als(_part(split, "train"), rank=rank)
    test = A.rmse(A.predict(refitted, _part(split, "test"), "drop")).first()
    return spark.createDataFrame(
        [(rank, val_rmse, test["rmse"], n_val, int(test["n"]))],
        "best_rank int, validation_rmse double, test_rmse double, "
        "n_validation bigint, n_test bigint")


def rank_error_intervals(spark: SparkSession, tables_dir: str,
                         ranks: tuple[int, ...] = RANKS) -> DataFrame:
    """How far the validation errors of the ranks can be told apart.

    For each rank: n_scored, rmse, its 95% interval (low, high) and best_share, how often
    the rank would be chosen on other pairs of the same kind. Where no rank's share
    stands out, the smallest rank does as well as the best and is cheaper.
    """
    split = tuning_split(spark, tables_dir)
    scored = [_validation_scores(split, rank)[1].withColumn("rank", F.lit(rank)) for rank in ranks]
    return rmse_intervals(written(reduce(DataFrame.unionByName, scored), "validation_scores"),
                          "rank", ["user_id", "movie_id"])


def final_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 7:3 split of current ratings into 'train' and 'test', stored."""
    return written(R.split_ratings(_current(spark, tables_dir), (7, 3), ("train", "test"), seed=0), "final_split")


def train_full_model(spark: SparkSession, tables_dir: str, rank: int = 8,
                     model_dir: str | None = None, overwrite: bool = False) -> DataFrame:
    """Fit ``rank`` on 70% of current ratings, save, reload, and score the
    held-out 30% with the reloaded model.

    All held-out rows, also those that the model can't score, are kept as the
    table ``held_out`` beside the model. An existing model is refused unless
    ``overwrite`` is requested.
    """
    split = final_split(spark, tables_dir)
    fitted = A.fit_als(_part(split, "train"), rank=rank)
    path = model_dir or new_run_dir(spark, "als_model")
    A.save_model(fitted, path, overwrite)
    _part(split, "test").write.mode("overwrite" if overwrite else "errorifexists") \
        .parquet(f"{path}/held_out")
    reloaded = A.load_model(spark, path)
    return A.predict(reloaded, _part(split, "test"), "drop").select(
        "user_id", "movie_id", "rating", "prediction")


# --- the new user ------------------------------------------------------------

def default_list(spark: SparkSession, tables_dir: str) -> int:
    return T.watch_lists(spark, tables_dir).agg(F.min("list_id")).first()[0]


def personal_rows(spark: SparkSession, tables_dir: str, list_id: int | None = None):
    lid = default_list(spark, tables_dir) if list_id is None else list_id
    return rated(spark, tables_dir).where(F.col("list_id") == F.lit(lid))


def append_personal(current: DataFrame, personal: DataFrame,
                    user_id: int = NEW_USER, scale: float = PERSONAL_SCALE) -> DataFrame:
    """Current ratings plus the list's rows as user ``user_id``, rescaled.

    Refuses a user id that already has a current rating.
    """
    if not current.where(F.col("user_id") == F.lit(user_id)).isEmpty():
        raise ValueError(f"user id {user_id} already has ratings")
    new = (personal.where(F.col("rating").isNotNull())
           .select(F.lit(user_id).cast("bigint").alias("user_id"), "movie_id",
                   (F.col("rating").cast("double") * F.lit(scale)).alias("rating"),
                   F.lit("personal").alias("source")))
    return (current.select("user_id", "movie_id", "rating", F.lit("public").alias("source"))
            .unionByName(new))


def append_personal_ratings(spark: SparkSession, tables_dir: str,
                            list_id: int | None = None) -> DataFrame:
    return append_personal(_current(spark, tables_dir),
                           personal_rows(spark, tables_dir, list_id))


def retrain(spark: SparkSession, tables_dir: str, list_id: int | None = None,
            rank: int = 8) -> tuple[A.Fitted, DataFrame]:
    rows = written(append_personal_ratings(spark, tables_dir, list_id), "ratings_with_list")
    return A.fit_als(rows.select("user_id", "movie_id", "rating"), rank=rank), rows


def retrain_with_new_user(spark: SparkSession, tables_dir: str,
                          list_id: int | None = None) -> DataFrame:
    fitted, _ = retrain(spark, tables_dir, list_id)
    return A.factor_table(fitted)


def unrated_items(spark: SparkSession, tables_dir: str, list_id: int | None = None,
                  user_id: int = NEW_USER) -> DataFrame:
    """Catalog films the list did not match: the new user's candidates."""
    matched = personal_rows(spark, tables_dir, list_id).select("movie_id")
    return (T.films(spark, tables_dir).select("movie_id")
            .join(matched, "movie_id", "left_anti")
            .select(F.lit(user_id).cast("bigint").alias("user_id"), "movie_id"))


def recommend_unseen_for_user(spark: SparkSession, tables_dir: str,
                              list_id: int | None = None, n: int = 10) -> DataFrame:
    """Ten unseen catalog films for the list's owner from a refitted model.

    The user's factor vector is applied to the candidates' item vectors by
    an equi-join on movie_id, and the result is cut with a top-k.
    """
    fitted, _ = retrain(spark, tables_dir, list_id)
    candidates = unrated_items(spark, tables_dir, list_id)
    scored = A.score_for_user(fitted, NEW_USER, candidates)
    top = scored.orderBy(F.col("prediction").desc(), F.col("movie_id").asc()).limit(n)
    w = Window.orderBy(F.col("prediction").desc(), F.col("movie_id").asc())
    return (attach_titles(top, T.films(spark, tables_dir))
               .select(F.col("user_id").cast("bigint").alias("user_id"),
                       F.row_number().over(w).cast("int").alias("rank"),
                       "movie_id", "title", "prediction"))


def recommend_unseen_all_users(spark: SparkSession, tables_dir: str,
                               n: int = 10) -> DataFrame:
    cur = written(_current(spark, tables_dir), "current_ratings")
    fitted = A.fit_als(cur, rank=8)
    catalog = T.films(spark, tables_dir).select("movie_id")
    return A.top_unseen(fitted, cur.select("user_id"), n, exclude=cur, allowed=catalog)


def recommend_top_item_per_user(spark: SparkSession, tables_dir: str,
                                pairs: DataFrame | None = None,
                                out_dir: str | None = None) -> DataFrame:
    """The highest-scoring movie of every user, rated ones included.

    Also scores ``pairs`` (user_id, movie_id; by default all current ratings)
    with the same model and writes them as the table ``scored_pairs`` under
    ``out_dir``; an unknown user or movie gives NaN.
    """
    cur = written(_current(spark, tables_dir), "current_ratings")
    fitted = A.fit_als(cur, rank=10)
    out = out_dir or new_run_dir(spark, "recommend_top_item")
    score_pairs(fitted, cur if pairs is None else pairs).write.parquet(f"{out}/scored_pairs")
    return A.top_unseen(fitted, cur.select("user_id"), 1).select(
        "user_id", "movie_id", "prediction")


def evaluate_top_n(spark: SparkSession, tables_dir: str, n: int = 10,
                   favourite: float = 4.0) -> DataFrame:
    """How many held-out favourites the model's top ``n`` finds, beside a list of the
    films with most ratings: mean precision, recall and NDCG over users."""
    split = final_split(spark, tables_dir)
    train = _part(split, "train")
    favourites = (_part(split, "test").where(F.col("rating") >= favourite)
                  .select("user_id", "movie_id")
                  .join(train.select("user_id"), "user_id", "left_semi").checkpoint(eager=True))
    als = A.top_unseen(A.fit_als(train, rank=8), favourites.select("user_id"), n, exclude=train)
    found = (favourites
             .join(als.select("user_id", "movie_id", F.col("rank").alias("als")),
                   ["user_id", "movie_id"], "left")
             .join(A.popular_places(train, favourites).withColumnRenamed("place", "popular"),
                   ["user_id", "movie_id"], "left"))
    return A.top_n_quality(found, ["als", "popular"], n)


def rank_unwatched_titles(spark: SparkSession, tables_dir: str, rank: int = 8) -> DataFrame:
    """Rank the films that each watch list holds but its owner hasn't watched, by the
    rating that a model expects of them.

    Every owner joins the ratings as a new user, and one model is fitted on all.
    A film or an owner without any rating gets NaN and comes last.
    """
    lists, films = T.watch_lists(spark, tables_dir), T.films(spark, tables_dir)
    current = written(_current(spark, tables_dir), "current_ratings")
    greatest = current.agg(F.max("user_id")).first()[0] or 0
    owners = written(
        global_index(lists.select("list_id").distinct(), ["list_id"], "place")
        .select(F.col("list_id").alias("owned"), (F.col("place") + greatest + 1).alias("user_id")),
        "list_owners")

    def with_owner(rows: DataFrame) -> DataFrame:
        return rows.join(owners, F.col("list_id").eqNullSafe(F.col("owned"))).drop("owned")

    own = with_owner(TI.prepare_title_ratings(lists, films).where(F.col("rating").isNotNull())) \
        .select("user_id", "movie_id", F.col("rating") * F.lit(PERSONAL_SCALE))
    fitted = A.fit_als(written(current.union(own), "ratings_with_lists"), rank=rank)
    scored = score_pairs(fitted, with_owner(TI.unwatched_titles(lists, films)))
    order = [F.isnan("prediction"), F.col("prediction").desc(), "movie_id"]
    return rank_within(scored, "list_id", order).select(
        "list_id", "title", "movie_id", "prediction", "rank")


def recommend_for_new_users(spark: SparkSession, tables_dir: str, n: int = 10,
                            model_dir: str | None = None) -> DataFrame:
    """Recommend films to every watch list's owner without refitting the model.

    The model is the one saved at ``model_dir``, or by default one fitted on current
    ratings alone. Its film vectors stay fixed, and each owner's vector is solved from
    the list's own ratings. Returns kind ('movie' or 'owner'), id, features and
    recommended: the ``n`` best catalog films that the list doesn't match.
    """
    fitted = (A.load_model(spark, model_dir) if model_dir
              else A.fit_als(written(_current(spark, tables_dir), "current_ratings"), rank=8))
    movies = written(A.factor_table(fitted).where("kind = 'movie'"), "film_vectors")
    lists = written(rated(spark, tables_dir), "list_ratings")
    own = lists.where(F.col("rating").isNotNull()).select(
        F.col("list_id").alias("user_id"), "movie_id", (F.col("rating") * PERSONAL_SCALE).alias("rating"))
    owners = written(A.solve_users(own, movies.select(F.col("id").alias("movie_id"), "features"))
                     .withColumnRenamed("user_id", "id"), "owner_vectors")
    seen = lists.groupBy(F.col("list_id").alias("id")).agg(F.collect_set("movie_id").alias("seen"))
    catalog = T.films(spark, tables_dir).select(F.col("movie_id").alias("id"))
    top = top_matches(owners.join(seen, "id"), movies.join(catalog, "id", "left_semi"), n)
    best = written(top.groupBy("id").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("rank", "other_id"))), lambda x: x["other_id"])
        .alias("recommended")), "owner_films")
    none = F.lit(None).cast("array<bigint>")
    return movies.withColumn("recommended", none).unionByName(
        owners.join(best, "id", "left").select(
            F.lit("owner").alias("kind"), "id", "features",
            F.coalesce("recommended", F.array().cast("array<bigint>")).alias("recommended")))


def films_alike_by_model(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """For every rated film, the ``n`` films whose model vectors point most nearly the
    same way: films that appeal to the same taste, also when no user rated both."""
    films = written(A.factor_table(A.fit_als(written(_current(spark, tables_dir), "current_ratings")))
                    .where("kind = 'movie'"), "film_vectors")
    return written(nearest(films, n).select(
        F.col("id").alias("movie_id"), "rank", F.col("other_id").alias("similar_movie_id"),
        F.col("score").alias("cosine")), "films_alike")


def score_pairs(fitted: A.Fitted, pairs: DataFrame) -> DataFrame:
    """Score caller-given pairs; NaN where the user or movie is unknown."""
    return A.predict(fitted, pairs, "nan")
