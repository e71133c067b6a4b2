"""Collaborative filtering with Spark ML's alternating least squares.

Explicit feedback, no bias terms, regularisation scaled by each user's or
item's rating count (Zhou et al., 2008), predictions not clipped. The fit
runs with the session's checkpoint folder set, so ALS cuts its lineage
periodically and survives lost executors.

Spark ML stores ids as 32-bit integers. Ids that do not fit are mapped to
dense integers before fitting and mapped back on every output, so callers
always see their own 64-bit ids.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir, written
from .indexing import global_index
from .vectors import top_matches

INT_MAX = 2**31 - 1
USER, ITEM, RATING = "user_id", "movie_id", "rating"
BLOCK_RATINGS = 5_000_000  # about 100 MB of ids and ratings
ITEM_BLOCK_RATINGS = 50_000_000


@dataclass
class Fitted:
    """A fitted ALS model and, when ids were remapped, the id maps
    (``id`` BIGINT -> ``dense`` INT) for users and items."""
    model: ALSModel
    rank: int
    user_map: DataFrame | None = None
    item_map: DataFrame | None = None

    @property
    def spark(self) -> SparkSession:
        return self.model.userFactors.sparkSession


def _extent(ratings: DataFrame) -> tuple[bool, bool, int]:
    """Whether user and item ids need remapping, and the number of ratings."""
    r = ratings.agg(F.min(USER), F.max(USER), F.min(ITEM), F.max(ITEM), F.count("*")).first()
    def out(lo, hi):
        return lo is not None and (lo < 0 or hi > INT_MAX)
    return out(r[0], r[1]), out(r[2], r[3]), r[4]


def _dense_map(ratings: DataFrame, col: str) -> DataFrame:
    ids = ratings.select(F.col(col).alias("id")).distinct()
    return global_index(ids, ["id"], "dense").select(
        "id", F.col("dense").cast("int").alias("dense"))


def _to_dense(df: DataFrame, col: str, mapping: DataFrame | None,
              how: str = "inner") -> DataFrame:
    if mapping is None:
        return df
    m = mapping.select(F.col("id").alias(col), F.col("dense").alias("_dense"))
    return df.join(m, col, how).withColumn(col, F.col("_dense")).drop("_dense")


def _from_dense(df: DataFrame, col: str, mapping: DataFrame | None) -> DataFrame:
    if mapping is None:
        return df
    m = mapping.select(F.col("dense").alias(col), F.col("id").alias("_id"))
    return df.join(m, col).withColumn(col, F.col("_id")).drop("_id")


def num_blocks(n_ratings: int, cores: int) -> int:
    """ALS user and item blocks: one for each core, and more once a block would hold
    over ``BLOCK_RATINGS`` ratings, so that a task's memory doesn't grow with the data."""
    return max(10, cores, -(-n_ratings // BLOCK_RATINGS))


def num_item_blocks(n_ratings: int) -> int:
    """ALS item blocks. Each iteration sends a user's vector to every block with an item
    that the user rated, and users are many, so these blocks are few and large: building
    one takes a task up to about 2 GB."""
    return max(4, -(-n_ratings // ITEM_BLOCK_RATINGS))


def fit_als(ratings: DataFrame, rank: int = 10, max_iter: int = 10,
            reg: float = 0.1, seed: int = 5, blocks: int | None = None,
            checkpoint_interval: int = 3, confidence: float | None = None) -> Fitted:
    """Fit ALS on (user_id, movie_id, rating).

    With ``confidence`` the ratings are not opinions but signs of interest: a pair with
    rating r counts as a 1 with weight 1 + ``confidence`` * r, and every other pair as a
    0 with weight 1 (Hu, Koren and Volinsky, 2008).

    Factors are checkpointed every ``checkpoint_interval`` iterations, so a
    lost executor costs at most that many iterations of recomputation.
    """
    spark = ratings.sparkSession
    checkpoint_dir(spark)
    data = ratings.select(USER, ITEM, RATING)
    remap_users, remap_items, n_ratings = _extent(data)
    user_map = _dense_map(data, USER) if remap_users else None
    item_map = _dense_map(data, ITEM) if remap_items else None
    data = _to_dense(_to_dense(data, USER, user_map), ITEM, item_map)
    user_blocks = blocks or num_blocks(n_ratings, spark.sparkContext.defaultParallelism)
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, seed=seed,
              userCol=USER, itemCol=ITEM, ratingCol=RATING,
              implicitPrefs=confidence is not None, alpha=confidence or 1.0, nonnegative=False,
              numUserBlocks=user_blocks,
              numItemBlocks=blocks or num_item_blocks(n_ratings), coldStartStrategy="drop",
              checkpointInterval=checkpoint_interval)
    return Fitted(als.fit(data), rank, user_map, item_map)


def factor_table(fitted: Fitted) -> DataFrame:
    """kind ('user' or 'movie'), id, features: every fitted vector."""
    users = _from_dense(fitted.model.userFactors.withColumnRenamed("id", USER),
                        USER, fitted.user_map)
    items = _from_dense(fitted.model.itemFactors.withColumnRenamed("id", ITEM),
                        ITEM, fitted.item_map)
    return (users.select(F.lit("user").alias("kind"), F.col(USER).cast("bigint").alias("id"),
                         "features")
            .unionByName(items.select(F.lit("movie").alias("kind"),
                                      F.col(ITEM).cast("bigint").alias("id"), "features")))


def predict(fitted: Fitted, pairs: DataFrame, cold_start: str = "drop") -> DataFrame:
    """Add ``prediction`` (FLOAT, the dot product of the two vectors) to
    (user_id, movie_id, ...) rows. ``cold_start='drop'`` leaves out pairs with
    an unknown user or movie; ``'nan'`` keeps them with NaN."""
    fitted.model.setColdStartStrategy(cold_start)
    if fitted.user_map is None and fitted.item_map is None:
        return _as_long_ids(fitted.model.transform(pairs))
    how = "inner" if cold_start == "drop" else "left"
    tagged = pairs.withColumn("_orig_user", F.col(USER)).withColumn("_orig_item", F.col(ITEM))
    dense = _to_dense(_to_dense(tagged, USER, fitted.user_map, how), ITEM,
                      fitted.item_map, how)
    dense = dense.withColumn(USER, F.coalesce(F.col(USER), F.lit(-1)).cast("int")) \
                 .withColumn(ITEM, F.coalesce(F.col(ITEM), F.lit(-1)).cast("int"))
    out = fitted.model.transform(dense)
    return _as_long_ids(out.withColumn(USER, F.col("_orig_user"))
                           .withColumn(ITEM, F.col("_orig_item"))
                           .drop("_orig_user", "_orig_item"))


def _as_long_ids(df: DataFrame) -> DataFrame:
    return (df.withColumn(USER, F.col(USER).cast("bigint"))
              .withColumn(ITEM, F.col(ITEM).cast("bigint")))


def dot_with(vector: list[float], features: str = "features"):
    """Float dot product of a feature column with a fixed vector, summed in
    index order exactly as Spark ML's ALS scores a pair."""
    fixed = F.array(*[F.lit(float(x)).cast("float") for x in vector])
    products = F.zip_with(F.col(features), fixed, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0).cast("float"), lambda acc, x: acc + x)


def score_for_user(fitted: Fitted, user_id: int, items: DataFrame) -> DataFrame:
    """Predictions of one user for ``items`` (movie_id, ...): items without a
    factor vector drop out; no rows when the user has none.

    The user's vector has ``rank`` floats, so it is read once and applied as
    a literal; the items are scored by an equi-join with the item factors.
    Scoring through ALSModel.transform with a constant user id would leave
    the join without an equality key.
    """
    dense_user = user_id
    if fitted.user_map is not None:
        hit = fitted.user_map.where(F.col("id") == F.lit(user_id)).select("dense").first()
        if hit is None:
            return items.where(F.lit(False)).withColumn("prediction", F.lit(None).cast("float"))
        dense_user = hit[0]
    row = fitted.model.userFactors.where(F.col("id") == F.lit(dense_user)) \
        .select("features").first()
    if row is None:
        return items.where(F.lit(False)).withColumn("prediction", F.lit(None).cast("float"))
    factors = fitted.model.itemFactors.select(F.col("id").alias(ITEM), "features")
    factors = _from_dense(factors, ITEM, fitted.item_map) \
        .withColumn(ITEM, F.col(ITEM).cast("bigint"))
    return (items.join(factors, ITEM)
                 .withColumn("prediction", dot_with(list(row[0])))
                 .drop("features"))


def solve_users(ratings: DataFrame, items: DataFrame, reg: float = 0.1) -> DataFrame:
    """Vectors of users that a fitted model doesn't know: user_id, features.

    ``items`` (movie_id, features) stay as they are, so this is the last half-step of
    ALS for these users alone: (VᵀV + reg * n * I) u = Vᵀr over the n rated items that
    have a vector. The sums behind it are combined in each task before the shuffle, and
    a user costs one small system whatever the number of ratings.
    """
    first = items.select(F.size("features")).first()
    rank = first[0] if first else 1
    v = [F.get("features", i).cast("double") for i in range(rank)]
    places = [(i, j) for i in range(rank) for j in range(i, rank)]
    sums = (ratings.join(items, ITEM).groupBy(USER)
            .agg(F.count("*").alias("n"), F.array(*(F.sum(v[i] * v[j]) for i, j in places)).alias("vv"),
                 F.array(*(F.sum(x * F.col(RATING)) for x in v)).alias("vr")))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, vv, vr = (batch.column(c) for c in ("n", "vv", "vr"))
            left = np.zeros((len(n), rank, rank))
            for (i, j), x in zip(places, vv.flatten().to_numpy().reshape(-1, len(places)).T):
                left[:, i, j] = left[:, j, i] = x
            left += reg * n.to_numpy()[:, None, None] * np.eye(rank)
            found = np.linalg.solve(left, vr.flatten().to_numpy().reshape(-1, rank, 1))[:, :, 0]
            yield pa.RecordBatch.from_pydict({
                USER: batch.column(USER), "features": pa.array(list(found.astype(np.float32)),
                                                               pa.list_(pa.float32()))})
    return sums.mapInArrow(solve, f"{USER} long, features array<float>")


def join_predictions(ratings: DataFrame, predictions: DataFrame) -> DataFrame:
    """True ratings next to predictions of the same (user_id, movie_id);
    pairs without a prediction drop out, as they cannot be scored."""
    return ratings.join(predictions.select(USER, ITEM, "prediction"), [USER, ITEM])


def rmse(scored: DataFrame, label: str = RATING, prediction: str = "prediction") -> DataFrame:
    """One row: n (scored rows) and rmse = sqrt(mean((label - prediction)^2))."""
    err = F.col(label) - F.col(prediction).cast("double")
    return scored.agg(F.count("*").alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"))


def popular_places(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """user_id, movie_id, place: where each of ``pairs`` stands in the user's list of
    films by number of ``ratings`` (ties: smaller movie_id), rated ones left out.

    The place is the film's place among all films less the rated films before it, so
    no user's list is ever built. Pairs must not be rated; unrated films have no place.
    """
    order = [F.col("n").desc(), F.col(ITEM)]
    films = written(global_index(ratings.groupBy(ITEM).agg(F.count("*").alias("n")), order, "at"),
                    "popular_films").select(ITEM, "at")
    rated = ratings.select(USER, ITEM).join(pairs.select(USER), USER, "left_semi")
    both = (rated.withColumn("rated", F.lit(1))
            .unionByName(pairs.select(USER, ITEM).withColumn("rated", F.lit(0))).join(films, ITEM))
    before = Window.partitionBy(USER).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return (both.withColumn("place", F.col("at") + 1 - F.sum("rated").over(before))
            .where(F.col("rated") == 0).select(USER, ITEM, "place"))


def top_n_quality(found: DataFrame, lists: list[str], n: int) -> DataFrame:
    """One row: n_users and, for each of ``lists``, mean precision, recall and NDCG.

    ``found`` has one row per user and favourite film; column L holds the film's
    place in the user's list L, from 1, or null where it isn't listed.
    """
    gains = [1 / math.log2(place + 1) for place in range(1, n + 1)]
    ideal = F.element_at(F.array(*map(F.lit, itertools.accumulate(gains))),
                         F.least(F.lit(n), F.col("favourites")).cast("int"))
    listed = {name: F.when(F.col(name) <= n, F.col(name)) for name in lists}
    per_user = found.groupBy(USER).agg(
        F.count("*").alias("favourites"),
        *(F.count(place).alias(f"{name}_hits") for name, place in listed.items()),
        *(F.coalesce(F.sum(1 / F.log2(place + 1)), F.lit(0.0)).alias(f"{name}_gain")
          for name, place in listed.items()))
    means = []
    for name in lists:
        hits = F.col(f"{name}_hits")
        means += [F.avg(hits / n).alias(f"{name}_precision"),
                  F.avg(hits / F.col("favourites")).alias(f"{name}_recall"),
                  F.avg(F.col(f"{name}_gain") / ideal).alias(f"{name}_ndcg")]
    return per_user.agg(F.count("*").alias("n_users"), *means)


_ID_MAP_DDL = "id bigint, dense int"


def save_model(fitted: Fitted, path: str, overwrite: bool = False) -> str:
    """Store factors and metadata; an existing folder is refused unless
    ``overwrite`` is requested. Remapped ids are stored beside the model."""
    writer = fitted.model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)
    mode = "overwrite" if overwrite else "errorifexists"
    # Written empty where ids weren't remapped, so a missing table is always an error.
    none = fitted.model.userFactors.sparkSession.createDataFrame([], _ID_MAP_DDL)
    for name, mapping in (("user_ids", fitted.user_map), ("item_ids", fitted.item_map)):
        (none if mapping is None else mapping).write.mode(mode).parquet(f"{path}/{name}")
    return path


def load_model(spark: SparkSession, path: str) -> Fitted:
    model = ALSModel.load(path)
    maps = [spark.read.schema(_ID_MAP_DDL).parquet(f"{path}/{name}")
            for name in ("user_ids", "item_ids")]
    return Fitted(model, model.rank, *(None if m.isEmpty() else m for m in maps))


def top_unseen(fitted: Fitted, users: DataFrame, n: int,
               exclude: DataFrame | None = None,
               allowed: DataFrame | None = None,
               first_k: int | None = None) -> DataFrame:
    """Exact top-``n`` items per user by prediction (ties: smaller movie_id),
    leaving out the user's ``exclude`` pairs and items not in ``allowed``.

    A user carries the excluded items along, so one pass over the item vectors settles
    everyone, however many of their best items they rated. ``first_k`` sets how many
    items are compared before any can be passed over (see :func:`top_matches`).
    """
    vectors = factor_table(fitted)
    asked = users.select(F.col(USER).alias("id")).distinct().join(
        vectors.where("kind = 'user'").select("id", "features"), "id")
    if exclude is None:
        asked = asked.withColumn("seen", F.array().cast("array<long>"))
    else:
        seen = exclude.groupBy(F.col(USER).alias("id")).agg(F.collect_set(ITEM).alias("seen"))
        asked = asked.join(seen, "id", "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<long>")))
    items = vectors.where("kind = 'movie'").select("id", "features")
    if allowed is not None:
        items = items.join(allowed.select(F.col(ITEM).alias("id")), "id", "left_semi")
    return top_matches(asked, items, n, first_k or 256).select(
        F.col("id").alias(USER), "rank", F.col("other_id").alias(ITEM),
        F.col("score").cast("float").alias("prediction"))
