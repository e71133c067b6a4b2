"""ALS checks by invariants: the per-user normal equations, error below the
mean's, exact top-N against a brute-force ranking, storage round trips."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.operators import als as A
from reelrank.operators import ratings as R
from reelrank.plans import models as M
from reelrank.sources import tables as T


@pytest.fixture(scope="module")
def small(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    cur = R.current_ratings(T.movie_ratings(spark, folder)) \
        .select("user_id", "movie_id", "rating").cache()
    return folder, cur


def _factors(fitted):
    users, items = {}, {}
    for r in A.factor_table(fitted).collect():
        (users if r.kind == "user" else items)[r.id] = np.array(r.features, dtype=np.float64)
    return users, items


def test_user_vectors_solve_normal_equations(spark, small):
    _, cur = small
    fitted = A.fit_als(cur, rank=4, reg=0.1)
    users, items = _factors(fitted)
    rows = cur.collect()
    assert set(users) == {r.user_id for r in rows}
    assert set(items) == {r.movie_id for r in rows}
    by_user = {}
    for r in rows:
        by_user.setdefault(r.user_id, []).append((r.movie_id, r.rating))
    for u, rated in by_user.items():
        v = np.array([items[m] for m, _ in rated])
        r = np.array([x for _, x in rated])
        lhs = (v.T @ v + 0.1 * len(rated) * np.eye(4)) @ users[u]
        rhs = v.T @ r
        assert np.max(np.abs(lhs - rhs)) <= 1e-4 * (np.linalg.norm(rhs) + 1)
    err = A.rmse(A.predict(fitted, cur)).first()
    mean = cur.agg(F.avg("rating")).first()[0]
    base = math.sqrt(cur.agg(F.avg((F.col("rating") - mean) ** 2)).first()[0])
    assert err["n"] == len(rows) and err["rmse"] < base


def test_blocks_grow_with_the_ratings():
    assert A.num_blocks(0, cores=4) == 10
    assert A.num_blocks(1_000_000, cores=64) == 64
    assert A.num_blocks(10 ** 9, cores=64) == 200


def test_user_vectors_go_to_few_item_blocks(spark):
    ratings = spark.range(400).selectExpr("id % 40 AS user_id", "id div 10 AS movie_id", "CAST(id % 5 + 1 AS double) AS rating")
    model = A.fit_als(ratings, rank=2, max_iter=1).model
    assert model.itemFactors.rdd.getNumPartitions() == 4 < model.userFactors.rdd.getNumPartitions()
    assert A.num_item_blocks(10 ** 9) == 20


def test_top_unseen_matches_brute_force(spark, small):
    _, cur = small
    fitted = A.fit_als(cur, rank=4)
    users, items = _factors(fitted)
    rated = {}
    for r in cur.collect():
        rated.setdefault(r.user_id, set()).add(r.movie_id)
    allowed = sorted(items)[::2]
    allowed_df = spark.createDataFrame([(m,) for m in allowed], "movie_id bigint")
    got = {}
    for r in A.top_unseen(fitted, cur.select("user_id"), 3, exclude=cur,
                          allowed=allowed_df, first_k=2).collect():
        got.setdefault(r.user_id, []).append((r.rank, r.movie_id))
    ids = np.array(allowed)
    mat = np.array([items[m] for m in allowed], dtype=np.float32)
    for u, vec in users.items():
        scores = (mat * vec.astype(np.float32)).sum(axis=1)
        cands = [(-float(s), int(m)) for s, m in zip(scores, ids) if m not in rated[u]]
        want = [m for _, m in sorted(cands)[:3]]
        assert [m for _, m in sorted(got.get(u, []))] == want


def test_top_item_covers_every_user(spark, small):
    _, cur = small
    fitted = A.fit_als(cur, rank=4)
    top = A.top_unseen(fitted, cur.select("user_id"), 1)
    assert top.count() == cur.select("user_id").distinct().count()
    assert top.where("rank <> 1").count() == 0


def test_wide_ids_are_remapped_and_restored(spark, small):
    _, cur = small
    shift = 2**40
    wide = cur.select((F.col("user_id") + shift).alias("user_id"),
                      (F.col("movie_id") + shift).alias("movie_id"), "rating")
    fitted = A.fit_als(wide, rank=4)
    assert fitted.user_map is not None and fitted.item_map is not None
    table = A.factor_table(fitted)
    assert table.where(F.col("id") < shift).count() == 0
    scored = A.predict(fitted, wide.limit(20))
    assert scored.where(F.col("user_id") < shift).count() == 0
    assert scored.where(F.isnan("prediction")).count() == 0
    unknown = spark.createDataFrame([(1, 1)], "user_id bigint, movie_id bigint")
    assert math.isnan(A.predict(fitted, unknown, "nan").first().prediction)
    top = A.top_unseen(fitted, wide.select("user_id").limit(5), 2, exclude=wide)
    assert top.where(F.col("movie_id") < shift).count() == 0


def test_save_refuses_existing_folder_and_reloads_exactly(spark, small, scratch_dir):
    _, cur = small
    fitted = A.fit_als(cur, rank=3)
    path = os.path.join(scratch_dir, "model")
    A.save_model(fitted, path)
    with pytest.raises(Exception):
        A.save_model(fitted, path)
    A.save_model(fitted, path, overwrite=True)
    again = A.load_model(spark, path)
    a = sorted((r.kind, r.id, tuple(r.features)) for r in A.factor_table(fitted).collect())
    b = sorted((r.kind, r.id, tuple(r.features)) for r in A.factor_table(again).collect())
    assert a == b


def test_cold_start_nan_for_caller_pairs(spark, small):
    _, cur = small
    fitted = A.fit_als(cur, rank=3)
    pairs = spark.createDataFrame([(10**9, 1), (cur.first().user_id, 10**9)],
                                  "user_id bigint, movie_id bigint")
    assert all(math.isnan(r.prediction) for r in M.score_pairs(fitted, pairs).collect())
    assert A.predict(fitted, pairs, "drop").count() == 0


def test_rmse_definition(spark):
    df = spark.createDataFrame([(4.0, 3.0), (2.0, 4.0)], "rating double, prediction float")
    row = A.rmse(df).first()
    assert row["n"] == 2 and math.isclose(row["rmse"], math.sqrt(2.5))


def test_best_rank_rules():
    assert M.best_rank([(4, 1, 0.9), (8, 1, 0.8), (12, 1, 0.8)]) == (8, 0.8)
    assert M.best_rank([(4, 1, float("nan")), (8, 1, None), (12, 1, 2.0)]) == (12, 2.0)
    assert M.best_rank([(4, 1, float("nan"))]) is None


def test_new_user_id_must_be_free(spark):
    cur = spark.createDataFrame([(0, 1, 4.0)], "user_id bigint, movie_id bigint, rating double")
    personal = spark.createDataFrame([(1, "x", 1, 8)],
                                     "movie_id bigint, title string, list_id bigint, rating int")
    with pytest.raises(ValueError):
        M.append_personal(cur, personal)
    ok = M.append_personal(cur.withColumn("user_id", F.lit(5).cast("bigint")),
                           personal.union(spark.createDataFrame(
                               [(2, "y", 1, None)], personal.schema)))
    rows = sorted(tuple(r) for r in ok.collect())
    assert rows == [(0, 1, 4.0, "personal"), (5, 1, 4.0, "public")]


def test_join_predictions_drops_unscored_pairs(spark):
    ratings_df = spark.createDataFrame([(1, 1, 4.0), (1, 2, 2.0), (9, 9, 3.0)],
                                       "user_id bigint, movie_id bigint, rating double")
    preds = spark.createDataFrame([(1, 1, 3.0), (1, 2, 4.0)],
                                  "user_id bigint, movie_id bigint, prediction float")
    joined = A.join_predictions(ratings_df, preds)
    row = A.rmse(joined).first()
    assert row["n"] == 2 and math.isclose(row["rmse"], math.sqrt(2.5))


def test_score_for_user_equals_model_predictions(spark, small):
    _, cur = small
    fitted = A.fit_als(cur, rank=4)
    user = cur.first().user_id
    items = cur.select("movie_id").distinct()
    mine = {r.movie_id: r.prediction for r in A.score_for_user(fitted, user, items).collect()}
    pairs = items.withColumn("user_id", F.col("movie_id") * 0 + F.lit(user))
    model = {r.movie_id: r.prediction for r in A.predict(fitted, pairs).collect()}
    assert mine == model
    assert A.score_for_user(fitted, 10**9, items).count() == 0


def _splits(spark, folder, weights, names):
    cur = R.current_ratings(T.movie_ratings(spark, folder)).select("user_id", "movie_id", "rating")
    parts = {name: [] for name in names}
    for r in R.split_ratings(cur, weights, names, seed=0).collect():
        parts[r.split].append((r.user_id, r.movie_id, r.rating))
    return parts


def _scorable(rows, train):
    users, films = {r[0] for r in train}, {r[1] for r in train}
    return sorted(r for r in rows if r[0] in users and r[1] in films)


def test_full_model_scores_and_keeps_the_held_out_rows(spark, small, scratch_dir):
    folder, path = small[0], os.path.join(scratch_dir, "model")
    parts = _splits(spark, folder, (7, 3), ("train", "test"))
    rows = M.train_full_model(spark, folder, model_dir=path).collect()
    assert sorted(tuple(r)[:3] for r in rows) == _scorable(parts["test"], parts["train"])
    held_out = spark.read.parquet(f"{path}/held_out").select("user_id", "movie_id", "rating")
    assert sorted(map(tuple, held_out.collect())) == sorted(parts["test"])
    with pytest.raises(Exception):
        M.train_full_model(spark, folder, model_dir=path)


def test_validation_pairs_are_scored_exactly(spark, small):
    folder = small[0]
    parts = _splits(spark, folder, (6, 2, 2), ("train", "validation", "test"))
    expected = _scorable(parts["validation"], parts["train"])
    rows = M.predict_ratings(spark, folder).collect()
    assert sorted(tuple(r)[:3] for r in rows) == expected
    error = M.holdout_rmse(spark, folder).first()
    assert (error.n_scored, error.n_dropped) == (len(expected), len(parts["validation"]) - len(expected))


def test_tuning_writes_the_error_of_every_rank(spark, small, scratch_dir):
    chosen = M.tune_als_ranks(spark, small[0], out_dir=scratch_dir).first()
    errors = {r["rank"]: r.rmse for r in spark.read.parquet(f"{scratch_dir}/rank_errors").collect()}
    assert set(errors) == {4, 8, 12}
    assert chosen.validation_rmse == errors[chosen.best_rank] == min(errors.values())


def test_given_pairs_are_scored_beside_the_top_items(spark, small, scratch_dir):
    user, film = small[1].select("user_id", "movie_id").first()
    pairs = spark.createDataFrame([(user, film), (-5, film), (user, -5)], "user_id long, movie_id long")
    M.recommend_top_item_per_user(spark, small[0], pairs, scratch_dir).collect()
    scored = {tuple(r)[:2]: r.prediction for r in spark.read.parquet(f"{scratch_dir}/scored_pairs")
              .select("user_id", "movie_id", "prediction").collect()}
    assert math.isfinite(scored[user, film])
    assert math.isnan(scored[-5, film]) and math.isnan(scored[user, -5])


def test_retraining_gives_the_new_user_a_vector(spark, small):
    rows = M.retrain_with_new_user(spark, small[0]).collect()
    before = {r.user_id for r in small[1].select("user_id").distinct().collect()}
    assert {r.id for r in rows if r.kind == "user"} == before | {M.NEW_USER}


def test_places_in_the_popular_list_equal_the_list_itself(spark, small):
    parts = _splits(spark, small[0], (7, 3), ("train", "test"))
    raters = {}
    for user, film, _ in parts["train"]:
        raters.setdefault(film, set()).add(user)
    order = sorted(raters, key=lambda film: (-len(raters[film]), film))
    users = {user for user, _, _ in parts["train"]}
    pairs = [row for row in parts["test"] if row[0] in users]
    expected = {}
    for user, film, _ in pairs:
        if film in raters:
            unseen = [f for f in order if user not in raters[f]]
            expected[user, film] = unseen.index(film) + 1
    ddl = "user_id long, movie_id long, rating double"
    got = A.popular_places(spark.createDataFrame(parts["train"], ddl), spark.createDataFrame(pairs, ddl))
    assert {(r.user_id, r.movie_id): r.place for r in got.collect()} == expected


def test_top_n_quality_of_worked_lists(spark):
    # User 1 has two favourites, at places 1 and 3 of its list; user 2's only one isn't listed.
    found = spark.createDataFrame([(1, 10, 1), (1, 11, 3), (2, 10, None), (3, 12, 11)],
                                  "user_id long, movie_id long, mine int")
    row = A.top_n_quality(found, ["mine"], 10).first()
    ndcg = (1 + 1 / 2) / (1 + 1 / math.log2(3))
    assert row.n_users == 3
    assert (row.mine_precision, row.mine_recall, row.mine_ndcg) == pytest.approx(
        (0.2 / 3, 1 / 3, ndcg / 3))


def test_unwatched_titles_are_ranked_by_expected_rating(spark, odd):
    rows = M.rank_unwatched_titles(spark, odd).collect()
    lists = {}
    for row in rows:
        lists.setdefault(row.list_id, []).append(row)
    assert len({(r.list_id, r.title) for r in rows}) == len(rows) > 0
    for ranked in lists.values():
        ranked.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
        keys = [(math.isnan(r.prediction), 0 if math.isnan(r.prediction) else -r.prediction, r.movie_id)
                for r in ranked]
        assert keys == sorted(keys)


def test_new_users_are_solved_without_a_refit(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = M.recommend_for_new_users(spark, folder).collect()
    films = {r.id: np.array(r.features, dtype=float) for r in rows if r.kind == "movie"}
    owners = {r.id: r for r in rows if r.kind == "owner"}
    lists = {}
    for r in M.rated(spark, folder).collect():
        lists.setdefault(r.list_id, []).append((r.movie_id, r.rating))
    assert owners.keys() == {i for i, own in lists.items() if any(r and m in films for m, r in own)}
    catalog = {r.movie_id for r in T.films(spark, folder).collect()}
    for i, owner in owners.items():
        own = [(films[m], r / 2) for m, r in lists[i] if r and m in films]
        v, r, u = np.array([x for x, _ in own]), np.array([x for _, x in own]), np.array(owner.features, dtype=float)
        off = (v.T @ v + 0.1 * len(r) * np.eye(8)) @ u - v.T @ r
        assert np.abs(off).max() <= 1e-4 * (np.linalg.norm(v.T @ r) + 1)
        left = sorted(((-float(films[m] @ u), m) for m in (films.keys() & catalog) - {m for m, _ in lists[i]}))
        assert owner.recommended == [m for _, m in left[:10]]


def test_users_solved_over_fixed_films_beat_the_mean(spark, small):
    _, cur = small
    fitted = A.fit_als(cur, rank=8)
    _, items = _factors(fitted)
    films = A.factor_table(fitted).where("kind = 'movie'").select(F.col("id").alias("movie_id"), "features")
    users = {r.user_id: np.array(r.features) for r in A.solve_users(cur, films).collect()}
    rows = cur.collect()
    error = np.mean([(users[r.user_id] @ items[r.movie_id] - r.rating) ** 2 for r in rows])
    assert error < np.var([r.rating for r in rows])
    assert A.solve_users(cur, films.limit(0)).count() == 0


def test_films_alike_by_model(spark, small):
    folder, cur = small
    rows = M.films_alike_by_model(spark, folder).collect()
    assert {r.movie_id for r in rows} == {r.movie_id for r in cur.collect()}
    assert all(r.movie_id != r.similar_movie_id and -1.001 <= r.cosine <= 1.001 for r in rows)


@pytest.mark.parametrize("job", [M.tuning_split, M.final_split, M.films_alike_by_model])
def test_ratings_are_worked_out_once_for_a_model(spark, scratch_dir, monkeypatch, job):
    """A checkpoint works its rows out a second time to write them."""
    spark.range(400).selectExpr(
        "id % 40 AS user_id", "id % 37 AS movie_id", "(id % 10 + 1) / 2D AS rating",
        "timestamp '2020-01-01' AS rated_at", "timestamp '2020-01-02' AS logged_at",
    ).write.parquet(f"{scratch_dir}/movie_ratings.parquet")

    def checkpointed(*_, **__):
        raise AssertionError("ratings worked out twice")
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", checkpointed)
    assert job(spark, scratch_dir).count() > 0
