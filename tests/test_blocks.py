"""Comparisons in blocks: what they find leaves a task, the pairs behind it don't."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.operators import als as A
from reelrank.operators import content as C


@pytest.fixture(scope="module")
def counts(spark):
    return spark.range(0, 600).select(
        F.concat(F.lit("T"), F.col("id") % 60).alias("title"),
        F.concat(F.lit("w"), (F.col("id") * 7) % 41).alias("term"), F.lit(1).cast("bigint").alias("n")).distinct()


def joins_terms(df) -> bool:
    """Whether rows are joined on their terms, which gives a row for each shared term."""
    return re.search(r"Join \[[^\]]*\bterm#", df._jdf.queryExecution().toString()) is not None


def test_cosine_pairs_make_no_row_per_shared_term(counts):
    assert not joins_terms(C.cosine_pairs(counts))


@pytest.fixture(scope="module")
def model(spark):
    rng = np.random.default_rng(4)
    rows = [(u, m, float(rng.integers(1, 11)) / 2) for u in range(1, 31) for m in range(1, 81)
            if u == 1 and m > 5 or rng.random() < 0.2]
    rated = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    return A.fit_als(rated, rank=3, max_iter=2), rated


@pytest.fixture()
def one_pass(spark, monkeypatch):
    """Fails where lists are stored to go on from, as a search in rounds does."""
    def stored(*_, **__):
        raise AssertionError("a search in rounds")
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", stored)


def test_unseen_films_are_found_in_one_pass(model, one_pass):
    fitted, rated = model
    found = A.top_unseen(fitted, rated.select("user_id"), 5, exclude=rated)
    # User 1 rated nearly all films, so the best of the others are far down the list.
    assert found.where("user_id = 1").count() == 80 - rated.where("user_id = 1").count()
    assert found.join(rated, ["user_id", "movie_id"]).count() == 0


def test_titles_for_lists_make_no_row_per_shared_term(spark, counts):
    rated = spark.createDataFrame([(1, "T1", 8), (1, "T2", 5), (2, "T3", 10)], "list_id long, title string, rating int")
    found = C.recommend_by_plot(rated, rated, counts, k=3)
    assert found.count() == 6 and not joins_terms(found)


def test_unseen_catalog_films_are_found_in_one_pass(model, one_pass):
    fitted, rated = model
    catalog = rated.select("movie_id").where("movie_id % 2 = 0")
    found = A.top_unseen(fitted, rated.select("user_id"), 5, exclude=rated, allowed=catalog)
    assert found.where("movie_id % 2 = 1").count() == 0
    assert found.where("user_id <> 1").groupBy("user_id").count().where("count <> 5").count() == 0


def test_close_pairs_make_no_row_per_shared_term(counts):
    assert not joins_terms(C.approx_similar_pairs(counts, 0.5))


def test_similar_titles_make_no_row_per_shared_term(counts):
    assert not joins_terms(C.similar_titles_all(counts, counts.select("title"), 3))


def test_films_alike_by_tags_make_no_row_per_shared_term(spark):
    tags = spark.range(0, 200).selectExpr("id % 20 AS movie_id", "concat('tag', id % 7, ' funny') AS tag")
    found = C.similar_titles_all(C.tag_term_counts(tags), tags.select("movie_id"), 3, key="movie_id",
                                 query_col="movie_id", match_col="similar_movie_id")
    assert found.count() == 60 and not joins_terms(found)


def test_best_film_of_every_user_is_found_in_one_pass(model, one_pass):
    fitted, rated = model
    vectors = {(r.kind, r.id): np.array(r.features, np.float32) for r in A.factor_table(fitted).collect()}
    films = [i for kind, i in vectors if kind == "movie"]
    for r in A.top_unseen(fitted, rated.select("user_id"), 1, first_k=2).collect():
        best = max(float(vectors["user", r.user_id] @ vectors["movie", m]) for m in films)
        assert r.prediction == pytest.approx(best, rel=1e-6)
