"""Laws the jobs promise, checked on the sample tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from reelrank.operators import ratings as R
from reelrank.plans import content, models, ratings, titles
from reelrank.sources import tables as T


@pytest.fixture(scope="module")
def tiny():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_rejects_and_valid_rows_split_the_log(spark, sf001):
    log = T.movie_ratings(spark, sf001)
    assert ratings.rating_rejects(spark, sf001).count() + R.valid_rows(log).count() == log.count()


def test_late_and_counted_rows_split_distinct_valid_rows(spark, sf001):
    log = T.movie_ratings(spark, sf001)
    late = ratings.late_rating_rows(spark, sf001)
    assert late.where("delay_seconds < 172800").count() == 0
    on_time = R.clean_ratings(log).where(
        F.unix_micros("logged_at") - F.unix_micros("rated_at") <= 172800 * 10**6).count()
    assert late.count() + on_time == R.clean_ratings(log).count()


def test_current_ratings_rerun_is_stable(spark, sf001):
    cur = ratings.current_ratings(spark, sf001)
    assert cur.count() == cur.select("user_id", "movie_id").distinct().count()
    log = T.movie_ratings(spark, sf001)
    again = R.current_ratings(log.unionByName(log).repartition(5))
    assert sorted(map(tuple, again.select("user_id", "movie_id", "rating").collect())) == \
        sorted(map(tuple, cur.select("user_id", "movie_id", "rating").collect()))


def test_first_rows_and_duplicates_partition_the_matches(spark, sf001):
    joined = titles.match_titles(spark, sf001).count()
    firsts = titles.rated(spark, sf001).count()
    dups = titles.duplicate_title_matches(spark, sf001).count()
    assert firsts + dups == joined


def test_unmatched_and_prepared_titles_are_disjoint(spark, sf001):
    un = titles.unmatched_watched_titles(spark, sf001).where("title IS NOT NULL") \
        .select("list_id", "title")
    prep = titles.rated(spark, sf001).select("list_id", "title")
    assert un.join(prep, ["list_id", "title"]).count() == 0
    watched = titles.filter_watched(spark, sf001).where("title IS NOT NULL") \
        .select("list_id", "title").distinct()
    assert un.count() + prep.count() == watched.count()


def test_histogram_sums_to_table(spark, sf001):
    total = titles.rating_histogram(spark, sf001).agg(F.sum("n_entries")).first()[0]
    assert total == T.watch_lists(spark, sf001).count()


def test_rater_sketches_are_one_small_column(spark, sf001):
    step = ratings.approx_distinct_raters(spark, sf001)._jdf.queryExecution().sparkPlan()
    while step.children().size():
        assert step.output().size() < 10
        step = step.children().apply(0)


def test_approx_distinct_raters_within_bound(spark, sf001):
    est = {r.movie_id: r.approx_users
           for r in ratings.approx_distinct_raters(spark, sf001).collect()}
    exact = {r.movie_id: r.n for r in R.valid_rows(T.movie_ratings(spark, sf001))
             .groupBy("movie_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[m] - exact[m]) <= max(1, 0.05 * exact[m]) for m in exact)


def test_cosine_scores_lie_in_unit_interval(spark, sf001):
    row = content.cosine_pairs(spark, sf001).agg(F.min("score"), F.max("score"),
                                                 F.count(F.when(F.col("title_a") >= F.col("title_b"), 1))
                                                 ).first()
    assert row[0] > 0 and row[1] <= 1.0 and row[2] == 0


def test_similar_titles_all_agrees_with_single_queries(spark, sf001):
    allq = content.similar_titles_all(spark, sf001)
    some = [r[0] for r in allq.select("query_title").distinct().orderBy("query_title")
            .limit(3).collect()]
    for q in some:
        single = [(r.rank, r.title) for r in content.similar_titles(spark, sf001, q).collect()]
        many = sorted((r.rank, r.title) for r in allq.where(F.col("query_title") == q).collect())
        assert single == many
        assert q not in {t for _, t in single}


def test_unrated_and_matched_cover_the_catalog(spark, tiny):
    un = models.unrated_items(spark, tiny).select("movie_id")
    matched = models.personal_rows(spark, tiny).select("movie_id").distinct()
    films = T.films(spark, tiny).select("movie_id")
    assert un.join(matched, "movie_id").count() == 0
    assert un.count() + matched.count() == films.count()


def test_flagship_excludes_matched_and_orders_predictions(spark, tiny):
    recs = models.recommend_unseen_for_user(spark, tiny).collect()
    matched = {r.movie_id for r in models.personal_rows(spark, tiny).collect()}
    catalog = {r.movie_id for r in T.films(spark, tiny).collect()}
    assert len(recs) == 10 and [r.rank for r in recs] == list(range(1, 11))
    assert all(r.movie_id not in matched and r.movie_id in catalog for r in recs)
    preds = [r.prediction for r in recs]
    assert all(a >= b for a, b in zip(preds, preds[1:]))
    assert all(math.isfinite(p) for p in preds)


def test_all_users_recommendations_exclude_rated(spark, tiny):
    recs = models.recommend_unseen_all_users(spark, tiny)
    cur = ratings.current_ratings(spark, tiny)
    assert recs.join(cur, ["user_id", "movie_id"]).count() == 0
    assert recs.select("user_id").distinct().count() == cur.select("user_id").distinct().count()
    bad = recs.groupBy("user_id").agg(F.max("rank").alias("m"), F.count("*").alias("n")) \
        .where("m <> n").count()
    assert bad == 0


def test_tuning_reports_smallest_sweep_error(spark, tiny):
    sweep = {r.rank: r.rmse for r in models.sweep_ranks(spark, tiny).collect()}
    tuned = models.tune_als_ranks(spark, tiny).first()
    assert tuned.validation_rmse == min(sweep.values())
    assert sweep[tuned.best_rank] == tuned.validation_rmse
