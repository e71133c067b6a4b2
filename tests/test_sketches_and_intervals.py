"""Counts from stored sketches and intervals from resampling, beside exact figures."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.operators.ratings import valid_rows
from reelrank.plans import models, ratings
from reelrank.sources import tables as T
from reelrank.sources.rater_sketches import add_raters, between, count_raters, read_sketches


def test_any_period_is_answered_from_the_sketches(spark, sf001, scratch_dir):
    log, table = T.movie_ratings(spark, sf001), f"{scratch_dir}/sketches"
    for part in (0, 1, 1):  # the second half arrives twice
        add_raters(log.where(F.pmod(F.xxhash64("user_id", "logged_at"), F.lit(2)) == part), table)
    first, middle, last = valid_rows(log).select(F.percentile(
        F.unix_date(F.to_date("rated_at")), F.array(F.lit(0.2), F.lit(0.5), F.lit(0.7)))).first()[0]
    first, middle, last = (date.fromordinal(date(1970, 1, 1).toordinal() + int(d)) for d in (first, middle, last))
    found = count_raters(read_sketches(spark, table), inner=between(first, last), late=between(middle, None))
    found = {r.movie_id: (r.inner, r.late) for r in found.collect()}
    day = F.to_date("rated_at")
    exact = (valid_rows(log).where(day >= first).groupBy("movie_id")
             .agg(F.count_distinct(F.when(day <= last, F.col("user_id"))).alias("inner"),
                  F.count_distinct(F.when(day >= middle, F.col("user_id"))).alias("late"))
             .where("inner + late > 0").collect())
    assert {r.movie_id for r in exact} == set(found)
    for r in exact:
        assert found[r.movie_id] == pytest.approx((r.inner, r.late), rel=0.05)


def test_recent_raters(spark, odd):
    rows = ratings.recent_raters(spark, odd).collect()
    assert {r.movie_id for r in rows} == {
        r[0] for r in valid_rows(T.movie_ratings(spark, odd)).select("movie_id").distinct().collect()}
    assert all(r.last_30_days <= r.last_365_days * 1.05 and r.last_365_days <= r.ever * 1.05 for r in rows)


def test_no_raters(spark, scratch_dir):
    log = spark.createDataFrame([], T.RATINGS_DDL)
    add_raters(log, f"{scratch_dir}/none")
    assert count_raters(read_sketches(spark, f"{scratch_dir}/none"), ever=F.lit(True)).isEmpty()


def test_rank_error_intervals(spark, odd):
    rows = models.rank_error_intervals(spark, odd, ranks=(2, 4)).collect()
    assert {r["rank"] for r in rows} == {2, 4}
    assert all(r.low <= r.rmse <= r.high for r in rows)
    assert sum(r.best_share for r in rows) == pytest.approx(1)
