"""Streaming jobs: results equal the batch jobs after stops and restarts."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from reelrank.operators import ratings as R
from reelrank.operators import titles as TI
from reelrank.sources import tables as T
from reelrank.streaming import jobs

from .compare import duck, same_rows


def _land(df, folder, n, order_col=None):
    """Write ``df`` as ``n`` files (in ``order_col`` order when given)."""
    if order_col:
        ranked = df.withColumn("_b", F.ntile(n).over(Window.orderBy(order_col)))
    else:
        ranked = df.withColumn("_b", F.pmod(F.xxhash64(*df.columns), F.lit(n)) + 1)
    paths = []
    for i in range(1, n + 1):
        path = os.path.join(folder, f"part{i}")
        ranked.where(F.col("_b") == i).drop("_b").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_into(src_paths, landing):
    os.makedirs(landing, exist_ok=True)
    for p in src_paths:
        for name in sorted(os.listdir(p)):
            if name.endswith(".parquet"):
                os.rename(os.path.join(p, name),
                          os.path.join(landing, f"{os.path.basename(p)}-{name}"))


def test_current_ratings_survive_restart(spark, odd, scratch_dir):
    log = T.movie_ratings(spark, odd)
    parts = _land(log, os.path.join(scratch_dir, "staged"), 4, "logged_at")
    landing = os.path.join(scratch_dir, "landing")
    work = os.path.join(scratch_dir, "work")
    _move_into(parts[:2], landing)
    first = jobs.run_current_ratings(spark, landing, work, max_files=1).count()
    assert first > 0
    _move_into(parts[2:], landing)
    final = jobs.run_current_ratings(spark, landing, work, max_files=1)
    expected = R.current_ratings(log).select("user_id", "movie_id", "rating", "rated_at")
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, expected.collect()))
    rejects = jobs.read_quarantine(spark, os.path.join(work, "table"))
    assert rejects.count() == R.rating_rejects(log).count()


def test_current_ratings_batching_does_not_matter(spark, odd, scratch_dir):
    log = T.movie_ratings(spark, odd)
    landing = os.path.join(scratch_dir, "landing")
    _move_into(_land(log, os.path.join(scratch_dir, "staged"), 3), landing)
    one = jobs.run_current_ratings(spark, landing, os.path.join(scratch_dir, "w1"))
    many = jobs.run_current_ratings(spark, landing, os.path.join(scratch_dir, "w2"),
                                    max_files=1)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


def test_daily_counts_and_late_rows(spark, odd, scratch_dir):
    from reelrank.plans.ratings import STREAM_DAILY_MOVIE_COUNTS_SQL
    log = T.movie_ratings(spark, odd)
    parts = _land(log, os.path.join(scratch_dir, "staged"), 4, "logged_at")
    landing = os.path.join(scratch_dir, "landing")
    work = os.path.join(scratch_dir, "work")
    _move_into(parts[:1], landing)
    jobs.run_daily_movie_counts(spark, landing, work, max_files=1).count()
    _move_into(parts[1:], landing)
    counts = jobs.run_daily_movie_counts(spark, landing, work, max_files=1)
    _, expected = duck(odd, STREAM_DAILY_MOVIE_COUNTS_SQL)
    assert same_rows(counts.collect(), expected) is None
    late = jobs.read_late_rows(spark, os.path.join(work, "out"))
    want = R.late_rows(log)
    assert sorted(map(tuple, late.select(*want.columns).collect())) == \
        sorted(map(tuple, want.collect()))


def test_title_matching_stream_equals_batch(spark, odd, scratch_dir):
    lists = T.watch_lists(spark, odd)
    films = T.films(spark, odd)
    parts = _land(lists, os.path.join(scratch_dir, "staged"), 3)
    landing = os.path.join(scratch_dir, "landing")
    work = os.path.join(scratch_dir, "work")
    _move_into(parts[:1], landing)
    jobs.run_title_matching(spark, landing, films, work, max_files=1).count()
    _move_into(parts[1:], landing)
    got = jobs.run_title_matching(spark, landing, films, work, max_files=1)
    want = TI.prepare_title_ratings(lists, films)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_compacted_snapshot_reads_the_same(spark, odd, scratch_dir):
    log = T.movie_ratings(spark, odd)
    parts = _land(log, os.path.join(scratch_dir, "staged"), 4, "logged_at")
    landing = os.path.join(scratch_dir, "landing")
    work = os.path.join(scratch_dir, "work")
    table = os.path.join(work, "table")
    _move_into(parts[:2], landing)
    jobs.run_current_ratings(spark, landing, work, max_files=1).count()
    snap = jobs.compact_current_ratings(spark, table, os.path.join(scratch_dir, "snap1"))
    _move_into(parts[2:], landing)
    jobs.run_current_ratings(spark, landing, work, max_files=1).count()
    with_snap = jobs.read_current_ratings(spark, table, snap)
    without = jobs.read_current_ratings(spark, table)
    assert sorted(map(tuple, with_snap.collect())) == sorted(map(tuple, without.collect()))
    snap2 = jobs.compact_current_ratings(spark, table, os.path.join(scratch_dir, "snap2"), snap)
    again = jobs.read_current_ratings(spark, table, snap2)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, without.collect()))


def test_compacted_title_matches_read_the_same(spark, odd, scratch_dir):
    lists = T.watch_lists(spark, odd)
    films = T.films(spark, odd)
    parts = _land(lists, os.path.join(scratch_dir, "staged"), 3)
    landing = os.path.join(scratch_dir, "landing")
    work = os.path.join(scratch_dir, "work")
    table = os.path.join(work, "table")
    _move_into(parts[:2], landing)
    jobs.run_title_matching(spark, landing, films, work, max_files=1).count()
    snap = jobs.compact_title_matches(spark, table, os.path.join(scratch_dir, "snap"))
    _move_into(parts[2:], landing)
    jobs.run_title_matching(spark, landing, films, work, max_files=1).count()
    got = jobs.read_title_matches(spark, table, snap)
    want = TI.prepare_title_ratings(lists, films)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_a_rating_dated_far_ahead_costs_no_on_time_row(spark, scratch_dir):
    """Made-up log: one rating is dated 19 days after it reached the log."""
    days = [("2020-01-01 10:00:00", "2020-01-01 10:01:00"), ("2020-01-21 10:00:00", "2020-01-02 10:00:00"),
            ("2020-01-03 10:00:00", "2020-01-03 10:01:00"), ("2020-01-02 23:00:00", "2020-01-04 22:00:00"),
            ("2020-01-05 10:00:00", "2020-01-05 10:01:00"), ("2020-01-01 10:00:00", "2020-01-06 10:00:00")]
    landing, work = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "work")
    for i, (rated, logged) in enumerate(days):
        row = spark.createDataFrame([(i, 1, 4.0, rated, logged)],
                                    "user_id long, movie_id long, rating double, rated_at string, logged_at string")
        row = row.withColumn("rated_at", F.to_timestamp("rated_at")).withColumn(
            "logged_at", F.to_timestamp("logged_at"))
        row.write.mode("append").parquet(landing)
        counts = jobs.run_daily_movie_counts(spark, landing, work)
    assert {str(r.day)[-2:]: r.n_ratings for r in counts.collect()} == {
        "01": 1, "21": 1, "03": 1, "02": 1, "05": 1}
    assert jobs.read_late_rows(spark, f"{work}/out").count() == 1
