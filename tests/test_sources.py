"""File round trips and gap-free numbering."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from reelrank.operators.indexing import global_index
from reelrank.operators.content import extract_plot
from reelrank.sources import delimited as D

# Made-up catalog rows for the test: commas, quotes, blanks, digits-only and
# non-ASCII titles, empty strings and nulls.
ODD_TITLES = [(1, 'Night, "Iron", and Others (1990)', "Drama"),
              (2, "300", "Action|War"), (3, "Trailing blank (2001) ", ""),
              (4, " leading", None), (5, "Zoë (1999)", "(none)"),
              (6, None, "Comedy"), (7, "multi\nline", "a,b"), (8, "", "x")]
SCHEMA = "movie_id bigint, title string, genres string"


def test_csv_round_trip_keeps_every_character(spark, scratch_dir):
    df = spark.createDataFrame(ODD_TITLES, SCHEMA)
    path = os.path.join(scratch_dir, "catalog")
    D.write_csv(df, path)
    back = D.read_csv(spark, path, SCHEMA)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == ODD_TITLES


def test_csv_refuses_existing_folder_unless_asked(spark, scratch_dir):
    df = spark.createDataFrame(ODD_TITLES[:2], SCHEMA)
    path = os.path.join(scratch_dir, "catalog")
    D.write_csv(df, path)
    with pytest.raises(Exception):
        D.write_csv(df, path)
    D.write_csv(df.limit(1), path, overwrite=True)
    assert D.read_csv(spark, path, SCHEMA).count() == 1


def test_csv_binds_columns_by_header(spark, scratch_dir):
    swapped = spark.createDataFrame([(5, 0, 7)], "movie_id int, user_id int, rating int")
    path = os.path.join(scratch_dir, "swapped")
    D.write_csv(swapped, path)
    row = D.read_csv(spark, path, "user_id int, movie_id int, rating int").first()
    assert row.asDict() == {"user_id": 0, "movie_id": 5, "rating": 7}
    with pytest.raises(Exception):
        D.read_csv(spark, path, "user_id int, stars int").collect()


def test_csv_keeps_a_nul_character(spark, scratch_dir):
    path = os.path.join(scratch_dir, "nul")
    D.write_csv(spark.createDataFrame([(1, "\0"), (2, None), (3, "")], "a int, b string"), path)
    assert sorted(map(tuple, D.read_csv(spark, path, "a int, b string").collect())) == [
        (1, "\0"), (2, None), (3, "")]


def test_tsv_round_trip_of_free_text(spark, scratch_dir):
    rows = [(1, "t", 1, 7, 'a\ttab, a "quote"\nand é'), (2, "u", 1, None, None)]
    ddl = "movie_id bigint, title string, list_id bigint, rating int, plot string"
    path = os.path.join(scratch_dir, "plots")
    D.write_tsv(spark.createDataFrame(rows, ddl), path)
    assert sorted(map(tuple, D.read_tsv(spark, path, ddl).collect())) == rows


def test_global_index_is_gap_free_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(13)
    got = global_index(df, ["k"], "i", partitions=6).collect()
    assert sorted((r.i, r.k) for r in got) == [(i, i) for i in range(5000)]


def test_scan_ratings_binds_by_name(spark, scratch_dir):
    path = os.path.join(scratch_dir, "r.csv")
    with open(path, "w") as f:
        f.write("movieId,user_id,rating\r\n5,0,7")
    row = D.scan_ratings(spark, path, user_col="user_id").first()
    assert (row.user_id, row.movie_id, row.rating) == (0, 5, 7.0)


def test_scan_catalog_keeps_quoted_titles(spark, scratch_dir):
    path = os.path.join(scratch_dir, "films.csv")
    with open(path, "w") as f:
        f.write('movieId,title,genres\n1,"X, The ""Y"", z (1995)",a\n2,300,b')
    rows = sorted(map(tuple, D.scan_catalog(spark, path).collect()))
    assert rows == [(1, 'X, The "Y", z (1995)', "a"), (2, "300", "b")]



# Lines and whether they are one JSON array of the expected form; all are made up for the test.
JSON_CASES = [('["A",{},["x"]]', True), ('["A",{},["x"]]\r', True), (' \t["A",{},["x"]]\n', True),
              ('["A",{"k":1,"k":2},["x"]]', True), ('["A",{},["x"]] junk]', False),
              ('["A",{},["x"]],["B",{},["y"]]', False), ('["A",{},["x"]]["B"]', False),
              ('["A",{},["x"]', False), ('["A",{},["x"]]]', False), ("", False), (None, False)]


def test_plots_come_from_valid_json_only(spark):
    bodies = ['{"Plot":"a"}', '{"Plot":"a"}\r\n', '{"x":1,"x":2,"Plot":"a"}', '{"Plot":"a"}{"x":1}',
              '{"Plot":"a"},{"x":1}', '{"Plot":"a"}}', '{"Plot":"a"']
    table = spark.createDataFrame([(str(i), b, None) for i, b in enumerate(bodies)],
                                  "title string, body string, fetched_at timestamp")
    plots = {r.title: r.plot for r in extract_plot(table).collect()}
    assert [plots.get(str(i)) for i in range(len(bodies))] == ["a"] * 3 + [None] * 4


def test_a_rerun_replaces_earlier_output(spark, scratch_dir, odd):
    from reelrank.plans import titles
    for job, folder, ddl in (
            (titles.prepare_title_ratings, "job/with_title", titles.RATED_DDL),
            (titles.prepare_title_ratings, "job/ids_only", titles.RATED_IDS_DDL),
            (titles.catalog_csv_roundtrip, "catalog", "movie_id BIGINT, title STRING, genres STRING")):
        folder = os.path.join(scratch_dir, folder)
        # Made up: a row that an earlier run left behind.
        D.replace_csv(spark.createDataFrame([(-5,)], "movie_id long"), folder)
        rows = job(spark, odd, out_dir=folder if job is titles.catalog_csv_roundtrip else os.path.dirname(folder))
        newest = D.read_newest_csv(spark, folder, ddl)
        assert newest.count() == rows.count() and newest.where("movie_id = -5").isEmpty()


LOG_DDL = "user_id long, movie_id long, rating double, rated_at timestamp, logged_at timestamp"


def stored_files(table):
    return {os.path.join(d, f) for d, _, files in os.walk(table) for f in files}


def test_merges_into_the_rating_table(spark, scratch_dir, odd):
    from reelrank.operators.ratings import current_ratings
    from reelrank.sources import rating_table as RT
    from reelrank.sources import tables as T
    log, table = T.movie_ratings(spark, odd), os.path.join(scratch_dir, "ratings")
    # Newer rows first: an older rating that comes later must not win.
    parts = [log.where("day(rated_at) > 15"), log.where("day(rated_at) <= 15"), log.where("rated_at is null")]
    assert RT.merge_log(parts[0], table) == RT.BUCKETS
    for part in parts[1:]:
        RT.merge_log(part, table)
    rows = sorted(map(tuple, RT.read_current(spark, table).collect()))
    assert rows == sorted(map(tuple, current_ratings(log).collect()))

    before = stored_files(table)
    assert RT.merge_log(log, table) == 0 and stored_files(table) == before
    now = dt.datetime(2030, 1, 1)
    one = spark.createDataFrame([(rows[0][0], rows[0][1], 0.5, now, now)], LOG_DDL)
    assert RT.merge_log(one, table) == 1 and before < stored_files(table)
    after = sorted(map(tuple, RT.read_current(spark, table).collect()))
    assert after[1:] == rows[1:] and after[0] == (*rows[0][:2], 0.5, now, rows[0][4] + 1)


def test_merge_of_an_empty_log(spark, scratch_dir):
    from reelrank.sources import rating_table as RT
    empty, table = spark.createDataFrame([], LOG_DDL), os.path.join(scratch_dir, "none")
    for _ in range(2):
        assert RT.merge_log(empty, table) == 0
        assert RT.read_current(spark, table).count() == 0


def test_jobs_read_csv_inputs(spark, scratch_dir, odd):
    from reelrank.sources import tables as T
    catalog = os.path.join(scratch_dir, "catalog")
    films = T.films(spark, odd)
    D.write_csv(films.select("genres", "title", films["movie_id"].alias("movieId")), catalog)
    key = lambda r: r[0]
    assert sorted(map(tuple, D.scan_catalog(spark, catalog).collect()), key=key) == \
        sorted(map(tuple, films.collect()), key=key)


def test_types_are_inferred_from_every_value(spark, scratch_dir):
    # Made-up values: each column has one that decides its type, and a null.
    ddl = "whole string, real string, time string, text string, none string, wide string"
    rows = [("1", "1", "2020-01-02 03:04:05.000001", "7", None, "9223372036854775808"),
            ("-9223372036854775808", "NaN", "2020-01-02T03:04", 'a,"b"\nc', None, "1"),
            (None, "-1.5e3", None, "", None, None)]
    source, table = os.path.join(scratch_dir, "untyped"), os.path.join(scratch_dir, "typed")
    D.write_csv(spark.createDataFrame(rows, ddl), source)
    report = {r.column_name: (r.position, r.data_type, r.n_rows, r.non_null)
              for r in D.import_untyped(spark, source, table).collect()}
    assert report == {"whole": (1, "BIGINT", 3, 2), "real": (2, "DOUBLE", 3, 3),
                      "time": (3, "TIMESTAMP", 3, 2), "text": (4, "STRING", 3, 3),
                      "none": (5, "STRING", 3, 0), "wide": (6, "DOUBLE", 3, 2)}
    typed = spark.read.parquet(table)
    assert dict(typed.dtypes)["whole"] == "bigint" and typed.where("text = ''").count() == 1
