"""Small hand-built cases with answers worked out from each job's rules."""

import math

import pytest

from pyspark.sql import functions as F

from reelrank.functions.text import ENGLISH_STOP_WORDS
from reelrank.operators import content as C
from reelrank.operators import ratings as R
from reelrank.operators import tags as TG
from reelrank.operators import titles as TI

FILMS_DDL = "movie_id bigint, title string, genres string"
LISTS_DDL = "list_id bigint, title string, my_rating int"


def test_stop_words_equal_the_engine_list(spark):
    from pyspark.ml.feature import StopWordsRemover
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")
    assert len(ENGLISH_STOP_WORDS) == 181


def test_strip_year_examples(spark):
    cases = {"Red (1999)": "Red", "Red (1999) (2001)": "Red", "Red(1999)": "Red(1999)",
             "Red (1999-2001)": "Red (1999-2001)", "Red  (1999)": "Red ",
             "Harbor, The (1990)": "Harbor, The", "Red (Alt) (1999)": "Red (Alt)",
             None: None}
    films = spark.createDataFrame([(i, t, "x") for i, t in enumerate(cases)], FILMS_DDL)
    got = {r.title: r.match_title for r in TI.strip_year(films).collect()}
    assert got == cases


def test_title_matching_rules(spark):
    films = spark.createDataFrame(
        [(1, "Red (1950)", "a"), (2, "Red (1999)", "a"), (3, "Blue, The (2000)", "a"),
         (4, "Green (2001)", "a"), (5, None, "a")], FILMS_DDL)
    lists = spark.createDataFrame(
        [(7, "Red", 8), (7, "Red", 9), (7, "The Blue", 7), (7, "Green", 0), (7, None, 5),
         (7, "red", 6), (8, "Red", None)], LISTS_DDL)
    joined = TI.match_titles(lists, films)
    assert sorted((r.movie_id, r.list_id, r.rating) for r in joined.collect()) == \
        [(1, 7, 8), (1, 7, 9), (1, 8, None), (2, 7, 8), (2, 7, 9), (2, 8, None)]
    prepared = TI.prepare_title_ratings(lists, films)
    assert sorted(tuple(r) for r in prepared.collect()) == \
        [(1, "Red", 7, 9), (1, "Red", 8, None)]
    dups = TI.duplicate_title_matches(joined)
    assert sorted((r.movie_id, r.list_id, r.rating, r.ord) for r in dups.collect()) == \
        sorted([(1, 7, 8, 2), (2, 7, 9, 3), (2, 7, 8, 4), (2, 8, None, 2)])
    unmatched = TI.unmatched_watched_titles(lists, films)
    assert sorted((r.list_id, r.title or "", r.n_entries) for r in unmatched.collect()) == \
        [(7, "", 1), (7, "The Blue", 1), (7, "red", 1)]
    summary = {r.list_id: tuple(r)[1:] for r in TI.title_match_summary(lists, films).collect()}
    assert summary == {7: (6, 5, 4, 1, 1), 8: (1, 1, 2, 1, 1)}


def test_filter_watched_keeps_null_ratings(spark):
    lists = spark.createDataFrame([(1, "a", 0), (1, "b", 7), (1, "c", None)], LISTS_DDL)
    assert sorted(r.title for r in TI.filter_watched(lists).collect()) == ["b", "c"]


def test_form_encoding(spark):
    rated = spark.createDataFrame([("Amélie, a+b",), ("Two Words",)], "title string")
    got = {r.title: r.param for r in TI.metadata_requests(rated).collect()}
    assert got == {"Amélie, a+b": "Am%C3%A9lie%2C+a%2Bb", "Two Words": "Two+Words"}


def test_rating_validation_and_rejects(spark):
    ts = "2020-01-01 00:00:00"
    rows = [(1, 1, 4.0, ts, ts), (1, None, 4.0, ts, ts), (1, 1, None, ts, ts),
            (1, 1, 4.0, None, ts), (1, 1, 5.5, ts, ts), (1, 1, 0.0, ts, ts),
            (1, 1, float("nan"), ts, ts), (1, None, None, None, ts)]
    log = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, "
                                      "rated_at string, logged_at string") \
        .withColumn("rated_at", F.to_timestamp("rated_at")) \
        .withColumn("logged_at", F.to_timestamp("logged_at"))
    reasons = sorted(r.reason for r in R.rating_rejects(log).collect())
    assert reasons == sorted(["missing_movie", "missing_rating", "missing_time",
                              "rating_out_of_range", "rating_out_of_range",
                              "rating_out_of_range", "missing_movie"])
    assert R.valid_rows(log).count() == 1


def test_current_ratings_tie_breaks(spark):
    rows = [(1, 1, 3.0, "2020-01-02 00:00:00", "2020-01-02 00:01:00"),
            (1, 1, 3.0, "2020-01-02 00:00:00", "2020-01-02 00:01:00"),
            (1, 1, 4.0, "2020-01-01 00:00:00", "2020-01-05 00:00:00"),
            (1, 1, 2.0, "2020-01-02 00:00:00", "2020-01-02 00:01:00"),
            (1, 2, 1.0, "2020-01-01 00:00:00", "2020-01-01 00:00:00"),
            (1, 2, 5.5, "2020-02-01 00:00:00", "2020-02-01 00:00:00")]
    log = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, "
                                      "rated_at string, logged_at string") \
        .withColumn("rated_at", F.to_timestamp("rated_at")) \
        .withColumn("logged_at", F.to_timestamp("logged_at"))
    got = {(r.user_id, r.movie_id): (r.rating, r.n_events)
           for r in R.current_ratings(log).collect()}
    assert got == {(1, 1): (3.0, 3), (1, 2): (1.0, 1)}


def test_split_is_independent_of_partitioning(spark):
    pairs = spark.range(0, 2000).select(F.col("id").alias("user_id"),
                                        (F.col("id") * 7 % 13).alias("movie_id"),
                                        F.lit(3.0).alias("rating"))
    a = {(r.user_id, r.movie_id): r.split for r in R.split_ratings(pairs).collect()}
    b = {(r.user_id, r.movie_id): r.split
         for r in R.split_ratings(pairs.repartition(7)).collect()}
    assert a == b
    share = sum(1 for s in a.values() if s == "train") / len(a)
    assert 0.55 < share < 0.65
    one = spark.createDataFrame([(4, 17, 1.0)], "user_id bigint, movie_id bigint, rating double")
    import hashlib
    h = int(hashlib.md5(b"0:4:17").hexdigest()[:8], 16) % 10
    expected = "train" if h < 6 else ("validation" if h < 8 else "test")
    assert R.split_ratings(one).first().split == expected


def test_median_is_lower_median(spark):
    rows = [(1, 1.0), (1, 2.0), (1, 3.0), (1, 4.0), (2, 5.0), (3, 0.5), (3, 4.5), (3, 4.5)]
    cur = spark.createDataFrame(rows, "movie_id bigint, rating double")
    got = {r.movie_id: r.approx_median for r in R.median_rating(cur).collect()}
    assert got == {1: 2.0, 2: 5.0, 3: 4.5}


def test_rake_degrees_and_keywords(spark):
    docs = spark.createDataFrame(
        [("t", "Deep space probe finds a deep signal, and the probe."), ("n", None)],
        "title string, plot string")
    deg = {r.word: r.degree for r in C.word_degrees(docs).collect()}
    assert deg == {"deep": 6, "space": 4, "probe": 5, "finds": 4, "signal": 2}
    kw = {r.title: r.keywords for r in C.extract_keywords(docs).collect()}
    assert kw == {"t": "deep space probe finds signal", "n": ""}
    upper = spark.createDataFrame([("t", "DEEP Space")], "title string, plot string")
    assert C.extract_keywords(upper).first().keywords == "deep space"
    mine = C.extract_keywords(docs, stop_words=["deep"]).where("title = 't'").first()
    assert mine.keywords == "space probe finds a signal and the"


def test_cosine_examples(spark):
    kws = spark.createDataFrame([("x", "aa bb"), ("y", "aa cc"), ("z", "")],
                                "title string, keywords string")
    counts = C.term_counts(kws)
    pairs = [tuple(r) for r in C.cosine_pairs(counts).collect()]
    assert len(pairs) == 1 and pairs[0][:2] == ("x", "y")
    assert math.isclose(pairs[0][2], 0.5)


def test_cosine_salted_grid_matches_plain_join(spark):
    import random
    rnd = random.Random(3)
    vocab = [f"w{i}" for i in range(30)]
    rows = [(f"d{i:03d}", " ".join(rnd.sample(vocab, rnd.randint(1, 8)))) for i in range(120)]
    rows.append(("hot", " ".join(vocab)))
    counts = C.term_counts(spark.createDataFrame(rows, "title string, keywords string"))
    salted = {(a, b): s for a, b, s in C.cosine_pairs(counts, chunk=4).collect()}
    plain = {(a, b): s for a, b, s in C.cosine_pairs(counts, chunk=10**6).collect()}
    assert salted.keys() == plain.keys()
    assert all(math.isclose(salted[k], plain[k]) for k in plain)
    # brute force over the sets themselves
    sets = {t: set(k.split()) for t, k in rows}
    brute = {}
    for a in sets:
        for b in sets:
            if a < b and sets[a] & sets[b]:
                brute[(a, b)] = len(sets[a] & sets[b]) / math.sqrt(len(sets[a]) * len(sets[b]))
    assert brute.keys() == plain.keys()
    assert all(math.isclose(brute[k], plain[k]) for k in brute)
    approx = {(a, b) for a, b, s in C.approx_similar_pairs(counts, 0.5, chunk=4).collect()}
    assert approx == {k for k, v in brute.items() if v >= 0.5}


def test_similar_titles_excludes_query_and_fills_with_zeros(spark):
    kws = spark.createDataFrame(
        [("a", "xx yy"), ("b", "xx yy"), ("c", "qq"), ("d", ""), ("e", "xx")],
        "title string, keywords string")
    counts = C.term_counts(kws)
    docs = kws.select("title")
    got = [(r.rank, r.title) for r in C.similar_titles(counts, docs, "b").collect()]
    assert got == [(1, "a"), (2, "e"), (3, "c"), (4, "d")]
    everything = C.similar_titles_all(counts, docs, k=2).collect()
    by_q = {}
    for r in everything:
        by_q.setdefault(r.query_title, []).append((r.rank, r.title))
    assert by_q["b"] == [(1, "a"), (2, "e")]
    assert by_q["d"] == [(1, "a"), (2, "b")]
    assert by_q["c"] == [(1, "a"), (2, "b")]
    assert C.similar_titles(counts, docs, "missing").count() == 0


# Made-up dump lines for the test: good pages, a truncated line, a non-string
# link, a null title and trailing text.
LINK_LINES = [(0, '["A",{"x":1},["y","x","x"],"9%"]'), (1, '["B",{},["x","y","z"]]'),
              (2, '["A",{},["y"]]'), (3, '["C",{},["x"'), (4, '["D",{},["x",1]]'),
              (5, '[null,{},["y"]]'), (6, '["E",{},[]] trailing')]


@pytest.fixture()
def small_partitions(spark):
    """Shuffle partitions count as skewed from 16 KB, and no table is broadcast."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _final_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_hot_title_is_split_over_tasks(spark, small_partitions):
    lists = spark.range(0, 40000, 1, 8).selectExpr(
        "id AS list_id", "if(id % 2 = 0, 'Hot', concat('T', id)) AS title", "3 AS my_rating")
    films = spark.createDataFrame([(1, "T1 (1990)", None), (2, None, None)], FILMS_DDL)
    unmatched = TI.unmatched_watched_titles(lists, films)
    assert len(unmatched.collect()) == 39999
    assert "skew=true" in _final_plan(unmatched)


def test_a_hot_term_is_split_over_tasks(spark, small_partitions, monkeypatch):
    """Half of all counts are of one term; the plan is taken before its checkpoint."""
    plans = []
    checkpoint = type(spark.range(1)).checkpoint

    def seen(df, eager=True):
        df.collect()
        plans.append(_final_plan(df))
        return checkpoint(df, eager)
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", seen)
    counts = spark.range(0, 40000, 1, 8).selectExpr(
        "concat('D', id div 2) AS title", "if(id % 2 = 0, 'hot', concat('t', id % 9999)) AS term", "id % 7 + 1 AS n")
    post = C.weighted_postings(counts)
    assert post.where("term = 'hot' AND df = 20000").count() == 20000
    assert "skew=true" in plans[-1]


def test_extract_plot_cases(spark):
    # Made-up response bodies, some deliberately broken.
    bodies = [('{"Plot":"x\\ty \\u00e9"}',), ('{"Error":"e"}',), ('{"Plot":"N/A"}',),
              ('{"Plot":"cut',), ('',), ('["Plot"]',), ('{"Plot":"a"} tail',)]
    resp = spark.createDataFrame([("t", b, None) for (b,) in bodies],
                                 "title string, body string, fetched_at timestamp")
    got = [r.plot for r in C.extract_plot(resp).collect()]
    assert got == ["x\ty é", None, "N/A", None, None, None, None]


def test_collapse_tags_order(spark):
    tags = spark.createDataFrame(
        [(2, 1, "b", "2020-01-01 00:00:00"), (1, 1, "a", "2020-01-01 00:00:00"),
         (1, 1, None, "2019-01-01 00:00:00"), (1, 1, "", "2021-01-01 00:00:00"),
         (1, 1, "a", "2020-01-01 00:00:00"), (1, 2, None, "2020-01-01 00:00:00")],
        "user_id bigint, movie_id bigint, tag string, tagged_at string") \
        .withColumn("tagged_at", F.to_timestamp("tagged_at"))
    got = [tuple(r) for r in TG.collapse_tags(tags).collect()]
    assert got == [(1, 4, "a a b ")]


def test_preview_rows(spark):
    films = spark.createDataFrame([(i, f"t{i}", "g") for i in (9, 3, 7, 1, 5, 2)], FILMS_DDL)
    got = [(r.pos, r.movie_id) for r in TI.preview_rows(films).collect()]
    assert got == [(1, 1), (2, 2), (3, 3), (4, 5), (5, 7)]


def test_similar_titles_all_matches_brute_force(spark):
    import random
    rnd = random.Random(11)
    common = [f"cc{i}" for i in range(6)]
    rare = [f"rr{i}" for i in range(80)]
    rows = []
    for i in range(90):
        words = rnd.sample(common, rnd.randint(0, 4)) + rnd.sample(rare, rnd.randint(0, 3))
        rows.append((f"d{i:02d}", " ".join(words)))
    rows.append(("twin1", "rr1 rr2 cc1"))
    rows.append(("twin2", "rr1 rr2 cc1"))
    kws = spark.createDataFrame(rows, "title string, keywords string")
    counts = C.term_counts(kws)
    got = {}
    for r in C.similar_titles_all(counts, kws.select("title"), k=4, chunk=3).collect():
        got.setdefault(r.query_title, []).append((r.rank, r.title, round(r.score, 9)))
    sets = {t: set(w.split()) for t, w in rows}
    titles = sorted(sets)
    for q in titles:
        scored = []
        for t in titles:
            if t == q:
                continue
            inter = len(sets[q] & sets[t])
            sc = inter / math.sqrt(len(sets[q]) * len(sets[t])) if inter else 0.0
            scored.append((-round(sc, 6), t, sc))
        want = [(i + 1, t, round(sc, 9)) for i, (_, t, sc) in enumerate(sorted(scored)[:4])]
        assert sorted(got[q]) == want, q


def test_small_scores_fill_places_with_their_own_value(spark):
    counts = spark.createDataFrame([("a", "x", 1), ("a", "y", 5_000_000), ("b", "x", 1), ("c", "z", 1)],
                                   "title string, term string, n long")
    titles = spark.createDataFrame([("a",), ("b",), ("c",)], "title string")
    found = {(r.query_title, r.rank): (r.title, r.score)
             for r in C.similar_titles_all(counts, titles, k=2).collect()}
    assert found["a", 1][0] == "b" and found["a", 1][1] == pytest.approx(2e-7)
    assert found["a", 2] == ("c", 0.0)
