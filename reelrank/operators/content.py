"""Content similarity from plot text: keywords, term counts and cosine.

Plots come from stored lookup responses; the latest response per title wins.
Keywords follow rapid automatic keyword extraction (Rose et al., 2010):
stop words and punctuation split the text into phrases, and a word's degree
is the summed length of the phrases it occurs in. Titles are compared by the
cosine of their keyword-term count vectors.

Tokenising and keyword extraction are row-local array expressions. Titles are
compared in blocks of documents, films by their raters in parts of the ratings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import (WORD, json_document, json_string_member,
                              stop_word_array, terms, tokens, words)
from ..session import checkpoint_dir, written
from .cosine import DOCS_HELD, best_cosines, numbered_terms, pairs_above, term_vectors
from .shared_raters import best_partners

K = 10


# --- plots -------------------------------------------------------------------

def extract_plot(responses: DataFrame) -> DataFrame:
    """title, fetched_at, plot: the string member 'Plot' of each body, or null
    when the body is empty, not valid JSON, not an object or has no plot."""
    doc = json_document(F.col("body"), "{")
    return responses.select("title", "fetched_at",
                            json_string_member(doc, "$.Plot").alias("plot"))


def latest_plot_per_title(responses: DataFrame) -> DataFrame:
    """The plot of each title's latest response (ties: greater body)."""
    latest = (responses.groupBy("title")
              .agg(F.max(F.struct("fetched_at", "body")).alias("w"))
              .select("title", F.col("w.fetched_at").alias("fetched_at"),
                      F.col("w.body").alias("body")))
    return extract_plot(latest).select("title", "plot", "fetched_at")


# --- keywords ----------------------------------------------------------------

def _is_content_word(tok: Column, stops: Column) -> Column:
    return tok.rlike("^" + WORD + "$") & ~F.array_contains(stops, tok)


def word_degrees(docs: DataFrame, stop_words=None, key: str = "title",
                 text: str = "plot") -> DataFrame:
    """key, word, degree: summed phrase length over each word's occurrences.

    Breaks (stop words and punctuation) are replaced by a marker, the tokens
    joined with blanks and the text split on the marker, which yields the
    phrases in one linear pass per document.
    """
    stops = stop_word_array(stop_words)
    marker = "\u0001"
    marked = F.transform(tokens(F.col(text)),
                         lambda t: F.when(_is_content_word(t, stops), t)
                                    .otherwise(F.lit(marker)))
    phrases = F.split(F.array_join(marked, " "), marker)
    phrase_words = F.transform(
        phrases, lambda p: F.filter(F.split(F.trim(p), " "), lambda w: w != F.lit("")))
    per_phrase = (docs.where(F.col(text).isNotNull())
                  .select(key, F.explode(phrase_words).alias("ws"))
                  .where(F.size("ws") > 0))
    return (per_phrase.select(key, F.size("ws").alias("len"), F.explode("ws").alias("word"))
            .groupBy(key, "word").agg(F.sum("len").cast("bigint").alias("degree")))


def keyword_expr(text: Column, stop_words=None) -> Column:
    """Distinct non-stop words of ``text`` in first-appearance order, joined
    by single blanks; '' for a null text."""
    kept = F.array_except(words(text), stop_word_array(stop_words))
    return F.coalesce(F.array_join(kept, " "), F.lit(""))


def extract_keywords(docs: DataFrame, stop_words=None, key: str = "title",
                     text: str = "plot") -> DataFrame:
    return docs.select(key, keyword_expr(F.col(text), stop_words).alias("keywords"))


def term_counts(keywords: DataFrame, key: str = "title") -> DataFrame:
    """key, term, n: occurrences of each term of two or more characters."""
    return (keywords.select(key, F.explode(terms(F.col("keywords"))).alias("term"))
            .groupBy(key, "term").agg(F.count("*").alias("n")))


def build_vocabulary(counts: DataFrame, key: str = "title") -> DataFrame:
    """term, term_index (code-point order from 0), df (titles holding it)."""
    from .indexing import global_index
    df = counts.groupBy("term").agg(F.count_distinct(key).alias("df"))
    return global_index(df, ["term"], "term_index").select("term", "term_index", "df")


# --- cosine ------------------------------------------------------------------

def weighted_postings(counts: DataFrame, key: str = "title") -> DataFrame:
    """key, term, n, ss, w, df: counts with the vector's integer squared norm
    ``ss``, the unit weight ``w = n / sqrt(ss)`` and the term's document
    frequency ``df``.

    The postings are checkpointed once: the text parsing upstream runs a single
    time and the lineage of what reads them starts here. The counts are
    written first and the totals read back, so that a term or vector with a large
    share of all counts is split over tasks when it meets its total.
    """
    checkpoint_dir(counts.sparkSession)
    counts = written(counts.select(key, "term", "n"), "term_counts")
    norms = written(counts.groupBy(key).agg(F.sum(F.col("n") * F.col("n")).alias("ss")), "norms")
    dfs = written(counts.groupBy("term").agg(F.count("*").alias("df")), "document_frequencies")
    return (counts.join(norms, key).join(dfs, "term")
                  .select(key, "term", "n", "ss",
                          (F.col("n") / F.sqrt(F.col("ss"))).alias("w"), "df")
                  .checkpoint(eager=True))


def _cosine(dot: Column, ssa: Column, ssb: Column) -> Column:
    """dot / (|a| |b|) from the integer dot product and squared norms, so
    the only rounding is the final square root and division."""
    score = dot.cast("double") / F.sqrt(ssa.cast("double") * ssb.cast("double"))
    return F.least(score, F.lit(1.0))


def cosine_pairs(counts: DataFrame, key: str = "title",
                 chunk: int = DOCS_HELD) -> DataFrame:
    """key_a, key_b, score for every pair (key_a < key_b) sharing a term.

    Nearly all titles share some term with each other, so the pairs are the largest data
    of the job: tasks make them from blocks of ``chunk`` documents and pass them on."""
    return pairs_above(counts, key, block=chunk)


def _rank_key(score: Column) -> Column:
    return F.round(score, 6)


def smallest_keys(docs: DataFrame, n: int, key: str = "title") -> list:
    """The ``n`` smallest keys in binary order (a bounded driver-side list)."""
    return [r[0] for r in docs.select(key).distinct().orderBy(key).limit(n).collect()]


def similar_titles_all(counts: DataFrame, docs: DataFrame, k: int = K,
                       key: str = "title", chunk: int = DOCS_HELD,
                       query_col: str = "query_title", match_col: str = "title") -> DataFrame:
    """For every document q: its k most similar other documents.

    Order: score rounded to 6 places descending, then key ascending; places
    left after the scores that round to more than zero are filled in key order,
    each row with its own score, however small.

    Documents are first numbered 0.. in key order, so id order is key order. Each is
    scored against blocks of ``chunk`` documents, and only its best leave a task. Keys
    are attached again only to the k rows per document.
    The zero-score fill never needs more than the 2k+1 smallest keys (at
    most k partners and q itself are excluded), which are ids 0..2k.
    """
    from .indexing import global_index
    ids = global_index(docs.select(key).distinct(), [key], "_doc")
    vectors = written(term_vectors(numbered_terms(counts.join(ids, key).select("_doc", "term", "n")), "_doc")
                      .withColumnRenamed("_doc", "id"), "term_vectors")
    # Where places are left to fill, at most 2k+1 small scores come after fewer than k others.
    best = best_cosines(vectors.withColumn("seen", F.array("id")), vectors, 3 * k + 1, chunk, k).select(
        F.col("id").alias("q"), F.col("other_id").alias("t"), "score", "rank")
    tops = best.groupBy("q").agg(
        F.array_sort(F.collect_list(F.struct("rank", "t", "score"))).alias("best"))
    fill = F.sequence(F.lit(0).cast("bigint"), F.lit(2 * k).cast("bigint"))
    queries = ids.select(F.col("_doc").alias("q"))
    rows = F.coalesce(F.col("best"), F.array().cast(
        "array<struct<rank:int,t:bigint,score:double>>"))
    joined = (queries.join(tops, "q", "left")
              .withColumn("top", F.slice(F.filter(rows, lambda x: _rank_key(x["score"]) > 0), 1, k))
              .withColumn("small", F.filter(rows, lambda x: _rank_key(x["score"]) == 0)))
    taken = F.transform(F.col("top"), lambda x: x["t"])
    n_docs = F.lit(ids.count())
    extra = F.filter(fill, lambda x: (x != F.col("q")) & (x < n_docs)
                     & ~F.array_contains(taken, x))
    need = F.greatest(F.lit(k) - F.size("top"), F.lit(0))

    def own_score(t: Column) -> Column:
        found = F.get(F.filter("small", lambda x: x["t"] == t), 0)["score"]
        return F.coalesce(found, F.lit(0.0))
    fill_rows = F.transform(
        F.slice(extra, 1, need),
        lambda x, i: F.struct((F.size("top") + i + 1).cast("int").alias("rank"),
                              x.alias("t"), own_score(x).alias("score")))
    allrows = F.when(need > 0, F.concat(F.col("top"), fill_rows)).otherwise(F.col("top"))
    ranked = joined.select("q", F.explode(allrows).alias("r")).select(
        "q", F.col("r.rank").cast("int").alias("rank"), F.col("r.t").alias("t"),
        F.col("r.score").alias("score"))
    qkeys = ids.select(F.col("_doc").alias("q"), F.col(key).alias(query_col))
    tkeys = ids.select(F.col("_doc").alias("t"), F.col(key).alias(match_col))
    return (ranked.join(qkeys, "q").join(tkeys, "t")
                  .select(query_col, "rank", match_col, "score"))


def similar_titles(counts: DataFrame, docs: DataFrame, q: str | None = None,
                   k: int = K, key: str = "title") -> DataFrame:
    """The k documents most similar to ``q``.

    Only q's own terms are joined against the counts, and only documents that
    share one get a norm, so the cost is that of q's terms, not of all documents.
    ``q`` defaults to the smallest key whose vector is not empty.
    """
    counts = written(counts.select(key, "term", "n"), "term_counts")
    if q is None:
        first = counts.select(F.min(key)).first()[0]
        if first is None:
            return _empty_similar(docs.sparkSession)
        q = first
    mine = counts.where(F.col(key) == F.lit(q)).select("term", F.col("n").alias("nq"))
    own_ss = mine.agg(F.sum(F.col("nq") * F.col("nq"))).first()[0]
    dots = written(counts.where(F.col(key) != F.lit(q)).join(mine, "term")
                   .groupBy(key).agg(F.sum(F.col("n") * F.col("nq")).alias("dot")), "shared_terms")
    norms = (counts.join(dots.select(key), key, "left_semi")
             .groupBy(key).agg(F.sum(F.col("n") * F.col("n")).alias("ss")))
    scored = dots.join(norms, key).select(
        F.col(key).alias("t"),
        _cosine(F.col("dot"), F.col("ss"), F.lit(own_ss)).alias("score"))
    positive = scored.where(_rank_key(F.col("score")) > 0)
    order = [_rank_key(F.col("score")).desc(), F.col("t").asc()]
    top_pos = positive.orderBy(*order).limit(k)
    fill_keys = [x for x in smallest_keys(docs, 2 * k + 1, key) if x != q]
    exists = docs.where(F.col(key) == F.lit(q)).limit(1).count() > 0
    if not exists:
        return _empty_similar(docs.sparkSession)
    spark = docs.sparkSession
    fill = spark.createDataFrame([(x,) for x in fill_keys], "t string")
    zeros = (fill.join(top_pos.select("t"), "t", "left_anti")
                 .join(scored, "t", "left")
                 .select("t", F.coalesce("score", F.lit(0.0)).alias("score")))
    ranked = top_pos.unionByName(zeros).orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"),
                         F.col("t").alias(key), "score")


def _empty_similar(spark) -> DataFrame:
    return spark.createDataFrame([], "rank int, title string, score double")


def approx_similar_pairs(counts: DataFrame, threshold: float = 0.5,
                         key: str = "title", chunk: int = DOCS_HELD) -> DataFrame:
    """Pairs with cosine >= threshold: none is missed, none is returned falsely, and the
    scores are exact. Pairs below it never leave the task that scored them."""
    return pairs_above(counts, key, threshold, chunk)


def tag_term_counts(tags: DataFrame, stop_words=None) -> DataFrame:
    """movie_id, term, n: terms (two or more characters, lower-cased, stop
    words left out) of each movie's tags, one row per tag, counted with repeats,
    so a tag many users typed weighs more."""
    stops = stop_word_array(stop_words)
    kept = F.filter(terms(F.col("tag")), lambda t: ~F.array_contains(stops, t))
    return (tags.select("movie_id", F.explode(kept).alias("term"))
            .groupBy("movie_id", "term").agg(F.count("*").alias("n")))


def co_rated_films(current: DataFrame, k: int = K) -> DataFrame:
    """For every film, the k films most alike by cosine of their users' ratings, with
    the number of users who rated both.

    Ratings are whole numbers of half stars, so the sums behind a score are exact.
    Order: score rounded to 6 places descending, then movie_id.
    """
    halves = current.select("movie_id", "user_id", (F.col("rating") * 2).cast("bigint").alias("n"))
    best = Window.partitionBy("movie_id").orderBy(_rank_key(F.col("score")).desc(), "similar_movie_id")
    return (best_partners(halves, k)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("movie_id", F.col("rank").cast("int").alias("rank"), "similar_movie_id",
                    "n_common", "score"))


def recommend_by_plot(rated: DataFrame, watched: DataFrame, counts: DataFrame, k: int = K,
                      chunk: int = DOCS_HELD) -> DataFrame:
    """For every list, the k titles whose plot terms are most like those of its rated
    titles, weighted by rating; titles ``watched`` (list_id, title) are left out.

    Order: score rounded to 6 places descending, then title. Lists are compared with
    blocks of ``chunk`` titles.
    """
    from .indexing import global_index
    counts = written(counts.select("title", "term", "n"), "term_counts")
    titles = written(global_index(term_vectors(counts, "title"), ["title"], "id"), "title_vectors")
    profiles = (rated.where(F.col("rating").isNotNull()).join(counts, "title")
                .groupBy("list_id", "term").agg(F.sum(F.col("rating") * F.col("n")).alias("n")))
    lists = written(global_index(profiles.select("list_id").distinct(), ["list_id"], "id")
                    .select("id", F.col("list_id").alias("_list")), "lists")

    def by_list(rows: DataFrame) -> DataFrame:
        return rows.join(lists, F.col("list_id").eqNullSafe(F.col("_list"))).drop("_list")

    seen = (by_list(watched.select("list_id", "title").join(titles.select("title", F.col("id").alias("at")), "title"))
            .groupBy("id").agg(F.collect_set("at").alias("seen")))
    asked = written(term_vectors(by_list(profiles), "id").join(seen, "id", "left")
                    .withColumn("seen", F.coalesce("seen", F.array().cast("array<long>"))), "profiles")
    best = best_cosines(asked, titles.select("id", "terms", "counts"), k, chunk)
    return (best.join(lists, "id").join(titles.select(F.col("id").alias("other_id"), "title"), "other_id")
            .select(F.col("_list").alias("list_id"), F.col("rank").cast("int").alias("rank"), "title", "score"))
