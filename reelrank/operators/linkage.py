"""Titles typed from memory, matched to films by a model that needs no examples.

A typed title is compared with the films that share enough of its telling words, and
each comparison is reduced to a few levels of agreement. Pairs that mean the same film
agree in another way than pairs that only share words, so a mixture of the two kinds is
fitted to how often each pattern of levels occurs (Fellegi and Sunter, 1969, by
expectation maximisation). The model then gives every pair the probability that it is a
match. Patterns are few, whatever the number of titles.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import fold_title
from ..session import written
from .titles import filter_watched, one_edit_keys, strip_year

LEAST_SHARED = 0.4  # of a typed title's weight must lie in words that the film has too
ROUNDS = 500
BELIEF = 20.0  # pairs that the expected kinds count for beside those seen

# Levels of each comparison; 0 is the closest agreement.
LEVELS = {"spelling": 4, "any_order": 4, "numbers": 3, "left_over": 3}


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0))


def candidates(typed: DataFrame, named: DataFrame, least_shared: float = LEAST_SHARED) -> DataFrame:
    """Pairs (typed, named) of distinct texts that share enough words.

    Words count as shared up to one edit. A typed word weighs more the fewer films have
    it, and shared words must hold ``least_shared`` of the typed title's weight. Such a
    film has one of the title's rarest words, up to where the others weigh less than that
    share, so films are looked up by those alone and common words cost nothing.
    """
    film_words = written(named.select("named", F.explode(_words(F.col("named"))).alias("film_word")), "film_words")
    typed_words = written(typed.select("typed", F.explode(_words(F.col("typed"))).alias("word")), "typed_words")
    n_films = named.count()

    def keyed(words: DataFrame, word: str) -> DataFrame:
        return words.withColumn("key", F.explode(one_edit_keys(F.col(word))))
    films_with = film_words.groupBy("film_word").agg(F.count("*").alias("films"))
    alike = written(keyed(typed_words.select("word").distinct(), "word").join(keyed(films_with, "film_word"), "key")
                    .where(F.levenshtein("word", "film_word") <= 1)
                    .select("word", "film_word", "films").distinct(), "words_alike")
    weights = written(alike.groupBy("word").agg(F.sum("films").alias("films")), "word_films")
    weight = F.log((n_films + 1) / (F.least(F.coalesce("films", F.lit(0)), F.lit(n_films)) + 0.5))
    rare_first = Window.partitionBy("typed").orderBy(F.col("weight").desc(), "word")
    whole = Window.partitionBy("typed")
    weighed = written(
        typed_words.join(weights, "word", "left").withColumn("weight", weight)
        .withColumn("needed", least_shared * F.sum("weight").over(whole))
        .withColumn("rest", F.sum("weight").over(whole) - F.sum("weight").over(
            rare_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)) + F.col("weight")), "typed_weights")
    found = (weighed.where(F.col("rest") >= F.col("needed") - 1e-9).join(alike, "word")
             .join(film_words, "film_word").select("typed", "named").distinct())
    shared = F.filter("words", lambda w: F.exists(_words(F.col("named")), lambda f: F.levenshtein(w["word"], f) <= 1))
    held = F.aggregate(shared, F.lit(0.0), lambda total, w: total + w["weight"])
    titles = written(weighed.groupBy("typed", "needed").agg(
        F.collect_list(F.struct("word", "weight")).alias("words")), "weighed_titles")
    return found.join(titles, "typed").where(held >= F.col("needed") - 1e-9).select("typed", "named")


def compared(pairs: DataFrame) -> DataFrame:
    """Add the levels of agreement between ``typed`` and ``named``."""
    def apart(a: Column, b: Column) -> Column:
        share = F.levenshtein(a, b) / F.greatest(F.length(a), F.length(b), F.lit(1))
        return F.when(share <= 0.12, 0).when(share <= 0.25, 1).when(share <= 0.45, 2).otherwise(3)

    def in_order(text: Column) -> Column:
        return F.array_join(F.array_sort(_words(text)), " ")

    def numbers(text: Column) -> Column:
        return F.array_sort(F.regexp_extract_all(text, F.lit(r"\p{N}+"), 0))
    a, b = F.col("typed"), F.col("named")
    one_lacks = (F.size(numbers(a)) == 0) | (F.size(numbers(b)) == 0)

    def left_over(ours: Column, others: Column) -> Column:
        """Whether a word has no counterpart, up to an edit for every four letters."""
        return F.exists(_words(ours), lambda w: ~F.exists(_words(others), lambda o: F.levenshtein(w, o)
                                                          <= F.greatest(F.lit(1), F.length(w) / 4)))
    return pairs.select("*", apart(a, b).alias("spelling"), apart(in_order(a), in_order(b)).alias("any_order"),
                        F.when(numbers(a) == numbers(b), 0).when(one_lacks, 1).otherwise(2).alias("numbers"),
                        (left_over(a, b).cast("int") + left_over(b, a).cast("int")).alias("left_over"))


def fit_mixture(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The probability of a match for each pattern (a row of levels) that occurs
    ``counts`` times.

    Matches are expected to agree closely and others not to. That expectation counts as
    much as ``BELIEF`` pairs, so a kind of error that is rare in these lists still passes
    for one where all else agrees.
    """
    sizes = list(LEVELS.values())
    close = [0.5 ** np.arange(n) / (2 - 0.5 ** (n - 1)) for n in sizes]
    match, other = close, [c[::-1] for c in close]
    share, before = 0.2, math.inf
    chance = np.zeros(len(counts))
    for _ in range(ROUNDS):
        kinds = []
        for tables, prior in ((match, share), (other, 1 - share)):
            each = [np.log(t / t.sum())[patterns[:, i]] for i, t in enumerate(tables)]
            kinds.append(np.log(prior) + np.sum(each, axis=0))
        both = np.logaddexp(*kinds)
        chance = np.exp(kinds[0] - both)
        fit = -float(counts @ both)
        if abs(before - fit) < 1e-9 * abs(fit):
            break
        before = fit
        share = float(np.clip(counts @ chance / counts.sum(), 1e-6, 1 - 1e-6))
        match, other = ([np.bincount(patterns[:, i], counts * kind, len(c)) + BELIEF * expected
                         for i, (c, expected) in enumerate(zip(close, start))]
                        for kind, start in ((chance, close), (1 - chance, [c[::-1] for c in close])))
    return chance


def recover_titles(lists: DataFrame, films: DataFrame, least_chance: float = 0.9) -> DataFrame:
    """For watched titles that equal no film's: the film most likely meant, where that is
    at least ``least_chance`` likely (ties: fewer edits, then the smaller movie_id).

    Returns list_id, title, rating (the list's greatest), movie_id, film_title and chance.
    """
    spark = lists.sparkSession
    catalog = strip_year(films).where(F.col("match_title").isNotNull())
    unmatched = (filter_watched(lists).where(F.col("title").isNotNull())
                 .groupBy("list_id", "title").agg(F.max("my_rating").alias("rating"))
                 .join(catalog.select(F.col("match_title").alias("title")), "title", "left_anti")
                 .withColumn("typed", fold_title(F.col("title"))))
    named = written(catalog.groupBy(fold_title(F.col("match_title")).alias("named"))
                    .agg(F.min(F.struct("movie_id", "title")).alias("film")), "film_names")
    pairs = written(compared(candidates(unmatched.select("typed").distinct(), named)), "compared_titles")
    seen = pairs.groupBy(*LEVELS).agg(F.count("*").alias("n")).orderBy(*LEVELS).collect()  # under 100 patterns
    patterns = np.array([[r[level] for level in LEVELS] for r in seen], dtype=np.int64).reshape(-1, len(LEVELS))
    chances = fit_mixture(patterns, np.array([r.n for r in seen], dtype=np.float64)) if seen else []
    model = spark.createDataFrame([(*map(int, p), float(c)) for p, c in zip(patterns, chances)],
                                  ", ".join(f"{level} int" for level in LEVELS) + ", chance double")
    likely = (pairs.join(F.broadcast(model), list(LEVELS)).where(F.col("chance") >= least_chance)
              .join(named, "named").groupBy("typed").agg(F.min(F.struct(
                  (-F.col("chance")).alias("unlikely"), F.levenshtein("typed", "named").alias("edits"), "film"))
                  .alias("best")))
    return unmatched.join(written(likely, "likely_titles"), "typed").select(
        "list_id", "title", "rating", F.col("best.film.movie_id").alias("movie_id"),
        F.col("best.film.title").alias("film_title"), (-F.col("best.unlikely")).alias("chance"))
