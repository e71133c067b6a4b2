"""Film profiles and predictions for unrated films against plain versions."""

import json
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.functions.text import ENGLISH_STOP_WORDS
from reelrank.operators import films as FI
from reelrank.plans import films
from reelrank.sources import tables as T


def folded(title):
    title = re.sub(" +", " ", title.lower()).strip(" ")
    found = re.fullmatch("(?s)(.*), (the|an|a)", title)
    return f"{found[2]} {found[1]}" if found else title


def named_year(title):
    years = re.findall(r" \(([0-9]{4})\)", title or "")
    return (folded(re.sub(r" \([0-9]{4}\)", "", title)), years[-1]) if years else None


def as_json(text, kind):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, kind) else None


def plain_predictions(profiles, penalty):
    """Ridge regression on the other nine groups, solved exactly."""
    traits = []
    for p in profiles:
        words = re.findall(r"\w+", (p.plot or "").lower())
        traits.append({(1, g) for g in p.genres or []}
                      | {w for w in words if len(w) > 1 and w not in ENGLISH_STOP_WORDS})
    at = {t: i for i, t in enumerate(set().union(*traits))}
    x = np.zeros((len(profiles), len(at)))
    for i, own in enumerate(traits):
        x[i, [at[t] for t in own]] = 1
    y = np.array([np.nan if p.mean_rating is None else p.mean_rating for p in profiles])
    fold, out = np.array([p.movie_id % 10 for p in profiles]), np.full(len(profiles), np.nan)
    for k in set(fold):
        train = (fold != k) & ~np.isnan(y)
        if train.any():
            centre, mean = x[train].mean(axis=0), y[train].mean()
            own = x[train] - centre
            weights = own.T @ np.linalg.solve(own @ own.T + penalty * np.eye(train.sum()), y[train] - mean)
            out[fold == k] = mean + (x[fold == k] - centre) @ weights
    return out, np.sqrt(np.nanmean((out - y) ** 2))


def test_predictions_equal_exact_ridge_regression(spark, scratch_dir):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    profiles = films.film_profiles(spark, folder).orderBy("movie_id").collect()
    found = films.predict_unrated_films(spark, folder, scratch_dir + "/out").orderBy("movie_id").collect()
    exact = {penalty: plain_predictions(profiles, penalty) for penalty in FI.PENALTIES}
    errors = {r.penalty: r.rmse for r in spark.read.parquet(scratch_dir + "/out/errors").collect()}
    assert errors.keys() == {*exact, None}
    assert all(errors[p] == pytest.approx(rmse, abs=1e-5) for p, (_, rmse) in exact.items())
    best = exact[min(exact, key=lambda p: exact[p][1])][0]
    assert [r.movie_id for r in found] == [p.movie_id for p in profiles]
    assert np.abs(np.array([r.predicted for r in found]) - best).max() < 1e-4


def test_predictions_without_enough_ratings(spark):
    # Made-up films: one alone is rated, so its own group has nothing to learn from.
    ddl = "movie_id long, title string, genres array<string>, plot string, mean_rating double"
    rows = [(1, "A", ["Drama"], None, 4.0), (11, "B", None, "a plot", None), (2, None, [], "", None)]
    found, _ = FI.predict_from_content(spark.createDataFrame(rows, ddl), penalties=(1.0,))
    assert {r.movie_id: r.predicted for r in found.collect()} == {1: None, 11: None, 2: 4.0}
    assert FI.predict_from_content(spark.createDataFrame([], ddl))[0].count() == 0


def test_year_is_the_last_one(spark):
    titles = ["Red (1999) (2001)", "Red (1990-1994)", "Red(1999)", None, "Red (1999) x"]
    rows = spark.createDataFrame([(t,) for t in titles], "title string")
    assert [r[0] for r in rows.select(FI.release_year(F.col("title"))).collect()] == ["2001", None, None, None, "1999"]
