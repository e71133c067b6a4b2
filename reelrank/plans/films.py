"""Jobs over the whole catalog that bring all sources together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import films as FI
from ..operators import ratings as R
from ..session import new_run_dir
from ..sources import tables as T


def film_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record of every catalog film: ratings, tags, plot and links."""
    return FI.film_profiles(T.films(spark, tables_dir), R.current_ratings(T.movie_ratings(spark, tables_dir)),
                            T.movie_tags(spark, tables_dir), T.lookup_responses(spark, tables_dir),
                            T.link_dump(spark, tables_dir))


def predict_unrated_films(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Average stars that each film's genres and plot suggest, as for one that nobody has
    rated yet. The error of every penalty tried, and of predicting the mean, is written as
    the table ``errors`` under ``out_dir``, a fresh folder by default."""
    predicted, errors = FI.predict_from_content(film_profiles(spark, tables_dir))
    errors.write.parquet(f"{out_dir or new_run_dir(spark, 'predict_unrated_films')}/errors")
    return predicted
