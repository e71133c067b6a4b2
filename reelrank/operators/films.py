"""One record per catalog film from all sources, and what it says about unrated films."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import fold_title, json_document, match_title, terms
from ..session import written
from ..sources.link_dump import parsed_lines
from .content import extract_plot, keyword_expr
from .tags import collapse_tags

FOLDS = 10
PENALTIES = (1.0, 10.0, 100.0, 1000.0)
FITS_AT_ONCE = 8


def release_year(title: Column) -> Column:
    """The last ' (dddd)' of a catalog title as text, or null."""
    return F.nullif(F.regexp_extract(title, r"(?s).* \(([0-9]{4})\)", 1), F.lit(""))


def film_profiles(films: DataFrame, current: DataFrame, tags: DataFrame, responses: DataFrame,
                  dump: DataFrame) -> DataFrame:
    """movie_id, title, year, genres, n_ratings, mean_rating, tags, plot and links of every
    film; what no source holds is null.

    Films share names, so a lookup response or link page belongs to a film only if its
    folded name and its year both agree. The latest of each counts.
    """
    named = films.select("movie_id", "title", "genres", fold_title(match_title("title")).alias("name"),
                         release_year("title").alias("released"))
    years = F.try_variant_get(json_document(F.col("body"), "{"), "$.Year", "string")
    plots = extract_plot(
        responses.select(fold_title("title").alias("name"), years.alias("released"), "fetched_at", "body")
        .where("released is not null").groupBy("name", "released")
        .agg(F.max(F.struct("fetched_at", "body")).alias("last"))
        .select(F.struct("name", "released").alias("title"), "last.*")).select("title.*", "plot")
    pages = (parsed_lines(dump).where("good and year is not null")
             .groupBy(fold_title(F.regexp_replace("title", r" \(film\)\z", "")).alias("name"),
                      F.col("year").alias("released"))
             .agg(F.max(F.struct("line_no", "links"))["links"].alias("links")))
    rated = current.groupBy("movie_id").agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    genres = F.when(F.col("genres") == "(none)", F.array().cast("array<string>")).otherwise(
        F.filter(F.split("genres", r"\|"), lambda g: g != ""))
    return (named.join(written(rated, "film_ratings"), "movie_id", "left")
            .join(written(collapse_tags(tags), "film_tags"), "movie_id", "left")
            .join(written(plots, "film_plots"), ["name", "released"], "left")
            .join(written(pages, "film_pages"), ["name", "released"], "left")
            .select("movie_id", "title", F.col("released").cast("int").alias("year"), genres.alias("genres"),
                    F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"), "mean_rating", "tags", "plot", "links"))


def _fit(train: DataFrame, n: int, spread: float, penalty: float):
    """Minimise squared error + ``penalty`` * |w|^2.

    Spark divides the error by the number of rows and, before it applies the penalty,
    both by the labels' spread.
    """
    return LinearRegression(featuresCol="traits", labelCol="mean_rating", solver="l-bfgs", standardization=False,
                            regParam=penalty * spread / n, tol=1e-9, maxIter=1000).fit(train)


def predict_from_content(profiles: DataFrame, penalties=PENALTIES) -> tuple[DataFrame, DataFrame]:
    """Mean rating that each film's genres and plot terms suggest, as if nobody had rated it.

    Films fall into ten groups by the last digit of movie_id, and each group is predicted
    by ridge regression on the rated films of the other nine. Returns the films (movie_id,
    title, mean_rating, predicted), with the penalty of the lowest error over all rated
    films, and the errors (penalty, rmse); a null penalty stands for predicting the mean.
    """
    words = F.array_distinct(terms(keyword_expr(F.col("plot"))))
    traits = F.concat(F.transform(F.array_distinct(F.coalesce("genres", F.array().cast("array<string>"))),
                                  lambda g: F.concat(F.lit("genre "), g)), words,
                      F.array(F.lit("film ")))  # so that the vocabulary is never empty
    listed = written(profiles.select("movie_id", "title", "mean_rating", traits.alias("listed"),
                                     F.pmod("movie_id", F.lit(FOLDS)).cast("int").alias("fold")), "film_traits")
    spark, errors_ddl = profiles.sparkSession, "penalty double, rmse double"
    if listed.isEmpty():
        return (listed.select("movie_id", "title", "mean_rating", F.lit(None).cast("double").alias("predicted")),
                spark.createDataFrame([], errors_ddl))
    vectorizer = CountVectorizer(inputCol="listed", outputCol="traits", binary=True, vocabSize=2**31 - 1)
    films = written(vectorizer.fit(listed).transform(listed).drop("listed"), "film_vectors")

    rated = films.where("mean_rating is not null")
    others = {fold: rated.where(F.col("fold") != fold) for fold in range(FOLDS)}
    about = rated.agg(*(
        f(F.when(F.col("fold") != fold, F.col("mean_rating"))).alias(f"{name}{fold}")
        for fold in range(FOLDS) for name, f in (("n", F.count), ("mean", F.avg), ("spread", F.stddev_samp)))).first()

    jobs = [(fold, penalty) for fold in range(FOLDS) for penalty in penalties if about[f"spread{fold}"]]
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        fits = pool.map(inheritable_thread_target(spark)(lambda job: _fit(
            others[job[0]], about[f"n{job[0]}"], about[f"spread{job[0]}"], job[1])), jobs)
        models = dict(zip(jobs, fits))

    parts = []
    for fold in range(FOLDS):
        part = films.where(F.col("fold") == fold).withColumn("mean", F.lit(about[f"mean{fold}"]).cast("double"))
        for i, penalty in enumerate(penalties):
            model = models.get((fold, penalty))
            part = (model.setPredictionCol(f"p{i}").transform(part) if model
                    else part.withColumn(f"p{i}", F.col("mean")))
        parts.append(part.drop("traits"))
    scored = written(reduce(DataFrame.unionByName, parts), "film_predictions")
    names = [*(f"p{i}" for i in range(len(penalties))), "mean"]
    errors = scored.agg(*(F.sqrt(F.avg((F.col(p) - F.col("mean_rating")) ** 2)).alias(p) for p in names)).first()
    best = min(range(len(penalties)), key=lambda i: (errors[i] is None, errors[i], penalties[i]))
    return (scored.select("movie_id", "title", "mean_rating", F.col(f"p{best}").alias("predicted")),
            spark.createDataFrame(list(zip([*map(float, penalties), None], errors)), errors_ddl))
