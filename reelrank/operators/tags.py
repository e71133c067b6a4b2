"""User tags of rated films and per-movie tag documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_tags(rated: DataFrame, tags: DataFrame) -> DataFrame:
    """Every (rated row, tag row) pair with equal movie_id; tags unchanged,
    user ids and tag times dropped."""
    return (rated.join(tags.select("movie_id", "tag"), "movie_id")
                 .select("movie_id", "title", "list_id", "rating", "tag"))


def collapse_tags(tags: DataFrame) -> DataFrame:
    """Per movie: non-null tag count and the tags joined by single blanks in
    order of tagged_at, user_id, then tag.

    Tags are gathered as (order, tag) structs and sorted inside the group, so
    the result does not depend on input order. A movie's tag list is the
    output itself, so its size is what the result must hold anyway.
    """
    kept = tags.where(F.col("tag").isNotNull())
    gathered = kept.groupBy("movie_id").agg(
        F.count("*").alias("n_tags"),
        F.array_sort(F.collect_list(F.struct("tagged_at", "user_id", "tag"))).alias("ts"))
    return gathered.select("movie_id", "n_tags",
                           F.array_join(F.transform("ts", lambda x: x["tag"]), " ")
                            .alias("tags"))
