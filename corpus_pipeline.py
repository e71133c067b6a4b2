"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, written as Parquet, and
decides for all of them. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import quality_classifier, quality_rules, queries, simhash_dedup, source_mixing
from reelrank.session import checkpoint_dir, new_run_dir
from reelrank.sources.tables import table_path


READ_COLUMNS = ["doc_id", "text", "lang", "source"]


def _carried(docs: DataFrame) -> DataFrame:
    """What the operators read, and the whole row beside it.

    Whatever the columns of ``docs`` are called, none meets one that an operator adds.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    return docs.select(*READ_COLUMNS, row.alias("document"))


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat too much of themselves.

    Null and empty texts go too. Each row is judged alone, repeated ones alike.
    """
    return quality_rules.apply_rules(_carried(docs)).where("rules.kept").select("document.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    A null text is judged as an empty one, and rows without a source or language form
    a site of their own. Without labels every row stays.
    """
    checkpoint_dir(spark)
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return (quality_classifier.classify(_carried(docs), labels, host="source", path="lang")
            .where("quality.kept").select("document.*"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates, the one with the smallest id.

    Texts without words, null ones too, are one group. Of repeated rows one stays.
    """
    checkpoint_dir(spark)
    return simhash_dedup.keep_one(_carried(docs), shingle_words=3, max_bits=3).select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, drop and order documents as the mix of sources takes them.

    Texts stay whole. Those without words are never taken; rows without a source are
    a source of their own.
    """
    return source_mixing.training_documents(queries.mix_documents(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in a training sequence; a null or empty text is an end mark."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality rules", drop_repetitive),
    ("quality classifier", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces.

    An empty table passes through all stages and gives no pieces.
    """
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        folder = new_run_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
