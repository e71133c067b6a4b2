"""All stages of the corpus pipeline on odd documents with clashing column names."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelrank.session import new_run_dir
from reelrank.sources.tables import table_path

from .test_operators import ODD, SCHEMA, prose

# Names that operators use for columns of their own.
CLASHING = ["quality", "rules", "_row", "_site", "document", "key", "size", "doc"]


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_stages_keep_whole_rows(spark, rows):
    rng = random.Random(11)
    made = [(i, prose(rng.randint(30, 90), rng), rng.choice(["en", "de", None]), rng.choice("aabc"), "x", i)
            for i in range(100, 220)]
    docs = spark.createDataFrame(ODD + made if rows == "odd" else [], SCHEMA)
    for name in CLASHING:
        docs = docs.withColumn(name, F.concat(F.lit(name), F.col("score")))
    folder = new_run_dir(spark, "raw")
    labels = spark.createDataFrame([(i, int(i % 9 > 0)) for i in range(100, 150)], "doc_id long, quality int")
    labels.write.parquet(table_path(folder, "labels"))

    left = {str(r) for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        written = new_run_dir(spark, "stage")
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        kept.write.parquet(written)
        docs = spark.read.parquet(written)
        found = {str(r) for r in docs.collect()}
        assert found <= left, name
        assert len(found) > len(left) / 2 or rows == "none", name
        left = found
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in pieces.collect()} == {r.doc_id for r in docs.collect()}
