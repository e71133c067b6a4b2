"""Bounded samples of labelled rows, for fitting classifiers on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Columns text and label of about ``rows`` documents that have a label.

    All of them if there are no more, else a hashed share that stays the same from
    run to run. Only the sampled labels, a bounded number, are sent to every task.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    share = min(1.0, rows / max(1, known.count()))
    drawn = (known.where(F.pmod(F.xxhash64(F.col("doc_id"), F.lit("sample")), F.lit(_STEPS))
                         < share * _STEPS)
             .select("doc_id", F.col(label).cast("int").alias("label")).dropDuplicates(["doc_id"]))
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "label")
