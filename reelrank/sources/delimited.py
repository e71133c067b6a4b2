"""Header CSV and tab-separated files that survive free text.

Writers quote any field holding the delimiter, quotes, line breaks or
leading/trailing blanks, double inner quotes, and keep blanks (Spark trims
leading and trailing white space on write unless told not to). Null is
written as an empty unquoted field and the empty string as ``""``, so both
come back as they were. Readers bind columns by header name against a
declared schema and parse quoted line breaks.

A written dataset is a folder of part files; nothing is collected to one
task, so writing scales with the cluster.
"""

from __future__ import annotations

import re
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Read-side null marker: see read_delimited.
NULL_MARKER = "\u0000null\u0000"

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_delimited(df: DataFrame, path: str, sep: str = ",",
                    overwrite: bool = False) -> str:
    """Write ``df`` to a folder of header files; refuse an existing folder
    unless ``overwrite`` is requested."""
    (df.write.mode("overwrite" if overwrite else "errorifexists")
       .options(**_WRITE_OPTIONS).option("sep", sep).csv(path))
    return path


def write_csv(df: DataFrame, path: str, overwrite: bool = False) -> str:
    return write_delimited(df, path, ",", overwrite)


def write_tsv(df: DataFrame, path: str, overwrite: bool = False) -> str:
    return write_delimited(df, path, "\t", overwrite)


def replace_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as the newest version of the CSV data in ``folder``.

    It takes the place of what earlier runs wrote there for :func:`read_newest_csv`,
    without deleting files that a reader may still have open.
    """
    write_csv(df, f"{folder.rstrip('/')}/version={time.time_ns()}")


def read_newest_csv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The version that :func:`replace_csv` wrote last."""
    versions = {re.search(r"/version=([0-9]+)/", f"/{file}")[1] for file in spark.read.text(folder).inputFiles()}
    return read_csv(spark, f"{folder.rstrip('/')}/version={max(versions, key=int)}", schema)


def read_texts(spark: SparkSession, path: str, sep: str = ",", encoding: str = "UTF-8",
               line_breaks: bool = True) -> DataFrame:
    """Header files with every column as text, nulls apart from empty strings.

    Without ``line_breaks`` inside fields, a file can be read by many tasks.

    The parser hands an unquoted empty field over as the null marker and a
    quoted ``""`` as the empty string; with Spark's default marker (also the
    empty string) both would read as null, so the marker is set to a control
    character that the writer never produces for real values.
    """
    return (spark.read
            .option("header", "true").option("sep", sep)
            .option("quote", '"').option("escape", '"')
            .option("multiLine", line_breaks).option("encoding", encoding)
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("nullValue", NULL_MARKER)
            .option("mode", "FAILFAST")
            .csv(path))


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = ",",
                   encoding: str = "UTF-8", line_breaks: bool = True) -> DataFrame:
    """Read header files written by :func:`write_delimited`.

    Columns are bound by their header names, in whatever order the files have
    them; others are ignored. A value that doesn't fit its type is an error.
    """
    raw = read_texts(spark, path, sep, encoding, line_breaks)
    return raw.select(*(F.col(f"`{field.name}`").cast(field.dataType).alias(field.name)
                        for field in StructType.fromDDL(schema)))


def read_csv(spark: SparkSession, path: str, schema: str, line_breaks: bool = True) -> DataFrame:
    return read_delimited(spark, path, schema, ",", line_breaks=line_breaks)


# What the texts of each type look like, the narrowest type first.
TYPE_PATTERNS = {
    "BIGINT": r"^[+-]?[0-9]+\z",
    "DOUBLE": r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z|^([+-]?Infinity|NaN)\z",
    "TIMESTAMP": r"^[0-9]{4,6}-[0-9]{1,2}-[0-9]{1,2}[ T][0-9]{1,2}:[0-9]{2}",
}


def infer_types(texts: DataFrame) -> DataFrame:
    """One row per column of ``texts``: column_name, position (from 1), data_type,
    n_rows and non_null.

    The type is the first of BIGINT, DOUBLE and TIMESTAMP that every value fits,
    else STRING. All columns are judged over all rows in one aggregate, of which
    only a few figures a column reach Spark's driver.
    """
    figures = [F.count("*").alias("n_rows")]
    for i, name in enumerate(texts.columns):
        value = F.col(f"`{name}`")
        figures.append(F.count(value).alias(f"non_null_{i}"))
        for data_type, pattern in TYPE_PATTERNS.items():
            fits = value.rlike(pattern) & value.try_cast(data_type).isNotNull()
            figures.append(F.count(F.when(fits, 1)).alias(f"{data_type}_{i}"))
    found = texts.agg(*figures).first()
    rows = []
    for i, name in enumerate(texts.columns):
        filled = found[f"non_null_{i}"]
        fitting = [t for t in TYPE_PATTERNS if filled and found[f"{t}_{i}"] == filled]
        rows.append((name, i + 1, [*fitting, "STRING"][0], found["n_rows"], filled))
    return texts.sparkSession.createDataFrame(
        rows, "column_name STRING, position INT, data_type STRING, n_rows BIGINT, non_null BIGINT")


def import_untyped(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Write header CSV files without a schema as the parquet table ``table``, with
    inferred column types; return what :func:`infer_types` found."""
    texts = read_texts(spark, path)
    report = infer_types(texts)
    types = {row.column_name: row.data_type for row in report.collect()}
    (texts.select(*(F.col(f"`{name}`").cast(types[name]).alias(name) for name in texts.columns))
          .write.parquet(table))
    return report


def read_tsv(spark: SparkSession, path: str, schema: str,
             encoding: str = "UTF-8") -> DataFrame:
    return read_delimited(spark, path, schema, "\t", encoding)


def scan_ratings(spark: SparkSession, path: str, user_col: str = "userId",
                 item_col: str = "movieId", rating_col: str = "rating") -> DataFrame:
    """(user_id, movie_id, rating) from a header CSV, bound by column name so
    a file listing the item before the user is still read correctly."""
    raw = (spark.read.option("header", "true").option("quote", '"').option("escape", '"')
           .csv(path))
    return raw.select(F.col(f"`{user_col}`").cast("bigint").alias("user_id"),
                      F.col(f"`{item_col}`").cast("bigint").alias("movie_id"),
                      F.col(f"`{rating_col}`").cast("double").alias("rating"))


def scan_catalog(spark: SparkSession, path: str) -> DataFrame:
    """(movie_id, title, genres) from a quoted header CSV with columns
    movieId,title,genres; quoted titles with commas and doubled quotes stay
    whole."""
    raw = read_csv(spark, path, "movieId BIGINT, title STRING, genres STRING")
    return raw.withColumnRenamed("movieId", "movie_id")
