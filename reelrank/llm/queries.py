"""The corpus operators applied to whole tables, with production parameters.

Each function takes (spark, tables_dir), where ``tables_dir`` holds the tables
as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir, new_run_dir
from ..sources.tables import table_path
from . import (class_lm, language_id, packing, quality_classifier, quality_rules,
               simhash_dedup, source_divergence, source_mixing, token_alignment, token_files,
               toxicity, vector_dedup, warc_archive)
from .source_mixing import Share

SEQUENCE_TOKENS = 4096

# Sources with the largest weight fade out as training goes on, the next come in.
CURRICULUM = (Share(3, start=1.5, end=0.5), Share(1), Share(2, start=0.5, end=1.5))


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    checkpoint_dir(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as bit-packed token files and read them back."""
    folder = new_run_dir(spark, "tokens")
    token_files.write_tokens(_table(spark, tables_dir, "documents"), folder,
                             _tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return token_files.read_tokens(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences, one row per piece with its ids' checksum."""
    checkpoint_dir(docs.sparkSession)
    pieces = packing.cut_pieces(docs, _tokenizer_file("word_bpe_49k.json"), end_id=2,
                                max_tokens=SEQUENCE_TOKENS)
    packed = packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
                                 SEQUENCE_TOKENS)
    return packed.select("doc_id", "start", F.col("length").cast("long"), "ids_crc32",
                         "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens."""
    return pack_documents(_table(spark, tables_dir, "documents"))


def repetition_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol, line and repetition counts of every document, and the verdict."""
    docs = quality_rules.apply_rules(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", *(f"rules.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "kept", "longest_repeat")))


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most three bits."""
    return simhash_dedup.near_duplicates(_table(spark, tables_dir, "documents"),
                                         shingle_words=3, max_bits=3)


def mix_documents(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Mix sources by the curriculum to half as many words again as there are."""
    checkpoint_dir(docs.sparkSession)
    return source_mixing.mix_sources(docs, CURRICULUM, share_of_words=1.5, max_repeats=2, keep=keep)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of every document, in training order."""
    mixed = source_mixing.by_position(
        mix_documents(_table(spark, tables_dir, "documents"), keep=["doc_id"]))
    return mixed.select("doc.doc_id", "size", "source_size", "target", "taken", "copies")


def _held_out(divisor: int, remainder: int) -> Column:
    """Rows kept out of training, by the checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor == remainder, F.lit(False))


def classified_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document from its text, its source and the source's language section."""
    judged = quality_classifier.classify(_table(spark, tables_dir, "documents"),
                                         _table(spark, tables_dir, "labels"),
                                         host="source", path="lang")
    return judged.select("doc_id", "quality.*")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").where(~_held_out(5, 0))
    scored = toxicity.score_toxicity(docs, labels)
    return scored.select("doc_id", _held_out(5, 0).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document, learned from six sevenths of them."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = class_lm.score_texts(docs, held_out=_held_out(7, 2))
    return scored.select("doc_id", _held_out(7, 2).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def vector_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group embeddings with a cosine of 0.95 or more."""
    return vector_dedup.near_duplicates(_table(spark, tables_dir, "embeddings"), least_cosine=0.95)


def identified_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    told = language_id.identify(docs, learn_from=~_held_out(3, 1))
    return told.select("doc_id", _held_out(3, 1).alias("held_out"),
                       F.col("language.name").alias("lang_pred"), "language.score")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives and read every record back."""
    folder = new_run_dir(spark, "warc")
    warc_archive.write_archives(_table(spark, tables_dir, "pages"), folder)
    return warc_archive.read_archives(spark, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align a byte-level and a SentencePiece tokenizer over all documents."""
    aligned = token_alignment.align_texts(
        _table(spark, tables_dir, "documents"), _tokenizer_file("byte_bpe_50k.json"),
        _tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    counted = token_alignment.with_pair_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                          "groups_sha256")


def source_divergence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence of all sources from each other, and the terms that set each apart."""
    return source_divergence.audit_sources(_table(spark, tables_dir, "documents"))
