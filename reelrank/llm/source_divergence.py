"""How the wording of each source departs from its language as a whole.

Shares of terms are compared by the triangular discrimination (p - q)^2 / (p + q), in
billionths and whole numbers. Sources of a language are compared with each other over
all its terms, and every source gets the terms that set it apart most.

The most telling terms come from a skyband. A term is dominated by one that the source
uses at least as often, the language at most as often, and that stands earlier in byte
order: it can't rank behind, whatever the shares. Only terms with fewer dominating ones
than places to fill can be placed, so tasks drop all others before terms meet by source.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir, written

UNIT = 1_000_000_000
HELD_TERMS = 500_000  # a task passes its counts on when it holds this many
SLICE_BYTES = 4_000_000
BLOCK = 256

# Lower-cases ASCII letters and turns all other ASCII characters into spaces.
_LETTERS = bytes(b | 32 if chr(b).isalpha() else 32 for b in range(128)) + bytes(range(128, 256))


def _slices(text: bytes) -> Iterator[list[bytes]]:
    """The text's terms in order, a bounded number at a time."""
    text, start = text.translate(_LETTERS), 0
    while start < len(text):
        end = text.find(b" ", start + SLICE_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    uses, docs = defaultdict(Counter), defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in uses.items():
            n, in_docs = len(found), docs[lang, source]
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * n, pa.string()), "source": pa.array([source] * n, pa.string()),
                "term": pa.array(found.keys(), pa.binary()), "n": pa.array(found.values(), pa.int64()),
                "docs": pa.array([in_docs[t] for t in found], pa.int64())})

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
            seen = set()
            for terms in _slices(text):
                uses[lang, source].update(terms)
                seen.update(terms)
            docs[lang, source].update(seen)
        if sum(map(len, uses.values())) > HELD_TERMS:
            yield from counted()
            uses.clear()
            docs.clear()
    yield from counted()


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences) and docs (documents that hold the term)."""
    named = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")),
                        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    partial = named.mapInArrow(_count, "lang string, source string, term binary, n long, docs long")
    return (partial.groupBy("lang", "source", F.col("term").cast("string").alias("term"))
            .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def _whole(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _share(n: Column, total: Column, kinds: Column) -> Column:
    """1 plus the smoothed share of ``n`` in ``total``, in whole billionths."""
    return 1 + _whole((n + 2).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)"),
                      (total + 2 * kinds).cast("decimal(20,0)"))


def _apart(p: Column, q: Column) -> Column:
    return _whole((p - q) * (p - q), p + q)


def undominated(n: np.ndarray, overall: np.ndarray, held: tuple[np.ndarray, np.ndarray],
                k: int) -> np.ndarray:
    """Which terms have fewer than ``k`` dominating ones before them.

    ``n`` and ``overall`` are the counts of terms in ascending order, ``held`` those of
    the earlier terms that were retained. A term that ``k`` others dominate is also
    dominated by ``k`` retained ones, so the others needn't be kept.
    """
    here = (n[None] >= n[:, None]) & (overall[None] <= overall[:, None])
    before = (held[0][None] >= n[:, None]) & (held[1][None] <= overall[:, None])
    return np.tril(here, -1).sum(axis=1) + before.sum(axis=1) < k


def skyband(terms: DataFrame, k: int) -> DataFrame:
    """Rows of ``terms`` (lang, source, term, n, overall, ...) that fewer than ``k`` others
    of their source dominate, judged within each partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = None, None
        for batch in batches:
            keys = list(zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist()))
            n, overall = batch.column("n").to_numpy(), batch.column("overall").to_numpy()
            keep, start = np.zeros(len(keys), dtype=bool), 0
            while start < len(keys):
                if keys[start] != group:
                    group, held = keys[start], (n[:0], overall[:0])
                end = start + 1
                while end < min(len(keys), start + BLOCK) and keys[end] == group:
                    end += 1
                block = slice(start, end)
                keep[block] = undominated(n[block], overall[block], held, k)
                held = tuple(np.concatenate([old, new[block][keep[block]]])
                             for old, new in zip(held, (n, overall)))
                start = end
            yield batch.filter(pa.array(keep))
    return terms.sortWithinPartitions("lang", "source", "term").mapInArrow(run, terms.schema)


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    best_first = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value",
                       F.row_number().over(best_first).alias("rank"))


def _between_sources(uses: DataFrame, groups: DataFrame) -> DataFrame:
    """Divergence of every two sources of a language, summed over all its terms.

    Most terms are missing from most sources, where their share is the source's least
    one. So all terms first count as missing from both sources. Then each source's own
    terms are put right, and last those that both have.
    """
    def named(name: str, table: DataFrame, *columns: str) -> DataFrame:
        return table.select("lang", *(F.col(c).alias(f"{c}_{name}") for c in ("source", *columns)))

    least = _apart(F.col("least_a"), F.col("least_b"))
    a_only, b_only = _apart(F.col("p_a"), F.col("least_b")), _apart(F.col("least_a"), F.col("p_b"))
    pair = ["lang", "source_a", "source_b"]
    others = named("b", groups, "least")
    missing = (named("a", groups, "least", "kinds").join(others, "lang").where("source_a <> source_b")
               .select(*pair, F.when(F.col("kinds_a") > 0, least * F.col("kinds_a")).otherwise(0).alias("value")))
    alike = uses.groupBy("lang", "source", "least", "p").agg(F.count("*").alias("terms"))
    own = (named("a", alike, "least", "p", "terms").join(others, "lang").where("source_a <> source_b")
           .select(*pair, (F.col("terms_a") * (a_only - least)).alias("value")))
    both = (named("a", uses.withColumn("lang", F.struct("lang", "term")), "least", "p")
            .join(named("b", uses.withColumn("lang", F.struct("lang", "term")), "least", "p"), "lang")
            .where("source_a < source_b").withColumn("lang", F.col("lang.lang"))
            .groupBy(*pair).agg(F.sum(_apart(F.col("p_a"), F.col("p_b")) - a_only - b_only + least)
                                .alias("value")))

    def turned(rows: DataFrame) -> DataFrame:
        return rows.select("lang", F.col("source_b").alias("source_a"),
                           F.col("source_a").alias("source_b"), "value")
    return (missing.union(own).union(turned(own)).union(both).union(turned(both))
            .groupBy("lang", F.col("source_a").alias("source"), F.col("source_b").alias("item"))
            .agg(F.sum("value").alias("value")))


def audit_sources(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """Compare the sources of ``docs`` (text, lang, source) by their terms.

    Terms are runs of letters, with every non-ASCII character as a letter and A-Z in
    lower case; a language's terms that fewer than ``least_docs`` documents hold don't
    count. Returns lang, source, part, item, value and rank: in part ``pair`` the
    divergence from each other source of the language, in part ``term`` the ``top`` terms
    that the source uses more than its language, by their share of the divergence. Ties
    rank in byte order of the items.

    A null text, lang or source is read as empty; an empty text still makes its source
    known. Repeated rows count each time, long texts count whole, other columns are
    ignored, and an empty table gives no rows. Needs a checkpoint folder.
    """
    checkpoint_dir(docs.sparkSession)
    counts = written(term_counts(docs), "term_counts")
    kept = written(counts.groupBy("lang", "term")
                   .agg(F.sum("n").alias("overall"), F.sum("docs").alias("docs"))
                   .where(F.col("docs") >= least_docs).drop("docs"), "kept_terms")
    uses = written(counts.drop("docs").join(kept, ["lang", "term"]), "kept_uses")
    langs = kept.groupBy("lang").agg(F.count("*").alias("kinds"), F.sum("overall").alias("lang_total"))
    named = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    zero = F.lit(0).cast("long")
    groups = (named.join(uses.groupBy("lang", "source").agg(F.sum("n").alias("total")),
                         ["lang", "source"], "left")
              .join(langs, "lang", "left").fillna(0, ["total", "kinds", "lang_total"]))
    groups = written(groups.withColumn("least", F.when(
        F.col("kinds") > 0, _share(zero, F.col("total"), F.col("kinds"))).otherwise(1)), "source_groups")
    uses = written(uses.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "n", "overall", "least",
        _share(F.col("n"), F.col("total"), F.col("kinds")).alias("p"),
        _share(F.col("overall"), F.col("lang_total"), F.col("kinds")).alias("q")), "term_shares")

    telling = uses.where("p > q").select("lang", "source", "term", "n", "overall",
                                         F.col("term").alias("item"), _apart(F.col("p"), F.col("q")).alias("value"))
    telling = skyband(skyband(telling, top).repartition("lang", "source"), top)
    return (_ranked(_between_sources(uses, groups), "pair")
            .union(_ranked(telling, "term").where(F.col("rank") <= top)))
