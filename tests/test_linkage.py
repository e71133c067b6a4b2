"""Misremembered titles: candidates beside a plain search, and precision on altered titles."""

import math
import random
import re

from pyspark.sql import functions as F

from reelrank.functions.text import fold_title, match_title
from reelrank.operators.linkage import LEAST_SHARED, candidates, recover_titles
from reelrank.sources import tables as T


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_candidates_equal_a_plain_search(spark):
    rng = random.Random(4)
    words = ["the", "of", "harbor", "harbour", "night", "knight", "lost", "last", "é", "2", "tower"]

    def some(n: int) -> list[str]:
        return sorted({" ".join(rng.choices(words, k=rng.randint(0, 4))) for _ in range(n)})
    typed, named = some(60), some(60)
    films = {n: set(re.findall(r"\w+", n)) for n in named}
    want = set()
    for t in typed:
        own = set(re.findall(r"\w+", t))
        weight = {w: math.log((len(named) + 1) / (0.5 + min(len(named), sum(
            _edits(w, f) <= 1 for has in films.values() for f in has)))) for w in own}
        for n, has in films.items():
            shared = [w for w in own if any(_edits(w, f) <= 1 for f in has)]
            if shared and sum(weight[w] for w in shared) >= LEAST_SHARED * sum(weight.values()) - 1e-9:
                want.add((t, n))
    found = candidates(spark.createDataFrame([(t,) for t in typed], "typed string"),
                       spark.createDataFrame([(n,) for n in named], "named string"))
    assert sorted(map(tuple, found.collect())) == sorted(want)


def _altered(title: str, kind: int, rng: random.Random) -> str:
    """A title as it might be misremembered; made up for this test."""
    words = title.split(" ")
    if kind == 0:  # a letter wrong in each of the two longest words
        for w in sorted(words, key=len)[-2:]:
            at = rng.randrange(len(w))
            words[words.index(w)] = w[:at] + rng.choice("xyzw") + w[at + 1:]
    elif kind == 1:  # another order
        words = words[1:] + words[:1]
    elif kind == 2:  # a word too many
        words.append(rng.choice(["film", "part", "movie"]))
    else:  # a film that the catalog lacks
        words[words.index(max(words, key=len))] = "".join(rng.choices("bcdfgaeiou", k=8))
    return " ".join(words)


def test_altered_titles_are_recovered(spark, sf001):
    films = T.films(spark, sf001)
    named = [r[0] for r in films.select(fold_title(match_title(F.col("title")))).distinct().collect()]
    rng = random.Random(7)
    whole = sorted(n for n in named if n and len(n.split()) >= 3 and re.fullmatch(r"[a-z ]+", n))
    meant = {_altered(n, i % 4, rng): (n, i % 4) for i, n in enumerate(whole)}
    lists = spark.createDataFrame([(1, t, 7) for t in meant] + [(2, None, 7), (2, "", 8), (2, whole[0], 0)], T.WATCH_LIST_DDL)
    found = {r.title: r.named for r in recover_titles(lists, films).withColumn(
        "named", fold_title(match_title(F.col("film_title")))).collect()}
    right = sum(meant.get(t, ("", 3)) == (n, meant[t][1]) and meant[t][1] != 3 for t, n in found.items())
    real = sum(kind != 3 for _, kind in meant.values())
    assert right >= 0.95 * len(found)
    assert right >= 0.8 * real


def test_no_titles(spark):
    films = spark.createDataFrame([(1, "Lost Harbor (1990)", None)], "movie_id bigint, title string, genres string")
    assert recover_titles(spark.createDataFrame([], T.WATCH_LIST_DDL), films).isEmpty()
    assert recover_titles(spark.createDataFrame([(1, "Lost Harbour", 7)], T.WATCH_LIST_DDL), films.limit(0)).isEmpty()
