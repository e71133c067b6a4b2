"""Random inputs checked against plain-Python versions of the same rules."""

import re
import urllib.parse

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelrank.functions.text import ENGLISH_STOP_WORDS
from reelrank.operators import content as C
from reelrank.operators import titles as TI

# Letters (ASCII and a few accented), digits, blanks, punctuation, some stop words.
ALPHABET = st.sampled_from(list("abcXYZ019 _,.()-'\"éÜñ+*%&/") +
                           [" the ", " and ", " (1999)", " (20", "Red", "a", "I"])
TEXTS = st.lists(ALPHABET, max_size=25).map("".join)
SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
STOPS = set(ENGLISH_STOP_WORDS)


def _rake(text: str) -> dict:
    toks = regex.findall(r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s]+", text.lower())
    degree, phrase = {}, []
    for t in toks + ["."]:
        if regex.fullmatch(r"[\p{L}\p{N}_]+", t) and t not in STOPS:
            phrase.append(t)
            continue
        for w in phrase:
            degree[w] = degree.get(w, 0) + len(phrase)
        phrase = []
    return degree


def _keywords(text: str) -> str:
    seen = []
    for w in regex.findall(r"[\p{L}\p{N}_]+", text.lower()):
        if w not in STOPS and w not in seen:
            seen.append(w)
    return " ".join(seen)


@SETTINGS
@given(st.lists(TEXTS, min_size=1, max_size=20))
def test_strip_year_matches_regex(spark, titles):
    films = spark.createDataFrame([(i, t, "g") for i, t in enumerate(titles)],
                                  "movie_id bigint, title string, genres string")
    got = {r.movie_id: r.match_title for r in TI.strip_year(films).collect()}
    assert got == {i: re.sub(r" \([0-9]{4}\)", "", t) for i, t in enumerate(titles)}


@SETTINGS
@given(st.lists(st.text(st.characters(blacklist_categories=("Cs",)), max_size=15),
                min_size=1, max_size=20, unique=True))
def test_form_encoding_round_trips(spark, titles):
    rated = spark.createDataFrame([(t,) for t in titles], "title string")
    got = {r.title: r.param for r in TI.metadata_requests(rated).collect()}
    for t, p in got.items():
        assert urllib.parse.unquote_plus(p) == t and " " not in p
        if "*" not in t and "~" not in t:
            assert p == urllib.parse.quote_plus(t)


@SETTINGS
@given(st.lists(TEXTS, min_size=1, max_size=15))
def test_keywords_and_degrees_match_python(spark, texts):
    docs = spark.createDataFrame([(f"t{i}", t) for i, t in enumerate(texts)],
                                 "title string, plot string")
    kws = {r.title: r.keywords for r in C.extract_keywords(docs).collect()}
    assert kws == {f"t{i}": _keywords(t) for i, t in enumerate(texts)}
    degs = {}
    for r in C.word_degrees(docs).collect():
        degs.setdefault(r.title, {})[r.word] = r.degree
    want = {f"t{i}": _rake(t) for i, t in enumerate(texts)}
    assert degs == {k: v for k, v in want.items() if v}
