"""Text expressions: catalog match titles, form encoding, word tokens, JSON.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation with no Python in the row path.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# A release year as the catalog writes it: a blank, then "(dddd)".
YEAR_SUFFIX = r" \([0-9]{4}\)"

# A word is a maximal run of letters, digits or underscore; any other
# non-blank run is punctuation. Java's \p{L} and \p{N} cover all scripts.
WORD_CLASS = r"[\p{L}\p{N}_]"
WORD = WORD_CLASS + "+"
TOKEN = WORD + r"|[^\p{L}\p{N}_\p{IsWhite_Space}]+"
# A term for the document-term matrix: a word of two or more characters.
TERM = WORD_CLASS + "{2,}"


def match_title(title: Column) -> Column:
    """The catalog title with every ' (dddd)' removed; nothing else changes."""
    return F.regexp_replace(title, YEAR_SUFFIX, "")


def fold_title(title: Column) -> Column:
    """The title as one compares it by eye: lower case, single blanks, none outside,
    and a trailing article ('Harbor, The') in front."""
    single = F.trim(F.regexp_replace(F.lower(title), " +", " "))
    return F.regexp_replace(single, r"(?s)\A(.*), (the|an|a)\z", "$2 $1")


def form_encode(text: Column) -> Column:
    """Form-encode once over UTF-8 bytes: blanks become '+', the unreserved
    characters stay and every other byte becomes %XX."""
    return F.url_encode(text)


def words(text: Column) -> Column:
    """Lower-cased words of ``text`` in order, repeats kept."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)


def tokens(text: Column) -> Column:
    """Lower-cased words and punctuation runs of ``text`` in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN), 0)


def terms(text: Column) -> Column:
    """Lower-cased terms (words of two or more characters) of ``text``."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), 0)


# Spark ML's built-in English stop-word list (StopWordsRemover, 181 words),
# in its own order. Keyword extraction uses it unless given another list.
ENGLISH_STOP_WORDS: tuple[str, ...] = (
    'i', 'me', 'my', 'myself', 'we', 'our', 'ours', 'ourselves', 'you', 'your',
    'yours', 'yourself', 'yourselves', 'he', 'him', 'his', 'himself', 'she', 'her',
    'hers', 'herself', 'it', 'its', 'itself', 'they', 'them', 'their', 'theirs',
    'themselves', 'what', 'which', 'who', 'whom', 'this', 'that', 'these', 'those',
    'am', 'is', 'are', 'was', 'were', 'be', 'been', 'being', 'have', 'has', 'had',
    'having', 'do', 'does', 'did', 'doing', 'a', 'an', 'the', 'and', 'but', 'if', 'or',
    'because', 'as', 'until', 'while', 'of', 'at', 'by', 'for', 'with', 'about',
    'against', 'between', 'into', 'through', 'during', 'before', 'after', 'above',
    'below', 'to', 'from', 'up', 'down', 'in', 'out', 'on', 'off', 'over', 'under',
    'again', 'further', 'then', 'once', 'here', 'there', 'when', 'where', 'why', 'how',
    'all', 'any', 'both', 'each', 'few', 'more', 'most', 'other', 'some', 'such', 'no',
    'nor', 'not', 'only', 'own', 'same', 'so', 'than', 'too', 'very', 's', 't', 'can',
    'will', 'just', 'don', 'should', 'now', "i'll", "you'll", "he'll", "she'll",
    "we'll", "they'll", "i'd", "you'd", "he'd", "she'd", "we'd", "they'd", "i'm",
    "you're", "he's", "she's", "it's", "we're", "they're", "i've", "we've", "you've",
    "they've", "isn't", "aren't", "wasn't", "weren't", "haven't", "hasn't", "hadn't",
    "don't", "doesn't", "didn't", "won't", "wouldn't", "shan't", "shouldn't",
    "mustn't", "can't", "couldn't", 'cannot', 'could', "here's", "how's", "let's",
    'ought', "that's", "there's", "what's", "when's", "where's", "who's", "why's",
    'would',
)


def default_stop_words() -> tuple[str, ...]:
    return ENGLISH_STOP_WORDS


def stop_word_array(stop_words) -> Column:
    words_ = default_stop_words() if stop_words is None else stop_words
    return F.array(*[F.lit(w) for w in sorted(set(words_))]).cast("array<string>")


def json_document(text: Column, opening: str) -> Column:
    """Parse ``text`` as JSON into a VARIANT, or null when it is not one
    complete JSON value starting with ``opening`` ('[' or '{').

    ``try_parse_json`` stops after the first value, so the text is parsed inside
    an array, which must then have exactly this element, and inside an object,
    where a second value or bracket can't hide. Objects may repeat a key, as JSON
    allows; the last one counts. Spark rejects those unless the session says
    otherwise, so this sets ``spark.sql.variant.allowDuplicateKeys``.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    alone = (F.try_variant_get(listed, "$[0]", "variant").isNotNull()
             & F.try_variant_get(listed, "$[1]", "variant").isNull())
    shaped = F.regexp_like(text, F.lit(r"^[ \t\r\n]*" + re.escape(opening)))
    return F.when(shaped & alone & member.isNotNull(),
                  F.try_variant_get(listed, "$[0]", "variant"))


def json_string_member(doc: Column, path: str) -> Column:
    """The string at JSON ``path`` of a VARIANT, or null when absent or not a
    string (escapes are decoded)."""
    elem = F.variant_get(doc, path, "variant")
    return F.when(F.schema_of_variant(elem) == F.lit("STRING"),
                  F.variant_get(doc, path, "string"))
