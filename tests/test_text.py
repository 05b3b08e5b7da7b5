"""Tokens, lower-casing and the stop list."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trendwell.functions.stopwords import STOP_WORDS
from trendwell.functions.text import token_array

SEPARATORS = [chr(c) for c in range(0x110000) if chr(c).isspace()]

# The 27 code points whose lower case differs between the JVM's Unicode tables
# and Python's (newer letters: U+1C89, U+A7CB, U+A7CC, U+A7DA, U+A7DC and
# U+10D50 to U+10D65); left out of the comparison with Python.
UNICODE_VERSION_GAP = [chr(0x1C89), chr(0xA7CB), chr(0xA7CC), chr(0xA7DA), chr(0xA7DC)] + [
    chr(c) for c in range(0x10D50, 0x10D66)
]
_ALPHABET = st.characters(codec="utf-8", exclude_categories=("Cs",), exclude_characters=UNICODE_VERSION_GAP)


def test_stop_list_is_the_published_list():
    text = "\n".join(STOP_WORDS) + "\n"
    assert len(STOP_WORDS) == 1116 == len(set(STOP_WORDS))
    assert hashlib.sha256(text.encode()).hexdigest() == "284a0d182ea4ee42a64dcd9358764e495e63f1fb3050c4862f2bfb37eca55a08"


def test_separators_are_exactly_python_whitespace():
    assert len(SEPARATORS) == 29


def _tokens(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    rows = df.select("i", token_array(F.col("text")).alias("t")).orderBy("i").collect()
    return [r["t"] for r in rows]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(_ALPHABET, st.sampled_from(SEPARATORS)), max_size=40), min_size=1, max_size=20))
def test_tokens_equal_python_split(spark, texts):
    assert _tokens(spark, texts) == [[w.lower() for w in t.split()] for t in texts]


def test_lower_casing_differs_only_on_the_version_gap(spark):
    df = spark.createDataFrame([(c, "a" + chr(c) + "a") for c in range(0x110000) if not 0xD800 <= c <= 0xDFFF],
                               "c int, s string")
    rows = df.select("c", F.lower("s").alias("l")).collect()
    differ = {chr(r["c"]) for r in rows if r["l"] != ("a" + chr(r["c"]) + "a").lower()}
    assert differ == set(UNICODE_VERSION_GAP)


def test_special_lower_casing(spark):
    texts = ["İSTANBUL", "ΟΔΟΣ ΑΣ, Σ", "zero​width", "a　b c d"]
    assert _tokens(spark, texts) == [t.lower().split() for t in texts]
