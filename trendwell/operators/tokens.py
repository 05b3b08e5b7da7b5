"""Token generators over post text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwell.functions.stopwords import STOP_WORDS
from trendwell.functions.text import WATCH_WORDS, not_stop_word, token_array


def explode_tokens(texts: DataFrame, keep: Iterable[str] = (), with_position: bool = False) -> DataFrame:
    """One row per lower-cased token occurrence of ``text``, carrying the ``keep`` columns.

    With ``with_position`` a 0-based ``position`` column gives the token's index in its text.
    """
    keep = list(keep)
    if with_position:
        return texts.select(*keep, F.posexplode(token_array(F.col("text"))).alias("position", "token"))
    return texts.select(*keep, F.explode(token_array(F.col("text"))).alias("token"))


def keyword_tokens(texts: DataFrame, keep: Iterable[str] = (), stop_words: Iterable[str] = STOP_WORDS) -> DataFrame:
    """Tokens that are not stop words, as column ``keyword``."""
    tokens = explode_tokens(texts, keep)
    return tokens.where(not_stop_word(F.col("token"), stop_words)).withColumnRenamed("token", "keyword")


def watch_tokens(texts: DataFrame, keep: Iterable[str] = (), terms: Iterable[str] = WATCH_WORDS) -> DataFrame:
    """Tokens exactly equal to a watched word, as column ``keyword``."""
    tokens = explode_tokens(texts, keep)
    return tokens.where(F.col("token").isin(list(terms))).withColumnRenamed("token", "keyword")
