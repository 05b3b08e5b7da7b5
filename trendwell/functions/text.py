"""Column expressions for splitting post text into keyword tokens."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendwell.functions.stopwords import STOP_WORDS

# Code points that separate tokens: exactly the characters Python's str.split()
# treats as white space (the ASCII controls 09-0D and 1C-1F, space, NEL, NBSP,
# Ogham space, the 2000-200A spaces, line and paragraph separators, narrow and
# medium math spaces and the ideographic space).  Zero-width characters are not
# separators.
SEPARATOR_CLASS = (
    r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
TOKEN_PATTERN = "[^" + SEPARATOR_CLASS + "]+"

# The words whose presence the watch-list summary tracks.
WATCH_WORDS: tuple[str, ...] = ("trump", "maga", "dictator", "impeach", "drain", "swamp")


def token_array(text: Column) -> Column:
    """Lower-cased whitespace tokens of ``text``, in order, as an array.

    Lower-casing the whole text before splitting gives the same tokens as
    lower-casing each token, since case mapping never creates a separator.
    """
    return F.array_remove(F.split(F.lower(text), f"[{SEPARATOR_CLASS}]+"), "")


def is_stop_word(token: Column, stop_words: Iterable[str] = STOP_WORDS) -> Column:
    """True where ``token`` is one of the stop words (planned as a hash-set lookup)."""
    return token.isin(list(stop_words))


def not_stop_word(token: Column, stop_words: Iterable[str] = STOP_WORDS) -> Column:
    """True where ``token`` is not a stop word."""
    return ~is_stop_word(token, stop_words)
