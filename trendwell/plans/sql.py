"""Reference SQL that states what a job returns, for checking the jobs in tests.

Each ``<name>.sql`` file beside this module is one self-contained DuckDB
query over views named after the landed tables.  Shared pieces are written
once and spliced in: ``{log}`` decodes the topic log (one row per ``seq``, its
batch time, hour and top-level post fields), ``{stop_words}`` and
``{watch_words}`` are the word lists as SQL lists, ``{trend_summaries}`` selects the
stored hashtag and keyword counts, and ``{tokens_of_text}`` is the list of
lower-cased tokens of column ``text``.  SQL ``lower`` maps code points one by one, so dotted capital I and final sigma are rewritten
first, as full Unicode lower-casing does.
"""

from __future__ import annotations

from pathlib import Path

from trendwell.functions.stopwords import STOP_WORDS
from trendwell.functions.text import TOKEN_PATTERN, WATCH_WORDS

HERE = Path(__file__).parent


def _sql_list(words) -> str:
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in words) + "]"


def _lower(expr: str) -> str:
    return (
        "lower(regexp_replace(regexp_replace(" + expr + ", 'İ', 'i̇', 'g'), "
        "'(\\pL\\pM*)Σ(\\PL|$)', '\\1ς\\2', 'g'))"
    )


def _tokens(expr: str) -> str:
    return f"regexp_extract_all({_lower(expr)}, '{TOKEN_PATTERN}')"


def load_sql(name: str) -> str:
    """The reference query ``<name>.sql`` with its shared pieces filled in."""
    text = (HERE / f"{name}.sql").read_text()
    pieces = {
        "trend_summaries": (HERE / "ingested_trend_summaries.sql").read_text().strip(),
        "log": (HERE / "decoded_log.sql").read_text().strip(),
        "stop_words": _sql_list(STOP_WORDS),
        "watch_words": _sql_list(WATCH_WORDS),
        "tokens_of_text": _tokens("text"),
    }
    for key, value in pieces.items():
        text = text.replace("{" + key + "}", value)
    return text
