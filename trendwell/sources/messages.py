"""Decoding the topic log into narrow, de-duplicated message rows.

The log may hold a message more than once (a redelivery repeats its whole
row).  Every job counts a ``seq`` once.  Values are parsed first and only the
narrow decoded columns a job needs are de-duplicated, so the de-duplicating
shuffle carries a few small columns instead of whole JSON documents.  Copies
decode to equal rows, so ``distinct`` de-duplicates them with a hash aggregate
that already drops copies inside each task before the shuffle; its keys
include ``seq``, unique per message, so no partition receives a hot key.

Rows are selected through generators (``zero_or_one``) rather than filters on
decoded fields: Catalyst would copy a filter's JSON parse below the projection
and parse every value twice.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendwell.functions import posts as P
from trendwell.functions.timecols import batch_end, hour_start, ts_literal

TRENDS_TOPIC = "trends_in"
PEOPLE_TOPIC = "people_in"


def decode(messages: DataFrame, topic: str | None = None, batch_seconds: int = 30) -> DataFrame:
    """Add ``batch_ts``, ``hour_start`` and the decoded object ``msg`` to each message.

    ``msg`` is the parsed value when it is a JSON object and null otherwise
    (null, blank, cut-off or non-object values).  ``topic`` keeps only that
    topic's rows, a filter that reaches the Parquet scan.
    """
    if topic is not None:
        messages = messages.where(F.col("topic") == topic)
    parsed = P.parse_message(F.col("value"))
    return messages.select(
        "seq",
        "topic",
        "arrival_ts",
        batch_end(F.col("arrival_ts"), batch_seconds).alias("batch_ts"),
        hour_start(F.col("arrival_ts")).alias("hour_start"),
        "value",
        P.object_of(F.col("value"), parsed).alias("msg"),
    )


def once_per_seq(df: DataFrame) -> DataFrame:
    """Keep one row per ``seq`` of rows decoded from the same message copies."""
    return df.distinct()


def zero_or_one(value: Column) -> Column:
    """A generator emitting ``value`` once when it is not null, else nothing."""
    return F.explode(F.array_compact(F.array(value)))


def rows_where(condition: Column, **fields: Column) -> Column:
    """A generator emitting one row of ``fields`` where ``condition`` holds, else nothing."""
    row = F.struct(*[col.alias(name) for name, col in fields.items()])
    return F.inline(F.array_compact(F.array(F.when(condition, row))))


def msg() -> Column:
    """The decoded message column added by ``decode``."""
    return F.col("msg")


def hashtag_posts(messages: DataFrame, keep: Iterable[str] = ("seq", "batch_ts"), min_chars: int = 4,
                  batch_seconds: int = 30, dedupe: bool = True) -> DataFrame:
    """``keep`` columns plus ``hashtag``: trends posts whose first hashtag is kept.

    The first entry of a non-empty ``entities.hashtags`` list counts when its
    text is a string of at least ``min_chars`` code points; later entries never
    count.  Case and accents are kept.
    """
    decoded = decode(messages, TRENDS_TOPIC, batch_seconds)
    tagged = decoded.select(
        *keep, zero_or_one(P.kept_hashtag(P.first_hashtag_text(msg()), min_chars)).alias("hashtag")
    )
    return once_per_seq(tagged) if dedupe else tagged


def text_posts(messages: DataFrame, topic: str | None, keep: Iterable[str] = ("seq", "batch_ts"),
               batch_seconds: int = 30) -> DataFrame:
    """``keep`` columns plus ``text``: object messages whose top-level text is a string."""
    decoded = decode(messages, topic, batch_seconds)
    texts = decoded.select(*keep, zero_or_one(P.post_text(msg())).alias("text"))
    return once_per_seq(texts)


def author_posts(messages: DataFrame, topic: str | None = PEOPLE_TOPIC, keep: Iterable[str] = ("seq", "batch_ts"),
                 batch_seconds: int = 30, dedupe: bool = True) -> DataFrame:
    """``keep`` columns plus ``screen_name``: object messages with a string ``user.screen_name``."""
    decoded = decode(messages, topic, batch_seconds)
    authors = decoded.select(*keep, zero_or_one(P.screen_name(msg())).alias("screen_name"))
    return once_per_seq(authors) if dedupe else authors


def decoded_posts(messages: DataFrame, topic: str | None, batch_seconds: int = 30) -> DataFrame:
    """One row per object message of ``topic``: ``seq, batch_ts, hour_start, hashtag, text, screen_name``.

    ``hashtag`` is the kept first hashtag; each field is null when absent or
    of another JSON type.  Jobs deriving several summaries from the same
    posts share this one de-duplicated parse.
    """
    decoded = decode(messages, topic, batch_seconds)
    m = msg()
    posts = decoded.select(
        "seq", "batch_ts", "hour_start",
        rows_where(
            m.isNotNull(),
            hashtag=P.kept_hashtag(P.first_hashtag_text(m)),
            text=P.post_text(m),
            screen_name=P.screen_name(m),
        ),
    )
    return once_per_seq(posts)


def arrived_on(messages: DataFrame, day: date | None) -> DataFrame:
    """Messages that arrived on a UTC day (None: all), by a filter that reaches the Parquet scan."""
    if day is None:
        return messages
    start = datetime.combine(day, time(), timezone.utc)
    return messages.where((F.col("arrival_ts") >= ts_literal(start)) & (F.col("arrival_ts") < ts_literal(start + timedelta(days=1))))


def arrival_superset(messages: DataFrame, lower: datetime, upper: datetime, batch_seconds: int = 30) -> DataFrame:
    """Keep messages that can fall in batches with ``lower <= batch_ts <= upper``.

    A batch time is the end of its arrival window, so such messages arrived in
    ``[lower - batch_seconds, upper)``.  This filter is on the stored column and
    reaches the Parquet scan; callers still filter ``batch_ts`` exactly.
    """
    lo = ts_literal(lower - timedelta(seconds=batch_seconds))
    return messages.where((F.col("arrival_ts") >= lo) & (F.col("arrival_ts") < ts_literal(upper)))
