"""Jobs over the sample endpoint's landed deliveries (``feed_statuses``).

The relay forwards, per tick, the first 20,000 deliveries by ``seq`` to a
topic as indented, ASCII-only JSON; the other jobs audit the feed: repeated
deliveries, deletions, renamed accounts and what the per-tick cap drops.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendwell.functions.timecols import window_end
from trendwell.operators.summaries import top_k_per_group
from trendwell.session import allow_rank_limit
from trendwell.sources.stored import write_table
from trendwell.sources.tables import read_feed

TREND_TICK_SECONDS = 600
PEOPLE_TICK_SECONDS = 300
TICK_CAP = 20_000

# Indentation of relayed JSON: six spaces per nesting level.
JSON_INDENT = 6
# Timestamps in relayed JSON: ISO-8601 with microseconds and offset.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def deleted_statuses(feed: DataFrame) -> DataFrame:
    """``status_id, screen_name, created_at, status_copies, deleted_at`` for deleted statuses.

    Both sides are reduced to one row per status id before the join.
    """
    statuses = feed.where(F.col("kind") == "status").groupBy("status_id").agg(
        F.min(F.struct("seq", F.col("user.screen_name").alias("screen_name"), "created_at")).alias("first"),
        F.count(F.lit(1)).alias("status_copies"),
    )
    deletes = feed.where(F.col("kind") == "delete").groupBy("status_id").agg(F.min("received_ts").alias("deleted_at"))
    return statuses.join(deletes, "status_id").select(
        "status_id", F.col("first.screen_name").alias("screen_name"), F.col("first.created_at").alias("created_at"),
        "status_copies", "deleted_at",
    )


def deleted_status_matches(spark: SparkSession, root: str) -> DataFrame:
    """Delivered statuses that a delete delivery withdraws, from the feed in ``root``."""
    return deleted_statuses(read_feed(spark, root))


def write_status_purge(spark: SparkSession, root: str, path: str) -> None:
    """Write the list of delivered statuses that a delete notice withdraws."""
    write_table(deleted_status_matches(spark, root), path)


def duplicate_statuses(feed: DataFrame) -> DataFrame:
    """Statuses delivered more than once, with the span of their deliveries."""
    per_status = feed.where((F.col("kind") == "status") & F.col("status_id").isNotNull()).groupBy("status_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min("received_ts").alias("first_received"),
        F.max("received_ts").alias("last_received"),
    )
    return per_status.where(F.col("deliveries") >= 2)


def duplicate_status_report(spark: SparkSession, root: str) -> DataFrame:
    """Statuses the feed in ``root`` delivered more than once."""
    return duplicate_statuses(read_feed(spark, root))


def renamed_accounts(feed: DataFrame) -> DataFrame:
    """``user_id, screen_name, deliveries`` for accounts seen under two or more names."""
    names = feed.where(
        (F.col("kind") == "status") & F.col("user.id").isNotNull() & F.col("user.screen_name").isNotNull()
    ).groupBy(F.col("user.id").alias("user_id"), F.col("user.screen_name").alias("screen_name")).agg(
        F.count(F.lit(1)).alias("deliveries")
    )
    per_user = names.withColumn("names", F.count(F.lit(1)).over(Window.partitionBy("user_id")))
    return per_user.where(F.col("names") >= 2).select("user_id", "screen_name", "deliveries")


def author_name_case_variants(spark: SparkSession, root: str) -> DataFrame:
    """Accounts of the feed in ``root`` seen under several screen names."""
    return renamed_accounts(read_feed(spark, root))


def tick_end(ts: Column, tick_seconds: int) -> Column:
    """End of the epoch-aligned relay tick holding ``ts``."""
    return window_end(ts, tick_seconds)


def tick_overflow(feed: DataFrame, tick_seconds: int = TREND_TICK_SECONDS, cap: int = TICK_CAP) -> DataFrame:
    """Per tick: deliveries, how many the cap keeps and drops, and the last kept ``seq``.

    The last kept ``seq`` is the ``cap``-th smallest of the tick (the largest
    when the tick holds fewer); a per-tick top-``cap`` finds it.
    """
    allow_rank_limit(feed.sparkSession, cap)
    ticks = feed.select("seq", tick_end(F.col("received_ts"), tick_seconds).alias("tick_end"))
    counts = ticks.groupBy("tick_end").agg(F.count(F.lit(1)).alias("deliveries"))
    kept = top_k_per_group(ticks, "tick_end", [F.col("seq").asc()], cap).groupBy("tick_end").agg(
        F.max("seq").alias("last_kept_seq")
    )
    return counts.join(kept, "tick_end").select(
        "tick_end",
        "deliveries",
        F.least(F.col("deliveries"), F.lit(cap)).alias("kept"),
        (F.col("deliveries") - F.least(F.col("deliveries"), F.lit(cap))).alias("dropped"),
        "last_kept_seq",
    )


def feed_tick_overflow(spark: SparkSession, root: str, tick_seconds: int = TREND_TICK_SECONDS, cap: int = TICK_CAP) -> DataFrame:
    """What the per-tick cap forwards and drops, per tick of the feed in ``root``."""
    return tick_overflow(read_feed(spark, root), tick_seconds, cap)


def _escaped(text: Column) -> Column:
    """``text`` with every code point outside printable ASCII as ``\\u`` escapes, above U+FFFF as a surrogate pair."""
    def escape(code: Column) -> Column:
        return F.concat(F.lit("\\u"), F.lpad(F.lower(F.hex(code)), 4, "0"))

    def written(part: Column) -> Column:
        code = F.ascii(part)
        pair = F.concat(escape(F.lit(0xD7C0) + F.shiftright(code, 10)), escape(F.lit(0xDC00) + code.bitwiseAND(0x3FF)))
        return F.when(code.between(0x20, 0x7E), part).when(code <= 0xFFFF, escape(code)).otherwise(pair)

    plain = text.rlike(r"^[\x20-\x7E]*$")
    return F.when(plain, text).otherwise(F.array_join(F.transform(F.regexp_extract_all(text, F.lit(r"([\x20-\x7E]+|[^\x20-\x7E])"), 1), written), ""))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _lines(members: Column, empty: Column, brackets: str, level: int) -> Column:
    """JSON members on lines of their own, indented by ``level``, within ``brackets``; ``empty`` tells that there are none."""
    pad = "\n" + " " * (JSON_INDENT * level)
    laid_out = F.concat(F.lit(brackets[0] + pad), F.array_join(members, "," + pad), F.lit(pad[:-JSON_INDENT] + brackets[1]))
    return F.when(empty, F.lit(brackets)).otherwise(laid_out)


def json_text(value: Column, kind: T.DataType, level: int = 1) -> Column:
    """A non-null value of type ``kind`` as indented ASCII JSON; null fields of structs are left out."""
    if isinstance(kind, T.StructType):
        fields = [F.when(value[f.name].isNotNull(), F.concat(F.lit(f"{json.dumps(f.name)}: "), json_text(value[f.name], f.dataType, level + 1))) for f in kind]
        return _lines(F.array_compact(F.array(*fields)), reduce(and_, (value[f.name].isNull() for f in kind), F.lit(True)), "{}", level)
    if isinstance(kind, T.ArrayType):
        items = F.transform(value, lambda x: F.when(x.isNotNull(), json_text(x, kind.elementType, level + 1)).otherwise(F.lit("null")))
        return _lines(items, F.size(value) == 0, "[]", level)
    if isinstance(kind, (T.IntegralType, T.BooleanType)):
        return value.cast("string")
    whole = F.to_json(F.struct(value.alias("v")), {"timestampFormat": JSON_TIMESTAMP_FORMAT})
    return _once(_once(whole, lambda w: F.substr(w, F.lit(len('{"v":') + 1), F.length(w) - len('{"v":}'))), _escaped)


def encode_delivery(feed: DataFrame) -> Column:
    """The delivery row as one JSON object: non-null columns under their own names.

    Structs are objects, arrays are arrays, timestamps are ISO-8601 text with microseconds and offset.  Six spaces indent
    each level, every member or element has a line of its own, and the text is pure ASCII.
    """
    kind = T.StructType([f for f in feed.schema if f.name != "tick_end"])
    return json_text(F.struct(*kind.names), kind)


def relay_messages(feed: DataFrame, topic: str, tick_seconds: int, cap: int = TICK_CAP) -> DataFrame:
    """``seq, tick_end, topic, value``: each tick's first ``cap`` deliveries by ``seq``, encoded."""
    allow_rank_limit(feed.sparkSession, cap)
    ticks = feed.withColumn("tick_end", tick_end(F.col("received_ts"), tick_seconds))
    kept = top_k_per_group(ticks, "tick_end", [F.col("seq").asc()], cap)
    return kept.select("seq", "tick_end", F.lit(topic).alias("topic"), encode_delivery(feed).alias("value"))


def relay_trend_feed(spark: SparkSession, root: str, cap: int = TICK_CAP) -> DataFrame:
    """The messages relayed to topic trends_in: each 600-second tick's first deliveries, encoded."""
    return relay_messages(read_feed(spark, root), "trends_in", TREND_TICK_SECONDS, cap)


def relay_people_feed(spark: SparkSession, root: str, cap: int = TICK_CAP) -> DataFrame:
    """The messages relayed to topic people_in: each 300-second tick's first deliveries, encoded."""
    return relay_messages(read_feed(spark, root), "people_in", PEOPLE_TICK_SECONDS, cap)

