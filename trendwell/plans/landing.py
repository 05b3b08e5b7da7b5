"""Landing the topic log: parse once, set bad values aside, profile and tokenize.

These jobs read the raw log (``seq, topic, arrival_ts, value``).  At scale the
parse is the dominant cost, so production runs ``land_parsed_posts`` once per
day of log and lets the summaries read the typed post table; the jobs here
also work straight from the raw log.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwell.functions import posts as P
from trendwell.functions.timecols import utc_date
from trendwell.operators.tokens import explode_tokens
from trendwell.session import work_root
from trendwell.sources import messages as M
from trendwell.sources.stored import read_if_stored, replace_partitions, with_batch_date, write_partitioned, write_table
from trendwell.sources.tables import read_messages

POSTS_COLUMNS = [
    "seq", "topic", "arrival_ts", "batch_ts", "status_id", "created_at", "text", "screen_name", "hashtags", "lang",
]


def parsed_posts(messages: DataFrame) -> DataFrame:
    """One typed row per post: an object value with neither a 'delete' nor a 'limit' key.

    ``text``, ``screen_name`` and ``lang`` are null unless JSON strings;
    ``status_id`` is the integer ``id``; ``created_at`` is read as UTC in the
    endpoint's format; ``hashtags`` holds the texts of ``entities.hashtags``
    in order (null for entries without a string text; null without a list).
    Text is exactly as sent, escapes decoded.
    """
    decoded = M.decode(messages)
    m = M.msg()
    posts = decoded.select(
        "seq", "topic", "arrival_ts", "batch_ts",
        M.rows_where(
            P.is_post(m),
            status_id=P.post_id(m),
            created_at=P.created_at(m),
            text=P.post_text(m),
            screen_name=P.screen_name(m),
            hashtags=P.hashtag_texts(m),
            lang=P.post_lang(m),
        ),
    )
    return M.once_per_seq(posts).select(*POSTS_COLUMNS)


def bad_messages(messages: DataFrame) -> DataFrame:
    """``seq, topic, arrival_ts, reason, value`` for values that are not JSON objects.

    ``reason`` is 'null' (no value), 'unparsable' (not JSON: empty, cut off,
    markup) or 'not_object' (JSON such as an array or a string).
    """
    decoded = M.decode(messages)
    bad = decoded.select(
        "seq", "topic", "arrival_ts",
        M.rows_where(
            M.msg().isNull(),
            reason=P.bad_reason(F.col("value"), M.msg()),
            value=F.col("value"),
        ),
    )
    return M.once_per_seq(bad)


def land_parsed_posts(spark: SparkSession, root: str) -> DataFrame:
    """The typed post table of the log in ``root``."""
    return parsed_posts(read_messages(spark, root))


def quarantine_bad_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages of the log in ``root`` whose value is missing or not a JSON object."""
    return bad_messages(read_messages(spark, root))


# A batch may end on the day after its messages arrived.  Partitions of both dates let
# a day's run replace what that day stored and nothing else.
LANDED_PARTITIONS = ["batch_date", "arrival_date"]
LANDED_SCHEMA = (
    "seq bigint, topic string, arrival_ts timestamp, batch_ts timestamp, status_id bigint, created_at timestamp, text string, "
    "screen_name string, hashtags array<string>, lang string, batch_date date, arrival_date date"
)


def notices_path(posts_path: str) -> str:
    """Where the delete and limit notices lie that belong to the post table at ``posts_path``.

    Notices are no posts, but the summaries count every message with a text, an author or hashtags.
    """
    return f"{posts_path.rstrip('/')}-notices"


def landed_messages(spark: SparkSession, posts_path: str) -> DataFrame:
    """All landed messages that feed summaries: the post table, and notices that hold a text, an author or hashtags."""
    stored = [t for t in (read_if_stored(spark, posts_path), read_if_stored(spark, notices_path(posts_path))) if t is not None]
    return reduce(DataFrame.unionByName, stored) if stored else spark.createDataFrame([], LANDED_SCHEMA)


def _write_landed(rows: DataFrame, path: str) -> None:
    write_partitioned(with_batch_date(rows).withColumn("arrival_date", utc_date(F.col("arrival_ts"))), path, LANDED_PARTITIONS)


def land_log(spark: SparkSession, root: str, posts_path: str, quarantine_path: str, day: date | None = None) -> None:
    """Parse the log once: write the post table, the quarantine table and notices that summaries count, by batch and arrival date.

    ``day`` lands only the messages that arrived on that UTC day; days may run in any order
    and again.  The decoded rows are kept (memory, spilling to disk) between the two
    writes, so each value is parsed once; raw values are kept only for the
    rows set aside.
    """
    decoded = M.decode(M.arrived_on(read_messages(spark, root), day))
    m = M.msg()
    rows = decoded.select(
        "seq", "topic", "arrival_ts", "batch_ts",
        m.isNull().alias("bad"),
        P.is_post(m).alias("is_post"),
        F.when(m.isNull(), F.col("value")).alias("value"),
        P.post_id(m).alias("status_id"),
        P.created_at(m).alias("created_at"),
        P.post_text(m).alias("text"),
        P.screen_name(m).alias("screen_name"),
        P.hashtag_texts(m).alias("hashtags"),
        P.post_lang(m).alias("lang"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _write_landed(M.once_per_seq(rows.where(F.col("is_post")).select(*POSTS_COLUMNS)), posts_path)
        notices = rows.where(~F.col("bad") & ~F.col("is_post") & F.coalesce("text", "screen_name", F.get("hashtags", F.lit(0))).isNotNull())
        _write_landed(M.once_per_seq(notices.select(*POSTS_COLUMNS)), notices_path(posts_path))
        bad = rows.where(F.col("bad")).select(
            "seq", "topic", "arrival_ts", "batch_ts", P.reason_not_object(F.col("value")).alias("reason"), "value"
        )
        _write_landed(M.once_per_seq(bad), quarantine_path)
    finally:
        rows.unpersist()


def message_kinds(messages: DataFrame) -> DataFrame:
    """``hour_start, topic, kind, messages, redelivered`` per arrival hour, topic and kind."""
    decoded = M.decode(messages)
    per_seq = decoded.groupBy("seq", "topic", "hour_start", P.message_kind(M.msg()).alias("kind")).agg(
        F.count(F.lit(1)).alias("copies")
    )
    return per_seq.groupBy("hour_start", "topic", "kind").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("copies") > 1, True)).alias("redelivered"),
    )


def message_kind_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages and redeliveries per arrival hour, topic and kind for the log in ``root``."""
    return message_kinds(read_messages(spark, root))


def redeliveries(messages: DataFrame) -> DataFrame:
    """``seq, topic, arrival_ts, copies`` for every seq landed more than once."""
    copies = messages.groupBy("seq", "topic", "arrival_ts").agg(F.count(F.lit(1)).alias("copies"))
    return copies.where(F.col("copies") > 1)


def redelivered_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages of the log in ``root`` landed more than once."""
    return redeliveries(read_messages(spark, root))


def tokens_of_posts(messages: DataFrame) -> DataFrame:
    """``seq, batch_ts, position, token`` for every token of every string text, both topics."""
    texts = M.text_posts(messages, None, keep=("seq", "batch_ts"))
    return explode_tokens(texts, ["seq", "batch_ts"], with_position=True).select(
        "seq", "batch_ts", F.col("position").cast("int").alias("position"), "token"
    )


def post_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every token occurrence of every post text of the log in ``root``."""
    return tokens_of_posts(read_messages(spark, root))


def batch_load(messages: DataFrame) -> DataFrame:
    """Per topic and batch: messages, and those with text, author and hashtags."""
    decoded = M.decode(messages)
    m = M.msg()
    flags = decoded.select(
        "seq", "topic", "batch_ts",
        P.post_text(m).isNotNull().alias("with_text"),
        P.screen_name(m).isNotNull().alias("with_author"),
        F.coalesce(P.has_hashtags(m), F.lit(False)).alias("with_hashtags"),
    )
    per_seq = M.once_per_seq(flags)
    return per_seq.groupBy("topic", "batch_ts").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("with_text"), True)).alias("with_text"),
        F.count(F.when(F.col("with_author"), True)).alias("with_author"),
        F.count(F.when(F.col("with_hashtags"), True)).alias("with_hashtags"),
    )


def posts_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """Messages and usable posts per batch and topic of the log in ``root``."""
    return batch_load(read_messages(spark, root))


def delete_matches(messages: DataFrame) -> DataFrame:
    """``seq, status_id, delete_seq``: posts withdrawn by a delete notice in the log.

    One pass over the log emits, per message, its post id or the id its
    notice deletes, de-duplicated once.  Notices are reduced to the smallest
    notice ``seq`` per id (partial aggregation, so a much-deleted id stays
    one row) and joined to the posts on the id; adaptive execution splits a
    hot id on the post side.  Both sides select from the shared
    de-duplicated rows through generators, so Spark reuses that shuffle and
    parses every value once.
    """
    decoded = M.decode(messages)
    m = M.msg()
    ids = M.once_per_seq(decoded.select(
        "seq",
        F.inline(F.array_compact(F.array(
            F.when(P.is_post(m) & P.post_id(m).isNotNull(),
                   F.struct(P.post_id(m).alias("status_id"), F.lit(True).alias("is_post"))),
            F.when(P.deleted_status_id(m).isNotNull(),
                   F.struct(P.deleted_status_id(m).alias("status_id"), F.lit(False).alias("is_post"))),
        ))),
    ))
    posts = ids.select(M.rows_where(F.col("is_post"), seq=F.col("seq"), status_id=F.col("status_id")))
    notices = ids.select(M.rows_where(~F.col("is_post"), delete_seq=F.col("seq"), deleted_id=F.col("status_id")))
    first_notice = notices.groupBy("deleted_id").agg(F.min("delete_seq").alias("delete_seq"))
    return posts.join(first_notice, posts["status_id"] == first_notice["deleted_id"]).select("seq", "status_id", "delete_seq")


def apply_delete_notices(spark: SparkSession, root: str) -> DataFrame:
    """Posts of the log in ``root`` that a delete notice withdraws."""
    return delete_matches(read_messages(spark, root))


def remove_posts(spark: SparkSession, posts_path: str, withdrawn: DataFrame) -> None:
    """Take the posts whose ``seq`` is in ``withdrawn`` out of the landed post table.

    Only partitions that hold such posts are written anew; one left without posts stays as an
    empty partition.  Removing the same posts again changes nothing.
    """
    work_root(spark)
    stored = read_if_stored(spark, posts_path)
    if stored is None:
        return
    withdrawn = withdrawn.select("seq")
    touched = stored.join(withdrawn, "seq", "left_semi").select(*LANDED_PARTITIONS).distinct().collect()
    if not touched:
        return
    rows = stored.where(F.col("batch_date").isin([r["batch_date"] for r in touched]))
    # the write replaces the files that the rows come from
    kept = rows.join(withdrawn, "seq", "left_anti").select(*stored.columns).checkpoint()
    replace_partitions(kept, posts_path, LANDED_PARTITIONS, touched)


def write_purge(spark: SparkSession, root: str, posts_path: str, purge_path: str) -> None:
    """Write the list of posts that the log in ``root`` withdraws, then take them out of the landed post table."""
    write_table(apply_delete_notices(spark, root), purge_path)
    remove_posts(spark, posts_path, spark.read.parquet(purge_path))


def lateness(messages: DataFrame) -> DataFrame:
    """Per arrival hour and lateness bucket: posts and the largest lag in whole seconds."""
    decoded = M.decode(messages)
    m = M.msg()
    lag_us = F.unix_micros(F.col("arrival_ts")) - F.unix_micros(P.created_at(m))
    per_post = M.once_per_seq(
        decoded.select("seq", "hour_start", M.zero_or_one(F.when(P.is_post(m), F.struct(lag_us.alias("lag_us")))).alias("p"))
        .select("seq", "hour_start", F.col("p.lag_us").alias("lag_us"))
    )
    lag = F.col("lag_us")
    bucket = (
        F.when(lag.isNull(), "unknown")
        .when(lag < 0, "ahead")
        .when(lag < 60 * 1_000_000, "prompt")
        .when(lag < 3600 * 1_000_000, "late")
        .when(lag < 86_400 * 1_000_000, "very_late")
        .otherwise("stale")
    )
    return per_post.groupBy("hour_start", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.max(F.expr("lag_us div 1000000")).alias("max_lag_seconds"),
    )


def late_post_profile(spark: SparkSession, root: str) -> DataFrame:
    """Post lateness per arrival hour for the log in ``root``."""
    return lateness(read_messages(spark, root))
