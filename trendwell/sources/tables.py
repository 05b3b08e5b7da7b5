"""Reading the landed tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Every reader declares the schema it expects, so nothing is inferred and
Spark prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The topic log as the consumers read it: one row per delivered message.
MESSAGES_SCHEMA = "seq BIGINT, topic STRING, arrival_ts TIMESTAMP, value STRING"

# Deliveries of the sample endpoint, landed before relay to a topic.
FEED_SCHEMA = (
    "seq BIGINT, received_ts TIMESTAMP, kind STRING, status_id BIGINT, created_at TIMESTAMP, "
    "text STRING, full_text STRING, lang STRING, "
    "user STRUCT<id: BIGINT, screen_name: STRING, name: STRING, followers_count: BIGINT, verified: BOOLEAN>, "
    "entities STRUCT<hashtags: ARRAY<STRUCT<text: STRING, indices: ARRAY<INT>>>, "
    "user_mentions: ARRAY<STRUCT<screen_name: STRING, id: BIGINT>>, "
    "urls: ARRAY<STRUCT<url: STRING, expanded_url: STRING>>>, "
    "retweeted_status_id BIGINT, in_reply_to_status_id BIGINT"
)

# The per-batch summary tables written by the earlier consumers.
OLD_SUMMARY_SCHEMAS = {
    "stored_hashtag_counts": "hashtag STRING, hora TIMESTAMP, total BIGINT",
    "stored_keyword_counts": "keywords STRING, hora TIMESTAMP, total BIGINT",
    "stored_author_rows": "screenname STRING, hora TIMESTAMP",
    "stored_watch_counts": "keyword STRING, hora TIMESTAMP, total BIGINT",
}


def table_path(root: str, name: str) -> str:
    """The dataset of table ``name`` in data folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: str | None = None) -> DataFrame:
    """Table ``name`` of data folder ``root``, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    """The landed topic log."""
    return read_table(spark, root, "stream_messages", MESSAGES_SCHEMA)


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    """The landed deliveries of the sample endpoint."""
    return read_table(spark, root, "feed_statuses", FEED_SCHEMA)


def read_old_summary(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the summary tables written by the earlier consumers."""
    return read_table(spark, root, name, OLD_SUMMARY_SCHEMAS[name])
