"""Relay the landed sample feed to a topic as a stream.

Each relay tick forwards its first 20,000 deliveries.  The stream reads only feed
files it has not read yet.  What a micro-batch forwards is stored under its epoch
before it is published, one row for each delivery: a restarted relay skips the deliveries
stored earlier and counts them towards the caps of their ticks, however late the rest
of a tick lands.

A folder destination is that store itself, so it holds every delivery once.  Kafka gets a
micro-batch again if the relay stopped while publishing it; its records carry the deliveries' ``seq``
and time, by which consumers count each once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwell.functions.timecols import utc_date
from trendwell.operators.summaries import top_k_per_group
from trendwell.plans.feed import PEOPLE_TICK_SECONDS, TICK_CAP, TREND_TICK_SECONDS, encode_delivery, tick_end
from trendwell.session import allow_rank_limit
from trendwell.sources.stored import read_if_stored, write_partitioned
from trendwell.sources.tables import FEED_SCHEMA, table_path
from trendwell.sources.topic import Topic, limited, stream_files, write_topic_batch


def unsent(feed: DataFrame, sent: DataFrame | None, cap: int) -> DataFrame:
    """The deliveries of ``feed`` still to forward: not in ``sent``, and within their tick's cap.

    ``feed`` holds ``tick_end``; ``sent`` holds ``seq, tick_end`` of all earlier deliveries of these ticks.
    """
    feed = feed.dropDuplicates(["seq"])
    if sent is None:
        return top_k_per_group(feed, "tick_end", [F.col("seq").asc()], cap)
    new = top_k_per_group(feed.join(sent.select("seq"), "seq", "left_anti"), "tick_end", [F.col("seq").asc()], cap, rank_col="place")
    used = sent.groupBy("tick_end").agg(F.count(F.lit(1)).alias("used"))
    return new.join(used, "tick_end", "left").where(F.col("place") + F.coalesce("used", F.lit(0)) <= cap).drop("place", "used")


def _forward(topic: Topic, store: str, tick_seconds: int, cap: int):
    """The ``foreachBatch`` function: store what the micro-batch forwards, then publish it."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        spark, run = batch.sparkSession, f"e{epoch_id:012d}"
        allow_rank_limit(spark, cap)
        feed = batch.withColumn("tick_end", tick_end(F.col("received_ts"), tick_seconds))
        days = [r[0] for r in feed.select(utc_date(F.col("tick_end"))).distinct().collect()]
        sent = read_if_stored(spark, store)
        if sent is not None:
            sent = sent.where(F.col("tick_day").isin(days) & (F.col("run") < run)).select("seq", "tick_end")
        messages = unsent(feed, sent, cap).select(
            "seq", F.lit(topic.name).alias("topic"), F.col("received_ts").alias("arrival_ts"),
            encode_delivery(batch).alias("value"), "tick_end", utc_date(F.col("tick_end")).alias("tick_day"), F.lit(run).alias("run"),
        )
        write_partitioned(messages, store, ["tick_day", "run"])
        if topic.bootstrap_servers:
            stored = read_if_stored(spark, store)
            if stored is not None:
                write_topic_batch(stored.where(F.col("tick_day").isin(days) & (F.col("run") == run)), topic)

    return handle


def relay_feed(spark: SparkSession, feed_path: str, topic: Topic, state_dir: str, tick_seconds: int, cap: int = TICK_CAP,
               max_files_per_trigger: int | None = None) -> None:
    """Forward every delivery landed at ``feed_path`` that was not forwarded yet, then stop.

    ``state_dir`` keeps the stream's progress and, for Kafka, the record of sent deliveries.
    """
    store = f"{state_dir}/sent" if topic.bootstrap_servers else topic.path
    if store is None:
        raise ValueError("a topic needs a path or Kafka servers")
    reader = limited(spark.readStream.schema(FEED_SCHEMA), max_files_per_trigger)
    query = (
        stream_files(reader, feed_path)
        .writeStream.foreachBatch(_forward(topic, store, tick_seconds, cap))
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def relay_trend(spark: SparkSession, root: str, topic: Topic, state_dir: str) -> None:
    """Relay the feed in ``root`` to topic trends_in, 600-second ticks."""
    relay_feed(spark, table_path(root, "feed_statuses"), topic, state_dir, TREND_TICK_SECONDS)


def relay_people(spark: SparkSession, root: str, topic: Topic, state_dir: str) -> None:
    """Relay the feed in ``root`` to topic people_in, 300-second ticks."""
    relay_feed(spark, table_path(root, "feed_statuses"), topic, state_dir, PEOPLE_TICK_SECONDS)
