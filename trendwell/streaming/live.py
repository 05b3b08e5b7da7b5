"""The four summaries on live processing-time micro-batches.

This is the consumer as originally run: every trigger interval the new
messages form one batch, stamped with the clock time the micro-batch ran.
The stamp is taken in the streaming plan (``current_timestamp`` is fixed per
micro-batch and kept in the offset log), so a retried micro-batch reuses it,
and every write replaces only its own epoch's partitions.  A message repeated
within a micro-batch counts once; redelivered later, it belongs to the later batch too.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from trendwell.functions.stopwords import STOP_WORDS
from trendwell.functions.text import WATCH_WORDS
from trendwell.functions.timecols import utc_date
from trendwell.operators.summaries import count_per_batch, first_n_per_batch, top_k_per_batch
from trendwell.operators.tokens import keyword_tokens, watch_tokens
from trendwell.session import fresh_folder
from trendwell.sources.stored import write_partitioned
from trendwell.sources.tables import table_path
from trendwell.sources.topic import Topic, read_topic_stream
from trendwell.streaming.ingest import decoded_stream

SUMMARY_COLUMNS = "summary string, term string, batch_ts timestamp, seq bigint, total bigint"


def _summaries(batch: DataFrame, k: int | None, n: int | None, stop_words, terms) -> DataFrame:
    trends = batch.where(F.col("topic") == "trends_in")
    people = batch.where(F.col("topic") == "people_in")
    tags = top_k_per_batch(count_per_batch(trends.where(F.col("hashtag").isNotNull()), "hashtag"), "hashtag", k)
    words = top_k_per_batch(
        count_per_batch(keyword_tokens(trends.where(F.col("text").isNotNull()), ["batch_ts"], stop_words), "keyword"),
        "keyword", k,
    )
    authors = first_n_per_batch(people.where(F.col("screen_name").isNotNull()), n)
    watch = count_per_batch(watch_tokens(people.where(F.col("text").isNotNull()), ["batch_ts"], terms), "keyword")
    none = F.lit(None).cast("bigint")
    return (
        tags.select(F.lit("hashtag").alias("summary"), F.col("hashtag").alias("term"), "batch_ts", none.alias("seq"), "total")
        .unionByName(words.select(F.lit("keyword").alias("summary"), F.col("keyword").alias("term"), "batch_ts", none.alias("seq"), "total"))
        .unionByName(authors.select(F.lit("author").alias("summary"), F.col("screen_name").alias("term"), "batch_ts", "seq", none.alias("total")))
        .unionByName(watch.select(F.lit("watch").alias("summary"), F.col("keyword").alias("term"), "batch_ts", none.alias("seq"), "total"))
    )


def live_summaries(spark: SparkSession, topic: Topic, out_dir: str, k: int | None = 50, n: int | None = 50,
                   stop_words: Iterable[str] = STOP_WORDS, terms: Iterable[str] = WATCH_WORDS,
                   trigger_seconds: int = 30, available_now: bool = False,
                   max_files_per_trigger: int | None = None):
    """Start the live consumer over ``topic`` (both topics, comma-separated), writing all four summaries under ``out_dir``."""
    stop_words, terms = tuple(stop_words), tuple(terms)
    stream = read_topic_stream(spark, topic, max_files_per_trigger)
    stamped = decoded_stream(stream).withColumn("batch_ts", F.current_timestamp())
    table = f"{out_dir.rstrip('/')}/summaries"

    def handle(batch: DataFrame, epoch_id: int) -> None:
        # the four summaries read the decoded micro-batch once
        # topics number their messages independently
        batch = batch.dropDuplicates(["topic", "seq"]).persist()
        try:
            if batch.isEmpty():
                # a no-data batch that only advances the watermark
                return
            rows = _summaries(batch, k, n, stop_words, terms)
            rows = rows.withColumn("batch_date", utc_date(F.col("batch_ts"))).withColumn("run", F.lit(f"e{epoch_id:012d}"))
            write_partitioned(rows, table, ["batch_date", "run"])
        finally:
            batch.unpersist()

    writer = stamped.writeStream.foreachBatch(handle).option("checkpointLocation", f"{out_dir.rstrip('/')}/checkpoint")
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=f"{trigger_seconds} seconds").start()


def live_processing_time_summaries(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Replay both topics of the log in ``root`` through the live consumer.

    Batch times are the clock times of the micro-batches, so they differ run to run.
    """
    out = work_dir or fresh_folder(spark, "live")
    path = table_path(root, "stream_messages")
    live_summaries(spark, Topic("trends_in,people_in", path=path), out, available_now=True)
    try:
        return spark.read.parquet(f"{out}/summaries").select("summary", "term", "batch_ts", "seq", "total")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SUMMARY_COLUMNS)
