"""First-hashtag counts in windows of post creation time, as a stream.

Posts are counted in tumbling windows of ``created_at``; the watermark lets
a window close once posts ``lateness`` newer than its end have been seen, and
posts arriving after their window closed are dropped.  Windows are emitted
once, when they close (append mode).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwell.functions import posts as P
from trendwell.session import fresh_folder
from trendwell.sources import messages as M
from trendwell.sources.tables import table_path
from trendwell.sources.topic import Topic, read_topic_stream

WINDOW = "10 minutes"
LATENESS = "10 minutes"


def event_time_counts(stream: DataFrame, window: str = WINDOW, lateness: str = LATENESS) -> DataFrame:
    """Streaming ``window_start, window_end, hashtag, posts`` over post creation time."""
    decoded = M.decode(stream)
    m = M.msg()
    posts = decoded.select(
        "seq",
        M.rows_where(P.is_post(M.msg()), created_at=P.created_at(m), hashtag=P.kept_hashtag(P.first_hashtag_text(m))),
    ).where(F.col("created_at").isNotNull() & F.col("hashtag").isNotNull())
    watermarked = posts.withWatermark("created_at", lateness).dropDuplicatesWithinWatermark(["seq"])
    counts = watermarked.groupBy(F.window("created_at", window).alias("w"), "hashtag").agg(F.count(F.lit(1)).alias("posts"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "hashtag", "posts")


def run_event_time_counts(spark: SparkSession, topic: Topic, out_dir: str, available_now: bool = True,
                          window: str = WINDOW, lateness: str = LATENESS, max_files_per_trigger: int | None = None):
    """Append closed windows to a Parquet table under ``out_dir``."""
    counts = event_time_counts(read_topic_stream(spark, topic, max_files_per_trigger), window, lateness)
    writer = (
        counts.writeStream.format("parquet").outputMode("append")
        .option("path", f"{out_dir.rstrip('/')}/counts")
        .option("checkpointLocation", f"{out_dir.rstrip('/')}/checkpoint")
    )
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime="30 seconds").start()


def stream_event_time_hashtags(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Replay topic trends_in of the log in ``root``; return the windows closed by its end."""
    out = work_dir or fresh_folder(spark, "event-time")
    run_event_time_counts(spark, Topic("trends_in", path=table_path(root, "stream_messages")), out)
    return spark.read.schema("window_start timestamp, window_end timestamp, hashtag string, posts bigint").parquet(
        f"{out}/counts"
    )
