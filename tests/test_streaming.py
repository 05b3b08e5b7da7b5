"""Streaming ingest: equal to the batch summaries across micro-batches, restarts and retries."""

from __future__ import annotations

from fixtures import GOLDEN, messages
from pyspark.sql import functions as F

from trendwell.plans import backfill
from trendwell.sources.tables import read_messages
from trendwell.sources.topic import Topic, read_topic_stream
from trendwell.streaming import ingest


def _split_log(spark, root, folder, parts):
    """Land the log of ``root`` as ``parts`` files in arrival order, one per write."""
    log = read_messages(spark, root).orderBy("arrival_ts", "seq").collect()
    size = len(log) // parts + 1
    for i in range(parts):
        chunk = log[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, read_messages(spark, root).schema).coalesce(1).write.mode("append").parquet(folder)


def _batch_trend_rows(spark, root):
    msgs = read_messages(spark, root)
    tags = backfill.hashtag_summary(msgs).select(F.lit("hashtag").alias("summary"), F.col("hashtag").alias("term"), "batch_ts", "total")
    words = backfill.keyword_summary(msgs).select(F.lit("keyword").alias("summary"), F.col("keyword").alias("term"), "batch_ts", "total")
    return sorted(tags.unionByName(words).collect())


def test_micro_batches_and_restart_equal_batch(spark, odd_dir, scratch):
    landed = f"{scratch}/topic"
    _split_log(spark, odd_dir, landed, 3)
    folders = ingest.IngestFolders(f"{scratch}/ingest")
    topic = Topic("trends_in", path=landed)
    ingest.ingest_trend(spark, topic, folders, max_files_per_trigger=1)
    # the whole log again: every message is a redelivery
    _split_log(spark, odd_dir, landed, 1)
    ingest.ingest_trend(spark, topic, folders, max_files_per_trigger=1)
    assert sorted(ingest.trend_tables(spark, folders).collect()) == _batch_trend_rows(spark, odd_dir)


def test_repeated_micro_batch_changes_nothing(spark, scratch):
    folders = ingest.IngestFolders(f"{scratch}/ingest")
    handle = ingest.people_consumer(folders, 50, ("swamp", "drain", "trump", "impeach"))
    batch = ingest.decoded_stream(messages(spark, GOLDEN, topics=("people_in",)))
    handle(batch, 0)
    first = sorted(ingest.people_tables(spark, folders).collect())
    handle(batch, 0)
    assert sorted(ingest.people_tables(spark, folders).collect()) == first
    assert len([r for r in first if r["summary"] == "author"]) == 8


def test_messages_may_arrive_at_any_time(spark, scratch):
    from fixtures import post

    landed = f"{scratch}/topic"
    first = [(1, "10:00:01", post("swamp", "a")), (2, "10:20:01", post("swamp", "b"))]
    late = [(3, "10:00:02", post("swamp drain", "c")), (4, "10:20:02", post("drain", "d"))]
    messages(spark, first, topics=("people_in",)).coalesce(1).write.mode("append").parquet(landed)
    messages(spark, late, topics=("people_in",)).coalesce(1).write.mode("append").parquet(landed)
    folders = ingest.IngestFolders(f"{scratch}/ingest")
    ingest.ingest_people(spark, Topic("people_in", path=landed), folders, max_files_per_trigger=1)
    watch = sorted((r["term"], str(r["batch_ts"]), r["total"]) for r in ingest.people_tables(spark, folders).collect()
                   if r["summary"] == "watch")
    assert watch == [("drain", "2017-05-12 10:00:30", 1), ("drain", "2017-05-12 10:20:30", 1),
                     ("swamp", "2017-05-12 10:00:30", 2), ("swamp", "2017-05-12 10:20:30", 1)]


def test_live_batches_are_the_micro_batches(spark, scratch):
    from fixtures import post

    from trendwell.streaming import live

    landed = f"{scratch}/topic"
    trends = [(1, "10:00:01", post("x", "a", ["Spark"])), (2, "10:07:00", post("x", "b", ["Spark"]))]
    people = [(11, "10:00:01", post("swamp", "a")), (12, "10:07:00", post("x", "b"))]
    later_trends = [(3, "10:00:02", post("x", "a", ["Kafka"]))]
    later_people = [(13, "10:00:02", post("drain swamp", "c"))]
    (messages(spark, trends, topics=("trends_in",)).unionByName(messages(spark, people, topics=("people_in",)))
     .coalesce(1).write.mode("append").parquet(landed))
    (messages(spark, later_trends, topics=("trends_in",)).unionByName(messages(spark, later_people, topics=("people_in",)))
     .coalesce(1).write.mode("append").parquet(landed))
    out = f"{scratch}/live"
    live.live_summaries(spark, Topic("trends_in,people_in", path=landed), out, available_now=True, max_files_per_trigger=1)
    rows = spark.read.parquet(f"{out}/summaries").collect()
    stamps = sorted({r["batch_ts"] for r in rows})
    assert len(stamps) == 2
    totals = {(r["summary"], r["term"], r["batch_ts"]): r["total"] for r in rows if r["summary"] in ("hashtag", "watch")}
    assert totals == {("hashtag", "Spark", stamps[0]): 2, ("hashtag", "Kafka", stamps[1]): 1,
                      ("watch", "swamp", stamps[0]): 1, ("watch", "swamp", stamps[1]): 1, ("watch", "drain", stamps[1]): 1}
    authors = sorted((r["batch_ts"], r["seq"]) for r in rows if r["summary"] == "author")
    assert authors == [(stamps[0], 11), (stamps[0], 12), (stamps[1], 13)]


def test_topics_number_their_messages_independently(spark, scratch):
    from fixtures import post

    from trendwell.streaming import live

    # made-up posts, the same seq in both topics
    rows = [(1, "10:00:01", post("swamp", "a", ["Spark"]))]
    messages(spark, rows, topics=("trends_in", "people_in")).coalesce(1).write.parquet(f"{scratch}/topic")
    live.live_summaries(spark, Topic("trends_in,people_in", path=f"{scratch}/topic"), f"{scratch}/live", available_now=True)
    assert {r["summary"] for r in spark.read.parquet(f"{scratch}/live/summaries").collect()} == {"hashtag", "keyword", "author", "watch"}


def test_restart_inside_a_batch_continues(spark, odd_dir, scratch):
    """A replay that ends inside a 30-second batch, then the older half of the log: every batch is complete."""
    from trendwell.sources.tables import read_messages

    log = read_messages(spark, odd_dir).where(F.col("topic") == "trends_in")
    cut = "2026-03-03 18:10:13"
    landed = f"{scratch}/topic"
    log.where(F.col("arrival_ts") >= F.lit(cut).cast("timestamp")).coalesce(1).write.mode("append").parquet(landed)
    folders = ingest.IngestFolders(f"{scratch}/ingest")
    topic = Topic("trends_in", path=landed)
    ingest.ingest_trend(spark, topic, folders, max_files_per_trigger=1)
    first = ingest.trend_tables(spark, folders).count()
    log.where(F.col("arrival_ts") < F.lit(cut).cast("timestamp")).coalesce(1).write.mode("append").parquet(landed)
    ingest.ingest_trend(spark, topic, folders, max_files_per_trigger=1)
    rows = ingest.trend_tables(spark, folders)
    assert rows.count() > first
    assert sorted(rows.collect()) == _batch_trend_rows(spark, odd_dir)


def test_event_time_windows_close_behind_the_watermark(spark, scratch):
    import json

    from trendwell.streaming import event_time

    def tweet(seq, created, tag):
        # made-up post with the endpoint's created_at format
        doc = {"created_at": f"Fri May 12 {created} +0000 2017", "text": "x", "entities": {"hashtags": [{"text": tag}]}}
        return (seq, "10:50:00", json.dumps(doc, indent=6))

    landed = f"{scratch}/topic"
    parts = [
        [tweet(1, "10:01:00", "Alpha"), tweet(2, "10:09:59", "Alpha"), tweet(3, "10:15:00", "Bravo"), tweet(4, "10:25:00", "Alpha")],
        [tweet(5, "10:41:00", "Bravo")],
        [tweet(6, "10:05:00", "Alpha"), tweet(7, "10:42:00", "Alpha")],
    ]
    for rows in parts:
        messages(spark, rows, topics=("trends_in",)).coalesce(1).write.mode("append").parquet(landed)
    out = f"{scratch}/event"
    event_time.run_event_time_counts(spark, Topic("trends_in", path=landed), out, max_files_per_trigger=1)
    got = sorted((str(r["window_start"])[11:16], r["hashtag"], r["posts"]) for r in spark.read.parquet(f"{out}/counts").collect())
    # the 10:41 post moves the watermark to 10:31: windows up to 10:30 close, the late 10:05 post is dropped,
    # and the 10:40 window stays open when the input ends
    assert got == [("10:00", "Alpha", 2), ("10:10", "Bravo", 1), ("10:20", "Alpha", 1)]


def test_many_small_files_are_one_micro_batch(spark, scratch):
    # made-up messages, one in each file
    rows = spark.range(70).selectExpr("id seq", "'trends_in' topic", "timestamp_seconds(1500000000 + id) arrival_ts", "'{}' value")
    rows.repartitionByRange(70, "seq").write.parquet(f"{scratch}/log")
    taken = []
    stream = read_topic_stream(spark, Topic("trends_in", path=f"{scratch}/log")).writeStream.option("checkpointLocation", f"{scratch}/state")
    stream.foreachBatch(lambda batch, _: taken.append(batch.count())).trigger(availableNow=True).start().awaitTermination()
    assert taken == [70]
