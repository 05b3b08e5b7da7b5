"""Relayed feed: per-tick cap, exact JSON round trip, resumable publication."""

from __future__ import annotations

import json
from datetime import datetime

from fixtures import messages
from pyspark.sql import functions as F

from trendwell.plans import feed
from trendwell.plans.feed import encode_delivery
from trendwell.sources.tables import read_feed
from trendwell.sources.topic import Topic, messages_of_records, records_of_messages
from trendwell.streaming import ingest, relay
from trendwell.streaming.relay import relay_feed


def _plain(value):
    if isinstance(value, datetime):
        return value
    if hasattr(value, "asDict"):
        return {k: _plain(v) for k, v in value.asDict().items() if v is not None}
    if isinstance(value, list):
        return [_plain(v) for v in value]
    return value


def _decoded(value):
    if isinstance(value, dict):
        return {k: _decoded(v) for k, v in value.items() if v is not None}
    if isinstance(value, list):
        return [_decoded(v) for v in value]
    if isinstance(value, str) and len(value) >= 20 and value[4] == "-" and value[10] == "T":
        return datetime.fromisoformat(value.replace("Z", "+00:00"))
    return value


def test_values_round_trip(spark, sf001):
    rows = read_feed(spark, sf001).collect()
    relayed = {r["seq"]: r["value"] for r in feed.relay_trend_feed(spark, sf001).collect()}
    assert len(relayed) == len(rows)
    for row in rows:
        value = relayed[row["seq"]]
        assert value.isascii()
        assert json.dumps(json.loads(value), indent=6, ensure_ascii=True) == value
        expected = {k: _plain(v) for k, v in row.asDict().items() if v is not None}
        for key in ("received_ts", "created_at"):
            if key in expected:
                expected[key] = expected[key].astimezone().astimezone(tz=None)
        got = _decoded(json.loads(value))
        for key in ("received_ts", "created_at"):
            if key in got:
                assert got[key].timestamp() == expected.pop(key).timestamp()
                got.pop(key)
        assert got == expected


def test_cap_keeps_first_deliveries_of_each_tick(spark, sf001):
    cap = 2
    got = {r["seq"] for r in feed.relay_messages(read_feed(spark, sf001), "trends_in", 600, cap).collect()}
    ticks: dict = {}
    for r in read_feed(spark, sf001).select("seq", "received_ts").collect():
        ticks.setdefault(int(r["received_ts"].timestamp()) // 600, []).append(r["seq"])
    expected = {s for seqs in ticks.values() for s in sorted(seqs)[:cap]}
    assert got == expected
    overflow = feed.tick_overflow(read_feed(spark, sf001), 600, cap)
    assert overflow.agg(F.sum("kept")).first()[0] == len(expected)
    assert overflow.agg(F.sum("deliveries")).first()[0] == sum(len(s) for s in ticks.values())


def _land(feed_rows, folder):
    feed_rows.coalesce(1).write.mode("append").parquet(folder)


def test_relay_sends_every_delivery_once(spark, sf001, scratch):
    """The feed lands in parts by ``seq``, so ticks go on in a later part."""
    topic = Topic("people_in", path=f"{scratch}/people_in")
    feed_rows, cap = read_feed(spark, sf001), 3
    cuts = feed_rows.approxQuantile("seq", [0.3, 0.6], 0.0)
    part = F.when(F.col("seq") <= cuts[0], 0).when(F.col("seq") <= cuts[1], 1).otherwise(2)
    for i in range(3):
        _land(feed_rows.where(part == i), f"{scratch}/feed")
        relay_feed(spark, f"{scratch}/feed", topic, f"{scratch}/state", 300, cap)
        relay_feed(spark, f"{scratch}/feed", topic, f"{scratch}/state", 300, cap)
    published = spark.read.parquet(topic.path).select("seq", "tick_end", "topic", "value")
    assert sorted(published.collect()) == sorted(feed.relay_messages(feed_rows, "people_in", 300, cap).collect())


def test_relay_to_kafka_keeps_a_record(spark, sf001, scratch, monkeypatch):
    """A stand-in takes the place of the Kafka write."""
    sent = []
    monkeypatch.setattr(relay, "write_topic_batch", lambda df, topic: sent.extend(r["seq"] for r in df.select("seq").collect()))
    topic = Topic("trends_in", bootstrap_servers="nowhere:9092")
    feed_rows = read_feed(spark, sf001)
    middle = feed_rows.approxQuantile("seq", [0.5], 0.0)[0]
    for half in (F.col("seq") <= middle, F.col("seq") > middle):
        _land(feed_rows.where(half), f"{scratch}/feed")
        relay_feed(spark, f"{scratch}/feed", topic, f"{scratch}/state", 600)
    assert sorted(sent) == sorted(r["seq"] for r in feed_rows.select("seq").collect())


def test_status_purge_list_is_written(spark, sf001, scratch):
    feed.write_status_purge(spark, sf001, f"{scratch}/purge")
    written = spark.read.parquet(f"{scratch}/purge")
    assert sorted(written.collect()) == sorted(feed.deleted_status_matches(spark, sf001).collect())


def test_message_published_twice_counts_once(spark, scratch):
    """Records as Kafka returns them after a relay stopped and published a micro-batch again, seconds later."""
    from fixtures import post

    # made-up posts
    sent = messages(spark, [(7, "10:00:01", post("swamp", "ana")), (8, "10:00:40", post("swamp drain", "bo"))], topics=("people_in",))
    records = records_of_messages(sent)
    twice = records.select("*", F.lit(5).alias("offset")).unionByName(records.select("*", F.lit(90).alias("offset")))
    other = spark.createDataFrame([(post("swamp", "cy"), 200)], "value string, offset int").select("value", F.lit(None).cast(records.schema["headers"].dataType).alias("headers"), "offset")
    topic = twice.unionByName(other).select("*", F.lit("people_in").alias("topic"), F.lit(0).alias("partition"),
                                            F.lit("2017-05-12 10:05:00").cast("timestamp").alias("timestamp"))
    read = messages_of_records(topic)
    assert sorted({(r["seq"], str(r["arrival_ts"])[11:]) for r in read.collect()}) == [(7, "10:00:01"), (8, "10:00:40"), (200 << 12, "10:05:00")]
    folders = ingest.IngestFolders(f"{scratch}/ingest")
    handle = ingest.people_consumer(folders)
    handle(ingest.decoded_stream(read.limit(3)), 0)
    handle(ingest.decoded_stream(read), 1)
    watch = {(r["term"], str(r["batch_ts"])[11:]): r["total"] for r in ingest.people_tables(spark, folders).collect() if r["summary"] == "watch"}
    assert watch == {("swamp", "10:00:30"): 1, ("swamp", "10:01:00"): 1, ("drain", "10:01:00"): 1, ("swamp", "10:05:30"): 1}


def test_relayed_json_is_laid_out_by_column_expressions(spark):
    # made-up text with characters that JSON must escape
    text = 'a"b\\c\n\té 😀\\u00e9 \x7f'
    rows = spark.createDataFrame([(1, text, [("x", None), None, (text, [1, None])], [], (None,))],
                                 "seq bigint, text string, tags array<struct<a:string,b:array<int>>>, none array<int>, empty struct<z:int>")
    encoded = rows.select(feed.encode_delivery(rows).alias("value"))
    value = encoded.first()["value"]
    expected = {"seq": 1, "text": text, "tags": [{"a": "x"}, None, {"a": text, "b": [1, None]}], "none": [], "empty": {}}
    assert value == json.dumps(expected, indent=6)
    assert "Python" not in encoded._jdf.queryExecution().toString()


def test_encoding_names_each_text_once(spark, sf001):
    feed = read_feed(spark, sf001)
    plan = feed.select(encode_delivery(feed).alias("value"))._jdf.queryExecution().analyzed().toString()
    texts = ["received_ts", "kind", "created_at", "text", "full_text", "lang", "screen_name", "name", "hashtag text", "mentioned screen_name", "url", "expanded_url"]
    assert plan.count("to_json(") == len(texts)
