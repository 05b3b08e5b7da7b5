"""Laws the jobs obey on the landed tables."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from trendwell.plans import backfill, feed, history, landing, log_reports
from trendwell.sources.tables import read_feed, read_messages


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def root(request, data_dir):
    return str(data_dir / request.param)


def test_uncapped_totals_bound_capped_totals(spark, root):
    capped = {r["hashtag"]: r["total"] for r in log_reports.trending_hashtags_from_log(spark, root).collect()}
    messages = read_messages(spark, root)
    uncapped = backfill.hashtag_summary(messages, k=None)
    whole = {r["hashtag"]: r["total"] for r in history.trending_report(uncapped, "hashtag", log_reports.LOG_AS_OF, k=None).collect()}
    assert capped and all(whole[h] >= t for h, t in capped.items())
    loss = {r["keyword"]: r for r in log_reports.keyword_cap_loss(spark, root).collect()}
    assert all(r["capped_total"] < r["uncapped_total"] for r in loss.values())


def test_results_do_not_depend_on_partitioning(spark, root):
    messages = read_messages(spark, root)
    shuffled = messages.repartition(7, F.rand(seed=3))
    for summary in (backfill.hashtag_summary, backfill.keyword_summary, backfill.author_sample, backfill.watch_summary):
        assert sorted(summary(messages).collect()) == sorted(summary(shuffled).collect())


def test_hourly_counts_add_up_to_daily_counts(spark, root):
    hourly = log_reports.hashtag_hourly_counts(spark, root)
    by_day = hourly.groupBy(F.to_date("hour_start").alias("day"), "hashtag").agg(F.sum("posts").alias("n"))
    from trendwell.sources import messages as M

    tags = M.hashtag_posts(read_messages(spark, root), keep=("seq", "arrival_ts"))
    direct = tags.groupBy(F.to_date("arrival_ts").alias("day"), "hashtag").agg(F.count(F.lit(1)).alias("n"))
    assert sorted(by_day.collect()) == sorted(direct.collect())


def test_relayed_values_decode_to_the_deliveries(spark, root):
    """Encoding a delivery and decoding it as a landed message gives back its post fields."""
    relayed = feed.relay_trend_feed(spark, root).select(
        "seq", "topic", F.col("tick_end").alias("arrival_ts"), "value"
    )
    decoded = {r["seq"]: r for r in landing.parsed_posts(relayed).collect()}
    statuses = read_feed(spark, root).where(F.col("kind") == "status").collect()
    assert statuses
    for row in statuses:
        got = decoded[row["seq"]]
        assert got["text"] == row["text"]
        assert got["screen_name"] == (row["user"]["screen_name"] if row["user"] else None)
        tags = row["entities"]["hashtags"] if row["entities"] and row["entities"]["hashtags"] is not None else None
        assert got["hashtags"] == ([t["text"] for t in tags] if tags is not None else None)
        assert got["lang"] == row["lang"]


def test_delete_notices_match_only_their_posts(spark, root):
    pairs = landing.apply_delete_notices(spark, root).collect()
    messages = {r["seq"]: r["value"] for r in read_messages(spark, root).where(F.col("value").isNotNull()).collect()}
    for r in pairs:
        assert json.loads(messages[r["seq"]])["id"] == r["status_id"]
        assert json.loads(messages[r["delete_seq"]])["delete"]["status"]["id"] == r["status_id"]


@pytest.mark.parametrize("job", [backfill.hashtag_batches, log_reports.author_activity_daily, history.daily_trend_digest,
                                 history.hourly_watch_series, landing.late_post_profile, feed.feed_tick_overflow])
def test_results_do_not_depend_on_the_session_zone(spark, data_dir, job):
    root = str(data_dir / "sf0.01")

    def instants(df):
        cols = [F.unix_micros(c).alias(c) if t == "timestamp" else (F.unix_date(c).alias(c) if t == "date" else F.col(c))
                for c, t in df.dtypes]
        return sorted(df.select(*cols).collect(), key=lambda r: tuple((v is None, str(v)) for v in r))

    utc = instants(job(spark, root))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert instants(job(spark, root)) == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
