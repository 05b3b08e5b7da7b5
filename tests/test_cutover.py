"""Jobs that chain relay, ingest, landing and reports."""

from __future__ import annotations

from fixtures import messages, post
from pyspark.sql import functions as F

from trendwell.plans import history, log_reports
from trendwell.sources.tables import read_feed, read_messages
from trendwell.streaming import cutover
from trendwell.streaming.ingest import IngestFolders

REPORT = ["term", "total", "pct", "legend"]


def test_report_on_ingested_tables_equals_report_on_the_log(spark, sf001, scratch):
    reports = cutover.reports_after_cutover(spark, sf001, "2026-03-03 18:30:00", scratch)
    stored = [tuple(r) for r in reports.where("report = 'hashtag'").select(*REPORT).collect()]
    direct = log_reports.trending_hashtags_from_log(spark, sf001).collect()
    assert stored and sorted(stored) == sorted(tuple(r) for r in direct)


def test_old_history_is_reported_from_the_new_tables(spark, sf001, scratch):
    as_of = history.HISTORY_AS_OF
    reports = cutover.reports_after_cutover(spark, sf001, as_of, scratch)
    for summary, report in (("hashtag", history.report_trending_hashtags), ("keyword", history.report_trending_keywords),
                            ("author", history.report_top_authors), ("watch", history.report_watchlist)):
        stored = sorted(tuple(r) for r in reports.where(F.col("report") == summary).select(*REPORT).collect())
        assert stored == sorted(tuple(r) for r in report(spark, sf001, as_of).collect())
    table = spark.read.parquet(IngestFolders(f"{scratch}/trends_in").summaries)
    assert cutover.stored_report(table, "hashtag", as_of).count() == reports.where("report = 'hashtag'").count()


def test_round_trip_agrees_with_the_feed(spark, sf001):
    rows = cutover.relay_round_trip(spark, sf001).collect()
    assert rows and all(r["ingested_total"] == r["backfilled_total"] for r in rows)
    first = F.get("entities.hashtags", F.lit(0))["text"]
    tagged = read_feed(spark, sf001).where(F.length(first) >= 4).count()
    assert sum(r["ingested_total"] for r in rows if r["summary"] == "hashtag") == tagged


def test_daily_load_stores_the_whole_log(spark, sf001):
    stored = {}
    for r in cutover.daily_log_load(spark, sf001).collect():
        stored[r["table_name"]] = stored.get(r["table_name"], 0) + r["row_count"]
    assert set(stored) == {"posts", "bad", "hashtag", "keyword", "author", "watch"}
    assert stored["posts"] + stored["bad"] <= read_messages(spark, sf001).select("seq").distinct().count()


def test_episodes_join_successive_hours(spark):
    series = spark.createDataFrame(
        [("2026-03-02 01:00:00", 2, "tag", 5), ("2026-03-02 02:00:00", 1, "tag", 9), ("2026-03-02 03:00:00", 3, "tag", 9),
         ("2026-03-02 05:00:00", 1, "tag", 4), ("2026-03-02 02:00:00", 2, "Tag", 8)],
        "as_of string, rank int, hashtag string, total bigint").withColumn("as_of", F.col("as_of").cast("timestamp"))
    got = {(r["hashtag"], r["first_hour"].hour, r["last_hour"].hour, r["hours"], r["best_rank"], r["peak_total"], r["peak_hour"].hour)
           for r in history.episodes(series).collect()}
    assert got == {("tag", 1, 3, 3, 1, 9, 2), ("tag", 5, 5, 1, 1, 4, 5), ("Tag", 2, 2, 1, 2, 8, 2)}


def test_daily_load_of_a_log_without_bad_messages(spark, scratch):
    # made-up posts of one topic
    messages(spark, [(1, "10:00:00", post("harbour", "ana"))], topics=("people_in",)).write.parquet(f"{scratch}/stream_messages.parquet")
    assert {(r["table_name"], r["row_count"]) for r in cutover.daily_log_load(spark, scratch).collect()} == {("posts", 1), ("author", 1)}
