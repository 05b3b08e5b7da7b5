"""Command-line runner for the jobs, for ``spark-submit``.

Examples::

    spark-submit trendwell/cli.py report trending_hashtags --data s3://bucket/landed --as-of "2026-02-26 14:00:00"
    spark-submit trendwell/cli.py query hashtag_hourly_counts --data s3://bucket/landed --out s3://bucket/hourly
    spark-submit trendwell/cli.py land --data s3://bucket/landed --out s3://bucket/landing
    spark-submit trendwell/cli.py backfill --data s3://bucket/landed --out s3://bucket/summaries
    spark-submit trendwell/cli.py relay trends_in --data s3://bucket/landed --out s3://bucket/topics/trends_in --state s3://bucket/relay
    spark-submit trendwell/cli.py ingest trends_in --path s3://bucket/topic --out s3://bucket/ingest/trends

``report`` prints a report; ``query`` writes any job's result as Parquet.
"""

from __future__ import annotations

import argparse
import sys
from datetime import date
from pathlib import Path

from pyspark import SparkConf
from pyspark.sql import SparkSession

if __package__ in (None, ""):
    sys.path.insert(0, str(Path(__file__).resolve().parent.parent))

from trendwell.plans import approx, backfill, feed, history, landing, log_reports
from trendwell.session import configure
from trendwell.sources.stored import write_table
from trendwell.sources.topic import Topic
from trendwell.streaming import cutover, ingest
from trendwell.streaming import relay as relay_jobs

REPORTS = {
    "trending_hashtags": history.report_trending_hashtags,
    "trending_keywords": history.report_trending_keywords,
    "top_authors": history.report_top_authors,
    "watchlist": history.report_watchlist,
    "watchlist_occurrences": history.report_watchlist_occurrences,
    "trending_hashtags_from_log": log_reports.trending_hashtags_from_log,
    "trending_keywords_from_log": log_reports.trending_keywords_from_log,
    "top_authors_from_log": log_reports.top_authors_from_log,
    "trending_hashtags_uncapped": log_reports.trending_hashtags_uncapped,
    "trending_keywords_uncapped": log_reports.trending_keywords_uncapped,
    "top_authors_uncapped": log_reports.top_authors_uncapped,
}

JOBS = {
    name: getattr(module, name)
    for module, names in (
        (backfill, ["hashtag_batches", "keyword_batches", "author_batches", "watchlist_batches"]),
        (landing, ["land_parsed_posts", "quarantine_bad_messages", "message_kind_counts", "redelivered_messages",
                   "post_tokens", "posts_per_batch", "apply_delete_notices", "late_post_profile"]),
        (log_reports, ["hashtag_cap_loss", "keyword_cap_loss", "hashtag_hourly_counts", "keyword_hourly_counts",
                       "watch_word_hourly_counts", "author_activity_daily", "first_hashtag_drop_stats",
                       "stopword_share", "hashtag_case_variants", "hashtag_bursts"]),
        (history, ["migrate_stored_summaries", "merge_trend_history", "batch_gap_report", "batch_cap_audit",
                   "daily_trend_digest", "hourly_hashtag_series", "hourly_keyword_series", "hourly_author_series",
                   "hourly_watch_series", "rolling_hashtag_leaders", "trend_episodes"]),
        (feed, ["deleted_status_matches", "duplicate_status_report", "author_name_case_variants",
                "feed_tick_overflow", "relay_trend_feed", "relay_people_feed"]),
        (approx, ["approx_distinct_authors_hourly", "approx_distinct_hashtags_daily", "approx_heavy_hashtags",
                  "approx_heavy_keywords", "approx_text_length_quantiles"]),
    )
    for name in names
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="trendwell", description="Trend analytics jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)

    report = sub.add_parser("report", help="print a trailing-period report")
    report.add_argument("name", choices=sorted(REPORTS))
    report.add_argument("--data", required=True, help="folder holding <table>.parquet datasets")
    report.add_argument("--as-of", required=True, help="end of the period, UTC, e.g. '2026-02-26 14:00:00'")
    report.add_argument("--tz", default="UTC", help="zone whose wall-clock time at as_of ends the period")

    stored = sub.add_parser("stored-report", help="print a report from the summaries that ingest stored")
    stored.add_argument("summary", choices=["hashtag", "keyword", "author", "watch"])
    place = stored.add_mutually_exclusive_group(required=True)
    place.add_argument("--table", help="catalog name of the summary table")
    place.add_argument("--ingested", help="folder given to 'ingest' as --out")
    stored.add_argument("--as-of", required=True, help="end of the period, UTC")
    stored.add_argument("--tz", default="UTC")

    query = sub.add_parser("query", help="write a job's result as Parquet")
    query.add_argument("name", choices=sorted(JOBS))
    query.add_argument("--data", required=True)
    query.add_argument("--out", required=True)

    land = sub.add_parser("land", help="write the typed post table and the quarantine table")
    land.add_argument("--data", required=True)
    land.add_argument("--out", required=True)
    land.add_argument("--day", type=date.fromisoformat, help="only messages that arrived on this UTC day")

    fill = sub.add_parser("backfill", help="write all four per-batch summaries")
    fill.add_argument("--data", required=True)
    fill.add_argument("--out", required=True)
    fill.add_argument("--day", type=date.fromisoformat, help="only messages that arrived on this UTC day")
    fill.add_argument("--posts", help="typed post table written by 'land'; skips parsing the log again")

    relay = sub.add_parser("relay", help="relay the deliveries landed since the last run to a topic")
    relay.add_argument("topic", choices=["trends_in", "people_in"])
    relay.add_argument("--data", required=True)
    relay.add_argument("--out", help="folder destination (offline)")
    relay.add_argument("--servers", help="Kafka bootstrap servers")
    relay.add_argument("--state", required=True, help="folder for the relay's progress, used by this topic alone")

    consume = sub.add_parser("ingest", help="consume a topic into stored summaries")
    consume.add_argument("topic", choices=["trends_in", "people_in"])
    consume.add_argument("--out", required=True, help="folder for checkpoint, staging and tables")
    consume.add_argument("--path", help="folder of landed messages (offline)")
    consume.add_argument("--servers", help="Kafka bootstrap servers")
    consume.add_argument("--until-end", action="store_true", help="stop at the end of the topic and close open batches")
    return parser


def _session(name: str) -> SparkSession:
    """The session for a run; the web UI stays off unless the submit settings turn it on."""
    conf = SparkConf()
    if not conf.contains("spark.ui.enabled"):
        conf.set("spark.ui.enabled", "false")
    return configure(SparkSession.builder.appName(name).config(conf=conf).getOrCreate())


def main(argv: list[str] | None = None) -> None:
    """Run one command given on the command line."""
    args = _parser().parse_args(argv)
    spark = _session(f"trendwell-{args.command}")
    if args.command == "report":
        REPORTS[args.name](spark, args.data, as_of=args.as_of, tz=args.tz).show(truncate=False)
    elif args.command == "stored-report":
        table = spark.table(args.table) if args.table else spark.read.parquet(ingest.IngestFolders(args.ingested).summaries)
        cutover.stored_report(table, args.summary, args.as_of, args.tz).show(truncate=False)
    elif args.command == "query":
        write_table(JOBS[args.name](spark, args.data), args.out)
    elif args.command == "land":
        landing.land_log(spark, args.data, f"{args.out}/posts", f"{args.out}/quarantine", args.day)
    elif args.command == "backfill":
        backfill.backfill_summaries(spark, args.data, args.out, posts_path=args.posts, day=args.day)
    elif args.command == "relay":
        topic = Topic(args.topic, path=args.out, bootstrap_servers=args.servers)
        run = relay_jobs.relay_trend if args.topic == "trends_in" else relay_jobs.relay_people
        run(spark, args.data, topic, args.state)
    elif args.command == "ingest":
        topic = Topic(args.topic, path=args.path, bootstrap_servers=args.servers)
        run = ingest.ingest_trend if args.topic == "trends_in" else ingest.ingest_people
        query = run(spark, topic, ingest.IngestFolders(args.out), available_now=args.until_end)
        if not args.until_end:
            query.awaitTermination()


if __name__ == "__main__":
    main()
