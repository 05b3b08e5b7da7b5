"""Reports on the tables that ingest writes, and jobs that chain relay, ingest, landing and reports."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwell.functions.timecols import utc_date
from trendwell.operators.reports import trailing_range
from trendwell.operators.summaries import term_totals
from trendwell.plans import backfill, history, landing
from trendwell.session import fresh_folder
from trendwell.sources.stored import read_if_stored
from trendwell.sources.tables import MESSAGES_SCHEMA, read_messages, table_path
from trendwell.sources.topic import Topic
from trendwell.streaming import ingest, relay
from trendwell.streaming.named import DATABASE, name_runs

# The last half hour of the old history's successor: the 12 hours before hold batches of both.
CUTOVER_AS_OF = "2026-03-02 00:30:00"


def stored_report(table: DataFrame, summary: str, as_of: str | datetime, tz: str = "UTC") -> DataFrame:
    """``term, total, pct, legend``: one of the four reports, from a table that ingest wrote.

    'hashtag' and 'keyword' give the ten largest totals of the trailing hour, 'author' the ten
    names with most sampled posts in twelve hours, 'watch' the batches of the hour holding each word.
    """
    lookback = history.TWELVE_HOURS if summary == "author" else history.HOUR
    # whole batches are in or out of the period, so their newest run is found among few partitions
    rows = ingest.newest_runs(trailing_range(table.where(F.col("summary") == summary), as_of, lookback, tz))
    if summary == "author":
        report = history.author_report(rows.withColumnRenamed("term", "screen_name"), as_of, tz)
        return report.withColumnRenamed("screen_name", "term")
    if summary == "watch":
        return history.watchlist_report(rows.withColumnRenamed("term", "keyword"), as_of, tz).withColumnRenamed("keyword", "term")
    return history.trending_report(rows, "term", as_of, tz)


def reports_after_cutover(spark: SparkSession, root: str, as_of: str | datetime = CUTOVER_AS_OF, work_dir: str | None = None) -> DataFrame:
    """All four reports over a period in which ingest took over from the old summary tables.

    The old history moves into the two tables that ingest goes on writing, one for each topic.
    The reports read them by their catalog names.
    """
    work = work_dir or fresh_folder(spark, "cutover")
    log = table_path(root, "stream_messages")
    old = history.migrated_summaries(spark, root)
    reports = []
    for topic, consume, summaries in (("trends_in", ingest.ingest_trend, ["hashtag", "keyword"]),
                                      ("people_in", ingest.ingest_people, ["author", "watch"])):
        folders = ingest.IngestFolders(f"{work}/{topic}")
        ingest.add_history(old.where(F.col("summary").isin(summaries)), folders)
        consume(spark, Topic(topic, path=log), folders)
        name_runs(spark, f"{DATABASE}.{topic}", folders)
        reports += [stored_report(spark.table(f"{DATABASE}.{topic}"), s, as_of).select(F.lit(s).alias("report"), "*") for s in summaries]
    return reduce(DataFrame.unionByName, reports)


def relay_round_trip(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Summaries ingested from the relayed feed beside those backfilled from the relayed log.

    Both totals of every row are equal unless relay, ingest or backfill is at fault.
    """
    work = work_dir or fresh_folder(spark, "round-trip")
    trends, people = (Topic(name, path=f"{work}/topics/{name}") for name in ("trends_in", "people_in"))
    relay.relay_trend(spark, root, trends, f"{work}/relay/trends")
    relay.relay_people(spark, root, people, f"{work}/relay/people")
    trend_folders, people_folders = ingest.IngestFolders(f"{work}/trends"), ingest.IngestFolders(f"{work}/people")
    ingest.ingest_trend(spark, trends, trend_folders)
    ingest.ingest_people(spark, people, people_folders)
    logs = [spark.read.schema(MESSAGES_SCHEMA).parquet(topic.path) for topic in (trends, people)]
    columns = ["summary", "term", "batch_ts", "total"]
    ingested = ingest.trend_tables(spark, trend_folders).unionByName(ingest.people_tables(spark, people_folders).select(*columns))
    backfilled = backfill.trend_summaries(logs[0]).unionByName(backfill.people_summaries(logs[1]).select(*columns))
    both = term_totals(ingested, "ingested_total").join(term_totals(backfilled, "backfilled_total"), columns[:3], "full")
    return both.fillna(0, ["ingested_total", "backfilled_total"])


def daily_log_load(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Load the log day by day and count the stored rows of each table and batch date.

    Posts, quarantine and the four summaries keep what other days stored, so
    days may come in any order and again.
    """
    work = work_dir or fresh_folder(spark, "daily-load")
    posts, bad = f"{work}/posts", f"{work}/quarantine"
    paths: dict[str, str] = {}
    for (day,) in read_messages(spark, root).select(utc_date(F.col("arrival_ts"))).distinct().collect():
        landing.land_log(spark, root, posts, bad, day)
        paths = backfill.backfill_summaries(spark, root, work, day=day)
    counts = [spark.createDataFrame([], "table_name string, batch_date date, row_count bigint")]
    for name, path in ((F.lit("posts"), posts), (F.lit("bad"), bad), *((F.col("summary"), path) for path in paths.values())):
        stored = read_if_stored(spark, path)
        if stored is not None:
            counts.append(stored.groupBy(name.alias("table_name"), "batch_date").agg(F.count(F.lit(1)).alias("row_count")))
    return reduce(DataFrame.unionByName, counts)
