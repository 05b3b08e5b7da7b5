"""Alerts for terms that enter the trailing hour's top ten, written while the topic is consumed.

The consumer stores the summaries as ingest does.  A batch time is due once messages ``WAIT_SECONDS`` newer have been
seen; then the leading terms of the period that ends there are stored, marked as entered if they did
not lead at the summary's time before.  So an alert never depends on later batches nor on how
messages were grouped.  Messages later than that count in the periods still to come, and alerts stay as written.

Every micro-batch replaces what an earlier attempt at it wrote and goes on from the leaders stored
before it, so each alert is there once, also after a restart.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from trendwell.functions.timecols import MICROS_PER_SECOND, hour_start, utc_date
from trendwell.operators.summaries import top_k_per_group
from trendwell.session import fresh_folder
from trendwell.sources.stored import read_if_stored, write_partitioned
from trendwell.sources.tables import table_path
from trendwell.sources.topic import Topic
from trendwell.streaming import ingest
from trendwell.streaming.ingest import IngestFolders

HOUR = timedelta(hours=1)
LEADERS = 10
WAIT_SECONDS = 60
DAY_MICROS = 86_400 * MICROS_PER_SECOND
COLUMNS = ["summary", "term", "batch_ts", "rank", "total"]
# The run of batch times alerted at the end of a topic sorts between the last micro-batch's and the next one's.
END = "-end"


def leading_terms(rows: DataFrame, held: DataFrame, k: int = LEADERS, lookback: timedelta = HOUR) -> DataFrame:
    """``summary, term, batch_ts, rank, total, entered``: each summary's ``k`` leading terms at every new batch time.

    ``rows`` (``summary, term, batch_ts, total``) are the stored counts, from ``lookback`` before the first new
    time on.  ``held`` (``summary, term, batch_ts``) are the terms that led at each summary's last known
    time; only later times are new.  A summary that ``held`` lacks starts with its first batch.
    """
    past = held.groupBy("summary").agg(F.max("batch_ts").alias("past"))
    times = rows.select("summary", F.col("batch_ts").alias("t")).distinct().join(past, "summary", "left").where("past IS NULL OR t > past")
    earlier = F.lag("t").over(Window.partitionBy("summary").orderBy("t"))
    times = times.select("summary", "t", F.coalesce(earlier, "past").alias("before"), hour_start(F.col("t")).alias("hour"))
    # a row counts at times of its own hour and of the hours that its reach touches; the rows are few but meet every
    # batch time of an hour, so each hour gets a task of its own, whatever the rows' size
    until = F.timestamp_micros(F.unix_micros("batch_ts") + F.lit(lookback // timedelta(microseconds=1)))
    hours = F.sequence(hour_start(F.col("batch_ts")), hour_start(until), F.expr("INTERVAL 1 HOUR"))
    reach = rows.select("summary", "term", "batch_ts", "total", until.alias("until"), F.explode(hours).alias("hour"))
    n_hours = rows.select("summary", hour_start(F.col("batch_ts"))).distinct().count()
    sums = (
        reach.repartition(max(1, n_hours), "summary", "hour").join(times, ["summary", "hour"]).where("t BETWEEN batch_ts AND until")
        .groupBy("summary", "hour", "t", "before", "term").agg(F.sum("total").cast("bigint").alias("total"))
    )
    top = top_k_per_group(sums, ["summary", "hour", "t"], [F.col("total").desc(), F.col("term").asc()], k, rank_col="rank")
    known = held.withColumnRenamed("batch_ts", "t")
    led = F.lag("t").over(Window.partitionBy("summary", "term").orderBy("t"))
    marked = top.unionByName(known, allowMissingColumns=True).withColumn("entered", F.coalesce(led != F.col("before"), F.lit(True)))
    return marked.where("rank IS NOT NULL").select("summary", "term", F.col("t").alias("batch_ts"), F.col("rank").cast("int").alias("rank"), "total", "entered")


def _last_leaders(rows: DataFrame) -> list[Row]:
    """``summary, term, at`` (microseconds) of the leaders at each summary's newest time, a few rows."""
    newest = rows.groupBy("summary").agg(F.max("batch_ts").alias("batch_ts"))
    return rows.join(newest, ["summary", "batch_ts"], "left_semi").select("summary", "term", F.unix_micros("batch_ts").alias("at")).collect()


def _leaders_before(spark: SparkSession, folders: IngestFolders, run: str) -> list[Row]:
    stored = read_if_stored(spark, folders.leaders)
    return [] if stored is None else _last_leaders(stored.where(F.col("run") < run))


def _counts_between(spark: SparkSession, folders: IngestFolders, first: int | None, last: int) -> DataFrame | None:
    """Stored counts of the batches from ``first`` to ``last``, in microseconds; only the folders of their days are listed."""
    if first is None:
        stored = ingest.read_current(spark, folders)
    else:
        day = date(1970, 1, 1) + timedelta(days=first // DAY_MICROS)
        days = ",".join(str(day + timedelta(days=i)) for i in range(last // DAY_MICROS - first // DAY_MICROS + 1))
        stored = read_if_stored(spark, f"{folders.summaries}/summary=*/batch_date={{{days}}}", folders.summaries)
    if stored is None:
        return None
    if first is not None:
        stored = stored.where(F.col("batch_ts") >= F.timestamp_micros(F.lit(first)))
    return ingest.newest_runs(stored.where(F.col("batch_ts") <= F.timestamp_micros(F.lit(last))))


def _alert(spark: SparkSession, folders: IngestFolders, run: str, held: list[Row], last: int, k: int, lookback: timedelta) -> list[Row]:
    """Store the leaders of all new times up to ``last`` under ``run``; returns those of the newest times."""
    known = {r["summary"]: r["at"] for r in held}
    first = min(known.values()) if len(known) == len(ingest.TREND_SUMMARIES) else None
    if first is not None and last <= first:
        return held
    counts = _counts_between(spark, folders, None if first is None else first - lookback // timedelta(microseconds=1), last)
    if counts is None:
        return held
    before = spark.createDataFrame(held, "summary string, term string, at bigint").select("summary", "term", F.timestamp_micros("at").alias("batch_ts"))
    found = leading_terms(counts, before, k, lookback)
    write_partitioned(found.withColumn("batch_date", utc_date(F.col("batch_ts"))).withColumn("run", F.lit(run)), folders.leaders, ["entered", "batch_date", "run"])
    new = read_if_stored(spark, f"{folders.leaders}/entered=*/batch_date=*/run={run}", folders.leaders)
    return held if new is None else _last_leaders(new.select("summary", "term", "batch_ts").unionByName(before))


def alert_consumer(folders: IngestFolders, k: int = LEADERS, lookback: timedelta = HOUR, wait_seconds: int = WAIT_SECONDS, **summary_options):
    """The ``foreachBatch`` handler for topic trends_in: its summaries, then the alerts that are due."""
    summarise = ingest.trend_consumer(folders, **summary_options)
    # leaders after the last micro-batch, so that only a restart looks for them in storage
    last: dict[str, list[Row]] = {}

    def handle(batch: DataFrame, epoch_id: int) -> None:
        seen = summarise(batch, epoch_id)
        if seen is None:
            return
        spark, run = batch.sparkSession, ingest.epoch_tag(epoch_id)
        held = next((rows for known, rows in last.items() if known < run), None)
        if held is None:
            held = _leaders_before(spark, folders, run)
        held = _alert(spark, folders, run, held, (seen - wait_seconds) * MICROS_PER_SECOND - 1, k, lookback)
        last.clear()
        last[run] = held

    return handle


def alert_rest(spark: SparkSession, folders: IngestFolders, k: int = LEADERS, lookback: timedelta = HOUR) -> None:
    """Alert for the batch times that still wait for newer messages, once a topic has ended."""
    tables = [t for t in (read_if_stored(spark, folders.summaries), read_if_stored(spark, folders.leaders)) if t is not None]
    if not tables:
        return
    ends = [t.agg(F.max("run"), F.unix_micros(F.max("batch_ts"))).first() for t in tables]
    run = max(newest for newest, _ in ends).removesuffix(END) + END
    last = max(at for _, at in ends)
    _alert(spark, folders, run, _leaders_before(spark, folders, run), last, k, lookback)


def stored_alerts(spark: SparkSession, folders: IngestFolders) -> DataFrame:
    """``summary, term, batch_ts, rank, total`` of every alert written so far."""
    stored = read_if_stored(spark, folders.alerts)
    if stored is None:
        return spark.createDataFrame([], "summary string, term string, batch_ts timestamp, rank int, total bigint")
    return stored.select(*COLUMNS)


def trend_alerts(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Replay topic trends_in of the log in ``root`` and return the alerts it raised, up to its last batch."""
    folders = IngestFolders(work_dir or fresh_folder(spark, "alerts"))
    ingest.run_ingest(spark, Topic("trends_in", path=table_path(root, "stream_messages")), folders, alert_consumer(folders))
    alert_rest(spark, folders)
    return stored_alerts(spark, folders)
