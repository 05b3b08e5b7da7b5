"""Alerts for terms that enter the top ten: equal for every grouping of arrivals, once across restarts."""

from __future__ import annotations

from fixtures import messages, post
from oracle import differences, duck, rows_of_spark, rows_of_sql
from pyspark.sql import functions as F

from trendwell.plans.sql import load_sql
from trendwell.sources.tables import read_messages
from trendwell.sources.topic import Topic
from trendwell.streaming import alerts, ingest


def _consume(spark, landed, folders, **options):
    handler = alerts.alert_consumer(folders, **options)
    ingest.run_ingest(spark, Topic("trends_in", path=landed), folders, handler, max_files_per_trigger=1)


def test_grouping_restarts_and_redelivery_change_nothing(spark, odd_dir, scratch):
    log = read_messages(spark, odd_dir).where(F.col("topic") == "trends_in")
    landed, folders = f"{scratch}/topic", ingest.IngestFolders(f"{scratch}/ingest")
    # the second cut lies inside a 30-second batch
    cuts = ["2026-01-01 00:00:00", "2026-03-03 12:00:00", "2026-03-03 18:10:13", "2027-01-01 00:00:00"]
    for start, end in zip(cuts, cuts[1:]):
        part = log.where(F.col("arrival_ts").between(F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")))
        part.coalesce(1).write.mode("append").parquet(landed)
        _consume(spark, landed, folders)
    log.limit(50).coalesce(1).write.mode("append").parquet(landed)
    _consume(spark, landed, folders)
    alerts.alert_rest(spark, folders)
    alerts.alert_rest(spark, folders)
    diff = differences(rows_of_spark(alerts.stored_alerts(spark, folders)), rows_of_sql(duck(odd_dir), load_sql("trend_alerts")))
    assert not diff, "\n".join(diff)


def test_a_term_that_returns_enters_again_and_a_repeated_micro_batch_writes_once(spark, scratch):
    # made-up posts: Rain leads, Wind overtakes it, and an hour later Rain is back
    rows = [(1, "10:00:01", post(tags=["Rain"])), (2, "10:20:01", post(tags=["Wind"])), (3, "10:20:02", post(tags=["Wind"])),
            (4, "11:30:00", post(tags=["Rain"])), (5, "11:40:00", post())]
    folders = ingest.IngestFolders(scratch)
    handle = alerts.alert_consumer(folders, k=1)
    for epoch, part in enumerate((rows[:3], rows[3:])):
        batch = ingest.decoded_stream(messages(spark, part, topics=("trends_in",)))
        handle(batch, epoch)
        handle(batch, epoch)
        # a new process repeats it, too
        alerts.alert_consumer(folders, k=1)(batch, epoch)
    got = sorted((str(r["batch_ts"])[11:], r["term"], r["rank"], r["total"]) for r in alerts.stored_alerts(spark, folders).collect())
    assert got == [("10:00:30", "Rain", 1, 1), ("10:20:30", "Wind", 1, 2), ("11:30:30", "Rain", 1, 1)]


def test_an_empty_topic_raises_no_alert(spark, scratch):
    folders = ingest.IngestFolders(scratch)
    alerts.alert_rest(spark, folders)
    assert alerts.stored_alerts(spark, folders).count() == 0


def test_each_hour_is_ranked_in_a_task_of_its_own(spark):
    # made-up counts of two summaries over five hours
    rows = spark.range(300).selectExpr("if(id % 2 = 0, 'hashtag', 'keyword') summary", "concat('t', id % 7) term",
                                       "timestamp_seconds(1500000000 + 60 * id) batch_ts", "id total")
    held = spark.createDataFrame([], "summary string, term string, batch_ts timestamp")
    plan = alerts.leading_terms(rows, held)._jdf.queryExecution().optimizedPlan().toString()
    hours = rows.select("summary", F.date_trunc("hour", "batch_ts")).distinct().count()
    assert hours == 12 and any("RepartitionByExpression [summary" in line and line.rstrip().endswith(f", {hours}") for line in plan.splitlines())
