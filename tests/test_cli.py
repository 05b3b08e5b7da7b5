"""The command-line runner."""

from __future__ import annotations

from trendwell import cli
from trendwell.plans import log_reports


def test_query_writes_the_job_result(spark, sf001, scratch):
    cli.main(["query", "hashtag_hourly_counts", "--data", sf001, "--out", f"{scratch}/hourly"])
    written = spark.read.parquet(f"{scratch}/hourly")
    assert sorted(written.collect()) == sorted(log_reports.hashtag_hourly_counts(spark, sf001).collect())


def test_report_prints(spark, sf001, capsys):
    cli.main(["report", "trending_hashtags", "--data", sf001, "--as-of", "2026-02-26 14:00:00"])
    assert "MercadoNocturno:  24" in capsys.readouterr().out


def test_every_job_is_known():
    assert {"hashtag_batches", "hashtag_bursts", "rolling_hashtag_leaders", "relay_trend_feed"} <= set(cli.JOBS)


def test_relay_command_publishes_the_feed(spark, sf001, scratch):
    cli.main(["relay", "people_in", "--data", sf001, "--out", f"{scratch}/people_in", "--state", f"{scratch}/state"])
    from trendwell.plans import feed

    published = sorted(r["seq"] for r in spark.read.parquet(f"{scratch}/people_in").select("seq").collect())
    assert published == sorted(r["seq"] for r in feed.relay_people_feed(spark, sf001).select("seq").collect())
