"""Physical plans: no Python evaluation, filters in the scan, one parse per value, limits before shuffles."""

from __future__ import annotations

import pytest

from trendwell.plans import backfill, history, landing, log_reports


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize(
    "job",
    [backfill.hashtag_batches, backfill.keyword_batches, backfill.author_batches, backfill.watchlist_batches,
     landing.land_parsed_posts, landing.message_kind_counts, log_reports.hashtag_cap_loss,
     history.hourly_author_series, history.rolling_hashtag_leaders],
)
def test_no_python_evaluation(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("job", [backfill.hashtag_batches, backfill.keyword_batches, backfill.author_batches])
def test_per_batch_cap_is_limited_before_the_shuffle(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2


@pytest.mark.parametrize("job", [backfill.hashtag_batches, backfill.keyword_batches, landing.land_parsed_posts,
                                 log_reports.trending_hashtags_uncapped, log_reports.first_hashtag_drop_stats])
def test_each_value_is_parsed_once(spark, sf001, job):
    """The parse sits in one projection (shared there by subexpression elimination), never in a filter."""
    assert spark.conf.get("spark.sql.subexpressionElimination.enabled") == "true"
    parsing = []
    stack = [job(spark, sf001)._jdf.queryExecution().sparkPlan()]
    while stack:
        node = stack.pop()
        if "from_json(" in node.verboseStringWithOperatorId() and "Scan" not in node.nodeName():
            parsing.append(node.nodeName())
        stack.extend(node.children().apply(i) for i in range(node.children().size()))
    assert parsing == ["Project"]


def test_topic_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(backfill.hashtag_batches(spark, sf001))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,trends_in)]" in plan


def test_report_period_reaches_the_scan(spark, sf001):
    plan = plan_of(history.report_trending_hashtags(spark, sf001))
    assert "GreaterThanOrEqual(hora," in plan and "LessThanOrEqual(hora," in plan
    plan = plan_of(log_reports.trending_hashtags_uncapped(spark, sf001))
    assert "GreaterThanOrEqual(arrival_ts," in plan and "LessThan(arrival_ts," in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(history.report_top_authors(spark, sf001))
    assert "ReadSchema: struct<screenname:string,hora:timestamp>" in plan
    plan = plan_of(log_reports.hashtag_hourly_counts(spark, sf001))
    assert "ReadSchema: struct<seq:bigint,topic:string,arrival_ts:timestamp,value:string>" in plan


def test_relay_cap_is_limited_before_the_shuffle(spark, sf001):
    from trendwell.plans import feed

    plan = plan_of(feed.relay_trend_feed(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2
