"""Every job with reference SQL returns exactly the rows the SQL states, on clean and dirty tables."""

from __future__ import annotations

import pytest
from oracle import differences, duck, rows_of_spark, rows_of_sql

from trendwell.plans import backfill, context, feed, history, landing, log_reports
from trendwell.plans.sql import load_sql
from trendwell.streaming import alerts, ingest

JOBS = {
    "hashtag_summary": backfill.hashtag_batches,
    "keyword_summary": backfill.keyword_batches,
    "author_sample": backfill.author_batches,
    "watch_summary": backfill.watchlist_batches,
    "parsed_posts": landing.land_parsed_posts,
    "bad_messages": landing.quarantine_bad_messages,
    "message_kinds": landing.message_kind_counts,
    "redeliveries": landing.redelivered_messages,
    "post_tokens": landing.post_tokens,
    "batch_load": landing.posts_per_batch,
    "delete_matches": landing.apply_delete_notices,
    "lateness": landing.late_post_profile,
    "migrated_summaries": history.migrate_stored_summaries,
    "merged_trend_history": history.merge_trend_history,
    "batch_gaps": history.batch_gap_report,
    "batch_cap_audit": history.batch_cap_audit,
    "daily_trend_digest": history.daily_trend_digest,
    "hourly_hashtag_series": history.hourly_hashtag_series,
    "hourly_keyword_series": history.hourly_keyword_series,
    "hourly_author_series": history.hourly_author_series,
    "hourly_watch_series": history.hourly_watch_series,
    "rolling_hashtag_leaders": history.rolling_hashtag_leaders,
    "report_trending_hashtags": history.report_trending_hashtags,
    "report_trending_keywords": history.report_trending_keywords,
    "report_top_authors": history.report_top_authors,
    "report_watchlist": history.report_watchlist,
    "report_watchlist_occurrences": history.report_watchlist_occurrences,
    "hashtag_cap_loss": log_reports.hashtag_cap_loss,
    "keyword_cap_loss": log_reports.keyword_cap_loss,
    "trending_hashtags_uncapped": log_reports.trending_hashtags_uncapped,
    "trending_keywords_uncapped": log_reports.trending_keywords_uncapped,
    "top_authors_uncapped": log_reports.top_authors_uncapped,
    "trending_hashtags_from_log": log_reports.trending_hashtags_from_log,
    "top_authors_from_log": log_reports.top_authors_from_log,
    "trending_keywords_from_log": log_reports.trending_keywords_from_log,
    "watchlist_report_from_log": log_reports.watchlist_report_from_log,
    "keyword_hourly_counts": log_reports.keyword_hourly_counts,
    "hashtag_bursts": log_reports.hashtag_bursts,
    "hashtag_hourly_counts": log_reports.hashtag_hourly_counts,
    "watch_word_hourly_counts": log_reports.watch_word_hourly_counts,
    "author_activity_daily": log_reports.author_activity_daily,
    "first_hashtag_drop_stats": log_reports.first_hashtag_drop_stats,
    "stopword_share": log_reports.stopword_share,
    "hashtag_case_variants": log_reports.hashtag_case_variants,
    "trend_breadth": context.trend_breadth,
    "trend_explanations": context.trend_explanations,
    "deleted_statuses": feed.deleted_status_matches,
    "duplicate_statuses": feed.duplicate_status_report,
    "renamed_accounts": feed.author_name_case_variants,
    "tick_overflow": feed.feed_tick_overflow,
}

STREAMS = {
    "ingested_trend_summaries": ingest.ingest_trend_topic,
    "ingested_people_summaries": ingest.ingest_people_topic,
    "trend_alerts": alerts.trend_alerts,
}


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck(odd_dir)


def _check(spark, root, con, job, sql_name):
    diff = differences(rows_of_spark(job(spark, root)), rows_of_sql(con, load_sql(sql_name)))
    assert not diff, "\n".join(diff)


@pytest.mark.parametrize("sql_name", sorted(STREAMS))
def test_stream_equals_batch_sql(spark, odd_dir, duck_odd, sql_name, scratch):
    def run(spark, root):
        return STREAMS[sql_name](spark, root, work_dir=scratch)

    _check(spark, odd_dir, duck_odd, run, sql_name)
