"""Account influence, withdrawn posts in stored summaries, and themes."""

from __future__ import annotations

import numpy as np
from fixtures import at, messages, post

from trendwell.plans import backfill, influence, landing, themes, withdrawals
from trendwell.sources.tables import read_feed, read_messages


def _solved(accounts, links):
    """Influence by the linear equations that define it."""
    at_row = {a: i for i, a in enumerate(accounts)}
    n = len(accounts)
    passed = np.zeros((n, n))
    for a, b in links:
        passed[at_row[b], at_row[a]] = 1
    out = passed.sum(axis=0)
    passed = np.where(out > 0, passed / np.maximum(out, 1), 1 / n)
    return dict(zip(accounts, np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))))


def test_influence_solves_its_equations(spark, scratch):
    # 1 and 2 mention only each other; 7 is mentioned by most; 9 is alone
    links = [(1, 2), (2, 1), (3, 7), (4, 7), (5, 7), (7, 8), (8, 3), (8, 4), (6, 5)]
    accounts = spark.createDataFrame([(i, None) for i in range(1, 10)], "user_id bigint, screen_name string")
    got = influence.influence_of(accounts, spark.createDataFrame(links, "author bigint, mentioned bigint"), scratch).collect()
    expected = _solved(range(1, 10), links)
    assert all(abs(r["influence"] / expected[r["user_id"]] - 1) < 1e-3 for r in got) and len(got) == 9
    assert {r["user_id"]: r["mentioned_by"] for r in got}[7] == 3


def test_influence_of_the_feed(spark, sf001):
    rows = influence.account_influence(spark, sf001).collect()
    links, authors = set(), set()
    for r in read_feed(spark, sf001).where("kind = 'status' AND user.id IS NOT NULL").select("user.id", "entities.user_mentions.id").toDF("a", "b").collect():
        authors |= {r["a"], *(b for b in r["b"] or [] if b is not None)}
        links |= {(r["a"], b) for b in r["b"] or [] if b is not None and b != r["a"]}
    expected = _solved(sorted(authors), links)
    assert {r["user_id"] for r in rows} == authors and abs(sum(r["influence"] for r in rows) - 1) < 1e-9
    assert all(abs(r["influence"] / expected[r["user_id"]] - 1) < 1e-3 for r in rows)
    assert sum(r["mentioned_by"] for r in rows) == len(links)


def _stored(spark, tables):
    columns = ["summary", "term", "batch_ts", "total"]
    return sorted(map(str, spark.read.parquet(tables["trends"]).select(*columns).collect())) + sorted(
        map(str, spark.read.parquet(tables["people"]).select(*columns, "seq").collect()))


def test_corrected_summaries_equal_those_of_a_log_without_the_posts(spark, sf001, scratch):
    changes = withdrawals.summaries_after_withdrawals(spark, sf001, scratch).collect()
    gone = landing.apply_delete_notices(spark, sf001)
    log = read_messages(spark, sf001).join(gone, "seq", "left_anti")
    tables = {"trends": f"{scratch}/trend_summaries", "people": f"{scratch}/people_summaries"}
    columns = ["summary", "term", "batch_ts", "total"]
    expected = sorted(map(str, backfill.trend_summaries(log).select(*columns).collect())) + sorted(
        map(str, backfill.people_summaries(log).select(*columns, "seq").collect()))
    assert changes and _stored(spark, tables) == expected
    assert all(r["total_before"] != r["total_after"] for r in changes)
    assert withdrawals.correct_summaries(spark, tables, f"{scratch}/posts", gone).count() == 0
    assert _stored(spark, tables) == expected


def test_a_batch_may_lose_all_its_posts(spark, scratch):
    # made-up posts; the notice withdraws the only post of its day
    rows = [(1, "10:00:00", post("harbour lights", "ana", ["Harbour"], 1)), (2, "10:00:05", '{"delete": {"status": {"id": 1}}}')]
    messages(spark, rows, topics=("trends_in",)).write.parquet(f"{scratch}/stream_messages.parquet")
    changes = withdrawals.summaries_after_withdrawals(spark, scratch, f"{scratch}/work").collect()
    assert {(r["summary"], r["term"], r["total_before"], r["total_after"]) for r in changes} == {
        ("hashtag", "Harbour", 1, 0), ("keyword", "harbour", 1, 0), ("keyword", "lights", 1, 0)}
    assert spark.read.parquet(f"{scratch}/work/trend_summaries").count() == 0


def test_words_of_one_event_share_a_theme(spark, scratch):
    # made-up posts about two events, one in each hour
    texts = [(i, at("2026-03-02", f"{10 + i % 2}:00:00"), "storm flood rain" if i % 2 else "goal match stadium") for i in range(200)]
    rows = themes.theme_shares(spark.createDataFrame(texts, "seq bigint, hour_start timestamp, text string"), scratch, themes=2).collect()
    top = {r["hour_start"].hour: set(r["words"][:3]) for r in rows if r["share"] > 0.6}
    assert sorted(map(sorted, top.values())) == [["flood", "rain", "storm"], ["goal", "match", "stadium"]]
    # posts without a recurring word keep their part of the hour
    texts += [(200 + i, at("2026-03-02", "10:00:00"), f"rare{i}") for i in range(100)]
    rows = themes.theme_shares(spark.createDataFrame(texts, "seq bigint, hour_start timestamp, text string"), f"{scratch}/rare", themes=2).collect()
    first = [r for r in rows if r["hour_start"].hour == 10]
    assert abs(sum(r["share"] for r in first) - 1) < 1e-6
    assert [round(r["share"], 6) for r in first if r["theme"] is None] == [0.5]
    empty = spark.createDataFrame([], "seq bigint, hour_start timestamp, text string")
    assert themes.theme_shares(empty, f"{scratch}/none").count() == 0


def test_text_of_a_notice_stays_counted(spark, scratch):
    # made-up messages: the notice that withdraws the post holds a text itself
    rows = [(1, "10:00:00", post("alpha", "ana", [], 1)), (2, "10:00:05", '{"delete": {"status": {"id": 1}}, "text": "alpha"}')]
    messages(spark, rows, topics=("trends_in",)).write.parquet(f"{scratch}/stream_messages.parquet")
    changes = withdrawals.summaries_after_withdrawals(spark, scratch, f"{scratch}/work").collect()
    assert [(r["summary"], r["term"], r["total_before"], r["total_after"]) for r in changes] == [("keyword", "alpha", 2, 1)]
