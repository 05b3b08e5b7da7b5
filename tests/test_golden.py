"""The nine-message log through the four summaries and the four reports."""

from __future__ import annotations

import pytest
from fixtures import GOLDEN_AS_OF, golden_messages

from trendwell.plans import backfill, history


@pytest.fixture(scope="module")
def golden(spark):
    msgs = golden_messages(spark)
    return {
        "hashtag": backfill.hashtag_summary(msgs).cache(),
        "keyword": backfill.keyword_summary(msgs).cache(),
        "author": backfill.author_sample(msgs).cache(),
        "watch": backfill.watch_summary(msgs).cache(),
    }


def pairs(df, key):
    return [(r[key], r["total"]) for r in df.collect()]


def test_summary_sizes(golden):
    assert golden["hashtag"].count() == 6
    assert golden["keyword"].count() == 12
    assert golden["author"].count() == 8
    assert golden["watch"].count() == 7


def test_trending_hashtags(golden):
    report = history.trending_report(golden["hashtag"], "hashtag", GOLDEN_AS_OF)
    assert pairs(report, "hashtag") == [("Spark", 2), ("MAGA", 1), ("spark", 1)]
    rows = report.collect()
    assert [r["pct"] for r in rows] == [50.0, 25.0, 25.0]
    assert rows[0]["legend"] == "Spark:  2"


def test_trending_keywords(golden):
    report = history.trending_report(golden["keyword"], "keyword", GOLDEN_AS_OF)
    assert pairs(report, "keyword") == [
        ("datos", 3), ("swamp", 3), ("trump", 3), ("#maga", 1), ("drain", 1), ("trump,", 1),
    ]


def test_top_authors(golden):
    report = history.author_report(golden["author"], GOLDEN_AS_OF)
    assert pairs(report, "screen_name") == [("ana", 3), ("bob", 2), ("Ana", 1), ("cy", 1)]


def test_watchlist_by_batches(golden):
    report = history.watchlist_report(golden["watch"], GOLDEN_AS_OF, measure="batches")
    assert pairs(report, "keyword") == [("swamp", 3), ("drain", 1), ("trump", 1)]


def test_watchlist_by_occurrences(golden):
    report = history.watchlist_report(golden["watch"], GOLDEN_AS_OF, measure="occurrences")
    assert pairs(report, "keyword") == [("swamp", 3), ("trump", 3), ("drain", 1)]


def test_zone_moves_the_period(golden):
    from datetime import timedelta

    from trendwell.functions.timecols import report_bounds

    lower, upper = report_bounds(GOLDEN_AS_OF, timedelta(hours=1), "America/Los_Angeles")
    assert (lower.hour, upper.hour) == (6, 7)
    assert history.trending_report(golden["hashtag"], "hashtag", GOLDEN_AS_OF, tz="America/Los_Angeles").count() == 0


def test_hourly_series_boundaries(spark):
    from datetime import datetime, timedelta

    from pyspark.sql import functions as F

    # made-up stored counts: one on the hour, one inside an hour
    rows = [("Edge", "2017-05-12 14:00:00", 2), ("Mid", "2017-05-12 13:30:00", 1)]
    counts = spark.createDataFrame(rows, "hashtag string, batch_ts string, total bigint").withColumn(
        "batch_ts", F.col("batch_ts").cast("timestamp"))
    series = history.hourly_series(counts, "hashtag", timedelta(hours=1), 10).collect()
    got = sorted((r["as_of"], r["hashtag"], r["total"]) for r in series)

    def at(hour):
        return datetime(2017, 5, 12, hour)

    assert got == [(at(14), "Edge", 2), (at(14), "Mid", 1), (at(15), "Edge", 2)]
    twelve = history.hourly_series(counts, "hashtag", timedelta(hours=12), 10).collect()
    edge_hours = sorted(r["as_of"] for r in twelve if r["hashtag"] == "Edge")
    mid_hours = sorted(r["as_of"] for r in twelve if r["hashtag"] == "Mid")
    assert edge_hours == [at(14) + timedelta(hours=i) for i in range(13)]
    assert mid_hours == [at(14) + timedelta(hours=i) for i in range(12)]


def test_rolling_leaders_match_brute_force(spark):
    import random
    from datetime import datetime, timedelta

    # made-up stored counts on a 30-second grid with gaps, ties and a lone first batch
    rng = random.Random(7)
    start = datetime(2017, 5, 12, 10, 0)
    rows = []
    for i in range(0, 400, 3):
        t = start + timedelta(seconds=30 * i)
        for tag in rng.sample(["Alpha", "Bravo", "Charlie", "Delta", "Echo"], rng.randint(1, 3)):
            rows.append((tag, t, rng.randint(1, 4)))
    counts = spark.createDataFrame(rows, "hashtag string, batch_ts timestamp, total bigint")
    got = {r["batch_ts"]: (r["hashtag"], r["total"], r["runner_up_total"]) for r in history.rolling_leaders(counts).collect()}
    expected = {}
    for t in sorted({r[1] for r in rows}):
        sums = {}
        for tag, s, total in rows:
            if t - timedelta(hours=1) <= s <= t:
                sums[tag] = sums.get(tag, 0) + total
        ranked = sorted(sums.items(), key=lambda kv: (-kv[1], kv[0]))
        expected[t] = (ranked[0][0], ranked[0][1], ranked[1][1] if len(ranked) > 1 else None)
    assert got == expected


def test_batch_gaps_across_midnight(spark):
    from datetime import datetime

    # made-up batch times: a gap across midnight, a regular step, a lone batch in another table
    rows = [
        ("stored_hashtag_counts", datetime(2017, 5, 12, 23, 59, 0)),
        ("stored_hashtag_counts", datetime(2017, 5, 12, 23, 59, 30)),
        ("stored_hashtag_counts", datetime(2017, 5, 12, 23, 59, 30)),
        ("stored_hashtag_counts", datetime(2017, 5, 13, 0, 2, 0)),
        ("stored_hashtag_counts", datetime(2017, 5, 13, 0, 2, 43)),
        ("stored_watch_counts", datetime(2017, 5, 12, 8, 0, 0)),
    ]
    times = spark.createDataFrame(rows, "table_name string, hora timestamp")
    got = sorted(tuple(r) for r in history.batch_gaps(times).collect())
    assert got == [
        ("stored_hashtag_counts", datetime(2017, 5, 12, 23, 59, 30), datetime(2017, 5, 13, 0, 2, 0), 120),
        ("stored_hashtag_counts", datetime(2017, 5, 13, 0, 2, 0), datetime(2017, 5, 13, 0, 2, 43), 13),
    ]


def test_merge_replaces_whole_batches(spark):
    from datetime import datetime

    t1, t2, t3 = datetime(2017, 5, 12, 10, 0, 30), datetime(2017, 5, 12, 10, 1, 0), datetime(2017, 5, 12, 10, 1, 30)
    schema = "summary string, term string, batch_ts timestamp, total bigint"
    # made-up stored history and recomputed batches
    old = spark.createDataFrame([("hashtag", "Alpha", t1, 5), ("hashtag", "Bravo", t1, 4), ("hashtag", "Alpha", t2, 3),
                                 ("keyword", "alpha", t1, 9)], schema)
    new = spark.createDataFrame([("hashtag", "Charlie", t1, 7), ("hashtag", "Alpha", t3, 1)], schema)
    merged = history.merge_batches(old, new)
    expected = [("hashtag", "Alpha", t2, 3), ("hashtag", "Alpha", t3, 1), ("hashtag", "Charlie", t1, 7),
                ("keyword", "alpha", t1, 9)]
    assert sorted(tuple(r) for r in merged.collect()) == expected
    assert sorted(tuple(r) for r in history.merge_batches(merged, new).collect()) == expected
