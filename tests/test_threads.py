"""Conversations against a plain search over the same links."""

from __future__ import annotations

import random

import pytest

from trendwell.plans.threads import conversation_threads
from trendwell.sources.tables import FEED_SCHEMA, read_feed


def _expected(rows):
    """Threads by merging sets, and depth by walking every chain."""
    posts, parent, group = {}, {}, {}
    for r in rows:
        if r["kind"] == "status" and r["status_id"] is not None:
            posts[r["status_id"]] = r
            if r["in_reply_to_status_id"] not in (None, r["status_id"]):
                parent[r["status_id"]] = r["in_reply_to_status_id"]
    for a, b in parent.items():
        merged = group.get(a, {a}) | group.get(b, {b})
        group.update(dict.fromkeys(merged, merged))
    found = set()
    for ids in {min(ids): ids for ids in group.values()}.values():
        depth = 0
        for i in ids:
            steps = 0
            while i in parent and steps <= len(ids):
                i, steps = parent[i], steps + 1
            depth = max(depth, steps)
        own = [posts[i] for i in ids if i in posts]
        times = [r["created_at"] for r in own if r["created_at"]]
        accounts = {r["user"]["id"] for r in own if r["user"]} - {None}
        found.add((min(ids), len(own), len(ids) - len(own), len(accounts), min(times, default=None), max(times, default=None),
                   depth if depth < len(ids) else None))
    return found


def _rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def _check(spark, root):
    found = [tuple(r) for r in conversation_threads(spark, root).collect()]
    expected = _expected(_rows(read_feed(spark, root)))
    assert len(found) == len(expected) and set(found) == expected


def test_threads_of_the_feed(spark, sf001, odd_dir):
    _check(spark, sf001)
    _check(spark, odd_dir)


@pytest.mark.parametrize("kind", ["chain", "circles", "random", "none"])
def test_threads_of_made_up_links(spark, scratch, kind):
    """The replies are made up for this test."""
    rng = random.Random(5)
    links = {
        "chain": [(i, i - 1) for i in range(2, 150)] + [(500, 149), (501, 501), (502, None)],
        "circles": [(1, 2), (2, 3), (3, 1), (9, 3), (8, 9), (20, 21), (21, 20), (30, 31), (40, 40), (41, 40)],
        "random": [(i, rng.randrange(300)) for i in rng.sample(range(300), 200)],
        "none": [],
    }[kind]
    rows = [{"seq": n, "kind": "status", "status_id": a, "in_reply_to_status_id": b, "user": {"id": a % 7}} for n, (a, b) in enumerate(links * 2)]
    spark.createDataFrame(rows, FEED_SCHEMA).write.parquet(f"{scratch}/feed_statuses.parquet")
    _check(spark, scratch)
