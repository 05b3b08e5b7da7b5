"""Stored tables: partitioned writes, idempotent re-runs, whole-batch upserts, pruning."""

from __future__ import annotations

from pyspark.sql import functions as F

from trendwell.plans import backfill, history
from trendwell.sources.stored import read_summary, replace_batches, write_summary


def test_rewrite_is_idempotent_and_pruned(spark, sf001, scratch):
    path = f"{scratch}/hashtag_summary"
    summary = backfill.hashtag_batches(spark, sf001)
    write_summary(summary, path)
    write_summary(summary, path)
    stored = read_summary(spark, path)
    assert sorted(stored.drop("batch_date").collect()) == sorted(summary.collect())
    report = history.trending_report(stored, "hashtag", "2026-03-03 18:30:00")
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(batch_date" in plan
    direct = history.trending_report(summary, "hashtag", "2026-03-03 18:30:00")
    assert report.collect() == direct.collect()


def test_replace_batches_swaps_whole_batches(spark, scratch):
    path = f"{scratch}/summary"
    old = spark.createDataFrame(
        [("a", "2026-03-02 00:00:30", 5), ("b", "2026-03-02 00:00:30", 4), ("c", "2026-03-02 00:01:00", 3)],
        "hashtag string, batch_ts string, total bigint").withColumn("batch_ts", F.col("batch_ts").cast("timestamp"))
    write_summary(old, path)
    new = spark.createDataFrame([("z", "2026-03-02 00:00:30", 9)], "hashtag string, batch_ts string, total bigint").withColumn(
        "batch_ts", F.col("batch_ts").cast("timestamp"))
    replace_batches(spark, path, new)
    replace_batches(spark, path, new)
    rows = sorted((r["hashtag"], r["total"]) for r in read_summary(spark, path).collect())
    assert rows == [("c", 3), ("z", 9)]


def _rows(df):
    return sorted(df.collect(), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_migration_twice_gives_same_tables(spark, sf001, scratch):
    out = f"{scratch}/migrated"
    first = history.write_migrated(spark, sf001, out)
    snapshot = {k: _rows(read_summary(spark, p)) for k, p in first.items()}
    history.write_migrated(spark, sf001, out)
    assert {k: _rows(read_summary(spark, p)) for k, p in first.items()} == snapshot
    assert sum(len(v) for v in snapshot.values()) == history.migrate_stored_summaries(spark, sf001).count()


def test_merge_twice_is_merge_once(spark, sf001):
    merged = history.merge_trend_history(spark, sf001)
    new_rows = merged.where(F.lit(False))
    again = history.merge_batches(merged, new_rows)
    assert _rows(again) == _rows(merged)


def test_backfill_writes_each_summary_once_per_batch(spark, sf001, scratch):
    paths = backfill.backfill_summaries(spark, sf001, f"{scratch}/out")
    stored = read_summary(spark, f"{paths['trends']}/summary=hashtag").select("term", "batch_ts", "total")
    direct = backfill.hashtag_batches(spark, sf001)
    assert sorted(stored.collect()) == sorted(direct.collect())
    authors = read_summary(spark, f"{paths['people']}/summary=author").select("seq", "term", "batch_ts")
    assert sorted(authors.collect()) == sorted(backfill.author_batches(spark, sf001).collect())
    watch = read_summary(spark, f"{paths['people']}/summary=watch").select("term", "batch_ts", "total")
    assert sorted(watch.collect()) == sorted(backfill.watchlist_batches(spark, sf001).collect())


def test_upsert_replaces_recomputed_batches_only(spark, sf001, scratch):
    out = f"{scratch}/migrated"
    history.write_migrated(spark, sf001, out)
    history.upsert_trend_history(spark, sf001, out)
    history.upsert_trend_history(spark, sf001, out)
    stored = read_summary(spark, f"{out}/hashtag").select(F.lit("hashtag").alias("summary"), "term", "batch_ts", "total")
    stored = stored.unionByName(read_summary(spark, f"{out}/keyword").select(F.lit("keyword").alias("summary"), "term", "batch_ts", "total"))
    assert _rows(stored) == _rows(history.merge_trend_history(spark, sf001))


def test_summaries_from_the_landed_post_table(spark, sf001, scratch):
    from trendwell.plans import landing

    landing.land_log(spark, sf001, f"{scratch}/posts", f"{scratch}/quarantine")
    from_posts = backfill.backfill_summaries(spark, sf001, f"{scratch}/a", posts_path=f"{scratch}/posts")
    from_log = backfill.backfill_summaries(spark, sf001, f"{scratch}/b")
    for name in ("trends", "people"):
        assert _rows(read_summary(spark, from_posts[name])) == _rows(read_summary(spark, from_log[name]))
    quarantined = read_summary(spark, f"{scratch}/quarantine").select("seq", "topic", "arrival_ts", "reason", "value")
    assert _rows(quarantined) == _rows(landing.quarantine_bad_messages(spark, sf001))
    landed = read_summary(spark, f"{scratch}/posts").select(*landing.POSTS_COLUMNS)
    assert _rows(landed) == _rows(landing.land_parsed_posts(spark, sf001))


def test_purge_removes_withdrawn_posts(spark, sf001, scratch):
    from trendwell.plans import landing

    landing.land_log(spark, sf001, f"{scratch}/posts", f"{scratch}/quarantine")
    landed = {r["seq"] for r in read_summary(spark, f"{scratch}/posts").collect()}
    for _ in range(2):
        landing.write_purge(spark, sf001, f"{scratch}/posts", f"{scratch}/purge")
        purge = {r["seq"] for r in read_summary(spark, f"{scratch}/purge").collect()}
        left = [r["seq"] for r in read_summary(spark, f"{scratch}/posts").collect()]
        assert purge and sorted(left) == sorted(landed - purge)


def _log(spark, folder, rows):
    """A message log of made-up posts: (seq, arrival time, value)."""
    log = spark.createDataFrame([(seq, "trends_in", ts, value) for seq, ts, value in rows], "seq bigint, topic string, ts string, value string")
    log.select("seq", "topic", F.col("ts").cast("timestamp").alias("arrival_ts"), "value").write.mode("overwrite").parquet(
        f"{folder}/stream_messages.parquet")
    return str(folder)


def test_a_day_without_remaining_posts_is_emptied(spark, scratch):
    from trendwell.plans import landing

    post = '{"id": %d, "text": "made up"}'
    root = _log(spark, scratch, [(1, "2026-03-02 10:00:00", post % 1), (2, "2026-03-03 10:00:00", post % 2),
                                 (3, "2026-03-03 11:00:00", '{"delete": {"status": {"id": 1}}}')])
    landing.land_log(spark, root, f"{scratch}/posts", f"{scratch}/bad")
    for _ in range(2):
        landing.write_purge(spark, root, f"{scratch}/posts", f"{scratch}/purge")
        assert [r["seq"] for r in read_summary(spark, f"{scratch}/posts").collect()] == [2]


def test_days_load_in_any_order_and_again(spark, scratch):
    from datetime import date

    from trendwell.plans import landing

    # the last post of each day belongs to a batch that ends on the next
    rows = [(i, f"2026-03-0{2 + i // 3} {t}", v) for i, (t, v) in enumerate(
        [("09:00:00", '{"text": "harbour festival"}'), ("23:59:45", '{"text": "lanterns"}'), ("23:59:50", "cut off")] * 3)]
    root = _log(spark, scratch, rows)
    days = [date(2026, 3, d) for d in (3, 2, 4, 3)]
    for day in days:
        landing.land_log(spark, root, f"{scratch}/a/posts", f"{scratch}/a/bad", day)
        by_day = backfill.backfill_summaries(spark, root, f"{scratch}/a", day=day)
    landing.land_log(spark, root, f"{scratch}/b/posts", f"{scratch}/b/bad")
    at_once = backfill.backfill_summaries(spark, root, f"{scratch}/b")
    for a, b, count in ((f"{scratch}/a/posts", f"{scratch}/b/posts", 6), (f"{scratch}/a/bad", f"{scratch}/b/bad", 3),
                        (by_day["trends"], at_once["trends"], 9)):
        stored = _rows(read_summary(spark, a))
        assert len(stored) == count and stored == _rows(read_summary(spark, b))


def test_values_with_several_documents_are_set_aside(spark, scratch):
    from trendwell.plans import landing

    # made-up values: joined documents, then one document with nested and quoted brackets
    values = ['{"text":"a"}{"text":"b"}', '{"text":"a"} {"text":"b"}', '{"text":"a"},{"text":"b"}', '{"text":"a"} x}',
              ' {"text":"}{", "x": [{}, {"y": 1}]} \n']
    root = _log(spark, scratch, [(i, "2026-03-02 10:00:00", v) for i, v in enumerate(values)])
    bad = {r["seq"]: r["reason"] for r in landing.quarantine_bad_messages(spark, root).collect()}
    assert bad == dict.fromkeys(range(4), "unparsable")
