"""Take withdrawn posts out of the landed posts and out of every summary they fed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwell.operators.summaries import term_totals
from trendwell.plans import backfill, landing
from trendwell.session import fresh_folder
from trendwell.sources import messages as M
from trendwell.sources.stored import read_if_stored, replace_partitions, set_aside, write_table


def correct_summaries(spark: SparkSession, tables: dict[str, str], posts_path: str, withdrawn: DataFrame) -> DataFrame:
    """Make the batches that held withdrawn posts anew from the posts that remain.

    ``tables`` names the stored summaries as ``backfill_summaries`` returns them; ``withdrawn`` has
    the posts' ``seq``.  A withdrawn post frees room under a batch's cap, so terms left out
    before may enter.  Returns ``summary, term, batch_ts, total_before, total_after`` of what changed.
    Run it before the posts are removed: the posts tell which batches to correct.
    """
    changes = [spark.createDataFrame([], "summary string, term string, batch_ts timestamp, total_before bigint, total_after bigint")]
    posts, withdrawn = landing.landed_messages(spark, posts_path), withdrawn.select("seq")
    hit = set_aside(posts.join(withdrawn, "seq", "left_semi").select("topic", "batch_ts", "batch_date").distinct(), "hit-batches")
    for name, topic, summarise in (("trends", M.TRENDS_TOPIC, backfill.trend_summaries_of), ("people", M.PEOPLE_TOPIC, backfill.people_summaries_of)):
        batches = hit.where(F.col("topic") == topic)
        dates = [r["batch_date"] for r in batches.select("batch_date").distinct().collect()]
        summaries = read_if_stored(spark, tables[name])
        if not dates or summaries is None:
            continue
        batches = batches.select("batch_ts")
        stored = summaries.where(F.col("batch_date").isin(dates))
        # both are read again after the stored files are replaced
        before = set_aside(stored.join(batches, "batch_ts", "left_semi").select(*stored.columns), "before")
        left = posts.where(F.col("batch_date").isin(dates)).join(batches, "batch_ts", "left_semi").join(withdrawn, "seq", "left_anti")
        after = set_aside(backfill.with_partitions(summarise(backfill.landed_posts(left, topic))).select(*stored.columns), "after")
        others = stored.join(batches, "batch_ts", "left_anti").select(*stored.columns)
        touched = before.select(*backfill.SUMMARY_PARTITIONS).distinct().collect()
        replace_partitions(set_aside(others.unionByName(after), "corrected"), tables[name], backfill.SUMMARY_PARTITIONS, touched)
        both = term_totals(before, "total_before").join(term_totals(after, "total_after"), ["summary", "term", "batch_ts"], "full")
        changes.append(both.fillna(0, ["total_before", "total_after"]).where(F.col("total_before") != F.col("total_after")))
    return reduce(DataFrame.unionByName, changes)


def summaries_after_withdrawals(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Land the log in ``root``, summarise it, then carry out its delete notices; returns the changed totals."""
    work = work_dir or fresh_folder(spark, "withdrawals")
    posts = f"{work}/posts"
    landing.land_log(spark, root, posts, f"{work}/quarantine")
    tables = backfill.backfill_summaries(spark, root, work, posts_path=posts)
    write_table(landing.apply_delete_notices(spark, root), f"{work}/withdrawn")
    withdrawn = spark.read.parquet(f"{work}/withdrawn")
    changes = correct_summaries(spark, tables, posts, withdrawn)
    landing.remove_posts(spark, posts, withdrawn)
    return changes
