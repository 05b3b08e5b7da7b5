"""Rank accounts by the attention others pay them.

An account's influence is shared equally among the accounts it mentions (retweets
mention the original's author), so a mention by a much-mentioned account counts for more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwell.session import fresh_folder
from trendwell.sources.stored import write_table
from trendwell.sources.tables import read_feed

# Share of its influence that an account passes on.
DAMPING = 0.85
# A step that adds less than this part of any account's influence is the last.
TOLERANCE = 1e-4


def _statuses(feed: DataFrame) -> DataFrame:
    return feed.where((F.col("kind") == "status") & F.col("user.id").isNotNull())


def seen_accounts(feed: DataFrame) -> DataFrame:
    """``user_id, screen_name`` of every author and mentioned account; the first name in code-point order."""
    mentioned = F.transform("entities.user_mentions", lambda m: F.struct(m["id"].alias("user_id"), m["screen_name"].alias("screen_name")))
    author = F.array(F.struct(F.col("user.id").alias("user_id"), F.col("user.screen_name").alias("screen_name")))
    seen = _statuses(feed).select(F.inline(F.concat(author, F.coalesce(mentioned, F.array()))))
    return seen.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min("screen_name").alias("screen_name"))


def mention_links(feed: DataFrame) -> DataFrame:
    """``author, mentioned``: each pair of different accounts once."""
    pairs = _statuses(feed).select(F.col("user.id").alias("author"), F.explode("entities.user_mentions.id").alias("mentioned"))
    return pairs.where(F.col("author") != F.col("mentioned")).distinct()


def influence_of(accounts: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """Add ``mentioned_by`` and ``influence`` to ``accounts``; influence sums to 1.

    Every account starts with one unit.  Each step passes on what the last one brought, and an
    account's influence is its share of all units ever received.  What accounts without mentions
    would spread evenly changes no share, so it is left out.  Steps are written
    under ``folder``, which keeps plans short and lets a lost executor repeat one step only.
    """
    spark = links.sparkSession
    passed_on = links.groupBy("author").agg((F.lit(DAMPING) / F.count(F.lit(1))).alias("part"))
    write_table(links.join(passed_on, "author"), f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    step, brought = 0, links.groupBy(F.col("mentioned").alias("user_id")).agg(F.sum("part").alias("units"))
    while True:
        path = f"{folder}/received/step={step}"
        write_table(brought, path)
        last = spark.read.schema("user_id bigint, units double").parquet(path)
        if (last.agg(F.max("units")).first()[0] or 0.0) < TOLERANCE:
            break
        brought = links.join(last.withColumnRenamed("user_id", "author"), "author").groupBy(
            F.col("mentioned").alias("user_id")).agg(F.sum(F.col("part") * F.col("units")).alias("units"))
        step += 1
    received = spark.read.parquet(f"{folder}/received").groupBy("user_id").agg(F.sum("units").alias("units"))
    mentions = links.groupBy(F.col("mentioned").alias("user_id")).agg(F.count(F.lit(1)).alias("mentioned_by"))
    write_table(accounts.join(received, "user_id", "left").join(mentions, "user_id", "left")
                .withColumn("units", 1 + F.coalesce("units", F.lit(0.0))), f"{folder}/accounts")
    ranked = spark.read.parquet(f"{folder}/accounts")
    total = ranked.agg(F.sum("units")).first()[0] or 1.0
    return ranked.select("user_id", "screen_name", F.coalesce("mentioned_by", F.lit(0)).alias("mentioned_by"),
                         (F.col("units") / total).alias("influence"))


def account_influence(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """``user_id, screen_name, mentioned_by, influence`` of all accounts in the feed in ``root``."""
    feed = read_feed(spark, root)
    return influence_of(seen_accounts(feed), mention_links(feed), work_dir or fresh_folder(spark, "influence"))
