"""Join replies into conversations.

A post replies to at most one other, so following links from any post leads to its
conversation's first post, or round a circle.  All posts follow their links at once and
double their distance in each step, so the steps grow with the logarithm of the longest chain.
"""

from __future__ import annotations

from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwell.sources.stored import set_aside
from trendwell.sources.tables import read_feed


def _posts(feed: DataFrame) -> DataFrame:
    """One row per delivered post, however often it was delivered."""
    statuses = feed.where((F.col("kind") == "status") & F.col("status_id").isNotNull())
    return statuses.groupBy(F.col("status_id").alias("id")).agg(
        F.min("user.id").alias("account"), F.min("created_at").alias("created"), F.max("created_at").alias("latest"),
        F.min(F.when(F.col("in_reply_to_status_id") != F.col("status_id"), F.col("in_reply_to_status_id"))).alias("parent"),
    )


def _onward(reached: DataFrame) -> DataFrame:
    """What each row of ``reached`` adds for those that end at its ``id``."""
    return reached.select(F.col("id").alias("end"), F.col("end").alias("later"), F.col("steps").alias("more"), F.col("lowest").alias("low"))


def roots(links: DataFrame) -> DataFrame:
    """``id, root, steps`` for ``links`` of an ``id`` to its one ``parent``.

    ``steps`` counts the links to the root.  Where links run in a circle it is null, and the
    circle's smallest id is the root.
    """
    first = links.select("id", F.col("parent").alias("end"), F.lit(1).cast("bigint").alias("steps"), F.least("id", "parent").alias("lowest"))
    reached, distance, longest = set_aside(first, "threads"), 1, inf
    while distance < longest:
        further = reached.join(_onward(reached), "end", "left").select(
            "id", F.coalesce("later", "end").alias("end"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.least("lowest", "low").alias("lowest"), F.col("later").isNotNull().alias("moved"),
        )
        reached = set_aside(further, "threads")
        # a chain longer than ``distance`` has one row that moved for each link beyond it
        longest = min(longest, distance + reached.where("moved").count())
        distance *= 2
    # whoever could still go on is in a circle or leads to one
    return reached.join(_onward(reached), "end", "left").select(
        "id", F.coalesce("low", "end").alias("root"), F.when(F.col("low").isNull(), F.col("steps")).alias("steps")
    )


def conversation_threads(spark: SparkSession, root: str) -> DataFrame:
    """Size, accounts, time span and depth of every conversation in the feed.

    Posts that were replied to but never delivered hold their replies together and count as
    ``missing_posts``.  ``depth`` is the longest chain of replies, null if replies run in a circle.
    """
    posts = set_aside(_posts(read_feed(spark, root)), "posts")
    linked = set_aside(roots(posts.where("parent IS NOT NULL")), "threads")
    tops = linked.where("steps IS NOT NULL").select(F.col("root").alias("id"), "root", F.lit(0).cast("bigint").alias("steps")).distinct()
    members = linked.union(tops).join(posts.withColumn("delivered", F.lit(1)), "id", "left")
    return members.groupBy("root").agg(
        F.min("id").alias("thread_id"), F.count("delivered").alias("posts"),
        F.count(F.when(F.col("delivered").isNull(), 1)).alias("missing_posts"), F.count_distinct("account").alias("accounts"),
        F.min("created").alias("first_created"), F.max("latest").alias("last_created"),
        F.when(F.count("steps") == F.count(F.lit(1)), F.max("steps")).cast("int").alias("depth"),
    ).drop("root")
