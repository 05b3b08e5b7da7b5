"""What stands behind a trend: how many accounts carry it, and which words its posts share."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendwell.functions import posts as P
from trendwell.functions.stopwords import STOP_WORDS
from trendwell.functions.text import not_stop_word, token_array
from trendwell.operators.summaries import top_k_per_group
from trendwell.sources import messages as M
from trendwell.sources.tables import read_messages


def _trend_posts(messages: DataFrame, needed: str, **fields) -> DataFrame:
    """``hour_start`` and ``fields`` of each trends post whose field ``needed`` is not null."""
    decoded = M.decode(messages, M.TRENDS_TOPIC)
    return M.once_per_seq(decoded.select("seq", "hour_start", M.rows_where(fields[needed].isNotNull(), **fields)))


def trend_breadth(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each hour's ``k`` first hashtags by posts and by accounts.

    A hashtag that a few accounts push ranks high by posts, low by accounts, and has a high
    ``top_share``, the part of its posts that its most active account wrote.  Posts without an
    integer account id are left out.
    """
    tag = P.kept_hashtag(P.first_hashtag_text(M.msg()))
    account = P.user_id(M.msg())
    posts = _trend_posts(read_messages(spark, root), "account", hashtag=tag, account=F.when(tag.isNotNull(), account))
    per_account = posts.groupBy("hour_start", "hashtag", "account").agg(F.count(F.lit(1)).alias("n"))
    tags = per_account.groupBy("hour_start", "hashtag").agg(
        F.sum("n").alias("posts"), F.count(F.lit(1)).alias("accounts"), (F.max("n") / F.sum("n")).alias("top_share")
    )
    hour = Window.partitionBy("hour_start")
    ranked = tags.select(
        "*",
        F.row_number().over(hour.orderBy(F.desc("posts"), "hashtag")).alias("post_rank"),
        F.row_number().over(hour.orderBy(F.desc("accounts"), "hashtag")).alias("account_rank"),
    )
    return ranked.where(F.least("post_rank", "account_rank") <= k)


def trend_explanations(spark: SparkSession, root: str, k: int = 10, words: int = 5,
                       stop_words: Iterable[str] = STOP_WORDS) -> DataFrame:
    """For each hour's ``k`` most used hashtags the ``words`` keywords that set their posts apart.

    ``excess`` is the number of the hashtag's posts with the keyword beyond what its share of
    the hour's posts would give.  Keywords that contain the hashtag say nothing new and are skipped.
    The trending hashtags, ``k`` an hour, are broadcast, and other hashtags are counted together.
    """
    messages = read_messages(spark, root)
    tag, text = P.kept_hashtag(P.first_hashtag_text(M.msg())), P.post_text(M.msg())
    posts = _trend_posts(messages, "text", text=text, hashtag=tag)
    used = posts.groupBy("hour_start", "hashtag").agg(F.count(F.lit(1)).alias("tagged"))
    used = used.withColumn("hour_posts", F.sum("tagged").over(Window.partitionBy("hour_start")))
    trending = top_k_per_group(used.where("hashtag IS NOT NULL"), "hour_start", [F.desc("tagged"), F.asc("hashtag")], k)

    marked = posts.join(F.broadcast(trending), ["hour_start", "hashtag"], "left")
    found = marked.select(
        "hour_start", F.when(F.col("tagged").isNotNull(), F.col("hashtag")).alias("hashtag"), "tagged", "hour_posts",
        F.explode(F.array_distinct(token_array(F.col("text")))).alias("keyword"),
    ).where(not_stop_word(F.col("keyword"), stop_words))
    both = found.groupBy("hour_start", "keyword", "hashtag", "tagged", "hour_posts").agg(F.count(F.lit(1)).alias("posts"))
    both = both.withColumn("keyword_posts", F.sum("posts").over(Window.partitionBy("hour_start", "keyword")))
    whole = [F.col(c).cast("decimal(18,0)") for c in ("posts", "hour_posts", "tagged", "keyword_posts")]
    apart = both.withColumn("order", whole[0] * whole[1] - whole[2] * whole[3]).where(
        (F.col("order") > 0) & ~F.contains("keyword", F.lower("hashtag"))
    )
    ranked = top_k_per_group(apart, ["hour_start", "hashtag"], [F.desc("order"), F.asc("keyword")], words, "rank")
    excess = F.col("posts") - F.col("tagged") * F.col("keyword_posts") / F.col("hour_posts")
    return ranked.select("hour_start", "hashtag", "keyword", "rank", "posts", excess.alias("excess"))
