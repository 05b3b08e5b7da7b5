"""Bounded-memory estimates over the landed log: distinct counts, heavy hitters, quantiles.

Each estimate is a mergeable sketch aggregated with Spark's built-in
functions: partial sketches are built in every task and merged after the
shuffle, so memory per task stays bounded whatever the data size or skew.

* distinct authors and hashtags: HyperLogLog++ (``approx_count_distinct``);
* heavy hitters: the frequent-items sketch of ``approx_top_k``, whose count
  error is at most 3.5 / (map size) of the stream length, the map size being
  the power of two at or above ``max_items / 0.75``;
* length quantiles: KLL sketches (``kll_sketch_agg_bigint``), merged per
  language.

Sketches are built per hash bucket of the item, so the final merge of a
large group is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendwell.functions import posts as P
from trendwell.functions.stopwords import STOP_WORDS
from trendwell.functions.timecols import utc_date
from trendwell.operators.tokens import keyword_tokens
from trendwell.sources import messages as M
from trendwell.sources.tables import read_messages

# Relative standard deviation of one bucket's distinct-count sketch; the sum over
# all buckets errs by about an eighth of it.
DISTINCT_RSD = 0.08
# Accuracy parameter of the quantile sketches (KLL); rank error about 1.65 / k ** 0.9.
KLL_K = 1000
# Sketches are built per hash bucket of the item (or post), so each group's
# final merge is spread over this many tasks instead of one.
BUCKETS = 64
# Quantile sketches: few enough per language for a hash aggregate.
QUANTILE_BUCKETS = 8


def _bucket(col: str, buckets: int = BUCKETS):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).alias("bucket")


def distinct_per_group(items: DataFrame, groups: list[str], item: str, rsd: float = DISTINCT_RSD,
                       buckets: int = BUCKETS) -> DataFrame:
    """``groups..., est``: estimated distinct ``item`` values per group.

    Items are split by hash into ``buckets`` disjoint sets; a HyperLogLog++
    sketch counts each set and the group's estimate is the sum, so no single
    task merges the sketches of a whole group.
    """
    per_bucket = items.groupBy(*groups, _bucket(item, buckets)).agg(F.approx_count_distinct(item, rsd).alias("d"))
    return per_bucket.groupBy(*groups).agg(F.sum("d").cast("double").alias("est"))


def distinct_authors_hourly(messages: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """``topic, hour_start, est_authors``: estimated distinct screen names per topic and hour.

    A repeated message adds no new name, so copies need no removal.
    """
    authors = M.author_posts(messages, None, keep=("topic", "hour_start"), dedupe=False)
    return distinct_per_group(authors, ["topic", "hour_start"], "screen_name", rsd).withColumnRenamed("est", "est_authors")


def approx_distinct_authors_hourly(spark: SparkSession, root: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct authors per topic and arrival hour of the log in ``root``."""
    return distinct_authors_hourly(read_messages(spark, root), rsd)


def approx_distinct_hashtags_daily(spark: SparkSession, root: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """``day, est_hashtags``: estimated distinct first hashtags per UTC day on the trends topic."""
    tags = M.hashtag_posts(read_messages(spark, root), keep=("arrival_ts",), dedupe=False)
    tags = tags.select(utc_date(F.col("arrival_ts")).alias("day"), "hashtag")
    return distinct_per_group(tags, ["day"], "hashtag", rsd).withColumnRenamed("est", "est_hashtags")


def heavy_hitters(items: DataFrame, item: str, support: float, max_items: int, name: str,
                  buckets: int = BUCKETS) -> DataFrame:
    """``<item>, <name>``: items whose estimated count reaches ``support`` of the stream length.

    Items are split by hash into ``buckets`` disjoint streams; one pass builds,
    per bucket, a frequent-items sketch of at most ``max_items`` entries per
    task and counts the bucket's length.  A bucket's count errors are bounded
    by its own length, at most the whole stream's, so with the sketch's error
    bound e every item of true share >= ``support`` + e is reported and none
    of true share < ``support`` - e.  At most 1 / ``support`` items of a
    bucket can reach the threshold, so each bucket keeps that many.
    """
    k = int(1.0 / support) + 1
    sketches = items.groupBy(_bucket(item, buckets)).agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k({item}, {k}, {max_items})").alias("top"),
    )
    # one row per bucket: the stream length is their sum
    with_total = sketches.withColumn("total", F.sum("n").over(Window.partitionBy()))
    return with_total.select("total", F.explode("top").alias("e")).where(
        F.col("e.count") >= F.col("total") * F.lit(support)
    ).select(F.col("e.item").alias(item), F.col("e.count").cast("double").alias(name))


def approx_heavy_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """First hashtags holding at least about 1% of tagged trends posts.

    Reports share >= 0.75% by the sketch (error below 0.03% with 16,384
    entries), so every hashtag with 1% is found and none under 0.5%.
    """
    tags = M.hashtag_posts(read_messages(spark, root), keep=("seq",))
    return heavy_hitters(tags, "hashtag", 0.0075, 12_288, "est_posts")


def approx_heavy_keywords(spark: SparkSession, root: str, stop_words: Iterable[str] = STOP_WORDS) -> DataFrame:
    """Keywords holding at least about 0.2% of non-stop-word trends tokens.

    Reports share >= 0.15% by the sketch (error below 0.006% with 65,536
    entries), so every keyword with 0.2% is found and none under 0.1%.
    """
    texts = M.text_posts(read_messages(spark, root), M.TRENDS_TOPIC, keep=("seq",))
    tokens = keyword_tokens(texts, [], stop_words)
    return heavy_hitters(tokens, "keyword", 0.0015, 49_152, "est_occurrences")


def text_length_quantiles(messages: DataFrame, k: int = KLL_K, buckets: int = QUANTILE_BUCKETS) -> DataFrame:
    """``lang, posts, p50, p90, p99``: text length in code points per language (null is a group).

    KLL sketches are built per language and hash bucket of the post, then
    merged per language (at most ``buckets`` sketches each); a KLL quantile
    is always one of the lengths seen.
    """
    decoded = M.decode(messages)
    m = M.msg()
    texts = M.once_per_seq(
        decoded.select("seq", M.rows_where(P.post_text(m).isNotNull(), length=F.length(P.post_text(m)), lang=P.post_lang(m)))
    )
    per_bucket = texts.groupBy("lang", _bucket("seq", buckets)).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_bigint(F.col("length").cast("bigint"), k).alias("sketch")
    )
    merged = per_bucket.groupBy("lang").agg(
        F.sum("n").cast("bigint").alias("posts"), F.kll_merge_agg_bigint("sketch").alias("sketch")
    )
    q = F.kll_sketch_get_quantile_bigint("sketch", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)))
    return merged.select(
        "lang", "posts",
        q[0].cast("int").alias("p50"), q[1].cast("int").alias("p90"), q[2].cast("int").alias("p99"),
    )


def approx_text_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Post-length count and quantiles per language of the log in ``root``."""
    return text_length_quantiles(read_messages(spark, root))
