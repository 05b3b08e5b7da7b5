"""Reports and profiles computed straight from the landed topic log.

Unlike the stored summaries, these see every post: no per-batch cap.  They
measure what the caps lose, give exact hourly and daily series, and answer
the trailing-period questions end to end.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendwell.functions import posts as P
from trendwell.functions.stopwords import STOP_WORDS
from trendwell.functions.text import WATCH_WORDS
from trendwell.functions.timecols import report_bounds, ts_literal, utc_date
from trendwell.operators.reports import count_rows, ranked_report, sum_totals
from trendwell.operators.summaries import count_per_batch, first_n_per_batch, top_k_per_batch
from trendwell.operators.tokens import explode_tokens, keyword_tokens, watch_tokens
from trendwell.sources import messages as M
from trendwell.sources.tables import read_messages

# Default end of the trailing period for reports over the landed log: the end
# of the 2026-03-03 evening traffic peak.
LOG_AS_OF = "2026-03-03 18:30:00"

HOUR = timedelta(hours=1)
TWELVE_HOURS = timedelta(hours=12)


def _in_batches(df: DataFrame, lower: datetime, upper: datetime) -> DataFrame:
    return df.where((F.col("batch_ts") >= ts_literal(lower)) & (F.col("batch_ts") <= ts_literal(upper)))


def _period(messages: DataFrame, as_of, lookback: timedelta, tz: str) -> tuple[DataFrame, datetime, datetime]:
    lower, upper = report_bounds(as_of, lookback, tz)
    return M.arrival_superset(messages, lower, upper), lower, upper


def cap_loss(counts: DataFrame, key: str, k: int = 50) -> DataFrame:
    """``key, capped_total, uncapped_total, lost`` for keys the per-batch cap understates.

    The capped side keeps each batch's ``k`` largest counts (a per-batch
    top-k, limited before the shuffle).  Both sides are stacked and summed per
    key in one aggregation; they read the same per-batch counts, whose
    shuffle Spark computes once and reuses.
    """
    zero = F.lit(0).cast("bigint")
    uncapped = counts.select(key, F.col("total").alias("uncapped"), zero.alias("capped"))
    capped = top_k_per_batch(counts, key, k).select(key, zero.alias("uncapped"), F.col("total").alias("capped"))
    totals = uncapped.unionByName(capped).groupBy(key).agg(
        F.sum("capped").cast("bigint").alias("capped_total"),
        F.sum("uncapped").cast("bigint").alias("uncapped_total"),
    )
    return totals.withColumn("lost", F.col("uncapped_total") - F.col("capped_total")).where(F.col("lost") > 0)


def hashtag_cap_loss(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """Hashtags whose total the 50-per-batch cap understates, over the whole log in ``root``."""
    counts = count_per_batch(M.hashtag_posts(read_messages(spark, root)), "hashtag")
    return cap_loss(counts, "hashtag", k)


def keyword_cap_loss(spark: SparkSession, root: str, k: int = 50, stop_words: Iterable[str] = STOP_WORDS) -> DataFrame:
    """Keywords whose total the 50-per-batch cap understates, over the whole log in ``root``."""
    texts = M.text_posts(read_messages(spark, root), M.TRENDS_TOPIC)
    counts = count_per_batch(keyword_tokens(texts, ["batch_ts"], stop_words), "keyword")
    return cap_loss(counts, "keyword", k)


def trending_hashtags_uncapped(spark: SparkSession, root: str, as_of=LOG_AS_OF, tz: str = "UTC", k: int = 10) -> DataFrame:
    """Top hashtags of the trailing hour counted over every post, no per-batch cap."""
    messages, lower, upper = _period(read_messages(spark, root), as_of, HOUR, tz)
    tags = _in_batches(M.hashtag_posts(messages), lower, upper)
    return ranked_report(count_rows(tags, "hashtag"), "hashtag", k)


def trending_keywords_uncapped(spark: SparkSession, root: str, as_of=LOG_AS_OF, tz: str = "UTC", k: int = 10,
                               stop_words: Iterable[str] = STOP_WORDS) -> DataFrame:
    """Top keywords of the trailing hour counted over every token, no per-batch cap."""
    messages, lower, upper = _period(read_messages(spark, root), as_of, HOUR, tz)
    texts = _in_batches(M.text_posts(messages, M.TRENDS_TOPIC), lower, upper)
    return ranked_report(count_rows(keyword_tokens(texts, [], stop_words), "keyword"), "keyword", k)


def top_authors_uncapped(spark: SparkSession, root: str, as_of=LOG_AS_OF, tz: str = "UTC", k: int = 10) -> DataFrame:
    """Screen names with most posts over the trailing 12 hours, every post counted."""
    messages, lower, upper = _period(read_messages(spark, root), as_of, TWELVE_HOURS, tz)
    authors = _in_batches(M.author_posts(messages), lower, upper)
    return ranked_report(count_rows(authors, "screen_name"), "screen_name", k)


def trending_hashtags_from_log(spark: SparkSession, root: str, as_of=LOG_AS_OF, tz: str = "UTC", k: int = 10,
                               batch_k: int = 50) -> DataFrame:
    """The trending-hashtag report end to end: capped per-batch hashtag counts, then the trailing-hour top ten."""
    messages, lower, upper = _period(read_messages(spark, root), as_of, HOUR, tz)
    counts = count_per_batch(_in_batches(M.hashtag_posts(messages), lower, upper), "hashtag")
    return ranked_report(sum_totals(top_k_per_batch(counts, "hashtag", batch_k), "hashtag"), "hashtag", k)


def trending_keywords_from_log(spark: SparkSession, root: str, as_of=LOG_AS_OF, tz: str = "UTC", k: int = 10,
                               batch_k: int = 50, stop_words: Iterable[str] = STOP_WORDS) -> DataFrame:
    """The trending-keyword report end to end: capped per-batch keyword counts, then the trailing-hour top ten."""
    messages, lower, upper = _period(read_messages(spark, root), as_of, HOUR, tz)
    texts = _in_batches(M.text_posts(messages, M.TRENDS_TOPIC), lower, upper)
    counts = count_per_batch(keyword_tokens(texts, ["batch_ts"], stop_words), "keyword")
    return ranked_report(sum_totals(top_k_per_batch(counts, "keyword", batch_k), "keyword"), "keyword", k)


def watchlist_report_from_log(spark: SparkSession, root: str, as_of=LOG_AS_OF, tz: str = "UTC",
                              terms: Iterable[str] = WATCH_WORDS) -> DataFrame:
    """The watched-word report end to end: per watched word, the trailing hour's batches in which it occurred."""
    messages, lower, upper = _period(read_messages(spark, root), as_of, HOUR, tz)
    texts = _in_batches(M.text_posts(messages, M.PEOPLE_TOPIC), lower, upper)
    batches = watch_tokens(texts, ["batch_ts"], terms).select("keyword", "batch_ts").distinct()
    return ranked_report(batches.groupBy("keyword").agg(F.count(F.lit(1)).alias("total")), "keyword", None)


def top_authors_from_log(spark: SparkSession, root: str, as_of=LOG_AS_OF, tz: str = "UTC", k: int = 10,
                         batch_n: int = 50) -> DataFrame:
    """The top-author report end to end: a 50-post sample per batch, then the trailing 12 hours' top ten."""
    messages, lower, upper = _period(read_messages(spark, root), as_of, TWELVE_HOURS, tz)
    sample = first_n_per_batch(_in_batches(M.author_posts(messages), lower, upper), batch_n)
    return ranked_report(count_rows(sample, "screen_name"), "screen_name", k)


def hashtag_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """``hour_start, hashtag, posts``: exact hourly first-hashtag counts of the trends topic."""
    tags = M.hashtag_posts(read_messages(spark, root), keep=("seq", "hour_start"))
    return tags.groupBy("hour_start", "hashtag").agg(F.count(F.lit(1)).alias("posts"))


def keyword_hourly_counts(spark: SparkSession, root: str, stop_words: Iterable[str] = STOP_WORDS) -> DataFrame:
    """``hour_start, keyword, occurrences``: exact hourly keyword counts of the trends topic."""
    texts = M.text_posts(read_messages(spark, root), M.TRENDS_TOPIC, keep=("seq", "hour_start"))
    return keyword_tokens(texts, ["hour_start"], stop_words).groupBy("hour_start", "keyword").agg(
        F.count(F.lit(1)).alias("occurrences")
    )


def hashtag_bursts(spark: SparkSession, root: str, baseline_hours: int = 24, min_posts: int = 5,
                   min_ratio: float = 3.0) -> DataFrame:
    """``hour_start, hashtag, posts, baseline, ratio``: hours in which a hashtag bursts.

    ``baseline`` is the hashtag's mean hourly count over the ``baseline_hours``
    hours before (hours without posts count as zero); hours with less history than
    that are not judged.  An hour bursts when it
    has at least ``min_posts`` posts and ``ratio`` = posts / baseline reaches
    ``min_ratio`` (a hashtag unseen before has an infinite ratio, reported as
    null with a zero baseline).  The trailing sum is a range window per
    hashtag over its hourly counts, one row per hour with posts.
    """
    messages = read_messages(spark, root)
    start = messages.where(F.col("topic") == M.TRENDS_TOPIC).agg(F.min("arrival_ts").alias("t"))
    first = start.select(F.date_trunc("hour", "t").alias("first_hour"))
    hourly = hashtag_hourly_counts(spark, root).join(F.broadcast(first), F.col("hour_start") >= F.col("first_hour") + F.make_dt_interval(hours=F.lit(baseline_hours)), "left")
    hour_s = F.unix_seconds("hour_start")
    before = Window.partitionBy("hashtag").orderBy(hour_s).rangeBetween(-baseline_hours * 3600, -3600)
    with_base = hourly.withColumn(
        "baseline", F.coalesce(F.sum("posts").over(before), F.lit(0)) / F.lit(float(baseline_hours))
    )
    ratio = F.when(F.col("baseline") > 0, F.col("posts") / F.col("baseline"))
    bursts = with_base.withColumn("ratio", ratio).where(
        F.col("first_hour").isNotNull() & (F.col("posts") >= min_posts) & (F.col("ratio").isNull() | (F.col("ratio") >= min_ratio))
    )
    return bursts.select("hour_start", "hashtag", "posts", "baseline", "ratio")


def watch_word_hourly_counts(spark: SparkSession, root: str, terms: Iterable[str] = WATCH_WORDS) -> DataFrame:
    """``hour_start, keyword, occurrences, posts`` of the watched words on the people topic."""
    texts = M.text_posts(read_messages(spark, root), M.PEOPLE_TOPIC, keep=("seq", "hour_start"))
    per_post = watch_tokens(texts, ["seq", "hour_start"], terms).groupBy("hour_start", "keyword", "seq").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_post.groupBy("hour_start", "keyword").agg(
        F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("posts")
    )


def author_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    """``day, screen_name, posts, active_batches`` from every people post, no sampling."""
    authors = M.author_posts(read_messages(spark, root), keep=("seq", "arrival_ts", "batch_ts"))
    per_batch = authors.groupBy(utc_date(F.col("arrival_ts")).alias("day"), "screen_name", "batch_ts").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_batch.groupBy("day", "screen_name").agg(
        F.sum("n").cast("bigint").alias("posts"), F.count(F.lit(1)).alias("active_batches")
    )


def first_hashtag_drop_stats(spark: SparkSession, root: str, min_chars: int = 4) -> DataFrame:
    """Per batch: tagged posts, those whose first tag is kept, short first tags, ignored later tags."""
    decoded = M.decode(read_messages(spark, root), M.TRENDS_TOPIC)
    m = M.msg()
    tagged = decoded.select(
        "seq", "batch_ts",
        M.rows_where(
            P.has_hashtags(m),
            kept=P.kept_hashtag(P.first_hashtag_text(m), min_chars).isNotNull(),
            extra=P.hashtag_count(m) - 1,
        ),
    )
    return M.once_per_seq(tagged).groupBy("batch_ts").agg(
        F.count(F.lit(1)).alias("tagged_posts"),
        F.count(F.when(F.col("kept"), True)).alias("kept_posts"),
        F.count(F.when(~F.col("kept"), True)).alias("short_first"),
        F.sum("extra").cast("bigint").alias("ignored_tags"),
    )


def stopword_share(spark: SparkSession, root: str, stop_words: Iterable[str] = STOP_WORDS) -> DataFrame:
    """Per arrival hour: trends tokens, stop-word tokens among them and their share."""
    texts = M.text_posts(read_messages(spark, root), M.TRENDS_TOPIC, keep=("seq", "hour_start"))
    tokens = explode_tokens(texts, ["hour_start"])
    stop = F.col("token").isin(list(stop_words))
    counts = tokens.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("tokens"), F.count(F.when(stop, True)).alias("stop_tokens")
    )
    return counts.withColumn("share", F.col("stop_tokens") / F.col("tokens"))


def hashtag_case_variants(spark: SparkSession, root: str) -> DataFrame:
    """``folded, hashtag, posts`` for first hashtags spelled several ways that differ only in case."""
    tags = M.hashtag_posts(read_messages(spark, root), keep=("seq",))
    spellings = tags.groupBy("hashtag").agg(F.count(F.lit(1)).alias("posts")).withColumn("folded", F.lower("hashtag"))
    variants = spellings.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("folded")))
    return variants.where(F.col("n") >= 2).select("folded", "hashtag", "posts")
