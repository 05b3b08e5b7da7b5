"""Backfill the four per-batch summaries from the landed topic log.

Each job reads the whole log once, stamps every message with its 30-second
batch time (the end of its epoch-aligned arrival window), counts a message once
however often it was delivered, and produces the summary a live consumer
would have stored for every batch:

* hashtag summary: first hashtags of trends posts, the batch's 50 largest counts;
* keyword summary: non-stop-word tokens of trends posts, the batch's 50 largest;
* author sample: screen names of the batch's first 50 people posts by ``seq``;
* watched words: occurrences of the watched words in people posts, uncapped.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwell.functions.stopwords import STOP_WORDS
from trendwell.functions.text import WATCH_WORDS, not_stop_word, token_array
from trendwell.functions.timecols import BATCH_SECONDS, utc_date
from trendwell.operators.summaries import count_per_batch, first_n_per_batch, top_k_per_batch, top_k_per_group
from trendwell.operators.tokens import keyword_tokens, watch_tokens
from trendwell.plans.landing import landed_messages
from trendwell.sources import messages as M
from trendwell.sources.stored import with_batch_date, write_partitioned
from trendwell.sources.tables import read_messages


def hashtag_summary(messages: DataFrame, k: int | None = 50, min_chars: int = 4) -> DataFrame:
    """``hashtag, batch_ts, total`` from a message log."""
    counts = count_per_batch(M.hashtag_posts(messages, min_chars=min_chars), "hashtag")
    return top_k_per_batch(counts, "hashtag", k).select("hashtag", "batch_ts", "total")


def keyword_summary(messages: DataFrame, k: int | None = 50, stop_words: Iterable[str] = STOP_WORDS) -> DataFrame:
    """``keyword, batch_ts, total`` from a message log."""
    texts = M.text_posts(messages, M.TRENDS_TOPIC)
    counts = count_per_batch(keyword_tokens(texts, ["batch_ts"], stop_words), "keyword")
    return top_k_per_batch(counts, "keyword", k).select("keyword", "batch_ts", "total")


def author_sample(messages: DataFrame, n: int | None = 50) -> DataFrame:
    """``seq, screen_name, batch_ts``: the first ``n`` qualifying posts of each batch."""
    authors = M.author_posts(messages, M.PEOPLE_TOPIC)
    return first_n_per_batch(authors, n).select("seq", "screen_name", "batch_ts")


def watch_summary(messages: DataFrame, terms: Iterable[str] = WATCH_WORDS) -> DataFrame:
    """``keyword, batch_ts, total``: watched-word occurrences per batch, uncapped."""
    texts = M.text_posts(messages, M.PEOPLE_TOPIC)
    counts = count_per_batch(watch_tokens(texts, ["batch_ts"], terms), "keyword")
    return counts.select("keyword", "batch_ts", "total")


def hashtag_batches(spark: SparkSession, root: str, k: int | None = 50) -> DataFrame:
    """The hashtag summary of every batch of the log in ``root``."""
    return hashtag_summary(read_messages(spark, root), k)


def keyword_batches(spark: SparkSession, root: str, k: int | None = 50) -> DataFrame:
    """The keyword summary of every batch of the log in ``root``."""
    return keyword_summary(read_messages(spark, root), k)


def author_batches(spark: SparkSession, root: str, n: int | None = 50) -> DataFrame:
    """The author sample of every batch of the log in ``root``."""
    return author_sample(read_messages(spark, root), n)


def watchlist_batches(spark: SparkSession, root: str, terms: Iterable[str] = WATCH_WORDS) -> DataFrame:
    """The watched-word counts of every batch of the log in ``root``."""
    return watch_summary(read_messages(spark, root), terms)


def trend_summaries_of(posts: DataFrame, k: int | None = 50, stop_words: Iterable[str] = STOP_WORDS) -> DataFrame:
    """``summary, term, batch_ts, total`` from decoded trends posts (``batch_ts, hashtag, text``).

    Each post emits its kept first hashtag and its tokens as (summary, term)
    rows of one generator, so both summaries are counted and capped together.
    """
    hashtag = F.array_compact(F.array(F.when(F.col("hashtag").isNotNull(),
                                             F.struct(F.lit("hashtag").alias("summary"), F.col("hashtag").alias("term")))))
    tokens = F.transform(F.coalesce(token_array(F.col("text")), F.array()),
                         lambda t: F.struct(F.lit("keyword").alias("summary"), t.alias("term")))
    terms = posts.select("batch_ts", F.inline(F.concat(hashtag, tokens)))
    terms = terms.where((F.col("summary") == "hashtag") | not_stop_word(F.col("term"), stop_words))
    counts = terms.groupBy("summary", "term", "batch_ts").agg(F.count(F.lit(1)).alias("total"))
    capped = top_k_per_group(counts, ["summary", "batch_ts"], [F.col("total").desc(), F.col("term").asc()], k)
    return capped.select("summary", "term", "batch_ts", "total")


def people_summaries_of(posts: DataFrame, n: int | None = 50, terms: Iterable[str] = WATCH_WORDS) -> DataFrame:
    """``summary, term, batch_ts, seq, total`` from decoded people posts (``seq, batch_ts, screen_name, text``)."""
    authors = first_n_per_batch(posts.select("seq", "batch_ts", M.zero_or_one(F.col("screen_name")).alias("screen_name")), n)
    watch = count_per_batch(watch_tokens(posts, ["batch_ts"], terms), "keyword")
    none = F.lit(None).cast("bigint")
    return authors.select(
        F.lit("author").alias("summary"), F.col("screen_name").alias("term"), "batch_ts", "seq", none.alias("total")
    ).unionByName(
        watch.select(F.lit("watch").alias("summary"), F.col("keyword").alias("term"), "batch_ts", none.alias("seq"), "total")
    )


def trend_summaries(messages: DataFrame, k: int | None = 50, stop_words: Iterable[str] = STOP_WORDS) -> DataFrame:
    """Hashtag and keyword summaries from one parse of the raw log."""
    return trend_summaries_of(M.decoded_posts(messages, M.TRENDS_TOPIC), k, stop_words)


def people_summaries(messages: DataFrame, n: int | None = 50, terms: Iterable[str] = WATCH_WORDS) -> DataFrame:
    """Author sample and watched-word counts from one parse of the raw log."""
    return people_summaries_of(M.decoded_posts(messages, M.PEOPLE_TOPIC), n, terms)


def landed_posts(posts: DataFrame, topic: str, min_chars: int = 4) -> DataFrame:
    """Rows of the typed post table (written by the landing job) in the decoded-posts layout.

    The post table already holds one row per ``seq`` and the decoded fields,
    so summaries built from it read no JSON.
    """
    first = F.get(F.col("hashtags"), 0)
    return posts.where(F.col("topic") == topic).select(
        "seq", "batch_ts", F.when(F.length(first) >= min_chars, first).alias("hashtag"), "text", "screen_name"
    )


SUMMARY_PARTITIONS = ["summary", "batch_date", "arrival_date"]


def with_partitions(rows: DataFrame) -> DataFrame:
    """Add the dates by which stored summaries are partitioned; a batch's messages arrived before it ended."""
    arrival_date = utc_date(F.col("batch_ts") - F.expr(f"INTERVAL {BATCH_SECONDS} SECONDS"))
    return with_batch_date(rows).withColumn("arrival_date", arrival_date)


def backfill_summaries(spark: SparkSession, root: str, out_dir: str, posts_path: str | None = None,
                       day: date | None = None) -> dict[str, str]:
    """Write all four summaries under ``out_dir``.

    The summaries come from the typed post table at ``posts_path`` when
    given (no JSON is read again), else from one parse of each topic's raw
    log in ``root``.  Each topic gives one table partitioned by
    ``summary, batch_date, arrival_date``; ``<table>/summary=<name>`` is one summary.
    Re-running replaces the same partitions with the same rows.  ``day`` takes only the
    messages that arrived on that UTC day.  A day holds whole batches, the last of which ends on
    the next date, so days may run in any order.
    """
    out = out_dir.rstrip("/")
    if posts_path is not None:
        posts = M.arrived_on(landed_messages(spark, posts_path), day)
        trends = trend_summaries_of(landed_posts(posts, M.TRENDS_TOPIC))
        people = people_summaries_of(landed_posts(posts, M.PEOPLE_TOPIC))
    else:
        messages = M.arrived_on(read_messages(spark, root), day)
        trends, people = trend_summaries(messages), people_summaries(messages)
    paths = {"trends": f"{out}/trend_summaries", "people": f"{out}/people_summaries"}
    for name, rows in (("trends", trends), ("people", people)):
        write_partitioned(with_partitions(rows), paths[name], SUMMARY_PARTITIONS)
    return paths
