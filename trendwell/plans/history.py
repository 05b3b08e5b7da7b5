"""Jobs over stored per-batch summaries: reports, migration, merge, audits and series.

The stored tables hold at most 50 rows per 30-second batch (6 for watched
words) and may repeat a whole batch that a retry appended twice.  Reports
treat repeated ``(key, hora)`` rows as one, except in the author sample, where
repeated names are genuine posts.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendwell.functions.timecols import MICROS_PER_SECOND, hour_ceil, hour_start, utc_date
from trendwell.operators.reports import (
    count_distinct_batches,
    count_rows,
    ranked_report,
    sum_totals,
    trailing_range,
)
from trendwell.operators.summaries import top_k_per_group
from trendwell.plans.backfill import trend_summaries
from trendwell.session import work_root
from trendwell.sources.stored import replace_batches, write_partitioned
from trendwell.sources.tables import read_messages, read_old_summary

# Default end of the reporting period for stored history.
HISTORY_AS_OF = "2026-02-26 14:00:00"

HOUR = timedelta(hours=1)
TWELVE_HOURS = timedelta(hours=12)

# Each old table: its key column, the name its key takes in reports, whether
# repeated (key, hora) rows are retry copies, and the most rows one batch may hold.
OLD_TABLES = {
    "stored_hashtag_counts": ("hashtag", "hashtag", True, 50),
    "stored_keyword_counts": ("keywords", "keyword", True, 50),
    "stored_author_rows": ("screenname", "screen_name", False, 50),
    "stored_watch_counts": ("keyword", "keyword", True, 6),
}
SUMMARY_OF_TABLE = {
    "stored_hashtag_counts": "hashtag",
    "stored_keyword_counts": "keyword",
    "stored_author_rows": "author",
    "stored_watch_counts": "watch",
}


def stored_counts(spark: SparkSession, root: str, table: str) -> DataFrame:
    """An old count table as ``<key>, batch_ts, total``, retry copies removed."""
    column, key, _, _ = OLD_TABLES[table]
    df = read_old_summary(spark, root, table)
    return df.select(F.col(column).alias(key), F.col("hora").alias("batch_ts"), "total").distinct()


def stored_authors(spark: SparkSession, root: str) -> DataFrame:
    """The old author sample as ``screen_name, batch_ts``, every row kept."""
    df = read_old_summary(spark, root, "stored_author_rows")
    return df.select(F.col("screenname").alias("screen_name"), F.col("hora").alias("batch_ts"))


# Reports over stored history --------------------------------------------------------------


def trending_report(summary: DataFrame, key: str, as_of=HISTORY_AS_OF, tz: str = "UTC", lookback: timedelta = HOUR,
                    k: int | None = 10) -> DataFrame:
    """The ``k`` keys with the largest summed per-batch totals over the trailing period.

    ``summary`` has ``<key>, batch_ts, total`` with one row per key and batch.
    """
    rows = trailing_range(summary, as_of, lookback, tz)
    return ranked_report(sum_totals(rows, key), key, k)


def author_report(sample: DataFrame, as_of=HISTORY_AS_OF, tz: str = "UTC", lookback: timedelta = TWELVE_HOURS,
                  k: int | None = 10) -> DataFrame:
    """The ``k`` screen names with the most sampled posts over the trailing period."""
    rows = trailing_range(sample, as_of, lookback, tz)
    return ranked_report(count_rows(rows, "screen_name"), "screen_name", k)


def watchlist_report(summary: DataFrame, as_of=HISTORY_AS_OF, tz: str = "UTC", lookback: timedelta = HOUR,
                     measure: str = "batches") -> DataFrame:
    """Every watched word of the trailing period, by batches containing it or by occurrences.

    ``measure='batches'`` counts the batches in which a word occurred and
    ignores the stored counts; ``measure='occurrences'`` sums them.
    """
    rows = trailing_range(summary, as_of, lookback, tz)
    totals = count_distinct_batches(rows, "keyword") if measure == "batches" else sum_totals(rows, "keyword")
    return ranked_report(totals, "keyword", None)


def report_trending_hashtags(spark: SparkSession, root: str, as_of=HISTORY_AS_OF, tz: str = "UTC", k: int = 10) -> DataFrame:
    """Ten hashtags with the largest summed per-batch counts over the trailing hour."""
    return trending_report(stored_counts(spark, root, "stored_hashtag_counts"), "hashtag", as_of, tz, HOUR, k)


def report_trending_keywords(spark: SparkSession, root: str, as_of=HISTORY_AS_OF, tz: str = "UTC", k: int = 10) -> DataFrame:
    """Ten keywords with the largest summed per-batch counts over the trailing hour."""
    return trending_report(stored_counts(spark, root, "stored_keyword_counts"), "keyword", as_of, tz, HOUR, k)


def report_top_authors(spark: SparkSession, root: str, as_of=HISTORY_AS_OF, tz: str = "UTC", k: int = 10) -> DataFrame:
    """Ten screen names with the most stored post rows over the trailing 12 hours."""
    return author_report(stored_authors(spark, root), as_of, tz, TWELVE_HOURS, k)


def report_watchlist(spark: SparkSession, root: str, as_of=HISTORY_AS_OF, tz: str = "UTC") -> DataFrame:
    """Per watched word, the number of batches of the trailing hour in which it occurred."""
    return watchlist_report(stored_counts(spark, root, "stored_watch_counts"), as_of, tz, HOUR, "batches")


def report_watchlist_occurrences(spark: SparkSession, root: str, as_of=HISTORY_AS_OF, tz: str = "UTC") -> DataFrame:
    """Per watched word, its summed occurrences over the trailing hour."""
    return watchlist_report(stored_counts(spark, root, "stored_watch_counts"), as_of, tz, HOUR, "occurrences")


# Migration and merge ----------------------------------------------------------------------

MIGRATED_COLUMNS = ["summary", "term", "batch_ts", "batch_date", "total"]


def migrated_summaries(spark: SparkSession, root: str) -> DataFrame:
    """The four old tables in one layout: ``summary, term, batch_ts, batch_date, total``."""
    parts = []
    for table, summary in SUMMARY_OF_TABLE.items():
        if table == "stored_author_rows":
            rows = stored_authors(spark, root).select(
                F.lit(summary).alias("summary"), F.col("screen_name").alias("term"), "batch_ts",
                F.lit(None).cast("bigint").alias("total"),
            )
        else:
            key = OLD_TABLES[table][1]
            rows = stored_counts(spark, root, table).select(
                F.lit(summary).alias("summary"), F.col(key).alias("term"), "batch_ts", "total"
            )
        parts.append(rows)
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.withColumn("batch_date", utc_date(F.col("batch_ts"))).select(*MIGRATED_COLUMNS)


def migrate_stored_summaries(spark: SparkSession, root: str) -> DataFrame:
    """The four old summary tables of ``root`` in the new layout, retry copies removed."""
    return migrated_summaries(spark, root)


def write_migrated(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Write one new table per summary under ``out_dir``, partitioned by ``batch_date``.

    The old tables are only read.  Dynamic partition overwrite makes a second
    run produce the same tables.
    """
    migrated = migrated_summaries(spark, root)
    paths = {}
    for summary in SUMMARY_OF_TABLE.values():
        path = f"{out_dir.rstrip('/')}/{summary}"
        rows = migrated.where(F.col("summary") == summary).drop("summary")
        write_partitioned(rows, path, ["batch_date"])
        paths[summary] = path
    return paths


def merge_batches(history: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Replace whole batches: new rows plus history rows of batches the new rows lack.

    Both inputs have ``summary, term, batch_ts, total``.  A batch present in
    both keeps only its new rows.  Merging the result again with the same new
    rows returns it unchanged.  Both sides meet in one shuffle on
    ``(summary, batch_ts)``, whose groups hold one batch each (at most the
    batch's capped rows from either side), so the new rows are computed once.
    """
    both = new_rows.withColumn("_new", F.lit(True)).unionByName(history.select(*new_rows.columns).withColumn("_new", F.lit(False)))
    batch = Window.partitionBy("summary", "batch_ts")
    marked = both.withColumn("_batch_is_new", F.max("_new").over(batch))
    return marked.where(F.col("_new") | ~F.col("_batch_is_new")).select(*new_rows.columns)


def merge_trend_history(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """Stored hashtag and keyword batches upserted with batches recomputed from the log."""
    new_rows = trend_summaries(read_messages(spark, root), k)
    history = (
        stored_counts(spark, root, "stored_hashtag_counts").select(F.lit("hashtag").alias("summary"), F.col("hashtag").alias("term"), "batch_ts", "total")
        .unionByName(
            stored_counts(spark, root, "stored_keyword_counts").select(F.lit("keyword").alias("summary"), F.col("keyword").alias("term"), "batch_ts", "total")
        )
    )
    return merge_batches(history, new_rows)


def upsert_trend_history(spark: SparkSession, root: str, migrated_dir: str, k: int = 50) -> None:
    """Replace, in the migrated hashtag and keyword tables, every batch recomputed from the log.

    Other stored batches stay as they are; running it twice gives the same tables.
    """
    work_root(spark)
    new_rows = trend_summaries(read_messages(spark, root), k).checkpoint()
    for summary in ("hashtag", "keyword"):
        rows = new_rows.where(F.col("summary") == summary).select("term", "batch_ts", "total")
        replace_batches(spark, f"{migrated_dir.rstrip('/')}/{summary}", rows)


# Audits ------------------------------------------------------------------------------------


def _table_batches(spark: SparkSession, root: str) -> DataFrame:
    """``table_name, hora, term`` for every row of the four old tables."""
    parts = []
    for table, (column, _, _, _) in OLD_TABLES.items():
        df = read_old_summary(spark, root, table)
        parts.append(df.select(F.lit(table).alias("table_name"), "hora", F.col(column).alias("term")))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union


def batch_gaps(times: DataFrame, step_seconds: int = 30) -> DataFrame:
    """``table_name, gap_start, gap_end, missing_seconds`` between consecutive distinct times.

    Consecutive times are found within each UTC day (a bounded group of at
    most one day of batches); the gap across midnight pairs a day's first time
    with the last time of the previous day that has any, found over one row
    per day.
    """
    distinct = times.select("table_name", "hora").distinct().withColumn("day", utc_date(F.col("hora")))
    within = distinct.withColumn(
        "prev", F.lag("hora").over(Window.partitionBy("table_name", "day").orderBy("hora"))
    ).where(F.col("prev").isNotNull())
    days = distinct.groupBy("table_name", "day").agg(F.min("hora").alias("first"), F.max("hora").alias("last"))
    across = days.withColumn(
        "prev", F.lag("last").over(Window.partitionBy("table_name").orderBy("day"))
    ).where(F.col("prev").isNotNull()).select("table_name", "prev", F.col("first").alias("hora"))
    pairs = within.select("table_name", "prev", "hora").unionByName(across)
    seconds = (F.unix_micros("hora") - F.unix_micros("prev")) / F.lit(MICROS_PER_SECOND)
    gaps = pairs.select(
        "table_name", F.col("prev").alias("gap_start"), F.col("hora").alias("gap_end"),
        (F.expr(f"(unix_micros(hora) - unix_micros(prev)) div {MICROS_PER_SECOND}") - step_seconds).alias("missing_seconds"),
        seconds.alias("_seconds"),
    )
    return gaps.where(F.col("_seconds") > step_seconds).drop("_seconds")


def batch_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Spans without any stored batch in each old summary table of ``root``."""
    return batch_gaps(_table_batches(spark, root))


def batch_cap_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stored batches with too many rows or with a key stored twice."""
    rows = _table_batches(spark, root)
    per_term = rows.groupBy("table_name", "hora", "term").agg(F.count(F.lit(1)).alias("n"))
    per_batch = per_term.groupBy("table_name", "hora").agg(
        F.sum("n").cast("bigint").alias("row_count"), F.count("term").alias("distinct_terms")
    )
    limit = F.when(F.col("table_name") == "stored_watch_counts", 6).otherwise(50)
    repeated = (F.col("table_name") != "stored_author_rows") & (F.col("row_count") > F.col("distinct_terms"))
    return per_batch.where((F.col("row_count") > limit) | repeated)


# Daily digest ---------------------------------------------------------------------------------


def daily_trend_digest(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """``day, report, rank, term, total``: the top ten hashtags, keywords and authors of each day."""
    day = utc_date(F.col("batch_ts")).alias("day")
    hashtags = stored_counts(spark, root, "stored_hashtag_counts").groupBy(day, F.col("hashtag").alias("term")).agg(
        F.sum("total").cast("bigint").alias("total")).withColumn("report", F.lit("hashtag"))
    keywords = stored_counts(spark, root, "stored_keyword_counts").groupBy(day, F.col("keyword").alias("term")).agg(
        F.sum("total").cast("bigint").alias("total")).withColumn("report", F.lit("keyword"))
    authors = stored_authors(spark, root).where(F.col("screen_name").isNotNull()).groupBy(
        day, F.col("screen_name").alias("term")).agg(F.count(F.lit(1)).alias("total")).withColumn("report", F.lit("author"))
    totals = hashtags.unionByName(keywords).unionByName(authors)
    ranked = top_k_per_group(totals, ["day", "report"], [F.col("total").desc(), F.col("term").asc()], k, rank_col="rank")
    return ranked.select("day", "report", F.col("rank").cast("int").alias("rank"), "term", "total")


# Hourly series ----------------------------------------------------------------------------


def hourly_series(totals_per_batch: DataFrame, key: str, lookback: timedelta, k: int | None, measure: str = "sum") -> DataFrame:
    """``as_of, rank, <key>, total, pct`` for every whole hour covered by the data.

    The report for hour ``h`` covers batches in ``[h - lookback, h]``.  Rows
    are first reduced per (first covering hour, last covering hour, key), so
    each reduced row fans out only to the at most ``lookback`` + 1 report
    hours it belongs to; the per-hour top-k is then limited before the shuffle.
    ``measure`` is 'sum' (of ``total``), 'rows' (non-null keys) or 'batches'
    (distinct batch times).
    """
    ts = F.col("batch_ts")
    lookback_us = lookback // timedelta(microseconds=1)
    first = hour_ceil(ts).alias("first_hour")
    last = hour_start(F.timestamp_micros(F.unix_micros(ts) + F.lit(lookback_us))).alias("last_hour")
    if measure == "sum":
        reduced = totals_per_batch.groupBy(first, last, key).agg(F.sum("total").alias("total"))
    elif measure == "rows":
        reduced = totals_per_batch.where(F.col(key).isNotNull()).groupBy(first, last, key).agg(F.count(F.lit(1)).alias("total"))
    else:
        reduced = totals_per_batch.select(key, "batch_ts").distinct().groupBy(first, last, key).agg(
            F.count(F.lit(1)).alias("total"))
    hours = F.sequence(F.col("first_hour"), F.col("last_hour"), F.expr("INTERVAL 1 HOUR"))
    per_hour = reduced.select(F.explode(hours).alias("as_of"), key, "total").groupBy("as_of", key).agg(
        F.sum("total").cast("bigint").alias("total")
    )
    ranked = top_k_per_group(per_hour, "as_of", [F.col("total").desc(), F.col(key).asc()], k, rank_col="rank")
    pct = F.col("total") * F.lit(100.0) / F.sum("total").over(Window.partitionBy("as_of"))
    return ranked.select("as_of", F.col("rank").cast("int").alias("rank"), key, "total", pct.alias("pct"))


def hourly_hashtag_series(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The trending-hashtag report for every whole hour of stored history."""
    return hourly_series(stored_counts(spark, root, "stored_hashtag_counts"), "hashtag", HOUR, k)


def hourly_keyword_series(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The trending-keyword report for every whole hour of stored history."""
    return hourly_series(stored_counts(spark, root, "stored_keyword_counts"), "keyword", HOUR, k)


def hourly_author_series(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The top-author report (12-hour lookback) for every whole hour of stored history."""
    return hourly_series(stored_authors(spark, root), "screen_name", TWELVE_HOURS, k, measure="rows")


def hourly_watch_series(spark: SparkSession, root: str) -> DataFrame:
    """The watched-word report (batches containing each word) for every whole hour of stored history."""
    return hourly_series(stored_counts(spark, root, "stored_watch_counts"), "keyword", HOUR, None, measure="batches")


# Rolling leaders ----------------------------------------------------------------------------


def rolling_leaders(counts: DataFrame, key: str = "hashtag", lookback: timedelta = HOUR, blocks: int = 12) -> DataFrame:
    """``batch_ts, <key>, total, runner_up_total``: the trailing-period leader at every batch time.

    ``counts`` has one ``<key>, batch_ts, total`` row per key and batch.  The
    exact answer needs, for every batch time t, the sums of every key over
    ``[t - lookback, t]``; enumerating all (t, key) pairs costs one row per
    stored row and batch time of the following period.  Instead, time is cut
    into ``blocks`` blocks per lookback and each key gets, per block B, an
    upper bound of its sum at any t in B (its total over blocks B-n..B) and a
    lower bound (its total over blocks B-n+1..B-1, which every such window
    covers).  A key whose upper bound is below the second-largest lower bound
    of the block can be neither leader nor runner-up there, so only the
    remaining (key, block) pairs are summed exactly.  All steps are
    aggregations, per-group top-2 limits and equi-joins on the block number.
    """
    lookback_us = lookback // timedelta(microseconds=1)
    width = lookback_us // blocks
    block = F.expr(f"unix_micros(batch_ts) div {width}")
    rows = counts.select(key, "batch_ts", "total", block.alias("blk"))
    times = counts.select("batch_ts").distinct().select(F.col("batch_ts").alias("t"), block.alias("B"))
    # bounds per key and block, from per-block sums spread over the blocks they reach
    spread = rows.groupBy(key, "blk").agg(F.sum("total").alias("s")).select(
        key, "s", F.explode(F.sequence(F.lit(0), F.lit(blocks))).alias("o"), "blk"
    )
    bounds = spread.groupBy(key, (F.col("blk") + F.col("o")).alias("B")).agg(
        F.sum("s").alias("upper"),
        F.sum(F.when(F.col("o").between(1, blocks - 1), F.col("s")).otherwise(0)).alias("core"),
    )
    second = top_k_per_group(bounds, "B", [F.col("core").desc(), F.col(key).asc()], 2, rank_col="r").where(
        F.col("r") == 2
    ).select("B", F.col("core").alias("floor"))
    candidates = bounds.join(second, "B", "left").where(F.coalesce(F.col("floor"), F.lit(0)) <= F.col("upper")).select(key, "B")
    # exact sums of the candidates at every batch time of their blocks
    reach = rows.select(key, "batch_ts", "total", F.explode(F.sequence(F.col("blk"), F.col("blk") + blocks)).alias("B"))
    reach = reach.join(candidates, [key, "B"], "left_semi")
    span = F.expr(f"INTERVAL {int(lookback.total_seconds())} SECONDS")
    pairs = reach.join(times, "B").where((F.col("t") >= F.col("batch_ts")) & (F.col("t") <= F.col("batch_ts") + span))
    sums = pairs.groupBy("t", key).agg(F.sum("total").cast("bigint").alias("total"))
    top2 = top_k_per_group(sums, "t", [F.col("total").desc(), F.col(key).asc()], 2, rank_col="rank")
    leaders = top2.groupBy("t").agg(
        F.max(F.when(F.col("rank") == 1, F.col(key))).alias(key),
        F.max(F.when(F.col("rank") == 1, F.col("total"))).alias("total"),
        F.max(F.when(F.col("rank") == 2, F.col("total"))).alias("runner_up_total"),
    )
    return leaders.select(F.col("t").alias("batch_ts"), key, "total", "runner_up_total")


def rolling_hashtag_leaders(spark: SparkSession, root: str, lookback: timedelta = HOUR) -> DataFrame:
    """For every stored batch time, the hashtag leading the trailing hour and the runner-up's total."""
    return rolling_leaders(stored_counts(spark, root, "stored_hashtag_counts"), "hashtag", lookback)


# Trend episodes -----------------------------------------------------------------------------


def episodes(series: DataFrame, key: str = "hashtag") -> DataFrame:
    """Unbroken runs of hours in an hourly top-k series (``as_of, rank, <key>, total``).

    Within a run, the hour less the row's place among the key's hours stays the same.
    """
    hour = F.expr("unix_micros(as_of) div 3600000000")
    place = F.row_number().over(Window.partitionBy(key).orderBy("as_of"))
    runs = series.select("*", (hour - place).alias("run"))
    peak = F.max_by("as_of", F.struct(F.col("total"), -F.unix_micros("as_of")))
    return runs.groupBy(key, "run").agg(
        F.min("as_of").alias("first_hour"), F.max("as_of").alias("last_hour"), F.count(F.lit(1)).alias("hours"),
        F.min("rank").alias("best_rank"), F.max("total").alias("peak_total"), peak.alias("peak_hour"),
    ).drop("run")


def trend_episodes(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """How long each hashtag stayed in the trending top ten, and when it peaked, over all history."""
    merged = merge_trend_history(spark, root).where(F.col("summary") == "hashtag").withColumnRenamed("term", "hashtag")
    return episodes(hourly_series(merged, "hashtag", HOUR, k))
