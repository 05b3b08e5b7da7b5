"""Trailing-period top-k reports with share and legend label.

A report reads a per-batch summary, keeps the batches of the trailing period
(a range filter on ``batch_ts`` that reaches the Parquet scan), totals per key
and keeps the ``k`` largest.  The global top-k is a ``TakeOrderedAndProject``;
shares are computed over the at most ``k`` returned rows only.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendwell.functions.timecols import report_bounds, ts_literal


def trailing_range(df: DataFrame, as_of: str | datetime, lookback: timedelta, tz: str = "UTC", col: str = "batch_ts") -> DataFrame:
    """Rows with ``lower <= col <= upper`` for the trailing period ending at ``as_of``.

    On a table partitioned by ``batch_date`` the matching dates are selected
    too, so only their partitions are read.
    """
    lower, upper = report_bounds(as_of, lookback, tz)
    rows = df.where((F.col(col) >= ts_literal(lower)) & (F.col(col) <= ts_literal(upper)))
    if "batch_date" in df.columns:
        rows = rows.where(F.col("batch_date").between(F.lit(lower.date()), F.lit(upper.date())))
    return rows


def sum_totals(df: DataFrame, key: str) -> DataFrame:
    """``key, total``: stored per-batch totals summed per key."""
    return df.groupBy(key).agg(F.sum("total").cast("bigint").alias("total"))


def count_rows(df: DataFrame, key: str) -> DataFrame:
    """``key, total``: rows per non-null key."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("total"))


def count_distinct_batches(df: DataFrame, key: str, batch: str = "batch_ts") -> DataFrame:
    """Number of distinct batch times at which each key has a row."""
    return df.select(key, batch).distinct().groupBy(key).agg(F.count(F.lit(1)).alias("total"))


def legend_label(key: Column, total: Column) -> Column:
    """``<key>:  <total>``, with two spaces."""
    return F.concat(key, F.lit(":  "), total.cast("string"))


def share_and_legend(report: DataFrame, key: str) -> DataFrame:
    """Add ``pct`` (share of the returned rows' total, unrounded) and ``legend``.

    Only for bounded reports: the share window holds every returned row.
    """
    whole = Window.partitionBy()
    return report.select(
        key,
        "total",
        (F.col("total") * F.lit(100.0) / F.sum("total").over(whole)).alias("pct"),
        legend_label(F.col(key), F.col("total")).alias("legend"),
    )


def ranked_report(totals: DataFrame, key: str, k: int | None = 10) -> DataFrame:
    """``key, total, pct, legend`` for the ``k`` largest positive totals.

    Ordered by total descending, then key in code-point order.
    """
    order = [F.col("total").desc(), F.col(key).asc()]
    top = totals.where(F.col("total") > 0).orderBy(*order)
    if k is not None:
        top = top.limit(k)
    return share_and_legend(top, key).orderBy(*order)
