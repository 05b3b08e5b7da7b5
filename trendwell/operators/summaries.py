"""Per-batch counting and capping.

Counts group on ``(key, batch_ts)`` with map-side partial aggregation, so a
hot key is pre-aggregated in every task before the shuffle.  Per-batch caps
rank with ``row_number`` over ``batch_ts``; Spark plans the rank limit as a
``WindowGroupLimit`` on both sides of the shuffle, so at most ``k`` rows per
batch leave each task however large a batch is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_per_batch(df: DataFrame, key: str, batch: str = "batch_ts") -> DataFrame:
    """``key, batch, total``: occurrences per key and batch."""
    return df.groupBy(key, batch).agg(F.count(F.lit(1)).alias("total"))


def top_k_per_group(df: DataFrame, group: str | list[str], order: list, k: int | None, rank_col: str | None = None) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``; ``k=None`` keeps all.

    ``order`` must be a total order within a group so the kept rows are
    deterministic.  ``rank_col`` keeps the 1-based rank as a column.
    """
    if k is None and rank_col is None:
        return df
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*order)
    ranked = df.withColumn("_rank", F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col("_rank") <= k)
    if rank_col is None:
        return ranked.drop("_rank")
    return ranked.withColumnRenamed("_rank", rank_col)


def top_k_per_batch(counts: DataFrame, key: str, k: int | None = 50, batch: str = "batch_ts") -> DataFrame:
    """Each batch's ``k`` largest totals, ties broken by key in code-point order."""
    return top_k_per_group(counts, batch, [F.col("total").desc(), F.col(key).asc()], k)


def first_n_per_batch(df: DataFrame, n: int | None = 50, batch: str = "batch_ts", order: str = "seq") -> DataFrame:
    """Each batch's first ``n`` rows by ``order``."""
    return top_k_per_group(df, batch, [F.col(order).asc()], n)


def term_totals(rows: DataFrame, name: str) -> DataFrame:
    """``summary, term, batch_ts, <name>``; an author's total is the number of sampled posts."""
    return rows.groupBy("summary", "term", "batch_ts").agg(F.coalesce(F.sum("total"), F.count(F.lit(1))).alias(name))
