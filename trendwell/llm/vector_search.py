"""Exact search for the vectors with the largest inner products.

Vectors are grouped into buckets of similar length.  A first look at one block of
the longest vectors gives every query a score that its k best must reach.
Against a bucket, that score is a cosine threshold: buckets that cannot reach it are
skipped, a high threshold lets single coordinates rule out vectors, a low one only
short vectors.  What remains is verified by its product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendwell.llm.work import read_table, staged

BLOCK_ROWS = 4096
LENGTH_RATIO = 1.05
COORDINATE_COSINE = 0.8
SCALE = 256
_SLACK = 1e-9


def usable(vector: Column) -> Column:
    """True for vectors without nulls and non-finite components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of integers; shorter vectors count as if zeros followed."""
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products of all rows of ``a`` and ``b``, in floating point where that is exact."""
    bound = float(np.abs(a.astype(float)).max(initial=0)) * float(np.abs(b.astype(float)).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if bound < 2**53 else a @ b.T


def best_of_block(queries: pd.DataFrame, block: pd.DataFrame, k: int) -> pd.DataFrame:
    """Up to ``k`` best rows of ``block`` for each query that can still reach the query's ``floor``."""
    width = max(queries.v.map(len).max(), block.v.map(len).max())
    block = block.sort_values("length", ascending=False)
    rows, ids, lengths = _matrix(block.v, width), block.vec_id.to_numpy(), block.length.to_numpy()
    asked, floors = _matrix(queries.v, width), queries.floor.fillna(-np.inf).to_numpy()
    own, norms = queries.vec_id.to_numpy(), queries.length.to_numpy()
    reach = norms * lengths[0]
    cosine = np.where(reach > 0, floors / np.where(reach > 0, reach, 1), np.where(floors > 0, 2.0, -1.0))
    out = []

    def keep(query: int, among: np.ndarray, scores: np.ndarray) -> None:
        good = (scores >= floors[query]) & (ids[among] != own[query])
        among, scores = among[good], scores[good]
        if len(scores) > k:
            good = scores >= np.partition(scores, -k)[-k]
            among, scores = among[good], scores[good]
        order = np.lexsort((ids[among], -scores))[:k]
        out.extend((own[query], v, s) for v, s in zip(ids[among][order], scores[order]))

    by_coordinate = (cosine >= COORDINATE_COSINE) & (cosine <= 1 + _SLACK)
    if by_coordinate.any():
        unit = rows / np.maximum(lengths, 1e-300)[:, None]
    for q in np.flatnonzero(by_coordinate):
        direction = asked[q] / norms[q]
        f = int(np.abs(direction).argmax())
        slack = np.sqrt(max(0.0, (1 - direction[f] ** 2) * (1 - min(cosine[q], 1.0) ** 2))) + _SLACK
        # a unit vector within the threshold of the query has its coordinate f in this range
        low = direction[f] * cosine[q] - slack if direction[f] > 0 else -1.0 - _SLACK
        high = direction[f] * cosine[q] + slack if direction[f] < 0 else 1.0 + _SLACK
        among = np.flatnonzero((unit[:, f] >= low) & (unit[:, f] <= high))
        keep(q, among, _products(asked[q : q + 1], rows[among])[0])
    by_length = np.flatnonzero(cosine < COORDINATE_COSINE)
    if len(by_length):
        # vectors shorter than floor / |query| cannot reach the floor
        needed = np.where(norms[by_length] > 0, floors[by_length] / np.maximum(norms[by_length], 1e-300), -np.inf) * (1 - _SLACK)
        counts = np.searchsorted(-lengths, -needed, side="right")
        scores = _products(asked[by_length], rows[: counts.max(initial=0)])
        for q, n, s in zip(by_length, counts, scores):
            keep(q, np.arange(n), s[:n])
    return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype("int64")


def _search(queries: DataFrame, rows: DataFrame, pairs: DataFrame, k: int) -> DataFrame:
    """Scores of the query blocks against the row blocks named by ``pairs`` (``q, b``)."""

    def score(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({c: pd.Series(dtype="int64") for c in ("query_id", "vec_id", "score")})
        return best_of_block(left, right, k)

    asked, among = queries.join(pairs, "q").groupBy("q", "b"), rows.join(pairs, "b").groupBy("q", "b")
    return asked.cogroup(among).applyInPandas(score, "query_id long, vec_id long, score long")


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = SCALE) -> DataFrame:
    """The ``k`` other vectors with the largest inner product for every query.

    ``vectors`` needs ``vec_id`` (long) and ``embedding`` (array of numbers); ``is_query`` selects
    the queries among them.  Components count as ``floor(scale * x)``.  Returns ``query_id,
    rank, vec_id, score``; ties go to the smaller ``vec_id``.  Vectors that are null or hold a
    null or non-finite component take no part; missing closing components count as zero.
    """
    parts = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"), F.coalesce(is_query, F.lit(False)).alias("asked")
    )
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    parts = parts.withColumn("length", length).withColumn("bucket", F.coalesce(F.floor(F.log("length") / F.log(F.lit(LENGTH_RATIO))), F.lit(-1)))
    parts = staged(parts, "vectors")
    sizes = parts.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("pieces"))
    piece = F.pmod(F.xxhash64("vec_id"), F.col("pieces"))
    rows = staged(parts.join(sizes, "bucket").select("vec_id", "v", "length", F.concat_ws("/", "bucket", piece).alias("b")), "blocks")
    blocks = staged(rows.groupBy("b").agg(F.max("length").alias("longest")), "lengths")
    asked = parts.where("asked")
    groups = max(1, -(-asked.count() // BLOCK_ROWS))
    asked = asked.select("vec_id", "v", "length", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).alias("q"))

    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("q")
    first = blocks.orderBy(F.desc("longest"), "b").limit(1).select("b", every)
    seen = _search(asked.withColumn("floor", F.lit(None).cast("double")), rows, first, k)
    floors = seen.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("floor"))
    asked = staged(asked.join(floors, F.col("vec_id") == F.col("query_id"), "left").drop("query_id"), "queries")

    needed = asked.groupBy("q").agg(F.min(F.when(F.col("length") > 0, F.col("floor") / F.col("length"))).alias("needed"), F.count_if(F.col("floor").isNull() | (F.col("length") == 0)).alias("open"))
    pairs = blocks.select("b", "longest", every).join(needed, "q").where((F.col("open") > 0) | (F.col("longest") >= F.col("needed") * (1 - _SLACK))).select("q", "b")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = _search(asked, rows, pairs, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return top_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
