"""Spread records over weighted shards by rendezvous hashing.

Every record scores each shard with a hash of its key and the shard's number
and goes to the best one.  A further shard only takes the records that
score it highest; no record moves between the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendwell.llm.work import read_table, staged

SHARDS = 16
BLOCKS = 4096


def shard_of(key: Column, weights: list[float]) -> Column:
    """Number of the shard that ``key`` belongs to, each getting a share in proportion to its weight."""
    scores = []
    for shard, weight in enumerate(weights):
        # 52 bits of the hash as a number strictly between 0 and 1
        unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12) + 0.5) / float(1 << 52)
        scores.append(F.struct((-F.lit(float(weight)) / F.log(unit)).alias("score"), F.lit(shard).alias("shard")))
    return F.greatest(*scores)["shard"] if len(scores) > 1 else F.lit(0)


def with_slots(rows: DataFrame, key: str) -> DataFrame:
    """Add ``slot``: a gapless number from 0 within each ``shard``.

    Each shard is cut into blocks by a hash of the row; a row's slot is its rank in its
    block after the rows of all earlier blocks, so no task sorts a whole shard.
    """
    rows = staged(rows.withColumn("block", F.pmod(F.xxhash64(*rows.columns), F.lit(BLOCKS))), "sharded")
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "block").count().select("shard", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    rank = F.row_number().over(Window.partitionBy("shard", "block").orderBy(key))
    return rows.withColumn("rank", rank).join(starts, ["shard", "block"]).withColumn("slot", F.col("start") + F.col("rank") - 1).drop("block", "rank", "start")


def assign_shards(docs: DataFrame, weights: list[float], grown: list[float] | None = None) -> DataFrame:
    """Shard and slot of every document.

    ``docs`` needs ``doc_id`` and ``text``.  Returns ``doc_id, size, text_crc32, shard, slot``
    and, if ``grown`` weights are given, ``grown_shard`` under those.  ``size`` is the text's
    UTF-8 length plus one.  A null text counts as empty, repeated keys share a shard, and null
    keys are one key.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        shard_of(F.col("doc_id"), weights).alias("shard"),
        *([shard_of(F.col("doc_id"), grown).alias("grown_shard")] if grown else []),
    )
    return with_slots(rows, "doc_id")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents over 16 equal shards, with the shard each would have among 17."""
    found = assign_shards(read_table(spark, data_dir, "documents"), [1.0] * SHARDS, [1.0] * (SHARDS + 1))
    return found.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
