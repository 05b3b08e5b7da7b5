"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

A document's 64-bit fingerprint has a bit set where over half of its word
shingles' hashes have it set, so texts that share most shingles differ in few
bits.  Pairs within ``radius`` bits are found with ``2^(radius+1) - 1`` bit
masks built so that every such pair agrees on all bits of at least one mask
(covering locality-sensitive hashing): no pair is missed.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwell.llm.components import components
from trendwell.llm.work import read_table, staged

BITS = 64
SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned fingerprint of a text; zero for a text without words.

    A-Z are lower-cased, words are split at ASCII white space, and a text shorter
    than one shingle counts as a single shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8", count=n)
    counts = np.zeros(BITS, dtype=np.int64)
    for start in range(0, n, _CHUNK):
        octets = hashes[start : start + _CHUNK].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fp`` (the fingerprint as a signed long) of every document."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.select("doc_id", prints("text").alias("fp"))


def covering_masks(radius: int) -> list[int]:
    """Masks over 64 bits such that any ``radius`` bits are all left out by one of them.

    Bit i carries a non-zero vector of ``radius + 1`` binary digits; mask v holds the bits
    whose vector has an odd product with v.  Any ``radius`` vectors leave a non-zero v that is
    orthogonal to all of them, and its mask skips those bits.
    """
    vectors = 2 ** (radius + 1) - 1
    return [sum(1 << i for i in range(BITS) if ((i % vectors + 1) & v).bit_count() % 2) for v in range(1, vectors + 1)]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` has one row ``fp, node`` for each distinct fingerprint.  Fingerprints that
    share a table's masked bits are its candidates.  Two of them differ in at most
    ``radius`` (an even number) bits exactly if both reach a common value by flipping half
    as many of the remaining bits, so candidates are grouped by the values they reach and
    each is linked to its group's smallest node: the work stays in proportion to
    the candidates, however many share a table's bucket.
    """
    if radius % 2:
        raise ValueError("radius must be even")
    masks = covering_masks(radius)
    keys = F.array(*(F.struct(F.lit(t).alias("t"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("key")) for t, m in enumerate(masks)))
    tables = prints.select("fp", "node", F.inline(keys))
    shared = tables.groupBy("t", "key").agg(F.min("fp").alias("lo"), F.max("fp").alias("hi")).where("lo <> hi").select("t", "key")
    flips = F.array(*(
        F.array(*(F.lit(_signed(sum(1 << i for i in bits))) for n in range(radius // 2 + 1) for bits in combinations([i for i in range(BITS) if not m >> i & 1], n)))
        for m in masks
    ))
    reached = staged(
        tables.join(shared, ["t", "key"], "left_semi")
        .select("fp", "node", F.explode(flips[F.col("t")]).alias("flip"))
        .select("node", F.col("fp").bitwiseXOR(F.col("flip")).alias("value"))
        .distinct(),
        "reached",
    )
    groups = reached.groupBy("value").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub <> last")
    return reached.join(groups, "value").where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Group the documents whose fingerprints are linked by steps of at most ``radius`` bits.

    ``docs`` needs ``doc_id`` (long) and ``text``.  Returns one row ``doc_id, fp,
    component_id`` per input row, where ``component_id`` is the smallest ``doc_id`` of the
    group.  A null text counts as empty, and texts without words form one group.  Rows with
    a null ``doc_id`` take part but never name a group.
    """
    prints = staged(with_fingerprints(docs, shingle_words), "fingerprints")
    nodes = staged(prints.groupBy("fp").agg(F.min("doc_id").alias("node")), "nodes")
    found = components(near_links(nodes.where("node IS NOT NULL"), radius))
    labels = nodes.join(found, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(labels, "fp").select("doc_id", "fp", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with only the first document (smallest ``doc_id``) of each near-duplicate group."""
    extra = near_duplicates(docs, shingle_words, radius).where("doc_id <> component_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, with fingerprints as hexadecimal text."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
