"""Join documents whose sets of word shingles overlap by at least a given Jaccard similarity.

Sets that overlap so much share one of their first shingles in any common order.  With
rare shingles first these prefixes seldom meet by chance, and a pair's sizes, the places
where its prefixes meet and the spread of both sets over the hash range rule out most others before
the sets themselves are compared, once for each pair.

Two steps keep the work small without losing a link.  A set has at most ``1 - similarity`` of its
shingles to itself, so sets that have more among a part of theirs leave early.  And sets under
one prefix shingle first meet only the one that has least of its own: most copies join one group that way, and
only pairs that are still in different groups remain to be compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwell.llm.components import components
from trendwell.llm.passages import run_hashes, word_hashes
from trendwell.llm.work import broadcast_if_small, list_column, read_table, runs_by_length, staged

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Share of a set that is looked at first; it must be more than a similar set may lack.
SAMPLED_SHARE = 0.05
PARTS = 32
MAX_BROADCAST_IDS = 2_000_000
CHUNK_CHARS = 1 << 20


def shingle_set(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the different shingles; a text shorter than one shingle counts as a single one."""
    words = word_hashes(text)
    if 0 < len(words) < shingle_words:
        return run_hashes(words, len(words)) + np.uint64(len(words))
    return np.unique(run_hashes(words, shingle_words))


def _lacking(n: int, similarity: Fraction) -> int:
    """How many of its ``n`` shingles a set may have that a similar set lacks."""
    return n - ceil(n * similarity)


def _key(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes())


def _set_batches(shingle_words: int, similarity: Fraction) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Size and key of each text's set, and its smallest shingles: somewhat more than a similar set may lack."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in runs_by_length(batch, "text", CHUNK_CHARS):
                sets = [shingle_set(t, shingle_words) for t in rows.column("text").to_pylist()]
                first = [s[: _lacking(len(s), similarity) + 1 + int(SAMPLED_SHARE * len(s))].view(np.int64) for s in sets]
                keys = np.array(list(map(_key, sets)), dtype=np.uint64).view(np.int64)
                columns = [rows.column("doc_id"), pa.array(keys), pa.array([len(s) for s in sets], pa.int64()), list_column(first, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "key", "n", "first"])

    return listed


def _whole_batches(shingle_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Key, size and all shingles of each text's set, and how many of them each part of the hash range has."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in runs_by_length(batch, "text", CHUNK_CHARS):
                sets = [shingle_set(t, shingle_words) for t in rows.column("text").to_pylist()]
                keys = np.array(list(map(_key, sets)), dtype=np.uint64).view(np.int64)
                parts = [np.bincount((s // np.uint64(2**64 // PARTS)).astype(np.int64), minlength=PARTS) for s in sets]
                columns = [pa.array(keys), pa.array([len(s) for s in sets], pa.int64()), list_column([s.view(np.int64) for s in sets], pa.int64()), list_column(parts, pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, ["key", "n", "shingles", "parts"])

    return listed


def _ceil_share(n: Column, share: Fraction) -> Column:
    """``n`` times ``share``, rounded up, in whole numbers."""
    return F.floor((n * share.numerator + (share.denominator - 1)) / share.denominator)


def _may_match(similarity: Fraction) -> Column:
    """Whether sets ``a`` and ``b``, which share the shingle at ``place`` in both, can be similar.

    Tests the sizes; what can still follow the shared place, exact for the first one a pair shares;
    and what both have in each part of the hash range.
    """
    a, b = F.col("a"), F.col("b")
    needed = _ceil_share(a["n"] + b["n"], similarity / (1 + similarity))
    sizes = F.least(a["n"], b["n"]) >= _ceil_share(F.greatest(a["n"], b["n"]), similarity)
    after = F.least(a["n"] - a["place"], b["n"] - b["place"]) >= needed
    common = F.aggregate(F.zip_with(a["parts"], b["parts"], lambda x, y: F.least(x, y)), F.lit(0), lambda x, y: x + y)
    return sizes & after & (common >= needed)


def _rare_prefixes(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """``shingle, member`` for the first shingles of every set, rare ones first, if other sets have them too.

    ``member`` holds the share ``own`` of shingles that no other set has, the set's ``key, n, parts`` and the
    shingle's ``place`` in it.
    """
    rows = sets.select("key", "n", F.explode("shingles").alias("shingle"))
    common = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    ordered = rows.join(common, "shingle").groupBy("key", "n").agg(F.sort_array(F.collect_set(F.struct("sets", "shingle"))).alias("common"))
    # shingles of a single set come first of all
    alone = F.col("n") - F.size("common")
    ordered = ordered.withColumn("alone", alone).withColumn("left", F.col("n") - _ceil_share(F.col("n"), similarity) + 1 - F.col("alone")).where("left > 0")
    first = ordered.select("key", "n", "alone", F.posexplode(F.slice("common", F.lit(1), F.col("left").cast("int"))).alias("i", "x"))
    first = first.join(sets.select("key", "parts"), "key")
    return first.select(F.col("x.shingle").alias("shingle"), F.struct((F.col("alone") / F.col("n")).alias("own"), "key", "n", "parts", (F.col("alone") + F.col("i")).alias("place")).alias("member"))


def _similar(pairs: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """The pairs of keys ``a, b`` whose sets are similar."""
    own = sets.select(F.col("key").alias("a"), F.col("shingles").alias("own"))
    other = sets.select(F.col("key").alias("b"), F.col("shingles").alias("other"))
    both = F.size(F.array_intersect("own", "other"))
    enough = both * similarity.denominator >= (F.size("own") + F.size("other") - both) * similarity.numerator
    return pairs.join(own, "a").join(other, "b").where(enough).select("a", "b")


def _pair_keys(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a.key", "b.key").alias("a"), F.greatest("a.key", "b.key").alias("b")).where("a < b").distinct()


def _links(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """``key, group`` of every set that is linked to others, ``group`` being a key of the group."""
    prefixes = staged(_rare_prefixes(sets, similarity), "prefixes")
    # a text that others were copied from has the least of its own, and is closest to all of them
    hubs = prefixes.groupBy("shingle").agg(F.min("member").alias("b"))
    met = prefixes.withColumnRenamed("member", "a").join(hubs, "shingle").where(_may_match(similarity))
    near = components(_similar(staged(_pair_keys(met), "hub-pairs"), sets, similarity)).toDF("key", "group")

    # what is left are pairs in different groups: under each shingle, all sets outside its largest group meet the others
    grouped = prefixes.join(near, F.col("member.key") == F.col("key"), "left").select("shingle", "member", F.coalesce("group", "member.key").alias("group"))
    grouped = staged(grouped, "grouped")
    sizes = grouped.groupBy("shingle", "group").agg(F.count(F.lit(1)).alias("size"))
    largest = sizes.groupBy("shingle").agg(F.max(F.struct("size", "group")).alias("most"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
    few = grouped.join(largest, "shingle").where("group <> most.group").select("shingle", F.col("member").alias("a"), F.col("group").alias("group_a"))
    met = few.join(grouped.select("shingle", F.col("member").alias("b"), "group"), "shingle").where("group <> group_a").where(_may_match(similarity))
    late = _similar(staged(_pair_keys(met), "other-pairs"), sets, similarity)
    late = late.join(near.toDF("a", "group_a"), "a", "left").join(near.toDF("b", "group_b"), "b", "left")
    merged = components(late.select(F.coalesce("group_a", "a").alias("a"), F.coalesce("group_b", "b").alias("b"))).toDF("group", "merged")
    near = near.unionByName(merged.select(F.col("group").alias("key"), "group").join(near, "key", "left_anti"))
    return near.join(merged, "group", "left").select("key", F.coalesce("merged", "group").alias("group"))


def similar_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Group the documents that links of at least ``similarity`` connect.

    ``docs`` needs ``doc_id`` (long) and ``text``.  Returns one row ``doc_id, n_shingles, component_id``
    per input row, where ``component_id`` is the smallest ``doc_id`` of the group.  Null texts and
    texts without words have no shingles and no links.  Rows with a null ``doc_id`` have no links
    and no group; rows that share an id are compared one by one.
    """
    least = Fraction(str(similarity))
    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_set_batches(shingle_words, least), "doc_id long, key long, n long, first array<long>")
    found = staged(found, "sets")
    rows = found.where("n > 0 AND doc_id IS NOT NULL").select("doc_id", "key", "n", F.explode("first").alias("shingle"))
    shared = rows.groupBy("shingle").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low <> high").select("shingle")
    met = rows.join(shared, "shingle", "left_semi").groupBy("doc_id", "key", "n").agg(F.countDistinct("shingle").alias("met"))
    # the shingles looked at and not met elsewhere must be no more than a similar set may lack
    looked = F.col("n") - _ceil_share(F.col("n"), least) + 1 + F.floor(F.col("n") * SAMPLED_SHARE)
    possible = met.where(looked - F.col("met") <= F.col("n") - _ceil_share(F.col("n"), least))
    firsts = staged(possible.groupBy("key").agg(F.min("doc_id").alias("doc_id")), "possible")

    texts = docs.join(broadcast_if_small(firsts.select("doc_id"), MAX_BROADCAST_IDS), "doc_id", "left_semi").select("text")
    sets = staged(texts.mapInArrow(_whole_batches(shingle_words), "key long, n long, shingles array<long>, parts array<int>"), "whole-sets")
    links = staged(_links(sets, least), "set-groups")

    known = found.select("doc_id", "n", F.when((F.col("n") > 0) & F.col("doc_id").isNotNull(), F.col("key")).alias("key")).join(links, "key", "left")
    known = known.select("doc_id", "n", F.coalesce("group", "key").alias("group"))
    names = known.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    with_words = known.where("group IS NOT NULL").join(names, "group").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    return with_words.unionByName(known.where("group IS NULL").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id")))


def document_similarity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of all documents that share at least 80 % of their five-word shingles."""
    return similar_documents(read_table(spark, data_dir, "documents"))
