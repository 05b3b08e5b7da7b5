"""Find passages that documents repeat from earlier ones, also with small changes.

Documents share seeds: hashes of short word runs, thinned so that every long
enough common run still has some.  Each seed links its documents to the first one that
holds it.  Matches with one such document are chained in order, with costs for gaps;
chains are aligned word by word, parted where the texts differ, and joined into passages.

Common phrases can give the seeds of one passage different first holders.  So documents also
share longer seeds, and around these all runs as long as the shortest passage are compared: a
passage repeated without changes is always found.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from difflib import Match, SequenceMatcher
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendwell.llm.work import broadcast_if_small, list_column, read_table, runs_by_length, staged

SEED_WORDS = 5
WINDOW = 6
GAP_COST = 0.05
MARGIN = 64
MAX_GAP = 2 * MARGIN
BAND = 128
MIN_SIMILARITY = 0.8
MIN_PASSAGE = 50
MIN_PART = 15
MAX_PAUSE = 5
MAX_BROADCAST_IDS = 2_000_000
CHUNK_CHARS = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: str | None, lower: bool = True) -> np.ndarray:
    """64-bit hashes of the words, split at ASCII white space, with A-Z lower-cased unless ``lower`` is false."""
    octets = (text or "").encode()
    words = (octets.lower() if lower else octets).split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, each made of the hashes of two shorter runs that cover it."""
    runs, done = words, 1
    while done < size and len(runs):
        step = min(done, size - done)
        runs = (runs[:-step] * _MIX ^ runs[step:]) * _MIX
        runs ^= runs >> np.uint64(29)
        done += step
    return runs


def seeds(words: np.ndarray, size: int = SEED_WORDS, window: int = WINDOW, rest: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of the word runs that are smallest among ``window`` successive ones.

    Any run of ``size + window - 1`` words that two texts share gives them a common seed.
    Where a single word is repeated over and over, only the first seed stays, and those after
    which it is repeated fewer than ``rest`` more times.  Without ``rest``, also a seed that overlaps an equal one
    goes: rounds of two to four words would match each other in every place.
    """
    runs = run_hashes(words, size)
    n = len(runs)
    if not n:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    if n > window:
        at = np.lib.stride_tricks.sliding_window_view(runs, window).argmin(axis=1) + np.arange(n - window + 1)
        at = at[np.concatenate([[True], at[1:] != at[:-1]])]
    else:
        at = np.array([runs.argmin()])
    same = (at > 0) & (runs[at - 1] == runs[at]) & (runs[np.minimum(at + rest, n - 1)] == runs[at])
    if not rest:
        for period in range(2, size):
            same |= (at >= period) & (runs[np.maximum(at - period, 0)] == runs[at])
    return runs[at[~same]], at[~same]


def runs_around(words: np.ndarray, size: int, at: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of the runs of ``size`` words that start at a place of ``at`` or up to ``window - 1`` words before.

    Runs of a single word repeated are left out.
    """
    runs = run_hashes(words, size)
    if not len(runs):
        return runs, np.empty(0, dtype=np.int64)
    near = np.unique((at[:, None] - np.arange(window)).ravel())
    near = near[(near >= 0) & (near < len(runs))]
    changes = np.concatenate([[0], np.cumsum(words[1:] != words[:-1])])
    near = near[changes[near + size - 1] > changes[near]]
    return runs[near], near


def _seed_lists(min_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Short seeds of each text, and long ones of which every run of ``min_words`` words holds one."""
    window = (min_words + 1) // 2

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in runs_by_length(batch, "text", CHUNK_CHARS):
                hashes, places, long = [], [], []
                for text in rows.column("text").to_pylist():
                    words = word_hashes(text)
                    (short, at), (wide, wide_at) = seeds(words), seeds(words, min_words - window + 1, window, window - 1)
                    hashes.append(np.concatenate([short, wide]).view(np.int64))
                    places.append(np.concatenate([at, wide_at]))
                    long.append(np.arange(len(short) + len(wide)) >= len(short))
                ids = rows.column("doc_id").take(pa.array(np.repeat(np.arange(rows.num_rows), [len(h) for h in hashes])))
                columns = [ids, pa.array(np.concatenate(hashes)), pa.array(np.concatenate(places).astype(np.int32)), pa.array(np.concatenate(long))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "seed", "pos", "long"])

    return listed


def chains(x: list[int], y: list[int]) -> list[tuple[int, int, int, int]]:
    """Chains of matches that rise in both texts: ``x`` from, to and ``y`` from, to, ends excluded.

    A match adds its words to the best earlier chain that ends before it in both texts, less a cost for
    the words skipped in either; the best such chain comes from a Fenwick tree of
    maxima over ``y``.  A match for which every earlier chain is too far away starts a new one.
    The best chains are taken first, and matches they leave over form chains of their own, so
    every match is in one chain.  Chains end where either text has more than ``MAX_GAP`` words without a match.
    """
    order = sorted(range(len(x)), key=lambda i: (x[i], -y[i]))
    ranks = {v: r for r, v in enumerate(sorted(set(y)), 1)}
    tree: list[tuple[float, int]] = [(0.0, -1)] * (len(ranks) + 1)
    before = [-1] * len(x)
    score = [0.0] * len(x)
    for i in order:
        at = GAP_COST * (x[i] + y[i])
        top, via = 0.0, -1
        r = ranks[y[i]] - 1
        while r:
            if tree[r][0] > top:
                top, via = tree[r]
            r &= r - 1
        gain = top - at
        if gain > 0:
            before[i] = via
        score[i] = SEED_WORDS + max(0.0, gain)
        entry = (score[i] + at, i)
        r = ranks[y[i]]
        while r < len(tree):
            if entry[0] > tree[r][0]:
                tree[r] = entry
            r += r & -r
    out = []
    free = [True] * len(x)
    for end in sorted(order, key=lambda i: -score[i]):
        i = end
        while i >= 0 and free[i]:
            free[i] = False
            via = before[i]
            if via < 0 or not free[via] or max(x[i] - x[via], y[i] - y[via]) > MAX_GAP + SEED_WORDS:
                out.append((x[i], x[end] + SEED_WORDS, y[i], y[end] + SEED_WORDS))
                end = via
            i = via
    return out


def _chain_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Chains of every document and source; rows arrive sorted by these, and a pair may span batches."""
    kept = None
    columns = ["doc_id", "source_id", "x0", "x1", "y0", "y1"]

    def solved(rows: pd.DataFrame) -> pd.DataFrame:
        docs, sources = rows.doc_id.to_numpy(), rows.source_id.to_numpy()
        x, y = rows.pos.tolist(), rows.source_pos.tolist()
        cuts = np.flatnonzero((docs[1:] != docs[:-1]) | (sources[1:] != sources[:-1])) + 1
        out = []
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(x)]):
            if b - a > 1:  # a single seed far from others is too short for a part
                near = sorted(x[a:b])
                out.extend(
                    (docs[a], sources[a], *c) for c in chains(x[a:b], y[a:b])
                    if c[1] - c[0] > SEED_WORDS or bisect_right(near, c[0] + MARGIN) - bisect_left(near, c[0] - MARGIN) > 1
                )
        return pd.DataFrame(out, columns=columns).astype("int64")

    for batch in batches:
        rows = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
        if rows.empty:
            continue
        last = (rows.doc_id == rows.doc_id.iloc[-1]) & (rows.source_id == rows.source_id.iloc[-1])
        kept = rows[last]
        if not last.all():
            yield solved(rows[~last])
    if kept is not None:
        yield solved(kept)


def similar_parts(blocks: list[Match]) -> list[tuple[int, int, float]]:
    """Start, end and share of aligned words of the parts that ``blocks`` of equal words make up.

    Blocks whose words are too few for the text they span part at the widest gap, until each part is similar.
    """
    out, left = [], [blocks]
    while left:
        run = left.pop()
        # a few equal words beside a part are chance
        solid = [i for i, m in enumerate(run) if m.size >= SEED_WORDS]
        if not solid:
            continue
        run = run[solid[0] : solid[-1] + 1]
        first, last = run[0], run[-1]
        share = sum(m.size for m in run) / max(last.a + last.size - first.a, last.b + last.size - first.b)
        if share >= MIN_SIMILARITY:
            out.append((first.a, last.a + last.size, share))
        else:
            gaps = [max(n.a - m.a, n.b - m.b) - m.size for m, n in zip(run, run[1:])]
            at = gaps.index(max(gaps)) + 1
            left += [run[at:], run[:at]]
    return out


def _numbered(runs: np.ndarray) -> np.ndarray:
    """Hashes that also tell a run's first place from its second, and so on."""
    order = np.argsort(runs, kind="stable")
    ordered = runs[order]
    new = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    nth = np.arange(len(runs)) - np.repeat(new, np.diff(np.append(new, len(runs))))
    out = np.empty_like(runs)
    out[order] = ordered + nth.astype(np.uint64) * _MIX
    return out


def _rising(y: np.ndarray) -> np.ndarray:
    """Indices of a longest rising part of ``y``."""
    if (np.diff(y) > 0).all():
        return np.arange(len(y))
    ends: list[int] = []
    at: list[int] = []
    before = []
    for i, v in enumerate(y.tolist()):
        r = bisect_left(ends, v)
        before.append(at[r - 1] if r else -1)
        ends[r : r + 1], at[r : r + 1] = [v], [i]
    out, i = [], at[-1]
    while i >= 0:
        out.append(i)
        i = before[i]
    return np.array(out[::-1])


def equal_blocks(a: np.ndarray, b: np.ndarray) -> list[Match]:
    """Blocks of equal words in order, ends excluded.

    Runs of ``SEED_WORDS`` words that both texts hold fix the alignment.  What lies between them is compared word by word in
    pieces of at most ``BAND`` words, so the time grows with the length of the texts.
    """
    u, v = (_numbered(run_hashes(x.view(np.uint64), SEED_WORDS)) for x in (a, b))
    _, x, y = np.intersect1d(u, v, assume_unique=True, return_indices=True)
    order = np.argsort(x)
    x, y = x[order], y[order]
    if len(x):
        kept = _rising(y)
        x, y = x[kept], y[kept]
    blocks: list[Match] = []
    done = [0, 0]
    starts = np.flatnonzero(np.concatenate([[True], (np.diff(x) != 1) | (np.diff(y) != 1)])) if len(x) else np.empty(0, dtype=np.int64)
    ends = np.append(starts[1:], len(x)) - 1
    for i, j, size in [*zip(x[starts].tolist(), y[starts].tolist(), (x[ends] - x[starts] + SEED_WORDS).tolist()), (len(a), len(b), 0)]:
        if i < done[0] or j < done[1]:
            over = max(done[0] - i, done[1] - j)
            i, j, size = i + over, j + over, size - over
            if size <= 0:
                continue
        pieces = max(1, -(-max(i - done[0], j - done[1]) // BAND))
        cuts = [(done[0] + (i - done[0]) * k // pieces, done[1] + (j - done[1]) * k // pieces) for k in range(pieces + 1)]
        for (p, q), (r, s) in zip(cuts, cuts[1:]):
            if r > p and s > q:
                between = SequenceMatcher(None, a[p:r].tolist(), b[q:s].tolist(), autojunk=False).get_matching_blocks()
                blocks += [Match(p + m.a, q + m.b, m.size) for m in between if m.size]
        if size:
            blocks.append(Match(i, j, size))
        done = [i + size, j + size]
    return blocks


def align(a: np.ndarray, b: np.ndarray, left: tuple[int, int], right: tuple[int, int]) -> list[tuple[int, int, float]]:
    """Parts of ``a`` that align with ``b``: start, end and the share of words that align.

    ``a`` and ``b`` hold the chained parts with ``left`` and ``right`` further words around them, by
    which the chain grows as long as they are similar.
    """
    more = [0, 0]
    for side, (n, m) in enumerate((left, right)):
        u, v = (a[:n][::-1], b[:m][::-1]) if side == 0 else (a[len(a) - n :], b[len(b) - m :])
        n = min(n, m)
        gained = np.cumsum(np.where(u[:n] == v[:n], 1 - MIN_SIMILARITY, -MIN_SIMILARITY))
        more[side] = int(gained.argmax()) + 1 if n and gained.max() > 0 else 0
    start = left[0] - more[0]
    a = a[start : len(a) - right[0] + more[1]]
    b = b[left[1] - more[0] : len(b) - right[1] + more[1]]
    share = float((a == b).mean()) if len(a) == len(b) else 0.0
    if share >= MIN_SIMILARITY:
        return [(start, start + len(a), share)]
    return [(start + s, start + e, share) for s, e, share in similar_parts(equal_blocks(a, b))]


@F.pandas_udf(T.ArrayType(T.LongType()))
def _cut_words(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    return pd.Series([word_hashes(t)[max(0, s - MARGIN) : e + MARGIN].view(np.int64) for t, s, e in zip(texts, starts, ends)])


@F.pandas_udf(T.ArrayType(T.StructType().add("a", T.LongType()).add("b", T.LongType()).add("similarity", T.DoubleType())))
def _align(a: pd.Series, b: pd.Series, x0: pd.Series, x1: pd.Series, y0: pd.Series, y1: pd.Series) -> pd.Series:
    out = []
    for u, v, s, e, t, f in zip(a, b, x0, x1, y0, y1):
        left = min(s, MARGIN), min(t, MARGIN)
        found = align(u, v, left, (len(u) - left[0] - (e - s), len(v) - left[1] - (f - t)))
        out.append([{"a": s - left[0] + i, "b": s - left[0] + j, "similarity": share} for i, j, share in found])
    return pd.Series(out, dtype=object)


def _run_lists(min_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """All runs of ``min_words`` words that hold one of the long seeds at ``at``."""
    window = (min_words + 1) // 2

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in runs_by_length(batch, "text", CHUNK_CHARS):
                found = [runs_around(word_hashes(t), min_words, np.array(at), window) for t, at in zip(rows.column("text").to_pylist(), rows.column("at").to_pylist())]
                lists = list_column([r.view(np.int64) for r, _ in found], pa.int64()), list_column([p for _, p in found], pa.int32())
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *lists], ["doc_id", "runs", "places"])

    return listed


def _equal_runs(docs: DataFrame, places: DataFrame, min_words: int) -> DataFrame:
    """Every run of ``min_words`` words that a document with a smaller id holds too, with the first such document.

    ``places`` (``doc_id, pos``) has the long seeds that documents share.
    """
    places = staged(places.groupBy("doc_id").agg(F.collect_list("pos").alias("at")), "shared_places")
    texts = docs.join(broadcast_if_small(places.select("doc_id"), MAX_BROADCAST_IDS), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    runs = texts.join(places, "doc_id").select("doc_id", "text", "at").mapInArrow(_run_lists(min_words), "doc_id long, runs array<long>, places array<int>")
    runs = staged(runs.select("doc_id", F.inline(F.arrays_zip("runs", "places"))).toDF("doc_id", "run", "a"), "runs")
    first = runs.groupBy("run").agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last")).where("source_id < last").drop("last")
    met = runs.join(first, "run").where("doc_id > source_id")
    return met.select("doc_id", "source_id", F.col("a").cast("long").alias("a"), (F.col("a") + min_words).cast("long").alias("b"), F.lit(1.0).alias("similarity"))


def _copies(docs: DataFrame) -> DataFrame:
    """``doc_id, source_id`` of every document whose whole text an earlier one has, with the first such document."""
    keys = docs.where("text IS NOT NULL").select(F.col("doc_id").cast("long"), F.md5("text").alias("key"))
    first = keys.groupBy("key").agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last")).where("source_id < last").drop("last")
    return keys.join(first, "key").where("doc_id > source_id").groupBy("doc_id").agg(F.min("source_id").alias("source_id"))


def repeated_passages(docs: DataFrame, min_words: int = MIN_PASSAGE) -> DataFrame:
    """Passages of at least ``min_words`` words that a document repeats from documents with a smaller id.

    ``docs`` needs ``doc_id`` (long) and ``text``.  Returns ``doc_id, start_word, end_word`` (excluded),
    ``source_ids`` and ``similarity``, the smallest share of aligned words among the parts.  The first
    document with a passage is only named as a source, and a copy of a whole document is one passage from
    the first that has the text.  Elsewhere one word repeated over and over is no passage of its
    own.  Null, empty and short texts hold no passages;
    rows without an id take no part, and rows that share an id do not repeat each other.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    copies = staged(_copies(docs), "copies")
    known = broadcast_if_small(copies, MAX_BROADCAST_IDS)
    whole = docs.join(known, "doc_id").dropDuplicates(["doc_id"]).select(
        "doc_id", F.lit(0).cast("long").alias("start_word"), F.regexp_count("text", F.lit(r"[^ \t\n\x0B\f\r]+")).cast("long").alias("end_word"),
        F.array("source_id").alias("source_ids"), F.lit(1.0).alias("similarity"),
    )
    parts = _repeated_parts(docs.join(known, "doc_id", "left_anti"), min_words)
    return parts.unionByName(whole.where(F.col("end_word") >= min_words))


def _repeated_parts(docs: DataFrame, min_words: int) -> DataFrame:
    """Passages of documents that are no whole copies."""
    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_seed_lists(min_words), "doc_id long, seed long, pos int, long boolean")
    found = staged(found, "seeds")
    shared = found.groupBy("seed").agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last")).where("source_id < last").drop("last")
    hits = staged(found.join(shared, "seed"), "shared_seeds")
    equal = _equal_runs(docs, hits.where("long").select("doc_id", "pos"), min_words)
    hits = hits.where("NOT long")
    origins = hits.where("doc_id = source_id").groupBy("seed").agg(F.min("pos").alias("source_pos"))
    matches = hits.where("doc_id > source_id").join(origins, "seed").select("doc_id", "source_id", "pos", "source_pos")
    parts = matches.repartition("doc_id", "source_id").sortWithinPartitions("doc_id", "source_id")
    parts = staged(parts.mapInPandas(_chain_batches, "doc_id long, source_id long, x0 long, x1 long, y0 long, y1 long"), "chains")

    spans = parts.select("doc_id", F.col("x0").alias("a"), F.col("x1").alias("b")).union(parts.select("source_id", "y0", "y1")).distinct()
    owners = staged(spans.select("doc_id").distinct(), "owners")
    texts = docs.join(broadcast_if_small(owners, MAX_BROADCAST_IDS), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    words = staged(spans.join(texts, "doc_id").select("doc_id", "a", "b", _cut_words("text", "a", "b").alias("words")), "span_words")
    own = words.select("doc_id", F.col("a").alias("x0"), F.col("b").alias("x1"), F.col("words").alias("own"))
    other = words.select(F.col("doc_id").alias("source_id"), F.col("a").alias("y0"), F.col("b").alias("y1"), F.col("words").alias("other"))
    aligned = parts.join(own, ["doc_id", "x0", "x1"]).join(other, ["source_id", "y0", "y1"])
    aligned = aligned.select("doc_id", "source_id", F.inline(_align("own", "other", "x0", "x1", "y0", "y1")))
    aligned = staged(aligned.where(F.col("b") - F.col("a") >= MIN_PART).unionByName(equal), "aligned")

    # parts that meet or nearly meet form one passage, whichever sources they come from
    order = Window.partitionBy("doc_id").orderBy("a", "b", "source_id")
    reached = F.max("b").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(reached.isNull() | (F.col("a") > reached + MAX_PAUSE), 1).otherwise(0)
    joined = aligned.withColumn("new", starts).withColumn("passage", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        joined.groupBy("doc_id", "passage")
        .agg(F.min("a").alias("start_word"), F.max("b").alias("end_word"), F.sort_array(F.collect_set("source_id")).alias("source_ids"), F.min("similarity").alias("similarity"))
        .where(F.col("end_word") - F.col("start_word") >= min_words)
        .drop("passage")
    )


def cut(text: str | None, starts: list[int] | None, ends: list[int] | None) -> str | None:
    """``text`` without the words from each start to its end, and the white space that follows them."""
    if text is None or starts is None:
        return text
    at = [m.start() for m in re.finditer(r"[^ \t\n\v\f\r]+", text)] + [len(text)]
    kept, done = [], 0
    for s, e in sorted(zip(starts, ends)):
        kept.append(text[done : at[s]])
        done = at[e]
    return "".join([*kept, text[done:]])


@F.pandas_udf(T.StringType())
def _cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    return pd.Series(list(map(cut, texts, starts, ends)), dtype=object)


def without_repeats(docs: DataFrame, min_words: int = MIN_PASSAGE) -> DataFrame:
    """``docs`` with repeated passages cut from all but the first document that holds them.

    Documents left without words go; ``n_chars``, if there, follows the new text.
    """
    found = repeated_passages(docs, min_words).groupBy("doc_id").agg(F.collect_list("start_word").alias("starts"), F.collect_list("end_word").alias("ends"))
    found = staged(found.select(F.col("doc_id").alias("id"), F.struct("starts", "ends").alias("cuts")), "cuts")
    # a row is kept whole beside its cuts, so its columns may have any names
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    met = F.col("doc.doc_id") == F.col("id")
    text = _cut("doc.text", "cuts.starts", "cuts.ends").alias("text")
    changed = rows.join(found, met).select("doc", text).where(F.col("text").rlike(r"[^ \t\n\x0B\f\r]"))
    new = {"text": F.col("text"), "n_chars": F.length("text")}
    changed = changed.select(*(new[c].cast(docs.schema[c].dataType).alias(c) if c in new else F.col("doc")[c].alias(c) for c in docs.columns))
    return rows.join(found, met, "left_anti").select("doc.*").unionByName(changed)


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of all documents that repeat earlier ones."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
