"""Find stretches of a text that repeat themselves again and again, and cut them down to one round.

A run of period ``q`` has all its words equal to those ``q`` further on, over at least
three periods.  So it holds two equal word k-grams at that distance for every ``k`` up to that
overlap, and if ``k`` is at least ``q``, no equal one lies between them.  k-grams of growing length, each
for the periods that suit it, are therefore looked up, and only neighbouring equal ones are seeds.
A seed grows along its lag as far as the words agree; the table of how far each lag is
covered spares the other seeds of the same run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendwell.llm.passages import run_hashes, word_hashes
from trendwell.llm.work import list_column, runs_by_length

MIN_WORDS = 6
MIN_PERIODS = 4
CHUNK_CHARS = 1 << 20


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many first words of ``a`` and ``b`` are equal, compared in growing blocks."""
    done, size, n = 0, 16, min(len(a), len(b))
    while done < n:
        differ = np.flatnonzero(a[done : done + size][: n - done] != b[done : done + size][: n - done])
        if len(differ):
            return done + int(differ[0])
        done, size = done + size, 2 * size
    return n


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by start and period.

    A run has at least ``MIN_WORDS`` words and ``MIN_PERIODS`` periods, and the words beside it would break its period.
    """
    n, out = len(words), []
    size, shorter = MIN_WORDS - 1, 0
    while MIN_PERIODS * (shorter + 1) <= n:
        grams = run_hashes(words, size)
        order = np.argsort(grams, kind="stable")
        lags = np.diff(order)
        found = np.flatnonzero((lags > shorter) & (lags <= size) & (np.diff(grams[order]) == 0))
        if len(found):
            covered: dict[int, int] = {}
            at = order[found]
            by_place = np.argsort(at)
            for start, lag in zip(at[by_place].tolist(), lags[found][by_place].tolist()):
                if start < covered.get(lag, 0):
                    continue
                end = start + _agreeing(words[start:], words[start + lag :])
                start -= _agreeing(words[:start][::-1], words[: start + lag][::-1])
                covered[lag] = end
                length = end - start + lag
                if length >= max(MIN_WORDS, MIN_PERIODS * lag):
                    out.append((start, length, lag))
        # longer k-grams serve the periods that these are too short for
        shorter, size = size, (MIN_PERIODS - 1) * size
    return sorted(out, key=lambda r: (r[0], r[2]))


def collapse(text: str | None, runs: list[tuple[int, int, int]]) -> str:
    """The words of ``text``, joined by single spaces, without those after the first period of a run."""
    words = (text or "").encode().split()
    if runs:
        kept = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(words).decode()


def _run_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in runs_by_length(batch, "text", CHUNK_CHARS):
            texts = rows.column("text").to_pylist()
            # A-Z differ from a-z here: a run repeats its words as they are
            found = [find_runs(word_hashes(t, lower=False)) for t in texts]
            fields = [list_column([np.array([r[i] for r in own], dtype=np.int64) for own in found], pa.int64()) for i in range(3)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *fields, pa.array(list(map(collapse, texts, found)), pa.string())], ["doc_id", "start", "length", "period", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of every document, and its text without their repetitions.

    ``docs`` needs ``doc_id`` and ``text``.  Returns one row ``doc_id, runs, collapsed`` per input row: ``runs`` is an
    array of ``start`` (a word's number from 0), ``length`` and ``period`` in words, ``collapsed`` the words that are left,
    joined by spaces.  Null and empty texts have no runs and an empty rest.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInArrow(_run_batches, f"doc_id {kind}, start array<long>, length array<long>, period array<long>, collapsed string")
    return found.select("doc_id", F.arrays_zip("start", "length", "period").alias("runs"), "collapsed")


def _strongest(runs: Column) -> Column:
    """The run with most periods, the first of equal ones."""
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, r: F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))


def run_report(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its strongest one, and checksums of all runs and of the collapsed text.

    Returns ``doc_id, n_runs, start, length, period, exponent_milli, runs_sha256, collapsed_sha256``; documents
    without runs have nulls for the strongest.
    """
    found = periodic_runs(docs).withColumn("best", _strongest(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
