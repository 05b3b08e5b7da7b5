"""Judge text quality by the perplexity of a character n-gram model.

Interpolated modified Kneser-Ney models are trained on trusted documents.  Their
table covers every n-gram of the corpus, seen in trusted text or not, so one join of the
documents' n-grams with it gives their perplexity.  Documents outside the usual
range of their language's trusted text are rejected.

All documents are parted in two by a hash of their id, and each half is scored by a model of the other half's
trusted text.  So no document is known to the model that scores it, and the range of trusted text holds for new text too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwell.llm.work import broadcast_if_small, list_column, read_table, runs_by_length, staged

ORDER = 4
CODE_BITS = 15
HIGH_BITS = 6
CHUNK_CHARS = 1 << 20
QUANTILES = (0.005, 0.995)
#: A language with fewer trusted documents also accepts the range of all languages.
FEW_TRUSTED = 200
MAX_BROADCAST_IDS = 2_000_000
MAX_BROADCAST_NGRAMS = 4_000_000
MAX_BROADCAST_LANGUAGES = 10_000


def ngram_keys(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Two numbers for each character with the three before it: the lower bits of the code points, and the upper ones.

    The upper bits are 0 in most scripts; Hangul, many ideographs and emoji have some.
    """
    codes = np.frombuffer((text or "").encode("utf-32-le"), dtype="<u4").astype(np.int64)
    codes = np.concatenate([np.zeros(ORDER - 1, dtype=np.int64), codes])
    n = len(codes) - ORDER + 1
    keys, high = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int32)
    upper = (codes >> CODE_BITS).astype(np.int32)
    codes &= (1 << CODE_BITS) - 1
    for i in range(ORDER):
        keys = keys << CODE_BITS | codes[i : i + n]
    if upper.any():
        for i in range(ORDER):
            high = high << HIGH_BITS | upper[i : i + n]
    return keys, high


def distinct_ngrams(keys: np.ndarray, high: np.ndarray, weight: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different n-grams and how often each occurs, or the sum of its weights."""
    if weight is None and not high.any():
        keys, n = np.unique(keys, return_counts=True)
        return keys, np.zeros(len(keys), dtype=np.int32), n
    keys, which = np.unique(keys, return_inverse=True)
    if high.any():
        highs, part = np.unique(high, return_inverse=True)
        both, which = np.unique(which * len(highs) + part, return_inverse=True)
        keys, high = keys[both // len(highs)], highs[both % len(highs)]
    else:
        high = np.zeros(len(keys), dtype=np.int32)
    return keys, high, np.bincount(which, weight, len(keys)).astype(np.int64)


def _count_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``lang, key, high, n`` of runs of texts: each half's n-grams, and how often the other half's trusted texts hold them.

    ``lang`` names the model: the half it scores, and the language.
    """
    for batch in batches:
        for (half, lang), group in batch.groupby(["half", "lang"], dropna=False):
            chars = group.text.str.len().fillna(0).cumsum() // CHUNK_CHARS
            for _, run in group.groupby(chars):
                keys, high = (np.concatenate(k) for k in zip(*map(ngram_keys, run.text)))
                trusted = run.trusted.any()
                weight = np.repeat(run.trusted.to_numpy(dtype=float), run.text.str.len().fillna(0).astype(int)) if trusted else None
                keys, high, n = distinct_ngrams(keys, high, weight)
                yield pd.DataFrame({"lang": f"{half} {lang}", "key": keys, "high": high, "n": 0})
                if trusted:
                    known = n > 0
                    yield pd.DataFrame({"lang": f"{1 - half} {lang}", "key": keys[known], "high": high[known], "n": n[known]})


def count_ngrams(docs: DataFrame) -> DataFrame:
    """All n-grams of ``docs`` (``half, lang, text, trusted``) with their number in the other half's trusted texts."""
    parts = docs.select("half", "lang", "text", "trusted").mapInPandas(_count_batches, "lang string, key long, high int, n long")
    return parts.groupBy("lang", "key", "high").agg(F.sum("n").alias("n"))


def _discount(n: Column) -> Column:
    return F.when(n <= 0, 0.0).when(n == 1, F.col("d1")).when(n == 2, F.col("d2")).otherwise(F.col("d3"))


def _with_discounts(table: DataFrame) -> DataFrame:
    """Add the three discounts of each language, estimated from how many n-grams occur one to four times."""
    few = table.groupBy("lang").agg(*(F.count_if(F.col("n") == i).alias(f"n{i}") for i in range(1, 5)))
    y = F.col("n1") / (F.col("n1") + 2 * F.col("n2"))
    found = [F.when((F.col(f"n{i}") > 0) & (F.col("n1") > 0), i - (i + 1) * y * F.col(f"n{i + 1}") / F.col(f"n{i}")) for i in range(1, 4)]
    usual = (0.5, 1.0, 1.5)
    few = few.select(F.col("lang").alias("l"), *(F.least(F.greatest(F.coalesce(d, F.lit(u)), F.lit(0.1)), F.lit(float(i))).alias(f"d{i}") for i, (d, u) in enumerate(zip(found, usual), 1)))
    return table.join(few, F.col("lang") == F.col("l")).drop("l")


def ngram_probabilities(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """Interpolated modified Kneser-Ney probability ``p`` of every row of ``counts`` (``lang, key, high, n``).

    Shorter n-grams count the different n-grams they end.  Where a context was never
    seen in trusted text, the shorter n-gram's probability holds.
    """
    counts = staged(counts, f"ngrams{order}")
    suffix = F.col("key").bitwiseAND(F.lit((1 << CODE_BITS * (order - 1)) - 1))
    high_suffix = F.col("high").bitwiseAND(F.lit((1 << HIGH_BITS * (order - 1)) - 1))
    if order > 1:
        shorter = ngram_probabilities(counts.groupBy("lang", suffix.alias("key"), high_suffix.alias("high")).agg(F.count_if(F.col("n") > 0).alias("n")), order - 1)
        shorter = shorter.select("lang", F.col("key").alias("suffix"), F.col("high").alias("high_suffix"), F.col("p").alias("lower"))
    else:
        shorter = counts.groupBy("lang").agg((1.0 / F.count("*")).alias("lower")).withColumn("suffix", F.lit(0).cast("long")).withColumn("high_suffix", F.lit(0))
    table = _with_discounts(counts).withColumn("context", F.shiftright("key", CODE_BITS)).withColumn("high_context", F.shiftright("high", HIGH_BITS))
    contexts = table.where("n > 0").groupBy("lang", "context", "high_context").agg(F.sum("n").alias("total"), F.sum(_discount(F.col("n"))).alias("freed"))
    table = table.withColumn("suffix", suffix).withColumn("high_suffix", high_suffix)
    table = table.join(contexts, ["lang", "context", "high_context"], "left").join(shorter, ["lang", "suffix", "high_suffix"])
    p = (F.col("n") - _discount(F.col("n"))) / F.col("total") + F.col("freed") / F.col("total") * F.col("lower")
    return table.select("lang", "key", "high", F.coalesce(p, "lower").alias("p"))


def _ngram_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's different n-grams and how often they occur."""
    for batch in batches:
        for rows in runs_by_length(batch, "text", CHUNK_CHARS):
            found = [distinct_ngrams(*ngram_keys(t)) for t in rows.column("text").to_pylist()]
            lists = (list_column(list(c), kind) for c, kind in zip(zip(*found), (pa.int64(), pa.int32(), pa.int32())))
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in ("doc_id", "lang", "trusted")), *lists], ["doc_id", "lang", "trusted", "keys", "highs", "times"])


def judge_perplexity(docs: DataFrame, trusted_ids: DataFrame, quantiles: tuple[float, float] = QUANTILES) -> DataFrame:
    """Perplexity and verdict of every document.

    ``docs`` needs ``doc_id, text, lang``, and ``trusted_ids`` a column ``doc_id``.  Returns ``doc_id, lang,
    perplexity, trusted, low, high, kept``.  A document is kept if its perplexity lies between the
    two quantiles of its language's trusted documents; a language with fewer than ``FEW_TRUSTED`` of them
    also accepts the range of all trusted documents.  Repetitive text lies below, noise above.  A document without text has no
    perplexity and is not kept; a null language is a language of its own; rows that share an id and a language are scored as one.
    """
    known = staged(trusted_ids.where("doc_id IS NOT NULL").select("doc_id", F.lit(True).alias("t")).distinct(), "trusted")
    docs = docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang")).join(broadcast_if_small(known, MAX_BROADCAST_IDS), "doc_id", "left")
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)).cast("int")
    docs = docs.select("doc_id", "text", "lang", half.alias("half"), F.coalesce("t", F.lit(False)).alias("trusted"))
    model = staged(ngram_probabilities(count_ngrams(docs)).select("lang", "key", "high", F.log("p").alias("log_p")), "model")
    docs = docs.withColumn("lang", F.concat_ws(" ", "half", "lang"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    parts = docs.select("doc_id", "lang", "trusted", "text").mapInArrow(_ngram_batches, f"doc_id {kind}, lang string, trusted boolean, keys array<long>, highs array<int>, times array<int>")
    parts = parts.select("doc_id", "lang", "trusted", F.inline(F.arrays_zip("keys", "highs", "times")))
    parts = parts.toDF("doc_id", "lang", "trusted", "key", "high", "times").join(broadcast_if_small(model, MAX_BROADCAST_NGRAMS), ["lang", "key", "high"])
    scored = parts.groupBy("doc_id", "lang", "trusted").agg(F.exp(-F.sum(F.col("times") * F.col("log_p")) / F.sum("times")).alias("perplexity"))
    empty = docs.where(F.coalesce(F.length("text"), F.lit(0)) == 0).select("doc_id", "lang", "trusted", F.lit(None).cast("double").alias("perplexity"))
    scored = staged(scored.unionByName(empty).withColumn("lang", F.substr("lang", F.lit(3))), "perplexities")

    usual = F.percentile_approx("perplexity", list(quantiles), 10_000)
    overall = scored.where("trusted").agg(usual).first()[0] or [None, None]
    limits = scored.where("trusted").groupBy("lang").agg(usual.alias("q"), F.count("perplexity").alias("known"))
    limits = broadcast_if_small(staged(limits, "limits"), MAX_BROADCAST_LANGUAGES)
    everywhere = [F.when(F.coalesce("known", F.lit(0)) < FEW_TRUSTED, F.lit(x).cast("double")) for x in overall]
    low, high = F.least(F.col("q")[0], everywhere[0]), F.greatest(F.col("q")[1], everywhere[1])
    return scored.join(limits, "lang", "left").select(
        "doc_id", "lang", "perplexity", "trusted", low.alias("low"), high.alias("high"),
        F.coalesce(F.col("perplexity").between(low, high), F.lit(False)).alias("kept"),
    )


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity verdicts on all documents, with the well-rated, harmless ones as trusted text."""
    trusted = read_table(spark, data_dir, "labels").where("quality = 1 AND toxic = 0")
    return judge_perplexity(read_table(spark, data_dir, "documents"), trusted)
