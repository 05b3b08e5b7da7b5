"""Quality rules for documents, judged together with the record of their host.

Every document is measured and checked against simple rules.  A host whose
documents mostly fail is rejected as a whole; hosts with few documents are
pulled towards the usual failure rate by a beta prior fitted over all hosts.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendwell.llm.work import read_table, staged

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_HOST_FAILURES = 0.5
WINDOW_WORDS = 3
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words occurring at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered, end = 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + WINDOW_WORDS - max(start, end)
            end = start + WINDOW_WORDS
    return covered


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """``MEASURES`` of one text: words, their characters, symbols, repeated lines, repeated words."""
    text = text or ""
    words = text.encode().split()
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeated_words(words),
    )


@F.pandas_udf(T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))
def _measures(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(t) for t in texts], columns=MEASURES, dtype="int64")


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Beta prior of the failure rate by the method of moments over ``host, n, failed``.

    The spread between hosts is their observed spread less what chance alone
    gives; without any spread the prior is as strong as all hosts' documents.
    """
    total, failed = hosts.agg(F.sum("n"), F.sum("failed")).first()
    if not total:
        return 1.0, 1.0
    mean = (failed + 1) / (total + 2)
    spread, chance = hosts.agg(F.avg(F.pow(F.col("failed") / F.col("n") - mean, 2)), F.avg(mean * (1 - mean) / F.col("n"))).first()
    strength = mean * (1 - mean) / max(spread - chance, mean * (1 - mean) / (total + 1)) - 1
    strength = max(strength, 1.0)
    return mean * strength, (1 - mean) * strength


def judge(docs: DataFrame, host: str = "source", max_host_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """Measures and verdict of every document.

    ``docs`` needs ``doc_id``, ``text`` and the column named by ``host``.  Returns
    ``doc_id, host``, the measures, ``base_failed`` (too few words or mostly repeated
    ones), ``host_rate`` (the host's shrunk failure rate) and ``kept``: neither the
    document nor its host failed.  A null text counts as empty; a document without a host
    is judged on its own.
    """
    measured = staged(
        docs.select("doc_id", F.col(host).alias("host"), _measures("text").alias("m"))
        .select("doc_id", "host", "m.*")
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))),
        "measures",
    )
    hosts = staged(measured.where("host IS NOT NULL").groupBy("host").agg(F.count("*").alias("n"), F.count_if("base_failed").alias("failed")), "hosts")
    a, b = beta_prior(hosts)
    rates = hosts.select("host", ((F.col("failed") + a) / (F.col("n") + a + b)).alias("host_rate"))
    return measured.join(rates, "host", "left").withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(F.col("host_rate") <= max_host_failures, F.lit(True))
    )


def keep_good(docs: DataFrame, host: str = "source") -> DataFrame:
    """``docs`` without the documents that the rules or their host's record reject."""
    rejected = judge(docs, host).where("NOT kept").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures and verdicts of all documents, with their source as the host."""
    return judge(read_table(spark, data_dir, "documents")).select("doc_id", *MEASURES, "base_failed", "kept")
