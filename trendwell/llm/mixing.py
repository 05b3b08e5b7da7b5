"""Choose how much of each document to use so that the domains' token totals meet targets.

A classifier trained on labelled documents gives every document a probability for
each domain.  Document rates are then fitted by projected gradient descent: nonnegative,
close to one, and such that the expected tokens of each domain come near its target.
"""

from __future__ import annotations

from collections.abc import Callable
from math import inf
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwell.llm.work import broadcast_if_small, read_table, staged

WORD_BINS = 1 << 20
MIN_TRAINING_DOCS = 8
MIN_DEVIATION = 4.0
MAX_TRAINING_DOCS = 4000
SYMBOLS = b"#*$%&|<>!"
PUNCTUATION = SYMBOLS + b".,;:?()\"'"
CLOSENESS = 0.02
STEPS = 40
#: Wanted tokens of each domain, as a multiple of the clean documents' tokens.
TARGETS = {"clean": 1.0, "poor": 0.02, "toxic": 0.0}


def features(text: str | None) -> tuple[np.ndarray, np.ndarray, int]:
    """Bins of the words that occur, five shares that describe the text's form, and the number of words."""
    raw = (text or "").encode()
    n = len(raw.split())
    words = set(raw.lower().translate(None, PUNCTUATION).split())
    bins = np.unique(np.fromiter(map(crc32, words), dtype=np.int64, count=len(words)) % WORD_BINS)
    octets = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    total = max(1, len(raw))
    form = np.array([
        1.0,
        octets[65:91].sum() / total,
        10 * octets[list(SYMBOLS)].sum() / total,
        1 - len(words) / max(1, n) if n < 200 else 0.5 * (1 - len(words) / n),
        min(n, 200) / 200,
    ])
    return bins, form, n


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(texts: list[str], domains: list[int], n_domains: int, rounds: int = 400, penalty: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Multinomial logistic regression; returns the weights of word bins and of the form shares.

    Only words of at least ``MIN_TRAINING_DOCS`` documents get a weight, if some domain holds them more
    often than chance explains: others tell documents apart, not domains.
    """
    rows = [features(t) for t in texts]
    words, form = np.zeros((WORD_BINS, n_domains)), np.zeros((5, n_domains))
    if not rows:
        return words, form
    bins = np.concatenate([b for b, _, _ in rows])
    row = np.repeat(np.arange(len(rows)), [len(b) for b, _, _ in rows])
    wanted = np.eye(n_domains)[domains]
    seen = np.bincount(bins, minlength=WORD_BINS)
    usual = np.outer(seen, wanted.mean(axis=0))
    held = np.stack([np.bincount(bins, wanted[row, j], WORD_BINS) for j in range(n_domains)], axis=1)
    telling = ((held - usual) / np.sqrt(np.maximum(usual, 1))).max(axis=1) >= MIN_DEVIATION
    common = np.flatnonzero((seen >= MIN_TRAINING_DOCS) & telling)
    known = np.isin(bins, common)
    row, bins = row[known], np.searchsorted(common, bins[known])
    own = np.zeros((len(common), n_domains))
    shape = np.stack([f for _, f, _ in rows])
    spread_own, spread_form = np.full_like(own, 1e-8), np.full_like(form, 1e-8)
    for _ in range(rounds):
        scores = shape @ form + np.stack([np.bincount(row, own[bins, j], len(rows)) for j in range(n_domains)], axis=1)
        wrong = (_softmax(scores) - wanted) / len(rows)
        step_own = np.stack([np.bincount(bins, wrong[row, j], len(common)) for j in range(n_domains)], axis=1) + penalty * own / len(rows)
        step_form = shape.T @ wrong
        spread_own += step_own**2
        spread_form += step_form**2
        own -= 0.2 * step_own / np.sqrt(spread_own)
        form -= 0.5 * step_form / np.sqrt(spread_form)
    words[common] = own
    return words, form


def predictor(words: np.ndarray, form: np.ndarray) -> Callable[[Column], Column]:
    """Column function from text to ``tokens`` and ``p``, the probability of each domain."""
    words, form = words.astype(np.float32), form.astype(np.float32)

    @F.pandas_udf("tokens long, p array<double>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        tokens, scores = [], []
        for text in texts:
            bins, shape, n = features(text)
            tokens.append(n)
            scores.append(words[bins].sum(axis=0) + shape @ form)
        p = _softmax(np.array(scores, dtype=float).reshape(-1, form.shape[1]))
        return pd.DataFrame({"tokens": np.array(tokens, dtype=np.int64), "p": list(p)})

    return predict


def domain_posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str], max_training_docs: int = MAX_TRAINING_DOCS) -> DataFrame:
    """``doc_id, tokens, p`` of every document, with ``p`` in the order of ``domains``.

    ``labelled`` has ``doc_id`` and ``domain``.  The classifier is fitted on at most
    ``max_training_docs`` of those documents, taken by a hash of their id, as many of each domain
    as there are up to an equal part.  Without labelled documents every domain is equally likely.
    """
    each = max(1, max_training_docs // len(domains))
    known = labelled.where(F.col("domain").isin(domains) & F.col("doc_id").isNotNull())
    sample = None
    for name in domains:
        part = known.where(F.col("domain") == name).orderBy(F.xxhash64("doc_id"), "doc_id").limit(each)
        sample = part if sample is None else sample.union(part)
    sample = staged(sample.select("doc_id", "domain"), "training_ids")
    rows = docs.select("doc_id", "text").join(broadcast_if_small(sample, max_training_docs), "doc_id").collect()
    model = train([r.text for r in rows], [domains.index(r.domain) for r in rows], len(domains))
    return docs.select("doc_id", predictor(*model)(F.col("text")).alias("x")).select("doc_id", "x.*")


def _dot(p: Column, weights: Column, n: int) -> Column:
    return sum((p[j] * weights[j] for j in range(n)), F.lit(0.0))


def fit_rates(posteriors: DataFrame, targets: list[float], max_rate: float | None = None, closeness: float = CLOSENESS, steps: int = STEPS) -> DataFrame:
    """Add ``rate`` (at most ``max_rate``) to ``doc_id, tokens, p`` so that domain j gets about ``targets[j]`` tokens.

    Minimises the squared relative misses of the targets plus ``closeness`` times the squared
    distance of the rates from one.  A step's gradient depends on all documents only
    through the domains' totals, so each step is one sum over the table and a rate follows from
    the short list of past misses.
    """
    n = len(targets)
    mass = posteriors.agg(*(F.sum(F.col("tokens") * F.col("p")[j]) for j in range(n))).first()
    mass = np.array([m or 0.0 for m in mass])
    scale = np.where(mass > 0, mass, 1.0)

    def rates(misses: list[list[float]]) -> Column:
        past = F.lit(misses) if misses else F.lit([[0.0] * n])
        slope = lambda r, m: _dot(F.col("p"), m, n) + closeness * (r - 1)
        highest = F.lit(inf if max_rate is None else max_rate)
        return F.aggregate(past.cast("array<array<double>>"), F.lit(1.0), lambda r, m: F.least(highest, F.greatest(F.lit(0.0), r - slope(r, m) / (1 + closeness))))

    misses: list[list[float]] = []
    for _ in range(steps):
        totals = posteriors.select("tokens", "p", rates(misses).alias("r")).agg(*(F.sum(F.col("tokens") * F.col("r") * F.col("p")[j]) for j in range(n))).first()
        miss = (np.array([t or 0.0 for t in totals]) - np.array(targets)) / scale
        if misses and np.abs(miss - np.array(misses[-1])).max() < 1e-4:
            break
        misses.append(miss.tolist())
    return posteriors.withColumn("rate", rates(misses))


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] = TARGETS, max_rate: float | None = None) -> DataFrame:
    """Rates and copies of every document.

    ``docs`` needs ``doc_id`` and ``text``; ``labelled`` has ``doc_id, domain``; ``targets`` gives the wanted
    tokens of each domain as a multiple of what its first domain holds.  Returns ``doc_id, tokens,
    domain`` (the likeliest), ``p, rate`` and ``copies``: the rate rounded up or down by a hash of the
    id, so that copies average to the rate.  A null text counts as empty and has no tokens.
    """
    domains = list(targets)
    posteriors = staged(domain_posteriors(docs, labelled, domains), "posteriors")
    base = posteriors.agg(F.sum(F.col("tokens") * F.col("p")[0])).first()[0] or 0.0
    fitted = fit_rates(posteriors, [base * share for share in targets.values()], max_rate)
    likeliest = F.get(F.lit(domains), (F.array_position("p", F.array_max("p")) - 1).cast("int"))
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("copies")), 11) / float(1 << 53)
    return fitted.select("doc_id", "tokens", likeliest.alias("domain"), "p", "rate", F.floor(F.col("rate") + chance).alias("copies"))


def label_domains(labels: DataFrame) -> DataFrame:
    """``doc_id, domain`` from quality and toxicity labels: toxic, else poor, else clean."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "clean").alias("domain"))


def keep_mixed(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """``docs`` thinned out towards the targets.

    No document is used more than once, so rates end at one: a domain may fall short of a target above what it holds.
    """
    left_out = mix(docs, labelled, targets, max_rate=1.0).where("copies = 0").select("doc_id")
    return docs.join(left_out, "doc_id", "left_anti").select(*docs.columns)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates of all documents for a corpus of clean text with a little poor text."""
    return mix(read_table(spark, data_dir, "documents"), label_domains(read_table(spark, data_dir, "labels")))
