"""Estimates stay within their stated error bounds of the exact values."""

from __future__ import annotations

import pytest
from oracle import duck
from pyspark.sql import functions as F

from trendwell.plans import approx
from trendwell.plans.sql import load_sql


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def root(request, data_dir):
    return str(data_dir / request.param)


def _within(est, exact, bound_all, bound_most):
    errors = [abs(est[k] - exact[k]) / exact[k] for k in exact]
    assert set(est) == set(exact)
    assert max(errors) <= bound_all
    assert sum(e <= bound_most for e in errors) >= 0.95 * len(errors)


def test_distinct_authors_hourly(spark, root):
    est = {(r[0], r[1]): r[2] for r in approx.approx_distinct_authors_hourly(spark, root).collect()}
    exact = {(r[0], r[1]): r[2] for r in duck(root).execute(load_sql("distinct_authors_hourly")).fetchall()}
    _within(est, exact, 0.10, 0.05)


def test_distinct_hashtags_daily(spark, root):
    est = {r[0]: r[1] for r in approx.approx_distinct_hashtags_daily(spark, root).collect()}
    exact = {r[0]: r[1] for r in duck(root).execute(load_sql("distinct_hashtags_daily")).fetchall()}
    _within(est, exact, 0.10, 0.05)


def _exact_counts(spark, items, item):
    rows = items.groupBy(item).agg(F.count(F.lit(1)).alias("c")).collect()
    counts = {r[0]: r[1] for r in rows}
    return counts, sum(counts.values())


def test_heavy_hashtags(spark, root):
    from trendwell.sources import messages as M
    from trendwell.sources.tables import read_messages

    exact, n = _exact_counts(spark, M.hashtag_posts(read_messages(spark, root)), "hashtag")
    found = {r[0]: r[1] for r in approx.approx_heavy_hashtags(spark, root).collect()}
    assert {h for h, c in exact.items() if c >= 0.01 * n} <= set(found)
    assert all(exact[h] >= 0.005 * n for h in found)
    assert all(abs(found[h] - exact[h]) <= 0.001 * n for h in found)


def test_heavy_keywords(spark, root):
    from trendwell.operators.tokens import keyword_tokens
    from trendwell.sources import messages as M
    from trendwell.sources.tables import read_messages

    tokens = keyword_tokens(M.text_posts(read_messages(spark, root), M.TRENDS_TOPIC), [])
    exact, n = _exact_counts(spark, tokens, "keyword")
    found = {r[0]: r[1] for r in approx.approx_heavy_keywords(spark, root).collect()}
    assert {w for w, c in exact.items() if c >= 0.002 * n} <= set(found)
    assert all(exact[w] >= 0.001 * n for w in found)
    assert all(abs(found[w] - exact[w]) <= 0.0002 * n for w in found)


def test_text_length_quantiles(spark, root):
    from trendwell.functions import posts as P
    from trendwell.sources import messages as M
    from trendwell.sources.tables import read_messages

    decoded = M.decode(read_messages(spark, root))
    texts = decoded.select("seq", M.zero_or_one(F.struct(F.length(P.post_text(M.msg())).alias("n"),
                                                         P.post_lang(M.msg()).alias("lang"))).alias("p")).distinct()
    lengths: dict = {}
    for r in texts.collect():
        if r["p"]["n"] is not None:
            lengths.setdefault(r["p"]["lang"], []).append(r["p"]["n"])
    result = {r["lang"]: r for r in approx.approx_text_length_quantiles(spark, root).collect()}
    assert set(result) == set(lengths)
    for lang, values in lengths.items():
        values.sort()
        n = len(values)
        row = result[lang]
        assert row["posts"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks, f"{lang} {col} is not a length of the group"
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1
