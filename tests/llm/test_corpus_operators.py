"""Corpus operators against brute force, round trips and odd rows."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from trendwell.llm import components, host_rules, licenses, mixing, passages, perplexity, segmentation, sharding, simhash, url_filter, vector_search

WORDS = [f"w{i}" for i in range(400)]


def _text(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Random texts with exact copies, near copies, a shared passage, and odd rows."""
    rng = random.Random(4)
    texts = [_text(rng, 120) for _ in range(30)]
    texts += [texts[0], texts[1] + " w1", texts[2]]
    passage = _text(rng, 70)
    texts += [f"{_text(rng, 40)} {passage} {_text(rng, 40)}" for _ in range(3)]
    texts += [None, "", " \n\t", "one", "A b", "x" * 5000, "the " * 200, texts[0]]
    rows = [(i, t, "en" if i % 3 else None, f"host{i % 3}" if i % 5 else None, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, fp int")


def test_fingerprint_counts_bits_of_all_shingles():
    text = "A b c d b c\ve A b"
    words = text.lower().encode().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == expected
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0
    assert simhash.fingerprint("Ab c") == xxhash.xxh64_intdigest(b"ab c", 42)


def test_masks_cover_every_pair_of_bits():
    masks = simhash.covering_masks(2)
    assert all(any(not m >> a & 1 and not m >> b & 1 for m in masks) for a, b in combinations(range(64), 2))


def test_near_duplicates_equal_brute_force(docs):
    found = {r.doc_id: (r.fp, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    group = {i: i for i in found}
    for _ in range(6):
        for a, b in combinations(sorted(found), 2):
            if ((found[a][0] ^ found[b][0]) & (1 << 64) - 1).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
    assert {i: c for i, (_, c) in found.items()} == group
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group.values()))


def test_links_within_dense_groups(spark):
    rng = random.Random(1)
    base = [rng.getrandbits(63) for _ in range(4)]
    values = list({b ^ (1 << rng.randrange(60)) ^ (1 << rng.randrange(60)) ^ (1 << rng.randrange(60)) for b in base for _ in range(60)})
    links = simhash.near_links(spark.createDataFrame([(v, i) for i, v in enumerate(values)], "fp long, node long"))
    found = {r.node: r.component for r in components.components(links).collect()}
    group = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for a, b in combinations(range(len(values)), 2):
            if group[a] != group[b] and (values[a] ^ values[b]).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    assert [found.get(i, i) for i in range(len(values))] == group


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 60), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in components.components(edges).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {60: 50}


def test_passages_name_the_first_document(docs):
    found = {r.doc_id: r for r in passages.repeated_passages(docs).collect()}
    assert {30, 31, 32, 34, 35, 43} <= set(found) and not set(range(30)) & set(found) and 33 not in found
    assert (found[34].start_word, found[34].end_word, found[34].source_ids) == (40, 110, [33])
    left = {r.doc_id: r.text for r in passages.without_repeats(docs).collect()}
    assert 30 not in left and len(left[34].split()) == 80 and left[33].count(" ") == 149


def test_chains_follow_the_order_of_both_texts():
    assert passages.chains([0, 10, 20, 5], [100, 110, 120, 7]) == [(0, 25, 100, 125), (5, 10, 7, 12)]


def _spans(spark, texts):
    found = passages.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    return sorted((r.doc_id, r.start_word, r.end_word) for r in found.collect())


def _changed(text):
    """``text`` with every 20th word replaced."""
    return " ".join("new" if i % 20 == 10 else w for i, w in enumerate(text.split()))


@pytest.mark.parametrize("gap", [60, 100, 200])
def test_passages_around_different_text(spark, gap):
    rng = random.Random(gap)
    top, end, long = _text(rng, 100), _text(rng, 100), _text(rng, 1500)
    texts = [f"{a} {_text(rng, gap)} {b}" for a, b in ((top, end), (_changed(top), _changed(end)), (long, top), (_changed(long), _changed(top)))]
    found = _spans(spark, texts)
    assert [s for s in found if s[0] == 1] == [(1, 0, 100), (1, 100 + gap, 200 + gap)]
    assert [s for s in found if s[0] == 3] == [(3, 0, 1500), (3, 1500 + gap, 1600 + gap)]


def test_copies_whose_phrases_occur_elsewhere(spark):
    rng = random.Random(5)
    passage = _text(rng, 50).split()
    phrases = [" ".join(passage[i : i + 8]) for i in range(43)]
    texts = [f"{_text(rng, 30)} {p} {_text(rng, 30)}" for p in phrases] + [f"{_text(rng, 30)} {' '.join(passage)} {_text(rng, 30)}" for _ in range(2)]
    assert _spans(spark, texts) == [(44, 30, 80)]


@pytest.mark.parametrize("change", [str, _changed])
def test_passages_held_twice_and_repeated_lines(spark, change):
    rng = random.Random(6)
    passage, line, short = _text(rng, 80), _text(rng, 20), _text(rng, 8)
    around = [_text(rng, 300) for _ in range(8)]
    texts = [f"{around[0]} {passage} {around[1]}", f"{change(passage)} {around[2]} {change(passage)}"]
    for own in (" ".join([line] * 50), " ".join([short] * 75)):
        texts += [f"{around.pop()} {own}", f"{change(own)} {around.pop()}"]
    texts += ["the " * 200, "the " * 300]
    assert _spans(spark, texts) == [(1, 0, 80), (1, 380, 460), (3, 0, 1000), (5, 0, 600)]


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 6)) * rng.choice([0.1, 1, 5], size=(300, 1))
    vectors[5] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (950, [1.0, None]), (1000, [float("nan")] * 6), (1050, [])]
    found = vector_search.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0)
    whole = {i: np.floor(256 * v).astype(int) for i, v in enumerate(vectors)} | {1050: np.zeros(6, dtype=int)}
    expected = []
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_measures_of_a_text():
    # words 0-5 lie in repeated windows
    assert host_rules.measure("a b c a b c d\n#1\n#1\n \n ") == (9, 11, 2, 1, 6)
    assert host_rules.measure(None) == (0, 0, 0, 0, 0)


def test_failing_hosts_are_rejected(spark):
    good = " ".join(WORDS[:60])
    rows = [(i, "short" if i % 10 else good, "bad") for i in range(100)] + [(i, good, "fine") for i in range(100, 200)] + [(200, good, None), (201, good, "new")]
    judged = {r.doc_id: r.kept for r in host_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert [i for i, kept in judged.items() if not kept and i >= 100] == [] and not any(judged[i] for i in range(100))


def test_shards_are_gapless_and_stable(docs):
    rows = sharding.assign_shards(docs, [1.0, 2.0, 1.0], [1.0, 2.0, 1.0, 1.0]).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(3)}
    assert len(rows) == docs.count() and all(v == list(range(len(v))) for v in slots.values())
    assert all(r.grown_shard in (r.shard, 3) for r in rows)
    assert all(r.size == 1 and r.text_crc32 == 0 for r in rows if r.doc_id in (36, 37))


def test_licences_in_running_text(spark):
    notices = spark.createDataFrame(list(licenses.NOTICES.items()), "license string, notice string")
    filler = " ".join(WORDS[:50])
    rows = [(i, f"{filler}\n{n.upper()} {filler}") for i, n in enumerate(licenses.NOTICES.values())] + [(90, filler), (91, None), (92, "")]
    found = licenses.find_notices(spark.createDataFrame(rows, "doc_id long, text string"), notices).collect()
    assert {(r.doc_id, r.license) for r in found} == set(enumerate(licenses.NOTICES))


def test_licence_texts_and_versions(spark):
    sought = licenses.templates()
    rng = random.Random(7)
    rows = [(i, f"{_text(rng, 90)}\n{text}\n{_text(rng, 90)}") for i, (_, text) in enumerate(sought)]
    found = licenses.find_notices(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(sought, "license string, notice string"))
    found = {(r.doc_id, r.license) for r in found.collect()}
    assert {(i, name) for i, (name, _) in enumerate(sought)} <= found
    versions = {(i, name) for i, name in found if name != sought[i][0]}
    assert not versions, [(sought[i][0], name) for i, name in versions]


def test_urls_by_rule_and_list(spark):
    urls = ["http://a.example.net/en/1", "http://a.example.net/de/1", "https://www.x.example.com/en/2.html?q", "http://y.org/fr/", "http://evil.com", None, "no url", "http://NOTexample.net"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("http://x.example.com/en/2/",), (None,), ("http://a.example.net/en/1",)], "url string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, listed).collect()}
    assert found == {0: ("example.net/en/", "allow"), 1: ("net/", "block"), 2: (None, "block"), 3: ("org/fr/", "allow"), 4: (None, "allow"), 5: (None, "allow"), 6: (None, "allow"), 7: (None, "allow")}


def test_mix_meets_targets(spark):
    rng = random.Random(3)
    rows = [(i, _text(rng, 80) + (" nasty" * 3 if i % 4 == 0 else ""), "toxic" if i % 4 == 0 else "clean") for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    found = mixing.mix(table, table.where("doc_id < 300").select("doc_id", "domain"), {"clean": 1.0, "toxic": 0.0}).collect()
    held_out = [r for r in found if r.doc_id >= 300]
    assert np.mean([(r.domain == "toxic") == (r.doc_id % 4 == 0) for r in held_out]) > 0.95
    assert sum(r.rate * r.tokens for r in found if r.doc_id % 4 == 0) < 0.1 * sum(r.tokens for r in found if r.doc_id % 4 == 0)
    assert np.mean([r.rate for r in found if r.doc_id % 4]) > 0.95


def test_probabilities_of_each_context_sum_to_one(docs):
    counts = perplexity.count_ngrams(docs.where("lang IS NOT NULL").withColumn("trusted", F.col("doc_id") < 20).withColumn("half", F.lit(0)))
    table = perplexity.ngram_probabilities(counts)
    sums = table.join(counts.where("n > 0"), ["lang", "key"]).groupBy(F.shiftright("key", perplexity.CODE_BITS)).agg(F.sum("p").alias("s")).agg(F.max("s")).first()[0]
    assert 0.5 < sums <= 1 + 1e-9


def test_noise_has_high_perplexity(docs):
    judged = {r.doc_id: r for r in perplexity.judge_perplexity(docs, docs.where("doc_id < 20").select("doc_id")).collect()}
    assert len(judged) == docs.count() and judged[36].perplexity is None and not judged[37].kept
    assert judged[41].perplexity > 3 * judged[25].perplexity


@pytest.mark.parametrize("start, lang", [(0xAC00, "ko"), (0x8000, "zh"), (0x1F300, None)])
def test_noise_in_every_script(spark, start, lang):
    rng = random.Random(start)
    signs = [chr(start + i) for i in range(300)]
    words = ["".join(rng.choices(signs, k=4)) for _ in range(60)]
    # made-up words, and the same signs in random order
    texts = [" ".join(rng.choices(words, k=100)) for _ in range(30)]
    texts += [" ".join("".join(rng.choices(signs, k=4)) for _ in range(100))]
    docs = spark.createDataFrame([(i, t, lang) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    judged = {r.doc_id: r for r in perplexity.judge_perplexity(docs, docs.where("doc_id < 20").select("doc_id")).collect()}
    assert judged[30].perplexity > 10 * judged[25].perplexity and not judged[30].kept


@pytest.fixture(scope="module")
def vocabulary():
    return segmentation.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_segmentations_decode_to_their_text(docs, vocabulary):
    found = segmentation.sample_segmentations(docs, vocabulary, 3).join(docs, "doc_id").collect()
    assert all(r.decodes and vocabulary.decode(r.pieces) == (r.text or "") for r in found)
    assert len({(r.doc_id, tuple(r.pieces)) for r in found}) == len(found)
    for text in ("  a\n\nb ", "\0 x", "▁ 日本 😀"):
        own = segmentation.segment(segmentation.Lattices(vocabulary), [text], [1], 2)[0]
        assert all(vocabulary.decode(ids.tolist()) == text for ids, *_ in own)


def test_tables_of_segmentations_decode(spark, docs, vocabulary):
    samples = segmentation.sample_segmentations(docs, vocabulary).select("doc_id", "pieces")
    rows = segmentation.decode_segmentations(samples.union(spark.createDataFrame([(-1, None)], samples.schema)), vocabulary)
    texts = {r.doc_id: r.text or "" for r in docs.collect()} | {-1: None}
    found = rows.collect()
    assert {r.doc_id for r in found} == set(texts) and all(r.text == texts[r.doc_id] for r in found)


def test_no_cut_parts_a_piece_of_the_models_own_encoding(vocabulary):
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    spelling = vocabulary.spelling()
    code = "def f(x):\n        if x:\n            return   x\n"
    url = "https://example.org/" + "international-understanding/configurationmanagement/" * 40
    for text in (code, url, "understanding" * 200, "x" * 3000, "a  b" + " " * 70):
        starts = np.cumsum([0] + [len(spelling[i].decode()) for i in model.encode(text)])
        parts, cuts = segmentation.units(text, vocabulary)
        assert "".join(parts) == " " + text and set(cuts.tolist()) <= set(starts.tolist())
        found = segmentation.segment(segmentation.Lattices(vocabulary), [text], [3], 3)[0]
        assert len({tuple(ids.tolist()) for ids, *_ in found}) == 3
        assert all(vocabulary.decode(ids.tolist()) == text and np.isfinite(log_p) for ids, log_p, _ in found)


def test_probabilities_of_long_units_sum_exactly(vocabulary):
    """In a lattice of equal letters the chance of a path is known from a plain recursion in logarithms."""
    text = "x" * 400
    ids, log_p, _ = segmentation.segment(segmentation.Lattices(vocabulary), [text], [1], 1)[0][0]
    p, whole = {i: p for i, p in vocabulary.pieces.values()}, " " + text
    mass = [0.0] * (len(whole) + 1)
    for i in range(len(whole) - 1, -1, -1):
        ends = [j for j in range(i + 1, min(len(whole), i + 20) + 1) if whole[i:j] in vocabulary.pieces]
        mass[i] = np.logaddexp.reduce([np.log(vocabulary.pieces[whole[i:j]][1]) + mass[j] for j in ends])
    assert abs(sum(np.log(p[i]) for i in ids.tolist()) - mass[0] - log_p) < 1e-6


def test_samples_follow_the_probabilities(vocabulary):
    n = 4000
    found = segmentation.segment(segmentation.Lattices(vocabulary), ["then"] * n, list(range(n)), 2)
    first, weight, p = Counter(), Counter(), {}
    for own in found:
        first[tuple(own[0][0].tolist())] += 1
        for ids, log_p, log_included in own:
            p[tuple(ids.tolist())] = np.exp(log_p)
            weight[tuple(ids.tolist())] += np.exp(-log_included) / n
    for ids in sorted(p, key=p.get)[-3:]:
        assert abs(first[ids] / n - p[ids]) < 0.04 and abs(weight[ids] - 1) < 0.1


def test_empty_tables(docs, vocabulary):
    none = docs.limit(0)
    assert simhash.near_duplicates(none).count() == passages.repeated_passages(none).count() == 0
    assert host_rules.judge(none).count() == sharding.assign_shards(none, [1.0, 1.0]).count() == 0
    assert segmentation.sample_segmentations(none, vocabulary).count() == 0
    assert mixing.mix(none, none.select("doc_id", F.lit("clean").alias("domain"))).count() == 0
    assert perplexity.judge_perplexity(none, none.select("doc_id")).count() == 0


def test_seeds_of_short_and_paired_texts():
    for n in range(14):
        hashes, at = passages.seeds(passages.word_hashes(" ".join(map(str, range(n)))))
        assert len(hashes) == len(at) == (n >= passages.SEED_WORDS) + (len(at) > 1)
        # two words in turn: one place for each of the two different seeds at most
        assert len(passages.seeds(passages.word_hashes("a b " * n))[1]) <= 2


def test_good_documents_not_trained_on_are_kept(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    good = labels.where("quality = 1 AND toxic = 0").select("doc_id", (F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(2)) == 0).alias("known"))
    judged = perplexity.judge_perplexity(docs, good.where("known")).join(good.where("NOT known"), "doc_id")
    shares = {r.lang: r.kept for r in judged.groupBy("lang").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert len(shares) == 4 and min(shares.values()) >= 0.9


def test_passages_with_every_eighth_word_replaced(spark):
    rng = random.Random(8)
    texts = []
    for _ in range(40):
        passage = _text(rng, 60)
        changed = " ".join("new" if i % 8 == 4 else w for i, w in enumerate(passage.split()))
        texts += [f"{_text(rng, 100)} {passage} {_text(rng, 100)}", f"{_text(rng, 100)} {changed} {_text(rng, 100)}"]
    assert len({s[0] for s in _spans(spark, texts)}) >= 36
