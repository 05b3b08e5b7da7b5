"""Periodic runs, the shingle join and conversation repair against plain searches on small, odd tables."""

from __future__ import annotations

import hashlib
import heapq
import random
from itertools import combinations

import numpy as np
import pytest

from trendwell.llm import conversation_repair, jaccard_join, periodic_runs


def _plain_runs(words):
    """Every lag's stretches of equal words, kept if no shorter period fits."""
    out = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            smallest = not any(all(words[start + j] == words[start + j + r] for j in range(length - r)) for r in range(1, q))
            if i > start and length >= max(6, 4 * q) and smallest:
                out.append((start, length, q))
            i += i == start or i + q < len(words)
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_plain_search():
    rng = random.Random(1)
    for _ in range(1500):
        kinds = rng.choice([1, 2, 3, 5])
        words = [rng.randrange(kinds) for _ in range(rng.randrange(60))]
        if rng.random() < 0.5:
            words[10:10] = [rng.randrange(kinds) for _ in range(rng.randrange(1, 18))] * rng.randrange(3, 7)
        assert periodic_runs.find_runs(np.array(words, dtype=np.uint64) * np.uint64(7919)) == _plain_runs(words)


def test_run_report_on_odd_texts(spark):
    rows = [(1, "a b c " * 4 + "z", 7), (2, None, 7), (3, "", 7), (None, "x x\tx x\nx x", 7), (5, "A a A a A a A a", 7), (5, "A a a A a a A", 7), (6, "w " * 50_000, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = {(r.doc_id, r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in periodic_runs.run_report(docs).collect()}
    assert found == {
        (1, 1, 0, 12, 3, 4000), (2, 0, None, None, None, None), (3, 0, None, None, None, None), (None, 1, 0, 6, 1, 6000),
        (5, 1, 0, 8, 2, 4000), (5, 0, None, None, None, None), (6, 1, 0, 50_000, 1, 50_000_000),
    }
    assert {"a b c z", "A a", "w"} <= {r.collapsed for r in periodic_runs.periodic_runs(docs).collect()}
    assert periodic_runs.run_report(docs.limit(0)).count() == 0
    none = periodic_runs.run_report(docs.where("doc_id = 2")).first()
    assert none.runs_sha256 == none.collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def _shingles(text):
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def _plain_groups(texts):
    sets = {i: _shingles(t) for i, t in texts}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            group[high] = low
    return {i: (len(sets[i]), root(i)) for i in sets}


@pytest.mark.parametrize("edits", [1, 4, 9])
def test_similarity_groups_equal_all_pairs(spark, edits):
    """Copies of copies with changed words: many pairs lie close to the limit, and no text is the middle of its group."""
    rng = random.Random(edits)
    texts = []
    for _ in range(6):
        own = [[f"w{rng.randrange(3000)}" for _ in range(rng.randrange(20, 260))]]
        for _ in range(25):
            copy = list(rng.choice(own))
            for _ in range(rng.randrange(edits + 1)):
                copy[rng.randrange(len(copy))] = f"n{rng.randrange(10**6)}"
            own.append(copy[: rng.randrange(len(copy) * 4 // 5, len(copy) + 1)] if rng.random() < 0.3 else copy)
        texts += [" ".join(c) for c in own]
    rng.shuffle(texts)
    texts += [None, "", " \n", "One", "one", "one two", "a b c d", "A b c d", "the " * 400, "the " * 9]
    rows = list(enumerate(texts, 100))
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, key int")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(docs).collect()}
    assert found == _plain_groups(rows)


def test_similarity_groups_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (4, "q r s t u v")], "doc_id long, text string")
    found = sorted(map(tuple, jaccard_join.similar_documents(docs).collect()), key=str)
    assert found == [(3, 2, 3), (3, 2, 3), (4, 2, 4), (None, 2, None)]
    assert jaccard_join.similar_documents(docs.limit(0)).count() == 0


STEPS = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("a", 2): 3, ("u", 3): 2}


def _plain_repair(turns):
    """Cheapest edits by a search over the turns taken and the place in the pattern."""
    queue, seen = [(0, "", 0, 0)], set()
    while queue:
        cost, audit, i, place = heapq.heappop(queue)
        if i == len(turns) and place in (0, 3):
            return cost, audit
        if (i, place) in seen:
            continue
        seen.add((i, place))
        steps = [(5, "I", i, STEPS[r, place]) for r in "ua" if (r, place) in STEPS]
        if i < len(turns):
            speaker, fault = turns[i]
            steps.append((2, "D", i + 1, place))
            if fault not in "bd":
                steps += [((r != speaker) + 5 * (fault == "t"), "K" if r == speaker else "R", i + 1, STEPS[r, place])
                          for r in {"u", "a", speaker} if (r, place) in STEPS]
        for more, edit, j, end in steps:
            heapq.heappush(queue, (cost + more, audit + edit, j, end))


def test_repairs_equal_a_plain_search():
    rng = random.Random(3)
    for _ in range(2500):
        turns = [(rng.choice("uuaasx "), rng.choice("....tbd")) for _ in range(rng.randrange(14))]
        cut = rng.randrange(len(turns) + 1)
        blocks = ["".join(s + f for s, f in part) for part in (turns[:cut], turns[cut:])]
        cost, path = conversation_repair.cheapest([conversation_repair.parse(b) for b in blocks])
        assert (cost, "".join(edits for _, edits in path)) == _plain_repair(turns)


def test_repair_report(spark):
    # invented chat turns
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 3, "user", "Yes."), (2, 4, "assistant", " "),
        (3, None, None, None), (3, 5, "assistant", "cut off"), (None, 1, "user", "Lost."),
    ]
    rows += [(5, i, "ua"[i % 2] + "x", f"Turn {i}.") for i in range(5000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    conversations = turns.select("conv_id").union(spark.createDataFrame([(4,)], "conv_id long"))
    found = {r.conv_id: tuple(r)[1:] for r in conversation_repair.repair_report(turns, conversations).collect()}

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert found[1] == (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.", "user:Hi!", "assistant:Hello."))
    assert found[2] == (2, 1, 1, 0, 2, 5, "KDRD", digest("user:One?", "assistant:Yes."))
    assert found[3] == (0, 1, 0, 1, 1, 4, "DD", digest())
    assert found[4] == (0, 0, 0, 0, 0, 0, "", digest())
    assert found[5] == (0, 0, 0, 0, 0, 0, "K" * 5000, digest(*(f"{r}:{t}" for _, _, r, t in rows[10:])))
    assert set(found) == {1, 2, 3, 4, 5}
    assert conversation_repair.repair_report(turns.limit(0), turns.limit(0)).count() == 0
