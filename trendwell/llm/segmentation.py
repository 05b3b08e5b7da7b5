"""Sample different subword segmentations of a text and decode them again.

All ways to cut a text into vocabulary pieces form a lattice, in which a segmentation's
probability is the product of its pieces' probabilities.  The ``k`` segmentations with the
largest Gumbel-perturbed log-probabilities are a sample without replacement.  A best-first search
finds them: it keeps sets of segmentations that share a beginning, each with its
largest perturbed value, takes the best set's best member and splits the rest.
Random numbers depend on the row's key alone.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Generator, Iterator
from dataclasses import dataclass, field
from math import exp, expm1, inf, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from trendwell.llm.work import list_column, read_table, runs_by_length

SAMPLES = 2
LONG_UNIT = 48
MAX_CACHED_EDGES = 1_500_000
CHUNK_CHARS = 1 << 18
RANK_OFFSET = 10.0
RARE = 1e-6
_M1, _M2, _M3 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def uniforms(keys: np.ndarray) -> np.ndarray:
    """A number strictly between 0 and 1 for each 64-bit key."""
    z = keys * _M1
    z = (z ^ (z >> np.uint64(30))) * _M2
    z = (z ^ (z >> np.uint64(27))) * _M3
    return ((z ^ (z >> np.uint64(31))) >> np.uint64(12)) * 2.0**-52 + 2.0**-53


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype="<u4").astype(np.uint64)


def _longer(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hashes of strings that are one character longer."""
    return (hashes ^ (codes + np.uint64(1))) * _M1 + (hashes >> np.uint64(31))


@dataclass
class Vocabulary:
    """Pieces as strings with their id and probability, and the ids that spell a byte each.

    ``hashes`` holds every beginning of a piece, sorted, ``ids`` and ``p`` the piece's id and
    probability where the beginning is a piece itself (otherwise the probability is zero).
    ``pairs`` holds every two characters that follow each other in a piece, sorted.
    """

    pieces: dict[str, tuple[int, float]]
    octets: list[int]

    def __post_init__(self) -> None:
        known: dict[int, tuple[int, float]] = {}
        hashes = {"": np.zeros(1, dtype=np.uint64)}
        for text, entry in self.pieces.items():
            for n in range(1, len(text) + 1):
                if text[:n] not in hashes:
                    hashes[text[:n]] = _longer(hashes[text[: n - 1]], np.uint64(ord(text[n - 1])))
                    known[int(hashes[text[:n]][0])] = (0, 0.0)
            known[int(hashes[text][0])] = entry
        self.hashes = np.array(sorted(known), dtype=np.uint64)
        self.ids = np.array([known[h][0] for h in self.hashes.tolist()], dtype=np.int64)
        self.p = np.array([known[h][1] for h in self.hashes.tolist()])
        self.pairs = np.array(sorted({ord(a) << 32 | ord(b) for p in self.pieces for a, b in zip(p, p[1:])} or {0}), dtype=np.uint64)

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a model file; a piece's probability follows its rank in the vocabulary by Zipf's law."""
        model = SentencePieceProcessor(model_file=path)
        octets = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        return cls({model.id_to_piece(i).replace("▁", " "): (i, 1 / (r + RANK_OFFSET)) for r, i in enumerate(plain)}, octets)

    def spelling(self) -> dict[int, bytes]:
        """What each piece stands for."""
        return {i: p.encode() for p, (i, _) in self.pieces.items()} | {i: bytes([b]) for b, i in enumerate(self.octets)}

    def decode(self, ids: list[int]) -> str:
        """The text that a segmentation spells."""
        return b"".join(map(self.spelling().__getitem__, ids)).decode()[1:]

    def cuts(self, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The places among ``at`` whose character and the one before follow each other in no piece."""
        pairs = codes[at - 1].astype(np.uint64) << np.uint64(32) | codes[at]
        return at[self.pairs[np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)] != pairs]


class Decoder:
    """Spells out whole columns of segmentations."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        spelling = vocabulary.spelling()
        self.spelled = pa.array([spelling.get(i) for i in range(max(spelling) + 1)], pa.binary())

    def texts(self, pieces: pa.ListArray) -> pa.Array:
        """The text of each list of piece ids; null for a null list."""
        ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(pieces), 0).to_numpy(zero_copy_only=False))])
        parts = self.spelled.take(pieces.flatten())
        _, offsets, data = parts.buffers()
        ends = np.frombuffer(offsets, dtype=np.int32)[ends] if len(parts) else ends.astype(np.int32)
        joined = pa.StringArray.from_buffers(len(pieces), pa.py_buffer(ends), data or pa.py_buffer(b""))
        return pc.if_else(pieces.is_valid(), pc.utf8_slice_codeunits(joined, 1), None)


def units(text: str, vocabulary: Vocabulary) -> tuple[list[str], np.ndarray]:
    """Cut a text, with a space put before it, where no piece can cross, and tell where each part starts.

    Cuts lie before spaces and around line ends, and within parts of more than
    ``LONG_UNIT`` characters wherever the vocabulary allows them.
    """
    text = " " + text
    codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
    line_end = codes == 10
    here = codes == 32
    here |= line_end
    here[1:] |= line_end[:-1]
    cuts = np.concatenate([[0], vocabulary.cuts(codes, np.flatnonzero(here[1:]) + 1), [len(codes)]])
    sizes = np.diff(cuts)
    if sizes.max() > LONG_UNIT:
        inside = np.flatnonzero(np.repeat(sizes > LONG_UNIT, sizes)[1:]) + 1
        cuts = np.union1d(cuts, vocabulary.cuts(codes, inside))
    places = cuts.tolist()
    return [text[a:b] for a, b in zip(places, places[1:])], cuts[:-1].astype(np.uint64)


class Lattices:
    """Lattices of the units met so far, as flat arrays of edges.

    A node is the index of its first edge, its edges follow from the longest piece to the
    shortest, and ``upto`` cumulates their probabilities up to 1 at the node's last edge.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.start: dict[str, int] = {"": -1}
        self.spelled: dict[int, list[int]] = {}
        self.upto, self.log_p = np.empty(0), np.empty(0)
        self.next, self.node, self.piece = (np.empty(0, dtype=np.int64) for _ in range(3))

    def __len__(self) -> int:
        return len(self.upto)

    def _pieces_at(self, codes: np.ndarray, ends: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each length from 1: the positions where a piece of that length starts, its id and probability."""
        known, at, hashes, found = self.vocabulary, np.arange(len(codes)), np.zeros(len(codes), dtype=np.uint64), []
        while len(at):
            hashes = _longer(hashes, codes[at + len(found)])
            index = np.minimum(np.searchsorted(known.hashes, hashes), len(known.hashes) - 1)
            match = np.flatnonzero(known.hashes[index] == hashes)
            at, hashes, index = at[match], hashes[match], index[match]
            whole = np.flatnonzero(known.p[index] > 0)
            found.append((at[whole], known.ids[index[whole]], known.p[index[whole]]))
            room = np.flatnonzero(at + len(found) < ends[at])
            at, hashes = at[room], hashes[room]
        return found

    def add(self, new: list[str]) -> None:
        """Build the lattices of new units."""
        if not new:
            return
        codes, lengths = _codes("".join(new)), np.array(list(map(len, new)))
        ends = np.repeat(np.cumsum(lengths), lengths)
        found = self._pieces_at(codes, ends)
        alone = np.ones(len(codes), dtype=bool)
        alone[found[0][0]] = False
        alone = np.flatnonzero(alone)
        octets, plain = np.array(self.vocabulary.octets), codes[alone].astype(np.int64)
        for c in np.unique(plain[plain > 127]).tolist():
            self.spelled.setdefault(-1 - c, octets[list(chr(c).encode())].tolist())
        spelled = (alone, np.where(plain > 127, -1 - plain, octets[np.minimum(plain, 127)]), np.full(len(alone), RARE))
        found[0] = tuple(map(np.concatenate, zip(found[0], spelled)))

        degree = sum(np.bincount(at, minlength=len(codes)) for at, _, _ in found)
        first = np.cumsum(degree) - degree
        taken, total = np.zeros(len(codes), dtype=np.int64), degree.sum()
        source, target, piece, p = np.empty(total, dtype=np.int64), np.empty(total, dtype=np.int64), np.empty(total, dtype=np.int64), np.empty(total)
        for length in range(len(found), 0, -1):
            at, ids, chance = found[length - 1]
            slot = first[at] + taken[at]
            taken[at] += 1
            source[slot], target[slot], piece[slot], p[slot] = at, at + length, ids, chance

        # mass of all ways from a position to its unit's end, from the ends backwards; in long units
        # the masses still needed are divided by the latest one now and then, as they would vanish
        mass, sums = np.ones(len(codes) + 1), np.zeros(len(codes))
        left = ends - np.arange(len(codes))
        inner = target < ends[source]
        share = np.empty(total)
        by_distance = np.argsort(left.astype(np.min_scalar_type(int(left.max()))), kind="stable")
        reach = max(len(found), LONG_UNIT // 2)
        for distance, nodes in enumerate(np.split(by_distance, np.cumsum(np.bincount(left))[:-1])):
            if len(nodes):
                todo, edge = nodes, first[nodes]
                last = edge + degree[nodes]
                while len(todo):
                    share[edge] = p[edge] * np.where(inner[edge], mass[target[edge]], 1.0)
                    sums[todo] += share[edge]
                    edge = edge + 1
                    more = np.flatnonzero(edge < last)
                    todo, edge, last = todo[more], edge[more], last[more]
                mass[nodes] = sums[nodes]
                if distance % reach == 0:
                    for later in range(len(found) - 1, -1, -1):
                        mass[nodes + later] /= mass[nodes]
        share /= sums[source]
        summed = np.cumsum(share)
        upto = summed - (summed[first] - share[first])[source]
        upto[first + degree - 1] = 1.0

        base = len(self)
        self.start.update(zip(new, (first[np.cumsum(lengths) - lengths] + base).tolist()))
        after = np.where(inner, first[np.minimum(target, len(codes) - 1)] + base, -1)
        for name, values in (("upto", upto), ("log_p", np.log(share)), ("next", after), ("node", first[source] + base), ("piece", piece)):
            setattr(self, name, np.concatenate([getattr(self, name), values]))

    def draw(self, nodes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A random path from each node to its unit's end: all edges in order, and each path's number of edges."""
        active = np.flatnonzero(nodes >= 0)
        at, keys = nodes[active], keys[active]
        counts = np.zeros(len(nodes), dtype=np.int64)
        steps = []
        while len(active):
            chance = uniforms(keys)
            above = np.flatnonzero(chance >= self.upto[at])
            while len(above):
                at[above] += 1
                above = above[chance[above] >= self.upto[at[above]]]
            steps.append((active, at))
            counts[active] += 1
            after = self.next[at]
            going = np.flatnonzero(after >= 0)
            active, at, keys = active[going], after[going], keys[going] + np.uint64(1)
        first = np.cumsum(counts) - counts
        out = np.empty(counts.sum(), dtype=np.int64)
        for s, (where, edges) in enumerate(steps):
            out[first[where] + s] = edges
        return out, counts


@dataclass
class Path:
    """A segmentation: its edges, the unit of each, and the cumulated log-probability."""

    edges: np.ndarray
    units: np.ndarray
    total: np.ndarray

    @property
    def log_p(self) -> float:
        return float(self.total[-1]) if len(self.total) else 0.0


@dataclass(order=True)
class Rest:
    """The segmentations that follow ``path`` up to edge ``lo`` and leave it before edge ``hi``.

    At ``lo`` they take none of the ``barred`` edges either.  ``value`` is minus the largest
    perturbed log-probability among them.
    """

    value: float
    path: Path = field(compare=False)
    lo: int = field(compare=False)
    hi: int = field(compare=False)
    barred: frozenset[int] = field(compare=False)


Draw = Generator[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray], list[tuple[np.ndarray, float, float]]]


def sample(lattices: Lattices, nodes: np.ndarray, starts: np.ndarray, seed: np.uint64, k: int) -> Draw:
    """Up to ``k`` different segmentations of the units with first ``nodes`` that lie at ``starts`` in the text.

    Yields the nodes and keys of paths to draw and is sent those paths, so that a caller
    can draw for many texts at once.  Returns piece ids, log-probability and the log of
    the chance to be in the sample, by falling perturbed value.
    """
    log_p, upto = lattices.log_p, lattices.upto
    places = np.arange(len(nodes))
    chances = iter(uniforms(seed - np.arange(1, 8 * k + 8, dtype=np.uint64)).tolist())
    queue: list[Rest] = []

    def push(path: Path, lo: int, hi: int, barred: frozenset[int], bound: float) -> None:
        if lo >= hi:
            return
        before = path.total[lo - 1] if lo else 0.0
        left = -expm1(path.total[hi - 1] - before) - sum(exp(log_p[e]) for e in barred)
        if left > 1e-12:
            # the largest of the set's perturbed values, given that it lies below ``bound``
            value = np.logaddexp(-bound, log(-log(next(chances))) - before - log(left))
            heapq.heappush(queue, Rest(float(value), path, lo, hi, barred))

    bound = -log(-log(next(chances)))
    edges, counts = yield nodes, seed + starts
    path = Path(edges, np.repeat(places, counts), np.cumsum(log_p[edges]))
    found = [path]
    push(path, 0, len(edges), frozenset(), bound)
    while len(found) < k and queue:
        r = heapq.heappop(queue)
        bound, old = -r.value, r.path
        # where the new segmentation leaves the old one, and by which edge
        before = old.total[r.lo - 1] if r.lo else 0.0
        gone = -np.expm1(old.total[r.lo : r.hi] - before) - sum(exp(log_p[e]) for e in r.barred)
        t = min(r.lo + int(np.searchsorted(gone, next(chances) * gone[-1], side="right")), r.hi - 1)
        barred = r.barred if t == r.lo else frozenset()
        edge = int(lattices.node[old.edges[t]])
        others = []
        while True:
            if edge != old.edges[t] and edge not in barred:
                others.append(edge)
            if upto[edge] >= 1.0:
                break
            edge += 1
        weights = np.cumsum(np.exp(log_p[others]))
        edge = others[min(int(np.searchsorted(weights, next(chances) * weights[-1], side="right")), len(others) - 1)]
        unit = int(old.units[t])
        later = nodes[unit:].copy()
        later[0] = lattices.next[edge]
        turn = np.uint64(len(found) << 40)
        edges, counts = yield later, seed + starts[unit:] + turn
        edges = np.concatenate([old.edges[:t], [edge], edges])
        path = Path(edges, np.concatenate([old.units[: t + 1], np.repeat(places[unit:], counts)]), np.cumsum(log_p[edges]))
        found.append(path)
        push(old, r.lo, t, r.barred, bound)
        push(old, t, t + 1, barred | {edge}, bound)
        push(old, t + 1, r.hi, frozenset(), bound)
        push(path, t + 1, len(edges), frozenset(), bound)
    limit = -queue[0].value if queue else -inf
    out = []
    for path in found:
        over = path.log_p - limit
        # log(1 - exp(-exp(over))), which is close to ``over`` where that is small
        out.append((lattices.piece[path.edges], path.log_p, over if over < -30 else 0.0 if over > 5 else log(-expm1(-exp(over)))))
    return out


def segment(lattices: Lattices, texts: list[str], keys: list[int], k: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """For each text up to ``k`` different segmentations: piece ids, log-probability, log inclusion chance."""
    parts = [units(t, lattices.vocabulary) for t in texts]
    lattices.add(list(set().union(*(p for p, _ in parts)) - lattices.start.keys()))
    seeds = uniforms(np.array(keys, dtype=np.int64).view(np.uint64)).view(np.uint64) * _M3
    running = {i: sample(lattices, np.array(list(map(lattices.start.__getitem__, p)), dtype=np.int64), at, s, k) for i, ((p, at), s) in enumerate(zip(parts, seeds))}
    out: list = [None] * len(texts)
    asked = {i: next(r) for i, r in running.items()}
    while asked:
        edges, counts = lattices.draw(np.concatenate([n for n, _ in asked.values()]), np.concatenate([s for _, s in asked.values()]))
        ends = np.cumsum(counts)
        wanted, asked, unit, edge = asked, {}, 0, 0
        for i, (nodes, _) in wanted.items():
            last = unit + len(nodes)
            end = int(ends[last - 1]) if last else 0
            try:
                asked[i] = running[i].send((edges[edge:end], counts[unit:last]))
            except StopIteration as done:
                out[i] = done.value
            unit, edge = last, end
    if lattices.spelled:
        spelled = lattices.spelled
        out = [[(np.array([x for p in ids.tolist() for x in (spelled[p] if p < 0 else (p,))]) if len(ids) and ids.min() < 0 else ids, *rest) for ids, *rest in found] for found in out]
    return out


def sample_segmentations(docs: DataFrame, vocabulary: Vocabulary, k: int = SAMPLES) -> DataFrame:
    """Up to ``k`` different random segmentations of every document.

    ``docs`` needs ``doc_id`` (long) and ``text``.  Returns ``doc_id, sample`` (from 1), ``pieces`` (ids),
    ``log_p`` and ``log_included``, the logarithms of the segmentation's probability and of its chance to
    be in the sample, and ``decodes``, whether the pieces spell the text again.  Texts with fewer segmentations get fewer rows.  A null text counts as
    empty, and a null key as zero; rows with equal keys and texts get equal samples.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices, decoder = Lattices(vocabulary), Decoder(vocabulary)
        for batch in batches:
            for rows in runs_by_length(batch, "text", CHUNK_CHARS):
                if len(lattices) > MAX_CACHED_EDGES:
                    lattices = Lattices(vocabulary)
                found = segment(lattices, rows.column("text").to_pylist(), rows.column("key").to_pylist(), k)
                flat = [x for own in found for x in own]
                sizes = [len(own) for own in found]
                row = pa.array(np.repeat(np.arange(len(found)), sizes))
                pieces = list_column([x[0] for x in flat], pa.int32())
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows.column("doc_id").take(row),
                    "sample": pa.array([n for size in sizes for n in range(1, size + 1)], pa.int32()),
                    "pieces": pieces,
                    "log_p": pa.array([x[1] for x in flat], pa.float64()),
                    "log_included": pa.array([x[2] for x in flat], pa.float64()),
                    "decodes": pc.equal(decoder.texts(pieces), rows.column("text").take(row)),
                })

    texts = docs.select("doc_id", F.coalesce("doc_id", F.lit(0)).cast("long").alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id long, sample int, pieces array<int>, log_p double, log_included double, decodes boolean")


def decode_segmentations(samples: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``samples`` with ``text``, which their ``pieces`` spell, in place of these; null pieces have a null text."""
    decoder = Decoder(vocabulary)

    @F.arrow_udf("string")
    def text(pieces: pa.Array) -> pa.Array:
        return decoder.texts(pieces)

    return samples.select(*(text("pieces").alias("text") if c == "pieces" else c for c in samples.columns))


def document_segmentations(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Two sampled segmentations of every document, each decoded again; the vocabulary lies in the folder ``TOKENIZER_DIR``, unless given."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sample_segmentations(read_table(spark, data_dir, "documents"), Vocabulary.load(model_path))
