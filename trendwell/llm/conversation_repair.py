"""Repair conversations so that user and assistant take turns, at the least cost.

Turns may be kept, given to the other speaker, deleted, or inserted.  The repair grammar has a symbol for each pair
of places in the pattern "system?, then user and assistant in turn": it derives the edits that lead from one
place to the other.  In normal form a symbol derives either one turn's edit, with insertions around it, or two
symbols that meet in a common place.  Parsing fills a table of spans, from single turns to
the whole conversation, with each symbol's cheapest edits (ties: the least audit string).

With these symbols every way to part a span gives the same cells, so a span is made from its two halves only.
Long conversations are therefore parsed in blocks, side by side, and the blocks' cells are combined.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from trendwell.llm.work import staged

BLOCK_TURNS = 1024
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
TRUNCATED_COST = 5
#: Places in the pattern and where each speaker leads: the start, after system, after user, after assistant.
STEPS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
ENDS = (0, 3)
PROPER_PAIRS = ("su", "ua", "au")
WORDS = r"[^\x20\x09-\x0D]"

Cells = dict[tuple[int, int], tuple[int, str]]


def _joined(left: Cells, right: Cells) -> Cells:
    """Cells of a span from those of its two parts."""
    out: Cells = {}
    for (start, via), (cost, audit) in left.items():
        for (place, end), (more, edits) in right.items():
            if via == place:
                new = cost + more, audit + edits
                out[start, end] = min(out.get((start, end), new), new)
    return out


_STAY: Cells = {(place, place): (0, "") for place in range(4)}
_INSERT = _STAY | {(place, end): (COSTS["I"], "I") for (place, speaker), end in STEPS.items() if speaker != "s"}
#: No cheapest repair inserts more than two turns in one place: two reach every place that more do.
INSERTIONS = _joined(_INSERT, _INSERT)


def _turn(speaker: str, fault: str) -> Cells:
    """Cells of a single turn and insertions before it; ``fault`` is b (blank), d (duplicate), t (truncated) or a dot."""
    edits: Cells = {(place, place): (COSTS["D"], "D") for place in range(4)}
    if fault not in "bd":
        extra = TRUNCATED_COST if fault == "t" else 0
        for (place, wanted), end in STEPS.items():
            if wanted == speaker:
                edits[place, end] = COSTS["K"] + extra, "K"
            elif wanted != "s":
                edits[place, end] = COSTS["R"] + extra, "R"
    return _joined(INSERTIONS, edits)


def parse(turns: str) -> Cells:
    """Cells of a span of turns, each given by its speaker's initial and its fault, bottom-up by span length."""
    codes = [turns[i : i + 2] for i in range(0, len(turns), 2)]
    known = {code: _turn(*code) for code in set(codes)}
    spans = [known[code] for code in codes]
    while len(spans) > 1:
        spans = [_joined(*spans[i : i + 2]) if i + 1 < len(spans) else spans[i] for i in range(0, len(spans), 2)]
    return spans[0] if spans else _STAY


def cheapest(blocks: list[Cells]) -> tuple[int, list[tuple[int, str]]]:
    """Cost of the cheapest repair of successive blocks, and where each block starts in the pattern with its edits."""
    best: dict[int, tuple[int, str, list[tuple[int, str]]]] = {0: (0, "", [])}
    for cells in [*blocks[:-1], *(_joined(b, INSERTIONS) for b in blocks[-1:])]:
        ways = [(end, (cost + more, audit + edits, [*path, (start, edits)])) for start, (cost, audit, path) in best.items() for (place, end), (more, edits) in cells.items() if place == start]
        best = {end: min(way for e, way in ways if e == end) for end in {e for e, _ in ways}}
    cost, _, path = min(best[end] for end in ENDS if end in best)
    return cost, path


_CELLS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
_PATH = pa.struct([("cost", pa.int64()), ("blocks", pa.list_(pa.struct([("start", pa.int32()), ("edits", pa.string())])))])
_TURNS = pa.list_(pa.struct([("taken", pa.int32()), ("role", pa.string())]))


@F.arrow_udf(from_arrow_type(_CELLS))
def _parsed(turns: pa.Array) -> pa.Array:
    # most conversations have the same few forms
    known = {t: [{"start": s, "end": e, "cost": c, "audit": a} for (s, e), (c, a) in parse(t).items()] for t in set(turns.to_pylist())}
    return pa.array([known[t] for t in turns.to_pylist()], _CELLS)


@F.arrow_udf(from_arrow_type(_PATH))
def _cheapest(blocks: pa.Array) -> pa.Array:
    found = [cheapest([{(c["start"], c["end"]): (c["cost"], c["audit"]) for c in cells} for cells in own]) for own in blocks.to_pylist()]
    return pa.array([{"cost": cost, "blocks": [{"start": s, "edits": e} for s, e in path]} for cost, path in found], _PATH)


def replay(turns: str, start: int, edits: str) -> list[tuple[int | None, str | None]]:
    """The turns that ``edits`` leave: the number of the old turn, or None if inserted, and the new role, or None if kept."""
    out: list[tuple[int | None, str | None]] = []
    place, taken = start, 0
    for edit in edits:
        if edit == "K":
            out.append((taken, None))
            place = STEPS[place, turns[2 * taken]]
        elif edit != "D":
            out.append((None if edit == "I" else taken, "assistant" if place == 2 else "user"))
            place = 3 if place == 2 else 2
        taken += edit != "I"
    return out


@F.arrow_udf(from_arrow_type(_TURNS))
def _replayed(turns: pa.Array, starts: pa.Array, edits: pa.Array) -> pa.Array:
    rows = map(replay, turns.to_pylist(), starts.to_pylist(), edits.to_pylist())
    return pa.array([[{"taken": t, "role": r} for t, r in own] for own in rows], _TURNS)


def faulty_turns(turns: DataFrame) -> DataFrame:
    """All turns in order, each with its first fault.

    Turns with the same number are ordered by role and text.

    ``turns`` needs ``conv_id, turn, role, text``.  Returns these with ``pos``, a number that rises from turn to turn, and
    ``fault``: b (blank), d (an earlier turn has the same role and text), t (cut off: no closing mark at the end) or a dot.
    """
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    # equal turns are counted first, so that one repeated very often stays a single row on the way
    rows = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
    first = rows.groupBy("conv_id", "role", "text").agg(F.min(F.struct("turn")).alias("first"))
    rows = rows.join(first, ["conv_id", "role", "text"]).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    fault = (
        F.when(~F.col("text").rlike(WORDS), "b")
        .when((F.col("copy") > 1) | ~F.col("turn").eqNullSafe(F.col("first.turn")), "d")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "t")
        .otherwise(".")
    )
    rows = rows.select("conv_id", "turn", "role", "text", fault.alias("fault"), "copy", F.substring("text", 1, 64).alias("opening"), F.xxhash64("text").alias("mark"))
    order = ["conv_id", "turn", "role", "opening", "mark", "copy"]
    # ranges also part a very long conversation
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "turn", "role", "text", "fault", F.monotonically_increasing_id().alias("pos"))
    return staged(rows, "faulty-turns")


def repair_edits(turns: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation in the result of ``faulty_turns``.

    Returns ``conv_id, cost``, ``illegal`` (neighbouring turns whose speakers may not follow each other) and ``blocks``: spans of the
    conversation with their first ``pos``, their ``turns`` (initial and fault of each), where they ``start`` in the pattern and their ``edits``.
    """
    code = F.concat(F.rpad(F.substring("role", 1, 1), 1, " "), "fault")
    blocks = turns.groupBy("conv_id", F.floor(F.col("pos") / BLOCK_TURNS).alias("block")).agg(F.sort_array(F.collect_list(F.struct("pos", code.alias("code")))).alias("own"))
    blocks = blocks.select("conv_id", F.struct(F.col("own")[0]["pos"].alias("pos"), F.array_join("own.code", "").alias("turns")).alias("block"))
    blocks = blocks.withColumn("cells", _parsed("block.turns"))
    whole = blocks.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("block", "cells"))).alias("own"))
    whole = whole.select("conv_id", "own.block", _cheapest("own.cells").alias("best"))
    speakers = F.regexp_replace(F.array_join("block.turns", ""), r"(?s)(.).", "$1")
    pairs = F.transform(F.sequence(F.lit(1), F.length(speakers)), lambda i: F.substring(speakers, i, F.lit(2)))
    illegal = F.size(F.filter(pairs, lambda p: (F.length(p) == 2) & ~p.isin(*PROPER_PAIRS)))
    joined = F.zip_with("block", "best.blocks", lambda b, e: F.struct(b["pos"].alias("pos"), b["turns"].alias("turns"), e["start"].alias("start"), e["edits"].alias("edits")))
    return whole.select("conv_id", "best.cost", illegal.cast("long").alias("illegal"), joined.alias("blocks"))


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, place, role, text``, with ``place`` ordering a conversation's turns."""
    left = edits.select("conv_id", F.inline("blocks")).select("conv_id", "pos", F.posexplode(_replayed("turns", "start", "edits")).alias("i", "new"))
    left = left.select("conv_id", F.struct("pos", "i").alias("place"), (F.col("pos") + F.col("new.taken")).alias("pos"), F.col("new.role").alias("given"))
    found = left.join(turns.select("pos", "role", "text"), "pos", "left")
    return found.select("conv_id", "place", F.coalesce("given", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and repair of each conversation listed in ``conversations`` (``conv_id``).

    Returns ``conv_id, gaps`` (turn numbers that are missing), ``blank, duplicate, truncated, illegal, cost, audit`` (the edits'
    initials: keep, rerole, delete, insert) and ``repaired_sha256`` of the lines ``role:text``.  A conversation
    without turns has zeros and empty strings.  A null role or text counts as a space, turns without a number come
    first, and rows without ``conv_id`` take no part.
    """
    turns = faulty_turns(turns)
    edits = staged(repair_edits(turns), "repair-edits")
    lines = repaired_turns(turns, edits).groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", F.concat_ws(":", "role", "text").alias("line")))).alias("own"))
    lines = lines.select("conv_id", F.array_join("own.line", "\n").alias("repaired"))
    numbers = turns.groupBy("conv_id", "turn").agg(*(F.count_if(F.col("fault") == f).alias(name) for f, name in (("b", "blank"), ("d", "duplicate"), ("t", "truncated"))))
    gaps = F.max("turn") - F.min("turn") + 1 - F.count("turn")
    counts = numbers.groupBy("conv_id").agg(gaps.cast("long").alias("gaps"), *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")))
    audits = edits.select("conv_id", "illegal", "cost", F.array_join("blocks.edits", "").alias("audit"))
    found = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct()
    for part in (counts, audits, lines):
        found = found.join(part, "conv_id", "left")
    found = found.fillna(0, ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]).fillna("", ["audit", "repaired"])
    return found.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", F.sha2("repaired", 256).alias("repaired_sha256"))
