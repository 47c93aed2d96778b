"""Repair of conversations whose turns are missing, repeated, cut off or under the wrong role.

A sound conversation is empty or has user and assistant in turn, the user
first and the assistant last, perhaps behind one system turn.  The cheapest
edits that make one are found by dynamic programming over how the repaired
part can end so far.  All that matters of a turn is its role's initial and its
fault, so equal turns in a row form a run, and a run is crossed in one step:
its transition, a min-plus matrix, is raised to the run's length by binary
powers, which are kept for all conversations.  The choices are then unrolled
turn by turn.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.turns import conversation_blocks, ordered_turns
from tempora.llm.word_pieces import parts_of
from tempora.workspace import RunFolder

WHITE = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")

#: What a repaired part can end with: nothing yet, a system, a user or an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
#: The state after a turn of each role, where it may follow.
FOLLOWS = {"s": {EMPTY: SYSTEM}, "u": {EMPTY: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: The inserted turns that end a conversation from each state, and their cost.
ENDINGS = ("", "II", "I", "")
DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1

#: A turn's symbol tells the initial of its role, "x" for any other, and its first fault.
INITIALS = "suax"
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
SYMBOLS = {(i, fault): chr(ord("A") + 4 * k + fault) for k, i in enumerate(INITIALS) for fault in range(4)}
MEANING = {symbol: turn for turn, symbol in SYMBOLS.items()}
IMPOSSIBLE = 1 << 40

Vector = tuple[int, ...]
Matrix = tuple[Vector, ...]


def wanted(state: int) -> str:
    """The role, user or assistant, that may follow."""
    return "assistant" if state == USER else "user"


@lru_cache(maxsize=None)
def edits_at(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """The ways to get past a turn from ``state``: their letters, cost and next state."""
    initial, fault = MEANING[symbol]
    ways, inserted, paid = [], "", 0
    for _ in STATES:
        ways.append((inserted + "D", paid + DELETE, state))
        if fault in (SOUND, TRUNCATED):
            extra = CUT_OFF if fault == TRUNCATED else 0
            if state in FOLLOWS.get(initial, {}):
                ways.append((inserted + "K", paid + extra, FOLLOWS[initial][state]))
            ways.append((inserted + "R", paid + extra + REROLE, FOLLOWS[wanted(state)[0]][state]))
        inserted, paid, state = inserted + "I", paid + INSERT, FOLLOWS[wanted(state)[0]][state]
    return ways


@lru_cache(maxsize=None)
def power(symbol: str, k: int) -> Matrix:
    """The cheapest way from each state to each over 2**k turns of ``symbol``."""
    if k:
        half = power(symbol, k - 1)
        return tuple(tuple(min(a[m] + half[m][j] for m in STATES) for j in STATES) for a in half)
    rows = []
    for state in STATES:
        costs = [IMPOSSIBLE] * len(STATES)
        for _, cost, then in edits_at(symbol, state):
            costs[then] = min(costs[then], cost)
        rows.append(tuple(costs))
    return tuple(rows)


@lru_cache(maxsize=1 << 16)
def cross(symbol: str, length: int, after: Vector) -> Vector:
    """The cost from each state before a run of ``length`` turns, given those behind it."""
    k = 0
    while length:
        if length & 1:
            after = tuple(min(c + a for c, a in zip(row, after, strict=True)) for row in power(symbol, k))
        length, k = length >> 1, k + 1
    return after


@lru_cache(maxsize=1 << 16)
def choose(symbol: str, state: int, after: Vector) -> tuple[str, int]:
    """The cheapest edits at one turn and the next state; among equally cheap ones, those first in the alphabet."""
    _, letters, then = min((cost + after[then], letters, then) for letters, cost, then in edits_at(symbol, state))
    return letters, then


def relative(costs: Vector) -> tuple[Vector, int]:
    """Costs less the smallest, which few vectors are, and the smallest."""
    least = min(costs)
    return tuple(c - least for c in costs), least


def cheapest_edits(blocks: list[str]) -> tuple[int, list[tuple[int, str]]]:
    """The repair of a conversation given as the symbols of its blocks: its cost, and each block's first state and edits.

    Edits are K for keep, R for a new role, D for delete and I for insert, in order.
    """
    runs = [(b, symbol, len(list(same))) for b, symbols in enumerate(blocks) for symbol, same in groupby(symbols)]
    behind, cost = relative(tuple(INSERT * len(e) for e in ENDINGS))
    afters = []
    for _, symbol, length in reversed(runs):
        afters.append(behind)
        behind, more = relative(cross(symbol, length, behind))
        cost += more
    state, repaired, b = EMPTY, [], -1
    letters: list[str] = []
    for (block, symbol, length), after in zip(runs, reversed(afters), strict=True):
        while b < block:
            b, letters = b + 1, []
            repaired.append((state, letters))
        within = [after]
        for _ in range(length - 1):
            within.append(relative(cross(symbol, 1, within[-1]))[0])
        for ahead in reversed(within):
            chosen, state = choose(symbol, state, ahead)
            letters.append(chosen)
    letters.append(ENDINGS[state])
    return cost + behind[EMPTY], [(s, "".join(found)) for s, found in repaired]


def apply_edits(edits: str, state: int, turns: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """The turns (role, text) after ``edits`` from ``state`` on; an inserted one has no text."""
    rows, repaired = iter(turns), []
    for letter in edits:
        role, text = (wanted(state), "") if letter == "I" else next(rows)
        if letter == "D":
            continue
        if letter == "R":
            role = wanted(state)
        repaired.append((role, text))
        state = FOLLOWS[role[0]][state]
    return repaired


def edit_cost(edits: str, symbols: str) -> int:
    """What ``edits`` of turns with these ``symbols`` cost."""
    rows, cost = iter(symbols), 0
    for letter in edits:
        if letter == "I":
            cost += INSERT
        else:
            cut_off = MEANING[next(rows)][1] == TRUNCATED
            cost += DELETE if letter == "D" else (REROLE if letter == "R" else 0) + CUT_OFF * cut_off
    return cost


def with_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ordered turns (conv_id, turn, role, text, seen) with ``symbol`` in place of ``seen``."""
    last = None
    for batch in batches:
        symbols = []
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            _, _, role, text, seen = row
            said = text.rstrip(WHITE)
            fault = BLANK if not said else DUPLICATE if seen or row == last else SOUND if said.endswith(SENTENCE_ENDS) else TRUNCATED
            symbols.append(SYMBOLS[role[:1] if role[:1] in FOLLOWS else "x", fault])
            last = row
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(symbols, pa.string())], names=["conv_id", "turn", "role", "text", "symbol"])


def with_seen(rows: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, seen): ``seen`` if an earlier turn of the conversation has the same role and text.

    Rows equal in turn, role and text are not told apart here.
    """
    said = F.md5(F.concat_ws("\n", F.octet_length("role"), "role", "text"))
    keyed = rows.select("conv_id", "turn", "role", "text", F.xxhash64("conv_id").alias("conv"), said.alias("said"))
    first = keyed.groupBy("conv", "said").agg(
        F.count(F.lit(1)).alias("n"), F.bool_or(F.col("turn").isNull()).alias("unnumbered"), F.min("turn").alias("first_turn")
    ).where("n > 1").drop("n")
    first = RunFolder(rows.sparkSession, "repeated-turns").write(first, "first")
    seen = F.coalesce(F.col("turn").isNotNull() & (F.col("unnumbered") | (F.col("turn") > F.col("first_turn"))), F.lit(False))
    return keyed.join(first, ["conv", "said"], "left").select("conv_id", "turn", "role", "text", seen.alias("seen"))


def repair_conversations(rows: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation in ``rows`` (conv_id, turn, role, text).

    Returns (conv_id, part, block, whole, gaps, blank, duplicate, truncated,
    illegal, cost, edits, repaired).  A conversation is one row, or, where it
    reaches over the rows that one task holds, several in order of ``part`` and
    ``block``: its numbers are their sums, its edits and repaired turns theirs
    joined.  ``whole`` marks rows that are certainly complete conversations.

    A turn's first fault counts: ``blank`` (white space only), ``duplicate``
    (role and text of an earlier turn) or ``truncated`` (no full stop,
    exclamation or question mark at the end).  ``gaps`` counts missing turn
    numbers, ``illegal`` neighbours that may not follow each other.  ``edits``
    has K for each turn kept, R (cost 2) for one given the other role, D (3)
    for one deleted, as blank and duplicate ones must be, and I (2) for an
    empty turn put in; a truncated turn that stays costs 1 more.  Of equally
    cheap edits, the first in the alphabet are taken.

    Turns go by number, null first; those of one number by role and text.
    Null roles and texts are empty ones, null ids make one conversation, and
    an empty table gives no rows.  Other columns are not read.
    """
    run = RunFolder(rows.sparkSession, "conversations")
    kind = rows.schema["conv_id"].dataType.simpleString()
    turn = "struct<turn: long, role: string, text: string, symbol: string>"
    given = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    gathered = ordered_turns(with_seen(given)).mapInArrow(
        lambda batches: conversation_blocks(with_symbols(batches)),
        f"conv_id {kind}, part int, block int, whole boolean, turns array<{turn}>",
    )
    blocks = run.write(gathered.withColumn("symbols", F.array_join("turns.symbol", "")), "blocks")
    edges = blocks.where("NOT whole").groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("part", "block", "symbols", F.array_max("turns.turn").alias("last_turn")))).alias("blocks")
    )
    # At most a few rows for each task and for every 20,000 turns of a long conversation.
    edges = run.write(edges.mapInArrow(repair_across_blocks, "part int, block int, state int, edits string, before string, last_turn long"), "edges")
    faults = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    return blocks.join(edges, ["part", "block"], "left").select(
        "conv_id", "part", "block", "whole", "turns", "symbols", "state", "edits", "before", "last_turn"
    ).mapInArrow(
        repair_blocks, f"conv_id {kind}, part int, block int, whole boolean, {faults}, edits string, repaired array<struct<role: string, text: string>>"
    )


def repair_across_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block of a conversation that may have several: its first state, its edits, and the symbol and turn number before it."""
    schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("state", pa.int32()), ("edits", pa.string()), ("before", pa.string()), ("last_turn", pa.int64())])
    for batch in batches:
        found = []
        for blocks in batch.column("blocks").to_pylist():
            _, repaired = cheapest_edits([b["symbols"] for b in blocks])
            before, turn = "", None
            for b, (state, edits) in zip(blocks, repaired, strict=True):
                found.append({"part": b["part"], "block": b["block"], "state": state, "edits": edits, "before": before, "last_turn": turn})
                before, turn = b["symbols"][-1], b["last_turn"]
        yield pa.RecordBatch.from_pylist(found, schema)


def repair_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's faults, cost, edits and repaired turns; blocks without edits are whole conversations."""
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    same = ["conv_id", "part", "block", "whole"]
    for batch in parts_of(batches):
        numbers, all_edits, all_repaired = [], [], []
        columns = (batch.column(c).to_pylist() for c in ("turns", "symbols", "state", "edits", "before", "last_turn"))
        for turns, symbols, state, edits, before, turn in zip(*columns, strict=True):
            if edits is None:
                cost, ((state, edits),) = cheapest_edits([symbols])
            else:
                cost = edit_cost(edits, symbols)
            met = [t["turn"] for t in turns if t["turn"] is not None]
            gaps = sum(b - a - 1 for a, b in pairwise(met if turn is None else [turn, *met]) if b > a)
            faults = [MEANING[s][1] for s in symbols]
            initials = [MEANING[s][0] for s in (before or "") + symbols]
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in pairwise(initials))
            numbers.append((gaps, faults.count(BLANK), faults.count(DUPLICATE), faults.count(TRUNCATED), illegal, cost))
            all_edits.append(edits)
            repaired = apply_edits(edits, state, [(t["role"], t["text"]) for t in turns])
            all_repaired.append([{"role": role, "text": text} for role, text in repaired])
        turn_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        yield pa.RecordBatch.from_arrays(
            [*map(batch.column, same), *(pa.array(c, pa.int64()) for c in zip(*numbers, strict=True)), pa.array(all_edits), pa.array(all_repaired, turn_type)],
            names=[*same, *counts, "edits", "repaired"],
        )
