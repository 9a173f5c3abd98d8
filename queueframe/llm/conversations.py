"""Repair of conversations whose turns are missing, repeated, cut short or out of order.

A repaired conversation is empty or an optional system turn followed by pairs of a user and an
assistant turn.  Of all edits that lead there the cheapest are taken, and of equally cheap ones
the alphabetically first.  Both are decided by one integer: its high digits hold the cost, and
below them every turn owns a fixed window of three digits for the letters of its edits, padded with
zeros at the end.  So the weight of an edit depends on its turn alone, weights add up, and the
smallest sum over a small graph is the answer.

Conversations are cut into blocks that are solved for every state a block can be entered and left
in; a second, equal search over blocks picks the states.  No task holds the turns of a long conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
import pyspark.sql.functions as F
from pyspark import TaskContext
from pyspark.sql import DataFrame

from queueframe.llm.common import map_batches, stored

BLANKS = " \t\n\v\f\r"
FULL_STOPS = ".!?"
# The last turn of the conversation so far: none, system, user or assistant.
NONE, SYSTEM, USER, ASSISTANT = STATES = range(4)
FOLLOWERS = {NONE: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ROLE_OF = {USER: "user", ASSISTANT: "assistant"}
# What is left to insert behind the last turn.
CLOSING = {NONE: [], SYSTEM: ["user", "assistant"], USER: ["assistant"], ASSISTANT: []}
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
LETTERS = " DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
DIGIT_BITS = 3
WINDOW_BITS = 3 * DIGIT_BITS
# Faults by their code in a block: no fault, cut short, and the two that must go.
FINE, TRUNCATED, BLANK, DUPLICATE = "ftbd"


def _window(letters: list[int]) -> int:
    """Up to three letters as digits, with zeros at the end."""
    return sum(x << DIGIT_BITS * (2 - i) for i, x in enumerate(letters))


def _turn_edges(initial: str, fault: str) -> dict[tuple[int, int], tuple]:
    """For a turn, by the states before and after it: cost, window, roles inserted before it, and
    the turn's new role ('' keeps it, None deletes it)."""
    best: dict[tuple[int, int], tuple] = {}
    for start in STATES:
        state, inserted = start, []
        for _ in range(3):
            choices = [(DELETE, state, None)]
            if fault in (FINE, TRUNCATED):
                if initial in FOLLOWERS[state]:
                    choices.append((KEEP, FOLLOWERS[state][initial], ""))
                choices += [(REROLE, s, ROLE_OF[s]) for s in FOLLOWERS[state].values() if s in ROLE_OF]
            for letter, end, role in choices:
                cost = COSTS[INSERT] * len(inserted) + COSTS[letter] + (fault == TRUNCATED and letter != DELETE)
                edge = cost, _window([INSERT] * len(inserted) + [letter]), tuple(inserted), role
                if (start, end) not in best or edge[:2] < best[start, end][:2]:
                    best[start, end] = edge
            state = next(s for s in FOLLOWERS[state].values() if s in ROLE_OF)
            inserted = [*inserted, ROLE_OF[state]]
    return best


EDGES = {i + f: _turn_edges(i, f) for i in "sua-" for f in (FINE, TRUNCATED, BLANK, DUPLICATE)}


def smallest_sums(steps: list[dict[tuple[int, int], tuple]], bits: int, start: int) -> tuple[dict[int, int], list[dict[int, int]]]:
    """The least weight of reaching each state from ``start`` through all steps, and for each step
    and state the one before it.  A step's edges hold a cost and a code of ``bits`` bits."""
    high, sums, before = bits * len(steps), {start: 0}, []
    for i, edges in enumerate(steps):
        low, new, back = high - bits * (i + 1), {}, {}
        for (a, b), edge in edges.items():
            if a in sums:
                weight = sums[a] + (edge[0] << high) + (edge[1] << low)
                if b not in new or weight < new[b]:
                    new[b], back[b] = weight, a
        sums = new
        before.append(back)
    return sums, before


def _path(before: list[dict[int, int]], end: int) -> list[int]:
    """All states on the way to ``end``, the first one included."""
    states = [end]
    for back in reversed(before):
        states.append(back[states[-1]])
    return states[::-1]


def _initial(role: str) -> str:
    return role[:1] if role[:1] in ("s", "u", "a") else "-"


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Turns in order as blocks of at most ``size`` turns of one conversation."""
    def turns() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*[c.to_pylist() for c in batch.columns])

    number = TaskContext.get().partitionId() << 33
    last = None
    for conversation, rows in groupby(turns(), key=lambda r: r[0]):
        rows, held = iter(rows), True
        while held:
            held = [r for _, r in zip(range(size), rows)]
            if not held:
                break
            kinds = []
            for row in held:
                _, turn, role, text, seen = row
                words = text.rstrip(BLANKS)
                repeated = seen or row[:4] == last
                last = row[:4]
                fault = BLANK if not words else DUPLICATE if repeated else FINE if words[-1] in FULL_STOPS else TRUNCATED
                kinds.append(_initial(role) + fault)
            numbered = [r[1] for r in held if r[1] is not None]
            paths = {(a, b): w for a in STATES for b, w in smallest_sums([EDGES[k] for k in kinds], WINDOW_BITS, a)[0].items()}
            high = WINDOW_BITS * len(kinds)
            codes = {w & (1 << high) - 1 for w in paths.values()}
            rank = {code: i for i, code in enumerate(sorted(codes))}
            edges = [x for (a, b), w in paths.items() for x in (a, b, w >> high, rank[w & (1 << high) - 1])]
            yield pa.RecordBatch.from_pylist([{
                "conv_id": conversation, "block": number, "kinds": kinds, "edges": edges, "roles": [r[2] for r in held], "texts": [r[3] for r in held],
                "turns": len(set(numbered)), "first_turn": min(numbered, default=None), "last_turn": max(numbered, default=None)}], _BLOCK_SCHEMA)
            number += 1


_BLOCK_SCHEMA = pa.schema([("conv_id", pa.int64()), ("block", pa.int64()), ("kinds", pa.list_(pa.string())), ("edges", pa.list_(pa.int64())),
                           ("roles", pa.list_(pa.string())), ("texts", pa.list_(pa.string())), ("turns", pa.int64()),
                           ("first_turn", pa.int64()), ("last_turn", pa.int64())])


def _by_conversation(task: Callable[[int, Iterator[dict]], list[dict]], schema: pa.Schema) -> Callable:
    """``task`` for each conversation of rows sorted by it, with its rows one at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist())
        for conversation, own in groupby(rows, key=lambda r: r["conv_id"]):
            yield pa.RecordBatch.from_pylist(task(conversation, own), schema)
    return run


def _chosen_states(conversation: int, blocks: Iterator[dict]) -> list[dict]:
    """In which states the best repair enters and leaves each block."""
    numbers, steps = [], []
    for block in blocks:
        numbers.append(block["block"])
        e = block["edges"]
        steps.append({(e[i], e[i + 1]): (e[i + 2], e[i + 3]) for i in range(0, len(e), 4)})
    closing = {(s, NONE): (COSTS[INSERT] * len(CLOSING[s]), len(CLOSING[s])) for s in STATES}
    sums, before = smallest_sums([*steps, closing], 4, NONE)
    states = _path(before, NONE)
    return [{"conv_id": conversation, "block": n, "enter": a, "leave": b} for n, a, b in zip(numbers, states, states[1:])]


_CHOICE_SCHEMA = pa.schema([("conv_id", pa.int64()), ("block", pa.int64()), ("enter", pa.int32()), ("leave", pa.int32())])


def _repaired(conversation: int, blocks: Iterator[dict]) -> list[dict]:
    """Counts, edits and the repaired text's digest of one conversation, block by block."""
    out = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
    digest, written, audit, before, state = hashlib.sha256(), False, [], "", NONE
    first = last = None
    turns = 0

    def write(role: str, text: str) -> None:
        nonlocal written
        digest.update(f"{chr(10) if written else ''}{role}:{text}".encode())
        written = True

    for block in blocks:
        if block["turns"]:
            turns += block["turns"] - (block["first_turn"] == last)  # a turn may end one block and begin the next
            first, last = block["first_turn"] if first is None else first, block["last_turn"]
        kinds = block["kinds"]
        for name, fault in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED)):
            out[name] += sum(k[1] == fault for k in kinds)
        initials = before + "".join(k[0] for k in kinds)
        out["illegal"] += sum(initials[i:i + 2] not in ("su", "ua", "au") for i in range(len(initials) - 1))
        before = initials[-1]
        steps = [EDGES[k] for k in kinds]
        states = _path(smallest_sums(steps, WINDOW_BITS, block["enter"])[1], block["leave"])
        for edges, a, b, role, text in zip(steps, states, states[1:], block["roles"], block["texts"]):
            cost, window, inserted, new_role = edges[a, b]
            out["cost"] += cost
            audit.append("".join(LETTERS[window >> shift & 7] for shift in (6, 3, 0)).strip())
            for extra in inserted:
                write(extra, "")
            if new_role is not None:
                write(new_role or role, text)
        state = block["leave"]
    for extra in CLOSING[state]:
        write(extra, "")
        audit.append(LETTERS[INSERT])
        out["cost"] += COSTS[INSERT]
    return [{"conv_id": conversation, "gaps": last - first + 1 - turns if turns else 0, **out, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}]


_REPAIR_SCHEMA = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
                            ("audit", pa.string()), ("repaired_sha256", pa.string())])


def repair_conversations(turns: DataFrame, block_turns: int = 1_000) -> DataFrame:
    """The faults of every conversation and its cheapest repair.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored, and a null role or text
    is read as one space.  Turns are taken by number, nulls first; those of one number by role and
    a hash of the text.  Keeping a turn is free; making it a user or assistant turn costs 2, deleting
    it 3, inserting an empty turn 2.  Blank turns and repeats of an earlier role and text must go; a turn
    that stays without ending in ``.``, ``!`` or ``?`` costs 1.

    Returns ``conv_id``; ``gaps`` (missing numbers); ``blank, duplicate, truncated`` (turns by their
    first fault); ``illegal`` (neighbours whose roles do not follow each other); ``cost``; ``audit``,
    the initials of keep, rerole, delete and insert in order; and ``repaired_sha256`` of the lines
    ``role:text``.  Rows without ``conv_id`` are one conversation; an empty table gives no rows.
    Long conversations are solved in blocks of ``block_turns`` turns, which doesn't change the result.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    rows = rows.withColumn("hash", F.xxhash64("role", "text")).withColumn("place", F.coalesce("turn", F.lit(-2**63)))
    repeats = (rows.groupBy("conv_id", "hash").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
               .filter("n > 1").select(F.col("conv_id").alias("c"), F.col("hash").alias("h"), "first"))
    marked = rows.join(repeats, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("hash") == F.col("h")), "left")
    order = ["conv_id", "place", "role", "hash"]
    marked = (marked.repartitionByRange(*order).sortWithinPartitions(*order)
              .select("conv_id", "turn", "role", "text", F.coalesce(F.col("place") > F.col("first"), F.lit(False)).alias("seen")))
    blocks = stored(map_batches(marked, partial(_blocks, size=block_turns), "conv_id long, block long, kinds array<string>, edges array<long>, roles array<string>, "
                                "texts array<string>, turns long, first_turn long, last_turn long"), "conversation-blocks")

    def in_order(df: DataFrame) -> DataFrame:
        return df.repartition("conv_id").sortWithinPartitions("conv_id", "block")

    chosen = map_batches(in_order(blocks.select("conv_id", "block", "edges")), _by_conversation(_chosen_states, _CHOICE_SCHEMA),
                         "conv_id long, block long, enter int, leave int").drop("conv_id")
    return map_batches(in_order(blocks.drop("edges").join(stored(chosen, "block-states"), "block")), _by_conversation(_repaired, _REPAIR_SCHEMA),
                       "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
                       "repaired_sha256 string")
