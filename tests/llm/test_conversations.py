"""Conversation repair against a search over all edits, on made-up turns."""

import hashlib
import heapq
import random
import re

import pytest

from queueframe.llm.conversations import repair_conversations

ROLES = {"user": "u", "assistant": "a"}


def faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        words = re.sub(r"[\x20\x09-\x0D]", "", text)
        out.append("blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(rows):
    """Edits in order of (cost, letters) until one gives a legal conversation."""
    found = faults(rows)
    queue = [(0, "", 0, "", ())]  # cost, letters, rows done, initials, lines
    while queue:
        cost, audit, i, initials, lines = heapq.heappop(queue)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, "\n".join(lines)
        new = [(cost + 2, audit + "I", i, initials + r[0], (*lines, r + ":")) for r in ROLES]
        if i < len(rows):
            _, role, text = rows[i]
            new.append((cost + 3, audit + "D", i + 1, initials, lines))
            if found[i] not in ("blank", "duplicate"):
                extra = found[i] == "truncated"
                new.append((cost + extra, audit + "K", i + 1, initials + role[0], (*lines, f"{role}:{text}")))
                new += [(cost + 2 + extra, audit + "R", i + 1, initials + r[0], (*lines, f"{r}:{text}")) for r in ROLES]
        for option in new:
            if re.fullmatch("s?(ua)*u?", option[3]):
                heapq.heappush(queue, option)


def expected(conversation, rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    found, turns = faults(rows), [r[0] for r in rows if r[0] is not None]
    initials = "".join(r[1][0] for r in rows)
    cost, audit, text = cheapest(rows)
    return (conversation, max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *[found.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(initials[i:i + 2] not in ("su", "ua", "au") for i in range(len(initials) - 1)), cost, audit, hashlib.sha256(text.encode()).hexdigest())


@pytest.mark.parametrize("block", [1_000, 2])
def test_repairs_are_the_cheapest(spark, block):
    r = random.Random(7)
    talks = {}
    for c in range(150):
        turns = r.sample([None, *range(12)], r.randrange(1, 7))
        talks[c] = [(t, r.choice(["user", "assistant", "system", "tool"]), r.choice(["Yes.", "No!", "cut", " \t", "", f"Turn {t}?", f"part {t}"])) for t in turns]
        if c % 5 == 0:
            talks[c].append(talks[c][0])  # a repeated row
    rows = [(c, *row, 1) for c, talk in talks.items() for row in talk]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, block int")
    got = sorted(tuple(x) for x in repair_conversations(table, block).collect())
    assert got == [expected(c, talk) for c, talk in talks.items()]


def test_unusual_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert repair_conversations(spark.createDataFrame([], schema)).collect() == []
    out = repair_conversations(spark.createDataFrame([(None, 1, None, None), (None, 2, "user", "x" * 2_000_000 + ".")], schema)).collect()
    assert [(r.conv_id, r.blank, r.audit, r.cost) for r in out] == [(None, 1, "DKI", 5)]
