"""Conversation repair against an exhaustive search of edits, on small made-up conversations."""

from __future__ import annotations

import collections
import heapq
import itertools
import random
import re

import pytest

from chalut.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string, cost double, audit int"
BLANK = " \t\n\v\f\r"


def search(rows: list[tuple[str, bool, bool]]) -> tuple[int, str, list]:
    """Cheapest edits, the first in ASCII order among equals, of rows given as (role, must go, truncated): all
    edit strings by cost until one leaves a well-formed conversation."""
    queue = [(0, "", 0, ())]
    while True:
        cost, edits, at, out = heapq.heappop(queue)
        initials = "".join(role[:1] for role, _ in out)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, edits, list(out)
        if not re.fullmatch("s?(ua)*u?", initials):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 5, edits + "I", at, (*out, (role, None))))
        if at < len(rows):
            role, gone, truncated = rows[at]
            heapq.heappush(queue, (cost + 2, edits + "D", at + 1, out))
            if not gone:
                heapq.heappush(queue, (cost + 5 * truncated, edits + "K", at + 1, (*out, (role or "?", at))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 1 + 5 * truncated, edits + "R", at + 1, (*out, (new, at))))


def test_all_short_conversations():
    """Every sequence of up to three rows of every kind, across the edges of blocks."""
    roles = ["system", "user", "assistant", "tool"]
    kinds = [(r, False, t) for r in roles for t in (False, True)] + [("user", True, False)]
    for n in range(4):
        for rows in itertools.product(kinds, repeat=n):
            data = bytes(cr.kind(r[0], cr.BLANK if gone else cr.TRUNCATED if cut else cr.FINE) for r, gone, cut in rows)
            cost, edits, _ = search(list(rows))
            assert cr.tables().repair(data) == (cost, edits), rows


def test_long_conversation_costs_little_to_look_up():
    """A hundred thousand rows, against a plain dynamic programme."""
    draw = random.Random(4)
    data = bytes(draw.choice([0, 2, 2, 2, 3, 4, 4, 4, 5, 6, 8]) for _ in range(100_000))
    costs = cr.AT_END
    for row in reversed(data):
        costs = cr.before(row, costs)
    cost, edits = cr.tables().repair(data)
    assert cost == costs[cr.START] and len(edits) - edits.count("I") == len(data)


@pytest.fixture(scope="module")
def conversations() -> dict[int, list[tuple]]:
    """Conversations made up for the test, with NULLs, blank and repeated rows, strange roles and long texts."""
    draw = random.Random(9)
    texts = ["Fine.", "Why?", "no end", "", " \t", None, "Ends in spaces! \n", "x" * 50_000 + ".", " ", "a\nb."]
    roles = ["user", "user", "assistant", "assistant", "system", None, "", "tool"]
    out = {i: [(draw.choice([None, *range(9)]), draw.choice(roles), draw.choice(texts)) for _ in range(draw.randint(1, 7))] for i in range(120)}
    out[500] = [(i, ("user", "assistant")[i % 2], f"Row {i}.") for i in range(3000)]
    return out


def test_repair_equals_search(spark, conversations):
    rows = [(c, *row, 0.5, 1) for c, own in conversations.items() for row in own]
    table = spark.createDataFrame(rows, SCHEMA).repartition(7)
    report = cr.stored_report(table)
    repaired = collections.defaultdict(list)
    for r in cr.repair(table, report).collect():
        repaired[r.conv_id].append((r.position, r.role, r.text))
    found = {r.conv_id: r for r in report.collect()}
    assert found.keys() == conversations.keys()
    for c, own in conversations.items():
        own = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in own), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
        faults, seen, kinds = collections.Counter(), set(), []
        for _, role, text in own:
            said = text.rstrip(BLANK)
            fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else ""
            seen.add((role, text))
            faults[fault] += 1
            kinds.append((role, fault in ("blank", "duplicate"), fault == "truncated"))
        turns = {t for t, *_ in own if t is not None}
        r = found[c]
        assert (r.blank, r.duplicate, r.truncated) == (faults["blank"], faults["duplicate"], faults["truncated"])
        assert r.gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
        assert r.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(own))
        cost, edits, out = search(kinds) if c < 500 else (0, "K" * 3000, [(role, i) for i, (_, role, _) in enumerate(own)])
        assert (r.cost, r.audit) == (cost, edits)
        assert repaired[c] == [(i, role, "" if at is None else own[at][2]) for i, (role, at) in enumerate(out)]


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert cr.inspect(none).count() == cr.repair(none, cr.inspect(none)).count() == 0
