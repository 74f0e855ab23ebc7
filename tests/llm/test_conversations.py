"""Conversation repair against an exhaustive search; all turns are made up for the test."""

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from imoflow.llm import conversations as cv

SPACE = " \t\n\v\f\r"


def cheapest(kinds):
    """Least cost and first audit, by Dijkstra's search over (turn, last role) with the audit in the key."""
    legal = {"": "su", "s": "u", "u": "a", "a": "u"}
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, i, last = heapq.heappop(heap)
        if i == len(kinds) and last in ("", "a"):
            return cost, audit
        if (i, last) in done:
            continue
        done.add((i, last))
        for role in legal[last]:
            if role != "s":
                heapq.heappush(heap, (cost + 2, audit + "I", i, role))
        if i < len(kinds):
            initial, fault = kinds[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, last))
            if fault in ("", "truncated"):
                more = fault == "truncated"
                for role in legal[last]:
                    if role != "s":
                        heapq.heappush(heap, (cost + 2 + more, audit + "R", i + 1, role))
                    if role == initial:
                        heapq.heappush(heap, (cost + more, audit + "K", i + 1, role))


def expected(rows):
    """Report and repaired text of one conversation, from (turn, role, text) rows."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    kinds, seen = [], set()
    for _, role, text in rows:
        bare = text.strip(SPACE)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else ""
        seen.add((role, text))
        kinds.append((role[:1], fault))
    cost, audit = cheapest(kinds)
    lines, i, last = [], 0, ""
    for edit in audit:
        role = "assistant" if last == "u" else "user"
        if edit == "I":
            lines.append(role + ":")
        else:
            _, own, text = rows[i]
            i += 1
            if edit == "D":
                continue
            role = own if edit == "K" else role
            lines.append(f"{role}:{text}")
        last = role[0]
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    pairs = [a[0] + b[0] for a, b in zip(kinds, kinds[1:])]
    count = lambda name: sum(f == name for _, f in kinds)
    illegal = sum(p not in ("su", "ua", "au") for p in pairs)
    return (gaps, count("blank"), count("duplicate"), count("truncated"), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("block", [cv.BLOCK, 3])
def test_repairs_are_the_cheapest(spark, block):
    rnd, rows = random.Random(5), []
    for conv in [*range(150), None]:
        for turn in range(rnd.randint(1, 40 if conv == 7 else 9)):
            role = rnd.choice(["system", "user", "assistant", "user", "assistant", "tool", None])
            text = rnd.choice(["Yes.", "Is it?", "No", " ", None, "Well!\n", f"So {turn}.", f"Then {turn}", "é."])
            rows.append((conv, rnd.choice([turn, turn, turn + 1, None]), role, text, turn))
    # Columns that share names with the operator's own.
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, at long").repartition(7)
    report, repaired = cv.repair_conversations(turns, block=block)
    digests = {r["conv_id"]: r["sha256"] for r in cv.conversation_digests(repaired).collect()}
    by_conv = defaultdict(list)
    for conv, *row in rows:
        by_conv[conv].append(row[:3])
    got = {r["conv_id"]: (*r[1:], digests.get(r["conv_id"], hashlib.sha256(b"").hexdigest())) for r in report.collect()}
    assert got == {conv: expected(r) for conv, r in by_conv.items()}


def test_no_turns(spark):
    report, repaired = cv.repair_conversations(spark.createDataFrame([], "conv_id string, turn int, role string, text string"))
    assert report.count() == repaired.count() == cv.conversation_digests(repaired).count() == 0
