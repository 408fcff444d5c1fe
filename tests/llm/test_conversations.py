"""Repairs compared with a search through all edits of short conversations."""

import hashlib
import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from casetrends.llm import conversations

SPACE = " \t\n\r\f\v"


def expected(rows):
    """The report of one conversation, from its (turn, role, text) rows: cheapest, then least, edits first."""
    rows = sorted(((t, r or " " if r != "" else "", " " if x is None else x) for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.strip(SPACE)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    queue = [(0, "", 0, "", ())]
    done = set()
    while True:
        cost, audit, i, roles, out = heapq.heappop(queue)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            break
        # Whatever comes next depends on the turn and the pattern so far only.
        if (i, len(roles) > 0, roles[-1:]) in done:
            continue
        done.add((i, len(roles) > 0, roles[-1:]))
        steps = [("I", 5, i, role, "") for role in ("user", "assistant")]
        if i < len(rows):
            _, role, text = rows[i]
            steps.append(("D", 2, i + 1, None, ""))
            if faults[i] in ("", "truncated"):
                more = 5 * (faults[i] == "truncated")
                steps += [("K", more, i + 1, role, text), ("R", 1 + more, i + 1, "user", text), ("R", 1 + more, i + 1, "assistant", text)]
        for letter, price, j, role, text in steps:
            new = roles if role is None else roles + (role[:1] or "?")
            if re.fullmatch("s?(ua)*u?", new):
                heapq.heappush(queue, (cost + price, audit + letter, j, new, out if role is None else (*out, f"{role}:{text}")))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256("\n".join(out).encode()).hexdigest()), list(out)


def made_up(seed, many, longest):
    """Invented chat turns with every kind of fault."""
    pick = random.Random(seed)
    rows = []
    for conv in range(many):
        for k in range(pick.randint(1, longest)):
            role = pick.choice(["user", "assistant"] * 4 + ["system", "tool", "", None])
            text = pick.choice(["Yes.", "No!", "Why? ", "I am", "", " \n", None, f"Number {k}.", f"Part {k}"])
            rows += [(conv if conv else None, pick.choice([k, k, k, k + 1, None]), role, text)] * pick.choice([1, 1, 1, 1, 2, 3])
    return rows


@pytest.mark.parametrize("page", [4096, 3])
def test_repairs_are_the_cheapest_and_least(spark, page):
    # Small pages also try conversations that are spread over many.
    rows = made_up(page, 150, 14)
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("copies", F.lit("x"))
    want = {c: expected([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    got = {r.conv_id: tuple(r)[1:] for r in conversations.repair_report(frame, page).collect()}
    assert got == {c: report for c, (report, _) in want.items()}
    turns = {}
    for r in sorted(conversations.repaired_turns(frame, page).collect(), key=lambda r: (r.part, r.place)):
        turns.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert turns == {c: out for c, (_, out) in want.items() if out}


def test_no_conversations(spark):
    frame = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversations.repair_report(frame).count() == 0
