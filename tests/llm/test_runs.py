"""Runs compared with a search through all periods of short texts."""

import random

import numpy as np
import pytest

from casetrends.llm import runs


def expected(words):
    """All runs of a text by definition, as (start, length, period)."""
    found, spans = [], set()
    for q in range(1, len(words) // 3 + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            # A stretch of a smaller period was found before.
            if end - start >= max(24, 3 * q) and not any(a <= start and end <= b and q % p == 0 for a, b, p in spans):
                spans.add((start, end, q))
                found.append((start, end - start, q))
            start = end - q + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def kept(words, found):
    gone = {i for start, length, q in found for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def texts():
    """Made-up texts with repeats of all lengths, in and beside each other."""
    pick = random.Random(5)
    out = [None, "", " \n\t", "one", "a " * 24, "a " * 23, "a b " * 300, ("a " * 30 + "b ") * 4, "é x " * 40]
    for k in range(150):
        words = [pick.choice("abcdefgh"[:pick.choice([2, 8])]) + str(pick.randint(0, 60) * (k % 3)) for _ in range(pick.randint(0, 90))]
        for _ in range(pick.randint(1, 3)):
            a = pick.randint(0, len(words))
            part = (words[a:a + pick.randint(1, 45)] or ["x"]) * pick.randint(2, 9)
            words[a:a] = part[:len(part) - pick.randint(0, 3)]
        out.append(pick.choice([" ", "\n", " \t"]).join(words))
    return out


@pytest.mark.parametrize("tile", [runs.TILE, 1])
def test_runs_equal_their_definition(spark, tile):
    # The smallest tiles cut most runs into many pieces.
    made = texts()
    docs = spark.createDataFrame([(k if k else None, t, k) for k, t in enumerate(made)] + [(7, made[7], 0), (7, "b " * 50, 0)],
                                 "doc_id long, text string, period long")
    got = sorted((r.doc_id or 0, r.collapsed, [tuple(x) for x in r.runs]) for r in runs.collapsed(docs, tile=tile).collect())
    want = []
    for k, text in [*enumerate(made), (7, made[7]), (7, "b " * 50)]:
        words = [w.decode() for w in (text or "").encode().split()]
        found = expected(words)
        want.append((k, kept(words, found), found))
    assert got == sorted(want)


def test_no_documents(spark):
    assert runs.collapsed(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_stretches_of_one_word_give_one_run():
    assert list(runs.fragments(np.full(5000, 7, np.uint64), 1600, 10_000)) == [(1, 0, 5000)]
