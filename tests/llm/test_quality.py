"""Text measurements and rule weights compared with plain Python."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from casetrends.llm import quality
from tests.conftest import data_dir


def expected(text):
    text = text or ""
    words = [w.decode() for w in text.encode().split()]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if x.strip(" \t\n\r\f\v")]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated), "n_lines": len(lines),
            "n_different_words": len(set(words)), "n_letters": sum(c.isalpha() for c in text),
            "n_capitals": sum(c.isupper() for c in text)}


def texts():
    """Made-up texts with repeated passages and lines, odd white space and symbols."""
    pick = random.Random(3)
    out = [None, "", " \n\v", "one", "# & <b> |", "É a b c ß", "x " * 8, "x " * 9, "\n\nA.\nA.\n\nA. \n"]
    for _ in range(60):
        words = [pick.choice(["da", "Es", "über", "x#", "ÇA", "no."]) + str(pick.randint(0, 9)) for _ in range(pick.randint(5, 60))]
        words += words[pick.randint(0, 9):][:pick.randint(0, 25)] * pick.randint(0, 3)
        out.append("".join(w + pick.choice([" ", " ", " ", "\n", " \t", "\r\f"]) for w in words))
    return out


def test_measurements_equal_their_definition(spark):
    made = texts()
    docs = spark.createDataFrame([(k or None, t, "x") for k, t in enumerate(made)] + [(5, "twice", "y")], "doc_id int, text string, n_words string")
    rows = quality.judged(docs).collect()
    assert len(rows) == len(made) + 1
    for row in rows:
        if row.doc_id == 5 and row.n_words == 1:
            continue
        want = expected(made[row.doc_id or 0])
        assert {name: row[name] for name in want} == want, made[row.doc_id or 0]
        assert row.base_failed == (want["n_words"] < 20 or 100 * want["n_repeat_words"] > 30 * want["n_words"])
        assert not (row.base_failed and row.kept) and 0 <= row.quality <= 1


def test_trust_in_rules_equals_a_plain_estimate(spark):
    pick = random.Random(1)
    names = list(quality.RULES)
    patterns = [tuple(pick.choice([1, 1, 1, 0, -1]) for _ in names) for _ in range(40)]
    counts = [(*p, pick.randint(1, 500)) for p in sorted(set(patterns))]
    got = quality.learned(spark.createDataFrame(counts, [*names, "texts"]))

    share, right = quality.SHARE, [quality.TRUST] * len(names)
    for _ in range(quality.ROUNDS):
        good = []
        for *votes, _ in counts:
            a = share * math.prod(g if v == 1 else 1 - g for v, (g, _) in zip(votes, right) if v)
            b = (1 - share) * math.prod(1 - b if v == 1 else b for v, (_, b) in zip(votes, right) if v)
            good.append(a / (a + b))
        new = []
        for k in range(len(names)):
            sums = {(kind, vote): sum(r[-1] * (q if kind else 1 - q) for r, q in zip(counts, good) if r[k] == vote)
                    for kind in (0, 1) for vote in (-1, 1)}
            new.append(tuple((sums[kind, vote] + 10 * start) / (sums[kind, vote] + sums[kind, -vote] + 10)
                             for kind, vote, start in ((1, 1, 0.95), (0, -1, 0.5))))
        share = (sum(r[-1] * q for r, q in zip(counts, good)) + 5) / (sum(r[-1] for r in counts) + 10)
        change = max(abs(x - y) for a, b in zip(new, right) for x, y in zip(a, b))
        right = new
        if change < quality.CLOSE:
            break
    assert got.share == pytest.approx(share)
    assert [v for pair in got.right.values() for v in pair] == pytest.approx([v for pair in right for v in pair])


def test_verdicts_agree_with_labels(spark):
    folder = data_dir("sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").selectExpr("doc_id AS id", "quality AS good")
    rows = quality.document_quality(spark, folder).where("NOT base_failed").join(labels, [F.col("id") == F.col("doc_id")]).collect()
    assert sum(r.kept == (r.good == 1) for r in rows) > 0.95 * len(rows)
    bad = [r for r in rows if r.good == 0]
    assert sum(not r.kept for r in bad) > 0.8 * len(bad)


def test_no_documents(spark):
    assert quality.judged(spark.createDataFrame([], "doc_id long, text string")).count() == 0
