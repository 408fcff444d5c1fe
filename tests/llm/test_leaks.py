"""Benchmark items of all lengths, planted in made-up texts with as many edits as are allowed."""

import random

import pyarrow as pa
import pytest

from casetrends.llm import leaks


def distance(item, text):
    """The fewest edits between the item and any part of the text."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        last, row[0] = row[:], i
        for k, other in enumerate(text, 1):
            row[k] = min(last[k] + 1, row[k - 1] + 1, last[k - 1] + (word != other))
    return min(row)


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 12, 15, 25])
def test_items_of_any_length_are_found(n):
    pick = random.Random(n)

    def made(size):
        return [f"w{int(pick.paretovariate(0.4)) % 5000}" for _ in range(size)]

    items = [made(n) for _ in range(150)]
    texts = []
    for item in items:
        own = item[:]
        for _ in range(n // 5):
            at = pick.randrange(len(own))
            own[at:at + pick.choice([0, 1, 1])] = pick.choice([[], ["new"], ["new"]])
        texts.append(made(40) + own + made(30))
    found = leaks.find(pa.array([" ".join(t) for t in texts]), leaks.Items([" ".join(i) for i in items]))
    got = {(row, i) for row, own in enumerate(found) for i, _, _ in own}
    want = {(row, i) for row, text in enumerate(texts) for i, item in enumerate(items) if distance(item, text) <= leaks.EDITS * n}
    assert got <= want and len(got) >= (1 if n < leaks.SHORT else 0.9) * len(want) and len(want) >= 150


def test_short_items_do_not_drop_documents(spark, tmp_path):
    docs = spark.createDataFrame([(1, "one two three four five six seven eight nine"), (2, "one two"), (3, None)], "doc_id long, text string")
    for name, text, kept in (("short", "one", 3), ("long", "One, two three! four five six seven eight", 2)):
        spark.createDataFrame([(7, text)], "item_id long, text string").write.parquet(str(tmp_path / name / "benchmark.parquet"))
        assert leaks.without_leaks(spark, docs, str(tmp_path / name)).count() == kept
    assert leaks.without_leaks(spark, docs, str(tmp_path / "short"), 1).count() == 1
