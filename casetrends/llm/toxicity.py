"""Toxicity scores that see through disguised words.

An insult written as ``1d10t``, ``i.d.i.o.t``, ``i d i o t`` or ``idiiiot`` is a
word sent through a noisy channel. Its characters form a lattice: a symbol may
stand for a letter, separate letters or repeat one. The most likely letters
under a character language model restore the word (Viterbi). Words and their
beginnings then carry weights learned from labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrends.llm.tables import fold, table, with_arrays
from casetrends.llm.text import LOWER, slices, span_hashes, utf8, words

#: Letters that a symbol can stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "bg", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "+": "t", "|": "il", "(": "c",
}
#: Letters a-z are states 1 to 26; state 0 is a word's edge or any other character.
ALPHABET = "abcdefghijklmnopqrstuvwxyz"
#: Cost of reading a symbol as a letter, of skipping one, and of skipping a repeated letter.
#: Skipping a symbol that can stand for a letter costs more than any letter does.
SWAP, SKIP, REPEAT = 0.5, 1.0, 3.5
#: Lengths in bytes of the word beginnings that carry weights; the whole word does too.
STEMS = (4, 5, 6, 7, 8)
LETTER = np.isin(np.arange(256), [*range(97, 123), *range(128, 256)])
#: Documents that the classifier learns from, at most.
LEARN_FROM = 20_000


def letter_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each letter follows another, summed over the batches."""
    total = np.zeros(27 * 27, np.int64)
    state = np.zeros(256, np.int64)
    state[97:123] = np.arange(1, 27)
    for whole in batches:
        for batch in slices(whole, "text"):
            seen = state[LOWER[utf8(batch["text"])[0]]]
            total += np.bincount(seen[:-1] * 27 + seen[1:], minlength=27 * 27)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(27 * 27)), pa.array(total)], ["pair", "n"])


def letter_model(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Costs (negative log-probabilities) of each letter after another, counted over all texts."""
    counts = np.ones(27 * 27)
    pairs = docs.select(F.col(text).alias("text")).mapInArrow(letter_pairs, "pair long, n long")
    for row in pairs.groupBy("pair").agg(F.sum("n").alias("n")).collect():
        counts[row.pair] += row.n
    counts = counts.reshape(27, 27)
    return -np.log(counts / counts.sum(axis=1, keepdims=True))


def restore(word: str, costs: list[list[float]]) -> str:
    """The most likely letters behind a lower-case word.

    Letters outside a-z stay as they are. Ties go to the reading found first.
    """
    best: dict[int, tuple[float, str]] = {0: (0.0, "")}
    for c in word:
        new: dict[int, tuple[float, str]] = {}

        def reach(state: int, cost: float, text: str) -> None:
            if state not in new or cost < new[state][0]:
                new[state] = (cost, text)

        for state, (cost, text) in best.items():
            if c in ALPHABET:
                to = ALPHABET.index(c) + 1
                reach(to, cost + costs[state][to], text + c)
                if to == state:
                    reach(state, cost + REPEAT, text)
            elif ord(c) >= 128:
                reach(0, cost + costs[state][0], text + c)
            else:
                reach(state, cost + SKIP + 9 * (c in LOOKALIKES), text)
                for letter in LOOKALIKES.get(c, ""):
                    to = ALPHABET.index(letter) + 1
                    reach(to, cost + SWAP + costs[state][to], text + letter)
        best = new
    return min(((cost + costs[state][0], text) for state, (cost, text) in best.items()))[1]


class Restorer:
    """Disguised words of this process, each restored once; it starts anew beyond 100,000."""

    def __init__(self, costs: np.ndarray):
        self.costs, self.known = costs.tolist(), {}

    def __call__(self, word: bytes) -> bytes:
        if word not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            # A letter in excess of two is never spelling; long runs are cut down before the search.
            text = re.sub(r"(.)\1{2,}", r"\1\1", word.decode(errors="replace"))
            self.known[word] = restore(text, self.costs).encode()
        return self.known[word]


@lru_cache(1)
def _restorer(costs: bytes) -> Restorer:
    return Restorer(np.frombuffer(costs).reshape(27, 27))


def restored_words(column: pa.Array, costs: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words of the column with disguises undone: bytes, starts, ends and each word's row."""
    data, rows = utf8(column)
    data = LOWER[data]
    starts, ends, first = words(data, rows)
    owner = np.repeat(np.arange(len(rows) - 1), np.diff(first))
    core = LETTER | np.isin(np.arange(256), [ord(x) for x in LOOKALIKES if x not in "!(|+"])
    # Punctuation around a word is no part of it.
    inside = np.append(0, np.cumsum(core[data]))
    places = np.flatnonzero(core[data])
    some = inside[ends] > inside[starts]
    starts, ends, owner = starts[some], ends[some], owner[some]
    starts, ends = places[inside[starts]], places[inside[ends] - 1] + 1
    other = np.append(0, np.cumsum(~LETTER[data]))
    triple = np.zeros(len(data) + 1, np.int64)
    if len(data) > 2:
        triple[3:] = np.cumsum((data[2:] == data[1:-1]) & (data[1:-1] == data[:-2]))
    letters = (ends - starts) - (other[ends] - other[starts])
    long = ends - starts > 2
    odd = (letters > 0) & ((other[ends] > other[starts]) | long & (triple[ends] > triple[np.minimum(starts + 2, ends)]))
    # Three single characters or more in a row are one spaced-out word.
    single = ends - starts == 1
    joined = single & np.append(single[1:] & (owner[1:] == owner[:-1]), False)[:len(single)]
    edges = np.flatnonzero(np.diff(np.r_[False, joined, False].astype(np.int8)))
    undo, restorer = [], _restorer(costs)
    for a, b in zip(edges[::2], edges[1::2]):
        if b - a >= 2:
            undo.append((owner[a], restorer(data[starts[a:b + 1]].tobytes())))
    for i in np.flatnonzero(odd):
        undo.append((owner[i], restorer(data[starts[i]:ends[i]].tobytes())))
    plain = ~odd
    extra = np.frombuffer(b"".join(text for _, text in undo), np.uint8)
    stops = np.cumsum([len(text) for _, text in undo], dtype=np.int64) + len(data)
    begins = np.append(len(data), stops)[:len(undo)]
    return (np.concatenate([data, extra]), np.append(starts[plain], begins), np.append(ends[plain], stops),
            np.append(owner[plain], np.array([o for o, _ in undo], np.int64)))


def features(column: pa.Array, costs: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the words, then of their beginnings of each length, with the row of each."""
    data, starts, ends, owner = restored_words(column, costs)
    full = ends > starts
    starts, ends, owner = starts[full], ends[full], owner[full]
    yield span_hashes(data, starts, ends), owner
    for size in STEMS:
        long = ends - starts >= size
        yield span_hashes(data, starts[long], starts[long] + size) + np.uint64(size), owner[long]


def _evidence(labelled: DataFrame, costs: bytes) -> DataFrame:
    """For each feature, the toxic and the other documents that have it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                toxic = batch["toxic"].to_numpy(zero_copy_only=False).astype(np.int64)
                for keys, owner in features(batch["text"], costs):
                    order = np.lexsort((owner, keys))
                    keys, owner = keys[order], owner[order]
                    new = np.append(True, (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1]))[:len(keys)]
                    keys, owner = keys[new], owner[new]
                    at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
                    if len(at):
                        n = np.diff(np.append(at, len(keys)))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(keys[at].view(np.int64)), pa.array(np.add.reduceat(toxic[owner], at)), pa.array(n)],
                            ["key", "toxic", "n"])

    return labelled.select("text", "toxic").mapInArrow(count, "key long, toxic long, n long").groupBy("key").agg(
        F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))


def signals(column: pa.Array, model: dict) -> np.ndarray:
    """What the classifier looks at: for each text its summed weight, strongest weight and weighted words, per length."""
    n = len(column)
    total, top, hits = np.zeros(n), np.zeros(n), np.zeros(n)
    keys, weights = model["keys"], model["weights"]
    for found, owner in features(column, model["costs"]):
        if len(keys) and len(found):
            at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
            hit = keys[at] == found
            total += np.bincount(owner[hit], weights[at[hit]], n)
            np.maximum.at(top, owner[hit], weights[at[hit]])
            hits += np.bincount(owner[hit], minlength=n)
    return np.c_[np.ones(n), np.log1p(total), top, np.log1p(hits)]


def logistic(x: np.ndarray, y: np.ndarray, steps: int = 30, ridge: float = 0.1) -> np.ndarray:
    """Coefficients of a logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w = w + np.linalg.solve(hessian, x.T @ (y - p) - ridge * w)
    return w


def learn(labelled: DataFrame, docs: DataFrame) -> dict:
    """A model from ``labelled`` rows (``doc_id``, ``text``, ``toxic``); letter statistics come from all ``docs``.

    At most ``LEARN_FROM`` labelled rows are used, taken by hash. One half of them
    gives the words' weights, the other half the final score's coefficients.
    If either half lacks toxic or clean rows, nothing is learned and every text scores 0.
    """
    costs = letter_model(docs).tobytes()
    half = (F.xxhash64("doc_id", F.lit(1)) % 2 == 0)
    evidence = _evidence(labelled.where(half), costs)
    # Words in at least three toxic documents, mostly in toxic ones. The size of the sample bounds their number.
    told = evidence.where("toxic >= 3 AND toxic > 0.5 * n").toArrow()
    keys = told["key"].to_numpy().view(np.uint64)
    toxic, n = told["toxic"].to_numpy().astype(float), told["n"].to_numpy().astype(float)
    order = np.argsort(keys)
    model = {"costs": costs, "keys": keys[order], "weights": np.log((toxic + 0.5) / (n - toxic + 0.5) + 1)[order]}
    seen = with_arrays(labelled.where(~half), ["toxic"], {"text": "text"},
                       lambda batch: [pa.array(c) for c in signals(batch["text"], model).T],
                       "a double, b double, c double, d double", "text").toPandas()
    kinds = labelled.groupBy(half.alias("half")).agg(F.count_distinct("toxic").alias("kinds")).where("kinds > 1").count()
    model["score"] = logistic(seen[["a", "b", "c", "d"]].to_numpy(float), seen["toxic"].to_numpy(float)) if kinds == 2 else None
    return model


def score(docs: DataFrame, model: dict, keep: list[Column | str], text: str = "text") -> DataFrame:
    """``keep`` columns of each row, with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    A text that is null or empty scores like one without any telling word. If the model has
    learned nothing, all score 0, so none is taken for toxic.
    """

    def rate(batch: pa.RecordBatch) -> list[pa.Array]:
        if model["score"] is None:
            return [pa.array(np.zeros(len(batch))), pa.array(np.zeros(len(batch), np.int32))]
        p = 1 / (1 + np.exp(-np.clip(signals(batch["text"], model) @ model["score"], -30, 30)))
        return [pa.array(p), pa.array((p >= 0.5).astype(np.int32))]

    return with_arrays(docs, keep, {"text": text}, rate, "score double, predicted int", "text")


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int = LEARN_FROM) -> DataFrame:
    """Labelled documents to learn from: ``size`` at most, taken by hash, never from the held-out fold."""
    chosen = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").where(fold("doc_id", 5) != 0)
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(size))
    # At most ``size`` rows of two numbers: small enough to send to every task.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones of four folds out of five.

    Returns ``doc_id``, ``held_out`` (whether the row is in the fifth fold), ``score`` and ``predicted``.
    """
    docs = table(spark, data_dir, "documents")
    model = learn(labelled_sample(docs, table(spark, data_dir, "labels")), docs)
    return score(docs, model, ["doc_id", (fold("doc_id", 5) == 0).alias("held_out")])


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that are not scored as toxic, with all their columns. Without labels all stay."""
    model = learn(labelled_sample(docs, table(spark, data_dir, "labels")), docs)
    scored = score(docs, model, [F.struct("*").alias("row")])
    return scored.where("predicted = 0").select("row.*")
