"""Language-model scores of documents, next to a plain word-frequency score.

Word counts cover the whole corpus. Words that make up a fair share of all tokens
are few, so every task gets their counts; only the rare words are joined. No word
is frequent enough there to burden a single task.
"""

from __future__ import annotations

import copy
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from casetrends.llm.attention import BATCH, CONTEXT, WINDOW, Attention, id_classes, id_codes, windows
from casetrends.llm.tables import fold, stored, table, with_arrays
from casetrends.llm.text import IS_SPACE, LOWER, encode, id_column, id_type, ids_of, parts, span_hashes, tokenizer, utf8, words
from casetrends.llm.tokens import id_counts

#: Share of all tokens from which on a word's count goes to every task: at most two million words.
FREQUENT = 5e-7
#: The attention weights are learned in rounds, each from twice as many texts as the one before.
ROUNDS, RATE = 7, 0.01
#: Small corpora are gone through several times, for about this many steps.
STEPS = 1000
WORD, PAIR, TEXT = 0, 1, 2


def normal(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row starts with A-Z in lower case and all white space as spaces."""
    data, rows = utf8(column)
    data = LOWER[data]
    data[IS_SPACE[data]] = 32
    return data, rows


def token_ids(column: pa.Array, vocabulary: str, end: int) -> tuple[np.ndarray, np.ndarray]:
    ids, rows = encode(vocabulary, *normal(column))
    return np.insert(ids, rows[1:], end), rows + np.arange(len(rows))


def untrained(counts: np.ndarray, vocabulary: str) -> Attention:
    """A model with the classes and codes that suit how often each id occurs."""
    tokens = tokenizer(vocabulary)
    names = [tokens.id_to_token(i) or "" for i in range(tokens.get_vocab_size())] + ["end"]
    counts = np.pad(counts, (0, len(names) - len(counts))).astype(float)
    return Attention(id_classes(counts, names), *id_codes(counts, names))


def train(model: Attention, docs: DataFrame, width: np.dtype, n_ids: int) -> None:
    """Learns the attention weights from every window of all texts' ``ids``.

    Each text belongs to one round. In a round every task starts from the same weights and trains on
    its own texts; then the weights of all tasks are averaged by how many windows they have seen.
    """
    end = len(model.classes) - 1
    passes = -(-STEPS * BATCH // max(n_ids // (WINDOW - CONTEXT), BATCH))
    share = F.pmod(F.xxhash64("ids"), F.lit(1 << ROUNDS - 1))
    sent = docs.sparkSession.sparkContext.broadcast(model)
    for number in range(ROUNDS):
        rate, weights = RATE * (1 - number / ROUNDS), model.w

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, random = copy.copy(sent.value), np.random.default_rng(1)
            own.w = weights

            def drawn() -> Iterator[tuple[np.ndarray, np.ndarray]]:
                for batch in parts(batches, "ids"):
                    inputs, targets, _ = windows(*ids_of(batch["ids"], width), end)
                    for _ in range(passes):
                        order = random.permutation(len(inputs))
                        for at in range(0, len(order), BATCH):
                            yield inputs[order[at:at + BATCH]], targets[order[at:at + BATCH]]

            n = own.train(drawn(), rate)
            if n:
                learned = np.concatenate([x.ravel() for x in own.w.values()])
                yield pa.RecordBatch.from_pydict({"n": [n], "weights": [learned.tobytes()]})

        chosen = docs.where((share >= (1 << number >> 1)) & (share < 1 << number)).select("ids")
        found = chosen.mapInArrow(run, "n long, weights binary").collect()
        if found:
            mean = np.average([np.frombuffer(x.weights, np.float32) for x in found], axis=0, weights=[x.n for x in found])
            model.w = model.split(mean.astype(np.float32))


def tokenized(docs: DataFrame, vocabulary: str, end: int) -> DataFrame:
    """``docs`` with the token ``ids`` of each ``text``."""
    width = id_type(vocabulary, end)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            ids = id_column(*token_ids(batch["text"], vocabulary, end), width)
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], [*batch.schema.names, "ids"])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("ids", BinaryType())]))


def corpus_counts(docs: DataFrame, classes: np.ndarray, width: np.dtype) -> DataFrame:
    """Counts over all texts: words by hash, ids by the class before them, and texts (``kind``, ``key``, ``n``)."""
    end = len(classes) - 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            data, rows = normal(batch["text"])
            starts, ends, _ = words(data, rows)
            ids, first = ids_of(batch["ids"], width)
            before = np.roll(ids, 1)
            before[first[:-1]] = end
            for kind, keys in ((WORD, span_hashes(data, starts, ends)),
                               (PAIR, classes[before].astype(np.uint64) * np.uint64(end + 1) + ids.astype(np.uint64))):
                keys, n = np.unique(keys, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)), pa.array(n)],
                    ["kind", "key", "n"])
            yield pa.RecordBatch.from_pydict({"kind": pa.array([TEXT], pa.int32()), "key": [0], "n": [len(batch)]})

    return docs.select("text", "ids").mapInArrow(count, "kind int, key long, n long").groupBy("kind", "key").agg(
        F.sum("n").alias("n"))


def scored(docs: DataFrame, training: Column, vocabulary: str, keep: list[Column | str], text: str = "text") -> DataFrame:
    """``keep`` columns of each row with scores of its text, learned from the rows that meet ``training``.

    Tokens are the words and one end. ``n_known`` of the ``n_tokens`` occur in the ``train_tokens``.
    ``base_score`` adds up the logarithms (base 10) of the tokens' smoothed frequencies. ``score`` is the
    attention model's logarithm for the text with A-Z in lower case and white space as spaces.
    A null text is empty: it has only the end. Without training texts every token is unknown.
    Texts are tokenized once, for counting and scoring.
    """
    names = docs.select(*keep).columns
    kept = [f"kept_{i}" for i in range(len(names))]
    docs = docs.select(*((F.col(c) if isinstance(c, str) else c).alias(k) for c, k in zip(keep, kept)),
                       F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("learned"))
    end = tokenizer(vocabulary).get_vocab_size()
    width = id_type(vocabulary, end)
    docs = stored(tokenized(docs, vocabulary, end), "score-ids", compression="zstd")
    learned = docs.where("learned")
    id_totals = id_counts(learned, width)
    model = untrained(id_totals, vocabulary)
    counts = stored(corpus_counts(learned, model.classes, width), "counts")
    pairs = counts.where(f"kind = {PAIR}").select("key", "n").toArrow()  # at most one row for each class and id
    model.learn_ids(pairs["key"].to_numpy(), pairs["n"].to_numpy())
    train(model, learned, width, int(id_totals.sum()))
    found = counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("keys")).collect()
    n = {row.kind: row.n for row in found}
    n_texts, total = n.get(TEXT, 0), n.get(TEXT, 0) + n.get(WORD, 0)
    distinct = sum(row.keys for row in found if row.kind == WORD) + (n_texts > 0)
    word_counts = counts.where(f"kind = {WORD}").select("key", "n")
    often = word_counts.where(F.col("n") >= max(FREQUENT * total, 1)).toArrow()
    order = np.argsort(often["key"].to_numpy().view(np.uint64))
    sent = docs.sparkSession.sparkContext.broadcast(
        (model, often["key"].to_numpy().view(np.uint64)[order], often["n"].to_numpy()[order]))
    norm = float(np.log10(total + 0.1 * (distinct + 1)))

    def rate(batch: pa.RecordBatch) -> list[pa.Array]:
        model, keys, n = sent.value
        data, rows = normal(batch["text"])
        starts, ends, first = words(data, rows)
        sizes = np.diff(first)
        owner = np.repeat(np.arange(len(batch)), sizes)
        hashes = span_hashes(data, starts, ends)
        at = np.minimum(np.searchsorted(keys, hashes), max(len(keys) - 1, 0))
        hit = keys[at] == hashes if len(keys) else np.zeros(len(hashes), bool)
        known = np.bincount(owner[hit], minlength=len(batch)) + (n_texts > 0)
        base = np.log10(n_texts + 0.1) - norm * (sizes + 1)
        if hit.any():
            base += np.bincount(owner[hit], np.log10(n[at[hit]] + 0.1), len(batch))
        rare = np.append(0, np.cumsum(np.bincount(owner[~hit], minlength=len(batch)))).astype(np.int32)
        x, y, row = windows(*ids_of(batch["ids"], width), end)
        score = np.bincount(row, model.log_probabilities(x, y).sum(axis=1), len(batch)) / np.log(10)
        return [pa.array(sizes + 1), pa.array(known), pa.array(base), pa.array(score),
                pa.ListArray.from_arrays(pa.array(rare), pa.array(hashes[~hit].view(np.int64)))]

    rows = stored(with_arrays(docs, [*kept, F.monotonically_increasing_id().alias("score_row")], {"text": "text", "ids": "ids"}, rate,
                              "n_tokens long, known long, base double, score double, rare array<long>",
                              "text"), "scores")
    rare = rows.select("score_row", F.explode("rare").alias("key")).join(word_counts, "key", "left").groupBy("score_row").agg(
        F.count("n").alias("also_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("also_base"))
    return rows.join(rare, "score_row", "left").select(
        *(F.col(k).alias(name) for k, name in zip(kept, names)), "n_tokens", (F.col("known") + F.coalesce("also_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("also_base", F.lit(0.0))).alias("base_score"), "score")


def document_scores(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Scores of all texts of the ``documents`` table, learned from nine folds out of ten (see ``scored``).

    ``held_out`` tells whether a row is in the tenth fold.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = table(spark, data_dir, "documents")
    held_out = fold("doc_id", 10) == 0
    return scored(docs, ~held_out, vocabulary, ["doc_id", held_out.alias("held_out")])

