"""Exact deduplication by composable fingerprints.

A text's fingerprint is a polynomial of its bytes modulo two primes. Chunks are
hashed side by side and combined by shifting each by the length before it, so a
huge text costs no more per byte than a short one. Equal fingerprints only
propose copies; the texts behind them are then compared chunk by chunk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrends.llm.tables import stored, table
from casetrends.llm.text import LOWER, slices, utf8

PRIMES = np.array([2**31 - 1, 2**31 - 19], np.uint64)
BASES = np.array([1_132_489_523, 1_806_125_717], np.uint64)
#: Bytes that are hashed as one chunk, and bytes that are compared as one part.
CHUNK, PART = 1024, 1 << 16
#: Bits of the filter that marks repeated fingerprints: 8 MB for any number of documents.
FILTER_BITS = 1 << 26


def powers(bases: np.ndarray, n: int) -> np.ndarray:
    """``bases ** 0 .. n-1`` modulo the primes, one column for each."""
    out = np.ones((1, 2), np.uint64)
    step = bases % PRIMES
    while len(out) < n:
        out = np.concatenate([out, out * step % PRIMES])
        step = step * step % PRIMES
    return out[:n]


WEIGHTS = powers(BASES, CHUNK + 1)
#: The weights in 16-bit halves: sums of a chunk's products then are exact in floating point.
HALVES = np.concatenate([WEIGHTS[:CHUNK] & np.uint64(0xFFFF), WEIGHTS[:CHUNK] >> np.uint64(16)], axis=1).astype(float)


def combine(left: np.ndarray, left_size: int, right: np.ndarray) -> np.ndarray:
    """Fingerprint of two texts joined together, from theirs and the first one's length in bytes."""
    shift = np.array([pow(int(b), left_size, int(p)) for b, p in zip(BASES, PRIMES)], np.uint64)
    return (left + right * shift % PRIMES) % PRIMES


def fingerprints(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Fingerprint of each row's bytes (two columns, one for each prime)."""
    chunks = -(-np.diff(rows) // CHUNK)
    first = np.cumsum(chunks) - chunks
    grid = np.zeros((int(chunks.sum()), CHUNK), np.uint8)
    flat = grid.reshape(-1)
    for a, b, to in zip(rows[:-1].tolist(), rows[1:].tolist(), (first * CHUNK).tolist()):
        flat[to:to + b - a] = data[a:b]
    sums = np.concatenate([(part.astype(float) @ HALVES).astype(np.uint64) for part in np.array_split(
        grid, len(grid) // 4096 + 1)])
    hashes = (sums[:, :2] + (sums[:, 2:] % PRIMES << np.uint64(16))) % PRIMES
    place = np.arange(len(grid)) - np.repeat(first, chunks)
    shifted = hashes * powers(WEIGHTS[CHUNK], int(chunks.max(initial=0)) + 1)[place] % PRIMES
    total = np.concatenate([np.zeros((1, 2), np.uint64), np.cumsum(shifted, axis=0)])
    return (total[first + chunks] - total[first]) % PRIMES


def _keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, rows = utf8(column)
    data = LOWER[data]
    two = fingerprints(data, rows)
    return data, rows, ((two[:, 0] << np.uint64(31)) | two[:, 1]).astype(np.int64)


def _prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            data, rows, keys = _keys(batch["text"])
            digests = [hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(rows[:-1], rows[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(keys), pa.array(np.diff(rows)), pa.array(digests)],
                ["id", "print", "size", "text_sha256"])


def _parts(marked: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The parts of all texts whose fingerprint is marked as repeated."""
    for whole in batches:
        for batch in slices(whole, "text"):
            data, rows, keys = _keys(batch["text"])
            bit = keys % FILTER_BITS
            found = np.flatnonzero(marked[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)
            out = [(int(keys[i]), int(rows[i + 1] - rows[i]), k, data[a:min(a + PART, rows[i + 1])].tobytes())
                   for i in found for k, a in enumerate(range(int(rows[i]), int(rows[i + 1]), PART))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in out], t) for k, t in enumerate(
                    (pa.int64(), pa.int64(), pa.int32(), pa.binary()))], ["print", "size", "part", "bytes"])


def copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Which row stays of each group of equal texts; one row for every input row.

    Texts are equal if they are identical after lower-casing A-Z. A null text counts as
    empty, and all empty texts are equal. Of a group the largest ``key`` stays (a null key
    is smaller than any other); rows that repeat that key are kept alike. Returns ``key``,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of the lower-cased text.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    prints = stored(rows.mapInArrow(_prints, f"id {kind}, print long, size long, text_sha256 string"), "prints")

    repeated = (prints.groupBy("print", "size").count().where("count > 1")
                .select((F.col("print") % FILTER_BITS + 1).alias("bit"))
                .groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")))
    marked = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in repeated.toLocalIterator():
        at = (row.bucket - 1) * len(row.bits)
        marked[at:at + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    sent = docs.sparkSession.sparkContext.broadcast(marked)
    differ = (rows.select("text")
              .mapInArrow(lambda batches: _parts(sent.value, batches), "print long, size long, part int, bytes binary")
              .groupBy("print", "size", "part").agg(F.min("bytes").alias("least"), F.max("bytes").alias("most"))
              .where("least != most").select("print", "size", F.lit(True).alias("differ")).distinct())

    # Different texts with one fingerprint, if there ever are any, are told apart by their digest.
    split = (prints.join(differ, ["print", "size"], "left")
             .withColumn("apart", F.when(F.col("differ"), F.col("text_sha256")).otherwise("")))
    by = ["print", "size", "apart"]
    groups = split.groupBy(by).agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    return split.join(groups, by).select(
        F.col("id").alias(key), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")


def distinct_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay after exact deduplication, each once."""
    kept = copies(docs, key, text).where("kept").select(F.col(key).alias("kept_id"), "text_sha256").distinct()
    digest = F.sha2(F.translate(F.coalesce(F.col(text), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                "abcdefghijklmnopqrstuvwxyz"), 256)
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("id"), digest.alias("digest"))
    found = rows.join(kept, rows["id"].eqNullSafe(kept["kept_id"]) & (rows["digest"] == kept["text_sha256"]), "left_semi")
    return found.dropDuplicates(["id", "digest"]).select("row.*")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The copy that stays for every document of the ``documents`` table (see ``copies``)."""
    return copies(table(spark, data_dir, "documents"))


#: The same result, as one statement for DuckDB.
EXACT_DUPLICATES_SQL = """
WITH d AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(t) AS text_sha256
FROM d WINDOW same AS (PARTITION BY t)
"""
