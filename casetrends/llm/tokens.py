"""Token ids of a corpus in Huffman-coded files.

Frequent ids get short codes, from counts over the whole corpus. No code is
longer than 16 bits, so one table decodes it in a single step. A document's bits
come with checkpoints: the bit where every 256th id starts. All blocks of a batch
are decoded side by side from there.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casetrends.llm.tables import stored, table
from casetrends.llm.text import encode, id_column, id_type, ids_of, parts, utf8
from casetrends.session import work_dir

MAX_BITS = 16
#: Ids between two checkpoints.
BLOCK = 256
END = 2


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Bits of each id's code in the best prefix code without longer codes than ``limit``; 0 for ids that never occur.

    Each round pairs up the lightest packages and adds all ids again (package-merge).
    """
    used = np.flatnonzero(counts)
    out = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        out[used] = 1
        return out
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.int64)
    merged, rounds = leaves, [np.ones(len(leaves), bool)]
    for _ in range(limit - 1):
        packages = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, packages])
        by_weight = np.argsort(both, kind="stable")
        merged = both[by_weight]
        rounds.append(by_weight < len(leaves))
    take = 2 * len(leaves) - 2
    for is_leaf in reversed(rounds):
        ids = int(is_leaf[:take].sum())
        out[order[:ids]] += 1
        take = 2 * (take - ids)
    return out


def canonical(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all ids, and the decoding table: id and code length behind every ``MAX_BITS`` bits."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    width = np.left_shift(1, MAX_BITS - lengths[order])
    first = np.cumsum(width) - width
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = first >> (MAX_BITS - lengths[order])
    symbol, bits = np.zeros(1 << MAX_BITS, np.int32), np.ones(1 << MAX_BITS, np.int64)
    filled = int(width.sum())
    symbol[:filled] = np.repeat(order, width)
    bits[:filled] = np.repeat(lengths[order], width)
    return codes, symbol, bits


def pack(ids: np.ndarray, rows: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[list[bytes], list[np.ndarray]]:
    """Each row's bits, and the bit at which each of its blocks starts."""
    size = lengths[ids]
    ends = np.append(0, np.cumsum(size))
    total = ends[rows[1:]] - ends[rows[:-1]]
    n_words = -(-total // 32)
    base = np.cumsum(n_words) - n_words
    at = ends[:-1] + np.repeat(32 * base - ends[rows[:-1]], np.diff(rows))
    shifted = codes[ids] << (64 - size - (at & 31)).astype(np.uint64)
    word = at >> 5
    out = np.zeros(int(n_words.sum()) + 1, np.uint64)
    if len(ids):
        first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        out[word[first]] += np.add.reduceat(shifted >> np.uint64(32), first)
        out[word[first] + 1] += np.add.reduceat(shifted & np.uint64(0xFFFFFFFF), first)
    data = out.astype(">u4").tobytes()
    payload = [data[4 * a:4 * (a + n)] for a, n in zip(base.tolist(), n_words.tolist())]
    return payload, [ends[a:b:BLOCK] - ends[a] for a, b in zip(rows[:-1].tolist(), rows[1:].tolist())]


def unpack(payload: pa.Array, blocks: pa.Array, n_ids: np.ndarray, symbol: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """The ids of all rows in one array, in order."""
    data = b"".join([*payload.to_pylist(), bytes(8)])
    words = np.frombuffer(data, ">u4").astype(np.uint64)
    pairs = (words[:-1] << np.uint64(32)) | words[1:]
    sizes = pc.binary_length(payload).to_numpy().astype(np.int64)
    n_blocks = -(-n_ids // BLOCK)
    owner = np.repeat(np.arange(len(n_ids)), n_blocks)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(n_blocks) - n_blocks, n_blocks)
    at = blocks.flatten().to_numpy() + 8 * (np.cumsum(sizes) - sizes)[owner]
    to = (np.cumsum(n_ids) - n_ids)[owner] + BLOCK * place
    left = np.minimum(BLOCK, n_ids[owner] - BLOCK * place)
    longest = np.argsort(-left, kind="stable")
    at, to, left = at[longest], to[longest], left[longest]
    out = np.empty(int(n_ids.sum()), np.int32)
    for step in range(int(left.max(initial=0))):
        active = int(np.searchsorted(-left, -step, "left"))
        at = at[:active]
        code = (pairs[at >> 5] << (at & 31).astype(np.uint64)) >> np.uint64(64 - MAX_BITS)
        out[to[:active] + step] = symbol[code]
        at = at + bits[code]
    return out


def token_ids(docs: DataFrame, vocabulary: str, end: int = END, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the ``ids`` of each text as integers of ``id_type``, with the end id behind them."""
    width = id_type(vocabulary, end)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            ids, rows = encode(vocabulary, *utf8(batch["text"]))
            column = id_column(np.insert(ids, rows[1:], end), rows + np.arange(len(rows)), width)
            yield pa.RecordBatch.from_arrays([batch["key"], column], ["key", "ids"])

    kind = docs.select(key).schema[0].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, f"key {kind}, ids binary")


def id_counts(tokenized: DataFrame, width: np.dtype) -> np.ndarray:
    """How often each id occurs in all ``ids``; each task sends one row per id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in parts(batches, "ids"):
            new = np.bincount(ids_of(batch["ids"], width)[0], minlength=len(total))
            new[:len(total)] += total
            total = new
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    found = tokenized.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(max(found["id"].to_pylist(), default=0) + 1, np.int64)
    out[found["id"].to_numpy()] = found["n"].to_numpy()
    return out


def write_ids(docs: DataFrame, path: str, vocabulary: str, end: int = END, key: str = "doc_id", text: str = "text") -> None:
    """Writes the token ids of all texts to ``path``, in ascending order of ``key`` (null first).

    ``path/ids`` holds a row for each document: its ``key``, its place (``shard``, ``row``), ``n_tokens``,
    the ``blocks``' first bits and the ``bits``. ``path/code`` holds the length of each id's code, which
    is all that decoding needs. A null text is empty: it has only the end id.

    Texts are tokenized once, and their ids are moved into order rather than the longer texts.
    """
    width = id_type(vocabulary, end)
    tokenized = stored(token_ids(docs, vocabulary, end, key, text), "token-ids", compression="zstd")
    lengths = code_lengths(id_counts(tokenized, width))
    docs.sparkSession.createDataFrame(
        [(i, n) for i, n in enumerate(lengths.tolist()) if n], "id int, length int").coalesce(1).write.parquet(f"{path}/code")
    codes, _, _ = canonical(lengths)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = 0
        for batch in parts(batches, "ids"):
            ids, rows = ids_of(batch["ids"], width)
            payload, blocks = pack(ids, rows, lengths, codes)
            counts = np.append(0, np.cumsum([len(x) for x in blocks]))
            yield pa.RecordBatch.from_arrays(
                [batch["key"], batch["shard"], pa.array(np.arange(row, row + len(batch))), pa.array(np.diff(rows)),
                 pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pa.array(np.concatenate(blocks))),
                 pa.array(payload, pa.binary())],
                ["key", "shard", "row", "n_tokens", "blocks", "bits"])
            row += len(batch)

    (tokenized.repartitionByRange("key").sortWithinPartitions("key").withColumn("shard", F.spark_partition_id())
     .mapInArrow(code, f"key {tokenized.dtypes[0][1]}, shard int, row long, n_tokens long, blocks array<long>, bits binary")
     .write.parquet(f"{path}/ids"))


def read_ids(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """A row for each document in the files: ``key``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``."""
    found = spark.read.parquet(f"{path}/code").toArrow()
    lengths = np.zeros(max(found["id"].to_pylist(), default=0) + 1, np.int64)
    lengths[found["id"].to_numpy()] = found["length"].to_numpy()
    _, symbol, bits = canonical(lengths)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, "bits"):
            n = batch["n_tokens"].to_numpy()
            ids = unpack(batch["bits"], batch["blocks"], n, symbol, bits).astype("<u4")
            ends = np.cumsum(n)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip((ends - n).tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch["key"], batch["shard"], batch["row"], batch["n_tokens"], pa.array(sums, pa.int64())],
                ["key", "shard", "row", "n_tokens", "ids_crc32"])

    rows = spark.read.parquet(f"{path}/ids")
    kind = rows.schema["key"].dataType.simpleString()
    # One row for each file part: where its first id stands among all.
    shards = rows.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select(
        "shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    place = Window.partitionBy("shard").orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.mapInArrow(decode, f"key {kind}, shard int, row long, n_tokens long, ids_crc32 long")
            .withColumn("upto", F.sum("n_tokens").over(place)).join(shards, "shard")
            .select(F.col("key").alias(key), (F.col("before") + F.col("upto") - F.col("n_tokens")).alias("start"),
                    "n_tokens", "ids_crc32"))


def token_archive(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Writes the token ids of the ``documents`` table to the session's work folder and reads them back."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = work_dir(spark, "llm", f"ids-{uuid.uuid4().hex}")
    write_ids(table(spark, data_dir, "documents"), path, vocabulary)
    return read_ids(spark, path)
