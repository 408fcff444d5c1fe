"""Packing documents into training sequences of a fixed length.

Pieces are first put where they fit best, the longest first. A local search then
improves the sequences that are not full: it moves a piece, swaps one for one or
one for two, always so that the sum of squared fills grows. That drains the
emptiest sequence until it can be given up.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrends.llm.tables import stored, table
from casetrends.llm.text import encode, parts, utf8

LENGTH = 4096
END = 1
#: Pieces that are packed together. Groups of this size waste less than one sequence each.
GROUP = 50_000


def pieces(docs: DataFrame, vocabulary: str, length: int = LENGTH, end: int = END, key: str = "doc_id",
           text: str = "text") -> DataFrame:
    """Token pieces of all texts: ``key``, ``piece``, ``start``, ``length``, ``ids_crc32``.

    Only documents of more than ``length`` tokens, the end id included, are cut.
    A null text is empty and has only the end id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            ids, rows = encode(vocabulary, *utf8(batch["text"]))
            ids, rows = np.insert(ids, rows[1:], end).astype("<u4"), rows + np.arange(len(rows))
            out = [(i, k, a - first, min(a + length, last) - a, zlib.crc32(ids[a:min(a + length, last)]))
                   for i, (first, last) in enumerate(zip(rows[:-1].tolist(), rows[1:].tolist()))
                   for k, a in enumerate(range(first, last, length))]
            columns = [np.array(x, np.int64) for x in zip(*out)] or [np.empty(0, np.int64)] * 5
            yield pa.RecordBatch.from_arrays(
                [batch["key"].take(pa.array(columns[0])), pa.array(columns[1].astype(np.int32)), *map(pa.array, columns[2:])],
                ["key", "piece", "start", "length", "ids_crc32"])

    kind = docs.select(key).schema[0].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(cut, f"key {kind}, piece int, start long, length long, ids_crc32 long"))


def best_fit(sizes: np.ndarray, length: int = LENGTH) -> list[list[int]]:
    """Bins of piece numbers: each piece, the longest first, goes where it leaves the least room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(length + 1)]
    rooms = 0  # bit r is set if some bin has room r
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, b = length, len(bins)
            bins.append([])
        bins[b].append(i)
        by_room[room - size].append(b)
        rooms |= 1 << (room - size)
    return bins


def _exchange(size: int, room_here: int, bins: dict[int, list[int]], sizes: list[int], room: dict[int, int],
              ) -> tuple[int, list[int]] | None:
    """The bin that takes a piece, and the smaller pieces that it gives back: none, one or two.

    Of all choices the one that leaves the least room there is best.
    """
    best, found = None, None
    for b, own in bins.items():
        need = size - room[b]
        if need <= 0:
            choice, left = [], -need
        else:
            choice, left = None, None
            lengths = sorted((sizes[i], i) for i in own)
            for n, i in lengths:
                if need <= n < size:
                    choice, left = [i], n - need
                    break
            low, high = 0, len(lengths) - 1
            while low < high:
                both = lengths[low][0] + lengths[high][0]
                if both < need:
                    low += 1
                else:
                    if both < size and (left is None or both - need < left):
                        choice, left = [lengths[low][1], lengths[high][1]], both - need
                    high -= 1
        if choice is not None and (best is None or left < best):
            best, found = left, (b, choice)
            if not left:
                break
    return found


def improve(bins: list[list[int]], sizes: np.ndarray, length: int = LENGTH) -> list[list[int]]:
    """The same pieces in fewer bins if exchanges can save any.

    Each exchange makes the emptiest bin emptier and a fuller one fuller, so the sum of squared
    fills grows and the search ends: when a bin cannot be emptied further, or no fewer bins can do.
    """
    size = sizes.tolist()
    least = -(-int(sizes.sum()) // length)
    room = {b: length - sum(size[i] for i in own) for b, own in enumerate(bins)}
    under = {b: list(bins[b]) for b in sorted(room, key=room.get) if room[b]}
    full = [bins[b] for b in room if not room[b]]
    while len(full) + len(under) > least and len(under) > 1:
        worst = max(under, key=room.get)
        own = under.pop(worst)
        stuck = False
        while own and not stuck:
            stuck = True
            for i in sorted(own, key=lambda i: -size[i]):
                found = _exchange(size[i], room[worst], under, size, room)
                if found:
                    b, back = found
                    under[b] = [j for j in under[b] if j not in back] + [i]
                    own = [j for j in own if j != i] + back
                    change = size[i] - sum(size[j] for j in back)
                    room[b] -= change
                    room[worst] += change
                    if not room[b]:
                        full.append(under.pop(b))
                    stuck = False
                    break
        if own:
            full.append(own)
            break
    return full + list(under.values())


def pack(found: DataFrame, length: int = LENGTH, group: int = GROUP) -> DataFrame:
    """``found`` with the ``sequence_id`` and ``offset`` of each piece; ``found`` is read twice, so it should be stored.

    Pieces are dealt by hash into groups of about ``group`` rows, which are packed on their own.
    """
    groups = max(1, found.count() // group)
    names = found.columns

    def fill(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(c, "ascending") for c in ("length", "key", "piece", "start", "ids_crc32")])
        sizes = rows["length"].to_numpy()
        number, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        for b, own in enumerate(improve(best_fit(sizes, length), sizes, length)):
            number[own] = b
            offset[own] = np.cumsum(sizes[own]) - sizes[own]
        number = number * groups + rows["part"].to_numpy()
        return rows.select(names).append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(offset))

    fields = ", ".join(f"`{n}` {t}" for n, t in found.dtypes)
    dealt = found.withColumn("part", F.pmod(F.xxhash64("key", "piece", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("part").applyInArrow(fill, f"{fields}, sequence_id long, offset long")


def packed(docs: DataFrame, vocabulary: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Where each piece of each text stands among the training sequences.

    Returns ``key``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(stored(pieces(docs, vocabulary, key=key, text=text), "pieces")).withColumnRenamed("key", key)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All texts of the ``documents`` table packed into training sequences (see ``packed``)."""
    return packed(table(spark, data_dir, "documents"))
