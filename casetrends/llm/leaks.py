"""Benchmark passages in a corpus, also edited ones.

The CGK embedding walks through a text and repeats or leaves each word by a random
bit of that word. Two texts a few edits apart fall into step again after each
edit, so most steps of their walks agree: edit distance becomes Hamming distance.
A few sampled steps make a hash key. Any window of a document that shares a key
with a benchmark item is then compared with it by exact edit distance.

Items of few words give too short a walk. They are cut into one part more than they may have
edits, so one part at least stands in the text as it is, and the hash of its words is the key.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrends.llm.tables import table, with_arrays
from casetrends.llm.text import IS_PUNCTUATION, LOWER, mix, span_hashes, utf8, words

#: An item counts as found within this share of edited words.
EDITS = 0.2
#: Sampled steps of each repeated walk. The first is the window's first word; the shortest fits items of four words.
SAMPLES = [(0, 1, 2, 3), (0, 2, 3, 5), (0, 2, 4, 6), (0, 3, 5, 8), (0, 3, 6, 9), (0, 3, 6, 9), (0, 4, 7, 10), (0, 4, 7, 10),
           (0, 3, 7, 11), (0, 4, 8, 12)]
#: Items of fewer words are found by their unchanged parts.
SHORT = 10
#: Items of fewer words do not make ``without_leaks`` drop a document: everyday phrases are no leak.
LEAST_WORDS = 8
#: Places in an item at which windows may begin.
ANCHORS = 8
#: About as many items are searched at once, which bounds the memory that a task needs for them.
MAX_ITEMS = 100_000


def hashed_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words without punctuation, and the number of each row's first word."""
    data, rows = utf8(column)
    data = LOWER[data]
    starts, ends, first = words(data, rows, IS_PUNCTUATION)
    return span_hashes(data, starts, ends), first


def walk(hashes: np.ndarray, at: np.ndarray, repeat: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Key of the sampled steps of the walks that start at each of ``at``, and where the walks stand at each sample."""
    salt = np.uint64(0xA0761D6478BD642F * (repeat + 1) % (1 << 64))
    last = len(hashes) - 1
    key, sampled = np.full(len(at), salt), []
    for step in range(SAMPLES[repeat][-1] + 1):
        word = hashes[at]
        if step in SAMPLES[repeat]:
            key = mix(key ^ word)
            sampled.append(at)
        if step < SAMPLES[repeat][-1]:
            at = np.minimum(at + (mix(word ^ salt) >> np.uint64(step) & np.uint64(1)).astype(np.int64), last)
    return key, sampled


def part_keys(hashes: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """Key of the ``n`` words from each of ``at`` on."""
    key = np.full(len(at), n, np.uint64)
    for k in range(n):
        key = mix(key ^ hashes[np.minimum(at + k, len(hashes) - 1)])
    return key


class Items:
    """Benchmark items with the keys of their windows."""

    def __init__(self, texts: list[str]):
        #: Hashes of all items' words, and the number of each item's first word.
        self.words, self.first = hashed_words(pa.array(texts, pa.string()))
        sizes = np.diff(self.first)
        owner = np.repeat(np.arange(len(texts)), sizes)
        place = np.arange(len(self.words)) - self.first[owner]
        _, which, common = np.unique(self.words, return_inverse=True, return_counts=True)
        # Of each stretch of an item, the rarest word is where a window begins.
        spots = np.flatnonzero(place < sizes[owner] - 3)
        stretch = owner[spots] * ANCHORS + place[spots] * ANCHORS // (sizes[owner[spots]] - 3)
        order = np.lexsort((common[which[spots]], stretch))
        begins = spots[order][np.diff(stretch[order], prepend=-1) > 0]
        self.anchors = np.zeros(1 << 20, bool)
        self.tables = []
        for r in range(len(SAMPLES)):
            key, sampled = walk(np.append(self.words, np.uint64(0)), begins, r)
            # A walk that stood still between samples says too little.
            good = (np.diff(sampled, axis=0) > 0).all(axis=0) & (sampled[-1] < self.first[owner[begins] + 1])
            self._add(key[good], owner[begins[good]], place[begins[good]])
        # Tables of unchanged parts, by their number of words.
        self.parts: list[int] = []
        short = np.flatnonzero((sizes > 0) & (sizes < SHORT))
        count = (EDITS * sizes[short]).astype(np.int64) + 1
        item = np.repeat(short, count)
        number = np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count)
        begin, end = (sizes[item] * (number + k) // np.repeat(count, count) for k in (0, 1))
        for n in np.unique(end - begin).tolist():
            own = end - begin == n
            self.parts.append(n)
            self._add(part_keys(self.words, self.first[item[own]] + begin[own], n), item[own], begin[own])

    def _add(self, keys: np.ndarray, items: np.ndarray, places: np.ndarray) -> None:
        """Adds a table of keys, with the item and the place in it that each belongs to."""
        self.anchors[self.words[self.first[items] + places] >> np.uint64(44)] = True
        order = np.argsort(keys)
        shift = np.uint64(64 - max(20, (8 * len(keys)).bit_length()))
        present = np.zeros(1 << 64 - int(shift), bool)
        present[keys >> shift] = True
        self.tables.append((shift, present, keys[order], items[order].astype(np.int32), places[order].astype(np.int32)))

    def mask(self, item: int) -> dict[int, int]:
        """For each word of an item, the places where it stands, as bits."""
        out: dict[int, int] = {}
        for p, word in enumerate(self.words[self.first[item]:self.first[item + 1]].tolist()):
            out[word] = out.get(word, 0) | 1 << p
        return out


def edits(mask: dict[int, int], n: int, text: list[int]) -> tuple[int, int]:
    """The fewest edits between a pattern of ``n`` words and any part of ``text``, and where the first such part ends.

    All cells of a column are computed at once, as bits of one integer (Myers).
    """
    every, top = (1 << n) - 1, 1 << (n - 1)
    up, down, distance = every, 0, n
    best, end = n, 0
    for k, word in enumerate(text):
        same = mask.get(word, 0)
        across = (((same & up) + up) ^ up) | same | down
        grow, shrink = down | ~(across | up) & every, up & across
        distance += bool(grow & top) - bool(shrink & top)
        grow, shrink = grow << 1 & every, shrink << 1 & every
        up, down = (shrink | ~((same | down) | grow)) & every, grow & (same | down)
        if distance < best:
            best, end = distance, k + 1
    return best, end


def find(column: pa.Array, items: Items, share: float = EDITS) -> list[list[tuple[int, int, int]]]:
    """For each text the items that it holds: item, number of the word behind the passage, edits."""
    hashes, first = hashed_words(column)
    out: list[list[tuple[int, int, int]]] = [[] for _ in range(len(column))]
    starts = np.flatnonzero(items.anchors[hashes >> np.uint64(44)])
    found = [np.empty((0, 2), np.int64)]
    padded = np.append(hashes, np.uint64(0))
    for repeat, (shift, present, keys, item, place) in enumerate(items.tables):
        if not len(keys) or not len(starts):
            continue
        walks = repeat < len(SAMPLES)
        key = walk(padded, starts, repeat)[0] if walks else part_keys(padded, starts, items.parts[repeat - len(SAMPLES)])
        maybe = np.flatnonzero(present[key >> shift])
        low, high = np.searchsorted(keys, key[maybe]), np.searchsorted(keys, key[maybe], "right")
        n = high - low
        entry = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))
        found.append(np.c_[item[entry], np.repeat(starts[maybe], n) - place[entry]])
    done: dict[tuple[int, int], int] = {}
    sizes, masked, mask = np.diff(items.first), -1, {}
    for i, begin in np.unique(np.concatenate(found), axis=0).tolist():
        if i != masked:
            masked, mask = i, items.mask(i)
        size = int(sizes[i])
        slack = int(share * size) + 1
        middle = min(max(begin + size // 2, 0), len(hashes) - 1)
        for row in {int(np.searchsorted(first, x, "right")) - 1 for x in (max(begin, 0), middle)}:
            a, b = max(begin - slack, int(first[row])), min(begin + size + slack, int(first[row + 1]))
            if begin < done.get((row, i), -1) or b - a < size - slack:
                continue
            distance, end = edits(mask, size, hashes[a:b].tolist())
            if distance <= share * size:
                out[row].append((i, a + end - int(first[row]), distance))
                done[row, i] = a + end - slack
    return out


def _searched(docs: DataFrame, items: DataFrame, keep: list[Column | str], text: str) -> DataFrame:
    """``keep`` columns of each row and the ``leaks`` of ``items``, all of which every task gets."""
    rows = items.collect()
    ids = [row.item_id for row in rows]
    sent = docs.sparkSession.sparkContext.broadcast(Items([row.text for row in rows]))
    kind = items.schema["item_id"].dataType.simpleString()

    def search(batch: pa.RecordBatch) -> list[pa.Array]:
        found = [[{"item_id": ids[i], "ends": end, "edits": n} for i, end, n in own] for own in find(batch["text"], sent.value)]
        item = pa.from_numpy_dtype(np.int64) if kind == "bigint" else pa.array(ids[:1]).type
        return [pa.array(found, pa.list_(pa.struct([("item_id", item), ("ends", pa.int64()), ("edits", pa.int64())])))]

    return with_arrays(docs, keep, {"text": text}, search,
                       f"leaks array<struct<item_id:{kind},ends:bigint,edits:bigint>>", "text")


def with_leaks(docs: DataFrame, benchmark: DataFrame, keep: list[Column | str], text: str = "text") -> DataFrame:
    """``keep`` columns of each row and ``leaks``: the benchmark items found in its text.

    An item is found where a part of the text is at most a fifth of the item's words away from it
    (words inserted, left out or replaced; case and punctuation do not count). Each leak has the
    ``item_id``, the number ``ends`` of the word behind it and its ``edits``. A null or empty text has
    none. Items that are null or have no word are never found.

    A benchmark of more than ``MAX_ITEMS`` items is searched in parts, each in a pass over the texts.
    """
    items = benchmark.where("text IS NOT NULL").select("item_id", "text").distinct()
    n = -(-items.count() // MAX_ITEMS)
    if n < 2:
        return _searched(docs, items, keep, text)
    # Leaks depend on the text alone, so its digest brings those of all parts together.
    digest = F.sha2(F.col(text), 256).alias("leaks_digest")
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(n))
    found = reduce(DataFrame.unionAll, (
        _searched(docs, items.where(part == k), [digest], text).select("leaks_digest", F.explode("leaks").alias("leak"))
        for k in range(n))).groupBy("leaks_digest").agg(F.sort_array(F.collect_set("leak")).alias("leaks"))
    rows = docs.select(*keep, digest)
    return rows.join(found, "leaks_digest", "left").select(
        *rows.columns[:-1], F.coalesce("leaks", F.array().cast(found.schema["leaks"].dataType)).alias("leaks"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each place where a document holds a benchmark item: ``doc_id``, ``item_id``, ``ends``, ``edits``."""
    found = with_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), ["doc_id"])
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def without_leaks(spark: SparkSession, docs: DataFrame, data_dir: str, least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents that hold no benchmark item of ``least_words`` words or more, with all their columns."""
    own = F.array_remove(F.split("text", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), "")
    items = table(spark, data_dir, "benchmark").where(F.size(own) >= least_words)
    found = with_leaks(docs, items, [F.struct("*").alias("row")])
    return found.where(F.size("leaks") == 0).select("row.*")
