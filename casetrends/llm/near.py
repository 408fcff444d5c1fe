"""Near-duplicate documents: a similarity join on sets of five-word shingles.

Texts with the same words are one candidate. Candidates meet where five MinHash
values agree. There their sketches are compared a few values at a time, and a pair
is dropped as soon as it is unlikely to be similar enough, given the agreements so
far. What remains is checked on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrends.llm.components import components
from casetrends.llm.tables import among, stored, table, with_arrays
from casetrends.llm.text import LOWER, mix, span_hashes, utf8, words

SIMILARITY = 0.8
SHINGLE = 5
#: MinHash values of a sketch; bands of ``ROWS`` values find candidates. Two texts of similarity 0.8 share no band
#: once in 14,000 times.
VALUES, BANDS, ROWS = 128, 25, 5
#: Values compared at a time, and the probability below which a pair is given up.
STEP, TOLERANCE = 16, 1e-4
#: Candidates of one place are compared in blocks of this many.
BLOCK = 256
FACTORS = mix(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of five words, the first one of each row, and a hash of each row's words.

    A text of fewer words has one shingle of all of them; one without words has none.
    """
    data, rows = utf8(column)
    data = LOWER[data]
    starts, ends, first = words(data, rows)
    hashes, sizes = span_hashes(data, starts, ends), np.diff(first)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(hashes)) - first[owner]
    runs = np.zeros(len(hashes), np.uint64)
    for k in range(SHINGLE):
        follows = place + k < sizes[owner]
        at = np.minimum(np.arange(len(hashes)) + k, len(hashes) - 1)
        runs = mix(runs + np.where(follows, hashes[at], np.uint64(0)) + np.uint64(k + 1))
    whole = (place == 0) | (place + SHINGLE <= sizes[owner])
    total = np.append(np.uint64(0), np.cumsum(mix(hashes ^ mix(place.astype(np.uint64) + np.uint64(1)))))
    return runs[whole], np.append(0, np.cumsum(whole))[first], mix(total[first[1:]] - total[first[:-1]])


def _sketch(batch: pa.RecordBatch) -> list[pa.Array]:
    """Hash of all words, band hashes, and the low byte of every MinHash value; null for a text without words."""
    runs, first, keys = shingles(batch["text"])
    some = np.flatnonzero(np.diff(first))
    least = np.empty((VALUES, len(some)), np.uint64)
    for k in range(VALUES if len(some) else 0):
        least[k] = np.minimum.reduceat(runs * FACTORS[k], first[some])
    least = mix(least)
    bands = np.empty((len(some), BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(some), band, np.uint64)
        for value in least[band * ROWS:(band + 1) * ROWS]:
            key = mix(key ^ value)
        bands[:, band] = key
    low = np.ascontiguousarray((least & np.uint64(255)).astype(np.uint8).T)
    place = np.full(len(batch), -1)
    place[some] = np.arange(len(some))
    where = pa.array(place, mask=place < 0)
    lists = pa.FixedSizeListArray.from_arrays(pa.array(bands.ravel().view(np.int64)), BANDS).cast(pa.list_(pa.int64()))
    return [pa.array(keys.view(np.int64), mask=place < 0), lists.take(where),
            pa.array([x.tobytes() for x in low], pa.binary()).take(where)]


def needed() -> list[int]:
    """Agreements that a pair needs after each step to have a chance of being similar enough.

    The similarity is uniform beforehand; two different values agree in their low byte once in 256 times.
    """
    grid = np.linspace(0, 1, 2001)
    agree = np.clip(grid + (1 - grid) / 256, 1e-12, 1 - 1e-12)
    out = []
    for n in range(STEP, VALUES + 1, STEP):
        for m in range(n + 1):
            weight = m * np.log(agree) + (n - m) * np.log(1 - agree)
            weight = np.exp(weight - weight.max())
            if weight[grid >= SIMILARITY].sum() / weight.sum() >= TOLERANCE:
                out.append(m)
                break
    return out


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows in runs that hold every ``cell`` completely. A cell has about ``2 * BLOCK`` rows at most."""
    rest = None
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        cells = rows["cell"].to_numpy()
        end = int(np.searchsorted(cells, cells[-1]))
        if end:
            yield rows.slice(0, end).combine_chunks()
        rest = rows.slice(end)
    if rest is not None:
        yield rest.combine_chunks()


def joined(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest number that each of ``n`` rows is linked with, directly or through others."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ties each row to the first of its cell that it may be similar to."""
    enough = needed()
    for rows in whole_cells(batches):
        cells, ids = rows["cell"].to_numpy(), rows["rep"].to_numpy()
        sketch = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(len(rows), VALUES)
        left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for apart in range(1, len(rows)):
            a = np.flatnonzero(cells[apart:] == cells[:-apart])
            if not len(a):
                break
            same = np.zeros(len(a), np.int64)
            for k, least in enumerate(enough):
                part = slice(k * STEP, (k + 1) * STEP)
                same += (sketch[a, part] == sketch[a + apart, part]).sum(axis=1)
                a, same = a[same >= least], same[same >= least]
            left.append(a)
            right.append(a + apart)
        root = joined(len(rows), np.concatenate(left), np.concatenate(right))
        tied = root != np.arange(len(rows))
        yield pa.RecordBatch.from_arrays([pa.array(ids[tied]), pa.array(ids[root[tied]])], ["a", "b"])


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets, by products of their incidence matrix."""
    sizes = [len(x) for x in sets]
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = count[column] > 1
    row, column = row[shared], column[shared]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((len(sets), len(sets)))
    start = 0
    while start < len(column):
        end = int(np.searchsorted(column, column[start] + 4096))
        part = np.zeros((len(sets), 4096), np.float32)
        part[row[start:end], column[start:end] - column[start]] = 1
        out += part @ part.T
        start = end
    return out


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each row of a cell its links to the cell's other rows, and the first row that it is linked with.

    A pair of one block meets in every cell of that block; only the block's own cell counts it.
    """
    for rows in whole_cells(batches):
        cells = rows["cell"].to_numpy()
        edges = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1], True])
        ids, block, other, copies = (rows[name].to_numpy() for name in ("rep", "block", "other", "copies"))
        texts = rows["text"].chunk(0)
        out = []
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            runs, first, _ = shingles(texts.slice(a, b - a))
            sets = [np.unique(runs[x:y]) for x, y in zip(first[:-1], first[1:])]
            both, size = overlaps(sets), np.array([len(x) for x in sets])
            similar = both >= SIMILARITY * (size[:, None] + size - both) - 1e-9
            np.fill_diagonal(similar, False)
            root = joined(b - a, *np.nonzero(similar))
            if block[a] != other[a]:
                similar &= block[a:b, None] != block[a:b]
            out.append((ids[a:b], ids[a:b][root], similar @ copies[a:b]))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["a", "b", "links"])


def _cells(rows: DataFrame, group: str, sizes: DataFrame) -> DataFrame:
    """``rows`` dealt into cells: one for each pair of blocks of their group, so that any two rows meet."""
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("rep"), blocks).cast("int")
    dealt = (rows.join(sizes, group).withColumn("blocks", blocks).withColumn("block", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    return dealt.withColumn("cell", F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other")))


def _by_cell(rows: DataFrame) -> DataFrame:
    return rows.repartition("cell").sortWithinPartitions("cell")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The class of near-duplicates of each row, and how many other documents it is linked with.

    Two documents are linked if their sets of five-word shingles have a Jaccard similarity of 0.8
    or more; case does not count. A class is what links connect, named by its smallest ``key``.
    Documents with the same words are always linked. A null text, one without words or a row without
    a key is a class of its own. ``key`` names a document; of several texts with one key, one is compared.
    Returns ``key``, ``class_id`` and ``links``.
    """
    sketches = stored(with_arrays(docs, [F.col(key).alias("id")], {"text": text}, _sketch,
                                  "words long, bands array<long>, sketch binary", "text"), "sketches")
    # Documents with the same words are represented by one of them.
    reps = stored(sketches.where("words IS NOT NULL AND id IS NOT NULL").groupBy("words").agg(
        F.min("id").alias("rep"), F.count("*").alias("copies"), F.any_value("bands").alias("bands"),
        F.any_value("sketch").alias("sketch")), "representatives")

    places = reps.select("rep", F.explode("bands").alias("band"))
    met = places.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    maybe = _by_cell(_cells(places, "band", met).select("cell", "rep").join(reps.select("rep", "sketch"), "rep"))
    groups = components(maybe.mapInArrow(_prune, "a long, b long"))

    members = groups.select(F.col("node").alias("rep"), F.col("root").alias("group")).union(
        groups.select("root", "root").distinct())
    texts = (among(docs.select(F.col(key).alias("rep"), F.col(text).alias("text")), "rep", members)
             .dropDuplicates(["rep"]))
    dealt = _cells(members.join(reps.select("rep", "copies"), "rep"), "group",
                   members.groupBy("group").agg(F.count("*").alias("size")))
    checked = stored(_by_cell(dealt.select("cell", "rep", "block", "other", "copies").join(texts, "rep"))
                     .mapInArrow(_verify, "a long, b long, links long"), "links")

    linked = checked.groupBy("a").agg(F.sum("links").alias("links"))
    roots = components(checked.select("a", "b"))
    classes = (reps.select("words", "rep", "copies").join(roots, F.col("rep") == F.col("node"), "left")
               .join(linked, F.col("rep") == F.col("a"), "left")
               .select("words", F.coalesce("root", "rep").alias("class_id"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return sketches.select("id", F.when(F.col("id").isNotNull(), F.col("words")).alias("words")).join(
        classes, "words", "left").select(
        F.col("id").alias(key), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of near-duplicates among all texts of the ``documents`` table (see ``near_duplicates``)."""
    return near_duplicates(table(spark, data_dir, "documents"))


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each class of near-duplicates: the one with the smallest ``key``."""
    gone = near_duplicates(docs, key, text).where("class_id != " + f"`{key}`").select(F.col(key).alias("gone_id"))
    return docs.join(gone, docs[key] == gone["gone_id"], "left_anti")
