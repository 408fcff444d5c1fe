"""Periodic runs of words: stretches that repeat the same words three times or more in a row.

Periods are searched by octave (8 to 15 words, 16 to 31, ...). For each octave the words are
laid out in tiles that overlap by more than three of its longest periods, and every tile is
solved on its own. A run holds an anchor, a word whose number is a multiple of the octave's
least period, and the words from there come again one period later. So comparing each
window's hash with that of one anchor finds all candidates. How far the words before and
after the anchor equal those one period later (the values of the Z-function there) gives the
stretch. The stretches found are dealt by document and period, and those that overlap by a
period are pieces of one run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetrends.functions.names import ASCII_WHITESPACE
from casetrends.llm.tables import among, stored
from casetrends.llm.text import BASE, mix, slices, span_hashes, utf8, words

#: A run has at least so many words and so many periods.
LEAST, TIMES = 24, 3
#: The least period of the first octave; it also takes all shorter periods.
FIRST = 8
#: Words in a tile, unless its octave needs more.
TILE = 1 << 18
UP, DOWN = np.uint64(BASE), np.uint64(pow(BASE, -1, 1 << 64))


def _reach(a: np.ndarray, b: np.ndarray) -> int:
    """How many words ``a`` and ``b`` share at their beginnings."""
    n, at, step = min(len(a), len(b)), 0, 64
    while at < n:
        differ = a[at:min(at + step, n)] != b[at:min(at + step, n)]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, step * 2
    return n


def _primitive(sums: np.ndarray, down: np.ndarray, start: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Whether each period's words are not themselves a shorter stretch repeated."""
    def repeats(which: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        a, n = start[which], period[which] - shorter
        b = a + shorter
        return (sums[a + n] - sums[a]) * down[a] == (sums[b + n] - sums[b]) * down[b]

    out, left, factor = np.ones(len(start), bool), period.copy(), 2
    while factor * factor <= int(left.max(initial=1)):
        which = np.flatnonzero(left % factor == 0)
        out[which] &= ~repeats(which, period[which] // factor)
        while len(which):
            left[which] //= factor
            which = which[left[which] % factor == 0]
        factor += 1
    which = np.flatnonzero(left > 1)
    out[which] &= ~repeats(which, period[which] // left[which])
    return out


def solve_tile(tile: np.ndarray, octave: int) -> list[tuple[int, int, int]]:
    """Stretches (period, start, end) of the octave's periods in a tile of word hashes."""
    n = len(tile)
    if n < LEAST:
        return []
    up, down = np.full(n, UP), np.full(n + 1, DOWN)
    up[0] = down[0] = 1
    up, down = np.cumprod(up), np.cumprod(down)
    sums = np.append(np.uint64(0), np.cumsum(tile * up))
    count = n - octave + 1
    windows = np.zeros(-(-count // octave) * octave, np.uint64)
    windows[:count] = (sums[octave:] - sums[:count]) * down[:count]
    grid = windows.reshape(-1, octave)
    row, column = np.nonzero(grid[1:] == grid[:-1, :1])
    start, period = row * octave, octave + column
    if octave == FIRST:
        row, column = np.nonzero(grid[:, 1:] == grid[:, :1])
        start, period = np.append(start, row * octave), np.append(period, column + 1)
    inside = start + period < count
    start, period = start[inside], period[inside]
    whole = _primitive(sums, down, start, period)
    start, period = start[whole], period[whole]
    found, last, end = [], 0, 0
    for k in np.lexsort([start, period]).tolist():
        a, q = int(start[k]), int(period[k])
        if q == last and a + q < end:
            continue
        begin = a - _reach(tile[:a][::-1], tile[:a + q][::-1])
        last, end = q, a + q + _reach(tile[a:], tile[a + q:])
        if end - begin >= max(LEAST, TIMES * q):
            found.append((q, begin, end))
    return found


def fragments(text: np.ndarray, longest: int, tile: int = TILE) -> Iterator[tuple[int, int, int]]:
    """Stretches of all periods up to ``longest`` in an array of word hashes, tile by tile."""
    octave = FIRST
    while octave == FIRST or octave <= longest:
        overlap = 2 * TIMES * octave
        step = max(tile, 2 * overlap) - overlap
        for begin in range(0, max(len(text) - overlap, 1), step):
            for q, a, b in solve_tile(text[begin:begin + step + overlap], octave):
                yield q, begin + a, begin + b
        octave *= 2


def _search(batches: Iterator[pa.RecordBatch], tile: int) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            data, rows = utf8(batch["text"])
            starts, ends, first = words(data, rows)
            # A value of its own after each text keeps stretches from running on into the next one.
            row = np.repeat(np.arange(len(batch)), np.diff(first))
            line = mix(np.arange(len(starts) + len(batch), dtype=np.uint64))
            line[np.arange(len(starts)) + row] = span_hashes(data, starts, ends)
            begin = first + np.arange(len(first))
            found = list(fragments(line, int(np.diff(first).max(initial=0)) // TIMES, tile))
            period, start, end = np.array(found, np.int64).reshape(-1, 3).T
            doc = np.searchsorted(begin, start, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(doc)), batch["print"].take(pa.array(doc)), pa.array(period),
                 pa.array(start - begin[doc]), pa.array(end - begin[doc])], ["id", "print", "period", "start", "end"])


def _runs(docs: DataFrame, tile: int) -> DataFrame:
    """All runs of ``docs`` (id, print, text), once for each different pair of id and print."""
    kind = docs.schema["id"].dataType.simpleString()
    pieces = stored(docs.select("id", "print", "text").mapInArrow(
        lambda batches: _search(batches, tile), f"id {kind}, print long, period long, start long, end long"), "stretches")
    of = Window.partitionBy("id", "print", "period").orderBy("start", "end")
    before = F.max("end").over(of.rowsBetween(Window.unboundedPreceding, -1))
    apart = (F.coalesce(before, F.lit(-1)) < F.col("start") + F.col("period")).cast("int")
    return (pieces.distinct().withColumn("apart", apart).withColumn("run", F.sum("apart").over(of))
            .groupBy("id", "print", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .select("id", "print", "start", (F.col("end") - F.col("start")).alias("length"), "period"))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            texts = []
            for text, runs in zip(batch["text"].to_pylist(), batch["runs"].to_pylist()):
                own = (text or "").encode().split()
                change = np.zeros(len(own) + 1, np.int64)
                for run in runs or []:
                    change[run["start"] + run["period"]] += 1
                    change[run["start"] + run["length"]] -= 1
                kept = np.cumsum(change)[:-1] == 0
                texts.append(b" ".join(w for w, k in zip(own, kept.tolist()) if k).decode())
            yield pa.RecordBatch.from_arrays([batch["id"], batch["runs"], pa.array(texts, pa.string())], ["id", "runs", "collapsed"])


def collapsed(docs: DataFrame, key: str = "doc_id", text: str = "text", tile: int = TILE) -> DataFrame:
    """Every row's periodic runs, and its text without their repeats.

    Words are separated by ASCII white space. A run is a stretch with smallest period q
    (words q apart are the same) that no neighbouring word extends; it has at least 24 words
    and three periods. Returns ``key``, ``runs`` (structs of ``start``, ``length`` and
    ``period`` in words, by start, then period) and ``collapsed``: the words that no run repeats
    (those of each run's first period stay), joined by one space. A null text has no words.
    Repeated rows and keys are treated each on its own. ``tile`` only bounds the memory in use.
    """
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.select("id", F.xxhash64("text").alias("print"), "text")
    of_each = stored(_runs(rows, tile).groupBy("id", "print").agg(
        F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("runs")), "runs")
    kind = rows.schema["id"].dataType.simpleString()
    runs = "runs array<struct<start: long, length: long, period: long>>"

    # Only texts with runs, and a few others, have to move.
    hit = among(rows, "print", of_each.select("print")).alias("t").join(
        of_each.alias("r"), F.expr("t.id <=> r.id AND t.print = r.print"), "left").select("t.id", "t.text", "r.runs")
    repeated = hit.mapInArrow(_collapse, f"id {kind}, {runs}, collapsed string")
    space = F.lit(ASCII_WHITESPACE)
    plain = among(rows, "print", of_each.select("print"), "left_anti").select(
        "id", F.lit(None).cast(runs[5:]).alias("runs"),
        F.regexp_replace(F.btrim("text", space), r"[\x20\x09-\x0D]+", " ").alias("collapsed"))
    return repeated.unionByName(plain).select(
        F.col("id").alias(key), F.coalesce("runs", F.array().cast(runs[5:])).alias("runs"), "collapsed")
