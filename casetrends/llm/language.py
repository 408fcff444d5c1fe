"""Language identification by cross-parsing.

A language is known by a piece of text in it. A document is cut into the longest
phrases that occur anywhere in that piece; a text in the same language needs
fewer phrases than one in another. A suffix automaton of the reference text
finds each phrase's end in one pass over the document.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrends.llm.tables import fold, table, with_arrays
from casetrends.llm.text import utf8

#: Texts are parsed in stretches of this many bytes, side by side.
STRETCH = 256
UNKNOWN = "und"
#: Symbols of the automata: padding, anything that is no letter, bytes that no reference has; then letters.
PAD, GAP, OTHER = 0, 1, 2


def symbols(references: list[bytes]) -> np.ndarray:
    """Symbol of each byte value."""
    out = np.full(256, OTHER, np.uint8)
    used = sorted({b for text in references for b in text if b >= 128 or chr(b).isalpha()})
    out[:128] = GAP
    out[97:123] = OTHER
    out[used] = np.arange(len(used)) + OTHER + 1
    return out


def automaton(text: list[int], n_symbols: int) -> np.ndarray:
    """Transition table of the text's suffix automaton, complete for parsing.

    Entry ``state + symbol`` holds the next state (its row's start) doubled, plus 1
    where the phrase ended in front of the symbol and a new one began with it.
    """
    edges: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text:
        new = len(edges)
        edges.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p != -1 and c not in edges[p]:
            edges[p][c] = new
            p = link[p]
        if p != -1:
            q = edges[p][c]
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                copy = len(edges)
                edges.append(dict(edges[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[new] = copy
                while p != -1 and edges[p].get(c) == q:
                    edges[p][c] = copy
                    p = link[p]
        last = new
    first = np.ones(n_symbols, np.int32)
    for c, to in edges[0].items():
        first[c] = 2 * to * n_symbols + 1
    first[PAD] = 0
    out = np.tile(first, (len(edges), 1))
    for state, edge in enumerate(edges):
        for c, to in edge.items():
            out[state, c] = 2 * to * n_symbols
    return out.ravel()


@lru_cache(1)
def automata(references: tuple[bytes, ...]) -> tuple[np.ndarray, list[np.ndarray]]:
    code = symbols(list(references))
    n = int(code.max()) + 1
    return code, [automaton(code[np.frombuffer(x, np.uint8)].tolist(), n) for x in references]


def phrases(column: pa.Array, references: tuple[bytes, ...]) -> np.ndarray:
    """Number of phrases of each text (rows) in each reference (columns)."""
    code, tables = automata(references)
    data, rows = utf8(column)
    lengths = np.diff(rows)
    pieces = -(-lengths // STRETCH)
    owner = np.repeat(np.arange(len(lengths)), pieces)
    begin = rows[:-1][owner] + STRETCH * (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    end = rows[1:][owner]
    coded = np.append(code[data], PAD).astype(np.int32)
    grid = np.empty((STRETCH, len(owner)), np.int32)
    for step in range(STRETCH):
        at = begin + step
        grid[step] = coded[np.where(at < end, at, len(data))]
    out = np.zeros((len(lengths), len(references)))
    for k, following in enumerate(tables):
        state = np.zeros(len(owner), np.int32)
        count = np.ones(len(owner), np.int32)
        for step in range(STRETCH):
            found = following[state + grid[step]]
            count += found & 1
            state = found >> 1
        out[:, k] = np.bincount(owner, count, len(lengths))
    return out


def references(docs: DataFrame, text: str = "text", lang: str = "lang", excerpts: int = 40,
               chars: int = 1000) -> dict[str, bytes]:
    """Reference text of each language: ``excerpts`` excerpts of at most ``chars`` characters of different texts.

    That is a bounded sample of the labelled rows, taken by hash, so copies count once. A hash
    also tells where in its text an excerpt begins.
    Rows without a language or text are left out.
    """
    begin = F.pmod(F.xxhash64(text), F.greatest(F.length(text) - chars, F.lit(0)) + 1) + 1
    sample = (docs.select(F.col(lang).alias("lang"), F.lower(F.substring(F.col(text), begin.cast("int"), F.lit(chars))).alias("excerpt"))
              .where("lang IS NOT NULL AND excerpt IS NOT NULL")
              .withColumn("h", F.xxhash64("excerpt"))
              .groupBy("lang", F.pmod("h", F.lit(excerpts)).alias("bucket"))
              .agg(F.min_by("excerpt", "h").alias("excerpt")))
    out: dict[str, bytes] = {}
    for row in sorted(sample.collect()):
        out[row.lang] = out.get(row.lang, b"") + row.excerpt.encode() + b" "
    return out


def identify(docs: DataFrame, known: dict[str, bytes], keep: list[Column | str], text: str = "text") -> DataFrame:
    """``keep`` columns of each row, with ``lang_pred`` and ``score``.

    The language with the fewest phrases wins, each count weighed by the logarithm of its
    reference's length; a tie goes to the first by name. The score is the share of phrases
    that the winner saves against the next language (0: a tie, 1: no other language).
    A text that is null or has no letter is ``und`` with score 0, as is every text if no
    language is known.
    """
    names = sorted(known)
    texts = tuple(known[x] for x in names)
    weights = np.log2([len(x) + 1 for x in texts])

    def parse(batch: pa.RecordBatch) -> list[pa.Array]:
        letters = pc.fill_null(pc.match_substring_regex(batch["text"], r"\p{L}"), False).to_numpy(zero_copy_only=False)
        best, score = np.full(len(batch), -1), np.zeros(len(batch))
        if names:
            cost = phrases(pc.utf8_lower(batch["text"]), texts) * weights
            best = np.where(letters, cost.argmin(axis=1), -1)
            two = np.partition(cost, 1, axis=1) if len(names) > 1 else np.c_[np.zeros(len(cost)), cost]
            score = np.where(letters, 1 - two[:, 0] / np.maximum(two[:, 1], 1e-9), 0.0)
        return [pa.array(np.array([*names, UNKNOWN], object)[best], pa.string()), pa.array(score)]

    return with_arrays(docs, keep, {"text": text}, parse, "lang_pred string, score double", "text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents of two folds out of three.

    Returns ``doc_id``, ``held_out`` (whether the row is in the third fold), ``lang_pred``, ``score``.
    """
    docs = table(spark, data_dir, "documents")
    held_out = fold("doc_id", 3) == 1
    return identify(docs, references(docs.where(~held_out)), ["doc_id", held_out.alias("held_out")])
