"""Texts as byte arrays: words, their hashes, and tokenizer ids.

Arrow hands a string column over as one UTF-8 buffer with row offsets. The
helpers here find and hash all words of a batch with array operations on that
buffer, so no Python string is made for each word.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The white space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACES = b" \t\n\x0b\x0c\r"
IS_SPACE = np.isin(np.arange(256), list(SPACES))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Everything but ASCII letters, digits and the bytes of other characters.
IS_PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Hashing works through about this many bytes at a time.
SLAB = 1 << 21
BASE = 0x9E3779B97F4A7C15


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes, and where each row starts in them. A null row is empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    rows = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[rows[0]:rows[-1]], rows - rows[0]


def slices(batch: pa.RecordBatch, column: str, size: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``size`` bytes of text each; a longer text is a run of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(batch):
        limit = (ends[start - 1] if start else 0) + size
        end = max(start + 1, int(np.searchsorted(ends, limit, "right")))
        yield batch.slice(start, end - start)
        start = end


def parts(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """All batches in such runs, which bounds the memory that array operations on them take."""
    for batch in batches:
        yield from slices(batch, column)


def words(data: np.ndarray, rows: np.ndarray,
          between: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the number of the first word of each row (and the total).

    ``between`` tells for each byte value whether it separates words.
    """
    n = len(data)
    space = between[data]
    before, after = np.ones(n, bool), np.ones(n, bool)
    before[1:], after[:-1] = space[:-1], space[1:]
    inner = rows[(rows > 0) & (rows < n)]
    before[inner] = True
    after[inner - 1] = True
    starts = np.flatnonzero(before & ~space)
    return starts, np.flatnonzero(after & ~space) + 1, np.searchsorted(starts, rows)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over the whole range, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans that are in ascending order and do not overlap.

    A span's polynomial value is a difference of prefix sums, shifted to its start.
    """
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        at = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, at + SLAB, "right")))
        size = int(ends[last - 1] - at)
        up, down = _powers(max(SLAB, 1 << size.bit_length()))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum((data[at:at + size].astype(np.uint64) + np.uint64(1)) * up[:size], out=sums[1:])
        a, b = starts[first:last] - at, ends[first:last] - at
        out[first:last] = (sums[b] - sums[a]) * down[a]
        first = last
    return mix(out)


@lru_cache(2)
def tokenizer(path: str):
    """The tokenizer of a vocabulary file; strings of special tokens in a text are ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    out = Tokenizer.from_file(path)
    out.encode_special_tokens = True
    return out


class Pieces:
    """Token ids of the text pieces met so far in this process, by their hash.

    It starts anew beyond ``limit`` pieces, which bounds its memory to about 40 MB.
    """

    def __init__(self, path: str, limit: int = 1_000_000):
        self.tokenizer, self.limit = tokenizer(path), limit
        #: What stands between pieces that are encoded in one go, and its last id, which no piece without it has.
        self.mark = self.tokenizer.encode(" \x01", add_special_tokens=False).ids
        #: Bytes of each token, if tokens spell out the text as it is. They tell where pieces end without any mark.
        self.widths = None if self.tokenizer.normalizer else np.array(
            [len(self.tokenizer.id_to_token(i) or "") for i in range(self.tokenizer.get_vocab_size())])
        self.clear()

    def clear(self) -> None:
        self.keys, self.begin = np.empty(0, np.uint64), np.zeros(0, np.int64)
        self.sizes, self.ids = np.zeros(0, np.int64), np.empty(0, np.int32)

    def _joined(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their number for pieces that begin with one space and end in a word."""
        mark = " \x01" if self.widths is None else ""
        runs = [mark.join(pieces[i:i + 500]) + mark for i in range(0, len(pieces), 500)]
        ids = np.concatenate([np.empty(0, np.int32), *(
            np.array(x.ids, np.int32) for x in self.tokenizer.encode_batch_fast(runs, add_special_tokens=False))])
        if self.widths is not None:
            ends = np.cumsum([len(x.encode()) for x in pieces], dtype=np.int64)
            return ids, np.diff(np.searchsorted(np.cumsum(self.widths[ids]), ends) + 1, prepend=0)
        last = np.flatnonzero(ids == self.mark[-1])
        keep = np.ones(len(ids), bool)
        for k in range(len(self.mark)):
            keep[last - k] = False
        return ids[keep], np.diff(last, prepend=-1) - len(self.mark)

    def add(self, keys: np.ndarray, pieces: list[str]) -> None:
        joined = np.array([x[0] == " " and not x[1:2].isspace() and not x[-1].isspace() and "\x01" not in x
                           for x in pieces], bool)
        ids, sizes = self._joined([x for x, j in zip(pieces, joined) if j])
        single = [x.ids for x in self.tokenizer.encode_batch_fast(
            [x for x, j in zip(pieces, joined) if not j], add_special_tokens=False)]
        ids = np.concatenate([ids, *(np.array(x, np.int32) for x in single)]) if single else ids
        sizes = np.append(sizes, np.array([len(x) for x in single], np.int64))
        begin = np.cumsum(sizes) - sizes + len(self.ids)
        keys = np.concatenate([self.keys, keys[joined], keys[~joined]])
        order = np.argsort(keys, kind="stable")
        self.keys, self.ids = keys[order], np.concatenate([self.ids, ids])
        self.begin, self.sizes = np.append(self.begin, begin)[order], np.append(self.sizes, sizes)[order]

    def find(self, keys: np.ndarray, text_of) -> np.ndarray:
        """Where each of the distinct ``keys`` stands; ``text_of`` gives the pieces of those not met before."""
        if len(self.keys) > self.limit:
            self.clear()
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        new[at < len(self.keys)] = self.keys[at[at < len(self.keys)]] != keys[at < len(self.keys)]
        if new.any():
            self.add(keys[new], text_of(np.flatnonzero(new)))
            at = np.searchsorted(self.keys, keys)
        return at


@lru_cache(1)
def pieces(path: str) -> Pieces:
    return Pieces(path)


def encode(path: str, data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all rows in one array, and where each row starts in it.

    Both vocabularies in use split a text in front of a single space that follows
    a word, before they look for tokens. So each distinct piece between such
    places is encoded once, and its ids are copied to wherever it stands.
    """
    n = len(data)
    if not n:
        return np.empty(0, np.int32), np.zeros(len(rows), np.int64)
    space, wide = IS_SPACE[data], data >= 0x80
    cut = np.zeros(n, bool)
    # Unicode white space ends in a byte that follows one of these; in doubt the text is not cut.
    unsure = np.isin(data[:-2], [0xC2, 0x80, 0x81, 0x9A])
    cut[2:] = (data[2:] == 32) & ~space[1:-1] & ~(wide[1:-1] & unsure)
    cut[rows[rows < n]] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], n)
    keys, first, piece = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)

    def text_of(new: np.ndarray) -> list[str]:
        whole = data.tobytes()
        return [whole[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]

    known = pieces(path)
    at = known.find(keys, text_of)
    counts = known.sizes[at][piece]
    stops = np.cumsum(counts)
    source = np.arange(int(stops[-1])) + np.repeat(known.begin[at][piece] - (stops - counts), counts)
    return known.ids[source], np.append(0, stops)[np.searchsorted(starts, rows)]


def id_type(vocabulary: str, end: int) -> np.dtype:
    """The smallest little-endian integers that hold all ids: of two bytes for up to 65,536 of them."""
    return np.dtype("<u2" if max(tokenizer(vocabulary).get_vocab_size() - 1, end) < 1 << 16 else "<u4")


def id_column(ids: np.ndarray, rows: np.ndarray, width: np.dtype) -> pa.Array:
    """A binary value for each row that holds its ids as integers of type ``width``."""
    buffers = [None, pa.py_buffer(width.itemsize * rows.astype(np.int64)), pa.py_buffer(ids.astype(width))]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(rows) - 1, buffers).cast(pa.binary())


def ids_of(column: pa.Array, width: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all rows of such a column in one array, and where each row starts in it."""
    sizes = pc.binary_length(column).to_numpy() // width.itemsize
    return np.frombuffer(b"".join(column.to_pylist()), width).astype(np.int32), np.append(0, np.cumsum(sizes, dtype=np.int64))
