"""Repair of damaged conversations by the cheapest edits.

A sound conversation is empty or has an optional system turn, then pairs of user and
assistant turns. Turns can be kept, given another role, deleted or inserted, each at a
price. A cost table tells for every turn, and every state a conversation can be in
there, the price of the rest. Many sequences of edits can share the lowest price. They
are told apart by their audit, the first letters of the edits: the places in all cheapest
sequences are ranked by the next 1, 2, 4, ... letters, and the least audit is followed
through pointers that double in reach with each ranking.

Sorted turns are cut by range, so a very long conversation is spread over many tasks.
It is worked on in pages of bounded size, which pass on four prices each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrends.functions.names import ASCII_WHITESPACE
from casetrends.llm.tables import stored

#: Prices of an edit; a turn that breaks off costs CUT more unless it is deleted.
REROLE, DELETE, INSERT, CUT = 1, 2, 5, 5
#: States of a conversation: empty, after the system turn, after a user turn, after an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: Where a user turn leads from each state, or else an assistant turn: the only turn that may be added there.
AFTER = np.array([USER, USER, ASSISTANT, USER])
NEVER = 1 << 40
#: What remains to be paid in each state when no turn is left, if nothing may be inserted any more.
END = np.array([0, NEVER, NEVER, 0])
#: Different turns that are worked on as one page.
PAGE = 4096

REPORT = pa.schema([
    *((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
    ("audit", pa.string()), ("repaired_sha256", pa.string())])
TURN = pa.struct([("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("copies", pa.int64()),
                  ("again", pa.bool_()), ("blank", pa.bool_()), ("cut", pa.bool_())])
REPAIRED = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
COLUMNS = ("page long, turns array<struct<turn: long, role: string, text: string, copies: long, again: boolean, "
           "blank: boolean, cut: boolean>>, through array<long>, repaired array<struct<role: string, text: string>>, "
           "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")


def closed(prices: np.ndarray) -> np.ndarray:
    """Prices for each state if turns may be inserted first."""
    once = np.minimum(prices, INSERT + prices[..., AFTER])
    return np.minimum(once, INSERT + once[..., AFTER])


class Pages:
    """Turns of several pages in one array each, with the number of the first turn of each page."""

    def __init__(self, pages: list[list[dict]]):
        self.turns = [t for page in pages for t in page]
        sizes = np.array([len(p) for p in pages], np.int64)
        self.first = np.append(0, np.cumsum(sizes))
        self.page = np.repeat(np.arange(len(pages)), sizes)
        self.initial = np.array(["sua".find(t["role"][:1]) if t["role"] else -1 for t in self.turns], np.int64)
        self.copies = np.array([t["copies"] for t in self.turns], np.int64)
        self.blank = np.array([t["blank"] for t in self.turns], bool)
        again = np.array([t["again"] for t in self.turns], bool) & ~self.blank
        self.cut = np.array([t["cut"] for t in self.turns], bool) & ~self.blank & ~again
        self.again = np.where(self.blank, 0, self.copies - 1 + again)
        self.gone = self.blank | again

        # Price of each edit in each state, and the state after it.
        n = len(self.turns)
        extra = np.where(self.gone, NEVER, CUT * self.cut)[:, None]
        keep = np.full((n, 4), NEVER)
        self.kept = np.broadcast_to(AFTER, (n, 4)).copy()
        for initial, states in ((1, [EMPTY, SYSTEM, ASSISTANT]), (2, [USER]), (0, [EMPTY])):
            keep[np.ix_(self.initial == initial, states)] = 0
        self.kept[self.initial == 0, EMPTY] = SYSTEM
        self.keep, self.rerole = keep + extra, np.broadcast_to(REROLE + extra, (n, 4))

    def prices(self, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest price of the rest, before each turn and at the end of each page, for each state.

        ``ends`` holds what remains to be paid after each page. All pages are worked on at once,
        from their last turns to their first.
        """
        n = len(self.turns)
        left, last = np.zeros((n, 4), np.int64), closed(ends)
        sizes = np.diff(self.first)
        order = np.argsort(-sizes, kind="stable")
        after = last[order]
        for step in range(int(sizes.max(initial=0))):
            open_ = order[:np.searchsorted(-sizes[order], -step, "left")]
            row, after = self.first[open_ + 1] - 1 - step, after[:len(open_)]
            after = after + DELETE * (self.copies[row] - 1)[:, None]
            rest = np.minimum(DELETE + after, self.rerole[row] + after[:, AFTER])
            rest = np.minimum(rest, self.keep[row] + np.take_along_axis(after, self.kept[row], 1))
            after = left[row] = np.minimum(closed(rest), NEVER)
        return left, last

    def least_paths(self, starts: np.ndarray, ends: np.ndarray) -> tuple[list[list[tuple[int, int, int]]], np.ndarray]:
        """The least audit among the cheapest edits of each page, and their prices.

        An edit is its letter (0 to 3 for D, I, K and R), the number of its turn in the page (for
        an insertion the next one's) and the state before it.
        """
        n, pages = len(self.turns), len(self.first) - 1
        left, last = self.prices(ends)
        worth = np.concatenate([left, last])
        following = np.arange(1, n + 1)
        final = following == self.first[1:][self.page]
        following[final] = n + self.page[final]
        past = worth[following] + DELETE * (self.copies - 1)[:, None]

        # Arcs of the cheapest edits. A node is a turn (or a page's end) in one state; its arcs are the nodes
        # after D, I, K and R, or -1. The last node has no arcs and follows every end.
        stop = 4 * (n + pages)
        arcs = np.full((n + pages, 4, 4), -1)
        for letter, price, to in ((0, DELETE, np.broadcast_to(np.arange(4), (n, 4))), (2, self.keep, self.kept),
                                  (3, self.rerole, np.broadcast_to(AFTER, (n, 4)))):
            best = (price + np.take_along_axis(past, to, 1) == left) & (left < NEVER)
            arcs[:n, :, letter] = np.where(best, following[:, None] * 4 + to, -1)
        insert = (INSERT + worth[:, AFTER] == worth) & (worth < NEVER)
        insert[n:] &= ends != last
        arcs[:, :, 1] = np.where(insert, np.arange(n + pages)[:, None] * 4 + AFTER, -1)
        arcs = np.vstack([arcs.reshape(-1, 4), [[-1] * 4]])

        # Rank all nodes by their next letter, then by the next 2, 4, ... letters. Arcs of one node differ in
        # their letter, so a node's least letters also tell which node they lead to.
        found = arcs >= 0
        rank = np.where(found.any(1), found.argmax(1) + 1, 0)
        jumps = [np.where(rank > 0, arcs[np.arange(stop + 1), rank - 1], stop)]
        while (jumps[-1] != stop).any():
            rank = np.unique(rank * (stop + 5) + rank[jumps[-1]], return_inverse=True)[1]
            jumps.append(jumps[-1][jumps[-1]])
        letter = np.where(found, np.arange(4) * (stop + 5) + rank[arcs], 4 * (stop + 5)).argmin(1)

        path = begin = np.where(np.diff(self.first) > 0, self.first[:-1], n + np.arange(pages)) * 4 + starts
        for jump in reversed(jumps):
            path = np.append(path, jump[path])
            path = path[path != stop]
        path = np.unique(path[found[path].any(1)])
        row, state = path // 4, path % 4
        page = np.where(row < n, np.append(self.page, 0)[np.minimum(row, n)], row - n)
        # Insertions before one turn follow each other by falling price.
        at = np.lexsort([-worth.reshape(-1)[path], row, page])
        edits = list(zip(letter[path][at].tolist(), (np.minimum(row, n) - self.first[page])[at].tolist(), state[at].tolist()))
        bounds = np.searchsorted(page[at], np.arange(pages + 1)).tolist()
        return [edits[a:b] for a, b in zip(bounds[:-1], bounds[1:])], worth.reshape(-1)[begin]

    def through(self) -> list[list[int]]:
        """Price of each page from each state before it to each state after it, row by row."""
        out = np.empty((len(self.first) - 1, 4, 4), np.int64)
        for state in range(4):
            ends = np.full((len(out), 4), NEVER)
            ends[:, state] = 0
            out[:, :, state] = self.prices(ends)[0][self.first[:-1]]
        return out.reshape(-1, 16).tolist()


class Report:
    """Counts, audit and digest of one conversation, whose pages come one after another."""

    def __init__(self):
        self.blank = self.duplicate = self.truncated = self.illegal = self.different = self.cost = 0
        self.low = self.high = self.role = None
        self.audit: list[str] = []
        self.digest, self.begun, self.state = hashlib.sha256(), False, EMPTY

    def add(self, turns: list[dict], edits: list[tuple[int, int, int]]) -> list[dict]:
        """Count a page's turns and carry out its edits; returns its repaired turns."""
        for t in turns:
            if t["turn"] is not None:
                self.different += t["turn"] != self.high
                self.low = t["turn"] if self.low is None else self.low
                self.high = t["turn"]
            role, n = t["role"][:1], t["copies"]
            self.illegal += (self.role is not None and self.role + role not in ("su", "ua", "au")) + (n - 1)
            self.role = role
            if t["blank"]:
                self.blank += n
            else:
                self.duplicate += n - 1 + t["again"]
                self.truncated += t["cut"] and not t["again"]
        repaired = []
        for letter, row, state in edits:
            self.audit.append("DIKR"[letter])
            if letter != 1:
                self.audit.append("D" * (turns[row]["copies"] - 1))
            if letter:
                role = turns[row]["role"] if letter == 2 else "assistant" if state == USER else "user"
                repaired.append({"role": role, "text": "" if letter == 1 else turns[row]["text"]})
                self.state = SYSTEM if letter == 2 and role[0] == "s" else int(AFTER[state])
        lines = "\n".join(f"{t['role']}:{t['text']}" for t in repaired)
        self.digest.update(("\n" * (self.begun and bool(repaired)) + lines).encode())
        self.begun |= bool(repaired)
        return repaired

    def values(self) -> list:
        gaps = 0 if self.low is None else self.high - self.low + 1 - self.different
        return [gaps, self.blank, self.duplicate, self.truncated, self.illegal, self.cost, "".join(self.audit),
                self.digest.hexdigest()]


def _batch(kind: pa.DataType, rows: list[tuple]) -> pa.RecordBatch:
    """Rows of (id, page, turns, through, repaired, report) as one batch."""
    types = [kind, pa.int64(), pa.list_(TURN), pa.list_(pa.int64()), REPAIRED]
    first = [pa.array([r[k] for r in rows], t) for k, t in enumerate(types)]
    last = [pa.array([r[5][k] if r[5] else None for r in rows], t) for k, t in enumerate(REPORT.types)]
    return pa.RecordBatch.from_arrays(first + last, ["id", "page", "turns", "through", "repaired", *REPORT.names])


def _solve(batches: Iterator[pa.RecordBatch], texts: bool, most: int) -> Iterator[pa.RecordBatch]:
    """Repair the conversations that surely lie whole in this task; pass on the pages of the others.

    Those are a task's first and last conversation and all of more than one page.
    """
    page = TaskContext.get().partitionId() << 32
    whole: list[tuple] = []
    open_: list[tuple] = []
    current, turns, size, several, kind = None, [], 0, True, None

    def solved() -> pa.RecordBatch:
        pages = Pages([t for _, t in whole])
        edits, costs = pages.least_paths(np.zeros(len(whole), np.int64), np.broadcast_to(END, (len(whole), 4)))
        rows = []
        for (key, own), changes, cost in zip(whole, edits, costs.tolist()):
            report = Report()
            repaired = report.add(own, changes)
            report.cost = cost
            rows.append((key, None, None, None, repaired if texts else None, report.values()))
        whole.clear()
        return _batch(kind, rows)

    def passed() -> pa.RecordBatch:
        nonlocal page
        rows = []
        for (key, own), through in zip(open_, Pages([t for _, t in open_]).through()):
            rows.append((key, page, own, through, None, None))
            page += 1
        open_.clear()
        return _batch(kind, rows)

    for batch in batches:
        kind = batch["id"].type
        for key, turn in zip(batch["id"].to_pylist(), batch["turn"].to_pylist()):
            if turns and (key != current or len(turns) == most):
                several |= key == current
                (open_ if several else whole).append((current, turns))
                size, turns, several = size + len(turns), [], several and key == current
            current = key
            turns.append(turn)
            if size >= 2 * most:
                yield from (f() for f, rows in ((solved, whole), (passed, open_)) if rows)
                size = 0
    if turns:
        open_.append((current, turns))
    yield from (f() for f, rows in ((solved, whole), (passed, open_)) if rows)


def _ends(table: pa.Table) -> pa.Table:
    """What remains to be paid after each page of one conversation."""
    table = table.sort_by("page")
    ends = [END]
    for through in reversed(table["through"].to_pylist()[1:]):
        ends.append(np.minimum((np.array(through).reshape(4, 4) + closed(ends[-1])).min(1), NEVER))
    return pa.table({"page": table["page"], "ends": pa.array([e.tolist() for e in reversed(ends)], pa.list_(pa.int64())),
                     "last": pa.array([False] * (len(ends) - 1) + [True])})


def _join(batches: Iterator[pa.RecordBatch], texts: bool) -> Iterator[pa.RecordBatch]:
    """Repair conversations from their pages, which come in order."""
    report = None
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            pages = Pages([row["turns"]])
            state = report.state if report else EMPTY
            edits, cost = pages.least_paths(np.array([state]), np.array([row["ends"]]))
            if report is None:
                report = Report()
                report.cost = int(cost[0])
            repaired = report.add(row["turns"], edits[0])
            rows.append((row["id"], row["page"], None, None, repaired if texts else None, report.values() if row["last"] else None))
            report = None if row["last"] else report
        yield _batch(batch["id"].type, rows)


def _repaired(conversations: DataFrame, texts: bool, page_turns: int) -> DataFrame:
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    rows = conversations.select(F.col("conv_id").alias("id"), F.col("turn").cast("long").alias("turn"), role.alias("role"),
                                text.alias("text"))
    same, place = F.xxhash64("role", "text"), F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    repeated = (rows.groupBy(F.col("id").alias("first_id"), same.alias("first_same"))
                .agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last"))
    # Copies of a turn move as one row with their number, so any number of them is no burden.
    turns = rows.groupBy("id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    stripped = F.rtrim(F.col("text"), F.lit(ASCII_WHITESPACE))
    marked = (turns.join(repeated, F.col("id").eqNullSafe(F.col("first_id")) & (same == F.col("first_same")), "left")
              .select("id", "turn", "role", "text", "copies",
                      F.coalesce(place > F.col("first"), F.lit(False)).alias("again"),
                      (stripped == "").alias("blank"), (~F.right(stripped, F.lit(1)).isin(".", "!", "?")).alias("cut")))
    # The start of the text lets a range end between turns of one number.
    ordered = (marked.repartitionByRange("id", "turn", "role", F.substring("text", 1, 32))
               .sortWithinPartitions("id", "turn", "role", "text")
               .select("id", F.struct(*TURN.names).alias("turn")))
    schema = f"id {turns.schema['id'].dataType.simpleString()}, {COLUMNS}"
    solved = stored(ordered.mapInArrow(lambda batches: _solve(batches, texts, page_turns), schema), "conversations")

    pages = solved.where("page IS NOT NULL")
    ends = pages.select("id", "page", "through").groupBy("id").applyInArrow(_ends, "page long, ends array<long>, last boolean")
    joined = (pages.select("id", "page", "turns").join(ends, "page").repartition("id").sortWithinPartitions("id", "page")
              .mapInArrow(lambda batches: _join(batches, texts), schema))
    return solved.where("page IS NULL").unionByName(joined)


def repair_report(conversations: DataFrame, page_turns: int = PAGE) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    Reads ``conv_id``, ``turn``, ``role`` and ``text`` of every row and returns one row for each
    ``conv_id`` (null is one, too): ``gaps`` in the turn numbers, turns that are ``blank``,
    ``duplicate`` or ``truncated`` (a turn counts for its first fault only), pairs of neighbours
    with ``illegal`` roles, the repair's ``cost``, its ``audit`` (a letter for each edit: D, I, K,
    R) and the ``repaired_sha256`` of the repaired turns.

    A conversation's turns are taken by number, null first; turns of one number by role, then
    text. A null role or text counts as one space. Roles are told by their first letter; turns
    of an unknown or empty role get another or go. Repeated rows are duplicate turns.
    ``page_turns`` bounds the turns that are worked on at once; it does not change the result.
    """
    return _repaired(conversations, False, page_turns).where("audit IS NOT NULL").select(F.col("id").alias("conv_id"), *REPORT.names)


def repaired_turns(conversations: DataFrame, page_turns: int = PAGE) -> DataFrame:
    """The turns of all conversations after their repair (see ``repair_report``).

    Returns ``conv_id``, ``part`` and ``place`` (which give the order of a conversation's turns),
    ``role`` and ``text``. Conversations without any turn left are absent.
    """
    return _repaired(conversations, True, page_turns).select(
        F.col("id").alias("conv_id"), F.coalesce("page", F.lit(0)).alias("part"), F.posexplode("repaired").alias("place", "row")
    ).select("conv_id", "part", "place", "row.role", "row.text")
