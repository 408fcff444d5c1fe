"""A small causal attention model over subword ids, trained and run with numpy.

It predicts every id out of the whole vocabulary. An id is spelled by a code of four
digits, so four choices among few values take the place of one among all ids. Each choice
starts from counts of the whole corpus: how often the digit follows the digits before it
and the class of the id before. What the attention finds in earlier ids shifts these odds.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

#: Ids of a window, and those of them that only serve as context since the window before has scored them.
WINDOW, CONTEXT = 16, 4
CLASSES, WIDTH, HIDDEN, DIGITS = 512, 16, 32, 4
#: Windows that are computed at once.
BATCH = 128
#: How many occurrences the counts without context weigh against those with it.
PRIOR = 5.0
#: Scored places see themselves and what stands before them.
SEEN = np.tril(np.ones((WINDOW, WINDOW), np.float32))[CONTEXT:]
#: Places of each class's weights.
CELLS = np.arange(CLASSES * WIDTH).reshape(CLASSES, WIDTH)
#: A product with these puts the sum of a row into each of its columns.
SUMS = np.ones((WIDTH, WINDOW), np.float32), np.ones((WINDOW, WIDTH), np.float32)
LOG2_E = np.float32(np.log2(np.e))
#: Rows of a matrix that are multiplied at once. Several small products take about half the time of a long one.
ROWS = 16 * (WINDOW - CONTEXT)


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` for a long ``a`` and a small ``b``."""
    if len(a) % ROWS:
        return a @ b
    return (a.reshape(-1, ROWS, a.shape[1]) @ b).reshape(len(a), b.shape[1])


def product_of_columns(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a.T @ b`` for two long matrices."""
    if len(a) % ROWS:
        return a.T @ b
    return (a.reshape(-1, ROWS, a.shape[1]).transpose(0, 2, 1) @ b.reshape(-1, ROWS, b.shape[1])).sum(axis=0)


def bound(x: np.ndarray, limit: float) -> None:
    """Clips ``x`` in place. Values beyond the limit are rare, and looking for them is faster than clipping."""
    if x.size and not (x.max() <= limit and x.min() >= -limit):
        np.clip(x, -limit, limit, out=x)


def id_classes(counts: np.ndarray, tokens: list[str]) -> np.ndarray:
    """The class of each id: the most frequent ones have their own, the rest goes by space and first letter."""
    out = np.array([2 * (ord(x.lstrip("Ġ")[:1] or "\0") % 27) + x.startswith("Ġ") for x in tokens])
    own = np.argsort(-counts, kind="stable")[:CLASSES - 54]
    out[own] = 54 + np.arange(len(own))
    return out


def id_codes(counts: np.ndarray, tokens: list[str]) -> tuple[np.ndarray, int]:
    """A number of four digits for each id, and how many values a digit has.

    Each digit divides the ids that share the digits before it, in alphabetical order, into parts
    that occur about equally often.
    """
    base = max(16, int(np.ceil(len(tokens) ** (1 / DIGITS))))
    order = np.array(sorted(range(len(tokens)), key=lambda i: (tokens[i].startswith("Ġ"), tokens[i].lstrip("Ġ"))))
    total = np.append(0, np.cumsum(counts[order] + 1e-3))
    codes, parts = np.zeros(len(order), np.int64), [(0, len(order))]
    for digit in range(DIGITS):
        room, divided = base ** (DIGITS - 1 - digit), []
        for start, stop in parts:
            for left in range(base - 1, -1, -1):
                even = int(np.searchsorted(total, total[start] + (total[stop] - total[start]) / (left + 1)))
                # All ids must find room: in this part, and in those that are left.
                end = min(max(even, start + 1, stop - left * room), start + room, stop)
                codes[start:end] = codes[start:end] * base + base - 1 - left
                divided.append((start, end))
                start = end
        parts = divided
    out = np.empty_like(codes)
    out[order] = codes
    return out, base


def windows(ids: np.ndarray, rows: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs, targets and rows of the windows that score every id of every row once.

    ``ids`` has the end id behind each row. A window's inputs are shifted by one id; in front of
    a row stand end ids. Targets that the window does not score are -1.
    """
    sizes, step = np.diff(rows), WINDOW - CONTEXT
    n = -(-sizes // step)
    owner = np.repeat(np.arange(len(sizes)), n)
    place = step * (np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n))
    at = place[:, None] + np.arange(-CONTEXT, step)
    first = rows[:-1][owner][:, None]
    inputs = np.where(at > 0, ids[np.clip(first + at - 1, 0, len(ids) - 1)], end)
    scored = (at >= place[:, None]) & (at < sizes[owner][:, None])
    return inputs, np.where(scored, ids[np.clip(first + at, 0, len(ids) - 1)], -1), owner


class Attention:
    """One layer of masked self-attention with a hidden layer behind it."""

    def __init__(self, classes: np.ndarray, codes: np.ndarray, base: int, seed: int = 1):
        random = np.random.default_rng(seed)
        shapes = {"kind": (CLASSES, WIDTH), "place": (WINDOW, WIDTH), "match": (WIDTH, WIDTH), "value": (WIDTH, WIDTH),
                  "in": (WIDTH, HIDDEN)}
        self.w = {n: (random.normal(size=s) * (0.3 if n in ("kind", "place") else s[0] ** -0.5)).astype(np.float32)
                  for n, s in shapes.items()}
        self.w["lift"] = np.zeros(HIDDEN, np.float32)
        self.w["out"] = np.zeros((HIDDEN, DIGITS * base), np.float32)  # the counts alone, before any training
        self.classes, self.base = classes, base
        #: For each id and digit: the number of the digits before it among all such beginnings, and the digit.
        at = np.arange(DIGITS)
        self.begins = (codes[:, None] // base ** (DIGITS - at) + (base ** at - 1) // (base - 1)).astype(np.int32)
        self.digits = (codes[:, None] // base ** (DIGITS - 1 - at) % base).astype(np.int32)
        self.n_begins = (base ** DIGITS - 1) // (base - 1)
        #: Which of a place's probabilities belong to each digit.
        self.parts = np.repeat(np.eye(DIGITS, dtype=np.float32), base, axis=1)
        self.learn_ids(np.empty(0, np.int64), np.empty(0, np.int64))

    def learn_ids(self, pairs: np.ndarray, n: np.ndarray) -> None:
        """Takes over how often (``n``) each id follows each class; a pair is ``class * number of ids + id``."""
        size, base = len(self.classes), self.base
        before, ids = pairs // size, pairs % size
        counts = np.bincount(ids, n, size) + 0.1  # every id keeps a small chance
        share = sum(np.bincount(self.begins[:, k] * base + self.digits[:, k], counts, self.n_begins * base) for k in range(DIGITS))
        share = share.reshape(-1, base)
        share /= np.maximum(share.sum(axis=1, keepdims=True), 1e-30)
        #: The row of ``odds`` for each class before and beginning. Those that never meet share a row without context.
        self.row = np.tile(np.arange(self.n_begins, dtype=np.int32), CLASSES)
        odds, first = [share], self.n_begins
        for k in range(DIGITS):
            met = before * self.n_begins + self.begins[ids, k]
            seen = np.zeros(len(self.row), bool)
            seen[met] = True
            used = np.flatnonzero(seen)
            self.row[used] = first + np.arange(len(used))
            found = np.bincount((self.row[met] - first) * base + self.digits[ids, k], n, len(used) * base).reshape(-1, base)
            found = found + PRIOR * share[used % self.n_begins]
            odds.append(found / found.sum(axis=1, keepdims=True))
            first += len(used)
        self.odds = np.log2(np.maximum(np.concatenate(odds), 1e-30)).astype(np.float32)

    def _forward(self, kinds: np.ndarray, ids: np.ndarray) -> dict[str, np.ndarray]:
        """All steps up to the unnormed probabilities of every value of the digits of ``ids``.

        ``kinds`` are windows of classes, ``ids`` stand at their scored places.
        """
        w = self.w
        x = w["kind"].take(kinds, axis=0)
        x += w["place"]
        across = np.ascontiguousarray(x.transpose(0, 2, 1))
        own = x[:, CONTEXT:].reshape(-1, WIDTH)
        y = product(own, w["match"]).reshape(len(x), -1, WIDTH)
        a = y @ across
        bound(a, 40)
        np.exp(a, out=a)
        a *= SEEN
        total = product(a.reshape(-1, WINDOW), SUMS[1])
        mix = (a @ x).reshape(-1, WIDTH)
        mix /= total
        h = product(mix, w["value"])
        h += own
        g = product(h, w["in"])
        g += w["lift"]
        np.maximum(g, np.zeros_like(g), out=g)
        p = product(g, w["out"] * LOG2_E)  # powers of two are faster than those of e
        rows = self.begins.take(ids, axis=0)
        rows += np.repeat(kinds[:, CONTEXT:] * self.n_begins, DIGITS).reshape(rows.shape)
        p += self.odds.take(self.row.take(rows), axis=0).reshape(p.shape)
        bound(p, 115)  # powers then stay within single precision
        np.exp2(p, out=p)
        return {"x": x, "across": across, "own": own, "y": y, "a": a, "total": total, "mix": mix, "h": h, "g": g, "p": p,
                "sum": product(p, self.parts.T)}

    def _chosen(self, ids: np.ndarray) -> np.ndarray:
        """Where the digits of ``ids`` stand among the probabilities."""
        return self.digits.take(ids, axis=0).ravel() + np.arange(0, len(ids) * DIGITS * self.base, self.base)

    def log_probabilities(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Natural logarithm of each target's probability; 0 where there is no target."""
        out = np.zeros(targets.shape)
        for at in range(0, len(inputs), BATCH):
            wanted = targets[at:at + BATCH, CONTEXT:].ravel()
            ids = np.maximum(wanted, 0)
            s = self._forward(self.classes.take(inputs[at:at + BATCH]), ids)
            score = np.log(s["p"].take(self._chosen(ids)).reshape(-1, DIGITS) / s["sum"]).sum(axis=1)
            out[at:at + BATCH, CONTEXT:] = np.where(wanted >= 0, np.minimum(score, 0), 0).reshape(-1, WINDOW - CONTEXT)
        return out

    def gradients(self, inputs: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean loss over the targets, none of which stands in the context."""
        kinds, wanted = self.classes.take(inputs), targets[:, CONTEXT:].ravel()
        ids = np.maximum(wanted, 0)
        w, s = self.w, self._forward(kinds, ids)
        x, p, shape = s["x"], s["p"], s["y"].shape
        weight = np.repeat((wanted >= 0) / max(np.count_nonzero(wanted >= 0), 1), DIGITS).astype(p.dtype)
        p *= product(weight.reshape(-1, DIGITS) / s["sum"], self.parts)
        p.reshape(-1)[self._chosen(ids)] -= weight
        g = product(p, np.ascontiguousarray(w["out"].T))
        g *= s["g"] > 0
        h = product(g, np.ascontiguousarray(w["in"].T))
        mix = product(h, np.ascontiguousarray(w["value"].T))
        out = {"out": product_of_columns(s["g"], p), "in": product_of_columns(s["h"], g),
               "lift": np.ones(len(g), g.dtype) @ g, "value": product_of_columns(s["mix"], h)}
        # Back through the attention: to what is mixed, and to how well places match.
        mix /= s["total"]
        match = mix.reshape(shape) @ s["across"]
        match -= product(mix * s["mix"], SUMS[0]).reshape(match.shape)
        match *= s["a"]
        y = (match @ x).reshape(-1, WIDTH)
        out["match"] = product_of_columns(s["own"], y)
        x = s["a"].transpose(0, 2, 1) @ mix.reshape(shape)
        x += match.transpose(0, 2, 1) @ s["y"]
        h += product(y, np.ascontiguousarray(w["match"].T))
        x[:, CONTEXT:] += h.reshape(shape)
        out["place"] = x.sum(axis=0)
        out["kind"] = np.bincount(CELLS.take(kinds, axis=0).ravel(), x.ravel(), CELLS.size).reshape(CELLS.shape)
        return out

    def train(self, batches: Iterable[tuple[np.ndarray, np.ndarray]], rate: float) -> int:
        """Takes an Adam step for each batch of inputs and targets; returns the number of their windows."""
        # All weights are parts of one array, which a step changes at once.
        weights = np.concatenate([x.ravel() for x in self.w.values()])
        self.w = self.split(weights)
        mean, square, seen = np.zeros_like(weights), np.zeros_like(weights), 0
        for step, (inputs, targets) in enumerate(batches, 1):
            seen += len(inputs)
            fix = np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step)
            found = self.gradients(inputs, targets)
            g = np.concatenate([found[n].ravel() for n in self.w]).astype(weights.dtype)
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            weights -= float(rate * fix) * mean / (np.sqrt(square) + 1e-8)
        return seen

    def split(self, weights: np.ndarray) -> dict[str, np.ndarray]:
        """The named weights as parts of one array that holds all of them."""
        ends = np.cumsum([x.size for x in self.w.values()])[:-1]
        return {n: part.reshape(x.shape) for (n, x), part in zip(self.w.items(), np.split(weights, ends))}
