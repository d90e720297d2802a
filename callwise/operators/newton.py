"""Penalised logistic regression by Newton's method over a distributed table.

The rows are packed into blocks once. Each iteration is one pass over them: every task adds up the
gradient and Hessian of its rows with NumPy, and the partial sums (one per task, (d+1)^2 numbers)
are combined with a tree reduction. The driver only solves the (d+1) x (d+1) system.
Newton needs a handful of passes even for strongly collinear inputs, where first-order
methods need hundreds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The Hessian of so many indicators takes 128 MB in each task.
DENSE_SLOTS = 4000
#: Rows that are counted at once, so many that filling the count tables takes longer than adding them up.
TABLE_ROWS = 1 << 16
BLOCK_PARTS = ["bits", "ones", "numbers", "y", "w"]


def _blocks(df: DataFrame, features: str, label: str, weights: str | None, n_features: int, slots: str | None = None) -> DataFrame:
    """The rows in blocks that NumPy reads as they are: a bit for each 0/1 feature, eight bytes for any other number.

    ``slots`` names an array with the places of further features that are 1; they come before those of ``features``."""
    given = F.col(weights) if weights else F.array(F.lit(1.0))
    rows = df.select(F.col(features).alias("x"), F.col(label).cast("double").alias("y"), given.alias("w"), *([F.col(slots).alias("s")] if slots else []))

    def pack(batches):
        for batch in batches:
            if len(batch):
                x = np.asarray(batch["x"].flatten()).reshape(len(batch), -1)
                if slots:
                    ones = np.asarray(batch["s"].flatten().fill_null(-1)).reshape(len(batch), -1)
                    row, place = np.nonzero(ones >= 0)
                    x = np.hstack([np.zeros((len(batch), n_features - x.shape[1])), x])
                    x[row, ones[row, place]] = 1.0
                bits = ((x == 0) | (x == 1)).all(axis=0)
                parts = bits, np.packbits(x[:, bits] == 1, axis=1), x[:, ~bits], np.asarray(batch["y"]), np.asarray(batch["w"].flatten())
                yield pa.RecordBatch.from_pydict({n: pa.array([v.tobytes()], pa.binary()) for n, v in zip(BLOCK_PARTS, parts)})

    return rows.mapInArrow(pack, ", ".join(f"{name} binary" for name in BLOCK_PARTS))


def _unpacked(block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features with a leading 1, labels, weights by fit) of a block."""
    bits, numbers, y = np.frombuffer(block["bits"], bool), np.frombuffer(block["numbers"]), np.frombuffer(block["y"])
    x = np.ones((len(y), 1 + len(bits)))
    if bits.any():
        x[:, 1 + np.flatnonzero(bits)] = np.unpackbits(np.frombuffer(block["ones"], np.uint8).reshape(len(y), -1), axis=1, count=int(bits.sum()))
    x[:, 1 + np.flatnonzero(~bits)] = numbers.reshape(len(y), -1) if len(numbers) else 0.0
    return x, y, np.frombuffer(block["w"]).reshape(len(y), -1)


def _partials(blocks: DataFrame, betas: Sequence[np.ndarray], cols: Sequence[Sequence[int] | None]):
    """(gradient, Hessian, loss) of several fits, summed in one pass over the blocks."""
    subsets = [None if c is None else np.concatenate([[0], np.asarray(c, dtype=int) + 1]) for c in cols]
    sizes = [len(beta) for beta in betas]

    def add(total: np.ndarray, block) -> np.ndarray:
        every, target, given = _unpacked(block)
        sums = []
        for i, (beta, subset) in enumerate(zip(betas, subsets)):
            x, y, w = every if subset is None else every[:, subset], target, given[:, i]
            if not w.all():
                x, y, w = x[w != 0], y[w != 0], w[w != 0]
            z = x @ beta
            p = 1.0 / (1.0 + np.exp(-z))
            loss = np.sum(w * (np.logaddexp(0.0, z) - y * z))
            sums += [x.T @ (w * (p - y)), ((x * (w * p * (1.0 - p))[:, None]).T @ x).ravel(), [loss]]
        return total + np.concatenate(sums)

    zero = np.zeros(sum(d1 + d1 * d1 + 1 for d1 in sizes))
    total = blocks.rdd.treeAggregate(zero, add, lambda a, b: a + b, depth=2)
    out, at = [], 0
    for d1 in sizes:
        g, h, loss = np.split(total[at : at + d1 + d1 * d1 + 1], [d1, d1 + d1 * d1])
        out.append((g, h.reshape(d1, d1), float(loss[0])))
        at += d1 + d1 * d1 + 1
    return out


class Indicators:
    """Rows of 0/1 indicators, of which each source column sets one at most, packed for repeated passes.

    A block holds a row of codes for each source column: the place of the level among the column's slots, or their number if
    none is set. The Hessian is then a count table for each pair of columns, so a row costs a step for each pair."""

    def __init__(self, df: DataFrame, features: str, label: str, weight: str | None, starts: Sequence[int], n_features: int):
        """``features`` holds the slot that each column sets or null; ``starts`` is the first slot of each column."""
        self.starts, self.sizes = np.asarray(starts, dtype=np.int64), np.diff([*starts, n_features])
        starts, sizes = self.starts, self.sizes
        given = F.lit(1.0) if weight is None else F.col(weight).cast("double")
        rows = df.select(F.col(features).cast("array<int>").alias("x"), F.col(label).cast("double").alias("y"), given.alias("w"))

        def block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(batches).combine_chunks()
            slots = np.asarray(table["x"].combine_chunks().flatten().fill_null(-1), dtype=np.int64).reshape(len(table), -1)
            codes = np.where(slots < 0, sizes, slots - starts).T.astype(np.int32)
            parts = codes, np.asarray(table["y"]), np.asarray(table["w"])
            return pa.RecordBatch.from_pydict({n: pa.array([v.tobytes()], pa.binary()) for n, v in zip("xyw", parts)})

        def pack(batches):
            held = []
            for batch in batches:
                held.append(batch)
                if sum(map(len, held)) >= TABLE_ROWS:
                    yield block(held)
                    held = []
            if sum(map(len, held)):
                yield block(held)

        # Every part of the rows sends whole count tables, so there are no more parts than tasks that run at once.
        blocks = rows.mapInArrow(pack, "x binary, y binary, w binary").persist(StorageLevel.MEMORY_AND_DISK)
        self.blocks, self.rdd = blocks, blocks.coalesce(max(1, df.sparkSession.sparkContext.defaultParallelism)).rdd

    def partials(self, beta: np.ndarray, cols: np.ndarray, dense: bool = True, along: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, float]:
        """(gradient, curvature, loss) over the slots ``cols``, in ascending order.

        The curvature is the Hessian, its diagonal where ``dense`` is false, or its product with ``along``."""
        pairwise, places = dense and along is None, []
        first = np.searchsorted(cols, self.starts)
        kept = np.searchsorted(cols, self.starts + self.sizes) - first
        for start, size, at, n in zip(self.starts, self.sizes, first, kept):
            place = np.full(size + 1, n)
            place[cols[at : at + n] - start] = np.arange(n)
            places.append(place)
        used = np.flatnonzero(kept)
        first, kept, places = first[used] + 1, kept[used] + 1, [places[c] for c in used]
        pairs = [(i, j) for i in range(len(used)) for j in range(i)] if pairwise else []
        lengths = [*kept, *kept, *(kept[i] * kept[j] for i, j in pairs)]
        ends = np.cumsum([3, *lengths])

        def tables(sums: np.ndarray) -> list[np.ndarray]:
            return np.split(sums, ends)[:-1]

        def parts_of(vector: np.ndarray) -> list[np.ndarray]:
            return [np.append(vector[at : at + n - 1], 0.0) for at, n in zip(first, kept)]

        slopes, ways = parts_of(beta), None if along is None else parts_of(along)

        def run(blocks):
            total = np.zeros(ends[-1])
            head, *counts = tables(total)
            for block in blocks:
                y, w = np.frombuffer(block["y"]), np.frombuffer(block["w"])
                every = np.frombuffer(block["x"], np.int32).reshape(-1, len(y))
                codes = [place[every[c]] for c, place in zip(used, places)]
                z = beta[0] + sum(own[code] for own, code in zip(slopes, codes))
                p = 1.0 / (1.0 + np.exp(-z))
                r, s = w * (p - y), w * p * (1.0 - p)
                if along is not None:
                    s = s * (along[0] + sum(own[code] for own, code in zip(ways, codes)))
                head += r.sum(), s.sum(), np.sum(w * (np.logaddexp(0.0, z) - y * z))
                for i, (code, n) in enumerate(zip(codes, kept)):
                    counts[i] += np.bincount(code, r, n)
                    counts[len(kept) + i] += np.bincount(code, s, n)
                for (i, j), count in zip(pairs, counts[2 * len(kept) :]):
                    count += np.bincount(codes[i] * kept[j] + codes[j], s, len(count))
            yield total

        head, *counts = tables(self.rdd.mapPartitions(run).treeReduce(lambda a, b: a + b))
        g, bend = np.zeros(len(beta)), np.zeros(len(beta))
        g[0], bend[0] = head[:2]
        for i, (at, n) in enumerate(zip(first, kept)):
            g[at : at + n - 1], bend[at : at + n - 1] = counts[i][:-1], counts[len(kept) + i][:-1]
        if not pairwise:
            return g, bend, float(head[2])
        h = np.diag(bend)
        h[0] = h[:, 0] = bend
        for (i, j), count in zip(pairs, counts[2 * len(kept) :]):
            own, other = slice(first[i], first[i] + kept[i] - 1), slice(first[j], first[j] + kept[j] - 1)
            h[own, other] = count.reshape(kept[i], kept[j])[:-1, :-1]
            h[other, own] = h[own, other].T
        return g, h, float(head[2])


def _solved(h: np.ndarray, g: np.ndarray) -> np.ndarray:
    try:
        return np.linalg.solve(h, g)
    except np.linalg.LinAlgError:
        return np.linalg.lstsq(h, g, rcond=None)[0]


def _conjugate_gradients(product: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, g: np.ndarray, accuracy: float = 1e-3) -> np.ndarray:
    """Solves H x = g to a relative ``accuracy``, with H known by its products and its diagonal."""
    scale = 1.0 / np.maximum(diagonal, 1e-12)
    x, rest = np.zeros(len(g)), g.copy()
    ahead = scale * rest
    size = start = float(rest @ ahead)
    for _ in range(2 * len(g)):
        if size <= accuracy**2 * start:
            break
        bent = product(ahead)
        length = size / float(ahead @ bent)
        x += length * ahead
        rest -= length * bent
        size, last = float(rest @ (scale * rest)), size
        ahead = scale * rest + size / last * ahead
    return x


class _Descent:
    """The Newton steps of one fit: where it is, and whether it has arrived."""

    def __init__(self, beta: np.ndarray, l2: float, tol: float):
        self.beta = beta
        self.penalty = np.full(len(beta), float(l2))
        self.penalty[0] = 0.0
        self.tol = tol
        self.passes = 0
        self.done = False
        self.step = self.last_beta = self.last_objective = None

    def update(self, g: np.ndarray, h: np.ndarray, loss: float, product: Callable[[np.ndarray], np.ndarray] | None = None) -> None:
        """Moves on by the sums taken at ``beta``. A step that raised the objective is halved instead.

        With ``product``, which multiplies the Hessian by a vector, ``h`` is the Hessian's diagonal alone."""
        self.passes += 1
        objective = loss + 0.5 * float(np.sum(self.penalty * self.beta * self.beta))
        if self.last_objective is not None and objective > self.last_objective + 1e-12 * max(1.0, abs(self.last_objective)):
            self.step = self.step / 2.0
            self.done = bool(np.max(np.abs(self.step)) < self.tol)
            self.beta = self.last_beta if self.done else self.last_beta - self.step
            return
        g = g + self.penalty * self.beta
        if product is None:
            self.step = _solved(h + np.diag(self.penalty), g)
        else:
            self.step = _conjugate_gradients(lambda v: product(v) + self.penalty * v, h + self.penalty, g)
        self.last_objective, self.last_beta = objective, self.beta
        self.beta = self.beta - self.step
        small = np.max(np.abs(self.step)) < self.tol * max(1.0, float(np.max(np.abs(self.beta))))
        self.done = bool(small or float(g @ self.step) < 1e-14 * abs(objective))


def fit_logistics_newton(
    df: DataFrame,
    features: str,
    label: str,
    n_features: int,
    weights: str | None = None,
    l2: float = 1.0,
    cols: Sequence[Sequence[int] | None] = (None,),
    max_iter: int = 100,
    tol: float = 1e-9,
    slots: str | None = None,
) -> list[tuple[float, np.ndarray, int]]:
    """Several fits like :func:`fit_logistic_newton` at once: as many passes over the rows as the slowest one takes.

    ``cols`` holds each fit's features (None: all), and ``weights`` names an array column with each fit's weight
    of the row; rows of weight 0 are no part of a fit. Returns (intercept, slopes, passes) for each.
    """
    fits = [_Descent(np.zeros(1 + (n_features if c is None else len(c))), l2, tol) for c in cols]
    blocks = _blocks(df, features, label, weights, n_features, slots).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for _ in range(max_iter):
            # Finished fits are summed again at their final place, so that the weights keep their positions.
            sums = _partials(blocks, [f.beta for f in fits], cols)
            for fit, parts in zip(fits, sums):
                if not fit.done:
                    fit.update(*parts)
            if all(f.done for f in fits):
                return [(float(f.beta[0]), f.beta[1:], f.passes) for f in fits]
    finally:
        blocks.unpersist()
    raise RuntimeError(f"a logistic fit did not converge in {max_iter} passes")


def fit_logistic_newton(
    df: DataFrame,
    features: str,
    label: str,
    n_features: int,
    weight: str | None = None,
    l2: float = 1.0,
    cols: Sequence[int] | None = None,
    max_iter: int = 100,
    tol: float = 1e-9,
    init: np.ndarray | None = None,
    slots: str | None = None,
) -> tuple[float, np.ndarray, int]:
    """Minimise sum(w * logloss) + l2 / 2 * ||slopes||^2 with an unpenalised intercept.

    ``features`` is an array<double> column of ``n_features`` values (``cols`` selects a
    subset of them; ``init`` is an optional starting [intercept, slopes...]). With ``slots``, an
    array<int> column of the indicators that are 1, it holds only the features after those. Returns
    (intercept, slopes, iterations). A step that raises the
    objective is halved until it does not.

    Stops when the step is below ``tol`` or can lower the objective by no more than rounding
    errors do; a fit that is not there after ``max_iter`` passes is an error.
    """
    d = len(cols) if cols is not None else n_features
    fit = _Descent(np.zeros(d + 1) if init is None else np.asarray(init, dtype=float).copy(), l2, tol)
    rows = df if weight is None else df.withColumn(weight, F.array(F.col(weight).cast("double")))
    blocks = _blocks(rows, features, label, weight, n_features, slots).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        while not fit.done:
            if fit.passes == max_iter:
                raise RuntimeError(f"the logistic fit did not converge in {max_iter} passes")
            fit.update(*_partials(blocks, [fit.beta], [cols])[0])
    finally:
        blocks.unpersist()
    return float(fit.beta[0]), fit.beta[1:], fit.passes


def fit_indicators_newton(
    rows: Indicators, cols: Sequence[int], l2: float = 1.0, max_iter: int = 100, tol: float = 1e-9, init: np.ndarray | None = None, dense_slots: int = DENSE_SLOTS
) -> tuple[float, np.ndarray, int]:
    """Like :func:`fit_logistic_newton` on packed indicators, of which the fit uses the slots ``cols``.

    Up to ``dense_slots`` of them, a pass sums the whole Hessian. Beyond, conjugate gradients find the same step from
    products with it: more passes, but a task's memory grows with the number of slots and not with its square."""
    fit, cols = _Descent(np.zeros(len(cols) + 1) if init is None else np.asarray(init, dtype=float), l2, tol), np.asarray(cols, dtype=np.int64)
    dense = len(cols) <= dense_slots
    while not fit.done:
        if fit.passes == max_iter:
            raise RuntimeError(f"the logistic fit did not converge in {max_iter} passes")
        sums = partial(rows.partials, fit.beta, cols, dense=dense)
        fit.update(*sums(), product=None if dense else lambda v: sums(along=v)[1])
    return float(fit.beta[0]), fit.beta[1:], fit.passes
