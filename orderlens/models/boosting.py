"""Distributed fitting of boosted trees.

The fit rows are dealt once to the tasks of a barrier stage. Each task bins
its rows and keeps them for all trees; for every level of a tree the tasks
exchange their sums per bin, add them up and all pick the same splits. A
level costs one exchange instead of Spark jobs, and what is exchanged does
not grow with the rows. The sums go through small files in the shared folder:
a barrier's own ``allGather`` looks for answers only once a second, which
some thousand levels cannot afford. It serves only where Python cannot open the
shared folder.

The ensemble is that of MLlib: the first tree is fitted to the labels, each
other to the gradient of the log loss, and a tree grows level by level to the
splits that reduce the weighted variance most. Sums are whole numbers and rows
are drawn by a hash of their content, so the same rows and seed give the same
model however the rows are laid out.

A barrier stage starts all its tasks at once and therefore needs a cluster
without dynamic allocation.
"""

from __future__ import annotations

import base64
import time
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyarrow.fs import FileSystem
from pyspark import BarrierTaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.models.learners import GBTSettings
from orderlens.models.preprocessing import PreprocessorModel
from orderlens.models.trees import NODES, BoostedTrees
from orderlens.session import new_run_dir

#: Rows for which one more task pays off.
ROWS_PER_TASK = 50_000
#: Rows, at least, whose values set the bin edges of numeric features (all rows when there are no more).
EDGE_ROWS = 50_000
#: Gradients and weights are summed as multiples of 1 / SCALE: sums of whole numbers are exact in any order.
SCALE = float(1 << 20)
#: Least reduction of the variance that splits a node.
MIN_GAIN = 1e-9
#: Features are counted together while their bins multiply to no more than this.
JOINT_BINS = 32_768


def fit_boosted_trees(rows: DataFrame, n: int, prep: PreprocessorModel, gbt: GBTSettings, weight_0: float, weight_1: float,
                      key: str = "order_id", side_by_side: int = 1) -> BoostedTrees:
    """Fit ``gbt.trees`` trees on the design of ``prep`` over the ``n`` given rows, on-time and late rows weighted.

    Each of ``side_by_side`` models fitted at the same time takes its share of the cluster.
    """
    spark = rows.sparkSession
    content = F.xxhash64(F.lit(gbt.seed), key, "late", *prep.numeric, *prep.categorical)
    design = rows.select(F.col("late").cast("int").alias("_late"), content.alias("_hash"), *prep.compact_columns())
    edges = _bin_edges(design, n, len(prep.numeric), gbt.max_bins)
    levels = [len(prep.encoded_levels(c)) for c in prep.categorical]
    share = max(1, spark.sparkContext.defaultParallelism // side_by_side)
    tasks = min(share, max(1, -(-n // ROWS_PER_TASK)))
    fit = _fit_task(edges, levels, gbt, weight_0, weight_1, new_run_dir(spark, "tree-sums"))
    # The nodes of one model.
    nodes = design.repartition(tasks).mapInPandas(fit, NODES, barrier=True).toPandas()
    factors = np.where(np.arange(gbt.trees) == 0, 1.0, gbt.learning_rate)
    return BoostedTrees(nodes, factors, len(prep.output_names), gbt.max_depth)


def _bin_edges(design: DataFrame, n: int, numeric: int, max_bins: int) -> list[np.ndarray]:
    """Ascending thresholds per numeric feature: between all its values if they are few, else between quantiles.

    They come from a bounded number of rows, drawn by the hash of their content.
    """
    names = design.columns[2:2 + numeric]
    if not names:
        return []
    parts, wanted = 1_000_003, max(EDGE_ROWS, max_bins ** 2)
    drawn = design.where(F.pmod("_hash", F.lit(parts)) < F.lit(-(-wanted * parts // max(n, 1)))).select(*names).toArrow()
    edges = []
    for name in names:
        x = np.sort(drawn[name].to_numpy())
        distinct = np.unique(x)
        if len(distinct) > max_bins:
            x = x[(np.arange(1, max_bins) * len(x)) // max_bins]
            low = np.unique(np.searchsorted(distinct, x))
            low = low[low < len(distinct) - 1]
        else:
            low = np.arange(len(distinct) - 1)
        edges.append((distinct[low] + distinct[low + 1]) / 2 if len(distinct) else distinct)
    return edges


class _Design:
    """The binned rows of one task and the splits that the bins allow.

    The bins of all features stand side by side: those of a numeric feature
    by value, those of a categorical one by level and a last one for none.
    """

    def __init__(self, batches: Iterator[pd.DataFrame], edges: list[np.ndarray], levels: list[int]):
        widths = [len(e) + 1 for e in edges] + [k + 1 for k in levels]
        late, drawn, bins = [np.empty(0, "int8")], [np.empty(0, "uint32")], [[np.empty(0, "uint16")] for _ in widths]
        for batch in batches:
            late.append(batch["_late"].to_numpy("int8"))
            drawn.append((batch["_hash"].to_numpy("int64") & 0xFFFFFFFF).astype("uint32"))
            for f, held in enumerate(bins):
                x = batch.iloc[:, f + 2].to_numpy()
                held.append((np.searchsorted(edges[f], x) if f < len(edges) else x).astype("uint16"))
        self.late, self.hash = np.concatenate(late), np.concatenate(drawn)
        self.bins = [np.concatenate(held) for held in bins]
        self.starts = np.concatenate([[0], np.cumsum(widths)]).astype(int)
        # Per bin: its input column, the first bin of that, the design feature it splits, the threshold, whether it may split.
        self.column = np.repeat(np.arange(len(widths)), widths)
        self.first = self.starts[self.column]
        self.by_value = self.column < len(edges)
        within = np.arange(self.starts[-1]) - self.first
        offsets = np.concatenate([np.arange(len(edges)), len(edges) + np.cumsum([0, *levels])[:-1]]).astype(int)
        last = np.asarray(widths)[self.column] - 1
        self.feature = offsets[self.column] + np.where(self.by_value, 0, np.minimum(within, last - 1))
        self.threshold = np.concatenate([*[np.append(e, np.inf) for e in edges], np.full(sum(levels) + len(levels), 0.5)])
        self.may_split = within < last
        self.joint = self._joined(widths)

    def _joined(self, widths: list[int]) -> list[tuple[np.ndarray, list[int]]]:
        """Neighbouring features as one number per row, so that one count serves several."""
        most, joint = min(JOINT_BINS, max(1024, len(self.late) // 8)), []
        for column, width in zip(self.bins, widths):
            if joint and np.prod(joint[-1][1]) * width <= most:
                codes, shape = joint[-1]
                joint[-1] = codes * width + column, [*shape, width]
            else:
                joint.append((column.astype("int32"), [width]))
        return joint

    def sums(self, rows: np.ndarray | None, *values: np.ndarray) -> np.ndarray:
        """Sums of each of ``values`` per bin over the rows at the given positions (None: all)."""
        picked = [v if rows is None else v[rows] for v in values]
        out = [[] for _ in values]
        for codes, shape in self.joint:
            codes = (codes if rows is None else codes[rows]).astype("int64")
            for v, held in zip(picked, out):
                rest, own = np.bincount(codes, v, int(np.prod(shape))), []
                for width in reversed(shape[1:]):
                    rest = rest.reshape(-1, width)
                    own.append(rest.sum(axis=0))
                    rest = rest.sum(axis=1)
                held += [rest, *reversed(own)]
        return np.stack([np.concatenate(held) for held in out])

    def goes_left(self, split: int, rows: np.ndarray | None) -> np.ndarray:
        column = self.bins[self.column[split]]
        column, at = column if rows is None else column[rows], split - self.first[split]
        return column <= at if self.by_value[split] else column != at

    def best_splits(self, sums: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each node's sums (node, gradient and weight, bin): the best split, its gain and the sums that go left."""
        running = np.concatenate([np.zeros((*sums.shape[:2], 1)), np.cumsum(sums, axis=2)], axis=2)
        total = running[:, :, self.starts[1]][:, :, None]
        left = np.where(self.by_value, running[:, :, 1:] - running[:, :, self.first], total - sums)
        right = total - left
        usable = allowed & self.may_split & (left[:, 1] > 0) & (right[:, 1] > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = (left[:, 0] ** 2 / left[:, 1] + right[:, 0] ** 2 / right[:, 1] - total[:, 0] ** 2 / total[:, 1]) / total[:, 1]
        gain = np.where(usable, gain, -1.0)
        best = gain.argmax(axis=1)
        each = np.arange(len(best))
        return best, gain[each, best], left[each, :, best]


class _Exchange:
    """Adds up arrays over the tasks of a barrier stage, through files in a folder that all of them reach."""

    def __init__(self, task: BarrierTaskContext, folder: str):
        self.own, self.tasks, self.turn = task.partitionId(), len(task.getTaskInfos()), 0
        self.task, self.files = task, None
        if self.tasks > 1:
            try:
                self.files, path = FileSystem.from_uri(folder)
            except (ValueError, OSError):
                pass  # a store that only Spark opens
            # A stage that starts again must not read what its first attempt left, so the tasks agree on a new name.
            told = task.allGather(str(task.taskAttemptId()) if self.files else "")
            if all(told):
                self.folder = f"{path}/{min(told)}"
                self.files.create_dir(self.folder)
            else:
                self.files = None

    def _name(self, turn: int, task: int) -> str:
        return f"{self.folder}/{turn}-{task}"

    def add_up(self, own: np.ndarray) -> np.ndarray:
        if self.tasks == 1:
            return own
        if self.files is None:
            told = self.task.allGather(base64.b64encode(own.tobytes()).decode())
            return sum(np.frombuffer(base64.b64decode(t)) for t in told).reshape(own.shape)
        name = self._name(self.turn, self.own)
        with self.files.open_output_stream(f"{name}.part") as out:
            out.write(own.tobytes())
        self.files.move(f"{name}.part", name)
        # Whole numbers: the order of the tasks does not matter.
        total = own + sum(self._read(self._name(self.turn, k)) for k in range(self.tasks) if k != self.own).reshape(own.shape)
        # All tasks have written this turn, so all have read the one before.
        if self.turn:
            self.files.delete_file(self._name(self.turn - 1, self.own))
        self.turn += 1
        return total

    def _read(self, name: str) -> np.ndarray:
        wait = 0.0005
        while True:
            try:
                with self.files.open_input_stream(name) as held:
                    return np.frombuffer(held.read())
            except FileNotFoundError:
                time.sleep(wait)
                wait = min(wait * 1.5, 0.05)


def _fit_task(edges: list[np.ndarray], levels: list[int], gbt: GBTSettings, weight_0: float, weight_1: float, shared: str):
    """The work of one task: fit all trees together with the other tasks; the first task returns the nodes."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = BarrierTaskContext.get()
        design = _Design(batches, edges, levels)
        add_up = _Exchange(task, shared).add_up
        rng = np.random.default_rng(gbt.seed)
        features = len(edges) + sum(levels)
        sign = np.where(design.late == 1, 1.0, -1.0)
        weight = np.rint(np.where(design.late == 1, weight_1, weight_0) / max(weight_0, weight_1) * SCALE)
        margin, nodes = np.zeros(len(sign)), []
        for tree in range(gbt.trees):
            target = 4.0 * sign / (1.0 + np.exp(2.0 * sign * margin)) if tree else sign
            mix, shift = (int(v) for v in rng.integers(0, 1 << 32, 2))
            chosen = np.zeros(features, bool)
            chosen[rng.permutation(features)[:max(1, round(gbt.feature_fraction * features))]] = True
            kept = weight
            if gbt.subsample < 1.0:
                kept = weight * (design.hash * np.uint32(mix | 1) + np.uint32(shift) < np.uint32(gbt.subsample * 0xFFFFFFFF))
            grown, leaves = _grow(design, np.rint(target * kept), kept, chosen[design.feature], gbt.max_depth, add_up)
            for rows, value in leaves:
                margin[slice(None) if rows is None else rows] += value * (gbt.learning_rate if tree else 1.0)
            nodes += [(tree, *node) for node in grown]
        if task.partitionId() == 0:
            yield pd.DataFrame(nodes, columns=[c.split()[0] for c in NODES.split(", ")])

    return run


def _grow(design: _Design, gradient: np.ndarray, weight: np.ndarray, allowed: np.ndarray, max_depth: int,
          add_up: Callable[[np.ndarray], np.ndarray]) -> tuple[list[list], list[tuple]]:
    """One tree: its nodes, children after parents, and the row positions and value of each leaf."""
    sums = add_up(design.sums(None, gradient, weight)[None])
    g, w = sums[0, :, :design.starts[1]].sum(axis=1)
    nodes, leaves = [[0, g / w if w else 0.0, w / SCALE, -1.0, -1, -1, -1, 0.0]], []
    level = [(0, None)]
    for depth in range(max_depth):
        splits, below, fewer = design.best_splits(sums, allowed), [], []
        for i, (node, rows) in enumerate(level):
            split, gain, left = (part[i] for part in splits)
            if not gain > MIN_GAIN:
                leaves.append((rows, nodes[node][1]))
                continue
            total = sums[i, :, :design.starts[1]].sum(axis=1)
            goes_left = design.goes_left(split, rows)
            nodes[node][3:] = [gain, len(nodes), len(nodes) + 1, int(design.feature[split]), design.threshold[split]]
            for side, (g, w) in ((goes_left, left), (~goes_left, total - left)):
                below.append((len(nodes), np.flatnonzero(side) if rows is None else rows[side]))
                nodes.append([len(nodes), g / w, w / SCALE, -1.0, -1, -1, -1, 0.0])
            fewer.append((i, int(left[1] * 2 > total[1])))
        level = below
        if not below or depth == max_depth - 1:
            break
        # Only the lighter child is summed; the other has the rest of its parent.
        light = add_up(np.stack([design.sums(below[2 * k + side][1], gradient, weight) for k, (_, side) in enumerate(fewer)]))
        rest = sums[[i for i, _ in fewer]] - light
        sums = np.stack([s for k, (_, side) in enumerate(fewer) for s in ((rest[k], light[k]) if side else (light[k], rest[k]))])
    return nodes, leaves + [(rows, nodes[node][1]) for node, rows in level]
