"""Random forests that grow on all cores at once.

Signals are cut into bins at quantiles.  Nodes that hold many rows are split
from histograms summed over all partitions; as soon as a node is small enough,
its rows go to one task, which grows the rest of that branch.  So the work
spreads over trees and branches, and rows move once for each tree.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A node with more rows than this is split by all tasks together.
BRANCH_ROWS = 1 << 20


def node_type(outputs: int) -> np.dtype:
    """A node; a leaf leads to itself, so that following a tree needs no test for leaves."""
    return np.dtype([("feature", "i4"), ("threshold", "f8"), ("left", "i4"), ("gain", "f4"), ("value", "f4", (outputs,))])


def leaves(first: int, stats: np.ndarray) -> np.ndarray:
    """Leaves numbered from ``first`` with the mean outputs of ``stats`` (weight, then weighted outputs)."""
    nodes = np.zeros(len(stats), node_type(stats.shape[1] - 1))
    nodes["threshold"], nodes["left"] = np.inf, first + np.arange(len(stats))
    nodes["value"] = stats[:, 1:] / np.maximum(stats[:, :1], 1e-300)
    return nodes


def picked_features(rng: np.random.Generator, nodes: int, features: int, tries: int) -> np.ndarray:
    """The features that each node may split on."""
    if tries == features:
        return np.tile(np.arange(features), (nodes, 1))
    return rng.random((nodes, features)).argsort(axis=1)[:, :tries]


def histogram(x: np.ndarray, stats: np.ndarray, slot: np.ndarray, feature: np.ndarray, bins: int, classes: int = 0) -> np.ndarray:
    """Weight and weighted outputs by node and bin of the node's ``feature``; ``x`` holds one line of bins per feature.

    ``stats`` holds each row's weight and weighted output, or with ``classes`` its weight and class.
    """
    own = x[feature[0]] if (feature == feature[0]).all() else x.ravel().take(feature.take(slot) * x.shape[1] + np.arange(x.shape[1]))
    cell, cells = slot * bins + own, len(feature) * bins
    if classes:
        sums = np.bincount(cell * classes + stats[:, 1].astype(int), stats[:, 0], cells * classes).reshape(len(feature), bins, classes)
        return np.concatenate([np.bincount(cell, stats[:, 0], cells).reshape(len(feature), bins, 1), sums], axis=2)
    return np.stack([np.bincount(cell, s, cells) for s in stats.T], axis=1).reshape(len(feature), bins, -1)


def _squares(stats: np.ndarray) -> np.ndarray:
    return (stats[..., 1:] ** 2).sum(axis=-1) / np.maximum(stats[..., 0], 1e-300)


def best_splits(histograms: Iterator[np.ndarray], picks: np.ndarray, least: float) -> tuple[np.ndarray, ...]:
    """Gain, feature, last bin below the split and sums on both sides for each node, over its picked features.

    The gain is the fall in squared error, which for class shares is that of the Gini impurity.
    """
    best = None
    each = np.arange(len(picks))
    for j, sums in enumerate(histograms):
        below = sums.cumsum(axis=1)
        total = below[:, -1:]
        above = total - below
        gain = _squares(below) + _squares(above) - _squares(total)
        gain[(below[..., 0] < least) | (above[..., 0] < least)] = -1
        at = gain.argmax(axis=1)
        found = gain[each, at], picks[:, j], at, below[each, at], above[each, at]
        if best is None:
            best = found
        else:
            better = found[0] > best[0]
            best = tuple(np.where(better.reshape(-1, *[1] * (b.ndim - 1)), f, b) for f, b in zip(found, best))
    return best


def split_nodes(nodes: np.ndarray, active: np.ndarray, split: tuple[np.ndarray, ...], cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``nodes`` with the ``active`` ones split where that helps, and which of them were."""
    gain, feature, at, below, above = split
    useful = gain > 1e-9 * np.maximum(below[:, 0] + above[:, 0], 1e-300)
    ids, first = active[useful], len(nodes)
    nodes["feature"][ids], nodes["gain"][ids] = feature[useful], gain[useful]
    nodes["threshold"][ids] = cuts[feature[useful], at[useful]]
    nodes["left"][ids] = first + 2 * np.arange(len(ids))
    children = np.stack([below[useful], above[useful]], axis=1).reshape(-1, below.shape[1])
    return np.concatenate([nodes, leaves(first, children)]), useful


def grow(x: np.ndarray, stats: np.ndarray, depth: int, tries: int, least: float, cuts: np.ndarray, rng: np.random.Generator, classes: int = 0) -> np.ndarray:
    """A tree over rows that one task holds; they are kept in the order of their nodes."""
    bins = cuts.shape[1] + 1
    stats = np.asfortranarray(stats)  # each column in one piece
    active, slot = np.zeros(1, int), np.zeros(x.shape[1], int)
    nodes = leaves(0, histogram(x, stats, slot, active, bins, classes).sum(axis=1))
    for _ in range(depth):
        picks = picked_features(rng, len(active), len(x), tries)
        split = best_splits((histogram(x, stats, slot, feature, bins, classes) for feature in picks.T), picks, least)
        first = len(nodes)
        nodes, useful = split_nodes(nodes, active, split, cuts)
        active = np.arange(first, len(nodes))
        if not len(active):
            break
        right = x.ravel().take(split[1].take(slot) * x.shape[1] + np.arange(x.shape[1])) > split[2].take(slot)
        child = np.where(useful, 2 * useful.cumsum() - 2, len(nodes)).take(slot) + right
        order = child.astype(np.min_scalar_type(len(nodes) + 1)).argsort(kind="stable")[: np.count_nonzero(useful.take(slot))]
        x, stats, slot = x.take(order, axis=1), stats.T.take(order, axis=1).T, child.take(order)
    return nodes


def follow(nodes: np.ndarray, x: np.ndarray, root: int = 0) -> np.ndarray:
    """The leaf of each row; ``x`` holds one line of values per feature."""
    feature, threshold, left = (np.ascontiguousarray(nodes[c]) for c in ("feature", "threshold", "left"))
    at, rows = np.full(x.shape[1], root), np.arange(x.shape[1])
    while True:
        below = left[at] + (x[feature[at], rows] > threshold[at])
        if (below == at).all():
            return at
        at = below


def graft(nodes: np.ndarray, leaf: int, branch: np.ndarray) -> np.ndarray:
    """``nodes`` with ``branch`` grown from ``leaf``."""
    place = np.concatenate([[leaf], len(nodes) + np.arange(len(branch) - 1)])
    branch = branch.copy()
    branch["left"] = place[branch["left"]]
    nodes[leaf] = branch[0]
    return np.concatenate([nodes, branch[1:]])


class TreeParams(Params):
    inputCols = Param(Params._dummy(), "inputCols", "signals to split on", TypeConverters.toListString)
    labelCol = Param(Params._dummy(), "labelCol", "what to predict", TypeConverters.toString)
    weightCol = Param(Params._dummy(), "weightCol", "row weight; empty for none", TypeConverters.toString)
    classify = Param(Params._dummy(), "classify", "whether labels are class numbers", TypeConverters.toBoolean)
    numTrees = Param(Params._dummy(), "numTrees", "trees", TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "levels of splits", TypeConverters.toInt)
    tries = Param(Params._dummy(), "tries", "signals to choose from at each split", TypeConverters.toInt)
    leastRows = Param(Params._dummy(), "leastRows", "rows in a leaf at least", TypeConverters.toInt)
    maxBins = Param(Params._dummy(), "maxBins", "bins of a signal", TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "random seed", TypeConverters.toInt)


class ForestModel(Model, TreeParams, MLWritable, MLReadable):
    """Fitted trees: mean of their values, or the class with the largest mean share."""

    def __init__(self, trees: list[np.ndarray]):
        super().__init__()
        self.trees = trees

    @property
    def featureImportances(self) -> DenseVector:
        """Each signal's part in the fall of the error, as a mean over trees; sums to 1."""
        n = len(self.getOrDefault("inputCols"))
        sums = [np.bincount(t["feature"], t["gain"], n) for t in self.trees]
        total = np.sum([s / s.sum() for s in sums if s.sum() > 0], axis=0) * np.ones(n)
        return DenseVector(total / total.sum() if total.sum() > 0 else total)

    def _transform(self, df: DataFrame) -> DataFrame:
        shared, classify = df.sparkSession.sparkContext.broadcast(self.trees), self.getOrDefault("classify")

        @F.pandas_udf("double")
        def predicted(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            trees = shared.value
            for columns in batches:
                x = np.stack([c.to_numpy(float) for c in columns])
                values = sum(t["value"][follow(t, x)].astype(float) for t in trees) / len(trees)
                yield pd.Series(values.argmax(axis=1).astype(float) if classify else values[:, 0])

        return df.withColumn("prediction", predicted(*[F.col(c).cast("double") for c in self.getOrDefault("inputCols")]))

    def write(self) -> MLWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ForestReader(cls)


class _ForestWriter(MLWriter):
    def __init__(self, model: ForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        rows = [(k, t["value"].shape[1], t.tobytes()) for k, t in enumerate(self.model.trees)]
        self.sparkSession.createDataFrame(rows, "tree int, outputs int, nodes binary").write.parquet(f"{path}/trees")


class _ForestReader(MLReader):
    def __init__(self, cls: type[ForestModel]):
        super().__init__()
        self.cls = cls

    def load(self, path: str) -> ForestModel:
        rows = self.sparkSession.read.parquet(f"{path}/trees").orderBy("tree").collect()
        model = self.cls([np.frombuffer(r.nodes, node_type(r.outputs)) for r in rows])
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


class Forest(Estimator, TreeParams):
    """Bagged trees; each row counts as often in a tree as a Poisson draw with mean 1 says."""

    @keyword_only
    def __init__(self, *, inputCols, labelCol, weightCol="", classify=False, numTrees=200, maxDepth=12, tries=1, leastRows=1, maxBins=64, seed=42):
        super().__init__()
        self._setDefault(weightCol="", classify=False, numTrees=200, maxDepth=12, tries=1, leastRows=1, maxBins=64, seed=42)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> ForestModel:
        get = self.getOrDefault
        signals, label = [F.col(c).cast("double") for c in get("inputCols")], F.col(get("labelCol")).cast("double")
        weight = (F.col(get("weightCol")) if get("weightCol") else F.lit(1)).cast("double")
        rows, top, lightest = df.agg(F.count(F.lit(1)), F.max(label), F.min(weight)).first()
        plan = Plan(
            cuts=quantile_cuts(df, get("inputCols"), get("maxBins")), outputs=int(top or 0) + 1 if get("classify") else 1, classify=get("classify"),
            depth=get("maxDepth"), tries=get("tries"), least=1e-9 if get("classify") else get("leastRows"), seed=get("seed"),
        )
        blocks = df.select(*signals, label.alias("_label"), weight.alias("_weight")).mapInArrow(plan.pack, "x binary, y binary").persist()
        try:
            trees, levels = split_together(blocks, plan, get("numTrees"), rows, lightest or 1.0)
            for r in grown_branches(blocks, plan, trees, levels).collect():
                trees[r.tree] = graft(trees[r.tree], r.leaf, np.frombuffer(r.nodes, node_type(plan.outputs)))
        finally:
            blocks.unpersist()
        for nodes in trees:
            inner = np.isfinite(nodes["threshold"])
            nodes["threshold"][inner] = plan.cuts[nodes["feature"][inner], nodes["threshold"][inner].astype(int)]
        return self._copyValues(ForestModel(trees))


def quantile_cuts(df: DataFrame, cols: list[str], bins: int) -> np.ndarray:
    """Split points of each signal, halfway between neighbouring quantiles; lines are filled up with infinity."""
    shares = [k / (bins - 1) for k in range(bins)]
    found = df.agg(*[F.percentile_approx(F.col(c).cast("double"), shares, 10_000) for c in cols]).first()
    cuts = np.full((len(cols), bins - 1), np.inf)
    for line, values in zip(cuts, found):
        values = np.unique(np.array(values or [], float))
        line[: max(len(values) - 1, 0)] = (values[1:] + values[:-1]) / 2
    return cuts


@dataclass(frozen=True)
class Plan:
    """What all tasks need to know to grow the same trees."""

    cuts: np.ndarray
    outputs: int
    classify: bool
    depth: int
    tries: int
    least: float
    seed: int

    @property
    def bin_cuts(self) -> np.ndarray:
        """Thresholds by bin number, which trees use until they are complete."""
        return np.tile(np.arange(self.cuts.shape[1], dtype=float), (len(self.cuts), 1))

    def pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks of rows: ``x`` holds a byte for each signal and row, ``y`` labels and weights."""
        for b in batches:
            x = np.stack([np.searchsorted(c, b[k].to_numpy(zero_copy_only=False)) for k, c in enumerate(self.cuts)]).astype("u1")
            y = np.stack([b[k].to_numpy(zero_copy_only=False) for k in (-2, -1)])
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()]), pa.array([y.tobytes()])], ["x", "y"])

    def unpack(self, x: bytes, y: bytes) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(x, "u1").reshape(len(self.cuts), -1), np.frombuffer(y).reshape(2, -1)

    def drawn(self, x: bytes, y: bytes, tree: int) -> tuple[np.ndarray, np.ndarray]:
        """The rows of a block that a tree draws, with their weights in it; the same whenever asked."""
        times = np.random.default_rng([self.seed, tree, zlib.crc32(x), zlib.crc32(y)]).poisson(1, len(y) // 16)
        x, y = self.unpack(x, y)
        kept = times > 0
        return x[:, kept], (y * np.stack([np.ones(len(times)), times]))[:, kept]

    def sums(self, y: np.ndarray) -> np.ndarray:
        """Weight and weighted output of each row, or its weight and class."""
        label, weight = y
        return np.stack([weight, label if self.classify else label * weight]).T

    @property
    def classes(self) -> int:
        return self.outputs if self.classify else 0


def split_together(blocks: DataFrame, plan: Plan, trees: int, rows: int, lightest: float) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Trees split until no leaf holds more than ``BRANCH_ROWS`` rows, and the level of each of their nodes."""
    tops = [leaves(0, np.zeros((1, plan.outputs + 1))) for _ in range(trees)]
    levels = [np.zeros(1, int) for _ in range(trees)]
    large = {t: np.zeros(1, int) for t in range(trees)} if rows > BRANCH_ROWS else {}
    width = plan.outputs + 1
    for level in range(plan.depth):
        if not large:
            break
        picks = {t: picked_features(np.random.default_rng([plan.seed, t, level]), len(a), len(plan.cuts), plan.tries) for t, a in large.items()}
        found = shared_splits(blocks, plan, {t: (tops[t], a, picks[t]) for t, a in large.items()}).collect()
        for r in found:
            s = np.frombuffer(r.splits).reshape(-1, 3 + 2 * width)
            split = s[:, 0], s[:, 1].astype(int), s[:, 2].astype(int), s[:, 3 : 3 + width], s[:, 3 + width :]
            first = len(tops[r.tree])
            tops[r.tree], useful = split_nodes(tops[r.tree], large.pop(r.tree), split, plan.bin_cuts)
            levels[r.tree] = np.append(levels[r.tree], np.full(len(tops[r.tree]) - first, level + 1))
            held = np.stack([split[3][useful, 0], split[4][useful, 0]], axis=1).ravel() / lightest  # at least as many as rows
            if (held > BRANCH_ROWS).any():
                large[r.tree] = first + np.flatnonzero(held > BRANCH_ROWS)
    return tops, levels


def shared_splits(blocks: DataFrame, plan: Plan, large: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]) -> DataFrame:
    """The best split of each large node (by tree: nodes, numbers of the large ones, their picked features)."""
    bins = plan.cuts.shape[1] + 1

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {}
        for x, y in ((x.as_py(), y.as_py()) for b in batches for x, y in zip(b["x"], b["y"])):
            for tree, (nodes, active, picks) in large.items():
                own, weights = plan.drawn(x, y, tree)
                slots = np.full(len(nodes), -1)
                slots[active] = np.arange(len(active))
                slot = slots[follow(nodes, own)]
                kept = slot >= 0
                own, stats, slot = own[:, kept], plan.sums(weights[:, kept]), slot[kept]
                total[tree] = total.get(tree, 0) + np.stack([histogram(own, stats, slot, f, bins, plan.classes) for f in picks.T])
        for tree, sums in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([tree], "int32"), pa.array([sums.tobytes()])], ["tree", "sums"])

    def chosen(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        picks = large[key[0]][2]
        sums = sum(np.frombuffer(s) for s in parts["sums"]).reshape(plan.tries, len(picks), bins, -1)
        gain, feature, at, below, above = best_splits(sums, picks, plan.least)
        return pd.DataFrame({"tree": [key[0]], "splits": [np.column_stack([gain, feature, at, below, above]).tobytes()]})

    return blocks.mapInArrow(summed, "tree int, sums binary").groupBy("tree").applyInPandas(chosen, "tree int, splits binary")


def grown_branches(blocks: DataFrame, plan: Plan, tops: list[np.ndarray], levels: list[np.ndarray]) -> DataFrame:
    """The rest of each tree from its leaves on: ``tree``, ``leaf`` and ``nodes``."""

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x, y in ((x.as_py(), y.as_py()) for b in batches for x, y in zip(b["x"], b["y"])):
            for tree, nodes in enumerate(tops):
                own, weights = plan.drawn(x, y, tree)
                leaf = follow(nodes, own)
                parts = [(n, leaf == n) for n in np.unique(leaf)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([tree] * len(parts), "int32"), pa.array([n for n, _ in parts], "int32"),
                     pa.array([own[:, p].tobytes() for _, p in parts], "binary"), pa.array([weights[:, p].tobytes() for _, p in parts], "binary")],
                    ["tree", "leaf", "x", "y"],
                )

    def grown(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        tree, leaf = key
        held = [plan.unpack(x, y) for x, y in zip(parts["x"], parts["y"])]
        x, y = (np.concatenate(a, axis=1) for a in zip(*held))
        rng = np.random.default_rng([plan.seed, tree, leaf, plan.depth])
        nodes = grow(x, plan.sums(y), plan.depth - levels[tree][leaf], plan.tries, plan.least, plan.bin_cuts, rng, plan.classes)
        return pd.DataFrame({"tree": [tree], "leaf": [leaf], "nodes": [nodes.tobytes()]})

    dealt_rows = blocks.mapInArrow(dealt, "tree int, leaf int, x binary, y binary").repartition(max(len(tops), 1), "tree", "leaf")
    return dealt_rows.groupBy("tree", "leaf").applyInPandas(grown, "tree int, leaf int, nodes binary")
