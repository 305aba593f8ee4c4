"""Gradient-boosted trees that send only sums of gradients between tasks.

Rows stay in their partitions, one byte for each signal, together with the
outputs of the trees so far.  For each level of a round's trees, tasks add up
gradients by node and bin, and only for the lighter child of each node.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from laptrace.operators.forests import Plan, TreeParams, quantile_cuts
from laptrace.session import ensure_checkpoint_dir

#: Fewer rows than this don't pay for another task.
TASK_ROWS = 1 << 15
#: Rounds after which the lineage of the rows is cut.
CHECKPOINT_ROUNDS = 50
#: Up to this many nodes of a level are compared one after the other.
FEW_NODES = 64
KEPT = StorageLevel.MEMORY_AND_DISK_DESER
#: Added to the weight of every node, which draws small leaves towards zero.
PENALTY = 1.0


class _BoostingParams(TreeParams):
    stepSize = Param(Params._dummy(), "stepSize", "share of each tree's correction that is applied", TypeConverters.toFloat)
    rowShare = Param(Params._dummy(), "rowShare", "share of the rows that each round draws", TypeConverters.toFloat)


def descend(x: np.ndarray, feature: np.ndarray, split: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether each row goes right at its node ``at``; ``x`` holds one line of bins per feature."""
    if len(feature) > FEW_NODES:
        return x.ravel().take(feature.take(at) * x.shape[1] + np.arange(x.shape[1])) > split.take(at)
    right = np.zeros(x.shape[1], bool)
    for node, (f, last) in enumerate(zip(feature.tolist(), split.tolist())):  # comparing whole lines of bytes is faster than picking
        right |= (at == node) & (x[f] > last)
    return right


def below(x: np.ndarray, features: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """The node of each row on the level below ``splits``, which name the levels above one after the other."""
    at = np.zeros(x.shape[1], np.min_scalar_type(len(splits)))
    for level in range(len(splits).bit_length()):
        own = slice((1 << level) - 1, (2 << level) - 1)
        at = 2 * at + descend(x, features[own], splits[own], at)
    return at


@dataclass(frozen=True)
class Part:
    """Some rows with their bins, labels and weights, the model's outputs so far and what the next trees learn from.

    ``gradient`` and ``slope`` are the derivatives of the loss: squared error, or the log-likelihood of the classes.
    """

    x: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    score: np.ndarray
    gradient: np.ndarray
    slope: np.ndarray
    drawn: np.ndarray

    def add_sums(self, sums: np.ndarray, tree: int, node: np.ndarray, picks: np.ndarray, lighter: np.ndarray | None) -> None:
        """Add gradients and slopes by node and bin to ``sums``, below the first level for the ``lighter`` child of each node."""
        rows = np.flatnonzero(self.drawn if lighter is None else self.drawn & (lighter.take(node >> 1) == (node & 1)))
        nodes, _, bins, _ = sums.shape
        first = (node.take(rows) >> 1).astype(int) * bins
        gradient, slope = (a[tree].take(rows).astype(float) for a in (self.gradient, self.slope))
        for j, f in enumerate(picks):
            cell = first + self.x[f].take(rows)
            sums[:, j, :, 0] += np.bincount(cell, gradient, nodes * bins).reshape(nodes, bins)
            sums[:, j, :, 1] += np.bincount(cell, slope, nodes * bins).reshape(nodes, bins)


def _fall(sums: np.ndarray) -> np.ndarray:
    return sums[..., 0] ** 2 / (sums[..., 1] + PENALTY)


def level_splits(sums: np.ndarray, picks: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature and last bin below the split of each tree's nodes, and the sums of their children.

    A node that is better left whole sends all rows to its left child.
    """
    trees, nodes, tries, bins, _ = sums.shape
    below = sums.cumsum(axis=3)
    total = below[:, :, :, -1:]
    above = total - below
    gain = _fall(below) + _fall(above) - _fall(total)
    gain[(below[..., 1] < least) | (above[..., 1] < least)] = -1
    gain = gain.reshape(trees, nodes, -1)
    best = gain.argmax(axis=2)
    useful = np.take_along_axis(gain, best[..., None], 2)[..., 0] > 1e-6
    pick, at = np.divmod(best, bins)
    pick, at = np.where(useful, pick, 0), np.where(useful, at, bins - 1)
    t, n = np.ogrid[:trees, :nodes]
    children = np.stack([below[t, n, pick, at], above[t, n, pick, at]], axis=2).reshape(trees, 2 * nodes, 2)
    return picks[t, pick], at, children


@dataclass(frozen=True)
class BoostingPlan(Plan):
    rate: float
    row_share: float
    start: float

    def part(self, block: Row) -> Part:
        """The rows of a block before the first round."""
        x, (label, weight) = self.unpack(block.x, block.y)
        return self.prepared(x, label, weight, np.full((self.outputs, len(label)), self.start), 0)

    def prepared(self, x: np.ndarray, label: np.ndarray, weight: np.ndarray, score: np.ndarray, number: int) -> Part:
        """Rows whose outputs are ``score``, with what round ``number`` learns from."""
        if self.classify:
            p = np.exp(score - score.max(axis=0))
            p /= p.sum(axis=0)
            gradient, slope = ((label == np.arange(self.outputs)[:, None]) - p) * weight, 2 * p * (1 - p) * weight
        else:
            gradient, slope = (label - score) * weight, weight[None]
        drawn = np.random.default_rng([self.seed, number, zlib.crc32(x)]).random(len(label)) < self.row_share
        return Part(x, label, weight, *(a.astype("f4") for a in (score, gradient, slope)), drawn)

    def after(self, number: int, features: np.ndarray, splits: np.ndarray, values: np.ndarray) -> Callable[[Part], Part]:
        """What adds the trees of round ``number`` to the outputs of some rows."""

        def added(part: Part) -> Part:
            change = np.stack([values[t].take(below(part.x, features[t], splits[t])) for t in range(self.outputs)])
            return self.prepared(part.x, part.label, part.weight, part.score + change, number + 1)

        return added

    def level_sums(self, picks: np.ndarray, features: np.ndarray, splits: np.ndarray, lighter: np.ndarray | None) -> Callable[[Iterator[Part]], Iterator[np.ndarray]]:
        """What adds up a partition's gradients for the next level of a round's trees."""
        shape = self.outputs, 1 if lighter is None else lighter.shape[1], self.tries, self.cuts.shape[1] + 1, 2

        def summed(parts: Iterator[Part]) -> Iterator[np.ndarray]:
            total = np.zeros(shape)
            for part in parts:
                for t in range(self.outputs):
                    part.add_sums(total[t], t, below(part.x, features[t], splits[t]), picks[t], None if lighter is None else lighter[t])
            yield total

        return summed

    def grown(self, parts: RDD[Part], picks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Features, splits and leaf values of one round's trees, level by level."""
        features = splits = np.zeros((self.outputs, 0), int)
        sums = lighter = None
        for _ in range(self.depth):
            found = sum(parts.mapPartitions(self.level_sums(picks, features, splits, lighter)).collect())
            if lighter is not None:  # the other child has the rest
                left, rest = (lighter == 0)[..., None, None, None], sums - found
                found = np.stack([np.where(left, found, rest), np.where(left, rest, found)], axis=2).reshape(self.outputs, -1, *found.shape[2:])
            sums = found
            feature, split, children = level_splits(sums, picks, self.least)
            lighter = children[..., 1].reshape(self.outputs, -1, 2).argmin(axis=2)
            features, splits = np.hstack([features, feature]), np.hstack([splits, split])
        return features, splits, self.rate * children[..., 0] / (children[..., 1] + PENALTY)


#: How features, splits and values are saved.
TYPES = "i8", "i8", "f8"


@dataclass(frozen=True)
class Rounds:
    """The fitted trees: for each round the features, splits and leaf values of a tree per output, level by level."""

    cuts: np.ndarray
    start: float
    outputs: int
    trees: list[tuple[np.ndarray, ...]]

    def scores(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """Outputs of the rows after each round; ``x`` holds one line of values per feature."""
        x = np.stack([np.searchsorted(c, v) for c, v in zip(self.cuts, x)]).astype("u1")
        total = np.full((self.outputs, x.shape[1]), self.start)
        for features, splits, values in self.trees:
            for t in range(self.outputs):
                total[t] += values[t].take(below(x, features[t], splits[t]))
            yield total


class BoostedModel(Model, _BoostingParams, MLWritable, MLReadable):
    """The sum of all rounds' trees, or the class for which it is largest."""

    def __init__(self, rounds: Rounds):
        super().__init__()
        self.rounds = rounds

    def _signals(self) -> list[Column]:
        return [F.col(c).cast("double") for c in self.getOrDefault("inputCols")]

    def _transform(self, df: DataFrame) -> DataFrame:
        shared, classify = df.sparkSession.sparkContext.broadcast(self.rounds), self.getOrDefault("classify")

        @F.pandas_udf("double")
        def predicted(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            for columns in batches:
                for total in shared.value.scores(np.stack([c.to_numpy(float) for c in columns])):
                    pass
                yield pd.Series(total.argmax(axis=0).astype(float) if classify else total[0])

        return df.withColumn("prediction", predicted(*self._signals()))

    def losses(self, df: DataFrame) -> DataFrame:
        """Mean squared error on the rows of ``df`` after each round."""
        shared = df.sparkSession.sparkContext.broadcast(self.rounds)

        def errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, rows = np.zeros(len(shared.value.trees)), 0
            for b in batches:
                *x, label = (c.to_numpy(zero_copy_only=False) for c in b.columns)
                sums += [((label - total[0]) ** 2).sum() for total in shared.value.scores(np.stack(x))]
                rows += len(label)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(1, len(sums) + 1), "int32"), pa.array(sums), pa.array([rows] * len(sums))], ["round", "sum", "rows"])

        label = F.col(self.getOrDefault("labelCol")).cast("double").alias("_label")
        sums = df.select(*self._signals(), label).mapInArrow(errors, "round int, sum double, rows long")
        return sums.groupBy("round").agg((F.sum("sum") / F.sum("rows")).alias("loss"))

    def write(self) -> MLWriter:
        return _BoostedWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _BoostedReader(cls)


class _BoostedWriter(MLWriter):
    def __init__(self, model: BoostedModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        r = self.model.rounds
        rows = [(k, *(a.astype(t).tobytes() for a, t in zip(trees, TYPES))) for k, trees in enumerate(r.trees)]
        self.sparkSession.createDataFrame(rows, "round int, feature binary, split binary, value binary").write.parquet(f"{path}/rounds")
        start = [(r.start, r.outputs, r.cuts.tolist())]
        self.sparkSession.createDataFrame(start, "start double, outputs int, cuts array<array<double>>").write.parquet(f"{path}/start")


class _BoostedReader(MLReader):
    def __init__(self, cls: type[BoostedModel]):
        super().__init__()
        self.cls = cls

    def load(self, path: str) -> BoostedModel:
        start = self.sparkSession.read.parquet(f"{path}/start").first()
        rows = self.sparkSession.read.parquet(f"{path}/rounds").orderBy("round").collect()
        trees = [tuple(np.frombuffer(a, t).reshape(start.outputs, -1) for a, t in zip((r.feature, r.split, r.value), TYPES)) for r in rows]
        model = self.cls(Rounds(np.array(start.cuts), start.start, start.outputs, trees))
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


class Boosting(Estimator, _BoostingParams):
    """Each round adds a tree (one per class) that corrects the sum of those before."""

    @keyword_only
    def __init__(self, *, inputCols, labelCol, weightCol="", classify=False, numTrees=300, maxDepth=6, tries=1, leastRows=1, maxBins=64, stepSize=0.1, rowShare=0.8, seed=42):
        super().__init__()
        self._setDefault(weightCol="", classify=False, numTrees=300, maxDepth=6, tries=1, leastRows=1, maxBins=64, stepSize=0.1, rowShare=0.8, seed=42)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> BoostedModel:
        get = self.getOrDefault
        signals, label = [F.col(c).cast("double") for c in get("inputCols")], F.col(get("labelCol")).cast("double")
        weight = (F.col(get("weightCol")) if get("weightCol") else F.lit(1)).cast("double")
        rows, top, mean = df.agg(F.count(F.lit(1)), F.max(label), F.sum(label * weight) / F.sum(weight)).first()
        classify = get("classify")
        plan = BoostingPlan(
            cuts=quantile_cuts(df, get("inputCols"), get("maxBins")), outputs=int(top or 0) + 1 if classify else 1, classify=classify,
            depth=get("maxDepth"), tries=get("tries"), least=get("leastRows"), seed=get("seed"), rate=get("stepSize"),
            row_share=get("rowShare"), start=0.0 if classify else float(mean or 0),
        )
        tasks = min(max(-(-rows // TASK_ROWS), 1), df.sparkSession.sparkContext.defaultParallelism)
        blocks = df.select(*signals, label.alias("_label"), weight.alias("_weight")).mapInArrow(plan.pack, "x binary, y binary")
        ensure_checkpoint_dir(df.sparkSession)
        parts, before, trees = blocks.repartition(tasks).rdd.map(plan.part).persist(KEPT), None, []
        for number in range(get("numTrees")):
            signals = np.random.default_rng([get("seed"), number])
            picks = np.stack([np.sort(signals.permutation(len(plan.cuts))[: plan.tries]) for _ in range(plan.outputs)])
            trees.append(plan.grown(parts, picks))
            if before:
                before.unpersist()
            before, parts = parts, parts.map(plan.after(number, *trees[-1])).persist(KEPT)
            if number % CHECKPOINT_ROUNDS == CHECKPOINT_ROUNDS - 1:
                parts.checkpoint()
        before.unpersist()
        parts.unpersist()
        return self._copyValues(BoostedModel(Rounds(plan.cuts, plan.start, plan.outputs, trees)))
