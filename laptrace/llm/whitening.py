"""Whitening of embeddings: project onto the main components, each scaled to variance one.

Corpora repeat texts, and so vectors.  Equal vectors are grouped first; each
distinct one is multiplied once, weighted by its number of copies (or by one),
and whitened once.  The results are joined back to all rows.

Every task reduces its vectors to one sum or one matrix per column, so only
values whose number depends on the vectors' length reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from laptrace.llm.staging import staged

COMPONENTS = 32
#: Components whose variance is below this share of the largest are rounding noise.
LEAST_VARIANCE = 1e-12


def finite_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is neither null nor empty and has only finite entries."""
    return rows.where(
        F.coalesce(F.size(vector) > 0, F.lit(False))
        & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    )


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column of equally long vectors as a matrix of whole numbers or doubles."""
    values = pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return values.astype(np.int64 if values.dtype.kind == "i" else float, copy=False)


class Moments(NamedTuple):
    """Weight of all rows, their sums per dimension (exact for whole numbers) and their covariance."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray


def _add_up(rows: DataFrame, of_batch: Callable[[pa.RecordBatch], np.ndarray], sql_type: str) -> np.ndarray:
    """Sum of a matrix over all batches.

    Each task sends one matrix, row by row; equal rows of all tasks are added
    up together.  The driver gets the one matrix that results.
    """
    kind = pa.int64() if sql_type == "bigint" else pa.float64()

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of_batch(batch)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(kind))], ["row", "part"])

    def merged(key: tuple, parts: pa.Table) -> pa.Table:
        total = _matrix(parts.column("part").combine_chunks()).sum(axis=0)
        return pa.table({"row": pa.array([key[0].as_py()], pa.int32()), "part": pa.array([total], pa.list_(kind))})

    schema = f"row int, part array<{sql_type}>"
    found = rows.mapInArrow(local, schema).groupBy("row").applyInArrow(merged, schema).collect()
    return np.array([r["part"] for r in sorted(found)])


def moments(rows: DataFrame, vector: str, weight: str) -> Moments:
    """Weighted mean and covariance, centred before multiplying, so that a large mean costs no digits."""
    whole = isinstance(rows.schema[vector].dataType.elementType, IntegralType)

    def sums(batch: pa.RecordBatch) -> np.ndarray:
        w, x = batch.column(weight).to_numpy(), _matrix(batch.column(vector))
        return np.concatenate([[w.sum()], w @ x]).astype(x.dtype)[None]

    found = _add_up(rows.select(vector, weight), sums, "bigint" if whole else "double")
    if not len(found):
        return Moments(0, np.zeros(0), np.zeros((0, 0)))
    n, total = int(found[0][0]), found[0][1:]
    # Whole numbers: the mean's whole part is taken off exactly, the rest is below one.
    base, rest = (total // n, total % n / n) if whole else (total / n, 0.0)

    def products(batch: pa.RecordBatch) -> np.ndarray:
        x = (_matrix(batch.column(vector)) - base).astype(float) - rest
        return (x * batch.column(weight).to_numpy()[:, None]).T @ x

    found = _add_up(rows.select(vector, weight), products, "double")
    return Moments(n, total, found / n)


class Whitening(NamedTuple):
    """Whitened rows, the fitted moments, each component's share of the variance, and the largest error.

    ``rows`` has the input's columns and ``whitened``, one value for each
    component; a column of that name is replaced.  ``identity_error`` is the largest entry of the whitened
    vectors' covariance less the identity.
    """

    rows: DataFrame
    fit: Moments
    explained: np.ndarray
    identity_error: float


def whiten(rows: DataFrame, vector: str, components: int = COMPONENTS, weigh_copies: bool = True) -> Whitening:
    """Add ``whitened`` to each row, by the components with the largest variance.

    ``vector`` holds whole or floating numbers, all finite and of one length.
    The fit counts every copy of a vector, or with ``weigh_copies`` off each
    distinct vector once.  Components without variance are left out, so equal
    vectors only, or a single row, give empty results.  Ties in variance keep
    the order of the eigenvalue routine.  An empty table stays empty.
    """
    weight = F.count("*") if weigh_copies else F.lit(1).cast("long")
    distinct = staged(rows.groupBy(F.col(vector).alias("vector")).agg(weight.alias("copies")), "distinct-vectors")
    fit = moments(distinct, "vector", "copies")
    values, vectors = np.linalg.eigh(fit.covariance) if fit.n else (np.zeros(0), np.zeros((0, 0)))
    order = [k for k in np.argsort(-values, kind="stable")[:components] if values[k] > LEAST_VARIANCE * values[-1]]
    scaled = vectors[:, order] / np.sqrt(values[order])
    centre = fit.sums // max(fit.n, 1), fit.sums % max(fit.n, 1) / max(fit.n, 1)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = (_matrix(batch.column("vector")) - centre[0]).astype(float) - centre[1] if batch.num_rows else np.zeros((0, len(scaled)))
            ends = np.arange(len(x) + 1, dtype=np.int32) * scaled.shape[1]
            whitened = pa.ListArray.from_arrays(ends, (x @ scaled).reshape(-1))
            yield pa.RecordBatch.from_arrays([batch.column("vector"), batch.column("copies"), whitened], ["vector", "copies", "whitened"])

    element = distinct.schema["vector"].dataType.elementType.simpleString()
    done = staged(distinct.mapInArrow(project, f"vector array<{element}>, copies bigint, whitened array<double>"), "whitened-vectors")
    error = float(np.abs(moments(done, "whitened", "copies").covariance - np.eye(len(order))).max()) if order else 0.0
    joined = rows.drop("whitened").join(done.select(F.col("vector").alias(vector), "whitened"), vector)
    return Whitening(joined, fit, values[order] / np.trace(fit.covariance) if order else np.zeros(0), error)
