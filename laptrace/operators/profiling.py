"""Profiling and distributions: shape, nulls, duplicates, summaries, quantiles, histograms, correlations.

Signals are turned into long form (``signal``, ``value``) with ``unpivot`` so
that one grouped aggregate serves every signal.  Exact quantiles come from
``quantiles``; the approximate variant uses the mergeable
``percentile_approx`` sketch.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laptrace.operators.lapframes import positioned
from laptrace.operators.partials import comoments, group_parts, merge_comoments
from laptrace.operators.quantiles import exact_quantiles

PROBS = [0.25, 0.5, 0.75]


def dataset_shape(df: DataFrame, column_count: int) -> DataFrame:
    """Per session: distinct rows, racing rows, column count, sorted distinct laps and gears."""
    racing = F.col("lap_number") >= 1
    return df.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(racing).alias("racing_rows"),
        F.lit(column_count).cast("int").alias("column_count"),
        F.sort_array(F.collect_set(F.when(racing, F.col("lap_number")))).alias("laps"),
        F.sort_array(F.collect_set(F.when(racing, F.col("gear")))).alias("gears"),
    )


def column_null_profile(df: DataFrame) -> DataFrame:
    """Per column: its Spark type, how many columns share that type, and its null-or-NaN count."""
    fields = df.schema.fields
    types = [f.dataType.simpleString() for f in fields]

    def missing(f) -> Column:
        c = F.col(f.name)
        cond = c.isNull()
        if f.dataType.typeName() in ("double", "float"):
            cond = cond | F.isnan(c)
        return F.count_if(cond)

    counts = df.agg(*[missing(f).alias(f.name) for f in fields])
    long = counts.unpivot([], [f.name for f in fields], "column_name", "null_count")
    meta = df.sparkSession.createDataFrame(
        [(f.name, t, types.count(t)) for f, t in zip(fields, types)],
        "column_name string, data_type string, type_columns int",
    )
    return meta.join(long, "column_name").select("column_name", "data_type", "type_columns", "null_count")


def duplicate_rows(df: DataFrame, ignore: tuple[str, ...] = ("sample_idx", "received_at")) -> DataFrame:
    """Per session: rows, rows repeating another when ``ignore`` columns are left out, and exact repeats.

    Only a hash of each row is exchanged.  Rows whose hash occurs once have
    no repeat; the few others are then compared in full.
    """
    compared = [c for c in df.columns if c not in ignore]
    hashed = df.withColumn("_hash", F.xxhash64(*compared))
    counts = hashed.groupBy("session_id", "_hash").agg(F.count(F.lit(1)).alias("_n"))
    totals = counts.groupBy("session_id").agg(F.sum("_n").alias("rows"))
    # Checkpointed, so that the planner knows its size and leaves the whole rows where they are if it is small.
    again = counts.where("_n > 1").select("session_id", "_hash").checkpoint()
    exact = hashed.join(again, ["session_id", "_hash"], "left_semi").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    loose = exact.groupBy(*compared).agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_exact"))
    extra = loose.groupBy("session_id").agg(
        F.sum(F.col("_n") - 1).alias("duplicate_rows"), F.sum(F.col("_n") - F.col("_exact")).alias("exact_repeats")
    )
    return totals.join(extra, "session_id", "left").select(
        "session_id", "rows", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("duplicate_rows", "exact_repeats")]
    )


def sampling_rate(df: DataFrame) -> DataFrame:
    """Mean time between samples in ms and the implied rate in Hz, per session."""
    mean = F.avg(F.col("since_last_ns") / 1e6)
    return df.groupBy("session_id").agg(mean.alias("mean_interval_ms")).withColumn(
        "rate_hz", F.when(F.col("mean_interval_ms") != 0, 1000 / F.col("mean_interval_ms"))
    )


def to_long(df: DataFrame, ids: list[str], signals: dict[str, Column]) -> DataFrame:
    """One row per id and signal: ``signal`` name and double ``value``."""
    wide = df.select(*ids, *[c.cast("double").alias(n) for n, c in signals.items()])
    return wide.unpivot(ids, list(signals), "signal", "value")


def signal_summary(long: DataFrame, by: list[str]) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per group and signal; nulls skipped."""
    by = [*by, "signal"]
    return (
        long.groupBy(*by)
        .agg(
            F.count("value").alias("count"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("std"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
        )
        .join(exact_quantiles(long, by, PROBS).select(*by, F.col("quantiles").alias("_q")), by, "left")
        .select(
            *by,
            "count",
            "mean",
            "std",
            "min",
            F.col("_q")[0].alias("p25"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p75"),
            "max",
        )
    )


def signal_extremes(long: DataFrame, by: list[str]) -> DataFrame:
    by = [*by, "signal"]
    stats = long.groupBy(*by).agg(
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.max(F.abs("value")).alias("abs_max"),
        F.avg("value").alias("mean"),
        F.sum("value").alias("sum"),
    )
    medians = exact_quantiles(long, by, [0.5]).select(*by, F.col("quantiles")[0].alias("median"))
    return stats.join(medians, by, "left").select(*by, "min", "max", "abs_max", "mean", "median", "sum")


def histogram(long: DataFrame, bins: dict[str, int]) -> DataFrame:
    """Equal-width counts per signal over all rows; left-closed, the maximum in the last bin.

    The per-signal range is a tiny aggregate joined back; counting is a
    grouped aggregate with partial aggregation.
    """
    spark = long.sparkSession
    nb = spark.createDataFrame(list(bins.items()), "signal string, bins int")
    vals = long.filter(F.col("value").isNotNull())
    rng = vals.groupBy("signal").agg(F.min("value").alias("lo"), F.max("value").alias("hi")).join(nb, "signal")
    w = (F.col("hi") - F.col("lo")) / F.col("bins")
    raw = F.floor((F.col("value") - F.col("lo")) / w)
    b = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(F.least(raw, F.col("bins") - 1)).cast("int")
    counted = vals.join(F.broadcast(rng), "signal").groupBy("signal", b.alias("bin"), "lo", "hi", "bins").agg(
        F.count(F.lit(1)).alias("count")
    )
    low = F.col("lo") + F.col("bin") * w
    return counted.select("signal", "bin", low.alias("low"), (low + w).alias("high"), "count")


def quantiles(long: DataFrame, by: list[str], probs: list[float]) -> DataFrame:
    """Exact linear quantiles per group, one row per probability."""
    q = long.select(*by).distinct().join(
        exact_quantiles(long, by, probs).select(*by, F.col("quantiles").alias("_q")), by, "left"
    )
    q = q.withColumn("_q", F.coalesce("_q", F.array_repeat(F.lit(None).cast("double"), len(probs))))
    return q.select(*by, F.posexplode("_q").alias("_i", "value")).select(
        *by, F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1).alias("prob"), "value"
    )


def approx_quantiles(values: DataFrame, probs: list[float], rank_error: float = 1e-3) -> DataFrame:
    """Quantiles from a mergeable sketch; each is an observed value within ``rank_error * n`` ranks."""
    accuracy = int(math.ceil(10 / rank_error))
    q = values.agg(F.percentile_approx("value", probs, accuracy).alias("_q"))
    return q.select(F.posexplode("_q").alias("_i", "value")).select(
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1).alias("prob"), "value"
    )


def box_stats(long: DataFrame, by: list[str]) -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR of the quartiles) and outlier count per group."""
    vals = long.filter(F.col("value").isNotNull())
    q = exact_quantiles(vals, by, PROBS).withColumnRenamed("quantiles", "_q")
    q = q.select(*by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    lo_fence = F.col("q1") - 1.5 * iqr
    hi_fence = F.col("q3") + 1.5 * iqr
    # A value outside the whiskers is exactly a value outside the fences, so one pass gives both.
    out = vals.join(q, by).groupBy(*by, "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col("value") >= lo_fence, F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("value") <= hi_fence, F.col("value"))).alias("whisker_high"),
        F.count_if((F.col("value") < lo_fence) | (F.col("value") > hi_fence)).alias("outliers"),
    )
    return out.select(*by, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


def density_profile(values: DataFrame, by: list[str], points: int = 100) -> DataFrame:
    """Gaussian kernel density at ``points`` even points per group (bandwidth ``std * n^(-1/5)``).

    Every value contributes to each point.  A task adds up all points of a
    group in one array, and only these arrays are exchanged.
    """
    vals = values.filter(F.col("value").isNotNull())
    stats = (
        vals.groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.stddev_samp("value").alias("s"),
            F.min("value").alias("lo"),
            F.max("value").alias("hi"),
        )
        .filter((F.col("n") >= 2) & (F.col("s") > 0))
        .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), -0.2))
    )
    medians = exact_quantiles(vals, by, [0.5]).select(*by, F.col("quantiles")[0].alias("median"))
    steps = np.linspace(0, 1, points)

    def kernels(rows: np.ndarray) -> np.ndarray:
        value, lo, hi, h = rows.T
        x = lo[0] + steps * (hi[0] - lo[0])
        return np.exp(-(((x - value[:, None]) / h[0]) ** 2) / 2).sum(axis=0)

    placed = vals.join(stats.select(*by, "lo", "hi", "h"), by).select(*by, "value", "lo", "hi", "h")
    sums = group_parts(placed, by, kernels, lambda parts: parts.sum(axis=0))
    whole = sums.join(stats, by).join(medians, by).select("*", F.posexplode("part").alias("point", "total"))
    return whole.select(
        *by,
        "point",
        (F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / (points - 1)).alias("speed_kmh"),
        (F.col("total") / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))).alias("density"),
        "median",
        F.col("lo").alias("min"),
        F.col("hi").alias("max"),
    )


def percentile_curve(values: DataFrame, by: list[str]) -> DataFrame:
    """Sorted values against ``100 * i / (n - 1)``; equal values get distinct consecutive positions."""
    vals = values.filter(F.col("value").isNotNull()).select(*by, "value")
    sizes = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    # Each whole number of the value's range is sorted apart, after the counts of the lower ones.
    placed = positioned(vals, order=[F.col("value")], bucket=F.floor("value"), keys=by).withColumnRenamed("pos", "i")
    return placed.join(sizes, by).select(
        *by,
        "i",
        "value",
        F.when(F.col("_n") > 1, F.col("i") * 100.0 / (F.col("_n") - 1)).otherwise(F.lit(0.0)).alias("percentile"),
    )


def correlation_matrix(df: DataFrame, by: list[str], signals: list[str]) -> DataFrame:
    """Pearson r for every ordered pair of signals (and each with itself), on rows where both are present.

    Each task reduces its rows to one matrix of co-moments for each group;
    only these matrices are exchanged and merged.
    """
    k = len(signals)
    rows = df.select(*by, *[F.col(s).cast("double").alias(s) for s in signals])
    moments = group_parts(rows, by, comoments, merge_comoments)
    name = F.array(*[F.lit(s) for s in signals])
    a, b = F.floor(F.col("cell") / k).cast("int"), (F.col("cell") % k).cast("int")

    def cell(plane: int, row: Column, column: Column) -> Column:
        return F.get("part", plane * k * k + row * k + column)

    cells = moments.select("*", F.explode(F.sequence(F.lit(0), F.lit(k * k - 1))).alias("cell"))
    sxx, syy, sxy = cell(2, a, b), cell(2, b, a), cell(3, a, b)
    den = F.sqrt(sxx * syy)
    r = F.when(a == b, F.when(sxx > 0, 1.0)).otherwise(F.when(den > 0, sxy / den))
    return cells.where(cell(0, a, b).isNotNull()).select(
        *by, F.get(name, a).alias("signal_a"), F.get(name, b).alias("signal_b"), r.alias("r")
    )


def top_correlations(corr: DataFrame, target: str, k: int = 8) -> DataFrame:
    """The ``k`` signals with the largest absolute r against ``target``, keeping the sign."""
    c = corr.filter((F.col("signal_a") == target) & (F.col("signal_b") != target) & F.col("r").isNotNull())
    w = Window.partitionBy("session_id").orderBy(F.abs("r").desc(), F.col("signal_b"))
    return (
        c.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("session_id", "rank", F.col("signal_b").alias("signal"), "r")
    )


def rpm_curve(df: DataFrame, value: Column, out: str, bins: int = 40) -> DataFrame:
    """Mean of ``value`` per right-closed rpm bin over each session's range of the given rows."""
    rng = df.groupBy("session_id").agg(F.min("current_engine_rpm").alias("lo"), F.max("current_engine_rpm").alias("hi"))
    w = (F.col("hi") - F.col("lo")) / bins
    raw = F.ceil((F.col("current_engine_rpm") - F.col("lo")) / w) - 1
    b = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1)))
    j = df.join(rng, "session_id").withColumn("bin", b.cast("int")).withColumn("_v", value)
    return j.groupBy("session_id", "bin", "lo", "hi").agg(F.avg("_v").alias(out), F.count(F.lit(1)).alias("samples")).select(
        "session_id", "bin", (F.col("lo") + (F.col("bin") + 0.5) * w).alias("rpm_mid"), out, "samples"
    )
