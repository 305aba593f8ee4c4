"""Profiling jobs: table shape, nulls, duplicates, rates, distributions and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laptrace.config import GRAVITY, MS_TO_KMH, PEDAL_MAX
from laptrace.operators import profiling as ops
from laptrace.plans.sql_parts import clean_cte, guarded_corr
from laptrace.sources.samples import SAMPLE_COLUMNS, distinct_samples, read_samples, samples_path



def _kmh():
    return F.col("speed") * MS_TO_KMH


def _thr():
    return F.col("acceleration") / PEDAL_MAX * 100


def _brk():
    return F.col("brake") / PEDAL_MAX * 100


def _lat():
    return F.col("acceleration_x") / GRAVITY


def _long_g():
    return F.col("acceleration_z") / GRAVITY



def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: distinct and racing row counts, column count, laps and gears."""
    raw = read_samples(spark, samples_path(data_dir))
    df = distinct_samples(spark, data_dir, ["gear"], racing=False)
    return ops.dataset_shape(df, len(raw.columns))


DATASET_SHAPE_SQL = f"""
WITH {clean_cte(racing=False, columns=['session_id', 'sample_idx', 'lap_number', 'gear'])}
SELECT session_id, count(*) AS total_rows, count(*) FILTER (WHERE lap_number >= 1) AS racing_rows,
  CAST({len(SAMPLE_COLUMNS)} AS INTEGER) AS column_count,
  coalesce(list_sort(list(DISTINCT lap_number) FILTER (WHERE lap_number >= 1)), []) AS laps,
  coalesce(list_sort(list(DISTINCT gear) FILTER (WHERE lap_number >= 1 AND gear IS NOT NULL)), []) AS gears
FROM r GROUP BY session_id
"""


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the stored samples: type, columns of that type, nulls and NaNs."""
    return ops.column_null_profile(read_samples(spark, samples_path(data_dir)))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: rows, rows repeating another without index and arrival time, and exact repeats."""
    return ops.duplicate_rows(read_samples(spark, samples_path(data_dir)))


_LOOSE = ", ".join(c for c in SAMPLE_COLUMNS if c not in ("sample_idx", "received_at"))
DUPLICATE_ROWS_SQL = f"""
WITH a AS (SELECT session_id, count(*) AS rows FROM samples GROUP BY 1),
e AS (SELECT session_id, count(*) AS n FROM (SELECT DISTINCT * FROM samples) GROUP BY 1),
l AS (SELECT session_id, count(*) AS n FROM (SELECT DISTINCT {_LOOSE} FROM samples) GROUP BY 1)
SELECT session_id, rows, rows - l.n AS duplicate_rows, rows - e.n AS exact_repeats
FROM a JOIN e USING (session_id) JOIN l USING (session_id)
"""


def sampling_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session, mean time between samples (ms) and the implied rate (Hz), out-lap included."""
    return ops.sampling_rate(distinct_samples(spark, data_dir, ["since_last_ns"], racing=False))


SAMPLING_RATE_SQL = f"""
WITH {clean_cte(racing=False, columns=['session_id', 'sample_idx', 'lap_number', 'since_last_ns'])},
m AS (SELECT session_id, avg(since_last_ns / 1e6) AS mean_interval_ms FROM r GROUP BY 1)
SELECT session_id, mean_interval_ms, CASE WHEN mean_interval_ms <> 0 THEN 1000 / mean_interval_ms END AS rate_hz FROM m
"""

def _summary_signals():
    return {
    "speed_kmh": _kmh(),
    "current_engine_rpm": F.col("current_engine_rpm"),
    "throttle_pct": _thr(),
    "brake_pct": _brk(),
    "steer": F.col("steer"),
    "gear": F.col("gear"),
    "lat_g": _lat(),
    "fuel": F.col("fuel"),
}
_SUMMARY_SQL_SIGNALS = {
    "speed_kmh": "speed * 3.6",
    "current_engine_rpm": "current_engine_rpm",
    "throttle_pct": "acceleration / 255e0 * 100",
    "brake_pct": "brake / 255e0 * 100",
    "steer": "CAST(steer AS DOUBLE)",
    "gear": "CAST(gear AS DOUBLE)",
    "lat_g": "acceleration_x / 9.81",
    "fuel": "fuel",
}
_RAW = ["speed", "current_engine_rpm", "acceleration", "brake", "steer", "gear", "acceleration_x", "acceleration_z", "fuel"]


def _long(spark: SparkSession, data_dir: str, signals: dict, ids=("session_id",), by_lap=False) -> DataFrame:
    df = distinct_samples(spark, data_dir, _RAW, by_lap=by_lap)
    return ops.to_long(df, list(ids), signals)


def _long_sql(signals: dict[str, str], ids: str = "session_id") -> str:
    parts = [f"SELECT {ids}, '{n}' AS signal, CAST({e} AS DOUBLE) AS value FROM r" for n, e in signals.items()]
    return "long AS (" + " UNION ALL ".join(parts) + ")"


def signal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of key signals per session."""
    return ops.signal_summary(_long(spark, data_dir, _summary_signals()), ["session_id"])


SIGNAL_SUMMARY_SQL = f"""
WITH {clean_cte()}, {_long_sql(_SUMMARY_SQL_SIGNALS)}
SELECT session_id, signal, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
  quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
  max(value) AS max
FROM long GROUP BY session_id, signal
"""

def _extreme_signals():
    return {"speed_kmh": _kmh(), "current_engine_rpm": F.col("current_engine_rpm"), "lat_g": _lat(), "long_g": _long_g()}
_EXTREME_SQL = {
    "speed_kmh": "speed * 3.6",
    "current_engine_rpm": "current_engine_rpm",
    "lat_g": "acceleration_x / 9.81",
    "long_g": "acceleration_z / 9.81",
}


def signal_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max, absolute max, mean, median and sum of speed, rpm and g per session."""
    return ops.signal_extremes(_long(spark, data_dir, _extreme_signals()), ["session_id"])


SIGNAL_EXTREMES_SQL = f"""
WITH {clean_cte()}, {_long_sql(_EXTREME_SQL)}
SELECT session_id, signal, min(value) AS min, max(value) AS max, max(abs(value)) AS abs_max, avg(value) AS mean,
  median(value) AS median, sum(value) AS sum
FROM long GROUP BY session_id, signal
"""

def _hist_signals():
    return {
    "speed_kmh": _kmh(),
    "current_engine_rpm": F.col("current_engine_rpm"),
    "steer": F.col("steer"),
    "lat_g": _lat(),
    "throttle_pct": _thr(),
    "brake_pct": _brk(),
}
HIST_BINS = {"speed_kmh": 60, "current_engine_rpm": 60, "steer": 60, "lat_g": 80, "throttle_pct": 50, "brake_pct": 50}


def signal_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histograms of speed, rpm, steer, lateral g and pedals over all racing rows."""
    return ops.histogram(_long(spark, data_dir, _hist_signals()), HIST_BINS)


_HIST_SQL = {k: _SUMMARY_SQL_SIGNALS.get(k, _EXTREME_SQL.get(k)) for k in HIST_BINS}
SIGNAL_HISTOGRAM_SQL = f"""
WITH {clean_cte()}, {_long_sql(_HIST_SQL)},
nb AS (SELECT * FROM (VALUES {', '.join(f"('{k}', {v})" for k, v in HIST_BINS.items())}) t(signal, bins)),
rng AS (SELECT signal, min(value) AS lo, max(value) AS hi FROM long WHERE value IS NOT NULL GROUP BY 1),
b AS (SELECT signal, lo, hi, bins, (hi - lo) / bins AS w,
    CAST(CASE WHEN hi = lo THEN 0 ELSE least(floor((value - lo) / ((hi - lo) / bins)), bins - 1) END AS INTEGER) AS bin
  FROM long JOIN rng USING (signal) JOIN nb USING (signal) WHERE value IS NOT NULL)
SELECT signal, bin, lo + bin * w AS low, lo + bin * w + w AS high, count(*) AS count FROM b GROUP BY signal, bin, lo, w
"""

QUANTILE_PROBS = [0.25, 0.5, 0.75, 0.9]


def speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact linear quantiles of speed per session."""
    long = _long(spark, data_dir, {"speed_kmh": _kmh()})
    return ops.quantiles(long, ["session_id"], QUANTILE_PROBS).select(
        "session_id", "prob", F.col("value").alias("speed_kmh")
    )


SPEED_QUANTILES_SQL = f"""
WITH {clean_cte(columns=['session_id', 'sample_idx', 'lap_number', 'speed'])},
q AS (SELECT session_id, quantile_cont(speed * 3.6, {QUANTILE_PROBS}) AS qs FROM r GROUP BY 1)
SELECT session_id, p.prob, qs[p.i] AS speed_kmh
FROM q, (SELECT * FROM (VALUES {', '.join(f'({p}, {i + 1})' for i, p in enumerate(QUANTILE_PROBS))}) t(prob, i)) p
"""

APPROX_PROBS = [0.01, 0.25, 0.5, 0.75, 0.9, 0.99]


def speed_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate speed quantiles over all sessions, within 0.1% of the row count in rank."""
    long = _long(spark, data_dir, {"speed_kmh": _kmh()})
    return ops.approx_quantiles(long, APPROX_PROBS, 1e-3).select("prob", F.col("value").alias("speed_kmh"))


def speed_box_by_gear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of speed per gear and session."""
    df = distinct_samples(spark, data_dir, ["speed", "gear"]).filter(F.col("gear").isNotNull())
    return ops.box_stats(df.select("session_id", "gear", _kmh().alias("value")), ["session_id", "gear"])


def _box_sql(by: str) -> str:
    return f"""
q AS (SELECT {by}, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3 FROM v GROUP BY {by})
SELECT {by}, n, q1, median, q3,
  min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
  max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
  count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS outliers
FROM v JOIN q USING ({by}) GROUP BY {by}, n, q1, median, q3
"""


SPEED_BOX_BY_GEAR_SQL = f"""
WITH {clean_cte(columns=['session_id', 'sample_idx', 'lap_number', 'speed', 'gear'])},
v AS (SELECT session_id, gear, speed * 3.6 AS value FROM r WHERE gear IS NOT NULL AND speed IS NOT NULL),
{_box_sql('session_id, gear')}
"""

TIRES = {"FL": "tire_temp_front_left", "FR": "tire_temp_front_right", "RL": "tire_temp_rear_left", "RR": "tire_temp_rear_right"}


def tire_temp_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of each tire's temperature per lap."""
    df = distinct_samples(spark, data_dir, list(TIRES.values()))
    long = df.select("session_id", "lap_number", *[F.col(c).alias(t) for t, c in TIRES.items()]).unpivot(
        ["session_id", "lap_number"], list(TIRES), "tire", "value"
    )
    return ops.box_stats(long, ["session_id", "lap_number", "tire"])


TIRE_TEMP_BOX_SQL = f"""
WITH {clean_cte(columns=['session_id', 'sample_idx', 'lap_number'] + list(TIRES.values()))},
v AS ({' UNION ALL '.join(f"SELECT session_id, lap_number, '{t}' AS tire, {c} AS value FROM r WHERE {c} IS NOT NULL" for t, c in TIRES.items())}),
{_box_sql('session_id, lap_number, tire')}
"""


def speed_density_by_lap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of speed per lap at 100 even points, for violin plots."""
    df = distinct_samples(spark, data_dir, ["speed"])
    return ops.density_profile(df.select("session_id", "lap_number", _kmh().alias("value")), ["session_id", "lap_number"])


SPEED_DENSITY_BY_LAP_SQL = f"""
WITH {clean_cte(columns=['session_id', 'sample_idx', 'lap_number', 'speed'])},
v AS (SELECT session_id, lap_number, speed * 3.6 AS value FROM r WHERE speed IS NOT NULL),
s AS (SELECT session_id, lap_number, count(*) AS n, stddev_samp(value) AS sd, min(value) AS lo, max(value) AS hi,
    median(value) AS median FROM v GROUP BY 1, 2 HAVING count(*) >= 2 AND stddev_samp(value) > 0),
g AS (SELECT s.*, p.point, sd * pow(CAST(n AS DOUBLE), -0.2) AS h, lo + p.point * (hi - lo) / 99 AS x
      FROM s, (SELECT range AS point FROM range(100)) p)
SELECT g.session_id, g.lap_number, CAST(point AS INTEGER) AS point, x AS speed_kmh,
  avg(exp(-pow((x - value) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density, any_value(median) AS median,
  any_value(lo) AS min, any_value(hi) AS max
FROM g JOIN v ON g.session_id = v.session_id AND g.lap_number = v.lap_number
GROUP BY g.session_id, g.lap_number, point, x
"""


def percentile_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted speeds against their percentile position per session, for a cumulative chart."""
    df = distinct_samples(spark, data_dir, ["speed"]).select("session_id", _kmh().alias("value"))
    return ops.percentile_curve(df, ["session_id"]).select(
        "session_id", "i", F.col("value").alias("speed_kmh"), "percentile"
    )


PERCENTILE_CURVE_SQL = f"""
WITH {clean_cte(columns=['session_id', 'sample_idx', 'lap_number', 'speed'])},
v AS (SELECT session_id, speed * 3.6 AS speed_kmh, row_number() OVER (PARTITION BY session_id ORDER BY speed * 3.6) - 1 AS i,
  count(*) OVER (PARTITION BY session_id) AS n FROM r WHERE speed IS NOT NULL)
SELECT session_id, i, speed_kmh, CASE WHEN n > 1 THEN i * 100e0 / (n - 1) ELSE 0e0 END AS percentile FROM v
"""

def _corr_signals():
    return {
    "speed_kmh": _kmh(),
    "current_engine_rpm": F.col("current_engine_rpm"),
    "throttle_pct": _thr(),
    "brake_pct": _brk(),
    "gear": F.col("gear").cast("double"),
    "current_lap_time": F.col("current_lap_time"),
    "tire_temp_front_left": F.col("tire_temp_front_left"),
    "tire_temp_rear_left": F.col("tire_temp_rear_left"),
    "tire_combined_slip_front_left": F.col("tire_combined_slip_front_left"),
    "tire_combined_slip_rear_left": F.col("tire_combined_slip_rear_left"),
    "angular_velocity_z": F.col("angular_velocity_z"),
    "acceleration_x": F.col("acceleration_x"),
    "normalized_suspension_travel_front_left": F.col("normalized_suspension_travel_front_left"),
    "fuel": F.col("fuel"),
    "boost": F.col("boost"),
}
_CORR_RAW = [
    "speed", "current_engine_rpm", "acceleration", "brake", "gear", "current_lap_time", "tire_temp_front_left",
    "tire_temp_rear_left", "tire_combined_slip_front_left", "tire_combined_slip_rear_left", "angular_velocity_z",
    "acceleration_x", "normalized_suspension_travel_front_left", "fuel", "boost",
]


def _corr(spark: SparkSession, data_dir: str) -> DataFrame:
    df = distinct_samples(spark, data_dir, _CORR_RAW)
    sig = df.select("session_id", *[c.alias(n) for n, c in _corr_signals().items()])
    return ops.correlation_matrix(sig, ["session_id"], list(_corr_signals()))


def signal_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r for every pair of fifteen signals over racing rows, per session."""
    return _corr(spark, data_dir)


_CORR_SQL_EXPR = {
    "speed_kmh": "speed * 3.6",
    "throttle_pct": "acceleration / 255e0 * 100",
    "brake_pct": "brake / 255e0 * 100",
    "gear": "CAST(gear AS DOUBLE)",
}
CORR_NAMES = [
    "speed_kmh", "current_engine_rpm", "throttle_pct", "brake_pct", "gear", "current_lap_time",
    "tire_temp_front_left", "tire_temp_rear_left", "tire_combined_slip_front_left", "tire_combined_slip_rear_left",
    "angular_velocity_z", "acceleration_x", "normalized_suspension_travel_front_left", "fuel", "boost",
]
_CORR_SEL = ", ".join(f"{_CORR_SQL_EXPR.get(n, n)} AS {n}" for n in CORR_NAMES)
_PAIRS = " UNION ALL ".join(
    f"SELECT session_id, '{a}' AS signal_a, '{b}' AS signal_b, "
    + (f"CASE WHEN regr_sxx({a}, {a}) <> 0 THEN 1e0 END" if a == b else guarded_corr(a, b))
    + " AS r FROM s GROUP BY session_id"
    for a in CORR_NAMES
    for b in CORR_NAMES
)
SIGNAL_CORRELATIONS_SQL = f"""
WITH {clean_cte()}, s AS (SELECT session_id, {_CORR_SEL} FROM r)
{_PAIRS}
"""


def top_speed_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight signals most correlated with speed per session, by absolute r, with sign."""
    return ops.top_correlations(_corr(spark, data_dir), "speed_kmh", 8)


TOP_SPEED_CORRELATIONS_SQL = f"""
WITH c AS ({SIGNAL_CORRELATIONS_SQL}),
t AS (SELECT session_id, signal_b AS signal, r,
  row_number() OVER (PARTITION BY session_id ORDER BY abs(r) DESC, signal_b) AS rk
  FROM c WHERE signal_a = 'speed_kmh' AND signal_b <> 'speed_kmh' AND r IS NOT NULL)
SELECT session_id, CAST(rk AS INTEGER) AS rank, signal, r FROM t WHERE rk <= 8
"""


def _curve_rows(spark: SparkSession, data_dir: str, col: str) -> DataFrame:
    df = distinct_samples(spark, data_dir, ["acceleration", "current_engine_rpm", col])
    return df.filter((_thr() > 95) & (F.col(col) > 0) & F.col("current_engine_rpm").isNotNull())


def power_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean power (kW) per rpm bin at full throttle, per session."""
    return ops.rpm_curve(_curve_rows(spark, data_dir, "power"), F.col("power") / 1000, "power_kw")


def torque_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean torque (Nm) per rpm bin at full throttle, per session."""
    return ops.rpm_curve(_curve_rows(spark, data_dir, "torque"), F.col("torque"), "torque_nm")


def _curve_sql(col: str, expr: str, out: str) -> str:
    return f"""
WITH {clean_cte(columns=['session_id', 'sample_idx', 'lap_number', 'acceleration', 'current_engine_rpm', col])},
k AS (SELECT * FROM r WHERE acceleration / 255e0 * 100 > 95 AND {col} > 0 AND current_engine_rpm IS NOT NULL),
g AS (SELECT session_id, min(current_engine_rpm) AS lo, max(current_engine_rpm) AS hi FROM k GROUP BY 1),
b AS (SELECT k.*, lo, hi, (hi - lo) / 40 AS w, CAST(CASE WHEN hi = lo THEN 0
    ELSE least(greatest(ceil((current_engine_rpm - lo) / ((hi - lo) / 40)) - 1, 0), 39) END AS INTEGER) AS bin
  FROM k JOIN g USING (session_id))
SELECT session_id, bin, lo + (bin + 0.5) * w AS rpm_mid, avg({expr}) AS {out}, count(*) AS samples
FROM b GROUP BY session_id, bin, lo, w
"""


POWER_CURVE_SQL = _curve_sql("power", "power / 1000", "power_kw")
TORQUE_CURVE_SQL = _curve_sql("torque", "torque", "torque_nm")
