"""A model of lap time from how a lap was driven, and the split of sessions by date it is tested on."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Inputs that multiply lap time, so their logarithms add up; and those that act on top.
SCALES = ["total_dist_m", "speed_avg_kmh", "speed_max_kmh", "length_m"]
SIGNALS = ["throttle_mean", "pct_full_throttle", "pct_braking", "pct_coasting", "avg_lat_g", "combined_slip_avg", "speed_std_kmh"]
CATEGORIES = ["track_id", "car_id", "driver_id", "weather"]


def later_sessions(laps: DataFrame, one_in: int = 5) -> DataFrame:
    """The last fifth of the sessions in ``laps`` by ``started_at``, then id: one ``session_id`` each."""
    sessions = laps.select("session_id", "started_at").distinct()
    return sessions.orderBy(F.desc("started_at"), F.desc("session_id")).limit(sessions.count() // one_in).select("session_id")


def _prepared(train: DataFrame) -> SQLTransformer:
    """Missing inputs take the training mean; scales enter as logarithms, categories as text."""
    columns = [F.avg(F.log(F.when(F.col(c) > 0, F.col(c)))).alias(c) for c in SCALES] + [F.avg(c).alias(c) for c in SIGNALS]
    means = train.agg(*columns).first().asDict()
    parts = [f"coalesce(ln(CASE WHEN `{c}` > 0 THEN `{c}` END), {means[c] or 0.0!r}D) AS x_{c}" for c in SCALES]
    parts += [f"coalesce(`{c}`, {means[c] or 0.0!r}D) AS x_{c}" for c in SIGNALS]
    parts += [f"coalesce(CAST(`{c}` AS string), '?') AS x_{c}" for c in CATEGORIES]
    return SQLTransformer(statement=f"SELECT *, {', '.join(parts)} FROM __THIS__")


def lap_time_pipeline(train: DataFrame, penalty: float = 1e-4) -> Pipeline:
    """Ridge regression of log lap time on driving signals and one-hot track, car, driver and weather.

    All preprocessing is part of the pipeline, so a saved model predicts from
    plain lap rows.  A car, track or driver not seen in training counts as an
    average one.  ``predicted_s`` is never null.
    """
    index = StringIndexer(inputCols=[f"x_{c}" for c in CATEGORIES], outputCols=[f"i_{c}" for c in CATEGORIES], handleInvalid="keep")
    one_hot = OneHotEncoder(inputCols=index.getOutputCols(), outputCols=[f"v_{c}" for c in CATEGORIES], handleInvalid="keep")
    inputs = VectorAssembler(inputCols=[*[f"x_{c}" for c in SCALES + SIGNALS], *one_hot.getOutputCols()], outputCol="features")
    line = LinearRegression(labelCol="log_time", regParam=penalty, elasticNetParam=0.0, solver="normal")
    return Pipeline(stages=[_prepared(train), index, one_hot, inputs, line, SQLTransformer(statement="SELECT *, exp(prediction) AS predicted_s FROM __THIS__")])
