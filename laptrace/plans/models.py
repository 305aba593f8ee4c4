"""Modelling jobs: split, class weights, section classifiers, delta-time regressors and corner tiers.

Every job reads the raw samples, builds the feature table and holds out each
session's highest racing lap.  The model input and fitted models are stored
under the shared folder by digest (see ``store``), so the jobs that report on
the same model fit it once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laptrace.operators import clustering
from laptrace.operators import corners as corner_ops
from laptrace.operators import models as ops
from laptrace.operators import pace
from laptrace.operators.pipeline import RAW_FEATURE_INPUTS, build_features, lap_summary_from_samples
from laptrace.operators.sessions import latest_manifests
from laptrace.plans import store
from laptrace.plans.sessions import lap_completeness
from laptrace.plans.sql_parts import SECTION, clean_cte
from laptrace.session import shared_dir
from laptrace.sources.samples import SAMPLE_COLUMNS, distinct_samples, read_samples, samples_path
from laptrace.sources.tables import read_table

CLASSIFIERS = ["logistic", "forest", "boosted"]
REGRESSORS = ["linear", "ridge", "forest", "boosted"]


# ------------------------------------------------------------------ inputs


def _raw_key(spark: SparkSession, data_dir: str) -> str:
    return store.digest(read_samples(spark, samples_path(data_dir)), SAMPLE_COLUMNS)


def model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table without corner labels, with the train/test split, stored once per distinct input."""

    def build() -> DataFrame:
        samples = distinct_samples(spark, data_dir, RAW_FEATURE_INPUTS, by_lap=True)
        return ops.temporal_split(build_features(samples, with_corners=False))

    return store.stored_table(spark, "model_input_rows", _raw_key(spark, data_dir), build)


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and shares of training laps and the held-out last lap, per session."""
    df = distinct_samples(spark, data_dir, [])
    return ops.split_sizes(ops.temporal_split(df)).select("session_id", "split", "rows", "pct")


TEMPORAL_SPLIT_SQL = f"""
WITH {clean_cte(columns=['session_id', 'sample_idx', 'lap_number'])},
s AS (SELECT *, CASE WHEN lap_number = max(lap_number) OVER (PARTITION BY session_id) THEN 'test' ELSE 'train' END
  AS split FROM r)
SELECT session_id, split, count(*) AS rows, count(*) * 100e0 / sum(count(*)) OVER (PARTITION BY session_id) AS pct
FROM s GROUP BY session_id, split
"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced and boosting class weights of the section label over training rows."""
    from laptrace.operators.features import classify_section

    df = classify_section(distinct_samples(spark, data_dir, ["brake", "acceleration", "acceleration_x"]))
    return ops.class_weights(ops.temporal_split(df).filter(F.col("split") == "train"))


CLASS_WEIGHTS_SQL = f"""
WITH {clean_cte(columns=['session_id', 'sample_idx', 'lap_number', 'brake', 'acceleration', 'acceleration_x'])},
s AS (SELECT *, {SECTION} AS track_section, max(lap_number) OVER (PARTITION BY session_id) AS test_lap FROM r),
c AS (SELECT track_section, count(*) AS train_rows FROM s WHERE lap_number <> test_lap GROUP BY 1)
SELECT track_section, train_rows,
  sum(train_rows) OVER () * 1e0 / (count(*) OVER () * train_rows) AS balanced_weight,
  max(train_rows) OVER () * 1e0 / train_rows AS boost_weight
FROM c
"""


# ------------------------------------------------------------- classifiers


def _weighted(train: DataFrame, name: str) -> DataFrame:
    weight = "boost_weight" if name == "boosted" else "balanced_weight"
    return ops.with_weights(train, ops.class_weights(train), weight)


def _fit_classifier(spark: SparkSession, train: DataFrame, key: str, name: str):
    cols = ops.CLASSIFIER_FEATURES
    weighted = _weighted(train, name)
    builders = {
        "logistic": lambda: ops.logistic_pipeline(weighted, cols),
        "forest": lambda: ops.forest_classifier_pipeline(cols, ops.TREES.forest),
        "boosted": lambda: ops.boosted_classifier_pipeline(cols, ops.TREES.boosted_classifier),
    }
    return store.fitted(spark, f"classifier_{name}", key, builders[name], weighted)


def _classifier_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, str]:
    """Training rows, held-out rows and the digest of both."""
    df = ops.zero_filled(model_input(spark, data_dir), ops.CLASSIFIER_FEATURES)
    key = store.digest(df, ["session_id", "sample_idx", "split", "track_section", *ops.CLASSIFIER_FEATURES])
    return df.filter(F.col("split") == "train"), df.filter(F.col("split") == "test"), key


def classifier(spark: SparkSession, data_dir: str, name: str):
    """Fitted classifier ``name`` and the held-out rows."""
    train, test, key = _classifier_rows(spark, data_dir)
    return _fit_classifier(spark, train, key, name), test


def section_predictions(spark: SparkSession, data_dir: str, names: list[str]) -> DataFrame:
    """Held-out rows with the section that each named classifier predicts, as ``model`` and ``pred_section``.

    Each model is fitted and applied once; its predictions are stored, and all reports read them.
    """
    train, test, key = _classifier_rows(spark, data_dir)
    out = None
    for name in names:
        def build(name: str = name) -> DataFrame:
            return ops.predicted_sections(_fit_classifier(spark, train, key, name), test).select(
                F.lit(name).alias("model"), "session_id", "sample_idx", "lap_number", "position_x", "position_z",
                "track_section", "pred_section",
            )

        own = store.stored_table(spark, f"section_predictions_{name}_{ops.TREES.tag}", key, build)
        out = own if out is None else out.unionByName(own)
    return out


def _reports(predictions: DataFrame, names: list[str]) -> DataFrame:
    out = None
    for name in names:
        report = ops.per_class_report(predictions.filter(F.col("model") == name), name)
        out = report if out is None else out.unionByName(report)
    return out


def _report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return _reports(section_predictions(spark, data_dir, [name]), [name])


def section_classifier_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class quality of the multinomial logistic baseline on the held-out laps."""
    return _report(spark, data_dir, "logistic")


def section_classifier_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class quality of the random forest (200 trees, depth 15) on the held-out laps."""
    return _report(spark, data_dir, "forest")


def section_classifier_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class quality of the gradient-boosted trees (300 rounds, depth 6) on the held-out laps."""
    return _report(spark, data_dir, "boosted")


def _compared(predictions: DataFrame) -> DataFrame:
    right = (F.col("pred_section") == F.col("track_section")).cast("double")
    return ops.summarize_report(
        _reports(predictions, CLASSIFIERS), predictions.groupBy("model").agg(F.avg(right).alias("accuracy"))
    )


def classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, macro and weighted F1 of each classifier on the held-out laps, with the winner by macro F1."""
    return _compared(section_predictions(spark, data_dir, CLASSIFIERS))


def best_classifier_name(spark: SparkSession, data_dir: str) -> str:
    return classifier_comparison(spark, data_dir).filter("winner").select("model").first()[0]


def section_classifier_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the three classifiers, save the best with its preprocessing, report per-class quality."""
    predictions = section_predictions(spark, data_dir, CLASSIFIERS)
    best = _compared(predictions).filter("winner").select("model").first()[0]
    model, _ = classifier(spark, data_dir, best)
    model.write().overwrite().save(shared_dir(spark, f"models/best_{_raw_key(spark, data_dir)}/classifier"))
    return _reports(predictions, CLASSIFIERS)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All true × predicted section cells of the best classifier on held-out rows, with row percents."""
    name = best_classifier_name(spark, data_dir)
    return ops.confusion_matrix(section_predictions(spark, data_dir, [name])).select(
        F.lit(name).alias("model"), "true_section", "pred_section", "count", "pct_of_true"
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest feature importances, largest first, flagging those above their 75th percentile."""
    model, _ = classifier(spark, data_dir, "forest")
    imp = model.stages[-1].featureImportances.toArray().tolist()
    rows = spark.createDataFrame(list(zip(ops.CLASSIFIER_FEATURES, imp)), "feature string, importance double")
    p75 = rows.agg(F.percentile("importance", 0.75)).first()[0]
    w = Window.orderBy(F.col("importance").desc(), "feature")
    return rows.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "feature",
        "importance",
        (F.col("importance") > F.lit(p75)).alias("above_p75"),
    )


def classification_error_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out samples with map position, predicted section and whether it was right."""
    p = section_predictions(spark, data_dir, [best_classifier_name(spark, data_dir)])
    return p.select(
        "session_id",
        "sample_idx",
        "lap_number",
        "position_x",
        "position_z",
        "track_section",
        "pred_section",
        (F.col("pred_section") == F.col("track_section")).alias("correct"),
    )


# -------------------------------------------------------------- regressors


def _regressor_data(spark: SparkSession, data_dir: str):
    df = ops.zero_filled(model_input(spark, data_dir), ops.REGRESSOR_FEATURES).filter(F.col("delta_time_s").isNotNull())
    return df.filter(F.col("split") == "train"), df.filter(F.col("split") == "test")


def _regressor_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, str]:
    """Training rows, held-out rows and the digest of both."""
    train, test = _regressor_data(spark, data_dir)
    return train, test, store.digest(train.union(test), ["session_id", "sample_idx", "split", "delta_time_s", *ops.REGRESSOR_FEATURES])


def _fit_regressor(spark: SparkSession, train: DataFrame, key: str, name: str) -> PipelineModel:
    cols = ops.REGRESSOR_FEATURES
    builders = {
        "linear": lambda: ops.ridge_pipeline(train, cols, 0.0),
        "ridge": lambda: ops.ridge_pipeline(train, cols, 1.0),
        "forest": lambda: ops.forest_regressor_pipeline(cols, ops.TREES.forest),
        "boosted": lambda: ops.boosted_regressor_pipeline(cols, ops.TREES.boosted_regressor),
    }
    return store.fitted(spark, f"regressor_{name}", key, builders[name], train)


def regressor(spark: SparkSession, data_dir: str, name: str) -> tuple[PipelineModel, DataFrame]:
    """Fitted regressor ``name`` and the held-out rows."""
    train, test, key = _regressor_rows(spark, data_dir)
    return _fit_regressor(spark, train, key, name), test


def time_loss_predictions(spark: SparkSession, data_dir: str, names: list[str]) -> dict[str, DataFrame]:
    """Held-out rows with the time loss that each named regressor predicts.

    As with ``section_predictions``, they are stored, and all reports read them.
    """
    train, test, key = _regressor_rows(spark, data_dir)
    out = {}
    for name in names:
        def build(name: str = name) -> DataFrame:
            return _fit_regressor(spark, train, key, name).transform(test).select(
                "session_id", "sample_idx", "lap_number", "lap_dist_pct", "position_x", "position_z", "delta_time_s", "prediction"
            )

        out[name] = store.stored_table(spark, f"time_loss_predictions_{name}_{ops.TREES.tag}", key, build)
    return out


def _coefficients(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    model, _ = regressor(spark, data_dir, name)
    lr = model.stages[-1]
    rows = list(zip(ops.REGRESSOR_FEATURES, lr.coefficients.toArray().tolist())) + [("intercept", lr.intercept)]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def delta_time_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge coefficients (alpha = 1) on standardised features for time lost to the best lap."""
    return _coefficients(spark, data_dir, "ridge")


def delta_time_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinary least squares coefficients on standardised features for time lost to the best lap."""
    return _coefficients(spark, data_dir, "linear")


def _metrics(spark: SparkSession, data_dir: str, names: list[str]) -> DataFrame:
    predictions = time_loss_predictions(spark, data_dir, names)
    return reduce(DataFrame.unionByName, [ops.regression_metrics(p, name) for name, p in predictions.items()])


def delta_time_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of the random forest regressor (200 trees, depth 12, 5 rows per leaf)."""
    return _metrics(spark, data_dir, ["forest"])


def delta_time_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out loss (mean squared error) after each of the 400 boosting rounds."""
    model, test = regressor(spark, data_dir, "boosted")
    return model.stages[-1].losses(test).select("round", F.col("loss").alias("test_loss")).orderBy("round")


def delta_time_regressor_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the four regressors, save the best with its preprocessing, report held-out error and the fit."""
    metrics = _metrics(spark, data_dir, REGRESSORS)
    export_models(spark, data_dir, classifiers=False)
    train, _, key = _regressor_rows(spark, data_dir)
    fits = [ops.regression_metrics(_fit_regressor(spark, train, key, n).transform(train), n) for n in REGRESSORS]
    fit = reduce(DataFrame.unionByName, fits).select("model", F.col("rmse").alias("train_rmse"))
    return metrics.join(fit, "model").select(*metrics.columns, "train_rmse")


def regressor_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE and R² per regressor to 5 decimals, with the winner by R²."""
    m = _metrics(spark, data_dir, REGRESSORS).select(
        "model", F.round("mae", 5).alias("mae"), F.round("rmse", 5).alias("rmse"), F.round("r2", 5).alias("r2")
    )
    order = F.when(F.col("model") == "linear", 0).when(F.col("model") == "ridge", 1).when(F.col("model") == "forest", 2).otherwise(3)
    w = Window.orderBy(F.col("r2").desc_nulls_last(), order)
    return m.withColumn("winner", F.row_number().over(w) == 1)


def best_regressor_name(spark: SparkSession, data_dir: str) -> str:
    return regressor_comparison(spark, data_dir).filter("winner").select("model").first()[0]


def residual_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted time loss along the held-out laps, with the absolute residual's 95th percentile."""
    name = best_regressor_name(spark, data_dir)
    p = time_loss_predictions(spark, data_dir, [name])[name].withColumn("abs_residual", F.abs(F.col("prediction") - F.col("delta_time_s")))
    p95 = p.agg(F.percentile_approx("abs_residual", 0.95, 10000)).first()[0]
    return p.withColumn("p95_abs_residual", F.lit(p95).cast("double")).select(
        F.lit(name).alias("model"),
        "session_id",
        "sample_idx",
        "lap_number",
        "lap_dist_pct",
        "position_x",
        "position_z",
        F.col("delta_time_s").alias("actual"),
        F.col("prediction").alias("predicted"),
        "abs_residual",
        "p95_abs_residual",
    )


# ---------------------------------------------------------------- lap time


def _lap_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete laps with their driving signals, car, track, driver and weather."""
    samples = distinct_samples(spark, data_dir, RAW_FEATURE_INPUTS)
    signals = lap_summary_from_samples(samples).select("session_id", "lap_number", *[c for c in pace.SCALES + pace.SIGNALS if c != "length_m"])
    complete = lap_completeness(spark, data_dir).where("complete AND lap_time_s IS NOT NULL")
    tracks = read_table(spark, data_dir, "tracks").select("track_id", "length_m")
    manifests = latest_manifests(read_table(spark, data_dir, "sessions")).select("session_id", "started_at", *pace.CATEGORIES)
    return (
        complete.select("session_id", "lap_number", "lap_time_s")
        .join(signals, ["session_id", "lap_number"])
        .join(manifests.join(tracks, "track_id", "left"), "session_id")
    )


def lap_time_model(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """The saved lap time model, its training laps and the laps of later sessions."""
    laps = _lap_rows(spark, data_dir).withColumn("log_time", F.log(F.greatest("lap_time_s", F.lit(1e-3))))
    key = _raw_key(spark, data_dir)
    laps = store.stored_table(spark, "lap_model_rows", f"{key}_{store.digest(read_table(spark, data_dir, 'sessions'))}", lambda: laps)
    later = pace.later_sessions(laps)
    train, test = laps.join(later, "session_id", "left_anti"), laps.join(later, "session_id", "left_semi")
    return store.fitted(spark, "lap_time", store.digest(train), lambda: pace.lap_time_pipeline(train), train), train, test


def lap_time_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lap times of later sessions against those predicted from driving signals, car, track, driver and weather."""
    model, _, test = lap_time_model(spark, data_dir)
    return model.transform(test).select("session_id", "lap_number", "lap_time_s", "predicted_s")


# ----------------------------------------------------------------- export


def export_models(spark: SparkSession, data_dir: str, classifiers: bool = True, regressors: bool = True) -> DataFrame:
    """Save the winning classifier and regressor, reload them and check predictions are identical."""
    rows = []
    base = shared_dir(spark, f"models/best_{store.digest(read_samples(spark, samples_path(data_dir)), SAMPLE_COLUMNS)}")
    checks = []
    if classifiers:
        name = best_classifier_name(spark, data_dir)
        checks.append(("classifier", name, *classifier(spark, data_dir, name)))
    if regressors:
        name = best_regressor_name(spark, data_dir)
        checks.append(("regressor", name, *regressor(spark, data_dir, name)))
    for role, name, model, test in checks:
        path = f"{base}/{role}"
        model.write().overwrite().save(path)
        again = PipelineModel.load(path)
        a = model.transform(test).select("session_id", "sample_idx", F.col("prediction").alias("a"))
        b = again.transform(test).select("session_id", "sample_idx", F.col("prediction").alias("b"))
        diff = a.join(b, ["session_id", "sample_idx"]).agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("a").eqNullSafe(F.col("b"))).alias("different")
        ).first()
        rows.append((role, name, path, int(diff.rows), diff.different == 0, len(model.stages)))
    return spark.createDataFrame(
        rows, "role string, model string, path string, rows_checked long, identical boolean, stages int"
    )


def model_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the winning classifier and regressor with their preprocessing; confirm reloads predict the same."""
    return export_models(spark, data_dir)


# ------------------------------------------------------------ corner tiers


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    from laptrace.plans.corners import corner_rows

    return corner_ops.corner_profiles(corner_rows(spark, data_dir))


def corner_kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: k-means cost and silhouette for k = 2..7 on scaled corner profiles; best k flagged."""
    return clustering.kmeans_sweep(_profiles(spark, data_dir))


def _tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.cluster_corners(_profiles(spark, data_dir))


def corner_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's corner numbers grouped into Easy, Medium and Hard by k-means."""
    return _tiers(spark, data_dir).select("session_id", "corner_num", "difficulty", *clustering.TIER_FEATURES)


def corner_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean Euclidean silhouette of the corner tiers per session."""
    return _tiers(spark, data_dir).groupBy("session_id").agg(
        F.first("silhouette").alias("silhouette"), F.count(F.lit(1)).alias("corners")
    )


def tier_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature means per tier, rounded, and min-max scaled across tiers."""
    return clustering.tier_profiles(_tiers(spark, data_dir))


def difficulty_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apexes of each session's first racing lap with their corner number's tier."""
    from laptrace.operators.features import lap_distance

    df = distinct_samples(spark, data_dir, ["speed", "position_x", "position_z", "distance_traveled"])
    apexes = corner_ops.apex_positions(lap_distance(df), corner_ops.detect_corners(df))
    first = apexes.groupBy("session_id").agg(F.min("lap_number").alias("lap_number"))
    tiers = _tiers(spark, data_dir).select("session_id", "corner_num", "difficulty")
    return apexes.join(first, ["session_id", "lap_number"]).join(tiers, ["session_id", "corner_num"], "left").select(
        "session_id", "lap_number", "corner_num", "position_x", "position_z", "difficulty"
    )


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning models with their metrics, the mean tier silhouette, and each session's corners per tier."""
    none_l = F.lit(None).cast("long")
    none_s = F.lit(None).cast("string")
    clf = classifier_comparison(spark, data_dir).filter("winner").select(
        F.lit("classifier").alias("kind"), F.col("model").alias("name"), none_l.alias("session_id"),
        F.lit("macro_f1").alias("metric"), F.col("macro_f1").alias("value"), none_s.alias("detail"),
    )
    reg = regressor_comparison(spark, data_dir).filter("winner").select(
        F.lit("regressor").alias("kind"), F.col("model").alias("name"), none_l.alias("session_id"),
        F.lit("r2").alias("metric"), F.col("r2").alias("value"), none_s.alias("detail"),
    )
    tiers = _tiers(spark, data_dir)
    per_session = tiers.groupBy("session_id").agg(F.first("silhouette").alias("s"))
    sil = per_session.agg(F.avg("s").alias("value")).select(
        F.lit("clustering").alias("kind"), F.lit("kmeans").alias("name"), none_l.alias("session_id"),
        F.lit("mean_silhouette").alias("metric"), "value", none_s.alias("detail"),
    )
    members = tiers.groupBy("session_id", "difficulty").agg(
        F.count(F.lit(1)).cast("double").alias("value"),
        F.concat_ws(",", F.sort_array(F.collect_list("corner_num")).cast("array<string>")).alias("detail"),
    ).select(
        F.lit("tier").alias("kind"), F.col("difficulty").alias("name"), "session_id", F.lit("corners").alias("metric"),
        "value", "detail",
    )
    return clf.unionByName(reg).unionByName(sil).unionByName(members)
