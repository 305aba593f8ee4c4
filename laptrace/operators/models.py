"""Model preparation, estimators and their metrics.

Training runs in ``pyspark.ml`` pipelines.  Inputs are the per-sample feature table;
each session's highest racing lap is held out.  Standardisation uses the
training rows' mean and population standard deviation and is kept inside
each pipeline as a ``SQLTransformer``, so a saved model carries exactly the
preprocessing it was trained with.
"""

from __future__ import annotations

import math
from dataclasses import astuple, dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laptrace.operators.boosting import Boosting
from laptrace.operators.forests import Forest

SECTIONS = ["ACCELERATION", "BRAKING", "CORNER", "STRAIGHT"]


@dataclass(frozen=True)
class TreeCounts:
    """Trees of the forests and rounds of the boosted models; fewer make a quick trial run."""

    forest: int = 200
    boosted_classifier: int = 300
    boosted_regressor: int = 400

    @property
    def tag(self) -> str:
        return "-".join(map(str, astuple(self)))


TREES = TreeCounts()

# Classifier inputs: driving signals, without the three the section rule reads directly.
CLASSIFIER_FEATURES = [
    "speed_kmh", "speed_delta_kmh_s", "steer_norm", "current_engine_rpm", "gear", "understeer_index",
    "combined_slip_avg", "wheel_spin_index", "wheel_lock_flag", "roll_speed_mean", "roll_speed_std",
    "roll_throttle_mean", "roll_brake_max", "roll_lat_g_max", "g_longitudinal",
]
# Regressor inputs for time lost against the best lap.
REGRESSOR_FEATURES = [
    "speed_kmh", "speed_delta_kmh_s", "current_engine_rpm", "power_kw", "gear", "throttle_norm", "brake_norm",
    "steer_norm", "g_lateral", "g_longitudinal", "understeer_index", "combined_slip_avg", "wheel_spin_index",
    "tire_temp_avg", "tire_temp_fr_delta", "tire_temp_lr_delta", "normalized_suspension_travel_front_left",
    "normalized_suspension_travel_rear_left", "roll_speed_mean", "roll_speed_std", "roll_throttle_mean",
    "roll_brake_max", "roll_lat_g_max", "lap_dist_pct",
]


def temporal_split(df: DataFrame) -> DataFrame:
    """``split`` = 'test' on each session's highest racing lap, 'train' on the others."""
    last = df.groupBy("session_id").agg(F.max("lap_number").alias("_test_lap"))
    return (
        df.join(last, "session_id")
        .withColumn("split", F.when(F.col("lap_number") == F.col("_test_lap"), "test").otherwise("train"))
        .drop("_test_lap")
    )


def split_sizes(split: DataFrame) -> DataFrame:
    """Rows per session and split with their share of the session's racing rows."""
    c = split.groupBy("session_id", "split").agg(F.count(F.lit(1)).alias("rows"))
    return c.withColumn("pct", F.col("rows") * 100.0 / F.sum("rows").over(Window.partitionBy("session_id")))


def class_weights(train: DataFrame, label: str = "track_section") -> DataFrame:
    """Balanced weights ``n / (classes * count)`` and boosting weights ``largest / count`` per class."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("train_rows"))
    w = Window.partitionBy()
    return counts.select(
        label,
        "train_rows",
        (F.sum("train_rows").over(w) / (F.count(F.lit(1)).over(w) * F.col("train_rows"))).alias("balanced_weight"),
        (F.max("train_rows").over(w) / F.col("train_rows")).alias("boost_weight"),
    )


def with_weights(df: DataFrame, weights: DataFrame, column: str, label: str = "track_section") -> DataFrame:
    """Attach a per-class weight (the weight table has one row per class)."""
    return df.join(F.broadcast(weights.select(label, F.col(column).alias("weight"))), label, "left").fillna(
        {"weight": 1.0}
    )


def zero_filled(df: DataFrame, cols: list[str]) -> DataFrame:
    """Feature columns as doubles with missing values as 0."""
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols})


def standardizer(train: DataFrame, cols: list[str], prefix: str = "z_") -> SQLTransformer:
    """A pipeline stage applying ``(x - mean) / std`` with the training mean and population std.

    A column with zero spread is divided by 1.  The statistics come from one
    aggregate over the training rows.
    """
    row = train.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    parts = []
    for c in cols:
        m = row[f"m_{c}"] or 0.0
        s = row[f"s_{c}"] or 0.0
        s = s if s > 0 else 1.0
        parts.append(f"(`{c}` - ({m!r})) / ({s!r}) AS `{prefix}{c}`")
    return SQLTransformer(statement=f"SELECT *, {', '.join(parts)} FROM __THIS__")


def assembler(cols: list[str], prefix: str = "") -> VectorAssembler:
    return VectorAssembler(inputCols=[f"{prefix}{c}" for c in cols], outputCol="features", handleInvalid="keep")


def label_indexer(label: str = "track_section") -> StringIndexer:
    """Alphabetical class order, so index ``i`` is ``SECTIONS[i]`` whenever all classes occur."""
    return StringIndexer(inputCol=label, outputCol="label", stringOrderType="alphabetAsc", handleInvalid="keep")


def logistic_pipeline(train: DataFrame, cols: list[str], max_iter: int = 1000) -> Pipeline:
    """Multinomial logistic regression on standardised inputs with an L2 penalty of C = 1."""
    n = train.agg(F.sum("weight")).first()[0] or 1.0
    lr = LogisticRegression(
        family="multinomial", maxIter=max_iter, regParam=1.0 / n, elasticNetParam=0.0, standardization=False,
        weightCol="weight",
    )
    return Pipeline(stages=[label_indexer(), standardizer(train, cols), assembler(cols, "z_"), lr])


def forest_classifier_pipeline(cols: list[str], trees: int, depth: int = 15, seed: int = 42) -> Pipeline:
    """Each split chooses from as many signals as the square root of their number, rounded up."""
    forest = Forest(
        inputCols=cols, labelCol="label", weightCol="weight", classify=True, numTrees=trees, maxDepth=depth,
        tries=math.ceil(math.sqrt(len(cols))), seed=seed,
    )
    return Pipeline(stages=[label_indexer(), forest])


def boosted_classifier_pipeline(
    cols: list[str], rounds: int, depth: int = 6, rate: float = 0.1, seed: int = 42
) -> Pipeline:
    """Gradient-boosted trees, one per class and round; each chooses from 80 % of the signals and rows."""
    boosting = Boosting(
        inputCols=cols, labelCol="label", weightCol="weight", classify=True, numTrees=rounds, maxDepth=depth, stepSize=rate,
        rowShare=0.8, tries=max(len(cols) * 4 // 5, 1), seed=seed,
    )
    return Pipeline(stages=[label_indexer(), boosting])


def ridge_pipeline(train: DataFrame, cols: list[str], alpha: float) -> Pipeline:
    """Least squares with ``alpha * |w|^2`` (intercept free) on standardised inputs; ``alpha = 0`` is plain OLS.

    Spark's normal-equation solver scales the penalty by the label's
    population spread and averages the loss over rows, so ``regParam`` is
    ``alpha * std(y) / n`` for the same minimiser.
    """
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop("delta_time_s").alias("sy")).first()
    reg = alpha * (stats.sy or 0.0) / max(stats.n, 1)
    lr = LinearRegression(
        labelCol="delta_time_s", solver="normal", regParam=reg, elasticNetParam=0.0, standardization=False,
        fitIntercept=True,
    )
    return Pipeline(stages=[standardizer(train, cols), assembler(cols, "z_"), lr])


def forest_regressor_pipeline(cols: list[str], trees: int, depth: int = 12, seed: int = 42) -> Pipeline:
    forest = Forest(inputCols=cols, labelCol="delta_time_s", numTrees=trees, maxDepth=depth, tries=len(cols), leastRows=5, seed=seed)
    return Pipeline(stages=[forest])


def boosted_regressor_pipeline(cols: list[str], rounds: int, depth: int = 6, rate: float = 0.05, seed: int = 42) -> Pipeline:
    boosting = Boosting(
        inputCols=cols, labelCol="delta_time_s", numTrees=rounds, maxDepth=depth, stepSize=rate, rowShare=0.8,
        tries=max(len(cols) * 4 // 5, 1), leastRows=5, seed=seed,
    )
    return Pipeline(stages=[boosting])


def predicted_sections(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Model output with ``pred_section`` decoded from the label index."""
    labels = model.stages[0].labels
    decode = F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int") + 1)
    return model.transform(df).withColumn("pred_section", decode)


def per_class_report(pred: DataFrame, model_name: str, label: str = "track_section") -> DataFrame:
    """Support, precision, recall and F1 per class (0 for 0/0), from a grouped count of outcomes."""
    cells = pred.groupBy(label, "pred_section").agg(F.count(F.lit(1)).alias("n"))
    classes = pred.sparkSession.createDataFrame([(s,) for s in SECTIONS], "section string")
    tp = cells.filter(F.col(label) == F.col("pred_section")).select(F.col(label).alias("section"), F.col("n").alias("tp"))
    support = cells.groupBy(F.col(label).alias("section")).agg(F.sum("n").alias("support"))
    predicted = cells.groupBy(F.col("pred_section").alias("section")).agg(F.sum("n").alias("predicted"))
    r = classes.join(support, "section", "left").join(predicted, "section", "left").join(tp, "section", "left").fillna(0)
    precision = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(0.0)
    recall = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(0.0)
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(0.0)
    return r.select(
        F.lit(model_name).alias("model"),
        "section",
        F.col("support").cast("long").alias("support"),
        precision.alias("precision"),
        recall.alias("recall"),
        f1.alias("f1"),
    )


def summarize_report(report: DataFrame, accuracy: DataFrame) -> DataFrame:
    """Accuracy, macro F1 and weighted F1 per model, rounded to 4 decimals, with the winner by macro F1."""
    s = report.groupBy("model").agg(
        F.avg("f1").alias("macro_f1"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("weighted_f1"),
    )
    s = s.join(accuracy, "model").select(
        "model",
        F.round("accuracy", 4).alias("accuracy"),
        F.round("macro_f1", 4).alias("macro_f1"),
        F.round("weighted_f1", 4).alias("weighted_f1"),
    )
    order = Window.orderBy(F.col("macro_f1").desc(), F.col("_order"))
    return s.withColumn(
        "_order",
        F.when(F.col("model") == "logistic", 0).when(F.col("model") == "forest", 1).otherwise(2),
    ).withColumn("winner", F.row_number().over(order) == 1).drop("_order")


def confusion_matrix(pred: DataFrame, label: str = "track_section") -> DataFrame:
    """Counts of true against predicted section for every cell, with percent of the true class."""
    spark = pred.sparkSession
    grid = spark.createDataFrame([(a, b) for a in SECTIONS for b in SECTIONS], "true_section string, pred_section string")
    cells = pred.groupBy(F.col(label).alias("true_section"), "pred_section").agg(F.count(F.lit(1)).alias("count"))
    j = grid.join(cells, ["true_section", "pred_section"], "left").fillna({"count": 0})
    total = F.sum("count").over(Window.partitionBy("true_section"))
    return j.select(
        "true_section",
        "pred_section",
        F.col("count").cast("long").alias("count"),
        F.when(total > 0, F.col("count") * 100.0 / total).otherwise(0.0).alias("pct_of_true"),
    )


def regression_metrics(pred: DataFrame, name: str, label: str = "delta_time_s") -> DataFrame:
    """MAE, RMSE and R² of ``prediction`` against ``label`` in one aggregate.

    The total sum of squares is ``n * var_pop(label)``, which Spark computes
    with a numerically stable running update.
    """
    err = F.col("prediction") - F.col(label)
    n = F.count(F.lit(1))
    return pred.agg(
        n.alias("n_test"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(label) * n).alias("_sst"),
    ).select(
        F.lit(name).alias("model"),
        "n_test",
        "mae",
        "rmse",
        F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2"),
    )
