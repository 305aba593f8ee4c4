"""Model preparation against SQL, estimators against closed forms, metrics against pandas."""

from __future__ import annotations

import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from laptrace.operators import models as ops
from laptrace.plans import models as jobs
from tests.conftest import assert_frames_match, run_sql


def test_temporal_split_matches_sql(spark, data_dir):
    assert_frames_match(jobs.temporal_split(spark, data_dir), run_sql(data_dir, jobs.TEMPORAL_SPLIT_SQL),
                        ["session_id", "split"])


def test_class_weights_match_sql(spark, data_dir):
    assert_frames_match(jobs.class_weights(spark, data_dir), run_sql(data_dir, jobs.CLASS_WEIGHTS_SQL), ["track_section"])


def _standardized_train(spark, sf_dir):
    train, _ = jobs._regressor_data(spark, sf_dir)
    pdf = train.select("delta_time_s", *ops.REGRESSOR_FEATURES).toPandas()
    x = pdf[ops.REGRESSOR_FEATURES].to_numpy(float)
    sd = x.std(axis=0)
    sd[sd == 0] = 1
    z = (x - x.mean(axis=0)) / sd
    return z, pdf.delta_time_s.to_numpy(float)


@pytest.mark.parametrize("alpha,job", [(1.0, jobs.delta_time_ridge), (0.0, jobs.delta_time_linear)])
def test_ridge_and_ols_match_closed_form(spark, sf_dir, alpha, job):
    z, y = _standardized_train(spark, sf_dir)
    zc, yc = z - z.mean(axis=0), y - y.mean()
    if alpha > 0:
        w = np.linalg.solve(zc.T @ zc + alpha * np.eye(z.shape[1]), zc.T @ yc)
    else:
        w = np.linalg.lstsq(zc, yc, rcond=None)[0]
    b = y.mean() - z.mean(axis=0) @ w
    got = {r.feature: r.coefficient for r in job(spark, sf_dir).collect()}
    pred_spark = z @ np.array([got[f] for f in ops.REGRESSOR_FEATURES]) + got["intercept"]
    pred_exact = z @ w + b
    assert np.allclose(pred_spark, pred_exact, rtol=1e-6, atol=1e-6 * np.abs(pred_exact).max())


def test_regression_metrics_match_numpy(spark):
    # Made-up predictions for the test.
    rng = np.random.default_rng(1)
    y = rng.normal(size=200)
    p = y + rng.normal(scale=0.3, size=200)
    df = spark.createDataFrame(pd.DataFrame({"delta_time_s": y, "prediction": p}))
    r = ops.regression_metrics(df, "m").first()
    assert r.mae == pytest.approx(np.abs(p - y).mean())
    assert r.rmse == pytest.approx(np.sqrt(((p - y) ** 2).mean()))
    assert r.r2 == pytest.approx(1 - ((p - y) ** 2).sum() / ((y - y.mean()) ** 2).sum())


def test_report_and_confusion_on_rule_made_predictions(spark):
    # Made-up labels and predictions for the test; CORNER is never predicted.
    pairs = [("BRAKING", "BRAKING")] * 5 + [("CORNER", "STRAIGHT")] * 3 + [("STRAIGHT", "STRAIGHT")] * 4 + [
        ("ACCELERATION", "BRAKING")
    ] * 2
    df = spark.createDataFrame(pairs, "track_section string, pred_section string")
    rep = {r.section: r for r in ops.per_class_report(df, "rule").collect()}
    assert rep["CORNER"].precision == 0 and rep["CORNER"].recall == 0 and rep["CORNER"].f1 == 0
    assert rep["BRAKING"].precision == pytest.approx(5 / 7) and rep["BRAKING"].recall == 1
    assert rep["STRAIGHT"].support == 4 and rep["STRAIGHT"].precision == pytest.approx(4 / 7)
    cm = ops.confusion_matrix(df).collect()
    assert len(cm) == 16
    cells = {(r.true_section, r.pred_section): (r["count"], r.pct_of_true) for r in cm}
    assert cells[("CORNER", "STRAIGHT")] == (3, 100.0)
    assert cells[("CORNER", "CORNER")] == (0, 0.0)


@pytest.fixture
def few_trees(monkeypatch):
    monkeypatch.setattr(ops, "TREES", ops.TreeCounts(10, 4, 8))


def _f1(true, pred, section):
    hit = ((true == section) & (pred == section)).sum()
    return 2 * hit / max((true == section).sum() + (pred == section).sum(), 1)


def test_classifier_reports_follow_from_the_predictions(spark, sf_dir, few_trees):
    p = jobs.section_predictions(spark, sf_dir, jobs.CLASSIFIERS).toPandas()
    train, _, _ = jobs._classifier_rows(spark, sf_dir)
    majority = train.groupBy("track_section").count().orderBy(F.desc("count")).first()[0]
    macro, weighted, accuracy = {}, {}, {}
    for name, own in p.groupby("model"):
        f1 = {s: _f1(own.track_section, own.pred_section, s) for s in ops.SECTIONS}
        share = own.track_section.value_counts(normalize=True)
        macro[name], weighted[name] = np.mean(list(f1.values())), sum(f1[s] * share.get(s, 0) for s in ops.SECTIONS)
        accuracy[name] = (own.track_section == own.pred_section).mean()
        assert macro[name] > np.mean([_f1(own.track_section, pd.Series(majority, own.index), s) for s in ops.SECTIONS])
    best = max(jobs.CLASSIFIERS, key=lambda n: round(macro[n], 4))
    for r in jobs.classifier_comparison(spark, sf_dir).collect():
        assert (r.accuracy, r.macro_f1, r.weighted_f1) == pytest.approx((accuracy[r.model], macro[r.model], weighted[r.model]), abs=5.1e-5)
        assert r.winner == (r.model == best)
    report = jobs.section_classifier_training(spark, sf_dir).toPandas()
    assert len(report) == 12 and report.groupby("model").f1.mean().to_dict() == pytest.approx(macro)
    errors = jobs.classification_error_map(spark, sf_dir).toPandas()
    assert len(errors) == (p.model == best).sum() and errors.correct.mean() == pytest.approx(accuracy[best])
    importance = jobs.feature_importance(spark, sf_dir).toPandas()
    assert importance.importance.sum() == pytest.approx(1) and importance["rank"].tolist() == list(range(1, 16))
    assert (importance.above_p75 == (importance.importance > np.percentile(importance.importance, 75))).all()


def test_regressor_reports_follow_from_the_predictions(spark, sf_dir, few_trees):
    metrics = {r.model: r for r in jobs.delta_time_regressor_training(spark, sf_dir).collect()}
    assert set(metrics) == set(jobs.REGRESSORS)
    for name in jobs.REGRESSORS:
        model, test = jobs.regressor(spark, sf_dir, name)
        train, _ = jobs._regressor_data(spark, sf_dir)
        y, p = model.transform(test).select("delta_time_s", "prediction").toPandas().to_numpy(float).T
        t, q = model.transform(train).select("delta_time_s", "prediction").toPandas().to_numpy(float).T
        want = (len(y), np.abs(p - y).mean(), np.sqrt(((p - y) ** 2).mean()), 1 - ((p - y) ** 2).sum() / ((y - y.mean()) ** 2).sum())
        assert tuple(metrics[name])[1:] == pytest.approx((*want, np.sqrt(((q - t) ** 2).mean())))
        assert metrics[name].train_rmse < t.std()
    ranked = jobs.regressor_comparison(spark, sf_dir).toPandas().set_index("model")
    best = ranked.r2.idxmax()
    assert ranked.winner[best] and ranked.winner.sum() == 1 and ranked.rmse[best] == pytest.approx(metrics[best].rmse, abs=5.1e-6)
    trace = jobs.residual_trace(spark, sf_dir).toPandas()
    assert np.allclose(trace.abs_residual, (trace.actual - trace.predicted).abs())
    assert trace.p95_abs_residual.nunique() == 1 and (trace.abs_residual <= trace.p95_abs_residual).mean() == pytest.approx(0.95, abs=0.01)
    rounds = jobs.delta_time_boosted(spark, sf_dir).toPandas()
    assert rounds["round"].tolist() == list(range(1, 9)) and rounds.test_loss.iloc[-1] == pytest.approx(metrics["boosted"].rmse ** 2)
    assert all(r.identical for r in jobs.model_export(spark, sf_dir).collect())


def test_lap_time_model_beats_the_mean_on_later_sessions(spark, data_dir):
    model, train, test = jobs.lap_time_model(spark, data_dir)
    p = jobs.lap_time_prediction(spark, data_dir).toPandas()
    mean = train.agg(F.avg("lap_time_s")).first()[0]
    assert p.predicted_s.notna().all() and len(p) == test.count()
    assert ((p.predicted_s - p.lap_time_s) ** 2).mean() < 0.25 * ((mean - p.lap_time_s) ** 2).mean()
    dates = train.select("session_id", "started_at").distinct().toPandas(), test.select("session_id", "started_at").distinct().toPandas()
    assert dates[0].started_at.max() <= dates[1].started_at.min() and len(dates[1]) == (len(dates[0]) + len(dates[1])) // 5
    path = tempfile.mkdtemp(prefix="laptrace-test-model-") + "/model"
    model.save(path)
    again = PipelineModel.load(path).transform(test).select("session_id", "lap_number", "predicted_s").toPandas()
    assert again.sort_values(["session_id", "lap_number"]).predicted_s.tolist() == p.sort_values(["session_id", "lap_number"]).predicted_s.tolist()


def test_regressor_reports_share_stored_predictions(spark, sf_dir, monkeypatch):
    monkeypatch.setattr(ops, "TREES", ops.TreeCounts(3, 2, 2))
    ranked = jobs.regressor_comparison(spark, sf_dir).toPandas()
    monkeypatch.setattr(jobs.store, "fitted", lambda *_: pytest.fail("a stored prediction needs no model"))
    assert jobs.regressor_comparison(spark, sf_dir).toPandas().equals(ranked)
    trace = jobs.residual_trace(spark, sf_dir).toPandas()
    assert trace.abs_residual.mean() == pytest.approx(ranked.set_index("model").mae[trace.model[0]], abs=5.1e-6)
