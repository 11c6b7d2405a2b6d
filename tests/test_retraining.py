"""Retraining of flagged models and the choice of model settings, on the smallest tables."""

import datetime as dt
import tempfile

from jamcast.plans import models

WHEN = dt.datetime(2019, 1, 27, tzinfo=dt.timezone.utc)


def _folder(spark, name):
    return tempfile.mkdtemp(prefix=name, dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))


def test_only_flagged_models_are_retrained(spark, sf0001):
    root = _folder(spark, "retrain-")
    rows = models.retrain_flagged_models(spark, sf0001, root, WHEN).collect()
    stale = {r.monitor_id for r in models.stale_model_layouts(spark, sf0001).collect()}
    assert stale <= {r.monitor_id for r in rows if r.reason in ("unusable", "layout")}
    assert all(r.registered == (r.new_accuracy is not None and r.new_accuracy > 0) for r in rows)
    history = spark.read.parquet(f"{root}/model_runs")
    added = {r.monitor_id for r in history.where(history.trained_at == WHEN).collect()}
    assert added == {r.monitor_id for r in rows if r.registered}
    assert {r.monitor_id for r in spark.read.parquet(f"{root}/evaluations").collect()} == {r.monitor_id for r in rows if r.n_train}


def test_the_most_accurate_setting_is_chosen_and_registered(spark, sf0001):
    root = _folder(spark, "tune-")
    tried = {}
    for r in models.tune_monitor_models(spark, sf0001, root, WHEN).collect():
        tried.setdefault(r.monitor_id, []).append(r)
    assert tried
    for rows in tried.values():
        assert len({(r.fit_intercept, r.reg_param) for r in rows}) == len(rows) == 6
        best = min(rows, key=lambda r: (-1 if r.accuracy is None else -r.accuracy, r.fit_intercept, r.reg_param))
        assert [r for r in rows if r.chosen] == [best]
    history = spark.read.parquet(f"{root}/model_runs")
    added = sorted(r.monitor_id for r in history.where(history.trained_at == WHEN).collect())
    assert added == sorted(m for m, rows in tried.items() if any(r.chosen and r.accuracy for r in rows))
