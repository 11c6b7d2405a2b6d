"""Registry, layout checks, scoring, the hash split and the per-monitor fit."""

import math

import numpy as np
from pyspark.sql import functions as F

from jamcast import schemas
from jamcast.operators import models as M

from .helpers import ts


def _run(run_id, monitor, acc, when, weights=None, intercepts=None, neighbors=None, lags=3):
    neighbors = neighbors or ["0004", "0005", "0006"]
    width = lags * len(neighbors)
    weights = weights if weights is not None else [[0.0] * width for _ in range(10)]
    intercepts = intercepts if intercepts is not None else [0.0] * 10
    version = f"{monitor}_{when.replace('-', '').replace(' ', '').replace(':', '')}"
    return (run_id, monitor, version, ts(when), neighbors, lags, 60, 60.0, 11, weights, intercepts, 30, 20, acc)


def test_gate_and_registry(spark):
    runs = spark.createDataFrame([
        _run(1, "0005", 0.8, "2019-01-24 10:00:00"),
        _run(2, "0005", 0.5, "2019-01-25 10:00:00"),
        _run(3, "0005", 0.0, "2019-01-26 10:00:00"),
        _run(4, "0015", float("nan"), "2019-01-24 10:00:00"),
        _run(5, "0015", None, "2019-01-25 10:00:00"),
    ], schemas.MODEL_RUNS)
    gate = {r.run_id: r.accepted for r in M.accuracy_gate(runs).collect()}
    assert gate == {1: True, 2: True, 3: False, 4: False, 5: False}
    reg = {r.monitor_id: r.run_id for r in M.latest_models(runs).collect()}
    assert reg == {"0005": 2}
    report = {r.monitor_id: r for r in M.model_history_report(runs).collect()}
    assert report["0005"].best_accuracy == 0.8 and report["0005"].registered_version.startswith("0005_20190125")
    assert report["0015"].best_accuracy is None and report["0015"].registered_version is None


def test_layout_issues(spark):
    runs = spark.createDataFrame([
        _run(1, "0001", 0.5, "2019-01-24 10:00:00"),
        _run(2, "0002", 0.5, "2019-01-24 10:00:00", neighbors=["0002", None]),
        _run(3, "0003", 0.5, "2019-01-24 10:00:00", lags=0),
        _run(4, "0004", 0.5, "2019-01-24 10:00:00", weights=[[0.0] * 9 for _ in range(9)]),
        _run(5, "0005", 0.5, "2019-01-24 10:00:00", weights=[[0.0] * 9] * 9 + [[0.0] * 8]),
        _run(6, "0006", 0.5, "2019-01-24 10:00:00", intercepts=[0.0] * 9),
    ], schemas.MODEL_RUNS)
    got = {r.run_id: r.reason for r in M.model_run_issues(runs).collect()}
    assert got == {2: "bad_neighbors", 3: "bad_layout", 4: "bad_weights", 5: "bad_weights", 6: "bad_intercepts"}


def test_scoring_equals_numpy(spark):
    rng = np.random.default_rng(7)
    rows = []
    for i in range(300):
        width = 6 if i % 3 else 4
        w = rng.normal(size=(10, width)).round(3).tolist()
        b = rng.normal(size=10).round(3).tolist()
        x = rng.uniform(0, 100, size=width).round(1).tolist()
        rows.append((i, x, w, b))
    rows.append((1000, [1.0] * 6, [[0.0] * 6] * 10, [0.0] * 10))  # all margins tie: class 0
    rows.append((1001, [1.0] * 6, [[0.0] * 6] * 3 + [[1.0] * 6] * 7, [0.0] * 10))  # classes 4..10 tie: class 4
    df = spark.createDataFrame(rows, "id int, x array<double>, w array<array<double>>, b array<double>")
    found = {r["id"]: r["predicted_class"] for r in M.with_predicted_class(df, "x", "w", "b").collect()}
    expected = {i: int(np.argmax([0.0, *(np.array(w) @ np.array(x) + np.array(b)).round(9)])) for i, x, w, b in rows}
    assert found == expected and found[1000] == 0 and found[1001] == 4


def test_hash_split_is_fixed(spark):
    df = spark.createDataFrame([("0005", ts("2019-01-26 21:00:00"))], "monitor_id string, bucket_ts timestamp")
    import hashlib

    expected = int(hashlib.md5(b"11|0005|201901262100").hexdigest()[:8], 16) % 100 < 60
    assert df.select(M.in_train(F.col("monitor_id"), F.col("bucket_ts")).alias("t")).first().t == expected
    assert df.repartition(3).select(M.in_train(F.col("monitor_id"), F.col("bucket_ts")).alias("t")).first().t == expected


def _log_likelihood(X, y, W, b):
    m = np.hstack([np.zeros((len(X), 1)), X @ W.T + b])
    m -= m.max(axis=1, keepdims=True)
    return float((m[np.arange(len(y)), y] - np.log(np.exp(m).sum(axis=1))).sum())


def test_fit_never_worse_than_zero_weights():
    rng = np.random.default_rng(3)
    X = rng.uniform(0, 100, size=(40, 15))
    y = np.minimum((X[:, 7] // 10).astype(int), 10)
    for intercept, reg in [(False, 0.0), (True, 0.01)]:
        W, b = M.fit_softmax(X, y, 11, intercept, reg)
        assert W.shape == (10, 15) and b.shape == (10,)
        assert _log_likelihood(X, y, W, b) >= _log_likelihood(X, y, np.zeros((10, 15)), np.zeros(10))
        assert all(math.isfinite(v) for v in W.ravel())


def test_fit_needs_few_steps_on_speeds_that_move_together():
    rng = np.random.default_rng(3)
    road = 50 + np.cumsum(rng.normal(0, 3, 900)).clip(-40, 40)
    X = road[:, None] + rng.normal(0, 2, (900, 12))
    y = np.clip((road + rng.normal(0, 8, 900)) // 10, 0, 10).astype(int)
    few, many = (M.fit_softmax(X, y, 11, True, 0.001, max_iter=steps, tol=1e-12) for steps in (25, 2000))
    assert _log_likelihood(X, y, *few) >= _log_likelihood(X, y, *many) - 1e-3 * len(y)


def test_grouped_fit_one_model_per_group(spark):
    rng = np.random.default_rng(5)
    rows = []
    for monitor in ["0003", "0004"]:
        for i in range(30):
            x = rng.uniform(10, 90, size=6).round(1).tolist()
            rows.append((monitor, x, int(min(x[2] // 10, 10))))
    train = spark.createDataFrame(rows, "monitor_id string, features array<double>, speed_class int")
    fitted = {r.monitor_id: r for r in M.fit_models(train).collect()}
    assert set(fitted) == {"0003", "0004"}
    assert all(len(r.weights) == 10 and len(r.weights[0]) == 6 and r.n_train == 30 for r in fitted.values())
    assert all(v == 0.0 for r in fitted.values() for v in r.intercepts)


def test_all_settings_are_fitted_and_tested_in_one_pass(spark):
    rng = np.random.default_rng(5)
    rows = [(m, [float(v) for v in x], int(x[0] > 50) + 3, i % 5 < 3) for m in ("0005", "0006") for i, x in enumerate(rng.uniform(20, 80, (60, 3)))]
    rows.append(("0007", [60.0, 60.0, 60.0], 6, False))
    split = spark.createDataFrame(rows, "monitor_id string, features array<double>, speed_class int, in_train boolean")
    settings = [(False, 0.0), (True, 0.1)]
    found = M.fit_and_test(split, ["monitor_id"], settings)
    assert str(found._jdf.queryExecution().executedPlan()).count("FlatMapGroupsInPandas") == 1
    got = {(r.monitor_id, r.fit_intercept, r.reg_param): (r.n_train, r.n_test, r.correct) for r in found.collect()}
    for intercept, penalty in settings:
        fitted = M.fit_models(split.where("in_train"), fit_intercept=intercept, reg_param=penalty)
        for r in M.evaluate(split.where("NOT in_train"), fitted, ["monitor_id"]).collect():
            assert got.pop((r.monitor_id, intercept, penalty)) == (36, r.n_test, r.correct)
    assert not got
