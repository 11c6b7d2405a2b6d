"""Laws of the queries whose exact output is not fixed: approximate percentiles and model fits."""

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from jamcast.operators import models as M
from jamcast.plans import features, models, reports


def test_percentiles_within_rank_error(spark, sf001):
    from jamcast.plans.ingest import readings

    pct = reports.speed_percentiles_hourly(spark, sf001)
    r = readings(spark, sf001).select("monitor_id", F.date_trunc("hour", "event_ts").alias("hour_ts"), "speed")
    checks = []
    for p, col in [(0.5, "p50_speed"), (0.85, "p85_speed")]:
        joined = r.join(pct.select("monitor_id", "hour_ts", "readings", col), ["monitor_id", "hour_ts"])
        ranks = joined.groupBy("monitor_id", "hour_ts", "readings", col).agg(
            F.count(F.when(F.col("speed") < F.col(col), 1)).alias("below"),
            F.count(F.when(F.col("speed") <= F.col(col), 1)).alias("at_or_below"),
        )
        for row in ranks.collect():
            n = row.readings
            target = math.ceil(p * n)
            lo, hi = row.below + 1, row.at_or_below
            distance = 0 if lo <= target <= hi else min(abs(target - lo), abs(target - hi))
            checks.append(distance <= 0.01 * n)
    assert checks and all(checks)


def test_fits_beat_the_zero_model_on_real_samples(spark, sf001):
    when = dt.datetime(2019, 1, 26, 21, 30, tzinfo=dt.timezone.utc)
    fitted = {r.monitor_id: r for r in models.fit_monitor_models(spark, sf001, trained_at=when).collect()}
    split = M.train_test_split(features.training_samples(spark, sf001)).where("in_train")
    rows = {}
    for r in split.collect():
        rows.setdefault(r.monitor_id, []).append((r.features, r.speed_class))
    assert set(fitted) == set(rows)
    for monitor, samples in rows.items():
        X = np.array([s[0] for s in samples])
        y = np.array([s[1] for s in samples])
        W = np.array(fitted[monitor].weights)
        b = np.array(fitted[monitor].intercepts)

        def loglik(W_, b_):
            m = np.hstack([np.zeros((len(X), 1)), X @ W_.T + b_])
            m -= m.max(axis=1, keepdims=True)
            return float((m[np.arange(len(y)), y] - np.log(np.exp(m).sum(axis=1))).sum())

        assert loglik(W, b) >= loglik(np.zeros_like(W), np.zeros_like(b)) - 1e-9
        assert fitted[monitor].model_version == f"{monitor}_20190126213000"
        assert fitted[monitor].n_train == len(samples)


def test_training_job_logs_every_trainable_target(spark, sf001):
    when = dt.datetime(2019, 1, 26, 22, 0, tzinfo=dt.timezone.utc)
    log = {r.monitor_id: r for r in models.train_and_register_models(spark, sf001, trained_at=when).collect()}
    trainable = {r.monitor_id: r for r in models.trainable_monitors(spark, sf001).collect()}
    assert set(log) == set(trainable)
    for m, r in log.items():
        assert (r.n_train, r.n_test) == (trainable[m].n_train, trainable[m].n_test)
        if r.n_test == 0:
            assert r.accuracy is None and not r.accepted
        else:
            assert 0.0 <= r.accuracy <= 1.0 and r.accepted == (r.accuracy > 0.0)


def test_training_job_rerun_replaces_its_log(spark, sf001):
    import tempfile

    root = tempfile.mkdtemp(prefix="train-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    when = dt.datetime(2019, 1, 26, 23, 0, tzinfo=dt.timezone.utc)
    first = models.train_and_register_models(spark, sf001, store_dir=root, trained_at=when).count()
    second = models.train_and_register_models(spark, sf001, store_dir=root, trained_at=when).count()
    assert first == second > 0
    assert spark.read.parquet(f"{root}/evaluations").count() == first
