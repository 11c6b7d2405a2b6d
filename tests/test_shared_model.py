"""The shared model: counts per monitor, and forecasts for monitors without a usable model."""

from jamcast.plans import features, forecasts, models, runs


def test_shared_model_serves_monitors_without_their_own(spark, sf001, tmp_path):
    found = {r.monitor_id: r for r in runs.train_shared_model(spark, sf001, str(tmp_path)).collect()}
    split = models.train_test_split(spark, sf001).collect()
    assert {m: (r.n_train, r.n_test) for m, r in found.items()} == {
        m: tuple(sum(r.in_train == side for r in split if r.monitor_id == m) for side in (True, False)) for m in {r.monitor_id for r in split}}
    own = {r.monitor_id: r.accuracy for r in models.model_accuracy(spark, sf001).collect()}
    broken = {r.run_id for r in models.model_run_issues(spark, sf001).collect()}
    usable = {r.monitor_id for r in models.latest_models(spark, sf001).collect() if r.run_id not in broken}
    assert all((r.own_accuracy, r.uses_shared) == (own.get(m), m not in usable) for m, r in found.items())
    # Far better than one class for all.
    classes = [r.speed_class for r in features.minute_labels(spark, sf001).collect()]
    right = sum(r.accuracy * r.n_test for r in found.values() if r.n_test)
    assert right / sum(r.n_test for r in found.values()) > 1.4 * max(map(classes.count, set(classes))) / len(classes)
    left = {(r.monitor_id, r.target_ts) for r in forecasts.forecasts_now(spark, sf001).collect() if r.predicted_class is None}
    answers = spark.read.parquet(f"{tmp_path}/shared_forecasts").collect()
    assert {(r.monitor_id, r.target_ts) for r in answers} == left and len(answers) == len(left)
    assert all(0 <= r.predicted_class <= 10 and r.is_clear == (r.predicted_class >= 4) for r in answers)
