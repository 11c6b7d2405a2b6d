"""The backtest and the daily run on one monitor whose results can be worked out by hand."""

from jamcast import schemas
from jamcast.plans import runs
from tests.helpers import links_df, raw_df, raw_rows, ts


def _tables(spark, folder, readings, requests=()):
    tables = {
        "sensor_messages": raw_df(spark, raw_rows(readings)),
        "monitor_links": links_df(spark, {"0005": ["0003", "0004", "0005", "0006", "0007"]}),
        "model_runs": spark.createDataFrame([], schemas.MODEL_RUNS),
        "forecast_requests": spark.createDataFrame(list(requests), schemas.FORECAST_REQUESTS),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _in_the_forties(hour):
    """A reading a minute of 40 to 49, all of speed class 4."""
    return [("0005", 40 + m % 10, f"2019-01-26 {hour:02}:{m:02}:05") for m in range(60)]


def test_backtest_scores_each_hour_with_the_model_of_the_hour_before(spark, tmp_path):
    fast = [("0005", 85 if m < 4 else 45, f"2019-01-26 10:{m:02}:05") for m in range(10)]
    folder = _tables(spark, tmp_path, _in_the_forties(8) + _in_the_forties(9) + fast)
    found = runs.walk_forward_backtest(spark, folder).selectExpr(
        "monitor_id", "hour(train_hour)", "hour(test_hour)", "n_train", "n_test", "correct", "accuracy")
    assert sorted(map(tuple, found.collect())) == [("0005", 8, 9, 60, 60, 60, 1.0), ("0005", 9, 10, 60, 10, 6, 0.6)]


def test_daily_run_answers_only_the_days_requests(spark, tmp_path):
    requests = [(1, "0005", "2019-01-26 21:0:00"), (2, "0005", "2019-01-26 21:00:00"), (3, "0005", "2019-01-27 21:00:00")]
    folder = _tables(spark, tmp_path / "in", _in_the_forties(20), [(*r, ts("2019-01-26 20:00:00")) for r in requests])
    rows = runs.daily_forecast_run(spark, folder, "2019-01-26", "2019-01-26 21:00:00", str(tmp_path / "store")).selectExpr(
        "monitor_id", "date_format(target_ts, 'dd HH:mm') AS minute", "predicted_class").collect()
    assert [tuple(r) for r in rows] == [("0005", "26 21:00", 4)]
