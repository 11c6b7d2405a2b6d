"""Model jobs: registry views, scoring, the hash split, per-monitor fits and the training job."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jamcast.functions.timekeys import model_version
from jamcast.operators import features as FT
from jamcast.operators import models as M
from jamcast.operators import neighbors as NB
from jamcast.plans import defaults
from jamcast.plans.features import history_samples, neighbors
from jamcast.plans.features import HISTORY_SAMPLES_SQL, TRAINING_SAMPLES_SQL
from jamcast.plans.ingest import MINUTE_BUCKETS_CTE, minute_buckets
from jamcast.plans.legacy import merge_legacy_buckets
from jamcast.session import run_folder, settled
from jamcast.sources import store
from jamcast.sources.tables import model_runs, monitor_links


def accuracy_gate(spark: SparkSession, data_dir: str, min_accuracy: float = defaults.MIN_ACCURACY) -> DataFrame:
    return M.accuracy_gate(model_runs(spark, data_dir), min_accuracy)


def latest_models(spark: SparkSession, data_dir: str, min_accuracy: float = defaults.MIN_ACCURACY) -> DataFrame:
    return M.latest_models(model_runs(spark, data_dir), min_accuracy)


def model_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.model_history_report(model_runs(spark, data_dir))


def model_run_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.model_run_issues(model_runs(spark, data_dir))


def stale_model_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.stale_model_layouts(model_runs(spark, data_dir), monitor_links(spark, data_dir))


def score_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.score_samples(minute_buckets(spark, data_dir), model_runs(spark, data_dir))


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.model_accuracy(score_samples(spark, data_dir))


def model_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.model_confusion(score_samples(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.train_test_split(history_samples(spark, data_dir)).select("monitor_id", "bucket_ts", "in_train")


def _split_training_samples(spark: SparkSession, data_dir: str, as_of: str) -> DataFrame:
    samples = FT.training_samples(minute_buckets(spark, data_dir), neighbors(spark, data_dir), as_of)
    return M.train_test_split(samples)


def trainable_monitors(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    return M.trainable_monitors(_split_training_samples(spark, data_dir, as_of))


def fit_and_evaluate(split: DataFrame, valid_lists: DataFrame, trained_at: dt.datetime, lags: int = defaults.LAGS,
                     default_speed: float = 60.0, bucket_seconds: int = 60, fit_intercept: bool = False,
                     reg_param: float = 0.0, min_accuracy: float = defaults.MIN_ACCURACY) -> tuple[DataFrame, DataFrame]:
    """Fit every trainable monitor in one job and evaluate each fit on its own test rows.

    Returns (models, evaluations).  models has the stored model-row layout plus n_test and
    accuracy; evaluations has one row per fitted model with `accepted`.
    """
    return fit_and_evaluate_stored(settled(split), valid_lists, trained_at, lags, default_speed, bucket_seconds, fit_intercept, reg_param, min_accuracy)


def fit_and_evaluate_stored(split: DataFrame, valid_lists: DataFrame, trained_at: dt.datetime, lags: int = defaults.LAGS,
                            default_speed: float = 60.0, bucket_seconds: int = 60, fit_intercept: bool = False,
                            reg_param: float = 0.0, min_accuracy: float = defaults.MIN_ACCURACY) -> tuple[DataFrame, DataFrame]:
    """fit_and_evaluate over samples that are already stored."""
    tested = settled(M.fit_and_test(split, ["monitor_id"], [(fit_intercept, reg_param)]))
    models = model_rows(tested, valid_lists, trained_at, lags, default_speed, bucket_seconds).drop("fit_intercept", "reg_param")
    return models, evaluation_rows(models, min_accuracy)


def model_rows(tested: DataFrame, valid_lists: DataFrame, trained_at: dt.datetime, lags: int = defaults.LAGS,
               default_speed: float = 60.0, bucket_seconds: int = 60) -> DataFrame:
    """Fitted models in the stored layout, with n_test, accuracy and the settings they were fitted with."""
    ts = F.lit(trained_at).cast("timestamp")
    lists = valid_lists.select(F.col("target_id").alias("monitor_id"), "neighbor_ids")
    return (
        tested.join(lists, "monitor_id", "left")
        .select(
            "monitor_id",
            model_version(F.col("monitor_id"), ts).alias("model_version"),
            ts.alias("trained_at"),
            "neighbor_ids",
            F.lit(lags).cast("int").alias("lags"),
            F.lit(bucket_seconds).cast("int").alias("bucket_seconds"),
            F.lit(float(default_speed)).alias("default_speed"),
            F.lit(M.NUM_CLASSES).cast("int").alias("num_classes"),
            "weights",
            "intercepts",
            F.col("n_train").cast("int").alias("n_train"),
            F.col("n_test").cast("int").alias("n_test"),
            F.when(F.col("n_test") > 0, (F.col("correct") / F.col("n_test")).cast("double")).alias("accuracy"),
            "fit_intercept",
            "reg_param",
        )
    )


def evaluation_rows(models: DataFrame, min_accuracy: float = defaults.MIN_ACCURACY) -> DataFrame:
    """What the evaluation log holds of each fitted model."""
    return models.select(
        "monitor_id",
        "model_version",
        "trained_at",
        F.col("n_train").cast("long").alias("n_train"),
        F.col("n_test").cast("long").alias("n_test"),
        "accuracy",
        M.accepted(F.col("accuracy"), min_accuracy).alias("accepted"),
    )


def fit_monitor_models(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF,
                       trained_at: dt.datetime | None = None, fit_intercept: bool = False,
                       reg_param: float = 0.0) -> DataFrame:
    """One fitted classifier per trainable target at as_of."""
    when = trained_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    split = _split_training_samples(spark, data_dir, as_of)
    valid = NB.valid_targets(monitor_links(spark, data_dir))
    models, _ = fit_and_evaluate(split, valid, when, fit_intercept=fit_intercept, reg_param=reg_param)
    return models.select(
        "monitor_id", "model_version", "trained_at", "neighbor_ids", "lags", "bucket_seconds",
        "default_speed", "num_classes", "weights", "intercepts", "n_train",
    )


def train_and_register(spark: SparkSession, buckets: DataFrame, links: DataFrame, history: DataFrame,
                       store_dir: str, as_of: str, trained_at: dt.datetime,
                       min_accuracy: float = defaults.MIN_ACCURACY, fit_intercept: bool = False,
                       reg_param: float = 0.0) -> DataFrame:
    """The training job.

    Builds samples for all targets at once, splits, fits, evaluates, appends every run to
    `<store>/evaluations`, appends accepted models to `<store>/model_runs` (the model
    history, which starts from `history`) and returns this run's evaluation rows.  The
    registry is latest_models over the model history, so an accepted model replaces the
    monitor's previous one and a rejected run leaves it in place.
    """
    nb = NB.neighbor_table(links)
    split = M.train_test_split(FT.training_samples(buckets, nb, as_of))
    models, evaluations = fit_and_evaluate(
        split, NB.valid_targets(links), trained_at, min_accuracy=min_accuracy,
        fit_intercept=fit_intercept, reg_param=reg_param,
    )
    return register_models(models, evaluations, history, store_dir, trained_at, min_accuracy)


def register_models(models: DataFrame, evaluations: DataFrame, history: DataFrame, store_dir: str, trained_at: dt.datetime,
                    min_accuracy: float = defaults.MIN_ACCURACY) -> DataFrame:
    """Log every run and add the accepted models to the model history; returns this run's evaluation rows."""
    spark = models.sparkSession
    runs_path = f"{store_dir}/model_runs"
    eval_path = f"{store_dir}/evaluations"
    history.write.mode("ignore").parquet(runs_path)
    # One partition per training run: re-running the same run replaces its log rows.
    run_key = F.date_format(F.lit(trained_at).cast("timestamp"), "yyyyMMddHHmmss")
    store.overwrite_partitions(evaluations.withColumn("run", run_key), eval_path, ["run"])
    accepted = models.where(M.accepted(F.col("accuracy"), min_accuracy)).withColumn(
        "run_id", F.xxhash64("model_version")
    )
    # A repeated run finds its models in the history and adds nothing.
    stored = settled(spark.read.parquet(runs_path).select("run_id"))
    store.append(accepted.join(stored, "run_id", "left_anti").select(*history.columns), runs_path)
    return (
        spark.read.parquet(eval_path)
        .where(F.col("trained_at") == F.lit(trained_at).cast("timestamp"))
        .select(*evaluations.columns)
    )


def train_and_register_models(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF,
                              store_dir: str | None = None, trained_at: dt.datetime | None = None,
                              min_accuracy: float = defaults.MIN_ACCURACY) -> DataFrame:
    when = trained_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    root = store_dir or run_folder(spark, "train")
    return train_and_register(
        spark, minute_buckets(spark, data_dir, root), monitor_links(spark, data_dir), model_runs(spark, data_dir),
        root, as_of, when, min_accuracy,
    )


def flagged_models(runs: DataFrame, links: DataFrame, scored: DataFrame) -> DataFrame:
    """Registered models to retrain: monitor_id, old_version and the first reason that applies."""
    registry = M.latest_models(runs)
    unusable = M.model_run_issues(runs).select("run_id", F.lit("unusable").alias("unusable"))
    layout = M.stale_model_layouts(runs, links).select("monitor_id", F.lit("layout").alias("layout"))
    drift = M.model_drift_report(registry, scored).where("needs_retraining").select("monitor_id", F.lit("drift").alias("drift"))
    checked = registry.join(unusable, "run_id", "left").join(layout, "monitor_id", "left").join(drift, "monitor_id", "left")
    return checked.select("monitor_id", F.col("model_version").alias("old_version"), F.coalesce("unusable", "layout", "drift").alias("reason")).where("reason IS NOT NULL")


def retrain_flagged_models(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                           trained_at: dt.datetime | None = None) -> DataFrame:
    """The maintenance job: retrain only models that are unusable, outdated or drifting, on all their history.

    A new model that passes the accuracy gate replaces the old one, even when it is less
    accurate; otherwise the old one stays.
    """
    when = trained_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    runs, links = model_runs(spark, data_dir), monitor_links(spark, data_dir)
    buckets = settled(minute_buckets(spark, data_dir, store_dir))
    scored = settled(M.score_samples(buckets, runs))
    flagged = settled(flagged_models(runs, links, scored))
    samples = FT.history_samples(buckets, NB.neighbor_table(links)).join(flagged.select("monitor_id"), "monitor_id", "left_semi")
    split = settled(M.train_test_split(samples))
    models, evaluations = fit_and_evaluate_stored(split, NB.valid_targets(links), when)
    logged = register_models(models, evaluations, runs, store_dir or run_folder(spark, "retrain"), when)
    counts = split.groupBy("monitor_id").agg(F.count_if("in_train").alias("n_train"), F.count_if(~F.col("in_train")).alias("n_test"))
    old = M.model_accuracy(scored).select("monitor_id", F.col("accuracy").alias("old_accuracy"))
    new = logged.select("monitor_id", F.col("accuracy").alias("new_accuracy"), "accepted")
    return flagged.join(counts, "monitor_id", "left").join(old, "monitor_id", "left").join(new, "monitor_id", "left").select(
        "monitor_id", "old_version", "reason", F.coalesce("n_train", F.lit(0)).alias("n_train"), F.coalesce("n_test", F.lit(0)).alias("n_test"),
        "old_accuracy", "new_accuracy", F.coalesce("accepted", F.lit(False)).alias("registered"))


def tune_monitor_models(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                        trained_at: dt.datetime | None = None) -> DataFrame:
    """Fit every target with each setting on its stored history, and register the most accurate model.

    Ties go to models without an intercept, then to the weaker penalty.
    """
    when = trained_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    root, links = store_dir or run_folder(spark, "tune"), monitor_links(spark, data_dir)
    history = merge_legacy_buckets(spark, data_dir, root)
    split = M.train_test_split(FT.history_samples(history, NB.neighbor_table(links)))
    settings = list(itertools.product((False, True), (0.0, 0.01, 0.1)))
    tried = model_rows(M.fit_and_test(split, ["monitor_id"], settings), NB.valid_targets(links), when)
    best_first = Window.partitionBy("monitor_id").orderBy(F.desc_nulls_last("accuracy"), "fit_intercept", "reg_param")
    ranked = settled(tried.withColumn("chosen", F.row_number().over(best_first) == 1))
    chosen = ranked.where("chosen").drop("fit_intercept", "reg_param", "chosen")
    register_models(chosen, evaluation_rows(chosen), model_runs(spark, data_dir), root, when)
    return ranked.select("monitor_id", "fit_intercept", "reg_param", F.col("n_train").cast("long"), F.col("n_test").cast("long"), "accuracy", "chosen")


def select_champion_models(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Compare all accepted models of each monitor on the same minutes.

    The best ones are stored as model rows in `<store>/champions`, which prediction can read
    in place of the model history to roll a worse newer model back.
    """
    root, runs = store_dir or run_folder(spark, "champions"), model_runs(spark, data_dir)
    compared = settled(M.champion_models(minute_buckets(spark, data_dir, root), runs))
    runs.join(compared.where("is_champion").select("run_id"), "run_id", "left_semi").write.mode("overwrite").parquet(f"{root}/champions")
    return compared


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Model runs with acceptance (min_accuracy 0.0) and layout issue; registry = newest accepted run.
REGISTRY_CTE = r""",
runs_checked AS (
  SELECT *,
    coalesce(accuracy IS NOT NULL AND NOT isnan(accuracy) AND accuracy > 0.0, false) AS accepted,
    CASE
      WHEN len(neighbor_ids) < 1 OR len(list_filter(neighbor_ids, lambda x: x IS NULL)) > 0 THEN 'bad_neighbors'
      WHEN lags IS NULL OR lags < 1 OR bucket_seconds IS DISTINCT FROM 60 OR num_classes IS DISTINCT FROM 11 THEN 'bad_layout'
      WHEN len(weights) <> 10
        OR len(list_filter(weights, lambda r: r IS NULL OR len(r) <> lags * len(neighbor_ids)
                                     OR len(list_filter(r, lambda x: x IS NULL)) > 0)) > 0 THEN 'bad_weights'
      WHEN len(intercepts) <> 10 OR len(list_filter(intercepts, lambda x: x IS NULL)) > 0 THEN 'bad_intercepts'
    END AS issue
  FROM model_runs
),
registry AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY monitor_id ORDER BY trained_at DESC, run_id DESC) AS rk
    FROM runs_checked WHERE accepted
  ) WHERE rk = 1
)"""


def scored_sql(anchors: str) -> str:
    """CTEs scoring every row of `anchors` (monitor_id, bucket_utc) with its usable registered model.

    Needs `cmap` (monitor_id, bucket_utc, avg_speed, ...) and `registry`; defines `scored`
    (monitor_id, bucket_utc, model_version, predicted_class).
    """
    return rf""",
mslots AS (
  SELECT monitor_id, unnest(neighbor_ids) AS neighbor_id, unnest(range(len(neighbor_ids))) AS pos,
    len(neighbor_ids) AS n, lags, default_speed
  FROM registry WHERE issue IS NULL
),
aslots AS (
  SELECT a.monitor_id, a.bucket_utc, m.neighbor_id, m.pos, m.n, m.lags, m.default_speed,
    unnest(range(1, m.lags + 1)) AS k
  FROM {anchors} a JOIN mslots m ON m.monitor_id = a.monitor_id
),
afilled AS (
  SELECT s.*, coalesce(c.avg_speed, s.default_speed) AS v, (s.lags - s.k) * s.n + s.pos AS slot
  FROM aslots s LEFT JOIN cmap c ON c.monitor_id = s.neighbor_id AND c.bucket_utc = s.bucket_utc - INTERVAL (s.k) MINUTE
),
vectors AS (
  SELECT monitor_id, bucket_utc, list(v ORDER BY slot) AS x FROM afilled GROUP BY monitor_id, bucket_utc
),
margins AS (
  SELECT v.monitor_id, v.bucket_utc, r.model_version,
    list_concat([0.0], list_transform(range(1, 11), lambda c: list_inner_product(r.weights[c], v.x) + r.intercepts[c])) AS m
  FROM vectors v JOIN registry r ON r.monitor_id = v.monitor_id
),
scored AS (
  SELECT monitor_id, bucket_utc, model_version,
    CAST(list_position(list_transform(m, lambda z: z >= list_max(m) - 1e-9), true) - 1 AS INTEGER) AS predicted_class
  FROM margins
)"""


ACCURACY_GATE_SQL = "WITH x AS (SELECT 1)" + REGISTRY_CTE + r"""
SELECT run_id, monitor_id, model_version, accuracy, accepted FROM runs_checked"""

LATEST_MODELS_SQL = "WITH x AS (SELECT 1)" + REGISTRY_CTE + r"""
SELECT monitor_id, run_id, model_version, trained_at, accuracy FROM registry"""

MODEL_RUN_ISSUES_SQL = "WITH x AS (SELECT 1)" + REGISTRY_CTE + r"""
SELECT run_id, monitor_id, issue AS reason FROM runs_checked WHERE issue IS NOT NULL"""

MODEL_HISTORY_REPORT_SQL = "WITH x AS (SELECT 1)" + REGISTRY_CTE + r""",
summary AS (
  SELECT monitor_id, count(*) AS runs, count(*) FILTER (WHERE accepted) AS accepted_runs,
    max(accuracy) FILTER (WHERE accuracy IS NOT NULL AND NOT isnan(accuracy)) AS best_accuracy,
    arg_max(model_version, (trained_at, run_id)) AS latest_version
  FROM runs_checked GROUP BY monitor_id
)
SELECT s.*, r.model_version AS registered_version FROM summary s LEFT JOIN registry r USING (monitor_id)"""

STALE_MODEL_LAYOUTS_SQL = "WITH x AS (SELECT 1)" + REGISTRY_CTE + r""",
cur AS (
  SELECT target_id, neighbor_ids,
    len(list_filter(neighbor_ids, lambda x: x IS NULL)) = 0 AND len(list_distinct(neighbor_ids)) = len(neighbor_ids)
      AND list_contains(neighbor_ids, target_id) AS valid
  FROM monitor_links
),
j AS (
  SELECT r.monitor_id, r.model_version, r.neighbor_ids AS model_neighbors, c.neighbor_ids AS current_neighbors,
    CASE WHEN c.target_id IS NULL THEN 'no_current' WHEN NOT c.valid THEN 'invalid_current'
         WHEN r.neighbor_ids IS DISTINCT FROM c.neighbor_ids THEN 'changed' END AS layout_status
  FROM registry r LEFT JOIN cur c ON c.target_id = r.monitor_id
)
SELECT * FROM j WHERE layout_status IS NOT NULL"""

SCORE_SAMPLES_CTE = MINUTE_BUCKETS_CTE + REGISTRY_CTE + r""",
anchors AS (
  SELECT c.monitor_id, c.bucket_utc, c.speed_class FROM cmap c
  JOIN registry r ON r.monitor_id = c.monitor_id WHERE r.issue IS NULL
)""" + scored_sql("anchors") + r""",
score_rows AS (
  SELECT s.monitor_id, s.bucket_utc, s.model_version, a.speed_class, s.predicted_class,
    (('0x' || left(md5('11|' || s.monitor_id || '|' || strftime(s.bucket_utc, '%Y%m%d%H%M')), 8))::UBIGINT % 100) < 60 AS in_train
  FROM scored s JOIN anchors a USING (monitor_id, bucket_utc)
)"""

SCORE_SAMPLES_SQL = "WITH" + SCORE_SAMPLES_CTE + r"""
SELECT monitor_id, timezone('UTC', bucket_utc) AS bucket_ts, model_version, speed_class, predicted_class FROM score_rows"""

MODEL_ACCURACY_SQL = "WITH" + SCORE_SAMPLES_CTE + r"""
SELECT monitor_id, any_value(model_version) AS model_version, count(*) FILTER (WHERE NOT in_train) AS n_test,
  count(*) FILTER (WHERE NOT in_train AND predicted_class = speed_class) AS correct,
  CASE WHEN count(*) FILTER (WHERE NOT in_train) > 0
       THEN count(*) FILTER (WHERE NOT in_train AND predicted_class = speed_class) / count(*) FILTER (WHERE NOT in_train) END AS accuracy
FROM score_rows GROUP BY monitor_id"""

MODEL_CONFUSION_SQL = "WITH" + SCORE_SAMPLES_CTE + r"""
SELECT monitor_id, speed_class, predicted_class, any_value(model_version) AS model_version, count(*) AS samples
FROM score_rows GROUP BY monitor_id, speed_class, predicted_class"""

_SPLIT = r"""(('0x' || left(md5('11|' || monitor_id || '|' || strftime(timezone('UTC', bucket_ts), '%Y%m%d%H%M')), 8))::UBIGINT % 100) < 60"""

TRAIN_TEST_SPLIT_SQL = "SELECT monitor_id, bucket_ts, " + _SPLIT + " AS in_train FROM (" + HISTORY_SAMPLES_SQL + ")"

TRAINABLE_MONITORS_SQL = r"""
SELECT monitor_id, count(*) FILTER (WHERE in_train) AS n_train, count(*) FILTER (WHERE NOT in_train) AS n_test
FROM (SELECT monitor_id, """ + _SPLIT + " AS in_train FROM (" + TRAINING_SAMPLES_SQL + r"""))
GROUP BY monitor_id HAVING count(*) FILTER (WHERE in_train) > 0"""

SELECT_CHAMPION_MODELS_SQL = "WITH" + MINUTE_BUCKETS_CTE + REGISTRY_CTE + r""",
candidates AS (SELECT * FROM runs_checked WHERE accepted AND issue IS NULL),
tests AS (
  SELECT c.monitor_id, c.bucket_utc, c.speed_class FROM cmap c
  WHERE NOT EXISTS (SELECT 1 FROM candidates r WHERE r.monitor_id = c.monitor_id
    AND c.bucket_utc BETWEEN timezone('UTC', r.trained_at) - INTERVAL 60 MINUTE AND timezone('UTC', r.trained_at))
),
places AS (
  SELECT run_id, monitor_id, lags, default_speed, len(neighbor_ids) AS n, unnest(neighbor_ids) AS neighbor_id, unnest(range(len(neighbor_ids))) AS pos
  FROM candidates
),
lookups AS (SELECT p.*, t.bucket_utc, unnest(range(1, p.lags + 1)) AS k FROM places p JOIN tests t USING (monitor_id)),
run_vectors AS (
  SELECT l.run_id, l.bucket_utc, list(coalesce(c.avg_speed, l.default_speed) ORDER BY (l.lags - l.k) * l.n + l.pos) AS x
  FROM lookups l LEFT JOIN cmap c ON c.monitor_id = l.neighbor_id AND c.bucket_utc = l.bucket_utc - INTERVAL (l.k) MINUTE
  GROUP BY ALL
),
run_margins AS (
  SELECT r.run_id, r.monitor_id, v.bucket_utc,
    list_concat([0.0], list_transform(range(1, 11), lambda c: list_inner_product(r.weights[c], v.x) + r.intercepts[c])) AS m
  FROM run_vectors v JOIN candidates r USING (run_id)
),
counts AS (
  SELECT run_id, count(*) AS minutes,
    count(*) FILTER (WHERE list_position(list_transform(m, lambda z: z >= list_max(m) - 1e-9), true) - 1 = t.speed_class) AS correct
  FROM run_margins JOIN tests t USING (monitor_id, bucket_utc) GROUP BY run_id
)
SELECT run_id, monitor_id, model_version, coalesce(minutes, 0) AS minutes, coalesce(correct, 0) AS correct, correct / minutes AS accuracy,
  row_number() OVER (PARTITION BY monitor_id ORDER BY coalesce(correct, 0) DESC, trained_at DESC, run_id DESC) = 1 AS is_champion
FROM candidates LEFT JOIN counts USING (run_id)"""
