"""Per-monitor speed-class models: registry, layout checks, scoring, split, fit and evaluation.

A model is one row: the ordered neighbour list it reads, `lags`, the bucket length, the
default speed of a missing bucket and a multinomial logistic regression over 11 speed
classes with class 0 as pivot (10 weight rows and 10 intercepts).  Scoring is pure
column arithmetic on arrays, so it runs in the JVM next to the feature join; only the
fit, one small optimisation per monitor, runs in Python via applyInPandas.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from jamcast.functions.speed import speed_class
from jamcast.operators.buckets import bucket_averages
from jamcast.operators.features import forward_features

NUM_CLASSES = 11
BUCKET_SECONDS = 60
TIE_TOLERANCE = 1e-9
SPLIT_SEED = 11
TRAIN_PERCENT = 60
# A fit computes its curvature anew after this many steps, over blocks of this many samples.
CURVATURE_STEPS = 5
CURVATURE_BLOCK = 4096
# With more weights than this, inverting the curvature takes longer than plain steps.
CURVATURE_WEIGHTS = 600
# Keeps the curvature invertible where classes or features are missing.
LEAST_CURVATURE = 1e-8

BAD_NEIGHBORS = "bad_neighbors"
BAD_LAYOUT = "bad_layout"
BAD_WEIGHTS = "bad_weights"
BAD_INTERCEPTS = "bad_intercepts"


# ---------------------------------------------------------------- registry


def accepted(accuracy: Column, min_accuracy: float = 0.0) -> Column:
    """Accuracy present, not NaN and strictly above the threshold (NaN > x is true in Spark SQL)."""
    return F.coalesce(accuracy.isNotNull() & ~F.isnan(accuracy) & (accuracy > F.lit(min_accuracy)), F.lit(False))


def accuracy_gate(runs: DataFrame, min_accuracy: float = 0.0) -> DataFrame:
    return runs.select("run_id", "monitor_id", "model_version", "accuracy",
                       accepted(F.col("accuracy"), min_accuracy).alias("accepted"))


def registered_runs(runs: DataFrame, min_accuracy: float = 0.0) -> DataFrame:
    """Full model rows of each monitor's newest accepted run (ties: greatest run_id).

    One aggregate with max_by, so partial aggregation keeps one row per monitor per task.
    """
    cols = runs.columns
    ok = runs.where(accepted(F.col("accuracy"), min_accuracy))
    newest = F.max_by(F.struct(*cols), F.struct("trained_at", "run_id"))
    return ok.groupBy("monitor_id").agg(newest.alias("_r")).select(*[F.col(f"_r.{c}").alias(c) for c in cols])


def latest_models(runs: DataFrame, min_accuracy: float = 0.0) -> DataFrame:
    return registered_runs(runs, min_accuracy).select("monitor_id", "run_id", "model_version", "trained_at", "accuracy")


def run_issue(num_classes: int = NUM_CLASSES, bucket_seconds: int = BUCKET_SECONDS) -> Column:
    """Why a stored model cannot score a vector, or null when it can."""
    ids, w, b = F.col("neighbor_ids"), F.col("weights"), F.col("intercepts")
    width = F.col("lags") * F.size(ids)

    def bad_row(r: Column) -> Column:
        return r.isNull() | (F.size(r) != width) | F.exists(r, lambda x: x.isNull())

    return (
        F.when(ids.isNull() | (F.size(ids) < 1) | F.exists(ids, lambda x: x.isNull()), F.lit(BAD_NEIGHBORS))
        .when(
            F.col("lags").isNull() | (F.col("lags") < 1) | ~F.coalesce(F.col("bucket_seconds") == bucket_seconds, F.lit(False))
            | ~F.coalesce(F.col("num_classes") == num_classes, F.lit(False)),
            F.lit(BAD_LAYOUT),
        )
        .when(w.isNull() | (F.size(w) != num_classes - 1) | F.exists(w, bad_row), F.lit(BAD_WEIGHTS))
        .when(b.isNull() | (F.size(b) != num_classes - 1) | F.exists(b, lambda x: x.isNull()), F.lit(BAD_INTERCEPTS))
    )


def model_run_issues(runs: DataFrame) -> DataFrame:
    return runs.select("run_id", "monitor_id", run_issue().alias("reason")).where(F.col("reason").isNotNull())


def usable_registry(runs: DataFrame, min_accuracy: float = 0.0) -> DataFrame:
    """Registered model rows plus `usable` (the layout can score a vector), one row per monitor.

    Never cached: Spark would go on serving the cached rows after another job registered a model.
    """
    return registered_runs(runs, min_accuracy).withColumn("usable", run_issue().isNull())


def model_layout(registry: DataFrame) -> DataFrame:
    """Feature layout rows (owner_id, neighbor_id, pos, n_neighbors, lags, default_speed) of usable models."""
    return registry.where(F.col("usable")).select(
        F.col("monitor_id").alias("owner_id"),
        F.posexplode("neighbor_ids").alias("pos", "neighbor_id"),
        F.size("neighbor_ids").cast("int").alias("n_neighbors"),
        F.col("lags").cast("int").alias("lags"),
        F.col("default_speed").cast("double").alias("default_speed"),
    ).select("owner_id", "neighbor_id", F.col("pos").cast("int").alias("pos"), "n_neighbors", "lags", "default_speed")


def model_history_report(runs: DataFrame, min_accuracy: float = 0.0) -> DataFrame:
    acc = F.col("accuracy")
    summary = runs.groupBy("monitor_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(accepted(acc, min_accuracy), 1)).alias("accepted_runs"),
        F.max(F.when(acc.isNotNull() & ~F.isnan(acc), acc)).alias("best_accuracy"),
        F.max_by("model_version", F.struct("trained_at", "run_id")).alias("latest_version"),
    )
    reg = latest_models(runs, min_accuracy).select("monitor_id", F.col("model_version").alias("registered_version"))
    return summary.join(reg, "monitor_id", "left")


def stale_model_layouts(runs: DataFrame, links: DataFrame, min_accuracy: float = 0.0) -> DataFrame:
    """Registered models whose neighbour list differs from the target's current valid list."""
    from jamcast.operators.neighbors import list_issue

    reg = registered_runs(runs, min_accuracy).select("monitor_id", "model_version", F.col("neighbor_ids").alias("model_neighbors"))
    cur = links.select(
        F.col("target_id").alias("monitor_id"),
        F.col("neighbor_ids").alias("current_neighbors"),
        list_issue(F.col("neighbor_ids"), F.col("target_id")).alias("_issue"),
    )
    j = reg.join(cur, "monitor_id", "left")
    status = (
        F.when(F.col("current_neighbors").isNull(), F.lit("no_current"))
        .when(F.col("_issue").isNotNull(), F.lit("invalid_current"))
        .when(~F.coalesce(F.col("model_neighbors") == F.col("current_neighbors"), F.lit(False)), F.lit("changed"))
    )
    return j.withColumn("layout_status", status).where(F.col("layout_status").isNotNull()).select(
        "monitor_id", "model_version", "model_neighbors", "current_neighbors", "layout_status"
    )


# ---------------------------------------------------------------- scoring


def _once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once per row, however often it is used or filtered on.

    It leaves through a one-row generator, into which the optimizer copies nothing.
    """
    return df.select("*", F.inline(F.array(F.struct(value.alias(name)))))


def with_predicted_class(df: DataFrame, features: str, weights: str, intercepts: str, out: str = "predicted_class",
                         tolerance: float = TIE_TOLERANCE) -> DataFrame:
    """Add argmax over classes of [0, w_c . x + b_c]; the lowest class wins margins within tolerance."""
    dots = F.transform(
        F.col(weights),
        lambda row: F.aggregate(F.zip_with(row, F.col(features), lambda w, x: w * x), F.lit(0.0), lambda acc, y: acc + y),
    )
    margins = F.concat(F.array(F.lit(0.0)), F.zip_with(dots, F.col(intercepts), lambda d, b: d + b))
    scored = _once(_once(df, "_margins", margins), "_best", F.array_max("_margins"))
    near_best = F.transform("_margins", lambda m: m >= F.col("_best") - F.lit(tolerance))
    position = F.array_position(near_best, True)
    return _once(scored, out, F.when(position > 0, (position - 1).cast("int"))).drop("_margins", "_best")


def score_vectors(vectors: DataFrame, registry: DataFrame) -> DataFrame:
    """Attach model_version and predicted_class to (owner_id, anchor_ts, features) rows."""
    models = registry.where(F.col("usable")).select(
        F.col("monitor_id").alias("owner_id"), "model_version", "weights", "intercepts"
    )
    joined = vectors.join(models, "owner_id")
    return with_predicted_class(joined, "features", "weights", "intercepts").drop("weights", "intercepts")


def score_samples(buckets: DataFrame, runs: DataFrame, min_accuracy: float = 0.0, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Predicted and true class of every observed bucket of each monitor with a usable registered model."""
    registry = usable_registry(runs, min_accuracy)
    avgs = bucket_averages(buckets)
    owners = registry.where(F.col("usable")).select(F.col("monitor_id").alias("owner_id"))
    vectors = forward_features(avgs, model_layout(registry), owners, bucket_seconds)
    return score_vectors(vectors, registry).select(
        F.col("owner_id").alias("monitor_id"),
        F.col("anchor_ts").alias("bucket_ts"),
        "model_version",
        speed_class("label_avg").alias("speed_class"),
        "predicted_class",
    )


# ---------------------------------------------------------------- split


def split_key(monitor_id: Column, bucket_ts: Column, seed: int = SPLIT_SEED) -> Column:
    """'<seed>|<monitor_id>|<yyyyMMddHHmm>' hashed with MD5; first 8 hex digits as an unsigned integer."""
    text = F.concat(F.lit(f"{seed}|"), monitor_id, F.lit("|"), F.date_format(bucket_ts, "yyyyMMddHHmm"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def in_train(monitor_id: Column, bucket_ts: Column, seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT) -> Column:
    """Deterministic train/test membership: independent of partitioning, ordering and reruns."""
    return F.pmod(split_key(monitor_id, bucket_ts, seed), F.lit(100)) < F.lit(train_percent)


def train_test_split(samples: DataFrame, seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT) -> DataFrame:
    return samples.withColumn("in_train", in_train(F.col("monitor_id"), F.col("bucket_ts"), seed, train_percent))


def trainable_monitors(split: DataFrame) -> DataFrame:
    return (
        split.groupBy("monitor_id")
        .agg(F.count(F.when(F.col("in_train"), 1)).alias("n_train"), F.count(F.when(~F.col("in_train"), 1)).alias("n_test"))
        .where(F.col("n_train") > 0)
    )


# ---------------------------------------------------------------- fit


def _softmax_loss_grad(W: np.ndarray, Xt: np.ndarray, sums: np.ndarray, reg: float):
    """Mean negative log-likelihood of the pivot softmax, its gradient and the class probabilities.

    W has shape (k - 1, d + 1); Xt (d + 1, n) holds a sample per column, its last row is 1, or 0
    without an intercept.  sums (k - 1, d + 1) adds up the samples of each class but the pivot.
    """
    n = Xt.shape[1]
    margins = W @ Xt
    top = np.maximum(margins.max(axis=0), 0.0)
    margins -= top
    p = np.exp(margins, out=margins)
    z = p.sum(axis=0) + np.exp(-top)
    loss = ((top + np.log(z)).sum() - (W * sums).sum()) / n
    p /= z
    grad = (p @ Xt.T - sums) / n
    if reg > 0:
        loss += 0.5 * reg * float((W[:, :-1] ** 2).sum())
        grad[:, :-1] += reg * W[:, :-1]
    return loss, grad, p


def _inverse_curvature(p: np.ndarray, Xt: np.ndarray, reg: float) -> np.ndarray:
    """Inverse of the second derivatives of the loss where the class probabilities are p.

    The samples are added up in blocks, so the products take little memory however many there are.
    """
    (k, n), d = p.shape, len(Xt)
    total = np.zeros((k * d, k * d))
    for start in range(0, n, CURVATURE_BLOCK):
        x = Xt[:, start:start + CURVATURE_BLOCK]
        weighted = (p[:, None, start:start + CURVATURE_BLOCK] * x).reshape(k * d, -1)
        total -= weighted @ weighted.T
        own = weighted @ x.T
        for c in range(0, k * d, d):
            total[c:c + d, c:c + d] += own[c:c + d]
    penalty = np.full((k, d), reg + LEAST_CURVATURE)
    penalty[:, -1] = LEAST_CURVATURE
    return np.linalg.inv(total / n + np.diag(penalty.ravel()))


def fit_softmax(X: np.ndarray, y: np.ndarray, num_classes: int = NUM_CLASSES, fit_intercept: bool = False,
                reg_param: float = 0.0, max_iter: int = 100, tol: float = 1e-6, memory: int = 10):
    """Multinomial logistic regression (class 0 pivot) by L-BFGS on standardised features.

    Features are scaled by their standard deviation without centring; constant features
    get weight 0.  Starting from zero weights with a descent line search, the training
    likelihood never falls below that of the all-zero model.  The speeds of neighbours and of
    successive minutes rise and fall together, which gradients alone follow slowly.  So every
    few steps the loss's true curvature is computed, and the steps start from it, unless the
    list of neighbours is so long that this would cost more than it saves.
    Returns (weights (k-1, d), intercepts (k-1,)).
    """
    n, d = X.shape
    std = X.std(axis=0, ddof=1) if n > 1 else np.zeros(d)
    scale = np.where(std > 0, 1.0 / np.where(std > 0, std, 1.0), 0.0)
    Xt = np.vstack([(X * scale).T, np.full((1, n), float(fit_intercept))])
    sums = np.stack([Xt[:, y == c].sum(axis=1) for c in range(1, num_classes)])
    W = np.zeros((num_classes - 1, d + 1))
    f, g, p = _softmax_loss_grad(W, Xt, sums, reg_param)
    inverse, history = None, []
    for i in range(max_iter):
        if i % CURVATURE_STEPS == 0 and W.size <= CURVATURE_WEIGHTS:
            inverse, history = _inverse_curvature(p, Xt, reg_param), []
        q = g.ravel().copy()
        alphas = []
        for s, yv, rho in reversed(history):
            a = rho * float(s @ q)
            alphas.append(a)
            q -= a * yv
        if inverse is not None:
            q = inverse @ q
        elif history:
            s, yv, rho = history[-1]
            q /= rho * float(yv @ yv)
        for (s, yv, rho), a in zip(history, reversed(alphas)):
            q += (a - rho * float(yv @ q)) * s
        direction = -q.reshape(W.shape)
        slope = float((g * direction).sum())
        if slope >= 0:
            direction, slope = -g, -float((g * g).sum())
        step = 1.0
        while True:
            W_new = W + step * direction
            f_new, g_new, p = _softmax_loss_grad(W_new, Xt, sums, reg_param)
            if f_new <= f + 1e-4 * step * slope or step < 1e-10:
                break
            step *= 0.5
        if f_new > f:
            break
        s_vec, y_vec = (W_new - W).ravel(), (g_new - g).ravel()
        W, improvement, f, g = W_new, f - f_new, f_new, g_new
        curvature = float(s_vec @ y_vec)
        if curvature > 1e-12:
            history = [*history, (s_vec, y_vec, 1.0 / curvature)][-memory:]
        if improvement <= tol * max(abs(f), 1.0) or np.abs(g).max() < tol:
            break
    return W[:, :-1] * scale, W[:, -1].copy()


MODEL_FIT_SCHEMA = StructType(
    [
        StructField("monitor_id", StringType()),
        StructField("weights", ArrayType(ArrayType(DoubleType()))),
        StructField("intercepts", ArrayType(DoubleType())),
        StructField("n_train", IntegerType()),
    ]
)


def _samples(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(pdf["features"].to_list()).astype(float).reshape(len(pdf), -1), pdf["speed_class"].to_numpy(dtype=int)


def fit_models(train_rows: DataFrame, num_classes: int = NUM_CLASSES, fit_intercept: bool = False,
               reg_param: float = 0.0, max_iter: int = 100, group_cols: tuple[str, ...] = ("monitor_id",)) -> DataFrame:
    """Fit one classifier per group of (group_cols, features, speed_class) training rows, all groups in one job.

    Each group is one monitor's samples, at most one a minute: some half a million for a
    year of history, however many vehicles passed.
    """
    keys = list(group_cols)
    schema = StructType([f for f in MODEL_FIT_SCHEMA.fields if f.name != "monitor_id"])
    for k in reversed(keys):
        schema = StructType([train_rows.schema[k]] + schema.fields)

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        X, y = _samples(pdf)
        W, b = fit_softmax(X, y, num_classes, fit_intercept, reg_param, max_iter)
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update(weights=[list(map(float, r)) for r in W], intercepts=list(map(float, b)), n_train=len(pdf))
        return pd.DataFrame([row])

    # An explicit hash partitioning on the group keys: AQE would otherwise coalesce the
    # (small) training rows into a few tasks, leaving the CPU-heavy fits unparallelised.
    parts = int(train_rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = train_rows.select(*keys, "features", "speed_class").repartition(parts, *keys)
    return rows.groupBy(*keys).applyInPandas(fit_group, schema)


def fit_and_test(split: DataFrame, keys: list[str], settings: Sequence[tuple[bool, float]], num_classes: int = NUM_CLASSES) -> DataFrame:
    """Fit each group's classifier once per setting on its training rows, and count its right predictions on the others.

    split: keys, features, speed_class and in_train; settings: pairs of fit_intercept and
    reg_param.  The samples of a group are read once for all settings.  Groups without a
    training row have no model.  Returns keys, fit_intercept, reg_param, weights, intercepts,
    n_train, n_test and correct.
    """
    fields = "fit_intercept boolean, reg_param double, weights array<array<double>>, intercepts array<double>, n_train int, n_test long, correct long"
    schema = StructType([split.schema[k] for k in keys] + StructType.fromDDL(fields).fields)

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        train = pdf["in_train"].to_numpy(dtype=bool)
        rows = []
        if train.any():
            X, y = _samples(pdf)
            for fit_intercept, reg_param in settings:
                W, b = fit_softmax(X[train], y[train], num_classes, fit_intercept, reg_param)
                margins = np.hstack([np.zeros((len(X), 1)), X @ W.T + b])[~train]
                predicted = (margins >= margins.max(axis=1, keepdims=True) - TIE_TOLERANCE).argmax(axis=1)
                rows.append([*pdf[keys].iloc[0], fit_intercept, reg_param, W.tolist(), b.tolist(), int(train.sum()), len(predicted), int((predicted == y[~train]).sum())])
        return pd.DataFrame(rows, columns=schema.names)

    # As in fit_models, the fits keep their own tasks.
    parts = int(split.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return split.select(*keys, "features", "speed_class", "in_train").repartition(parts, *keys).groupBy(*keys).applyInPandas(fit_group, schema)


def evaluate(test_vectors: DataFrame, fitted: DataFrame, keys: list[str]) -> DataFrame:
    """Right predictions per fitted model on its test rows: (keys, n_test, correct)."""
    joined = test_vectors.join(fitted.select(*keys, "weights", "intercepts"), keys)
    scored = with_predicted_class(joined, "features", "weights", "intercepts")
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count(F.when(F.col("predicted_class") == F.col("speed_class"), 1)).alias("correct"),
    )


def model_accuracy(scored: DataFrame, seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT) -> DataFrame:
    """Share of right classes on each registered model's test rows (by the hash split)."""
    test = ~in_train(F.col("monitor_id"), F.col("bucket_ts"), seed, train_percent)
    return (
        scored.groupBy("monitor_id")
        .agg(
            F.first("model_version").alias("model_version"),
            F.count(F.when(test, 1)).alias("n_test"),
            F.count(F.when(test & (F.col("predicted_class") == F.col("speed_class")), 1)).alias("correct"),
        )
        .withColumn("accuracy", F.when(F.col("n_test") > 0, (F.col("correct") / F.col("n_test")).cast("double")))
    )


def model_confusion(scored: DataFrame) -> DataFrame:
    return scored.groupBy("monitor_id", "speed_class", "predicted_class").agg(
        F.first("model_version").alias("model_version"), F.count(F.lit(1)).alias("samples")
    )


def model_drift_report(registry: DataFrame, scored: DataFrame) -> DataFrame:
    """Each registered model's accuracy on minutes after its training beside its training accuracy.

    registry: rows of latest_models; scored: rows of score_samples.  Stored accuracies are
    rounded, so only a fall of more than 1e-6 asks for retraining.
    """
    trained = registry.select("monitor_id", "trained_at")
    new = scored.join(trained, "monitor_id").where(F.col("bucket_ts") > F.col("trained_at")).groupBy("monitor_id").agg(
        F.count("*").alias("new_minutes"), F.count_if(F.col("predicted_class") == F.col("speed_class")).alias("correct"))
    count = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("new_minutes", "correct")}
    compared = registry.join(new, "monitor_id", "left").withColumns(count).withColumn("recent_accuracy", F.try_divide("correct", "new_minutes"))
    return compared.select(
        "monitor_id", "model_version", F.col("accuracy").alias("training_accuracy"), "new_minutes", "correct", "recent_accuracy",
        (F.col("accuracy") - F.col("recent_accuracy") > 1e-6).alias("needs_retraining"))


def champion_models(buckets: DataFrame, runs: DataFrame, min_accuracy: float = 0.0, lookback_minutes: int = 60) -> DataFrame:
    """All usable accepted models of each monitor, scored on the same minutes; one of them is its champion.

    Minutes that any of the monitor's models may have learned from, up to lookback_minutes
    before its training, are left out for all of them.  The champion is right most often; on
    ties the latest training wins, then the greatest run_id.
    """
    candidates = runs.where(accepted(F.col("accuracy"), min_accuracy) & run_issue().isNull()).withColumn("owner_id", F.col("run_id").cast("string"))
    layout = model_layout(candidates.withColumns({"monitor_id": F.col("owner_id"), "usable": F.lit(True)}))
    vectors = forward_features(bucket_averages(buckets), layout, candidates.select("owner_id", F.col("monitor_id").alias("role_monitor")))
    trainings = candidates.groupBy("monitor_id").agg(F.collect_list("trained_at").alias("trainings"))
    models = candidates.select("owner_id", "monitor_id", "weights", "intercepts").join(trainings, "monitor_id")
    seen = F.exists("trainings", lambda t: F.col("anchor_ts").between(F.timestamp_add("MINUTE", F.lit(-lookback_minutes), t), t))
    tested = with_predicted_class(vectors.join(models, "owner_id").where(~seen), "features", "weights", "intercepts")
    right = F.count_if(F.col("predicted_class") == speed_class("label_avg"))
    counts = tested.groupBy("owner_id").agg(F.count("*").alias("minutes"), right.alias("correct"))
    best = Window.partitionBy("monitor_id").orderBy(F.desc("correct"), F.desc("trained_at"), F.desc("run_id"))
    return candidates.join(counts, "owner_id", "left").fillna(0, ["minutes", "correct"]).select(
        "run_id", "monitor_id", "model_version", "minutes", "correct", F.try_divide("correct", "minutes").alias("accuracy"),
        (F.row_number().over(best) == 1).alias("is_champion"))
