"""One speed classifier for all monitors, for those without a usable model of their own.

A monitor's list may have any length, so the shared model reads a summary of its feature
vector: per lag, the monitor's own speed and the mean and the least of its group's speeds;
then the time of day, and whether it is a weekend.  No monitor ids go in.  Spark ML sums the
gradients over all tasks, so the training rows may be as many as the cluster can read.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jamcast.functions.speed import is_clear
from jamcast.operators.features import DEFAULT_LAGS, anchored_features, target_layout
from jamcast.operators.models import NUM_CLASSES, with_predicted_class

SHARED_MODEL = "weights array<array<double>>, intercepts array<double>, n_train long"


def summary(features: str, own: str, n_neighbors: str, ts: str, lags: int = DEFAULT_LAGS) -> Column:
    """A vector of fixed length from a feature vector of lags x n_neighbors slots; own is the monitor's place in its list."""
    parts = []
    for lag in range(lags):
        group = F.slice(features, F.lit(lag) * F.col(n_neighbors) + 1, F.col(n_neighbors))
        parts += [F.element_at(group, F.col(own) + 1), F.aggregate(group, F.lit(0.0), lambda a, x: a + x) / F.col(n_neighbors), F.array_min(group)]
    hours = F.hour(ts) + F.minute(ts) / 60.0
    for turns in (1, 2):
        parts += [50 * F.sin(hours * (turns * math.pi / 12)), 50 * F.cos(hours * (turns * math.pi / 12))]
    return F.array(*parts, F.when(F.dayofweek(ts).isin(1, 7), 50.0).otherwise(0.0))


def with_summary(vectors: DataFrame, neighbors: DataFrame, ts: str) -> DataFrame:
    """Adds `summary` to rows of monitor_id, features and a time."""
    places = neighbors.where("neighbor_id = target_id").select(F.col("target_id").alias("monitor_id"), F.col("pos").alias("own"), "n_neighbors")
    return vectors.join(places, "monitor_id").withColumn("summary", summary("features", "own", "n_neighbors", ts)).drop("own", "n_neighbors")


def fit_shared_model(samples: DataFrame, reg_param: float = 0.001, max_iter: int = 60) -> DataFrame:
    """One model row from the training rows (summary, speed_class, in_train) of all monitors; none without training rows."""
    spark = samples.sparkSession
    # The metadata tell Spark ML that there are eleven classes, even where some never occur.
    label = F.col("speed_class").cast("double").alias("label", metadata={"ml_attr": {"type": "nominal", "name": "label", "num_vals": NUM_CLASSES}})
    train = samples.where("in_train").select(array_to_vector("summary").alias("features"), label)
    n_train = train.count()
    if not n_train:
        return spark.createDataFrame([], SHARED_MODEL)
    model = LogisticRegression(family="multinomial", regParam=reg_param, maxIter=max_iter).fit(train)
    weights, intercepts = model.coefficientMatrix.toArray(), np.array(model.interceptVector.toArray())
    # Class 0 is the pivot, as in the monitors' own models.
    row = ((weights[1:] - weights[0]).tolist(), (intercepts[1:] - intercepts[0]).tolist(), n_train)
    return spark.createDataFrame([row], SHARED_MODEL)


def predict_shared(summaries: DataFrame, model: DataFrame) -> DataFrame:
    """Adds the class that the single model row chooses."""
    return with_predicted_class(summaries.join(F.broadcast(model.select("weights", "intercepts"))), "summary", "weights", "intercepts").drop("weights", "intercepts")


def evaluate_shared(samples: DataFrame, model: DataFrame, own_accuracy: DataFrame, usable: DataFrame) -> DataFrame:
    """Per monitor, the shared model's accuracy on test rows beside that of its own model.

    own_accuracy: monitor_id, accuracy; usable: monitor_id of monitors whose registered model can score.
    """
    test = ~F.col("in_train")
    counts = samples.groupBy("monitor_id").agg(F.count_if("in_train").alias("n_train"), F.count_if(test).alias("n_test"))
    right = predict_shared(samples.where(test), model).where("predicted_class = speed_class").groupBy("monitor_id").agg(F.count("*").alias("correct"))
    own = own_accuracy.select("monitor_id", F.col("accuracy").alias("own_accuracy"))
    return counts.join(right, "monitor_id", "left").join(own, "monitor_id", "left").join(usable.select("monitor_id", F.lit(False).alias("shared")), "monitor_id", "left").select(
        "monitor_id", "n_train", "n_test", F.try_divide(F.coalesce("correct", F.lit(0)), "n_test").alias("accuracy"), "own_accuracy",
        F.coalesce("shared", F.lit(True)).alias("uses_shared"))


def forecast_shared(anchors: DataFrame, neighbors: DataFrame, averages: DataFrame, model: DataFrame) -> DataFrame:
    """Class and verdict of the shared model for (monitor_id, target_ts); a monitor without a valid list counts as its own group."""
    listed = neighbors.select("target_id").distinct()
    alone = anchors.select(F.col("monitor_id").alias("target_id")).distinct().join(listed, "target_id", "left_anti").select(
        "target_id", F.col("target_id").alias("neighbor_id"), F.lit(0).alias("pos"), F.lit(1).alias("n_neighbors"))
    groups = neighbors.select("target_id", "neighbor_id", "pos", "n_neighbors").unionByName(alone)
    owners = anchors.select(F.col("monitor_id").alias("owner_id"), F.col("target_ts").alias("anchor_ts"))
    vectors = anchored_features(owners, target_layout(groups), averages).select(F.col("owner_id").alias("monitor_id"), F.col("anchor_ts").alias("target_ts"), "features")
    return predict_shared(with_summary(vectors, groups, "target_ts"), model).select(
        "monitor_id", "target_ts", "predicted_class", is_clear("predicted_class").alias("is_clear"))
