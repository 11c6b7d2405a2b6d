"""Neighbour configuration: validation, the exploded (target, neighbour, position) table
and the radius form derived from reporting monitors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jamcast.operators.buckets import bucket_averages

NULL_ENTRY = "null_entry"
REPEATED_ID = "repeated_id"
MISSING_TARGET = "missing_target"


def list_issue(ids: Column, target: Column) -> Column:
    """Why an ordered neighbour list is unusable, or null when it is valid."""
    return (
        F.when(F.exists(ids, lambda x: x.isNull()), F.lit(NULL_ENTRY))
        .when(F.size(F.array_distinct(ids)) < F.size(ids), F.lit(REPEATED_ID))
        .when(~F.coalesce(F.array_contains(ids, target), F.lit(False)), F.lit(MISSING_TARGET))
    )


def neighbor_list_issues(links: DataFrame) -> DataFrame:
    """Targets whose list holds a null, repeats an id, or leaves out the target itself."""
    return (
        links.select("target_id", "neighbor_ids", list_issue(F.col("neighbor_ids"), F.col("target_id")).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def neighbor_table(links: DataFrame) -> DataFrame:
    """(target_id, neighbor_id, pos, n_neighbors) for every entry of every valid list, order kept."""
    valid = links.where(list_issue(F.col("neighbor_ids"), F.col("target_id")).isNull())
    return valid.select(
        "target_id", F.posexplode("neighbor_ids").alias("pos", "neighbor_id"), F.size("neighbor_ids").alias("n_neighbors")
    ).select("target_id", "neighbor_id", F.col("pos").cast("int").alias("pos"), F.col("n_neighbors").cast("int"))


def valid_targets(links: DataFrame) -> DataFrame:
    """Targets whose list is valid, with the list and its length."""
    return links.where(list_issue(F.col("neighbor_ids"), F.col("target_id")).isNull()).select(
        "target_id", "neighbor_ids", F.size("neighbor_ids").cast("int").alias("n_neighbors")
    )


def radius_neighbor_table(readings: DataFrame, radius: int = 2) -> DataFrame:
    """Each reporting four-digit monitor id v >= 1 with the ids v - radius .. v + radius that are >= 1."""
    ids = readings.select("monitor_id").distinct().where(F.regexp_like(F.col("monitor_id"), F.lit(r"^[0-9]{4}\z")))
    v = F.col("monitor_id").cast("int")
    around = F.sequence(F.greatest(v - F.lit(radius), F.lit(1)), v + F.lit(radius))
    targets = ids.where(v >= 1).select(F.col("monitor_id").alias("target_id"), around.alias("_ids"))
    return targets.select(
        "target_id",
        F.posexplode("_ids").alias("pos", "_v"),
        F.size("_ids").cast("int").alias("n_neighbors"),
    ).select("target_id", F.format_string("%04d", F.col("_v")).alias("neighbor_id"), F.col("pos").cast("int"), "n_neighbors")


DAY_MINUTES = 24 * 60
_PAIR_SUMS = ["own", "neighbor", "own_squares", "neighbor_squares", "products"]
_PAIR_RANGE = ["own_low", "neighbor_low", "own_high", "neighbor_high"]


def speeds_a_minute_apart(averages: DataFrame, reach: int) -> DataFrame:
    """What a correlation needs to know of each monitor's speed and those of the monitors nearby one minute earlier.

    averages: number, minute (since 1970) and speed.  Numbers are cut into blocks of `reach`,
    and each speed goes to its own block and the two beside it.  A group is one day of at most
    three blocks, and gives one row per pair; no row is made per pair and minute.
    """
    def one_day(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        block, day = key
        numbers, row = np.unique(pdf["number"], return_inverse=True)
        speeds = np.full((len(numbers), DAY_MINUTES + 1), np.nan)  # from the last minute of the day before
        speeds[row, pdf["minute"] - day * DAY_MINUTES + 1] = pdf["speed"]
        found = []
        for number, own in zip(numbers, speeds[:, 1:]):
            near = (numbers != number) & (np.abs(numbers - number) <= reach)
            observed = ~np.isnan(own)
            if number // reach == block and near.any() and observed.any():
                x, y = own[observed], speeds[near, :-1][:, observed]
                both = ~np.isnan(y)
                known = np.where(both, y, 0.0)
                values = [both.sum(axis=1), both @ x, known.sum(axis=1), both @ (x * x), (known * known).sum(axis=1), known @ x,
                          np.where(both, x, np.inf).min(axis=1), np.where(both, y, np.inf).min(axis=1),
                          np.where(both, x, -np.inf).max(axis=1), np.where(both, y, -np.inf).max(axis=1)]
                found.append(np.column_stack([np.full(len(y), number), numbers[near], *values])[both.any(axis=1)])
        return pd.DataFrame(np.concatenate(found) if found else None, columns=columns)

    columns = ["monitor", "near", "observations", *_PAIR_SUMS, *_PAIR_RANGE]
    block, day = F.floor(F.col("number") / reach), F.floor(F.col("minute") / DAY_MINUTES)
    sent = averages.select("*", F.explode(F.sequence(block - 1, block + 1)).alias("block")).select(
        "*", F.explode(F.sequence(day, F.floor((F.col("minute") + 1) / DAY_MINUTES))).alias("day"))
    days = sent.groupBy("block", "day").applyInPandas(one_day, ", ".join(f"{c} double" for c in columns))
    return days.groupBy("monitor", "near").agg(
        *(F.sum(c).alias(c) for c in ("observations", *_PAIR_SUMS)), *((F.min if c.endswith("low") else F.max)(c).alias(c) for c in _PAIR_RANGE))


def suggest_neighbor_lists(buckets: DataFrame, places: int = 4, reach: int = 10, min_observations: int = 30) -> DataFrame:
    """The nearby monitors whose speed best foretells each monitor's own one minute later.

    Nearby means that the four-digit ids differ by at most `reach`.  Speeds are taken as
    differences from the monitor's mean, so their squares add up without loss.  Correlations
    closer than 1e-9 tie; the smaller id goes first.
    """
    averages = bucket_averages(buckets).where(F.regexp_like("monitor_id", F.lit(r"^[0-9]{4}\z")))
    usual = averages.groupBy("monitor_id").agg(F.avg("avg_speed").alias("usual"))
    differences = averages.join(F.broadcast(usual), "monitor_id").select(  # at most ten thousand ids have four digits
        F.col("monitor_id").cast("long").alias("number"), F.floor(F.unix_seconds("bucket_ts") / 60).alias("minute"), (F.col("avg_speed") - F.col("usual")).alias("speed"))

    def spread(products: str, a: str, b: str) -> Column:
        return F.col(products) - F.col(a) * F.col(b) / F.col("observations")

    varies = (F.col("own_low") < F.col("own_high")) & (F.col("neighbor_low") < F.col("neighbor_high"))
    correlation = F.try_divide(spread("products", "own", "neighbor"),
                               F.sqrt(spread("own_squares", "own", "own")) * F.sqrt(spread("neighbor_squares", "neighbor", "neighbor")))
    pairs = speeds_a_minute_apart(differences, reach).where((F.col("observations") >= min_observations) & varies).select(
        F.format_string("%04d", F.col("monitor").cast("int")).alias("monitor_id"), F.format_string("%04d", F.col("near").cast("int")).alias("neighbor_id"),
        F.col("observations").cast("long").alias("observations"), correlation.alias("correlation"))
    best_first = Window.partitionBy("monitor_id").orderBy(F.desc("correlation"), "neighbor_id")
    drop = F.coalesce(F.lag("correlation").over(best_first) - F.col("correlation") >= 1e-9, F.lit(False)).cast("int")
    ranked = pairs.withColumn("drop", drop).withColumn("tier", F.sum("drop").over(best_first.rowsBetween(Window.unboundedPreceding, 0)))
    place = F.row_number().over(Window.partitionBy("monitor_id").orderBy("tier", "neighbor_id"))
    return ranked.withColumn("place", place).where(F.col("place") <= places).select(
        "monitor_id", "place", "neighbor_id", "observations", "correlation")
