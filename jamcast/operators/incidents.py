"""Congestion that spreads along the road, grouped into incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jamcast.operators.components import connected_components
from jamcast.session import settled


def congestion_incidents(cmap: DataFrame, neighbors: DataFrame) -> DataFrame:
    """One row per maximal set of congested minutes joined through time and neighbour lists.

    Two congested minutes are joined when they are at most one minute apart and their
    monitors are equal, or one is on the other's valid list.  Minutes in a row of one
    monitor's day are one node of the graph, so its size follows the number of jams rather
    than their length, and a jam of hours adds no chain of its own.
    """
    congested = cmap.where(~F.col("is_clear")).select(
        "monitor_id", F.floor(F.unix_seconds("bucket_ts") / 60).alias("minute"), "speed_sum", "vehicle_count"
    ).withColumn("day", F.floor(F.col("minute") / 1440))
    in_day = Window.partitionBy("monitor_id", "day").orderBy("minute")
    run = Window.partitionBy("monitor_id", "day", "run")
    cells = settled(congested.withColumn("run", F.col("minute") - F.row_number().over(in_day)).withColumn(
        "node", F.struct(F.min("minute").over(run).alias("start"), "monitor_id")
    ).select("monitor_id", "minute", "node", "speed_sum", "vehicle_count"))

    pair = [F.least("target_id", "neighbor_id").alias("monitor_id"), F.greatest("target_id", "neighbor_id").alias("other_id")]
    linked = neighbors.where(F.col("target_id") != F.col("neighbor_id")).select(*pair).distinct()
    steps = F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))).alias("step")
    across = cells.join(linked, "monitor_id").select("other_id", "minute", "node", steps)
    # Within a monitor only runs that meet at midnight are still apart.
    own = cells.where(F.pmod("minute", F.lit(1440)) == 1439).select(F.col("monitor_id").alias("other_id"), "minute", "node", F.lit(1).alias("step"))
    reach = across.union(own).select(F.col("other_id").alias("monitor_id"), (F.col("minute") + F.col("step")).alias("minute"), F.col("node").alias("a"))
    edges = reach.join(cells.select("monitor_id", "minute", F.col("node").alias("b")), ["monitor_id", "minute"]).select("a", "b").distinct()

    incident = F.coalesce("component", "node").alias("incident")
    first = F.min(F.struct("minute", "monitor_id"))
    runs = cells.groupBy("node").agg(
        first.alias("first"), F.max("minute").alias("last"), F.count("*").alias("cells"),
        F.sum("vehicle_count").alias("vehicles"), F.sum("speed_sum").alias("speeds"))
    return (
        runs.join(connected_components(edges), "node", "left")
        .select("*", incident)
        .groupBy("incident")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.countDistinct("node.monitor_id").alias("monitors"),
             F.sum("cells").alias("monitor_minutes"), F.sum("vehicles").alias("vehicles"), F.sum("speeds").alias("speeds"))
        .select(F.timestamp_seconds(F.col("first.minute") * 60).alias("start_ts"), F.col("first.monitor_id").alias("first_monitor"),
                F.timestamp_seconds(F.col("last") * 60).alias("end_ts"), "monitors", "monitor_minutes", "vehicles",
                (F.col("speeds") / F.col("vehicles")).alias("avg_speed"))
    )
