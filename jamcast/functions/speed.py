"""Speed averages, speed classes and the clear-or-congested verdict."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Speed classes are 10 km/h wide, 0 to 10; class 4 (40 km/h) and above is a clear road.
CLASS_WIDTH = 10
MAX_CLASS = 10
CLEAR_FROM_CLASS = 4
# A bucket with no vehicles is read as free flow when it feeds a feature vector.
FREE_FLOW_SPEED = 60.0
# Sent by sensors in place of a speed when they fail.
ERROR_SPEED = 999


def average_speed(speed_sum: Column | str, vehicle_count: Column | str) -> Column:
    """speed_sum / vehicle_count as a double; null when the count is zero or missing."""
    return F.try_divide(F.col(speed_sum) if isinstance(speed_sum, str) else speed_sum,
                        F.col(vehicle_count) if isinstance(vehicle_count, str) else vehicle_count).cast("double")


def speed_class(avg: Column | str, width: int = CLASS_WIDTH, max_class: int = MAX_CLASS) -> Column:
    """min(floor(avg / width), max_class); null stays null (least() alone would turn it into max_class)."""
    c = F.col(avg) if isinstance(avg, str) else avg
    return F.when(c.isNotNull(), F.least(F.floor(c / F.lit(float(width))), F.lit(max_class))).cast("int")


def is_clear(cls: Column | str, threshold: int = CLEAR_FROM_CLASS) -> Column:
    """True when the class is at or above the threshold; null for a null class."""
    c = F.col(cls) if isinstance(cls, str) else cls
    return c >= F.lit(threshold)


def fill_free_flow(avg: Column, default: Column | float = FREE_FLOW_SPEED) -> Column:
    return F.coalesce(avg, default if isinstance(default, Column) else F.lit(float(default)))
