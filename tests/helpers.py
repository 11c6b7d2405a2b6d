"""Builders of small input tables for tests."""

from __future__ import annotations

import datetime as dt
import json

from jamcast import schemas

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """'2019-01-26 20:59:05' (optionally with fraction) as an aware UTC datetime."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def raw_rows(readings, topic: str = "road.speed.v1", partition: int = 0, first_offset: int = 0):
    """Raw topic records carrying timed payloads for (monitor_id, speed, event time) readings."""
    rows = []
    for i, (monitor, speed, when) in enumerate(readings):
        event = ts(when)
        payload = json.dumps(
            {"monitorId": monitor, "speed": speed, "eventTime": event.strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"},
            separators=(",", ":"),
        )
        rows.append((topic, partition, first_offset + i, monitor, payload, event))
    return rows


def raw_df(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_MESSAGES)


def links_df(spark, lists: dict[str, list]):
    rows = [(t, ids, ts("2019-01-01 00:00:00")) for t, ids in lists.items()]
    return spark.createDataFrame(rows, schemas.MONITOR_LINKS)


def buckets_df(spark, rows):
    """(monitor_id, 'yyyy-mm-dd HH:MM', speed_sum, vehicle_count) -> bucket table rows."""
    out = [(m, ts(t), s, c, ts(t).date()) for m, t, s, c in rows]
    return spark.createDataFrame(out, schemas.SPEED_BUCKETS)
