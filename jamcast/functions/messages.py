"""Decoding and encoding of speed messages.

A payload is parsed once into a VARIANT, which keeps the JSON type of every field,
so "a JSON string" and "a JSON integer" are checked exactly rather than guessed from
text.  All expressions run inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jamcast.schemas import SPEED_PAYLOAD

# Rejection reasons, in the order they are tested.
NOT_JSON = "not_json"
NO_MONITOR = "no_monitor"
NO_SPEED = "no_speed"
BAD_SPEED = "bad_speed"
NEGATIVE_SPEED = "negative_speed"
VALID = "valid"
REASONS = (NOT_JSON, NO_MONITOR, NO_SPEED, BAD_SPEED, NEGATIVE_SPEED)

MAX_SPEED = 2147483647
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_INTEGER_TEXT = r"^-?[0-9]+\z"
_EVENT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z\z"
_OBJECT_START = r"^[ \t\n\r]*\{"
# The parser stops after the first JSON value, so a payload is parsed as the first element of an
# array that ends in this mark; text behind the payload's value then leaves no mark in place two.
_END = "<end of payload>"
MONITOR_FIELD, SPEED_FIELD, TIME_FIELD = (f"$[0].{f.name}" for f in SPEED_PAYLOAD.fields)

# The units' three exact message shapes.  A payload that matches in full is provably a JSON
# object whose monitorId is a non-empty string, whose speed is a digit string or a JSON integer
# without leading zeros, and whose eventTime (if any) is a string of the expected form.  It is a
# valid reading, and its fields are cut out at their names, each of which occurs once; anything
# else is parsed.  The quantifiers are possessive, so a text is read once.
_ID = r'"monitorId":"[0-9A-Za-z]++"'
_INT_SPEED = r'"speed":(?:0|[1-9][0-9]{0,8}+)'
_TIME = r'"eventTime":"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6}+)?+Z"'
_LANE = r'"lane":"[0-9A-Za-z]*+"'
OLD_SHAPE = _ID + r',"speed":"[0-9]{1,9}+"'
NEW_SHAPE = f"{_ID},{_INT_SPEED},{_LANE},{_TIME}"
NEW_SHAPE_TIME_FIRST = f"{_TIME},{_INT_SPEED},{_ID},{_LANE}"
KNOWN_SHAPE = r"^\{(?:" + "|".join((OLD_SHAPE, NEW_SHAPE, NEW_SHAPE_TIME_FIRST)) + r")\}\z"


def _materialize(df: DataFrame, keep: list[str], fields: dict[str, Column]) -> DataFrame:
    """Compute `fields` once per row behind a one-element generator.

    Filters and projections above a Generate cannot be rewritten into its input, so the
    optimizer never copies an expensive expression (the JSON parse) into every place that
    reads one of its fields.
    """
    packed = F.inline(F.array(F.struct(*[c.alias(n) for n, c in fields.items()])))
    return df.select(*keep, packed)


def _cut(text: Column, start: str, *ends: str) -> Column:
    """What follows `start`, up to the first of the ends."""
    found = F.substring_index(text, start, -1)
    for end in ends:
        found = F.substring_index(found, end, 1)
    return found


def parsed_fields(raw: DataFrame) -> DataFrame:
    """Add the parsed message fields (monitor_id, speed, event time, reason) to raw records.

    Adds: monitor_id, speed (int), payload_event_ts (null unless the payload names a valid
    eventTime) and reason (null for a valid reading, else one rejection reason).
    The payload is read once per row.
    """
    keep = list(raw.columns)
    payload, known = F.col("payload"), F.col("_known")
    shaped = _materialize(raw, keep, {"_known": F.coalesce(F.regexp_like(payload, F.lit(KNOWN_SHAPE)), F.lit(False))})
    in_array = F.concat(F.lit("["), payload, F.lit(f',"{_END}"]'))
    parsed = _materialize(shaped, [*keep, "_known"], {"_v": F.when(~known, F.try_parse_json(in_array))})
    jv = F.col("_v")
    fields = _materialize(
        parsed,
        [*keep, "_known"],
        {
            "_is_object": F.when(~known, F.coalesce(F.try_variant_get(jv, "$[1]", "string") == _END, F.lit(False))
                                 & F.coalesce(F.regexp_like(payload, F.lit(_OBJECT_START)), F.lit(False))),
            "_m_type": F.when(~known, F.schema_of_variant(F.try_variant_get(jv, MONITOR_FIELD, "variant"))),
            "_m_text": F.when(known, _cut(payload, '"monitorId":"', '"')).otherwise(F.try_variant_get(jv, MONITOR_FIELD, "string")),
            "_s_type": F.when(~known, F.schema_of_variant(F.try_variant_get(jv, SPEED_FIELD, "variant"))),
            "_s_text": F.when(known, F.btrim(_cut(payload, '"speed":', ",", "}"), F.lit('"'))).otherwise(F.try_variant_get(jv, SPEED_FIELD, "string")),
            "_t_text": F.when(known, _cut(payload, '"eventTime":"', '"')).otherwise(F.try_variant_get(jv, TIME_FIELD, "string")),
        },
    )
    s_type, t_text = F.col("_s_type"), F.col("_t_text")
    s_text = F.when(s_type.isin("STRING", *_INTEGER_TYPES), F.col("_s_text"))
    digits = F.regexp_extract(s_text, r"^-?0*([0-9]*)\z", 1)
    int_ok = F.coalesce(F.regexp_like(s_text, F.lit(_INTEGER_TEXT)), F.lit(False)) & (F.length(digits) <= 18)
    negative = F.coalesce(s_text.startswith("-"), F.lit(False)) & (digits != "")
    monitor_ok = F.coalesce((F.col("_m_type") == "STRING") & (F.length(F.col("_m_text")) > 0), F.lit(False))
    reason = (
        F.when(known, F.lit(None))
        .when(~F.col("_is_object"), F.lit(NOT_JSON))
        .when(~monitor_ok, F.lit(NO_MONITOR))
        .when(s_type.isNull() | (s_type == "VOID"), F.lit(NO_SPEED))
        .when(~int_ok, F.lit(BAD_SPEED))
        .when(negative, F.lit(NEGATIVE_SPEED))
        .when(F.length(digits) > 10, F.lit(BAD_SPEED))
        .when((digits != "") & (digits.try_cast("long") > MAX_SPEED), F.lit(BAD_SPEED))
    )
    decided = _materialize(
        fields,
        keep,
        {
            "monitor_id": F.when(known | monitor_ok, F.col("_m_text")),
            "_s_text": F.col("_s_text"),
            # Old units name no time; what was cut out for them is no timestamp.
            "payload_event_ts": F.when(known | F.regexp_like(t_text, F.lit(_EVENT_TIME)), F.try_to_timestamp(t_text)),
            "reason": reason,
        },
    )
    return decided.select(*keep, "monitor_id", F.when(F.col("reason").isNull(), F.col("_s_text").try_cast("int")).alias("speed"), "payload_event_ts", "reason")


def encode_legacy_payload(monitor_id: Column, speed: Column) -> Column:
    """The older units' message: {"monitorId":"<id>","speed":"<speed, at least 3 digits>"}.

    to_json escapes the id exactly as a JSON encoder must; the speed is zero-padded text.
    """
    return F.to_json(F.struct(monitor_id.alias("monitorId"), F.format_string("%03d", speed).alias("speed")))
