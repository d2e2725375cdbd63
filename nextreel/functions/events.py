"""Strict parsing of JSON feedback events using only built-in Spark expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from nextreel.functions.binding import let
from nextreel.functions.clock import (
    DATE_TIME_PATTERN,
    OFFSET_HOURS_PATTERN,
    parse_instant,
)

EVENT_FIELDS = ("event_id", "user_id", "item_id", "ts", "weight")

# Every JSON string, including field names, is prefixed with this marker before parsing. All values
# can then be read as strings, which never fails, while 7 remains distinguishable from "7".
_STRING_MARKER = "s"
_STRING_TOKEN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_FIELD_TYPES = ", ".join(f"{_STRING_MARKER}{name}: STRING" for name in EVENT_FIELDS)
_ENVELOPE_SCHEMA = (
    f"items ARRAY<STRUCT<{_FIELD_TYPES}, seal: STRING>>, _corrupt_record STRING"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
}
_ZONED_TIME_PATTERN = rf"\A{DATE_TIME_PATTERN}(?:\.[0-9]{{1,6}})?(?:Z|{OFFSET_HOURS_PATTERN}:[0-5][0-9])\z"


def parse_json_object(payload: Column) -> Column:
    """Parse ``payload`` into a struct of raw ``EVENT_FIELDS``; null unless it is one JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the payload
    is wrapped in an array and followed by a sentinel (``seal``) holding its checksum, which the
    payload cannot forge. The sentinel must be parsed as the second element.
    """
    marked_payload = F.regexp_replace(payload, _STRING_TOKEN, f'"{_STRING_MARKER}$1')
    checksum = F.xxhash64(payload).cast("string")
    envelope_json = F.concat(
        F.lit('{"items":['),
        marked_payload,
        F.lit(',{"seal":"'),
        checksum,
        F.lit('"}]}'),
    )

    def extract_event(envelope: Column) -> Column:
        event = F.get(envelope["items"], 0)
        sentinel = F.get(envelope["items"], 1)
        is_well_formed = envelope["_corrupt_record"].isNull() & (
            sentinel["seal"] == checksum
        )
        fields = [event[_STRING_MARKER + name].alias(name) for name in EVENT_FIELDS]
        return F.when(is_well_formed & event.isNotNull(), F.struct(*fields))

    return let(
        F.from_json(envelope_json, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS),
        extract_event,
    )


def parse_json_string(raw: Column) -> Column:
    """Parse a raw field as a JSON string, returning null for any other value."""
    return F.when(raw.startswith(_STRING_MARKER), F.substr(raw, F.lit(2)))


def parse_json_integer(raw: Column) -> Column:
    """Parse a raw field as a 64-bit integer literal, returning null for any other value."""
    return F.when(raw.rlike(r"\A-?[0-9]+\z"), raw.try_cast("bigint"))


def parse_json_number(raw: Column) -> Column:
    """Parse a raw field as a double, returning null unless it is a JSON number."""
    return F.when(raw.rlike(r"\A-?[0-9]"), raw.try_cast("double"))


def parse_zoned_time(text: Column) -> Column:
    """The instant of a real time like ``2025-03-04T05:06:07.25+09:00``; null for other text."""
    is_utc = text.endswith("Z")
    local_time = F.left(text, F.length(text) - F.when(is_utc, 1).otherwise(6))
    offset = F.when(is_utc, "0").otherwise(
        F.replace(F.right(text, F.lit(6)), F.lit(":"))
    )
    return F.when(text.rlike(_ZONED_TIME_PATTERN), parse_instant(local_time, offset))


def is_valid_weight(weight: Column) -> Column:
    """Check that a weight is finite and positive. NaN fails, as Spark orders it above infinity."""
    return (weight > 0) & (weight < float("inf"))
