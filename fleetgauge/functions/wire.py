"""Serialization and strict parsing of the device event JSON wire format, entirely in the JVM.

Plain ``from_json`` is too lenient for validation: it accepts ``12`` as a string and ``"NaN"`` as a
number, and it ignores trailing content after the first value. Two steps make it strict:

* A marker is prepended to the content of every JSON string, and fields are parsed as text. The
  first character of a field value then identifies its JSON type.
* The payload is wrapped in an array, followed by a sentinel object. The sentinel's key has no
  marker, so no payload can forge it, and it comes second only if the payload is exactly one value.

Most payloads are *compact*: exactly what :func:`encode_event` writes, with no escapes. These take a
fast path that extracts fields with substring operations, at a fraction of the parser's cost.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event field names in the wire format.
DEVICE_FIELD = "deviceId"
TIME_FIELD = "timestamp"
USAGE_FIELD = "cpuUsage"

_COMPACT_EVENT_PATTERN = (
    rf'\A\{{"{DEVICE_FIELD}":"[^"\\\x00-\x1f]*+",'
    rf'"{TIME_FIELD}":[1-9][0-9]*+,'
    rf'"{USAGE_FIELD}":(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?\}}\z'
)
_JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
# Cannot be a double quote, because the parser renders numeric overflow as a quoted "Infinity".
_STRING_MARKER = "'"
_EVENT_SCHEMA = (
    f"struct<`{_STRING_MARKER}{DEVICE_FIELD}`: string, `{_STRING_MARKER}{TIME_FIELD}`: string, "
    f"`{_STRING_MARKER}{USAGE_FIELD}`: string, closing: string>"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def encode_event() -> Column:
    """Serialize the ``device_id``, ``event_ms`` and ``cpu_usage`` columns as one line of JSON."""
    return F.to_json(
        F.struct(
            F.col("device_id").alias(DEVICE_FIELD),
            F.col("event_ms").alias(TIME_FIELD),
            F.col("cpu_usage").alias(USAGE_FIELD),
        )
    )


def parse_event(payload: Column) -> Column:
    """Parse the three event fields for :func:`extract_event_fields`; null for compact payloads."""
    return _parse_unless_compact(payload, _EVENT_SCHEMA)


def parse_json_fields(payload: Column) -> Column:
    """Parse all top-level fields for :func:`get_field_types`; null for compact payloads."""
    return _parse_unless_compact(payload, "map<string, string>")


def is_json_object(parsed: Column) -> Column:
    """Check whether the parsed payload was exactly one well-formed JSON object. Never null."""
    items = parsed["items"]
    return parsed.isNull() | (
        parsed["corrupt"].isNull()
        & F.get(items, 0).isNotNull()
        & F.get(items, 1)["closing"].isNotNull()
    )


def extract_event_fields(payload: Column, parsed: Column) -> dict[str, Column]:
    """Extract typed event columns; null where a field is missing or has the wrong JSON type."""
    is_compact = parsed.isNull()
    body = F.get(parsed["items"], 0)

    def get_segment(position: int) -> Column:
        return F.substring_index(F.substring_index(payload, '"', position), '"', -1)

    def extract_number_text(field: str, position: int) -> Column:
        compact_value = F.btrim(get_segment(position), F.lit(":,}"))
        return F.when(is_compact, compact_value).otherwise(body[_STRING_MARKER + field])

    device_id = _extract_string_value(body[_STRING_MARKER + DEVICE_FIELD])
    return {
        "device_id": F.when(is_compact, get_segment(4)).otherwise(device_id),
        "event_ms": extract_number_text(TIME_FIELD, 7).try_cast("long"),
        "cpu_usage": extract_number_text(USAGE_FIELD, 9).try_cast("double"),
    }


def get_field_types(parsed: Column) -> Column:
    """Return a map from each top-level field name to the JSON type of its value."""
    body = F.get(parsed["items"], 0)
    keys = F.array_distinct(F.map_keys(body))
    field_types = F.map_from_arrays(
        F.transform(keys, _extract_string_value),
        F.transform(keys, lambda k: _json_type(body[k])),
    )
    compact_types = (
        DEVICE_FIELD,
        "string",
        TIME_FIELD,
        "number",
        USAGE_FIELD,
        "number",
    )
    return F.when(parsed.isNull(), F.create_map(*map(F.lit, compact_types))).otherwise(
        field_types
    )


def _parse_unless_compact(payload: Column, item_type: str) -> Column:
    marked = F.regexp_replace(payload, _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1')
    wrapped = F.concat(
        F.lit('{"items":['), F.nvl(marked, F.lit("")), F.lit(',{"closing":"."}]}')
    )
    parsed = F.from_json(
        wrapped, f"items array<{item_type}>, corrupt string", _STRICT_JSON_OPTIONS
    )
    return F.when(payload.rlike(_COMPACT_EVENT_PATTERN), None).otherwise(parsed)


def _extract_string_value(text: Column) -> Column:
    return F.when(text.startswith(_STRING_MARKER), F.substr(text, F.lit(2)))


def _json_type(text: Column) -> Column:
    first_char = F.substring(text, 1, 1)
    return (
        F.when(first_char == _STRING_MARKER, "string")
        .when(first_char.isNull(), "null")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
