"""Conversion between broker messages and typed events."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.feeds import Feed
from tillflow.schemas import RAW_MESSAGE_SCHEMA, ColumnTypes, to_sql_type

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}

# The timestamp and date formats that producers send. Spark's casts alone would also accept, for example, a bare year.
_TEMPORAL_PATTERNS = {
    "timestamp": r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?\z",
    "date": r"\A\d{4}-\d\d-\d\d\z",
}
# Spark coerces any JSON value into a string field. Only values matching this pattern could have been another JSON type.
_MAYBE_NON_STRING_PATTERN = r"\A(-?\d[\d.eE+-]*\z|true\z|false\z|[{\[])"


def decode_messages(messages: DataFrame) -> DataFrame:
    """Cast broker messages to the raw schema: key and value as UTF-8 strings, plus their log position."""
    return messages.selectExpr(
        *[
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in RAW_MESSAGE_SCHEMA.items()
        ]
    )


def encode_events(events: DataFrame, feed: Feed, env: str) -> DataFrame:
    """Serialize events as keyed JSON messages that round-trip through ``parse_payloads``. Null ids give null keys."""
    return events.select(
        F.lit(feed.topic(env)).alias("topic"),
        "event_id",
        F.col(feed.key).cast("string").cast("binary").alias("msg_key"),
        F.to_json(F.struct(*feed.payload), _LOSSLESS_JSON_OPTIONS)
        .cast("binary")
        .alias("msg_value"),
    )


def parse_payloads(
    raw: DataFrame, schema: ColumnTypes, keep_cols: Iterable[str] = ()
) -> DataFrame:
    """Parse each raw message into one row: ``keep_cols``, followed by the payload fields declared in ``schema``.

    A missing or mistyped field becomes null without affecting the other fields. If the value is not a single
    well-formed JSON object, every field is null. Undeclared fields are ignored.
    """
    keep_cols = list(keep_cols)
    typed_cols = [
        f"{_cast_field_sql(name, dtype)} AS {name}" for name, dtype in schema.items()
    ]
    return read_json_objects(
        raw, _wire_type(schema), [*keep_cols, "msg_value"]
    ).selectExpr(*keep_cols, *typed_cols)


def read_json_objects(
    raw: DataFrame, schema: ColumnTypes | None, keep_cols: Iterable[str] = ()
) -> DataFrame:
    """Return ``keep_cols`` and ``payload``: ``msg_value`` parsed as a struct with ``schema``, or as a map of strings
    if no schema is given. The payload is null unless the value is a single JSON object.

    Spark ignores content after an object's closing brace, so the value is wrapped in an array between two sentinel
    objects (``_seal``). They contain the value's hash, so a value that closes the array early cannot forge them. Spark
    also flags both type mismatches and nested syntax errors as corrupt records; the few flagged values are parsed again
    to tell the two apart. Unpacking through a generator prevents downstream filters from repeating the parse for every
    field they reference.
    """
    keep_cols = list(keep_cols)
    object_type = (
        to_sql_type(schema | {"_seal": "string"}) if schema else "map<string, string>"
    )
    hashed = raw.withColumn("seal", F.xxhash64("msg_value").cast("string"))
    sentinel = F.concat(F.lit('{"_seal":"'), "seal", F.lit('"}'))
    wrapped = F.concat(
        F.lit('{"sent":['),
        sentinel,
        F.lit(","),
        "msg_value",
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    parsed = F.from_json(
        wrapped, f"sent array<{object_type}>, flawed string", _STRICT_JSON_OPTIONS
    )
    sentinels_match = "size(sent) = 3 AND get(sent, 0)['_seal'] = get(sent, 2)['_seal'] AND get(sent, 2)['_seal'] = seal"
    is_well_formed = (
        f"{sentinels_match} AND (flawed IS NULL OR try_parse_json(flawed) IS NOT NULL)"
    )
    unpacked = hashed.select(*keep_cols, "seal", F.inline(F.array(parsed)))
    return unpacked.selectExpr(
        *keep_cols, f"IF({is_well_formed}, get(sent, 1), NULL) AS payload"
    )


def _wire_type(dtype: str | ColumnTypes) -> str | ColumnTypes:
    """Return the type to parse a field as. Timestamps and dates are read as strings, or Spark would accept numbers."""
    if isinstance(dtype, str):
        return "string" if dtype in _TEMPORAL_PATTERNS else dtype
    return {name: _wire_type(field_type) for name, field_type in dtype.items()}


def _cast_field_sql(path: str, dtype: str | ColumnTypes) -> str:
    """Build the SQL expression that casts the payload field at ``path`` from its wire type to its declared type."""
    value = f"payload.{path}"
    if not isinstance(dtype, str):
        fields = ", ".join(
            f"'{name}', {_cast_field_sql(f'{path}.{name}', field_type)}"
            for name, field_type in dtype.items()
        )
        return f"IF({value} IS NULL, NULL, named_struct({fields}))"
    if dtype in _TEMPORAL_PATTERNS:
        return f"IF({value} RLIKE r'{_TEMPORAL_PATTERNS[dtype]}', TRY_CAST({value} AS {dtype}), NULL)"
    if dtype == "string":
        json_type = (
            f"schema_of_variant(try_variant_get(try_parse_json(msg_value), '$.{path}'))"
        )
        return f"IF({value} RLIKE r'{_MAYBE_NON_STRING_PATTERN}', IF({json_type} != 'STRING', NULL, {value}), {value})"
    return value
