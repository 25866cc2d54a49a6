"""Decoding of JSON request events received over the tcp input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.sources.schemas import JSON_REQUEST_EVENT

TCP_SOURCE = "tcp:5000"
_CORRUPT = "_corrupt_record"
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}([.,]\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?$"

DECODED_COLUMNS = tuple(f.name for f in JSON_REQUEST_EVENT.fields) + ("corrupt_record", "host", "ingest_ts")


def decode_json_events(lines: DataFrame, schema: T.StructType = JSON_REQUEST_EVENT,
                       source: str = TCP_SOURCE) -> DataFrame:
    """JSON lines of the tcp input → typed request rows; bad lines kept and flagged.

    One leading byte-order mark is dropped and surrounding white space is
    allowed. A line that is not exactly one JSON object, is truncated, repeats a
    field name, or holds a field of the wrong JSON type (such as a quoted
    status) keeps its text in ``corrupt_record`` and has every field null. So
    does one whose timestamp is not an ISO-8601 date and time. Extra fields are
    ignored. Timestamps without an offset are read as UTC whatever the session zone.
    """
    rows = lines.filter(F.col("source") == source)
    text = F.regexp_replace(F.col("message"), r"^\x{FEFF}", "")
    body = F.regexp_replace(text, r"^\s+|\s+$", "")
    parse_schema = T.StructType(list(schema.fields) + [T.StructField(_CORRUPT, T.StringType())])
    parsed = F.from_json(text, parse_schema, {
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "timeZone": "UTC",
        "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
    })
    # A JSON reader stops after the first complete value. Inside an object and inside an array, text
    # after the value makes the whole invalid; no text can close both.
    decoded = rows.select(
        "host", "ingest_ts", "message", body.alias("_body"), parsed.alias("_p"),
        F.try_parse_json(F.concat(F.lit('{"line":'), body, F.lit("}"))).alias("_in_object"),
        F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))).isNotNull().alias("_in_array"),
    )
    ok = (
        F.col("_p").isNotNull()
        & F.col(f"_p.{_CORRUPT}").isNull()
        & F.col("_body").startswith("{")
        & F.col("_body").endswith("}")
        & F.col("_in_object").isNotNull()
        & F.col("_in_array")
    )
    # Spark's JSON reader turns any token into text for a string or timestamp
    # field; the JSON type of those fields is checked on the parsed variant.
    for f in schema.fields:
        if isinstance(f.dataType, (T.StringType, T.TimestampType)):
            kind = F.expr(f"schema_of_variant(variant_get(_in_object, '$.line.{f.name}', 'variant'))")
            ok = ok & F.coalesce(kind.isin("STRING", "VOID"), F.lit(True))
        if isinstance(f.dataType, T.TimestampType):
            written = F.expr(f"try_variant_get(_in_object, '$.line.{f.name}', 'string')")
            ok = ok & F.coalesce(written.rlike(ISO_INSTANT), F.lit(True))
    fields = [F.when(ok, F.col(f"_p.{f.name}")).alias(f.name) for f in schema.fields]
    return decoded.select(
        *fields,
        F.when(~ok, F.col("message")).alias("corrupt_record"),
        "host", "ingest_ts",
    )
