"""Decoding and encoding of JSON message payloads, as column expressions.

All decoding happens in the JVM with ``from_json``: each payload is parsed
once into ``VARIANT`` fields, which keep the JSON type of every value
(string, number, boolean, object, array or null) next to its text. The
type is what lets one parse tell a quoted number from a number, a null
from a missing name, and an object from a string that looks like one.

Three decoders are offered:

* :func:`with_strict_reading` binds a weather payload to ``(city, temperature)``
  the way a strict object mapper does: unknown names, malformed JSON and
  mistyped values are rejected with a reason, and a missing, null or empty
  temperature defaults to ``0.0``.
* :func:`with_lenient_reading` is plain schema-on-read: whatever does not fit
  becomes NULL and no row is rejected.
* :func:`with_user_record` decodes the 12 text fields of a user message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import READING_FIELDS, USER_FIELDS
from .staging import decide_once, derive_once, parse_once, run_steps

# Name of the column ``from_json`` fills with the raw text of a payload it
# cannot parse as one JSON object.
_MALFORMED = "__malformed_payload"

# Standard JSON only: double-quoted names, no comments, no trailing commas, no NaN.
_STRICT = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _MALFORMED,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
# Spark's defaults, which also accept single-quoted names.
_LENIENT = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _MALFORMED}
# A number written inside a JSON string, such as "21.5" or "-3e2".
_NUMERIC_TEXT = r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$"
# How a number with a point or an exponent comes out of the JSON parser.
_SHORTENED_NUMBER = r"^-?\d+\.\d+(E-?\d+)?$"
# JSON insignificant white space.
_JSON_BLANKS = " \t\r\n"


def payload_text(value: Column) -> Column:
    """Payload bytes as text, without validation (invalid bytes pass through)."""
    return value.cast("string")


def is_utf8(value: Column) -> Column:
    """True when the payload bytes are valid UTF-8; NULL for a NULL payload."""
    return F.is_valid_utf8(payload_text(value))


def is_null_literal(value: Column) -> Column:
    """True when the payload is exactly the JSON literal ``null``."""
    return F.trim(payload_text(value), F.lit(_JSON_BLANKS)) == F.lit("null")


def _variant_fields(text: Column, names: list[str], options: dict) -> Column:
    schema = ", ".join([*(f"`{n}` VARIANT" for n in names), f"`{_MALFORMED}` STRING"])
    return F.from_json(text, schema, options)


def variant_text(v: Column) -> Column:
    """Text of a scalar variant: a string as is, a number in decimal form."""
    return F.variant_get(v, "$", "string")


def number_as_written(value: Column, name: str, parsed: Column) -> Column:
    """The number under a top-level ``name`` as the payload writes it, such as ``7.50`` or ``1e3``.

    Parsers give ``7.5`` and ``1000.0``. The last number that follows the name in the
    payload counts if it equals ``parsed``; otherwise ``parsed`` is kept.
    """
    written = F.regexp_extract_all(payload_text(value), F.lit(rf'(?<!\\)"{name}"\s*:\s*(-?\d[0-9.eE+-]*)'), F.lit(1))
    last = F.try_element_at(written, F.lit(-1))
    return F.when(last.try_cast("double") == parsed.try_cast("double"), last).otherwise(parsed)


def _is_parsed_object(parsed: Column, keys: Column) -> Column:
    return parsed.isNotNull() & parsed[_MALFORMED].isNull() & keys.isNotNull()


def _finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def _field_leaves(v: Column, prefix: str) -> list[Column]:
    """Type, null flag and text of one variant field, each computed once."""
    return [
        F.schema_of_variant(v).alias(f"{prefix}_type"),
        F.is_variant_null(v).alias(f"{prefix}_null"),
        variant_text(v).alias(f"{prefix}_text"),
    ]


def _kind(leaves: Column, prefix: str) -> Column:
    """JSON type of a field from its materialized leaves (missing, null, string, number, boolean, object or array)."""
    t = leaves[f"{prefix}_type"]
    return (
        F.when(t.isNull(), F.lit("missing"))
        .when(leaves[f"{prefix}_null"], F.lit("null"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )


def _raw_reading_parse(value: Column, strict: bool) -> Column:
    text = payload_text(value)
    return F.struct(
        F.is_valid_utf8(text).alias("utf8"),
        _variant_fields(text, READING_FIELDS, _STRICT if strict else _LENIENT).alias("fields"),
        (F.json_object_keys(text) if strict else F.lit(None).cast("array<string>")).alias("keys"),
    )


def _reading_leaves(p: Column, strict: bool, known: list[str] = READING_FIELDS) -> Column:
    """Leaves of a raw reading parse ``p``: flags, and type, null flag and text per field."""
    fields = p["fields"]
    is_object = fields.isNotNull() & fields[_MALFORMED].isNull()
    if strict:
        is_object = is_object & p["keys"].isNotNull()
    unknown = F.size(F.array_except(p["keys"], F.array(*[F.lit(n) for n in known]))) > 0
    return F.struct(
        p["utf8"].alias("utf8"),
        is_object.alias("is_object"),
        unknown.alias("unknown"),
        *_field_leaves(fields["city"], "city"),
        *_field_leaves(fields["temperature"], "temp"),
    )


def with_reading_leaves(df: DataFrame, value: str, strict: bool, known: list[str] = READING_FIELDS) -> DataFrame:
    """Add ``_parse``, every leaf that the decoders read, parsing the payload once.

    These are ``utf8``, ``is_object`` (one JSON object under the chosen rules),
    ``unknown`` (a name outside ``known``; strict only), and for ``city`` and
    ``temperature`` their variant type text, JSON-null flag and text.
    """
    raw = parse_once(df, _raw_reading_parse(F.col(value), strict), "_raw")
    return raw.withColumn("_parse", _reading_leaves(F.col("_raw"), strict, known)).drop("_raw")


def _strict_steps(p: Column, value: Column) -> list[dict[str, Column]]:
    """The strict decision as successive steps; each step may use the names of earlier ones."""
    temp_text = p["temp_text"]
    c = F.col
    return [
        {"_ck": _kind(p, "city"), "_tk": _kind(p, "temp")},
        {
            "_city": F.when(c("_ck") == "number", number_as_written(value, "city", p["city_text"])).when(
                c("_ck").isin("string", "boolean"), p["city_text"]
            ),
            "_defaulted": c("_tk").isin("missing", "null") | ((c("_tk") == "string") & (temp_text == "")),
            "_numeric": F.when(c("_tk") == "number", temp_text).when(
                (c("_tk") == "string") & temp_text.rlike(_NUMERIC_TEXT), F.trim(temp_text)
            ),
        },
        {"_temp": F.when(c("_defaulted"), F.lit(0.0)).otherwise(c("_numeric").cast("double"))},
        {
            "_reason": F.when(value.isNull(), F.lit("null_value"))
            .when(~p["utf8"], F.lit("not_utf8"))
            .when(~p["is_object"], F.lit("not_json"))
            .when(p["unknown"], F.lit("unknown_field"))
            .when(c("_city").isNull(), F.lit("bad_city"))
            .when(c("_temp").isNull() | ~_finite(c("_temp")), F.lit("bad_temperature"))
        },
    ]


def _strict_result() -> Column:
    accepted = F.col("_reason").isNull()
    return F.struct(
        F.when(accepted, F.col("_city")).alias("city"),
        F.when(accepted, F.col("_temp")).alias("temperature"),
        (accepted & F.col("_defaulted")).alias("defaulted"),
        F.col("_reason").alias("reason"),
    )


def with_strict_reading(
    df: DataFrame, value: str = "value", out: str = "reading", known: list[str] = READING_FIELDS
) -> DataFrame:
    """Add ``out = struct(city, temperature, defaulted, reason)``, parsing once.

    ``known`` lists the names a payload may have; values of names other than
    ``city`` and ``temperature`` are ignored.
    """
    parsed = with_reading_leaves(df, value, strict=True, known=known)
    return run_steps(parsed, _strict_steps(F.col("_parse"), F.col(value)), _strict_result(), out)


def lenient_from_parse(value: Column, p: Column) -> Column:
    """Schema-on-read reading from the leaves ``p`` of a lenient parse.

    city is a JSON string as is, or the JSON text of a number or object;
    temperature is a JSON number (NaN included) as double. Everything else,
    and every payload that is NULL, not UTF-8 or not one JSON object, gives
    NULL. Single-quoted names are accepted and trailing text is ignored.
    """
    ok = value.isNotNull() & p["utf8"] & p["is_object"]
    city_kind, temp_kind = _kind(p, "city"), _kind(p, "temp")
    # An object's JSON text comes from a text-typed parse, which keeps its
    # member order; it only runs for the rare object-valued city.
    object_text = F.from_json(payload_text(value), "city STRING", _LENIENT)["city"]
    city = (
        F.when(city_kind == "string", p["city_text"])
        .when(city_kind == "number", number_as_written(value, "city", p["city_text"]))
        .when(city_kind == "object", object_text)
    )
    temperature = F.when(temp_kind == "number", p["temp_text"].cast("double"))
    return F.struct(
        F.when(ok, city).alias("city"),
        F.when(ok, temperature).alias("temperature"),
    )


def with_lenient_reading(df: DataFrame, value: str = "value", out: str = "reading") -> DataFrame:
    """Add ``out = struct(city, temperature)``, parsing once."""
    parsed = with_reading_leaves(df, value, strict=False)
    return decide_once(parsed, lenient_from_parse(F.col(value), F.col("_parse")), out)


def user_parse(value: Column) -> Column:
    """The expensive part of decoding a user message."""
    text = payload_text(value)
    schema = ", ".join(f"`{n}` STRING" for n in USER_FIELDS) + f", `{_MALFORMED}` STRING"
    return F.struct(
        F.is_valid_utf8(text).alias("utf8"),
        F.from_json(text, schema, _STRICT).alias("fields"),
        F.json_object_keys(text).alias("keys"),
    )


def _user_steps(p: Column, value: Column) -> list[dict[str, Column]]:
    parsed = p["fields"]
    return [
        {"_wf": value.isNotNull() & p["utf8"] & _is_parsed_object(parsed, p["keys"])},
        {
            "_reason": F.when(value.isNull(), F.lit("null_value"))
            .when(~p["utf8"], F.lit("not_utf8"))
            .when(~F.col("_wf"), F.lit("not_json"))
            .when(parsed["id"].isNull(), F.lit("no_id"))
        },
    ]


def _user_result(p: Column, value: Column) -> Column:
    """``struct(<12 fields>, reason)``: fields are a string as is or a number as written; all NULL without an object."""
    fields = []
    for n in USER_FIELDS:
        text = p["fields"][n]
        written = F.when(text.rlike(_SHORTENED_NUMBER), number_as_written(value, n, text)).otherwise(text)
        fields.append(F.when(F.col("_wf"), written).alias(n))
    return F.struct(*fields, F.col("_reason").alias("reason"))


def with_user_record(df: DataFrame, value: str = "value", out: str = "user") -> DataFrame:
    """Add ``out = struct(<12 fields>, reason)``, parsing once."""
    parsed = parse_once(df, user_parse(F.col(value)), "_parse")
    return run_steps(parsed, _user_steps(F.col("_parse"), F.col(value)), _user_result(F.col("_parse"), F.col(value)), out)


def encode_json(*columns: str) -> Column:
    """UTF-8 JSON object bytes of the named columns, NULLs written as ``null``."""
    return F.to_json(
        F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"}
    ).cast("binary")


def reading_names(value: Column) -> Column:
    """Top-level names of a weather payload that decodes as one object under the strict rules."""
    text = payload_text(value)
    parse = F.struct(
        F.is_valid_utf8(text).alias("utf8"),
        _variant_fields(text, [], _STRICT).alias("fields"),
        F.json_object_keys(text).alias("keys"),
    )
    return derive_once(
        parse, lambda p: F.when(p["utf8"] & _is_parsed_object(p["fields"], p["keys"]), p["keys"])
    )


def user_names(value: Column) -> Column:
    """Top-level names of a user payload that is a well-formed JSON object."""
    return derive_once(
        user_parse(value),
        lambda p: F.when(p["utf8"] & _is_parsed_object(p["fields"], p["keys"]), p["keys"]),
    )
