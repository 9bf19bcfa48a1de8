"""Plain-Python models of the decoders, used as brute-force checks.

They follow the documented rules directly, one payload at a time, with
the standard library's JSON parser, and share no code with the library.
"""

from __future__ import annotations

import json
import math
import re

READING_NAMES = {"city", "temperature"}
NUMERIC_TEXT = re.compile(r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$")
USER_FIELDS = [
    "id", "first_name", "last_name", "gender", "address", "postcode", "email",
    "username", "dob", "registered_date", "phone", "picture",
]


class _Obj(list):
    """Name/value pairs of a JSON object, in order."""


def _parse_object(text: str, constant=None):
    """Parse one JSON object at the start of text, ignoring what follows.

    Returns the list of (name, value) pairs, or None if text does not start
    with a well-formed object.
    """
    decoder = json.JSONDecoder(object_pairs_hook=_Obj, parse_constant=constant)
    try:
        value, _ = decoder.raw_decode(text.lstrip(" \t\r\n"))
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, _Obj) else None


def _number_text(v) -> str:
    return str(v) if isinstance(v, int) else repr(float(v))


def strict_reading(value: bytes | None):
    """(city, temperature, reason) or None when the payload is the literal null."""
    if value is None:
        return None, None, "null_value"
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return None, None, "not_utf8"
    if text.strip(" \t\r\n") == "null":
        return None
    pairs = _parse_object(text, _reject_constant)
    if pairs is None:
        return None, None, "not_json"
    if any(name not in READING_NAMES for name, _ in pairs):
        return None, None, "unknown_field"
    fields = dict(pairs)
    city = fields.get("city")
    if isinstance(city, bool):
        city = "true" if city else "false"
    elif isinstance(city, (int, float)):
        city = _number_text(city)
    elif not isinstance(city, str):
        return None, None, "bad_city"
    t = fields.get("temperature")
    if t is None or t == "":
        temperature = 0.0
    elif isinstance(t, bool) or isinstance(t, (dict, list)):
        return None, None, "bad_temperature"
    elif isinstance(t, str):
        if not NUMERIC_TEXT.match(t):
            return None, None, "bad_temperature"
        temperature = float(t.strip())
    else:
        temperature = float(t)
    if math.isnan(temperature) or math.isinf(temperature):
        return None, None, "bad_temperature"
    return city, temperature, None


def user_record(value: bytes | None):
    """(dict of the 12 fields, reason)."""
    empty = dict.fromkeys(USER_FIELDS)
    if value is None:
        return empty, "null_value"
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return empty, "not_utf8"
    decoder = json.JSONDecoder(object_pairs_hook=_Obj, parse_constant=_reject_constant)
    try:
        parsed, _ = decoder.raw_decode(text.lstrip(" \t\r\n"))
    except (ValueError, RecursionError):
        return empty, "not_json"
    if not isinstance(parsed, _Obj):
        return empty, "not_json"
    fields = dict(parsed)
    record = {}
    for name in USER_FIELDS:
        v = fields.get(name)
        if v is None or isinstance(v, str):
            record[name] = v
        elif isinstance(v, bool):
            record[name] = "true" if v else "false"
        elif isinstance(v, (int, float)):
            record[name] = _number_text(v)
        else:
            record[name] = json.dumps(v, separators=(",", ":"))
    return record, None if record["id"] is not None else "no_id"


def _reject_constant(name):
    raise ValueError(name)


PROFILE_PATHS = [
    "name.first", "name.last", "gender", "location.street.number", "location.street.name",
    "location.city", "location.state", "location.country", "location.postcode", "email",
    "login.username", "dob.date", "registered.date", "phone", "picture.medium",
]
ADDRESS_PATHS = PROFILE_PATHS[3:8]
FIELD_PATHS = {
    "first_name": "name.first", "last_name": "name.last", "gender": "gender",
    "postcode": "location.postcode", "email": "email", "username": "login.username",
    "dob": "dob.date", "registered_date": "registered.date", "phone": "phone",
    "picture": "picture.medium",
}

_MISSING = object()


def _get(obj, path):
    for part in path.split("."):
        if not isinstance(obj, dict) or part not in obj:
            return _MISSING
        obj = obj[part]
    return obj


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return _number_text(v)
    return v


def first_profile(body: str):
    """(reason, path, record) for a response body, following the ingest skip rule."""
    decoder = json.JSONDecoder()
    try:
        parsed, _ = decoder.raw_decode(body.lstrip(" \t\r\n"))
    except (ValueError, RecursionError):
        return "not_json", None, None
    if not isinstance(parsed, dict):
        return "not_json", None, None
    results = parsed.get("results")
    if not isinstance(results, list) or not results:
        return "no_results", None, None
    profile = results[0]
    for path in PROFILE_PATHS:
        if _get(profile, path) is _MISSING:
            return "missing_field", path, None
    record = {name: _as_text(_get(profile, path)) for name, path in FIELD_PATHS.items()}
    parts = [_get(profile, p) for p in ADDRESS_PATHS]
    record["address"] = ", ".join("None" if v is None else _as_text(v) for v in parts)
    return None, None, record


def temperature_defaulted(value: bytes) -> bool:
    """For an accepted reading: was its temperature missing, null or an empty string?"""
    pairs = _parse_object(value.decode("utf-8"))
    t = dict(pairs).get("temperature")
    return t is None or t == ""


def lenient_reading(value: bytes | None):
    """(city, temperature) under schema-on-read rules; (None, None) when unreadable."""
    if value is None:
        return None, None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return None, None
    pairs = _parse_object(text)
    if pairs is None and "'" in text:
        pairs = _parse_object(text.replace("'", '"'))
    if pairs is None:
        return None, None
    fields = dict(pairs)
    city = fields.get("city")
    if isinstance(city, bool) or city is None or isinstance(city, list):
        city = None
    elif isinstance(city, (int, float)):
        city = _number_text(city)
    elif isinstance(city, _Obj):
        city = json.dumps(dict(city), separators=(",", ":"))
    t = fields.get("temperature")
    temperature = float(t) if isinstance(t, (int, float)) and not isinstance(t, bool) else None
    return city, temperature
