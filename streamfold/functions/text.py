"""Text helpers: stable UUIDs, Unicode folding and ISO instants.

Folding needs Unicode normalization (NFC) and full case folding, which
Spark SQL lacks; it runs as an Arrow-batched pandas UDF, and only on the
rows that are not plain ASCII (ASCII text folds with built-ins).
"""

from __future__ import annotations

import unicodedata
import uuid

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# RFC 4122 name-based (MD5, version 3) UUIDs of landed API responses live
# in this namespace, so a response id always maps to the same user id.
RESPONSE_ID_NAMESPACE = uuid.UUID("6f0f2b52-5c9e-4c1a-9a59-1d3c2e7b8a10")

# Characters Python's str.strip() removes from ASCII text.
_ASCII_BLANKS = " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f"
_ASCII_ONLY = r"^[\x00-\x7F]*$"

# An ISO-8601 instant: date, 'T', time, optional fraction, and a zone.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$"


def name_uuid(name: Column, namespace: uuid.UUID = RESPONSE_ID_NAMESPACE) -> Column:
    """RFC 4122 version-3 UUID text of ``name`` (a string column) in ``namespace``.

    Equal to ``str(uuid.uuid3(namespace, name))``; deterministic, so a
    replayed or rerun record gets the same id.
    """
    digest = F.md5(F.concat(F.lit(namespace.bytes), F.encode(name, "UTF-8")))
    version_nibble = F.lit("3")
    variant_nibble = F.lower(
        F.hex(
            F.conv(F.substring(digest, 17, 1), 16, 10).cast("int")
            .bitwiseAND(F.lit(3))
            .bitwiseOR(F.lit(8))
        )
    )
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.concat(version_nibble, F.substring(digest, 14, 3)),
        F.concat(variant_nibble, F.substring(digest, 18, 3)),
        F.substring(digest, 21, 12),
    )


@F.pandas_udf(T.StringType())
def _unicode_fold(texts: pd.Series) -> pd.Series:
    return texts.map(
        lambda s: None if s is None else unicodedata.normalize("NFC", s.strip()).casefold()
    )


@F.pandas_udf(T.StringType())
def _unicode_lower(texts: pd.Series) -> pd.Series:
    return texts.map(
        lambda s: None if s is None else unicodedata.normalize("NFC", s.strip()).lower()
    )


def _ascii_strip(text: Column) -> Column:
    return F.trim(text, F.lit(_ASCII_BLANKS))


def fold_key(text: Column) -> Column:
    """Trim white space, NFC-normalize and apply Unicode full case folding."""
    return F.when(text.rlike(_ASCII_ONLY), F.lower(_ascii_strip(text))).otherwise(
        _unicode_fold(text)
    )


def lower_key(text: Column) -> Column:
    """Trim white space, NFC-normalize and lower-case."""
    return F.when(text.rlike(_ASCII_ONLY), F.lower(_ascii_strip(text))).otherwise(
        _unicode_lower(text)
    )


def iso_instant(text: Column) -> Column:
    """The instant written as ISO-8601 text with a zone; NULL when it is not one."""
    return F.when(text.rlike(ISO_INSTANT), F.try_to_timestamp(text))
