"""Hashed surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    md5,
    regexp_replace,
    unhex,
)

# Separator and null placeholder in the hash input. Changing either invalidates persisted keys.
KEY_SEPARATOR = "-"
NULL_KEY_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*parts: Column | str) -> Column:
    """Return the hex MD5 of the parts cast to strings. Never null; null and empty strings hash differently."""
    columns = [col(part) if isinstance(part, str) else part for part in parts]
    string_columns = [
        coalesce(column.cast("string"), lit(NULL_KEY_PLACEHOLDER)) for column in columns
    ]
    return md5(concat_ws(KEY_SEPARATOR, *string_columns))


def pack_key(key: Column | str) -> Column:
    """Convert a ``surrogate_key`` to 16-byte binary, halving its size in a shuffle."""
    return unhex(key)


def unpack_key(packed_key: Column | str) -> Column:
    """Convert a packed ``surrogate_key`` back to its hex string."""
    return lower(F.hex(packed_key))


def format_coordinate(column: str) -> Column:
    """Format degrees to six decimals, without exponent or trailing zeros, so keys are stable across number formats."""
    fixed_point = col(column).try_cast("decimal(38,6)").cast("string")
    return regexp_replace(fixed_point, r"\.?0+$", "")
