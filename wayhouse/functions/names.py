"""Normalisation of personal names for matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    lower,
    nullif,
    octet_length,
    reflect,
    trim,
    when,
)

# Spark has no function for Unicode normalisation, but it ships the ICU library for its collations.
_NORMALIZER_CLASS = "com.ibm.icu.text.Normalizer"


def normalize_name(column: str) -> Column:
    """Trim, NFC-normalise and lowercase a name, returning null if it is empty."""
    name = nullif(trim(column), lit(""))
    nfc_name = reflect(lit(_NORMALIZER_CLASS), lit("compose"), name, lit(False))
    return lower(when(octet_length(name) > length(name), nfc_name).otherwise(name))
