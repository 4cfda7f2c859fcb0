"""Text clean-up for listener attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Single-letter gender codes as exported, with the value they stand for.
GENDER_CODES = {"f": "female", "m": "male"}


def normalize_gender(raw: Column) -> Column:
    """Trimmed, lower-cased gender with 'f'/'m' spelled out; null or empty becomes 'unknown'."""
    cleaned = F.lower(F.trim(raw))
    mapped = cleaned
    for code, full in GENDER_CODES.items():
        mapped = F.when(cleaned == code, F.lit(full)).otherwise(mapped)
    return F.when(cleaned.isNull() | (cleaned == ""), F.lit("unknown")).otherwise(mapped)


def normalize_country(raw: Column) -> Column:
    """Trimmed, upper-cased two-letter country code; null or empty becomes 'unknown'."""
    cleaned = F.upper(F.trim(raw))
    return F.when(cleaned.isNull() | (cleaned == ""), F.lit("unknown")).otherwise(cleaned)
