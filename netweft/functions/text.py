"""Normalization helpers for manually entered names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_substr,
    trim,
    upper,
)

# Matches a device's asset tag, which is also its id in the inventory.
ASSET_TAG_PATTERN = "DEV-[0-9]+"


def normalize_name(text: Column | str) -> Column:
    """Trim spaces and convert to lowercase. Tabs and non-breaking spaces are preserved."""
    return lower(trim(text))


def blank_to_null(text: Column | str) -> Column:
    """Trim spaces, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def has_text(text: Column | str) -> Column:
    """Return whether a string is neither null nor empty. The result is never null."""
    return coalesce(text, lit("")) != ""


def extract_first_asset_tag(text: Column | str) -> Column:
    """Extract the first asset tag, ignoring case, or return null if there is none."""
    return regexp_substr(upper(text), lit(ASSET_TAG_PATTERN))
