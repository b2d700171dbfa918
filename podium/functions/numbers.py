"""Strict integer fields of judge records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign followed by ASCII digits only.
INTEGER_TEXT = r"^-?[0-9]+\z"


def parse_long(text: Column) -> Column:
    """The token as a long, or null unless it is ``-?[0-9]+`` within 64 bits."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("long"))


def is_long(text: Column) -> Column:
    """True when ``parse_long`` succeeds; false (never null) otherwise."""
    return F.coalesce(parse_long(text).isNotNull(), F.lit(False))
