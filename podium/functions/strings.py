"""String normalisation and log-line tokenising as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from podium.rules import WHITESPACE


def uppercase_strings(df: DataFrame) -> DataFrame:
    """Upper-case every string column (ids included) in one projection.

    No trimming: ``'usa '`` becomes ``'USA '`` and stays distinct from
    ``'USA'``. Nulls stay null; other columns pass through. Idempotent.
    """
    return df.select(
        *[
            F.upper(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def strip_outer_whitespace(line: Column) -> Column:
    """Remove leading and trailing white space (the set Python's strip uses)."""
    return F.btrim(line, F.lit(WHITESPACE))


def tokenize(line: Column) -> Column:
    """Strip outer white space, then split on single spaces keeping empty tokens.

    A blank line gives one empty token and a doubled space an empty token
    between its neighbours.
    """
    stripped = strip_outer_whitespace(line)
    return F.when(stripped == "", F.array(F.lit(""))).otherwise(F.split(stripped, " ", -1))
