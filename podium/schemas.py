"""Declared schemas of every table the jobs read; nothing is inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ATHLETE_ENTRIES = _struct(
    ("id", StringType()),
    ("name", StringType()),
    ("dob", DateType()),
    ("height_m", DoubleType()),
    ("weight_kg", IntegerType()),
    ("sport", StringType()),
    ("country", StringType()),
    ("num_followers", IntegerType()),
    ("num_articles", IntegerType()),
    ("personal_best", DoubleType()),
    ("event", StringType()),
    ("coach_id", StringType()),
    ("edition", IntegerType()),
)

# Per-edition athlete files carry every column but the edition.
ATHLETE_FILE = StructType([f for f in ATHLETE_ENTRIES.fields if f.name != "edition"])

MEDAL_AWARDS = _struct(
    ("id", StringType()),
    ("sport", StringType()),
    ("event", StringType()),
    ("year", IntegerType()),
    ("country", StringType()),
    ("medal", StringType()),
)

COACH_ROSTER = _struct(
    ("id", StringType()),
    ("name", StringType()),
    ("age", IntegerType()),
    ("years_of_experience", IntegerType()),
    ("sport", StringType()),
    ("country", StringType()),
    ("contract_id", StringType()),
    ("certification_committee", StringType()),
)

SUBMISSION_LOG = _struct(
    ("seq", LongType()),
    ("source_file", StringType()),
    ("line", StringType()),
)

# Topic records in the shape of a Kafka source.
TOPIC_RECORDS = _struct(
    ("key", BinaryType()),
    ("value", BinaryType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
    ("timestampType", IntegerType()),
)

TOKENS = ArrayType(StringType(), True)

TABLES: dict[str, StructType] = {
    "athlete_entries": ATHLETE_ENTRIES,
    "medal_awards": MEDAL_AWARDS,
    "coach_roster": COACH_ROSTER,
    "submission_log": SUBMISSION_LOG,
    "topic_records": TOPIC_RECORDS,
}
