"""The producer as a Structured Streaming job: log lines in, topic records out.

New log rows (``seq, source_file, line``) are picked up as they arrive,
tokenized, routed by kind and written as topic records to a Parquet topic
folder through the file sink. The sink's commit log and the query
checkpoint make the output exactly-once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium import schemas
from podium.functions.messages import decode_message
from podium.plans import judge as j
from podium.rules import Routes
from podium.sources.topics import as_topic_records


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Log rows arriving as Parquet files under ``path``."""
    reader = spark.readStream.schema(schemas.SUBMISSION_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def routed_records(log: DataFrame, routes: Routes = Routes(), partitions: int = 1) -> DataFrame:
    """Topic records for every routed copy of every line (batch or stream)."""
    return as_topic_records(j.topic_messages(log, routes), partitions)


def start_producer(
    log_stream: DataFrame,
    topics_path: str,
    checkpoint: str,
    routes: Routes = Routes(),
    partitions: int = 1,
    available_now: bool = True,
):
    """Start routing ``log_stream`` into the topic folder ``topics_path``."""
    writer = (
        routed_records(log_stream, routes, partitions)
        .writeStream.format("parquet")
        .option("path", topics_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("topic")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_routed(spark: SparkSession, topics_path: str) -> DataFrame:
    """The published copies as (seq, topic, tokens)."""
    records = spark.read.schema(schemas.TOPIC_RECORDS).parquet(topics_path)
    return records.select(F.col("offset").alias("seq"), "topic", decode_message(F.col("value")).alias("tokens"))
