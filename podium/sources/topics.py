"""Topics: Kafka, or Parquet folders holding records in Kafka's column shape.

A topic record has ``key, value, topic, partition, offset, timestamp,
timestampType``. The jobs read and write either a Kafka cluster (needs the
``spark-sql-kafka`` package on the classpath) or a Parquet folder with the
same columns, partitioned by topic so that a consumer reads only its topic.
"""

from __future__ import annotations

import uuid
from typing import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from podium import schemas

# What runs have published: up to which offset of each topic and key; rows without a topic tell a run's beginning or end.
LEDGER = "run string, ended boolean, topic string, key binary, last long"
# Spark's default for spark.shuffle.sort.bypassMergeThreshold.
DEALT = 200


def read_topic_table(spark: SparkSession, path: str) -> DataFrame:
    """Topic records stored as Parquet (a file or a folder)."""
    return spark.read.schema(schemas.TOPIC_RECORDS).parquet(path)


def read_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records arriving as Parquet files in ``path``, as a stream.

    New files are picked up in arrival order; ``max_files_per_trigger``
    bounds the size of a micro-batch.
    """
    reader = spark.readStream.schema(schemas.TOPIC_RECORDS).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def read_kafka_stream(
    spark: SparkSession, bootstrap_servers: str, topics: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Subscribe to Kafka topics from the earliest offset.

    Requires the Kafka connector on the classpath; the returned columns match
    ``schemas.TOPIC_RECORDS``.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "true")
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def as_topic_records(messages: DataFrame, partitions: int = 1) -> DataFrame:
    """Routed log copies as topic records.

    The key is the source file, so each file's copies stay in one partition
    (as Kafka's key partitioner would place them) and in log order: the
    offset column carries the line's seq. Expects ``topic, source_file, seq,
    value``.
    """
    key = F.encode(F.col("source_file"), "UTF-8")
    return messages.select(
        key.alias("key"),
        F.col("value"),
        F.col("topic"),
        F.pmod(F.xxhash64(F.col("source_file")), F.lit(partitions)).cast("int").alias("partition"),
        F.col("seq").cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def dealt(records: DataFrame) -> DataFrame:
    """Records in pieces that a task can sort in memory, however well the files they come from are compressed.

    Up to ``DEALT`` partitions a task writes its records out as they come; for
    more it would first hold all of them. Spark splits large partitions again.
    """
    return records.hint("rebalance", DEALT, F.col("offset"))


def write_topics(records: DataFrame, path: str, mode: str = "append") -> None:
    """Publish topic records to a Parquet topic folder, partitioned by topic.

    Every task writes its own files, each sorted by (partition, offset); the
    offset column carries the order readers consume in. Records are dealt anew
    before they are sorted, as a compressed log file can hold many times more
    than one task can sort in memory.
    """
    (
        dealt(records)
        .sortWithinPartitions("topic", "partition", "offset")
        .write.mode(mode)
        .partitionBy("topic")
        .parquet(path)
    )


def read_if_there(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame | None:
    """A Parquet folder, or None if it does not exist."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_missing(records: DataFrame, path: str) -> None:
    """Publish what each log (key) has gained since the last run that published it to this topic folder.

    A ledger in the topic folder, hidden from its readers, holds the last
    offset of every topic and key, so a rerun does not read the topics. Two
    logs may number their lines alike. A run notes its beginning and its end;
    after one that was cut off, or in a folder without a ledger, records are
    compared with those in the topics, so that none is doubled or lost.

    Logs grow at their ends only, and one run at a time publishes to a folder.
    """
    spark, ledger, run = records.sparkSession, f"{path}/_published", uuid.uuid4().hex
    there, noted = read_if_there(spark, path, schemas.TOPIC_RECORDS), read_if_there(spark, ledger, LEDGER)
    cut_off = [] if noted is None else noted.groupBy("run").agg(F.bool_or("ended").alias("ended")).where("NOT ended").collect()

    def note(rows: DataFrame) -> None:
        rows.select("run", "ended", "topic", "key", "last").coalesce(1).write.mode("append").parquet(ledger)

    note(spark.createDataFrame([(run, False, None, None, None)], LEDGER))
    compare = there is not None and (noted is None or bool(cut_off))
    if compare:
        held = there.select("topic", "key", "offset").toDF("t", "k", "o")
        new = records.join(held, (F.col("topic") == F.col("t")) & F.col("key").eqNullSafe(F.col("k")) & (F.col("offset") == F.col("o")), "left_anti")
    elif noted is not None:
        ends = noted.where("topic IS NOT NULL").groupBy("topic", "key").agg(F.max("last").alias("last")).toDF("t", "k", "last")
        new = records.join(ends, (F.col("topic") == F.col("t")) & F.col("key").eqNullSafe(F.col("k")) & (F.col("offset") <= F.col("last")), "left_anti")
    else:
        new = records
    write_topics(new, path)
    reached = (read_topic_table(spark, path) if compare else new).groupBy("topic", "key").agg(F.max("offset").alias("last"))
    # Ends of all runs that the topics now account for come with what was reached, in one write.
    ended = spark.createDataFrame([(r, True, None, None, None) for r in [run, *(row.run for row in cut_off)]], LEDGER)
    note(reached.select(F.lit(run).alias("run"), F.lit(True).alias("ended"), "topic", "key", "last").union(ended))


def write_kafka(records: DataFrame, bootstrap_servers: str) -> None:
    """Publish ``topic, key, value`` rows to Kafka (connector required)."""
    (
        records.select("topic", "key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .save()
    )
