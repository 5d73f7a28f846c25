"""Streaming sources: the event topic and text logs.

In production records come from Kafka (:func:`kafka_records`); captured topic
tables and log folders can be replayed as file streams with the same columns,
which is how jobs are checked against batch results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.sources import topic

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)
LINES_SCHEMA = T.StructType([T.StructField("line", T.StringType())])


def kafka_records(spark: SparkSession, servers: str, topics: str, starting: str = "earliest") -> DataFrame:
    """Records of Kafka topics with the topic-table column names (needs the Kafka connector)."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting)
        .load()
    )
    return raw.select(
        F.col("offset").alias("kafka_offset"),
        F.col("partition").alias("kafka_partition"),
        "topic",
        F.col("timestamp").alias("kafka_ts"),
        F.col("value").cast("string").alias("value"),
    )


def replay_files(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A folder (or glob) of Parquet files as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def table_stream(spark: SparkSession, base_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """Replay one stored table ``<base_dir>/<name>.parquet`` as a stream."""
    return replay_files(spark, f"{base_dir.rstrip('/')}/{name}.parquet*", schema)


def once(records: DataFrame) -> DataFrame:
    """Each (partition, offset) once, however late its first delivery comes.

    The state keeps the two numbers of every record seen and has no time limit, so
    a partition that lags behind the others loses nothing.
    """
    return records.dropDuplicates(topic.RECORD_KEYS)


def accepted(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Accepted events of a record stream, with an event-time timestamp ``ts``
    and the broker time ``kafka_ts`` when the records carry it."""
    recs = once(records) if dedupe else records
    ev = topic.accepted_with_arrival(recs)
    return ev.withColumn("ts", F.timestamp_millis(F.col("eventTime")))


def accepted_by_event_time(records: DataFrame, delay: str) -> DataFrame:
    """Accepted events deduplicated within an event-time watermark of ``delay``.

    Copies share their event time, so one watermark serves both the
    deduplication and a later windowed aggregate.
    """
    ev = topic.accepted_events(records).withColumn("ts", F.timestamp_millis(F.col("eventTime")))
    return ev.withWatermark("ts", delay).dropDuplicatesWithinWatermark(topic.RECORD_KEYS)
