"""Fault-tolerant sinks and runners for streaming jobs.

Every sink is idempotent per micro-batch: a retried batch overwrites the
folder of its own batch id, so a restart from the checkpoint neither loses
nor repeats rows. ``trigger`` is passed through to Spark: one minute of
processing time in production, ``{"availableNow": True}`` to drain a replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens import runtime

DRAIN = {"availableNow": True}


def _start(writer, trigger: dict | None):
    writer = writer.trigger(**(trigger or DRAIN))
    query = writer.start()
    return query


def _finish(query, wait: bool):
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def append_files(
    df: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    trigger: dict | None = None,
    wait: bool = True,
):
    """Append a stream to files; Spark's file sink commits each batch exactly once."""
    w = df.writeStream.format(fmt).outputMode("append").option("path", path).option(
        "checkpointLocation", checkpoint
    )
    if partition_by:
        w = w.partitionBy(*partition_by)
    return _finish(_start(w, trigger), wait)


def batch_log(
    df: DataFrame,
    path: str,
    checkpoint: str,
    mode: str = "update",
    fmt: str = "parquet",
    trigger: dict | None = None,
    wait: bool = True,
    on_batch=None,
):
    """Write each micro-batch's output under ``path/batch_id=N`` (overwritten on retry).

    ``on_batch(batch_df, batch_id)`` may transform the batch first.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = on_batch(batch, batch_id) if on_batch else batch
        out.write.mode("overwrite").format(fmt).save(f"{path}/batch_id={batch_id}")

    w = df.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    return _finish(_start(w, trigger), wait)


def read_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """Final state from an update log: each key's row of the highest batch id."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return log.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "batch_id")


def last_batch(log: DataFrame) -> DataFrame:
    """Final output of a complete-mode log: the rows of its highest batch id."""
    top = log.agg(F.max("batch_id").alias("_top"))
    return log.join(top, F.col("batch_id") == F.col("_top")).drop("_top", "batch_id")


def run_dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    """(output folder, checkpoint folder) for a fresh run of ``job``."""
    root = runtime.new_run_dir(spark, job)
    return f"{root}/out", f"{root}/checkpoint"


def kafka_sink(
    df: DataFrame, servers: str, topic: str, checkpoint: str, value: str = "value",
    trigger: dict | None = None, wait: bool = False,
):
    """Publish a stream's ``value`` column as keyless records (needs the Kafka connector)."""
    w = (
        df.select(F.col(value).cast("string").alias("value"))
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
    return _finish(_start(w, trigger), wait)
