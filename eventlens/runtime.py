"""Session helpers: where jobs keep state, and how they cut lineage.

Streaming checkpoints, staged tables and ``DataFrame.checkpoint`` files all live
under the folder the cluster names in ``spark.checkpoint.dir``. Only when that
setting is absent (a local session) is a private scratch folder chosen.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from functools import cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


@cache
def _private_root() -> str:
    return tempfile.mkdtemp(prefix="eventlens-")


def state_root(spark: SparkSession) -> str:
    """The shared state folder of this session; a local session without one gets a private folder."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        root = _private_root()
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the state root."""
    return f"{state_root(spark)}/{job}/{uuid.uuid4().hex}"


def read_if_there(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None if its path does not exist; other errors are raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder."""
    state_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared state folder and read back."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dense_ids(df: DataFrame, name: str) -> DataFrame:
    """``df`` with an int column that numbers its rows from 0 without gaps, however many partitions it has."""
    rows = cut_lineage(df.select(*df.columns, F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row")))
    offsets, before = [], 0
    for part, count, first in sorted(rows.groupBy("_part").agg(F.count("*"), F.min("_row")).collect()):
        offsets.append((part, before - first))
        before += count
    shift = F.broadcast(df.sparkSession.createDataFrame(offsets, "_part int, _shift long"))
    return rows.join(shift, "_part").select(*df.columns, (F.col("_row") + F.col("_shift")).cast("int").alias(name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a narrow input over the cluster before CPU-heavy per-row work.

    A scan of a store with many files already has enough tasks and is left
    alone; a source with fewer partitions than the default parallelism (one
    large file, one row group) is redistributed round-robin so that JSON
    decoding or tokenising is not done by a single task.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


class RoundKeeper:
    """Holds the state of an iterative job from one round to the next.

    Every round's result is persisted (memory, spilling to disk); every
    ``every`` rounds it is checkpointed to the shared folder instead, so the
    plan and any recomputation after a lost executor stay a few rounds deep.
    Call :meth:`settle` once the round's own action has run: it releases the
    rounds the current one replaced.
    """

    def __init__(self, every: int = 5) -> None:
        self.every = max(1, every)
        self.round = 0
        self._held: list[DataFrame] = []

    def keep(self, df: DataFrame, eager: bool = False) -> DataFrame:
        from pyspark import StorageLevel

        self.round += 1
        if self.round % self.every == 0:
            kept = cut_lineage(df)
        else:
            kept = df.persist(StorageLevel.MEMORY_AND_DISK)
            if eager:
                kept.count()
        self._held.append(kept)
        return kept

    def settle(self) -> None:
        for old in self._held[:-1]:
            old.unpersist()
        self._held = self._held[-1:]
