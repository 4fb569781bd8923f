"""Session settings and shared locations.

``build_session`` gives the settings the jobs are written for: adaptive query
execution with partition coalescing and skew-join splitting, UTC session time
(times are zone-less), ANSI arithmetic and no web UI. On a cluster the same keys
are set by the deployment; the jobs never assume a local file system.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

SCALE_CONFIG: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the library's settings; ``checkpoint_dir`` must be a shared folder."""
    b = SparkSession.builder.master(master).appName("shareledger")
    conf = dict(SCALE_CONFIG)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for tables that jobs write: ``spark.checkpoint.dir``, else the warehouse.

    Holds stream checkpoints, written snapshots and the rounds of iterative jobs.
    """
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_runs")
    )


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    return os.path.join(checkpoint_root(spark), job, uuid.uuid4().hex)


def folder_for(spark: SparkSession, job: str, *inputs: str) -> str:
    """The folder under the checkpoint root that belongs to ``job`` over these input files as they are now.

    It is the same in every run until a file is added, replaced or removed.
    """
    files = spark.read.format("binaryFile").load(list(inputs)).select("path", "modificationTime", "length")
    state = files.agg(F.sha2(F.concat_ws("\n", F.array_sort(F.collect_list(F.to_json(F.struct("*"))))), 256)).first()[0]
    return os.path.join(checkpoint_root(spark), job, state)


class Scratch:
    """Numbered Parquet tables in one fresh folder under the checkpoint root.

    Iterative jobs write each round here and read it back, which cuts the lineage
    and lets the planner size the next round from the files.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_folder(spark, job)
        self._n = 0

    def settle(self, df):
        self._n += 1
        path = os.path.join(self.folder, f"t{self._n:05d}")
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def append(self, name, df):
        """Add rows to the table ``name`` of this run and return all of it."""
        path = os.path.join(self.folder, name)
        df.write.mode("append").parquet(path)
        return self.spark.read.parquet(path)
