"""Where jobs write tables and checkpoints.

Intermediate and output tables go under the shared folder the cluster names in
`spark.checkpoint.dir`, never under a machine-local temporary folder, so that
written data survives the loss of any executor.
"""

from __future__ import annotations

import uuid
from urllib.parse import urlparse

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


WAREHOUSE_SETTING = "spark.sql.warehouse.dir"
WAREHOUSE_SUBDIR = "_taxilens_work"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    When the session names none, the work goes to a folder inside the
    session's warehouse, the other location a Spark deployment configures
    for data every executor can reach. On a cluster that folder must not be a
    local one, which other machines can't read: ValueError.
    """
    d = spark.conf.get(CHECKPOINT_SETTING, None) or spark.sparkContext.getCheckpointDir()
    if not d:
        warehouse = spark.conf.get(WAREHOUSE_SETTING)
        if urlparse(warehouse).scheme == "file" and not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_SETTING} to a folder that all executors share")
        d = f"{warehouse.rstrip('/')}/{WAREHOUSE_SUBDIR}"
    return d.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


class StepTables:
    """Materialises the steps of an iterative job as Parquet tables under one
    new folder in the shared folder, cutting lineage with a single write per
    step. Reading a step back gives a plan that starts at its files, so a
    lost executor recomputes nothing before the last written step.

    `release(keep)` deletes the step folders this object wrote, except the
    ones still read by the DataFrames in `keep`; it touches nothing else.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = fresh_dir(spark, label)
        self.paths: list[str] = []

    def put(self, df):
        path = f"{self.root}/step-{len(self.paths):06d}"
        self.paths.append(path)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def release(self, keep=()) -> None:
        used = set()
        for df in keep:
            used.update(_plain(str(f).rsplit("/", 1)[0]) for f in df.inputFiles())
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for p in self.paths:
            if _plain(p) in used:
                continue
            path = jvm.org.apache.hadoop.fs.Path(p)
            fs = path.getFileSystem(conf)
            if fs.exists(path):
                fs.delete(path, True)


def _plain(path: str) -> str:
    """A path without scheme or authority, for comparing path spellings."""
    return urlparse(path).path.rstrip("/") or path
