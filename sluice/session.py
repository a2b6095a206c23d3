"""Session settings and the shared work folder of a job.

Jobs that write tables, checkpoints or stream state put them under the folder the
cluster names in ``spark.checkpoint.dir``: it is shared by every executor and
survives the loss of any one of them.  Only a local session without that setting
gets a private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings this library is designed around; ``build_session`` applies them and a
# cluster's own configuration should carry the same values.
TASK_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SKEW_BYTES = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
RECOMMENDED_CONF = {
    TASK_BYTES: "8m",
    SKEW_BYTES: "16m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "sluice", **conf: str) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def in_small_tasks(spark: SparkSession) -> SparkSession:
    """``spark``, with 8 MB of shuffled rows a task where the session keeps Spark's 64.

    Rows of keys and times take a few bytes in a shuffle and some hundred in a sort or a
    hash table, so that 64 MB of them fill a task's memory and spill.  For the same reason a
    join splits the rows of a frequent key from 16 MB on instead of 256.
    """
    if spark.conf.get(SKEW_BYTES) in ("256MB", "268435456b"):
        spark.conf.set(SKEW_BYTES, RECOMMENDED_CONF[SKEW_BYTES])
    if spark.conf.get(TASK_BYTES) in ("64MB", "67108864b"):
        spark.conf.set(TASK_BYTES, RECOMMENDED_CONF[TASK_BYTES])
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir``, else a local private one.

    A session that is not local and names no checkpoint folder is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    root = tempfile.mkdtemp(prefix="sluice-work-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work folder."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write a frame to the shared work folder and read it back, which ends its lineage."""
    spark = df.sparkSession
    path = new_run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
