"""Session settings the jobs are written for, and the shared checkpoint folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit every job in the package: adaptive execution re-plans
# joins and partition counts from runtime sizes and splits skewed partitions.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "urbanlens", driver_memory: str = "8g") -> SparkSession:
    """A session for local runs and tests; clusters pass their own settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", driver_memory)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, named by ``spark.checkpoint.dir``.

    A cluster names a folder that every executor can reach; leaving it unset
    there is an error, because executors cannot read one machine's own disk.
    A local run or a test without the setting gets a fresh private folder,
    which later calls in the same session share.
    """
    context = spark.sparkContext
    current = context.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="urbanlens-checkpoints-")
    context.setCheckpointDir(configured)
    return context.getCheckpointDir() or configured


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """The path of a folder under the shared root that no other call uses; Spark creates it on writing."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that later steps see the same rows and never redo them."""
    folder = new_run_folder(spark, purpose)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
