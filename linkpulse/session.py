"""Session helpers: a configured SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[8]", shuffle_partitions: int = 8,
                  app_name: str = "linkpulse", extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC time, AQE on, no UI."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "8g"))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and state tables.

    On a cluster this is whatever `spark.checkpoint.dir` names; when it is unset
    (local runs and tests) a fresh folder under the system temp dir is set.
    """
    conf = spark.conf.get(CHECKPOINT_CONF, None)
    if conf:
        return conf.rstrip("/")
    path = tempfile.mkdtemp(prefix="linkpulse-ckpt-")
    spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    if "://" in root:
        import uuid
        return f"{root}/{name}-{uuid.uuid4().hex}"
    os.makedirs(root, exist_ok=True)
    return tempfile.mkdtemp(prefix=f"{name}-", dir=root)


def stored(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """`df` written once, to `folder`/`name` or a new shared folder, and read back."""
    path = f"{folder}/{name}" if folder else f"{job_dir(df.sparkSession, name)}/data"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
