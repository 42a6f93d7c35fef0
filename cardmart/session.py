"""Session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC timestamps, ANSI casts (so parsers use
# try_cast explicitly), and adaptive execution for skewed keys.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "cardmart") -> SparkSession:
    """A local session for tests and timing runs, with the web UI off."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = dict(SESSION_CONF)
    conf.update(
        {
            "spark.sql.shuffle.partitions": str(shuffle_partitions),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "8g",
            "spark.sql.execution.arrow.pyspark.enabled": "true",
        }
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    A cluster names a folder every executor can reach; jobs write their
    lineage cuts and streaming state below it.  Only when the setting is
    unset (a local test run) does this pick a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        root = os.path.join("/tmp", f"cardmart-ckpt-{uuid.uuid4().hex[:12]}")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows, written to a scratch folder and read back.

    Plans over them start from the files.  After a checkpoint Spark still derives conditions from the plan
    behind it, which takes the driver longer from round to round of an iterative job.
    """
    folder = scratch_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def source_status(spark: SparkSession, path: str):
    """What the file system that holds ``path`` says of it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)


def job_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder below the checkpoint root where a job on one input keeps its progress from run to run.

    A folder gets new files, and the job goes on with those.  A single file can
    only be replaced, so its time and size are part of what names the input.
    """
    status = source_status(spark, source)
    told = [status.getPath().toString()]
    if not status.isDirectory():
        told += [str(status.getModificationTime()), str(status.getLen())]
    return os.path.join(checkpoint_root(spark), f"{name}-{hashlib.sha256(' '.join(told).encode()).hexdigest()[:16]}")
