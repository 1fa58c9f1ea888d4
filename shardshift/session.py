"""Workspace helpers: where jobs put staging tables, checkpoints and stream state.

Everything a job writes goes below the folder named by ``spark.checkpoint.dir``
so that, on a cluster, it lands in shared storage that every executor sees.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for job state, read from ``spark.checkpoint.dir``, with its scheme."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return with_scheme(spark, root)


def with_scheme(spark: SparkSession, folder: str) -> str:
    """``folder`` as Spark reads it: without a scheme it lies in the cluster's default store.

    Tasks that open files themselves then look there too.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.makeQualified(path).toString().rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """A fresh, unique path below the scratch root (not created here)."""
    return f"{scratch_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def fresh_database(spark: SparkSession, prefix: str = "shardshift") -> str:
    """Create an empty database in a new folder below the scratch root."""
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    location = new_folder(spark, name) + ".db"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name


def checkpoint(df: DataFrame) -> DataFrame:
    """Cut the lineage of an iterative job by writing ``df`` to the checkpoint folder.

    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_root(df.sparkSession))
    return df.checkpoint(eager=True)


def session_time_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone", "UTC")
