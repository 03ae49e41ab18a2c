"""Session settings and shared storage locations.

Every job works in UTC: reading dates and hours are UTC calendar values.
Jobs that write tables (stores, reject lists, streaming checkpoints) put them
under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, which every date and hour rule assumes."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for tables that jobs write: ``spark.checkpoint.dir``.

    Where it is unset, the SQL warehouse folder serves, which the driver and
    all executors of a session share as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/occuflow/{job}/{uuid.uuid4().hex}"


def materialize(df, name: str):
    """Write ``df`` once as a table in a new folder under the shared root and read it back.

    Used where a job reads an expensive intermediate more than once: the
    intermediate is computed a single time, its lineage is cut, and the table
    survives the loss of the executors that wrote it.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
