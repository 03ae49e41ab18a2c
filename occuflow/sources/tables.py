"""Readers for the landed input tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a tables
folder. Readers select only the columns a job needs, so the scan prunes the
rest, and filters placed after them reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` under ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def sensor_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic log: key, value, topic, partition, offset, timestamp."""
    return read_table(spark, tables_dir, "sensor_messages")


def sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sites")


def rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rooms")


def registered_rooms(rooms_df: DataFrame) -> DataFrame:
    """Distinct registered (site_id, room_id) pairs; repeated registry rows count once."""
    return rooms_df.select("site_id", "room_id").dropDuplicates()


def site_frame_sizes(rooms_df: DataFrame) -> DataFrame:
    """Per site, n: the number of distinct registered room ids (a frame's expected size)."""
    return rooms_df.groupBy("site_id").agg(F.countDistinct("room_id").cast("int").alias("n"))


def controller_sizes(rooms_df: DataFrame) -> DataFrame:
    """Per (site_id, room_id): its controller and that controller's number of distinct rooms.

    A thermostat controller publishes one array element per room it serves.
    """
    per_room = rooms_df.select("site_id", "room_id", "controller").dropDuplicates(
        ["site_id", "room_id"]
    )
    sizes = per_room.groupBy("site_id", "controller").agg(
        F.count("*").cast("int").alias("controller_n")
    )
    return per_room.join(sizes, ["site_id", "controller"])
