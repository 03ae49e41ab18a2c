"""History and latest-state jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from occuflow.operators import decode, history
from occuflow.plans.inputs import decoded_log, readings, readings_once
from occuflow.session import materialize, run_folder
from occuflow.sources import tables


def lux_history(spark: SparkSession, tables_dir: str, n: int = 15) -> DataFrame:
    """Each registered room's last ``n`` light points, oldest first."""
    light = decode.light_readings(decoded_log(spark, tables_dir))
    return history.lux_history(light, tables.rooms(spark, tables_dir), n)


def retain_recent_minutes(spark: SparkSession, tables_dir: str, n: int = 15) -> DataFrame:
    """Each site's recorded minutes ranked newest first; the last ``n`` are kept.

    The distinct minutes are written once: ranking reads them twice.
    """
    minutes = materialize(readings(spark, tables_dir).select("site_id", "timestamp").distinct(), "minutes")
    return history.retain_recent_minutes(minutes, n)


def latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest usable value of each measure group per registered room, computed lazily."""
    return history.room_latest_readings(readings(spark, tables_dir), tables.rooms(spark, tables_dir))


def room_latest_readings(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Upsert the latest-state table keyed by (site_id, room_id) and read it back.

    The merge keeps, per room and measure group, the reading with the greatest
    (timestamp, offset) of the table and the new input, so late data never
    overwrites newer values.
    """
    from occuflow.streaming.latest_state import read_latest_state, upsert_latest_state

    table = table or f"{run_folder(spark, 'room_latest_readings')}/latest_state"
    r = readings(spark, tables_dir)
    rooms = tables.rooms(spark, tables_dir)
    upsert_latest_state(history.latest_state_structs(r, rooms), table)
    return history.latest_state_columns(read_latest_state(spark, table))


def silent_rooms(spark: SparkSession, tables_dir: str, quiet_minutes: int = 15) -> DataFrame:
    """Registered rooms of reporting sites that stopped sending usable readings."""
    r = readings_once(spark, tables_dir)
    rooms = tables.rooms(spark, tables_dir)
    return history.silent_rooms(history.room_latest_readings(r, rooms), r, rooms, quiet_minutes)
