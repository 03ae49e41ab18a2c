"""Physical-plan properties of the default paths."""

import os

from occuflow.operators.decode import decode_messages
from occuflow.plans import inputs, occupancy


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_occupancy_path_has_no_python_udf(spark, small_tables):
    plan = _plan(occupancy.predictions(spark, small_tables))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_scan_prunes_columns(spark, small_tables):
    plan = _plan(occupancy.hourly_room_climate(spark, small_tables))
    sites_scans = [line for line in plan.splitlines() if "sites.parquet" in line or "ReadSchema" in line]
    assert all("display_name" not in line for line in sites_scans)
    assert os.path.basename(small_tables) == "sf0.001"


def test_accepted_rows_scan_the_log_once(spark, small_tables):
    plan = _plan(occupancy.predictions(spark, small_tables))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "sensor_messages" in line]
    assert len(scans) == 1


def test_backfill_of_all_dates_decodes_the_log_once(spark, small_tables, monkeypatch):
    decoded = []
    monkeypatch.setattr(inputs, "decode_messages", lambda *given: decoded.append(1) or decode_messages(*given))
    assert occupancy.prediction_backfill_job(spark, small_tables).count() > 0
    assert len(decoded) == 1
