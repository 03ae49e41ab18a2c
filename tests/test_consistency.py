"""Cross-checks between jobs that state the same facts in different shapes."""

from occuflow.plans import occupancy


def test_batch_job_equals_lazy_predictions(spark, small_tables):
    cols = ["site_id", "timestamp", "room_id", "occupancy"]
    stored = sorted(tuple(r) for r in occupancy.occupancy_batch_job(spark, small_tables).select(*cols).collect())
    lazy = sorted(tuple(r) for r in occupancy.predictions(spark, small_tables).select(*cols).collect())
    assert stored == lazy


def test_rerun_of_batch_job_does_not_duplicate(spark, small_tables, tmp_path):
    store = str(tmp_path / "store")
    first = occupancy.occupancy_batch_job(spark, small_tables, store_path=store, folder=str(tmp_path / "a")).count()
    second = occupancy.occupancy_batch_job(spark, small_tables, store_path=store, folder=str(tmp_path / "b")).count()
    assert first == second > 0


def test_backfill_replaces_only_chosen_dates(spark, small_tables, tmp_path):
    store = str(tmp_path / "store")
    full = occupancy.prediction_backfill_job(spark, small_tables, store_path=store)
    rows = sorted(tuple(r) for r in full.collect())
    dates = sorted({str(r[-1]) for r in rows})
    again = occupancy.prediction_backfill_job(spark, small_tables, dates=dates[:1], store_path=store)
    assert sorted(tuple(r) for r in again.collect()) == rows


def test_reconciled_sources_differ_only_where_listed(spark, small_tables):
    """Each reconciliation lists keys on which its two sources disagree, once each."""
    from occuflow.plans import polls, push, thermo

    pushed = push.push_topic_reconcile(spark, small_tables)
    assert pushed.where("pushed = logged").count() == 0
    for found in (pushed, polls.light_source_reconcile(spark, small_tables), thermo.thermo_file_topic_reconcile(spark, small_tables)):
        keys = [c for c in found.columns if c in ("topic", "site_id", "site_code", "controller", "minute", "timestamp", "file_minute", "room_id")]
        assert found.groupBy(*keys).count().where("count > 1").count() == 0
