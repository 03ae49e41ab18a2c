from datetime import datetime

from occuflow.plans import occupancy


def test_batch_job_takes_any_model(spark, small_tables, tmp_path):
    """A fitted pipeline or a plain ``predict`` object stands in the place of the default rule."""
    from occuflow.operators import scoring

    class Always:
        def predict(self, matrix):
            return [1] * len(matrix)

    found = occupancy.occupancy_batch_job(spark, small_tables, score=lambda r: scoring.score_with_predict(r, Always))
    assert found.count() > 0 and found.where("occupancy <> 1").count() == 0
