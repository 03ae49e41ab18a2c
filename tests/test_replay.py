from occuflow.operators.replay import count_window
from tests.helpers import SITE, rooms


def test_batches_follow_offsets_over_partitions_and_withhold_the_tail(spark):
    far = 1 << 41
    offsets = [0, 1, 2, 3, far, far + 1, far + 2, far + 3, far + 4]
    messages = spark.createDataFrame([("carbonsense", SITE, o % 2, o) for o in offsets], "topic string, site_id long, partition int, offset long")
    found = {r.offset: r.batch_no for r in count_window(messages, rooms(spark)).collect()}
    assert found == {o: i // 4 for i, o in enumerate(offsets[:8])}
