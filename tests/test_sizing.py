from tillcast.operators.sizing import broadcast_if_small


def _is_broadcast_hint(df):
    return "broadcast" in df._jdf.queryExecution().logical().toString().lower()


def test_small_side_is_marked_for_broadcast(spark):
    assert _is_broadcast_hint(broadcast_if_small(spark.range(10), max_rows=100))


def test_large_side_stays_a_shuffle_join(spark):
    assert not _is_broadcast_hint(broadcast_if_small(spark.range(1000), max_rows=100))
