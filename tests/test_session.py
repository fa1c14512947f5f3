from placeweave.session import RUNTIME_SETTINGS, apply_runtime_settings, shuffle_partitions_for


def test_partition_sizing():
    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(100 * 1024**4) == 409600


def test_settings_apply_without_overriding_explicit_ones(spark):
    before = {k: spark.conf.get(k, None) for k in list(RUNTIME_SETTINGS) + ["spark.sql.adaptive.coalescePartitions.initialPartitionNum"]}
    try:
        applied = apply_runtime_settings(spark, input_bytes=10 * 1024**3)
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
        assert applied["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == "40"
        assert "spark.sql.shuffle.partitions" not in applied
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
