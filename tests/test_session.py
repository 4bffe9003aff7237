"""Session helpers: scoped settings, the checkpoint root and the broadcast bound."""

import pytest

from mergewatch.operators.joins import fits_broadcast
from mergewatch.session import checkpoint_root, scratch_path, session_conf


def test_session_conf_restores_previous_values(spark):
    key = "spark.sql.parquet.outputTimestampType"
    before = spark.conf.get(key)
    with session_conf(spark, {key: "TIMESTAMP_MICROS"}):
        assert spark.conf.get(key) == "TIMESTAMP_MICROS"
    assert spark.conf.get(key) == before
    with pytest.raises(RuntimeError):
        with session_conf(spark, {key: "TIMESTAMP_MILLIS"}):
            raise RuntimeError("inside")
    assert spark.conf.get(key) == before


def test_scratch_folders_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a.startswith(root + "/mergewatch/x-") and a != b


def test_broadcast_bound_is_exact(spark):
    df = spark.range(0, 100)
    assert fits_broadcast(df, 100)
    assert not fits_broadcast(df, 99)
    assert fits_broadcast(spark.range(0, 0), 0)
