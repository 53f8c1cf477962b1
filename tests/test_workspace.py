"""On a cluster, intermediate results are written to the configured shared directory, never to local disk."""

from unittest.mock import Mock

import pytest

from hoopline.sources import tables
from hoopline.sources.workspace import materialize, resolve_output_dir, get_shared_dir


def make_session(master, checkpoint_dir):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_cluster_uses_configured_checkpoint_dir():
    spark = make_session("yarn", "hdfs:///scratch")
    get_shared_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_session("yarn", None))


def test_default_output_dirs_are_unique_and_under_shared_dir(spark):
    first_dir, second_dir = (
        resolve_output_dir(spark, None, "report") for _ in range(2)
    )
    assert first_dir != second_dir and first_dir.startswith(get_shared_dir(spark))


def test_only_small_input_is_repartitioned_to_default_parallelism(
    spark, small_dir, monkeypatch
):
    logs = tables.read_table(spark, small_dir, "game_logs")
    assert (
        tables.repartition_small_input(logs).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(tables, "_BYTES_PER_SCAN_TASK", 1)
    assert tables.repartition_small_input(logs) is logs


def test_materialized_result_is_not_recomputed(spark):
    materialized_df = materialize(
        spark.range(3).selectExpr(
            "java_method('java.util.UUID', 'randomUUID') AS token"
        )
    )
    assert materialized_df.collect() == materialized_df.collect()
