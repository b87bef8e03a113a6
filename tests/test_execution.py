from types import SimpleNamespace

import pytest

from feedscope import execution
from feedscope.cli import discover_jobs
from tests.support import physical_plan


def test_lookup_table_is_broadcast_only_within_row_limit(spark, monkeypatch):
    monkeypatch.setattr(execution, "MAX_BROADCAST_ROWS", 10)
    df = spark.range(100)
    assert "BroadcastHashJoin" in physical_plan(
        df.join(execution.with_join_hint(spark.range(10)), "id")
    )
    assert "SortMergeJoin" in physical_plan(
        df.join(execution.with_join_hint(spark.range(11)), "id")
    )


def test_partition_count_scales_with_input_size(spark):
    rows_per_task = execution.INPUT_BYTES_PER_TASK // 8
    cores = spark.sparkContext.defaultParallelism
    partition_counts = [
        execution.estimate_num_partitions(spark.range(n * rows_per_task))
        for n in (0, 50, 500, 10**6)
    ]
    assert partition_counts == [cores, 50, 500, execution.MAX_TASKS]


def test_unknown_input_size_falls_back_to_shuffle_partitions(spark):
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.emptyRDD(), "id long, text string"
    ).select("id")
    assert execution.estimate_num_partitions(unknown_size_df) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_rejects_cluster_without_shared_storage():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        execution.get_shared_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.sql.warehouse.dir": "file:/w"}
            )
        )


def test_shared_dir_falls_back_to_warehouse_without_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "hdfs:///warehouse/"}
    )
    assert (
        execution.get_shared_dir(session) == "hdfs:///warehouse/feedscope-checkpoints"
    )


def test_default_output_dirs_are_unique_and_in_shared_storage(spark):
    first = execution.resolve_output_dir(spark, None)
    second = execution.resolve_output_dir(spark, None)
    assert first != second
    assert first.startswith(execution.get_shared_dir(spark))


def test_run_concurrently_preserves_result_order_and_propagates_exceptions(spark):
    assert execution.run_concurrently(spark.range(3).count, spark.range(5).count) == [
        3,
        5,
    ]
    with pytest.raises(ZeroDivisionError):
        execution.run_concurrently(spark.range(3).count, lambda: 1 / 0)


@pytest.mark.parametrize(
    "name", ["arm_subsamples", "poisson_bootstrap_draws", "weekly_audience_approx"]
)
def test_recomputation_is_deterministic_after_shuffle_file_loss(
    spark, odd_dir, no_broadcasts, name
):
    result = discover_jobs()[name](spark, odd_dir)
    expected = result.collect()
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(result.collect()) == sorted(expected)
