"""Tests for cluster execution: efficient query plans, idempotent task retries and a shared checkpoint directory."""

import re
import subprocess
import sys
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark import TaskContext, cloudpickle

from holdfast.errors import HoldfastError
from holdfast.learning.shapley import ShapleyExplainer
from holdfast.operators import sampling
from holdfast.operators.frames import group_round_robin
from holdfast.plans.portfolio import Portfolio
from holdfast.plans.splits import uniform_account_sample
from holdfast.session import map_concurrently, get_checkpoint_dir
from tests.support import assert_same_rows, symlink_tables, to_pandas


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def many_files(spark, small_tables, tmp_path_factory):
    """Write the monthly batches as one file per core to mimic the layout of a large table."""
    data_dir = tmp_path_factory.mktemp("files")
    batches_df = Portfolio(spark, small_tables).table("monthly_batches")
    batches_df.repartition(spark.sparkContext.defaultParallelism).write.parquet(
        str(data_dir / "monthly_batches.parquet")
    )
    return symlink_tables(small_tables, data_dir, "plan_catalogue", "served_models")


def test_single_row_group_is_repartitioned_across_cores_regardless_of_split_count(
    spark, tables
):
    num_cores = spark.sparkContext.defaultParallelism
    conf_key = "spark.sql.files.openCostInBytes"
    spark.conf.set(conf_key, "100")
    try:
        partition_ids = to_pandas(
            Portfolio(spark, tables).export.selectExpr("spark_partition_id() AS task")
        )
    finally:
        spark.conf.unset(conf_key)
    assert partition_ids.task.nunique() == num_cores


def test_month_filter_is_pushed_down_to_scan(spark, many_files, plan_of):
    assert "EqualTo(mois_lot,2026-02-01)" in plan_of(
        Portfolio(spark, many_files, month="2026-02").batch_inputs()
    )


@pytest.mark.parametrize("job", [uniform_account_sample])
def test_top_k_avoids_global_sort(spark, small_tables, plan_of, job):
    assert "TakeOrderedAndProject" in plan_of(job(spark, small_tables))


def test_round_robin_balances_groups_across_partitions(spark):
    groups_df = (
        group_round_robin(spark.range(64), "id")
        .count()
        .selectExpr("spark_partition_id() AS task")
    )
    partition_sizes = to_pandas(groups_df).task.value_counts()
    assert (
        len(partition_sizes) >= 8 and partition_sizes.max() - partition_sizes.min() <= 1
    )


@pytest.mark.usefixtures("many_partitions")
def test_task_retries_do_not_change_results(spark):
    def fail_once(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 1
        ):
            raise OSError("the executor is gone")

    def inject_failure(df):
        return df.mapInArrow(fail_once, df.schema)

    accounts_df = (
        spark.range(3000)
        .selectExpr("string(id) AS client_id", "int(id % 4 = 0) AS churn")
        .repartition(4)
    )
    assert_same_rows(
        to_pandas(
            inject_failure(sampling.with_stratified_split(inject_failure(accounts_df)))
        ),
        to_pandas(sampling.with_stratified_split(accounts_df)),
    )


def test_concurrent_steps_have_isolated_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=60)

    def run_step(name):
        sc.setLocalProperty("step", name)
        barrier.wait()
        return sc.getLocalProperty("step")

    assert map_concurrently(run_step, ["first", "second"]) == ["first", "second"]


def test_executors_do_not_need_package_installed():
    unpickle_script = "import pickle, sys; sys.modules['holdfast'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(ShapleyExplainer),
        check=True,
    )


def test_cluster_requires_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(HoldfastError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=sc, conf={}))
