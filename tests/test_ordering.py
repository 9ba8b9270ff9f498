"""Test ranks, running totals and quantiles against pandas and NumPy, using groups that span partitions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from holdfast.errors import ResultTooLargeError
from holdfast.operators.frames import broadcast_if_small, collect_small
from holdfast.operators.ordering import top_n_per_group, ranked, with_running_totals
from holdfast.operators.passes import FAN_IN, tree_sum_by_key
from holdfast.operators.quantiles import (
    compute_medians,
    compute_quantiles,
    get_quantile_levels,
)
from holdfast.session import materialise
from tests.support import assert_same_rows, to_pandas

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def rows(spark):
    """Generate skewed data with one dominant group, a null group key and a third of the values tied."""
    return spark.range(5000, numPartitions=7).selectExpr(
        "id",
        "CASE WHEN id % 10 < 7 THEN 'large' WHEN id % 10 < 9 THEN NULL ELSE string(id % 40) END AS team",
        "CASE WHEN id % 3 = 0 THEN 5D WHEN id % 17 > 0 THEN pmod(hash(id), 4000) / 100 - 10 END AS amount",
    )


def sort_and_group(df):
    sorted_pdf = to_pandas(df).sort_values(["amount", "id"], ascending=[False, True])
    return sorted_pdf, sorted_pdf.groupby("team", dropna=False)


def test_ranks_span_partitions(rows):
    expected, groups = sort_and_group(rows)
    actual = ranked(rows, [F.desc("amount"), "id"], ["team"], size="size")
    assert_same_rows(
        to_pandas(actual),
        expected.assign(rang=groups.cumcount() + 1, size=groups.id.transform("size")),
    )


def test_ranking_splits_skewed_group_across_partitions(rows):
    partition_ids = to_pandas(
        ranked(rows, ["amount", "id"], ["team"]).select(
            F.spark_partition_id().alias("task")
        )
    )
    assert partition_ids.task.value_counts(normalize=True).max() < 0.25


def test_running_totals_span_partitions(rows):
    expected, groups = sort_and_group(rows)
    actual = with_running_totals(rows, [F.desc("amount"), "id"], ["id"], ["team"])
    assert_same_rows(
        to_pandas(actual),
        expected.assign(
            id_through=groups.id.cumsum(), id_total=groups.id.transform("sum")
        ),
    )


def test_running_totals_use_one_shuffle_and_span_arrow_batches(
    spark, rows, monkeypatch, capsys
):
    def explain_and_materialise(df):
        df.explain()
        return materialise(df)

    monkeypatch.setattr(
        "holdfast.operators.ordering.materialise", explain_and_materialise
    )
    (expected, groups), config_key = (
        sort_and_group(rows),
        "spark.sql.execution.arrow.maxBytesPerBatch",
    )
    spark.conf.set(config_key, 500)
    try:
        actual = with_running_totals(rows, [F.desc("amount"), "id"], ["id"], ["team"])
    finally:
        spark.conf.unset(config_key)
    actual.explain()
    assert capsys.readouterr().out.count(" Exchange ") == 1
    assert_same_rows(to_pandas(actual), expected.assign(id_through=groups.id.cumsum()))


def test_running_totals_produce_balanced_partitions(rows):
    totals_df = with_running_totals(rows, ["amount", "id"], ["id"])
    partition_shares = to_pandas(
        totals_df.withColumn("task", F.spark_partition_id())
    ).task.value_counts(normalize=True)
    assert len(partition_shares) == 8 and partition_shares.max() < 0.2


@pytest.mark.parametrize("count", [0, 3, 2000])
def test_top_n_per_group(rows, count):
    _, groups = sort_and_group(rows)
    assert_same_rows(
        to_pandas(top_n_per_group(rows, [F.desc("amount"), "id"], count, ["team"])),
        groups.head(count),
    )


def test_quantiles_are_exact(rows):
    actual = compute_quantiles(rows, ["amount", "id"], get_quantile_levels(20))
    for name, values in to_pandas(rows)[["amount", "id"]].items():
        assert actual[name] == pytest.approx(
            np.nanquantile(values, np.linspace(0, 1, 21)), abs=1e-9
        )


def test_medians_of_one_two_and_no_values(rows):
    columns = {
        "one": "IF(id = 4, id, NULL)",
        "two": "IF(id IN (2, 9), id, NULL)",
        "none": "NULL",
    }
    assert compute_medians(rows, columns) == {"one": 4, "two": 5.5, "none": None}


def test_tree_sum_by_key_merges_partial_sums(spark):
    def aggregate_by_parity(batch):
        for parity, ids in pd.Series(batch["id"]).groupby(batch["id"].to_numpy() % 2):
            yield (int(parity),), np.array([len(ids), ids.sum()])

    totals = tree_sum_by_key(
        spark.range(1000, numPartitions=2 * FAN_IN + 1), aggregate_by_parity
    )
    assert {key: total.tolist() for key, total in totals.items()} == {
        (0,): [500, 249_500],
        (1,): [500, 250_000],
    }


def test_collect_small_raises_instead_of_truncating(rows):
    with pytest.raises(ResultTooLargeError):
        collect_small(rows, bound=4999)


def test_dataframe_over_threshold_is_not_broadcast_or_truncated(rows, capsys):
    df = broadcast_if_small(rows, bound=100)
    df.explain(extended=True)
    assert "broadcast" not in capsys.readouterr().out.lower()
    assert df.count() == 5000
