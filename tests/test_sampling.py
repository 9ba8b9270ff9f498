"""Test that splits, folds and samples have exact sizes, are uniform and do not depend on partitioning."""

import pytest

from holdfast.errors import ProtocolError
from holdfast.learning.study import FIVE_FOLDS, with_folds
from holdfast.operators import sampling
from tests.support import assert_same_rows, to_pandas

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.range(2011).selectExpr(
        "format_string('%05d', id) AS client_id", "int(id < 403) AS churn"
    )


def test_split_holds_out_20_percent_of_each_class(labelled):
    split = to_pandas(sampling.with_stratified_split(labelled))
    test_set = split[split.subset == "test"]
    assert test_set.churn.value_counts().to_dict() == {0: 322, 1: 81}
    assert test_set.client_id.astype(int).mean() == pytest.approx(1005, abs=80)


def test_split_depends_on_seed_but_not_partitioning(labelled):
    split = to_pandas(sampling.with_stratified_split(labelled))
    assert_same_rows(
        to_pandas(sampling.with_stratified_split(labelled.repartition(3))), split
    )
    joined = split.merge(
        to_pandas(sampling.with_stratified_split(labelled, seed=1)), on="client_id"
    )
    assert (joined.subset_x == joined.subset_y).mean() == pytest.approx(0.68, abs=0.04)


def test_folds_are_stratified_and_independent_between_repetitions(labelled):
    folds = to_pandas(sampling.assign_fold_positions(labelled, 3)).assign(
        fold=lambda pdf: pdf.place % 5
    )
    sizes = folds.groupby(["repetition", "churn", "fold"]).size().unstack()
    assert (sizes.max(axis=1) - sizes.min(axis=1) <= 1).all()
    folds_by_repetition = folds.pivot(
        index="client_id", columns="repetition", values="fold"
    )
    assert (folds_by_repetition[0] == folds_by_repetition[2]).mean() == pytest.approx(
        0.2, abs=0.04
    )


def test_inner_folds_split_training_rows_evenly(labelled):
    outer_fold = FIVE_FOLDS[3]
    inner_exprs = (
        f"int({fold.held_out.rows}) AS inner{i}"
        for i, fold in enumerate(outer_fold.inner_folds())
    )
    flags = to_pandas(
        with_folds(labelled, 1).selectExpr(
            "churn", f"{outer_fold.learning.rows} AS learning", *inner_exprs
        )
    )
    assert (flags.filter(like="inner").sum(axis=1) == flags.learning).all()
    sizes = flags.groupby("churn").sum().filter(like="inner")
    assert (sizes.max(axis=1) - sizes.min(axis=1) <= 1).all()


def test_uniform_sample_has_exact_size(labelled):
    sample = to_pandas(sampling.sample_uniformly(labelled, 500))
    assert sample.client_id.nunique() == 500
    assert sample.client_id.astype(int).mean() == pytest.approx(1005, abs=80)
    assert_same_rows(
        to_pandas(sampling.sample_uniformly(labelled.repartition(5), 500)), sample
    )
    assert sampling.sample_uniformly(labelled, 5000).count() == 2011


def test_leakage_check_rejects_test_accounts_in_training_data(labelled):
    split = sampling.with_stratified_split(labelled)
    sampling.check_no_test_leakage(split.where("subset = 'train'"), split)
    with pytest.raises(ProtocolError, match="403"):
        sampling.check_no_test_leakage(labelled, split)
