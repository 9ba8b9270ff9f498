"""Tests for the modelling jobs, using held-out accounts and consistency checks across their results."""

import inspect
import math
from dataclasses import replace

import numpy as np
import pytest

from holdfast.cli import jobs
from holdfast.plans import release
from tests.support import average_precision, read_json, roc_auc, run_reference_sql

SMALL_GRIDS = {
    "forest_grid": {
        "trees": (5, 10),
        "depth": (None,),
        "min_leaf": (20,),
        "balanced": (True,),
    },
    "boosted_grid": {
        "trees": (2, 4),
        "depth": (3,),
        "min_leaf_weight": (5,),
        "rate": (0.1,),
    },
}


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("studies")


@pytest.fixture(scope="module")
def gold(tables):
    return run_reference_sql("training_set_build", tables)


@pytest.fixture(scope="module")
def training_size(gold):
    return sum(size - round(size / 5) for size in gold.churn.value_counts())


def test_publish_only_skips_test_set_evaluation(spark, small_tables, tmp_path):
    assert release.final_test_evaluation(
        spark, small_tables, publish_only=True, output=str(tmp_path)
    ).isEmpty()
    assert [path.name for path in tmp_path.iterdir()] == ["registry"]
