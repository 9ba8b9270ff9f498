"""Test batched generation of random permutations, using synthetic IDs."""

import pytest

from holdfast.learning.study import with_array_columns
from holdfast.operators import sampling


@pytest.mark.parametrize("accounts", [0, 500])
def test_array_based_permutations_match_row_based_permutations(
    spark, monkeypatch, accounts
):
    monkeypatch.setattr(sampling, "RANGE_DRAWS", 3)
    monkeypatch.setattr(sampling, "BLOCK_PLACES", 200)
    df = spark.range(accounts).selectExpr("string(id) AS client_id")
    positions_df = sampling.with_shuffle_position(
        sampling.repeated(df, "trial", 3), "labels", 7, ["trial"]
    )
    actual = sampling.compute_shuffle_positions(df, "places", "labels", 7, 3)
    assert sorted(actual.collect()) == sorted(
        with_array_columns(df, positions_df, "trial", places="place").collect()
    )
