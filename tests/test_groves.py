"""Tests for training and scoring large random forests as smaller sub-forests, using synthetic accounts."""

import numpy as np
import pytest

from holdfast.learning import ensembles
from holdfast.learning.blocks import Sample
from holdfast.learning.study import Fold, Study
from holdfast.learning.tree_learners import Forest
from tests.support import to_pandas


def test_large_forest_averages_all_trees_across_subforests(spark, monkeypatch):
    columns = (
        "string(id) AS client_id",
        "id",
        "id % 37 AS usage",
        "int(id % 37 + pmod(hash(id), 30) > 40) AS churn",
    )
    study = Study(spark.range(800).selectExpr(*columns), ["usage"])
    fold = Fold(Sample("id >= 200"), Sample("id < 200"))

    def spy_estimator(learner, encoding):
        subforests.append((learner, encoding.rows))
        return original_estimator(learner, encoding)

    def pivot_by_request(scores_df):
        return (
            to_pandas(scores_df)
            .pivot(index="id", columns="request", values="proba")
            .to_numpy()
        )

    subforests = []
    original_estimator = Forest.estimator
    with monkeypatch.context() as patch:
        patch.setattr(ensembles, "GROVE_LEAVES", 24)
        patch.setattr(Forest, "estimator", spy_estimator)
        actual_df = study.scores(
            [
                (Forest(num_trees, 3, variables=("usage",)), fold)
                for num_trees in (4, 7)
            ],
            ["id"],
        )
    assert [(learner.trees, num_rows) for learner, num_rows in subforests] == [
        (3, 600),
        (3, 600),
        (1, 600),
    ]

    members = study.fit([(learner, fold.learning) for learner, _ in subforests]).members
    subforest_models = ensembles.Ensembles([*members, members[1].first(1)])
    subforest_scores = pivot_by_request(
        subforest_models.score(
            study.table, [(member, fold.held_out) for member in range(4)], ["id"]
        )
    )
    assert not np.allclose(subforest_scores[:, 0], subforest_scores[:, 1])
    assert pivot_by_request(actual_df) == pytest.approx(
        np.column_stack(
            [subforest_scores @ [3, 0, 0, 1] / 4, subforest_scores @ [3, 3, 1, 0] / 7]
        )
    )
