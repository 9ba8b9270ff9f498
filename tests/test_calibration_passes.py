"""Tests that calibration avoids redundant scans and materialization, using synthetic scores."""

from holdfast.learning.calibrated import fit_calibrated_models
from holdfast.learning.calibration import fit_sigmoids
from holdfast.learning.linear import Logistic
from holdfast.learning.study import FULL_DATA_FOLD, Study


def test_fit_sigmoids_scans_scores_once(spark):
    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    rows_read = spark.sparkContext.accumulator(0)
    columns = (
        "int(id % 2) AS request",
        "id / 900 AS score",
        "double(pmod(hash(id), 900) < id) AS target",
    )
    scores_df = spark.range(900).selectExpr(*columns)
    *sigmoids, unused_sigmoid = fit_sigmoids(
        scores_df.mapInArrow(count_rows, scores_df.schema), 3
    )
    assert rows_read.value == 900
    assert all(sigmoid.slope > 2 for sigmoid in sigmoids) and unused_sigmoid.slope == 0


def test_served_model_does_not_materialize_held_out_scores(spark, monkeypatch):
    monkeypatch.delattr("holdfast.learning.calibrated.materialise")
    columns = (
        "string(id) AS client_id",
        "array(id) AS places",
        "id",
        "int(pmod(hash(id), 900) < id) AS churn",
    )
    study = Study(spark.range(900).selectExpr(*columns), ["id"])
    (model,) = fit_calibrated_models(
        study, Logistic(variables=("id",)), [FULL_DATA_FOLD], ["served"]
    )["served"]
    ((_, sigmoid),) = model.copies
    assert 0.8 < sigmoid.slope < 1.2
