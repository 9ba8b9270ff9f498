"""Test ranking metrics for multiple score sets packed into arrays, using synthetic scores."""

import numpy as np
import pandas as pd
import pytest

from holdfast.learning import blocks
from holdfast.learning.blocks import Sample
from holdfast.operators import packed_ranking
from tests.support import average_precision, roc_auc


@pytest.fixture(scope="module")
def rows():
    """Generate predictions where half of the rows share one score and many others are tied."""
    rng = np.random.default_rng(3)
    proba = np.where(rng.random(3000) < 0.5, 0.25, rng.random(3000).round(3))
    return pd.DataFrame(
        {
            "serial": np.arange(3000),
            "proba": proba,
            "churn": (rng.random(3000) < proba).astype(int),
        }
    )


def test_ranking_metrics_are_computed_exactly_in_bounded_batches(
    spark, rows, monkeypatch
):
    class StubModel:
        variables = ("proba",)

        def predict(self, block, indices):
            return block.numbers("proba")[indices]

    def spy_packed_quality(*args):
        result = packed_ranking.packed_quality(*args)
        batch_sizes.append(sum(metrics["accounts"] for metrics in result.values()))
        return result

    batch_sizes = []
    monkeypatch.setattr(blocks, "packed_quality", spy_packed_quality)
    monkeypatch.setattr(blocks, "WAVE_SCORES_PER_ROW", 2)
    monkeypatch.setattr(blocks, "LEAST_WAVE_SCORES", 0)
    monkeypatch.setattr(packed_ranking, "SLICE_SCORES", 200)
    samples = [
        *(Sample(f"serial % 3 <> {i}") for i in range(3)),
        Sample("churn = 1"),
        Sample("false"),
    ]
    actual = blocks.quality(
        spark.createDataFrame(rows), [(StubModel(), sample) for sample in samples]
    )

    churners = rows.churn.sum()
    assert batch_sizes == [2 * len(rows), churners] and 4 not in actual
    assert actual[3] == {
        "accounts": churners,
        "churners": churners,
        "average_precision": None,
        "roc_auc": None,
    }
    for i in range(3):
        pdf = rows[rows.serial % 3 != i]
        expected = [
            len(pdf),
            pdf.churn.sum(),
            average_precision(pdf.churn, pdf.proba),
            roc_auc(pdf.churn, pdf.proba),
        ]
        assert list(actual[i].values()) == pytest.approx(expected, abs=1e-12)
