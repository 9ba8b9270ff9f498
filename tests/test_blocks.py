"""Tests for per-batch processing within tasks, using synthetic rows."""

import pyarrow as pa

from holdfast.learning import blocks
from holdfast.operators.scoring import filter_top_candidates
from holdfast.schema import VALUE


def test_filter_top_candidates_drops_only_rows_outside_top_k():
    scores = pa.record_batch(
        {
            "row": range(5),
            "proba": [0.5, 0.25, 0.9, 0.1, 0.5],
            VALUE: [2.0, 4.0, None, -1.0, 8.0],
        }
    )
    candidates_by_k = {
        k: filter_top_candidates(scores, k)["row"].to_pylist() for k in (1, 2, 4, 5)
    }
    assert candidates_by_k == {
        1: [4],
        2: [0, 1, 4],
        4: [0, 1, 3, 4],
        5: [0, 1, 2, 3, 4],
    }


def test_sample_predicates_support_codegen_and_treat_null_as_excluded(spark, capsys):
    samples = [blocks.Sample("nullif(id, 1) < 2", "id"), blocks.Sample("id % 3", "id")]
    weights_df = blocks.KernelView([], samples).of(spark.range(3)).select("_times")
    weights_df.explain()
    assert "lambda" not in capsys.readouterr().out
    assert [weights for (weights,) in weights_df.collect()] == [[1, 0], [0, 1], [0, 2]]


def test_coalesce_batches_preserves_all_rows():
    batches = [
        pa.record_batch({"row": range(start, start + 2)}) for start in range(0, 10, 2)
    ]
    assert [
        batch["row"].to_pylist() for batch in blocks.coalesce_batches(batches, 3)
    ] == [[0, 1, 2, 3], [4, 5, 6, 7], [8, 9]]
