"""Tests for the design matrix shared across linear fits, using synthetic rows and encodings."""

import numpy as np
import pyarrow as pa
import pytest

from holdfast.learning.basis import build_bases, make_weighted_gram_fn
from holdfast.learning.blocks import Sample, KernelView
from holdfast.learning.encoding import Encoding, Fit


def test_shared_basis_spans_encodings_with_different_imputation_scaling_and_rare_categories():
    encodings = [
        Encoding(
            5,
            1,
            {"usage": (2.0, 3.0, 1.5)},
            {"secteur": {"btp": 0.9, "mer": 0.095, "art": 0.005}},
        ),
        Encoding(
            4, 1, {"usage": (7.0, 4.0, 0.5)}, {"secteur": {"btp": 0.995, "mer": 0.005}}
        ),
    ]
    columns = {
        "usage": [1.0, None, 5.0, 9.0, None],
        "secteur": ["btp", "mer", "art", None, "btp"],
    }
    block = KernelView([], [Sample()]).block(
        pa.record_batch(columns | {"_times": [[1]] * 5, "_targets": [[0.0]] * 5})
    )
    row_indices = np.arange(5)
    weights = np.random.default_rng(1).random((3, 5))

    ((basis, fit_indices),) = build_bases(
        [
            Fit(None, Sample(f"fold <> {fold}"), fold_encoding)
            for fold, fold_encoding in enumerate(encodings)
        ]
    )
    matrix = basis.matrix(block, row_indices)
    assert fit_indices == [0, 1]
    for encoding in encodings:
        assert basis.map_to(encoding) @ matrix == pytest.approx(
            encoding.matrix(block, row_indices)
        )
    expected = [
        (matrix * row_weights @ matrix.T)[np.tril_indices(basis.width)]
        for row_weights in weights
    ]
    assert make_weighted_gram_fn(matrix, basis.dense)(weights) == pytest.approx(
        np.array(expected)
    )
