"""A basis matrix shared by many fits, built once per block. Each fit's design matrix is a linear map of it.

Encodings differ in their imputed values, scaling and rare categories. Raw numeric values, missing-value indicators
and category indicators span them all, so the sums for many fits can be computed with a few matrix products.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from holdfast.learning.blocks import Block
from holdfast.learning.encoding import Encoding, Fit


@dataclass(frozen=True)
class SharedBasis:
    """Centred numeric features followed by binary ones: missing-value indicators, categories and the intercept.

    Categories that all encodings treat alike share one indicator.
    """

    centres: dict[str, float]
    lines: dict[str, dict[str, int]]
    width: int

    @classmethod
    def of(cls, encodings: Sequence[Encoding]) -> "SharedBasis":
        """Build the basis for encodings of the same variables, none of which may be high-cardinality."""
        centres = {name: fill for name, (fill, _, _) in encodings[0].numeric.items()}
        category_indices = {name: {} for name in encodings[0].shares}
        index_by_key = {}
        for name, index_by_category in category_indices.items():
            for category in sorted(
                {
                    category
                    for encoding in encodings
                    for category in encoding.shares[name]
                }
            ):
                key = (
                    name,
                    *(
                        encoding.indicators[name].get(category)
                        for encoding in encodings
                    ),
                )
                index_by_category[category] = index_by_key.setdefault(
                    key, 2 * len(centres) + len(index_by_key)
                )
        return cls(centres, category_indices, 2 * len(centres) + len(index_by_key) + 1)

    @property
    def dense(self) -> int:
        """The number of dense (non-binary) features."""
        return len(self.centres)

    def matrix(self, block: Block, rows: np.ndarray) -> np.ndarray:
        """Build the basis matrix for the given rows, with shape ``(width, len(rows))``."""
        matrix = np.zeros((self.width, len(rows)))
        for i, (name, centre) in enumerate(self.centres.items()):
            values = block.numbers(name)[rows]
            matrix[self.dense + i] = is_missing = np.isnan(values)
            matrix[i] = np.where(is_missing, 0, values - centre)
        for name, index_by_category in self.lines.items():
            categories, codes = block.categories(name)
            feature_indices = np.array(
                [index_by_category.get(category, -1) for category in categories], int
            )
            matrix[feature_indices[codes[rows]], np.arange(len(rows))] = 1
        matrix[-1] = 1
        return matrix

    def map_to(self, encoding: Encoding) -> np.ndarray:
        """Return the linear map that left-multiplies ``matrix`` to give the encoding's design matrix."""
        mapping = np.zeros((len(encoding.columns) + 1, self.width))
        for i, (name, centre) in enumerate(self.centres.items()):
            fill, mean, stddev = encoding.numeric[name]
            mapping[i, [i, self.dense + i, -1]] = (
                np.array([1, fill - centre, centre - mean]) / stddev
            )
        for name, indicators in encoding.indicators.items():
            for category, indicator in indicators.items():
                mapping[
                    encoding.columns[name, indicator], self.lines[name][category]
                ] = 1
        mapping[-1, -1] = 1
        return mapping


class IdentityBasis:
    """A basis that uses an encoding's design matrix directly."""

    def __init__(self, encoding: Encoding):
        self.matrix = encoding.matrix
        self.dense = len(encoding.numeric)
        self.width = len(encoding.columns) + 1

    def map_to(self, encoding: Encoding) -> np.ndarray:
        """Return the identity matrix."""
        return np.eye(self.width)


def build_bases(
    fits: Sequence[Fit],
) -> list[tuple[SharedBasis | IdentityBasis, list[int]]]:
    """Return ``(basis, fit indices)`` pairs. Samples that differ on many rare categories each get their own basis."""
    fits_by_variables: dict[tuple, dict] = {}
    for i, fit in enumerate(fits):
        fits_by_variables.setdefault(tuple(fit.encoding.variables), {}).setdefault(
            fit.sample, []
        ).append(i)
    bases = []
    for fits_by_sample in fits_by_variables.values():
        encodings = [fits[indices[0]].encoding for indices in fits_by_sample.values()]
        shared = SharedBasis.of(encodings)
        max_width = max(len(encoding.columns) + 1 for encoding in encodings)
        if (
            len(fits_by_sample) == 1
            or shared.width > 2 * max_width
            or any(encoding.lookups() for encoding in encodings)
        ):
            bases += zip(
                map(IdentityBasis, encodings), fits_by_sample.values(), strict=True
            )
        else:
            bases.append(
                (shared, [i for indices in fits_by_sample.values() for i in indices])
            )
    return bases


def make_weighted_gram_fn(
    matrix: np.ndarray, num_dense: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that computes the lower triangle of ``matrix * weights @ matrix.T`` for each weight vector.

    Features after the first ``num_dense`` are binary, so their cost is proportional to their number of non-zeros.
    """
    left, right = np.tril_indices(num_dense)
    dense_products = matrix[left] * matrix[right]
    transposed = np.ascontiguousarray(matrix.T)
    nonzero_rows = {i: np.flatnonzero(matrix[i]) for i in range(num_dense, len(matrix))}
    submatrices = [
        (rows, transposed[rows, : i + 1]) for i, rows in nonzero_rows.items()
    ]

    def compute_weighted_gram(weights: np.ndarray) -> np.ndarray:
        row_weights = np.ascontiguousarray(weights.T)
        return np.hstack(
            [
                weights @ dense_products.T,
                *(
                    row_weights.take(rows, axis=0).T @ submatrix
                    for rows, submatrix in submatrices
                ),
            ]
        )

    return compute_weighted_gram
