"""Batched training of logistic and ridge regression models.

Each Newton iteration is a single pass in which every task sums the gradients and Hessians of all unconverged
fits over its partition. A whole study therefore scans the table about seven times, regardless of the number of fits.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.learning.basis import (
    IdentityBasis,
    SharedBasis,
    build_bases,
    make_weighted_gram_fn,
)
from holdfast.learning.blocks import (
    DONOR_PREFIX,
    Block,
    CategoryLookup,
    ScoringRequests,
    Sample,
    quality,
    score,
    sigmoid,
)
from holdfast.learning.encoding import Encoding, Fit, build_view
from holdfast.operators.passes import tree_sum_by_key
from holdfast.operators.scoring import ServedModel, ModelTerm
from holdfast.schema import INPUTS, NULL_CATEGORY
from holdfast.session import materialise

MAX_ITERATIONS = 2000
# Newton's method converges quadratically, so the error left after a step or loss decrease this small is negligible.
STEP_TOLERANCE = 1e-5
LOSS_TOLERANCE = 1e-10
# Iterations run for a warm-start model, and the minimum number of other fits needed to justify those extra passes.
WARM_START_STEPS = 4
MIN_WARM_START_FITS = 50
# Number of fits batched into one matrix multiplication. Bounds task memory.
FITS_PER_MATMUL = 32


@dataclass(frozen=True)
class Logistic:
    """Logistic regression: minimise half the squared L2 norm plus ``c`` times the log loss (intercept unpenalised)."""

    c: float = 1.0
    balanced: bool = True
    variables: tuple[str, ...] = INPUTS

    @property
    def penalty(self) -> float:
        """The L2 penalty equivalent to ``c``."""
        return 1 / self.c

    def weights(self, encoding: Encoding, target: np.ndarray) -> np.ndarray | float:
        """Return the class weight of each row."""
        return (
            np.where(target == 0, *encoding.balanced_weights())
            if self.balanced
            else 1.0
        )

    def loss(self, margin: np.ndarray, target: np.ndarray) -> tuple:
        """Return the per-row loss and its first and second derivatives."""
        return log_loss(margin, target)


@dataclass(frozen=True)
class Ridge:
    """Ridge regression: minimise the squared error plus ``penalty`` times the squared L2 norm of the coefficients."""

    penalty: float = 0.001
    variables: tuple[str, ...] = INPUTS

    def weights(self, encoding: Encoding, target: np.ndarray) -> float:
        """Return a uniform weight for all rows."""
        return 1.0

    def loss(self, margin: np.ndarray, target: np.ndarray) -> tuple:
        """Return the per-row loss and its first and second derivatives."""
        return (margin - target) ** 2 / 2, margin - target, 1.0


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model: an encoding and one coefficient per design matrix column, with the intercept last."""

    encoding: Encoding
    coefficients: list[float]
    logistic: bool
    converged: bool
    iterations: int

    @classmethod
    def from_document(cls, document: Mapping) -> "LinearModel":
        """Deserialize a model from its JSON document."""
        return cls(**{**document, "encoding": Encoding(**document["encoding"])})

    @property
    def variables(self) -> list[str | CategoryLookup]:
        """The model's input columns and category lookups."""
        return self.encoding.inputs()

    def coefficients_under(self, other: Encoding) -> np.ndarray:
        """Align the coefficients to another encoding's columns, using 0 for columns missing from this model."""
        coef_by_column = dict(
            zip(self.encoding.columns, self.coefficients, strict=False)
        )
        return np.array(
            [
                *(coef_by_column.get(column, 0.0) for column in other.columns),
                self.coefficients[-1],
            ]
        )

    def deployed(
        self, version: str, trained_on: date, slope: float = 1.0, offset: float = 0.0
    ) -> ServedModel:
        """Convert to the serving format used by scoring jobs, with contributions relative to the mean training row.

        For high-cardinality variables, the encoding's category table distinguishes rare categories from unseen ones.
        """
        encoding = self.encoding
        weights = dict(zip(encoding.columns, self.coefficients, strict=False))
        numeric_terms = [
            ModelTerm(name, None, *stats, weights[name, None])
            for name, stats in encoding.numeric.items()
        ]
        categorical_terms = [
            ModelTerm(
                variable=name,
                modalite=None if category == NULL_CATEGORY else category,
                remplacement=None,
                centre=encoding.shares[name][category],
                echelle=None,
                coefficient=weights[name, indicator],
            )
            for name, indicators in encoding.indicators.items()
            for category, indicator in indicators.items()
        ]
        base_value = self.coefficients[-1] + sum(
            term.coefficient * term.centre for term in categorical_terms
        )
        served = ServedModel(
            version,
            trained_on,
            base_value,
            slope,
            offset,
            (*numeric_terms, *categorical_terms),
        )
        if high_cardinality := tuple(lookup.variable for lookup in self.lookups()):
            return replace(
                served,
                crowded=high_cardinality,
                seen_table=encoding.seen_table,
                seen_as=encoding.seen_as,
            )
        return served

    def lookups(self) -> list[CategoryLookup]:
        """Return the lookup columns that must be added to a table before evaluating ``contribution`` on it."""
        return self.encoding.lookups()

    def contribution(self, variable: str) -> str:
        """Return a SQL expression for a variable's log-odds contribution relative to the mean training row."""
        return self.deployed("", date.min).contribution(variable)

    def margin(self, block: Block, rows: np.ndarray) -> np.ndarray:
        """Return the linear predictor (the log-odds for a logistic model)."""
        return sum(
            self.encoding.terms(block, rows, self.coefficients),
            np.full(len(rows), self.coefficients[-1]),
        )

    def predict(self, block: Block, rows: np.ndarray) -> np.ndarray:
        """Return probabilities for a logistic model, or predicted values otherwise."""
        return (
            sigmoid(self.margin(block, rows))
            if self.logistic
            else self.margin(block, rows)
        )


class FeatureSwapModel(LinearModel):
    """A linear model that scores each row once per variable swapped with its donor's value, then once unchanged."""

    @property
    def variables(self) -> list[str | CategoryLookup]:
        """The model's inputs, followed by the corresponding donor inputs."""
        return [*self.encoding.inputs(), *self.encoding.inputs(DONOR_PREFIX)]

    def margin(self, block: Block, rows: np.ndarray) -> np.ndarray:
        """Return one row of margins for each of the encoding's ``swap_outputs``."""
        row_terms, donor_terms = (
            list(self.encoding.terms(block, rows, self.coefficients, prefix))
            for prefix in ("", DONOR_PREFIX)
        )
        baseline = sum(row_terms, np.full(len(rows), self.coefficients[-1]))
        return np.array(
            [
                *(
                    baseline + (donor_term - term)
                    for term, donor_term in zip(row_terms, donor_terms, strict=True)
                ),
                baseline,
            ]
        )


@dataclass(frozen=True)
class LinearModels:
    """A collection of fitted linear models with the same scoring interface as ``Ensembles``."""

    members: Sequence[LinearModel]

    def score(
        self, table: DataFrame, requests: ScoringRequests, keep_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Score each (model index, sample) request, returning ``request``, ``target``, ``proba`` and ``keep_cols``."""
        return score(
            table,
            [(self.members[model_idx], sample) for model_idx, sample in requests],
            keep_cols,
        )

    def quality(self, table: DataFrame, requests: ScoringRequests) -> dict[int, dict]:
        """Compute ranking metrics of the predictions ``score`` would return, for each non-empty request."""
        return quality(
            table, [(self.members[model_idx], sample) for model_idx, sample in requests]
        )

    def log_odds(
        self, table: DataFrame, requests: ScoringRequests, keep_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Like ``score``, but return the log-odds in a ``score`` column instead of ``proba``."""
        margin_models = LinearModels(
            [replace(model, logistic=False) for model in self.members]
        )
        return margin_models.score(table, requests, keep_cols).withColumnRenamed(
            "proba", "score"
        )

    def swapping(self) -> "LinearModels":
        """Convert each model to a ``FeatureSwapModel``."""
        return LinearModels([FeatureSwapModel(**vars(model)) for model in self.members])

    def score_swapped(
        self, table: DataFrame, requests: ScoringRequests, keep_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Like ``score``, but add a ``swapped_<variable>`` column per variable. Rows must have donor columns."""
        swap_models = self.swapping().members
        swap_requests = [
            (swap_models[model_idx], sample) for model_idx, sample in requests
        ]
        return score(
            table, swap_requests, keep_cols, swap_models[0].encoding.swap_outputs
        )

    def only(self, indices: Sequence[int]) -> "LinearModels":
        """Select the models at the given indices, reindexed from zero."""
        return LinearModels([self.members[model_idx] for model_idx in indices])


class NewtonSolver:
    """Damped Newton solver for a single fit. A step that increases the loss is halved until it no longer does."""

    def __init__(self, penalties: np.ndarray, start: np.ndarray):
        self._penalties = penalties
        self._loss = np.inf
        self._step = np.zeros(len(penalties))
        self.point = start
        self.converged = False
        self.iterations = 0

    def advance(self, loss_terms: np.ndarray | None) -> None:
        """Run one iteration given the loss, gradient and Hessian at the current point (None for an empty sample)."""
        self.iterations += 1
        if loss_terms is None:
            self.converged = True
            return
        num_coefs = len(self.point)
        loss = loss_terms[0] + self._penalties @ self.point**2 / 2
        if loss > self._loss + 1e-10 * abs(self._loss):
            self._step = self._step / 2
            self.point = self.point + self._step
            return
        gradient = loss_terms[1 : num_coefs + 1] + self._penalties * self.point
        hessian = loss_terms[num_coefs + 1 :].reshape(num_coefs, num_coefs) + np.diag(
            self._penalties
        )
        # The small diagonal damping only has an effect along directions in which the Hessian is singular.
        self._step = np.linalg.solve(
            hessian + np.diag(1e-12 * hessian.diagonal() + 1e-12), gradient
        )
        self._loss, self.point = loss, self.point - self._step
        self.converged = bool(
            np.abs(self._step).max() < STEP_TOLERANCE
            or gradient @ self._step < LOSS_TOLERANCE
        )


def run_solvers(
    solvers: list[NewtonSolver],
    compute_loss_terms: Callable[[dict[int, np.ndarray]], dict[int, np.ndarray]],
    max_iterations: int = MAX_ITERATIONS,
) -> list[NewtonSolver]:
    """Run the solvers in lockstep until all converge or ``max_iterations`` is reached.

    ``compute_loss_terms`` makes one pass over the data. Given the current points of the unconverged fits, it
    returns each fit's loss, gradient and Hessian packed into one vector.
    """
    for _ in range(max_iterations):
        points = {
            fit_idx: solver.point
            for fit_idx, solver in enumerate(solvers)
            if not solver.converged
        }
        if not points:
            break
        loss_terms = compute_loss_terms(points)
        for fit_idx in points:
            solvers[fit_idx].advance(loss_terms.get(fit_idx))
    return solvers


def log_loss(
    margin: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the per-row log loss and its first and second derivatives with respect to the log-odds."""
    proba = sigmoid(margin)
    loss = (
        np.maximum(margin, 0) - np.log(np.maximum(proba, 1 - proba)) - target * margin
    )
    return loss, proba - target, proba * (1 - proba)


def fit_linear(table: DataFrame, fits: Sequence[Fit]) -> LinearModels:
    """Fit each learner on its sample, using the encoding fitted on that sample.

    Fits that share a learner and target converge to similar coefficients. In a large study, one fit per
    group runs the first iterations and is used to warm-start the rest.
    """
    representative_fits = {(fit.learner, fit.sample.target): fit for fit in fits}
    warm_starts = {}
    if len(fits) - len(representative_fits) >= MIN_WARM_START_FITS:
        warm_starts = dict(
            zip(
                representative_fits,
                _fit_newton(
                    table, list(representative_fits.values()), {}, WARM_START_STEPS
                ),
                strict=True,
            )
        )
    return LinearModels(_fit_newton(table, fits, warm_starts, MAX_ITERATIONS))


def _fit_newton(
    table: DataFrame,
    fits: Sequence[Fit],
    warm_starts: Mapping[tuple, LinearModel],
    max_iterations: int,
) -> list[LinearModel]:
    view = build_view(fits)
    # A single-sample view without lookups is just a projection of the table, which is already materialised.
    is_projection = len(view.rows) == 1 and not any(
        fit.encoding.lookups() for fit in fits
    )
    train_df = view.of(table) if is_projection else materialise(view.of(table))
    bases = build_bases(fits)
    basis_maps = {
        idx: basis.map_to(fits[idx].encoding)
        for basis, indices in bases
        for idx in indices
    }

    def compute_loss_terms(points: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
        active_bases = [
            (basis, active)
            for basis, indices in bases
            if (active := [idx for idx in indices if idx in points])
        ]
        basis_points = {idx: point @ basis_maps[idx] for idx, point in points.items()}

        def process_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
            block = view.block(batch)
            for basis, indices in active_bases:
                yield from _compute_block_loss_terms(
                    block, basis, {idx: fits[idx] for idx in indices}, basis_points
                )

        return {
            idx: _project_loss_terms(total, basis_maps[idx])
            for (idx,), total in tree_sum_by_key(train_df, process_batch).items()
        }

    def create_solver(
        learner: Logistic | Ridge, sample: Sample, encoding: Encoding
    ) -> NewtonSolver:
        warm_start = warm_starts.get((learner, sample.target))
        start = (
            warm_start.coefficients_under(encoding)
            if warm_start
            else np.zeros(len(encoding.columns) + 1)
        )
        return NewtonSolver(
            np.array([learner.penalty] * len(encoding.columns) + [0.0]), start
        )

    solvers = run_solvers(
        [create_solver(*fit) for fit in fits], compute_loss_terms, max_iterations
    )
    return [
        LinearModel(
            encoding,
            solver.point.tolist(),
            isinstance(learner, Logistic),
            solver.converged,
            solver.iterations,
        )
        for (learner, _, encoding), solver in zip(fits, solvers, strict=True)
    ]


def _compute_block_loss_terms(
    block: Block,
    basis: SharedBasis | IdentityBasis,
    fits: Mapping[int, Fit],
    points: Mapping[int, np.ndarray],
) -> Iterator[tuple]:
    """Yield each fit's loss, gradient and Hessian lower triangle, summed over one block in the given basis."""
    rows = np.flatnonzero(
        np.any(
            [block.times(sample) for sample in {fit.sample for fit in fits.values()}],
            axis=0,
        )
    )
    matrix = basis.matrix(block, rows)
    compute_hessians = make_weighted_gram_fn(matrix, basis.dense)
    for fit_indices in batched(
        (idx for idx, fit in fits.items() if block.times(fit.sample).any()),
        FITS_PER_MATMUL,
    ):
        margins = np.array([points[idx] for idx in fit_indices]) @ matrix
        losses = np.empty((len(fit_indices), 1))
        residuals = np.empty_like(margins)
        curvatures = np.empty_like(margins)
        for i, (learner, sample, encoding) in enumerate(
            fits[idx] for idx in fit_indices
        ):
            sample_counts = block.times(sample)[rows]
            target = np.where(sample_counts, block.targets(sample)[rows], 0)
            weights = sample_counts * learner.weights(encoding, target)
            loss, residual, curvature = learner.loss(margins[i], target)
            losses[i], residuals[i], curvatures[i] = (
                (weights * loss).sum(),
                weights * residual,
                weights * curvature,
            )
        loss_terms = np.hstack(
            [losses, residuals @ matrix.T, compute_hessians(curvatures)]
        )
        yield from (
            ((idx,), fit_terms)
            for idx, fit_terms in zip(fit_indices, loss_terms, strict=True)
        )


def _project_loss_terms(loss_terms: np.ndarray, basis_map: np.ndarray) -> np.ndarray:
    """Project packed loss terms from a basis onto a fit's columns, returning the loss, gradient and full Hessian."""
    basis_dim = basis_map.shape[1]
    hessian = np.empty((basis_dim, basis_dim))
    lower_mask = np.tri(basis_dim, dtype=bool)
    hessian[lower_mask] = hessian.T[lower_mask] = loss_terms[basis_dim + 1 :]
    return np.concatenate(
        [
            loss_terms[:1],
            basis_map @ loss_terms[1 : basis_dim + 1],
            (basis_map @ hessian @ basis_map.T).ravel(),
        ]
    )
