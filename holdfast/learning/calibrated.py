"""Calibrated models, fitted and calibrated using only a fold's training rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame

from holdfast.learning import blocks
from holdfast.learning.blocks import Block, CategoryLookup, Sample
from holdfast.learning.calibration import (
    Isotonic,
    Sigmoid,
    fit_isotonics,
    fit_sigmoids,
    apply_calibration,
)
from holdfast.learning.linear import LinearModels
from holdfast.learning.study import (
    SHARED_FOLDS,
    Fitted,
    Fold,
    Learner,
    Results,
    Study,
    evaluate,
    renumber_requests,
)
from holdfast.operators.frames import aggregate
from holdfast.operators.scoring import ServedModel
from holdfast.session import map_concurrently, materialise


@dataclass(frozen=True)
class CalibratedModel:
    """An averaging ensemble of base models. ``copies`` pairs each one's index in ``fitted`` with its calibrator."""

    fitted: Fitted
    copies: Sequence[tuple[int, Sigmoid | Isotonic]]

    @property
    def variables(self) -> Sequence[str | CategoryLookup]:
        """The input variables. Requires linear base models."""
        return self.fitted.members[self.copies[0][0]].variables

    def predict(self, block: Block, rows: np.ndarray) -> np.ndarray:
        """Return the mean calibrated probability. Requires linear base models."""
        base_models = self.fitted.members
        return np.mean(
            [
                calibrator(base_models[i].margin(block, rows))
                for i, calibrator in self.copies
            ],
            axis=0,
        )

    def score_swapped(self, table: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return ``proba`` and each ``swapped_<variable>`` for rows with donor values. Requires linear base models."""
        swap_model = CalibratedModel(self.fitted.swapping(), self.copies)
        return blocks.score(
            table,
            [(swap_model, Sample())],
            keep,
            self.fitted.members[0].encoding.swap_outputs,
        )

    def lookups(self) -> list[CategoryLookup]:
        """Return the lookups that must be joined onto a table before ``contribution`` is evaluated on it."""
        return sorted(
            {
                lookup
                for i, _ in self.copies
                for lookup in self.fitted.members[i].lookups()
            }
        )

    def contribution(self, variable: str) -> str:
        """Return SQL for a variable's exact contribution to the log-odds, averaged over linear base models."""
        contributions = (
            self.fitted.members[i].contribution(variable) for i, _ in self.copies
        )
        return f"(({' + '.join(contributions)}) / {len(self.copies)})"

    def deployed(self, version: str, training_date: date) -> ServedModel:
        """Convert to the form used by scoring jobs. Requires a single linear base model with a sigmoid calibrator."""
        ((model_index, calibrator),) = self.copies
        return self.fitted.members[model_index].deployed(
            version, training_date, calibrator.slope, calibrator.offset
        )


def fit_calibrated_models(
    study: Study, learner: Learner, folds: Sequence[Fold], methods: Sequence[str]
) -> dict[str, list[CalibratedModel]]:
    """Fit one model per fold for each calibration method.

    ``none`` is the uncalibrated model. ``sigmoid`` and ``isotonic`` average five base models, each calibrated on
    its held-out inner fold. ``served`` is the uncalibrated model with a single sigmoid, fitted on all of those
    out-of-fold log-odds.
    """
    inner_folds = [
        (outer_id, inner)
        for outer_id, fold in enumerate(folds)
        for inner in fold.inner_folds()
    ]
    refit_folds = folds if {"none", "served"} & set(methods) else []
    fitted = study.fit(
        [
            (learner, fold.learning)
            for fold in (*(inner for _, inner in inner_folds), *refit_folds)
        ]
    )
    held_out_df = fitted.log_odds(
        study.table, [(i, inner.held_out) for i, (_, inner) in enumerate(inner_folds)]
    )
    # A single sigmoid fit reads the log-odds only once, so it does not need them materialised.
    if "isotonic" in methods or {"sigmoid", "served"} <= set(methods):
        held_out_df = materialise(held_out_df)
    outer_ids = [outer_id for outer_id, _ in inner_folds]

    def fit_calibrators(method: str) -> list[list]:
        if method in ("sigmoid", "isotonic"):
            calibrators = (fit_sigmoids if method == "sigmoid" else fit_isotonics)(
                held_out_df, len(inner_folds)
            )
            return [
                [
                    pair
                    for pair in enumerate(calibrators)
                    if outer_ids[pair[0]] == outer_id
                ]
                for outer_id in range(len(folds))
            ]
        calibrators = [Sigmoid()] * len(folds)
        if method == "served":
            calibrators = fit_sigmoids(
                renumber_requests(held_out_df, outer_ids), len(folds)
            )
        return [[pair] for pair in enumerate(calibrators, start=len(inner_folds))]

    results = zip(methods, map_concurrently(fit_calibrators, methods), strict=True)
    return {
        method: [CalibratedModel(fitted, pairs) for pairs in per_fold]
        for method, per_fold in results
    }


def score_calibrated(
    table: DataFrame,
    requests: Sequence[tuple[CalibratedModel, Sample]],
    keep: Sequence[str],
) -> DataFrame:
    """Score one sample per model, for models from the same ``fit_calibrated_models`` call.

    ``keep`` must uniquely identify the rows. Linear base models are averaged within the scoring pass; tree-based
    ones are scored separately and then averaged in an aggregation.
    """
    fitted = requests[0][0].fitted
    if isinstance(fitted, LinearModels):
        return blocks.score(table, requests, keep)
    base_requests = [
        (request_id, model_index, calibrator, sample)
        for request_id, (model, sample) in enumerate(requests)
        for model_index, calibrator in model.copies
    ]
    request_ids, model_indices, calibrators, samples = zip(*base_requests, strict=True)
    scores_df = fitted.log_odds(
        table, list(zip(model_indices, samples, strict=True)), keep
    )
    proba_df = renumber_requests(
        scores_df.withColumn(
            "proba", apply_calibration(calibrators, "request", "score")
        ),
        request_ids,
    )
    return aggregate(proba_df, [*keep, "request", "target"], proba="avg(proba)")


def compare_calibrations(
    study: Study, learner: Learner, methods: Sequence[str]
) -> dict[str, Results]:
    """Compute the evaluation protocol's metrics for each calibration method on the shared folds."""
    return evaluate(
        study.table,
        fit_calibrated_models(study, learner, SHARED_FOLDS, methods),
        SHARED_FOLDS,
        score_calibrated,
    )
