"""The three baselines that any model has to beat."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from holdfast.learning.blocks import Block, Model
from holdfast.learning.linear import Logistic
from holdfast.learning.study import Fold, Study

RULE_VARIABLE = "derniere_connexion_jours"


@dataclass(frozen=True)
class BaseRateModel:
    """Naive baseline that predicts the same risk for every account."""

    rate: float
    variables = ()

    def predict(self, block: Block, rows: np.ndarray) -> np.ndarray:
        """Return the training churn rate for every row."""
        return np.full(len(rows), self.rate)


@dataclass(frozen=True)
class InactivityRule:
    """Rule-based baseline that ranks accounts by days since last login, as account managers do without a model."""

    low: float
    high: float
    median: float
    variables = (RULE_VARIABLE,)

    def predict(self, block: Block, rows: np.ndarray) -> np.ndarray:
        """Return the days of inactivity, min-max scaled to [0, 1]. This is a ranking score, not a probability."""
        days = np.nan_to_num(block.numbers(RULE_VARIABLE)[rows], nan=self.median)
        return np.clip((days - self.low) / ((self.high - self.low) or 1), 0, 1)


def fit_baselines(study: Study, folds: Sequence[Fold]) -> dict[str, Sequence[Model]]:
    """Fit the ``naive``, ``rule`` and ``logistic`` baselines for each fold, using only its training rows."""
    logistic_models = study.fit([(Logistic(), fold.learning) for fold in folds]).members
    days_exprs = (
        f"IF({fold.learning.rows}, double({RULE_VARIABLE}), NULL)" for fold in folds
    )
    ranges = study.table.selectExpr(
        *(f"array(nvl(min({expr}), 0D), nvl(max({expr}), 0D))" for expr in days_exprs)
    ).first()
    encodings = [model.encoding for model in logistic_models]
    medians = [encoding.numeric[RULE_VARIABLE][0] for encoding in encodings]
    return {
        "naive": [
            BaseRateModel(encoding.target_sum / max(encoding.rows, 1))
            for encoding in encodings
        ],
        "rule": [
            InactivityRule(low, high, median)
            for (low, high), median in zip(ranges, medians, strict=True)
        ],
        "logistic": logistic_models,
    }
