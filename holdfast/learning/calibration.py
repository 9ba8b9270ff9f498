"""Probability calibration with Platt scaling (sigmoid) or isotonic regression.

Both methods fit many sets of scores at once, from rows with a ``request`` index, a ``score`` and a
binary ``target``.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.learning.blocks import sigmoid
from holdfast.learning.linear import NewtonSolver, log_loss, run_solvers
from holdfast.operators.frames import aggregate, collect_arrow, collect_small
from holdfast.operators.passes import tree_sum_by_key
from holdfast.session import materialise

MAX_STEPS = 5_000_000


@dataclass(frozen=True)
class Sigmoid:
    """Sigmoid calibrator: 1 / (1 + exp(-(slope * score + offset)))."""

    slope: float = 1.0
    offset: float = 0.0

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores + self.offset)


@dataclass(frozen=True)
class Isotonic:
    """Non-decreasing calibrator that interpolates linearly between knots and is constant outside their range."""

    scores: Sequence[float] = (0.0,)
    values: Sequence[float] = (0.5,)

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.values)


def fit_sigmoids(scores: DataFrame, requests: int) -> list[Sigmoid]:
    """Fit one Platt calibrator per request. Target smoothing keeps the coefficients finite on separable classes.

    The scores are scanned once and materialised as arrays per request and class. Solver iterations read only these.
    """

    def pack_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch for batch in batches if batch.num_rows):
            group_keys = 2 * batch["request"].to_numpy() + batch[
                "target"
            ].to_numpy().astype(np.int64)
            unique_keys, sizes = np.unique(group_keys, return_counts=True)
            sorted_scores = (
                batch["score"]
                .to_numpy()
                .astype(float)[np.argsort(group_keys, kind="stable")]
            )
            buffers = [
                chunk.tobytes()
                for chunk in np.split(sorted_scores, sizes.cumsum()[:-1])
            ]
            yield pa.record_batch(
                {
                    "request": unique_keys // 2,
                    "target": unique_keys % 2,
                    "n": sizes,
                    "scores": buffers,
                }
            )

    schema = "request bigint, target bigint, n bigint, scores binary"
    packed_df = materialise(
        scores.select("request", "score", "target").mapInArrow(pack_scores, schema)
    )
    smoothed_targets = np.full((requests, 2), 0.5)
    class_counts_df = aggregate(
        packed_df,
        ["request"],
        stayers="sum(n * (1 - target))",
        churners="sum(n * target)",
    )
    for row in collect_small(class_counts_df):
        smoothed_targets[row["request"]] = 1 / (row["stayers"] + 2), (
            row["churners"] + 1
        ) / (row["churners"] + 2)

    def compute_loss_and_derivatives(
        params: dict[int, np.ndarray],
    ) -> dict[int, np.ndarray]:
        def kernel(batch: pa.RecordBatch) -> Iterator[tuple]:
            sums = np.zeros((requests, 7))
            group_keys = zip(
                batch["request"].to_pylist(), batch["target"].to_pylist(), strict=True
            )
            for (request, target), buffer in zip(
                group_keys, batch["scores"], strict=True
            ):
                if request in params:
                    score, (slope, offset) = (
                        np.frombuffer(buffer.as_py()),
                        params[request],
                    )
                    loss, error, curvature = log_loss(
                        slope * score + offset, smoothed_targets[request, target]
                    )
                    cross = curvature * score
                    sums[request] += np.sum(
                        [
                            loss,
                            error * score,
                            error,
                            cross * score,
                            cross,
                            cross,
                            curvature,
                        ],
                        1,
                    )
            yield (), sums

        return dict(enumerate(tree_sum_by_key(packed_df, kernel).get((), [])))

    solvers = [
        NewtonSolver(penalties=np.zeros(2), start=np.zeros(2)) for _ in range(requests)
    ]
    return [
        Sigmoid(*solver.point.tolist())
        for solver in run_solvers(solvers, compute_loss_and_derivatives)
    ]


def fit_isotonics(scores: DataFrame, requests: int) -> list[Isotonic]:
    """Fit an exact isotonic regression of the target on the score for each request.

    The pool adjacent violators algorithm (PAVA) does not depend on merge order, so each range partition is pooled
    locally. Only the remaining steps, about the cube root of the row count, are shuffled for a final pass.
    """

    def pool_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if pooled_batches := [_pool_adjacent_violators(batch) for batch in batches]:
            yield _pool_adjacent_violators(pd.concat(pooled_batches))

    def pool_request(steps: pd.DataFrame) -> pd.DataFrame:
        return _pool_adjacent_violators(steps.sort_values("low"))

    counts_df = aggregate(
        scores.withColumnRenamed("score", "low"),
        ["request", "low"],
        high="low",
        n="count(*)",
        hits="sum(target)",
    )
    sorted_df = counts_df.repartitionByRange("request", "low").sortWithinPartitions(
        "request", "low"
    )
    pooled_df = (
        sorted_df.mapInPandas(pool_partition, counts_df.schema)
        .groupBy("request")
        .applyInPandas(pool_request, counts_df.schema)
    )

    calibrators = [Isotonic()] * requests
    for request, steps in (
        collect_arrow(pooled_df, MAX_STEPS)
        .to_pandas()
        .sort_values("low")
        .groupby("request")
    ):
        knots, first_indices = np.unique(
            steps[["low", "high"]].to_numpy().ravel(), return_index=True
        )
        calibrators[request] = Isotonic(
            knots.tolist(),
            (steps["hits"] / steps["n"]).to_numpy()[first_indices // 2].tolist(),
        )
    return calibrators


def apply_calibration(
    calibrators: Sequence[Sigmoid | Isotonic], index_expr: str, score_expr: str
) -> Column:
    """Calibrate each row's score with the calibrator selected by the SQL expression ``index_expr``."""

    @F.pandas_udf("double")
    def apply_maps(indices: pd.Series, scores: pd.Series) -> pd.Series:
        return scores.groupby(indices).transform(
            lambda group: calibrators[group.name](group.to_numpy())
        )

    return apply_maps(F.expr(index_expr), F.expr(score_expr))


def _pool_adjacent_violators(steps: pd.DataFrame) -> pd.DataFrame:
    """Merge each request's adjacent steps, given in score order, until their churn rates are strictly increasing."""
    request, low, high, n, hits = (
        steps[name].to_numpy() for name in ("request", "low", "high", "n", "hits")
    )
    while True:
        starts = np.flatnonzero(
            np.r_[True, (np.diff(request) != 0) | (np.diff(hits / n) > 0)]
        )
        if len(starts) == len(n):
            return pd.DataFrame(
                {"request": request, "low": low, "high": high, "n": n, "hits": hits}
            )
        request = request[starts]
        low = low[starts]
        high = np.maximum.reduceat(high, starts)
        n = np.add.reduceat(n, starts)
        hits = np.add.reduceat(hits, starts)
