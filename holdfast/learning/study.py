"""The evaluation protocol: the held-out test set, shared cross-validation folds and batched trial execution."""

from collections import ChainMap
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import count
from statistics import fmean, pstdev, stdev

from pyspark.sql import DataFrame

from holdfast import policy
from holdfast.functions.sql import array_of
from holdfast.learning.blocks import ScoringRequests, Sample
from holdfast.learning.encoding import Encoding, Fit, fit_encodings
from holdfast.learning.ensembles import Ensembles, fit_and_score, fit_ensembles
from holdfast.learning.linear import LinearModels, Logistic, Ridge, fit_linear
from holdfast.learning.tree_learners import Boosted, Forest
from holdfast.operators import metrics, sampling
from holdfast.operators.frames import (
    aggregate,
    collect_small,
    with_sql_columns,
    get_num_partitions,
    union_all,
)
from holdfast.schema import ID, INPUTS, LABEL
from holdfast.session import map_concurrently, materialise

MIN_TASK_ROWS = 100_000

Learner = Logistic | Ridge | Forest | Boosted
Fitted = LinearModels | Ensembles


@dataclass(frozen=True)
class Fold:
    """A cross-validation fold: SQL definitions of its training rows, held-out rows and inner fold assignment."""

    learning: Sample
    held_out: Sample
    inner: str = f"places[0] % {policy.FOLDS}"

    @classmethod
    def at(cls, position: str, fold_idx: int, target: str = LABEL) -> "Fold":
        """Build a stratified fold, assigning rows round-robin by their shuffled ``position`` within their class.

        Training rows are renumbered to skip the held-out positions, so the inner folds are also stratified.
        """
        num_folds = policy.FOLDS
        inner_expr = f"({position} - ({position} + {num_folds - 1 - fold_idx}) div {num_folds}) % {num_folds}"
        return cls(
            Sample(f"{position} % {num_folds} <> {fold_idx}", target),
            Sample(f"{position} % {num_folds} = {fold_idx}", target),
            inner_expr,
        )

    def inner_folds(self) -> list["Fold"]:
        """Split the training rows into inner folds for nested cross-validation."""

        def build_inner_sample(condition: str) -> Sample:
            return Sample(
                f"IF({self.inner} {condition}, smallint({self.learning.rows}), 0S)",
                self.learning.target,
            )

        return [
            Fold(
                build_inner_sample(f"<> {fold_idx}"),
                build_inner_sample(f"= {fold_idx}"),
            )
            for fold_idx in range(policy.FOLDS)
        ]


# Folds over the output of ``with_folds``: all 25 shared folds, the first repetition only, and the unsplit dataset.
SHARED_FOLDS = [
    Fold.at(f"places[{repetition}]", fold)
    for repetition in range(policy.REPETITIONS)
    for fold in range(policy.FOLDS)
]
FIVE_FOLDS = SHARED_FOLDS[: policy.FOLDS]
FULL_DATA_FOLD = Fold(Sample(), Sample())


def split_train_test(
    labelled_df: DataFrame, columns: Iterable[str] = INPUTS
) -> tuple[DataFrame, DataFrame]:
    """Return the stratified train and test sets, each with the id, the label and the given columns."""
    split_df = sampling.with_stratified_split(
        labelled_df.select(*dict.fromkeys([ID, LABEL, *columns]))
    )
    return split_df.filter("subset = 'train'").drop("subset"), split_df.filter(
        "subset = 'test'"
    ).drop("subset")


def with_array_columns(
    rows: DataFrame, values_df: DataFrame, index_col: str, **exprs: str
) -> DataFrame:
    """Add array columns collected in ``index_col`` order from ``values_df``, which has one row per account and index."""
    array_exprs = {
        name: f"sort_array(collect_list(struct({index_col}, {sql} AS mark))).mark"
        for name, sql in exprs.items()
    }
    return rows.join(aggregate(values_df, [ID], **array_exprs), ID)


def with_folds(rows: DataFrame, repetitions: int = policy.REPETITIONS) -> DataFrame:
    """Add ``places``, an array of the row's shuffled position within its class for each repetition."""
    return with_array_columns(
        rows,
        sampling.assign_fold_positions(rows, repetitions),
        "repetition",
        places="place",
    )


class Study:
    """Fits models in batches on a training table that is repartitioned across the cluster and checkpointed once.

    A *trial* is a (learner, fold) pair. Each fit uses an encoding fitted only on its own training rows.
    """

    def __init__(self, rows: DataFrame, variables: Sequence[str] = INPUTS):
        self.table = _repartition_and_materialize(rows)
        self._variables = variables
        self._encodings: dict[Sample, Encoding] = {}

    def encodings(self, samples: Sequence[Sample]) -> list[Encoding]:
        """Return each sample's encoding of all variables, fitting any that are not yet cached."""
        if uncached := [
            sample for sample in dict.fromkeys(samples) if sample not in self._encodings
        ]:
            self._encodings.update(
                zip(
                    uncached,
                    fit_encodings(self.table, self._variables, uncached),
                    strict=True,
                )
            )
        return [self._encodings[sample] for sample in samples]

    def fit(self, fits: Sequence[tuple[Learner, Sample]]) -> Fitted:
        """Fit a batch of learners, which must be either all linear or all tree-based."""
        return (fit_linear if _is_linear(fits[0][0]) else fit_ensembles)(
            self.table, self._encoded(fits)
        )

    def scores(
        self, trials: Sequence[tuple[Learner, Fold]], keep_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Fit every trial and score its held-out rows.

        The result has the columns ``request`` (the trial index), ``target``, ``proba`` and ``keep_cols``.
        """

        def score_family(
            trial_indices: list[int],
            fits: list[tuple[Learner, Sample]],
            requests: ScoringRequests,
        ) -> DataFrame:
            if _is_linear(fits[0][0]):
                return renumber_requests(
                    self.fit(fits).score(self.table, requests, keep_cols), trial_indices
                )
            return renumber_requests(
                fit_and_score(self.table, self._encoded(fits), requests, keep_cols),
                trial_indices,
            )

        return union_all(self._by_family(trials, score_family))

    def measure(
        self, trials: Mapping[Hashable, Sequence[tuple[Learner, Fold]]]
    ) -> dict[Hashable, "Results"]:
        """Run named groups of trials in one batch and return each group's per-fold ranking metrics."""

        def evaluate_family(
            trial_indices: list[int],
            fits: list[tuple[Learner, Sample]],
            requests: ScoringRequests,
        ) -> dict[int, dict]:
            if _is_linear(fits[0][0]):
                metrics_by_request = self.fit(fits).quality(self.table, requests)
            else:
                scores_df = fit_and_score(self.table, self._encoded(fits), requests)
                metrics_by_request = _collect_by_request(
                    metrics.compute_ranking_metrics(
                        to_metric_columns(scores_df), ["request"]
                    )
                )
            return {
                trial_indices[request]: fold_metrics
                for request, fold_metrics in metrics_by_request.items()
            }

        return _group_results(
            trials, ChainMap(*self._by_family(_flatten_groups(trials), evaluate_family))
        )

    def compare(
        self, learners: Mapping[Hashable, Learner], folds: Sequence[Fold]
    ) -> dict[Hashable, "Results"]:
        """Cross-validate named learners on the same folds."""
        return self.measure(
            {
                name: [(learner, fold) for fold in folds]
                for name, learner in learners.items()
            }
        )

    def _by_family(
        self, trials: Sequence[tuple[Learner, Fold]], func: Callable
    ) -> list:
        """Call ``func`` per model family (linear or tree) with its trial indices, unique fits and scoring requests."""
        self.encodings([fold.learning for _, fold in trials])

        def run_family(trial_indices: list[int]) -> object:
            family_trials = [trials[trial_idx] for trial_idx in trial_indices]
            unique_fits = dict.fromkeys(
                (learner, fold.learning) for learner, fold in family_trials
            )
            fit_to_idx = {fit: fit_idx for fit_idx, fit in enumerate(unique_fits)}
            return func(
                trial_indices,
                list(fit_to_idx),
                [
                    (fit_to_idx[learner, fold.learning], fold.held_out)
                    for learner, fold in family_trials
                ],
            )

        indices_by_family: dict[bool, list[int]] = {}
        for trial_idx, (learner, _) in enumerate(trials):
            indices_by_family.setdefault(_is_linear(learner), []).append(trial_idx)
        return map_concurrently(run_family, indices_by_family.values())

    def _encoded(self, fits: Sequence[tuple[Learner, Sample]]) -> list[Fit]:
        self.encodings([sample for _, sample in fits])
        return [
            Fit(learner, sample, self._encodings[sample].only(learner.variables))
            for learner, sample in fits
        ]


@dataclass(frozen=True)
class Results:
    """Per-fold metrics of one model. Summaries skip folds where a metric is undefined and are None if too few remain."""

    folds: list[dict]

    def values(self, metric: str = "average_precision") -> list[float]:
        """Return the non-null values of a metric."""
        return [fold[metric] for fold in self.folds if fold.get(metric) is not None]

    def mean(self, metric: str = "average_precision") -> float | None:
        """Return the mean of a metric across folds."""
        return fmean(self.values(metric)) if self.values(metric) else None

    def deviation(
        self, metric: str = "average_precision", *, population: bool = False
    ) -> float | None:
        """Return the sample (default) or population standard deviation of a metric across folds."""
        values = self.values(metric)
        return (
            (pstdev if population else stdev)(values)
            if len(values) > (not population)
            else None
        )

    def minus(self, other: "Results", metric: str = "average_precision") -> "Results":
        """Return the paired differences from another model evaluated on the same folds."""
        pairs = (
            (fold.get(metric), other_fold.get(metric))
            for fold, other_fold in zip(self.folds, other.folds, strict=True)
        )
        return Results(
            [{metric: None if None in pair else pair[0] - pair[1]} for pair in pairs]
        )

    def beats(self, other: "Results", metric: str = "average_precision") -> bool:
        """Return whether the mean paired improvement exceeds the other model's standard deviation across folds."""
        return exceeds(self.minus(other, metric).mean(metric), other.deviation(metric))


def exceeds(value: float | None, threshold: float | None) -> bool:
    """Return whether ``value`` is strictly greater than ``threshold``, or False if either is None."""
    return value is not None and threshold is not None and value > threshold


def to_metric_columns(scores_df: DataFrame) -> DataFrame:
    """Add the label column expected by the metric functions, casting ``target`` to an integer."""
    return with_sql_columns(scores_df, **{LABEL: "int(target)"})


def renumber_requests(scores_df: DataFrame, request_ids: Sequence[int]) -> DataFrame:
    """Remap the ``request`` column so that request ``i`` becomes ``request_ids[i]``."""
    return with_sql_columns(scores_df, request=f"{array_of(request_ids)}[request]")


def evaluate(
    df: DataFrame,
    models: Mapping[Hashable, Sequence],
    folds: Sequence[Fold],
    score_fn: Callable,
) -> dict[Hashable, Results]:
    """Compute all six protocol metrics for fitted models, one per fold, scoring held-out rows with ``score_fn``."""
    requests = {
        name: [
            (model, fold.held_out)
            for model, fold in zip(fold_models, folds, strict=False)
        ]
        for name, fold_models in models.items()
    }
    metrics_df = metrics.compute_protocol_metrics(
        to_metric_columns(score_fn(df, _flatten_groups(requests), [ID])), ["request"]
    )
    return _group_results(requests, _collect_by_request(metrics_df))


def _repartition_and_materialize(rows: DataFrame) -> DataFrame:
    """Materialise rows in a deterministic order, using every core but no more partitions than the row count justifies.

    Small partitions are wasteful: on every pass, each task returns a partial sum per fit regardless of its row count.
    """
    num_partitions = get_num_partitions(rows.sparkSession)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    df = materialise(rows.repartition(num_partitions, ID).sortWithinPartitions(ID))
    return (
        df
        if num_partitions == num_cores
        else df.coalesce(max(num_cores, df.count() // MIN_TASK_ROWS))
    )


def _is_linear(learner: Learner) -> bool:
    return isinstance(learner, Logistic | Ridge)


def _flatten_groups(groups: Mapping[Hashable, Sequence]) -> list:
    return [item for group in groups.values() for item in group]


def _collect_by_request(metrics_df: DataFrame) -> dict[int, dict]:
    return {row.pop("request"): row for row in collect_small(metrics_df)}


def _group_results(
    groups: Mapping[Hashable, Sequence], metrics_by_request: Mapping[int, dict]
) -> dict[Hashable, Results]:
    request_ids = count()
    return {
        name: Results(
            [
                metrics_by_request.get(
                    next(request_ids), {"accounts": 0, "churners": 0}
                )
                for _ in group
            ]
        )
        for name, group in groups.items()
    }
