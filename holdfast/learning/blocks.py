"""Task-side access to the training table: one Arrow batch at a time, with each row's sample membership.

A fold, a bootstrap resample or a shuffled label is a SQL expression over the table. Rows are never
copied per sample, so hundreds of fits can share one pass.
"""

import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from holdfast.functions.sql import literal
from holdfast.operators.frames import with_sql_columns
from holdfast.operators.packed_ranking import packed_quality
from holdfast.operators.passes import tree_sum_by_key
from holdfast.operators.skew import lookup_join
from holdfast.schema import LABEL, NULL_CATEGORY


@dataclass(frozen=True)
class Sample:
    """A subset of rows and its target. ``rows`` is a SQL predicate or an integer row weight expression."""

    rows: str = "true"
    target: str = LABEL


UNLABELLED = Sample(target="0")

# Requests to score with fitted models, as (model index, sample to score) pairs.
ScoringRequests = Sequence[tuple[int, Sample]]

# Column prefixes for a variable's value taken from another (donor) row, and for the score with that value swapped in.
DONOR_PREFIX = "donor_"
SWAPPED_PREFIX = "swapped_"

# Scores ranked per evaluation wave: proportional to the row count, with a minimum to amortise the job overhead.
WAVE_SCORES_PER_ROW = 48
LEAST_WAVE_SCORES = 10_000_000


class CategoryLookup(NamedTuple):
    """A column joined from the lookup table at ``path``, listing the samples containing the category in ``column``."""

    path: str
    variable: str
    column: str

    @property
    def name(self) -> str:
        """The name of the added column."""
        return f"_seen_{zlib.crc32(self.path.encode())}_{self.column}"


def join_lookups(df: DataFrame, lookups: Iterable[CategoryLookup]) -> DataFrame:
    """Left-join each lookup's column onto the DataFrame."""
    for lookup in lookups:
        lookup_df = df.sparkSession.read.parquet(lookup.path).filter(
            f"variable = {literal(lookup.variable)}"
        )
        keyed_df = with_sql_columns(
            df, _category=f"nvl({lookup.column}, {literal(NULL_CATEGORY)})"
        )
        samples_df = lookup_df.selectExpr(
            "category AS _category", f"samples AS {lookup.name}"
        )
        df = lookup_join(keyed_df, samples_df, ["_category"], "left").drop("_category")
    return df


class KernelView:
    """The variables and the sample expressions that a kernel reads.

    The expressions are packed into two array columns, so the column count does not grow with the number of samples.
    """

    def __init__(
        self,
        variables: Iterable[str | CategoryLookup],
        samples: Iterable[Sample],
        keep: Iterable[str] = (),
    ):
        selected = list(dict.fromkeys([*keep, *variables]))
        self._lookups = [entry for entry in selected if not isinstance(entry, str)]
        self._columns = [
            entry if isinstance(entry, str) else entry.name for entry in selected
        ]
        self.rows: dict[str, int] = {}
        self.targets: dict[str, int] = {}
        for sample in samples:
            self.rows.setdefault(sample.rows, len(self.rows))
            self.targets.setdefault(sample.target, len(self.targets))

    def of(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Select the kernel's input columns. A row is excluded from a sample whose predicate evaluates to null."""
        weights = (
            f"array({', '.join(f'coalesce(smallint({sql}), 0S)' for sql in self.rows)})"
        )
        # Spark interprets the arguments of higher-order functions, so the many predicates stay outside transform().
        # This call also excludes them from whole-stage codegen, where they would exceed the JVM method size limit.
        target_exprs = ", ".join(f"double({sql})" for sql in self.targets)
        targets = f"transform(array({target_exprs}), value -> coalesce(value, 0D))"
        joined_df = join_lookups(df, self._lookups)
        return joined_df.selectExpr(
            *self._columns,
            f"{weights} AS _times",
            f"{targets} AS _targets",
            *extra_exprs,
        )

    def block(self, batch: pa.RecordBatch | pa.Table) -> "Block":
        """Wrap an Arrow batch of this view's projection in a ``Block``."""
        return Block(
            (
                batch
                if isinstance(batch, pa.RecordBatch)
                else pa.concat_batches(batch.to_batches())
            ),
            self,
        )


class Block:
    """One batch of rows as NumPy arrays. Each column is converted once and cached for all models."""

    def __init__(self, batch: pa.RecordBatch, view: KernelView):
        self.batch = batch
        self._times = self._unpacked("_times", view.rows)
        self._targets = self._unpacked("_targets", view.targets)
        self._numbers: dict[str, np.ndarray] = {}
        self._categories: dict[str, tuple[list[str], np.ndarray]] = {}

    def numbers(self, column: str) -> np.ndarray:
        """Return a numeric column as floats, with nulls as NaN."""
        if column not in self._numbers:
            self._numbers[column] = (
                self.batch[column].to_numpy(zero_copy_only=False).astype(float)
            )
        return self._numbers[column]

    def categories(self, column: str) -> tuple[list[str], np.ndarray]:
        """Dictionary-encode a column into its distinct categories and each row's code. Null counts as a category."""
        if column not in self._categories:
            encoded = self.batch[column].fill_null(NULL_CATEGORY).dictionary_encode()
            self._categories[column] = (
                encoded.dictionary.to_pylist(),
                encoded.indices.to_numpy(),
            )
        return self._categories[column]

    def seen_in(self, lookup: CategoryLookup, sample_index: int) -> np.ndarray:
        """Return a boolean mask of the rows whose category occurred in the given sample."""
        samples = self.batch[lookup.name]
        rows = samples.value_parent_indices().to_numpy()[
            samples.flatten().to_numpy() == sample_index
        ]
        return np.bincount(rows, minlength=len(samples)) > 0

    def times(self, sample: Sample) -> np.ndarray:
        """Return each row's integer weight in a sample."""
        return self._times[sample.rows]

    def targets(self, sample: Sample) -> np.ndarray:
        """Return a sample's target for every row of the block."""
        return self._targets[sample.target]

    def members(self, sample: Sample) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices, weights and targets of the rows in a sample."""
        weights = self.times(sample)
        rows = np.flatnonzero(weights)
        return rows, weights[rows].astype(float), self.targets(sample)[rows]

    def _unpacked(self, column: str, places: dict[str, int]) -> dict[str, np.ndarray]:
        arrays = (
            self.batch[column].flatten().to_numpy().reshape(-1, len(places)).T.copy()
        )
        return {sql: arrays[index] for sql, index in places.items()}


class Model(Protocol):
    """A fitted model that is small enough to be serialised with every task."""

    variables: Sequence[str | CategoryLookup]

    def predict(self, block: Block, rows: np.ndarray) -> np.ndarray:
        """Score the given rows of a block."""


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 1 / (1 + np.exp(np.minimum(-log_odds, 700)))


def build_score_schema(
    df: DataFrame, keep: Sequence[str], output_cols: Sequence[str]
) -> StructType:
    """Build the output schema for scoring requests."""
    score_fields = StructType.fromDDL(
        ", ".join(
            ["request int", *(f"{name} double" for name in ("target", *output_cols))]
        )
    )
    return StructType([*df.select(*keep).schema.toNullable(), *score_fields])


def answers(
    block: Block,
    request: int,
    sample: Sample,
    keep: Sequence[str],
    outputs: dict[str, np.ndarray],
) -> pa.RecordBatch:
    """Build one request's output batch for the rows of a block that are in the sample."""
    rows, _, target = block.members(sample)
    passthrough = {name: block.batch[name].take(rows) for name in keep}
    return pa.record_batch(
        {
            **passthrough,
            "request": np.full(len(rows), request, np.int32),
            "target": target,
            **outputs,
        }
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches so that each has at least ``rows`` rows, except possibly the last."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= rows:
            yield pa.concat_batches(buffer) if len(buffer) > 1 else batch
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def score(
    df: DataFrame,
    requests: Sequence[tuple[Model, Sample]],
    keep: Sequence[str] = (),
    output_cols: Sequence[str] = ("proba",),
    *,
    batch_filter: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda batch: batch,
    block_rows: int = 1,
) -> DataFrame:
    """Score each model's sample in one pass, returning ``request``, ``target``, ``proba`` and the ``keep`` columns.

    Multi-output models need one name per output in ``output_cols``. ``batch_filter`` filters one request's results
    for one block before they leave the task. Input batches are concatenated until they have ``block_rows`` rows.
    """
    view = KernelView(
        (name for model, _ in requests for name in model.variables),
        (sample for _, sample in requests),
        keep,
    )

    def score_request(block: Block, request_id: int) -> pa.RecordBatch:
        model, sample = requests[request_id]
        predictions = np.atleast_2d(model.predict(block, block.members(sample)[0]))
        return batch_filter(
            answers(
                block,
                request_id,
                sample,
                keep,
                dict(zip(output_cols, predictions, strict=True)),
            )
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in map(view.block, coalesce_batches(batches, block_rows)):
            yield pa.concat_batches(
                score_request(block, request_id) for request_id in range(len(requests))
            )

    return view.of(df).mapInArrow(
        score_partition, build_score_schema(df, keep, output_cols)
    )


def quality(df: DataFrame, requests: Sequence[tuple[Model, Sample]]) -> dict[int, dict]:
    """Compute each model's exact ranking metrics on its sample of a materialised table, skipping empty samples.

    Requests are evaluated in size-limited waves, so disk usage does not grow with the number of requests.
    """
    samples = [sample for _, sample in requests]
    membership_view = KernelView((), samples)

    def count_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        block = membership_view.block(batch)
        yield (), np.array(
            [
                batch.num_rows,
                *(np.count_nonzero(block.times(sample)) for sample in samples),
            ]
        )

    total_rows, *sample_sizes = tree_sum_by_key(membership_view.of(df), count_rows).get(
        (), [0]
    )
    waves, remaining_capacity = [], 0
    for request_id in np.flatnonzero(sample_sizes).tolist():
        if sample_sizes[request_id] > remaining_capacity:
            waves.append({})
            remaining_capacity = max(
                WAVE_SCORES_PER_ROW * total_rows, LEAST_WAVE_SCORES
            )
        waves[-1][request_id] = requests[request_id]
        remaining_capacity -= sample_sizes[request_id]
    return {
        request_id: metrics
        for wave in waves
        for (request_id,), metrics in _evaluate_wave(df, wave).items()
    }


def _evaluate_wave(
    df: DataFrame, wave: dict[int, tuple[Model, Sample]]
) -> dict[tuple, dict]:
    models, samples = zip(*wave.values(), strict=True)
    view = KernelView((name for model in models for name in model.variables), samples)

    def score_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        block = view.block(batch)
        for request_id, (model, sample) in wave.items():
            rows, _, target = block.members(sample)
            yield (request_id,), model.predict(block, rows), target != 0

    return packed_quality(view.of(df), score_batch)
