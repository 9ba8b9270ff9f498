"""Exact ranking metrics for hundreds of score sets, shuffled as packed sorted arrays rather than rows.

Each set is range-partitioned by score into *slices*. For every slice, a task emits its distinct scores in that
range and its row count above it. One shuffle of about eight bytes per score is then enough to rank exactly.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast import policy
from holdfast.operators.frames import aggregate, collect_small
from holdfast.operators.passes import Key

SLICE_SCORES = 500_000
# Sampling only determines the slice boundaries, which do not affect the results.
SAMPLES_PER_SLICE = 50
MAX_BUFFERED_SCORES = 2_000_000

# Maps an Arrow batch to (score set key, scores, churn labels) tuples.
Scorer = Callable[[pa.RecordBatch], Iterable[tuple[Key, np.ndarray, np.ndarray]]]
_SCORE_CHUNKS_SCHEMA = "key string, slice bigint, churned boolean, above bigint, levels binary, counts binary"
_SLICE_SUMS_SCHEMA = "key string, slice bigint, stayers bigint, churners bigint, precision double, losses double"


def packed_quality(rows: DataFrame, scorer: Scorer) -> dict[Key, dict]:
    """Compute the equivalent of ``metrics.compute_ranking_metrics`` for each score set that ``scorer`` yields.

    ``rows`` must be materialized. Shuffle files are cleaned up before returning.
    """
    bounds = _compute_slice_bounds(rows, scorer)
    buffer_limit = MAX_BUFFERED_SCORES

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = defaultdict(list), 0
        for key, scores, churned in (
            entry for batch in batches for entry in scorer(batch)
        ):
            buffer[json.dumps(key)].append((scores, churned))
            buffer_size += len(scores)
            if buffer_size >= buffer_limit:
                yield _packed(buffer, bounds)
                buffer, buffer_size = defaultdict(list), 0
        if buffer:
            yield _packed(buffer, bounds)

    slice_sums_rdd = (
        rows.mapInArrow(pack_partition, _SCORE_CHUNKS_SCHEMA)
        .groupBy("key", "slice")
        .applyInArrow(_compute_slice_sums, _SLICE_SUMS_SCHEMA)
        .rdd
    )
    sums_by_key = defaultdict(list)
    for key, _, *sums in sorted(slice_sums_rdd.collect()):
        sums_by_key[tuple(json.loads(key))].append(sums)
    slice_sums_rdd.cleanShuffleDependencies(blocking=True)
    return {
        key: _compute_metrics_from_sums(*map(sum, zip(*sums, strict=True)))
        for key, sums in sums_by_key.items()
    }


def _compute_slice_bounds(rows: DataFrame, scorer: Scorer) -> dict[str, np.ndarray]:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, scores, _ in (entry for batch in batches for entry in scorer(batch)):
            yield pa.record_batch(
                {"key": pa.repeat(json.dumps(key), len(scores)), "score": scores}
            )

    sample_df = rows.sample(min(1.0, SAMPLES_PER_SLICE / SLICE_SCORES), policy.SEED)
    bounds_expr = f"filter(sort_array(collect_list(score)), (bound, place) -> (place + 1) % {SAMPLES_PER_SLICE} = 0)"
    bounds_df = aggregate(
        sample_df.mapInArrow(score_batches, "key string, score double"),
        ["key"],
        bounds=bounds_expr,
    )
    return {row["key"]: np.unique(row["bounds"]) for row in collect_small(bounds_df)}


def _packed(buffer: dict[str, list], bounds: dict[str, np.ndarray]) -> pa.RecordBatch:
    chunks = []
    for key, entries in buffer.items():
        scores, labels = map(np.concatenate, zip(*entries, strict=True))
        for churned in (False, True):
            distinct_scores, counts = np.unique(
                scores[labels == churned], return_counts=True
            )
            offsets = [
                0,
                *np.searchsorted(distinct_scores, bounds.get(key, [])),
                len(distinct_scores),
            ]
            count_above = int(counts.sum())
            for slice_id, span in enumerate(map(slice, offsets, offsets[1:])):
                count_above -= int(counts[span].sum())
                arrays = {
                    "levels": distinct_scores[span].tobytes(),
                    "counts": counts[span].astype(np.uint32).tobytes(),
                }
                chunks.append(
                    {
                        "key": key,
                        "slice": slice_id,
                        "churned": churned,
                        "above": count_above,
                        **arrays,
                    }
                )
    return pa.RecordBatch.from_pylist(chunks)


def _merge_score_chunks(
    pieces: pa.Table, churned: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one class's ascending scores in a slice, their counts, and reverse cumulative counts including higher slices."""
    class_chunks = pieces.filter(pieces["churned"].to_numpy() == churned)
    scores = np.frombuffer(b"".join(class_chunks["levels"].to_pylist()))
    order = np.argsort(scores)
    counts = np.frombuffer(b"".join(class_chunks["counts"].to_pylist()), np.uint32)[
        order
    ].astype(np.int64)
    return (
        scores[order],
        counts,
        np.append(counts, class_chunks["above"].to_numpy().sum())[::-1].cumsum()[::-1],
    )


def _compute_slice_sums(pieces: pa.Table) -> pa.Table:
    (neg_scores, neg_counts, neg_cumulative), (
        pos_scores,
        pos_counts,
        pos_cumulative,
    ) = _merge_score_chunks(pieces, False), _merge_score_chunks(pieces, True)
    true_positives = pos_cumulative[np.searchsorted(pos_scores, pos_scores)]
    false_positives, neg_above = (
        neg_cumulative[np.searchsorted(neg_scores, pos_scores, side)]
        for side in ("left", "right")
    )
    sums = {
        "stayers": int(neg_counts.sum()),
        "churners": int(pos_counts.sum()),
        "precision": float(
            (pos_counts * (true_positives / (true_positives + false_positives))).sum()
        ),
        "losses": float((pos_counts * ((false_positives + neg_above) / 2)).sum()),
    }
    return pa.Table.from_pylist(
        [{name: pieces[name][0].as_py() for name in ("key", "slice")} | sums]
    )


def _compute_metrics_from_sums(
    stayers: int, churners: int, precision: float, losses: float
) -> dict:
    num_pairs = stayers * churners
    return {
        "accounts": stayers + churners,
        "churners": churners,
        "average_precision": precision / churners if num_pairs else None,
        "roc_auc": (num_pairs - losses) / num_pairs if num_pairs else None,
    }
