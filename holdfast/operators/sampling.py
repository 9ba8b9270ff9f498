"""Seeded splits, folds and samples of exact size.

Rows are ordered by a hash of the seed and the id, so results are independent of row order and cluster
configuration, and deterministic across task retries.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast import policy
from holdfast.errors import ProtocolError
from holdfast.functions.hashing import draw
from holdfast.operators.frames import with_sql_columns, get_num_partitions
from holdfast.operators.ordering import top_n_per_group, ranked
from holdfast.schema import ID, LABEL

# Per-task memory targets when computing many shuffles at once: hashes sorted per range, and positions per block.
RANGE_DRAWS = 500_000
BLOCK_PLACES = 2_000_000


def with_shuffle_position(
    rows: DataFrame,
    purpose: str,
    seed: int,
    keys: Sequence[str] = (),
    id_cols: Sequence[str] = (ID,),
) -> DataFrame:
    """Add ``place``, the row's zero-based position in a uniform shuffle of its group, and ``group_size``."""
    hashed_df = with_sql_columns(
        rows, _draw=draw(seed, purpose, *(f"string({key})" for key in keys), *id_cols)
    )
    ranked_df = ranked(
        hashed_df, ["_draw", *id_cols], keys, name="place", size="group_size"
    )
    return with_sql_columns(ranked_df, place="place - 1").drop("_draw")


def repeated(rows: DataFrame, name: str, times: int) -> DataFrame:
    """Replicate each row ``times`` times, with a zero-based copy index in column ``name``."""
    return rows.selectExpr("*", f"explode(sequence(0, {times - 1})) AS {name}")


def compute_shuffle_positions(
    rows: DataFrame, name: str, purpose: str, seed: int, num_shuffles: int
) -> DataFrame:
    """Return, for each id, an array of its positions in several shuffles of all rows. Ids must be unique.

    The positions match those from ``with_shuffle_position`` on the ``repeated`` rows. Hashes are range-partitioned
    as packed arrays, along with the count of lower hashes, and sorted within each range. The resulting positions
    are then regrouped by block of accounts, also as packed arrays.
    """
    indexed_df = with_sql_columns(
        ranked(rows.select(ID), [ID], name="serial"), serial="serial - 1"
    )
    num_rows = indexed_df.count()
    rows_per_block = max(BLOCK_PLACES // num_shuffles, 1)
    num_ranges = num_rows // RANGE_DRAWS + 1
    bounds = np.array(
        [
            (range_id << 64) // num_ranges - (1 << 63)
            for range_id in range(1, num_ranges)
        ],
        np.int64,
    )

    def unpack_int64(chunks: pa.Table, column: str) -> np.ndarray:
        return np.frombuffer(b"".join(chunks[column].to_pylist()), np.int64)

    def partition_by_range(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices = batch["serial"].to_numpy()
            chunks = []
            for shuffle_id, hashes in enumerate(
                batch["draws"].flatten().to_numpy().reshape(-1, num_shuffles).T.copy()
            ):
                order = np.argsort(hashes)
                sorted_hashes = hashes[order]
                flat_indices = row_indices[order] * num_shuffles + shuffle_id
                for range_id, (start, end) in enumerate(
                    pairwise(
                        [
                            0,
                            *sorted_hashes.searchsorted(bounds).tolist(),
                            len(sorted_hashes),
                        ]
                    )
                ):
                    arrays = {
                        "draws": sorted_hashes[start:end].tobytes(),
                        "cells": flat_indices[start:end].tobytes(),
                    }
                    chunks.append(
                        {
                            "part": shuffle_id * num_ranges + range_id,
                            "below": start,
                            **arrays,
                        }
                    )
            yield pa.RecordBatch.from_pylist(chunks)

    def rank_and_split_by_block(chunks: pa.Table) -> pa.Table:
        flat_indices = unpack_int64(chunks, "cells")
        id_order = np.argsort(flat_indices)
        flat_indices, hashes, positions = (
            flat_indices[id_order],
            unpack_int64(chunks, "draws")[id_order],
            np.empty(len(flat_indices), np.int64),
        )
        positions[np.argsort(hashes, kind="stable")] = chunks[
            "below"
        ].to_numpy().sum() + np.arange(len(flat_indices))
        block_ids, block_starts = np.unique(
            flat_indices // (rows_per_block * num_shuffles), return_index=True
        )
        arrays = {
            column: pa.array(
                [part.tobytes() for part in np.split(values, block_starts)[1:]],
                pa.binary(),
            )
            for column, values in (("cells", flat_indices), ("places", positions))
        }
        return pa.table({"block": block_ids, **arrays})

    def assemble_rows(chunks: pa.Table) -> pa.Table:
        first_row = chunks["block"][0].as_py() * rows_per_block
        flat_indices = unpack_int64(chunks, "cells")
        positions = np.empty(len(flat_indices), np.int64)
        positions[flat_indices - first_row * num_shuffles] = unpack_int64(
            chunks, "places"
        )
        position_lists = pa.ListArray.from_arrays(
            np.arange(0, len(flat_indices) + 1, num_shuffles, np.int32), positions
        )
        return pa.table(
            {"serial": first_row + np.arange(len(position_lists)), name: position_lists}
        )

    hashes_expr = f"transform(sequence(0, {num_shuffles - 1}), turn -> {draw(seed, purpose, 'string(turn)', ID)}) AS draws"
    hashed_df = indexed_df.repartition(
        get_num_partitions(rows.sparkSession), "serial"
    ).selectExpr("serial", hashes_expr)
    ranges_df = hashed_df.mapInArrow(
        partition_by_range, "part bigint, below bigint, draws binary, cells binary"
    )
    blocks_df = ranges_df.groupBy("part").applyInArrow(
        rank_and_split_by_block, "block bigint, cells binary, places binary"
    )
    positions_df = blocks_df.groupBy("block").applyInArrow(
        assemble_rows, f"serial bigint, {name} array<bigint>"
    )
    return indexed_df.join(positions_df, "serial").drop("serial")


def with_stratified_split(
    labelled_df: DataFrame,
    seed: int = policy.SEED,
    test_share: float = policy.TEST_SHARE,
) -> DataFrame:
    """Add ``subset``: ``test`` for exactly ``test_share`` of each class, rounded to the nearest row, else ``train``."""
    shuffled_df = with_shuffle_position(labelled_df, "split", seed, [LABEL])
    subset_expr = f"IF(place < bround(group_size * {test_share}D), 'test', 'train')"
    return with_sql_columns(shuffled_df, subset=subset_expr).drop("place", "group_size")


def assign_fold_positions(
    labelled_df: DataFrame,
    repetitions: int,
    seed: int = policy.SEED,
    id_cols: Sequence[str] = (ID,),
) -> DataFrame:
    """Return each row's shuffled position (``place``) within its class, for each ``repetition``.

    Assigning positions to folds round-robin gives stratified folds.
    """
    repeated_df = repeated(
        labelled_df.select(*id_cols, LABEL), "repetition", repetitions
    )
    return with_shuffle_position(
        repeated_df, "folds", seed, ["repetition", LABEL], id_cols
    ).drop("group_size")


def sample_uniformly(rows: DataFrame, size: int, seed: int = policy.SEED) -> DataFrame:
    """Sample ``size`` rows without replacement, or return all rows if there are fewer."""
    hashed_df = with_sql_columns(rows, _draw=draw(seed, "sample", ID))
    return top_n_per_group(hashed_df, ["_draw", ID], size).select(*rows.columns)


def check_no_test_leakage(training: DataFrame, split: DataFrame) -> None:
    """Raise ``ProtocolError`` if the training data contains an account from the held-out test set."""
    leaked_count = training.join(
        split.filter("subset = 'test'").select(ID), ID, "left_semi"
    ).count()
    if leaked_count:
        raise ProtocolError(
            f"{leaked_count} training rows belong to accounts of the test part"
        )
