"""Versioned snapshots of the silver and gold tables, verified against a manifest."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast import __version__, policy
from holdfast.errors import DataError, IntegrityError
from holdfast.operators import enrichment, sampling
from holdfast.operators.fingerprints import content_fingerprint, fingerprint
from holdfast.operators.frames import (
    aggregate,
    collect_small,
    create_local_df,
    union_all,
)
from holdfast.plans.portfolio import Portfolio, filter_labelled
from holdfast.plans.preparation import select_gold_columns, silver_accounts
from holdfast.schema import ID, LABEL
from holdfast.session import materialise, run_concurrently
from holdfast.sources.folders import Folder, resolve_output_folder, read_json_document
from holdfast.sources.stored_tables import StoredTable, write_table

_REPORT_SCHEMA = (
    "dataset string, data_version string, row_count bigint, column_count int, churners bigint, "
    "fingerprint string, verified boolean"
)


def snapshot_materialise(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    manifest: str | None = None,
    data_version: str = "v1.0",
) -> DataFrame:
    """Write silver and gold snapshots, record them and the train/test split in a manifest, and verify the output.

    The manifest is replaced atomically as the last write, and existing snapshots are never modified, so an
    interrupted run leaves the previous manifest valid. Returns the result of ``verify_snapshots``.
    """
    folder = resolve_output_folder(spark, output, "snapshot_materialise")
    manifest = manifest or folder.locate("manifest.json")
    silver_df = materialise(
        enrichment.with_usage_ratios(silver_accounts(spark, data_dir))
    )
    gold_df = materialise(
        select_gold_columns(
            enrichment.impute_by_rules(
                filter_labelled(silver_df), Portfolio(spark, data_dir).prices
            )
        )
    )
    suffix = f"{data_version}_{date.today()}"
    summaries, silver_metadata, gold_metadata = run_concurrently(
        lambda: _summarize_datasets(silver_df, gold_df),
        lambda: _write_snapshot(folder / f"silver_{suffix}", silver_df),
        lambda: _write_snapshot(folder / f"gold_{suffix}", gold_df),
    )

    manifest_folder, manifest_name = Folder.of_file(spark, manifest)
    sections = {
        "data_version": data_version,
        "code_version": __version__,
        "snapshots": {
            "silver": summaries["silver"] | silver_metadata,
            "gold": summaries["gold"] | gold_metadata,
        },
        "split": {
            "seed": policy.SEED,
            "test_share": policy.TEST_SHARE,
            "train": summaries["train"],
            "test": summaries["test"],
        },
    }
    manifest_folder.write_json(
        manifest_name, manifest_folder.read_json(manifest_name, {}) | sections
    )
    return verify_snapshots(spark, manifest)


def verify_snapshots(spark: SparkSession, manifest: str) -> DataFrame:
    """Reload the snapshots, recompute the gold train/test split, and compare all four datasets with the manifest."""
    manifest_data = _read_manifest(spark, manifest)
    split_metadata = manifest_data["split"]
    expected = manifest_data["snapshots"] | {
        subset: split_metadata[subset] for subset in ("train", "test")
    }
    silver_df, gold_df = (
        _read_snapshot(spark, expected[name]) for name in ("silver", "gold")
    )
    rows = [
        actual
        | {
            "dataset": name,
            "data_version": manifest_data["data_version"],
            "verified": actual.items() <= expected[name].items(),
        }
        for name, actual in _summarize_datasets(
            silver_df, gold_df, split_metadata["seed"], split_metadata["test_share"]
        ).items()
    ]
    return create_local_df(spark, rows, _REPORT_SCHEMA)


def load_snapshot(spark: SparkSession, manifest: str, dataset: str) -> DataFrame:
    """Load a manifest's ``silver`` or ``gold`` snapshot, raising ``IntegrityError`` on a fingerprint mismatch."""
    metadata = _read_manifest(spark, manifest)["snapshots"][dataset]
    snapshot_df = _read_snapshot(spark, metadata)
    if content_fingerprint(snapshot_df) != metadata["fingerprint"]:
        raise IntegrityError(
            f"the {dataset} snapshot differs from the one recorded in {manifest}"
        )
    return snapshot_df


def _summarize_datasets(
    silver_df: DataFrame,
    gold_df: DataFrame,
    seed: int = policy.SEED,
    test_share: float = policy.TEST_SHARE,
) -> dict[str, dict]:
    split_df = sampling.with_stratified_split(gold_df, seed, test_share)
    subsets = {
        name: split_df.filter(f"subset = '{name}'").drop("subset")
        for name in ("train", "test")
    }
    summaries_df = union_all(
        aggregate(
            df,
            [],
            dataset=f"'{name}'",
            row_count="count(*)",
            column_count=str(len(df.columns)),
            churners=f"count_if({LABEL} = 1)",
            churn_rate=f"try_divide(count_if({LABEL} = 1), count(*))",
            fingerprint=fingerprint(df.columns),
            id_fingerprint=fingerprint([ID]),
        )
        for name, df in {"silver": silver_df, "gold": gold_df, **subsets}.items()
    )
    return {row.pop("dataset"): row for row in collect_small(summaries_df)}


def _read_manifest(spark: SparkSession, manifest: str) -> dict:
    manifest_data = read_json_document(spark, manifest)
    if "snapshots" not in manifest_data:
        raise DataError(f"{manifest} records no snapshots")
    return manifest_data


def _write_snapshot(folder: Folder, df: DataFrame) -> dict:
    """Write a snapshot and return its paths, size in bytes and schema for the manifest."""
    write_table(folder, df)
    paths = StoredTable(folder).paths()
    size_bytes = sum(Folder(folder.spark, path).size() for path in paths)
    return {
        "paths": paths,
        "bytes": size_bytes,
        "schema": df.schema.toNullable().toDDL(),
    }


def _read_snapshot(spark: SparkSession, metadata: dict) -> DataFrame:
    return spark.read.schema(metadata["schema"]).parquet(*metadata["paths"])
