"""Ingestion jobs: bronze table loading, source manifests and delivery fingerprints."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.cleaning import get_delivered_columns
from holdfast.operators.fingerprints import compute_fingerprints
from holdfast.operators.frames import union_all
from holdfast.plans.portfolio import Portfolio
from holdfast.schema import SOURCE
from holdfast.sources import bronze, manifests
from holdfast.sources.folders import resolve_output_folder


def bronze_ingest(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Ingest the CSV batches under ``data_dir`` (one folder per month) into a bronze table of string columns.

    Redelivering a month overwrites only that month. The monthly jobs can read the table as their ``batch``.
    """
    return bronze.ingest_deliveries(
        spark, data_dir, resolve_output_folder(spark, output, "bronze_ingest").path
    )


def source_manifest(
    spark: SparkSession,
    data_dir: str,
    *,
    manifest: str,
    data_version: str | None = None
) -> DataFrame:
    """Verify the files under ``data_dir`` against a manifest and return each file's expected and actual hash.

    If ``data_version`` is given, the files are first recorded in the manifest under that version.
    """
    if data_version:
        manifests.record_sources(spark, data_dir, manifest, data_version)
    return manifests.check_sources(spark, data_dir, manifest)


def delivery_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each delivery's raw rows and ids to detect duplicate deliveries."""
    deliveries = Portfolio(spark, data_dir).deliveries(spread=False)
    return union_all(
        compute_fingerprints(
            raw_df.select(SOURCE, *get_delivered_columns(raw_df)), [SOURCE]
        )
        for raw_df in deliveries
    )
