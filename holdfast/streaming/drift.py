"""Drift monitoring for the monthly batches, updated incrementally as rows arrive."""

from pyspark.sql import DataFrame, SparkSession

from holdfast import policy
from holdfast.operators import alerts, cleaning, drift, enrichment
from holdfast.operators.frames import aggregate, with_sql_columns
from holdfast.plans.monitoring import load_or_create_profile
from holdfast.plans.portfolio import Portfolio
from holdfast.schema import BATCH_COLUMNS, ID, INPUTS, MONTH
from holdfast.session import materialise, run_concurrently
from holdfast.sources import tables
from holdfast.sources.folders import resolve_output_folder
from holdfast.sources.stored_tables import StoredTable
from holdfast.streaming.sinks import append_idempotent, run_stream, upsert

_UNMONITORED_COLUMNS = [name for name in BATCH_COLUMNS if name not in (ID, *INPUTS)]


def batch_drift_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    profile: str | None = None,
    registry: str | None = None,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Compute each month's bin shares, PSI and verdicts against the stored reference ``profile``.

    Incoming rows are compared only with stored records for the same IDs, and the delta is applied to the bin counts.
    As a result, duplicates have no effect, an ID with conflicting records is retracted from the counts, and a
    late-arriving row does not rewrite or rescore any other account.
    """
    portfolio = Portfolio(spark, data_dir, registry)
    folder = resolve_output_folder(spark, output, "batch_drift_stream")
    reference = load_or_create_profile(portfolio, folder, profile)
    model = portfolio.risk_model()
    records, counts, bins = (
        StoredTable(folder / name, part=MONTH)
        for name in ("records", "bin_counts", "bins")
    )

    def compute_bin_counts(merged_df: DataFrame) -> DataFrame:
        features_df = enrichment.impute_by_rules(
            cleaning.select_accounts(merged_df), portfolio.prices
        )
        return drift.bin_counts(
            model.with_risk(features_df, drift.SCORE), reference.edges
        )

    def compute_count_deltas(new_df: DataFrame) -> DataFrame:
        if not records.parts:
            return compute_bin_counts(new_df)
        existing_df = materialise(
            records.read(records.parts_of(new_df)).join(
                new_df, [MONTH, ID], "left_semi"
            )
        )
        retractions_df = with_sql_columns(
            compute_bin_counts(cleaning.merge_records(existing_df)),
            accounts="-accounts",
            missing="-missing",
        )
        return compute_bin_counts(
            cleaning.merge_records(new_df.unionByName(existing_df))
        ).unionByName(retractions_df)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = materialise(
            cleaning.deduplicate_by_id(tables.repartition_small_scan(batch_df)).drop(
                *_UNMONITORED_COLUMNS
            )
        )
        # Update the counts first: the deltas depend on the records as they were before this micro-batch.
        updated_months = upsert(
            counts, compute_count_deltas(new_df), _sum_bin_counts, batch_id
        )
        append_idempotent(records, new_df, batch_id, cleaning.merge_records)

        counts_df, all_counts_df = (
            counts.read(months).filter("accounts > 0")
            for months in (updated_months, None)
        )
        shares_df = materialise(
            drift.compute_bin_shares(
                counts_df.filter(f"variable <> '{drift.SCORE}'"), reference
            )
        )
        psi_df = with_sql_columns(
            drift.compute_psi(shares_df), alert=f"nvl(psi > {policy.PSI_ALERT}, false)"
        )
        run_concurrently(
            lambda: bins.replace_parts(
                shares_df.join(psi_df, [MONTH, "variable"]), updated_months
            ),
            lambda: folder.write_report(
                "verdicts",
                alerts.monthly_verdicts(drift.evidence(all_counts_df, reference)),
            ),
        )
        bins.expire()

    stream_df = tables.read_stream(
        spark, portfolio.path("monthly_batches"), tables.BATCH_SCHEMA, files_per_batch
    )
    run_stream(stream_df, folder, process_batch, every)
    return bins.read()


def _sum_bin_counts(counts: DataFrame) -> DataFrame:
    return aggregate(
        counts,
        [MONTH, "variable", "bin"],
        accounts="sum(accounts)",
        missing="sum(missing)",
    )
