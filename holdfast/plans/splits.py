"""Train/test splitting, shared cross-validation folds and sampling for manual review."""

from pyspark.sql import DataFrame, SparkSession

from holdfast import policy
from holdfast.operators import drift, enrichment, sampling
from holdfast.operators.frames import aggregate, collect_small
from holdfast.plans.portfolio import Portfolio
from holdfast.schema import ID, LABEL
from holdfast.session import materialise
from holdfast.sources.folders import resolve_output_folder
from holdfast.sources.tables import read_table

MAX_RATE_GAP = 0.01


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = policy.SEED,
    training: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Hold out 20% of each churn class as the test set.

    Also writes each subset's size and churn rate, and each feature's PSI between the subsets.
    ``training`` optionally names an external training table to check for leakage; the job fails if it
    contains a test account.
    """
    split_df = _split_inputs(spark, data_dir, seed)
    if training:
        sampling.check_no_test_leakage(read_table(spark, training), split_df)
    subset_stats = collect_small(
        aggregate(split_df, ["subset"], accounts="count(*)", churn_rate=f"avg({LABEL})")
    )
    churn_rates = [subset["churn_rate"] for subset in subset_stats]
    rates_agree = (
        max(churn_rates, default=0) - min(churn_rates, default=0) < MAX_RATE_GAP
    )
    folder = resolve_output_folder(spark, output, "stratified_split")
    folder.write_report(
        "split",
        _compute_split_balance(split_df),
        seed=seed,
        subsets=subset_stats,
        rates_agree=rates_agree,
    )
    return split_df.select(ID, LABEL, "subset")


def split_balance(
    spark: SparkSession, data_dir: str, *, seed: int = policy.SEED
) -> DataFrame:
    """Compute each feature's PSI between the training and test sets and flag whether it is below 0.10."""
    return _compute_split_balance(_split_inputs(spark, data_dir, seed))


def repeated_folds(
    spark: SparkSession, data_dir: str, *, seed: int = policy.SEED
) -> DataFrame:
    """Assign accounts to five stratified folds, repeated five times, for paired model comparisons."""
    positions_df = sampling.assign_fold_positions(
        Portfolio(spark, data_dir).labelled(), policy.REPETITIONS, seed
    )
    return positions_df.selectExpr(
        ID, "repetition", LABEL, f"int(place % {policy.FOLDS}) AS fold"
    )


def uniform_account_sample(
    spark: SparkSession, data_dir: str, *, size: int = 1000, seed: int = policy.SEED
) -> DataFrame:
    """Draw a reproducible uniform sample of labelled accounts for expensive model explanations or manual review."""
    return sampling.sample_uniformly(
        Portfolio(spark, data_dir).labelled().select(ID, LABEL), size, seed
    )


def _split_inputs(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    inputs_df = (
        Portfolio(spark, data_dir)
        .labelled_inputs()
        .select(ID, LABEL, *enrichment.INPUTS_AND_RECEIVED)
    )
    return sampling.with_stratified_split(inputs_df, seed)


def _compute_split_balance(split_df: DataFrame) -> DataFrame:
    train_profile = drift.ReferenceProfile.learn(split_df.filter("subset = 'train'"))
    test_counts_df = materialise(
        drift.bin_counts(split_df.filter("subset = 'test'"), train_profile.edges)
    )
    return drift.evidence(test_counts_df, train_profile).selectExpr(
        "variable", "psi", f"nvl(psi < {policy.PSI_MODERATE}, true) AS alike"
    )
