"""Test reports based on approximation, resampling or least squares against exact results."""

from datetime import date

import numpy as np
import pytest
from holdfast.operators import cleaning
from holdfast.operators.frames import create_local_df
from holdfast.plans import (
    evaluation,
    exploration,
    monitoring,
    profiling,
    release,
    splits,
)
from holdfast.plans.portfolio import Portfolio
from holdfast.schema import INPUTS, NUMERIC_INPUTS, REVENUE, VALUE
from holdfast.sources.csv_files import write_csv
from holdfast.sources.tables import SCHEMAS
from tests.support import (
    assert_same_rows,
    collect_by_key,
    symlink_tables,
    to_pandas,
    read_json,
    run_reference_sql,
)


def fit_least_squares(regressors, target):
    """Fit ordinary least squares and return the coefficients (intercept last) and R²."""
    design = np.column_stack([regressors, np.ones(len(target))])
    coefficients = np.linalg.lstsq(design, target)[0]
    return coefficients, 1 - np.var(target - design @ coefficients) / np.var(target)


def test_approx_profile_stays_within_error_bounds(spark, odd_tables):
    profile = to_pandas(profiling.approx_column_profile(spark, odd_tables))
    exact = run_reference_sql("exact_column_profile", odd_tables)
    assert_same_rows(profile, exact.drop(columns="distinct_values"))
    parsed_pdf = to_pandas(cleaning.parse_cells(Portfolio(spark, odd_tables).batches))
    for row in (
        profile.merge(exact, on=["mois_lot", "variable"], suffixes=("", "_exact"))
        .query("n > 0")
        .itertuples()
    ):
        assert row.distinct_values == pytest.approx(
            row.distinct_values_exact, rel=0.05, abs=2
        )
        values = parsed_pdf[parsed_pdf.mois_lot == row.mois_lot][row.variable].dropna()
        for level, estimate in (
            (0.25, row.p25),
            (0.5, row.p50),
            (0.75, row.p75),
            (0.95, row.p95),
        ):
            assert (
                (values < estimate).mean() - 0.01
                <= level
                <= (values <= estimate).mean() + 0.01
            )


def test_approx_drift_is_close_to_exact_ks_statistic(spark, tables):
    joined = to_pandas(monitoring.approx_drift_report(spark, tables)).merge(
        run_reference_sql("drift_report", tables), on=["mois_lot", "variable"]
    )
    assert len(joined) == joined.mois_lot.nunique() * len(NUMERIC_INPUTS)
    assert list(joined.ks_x) == pytest.approx(list(joined.ks_y), abs=0.004)


def test_monitoring_uses_stored_profile_without_training_data(
    spark, small_tables, tmp_path
):
    monitoring.reference_profile_build(spark, small_tables, output=str(tmp_path))
    profile_path = tmp_path / "reference_profile.json"
    assert "CPT-" not in profile_path.read_text("utf-8")
    without_export = symlink_tables(
        small_tables,
        tmp_path / "data",
        "monthly_batches",
        "plan_catalogue",
        "served_models",
    )
    alerts_df = monitoring.monthly_monitoring_alerts(
        spark, without_export, profile=str(profile_path)
    )
    assert_same_rows(
        to_pandas(alerts_df),
        run_reference_sql("monthly_monitoring_alerts", small_tables),
    )


def test_variance_inflation_matches_reference_regressions(spark, odd_tables):
    features = run_reference_sql("training_set_build", odd_tables)[list(NUMERIC_INPUTS)]
    features = features.fillna(features.median())
    for name, row in collect_by_key(
        exploration.variance_inflation(spark, odd_tables), "variable"
    ).items():
        _, r_squared = fit_least_squares(features.drop(columns=name), features[name])
        assert (row["r_squared"], row["vif"]) == pytest.approx(
            (r_squared, 1 / (1 - r_squared))
        )


def test_value_diagnostic_matches_reference_regression(spark, tables):
    account_values = run_reference_sql("silver_accounts", tables).query(
        f"{REVENUE} > 0 and {VALUE} > 0"
    )[["client_id", VALUE]]
    pdf = run_reference_sql("training_set_build", tables).merge(account_values)
    features = pdf[["churn", *NUMERIC_INPUTS]].assign(log_revenue=np.log(pdf[REVENUE]))
    coefficients, r_squared = fit_least_squares(
        features.fillna(features.median()), np.log(pdf[VALUE])
    )
    actual = exploration.value_outcome_diagnostic(spark, tables).first()
    assert (actual.accounts, actual.effect) == pytest.approx(
        (len(pdf), np.expm1(coefficients[0]))
    )
    assert actual.r2_with == pytest.approx(r_squared, abs=0.02)
    assert actual.leaver_months == pytest.approx(
        (pdf[VALUE] / pdf[REVENUE])[pdf.churn == 1].median()
    )


def test_splits_folds_and_samples_use_labelled_accounts(spark, tables, tmp_path):
    labelled = run_reference_sql("training_set_build", tables)[["client_id", "churn"]]
    assert_same_rows(
        to_pandas(splits.stratified_split(spark, tables, output=str(tmp_path))),
        labelled,
    )
    assert_same_rows(
        to_pandas(splits.repeated_folds(spark, tables)).query("repetition == 4"),
        labelled,
    )
    assert (
        len(to_pandas(splits.uniform_account_sample(spark, tables)).merge(labelled))
        == 1000
    )
    assert read_json(tmp_path / "split.json")["rates_agree"]
    assert dict(
        splits.split_balance(spark, tables).select("variable", "alike").collect()
    ) == dict.fromkeys(INPUTS, True)


def test_validation_report_from_csv(spark, tables, tmp_path):
    write_csv(
        Portfolio(spark, tables).table("scored_accounts"), str(tmp_path / "scores.csv")
    )
    exact = run_reference_sql("ranking_metrics", tables).iloc[0]
    revenue = run_reference_sql("revenue_at_risk", tables).set_index("operating_point")
    options = {
        "portfolio_size": 10 * int(exact.accounts),
        "cross_validated": {"roc_auc": exact.roc_auc, "average_precision": 0.1},
    }
    report = evaluation.validation_report(
        spark,
        str(tmp_path),
        scores=str(tmp_path / "scores.csv"),
        output=str(tmp_path),
        **options,
    )

    rows = collect_by_key(report, "measure")
    assert all(
        row["low"] < row["observed"] < row["high"]
        for name, row in rows.items()
        if name != "calibration_error"
    )
    assert rows["average_precision"]["observed"] == pytest.approx(
        exact.average_precision
    )
    assert rows["covered_business"]["observed"] == pytest.approx(
        revenue.covered["business"]
    )
    assert rows["preserved_protocol"]["low"] == pytest.approx(
        rows["covered_protocol"]["low"] / 4
    )
    saved_report = read_json(tmp_path / "validation.json")
    assert saved_report["portfolio"]["exposed"] == pytest.approx(
        10 * revenue.exposed["business"]
    )
    assert [
        metric["inside_test_interval"]
        for metric in saved_report["cross_validation"].values()
    ] == [True, False]


def test_false_positive_example_is_none_when_all_treated_accounts_churn(spark):
    schema = "client_id string, rang bigint, proba double, treated boolean, churn int"
    df = create_local_df(
        spark,
        [("A", 1, 0.9, True, 1), ("B", 2, 0.1, False, 0), ("C", 3, 0.1, False, 0)],
        schema,
    )
    examples = release.illustrative_accounts(df, 2, {"csat": "-proba", "plan": "0.5D"})
    assert [example and example["variable"] for example in examples.values()] == [
        ["csat", "plan"],
        ["plan", "csat"],
        None,
    ]
