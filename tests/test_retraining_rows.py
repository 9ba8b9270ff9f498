"""Test building the retraining set, using synthetic accounts and outcomes."""

from datetime import date, datetime

import pytest

from holdfast.operators import cleaning
from holdfast.operators.frames import distinct_values, create_local_df
from holdfast.plans.portfolio import Portfolio
from holdfast.plans.release import build_retraining_set
from holdfast.schema import BATCH_COLUMNS
from holdfast.sources.tables import SCHEMAS
from tests.support import PLAN_CATALOGUE, account, write_text_tables


@pytest.mark.parametrize(
    ("outcome", "expected", "months"),
    [("parti", [("2026-01-01 A", 1, 1)], [1]), ("inconnu", [], [])],
)
def test_only_batches_with_usable_labels_are_cleaned(
    spark, tmp_path, monkeypatch, outcome, expected, months
):
    def spy_clean_accounts(raw_df):
        cleaned_months.extend(distinct_values(raw_df, "nvl(month(mois_lot), 0)"))
        partition_ids.extend(distinct_values(raw_df, "spark_partition_id()"))
        return clean_accounts(raw_df)

    base_row = {
        name: value for name, value in account("A").items() if name in BATCH_COLUMNS
    }
    batches = [
        base_row | {"mois_lot": f"2026-0{month}-01", "nb_integrations": str(month)}
        for month in (1, 2, 3)
    ]
    batches.append(base_row | {"mois_lot": None})
    tables = write_text_tables(
        tmp_path, plan_catalogue=PLAN_CATALOGUE, monthly_batches=batches * 4
    )
    outcomes = [
        (1, "temoin", "reste"),
        (1, "temoin", outcome),
        (2, "contact", "parti"),
        (4, "temoin", "parti"),
    ]
    outcome_rows = [
        (
            entry_id,
            "A",
            date(2026, month, 1),
            group,
            result,
            1.0,
            "Suisse",
            datetime(2026, 8, entry_id),
        )
        for entry_id, (month, group, result) in enumerate(outcomes, start=1)
    ]
    create_local_df(spark, outcome_rows, SCHEMAS["list_outcomes"]).write.parquet(
        f"{tables}/list_outcomes.parquet"
    )

    cleaned_months = []
    partition_ids = []
    clean_accounts = cleaning.accounts
    monkeypatch.setattr(cleaning, "accounts", spy_clean_accounts)
    retraining_df = build_retraining_set(Portfolio(spark, tables))
    assert (
        list(
            map(
                tuple,
                retraining_df.select("client_id", "churn", "nb_integrations").collect(),
            )
        )
        == expected
    )
    assert cleaned_months == months
    assert len(partition_ids) == 4 * len(months)
