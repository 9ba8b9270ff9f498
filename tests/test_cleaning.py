"""Tests for cleaning raw account rows and building the gold table."""

import pytest

from holdfast.errors import DataError
from holdfast.operators import cleaning, enrichment
from holdfast.plans import preparation, profiling
from holdfast.schema import INPUTS, PRICE
from holdfast.sources.csv_files import write_csv
from holdfast.sources.tables import read_table
from tests.support import (
    PLAN_CATALOGUE,
    account,
    collect_by_key,
    create_raw_df,
    read_json,
    write_text_tables,
)

DIRTY_ACCOUNTS = [
    account("A"),
    account("A"),
    account(" A ", heures_usage_30j="12,5 h", secteur="CONSEIL"),
    account("B", csat="2"),
    account("B", csat="3"),
    account("C", churn="2"),
    account("D", churn="1", revenu_mensuel_recurrent_eur="beaucoup"),
    account("N/A"),
]


def test_deduplicates_rows_with_equal_parsed_values(spark):
    assert sorted(
        collect_by_key(cleaning.accounts(create_raw_df(spark, DIRTY_ACCOUNTS)))
    ) == ["A", "C", "D"]


def test_same_value_in_different_columns_is_a_conflict(spark):
    rows = [
        account("A", csat="1", retards_paiement_12m=None),
        account("A", csat=None, retards_paiement_12m="1"),
    ]
    assert cleaning.accounts(create_raw_df(spark, rows)).isEmpty()


def test_category_label_is_most_frequent_spelling_among_distinct_rows(spark):
    rows = [
        *[account("A", secteur="btp", pays="italie")] * 5,
        account("B", secteur="Btp ", pays="ITALIE"),
    ]
    raw_df = create_raw_df(spark, [*rows, account("C", secteur="Btp", pays=None)])
    labelled = collect_by_key(
        cleaning.with_category_labels(cleaning.accounts(raw_df), raw_df)
    )
    assert {
        client_id: (row["secteur"], row["pays"]) for client_id, row in labelled.items()
    } == {
        "A": ("Btp", "ITALIE"),
        "B": ("Btp", "ITALIE"),
        "C": ("Btp", None),
    }


def test_strict_cleaning_reports_parse_failures_and_conflicting_ids(spark):
    with pytest.raises(
        DataError,
        match="revenu_mensuel_recurrent_eur loses 1 values, such as beaucoup.*such as B",
    ):
        cleaning.validate_strict_cleaning(create_raw_df(spark, DIRTY_ACCOUNTS))
    cleaning.validate_strict_cleaning(create_raw_df(spark, DIRTY_ACCOUNTS[:3]))


def test_catalogue_column_is_numeric_only_if_all_values_parse(spark):
    rows = [PLAN_CATALOGUE[0], PLAN_CATALOGUE[1] | {"quota_stockage_go": "illimité"}]
    assert (
        dict(enrichment.plan_attributes(create_raw_df(spark, PLAN_CATALOGUE)).dtypes)[
            "quota_stockage_go"
        ]
        == "bigint"
    )
    types = dict(enrichment.plan_attributes(create_raw_df(spark, rows)).dtypes)
    assert (types[PRICE], types["quota_stockage_go"], types["support_dedie"]) == (
        "double",
        "string",
        "string",
    )


def test_rejects_catalogue_with_duplicate_plans(spark):
    with pytest.raises(DataError, match="équipe"):
        enrichment.build_price_lookup(
            create_raw_df(
                spark, [*PLAN_CATALOGUE, PLAN_CATALOGUE[0] | {"plan": "ÉQUIPE "}]
            )
        )


def test_imputation_fills_only_nulls_and_rounds_half_to_even(spark):
    null_overrides = {"revenu_mensuel_recurrent_eur": None, "taux_adoption_pct": None}
    rows = [
        account("present", revenu_mensuel_recurrent_eur="-1", taux_adoption_pct="250"),
        account(
            "down",
            plan="solo",
            sieges_souscrits="1",
            utilisateurs_actifs=None,
            **null_overrides
        ),
        account(
            "up",
            plan="SOLO",
            sieges_souscrits="3",
            utilisateurs_actifs="2",
            **null_overrides
        ),
        account(
            "unlisted",
            plan="Autre",
            sieges_souscrits="16",
            utilisateurs_actifs="1",
            **null_overrides
        ),
        account("no seats", sieges_souscrits="0", **null_overrides),
    ]
    imputed_df = enrichment.impute_by_rules(
        cleaning.accounts(create_raw_df(spark, rows)),
        enrichment.build_price_lookup(create_raw_df(spark, PLAN_CATALOGUE)),
    )
    assert {
        client_id: [row[column] for column in null_overrides]
        for client_id, row in collect_by_key(imputed_df).items()
    } == {
        "present": [-1, 250],
        "down": [0.12, None],
        "up": [0.38, 66.7],
        "unlisted": [None, 6.2],
        "no seats": [0, None],
    }


def test_imputation_rule_is_not_applicable_without_its_input_column(spark):
    report = collect_by_key(
        preparation.evaluate_imputation_rules(
            cleaning.accounts(create_raw_df(spark, DIRTY_ACCOUNTS))
        ),
        "column_name",
    )
    assert {name: row["applicable"] for name, row in report.items()} == {
        "revenu_mensuel_recurrent_eur": False,
        "taux_adoption_pct": True,
    }


def test_builds_gold_table_and_reports_from_csv(spark, tmp_path):
    write_csv(
        create_raw_df(spark, DIRTY_ACCOUNTS), str(tmp_path / "account_export.csv")
    )
    write_csv(create_raw_df(spark, PLAN_CATALOGUE), str(tmp_path / "prices.csv"))
    output = tmp_path / "out"
    gold_df = preparation.training_set_build(
        spark, str(tmp_path), catalogue=str(tmp_path / "prices.csv"), output=str(output)
    )

    assert gold_df.columns == ["client_id", *INPUTS, "churn"]
    assert {
        client_id: row["revenu_mensuel_recurrent_eur"]
        for client_id, row in collect_by_key(gold_df).items()
    } == {"A": 190, "D": 190}
    rejected_rows = (
        read_table(spark, output / "left_out").select("client_id", "reason").collect()
    )
    assert len(rejected_rows) == 4
    assert dict(rejected_rows) == {
        "B": "id with differing records",
        "C": "churn is not 0 or 1",
        None: "no id",
    }
    journal = read_json(output / "journal.json")
    assert [layer["row_count"] for layer in journal["rows"]] == [8, 3, 2]
    assert "leak" in journal["excluded_columns"]["sante_compte_fin_periode"]
    blocking_checks = {
        row["check_name"]
        for row in read_json(output / "contract.json")["rows"]
        if row["status"] == "blocking"
    }
    assert blocking_checks == {"conversion", "unique_id", "target"}


def test_strict_mode_fails_before_writing_gold_table(spark, tmp_path):
    data_dir = write_text_tables(
        tmp_path, account_export=DIRTY_ACCOUNTS, plan_catalogue=PLAN_CATALOGUE
    )
    with pytest.raises(DataError, match="conversion.*target.*unique_id"):
        preparation.training_set_build(
            spark, data_dir, strict=True, output=str(tmp_path / "out")
        )
    assert (tmp_path / "out" / "contract.json").exists()
    assert not (tmp_path / "out" / "gold").exists()


def test_inventory_reports_absent_column_as_fully_missing(spark, tmp_path):
    rows = [
        {name: value for name, value in row.items() if name != "pays"}
        for row in DIRTY_ACCOUNTS
    ]
    inventory_df = profiling.column_inventory(
        spark, write_text_tables(tmp_path, account_export=rows)
    )
    column_stats = collect_by_key(inventory_df, "column_name")["pays"]
    assert (
        column_stats["missing"],
        column_stats["verdict"],
        column_stats["complete_enough"],
    ) == (8, "critical", False)
