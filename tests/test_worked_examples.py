"""Tests for reports and rules, using synthetic datasets small enough to compute the expected results by hand."""

import math
from datetime import date

import pytest
from holdfast.plans import quality, splits
from tests.support import (
    PLAN_CATALOGUE,
    account,
    collect_by_key,
    symlink_tables,
    write_text_tables,
)


def write_account_export(dest_dir, src_dir, rows):
    symlink_tables(
        src_dir, dest_dir, "monthly_batches", "plan_catalogue", "served_models"
    )
    return write_text_tables(dest_dir, account_export=rows)


def test_quality_audit_reports_defects_for_each_column_type(
    spark, small_tables, tmp_path
):
    clean_values = {
        "taux_adoption_pct": "50",
        "delai_reponse_support_h": "4.5",
        "revenu_mensuel_recurrent_eur": "190",
    }
    dirty_values = {
        "csat": "four",
        "date_souscription": "06/02/2024",
        "pays": "SUISSE",
        "commentaire_csm": "N/A",
    }
    rows = [
        account(" A", **clean_values),
        account("B\t", **clean_values),
        account("\ufeffC", **clean_values, **dirty_values),
    ]
    rows = [
        {"\ufeff" * (column == "plan") + column: value for column, value in row.items()}
        for row in rows
    ]
    audit_df = quality.raw_quality_audit(
        spark, write_account_export(tmp_path, small_tables, rows)
    ).filter("source = 'export'")
    assert {
        (row.column_name, row.defect): (row.cells, row.variants)
        for row in audit_df.collect()
    } == {
        ("client_id", "padded"): (2, 2),
        ("client_id", "byte-order mark"): (1, 1),
        ("plan", "byte-order mark"): (3, 1),
        ("commentaire_csm", "null marker"): (1, 1),
        ("csat", "unreadable"): (1, 1),
        ("date_souscription", "date not ISO"): (1, 1),
        ("pays", "other spelling"): (1, 1),
        ("valeur_vie_client_eur", "decorated number"): (3, 1),
    }


def test_split_is_balanced_only_below_psi_threshold(spark, tmp_path):
    rows = [account(f"A{i:03d}") for i in range(100)]
    baseline_dir = write_text_tables(
        tmp_path / "a", account_export=rows, plan_catalogue=PLAN_CATALOGUE
    )
    assignments = collect_by_key(splits.stratified_split(spark, baseline_dir))
    for subset, sector_cutoff, size_cutoff in (("train", 40, 40), ("test", 13, 14)):
        for i, row in enumerate(
            row for row in rows if assignments[row["client_id"]]["subset"] == subset
        ):
            row["secteur"] = "Mer" if i < sector_cutoff else "Terre"
            row["taille_entreprise"] = "Petite" if i < size_cutoff else "Grande"
    shifted_dir = write_text_tables(
        tmp_path / "b", account_export=rows, plan_catalogue=PLAN_CATALOGUE
    )
    sector, size = map(
        collect_by_key(splits.split_balance(spark, shifted_dir), "variable").get,
        ("secteur", "taille_entreprise"),
    )
    assert (sector["psi"], sector["alike"]) == (
        pytest.approx(0.15 * math.log(13 / 7)),
        True,
    )
    assert (size["psi"], size["alike"]) == (
        pytest.approx(0.2 * math.log(14 / 6)),
        False,
    )
