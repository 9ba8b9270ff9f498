"""Tests for the contact list: cooldown, control group, reason text and CSV export."""

import re
from datetime import date

import pandas as pd
import pytest

from holdfast.operators.contacts import with_cooldown
from holdfast.operators.frames import create_local_df
from holdfast.plans.contact_lists import (
    CONTROL_ACTION,
    CSV_EXPORT_COLUMNS,
    crm_contact_list,
)
from holdfast.sources.tables import SCHEMAS
from tests.support import assert_same_rows, collect_by_key, to_pandas, read_json

# Account ID -> (contact history, expected held_back flag). Each account is on the March list with a gain of 150.
CONTACT_HISTORY_CASES = {
    "recent": ([(date(2026, 2, 1), 100.0, False)], True),
    "two months ago": ([(date(2026, 1, 1), 100.0, False)], False),
    "gain rose": ([(date(2026, 2, 1), 99.0, None)], False),
    "critical on the same day": (
        [(date(2026, 2, 1), 500.0, False), (date(2026, 2, 1), None, True)],
        False,
    ),
    "critical earlier": (
        [(date(2026, 2, 1), 100.0, True), (date(2026, 2, 9), None, None)],
        True,
    ),
    "later or undated": (
        [(date(2026, 3, 1), 100.0, False), (None, 100.0, False)],
        False,
    ),
    "never": ([], False),
}


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("lists")


@pytest.fixture(scope="module")
def lists(spark, tables, output):
    return to_pandas(crm_contact_list(spark, tables, output=str(output)))


def test_cooldown_uses_latest_prior_contact(spark):
    accounts_df = create_local_df(
        spark,
        [(date(2026, 3, 1), client_id, 150.0) for client_id in CONTACT_HISTORY_CASES],
        "mois_lot date, client_id string, gain_eur double",
    )
    history_rows = [
        (client_id, *contact)
        for client_id, (contacts, _) in CONTACT_HISTORY_CASES.items()
        for contact in contacts
    ]
    actual = collect_by_key(
        with_cooldown(
            accounts_df,
            create_local_df(spark, history_rows, SCHEMAS["contact_history"]),
        )
    )
    assert {client_id: row["held_back"] for client_id, row in actual.items()} == {
        client_id: in_cooldown
        for client_id, (_, in_cooldown) in CONTACT_HISTORY_CASES.items()
    }


def test_control_group_is_ten_percent_of_selected_accounts(lists, output):
    assert set(lists[lists.temoin].statut) == {"selected"}
    for draw in read_json(output / "lists-001" / "control_draws.json")["rows"]:
        month_rows = lists[lists.mois_lot == date.fromisoformat(draw["mois_lot"])]
        assert (
            month_rows.temoin.sum()
            == draw["controls"]
            == round((month_rows.statut == "selected").sum() / 10)
        )
        assert str(draw["seed"]) == draw["mois_lot"][:7].replace("-", "")


def test_control_group_is_deterministic_across_reruns(spark, tables, lists):
    assert_same_rows(
        to_pandas(crm_contact_list(spark, tables, month="2026-02")),
        lists[lists.mois_lot == date(2026, 2, 1)],
    )


def test_each_account_has_three_human_readable_reasons(lists):
    reason_pattern = r"[^;]+ \((augmente|réduit) le risque\)"
    assert all(
        re.fullmatch(" ; ".join([reason_pattern] * 3), reasons)
        for reasons in lists.motif
    )
    assert lists.motif.str.contains(r"satisfaction [12] sur 5 \(augmente").any()


def test_csv_export_is_sorted_by_priority_with_business_headers(lists, output):
    for month, month_rows in lists.groupby("mois_lot"):
        files = sorted((output / "lists-001" / f"mois_lot={month}").glob("*.csv"))
        exported = pd.concat(
            pd.read_csv(file, sep=";", encoding="utf-8-sig") for file in files
        )
        assert list(exported.columns) == list(CSV_EXPORT_COLUMNS)
        assert list(exported["Compte"]) == list(
            month_rows.sort_values("rang").client_id
        )
        assert (
            exported["Action recommandée"] == CONTROL_ACTION
        ).sum() == month_rows.temoin.sum()
