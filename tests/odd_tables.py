"""Generate test tables with realistic data quality issues. All injected defects are synthetic."""

import json
import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from holdfast.schema import COLUMN_KINDS
from tests.support import symlink_tables

EDGE_CASE_VALUES = {
    "integer": [
        "12.0",
        "1 200",
        "3,5",
        "-4",
        "+7 j",
        "douze",
        "99999999999999999999",
        "1e3",
        " N/A ",
        "0",
    ],
    "decimal": [
        "1 204,50 €",
        ".5",
        "7.",
        "-0.0",
        "1.2.3",
        "3.1 hrs.",
        "inf",
        "\t8,25\n",
        "nan",
        "h",
    ],
    "date": [
        "31/02/2024",
        "6/2/2024",
        "06 FEB 2024",
        "2024-2-6",
        "02-06-2024",
        " 2023-11-30 ",
        "hier",
    ],
    "category": ["ÉNERGIE", "energie", " l'Été ", "None", "a\\b", "${plan}", " Suisse"],
    "text": [
        "",
        "à rappeler : zoé@exemple.test, 06 12 34 56 78",
        '"guillemets",\nMme Exemple 🙂' * 9,
    ],
}

# Table name -> (non-nullable columns, surrogate key column if any).
LOG_TABLES = {
    "score_requests": (("request_id", "emis_le", "recu_le"), "request_id"),
    "score_history": (
        ("id", "client_id", "date_scoring", "proba_churn", "version_modele"),
        "id",
    ),
    "list_outcomes": (
        ("saisie_id", "client_id", "groupe", "mois_liste", "saisi_le"),
        "saisie_id",
    ),
    "contact_history": ((), None),
    "field_feedback": (("groupe", "resultat_3_mois"), None),
    "account_values": ((), None),
}


def write_dirty_tables(source_dir: str, output_dir: Path) -> str:
    """Write copies of the tables with dirty values and skew: one hot key holds a third of each table's rows."""
    rng = random.Random(7)
    for name in ("account_export", "monthly_batches", "scored_accounts", *LOG_TABLES):
        table = pq.read_table(Path(source_dir) / f"{name}.parquet")
        rows = table.to_pylist()
        if name in LOG_TABLES:
            rows = _make_dirty_log(rows, *LOG_TABLES[name], rng)
        else:
            rows = (
                _add_tied_scores(rows, rng)
                if name == "scored_accounts"
                else _make_dirty_delivery(rows, rng)
            )
        if name == "score_requests":
            rows = _make_dirty_requests(rows, rng)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
    return symlink_tables(
        source_dir, output_dir, "plan_catalogue", "served_models", "alert_reviews"
    )


def _make_dirty_delivery(rows: list[dict], rng: random.Random) -> list[dict]:
    """Inject edge-case values into the export and later batches only, so some batches still pass the data contract."""
    eligible_rows = [
        row for row in rows if row.get("mois_lot", date.max) >= date(2026, 5, 1)
    ]
    for row in rng.sample(eligible_rows, len(eligible_rows) // 3):
        for name in rng.sample(
            [name for name in row if name in COLUMN_KINDS and name != "client_id"], 3
        ):
            row[name] = rng.choice([None, *EDGE_CASE_VALUES[COLUMN_KINDS[name]]])
    conflicting_rows = [
        row | {"client_id": " CPT-shared "} for row in rng.sample(eligible_rows, 20)
    ]
    missing_id_rows = [
        row | {"client_id": rng.choice([None, "NA"])}
        for row in rng.sample(eligible_rows, 20)
    ]
    null_row = {
        name: None if name in COLUMN_KINDS else value
        for name, value in eligible_rows[0].items()
    }
    return [
        *rows,
        *conflicting_rows,
        *missing_id_rows,
        null_row,
        null_row | {"client_id": "CPT-blank"},
        *[rows[0]] * (len(rows) // 2),
    ]


def _make_dirty_log(
    rows: list[dict],
    non_null_cols: tuple[str, ...],
    id_col: str | None,
    rng: random.Random,
) -> list[dict]:
    hot_key = next(row["client_id"] for row in rows if row["client_id"])
    hot_key_rows = [
        row | {"client_id": hot_key} for row in rng.sample(rows, len(rows) // 2)
    ]
    rows_with_nulls = [
        row
        | {
            name: None
            for name in row
            if name not in non_null_cols and rng.random() < 0.4
        }
        for row in rng.sample(rows, len(rows) // 10)
    ]
    return rows + [
        row | ({id_col: -i} if id_col else {})
        for i, row in enumerate(hot_key_rows + rows_with_nulls, start=1)
    ]


def _make_dirty_requests(rows: list[dict], rng: random.Random) -> list[dict]:
    values = [None, "", "12", "12,5", 1.5, -3, True, [1], {"a": 1}, " ÉNERGIE "]
    fields = ("secteur", "csat", "heures_usage_30j", "valeur_vie_client_eur")
    bodies = [
        json.dumps({"valeur_vie_client_eur": 900, name: value})
        for name in fields
        for value in values
    ]
    edge_case_rows = [
        rng.choice(rows) | {"request_id": 10**15 + i, "corps": body}
        for i, body in enumerate(bodies)
    ]
    return [*rows, *edge_case_rows, *[rows[0]] * (len(rows) // 2)]


def _add_tied_scores(rows: list[dict], rng: random.Random) -> list[dict]:
    for row in rng.sample(rows, len(rows) // 3):
        row["proba"] = 0.7
    for row in rng.sample(rows, 12):
        row.update(
            proba=rng.choice([0.0, 0.3, 1.0]),
            valeur_vie_client_eur=rng.choice([None, 0.0, -540.0]),
            pays=None,
        )
    return rows
