"""Test helpers for building small inputs, running jobs and comparing results."""

import json
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from holdfast import specifications
from holdfast.operators.frames import create_local_df
from holdfast.schema import EXPORT_COLUMNS

# A synthetic account that satisfies every rule of the data contract.
HEALTHY_ACCOUNT = {
    "date_souscription": "2024-02-06",
    "jour_souscription": "mardi",
    "secteur": "Conseil",
    "pays": "Suisse",
    "taille_entreprise": "Petite",
    "plan": "Équipe",
    "anciennete_mois": "18",
    "sieges_souscrits": "10",
    "utilisateurs_actifs": "5",
    "taux_adoption_pct": "50,0 %",
    "connexions_30j": "20",
    "heures_usage_30j": "12.5",
    "fonctionnalites_total": "14",
    "fonctionnalites_utilisees": "7",
    "nb_integrations": "2",
    "derniere_connexion_jours": "3",
    "tickets_support_90j": "1",
    "delai_reponse_support_h": "4.5 h",
    "csat": "4",
    "retards_paiement_12m": "0",
    "revenu_mensuel_recurrent_eur": "190,00 €",
    "couleur_theme_interface": "ambre",
    "code_datacenter": "dc-1",
    "groupe_experimentation": "socle",
    "commentaire_csm": None,
    "sante_compte_fin_periode": "80",
    "valeur_vie_client_eur": "4 000",
    "churn": "0",
}
PLAN_CATALOGUE = [
    {
        "plan": "Équipe",
        "prix_mensuel_par_siege_eur": "19,00 €",
        "quota_stockage_go": "50 Go",
        "support_dedie": "Non",
    },
    {
        "plan": " Solo",
        "prix_mensuel_par_siege_eur": "0.125",
        "quota_stockage_go": "5",
        "support_dedie": "Oui",
    },
]


def account(client_id: str | None, **cells: str | None) -> dict:
    """Build a raw export row from ``HEALTHY_ACCOUNT``, overriding the columns given in ``cells``."""
    return {"client_id": client_id} | HEALTHY_ACCOUNT | cells


def create_raw_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a raw input DataFrame with an all-string schema."""
    return create_local_df(
        spark,
        rows,
        ", ".join(f"{name} string" for name in (rows[0] if rows else EXPORT_COLUMNS)),
    )


def write_text_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all-string Parquet tables and return the directory for use as a job's ``data_dir``."""
    output_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        schema = pa.schema([(column, pa.string()) for column in rows[0]])
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def symlink_tables(source_dir: str, output_dir: Path, *table_names: str) -> str:
    """Symlink the named tables from ``source_dir`` into ``output_dir`` and return its path."""
    output_dir.mkdir(exist_ok=True)
    for name in table_names:
        (output_dir / f"{name}.parquet").symlink_to(
            Path(source_dir) / f"{name}.parquet"
        )
    return str(output_dir)


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas, with timestamps in UTC."""
    return df.toArrow().to_pandas()


def collect_by_key(df: DataFrame, key: str = "client_id") -> dict:
    """Collect rows as dicts indexed by the ``key`` column, whose values must be unique."""
    rows = df.toArrow().to_pylist()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def read_json(path: Path):
    """Read a JSON file written by a job."""
    return json.loads(path.read_text("utf-8"))


def run_jobs_concurrently(
    jobs: Mapping[str, Callable[[], DataFrame]],
) -> Callable[[str], pd.DataFrame]:
    """Run jobs concurrently and return a function that gets a job's result by name or re-raises its exception."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {
            name: pool.submit(lambda job: to_pandas(job()), job)
            for name, job in jobs.items()
        }
    return lambda name: futures[name].result().copy()


@cache
def _load_sql_statements(*folders: Path) -> dict[str, str]:
    return specifications.load_sql_statements(*folders)


def run_reference_sql(name: str, data_dir: str, *extra_sql_dirs: Path) -> pd.DataFrame:
    """Run the named SQL file in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(table / "*.parquet" if table.is_dir() else table)
            ).create_view(table.stem)
        return (
            connection.sql(_load_sql_statements(*extra_sql_dirs)[name])
            .to_arrow_table()
            .to_pandas()
        )


def assert_same_rows(
    actual: pd.DataFrame, expected: pd.DataFrame, tolerance: float = 1e-8
) -> None:
    """Assert that the expected columns match, ignoring row order and comparing floats within ``tolerance``."""
    columns = sorted(
        expected.columns, key=lambda name: expected[name].dtype.kind == "f"
    )
    left, right = (
        pdf[columns].sort_values(columns, ignore_index=True)
        for pdf in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        left, right, check_dtype=False, rtol=tolerance, atol=tolerance / 10
    )


def average_precision(labels: Iterable[int], scores: Iterable[float]) -> float:
    """Compute average precision by brute force, using each positive example's score as an inclusive threshold."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )


def roc_auc(labels: Iterable[int], scores: Iterable[float]) -> float:
    """Compute ROC AUC by brute force over all positive-negative pairs, counting ties as 0.5."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )
