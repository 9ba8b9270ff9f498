"""Schemas, path resolution and readers for the Parquet and CSV input tables."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.schema import BATCH_COLUMNS
from holdfast.sources.csv_files import read_text_csv
from holdfast.sources.folders import Folder
from holdfast.sources.stored_tables import VERSIONS_DIR, StoredTable

SCHEMAS = {
    "served_models": (
        "alias_modele string, version_modele string, date_entrainement date, base double, pente double, "
        "decalage double, termes array<struct<variable: string, modalite: string, remplacement: double, "
        "centre: double, echelle: double, coefficient: double>>"
    ),
    "score_requests": "request_id bigint, client_id string, emis_le timestamp, recu_le timestamp, corps string",
    "score_history": (
        "id bigint, date_scoring timestamp, client_id string, proba_churn double, "
        "valeur_vie_client_eur double, version_modele string"
    ),
    "list_outcomes": (
        "saisie_id bigint, client_id string, mois_liste date, groupe string, resultat_3_mois string, "
        "mrr double, pays string, saisi_le timestamp"
    ),
    "scored_accounts": (
        "client_id string, churn int, proba double, valeur_vie_client_eur double, mrr_eur double, "
        "secteur string, pays string, taille_entreprise string"
    ),
    "contact_history": (
        "client_id string, date_contact date, gain_au_contact_eur double, evenement_critique boolean"
    ),
    "account_values": "client_id string, valeur_vie_client_eur double",
    "alert_reviews": "mois date, indicateur string, qualification string",
}
BATCH_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in BATCH_COLUMNS),
        "mois_lot date",
        "recu_le timestamp",
    ]
)


def locate(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a table's path: ``<name>.parquet``, or ``<name>.csv`` if only the CSV exists."""
    folder = Folder(spark, data_dir)
    use_csv = not folder.exists(f"{name}.parquet") and folder.exists(f"{name}.csv")
    return folder.locate(f"{name}.csv" if use_csv else f"{name}.parquet")


def read_table(
    spark: SparkSession, path: str, schema: str | None = None, **csv_options
) -> DataFrame:
    """Read a file or folder as CSV if its name ends in ``.csv``, otherwise as Parquet or a ``StoredTable``.

    If a schema is given, the result has exactly its columns and types. Deliveries are read without one, so
    that the data contract validates the columns actually received.
    """
    path = str(path).rstrip("/")
    fields = StructType.fromDDL(schema).fields if schema else []
    if path.endswith(".csv"):
        df = read_text_csv(
            spark, path, **{"required": [field.name for field in fields], **csv_options}
        )
    elif Folder(spark, path).exists(VERSIONS_DIR):
        df = StoredTable(Folder(spark, path)).read()
    else:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    return (
        df.select(*(F.col(field.name).cast(field.dataType) for field in fields))
        if fields
        else df
    )


def read_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet table as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source only accepts a single file as a glob, but globbing a folder would break partition discovery.
    return reader.parquet(
        re.sub(r"(.)$", r"[\1]", str(path))
        if Folder(spark, str(path)).is_file()
        else str(path)
    )


def repartition_small_scan(df: DataFrame, keys: Sequence[Column] = ()) -> DataFrame:
    """Repartition a small scan of few files across all cores; return a large scan unchanged.

    Spark divides a small file into up to one split per core, even if a single row group holds all the rows.
    A single-split scan is hash-partitioned by ``keys`` to avoid the next shuffle. Regardless of key skew,
    no task then receives more rows than the original scan task.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = df.rdd.getNumPartitions()
    if (
        num_splits > num_cores
        or 2 * min(num_splits, len(df.inputFiles()) or num_splits) > num_cores
    ):
        return df
    return (
        df.repartition(num_cores, *keys)
        if num_splits == 1
        else df.repartition(num_cores)
    )
