"""The bronze table: delivered CSV batches stored as raw strings, so that data quality issues stay visible."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.schema import BATCH_COLUMNS, MONTH
from holdfast.sources.csv_files import FILE_PATH_COLUMN, read_text_csv
from holdfast.sources.folders import Folder
from holdfast.sources.stored_tables import StoredTable


def read_deliveries(spark: SparkSession, landing_path: str) -> DataFrame:
    """Read CSV batches from one monthly folder or a parent of several, validating every header.

    A monthly folder's name must end with the month, e.g. ``2026-01`` or ``mois_lot=2026-01-01``.
    """
    raw_df = read_text_csv(spark, str(landing_path), BATCH_COLUMNS, with_file=True)
    folder_expr = (
        f"substring_index(substring_index({FILE_PATH_COLUMN}, '/', -2), '/', 1)"
    )
    month_expr = f"try_cast(regexp_extract({folder_expr}, '([0-9]{{4}}-[0-9]{{2}})(-01)?$', 1) AS date)"
    error_expr = (
        f"raise_error(concat({FILE_PATH_COLUMN}, ' is not in the folder of a month'))"
    )
    return raw_df.selectExpr(
        f"coalesce({month_expr}, {error_expr}) AS {MONTH}", *BATCH_COLUMNS
    )


def ingest_deliveries(
    spark: SparkSession, landing_path: str, bronze_path: str
) -> DataFrame:
    """Ingest batches partitioned by month and return the bronze table. Redelivered months are overwritten."""
    table = StoredTable(Folder(spark, str(bronze_path)), part=MONTH)
    table.replace_parts(read_deliveries(spark, landing_path))
    return table.read()
