"""CSV as the CRM and spreadsheets exchange it: UTF-8 with a byte-order mark, a header, doubled quotes."""

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.errors import DataError
from holdfast.functions.cells import MISSING_MARKERS
from holdfast.functions.sql import is_in, quote_identifier
from holdfast.operators.frames import aggregate, collect_small, union_all
from holdfast.session import materialise

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
FILE_PATH_COLUMN = "_file"
_MAX_LAYOUTS = 100


def read_text_csv(
    spark: SparkSession,
    path: str,
    required: Sequence[str] = (),
    *,
    separator: str = ",",
    null_markers: Sequence[str] = MISSING_MARKERS,
    with_file: bool = False,
) -> DataFrame:
    """Read CSV files with every column as a string, without schema inference or trimming.

    Headers are validated first: a missing required column raises an error naming the file, and
    files with different column orders are each parsed using their own header. Values that exactly
    match one of ``null_markers`` become null. ``with_file`` adds the source file path as ``_file``.
    """
    headers_df = materialise(_read_headers(spark, path))
    layouts = collect_small(
        aggregate(headers_df, ["header"], example=f"min({FILE_PATH_COLUMN})"),
        _MAX_LAYOUTS,
    )
    if not layouts:
        raise DataError(f"no CSV file with a header under {path}")
    dfs, all_columns = [], {}
    for layout in sorted(layouts, key=lambda layout: layout["example"]):
        columns = next(
            csv.reader([layout["header"].lstrip(BYTE_ORDER_MARK)], delimiter=separator)
        )
        if missing_columns := [name for name in required if name not in columns]:
            raise DataError(
                f"{layout['example']} lacks the columns {', '.join(missing_columns)}"
            )
        df = _read_layout(spark, path, columns, separator)
        if len(layouts) > 1:
            df = df.join(
                headers_df.filter(F.col("header") == layout["header"]),
                FILE_PATH_COLUMN,
                "left_semi",
            )
        dfs.append(df)
        all_columns |= dict.fromkeys(columns)

    def build_column_expr(df: DataFrame, name: str) -> str:
        value = quote_identifier(name) if name in df.columns else "string(NULL)"
        return f"IF({is_in(value, null_markers)}, NULL, {value}) AS {quote_identifier(name)}"

    extra_columns = [FILE_PATH_COLUMN] if with_file else []
    return union_all(
        df.selectExpr(
            *(build_column_expr(df, name) for name in all_columns), *extra_columns
        )
        for df in dfs
    )


def write_csv(
    df: DataFrame, path: str, *, separator: str = ",", folders_by: Sequence[str] = ()
) -> None:
    """Write a DataFrame to a new folder. Every file starts with a BOM and a header; whitespace is preserved."""
    first_column = next(name for name in df.columns if name not in folders_by)
    df.withColumnRenamed(
        first_column, BYTE_ORDER_MARK + first_column
    ).write.partitionBy(*folders_by).csv(
        path,
        sep=separator,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _read_headers(spark: SparkSession, path: str) -> DataFrame:
    lines_df = spark.read.text(path, recursiveFileLookup=True).filter(
        "_metadata.file_block_start = 0"
    )
    numbered_df = lines_df.selectExpr(
        f"_metadata.file_path AS {FILE_PATH_COLUMN}",
        "value",
        "monotonically_increasing_id() AS line",
    )
    return aggregate(numbered_df, [FILE_PATH_COLUMN], header="min_by(value, line)")


def _read_layout(
    spark: SparkSession, path: str, columns: Sequence[str], separator: str
) -> DataFrame:
    df = spark.read.csv(
        path,
        schema=", ".join(f"{quote_identifier(name)} string" for name in columns),
        sep=separator,
        header=True,
        multiLine=True,
        escape='"',
        recursiveFileLookup=True,
    )
    return df.withColumn(FILE_PATH_COLUMN, F.col("_metadata.file_path"))
