"""Fingerprints for comparing datasets regardless of row and column order.

Row digests are summed exactly, so no sort or collect is needed and duplicate rows still affect the result.
Fingerprints detect accidental changes, not tampering: files are verified with SHA-256 instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.functions.hashing import digest
from holdfast.functions.sql import literal
from holdfast.operators.frames import aggregate
from holdfast.schema import ID


def row_digest_exprs(columns: Sequence[str]) -> list[str]:
    """Return SQL expressions for the two row digests that are summed into a fingerprint."""
    return [
        f"CAST({digest(sorted(columns), lane)} AS decimal(20, 0))" for lane in (0, 1)
    ]


def fingerprint_expr_from_sums(
    columns: Sequence[str], rows: str, sum_exprs: Sequence[str]
) -> str:
    """Return a SQL expression that hashes the column names, row count and digest sums into a fingerprint."""
    parts = ", ".join(f"string({expr})" for expr in (rows, *sum_exprs))
    return f"sha2(concat_ws(':', {literal(repr(sorted(columns)))}, {parts}), 256)"


def fingerprint(columns: Sequence[str], where: str = "true") -> str:
    """Return a SQL aggregate that fingerprints ``columns`` over the rows matching ``where``."""
    sum_exprs = [
        f"sum(IF({where}, {digest_expr}, NULL))"
        for digest_expr in row_digest_exprs(columns)
    ]
    return fingerprint_expr_from_sums(columns, f"count_if({where})", sum_exprs)


def content_fingerprint(rows: DataFrame) -> str:
    """Compute the fingerprint of an entire DataFrame."""
    return rows.selectExpr(fingerprint(rows.columns)).first()[0]


def compute_fingerprints(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``row_count``, ``id_count`` and fingerprints of the content and the distinct IDs for each group."""
    columns = [name for name in rows.columns if name not in keys]
    content_df = aggregate(
        rows, keys, row_count="count(*)", content_fingerprint=fingerprint(columns)
    )
    ids_df = aggregate(
        rows.select(*keys, ID).distinct(),
        keys,
        id_count=f"count({ID})",
        id_fingerprint=fingerprint([ID], f"{ID} IS NOT NULL"),
    )
    return content_df.join(ids_df, list(keys)).select(
        *keys, "row_count", "id_count", "content_fingerprint", "id_fingerprint"
    )


def get_training_metadata(rows: DataFrame) -> dict:
    """Return the training data's row count, fingerprints and column types for the model card."""
    summary_df = aggregate(
        rows,
        [],
        rows="count(*)",
        ids=fingerprint([ID]),
        content=fingerprint(rows.columns),
    )
    return summary_df.first().asDict() | {"columns": dict(rows.dtypes)}
