"""Parse and deduplicate a delivery's raw text rows into accounts.

A *delivery* is the training export or one monthly batch; a DataFrame may contain several, identified by
``source`` or ``mois_lot``. Rows that parse to the same values form one *record*, and an *account* is a
record whose id has no conflicting record. Rows are compared by digest, so long comments are never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.errors import DataError
from holdfast.functions import cells
from holdfast.functions.hashing import digest
from holdfast.functions.sql import array_of, stack_rows
from holdfast.operators.fingerprints import fingerprint_expr_from_sums, row_digest_exprs
from holdfast.operators.frames import (
    aggregate,
    collect_small,
    materialize_df,
    with_sql_columns,
)
from holdfast.operators.ordering import aggregate_smallest_values
from holdfast.operators.skew import lookup_join
from holdfast.schema import (
    CATEGORY_COLUMNS,
    CONVERTED_COLUMNS,
    EXPORT_COLUMNS,
    ID,
    COLUMN_KINDS,
    MONTH,
    SOURCE,
)
from holdfast.session import materialise

# Filter predicates for the output of ``deduplicate_by_id``.
IS_CONSISTENT_ACCOUNT = f"({ID} IS NOT NULL AND _least = _greatest)"
IS_CONFLICT = f"({ID} IS NOT NULL AND _least <> _greatest)"

# Per-id metadata columns added by ``deduplicate_by_id``, mapped to the aggregate function that merges each.
_METADATA_AGGREGATIONS = {
    "_least": "min",
    "_greatest": "max",
    "_rows": "sum",
    "_lossy": "any",
    "_raw0": "sum",
    "_raw1": "sum",
}


def get_delivery_keys(df: DataFrame) -> list[str]:
    """Return the key columns that identify a delivery in the DataFrame."""
    return [name for name in (SOURCE, MONTH) if name in df.columns]


def get_delivered_columns(
    df: DataFrame, candidates: Sequence[str] = EXPORT_COLUMNS
) -> list[str]:
    """Return the account columns present in the DataFrame, in delivery order."""
    present = set(df.columns)
    return [name for name in candidates if name in present]


def add_missing_columns(raw: DataFrame, expected_columns: Sequence[str]) -> DataFrame:
    """Add any missing expected columns as null string columns."""
    missing = sorted(set(expected_columns) - set(raw.columns))
    return (
        with_sql_columns(raw, **dict.fromkeys(missing, "string(NULL)"))
        if missing
        else raw
    )


def parse_cells(raw: DataFrame, **extra_exprs: str) -> DataFrame:
    """Parse raw cells into typed values and normalise categories to lowercase keys.

    ``extra_exprs`` may reference the raw cells and the ``_<kind>`` array of each kind's parsed values. The id
    is parsed separately, so filtering or partitioning on it does not depend on the other cells.
    """
    keys = get_delivery_keys(raw)
    columns = get_delivered_columns(raw)
    columns_by_kind = _group_columns_by_kind([name for name in columns if name != ID])
    parse_exprs = {
        f"_{kind}": cells.parse_cell_array(names, kind)
        for kind, names in columns_by_kind.items()
    } | extra_exprs
    if ID in columns:
        parse_exprs[ID] = cells.text(ID)
    value_exprs = {
        name: f"get(_{kind}, {index})"
        for kind, names in columns_by_kind.items()
        for index, name in enumerate(names)
    }
    parsed_df = raw.selectExpr(
        *keys, *(f"{sql} AS {name}" for name, sql in parse_exprs.items())
    )
    return parsed_df.selectExpr(
        *keys,
        *(f"{value_exprs.get(name, name)} AS {name}" for name in columns),
        *extra_exprs,
    )


def get_unparsed_cells(raw: DataFrame) -> tuple[list[str], str]:
    """Return the converted columns present, and a SQL array with each one's text if it fails to parse, else null."""
    columns_by_kind = _group_columns_by_kind(
        get_delivered_columns(raw, CONVERTED_COLUMNS)
    )
    failure_exprs = (
        cells.get_parse_failures(names, cells.parse_cell_array(names, kind))
        for kind, names in columns_by_kind.items()
    )
    return [
        name for names in columns_by_kind.values() for name in names
    ], f"concat({', '.join(failure_exprs)})"


def build_row_digests(df: DataFrame, prefix: str) -> dict[str, str]:
    """Build two named digests of the account columns. Their 128 bits are enough to count distinct rows in any table."""
    return {
        f"{prefix}{lane}": digest(get_delivered_columns(df), lane) for lane in (0, 1)
    }


def distinct_rows(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate each delivery's raw rows and return the delivery keys and the given columns."""
    digest_exprs = build_row_digests(raw, "_row")
    return (
        with_sql_columns(raw, **digest_exprs)
        .select(*get_delivery_keys(raw), *columns, *digest_exprs)
        .distinct()
        .drop(*digest_exprs)
    )


def deduplicate_by_id(raw: DataFrame, *, mark_losses: bool = False) -> DataFrame:
    """Return one row per delivery and id (including null), with an arbitrary record and the row count in ``_rows``.

    ``_least`` and ``_greatest`` are the min and max digests of the id's records, equal when there is only one.
    All aggregates combine map-side before the shuffle, so a skewed id costs no more than any other.
    ``mark_losses`` adds ``_lossy``, true if any of the id's cells fails to parse, and the digest sums used by
    ``raw_fingerprint_expr``.
    """
    columns_by_kind = _group_columns_by_kind(
        get_delivered_columns(raw, CONVERTED_COLUMNS)
    )
    failure_conditions = (
        f"array_max({cells.get_parse_failures(names, f'_{kind}')}) IS NOT NULL"
        for kind, names in columns_by_kind.items()
    )
    raw_digests = dict(
        zip(
            ("_raw0", "_raw1"),
            row_digest_exprs(get_delivered_columns(raw)),
            strict=True,
        )
    )
    parsed_df = (
        parse_cells(raw, _lossy=" OR ".join(failure_conditions), **raw_digests)
        if mark_losses
        else parse_cells(raw)
    )
    record_digest = digest(get_delivered_columns(raw))
    return merge_records(
        with_sql_columns(
            parsed_df, _least=record_digest, _greatest=record_digest, _rows="1L"
        )
    )


def merge_records(records: DataFrame) -> DataFrame:
    """Merge the rows of one or more ``deduplicate_by_id`` outputs into one row per delivery and id."""
    value_aggs = {
        name: f"any_value({name})"
        for name in get_delivered_columns(records)
        if name != ID
    }
    metadata_aggs = {
        name: f"{agg_func}({name})"
        for name, agg_func in _METADATA_AGGREGATIONS.items()
        if name in records.columns
    }
    return aggregate(
        records, [*get_delivery_keys(records), ID], **value_aggs, **metadata_aggs
    )


def raw_fingerprint_expr(columns: Sequence[str]) -> str:
    """Build an aggregate expression for the fingerprint of the original raw rows, given their ``columns``.

    Requires records produced with ``mark_losses=True``.
    """
    return fingerprint_expr_from_sums(
        columns, "sum(_rows)", ["sum(_raw0)", "sum(_raw1)"]
    )


def select_accounts(records: DataFrame) -> DataFrame:
    """Filter ``deduplicate_by_id`` output to non-null ids without conflicts, and drop the metadata columns."""
    return records.filter(IS_CONSISTENT_ACCOUNT).drop(*_METADATA_AGGREGATIONS)


def accounts(raw: DataFrame) -> DataFrame:
    """Return one typed row per delivery and account, using a single shuffle. Categories are lowercase keys."""
    return select_accounts(deduplicate_by_id(raw))


def spellings(raw: DataFrame, variables: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Count distinct rows per delivery, variable and trimmed spelling, and add each spelling's ``category`` key."""
    keys = get_delivery_keys(raw)
    unpivot_expr = stack_rows(
        {name: cells.text(name) for name in variables}, "variable", "spelling"
    )
    spellings_df = (
        distinct_rows(raw, variables)
        .selectExpr(*keys, unpivot_expr)
        .filter("spelling IS NOT NULL")
    )
    counts_df = aggregate(
        spellings_df, [*keys, "variable", "spelling"], row_count="count(*)"
    )
    return with_sql_columns(counts_df, category="lower(spelling)")


def vocabulary(spellings_df: DataFrame) -> DataFrame:
    """Pick each category's ``label`` from ``spellings`` output: the most frequent spelling, or the smallest on a tie."""
    return aggregate(
        spellings_df,
        [*get_delivery_keys(spellings_df), "variable", "category"],
        label="min(struct(-row_count, spelling)).spelling",
        spellings="count(*)",
    )


def with_category_labels(rows: DataFrame, raw: DataFrame) -> DataFrame:
    """Replace the category keys in cleaned rows with their delivery's labels.

    If the full label table is too large to broadcast, the join strategy is chosen per variable.
    """
    keys = get_delivery_keys(raw)
    variables = get_delivered_columns(rows, CATEGORY_COLUMNS)
    labels_df = materialize_df(vocabulary(spellings(raw, variables)))
    labelled_df = rows
    for name in variables:
        lookup_df = labels_df.filter(F.col("variable") == name).selectExpr(
            *keys, f"category AS {name}", f"label AS _{name}"
        )
        join_keys = [*keys, name]
        labelled_df = (
            labelled_df.join(F.broadcast(lookup_df), join_keys, "left")
            if labels_df.isLocal()
            else lookup_join(labelled_df, lookup_df, join_keys, "left")
        )
    return labelled_df.selectExpr(
        *(f"_{name} AS {name}" if name in variables else name for name in rows.columns)
    )


def losses(raw: DataFrame) -> DataFrame:
    """Report parse failures in distinct rows, per delivery and converted column.

    Returns the number of ``present`` and unparseable (``lost``) cells, with example values.
    """
    keys, (columns, failures_expr) = [
        *get_delivery_keys(raw),
        "column_name",
    ], get_unparsed_cells(raw)
    arrays_df = with_sql_columns(
        distinct_rows(raw, columns),
        column_name=array_of(columns),
        cell=f"array({', '.join(columns)})",
        lost_cell=failures_expr,
    )
    cells_df = arrays_df.selectExpr(
        *keys[:-1], "inline(arrays_zip(column_name, cell, lost_cell))"
    )
    counts_df = materialise(
        aggregate(
            cells_df, [*keys, "lost_cell"], cells=f"count_if({cells.present('cell')})"
        )
    )
    totals_df = aggregate(
        counts_df,
        keys,
        present="sum(cells)",
        lost="sum(IF(lost_cell IS NULL, 0, cells))",
    )
    return totals_df.join(
        aggregate_smallest_values(
            counts_df.filter("lost_cell IS NOT NULL"), keys, "lost_cell", " | "
        ),
        keys,
        "left",
    )


def repeats_by_id(raw: DataFrame) -> DataFrame:
    """Count the raw ``rows``, ``distinct_rows`` and distinct parsed ``records`` per delivery and id."""
    keys = [*get_delivery_keys(raw), ID]
    parsed_df = parse_cells(raw, **build_row_digests(raw, "_row"))
    digests_df = with_sql_columns(
        parsed_df, **build_row_digests(parsed_df, "_record")
    ).select(*keys, "_row0", "_row1", "_record0", "_record1")
    row_counts_df = aggregate(digests_df, digests_df.columns, rows="count(*)")
    record_counts_df = aggregate(
        row_counts_df,
        [*keys, "_record0", "_record1"],
        rows="sum(rows)",
        distinct_rows="count(*)",
    )
    return aggregate(
        record_counts_df,
        keys,
        rows="sum(rows)",
        distinct_rows="sum(distinct_rows)",
        records="count(*)",
    )


def validate_strict_cleaning(raw: DataFrame) -> None:
    """Strict mode: raise one error naming every column with lost cells, and ids with differing records."""
    errors = [
        f"{row['column_name']} loses {row['lost']} values, such as {row['examples']}"
        for row in collect_small(losses(raw).filter("lost > 0").orderBy("column_name"))
    ]
    conflicts = (
        deduplicate_by_id(raw).filter(IS_CONFLICT).select(ID).orderBy(ID).take(3)
    )
    if conflicts:
        errors.append(
            f"some ids have differing records, such as {', '.join(row[ID] for row in conflicts)}"
        )
    if errors:
        raise DataError("; ".join(errors))


def _group_columns_by_kind(columns: Sequence[str]) -> dict[str, list[str]]:
    columns_by_kind: dict[str, list[str]] = {}
    for name in columns:
        columns_by_kind.setdefault(COLUMN_KINDS[name], []).append(name)
    return columns_by_kind
