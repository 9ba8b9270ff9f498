"""Small helpers for writing Spark SQL expressions."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import zip_longest


def literal(value: str | float | None) -> str:
    """Format a Python value as a SQL literal. Floats become full-precision doubles, not decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # A dollar sign is escaped because Spark substitutes ${...} before it parses an expression.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    return f"{float(value)!r}D" if isinstance(value, float) else str(value)


def array_of(values: Iterable[str | float | None]) -> str:
    """Format Python values as a SQL array literal."""
    return f"array({', '.join(map(literal, values))})"


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def is_in(expression: str, values: Iterable[str | float]) -> str:
    """Build an ``IN`` predicate, or ``false`` if ``values`` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"({expression} IN ({in_list}))" if in_list else "false"


def stack_rows(rows: Mapping[str, str | Sequence[str]], *field_names: str) -> str:
    """Build a generator expression that emits one row per entry of ``rows``: its key, then its expressions."""
    structs = []
    for key, exprs in rows.items():
        values = [literal(key), *([exprs] if isinstance(exprs, str) else exprs)]
        fields = ", ".join(
            f"{value} AS {field}"
            for value, field in zip(values, field_names, strict=True)
        )
        structs.append(f"struct({fields})")
    return f"inline(array({', '.join(structs)}))"


def concat_sorted_distinct(expression: str, separator: str = ",") -> str:
    """Aggregate a bounded set of distinct non-null values into a sorted, delimited string; empty if there are none."""
    return f"array_join(sort_array(collect_set({expression})), {literal(separator)})"


def bin_index(value: str, edges: Iterable[float], *, or_equal: bool = False) -> str:
    """Return a value's bin index: the number of edges below it. ``or_equal`` also counts edges equal to it."""
    comparison = ">=" if or_equal else ">"
    indicators = [f"int({value} {comparison} {literal(float(edge))})" for edge in edges]
    return (
        f"({' + '.join(indicators)})" if indicators else f"IF({value} IS NULL, NULL, 0)"
    )


def bin_index_by_variable(
    value: str,
    variable_index: str,
    edges: Sequence[Sequence[float]],
    *,
    or_equal: bool = False,
) -> str:
    """Like ``bin_index``, for a column holding many variables. ``variable_index`` selects which edges apply."""
    comparison = ">=" if or_equal else ">"
    edges_by_rank = zip_longest(
        *([*variable_edges] or [None] for variable_edges in edges)
    )
    indicators = (
        f"int(nvl({value} {comparison} get({array_of(rank_edges)}, {variable_index}), false))"
        for rank_edges in edges_by_rank
    )
    return f"IF({value} IS NULL, NULL, {' + '.join(indicators)})"


def to_utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = f"unix_micros({timestamp})"
    return f"date_from_unix_date(int(({micros} - pmod({micros}, 86400000000)) div 86400000000))"


def utc_midnight(date: str) -> str:
    """Return the timestamp of midnight UTC on a date, regardless of the session time zone."""
    return f"timestamp_seconds(unix_date({date}) * 86400L)"
