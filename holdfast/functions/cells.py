"""SQL expressions that parse the raw text cells of an input file.

A cell is *missing* when it is null, blank or a marker such as ``N/A``. It is a *parse failure* when it holds
a value that cannot be parsed as its column's type. Both become null; values are never guessed.
"""

from collections.abc import Sequence

from holdfast.functions.sql import array_of, literal, is_in

# Characters trimmed from both ends of a cell, and the strings treated as missing values.
SPACES = " \N{NO-BREAK SPACE}\N{NARROW NO-BREAK SPACE}"
TRIM_CHARS = SPACES + "\t\r\n"
MISSING_MARKERS = ("", "NA", "N/A", "nan", "NaN", "NULL", "null", "None")

# French weekday names, Monday first.
WEEKDAYS = ("lundi", "mardi", "mercredi", "jeudi", "vendredi", "samedi", "dimanche")

# Accepted date formats: name -> (regex, Spark datetime pattern).
_YEAR = "(?!0000)[0-9]{4}"
DATE_FORMATS = {
    "iso": (rf"^{_YEAR}-[0-9][0-9]?-[0-9][0-9]?\z", "yyyy-M-d"),
    "slash": (rf"^[0-9][0-9]?/[0-9][0-9]?/{_YEAR}\z", "d/M/yyyy"),
    "text": (rf"^[0-9][0-9]? [A-Za-z]{{3}} {_YEAR}\z", "d MMM yyyy"),
}

# Currency, percent and grouping symbols may appear anywhere in a number, and a unit may follow its last digit.
_SYMBOLS = f"[€%{SPACES}]*+"
_DIGITS = f"(?:[0-9]++{_SYMBOLS})++"
_ZEROS = f"(?:0++{_SYMBOLS})++"
_DECIMAL_SEPARATOR = f"[.,]{_SYMBOLS}"
_UNIT = rf"(?:\p{{L}}++{_SYMBOLS})++(?:\.{_SYMBOLS})?"


def _build_number_pattern(fraction: str) -> str:
    ends_in_digit = f"(?:{_DIGITS}(?:{_DECIMAL_SEPARATOR}{fraction})?|{_DECIMAL_SEPARATOR}{fraction})(?:{_UNIT})?"
    number = f"(?:[+-]{_SYMBOLS})?(?:{ends_in_digit}|{_DIGITS}{_DECIMAL_SEPARATOR})"
    return literal(rf"^[{TRIM_CHARS}]*+{_SYMBOLS}{number}[{TRIM_CHARS}]*+\z")


def trimmed(cell: str) -> str:
    """Trim leading and trailing whitespace from the cell."""
    return f"btrim({cell}, {literal(TRIM_CHARS)})"


def present(cell: str) -> str:
    """Check that the cell is not missing. The result is never null."""
    return f"({cell} IS NOT NULL AND NOT {is_in(trimmed(cell), MISSING_MARKERS)})"


def _null_if_missing(unpadded: str) -> str:
    return f"IF({is_in(unpadded, MISSING_MARKERS)}, NULL, {unpadded})"


def text(cell: str) -> str:
    """Return the trimmed cell, or null if it is missing."""
    return _null_if_missing(trimmed(cell))


def _normalize_category(unpadded: str) -> str:
    return f"lower({_null_if_missing(unpadded)})"


def category(cell: str) -> str:
    """Normalise a category by trimming and lower-casing it. Accents are preserved."""
    return _normalize_category(trimmed(cell))


def _strip_symbols_and_units(cell: str) -> str:
    strip_pattern = literal(r"(?s)\p{L}.*|[^0-9.,+-]")
    return f"regexp_replace({cell}, {strip_pattern}, '')"


def finite_or_null(number: str) -> str:
    """Return the double, or null if it overflowed, with -0 normalised to 0. The modulo maps only infinities to NaN."""
    return f"(nanvl({number} % double('inf'), NULL) + 0D)"


def decimal(cell: str) -> str:
    """Parse text such as ``1 204,50 €`` or ``3.1 hrs.`` as a finite double. Plain numbers use a fast path."""
    plain_pattern = literal(r"^[0-9]++[.,]?+[0-9]*+\z")
    digits = (
        f"CASE WHEN {cell} RLIKE {plain_pattern} THEN {cell}"
        f" WHEN {cell} RLIKE {_build_number_pattern(_DIGITS)} THEN {_strip_symbols_and_units(cell)} END"
    )
    return finite_or_null(f"double(replace({digits}, ',', '.'))")


def integer(cell: str) -> str:
    """Parse text such as ``3 000 Go`` or ``12.0`` as a bigint. Fractional values become null and are not rounded."""
    plain_pattern = literal(r"^[0-9]++\z")
    integer_part = (
        f"regexp_replace({_strip_symbols_and_units(cell)}, '(?<=[0-9])[.,]0*|[.,]', '')"
    )
    return (
        f"try_cast(CASE WHEN {cell} RLIKE {plain_pattern} THEN {cell}"
        f" WHEN {cell} RLIKE {_build_number_pattern(_ZEROS)} THEN {integer_part} END AS bigint)"
    )


def date_format(cell: str) -> str:
    """Return the name of the date format that the cell matches, or null if there is none."""
    branches = (
        f"WHEN {trimmed(cell)} RLIKE {literal(regex)} THEN '{name}'"
        for name, (regex, _) in DATE_FORMATS.items()
    )
    return f"CASE {' '.join(branches)} END"


def _parse_date(unpadded: str) -> str:
    branches = (
        f"WHEN {unpadded} RLIKE {literal(regex)} THEN try_to_date({unpadded}, '{pattern}')"
        for regex, pattern in DATE_FORMATS.values()
    )
    return f"CASE {' '.join(branches)} END"


def date(cell: str) -> str:
    """Parse a valid date in one of the accepted formats. Slash-separated dates are always parsed day first."""
    return _parse_date(trimmed(cell))


def weekday_name(date_expr: str) -> str:
    """Return the French name of a date's weekday."""
    return f"get({array_of(WEEKDAYS)}, weekday({date_expr}))"


# The parsing steps for each cell type.
_CELL_PARSERS = {
    "text": (trimmed, _null_if_missing),
    "category": (trimmed, _normalize_category),
    "date": (trimmed, _parse_date),
    "decimal": (decimal,),
    "integer": (integer,),
}


def read(cell: str, cell_type: str) -> str:
    """Parse the cell as the given type."""
    return f"{parse_cell_array([cell], cell_type)}[0]"


def parse_cell_array(cells: Sequence[str], cell_type: str) -> str:
    """Parse several cells of the same type into an array of values.

    All cells share one loop. A separate expression per cell would make the generated method too large for the
    JVM to compile, and would have to be planned again for every job.
    """
    values = f"array({', '.join(cells)})"
    for step in _CELL_PARSERS[cell_type]:
        values = f"transform({values}, cell -> {step('cell')})"
    return values


def lost(cell: str, parsed_value: str) -> str:
    """Check for a parse failure: the cell is present but ``parsed_value`` is null. The result is never null."""
    return f"({parsed_value} IS NULL AND {present(cell)})"


def get_parse_failures(cells: Sequence[str], parsed_values: str) -> str:
    """Return an array with the trimmed text of each cell that failed to parse, and null for the other cells."""
    failed_text = f"IF({lost('cell', 'value')}, {trimmed('cell')}, NULL)"
    return f"zip_with(array({', '.join(cells)}), {parsed_values}, (cell, value) -> {failed_text})"
