"""Tests for parsing raw string cells into typed values."""

import random
import re
from datetime import date
from decimal import Decimal

import pytest

from holdfast.functions import cells
from holdfast.functions.sql import literal
from holdfast.operators.frames import create_local_df

PARSING_EXAMPLES = {
    "decimal": {
        "1 204,50 €": 1204.5,
        "33,3 %": 33.3,
        "3.1 hrs.": 3.1,
        "\t-.5\n": -0.5,
        "7.": 7.0,
        "1.2.3": None,
        "1e3": None,
        "inf": None,
        "9" * 400: None,
        "h": None,
        " N/A ": None,
        None: None,
    },
    "integer": {
        "12.0": 12,
        "3 000 Go": 3000,
        "+7": 7,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "3,5": None,
        "٣": None,
        "": None,
    },
    "date": {
        "2024-02-06": date(2024, 2, 6),
        "3/4/2024": date(2024, 4, 3),
        " 06 FEB 2024 ": date(2024, 2, 6),
        "29/02/2023": None,
        "2024-02-06 10:00": None,
        "06/02/24": None,
        "02/13/2024": None,
    },
    "category": {
        " ÉNERGIE ": "énergie",
        "Energie": "energie",
        "none": "none",
        "None": None,
    },
    "text": {"\r\n Deux  mots ": "Deux  mots", "NaN": None, "na": "na"},
}


def evaluate_expression(spark, texts, expression):
    df = create_local_df(spark, [(text,) for text in texts], "written string")
    return dict(df.selectExpr("written", expression).collect())


def parse_number_reference(text):
    """Parse a number step by step in plain Python, as a reference for the SQL parser."""
    stripped = re.sub("[€%   ]", "", text.strip(cells.TRIM_CHARS))
    digits = re.sub(r"(?<=[0-9])[^\W\d_]+\.?\Z", "", stripped).replace(",", ".")
    return (
        Decimal(digits)
        if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", digits)
        else None
    )


@pytest.mark.parametrize("kind", PARSING_EXAMPLES)
def test_parses_example_values(spark, kind):
    assert (
        evaluate_expression(spark, PARSING_EXAMPLES[kind], cells.read("written", kind))
        == PARSING_EXAMPLES[kind]
    )


def test_number_parsing_matches_reference_on_random_text(spark):
    rng = random.Random(1)
    texts = {
        "".join(rng.choices("000123.,+-  \t\n€%hé", k=rng.randint(1, 7)))
        for _ in range(30_000)
    }
    numbers = {text: parse_number_reference(text) for text in texts}
    decimals = {
        text: None if number is None else float(number)
        for text, number in numbers.items()
    }
    integers = {
        text: None if number is None or number % 1 else int(number)
        for text, number in numbers.items()
    }
    assert (
        evaluate_expression(spark, texts, cells.read("written", "decimal")) == decimals
    )
    assert (
        evaluate_expression(spark, texts, cells.read("written", "integer")) == integers
    )


def test_missing_value_is_not_a_parse_failure(spark):
    failures_expr = cells.get_parse_failures(
        ["written"], cells.parse_cell_array(["written"], "integer")
    )
    failures = evaluate_expression(
        spark, [None, " ", "NA", "4", " quatre "], f"{failures_expr}[0]"
    )
    assert failures == {
        None: None,
        " ": None,
        "NA": None,
        "4": None,
        " quatre ": "quatre",
    }


def test_literals_round_trip_through_sql_parser(spark):
    values = [
        "l'été",
        "a\\b\\",
        "${spark.app.name}",
        "two\nlines",
        "--",
        0.1 + 0.2,
        1e-320,
        -7,
        True,
        None,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
