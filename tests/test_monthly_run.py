"""Test the monthly job's validation, retries, and behaviour on interruption or rerun."""

from datetime import date

import pytest

from holdfast.errors import DataError
from holdfast.learning.blocks import Sample
from holdfast.plans import decisions
from holdfast.schema import BATCH_COLUMNS
from holdfast.sources.csv_files import write_csv
from tests.support import create_raw_df, read_json, run_reference_sql


def deliver(spark, path, rows):
    write_csv(create_raw_df(spark, rows).select(*BATCH_COLUMNS), str(path))
    return str(path)


def test_strict_ranking_requires_one_value_per_account(spark, small_tables):
    status_counts = run_reference_sql(
        "external_value_ranking", small_tables
    ).value_status.value_counts()
    with pytest.raises(
        DataError,
        match=f"{status_counts.get('absent', 0)} batch accounts .* {status_counts.get('repeated', 0)} have several",
    ):
        decisions.external_value_ranking(spark, small_tables, strict=True)
