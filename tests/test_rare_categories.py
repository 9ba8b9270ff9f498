"""Test that risk scores and explanations match whether rare categories are stored inline or in a lookup table."""

import shutil
from datetime import date

import pytest
from holdfast.operators.frames import with_sql_columns
from holdfast.plans.portfolio import Portfolio
from holdfast.plans.release import sealed_scores_readout
from holdfast.schema import ID
from holdfast.sources.folders import Folder
from tests.support import symlink_tables

LISTED_CATEGORIES_PATH = "holdfast.learning.encoding.LISTED_CATEGORIES"


@pytest.fixture(scope="module")
def niches(spark, small_tables, tmp_path_factory):
    """Write tables with synthetic rare sectors for half of the accounts. Some occur in the batches but not the export."""
    folder = tmp_path_factory.mktemp("niches")
    for name, num_sectors in (("account_export", 120), ("monthly_batches", 160)):
        sector_expr = f"IF(crc32({ID}) % 2 = 0, concat('niche ', pmod(xxhash64({ID}), {num_sectors})), secteur)"
        df = with_sql_columns(
            Portfolio(spark, small_tables).table(name), secteur=sector_expr
        )
        df.write.parquet(str(folder / f"{name}.parquet"))
    return symlink_tables(small_tables, folder, "plan_catalogue")


def test_rare_sector_contributions_are_preserved_with_lookup_table(
    spark, niches, tmp_path, monkeypatch
):
    def collect_sector_contributions(accounts_df, _, contributions):
        return dict(accounts_df.selectExpr(ID, contributions["secteur"]).collect())

    def get_readout_contributions(name):
        folder = Folder(spark, str(tmp_path / name))
        sealed_scores_readout(spark, niches, output=folder.path)
        return folder.read_json("readout.json")["explained"]

    monkeypatch.setattr(
        "holdfast.plans.release.illustrative_accounts", collect_sector_contributions
    )
    inline_contributions = get_readout_contributions("listed")
    monkeypatch.setattr(LISTED_CATEGORIES_PATH, 30)
    assert get_readout_contributions("crowded") == pytest.approx(
        inline_contributions, abs=1e-6
    )
