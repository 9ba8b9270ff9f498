"""Tests for CSV ingestion, stored tables, manifests, fingerprints, the model registry and the score store."""

import hashlib
from datetime import date

import pytest

from holdfast.errors import DataError, IntegrityError
from holdfast.operators.fingerprints import content_fingerprint
from holdfast.operators.frames import create_local_df
from holdfast.plans.ingestion import bronze_ingest, source_manifest
from holdfast.schema import BATCH_COLUMNS
from holdfast.sources import manifests
from holdfast.sources.csv_files import read_text_csv, write_csv
from holdfast.sources.folders import Folder
from holdfast.sources.registry import CHAMPION, PREVIOUS, ModelRegistry
from holdfast.sources.stored_tables import StoredTable
from tests.support import account, collect_by_key, create_raw_df


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Synthetic values that cover CSV edge cases.
    values = [
        " padded\t",
        'a "quote", a comma',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf",
        "lone\rcr",
        "🙂 é",
        "#1",
        " NA",
    ]
    rows = [
        {"client_id": str(i), "note": value}
        for i, value in enumerate([*values, "NA", "", None])
    ]
    write_csv(create_raw_df(spark, rows).repartition(2), str(tmp_path / "notes"))
    actual = collect_by_key(read_text_csv(spark, str(tmp_path / "notes")))
    assert [actual[row["client_id"]]["note"] for row in rows] == [
        *values,
        None,
        None,
        None,
    ]
    assert all(
        file.read_bytes().startswith(b"\xef\xbb\xbfclient_id")
        for file in (tmp_path / "notes").glob("*.csv")
    )


def test_read_text_csv_resolves_headers_per_file(spark, tmp_path):
    (tmp_path / "first.csv").write_text("client_id,plan\r\nA,Solo\r\n", "utf-8-sig")
    (tmp_path / "second.csv").write_text("plan,client_id\nÉquipe,B\n", "utf-8")
    assert dict(read_text_csv(spark, str(tmp_path)).collect()) == {
        "A": "Solo",
        "B": "Équipe",
    }
    with pytest.raises(DataError, match="first.csv lacks the columns pays, csat"):
        read_text_csv(spark, str(tmp_path), required=["pays", "plan", "csat"])


def test_reingesting_month_overwrites_only_that_partition(spark, tmp_path):
    for path, client_id in (
        ("first/2026-01", "A"),
        ("first/2026-02", "B"),
        ("second/2026-02", "C"),
    ):
        write_csv(
            create_raw_df(spark, [account(client_id)]).select(*BATCH_COLUMNS),
            str(tmp_path / path),
        )
    bronze_ingest(spark, tmp_path / "first", output=tmp_path / "bronze")
    bronze_df = bronze_ingest(spark, tmp_path / "second", output=tmp_path / "bronze")
    assert dict(bronze_df.select("client_id", "mois_lot").collect()) == {
        "A": date(2026, 1, 1),
        "C": date(2026, 2, 1),
    }


def test_staged_rows_are_invisible_until_published(spark, folder):
    table = StoredTable(folder, part="id % 2")
    table.append(spark.range(4))
    staged = table.stage(spark.range(10, 11))
    assert StoredTable(folder).read().count() == 4
    table.publish(staged, spark.range(0).schema, replacing=staged)
    assert sorted(collect_by_key(StoredTable(folder).read(), "id")) == [1, 3, 10]


def test_concurrent_write_conflict_raises_integrity_error(spark, folder):
    first_writer = StoredTable(folder)
    second_writer = StoredTable(folder)
    first_writer.append(spark.range(1))
    with pytest.raises(IntegrityError):
        second_writer.append(spark.range(2))


@pytest.mark.parametrize("inline_rows", [2, 100])
def test_manifest_detects_modified_missing_and_truncated_files(
    spark, tmp_path, monkeypatch, inline_rows
):
    monkeypatch.setattr("holdfast.operators.frames.SMALL_ROWS", inline_rows)
    files = {
        "source/empty 100%.csv": "",
        "copy/empty 100%.csv": "",
        "source/cut.csv": "4",
        "copy/cut.csv": "",
        "source/a.csv": "1",
        "source/sub/b é.csv": "2",
        "source/c.csv": "3",
        "copy/a.csv": "1",
        "copy/sub/b é.csv": "9",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    manifest_path = str(tmp_path / "manifest.json")
    written = [
        manifests.record_sources(spark, tmp_path / "source", manifest_path, version)
        for version in ("v1", "v1", "v2")
    ]
    assert written == [True, False, True]
    status_by_path = collect_by_key(
        source_manifest(spark, tmp_path / "copy", manifest=manifest_path), "path"
    )
    assert {
        path: (row["present"], row["conform"]) for path, row in status_by_path.items()
    } == {
        "a.csv": (True, True),
        "sub/b é.csv": (True, False),
        "c.csv": (False, False),
        "empty 100%.csv": (True, True),
        "cut.csv": (True, False),
    }


def test_streamed_and_in_memory_file_digests_match(spark, tmp_path):
    content = bytes(range(256)) * 100
    (tmp_path / "large file.gz").write_bytes(content)
    digests = {
        manifests.compute_file_digests(spark, tmp_path, limit).first().sha256
        for limit in (10, 1 << 20)
    }
    assert digests == {hashlib.sha256(content).hexdigest()}


def test_fingerprint_ignores_order_but_detects_content_changes(spark):
    rows = [("x", None), ("y", "z")]
    df = create_local_df(spark, rows, "a string, b string")
    assert content_fingerprint(df) == content_fingerprint(
        df.select("b", "a").orderBy("b").repartition(3)
    )
    variants = [
        [*rows, rows[0], rows[0]],
        [("x", ""), rows[1]],
        [(None, "x"), rows[1]],
        [("x", "z"), ("y", None)],
        [],
    ]
    dfs = [
        df,
        df.toDF("a", "c"),
        *(create_local_df(spark, variant, df.schema) for variant in variants),
    ]
    assert len(set(map(content_fingerprint, dfs))) == len(dfs)


def test_registry_retains_previous_champion_for_rollback(folder):
    registry = ModelRegistry(folder)
    versions = [
        registry.save("risk", {"base": base}, {}, CHAMPION)["version"]
        for base in (1, 2, 2)
    ]
    assert (versions, len(registry.entries())) == ([1, 2, 2], 2)
    assert (registry.load(CHAMPION), registry.load(PREVIOUS)) == (
        {"base": 2},
        {"base": 1},
    )
    registry.roll_back()
    assert registry.load(CHAMPION) == {"base": 1}


def test_registry_rejects_modified_model_file(folder):
    registry = ModelRegistry(folder)
    folder.write_json(
        registry.save("risk", {"base": 1}, {}, CHAMPION)["file"], {"base": 9}
    )
    with pytest.raises(IntegrityError):
        registry.load(CHAMPION)
