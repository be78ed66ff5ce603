"""Tests that the batch ingestion jobs are safe to interrupt and rerun."""

from pathlib import Path

import pytest

from imagelens.jobs import intake
from imagelens.jobs.ledger import ENTRIES_TABLE, StoredLedger
from imagelens.sources.tables import read_table
from imagelens.sources.warehouse import StoredTable
from tests import brute_force
from tests.awkward_tables import content_hash
from tests.support import (
    MONDAY,
    make_arrival_row,
    assert_same_rows,
    make_df,
    make_image_row,
    picture,
    read_rows,
    collect_rows,
    run_duckdb_query,
)


def entry(ledger_key: str, **overrides) -> dict:
    return {
        "ledger_key": ledger_key,
        "source_uris": [],
        "status": "ok",
        "attempts": 1,
        "first_seen": MONDAY,
        "last_seen": MONDAY,
        **overrides,
    }


def test_each_arrival_is_written_unchanged_to_exactly_one_table(
    spark, awkward_dir, warehouse
):
    quarantined_df = intake.quarantine_arrivals(
        read_table(spark, awkward_dir, "arrivals"), warehouse
    )
    combined_df = (
        warehouse.table(intake.ACCEPTED_TABLE)
        .read()
        .unionByName(quarantined_df.drop("errors"))
    )
    assert_same_rows(
        collect_rows(combined_df),
        brute_force.distinct(read_rows(awkward_dir, "arrivals"), "arrival_id"),
    )


def test_interrupted_merge_preserves_ledger_and_reruns_are_idempotent(
    spark, sample_dir, warehouse, monkeypatch
):
    arrivals_df = read_table(spark, sample_dir, "arrivals")
    ledger = StoredLedger(warehouse, read_table(spark, sample_dir, "image_ledger"))
    original_rows = collect_rows(ledger.read())

    def raise_interrupt(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(StoredTable, "replace", raise_interrupt)
        ledger.merge(arrivals_df)
    assert_same_rows(collect_rows(ledger.read()), original_rows)
    for _ in range(2):
        ledger.merge(arrivals_df)
        stored_df = spark.read.parquet(warehouse.table(ENTRIES_TABLE).path)
        assert_same_rows(
            collect_rows(stored_df), run_duckdb_query(sample_dir, "ledger_upsert")[1]
        )


def test_late_corrupt_arrival_does_not_mark_decoded_file_as_failed(spark, warehouse):
    ledger = StoredLedger(warehouse, make_df(spark, "image_ledger", []))
    valid_row = make_arrival_row(2, picture(0), source_uri="u")
    snapshots = []
    for arrival in (
        {**valid_row, "arrival_id": 1, "pixels": None},
        valid_row,
        {**valid_row, "arrival_id": 3, "pixels": b""},
    ):
        ledger.merge(make_df(spark, "arrivals", [arrival]))
        snapshots.append(
            ledger.read().select("ledger_key", "status", "attempts").collect()
        )
    assert snapshots == [
        [("u", "failed", 1)],
        [(content_hash(valid_row), "ok", 1)],
        [(content_hash(valid_row), "ok", 1)],
    ]


def test_incremental_append_adds_only_new_content_without_rewriting_files(
    spark, warehouse
):
    arrivals = [make_arrival_row(index, picture(index)) for index in range(4)]
    ledger_df = make_df(spark, "image_ledger", [entry(content_hash(arrivals[0]))])

    def append_and_get_hashes(rows: list[dict]) -> set[str]:
        return {
            row.content_hash
            for row in intake.append_new_metadata(
                make_df(spark, "arrivals", rows), ledger_df, warehouse
            ).collect()
        }

    def get_file_mtimes() -> set[tuple]:
        return {
            (path, path.stat().st_mtime_ns)
            for path in Path(warehouse.folder.removeprefix("file:")).rglob("*.parquet")
        }

    assert append_and_get_hashes(arrivals[:3]) == set(map(content_hash, arrivals[1:3]))
    mtimes_before = get_file_mtimes()
    assert append_and_get_hashes(arrivals) == {content_hash(arrivals[3])}
    assert append_and_get_hashes(arrivals) == set()
    assert mtimes_before < get_file_mtimes()
    assert warehouse.table(intake.CONTENT_TABLE).read().count() == 3


def test_recompute_updates_only_stale_entries_with_pixels(spark, warehouse):
    arrivals = [make_arrival_row(index, picture(index)) for index in range(4)]
    stale_key, current_key, no_metadata_key, no_pixels_key = map(content_hash, arrivals)
    content_table = warehouse.table(intake.CONTENT_TABLE)
    metadata_df = intake.append_new_metadata(
        make_df(spark, "arrivals", arrivals[:2]),
        make_df(spark, "image_ledger", []),
        warehouse,
    )
    content_table.replace(
        metadata_df.withColumn("mean_intensity", metadata_df.mean_intensity * 0),
        ["hospital_id", "ingest_date"],
    )
    versions = {stale_key: 1, current_key: 3, no_metadata_key: None, no_pixels_key: 2}
    ledger = StoredLedger(
        warehouse,
        make_df(
            spark,
            "image_ledger",
            [entry(key, code_version=version) for key, version in versions.items()],
        ),
    )
    images_df = make_df(
        spark,
        "images",
        [make_image_row("train", index, 0, picture(index)) for index in range(3)],
    )

    assert intake.recompute_stale_metadata(ledger, images_df, warehouse).count() == 3
    assert set(
        content_table.read()
        .select("content_hash", "source_uri", "mean_intensity")
        .collect()
    ) == {
        (stale_key, arrivals[0]["source_uri"], picture(0).mean()),
        (current_key, arrivals[1]["source_uri"], 0),
        (no_metadata_key, None, picture(2).mean()),
    }
    assert dict(ledger.read().select("ledger_key", "code_version").collect()) == {
        stale_key: 3,
        current_key: 3,
        no_metadata_key: 3,
        no_pixels_key: 2,
    }
    assert [
        row.ledger_key
        for row in intake.recompute_stale_metadata(
            ledger, images_df, warehouse
        ).collect()
    ] == [no_pixels_key]
