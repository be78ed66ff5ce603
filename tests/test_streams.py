"""Tests that streaming output is unaffected by micro-batch boundaries, redelivery, restarts and replays."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from imagelens.jobs.intake import CONTENT_TABLE
from imagelens.modeling.logistic import BASELINE_C
from imagelens.sources.tables import read_table
from imagelens.streaming import ingest, monitors, scoring
from imagelens.streaming.runner import CheckpointMismatch, read_arrivals
from tests import brute_force
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    read_rows,
    collect_rows,
    run_duckdb_query,
)


def run_with_restart(
    spark, data_dir: str, warehouse, source_dir: Path, job, *tables: str
) -> list[dict]:
    """Stream the arrivals as three files over two runs, simulating a crash just before the first run's last commit.

    The second run gets empty static tables, so it must rely on the state persisted by the first run.
    """
    arrivals = read_rows(data_dir, "arrivals")
    random.Random(0).shuffle(arrivals)
    static_dfs = [read_table(spark, data_dir, name) for name in tables]
    source_dir.mkdir()
    pq.write_table(
        make_arrow_table("arrivals", arrivals[0::3]), source_dir / "first.parquet"
    )
    job(read_arrivals(spark, str(source_dir)), *static_dfs, warehouse)

    (commits_dir,) = Path(warehouse.folder.removeprefix("file:")).glob(
        "streams/*/checkpoint/commits"
    )
    commits_dir.rename(commits_dir.with_name("lost_commits"))
    pq.write_table(
        make_arrow_table("arrivals", arrivals[1::3]), source_dir / "second.parquet"
    )
    pq.write_table(
        make_arrow_table("arrivals", arrivals[2::3] + arrivals[:90]),
        source_dir / "third.parquet",
    )
    return collect_rows(
        job(
            read_arrivals(spark, str(source_dir), files_per_batch=1),
            *(df.limit(0) for df in static_dfs),
            warehouse,
        )
    )


@pytest.mark.parametrize(
    ("name", "job", "tables"),
    [
        ("stream_ingest", ingest.ingest_arrivals, []),
        ("stream_ledger_upsert", ingest.maintain_ledger, ["image_ledger"]),
        ("stream_hospital_drift", monitors.track_weekly_drift, []),
        ("stream_duplicate_alerts", monitors.alert_on_duplicates, ["images"]),
        ("stream_unusual_arrivals", monitors.flag_unusual_arrivals, ["images"]),
    ],
)
def test_batch_boundaries_and_restarts_do_not_change_output(
    spark, awkward_dir, warehouse, tmp_path, name, job, tables
):
    actual = run_with_restart(
        spark, awkward_dir, warehouse, tmp_path / "feed", job, *tables
    )
    assert_same_rows(actual, run_duckdb_query(awkward_dir, name)[1])


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (ingest.ingest_arrivals, []),
        (monitors.track_weekly_drift, []),
        (monitors.alert_on_duplicates, ["images"]),
        (monitors.flag_unusual_arrivals, ["images"]),
    ],
)
def test_rejects_new_checkpoint_with_existing_output(
    spark, awkward_dir, warehouse, job, tables
):
    inputs = [read_arrivals(spark, f"{awkward_dir}/arrivals.parquet")]
    inputs += [read_table(spark, awkward_dir, name) for name in tables]
    job(*inputs, warehouse)
    (checkpoint_dir,) = Path(warehouse.folder.removeprefix("file:")).glob(
        "streams/*/checkpoint"
    )
    checkpoint_dir.rename(checkpoint_dir.with_name("lost_checkpoint"))
    with pytest.raises(CheckpointMismatch):
        job(*inputs, warehouse)


def test_ledger_stream_profiles_images_marked_as_processed(
    spark, awkward_dir, warehouse
):
    arrivals_df = read_arrivals(spark, f"{awkward_dir}/arrivals.parquet")
    ingest.maintain_ledger(
        arrivals_df, read_table(spark, awkward_dir, "image_ledger"), warehouse
    )
    stored_rows = collect_rows(warehouse.table(CONTENT_TABLE).read())
    assert_same_rows(
        stored_rows, run_duckdb_query(awkward_dir, "incremental_metadata_append")[1]
    )


def test_scoring_resumes_with_same_model(spark, awkward_dir, warehouse, tmp_path):
    actual = run_with_restart(
        spark,
        awkward_dir,
        warehouse,
        tmp_path / "feed",
        scoring.score_arrivals,
        "images",
    )
    train = brute_force.get_labeled_examples(read_rows(awkward_dir, "images"), "train")
    reference_model = brute_force.ReferenceLogisticRegression(
        brute_force.pixels(train), brute_force.labels(train), BASELINE_C
    )
    expected = [
        {
            "arrival_id": row["arrival_id"],
            "hospital_id": row["hospital_id"],
            "scorable": brute_force.is_standard(row),
            "score": (
                float(reference_model.score(brute_force.pixels([row]))[0])
                if brute_force.is_standard(row)
                else None
            ),
        }
        for row in brute_force.distinct(
            read_rows(awkward_dir, "arrivals"), "arrival_id"
        )
    ]
    assert_same_rows(actual, expected, tolerance=1e-3)


def test_scores_are_null_without_model(spark, awkward_dir, warehouse):
    single_class_df = read_table(spark, awkward_dir, "images").filter("label = 1")
    scores_df = scoring.score_arrivals(
        read_arrivals(spark, f"{awkward_dir}/arrivals.parquet"),
        single_class_df,
        warehouse,
    )
    assert set(scores_df.select("scorable", "score").collect()) == {
        (True, None),
        (False, None),
    }


def test_ingest_partitions_metadata_by_hospital_and_date_and_quarantines_invalid_rows(
    spark, awkward_dir, warehouse
):
    records = collect_rows(
        ingest.ingest_arrivals(
            read_arrivals(spark, f"{awkward_dir}/arrivals.parquet"), warehouse
        )
    )
    table_dir = Path(warehouse.table(ingest.STORE_TABLE).path.removeprefix("file:"))
    expected_partitions = {
        f"hospital_id={row['hospital_id']}/ingest_date={row['ingest_date']}"
        for row in records
        if row["status"] == "ok"
    }
    assert {
        str(file.parent.relative_to(table_dir)) for file in table_dir.rglob("*.parquet")
    } == expected_partitions

    invalid_ids = {row["arrival_id"] for row in records if row["errors"]}
    invalid_arrivals = [
        row
        for row in brute_force.distinct(
            read_rows(awkward_dir, "arrivals"), "arrival_id"
        )
        if row["arrival_id"] in invalid_ids
    ]
    assert_same_rows(
        collect_rows(
            warehouse.table(ingest.QUARANTINE_TABLE).read().select(*invalid_arrivals[0])
        ),
        invalid_arrivals,
    )
