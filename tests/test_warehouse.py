"""Tests for warehouse tables, CSV reports and SQL queries."""

import csv
import itertools
from pathlib import Path

import pytest
from pyspark.errors import ParseException

from imagelens.jobs import baseline, reports, validation
from imagelens.operators.checks import PrimaryKeyViolation
from imagelens.operators.profile import METADATA_COLUMNS, profile_images
from imagelens.sources import files
from imagelens.sources.tables import create_literal_df
from imagelens.sources.warehouse import StreamProgress
from tests.support import make_df, make_image_row, picture


def make_key_value_df(spark, *rows):
    return create_literal_df(spark, rows, "key bigint, text string")


def read_csv_records(report) -> list[list[str]]:
    (part_path,) = Path(report.path.removeprefix("file:")).glob("*.csv")
    with part_path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.reader(csv_file))


def inject_move_failure(monkeypatch, fail_on_call: int) -> None:
    call_counter = itertools.count(1)
    original_move = files.move_file

    def failing_move(source: str, target: str) -> None:
        if next(call_counter) == fail_on_call:
            raise KeyboardInterrupt
        original_move(source, target)

    monkeypatch.setattr(files, "move_file", failing_move)


def test_table_and_parquet_readers_see_only_current_rows_after_all_write_modes(
    spark, warehouse
):
    table = warehouse.table("notes")
    assert not table.exists
    table.replace(make_key_value_df(spark, (9, "gone")), ["key"])
    table.replace(make_key_value_df(spark, (1, "a"), (2, "b")), ["key"])
    table.append(make_key_value_df(spark, (3, "c")), ["key"], StreamProgress(4, "feed"))
    table.append(make_key_value_df(spark), ["key"])
    table.upsert(make_key_value_df(spark, (2, "old"), (4, "d")), ["key"], ["key"])
    table.upsert(make_key_value_df(spark, (2, None)), ["key"], ["key"])
    table.append(make_key_value_df(spark, (4, "e")), ["key"])
    for _ in range(2):
        assert sorted(table.read().collect()) == [
            (1, "a"),
            (2, None),
            (3, "c"),
            (4, "d"),
            (4, "e"),
        ]
        parquet_df = spark.read.parquet(f"{warehouse.folder}/tables/notes").select(
            "key", "text"
        )
        assert sorted(parquet_df.collect()) == sorted(table.read().collect())
        assert table.read().dtypes == [("key", "bigint"), ("text", "string")]
        assert table.progress == (4, "feed")
        table.compact()


@pytest.mark.parametrize("mode", ["replace", "append"])
@pytest.mark.parametrize("move", [2, 3, 4])
def test_write_is_atomic_when_interrupted_between_renames(
    spark, warehouse, monkeypatch, mode, move
):
    table = warehouse.table("notes")
    table.replace(make_key_value_df(spark, (1, "a")), ["key"], StreamProgress(0))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        inject_move_failure(patch, move)
        getattr(table, mode)(
            make_key_value_df(spark, (2, "b"), (3, "c")), ["key"], StreamProgress(1)
        )
    expected_keys = (
        [1]
        if table.progress.batch == 0
        else {"replace": [2, 3], "append": [1, 2, 3]}[mode]
    )
    assert warehouse.table_names() == ["notes"]
    table.append(table.read().selectExpr("key + 10 AS key", "text"), ["key"])
    assert sorted(
        row.key for row in spark.read.parquet(table.path).collect()
    ) == expected_keys + [key + 10 for key in expected_keys]


def test_failed_write_preserves_existing_table(spark, warehouse):
    table = warehouse.table("notes")
    table.replace(make_key_value_df(spark, (1, "a")))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(8).selectExpr(
                "id AS key", "if(id = 7, raise_error('stopped'), 'x') AS text"
            )
        )
    assert table.read().collect() == [(1, "a")]
    assert (
        table.replace(make_key_value_df(spark, (2, "b"))).collect()
        == table.read().collect()
        == [(2, "b")]
    )


def test_reading_missing_table_raises_file_not_found(warehouse):
    with pytest.raises(FileNotFoundError, match="absent"):
        warehouse.table("absent").read()


@pytest.mark.parametrize("second", [("train", 0), (None, 1)])
def test_rejects_metadata_with_duplicate_or_null_primary_key(spark, warehouse, second):
    images_df = make_df(
        spark,
        "images",
        [
            make_image_row("train", 0, 0, picture(0)),
            make_image_row(*second, 0, picture(1)),
        ],
    )
    profiles_df = profile_images(images_df, may_repeat=False)
    stored_df = validation.store_metadata(profiles_df.limit(1), warehouse)
    assert stored_df.dtypes == profiles_df.select(*METADATA_COLUMNS).dtypes
    with pytest.raises(PrimaryKeyViolation):
        validation.store_metadata(profiles_df, warehouse)
    assert warehouse.table(validation.METADATA_TABLE).read().count() == 1


def test_csv_round_trip_preserves_values(spark, warehouse):
    texts = [
        'say "a,b"',
        "two\nlines",
        "carriage\r\nreturn",
        " padded ",
        "back\\slash\\",
        "#é",
        "x" * 100_000,
        None,
    ]
    rows = list(enumerate(texts))
    assert (
        sorted(
            warehouse.report("notes")
            .replace(make_key_value_df(spark, *rows).coalesce(1))
            .collect()
        )
        == rows
    )
    assert read_csv_records(warehouse.report("notes")) == [
        ["key", "text"],
        *([str(key), text or ""] for key, text in rows),
    ]
    warehouse.report("notes").replace(make_key_value_df(spark))
    assert reports.build_report_inventory(warehouse, ["notes"]).collect() == [
        ("notes", "key,text", 0)
    ]


def test_metrics_are_exported_with_four_decimals_and_null_c_as_empty(spark, warehouse):
    rows = [("test", 0.01, 2 / 3, 9), ("test (always pneumonia)", None, 1.0, 9)]
    baseline.export_metrics(
        create_literal_df(
            spark, rows, "split string, C double, accuracy double, n bigint"
        ),
        warehouse,
    )
    assert read_csv_records(warehouse.report(baseline.METRICS_REPORT)) == [
        ["split", "C", "accuracy", "n"],
        ["test", "0.0100", "0.6667", "9"],
        ["test (always pneumonia)", "", "1.0000", "9"],
    ]


def test_run_sql_accepts_text_or_file_and_is_read_only(spark, warehouse, tmp_path):
    warehouse.table("notes").replace(make_key_value_df(spark, (1, "a"), (2, "; --")))
    query = """-- newest first
        WITH all_notes AS (SELECT * FROM notes)
        SELECT key FROM all_notes ORDER BY key DESC; -- done
    """
    (tmp_path / "notes.sql").write_text(query)
    assert reports.run_sql(warehouse, query).collect() == [(2,), (1,)]
    assert reports.run_sql(warehouse, str(tmp_path / "notes.sql")).collect() == [
        (2,),
        (1,),
    ]
    assert reports.run_sql(
        warehouse, "SELECT key FROM notes WHERE text = '; --'"
    ).collect() == [(2,)]
    with pytest.raises(ParseException):
        reports.run_sql(warehouse, "INSERT INTO notes VALUES (3, 'c')")
    assert warehouse.table("notes").read().count() == 2
