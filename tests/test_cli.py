"""Tests for the CLI commands and their exit codes."""

import hashlib
from pathlib import Path

import pytest

from imagelens.cli import main
from tests.support import make_npz, make_split_arrays


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner for a directory with one valid archive and its checksum and split size manifests."""
    monkeypatch.chdir(tmp_path)
    arrays = make_split_arrays(train=8, val=4, test=4)
    arrays["test_images"][0] = arrays["train_images"][0]
    Path("inbox").mkdir()
    Path("inbox/oak.npz").write_bytes(make_npz(**arrays))
    Path("sums.csv").write_text(
        f"source_file,expected_md5\noak.npz,{hashlib.md5(Path('inbox/oak.npz').read_bytes()).hexdigest()}\n"
    )
    for filename, n_train in (("sizes.csv", 8), ("wrong_sizes.csv", 9)):
        lines = [
            "source_file,dataset,split,expected_images",
            f"oak.npz,oak,train,{n_train}",
            "oak.npz,oak,val,4",
            "oak.npz,oak,test,4",
        ]
        Path(filename).write_text("\n".join(lines))
    return lambda command, *extra_args: main([*command.split(), *extra_args])


def test_land_records_status_and_fails_on_checksum_mismatch(spark, run):
    assert run("land --archives inbox --checksums sums.csv --out out") == 0
    assert (
        Path("out/archives/data/oak/oak.npz").read_bytes()
        == Path("inbox/oak.npz").read_bytes()
    )
    Path("inbox/oak.npz").write_bytes(b"<html>")
    assert run("land --archives inbox --checksums sums.csv --out out") == 1
    assert (
        spark.read.parquet(str(Path("out/tables/archive_landing").absolute()))
        .first()
        .status
        == "mismatch"
    )


def test_build_exits_zero_on_warning_and_nonzero_on_failed_check(run, capsys):
    assert run("build --archives inbox --split-sizes sizes.csv --out out") == 0
    assert "WARN" in capsys.readouterr().out
    assert (
        run("sql --out out", "SELECT concat(count(*), ' images') FROM image_metadata")
        == 0
    )
    assert "16 images" in capsys.readouterr().out
    assert (
        run("revalidate --archives inbox --split-sizes wrong_sizes.csv --out out") == 1
    )
    assert any(
        "oak" in report.read_text() for report in Path("out/reports").rglob("*.csv")
    )
    assert run("build --archives inbox --split-sizes wrong_sizes.csv --out out") == 1
    assert not any(
        "oak" in report.read_text() for report in Path("out/reports").rglob("*.csv")
    )


def test_decode_validate_export_train_and_query(spark, run, capsys):
    assert run("decode --archives inbox --dataset oak --data data --out out") == 0
    assert (
        run("validate --data data --split-sizes sizes.csv --dataset oak --out out") == 0
    )
    assert (
        run(
            "validate --data data --split-sizes wrong_sizes.csv --dataset oak --stored --out out"
        )
        == 1
    )
    capsys.readouterr()
    assert run("export --out out") == 0
    export_dirs = [
        Path(line.removeprefix("file:"))
        for line in capsys.readouterr().out.splitlines()
    ]
    assert len(export_dirs) == 6
    assert all(any(export_dir.glob("*.csv")) for export_dir in export_dirs)
    assert run("train --data data --out out") == 0
    assert "val_auc" in capsys.readouterr().out
    assert run("evaluate --data data --out out") == 0
    assert "val, for comparison" in capsys.readouterr().out
    assert run("query cross_split_duplicates --data data --save leaks") == 0
    assert (
        spark.read.parquet(str(Path("leaks").absolute())).first().image_ids
        == "test_00000,train_00000"
    )


def test_ingestion_commands_share_one_ledger(run, awkward_dir, capsys):
    for command in (
        "quarantine",
        "stream drift",
        "append",
        "recompute",
        "compact content_metadata",
        "append",
    ):
        assert (
            run(
                f"{command} --out out",
                *([] if "compact" in command else ["--data", awkward_dir]),
            )
            == 0
        )
    assert capsys.readouterr().out.endswith("Appended 0 rows\n")


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("train --out out", "--data"),
        ("train --data mistyped --out out", "mistyped/images.parquet"),
        (
            "revalidate --archives inbox --split-sizes sizes.csv --out out",
            "image_metadata",
        ),
        ("export --out out", "image_metadata"),
        ("land --archives mistyped --checksums sums.csv --out out", "no archives"),
        ("decode --archives inbox --dataset elm --data data --out out", "no dataset"),
    ],
)
def test_error_message_identifies_missing_input(run, capsys, command, message):
    assert run(command) == 2
    assert message in capsys.readouterr().err
