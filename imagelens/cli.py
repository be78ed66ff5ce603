"""Audit, analyse and model labelled chest X-ray collections.

Commands exit with 1 if a data check fails, and with 2 on a usage or input error.
"""

import argparse
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from imagelens.jobs import (
    baseline,
    build,
    intake,
    landing,
    reports,
    safe_training,
    study,
    validation,
)
from imagelens.jobs.ledger import StoredLedger
from imagelens.queries.catalog import all_queries
from imagelens.session import build_session
from imagelens.sources import files
from imagelens.sources.archive_folder import list_archives
from imagelens.sources.archives import read_images
from imagelens.sources.dicom import read_dicom
from imagelens.sources.tables import (
    COLLECTION_DATASET,
    SCHEMAS,
    create_literal_df,
    read_table_at,
    table_path,
)
from imagelens.sources.warehouse import Warehouse
from imagelens.streaming import ingest, monitors, scoring
from imagelens.streaming.runner import CheckpointMismatch, read_arrivals

_SHOW_MAX_ROWS = 40
_SHOW_TRUNCATE_CHARS = 160

_STREAMS = {
    "ingest": (ingest.ingest_arrivals, []),
    "ledger": (ingest.maintain_ledger, ["image_ledger"]),
    "drift": (monitors.track_weekly_drift, []),
    "duplicates": (monitors.alert_on_duplicates, ["images"]),
    "unusual": (monitors.flag_unusual_arrivals, ["images"]),
    "scores": (scoring.score_arrivals, ["images"]),
}

_ARGUMENTS = {
    "--out": {
        "required": True,
        "help": "the warehouse: a folder for tables, reports and stream state",
    },
    "--data": {"help": "a folder of input tables, each as <name>.parquet"},
    "--archives": {
        "help": "a folder of <dataset>/<file>.npz, in place of the table archive_files"
    },
    "--checksums": {"help": "a CSV or Parquet file in place of the table checksums"},
    "--split-sizes": {
        "help": "a CSV or Parquet file in place of the table split_sizes"
    },
    "--arrivals": {"help": "a folder of Parquet files in place of the table arrivals"},
    "--dataset": {
        "default": COLLECTION_DATASET,
        "help": "the dataset to work on (default: %(default)s)",
    },
    "--stored": {
        "action": "store_true",
        "help": "judge the stored metadata instead of profiling the images again",
    },
    "--save": {"help": "a new folder that gets the whole result as Parquet"},
    "--key-file": {
        "required": True,
        "help": "a file with the secret from which pseudonyms are derived",
    },
    "statement": {"help": "a Spark SQL query, or the path of a .sql file"},
    "stream": {"choices": list(_STREAMS)},
    "query": {
        "choices": sorted(all_queries()),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "folder": {"help": "the folder to read"},
    "table": {"help": "the name of a stored table"},
}


@dataclass(frozen=True)
class _RunContext:
    """Holds the Spark session and resolves inputs and outputs from the CLI arguments."""

    spark: SparkSession
    arguments: argparse.Namespace

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.arguments.out)

    @property
    def data_dir(self) -> str:
        if not self.arguments.data:
            raise FileNotFoundError(
                "This command needs --data for the inputs that are not given by name"
            )
        return files.as_uri(self.arguments.data)

    def path(self, name: str) -> str:
        override_path = getattr(self.arguments, name, None)
        return (
            files.as_uri(override_path)
            if override_path
            else table_path(self.data_dir, name)
        )

    def table(self, name: str) -> DataFrame:
        path = self.path(name)
        # A feed that has no history yet starts with an empty ledger.
        if name == "image_ledger" and not (
            files.is_file(path) or files.list_folder(path)
        ):
            return create_literal_df(self.spark, [], SCHEMAS[name])
        return read_table_at(self.spark, path, name)

    def archives(self) -> DataFrame:
        folder = self.arguments.archives
        if folder and not files.list_folder(folder):
            raise FileNotFoundError(f"There are no archives in {folder}")
        return (
            list_archives(self.spark, folder) if folder else self.table("archive_files")
        )


def _show(df: DataFrame) -> None:
    df.show(_SHOW_MAX_ROWS, _SHOW_TRUNCATE_CHARS)


def _get_exit_code(df: DataFrame, failure_condition: str) -> int:
    _show(df)
    return int(not df.filter(failure_condition).isEmpty())


def _show_or_save(run: _RunContext, df: DataFrame) -> None:
    if run.arguments.save:
        df.write.parquet(files.as_uri(run.arguments.save))
    else:
        _show(df)


def _land(run: _RunContext) -> int:
    """Land archives matching the published MD5 in <out>/archives/data and store all results. Fails on a mismatch."""
    checksum_results = landing.land_archives(
        run.archives(), run.table("checksums"), run.warehouse
    )
    return _get_exit_code(
        checksum_results.orderBy("status", "source_file"), "status = 'mismatch'"
    )


def _build(run: _RunContext) -> int:
    """Build and validate archive metadata, and export the datasets that pass. Fails if any dataset fails."""
    build_result = build.build_and_export(
        run.archives(), run.table("split_sizes"), run.warehouse
    )
    return _get_exit_code(build_result.gate.orderBy("dataset"), "NOT passed")


def _study(run: _RunContext) -> int:
    """Run the full study on each dataset. Fails unless all of them complete."""
    summary = study.run_study(
        run.archives(), run.table("checksums"), run.table("split_sizes"), run.warehouse
    )
    return _get_exit_code(summary.orderBy("dataset"), "outcome != 'complete'")


def _decode(run: _RunContext) -> int:
    """Decode one dataset's archives into the new table <data>/images.parquet. Fails if any is rejected."""
    archives = run.archives()
    archives = archives.filter(archives.dataset == run.arguments.dataset)
    inspected = build.inspect_and_record_rejections(archives, run.warehouse)
    if inspected.isEmpty():
        raise FileNotFoundError(f"There is no dataset named {run.arguments.dataset}")
    read_images(archives, inspected).write.parquet(run.path("images"))
    return _get_exit_code(run.warehouse.table(build.REJECTED_TABLE).read(), "true")


def _validate(run: _RunContext) -> int:
    """Store metadata for the images table and run the six checks. Fails on FAIL, but not on WARN."""
    split_sizes = run.table("split_sizes")
    split_sizes = split_sizes.filter(split_sizes.dataset == run.arguments.dataset)
    results = validation.validate_collection(
        run.table("images"), split_sizes, run.warehouse, run.arguments.stored
    )
    return _get_exit_code(results, "status = 'FAIL'")


def _revalidate(run: _RunContext) -> int:
    """Revalidate each dataset in a built warehouse from its stored metadata. Fails on FAIL, but not on WARN."""
    return _get_exit_code(
        build.revalidate(run.archives(), run.table("split_sizes"), run.warehouse),
        "status = 'FAIL'",
    )


def _export(run: _RunContext) -> None:
    """Export the six CSV reports from the stored tables, and print their paths."""
    warehouse = run.warehouse
    from_archives = (
        "dataset" in warehouse.table(validation.METADATA_TABLE).read().columns
    )
    for name in reports.export_reports(
        warehouse, build.get_passed_datasets(warehouse) if from_archives else None
    ):
        print(warehouse.report(name).path)


def _train(run: _RunContext) -> int:
    """Select the baseline on val and evaluate it once on test. Fails if train or val is missing a class."""
    metrics = baseline.train_baseline(run.table("images"), run.warehouse)
    _show(run.warehouse.table(baseline.SEARCH_TABLE).read().orderBy("C"))
    _show(metrics)
    print(run.warehouse.report(baseline.METRICS_REPORT).path)
    return int(metrics.isEmpty())


def _evaluate(run: _RunContext) -> int:
    """Score val and test with the model saved by train, and store its evaluation. Fails without a model."""
    comparison = baseline.evaluate_stored_model(run.table("images"), run.warehouse)
    _show(comparison.orderBy("scenario"))
    return int(comparison.isEmpty())


def _train_leakage_safe(run: _RunContext) -> int:
    """Retrain with patient-level splits and held-out hospitals. Fails if no external image could be evaluated."""
    safe_training.train_leakage_safe_model(
        run.table("images"), run.table("hospitals"), run.warehouse
    )
    metrics = run.warehouse.table(safe_training.METRICS_TABLE).read()
    _show(metrics.orderBy(metrics.n.desc(), "new_split", "hospital"))
    return int(metrics.filter("new_split = 'external'").isEmpty())


def _sql(run: _RunContext) -> None:
    """Run SQL over the stored tables."""
    _show_or_save(run, reports.run_sql(run.warehouse, run.arguments.statement))


def _query(run: _RunContext) -> None:
    """Run a predefined query over the input tables."""
    _show_or_save(run, all_queries()[run.arguments.query](run.spark, run.data_dir))


def _quarantine(run: _RunContext) -> None:
    """Validate arrivals and route them to the accepted or quarantine table."""
    _show(
        intake.quarantine_arrivals(run.table("arrivals"), run.warehouse)
        .groupBy("errors")
        .count()
    )


def _append(run: _RunContext) -> None:
    """Append metadata for incoming images not yet marked as processed in the ledger, then update the ledger."""
    ledger = StoredLedger(run.warehouse, run.table("image_ledger"))
    appended = intake.process_arrivals(run.table("arrivals"), ledger, run.warehouse)
    print(f"Appended {appended.count()} rows")


def _recompute(run: _RunContext) -> None:
    """Recompute metadata for ledger entries processed by an older code version."""
    ledger = StoredLedger(run.warehouse, run.table("image_ledger"))
    _show(
        intake.recompute_stale_metadata(ledger, run.table("images"), run.warehouse)
        .groupBy("recomputed")
        .count()
    )


def _stream(run: _RunContext) -> None:
    """Process new arrivals since this stream's last run, then stop."""
    job, table_names = _STREAMS[run.arguments.stream]
    _show(
        job(
            read_arrivals(run.spark, run.path("arrivals")),
            *map(run.table, table_names),
            run.warehouse,
        )
    )


def _dicom(run: _RunContext) -> None:
    """Decode a folder of DICOM files into the dicom_images table."""
    raw_files = run.spark.read.load(
        files.as_uri(run.arguments.folder), "binaryFile", recursiveFileLookup=True
    )
    decoded = read_dicom(
        raw_files.selectExpr("path AS source_uri", "content"),
        files.read_file(run.arguments.key_file),
    )
    _show(run.warehouse.table("dicom_images").replace(decoded).groupBy("error").count())


def _compact(run: _RunContext) -> None:
    """Compact a stored table by merging the small files left by repeated appends."""
    run.warehouse.table(run.arguments.table).compact()


_COMMANDS: dict[str, tuple[Callable[[_RunContext], int | None], list[str]]] = {
    "land": (_land, ["--data", "--archives", "--checksums", "--out"]),
    "build": (_build, ["--data", "--archives", "--split-sizes", "--out"]),
    "study": (
        _study,
        ["--data", "--archives", "--checksums", "--split-sizes", "--out"],
    ),
    "decode": (_decode, ["--data", "--archives", "--dataset", "--out"]),
    "validate": (
        _validate,
        ["--data", "--split-sizes", "--dataset", "--stored", "--out"],
    ),
    "revalidate": (_revalidate, ["--data", "--archives", "--split-sizes", "--out"]),
    "export": (_export, ["--out"]),
    "train": (_train, ["--data", "--out"]),
    "evaluate": (_evaluate, ["--data", "--out"]),
    "train-safely": (_train_leakage_safe, ["--data", "--out"]),
    "sql": (_sql, ["statement", "--out", "--save"]),
    "query": (_query, ["query", "--data", "--save"]),
    "quarantine": (_quarantine, ["--data", "--arrivals", "--out"]),
    "append": (_append, ["--data", "--arrivals", "--out"]),
    "recompute": (_recompute, ["--data", "--out"]),
    "stream": (_stream, ["stream", "--data", "--arrivals", "--out"]),
    "dicom": (_dicom, ["folder", "--key-file", "--out"]),
    "compact": (_compact, ["table", "--out"]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = argparse.ArgumentParser("imagelens", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    args = parser.parse_args(argv)
    handler, _ = _COMMANDS[args.command]
    try:
        return handler(_RunContext(build_session(), args)) or 0
    except (FileNotFoundError, AnalysisException, CheckpointMismatch) as error:
        print(f"{parser.prog} {args.command}: {error}", file=sys.stderr)
        return 2
