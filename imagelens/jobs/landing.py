"""Ingest delivered archives into the data folder after verifying their published MD5 checksums."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from imagelens.plans.joins import lookup
from imagelens.plans.lineage import materialize
from imagelens.sources.archive_folder import (
    with_archive_checksums,
    list_archives,
    move_archives,
    archive_path,
    write_archives,
)
from imagelens.sources.warehouse import Warehouse

LANDING_TABLE = "archive_landing"


def verify_checksums(archives: DataFrame, checksums: DataFrame) -> DataFrame:
    """Return the status of each delivered or listed file: ok, mismatch, missing or unexpected.

    A file is ok if it matches any of the checksums listed for it.
    """
    expected = checksums.filter("expected_md5 IS NOT NULL").selectExpr(
        "source_file", "lower(expected_md5) AS actual_md5"
    )
    published = expected.distinct().withColumn("listed", lit(True))
    files = (
        with_archive_checksums(archives)
        .join(published, ["source_file", "actual_md5"], "full")
        .groupBy("source_file")
        .agg(
            expr(
                "max(struct(dataset, actual_md5, n_bytes, listed)) FILTER (WHERE n_bytes IS NOT NULL) AS came"
            ),
            expr("bool_or(listed) AS listed"),
        )
    )
    status = """CASE WHEN came IS NULL THEN 'missing' WHEN came.listed THEN 'ok'
        WHEN listed THEN 'mismatch' ELSE 'unexpected' END"""
    return files.selectExpr(
        "came.dataset",
        "source_file",
        f"{status} AS status",
        "came.actual_md5",
        "came.n_bytes",
    )


def data_folder(warehouse: Warehouse) -> str:
    """Return the path of the folder that stores verified archives."""
    return warehouse.archive_folder("data")


def get_landed_archives(checksum_results: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return (dataset, source_file, actual_md5, path) for each verified archive, with its path in `data_folder`."""
    verified = checksum_results.filter("status = 'ok'").select(
        "dataset", "source_file", "actual_md5"
    )
    return materialize(
        verified.withColumn("path", archive_path(data_folder(warehouse)))
    )


def land_archives(
    archives: DataFrame, checksums: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Sync `data_folder` to exactly the verified archives, then store and return the `verify_checksums` results.

    Existing files with the correct checksum are left in place. Any other file in the folder is quarantined
    under `set_aside` for inspection. New files are written under `staging` and moved in when complete,
    so an interrupted run is safe to retry.
    """
    folder = data_folder(warehouse)
    checksum_results = materialize(verify_checksums(archives, checksums))
    verified = get_landed_archives(checksum_results, warehouse)
    join_keys = ["path", "actual_md5"]
    existing = materialize(
        with_archive_checksums(list_archives(archives.sparkSession, folder))
    ).select(*join_keys)
    move_archives(
        existing.join(verified, join_keys, "left_anti"),
        folder,
        warehouse.archive_folder(f"set_aside/{uuid.uuid4().hex}"),
    )
    missing_keys = verified.join(existing, join_keys, "left_anti").select(
        "dataset", "source_file"
    )
    to_write = lookup(
        archives,
        missing_keys,
        missing_keys.columns,
        "left_semi",
        wide="path" not in archives.columns,
    )
    write_archives(to_write, folder, warehouse.archive_folder("staging"))
    return warehouse.table(LANDING_TABLE).replace(checksum_results)
