"""Export CSV reports and run ad hoc SQL without modifying the stored tables."""

import functools
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from imagelens.jobs.validation import DUPLICATES_TABLE, METADATA_TABLE, RESULTS_TABLE
from imagelens.operators import classes
from imagelens.operators.duplicates import sort_by_group_size
from imagelens.operators.outliers import unusual_images
from imagelens.operators.profile import is_standard_profile
from imagelens.plans.joins import lookup
from imagelens.plans.parallelism import run_concurrently
from imagelens.sources import files
from imagelens.sources.warehouse import Warehouse

# Matches a trailing semicolon followed only by whitespace and line comments.
_SQL_TERMINATOR_PATTERN = re.compile(r";(?:\s|--[^\n']*$)*\Z", re.MULTILINE)


def export_reports(
    warehouse: Warehouse, datasets: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Overwrite the six CSV reports and return their DataFrames, keyed by report name.

    For tables built from archives, `datasets` selects the datasets to include, and results are grouped by dataset.
    """
    group_cols = [] if datasets is None else ["dataset"]

    def read_table(name: str) -> DataFrame:
        table = warehouse.table(name).read()
        return lookup(table, datasets, group_cols, "left_semi") if group_cols else table

    metadata = read_table(METADATA_TABLE)
    standard_profiles = metadata.filter(is_standard_profile())
    builders: dict[str, Callable[[], DataFrame]] = {
        "validation_results": lambda: read_table(RESULTS_TABLE)
        .orderBy(*group_cols, "position")
        .drop("position", "n_problems"),
        "duplicate_images": lambda: sort_by_group_size(
            read_table(DUPLICATES_TABLE), group_cols
        ),
        "split_summary": lambda: classes.split_summary(metadata, group_cols),
        "intensity_by_class": lambda: classes.intensity_by_class(
            standard_profiles, group_cols
        ),
        "intensity_effect_size": lambda: classes.intensity_effect_size(
            standard_profiles, group_cols
        ),
        "unusual_images": lambda: unusual_images(standard_profiles, group_cols).orderBy(
            *group_cols, "reason", "rank_in_reason"
        ),
    }

    def export_report(name: str) -> DataFrame:
        report_df = builders[name]()
        warehouse.report(name).replace(report_df)
        return report_df

    exported = run_concurrently(
        warehouse.spark, *(functools.partial(export_report, name) for name in builders)
    )
    return dict(zip(builders, exported, strict=True))


def build_report_inventory(warehouse: Warehouse, names: Sequence[str]) -> DataFrame:
    """Return each report's header line and row count, read from its CSV files."""

    def summarize_report(name: str) -> DataFrame:
        report = warehouse.report(name)
        first_part_file = min(
            file for file in files.list_folder(report.path) if file.endswith(".csv")
        )
        header = files.read_first_line(f"{report.path}/{first_part_file}")
        return report.read().select(
            lit(name).alias("report"),
            lit(header).alias("header"),
            expr("count(*) AS n_rows"),
        )

    return functools.reduce(DataFrame.unionByName, map(summarize_report, names))


def run_sql(warehouse: Warehouse, query: str) -> DataFrame:
    """Run a Spark SQL query, given as text or a `.sql` file path, with each stored table registered as a temp view."""
    if query.endswith(".sql") and files.is_file(query):
        query = files.read_file(query).decode("utf-8-sig")
    for name in warehouse.table_names():
        warehouse.table(name).read().createOrReplaceTempView(name)
    # Only queries parse inside parentheses, so write statements are rejected.
    return warehouse.spark.sql(f"({_SQL_TERMINATOR_PATTERN.sub('', query)}\n)")
