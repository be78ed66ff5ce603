"""Run the end-to-end study for each delivered dataset: verify, build, validate, analyse, train and export.

Every step except model fitting runs once across all datasets, grouped by dataset.
"""

import functools
import itertools

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, xxhash64

from imagelens.jobs.baseline import (
    SEARCH_TABLE,
    export_metrics,
    get_selected_hyperparameters,
    store_evaluation,
)
from imagelens.jobs.build import (
    BY_DATASET,
    BuildResult,
    build_metadata,
    get_passed_datasets,
    store_review_tables,
)
from imagelens.jobs.landing import land_archives, get_landed_archives
from imagelens.jobs.reports import export_reports
from imagelens.modeling.features import labelled_examples
from imagelens.modeling.probes import PIXEL_MODEL, STATISTICS_MODEL, shortcut_ablation
from imagelens.modeling.selection import (
    ModelSelection,
    score_held_out,
    model_metrics,
    grid_search_table,
    select_model,
)
from imagelens.operators import classes, duplicates, outliers
from imagelens.plans.joins import lookup
from imagelens.plans.lineage import materialize, new_scratch_path
from imagelens.plans.parallelism import run_concurrently
from imagelens.sources.archive_folder import repartition_listing
from imagelens.sources.archives import read_images
from imagelens.sources.warehouse import Warehouse
from imagelens.spec import TOTAL

_DATASET_BATCH_SIZE = 8


def run_study(
    archives: DataFrame,
    checksums: DataFrame,
    split_sizes: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Run the study, writing to `warehouse` (which may be empty), and return each dataset's outcome and key metrics.

    A dataset can stop early with outcome `bad_checksum`, before any decoding, or `invalid`, if it fails validation.
    """
    spark = warehouse.spark
    landed = land_archives(archives, checksums, warehouse)
    datasets = (
        landed.dropna(subset="dataset")
        .groupBy("dataset")
        .agg(expr("bool_and(status = 'ok') AS verified"))
    )
    verified = _filter_by_datasets(
        repartition_listing(get_landed_archives(landed, warehouse)),
        datasets.filter("verified"),
    )

    build = build_metadata(verified, split_sizes, warehouse)
    valid_datasets = get_passed_datasets(warehouse)
    # Partition by hash, because a dataset name may not be a safe directory name.
    decoded = read_images(
        verified, _filter_by_datasets(build.inspected, valid_datasets)
    ).withColumn("dataset_hash", xxhash64("dataset"))
    images = warehouse.table("images").replace(decoded, ["dataset_hash"])
    _, *metrics_dfs = run_concurrently(
        spark,
        lambda: store_review_tables(build, valid_datasets, warehouse),
        lambda: _train_and_evaluate(images, valid_datasets, warehouse),
        lambda: _export_study_reports(images, valid_datasets, warehouse),
        lambda: _confirm_duplicates(build, images, valid_datasets, warehouse),
        lambda: _describe_intensities(
            _filter_by_datasets(build.metadata, valid_datasets), images, warehouse
        ),
    )

    summary = datasets.join(build.gate.select("dataset", "passed"), "dataset", "left")
    for metrics_df in metrics_dfs:
        summary = summary.join(metrics_df, "dataset", "left")
    return warehouse.table("study_summary").replace(
        summary.selectExpr(
            "dataset",
            "CASE WHEN NOT verified THEN 'bad_checksum' WHEN passed THEN 'complete' ELSE 'invalid' END AS outcome",
            "n_images",
            "pct_pneumonia",
            "if(passed, coalesce(n_cross_split_groups, 0), NULL) AS n_cross_split_groups",
            "if(passed, coalesce(n_unusual, 0), NULL) AS n_unusual",
            "contrast_d",
            "pixel_test_auc",
            "stats_test_auc",
        )
    )


def _filter_by_datasets(df: DataFrame, datasets: DataFrame) -> DataFrame:
    return lookup(df, datasets, BY_DATASET, "left_semi")


def _export_study_reports(
    images: DataFrame, valid_datasets: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Export the six reports, store the outlier exemplars, and return summary metrics per dataset."""
    reports = export_reports(warehouse, valid_datasets)
    outlier_images = materialize(reports["unusual_images"])
    warehouse.table("outlier_exemplars").replace(
        outliers.outlier_exemplars(outlier_images, images, BY_DATASET)
    )
    class_balance = (
        reports["split_summary"]
        .filter(f"split = '{TOTAL}'")
        .select("dataset", "pct_pneumonia")
    )
    contrast = reports["intensity_effect_size"].filter(
        f"split = '{TOTAL}' AND statistic = 'std_intensity'"
    )
    contrast_d = contrast.selectExpr("dataset", "cohens_d AS contrast_d")
    outlier_counts = outlier_images.groupBy("dataset").agg(
        expr("count(DISTINCT image_id) AS n_unusual")
    )
    return class_balance.join(contrast_d, "dataset", "left").join(
        outlier_counts, "dataset", "left"
    )


def _describe_intensities(
    metadata: DataFrame, images: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Store the intensity histograms and typical images, and return the image count per dataset."""
    warehouse.table("intensity_histogram").replace(
        classes.intensity_histogram(metadata, BY_DATASET)
    )
    warehouse.table("typical_images").replace(
        outliers.typical_images(metadata, images, BY_DATASET)
    )
    return metadata.groupBy("dataset").agg(expr("count(*) AS n_images"))


def _confirm_duplicates(
    build: BuildResult,
    images: DataFrame,
    valid_datasets: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Verify cross-split duplicate groups by comparing pixels, and return the group count per dataset."""
    groups = duplicates.filter_cross_split_groups(
        _filter_by_datasets(build.audit.duplicate_groups, valid_datasets)
    )
    confirmed = warehouse.table("verified_duplicates").replace(
        duplicates.verify_duplicates(images, groups, BY_DATASET)
    )
    return confirmed.groupBy("dataset").agg(expr("count(*) AS n_cross_split_groups"))


def _train_and_evaluate(
    images: DataFrame, valid_datasets: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Fit each dataset's pixel and statistics models, store their evaluation, and return their test AUCs."""
    grid_search, scores, ablation = _fit_all_datasets(images, valid_datasets)
    hyperparameters = materialize(get_selected_hyperparameters(grid_search, BY_DATASET))
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(SEARCH_TABLE).replace(grid_search),
        lambda: warehouse.table("shortcut_ablation").replace(ablation),
        lambda: store_evaluation(hyperparameters, scores, warehouse, BY_DATASET),
        lambda: export_metrics(
            model_metrics(hyperparameters, scores, BY_DATASET), warehouse, BY_DATASET
        ),
    )
    return ablation.groupBy("dataset").agg(
        expr(
            f"max(test_auc) FILTER (WHERE features = '{PIXEL_MODEL}') AS pixel_test_auc"
        ),
        expr(
            f"max(test_auc) FILTER (WHERE features = '{STATISTICS_MODEL}') AS stats_test_auc"
        ),
    )


def _fit_all_datasets(images: DataFrame, datasets: DataFrame) -> list[DataFrame]:
    """Fit every dataset and return the three `_build_model_tables` outputs, unioned across datasets.

    Datasets are processed in batches and their results written out, so list and query plan sizes stay bounded.
    """
    spark = images.sparkSession
    scratch_path = new_scratch_path(images.sparkSession, "models")
    names = (row.dataset for row in datasets.toLocalIterator())
    # Seed with empty tables (no model) so the outputs exist even when no dataset passed validation.
    batch_results = [_build_model_tables("", images, None)]
    schemas = [df.schema for df in batch_results[0]]
    while batch_results:
        for index, dfs in enumerate(zip(*batch_results, strict=True)):
            functools.reduce(DataFrame.unionByName, dfs).write.parquet(
                f"{scratch_path}/{index}", "append"
            )
        fit_tasks = (
            functools.partial(_fit_dataset, images, name)
            for name in itertools.islice(names, _DATASET_BATCH_SIZE)
        )
        batch_results = run_concurrently(spark, *fit_tasks)
    return [
        spark.read.schema(schema).parquet(f"{scratch_path}/{index}")
        for index, schema in enumerate(schemas)
    ]


def _fit_dataset(images: DataFrame, dataset: str) -> list[DataFrame]:
    name = lit(dataset)
    examples = labelled_examples(
        images.filter(
            (col("dataset_hash") == xxhash64(name)) & (col("dataset") == name)
        )
    )
    return _build_model_tables(dataset, examples, select_model(examples))


def _build_model_tables(
    dataset: str, examples: DataFrame, selection: ModelSelection | None
) -> list[DataFrame]:
    """Return a dataset's grid search, held-out score and ablation tables, each with a leading `dataset` column."""
    scores = score_held_out(examples, selection and selection.model)
    dfs = (
        grid_search_table(examples.sparkSession, selection),
        scores,
        shortcut_ablation(examples, selection, scores),
    )
    return [df.select(lit(dataset).alias("dataset"), "*") for df in dfs]
