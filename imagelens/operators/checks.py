"""Data quality checks. A FAIL blocks the dataset's export; a WARN only flags it for review."""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, size, when

from imagelens.functions.identity import is_labelled
from imagelens.functions.pixels import has_non_finite_pixels, has_standard_shape
from imagelens.operators.duplicates import duplicate_summary
from imagelens.operators.profile import METADATA_COLUMNS, REQUIRED_COLUMNS
from imagelens.spec import CLASS_NAMES, FORMAT_COLUMNS, STANDARD_DTYPE, STANDARD_WHITE

# Severity of each check, in report order.
CHECKS = {
    "split_counts": "FAIL",
    "label_values": "FAIL",
    "image_dimensions": "FAIL",
    "missing_or_invalid": "FAIL",
    "low_variance": "WARN",
    "exact_duplicates": "WARN",
}


class PrimaryKeyViolation(ValueError):
    """Raised when a table has duplicate or null primary keys."""


def key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the `key` values that are duplicated or contain a null, with their row count in `n_rows`."""
    key_counts = df.groupBy(*key).agg(expr("count(*) AS n_rows"))
    return key_counts.filter(
        " OR ".join(["n_rows > 1", *(f"{column} IS NULL" for column in key)])
    )


def require_primary_key(df: DataFrame, key: Sequence[str]) -> None:
    """Raise `PrimaryKeyViolation` unless `key` is unique and non-null."""
    violations = key_violations(df, key).orderBy(*key).take(3)
    if violations:
        raise PrimaryKeyViolation(
            f"({', '.join(key)}) must be unique and not null, but there is {violations}"
        )


def image_formats(images: DataFrame) -> DataFrame:
    """Aggregate raw images into the counts used by the checks, per file, split and format.

    Shapes and dtypes come from the raw rows so that a faulty metadata table cannot mask a malformed image.
    """
    group_cols = ["source_file", "split", *FORMAT_COLUMNS]
    # Only floats can be non-finite, so skip reading pixels for all other dtypes.
    is_float = col("dtype").eqNullSafe("float32")
    float_images = images.filter(is_float).withColumn(
        "non_finite", has_non_finite_pixels()
    )
    non_float_images = images.filter(~is_float).withColumn("non_finite", lit(False))
    row_counts = (
        float_images.unionByName(non_float_images)
        .groupBy(*group_cols, "split_index", "non_finite")
        .count()
    )
    return row_counts.groupBy(*group_cols).agg(
        expr("count(*) AS n_images"),
        expr("sum(count - 1) AS n_repeats"),
        expr(f"count_if(NOT dtype <=> '{STANDARD_DTYPE}') AS n_wrong_dtype"),
        expr("count_if(non_finite) AS n_non_finite"),
    )


def check_split_counts(
    metadata: DataFrame, split_sizes: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Check each split's image count against its published size. Missing and unexpected splits also fail."""
    key = [*by, "split"]
    actual = metadata.selectExpr(
        *key, "1L AS n_images", "bigint(NULL) AS expected_images"
    )
    expected = split_sizes.selectExpr(*key, "0L AS n_images", "expected_images")
    sizes = (
        actual.unionByName(expected)
        .groupBy(*key)
        .agg(
            expr("sum(n_images) AS n_images"),
            expr("sum(expected_images) AS expected_images"),
        )
    )
    return _with_status(sizes, "n_images > 0 AND n_images <=> expected_images")


def check_labels(metadata: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Check that each split contains every class and has no invalid labels."""
    labels = metadata.groupBy(*by, "split").agg(
        expr("count(*) AS n_images"),
        count_if(~is_labelled()).alias("n_invalid"),
        expr("sort_array(collect_set(label)) AS observed_labels"),
    )
    labels = labels.withColumn(
        "missing_class", size("observed_labels") < len(CLASS_NAMES)
    )
    return _with_status(labels, "n_invalid = 0 AND NOT missing_class")


def check_dimensions(formats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count images per file, split and shape. Only the standard shape passes."""
    grouped = formats.groupBy(
        *by, "source_file", "split", "height", "width", "channels"
    )
    shape_counts = grouped.agg(expr("sum(n_images) AS n_images"))
    return shape_counts.withColumn(
        "status", when(has_standard_shape(), "PASS").otherwise("FAIL")
    )


def check_missing_invalid(
    metadata: DataFrame, formats: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count violations per rule for missing, duplicate, non-finite, out-of-range or wrongly typed values.

    NaN is treated as null, and columns missing from the metadata are treated as all-null.
    """
    missing_cols = [
        column for column in METADATA_COLUMNS if column not in metadata.columns
    ]
    metadata = metadata.selectExpr(
        "*", *(f"double(NULL) AS {column}" for column in missing_cols)
    )
    dtypes = dict(metadata.dtypes)
    statistics = ("mean_intensity", "std_intensity", "min_intensity", "max_intensity")
    image_rules = {
        **{
            f"null:{column}": (
                f"nanvl({column}, NULL) IS NULL"
                if dtypes[column] == "double"
                else f"{column} IS NULL"
            )
            for column in METADATA_COLUMNS
        },
        "non_finite_statistics": " OR ".join(
            f"(abs(double({statistic})) < double('inf')) IS NOT TRUE"
            for statistic in statistics
        ),
        "out_of_range": f"min_intensity < 0 OR max_intensity > {STANDARD_WHITE}",
        "order": "(mean_intensity BETWEEN min_intensity AND max_intensity) IS NOT TRUE",
        "negative_std": "std_intensity < 0",
    }
    metadata_aggs = {
        "missing_columns": f"{len(set(missing_cols) & set(REQUIRED_COLUMNS))}L",
        **{rule: f"count_if({predicate})" for rule, predicate in image_rules.items()},
    }
    format_aggs = {
        "duplicate_ids": "coalesce(sum(n_repeats), 0)",
        "dtype": "coalesce(sum(n_wrong_dtype), 0)",
        "non_finite_pixels": "coalesce(sum(n_non_finite), 0)",
    }
    violations = _count_rule_violations(metadata, by, metadata_aggs).unionByName(
        _count_rule_violations(formats, by, format_aggs)
    )
    return _with_status(violations, "n_violations = 0")


def validation_results(
    metadata: DataFrame,
    formats: DataFrame,
    split_sizes: DataFrame,
    low_variance: DataFrame,
    duplicate_groups: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per check with its report position, status, problem count and detail message."""
    n_failed_expr = "count_if(status = 'FAIL')"
    check_specs = {
        "split_counts": (
            check_split_counts(metadata, split_sizes, by),
            n_failed_expr,
            _concat_distinct_notes(
                "format_string('%s has %d of %s', split, n_images, coalesce(string(expected_images), 'none'))"
            ),
        ),
        "label_values": (
            check_labels(metadata, by),
            n_failed_expr,
            _concat_distinct_notes(
                "format_string('%s has labels %s with %d invalid', split, string(observed_labels), n_invalid)"
            ),
        ),
        "image_dimensions": (
            check_dimensions(formats, by),
            "sum(if(status = 'FAIL', n_images, 0))",
            _concat_distinct_notes(
                "format_string('%s shape %dx%dx%d', if(status = 'FAIL', 'odd', 'standard'), height, width, channels)"
            ),
        ),
        "missing_or_invalid": (
            check_missing_invalid(metadata, formats, by).filter("status = 'FAIL'"),
            "count(*)",
            _concat_distinct_notes(
                "format_string('%s broken %d times', rule, n_violations)"
            ),
        ),
        "low_variance": (
            low_variance,
            "count(*)",
            """if(count(*) = 0, NULL, format_string('contrast is under the fence of %.2f in %d images, down to %.2f',
                min(threshold), count(*), min(std_intensity)))""",
        ),
        "exact_duplicates": (
            duplicate_summary(duplicate_groups, by).filter("n_groups > 0"),
            "sum(n_groups)",
            _concat_distinct_notes(
                """format_string('%d pictures occur %d times in all, %d across splits and %d under several labels',
                    n_groups, n_images, n_cross_split, n_label_conflicts)"""
            ),
        ),
    }
    # Start with a row for every group and check, so that checks with no findings still appear in the output.
    stack_args = ", ".join(
        f"{position}, '{check}', '{level}'"
        for position, (check, level) in enumerate(CHECKS.items(), 1)
    )
    dfs = [
        metadata.groupBy(*by)
        .count()
        .selectExpr(
            *by, f"stack({len(CHECKS)}, {stack_args}) AS (position, check, level)"
        )
    ]
    for check, (df, count_expr, detail_expr) in check_specs.items():
        summary = df.groupBy(*by).agg(
            expr(f"{count_expr} AS n_problems"), expr(f"{detail_expr} AS detail")
        )
        dfs.append(summary.withColumn("check", lit(check)))
    combined = functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    results = combined.groupBy(*by, "check").agg(
        *(
            F.max(column).alias(column)
            for column in ("position", "level", "n_problems", "detail")
        )
    )
    return results.filter("position IS NOT NULL").selectExpr(
        *by,
        "position",
        "check",
        "if(n_problems > 0, level, 'PASS') AS status",
        "coalesce(n_problems, 0) AS n_problems",
        "coalesce(nullif(detail, ''), 'nothing found') AS detail",
    )


def validation_gate(discovered_splits: DataFrame, results: DataFrame) -> DataFrame:
    """Determine whether each dataset from `discover_splits` can be exported.

    A dataset passes if it has images, all its archives load, and none of its `validation_results` is a FAIL.
    """
    dataset_counts = discovered_splits.groupBy("dataset").agg(
        expr("count_if(NOT loadable) AS n_rejected"),
        expr("coalesce(sum(n_images), 0) AS n_images"),
    )
    statuses = results.groupBy("dataset").agg(
        *(
            expr(f"max(status) FILTER (WHERE check = '{check}') AS {check}")
            for check in CHECKS
        )
    )
    pass_condition = (
        f"n_images > 0 AND n_rejected = 0 AND 'FAIL' NOT IN ({', '.join(CHECKS)})"
    )
    return dataset_counts.join(statuses, "dataset", "left").withColumn(
        "passed", expr(f"({pass_condition}) IS TRUE")
    )


def _with_status(df: DataFrame, pass_condition: str) -> DataFrame:
    return df.withColumn("status", expr(f"if({pass_condition}, 'PASS', 'FAIL')"))


def _count_rule_violations(
    df: DataFrame, by: Sequence[str], count_exprs: dict[str, str]
) -> DataFrame:
    entries = ", ".join(
        f"'{rule}', {count_expr}" for rule, count_expr in count_exprs.items()
    )
    violation_counts = df.groupBy(*by).agg(expr(f"map({entries}) AS violations"))
    return violation_counts.selectExpr(
        *by, "explode(violations) AS (rule, n_violations)"
    )


def _concat_distinct_notes(note_expr: str) -> str:
    """Build a SQL aggregate expression that concatenates the sorted, distinct values of `note_expr`."""
    return f"array_join(sort_array(collect_set({note_expr})), '; ')"
