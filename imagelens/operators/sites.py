"""Audits of how hospitals, devices and acquisition settings are associated with pixel statistics and labels."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, explode, expr, lit

from imagelens.functions.identity import is_labelled
from imagelens.operators.classes import effect_sizes, moment_aggregates
from imagelens.operators.outliers import is_unusual, robust_z_scores
from imagelens.operators.profile import (
    deduplicate_images,
    intensity_long,
    profile_standard_images,
)
from imagelens.plans.joins import lookup
from imagelens.plans.lineage import materialize
from imagelens.spec import BRIGHTNESS_AND_CONTRAST, STANDARD_PIXELS, STANDARD_SIDE

_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_AGE = "(year(study_date) - bigint(birth_year))"

# Maps each acquisition factor to the SQL expression for an image's level. Age is bucketed by decade.
_FACTORS = {
    "hospital": "hospital_id",
    "scanner": "scanner_model",
    "view": f"translate(trim(view_position), '{_LETTERS}', '{_LETTERS.upper()}')",
    "age": f"if({_AGE} >= 0, {_AGE} DIV 10, NULL)",
}


def device_artifact_audit(images: DataFrame, devices: DataFrame) -> DataFrame:
    """Count the blank, black-bordered and outlier standard images for each registered device."""
    profiles = profile_standard_images(
        images.withColumn("framed", expr(_has_black_border()))
    )
    scored = robust_z_scores(
        profiles, ["device_id", "framed", "frac_black", "frac_white"]
    )
    device_stats = scored.groupBy("device_id").agg(
        expr("count(*) AS n_images"),
        expr("count_if(std_intensity = 0) AS n_blank"),
        expr("count_if(std_intensity > 0 AND framed) AS n_bordered"),
        count_if(is_unusual()).alias("n_unusual"),
        expr("avg(frac_black) AS avg_frac_black"),
        expr("avg(frac_white) AS avg_frac_white"),
    )
    audit_df = devices.select("device_id", "hospital_id", "scanner_model").join(
        device_stats, "device_id", "left"
    )
    return audit_df.fillna(0, ["n_images", "n_blank", "n_bordered", "n_unusual"])


def acquisition_shortcuts(
    images: DataFrame, devices: DataFrame, patients: DataFrame
) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V between the label and each of hospital, scanner, view and age."""
    labelled = deduplicate_images(images.filter(is_labelled()))
    facts = labelled.select(
        "label", "hospital_id", "device_id", "patient_id", "study_date", "view_position"
    )
    facts = lookup(
        facts, patients.select("patient_id", "birth_year"), ["patient_id"], "left"
    )
    facts = lookup(
        facts, devices.select("device_id", "scanner_model"), ["device_id"], "left"
    )
    stack_args = ", ".join(
        f"'{factor}', string({level_expr})" for factor, level_expr in _FACTORS.items()
    )
    level_counts = materialize(
        facts.selectExpr(
            "label", f"stack({len(_FACTORS)}, {stack_args}) AS (factor, level)"
        )
        .filter("level != ''")
        .groupBy("factor", "level")
        .agg(expr("count(*) AS n"), expr("sum(label) AS positives"))
    )
    positive_rates = level_counts.groupBy("factor").agg(
        expr("sum(positives) / sum(n) AS rate")
    )
    # With a binary label, a level's two contingency table cells reduce to a single chi-square term.
    chi_square_term = (
        "try_divide(n * power(positives / n - rate, 2), rate * (1 - rate))"
    )
    all_factors = images.sparkSession.range(1).select(
        explode(lit(list(_FACTORS))).alias("factor")
    )
    factor_stats = (
        lookup(level_counts, positive_rates, ["factor"])
        .unionByName(all_factors, allowMissingColumns=True)
        .groupBy("factor")
        .agg(
            expr("coalesce(sum(n), 0) AS n_images"),
            expr("count(level) AS n_levels"),
            expr(f"if(count(level) > 1, sum({chi_square_term}), NULL) AS chi_square"),
        )
    )
    return factor_stats.withColumn(
        "cramers_v", expr("sqrt(try_divide(chi_square, n_images))")
    )


def hospital_effect_size(metadata: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Compute per-hospital class effect sizes for brightness and contrast, alongside the overall `pooled_d`.

    An effect that appears only in the pooled data is due to confounding by hospital rather than to the disease.
    """
    long_df = intensity_long(
        metadata, ["hospital_id", "label"], BRIGHTNESS_AND_CONTRAST
    )
    group_cols = ["statistic", "label"]
    moments = long_df.groupingSets(
        [[*group_cols, "hospital_id"], group_cols], *group_cols, "hospital_id"
    ).agg(expr("grouping(hospital_id) = 1 AS pooled"), *moment_aggregates())
    effects = materialize(effect_sizes(moments, ["pooled", "hospital_id", "statistic"]))
    pooled_effects = effects.filter("pooled").selectExpr(
        "statistic", "cohens_d AS pooled_d"
    )
    hospital_effects = lookup(
        effects.filter("hospital_id IS NOT NULL"), pooled_effects, ["statistic"]
    )
    return hospital_effects.join(hospitals, "hospital_id", "left").select(
        "hospital_id",
        "hospital_name",
        "statistic",
        "n_normal",
        "n_pneumonia",
        "diff",
        "cohens_d",
        "pooled_d",
    )


def _has_black_border() -> str:
    """Build a SQL predicate that checks whether the outermost rows and columns of a standard image are all 0."""
    side = STANDARD_SIDE
    row_checks = [
        f"substring(pixels, {start}, {side}) = X'{'00' * side}'" for start in (1, -side)
    ]
    # In row-major order, the last pixel of each row is adjacent to the first pixel of the next.
    column_checks = [
        f"substring(pixels, {end}, 2) = X'0000'"
        for end in range(side, STANDARD_PIXELS, side)
    ]
    return " AND ".join(row_checks + column_checks)
