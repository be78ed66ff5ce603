"""Exact ROC curves, AUC and threshold selection.

Scores are counted per distinct value and cumulative sums are computed over range slices. This keeps the
work distributed whether a classifier produces billions of distinct scores or a single constant score.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from imagelens.functions.identity import is_labelled
from imagelens.plans.ordering import running_totals, with_rank
from imagelens.spec import IMAGE_KEY

_INFINITY = "double('inf')"
_IS_FIRST_STEP = "fp + tp = negatives + positives"


def usable_scores(scores: DataFrame) -> DataFrame:
    """Return the finite scores of labelled images, deduplicated by model and image key."""
    finite_scores = scores.filter(is_labelled()).filter(f"abs(score) < {_INFINITY}")
    # Adding zero normalizes -0.0 to 0.0.
    return finite_scores.withColumn("score", col("score") + 0.0).dropDuplicates(
        ["model_name", *IMAGE_KEY]
    )


def roc_steps(
    scores: DataFrame, by: Sequence[str], with_corners: bool = False
) -> DataFrame:
    """Aggregate (`label`, `score`) rows into one row per group and distinct `score`.

    `negatives` and `positives` count the rows with that score, `fp` and `tp` count those at or above it,
    and `n_negative` and `n_positive` are the group totals. Plotting the curve requires `with_corners`,
    which adds `is_corner`: false for interior points whose incoming and outgoing steps are equal.
    """
    counts = scores.groupBy(*by, "score").agg(
        expr("count_if(label = 0) AS negatives"),
        expr("count_if(label = 1) AS positives"),
    )
    totals = running_totals(
        counts, by, [-col("score")], ["negatives", "positives"], with_corners
    )
    steps = totals.withColumnsRenamed(
        {
            "negatives_running": "fp",
            "positives_running": "tp",
            "negatives_total": "n_negative",
            "positives_total": "n_positive",
        }
    )
    if not with_corners:
        return steps
    return steps.selectExpr(
        "* EXCEPT (next)",
        f"{_IS_FIRST_STEP} OR NOT next <=> struct(negatives, positives) AS is_corner",
    )


def auc_aggregate() -> Column:
    """Return an aggregate that computes the exact AUC from a group's ROC steps, or null if a class is missing.

    AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties counting as half.
    Pair counts use decimals to avoid bigint overflow.
    """
    twice_u_statistic = "sum(cast(negatives AS decimal(19)) * (2 * tp - positives))"
    return expr(
        f"try_divide(double({twice_u_statistic}), 2D * sum(negatives) * sum(positives))"
    )


def roc_auc(steps: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the class counts and AUC for each group."""
    return steps.groupBy(*by).agg(
        expr("sum(negatives) AS n_negative"),
        expr("sum(positives) AS n_positive"),
        auc_aggregate().alias("roc_auc"),
    )


def curve_points(steps: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each curve's corners and its origin at an infinite threshold. Requires steps built `with_corners`."""
    corner = "named_struct('threshold', score, 'fp', fp, 'tp', tp)"
    origin = f"named_struct('threshold', {_INFINITY}, 'fp', 0L, 'tp', 0L)"
    points = steps.filter("is_corner").selectExpr(
        *by,
        "n_negative",
        "n_positive",
        f"inline(if({_IS_FIRST_STEP}, array({origin}, {corner}), array({corner})))",
    )
    return points.selectExpr(
        *by,
        "threshold",
        "fp",
        "tp",
        "try_divide(fp, n_negative) AS fpr",
        "try_divide(tp, n_positive) AS tpr",
    )


def roc_curve(steps: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the `curve_points`, numbered from 0 by descending threshold."""
    ranked = with_rank(curve_points(steps, by), by, [-col("threshold")], "place")
    return ranked.selectExpr(
        *by, "place - 1 AS point", "threshold", "fp", "tp", "fpr", "tpr"
    )


def youden_threshold(steps: DataFrame, by: Sequence[str]) -> DataFrame:
    """Find the threshold that maximizes Youden's J for each group that has both classes.

    Candidates are compared as exact fractions, and ties go to the highest threshold. The threshold is
    infinity when no score performs better than chance.
    """
    scaled_tpr = "cast(tp AS decimal(18)) * cast(n_negative AS decimal(18))"
    scaled_fpr = "cast(fp AS decimal(18)) * cast(n_positive AS decimal(18))"
    best_steps = (
        steps.filter("n_negative > 0 AND n_positive > 0")
        .groupBy(*by, "n_negative", "n_positive")
        .agg(
            expr(
                f"max(struct({scaled_tpr} - {scaled_fpr} AS lead, score, fp, tp)) AS best"
            )
        )
    )
    return best_steps.selectExpr(
        *by,
        f"if(best.lead > 0, best.score, {_INFINITY}) AS threshold",
        "if(best.lead > 0, best.tp / n_positive, 0) AS sensitivity",
        "if(best.lead > 0, (n_negative - best.fp) / n_negative, 1) AS specificity",
        "double(best.lead) / n_negative / n_positive AS youden_j",
    )
