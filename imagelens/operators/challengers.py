"""Champion/challenger comparison: test whether a difference in AUC is statistically significant.

AUCs computed on the same images are correlated, so comparing their separate intervals hides real differences. The
variance of the difference is derived from each image's placement value: the fraction of the opposite class it is
ranked correctly against (DeLong, DeLong and Clarke-Pearson, 1988). Placement values are computed from the ROC steps,
which avoids a pairwise join of images.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit

from imagelens.operators import roc
from imagelens.operators.evaluation import CURVE, MODEL, Z_95
from imagelens.plans.joins import lookup
from imagelens.plans.lineage import materialize
from imagelens.spec import IMAGE_KEY

_PLACEMENT = """if(label = 1,
    try_divide(n_negative - fp + negatives / 2, n_negative),
    try_divide(tp - positives / 2, n_positive)) AS placement"""


def select_champion(scores: DataFrame) -> str | None:
    """Return the name of the model with the highest val AUC, breaking ties by name, or None if none has a val AUC."""
    val_aucs = roc.roc_auc(
        roc.roc_steps(scores.filter("split = 'val'"), MODEL), MODEL
    ).dropna(subset="roc_auc")
    best = val_aucs.orderBy(desc("roc_auc"), *MODEL).first()
    return best.model_name if best else None


def auc_differences(scores: DataFrame, champion: str | None) -> DataFrame:
    """Compute challenger AUC minus champion AUC, with a 95% confidence interval, per challenger and split.

    `scores` is the output of `roc.usable_scores`. Both AUCs use only the images scored by both models, and are
    null if those images are missing a class. The interval is null unless each class has at least two images.
    The result is empty if `champion` is None.
    """
    scores = materialize(scores)
    champion_name = lit(champion).cast("string")
    champion_scores = scores.filter(col("model_name") == champion_name).selectExpr(
        *IMAGE_KEY, "score AS champion_score"
    )
    paired = materialize(
        scores.filter(col("model_name") != champion_name).join(
            champion_scores, list(IMAGE_KEY)
        )
    )
    image_key = [*CURVE, "split_index", "label"]
    curve_key = [*CURVE, "is_champion"]
    unpivoted = paired.selectExpr(
        *image_key,
        "stack(2, false, score, true, champion_score) AS (is_champion, score)",
    )
    placements = lookup(
        unpivoted, roc.roc_steps(unpivoted, curve_key), [*curve_key, "score"]
    ).selectExpr(*image_key, "is_champion", _PLACEMENT)
    paired_placements = placements.groupBy(*image_key).agg(
        expr("max(placement) FILTER (WHERE NOT is_champion) AS own"),
        expr("max(placement) FILTER (WHERE is_champion) AS theirs"),
    )
    variance_exprs = (
        f"try_divide(var_samp(own - theirs) FILTER (WHERE label = {label}), count_if(label = {label}))"
        for label in (0, 1)
    )
    comparisons = paired_placements.groupBy(*CURVE).agg(
        champion_name.alias("champion"),
        expr("count_if(label = 0) AS n_negative"),
        expr("count_if(label = 1) AS n_positive"),
        expr("avg(own) AS roc_auc"),
        expr("avg(theirs) AS champion_auc"),
        expr("avg(own - theirs) AS difference"),
        expr(f"sqrt({' + '.join(variance_exprs)}) AS standard_error"),
    )
    margin = Z_95 * col("standard_error")
    return comparisons.withColumns(
        {"ci_low": col("difference") - margin, "ci_high": col("difference") + margin}
    )
