"""Hold-out metrics of scored rows: confusion counts, F1, ROC AUC, model choice."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.operators.ranking import ordered_prefix

# The approximate ROC AUC uses up to 2^AUC_STEPS - 1 thresholds.
AUC_STEPS = 10


def usable_scores(scored: DataFrame, label: str = "label", prob: str = "probability") -> DataFrame:
    """Identical repeated rows once; rows without a label or a probability left out."""
    return scored.distinct().where(F.col(label).isNotNull() & F.col(prob).isNotNull())


def confusion(scored: DataFrame, group: Sequence[str], label: str = "label",
              prob: str = "probability", threshold: float = 0.5) -> DataFrame:
    """tp, fp, tn, fn per group with class 1 positive and prediction = prob >= threshold."""
    pred = F.col(prob) >= threshold
    pos = F.col(label) == 1
    return scored.groupBy(*group).agg(
        F.count_if(pred & pos).cast("bigint").alias("tp"),
        F.count_if(pred & ~pos).cast("bigint").alias("fp"),
        F.count_if(~pred & ~pos).cast("bigint").alias("tn"),
        F.count_if(~pred & pos).cast("bigint").alias("fn"))


def rates(counts: DataFrame) -> DataFrame:
    """accuracy, precision, recall and f1 from confusion counts; a zero denominator gives 0."""
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))
    n = tp + fp + tn + fn
    precision = F.when(tp + fp > 0, tp / (tp + fp)).otherwise(F.lit(0.0))
    recall = F.when(tp + fn > 0, tp / (tp + fn)).otherwise(F.lit(0.0))
    out = counts.select("*", F.when(n > 0, (tp + tn) / n).otherwise(F.lit(0.0)).alias("accuracy"),
                        precision.alias("precision"), recall.alias("recall"))
    p, r = F.col("precision"), F.col("recall")
    return out.withColumn("f1", F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0)))


def classification_metrics(scored: DataFrame, group: Sequence[str], label: str = "label",
                           prob: str = "probability", threshold: float = 0.5) -> DataFrame:
    return rates(confusion(scored, group, label, prob, threshold))


def roc_auc(scored: DataFrame, group: Sequence[str], label: str = "label",
            prob: str = "probability") -> DataFrame:
    """Exact Mann-Whitney ROC AUC per group, ties counted as half.

    Rows are reduced to (group, probability, positives, negatives); the
    negatives ranked below each probability come from the distributed
    ordered prefix, so no group is sorted inside one task.
    """
    group = list(group)
    by_score = scored.groupBy(*group, prob).agg(
        F.count_if(F.col(label) == 1).cast("double").alias("_pos"),
        F.count_if(F.col(label) == 0).cast("double").alias("_neg"))
    ranked = ordered_prefix(by_score, group, [prob], ["_neg"], index_col="_i")
    return ranked.groupBy(*group).agg(
        F.sum("_pos").cast("bigint").alias("positives"),
        F.sum("_neg").cast("bigint").alias("negatives"),
        F.sum(F.col("_pos") * (F.col("cum__neg") + 0.5 * F.col("_neg"))).alias("_wins")
    ).select(*group, "positives", "negatives",
             F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                    F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives")))
             .alias("roc_auc"))


def approx_roc_auc(scored: DataFrame, group: Sequence[str], label: str = "label",
                   prob: str = "probability", steps: int = AUC_STEPS) -> DataFrame:
    """ROC AUC from at most 2^steps - 1 thresholds per group, quantiles of the scores of class 0.

    Pairs inside one bin count as ties. A bin holds about 1 of 2^steps negatives
    besides those of one tied score, so the error stays small however
    the scores are spread. Memory and the window below are bounded by the bins
    of each group whatever the data size.
    """
    group = list(group)
    marks = [i / 2 ** steps for i in range(1, 2 ** steps)]
    cuts = scored.groupBy(*group).agg(F.percentile_approx(
        F.when(F.col(label) == 0, F.col(prob)), marks, 100_000).alias("_cuts"))
    same = [F.col(f"s.{g}").eqNullSafe(F.col(f"c.{g}")) for g in group]
    scored = scored.alias("s").join(cuts.alias("c"), same).select("s.*", "c._cuts")
    halves = F.array(*[F.lit(2 ** i) for i in reversed(range(steps))])
    # Binary search: twice the number of cuts below the score, and one more for a score that equals a cut.
    below = F.aggregate(halves, F.lit(0), lambda at, step: F.when(
        F.get("_cuts", at + step - 1) < F.col(prob), at + step).otherwise(at))
    b = below * 2 + F.coalesce((F.get("_cuts", below) == F.col(prob)).cast("int"), F.lit(0))
    per_bin = scored.groupBy(*group, b.alias("_bin")).agg(
        F.count_if(F.col(label) == 1).cast("double").alias("_pos"),
        F.count_if(F.col(label) == 0).cast("double").alias("_neg"))
    below = F.coalesce(F.sum("_neg").over(Window.partitionBy(*group).orderBy("_bin")
                                          .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    return per_bin.select("*", below.alias("_below")).groupBy(*group).agg(
        F.sum("_pos").cast("bigint").alias("positives"),
        F.sum("_neg").cast("bigint").alias("negatives"),
        F.sum(F.col("_pos") * (F.col("_below") + 0.5 * F.col("_neg"))).alias("_wins")
    ).select(*group, "positives", "negatives",
             F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                    F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives")))
             .alias("roc_auc"))


def model_comparison(scored: DataFrame, group: Sequence[str], label: str = "label",
                     prob: str = "probability", threshold: float = 0.5) -> DataFrame:
    """n_rows, accuracy, precision, recall, f1 and roc_auc per group."""
    group = list(group)
    m = classification_metrics(scored, group, label, prob, threshold)
    auc = roc_auc(scored, group, label, prob)
    return m.join(auc.select(*group, "roc_auc"), group, "left").select(
        *group, (F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")).cast("bigint").alias("n_rows"),
        "accuracy", "precision", "recall", "f1", "roc_auc")


def score_bands(scored: DataFrame, group: Sequence[str], label: str = "label", prob: str = "probability",
                bands: int = 10) -> DataFrame:
    """Per group and band of equal width: predicted against observed risk, and what flagging from that band up gives.

    Band k starts at k / ``bands``; lower values are in band 0, 1 and above in
    the last. ``precision``, ``recall`` and ``false_positive_rate`` are those of
    flagging all rows of the band and of higher ones; 0 for a zero denominator.
    The windows run over at most ``bands`` rows per group.
    """
    at = sum(((F.col(prob) >= k / bands).cast("int") for k in range(1, bands)), F.lit(0))
    per_band = scored.groupBy(*group, at.alias("band")).agg(
        F.count(F.lit(1)).alias("count"), F.count_if(F.col(label) == 1).alias("positives"), F.avg(prob).alias("mean_probability"))
    whole = Window.partitionBy(*group)
    upward = whole.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, 0)
    negatives = F.col("count") - F.col("positives")

    def rate(part: Column, total: Column) -> Column:
        return F.when(total > 0, part / total).otherwise(F.lit(0.0))

    return per_band.select(
        *group, "band", "count", "positives", "mean_probability", (F.col("positives") / F.col("count")).alias("observed_rate"),
        rate(F.sum("positives").over(upward), F.sum("count").over(upward)).alias("precision"),
        rate(F.sum("positives").over(upward), F.sum("positives").over(whole)).alias("recall"),
        rate(F.sum(negatives).over(upward), F.sum(negatives).over(whole)).alias("false_positive_rate"))


def model_order(name_col: str = "model_name", preferred: Sequence[str] = ("RandomForest", "GradientBoosting")):
    """Sort keys putting the preferred models first, in that order, then the rest by name."""
    pos = F.lit(len(preferred))
    for i, name in reversed(list(enumerate(preferred))):
        pos = F.when(F.col(name_col) == name, F.lit(i)).otherwise(pos)
    return [pos.asc(), F.col(name_col).asc()]


def select_best(metrics: DataFrame, run_col: str = "run_id", name_col: str = "model_name",
                f1_col: str = "f1") -> DataFrame:
    """Per run the model with the highest f1 (earlier model on a tie); no row if all f1 are 0.

    The window holds one row per model of a run.
    """
    w = Window.partitionBy(run_col).orderBy(F.col(f1_col).desc(), *model_order(name_col))
    return (metrics.select(run_col, name_col, f1_col, F.row_number().over(w).alias("_r"))
            .where((F.col("_r") == 1) & (F.col(f1_col) > 0))
            .select(run_col, F.col(name_col).alias("best_model"), F.col(f1_col).alias("best_f1")))
