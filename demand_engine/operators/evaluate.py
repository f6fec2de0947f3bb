"""Evaluation of scored tables: regression errors, confusion counts, classification
metrics, exact ROC analysis and log loss.

Every metric is an aggregation over a scored DataFrame, so any predictor that can be
written as a column can be evaluated, and the work is spread like any other
aggregation. ROC analysis groups rows by distinct score first and takes its running
totals bucket by bucket (see ``ordering``), never over one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demand_engine.operators.ordering import quantile_buckets, sums_before


def regression_metrics(
    scored: DataFrame, y: str = "total_count", pred: str = "prediction", by: str = "split"
) -> DataFrame:
    """Rows, RMSE, MAE and R² per ``by`` group.

    R² uses the group's own mean, so it can be negative; it is null when ``y`` is
    constant within the group.
    """
    e = F.col(y).cast("double") - F.col(pred).cast("double")
    return scored.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        (F.lit(1.0) - F.try_divide(F.avg(e * e), F.var_pop(F.col(y).cast("double")))).alias("r2"),
    )


def residuals_by(
    scored: DataFrame, y: str = "total_count", pred: str = "prediction", by: str = "hour"
) -> DataFrame:
    """Mean and sample standard deviation of ``y - pred`` per group."""
    r = F.col(y).cast("double") - F.col(pred).cast("double")
    return scored.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(r).alias("mean_residual"),
        F.stddev_samp(r).alias("std_residual"),
    )


def confusion(scored: DataFrame, label: str, pred: str) -> DataFrame:
    """Rows, TP, FP, TN and FN of 0/1 predictions."""
    y, p = F.col(label), F.col(pred)
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
    )


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def metrics_from_counts(counts: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and F1; a zero denominator gives 0.0."""
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    return counts.select(
        _ratio(tp + tn, F.col("rows")).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        _ratio(2 * precision * recall, precision + recall).alias("f1"),
    )


def classification_metrics(scored: DataFrame, label: str, pred: str) -> DataFrame:
    return metrics_from_counts(confusion(scored, label, pred))


def classification_report(scored: DataFrame, label: str, pred: str) -> DataFrame:
    """Per-class precision, recall, F1 and support; accuracy; macro and weighted means."""
    c = confusion(scored, label, pred)
    tp, fp, tn, fn, rows = (F.col(x) for x in ("tp", "fp", "tn", "fn", "rows"))

    def cls(name, t_p, f_p, f_n, support):
        p = _ratio(t_p, t_p + f_p)
        r = _ratio(t_p, t_p + f_n)
        return p, r, _ratio(2 * p * r, p + r), support

    p1, r1, f1, s1 = cls("1", tp, fp, fn, tp + fn)
    p0, r0, f0, s0 = cls("0", tn, fn, fp, tn + fp)
    acc = _ratio(tp + tn, rows)

    def weighted(a, b):
        return _ratio(a * s0 + b * s1, rows)

    def entry(name, precision, recall, f1, support):
        return F.struct(
            F.lit(name).alias("label"),
            precision.cast("double").alias("precision"),
            recall.cast("double").alias("recall"),
            f1.cast("double").alias("f1"),
            support.cast("long").alias("support"),
        )

    none = F.lit(None).cast("double")
    entries = [
        entry("0", p0, r0, f0, s0),
        entry("1", p1, r1, f1, s1),
        entry("accuracy", none, none, acc, rows),
        entry("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, rows),
        entry("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f0, f1), rows),
    ]
    return c.select(F.inline(F.array(*entries)))


def score_counts(scored: DataFrame, label: str, score: str) -> DataFrame:
    """Positives and negatives per distinct score, ordered into buckets."""
    per_score = scored.groupBy(F.col(score).cast("double").alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )
    return quantile_buckets(per_score, "score", "_bucket")


def roc_auc(scored: DataFrame, label: str, score: str) -> DataFrame:
    """Exact Mann-Whitney AUC; tied scores count one half; null without both classes.

    ``auc = sum_s pos(s) * (neg_below(s) + neg(s) / 2) / (P * N)`` over distinct
    scores, with no binning.
    """
    counts = score_counts(scored, label, score)
    ranked = sums_before(counts, "_bucket", [F.col("score").asc()], ["neg"])
    return ranked.agg(
        F.sum("pos").cast("long").alias("positives"),
        F.sum("neg").cast("long").alias("negatives"),
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") / 2.0)).alias("_u"),
    ).select(
        F.coalesce(F.col("positives"), F.lit(0)).alias("positives"),
        F.coalesce(F.col("negatives"), F.lit(0)).alias("negatives"),
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("_u") / (F.col("positives").cast("double") * F.col("negatives")),
        ).alias("auc"),
    )


def roc_curve(scored: DataFrame, label: str, score: str) -> DataFrame:
    """ROC points per useful threshold, starting at +infinity with (0, 0).

    Thresholds are the distinct scores, descending. At threshold t, fp and tp count
    rows scoring >= t. Interior points collinear with both neighbours are dropped.
    Neighbours are found by joining on the point index, and the kept points are
    renumbered with bucketed running counts, so no step orders all points in one task.
    """
    counts = (
        score_counts(scored, label, score)
        .withColumn("_desc", -F.col("score"))
        .withColumn("_dbucket", -F.col("_bucket"))
        .withColumn("_one", F.lit(1))
    )
    cum = sums_before(counts, "_dbucket", [F.col("_desc").asc()], ["pos", "neg", "_one"])
    spark = scored.sparkSession
    first = spark.range(1).select(
        F.lit(float("inf")).alias("threshold"),
        F.lit(0).cast("long").alias("fp"),
        F.lit(0).cast("long").alias("tp"),
        F.lit(0).cast("long").alias("idx"),
        F.lit(-1.0e18).alias("_dbucket"),
    )
    pts = first.unionByName(
        cum.select(
            F.col("score").alias("threshold"),
            (F.col("neg_before") + F.col("neg")).cast("long").alias("fp"),
            (F.col("pos_before") + F.col("pos")).cast("long").alias("tp"),
            (F.col("_one_before") + 1).cast("long").alias("idx"),
            "_dbucket",
        )
    )
    prev = pts.select((F.col("idx") + 1).alias("idx"), F.col("fp").alias("_pfp"), F.col("tp").alias("_ptp"))
    nxt = pts.select((F.col("idx") - 1).alias("idx"), F.col("fp").alias("_nfp"), F.col("tp").alias("_ntp"))
    linked = pts.join(prev, "idx", "left").join(nxt, "idx", "left")
    # Collinear: both fp and tp change by the same amount on each side of the point.
    collinear = ((F.col("fp") - F.col("_pfp")) == (F.col("_nfp") - F.col("fp"))) & (
        (F.col("tp") - F.col("_ptp")) == (F.col("_ntp") - F.col("tp"))
    )
    kept = linked.where(F.col("_pfp").isNull() | F.col("_nfp").isNull() | ~collinear).withColumn(
        "_k", F.lit(1)
    )
    numbered = sums_before(kept, "_dbucket", [F.col("idx").asc()], ["_k"])
    P = scored.select(F.count_if(F.col(label) == 1)).scalar()
    N = scored.select(F.count_if(F.col(label) == 0)).scalar()
    return numbered.select(
        F.col("_k_before").cast("int").alias("point"),
        "threshold",
        F.try_divide(F.col("fp").cast("double"), N.cast("double")).alias("fpr"),
        F.try_divide(F.col("tp").cast("double"), P.cast("double")).alias("tpr"),
    )


def log_loss(scored: DataFrame, label: str, prob: str, eps: float = 1e-15) -> DataFrame:
    """Rows and mean cross-entropy, probabilities clipped to ``[eps, 1 - eps]``."""
    p = F.least(F.greatest(F.col(prob).cast("double"), F.lit(eps)), F.lit(1 - eps))
    y = F.col(label).cast("double")
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"),
    )
