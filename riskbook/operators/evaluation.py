"""Evaluation of a probability score against outcomes, as DataFrame queries over (label, score).

Curves and the exact AUC come from per-distinct-score class counts and distributed running sums
(``riskbook.operators.prefix``), so no window orders all scored loans in one task. Threshold
metrics are conditional counts computed for all thresholds in a single pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.operators.prefix import running_totals
from riskbook.operators.scoring import scored_export_frame

col = F.col


def _labelled(scored: DataFrame, label: str, score: str) -> DataFrame:
    return scored.where(col(label).isin(0, 1) & col(score).isNotNull()).select(col(label).alias("_y"), col(score).alias("_s"))


def roc_auc(scored: DataFrame, label: str = "DefaultFlag", score: str = "p") -> DataFrame:
    """Exact ROC-AUC: share of (positive, negative) pairs ranked correctly, ties counting one half."""
    rows = _labelled(scored, label, score)
    t = running_totals(rows, ["_s"], {"pos": F.when(col("_y") == 1, 1).otherwise(0), "neg": F.when(col("_y") == 0, 1).otherwise(0)})
    wins = col("pos").cast("double") * ((col("cum_neg") - col("neg")).cast("double") + col("neg").cast("double") * 0.5)
    agg = t.agg(F.sum("pos").cast("bigint").alias("positives"), F.sum("neg").cast("bigint").alias("negatives"), F.sum(wins).alias("_w"))
    auc = F.when((col("positives") > 0) & (col("negatives") > 0), col("_w") / (col("positives").cast("double") * col("negatives").cast("double")))
    return agg.select(F.coalesce(col("positives"), F.lit(0).cast("bigint")).alias("positives"), F.coalesce(col("negatives"), F.lit(0).cast("bigint")).alias("negatives"), auc.alias("auc"))


def approx_roc_auc(scored: DataFrame, label: str = "DefaultFlag", score: str = "p", bins: int = 100000) -> DataFrame:
    """ROC-AUC on scores binned to ``bins`` equal-width buckets of [0, 1] (pairs in one bucket
    count as ties): a monitoring figure from ``bins`` counters instead of all distinct scores."""
    binned = scored.withColumn("_b", F.least(F.floor(col(score) * bins), F.lit(bins - 1)).cast("int"))
    return roc_auc(binned, label, "_b")


def roc_curve_points(scored: DataFrame, label: str = "DefaultFlag", score: str = "p") -> DataFrame:
    """False and true positive rates at every distinct score threshold (score >= t predicts 1)."""
    rows = _labelled(scored, label, score)
    t = running_totals(rows, ["_s"], {"pos": F.when(col("_y") == 1, 1).otherwise(0), "neg": F.when(col("_y") == 0, 1).otherwise(0)}, descending=True)
    totals = rows.agg(F.count(F.when(col("_y") == 1, 1)).alias("_P"), F.count(F.when(col("_y") == 0, 1)).alias("_N"))
    j = t.crossJoin(F.broadcast(totals))
    return j.select(
        col("_s").alias("threshold"),
        (col("cum_neg") / F.nullif(col("_N").cast("double"), F.lit(0.0))).alias("fpr"),
        (col("cum_pos") / F.nullif(col("_P").cast("double"), F.lit(0.0))).alias("tpr"),
    )


def precision_recall_curve(scored: DataFrame, label: str = "DefaultFlag", score: str = "p") -> DataFrame:
    """Precision and recall of the positive class at every distinct score threshold."""
    rows = _labelled(scored, label, score)
    t = running_totals(rows, ["_s"], {"pos": F.when(col("_y") == 1, 1).otherwise(0), "neg": F.when(col("_y") == 0, 1).otherwise(0)}, descending=True)
    totals = rows.agg(F.count(F.when(col("_y") == 1, 1)).alias("_P"))
    j = t.crossJoin(F.broadcast(totals))
    return j.select(
        col("_s").alias("threshold"),
        (col("cum_pos") / F.nullif((col("cum_pos") + col("cum_neg")).cast("double"), F.lit(0.0))).alias("precision"),
        (col("cum_pos") / F.nullif(col("_P").cast("double"), F.lit(0.0))).alias("recall"),
    )


# ---------------------------------------------------------------- threshold metrics
def confusion_counts(scored: DataFrame, thresholds: list[float], label: str = "DefaultFlag", score: str = "p") -> DataFrame:
    """(threshold, tn, fp, fn, tp) for each threshold, all from one aggregation pass."""
    rows = _labelled(scored, label, score)
    aggs = []
    for i, t in enumerate(thresholds):
        pred = col("_s") >= F.lit(float(t))
        aggs += [
            F.count(F.when((col("_y") == 0) & ~pred, 1)).alias(f"tn{i}"),
            F.count(F.when((col("_y") == 0) & pred, 1)).alias(f"fp{i}"),
            F.count(F.when((col("_y") == 1) & ~pred, 1)).alias(f"fn{i}"),
            F.count(F.when((col("_y") == 1) & pred, 1)).alias(f"tp{i}"),
        ]
    wide = rows.agg(*aggs)
    parts = ", ".join(f"CAST({float(t)!r} AS DOUBLE), tn{i}, fp{i}, fn{i}, tp{i}" for i, t in enumerate(thresholds))
    return wide.selectExpr(f"stack({len(thresholds)}, {parts}) AS (threshold, tn, fp, fn, tp)")


def confusion_matrix(scored: DataFrame, label: str = "DefaultFlag", score: str = "p") -> DataFrame:
    return confusion_counts(scored, [0.5, 0.35], label, score)


def _div0(num, den):
    """num / den with 0 / 0 (or x / 0) giving 0, as the classification report does."""
    return F.coalesce(num.cast("double") / F.nullif(den.cast("double"), F.lit(0.0)), F.lit(0.0))


def classification_report(confusion: DataFrame) -> DataFrame:
    """Per threshold: precision / recall / F1 / support for classes 0 and 1, accuracy, macro and
    weighted averages (0 / 0 gives 0), from the confusion counts (a few rows)."""
    tn, fp, fn, tp = col("tn"), col("fp"), col("fn"), col("tp")
    p1, r1 = _div0(tp, tp + fp), _div0(tp, tp + fn)
    p0, r0 = _div0(tn, tn + fn), _div0(tn, tn + fp)
    f1 = _div0(2 * p1 * r1, p1 + r1)
    f0 = _div0(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    n = tn + fp + fn + tp
    acc = _div0(tp + tn, n)
    base = confusion.select(
        "threshold", p0.alias("p0"), r0.alias("r0"), f0.alias("f0"), s0.alias("s0"), p1.alias("p1"), r1.alias("r1"), f1.alias("f1"),
        s1.alias("s1"), n.alias("n"), acc.alias("acc"),
    )

    def w(a, b):
        return _div0(col(a) * col("s0") + col(b) * col("s1"), col("n"))

    cells = [
        F.struct(F.lit("0").alias("row_label"), col("p0").alias("precision"), col("r0").alias("recall"), col("f0").alias("f1"), col("s0").alias("support")),
        F.struct(F.lit("1").alias("row_label"), col("p1").alias("precision"), col("r1").alias("recall"), col("f1").alias("f1"), col("s1").alias("support")),
        F.struct(F.lit("accuracy").alias("row_label"), F.lit(None).cast("double").alias("precision"), F.lit(None).cast("double").alias("recall"), col("acc").alias("f1"), col("n").alias("support")),
        F.struct(F.lit("macro avg").alias("row_label"), ((col("p0") + col("p1")) / 2).alias("precision"), ((col("r0") + col("r1")) / 2).alias("recall"), ((col("f0") + col("f1")) / 2).alias("f1"), col("n").alias("support")),
        F.struct(F.lit("weighted avg").alias("row_label"), w("p0", "p1").alias("precision"), w("r0", "r1").alias("recall"), w("f0", "f1").alias("f1"), col("n").alias("support")),
    ]
    out = base.select("threshold", F.inline(F.array(*cells)))
    return out.select("threshold", "row_label", "precision", "recall", "f1", col("support").cast("bigint").alias("support"))


# Thresholds of the threshold table: 0.25 to 0.55 in steps of 0.05, generated from integer hundredths.
TABLE_THRESHOLDS = [h / 100 for h in range(25, 56, 5)]


def threshold_table(scored: DataFrame, label: str = "DefaultFlag", score: str = "p") -> DataFrame:
    """Accuracy, precision, recall, F1 (3 decimals, half to even) and defaulters caught / missed
    (floor of recall * positives in floating point) for thresholds 0.25 ... 0.55."""
    cm = confusion_counts(scored, TABLE_THRESHOLDS, label, score)
    tn, fp, fn, tp = col("tn"), col("fp"), col("fn"), col("tp")
    p1, r1 = _div0(tp, tp + fp), _div0(tp, tp + fn)
    f1 = _div0(2 * p1 * r1, p1 + r1)
    positives = (tp + fn).cast("double")
    caught = F.floor(r1 * positives)
    missed = F.floor(positives - r1 * positives)

    def r3(x):
        return F.rint(x * F.lit(1000.0)) / F.lit(1000.0)

    return cm.select(
        "threshold",
        r3(_div0(tp + tn, tn + fp + fn + tp)).alias("accuracy"),
        r3(p1).alias("precision"),
        r3(r1).alias("recall"),
        r3(f1).alias("f1"),
        caught.cast("bigint").alias("defaulters_caught"),
        missed.cast("bigint").alias("defaulters_missed"),
    )


def business_impact_simulation(scored: DataFrame, threshold: float = 0.35, avg_loan: float = 250000.0, rate: float = 0.125,
                               label: str = "DefaultFlag", score: str = "p") -> DataFrame:
    """Money saved by declining the applicants flagged at ``threshold``, net of the interest lost
    on wrongly flagged customers (average loan and rate are parameters)."""
    cm = confusion_counts(scored, [threshold], label, score)
    tn, fp, fn, tp = col("tn"), col("fp"), col("fn"), col("tp")
    defaulters = tp + fn
    recall = _div0(tp, tp + fn)
    precision = _div0(tp, tp + fp)
    caught = F.floor(defaulters.cast("double") * recall).cast("bigint")
    step1 = cm.select(
        (tn + fp + fn + tp).alias("total"), defaulters.alias("defaulters"), caught.alias("caught"), precision.alias("_precision")
    )
    flagged = F.when(col("_precision") > 0, F.floor(col("caught") / col("_precision")).cast("bigint")).otherwise(col("caught"))
    step2 = step1.select("total", "defaulters", "caught", (col("defaulters") - col("caught")).alias("missed"), (flagged - col("caught")).alias("false_positives"))
    loan = F.lit(float(avg_loan))
    return step2.select(
        "total",
        "defaulters",
        "caught",
        "missed",
        "false_positives",
        (col("defaulters") * loan).alias("loss_without"),
        (col("missed") * loan).alias("loss_with"),
        (col("defaulters") * loan - col("missed") * loan).alias("loss_saved"),
        (col("false_positives") * loan * F.lit(float(rate))).alias("revenue_lost_fp"),
        ((col("defaulters") * loan - col("missed") * loan) - col("false_positives") * loan * F.lit(float(rate))).alias("net_benefit"),
    )


# ---------------------------------------------------------------- jobs (spark, data_dir)
def roc_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc_auc(scored_export_frame(spark, data_dir))


def approx_roc_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_roc_auc(scored_export_frame(spark, data_dir))


def roc_curve_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc_curve_points(scored_export_frame(spark, data_dir))


def precision_recall_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return precision_recall_curve(scored_export_frame(spark, data_dir))


def confusion_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion_matrix(scored_export_frame(spark, data_dir))


def classification_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return classification_report(confusion_matrix(scored_export_frame(spark, data_dir)))


def threshold_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return threshold_table(scored_export_frame(spark, data_dir))


def business_impact_simulation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return business_impact_simulation(scored_export_frame(spark, data_dir))
