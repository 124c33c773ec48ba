"""Loss dashboard reports over the scored export, and the export job itself.

The export is scored once and written as a table (``scored_export_frame``); every report here is a
single aggregation over that table, with shares taken over the handful of aggregated groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbook.functions.numeric import ratio_half_up, safe_ratio, sql_ratio_half_up
from riskbook.operators.scoring import EXPORT_COLUMNS, scored_export_frame
from riskbook.session import materialize, new_table_path
from riskbook.sources.tables import write_csv

col = F.col


def _all() -> Window:
    """Window over an already aggregated, bounded set of groups."""
    return Window.partitionBy()


def export_summary(export: DataFrame) -> DataFrame:
    """Rows, columns, and the model-decision and risk-tier distributions of the export (long form)."""
    n_cols = len([c for c in export.columns if c in EXPORT_COLUMNS])
    stacked = export.selectExpr("stack(2, 'model_decision', model_decision, 'risk_tier', risk_tier) AS (metric, category)")
    dist = stacked.where(col("category").isNotNull()).groupBy("metric", "category").agg(F.count(F.lit(1)).alias("n"))
    rows = export.agg(F.count(F.lit(1)).alias("n")).select(F.lit("rows").alias("metric"), F.lit(None).cast("string").alias("category"), "n")
    cols = rows.select(F.lit("columns").alias("metric"), F.lit(None).cast("string").alias("category"), F.lit(n_cols).cast("bigint").alias("n"))
    return rows.unionByName(cols).unionByName(dist)


def expected_loss_breakdown(export: DataFrame) -> DataFrame:
    """Loans, expected loss, actual loss and exposure per (loan purpose, risk tier)."""
    return export.groupBy("LoanPurpose", "risk_tier").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("expected_loss").alias("expected_loss"),
        F.sum(col("LoanAmount").cast("bigint") * col("DefaultFlag")).alias("actual_loss"),
        F.sum(col("LoanAmount").cast("bigint")).alias("exposure"),
    )


def risk_tier_outcomes(export: DataFrame) -> DataFrame:
    """Default rate and share of borrowers per composite risk tier."""
    g = export.groupBy("risk_tier").agg(F.count(F.lit(1)).alias("borrowers"), F.count(F.when(col("DefaultFlag") == 1, 1)).alias("defaults"))
    return g.select(
        "risk_tier",
        "borrowers",
        "defaults",
        ratio_half_up(col("defaults"), col("borrowers"), 2, 100).alias("default_rate_pct"),
        ratio_half_up(col("borrowers"), F.sum("borrowers").over(_all()), 2, 100).alias("share_of_borrowers_pct"),
    )


def model_decision_distribution(export: DataFrame) -> DataFrame:
    """Loans, share, defaults and expected loss per model decision."""
    g = export.groupBy("model_decision").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count(F.when(col("DefaultFlag") == 1, 1)).alias("defaults"),
        F.sum("expected_loss").alias("expected_loss"),
    )
    return g.select(
        "model_decision", "loans", ratio_half_up(col("loans"), F.sum("loans").over(_all()), 2, 100).alias("share_pct"), "defaults", "expected_loss"
    )


def probability_band_outcomes(export: DataFrame) -> DataFrame:
    """Defaulters and non-defaulters per tenth of the 4-decimal predicted probability."""
    tenth = F.least(F.floor(col("predicted_default_probability") * 10), F.lit(9))
    return export.groupBy((tenth / 10.0).alias("band")).agg(
        F.count(F.when(col("DefaultFlag") == 1, 1)).alias("defaulters"),
        F.count(F.when(col("DefaultFlag") == 0, 1)).alias("non_defaulters"),
    )


def burden_income_default_rates(export: DataFrame) -> DataFrame:
    """Default rate per loan-burden band and per income band of the export (one scan)."""
    long = export.selectExpr("stack(2, 'loan_burden', loan_burden, 'income_band', income_band) AS (dimension, band)", "DefaultFlag")
    g = long.groupBy("dimension", "band").agg(F.count(F.lit(1)).alias("loans"), F.count(F.when(col("DefaultFlag") == 1, 1)).alias("defaults"))
    return g.withColumn("default_rate_pct", ratio_half_up(col("defaults"), col("loans"), 2, 100))


# ---------------------------------------------------------------- jobs (spark, data_dir)
def _export(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_export_frame(spark, data_dir).drop("p")


def scored_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every complete clean loan, write the export as headed CSV files (no index column),
    store its row / column counts and distributions as a table, and return the export."""
    export = _export(spark, data_dir)
    write_csv(export, new_table_path(spark, "scored_export_csv"))
    materialize(export_summary(export), "scored_export_summary")
    return export


def export_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_summary(_export(spark, data_dir))


def expected_loss_breakdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return expected_loss_breakdown(_export(spark, data_dir))


def risk_tier_outcomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk_tier_outcomes(_export(spark, data_dir))


def model_decision_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_decision_distribution(_export(spark, data_dir))


def probability_band_outcomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return probability_band_outcomes(_export(spark, data_dir))


def burden_income_default_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return burden_income_default_rates(_export(spark, data_dir))


# ---------------------------------------------------------------- cut-offs
#: Documented cut-offs on the exported probability; the third policy is the export's own decision.
CUTOFF_POLICIES = {"0.25/0.30": (0.25, 0.30), "0.25/0.50": (0.25, 0.50), "0.22/0.30": None}
CUTOFF_DECISIONS = ("Auto Approve", "Manual Review", "Auto Reject")


def decision_cutoff_comparison(export: DataFrame) -> DataFrame:
    """Loans, default rate and expected loss under each documented policy and decision, in one pass. Both cut-offs
    belong to the review. Decisions without loans are listed too."""
    p = col("predicted_default_probability")
    sums, cells = [], []
    for policy, cutoffs in CUTOFF_POLICIES.items():
        if cutoffs:
            low, high = cutoffs
            falls = (p < low, p.between(low, high), p > high)
        else:
            falls = tuple(col("model_decision") == decision for decision in CUTOFF_DECISIONS)
        for decision, under in zip(CUTOFF_DECISIONS, falls):
            k = len(cells)
            sums += [
                F.count_if(under).alias(f"loans{k}"),
                F.count_if(under & (col("DefaultFlag") == 1)).alias(f"defaults{k}"),
                F.coalesce(F.sum(F.when(under, col("expected_loss"))), F.lit(0)).alias(f"loss{k}"),
            ]
            cells.append(
                F.struct(
                    F.lit(policy).alias("policy"),
                    F.lit(decision).alias("decision"),
                    col(f"loans{k}").alias("loans"),
                    col(f"defaults{k}").alias("defaults"),
                    safe_ratio(100 * col(f"defaults{k}"), col(f"loans{k}")).alias("default_rate_pct"),
                    col(f"loss{k}").alias("expected_loss"),
                )
            )
    return export.agg(*sums).select(F.inline(F.array(*cells)))


def decision_cutoff_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return decision_cutoff_comparison(scored_export_frame(spark, data_dir))
