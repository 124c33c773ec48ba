"""Anomaly reports: z-score outliers within income bands, extreme percentile profiles and
business-rule contradictions.

Band statistics are one row per income band (three rows by construction of the band), so they are
broadcast to the loans; the percentile cut-offs are a single row. Neither grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.functions.numeric import half_up, sql_half_up
from riskbook.operators.features import clean_loans
from riskbook.operators.quantiles import exact_quantiles, long_values

col = F.col


def zscore_anomalies(fd: DataFrame, threshold: float = 1.5, extreme: float = 2.0, top: int = 100) -> DataFrame:
    """Loans whose amount or DTI is more than ``threshold`` sample standard deviations from their
    income band's mean (judged on 2-decimal z-scores), the ``top`` most extreme first."""
    stats = fd.groupBy("income_band").agg(
        F.avg("LoanAmount").alias("_ma"),
        F.stddev_samp("LoanAmount").alias("_sa"),
        F.avg("DTIRatio").alias("_md"),
        F.stddev_samp("DTIRatio").alias("_sd"),
    )
    z_loan = half_up((col("LoanAmount") - col("_ma")) / F.nullif(col("_sa"), F.lit(0.0)), 2)
    z_dti = half_up((col("DTIRatio") - col("_md")) / F.nullif(col("_sd"), F.lit(0.0)), 2)
    scored = fd.join(F.broadcast(stats), "income_band").select(
        "LoanID", "income_band", "LoanAmount", "DTIRatio", "CreditScore", "DefaultFlag",
        z_loan.alias("loan_zscore"), z_dti.alias("dti_zscore"),
    )
    al, ad = F.abs(col("loan_zscore")), F.abs(col("dti_zscore"))
    flag = (
        F.when((al > extreme) & (ad > extreme), "Extreme Anomaly")
        .when((al > threshold) & (ad > threshold), "High Anomaly")
        .when(al > threshold, "Loan Anomaly")
        .otherwise("DTI Anomaly")
    )
    kept = scored.where((al > threshold) | (ad > threshold)).withColumn("anomaly_flag", flag)
    hundredths = lambda z: F.coalesce(F.round(z * 100).cast("long"), F.lit(0))  # equal sums stay equal
    magnitude = hundredths(al) + hundredths(ad)
    return kept.orderBy(magnitude.desc(), col("LoanID").asc()).limit(top)


def extreme_risk_profiles(fd: DataFrame, low_credit_q: float = 0.10, high_dti_q: float = 0.90) -> DataFrame:
    """Loans at or below the 10th credit-score percentile and at or above the 90th DTI percentile."""
    q = exact_quantiles(long_values(fd, ["CreditScore", "DTIRatio"]), [low_credit_q, high_dti_q])
    cut = q.agg(
        F.max(F.when((col("column_name") == "CreditScore") & (col("quantile") == low_credit_q), col("value"))).alias("_low_credit"),
        F.max(F.when((col("column_name") == "DTIRatio") & (col("quantile") == high_dti_q), col("value"))).alias("_high_dti"),
    )
    hit = fd.crossJoin(F.broadcast(cut)).where((col("CreditScore") <= col("_low_credit")) & (col("DTIRatio") >= col("_high_dti")))
    return hit.select(
        "LoanID", "CreditScore", "DTIRatio", "Income", "LoanAmount", "EmploymentType", "LoanPurpose", "DefaultFlag",
        F.lit("Extreme Risk Profile").alias("anomaly_type"),
    )


# Business-rule contradictions, checked in this order; the first that holds is reported.
ANOMALY_REASONS = [
    "Unemployed but Very High Income — verify source",
    "DTI > 80% — technically insolvent at origination",
    "Loan > 10x Annual Income — extreme leverage",
    "Excellent Credit but Defaulted — potential fraud/external shock",
]


def business_rule_anomalies(fd: DataFrame) -> DataFrame:
    """Loans with contradictory or implausible combinations and the first rule each one breaks."""
    rules = [
        (col("EmploymentType") == "Unemployed") & (col("Income") > 100000),
        col("DTIRatio") > F.lit(0.8),
        col("LoanAmount").cast("bigint") > col("Income").cast("bigint") * 10,
        (col("CreditScore") > 800) & (col("DefaultFlag") == 1),
    ]
    reason = F.lit(None).cast("string")
    for cond, label in reversed(list(zip(rules, ANOMALY_REASONS))):
        reason = F.when(F.coalesce(cond, F.lit(False)), label).otherwise(reason)
    return fd.select(
        "LoanID", "Income", "LoanAmount", "DTIRatio", "MonthsEmployed", "EmploymentType", "DefaultFlag", reason.alias("anomaly_reason")
    ).where(col("anomaly_reason").isNotNull())


def zscore_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zscore_anomalies(clean_loans(spark, data_dir))


def extreme_risk_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return extreme_risk_profiles(clean_loans(spark, data_dir))


def business_rule_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return business_rule_anomalies(clean_loans(spark, data_dir))
