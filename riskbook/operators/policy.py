"""Credit-policy reports: strategy simulation, approved-versus-rejected profile, validation of the
rule-based decision tiers, and per-loan policy and escalation flags.

The strategy simulation computes all three strategies' conditional sums in a single scan and
unpivots the one-row result with ``stack``; a UNION of three filtered aggregations would scan the
loans three times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbook.functions.numeric import half_up, ratio_half_up, ratio_half_up_units, sql_ratio_half_up
from riskbook.operators.features import clean_loans, scored_decisions
from riskbook.operators.portfolio import _loss, _realized_units

col = F.col

STRATEGIES = [
    ("CURRENT — Approve All", None),
    ("CONSERVATIVE — Reject Score ≥ 6", 6),
    ("MODERATE — Reject Score ≥ 7", 7),
]


def lending_strategy_simulation(fd: DataFrame) -> DataFrame:
    """Approve-all versus rejecting risk scores of 6+ or 7+: defaults, rate, loss and interest."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, (_, cutoff) in enumerate(STRATEGIES):
        ok = F.lit(True) if cutoff is None else col("risk_score") < cutoff
        aggs += [
            F.sum(F.when(ok, col("DefaultFlag"))).cast("bigint").alias(f"d{i}"),
            F.sum(F.when(ok, _loss())).alias(f"l{i}"),
            F.sum(F.when(ok, _realized_units())).alias(f"r{i}"),
            (F.count("DefaultFlag") if cutoff is None else F.count(F.when(ok, 1))).alias(f"k{i}"),
        ]
    wide = fd.agg(*aggs)
    parts = ", ".join(f"'{name}', d{i}, l{i}, r{i}, k{i}" for i, (name, _) in enumerate(STRATEGIES))
    long = wide.selectExpr("n", f"stack({len(STRATEGIES)}, {parts}) AS (strategy, total_defaults, total_loss, real, k)")
    return long.select(
        "strategy",
        col("n").alias("total_loans"),
        "total_defaults",
        ratio_half_up(col("total_defaults"), col("k"), 2, 100).alias("default_rate_pct"),
        col("total_loss").cast("bigint").alias("total_loss"),
        ratio_half_up_units(col("real"), F.lit(10000), 0).alias("total_interest_earned"),
    )


_REAL = "CAST(LoanAmount AS HUGEINT) * CAST(InterestRate * 100 AS BIGINT) * (1 - DefaultFlag)"


def rejected_profile(fd: DataFrame, cutoff: int = 6) -> DataFrame:
    """Approved versus rejected customers under the score cut-off, with the interest given up."""
    decision = F.when(col("risk_score") >= cutoff, "Rejected").otherwise("Approved")
    return fd.groupBy(decision.alias("decision")).agg(
        F.count(F.lit(1)).alias("total_customers"),
        ratio_half_up(F.sum(col("Income").cast("bigint")), F.count("Income"), 0).alias("avg_income"),
        ratio_half_up(F.sum(col("LoanAmount").cast("bigint")), F.count("LoanAmount"), 0).alias("avg_loan_amount"),
        ratio_half_up(F.sum(col("CreditScore").cast("bigint")), F.count("CreditScore"), 0).alias("avg_credit_score"),
        half_up(F.avg("DTIRatio"), 3).alias("avg_dti"),
        ratio_half_up(F.sum("DefaultFlag"), F.count("DefaultFlag"), 2, 100).alias("actual_default_rate_pct"),
        ratio_half_up_units(F.sum(_realized_units()), F.lit(10000), 0).alias("foregone_interest"),
    )


def decision_tier_validation(scored: DataFrame) -> DataFrame:
    """Decision tiers against actual outcomes: size, default rate, profile and share of loss."""
    g = scored.groupBy("lending_decision").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.sum("DefaultFlag").cast("bigint").alias("actual_defaults"),
        ratio_half_up(F.sum("DefaultFlag"), F.count("DefaultFlag"), 2, 100).alias("actual_default_rate_pct"),
        ratio_half_up(F.sum(col("CreditScore").cast("bigint")), F.count("CreditScore"), 0).alias("avg_credit_score"),
        ratio_half_up(F.sum(col("Income").cast("bigint")), F.count("Income"), 0).alias("avg_income"),
        half_up(F.avg("DTIRatio"), 3).alias("avg_dti"),
        F.sum(_loss()).alias("loss_in_segment"),
    )
    everything = Window.partitionBy()
    return g.select(
        "lending_decision",
        "total_customers",
        ratio_half_up(col("total_customers"), F.sum("total_customers").over(everything), 1, 100).alias("pct_of_portfolio"),
        "actual_defaults",
        "actual_default_rate_pct",
        "avg_credit_score",
        "avg_income",
        "avg_dti",
        "loss_in_segment",
        ratio_half_up(col("loss_in_segment"), F.sum("loss_in_segment").over(everything), 1, 100).alias("pct_of_total_loss"),
    )


def decision_reason_breakdown(scored: DataFrame) -> DataFrame:
    """Count and share of each decision reason within its decision tier."""
    g = scored.groupBy("lending_decision", "decision_reason").agg(F.count(F.lit(1)).alias("customer_count"))
    tier = F.sum("customer_count").over(Window.partitionBy("lending_decision"))
    return g.withColumn("pct_within_decision", ratio_half_up(col("customer_count"), tier, 1, 100))


def policy_rule_flags(fd: DataFrame) -> DataFrame:
    """Per loan: low credit (< 580), high DTI (> 0.4), high loan-to-income (> 4) and how many hold."""
    low = col("CreditScore") < 580
    high_dti = col("DTIRatio") > F.lit(0.4)
    high_lti = col("LoanAmount").cast("bigint") > col("Income").cast("bigint") * 4
    met = low.cast("int") + high_dti.cast("int") + high_lti.cast("int")
    return fd.select("LoanID", low.alias("low_credit"), high_dti.alias("high_dti"), high_lti.alias("high_lti"), met.cast("int").alias("rules_met"))


def escalation_flags(fd: DataFrame) -> DataFrame:
    """Loans the recommended actions escalate: DTI above 0.6, or Business / Auto loans scoring 5+."""
    dti = col("DTIRatio") > F.lit(0.6)
    restrict = F.coalesce(col("LoanPurpose").isin("Business", "Auto"), F.lit(False)) & (col("risk_score") >= 5)
    return fd.select("LoanID", "LoanPurpose", "risk_score", "DTIRatio", dti.alias("escalate_dti"), restrict.alias("restrict_purpose")).where(
        col("escalate_dti") | col("restrict_purpose")
    )


def lending_strategy_simulation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lending_strategy_simulation(clean_loans(spark, data_dir))


def rejected_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejected_profile(clean_loans(spark, data_dir))


def decision_tier_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return decision_tier_validation(scored_decisions(clean_loans(spark, data_dir)))


def decision_reason_breakdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return decision_reason_breakdown(scored_decisions(clean_loans(spark, data_dir)))


def policy_rule_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return policy_rule_flags(clean_loans(spark, data_dir))


def escalation_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return escalation_flags(clean_loans(spark, data_dir))
