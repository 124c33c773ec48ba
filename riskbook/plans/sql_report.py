"""The whole ten-section SQL risk report as one job.

The clean feature view is derived once per run and written as a table (``clean_loans``); every
section's report and the decision table then read that table instead of re-merging the extracts. Each report is written
under the run's report folder and the job returns an index of what was produced.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from riskbook.operators import anomaly, cohorts, features, pareto, policy, portfolio
from riskbook.session import materialize, new_table_path

# (section, report, builder over the feature view), in the order the report presents them.
SECTIONS: list[tuple[str, str, Callable[[DataFrame], DataFrame]]] = [
    ("1 validation", "band_distribution_check", portfolio.band_distribution_check),
    ("2 portfolio", "portfolio_snapshot", portfolio.portfolio_snapshot),
    ("2 portfolio", "loan_return_sample", portfolio.loan_return_sample),
    ("3 concentration", "dti_segment_summary", portfolio.dti_segment_summary),
    ("3 concentration", "risk_percentile_positions", portfolio.risk_percentile_positions),
    ("3 concentration", "credit_dti_matrix", portfolio.credit_dti_matrix),
    ("4 ranking", "segment_risk_ranking", portfolio.segment_risk_ranking),
    ("4 ranking", "purpose_loss_ranking", portfolio.purpose_loss_ranking),
    ("4 ranking", "high_risk_loan_ranking", portfolio.high_risk_loan_ranking),
    ("4 ranking", "credit_score_deciles", portfolio.credit_score_deciles),
    ("5 trends", "term_default_trend", cohorts.term_default_trend),
    ("5 trends", "credit_band_progression", cohorts.credit_band_progression),
    ("6 cohorts", "employment_purpose_cohort", cohorts.employment_purpose_cohort),
    ("6 cohorts", "education_marital_cohort", cohorts.education_marital_cohort),
    ("6 cohorts", "rolling_default_rate_by_income", cohorts.rolling_default_rate_by_income),
    ("7 pareto", "risk_score_pareto", pareto.risk_score_pareto),
    ("7 pareto", "purpose_loss_pareto", pareto.purpose_loss_pareto),
    ("8 anomalies", "zscore_anomalies", anomaly.zscore_anomalies),
    ("8 anomalies", "extreme_risk_profiles", anomaly.extreme_risk_profiles),
    ("8 anomalies", "business_rule_anomalies", anomaly.business_rule_anomalies),
    ("9 strategy", "lending_strategy_simulation", policy.lending_strategy_simulation),
    ("9 strategy", "rejected_profile", policy.rejected_profile),
    ("10 decisions", "policy_rule_flags", policy.policy_rule_flags),
    ("10 decisions", "escalation_flags", policy.escalation_flags),
]

SCORED_SECTIONS: list[tuple[str, str, Callable[[DataFrame], DataFrame]]] = [
    ("10 decisions", "decision_tier_validation", policy.decision_tier_validation),
    ("10 decisions", "decision_reason_breakdown", policy.decision_reason_breakdown),
]


def _write(df: DataFrame, name: str) -> tuple[str, DataFrame]:
    path = new_table_path(df.sparkSession, f"report_{name}")
    df.write.parquet(path)
    return path, df.sparkSession.read.parquet(path)


def run_sql_report(spark: SparkSession, data_dir: str, concurrency: int = 4) -> DataFrame:
    """Build the feature view once, write every section's report, return (section, report, rows, path).

    The sections are independent, so up to ``concurrency`` of them run as concurrent Spark jobs."""
    fd = features.clean_loans(spark, data_dir)
    fd_path = fd.inputFiles()[0].rsplit("/", 1)[0] if fd.inputFiles() else None
    scored_path, scored = _write(features.scored_decisions(fd), "scored_decision_table")
    index = [("0 setup", "feature_data", fd.count(), fd_path), ("10 decisions", "scored_decision_table", scored.count(), scored_path)]
    work = [(section, name, build, fd) for section, name, build in SECTIONS] + [(section, name, build, scored) for section, name, build in SCORED_SECTIONS]

    def run(item):
        section, name, build, source = item
        path, out = _write(build(source), name)
        return section, name, out.count(), path

    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        index += list(pool.map(run, work))
    # the index has one row per report (a fixed, small list)
    return materialize(spark.createDataFrame(index, "section string, report string, rows bigint, path string"), "report_index")


def credit_risk_sql_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_sql_report(spark, data_dir)
