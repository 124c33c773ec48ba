"""Cohort and trend reports: loan term trend, credit-band progression, employment x purpose and
education x marital cohorts, and the rolling default rate along the credit-score order.

Group-level windows (lag / lead / rank / mean of group means) run on the aggregated cohorts, a few
dozen rows. The 500-loan rolling rate is the one row-level window: it is computed as the
difference of two running sums (rows ``rn`` and ``rn - 500``) joined on an exact row number, so no
task ever holds a whole income band.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbook.functions import bands as B
from riskbook.functions.dates import months_apart, utc_month
from riskbook.functions.numeric import cents, half_up, ratio_half_up, ratio_half_up_units
from riskbook.operators.features import clean_loans
from riskbook.operators.prefix import running_totals, with_rank
from riskbook.session import materialize
from riskbook.sources.tables import read_loans

col = F.col


def _rate_pct():
    return ratio_half_up(F.sum("DefaultFlag"), F.count("DefaultFlag"), 2, 100)


def _neighbour_columns(ordered: Window, value: str, prev_name: str, next_name: str, change_name: str | None):
    prev = F.lag(value).over(ordered)
    nxt = F.lead(value).over(ordered)
    out = [prev.alias(prev_name)]
    if change_name:
        out.append(half_up(col(value) - prev, 2).alias(change_name))
    out.append(nxt.alias(next_name))
    return out


def term_default_trend(fd: DataFrame) -> DataFrame:
    """Default rate by loan term with the change from the previous term and a trend flag."""
    g = fd.groupBy("LoanTerm").agg(
        F.count(F.lit(1)).alias("total_loans"),
        F.sum("DefaultFlag").cast("bigint").alias("total_defaults"),
        _rate_pct().alias("default_rate_pct"),
        ratio_half_up(F.sum(cents(col("InterestRate"))), F.count("InterestRate") * F.lit(100), 2).alias("avg_interest_rate"),
        F.sum(col("LoanAmount").cast("bigint")).alias("total_exposure"),
    )
    ordered = Window.orderBy(col("LoanTerm").asc_nulls_last())
    nxt = F.lead("default_rate_pct").over(ordered)
    flag = (
        F.when(nxt > col("default_rate_pct"), "Risk Increasing")
        .when(nxt < col("default_rate_pct"), "Risk Decreasing")
        .otherwise("Stable")
    )
    return g.select(
        "*",
        *_neighbour_columns(ordered, "default_rate_pct", "prev_term_default_rate", "next_term_default_rate", "default_rate_change"),
        flag.alias("risk_trend_flag"),
    ).select(
        "LoanTerm",
        "total_loans",
        "total_defaults",
        "default_rate_pct",
        "avg_interest_rate",
        "total_exposure",
        "prev_term_default_rate",
        "default_rate_change",
        "next_term_default_rate",
        "risk_trend_flag",
    )


def credit_band_progression(fd: DataFrame) -> DataFrame:
    """Default rate per credit band and its improvement from the previous band (Poor ... Excellent)."""
    g = fd.groupBy("credit_score_band").agg(
        F.count(F.lit(1)).alias("total_loans"),
        _rate_pct().alias("default_rate_pct"),
        ratio_half_up(F.sum(col("LoanAmount").cast("bigint")), F.count("LoanAmount"), 0).alias("avg_loan_amount"),
    )
    ordered = Window.orderBy(B.band_order(col("credit_score_band")))
    return g.select(
        "credit_score_band",
        "total_loans",
        "default_rate_pct",
        "avg_loan_amount",
        *_neighbour_columns(ordered, "default_rate_pct", "prev_band_default_rate", "next_band_default_rate", "improvement_vs_prev_band"),
    ).select(
        "credit_score_band",
        "total_loans",
        "default_rate_pct",
        "avg_loan_amount",
        "prev_band_default_rate",
        "improvement_vs_prev_band",
        "next_band_default_rate",
    )


def _cohort_groups(fd: DataFrame, keys: list[str], extra: list) -> DataFrame:
    return fd.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_loans"),
        F.sum("DefaultFlag").cast("bigint").alias("total_defaults"),
        F.avg("DefaultFlag").alias("_rate"),
        _rate_pct().alias("_rate_pct"),
        *extra,
    )


def employment_purpose_cohort(fd: DataFrame) -> DataFrame:
    """Purposes ranked by default rate within each employment type, with the deviation from the
    employment type's unweighted mean cohort rate (a mean of group rates, not the pooled rate)."""
    g = materialize(_cohort_groups(fd, ["EmploymentType", "LoanPurpose"], []), "employment_purpose_cohorts")
    means = g.groupBy("EmploymentType").agg(F.avg("_rate").alias("_mean")).withColumnRenamed("EmploymentType", "_employment")
    ranked = with_rank(g, "_rate", "purpose_risk_rank_in_employment", ["EmploymentType"])
    return ranked.join(means, col("EmploymentType").eqNullSafe(col("_employment"))).select(
        "EmploymentType",
        "LoanPurpose",
        "total_loans",
        "total_defaults",
        col("_rate_pct").alias("default_rate_pct"),
        "purpose_risk_rank_in_employment",
        half_up(col("_mean") * 100, 2).alias("employment_avg_default_rate"),
        half_up((col("_rate") - col("_mean")) * 100, 2).alias("deviation_from_employment_avg"),
    )


def education_marital_cohort(fd: DataFrame) -> DataFrame:
    """Marital cohorts ranked by default rate within each education level, with income, loan size
    and the portfolio's unweighted mean cohort rate."""
    g = _cohort_groups(
        fd,
        ["Education", "MaritalStatus"],
        [
            ratio_half_up(F.sum(col("Income").cast("bigint")), F.count("Income"), 0).alias("avg_income"),
            ratio_half_up(F.sum(col("LoanAmount").cast("bigint")), F.count("LoanAmount"), 0).alias("avg_loan_amount"),
        ],
    )
    by_edu = Window.partitionBy("Education")
    return g.select(
        "Education",
        "MaritalStatus",
        "total_loans",
        col("_rate_pct").alias("default_rate_pct"),
        "avg_income",
        "avg_loan_amount",
        F.rank().over(by_edu.orderBy(col("_rate").desc_nulls_first())).alias("marital_risk_rank_in_education"),
        half_up(F.avg("_rate").over(Window.partitionBy()) * 100, 2).alias("portfolio_avg_default_rate"),
    )


def rolling_default_rate_by_income(fd: DataFrame, window_rows: int = 500) -> DataFrame:
    """Per income band: overall default rate versus the mean of the ``window_rows``-loan rolling
    default rate along (CreditScore, LoanID).

    rolling(rn) = (S(rn) - S(rn - window_rows)) / (K(rn) - K(rn - window_rows)) where S and K are
    running sums of defaults and of known outcomes. Both are exact integers, so the 2-decimal
    rolling value (kept as an integer number of hundredths) and its mean round exactly.
    """
    flag = col("DefaultFlag")
    rows = fd.select("income_band", "CreditScore", "LoanID", "DefaultFlag")
    t = running_totals(
        rows,
        ["CreditScore", "LoanID"],
        {"c": F.lit(1), "s": F.coalesce(flag, F.lit(0)), "k": F.when(flag.isNotNull(), 1).otherwise(0)},
        partition=["income_band"],
        keys_unique=True,
        carry=["DefaultFlag"],
    )
    cur = t.select("income_band", "DefaultFlag", col("cum_c").alias("rn"), col("cum_s").alias("S"), col("cum_k").alias("K"))
    back = t.select("income_band", (col("cum_c") + window_rows).alias("rn"), col("cum_s").alias("S0"), col("cum_k").alias("K0"))
    win = cur.join(back, on=["income_band", "rn"], how="left")
    units = ratio_half_up_units(col("S") - F.coalesce(col("S0"), F.lit(0)), col("K") - F.coalesce(col("K0"), F.lit(0)), 2, 100)
    per_loan = win.select("income_band", "DefaultFlag", units.alias("_m"))
    return per_loan.groupBy("income_band").agg(
        F.count(F.lit(1)).alias("total_customers"),
        ratio_half_up(F.sum("DefaultFlag"), F.count("DefaultFlag"), 2, 100).alias("overall_default_rate"),
        ratio_half_up(F.sum("_m"), F.count("_m") * F.lit(100), 2).alias("avg_rolling_default_rate"),
    )


# ---------------------------------------------------------------- jobs (spark, data_dir)
def term_default_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return term_default_trend(clean_loans(spark, data_dir))


def credit_band_progression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return credit_band_progression(clean_loans(spark, data_dir))


def employment_purpose_cohort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return employment_purpose_cohort(clean_loans(spark, data_dir))


def education_marital_cohort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return education_marital_cohort(clean_loans(spark, data_dir))


def rolling_default_rate_by_income_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_default_rate_by_income(clean_loans(spark, data_dir))


# ---------------------------------------------------------------- vintages
def vintage_default_curves(loans: DataFrame) -> DataFrame:
    """Share of each month's new loans that has defaulted by every month on book, over all delivered rows.

    A loan stays defaulted from its first row that says so. Loans are reduced to counts per vintage and month of
    default; a vintage's curve is then read off those few counts.
    """
    per_loan = loans.groupBy("LoanID").agg(
        utc_month(F.min("as_of")).alias("vintage"), utc_month(F.min(F.when(col("DefaultFlag") == 1, col("as_of")))).alias("defaulted"), F.max("as_of").alias("latest")
    )
    counts = per_loan.groupBy("vintage", months_apart(col("defaulted"), col("vintage")).alias("after")).agg(F.count("*").alias("n"), F.max("latest").alias("latest"))
    vintages = counts.groupBy("vintage").agg(
        F.sum("n").alias("loans"), F.collect_list(F.when(col("after").isNotNull(), F.struct("after", "n"))).alias("steps"), F.max("latest").alias("latest")
    )
    last = utc_month(F.max("latest").over(Window.partitionBy()))
    months = vintages.withColumn("last", last).select("*", F.explode(F.sequence(F.lit(0), months_apart(col("last"), col("vintage")))).alias("months_on_book"))
    by_then = F.filter("steps", lambda step: step["after"] <= col("months_on_book"))
    defaults = F.aggregate(by_then, F.lit(0).cast("bigint"), lambda total, step: total + step["n"])
    curve = months.select("vintage", "months_on_book", "loans", defaults.alias("defaults"))
    return curve.withColumn("default_rate_pct", 100 * col("defaults") / col("loans"))


def vintage_default_curves_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vintage_default_curves(read_loans(spark, data_dir))


# ---------------------------------------------------------------- life table
def default_life_table(loans: DataFrame) -> DataFrame:
    """Chance of default by each month on book, over all delivered rows.

    A loan counts as at risk from its first month until it defaults or was last seen without a default; young loans
    thus say nothing about months that they haven't reached. Loans are reduced to counts per month first.
    """
    seen = loans.groupBy("LoanID").agg(
        F.min("as_of").alias("first"), F.min(F.when(col("DefaultFlag") == 1, col("as_of"))).alias("defaulted"), F.max(F.when(col("DefaultFlag") == 0, col("as_of"))).alias("watched")
    )
    until = F.coalesce("defaulted", "watched")
    known = seen.where(until.isNotNull()).select(months_apart(utc_month(until), utc_month(col("first"))).alias("months_on_book"), col("defaulted").isNotNull().cast("bigint").alias("default"))
    ended = known.groupBy("months_on_book").agg(F.count("*").alias("ended"), F.sum("default").alias("defaults"))
    # One row per month on book: at most the span of the data.
    months = ended.agg(F.max("months_on_book").alias("last")).where("last is not null").select(F.explode(F.sequence(F.lit(0), "last")).alias("months_on_book"))
    table = months.join(ended, "months_on_book", "left").na.fill(0, ["ended", "defaults"])
    onward = Window.partitionBy().orderBy("months_on_book")
    table = table.withColumn("at_risk", F.sum("ended").over(onward.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    table = table.withColumn("hazard", col("defaults") / col("at_risk"))
    survived = F.aggregate(F.collect_list("hazard").over(onward), F.lit(1.0), lambda left, hazard: left * (1 - hazard))
    return table.select("months_on_book", "at_risk", "defaults", "hazard", (1 - survived).alias("default_probability"))


def default_life_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return default_life_table(read_loans(spark, data_dir))
