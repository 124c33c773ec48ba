"""Concentration (Pareto) reports: how much of the defaults, customers and losses the riskiest
scores capture, and each loan purpose's share of default loss.

Both aggregate first. Risk scores are at most ten; purposes hold free text, so their running sums are spread
over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbook.functions.numeric import ratio_half_up, sql_ratio_half_up
from riskbook.operators.features import clean_loans
from riskbook.operators.prefix import running_totals
from riskbook.session import materialize

col = F.col


def risk_score_pareto(fd: DataFrame) -> DataFrame:
    """Cumulative defaults, customers and losses from the highest risk score down."""
    g = fd.groupBy("risk_score").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.sum("DefaultFlag").cast("bigint").alias("total_defaults"),
        ratio_half_up(F.sum("DefaultFlag"), F.count("DefaultFlag"), 2, 100).alias("default_rate_pct"),
        F.sum(col("LoanAmount").cast("bigint") * col("DefaultFlag")).alias("total_loss"),
    )
    down = Window.orderBy(col("risk_score").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    w = g.select(
        "*",
        F.sum("total_defaults").over(down).alias("cumulative_defaults"),
        F.sum("total_customers").over(down).alias("cumulative_customers"),
        F.sum("total_loss").over(down).alias("cumulative_loss"),
        F.sum("total_defaults").over(everything).alias("_all_d"),
        F.sum("total_customers").over(everything).alias("_all_c"),
    )
    captures = (col("cumulative_defaults").cast("decimal(38,0)") * 100) >= (col("_all_d").cast("decimal(38,0)") * 80)
    return w.select(
        "risk_score",
        "total_customers",
        "total_defaults",
        "default_rate_pct",
        "total_loss",
        col("cumulative_defaults").cast("bigint").alias("cumulative_defaults"),
        col("cumulative_customers").cast("bigint").alias("cumulative_customers"),
        col("cumulative_loss").cast("bigint").alias("cumulative_loss"),
        ratio_half_up(col("cumulative_defaults"), col("_all_d"), 1, 100).alias("pct_defaults_captured"),
        ratio_half_up(col("cumulative_customers"), col("_all_c"), 1, 100).alias("pct_customers_captured"),
        F.when((col("_all_d") > 0) & captures, "Captures 80%+ of Defaults").otherwise("—").alias("pareto_flag"),
    )


def purpose_loss_pareto(fd: DataFrame) -> DataFrame:
    """Each purpose's share of default loss and the cumulative share from the largest loss down; purposes whose
    outcomes are all pending have neither."""
    g = fd.groupBy("LoanPurpose").agg(F.sum(col("LoanAmount").cast("bigint") * col("DefaultFlag")).alias("total_loss"))
    g = materialize(g.withColumn("_smaller", -col("total_loss")), "purpose_losses")
    total = g.agg(F.sum("total_loss").alias("_all"))  # one row
    down = running_totals(g, ["_smaller", "LoanPurpose"], {"loss": col("total_loss")}, keys_unique=True, carry=["total_loss"])
    return down.crossJoin(F.broadcast(total)).select(
        "LoanPurpose",
        "total_loss",
        ratio_half_up(col("total_loss"), col("_all"), 2, 100).alias("pct_of_total_loss"),
        F.when(col("total_loss").isNotNull(), ratio_half_up(col("cum_loss"), col("_all"), 1, 100)).alias("cumulative_loss_pct"),
    )


def risk_score_pareto_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk_score_pareto(clean_loans(spark, data_dir))


def purpose_loss_pareto_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return purpose_loss_pareto(clean_loans(spark, data_dir))
