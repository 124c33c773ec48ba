"""What to set aside per running loan for defaults in the next year and until maturity, as the balance is paid down."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.functions.dates import months_apart, utc_month
from riskbook.operators.calibration import book_calibration, calibrated
from riskbook.operators.scoring import scored_export_frame
from riskbook.sources.tables import read_loans

col = F.col


def balance_after(months: Column) -> Column:
    """What is left of ``LoanAmount`` after some of ``LoanTerm`` equal instalments at the monthly rate ``r``."""
    left = F.when(col("r") == 0, 1 - months / col("LoanTerm")).otherwise(
        (F.pow(1 + col("r"), col("LoanTerm")) - F.pow(1 + col("r"), months)) / (F.pow(1 + col("r"), col("LoanTerm")) - 1)
    )
    return F.when(months >= col("LoanTerm"), 0.0).otherwise(col("LoanAmount") * left)


def expected_loss(months: Column) -> Column:
    """Discounted loss from defaults in the next ``months`` months of a loan that is still running.

    A loan that defaults loses the balance of the month before; each month takes the share ``h`` of the loans left."""

    def with_month(total: Column, i: Column) -> Column:
        return total + F.pow(1 - col("h"), i) * col("h") * balance_after(col("months_on_book") + i) / F.pow(1 + col("r"), i + 1)

    ahead = F.when(months > 0, F.sequence(F.lit(0), months - 1)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(ahead, F.lit(0.0), with_month)


def loan_loss_provisions(loans: DataFrame) -> DataFrame:
    """Balance and provisions per loan, from ``LoanID``, ``LoanAmount``, ``LoanTerm`` (above 0), ``InterestRate`` (percent a
    year), ``months_on_book`` and ``d``, the chance of default over the whole term. Without ``d`` the provisions are null."""
    rows = loans.withColumn("r", col("InterestRate").cast("double") / 1200).withColumn("h", 1 - F.pow(1 - col("d"), 1 / col("LoanTerm")))
    left = F.greatest(col("LoanTerm") - col("months_on_book"), F.lit(0))
    return rows.select(
        "LoanID",
        "months_on_book",
        balance_after(col("months_on_book")).alias("balance"),
        expected_loss(F.least(left, F.lit(12))).alias("provision_12m"),
        expected_loss(left).alias("provision_lifetime"),
    )


def months_on_book(loans: DataFrame) -> DataFrame:
    """Calendar months from each loan's first extract to the newest extract of all."""
    newest = loans.agg(F.max("as_of")).first()[0]
    first = loans.groupBy("LoanID").agg(F.min("as_of").alias("first"))
    return first.select("LoanID", months_apart(utc_month(F.lit(newest).cast("timestamp")), utc_month(col("first"))).alias("months_on_book"))


def loan_loss_provisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provisions for every scored loan that hasn't defaulted."""
    running = scored_export_frame(spark, data_dir).where("DefaultFlag = 0 and LoanTerm > 0").select("LoanID", "LoanAmount", "LoanTerm", "InterestRate", "p")
    rows = calibrated(running, book_calibration(spark, data_dir), "p", "d")
    return loan_loss_provisions(rows.join(months_on_book(read_loans(spark, data_dir)), "LoanID"))
