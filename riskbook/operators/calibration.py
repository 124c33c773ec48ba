"""Probabilities that match observed default rates, and what the portfolio may lose with them.

A model trained on balanced classes ranks loans well but gives every loan too high a probability. The
calibration is the never-falling function of the probability that lies closest to the outcomes of the loan book
(isotonic regression, fitted by Spark ML). The loss distribution lets calibrated defaults depend on one common
economic factor, so that bad years show.
"""

from __future__ import annotations

from math import erf, pi, sqrt
from statistics import NormalDist

import numpy as np
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.operators.loan_book import loan_book
from riskbook.operators.scoring import decided_applications, model_in_force, one_hot_encoding, probability, scored_export_frame
from riskbook.session import new_table_path

col = F.col

#: Share of a borrower's fortune that the common factor decides.
COMMON_SHARE = 0.15
LEVELS = [0.5, 0.9, 0.95, 0.99, 0.999]
#: Loans whose chance of default is equal to a two-thousandth are summed up together.
CHANCE_STEPS = 2000


def fit_calibration(scored: DataFrame, label: str = "DefaultFlag", score: str = "p") -> IsotonicRegressionModel | None:
    """The calibration of ``score`` to ``label`` (0 or 1), or None without labelled rows. Loans with equal scores
    are one weighted point."""
    known = scored.where(col(score).isNotNull() & col(label).isNotNull())
    points = known.groupBy(col(score).alias("p")).agg(F.avg(col(label).cast("double")).alias("rate"), F.count("*").cast("double").alias("loans"))
    if points.isEmpty():
        return None
    return IsotonicRegression(featuresCol="p", labelCol="rate", weightCol="loans", predictionCol="calibrated").fit(points)


def calibrated(rows: DataFrame, calibration: IsotonicRegressionModel | None, score: str, name: str) -> DataFrame:
    """``rows`` with the calibrated value of ``score`` as ``name``: level outside the fitted loans, a straight line
    between two of them, null for a null score or without a calibration."""
    if calibration is None:
        return rows.withColumn(name, F.lit(None).cast("double"))
    return calibration.copy({calibration.featuresCol: score, calibration.predictionCol: name}).transform(rows)


def calibrated_applications(applications: DataFrame, calibration: IsotonicRegressionModel | None) -> DataFrame:
    """Scored requests (``request_id``, ``LoanAmount``, ``probability``) with calibrated probability and expected loss."""
    rows = calibrated(applications.select("request_id", "LoanAmount", "probability"), calibration, "probability", "calibrated_probability")
    return rows.withColumn("expected_loss", col("calibrated_probability") * col("LoanAmount"))


_cdf = np.vectorize(lambda x: 0.5 * (1 + erf(x / sqrt(2))), otypes=[float])


def loss_distribution(loans: DataFrame, levels: list[float] = LEVELS) -> DataFrame:
    """``level``, ``loss`` and ``expected_loss`` of a portfolio with ``LoanAmount`` and chance of default ``d`` per loan.

    ``loss`` is exceeded with probability 1 - ``level``. A defaulted loan is lost whole. Given the common factor, loans
    default independently, and their total is near normal; its mean, variance and skewness follow from sums over
    loans of like chance, at most ``CHANCE_STEPS`` + 1 rows. The result is the average over all states of the
    factor. It is meant for hundreds of loans and more. Loans without an amount or chance are left out.
    """
    amount = col("LoanAmount").cast("double")
    known = loans.where(amount.isNotNull() & col("d").isNotNull())
    sums = known.groupBy(F.floor(col("d") * CHANCE_STEPS).alias("step")).agg(
        F.sum(amount).alias("a1"), F.sum(amount**2).alias("a2"), F.sum(amount**3).alias("a3"), F.sum(amount * col("d")).alias("expected")
    )
    rows = np.array([tuple(r) for r in sums.where("a1 > 0").orderBy("step").select("a1", "a2", "a3", "expected").collect()]).reshape(-1, 4)
    if not len(rows):
        return loans.sparkSession.createDataFrame([(level, 0.0, 0.0) for level in levels], "level double, loss double, expected_loss double")
    a1, a2, a3, expected = rows.T
    chance = np.clip(expected / a1, 0, 1)
    own = np.array([NormalDist().inv_cdf(d) if 0 < d < 1 else np.copysign(np.inf, d - 0.5) for d in chance])
    factor = np.linspace(-8, 8, 4001)
    weight = np.exp(-(factor**2) / 2)
    weight /= weight.sum()
    mean, spread, skew = np.zeros((3, len(factor)))
    for k in range(len(rows)):
        q = _cdf((own[k] + sqrt(COMMON_SHARE) * factor) / sqrt(1 - COMMON_SHARE))
        mean += a1[k] * q
        spread += a2[k] * q * (1 - q)
        skew += a3[k] * q * (1 - q) * (1 - 2 * q)
    spread = np.sqrt(np.maximum(spread, (1e-9 * a1.sum()) ** 2))

    def below(loss: float) -> float:
        y = (loss - mean) / spread
        return float(weight @ (_cdf(y) - skew / spread**3 / 6 * (y**2 - 1) * np.exp(-(y**2) / 2) / sqrt(2 * pi)))

    out = []
    for level in levels:
        low, high = 0.0, float(a1.sum())
        for _ in range(50):
            middle = (low + high) / 2
            low, high = (low, middle) if below(middle) >= level else (middle, high)
        out.append((level, high, float(expected.sum())))
    return loans.sparkSession.createDataFrame(out, "level double, loss double, expected_loss double")


# ---------------------------------------------------------------- jobs (spark, data_dir)
def book_calibration(spark: SparkSession, data_dir: str) -> IsotonicRegressionModel | None:
    """Calibration of the model in force to all complete loans of the book."""
    loans = one_hot_encoding(loan_book(spark, data_dir))
    return fit_calibration(loans.select("DefaultFlag", probability(model_in_force(spark, data_dir)).alias("p")))


def calibrated_default_probabilities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrated probability and expected loss of every application. The calibration is saved for later runs."""
    calibration = book_calibration(spark, data_dir)
    if calibration is not None:
        calibration.write().save(new_table_path(spark, "calibration"))
    return calibrated_applications(decided_applications(spark, data_dir).withColumn("probability", col("Probability")), calibration)


def portfolio_loss_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What all scored loans together may lose, on average and in bad years."""
    loans = calibrated(scored_export_frame(spark, data_dir).select("LoanAmount", "p"), book_calibration(spark, data_dir), "p", "d")
    return loss_distribution(loans)
