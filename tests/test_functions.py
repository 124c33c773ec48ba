"""Boundary tests of bands, rounding and decisions on one-row frames."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskbook.functions import bands as B
from riskbook.functions.numeric import half_even, half_up, ratio_half_up


def one(spark, expr, schema, value):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "score,band",
    [(299, "Poor"), (300, "Poor"), (579, "Poor"), (580, "Fair"), (669, "Fair"), (670, "Good"), (739, "Good"), (740, "Very Good"), (799, "Very Good"), (800, "Excellent"), (850, "Excellent")],
)
def test_report_credit_band(spark, score, band):
    assert one(spark, B.credit_score_band(), "CreditScore int", score) == band


@pytest.mark.parametrize("income,band", [(29999, "Low Income"), (30000, "Middle Income"), (80000, "Middle Income"), (80001, "High Income")])
def test_report_income_band(spark, income, band):
    assert one(spark, B.income_band(), "Income int", income) == band


@pytest.mark.parametrize("income,band", [(0, None), (30000, "Low Income"), (30001, "Middle Income"), (80000, "Middle Income"), (80001, "High Income")])
def test_export_income_band_is_right_closed(spark, income, band):
    assert one(spark, B.cut_income_band(), "Income int", income) == band


@pytest.mark.parametrize("dti,report,export", [(0.0, "Low DTI", None), (0.2, "Medium DTI", "Low DTI"), (0.4, "Medium DTI", "Medium DTI"), (0.41, "High DTI", "High DTI")])
def test_dti_band_families_differ_at_edges(spark, dti, report, export):
    assert one(spark, B.dti_band(), "DTIRatio double", dti) == report
    assert one(spark, B.cut_dti_band(), "DTIRatio double", dti) == export


@pytest.mark.parametrize("months,band", [(29, "Low Stability"), (30, "Lower-Mid Stability"), (60, "Lower-Mid Stability"), (61, "Upper-Mid Stability"), (90, "Upper-Mid Stability"), (91, "High Stability"), (None, "High Stability")])
def test_stability_first_match_wins(spark, months, band):
    assert one(spark, B.employment_stability_by_months(), "MonthsEmployed int", months) == band


@pytest.mark.parametrize("amount,income,band", [(199, 100, "Low Burden"), (200, 100, "Moderate Burden"), (400, 100, "Moderate Burden"), (401, 100, "High Burden")])
def test_burden_on_unrounded_ratio(spark, amount, income, band):
    df = spark.createDataFrame([(amount, income)], "LoanAmount int, Income int")
    assert df.select(B.loan_burden_category().alias("b")).first()["b"] == band


def test_risk_score_extremes(spark):
    df = spark.createDataFrame([(450, 0.5, 20000, 10), (800, 0.1, 90000, 100), (600, 0.3, 60000, 45)], "CreditScore int, DTIRatio double, Income int, MonthsEmployed int")
    assert [r["s"] for r in df.select(B.risk_score().alias("s")).collect()] == [9, 0, 4]


@pytest.mark.parametrize("prob,decision", [(0.0, None), (0.22, "Auto Approve"), (0.2201, "Manual Review"), (0.30, "Manual Review"), (0.3001, "Auto Reject"), (1.0, "Auto Reject")])
def test_model_decision(spark, prob, decision):
    assert one(spark, B.model_decision(F.col("p")), "p double", prob) == decision


@pytest.mark.parametrize("prob,decision,label", [(0.25, "Approve with Higher Interest", "Stable Customer"), (0.5, "Reject Loan", "Extra Revenue"), (0.51, "Reject Loan", "Loss Avoided"), (0.1, "Approve Loan", "Stable Customer")])
def test_application_decision_boundaries(spark, prob, decision, label):
    assert one(spark, B.application_decision(F.col("p")), "p double", prob) == decision
    assert one(spark, B.application_impact_label(F.col("p")), "p double", prob) == label


@pytest.mark.parametrize("num,den,digits,times,expected", [(1, 8, 2, 1, 0.13), (-1, 8, 2, 1, -0.13), (1, 3, 4, 100, 33.3333), (5, 0, 2, 1, None), (2, 3, 0, 1, 1.0), (1005, 1000, 2, 1, 1.01)])
def test_ratio_half_up_is_exact(spark, num, den, digits, times, expected):
    df = spark.createDataFrame([(num, den)], "n long, d long")
    got = df.select(ratio_half_up(F.col("n"), F.col("d"), digits, times).alias("r")).first()["r"]
    assert got == expected


def test_half_up_away_from_zero(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (1.25,), (None,)], "x double")
    assert [r["r"] for r in df.select(half_up(F.col("x"), 0).alias("r")).collect()] == [3.0, -3.0, 1.0, None]


def test_half_even_matches_numpy(spark):
    values = [1.255, 2.5, 3.5, 0.125, 1.005, 10.0 / 3, -2.675, 0.7450000000000001]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r["r"] for r in df.select(half_even(F.col("x"), 2).alias("r")).collect()]
    assert got == [float(np.round(v, 2)) for v in values]


def test_null_ratio_is_null_not_error(spark):
    df = spark.createDataFrame([(None, 3)], "n long, d long")
    assert df.select(ratio_half_up(F.col("n"), F.col("d"), 2).alias("r")).first()["r"] is None
