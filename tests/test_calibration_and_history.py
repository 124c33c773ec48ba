"""Calibration, loss distribution, life table and loan history, against plain versions and hand-made tables."""

import datetime
import random
from math import sqrt
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.ml.regression import IsotonicRegressionModel

from riskbook.operators import calibration, cohorts, history
from riskbook.schema import LOAN_SCHEMA


def nearest_rising(points):
    """Isotonic fit of (p, outcome): neighbours are pooled as long as a mean is above the next one."""
    blocks = []
    for p in sorted({p for p, _ in points}):
        values = [y for q, y in points if q == p]
        blocks.append([sum(values), len(values), [p]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, n, ps = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + ps]
    return {p: total / n for total, n, ps in blocks for p in ps}


def test_calibration_is_the_nearest_rising_function(spark, tmp_path):
    draw = random.Random(3)
    points = [(p, int(draw.random() < p * p)) for p in (draw.randint(0, 60) / 64 for _ in range(400))]
    fitted = calibration.fit_calibration(spark.createDataFrame(points, "p double, DefaultFlag int"))
    expected = nearest_rising(points)
    known = sorted(expected)
    middle = [((a + b) / 2, (expected[a] + expected[b]) / 2) for a, b in zip(known, known[1:])]
    asked = [*expected.items(), *middle, (-1.0, expected[known[0]]), (2.0, expected[known[-1]])]
    requests = spark.createDataFrame([(k, 1000, p) for k, (p, _) in enumerate(asked)] + [(-1, 5, None)], "request_id long, LoanAmount int, probability double")
    fitted.write().save(str(tmp_path / "saved"))
    for model in (fitted, IsotonicRegressionModel.load(str(tmp_path / "saved"))):
        got = {r["request_id"]: r for r in calibration.calibrated_applications(requests, model).collect()}
        assert [got[k]["calibrated_probability"] for k in range(len(asked))] == pytest.approx([f for _, f in asked], abs=1e-12)
    assert got[0]["expected_loss"] == pytest.approx(1000 * asked[0][1]) and got[-1]["expected_loss"] is None
    assert sum(expected[p] for p, _ in points) == pytest.approx(sum(y for _, y in points))
    assert calibration.calibrated_applications(requests, None).where("expected_loss is not null").count() == 0


def test_losses_agree_with_every_outcome_of_a_small_portfolio(spark):
    draw = random.Random(5)
    loans = [(draw.randint(10, 60), draw.choice([0.0, 0.02, 0.1, 0.3, 1.0] if k < 5 else [0.02, 0.1, 0.3])) for k in range(250)]
    normal, total = NormalDist(), sum(a for a, _ in loans)
    exact = np.zeros(total + 1)
    states = np.linspace(-6, 6, 121)
    for z in states:
        at = np.r_[1.0, np.zeros(total)]
        for amount, d in loans:
            q = normal.cdf((normal.inv_cdf(d) + sqrt(0.15) * z) / sqrt(0.85)) if 0 < d < 1 else d
            lost = np.r_[np.zeros(amount), at[:-amount]]
            at = (1 - q) * at + q * lost
        exact += at * normal.pdf(z) * (states[1] - states[0])
    below = np.cumsum(exact)
    rows = calibration.loss_distribution(spark.createDataFrame([*loans, (None, 0.5), (7, None)], "LoanAmount int, d double")).orderBy("level").collect()
    for row in rows:
        assert row["loss"] == pytest.approx(int(np.searchsorted(below, row["level"])), rel=0.005, abs=1)
        assert row["expected_loss"] == pytest.approx(sum(a * d for a, d in loans))
    assert {tuple(r)[1:] for r in calibration.loss_distribution(spark.createDataFrame([], "LoanAmount int, d double")).collect()} == {(0.0, 0.0)}


def extracts(spark, rows):
    """rows: (LoanID, month of 2026, DefaultFlag, Income)."""
    month = lambda m: datetime.datetime(2026, m, 28, 23)
    full = [tuple({"LoanID": i, "as_of": month(m), "DefaultFlag": d, "Income": income}.get(f.name) for f in LOAN_SCHEMA.fields) for i, m, d, income in rows]
    return spark.createDataFrame(full, LOAN_SCHEMA)


def test_life_table_by_hand(spark):
    rows = [("A", 1, 0, 1), ("A", 3, 1, 1), ("A", 5, 0, 1), ("B", 1, 0, 1), ("B", 1, 0, 1), ("C", 2, 0, 1), ("C", 6, 0, 1), ("D", 4, 1, 1), ("E", 4, None, 1), ("F", 1, None, 1), ("F", 3, 0, 1)]
    got = [tuple(r) for r in cohorts.default_life_table(extracts(spark, rows)).orderBy("months_on_book").collect()]
    later = 1 - 0.8 * (1 - 1 / 3)
    assert [r[:3] for r in got] == [(0, 5, 1), (1, 3, 0), (2, 3, 1), (3, 1, 0), (4, 1, 0)]
    assert [r[4] for r in got] == pytest.approx([0.2, 0.2, later, later, later])
    assert cohorts.default_life_table(extracts(spark, rows).limit(0)).count() == 0


def test_history_is_the_same_in_any_order_of_delivery(spark):
    rows = [("A", 1, 0, 10), ("A", 2, 0, 20), ("A", 3, 0, 10), ("A", 4, 0, 10), ("B", 1, None, None), ("B", 2, None, None), ("B", 5, 1, None), ("C", 3, 0, 1)]
    read = lambda table: sorted((r["LoanID"], r["valid_from"].month, r["valid_to"] and r["valid_to"].month, r["Income"], r["DefaultFlag"]) for r in table.collect())
    whole = [("A", 1, 2, 10, 0), ("A", 2, 3, 20, 0), ("A", 3, None, 10, 0), ("B", 1, 5, None, None), ("B", 5, None, None, 1), ("C", 3, None, 1, 0)]
    assert read(history.loan_versions(extracts(spark, rows + rows[:3]))) == whole
    late = [rows[k] for k in (0, 2, 3, 4, 6)]
    first = history.loan_versions(extracts(spark, late))
    assert read(history.with_delivery(first, extracts(spark, [rows[1], rows[5], rows[7]]))) == whole
    then = history.book_as_of(history.loan_versions(extracts(spark, rows)), datetime.datetime(2026, 2, 28, 23))
    assert sorted((r["LoanID"], r["Income"]) for r in then.collect()) == [("A", 20), ("B", None)]
