"""Outlier scores against the exact mean over all trees, provisions against a month-by-month account."""

import pytest

from riskbook.operators.outliers import further_splits, outlier_loans
from riskbook.operators.provisions import loan_loss_provisions


def mean_depth(loan, loans, level=0):
    """Expected depth of ``loan`` over all random trees: a cut falls between two neighbours in proportion to their gap."""
    spans = [(f, sorted({x[f] for x in loans})) for f in range(len(loan)) if len({x[f] for x in loans}) > 1]
    if level == 8 or not spans:
        return level + further_splits(len(loans))
    total = 0.0
    for f, values in spans:
        for low, high in zip(values, values[1:]):
            side = [x for x in loans if (x[f] <= low) == (loan[f] <= low)]
            total += (high - low) / (values[-1] - values[0]) / len(spans) * mean_depth(loan, side, level + 1)
    return total


def test_scores_are_near_the_mean_over_all_trees(spark):
    loans = [(1.0, 0.0), (2.0, 0.0), (2.0, 0.0), (3.0, 1.0), (2.5, 0.0), (40.0, 1.0)]
    rows = [(f"L{i}", list(x)) for i, x in enumerate(loans)]
    got = {r["LoanID"]: r["outlier_score"] for r in outlier_loans(spark.createDataFrame(rows, "LoanID string, features array<double>")).collect()}
    for i, loan in enumerate(loans):
        assert got[f"L{i}"] == pytest.approx(2 ** (-mean_depth(loan, loans) / further_splits(len(loans))), rel=0.04)
    assert got["L1"] == got["L2"] and max(got, key=got.get) == "L5"
    turned = outlier_loans(spark.createDataFrame(rows[::-1], "LoanID string, features array<double>").repartition(3)).collect()
    assert {r["LoanID"]: r["outlier_score"] for r in turned} == got


def test_one_loan_has_no_score_and_no_loans_give_no_rows(spark):
    one = spark.createDataFrame([("A", [1.0])], "LoanID string, features array<double>")
    assert [tuple(r) for r in outlier_loans(one).collect()] == [("A", None)]
    assert outlier_loans(one.where("false")).collect() == []


def account(amount, term, rate, k, d):
    """Balance after ``k`` instalments, and the discounted losses of the next year and of all months left."""
    r, h = rate / 1200, 1 - (1 - d) ** (1 / term)
    instalment = amount * r / (1 - (1 + r) ** -term) if r else amount / term
    balances = [amount]
    for _ in range(term):
        balances.append(balances[-1] * (1 + r) - instalment)
    losses = [(1 - h) ** (m - k - 1) * h * balances[m - 1] / (1 + r) ** (m - k) for m in range(k + 1, term + 1)]
    return (balances[k] if k < term else 0.0), sum(losses[:12]), sum(losses)


def test_provisions_follow_the_account_month_by_month(spark):
    cases = [(10_000, 36, 12.5, 5, 0.2), (10_000, 36, 0.0, 30, 0.2), (5_000, 12, 3.0, 12, 0.5), (5_000, 12, 3.0, 40, 0.5), (7_000, 6, 9.0, 0, 0.0), (7_000, 6, 9.0, 0, 1.0), (9_000, 360, 0.01, 1, 0.3)]
    rows = [(str(i), *case) for i, case in enumerate(cases)] + [("none", 100, 12, 1.0, 1, None)]
    schema = "LoanID string, LoanAmount int, LoanTerm int, InterestRate double, months_on_book int, d double"
    got = {r["LoanID"]: r for r in loan_loss_provisions(spark.createDataFrame(rows, schema)).collect()}
    for i, case in enumerate(cases):
        assert [got[str(i)][c] for c in ("balance", "provision_12m", "provision_lifetime")] == pytest.approx(account(*case), rel=1e-8, abs=1e-6)
    assert got["none"]["provision_12m"] is None and got["none"]["balance"] > 0
