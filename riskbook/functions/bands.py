"""Band, score and decision expressions.

Two band families exist and are named apart on purpose:

* report bands (``credit_score_band`` ...): left-closed SQL ``CASE`` ladders with inclusive
  ``BETWEEN`` ranges, evaluated on raw values, first match wins;
* export bands (``cut_*``): right-closed ``(lo, hi]`` intervals as a binning library produces
  them, evaluated on half-to-even rounded values; a value outside every interval is null.

The two disagree at the edges (income 30000 is 'Middle Income' in the report but 'Low Income' in
the export; DTI 0 is 'Low DTI' in the report but null in the export).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskbook.functions.numeric import half_even

# Report band labels in their natural order.
CREDIT_BANDS = ["Poor", "Fair", "Good", "Very Good", "Excellent"]
INCOME_BANDS = ["Low Income", "Middle Income", "High Income"]
DTI_BANDS = ["Low DTI", "Medium DTI", "High DTI"]
STABILITY_BANDS = ["Low Stability", "Lower-Mid Stability", "Upper-Mid Stability", "High Stability"]
BURDEN_CATEGORIES = ["Low Burden", "Moderate Burden", "High Burden"]
RISK_TIERS = ["Low Risk", "Medium Risk", "High Risk"]


def c(name: str) -> Column:
    return F.col(name)


# ---------------------------------------------------------------- report bands (left-closed)
def credit_score_band(score: Column | None = None) -> Column:
    s = c("CreditScore") if score is None else score
    return (
        F.when(s < 580, "Poor")
        .when(s.between(580, 669), "Fair")
        .when(s.between(670, 739), "Good")
        .when(s.between(740, 799), "Very Good")
        .otherwise("Excellent")
    )


def income_band(income: Column | None = None) -> Column:
    i = c("Income") if income is None else income
    return F.when(i < 30000, "Low Income").when(i.between(30000, 80000), "Middle Income").otherwise("High Income")


def dti_band(dti: Column | None = None) -> Column:
    d = c("DTIRatio") if dti is None else dti
    return F.when(d < F.lit(0.20), "Low DTI").when(d.between(F.lit(0.20), F.lit(0.40)), "Medium DTI").otherwise("High DTI")


def dti_segment(dti: Column | None = None) -> Column:
    """Coarser DTI segmentation of the concentration report (cut-offs 0.3 / 0.6)."""
    d = c("DTIRatio") if dti is None else dti
    return (
        F.when(d < F.lit(0.3), "Low DTI")
        .when(d.between(F.lit(0.3), F.lit(0.6)), "Moderate DTI")
        .otherwise("High DTI")
    )


def employment_stability_by_months(months: Column | None = None) -> Column:
    """Tenure bands; 60 falls in the first matching range ('Lower-Mid'); null is 'High Stability'."""
    m = c("MonthsEmployed") if months is None else months
    return (
        F.when(m < 30, "Low Stability")
        .when(m.between(30, 60), "Lower-Mid Stability")
        .when(m.between(60, 90), "Upper-Mid Stability")
        .otherwise("High Stability")
    )


def loan_burden_category(amount: Column | None = None, income: Column | None = None) -> Column:
    """Burden on the unrounded loan-to-income ratio, compared exactly in integers (income > 0)."""
    a = (c("LoanAmount") if amount is None else amount).cast("bigint")
    i = (c("Income") if income is None else income).cast("bigint")
    return F.when(a < i * 2, "Low Burden").when(a <= i * 4, "Moderate Burden").otherwise("High Burden")


def risk_score() -> Column:
    """0-9 additive score: credit (3/1/0) + DTI (2/1/0) + income (2/1/0) + tenure (2/1/0)."""
    credit = F.when(c("CreditScore") < 500, 3).when(c("CreditScore").between(500, 650), 1).otherwise(0)
    dti = F.when(c("DTIRatio") > F.lit(0.40), 2).when(c("DTIRatio").between(F.lit(0.20), F.lit(0.40)), 1).otherwise(0)
    income = F.when(c("Income") < 50000, 2).when(c("Income").between(50000, 80000), 1).otherwise(0)
    tenure = F.when(c("MonthsEmployed") < 30, 2).when(c("MonthsEmployed").between(30, 60), 1).otherwise(0)
    return (credit + dti + income + tenure).cast("int")


def band_order(band: Column) -> Column:
    """Ordinal of a credit band (Poor 1 ... Excellent 5)."""
    expr = F.lit(None).cast("int")
    for i, label in reversed(list(enumerate(CREDIT_BANDS, start=1))):
        expr = F.when(band == label, i).otherwise(expr)
    return expr


# ---------------------------------------------------------------- export bands (right-closed)
def right_closed(value: Column, edges: list[float], labels: list[str]) -> Column:
    """Label of the ``(edges[i], edges[i+1]]`` interval holding ``value``; null outside all."""
    expr = F.lit(None).cast("string")
    for lo, hi, label in reversed(list(zip(edges[:-1], edges[1:], labels))):
        cond = value > F.lit(lo)
        if hi != float("inf"):
            cond = cond & (value <= F.lit(hi))
        expr = F.when(cond, label).otherwise(expr)
    return expr


INF = float("inf")


def cut_credit_band(score: Column | None = None) -> Column:
    s = c("CreditScore") if score is None else score
    return right_closed(s, [0, 579, 669, 739, 799, 900], CREDIT_BANDS)


def cut_income_band(income: Column | None = None) -> Column:
    i = c("Income") if income is None else income
    return right_closed(i, [0, 30000, 80000, INF], INCOME_BANDS)


def cut_dti_band(dti: Column | None = None) -> Column:
    d = c("DTIRatio") if dti is None else dti
    return right_closed(d, [0, 0.20, 0.40, INF], DTI_BANDS)


def cut_loan_burden(lti: Column) -> Column:
    return right_closed(lti, [0, 2, 4, INF], BURDEN_CATEGORIES)


def cut_risk_tier(score: Column) -> Column:
    return right_closed(score, [0, 28, 38, 100], RISK_TIERS)


# Employment-type lookup of the export (unmapped spellings give null).
EMPLOYMENT_STABILITY_BY_TYPE = {
    "Full-time": "High Stability",
    "Part-time": "Lower-Mid Stability",
    "Self-employed": "Upper-Mid Stability",
    "Unemployed": "Low Stability",
}


def employment_stability_by_type(kind: Column | None = None) -> Column:
    k = c("EmploymentType") if kind is None else kind
    expr = F.lit(None).cast("string")
    for key, label in EMPLOYMENT_STABILITY_BY_TYPE.items():
        expr = F.when(k == key, label).otherwise(expr)
    return expr


def export_lti_ratio() -> Column:
    """Loan-to-income ratio rounded half to even to 2 decimals (null when income is 0)."""
    return half_even(c("LoanAmount").cast("double") / F.nullif(c("Income").cast("double"), F.lit(0.0)), 2)


# ---------------------------------------------------------------- decisions
def lending_decision(score: Column | None = None) -> Column:
    s = c("risk_score") if score is None else score
    return (
        F.when(s >= 6, "REJECT — Auto Decline")
        .when(s.between(3, 5), "REVIEW — Manual Underwriting")
        .otherwise("APPROVE — Auto Approve")
    )


def decision_reason() -> Column:
    s = c("risk_score")
    return (
        F.when((s >= 6) & (c("CreditScore") < 500) & (c("DTIRatio") > F.lit(0.4)), "Dual failure: Poor credit + Over-leveraged")
        .when((s >= 6) & (c("Income") < 50000), "Insufficient income for loan size")
        .when(s.between(3, 5) & (c("CreditScore") < 580), "Borderline credit — request collateral")
        .when(s.between(3, 5) & (c("DTIRatio") > F.lit(0.4)), "High debt load — verify income")
        .when(s <= 2, "Strong profile — fast-track")
        .otherwise("Standard review")
    )


def model_decision(prob: Column) -> Column:
    """Export decision on the 4-decimal probability: (0,.22] approve, (.22,.30] review, (.30,1] reject."""
    return right_closed(prob, [0, 0.22, 0.30, 1], ["Auto Approve", "Manual Review", "Auto Reject"])


def application_decision(prob: Column) -> Column:
    """Single-applicant screen: < 0.25 approve, < 0.5 reprice, else reject (null stays null)."""
    return (
        F.when(prob.isNull(), F.lit(None).cast("string"))
        .when(prob < F.lit(0.25), "Approve Loan")
        .when(prob < F.lit(0.5), "Approve with Higher Interest")
        .otherwise("Reject Loan")
    )


def application_impact_label(prob: Column) -> Column:
    """Impact label of the screen; note its thresholds differ from the decision (0.5 is 'Extra Revenue')."""
    return (
        F.when(prob.isNull(), F.lit(None).cast("string"))
        .when(prob > F.lit(0.5), "Loss Avoided")
        .when(prob > F.lit(0.25), "Extra Revenue")
        .otherwise("Stable Customer")
    )


def application_impact_amount(prob: Column, amount: Column) -> Column:
    return (
        F.when(prob > F.lit(0.5), amount.cast("double"))
        .when(prob > F.lit(0.25), amount.cast("double") * F.lit(0.02))
        .otherwise(F.lit(None).cast("double"))
    )


# ---------------------------------------------------------------- parameterised decision
# Approve / review / reject cut-offs on a default probability, as each surface documents them:
# (low cut-off, high cut-off, interval closure, labels).
DECISION_PRESETS = {
    "dashboard": (0.25, 0.30, "left", ("Approve", "Review", "Reject")),
    "policy_note": (0.25, 0.50, "left", ("Approve", "Review", "Reject")),
    "export": (0.22, 0.30, "right", ("Auto Approve", "Manual Review", "Auto Reject")),
    "screen": (0.25, 0.50, "left", ("Approve Loan", "Approve with Higher Interest", "Reject Loan")),
}


def decide(prob: Column, low: float, high: float, closed: str = "left", labels: tuple[str, str, str] = ("Approve", "Review", "Reject")) -> Column:
    """Three-way decision on a probability.

    ``closed="left"``: p < low, low <= p < high, p >= high. ``closed="right"``: (0, low], (low, high],
    (high, 1], with p outside (0, 1] giving null, as a right-closed binning does.
    """
    approve, review, reject = labels
    if closed == "left":
        return F.when(prob.isNull(), F.lit(None).cast("string")).when(prob < F.lit(low), approve).when(prob < F.lit(high), review).otherwise(reject)
    return right_closed(prob, [0, low, high, 1], [approve, review, reject])


def decide_preset(prob: Column, preset: str) -> Column:
    low, high, closed, labels = DECISION_PRESETS[preset]
    return decide(prob, low, high, closed, labels)
