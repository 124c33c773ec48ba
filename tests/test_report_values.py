"""Reports over 60 made-up loans with ties, nulls and values on the limits, against plain Python."""

import datetime
import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from math import floor

import pytest

from riskbook.operators import  evaluation


def rounded(value, places):
    """Half away from zero, for values of at least 0 given exactly; null stays null."""
    return None if value is None else floor(Fraction(value) * 10**places + Fraction(1, 2)) / 10**places


def mean(values):
    known = [Fraction(v) for v in values if v is not None]
    return sum(known) / len(known) if known else None


def grouped(rows, *keys):
    out = defaultdict(list)
    for row in rows:
        out[tuple(row[k] for k in keys)].append(row)
    return out


defaults = lambda rows: sum(r["DefaultFlag"] or 0 for r in rows)
lost = lambda rows: sum(r["LoanAmount"] * (r["DefaultFlag"] or 0) for r in rows)
unknown = lambda rows: all(r["DefaultFlag"] is None for r in rows)
rate = lambda rows, places, scale=1: None if unknown(rows) else rounded(scale * mean(r["DefaultFlag"] for r in rows), places)


def same(report, expected, columns):
    got = sorted((tuple(r[c] for c in columns) for r in report.collect()), key=str)
    assert len(got) == len(expected)
    for found, wanted in zip(got, sorted(expected, key=str)):
        assert found == pytest.approx(wanted, abs=1e-9)


def test_classes_at_thresholds(spark):
    draw = random.Random(2)
    scored = [(draw.randint(0, 1), draw.choice([0.1, 0.25, 0.35, 0.42, 0.5, 0.55, 0.9])) for _ in range(80)]
    frame = spark.createDataFrame(scored, "DefaultFlag int, p double")
    count = lambda t, label, flagged: sum(y == label and (p >= t) == flagged for y, p in scored)
    cells = {t: {"tn": count(t, 0, False), "fp": count(t, 0, True), "fn": count(t, 1, False), "tp": count(t, 1, True)} for t in (0.5, 0.35)}
    confusion = evaluation.confusion_matrix(frame)
    assert {r["threshold"]: {c: r[c] for c in ("tn", "fp", "fn", "tp")} for r in confusion.collect()} == cells
    report = {(r["threshold"], r["row_label"]): r for r in evaluation.classification_report(confusion).collect()}
    for t, c in cells.items():
        for label, right, wrong, missed in (("1", c["tp"], c["fp"], c["fn"]), ("0", c["tn"], c["fn"], c["fp"])):
            precision, recall = right / (right + wrong), right / (right + missed)
            assert tuple(report[t, label])[2:] == pytest.approx((precision, recall, 2 * precision * recall / (precision + recall), right + missed))
        assert report[t, "accuracy"]["f1"] == pytest.approx((c["tp"] + c["tn"]) / 80) and report[t, "accuracy"]["precision"] is None
        for c in ("precision", "recall", "f1"):
            assert report[t, "macro avg"][c] == pytest.approx((report[t, "0"][c] + report[t, "1"][c]) / 2)
            assert report[t, "weighted avg"][c] == pytest.approx(sum(report[t, k][c] * report[t, k]["support"] for k in "01") / 80)

    table = {r["threshold"]: r for r in evaluation.threshold_table(frame).collect()}
    assert sorted(table) == pytest.approx([0.25, 0.3, 0.35, 0.4, 0.45, 0.5, 0.55])
    positives = sum(y for y, _ in scored)
    for t, row in table.items():
        tp, flagged = count(t, 1, True), sum(p >= t for _, p in scored)
        assert (row["precision"], row["recall"]) == pytest.approx((tp / flagged, tp / positives), abs=5.1e-4)
        assert row["defaulters_caught"] == floor(tp / positives * positives)
    curve = {r["threshold"]: (r["precision"], r["recall"]) for r in evaluation.precision_recall_curve(frame).collect()}
    assert curve == {t: pytest.approx((count(t, 1, True) / sum(p >= t for _, p in scored), count(t, 1, True) / positives)) for t in {p for _, p in scored}}

    c, got = cells[0.35], evaluation.business_impact_simulation(frame).first()
    caught = floor(positives * (c["tp"] / positives))
    wrongly = floor(caught / (c["tp"] / (c["tp"] + c["fp"]))) - caught
    assert (got["total"], got["defaulters"], got["caught"], got["missed"], got["false_positives"]) == (80, positives, caught, positives - caught, wrongly)
    assert got["net_benefit"] == pytest.approx(caught * 250000 - wrongly * 250000 * 0.125)
