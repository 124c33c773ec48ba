"""CSV files of applicants, label repair, vintage curves, drift and cut-offs on a few rows made up for the tests."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from riskbook.operators.cohorts import vintage_default_curves
from riskbook.operators.dashboards import decision_cutoff_comparison
from riskbook.operators import drift as drift_module
from riskbook.operators.drift import application_drift
from riskbook.operators.pareto import purpose_loss_pareto
from riskbook.operators.quality import loan_label_repair, unknown_labels
from riskbook.schema import APPLICANT_COLUMNS, APPLICATION_SCHEMA, LOAN_SCHEMA
from riskbook.sources.csv_files import applicants, file_records, unreadable_records
from riskbook.sources.tables import read_applicant_csv

HEADER = ",".join(APPLICANT_COLUMNS)
ONE = "30,52000.0,90000,700,12,2,9.50,36,.3,PhD,Full-time,Single,No,No,\"Kitchen, \"\"new\"\"\nand large\",Yes"
TWO = "n/a,-5,,7e2, 12,2,9.50,36,0.3,,Full-time ,Single,No,No,Home,Yes"


def _records(spark, *contents):
    return file_records(spark.createDataFrame(list(enumerate(contents)), "file_id bigint, content string"))


def test_csv_cells_keep_text_and_drop_odd_numbers(spark):
    first, second = applicants(_records(spark, f"{HEADER}\n{ONE}\n{TWO}\n")).orderBy("row_no").collect()
    assert tuple(first)[1:11] == (1, 30.0, 52000.0, 90000.0, 700.0, 12.0, 2.0, 9.5, 36.0, 0.3)
    assert first["LoanPurpose"] == 'Kitchen, "new"\nand large'
    assert [second[c] for c in ("Age", "Income", "LoanAmount", "CreditScore", "MonthsEmployed")] == [None, -5.0, None, None, None]
    assert second["Education"] is None and second["EmploymentType"] == "Full-time "


def test_csv_column_order_quotes_and_line_ends_change_nothing(spark):
    plain = "Age,Income,HasCoSigner\n30,5,Yes\n31,,No\n"
    other = '\ufeff"HasCoSigner","Notes","Income","Age"\r\n\r\n"Yes","x","5","30"\r\n"No","y","","31"\r\n\r\n'
    rows = applicants(_records(spark, plain, other)).drop("file_id").collect()
    assert len(rows) == 4
    assert {tuple(r) for r in rows[:2]} == {tuple(r) for r in rows[2:]}


def test_csv_records_of_a_wrong_length_are_set_aside_but_counted(spark):
    records = _records(spark, "Age,Income\n1,2\n1,2,3\n4\n5,6", "", None, "Age,Income\n")
    assert [(r["row_no"], r["Age"]) for r in applicants(records).orderBy("row_no").collect()] == [(1, 1.0), (4, 5.0)]
    assert [(r["row_no"], r["cells"]) for r in unreadable_records(records).orderBy("row_no").collect()] == [(2, ["1", "2", "3"]), (3, ["4"])]


def test_csv_folder_is_read_by_column_name(spark, tmp_path):
    names = APPLICANT_COLUMNS[::-1]
    cells = dict(zip(APPLICANT_COLUMNS, ["30", "52000", "90000", "700", "12", "2", "9.50", "36", "0.3", "PhD", "Full-time", "Single", "No", "No", '"Kitchen, ""new"""', "Yes"]))
    (tmp_path / "upload.csv").write_text(",".join(names) + "\n" + ",".join(cells[n] for n in names) + "\n")
    row = read_applicant_csv(spark, str(tmp_path)).first()
    assert (row["Age"], row["Income"], row["LoanPurpose"]) == (30, 52000, 'Kitchen, "new"')


def _loans(spark, rows):
    return spark.createDataFrame([tuple(row.get(f.name) for f in LOAN_SCHEMA.fields) for row in rows], LOAN_SCHEMA)


def test_labels_are_repaired_and_others_left(spark):
    changes = {
        "Education": [("Bachelors", "Bachelor's"), (" HIGH-school\t", "High School"), ("Master’s", "Master's"), ("MBA", "MBA"), (None, None)],
        "HasMortgage": [("Y", "Yes"), (" n ", "No"), ("yes", "Yes"), ("maybe", "maybe"), ("No", "No")],
        "LoanPurpose": [("Medical", "Medical"), ("home", "Home"), ("Y", "Y"), ("", ""), ("Auto", "Auto")],
    }
    book = _loans(spark, [{"LoanID": str(i), **{c: pairs[i][0] for c, pairs in changes.items()}} for i in range(5)])
    repaired = loan_label_repair(book)
    for column, pairs in changes.items():
        assert [r[0] for r in repaired.orderBy("LoanID").select(column).collect()] == [right for _, right in pairs]
    assert loan_label_repair(repaired).exceptAll(repaired).count() == 0
    assert {tuple(r) for r in unknown_labels(repaired).collect()} == {
        ("Education", "MBA", 1), ("HasMortgage", "maybe", 1), ("LoanPurpose", "Medical", 1), ("LoanPurpose", "Y", 1), ("LoanPurpose", "", 1),
    }


def test_vintages_count_a_default_from_its_first_month(spark):
    end = lambda month: datetime.datetime(2026, month, 28, 23)
    rows = [("A", 1, 0), ("A", 2, 1), ("A", 3, 0), ("B", 1, None), ("B", 1, None), ("C", 3, 1), ("D", 4, 0)]
    curves = vintage_default_curves(_loans(spark, [{"LoanID": key, "as_of": end(month), "DefaultFlag": flag} for key, month, flag in rows]))
    got = sorted((r["vintage"].month, r["months_on_book"], r["loans"], r["defaults"], r["default_rate_pct"]) for r in curves.collect())
    assert got == [
        (1, 0, 2, 0, 0.0), (1, 1, 2, 1, 50.0), (1, 2, 2, 1, 50.0), (1, 3, 2, 1, 50.0),
        (3, 0, 1, 1, 100.0), (3, 1, 1, 1, 100.0), (4, 0, 1, 0, 0.0),
    ]


def test_deciles_put_each_distinct_value_in_order_once(spark, monkeypatch):
    ordered, running_totals = [], drift_module.running_totals

    def noted(rows, *args, **options):
        ordered.append(rows.count())
        return running_totals(rows, *args, **options)

    monkeypatch.setattr(drift_module, "running_totals", noted)
    book = spark.createDataFrame([(k % 7,) for k in range(100)] + [(None,)], "Income int")
    assert drift_module.deciles(book, ["Income"]) == {"Income": [0, 1, 1, 2, 3, 4, 4, 5, 6]}
    assert ordered == [7]


def test_drift_is_the_stability_index_over_deciles_and_labels(spark):
    ages = [20, 20, 25, 30, 35, 40, 45, 50, 55, 60, 65, None]
    book = _loans(spark, [{"LoanID": str(i), "Age": age, "Education": "PhD" if i % 2 else "MBA"} for i, age in enumerate(ages)])
    seen = [20, 21, 70, None, 70]
    day = datetime.datetime(2026, 5, 31, 12)
    apps = [(i, None, day, age, *[None] * 8, "PhD", *[None] * 6) for i, age in enumerate(seen)]
    drift = application_drift(spark.createDataFrame(apps + apps[:2], APPLICATION_SCHEMA), book)
    got = {r["column_name"]: (r["month"], r["applications"], r["psi"]) for r in drift.collect()}

    known = sorted(age for age in ages if age is not None)
    cuts = [next(v for v in known if 10 * sum(w <= v for w in known) >= i * len(known)) for i in range(1, 10)]
    place = lambda age: None if age is None else sum(cut < age for cut in cuts)

    def index(a, b):
        share = lambda group, k: max(group.count(k) / len(group), 0.0001)
        return sum((share(a, k) - share(b, k)) * math.log(share(a, k) / share(b, k)) for k in set(a) | set(b))

    assert len(got) == len(APPLICANT_COLUMNS)
    assert got["Age"] == (datetime.date(2026, 5, 1), 5, pytest.approx(index([*map(place, seen)], [*map(place, ages)])))
    assert got["Education"][2] == pytest.approx(index(["PhD"] * 5, ["PhD", "MBA"] * 6))
    assert got["Income"][2] == 0


def test_both_cutoffs_belong_to_the_review(spark):
    rows = [(0.2499, "Manual Review", 1, 10), (0.25, "Manual Review", 0, 20), (0.3, "Manual Review", 1, 30), (0.5, "Auto Reject", 1, 40), (0.0, None, 0, 5)]
    export = spark.createDataFrame(rows, "predicted_default_probability double, model_decision string, DefaultFlag int, expected_loss bigint")
    got = {(r["policy"], r["decision"]): tuple(r)[2:] for r in decision_cutoff_comparison(export).collect()}
    assert got == {
        ("0.25/0.30", "Auto Approve"): (2, 1, 50.0, 15), ("0.25/0.30", "Manual Review"): (2, 1, 50.0, 50), ("0.25/0.30", "Auto Reject"): (1, 1, 100.0, 40),
        ("0.25/0.50", "Auto Approve"): (2, 1, 50.0, 15), ("0.25/0.50", "Manual Review"): (3, 2, pytest.approx(200 / 3), 90), ("0.25/0.50", "Auto Reject"): (0, 0, None, 0),
        ("0.22/0.30", "Auto Approve"): (0, 0, None, 0), ("0.22/0.30", "Manual Review"): (3, 2, pytest.approx(200 / 3), 60), ("0.22/0.30", "Auto Reject"): (1, 1, 100.0, 40),
    }


def test_purposes_without_known_outcomes_take_no_part_in_the_shares(spark):
    rows = [{"LoanPurpose": "Home", "LoanAmount": 30, "DefaultFlag": 1}, {"LoanPurpose": "Auto", "LoanAmount": 10, "DefaultFlag": 1}, {"LoanPurpose": "Boat", "LoanAmount": 5}]
    got = {r["LoanPurpose"]: tuple(r)[1:] for r in purpose_loss_pareto(_loans(spark, rows)).collect()}
    assert got == {"Home": (30, 75.0, 75.0), "Auto": (10, 25.0, 100.0), "Boat": (None, None, None)}
