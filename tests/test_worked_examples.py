"""Reports over a few loans whose expected rows were worked out by hand."""

import datetime
import decimal

import pytest
from pyspark.sql import functions as F
from riskbook.operators.loan_book import loan_book
from riskbook.operators.profiling import numeric_correlation_matrix
from riskbook.plans.ask import UnsafeQuery, agent_question_answering_job, readonly_sql
from riskbook.schema import LOAN_SCHEMA

USUAL = {
    "Age": 40, "Income": 60000, "LoanAmount": 120000, "CreditScore": 700, "MonthsEmployed": 50, "NumCreditLines": 3,
    "InterestRate": decimal.Decimal("10.00"), "LoanTerm": 36, "DTIRatio": 0.3, "Education": "PhD", "EmploymentType": "Full-time",
    "MaritalStatus": "Single", "HasMortgage": "No", "HasDependents": "No", "LoanPurpose": "Home", "HasCoSigner": "No",
    "DefaultFlag": 0, "as_of": datetime.datetime(2026, 1, 31, 23),
}


@pytest.fixture(scope="module")
def loans(spark):
    changes = {
        "USUAL": {},
        "EDGES": {"Income": 30000, "CreditScore": 580, "DTIRatio": 0.2, "MonthsEmployed": 30, "LoanAmount": 60000, "DefaultFlag": 1},
        "WORST": {"Income": 29999, "CreditScore": 499, "DTIRatio": 0.41, "MonthsEmployed": 29, "LoanAmount": 119997, "DefaultFlag": 1},
        "BEST": {"Income": 80001, "CreditScore": 800, "DTIRatio": 0.19, "MonthsEmployed": 91, "LoanAmount": 1, "DefaultFlag": None},
        "NOSCORE": {"CreditScore": 299}, "NOINCOME": {"Income": 0}, "NODTI": {"DTIRatio": None},
    }
    rows = [{**USUAL, **change, "LoanID": key} for key, change in changes.items()]
    return spark.createDataFrame([tuple(row[f.name] for f in LOAN_SCHEMA.fields) for row in rows], LOAN_SCHEMA)


def test_a_constant_column_has_no_correlation(loans):
    got = {(r["column_a"], r["column_b"]): r["correlation"] for r in numeric_correlation_matrix(loans.where("DefaultFlag is not null").withColumn("DTIRatio", F.lit(0.1))).collect()}
    assert got["DTIRatio", "DTIRatio"] is None and got["Income", "DTIRatio"] is None and got["Income", "Income"] == 1.0


@pytest.mark.parametrize(
    "sql",
    ["SELECT java_method('java.lang.System', 'getProperty', 'user.name')", "SELECT `reflect`('java.lang.System', 'lineSeparator') FROM loan_default",
     "SELECT * FROM text.`/etc/hostname`", "SELECT (SELECT max(value) FROM text.`/etc/hostname`) FROM loan_default", "SELECT * FROM other_table",
     "WITH `text./etc/hostname` AS (SELECT 1 a) SELECT * FROM text.`/etc/hostname`"],
)
def test_sql_reads_only_the_loan_book(spark, small_dir, sql):
    with pytest.raises(UnsafeQuery):
        readonly_sql(spark, small_dir, sql)


def test_sql_accepts_marks_inside_text(spark, small_dir):
    assert tuple(readonly_sql(spark, small_dir, "SELECT 'a;b' AS x, 'a--b' AS y FROM loan_default LIMIT 1").first()) == ("a;b", "a--b")


def test_sql_accepts_named_subqueries(spark, small_dir):
    sql = "WITH ages AS (SELECT Age FROM loan_default), `odd.name` AS (SELECT count(*) n FROM ages) SELECT n FROM `odd.name`"
    assert readonly_sql(spark, small_dir, sql).first()["n"] == loan_book(spark, small_dir).count()


def test_answers_list_every_group(spark, small_dir):
    answer = next(r["answer"] for r in agent_question_answering_job(spark, small_dir).collect() if "by education" in r["question"])
    groups = [r[0] for r in loan_book(spark, small_dir).select("Education").distinct().collect()]
    assert all(f"{group} " in answer for group in groups)
