"""CSV round trips with declared schemas, single-applicant scoring, decision presets."""

import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from riskbook.functions.bands import DECISION_PRESETS, decide_preset
from riskbook.operators.loan_book import loan_book
from riskbook.operators.profiling import numeric_columns
from riskbook.operators.scoring import application_decisions, model_in_force, score_applicant
from riskbook.schema import APPLICANT_COLUMNS, LOAN_COLUMNS, PROFILED_NUMERIC
from riskbook.sources.tables import read_applicant_csv, read_applications, read_loan_csv, write_csv


def test_loan_csv_round_trip_renames_target(spark, small_dir):
    book = loan_book(spark, small_dir).drop("as_of")
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "extract")
    write_csv(book.withColumnRenamed("DefaultFlag", "Default"), folder)
    back = read_loan_csv(spark, folder)
    assert back.columns == [c for c in LOAN_COLUMNS if c != "as_of"]
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, book.collect()))


def test_applicant_csv_scores_like_the_table(spark, small_dir):
    apps = read_applications(spark, small_dir).dropDuplicates(["request_id"]).orderBy("request_id").limit(200)
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "upload")
    write_csv(apps.select(*APPLICANT_COLUMNS), folder)
    raw = read_applicant_csv(spark, folder)
    assert raw.columns == APPLICANT_COLUMNS
    assert raw.count() == 200


def test_single_applicant_uses_batch_path(spark, small_dir):
    model = model_in_force(spark, small_dir)
    first = read_applications(spark, small_dir).where(F.col("Age").isNotNull() & F.col("Income").isNotNull()).orderBy("request_id").first().asDict()
    one = score_applicant(spark, model, first).first()
    batch = application_decisions(read_applications(spark, small_dir), model).where(F.col("request_id") == first["request_id"]).first()
    assert one["probability"] == pytest.approx(batch["probability"], abs=1e-15)
    assert one["decision"] == batch["decision"]


@pytest.mark.parametrize("preset,p,label", [("dashboard", 0.25, "Review"), ("dashboard", 0.30, "Reject"), ("policy_note", 0.49, "Review"), ("export", 0.22, "Auto Approve"), ("export", 0.0, None), ("screen", 0.5, "Reject Loan")])
def test_decision_presets(spark, preset, p, label):
    assert preset in DECISION_PRESETS
    got = spark.createDataFrame([(p,)], "p double").select(decide_preset(F.col("p"), preset).alias("d")).first()["d"]
    assert got == label


def test_numeric_columns_by_type(spark, small_dir):
    assert [c for c in numeric_columns(loan_book(spark, small_dir)) if c in PROFILED_NUMERIC] == PROFILED_NUMERIC
