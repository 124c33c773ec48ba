"""Approximate operators stay within their stated error; the read-only SQL entry point refuses
anything but one query; the question catalogue answers over the whole book."""

import pytest
from pyspark.sql import functions as F

from riskbook.operators.evaluation import approx_roc_auc, roc_auc
from riskbook.operators.loan_book import loan_book
from riskbook.operators.profiling import approx_numeric_quantiles
from riskbook.operators.scoring import scored_export_frame
from riskbook.plans.ask import UnsafeQuery, agent_question_answering_job, readonly_sql
from riskbook.schema import NUMERIC_INPUTS


def test_approx_quantiles_within_rank_error(spark, medium_dir):
    book = loan_book(spark, medium_dir).cache()
    approx = {(r["column_name"], r["quantile"]): r["value"] for r in approx_numeric_quantiles(book).collect()}
    for c in NUMERIC_INPUTS:
        values = book.select(F.col(c).cast("double").alias("v")).where("v IS NOT NULL")
        n = values.count()
        for q in [0.1, 0.25, 0.5, 0.75, 0.9]:
            v = approx[(c, q)]
            below = values.where(F.col("v") < v).count()
            at_or_below = values.where(F.col("v") <= v).count()
            assert below <= (q + 0.001) * n and at_or_below >= (q - 0.001) * n, (c, q, v)


def test_binned_auc_close_to_exact(spark, small_dir):
    scored = scored_export_frame(spark, small_dir)
    exact = roc_auc(scored).first()
    approx = approx_roc_auc(scored).first()
    assert (approx["positives"], approx["negatives"]) == (exact["positives"], exact["negatives"])
    assert abs(approx["auc"] - exact["auc"]) <= 0.005


def test_auc_of_negated_score_is_complement(spark, small_dir):
    scored = scored_export_frame(spark, small_dir).withColumn("neg", -F.col("p"))
    assert roc_auc(scored).first()["auc"] + roc_auc(scored, score="neg").first()["auc"] == pytest.approx(1.0, abs=1e-12)


@pytest.mark.parametrize(
    "sql",
    ["DROP TABLE loan_default", "SELECT 1; SELECT 2", "WITH a AS (SELECT 1) INSERT INTO x SELECT * FROM a", "CREATE TABLE t AS SELECT 1", ""],
)
def test_readonly_sql_refuses_non_queries(spark, small_dir, sql):
    with pytest.raises(UnsafeQuery):
        readonly_sql(spark, small_dir, sql)


def test_readonly_sql_runs_queries_over_the_book(spark, small_dir):
    got = readonly_sql(spark, small_dir, "-- count\nWITH b AS (SELECT LoanID FROM loan_default) SELECT count(*) AS n FROM b;").first()["n"]
    assert got == loan_book(spark, small_dir).count()


def test_questions_are_answered(spark, small_dir):
    rows = agent_question_answering_job(spark, small_dir).collect()
    assert all(r["generated_sql"] for r in rows)
    total = loan_book(spark, small_dir).count()
    assert str(total) in rows[0]["answer"]
