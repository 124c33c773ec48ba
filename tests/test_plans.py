"""Physical-plan properties the jobs rely on at scale."""

from riskbook.operators.anomaly import zscore_anomalies
from riskbook.operators.portfolio import credit_dti_matrix, loan_preview
from riskbook.operators.loan_book import loan_book


def plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def loan_book_of(df):
    from riskbook.operators.loan_book import latest_loans

    return latest_loans(df)


def test_scan_reads_only_needed_columns(spark, small_dir):
    from riskbook.operators.portfolio import default_count_summary

    text = plan(default_count_summary(loan_book(spark, small_dir)))
    read = text[text.index("ReadSchema") :].splitlines()[0]
    assert "DefaultFlag" in read and "Income" not in read


def test_preview_is_a_top_n(spark, small_dir):
    assert "TakeOrderedAndProject" in plan(loan_preview(loan_book(spark, small_dir)))
