"""The current loan book: monthly extracts merged by LoanID, the latest extract winning.

A loan appears in one to three monthly extracts; rows arrive late and some are re-delivered.
``latest_loans`` is an order-insensitive merge: one aggregation keyed by LoanID that keeps the
row with the greatest ``as_of`` (rows sharing LoanID and as_of are identical, so exact repeats
collapse). Because the merge is a max over ``as_of``, it is associative, commutative and
idempotent: batching, replaying a batch or restarting gives the same book.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbook.schema import LOAN_COLUMNS
from riskbook.session import once_per_run
from riskbook.sources.tables import read_loans, table_path

def latest_loans(rows: DataFrame) -> DataFrame:
    """One row per LoanID: its row with the greatest ``as_of``.

    A top-1 per LoanID: ``row_number`` over LoanID ordered by ``as_of`` descending, kept where it
    is 1. Catalyst plans it as a group limit before and after the shuffle by LoanID (a loan has at
    most a few versions, so no key is hot), and columns a report does not use are pruned from the
    scan. Rows sharing LoanID and as_of are identical, so which of them is kept does not matter.
    """
    newest_first = Window.partitionBy("LoanID").orderBy(F.col("as_of").desc())
    return rows.withColumn("_version", F.row_number().over(newest_first)).where(F.col("_version") == 1).select(*LOAN_COLUMNS)


def upsert_loans(book: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of extract rows into an existing book (an older as_of never wins)."""
    rows = batch.select(*LOAN_COLUMNS)
    if book is not None:
        rows = book.select(*LOAN_COLUMNS).unionByName(rows)
    return latest_loans(rows)


def loan_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loan book of ``<data_dir>/loans.parquet`` (no validity filter), merged and written once per
    run; every report of the run reads that table."""
    return once_per_run(spark, "loan_book", [table_path(data_dir, "loans")], lambda: latest_loans(read_loans(spark, data_dir)))


LOAN_BOOK_SQL = """
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY LoanID ORDER BY as_of DESC) AS _rn FROM loans
) WHERE _rn = 1
"""


def loan_book_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all delivered extracts into the loan book and write it as a table."""
    return loan_book(spark, data_dir)
