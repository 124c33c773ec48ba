"""Every version of every loan with the time it was valid.

Neighbouring extracts of a loan that agree in all columns are one version. A version remembers which extracts
confirmed it, so a late extract can still split it: the history comes out the same in whatever order the
deliveries arrive.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbook.schema import LOAN_COLUMNS
from riskbook.session import materialize
from riskbook.sources.tables import read_loans

col = F.col
VALUES = [c for c in LOAN_COLUMNS if c not in ("LoanID", "as_of")]
HISTORY_COLUMNS = ["LoanID", *VALUES, "valid_from", "valid_to"]


def loan_versions(rows: DataFrame) -> DataFrame:
    """History of the loans in ``rows`` (extract rows in any order, repeats allowed): ``HISTORY_COLUMNS`` and
    ``confirmed``, the ``as_of`` of all extracts that hold the version. ``valid_to`` is null for the newest one."""
    by_time = Window.partitionBy("LoanID").orderBy("as_of")
    version = F.struct(*VALUES)
    changed = F.when(version.eqNullSafe(F.lag(version).over(by_time)) & (F.row_number().over(by_time) > 1), 0).otherwise(1)
    numbered = rows.select("LoanID", "as_of", version.alias("version"), changed.alias("changed"))
    numbered = numbered.withColumn("number", F.sum("changed").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    versions = numbered.groupBy("LoanID", "number").agg(F.first("version").alias("version"), F.sort_array(F.collect_set("as_of")).alias("confirmed"))
    following = F.lead(col("confirmed")[0]).over(Window.partitionBy("LoanID").orderBy("number"))
    return versions.select("LoanID", "version.*", col("confirmed")[0].alias("valid_from"), following.alias("valid_to"), "confirmed")


def with_delivery(history: DataFrame, rows: DataFrame) -> DataFrame:
    """``history`` brought up to date with further extract rows, late ones included. Only the loans delivered are
    worked out anew."""
    delivered = rows.select("LoanID").distinct()
    known = history.join(delivered, "LoanID", "left_semi").select("LoanID", *VALUES, F.explode("confirmed").alias("as_of"))
    renewed = loan_versions(known.unionByName(rows.select("LoanID", *VALUES, "as_of")))
    return history.join(delivered, "LoanID", "left_anti").unionByName(renewed)


def book_as_of(history: DataFrame, time: datetime.datetime) -> DataFrame:
    """The loan book as it stood at ``time``: one row per loan known by then."""
    valid = (col("valid_from") <= F.lit(time)) & (col("valid_to").isNull() | (col("valid_to") > F.lit(time)))
    return history.where(valid).select("LoanID", *VALUES)


def loan_book_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All delivered extracts as a history, written as a table."""
    return materialize(loan_versions(read_loans(spark, data_dir)), "loan_history").select(*HISTORY_COLUMNS)
