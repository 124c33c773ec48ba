"""Drift of incoming applicants away from the loan book.

The population stability index compares how two groups spread over the same classes: a tenth of the book each
for numbers, the known labels for texts. Rows are only counted per class; what is compared afterwards grows with
months and columns, not with rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.functions.dates import utc_month
from riskbook.operators.loan_book import loan_book
from riskbook.operators.prefix import running_totals
from riskbook.operators.quantiles import long_values
from riskbook.schema import APPLICANT_COLUMNS, CANONICAL_LABELS, NUMERIC_INPUTS
from riskbook.session import materialize
from riskbook.sources.tables import read_applications

col = F.col

#: Smallest share that a class counts with, so that an empty class doesn't make the index infinite.
LEAST_SHARE = 0.0001


def deciles(book: DataFrame, columns: list[str]) -> dict[str, list[float]]:
    """Nine values per column: the smallest ones that at least 1/10, 2/10, ... of its values don't exceed."""
    # Written first, because the running totals read their input several times.
    values = materialize(long_values(book, columns).groupBy("column_name", "value").agg(F.count("*").alias("n")), "value-counts")
    counts = running_totals(values, ["value"], {"n": col("n")}, partition=["column_name"], keys_unique=True)
    totals = values.groupBy("column_name").agg(F.sum("n").alias("total"))
    reached = counts.join(totals, "column_name")
    cuts = [F.min(F.when(10 * col("cum_n") >= i * col("total"), col("value"))).alias(f"d{i}") for i in range(1, 10)]
    return {row[0]: list(row[1:]) for row in reached.groupBy("column_name").agg(*cuts).collect()}


def attribute_cell(name: str, cuts: dict[str, list[float]]) -> Column:
    """What decides the class of an attribute: a ``value`` and the deciles it is compared with, or the class itself as
    ``label``. Unknown texts share one class."""
    number = name in NUMERIC_INPUTS
    known = F.when(col(name).isNull(), "null").when(col(name).isin(CANONICAL_LABELS.get(name, [])), F.concat(F.lit("="), col(name))).otherwise("other")
    return F.struct(
        F.lit(name).alias("column_name"),
        (col(name) if number else F.lit(None)).cast("double").alias("value"),
        F.array(*map(F.lit, cuts.get(name, []))).cast("array<double>").alias("deciles"),
        (F.lit(None).cast("string") if number else known).alias("label"),
    )


def class_counts(rows: DataFrame, cuts: dict[str, list[float]], group: list[str]) -> DataFrame:
    """Per group and column: ``n`` rows and ``classes``, a map from class to its rows. The class of a number is how many
    deciles lie below it; nulls are a class of their own."""
    # Numbers are compared after the columns became rows: one small expression, which is compiled, instead of one per column.
    cells = rows.select(*group, F.inline(F.array(*[attribute_cell(name, cuts) for name in APPLICANT_COLUMNS])))
    below = sum((F.when(col("value") > F.get("deciles", F.lit(i)), 1).otherwise(0) for i in range(9)), F.lit(0))
    found = F.coalesce("label", F.when(col("value").isNull(), "null"), below.cast("string")).alias("class")
    counted = cells.select(*group, "column_name", found).groupBy(*group, "column_name", "class").agg(F.count("*").alias("n"))
    return counted.groupBy(*group, "column_name").agg(F.sum("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("class", "n"))).alias("classes"))


def application_drift(apps: DataFrame, book: DataFrame) -> DataFrame:
    """Stability index of every applicant column per month of receipt against the loan book. Re-sent requests
    count once."""
    cuts = deciles(book, NUMERIC_INPUTS)
    requests = apps.dropDuplicates(["request_id"]).withColumn("month", utc_month(col("received_at")))
    months = class_counts(requests, cuts, ["month"])
    base = class_counts(book, cuts, []).select("column_name", col("n").alias("book_n"), col("classes").alias("book_classes"))

    def share(classes: str, total: str, name: Column) -> Column:
        return F.greatest(F.coalesce(F.try_element_at(classes, name), F.lit(0)) / col(total), F.lit(LEAST_SHARE))

    def part(name: Column) -> Column:
        a, b = share("classes", "n", name), share("book_classes", "book_n", name)
        return (a - b) * F.ln(a / b)

    names = F.array_sort(F.array_union(F.map_keys("classes"), F.coalesce(F.map_keys("book_classes"), F.array().cast("array<string>"))))
    psi = F.aggregate(F.transform(names, part), F.lit(0.0), lambda total, x: total + x)
    return months.join(base, "column_name", "left").select("month", "column_name", col("n").alias("applications"), psi.alias("psi"))


def application_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return application_drift(read_applications(spark, data_dir), loan_book(spark, data_dir))
