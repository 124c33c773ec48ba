"""Data-quality checks of delivered loan rows and incoming applications.

Validation is a per-row projection: each row yields the array of rules it breaks, which is
exploded into (key, rule) quarantine rows. Failing and passing rows are split without a join, and
exact re-deliveries collapse with one distinct on the (key, rule) pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.operators.loan_book import loan_book
from riskbook.operators.scoring import decide_applications, distinct_requests, model_in_force, score_applications
from riskbook.schema import CANONICAL_LABELS, FORM_RANGES, LOAN_COLUMNS, NUMERIC_INPUTS, TEXT_INPUTS
from riskbook.session import materialize
from riskbook.sources.tables import read_applications, read_loans

col = F.col


def _rules_array(rules: list[tuple[str, Column]]) -> Column:
    """Array of the names of the rules whose condition holds (null conditions count as false)."""
    return F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]),
        lambda x: x.isNotNull(),
    )


def _unknown(column: str) -> Column:
    return col(column).isNotNull() & ~col(column).isin(*CANONICAL_LABELS[column])


LOAN_REQUIRED = ["Age", "MonthsEmployed", "NumCreditLines", "InterestRate", "LoanTerm", "DefaultFlag"] + TEXT_INPUTS


def loan_rules() -> list[tuple[str, Column]]:
    """Validity and domain rules of a delivered loan row, in report order."""
    missing = F.lit(False)
    for c in LOAN_REQUIRED:
        missing = missing | col(c).isNull()
    unknown = F.lit(False)
    for c in TEXT_INPUTS:
        unknown = unknown | _unknown(c)
    return [
        ("income_not_positive", col("Income").isNull() | (col("Income") <= 0)),
        ("amount_not_positive", col("LoanAmount").isNull() | (col("LoanAmount") <= 0)),
        ("credit_score_out_of_range", col("CreditScore").isNull() | ~col("CreditScore").between(300, 850)),
        ("dti_negative", col("DTIRatio").isNull() | (col("DTIRatio") < F.lit(0.0))),
        ("missing_value", missing),
        ("unknown_category", unknown),
    ]


def with_loan_rules(loans: DataFrame) -> DataFrame:
    return loans.withColumn("_rules", _rules_array(loan_rules()))


def loan_extract_validation(loans: DataFrame) -> DataFrame:
    """One row per distinct (LoanID, as_of, rule) broken by a delivered row."""
    flagged = with_loan_rules(loans).select("LoanID", "as_of", F.explode("_rules").alias("rule"))
    return flagged.distinct()


def passing_loans(loans: DataFrame) -> DataFrame:
    """Delivered rows that break no rule."""
    return with_loan_rules(loans).where(F.size("_rules") == 0).drop("_rules")


def rule_counts(quarantine: DataFrame) -> DataFrame:
    return quarantine.groupBy("rule").agg(F.count(F.lit(1)).alias("rows"))


def loan_extract_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine failing rows with their rules, write the passing rows and the row count per rule,
    return the quarantine."""
    loans = read_loans(spark, data_dir)
    quarantine = materialize(loan_extract_validation(loans), "loan_quarantine")
    materialize(passing_loans(loans), "loan_clean_rows")
    materialize(rule_counts(quarantine), "loan_quarantine_rule_counts")
    return quarantine


def _sql_labels(c: str) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in CANONICAL_LABELS[c])


LOAN_EXTRACT_VALIDATION_SQL = (
    "WITH r AS (SELECT DISTINCT LoanID, as_of, rule FROM ("
    + " UNION ALL ".join(
        [
            "SELECT LoanID, as_of, 'income_not_positive' AS rule FROM loans WHERE Income IS NULL OR Income <= 0",
            "SELECT LoanID, as_of, 'amount_not_positive' FROM loans WHERE LoanAmount IS NULL OR LoanAmount <= 0",
            "SELECT LoanID, as_of, 'credit_score_out_of_range' FROM loans WHERE CreditScore IS NULL OR CreditScore NOT BETWEEN 300 AND 850",
            "SELECT LoanID, as_of, 'dti_negative' FROM loans WHERE DTIRatio IS NULL OR DTIRatio < 0",
            "SELECT LoanID, as_of, 'missing_value' FROM loans WHERE " + " OR ".join(f"{c} IS NULL" for c in LOAN_REQUIRED),
            "SELECT LoanID, as_of, 'unknown_category' FROM loans WHERE "
            + " OR ".join(f"({c} IS NOT NULL AND {c} NOT IN ({_sql_labels(c)}))" for c in TEXT_INPUTS),
        ]
    )
    + ")) SELECT * FROM r"
)


# ---------------------------------------------------------------- applications
def application_rules() -> list[tuple[str, Column]]:
    """Entry-form rules of an application: ranges of numeric inputs, labels of text inputs."""
    rules = []
    for c in NUMERIC_INPUTS:
        lo, hi = FORM_RANGES[c]
        rules.append((f"{c}_missing", col(c).isNull()))
        rules.append((f"{c}_out_of_range", ~col(c).between(F.lit(lo), F.lit(hi))))
    for c in TEXT_INPUTS:
        rules.append((f"{c}_missing", col(c).isNull()))
        rules.append((f"{c}_unknown", _unknown(c)))
    return rules


def with_application_rules(apps: DataFrame) -> DataFrame:
    return apps.withColumn("_rules", _rules_array(application_rules()))


def application_validation(apps: DataFrame) -> DataFrame:
    """One row per distinct (request_id, rule) broken; re-sent copies count once."""
    return with_application_rules(apps).select("request_id", F.explode("_rules").alias("rule")).distinct()


def valid_applications(apps: DataFrame) -> DataFrame:
    """Applications that pass every entry-form rule (handed on to scoring)."""
    return with_application_rules(apps).where(F.size("_rules") == 0).drop("_rules")


def application_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine failing requests with their rules; score the valid ones and write their decisions."""
    requests = distinct_requests(read_applications(spark, data_dir))
    quarantine = materialize(application_validation(requests), "application_quarantine")
    valid = score_applications(valid_applications(requests), model_in_force(spark, data_dir))
    materialize(decide_applications(valid), "application_valid_decisions")
    return quarantine


def _app_rule_sql() -> str:
    parts = []
    for c in NUMERIC_INPUTS:
        lo, hi = FORM_RANGES[c]
        parts.append(f"SELECT request_id, '{c}_missing' AS rule FROM applications WHERE {c} IS NULL")
        parts.append(f"SELECT request_id, '{c}_out_of_range' FROM applications WHERE {c} NOT BETWEEN {lo} AND {hi}")
    for c in TEXT_INPUTS:
        parts.append(f"SELECT request_id, '{c}_missing' FROM applications WHERE {c} IS NULL")
        parts.append(f"SELECT request_id, '{c}_unknown' FROM applications WHERE {c} IS NOT NULL AND {c} NOT IN ({_sql_labels(c)})")
    return "SELECT DISTINCT request_id, rule FROM (" + " UNION ALL ".join(parts) + ")"


APPLICATION_VALIDATION_SQL = _app_rule_sql()


# ---------------------------------------------------------------- delivery profiling
def loan_null_counts(loans: DataFrame) -> DataFrame:
    """Nulls per column of the delivered rows (19 rows, one per column)."""
    wide = loans.agg(*[F.count(F.when(col(c).isNull(), 1)).alias(c) for c in LOAN_COLUMNS])
    stack = ", ".join(f"'{c}', `{c}`" for c in LOAN_COLUMNS)
    return wide.selectExpr(f"stack({len(LOAN_COLUMNS)}, {stack}) AS (column_name, null_count)")


LOAN_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM loans" for c in LOAN_COLUMNS
)


def loan_duplicate_rows(loans: DataFrame) -> DataFrame:
    """Total rows, distinct whole rows, exact repeats, distinct loans and superseded versions."""
    per_row = loans.groupBy(*LOAN_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    totals = per_row.agg(
        F.sum("_copies").cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.countDistinct("LoanID").alias("distinct_loans"),
    )
    return totals.select(
        F.coalesce(col("total_rows"), F.lit(0).cast("bigint")).alias("total_rows"),
        "distinct_rows",
        (F.coalesce(col("total_rows"), F.lit(0).cast("bigint")) - col("distinct_rows")).alias("duplicate_rows"),
        "distinct_loans",
        (col("distinct_rows") - col("distinct_loans")).alias("superseded_rows"),
    )


LOAN_DUPLICATE_ROWS_SQL = """WITH d AS (SELECT DISTINCT * FROM loans),
a AS (SELECT (SELECT count(*) FROM loans) AS t, (SELECT count(*) FROM d) AS dr, (SELECT count(DISTINCT LoanID) FROM loans) AS dl)
SELECT t AS total_rows, dr AS distinct_rows, t - dr AS duplicate_rows, dl AS distinct_loans, dr - dl AS superseded_rows FROM a"""


def loan_null_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return loan_null_counts(read_loans(spark, data_dir))


def loan_duplicate_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return loan_duplicate_rows(read_loans(spark, data_dir))


# ---------------------------------------------------------------- label repair
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _bare(value: Column) -> Column:
    """``value`` without spaces, tabs, line breaks, hyphens and apostrophes, A-Z in lower case."""
    return F.translate(value, CAPITALS + " \t\r\n-'’", CAPITALS.lower())


def repaired_label(column: str) -> Column:
    """The label that a value stands for, or the value as it is."""
    spellings = {label: [label] for label in CANONICAL_LABELS[column]}
    if set(spellings) == {"Yes", "No"}:
        spellings = {"Yes": ["Yes", "Y"], "No": ["No", "N"]}
    repaired = col(column)
    for label, known in spellings.items():
        repaired = F.when(_bare(col(column)).isin([_bare_text(text) for text in known]), label).otherwise(repaired)
    return repaired


def _bare_text(label: str) -> str:
    return label.lower().translate(str.maketrans("", "", " -'"))


def loan_label_repair(book: DataFrame) -> DataFrame:
    """The loan book with misspelt labels repaired; all other values stay."""
    return book.select(*[repaired_label(c).alias(c) if c in TEXT_INPUTS else col(c) for c in LOAN_COLUMNS])


def unknown_labels(book: DataFrame) -> DataFrame:
    """Each value that is no label of its column, with its number of loans."""
    cells = F.array(*[F.when(_unknown(c), F.struct(F.lit(c).alias("column_name"), col(c).alias("value"))) for c in TEXT_INPUTS])
    return book.select(F.inline(F.array_compact(cells))).groupBy("column_name", "value").agg(F.count("*").alias("loans"))


def loan_label_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the repaired loan book, and the values that stay unknown as a table beside it."""
    repaired = materialize(loan_label_repair(loan_book(spark, data_dir)), "loan_book_repaired")
    materialize(unknown_labels(repaired), "loan_unknown_labels")
    return repaired
