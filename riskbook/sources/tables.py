"""Readers for the loan-risk tables and CSV files.

Every read applies the declared schema (see ``riskbook.schema``). Parquet scans keep Catalyst's
column pruning and predicate pushdown: a job that needs three columns reads three columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskbook.schema import APPLICANT_COLUMNS, APPLICATION_SCHEMA, LOAN_SCHEMA, TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loans")


def read_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "applications")


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "uploads")


def read_model_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_terms")


# ---------------------------------------------------------------- CSV
def read_csv(spark: SparkSession, path: str, schema: T.StructType, rename: dict[str, str] | None = None) -> DataFrame:
    """Read headed CSV files that share one header, whose columns may come in any order.

    Columns are matched by name: missing ones are null, unknown ones ignored. Unparsable fields become null
    and spaces around values are kept. ``rename`` maps header names to those of ``schema`` (e.g. a ``Default``
    target column to ``DefaultFlag``). For files with headers of their own see ``riskbook.sources.csv_files``.
    """
    reader = spark.read.options(header=True, escape='"', multiLine=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    header = [(rename or {}).get(name, name) for name in reader.csv(path).columns]
    types = {f.name: f.dataType for f in schema.fields}
    delivered = T.StructType([T.StructField(name, types.get(name, T.StringType())) for name in header])
    df = reader.schema(delivered).csv(path)
    return df.select(*[F.col(f.name) if f.name in header else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_loan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Loan extract delivered as CSV; the target may arrive as ``Default``."""
    no_ts = T.StructType([f for f in LOAN_SCHEMA.fields if f.name != "as_of"])
    return read_csv(spark, path, no_ts, rename={"Default": "DefaultFlag"})


def read_applicant_csv(spark: SparkSession, path: str) -> DataFrame:
    """Bulk upload of raw 16-column applicant rows (header required)."""
    schema = T.StructType([f for f in APPLICATION_SCHEMA.fields if f.name in APPLICANT_COLUMNS])
    return read_csv(spark, path, schema)


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV without an index column (one directory of part files). Values keep their leading
    and trailing spaces: raw category spellings are data."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
