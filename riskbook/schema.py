"""Declared schemas and fixed vocabularies of the loan-risk tables.

Every reader in the library applies these schemas instead of inferring them, so a
malformed delivery fails loudly at the scan rather than silently changing a type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Applicant attributes shared by the loan book and the application stream, in delivery order.
NUMERIC_INPUTS = [
    "Age",
    "Income",
    "LoanAmount",
    "CreditScore",
    "MonthsEmployed",
    "NumCreditLines",
    "InterestRate",
    "LoanTerm",
    "DTIRatio",
]
TEXT_INPUTS = [
    "Education",
    "EmploymentType",
    "MaritalStatus",
    "HasMortgage",
    "HasDependents",
    "LoanPurpose",
    "HasCoSigner",
]

# Column order of the applicant part of a row as delivered (text columns interleave differently
# from the encoding order: LoanPurpose comes before HasCoSigner in both).
APPLICANT_COLUMNS = NUMERIC_INPUTS + TEXT_INPUTS

LOAN_COLUMNS = ["LoanID"] + APPLICANT_COLUMNS + ["DefaultFlag", "as_of"]

_NUMERIC_TYPES = {
    "Age": T.IntegerType(),
    "Income": T.IntegerType(),
    "LoanAmount": T.IntegerType(),
    "CreditScore": T.IntegerType(),
    "MonthsEmployed": T.IntegerType(),
    "NumCreditLines": T.IntegerType(),
    "InterestRate": T.DecimalType(10, 2),
    "LoanTerm": T.IntegerType(),
    "DTIRatio": T.DoubleType(),
}


def _applicant_fields() -> list[T.StructField]:
    fields = [T.StructField(c, _NUMERIC_TYPES[c], True) for c in NUMERIC_INPUTS]
    fields += [T.StructField(c, T.StringType(), True) for c in TEXT_INPUTS]
    return fields


LOAN_SCHEMA = T.StructType(
    [T.StructField("LoanID", T.StringType(), True)]
    + _applicant_fields()
    + [
        T.StructField("DefaultFlag", T.IntegerType(), True),
        T.StructField("as_of", T.TimestampType(), True),
    ]
)

APPLICATION_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("upload_id", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
    + _applicant_fields()
)

UPLOAD_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("uploaded_at", T.TimestampType(), True),
        T.StructField("uploaded_by", T.StringType(), True),
    ]
)

CSV_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("content", T.StringType(), True),
    ]
)

MODEL_TERMS_SCHEMA = T.StructType(
    [
        T.StructField("model_version", T.IntegerType(), True),
        T.StructField("trained_at", T.TimestampType(), True),
        T.StructField("term", T.StringType(), True),
        T.StructField("position", T.IntegerType(), True),
        T.StructField("center", T.DoubleType(), True),
        T.StructField("scale", T.DoubleType(), True),
        T.StructField("weight", T.DoubleType(), True),
    ]
)

TABLE_SCHEMAS = {
    "loans": LOAN_SCHEMA,
    "applications": APPLICATION_SCHEMA,
    "uploads": UPLOAD_SCHEMA,
    "csv_files": CSV_FILES_SCHEMA,
    "model_terms": MODEL_TERMS_SCHEMA,
}

# Canonical category labels of the entry form. The first label of each list is the baseline
# level that one-hot encoding drops (it encodes as all zeros).
CANONICAL_LABELS = {
    "Education": ["Bachelor's", "High School", "Master's", "PhD"],
    "EmploymentType": ["Full-time", "Part-time", "Self-employed", "Unemployed"],
    "MaritalStatus": ["Divorced", "Married", "Single"],
    "HasMortgage": ["No", "Yes"],
    "HasDependents": ["No", "Yes"],
    "LoanPurpose": ["Auto", "Business", "Education", "Home", "Other"],
    "HasCoSigner": ["No", "Yes"],
}

# The 24 encoded model features, in the order every saved model and export uses.
DUMMY_FEATURES = [(c, v) for c in TEXT_INPUTS for v in CANONICAL_LABELS[c][1:]]
ENCODED_FEATURES = NUMERIC_INPUTS + [f"{c}_{v}" for c, v in DUMMY_FEATURES]

# Numeric columns profiled by the describe / quantile / correlation jobs.
PROFILED_NUMERIC = NUMERIC_INPUTS + ["DefaultFlag"]

# Inclusive ranges accepted by the single-applicant entry form.
FORM_RANGES = {
    "Age": (18, 80),
    "Income": (10000, 5000000),
    "LoanAmount": (10000, 5000000),
    "CreditScore": (300, 850),
    "MonthsEmployed": (0, 480),
    "NumCreditLines": (0, 20),
    "InterestRate": (1, 35),
    "LoanTerm": (6, 360),
    "DTIRatio": (0, 1),
}
