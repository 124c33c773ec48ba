"""Exploratory profiling of the loan book: class balance, describe-style summaries, category
default rates, the defaulter profile, correlations, histograms, box plots and quantiles.

Several columns are profiled in one scan by unpivoting them (``stack``) into
(column_name, value) rows and aggregating by column_name.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from riskbook.functions.numeric import ratio_half_up, sql_ratio_half_up
from riskbook.operators.loan_book import LOAN_BOOK_SQL, loan_book
from riskbook.operators.quantiles import approx_quantiles, exact_quantiles, long_values
from riskbook.schema import LOAN_COLUMNS, NUMERIC_INPUTS, PROFILED_NUMERIC
from riskbook.sources.tables import read_loans

col = F.col


def complete_rows(book: DataFrame) -> DataFrame:
    """Rows without a null in any column (the exploratory analysis drops the rest)."""
    return book.dropna(how="any", subset=LOAN_COLUMNS)


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns of ``df`` (integral, fractional and decimal), in order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def _names(spark: SparkSession, names: list[str]) -> DataFrame:
    return spark.createDataFrame([(n, i) for i, n in enumerate(names)], "column_name string, _pos int")


# ---------------------------------------------------------------- outcome balance
def target_distribution(book: DataFrame) -> DataFrame:
    """Loans per known outcome class and the class's share (share rounded half to even to 4)."""
    g = book.where(col("DefaultFlag").isNotNull()).groupBy("DefaultFlag").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return g.select("DefaultFlag", "n", (F.bround(col("n") / total, 4) * 100).alias("share_pct"))


TARGET_DISTRIBUTION_SQL = f"""WITH book AS ({LOAN_BOOK_SQL}),
g AS (SELECT DefaultFlag, count(*) AS n FROM book WHERE DefaultFlag IS NOT NULL GROUP BY 1)
SELECT DefaultFlag, n, round_even(n / sum(n) OVER (), 4) * 100 AS share_pct FROM g"""


# ---------------------------------------------------------------- describe
def loan_column_summary(book: DataFrame) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of each numeric column."""
    long = long_values(book, PROFILED_NUMERIC)
    basic = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = exact_quantiles(long, [0.25, 0.5, 0.75])
    quart = q.groupBy("column_name").agg(
        *[F.max(F.when(col("quantile") == p, col("value"))).alias(name) for p, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]]
    )
    names = _names(book.sparkSession, PROFILED_NUMERIC)
    out = names.join(F.broadcast(basic), "column_name", "left").join(quart, "column_name", "left")
    return out.select(
        "column_name",
        F.coalesce(col("count"), F.lit(0).cast("bigint")).alias("count"),
        "mean",
        "std",
        "min",
        "p25",
        "p50",
        "p75",
        "max",
    )


LOAN_COLUMN_SUMMARY_SQL = f"WITH book AS ({LOAN_BOOK_SQL}) " + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS std,
  min({c})::DOUBLE AS min, quantile_cont({c}::DOUBLE, 0.25) AS p25, quantile_cont({c}::DOUBLE, 0.5) AS p50,
  quantile_cont({c}::DOUBLE, 0.75) AS p75, max({c})::DOUBLE AS max FROM book"""
    for c in PROFILED_NUMERIC
)

APPROX_QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def approx_numeric_quantiles(book: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Deciles and quartiles of every numeric input from a mergeable sketch (rank error <= n/accuracy)."""
    approx = approx_quantiles(long_values(book, NUMERIC_INPUTS), APPROX_QUANTILES, accuracy)
    spark = book.sparkSession
    grid = spark.createDataFrame([(c, float(q)) for c, q in product(NUMERIC_INPUTS, APPROX_QUANTILES)], "column_name string, quantile double")
    return grid.join(approx, ["column_name", "quantile"], "left").select("column_name", "quantile", "value")


# ---------------------------------------------------------------- category rates and profiles
CATEGORY_COLUMNS = ["EmploymentType", "LoanPurpose", "Education"]


def default_rate_by_category(book: DataFrame) -> DataFrame:
    """Unrounded default rate per value of employment type, purpose and education (complete rows)."""
    rows = complete_rows(book)
    stack = ", ".join(f"'{c}', `{c}`" for c in CATEGORY_COLUMNS)
    long = rows.selectExpr(f"stack({len(CATEGORY_COLUMNS)}, {stack}) AS (category_column, category_value)", "DefaultFlag")
    return long.groupBy("category_column", "category_value").agg(
        F.count(F.lit(1)).alias("n"), (F.avg("DefaultFlag") * 100).alias("default_rate_pct")
    )


_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in LOAN_COLUMNS)

DEFAULT_RATE_BY_CATEGORY_SQL = f"WITH book AS ({LOAN_BOOK_SQL}), c AS (SELECT * FROM book WHERE {_COMPLETE}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS category_column, {c} AS category_value, count(*) AS n, avg(DefaultFlag) * 100 AS default_rate_pct FROM c GROUP BY {c}"
    for c in CATEGORY_COLUMNS
)

PROFILE_AVERAGES = [
    ("avg_age", "Age"),
    ("avg_income", "Income"),
    ("avg_loan_amount", "LoanAmount"),
    ("avg_credit_score", "CreditScore"),
    ("avg_months_employed", "MonthsEmployed"),
    ("avg_dti", "DTIRatio"),
    ("avg_interest_rate", "InterestRate"),
]
PROFILE_MODES = [("top_employment_type", "EmploymentType"), ("top_loan_purpose", "LoanPurpose"), ("top_education", "Education")]


def defaulter_profile(book: DataFrame) -> DataFrame:
    """Average attributes and most frequent categories (ties to the smallest value) of defaulters."""
    d = book.where(col("DefaultFlag") == 1)
    avgs = d.agg(F.count(F.lit(1)).alias("defaulters"), *[F.avg(col(c).cast("double")).alias(a) for a, c in PROFILE_AVERAGES])
    stack = ", ".join(f"'{c}', `{c}`" for _, c in PROFILE_MODES)
    freq = d.selectExpr(f"stack({len(PROFILE_MODES)}, {stack}) AS (k, v)").where(col("v").isNotNull()).groupBy("k", "v").count()
    best = freq.groupBy("k").agg(F.min(F.struct((-col("count")).alias("neg"), col("v"))).alias("m"))
    modes = best.agg(*[F.max(F.when(col("k") == c, col("m.v"))).alias(a) for a, c in PROFILE_MODES])
    return avgs.crossJoin(modes).select("defaulters", *[a for a, _ in PROFILE_AVERAGES], *[a for a, _ in PROFILE_MODES])


def _sql_mode(c: str) -> str:
    return f"(SELECT {c} FROM d WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)"


DEFAULTER_PROFILE_SQL = (
    f"WITH book AS ({LOAN_BOOK_SQL}), d AS (SELECT * FROM book WHERE DefaultFlag = 1) SELECT count(*) AS defaulters, "
    + ", ".join(f"avg({c}::DOUBLE) AS {a}" for a, c in PROFILE_AVERAGES)
    + ", "
    + ", ".join(f"{_sql_mode(c)} AS {a}" for a, c in PROFILE_MODES)
    + " FROM d"
)


def lowest_credit_employment_among_defaulters(book: DataFrame) -> DataFrame:
    """Employment type whose defaulters have the lowest mean credit score (ties: smallest type)."""
    d = book.where((col("DefaultFlag") == 1) & col("EmploymentType").isNotNull() & col("CreditScore").isNotNull())
    g = d.groupBy("EmploymentType").agg(F.avg("CreditScore").alias("avg_credit_score"), F.count(F.lit(1)).alias("defaulters"))
    return g.orderBy(col("avg_credit_score").asc(), col("EmploymentType").asc()).limit(1)


LOWEST_CREDIT_EMPLOYMENT_AMONG_DEFAULTERS_SQL = f"""WITH book AS ({LOAN_BOOK_SQL})
SELECT EmploymentType, avg(CreditScore) AS avg_credit_score, count(*) AS defaulters FROM book
WHERE DefaultFlag = 1 AND EmploymentType IS NOT NULL AND CreditScore IS NOT NULL
GROUP BY 1 ORDER BY 2, 1 LIMIT 1"""


# ---------------------------------------------------------------- correlation, histograms, box plots
def numeric_correlation_matrix(book: DataFrame) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns (complete rows); null when a
    column is constant.

    Two passes: the column means (ten numbers), then all 55 centred cross-product sums in one
    aggregation of plain sums, which stays in generated code (45 separate correlation aggregates do
    not) and is numerically stable; r = Sxy / sqrt(Sxx * Syy)."""
    rows = complete_rows(book).select(*[col(c).cast("double").alias(c) for c in PROFILED_NUMERIC])
    spread = [(F.min(c) < F.max(c)).alias(f"varies_{c}") for c in PROFILED_NUMERIC]
    means = rows.agg(*[F.avg(c).alias(c) for c in PROFILED_NUMERIC], *spread).first()
    if means[PROFILED_NUMERIC[0]] is None:
        centred = {c: col(c) for c in PROFILED_NUMERIC}
    else:
        centred = {c: col(c) - F.lit(float(means[c])) for c in PROFILED_NUMERIC}
    pairs = [(a, b) for i, a in enumerate(PROFILED_NUMERIC) for b in PROFILED_NUMERIC[i:]]
    sums = rows.agg(*[F.sum(centred[a] * centred[b]).alias(f"s__{a}__{b}") for a, b in pairs])

    def s_(a, b):
        x, y = (a, b) if PROFILED_NUMERIC.index(a) <= PROFILED_NUMERIC.index(b) else (b, a)
        return col(f"s__{x}__{y}")

    cells = []
    for a in PROFILED_NUMERIC:
        for b in PROFILED_NUMERIC:
            if not (means[f"varies_{a}"] and means[f"varies_{b}"]):
                value = F.lit(None)
            else:
                value = F.lit(1.0) if a == b else s_(a, b) / F.sqrt(s_(a, a) * s_(b, b))
            cells.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), value.cast("double").alias("correlation")))
    return sums.select(F.explode(F.array(*cells)).alias("c")).select("c.*")


NUMERIC_CORRELATION_MATRIX_SQL = (
    f"WITH book AS ({LOAN_BOOK_SQL}), c AS (SELECT * FROM book WHERE {_COMPLETE}) "
    + " UNION ALL ".join(
        f"SELECT '{a}' AS column_a, '{b}' AS column_b, "
        + (
            f"CASE WHEN stddev_pop({a}::DOUBLE) > 0 THEN 1.0 END"
            if a == b
            else f"CASE WHEN stddev_pop({a}::DOUBLE) > 0 AND stddev_pop({b}::DOUBLE) > 0 THEN corr({a}::DOUBLE, {b}::DOUBLE) END"
        )
        + " AS correlation FROM c"
        for a in PROFILED_NUMERIC
        for b in PROFILED_NUMERIC
    )
)

HISTOGRAM_COLUMNS = ["Income", "LoanAmount", "CreditScore", "Age"]


def class_histograms(book: DataFrame, bins: int = 40) -> DataFrame:
    """40-bin density histograms per column and outcome class (complete rows); every bin appears."""
    long = long_values(complete_rows(book), HISTOGRAM_COLUMNS, group=["DefaultFlag"])
    stats = long.groupBy("column_name", "DefaultFlag").agg(F.min("value").alias("_mn"), F.max("value").alias("_mx"), F.count(F.lit(1)).alias("_rows"))
    stats = stats.select(
        "column_name",
        "DefaultFlag",
        "_rows",
        F.when(col("_mn") == col("_mx"), col("_mn") - 0.5).otherwise(col("_mn")).alias("_lo"),
        F.when(col("_mn") == col("_mx"), col("_mx") + 0.5).otherwise(col("_mx")).alias("_hi"),
    ).withColumn("_w", (col("_hi") - col("_lo")) / bins)
    # stats: one row per (column, class), at most 4 x 3 rows
    binned = long.join(F.broadcast(stats), ["column_name", "DefaultFlag"]).select(
        "column_name", "DefaultFlag", F.least(F.floor((col("value") - col("_lo")) / col("_w")), F.lit(bins - 1)).cast("int").alias("bin")
    )
    counts = binned.groupBy("column_name", "DefaultFlag", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = stats.crossJoin(F.broadcast(book.sparkSession.range(bins).select(col("id").cast("int").alias("bin"))))
    out = grid.join(counts, ["column_name", "DefaultFlag", "bin"], "left").withColumn("n", F.coalesce(col("n"), F.lit(0).cast("bigint")))
    return out.select(
        "column_name",
        "DefaultFlag",
        "bin",
        (col("_lo") + col("bin") * col("_w")).alias("bin_start"),
        (col("_lo") + (col("bin") + 1) * col("_w")).alias("bin_end"),
        "n",
        (col("n") / (col("_rows") * col("_w"))).alias("density"),
    )


CLASS_HISTOGRAMS_SQL = (
    f"WITH book AS ({LOAN_BOOK_SQL}), c AS (SELECT * FROM book WHERE {_COMPLETE}), l AS ("
    + " UNION ALL ".join(f"SELECT '{h}' AS column_name, DefaultFlag, {h}::DOUBLE AS value FROM c" for h in HISTOGRAM_COLUMNS)
    + """),
s0 AS (SELECT column_name, DefaultFlag, min(value) AS mn, max(value) AS mx, count(*) AS rows FROM l GROUP BY 1, 2),
s AS (SELECT column_name, DefaultFlag, rows, CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo, CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi FROM s0),
s2 AS (SELECT *, (hi - lo) / 40 AS w FROM s),
b AS (SELECT l.column_name, l.DefaultFlag, CAST(least(floor((value - lo) / w), 39) AS INTEGER) AS bin FROM l JOIN s2 USING (column_name, DefaultFlag)),
cnt AS (SELECT column_name, DefaultFlag, bin, count(*) AS n FROM b GROUP BY 1, 2, 3),
g AS (SELECT s2.*, CAST(i AS INTEGER) AS bin FROM s2, range(40) t(i))
SELECT g.column_name, g.DefaultFlag, g.bin, lo + g.bin * w AS bin_start, lo + (g.bin + 1) * w AS bin_end, coalesce(n, 0) AS n,
  coalesce(n, 0) / (rows * w) AS density FROM g LEFT JOIN cnt USING (column_name, DefaultFlag, bin)"""
)

BOXPLOT_COLUMNS = ["CreditScore", "Income"]


def class_boxplot_stats(book: DataFrame) -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and outlier counts of credit score and income per outcome class."""
    long = long_values(complete_rows(book), BOXPLOT_COLUMNS, group=["DefaultFlag"])
    q = exact_quantiles(long, [0.25, 0.5, 0.75], group=["DefaultFlag"])
    qs = q.groupBy("DefaultFlag", "column_name").agg(
        *[F.max(F.when(col("quantile") == p, col("value"))).alias(n) for p, n in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]]
    )
    qs = qs.withColumn("iqr", col("q3") - col("q1"))
    # qs: one row per (class, column), at most 3 x 2 rows
    fences = long.join(F.broadcast(qs), ["DefaultFlag", "column_name"])
    lo_f = col("q1") - 1.5 * col("iqr")
    hi_f = col("q3") + 1.5 * col("iqr")
    whiskers = fences.groupBy("DefaultFlag", "column_name").agg(
        F.min(F.when(col("value") >= lo_f, col("value"))).alias("lower_whisker"),
        F.max(F.when(col("value") <= hi_f, col("value"))).alias("upper_whisker"),
    )
    outl = fences.join(F.broadcast(whiskers), ["DefaultFlag", "column_name"]).groupBy("DefaultFlag", "column_name").agg(
        F.count(F.when((col("value") < col("lower_whisker")) | (col("value") > col("upper_whisker")), 1)).alias("outliers")
    )
    out = qs.join(whiskers, ["DefaultFlag", "column_name"]).join(outl, ["DefaultFlag", "column_name"])
    return out.select("column_name", "DefaultFlag", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers")


CLASS_BOXPLOT_STATS_SQL = (
    f"WITH book AS ({LOAN_BOOK_SQL}), c AS (SELECT * FROM book WHERE {_COMPLETE}), l AS ("
    + " UNION ALL ".join(f"SELECT '{h}' AS column_name, DefaultFlag, {h}::DOUBLE AS value FROM c" for h in BOXPLOT_COLUMNS)
    + """),
q AS (SELECT column_name, DefaultFlag, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
  FROM l GROUP BY 1, 2),
w AS (SELECT q.column_name, q.DefaultFlag, q1, median, q3, q3 - q1 AS iqr,
  min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS lower_whisker, max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
  FROM q JOIN l USING (column_name, DefaultFlag) GROUP BY 1, 2, 3, 4, 5, 6)
SELECT w.*, (SELECT count(*) FROM l WHERE l.column_name = w.column_name AND l.DefaultFlag = w.DefaultFlag
  AND (l.value < w.lower_whisker OR l.value > w.upper_whisker)) AS outliers FROM w"""
)


# ---------------------------------------------------------------- jobs (spark, data_dir)
def target_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return target_distribution(loan_book(spark, data_dir))


def loan_column_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return loan_column_summary(loan_book(spark, data_dir))


def approx_numeric_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_numeric_quantiles(loan_book(spark, data_dir))


def default_rate_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return default_rate_by_category(loan_book(spark, data_dir))


def defaulter_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return defaulter_profile(loan_book(spark, data_dir))


def lowest_credit_employment_among_defaulters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lowest_credit_employment_among_defaulters(loan_book(spark, data_dir))


def numeric_correlation_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return numeric_correlation_matrix(loan_book(spark, data_dir))


def class_histograms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_histograms(loan_book(spark, data_dir))


def class_boxplot_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_boxplot_stats(loan_book(spark, data_dir))


# ---------------------------------------------------------------- trend over extracts
def extract_default_trend(loans: DataFrame) -> DataFrame:
    """Per monthly extract: loans delivered, defaulted, pending and the default rate among known
    outcomes - the time trend of the book (re-delivered rows count once)."""
    rows = loans.select("LoanID", "as_of", "DefaultFlag").dropDuplicates(["LoanID", "as_of"])
    g = rows.groupBy("as_of").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count(F.when(col("DefaultFlag") == 1, 1)).alias("defaulted"),
        F.count(F.when(col("DefaultFlag").isNull(), 1)).alias("pending"),
        F.count("DefaultFlag").alias("_known"),
    )
    return g.select("as_of", "loans", "defaulted", "pending", ratio_half_up(col("defaulted"), col("_known"), 2, 100).alias("default_rate_pct"))


EXTRACT_DEFAULT_TREND_SQL = f"""WITH d AS (SELECT DISTINCT LoanID, as_of, DefaultFlag FROM loans),
g AS (SELECT as_of, count(*) AS loans, count(*) FILTER (WHERE DefaultFlag = 1) AS defaulted,
  count(*) FILTER (WHERE DefaultFlag IS NULL) AS pending, count(DefaultFlag) AS known FROM d GROUP BY 1)
SELECT as_of, loans, defaulted, pending, {sql_ratio_half_up("defaulted", "known", 2, 100)} AS default_rate_pct FROM g"""


def extract_default_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_default_trend(read_loans(spark, data_dir))
