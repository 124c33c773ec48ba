"""Portfolio-level reports over the clean loan view (and a few over the raw loan book).

Each report is one aggregation pass: partial aggregation runs in the map tasks, so the shuffle
carries one row per group and map task, never the loans themselves. Windows used for shares and
ranks run on the aggregated groups (tens of rows), not on loans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbook.functions import bands as B
from riskbook.functions.numeric import cents, half_up, ratio_half_up, sql_half_up, sql_ratio_half_up
from riskbook.operators.features import clean_loans
from riskbook.operators.loan_book import LOAN_BOOK_SQL, loan_book
from riskbook.operators.prefix import row_numbers, running_totals, with_rank
from riskbook.schema import LOAN_COLUMNS
from riskbook.session import materialize

col = F.col


def _all() -> Window:
    """Window over an already aggregated, bounded set of groups."""
    return Window.partitionBy()


def _loss():
    """LoanAmount * DefaultFlag as BIGINT (null when the flag is null)."""
    return col("LoanAmount").cast("bigint") * col("DefaultFlag")


def _interest_units():
    """LoanAmount * InterestRate in units of 1/10000 currency (exact integer)."""
    return col("LoanAmount").cast("decimal(38,0)") * cents(col("InterestRate")).cast("decimal(38,0)")


def _realized_units():
    return _interest_units() * (F.lit(1) - col("DefaultFlag")).cast("decimal(38,0)")


def _default_rate(digits: int, times: int = 1):
    return ratio_half_up(F.sum("DefaultFlag"), F.count("DefaultFlag"), digits, times)


def _avg_rate_2():
    return ratio_half_up(F.sum(cents(col("InterestRate"))), F.count("InterestRate") * F.lit(100), 2)


# ---------------------------------------------------------------- previews
def loan_preview(book: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` loans of the book by LoanID (a top-n, planned as TakeOrderedAndProject)."""
    return book.orderBy(col("LoanID").asc()).limit(n).select(*LOAN_COLUMNS)


LOAN_PREVIEW_SQL = f"WITH book AS ({LOAN_BOOK_SQL}) SELECT * FROM book ORDER BY LoanID LIMIT 10"


def loan_return_sample(fd: DataFrame, n: int = 50) -> DataFrame:
    """Expected versus realised interest for the first ``n`` clean loans by LoanID."""
    expected = ratio_half_up(_interest_units(), F.lit(10000), 2)
    realized = ratio_half_up(_realized_units(), F.lit(10000), 2)
    return (
        fd.orderBy(col("LoanID").asc())
        .limit(n)
        .select(
            "LoanID",
            "LoanAmount",
            "InterestRate",
            "DefaultFlag",
            expected.cast("decimal(38,2)").alias("expected_interest"),
            realized.cast("decimal(38,2)").alias("realized_return"),
        )
    )


# ---------------------------------------------------------------- one-row summaries
def portfolio_snapshot(fd: DataFrame) -> DataFrame:
    """Loans, exposure, default rate, average rate, expected interest, loss and risk-adjusted return."""
    agg = fd.agg(
        F.count(F.lit(1)).alias("total_loans"),
        F.sum(col("LoanAmount").cast("bigint")).alias("total_exposure"),
        _default_rate(4).alias("default_rate"),
        _avg_rate_2().alias("avg_interest_rate"),
        F.sum(_interest_units()).alias("_interest"),
        F.sum(_loss()).alias("total_loss_exposure"),
        F.sum(_realized_units()).alias("_realized"),
    )
    return agg.select(
        "total_loans",
        "total_exposure",
        "default_rate",
        "avg_interest_rate",
        (col("_interest") / F.lit(10000)).cast("decimal(38,6)").alias("total_expected_interest"),
        "total_loss_exposure",
        ratio_half_up(col("_realized"), col("total_exposure") * F.lit(10000), 4).alias("risk_adjusted_return"),
    )


_UNITS = "CAST(LoanAmount AS HUGEINT) * CAST(InterestRate * 100 AS BIGINT)"
_REAL = f"{_UNITS} * (1 - DefaultFlag)"


def portfolio_kpis(fd: DataFrame) -> DataFrame:
    """Headline dashboard figures of the clean portfolio."""
    defaulted = col("DefaultFlag") == 1
    agg = fd.agg(
        F.sum(col("LoanAmount").cast("bigint")).alias("total_exposure"),
        F.count(F.lit(1)).alias("total_loans"),
        F.count(F.when(defaulted, 1)).alias("total_defaults"),
        F.count("DefaultFlag").alias("_known"),
        F.coalesce(F.sum(F.when(defaulted, col("LoanAmount").cast("bigint"))), F.lit(0).cast("bigint")).alias("defaulted_exposure"),
    )
    return agg.select(
        "total_exposure",
        "total_loans",
        "total_defaults",
        ratio_half_up(col("total_defaults"), col("_known"), 2, 100).alias("default_rate_pct"),
        "defaulted_exposure",
    )


def default_count_summary(book: DataFrame) -> DataFrame:
    """How many loans the book holds, and how many defaulted, did not, or are pending."""
    return book.agg(
        F.count(F.lit(1)).alias("total_loans"),
        F.count(F.when(col("DefaultFlag") == 1, 1)).alias("defaulted_loans"),
        F.count(F.when(col("DefaultFlag") == 0, 1)).alias("non_defaulted_loans"),
        F.count(F.when(col("DefaultFlag").isNull(), 1)).alias("pending_loans"),
    )


DEFAULT_COUNT_SUMMARY_SQL = f"""WITH book AS ({LOAN_BOOK_SQL})
SELECT count(*) AS total_loans, count(*) FILTER (WHERE DefaultFlag = 1) AS defaulted_loans,
  count(*) FILTER (WHERE DefaultFlag = 0) AS non_defaulted_loans, count(*) FILTER (WHERE DefaultFlag IS NULL) AS pending_loans
FROM book"""

# Named risky-applicant filters of the question-answering assistant, in report order.
RISKY_RULES = ["high_dti", "low_credit", "unemployed_no_cosigner", "all_three"]


def risky_applicant_filters(book: DataFrame) -> DataFrame:
    """Loans, defaults and default rate for each named risky-applicant filter (always four rows)."""
    high_dti = F.coalesce(col("DTIRatio") > F.lit(0.4), F.lit(False))
    low_credit = F.coalesce(col("CreditScore") < 580, F.lit(False))
    unemployed = F.coalesce((col("EmploymentType") == "Unemployed") & (col("HasCoSigner") == "No"), F.lit(False))
    rules = {"high_dti": high_dti, "low_credit": low_credit, "unemployed_no_cosigner": unemployed, "all_three": high_dti & low_credit & unemployed}
    aggs = []
    for name, cond in rules.items():
        aggs += [
            F.count(F.when(cond, 1)).alias(f"{name}__n"),
            F.count(F.when(cond & (col("DefaultFlag") == 1), 1)).alias(f"{name}__d"),
            F.count(F.when(cond & col("DefaultFlag").isNotNull(), 1)).alias(f"{name}__k"),
        ]
    wide = book.agg(*aggs)
    stack = ", ".join(f"'{r}', `{r}__n`, `{r}__d`, `{r}__k`" for r in RISKY_RULES)
    long = wide.selectExpr(f"stack({len(RISKY_RULES)}, {stack}) AS (rule, loans, defaults, known)")
    return long.select("rule", "loans", "defaults", ratio_half_up(col("defaults"), col("known"), 2, 100).alias("default_rate_pct"))


RISKY_APPLICANT_FILTERS_SQL = f"""WITH book AS ({LOAN_BOOK_SQL}),
f AS (SELECT coalesce(DTIRatio > 0.4, false) AS high_dti, coalesce(CreditScore < 580, false) AS low_credit,
  coalesce(EmploymentType = 'Unemployed' AND HasCoSigner = 'No', false) AS unemployed_no_cosigner, DefaultFlag FROM book),
r AS (SELECT 'high_dti' AS rule, high_dti AS m, DefaultFlag FROM f UNION ALL SELECT 'low_credit', low_credit, DefaultFlag FROM f
  UNION ALL SELECT 'unemployed_no_cosigner', unemployed_no_cosigner, DefaultFlag FROM f
  UNION ALL SELECT 'all_three', high_dti AND low_credit AND unemployed_no_cosigner, DefaultFlag FROM f),
a AS (SELECT rule, count(*) FILTER (WHERE m) AS loans, count(*) FILTER (WHERE m AND DefaultFlag = 1) AS defaults,
  count(*) FILTER (WHERE m AND DefaultFlag IS NOT NULL) AS known FROM r GROUP BY rule)
SELECT rule, CAST(loans AS BIGINT) AS loans, CAST(defaults AS BIGINT) AS defaults, {sql_ratio_half_up("defaults", "known", 2, 100)} AS default_rate_pct FROM a"""


# ---------------------------------------------------------------- band and segment summaries
BAND_FAMILIES = ["credit_score_band", "income_band", "dti_band", "employment_stability", "loan_burden_category"]


def band_distribution_check(fd: DataFrame) -> DataFrame:
    """Loans per band of all five band families in one scan (unpivot, then one aggregation)."""
    stack = ", ".join(f"'{f}', {f}" for f in BAND_FAMILIES)
    long = fd.selectExpr(f"stack({len(BAND_FAMILIES)}, {stack}) AS (band_family, band)")
    return long.groupBy("band_family", "band").agg(F.count(F.lit(1)).alias("n"))


def dti_segment_summary(fd: DataFrame) -> DataFrame:
    """Loans, average DTI, defaults, rate and share of all defaults per 0.3 / 0.6 DTI segment."""
    g = fd.groupBy(B.dti_segment().alias("dti_segment")).agg(
        F.count(F.lit(1)).alias("total_loans"),
        half_up(F.avg("DTIRatio"), 2).alias("avg_dti"),
        F.sum("DefaultFlag").cast("bigint").alias("total_defaults"),
        _default_rate(3).alias("default_rate"),
    )
    return g.withColumn("pct_of_all_defaults", ratio_half_up(col("total_defaults"), F.sum("total_defaults").over(_all()), 2))


def credit_dti_matrix(fd: DataFrame) -> DataFrame:
    """Credit band x DTI band: loans, defaults, default rate and contribution to all defaults."""
    g = fd.groupBy("credit_score_band", "dti_band").agg(
        F.count(F.lit(1)).alias("total_loans"),
        F.sum("DefaultFlag").cast("bigint").alias("total_defaults"),
        _default_rate(3).alias("default_rate"),
    )
    return g.withColumn("contribution_to_defaults", ratio_half_up(col("total_defaults"), F.sum("total_defaults").over(_all()), 3))


def segment_risk_ranking(fd: DataFrame) -> DataFrame:
    """Credit x DTI x income segments ranked by loss exposure, default rate and defaults in band."""
    g = fd.groupBy("credit_score_band", "dti_band", "income_band").agg(
        F.count(F.lit(1)).alias("total_loans"),
        F.sum("DefaultFlag").cast("bigint").alias("total_defaults"),
        _default_rate(4).alias("default_rate"),
        F.sum(_loss()).alias("total_loss_exposure"),
    )
    return g.select(
        "*",
        F.rank().over(Window.orderBy(col("total_loss_exposure").desc_nulls_first())).alias("loss_rank"),
        F.dense_rank().over(Window.orderBy(col("default_rate").desc_nulls_first())).alias("default_rate_rank"),
        F.rank()
        .over(Window.partitionBy("credit_score_band").orderBy(col("total_defaults").desc_nulls_first()))
        .alias("rank_within_credit_band"),
    )


def purpose_loss_ranking(fd: DataFrame) -> DataFrame:
    """Loan purposes (as stored) ranked by total default loss and by default rate. Purposes hold free text, so
    their number grows with the book and no task orders them all."""
    g = fd.groupBy("LoanPurpose").agg(
        F.count(F.lit(1)).alias("total_loans"),
        F.sum("DefaultFlag").cast("bigint").alias("total_defaults"),
        _default_rate(2, 100).alias("default_rate_pct"),
        F.sum(_loss()).alias("total_loss"),
        _avg_rate_2().alias("avg_interest_rate"),
    )
    by_loss = with_rank(materialize(g, "purpose_losses"), "total_loss", "loss_rank")
    return with_rank(by_loss, "default_rate_pct", "default_rate_rank")


def purpose_risk_adjusted_return(fd: DataFrame) -> DataFrame:
    """Per loan purpose: realised interest minus default loss, over exposure."""
    g = fd.groupBy("LoanPurpose").agg(
        F.sum(col("LoanAmount").cast("bigint")).alias("exposure"),
        F.sum(_realized_units()).alias("_real"),
        F.sum(_loss()).alias("loss"),
    )
    net = col("_real") - col("loss").cast("decimal(38,0)") * F.lit(10000)
    return g.select(
        "LoanPurpose",
        "exposure",
        (col("_real") / F.lit(10000)).cast("decimal(38,6)").alias("realized_interest"),
        "loss",
        ratio_half_up(net, col("exposure") * F.lit(10000), 4).alias("risk_adjusted_return"),
    )


# ---------------------------------------------------------------- row-level rankings
def high_risk_loan_ranking(fd: DataFrame, min_score: int = 6) -> DataFrame:
    """Loans with risk score >= ``min_score``, ranked by amount (descending) within their score.

    rank = 1 + loans of the same score with a strictly larger amount: counts per (score, amount)
    and a distributed running sum replace a window over all loans of a score (a score can hold a
    third of the book; the window would put it in one task).
    """
    risky = fd.where(col("risk_score") >= min_score).select(
        "LoanID", "CreditScore", "Income", "LoanAmount", "DTIRatio", "risk_score", "DefaultFlag"
    )
    counts = running_totals(risky, ["LoanAmount"], {"n": F.lit(1)}, partition=["risk_score"], descending=True)
    ranks = counts.select("risk_score", "LoanAmount", (col("cum_n") - col("n") + 1).cast("int").alias("rank_within_risk_tier"))
    return risky.join(ranks, on=["risk_score", "LoanAmount"]).select(
        "LoanID", "CreditScore", "Income", "LoanAmount", "DTIRatio", "risk_score", "DefaultFlag", "rank_within_risk_tier"
    )


def credit_score_deciles(fd: DataFrame, tiles: int = 10) -> DataFrame:
    """Equal-count credit-score tiles (first n mod k tiles one larger), ordered by score then LoanID."""
    numbered = row_numbers(fd.select("LoanID", "CreditScore", "DefaultFlag"), ["CreditScore", "LoanID"])
    total = fd.agg(F.count(F.lit(1)).alias("_n"))
    q = F.floor(col("_n") / tiles)
    r = col("_n") - q * tiles
    rn0 = col("rn") - 1
    big = r * (q + 1)
    tile = F.when(rn0 < big, F.floor(rn0 / (q + 1)) + 1).otherwise(r + F.floor((rn0 - big) / q) + 1)
    return numbered.crossJoin(F.broadcast(total)).select("LoanID", "CreditScore", "DefaultFlag", tile.cast("int").alias("credit_decile"))


def risk_percentile_positions(fd: DataFrame, top: int = 100) -> DataFrame:
    """Percent rank of each loan's DTI (descending) and credit score (ascending); the top ``top``
    rows by DTI percentile (ties by LoanID), which are the lowest-DTI loans.

    Percent ranks come from per-value counts and running sums over distinct values, joined back
    by value, so no window orders the whole portfolio.
    """
    n = fd.agg(F.count(F.lit(1)).alias("_n"))
    denom = F.when(col("_n") > 1, col("_n") - 1)
    dti = running_totals(fd, ["DTIRatio"], {"c": F.lit(1)}).crossJoin(F.broadcast(n))
    dti = dti.select("DTIRatio", F.coalesce(ratio_half_up(col("_n") - col("cum_c"), denom, 4), F.lit(0.0)).alias("dti_risk_percentile"))
    cs = running_totals(fd, ["CreditScore"], {"c": F.lit(1)}).crossJoin(F.broadcast(n))
    cs = cs.select("CreditScore", F.coalesce(ratio_half_up(col("cum_c") - col("c"), denom, 4), F.lit(0.0)).alias("credit_risk_percentile"))
    rows = fd.select("LoanID", "CreditScore", "DTIRatio", "Income", "DefaultFlag").join(dti, "DTIRatio").join(cs, "CreditScore")
    return rows.orderBy(col("dti_risk_percentile").desc(), col("LoanID").asc()).limit(top).select(
        "LoanID", "CreditScore", "DTIRatio", "Income", "DefaultFlag", "dti_risk_percentile", "credit_risk_percentile"
    )


# ---------------------------------------------------------------- jobs (spark, data_dir)
def loan_preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return loan_preview(loan_book(spark, data_dir))


def loan_return_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return loan_return_sample(clean_loans(spark, data_dir))


def portfolio_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio_snapshot(clean_loans(spark, data_dir))


def portfolio_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio_kpis(clean_loans(spark, data_dir))


def default_count_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return default_count_summary(loan_book(spark, data_dir))


def risky_applicant_filters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return risky_applicant_filters(loan_book(spark, data_dir))


def band_distribution_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return band_distribution_check(clean_loans(spark, data_dir))


def dti_segment_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dti_segment_summary(clean_loans(spark, data_dir))


def credit_dti_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return credit_dti_matrix(clean_loans(spark, data_dir))


def segment_risk_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_risk_ranking(clean_loans(spark, data_dir))


def purpose_loss_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return purpose_loss_ranking(clean_loans(spark, data_dir))


def purpose_risk_adjusted_return_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return purpose_risk_adjusted_return(clean_loans(spark, data_dir))


def high_risk_loan_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return high_risk_loan_ranking(clean_loans(spark, data_dir))


def credit_score_deciles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return credit_score_deciles(clean_loans(spark, data_dir))


def risk_percentile_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk_percentile_positions(clean_loans(spark, data_dir))
