"""Scoring with the saved logistic model: encoding, standardisation, probabilities, the dashboard
export, per-feature attributions and application decisions.

The saved model is a 25-row table (scaler centre / scale and weight per encoded feature, plus the
intercept). It is read once per run and compiled into a single column expression
``intercept + sum(w * (x - c) / s)``, so scoring is a map-only projection inside whole-stage
codegen: no join against the model, no Python UDF, no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbook.functions import bands as B
from riskbook.functions.numeric import half_even
from riskbook.operators.features import clean_loans
from riskbook.operators.loan_book import LOAN_BOOK_SQL, loan_book
from riskbook.operators.profiling import complete_rows
from riskbook.session import materialize, new_table_path, once_per_run
from riskbook.schema import APPLICANT_COLUMNS, APPLICATION_SCHEMA, DUMMY_FEATURES, ENCODED_FEATURES, LOAN_COLUMNS, NUMERIC_INPUTS
from riskbook.sources.csv_files import applicants, file_records, unreadable_records
from riskbook.sources.tables import read_applications, read_model_terms, read_table, read_uploads, table_path, write_csv

col = F.col


# ---------------------------------------------------------------- the saved model
@dataclass(frozen=True)
class SavedModel:
    """Scaler and logistic weights of one model version, in feature order."""

    version: int
    intercept: float
    terms: tuple[tuple[str, int, float, float, float], ...]  # (term, position, center, scale, weight)

    def term_names(self) -> list[str]:
        return [t[0] for t in self.terms]


def load_model(model_terms: DataFrame, version: int | None = None) -> SavedModel:
    """Read the model in force (highest version unless ``version`` is given).

    The table holds 25 rows per version and does not grow with the data, so collecting the chosen
    version to the driver is bounded.
    """
    if version is None:
        version = model_terms.agg(F.max("model_version")).first()[0]
    rows = model_terms.where(col("model_version") == version).orderBy("position").collect()
    intercept = next(r["weight"] for r in rows if r["term"] == "intercept")
    terms = tuple((r["term"], r["position"], r["center"], r["scale"], r["weight"]) for r in rows if r["term"] != "intercept")
    if [t[0] for t in terms] != ENCODED_FEATURES:
        raise ValueError(f"model version {version} does not list the 24 encoded features in order")
    return SavedModel(version, intercept, terms)


def model_in_force(spark: SparkSession, data_dir: str) -> SavedModel:
    return load_model(read_model_terms(spark, data_dir))


# ---------------------------------------------------------------- encoding
def encoded_feature(name: str) -> Column:
    """One encoded feature: numeric inputs as DOUBLE, dummies 1.0 on an exact label match, else 0.0."""
    if name in NUMERIC_INPUTS:
        return col(name).cast("double")
    source, label = next((c, v) for c, v in DUMMY_FEATURES if f"{c}_{v}" == name)
    return F.when(col(source) == label, F.lit(1.0)).otherwise(F.lit(0.0))


def encode(df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus the 24 encoded features (first category of each text column dropped)."""
    return df.select(*keep, *[encoded_feature(f).alias(f) for f in ENCODED_FEATURES])


def one_hot_encoding(book: DataFrame) -> DataFrame:
    """Complete latest loan-book rows encoded for the model: LoanID, DefaultFlag and 24 features."""
    return encode(complete_rows(book), ["LoanID", "DefaultFlag"])


def standardized(model: SavedModel, name: str) -> Column:
    _, _, center, scale, _ = next(t for t in model.terms if t[0] == name)
    return (col(name) - F.lit(center)) / F.lit(scale)


def contribution(model: SavedModel, name: str) -> Column:
    """weight * (x - center) / scale: the feature's additive share of the log-odds."""
    _, _, center, scale, weight = next(t for t in model.terms if t[0] == name)
    return F.lit(weight) * ((col(name) - F.lit(center)) / F.lit(scale))


def log_odds(model: SavedModel) -> Column:
    s = F.lit(model.intercept)
    for name in model.term_names():
        s = s + contribution(model, name)
    return s


def probability(model: SavedModel) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-log_odds(model)))


# ---------------------------------------------------------------- SQL definition building blocks
def _sql_ident(name: str) -> str:
    return '"' + name + '"'


def _sql_encoded() -> str:
    parts = []
    for f in ENCODED_FEATURES:
        if f in NUMERIC_INPUTS:
            parts.append(f"CAST({f} AS DOUBLE) AS {_sql_ident(f)}")
        else:
            source, label = next((c, v) for c, v in DUMMY_FEATURES if f"{c}_{v}" == f)
            parts.append(f"CASE WHEN {source} = '{label.replace(chr(39), chr(39) * 2)}' THEN 1.0 ELSE 0.0 END AS {_sql_ident(f)}")
    return ", ".join(parts)


SQL_ENCODED = _sql_encoded()
SQL_MODEL = "m AS (SELECT * FROM model_terms WHERE model_version = (SELECT max(model_version) FROM model_terms))"
_FEATURE_LIST = ", ".join(_sql_ident(f) for f in ENCODED_FEATURES)


def sql_scores(enc: str, key: str) -> str:
    """CTE text scoring relation ``enc`` (key + 24 features): yields (key, s, p)."""
    return f"""u AS (UNPIVOT {enc} ON {_FEATURE_LIST} INTO NAME term VALUE value),
sc AS (SELECT u.{key} AS {key}, (SELECT weight FROM m WHERE term = 'intercept') + sum(m.weight * ((u.value - m.center) / m.scale)) AS s
  FROM u JOIN m ON u.term = m.term GROUP BY u.{key}),
scored_p AS (SELECT {key}, s, 1.0 / (1.0 + exp(-s)) AS p FROM sc)"""


_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in LOAN_COLUMNS)
ENCODING_CTE = f"book AS ({LOAN_BOOK_SQL}), enc AS (SELECT LoanID, DefaultFlag, {SQL_ENCODED} FROM book WHERE {_COMPLETE})"


# ---------------------------------------------------------------- loan-level transforms
def saved_scaler_transform(encoded: DataFrame, model: SavedModel) -> DataFrame:
    """Long form (LoanID, term, value, z) of every encoded feature standardised by the saved scaler."""
    cells = [F.struct(F.lit(n).alias("term"), col(n).alias("value"), standardized(model, n).alias("z")) for n in model.term_names()]
    return encoded.select("LoanID", F.inline(F.array(*cells)))


SAVED_SCALER_TRANSFORM_SQL = f"""WITH {ENCODING_CTE}, {SQL_MODEL},
u AS (UNPIVOT (SELECT LoanID, {_FEATURE_LIST} FROM enc) ON {_FEATURE_LIST} INTO NAME term VALUE value)
SELECT u.LoanID, u.term, u.value, (u.value - m.center) / m.scale AS z FROM u JOIN m ON u.term = m.term"""


def linear_shap_values(encoded: DataFrame, model: SavedModel) -> DataFrame:
    """Exact SHAP values of the linear model with the scaler centre as background:
    phi = w * (x - centre) / scale, one row per loan and feature."""
    cells = [F.struct(F.lit(n).alias("term"), col(n).alias("value"), contribution(model, n).alias("phi")) for n in model.term_names()]
    return encoded.select("LoanID", F.inline(F.array(*cells)))


LINEAR_SHAP_VALUES_SQL = f"""WITH {ENCODING_CTE}, {SQL_MODEL},
u AS (UNPIVOT (SELECT LoanID, {_FEATURE_LIST} FROM enc) ON {_FEATURE_LIST} INTO NAME term VALUE value)
SELECT u.LoanID, u.term, u.value, m.weight * ((u.value - m.center) / m.scale) AS phi FROM u JOIN m ON u.term = m.term"""


def mean_abs_shap_top(encoded: DataFrame, model: SavedModel, top: int = 15) -> DataFrame:
    """Features ranked by mean |phi| over all loans (ties by position), the first ``top``.

    One aggregation over the wide encoded rows computes all 24 means; no long-form explode."""
    names = model.term_names()
    wide = encoded.agg(*[F.avg(F.abs(contribution(model, n))).alias(f"m{i}") for i, n in enumerate(names)])
    cells = [F.struct(F.lit(n).alias("term"), F.lit(i + 1).alias("position"), col(f"m{i}").alias("mean_abs_phi")) for i, n in enumerate(names)]
    long = wide.select(F.inline(F.array(*cells)))
    ranked = long.withColumn("rank", F.row_number().over(Window.orderBy(col("mean_abs_phi").desc(), col("position").asc())))
    return ranked.where(col("rank") <= top).select(col("rank").cast("int").alias("rank"), "term", "mean_abs_phi")


MEAN_ABS_SHAP_TOP15_SQL = f"""WITH {ENCODING_CTE}, {SQL_MODEL},
u AS (UNPIVOT (SELECT LoanID, {_FEATURE_LIST} FROM enc) ON {_FEATURE_LIST} INTO NAME term VALUE value),
a AS (SELECT m.term, m.position, avg(abs(m.weight * ((u.value - m.center) / m.scale))) AS mean_abs_phi FROM u JOIN m ON u.term = m.term GROUP BY 1, 2),
r AS (SELECT CAST(row_number() OVER (ORDER BY mean_abs_phi DESC, position) AS INTEGER) AS rank, term, mean_abs_phi FROM a)
SELECT * FROM r WHERE rank <= 15"""


def class_balance(encoded: DataFrame) -> DataFrame:
    """Negatives, positives and negatives / positives (weight of the positive class)."""
    agg = encoded.agg(
        F.count(F.when(col("DefaultFlag") == 0, 1)).alias("negatives"),
        F.count(F.when(col("DefaultFlag") == 1, 1)).alias("positives"),
    )
    return agg.select("negatives", "positives", (col("negatives") / F.nullif(col("positives").cast("double"), F.lit(0.0))).alias("neg_pos_ratio"))


CLASS_BALANCE_SQL = f"""WITH {ENCODING_CTE}
SELECT count(*) FILTER (WHERE DefaultFlag = 0) AS negatives, count(*) FILTER (WHERE DefaultFlag = 1) AS positives,
  (count(*) FILTER (WHERE DefaultFlag = 0))::DOUBLE / nullif(count(*) FILTER (WHERE DefaultFlag = 1), 0) AS neg_pos_ratio FROM enc"""


# ---------------------------------------------------------------- dashboard export
EXPORT_FEATURE_COLUMNS = [
    "credit_score_band",
    "income_band",
    "dti_band",
    "lti_ratio",
    "loan_burden",
    "employment_stability",
    "composite_risk_score",
    "risk_tier",
]


def export_risk_features(fd: DataFrame) -> DataFrame:
    """Right-closed bands, loan burden, employment stability, composite 0-100 score and tier of
    every complete clean loan.

    The composite divides by the largest loan-to-income ratio of the input. That global maximum
    is one value: it is computed by its own aggregation job and inlined as a literal (joining
    the one-row aggregate back to its own lineage makes Catalyst's constraint inference blow up).
    """
    complete = fd.dropna(how="any", subset=LOAN_COLUMNS)
    with_lti = complete.withColumn("lti_ratio", B.export_lti_ratio())
    max_lti = with_lti.agg(F.max("lti_ratio")).first()[0]
    unemployed = F.when(col("EmploymentType") == "Unemployed", F.lit(1.0)).otherwise(F.lit(0.0))
    composite = (
        (F.lit(1.0) - col("CreditScore").cast("double") / F.lit(850.0)) * F.lit(40.0)
        + col("DTIRatio") * F.lit(30.0)
        + (col("lti_ratio") / F.lit(max_lti).cast("double")) * F.lit(20.0)
        + unemployed * F.lit(10.0)
    )
    scored = with_lti.withColumn("composite_risk_score", half_even(composite, 2))
    return scored.select(
        *LOAN_COLUMNS,
        B.cut_credit_band().alias("credit_score_band"),
        B.cut_income_band().alias("income_band"),
        B.cut_dti_band().alias("dti_band"),
        "lti_ratio",
        B.cut_loan_burden(col("lti_ratio")).alias("loan_burden"),
        B.employment_stability_by_type().alias("employment_stability"),
        "composite_risk_score",
        B.cut_risk_tier(col("composite_risk_score")).alias("risk_tier"),
    )


INF = float("inf")


EXPORT_COLUMNS = LOAN_COLUMNS + EXPORT_FEATURE_COLUMNS + ["predicted_default_probability", "model_decision", "expected_loss"]


def scored_export_with_score(fd: DataFrame, model: SavedModel) -> DataFrame:
    """The scored export plus ``p``, the unrounded probability (for model evaluation)."""
    erf = export_risk_features(fd)
    enc = erf.select("*", *[encoded_feature(f).alias(f"_f_{f}") for f in ENCODED_FEATURES])
    s = F.lit(model.intercept)
    for name, _, center, scale, weight in model.terms:
        s = s + F.lit(weight) * ((col(f"_f_{name}") - F.lit(center)) / F.lit(scale))
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-s))
    with_p = enc.select(*LOAN_COLUMNS, *EXPORT_FEATURE_COLUMNS, p.alias("p"))
    prob4 = half_even(col("p"), 4)
    return with_p.select(
        *LOAN_COLUMNS,
        *EXPORT_FEATURE_COLUMNS,
        prob4.alias("predicted_default_probability"),
        B.model_decision(prob4).alias("model_decision"),
        half_even(prob4 * col("LoanAmount").cast("double"), 0).cast("bigint").alias("expected_loss"),
        "p",
    )


def scored_export(fd: DataFrame, model: SavedModel) -> DataFrame:
    """Every complete clean loan with bands, tier, 4-decimal probability, decision and expected loss."""
    return scored_export_with_score(fd, model).drop("p")


# ---------------------------------------------------------------- applications
APPLICATION_KEYS = ["request_id", "upload_id", "received_at"]


def distinct_requests(apps: DataFrame) -> DataFrame:
    """One row per request_id (re-sent copies are identical rows)."""
    return apps.dropDuplicates(["request_id"])


def score_applications(apps: DataFrame, model: SavedModel) -> DataFrame:
    """Applications plus ``Probability`` (null when a numeric input is null) and ``Prediction``."""
    complete = F.lit(True)
    for c in NUMERIC_INPUTS:
        complete = complete & col(c).isNotNull()
    enc = apps.select("*", *[encoded_feature(f).alias(f"_f_{f}") for f in ENCODED_FEATURES])
    s = F.lit(model.intercept)
    for name, _, center, scale, weight in model.terms:
        s = s + F.lit(weight) * ((col(f"_f_{name}") - F.lit(center)) / F.lit(scale))
    prob = F.when(complete, F.lit(1.0) / (F.lit(1.0) + F.exp(-s)))
    out = enc.select(*apps.columns, prob.alias("Probability"))
    return out.withColumn("Prediction", F.when(col("Probability").isNotNull(), (col("Probability") > F.lit(0.5)).cast("int")))


def decided_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requests of ``<data_dir>/applications.parquet`` with probability, class, decision
    and impact, scored with the model in force and written once per run; the batch, decision,
    driver and upload reports of the run read this table."""
    inputs = [table_path(data_dir, "applications"), table_path(data_dir, "model_terms")]
    return once_per_run(
        spark,
        "decided_applications",
        inputs,
        lambda: decide_applications(score_applications(distinct_requests(read_applications(spark, data_dir)), model_in_force(spark, data_dir))),
    )


def batch_application_scoring(apps: DataFrame, model: SavedModel) -> DataFrame:
    return score_applications(distinct_requests(apps), model).select("request_id", "upload_id", "Prediction", "Probability")


APPS_SCORED_CTE = f"""{SQL_MODEL},
a AS (SELECT DISTINCT ON (request_id) * FROM applications ORDER BY request_id),
enc AS (SELECT request_id, {SQL_ENCODED} FROM a),
{sql_scores("enc", "request_id")},
ap AS (SELECT a.*, CASE WHEN {" AND ".join(f"a.{c} IS NOT NULL" for c in NUMERIC_INPUTS)} THEN scored_p.p END AS Probability
  FROM a JOIN scored_p USING (request_id)),
dec AS (SELECT ap.*, CASE WHEN Probability IS NULL THEN NULL WHEN Probability < 0.25 THEN 'Approve Loan'
    WHEN Probability < 0.5 THEN 'Approve with Higher Interest' ELSE 'Reject Loan' END AS decision,
  CASE WHEN Probability IS NULL THEN NULL WHEN Probability > 0.5 THEN 'Loss Avoided' WHEN Probability > 0.25 THEN 'Extra Revenue'
    ELSE 'Stable Customer' END AS impact_label,
  CASE WHEN Probability > 0.5 THEN LoanAmount::DOUBLE WHEN Probability > 0.25 THEN LoanAmount * 0.02 END AS impact_amount FROM ap)"""

BATCH_APPLICATION_SCORING_SQL = f"""WITH {APPS_SCORED_CTE}
SELECT request_id, upload_id, CASE WHEN Probability IS NULL THEN NULL WHEN Probability > 0.5 THEN 1 ELSE 0 END AS Prediction, Probability FROM ap"""


def decide_applications(scored: DataFrame) -> DataFrame:
    """Screen decision and business impact of scored applications."""
    p = col("Probability")
    return scored.select(
        "*",
        B.application_decision(p).alias("decision"),
        B.application_impact_label(p).alias("impact_label"),
        B.application_impact_amount(p, col("LoanAmount")).alias("impact_amount"),
    )


def score_applicant(spark: SparkSession, model: SavedModel, applicant: dict) -> DataFrame:
    """Decision for one applicant given as a dict of the 16 applicant fields: a one-row DataFrame
    through exactly the code path of batch scoring."""
    row = {f.name: applicant.get(f.name) for f in APPLICATION_SCHEMA.fields}
    row["request_id"] = row.get("request_id") or 0
    df = spark.createDataFrame([tuple(row[f.name] for f in APPLICATION_SCHEMA.fields)], APPLICATION_SCHEMA)
    return decide_applications(score_applications(df, model)).select(
        col("Probability").alias("probability"), "Prediction", "decision", "impact_label", "impact_amount"
    )


def application_decisions(apps: DataFrame, model: SavedModel) -> DataFrame:
    decided = decide_applications(score_applications(distinct_requests(apps), model))
    return decided.select("request_id", "LoanAmount", col("Probability").alias("probability"), "decision", "impact_label", "impact_amount")


APPLICATION_DECISIONS_SQL = f"""WITH {APPS_SCORED_CTE}
SELECT request_id, LoanAmount, Probability AS probability, decision, impact_label, impact_amount FROM dec"""


def application_top_drivers(apps: DataFrame, model: SavedModel, top: int = 5, already_distinct: bool = False) -> DataFrame:
    """The ``top`` features with the largest |phi| per application (ties by feature position),
    with the direction each pushes the risk. Sorting happens inside each row's 24-element array."""
    complete = F.lit(True)
    for c in NUMERIC_INPUTS:
        complete = complete & col(c).isNotNull()
    rows = (apps if already_distinct else distinct_requests(apps)).where(complete)
    enc = rows.select("request_id", *[encoded_feature(f).alias(f) for f in ENCODED_FEATURES])
    cells = [
        F.struct((-F.abs(contribution(model, name))).alias("k"), F.lit(pos).alias("position"), F.lit(name).alias("term"), contribution(model, name).alias("phi"))
        for name, pos, _, _, _ in model.terms
    ]
    best = enc.select("request_id", F.slice(F.array_sort(F.array(*cells)), 1, top).alias("d"))
    out = best.select("request_id", F.posexplode("d").alias("i", "c"))
    return out.select(
        "request_id",
        (col("i") + 1).cast("int").alias("driver_rank"),
        col("c.term").alias("term"),
        col("c.phi").alias("phi"),
        F.when(col("c.phi") > 0, "↑ Risk").otherwise("↓ Risk").alias("direction"),
    )


APPLICATION_TOP_DRIVERS_SQL = f"""WITH {SQL_MODEL},
a AS (SELECT DISTINCT ON (request_id) * FROM applications WHERE {" AND ".join(f"{c} IS NOT NULL" for c in NUMERIC_INPUTS)} ORDER BY request_id),
enc AS (SELECT request_id, {SQL_ENCODED} FROM a),
u AS (UNPIVOT enc ON {_FEATURE_LIST} INTO NAME term VALUE value),
ph AS (SELECT u.request_id, m.term, m.position, m.weight * ((u.value - m.center) / m.scale) AS phi FROM u JOIN m ON u.term = m.term),
r AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY abs(phi) DESC, position) AS driver_rank FROM ph)
SELECT request_id, CAST(driver_rank AS INTEGER) AS driver_rank, term, phi, CASE WHEN phi > 0 THEN '↑ Risk' ELSE '↓ Risk' END AS direction
FROM r WHERE driver_rank <= 5"""


def upload_scoring_summary(apps: DataFrame, uploads: DataFrame, model: SavedModel) -> DataFrame:
    """Per bulk upload: requests, scored rows, decisions, mean probability and receive span."""
    return upload_summary(decide_applications(score_applications(distinct_requests(apps), model)), uploads)


def upload_summary(decided: DataFrame, uploads: DataFrame) -> DataFrame:
    """Per-upload summary of already decided distinct requests.

    Aggregating by upload_id uses partial (map-side) aggregation, so the bulk migration upload that
    carries a tenth of all requests is pre-summed in every map task instead of landing in one."""
    decided = decided.where(col("upload_id").isNotNull())
    per_upload = decided.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("Probability").alias("scored"),
        F.count(F.when(col("decision") == "Approve Loan", 1)).alias("approve"),
        F.count(F.when(col("decision") == "Approve with Higher Interest", 1)).alias("reprice"),
        F.count(F.when(col("decision") == "Reject Loan", 1)).alias("reject"),
        F.avg("Probability").alias("avg_probability"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    joined = uploads.join(per_upload, "upload_id", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "upload_id",
        "file_name",
        "uploaded_by",
        *[F.coalesce(col(c), zero).alias(c) for c in ["requests", "scored", "approve", "reprice", "reject"]],
        "avg_probability",
        "first_received_at",
        "last_received_at",
    )


UPLOAD_SCORING_SUMMARY_SQL = f"""WITH {APPS_SCORED_CTE},
g AS (SELECT upload_id, count(*) AS requests, count(Probability) AS scored, count(*) FILTER (WHERE decision = 'Approve Loan') AS approve,
  count(*) FILTER (WHERE decision = 'Approve with Higher Interest') AS reprice, count(*) FILTER (WHERE decision = 'Reject Loan') AS reject,
  avg(Probability) AS avg_probability, min(received_at) AS first_received_at, max(received_at) AS last_received_at
  FROM dec WHERE upload_id IS NOT NULL GROUP BY 1)
SELECT u.upload_id, u.file_name, u.uploaded_by, coalesce(requests, 0) AS requests, coalesce(scored, 0) AS scored, coalesce(approve, 0) AS approve,
  coalesce(reprice, 0) AS reprice, coalesce(reject, 0) AS reject, avg_probability, first_received_at, last_received_at
FROM uploads u LEFT JOIN g USING (upload_id)"""


# ---------------------------------------------------------------- jobs (spark, data_dir)
#: Folders on the first level of the scores per upload.
UPLOAD_GROUPS = 256


def _encoded_book(spark: SparkSession, data_dir: str) -> DataFrame:
    return one_hot_encoding(loan_book(spark, data_dir))


def saved_scaler_transform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved_scaler_transform(_encoded_book(spark, data_dir), model_in_force(spark, data_dir))


def linear_shap_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return linear_shap_values(_encoded_book(spark, data_dir), model_in_force(spark, data_dir))


def mean_abs_shap_top15_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_abs_shap_top(_encoded_book(spark, data_dir), model_in_force(spark, data_dir), 15)


def class_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_balance(_encoded_book(spark, data_dir))


def export_risk_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_risk_features(clean_loans(spark, data_dir)).select("LoanID", *EXPORT_FEATURE_COLUMNS)


def scored_export_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored export with the unrounded probability ``p``, written once per run as a table.

    Evaluation and dashboard reports of the same run all read this one snapshot instead of
    re-scoring; reading it back also keeps the 24-term score expression out of their plans."""
    inputs = [table_path(data_dir, "loans"), table_path(data_dir, "model_terms")]
    return once_per_run(
        spark, "scored_export_scores", inputs, lambda: scored_export_with_score(clean_loans(spark, data_dir), model_in_force(spark, data_dir))
    )


def batch_application_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every distinct request once and write one result set per upload (single form submissions land in
    the null-upload partition). Uploads grow with the data, so their folders lie below ``UPLOAD_GROUPS`` others."""
    scored = decided_applications(spark, data_dir).select("request_id", "upload_id", "Prediction", "Probability")
    grouped = scored.withColumn("upload_group", F.pmod(F.coalesce("upload_id", F.lit(0)), F.lit(UPLOAD_GROUPS)))
    # rebalance by upload: few files per small upload, while AQE splits the bulk migration upload
    # (a tenth of all requests) over several tasks instead of one
    writer = grouped.hint("rebalance", "upload_group", "upload_id").write.mode("errorifexists").partitionBy("upload_group", "upload_id")
    writer.parquet(new_table_path(spark, "application_scores"))
    return scored


def application_decisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    decided = decided_applications(spark, data_dir)
    return decided.select("request_id", "LoanAmount", col("Probability").alias("probability"), "decision", "impact_label", "impact_amount")


def application_top_drivers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return application_top_drivers(decided_applications(spark, data_dir), model_in_force(spark, data_dir), already_distinct=True)


def upload_scoring_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return upload_summary(decided_applications(spark, data_dir), read_uploads(spark, data_dir))


def csv_file_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the applicants of raw CSV files and write them as CSV; records with a wrong number of cells are set
    aside in a table of their own."""
    records = materialize(file_records(read_table(spark, data_dir, "csv_files")), "csv_records")
    materialize(unreadable_records(records), "csv_quarantine")
    scored = score_applications(applicants(records), model_in_force(spark, data_dir))
    scored = materialize(scored.select("file_id", "row_no", *APPLICANT_COLUMNS, "Prediction", "Probability"), "csv_scores")
    write_csv(scored, new_table_path(spark, "csv_scores_export"))
    return scored
