"""Read-only SQL over the loan book, and question answering on top of it.

``readonly_sql`` runs one caller-supplied SELECT / WITH statement against the current loan book,
registered as the view ``loan_default`` (Spark resolves column names case-insensitively and reads
backquoted identifiers; double quotes are string literals in Spark SQL). Anything else - several
statements, DDL, DML, commands - is refused before it runs.

``answer_question`` maps a plain-English question onto the catalogue of analyst questions the
assistant supports, runs the catalogue entry's SQL through ``readonly_sql`` and phrases the
(small, aggregated) result as a sentence. Matching is by keywords; a question outside the
catalogue is answered with the list of supported topics rather than with generated SQL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from riskbook.operators.loan_book import loan_book

VIEW = "loan_default"


class UnsafeQuery(ValueError):
    """The statement is not a single read-only query."""


#: Functions that run methods of the Java virtual machine.
REFLECTION = {"java_method", "reflect", "try_reflect"}


def check_read_only(spark: SparkSession, sql: str) -> str:
    """Return the statement if it is one SELECT / WITH query, else raise ``UnsafeQuery``."""
    try:
        plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(sql)
    except ParseException as error:
        raise UnsafeQuery("this is not one SQL query") from error
    nodes = _nodes(plan)
    known = {VIEW}
    for node in nodes:
        if node.getClass().getSimpleName() == "UnresolvedWith":
            known |= {node.cteRelations().apply(i)._1().lower() for i in range(node.cteRelations().size())}
    for node in nodes:
        kind = node.getClass().getSimpleName()
        if kind not in READING:
            raise UnsafeQuery(f"a {kind} is not part of a read-only query")
        if kind == "UnresolvedRelation":
            # A name in several parts can be a file format and a path, so only single names are read.
            name = node.multipartIdentifier()
            if name.size() != 1 or name.apply(0).lower() not in known:
                raise UnsafeQuery(f"only {VIEW} can be read")
        for name in _functions(node):
            if name.rpartition(".")[2] in REFLECTION:
                raise UnsafeQuery(f"{name} is not allowed")
    return sql


#: Parsed plan nodes that only read.
READING = {
    "Aggregate", "CTERelationDef", "Distinct", "Except", "Filter", "Generate", "GlobalLimit", "Intersect", "Join", "LateralJoin",
    "LocalLimit", "Offset", "OneRowRelation", "OneRowRelation$", "Pivot", "Project", "Sort", "SubqueryAlias", "Union", "Unpivot",
    "UnresolvedHaving", "UnresolvedInlineTable", "UnresolvedRelation", "UnresolvedSubqueryColumnAliases", "UnresolvedWith",
    "UnresolvedOrdinal", "WithWindowDefinition", "LocalRelation", "Window",
}


def _nodes(plan) -> list:
    """Every node of a parsed plan, with those of its named queries and subqueries."""
    nodes, stack = [], [plan]
    while stack:
        node = stack.pop()
        nodes.append(node)
        for seq in (node.children(), node.innerChildren(), node.subqueries()):
            stack += [seq.apply(i) for i in range(seq.size()) if hasattr(seq.apply(i), "children")]
    return nodes


def _functions(node) -> set[str]:
    """Names of the functions that a node's expressions call."""
    found, stack = set(), [node.expressions().apply(i) for i in range(node.expressions().size())]
    while stack:
        expression = stack.pop()
        if expression.getClass().getSimpleName() == "UnresolvedFunction":
            found.add(expression.nameParts().mkString(".").lower())
        stack += [expression.children().apply(i) for i in range(expression.children().size())]
    return found


def readonly_sql(spark: SparkSession, data_dir: str, sql: str) -> DataFrame:
    """Run one read-only query over the loan book of ``data_dir`` (view ``loan_default``)."""
    body = check_read_only(spark, sql)
    loan_book(spark, data_dir).createOrReplaceTempView(VIEW)
    return spark.sql(body)


DEFAULT_QUERY = f"""SELECT EmploymentType, count(*) AS loans, sum(DefaultFlag) AS defaults,
  round(100 * avg(DefaultFlag), 2) AS default_rate_pct
FROM {VIEW} GROUP BY EmploymentType ORDER BY default_rate_pct DESC NULLS LAST, EmploymentType"""


def readonly_sql_query_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate by employment type, asked through the read-only SQL entry point."""
    return readonly_sql(spark, data_dir, DEFAULT_QUERY)


# ---------------------------------------------------------------- question catalogue
@dataclass(frozen=True)
class Topic:
    name: str
    keywords: tuple[str, ...]
    sql: str
    phrase: str  # format string over the first result row, or a list phrase (see _summarise)


CATALOGUE = [
    Topic(
        "defaults_count",
        ("how many", "default"),
        f"SELECT count(*) AS total_loans, count_if(DefaultFlag = 1) AS defaulted FROM {VIEW}",
        "{defaulted} of {total_loans} loans defaulted.",
    ),
    Topic(
        "lowest_credit_employment",
        ("employment", "lowest", "credit"),
        f"""SELECT EmploymentType, avg(CreditScore) AS avg_credit_score FROM {VIEW}
WHERE DefaultFlag = 1 AND EmploymentType IS NOT NULL AND CreditScore IS NOT NULL
GROUP BY EmploymentType ORDER BY avg_credit_score, EmploymentType LIMIT 1""",
        "Defaulted {EmploymentType} borrowers have the lowest average credit score ({avg_credit_score:.1f}).",
    ),
    Topic(
        "defaulter_profile",
        ("profile", "default"),
        f"""SELECT count(*) AS defaulters, avg(Age) AS age, avg(Income) AS income, avg(LoanAmount) AS amount,
  avg(CreditScore) AS score, avg(DTIRatio) AS dti FROM {VIEW} WHERE DefaultFlag = 1""",
        "Typical defaulter: age {age:.0f}, income {income:.0f}, loan {amount:.0f}, credit score {score:.0f}, DTI {dti:.2f} ({defaulters} defaulters).",
    ),
    Topic(
        "rate_by_education",
        ("rate", "education"),
        f"SELECT Education AS category, round(100 * avg(DefaultFlag), 2) AS rate FROM {VIEW} GROUP BY Education ORDER BY rate DESC NULLS LAST, category",
        "list",
    ),
    Topic(
        "rate_by_term",
        ("rate", "term"),
        f"SELECT CAST(LoanTerm AS STRING) AS category, round(100 * avg(DefaultFlag), 2) AS rate FROM {VIEW} GROUP BY LoanTerm ORDER BY rate DESC NULLS LAST, category",
        "list",
    ),
    Topic(
        "rate_by_employment",
        ("rate", "employment"),
        f"SELECT EmploymentType AS category, round(100 * avg(DefaultFlag), 2) AS rate FROM {VIEW} GROUP BY EmploymentType ORDER BY rate DESC NULLS LAST, category",
        "list",
    ),
    Topic(
        "rate_by_purpose",
        ("rate", "purpose"),
        f"SELECT LoanPurpose AS category, round(100 * avg(DefaultFlag), 2) AS rate FROM {VIEW} GROUP BY LoanPurpose ORDER BY rate DESC NULLS LAST, category",
        "list",
    ),
    Topic(
        "risky_applicants",
        ("risky",),
        f"""SELECT count_if(DTIRatio > 0.4 AND CreditScore < 580 AND EmploymentType = 'Unemployed' AND HasCoSigner = 'No') AS risky,
  count(*) AS total_loans FROM {VIEW}""",
        "{risky} of {total_loans} loans combine DTI above 0.4, credit score below 580 and unemployment without a co-signer.",
    ),
]


def match_topic(question: str) -> Topic | None:
    """The catalogue entry whose keywords all occur in the question (most specific first)."""
    q = question.lower()
    hits = [t for t in CATALOGUE if all(k in q for k in t.keywords)]
    return max(hits, key=lambda t: len(t.keywords)) if hits else None


def _summarise(topic: Topic, result: DataFrame) -> str:
    """One sentence from a result: the first row, or all groups of a rate list."""
    if topic.phrase == "list":
        listed = "; ".join(f"{r['category']} {r['rate']}%" for r in result.toLocalIterator())
        return f"Default rate: {listed}" if listed else "No loans match."
    first = result.limit(1).collect()
    return topic.phrase.format(**first[0].asDict()) if first else "No loans match."


SAMPLE_QUESTIONS = [
    "How many applicants have defaulted?",
    "What is the default rate by education level?",
    "What does the risk profile of defaulted applicants look like?",
    "Which employment type has the lowest average credit score among defaulters?",
    "What is the default rate by loan term?",
    "What is the default rate by employment type?",
    "How many risky applicants are there?",
]


def answer_question(spark: SparkSession, data_dir: str, question: str) -> tuple[str, str | None, str]:
    """(question, SQL run, plain-English answer)."""
    topic = match_topic(question)
    if topic is None:
        return question, None, "Supported topics: " + ", ".join(t.name for t in CATALOGUE)
    return question, topic.sql, _summarise(topic, readonly_sql(spark, data_dir, topic.sql))


def agent_question_answering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the sample analyst questions over the whole loan book."""
    answers = [answer_question(spark, data_dir, q) for q in SAMPLE_QUESTIONS]
    return spark.createDataFrame(answers, "question string, generated_sql string, answer string")
