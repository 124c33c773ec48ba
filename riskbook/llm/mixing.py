"""Document rates that bring a corpus to a target mixture of domains.

Only DataFrame functions are used. A naive Bayes classifier, counted from a labelled table, gives each
document a share in every domain instead of one label. Least squares then finds nonnegative rates at which
the expected words per domain meet the targets, by projected gradient descent: each round sums the domain
totals over all documents and moves every document's rate along its own shares.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.llm.common import bounded_sample, read_table
from riskbook.session import materialize

#: Share of the words that each domain of the labelled table should have.
TARGETS = {"clean": 0.95, "low": 0.05, "toxic": 0.0}


@dataclass
class DomainModel:
    """Telling terms (hashes) with what the presence of each adds to the log-odds of each domain."""

    domains: list[str]
    base: list[float]
    terms: list[int]
    weights: list[list[float]]


def constant(values: list, kind: str) -> Column:
    """An array constant; the optimiser folds the parsing away."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast(f"array<{kind}>") if values else F.array().cast(f"array<{kind}>")


def text_terms(text: Column) -> Column:
    """Words in lower case and runs of marks, in order."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"(\p{L}+|[^\p{L}\s]+)"), 1)


def term_hashes(terms: Column) -> Column:
    """Hashes of the distinct terms, and of how varied they are (in tenths)."""
    distinct = F.array_distinct(terms)
    varied = F.concat(F.lit(" varied "), F.floor(10 * F.size(distinct) / F.greatest(F.size(terms), F.lit(1))).cast("string"))
    return F.transform(F.array_append(distinct, varied), lambda term: F.xxhash64(term))


def fit_domains(labelled: DataFrame, rows: int = 20_000, most_terms: int = 1000, lift: float = 3.0, surprise: float = 5.0) -> DomainModel:
    """Count a classifier from at most ``rows`` labelled documents (``doc_id``, ``text``, ``domain``), a sample
    spread over the table. A term counts if some domain has it ``lift`` times as often as all documents do,
    beyond chance. Rows without a domain are left out."""
    sample = bounded_sample(labelled.where("domain is not null").select("doc_id", "text", "domain"), "doc_id", rows)
    sample = materialize(sample.repartition(16).select("domain", term_hashes(text_terms(F.col("text"))).alias("terms")), "labelled-terms")
    sizes = {row["domain"]: row["count"] for row in sample.groupBy("domain").count().orderBy("domain").collect()}
    total = sum(sizes.values())
    if not total:
        return DomainModel([], [], [], [])
    counts = [F.count_if(F.col("domain") == name).alias(f"n{k}") for k, name in enumerate(sizes)]
    seen = sample.select("domain", F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n"), *counts)
    expected = [F.col("n") * (size / total) for size in sizes.values()]
    excess = F.greatest(F.lit(0.0), *[F.when(F.col(f"n{k}") >= lift * e, (F.col(f"n{k}") - e) / F.sqrt(e)).otherwise(0.0) for k, e in enumerate(expected)])
    telling = seen.withColumn("excess", excess).where(F.col("excess") >= surprise).orderBy(F.desc("excess"), "term").limit(most_terms).collect()
    p = [[(row[f"n{k}"] + 0.1) / (size + 0.2) for row in telling] for k, size in enumerate(sizes.values())]
    base = [math.log(size / total) + sum(math.log1p(-x) for x in ps) for size, ps in zip(sizes.values(), p)]
    return DomainModel(list(sizes), base, [row["term"] for row in telling], [[math.log(x / (1 - x)) for x in ps] for ps in p])


def domain_shares(docs: DataFrame, model: DomainModel) -> DataFrame:
    """``doc_id``, ``n_words`` and ``shares``, the probability of each of the model's domains, per row. A null or
    empty text has no words, and the shares that the absence of every term gives."""
    known = constant(model.terms, "bigint")
    measured = docs.select("doc_id", text_terms(F.col("text")).alias("terms"))
    found = measured.select("doc_id", F.size("terms").cast("long").alias("n_words"), F.array_intersect(term_hashes(F.col("terms")), known).alias("found"))
    at = F.transform("found", lambda term: F.array_position(known, term).cast("int") - 1)
    placed = found.select("doc_id", "n_words", at.alias("at"))

    def log_odds(base: float, weights: list[float]) -> Column:
        added = constant(weights, "double")
        return F.aggregate("at", F.lit(base), lambda total, k: total + F.get(added, k))

    placed = placed.select("doc_id", "n_words", F.array(*map(log_odds, model.base, model.weights)).alias("z"))
    powers = F.transform("z", lambda z: F.exp(z - F.array_max("z")))
    placed = placed.select("doc_id", "n_words", powers.alias("e"))
    total = F.aggregate("e", F.lit(0.0), lambda a, b: a + b)
    return placed.select("doc_id", "n_words", total.alias("total"), "e").select("doc_id", "n_words", F.transform("e", lambda e: e / F.col("total")).alias("shares"))


def fit_rates(shares: DataFrame, targets: list[float], most: float | None = None, rounds: int = 40, close: float = 1e-3, whole: int | None = None) -> Column:
    """The rate of each row of ``shares`` as a column expression.

    ``targets`` are shares of the corpus's words. Rates start at 1 and stay between 0 and ``most``. Residuals are
    taken relative to a domain's size, which keeps every step stable. The descent ends when all totals are
    within ``close`` of the corpus, when they no longer move, or after ``rounds``. Rows whose likeliest domain is
    number ``whole`` keep the rate 1, also if that domain is above its target.
    """
    words = lambda rate: [F.sum(F.col("n_words") * rate * F.get("shares", k)) for k in range(len(targets))]
    rate, before = F.lit(1.0), None
    sizes = [value or 0.0 for value in shares.agg(*[c.alias(f"s{k}") for k, c in enumerate(words(rate))]).first()]
    corpus, held = sum(sizes), sizes
    for _ in range(rounds if corpus else 0):
        left = [now - goal * corpus for now, goal in zip(held, targets)]
        if whole is not None:
            left[whole] = min(0.0, left[whole])
        if max(map(abs, left)) <= close * corpus or before and max(abs(a - b) for a, b in zip(held, before)) <= close / 10 * corpus:
            break
        step = sum((F.get("shares", k) * (gap / size) for k, (gap, size) in enumerate(zip(left, sizes)) if size > 0), F.lit(0.0))
        rate = F.greatest(F.lit(0.0), rate - step)
        rate = rate if most is None else F.least(F.lit(float(most)), rate)
        rate = rate if whole is None else F.when(F.get("shares", whole) >= F.array_max("shares"), 1.0).otherwise(rate)
        before, held = held, [value or 0.0 for value in shares.agg(*[c.alias(f"s{k}") for k, c in enumerate(words(rate))]).first()]
    return rate


def mixture_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], most: float | None = None, whole: str | None = None) -> DataFrame:
    """``doc_id``, ``n_words``, ``shares`` (a map from domain to probability), ``rate`` and ``copies`` per row.

    ``copies`` is the rate rounded up or down by a draw that depends on the id alone, so that it meets the rate
    on average. ``most`` bounds the rates: with 1 no document is repeated, and a domain that can't reach its
    target stays whole. Documents that most likely belong to the domain ``whole`` keep the rate 1. Domains missing from ``targets`` get none. Without labelled rows every rate is 1. Rows
    that repeat an id get the same number of copies; a null id is drawn like an id of its own.
    """
    model = fit_domains(labelled)
    if not model.domains:
        return docs.select("doc_id", F.size(text_terms(F.col("text"))).cast("long").alias("n_words"), F.expr("cast(map() as map<string,double>)").alias("shares"), F.lit(1.0).alias("rate"), F.lit(1).alias("copies"))
    shares = materialize(domain_shares(docs, model), "domain-shares")
    rate = fit_rates(shares, [targets.get(name, 0.0) for name in model.domains], most, whole=model.domains.index(whole) if whole in model.domains else None)
    draw = F.xxhash64("doc_id", F.lit(29)) / F.lit(2.0**64) + 0.5
    rated = shares.withColumn("rate", rate)
    named = F.map_from_arrays(F.array(*map(F.lit, model.domains)), F.col("shares"))
    return rated.select("doc_id", "n_words", named.alias("shares"), "rate", F.floor(F.col("rate") + draw).cast("int").alias("copies"))


def labelled_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with a domain from their labels: toxic, else low or clean by quality."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low").when((F.col("quality") == 1) & (F.col("toxic") == 0), "clean")
    return docs.select("doc_id", "text").join(labels.select("doc_id", domain.alias("domain")).where("domain is not null"), "doc_id")


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate and copies of every document for the target mixture."""
    docs = read_table(spark, data_dir, "documents")
    return mixture_rates(docs, labelled_domains(docs, read_table(spark, data_dir, "labels")), TARGETS)
