"""Corpus preparation from raw documents to training shards.

Each stage takes the documents that the one before it kept and decides about all of them: texts in no known
language go, one document of each group of near copies stays, documents that hold benchmark items go, the
mixture of domains is brought to its target, and what is left is dealt into shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.llm.common import read_table
from riskbook.llm.decontamination import benchmark_matches
from riskbook.llm.language_id import fit_language_model, identify_languages
from riskbook.llm.mixing import TARGETS, labelled_domains, mixture_rates
from riskbook.llm.sharding import interleaved_shards
from riskbook.llm.simhash import simhash_groups
from riskbook.session import materialize

SHARDS = 40


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the given ids. These are written first, so that Spark knows their size when it
    chooses the join. Rows with a null id stay."""
    return docs.join(materialize(ids.select("doc_id").where("doc_id is not null").distinct(), "dropped-documents"), "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose language the model rejects: no letters, or no language near enough."""
    return _without(docs, identify_languages(docs, fit_language_model(docs)).where("rejected"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    return _without(docs, simhash_groups(docs).where("doc_id <> component_id"))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return _without(docs, benchmark_matches(docs, read_table(spark, sf_dir, "benchmark")))


def target_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Thins out low and toxic documents above their target; no document is repeated, and clean documents stay."""
    labelled = labelled_domains(docs, read_table(spark, sf_dir, "labels"))
    return _without(docs, mixture_rates(docs, labelled, TARGETS, most=1, whole="clean").where("copies = 0"))


def training_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shard and slot of each document that is left."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).alias("size")
    return interleaved_shards(materialize(docs.select("doc_id", "source", "lang", size), "document-sizes"), SHARDS)


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("target mixture", target_mixture),
    ("sharding", training_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``, each written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
