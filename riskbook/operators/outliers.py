"""How unusual each loan's attributes are together (isolation forest, Liu, Ting and Zhou, 2008).

Random splits set an odd loan apart from a small random draw of loans sooner than an ordinary one. The trees are grown
in tasks from a bounded random pool of loans; every loan is then scored by all trees, in batches.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.operators.loan_book import loan_book
from riskbook.operators.scoring import one_hot_encoding
from riskbook.schema import ENCODED_FEATURES

col = F.col

#: Loans drawn per tree, and splits from the root to the deepest leaf.
DRAWN, DEEPEST = 256, 8
#: With this many trees the score's standard error is below 1 % of the score.
TREES = 500
#: The trees draw from at most this many loans, chosen by a hash of their id.
POOL = 65_536


def further_splits(loans: int) -> float:
    """Mean number of splits that would set ``loans`` loans apart from each other."""
    if loans < 2:
        return 0.0
    return 2 * sum(1 / k for k in range(1, loans)) - 2 * (loans - 1) / loans


def random_tree(values: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature and cut of every inner place of a full tree, and the depth that each place of the last row stands for.

    Above the cut goes right. A leaf higher up sends all loans left, down to the last row."""
    feature, cut = np.zeros(2**DEEPEST - 1, dtype=int), np.full(2**DEEPEST - 1, np.inf)
    depth = np.zeros(2**DEEPEST)
    open_nodes = [(0, 0, values)]
    while open_nodes:
        node, level, inside = open_nodes.pop()
        low, high = inside.min(axis=0), inside.max(axis=0)
        differing = np.flatnonzero(high > low)
        if level == DEEPEST or not len(differing):
            leftmost = (node + 1) * 2 ** (DEEPEST - level) - 2**DEEPEST
            depth[leftmost] = level + further_splits(len(inside))
            continue
        f = rng.choice(differing)
        feature[node], cut[node] = f, rng.uniform(low[f], high[f])
        right = inside[:, f] > cut[node]
        open_nodes += [(2 * node + 1, level + 1, inside[~right]), (2 * node + 2, level + 1, inside[right])]
    return feature, cut, depth


def outlier_loans(loans: DataFrame, trees: int = TREES, seed: int = 42) -> DataFrame:
    """``LoanID`` and ``outlier_score`` (0 to 1, higher: odder) of every row of ``loans`` (LoanID, features).

    ``features`` is an array of numbers without nulls. A single loan has nothing to differ from and gets null. The scores don't
    depend on the order of rows."""
    spark = loans.sparkSession
    pool = loans.orderBy(F.xxhash64("LoanID", F.lit(seed)), "LoanID", "features").limit(POOL).select("features").toPandas()["features"]
    if len(pool) < 2:
        return loans.select("LoanID", F.lit(None).cast("double").alias("outlier_score"))
    values, drawn = spark.sparkContext.broadcast(np.stack(pool.to_numpy()).astype(float)), min(DRAWN, len(pool))

    def grow(batches):
        for pdf in batches:
            for tree in pdf["id"]:
                rng = np.random.default_rng([seed, int(tree)])
                feature, cut, depth = random_tree(values.value[rng.choice(len(values.value), drawn, replace=False)], rng)
                yield pd.DataFrame({"id": [tree], "feature": [feature], "cut": [cut], "depth": [depth]})

    # One row of fixed size per tree.
    grown = spark.range(trees).mapInPandas(grow, "id long, feature array<int>, cut array<double>, depth array<double>").orderBy("id").toPandas()
    forest = spark.sparkContext.broadcast([(np.asarray(f), np.asarray(c), np.asarray(d)) for f, c, d in zip(grown["feature"], grown["cut"], grown["depth"])])
    usual = further_splits(drawn)

    def score(batches):
        for pdf in batches:
            if len(pdf):
                x, row = np.stack(pdf["features"].to_numpy()).astype(float), np.arange(len(pdf))
                total = np.zeros(len(pdf))
                for feature, cut, depth in forest.value:
                    node = np.zeros(len(pdf), dtype=int)
                    for _ in range(DEEPEST):
                        node = 2 * node + 1 + (x[row, feature[node]] > cut[node])
                    total += depth[node - (2**DEEPEST - 1)]
                yield pd.DataFrame({"LoanID": pdf["LoanID"], "outlier_score": 2 ** (-total / trees / usual)})

    return loans.select("LoanID", "features").mapInPandas(score, "LoanID string, outlier_score double")


def outlier_loans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier score of every complete loan of the book over the 24 model features."""
    encoded = one_hot_encoding(loan_book(spark, data_dir))
    return outlier_loans(encoded.select("LoanID", F.array(*[col(f).cast("double") for f in ENCODED_FEATURES]).alias("features")))
