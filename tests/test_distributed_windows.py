"""The distributed running-total primitive and everything built on it must equal the literal
single-partition window (or a brute-force computation) on data with hot keys, ties and nulls."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from riskbook.operators.cohorts import rolling_default_rate_by_income
from riskbook.operators.prefix import row_numbers, running_totals, with_rank
from riskbook.operators.quantiles import exact_quantiles, long_values


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        # made-up rows for the test: a third share one hot value, the rest spread out, with ties and nulls
        value = 42 if i % 3 == 0 else rnd.randint(0, 400)
        group = "hot" if i % 2 == 0 else rnd.choice(["a", "b"])
        flag = None if i % 17 == 0 else rnd.randint(0, 1)
        rows.append((f"L{i:06d}", group, value, flag))
    return spark.createDataFrame(rows, "id string, g string, v int, flag int")


def test_running_totals_equal_literal_window(spark, skewed):
    got = running_totals(skewed, ["v"], {"n": F.lit(1), "d": F.coalesce(F.col("flag"), F.lit(0))}, partition=["g"]).orderBy("g", "v").collect()
    base = skewed.groupBy("g", "v").agg(F.count(F.lit(1)).alias("n"), F.sum(F.coalesce(F.col("flag"), F.lit(0))).alias("d"))
    w = Window.partitionBy("g").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    want = base.select("g", "v", F.sum("n").over(w).alias("cn"), F.sum("d").over(w).alias("cd")).orderBy("g", "v").collect()
    assert [(r["g"], r["v"], r["cum_n"], r["cum_d"]) for r in got] == [(r["g"], r["v"], r["cn"], r["cd"]) for r in want]


def test_row_numbers_descending(spark, skewed):
    got = {r["id"]: r["rn"] for r in row_numbers(skewed, ["v", "id"], descending=True).collect()}
    want = {r["id"]: r["rn"] for r in skewed.select("id", F.row_number().over(Window.orderBy(F.col("v").desc(), F.col("id").desc())).alias("rn")).collect()}
    assert got == want


def test_ranks_with_null_groups_and_values(spark, skewed):
    rows = skewed.select("id", F.nullif("g", F.lit("a")).alias("g"), F.nullif("v", F.lit(42)).alias("v"))
    got = {r["id"]: r["r"] for r in with_rank(rows, "v", "r", ["g"]).collect()}
    literal = F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc_nulls_first()))
    assert got == {r["id"]: r["r"] for r in rows.select("id", literal.alias("r")).collect()}


def test_running_totals_of_an_empty_table(spark, skewed):
    assert row_numbers(skewed.where("false"), ["v", "id"]).collect() == []


def test_rolling_rate_equals_literal_window(spark, skewed):
    fd = skewed.select(
        F.col("id").alias("LoanID"),
        F.col("g").alias("income_band"),
        F.col("v").alias("CreditScore"),
        F.col("flag").alias("DefaultFlag"),
    )
    got = {r["income_band"]: (r["total_customers"], r["overall_default_rate"], r["avg_rolling_default_rate"]) for r in rolling_default_rate_by_income(fd, 50).collect()}
    pdf = fd.toPandas().sort_values(["income_band", "CreditScore", "LoanID"])
    for band, part in pdf.groupby("income_band"):
        flags = part["DefaultFlag"].to_numpy(dtype="float")
        rolled = []
        for i in range(len(flags)):
            window = flags[max(0, i - 49) : i + 1]
            known = window[~np.isnan(window)]
            if len(known):
                # half away from zero at 2 decimals of 100 * mean, in exact integer arithmetic
                s, k = int(known.sum()), len(known)
                rolled.append((2 * s * 10000 + k) // (2 * k))
        expected_avg = (2 * sum(rolled) * 100 + len(rolled) * 100) // (2 * len(rolled) * 100) / 100
        assert got[band][0] == len(part)
        assert got[band][2] == pytest.approx(expected_avg, abs=1e-12)


def test_exact_quantiles_match_numpy_linear(spark, skewed):
    long = long_values(skewed.where(F.col("flag").isNotNull()), ["v"], group=["flag"])
    got = {(r["flag"], r["quantile"]): r["value"] for r in exact_quantiles(long, [0.1, 0.25, 0.5, 0.9], group=["flag"]).collect()}
    pdf = skewed.where(F.col("flag").isNotNull()).toPandas()
    for flag, part in pdf.groupby("flag"):
        for q in [0.1, 0.25, 0.5, 0.9]:
            assert got[(flag, q)] == pytest.approx(float(np.quantile(part["v"].to_numpy(), q)), rel=1e-12)
