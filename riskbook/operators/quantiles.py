"""Exact and approximate quantiles of several numeric columns in one pass.

Exact quantiles interpolate linearly between the sorted values at position q * (n - 1), counting
from 0. They are computed from per-value counts and distributed running totals: the only rows that
are ever ordered are distinct values, and each needed rank is found by a join against a handful of
(column, rank) targets. Approximate quantiles use Spark's Greenwald-Khanna sketch
(``percentile_approx``), whose rank error is 1 / accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbook.operators.prefix import running_totals

col = F.col


def long_values(df: DataFrame, columns: list[str], group: list[str] | None = None) -> DataFrame:
    """Unpivot ``columns`` to (group..., column_name, value DOUBLE), dropping nulls."""
    group = list(group or [])
    stack = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in columns)
    return df.selectExpr(*[f"`{g}`" for g in group], f"stack({len(columns)}, {stack}) AS (column_name, value)").where(col("value").isNotNull())


def exact_quantiles(long: DataFrame, qs: list[float], group: list[str] | None = None) -> DataFrame:
    """Per (group..., column_name) and q: the interpolated quantile of ``value``.

    ``long`` holds (group..., column_name, value) rows with non-null values.
    Output: group..., column_name, quantile, value, n.
    """
    group = list(group or [])
    part = group + ["column_name"]
    totals = running_totals(long, ["value"], {"c": F.lit(1)}, partition=part)
    counts = long.groupBy(*part).agg(F.count(F.lit(1)).alias("n"))
    spark = long.sparkSession
    q_df = spark.createDataFrame([(float(q),) for q in qs], "quantile double")
    targets = counts.crossJoin(F.broadcast(q_df)).select(*part, "n", "quantile", (col("quantile") * (col("n") - 1)).alias("h"))
    targets = targets.select("*", F.floor("h").cast("bigint").alias("lo"), F.ceil("h").cast("bigint").alias("hi"))
    ranks = targets.select(*[col(p).alias(f"_t_{p}") for p in part], "quantile", F.lit("lo").alias("side"), col("lo").alias("r")).unionByName(
        targets.select(*[col(p).alias(f"_t_{p}") for p in part], "quantile", F.lit("hi").alias("side"), col("hi").alias("r"))
    )
    # targets are (#groups x #columns x #quantiles x 2) rows, small next to the distinct values
    cond = [col(p).eqNullSafe(col(f"_t_{p}")) for p in part] + [
        (col("cum_c") - col("c") <= col("r")),
        (col("r") < col("cum_c")),
    ]
    hits = totals.join(F.broadcast(ranks), on=cond).select(*part, "quantile", "side", "value")
    picked = hits.groupBy(*part, "quantile").agg(
        F.max(F.when(col("side") == "lo", col("value"))).alias("v_lo"),
        F.max(F.when(col("side") == "hi", col("value"))).alias("v_hi"),
    )
    out = targets.join(picked, on=[*part, "quantile"], how="left")
    value = col("v_lo") + (col("h") - col("lo")) * (col("v_hi") - col("v_lo"))
    return out.select(*part, "quantile", value.alias("value"), "n")


def approx_quantiles(long: DataFrame, qs: list[float], accuracy: int = 10000) -> DataFrame:
    """Per column_name and q: a ``percentile_approx`` value with rank error <= n / accuracy."""
    agg = long.groupBy("column_name").agg(F.percentile_approx("value", [float(q) for q in qs], accuracy).alias("vals"))
    exploded = agg.select("column_name", F.posexplode("vals").alias("i", "value"))
    q_arr = F.array(*[F.lit(float(q)) for q in qs])
    return exploded.select("column_name", F.element_at(q_arr, col("i") + 1).alias("quantile"), col("value").cast("double").alias("value"))
