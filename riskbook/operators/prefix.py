"""Distributed running totals: the building block for ranks, percentiles, tiles and rolling rates.

A window ``ORDER BY x`` without ``PARTITION BY`` moves every row into one task. Instead:

1. a small sample gives a short list of bounds that cut the order into blocks of about equal size;
2. rows become one per distinct (partition, order) key, and each key finds its block among the bounds;
3. per-block subtotals give each block's offset by a small window;
4. a window *within* each block gives the local running sum; offset + local = global running sum.

The bounds are plain values in the plan, so a task that runs again puts every key in the same block. Only
step 3 orders anything globally, and it orders at most one row per block and partition value. A hot key
can't overload a task: after step 2 it is a single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Sampled rows per block when the bounds are chosen.
SAMPLED = 50


def _sort_exprs(order: list[str], descending: bool) -> list[Column]:
    return [F.col(k).desc_nulls_last() if descending else F.col(k).asc_nulls_last() for k in order]


def _sort_key(order: list[str], descending: bool) -> Column:
    """``order`` as one comparable value; a null lies at the end of the order."""
    end = lambda k: F.col(k).isNotNull() if descending else F.col(k).isNull()
    return F.struct(*[part for i, k in enumerate(order) for part in (end(k).alias(f"n{i}"), F.col(k).alias(f"v{i}"))])


def block_of(df: DataFrame, order: list[str], descending: bool, blocks: int) -> Column:
    """Number of a row's block along ``order``, for blocks that hold about equally many rows of ``df``."""
    key = _sort_key(order, descending)
    share = SAMPLED * blocks / max(1, df.count())
    sample = df.select(key.alias("key")).where(F.rand(7) < share)
    ordered = sample.agg(F.sort_array(F.collect_list("key")).alias("keys"))
    ends = F.transform(F.sequence(F.lit(1), F.lit(blocks)), lambda i: F.get("keys", (i * F.size("keys") / (blocks + 1)).cast("int")))
    chosen = ordered.where(F.size("keys") > 0).select(F.array_distinct(ends).alias("ends"))
    found = chosen.first()
    if found is None:
        return F.lit(0)
    bounds = F.array(*[F.struct(*map(F.lit, end)) for end in found["ends"]]).cast(chosen.schema["ends"].dataType)
    # Binary search for the number of bounds below the key.
    steps = F.array(*[F.lit(1 << s) for s in reversed(range(len(found["ends"]).bit_length()))])
    below = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(bounds, at + step - 1) < key, at + step).otherwise(at))
    return -below if descending else below


def running_totals(
    df: DataFrame,
    order: list[str],
    measures: dict[str, Column],
    partition: list[str] | None = None,
    descending: bool = False,
    keys_unique: bool = False,
    blocks: int | None = None,
    carry: list[str] | None = None,
) -> DataFrame:
    """Per distinct key of ``partition + order``: each measure's total ``m`` and its inclusive
    running sum ``cum_m`` along ``order`` (ascending unless ``descending``, nulls last) within ``partition``.

    ``measures`` maps output names to per-row expressions that are summed. With ``keys_unique``
    (one row per key already) the ``carry`` columns ride along unchanged. A null in ``partition`` is a value
    of its own.
    """
    partition = list(partition or [])
    keys = partition + order
    names = list(measures)
    carry = list(carry or []) if keys_unique else []
    block = block_of(df, order, descending, blocks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    if keys_unique:
        base = df.select(*keys, *carry, *[measures[m].alias(m) for m in names])
    else:
        base = df.groupBy(*keys).agg(*[F.sum(measures[m]).alias(m) for m in names])
    ranged = base.withColumn("_block", block)

    block_totals = ranged.groupBy(*partition, "_block").agg(*[F.sum(m).alias(m) for m in names])
    before = Window.partitionBy(*partition).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = block_totals.select(
        *[F.col(p).alias(f"_of_{p}") for p in partition],
        F.col("_block").alias("_of_block"),
        *[F.coalesce(F.sum(m).over(before), F.lit(0)).alias(f"_off_{m}") for m in names],
    )
    local_w = Window.partitionBy("_block", *partition).orderBy(*_sort_exprs(order, descending)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = ranged.select(*keys, *carry, "_block", *names, *[F.sum(m).over(local_w).alias(f"_loc_{m}") for m in names])
    same = F.col("_block") == F.col("_of_block")
    for p in partition:
        same &= F.col(p).eqNullSafe(F.col(f"_of_{p}"))
    joined = local.join(offsets, same)
    return joined.select(*keys, *carry, *names, *[(F.col(f"_loc_{m}") + F.col(f"_off_{m}")).alias(f"cum_{m}") for m in names])


def row_numbers(df: DataFrame, order: list[str], partition: list[str] | None = None, descending: bool = False) -> DataFrame:
    """``df`` plus ``rn``: 1-based position along ``order`` within ``partition``.

    The order keys must identify rows uniquely (end them with a key column such as LoanID).
    """
    partition = list(partition or [])
    keys = partition + order
    carry = [c for c in df.columns if c not in keys]
    totals = running_totals(df, order, {"_one": F.lit(1)}, partition, descending, keys_unique=True, carry=carry)
    return totals.select(*df.columns, F.col("cum__one").cast("bigint").alias("rn"))


def with_rank(df: DataFrame, by: str, name: str, partition: list[str] | None = None) -> DataFrame:
    """``df`` plus ``name``: the rank of ``by`` within ``partition``, largest first. Ties share a rank and the
    next one skips; a null ranks before every value."""
    partition = list(partition or [])
    ranked = df.withColumn("_unknown", F.col(by).isNull().cast("int"))
    counts = running_totals(ranked, ["_unknown", by], {"_n": F.lit(1)}, partition, descending=True)
    ranks = counts.select(
        *[F.col(p).alias(f"_of_{p}") for p in partition], F.col(by).alias("_of_by"), (F.col("cum__n") - F.col("_n") + 1).cast("int").alias(name)
    )
    same = F.col(by).eqNullSafe(F.col("_of_by"))
    for p in partition:
        same &= F.col(p).eqNullSafe(F.col(f"_of_{p}"))
    return df.join(ranks, same).select(*[F.col(c) for c in df.columns], name)
