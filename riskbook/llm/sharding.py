"""Training shards that all hold the corpus's mixture of sources.

Rows are ranked within their source in a seeded random order. Sorting all rows by that rank's share of
the source interleaves the sources in proportion, so every stretch of the order has the mixture of the
whole, and cutting it into equal stretches gives the shards. Ranks over a whole table come from counts
per slice of the order plus the place within the slice: no task orders more than one slice, however
large a source is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from riskbook.llm.common import read_table
from riskbook.session import materialize

#: Rows that one slice of an order holds on average.
SLICE_ROWS = 20_000


def _places(df: DataFrame, group: str | None, part: Column, order: list[Column], name: str) -> DataFrame:
    """Adds ``name``, the row's place (from 0) within ``group`` when sorted by ``part`` and ``order``."""
    df = df.withColumn("_part", part)
    keys = [group, "_part"] if group else ["_part"]
    counts = df.groupBy(*keys).agg(F.count("*").alias("_n"))
    before = W.partitionBy(*[F.col(k) for k in keys[:-1]]).orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(W.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_row", within).join(offsets, keys).withColumn(name, F.col("_before") + F.col("_row") - 1).drop("_part", "_row", "_before")


def interleaved_shards(rows: DataFrame, shards: int, source: str = "source", seed: int = 17) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (its place in the shard, from 0, without
    gaps), which replace columns of these names; shard sizes differ by one row at most.

    A null source counts as a source of its own. Repeated rows each get a slot. With fewer rows than
    shards some shards stay empty; an empty table gives no rows. Wide columns are best left out of
    ``rows`` and joined later, since each row is moved twice.
    """
    fields = [F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")]
    packed = rows.select(F.struct(*fields).alias("_kept"), F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")).alias("_source"))
    packed = packed.withColumn("_draw", F.xxhash64("_kept", F.lit(seed)))
    sizes = packed.groupBy("_source").agg(F.count("*").alias("_size"))
    total = packed.count()
    slices = max(1, -(-total // SLICE_ROWS))
    sliced = F.floor((F.col("_draw") / F.lit(2.0**64) + 0.5) * slices)
    ranked = _places(packed, "_source", sliced, [F.col("_draw"), F.col("_kept")], "_rank").join(sizes, "_source")
    # Each source starts at an offset of its own, or all sources with few rows would meet in the same shards.
    offset = F.xxhash64("_source", F.lit(seed + 1)) / F.lit(2.0**64) + 0.5
    share = (F.col("_rank") + offset) / F.col("_size")
    ranked = ranked.select("_kept", "_source", share.alias("_share"))
    placed = _places(ranked, None, F.floor(F.col("_share") * slices), [F.col("_share"), F.xxhash64("_source", F.lit(seed)), F.col("_source")], "_place")
    shard = F.expr(f"_place * {shards} div {max(1, total)}")
    first = F.expr(f"(shard * {total} + {shards} - 1) div {shards}")
    return placed.withColumn("shard", shard).withColumn("slot", F.col("_place") - first).select(
        "_kept.*", F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot")
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Shard and slot of every document, with its size (UTF-8 bytes of the text plus 16 for its header)
    and checksum. The shards hold equally many rows, give or take one."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    checksum = F.crc32(F.coalesce("text", F.lit("")))
    rows = read_table(spark, data_dir, "documents").select("doc_id", "source", size.alias("size"), checksum.alias("text_crc32"))
    placed = interleaved_shards(materialize(rows, "document-sizes"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")
