"""Near-duplicate detection with SimHash fingerprints and pigeonhole blocks.

Each document gets a 64-bit fingerprint. Two fingerprints that differ in at most ``max_bits`` bits must
agree in full on some of the blocks they are cut into, so only fingerprints that share such blocks are
compared, bit for bit. The links between fingerprints form groups of near copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.llm.common import pieces, read_table, runs, whole_groups
from riskbook.llm.components import connected_components
from riskbook.session import materialize

#: Fingerprints of one bucket that are compared in one task; fuller buckets are split.
BUCKET_ROWS = 4096
ONES = np.uint64(0x0101010101010101)


def fingerprints(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Fingerprint of each row of shingle hashes: the bits set in more than half of its hashes.

    Eight one-bit counters lie in the bytes of one 64-bit word, so up to 255 hashes are added at once.
    """
    rows = len(at) - 1
    sizes = np.diff(at)
    chunks = -(-sizes // 255)
    row = np.repeat(np.arange(rows), chunks)
    first = np.cumsum(chunks) - chunks
    start = at[row] + 255 * (np.arange(len(row)) - first[row])
    out = np.zeros(rows, np.uint64)
    if not len(start):
        return out
    full = np.flatnonzero(chunks)
    for shift in range(8):
        packed = np.add.reduceat((hashes >> np.uint64(shift)) & ONES, start)
        counts = np.add.reduceat(packed.astype("<u8").view(np.uint8).reshape(-1, 8), first[full], axis=0, dtype=np.int64)
        for byte in range(8):
            most = counts[:, byte] * 2 > sizes[full]
            out[full] |= most.astype(np.uint64) << np.uint64(8 * byte + shift)
    return out


def simhash_fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``fp``, the 64-bit fingerprint of the whole text, for every row.

    Words are split at ASCII white space and A-Z is lowered. Repeated shingles count each time; a text
    with fewer words is one shingle. A null, empty or blank text has fingerprint 0.
    """

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh64_intdigest
        for batch in pieces(batches, "text"):
            hashes, at = [], [0]
            for text in batch.column("text").to_pylist():
                words = text.encode().lower().split() if text else []
                if len(words) >= shingle:
                    hashes += [digest(b" ".join(s), 42) for s in zip(*(words[k:] for k in range(shingle)))]
                elif words:
                    hashes.append(digest(b" ".join(words), 42))
                at.append(len(hashes))
            found = fingerprints(np.array(hashes, np.uint64), np.array(at))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(hash_texts, f"doc_id {kind}, fp long")


def block_keys(fp: Column, max_bits: int, blocks: int) -> Column:
    """One key per choice of ``blocks - max_bits`` blocks: two fingerprints within ``max_bits`` bits
    share at least one of these keys."""
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    keys = []
    for k, chosen in enumerate(combinations(masks, blocks - max_bits)):
        mask = sum(chosen)
        keys.append(F.xxhash64(fp.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask)), F.lit(k)))
    return F.array(*keys)


def spanning_links(fp: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (from, to) of links that connect what lies within ``max_bits`` of each other, one link
    for each fingerprint that isn't the first of its group. Reached fingerprints leave the search, so
    a dense group takes about as many steps as it has members."""
    left, source, target = np.arange(len(fp)), [], []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(fp[left] ^ fp[at]) <= max_bits
            found = left[near]
            if len(found):
                source.append(np.full(len(found), at))
                target.append(found)
                queue.extend(found)
                left = left[~near]
    return (np.concatenate(source), np.concatenate(target)) if source else (np.zeros(0, int), np.zeros(0, int))


def fingerprint_links(distinct: DataFrame, max_bits: int, blocks: int) -> DataFrame:
    """Links ``a``, ``b`` (``node`` values) that connect all rows of ``distinct`` (``fp``, ``node``) whose
    fingerprints lie within ``max_bits`` bits. They connect the same rows as all close pairs do, without
    listing those: a bucket of ``n`` rows gives fewer than ``n`` links.

    A bucket over ``BUCKET_ROWS`` is dealt into parts, and each two parts are searched together in a task
    of their own.
    """
    keyed = distinct.select(F.explode(block_keys(F.col("fp"), max_bits, blocks)).alias("key"), "fp", "node")
    parts = F.ceil(F.col("count") / BUCKET_ROWS).cast("int")
    crowded = keyed.groupBy("key").count().where("count > 1").select("key", parts.alias("parts"))
    own = F.pmod(F.xxhash64("fp", F.lit(5)), F.col("parts")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.least(own, other).cast("long") * F.col("parts") + F.greatest(own, other),
    )
    dealt = keyed.join(crowded, "key").select("key", F.explode(pairs).alias("part"), "fp", "node")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key", "part"):
            key, part, fp, node = (table.column(c).to_numpy() for c in ("key", "part", "fp", "node"))
            bounds, fp = runs(key, part), fp.view(np.uint64)
            size = np.diff(bounds)
            two = bounds[:-1][size == 2]
            two = two[np.bitwise_count(fp[two] ^ fp[two + 1]) <= max_bits]
            a, b = [node[two]], [node[two + 1]]
            for start, stop in zip(bounds[:-1][size > 2], bounds[1:][size > 2]):
                source, target = spanning_links(fp[start:stop], max_bits)
                a.append(node[start:stop][source])
                b.append(node[start:stop][target])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    gathered = dealt.repartition("key", "part").sortWithinPartitions("key", "part")
    return gathered.mapInArrow(link, "a long, b long")


def simhash_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4, blocks: int = 6) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id`` per row: the smallest ``doc_id`` that can be reached over
    fingerprints at most ``max_bits`` bits apart, the document itself included.

    ``doc_id`` is a whole number. Texts without words share fingerprint 0 and are linked like any others.
    Equal fingerprints count as one, so any number of exact copies costs no comparison. A row with a null
    id is fingerprinted, and takes the group of its fingerprint; a group without any id has a null one.
    More ``blocks`` make longer keys, hence fewer chance meetings in very large corpora; the result stays
    the same.
    """
    prints = materialize(simhash_fingerprints(docs, shingle), "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("doc_id").cast("long").alias("node"))
    groups = connected_components(fingerprint_links(distinct.where("node is not null"), max_bits, blocks))
    found = distinct.join(groups, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(found, "fp").select("doc_id", "fp", "component_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near copies of every document: four-word shingles, at most four differing bits."""
    groups = simhash_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
