"""Removal of lines that many documents repeat.

Each long line becomes a 128-bit hash with its document and position. The hashes are range-partitioned
and sorted, then by document from the largest id down and by position, so one pass over the stream sees
the document that keeps a line first and knows when a line has met enough documents. What comes back is
a compressed bitmap of kept lines per document, not text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.llm.common import pieces, read_table, runs, whole_groups
from riskbook.session import materialize

LINES = "h1 long, h2 long, doc_id long, text_hash long, line int, n_lines int"


def long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per line of at least ``min_chars`` characters: its hash (``h1``, ``h2``), ``doc_id``,
    ``text_hash``, ``line`` (from 0) and the document's number of lines. ASCII white space at a line's ends and the case
    of A-Z don't count."""

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            digests, doc, texts, line, total = [], [], [], [], []
            for doc_id, text_hash, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text_hash", "text"))):
                lines = text.encode().lower().split(b"\n")
                for k, key in enumerate(lines):
                    key = key.strip()
                    if len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars):
                        digests.append(xxhash.xxh3_128_digest(key))
                        doc.append(doc_id)
                        texts.append(text_hash)
                        line.append(k)
                        total.append(len(lines))
            h = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            columns = [pa.array(h[:, 0]), pa.array(h[:, 1]), pa.array(doc, pa.int64()), pa.array(texts, pa.int64()), pa.array(line, pa.int32()), pa.array(total, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["h1", "h2", "doc_id", "text_hash", "line", "n_lines"])

    known = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    return known.mapInArrow(hash_lines, LINES)


def _judged(table: pa.Table, min_docs: int, opens: bool, ends: bool) -> pa.RecordBatch:
    h1, h2, doc = (table.column(c).to_numpy() for c in ("h1", "h2", "doc_id"))
    bounds = runs(h1, h2)
    first, size = bounds[:-1], np.diff(bounds)
    another = np.r_[True, doc[1:] != doc[:-1]]
    another[first] = True
    common = np.add.reduceat(another.astype(np.int64), first) >= min_docs
    undecided = np.zeros(len(first), bool)
    undecided[0] |= opens
    undecided[-1] |= ends
    dropped = np.repeat(common, size) & (doc != np.repeat(doc[first], size))
    undecided = np.repeat(undecided, size)
    found = table.append_column("undecided", pa.array(undecided)).filter(pa.array(undecided | dropped))
    return found.combine_chunks().to_batches()[0] if found.num_rows else None


def dropped_lines(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``line`` and ``n_lines`` of every line to drop.

    The first and last hash of a range may reach into the next one. Their lines come back undecided and
    are settled by counts over all ranges; that is all that a very common line costs.
    """

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, opens = None, True
        for table in whole_groups(batches, "h1", "h2"):
            if held is not None:
                if (found := _judged(held, min_docs, opens, False)) is not None:
                    yield found
                opens = False
            held = table
        if held is not None and (found := _judged(held, min_docs, opens, True)) is not None:
            yield found

    order = ["h1", "h2", F.desc("doc_id"), "line"]
    ordered = long_lines(docs, min_chars).repartitionByRange(*order).sortWithinPartitions(*order)
    found = materialize(ordered.mapInArrow(stream, f"{LINES}, undecided boolean"), "dropped-lines")
    open_ = found.where("undecided")
    common = open_.select("h1", "h2", "doc_id").distinct().groupBy("h1", "h2").agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper"))
    settled = open_.join(common.where(F.col("docs") >= min_docs), ["h1", "h2"]).where("doc_id <> keeper")
    columns = ["doc_id", "text_hash", "line", "n_lines"]
    return found.where("not undecided").select(*columns).unionByName(settled.select(*columns))


def line_keep_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``keep`` (a compressed bitmap, one bit per line) of each document that loses lines.

    A line of at least ``min_chars`` characters found in at least ``min_docs`` documents stays only in the
    document with the largest ``doc_id``, where each of its repeats stays too. Rows with a null id or text
    lose nothing. Rows that repeat an id count as one document, and each text of theirs has a bitmap of its own.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "doc_id", "text_hash"):
            doc, texts, line, total = (table.column(c).to_numpy() for c in ("doc_id", "text_hash", "line", "n_lines"))
            bounds = runs(doc, texts)
            maps = []
            for start, stop in zip(bounds[:-1], bounds[1:]):
                keep = np.ones(total[start:stop].max(), bool)
                keep[line[start:stop]] = False
                maps.append(zlib.compress(np.packbits(keep).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(doc[bounds[:-1]]), pa.array(texts[bounds[:-1]]), pa.array(maps, pa.binary())], ["doc_id", "text_hash", "keep"])

    dropped = dropped_lines(docs, min_chars, min_docs)
    keys = ["doc_id", "text_hash"]
    return dropped.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(pack, "doc_id long, text_hash long, keep binary")


def without_dropped_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``doc_id``, ``n_lines`` (before), ``n_dropped`` and ``text`` without the lines that ``bitmaps``
    doesn't keep. A null or empty text is one empty line."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            total, dropped, texts = [], [], []
            for text, keep in zip(batch.column("text").to_pylist(), batch.column("keep").to_pylist()):
                lines = text.split("\n")
                total.append(len(lines))
                if keep:
                    flags = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=len(lines))
                    lines = [line for line, kept in zip(lines, flags) if kept]
                    text = "\n".join(lines)
                dropped.append(total[-1] - len(lines))
                texts.append(text)
            columns = [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(dropped, pa.int64()), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_lines", "n_dropped", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.coalesce("text", F.lit("")).alias("text"))
    joined = texts.join(bitmaps, ["doc_id", "text_hash"], "left")
    return joined.select("doc_id", "text", "keep").mapInArrow(apply, f"doc_id {kind}, n_lines long, n_dropped long, text string")


def line_deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of lines, how many it loses to other documents, and a checksum of the rest."""
    docs = read_table(spark, data_dir, "documents")
    left = without_dropped_lines(docs, line_keep_bitmaps(docs))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
