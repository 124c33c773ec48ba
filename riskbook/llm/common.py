"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Text bytes that one vectorised step works on at a time.
PIECE_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def learnable(doc_id: Column) -> Column:
    """True for the documents a model may learn from; the other quarter is held out."""
    return F.crc32(doc_id.cast("string")) % 4 != 2


def bounded_sample(df: DataFrame, key: str, rows: int, seed: int = 11) -> DataFrame:
    """At most ``rows`` rows, spread over the whole table by a hash of ``key``.

    Only the key is read to find the hash below which the sample lies; ``rows`` is small enough for
    one task. Tables with no more rows come back whole.
    """
    rank = F.xxhash64(F.col(key), F.lit(seed))
    edge = df.select(rank.alias("h")).orderBy("h").limit(rows).agg(F.max("h")).first()[0]
    return df.where(rank <= F.lit(edge)).limit(rows) if edge is not None else df.limit(0)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the bounds of its rows in them; a null is empty."""
    _, bounds, data = column.buffers()
    size = np.int64 if pa.types.is_large_string(column.type) else np.int32
    at = np.frombuffer(bounds, size)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[at[0] : at[-1]], at - at[0]


def pieces(batches: Iterator[pa.RecordBatch], text: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of text, or a single longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = text_bytes(batch.column(text))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(at, at[start] + limit, side="right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each row's bounds; empty rows give 0."""
    out = np.zeros(len(at) - 1, values.dtype)
    full = np.flatnonzero(at[1:] > at[:-1])
    if len(full):
        out[full] = np.add.reduceat(values, at[full])
    return out


def runs(*keys: np.ndarray) -> np.ndarray:
    """Bounds of the runs of equal neighbours in sorted key columns."""
    new = np.zeros(len(keys[0]), bool)
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(np.r_[True, new[1:], True]) if len(new) else np.zeros(1, np.int64)


def whole_groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """Rows sorted by ``keys`` in tables that never part rows of one key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(key).to_numpy(zero_copy_only=False) for key in keys]
        last = int(runs(*columns)[-2])
        if last or (held and any(held[-1].column(k)[-1] != batch.column(k)[0] for k in keys)):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)
