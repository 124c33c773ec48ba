"""Raw CSV files of applicants, held as one text each, read into records.

Files come from many senders: columns in any order, some missing, some unknown, quoted or not, LF or CRLF,
with or without a byte-order mark. Only cutting a text into cells runs in Python (its ``csv`` reader); names,
types and everything after are column expressions.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskbook.schema import APPLICANT_COLUMNS, NUMERIC_INPUTS, TEXT_INPUTS

#: Records passed on at a time.
BATCH_RECORDS = 10_000
RECORDS = pa.schema([("file_id", pa.int64()), ("row_no", pa.int64()), ("n_columns", pa.int32()), ("cells", pa.list_(pa.string())), ("readable", pa.bool_())])
NUMBER = r"\A-?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def _file_records(file_id: int, content: str) -> Iterator[tuple]:
    """Records of one file; readable ones hold the applicant columns in their usual order."""
    csv.field_size_limit(sys.maxsize)
    records = (cells for cells in csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline="")) if cells)
    header = next(records, [])
    places = [header.index(name) if name in header else None for name in APPLICANT_COLUMNS]
    for row_no, cells in enumerate(records, 1):
        readable = len(cells) == len(header)
        yield file_id, row_no, len(header), [None if at is None else cells[at] for at in places] if readable else cells, readable


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for batch in batches:
        for file_id, content in zip(batch.column("file_id"), batch.column("content")):
            for record in _file_records(file_id.as_py(), content.as_py() or ""):
                held.append(record)
                if len(held) == BATCH_RECORDS:
                    yield pa.record_batch([pa.array(values, field.type) for values, field in zip(zip(*held), RECORDS)], schema=RECORDS)
                    held = []
    if held:
        yield pa.record_batch([pa.array(values, field.type) for values, field in zip(zip(*held), RECORDS)], schema=RECORDS)


def file_records(files: DataFrame) -> DataFrame:
    """One row per record of ``files`` (``file_id``, ``content``) after the header: ``row_no`` from 1, blank lines
    not counted, ``n_columns`` of the header, ``cells`` and ``readable``, which is false for records with more or
    fewer cells than the header. A null content has no records."""
    schema = "file_id bigint, row_no bigint, n_columns int, cells array<string>, readable boolean"
    return files.select("file_id", "content").mapInArrow(_read_files, schema)


def applicants(records: DataFrame) -> DataFrame:
    """The readable records with their 16 applicant columns. Empty cells are null; so are number cells that hold
    anything but a plain decimal number."""

    def cell(name: str) -> Column:
        return F.nullif(F.get("cells", F.lit(APPLICANT_COLUMNS.index(name))), F.lit(""))

    numbers = [F.when(cell(name).rlike(NUMBER), cell(name)).try_cast("double").alias(name) for name in NUMERIC_INPUTS]
    return records.where("readable").select("file_id", "row_no", *numbers, *[cell(name).alias(name) for name in TEXT_INPUTS])


def unreadable_records(records: DataFrame) -> DataFrame:
    return records.where("not readable").select("file_id", "row_no", "n_columns", "cells")
