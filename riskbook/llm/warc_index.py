"""WARC archives of web pages with a two-level capture index.

Pages are sorted by their reversed-host URL key (``com,example,www)/path``), so the pages of a site lie
together. Each task writes one archive and, beside it, its part of the index: compressed blocks of sorted
capture lines. The first key of each block and its place make up the sparse directory, a small table. A
lookup filters the directory, searches one block, and reads only the captures it needs by byte range.

Files go to the shared folder through ``pyarrow.fs``, which reaches local and mounted folders, HDFS and
object stores. A repeated task writes files of its own, and only files named in the directory count.
"""

from __future__ import annotations

import base64
import bisect
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.llm.common import pieces, read_table
from riskbook.session import materialize, new_table_path

#: Captures per index block, and blocks that one task reads on average.
BLOCK_CAPTURES, TASK_BLOCKS = 500, 8
DIRECTORY = "first_key string, last_key string, archive string, captures string, at long, size int"
CAPTURES = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    parts = urlsplit(uri)
    return (fs.LocalFileSystem(), parts.path) if parts.scheme in ("", "file") else fs.FileSystem.from_uri(uri)


def url_key(url: Column) -> Column:
    """Sort key of a URL: its host's labels reversed, then port, path and query. What isn't a URL, and a
    null, is its own key."""
    pattern = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)(.*)$"
    host = F.array_join(F.reverse(F.split(F.lower(F.regexp_extract(url, pattern, 1)), r"\.")), ",")
    return F.coalesce(F.when(url.rlike(pattern), F.concat(host, F.lit(")"), F.regexp_extract(url, pattern, 2))).otherwise(url), F.lit(""))


def one_line(value: str | None) -> str:
    return " ".join((value or "").split())


def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One compressed WARC record; a revisit names the capture it repeats instead of the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>"]
    fields += ["WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {one_line(url)}", f"WARC-Payload-Digest: sha1:{digest}"]
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    if refers_to is None:
        body += payload
    else:
        fields += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    fields += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}", "", ""]
    packer = zlib.compressobj(4, wbits=31)
    return packer.compress("\r\n".join(fields).encode() + body + b"\r\n\r\n") + packer.flush()


def parse_record(packed: bytes) -> dict:
    """Fields of one compressed record; the digest and size of a response come from its payload."""
    raw = zlib.decompress(packed, wbits=31)
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(fields[name][len("<urn:page:") : -1]) if name in fields else None
    out = {"page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To")}
    if out["record_type"] == "revisit":
        return out | {"payload_digest": fields["WARC-Payload-Digest"][5:], "payload_bytes": None, "payload": None}
    payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    return out | {"payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(), "payload_bytes": len(payload), "payload": payload}


def repeated_payloads(pages: DataFrame, min_bytes: int) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` of each page whose payload of at least ``min_bytes`` bytes also belongs to
    a page with a larger id (the largest is referred to)."""
    html = F.coalesce("html", F.lit(""))
    small = pages.where(F.octet_length(html) >= min_bytes).select("page_id", F.sha1(html).alias("digest"))
    small = materialize(small, "payload-digests")
    shared = small.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return small.join(shared, "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) and return the block directory.

    A null ``html`` is an empty payload. Rows without a page id are left out, since nothing could refer to
    them. Rows that repeat an id are all written. An empty table gives an empty directory.
    """
    spark = pages.sparkSession
    folder = new_table_path(spark, "archives")
    store, path = open_store(folder)
    store.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        store, path = open_store(folder)
        name = uuid.uuid4().hex
        archive, captures = f"{path}/{name}.warc.gz", f"{path}/{name}.cdx.z"
        lines, place, directory = [], 0, []

        def flush(index: pa.NativeFile) -> None:
            packed = zlib.compress("\n".join(json.dumps(line, ensure_ascii=False) for line in lines).encode())
            directory.append({"first_key": lines[0][0], "last_key": lines[-1][0], "archive": archive, "captures": captures, "at": index.tell(), "size": len(packed)})
            index.write(packed)
            lines.clear()

        with store.open_output_stream(archive, compression=None) as out, store.open_output_stream(captures, compression=None) as index:
            for batch in (part for b in ([first], batches) for part in pieces(iter(b), "html")):
                for row in batch.to_pylist():
                    record = warc_record(row["page_id"], row["url"], row["html"].encode(), row["refers_to"])
                    out.write(record)
                    lines.append([row["key"], row["page_id"], place, len(record)])
                    place += len(record)
                    if len(lines) == BLOCK_CAPTURES:
                        flush(index)
            if lines:
                flush(index)
        yield pa.RecordBatch.from_pylist(directory, schema=pa.schema([("first_key", pa.string()), ("last_key", pa.string()), ("archive", pa.string()), ("captures", pa.string()), ("at", pa.int64()), ("size", pa.int32())]))

    known = pages.where("page_id is not null").select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), url_key(F.col("url")).alias("key"))
    # Written first: Spark then knows its size, and needn't move the pages for the join while it is small.
    repeats = materialize(repeated_payloads(known, min_bytes), "repeated-payloads")
    planned = known.withColumn("digest", F.sha1("html")).join(repeats, ["page_id", "digest"], "left").select("page_id", "url", "html", "key", "refers_to")
    ordered = planned.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    return materialize(ordered.mapInArrow(write, DIRECTORY), "capture-directory")


def blocks_of_urls(directory: DataFrame, urls: DataFrame) -> DataFrame:
    """Rows of the directory whose blocks may hold captures of a ``url`` in ``urls``, each with the ``keys`` to find there.

    Archives follow each other in key order. Their bounds, one pair per writing task, are searched by bisection;
    then each key meets the blocks of its own archive only.
    """
    bounds = directory.groupBy("archive").agg(F.min("first_key").alias("first"), F.max("last_key").alias("last")).collect()
    bounds.sort(key=lambda row: (row["first"], row["last"]))
    names, first, last = ([row[name] for row in bounds] for name in ("archive", "first", "last"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_pylist()
            found = [(names[k], key) for key in keys for k in range(bisect.bisect_left(last, key), bisect.bisect_right(first, key))]
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.string()) for k in (0, 1)], ["archive", "key"])

    sought = urls.select(url_key(F.col("url")).alias("key")).distinct().mapInArrow(place, "archive string, key string")
    met = directory.join(sought, "archive").where("key between first_key and last_key")
    return met.groupBy(directory.columns).agg(F.sort_array(F.collect_list("key")).alias("keys"))


def read_captures(directory: DataFrame, urls: DataFrame | None = None, payloads: bool = True) -> DataFrame:
    """Read captures back over the index: all, or those of the column ``url`` of ``urls``.

    For given URLs only the blocks that may hold them are opened, each is searched by bisection, and only the
    matching records are read. Without URLs a block's records, which lie side by side, come with one read. A
    URL that was never captured gives no row, a repeated one no more rows than once, and a null finds the
    captures without URL. ``payload_bytes`` and ``payload`` of a revisit are null.
    """
    store_of = directory.sparkSession.sparkContext.getCheckpointDir()
    if urls is not None:
        directory = materialize(blocks_of_urls(directory, urls), "sought-blocks")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_store(store_of)
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
        for block in (row for batch in batches for row in batch.to_pylist()):
            with store.open_input_file(block["captures"]) as index:
                lines = [json.loads(x) for x in zlib.decompress(index.read_at(block["size"], block["at"])).decode().split("\n")]
            spans = [(0, len(lines))]
            if "keys" in block:
                spans = [(bisect.bisect_left(lines, [key]), bisect.bisect_left(lines, [key + "\0"])) for key in block["keys"]]
            with store.open_input_file(block["archive"]) as archive:
                for start, stop in spans:
                    if start == stop:
                        continue
                    begin = lines[start][2]
                    span = archive.read_at(lines[stop - 1][2] + lines[stop - 1][3] - begin, begin)
                    rows = []
                    for _, _, at, size in lines[start:stop]:
                        row = parse_record(span[at - begin : at - begin + size])
                        rows.append(row if payloads else row | {"payload": None})
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    # A directory row is small and stands for much work, so the number of tasks follows the blocks.
    tasks = max(1, -(-directory.count() // TASK_BLOCKS))
    return directory.repartition(tasks, "captures", "at").mapInArrow(read, CAPTURES)


def page_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read every capture back over the index, and report what the archives hold.

    The URLs of pages whose id is divisible by 100 are also looked up one by one; ``found_by_url`` tells whether
    that led to the page's capture, and is null for other pages."""
    pages = read_table(spark, data_dir, "pages")
    directory = write_archives(pages)
    held = materialize(read_captures(directory, payloads=False).drop("payload", "url"), "captures")
    found = read_captures(directory, pages.where("page_id % 100 = 0").select("url"), payloads=False)
    found = found.where("page_id % 100 = 0").select("page_id", "payload_digest", F.lit(True).alias("found")).distinct()
    sizes = held.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), "payload_digest", F.col("payload_bytes").alias("full_bytes"))
    joined = held.join(sizes.distinct(), ["refers_to", "payload_digest"], "left").join(found, ["page_id", "payload_digest"], "left")
    found_by_url = F.when(F.col("page_id") % 100 == 0, F.coalesce("found", F.lit(False))).alias("found_by_url")
    return joined.select("page_id", F.coalesce("payload_bytes", "full_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to", found_by_url)
