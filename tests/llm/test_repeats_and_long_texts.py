"""Rows that share an id but not their text, very long white space, and models that don't depend on row order."""

import re

import numpy as np
import tiktoken

from riskbook.llm import language_id, line_dedup, token_counts, warc_index


def test_texts_under_one_id_lose_only_their_own_lines(spark):
    line = "a line of more than forty characters that five documents hold"
    rows = [(k, f"own {k}\n{line}") for k in range(1, 7)] + [(1, "a\nb\nc\nd"), (1, f"{line}\nlast")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = line_dedup.without_dropped_lines(docs, line_dedup.line_keep_bitmaps(docs))
    found = sorted((r["doc_id"], r["text"]) for r in left.collect())
    assert found == sorted([(1, "a\nb\nc\nd"), (1, "last"), *((k, f"own {k}") for k in range(1, 6)), (6, f"own 6\n{line}")])


def test_archives_keep_every_payload_of_an_id(spark):
    pages = [(5, "http://a.example.com", "dup"), (5, "http://b.example.com", "own text"), (9, "http://c.example.com", "dup"), (9, "http://c.example.com", "dup")]
    directory = warc_index.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"))
    found = sorted((r["page_id"], r["record_type"], r["refers_to"] or 0, bytes(r["payload"] or b"")) for r in warc_index.read_captures(directory).collect())
    assert found == [(5, "response", 0, b"own text"), (5, "revisit", 9, b""), (9, "response", 0, b"dup"), (9, "response", 0, b"dup")]


def test_long_white_space_gives_the_same_tokens(monkeypatch):
    # A made-up vocabulary: all single bytes and runs of spaces.
    ranks = {bytes([k]): k for k in range(256)} | {b" " * 2**k: 255 + k for k in range(1, 8)}
    encoding = tiktoken.Encoding("t", pat_str=token_counts.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in (" " * 3_000_000, " " * 3_000_000 + "x", "a" + " \n" * 1_500_000 + "b"):
        assert encoding.decode(token_counts.encode_whole(encoding, text)) == text
    monkeypatch.setattr(token_counts, "LONG_SPACE", re.compile(token_counts.LONG_SPACE.pattern.replace("100000", "3")))
    for text in ("a" + " " * 9 + "b", "a  \n\n  b   ", "   ", " 　 　x\t\t\t\ty", "a\x1c\x1c\x1c\x1cb", "1    \n2"):
        assert token_counts.encode_whole(encoding, text) == encoding.encode_ordinary(text)


def test_a_model_does_not_depend_on_how_its_table_is_stored(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "lang")
    one, other = (language_id.fit_language_model(d, epochs=1) for d in (docs, docs.orderBy("text").repartition(7)))
    assert one.languages == other.languages and np.array_equal(one.scores, other.scores)
