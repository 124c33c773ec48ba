"""Token counts per section of a document, from one encoding of the whole text.

A tokenizer joins characters across section borders, so encoding sections one by one gives other tokens than
the model will see. Here each document is encoded once. The bytes that each token covers are matched with
the sections' spans, and a token that crosses a border counts for the section in which it starts.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.llm.common import pieces, read_table

#: Split pattern that belongs to the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""
#: White space that is long enough to exhaust the splitter's stack if another character follows.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


def load_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a ``.tiktoken`` vocabulary file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def encode_whole(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Tokens of ``text``. Very long white space is cut before its last character, which the split pattern leaves
    to the next word anyway, so the tokens are the same."""
    cuts = [0, *(run.end() - 1 for run in LONG_SPACE.finditer(text) if run.end() < len(text)), len(text)]
    return [token for start, stop in zip(cuts, cuts[1:]) for token in encoding.encode_ordinary(text[start:stop])]


def section_tokens(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Tokens of each section. ``starts`` are the sections' first bytes in order, the first one 0; ``lengths``
    are the tokens' lengths in bytes. A token counts where it starts."""
    begin = np.cumsum(lengths) - lengths
    return np.bincount(np.searchsorted(starts, begin, side="right") - 1, minlength=len(starts))


def count_section_tokens(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``section`` (from 0), ``start_char``, ``end_char`` and ``n_tokens`` for each line of each text.

    A line's span includes its line break. A section's tokens add up to those of the whole text. A null or
    empty text has one empty section without tokens. Repeated rows are each counted.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        length = np.zeros(max(shared.value.values()) + 1, np.int64)
        for token, rank in shared.value.items():
            length[rank] = len(token)
        for batch in pieces(batches, "text"):
            row, section, start, end, tokens = [], [], [], [], []
            for k, text in enumerate(batch.column("text").to_pylist()):
                lines = (text or "").split("\n")
                chars = np.cumsum([0, *(len(line) + 1 for line in lines)])
                sizes = chars if not text or text.isascii() else np.cumsum([0, *(len(line.encode()) + 1 for line in lines)])
                tokens.append(section_tokens(sizes[:-1], length[encode_whole(encoding, text or "")]))
                chars[-1] -= 1
                row.append(np.full(len(lines), k))
                section.append(np.arange(len(lines)))
                start.append(chars[:-1])
                end.append(chars[1:])
            ids = batch.column("doc_id").take(pa.array(np.concatenate(row)))
            yield pa.RecordBatch.from_arrays(
                [ids, *(pa.array(np.concatenate(x).astype(np.int64)) for x in (section, start, end, tokens))],
                ["doc_id", "section", "start_char", "end_char", "n_tokens"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, section long, start_char long, end_char long, n_tokens long")


def document_section_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every line of every document. ``vocabulary`` is a ``.tiktoken`` file; the default is the
    50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    ranks = load_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return count_section_tokens(read_table(spark, data_dir, "documents"), ranks)
