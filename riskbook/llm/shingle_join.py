"""Jaccard join of documents on word shingles, with adaptive multi-match prefixes.

Shingles have one global order, rare ones first. Two sets whose intersection has at least ``t`` members share
at least ``l`` of them among the first ``size - t + l`` of each, for any ``l``. A longer prefix thus asks for more
matches before a pair is verified. Each document takes the ``l`` with the least estimated cost, from how
many documents hold the shingles of its prefix; a pair needs the smaller ``l`` of the two.

Only shingles from a fixed part of the hash range are counted over the corpus. They come first in the order,
which may be any as long as all documents share it. Most documents have enough shingles of their own among
them to fill the prefix, and can't link with anything; the others are the only ones looked at further.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.llm.common import pieces, read_table, runs, sums, whole_groups
from riskbook.llm.components import connected_components
from riskbook.session import materialize

#: Shingles whose hash ends in a number below COUNTED, modulo COUNTED_OF, are counted over the corpus.
COUNTED, COUNTED_OF = 3, 16
#: Most matches that a prefix may be lengthened to ask for.
MOST_MATCHES = 8
#: Rows of ids that are sent to every task (some 50 MB) rather than texts being shuffled to meet them.
FEW_ROWS = 2_000_000
#: Documents that one task compares at most two such parts of.
PART_ROWS = 1024
#: Families up to so many parts are compared as a whole, larger ones by shingle.
FAMILY_PARTS = 16


def shingle_set(text: str | None, shingle: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles; A-Z is lowered and words are split at ASCII white space."""
    words = text.encode().lower().split() if text else []
    if len(words) < shingle:
        found = {b" ".join(words)} if words else set()
    else:
        found = {b" ".join(s) for s in zip(*(words[k:] for k in range(shingle)))}
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    hashes.sort()
    return hashes


def _counted(hashes: np.ndarray) -> np.ndarray:
    return hashes % np.uint64(COUNTED_OF) < COUNTED


def _slack(size: int, percent: int) -> int:
    """Members that a set of ``size`` can lack in a partner's: ``size`` less the smallest intersection."""
    return size - -(-percent * size // 100)


def _digest(hashes: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(hashes.tobytes())


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)])
    flat = np.concatenate(values) if values else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.view(np.int64)))


def few_or_all(ids: DataFrame) -> DataFrame:
    """A written table of ids, to be broadcast if it's counted as small; otherwise Spark chooses the join."""
    return F.broadcast(ids) if ids.count() <= FEW_ROWS else ids


def shingle_digests(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``digest`` (of the whole set; null if it's empty) and the ``counted`` hashes."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            sets = [shingle_set(text, shingle) for text in batch.column("text").to_pylist()]
            digests = pa.array([_digest(s) if len(s) else None for s in sets], pa.binary())
            columns = [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), digests, _lists([s[_counted(s)] for s in sets])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "counted"])

    return docs.select("doc_id", "text").mapInArrow(hash_texts, "doc_id long, n_shingles long, digest binary, counted array<long>")


def matches_to_ask(held: np.ndarray, slack: int, needed: int) -> int:
    """The number of shared prefix shingles to ask for. ``held`` says for each shingle, in the global order,
    how many documents hold it.

    A prefix for ``l`` matches reads the documents of all its shingles, and each candidate takes up ``l`` of
    these, so at most the ``l``-th part remains to be verified against ``needed`` shingles.
    """
    reads = np.cumsum(np.where(held > 1, held, 0))
    ask = np.arange(1, min(MOST_MATCHES, needed) + 1)
    read = reads[np.minimum(slack + ask, len(held)) - 1]
    return int(ask[np.argmin(read * (1 + needed / ask))])


def candidate_prefixes(docs: DataFrame, digests: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The documents that may have partners, one for each distinct set: ``node`` (its smallest ``doc_id``),
    ``size``, ``ask`` (matches), and in the global order its ``tokens`` that others hold too, of which ``short`` lie in
    the prefix for one match and ``long`` in that for ``ask``."""
    sets = digests.where("digest is not null and doc_id is not null")
    nodes = sets.groupBy("digest").agg(F.min("doc_id").alias("node"))
    first = sets.join(nodes.withColumnRenamed("node", "doc_id"), ["digest", "doc_id"], "left_semi").dropDuplicates(["digest", "doc_id"])
    distinct = materialize(first.withColumnRenamed("doc_id", "node"), "distinct-sets")
    each = distinct.select("node", F.explode("counted").alias("token"))
    held = materialize(each.groupBy("token").agg(F.count("*").cast("int").alias("held")).where("held > 1"), "shared-shingles")
    shared = each.join(held, "token").groupBy("node").agg(F.collect_list(F.struct("token", "held")).alias("shared"))
    sizes = distinct.select("node", "digest", "n_shingles", F.size("counted").alias("n_counted"))
    own = F.col("n_counted") - F.coalesce(F.size("shared"), F.lit(0))
    slack = F.expr(f"n_shingles - ({percent} * n_shingles + 99) div 100")
    open_ = sizes.join(shared, "node", "left").where(own <= slack)
    open_ = materialize(open_.select(F.col("node").alias("doc_id"), "digest", "shared.token", "shared.held"), "open-sets")

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            out = {name: [] for name in ("node", "size", "ask", "short", "long")}
            tokens = []
            for row in batch.to_pylist():
                found = shingle_set(row["text"], shingle)
                if _digest(found) != row["digest"]:
                    continue  # another text under the same id
                count = np.where(_counted(found), 1, 2)  # those not counted may be shared
                if row["token"]:
                    shared = np.array(row["token"], np.int64).view(np.uint64)
                    place = np.minimum(np.searchsorted(found, shared), len(found) - 1)
                    own = found[place] == shared  # an id that repeats brings shingles of its other texts
                    count[place[own]] = np.array(row["held"])[own]
                by = np.lexsort((found, count, ~_counted(found)))
                found, count = found[by], count[by]
                slack = _slack(len(found), percent)
                ask = matches_to_ask(count, slack, len(found) - slack)
                others = count > 1
                out["node"].append(row["doc_id"])
                out["size"].append(len(found))
                out["ask"].append(ask)
                out["short"].append(int(others[: slack + 1].sum()))
                out["long"].append(int(others[: slack + ask].sum()))
                tokens.append(found[others])
            yield pa.RecordBatch.from_arrays([*(pa.array(v, pa.int64()) for v in out.values()), _lists(tokens)], [*out, "tokens"])

    texts = docs.join(few_or_all(open_.select("doc_id")), "doc_id", "left_semi").join(open_, "doc_id").select("doc_id", "text", "digest", "token", "held")
    return texts.mapInArrow(order, "node long, size long, ask long, short long, long long, tokens array<long>")


def _links(node: np.ndarray, size: np.ndarray, ask: np.ndarray, long: np.ndarray, tokens: np.ndarray, at: np.ndarray, percent: int) -> tuple[list, list]:
    """Links that connect all documents of a bucket that are linked directly or over others.

    A document that was reached leaves the search, so a dense group costs no more than one pass each.
    """
    used, tokens = np.unique(tokens, return_inverse=True)
    lengths = np.diff(at)
    prefix = np.arange(len(tokens)) - np.repeat(at[:-1], lengths) < np.repeat(long, lengths)
    heads, head_at = tokens[prefix], np.r_[0, np.cumsum(long)]
    left = np.ones(len(node), bool)
    a, b, mark = [], [], np.zeros(len(used), np.int64)
    for start in range(len(node)):
        if not left[start]:
            continue
        left[start], queue = False, [start]
        while queue and left.any():
            k = queue.pop()
            mark[heads[head_at[k] : head_at[k + 1]]] = 1
            near = left & (sums(mark[heads], head_at) >= np.minimum(ask, ask[k]))
            near &= (100 * size >= percent * size[k]) & (100 * size[k] >= percent * size)
            mark[heads[head_at[k] : head_at[k + 1]]] = 0
            if not near.any():
                continue
            mark[tokens[at[k] : at[k + 1]]] = 1
            both = sums(mark[tokens], at)
            mark[tokens[at[k] : at[k + 1]]] = 0
            linked = np.flatnonzero(near & (100 * both >= percent * (size[k] + size - both)))
            a += [node[k]] * len(linked)
            b += node[linked].tolist()
            left[linked] = False
            queue += linked.tolist()
    return a, b


def size_classes(largest: int, percent: int) -> np.ndarray:
    """Least size of each class of set sizes, to two classes beyond ``largest``. Similar sets are in one class or in two
    side by side."""
    bounds = [1]
    while len(bounds) < 3 or bounds[-3] <= largest:
        bounds.append(100 * bounds[-1] // percent + 1)
    return np.array(bounds)


def shared_subsets(rows: DataFrame, percent: int) -> DataFrame:
    """``component``, ``node`` and ``key`` for ``rows`` with ``size`` and ``tokens``, where similar sets have a key in common.

    The sizes of two sets limit how many members only one of them has. If all members are dealt by hash into one more
    subset than that, the two sets agree in one subset at least. A key stands for a whole subset, so it is far rarer
    than a single shingle.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            component, node, size = (batch.column(c).to_numpy() for c in ("component", "node", "size"))
            tokens, lengths = batch.column("tokens").flatten().to_numpy().view(np.uint64), batch.column("tokens").value_lengths().to_numpy()
            bounds = size_classes(int(size.max()), percent)
            own = np.searchsorted(bounds, size, side="right") - 1
            for level in (own, own + 1):  # to meet smaller partners, and larger ones
                subsets = 2 * (bounds[level + 1] - 1) * (100 - percent) // (100 + percent) + 1
                first = np.cumsum(subsets) - subsets
                of = np.repeat(np.arange(len(node)), subsets)
                key = (level[of] << 32 | np.arange(len(of)) - first[of]).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                place = (tokens >> np.uint64(8)) % np.repeat(subsets, lengths).astype(np.uint64)
                np.add.at(key, np.repeat(first, lengths) + place.astype(np.int64), tokens)
                yield pa.RecordBatch.from_arrays([pa.array(component[of]), pa.array(node[of]), pa.array(key.view(np.int64))], ["component", "node", "key"])

    return rows.select("component", "node", "size", "tokens").mapInArrow(deal, "component long, node long, key long")


def families(prefixes: DataFrame, keys: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of documents that may be similar, directly or over others.

    Documents whose prefixes share shingles (``keys``) are a family. Common passages chain unlike documents into ever
    larger ones, so those beyond ``PART_ROWS`` documents are split into families that share whole subsets."""
    first = keys.groupBy("token").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1")
    stars = keys.join(first, "token").select(F.col("node").alias("a"), F.col("first").alias("b"))
    family = materialize(connected_components(stars), "families")
    large = family.groupBy("component").count().where(F.col("count") > PART_ROWS).select("component")
    chained = materialize(family.join(large, "component", "left_semi"), "chained-families")
    if chained.isEmpty():
        return family
    subsets = materialize(shared_subsets(prefixes.join(few_or_all(chained), "node"), percent), "shared-subsets")
    first = subsets.groupBy("component", "key").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1")
    stars = subsets.join(first, ["component", "key"]).select(F.col("node").alias("a"), F.col("first").alias("b"))
    closer = connected_components(stars).select("node", "component")
    return materialize(family.join(large, "component", "left_anti").select("node", "component").unionByName(closer), "families")


def shingle_links(prefixes: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between documents of ``prefixes`` that connect the same ones as all similar pairs do.

    Documents are compared within their family, and most families fit one task. Larger ones are dealt into parts,
    and each two parts meet in a task of their own. Families of more than ``FAMILY_PARTS`` parts meet by shingle of
    the prefix instead, and crowded shingles are dealt likewise.
    """
    keys = prefixes.select("node", F.explode(F.slice("tokens", F.lit(1), F.col("short").cast("int"))).alias("token"))
    keys = materialize(keys, "prefix-shingles")
    family = families(prefixes, keys, percent)
    large = family.groupBy("component").count().where(F.col("count") > PART_ROWS * FAMILY_PARTS).select("component")
    whole = family.join(large, "component", "left_anti").select("node", F.lit(0).alias("kind"), F.col("component").alias("key"))
    split = keys.join(family.join(large, "component", "left_semi"), "node").select("node", F.lit(1).alias("kind"), F.col("token").alias("key"))
    rows = materialize(whole.unionByName(split), "shingle-buckets")

    parts = rows.groupBy("kind", "key").count().where("count > 1").select("kind", "key", F.ceil(F.col("count") / PART_ROWS).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda o: F.least(own, o).cast("long") * F.col("parts") + F.greatest(own, o))
    dealt = rows.join(parts, ["kind", "key"]).select("node", F.xxhash64("kind", "key").alias("bucket"), F.explode(pairs).alias("part"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket", "part"):
            columns = [table.column(c).to_numpy() for c in ("bucket", "part", "node", "size", "ask", "long")]
            lists = table.column("tokens").combine_chunks()
            tokens, ends = lists.flatten().to_numpy(), np.r_[0, np.cumsum(lists.value_lengths().to_numpy())].astype(np.int64)
            bounds, a, b = runs(*columns[:2]), [], []
            for start, stop in zip(bounds[:-1], bounds[1:]):
                at = ends[start : stop + 1]
                found = _links(*(c[start:stop] for c in columns[2:]), tokens[at[0] : at[-1]], at - at[0], percent)
                a += found[0]
                b += found[1]
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    gathered = prefixes.join(few_or_all(materialize(dealt, "dealt-documents")), "node").select("bucket", "part", "node", "size", "ask", "long", "tokens")
    return gathered.repartition("bucket", "part").sortWithinPartitions("bucket", "part").mapInArrow(link, "a long, b long")


def shingle_groups(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` (distinct ones) and ``component_id`` per row: the smallest ``doc_id`` that can be
    reached over pairs whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    A text with fewer words than a shingle has its whole sequence as one; null and blank texts have none
    and link with nothing. Texts with equal sets count as one, so exact copies cost no comparison. ``doc_id`` is a
    whole number; rows that repeat one are one document, with the links of all their texts. Rows without an id take
    the group of an equal set, or have none.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    digests = materialize(shingle_digests(docs, shingle), "shingle-digests")
    prefixes = materialize(candidate_prefixes(docs, digests, shingle, percent), "candidate-prefixes")
    sets = digests.select("doc_id", "digest").where("digest is not null")
    nodes = sets.groupBy("digest").agg(F.min("doc_id").alias("node"))
    copies = sets.where("doc_id is not null").join(nodes, "digest").where("doc_id <> node").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    groups = materialize(connected_components(shingle_links(prefixes, percent).unionByName(copies)), "shingle-groups")
    known = digests.where("doc_id is not null").select("doc_id", "n_shingles", F.col("doc_id").alias("node"))
    unknown = digests.where("doc_id is null").join(nodes, "digest", "left").select("doc_id", "n_shingles", "node")
    joined = known.unionByName(unknown).join(groups, "node", "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document over pairs that share nine tenths of their three-word shingles."""
    return shingle_groups(read_table(spark, data_dir, "documents"), shingle=3, percent=90)
