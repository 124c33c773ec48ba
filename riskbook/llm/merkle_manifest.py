"""Merkle manifest of a dataset: one root digest, and for every row the proof that it belongs to it.

Each source has a tree over its rows in order of ``doc_id``, and the roots of the sources have a tree of
their own. Rows are cut into aligned blocks. Each block hashes its subtree; then the blocks swap roots like
the lanes of a butterfly network: in round ``r`` the blocks that differ only in digit ``r`` of their position
meet, and each works out their common ancestor for itself. After the last round every block knows all the
siblings above it, so nothing has to be passed back down the tree.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.llm.common import read_table
from riskbook.operators.prefix import running_totals
from riskbook.session import materialize

#: Children of a node.
FANOUT = 16
SIBLINGS = "array<struct<left: string, right: string>>"


def row_digest(columns: list[str | Column]) -> Column:
    """SHA-256 of the columns' values. Each is written with its length, so no two rows read alike."""
    text = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def _positions(rows: DataFrame, group: list[str], order: list[str], carry: list[str]) -> DataFrame:
    """``rows`` with ``position`` (from 0) along ``order`` within ``group``; equal rows get a position each."""
    counted = rows.groupBy(*group, *order, *carry).agg(F.count("*").alias("repeats"))
    placed = running_totals(counted, order + carry, {"n": F.col("repeats")}, partition=group, keys_unique=True)
    places = F.sequence((F.col("cum_n") - F.col("n")).cast("long"), (F.col("cum_n") - 1).cast("long"))
    return placed.select(*group, *order, *carry, F.explode(places).alias("position"))


def _subtree(leaves: list[bytes], levels: int | None) -> list[list[bytes]]:
    """All levels from the leaves up: as many as given, or until one node is left."""
    tree = [leaves]
    while len(tree[-1]) > 1 if levels is None else len(tree) <= levels:
        below = tree[-1]
        tree.append([sha256(b"".join(below[k : k + FANOUT])).hexdigest().encode() for k in range(0, len(below), FANOUT)])
    return tree


def swapped_roots(nodes: DataFrame) -> DataFrame:
    """Root and proof for every node of a forest, by butterfly exchange.

    ``nodes`` has ``tree``, ``position`` (from 0 without gaps), ``size`` (nodes in the tree) and ``digest``. They
    come back with the root of their tree in ``digest`` and their ``siblings`` to the left and right, level by
    level. In each round a node meets at most ``FANOUT - 1`` others. Where the last subtree of a tree is too
    short to have a partner for everyone, its last node stands in.
    """
    state = nodes.withColumn("siblings", F.array().cast(SIBLINGS))
    largest = nodes.agg(F.max("size")).first()[0] or 0
    span = 1
    while span < largest:
        low, high = F.col("position") % span, F.floor(F.col("position") / (span * FANOUT))
        digit = F.floor(F.col("position") / span) % FANOUT
        state = state.withColumns({"low": low, "high": high, "digit": digit})
        serves = F.when(F.col("position") == F.col("size") - 1, F.lit(span - 1).cast("long")).otherwise(F.col("low"))
        sent = state.where(F.col("size") > span).select("tree", "high", "digit", "digest", F.explode(F.sequence("low", serves)).alias("low"))
        met = sent.groupBy("tree", "high", "low").agg(F.sort_array(F.collect_list(F.struct("digit", "digest"))).alias("run"))
        joined = state.join(met, ["tree", "high", "low"], "left")
        text = lambda keep: F.array_join(F.transform(F.filter("run", keep), lambda n: n["digest"]), "")
        around = F.struct(text(lambda n: n["digit"] < F.col("digit")).alias("left"), text(lambda n: n["digit"] > F.col("digit")).alias("right"))
        grown = F.col("run").isNotNull()
        state = materialize(joined.select(
            "tree", "position", "size",
            F.when(grown, F.sha2(text(lambda n: F.lit(True)), 256)).otherwise(F.col("digest")).alias("digest"),
            F.when(grown, F.concat("siblings", F.array(around))).otherwise(F.col("siblings")).alias("siblings"),
        ), "swapped-roots")
        span *= FANOUT
    return state


def merkle_manifest(rows: DataFrame, block_levels: int = 3) -> DataFrame:
    """Root, proof and check of every row.

    ``rows`` has ``doc_id``, ``source``, ``leaf`` (the row's digest as recorded) and ``found`` (its digest as read now).
    Returned are ``doc_id``, ``leaf``, ``subroot`` (of the source), ``root``, ``proof_sha256`` (digest of all siblings
    from the row up to the root, left to right), ``folded_root`` (the root that follows from ``found`` and
    those siblings) and ``verified``, true if both roots agree.

    A null source is a source of its own and comes first; rows without an id come last in their source.
    Repeated rows are leaves of their own. An empty table gives no rows. A block holds
    ``FANOUT ** block_levels`` rows.
    """
    block_rows = FANOUT**block_levels
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree")
    leaves = materialize(rows.select(tree, "doc_id", "leaf", "found"), "leaves")
    sizes = leaves.groupBy("tree").agg(F.count("*").alias("size"))
    placed = _positions(leaves, ["tree"], ["doc_id"], ["leaf", "found"]).join(sizes, "tree")
    placed = materialize(placed.withColumn("block", F.floor(F.col("position") / block_rows)), "placed-leaves")

    def height(size: int) -> int | None:
        return block_levels if size > block_rows else None  # all blocks of a tree with several are equally high

    def block_root(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        size = table.column("size")[0].as_py()
        top = _subtree([leaf.encode() for leaf in table.column("leaf").to_pylist()], height(size))[-1][0]
        return pa.table({"tree": [key[0].as_py()], "position": [key[1].as_py()], "size": [-(-size // block_rows)], "digest": [top.decode()]})

    hashed = placed.select("tree", "block", "position", "size", "leaf").groupBy("tree", "block")
    blocks = swapped_roots(materialize(hashed.applyInArrow(block_root, "tree string, position long, size long, digest string"), "block-roots"))

    subroots = blocks.where("position = 0").select(F.lit("").alias("forest"), F.col("tree").alias("source_tree"), "digest")
    ordered = materialize(_positions(subroots, ["forest"], ["source_tree"], ["digest"]), "subroots")
    whole = ordered.select(F.col("forest").alias("tree"), "position", F.lit(ordered.count()).cast("long").alias("size"), "digest")
    upper = ordered.select("source_tree", "position").join(swapped_roots(whole).select("position", F.col("digest").alias("root"), F.col("siblings").alias("above")), "position")
    proofs = blocks.join(upper.drop("position"), F.col("tree") == F.col("source_tree")).select(
        "tree", F.col("position").alias("block"), F.col("digest").alias("subroot"), "root", F.concat("siblings", "above").alias("siblings")
    )

    def prove(table: pa.Table, known: pa.Table) -> pa.Table:
        table, known = table.sort_by("position"), known.to_pylist()[0]
        above = [(n["left"].encode(), n["right"].encode()) for n in known["siblings"]]
        tree = _subtree([leaf.encode() for leaf in table.column("leaf").to_pylist()], height(table.column("size")[0].as_py()))
        paths = [above]
        for level in reversed(tree[:-1]):
            around = []
            for k in range(len(level)):
                start = k - k % FANOUT
                around.append([(b"".join(level[start:k]), b"".join(level[k + 1 : start + FANOUT])), *paths[k // FANOUT]])
            paths = around
        proofs, folded = [], []
        for found, path in zip(table.column("found").to_pylist(), paths):
            node, proof = found.encode(), sha256()
            for left, right in path:
                proof.update(left + right)
                node = sha256(left + node + right).hexdigest().encode()
            proofs.append(proof.hexdigest())
            folded.append(node.decode())
        n = table.num_rows
        return pa.table({
            "doc_id": table.column("doc_id"), "leaf": table.column("leaf"), "subroot": [known["subroot"]] * n, "root": [known["root"]] * n,
            "proof_sha256": proofs, "folded_root": folded, "verified": [f == known["root"] for f in folded],
        })

    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return placed.groupBy("tree", "block").cogroup(proofs.groupBy("tree", "block")).applyInArrow(prove, schema)


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of all documents, checked against a copy in which every fifth text (by checksum of its id)
    has lost its capital letters."""
    docs = read_table(spark, data_dir, "documents")
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    fields = ["doc_id", "source", "lang", "n_chars"]
    leaf = row_digest([*fields, "text"])
    found = F.when(changed, row_digest([*fields, lowered])).otherwise(leaf)
    return merkle_manifest(docs.select("doc_id", "source", leaf.alias("leaf"), found.alias("found")))
