"""The manifest against a plain recursive one, with trees of every ragged shape."""

from hashlib import sha256

from pyspark.sql import functions as F

from riskbook.llm import merkle_manifest as mm


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """Root, and for each leaf its siblings' digests from the bottom up and its ancestors' runs."""
    paths, level, at = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(level) > 1:
        for path, k in zip(paths, at):
            start = k // 16 * 16
            path.append((level[start:k], level[k + 1 : start + 16]))
        level, at = [digest(*level[k : k + 16]) for k in range(0, len(level), 16)], [k // 16 for k in at]
    return level[0], paths


def plain_manifest(rows):
    """rows: (doc_id, source, leaf, found). Same columns as the library returns."""
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        members = sorted(sources[name], key=lambda r: (r[0] is None, r[0] or 0, r[2], r[3]))
        trees[name] = (members, *plain_tree([m[2] for m in members]))
    root, above = plain_tree([trees[n][1] for n in names])
    out = []
    for name, upper in zip(names, above):
        members, subroot, paths = trees[name]
        for (doc_id, _, leaf, found), path in zip(members, paths):
            node, proof = found, ""
            for left, right in path + upper:
                proof += "".join(left + right)
                node = digest(*left, node, *right)
            out.append((doc_id, leaf, subroot, root, digest(proof), node, node == root))
    return out


def check(spark, rows, **options):
    given = spark.createDataFrame(rows, "doc_id long, source string, leaf string, found string").repartition(5)
    result = [tuple(r) for r in mm.merkle_manifest(given, **options).collect()]
    assert sorted(result, key=str) == sorted(plain_manifest(rows), key=str)
    return result


def test_many_blocks_ragged_trees_and_tampering(spark):
    sizes = {"hot": 16 * 16 * 2 + 37, "even": 256, "one over": 257, "run": 17, "few": 5, "single": 1, None: 3, "é": 2}
    rows = [(k * 3, name, digest(str(name), str(k)), digest(str(name), str(k), "x" * (k % 7 == 0))) for name, n in sizes.items() for k in range(n)]
    result = check(spark, rows, block_levels=1)
    assert {r[6] for r in result} == {True, False}


def test_one_source_one_row_and_repeats(spark):
    assert check(spark, [(1, "a", digest("a"), digest("a"))])[0][3] == digest("a")
    check(spark, [(1, "a", digest("a"), digest("a"))] * 20 + [(None, "a", digest("b"), digest("c"))])


def test_many_sources(spark):
    check(spark, [(k, f"host{k % 300}", digest(str(k)), digest(str(k))) for k in range(700)], block_levels=1)


def test_row_digest_of_odd_documents(docs, empty):
    got = {r[0]: r[1] for r in docs.where("doc_id is not null").select("doc_id", mm.row_digest(["doc_id", "source", "text"])).collect()}
    write = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    for row in docs.where("doc_id is not null").collect():
        assert got[row["doc_id"]] == digest(write(row["doc_id"]), write(row["source"]), write(row["text"]))
    leaf = F.sha2(F.coalesce("text", F.lit("")), 256)
    odd = docs.select("doc_id", "source", leaf.alias("leaf"), leaf.alias("found"), "rank")
    assert mm.merkle_manifest(odd).where("verified").count() == docs.count()
    assert mm.merkle_manifest(empty.select("doc_id", "source", leaf.alias("leaf"), leaf.alias("found"))).count() == 0
