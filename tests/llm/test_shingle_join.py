"""Groups by shared shingles against comparing every two documents."""

import numpy as np

from riskbook.llm import shingle_join as sj


def plain_groups(rows, shingle, percent):
    """Component of every id, by comparing all pairs of texts."""
    sets = []
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        grams = {tuple(words[k : k + shingle]) for k in range(len(words) - shingle + 1)} or ({tuple(words)} if words else set())
        sets.append((doc_id, grams))
    group = {doc_id: doc_id for doc_id, _ in sets}

    def top(k):
        while group[k] != k:
            k = group[k]
        return k

    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((top(a), top(b)))
                group[high] = low
    return [(doc_id, len(grams), top(doc_id)) for doc_id, grams in sets]


def corpus(seed, families, copies):
    """Families of edited copies, with passages that many documents share and texts of a few words."""
    rng = np.random.default_rng(seed)
    word = lambda n: [f"w{k}" for k in rng.integers(0, 5000, n)]
    passage, texts = word(60), []
    for _ in range(families):
        base = word(int(rng.integers(3, 150)))
        for _ in range(int(rng.integers(1, copies))):
            text = list(base)
            for at in rng.integers(0, len(text), int(rng.integers(0, 4))):
                text[at] = word(1)[0]
            texts.append(" ".join(text + (passage if rng.random() < 0.3 else [])))
    return [(int(k), t) for k, t in enumerate(rng.permutation(texts))]


def found(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    return sorted(tuple(r) for r in sj.shingle_groups(docs, **options).collect())


def test_same_groups_as_all_pairs(spark):
    rows = corpus(1, 60, 12) + [(9000, "a b"), (9001, "A  b"), (9002, "a"), (9003, None), (9004, " \n")]
    for shingle, percent in ((3, 90), (5, 80)):
        assert found(spark, rows, shingle=shingle, percent=percent) == sorted(plain_groups(rows, shingle, percent))


def test_large_families_meet_in_parts_and_by_shingle(spark, monkeypatch):
    monkeypatch.setattr(sj, "PART_ROWS", 8)
    monkeypatch.setattr(sj, "FAMILY_PARTS", 2)
    rows = corpus(2, 12, 50)
    assert found(spark, rows, shingle=3, percent=90) == sorted(plain_groups(rows, 3, 90))


def test_common_passages_do_not_multiply_the_documents_to_compare(spark, monkeypatch):
    monkeypatch.setattr(sj, "PART_ROWS", 8)
    written, write = {}, sj.materialize

    def noted(df, name):
        written[name] = write(df, name)
        return written[name]

    monkeypatch.setattr(sj, "materialize", noted)
    rng = np.random.default_rng(4)
    passages = [" ".join(f"w{k}" for k in rng.integers(0, 5000, 40)) for _ in range(12)]
    rows = [(k, " ".join(passages[i] for i in rng.permutation(12)[:4])) for k in range(100)]
    rows += [(k + 100, text + " end") for k, text in rows[:10]]
    assert found(spark, rows, shingle=3, percent=90) == sorted(plain_groups(rows, 3, 90))
    assert written["dealt-documents"].count() <= len(rows)


def test_similar_sets_agree_in_a_subset(spark):
    rng, rows = np.random.default_rng(5), []
    for pair in range(200):
        size = int(rng.integers(10, 400))
        union = rng.integers(-(2**63), 2**63 - 1, size)
        only = rng.permutation(size)[: size // 10]
        cut = int(rng.integers(0, len(only) + 1))
        for side, without in enumerate((only[:cut], only[cut:])):
            tokens = np.delete(union, without)
            rows.append((pair, 2 * pair + side, len(tokens), tokens.tolist()))
    keys = sj.shared_subsets(spark.createDataFrame(rows, "component long, node long, size long, tokens array<long>"), 90)
    assert keys.groupBy("component", "key").count().where("count > 1").select("component").distinct().count() == 200


def test_longer_prefixes_ask_for_more_matches():
    rng = np.random.default_rng(3)
    lone = np.sort(rng.integers(1, 3, 200))
    crowded = np.sort(rng.integers(1, 3000, 200))
    assert sj.matches_to_ask(lone, 20, 180) <= sj.matches_to_ask(crowded, 20, 180) <= sj.MOST_MATCHES
    assert sj.matches_to_ask(np.array([2]), 0, 1) == 1
    assert sj.matches_to_ask(np.full(100, 5000), 10, 90) == sj.MOST_MATCHES


def test_odd_documents(spark, docs, empty):
    rows = [(r["doc_id"], r["text"]) for r in docs.collect() if r["doc_id"] is not None]
    got = {tuple(r) for r in sj.shingle_groups(docs, 3, 90).collect()}
    assert got == {*plain_groups(rows, 3, 90), (None, 1, None)}
    assert sj.shingle_groups(empty).count() == 0
    text = " ".join(f"w{k}" for k in range(30))
    repeated = [(5, text), (5, "another text entirely here"), (3, "Another text entirely here"), (9, text), (9, text), (None, text)]
    groups = {(r["doc_id"], r["component_id"]) for r in sj.shingle_groups(spark.createDataFrame(repeated, "doc_id long, text string"), 3, 90).collect()}
    assert groups == {(5, 3), (3, 3), (9, 3), (None, 3)}
