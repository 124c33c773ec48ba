"""Ranked search against scoring every document for every item."""

import re
from collections import Counter
from math import floor, log

import numpy as np
from pyspark.sql import functions as F

from riskbook.llm import lexical_search as ls

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_search(docs, items, k):
    counts = [(i, Counter(plain_terms(t))) for i, t in docs]
    sizes = [sum(c.values()) for _, c in counts]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(plain_terms(text))
    out = []
    for item, query in asked.items():
        weight = {t: floor(1000 * log((2 * n + 2) / (2 * sum(t in c for _, c in counts) + 1))) for t in query}
        best = {}
        for (doc, c), size in zip(counts, sizes):
            m = 100 - 50 + (50 * size * n) // total if total else 0
            score = sum(w * ((1000000000 * c[t]) // (1000 * c[t] + 20 * m)) for t, w in weight.items() if t in c)
            if score and doc is not None:
                best[doc] = max(score, best.get(doc, 0))
        ranked = sorted(best.items(), key=lambda d: (-d[1], d[0]))[:k]
        out += [(item, r, doc, score) for r, (doc, score) in enumerate(ranked, 1)]
    return sorted(out, key=str)


def found(spark, docs, items, k):
    docs = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    return sorted((tuple(r) for r in ls.ranked_search(docs, spark.createDataFrame(items, "item_id long, text string"), k).collect()), key=str)


def test_same_as_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(ls, "QUERY_BATCH", 7)
    rng = np.random.default_rng(4)
    vocabulary = np.array([f"w{k}" for k in range(400)] + ["Été", "ÉTÉ", "日本", "A1-b"])
    draw = lambda n: " ".join(vocabulary[np.minimum(rng.zipf(1.3, n) - 1, len(vocabulary) - 1)])
    docs = [(k, draw(int(rng.integers(1, 80)))) for k in range(600)]
    docs += [(1000 + k, docs[5][1]) for k in range(40)]  # copies that tie
    docs += [(2000, "w9 " * 5000), (2001, None), (2002, " .,; "), (5, "w1 w2"), (None, draw(30))]
    items = [(k, draw(12)) for k in range(18)] + [(18, docs[5][1]), (19, None), (20, "unheard"), (3, "w30 w31"), (21, "w9"), (None, "w8 w9")]
    assert found(spark, docs, items, 10) == plain_search(docs, items, 10)


def test_odd_documents_and_empty_tables(spark, docs, empty):
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    items = [(1, "the LONG line; Été 日本語"), (2, "")]
    assert found(spark, rows, items, 50) == plain_search(rows, items, 50)
    asked = spark.createDataFrame(items, "item_id long, text string")
    assert ls.ranked_search(empty, asked).count() == 0
    assert ls.ranked_search(docs, asked.limit(0)).count() == 0


def test_bounds_hold_where_terms_share_coordinates(spark):
    words = [f"t{k}" for k in range(3000)]
    texts = [(k, " ".join(words[k * 7 : k * 7 + 600] * (1 + k % 3))) for k in range(300)]
    queries = [ls.terms(" ".join(words[k * 50 : k * 50 + 20])) for k in range(40)]
    sketches = ls.max_sketches(spark.createDataFrame(texts, "doc_id long, text string")).orderBy("doc_id").toPandas()
    batch = ls._Batch(queries, {t.encode(): 80 for t in words}, len(texts), int(sketches["length"].sum()))
    bounds = batch.bounds(sketches["length"].to_numpy(), list(sketches["slots"]), list(sketches["tops"]))
    exact = np.array([[batch.score(c := Counter(ls.terms(t)), ls.length_factor(sum(c.values()), batch.documents, batch.total), q) for q in range(40)] for _, t in texts])
    assert (bounds >= exact).all() and (bounds == exact).mean() > 0.5
