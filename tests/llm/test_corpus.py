"""Operators that compare or arrange whole corpora, against brute force and exact round trips."""

import base64
import hashlib

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from riskbook.llm import components, decontamination, mixing, sharding, simhash, warc_index


def test_components_of_chains_and_hubs(spark):
    edges = [(k, k + 1) for k in range(100, 140)] + [(500, k) for k in range(501, 560)] + [(7, 7), (None, 3), (9, 8), (8, 9)]
    found = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{k: 100 for k in range(100, 141)}, **{k: 500 for k in range(500, 560)}, 8: 8, 9: 8}


def test_close_fingerprints_are_linked_in_small_and_crowded_buckets(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 16)
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 1 << 63, 20, dtype=np.uint64)
    fps = {int(c) for c in centres}
    for c in centres:
        for _ in range(15):
            fps.add(int(c) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 6), replace=False)))
    fps = np.array(sorted(fps), np.uint64)
    rows = [(int(f), k) for k, f in enumerate(fps.view(np.int64))]
    links = simhash.fingerprint_links(spark.createDataFrame(rows, "fp long, node long"), 4, 6)
    found = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    label = np.arange(len(fps))
    near = np.bitwise_count(fps[:, None] ^ fps[None]) <= 4
    for _ in range(len(fps)):
        label = np.where(near, label[None], len(fps)).min(1)
    assert [found.get(k, k) for k in range(len(fps))] == label.tolist()


def test_groups_of_odd_documents(docs, empty):
    found = {r["doc_id"]: r["component_id"] for r in simhash.simhash_groups(docs).collect()}
    assert found[0] == found[1] == found[2] == 0 and found[4] == 3 and found[15] == 14
    assert simhash.simhash_groups(empty).count() == 0


def test_shards_have_equal_counts_and_the_mixture(spark, docs, empty, monkeypatch):
    monkeypatch.setattr(sharding, "SLICE_ROWS", 50)
    rows = spark.range(1003).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "hot").alias("source"), F.lit(1).alias("shard"))
    got = sharding.interleaved_shards(rows, 10).toPandas()
    assert sorted(got["doc_id"]) == list(range(1003))
    for _, shard in got.groupby("shard"):
        assert len(shard) in (100, 101) and sorted(shard["slot"]) == list(range(len(shard)))
        assert abs((shard["source"] == "hot").mean() - 2 / 3) < 0.03
    assert sharding.interleaved_shards(docs, 40).count() == docs.count() and sharding.interleaved_shards(empty, 40).count() == 0


def test_sources_with_one_row_are_spread_over_all_shards(spark):
    rows = spark.range(2000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "hot").otherwise(F.col("id").cast("string")).alias("source"))
    got = sharding.interleaved_shards(rows, 10).toPandas()
    assert all(0.35 < (shard["source"] == "hot").mean() < 0.65 and len(shard) == 200 for _, shard in got.groupby("shard"))


def test_benchmark_items_are_found_also_when_reworded(spark, docs, empty):
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("abcdefghij"), 6)) for _ in range(3000)]
    say = lambda n: " ".join(rng.choice(words, n))
    items = [(k, f"{say(25)}. {say(6)}.") for k in range(12)] + [(90, None), (91, "")]
    texts = [(k, say(200)) for k in range(300)]
    reworded = items[3][1].split()
    reworded[4], reworded[11], reworded[17] = "other", "new", "words"
    texts += [(1000, f"{say(90)} {items[2][1].upper()} {say(90)}"), (1003, f"{say(70)} {' '.join(reworded)} {say(10)}"), (None, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.benchmark_matches(spark.createDataFrame(texts, "doc_id long, text string"), benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(1000, 2), (1003, 3)}
    assert decontamination.benchmark_matches(docs, benchmark).count() == 0
    assert decontamination.benchmark_matches(empty, benchmark).count() == 0
    assert decontamination.benchmark_matches(docs, benchmark.limit(0)).count() == 0


def test_short_benchmark_items_are_found_in_many_copies_among_strange_words(spark):
    rng = np.random.default_rng(6)
    say = lambda n: " ".join("".join(rng.choice(list("abcdefghij"), 7)) for _ in range(n))
    item = f"{say(8)}. {say(4)}."
    texts = [(k, f"{say(60)} {item} {say(60)}" if k % 3 == 0 else say(130)) for k in range(900)]
    found = decontamination.benchmark_matches(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame([(1, item), (2, f"{say(30)}.")], "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(k, 1) for k in range(0, 900, 3)}


def test_latent_space_is_fitted_on_the_passages_of_all_documents(spark):
    rng = np.random.default_rng(8)
    terms, weight = [f"term{k}" for k in range(8)], np.r_[0, np.linspace(1, 3, 7)].astype(np.float32)
    # Made-up texts; the first words and the length keep all passages at the same places in every batch.
    texts = [["filler"] * 48 + rng.choice([*terms, *["filler"] * 12], 12 * int(rng.integers(0, 8))).tolist() for _ in range(2500)]
    expected, count = np.zeros((8, 8)), 0
    for words in texts:
        for start in range(0, len(words), decontamination.STEP):
            part = [terms.index(w) for w in words[start : start + decontamination.PASSAGE] if w in terms[1:]]
            row = np.bincount(part, weight[part], 8)
            if part:
                expected, count = expected + np.outer(row, row) / (weight[part] ** 2).sum(), count + 1
    docs = spark.createDataFrame([(" ".join(words),) for words in texts] + [(None,)], "text string").repartition(3)
    found = {(r["a"], r["b"]): r["product"] for r in decontamination.word_products(docs, {t.encode(): k for k, t in enumerate(terms)}, weight).collect()}
    assert found.pop((-1, -1)) == count
    both = np.array([[found.get((a, b), 0) + found.get((b, a), 0) for b in range(8)] for a in range(8)])
    assert np.allclose(both, expected)


def test_longest_common_subsequence():
    assert decontamination.common_subsequence(list("abcbdab"), list("bdcaba")) == 4
    assert decontamination.common_subsequence([], list("ab")) == 0


def test_rates_meet_the_targets(spark, docs, empty):
    rows = [(k, 10 + k % 7, [0.9, 0.1] if k % 4 else [0.2, 0.8]) for k in range(400)]
    shares = spark.createDataFrame(rows, "doc_id long, n_words long, shares array<double>").cache()
    for targets in ([0.5, 0.5], [0.8, 0.2]):
        rate = mixing.fit_rates(shares, targets, rounds=200)
        totals = shares.agg(*[F.sum(F.col("n_words") * rate * F.col("shares")[k]) for k in (0, 1)], F.sum("n_words"), F.min(rate)).first()
        assert abs(totals[0] / totals[2] - targets[0]) < 0.01 and abs(totals[1] / totals[2] - targets[1]) < 0.01 and totals[3] >= 0
    labelled = docs.select("doc_id", "text", F.when(F.col("doc_id") % 2 == 0, "clean").otherwise("low").alias("domain"))
    assert mixing.mixture_rates(docs, labelled, mixing.TARGETS).count() == docs.count()
    assert {r["rate"] for r in mixing.mixture_rates(docs, labelled.limit(0), mixing.TARGETS).collect()} == {1.0}
    assert mixing.mixture_rates(empty, labelled, mixing.TARGETS).count() == 0


def test_clean_documents_stay_when_they_exceed_their_target(spark, tmp_path):
    rng = np.random.default_rng(8)
    say = lambda words: " ".join(rng.choice(words, 40))
    # Made-up texts and labels: 98 % clean, 1 % low, 1 % toxic.
    kinds = ["low" if k % 100 == 0 else "toxic" if k % 100 == 1 else "clean" for k in range(2000)]
    words = {kind: [f"{kind}{chr(97 + k)}" for k in range(20)] for kind in set(kinds)}
    docs = spark.createDataFrame([(k, say(words[kind])) for k, kind in enumerate(kinds)], "doc_id long, text string")
    labels = [(k, int(kind == "clean"), int(kind == "toxic")) for k, kind in enumerate(kinds)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    left = {r["doc_id"] for r in corpus_pipeline.target_mixture(spark, docs, str(tmp_path)).collect()}
    assert left == {k for k, kind in enumerate(kinds) if kind != "toxic"}


def test_archives_give_back_every_page(spark, monkeypatch):
    monkeypatch.setattr(warc_index, "BLOCK_CAPTURES", 3)
    # Made-up pages: equal payloads, line breaks that look like record ends, odd and missing URLs.
    html = ["<p>é</p>", "<p>é</p>", "", None, "a\r\n\r\nb\r\n\r\nWARC/1.1", "x" * 200_000] + [f"page {k}" for k in range(20)]
    urls = [None, "not a url", "http://a.example.com/x", "https://user@b.example.org:8080/y?q=1\n2"] + [f"http://s{k % 3}.example.com/{k}" for k in range(22)]
    pages = spark.createDataFrame([(k, u, h) for k, (u, h) in enumerate(zip(urls, html))], "page_id long, url string, html string")
    directory = warc_index.write_archives(pages)
    found = {r["page_id"]: r for r in warc_index.read_captures(directory).collect()}
    assert len(found) == len(html)
    for k, text in enumerate(html):
        payload = (text or "").encode()
        last = max(j for j, other in enumerate(html) if (other or "") == (text or ""))
        assert found[k]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (found[k]["record_type"], found[k]["refers_to"]) == (("response", None) if k == last else ("revisit", last))
        assert k != last or bytes(found[k]["payload"]) == payload
    captures_of = lambda *sought: sorted(r["page_id"] for r in warc_index.read_captures(directory, spark.createDataFrame([(u,) for u in sought], "url string")).collect())
    assert captures_of(urls[2], urls[9], urls[9], "http://s1.example.com/never") == [2, 9]
    assert captures_of(None) == [0] and captures_of() == [] and captures_of(*urls) == list(range(len(urls)))
    assert warc_index.read_captures(warc_index.write_archives(pages.limit(0))).count() == 0


def test_pages_are_found_again_by_their_url(spark, tmp_path):
    rows = [(k, "http://hot.example.com/" if k % 3 else f"http://s{k}.example.com/", f"page {k % 150}") for k in range(1201)] + [(100, "http://twice.example.com/", "other"), (None, None, None)]
    spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5).write.parquet(f"{tmp_path}/pages.parquet")
    found = warc_index.page_archive_round_trip(spark, str(tmp_path)).collect()
    assert sorted(r["page_id"] for r in found) == sorted(k for k, _, _ in rows if k is not None)
    assert all(r["found_by_url"] == (True if r["page_id"] % 100 == 0 else None) for r in found)
