"""Operators on single texts and lines against plain Python versions of their rules."""

import collections
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskbook.llm import language_id, line_dedup, quality_model, quality_rules, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_text_statistics_match_plain_python(docs, empty):
    for row in docs.where("doc_id is not null").join(quality_rules.text_statistics(docs), "doc_id").collect():
        text = row["text"] or ""
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = collections.Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(5)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == expected
    assert quality_rules.quality_verdicts(empty).count() == 0


def test_lines_of_a_host_reject_only_documents_without_words_of_their_own(spark):
    menu = "home products about us contact imprint privacy and terms of use"
    rows = [(k, f"{menu}\n" + " ".join(f"own{k}word{j}" for j in range(30)), "h") for k in range(30)]
    rows += [(100, f"{menu}\nshort", "h"), (101, f"{menu}\nshort", "other")]
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not kept[100] and kept[101] and all(kept[k] for k in range(30))


def test_a_line_is_common_on_small_medium_and_hot_hosts(spark):
    menu = "home products about us contact imprint privacy and terms of use"
    own = F.concat_ws(" ", *[F.concat(F.lit(f"w{j}x"), F.col("id")) for j in range(4)])
    host = lambda name, size, holders: spark.range(size).select(
        F.concat(F.lit(f"{name}-"), "id").alias("doc_id"), F.lit(name).alias("source"), F.when(F.col("id") < holders, F.concat(F.lit(f"{menu}\nyes\n"), own)).otherwise(own).alias("text")
    )
    docs = host("small", 12, 6).union(host("medium", 400, 40)).union(host("hot", 40_000, 1200)).union(host("rare", 400, 4))
    lines = quality_rules.quality_verdicts(docs).groupBy(F.split("doc_id", "-")[0].alias("host")).agg(F.count_if(F.size("common") > 0).alias("n"), F.max(F.size("common")).alias("most"))
    # The short line "yes" is common only where many documents and a large share of them have it.
    assert {r["host"]: (r["n"], r["most"]) for r in lines.collect()} == {"small": (6, 1), "medium": (40, 2), "hot": (1200, 1), "rare": (0, 0)}


def test_line_dedup_matches_plain_python(docs, empty):
    texts = {r["doc_id"]: (r["text"] or "").split("\n") for r in docs.where("doc_id is not null").collect()}
    key = lambda line: re.sub(r"[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = collections.defaultdict(set)
    for doc, lines in texts.items():
        for line in lines:
            if len(key(line)) >= 40:
                holders[key(line)].add(doc)
    left = line_dedup.without_dropped_lines(docs, line_dedup.line_keep_bitmaps(docs))
    found = {r["doc_id"]: r for r in left.where("doc_id is not null").collect()}
    for doc, lines in texts.items():
        kept = [line for line in lines if len(holders.get(key(line), ())) < 5 or doc == max(holders[key(line)])]
        assert (found[doc]["n_lines"], found[doc]["n_dropped"], found[doc]["text"]) == (len(lines), len(lines) - len(kept), "\n".join(kept))
    assert any(r["n_dropped"] for r in found.values())
    assert line_dedup.without_dropped_lines(empty, line_dedup.line_keep_bitmaps(empty)).count() == 0


def test_section_tokens_cover_each_text_once(docs, empty, tokenizer_file):
    import tiktoken

    ranks = token_counts.load_ranks(tokenizer_file)
    encoding = tiktoken.Encoding("t", pat_str=token_counts.PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = collections.defaultdict(list)
    for row in token_counts.count_section_tokens(docs, ranks).where("doc_id is not null").collect():
        found[row["doc_id"]].append(row)
    for doc, text in ((r["doc_id"], r["text"] or "") for r in docs.where("doc_id is not null").collect()):
        rows = sorted(found[doc], key=lambda r: r["section"])
        starts = np.array([r["start_char"] for r in rows])
        expected = [0] * len(rows)
        at = 0
        for token in encoding.encode_ordinary(text):
            expected[int(np.searchsorted(starts, len(text.encode()[:at].decode(errors="ignore")), side="right")) - 1] += 1
            at += len(encoding.decode_single_token_bytes(token))
        assert [text[r["start_char"] : r["end_char"]] for r in rows] == [x + "\n" for x in text.split("\n")[:-1]] + [text.split("\n")[-1]]
        assert [r["n_tokens"] for r in rows] == expected
    assert token_counts.count_section_tokens(empty, ranks).count() == 0


@pytest.fixture(scope="module")
def tokenizer_file():
    import os

    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR isn't set")
    return os.path.join(folder, "byte_bpe_50k.tiktoken")


def test_languages_of_unseen_texts(spark, docs, empty, medium_dir):
    table = spark.read.parquet(f"{medium_dir}/documents.parquet")
    seen = F.col("doc_id") % 4 != 0
    model = language_id.fit_language_model(table.where(seen), rows=500)
    found = language_id.identify_languages(table.where(~seen), model).join(table.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.9
    odd = {r["doc_id"]: r for r in language_id.identify_languages(docs, model).collect()}
    for k in (0, 1, 2, 5):
        assert (odd[k]["lang_pred"], odd[k]["score"], odd[k]["rejected"]) == ("und", 0.0, True)
    untrained = language_id.fit_language_model(empty)
    assert {r["lang_pred"] for r in language_id.identify_languages(docs, untrained).collect()} == {"und"}


def test_texts_in_an_unlearnt_language_are_rejected(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").where(F.octet_length("text") >= language_id.SHORT)
    seen = F.col("doc_id") % 4 != 0
    model = language_id.fit_language_model(table.where(seen & (F.col("lang") != "es")))
    found = language_id.identify_languages(table.where(~seen), model).join(table.select("doc_id", "lang"), "doc_id")
    rejected = {r["unlearnt"]: r["share"] for r in found.groupBy((F.col("lang") == "es").alias("unlearnt")).agg(F.avg(F.col("rejected").cast("int")).alias("share")).collect()}
    assert rejected[True] > 0.95 and rejected[False] < 0.01


def test_quality_of_unseen_texts(spark, docs, empty, medium_dir):
    table = spark.read.parquet(f"{medium_dir}/documents.parquet").join(spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id")
    seen = F.col("doc_id") % 4 != 0
    model = quality_model.fit_quality_model(table.where(seen))
    found = quality_model.score_quality(table.where(~seen), model).join(table.select("doc_id", "quality"), "doc_id")
    assert found.agg(F.avg(((F.col("score") >= 0.7).cast("int") == F.col("quality")).cast("int"))).first()[0] > 0.9
    scores = [r["score"] for r in quality_model.score_quality(docs, model).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    assert quality_model.fit_quality_model(empty.withColumn("quality", F.lit(1))) is None
