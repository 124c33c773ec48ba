"""Quality rules for documents: repetition inside a text, and lines that a host repeats everywhere.

Only DataFrame functions are used. Menus, licences and other page furniture show up as lines that many
documents of one host share. Such lines are removed, and a document of which little is left is rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.llm.common import read_table
from riskbook.session import materialize

SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
#: A line of at least so many words is hardly written twice by chance, so fewer documents tell that a host repeats it.
SEVERAL_WORDS = 5


def given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, also where ``use`` refers to it for each element."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def repeated_words(word_list: Column, window: int = 5) -> Column:
    """Number of words that lie in a run of ``window`` words found at least twice in the text.

    Runs are told apart by a 64-bit hash. Sorting them brings equal ones together; the places of those
    are then walked in order, and overlapping runs count their words once.
    """

    def covered(ws: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(ws) - window)
        hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(ws, i + k) for k in range(window)]))
        return given(hashes, lambda hs: F.when(F.size(F.array_distinct(hs)) == F.size(hs), F.lit(0)).otherwise(spread(hs)))

    def spread(hs: Column) -> Column:
        ordered = F.sort_array(F.transform(hs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return given(ordered, lambda rs: given(F.sort_array(places(rs)), total))

    def places(rs: Column) -> Column:
        h = lambda k: F.get(rs, k)["h"]
        twice = F.filter(rs, lambda r, k: F.coalesce(r["h"] == h(k + 1), F.lit(False)) | ((k > 0) & (r["h"] == h(F.greatest(k - 1, F.lit(0))))))
        return F.transform(twice, lambda r: r["i"])

    def total(at: Column) -> Column:
        step = lambda i, k: F.least(F.lit(window), F.coalesce(F.get(at, k + 1) - i, F.lit(window)))
        return F.aggregate(F.transform(at, step), F.lit(0), lambda a, b: a + b)

    return given(word_list, lambda ws: F.when(F.size(ws) < window, F.lit(0)).otherwise(covered(ws)))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` of whole
    texts, split at ASCII white space. A null or empty text has zeros."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    measured = given(
        words(text),
        lambda ws: F.struct(
            F.size(ws).cast("long").alias("n_words"),
            F.length(F.array_join(ws, "")).cast("long").alias("word_chars"),
            repeated_words(ws).cast("long").alias("n_repeat_words"),
        ),
    )
    doubled = given(lines, lambda ls: (F.size(ls) - F.size(F.array_distinct(ls))).cast("long"))
    symbols = F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long")
    got = docs.select("doc_id", measured.alias("m"), symbols.alias("n_symbols"), doubled.alias("n_dup_lines"))
    return got.select("doc_id", "m.n_words", "m.word_chars", "n_symbols", "n_dup_lines", "m.n_repeat_words")


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.lower(F.regexp_replace(F.btrim(line, F.lit(SPACES)), SPACE, " ")))


def document_lines(docs: DataFrame, host: str) -> DataFrame:
    """One row per line with a word: ``doc_id``, ``host``, a hash of the document's text, a hash of the
    line without case and spacing, and the line's number of words."""
    lines = F.filter(
        F.transform(F.split("text", "\n"), lambda line: F.struct(_line_hash(line).alias("line"), F.size(words(line)).alias("n_words"))),
        lambda line: line["n_words"] > 0,
    )
    # The text is hashed before its lines are listed, or it would be hashed again for each of them.
    texts = docs.select("doc_id", F.coalesce(F.concat(F.lit("="), F.col(host)), F.lit("")).alias("host"), F.xxhash64("text", F.lit(1)).alias("text_hash"), "text")
    rows = texts.select("doc_id", "host", "text_hash", F.explode(lines).alias("l"))
    return rows.select("doc_id", "host", "text_hash", "l.line", "l.n_words")


def common_lines(lines: DataFrame, max_docs: int, max_share: float, few: int, many: int) -> DataFrame:
    """``host`` and ``line`` of the lines that a host repeats.

    A line of several words is one if more than ``few`` documents have it that are also more than a share
    ``max_share`` of the host's, or if more than ``many`` have it, however large the host is. A shorter line must
    be in more than ``max_docs`` documents and more than that share. Exact copies count as one document, so a
    text isn't taken for page furniture because it was copied."""
    seen = lines.select("host", "line", "n_words", "text_hash").distinct().groupBy("host", "line", "n_words").agg(F.count("*").alias("docs"))
    sizes = lines.select("host", "text_hash").distinct().groupBy("host").agg(F.count("*").alias("host_docs"))
    several = F.col("n_words") >= SEVERAL_WORDS
    often = seen.where(F.col("docs") > F.when(several, min(few, many)).otherwise(max_docs)).join(sizes, "host")
    frequent = (F.col("docs") > F.when(several, few).otherwise(max_docs)) & (F.col("docs") > max_share * F.col("host_docs"))
    return often.where(frequent | several & (F.col("docs") > many)).select("host", "line")


def quality_verdicts(
    docs: DataFrame, host: str = "source", max_docs: int = 20, max_share: float = 0.05, least_left: float = 0.5, few: int = 4, many: int = 1000
) -> DataFrame:
    """``text_statistics`` of every row with ``base_failed``, ``common`` (hashes of the lines that its host
    repeats), ``own_share`` (share of words outside those lines) and ``kept``.

    The base rules fail texts of under 10 words and texts in which over a fifth of the words are repeated.
    A document is kept if it passes them and at least ``least_left`` of its words are its own. A null host
    is a host of its own. Null, empty and blank texts fail the base rules. Rows that repeat an id are one
    document to the line rule. Rows without an id have no lines to it, so they are never kept.
    """
    statistics = text_statistics(docs)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    lines = materialize(document_lines(docs, host), "document-lines")
    common = common_lines(lines, max_docs, max_share, few, many).withColumn("is_common", F.lit(True))
    is_common = F.col("is_common").isNotNull()
    marked = lines.join(common, ["host", "line"], "left").groupBy("doc_id").agg(
        (F.sum(F.when(is_common, 0).otherwise(F.col("n_words"))) / F.sum("n_words")).alias("own_share"),
        F.collect_set(F.when(is_common, F.col("line"))).alias("common"),
    )
    joined = statistics.join(marked, "doc_id", "left").withColumn("base_failed", failed).withColumn("own_share", F.coalesce("own_share", F.lit(0.0)))
    return joined.withColumn("kept", ~F.col("base_failed") & (F.col("own_share") >= least_left))


def without_common_lines(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents that ``verdicts`` keeps, their texts without the lines their host repeats."""
    kept = verdicts.where("kept").select("doc_id", "common").dropDuplicates(["doc_id"])
    own = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("common", _line_hash(line)))
    return docs.join(kept, "doc_id").withColumn("text", F.array_join(own, "\n")).drop("common")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict for every document; its source stands for the host."""
    verdicts = quality_verdicts(read_table(spark, data_dir, "documents"))
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "own_share"]
    return verdicts.select("doc_id", *columns)
