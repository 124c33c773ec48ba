import pytest
from pyspark.sql import types as T

SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("rank", T.StringType()),
])

LINE = "this long line is shared by a number of documents here"

# Made-up texts for the tests: nulls, blanks, repeats, ties, a very long text and other scripts.
TEXTS = [
    None, "", " \t\n ", "One", "one", "12 34 !!", f"{LINE}\nfirst words only", f"  {LINE.upper()} \nsecond words only", f"{LINE}\n{LINE}",
    f"{LINE}\nthird", f"x\n{LINE}\ny", "a b c d e f a b c d e g", "été à la plage où il fait chaud\nété", "日本語 の 文章\r\n終わり",
    "the quick brown fox jumps over the lazy dog and runs away", "the quick brown fox jumps over the lazy dog and runs away",
    "word " * 60_000, "### $$$ *** & | < > %",
]


@pytest.fixture(scope="session")
def docs(spark):
    """Small documents table with odd rows and a column that clashes with names the operators use."""
    rows = [(k, text, ["en", "fr", None][k % 3], ["a", "b", None][k % 3], "own") for k, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "no id", "en", "a", None)], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
