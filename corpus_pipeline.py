"""Clean a corpus of documents for training, stage by stage, and encode it.

`run(spark, tables_dir)` reads `documents`, applies the stages in order and
returns the last one's result. Each stage is written to the shared working
folder before the next one reads it, so a lost executor never repeats more
than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm import byte_bpe, simhash, substrings, templates, toxicity
from roadflow.llm.queries import tokenizer_file
from roadflow.llm.tables import read_texts
from roadflow.operators.sections import sized_broadcast
from roadflow.session import work_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
TOXIC_FROM = 0.3
MAX_BROADCAST_IDS = 1_000_000


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a `row` number each, since doc_ids may be missing or repeated.

    They are written out, as numbers given anew by each scan could differ.
    """
    path = work_dir(spark, "numbered")
    docs.select(COLUMNS).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The numbered documents whose row is not among the rejected ones."""
    return docs.join(sized_broadcast(rejected.select("row").distinct(), MAX_BROADCAST_IDS), "row", "left_anti").select(COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labels of this corpus, does not reject."""
    model = toxicity.fit(docs, read_texts(spark, tables_dir, "labels"))
    return toxicity.score(docs.select(COLUMNS), model, name="_toxicity").where(F.col("_toxicity") < TOXIC_FROM).select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the first row of its smallest doc_id, or of all if none has one."""
    rows = numbered(spark, docs)
    keyed = rows.select(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row").alias("key"), "text")
    found = simhash.with_components(keyed, key="key", size=4, radius=4)
    return without(rows, found.where("key.row != component_id.row").select("key.row"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without their repeated passages of 35 words or more; those left without a word go."""
    left = substrings.remove_repeats(docs.select(COLUMNS), size=35)
    return left.where("n_removed = 0 OR n_removed < n_words").withColumn(
        "n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item, neither verbatim nor with other values."""
    rows = numbered(spark, docs)
    return without(rows, templates.find_items(rows, read_texts(spark, tables_dir, "benchmark"), key="row"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.decode(byte_bpe.encode(docs.select("doc_id", "lang", "source", "text"), ranks), ranks)
    return decoded.select(
        "doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids",
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the encoded corpus."""
    folder = work_dir(spark, "corpus")
    docs = read_texts(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
