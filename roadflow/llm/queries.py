"""Ready-made jobs over the text tables: each takes (spark, tables_dir) and returns one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm import byte_bpe, language, quality, sentence_pieces, simhash, substrings, templates, token_store, toxicity, urls
from roadflow.llm.tables import fold, read_texts
from roadflow.session import work_dir


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three of four folds."""
    docs, labels = read_texts(spark, tables_dir, "documents"), read_texts(spark, tables_dir, "labels")
    model = toxicity.fit(docs, labels.where(fold("doc_id", 4) != 2))
    held_out = (fold("doc_id", 4) == 2).alias("held_out")
    return toxicity.score(docs.select("doc_id", held_out, "text"), model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two of three folds."""
    docs = read_texts(spark, tables_dir, "documents")
    model = language.fit(docs.where(fold("doc_id", 3) != 1))
    held_out = (fold("doc_id", 3) == 1).alias("held_out")
    return language.predict(docs.select("doc_id", held_out, "text"), model).drop("text")


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of each document's ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode(read_texts(spark, tables_dir, "documents").select("doc_id", "text"), ranks).drop("text")
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def sentence_piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of each document's SentencePiece ids and of the text they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = sentence_pieces.encode(read_texts(spark, tables_dir, "documents").select("doc_id", "text"), model).drop("text")
    return sentence_pieces.decode(encoded, model).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts behind the quality rules for every document, the fixed length and repetition rule, and the verdict."""
    judged = quality.judge(read_texts(spark, tables_dir, "documents"), read_texts(spark, tables_dir, "labels"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document and benchmark item that it contains, verbatim or with other values."""
    return templates.find_items(read_texts(spark, tables_dir, "documents"), read_texts(spark, tables_dir, "benchmark"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by domain rules or, where none fits, by its URL's wording."""
    pages = read_texts(spark, tables_dir, "pages").select("page_id", "url")
    return urls.judge(pages, allow=["example.net/en/", "org/fr/"], block=["net/", "example.com/de/"]).drop("url")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, from four-word shingles and at most four bits."""
    found = simhash.with_components(read_texts(spark, tables_dir, "documents"), size=4, radius=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, those in repeated passages of 35 words or more, and a digest of the words left."""
    left = substrings.remove_repeats(read_texts(spark, tables_dir, "documents").select("doc_id", "text"), size=35)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's ids to compressed shards, and describe them as read back from there."""
    path = work_dir(spark, "token_store")
    token_store.write(read_texts(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), path)
    return token_store.read(spark, path).select(
        "doc_id", "start", F.size("token_ids").cast("long").alias("n_tokens"), token_store.ids_crc32(F.col("token_ids")).alias("ids_crc32"))
