"""The stages of the corpus pipeline on repeated rows and rows without a key; all texts are made up for the tests."""

import random

import corpus_pipeline
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadflow.llm import byte_bpe, simhash, substrings, toxicity
from roadflow.llm.tables import BATCH_BYTES, BATCH_CONF

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def text_of(seed, n=60):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice("abcdefghij") for _ in range(6)) for _ in range(n))


def documents(spark, rows):
    return spark.createDataFrame([(key, text, "en", "web", len(text)) for key, text in rows], SCHEMA).repartition(3)


def test_one_row_of_each_group_of_copies_stays_whole(spark, scratch):
    texts = [text_of(i) for i in range(6)]
    rows = [(1, texts[0]), (1, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[2]), (7, texts[2]), (5, texts[2]),
            (8, texts[3]), (8, texts[4]), (None, texts[5])]
    left = corpus_pipeline.drop_near_duplicates(spark, documents(spark, rows), scratch)
    want = sorted([(1, texts[0]), (None, texts[1]), (5, texts[2]), (8, texts[3]), (8, texts[4]), (None, texts[5])], key=str)
    assert sorted(((r["doc_id"], r["text"]) for r in left.collect()), key=str) == want
    cut = corpus_pipeline.drop_repeated_passages(spark, left, scratch)
    assert sorted(((r["doc_id"], r["text"]) for r in cut.collect()), key=str) == want


def test_leaks_go_with_and_without_a_key(spark, scratch):
    item, clean = text_of(20, 20), text_of(21)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(scratch + "/benchmark.parquet")
    rows = [(None, f"so {item} it goes"), (3, f"so {item} it goes"), (3, clean), (None, clean)]
    left = corpus_pipeline.drop_benchmark_leaks(spark, documents(spark, rows), scratch)
    assert sorted(((r["doc_id"], r["text"]) for r in left.collect()), key=str) == sorted([(3, clean), (None, clean)], key=str)


@pytest.mark.parametrize("use", [
    lambda docs, file: toxicity.fit(docs, docs.selectExpr("doc_id", "doc_id % 2 AS toxic")),
    lambda docs, file: simhash.with_fingerprints(docs),
    lambda docs, file: substrings.remove_repeats(docs),
    lambda docs, file: byte_bpe.encode(docs, file),
])
def test_python_workers_get_long_texts_in_small_batches(spark, scratch, use):
    with open(scratch + "/ranks", "wb"):
        pass
    long = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("ab "), 1 << 18).alias("text"))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["bytes"])

    def largest():
        return long.mapInArrow(sizes, "bytes long").agg(F.max("bytes")).first()[0]

    docs = documents(spark, [(i, text_of(i)) for i in range(4)])
    try:
        spark.conf.unset(BATCH_CONF)
        use(docs, scratch + "/ranks")
        assert largest() < BATCH_BYTES + (2 << 20)
        # A limit that the session already has stays.
        spark.conf.set(BATCH_CONF, str(20 << 20))
        use(docs, scratch + "/ranks")
        assert largest() > 2 * BATCH_BYTES
    finally:
        spark.conf.unset(BATCH_CONF)
