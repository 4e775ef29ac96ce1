"""SentencePiece ids through the table of distinct words against the library; all texts are made up for the tests."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from roadflow.llm import sentence_pieces


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def odd_texts():
    rnd = random.Random(1)
    mixed = ["".join(rnd.choice(" ▁ab.\nçß日\x00　\xa0<s>") for _ in range(rnd.randint(0, 40))) for _ in range(3000)]
    return [None, "", " ", "  ", "a ", "▁", "a▁b", "\t x\n\n y", "x" * 5000, " " * 3000 + "y", "word again " * 150_000, *mixed]


def test_ids_and_texts_equal_the_library(spark, model):
    library = SentencePieceProcessor(model_file=model)
    rows = [(i % 2990, text, "kept", [7]) for i, text in enumerate(odd_texts())]
    docs = spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, decoded string, token_ids array<int>").repartition(3)
    coded = sentence_pieces.encode(docs, model)
    assert coded.columns == ["doc_id", "text", "decoded", "token_ids"]
    found = sentence_pieces.decode(coded, model).collect()
    assert len(found) == len(rows) + 1
    for row in found:
        want = library.encode(row["text"] or "")
        assert row["token_ids"] == want and row["decoded"] == (library.decode(want) if want else "")


def test_words_are_segmented_once(model, monkeypatch):
    import pyarrow as pa

    with open(model, "rb") as file:
        table = sentence_pieces.MarkedWords(file.read())
    asked = []
    segment = table.segment
    monkeypatch.setattr(table, "segment", lambda words: asked.extend(words) or segment(words))
    first = table.encode(pa.array(["one two one two", "two three"]))
    assert sorted(asked) == ["▁one", "▁three", "▁two"]
    monkeypatch.setattr(sentence_pieces, "MAX_KEPT", 2)
    assert table.encode(pa.array(["one two one two", "two three"])) == first and len(asked) == 6


def test_empty_table_and_null_ids(spark, model):
    assert sentence_pieces.encode(spark.createDataFrame([], "text string"), model).count() == 0
    nothing = spark.createDataFrame([(None,), ([],)], "token_ids array<int>")
    assert {r["decoded"] for r in sentence_pieces.decode(nothing, model).collect()} == {""}
