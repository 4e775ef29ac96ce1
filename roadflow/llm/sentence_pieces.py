"""SentencePiece encoding and decoding through a table of distinct words.

White space becomes a marker (`▁`) in front of the next word. As long as no
piece of the vocabulary has a marker after another character, merges never
cross the start of a marked word, so a text's ids are those of its marked words
one after the other. Words repeat a lot: each task keeps a table of distinct
marked words with their ids, has the library segment only words that are new
to it, and joins the ids back by position. A table for the whole corpus would
have to shuffle every word of every text instead.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from roadflow.llm.words import slices, text_bytes

MARK = "▁"
# Distinct words that a task keeps, and the length up to which they are kept.
MAX_KEPT = 400_000
MAX_KEPT_CHARS = 100


class MarkedWords:
    """Ids of marked words, each segmented once for as long as it is kept."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        pieces = (self.library.id_to_piece(i) for i in range(self.library.get_piece_size()))
        if self.library.normalize(" a  b ") != "▁▁a▁▁b▁" or any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces):
            raise ValueError("words can only be segmented one by one if the model keeps white space and no piece crosses it")
        # A marker alone, as at the end of a text, cannot be passed to the library by itself.
        self.lone_mark = self.library.encode("a ")[len(self.library.encode("a")):]
        self.ids: dict[str, list[int]] = {}

    def segment(self, words: list[str]) -> list[list[int]]:
        """The ids of marked words; the library puts the first marker back itself."""
        found = self.library.encode([w[1:].replace(MARK, " ") for w in words], num_threads=1)
        return [self.lone_mark if w == MARK else ids for w, ids in zip(words, found)]

    def look_up(self, words: list[str]) -> list[list[int]]:
        new = [w for w in words if w not in self.ids]
        if len(self.ids) + len(new) > MAX_KEPT:
            self.ids.clear()
            new = words
        self.ids.update(zip(new, self.segment(new)))
        found = [self.ids[w] for w in words]
        for w in new:
            if len(w) > MAX_KEPT_CHARS:
                del self.ids[w]
        return found

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of every text; NULL and empty texts have none."""
        marked = self.library.normalize([t or "" for t in texts.to_pylist()])
        data, offsets = text_bytes(pa.array(marked, pa.large_string()))
        starts = word_starts(data, offsets)
        spans = np.append(starts, len(data))
        words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(spans), pa.py_buffer(data)).dictionary_encode()
        found = self.look_up(words.dictionary.to_pylist())
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.int32, sizes.sum())
        word = words.indices.to_numpy()
        # Token t of the result is token t - (tokens before its word) of that word's entry.
        ends = np.concatenate([[0], np.cumsum(sizes[word])])
        shift = (np.cumsum(sizes) - sizes)[word] - ends[:-1]
        ids = ids[np.arange(ends[-1]) + np.repeat(shift, sizes[word])]
        return pa.ListArray.from_arrays(pa.array(ends[np.searchsorted(starts, offsets)].astype(np.int32)), pa.array(ids))


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where marked words start in normalised texts laid end to end: at a marker that follows no other marker."""
    mark = np.zeros(len(data) + 3, bool)
    if len(data) > 2:
        mark[3:-2] = (data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81)
    # mark[i + 3] tells whether a marker starts at byte i, mark[i] whether one starts three bytes before.
    first = mark[3:] & ~mark[:-3]
    first[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return np.flatnonzero(first)


def encode(docs: DataFrame, model_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text as an array column; it replaces a column of that name.

    The ids are those of the library, without begin or end ids. NULL and empty
    texts give an empty array. Rows are independent, so nothing is shuffled.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())
    kept = [f for f in docs.schema.fields if f.name != ids]
    schema = T.StructType([*kept, T.StructField(ids, T.ArrayType(T.IntegerType(), False), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = MarkedWords(model.value)
        for batch in batches:
            for part in slices(batch, text):
                yield pa.RecordBatch.from_arrays([part.column(f.name) for f in kept] + [table.encode(part.column(text))], schema.names)

    return docs.select(*[f"`{f.name}`" for f in kept]).mapInArrow(run, schema)


def decode(encoded: DataFrame, model_file: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text that each row's ids stand for, as the library decodes them; NULL ids give an empty text."""
    model = encoded.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())
    kept = [f for f in encoded.schema.fields if f.name != text]
    schema = T.StructType([*kept, T.StructField(text, T.StringType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = SentencePieceProcessor(model_proto=model.value)
        for batch in batches:
            texts = [library.decode(row.values.to_pylist()) if row.is_valid and len(row.values) else "" for row in batch.column(ids)]
            yield pa.RecordBatch.from_arrays([batch.column(f.name) for f in kept] + [pa.array(texts, pa.string())], schema.names)

    return encoded.select(*[f"`{f.name}`" for f in kept]).mapInArrow(run, schema)
