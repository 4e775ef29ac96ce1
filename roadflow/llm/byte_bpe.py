"""Byte-level BPE encoding and decoding with a local rank file.

Texts are encoded by tiktoken from the ranks of a `.tiktoken` file. Long
texts are cut before white space that follows a letter: no match of the
split pattern crosses such a point, so the pieces give the ids of the whole.
Decoding returns raw bytes, which need not be valid UTF-8 for arbitrary ids.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from roadflow.llm.tables import bound_batches
from roadflow.llm.words import slices

# How text is split before merges: contractions, letters, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECE_CHARS = 1 << 20
SAFE_CUT = re.compile(r"(?<=[A-Za-z])(?=\s)")


def load_encoding(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """Build an encoding from the content of a rank file (lines of base64 token and rank)."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a text into pieces of about `size` characters that can be encoded one by one."""
    first = 0
    while len(text) - first > size and (cut := SAFE_CUT.search(text, first + size)):
        yield text[first:cut.start()]
        first = cut.start()
    yield text[first:]


def encode_text(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    found = [np.asarray(encoding.encode_to_numpy(piece, disallowed_special=()), np.int32) for piece in pieces(text)]
    return found[0] if len(found) == 1 else np.concatenate(found)


def encode(docs: DataFrame, rank_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text as an array column; it replaces a column of that name.

    NULL and empty texts give an empty array. Strings of special tokens are
    ordinary text. Rows are independent, so nothing is shuffled.
    """
    bound_batches(docs.sparkSession)
    ranks = docs.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())
    kept = [f for f in docs.schema.fields if f.name != ids]
    schema = T.StructType([*kept, T.StructField(ids, T.ArrayType(T.IntegerType(), False), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks.value)
        for batch in batches:
            for part in slices(batch, text):
                found = [encode_text(encoding, t or "") for t in part.column(text).to_pylist()]
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
                column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays([part.column(f.name) for f in kept] + [column], schema.names)

    return docs.select(*[f"`{f.name}`" for f in kept]).mapInArrow(run, schema)


def decode(encoded: DataFrame, rank_file: str, ids: str = "token_ids", data: str = "decoded") -> DataFrame:
    """Add the raw bytes that each row's ids stand for; NULL ids give no bytes."""
    ranks = encoded.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())
    kept = [f for f in encoded.schema.fields if f.name != data]
    schema = T.StructType([*kept, T.StructField(data, T.BinaryType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks.value)
        for batch in batches:
            texts = (encoding.decode_bytes(row.values.to_numpy().tolist()) if row.is_valid else b"" for row in batch.column(ids))
            yield pa.RecordBatch.from_arrays([batch.column(f.name) for f in kept] + [pa.array(texts, pa.binary())], schema.names)

    return encoded.select(*[f"`{f.name}`" for f in kept]).mapInArrow(run, schema)
