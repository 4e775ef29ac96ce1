"""Token ids in compressed shards that can be read document by document.

Texts are encoded with a tokenizer file, an end id closes each document, and
ids are written in ascending key order. Each shard holds some consecutive
documents and is compressed by Re-Pair: pairs of neighbouring ids that occur
often become new ids, round after round, and the shard stores these rules and
how many ids each stands for. No rule crosses the end of a document, so any
document is decoded from its own symbols alone.

The files are Parquet with one shard in each row: `first_key`, the documents'
`keys`, the number of ids before each document in the shard (`starts`), where
its symbols begin (`offsets`), `symbols`, `rules` and `lengths`, all of them
little-endian arrays, and `n_ids`.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from roadflow.operators.sections import sized_broadcast
from roadflow.llm.words import slices, span_hashes, text_bytes

SHARD_BYTES = 4 << 20
ROUNDS = 8
MIN_COUNT = 6  # a rule costs three numbers, so rarer pairs do not pay
TABLE_BITS = 18
JOINED_PIECES = 500
MAX_BROADCAST_SHARDS = 200_000
KEY_BITS = np.uint64(21)  # ids and rule numbers stay below 2**21

FORMAT = "first_key long, keys binary, starts binary, offsets binary, symbols binary, rules binary, lengths binary, n_ids long"


def safe_cuts(data: np.ndarray) -> np.ndarray:
    """Places before which a text may be cut without changing its ids: where a word or sign ends.

    That is between an ASCII letter and another sign than an apostrophe, and
    before a space that follows anything but white space.
    """
    letter = np.zeros(256, bool)
    letter[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
    sign = np.zeros(256, bool)
    sign[[*range(0x09, 0x0E), *range(0x20, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True
    sign[0x27] = False
    visible = np.zeros(256, bool)
    visible[[*range(0x21, 0x7F), *range(0x80, 0x100)]] = True
    before, after = data[:-1], data[1:]
    cut = letter[before] & sign[after]
    space = np.flatnonzero((after == 0x20) & visible[before])
    # White space beyond ASCII: two bytes after 0xC2, or three bytes after 0xE1 to 0xE3.
    second, third = data[np.maximum(space - 1, 0)], data[np.maximum(space - 2, 0)]
    wide = (before[space] >= 0x80) & ((second == 0xC2) | ((third >= 0xE1) & (third <= 0xE3)))
    cut[space[~wide]] = True
    return np.flatnonzero(cut) + 1


class PieceEncoder:
    """Encodes pieces of text, each different one once; keeps up to `limit` of them for later texts."""

    def __init__(self, definition: str, limit: int = 700_000) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.first_rule = self.tokenizer.get_vocab_size()
        # Byte-level vocabularies write each byte as one character.
        self.widths = np.zeros(self.first_rule, np.int64)
        for token, number in self.tokenizer.get_vocab().items():
            self.widths[number] = len(token)
        self.limit = limit
        self.forget()

    def forget(self) -> None:
        self.codes, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.starts, self.flat = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def places(self, codes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where the ids of each piece stand: piece i of `flat[starts[i]:starts[i + 1]]`."""
        if len(self.codes) > self.limit:
            self.forget()
        at = np.minimum(np.searchsorted(self.codes, codes), max(len(self.codes) - 1, 0))
        new = np.flatnonzero(self.codes[at] != codes) if len(self.codes) else np.arange(len(codes))
        if len(new):
            # Pieces from a space to a visible sign can follow each other as one text and keep their ids.
            last = data[ends[new] - 1]
            joined = (data[starts[new]] == 0x20) & (last > 0x20) & (last < 0x7F)
            new = np.concatenate([new[joined], new[~joined]])
            ids, size = self.encode(data.tobytes(), starts[new], ends[new], int(joined.sum()))
            place = len(self.starts) - 1 + np.arange(len(new))
            self.flat = np.concatenate([self.flat, ids])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(size)])
            order = np.argsort(merged := np.concatenate([self.codes, codes[new]]), kind="stable")
            self.codes, self.place = merged[order], np.concatenate([self.place, place])[order]
        return self.place[np.searchsorted(self.codes, codes)]

    def encode(self, data: bytes, starts: np.ndarray, ends: np.ndarray, joined: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces end to end, and how many each piece has; the first `joined` pieces are encoded many at a time."""
        pieces, ids = [data[a:b] for a, b in zip(starts.tolist(), ends.tolist())], []
        texts = [b"".join(pieces[i:min(i + JOINED_PIECES, joined)]).decode() for i in range(0, joined, JOINED_PIECES)]
        texts += [piece.decode() for piece in pieces[joined:]]
        # The library's results are large objects, so only a few live at a time.
        for first in range(0, len(texts), 1_000):
            found = self.tokenizer.encode_batch_fast(texts[first:first + 1_000], add_special_tokens=False)
            ids.append(np.fromiter(chain.from_iterable(e.ids for e in found), np.int32))
        ids = np.concatenate(ids)
        # Each id stands for a known number of bytes, which shows where a piece ends.
        last = np.searchsorted(np.cumsum(self.widths[ids]), np.cumsum(ends - starts))
        return ids, np.diff(last, prepend=-1)


@lru_cache(maxsize=1)
def piece_encoder(definition: str) -> PieceEncoder:
    """One encoder for each worker process, so that pieces stay known from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceEncoder(definition)


def encode_texts(encoder: PieceEncoder, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, each closed by the end id, and where each text starts; every different piece is encoded once."""
    data, offsets = text_bytes(texts)
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    if len(data):
        first[safe_cuts(data)] = True
    starts = np.flatnonzero(first[:-1])
    ends = np.append(starts[1:], len(data))[:len(starts)]
    codes, different = pd.factorize(span_hashes(data, starts, ends))
    first = np.zeros(len(different), np.int64)
    first[codes[::-1]] = np.arange(len(codes))[::-1]
    place = encoder.places(different, data, starts[first], ends[first])
    size = (encoder.starts[place + 1] - encoder.starts[place])
    n = size[codes]
    # Each text ends with one more id, so its pieces move on by the texts before it.
    first = np.searchsorted(starts, offsets)
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    total = np.concatenate([[0], np.cumsum(n)])
    out = np.full(total[-1] + len(texts), end_id, np.int32)
    inner = np.arange(total[-1]) - np.repeat(total[:-1], n)
    out[np.repeat(total[:-1] + row, n) + inner] = encoder.flat[np.repeat(encoder.starts[place][codes], n) + inner]
    return out, total[first] + np.arange(len(texts) + 1)


def encode_slices(encoder: PieceEncoder, part: pa.RecordBatch, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """`encode_texts` of a whole shard, a megabyte at a time: its arrays take many times the memory of the text."""
    found = [encode_texts(encoder, rows.column("text"), end_id) for rows in slices(part)]
    before = np.cumsum([0, *(len(ids) for ids, _ in found)])
    starts = [first[:-1] + n for (_, first), n in zip(found, before)]
    return np.concatenate([ids for ids, _ in found]), np.concatenate([*starts, before[-1:]])


def compress(ids: np.ndarray, starts: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair in rounds: symbols, where each document's symbols begin, rules (pairs of symbols), and their lengths.

    A pair that was too rare once only gets rarer, so after the first round
    only pairs with a new symbol, and those that had to wait, are counted.
    """
    symbols, rules = ids.astype(np.uint64), []
    last = np.zeros(len(ids), bool)
    last[starts[1:] - 1] = True
    next_rule = first_rule
    live = np.ones(max(len(ids) - 1, 0), bool)
    for _ in range(ROUNDS):
        # The end id stands alone, so that no rule crosses it.
        place = np.flatnonzero(live & ~(last[:-1] | last[1:]))
        pairs = (symbols.take(place) << KEY_BITS) | symbols.take(place + 1)
        ordered = np.sort(pairs)
        edges = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]])) if len(ordered) else np.zeros(1, np.int64)
        counts = np.diff(edges)
        often = np.flatnonzero(counts >= MIN_COUNT)
        if not len(often):
            break
        often = often[np.argsort(counts[often], kind="stable")]
        chosen = ordered[edges[often]]
        # One pair for each cell of a small table; the most frequent one wins, others wait for the next round.
        cell = lambda keys: ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)).view(np.int64)
        table = np.full(1 << TABLE_BITS, -1, np.int32)
        table[cell(chosen)] = np.arange(len(chosen))
        number = table.take(cell(pairs))
        met = np.flatnonzero(number >= 0)
        place, number = place.take(met), number.take(met)
        right = chosen.take(number) == pairs.take(met)
        waiting, right = place[~right], np.flatnonzero(right)
        at, number = place.take(right), number.take(right)
        # In a row of overlapping pairs each second one is replaced.
        after = np.flatnonzero(at[1:] == at[:-1] + 1) + 1
        row = np.flatnonzero(np.diff(after, prepend=-1) != 1)
        in_row = np.arange(len(after)) - np.repeat(row, np.diff(row, append=len(after)))
        left = np.ones(len(at), bool)
        left[after[in_row & 1 == 0]] = False
        left = np.flatnonzero(left)
        at, number = at.take(left), number.take(left)
        seen = np.bincount(number, minlength=len(chosen)) > 0
        used, rule = np.flatnonzero(seen), (np.cumsum(seen) - 1).take(number)
        rules.append(np.stack([chosen[used] >> KEY_BITS, chosen[used] & ((np.uint64(1) << KEY_BITS) - np.uint64(1))], 1))
        symbols[at] = rule.astype(np.uint64) + np.uint64(next_rule)
        next_rule += len(used)
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        keep = np.flatnonzero(keep)
        live = np.zeros(len(symbols), np.uint8)
        live[waiting] = 1
        live[at] = 2
        symbols, last, live = symbols.take(keep), last.take(keep), live.take(keep)
        live = (live[:-1] > 0) | (live[1:] > 1)
    rules = np.concatenate(rules).astype(np.int32) if rules else np.zeros((0, 2), np.int32)
    flat, offsets = expansions(rules, first_rule)
    return symbols.astype(np.int32), np.concatenate([[0], np.flatnonzero(last) + 1]), rules, np.diff(offsets)


def expand(symbols: np.ndarray, rules: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray]:
    """Replace rules by their pairs until only ids are left; also gives the symbol each id came from."""
    source = np.arange(len(symbols))
    while (big := symbols >= first_rule).any():
        size = 1 + big
        at = np.cumsum(size) - size
        out = np.repeat(symbols, size)
        pair = rules[symbols[big] - first_rule]
        out[at[big]], out[at[big] + 1] = pair[:, 0], pair[:, 1]
        symbols, source = out, np.repeat(source, size)
    return symbols, source


def expansions(rules: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids that each rule stands for, end to end, and where each rule's ids start."""
    flat, source = expand(np.arange(first_rule, first_rule + len(rules), dtype=np.int32), rules, first_rule)
    return flat, np.searchsorted(source, np.arange(len(rules) + 1))


def decompress(symbols: np.ndarray, rules: np.ndarray, first_rule: int) -> np.ndarray:
    """All ids of a run of symbols."""
    flat, offsets = expansions(rules, first_rule)
    big = symbols >= first_rule
    rule = np.where(big, symbols - first_rule, 0)
    size = np.where(big, np.diff(offsets)[rule], 1) if len(rules) else np.ones(len(symbols), np.int64)
    out = np.repeat(symbols, size)
    inner = np.arange(len(out)) - np.repeat(np.cumsum(size) - size, size)
    held = np.repeat(big, size)
    out[held] = flat[(np.repeat(offsets[rule], size) + inner)[held]]
    return out


def write(docs: DataFrame, tokenizer_file: str, path: str, key: str = "doc_id", text: str = "text", end_id: int = 2) -> None:
    """Encode all texts with a byte-level tokenizer and write their ids to a new folder in ascending key order.

    NULL and empty texts hold the end id alone. Rows with equal keys stay next
    to each other; rows without a key are left out.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(definition.value)
        for batch in batches:
            for part in slices(batch, "text", SHARD_BYTES):
                ids, starts = encode_slices(encoder, part, end_id)
                symbols, offsets, rules, lengths = compress(ids, starts, encoder.first_rule)
                keys = part.column("key").to_numpy()
                columns = [keys.astype("<i8"), starts.astype("<i8"), offsets.astype("<i8"), symbols.astype("<i4"), np.append(rules.ravel(), encoder.first_rule).astype("<i4"), lengths.astype("<i4")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([keys[0]], pa.int64()), *(pa.array([c.tobytes()], pa.binary()) for c in columns), pa.array([len(ids)], pa.int64())],
                    ["first_key", "keys", "starts", "offsets", "symbols", "rules", "lengths", "n_ids"])

    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).where("key IS NOT NULL").repartitionByRange("key").sortWithinPartitions("key")
    ordered.mapInArrow(run, FORMAT).write.parquet(path)


@F.pandas_udf(T.LongType())
def ids_crc32(ids: pd.Series) -> pd.Series:
    """crc32 of ids as little-endian unsigned 32-bit integers."""
    return ids.map(lambda row: zlib.crc32(row.astype("<u4").tobytes()))


def arrays_of(shard: dict) -> dict[str, np.ndarray]:
    kinds = {"keys": "<i8", "starts": "<i8", "offsets": "<i8", "symbols": "<i4", "rules": "<i4", "lengths": "<i4"}
    return {name: np.frombuffer(shard[name], kind) for name, kind in kinds.items()}


def read_document(shard: dict, number: int) -> np.ndarray:
    """The ids of one document of a shard, from its own symbols only."""
    a = arrays_of(shard)
    symbols = a["symbols"][a["offsets"][number]:a["offsets"][number + 1]]
    return expand(symbols, a["rules"][:-1].reshape(-1, 2), int(a["rules"][-1]))[0]


def read(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Read the files back: key, `start` (ids of all documents before it) and `token_ids` of every document."""
    shards = spark.read.schema(FORMAT).parquet(path)
    # One short row for each shard, to number the ids over all of them.
    order = Window.orderBy("first_key", "file", "place").rowsBetween(Window.unboundedPreceding, -1)
    name = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place")]
    before = shards.select("first_key", "n_ids", *name).withColumn("before", F.coalesce(F.sum("n_ids").over(order), F.lit(0))).select("file", "place", "before")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in range(batch.num_rows):
                row = batch.slice(shard, 1).to_pylist()[0]
                a = arrays_of(row)
                ids = decompress(a["symbols"], a["rules"][:-1].reshape(-1, 2), int(a["rules"][-1]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a["keys"]), pa.array(a["starts"][:-1] + row["before"]), pa.ListArray.from_arrays(pa.array(a["starts"].astype(np.int32)), pa.array(ids))],
                    [key, "start", "token_ids"])

    return shards.select("*", *name).join(sized_broadcast(before, MAX_BROADCAST_SHARDS), ["file", "place"]).select("keys", "starts", "symbols", "rules", "offsets", "lengths", "before").mapInArrow(
        run, f"`{key}` long, start long, token_ids array<int>")
