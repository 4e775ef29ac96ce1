"""Removal of passages that occur more than once, by suffix trees of parts of the corpus.

A suffix is a text read from one of its words on. Suffixes that start with the
same words share a path from the root of the corpus's suffix tree, and a node
`size` words deep with two leaves below it is a repeated passage. The whole
tree would fit nowhere, so it is built in parts:

1. A first pass counts suffixes by their first word, their first few words, and
   so on (`depths`). It also marks each suffix by a shorter run of words, the
   one with the least hash among its first `size` words. Equal passages have
   equal runs, so a suffix whose run occurs once cannot repeat and drops out.
2. A second pass gives each suffix to a group by its prefix: by its first word,
   or by more words where too many suffixes share fewer. So a group holds whole
   subtrees and keeps to a bounded size. Prefixes grow to `size` words at most;
   repeats within one batch are found before the shuffle and sent once.
3. Each group sorts its suffixes, which lays out the leaves of its subtrees,
   and returns those below a deep node. Neighbouring ones join into spans, the
   maximal repeats, which are then joined to the texts and cut out.

Words are compared by two independent 64-bit hashes of the whole path.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.llm.tables import bound_batches, spare_name
from roadflow.llm.words import mix, slices, text_bytes, window_hashes, word_hashes, words_of
from roadflow.session import checkpointed

# The table of runs seen twice has one bit for each of 2**28 buckets: 32 MB, whatever the input.
BUCKET_BITS = 28
PARTS = 64

# Text that a task works on at a time; repeats within it are found before the shuffle.
PORTION_BYTES = 8 << 20

# Suffixes of one group, at 28 bytes each, if none dropped out.
GROUP_SUFFIXES = 6_000_000

# Prefixes are counted in 2**16 buckets for each depth. One that holds over an eighth of a group grows.
PREFIX_BITS = 16
PREFIXES_IN_GROUP = 8


def slide(choose: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """The least or greatest of each `size` neighbouring values, in a logarithmic number of steps."""
    span = 1
    while span < size and len(values):
        step = min(span, size - span)
        values = choose(values[:-step], values[step:]) if len(values) > step else values[:0]
        span += step
    return values


def depths(size: int) -> list[int]:
    """Lengths, in words, that a prefix may have."""
    return [n for n in (1, 3, 9) if n < size] + [size]


@dataclass
class Suffixes:
    """Suffixes with `size` words or more left in their text: row, first word, run, and a hash of the path to each depth."""

    row: np.ndarray
    at: np.ndarray
    run: np.ndarray
    paths: list[np.ndarray]
    check: np.ndarray  # a second hash of the longest path
    places: np.ndarray  # one run for each place where it marks suffixes


def suffixes_of(texts: pa.Array, size: int) -> Suffixes:
    words = words_of(texts)
    hashes = word_hashes(words)
    run = size // 2
    runs, reach = window_hashes(hashes, run), size - run + 1
    least = slide(np.minimum, runs, reach)
    n = max(len(words) - size + 1, 0)
    row, at = words.row_of()[:n], np.arange(n)
    inside = at + size <= words.rows[1:][row]
    # A run is in use where it is the least one of a suffix around it.
    around = np.zeros(n + 2 * (reach - 1), np.uint64)
    around[reach - 1:n + reach - 1] = np.where(inside, least, 0)
    places = runs[runs == slide(np.maximum, around, reach)] if n else runs[:0]
    row, at = row[inside], at[inside]
    paths = [window_hashes(hashes, depth)[at] for depth in depths(size)]
    return Suffixes(row, at - words.rows[row], mix(least[at]), paths, window_hashes(mix(hashes), size)[at], mix(places))


def path_order(path: np.ndarray, check: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal paths together, and where a new path begins in it."""
    order = np.argsort(path, kind="stable")
    same = path[order][1:] == path[order][:-1]
    if (same & (check[order][1:] != check[order][:-1])).any():
        order = np.lexsort((check, path))
        same = path[order][1:] == path[order][:-1]
    new = np.ones(len(order), bool)
    new[1:] = ~(same & (check[order][1:] == check[order][:-1]))
    return order, new


def alone(new: np.ndarray) -> np.ndarray:
    """Which leaves share their node with no other, given where new nodes begin."""
    return new & np.append(new[1:], True)[:len(new)]


def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in runs of at most PORTION_BYTES of text, one row at least."""
    for batch in batches:
        yield from slices(batch, limit=PORTION_BYTES)


def survey(texts: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A table of bits, whether runs of each bucket start suffixes in two places or more; and suffixes by depth and bucket of their prefix."""
    part_bits = BUCKET_BITS - PARTS.bit_length() + 1
    levels = len(depths(size))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefixes = np.zeros((levels, 1 << PREFIX_BITS), np.int64)
        for batch in portions(batches):
            found = []
            for part in slices(batch):
                suffixes = suffixes_of(part.column("text"), size)
                found.append((suffixes.places >> np.uint64(64 - BUCKET_BITS)).astype(np.uint32))
                for level, path in enumerate(suffixes.paths):
                    prefixes[level] += np.bincount(bucket_of(path), minlength=1 << PREFIX_BITS)
            buckets = np.sort(np.concatenate(found)) if found else np.zeros(0, np.uint32)
            # Two of a kind say as much as a thousand.
            third = np.zeros(len(buckets), bool)
            third[2:] = buckets[2:] == buckets[:-2]
            buckets = buckets[~third]
            cuts = np.searchsorted(buckets, np.arange(PARTS + 1, dtype=np.uint64) << np.uint64(part_bits))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(PARTS, dtype=np.int32)), pa.array([buckets[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()), pa.array([b""] * PARTS, pa.binary())],
                ["part", "buckets", "prefixes"])
        if prefixes.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(PARTS, dtype=np.int32)), pa.array([b""] * PARTS, pa.binary()), pa.array([p.tobytes() for p in prefixes.reshape(PARTS, -1)], pa.binary())],
                ["part", "buckets", "prefixes"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[int, np.ndarray] = {}
        prefixes: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, data, counts in zip(*[column.to_pylist() for column in batch.columns]):
                if counts:
                    prefixes[part] = prefixes.get(part, 0) + np.frombuffer(counts, np.int64)
                seen = tables.setdefault(part, np.zeros(1 << part_bits, np.uint8))
                buckets = np.frombuffer(data, np.uint32) & np.uint32((1 << part_bits) - 1)
                again = buckets[1:][buckets[1:] == buckets[:-1]]
                seen[buckets] = np.minimum(seen[buckets] + 1, 2)
                seen[again] = 2
        for part, seen in tables.items():
            counts = prefixes[part].tobytes() if part in prefixes else b""
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(seen > 1).tobytes()], pa.binary()), pa.array([counts], pa.binary())], ["part", "bits", "prefixes"])

    table = np.zeros((PARTS, 1 << (part_bits - 3)), np.uint8)
    prefixes = np.zeros((PARTS, levels << PREFIX_BITS >> PARTS.bit_length() - 1), np.int64)
    parts = texts.select("text").mapInArrow(spread, "part int, buckets binary, prefixes binary").repartition(PARTS, "part").mapInArrow(gather, "part int, bits binary, prefixes binary")
    for row in parts.toLocalIterator():
        table[row["part"]] = np.frombuffer(row["bits"], np.uint8)
        if row["prefixes"]:
            prefixes[row["part"]] = np.frombuffer(row["prefixes"], np.int64)
    return table.ravel(), prefixes.reshape(levels, -1)


def bucket_of(path: np.ndarray) -> np.ndarray:
    return (path >> np.uint64(64 - PREFIX_BITS)).astype(np.int64)


def group_of(paths: list[np.ndarray], grows: np.ndarray, groups: int) -> np.ndarray:
    """The group of each suffix: that of its shortest prefix that need not grow."""
    prefix = paths[-1]
    for level in range(len(paths) - 2, -1, -1):
        prefix = np.where(grows[level][bucket_of(paths[level])], prefix, paths[level])
    return (mix(prefix) % np.uint64(groups)).astype(np.int32)


def intervals(owner: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join suffix starts into spans of words: owner, first word, and the word after the last."""
    order = np.lexsort((at, owner))
    owner, at = owner[order], at[order]
    new = np.concatenate([[True], (owner[1:] != owner[:-1]) | (at[1:] > at[:-1] + 1)])[:len(at)]
    last = np.concatenate([new[1:], [True]])[:len(at)]
    return owner[new], at[new], at[last] + size


def pack(*columns: np.ndarray) -> bytes:
    """Columns of equal length as bytes, one after the other."""
    return b"".join(c.tobytes() for c in columns)


def dealt_suffixes(texts: DataFrame, size: int) -> DataFrame:
    """Suffixes that may repeat, packed by `group`, and the spans `known` to repeat within a batch."""
    spark = texts.sparkSession
    bits, prefixes = survey(texts, size)
    n = int(prefixes[0].sum())
    groups = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), n // GROUP_SUFFIXES + 1)
    table = spark.sparkContext.broadcast((bits, prefixes > n // (groups * PREFIXES_IN_GROUP)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, grows = table.value
        for batch in portions(batches):
            found = []
            for part in slices(batch):
                suffixes = suffixes_of(part.column("text"), size)
                bucket = suffixes.run >> np.uint64(64 - BUCKET_BITS)
                held = (bits[bucket >> np.uint64(3)] >> (np.uint64(7) - (bucket & np.uint64(7))).astype(np.uint8)) & 1 > 0
                paths = [path[held] for path in suffixes.paths]
                found.append((part.column("id").to_numpy()[suffixes.row[held]], suffixes.at[held].astype(np.int32), group_of(paths, grows, groups), paths[-1], suffixes.check[held]))
            owner, at, group, path, check = map(np.concatenate, zip(*found))
            order, first = path_order(path, check)
            owner, at, group, path, check = owner[order], at[order], group[order], path[order], check[order]
            single = alone(first)
            # Repeats within the batch are settled here; one of each goes on, for the sake of other batches.
            known_owner, known_at, known_end = intervals(owner[~single], at[~single], size)
            known_group = (mix(known_owner.view(np.uint64)) % np.uint64(groups)).astype(np.int32)
            settled = ~single[first]
            owner, at, group, path, check = owner[first], at[first], group[first], path[first], check[first]
            at = np.where(settled, -1, at).astype(np.int32)
            order, known = np.argsort(group, kind="stable"), np.argsort(known_group, kind="stable")
            owner, at, group, path, check = owner[order], at[order], group[order], path[order], check[order]
            known_owner, known_at, known_end, known_group = known_owner[known], known_at[known].astype(np.int32), known_end[known].astype(np.int32), known_group[known]
            numbers = np.arange(groups + 1)
            cuts, known_cuts = np.searchsorted(group, numbers), np.searchsorted(known_group, numbers)
            used = np.flatnonzero((np.diff(cuts) > 0) | (np.diff(known_cuts) > 0))
            yield pa.RecordBatch.from_arrays([
                pa.array(used.astype(np.int32)),
                pa.array([pack(path[a:b], check[a:b], owner[a:b], at[a:b]) for a, b in zip(cuts[used], cuts[used + 1])], pa.binary()),
                pa.array([pack(known_owner[a:b], known_at[a:b], known_end[a:b]) for a, b in zip(known_cuts[used], known_cuts[used + 1])], pa.binary()),
            ], ["group", "suffixes", "known"])

    return texts.mapInArrow(deal, "group int, suffixes binary, known binary")


def repeated_spans(texts: DataFrame, size: int) -> DataFrame:
    """`id` and `spans` (first word, word after the last) of all repeated passages.

    `texts` has a 64-bit `id` for each different text and the text itself.
    """

    def unpack(rows: list[bytes], *kinds: type) -> list[np.ndarray]:
        width = sum(np.dtype(k).itemsize for k in kinds)
        columns: list[list[np.ndarray]] = [[np.zeros(0, k)] for k in kinds]
        for data in rows:
            n, start = len(data) // width, 0
            for column, kind in zip(columns, kinds):
                column.append(np.frombuffer(data, kind, n, start))
                start += n * np.dtype(kind).itemsize
        return [np.concatenate(c) for c in columns]

    def subtree(group: pa.Table) -> pa.Table:
        path, check, owner, at = unpack(group.column("suffixes").to_pylist(), np.uint64, np.uint64, np.int64, np.int32)
        order, new = path_order(path, check)
        owner, at = owner[order], at[order]
        deep = ~alone(new) & (at >= 0)
        found = intervals(owner[deep], at[deep], size)
        known = unpack(group.column("known").to_pylist(), np.int64, np.int32, np.int32)
        columns = [np.concatenate([a, b]).astype(kind) for a, b, kind in zip(found, known, (np.int64, np.int32, np.int32))]
        return pa.table(dict(zip(("id", "first", "end"), columns)))

    spans = dealt_suffixes(texts, size).groupBy("group").applyInArrow(subtree, "id long, first int, end int")
    return spans.groupBy("id").agg(F.array_sort(F.collect_set(F.struct("first", "end"))).alias("spans"))


def covered(words_in_row: int, spans: list[dict]) -> np.ndarray:
    """Which of a row's words lie in a span."""
    steps = np.zeros(words_in_row + 1, np.int64)
    if spans:
        ends = np.array([(s["first"], s["end"]) for s in spans])
        np.add.at(steps, ends[:, 0], 1)
        np.add.at(steps, ends[:, 1], -1)
    return np.cumsum(steps)[:-1] > 0


def remove_repeats(docs: DataFrame, text: str = "text", size: int = 35) -> DataFrame:
    """Cut every passage of `size` words or more that occurs anywhere else out of each text.

    All occurrences go, the first included, along with the white space after
    each word. Adds `n_words` and `n_removed`, replacing columns of those
    names. NULL texts stay NULL and hold no words. Repeated rows repeat each
    other, so they lose everything if they have `size` words.
    """
    bound_batches(docs.sparkSession)
    kept = [f for f in docs.schema.fields if f.name not in ("n_words", "n_removed")]
    text_id, spans_name = spare_name("id", docs.columns), spare_name("spans", docs.columns)
    rows = docs.select(*[F.col(f"`{f.name}`") for f in kept]).withColumn(text_id, F.xxhash64(F.col(text)))
    spans = checkpointed(repeated_spans(rows.select(F.col(text_id).alias("id"), F.col(text).alias("text")), size)).withColumnsRenamed({"id": text_id, "spans": spans_name})
    schema = T.StructType([*kept, T.StructField("n_words", T.LongType(), False), T.StructField("n_removed", T.LongType(), False)])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                column = part.column(text)
                words = words_of(column)
                n = np.diff(words.rows)
                spans = part.column(spans_name).to_pylist()
                gone = np.concatenate([covered(k, s) for k, s in zip(n, spans)]) if len(words) else np.zeros(0, bool)
                data, offsets = text_bytes(column)
                # A word's stretch goes on to the next word of its text, or to the text's end.
                stop = np.append(words.starts[1:], 0)
                last = words.rows[1:][n > 0] - 1
                stop[last] = offsets[1:][n > 0]
                steps = np.zeros(len(data) + 1, np.int8)
                np.add.at(steps, words.starts[gone], 1)
                np.add.at(steps, stop[gone], -1)
                keep = np.cumsum(steps[:-1], dtype=np.int8) == 0
                ends = np.concatenate([[0], np.cumsum(keep)])[offsets]
                left = data[keep].tobytes()
                texts = pa.array([None if not valid else left[a:b].decode() for valid, a, b in zip(column.is_valid().to_pylist(), ends, ends[1:])], pa.string())
                removed = np.concatenate([[0], np.cumsum(gone)])[words.rows]
                yield pa.RecordBatch.from_arrays(
                    [texts if f.name == text else part.column(f.name) for f in kept] + [pa.array(n.astype(np.int64)), pa.array(np.diff(removed).astype(np.int64))],
                    schema.names)

    return rows.join(spans, text_id, "left").select(*[f"`{f.name}`" for f in kept], spans_name).mapInArrow(cut, schema)
