"""Near-duplicates by SimHash fingerprints, found with vantage-point trees.

Two fingerprints at most k bits apart agree on at least one of k + 1 blocks of
bits, so there is one tree for each block value. Within it, fingerprints are
dealt to shards by their Hamming distance to a vantage point; those whose ball
of radius k crosses a shard's upper boundary are queried in the next shard
too. Each shard is searched by further vantage points: branches that the
triangle inequality rules out are skipped, which loses no pair. Shards pass on
the smallest member of each linked group, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.llm.tables import bound_batches
from roadflow.llm.words import slices, words_of
from roadflow.session import checkpointed

SEED = 42
VANTAGE = np.uint64(0x5DEECE66D1CE4E5B)
LEAF = 256


def fingerprints_of(texts: pa.Array, size: int) -> np.ndarray:
    """The 64-bit SimHash of each text's word shingles; a text without words gets 0."""
    words = words_of(texts, lower=True, joined=True)
    first, last = words.rows[:-1], words.rows[1:]
    n = np.where(last > first, np.maximum(last - first - size + 1, 1), 0)
    offsets = np.concatenate([[0], np.cumsum(n)])
    start = np.arange(offsets[-1]) + np.repeat(first - offsets[:-1], n)
    end = np.minimum(start + size, np.repeat(last, n)) - 1
    data, digest = words.data.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(data[a:b], SEED) for a, b in zip(words.starts[start].tolist(), words.ends[end].tolist())), np.uint64, len(start))
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    out = np.zeros(len(texts), np.uint64)
    if len(start):
        filled = np.flatnonzero(n)
        ones = np.add.reduceat(bits, offsets[filled], axis=0, dtype=np.int32)
        out[filled] = np.packbits(2 * ones > n[filled, None], axis=1, bitorder="little").view("<u8").ravel()
    return out


def with_fingerprints(docs: DataFrame, text: str = "text", size: int = 4, name: str = "fingerprint") -> DataFrame:
    """Replace the text by the fingerprint of its lower-cased word shingles, as a signed 64-bit number.

    Repeated shingles count each time; a text of fewer words is one shingle.
    """
    bound_batches(docs.sparkSession)
    kept = [f for f in docs.schema.fields if f.name not in (text, name)]
    schema = T.StructType([*kept, T.StructField(name, T.LongType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                found = pa.array(fingerprints_of(part.column(text), size).view(np.int64))
                yield pa.RecordBatch.from_arrays([part.column(f.name) for f in kept] + [found], schema.names)

    return docs.select(*[f"`{f.name}`" for f in kept], f"`{text}`").mapInArrow(run, schema)


def near_pairs(points: np.ndarray, at: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of the chosen points within `radius` bits, by vantage points; some come twice."""
    todo = [at]
    while todo:
        at = todo.pop()
        if len(at) > LEAF:
            distance = np.bitwise_count(points[at] ^ points[at[0]]).astype(np.int64)
            middle = int(np.median(distance))
            # A far point within reach of a near one has that one in this band below the boundary.
            far = distance > middle - radius
            # Where the branches overlap too much, comparing all points is the shorter way.
            if far.sum() <= 0.8 * len(at):
                todo += [at[distance <= middle], at[far]]
                continue
        for first in range(0, len(at), LEAF):
            left = at[first:first + LEAF]
            for second in range(first, len(at), 4096):
                right = at[second:second + 4096]
                i, j = np.nonzero(np.bitwise_count(points[left][:, None] ^ points[right]) <= radius)
                yield left[i], right[j]


def merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Link the groups of a[i] and b[i]; `root` leads each point to the smallest of its group."""
    while True:
        while (up := root[root] != root).any():
            root[up] = root[root[up]]
        a, b = root[a], root[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))


def link_shard(points: np.ndarray, shards: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (point, smallest point of its group) within each shard; rows lie sorted by shard."""
    root = np.arange(len(points))
    edges = np.flatnonzero(np.concatenate([[True], shards[1:] != shards[:-1], [True]]))
    sizes = np.diff(edges)
    size_at = np.repeat(sizes, sizes)
    small = size_at <= LEAF // 8
    for step in range(1, LEAF // 8):
        i = np.flatnonzero(small[:-step] & (shards[:-step] == shards[step:]))
        if not len(i):
            break
        i = i[np.bitwise_count(points[i] ^ points[i + step]) <= radius]
        merge(root, i, i + step)
    for k in np.flatnonzero(sizes > LEAF // 8):
        for a, b in near_pairs(points, np.arange(edges[k], edges[k + 1]), radius):
            merge(root, a, b)
    merge(root, root[:0], root[:0])
    linked = np.flatnonzero(root != np.arange(len(root)))
    return points[linked], points[root[linked]]


def near_links(distinct: DataFrame, radius: int = 4, name: str = "fingerprint") -> DataFrame:
    """Links `a`, `b` that join all distinct fingerprints within `radius` bits into their groups."""
    width = 2 * radius

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = [64 * i // (radius + 1) for i in range(radius + 2)]
        for batch in batches:
            points = batch.column(0).to_numpy().view(np.uint64)
            distance = np.bitwise_count(points ^ VANTAGE).astype(np.uint64)
            ring, crosses = distance // width, distance % width >= width - radius
            for block, (low, high) in enumerate(zip(bounds, bounds[1:])):
                value = (points >> np.uint64(low)) & np.uint64((1 << (high - low)) - 1)
                tree = (value * np.uint64(radius + 1) + np.uint64(block)) * np.uint64(64 // width + 2)
                for shard, held in ((tree + ring, points), ((tree + ring + np.uint64(1))[crosses], points[crosses])):
                    yield pa.RecordBatch.from_arrays([pa.array(shard.view(np.int64)), pa.array(held.view(np.int64))], ["shard", "point"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards, points = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            shards = np.concatenate([shards, batch.column(0).to_numpy()])
            points = np.concatenate([points, batch.column(1).to_numpy().view(np.uint64)])
            # The last shard may go on in the next batch.
            whole = int(np.searchsorted(shards, shards[-1])) if len(shards) else 0
            if whole:
                yield links(points[:whole], shards[:whole])
            shards, points = shards[whole:], points[whole:]
        if len(shards):
            yield links(points, shards)

    def links(points: np.ndarray, shards: np.ndarray) -> pa.RecordBatch:
        a, b = link_shard(points, shards, radius)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return (
        distinct.select(name).mapInArrow(deal, "shard long, point long")
        .repartition("shard").sortWithinPartitions("shard").mapInArrow(link, "a long, b long").distinct()
    )


def smallest_reachable(links: DataFrame) -> DataFrame:
    """`node`, `root` for every linked node: the smallest node it can reach.

    Every round gives each node the smallest neighbour known so far and links
    its larger neighbours to that one, until nothing changes; the number of
    rounds grows with the logarithm of the longest chain.
    """
    edges = checkpointed(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node != root").distinct())
    while True:
        both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("node", "least").alias("least"))
        # All neighbours of a node, and the node itself, hang on to the smallest of them.
        moved = both.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        after = checkpointed(moved.union(least.withColumnRenamed("least", "root")).where("node > root").distinct())
        mark = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if mark(after) == mark(edges):
            return after
        edges = after


def with_components(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 4, radius: int = 4) -> DataFrame:
    """`key`, `fingerprint` and `component_id`, the smallest key reachable over links of at most `radius` bits.

    NULL and empty texts have fingerprint 0 and link like any other. Equal
    texts, repeated rows and ties all fall into one component. Rows with a
    NULL key take part and get their component's smallest key.
    """
    marked = checkpointed(with_fingerprints(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), size=size))
    distinct = checkpointed(marked.groupBy("fingerprint").agg(F.min("key").alias("first")))
    roots = smallest_reachable(near_links(distinct, radius))
    placed = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    components = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    named = placed.join(components, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")
