"""Toxicity scores from a factorization machine over hashed terms.

A text is the set of its lower-cased letter runs, hashed to 2**20 terms. The
model adds a weight for each term and, for each pair of terms, the product of
their factor vectors, so a word can count only in the company of another one.
It is fitted on a bounded sample of labelled texts; scoring needs only the
terms that the fit kept, a table of fixed size, which is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.llm.tables import bound_batches
from roadflow.llm.words import NOT_LETTER, slices, word_hashes, words_of

TERM_BITS = 20

# How strongly factors may be pulled to zero: from pairs that matter much to pairs that hardly count.
FACTOR_DECAYS = (1e-3, 3e-3, 1e-1)


@dataclass
class FactorizationMachine:
    terms: np.ndarray  # sorted hashed terms that the model knows
    bias: float
    weights: np.ndarray
    factors: np.ndarray  # terms x factors

    def score(self, rows: np.ndarray, terms: np.ndarray, n: int) -> np.ndarray:
        """Probability of label 1 for n texts, given their distinct (row, known term number) pairs."""
        linear = np.bincount(rows, self.weights[terms], n)
        pairs = np.zeros(n)
        for column in self.factors.T:
            value = column[terms]
            pairs += np.bincount(rows, value, n) ** 2 - np.bincount(rows, value * value, n)
        return 1 / (1 + np.exp(-np.clip(self.bias + linear + pairs / 2, -30, 30)))


def distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, hashed term) pairs of the texts, in order."""
    words = words_of(texts, lower=True, blank=NOT_LETTER)
    pairs = np.sort((words.row_of().astype(np.uint64) << np.uint64(TERM_BITS)) | (word_hashes(words) >> np.uint64(64 - TERM_BITS)))
    pairs = pairs[np.concatenate([[True], pairs[1:] != pairs[:-1]])] if len(pairs) else pairs
    return (pairs >> np.uint64(TERM_BITS)).astype(np.int64), (pairs & np.uint64((1 << TERM_BITS) - 1)).astype(np.int64)


def fit(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
    max_rows: int = 20_000, max_terms: int = 2048, n_factors: int = 4, steps: int = 120, decay: float = 1e-4,
) -> FactorizationMachine:
    """Fit on at most `max_rows` labelled texts, chosen by a hash of their key.

    `labels` gives 0 or 1 for a key; rows with a NULL are left out. The
    `max_terms` terms most unevenly spread over the two labels take part.
    Each fifth text is held back to choose how freely pairs of terms may count;
    the chosen model is then fitted on all of them.
    Without both labels present, every text gets the share of label 1.
    """
    bound_batches(docs.sparkSession)
    chosen = (
        labels.select(F.col(key).alias("key"), F.col(label).cast("double").alias("label")).dropna()
        .orderBy(F.xxhash64("key"), "key", "label").limit(max_rows)
    )

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows, terms = distinct_terms(part.column("text"))
                offsets = np.searchsorted(rows, np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("label"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(terms.astype(np.int32)))], ["label", "terms"])

    # The sample has at most max_rows small rows, hence the broadcast.
    sample = (
        docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")
        .select("text", "label").mapInArrow(features, "label double, terms array<int>").toArrow()
    )
    y = sample.column("label").to_numpy()
    if len(y) == 0 or y.min() == y.max():
        share = np.clip(y.mean() if len(y) else 0.0, 1e-6, 1 - 1e-6)
        return FactorizationMachine(np.zeros(0, np.int64), float(np.log(share / (1 - share))), np.zeros(0), np.zeros((0, n_factors)))
    lists = sample.column("terms").combine_chunks()
    rows = np.repeat(np.arange(len(y)), np.diff(lists.offsets.to_numpy()))
    terms = lists.flatten().to_numpy().astype(np.int64)
    known = uneven_terms(terms, y[rows], y, max_terms)
    at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
    hit = known[at] == terms
    rows, terms = rows[hit], at[hit]
    held = np.arange(len(y)) % 5 == 0
    inside = ~held[rows]

    def loss(factor_decay: float) -> float:
        model = train(known, (np.cumsum(~held) - 1)[rows[inside]], terms[inside], y[~held], n_factors, steps, decay, factor_decay)
        p = model.score((np.cumsum(held) - 1)[rows[~inside]], terms[~inside], held.sum())
        return -float(np.log(np.where(y[held] > 0, p, 1 - p)).mean())

    return train(known, rows, terms, y, n_factors, steps, decay, min(FACTOR_DECAYS, key=loss) if n_factors else 0.0)


def uneven_terms(terms: np.ndarray, label: np.ndarray, y: np.ndarray, limit: int) -> np.ndarray:
    """The terms whose share of label 1 is furthest from the share overall, in standard errors."""
    n, ones, share = np.bincount(terms), np.bincount(terms, label), y.mean()
    z = np.abs(ones - n * share) / np.sqrt(np.maximum(n, 1) * share * (1 - share) + 1)
    z[n < 3] = 0
    top = np.argsort(-z, kind="stable")[:limit]
    return np.sort(top[z[top] > 0]) if (z[top] > 0).any() else np.sort(top)


def train(known: np.ndarray, rows: np.ndarray, terms: np.ndarray, y: np.ndarray, n_factors: int, steps: int, decay: float, factor_decay: float) -> FactorizationMachine:
    """Minimise the log loss by Adam on all sampled rows; the same input gives the same model."""
    share, k, n = np.clip(y.mean(), 1e-6, 1 - 1e-6), len(known), len(y)
    pull = np.concatenate([[0], np.full(k, decay), np.full(k * n_factors, factor_decay)])
    start = np.random.default_rng(7).normal(0, 0.05, (k, n_factors))
    at = np.concatenate([[np.log(share / (1 - share))], np.zeros(k), start.ravel()])
    first, second = np.zeros_like(at), np.zeros_like(at)
    for step in range(1, steps + 1):
        model = FactorizationMachine(known, at[0], at[1:k + 1], at[k + 1:].reshape(k, n_factors))
        error = (model.score(rows, terms, n) - y) / n
        each = error[rows]
        slope = [[error.sum()], np.bincount(terms, each, k)]
        factors = np.empty((k, n_factors))
        for f, column in enumerate(model.factors.T):
            value = column[terms]
            factors[:, f] = np.bincount(terms, each * (np.bincount(rows, value, n)[rows] - value), k)
        slope = np.concatenate([*slope, factors.ravel()]) + pull * at
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        at = at - 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return FactorizationMachine(known, float(at[0]), at[1:k + 1], at[k + 1:].reshape(k, n_factors))


def score(docs: DataFrame, model: FactorizationMachine, text: str = "text", name: str = "score") -> DataFrame:
    """Add each whole text's probability of label 1; texts without a known term get the model's base rate."""
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [f for f in docs.schema.fields if f.name != name]
    schema = T.StructType([*kept, T.StructField(name, T.DoubleType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        number = np.full(1 << TERM_BITS, -1, np.int32)
        number[model.terms] = np.arange(len(model.terms))
        for batch in batches:
            for part in slices(batch, text):
                rows, terms = distinct_terms(part.column(text))
                terms = number[terms]
                found = model.score(rows[terms >= 0], terms[terms >= 0], part.num_rows)
                yield pa.RecordBatch.from_arrays([part.column(f.name) for f in kept] + [pa.array(found)], schema.names)

    return docs.select(*[f"`{f.name}`" for f in kept]).mapInArrow(run, schema)
