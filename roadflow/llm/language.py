"""Language identification: multinomial naive Bayes over hashed character n-grams.

Character runs of one to three characters are hashed to a fixed number of
buckets. Fitting counts them for each language on the executors and sums the
counts in Spark; the matrix of log probabilities (languages x buckets) has a
fixed size for each language and is broadcast. Scoring adds its rows up for
whole batches of texts in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.llm.words import slices

BUCKET_BITS = 16
ORDERS = (1, 2, 3)
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    prior: np.ndarray  # log share of the texts in each language
    log_prob: np.ndarray  # buckets x languages


def characters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of lower-cased texts, each text followed by a zero for each order, and where texts start."""
    gap = "\0" * len(ORDERS)
    texts = [(t or "").lower() for t in texts]
    points = np.frombuffer((gap.join(texts) + gap).encode("utf-32-le", "surrogatepass"), np.uint32)
    return points, np.concatenate([[0], np.cumsum([len(t) + len(gap) for t in texts])])


def buckets(points: np.ndarray) -> Iterator[np.ndarray]:
    """For each order, the bucket of the n-gram that starts at each character."""
    h = np.zeros(len(points), np.uint32)
    for order in range(max(ORDERS)):
        shifted = np.zeros_like(points)
        shifted[:len(points) - order] = points[order:]
        h = (h ^ shifted) * np.uint32(0x9E3779B1)
        h ^= h >> np.uint32(15)
        if order + 1 in ORDERS:
            yield (h + np.uint32(order)) & np.uint32((1 << BUCKET_BITS) - 1)


def fit(docs: DataFrame, text: str = "text", language: str = "lang", smoothing: float = 0.1) -> LanguageModel:
    """Count n-grams for each language over all given rows; rows without text or language teach nothing."""
    size = 1 << BUCKET_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        rows: dict[str, int] = {}
        for batch in batches:
            for part in slices(batch):
                codes, names = pd.factorize(part.column("language").to_pandas())
                points, starts = characters(part.column("text").to_pylist())
                row = np.repeat(codes, np.diff(starts))
                real = points != 0
                row = row[real] * size
                sums = np.zeros(len(names) * size, np.int64)
                for bucket in buckets(points):
                    sums += np.bincount(row + bucket[real], minlength=len(sums))
                for i, name in enumerate(names):
                    total[name] = total.get(name, 0) + sums[i * size:(i + 1) * size]
                    rows[name] = rows.get(name, 0) + int((codes == i).sum())
        for name, sums in total.items():
            used = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * (len(used) + 1)), pa.array(np.append(used, -1)), pa.array(np.append(sums[used], rows[name]))],
                ["language", "bucket", "n"])

    learned = docs.select(F.col(text).alias("text"), F.col(language).alias("language")).where("text IS NOT NULL AND language IS NOT NULL")
    # At most one row for each language and bucket reaches the driver.
    sums = learned.mapInArrow(count, "language string, bucket long, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(sums["language"].unique())
    column = sums["language"].map({name: i for i, name in enumerate(names)}).to_numpy(np.int64)
    bucket, n = sums["bucket"].to_numpy(), sums["n"].to_numpy(float)
    prior, counts = np.zeros(len(names)), np.full((size, len(names)), smoothing)
    prior[column[bucket < 0]] = n[bucket < 0]
    counts[bucket[bucket >= 0], column[bucket >= 0]] += n[bucket >= 0]
    return LanguageModel(names, np.log(prior / max(prior.sum(), 1)), np.log(counts / counts.sum(0)).astype(np.float32))


def predict(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add `lang_pred`, the likeliest language, and `score`, its posterior probability.

    Texts that are NULL or hold no letter, and all texts if nothing was
    learned, get `und` and score 0. Ties go to the first language by name.
    Columns of those two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [f for f in docs.schema.fields if f.name not in ("lang_pred", "score")]
    schema = T.StructType([*kept, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    kept = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            for part in slices(batch, text):
                texts = part.column(text).to_pylist()
                known = np.array([bool(model.languages) and t is not None and any(map(str.isalpha, t)) for t in texts], bool)
                best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
                if known.any():
                    points, starts = characters(texts)
                    sums = np.zeros((len(points), len(model.languages)), np.float32)
                    for bucket in buckets(points):
                        sums += model.log_prob[bucket]
                    sums[points == 0] = 0
                    total = np.add.reduceat(sums, starts[:-1], axis=0, dtype=np.float64) + model.prior
                    top = total.argmax(1)
                    best[known] = top[known]
                    score[known] = (1 / np.exp(total - total.max(1, keepdims=True)).sum(1))[known]
                yield pa.RecordBatch.from_arrays([part.column(c) for c in kept] + [pa.array(names[best], pa.string()), pa.array(score)], schema.names)

    return docs.select(*[f"`{c}`" for c in kept]).mapInArrow(run, schema)
