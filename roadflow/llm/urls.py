"""URL filters: domain rules, and a character language-model ratio for all other URLs.

Two variable-order Markov models, one of accepted and one of rejected URL
texts, give each character a probability from its last five, four, ... zero
predecessors, blended by how much was seen after each of them. A URL is
rejected when the difference of the two log-likelihoods for each character
passes a threshold calibrated on accepted texts that the models did not see;
one that is likelier as an accepted text never is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.llm.tables import spare_name
from roadflow.llm.words import BASE, BYTE_CODES, mix, slices, text_bytes

ORDER = 5
START, END = 2, 3  # control characters around each text
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_of(url: Column) -> Column:
    """From the first `://` up to `/`, `?`, `#` or the end, A-Z lower-cased; empty without `://`."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(rest, CAPITALS, CAPITALS.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; empty without `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def query_of(url: Column) -> Column:
    """From the first `?` after the host or path up to `#` or the end; empty without one."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^?#]*(\?[^#]*)", 1)


def wording(host: Column, path: Column, query: Column, rules: list[str]) -> Column:
    """The URL's text without what the rules decide by, lest the models learn the rules back.

    Left out are domain labels that rules name, at the host's end, and leading
    folders under a domain where a rule tells folders apart. Digits of path
    and query become 0.
    """
    split = [rule.partition("/")[::2] for rule in rules]
    named = "|".join(sorted({re.escape(label) for domain, _ in split for label in domain.split(".") if label}))
    left = F.regexp_replace(host, rf"(^|\.)({named})(\.({named}))*$", "") if named else host
    rest = path
    for depth, domain in sorted({(len(start.strip("/").split("/")), domain) for domain, start in split if start.strip("/")}):
        rest = F.when((host == domain) | host.endswith("." + domain), F.regexp_replace(path, f"^(/[^/]*){{1,{depth}}}(?=/)", "")).otherwise(rest)
    return F.concat(left, F.regexp_replace(F.concat(rest, query), "[0-9]", "0"))


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of the rules (like `example.org/en/`) that fits the host or a parent domain, and the path's start."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, start = rule.partition("/")
        found = F.when(((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start), rule).otherwise(found)
    return found


@dataclass
class MarkovModel:
    """Counts after hashed contexts: `grams` (context and next byte), `contexts`, and how many different bytes followed."""

    grams: np.ndarray
    gram_counts: np.ndarray
    contexts: np.ndarray
    context_counts: np.ndarray
    followers: np.ndarray

    def log_likelihood(self, data: np.ndarray) -> np.ndarray:
        """log P of each byte after its predecessors (Witten-Bell smoothing from order 0 up)."""
        p = np.full(len(data), 1 / 256)
        for context, gram in context_hashes(data):
            seen, different = lookup(self.contexts, self.context_counts, context), lookup(self.contexts, self.followers, context)
            p = (lookup(self.grams, self.gram_counts, gram) + different * p) / np.maximum(seen + different, 1) + (seen == 0) * p
        return np.log(p)


def lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    if not len(keys):
        return np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0).astype(float)


def context_hashes(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, hashes of every byte's context and of context and byte together."""
    context = np.zeros(len(data), np.uint64)
    for order in range(ORDER + 1):
        if order:
            before = np.zeros(len(data), np.uint64)
            before[order:] = BYTE_CODES[data[:-order]]
            context = mix(context * np.uint64(BASE) + before)
        yield context, mix(context ^ BYTE_CODES[data] * np.uint64(2 * order + 3))


def framed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, each between start and end marks, and the row of each byte (-1 for start marks)."""
    data, offsets = text_bytes(texts)
    rows = np.arange(len(offsets) - 1)
    size = np.diff(offsets) + ORDER + 1
    starts = np.concatenate([[0], np.cumsum(size)])
    out, row = np.full(starts[-1], START, np.uint8), np.full(starts[-1], -1)
    at = np.arange(len(data)) + np.repeat((rows + 1) * ORDER + rows, np.diff(offsets))
    out[at], row[at] = data, np.repeat(rows, np.diff(offsets))
    out[starts[1:] - 1], row[starts[1:] - 1] = END, rows
    return out, row


def train(texts: list[str]) -> MarkovModel:
    data, row = framed(pa.array(texts, pa.string()))
    grams, contexts, follows = [], [], []
    for context, gram in context_hashes(data):
        context, gram = context[row >= 0], gram[row >= 0]
        grams.append(gram)
        contexts.append(context)
        follows.append(context[np.unique(gram, return_index=True)[1]])
    grams, gram_counts = np.unique(np.concatenate(grams), return_counts=True)
    contexts, context_counts = np.unique(np.concatenate(contexts), return_counts=True)
    return MarkovModel(grams, gram_counts, contexts, context_counts, np.unique(np.concatenate(follows), return_counts=True)[1])


@dataclass
class UrlModel:
    accepted: MarkovModel
    rejected: MarkovModel
    threshold: float = np.inf

    def ratio(self, texts: pa.Array) -> np.ndarray:
        """How much likelier each text is as a rejected one, for each character."""
        data, row = framed(texts)
        real = row >= 0
        difference = (self.rejected.log_likelihood(data) - self.accepted.log_likelihood(data))[real]
        return np.bincount(row[real], difference, len(texts)) / np.bincount(row[real], minlength=len(texts))


def fit(labelled: DataFrame, text: str = "text", accepted: str = "accepted", max_texts: int = 20_000, false_rejections: float = 0.01) -> UrlModel:
    """Fit both models on at most `max_texts` different texts each, taken by hash.

    Each fifth accepted text is held back to set the threshold, which at most
    the given share of them passes. Without texts on either side nothing is
    ever rejected.
    """
    distinct = labelled.select(F.col(text).alias("text"), F.col(accepted).alias("accepted")).dropna().distinct()
    taken = {
        side: [r["text"] for r in distinct.where(F.col("accepted") == side).orderBy(F.xxhash64("text"), "text").limit(max_texts).collect()]
        for side in (True, False)
    }
    model = UrlModel(train([t for i, t in enumerate(taken[True]) if i % 5]), train(taken[False]))
    if taken[False] and (held := taken[True][::5]):
        model.threshold = max(0.0, float(np.quantile(model.ratio(pa.array(held, pa.string())), 1 - false_rejections, method="higher")))
    return model


def score(rows: DataFrame, model: UrlModel, text: str = "text", name: str = "ratio") -> DataFrame:
    """Add each text's log-likelihood difference for each character; NULL counts as empty.

    Texts are scored a megabyte at a time, so long ones take no more memory than short ones.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)
    kept = [f for f in rows.schema.fields if f.name != name]
    schema = T.StructType([*kept, T.StructField(name, T.DoubleType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                yield pa.RecordBatch.from_arrays(
                    [part.column(f.name) for f in kept] + [pa.array(shared.value.ratio(part.column(text)))], schema.names)

    return rows.select(*[f"`{f.name}`" for f in kept]).mapInArrow(run, schema)


def judge(
    pages: DataFrame, allow: list[str], block: list[str], url: str = "url", max_texts: int = 20_000,
) -> DataFrame:
    """Add host, path, rule and verdict (`allow` or `block`) to pages.

    Pages that a rule fits get its verdict and teach the models; the models
    judge the rest. They read host, path and query, except what rules decide by.
    Columns of the added names are replaced.
    """
    host, path = host_of(F.col(url)), path_of(F.col(url))
    judged = pages.withColumns({"host": host, "path": path}).withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*allow, *block]))
    wording_name, ratio = spare_name("wording", judged.columns), spare_name("ratio", judged.columns)
    judged = judged.withColumn(wording_name, wording(F.col("host"), F.col("path"), query_of(F.col(url)), [*allow, *block]))
    allowed = F.col("rule").isin(allow)
    model = fit(judged.where("rule IS NOT NULL").select(F.col(wording_name).alias("text"), allowed.alias("accepted")), max_texts=max_texts)
    verdict = F.when(F.col("rule").isNotNull(), allowed).otherwise(F.col(ratio) <= model.threshold)
    return score(judged, model, wording_name, ratio).withColumn("verdict", F.when(verdict, "allow").otherwise("block")).drop(wording_name, ratio)
