"""Groups of spelling variants among the words of a corpus.

Two words are near if one inserted, deleted or replaced character turns one
into the other. Their letters then differ in two places at most. So letters are
seen as a set of (letter, how often it came before), which a near pair has in
common but for two elements. The sets are cut into PARTS parts by a hash: at
least PARTS - 2 of them are equal, and every choice of that many parts is a
signature to join on. Candidates are verified exactly.

Words with the same letters in another order are never near, and there are far
fewer sets of letters than words: signatures are made for each set once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.words import slices
from roadflow.session import checkpointed

WORD = re.compile("[A-Za-zÀ-ÿ]+")
PARTS = 6
# Distinct words that a task counts before it hands them on.
MAX_COUNTED = 300_000


def word_counts(docs: DataFrame, text: str = "text", min_chars: int = 6, min_count: int = 5) -> DataFrame:
    """Words (runs of Latin letters, A-Z in lower case) of whole texts and how often each occurs (`word`, `n`).

    NULL texts have no words. Words of fewer than `min_chars` characters or
    with fewer than `min_count` occurrences overall are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            found = [w for w in counts if len(w) >= min_chars]
            out = pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array([counts[w] for w in found], pa.int64())], ["word", "n"])
            counts.clear()
            return out

        for batch in batches:
            for part in slices(batch, text):
                for value in part.column(text).to_pylist():
                    # Bytes are lower-cased in A-Z only.
                    counts.update(WORD.findall(value.encode().lower().decode()) if value else ())
                if len(counts) > MAX_COUNTED:
                    yield counted()
        yield counted()

    words = docs.select(F.col(f"`{text}`").cast("string")).mapInArrow(run, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def letter_sets(words: DataFrame) -> DataFrame:
    """Each distinct set of letters once: sorted letters as `letters`, and its elements."""
    sets = words.select("letters").distinct()
    letter = F.split("letters", "")
    return sets.withColumn("elements", F.transform(letter, lambda c, i: F.concat(c, (i - F.array_position(letter, c)).cast("string"))))


def near_sets(sets: DataFrame) -> DataFrame:
    """Pairs of letter sets (`a` < `b`) that differ in one or two elements, each pair once."""
    def part(i: int):
        return F.xxhash64(F.array_join(F.filter("elements", lambda e: F.crc32(e.cast("binary")) % PARTS == i), ","))

    parts = sets.withColumn("parts", F.array(*[part(i) for i in range(PARTS)]))
    signatures = F.array(*[F.xxhash64(F.lit(n), *[F.col("parts")[i] for i in kept]) for n, kept in enumerate(combinations(range(PARTS), PARTS - 2))])
    signed = checkpointed(parts.select("letters", "elements", F.explode(signatures).alias("signature")))
    a = signed.select("signature", F.col("letters").alias("a"), F.col("elements").alias("a_elements"))
    b = signed.select("signature", F.col("letters").alias("b"), F.col("elements").alias("b_elements"))
    differing = F.size(F.array_except("a_elements", "b_elements")) + F.size(F.array_except("b_elements", "a_elements"))
    return a.join(b, "signature").where((F.col("a") < F.col("b")) & (differing <= 2)).select("a", "b").distinct()


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs of near words, with their counts (`word`, `n`, `near`, `near_n`); `words` has distinct words."""
    spelled = checkpointed(words.select("word", "n", F.array_join(F.array_sort(F.split("word", "")), "").alias("letters")))
    left = spelled.select(F.col("letters").alias("a"), "word", "n")
    right = spelled.select(F.col("letters").alias("b"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = near_sets(letter_sets(spelled)).join(left, "a").join(right, "b").where(F.levenshtein("word", "near", 1) == 1)
    both = F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def variants(words: DataFrame, factor: int = 5) -> DataFrame:
    """Each word with its usual form and the root of its group.

    `words` has distinct non-null words of one character or more (`word`) and
    their counts (`n`). `form` is the near word with the largest count, the
    smallest such word in a tie, if it is at least `factor` times as frequent,
    else NULL. `root` follows the forms to the last one; a word without a form
    is its own root. `n_near` counts near words, `form_n` is the form's count.
    """
    words = checkpointed(words.select("word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(words).groupBy("word").agg(best.alias("best"), F.count(F.lit(1)).alias("n_near"))
    fits = -F.col("best.rank") >= factor * F.col("n")
    formed = checkpointed(words.join(near, "word", "left").select(
        "word", F.when(fits, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(fits, -F.col("best.rank")).alias("form_n")))
    # Counts grow along the forms, so they end; each round doubles the steps that `root` has gone.
    roots = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        gone = checkpointed(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = gone.select("word", "root")
        if gone.where("moved").isEmpty():
            break
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
