"""Spelling variants against a comparison of all pairs of words; all words are made up for the tests."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from roadflow.llm import spelling


def near(a, b):
    """Whether one inserted, deleted or replaced character turns a into b."""
    a, b = sorted((a, b), key=len)
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[start + 1:] == b[start + 1:] if len(a) == len(b) else a[start:] == b[start + 1:])


def brute_force(counts, factor=5):
    close = {w: [] for w in counts}
    for a, b in combinations(counts, 2):
        if near(a, b):
            close[a].append(b)
            close[b].append(a)
    best = {w: min(close[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: b if b and counts[b] >= factor * counts[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(close[w]), counts.get(form[w])) for w, n in counts.items()}


def made_up_words():
    rnd = random.Random(4)
    found = {}
    for _ in range(40):
        word = "".join(rnd.choice("abcéno") for _ in range(rnd.randint(6, 9)))
        for size in (3000, 500, 90, 90, 15, 5):
            found[word] = size + rnd.randint(0, 1)
            at = rnd.randrange(len(word))
            word = word[:at] + rnd.choice(["", "a", "é", "xy"[:1] + word[at]]) + word[at + 1:]
    return {w: n for w, n in found.items() if len(w) > 1}


def test_variants_match_a_comparison_of_all_pairs(spark):
    counts = made_up_words() | {"listen": 50, "silent": 50, "enlist": 900, "ab": 9, "b": 90, "abc": 9}
    want = brute_force(counts)
    assert sum(form is not None for _, form, *_ in want) > 50 and any(root not in (word, form) for word, form, root, *_ in want)
    assert {tuple(r) for r in spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()} == want


def test_no_words(spark):
    assert spelling.variants(spark.createDataFrame([], "word string, n long")).count() == 0


@pytest.mark.parametrize("kept", [300_000, 3])
def test_words_of_whole_texts_are_counted(spark, monkeypatch, kept):
    monkeypatch.setattr(spelling, "MAX_COUNTED", kept)
    texts = [None, "", "12 --", "Größer GRÖSSER größer×x Ünique ünique", "streets Streets STREETS " * 60_000, "straße-name street_s streets"] * 2
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(3)
    want = Counter("".join(c.lower() if c.isascii() else c for c in w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    got = {r["word"]: r["n"] for r in spelling.word_counts(docs, min_chars=6, min_count=2).collect()}
    assert got == {w: n for w, n in want.items() if len(w) >= 6 and n >= 2}
