"""Quality rules whose cutoffs come with a bound on how many good texts they reject.

A text fails a rule when a measure, such as symbols for each word, lies above
the cutoff of its stratum. Labelled texts are split in two: one part proposes
candidates, the other tests them. A candidate is allowed only if an exact
binomial test, corrected for the number of tests made, shows that it rejects
less than the permitted share of good texts. The lowest allowed candidate
becomes the cutoff; a stratum without one, for want of labels, rejects nothing
by that rule. All steps are DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.session import checkpointed

BLANK_CHARS = " \t\n\x0b\x0c\r"
SYMBOLS = "[#*$%&|<>]"

# A text fails when one of these lies above its cutoff. A text without words has none of them (NULL):
# Spark may work out a value that several rules share before it looks at the condition around it.
MEASURES = {
    "symbols_per_word": lambda: F.try_divide("n_symbols", "n_words"),
    "repeated_share": lambda: F.try_divide("n_repeat_words", "n_words"),
    "repeated_lines_per_word": lambda: F.try_divide("n_dup_lines", "n_words"),
    "chars_per_word": lambda: F.try_divide("word_chars", "n_words"),
}


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add counts of words, their characters, symbols, repeated lines and repeated words.

    Repeated lines are lines with a word that equal an earlier line. Repeated
    words stand in a run of three words that occurs twice or more in the text.
    A NULL text has none of anything. The text itself is left out of the result.
    """
    spaced = squeezed = F.coalesce(F.col(text), F.lit(""))
    for blank in BLANK_CHARS:
        spaced = F.replace(spaced, F.lit(blank), F.lit(" ")) if blank != " " else spaced
        squeezed = F.replace(squeezed, F.lit(blank), F.lit(""))
    # Each step is a column of its own, so that no step is worked out twice.
    words, runs, sorted_runs = F.col("_words"), F.col("_runs"), F.col("_sorted")
    steps = docs.withColumn("_words", F.array_remove(F.split(spaced, " "), ""))
    steps = steps.withColumn("_runs", F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))))
    # Most texts repeat no run; only the others need to know where their runs stand.
    steps = steps.withColumn("_sorted", F.when(
        F.size(F.array_distinct(runs)) < F.size(runs),
        F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))))
    again = F.filter(F.transform(
        sorted_runs, lambda x, i: F.when((x["run"] == F.get(sorted_runs, i + 1)["run"])
                                         | ((i > 0) & (x["run"] == F.get(sorted_runs, F.greatest(i - 1, F.lit(0)))["run"])), x["at"])),
        lambda at: at.isNotNull())
    covered = F.aggregate(
        F.sort_array(again), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda done, at: F.struct((at + 3).alias("end"), (done["n"] + at + 3 - F.greatest(done["end"], at)).alias("n")))["n"]
    lines = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda line: F.ltrim(F.translate(line, BLANK_CHARS, " " * len(BLANK_CHARS))) != "")
    steps = steps.withColumn("_lines", lines)
    return steps.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(squeezed).cast("long"),
        "n_symbols": F.coalesce(F.regexp_count(F.col(text), F.lit(SYMBOLS)), F.lit(0)).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
    }).drop("_words", "_runs", "_sorted", "_lines", text)


def binomial_tail(n: Column, k: Column, p: float) -> Column:
    """log P(X <= k) for X ~ Binomial(n, p), added up term by term in logarithms."""
    odds = F.lit(p / (1 - p))
    start = n * F.log(F.lit(1 - p))
    return F.aggregate(
        F.sequence(F.lit(0), F.greatest(k.cast("int"), F.lit(0))),
        F.struct(start.alias("term"), F.lit(float("-inf")).alias("total")),
        lambda done, i: F.struct(
            (done["term"] + F.log(F.greatest(n - i, F.lit(1e-300)) / (i + 1) * odds)).alias("term"),
            (F.greatest(done["total"], done["term"]) + F.log1p(F.exp(-F.abs(done["total"] - done["term"])))).alias("total")),
    )["total"]


def cutoffs(
    measured: DataFrame, key: str = "key", stratum: str = "stratum", good: str = "good",
    limit: float = 0.02, confidence: float = 0.95, candidates: int = 24,
) -> DataFrame:
    """One row for each stratum and measure with its certified cutoff.

    `measured` holds labelled texts with their counts; `good` is 1 for texts
    to keep. At most `limit` of a stratum's good texts are rejected over all
    measures together, with the given confidence for all strata at once.
    Candidates are spread over the upper half of each measure's values in a
    fifth of the texts, taken by a hash of their key, and tested on the others,
    so that the bound is exact.
    """
    shares = [0.5 + 0.5 * i / candidates for i in range(candidates)] + [0.99, 0.995, 0.999]
    values = measured.where(F.col("n_words") > 0).select(
        (F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(5)) == 0).alias("proposes"),
        F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), F.col(good).cast("int").alias("good"),
        F.explode(F.array(*[F.struct(F.lit(name).alias("measure"), value().alias("value")) for name, value in MEASURES.items()])).alias("m"),
    ).dropna().select("proposes", "stratum", "good", "m.*")
    tried = values.where("proposes").groupBy("measure").agg(F.array_sort(F.array_distinct(F.percentile_approx("value", F.array(*map(F.lit, shares)), 10_000))).alias("tried"))
    # Each value counts once, under the highest candidate below it; running sums then give the texts above each candidate.
    counts = (
        values.where("NOT proposes").join(F.broadcast(tried), "measure")
        .withColumn("above", F.size(F.filter("tried", lambda c: c < F.col("value"))))
        .groupBy("stratum", "measure", "tried", "above").agg(F.sum("good").alias("good"), F.count("*").alias("n"))
        .groupBy("stratum", "measure", "tried").agg(
            F.sum("good").alias("n_good"), F.collect_list(F.struct("above", "good", "n")).alias("parts"))
        .select("stratum", "measure", "n_good", "parts", F.posexplode("tried").alias("at", "cutoff"))
    )
    over = F.filter("parts", lambda x: x["above"] > F.col("at"))
    add = lambda field: F.aggregate(over, F.lit(0).cast("long"), lambda total, x: total + x[field])
    tests = counts.withColumns({"rejected_good": add("good"), "rejected": add("n")}).withColumn(
        "tests", F.count("*").over(Window.partitionBy(F.lit(1))))
    level = F.log(F.lit(1 - confidence) / F.col("tests"))
    share = limit / len(MEASURES)
    # From the expected number on, the tail is a half or more, so it need not be added up.
    tail = F.when(F.col("rejected_good") < F.col("n_good") * share, binomial_tail(F.col("n_good").cast("double"), F.col("rejected_good"), share))
    certified = tests.where(F.col("rejected") > F.col("rejected_good")).where(tail <= level)
    return certified.groupBy("stratum", "measure").agg(F.min("cutoff").alias("cutoff"))


def passes(stratum: Column, chosen: dict[tuple[str, str], float]) -> Column:
    """Whether a text lies at or below every cutoff of its stratum; texts without words pass."""
    key = F.coalesce(stratum.cast("string"), F.lit(""))
    fails = [(key == name) & (MEASURES[rule]() > cutoff) for (name, rule), cutoff in sorted(chosen.items())]
    return ~F.coalesce((F.col("n_words") > 0) & reduce(Column.__or__, fails, F.lit(False)), F.lit(False))


def judge(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", stratum: str = "lang",
    label: str = "quality", **options,
) -> DataFrame:
    """Measure every document and add `kept`: whether it passes the certified rules of its stratum.

    Cutoffs are chosen on all labelled texts, so that small strata get theirs
    once they have labels enough. Repeated labels count once. Columns besides
    the key and the stratum are left out.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).alias("good")).dropna().distinct()
    texts = docs.select(F.col(key).alias("key"), F.col(stratum).alias("stratum"), F.col(text).alias("text"))
    # Texts are measured once; only their counts are joined to the labels.
    measured = checkpointed(measure(texts))
    labelled = checkpointed(measured.join(known, "key"))
    # One row for each stratum and measure.
    chosen = {(row["stratum"], row["measure"]): row["cutoff"] for row in cutoffs(labelled, **options).collect()}
    return measured.withColumn("kept", passes(F.col("stratum"), chosen)).withColumnsRenamed({"key": key, "stratum": stratum})
