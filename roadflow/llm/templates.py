"""Benchmark decontamination by templates.

Numbers, quantities with units, and names inside sentences become typed
placeholders, so a benchmark question is found again even when its values were
changed. Windows of template words are joined by hash; a document counts as
contaminated by an item when enough of the item's windows occur in it in one
alignment and each value of the item is replaced by one value throughout.
Windows made mostly of placeholders would match any list of values, so items
with such windows, and those shorter than a window, are also looked for by
their actual words. All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.operators.sections import sized_broadcast
from roadflow.session import checkpointed

# Placeholders are single private-use characters, which are removed from texts beforehand.
NAME, QUANTITY, NUMBER = "", "", ""

UNITS = (
    "%|km|cm|mm|m|kg|g|mg|l|ml|s|ms|h|min|mph|miles?|feet|inches|pounds?|ounces?|metres?|meters?|litres?|liters?|grams?"
    "|seconds?|minutes?|hours?|days?|weeks?|months?|years?|dollars?|euros?|cents?|degrees?"
)
NUMBER_PATTERN = r"[$€£]?[0-9]+(?:[.,:/][0-9]+)*"
QUANTITY_PATTERN = rf"{NUMBER_PATTERN} ?(?:{UNITS})(?![\p{{L}}\p{{N}}])"
# A capitalised word after a small letter, a digit or a comma and one space: not at the start of a sentence.
NAME_PATTERN = r"\p{Lu}(?<=[\p{Ll}0-9,;%] .)\p{Ll}+"
VALUE_PATTERN = f"({QUANTITY_PATTERN}|{NUMBER_PATTERN}|{NAME_PATTERN})"

BLANK_CHARS = " \t\n\x0b\x0c\r"
PUNCTUATION = ".,;:!?\"'()[]{}#*$%&|<>«»“”„…"

MAX_BROADCAST_WINDOWS = 500_000


def with_template(rows: DataFrame, text: str) -> DataFrame:
    """Replace the text by `codes`, hashes of its template words, and `slots`, where which values stood."""
    clean = F.translate(F.coalesce(F.col(text), F.lit("")), NAME + QUANTITY + NUMBER, "")
    template = F.col("_clean")
    for pattern, placeholder in ((NAME_PATTERN, NAME), (QUANTITY_PATTERN, QUANTITY), (NUMBER_PATTERN, NUMBER)):
        template = F.regexp_replace(template, pattern, f" {placeholder} ")
    words = F.filter(F.split(F.translate(F.lower(template), BLANK_CHARS + PUNCTUATION, " " * len(BLANK_CHARS)), " "), lambda w: w != "")
    held = F.filter(
        F.transform("_words", lambda w, i: F.when(w.isin(NAME, QUANTITY, NUMBER), i)), lambda at: at.isNotNull())
    return (
        rows.withColumn("_clean", clean).withColumn("_words", words)
        .withColumn("_values", F.regexp_extract_all("_clean", F.lit(VALUE_PATTERN), 1)).withColumn("_held", held)
        .withColumns({
            "codes": F.transform("_words", lambda w: F.xxhash64(w)),
            "slots": F.transform("_held", lambda at, i: F.struct(at.alias("at"), F.get("_values", i).alias("value"))),
        }).drop(text, "_clean", "_words", "_values", "_held")
    )


def with_words(rows: DataFrame, text: str) -> DataFrame:
    """Replace the text by `codes`, hashes of its actual words, and `slots`, which are empty."""
    plain = F.translate(F.lower(F.coalesce(F.col(text), F.lit(""))), BLANK_CHARS + PUNCTUATION, " " * len(BLANK_CHARS))
    return rows.withColumns({
        "codes": F.transform(F.filter(F.split(plain, " "), lambda w: w != ""), lambda w: F.xxhash64(w)),
        "slots": F.array().cast("array<struct<at:int,value:string>>"),
    }).drop(text)


def windows(codes: str, size: int) -> Column:
    """Start and hash of all runs of `size` words; shorter texts have none."""
    words = F.col(codes)
    return F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - (size - 1), F.lit(0))),
        lambda x, i: F.struct(i.alias("at"), F.xxhash64(x, *[F.get(words, i + j) for j in range(1, size)]).alias("window")))


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """Add `length`, that of the item's windows, and `windows`; an item of fewer than `size` words is one window."""
    found = F.array().cast("array<struct<at:int,window:bigint>>")
    for length in range(1, size + 1):
        found = F.when(F.col("length") == length, windows("codes", length)).otherwise(found)
    return items.withColumn("length", F.least(F.size("codes"), F.lit(size))).withColumn("windows", found)


def matches(texts: DataFrame, known: DataFrame, share: float) -> DataFrame:
    """`key`, `item`, `found_share` and `pairs` of old and new values, for each alignment with at least `share` of the item's windows."""
    lengths = [r["length"] for r in known.select("length").distinct().collect()]  # at most the window size
    wanted = known.select("item", "length", F.inline("windows").alias("item_at", "window"))
    runs = F.concat(*[windows("codes", length) for length in lengths]) if lengths else windows("codes", 1)
    hits = texts.select("key", "slots", F.inline(runs).alias("at", "window")).join(
        sized_broadcast(wanted.drop("length"), MAX_BROADCAST_WINDOWS), "window")
    aligned = (
        hits.groupBy("key", "item", (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(F.count("*").alias("n"), F.min("item_at").alias("first"), F.max("item_at").alias("last"), F.first("slots").alias("slots"))
        .join(known.select("item", "item_slots", "length", F.size("windows").alias("n_windows")), "item")
        .withColumn("found_share", F.least(F.lit(1.0), F.col("n") / F.col("n_windows"))).where(F.col("found_share") >= share)
    )
    value_at = lambda at: F.get(F.filter("slots", lambda s: s["at"] == at), F.lit(0))["value"]
    pairs = F.transform(
        F.filter("item_slots", lambda s: s["at"].between(F.col("first"), F.col("last") + F.col("length") - 1)),
        lambda s: F.struct(s["value"].alias("old"), value_at(s["at"] + F.col("shift")).alias("new")))
    return aligned.select("key", "item", "found_share", F.array_distinct(pairs).alias("pairs"))


def find_items(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", item: str = "item_id", text: str = "text",
    size: int = 8, share: float = 0.5,
) -> DataFrame:
    """One row for each document and benchmark item that it contains, verbatim or with other values.

    A match needs at least `share` of the item's windows of `size` template
    words in one alignment, and consistent values. Only windows with at least
    half of `size` actual words count. Items with other windows, or of fewer
    than `size` words, also match by `share` of their windows of actual words.
    `found_share` says how much was found, `changed` whether any value differs
    from the item's (or, when found by actual words only, any window). NULL
    texts and keys match nothing, nor do items without a word. Repeated rows
    give one row.
    """
    listed = items.select(F.col(item).alias("item"), F.col(text).alias("text")).dropna().distinct()
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("key IS NOT NULL")
    known = item_windows(with_template(listed.withColumn("words", F.col("text")), "text").withColumnRenamed("slots", "item_slots"), size)
    held = lambda at: F.size(F.filter("item_slots", lambda s: s["at"].between(at, at + F.col("length") - 1)))
    usable = F.filter("windows", lambda w: F.col("length") - held(w["at"]) >= size - size // 2)
    known = checkpointed(known.withColumn("usable", usable))
    by_template = matches(with_template(texts, "text"), known.where(F.size("usable") > 0).withColumn("windows", F.col("usable")), share)
    found = by_template.where(F.size("pairs") == F.size(F.array_distinct(F.transform("pairs", lambda p: p["old"])))).select(
        "key", "item", "found_share", F.exists("pairs", lambda p: ~p["old"].eqNullSafe(p["new"])).alias("changed"))
    literal = known.where((F.size("usable") < F.size("windows")) | (F.col("length") < size)).select("item", F.col("words").alias("text"))
    if not literal.isEmpty():
        spelt = item_windows(with_words(literal, "text").withColumnRenamed("slots", "item_slots"), size).where("length > 0")
        found = found.union(matches(with_words(texts, "text"), spelt, share).select("key", "item", "found_share", F.col("found_share") < 1))
    return (
        found.groupBy("key", "item").agg(F.max("found_share").alias("found_share"), F.min("changed").alias("changed"))
        .withColumnsRenamed({"key": key, "item": item})
    )
