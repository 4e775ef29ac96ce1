"""Repair of conversations whose turns are missing, repeated, empty, cut off or given to the wrong speaker.

A repaired conversation is empty or has an optional system turn followed by
pairs of a user and an assistant turn. The cheapest edits that get there are
found by running back over the turns with a vector of costs, one for each state
of that grammar. Less its smallest entry, the vector takes only a few values, so
the effect of every block of BLOCK turns on each of them is computed beforehand
and turns are processed a block at a time by lookup. Only then are blocks opened
again, each from the vector behind it, to read the edits in order; of equally
cheap ones the smallest letters win, so ties never depend on where blocks end.

Edits: K keep, R give the turn to the user or the assistant, D delete, I insert
an empty turn of the user or the assistant.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.llm.words import slices

KEEP, RENAME, INSERT, DELETE = 0, 2, 2, 3
CUT_OFF = 1  # added for every turn left in that breaks off

# A turn is one letter: four kinds of faults, each for the initials s, u, a and any other.
FAULTS = ["none", "truncated", "blank", "duplicate"]
CODES = "abcdefghijklmnop"
# To the edits, all turns that must go are the same.
GONE = 4 * FAULTS.index("blank")
NOTHING = GONE + 1  # fills up the last block
BLOCK = 4

# States of the grammar: nothing yet, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = [USER, USER, ASSISTANT, USER]  # the state after an inserted or renamed turn
NAMES = {USER: "user", ASSISTANT: "assistant"}
KEPT = {(START, 0): SYSTEM, (START, 1): USER, (SYSTEM, 1): USER, (ASSISTANT, 1): USER, (USER, 2): ASSISTANT}
AT_END = (0, 2 * INSERT, INSERT, 0)
FAR = 1 << 30

# Turns of a conversation are first collected in runs of this many turn numbers.
RUN = 4096


def choices(code: int, state: int, after: tuple[int, ...]) -> list[tuple[int, str, int]]:
    """Ways to deal with a turn in a state: total cost, edit and next state, given the costs behind the turn."""
    if code == NOTHING:
        return [(after[state], "", state)]
    fault, initial = FAULTS[code // 4], code % 4
    found = [(DELETE + after[state], "D", state)]
    if fault in ("none", "truncated"):
        extra = CUT_OFF if fault == "truncated" else 0
        found.append((RENAME + extra + after[NEXT[state]], "R", NEXT[state]))
        if (kept := KEPT.get((state, initial))) is not None:
            found.append((KEEP + extra + after[kept], "K", kept))
    return found


def before(code: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """The costs in front of a turn, given those behind it."""
    costs = [min(choices(code, state, after))[0] for state in range(4)]
    for _ in range(2):  # up to two inserted turns
        costs = [min(c, INSERT + costs[NEXT[state]]) for state, c in enumerate(costs)]
    return tuple(costs)


class Blocks:
    """Every cost vector that can occur, and what each block of turns does to it."""

    def __init__(self) -> None:
        self.vectors = [AT_END]
        step, added = [], []
        for vector in self.vectors:  # grows while new vectors turn up
            found = [before(code, vector) for code in range(NOTHING + 1)]
            for v in ({tuple(c - min(v) for c in v): None for v in found}):
                if v not in self.vectors:
                    self.vectors.append(v)
            step.append([self.vectors.index(tuple(c - min(v) for c in v)) for v in found])
            added.append([min(v) for v in found])
        step, added = np.array(step), np.array(added)
        blocks = np.array(list(product(range(NOTHING + 1), repeat=BLOCK)), np.int64)
        vector = np.repeat(np.arange(len(self.vectors))[:, None], len(blocks), 1)
        cost = np.zeros_like(vector)
        for code in blocks.T[::-1]:
            cost += added[vector, code]
            vector = step[vector, code]
        self.vector_before, self.cost = vector.tolist(), cost.tolist()

    @lru_cache(maxsize=200_000)
    def edits(self, block: int, vector: int, state: int) -> tuple[str, int]:
        """The edits of one block and the state behind it, given the vector behind it and the state in front."""
        codes = [block // (NOTHING + 1) ** i % (NOTHING + 1) for i in range(BLOCK)][::-1]
        costs = [self.vectors[vector]]
        for code in codes[::-1]:
            costs.append(before(code, costs[-1]))
        out = ""
        for code, here, after in zip(codes, costs[:0:-1], costs[-2::-1]):
            while True:
                fitting = [(edit, to) for cost, edit, to in choices(code, state, after) if cost == here[state]]
                if INSERT + here[NEXT[state]] == here[state]:
                    fitting.append(("I", NEXT[state]))
                edit, state = min(fitting)
                out += edit
                if edit != "I":
                    break
        return out, state

    def repair(self, turns: str) -> tuple[int, str]:
        """The least cost and the edits of a conversation, given as one letter of CODES for each turn."""
        codes = np.minimum(np.frombuffer(turns.encode(), np.uint8).astype(np.int64) - ord(CODES[0]), GONE)
        codes = np.append(codes, np.full(-len(codes) % BLOCK, NOTHING)).reshape(-1, BLOCK)
        blocks = (codes @ (NOTHING + 1) ** np.arange(BLOCK)[::-1]).tolist()
        cost, vector, behind = 0, 0, []
        for block in reversed(blocks):
            behind.append(vector)
            cost += self.cost[vector][block]
            vector = self.vector_before[vector][block]
        cost += self.vectors[vector][START]
        state, out = START, []
        for block, vector in zip(blocks, reversed(behind)):
            edits, state = self.edits(block, vector, state)
            out.append(edits)
        return cost, "".join(out) + "I" * (AT_END[state] // INSERT)


@lru_cache(maxsize=1)
def block_tables() -> Blocks:
    """The tables, built once in every Python process."""
    return Blocks()


def cleaned(turns: DataFrame) -> DataFrame:
    """Conversation, turn number, role and text without NULLs in the last two, and a digest of the text."""
    text = F.coalesce("text", F.lit(""))
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), F.md5(text.cast("binary")).alias("digest"))


def coded(turns: DataFrame) -> DataFrame:
    """Each conversation as one letter of CODES for each turn (`codes`), with its number of `gaps`.

    Equal rows are counted before the shuffle. Runs of turns are put in order
    apart from each other, so no task collects more of a long conversation
    than one letter for each turn.
    """
    end = F.rtrim("text", F.lit(" \t\n\x0b\f\r"))
    initial = F.when(F.startswith("role", F.lit("s")), 0).when(F.startswith("role", F.lit("u")), 1).when(F.startswith("role", F.lit("a")), 2).otherwise(3)
    fault = F.when(end == "", FAULTS.index("blank")).when(F.right(end, F.lit(1)).isin(".", "!", "?"), 0).otherwise(FAULTS.index("truncated"))
    said = F.struct("conv_id", "role", "digest").alias("said")
    rows = cleaned(turns).groupBy(said, "turn").agg(F.max(fault).alias("fault"), F.max(initial).alias("initial"), F.count(F.lit(1)).cast("int").alias("copies"))
    first = rows.groupBy("said").agg(F.min(F.struct("turn")).alias("first"))
    again = F.when(F.col("fault") == FAULTS.index("blank"), F.col("fault")).otherwise(FAULTS.index("duplicate"))
    rows = rows.join(first, "said").select(
        "said.*", "turn", "copies", letter(F.when(F.struct("turn") == F.col("first"), F.col("fault")).otherwise(again)).alias("code"),
        letter(again).alias("repeat"))
    # Turns without a number come first; by digest, as they can be many.
    run = F.struct(F.floor(F.col("turn") / RUN).alias("turns"), F.when(F.col("turn").isNull(), F.left("digest", F.lit(2))).alias("digests"))
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", "digest", "role", F.concat("code", F.expr("repeat(repeat, copies - 1)")).alias("codes"))))
    runs = rows.groupBy("conv_id", run.alias("run")).agg(
        sorted_turns.alias("sorted"), F.countDistinct("turn").alias("turns"), F.min("turn").alias("low"), F.max("turn").alias("high")
    ).select("conv_id", "run", F.array_join("sorted.codes", "").alias("codes"), "turns", "low", "high")
    return runs.groupBy("conv_id").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("run", "codes"))).getField("codes"), "").alias("codes"),
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).cast("long").alias("gaps"))


def letter(fault: Column) -> Column:
    return F.substring(F.lit(CODES), fault * 4 + F.col("initial") + 1, F.lit(1))


def repairs(turns: DataFrame) -> DataFrame:
    """Faults of each conversation and the cheapest edits that repair it, with their cost.

    `turns` has conv_id, turn, role and text; other columns are left out. Turns
    are in order of their number, NULL first; those with the same number are
    ordered by a digest of their text, then by role. NULL roles and texts count
    as empty ones. Each turn has one fault at most: blank, duplicate (role and text
    stood before) or truncated (no `.`, `!` or `?` at the end). Blank and
    duplicate turns are deleted. `gaps` counts turn numbers that are missing
    between the first and the last, `illegal` neighbours in the wrong order.
    """
    schema = T.StructType([turns.schema["conv_id"], T.StructField("gaps", T.LongType()), *[
        T.StructField(name, T.LongType()) for name in ("blank", "duplicate", "truncated", "illegal", "cost")], T.StructField("audit", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = block_tables()
        for batch in batches:
            found = []
            for codes in batch.column("codes").to_pylist():
                numbers = np.frombuffer(codes.encode(), np.uint8) - ord(CODES[0])
                faults, initials = np.bincount(numbers // 4, minlength=4).tolist(), numbers % 4
                pairs = initials[:-1] * 4 + initials[1:]
                legal = int(np.isin(pairs, [0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1]).sum())
                found.append((faults[2], faults[3], faults[1], len(pairs) - legal, *blocks.repair(codes)))
            columns = [pa.array(c, f) for c, f in zip(zip(*found), [pa.int64()] * 5 + [pa.string()])]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("gaps"), *columns], schema.names)

    return coded(turns).mapInArrow(run, schema)


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of every repaired conversation: conv_id, position (from 1), role and text.

    All turns of a conversation leave one task next to each other and in
    order. They pass through it a batch at a time; only the edits, a letter
    for each turn, are held.
    """
    rows = cleaned(turns).withColumn("audit", F.lit(None).cast("string"))
    heads = repairs.select("conv_id", "audit").where("audit != ''")
    order = ["conv_id", F.col("audit").isNull(), "turn", "digest", "role"]
    mixed = rows.unionByName(heads, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(*order)
    schema = T.StructType([turns.schema["conv_id"], *[T.StructField(n, t) for n, t in (("position", T.LongType()), ("role", T.StringType()), ("text", T.StringType()))]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, edits, at, state, position, out = None, "", 0, START, 0, []

        def put(role: str, text: str) -> None:
            nonlocal position
            position += 1
            out.append((conversation, position, role, text))

        def insert() -> None:
            nonlocal at, state
            while edits[at:at + 1] == "I":
                state, at = NEXT[state], at + 1
                put(NAMES[state], "")

        def filled() -> pa.RecordBatch:
            columns = [pa.array(c, f.type) for c, f in zip(zip(*out), arrow)]
            out.clear()
            return pa.RecordBatch.from_arrays(columns, schema.names)

        for batch in batches:
            arrow = [batch.schema.field("conv_id"), pa.field("position", pa.int64()), pa.field("role", pa.string()), pa.field("text", pa.string())]
            for part in slices(batch):
                for key, role, text, audit in zip(*[part.column(c).to_pylist() for c in ("conv_id", "role", "text", "audit")]):
                    if audit is not None:
                        insert()
                        conversation, edits, at, state, position = key, audit, 0, START, 0
                        continue
                    insert()
                    edit, at = edits[at], at + 1
                    if edit == "K":
                        state = KEPT[state, "sua".index(role[0])]
                        put(role, text)
                    elif edit == "R":
                        state = NEXT[state]
                        put(NAMES[state], text)
                if out:
                    yield filled()
        insert()
        if out:
            yield filled()

    return mixed.select("conv_id", "role", "text", "audit").mapInArrow(run, schema)


def text_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation of `repaired_turns`, written as lines `role:text`, as lowercase hex (`sha256`)."""
    schema = T.StructType([repaired.schema["conv_id"], T.StructField("sha256", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, digest = None, None
        for batch in batches:
            done = []
            for key, position, role, text in zip(*[c.to_pylist() for c in batch.columns]):
                if position == 1:
                    if digest:
                        done.append((conversation, digest.hexdigest()))
                    conversation, digest = key, sha256()
                digest.update(f"{'' if position == 1 else chr(10)}{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], batch.schema.field("conv_id").type), pa.array([d for _, d in done], pa.string())], schema.names)
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([conversation], batch.schema.field("conv_id").type), pa.array([digest.hexdigest()])], schema.names)

    return repaired.mapInArrow(run, schema)
