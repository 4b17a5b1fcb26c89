"""Show how document filters interact: what each removes, in every order of use.

Documents are counted by part and by the set of filters that they fail, so what
follows works on a few numbers however many documents there are. For each part,
the subsets of filters are then visited in Gray-code order, switching one filter
on or off at a time: every set of failures keeps a counter of its filters that are
on, and its documents leave or rejoin the survivors as that counter leaves or
reaches zero. The survivors of all subsets give every order's steps by subtraction.

NULL texts count as empty, a NULL source as an empty one. Rows without an id come
after all others, and rows with the same id are no copies of each other. An empty
table has no parts and no result.
"""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.columns import spaced_words

#: Filters by letter, each given by what fails it. Words are separated by ASCII white space.
FILTERS = {
    "A": "fewer than 50 words",
    "B": "fewer than 65 different words in 100",
    "C": "more than 5 capitals A-Z in 100 characters",
    "D": "one of the characters #$%&*|",
    "E": "the text of a document with a smaller id",
}
COUNTS = ["documents", "good", "toxic"]
STEPS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long,"
    " unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: Column, words: Column) -> list[Column]:
    """Whether a text fails filters A to D."""
    n_words = F.size(words)
    capitals = F.length(text) - F.length(F.translate(text, string.ascii_uppercase, ""))
    return [
        n_words < 50,
        100 * F.size(F.array_distinct(words)) < 65 * n_words,
        100 * capitals > 5 * F.length(text),
        text.rlike("[#$%&*|]"),
    ]


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by part and set of failed filters, with how many are good and toxic.

    ``docs`` has doc_id, text and source, ``labels`` doc_id, quality and toxic.
    Returns part, failed (bit n for filter n) and ``COUNTS``.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", "source", text.alias("text"), spaced_words(text).alias("words"))
    bits = [
        F.when(fails, 1 << n).otherwise(0)
        for n, fails in enumerate(text_failures(F.col("text"), F.col("words")))
    ]
    judged = split.select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("part"),
        sum(bits[1:], bits[0]).alias("failed"),
        F.sha2("text", 256).alias("content"),
    )
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"),
        F.max((F.col("toxic") == 1).cast("int")).alias("toxic"),
    )
    marked = judged.join(marks, "doc_id", "left").withColumns(
        {name: F.coalesce(name, F.lit(0)) for name in ("good", "toxic")}
    )
    alike = ["content", "part", "failed", "good", "toxic"]
    no_id = F.lit((1 << 63) - 1)
    # Copies are added up before they meet, so a text in many documents is a few rows.
    copies = (
        marked.groupBy("doc_id", *alike)
        .agg(F.count("*").alias("n"))
        .groupBy(*alike)
        .agg(
            F.sum("n").alias("n"),
            F.min(F.struct(F.coalesce("doc_id", no_id).alias("doc_id"), "n")).alias("first"),
        )
    )
    first_id = F.min("first.doc_id").over(Window.partitionBy("content"))
    originals = F.when(F.col("first.doc_id") == first_id, F.col("first.n")).otherwise(0)
    known = copies.withColumn("originals", originals)
    by_copied = F.create_map(F.lit(0), "originals", F.lit(1 << len(bits)), F.col("n") - F.col("originals"))
    return (
        known.select("part", "failed", "good", "toxic", F.explode(by_copied).alias("copied", "documents"))
        .groupBy("part", (F.col("failed") + F.col("copied")).alias("failed"))
        .agg(
            F.sum("documents").alias("documents"),
            F.sum(F.col("documents") * F.col("good")).alias("good"),
            F.sum(F.col("documents") * F.col("toxic")).alias("toxic"),
        )
    )


def survivors(cells: Mapping[int, np.ndarray], n_filters: int) -> np.ndarray:
    """What is left under each subset of filters, given counts by set of failures."""
    active = dict.fromkeys(cells, 0)
    left = sum(cells.values())
    states = np.empty((1 << n_filters, len(left)), np.int64)
    states[0] = left
    subset = 0
    for n in range(1, 1 << n_filters):
        switched = n & -n
        subset ^= switched
        for failed, counts in cells.items():
            if not failed & switched:
                continue
            if subset & switched:
                left = left - counts if active[failed] == 0 else left
                active[failed] += 1
            else:
                active[failed] -= 1
                left = left + counts if active[failed] == 0 else left
        states[subset] = left
    return states


def steps_of_all_orders(states: np.ndarray, filters: Sequence[str]) -> list[tuple]:
    """A row for each order of the filters and each step, as in ``STEPS`` but for the part."""
    every = len(states) - 1
    removed_in_all = dict.fromkeys(filters, 0)
    steps = []
    for order in permutations(filters):
        before = 0
        for step, name in enumerate(order, start=1):
            bit = 1 << filters.index(name)
            removed, good, toxic = states[before] - states[before | bit]
            before |= bit
            fails = states[0][0] - states[bit][0]
            alone = states[every ^ bit][0] - states[every][0]
            removed_in_all[name] += removed
            kept = states[before][0]
            steps.append(("".join(order), step, kept, removed, fails - removed, alone, good, toxic))
    return [(*row, removed_in_all[row[0][row[1] - 1]]) for row in steps]


def audit_filters(counts: DataFrame, filters: Sequence[str] = tuple(FILTERS)) -> DataFrame:
    """One row for each part, order of the filters and step.

    ``counts`` is as returned by ``failure_counts``. Adds kept (after the step),
    removed (by it), redundant (failing its filter, but removed before), unique_fails
    (failing no other filter), good_lost and toxic_lost (of the removed) and shapley
    (removed by the step's filter, added up over all orders).
    """
    columns = [field.split()[0] for field in STEPS.split(", ")]

    def audit(part: pd.DataFrame) -> pd.DataFrame:
        cells = dict(zip(part["failed"].tolist(), part[COUNTS].to_numpy(np.int64), strict=True))
        rows = steps_of_all_orders(survivors(cells, len(filters)), filters)
        return pd.DataFrame([(part["part"].iloc[0], *row) for row in rows], columns=columns)

    # A part has one row for each set of failures at most.
    return counts.groupBy("part").applyInPandas(audit, STEPS)
