"""Remove lines that repeat an earlier line of the corpus, word for word or nearly.

Two lines are near when one inserted, deleted or replaced word turns one into
the other. Such lines share a variant: what is left of a line after deleting at
most one word. Every line emits its variants as hashed keys, equal keys are
joined, and the deleted places verify the edit distance: either both lines lost
the word at the same place, or one of them lost none. The earliest line by
(doc_id, line number) is kept.

Emitting variants costs the square of a line's words, so only lines that can
have a partner do it: one edit leaves the first or the last half of a line as it
was, and most lines share neither half with another line.

Lines are compared by their words, whatever the white space between them. Lines
of fewer than ``min_words`` words only repeat exact copies and are never removed;
lines without a word, and those of rows without a doc_id or a text, repeat nothing. Repeated rows lose the same lines, and do not count
as earlier copies of each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import beside, spaced_words
from tillroll.llm.id_filter import mark_listed
from tillroll.session import cut_lineage, parts_for

#: Hashes of the two parts of a line; together they stand for the whole line.
LINE = ["head", "tail"]


def _parts(words: Column) -> Column:
    """Hashes of a line's first and last half: head, tail and, for an odd number of words, others.

    Head ends before the middle word and tail starts with it; others has the
    first half with the middle word and the last half without it.
    """
    n = F.size(words)
    low, high = F.floor(n / 2).cast("int"), F.ceil(n / 2).cast("int")
    first = lambda k: F.xxhash64(F.lit("first"), F.slice(words, F.lit(1), k))
    last = lambda k: F.xxhash64(F.lit("last"), F.slice(words, n - k + 1, k))
    return F.struct(
        first(low).alias("head"),
        last(high).alias("tail"),
        F.when(low < high, F.array(first(high), last(low))).alias("others"),
        n.alias("n_words"),
    )


def hashed_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """Place and hashed parts of every line that has enough words."""
    words = F.transform(F.split("text", "\n"), spaced_words)
    hashed = F.transform(words, lambda w: F.when(F.size(w) >= min_words, _parts(w)))
    placed = docs.select("doc_id", F.posexplode_outer(hashed).alias("line", "found"))
    return placed.where("doc_id is not null and found is not null").select(
        F.struct("doc_id", "line").alias("place"), "found.*"
    )


def _variants(docs: DataFrame, lines: DataFrame, parts: int) -> DataFrame:
    """Keys of the lines at ``place``, each without the word ``gone`` (-1: with all words)."""
    wanted = cut_lineage(
        lines.groupBy(F.col("place.doc_id").alias("doc_id")).agg(F.collect_set("place.line").alias("wanted")),
        parts,
    )
    # Most documents have no such line: their texts needn't leave the place where they are read.
    some = mark_listed(docs, F.col("doc_id"), wanted).where("listed").drop("listed")
    picked = some.join(wanted, "doc_id").select(
        "doc_id", F.split("text", "\n").alias("lines"), F.explode("wanted").alias("line")
    )
    words = picked.select(
        F.struct("doc_id", "line").alias("place"),
        F.transform(spaced_words(F.get("lines", F.col("line"))), lambda w: F.xxhash64(w)).alias("words"),
    )
    n = F.size("words")
    cut = words.select("place", "words", F.explode(F.sequence(F.lit(-1), n - 1)).alias("gone"))
    left = F.when(F.col("gone") < 0, F.col("words")).otherwise(
        F.concat(
            F.slice("words", F.lit(1), F.greatest("gone", F.lit(0))),
            F.slice("words", F.col("gone") + 2, n),
        )
    )
    return cut.select("place", "gone", F.xxhash64(F.size(left), left).alias("key"))


def _near_lines(docs: DataFrame, distinct: DataFrame, parts: int) -> DataFrame:
    """Distinct lines one edit away from an earlier line, with the earliest such line."""
    hashes = F.concat(F.array(*LINE), F.coalesce("others", F.array().cast("array<bigint>")))
    # Partitioned once, for both the counts and the join with them.
    halves = distinct.select("place", F.explode(hashes).alias("half")).repartition("half")
    shared = halves.groupBy("half").count().where("count > 1").select("half")
    paired = halves.join(shared, "half").select("place").distinct()
    variants = cut_lineage(_variants(docs, paired, parts), parts)
    same_place = variants.groupBy("key", "gone").agg(F.min("place").alias("same"))
    by_key = same_place.groupBy("key").agg(
        F.min(F.when(F.col("gone") < 0, F.col("same"))).alias("whole"),
        F.min(F.when(F.col("gone") >= 0, F.col("same"))).alias("cut"),
    )
    partner = F.when(F.col("gone") < 0, F.col("cut")).otherwise(F.col("whole"))
    earliest = same_place.join(by_key, "key").select(
        "key", "gone", F.array_min(F.array_compact(F.array("same", partner))).alias("kept")
    )
    return (
        variants.join(earliest, ["key", "gone"])
        .where("kept < place")
        .groupBy("place")
        .agg(F.min("kept").alias("kept"))
    )


def repeated_lines(
    docs: DataFrame, min_words: int = 5, shortest_copy: int = 1, parts: int | None = None
) -> DataFrame:
    """The lines that repeat an earlier one: doc_id, line (from 0), kept_doc_id, kept_line and exact.

    The last three name the earlier line that stands for it, and whether that
    one has the same words. Exact copies have ``shortest_copy`` words or more,
    near ones ``min_words``. What is written on the way has at most ``parts`` files
    a table (as many as the texts are worth).
    """
    parts = parts or parts_for(docs)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    lines = hashed_lines(docs, min(shortest_copy, min_words))
    others = F.first(F.struct("others", "n_words")).alias("rest")
    distinct = cut_lineage(lines.groupBy(*LINE).agg(F.min("place").alias("place"), others), parts)
    copies = (
        lines.select("place", *LINE)
        .join(distinct.select(*LINE, F.col("place").alias("kept")), LINE)
        .where("kept < place")
        .select("place", "kept", F.lit(True).alias("exact"))
    )
    long_enough = distinct.where(F.col("rest.n_words") >= min_words).select(*LINE, "place", "rest.others")
    near = _near_lines(docs, long_enough, parts).select("place", "kept", F.lit(False).alias("exact"))
    return copies.union(near).select(
        "place.doc_id",
        "place.line",
        F.col("kept.doc_id").alias("kept_doc_id"),
        F.col("kept.line").alias("kept_line"),
        "exact",
    )


def drop_repeated_lines(docs: DataFrame, min_words: int = 5, least_left: float = 0.5) -> DataFrame:
    """The documents without repeated lines.

    A document that keeps less than ``least_left`` of its words is mostly a copy of
    others; what is left of it would be a stump, so it is dropped whole. Documents
    that had no words to begin with stay as they are.
    """
    parts = parts_for(docs)
    repeated = repeated_lines(docs, min_words, shortest_copy=min_words, parts=parts)
    gone = cut_lineage(
        repeated.groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("line").alias("gone")),
        parts,
    )
    marked = mark_listed(
        beside(docs, doc_id=F.col("doc_id")), F.col("doc_id"), gone.select(F.col("id").alias("doc_id"))
    )
    joined = marked.where("listed").join(gone, F.col("doc_id") == F.col("id"), "left")
    lines = F.split("row.text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone"))
    shorter = joined.withColumn("lines", lines).select(
        "row", "gone", F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n").alias("left")
    )
    n_left, n_words = F.size(spaced_words(F.col("left"))), F.size(spaced_words(F.col("row.text")))
    kept = shorter.where(F.col("gone").isNull() | ((n_left > 0) & (n_left >= least_left * n_words)))
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.col("left"))
    changed = kept.select(
        *(text.alias(name) if name == "text" else F.col("row")[name].alias(name) for name in docs.columns)
    )
    untouched = marked.where("not listed").select(*(F.col("row")[name].alias(name) for name in docs.columns))
    return untouched.union(changed.coalesce(parts))
