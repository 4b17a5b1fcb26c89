"""Group near-duplicate texts by the bit distance of their SimHash fingerprints.

A fingerprint has 64 bits; a bit is set if more than half of the text's word
shingles have it set in their hash. Texts whose fingerprints differ in at most
``radius`` bits are linked, and links are followed to whole groups.

Only distinct fingerprints are compared. Two of them within the radius agree in
at least one of ``radius + 1`` blocks of bits, so fingerprints are sharded by
the value of each block and searched within their shards only. Every shard is a
BK-tree, in which a child's edge is the Hamming distance to its parent: a search
follows only edges within the radius of its own distance. A shard above
``tree_size`` is split into several trees, each searched by the whole shard, so
no task holds more than a few trees, however many texts share a block.

NULL and empty texts have the fingerprint zero and are linked like any other.
Repeated rows get the same result each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.graph import components
from tillroll.session import cut_lineage, parts_for

BITS = 64


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles, repeats included."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(shingle, len(words)))), strict=False)
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs], ">u8")
    ones = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[part : part + 65_536].view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and print, the fingerprint as a signed long, of each row."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t, shingle) for t in batch.column("text").to_pylist()]
            made = pa.array(found, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), made], ["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(convert, "doc_id long, print long")


class Trees:
    """BK-trees over fingerprints, one for each shard key."""

    def __init__(self, keys: np.ndarray, prints: np.ndarray):
        self.prints = prints
        self.root_keys = np.unique(keys)
        self.roots = np.zeros(len(self.root_keys), np.int64)
        edges, children = [], []
        rows, groups = np.arange(len(keys)), np.searchsorted(self.root_keys, keys)
        top = True
        while len(rows):
            order = np.argsort(groups, kind="stable")
            rows, groups = rows[order], groups[order]
            first = np.r_[True, groups[1:] != groups[:-1]]
            nodes = rows[first]
            if top:
                self.roots[groups[first]] = nodes
            else:
                edges.append(groups[first])
                children.append(nodes)
            parents = nodes[np.cumsum(first) - 1][~first]
            rows = rows[~first]
            distance = np.bitwise_count(prints[rows] ^ prints[parents]).astype(np.int64)
            groups = parents * (BITS + 1) + distance
            top = False
        edges = np.concatenate(edges or [np.zeros(0, np.int64)])
        order = np.argsort(edges)
        self.edges = edges[order]
        self.children = np.concatenate(children or [np.zeros(0, np.int64)])[order]

    def search(self, keys: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a tree row within the radius, under the same key."""
        at = np.minimum(np.searchsorted(self.root_keys, keys), len(self.root_keys) - 1)
        queries = np.flatnonzero(self.root_keys[at] == keys)
        nodes = self.roots[at[queries]]
        found = []
        while len(queries):
            distance = np.bitwise_count(prints[queries] ^ self.prints[nodes]).astype(np.int64)
            near = distance <= radius
            found.append((queries[near], nodes[near]))
            edge = nodes * (BITS + 1)
            low = np.searchsorted(self.edges, edge + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.edges, edge + np.minimum(distance + radius, BITS), "right")
            n = high - low
            queries = np.repeat(queries, n)
            nodes = self.children[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
        pairs = list(zip(*found, strict=True)) or [[np.zeros(0, np.int64)]] * 2
        return np.concatenate(pairs[0]), np.concatenate(pairs[1])


def unite(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``roots`` of groups after joining the groups of each pair."""
    while True:
        a, b = roots[left], roots[right]
        apart = a != b
        if not apart.any():
            return roots
        np.minimum.at(roots, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (roots != roots[roots]).any():
            roots = roots[roots]


def shard_links(shard: pa.Table, radius: int, step: int = 2_048) -> pa.Table:
    """Links that connect the same fingerprints as all links within the shards of a task."""
    keys, prints, own = (shard.column(c).to_numpy() for c in ("key", "print", "own"))
    distinct, index = np.unique(prints, return_inverse=True)
    rows = np.flatnonzero(own)
    prints = prints.astype(np.uint64)  # signed numbers would be counted by their absolute value
    trees = Trees(keys[rows], prints[rows])
    roots = np.arange(len(distinct))
    for start in range(0, len(keys) if len(rows) else 0, step):
        part = slice(start, start + step)
        query, node = trees.search(keys[part], prints[part], radius)
        roots = unite(roots, index[start + query], index[rows[node]])
    linked = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table({"node": distinct[linked], "other": distinct[roots[linked]]})


def near_links(prints: DataFrame, radius: int, tree_size: int = 8_192, task_rows: int = 50_000) -> DataFrame:
    """Links between distinct fingerprints (column print) that give the groups within ``radius``."""
    blocks = radius + 1
    borders = [BITS * b // blocks for b in range(blocks + 1)]
    value = lambda low, high: F.shiftrightunsigned(F.shiftleft("print", BITS - high), BITS - high + low)
    block_keys = F.array(
        *(
            F.xxhash64(F.lit(b), value(low, high))
            for b, (low, high) in enumerate(zip(borders, borders[1:], strict=False))
        )
    )
    sharded = prints.select("print", F.explode(block_keys).alias("key"))
    large = (
        sharded.groupBy("key")
        .count()
        .where(F.col("count") > tree_size)
        .select("key", F.ceil(F.col("count") / tree_size).cast("int").alias("trees"))
    )
    # Every row of a large shard searches each of its trees, and is part of one.
    spread = (
        sharded.join(large, "key", "left")
        .withColumn("trees", F.coalesce("trees", F.lit(1)))
        .select("key", "print", "trees", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)).alias("tree"))
        .withColumn("own", F.pmod(F.xxhash64("print"), F.col("trees")) == F.col("tree"))
    )
    tasks = max(1, -(-prints.count() * blocks // task_rows))
    return (
        spread.select("key", "print", "own", F.pmod(F.xxhash64("key", "tree"), F.lit(tasks)).alias("task"))
        .groupBy("task")
        .applyInArrow(lambda shard: shard_links(shard, radius), "node long, other long")
    )


def near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 3, parts: int | None = None
) -> DataFrame:
    """doc_id, print and component_id, the smallest doc_id of its group, of each row.

    What is written on the way has at most ``parts`` files a table (as many as the texts are worth).
    """
    parts = parts or parts_for(docs)
    prints = cut_lineage(fingerprints(docs, shingle))
    first = cut_lineage(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), parts)
    roots = components(near_links(first, radius), parts).withColumnRenamed("node", "print")
    grouped = first.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    lowest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(grouped.join(lowest, "root").select("print", "component_id"), "print").select(
        "doc_id", "print", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """The document with the smallest doc_id of each group, once if its row is repeated.

    Rows without a doc_id cannot be told apart and are all kept.
    """
    parts = parts_for(docs)
    groups = near_duplicates(docs, shingle, radius, parts)
    others = groups.where("doc_id <> component_id").select("doc_id").distinct()
    rest = docs.join(others, "doc_id", "left_anti").select(*docs.columns)
    known = rest.where("doc_id is not null").dropDuplicates(["doc_id"])
    return known.coalesce(parts).unionByName(rest.where("doc_id is null").coalesce(parts))
