"""Draw the documents that look most like a target collection, by importance weights.

The features of a text are its runs of words, hashed into buckets. Each bucket has
a gain: how much more frequent it is in the target than in the documents. A
document's weight is its features' mean gain, and noise that depends only on its id
turns "highest scores first" into sampling in proportion to the weights.

Weights are whole numbers, added up exactly by bit planes: a text's bucket counts
become one row of bits for each power of two, and so do the gains. Two rows have in
common what their AND leaves, and that number of bits is worth the product of their
powers of two.

NULL and empty texts have no features and the weight 0. Repeated rows get the same
score and neighbouring ranks; rows without an id count as having an empty one and
come last among equals. Of an empty table nothing is drawn.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.ranking import number_rows
from tillroll.llm.decontaminate import SPACED, normalised
from tillroll.session import cut_lineage

BUCKETS = 10_000


def feature_buckets(words: Sequence[bytes], longest: int, n_buckets: int) -> np.ndarray:
    """The bucket of each run of 1 to ``longest`` consecutive words."""
    runs = list(words)
    for length in range(2, longest + 1):
        runs += (b" ".join(words[i : i + length]) for i in range(len(words) - length + 1))
    return np.fromiter(map(crc32, runs), np.int64, len(runs)) % n_buckets


def split_words(text: str | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return normalised(text).translate(SPACED).split()


def bucket_counts(docs: DataFrame, longest: int = 1, n_buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket.

    Each task adds up its own texts; the driver receives one number a bucket.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                buckets = feature_buckets(split_words(text), longest, n_buckets)
                total += np.bincount(buckets, minlength=n_buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = docs.select("text").mapInArrow(count, "bucket long, n long")
    total = np.zeros(n_buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row.bucket] = row.n
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of each bucket's frequency in the target over that in the source."""
    n = len(source)
    source_all, target_all = int(source.sum()) + n, int(target.sum()) + n
    ratios = [
        (t + 1) * source_all / ((s + 1) * target_all)
        for s, t in zip(source.tolist(), target.tolist(), strict=True)
    ]
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def bit_planes(at: np.ndarray, values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``values`` at the places ``at`` of ``size``, as a row of bits for each power of two.

    Also returns what a bit of each row is worth. The last row holds the signs.
    """
    n_planes = max(int(values.max(initial=0)), -int(values.min(initial=0))).bit_length() + 1
    powers = np.arange(n_planes)
    planes = np.zeros((n_planes, -(-size // 64) * 64), np.uint8)
    planes[:, at] = (values >> powers[:, None]) & 1
    worth = 1 << powers
    worth[-1] = -worth[-1]
    return np.packbits(planes, axis=1).view(np.uint64), worth


def weigh(docs: DataFrame, gains: np.ndarray, longest: int = 1, keep: Sequence[str] | None = None) -> DataFrame:
    """``row``, a struct of the columns ``keep`` (all), with the weight of each text.

    Adds n_words, n_features and weight, the features' mean gain rounded down.
    """
    n_buckets = len(gains)
    shared = docs.sparkSession.sparkContext.broadcast(bit_planes(np.arange(n_buckets), gains, n_buckets))

    def weight(text: str | None) -> tuple[int, int, int]:
        words = split_words(text)
        found = feature_buckets(words, longest, n_buckets)
        if not len(found):
            return 0, 0, 0
        planes, worth = bit_planes(*np.unique(found, return_counts=True), n_buckets)
        gain_planes, gain_worth = shared.value
        common = np.bitwise_count(planes[:, None] & gain_planes).sum(axis=2, dtype=np.int64)
        return len(words), len(found), int(worth @ common @ gain_worth) // len(found)

    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [weight(text) for text in batch.column("text").to_pylist()]
            columns = list(zip(*found, strict=True)) or [[]] * 3
            arrays = [pa.array(column, pa.int64()) for column in columns]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *arrays], ["row", "n_words", "n_features", "weight"]
            )

    given = docs.select(F.struct(*(keep or ["*"])).alias("row"), F.col("text"))
    schema = given.schema["row"].dataType.simpleString()
    return given.mapInArrow(weights, f"row {schema}, n_words long, n_features long, weight long")


def noise(seed: int):
    """A thousand times a Gumbel-distributed number that depends on ``seed`` and row.doc_id."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("row.doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / float(1 << 32))))


def draw_like_target(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    longest: int = 1,
    seed: int = 2024,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """``row``, a struct of the columns ``keep`` (all, doc_id among them), with its rank if drawn.

    Of the rows with ``min_words`` words or more, the ``percent`` with the highest
    scores are drawn, smaller ids first among equals. Adds n_features, weight, score
    and rank, which is NULL for rows not drawn.
    """
    gains = bucket_gains(bucket_counts(docs, longest), bucket_counts(target, longest))
    score = F.col("weight") + noise(seed)
    # Weights are needed for counting, ranking and the result: work them out once.
    scored = cut_lineage(weigh(docs, gains, longest, keep).withColumn("score", score))
    enough = F.col("n_words") >= min_words
    drawn = percent * scored.where(enough).count() // 100
    # Noise spreads even the copies of one text over many scores.
    order = [F.col("score").desc(), F.col("row.doc_id").asc_nulls_last()]
    ranked = number_rows(scored.where(enough), [], order, -F.col("score"), name="rank")
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).cast("long")
    short = scored.where(~enough).withColumn("rank", F.lit(None).cast("long"))
    return ranked.withColumn("rank", rank).unionByName(short).drop("n_words")
