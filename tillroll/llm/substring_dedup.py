"""Remove passages that stand earlier in the corpus, found with FM-indexes.

A passage repeats if a window of ``window`` words also starts earlier: in a
document with a smaller doc_id, or earlier in the same one. Each word covered by
such a window is removed. All windows are judged on the input.

Equal windows must meet in one shard. The lowest hash among a window's short word
runs, its anchor, depends on its words only; neighbouring windows mostly share it.
So each document is cut into segments of windows with one anchor. First only the
segments' places and hashes move: a segment whose anchor occurs once in the corpus
holds no repeat, and one that equals an earlier segment repeats it window by window.
Words are fetched only for different segments with the same anchor, which go to the
anchor's shard.

A shard indexes its segments, each at its earliest place, in a compressed
FM-index: the Burrows-Wheeler transform of the words in a wavelet matrix of packed
bits. Documents' windows are matched by backward search, one word at a time, and
a window is reported when its whole length matches an earlier place.

An anchor in a passage that many documents share can have segments without end, as
the text around it differs. Such an anchor goes to no shard: its segments are cut
into single windows, and Spark finds the earliest place of each by aggregation.

Documents of NULL or empty texts, or shorter than a window, lose nothing. Rows
without a doc_id are kept whole. Repeated rows lose the same words and do not
count as earlier copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.id_filter import mark_listed
from tillroll.session import run_dir

ANCHOR_WORDS = 6


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    step = 1
    while step < width:
        more = min(step, width - step)
        values = np.minimum(values[:-more], values[more:])
        step += more
    return values


def segments(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first window and number of windows of each segment, and whether its anchor repeats in it."""
    if len(hashes) < window:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, bool),)
    size = min(ANCHOR_WORDS, window)
    runs = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):  # an order-dependent hash; numbers wrap around
        runs = (runs ^ hashes[i : i + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    lowest = _lowest(runs, window - size + 1)
    starts = np.flatnonzero(np.r_[True, lowest[1:] != lowest[:-1]])
    lengths = np.diff(np.r_[starts, len(lowest)])
    anchors = lowest[starts]
    values, number = np.unique(runs, return_inverse=True)
    if len(values) == len(runs):
        return anchors.view(np.int64), starts, lengths, np.zeros(len(starts), bool)
    by_value = np.sort(number * len(runs) + np.arange(len(runs)))
    first = np.searchsorted(values, anchors) * len(runs) + starts
    stop = first + lengths + window - size
    repeats = np.searchsorted(by_value, stop) - np.searchsorted(by_value, first) > 1
    return anchors.view(np.int64), starts, lengths, repeats


class WaveletMatrix:
    """Counts how often a symbol stands before a place, from packed bits."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels = []
        order = np.arange(n_symbols)
        for bit in range(max(1, int(n_symbols - 1).bit_length()) - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            words = np.packbits(np.pad(ones, (0, -len(ones) % 64 + 64)), bitorder="little").view(np.uint64)
            before = np.r_[0, np.cumsum(np.bitwise_count(words), dtype=np.int64)[:-1]].astype(np.int32)
            self.levels.append((bit, words, before, int(len(ones) - ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
            high = (order >> bit & 1).astype(bool)
            order = np.concatenate([order[~high], order[high]])
        counts = np.bincount(symbols, minlength=n_symbols)
        self.first = np.cumsum(counts) - counts  # of each symbol in sorted order
        base = np.zeros(n_symbols, np.int64)
        base[order] = np.cumsum(counts[order]) - counts[order]
        self.shift = self.first - base

    def step(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Backward search: where ``places`` go when ``symbols`` are put before the matches."""
        for bit, words, before, zeros in self.levels:
            at = places >> 6
            below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[at] + np.bitwise_count(words[at] & below)
            places = np.where(symbols >> bit & 1, zeros + ones, places - ones)
        return places + self.shift[symbols]


class FMIndex:
    """Finds the earliest place of words that stand together; ``depth`` words at most."""

    def __init__(self, text: np.ndarray, depth: int):
        """``text`` holds small numbers; 0 parts segments and matches nothing."""
        n = len(text)
        rank, known = text.astype(np.int64), 1
        while known < depth:  # rank suffixes by twice as many words each time, then by place
            ahead = min(known, depth - known)
            key = rank * (int(rank.max()) + 1) + np.r_[rank[ahead:], np.zeros(ahead, np.int64)]
            rank = np.unique(key, return_inverse=True)[1]
            known += ahead
        self.places = np.argsort(rank, kind="stable")
        self.matrix = WaveletMatrix(text[self.places - 1], int(text.max()) + 1)
        self.size = n

    def earliest(self, text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
        """The first place of each window ``text[start:start + length]``; -1 if there is none."""
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), self.size)
        for i in range(length - 1, -1, -1):
            symbols = text[starts + i]
            low, high = self.matrix.step(symbols, low), self.matrix.step(symbols, high)
        return np.where(low < high, self.places[np.minimum(low, self.size - 1)], -1)


def search_shard(shard: pa.Table, window: int, step: int = 1 << 18) -> pa.Table:
    """Runs of windows (doc_id, start, stop) that also start earlier in the shard."""
    shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    # Repeated rows of a document bring its segments more than once.
    pairs = np.stack([shard.column(name).to_numpy() for name in ("anchor", "check")], axis=1)
    shard = shard.take(np.sort(np.unique(pairs, axis=0, return_index=True)[1]))
    result = {name: np.zeros(0, np.int64) for name in ("doc_id", "start", "stop")}
    if not len(shard):
        return pa.table(result)
    parts = [np.frombuffer(x, np.uint64) for x in shard.column("words").to_pylist()]
    lengths = np.array([len(p) for p in parts])
    begins = np.cumsum(lengths + 1) - lengths - 1
    numbers = np.unique(np.concatenate(parts), return_inverse=True)[1] + 1
    text = np.insert(numbers, np.cumsum(lengths), 0)
    fm = FMIndex(text, window)
    n = lengths - window + 1
    starts = np.repeat(begins - np.cumsum(n) + n, n) + np.arange(n.sum())
    found = np.concatenate(
        [fm.earliest(text, starts[i : i + step], window) for i in range(0, len(starts), step)]
    )
    earlier = starts[found < starts]
    segment = np.searchsorted(begins, earlier, "right") - 1
    first = shard.column("start").to_numpy()[segment] + earlier - begins[segment]
    new = np.r_[True, (np.diff(first) != 1) | (np.diff(segment) != 0)] if len(first) else np.zeros(0, bool)
    last = np.r_[np.flatnonzero(new)[1:] - 1, len(first) - 1] if len(first) else np.zeros(0, np.int64)
    doc_ids = shard.column("doc_id").to_numpy()[segment]
    return pa.table({"doc_id": doc_ids[new], "start": first[new].astype(np.int64), "stop": first[last] + 1})


def _segments(docs: DataFrame, window: int) -> DataFrame:
    """Anchor, hashed words and place of every segment, and whether it may repeat itself."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                hashes = word_hashes(text.encode().split())
                anchors, starts, lengths, repeats = segments(hashes, window)
                words = hashes.tobytes()
                stops = starts + lengths + window - 1
                checks = [_check(words[8 * i : 8 * j]) for i, j in zip(starts.tolist(), stops.tolist(), strict=True)]
                doc_ids = np.full(len(starts), doc_id)
                found.append((anchors, np.array(checks, np.int64), doc_ids, starts, lengths, repeats))
            if found:
                columns = [np.concatenate(c) for c in zip(*found, strict=True)]
                types = [pa.int64()] * 3 + [pa.int32()] * 2 + [pa.bool_()]
                made = [pa.array(c).cast(t) for c, t in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays(made, ["anchor", "check", "doc_id", "start", "windows", "repeats"])

    return docs.mapInArrow(
        convert, "anchor long, check long, doc_id long, start int, windows int, repeats boolean"
    )


def _check(words: bytes) -> int:
    """A signed 64-bit hash of a segment's hashed words."""
    return xxhash.xxh64_intdigest(words) - (1 << 63)


def _with_words(docs: DataFrame, placed: DataFrame, window: int) -> DataFrame:
    """The segments ``placed`` with their hashed words, taken from the texts."""
    segment = F.struct("anchor", "check", "start", "windows", "crowded")
    wanted = _written(placed.groupBy("doc_id").agg(F.collect_list(segment).alias("wanted")))
    some = mark_listed(docs, F.col("doc_id"), wanted).where("listed").drop("listed")
    schema = pa.schema(
        [
            ("anchor", pa.int64()),
            ("check", pa.int64()),
            ("doc_id", pa.int64()),
            ("start", pa.int32()),
            ("crowded", pa.bool_()),
            ("words", pa.binary()),
        ]
    )

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, len(batch), 500):
                rows = []
                some = batch.slice(part, 500)
                for doc_id, text, wanted in zip(*(some.column(c) for c in ("doc_id", "text", "wanted")), strict=True):
                    hashes = word_hashes(text.as_py().encode().split()).tobytes()
                    for s in wanted.as_py():
                        words = hashes[8 * s["start"] : 8 * (s["start"] + s["windows"] + window - 1)]
                        # Another text under the same doc_id has other words there.
                        if _check(words) == s["check"]:
                            rows.append((s["anchor"], s["check"], doc_id.as_py(), s["start"], s["crowded"], words))
                columns = list(zip(*rows, strict=True)) or [[]] * len(schema)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema
                )

    return some.join(wanted, "doc_id").mapInArrow(
        convert, "anchor long, check long, doc_id long, start int, crowded boolean, words binary"
    )


def _written(rows: DataFrame) -> DataFrame:
    """``rows`` as a table in the shared folder: smaller than a checkpoint, and as safe from lost executors."""
    folder = run_dir(rows.sparkSession, "repeated-passages")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _repeated_single_windows(worded: DataFrame, window: int) -> DataFrame:
    """The windows of the segments that also start earlier in one of them, each as a run."""
    last = (F.octet_length("words") / 8).cast("int") - window
    each = worded.select("anchor", "words", "doc_id", "start", F.explode(F.sequence(F.lit(0), last)).alias("i"))
    words = F.substring("words", F.col("i") * 8 + 1, F.lit(8 * window))
    place = F.struct("doc_id", (F.col("start") + F.col("i")).alias("start"))
    single = each.select("anchor", F.xxhash64(words).alias("check"), place.alias("place"))
    places = single.groupBy("anchor", "check").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    later = single.join(places.where("last > first"), ["anchor", "check"]).where("place > first")
    return later.select("place.doc_id", "place.start", (F.col("place.start") + 1).alias("stop"))


def repeated_windows(
    docs: DataFrame, window: int = 20, shard_segments: int = 100_000, anchor_segments: int = 1_000
) -> DataFrame:
    """Runs of windows that also start earlier: doc_id, start and stop, in words.

    A shard holds about ``shard_segments`` segments, and no more than
    ``anchor_segments`` different ones of any anchor.
    """
    known = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    every = _written(_segments(known, window))
    counts = every.groupBy("anchor").agg(F.count("*").alias("n"), F.max("repeats").alias("repeats"))
    shared = _written(counts.where("n > 1 or repeats").select(F.col("anchor").alias("doc_id")))
    keyed = mark_listed(every, F.col("anchor"), shared).where("listed")
    place, same = F.struct("doc_id", "start"), ["anchor", "check"]
    distinct = _written(
        keyed.groupBy(*same).agg(
            F.min(place).alias("first"), F.max("windows").alias("windows"), F.max("repeats").alias("repeats")
        )
    )
    # A copy of a whole segment repeats it at a later place, window by window.
    copies = (
        keyed.join(distinct.select(*same, "first"), same)
        .where(place > F.col("first"))
        .select("doc_id", "start", (F.col("start") + F.col("windows")).alias("stop"))
    )
    # A segment alone with its anchor can only repeat itself.
    searched = distinct.groupBy("anchor").agg(F.count("*").alias("n"), F.max("repeats").alias("any"))
    placed = distinct.join(searched.where("n > 1 or any"), "anchor").select(
        *same, "first.*", "windows", (F.col("n") > anchor_segments).alias("crowded")
    )
    worded = _written(_with_words(known, placed, window))
    shards = max(1, -(-worded.count() // shard_segments))
    found = (
        worded.where("not crowded")
        .withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))
        .groupBy("shard")
        .applyInArrow(lambda shard: search_shard(shard, window), "doc_id long, start long, stop long")
    )
    return copies.union(found).union(_repeated_single_windows(worded.where("crowded"), window))


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """doc_id, n_words, n_removed and kept, the other words joined by spaces, of each row."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    runs = _written(
        repeated_windows(docs, window).groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("runs"))
    )

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist(), strict=True):
                words = (text or "").encode().split()
                change = np.zeros(len(words) + 1, np.int64)
                for run in found or ():
                    change[run["start"]] += 1
                    change[run["stop"] + window - 1] -= 1
                gone = np.cumsum(change)[:-1] > 0
                kept = b" ".join([words[i] for i in np.flatnonzero(~gone)]) if found else b" ".join(words)
                rows.append((len(words), int(gone.sum()), kept.decode()))
            columns = list(zip(*rows, strict=True)) or [[]] * 3
            types = [pa.int64(), pa.int64(), pa.string()]
            made = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *made], ["doc_id", "n_words", "n_removed", "kept"]
            )

    # Texts without a repeat needn't leave the place where they are read.
    marked = mark_listed(docs, F.col("doc_id"), runs)
    none = F.lit(None).cast(runs.schema["runs"].dataType).alias("runs")
    whole = marked.where("not listed").select("doc_id", "text", none)
    joined = marked.where("listed").join(runs, "doc_id", "left").select("doc_id", "text", "runs")
    return joined.union(whole).mapInArrow(convert, "doc_id long, n_words long, n_removed long, kept string")
