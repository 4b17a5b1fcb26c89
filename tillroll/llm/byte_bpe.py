"""Byte-level BPE: encode texts into token ids by ranked merges, and decode them.

Spark splits each text into words by the vocabulary's pattern. In each Arrow
batch the distinct words are encoded once, by folding the ranked merges over
their bytes with the vocabulary's rank map; every occurrence then takes its
word's ids. Decoding concatenates the byte pieces of the ids, so it returns the
text's UTF-8 bytes exactly.

Token ids are kept packed, as little-endian unsigned 32-bit integers, the form
in which training jobs read them. NULL and empty texts have no tokens. Repeated
rows are encoded alike.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How this family of vocabularies cuts a text into words before merging.
WORD = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    r"| ?[^\p{IsWhite_Space}\p{L}\p{N}]+"
    r"|\p{IsWhite_Space}+(?!\P{IsWhite_Space})|\p{IsWhite_Space}+"
)
NO_MERGE = 1 << 32
#: Texts worked on at a time, so that a worker never holds the tokens of a whole Arrow batch.
TEXTS_AT_ONCE = 500
#: Longer words, in bytes, are merged one by one.
LONG_WORD = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank of each byte piece, from lines of a base64 piece and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


class Merges:
    """The rank of every pair of pieces that joins into a piece."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        for piece, rank in ranks.items():
            for cut in range(1, len(piece)):
                left, right = ranks.get(piece[:cut]), ranks.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([*(pairs[k] for k in self.keys.tolist()), NO_MERGE], np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs of ids; ``NO_MERGE`` for others and for negative ids."""
        if not len(self.keys):
            return np.full(left.shape, NO_MERGE)
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where((self.keys[at] == wanted) & (left >= 0) & (right >= 0), self.ranks[at], NO_MERGE)


def merge_words(words: Sequence[bytes], ranks: dict[bytes, int], merges: Merges) -> list[bytes]:
    """The packed ids of words of similar length, merged side by side.

    Each step merges, in every word at once, the leftmost pair of lowest rank.
    """
    width = max(map(len, words))
    byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
    lengths = np.array([len(w) for w in words])
    letters = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8)
    ids = byte_ids[letters].reshape(len(words), width)
    columns = np.arange(width)
    ids[columns >= lengths[:, None]] = -1
    ids = np.pad(ids, ((0, 0), (0, 1)), constant_values=-1)
    pairs = merges(ids[:, :-1], ids[:, 1:])
    done: list[bytes] = [b""] * len(words)
    open_words = np.arange(len(words))
    while len(open_words):
        at = pairs.argmin(1)
        rows = np.arange(len(ids))
        lowest = pairs[rows, at]
        ended = lowest == NO_MERGE
        for word, row in zip(open_words[ended], ids[ended], strict=True):
            done[word] = row[row >= 0].astype("<u4").tobytes()
        going = ~ended
        open_words, ids, pairs, at, lowest = (x[going] for x in (open_words, ids, pairs, at, lowest))
        rows = np.arange(len(ids))
        moved = columns > at[:, None]
        ids[:, :-1] = np.where(moved, ids[:, 1:], ids[:, :-1])
        ids[rows, at] = lowest
        pairs[:, :-1] = np.where(moved[:, :-1], pairs[:, 1:], pairs[:, :-1])
        pairs[:, -1] = NO_MERGE
        pairs[rows, at] = merges(ids[rows, at], ids[rows, at + 1])
        left = at > 0
        rows, at = rows[left], at[left]
        pairs[rows, at - 1] = merges(ids[rows, at - 1], ids[rows, at])
    return done


def merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one word of any length, with a heap of its pairs."""
    ends = list(range(1, len(word) + 1))  # by the start of each part; 0 once it is merged away
    before = list(range(-1, len(word) - 1))
    heap = [(ranks[word[i : i + 2]], i, i + 2) for i in range(len(word) - 1) if word[i : i + 2] in ranks]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if not middle or middle >= end or middle >= len(word) or ends[middle] != end:
            continue  # one of the two parts has changed since
        ends[start], ends[middle] = end, 0
        if end < len(word):
            before[end] = start
            if (rank := ranks.get(word[start : ends[end]])) is not None:
                heapq.heappush(heap, (rank, start, ends[end]))
        if start and (rank := ranks.get(word[before[start] : end])) is not None:
            heapq.heappush(heap, (rank, before[start], end))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


class Vocabulary:
    """The rank map of one worker, with the words it has encoded lately."""

    def __init__(self, ranks: dict[bytes, int], memory: int):
        self.ranks, self.merges, self.memory = ranks, Merges(ranks), memory
        self.known: dict[bytes, bytes] = {}
        pieces = [b""] * (max(ranks.values(), default=-1) + 1)
        for piece, rank in ranks.items():
            pieces[rank] = piece
        self.pieces = pa.array(pieces, pa.large_binary())

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The packed ids of distinct words; a word that is a piece has its rank."""
        if len(self.known) > self.memory:
            self.known.clear()
        found = {w: self.known[w] for w in words if w in self.known}
        by_length = defaultdict(list)
        for word in words:
            if word in found:
                continue
            if (rank := self.ranks.get(word)) is not None:
                found[word] = np.array([rank], "<u4").tobytes()
            elif len(word) > LONG_WORD:
                found[word] = np.array(merge_long(word, self.ranks), "<u4").tobytes()
            else:
                by_length[-(-len(word) // 4)].append(word)
        for group in by_length.values():
            for some in range(0, len(group), 10_000):
                part = group[some : some + 10_000]
                found.update(zip(part, merge_words(part, self.ranks, self.merges), strict=True))
        self.known.update(found)
        return [found[word] for word in words]


@lru_cache(maxsize=1)
def _vocabulary(ranks: tuple[tuple[bytes, int], ...], memory: int) -> Vocabulary:
    return Vocabulary(dict(ranks), memory)


def _ends(lengths: pa.Array) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths.to_numpy(zero_copy_only=False))]).astype(np.int64)


def _joined(parts: pa.LargeBinaryArray, ends: np.ndarray) -> pa.Array:
    """Concatenates runs of neighbouring values; ``ends`` are the borders of the runs."""
    _, offsets, data = parts.buffers()
    at = np.frombuffer(offsets, np.int64)[: len(parts) + 1] if len(parts) else np.zeros(1, np.int64)
    borders = pa.py_buffer(at[ends].tobytes())
    joined = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, borders, data])
    return joined.cast(pa.binary())


def encode_words(words: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """The packed ids of each list of words."""
    coded = words.flatten().dictionary_encode()
    distinct = coded.dictionary.cast(pa.binary()).to_pylist()
    ids = pa.array(vocabulary.encode(distinct), pa.large_binary())
    return _joined(ids.take(coded.indices), _ends(words.value_lengths()))


def decode_ids(packed: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """The bytes that each list of packed ids stands for."""
    packed = packed.fill_null(b"")
    ids = np.frombuffer(b"".join(packed.to_pylist()), "<u4")
    ends = np.concatenate([[0], np.cumsum([len(x.as_buffer()) // 4 for x in packed])]).astype(np.int64)
    return _joined(vocabulary.pieces.take(pa.array(ids)), ends)


def in_parts(
    batches: Iterator[pa.RecordBatch], source: str, name: str, work: Callable[[pa.Array], pa.Array]
) -> Iterator[pa.RecordBatch]:
    """``row`` and ``name``, made from ``source`` for at most ``TEXTS_AT_ONCE`` rows at a time.

    A ``source`` that is no column of its own is taken from ``row``."""
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(start, TEXTS_AT_ONCE)
            row = part.column("row")
            given = part.column(source) if source in part.schema.names else row.field(source)
            yield pa.RecordBatch.from_arrays([row, work(given)], ["row", name])


def _with_column(
    given: DataFrame, ranks: dict[bytes, int], source: str, name: str, work, memory: int
) -> DataFrame:
    """``row`` of ``given`` with ``name``, made from ``source`` batch by batch."""
    shared = given.sparkSession.sparkContext.broadcast(tuple(ranks.items()))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(shared.value, memory)
        return in_parts(batches, source, name, lambda values: work(values, vocabulary))

    row = given.schema["row"].dataType.simpleString()
    return given.mapInArrow(convert, f"row {row}, {name} binary")


def encode(
    table: DataFrame,
    ranks: dict[bytes, int],
    keep: Sequence[str] | None = None,
    memory: int = 300_000,
) -> DataFrame:
    """``row``, a struct of the columns ``keep`` (all), with ``tokens``, the ids of its text.

    ``memory`` is the number of encoded words that each worker remembers.
    """
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD), F.lit(0))
    given = table.select(F.struct(*(keep or ["*"])).alias("row"), words.alias("words"))
    return _with_column(given, ranks, "words", "tokens", encode_words, memory)


def decode(
    encoded: DataFrame, ranks: dict[bytes, int], keep: Sequence[str] | None = None
) -> DataFrame:
    """``row``, a struct of the columns ``keep`` (all), with ``decoded``, the text's bytes."""
    # Tokens that are part of the row anyway aren't sent to the workers twice.
    beside = ["tokens"] if keep and "tokens" not in keep else []
    given = encoded.select(F.struct(*(keep or ["*"])).alias("row"), *beside)
    return _with_column(given, ranks, "tokens", "decoded", decode_ids, 0)


def count(tokens: str = "tokens"):
    """The number of packed ids in a column."""
    return (F.octet_length(tokens) / 4).cast("long")
