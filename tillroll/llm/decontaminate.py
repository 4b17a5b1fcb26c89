"""Find passages of benchmark items in documents with an Aho-Corasick automaton.

Items are cut into windows of ``window`` consecutive normalised words; a shorter
item is one window. All windows go into one automaton, so each normalised text
is scanned once, whatever the number of items. A match maps back to its words
and through them to character offsets of the original text.

The automaton is built once per Python worker from the items' words. Item lists
longer than ``block_words`` are searched in blocks of that size, one automaton
each, so memory stays bounded however many items there are.

NULL and empty texts have no words: such documents are clean and such items
occur nowhere. Repeated rows get the same result each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLAIN_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Turns every byte that is not part of a word into a space.
SPACED = bytes(c if PLAIN_WORD.fullmatch(bytes([c])) else 32 for c in range(256))
RESULT = "n_words long, n_hit long, items array<string>, spans array<struct<start:int,end:int>>"

Item = tuple[str, tuple[bytes, ...]]


def normalised(text: str | None) -> bytes:
    """UTF-8 bytes with A-Z in lower case; byte offsets stay as they are."""
    return (text or "").encode().lower()


def between_spaces(words: Sequence[bytes]) -> str:
    """The words with a space before, between and after them, a character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


@lru_cache(maxsize=2)
def automaton(items: tuple[Item, ...], window: int) -> ahocorasick.Automaton:
    """Finds the windows of all items; gives their length in words and their items."""
    windows: dict[str, tuple[int, set[str]]] = {}
    for item_id, words in items:
        for i in range(max(1, len(words) - window + 1)):
            part = words[i : i + window]
            windows.setdefault(between_spaces(part), (len(part), set()))[1].add(item_id)
    found = ahocorasick.Automaton()
    for part, value in windows.items():
        found.add_word(part, value)
    found.make_automaton()
    return found


def scan(text: str | None, automata: list[ahocorasick.Automaton]) -> tuple:
    """Number of words, words hit, items found and hit character spans of one text."""
    data = normalised(text)
    words = data.translate(SPACED).split()
    spaced = between_spaces(words)
    hits: list[tuple[int, int]] = []
    items: set[str] = set()
    for found in automata:
        done = last = 0  # words that end before the character at ``done``
        for end, (length, names) in found.iter(spaced):
            last += spaced.count(" ", done, end)
            done = end
            hits.append((last - length, last))
            items |= names
    merged: list[list[int]] = []
    for start, end in sorted(hits):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    spans = []
    if merged:
        at = [m.span() for m in PLAIN_WORD.finditer(data)]
        spans = [
            {"start": len(data[: at[a][0]].decode()), "end": len(data[: at[b - 1][1]].decode())}
            for a, b in merged
        ]
    return len(words), sum(b - a for a, b in merged), sorted(items), spans


def item_blocks(benchmark: DataFrame, block_words: int) -> list[tuple[Item, ...]]:
    """The items' words in blocks of at most ``block_words`` (or one longer item)."""
    blocks: list[list[Item]] = [[]]
    size = 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = tuple(PLAIN_WORD.findall(normalised(row.text)))
        if words:
            if blocks[-1] and size + len(words) > block_words:
                blocks.append([])
                size = 0
            blocks[-1].append((row.item_id or "", words))
            size += len(words)
    return [tuple(block) for block in blocks if block]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    block_words: int = 50_000,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """``row``, a struct of the columns ``keep`` (all), with the benchmark words of each text.

    Adds n_words, n_hit (words inside an occurring window), items (ids of the
    items with occurring windows, sorted as strings) and spans (hit passages as
    character offsets in the original text).
    """
    blocks = docs.sparkSession.sparkContext.broadcast(item_blocks(benchmark, block_words))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = [automaton(block, window) for block in blocks.value]
        for batch in batches:
            found = [scan(t, automata) for t in batch.column("text").to_pylist()]
            columns = list(zip(*found, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *map(pa.array, columns, result_types)],
                ["row", "n_words", "n_hit", "items", "spans"],
            )

    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    result_types = [pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(span)]
    given = docs.select(F.struct(*(keep or ["*"])).alias("row"), F.col("text"))
    schema = given.schema["row"].dataType.simpleString()
    return given.mapInArrow(search, f"row {schema}, {RESULT}")


def is_contaminated(min_percent: int = 5):
    """Whether enough of a text's words are benchmark words, given n_hit and n_words."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= min_percent * F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_percent: int = 5) -> DataFrame:
    """The documents that hold too little of any benchmark item to matter."""
    clean = find_contamination(docs, benchmark).where(~is_contaminated(min_percent))
    return clean.select(*(F.col("row")[name].alias(name) for name in docs.columns))


