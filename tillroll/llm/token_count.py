"""Count the tokens of texts, with huge documents encoded in overlapping chunks.

The tokenizer never lets a token cross white space, and white space makes no
tokens. Runs of other characters are therefore encoded on their own, each
distinct run once per worker while it is remembered.

A long text is encoded in chunks that overlap. A chunk's cut may fall inside a
word, so each chunk is spliced to the next at a boundary that both encodings
show: a place where a token starts behind white space, which is stable whatever
stands before it. If the overlap holds no common boundary it is widened until
it does. Only one chunk's boundaries are held at a time.

NULL and empty texts have no tokens. Repeated rows are counted alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.memo import Memo

RUN = re.compile(rb"[^\x20\x09-\x0D]+")


@lru_cache(maxsize=1)
def run_lengths(tokenizer: str, memory: int) -> Memo:
    """The number of tokens of a run of characters, under a tokenizer given as JSON."""
    library = Tokenizer.from_str(tokenizer)
    library.no_truncation()
    library.no_padding()

    def tokens(run: bytes) -> int:
        if run.isalpha():  # ASCII letters are one word, which only the merges can cut
            return len(library.model.tokenize(run.lower().decode()))
        word = run.rstrip(b",.;:!?")
        if word.isalpha():  # marks behind letters are a word of their own
            return lengths[word] + lengths[run[len(word) :]]
        # A chunk's cut can split a character; such a run is never counted.
        return len(library.encode(run.decode("utf-8", "replace"), add_special_tokens=False))

    lengths = Memo(tokens, memory)
    return lengths


def boundaries(data: bytes, start: int, end: int, lengths: Memo) -> tuple[dict[int, int], int]:
    """Tokens before each run of ``data[start:end]``, by the run's place, and in all."""
    before, total = {}, 0
    for run in RUN.finditer(data, start, end):
        before[run.start()] = total
        total += lengths[run.group()]
    return before, total


def count_in_chunks(data: bytes, lengths: Memo, chunk: int, overlap: int) -> int:
    """The number of tokens of a long text, chunk by chunk."""
    counted, start, end = 0, 0, chunk
    while end < len(data):
        left, _ = boundaries(data, start, end, lengths)
        width, common = overlap, None
        while common is None:
            begin = max(start, end - width)
            right, _ = boundaries(data, begin, min(len(data), end + overlap), lengths)
            common = max((at for at in right if at > start and at in left), default=None)
            if common is None and begin == start:
                break
            width *= 2
        if common is None:  # one run fills the chunk
            end += end - start
        else:
            counted, start = counted + left[common], common
            end = start + chunk
    return counted + boundaries(data, start, len(data), lengths)[1]


def count_text(text: str | None, lengths: Memo, chunk: int, overlap: int) -> int:
    """The number of tokens of a text."""
    data = (text or "").encode()
    if b"<|" not in data:  # the tokenizer ignores case, except in special tokens
        data = data.lower()
    if len(data) > chunk:
        return count_in_chunks(data, lengths, chunk, overlap)
    return sum(map(lengths.__getitem__, data.split()))


def count_tokens(
    docs: DataFrame,
    tokenizer: str | Path,
    chunk: int = 32_768,
    overlap: int = 1_024,
    memory: int = 500_000,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """``row``, a struct of the columns ``keep`` (all), with n_bytes and n_tokens of its text.

    ``tokenizer`` is the path of a tokenizer's JSON file, one that ignores case and
    drops white space. ``chunk`` and ``overlap`` are in bytes; ``memory`` is the
    number of distinct runs that each worker remembers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text())

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = run_lengths(shared.value, memory)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            tokens = pa.array([count_text(t, lengths, chunk, overlap) for t in texts], pa.int64())
            columns = [batch.column("row"), batch.column("n_bytes"), tokens]
            yield pa.RecordBatch.from_arrays(columns, ["row", "n_bytes", "n_tokens"])

    given = docs.select(
        F.struct(*(keep or ["*"])).alias("row"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.col("text"),
    )
    row = given.schema["row"].dataType.simpleString()
    return given.mapInArrow(measure, f"row {row}, n_bytes long, n_tokens long")
