"""Score the quality of texts with a generalised additive model.

The model adds up one lookup table per text measure and one per chosen pair of
measures. Boosting visits the tables in turns; each visit fits a tree of a few
leaves to what is still unexplained and adds a small part of it to the table, so
the final model needs no trees: a text's score is the sum of one entry of each
table, taken by the bins of its measures.

The measures describe how a text is written, not what it says, so they hold for
any language. NULL and empty texts have measures of zero and are scored like any
other. Repeated rows get the same score.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASURES = [
    "words",
    "bytes per word",
    "words per line",
    "share of distinct words",
    "share of distinct word pairs",
    "share of distinct lines",
    "capitals",
    "digits",
    "marks that end or part sentences",
    "other marks",
    "bars",
    "non-ASCII bytes",
]
_BYTES = np.arange(256)
_CLASSES = np.stack(
    [
        (_BYTES >= 65) & (_BYTES <= 90),
        (_BYTES >= 48) & (_BYTES <= 57),
        np.isin(_BYTES, list(b".,;:?'\"")),
        np.isin(_BYTES, list(b"!#$%&()*+-/<=>@[\\]^_`{}~")),
        _BYTES == ord("|"),
        _BYTES >= 128,
    ]
).astype(float)


def measure(text: str | None) -> np.ndarray:
    """The values of ``MEASURES`` for one text."""
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line]
    n = len(words)
    if not n:
        return np.zeros(len(MEASURES))
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    head = [
        n,
        len(data) / n,
        n / len(lines),
        len(set(words)) / n,
        (len(set(zip(words, words[1:], strict=False))) + 1) / n,
        len(set(lines)) / len(lines),
    ]
    return np.concatenate([head, _CLASSES @ counts / len(data)])


@dataclass
class AdditiveModel:
    """Bin borders and lookup tables; a pair's table has a row for each bin of its first measure."""

    borders: list[np.ndarray]
    start: float
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(b, v, "right") for b, v in zip(self.borders, values.T, strict=True)])

    def score(self, values: np.ndarray) -> np.ndarray:
        """The probability of a good text for each row of measures."""
        bins = self.bins(values)
        total = np.full(len(values), self.start)
        for table, at in zip(self.tables, bins, strict=True):
            total += table[at]
        for table, (a, b) in zip(self.pair_tables, self.pairs, strict=True):
            total += table[bins[a], bins[b]]
        return 1 / (1 + np.exp(-total))


def _best_cut(gradient: np.ndarray, weight: np.ndarray, calm: float = 1.0) -> tuple[float, int]:
    """Gain and place of the best split of a row of bins in two."""
    g, w = np.cumsum(gradient), np.cumsum(weight)
    left = g[:-1] ** 2 / (w[:-1] + calm)
    right = (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + calm)
    gain = left + right - g[-1] ** 2 / (w[-1] + calm)
    at = int(gain.argmax()) if len(gain) else -1
    return (float(gain[at]), at + 1) if at >= 0 else (0.0, 0)


def shallow_tree(gradient: np.ndarray, weight: np.ndarray, leaves: int = 4, calm: float = 1.0) -> np.ndarray:
    """The value for each bin of a tree that splits a row of bins up to ``leaves`` times."""
    parts = [(0, len(gradient))]
    while len(parts) < leaves:
        cuts = [(*_best_cut(gradient[a:b], weight[a:b]), a, b) for a, b in parts]
        gain, at, a, b = max(cuts)
        if gain <= 1e-9:
            break
        parts.remove((a, b))
        parts += [(a, a + at), (a + at, b)]
    value = np.zeros(len(gradient))
    for a, b in parts:
        value[a:b] = gradient[a:b].sum() / (weight[a:b].sum() + calm)
    return value


def pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of a tree that splits a table by one measure, then each part by the other."""
    best = (0.0, np.zeros(gradient.shape))
    for turned in (False, True):
        g, w = (gradient.T, weight.T) if turned else (gradient, weight)
        gain, at = _best_cut(g.sum(1), w.sum(1))
        value = np.zeros(g.shape)
        for part in (slice(0, at), slice(at, None)):
            more, _ = _best_cut(g[part].sum(0), w[part].sum(0))
            gain += more
            value[part] = shallow_tree(g[part].sum(0), w[part].sum(0), 2)
        if gain > best[0]:
            best = gain, value.T if turned else value
    return best


def fit(
    values: np.ndarray, labels: np.ndarray, rounds: int = 200, rate: float = 0.1, n_bins: int = 32, n_pairs: int = 6
) -> AdditiveModel:
    """Learn the tables from rows of measures and their labels (1: good, 0: bad)."""
    cuts = np.linspace(0, 1, n_bins + 1)[1:-1]
    borders = [np.unique(np.quantile(v, cuts)) if len(v) else np.zeros(0) for v in values.T]
    start = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    tables = [np.zeros(len(b) + 1) for b in borders]
    model = AdditiveModel(borders, start, tables, [], [])
    if not len(labels):
        return model
    bins = model.bins(values)
    total = np.full(len(labels), start)

    def unexplained(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return np.bincount(at, labels - chance, size), np.bincount(at, chance * (1 - chance), size)

    for _ in range(rounds):
        for table, at in zip(tables, bins, strict=True):
            step = rate * shallow_tree(*unexplained(at, len(table)))
            table += step
            total += step[at]

    places, shapes, gains = {}, {}, {}
    for a, b in combinations(range(len(borders)), 2):
        shapes[a, b] = (len(tables[a]), len(tables[b]))
        places[a, b] = bins[a] * len(tables[b]) + bins[b]
        sums = unexplained(places[a, b], len(tables[a]) * len(tables[b]))
        gains[a, b] = pair_tree(*(s.reshape(shapes[a, b]) for s in sums))[0]
    model.pairs = sorted(gains, key=gains.get, reverse=True)[:n_pairs]
    model.pair_tables = [np.zeros(shapes[pair]) for pair in model.pairs]
    for _ in range(rounds // 2):
        for pair, table in zip(model.pairs, model.pair_tables, strict=True):
            sums = unexplained(places[pair], table.size)
            step = rate * pair_tree(*(s.reshape(table.shape) for s in sums))[1]
            table += step
            total += step.ravel()[places[pair]]
    return model


def is_held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept for testing, never for learning: a fixed quarter."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> AdditiveModel:
    """Fit the model to labelled documents (doc_id, quality) that are not held out.

    At most ``max_rows`` of them are used, chosen by a hash of their doc_id, so
    what reaches one machine stays small however many labels there are.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out())
    some = known.groupBy("doc_id").agg(F.max("quality").cast("double").alias("quality"))
    some = some.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    measured = _measured(docs.select("doc_id", "text").join(F.broadcast(some), "doc_id"), ["quality"])
    rows = measured.select("row.quality", "measures").toPandas()
    values = np.array(rows["measures"].tolist(), float).reshape(-1, len(MEASURES))
    return fit(values, rows["quality"].to_numpy(float))


def _measured(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([measure(t) for t in batch.column("text").to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("row"), found], ["row", "measures"])

    given = docs.select(F.struct(*keep).alias("row"), "text")
    row = given.schema["row"].dataType.simpleString()
    return given.mapInArrow(convert, f"row {row}, measures array<double>")


def score(docs: DataFrame, model: AdditiveModel, keep: Sequence[str] | None = None) -> DataFrame:
    """``row``, a struct of the columns ``keep`` (all), with the score (0 to 1) of its text."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            values = np.array([measure(t) for t in texts]).reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(model.score(values))], ["row", "score"])

    given = docs.select(F.struct(*(keep or ["*"])).alias("row"), F.col("text"))
    row = given.schema["row"].dataType.simpleString()
    return given.mapInArrow(convert, f"row {row}, score double")
