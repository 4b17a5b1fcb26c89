import hashlib
import math
from collections import Counter
from zlib import crc32

import numpy as np

from tests.llm.rows import ODD, documents, plain_words, sentence
from tillroll.llm.target_sampling import bit_planes, draw_like_target


def runs(text, longest):
    words = plain_words(text)
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain_draw(docs, target, percent, min_words, longest=1):
    buckets = {i: [crc32(r.encode()) % 10_000 for r in runs(text, longest)] for i, text in docs.items()}
    s = Counter(b for found in buckets.values() for b in found)
    t = Counter(crc32(r.encode()) % 10_000 for text in target for r in runs(text, longest))

    def gain(b):
        return math.floor(
            1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))
        )

    scores = {}
    for i, found in buckets.items():
        weight = sum(map(gain, found)) // len(found) if found else 0
        drawn = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))
        scores[i] = (len(found), weight, weight + noise)
    enough = sorted((i for i in docs if len(plain_words(docs[i])) >= min_words), key=lambda i: (-scores[i][2], i))
    ranks = {i: n for n, i in enumerate(enough[: percent * len(enough) // 100], start=1)}
    return {i: (*scores[i], ranks.get(i)) for i in docs}


def test_draw_equals_plain_sums(spark):
    texts = [*ODD, *(sentence(20 + i, i % 3) for i in range(40)), *["the same words " * 9] * 20, "x y " * 40_000]
    target = [None, "", sentence(30, 1), "The same; WORDS"]
    for longest in (1, 2):
        drawn = draw_like_target(documents(spark, texts), documents(spark, target), 35, 20, longest)
        got = {r.row.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in drawn.collect()}
        assert got == plain_draw(dict(enumerate(texts)), target, 35, 20, longest)


def test_bit_planes_add_up_exactly():
    rng = np.random.default_rng(1)
    counts, gains = rng.integers(0, 1 << 20, 300), rng.integers(-9000, 9000, 300)
    (a, a_worth), (b, b_worth) = (bit_planes(np.arange(300), v, 300) for v in (counts, gains))
    common = np.bitwise_count(a[:, None] & b).sum(axis=2, dtype=np.int64)
    assert a_worth @ common @ b_worth == counts @ gains


def test_texts_like_the_target_are_drawn_more_often(spark):
    texts = {i: sentence(50, i % 10) for i in range(1000)}
    drawn = draw_like_target(documents(spark, texts), documents(spark, [sentence(50, 3)] * 20))
    seeds = Counter(r.row.doc_id % 10 for r in drawn.where("rank is not null").collect())
    assert seeds.total() == 100 and seeds[3] > 50


def test_repeated_rows_rows_without_id_and_an_empty_table(spark):
    docs = documents(spark, {1: sentence(30), None: sentence(30)})
    got = draw_like_target(docs.union(docs), docs, percent=100).collect()
    assert sorted(r.rank for r in got) == [1, 2, 3, 4]
    assert len({(r.row.doc_id, r.score) for r in got}) == 2
    assert draw_like_target(documents(spark, []), docs).count() == 0
