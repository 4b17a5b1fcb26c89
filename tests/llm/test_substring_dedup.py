import random

import numpy as np

from tests.llm.rows import ODD, documents, sentence, spaced_words
from tillroll.llm import substring_dedup


def expected(texts, window):
    seen, result = {}, {}
    for doc_id in sorted(texts):
        words = spaced_words(texts[doc_id])
        gone = set()
        for i in range(len(words) - window + 1):
            if seen.setdefault(tuple(words[i : i + window]), (doc_id, i)) != (doc_id, i):
                gone.update(range(i, i + window))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        result[doc_id] = (len(words), len(gone), kept)
    return result


def test_removed_words_equal_a_plain_search(spark):
    draw = random.Random(6)
    prose = lambda n, letters: " ".join(draw.choice(letters) for _ in range(n))
    passages = [prose(30, "abcdef") for _ in range(4)]
    texts = dict(enumerate(ODD))
    for doc_id in range(100, 150):
        parts = [prose(draw.randrange(12), "abcdef"), draw.choice(passages), prose(draw.randrange(30), "ab")]
        texts[doc_id] = "\n".join(draw.sample(parts, 3))
    texts[200] = texts[199] = texts[149]
    for window in (20, 7, 3):
        found = substring_dedup.remove_repeats(documents(spark, texts), window).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == expected(texts, window)


def test_a_passage_in_many_different_surroundings_never_fills_a_shard(spark, monkeypatch):
    draw = random.Random(3)
    prose = lambda n: " ".join(draw.choice("abcdefghij") for _ in range(n))
    passage, run = sentence(24), sentence(6, seed=1)
    texts = {i: f"{prose(20)} {passage if i % 3 else run} {prose(20)}" for i in range(60)}
    texts[60] = f"{passage} {passage} {texts[7]}"
    most = 10
    search = substring_dedup.search_shard

    def guarded(shard, window):
        counts = shard.group_by("anchor").aggregate([("anchor", "count")])
        assert max(counts.column("anchor_count").to_pylist()) <= most
        return search(shard, window)

    monkeypatch.setattr(substring_dedup, "search_shard", guarded)
    docs = documents(spark, texts)
    runs = substring_dedup.repeated_windows
    monkeypatch.setattr(substring_dedup, "repeated_windows", lambda d, w: runs(d, w, anchor_segments=most))
    found = substring_dedup.remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == expected(texts, 20)


def test_index_finds_the_earliest_place():
    draw = np.random.default_rng(1)
    text = np.r_[draw.integers(1, 4, 400), 0]
    index = substring_dedup.FMIndex(text, 5)
    starts = np.arange(len(text) - 5)
    first = {}
    want = [first.setdefault(tuple(text[i : i + 5]), i) for i in starts]
    assert index.earliest(text, starts, 5).tolist() == want


def test_repeated_rows_rows_without_id_and_an_empty_table(spark):
    text = sentence(30)
    docs = documents(spark, {1: text, 2: text, None: text})
    found = substring_dedup.remove_repeats(docs.union(docs)).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, 0)] * 2 + [(1, 0)] * 2 + [(2, 30)] * 2
    assert substring_dedup.remove_repeats(documents(spark, [])).count() == 0
