import re
from collections import Counter
from itertools import permutations

import numpy as np

from tests.llm.rows import ODD, sentence, spaced_words
from tillroll.llm.filter_audit import FILTERS, audit_filters, failure_counts, survivors

LETTERS = "".join(FILTERS)


def fails(text, copied):
    words = spaced_words(text)
    checks = [
        len(words) < 50,
        100 * len(set(words)) < 65 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        re.search(r"[#$%&*|]", text) is not None,
        copied,
    ]
    return {letter for letter, failed in zip(LETTERS, checks, strict=True) if failed}


def filter_one_by_one(rows, labels):
    """The same table by filtering lists; rows are (doc_id, text, source)."""
    first = {}
    for doc_id, text, _ in rows:
        first[text or ""] = min(first.get(text or "", 1 << 63), 1 << 63 if doc_id is None else doc_id)
    parts = {}
    for doc_id, text, source in rows:
        copied = (1 << 63 if doc_id is None else doc_id) > first[text or ""]
        parts.setdefault(source or "", []).append((fails(text or "", copied), *labels.get(doc_id, (0, 0))))
    result = []
    for part, docs in parts.items():
        total, steps = Counter(), []
        for order in permutations(LETTERS):
            left = docs
            for step, f in enumerate(order, start=1):
                gone = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                total[f] += len(gone)
                redundant = sum(f in d[0] for d in docs) - len(gone)
                alone = sum(d[0] == {f} for d in docs)
                lost = sum(d[1] == 1 for d in gone), sum(d[2] == 1 for d in gone)
                steps.append((part, "".join(order), step, len(left), len(gone), redundant, alone, *lost))
        result += [(*s, total[s[1][s[2] - 1]]) for s in steps]
    return sorted(result)


def tables(spark, rows, labels):
    docs = spark.createDataFrame(
        [(*row, None, None) for row in rows], "doc_id long, text string, source string, part string, n int"
    )
    marks = [(i, q, t, None) for i, (q, t) in labels.items()]
    return docs, spark.createDataFrame(marks, "doc_id long, quality int, toxic int, good string")


def test_every_order_equals_filtering_step_by_step(spark):
    clean, shout = sentence(60), "LOUD " * 70
    texts = [*ODD, clean, clean, clean + " 5%", shout, shout, sentence(20), sentence(20) + "$", sentence(55).upper()]
    rows = [(i, text, [None, "", "web", "books"][i % 4]) for i, text in enumerate(texts)]
    rows += [(3, clean, "web"), (3, clean, "web"), (None, clean, "news"), (None, "only here", "news")]
    labels = {i: (i % 2, None if i % 5 == 0 else int(i % 3 == 0)) for i in range(0, len(texts), 2)}
    docs, marks = tables(spark, rows, labels)
    got = audit_filters(failure_counts(docs, marks.union(marks)))
    assert sorted(map(tuple, got.collect())) == filter_one_by_one(rows, labels)


def test_walk_counts_survivors_of_every_subset():
    cells = {failed: np.array([failed + 1]) for failed in range(16)}
    states = survivors(cells, 4)
    for subset in range(16):
        assert states[subset] == sum(n for failed, n in cells.items() if not failed & subset)


def test_empty_tables(spark):
    docs, marks = tables(spark, [], {})
    assert audit_filters(failure_counts(docs, marks)).count() == 0
    docs, _ = tables(spark, [(1, "a", "web")], {})
    assert {(r.good_lost, r.toxic_lost) for r in audit_filters(failure_counts(docs, marks)).collect()} == {(0, 0)}
