import random

from tests.llm.rows import ODD, documents, sentence, spaced_words
from tillroll.llm import line_dedup


def within_one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts, min_words):
    lines = [
        ((doc, i), spaced_words(line))
        for doc, text in texts.items()
        for i, line in enumerate((text or "").split("\n"))
        if spaced_words(line)
    ]
    first = {}
    for place, words in sorted(lines):
        first.setdefault(tuple(words), place)
    gone = set()
    for place, words in lines:
        earlier = [
            p for other, p in first.items()
            if p < place and min(len(other), len(words)) >= min_words and within_one_edit(list(other), words)
        ]
        if first[tuple(words)] != place or earlier:
            gone.add(place)
    return gone


def test_removed_lines_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(4)
    base = [[draw.choice("abcd") for _ in range(n)] for n in (3, 4, 5, 5, 6, 7, 8)]
    texts = dict(enumerate(ODD))
    for doc in range(20, 50):
        lines = []
        for _ in range(3):
            words = list(draw.choice(base))
            for _ in range(draw.randrange(3)):
                at = draw.randrange(len(words))
                words[at : at + draw.randrange(2)] = draw.choice([[], ["e"], ["a"]])
            lines.append(draw.choice([" ", "  "]).join(words))
        texts[doc] = "\n".join(lines)
    found = line_dedup.repeated_lines(documents(spark, texts), min_words=3).collect()
    assert len({(r.doc_id, r.line) for r in found}) == len(found)
    assert {(r.doc_id, r.line) for r in found} == expected(texts, 3)


def test_documents_keep_their_other_lines_and_columns(spark):
    a, b, short = sentence(8), sentence(8, seed=1), "Too short."
    texts = {1: f"{a}\n{short}", 2: f"{b}\n{a}\n{short}\n", 3: a.replace("x3", "y"), 4: None, 5: "", None: a}
    docs = documents(spark, texts)
    kept = line_dedup.drop_repeated_lines(docs.union(docs))
    assert kept.columns == docs.columns
    got = sorted(((r.doc_id or 0, r.text) for r in kept.collect()), key=str)
    want = [(0, a), (1, texts[1]), (2, f"{b}\n{short}\n"), (4, None), (5, "")]
    assert got == sorted(want * 2, key=str)


def test_empty_table(spark):
    assert line_dedup.drop_repeated_lines(documents(spark, [])).count() == 0
