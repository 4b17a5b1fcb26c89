import random

from tests.llm.rows import ODD, documents, plain_words
from tillroll.llm import decontaminate


def expected(text, items, window=13):
    words, hit, found = plain_words(text), set(), set()
    for item_id, item in items:
        letters = plain_words(item)
        for k in range(max(1, len(letters) - window + 1)) if letters else ():
            part = letters[k : k + window]
            for i in range(len(words) - len(part) + 1):
                if words[i : i + len(part)] == part:
                    hit.update(range(i, i + len(part)))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def test_hits_equal_a_plain_search(spark):
    draw = random.Random(3)
    prose = lambda n: " ".join(draw.choice(["Ab", "cd,", "ef", "É9"]) for _ in range(n))
    items = [(1, prose(40)), (2, prose(13)), (10, "ef ab?"), (3, None), (4, " ... "), (10, prose(20))]
    texts = [*ODD, *(prose(draw.randrange(60)) for _ in range(40))]
    texts += [prose(9) + "\n" + items[0][1].upper() + "; " + prose(5), items[1][1] + "x", items[1][1]]
    docs = documents(spark, texts)
    for block_words in (50_000, 30):
        found = decontaminate.find_contamination(
            docs, benchmark(spark, items), block_words=block_words
        ).collect()
        assert len(found) == len(texts)
        for r in found:
            assert (r.n_words, r.n_hit, r["items"]) == expected(texts[r.row.doc_id], items)


def test_spans_are_offsets_in_the_original_text(spark):
    text = "Ünï 😀 start. One, TWO; three!  End"
    docs = documents(spark, [text])
    (r,) = decontaminate.find_contamination(docs, benchmark(spark, [(1, "one two three")])).collect()
    assert [text[s.start : s.end] for s in r.spans] == ["One, TWO; three"]


def test_only_documents_with_enough_benchmark_words_are_dropped(spark):
    passage = " ".join(f"q{i}" for i in range(13))
    texts = {1: passage, 2: passage + " x" * 247, 3: passage + " x" * 248, 4: None, 5: "clean"}
    docs = documents(spark, texts)
    kept = decontaminate.drop_contaminated(docs.union(docs), benchmark(spark, [(1, passage)]))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 3, 4, 4, 5, 5]


def test_empty_tables(spark):
    assert decontaminate.drop_contaminated(documents(spark, []), benchmark(spark, [])).count() == 0
    assert decontaminate.drop_contaminated(documents(spark, ["a"]), benchmark(spark, [])).count() == 1
