from collections import Counter

import pytest

from tests.llm.rows import ODD, documents, sentence, spaced_words
from tillroll.llm import quality_rules


def expected(text):
    words = spaced_words(text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {
        j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)
    }
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum((text or "").count(c) for c in "#*$%&|<>"),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_statistics_equal_a_plain_count(spark):
    texts = [*ODD, "a b c a b c d", "a b\n\na b\n a b\n#|<>", "a a a a", "x y z\nx y z\nx y q"]
    got = quality_rules.text_statistics(documents(spark, texts)).collect()
    assert len(got) == len(texts)
    for r in got:
        counts = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert counts == expected(texts[r.row.doc_id])


@pytest.mark.parametrize(
    ("line", "fails"),
    [
        ("A plain sentence, as people write it.", False),
        ("A heading without a full stop", False),
        ("", False),
        ("He said: read more books, and go home early.", False),
        ("BUY!!! NOW!!! $$$ ###", True),
        ("News | Sport | Weather | Travel", True),
        ("About us", True),
        ("Home About us Contact us Jobs", True),
        ("Home cooking for beginners", False),
        ("She walked home", False),
        ("© 2020 Example. All rights reserved.", True),
        (sentence(30) + " The island is reached by ships powered by steam. " + sentence(30, 1), False),
        (
            "This site uses cookies to make your visit better. By browsing on, you agree to our use of cookies,"
            " as set out in the cookie policy, and to the terms of use of this site.",
            True,
        ),
        (
            "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor incididunt ut labore"
            " et dolore magna aliqua. Ut enim ad minim veniam, quis nostrud exercitation ullamco laboris nisi.",
            True,
        ),
    ],
)
def test_line_rules(spark, line, fails):
    one = spark.createDataFrame([(line,)], "line string")
    assert one.select(quality_rules.line_fails(one.line)).first()[0] is fails


def test_documents_losing_too_much_go_and_others_lose_bad_lines(spark):
    menu = "\n".join("Shop | Cart | Help | Jobs | News | Blog" for _ in range(1))
    texts = {
        1: sentence(60),
        2: sentence(60) + "\n" + menu,
        3: "\n".join(f"a{i} | b{i} | c{i} | d{i}" for i in range(40)) + "\n" + sentence(20),
        4: sentence(49),
        5: "one two three four " * 30,
        6: None,
    }
    docs = documents(spark, texts)
    kept = quality_rules.clean_documents(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, texts[1])] * 2 + [
        (2, sentence(60))
    ] * 2


def test_a_document_of_one_line_may_mention_a_notice(spark):
    text = f"{sentence(40)} The shop explains its privacy policy to every guest. {sentence(40, 1)}"
    kept = quality_rules.clean_documents(documents(spark, [text])).collect()
    assert [r.text for r in kept] == [text]


def test_empty_table(spark):
    assert quality_rules.clean_documents(documents(spark, [])).count() == 0
