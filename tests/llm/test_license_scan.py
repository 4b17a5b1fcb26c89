from tests.llm.rows import ODD, documents, plain_words
from tillroll.llm.license_scan import NOTICES, PHRASES, scan_licenses


def base(text):
    words = plain_words(text)
    found = [
        (i, label)
        for phrase, label in PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    places = [i for i, _ in found]
    labels = ",".join(sorted({label for _, label in found}))
    return len(words), len(found), min(places, default=None), max(places, default=None), labels


def test_phrases_equal_a_plain_search(spark):
    texts = [
        *ODD,
        "The MIT License, and the mit-license: MIT licenses",
        "CC BY cc by, cc  BY-SA. cc",
        "under the GNU General Public License; the Apache License too",
        "GNU General Public",
        "general public license gnu",
    ]
    got = scan_licenses(documents(spark, texts)).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == base(texts[r.doc_id])


def test_notices_are_found_with_small_changes(spark):
    notice = next(iter(NOTICES)).split()
    changed = [*notice[:6], "really", *notice[6:]]
    texts = [
        "Foo. " + " ".join(notice).upper() + " bar",
        " ".join(changed),
        " ".join(notice[:5]),
        " ".join(reversed(notice)),
        " ".join(w for word in notice for w in (word, "of", "the", "and", "then")),
    ]
    got = {r.doc_id: (r.labels, r.base_labels, r.score) for r in scan_licenses(documents(spark, texts)).collect()}
    assert got[0] == ("mit", "", 1.0)
    assert got[1][:2] == ("mit", "") and 0.8 <= got[1][2] < 1
    assert [got[i] for i in (2, 3, 4)] == [("", "", 0.0)] * 3


def test_repeated_rows_and_an_empty_table(spark):
    docs = documents(spark, {7: "mit license", None: "cc by"})
    got = scan_licenses(docs.union(docs)).collect()
    assert sorted((r.doc_id or 0, r.n_base, r.labels) for r in got) == [(0, 1, "cc-by")] * 2 + [(7, 1, "mit")] * 2
    assert scan_licenses(documents(spark, [])).count() == 0
