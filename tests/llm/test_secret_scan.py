"""The secrets in these texts are made up for the test."""

import random
import re

import pytest

from tests.llm.rows import ODD, documents
from tillroll.llm.byte_automaton import Rule, Scanner
from tillroll.llm.secret_scan import BASE_RULES, SERVICE_RULES, find_secrets

RULES = [*BASE_RULES, *SERVICE_RULES]
PIECES = """password|passwd|Secret|TOKEN|api_key|apikey|AKIA|AKIA12|=|:| |"|'|abc|deadbeefdeadbeef|0123456789|é|😀
ABCDEF0123456789|ghp_|A1b2C3d4E5f6G7h8I9j0|xoxb-|-----BEGIN |RSA |PRIVATE KEY|-----|--|eyJ|a.|.|\N{KELVIN SIGN}|ſ
eyJx.eyJy.zzzzzzzzz""".replace("\n", "|").split("|")


def plain_search(text, rules=RULES):
    found = []
    for n, rule in enumerate(rules):
        pattern = re.compile(f"(?:{rule.head})(?P<run>{rule.tail}+)", re.ASCII | (re.I if rule.any_case else 0))
        for m in pattern.finditer(text):
            if len(m["run"]) >= rule.least and len(m[0]) >= rule.shortest:
                found.append((m.start(), n, m.end()))
    return [(rules[n].kind, start, end) for start, n, end in sorted(found)]


def test_automaton_finds_what_a_search_for_each_rule_finds():
    find, rng = Scanner(RULES).find, random.Random(7)
    texts = ["".join(rng.choices(PIECES, k=rng.randrange(15))) for _ in range(20_000)]
    assert [t for t in texts if find(t) != plain_search(t)] == []
    assert {kind for t in texts for kind, _, _ in find(t)} == {rule.kind for rule in RULES}


def test_short_match_takes_its_text():
    find = Scanner(BASE_RULES).find
    assert find("secret: token: abcdefg") == []
    assert find("secret: abcdef, token=abcdefg") == [("assign", 0, 14), ("assign", 16, 29)]


def test_states_that_behave_alike_are_merged():
    rule = Rule("x", "(ab|cb)", "[0-9]")
    step = Scanner([rule]).automaton.step
    # Nothing seen, first letter, head complete, digits, and the end of a match with or without a new first letter.
    assert len(step) // len({*Scanner([rule]).automaton.symbols}) == 6


def test_unbalanced_brackets_are_refused():
    for head in ("(a", "a)"):
        with pytest.raises(ValueError):
            Scanner([Rule("x", head, "b")])


def test_rows_keep_their_columns_and_order(spark):
    texts = [*ODD, "é passwd = 'hunter22' é", "x" * 200_000 + " " + "0a" * 50_000]
    docs = documents(spark, texts)
    got = find_secrets(docs).collect()
    assert {r.row.doc_id: [tuple(s) for s in r.spans] for r in got} == {
        i: plain_search(t or "") for i, t in enumerate(texts)
    }
    assert got[0].row.asDict().keys() == set(docs.columns)
    assert len(find_secrets(docs.union(docs)).collect()) == 2 * len(texts)
    assert find_secrets(documents(spark, [])).count() == 0
