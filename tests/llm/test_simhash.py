import random

import numpy as np

from tests.llm.rows import ODD, documents, sentence
from tillroll.functions.graph import components
from tillroll.llm import simhash


def groups(links, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_equal_union_find(spark):
    draw = random.Random(5)
    nodes = range(-60, 60)
    links = [(draw.choice(nodes), draw.choice(nodes)) for _ in range(70)] + [(59, n) for n in range(-9, 9)]
    found = components(spark.createDataFrame(links, "node long, other long"))
    got = {n: n for n in nodes} | {r.node: r.root for r in found.collect()}
    assert got == groups(links, nodes)


def test_groups_of_fingerprints_equal_all_pairs(spark):
    draw = random.Random(8)
    prints = set()
    for _ in range(40):
        base = draw.getrandbits(64)
        for _ in range(12):
            prints.add(base)
            for _ in range(draw.randrange(1, 4)):
                base ^= 1 << draw.randrange(64)
    signed = [p - (p >> 63 << 64) for p in prints]
    pairs = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
    table = spark.createDataFrame([(p,) for p in signed], "print long")
    for tree_size in (8_192, 3):
        links = [(r.node, r.other) for r in simhash.near_links(table, 3, tree_size).collect()]
        assert groups(links, signed) == groups(pairs, signed)
        assert len(links) <= 4 * len(signed) * 4


def test_tree_search_finds_what_a_scan_finds():
    draw = np.random.default_rng(2)
    prints = np.unique(draw.integers(0, 1 << 12, 300).astype(np.uint64))
    keys = np.zeros(len(prints), np.int64)
    query, node = simhash.Trees(keys, prints).search(keys, prints, 2)
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 2
    assert sorted(zip(query.tolist(), node.tolist(), strict=True)) == list(map(tuple, np.argwhere(near).tolist()))


def test_one_document_of_each_group_stays(spark):
    long = sentence(400)
    texts = {5: long, 3: long.upper(), 9: long + " end", 4: sentence(400, seed=1), 7: None, 8: ""}
    docs = documents(spark, texts | {None: sentence(50, seed=2)})
    kept = simhash.drop_near_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 0, 3, 4, 7]


def test_odd_texts_and_an_empty_table(spark):
    assert simhash.near_duplicates(documents(spark, ODD)).count() == len(ODD)
    assert simhash.near_duplicates(documents(spark, [])).count() == 0
