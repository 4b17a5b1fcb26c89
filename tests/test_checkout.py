"""Checkout and stock allocation against a one-request-at-a-time model."""

import pytest

from tests import sequential_checkout as model
from tillroll.operators import checkout
from tillroll.operators.allocation import allocate
from tillroll.sources.tables import load_tables


@pytest.mark.parametrize("where", ["sf_small", "odd_dir"])
def test_allocation_matches_sequential_model(spark, request, where):
    root = request.getfixturevalue(where)
    verdicts, remaining = checkout.allocate_stock(load_tables(spark, root))
    got = {r["request_id"]: r["accepted"] for r in verdicts.collect()}
    want, left = model.allocate_only(model.load(root))
    assert got == want
    stock_after = {r["product_id"]: r["stock_after"] for r in remaining.collect()}
    assert stock_after == left


@pytest.mark.parametrize("where", ["sf_small", "odd_dir", "sf_large"])
def test_checkout_matches_sequential_model(spark, request, where):
    root = request.getfixturevalue(where)
    judged, _, _ = checkout.judge_checkout(load_tables(spark, root))
    got = {r["request_id"]: (r["channel"], r["verdict"], r["amount"]) for r in judged.collect()}
    want = model.run(model.load(root))
    assert set(got) == set(want)
    diffs = {k: (got[k], want[k]) for k in want if got[k] != want[k]}
    assert not diffs, list(diffs.items())[:5]


def test_one_short_product_in_most_carts(spark):
    """Carts of 1 to 5 compete for one product; every third also wants a second short one."""
    carts = [(n, n % 5 + 1, n * 7 % 4 + 1 if n % 3 == 0 else None) for n in range(3_000)]
    left, want = {1: 2_500, 2: 900}, {}
    for n, first, second in carts:
        need = {1: first} | ({2: second} if second else {})
        want[n] = all(left[p] >= q for p, q in need.items())
        if want[n]:
            left = {p: s - need.get(p, 0) for p, s in left.items()}
    demand = [(n, p, q) for n, first, second in carts for p, q in ((1, first), (2, second)) if q]
    verdicts, remaining = allocate(
        spark.createDataFrame(demand, "request_id long, product_id long, quantity int"),
        spark.createDataFrame([(1, 2_500), (2, 900), (3, None)], "product_id long, stock int"),
        order=["request_id"],
    )
    assert {r.request_id: r.accepted for r in verdicts.collect()} == want
    assert {r.product_id: r.stock_after for r in remaining.collect()} == left | {3: 0}
