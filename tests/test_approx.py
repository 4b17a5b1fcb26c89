"""The approximate figures stay within their stated error against exact ones."""

import duckdb
import pytest

from tillroll.operators import approx
from tillroll.sources.tables import load_tables


@pytest.mark.parametrize("where", ["sf_small", "odd_dir"])
def test_distinct_customers_within_5_percent_and_exact_when_small(spark, request, where):
    root = request.getfixturevalue(where)
    exact = dict(
        ((u, m), n) for u, m, n in duckdb.sql(f"""
        SELECT user_id, CAST(date_trunc('month', "timestamp") AS DATE),
               count(DISTINCT lower(regexp_replace(customer_email, '^\\s+|\\s+$', '', 'g')))
        FROM read_parquet('{root}/invoices.parquet')
        WHERE "timestamp" IS NOT NULL AND customer_email IS NOT NULL AND customer_email <> ''
        GROUP BY 1, 2""").fetchall()
    )
    got = {(r.user_id, r.month): r.customers_est for r in approx.approx_distinct_customers(load_tables(spark, root)).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        if n <= 100:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.05 * n


def test_quantiles_are_members_within_rank_error(spark, sf_small):
    amounts = {}
    for u, a in duckdb.sql(f"SELECT user_id, amount FROM read_parquet('{sf_small}/invoices.parquet')").fetchall():
        amounts.setdefault(u, []).append(a)
    for r in approx.approx_order_value_quantiles(load_tables(spark, sf_small)).collect():
        values = sorted(amounts[r.user_id])
        n = len(values)
        assert r.invoices == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_top_products_cover_the_leaders(spark, sf_small):
    exact = duckdb.sql(f"""SELECT product_id, sum(coalesce(quantity, 0)) AS u FROM read_parquet('{sf_small}/invoice_lines.parquet')
                          GROUP BY 1 ORDER BY u DESC, product_id""").fetchall()
    total = sum(u for _, u in exact)
    got = sorted(approx.approx_top_products(load_tables(spark, sf_small)).collect(), key=lambda r: r.rank)
    assert [r.rank for r in got] == list(range(1, 21))
    units = dict(exact)
    for r in got:
        assert abs(r.units_est - units[r.product_id]) <= 0.001 * total
    kth = exact[19][1]
    must = {p for p, u in exact if u > kth + 0.002 * total}
    assert must <= {r.product_id for r in got}
