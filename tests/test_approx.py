"""Sketch-based analyses stay within their stated error of the exact answer."""

from __future__ import annotations

import bisect
import math

from orderlens.plans import regions, sales


def test_approx_adoption_close_to_exact(spark, sf):
    exact = {(r.order_year, r.region): r for r in regions.loyalty_adoption(spark, sf).collect()}
    approx = {(r.order_year, r.region): r
              for r in regions.approx_loyalty_adoption(spark, sf).collect()}
    assert set(approx) == set(exact)
    for key, e in exact.items():
        a = approx[key]
        assert abs(a.customers - e.customers) <= 0.05 * e.customers
        assert abs(a.loyalty_members - e.loyalty_members) <= 0.05 * e.loyalty_members
        if e.loyalty_adoption_rate:
            assert abs(a.loyalty_adoption_rate - e.loyalty_adoption_rate) <= \
                0.07 * e.loyalty_adoption_rate


def _rank_ok(prices: list, value, q: float) -> bool:
    """``value`` is in the group and one of its ranks lies within 1% of ceil(q·n)."""
    n = len(prices)
    lo = bisect.bisect_left(prices, value) + 1
    hi = bisect.bisect_right(prices, value)
    if hi < lo:
        return False
    target = math.ceil(q * n)
    nearest = min(max(target, lo), hi)
    return abs(nearest - target) <= 0.01 * n


def test_price_quantiles_rank_error(spark, sf, duck):
    groups = {}
    for pid, year, price in duck.sql(
            "WITH so AS (SELECT DISTINCT * FROM shop_orders) SELECT product_id, "
            "CAST(year(order_ts) AS INTEGER), usd_price FROM so "
            "WHERE order_ts IS NOT NULL AND usd_price IS NOT NULL").fetchall():
        groups.setdefault((pid, year), []).append(price)
    for prices in groups.values():
        prices.sort()
    rows = sales.approx_price_quantiles(spark, sf).collect()
    assert {(r.product_id, r.order_year) for r in rows} == set(groups)
    for r in rows:
        prices = groups[(r.product_id, r.order_year)]
        assert r.orders == len(prices)
        assert _rank_ok(prices, r.p50_price, 0.5)
        assert _rank_ok(prices, r.p90_price, 0.9)
