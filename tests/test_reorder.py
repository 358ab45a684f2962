"""Demand forecasts against a plain version, and against each product's own mean."""

import math
import os
import statistics

import duckdb

from shoplens.plans import analytics

UNITS_SQL = """
SELECT i.product_id, (year(o.created_at) - 2023) * 12 + month(o.created_at) - 1 AS month, sum(i.quantity)
FROM (SELECT DISTINCT ON (id) * FROM read_parquet('{0}/order_items.parquet')) i
JOIN read_parquet('{0}/shop_orders.parquet') o ON o.id = i.order_id
WHERE i.quantity > 0 AND o.status IN ('COMPLETED', 'DELIVERED', 'SHIPPED') AND o.created_at >= '2023-01-01' AND o.created_at < '2025-01-01'
GROUP BY ALL
"""


def plain_forecast(history):
    n = len(next(iter(history.values())))
    means = {p: statistics.mean(u) for p, u in history.items()}
    chance = statistics.mean(statistics.variance(u) for u in history.values()) / n
    spread, overall = statistics.variance(means.values()), statistics.mean(means.values())
    trust = max(spread - chance, 0) / spread
    return {p: trust * m + (1 - trust) * overall for p, m in means.items()}


def test_plan_equals_a_plain_version_and_beats_the_mean(spark, sf001):
    con = duckdb.connect()
    stock = dict(con.execute(f"SELECT id, coalesce(stock_quantity, 0) FROM read_parquet('{os.path.join(sf001, 'products.parquet')}')").fetchall())
    units = {p: [0] * 24 for p in stock}
    for product, month, n in con.execute(UNITS_SQL.format(sf001)).fetchall():
        if product in units:
            units[product][month] = int(n)
    test, forecast = plain_forecast({p: u[:23] for p, u in units.items()}), plain_forecast(units)
    rows = {r.product_id: r for r in analytics.reorder_plan(spark, sf001).collect()}
    assert rows.keys() == stock.keys()
    for p, r in rows.items():
        assert math.isclose(r.test_forecast, test[p], abs_tol=1e-6) and math.isclose(r.forecast, forecast[p], abs_tol=1e-6)
        assert (r.test_units, r.stock) == (units[p][23], stock[p]) and r.reorder_quantity == max(0, math.ceil(r.forecast - r.stock))
    missed = lambda guess: sum((guess(p) - u[23]) ** 2 for p, u in units.items())
    assert missed(lambda p: rows[p].test_forecast) <= 1.02 * missed(lambda p: statistics.mean(units[p][:23]))
