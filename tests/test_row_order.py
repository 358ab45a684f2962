"""Reports whose row order is part of the result, and the audit of broken rankings."""

import pytest

from shoplens.operators import sellers
from shoplens.plans import analytics, reports

# Report and its order: column names, descending with a minus.
ORDERED = {
    "users_registered_after": (reports.users_registered_after, ["-created_at", "id"]),
    "list_users": (reports.list_users, ["-created_at", "id"]),
    "user_order_analytics": (reports.user_order_analytics, ["-total_spent", "user_id"]),
    "top_customers": (reports.top_customers, ["-total_spent", "user_id"]),
    "users_with_total_above": (reports.users_with_total_above, ["-total_spent", "user_id"]),
    "monthly_order_stats": (reports.monthly_order_stats, ["-year", "-month"]),
    "top_selling_products": (reports.top_selling_products, ["-units_sold", "product_id"]),
    "products_in_price_range": (reports.products_in_price_range, ["price", "id"]),
    "top_sellers": (analytics.top_sellers, ["-total_sales", "seller_id"]),
}


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_rows_come_in_order(spark, sf001, name):
    report, order = ORDERED[name]
    rows = report(spark, sf001).collect()
    assert len(rows) > 1
    want = list(rows)
    for column in reversed(order):  # stable sorts, last key first; NULL counts as the largest value
        field, down = column.lstrip("-"), column.startswith("-")
        present = sorted((r for r in want if r[field] is not None), key=lambda r: r[field], reverse=down)
        missing = [r for r in want if r[field] is None]
        want = missing + present if down else present + missing
    assert rows == want


def test_broken_rankings_are_reported(spark):
    ranking = spark.createDataFrame(
        [(1, 1, 1, 1, 5), (2, 3, 2, 3, 5), (3, 2, 2, 1, 5), (4, 1, 1, 1, -5), (5, 3, 2, 2, -1), (6, None, 1, 1, 5)],
        "seller_id long, dense_rank int, region_rank int, row_number int, total_sales int",
    )
    found = {tuple(r) for r in sellers.ranking_violations(ranking).collect()}
    assert found == {(2, "RANK_ORDER"), (3, "RANK_ORDER"), (4, "NEGATIVE_SALES"), (5, "RANK_ORDER"),
                     (5, "NEGATIVE_SALES"), (6, "RANK_ORDER")}
