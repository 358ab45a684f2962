"""Literal-result modes of reports whose original arithmetic is kept only on request."""

import datetime as dt
from decimal import Decimal

from shoplens.operators import cohorts, products
from shoplens.sources.tables import SCHEMAS


def _orders(spark, rows):
    full = [(i, u, Decimal(a), "COMPLETED", "R", d, dt.datetime.combine(d, dt.time()), None, None, None)
            for i, (u, a, d) in enumerate(rows, start=1)]
    return spark.createDataFrame(full, SCHEMAS["shop_orders"])


def test_cohort_month_numbers_wrap_and_size_follows_activity_in_compat(spark):
    orders = _orders(spark, [
        (1, "10.00", dt.date(2023, 1, 5)), (1, "20.00", dt.date(2024, 2, 5)),   # months 0 and 13
        (2, "30.00", dt.date(2023, 1, 9)), (2, "40.00", dt.date(2023, 2, 9)),   # months 0 and 1
    ])
    fixed = {(r.month_number): (r.cohort_size, r.active_customers) for r in cohorts.cohort_retention(orders).collect()}
    assert fixed == {0: (2, 2), 1: (2, 1), 13: (2, 1)}
    literal = {r.month_number: (r.cohort_size, r.active_customers, r.retention_percent)
               for r in cohorts.cohort_retention(orders, compat=True).collect()}
    assert literal == {0: (2, 2, Decimal("100.00")), 1: (2, 2, Decimal("100.00"))}


def test_unit_growth_divides_as_integers_in_compat(spark):
    d1, d2 = dt.date(2024, 5, 3), dt.date(2024, 6, 3)
    orders = _orders(spark, [(1, "10.00", d1), (1, "15.00", d2)])
    items = spark.createDataFrame([(1, 1, 7, 10, Decimal("1.00")), (2, 2, 7, 15, Decimal("1.00"))],
                                  SCHEMAS["order_items"])
    prods = spark.createDataFrame([(7, "S", "P", None, Decimal("1.00"), 3, 5, dt.datetime(2024, 1, 1))],
                                  SCHEMAS["products"])
    cats = spark.createDataFrame([(3, "C", None, True)], SCHEMAS["categories"])

    def june(compat):
        rows = products.product_trends(prods, cats, items, orders, compat=compat).collect()
        return [r.units_growth for r in rows if r.month == dt.date(2024, 6, 1)][0]

    assert june(False) == Decimal("50.00")
    assert june(True) == Decimal("0.00")


def test_order_totals_count_per_line_in_compat(spark):
    d = dt.date(2024, 11, 20)
    orders = _orders(spark, [(1, "100.00", d)])
    items = spark.createDataFrame([(1, 1, 7, 1, Decimal("1.00")), (2, 1, 8, 1, Decimal("1.00")),
                                   (3, 1, 9, 1, Decimal("1.00"))], SCHEMAS["order_items"])
    prods = spark.createDataFrame([(p, f"S{p}", "P", None, Decimal("1.00"), 3, 5, dt.datetime(2024, 1, 1))
                                   for p in (7, 8, 9)], SCHEMAS["products"])
    cats = spark.createDataFrame([(3, "C", None, True)], SCHEMAS["categories"])
    once = products.category_growth(prods, cats, items, orders).collect()[0]
    per_line = products.category_growth(prods, cats, items, orders, compat=True).collect()[0]
    assert (once.current_sales, per_line.current_sales) == (Decimal("100.00"), Decimal("300.00"))
    dims = {r.dimension: r.sales for r in products.sales_by_dimension(prods, cats, items, orders, min_sales=0,
                                                                      compat=True).collect()}
    assert dims == {"CATEGORY": Decimal("300.00"), "ORDER_SOURCE": Decimal("300.00")}



def test_activity_placeholders_in_compat(spark):
    from shoplens.operators import activity

    d = dt.date(2024, 11, 2)
    orders = _orders(spark, [(1, "10.00", d), (1, "20.00", d), (2, "5.00", d)])
    reviews = spark.createDataFrame([(1, 1, 7, 5, "fine", dt.datetime(2024, 11, 3))], SCHEMAS["reviews"])
    rows = activity.user_activity(orders, reviews, compat=True).collect()
    kinds = sorted((r.user_id, r.activity_type) for r in rows if r.activity_type != "ORDER")
    assert kinds == [(1, "PROMOTION"), (1, "REVIEW"), (2, "PROMOTION"), (2, "REVIEW")]
    assert all(r.activity_time == dt.datetime(2025, 1, 1) and r.source_id is None
               for r in rows if r.activity_type != "ORDER")
    normal = activity.user_activity(orders, reviews).collect()
    assert [r.source_id for r in normal if r.activity_type == "REVIEW"] == [1]


def test_positions_in_place_of_keys_in_compat(spark):
    from shoplens.operators import orders as order_reports

    d = dt.date(2024, 3, 1)
    orders = _orders(spark, [(7, "10.00", d), (9, "30.00", d), (9, "5.00", d), (4, "20.00", d)])
    users = spark.createDataFrame([(u, f"u{u}", f"u{u}@x", None, None, None, None, None, True,
                                    dt.datetime(2023, 1, 1), None) for u in (4, 7, 9, 12)], SCHEMAS["shop_users"])
    real = [(r.user_id, r.total_spent) for r in order_reports.user_order_analytics(orders).collect()]
    literal = [(r.user_id, r.total_spent) for r in order_reports.user_order_analytics(orders, compat=True).collect()]
    assert real == [(9, Decimal("35.00")), (4, Decimal("20.00")), (7, Decimal("10.00"))]
    assert literal == [(1, Decimal("35.00")), (2, Decimal("20.00")), (3, Decimal("10.00"))]
    counts = sorted((r.user_id, r.name) for r in order_reports.users_with_order_count(orders, users, compat=True).collect())
    assert counts == [(1, "u4"), (2, "u7"), (3, "u9"), (4, "u12")]
    above = [(r.user_id, r.name) for r in order_reports.users_with_total_above(orders, users, 15, compat=True).collect()]
    assert above == [(1, "u9"), (2, "u4")]


def test_lookups_number_users_by_place_in_compat(spark):
    from shoplens.operators import lookups

    users = spark.createDataFrame([(u, name, f"{name}@x", None, None, None, None, None, True, None, dt.datetime(2024, 1, u)) for u, name in
                                   ((4, "ann"), (7, "bob"), (9, "ade"), (12, "eve"))], SCHEMAS["shop_users"])
    found = lambda df: [(r.id, r.name) for r in df.collect()]
    assert found(lookups.list_users(users, compat=True)) == [(4, "eve"), (3, "ade"), (2, "bob"), (1, "ann")]
    ids = spark.createDataFrame([(2,), (9,)], "id long")
    assert found(lookups.users_by_id(users, ids, compat=True)) == [(2, "bob")] and found(lookups.users_by_id(users, ids)) == [(9, "ade")]
    emails = spark.createDataFrame([("eve@x",)], "email string")
    assert found(lookups.users_by_email(users, emails, compat=True)) == [(1, "eve")]
    assert found(lookups.users_registered_after(users, "2024-01-05", compat=True)) == [(3, "eve"), (2, "ade"), (1, "bob")]
    assert sorted(found(lookups.users_name_like(users, "a", compat=True))) == [(1, "ann"), (2, "ade")]


def test_lifetime_value_periods_wrap_in_compat(spark):
    orders = _orders(spark, [
        (1, "10.00", dt.date(2023, 1, 5)), (1, "20.00", dt.date(2023, 2, 5)), (1, "40.00", dt.date(2024, 2, 5)),  # months 0, 1 and 13
        (2, "30.00", dt.date(2023, 1, 9)),
    ])
    rows = lambda **how: [(r.period, r.cohort_size, r.active_customers, r.period_revenue, r.cumulative_revenue)
                          for r in cohorts.cohort_ltv(orders, start_month="2023-01-01", max_periods=12, **how).orderBy("period", "cumulative_revenue").collect()]
    first = [(0, 2, 2, Decimal("40.00"), Decimal("40.00")), (1, 2, 1, Decimal("20.00"), Decimal("60.00"))]
    assert rows() == first
    assert rows(compat=True) == first + [(1, 2, 1, Decimal("40.00"), Decimal("100.00"))]
