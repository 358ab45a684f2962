"""Small exact cases with known answers: segments, ABC classes, sellers, settlement, placement, bulk loads."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from shoplens.operators import catalog, inventory, ledger, orders, products, segments, sellers
from shoplens.sources.tables import SCHEMAS

AS_OF = dt.datetime(2025, 1, 1)


def _shop(spark, sales):
    """sales: (user, product, amount, days before AS_OF); one COMPLETED order with one line each."""
    order_rows, line_rows = [], []
    for i, (user, product, amount, days) in enumerate(sales, start=1):
        day = (AS_OF - dt.timedelta(days=days)).date()
        order_rows.append((i, user, D(amount), "COMPLETED", "R", day, dt.datetime.combine(day, dt.time(12)),
                           None, None, None))
        line_rows.append((i, i, product, 1, D(amount)))
    return (spark.createDataFrame(order_rows, SCHEMAS["shop_orders"]),
            spark.createDataFrame(line_rows, SCHEMAS["order_items"]))


def _catalog(spark, ids):
    return spark.createDataFrame([(i, f"S{i}", f"P{i}", None, D("1.00"), 1, 10, AS_OF) for i in ids],
                                 SCHEMAS["products"])


def test_segments_and_abc_fixture(spark):
    a, b, c = 1, 2, 3
    sales = ([(1, a, "10000", d) for d in range(30, 131, 10)] + [(1, c, "2000", d) for d in range(30, 71, 10)]
             + [(2, a, "10000", d) for d in range(60, 101, 10)] + [(2, b, "5000", d) for d in (70, 80, 90)]
             + [(3, b, "5000", d) for d in (90, 100, 110)] + [(4, c, "2000", 10)])
    order_df, lines = _shop(spark, sales)
    users = spark.createDataFrame([(u, f"u{u}", f"u{u}@x", None, None, None, None, None, True, AS_OF, AS_OF)
                                   for u in range(1, 6)], SCHEMAS["shop_users"])
    got = {(r.segment, r.activity): (r.customers_count, r.segment_revenue, r.avg_order_value, r.revenue_share_percent)
           for r in segments.customer_segments(users, order_df, as_of="2025-01-01").collect()}
    assert got == {
        ("VIP", "ACTIVE"): (1, D("120000.00"), D("7500.00"), D("59.41")),
        ("PREMIUM", "AT_RISK"): (1, D("65000.00"), D("8125.00"), D("32.18")),
        ("REGULAR", "AT_RISK"): (1, D("15000.00"), D("5000.00"), D("7.43")),
        ("NEW", "ACTIVE"): (1, D("2000.00"), D("2000.00"), D("0.99")),
        ("INACTIVE", "CHURNED"): (1, D("0.00"), D("0.00"), D("0.00")),
    }
    abc = {r.product_id: (r.revenue, r.cumulative_percent, r.abc_class)
           for r in products.abc_analysis(_catalog(spark, [a, b, c]), lines, order_df).collect()}
    assert abc == {a: (D("160000.00"), D("79.21"), "A"), b: (D("30000.00"), D("94.06"), "B"),
                   c: (D("12000.00"), D("100.00"), "C")}


def test_ties_share_a_class_with_range_frame_but_not_with_rows_frame(spark):
    order_df, lines = _shop(spark, [(1, 1, "60", 5), (1, 2, "20", 5), (1, 3, "20", 5)])
    ranged = {r.product_id: r.abc_class for r in products.abc_analysis(_catalog(spark, [1, 2, 3]), lines, order_df).collect()}
    assert ranged == {1: "A", 2: "C", 3: "C"}
    rows = {r.product_id: r.abc_class for r in products.abc_xyz(lines, order_df, as_of="2025-01-01").collect()}
    assert rows == {1: "A", 2: "A", 3: "C"}


def test_customer_type_on_the_whole_part_of_spend(spark):
    order_df, _ = _shop(spark, [(1, 1, "9999.99", 3), (2, 1, "10000", 3), (3, 1, "50000.99", 3), (4, 1, "50001", 3)])
    got = {r.user_id: r.customer_type for r in orders.user_order_analytics(order_df).collect()}
    assert got == {1: "NEW", 2: "REGULAR", 3: "REGULAR", 4: "VIP"}


def test_seller_ranks_shares_and_running_totals(spark):
    employees = spark.createDataFrame([(s, f"seller {s}", f"s{s}@x", None, 9, "NORTH", "ACTIVE") for s in (1, 2, 3)],
                                      SCHEMAS["employees"])
    days = [dt.date(2024, 12, 20) + dt.timedelta(days=i) for i in range(5)]
    sale_rows = [(1, 1, 1, D("10000"), 1, days[0], "COMPLETED"), (2, 2, 1, D("15000"), 1, days[1], "COMPLETED"),
                 (3, 1, 1, D("5000"), 1, days[2], "COMPLETED"), (4, 2, 1, D("5000"), 1, days[3], "COMPLETED"),
                 (5, 3, 1, D("8000"), 1, days[4], "COMPLETED")]
    sales = spark.createDataFrame(sale_rows, SCHEMAS["sales_transactions"])
    ranked = {r.seller_id: (r.total_sales, r.region_rank, r.market_share_percent)
              for r in sellers.seller_ranking(employees, sales).collect()}
    assert ranked == {1: (D("15000.00"), 2, D("34.88")), 2: (D("20000.00"), 1, D("46.51")),
                      3: (D("8000.00"), 3, D("18.60"))}
    daily = sellers.daily_running_totals(sales, as_of="2025-01-01").orderBy("sale_date").collect()
    assert daily[-1].cumulative_sales == D("43000.00")
    assert [r.growth_percent for r in daily] == [D("0.00"), D("50.00"), D("-66.67"), D("0.00"), D("60.00")]


def _accounts(spark, balances):
    return spark.createDataFrame([(i, i, "CHECKING", D(b), D(b), True, AS_OF) for i, b in balances.items()],
                                 SCHEMAS["accounts"])


def _requests(spark, moves):
    return spark.createDataFrame([(s, s, f, t, D(a), AS_OF) for s, (f, t, a) in enumerate(moves, start=1)],
                                 "seq bigint, id bigint, from_account_id bigint, to_account_id bigint, "
                                 "amount decimal(18,2), created_at timestamp_ntz")


def _balances(result):
    return {r.id: r.balance for r in result.accounts.collect()}


def test_settlement_cases(spark):
    done = ledger.settle_transfers(_accounts(spark, {1: "1000", 2: "500"}), _requests(spark, [(1, 2, "200")]))
    assert _balances(done) == {1: D("800.00"), 2: D("700.00")}
    refused = ledger.settle_transfers(_accounts(spark, {1: "100", 2: "500"}), _requests(spark, [(1, 2, "200")]))
    assert [(r.outcome, r.reasons) for r in refused.outcomes.collect()] == [("REJECTED", "INSUFFICIENT_FUNDS")]
    assert _balances(refused) == {1: D("100.00"), 2: D("500.00")}
    start = _accounts(spark, {1: "100", 2: "0", 3: "0"})
    one_batch = ledger.settle_transfers(start, _requests(spark, [(1, 2, "100"), (2, 3, "100")]))
    assert [r.outcome for r in one_batch.outcomes.orderBy("seq").collect()] == ["COMPLETED", "REJECTED"]
    first = ledger.settle_transfers(start, _requests(spark, [(1, 2, "100")]))
    second = ledger.settle_transfers(first.accounts, _requests(spark, [(2, 3, "100")]))
    assert [r.outcome for r in second.outcomes.collect()] == ["COMPLETED"]
    assert _balances(second) == {1: D("0.00"), 2: D("0.00"), 3: D("100.00")}


def test_order_placement_case(spark):
    prods = spark.createDataFrame([(1, "S1", "P1", None, D("100"), 1, 10, AS_OF), (2, "S2", "P2", None, D("200"), 1, 5, AS_OF)],
                                  SCHEMAS["products"])
    accounts = _accounts(spark, {7: "5000"})
    requests = spark.createDataFrame([(1, 7, 7, AS_OF)], "request_id bigint, user_id bigint, account_id bigint, "
                                                        "created_at timestamp_ntz")
    lines = spark.createDataFrame([(1, 1, 3), (1, 2, 2)], "request_id bigint, product_id bigint, quantity int")
    res = inventory.place_orders(prods, accounts, requests, lines)
    assert [(r.outcome, r.total_amount) for r in res.outcomes.collect()] == [("CONFIRMED", D("700.00"))]
    assert {r.id: r.balance for r in res.extra["accounts"].collect()} == {7: D("4300.00")}
    assert {r.id: r.stock_quantity for r in res.products.collect()} == {1: 7, 2: 3}


def _numbered_changes(spark, n):
    """n INSERT changes; rows 1, 21, 41, ... share one sku."""
    rows = [(i, "INSERT", None, "SHARED" if (i - 1) % 20 == 0 else f"SKU{i}", f"product {i}", None, D("9.99"), 1, 5,
             AS_OF) for i in range(1, n + 1)]
    return spark.createDataFrame(rows, SCHEMAS["product_changes"])


def test_bulk_load_with_repeated_skus(spark):
    empty = spark.createDataFrame([], SCHEMAS["products"])
    big = catalog.bulk_load(empty, _numbered_changes(spark, 1000)).summary.first()
    assert (big.total_records, big.successful_records, big.failed_records) == (1000, 951, 49)
    first_half = catalog.bulk_load(empty, _numbered_changes(spark, 100).filter(F.col("seq") <= 50)).table
    again = catalog.bulk_load(first_half, _numbered_changes(spark, 100)).summary.first()
    assert (again.successful_records, again.failed_records) == (48, 52)


def test_organization_tree_rolls_up_whole_subtrees(spark):
    from shoplens.operators import hierarchy

    units = spark.createDataFrame([
        (1, "Company", "COMPANY", None, True), (2, "Sales", "DIVISION", 1, True), (3, "Marketing", "DIVISION", 1, True),
        (4, "North", "DEPARTMENT", 2, True), (5, "South", "DEPARTMENT", 2, True),
        (6, "North A", "OFFICE", 4, True), (7, "North B", "OFFICE", 4, True), (8, "South A", "OFFICE", 5, True),
    ], SCHEMAS["org_units"])
    employees = spark.createDataFrame([(10 + u, f"rep {u}", f"r{u}@x", None, u, "R", "ACTIVE") for u in (6, 7, 8)],
                                      SCHEMAS["employees"])
    day = dt.date(2024, 11, 1)
    order_rows = [(i, 1, D("100"), "COMPLETED", "R", day, dt.datetime.combine(day, dt.time(9)), rep, None, None)
                  for i, rep in enumerate((16, 17, 18), start=1)]
    order_df = spark.createDataFrame(order_rows, SCHEMAS["shop_orders"])
    got = {r.unit_id: (r.total_revenue, r.percent_of_total)
           for r in hierarchy.org_sales_hierarchy(units, employees, order_df, as_of="2025-01-01").collect()}
    assert got[4] == (D("200.00"), D("66.67")) and got[5] == (D("100.00"), D("33.33"))
    assert got[2] == (D("300.00"), D("100.00")) and got[1] == (D("300.00"), D("100.00"))


def test_user_statistics_and_limits(spark):
    import pytest

    order_df, _ = _shop(spark, [(1, 1, "1000", 3), (1, 1, "2000", 3), (2, 1, "500", 3), (2, 1, "750", 3),
                                (2, 1, "1000", 3)])
    ids = spark.createDataFrame([(1,), (2,), (3,)], "user_id bigint")
    got = {r.user_id: (r.total_orders, r.total_spent, r.avg_order_value)
           for r in orders.user_statistics(order_df, ids).collect()}
    assert got == {1: (2, D("3000.00"), D("1500.00")), 2: (3, D("2250.00"), D("750.00")), 3: (0, D("0.00"), D("0.00"))}
    assert orders.top_customers(order_df, 0).count() == 0
    with pytest.raises(ValueError):
        orders.top_customers(order_df, -1)


def test_pending_only_users_drop_out_and_idle_users_are_inactive(spark):
    day = (AS_OF - dt.timedelta(days=5)).date()
    order_df = spark.createDataFrame([(1, 1, D("10"), "PENDING", "R", day, dt.datetime.combine(day, dt.time(8)),
                                       None, None, None)], SCHEMAS["shop_orders"])
    users = spark.createDataFrame([(u, f"u{u}", f"u{u}@x", None, None, None, None, None, True, AS_OF, AS_OF)
                                   for u in (1, 2)], SCHEMAS["shop_users"])
    got = [(r.segment, r.activity, r.customers_count) for r in segments.customer_segments(users, order_df).collect()]
    assert got == [("INACTIVE", "CHURNED", 1)]


def test_reconciliation_flags_a_posting_beyond_the_balance(spark):
    accounts = _accounts(spark, {1: "1000"})
    transfers = spark.createDataFrame([(1, 1, 1, 2, D("2000"), "COMPLETED", None, AS_OF)], SCHEMAS["transfers"])
    got = {r.account_id: (r.expected, r.actual, r.issues) for r in ledger.reconcile_balances(accounts, transfers).collect()}
    assert got == {1: (D("-1000.00"), D("1000.00"), "MISMATCH"), 2: (None, None, "UNKNOWN_ACCOUNT")}
