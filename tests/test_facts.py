"""Subtotals count each order and buyer once per row, without repeating the lines for every grouping."""

import datetime as dt
import itertools
import random
from decimal import Decimal

from shoplens.operators.facts import DIMENSIONS, sales_cube, sales_lines
from shoplens.sources.tables import SCHEMAS

SCHEMA = (
    "order_id bigint, user_id bigint, day date, region string, root_category_id bigint, customer_tier string, "
    "quantity int, amount decimal(38,2), status string"
)


def made_up_lines(n=400):
    draw = random.Random(5)
    return [
        (draw.randrange(60), draw.choice([None, *range(9)]), dt.date(2024, draw.randrange(1, 4), 5), draw.choice([None, "N", "S"]),
         draw.choice([None, 1, 2]), draw.choice(["GOLD", "SILVER"]), draw.randrange(1, 5), Decimal(draw.randrange(900)), "COMPLETED")
        for _ in range(n)
    ]


def test_subtotals_equal_a_count_by_hand(spark):
    rows, expected = made_up_lines(), {}
    for order, user, day, region, root, tier, quantity, amount, _ in rows:
        values = dict(zip(DIMENSIONS, [day.replace(day=1), region, root, tier]))
        for size in range(len(DIMENSIONS) + 1):
            for subset in itertools.combinations(DIMENSIONS, size):
                key = (",".join(subset), *[values[c] if c in subset else None for c in DIMENSIONS])
                orders, users, sums = expected.setdefault(key, (set(), set(), [0, 0]))
                orders.add(order)
                users.update([] if user is None else [user])
                sums[0] += quantity
                sums[1] += amount
    got = {tuple(r)[:5]: tuple(r)[5:] for r in sales_cube(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {k: (len(o), len(u), *s) for k, (o, u, s) in expected.items()}


def test_lines_are_not_repeated_for_every_grouping(spark):
    cube = sales_cube(spark.createDataFrame(made_up_lines(5), SCHEMA))
    assert "Expand" not in cube._jdf.queryExecution().toString()


def shop(spark):
    day = dt.datetime(2024, 1, 5)
    make = lambda name, *rows: spark.createDataFrame(rows, SCHEMAS[name])
    order = lambda i, user, rep: (i, user, Decimal(1), " completed", "N", None, day, rep, None, None)
    product = lambda i, category: (i, f"s{i}", "n", None, Decimal(1), category, 1, day)
    user = lambda i, tier: (i, "n", f"{i}@example.com", None, None, None, "Northbridge", tier, True, day, day)
    return [
        make("order_items", *[(i, o, p, q, Decimal(2)) for i, o, p, q in [
            (1, 1, 1, 1), (1, 1, 1, 1), (2, 1, 2, 1), (3, 9, 1, 1), (4, 2, 9, 1), (5, 2, 1, 0), (6, None, None, 1), (7, 3, 3, 1)]]),
        make("shop_orders", order(1, 1, 1), order(2, None, None), order(3, 8, 9)),
        make("shop_users", user(1, "GOLD")),
        make("products", product(1, 2), product(2, None), product(2, 1), product(3, 7)),
        make("categories", (1, "top", None, True), (2, "below", 1, False)),
        make("employees", (1, "n", "e@example.com", None, 4, "N", "ACTIVE")),
    ]


def test_lines_with_unknown_parts_and_repeated_ids(spark):
    """Copies of a line count once; a product id that comes twice gives its lines twice."""
    fields = ["line_id", "state", "user_id", "customer_tier", "category_id", "root_category_id", "organization_id"]
    assert sorted(map(str, map(tuple, sales_lines(*shop(spark)).select(*fields).collect()))) == sorted(map(str, [
        (1, "SOUND", 1, "GOLD", 2, 1, 4), (2, "SOUND", 1, "GOLD", None, None, 4), (2, "SOUND", 1, "GOLD", 1, 1, 4),
        (3, "UNKNOWN_ORDER", None, None, 2, 1, None), (4, "UNKNOWN_PRODUCT", None, None, None, None, None),
        (5, "NO_QUANTITY", None, None, 2, 1, None), (6, "UNKNOWN_ORDER", None, None, None, None, None),
        (7, "SOUND", 8, None, 7, None, None),
    ]))


def test_lines_move_only_for_orders_and_products(spark):
    """Users and sales reps are joined to the orders, not to the many lines."""
    plan = sales_lines(*shop(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert "order_id#" in next(line for line in plan.splitlines() if "Join" in line)
