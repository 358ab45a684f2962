"""Product and category reports: ABC and XYZ classes, trends, slow movers, growth.

Order lines are de-duplicated inside the order_id partitions and joined to
their orders there; aggregation per product combines on the map side, so a
product on a tenth of all lines does not overload one task. Rankings over
all products use the global-order helper instead of a one-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import as_of_ts, months_back, ntz, shift_months, to_datetime
from shoplens.functions.numeric import WIDE_MONEY, mean_half_up, ratio_half_up
from shoplens.operators.base import SETTLED, SHIPPED_OR_BETTER, distinct_lines, durable, with_scalars
from shoplens.operators.ordering import ntile_of, percent_rank_of, rank_by_value, running_order


def _line_value():
    return F.col("price") * F.col("quantity")


def product_revenue(products: DataFrame, order_items: DataFrame, orders: DataFrame, statuses=SETTLED) -> DataFrame:
    """Revenue per product over lines whose order has one of ``statuses``, NULL, or is missing.

    Products without lines stay with revenue 0; products whose lines all
    fail the status filter drop out.
    """
    lines = distinct_lines(order_items).join(
        orders.select(F.col("id").alias("order_id"), "status"), "order_id", "left"
    )
    counts = F.col("status").isin(list(statuses)) | F.col("status").isNull()
    per_product = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count(F.when(counts, 1)).alias("_counted"),
        F.sum(F.when(counts, _line_value())).alias("_rev"),
    )
    return (
        products.select(F.col("id").alias("product_id"))
        .join(per_product, "product_id", "left")
        .filter(F.col("_lines").isNull() | (F.col("_counted") > 0))
        .select("product_id", F.coalesce(F.col("_rev"), F.lit(0)).cast(WIDE_MONEY).alias("revenue"))
    )


def abc_analysis(products: DataFrame, order_items: DataFrame, orders: DataFrame, a_upto=80, b_upto=95) -> DataFrame:
    """Products classed A, B or C by cumulative share of revenue; ties share a class.

    The cumulative revenue of a product is the revenue of every product with
    revenue at least its own (a RANGE frame). Classes use the unrounded
    percent: cumulative x 100 <= 80 x total is A, and so on.
    """
    # Read three times below (total, distinct values, rows); computed once.
    rev = product_revenue(products, order_items, orders).transform(durable)
    total = rev.agg(F.sum("revenue").alias("_total"))
    ranked = rank_by_value(rev, "revenue", descending=True, sums={"cumulative_revenue": F.col("revenue")},
                           rank="revenue_rank", materialized=True)
    cum = F.col("cumulative_revenue")
    return ranked.transform(with_scalars, total).select(
        "product_id",
        "revenue",
        "revenue_rank",
        cum.cast(WIDE_MONEY).alias("cumulative_revenue"),
        ratio_half_up(cum, F.col("_total"), 2, factor=100).alias("cumulative_percent"),
        F.when(cum * 100 <= F.col("_total") * a_upto, "A").when(cum * 100 <= F.col("_total") * b_upto, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def abc_xyz(order_items: DataFrame, orders: DataFrame, as_of="2025-01-01", days: int = 365,
            year: int | None = None, status: str = "COMPLETED") -> DataFrame:
    """Products with revenue in the trailing window, classed by revenue (ABC) and by demand stability (XYZ).

    ABC uses a ROWS running share in (revenue desc, product id) order: <= 80%
    A, <= 95% B, else C. XYZ uses the coefficient of variation (sample
    deviation over mean) of the product's units in each calendar month of
    ``year`` (default: the year before ``as_of``), empty months as 0, 0 when
    undefined: < 0.5 X, < 1.0 Y, else Z.
    """
    end = to_datetime(as_of)
    year = year if year is not None else end.year - 1
    start = end - __import__("datetime").timedelta(days=days)
    window_orders = orders.filter(
        (F.col("status") == status) & (F.col("created_at") >= ntz(start)) & (F.col("created_at") < as_of_ts(as_of))
    ).select(F.col("id").alias("order_id"), "created_at")
    lines = distinct_lines(order_items).join(window_orders, "order_id")
    per_product = lines.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("units"), F.sum(_line_value()).alias("_rev")
    )
    months = 12
    monthly = (
        lines.filter(F.year("created_at") == year)
        .groupBy("product_id", F.month("created_at").alias("m"))
        .agg(F.sum("quantity").cast("double").alias("u"))
        .groupBy("product_id")
        .agg(F.sum("u").alias("_su"), F.sum(F.col("u") * F.col("u")).alias("_suu"))
    )
    mean = F.col("_su") / months
    var = (F.col("_suu") - F.col("_su") * F.col("_su") / months) / (months - 1)
    sd = F.sqrt(F.greatest(var, F.lit(0.0)))
    stats = per_product.join(monthly, "product_id", "left").select(
        "product_id",
        "units",
        F.col("_rev").cast(WIDE_MONEY).alias("revenue"),
        F.when(F.col("units") != 0, ratio_half_up(F.col("_rev"), F.col("units"))).alias("avg_unit_price"),
        # Rounded to 10 places so equal demand patterns tie exactly in the stability rank.
        F.round(F.coalesce(F.when(mean != 0, sd / mean), F.lit(0.0)), 10).alias("cv"),
    ).transform(durable)
    total = stats.agg(F.sum("revenue").alias("_total"), F.count(F.lit(1)).alias("_n"))
    ordered = running_order(stats, [F.col("revenue").desc(), F.col("product_id").asc()], {"_run": F.col("revenue")},
                            materialized=True)
    # Rows are numbered in (revenue desc, id) order, so a revenue's rank is the
    # first position holding it: a grouped minimum, no second global sort.
    first_pos = ordered.groupBy(F.col("revenue").alias("_rv")).agg(F.min("position").cast("int").alias("revenue_rank"))
    ranked = ordered.join(first_pos, F.col("revenue").eqNullSafe(F.col("_rv"))).drop("_rv")
    stable = rank_by_value(ranked, "cv", descending=False, rank="stability_rank")
    run, tot = F.col("_run"), F.col("_total")
    abc = F.when(run * 100 <= tot * 80, "A").when(run * 100 <= tot * 95, "B").otherwise("C")
    xyz = F.when(F.col("cv") < 0.5, "X").when(F.col("cv") < 1.0, "Y").otherwise("Z")
    return stable.transform(with_scalars, total).select(
        "product_id",
        "units",
        "revenue",
        "avg_unit_price",
        "revenue_rank",
        percent_rank_of(F.col("revenue_rank"), F.col("_n")).alias("percent_rank"),
        ntile_of(F.col("position"), F.col("_n"), 4).alias("quartile"),
        abc.alias("abc_class"),
        "cv",
        xyz.alias("xyz_class"),
        "stability_rank",
        F.concat(abc, xyz).alias("combined_class"),
    )


def product_trends(products: DataFrame, categories: DataFrame, order_items: DataFrame, orders: DataFrame,
                   as_of="2025-01-01", months: int = 12, statuses=SETTLED, compat: bool = False) -> DataFrame:
    """Monthly revenue and units per categorized product, with growth on its previous month with sales.

    Growth is ``(this - previous) / previous x 100`` at 2 places (NULL for the
    first month or a zero previous). Trend on revenue growth: > 20
    GROWING_FAST, > 5 GROWING, NULL NEW, > -5 STABLE, else DECLINING.
    ``compat=True`` divides units as integers first, as the legacy report
    did, so 10 to 15 units is 0% growth.
    """
    end = to_datetime(as_of)
    first_month = shift_months(end.replace(day=1, hour=0, minute=0, second=0, microsecond=0), -months).date()
    last_month = end.date().replace(day=1)
    month = F.trunc(F.coalesce(F.col("order_date"), F.to_date("created_at")), "month")
    sold = orders.filter(F.col("status").isin(list(statuses))).select(
        F.col("id").alias("order_id"), month.alias("month")
    ).filter((F.col("month") >= F.lit(first_month)) & (F.col("month") < F.lit(last_month)))
    known = products.join(categories.select(F.col("id").alias("category_id")), "category_id", "left_semi").select(
        F.col("id").alias("product_id")
    )
    per_month = (
        distinct_lines(order_items)
        .join(sold, "order_id")
        .join(known, "product_id", "left_semi")
        .groupBy("product_id", "month")
        .agg(F.sum(_line_value()).alias("rev"), F.sum("quantity").cast("bigint").alias("units"))
    )
    # At most `months` rows per product.
    w = Window.partitionBy("product_id").orderBy("month")
    prev_rev, prev_units = F.lag("rev").over(w), F.lag("units").over(w)
    if compat:
        per_month = per_month.withColumn("_prev_units", prev_units)
        prev_units = F.col("_prev_units")
    growth = per_month.select(
        "product_id",
        "month",
        F.col("rev").cast(WIDE_MONEY).alias("revenue"),
        "units",
        ratio_half_up(F.col("rev") - prev_rev, prev_rev, 2, factor=100).alias("revenue_growth"),
        (
            (F.when(prev_units != 0, F.expr("(units - _prev_units) div _prev_units")) * 100).cast(WIDE_MONEY)
            if compat
            else ratio_half_up(F.col("units") - prev_units, prev_units, 2, factor=100)
        ).alias("units_growth"),
    )
    g = F.col("revenue_growth")
    return growth.withColumn(
        "trend",
        F.when(g > 20, "GROWING_FAST").when(g > 5, "GROWING").when(g.isNull(), "NEW").when(g > -5, "STABLE")
        .otherwise("DECLINING"),
    )


def unsold_products(products: DataFrame, order_items: DataFrame, orders: DataFrame, as_of="2025-01-01",
                    days: int = 90, include_new: bool = False, statuses=SHIPPED_OR_BETTER) -> DataFrame:
    """Products with no sale in the trailing ``days``, with idle days, stock value and an action.

    Idle days are whole days from the last sale (else from creation) to
    ``as_of``: > 180 LIQUIDATE, > 90 DISCOUNT_50, > 60 DISCOUNT_30, else MONITOR.
    Without ``include_new`` only products created before the cutoff qualify.
    """
    now = as_of_ts(as_of)
    cutoff = F.lit(to_datetime(as_of) - __import__("datetime").timedelta(days=days))
    sales = orders.filter(F.col("status").isin(list(statuses)) & (F.col("created_at") < now)).select(
        F.col("id").alias("order_id"), F.col("created_at").alias("sold_at")
    )
    last_sale = (
        distinct_lines(order_items).join(sales, "order_id").groupBy("product_id").agg(F.max("sold_at").alias("last_sale_date"))
    )
    cands = products.select(F.col("id").alias("product_id"), "name", "price", "stock_quantity", "created_at").join(
        last_sale, "product_id", "left"
    ).filter(F.col("last_sale_date").isNull() | (F.col("last_sale_date") < cutoff))
    if not include_new:
        cands = cands.filter(F.col("created_at") < cutoff)
    idle = F.timestamp_diff("DAY", F.coalesce(F.col("last_sale_date"), F.col("created_at")), now)
    return cands.select(
        "product_id",
        "name",
        "last_sale_date",
        idle.alias("days_without_sales"),
        (F.col("price") * F.col("stock_quantity")).cast(WIDE_MONEY).alias("inventory_value"),
        F.when(idle > 180, "LIQUIDATE").when(idle > 90, "DISCOUNT_50").when(idle > 60, "DISCOUNT_30")
        .otherwise("MONITOR")
        .alias("action"),
    )


def _orders_per_category(products: DataFrame, categories: DataFrame, order_items: DataFrame) -> DataFrame:
    """(category, order) pairs of lines whose product has a known category, with their line count."""
    cats = categories.select(F.col("id").alias("category_id"), "name")
    prod_cat = products.select(F.col("id").alias("product_id"), "category_id").join(cats, "category_id")
    return (
        distinct_lines(order_items)
        .select("order_id", "product_id")
        .join(prod_cat, "product_id")
        .groupBy("category_id", "name", "order_id")
        .agg(F.count(F.lit(1)).alias("_lines"))
    )


def category_growth(products: DataFrame, categories: DataFrame, order_items: DataFrame, orders: DataFrame,
                    as_of="2025-01-01", months: int = 3, limit: int = 10, compat: bool = False) -> DataFrame:
    """Categories by sales of the trailing ``months`` against the ``months`` before.

    A category's sales sum each order once over the orders with a line in
    it. Growth percent is ``round(current / previous - 1, 2) x 100`` (0 with
    no earlier sales); trend > 20 FAST_GROWTH, > 0 GROWTH, > -10 STABLE, else
    DECLINE. Categories are a small dimension, so the final rank is a plain
    window. ``compat=True`` adds an order's total once per line in the
    category, as the legacy report did.
    """
    now = as_of_ts(as_of)
    mid, start = months_back(as_of, months), months_back(as_of, 2 * months)
    recent = orders.filter((F.col("created_at") >= start) & (F.col("created_at") < now)).select(
        F.col("id").alias("order_id"), "total_amount", (F.col("created_at") >= mid).alias("_cur")
    )
    # Only the lines of recent orders are grouped.
    lines = order_items.join(recent.select("order_id"), "order_id", "left_semi")
    pairs = _orders_per_category(products, categories, lines).join(recent, "order_id")
    amount = F.col("total_amount") * F.col("_lines") if compat else F.col("total_amount")
    per_cat = pairs.groupBy("category_id", "name").agg(
        F.sum(F.when(F.col("_cur"), amount)).alias("cur"),
        F.count(F.when(F.col("_cur"), 1)).alias("current_orders"),
        F.coalesce(F.sum(F.when(~F.col("_cur"), amount)), F.lit(0)).alias("prev"),
    ).filter(F.col("current_orders") > 0)
    pct = F.when(F.col("prev") != 0, ratio_half_up(F.col("cur") - F.col("prev"), F.col("prev"), 2) * 100).otherwise(0)
    out = per_cat.select(
        "category_id",
        "name",
        F.col("cur").cast(WIDE_MONEY).alias("current_sales"),
        "current_orders",
        F.col("prev").cast(WIDE_MONEY).alias("previous_sales"),
        (F.col("cur") - F.col("prev")).cast(WIDE_MONEY).alias("growth_amount"),
        pct.cast(WIDE_MONEY).alias("growth_percent"),
    )
    g = F.col("growth_percent")
    return (
        out.withColumn(
            "trend", F.when(g > 20, "FAST_GROWTH").when(g > 0, "GROWTH").when(g > -10, "STABLE").otherwise("DECLINE")
        )
        .withColumn("sales_rank", F.rank().over(Window.orderBy(F.col("current_sales").desc_nulls_last())))
        .orderBy(F.col("current_sales").desc_nulls_last(), F.col("category_id").asc())
        .limit(limit)
    )


def sales_by_dimension(products: DataFrame, categories: DataFrame, order_items: DataFrame, orders: DataFrame,
                       start="2024-01-01", end="2024-12-31", min_sales=10000, compat: bool = False) -> DataFrame:
    """Sales by category name and by order region, each order once per group, with a rating.

    Orders created in [start, end] (whole end day) with at least one line.
    Lines of unknown products or with a NULL or unknown category form the
    NULL category group. Rating: > 100,000 EXCELLENT, > 50,000 GOOD,
    > 10,000 FAIR, else LOW. ``compat=True`` adds an order's total once per
    line in the group, as the legacy report did.
    """
    from shoplens.functions.dates import day_start, next_day_start

    in_range = orders.filter(
        (F.col("created_at") >= day_start(start)) & (F.col("created_at") < next_day_start(end))
    ).select(F.col("id").alias("order_id"), "total_amount", "region")
    cats = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    prod_cat = products.select(F.col("id").alias("product_id"), "category_id").join(cats, "category_id", "left")
    lines = distinct_lines(order_items).select("order_id", "product_id").join(in_range, "order_id")
    by_cat = (
        lines.join(prod_cat, "product_id", "left")
        .groupBy("category_name", "order_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.first("total_amount").alias("total_amount"))
        .groupBy(F.col("category_name").alias("group_name"))
        .agg(
            F.sum(F.col("total_amount") * F.col("lines") if compat else F.col("total_amount")).alias("sales"),
            F.count(F.lit(1)).alias("order_count"),
            F.sum("lines").alias("line_count"),
        )
        .withColumn("dimension", F.lit("CATEGORY"))
    )
    by_region = (
        lines.groupBy("order_id", "region")
        .agg(F.count(F.lit(1)).alias("lines"), F.first("total_amount").alias("total_amount"))
        .groupBy(F.col("region").alias("group_name"))
        .agg(
            F.sum(F.col("total_amount") * F.col("lines") if compat else F.col("total_amount")).alias("sales"),
            F.count(F.lit(1)).alias("order_count"),
            F.sum("lines").alias("line_count"),
        )
        .withColumn("dimension", F.lit("ORDER_SOURCE"))
    )
    s = F.col("sales")
    return (
        by_cat.unionByName(by_region)
        .filter(s >= min_sales)
        .select(
            "dimension",
            "group_name",
            s.cast(WIDE_MONEY).alias("sales"),
            "order_count",
            "line_count",
            mean_half_up(s, F.col("order_count")).alias("avg_order"),
            F.when(s > 100000, "EXCELLENT").when(s > 50000, "GOOD").when(s > 10000, "FAIR").otherwise("LOW")
            .alias("rating"),
        )
    )


def anomalous_orders(orders: DataFrame, order_items: DataFrame, products: DataFrame, categories: DataFrame,
                     as_of="2025-01-01", months: int = 6, threshold_pct: int = 200) -> DataFrame:
    """Orders in the trailing window above ``threshold_pct``% of their user's window mean.

    The per-user mean comes from a grouped aggregate joined back (skewed users
    are combined map-side; adaptive execution splits a skewed join). The
    coefficient is ``round(amount / mean, 2)``: > 3 CRITICAL, > 2 HIGH, else
    MODERATE; review above 2. Category names of the order's lines are
    listed sorted and distinct.
    """
    window = orders.filter(
        (F.col("created_at") >= months_back(as_of, months))
        & (F.col("created_at") < as_of_ts(as_of))
        & F.col("total_amount").isNotNull()
    ).select(F.col("id").alias("order_id"), "user_id", "total_amount")
    per_user = window.groupBy("user_id").agg(F.sum("total_amount").alias("_s"), F.count(F.lit(1)).alias("_n"))
    # amount > pct/100 x s/n  <=>  amount x n x 100 > pct x s
    flagged = window.join(per_user, "user_id").filter(
        F.col("total_amount") * F.col("_n") * 100 > F.col("_s") * threshold_pct
    )
    coef = ratio_half_up(F.col("total_amount") * F.col("_n"), F.col("_s"), 2)
    lines = distinct_lines(order_items).join(flagged.select("order_id"), "order_id", "left_semi")
    names = products.select(F.col("id").alias("product_id"), "category_id").join(
        categories.select(F.col("id").alias("category_id"), F.col("name").alias("cat")), "category_id"
    )
    per_order = (
        lines.join(names, "product_id", "left")
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("line_count"), F.array_sort(F.collect_set("cat")).alias("_cats"))
    )
    return (
        flagged.join(per_order, "order_id", "left")
        .select(
            "order_id",
            "user_id",
            "total_amount",
            mean_half_up(F.col("_s"), F.col("_n")).alias("user_avg"),
            coef.alias("coefficient"),
            F.when(coef > 3, "CRITICAL").when(coef > 2, "HIGH").otherwise("MODERATE").alias("severity"),
            (coef > 2).alias("requires_review"),
            F.coalesce(F.col("line_count"), F.lit(0)).alias("line_count"),
            F.when(F.size("_cats") > 0, F.array_join("_cats", ", ")).alias("categories"),
        )
    )


def review_quality(reviews: DataFrame) -> DataFrame:
    """Per reviewed product: reviews by rating, the share outside 1 to 5, and reviewers who came back.

    Reviews are first summed per product and user, so the reviewers of a
    product with very many reviews are counted without gathering them.
    """
    count = lambda cond: F.count(F.when(cond, 1))
    stars = {f"rating_{n}": count(F.col("rating") == n) for n in range(1, 6)}
    per_user = reviews.groupBy("product_id", "user_id").agg(
        F.count(F.lit(1)).alias("reviews_count"), *[c.alias(n) for n, c in stars.items()]
    )
    total = per_user.groupBy("product_id").agg(
        *[F.sum(c).alias(c) for c in ("reviews_count", *stars)],
        F.count("user_id").alias("reviewers"), count(F.col("user_id").isNotNull() & (F.col("reviews_count") > 1)).alias("repeat_reviewers"),
    )
    valid = sum((F.col(c) for c in stars), F.lit(0))
    points = sum((F.col(f"rating_{n}") * n for n in range(1, 6)), F.lit(0))
    invalid = F.col("reviews_count") - valid
    return total.select(
        "product_id", "reviews_count", *stars, invalid.cast("bigint").alias("invalid_ratings"),
        ratio_half_up(invalid, F.col("reviews_count"), 2, factor=100).cast("decimal(5,2)").alias("invalid_percent"),
        mean_half_up(points, valid).cast("decimal(3,2)").alias("mean_rating"), "reviewers", "repeat_reviewers",
    )


REVIEW_QUALITY_SQL = """
WITH u AS (SELECT product_id, user_id, count(*) AS n FROM reviews GROUP BY ALL),
d AS (SELECT product_id, count(user_id) AS reviewers, count(user_id) FILTER (WHERE n > 1) AS repeat_reviewers FROM u GROUP BY 1),
r AS (SELECT product_id, count(*) AS n, count(*) FILTER (WHERE rating = 1) AS r1, count(*) FILTER (WHERE rating = 2) AS r2,
             count(*) FILTER (WHERE rating = 3) AS r3, count(*) FILTER (WHERE rating = 4) AS r4,
             count(*) FILTER (WHERE rating = 5) AS r5, sum(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS points
      FROM reviews GROUP BY 1)
SELECT r.product_id, n AS reviews_count, r1 AS rating_1, r2 AS rating_2, r3 AS rating_3, r4 AS rating_4, r5 AS rating_5,
       n - r1 - r2 - r3 - r4 - r5 AS invalid_ratings,
       round(((n - r1 - r2 - r3 - r4 - r5) * 100)::DECIMAL(18,8) / n, 2)::DECIMAL(5,2) AS invalid_percent,
       CASE WHEN r1 + r2 + r3 + r4 + r5 > 0 THEN round(points::DECIMAL(18,8) / (r1 + r2 + r3 + r4 + r5), 2)::DECIMAL(3,2) END
       AS mean_rating, d.reviewers, d.repeat_reviewers
FROM r JOIN d USING (product_id)
"""

ABC_ANALYSIS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_items),
j AS (SELECT l.product_id, l.price * l.quantity AS v, o.status, o.id AS oid
      FROM l LEFT JOIN shop_orders o ON o.id = l.order_id),
pp AS (SELECT p.id AS product_id, count(j.product_id) AS nl,
              count(j.product_id) FILTER (WHERE j.status IN ('COMPLETED','DELIVERED') OR j.status IS NULL) AS nc,
              sum(j.v) FILTER (WHERE j.status IN ('COMPLETED','DELIVERED') OR j.status IS NULL) AS rev
       FROM products p LEFT JOIN j ON j.product_id = p.id GROUP BY p.id),
r AS (SELECT product_id, coalesce(rev, 0)::DECIMAL(38,2) AS revenue FROM pp WHERE nl = 0 OR nc > 0),
c AS (SELECT *, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank,
             sum(revenue) OVER (ORDER BY revenue DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(revenue) OVER () AS total FROM r)
SELECT product_id, revenue, revenue_rank, cum::DECIMAL(38,2) AS cumulative_revenue,
       round((cum * 100 / total)::DECIMAL(38,8), 2)::DECIMAL(38,2) AS cumulative_percent,
       CASE WHEN cum * 100 <= total * 80 THEN 'A' WHEN cum * 100 <= total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM c
"""

ABC_XYZ_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_items),
w AS (SELECT l.*, o.created_at FROM l JOIN shop_orders o ON o.id = l.order_id
      WHERE o.status = 'COMPLETED' AND o.created_at >= TIMESTAMP '2024-01-02' AND o.created_at < TIMESTAMP '2025-01-01'),
p AS (SELECT product_id, sum(quantity)::BIGINT AS units, sum(price * quantity) AS rev FROM w GROUP BY product_id),
months AS (SELECT unnest(range(1, 13)) AS m),
mu AS (SELECT p.product_id, months.m,
              coalesce((SELECT sum(quantity) FROM w WHERE w.product_id = p.product_id
                        AND year(w.created_at) = 2024 AND month(w.created_at) = months.m), 0)::DOUBLE AS u
       FROM p, months),
cvs AS (SELECT product_id, round(CASE WHEN avg(u) <> 0 THEN coalesce(stddev_samp(u) / avg(u), 0) ELSE 0 END, 10) AS cv
        FROM mu GROUP BY product_id),
s AS (SELECT p.product_id, p.units, p.rev::DECIMAL(38,2) AS revenue,
             CASE WHEN p.units <> 0 THEN round((p.rev / p.units)::DECIMAL(38,8), 2)::DECIMAL(38,2) END AS avg_unit_price,
             cvs.cv FROM p JOIN cvs USING (product_id)),
o AS (SELECT *, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank,
             percent_rank() OVER (ORDER BY revenue DESC) AS percent_rank,
             CAST(ntile(4) OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS quartile,
             sum(revenue) OVER (ORDER BY revenue DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
             sum(revenue) OVER () AS total,
             CAST(rank() OVER (ORDER BY cv) AS INTEGER) AS stability_rank FROM s),
k AS (SELECT *, CASE WHEN run * 100 <= total * 80 THEN 'A' WHEN run * 100 <= total * 95 THEN 'B' ELSE 'C' END AS abc,
             CASE WHEN cv < 0.5 THEN 'X' WHEN cv < 1.0 THEN 'Y' ELSE 'Z' END AS xyz FROM o)
SELECT product_id, units, revenue, avg_unit_price, revenue_rank, percent_rank, quartile, abc AS abc_class, cv,
       xyz AS xyz_class, stability_rank, abc || xyz AS combined_class
FROM k
"""

PRODUCT_TRENDS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_items),
m AS (SELECT l.product_id, date_trunc('month', coalesce(o.order_date, CAST(o.created_at AS DATE)))::DATE AS month,
             l.price * l.quantity AS v, l.quantity
      FROM l JOIN shop_orders o ON o.id = l.order_id
      JOIN products p ON p.id = l.product_id JOIN categories c ON c.id = p.category_id
      WHERE o.status IN ('COMPLETED','DELIVERED')),
g AS (SELECT product_id, month, sum(v) AS rev, sum(quantity)::BIGINT AS units FROM m
      WHERE month >= DATE '2024-01-01' AND month < DATE '2025-01-01' GROUP BY 1, 2),
x AS (SELECT *, lag(rev) OVER (PARTITION BY product_id ORDER BY month) AS pr,
             lag(units) OVER (PARTITION BY product_id ORDER BY month) AS pu FROM g),
y AS (SELECT product_id, month, rev::DECIMAL(38,2) AS revenue, units,
             CASE WHEN pr <> 0 THEN round(((rev - pr) * 100 / pr)::DECIMAL(38,8), 2)::DECIMAL(38,2) END AS revenue_growth,
             CASE WHEN pu <> 0 THEN round(((units - pu) * 100.0 / pu)::DECIMAL(38,8), 2)::DECIMAL(38,2) END AS units_growth
      FROM x)
SELECT *, CASE WHEN revenue_growth > 20 THEN 'GROWING_FAST' WHEN revenue_growth > 5 THEN 'GROWING'
               WHEN revenue_growth IS NULL THEN 'NEW' WHEN revenue_growth > -5 THEN 'STABLE' ELSE 'DECLINING' END AS trend
FROM y
"""

UNSOLD_PRODUCTS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_items),
s AS (SELECT l.product_id, max(o.created_at) AS last_sale_date FROM l JOIN shop_orders o ON o.id = l.order_id
      WHERE o.status IN ('DELIVERED','SHIPPED','COMPLETED') AND o.created_at < TIMESTAMP '2025-01-01' GROUP BY 1),
c AS (SELECT p.id AS product_id, p.name, s.last_sale_date, p.price, p.stock_quantity,
             datesub('day', coalesce(s.last_sale_date, p.created_at), TIMESTAMP '2025-01-01') AS d
      FROM products p LEFT JOIN s ON s.product_id = p.id
      WHERE (s.last_sale_date IS NULL OR s.last_sale_date < TIMESTAMP '2024-10-03')
        AND p.created_at < TIMESTAMP '2024-10-03')
SELECT product_id, name, last_sale_date, d::BIGINT AS days_without_sales,
       (price * stock_quantity)::DECIMAL(38,2) AS inventory_value,
       CASE WHEN d > 180 THEN 'LIQUIDATE' WHEN d > 90 THEN 'DISCOUNT_50' WHEN d > 60 THEN 'DISCOUNT_30' ELSE 'MONITOR' END AS action
FROM c
"""

CATEGORY_GROWTH_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_items),
pc AS (SELECT DISTINCT c.id AS category_id, c.name, l.order_id
       FROM l JOIN products p ON p.id = l.product_id JOIN categories c ON c.id = p.category_id),
j AS (SELECT pc.*, o.total_amount, o.created_at >= TIMESTAMP '2024-10-01' AS cur
      FROM pc JOIN shop_orders o ON o.id = pc.order_id
      WHERE o.created_at >= TIMESTAMP '2024-07-01' AND o.created_at < TIMESTAMP '2025-01-01'),
g AS (SELECT category_id, name, sum(total_amount) FILTER (WHERE cur) AS cur_s, count(*) FILTER (WHERE cur) AS current_orders,
             coalesce(sum(total_amount) FILTER (WHERE NOT cur), 0) AS prev_s
      FROM j GROUP BY 1, 2 HAVING count(*) FILTER (WHERE cur) > 0),
h AS (SELECT category_id, name, cur_s::DECIMAL(38,2) AS current_sales, current_orders, prev_s::DECIMAL(38,2) AS previous_sales,
             (cur_s - prev_s)::DECIMAL(38,2) AS growth_amount,
             CASE WHEN prev_s <> 0 THEN (round(((cur_s - prev_s) / prev_s)::DECIMAL(38,10), 2) * 100)::DECIMAL(38,2)
                  ELSE 0 END::DECIMAL(38,2) AS growth_percent FROM g)
SELECT *, CASE WHEN growth_percent > 20 THEN 'FAST_GROWTH' WHEN growth_percent > 0 THEN 'GROWTH'
               WHEN growth_percent > -10 THEN 'STABLE' ELSE 'DECLINE' END AS trend,
       CAST(rank() OVER (ORDER BY current_sales DESC NULLS LAST) AS INTEGER) AS sales_rank
FROM h ORDER BY current_sales DESC NULLS LAST, category_id LIMIT 10
"""

SALES_BY_DIMENSION_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_items),
o AS (SELECT * FROM shop_orders WHERE created_at >= TIMESTAMP '2024-01-01' AND created_at < TIMESTAMP '2025-01-01'),
lc AS (SELECT l.order_id, c.name AS cname FROM l
       LEFT JOIN products p ON p.id = l.product_id LEFT JOIN categories c ON c.id = p.category_id),
cat AS (SELECT 'CATEGORY' AS dimension, x.cname AS group_name, sum(o.total_amount) AS sales, count(*) AS order_count,
               sum(x.n) AS line_count
        FROM (SELECT order_id, cname, count(*) AS n FROM lc GROUP BY 1, 2) x JOIN o ON o.id = x.order_id GROUP BY x.cname),
reg AS (SELECT 'ORDER_SOURCE' AS dimension, o.region AS group_name, sum(o.total_amount) AS sales, count(*) AS order_count,
               sum(x.n) AS line_count
        FROM (SELECT order_id, count(*) AS n FROM l GROUP BY 1) x JOIN o ON o.id = x.order_id GROUP BY o.region),
u AS (SELECT * FROM cat UNION ALL SELECT * FROM reg)
SELECT dimension, group_name, sales::DECIMAL(38,2) AS sales, order_count, line_count::BIGINT AS line_count,
       round((sales / order_count)::DECIMAL(38,8), 2)::DECIMAL(38,2) AS avg_order,
       CASE WHEN sales > 100000 THEN 'EXCELLENT' WHEN sales > 50000 THEN 'GOOD' WHEN sales > 10000 THEN 'FAIR' ELSE 'LOW' END AS rating
FROM u WHERE sales >= 10000
"""

ANOMALOUS_ORDERS_SQL = """
WITH w AS (SELECT id, user_id, total_amount FROM shop_orders
           WHERE created_at >= TIMESTAMP '2024-07-01' AND created_at < TIMESTAMP '2025-01-01' AND total_amount IS NOT NULL),
u AS (SELECT user_id, sum(total_amount) AS s, count(*) AS n FROM w GROUP BY user_id),
f AS (SELECT w.*, u.s, u.n, round((w.total_amount * u.n / u.s)::DECIMAL(38,8), 2)::DECIMAL(38,2) AS coefficient
      FROM w JOIN u USING (user_id) WHERE w.total_amount * u.n * 100 > u.s * 200),
l AS (SELECT DISTINCT * FROM order_items),
lc AS (SELECT l.order_id, count(*) AS line_count,
              string_agg(DISTINCT c.name, ', ' ORDER BY c.name) AS categories
       FROM l LEFT JOIN products p ON p.id = l.product_id LEFT JOIN categories c ON c.id = p.category_id
       GROUP BY l.order_id)
SELECT f.id AS order_id, f.user_id, f.total_amount, round((f.s / f.n)::DECIMAL(38,8), 2)::DECIMAL(38,2) AS user_avg,
       f.coefficient,
       CASE WHEN f.coefficient > 3 THEN 'CRITICAL' WHEN f.coefficient > 2 THEN 'HIGH' ELSE 'MODERATE' END AS severity,
       f.coefficient > 2 AS requires_review, coalesce(lc.line_count, 0) AS line_count, lc.categories
FROM f LEFT JOIN lc ON lc.order_id = f.id
"""


def recommended_products(products: DataFrame, order_items: DataFrame, limit: int = 5) -> DataFrame:
    """For every product, the ``limit`` other products found in most orders together with it.

    An order contains a product once, however many lines name it. Ties go to
    the lower product id; ``share_percent`` is the share of the product's own
    orders. Orders with one product never enter the pairing, each pair is
    counted once for both directions, and counts are combined before they are
    moved, so a product on a tenth of all lines costs rows per companion only.
    """
    known = products.select(F.col("id").alias("product_id"))
    bought = order_items.select("order_id", "product_id").join(known, "product_id", "left_semi").distinct()
    a, b = bought.select("order_id", F.col("product_id").alias("low")), bought.select("order_id", F.col("product_id").alias("high"))
    pairs = a.join(b, "order_id").filter("low < high").groupBy("low", "high").agg(F.count(F.lit(1)).alias("orders_together"))
    both = F.array(
        F.struct(F.col("low").alias("product_id"), F.col("high").alias("recommended_id")),
        F.struct(F.col("high").alias("product_id"), F.col("low").alias("recommended_id")),
    )
    best = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "recommended_id")
    ranked = pairs.select("orders_together", F.inline(both)).withColumn("position", F.row_number().over(best))
    orders = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
    share = ratio_half_up(F.col("orders_together"), F.col("_orders"), 2, 100).cast("decimal(5,2)")
    return ranked.filter(F.col("position") <= limit).join(orders, "product_id").select(
        "product_id", "recommended_id", "position", "orders_together", share.alias("share_percent")
    )


RECOMMENDED_PRODUCTS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IN (SELECT id FROM products)),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.product_id, y.product_id AS recommended_id, count(*) AS orders_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY 1, 2)
SELECT product_id, recommended_id,
       row_number() OVER (PARTITION BY product_id ORDER BY orders_together DESC, recommended_id) AS position,
       orders_together, round(orders_together * 100::DECIMAL(18,6) / n, 2) AS share_percent
FROM p JOIN n USING (product_id)
QUALIFY position <= 5
"""
