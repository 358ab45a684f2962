"""Tree reports over parent-id adjacency lists (categories, organization units).

Trees are walked by doubling: every node knows the way to an ancestor,
each round appends that ancestor's own way, and so the distance doubles. A tree
of a thousand levels takes ten rounds. Every path carries the ids on it, so no
per-node lookup is needed and cycles cannot loop. Facts are aggregated per node first, then spread to
ancestors by exploding the path ids and grouping by ancestor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import shift_months, to_datetime
from shoplens.functions.numeric import WIDE_MONEY, mean_half_up, ratio_half_up
from shoplens.operators.base import SETTLED, distinct_lines, durable, with_scalars


def walk_tree(nodes: DataFrame, separator: str, max_depth: int | None = None, active_only: bool = True) -> DataFrame:
    """Nodes reachable from the roots (``parent_id`` NULL) through active nodes.

    Returns ``id, name, level (root 1), path (names joined by separator),
    root_id, path_ids``. An inactive node (``is_active`` not true) hides its
    subtree when ``active_only``, and so does a parent that does not exist or
    a loop of parents. ``max_depth`` leaves out deeper levels.
    """
    nodes = nodes.filter("is_active") if active_only else nodes
    # Each node with its way up to, but without, the ancestor _up; NULL when the way starts at a root.
    walked = durable(nodes.select("id", "name", F.col("parent_id").alias("_up"), F.col("name").alias("path"), F.array("id").alias("path_ids")))
    while not walked.filter("_up is not null").isEmpty():
        above = walked.select(F.col("id").alias("_up"), F.col("_up").alias("_next"), F.col("path").alias("_path"), F.col("path_ids").alias("_ids"))
        further = walked.join(above, "_up").filter(~F.array_contains("_ids", F.col("id"))).select(
            "id", "name", F.col("_next").alias("_up"), F.concat_ws(separator, "_path", "path").alias("path"),
            F.concat("_ids", "path_ids").alias("path_ids"),
        )
        further = further if max_depth is None else further.filter(F.size("path_ids") <= max_depth)
        walked = durable(walked.filter("_up is null").union(further))
    return walked.select("id", "name", F.size("path_ids").alias("level"), "path", F.col("path_ids")[0].alias("root_id"), "path_ids")


def category_hierarchy(categories: DataFrame, products: DataFrame, order_items: DataFrame, orders: DataFrame,
                       max_depth: int = 10, statuses=SETTLED) -> DataFrame:
    """The active category tree with each node's own products, orders and revenue.

    Product count is every product of the node. Orders and revenue cover the
    lines (each line once) of those products whose order has one of
    ``statuses``, NULL status, or does not exist. ``root_category_revenue``
    is the revenue of the node's root.
    """
    tree = walk_tree(categories, " > ", max_depth)
    prods = products.select(F.col("id").alias("product_id"), F.col("category_id"))
    lines = distinct_lines(order_items).join(
        orders.select(F.col("id").alias("order_id"), "status"), "order_id", "left"
    ).filter(F.col("status").isin(list(statuses)) | F.col("status").isNull())
    per_cat_sales = (
        lines.join(prods, "product_id")
        .groupBy("category_id")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.sum(F.col("price") * F.col("quantity")).alias("rev"),
        )
    )
    per_cat_products = prods.groupBy("category_id").agg(F.count_distinct("product_id").alias("product_count"))
    stats = tree.join(per_cat_products.withColumnRenamed("category_id", "id"), "id", "left").join(
        per_cat_sales.withColumnRenamed("category_id", "id"), "id", "left"
    )
    stats = stats.select(
        F.col("id").alias("category_id"),
        F.col("level").cast("int").alias("level"),
        F.col("path").alias("full_path"),
        F.concat(F.repeat(F.lit("  "), F.col("level") - 1), F.col("name")).alias("display_name"),
        F.coalesce("product_count", F.lit(0)).alias("product_count"),
        F.coalesce("order_count", F.lit(0)).alias("order_count"),
        F.coalesce(F.col("rev"), F.lit(0)).cast(WIDE_MONEY).alias("revenue"),
        "root_id",
    ).transform(durable)  # one row per category, read twice below
    roots = stats.filter(F.col("level") == 1).select(
        F.col("category_id").alias("root_id"), F.col("revenue").alias("root_category_revenue")
    )
    return stats.join(roots, "root_id", "left").select(
        "category_id", "level", "full_path", "display_name", "product_count", "order_count", "revenue",
        F.coalesce("root_category_revenue", "revenue").alias("root_category_revenue"),
    )


def org_sales_hierarchy(units: DataFrame, employees: DataFrame, orders: DataFrame, as_of="2025-01-01",
                        months: int = 12, include_inactive: bool = False, status: str = "COMPLETED") -> DataFrame:
    """Organization tree with own, subtree and total order revenue per unit.

    Orders of ``status`` dated in the trailing ``months`` reach the unit of
    their sales rep. Subtree figures cover all shown descendants; the percent
    is of the summed own revenue of all shown units.
    """
    end = to_datetime(as_of)
    start = shift_months(end, -months)
    day = F.coalesce(F.col("order_date"), F.to_date("created_at"))
    sold = orders.filter(
        (F.col("status") == status) & (day >= F.lit(start.date())) & (day < F.lit(end.date()))
    ).select("sales_rep_id", "total_amount")
    own = (
        sold.join(employees.select(F.col("id").alias("sales_rep_id"), F.col("organization_id").alias("unit_id")),
                  "sales_rep_id")
        .groupBy("unit_id")
        .agg(
            F.sum("total_amount").alias("own_s"),
            F.count(F.lit(1)).alias("own_n"),
            F.count("total_amount").alias("own_na"),
        )
    )
    tree = walk_tree(units, " / ", active_only=not include_inactive)
    # Each shown unit contributes to itself and every ancestor on its path.
    contrib = (
        tree.select(F.col("id").alias("unit_id"), F.explode("path_ids").alias("ancestor"))
        .join(own, "unit_id")
        .groupBy("ancestor")
        .agg(F.sum("own_s").alias("tot_s"), F.sum("own_n").alias("tot_n"), F.sum("own_na").alias("tot_na"))
    )
    shown_own = tree.select(F.col("id").alias("unit_id")).join(own, "unit_id").agg(F.sum("own_s").alias("grand"))
    zero = F.lit(0)
    out = (
        tree.select(F.col("id").alias("unit_id"), F.col("level").cast("int").alias("level"), "path")
        .join(own, "unit_id", "left")
        .join(contrib.withColumnRenamed("ancestor", "unit_id"), "unit_id", "left")
        .transform(with_scalars, shown_own)
    )
    own_rev = F.coalesce(F.col("own_s"), zero)
    tot_rev = F.coalesce(F.col("tot_s"), zero)
    return out.select(
        "unit_id",
        "level",
        "path",
        own_rev.cast(WIDE_MONEY).alias("own_revenue"),
        (tot_rev - own_rev).cast(WIDE_MONEY).alias("subtree_revenue"),
        tot_rev.cast(WIDE_MONEY).alias("total_revenue"),
        F.coalesce(F.col("tot_n"), zero).alias("order_count"),
        mean_half_up(F.col("tot_s"), F.col("tot_na")).alias("avg_order"),
        ratio_half_up(tot_rev, F.col("grand"), 2, factor=100).alias("percent_of_total"),
    )


def ancestors(nodes: DataFrame) -> DataFrame:
    """``id`` and ``ancestor`` for every node, itself and all above it, each once even where parents form a loop."""
    ids = nodes.select("id").distinct()
    parents = nodes.select("id", F.col("parent_id").alias("ancestor")).join(ids.withColumnRenamed("id", "ancestor"), "ancestor", "left_semi")
    known, pairs = durable(ids.select("id", F.col("id").alias("ancestor")).union(parents.select("id", "ancestor")).distinct()), 0
    while pairs != (pairs := known.count()):
        further = known.withColumnsRenamed({"id": "_id", "ancestor": "_further"})
        known = durable(known.join(further, F.col("ancestor") == F.col("_id")).select("id", F.col("_further").alias("ancestor")).distinct())
    return known


def stock_valuation(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Stock value (``price * stock_quantity``) per category, alone and with everything below it.

    NULL stock counts as 0 and negative stock lowers the sum. Products whose
    category is NULL or unknown are summed in one row without a category, so
    the rows add up to the whole table.
    """
    ids = categories.select(F.col("id").alias("category_id"), F.lit(True).alias("_known"))
    stock = F.coalesce("stock_quantity", F.lit(0))
    own = (
        products.join(ids, "category_id", "left")
        .groupBy(F.when(F.col("_known"), F.col("category_id")).alias("category_id"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum((F.col("price") * stock).cast(WIDE_MONEY)).alias("v"),
            F.count(F.when(stock < 0, 1)).alias("neg"),
        )
    )
    own = durable(own)
    below = ancestors(categories).join(own.withColumnRenamed("category_id", "id"), "id").groupBy("ancestor").agg(
        F.sum("n").alias("sn"), F.sum("v").alias("sv"), F.sum("neg").alias("sneg")
    )
    named = categories.select(F.col("id").alias("category_id"), "name").join(own, "category_id", "left").join(
        below.withColumnRenamed("ancestor", "category_id"), "category_id", "left"
    )
    rest = own.filter("category_id is null").select(
        "category_id", F.lit(None).cast("string").alias("name"), "n", "v", "neg",
        F.col("n").alias("sn"), F.col("v").alias("sv"), F.col("neg").alias("sneg"),
    )
    zero = lambda c, kind: F.coalesce(F.col(c), F.lit(0)).cast(kind)
    return named.unionByName(rest).select(
        "category_id", "name",
        zero("n", "bigint").alias("products_count"), zero("v", WIDE_MONEY).alias("stock_value"),
        zero("neg", "bigint").alias("negative_products"), zero("sn", "bigint").alias("subtree_products"),
        zero("sv", WIDE_MONEY).alias("subtree_value"), zero("sneg", "bigint").alias("subtree_negative"),
    )


STOCK_VALUATION_SQL = """
WITH RECURSIVE up(id, ancestor) AS (
  SELECT id, id FROM categories
  UNION
  SELECT up.id, c.parent_id FROM up JOIN categories c ON c.id = up.ancestor JOIN categories p ON p.id = c.parent_id),
o AS (SELECT c.id AS category_id, count(*) AS n, sum(p.price * coalesce(p.stock_quantity, 0)) AS v,
             count(*) FILTER (WHERE p.stock_quantity < 0) AS neg
      FROM products p LEFT JOIN (SELECT DISTINCT id FROM categories) c ON c.id = p.category_id GROUP BY 1),
s AS (SELECT ancestor, sum(n) AS n, sum(v) AS v, sum(neg) AS neg FROM up JOIN o ON o.category_id = up.id GROUP BY 1)
SELECT c.id AS category_id, c.name, coalesce(o.n, 0)::BIGINT AS products_count,
       coalesce(o.v, 0)::DECIMAL(38,2) AS stock_value, coalesce(o.neg, 0)::BIGINT AS negative_products,
       coalesce(s.n, 0)::BIGINT AS subtree_products, coalesce(s.v, 0)::DECIMAL(38,2) AS subtree_value,
       coalesce(s.neg, 0)::BIGINT AS subtree_negative
FROM categories c LEFT JOIN o ON o.category_id = c.id LEFT JOIN s ON s.ancestor = c.id
UNION ALL SELECT NULL, NULL, n, v, neg, n, v, neg FROM o WHERE category_id IS NULL
"""

CATEGORY_HIERARCHY_SQL = """
WITH RECURSIVE tree(id, name, level, path, root_id, path_ids) AS (
  SELECT id, name, 1, name, id, [id] FROM categories WHERE parent_id IS NULL AND is_active
  UNION ALL
  SELECT c.id, c.name, t.level + 1, t.path || ' > ' || c.name, t.root_id, list_append(t.path_ids, c.id)
  FROM categories c JOIN tree t ON c.parent_id = t.id
  WHERE c.is_active AND t.level < 10 AND NOT list_contains(t.path_ids, c.id)),
l AS (SELECT DISTINCT * FROM order_items),
s AS (SELECT p.category_id, count(DISTINCT l.order_id) AS oc, sum(l.price * l.quantity) AS rev
      FROM l LEFT JOIN shop_orders o ON o.id = l.order_id JOIN products p ON p.id = l.product_id
      WHERE o.status IN ('COMPLETED','DELIVERED') OR o.status IS NULL GROUP BY 1),
pc AS (SELECT category_id, count(DISTINCT id) AS pc FROM products GROUP BY 1),
n AS (SELECT t.id AS category_id, CAST(t.level AS INTEGER) AS level, t.path AS full_path,
             repeat('  ', t.level - 1) || t.name AS display_name, coalesce(pc.pc, 0) AS product_count,
             coalesce(s.oc, 0) AS order_count, coalesce(s.rev, 0)::DECIMAL(38,2) AS revenue, t.root_id
      FROM tree t LEFT JOIN pc ON pc.category_id = t.id LEFT JOIN s ON s.category_id = t.id)
SELECT n.category_id, n.level, n.full_path, n.display_name, n.product_count, n.order_count, n.revenue,
       coalesce(r.revenue, n.revenue) AS root_category_revenue
FROM n LEFT JOIN n r ON r.category_id = n.root_id AND r.level = 1
"""

ORG_SALES_HIERARCHY_SQL = """
WITH RECURSIVE tree(id, level, path, path_ids) AS (
  SELECT id, 1, name, [id] FROM org_units WHERE parent_id IS NULL AND is_active
  UNION ALL
  SELECT u.id, t.level + 1, t.path || ' / ' || u.name, list_append(t.path_ids, u.id)
  FROM org_units u JOIN tree t ON u.parent_id = t.id
  WHERE u.is_active AND NOT list_contains(t.path_ids, u.id)),
own AS (SELECT e.organization_id AS unit_id, sum(o.total_amount) AS s, count(*) AS n, count(o.total_amount) AS na
        FROM shop_orders o JOIN employees e ON e.id = o.sales_rep_id
        WHERE o.status = 'COMPLETED' AND coalesce(o.order_date, CAST(o.created_at AS DATE)) >= DATE '2024-01-01'
          AND coalesce(o.order_date, CAST(o.created_at AS DATE)) < DATE '2025-01-01'
        GROUP BY 1),
anc AS (SELECT a.id AS unit_id, sum(own.s) AS ts, sum(own.n) AS tn, sum(own.na) AS tna
        FROM tree a JOIN tree d ON list_contains(d.path_ids, a.id) JOIN own ON own.unit_id = d.id GROUP BY a.id),
g AS (SELECT sum(own.s) AS grand FROM own JOIN tree ON tree.id = own.unit_id)
SELECT t.id AS unit_id, CAST(t.level AS INTEGER) AS level, t.path,
       coalesce(own.s, 0)::DECIMAL(38,2) AS own_revenue,
       (coalesce(anc.ts, 0) - coalesce(own.s, 0))::DECIMAL(38,2) AS subtree_revenue,
       coalesce(anc.ts, 0)::DECIMAL(38,2) AS total_revenue,
       coalesce(anc.tn, 0) AS order_count,
       round((anc.ts / anc.tna)::DECIMAL(38,8), 2)::DECIMAL(38,2) AS avg_order,
       round((coalesce(anc.ts, 0) * 100 / g.grand)::DECIMAL(38,8), 2)::DECIMAL(38,2) AS percent_of_total
FROM tree t LEFT JOIN own ON own.unit_id = t.id LEFT JOIN anc ON anc.unit_id = t.id, g
"""
