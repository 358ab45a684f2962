"""Bulk changes to the product catalogue from a change feed.

A change row carries ``seq``, its position in the feed, and the product
columns. Each operator returns a :class:`ChangeResult`: an outcome per
change, the resulting table, the rejected changes with their SQLSTATE, and a
one-row summary. Nothing is changed in place; callers write the new table
to a new location.

Keys are resolved with grouped aggregates (``max_by`` / ``min`` per key),
which combine on the map side, so a key repeated across a third of the feed
costs no more than any other. The changes are judged once and checkpointed,
and every output is derived from that. New ids follow ``max(id)`` in ``seq`` order
and are numbered with the global-order helper.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.base import durable, with_scalars
from shoplens.operators.ordering import running_order

PRODUCT_COLUMNS = ["id", "sku", "name", "description", "price", "category_id", "stock_quantity", "created_at"]
CONTENT_COLUMNS = ["name", "description", "price", "category_id", "stock_quantity"]

NOT_NULL = "23502"
TOO_LONG = "22001"
UNIQUE = "23505"
FOREIGN_KEY = "23503"
CHECK = "23514"


@dataclass
class ChangeResult:
    outcomes: DataFrame
    table: DataFrame
    rejects: DataFrame
    summary: DataFrame

    def frames(self) -> dict[str, DataFrame]:
        return {"outcomes": self.outcomes, "table": self.table, "rejects": self.rejects, "summary": self.summary}


def row_rule(name_max: int = 200, sku_max: int = 50) -> Column:
    """SQLSTATE of the first row-level rule a product change breaks, else NULL."""
    return (
        F.when(F.col("name").isNull(), F.lit(NOT_NULL))
        .when(F.col("price").isNull(), F.lit(NOT_NULL))
        .when((F.length("name") > name_max) | (F.length("sku") > sku_max), F.lit(TOO_LONG))
    )


def _message(state: Column) -> Column:
    return (
        F.when(state == NOT_NULL, F.lit("null value violates not-null constraint"))
        .when(state == TOO_LONG, F.lit("value too long for column"))
        .when(state == UNIQUE, F.lit("duplicate key value violates unique constraint on sku"))
        .when(state == FOREIGN_KEY, F.lit("row is still referenced from another table"))
        .otherwise(F.lit("constraint violated"))
    )


def _rejects(changes: DataFrame, state: str = "sqlstate") -> DataFrame:
    return changes.filter(F.col(state).isNotNull()).select(
        "seq", F.col(state).alias("sqlstate"), _message(F.col(state)).alias("message")
    )


def as_new_products(added: DataFrame, products: DataFrame, order: tuple[str, ...] | list[str] = ("seq",)) -> DataFrame:
    """Give added changes ids above ``max(products.id)`` in ``order``, as product rows."""
    top = products.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max"))
    numbered = running_order(added, [F.col(c).asc() for c in order], position="_pos")
    return numbered.transform(with_scalars, top).select(
        "seq",
        (F.col("_max") + F.col("_pos")).alias("id"),
        "sku",
        "name",
        "description",
        "price",
        "category_id",
        F.coalesce(F.col("stock_quantity"), F.lit(0)).alias("stock_quantity"),
        F.col("changed_at").alias("created_at"),
    )


def bulk_load(products: DataFrame, inserts: DataFrame, name_max: int = 200, sku_max: int = 50) -> ChangeResult:
    """Insert changes, keeping valid rows and rejecting bad ones with a SQLSTATE.

    Rules, first failure wins: NULL name or price (23502); name longer than
    ``name_max`` or sku longer than ``sku_max`` characters (22001); sku equal
    to an existing sku or to the sku of an earlier kept change (23505). A
    NULL sku never conflicts.
    """
    checked = inserts.drop("product_id").withColumn("_rule", row_rule(name_max, sku_max))
    existing = products.select("sku").filter(F.col("sku").isNotNull()).distinct().withColumn("_exists", F.lit(True))
    first_valid = (
        checked.filter(F.col("_rule").isNull() & F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(F.min("seq").alias("_first"))
    )
    judged = durable(
        checked.join(existing, "sku", "left")
        .join(first_valid, "sku", "left")
        .withColumn(
            "sqlstate",
            F.when(F.col("_rule").isNotNull(), F.col("_rule"))
            .when(F.col("sku").isNull(), F.lit(None))
            .when(F.col("_exists") | (F.col("seq") != F.col("_first")), F.lit(UNIQUE)),
        )
    )
    kept = judged.filter(F.col("sqlstate").isNull())
    new_rows = durable(as_new_products(kept, products))
    outcomes = judged.join(new_rows.select("seq", F.col("id").alias("product_id")), "seq", "left").select(
        "seq",
        F.when(F.col("sqlstate").isNull(), "LOADED").otherwise("REJECTED").alias("outcome"),
        "product_id",
        "sqlstate",
    )
    table = products.select(*PRODUCT_COLUMNS).unionByName(new_rows.select(*PRODUCT_COLUMNS))
    summary = outcomes.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count(F.when(F.col("outcome") == "LOADED", 1)).alias("successful_records"),
        F.count(F.when(F.col("outcome") == "REJECTED", 1)).alias("failed_records"),
    )
    return ChangeResult(outcomes, table, _rejects(judged), summary)


class BatchRejected(ValueError):
    """A batch that must apply whole had a bad row; nothing was applied."""

    def __init__(self, seq: int, sqlstate: str):
        super().__init__(f"change {seq} violates a constraint (SQLSTATE {sqlstate}); the batch was not applied")
        self.seq = seq
        self.sqlstate = sqlstate


def insert_rows(products: DataFrame, inserts: DataFrame, name_max: int = 200, sku_max: int = 50) -> DataFrame:
    """Insert every change or none: the new table, or :class:`BatchRejected` for the first bad row.

    The rules are those of :func:`bulk_load`. Only the first violation (in
    ``seq`` order) is brought to the driver, as one row.
    """
    result = bulk_load(products, inserts, name_max, sku_max)
    first = result.rejects.orderBy("seq").select("seq", "sqlstate").limit(1).collect()
    if first:
        raise BatchRejected(first[0]["seq"], first[0]["sqlstate"])
    return result.table


def _latest_per_key(changes: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """The change with the largest seq for each non-NULL key."""
    return (
        changes.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct("seq", *cols), F.col("seq")).alias("_c"))
        .select(key, *[F.col(f"_c.{c}").alias(c) for c in ["seq", *cols]])
    )


def upsert(products: DataFrame, upserts: DataFrame, name_max: int = 200, sku_max: int = 50) -> ChangeResult:
    """Insert or update by sku; the last valid change per sku wins.

    A winning change whose sku equals existing products' sku overwrites
    their content columns (NULLs included), keeping id, sku and created_at.
    Other winning changes, and every valid change with a NULL sku, insert a
    product. Invalid changes (NULL name or price, over-long name or sku) are
    rejected and ignored.
    """
    checked = upserts.withColumn("sqlstate", row_rule(name_max, sku_max))
    valid = checked.filter(F.col("sqlstate").isNull())
    latest = _latest_per_key(valid, "sku", ["name", "description", "price", "category_id", "stock_quantity", "changed_at"])
    existing = products.select("sku").filter(F.col("sku").isNotNull()).distinct()
    latest = durable(latest.join(existing.withColumn("_exists", F.lit(True)), "sku", "left"))
    updates = latest.filter("_exists").drop("_exists")
    latest = latest.filter("_exists is null").drop("_exists")
    inserts = latest.unionByName(
        valid.filter(F.col("sku").isNull()).select(*latest.columns)
    )
    new_rows = durable(as_new_products(inserts, products))
    upd = updates.select("sku", F.lit(True).alias("_hit"), *[F.col(c).alias(f"_u_{c}") for c in CONTENT_COLUMNS])
    touched = products.join(upd, "sku", "left")
    table = touched.select(
        "id",
        "sku",
        *[F.when(F.col("_hit"), F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c) for c in CONTENT_COLUMNS],
        "created_at",
    ).select(*PRODUCT_COLUMNS).unionByName(new_rows.select(*PRODUCT_COLUMNS))
    winners = updates.select("seq", F.lit("UPDATED").alias("outcome")).unionByName(
        new_rows.select("seq", F.lit("INSERTED").alias("outcome"))
    )
    outcomes = checked.join(winners, "seq", "left").select(
        "seq",
        F.when(F.col("sqlstate").isNotNull(), "REJECTED").otherwise(F.coalesce(F.col("outcome"), F.lit("SUPERSEDED")))
        .alias("outcome"),
        "sqlstate",
    )
    summary = outcomes.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count(F.when(F.col("outcome") == "INSERTED", 1)).alias("inserted"),
        F.count(F.when(F.col("outcome") == "UPDATED", 1)).alias("updated"),
        F.count(F.when(F.col("outcome") == "REJECTED", 1)).alias("rejected"),
        F.count(F.when(F.col("outcome") == "SUPERSEDED", 1)).alias("superseded"),
    ).transform(with_scalars, touched.agg(F.count(F.when(F.col("_hit"), 1)).alias("matched_rows")))
    return ChangeResult(outcomes, table, _rejects(checked), summary)


def update(products: DataFrame, updates: DataFrame) -> ChangeResult:
    """Overwrite content columns by product id; the last change per id wins.

    A winning change that would leave name or price NULL is rejected
    (23502) and the product stays as it was; unknown ids change nothing.
    The summary counts matched rows, not statements.
    """
    latest = _latest_per_key(updates, "product_id", CONTENT_COLUMNS).withColumnRenamed("product_id", "id")
    latest = latest.withColumn(
        "sqlstate", F.when(F.col("name").isNull() | F.col("price").isNull(), F.lit(NOT_NULL))
    )
    upd = latest.select(
        "id", F.lit(True).alias("_hit"), "sqlstate", *[F.col(c).alias(f"_u_{c}") for c in CONTENT_COLUMNS]
    )
    joined = products.join(upd, "id", "left")
    apply = F.coalesce(F.col("_hit"), F.lit(False)) & F.col("sqlstate").isNull()
    table = joined.select(
        "id", "sku", *[F.when(apply, F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c) for c in CONTENT_COLUMNS],
        "created_at",
    )
    known = products.select("id").withColumn("_known", F.lit(True))
    outcomes = latest.join(known, "id", "left").select(
        "seq",
        F.col("id").alias("product_id"),
        F.when(F.col("_known").isNull(), "MISSING").when(F.col("sqlstate").isNotNull(), "REJECTED")
        .otherwise("UPDATED")
        .alias("outcome"),
        "sqlstate",
    )
    summary = joined.agg(
        F.count(F.when(apply, 1)).alias("matched_rows"),
        F.count(F.when(F.col("_hit") & F.col("sqlstate").isNotNull(), 1)).alias("rejected_rows"),
    ).transform(with_scalars, outcomes.agg(F.count(F.when(F.col("outcome") == "MISSING", 1)).alias("missing_ids")))
    rejects = outcomes.filter(F.col("sqlstate").isNotNull()).select(
        "seq", "sqlstate", _message(F.col("sqlstate")).alias("message")
    )
    return ChangeResult(outcomes, table.select(*PRODUCT_COLUMNS), rejects, summary)


def referenced_ids(*tables: DataFrame, column: str = "product_id") -> DataFrame:
    """Distinct ids referenced by any of the tables (partial aggregation per table)."""
    refs = None
    for t in tables:
        ids = t.select(F.col(column).alias("id")).filter(F.col("id").isNotNull()).distinct()
        refs = ids if refs is None else refs.unionByName(ids)
    return refs.distinct()


def delete(products: DataFrame, deletes: DataFrame, referenced_by: list[DataFrame]) -> ChangeResult:
    """Delete products by id unless another table still refers to them (23503).

    Requested ids (non-NULL, repeats once) get DELETED, BLOCKED or MISSING.
    """
    requested = deletes.filter(F.col("product_id").isNotNull()).groupBy(F.col("product_id").alias("id")).agg(
        F.min("seq").alias("seq")
    )
    refs = referenced_ids(*referenced_by).withColumn("_ref", F.lit(True))
    known = products.select("id").withColumn("_known", F.lit(True))
    judged = requested.join(known, "id", "left").join(refs, "id", "left")
    outcomes = durable(judged.select(
        F.col("id").alias("product_id"),
        F.when(F.col("_known").isNull(), "MISSING").when(F.col("_ref"), "BLOCKED").otherwise("DELETED").alias("outcome"),
        "seq",
    ))
    gone = outcomes.filter(F.col("outcome") == "DELETED").select(F.col("product_id").alias("id"))
    table = products.join(gone, "id", "left_anti")
    rejects = outcomes.filter(F.col("outcome") == "BLOCKED").select(
        "seq", F.lit(FOREIGN_KEY).alias("sqlstate"), _message(F.lit(FOREIGN_KEY)).alias("message")
    )
    summary = outcomes.agg(
        F.count(F.lit(1)).alias("requested"),
        F.count(F.when(F.col("outcome") == "DELETED", 1)).alias("deleted"),
        F.count(F.when(F.col("outcome") == "BLOCKED", 1)).alias("blocked"),
        F.count(F.when(F.col("outcome") == "MISSING", 1)).alias("missing"),
    )
    return ChangeResult(outcomes.select("product_id", "outcome"), table, rejects, summary)


def insert_missing(products: DataFrame, inserts: DataFrame) -> ChangeResult:
    """Idempotent load: add changes whose sku is not in the catalogue yet.

    Changes with NULL name or price are ignored. A change is skipped when its
    sku equals an existing sku or that of an earlier added change. A change
    with a NULL sku is added unless a product with exactly its content and
    creation time is already there, so a rerun over the result adds nothing.
    """
    cand = inserts.filter(F.col("name").isNotNull() & F.col("price").isNotNull())
    existing = products.select("sku").filter(F.col("sku").isNotNull()).distinct()
    keyed = cand.filter(F.col("sku").isNotNull()).join(existing, "sku", "left_anti")
    first = keyed.groupBy("sku").agg(F.min("seq").alias("seq"))
    keyed_added = keyed.join(first, ["sku", "seq"], "left_semi")
    same = ["name", "description", "price", "category_id", "stock_quantity"]
    present = products.filter(F.col("sku").isNull()).select(
        *same, F.col("created_at").alias("changed_at")
    ).distinct()
    nulls = cand.filter(F.col("sku").isNull()).withColumn(
        "_stock", F.coalesce(F.col("stock_quantity"), F.lit(0))
    )
    cond = [nulls[c].eqNullSafe(present[c]) for c in ["name", "description", "price", "category_id", "changed_at"]]
    cond.append(nulls["_stock"] == present["stock_quantity"])
    null_added = nulls.join(present, cond, "left_anti").drop("_stock")
    added = keyed_added.unionByName(null_added)
    new_rows = durable(as_new_products(added, products))
    outcomes = new_rows.select("seq", "id", "sku")
    table = products.select(*PRODUCT_COLUMNS).unionByName(new_rows.select(*PRODUCT_COLUMNS))
    summary = inserts.agg(F.count(F.lit(1)).alias("total_records")).transform(
        with_scalars, outcomes.agg(F.count(F.lit(1)).alias("added"))
    )
    empty = inserts.limit(0).select("seq", F.lit(None).cast("string").alias("sqlstate"),
                                     F.lit(None).cast("string").alias("message"))
    return ChangeResult(outcomes, table, empty, summary)


def apply_patches(table: DataFrame, patches: DataFrame, key: str = "id", required=("name", "price")) -> ChangeResult:
    """Apply ``(record_id, column -> text value)`` patches; last write per column wins.

    ``patches`` has ``seq, record_id, params map<string,string>``. A patch is
    a hit when its record exists. For each record and column the value from
    the patch with the largest seq is cast to the column's type. A value that
    does not fit its column, a NULL for one of the ``required`` columns, and a
    column that is unknown or the key are rejected; the patch's other columns still apply.
    """
    types = {f.name: f.dataType for f in table.schema.fields}
    cells = patches.select("seq", "record_id", F.explode("params").alias("column", "value"))
    fits = [(F.col("column") == c) & F.col("value").try_cast(t).isNotNull() for c, t in types.items()]
    unknown = ~F.col("column").isin(list(types)) | (F.col("column") == key)
    wrong = F.when(unknown, "42703").when(F.col("value").isNotNull() & ~reduce(or_, fits), "22P02").when(
        F.col("value").isNull() & F.col("column").isin(list(required)), NOT_NULL)
    bad = cells.withColumn("sqlstate", wrong).filter("sqlstate is not null")
    cells = cells.join(bad.select("seq", "column"), ["seq", "column"], "left_anti")
    last = cells.groupBy("record_id", "column").agg(F.max_by("value", "seq").alias("value"))
    per_record = last.groupBy("record_id").agg(F.map_from_entries(F.collect_list(F.struct("column", "value"))).alias("_p"))
    joined = table.join(per_record.withColumnRenamed("record_id", key), key, "left")
    patched = joined.select(
        *[
            F.col(c)
            if c == key
            else F.when(F.map_contains_key(F.col("_p"), F.lit(c)), F.col("_p")[c].cast(types[c])).otherwise(F.col(c)).alias(c)
            for c in table.columns
        ]
    )
    known = table.select(F.col(key).alias("record_id")).withColumn("_known", F.lit(True))
    outcomes = patches.join(known, "record_id", "left").select(
        "seq", "record_id", F.when(F.col("_known"), "HIT").otherwise("MISS").alias("outcome")
    )
    changed = per_record.join(known, "record_id", "left_semi").agg(F.count(F.lit(1)).alias("records_changed"))
    summary = outcomes.agg(
        F.count(F.lit(1)).alias("patches"),
        F.count(F.when(F.col("outcome") == "HIT", 1)).alias("hits"),
        F.count(F.when(F.col("outcome") == "MISS", 1)).alias("misses"),
    ).transform(with_scalars, changed)
    what = F.when(F.col("sqlstate") == "42703", "unknown or key column %s").otherwise("value does not fit column %s")
    rejects = bad.select("seq", "sqlstate", F.replace(what, F.lit("%s"), F.col("column")).alias("message"))
    return ChangeResult(outcomes, patched, rejects, summary)


_ROW_RULE_SQL = """CASE WHEN name IS NULL OR price IS NULL THEN '23502'
                        WHEN length(name) > 200 OR length(sku) > 50 THEN '22001' END"""

CATALOG_BULK_LOAD_SQL = f"""
WITH r AS (SELECT *, {_ROW_RULE_SQL} AS rule FROM product_changes WHERE op = 'INSERT'),
f AS (SELECT sku, min(seq) AS first FROM r WHERE rule IS NULL AND sku IS NOT NULL GROUP BY sku),
j AS (SELECT r.seq, CASE WHEN r.rule IS NOT NULL THEN r.rule WHEN r.sku IS NULL THEN NULL
                         WHEN r.sku IN (SELECT sku FROM products WHERE sku IS NOT NULL) OR r.seq <> f.first THEN '23505'
                    END AS sqlstate
      FROM r LEFT JOIN f ON f.sku = r.sku),
k AS (SELECT seq, (SELECT max(id) FROM products) + row_number() OVER (ORDER BY seq) AS product_id
      FROM j WHERE sqlstate IS NULL)
SELECT j.seq, CASE WHEN sqlstate IS NULL THEN 'LOADED' ELSE 'REJECTED' END AS outcome, k.product_id, j.sqlstate
FROM j LEFT JOIN k USING (seq)
"""

CATALOG_UPSERT_SQL = """
WITH c AS (SELECT * FROM product_changes WHERE op = 'UPSERT' AND name IS NOT NULL AND price IS NOT NULL
           AND length(name) <= 200 AND coalesce(length(sku), 0) <= 50),
l AS (SELECT * FROM c WHERE sku IS NOT NULL QUALIFY row_number() OVER (PARTITION BY sku ORDER BY seq DESC) = 1),
u AS (SELECT * FROM l WHERE sku IN (SELECT sku FROM products WHERE sku IS NOT NULL)),
i AS (SELECT * FROM l WHERE sku NOT IN (SELECT sku FROM products WHERE sku IS NOT NULL)
      UNION ALL SELECT * FROM c WHERE sku IS NULL)
SELECT p.id, p.sku,
       CASE WHEN u.seq IS NULL THEN p.name ELSE u.name END AS name,
       CASE WHEN u.seq IS NULL THEN p.description ELSE u.description END AS description,
       CASE WHEN u.seq IS NULL THEN p.price ELSE u.price END AS price,
       CASE WHEN u.seq IS NULL THEN p.category_id ELSE u.category_id END AS category_id,
       CASE WHEN u.seq IS NULL THEN p.stock_quantity ELSE u.stock_quantity END AS stock_quantity,
       p.created_at
FROM products p LEFT JOIN u ON u.sku = p.sku
UNION ALL
SELECT (SELECT max(id) FROM products) + row_number() OVER (ORDER BY seq), sku, name, description, price, category_id,
       coalesce(stock_quantity, 0), changed_at
FROM i
"""

CATALOG_UPDATE_SQL = """
WITH l AS (SELECT * FROM product_changes WHERE op = 'UPDATE' AND product_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY seq DESC) = 1),
ok AS (SELECT * FROM l WHERE name IS NOT NULL AND price IS NOT NULL)
SELECT p.id, p.sku,
       CASE WHEN ok.seq IS NULL THEN p.name ELSE ok.name END AS name,
       CASE WHEN ok.seq IS NULL THEN p.description ELSE ok.description END AS description,
       CASE WHEN ok.seq IS NULL THEN p.price ELSE ok.price END AS price,
       CASE WHEN ok.seq IS NULL THEN p.category_id ELSE ok.category_id END AS category_id,
       CASE WHEN ok.seq IS NULL THEN p.stock_quantity ELSE ok.stock_quantity END AS stock_quantity,
       p.created_at
FROM products p LEFT JOIN ok ON ok.product_id = p.id
"""

CATALOG_DELETE_SQL = """
WITH r AS (SELECT DISTINCT product_id FROM product_changes WHERE op = 'DELETE' AND product_id IS NOT NULL),
refs AS (SELECT product_id FROM order_items UNION SELECT product_id FROM reviews
         UNION SELECT product_id FROM sales_transactions)
SELECT r.product_id,
       CASE WHEN r.product_id NOT IN (SELECT id FROM products) THEN 'MISSING'
            WHEN r.product_id IN (SELECT product_id FROM refs WHERE product_id IS NOT NULL) THEN 'BLOCKED'
            ELSE 'DELETED' END AS outcome
FROM r
"""

CATALOG_INSERT_MISSING_SQL = """
WITH c AS (SELECT * FROM product_changes WHERE op = 'INSERT' AND name IS NOT NULL AND price IS NOT NULL),
k AS (SELECT * FROM c WHERE sku IS NOT NULL AND sku NOT IN (SELECT sku FROM products WHERE sku IS NOT NULL)
      QUALIFY row_number() OVER (PARTITION BY sku ORDER BY seq) = 1),
a AS (SELECT seq, sku FROM k UNION ALL SELECT seq, sku FROM c WHERE sku IS NULL)
SELECT seq, (SELECT max(id) FROM products) + row_number() OVER (ORDER BY seq) AS id, sku FROM a
"""
