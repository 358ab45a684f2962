"""Inserts in batches, all or nothing: one bad row fails its batch.

Whether a batch succeeds depends on earlier ones, for a sku they inserted is
taken and a sku they failed to insert is free. The serial answer is computed
in rounds over the batches that are sound by themselves. In each round a
batch that comes first for all of its skus succeeds, and every other batch
that names one of these skus fails. The earliest open batch is always
decided, and batches that share no sku are decided together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.base import durable
from shoplens.operators.catalog import PRODUCT_COLUMNS, UNIQUE, as_new_products, row_rule


@dataclass
class BatchResult:
    outcomes: DataFrame  # batch, rows_total, outcome, failed_seq, sqlstate, first_id
    table: DataFrame

    def frames(self) -> dict[str, DataFrame]:
        return {"outcomes": self.outcomes, "table": self.table}


def _taken_skus(claims: DataFrame) -> DataFrame:
    """``sku`` and the batch that inserts it (``_by``), from the distinct (batch, sku) of sound batches."""
    claims, taken = durable(claims), None
    while taken is None or not claims.isEmpty():
        first = claims.groupBy("sku").agg(F.min("batch").alias("_by"))
        marked = claims.join(first, "sku")
        winners = marked.groupBy("batch").agg(F.bool_and(F.col("batch") == F.col("_by")).alias("_wins")).filter("_wins")
        won = durable(claims.join(winners, "batch").select("sku", F.col("batch").alias("_by")))
        decided = claims.join(won, "sku").select("batch").distinct()
        claims = durable(claims.join(decided, "batch", "left_anti"))
        taken = won if taken is None else taken.union(won)
    return taken


def insert_batches(products: DataFrame, inserts: DataFrame, name_max: int = 200, sku_max: int = 50) -> BatchResult:
    """Insert the rows of each ``batch`` or none, batches in ascending order and rows by ``seq``.

    A row is bad for a NULL name or price (23502), an over-long name or sku
    (22001), or a sku of an existing product, of one inserted by an earlier
    batch, or of an earlier row of its batch (23505). ``failed_seq`` and
    ``sqlstate`` tell of a batch's first bad row. New ids follow
    ``max(products.id)`` without gaps; ``first_id`` is the batch's first.
    """
    existing = products.select("sku").filter(F.col("sku").isNotNull()).distinct().withColumn("_exists", F.lit(True))
    first = inserts.filter(F.col("sku").isNotNull()).groupBy("batch", "sku").agg(F.min("seq").alias("_first"))
    own = F.coalesce(
        row_rule(name_max, sku_max), F.when(F.col("_exists") | (F.col("seq") > F.col("_first")), F.lit(UNIQUE))
    )
    checked = durable(
        inserts.join(existing, "sku", "left").join(first, ["batch", "sku"], "left").withColumn("_own", own)
        .drop("_exists", "_first", "product_id")
    )
    unsound = checked.filter(F.col("_own").isNotNull()).select("batch").distinct()
    claims = checked.filter(F.col("sku").isNotNull()).join(unsound, "batch", "left_anti").select("batch", "sku")
    judged = checked.join(_taken_skus(claims), "sku", "left").withColumn(
        "sqlstate", F.coalesce("_own", F.when(F.col("_by") < F.col("batch"), F.lit(UNIQUE)))
    )
    bad = F.when(F.col("sqlstate").isNotNull(), F.struct("seq", "sqlstate"))
    summary = durable(judged.groupBy("batch").agg(F.count(F.lit(1)).alias("rows_total"), F.min(bad).alias("_bad")))
    kept = checked.join(summary.filter("_bad is null").select("batch"), "batch", "left_semi")
    # Rows in seq order are in batch order too only if batches are ranges of seq, so both decide.
    added = durable(as_new_products(kept, products, ["batch", "seq"]))
    ids = checked.select("seq", "batch").join(added.select("seq", "id"), "seq").groupBy("batch").agg(F.min("id").alias("first_id"))
    outcomes = summary.join(ids, "batch", "left").select(
        "batch", "rows_total", F.when(F.col("_bad").isNull(), "INSERTED").otherwise("FAILED").alias("outcome"),
        F.col("_bad.seq").alias("failed_seq"), F.col("_bad.sqlstate").alias("sqlstate"), "first_id",
    )
    table = products.select(*PRODUCT_COLUMNS).unionByName(added.select(*PRODUCT_COLUMNS))
    return BatchResult(outcomes, table)
