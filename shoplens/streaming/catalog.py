"""Streaming catalogue upsert: keep the product table current from the change feed.

Each micro-batch writes, per SKU, its valid UPSERT change with the largest
``seq``; over all batches the largest ``seq`` wins, so a change that arrives
late cannot overwrite a newer one. The stream itself keeps no state. A change
with a NULL SKU always inserts, and every invalid change goes to the
quarantine. The current product table is the base catalogue with the winning
changes applied by the batch upsert, so after the whole feed has been read it
equals the batch result however the rows were grouped into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators import catalog

CHANGE_COLUMNS = ["seq", "op", "product_id", "sku", "name", "description", "price", "category_id", "stock_quantity",
                  "changed_at"]


def checked_upserts(changes: DataFrame, name_max: int = 200, sku_max: int = 50) -> DataFrame:
    """The UPSERT changes with the rule they break (``sqlstate``) and the key under which they compete (``_k``)."""
    checked = changes.filter(F.col("op") == "UPSERT").withColumn("sqlstate", catalog.row_rule(name_max, sku_max))
    key = F.when(F.col("sqlstate").isNull() & F.col("sku").isNotNull(), F.concat(F.lit("sku:"), F.col("sku"))).otherwise(
        F.concat(F.lit("seq:"), F.col("seq").cast("string"))
    )
    return checked.select(key.alias("_k"), *CHANGE_COLUMNS, "sqlstate")


def split_batch(batch: DataFrame) -> dict[str, DataFrame]:
    """Winners and quarantined changes of one micro-batch."""
    valid = batch.filter(F.col("sqlstate").isNull()).groupBy("_k").agg(F.max_by(F.struct(*CHANGE_COLUMNS), F.col("seq")).alias("_c"))
    return {
        "winners": valid.select("_k", "_c.*"),
        "quarantine": batch.filter(F.col("sqlstate").isNotNull()).select("seq", "op", "sku", "sqlstate"),
    }


def current_products(products: DataFrame, winners: DataFrame) -> DataFrame:
    """The base catalogue with the winning changes applied."""
    return catalog.upsert(products, winners.select(*CHANGE_COLUMNS)).table


# After the whole feed is read the table equals the batch upsert.
CATALOG_CHANGE_STREAM_SQL = catalog.CATALOG_UPSERT_SQL
