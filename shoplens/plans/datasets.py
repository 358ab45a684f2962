"""Generate a synthetic shop as large as a given one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import quality
from shoplens.plans.outputs import run_folder
from shoplens.sources import generate
from shoplens.sources.tables import ShopTables


def generate_dataset(spark: SparkSession, path: str, out: str | None = None, seed: int = 42,
                     as_of: str = "2025-01-01") -> DataFrame:
    """Generate and write synthetic tables at the scale of the shop under ``path``.

    The scale is the order count of ``path`` over the orders per unit of
    scale, so the generated shop grows with the given one. Returns the
    profile (rows, columns, schema, files, bytes) of the written tables.
    """
    orders = ShopTables(spark, path).shop_orders.count()
    scale = max(orders, 1) / generate.PER_UNIT["shop_orders"]
    paths = generate.write_dataset(generate.generate_dataset(spark, scale, seed, as_of),
                                   run_folder(spark, "generate_dataset", out))
    return quality.profile_tables({name: spark.read.parquet(p) for name, p in paths.items()})
