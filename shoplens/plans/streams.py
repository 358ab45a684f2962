"""Streaming jobs: daily revenue per region, hourly transfer attempts, live catalogue.

Each job reads its table as a stream, runs until the data available now is
processed (``availableNow``), and returns the current keyed result read back
from what the stream wrote. Pass the same ``out`` folder again to continue
from the checkpoint: rows already counted are not counted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.plans.outputs import run_folder
from shoplens.sources.tables import SCHEMAS, ShopTables
from shoplens.streaming import aggregates, catalog
from shoplens.streaming.runner import (
    compact,
    current_rows,
    read_version,
    run_updates,
    stream_table,
    write_final_days,
    write_version,
)


def order_revenue_stream(spark: SparkSession, path: str, out: str | None = None, source: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Daily order count and settled revenue per region, from orders read as a stream."""
    folder = run_folder(spark, "order_revenue_stream", out)
    src = source or ShopTables(spark, path).location("shop_orders")
    agg = aggregates.daily_region_revenue(stream_table(spark, src, SCHEMAS["shop_orders"], max_files))
    run_updates(agg, folder, "order_revenue").awaitTermination()
    compact(spark, folder, ["region", "day"])
    current = current_rows(spark, folder, ["region", "day"])
    rows = current.select("region", "day", "orders", "revenue")
    write_final_days(rows, aggregates.final_before(current), f"{folder}/final")
    return rows


def transfer_incident_stream(spark: SparkSession, path: str, out: str | None = None, source: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """Hourly transfer attempts and amounts per status, from transfers read as a stream."""
    folder = run_folder(spark, "transfer_incident_stream", out)
    src = source or ShopTables(spark, path).location("transfers")
    agg = aggregates.hourly_transfer_attempts(stream_table(spark, src, SCHEMAS["transfers"], max_files))
    run_updates(agg, folder, "transfer_attempts").awaitTermination()
    compact(spark, folder, ["window_start", "status"])
    return current_rows(spark, folder, ["window_start", "status"]).select(
        "window_start", "status", "attempts", "amount_total"
    )


def catalog_change_stream(spark: SparkSession, path: str, out: str | None = None, source: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """The product table kept current by streaming UPSERT changes; writes it and returns it."""
    folder = run_folder(spark, "catalog_change_stream", out)
    t = ShopTables(spark, path)
    src = source or t.location("product_changes")
    checked = catalog.checked_upserts(stream_table(spark, src, SCHEMAS["product_changes"], max_files))
    run_updates(checked, folder, "catalog_upserts", split=catalog.split_batch).awaitTermination()
    compact(spark, folder, ["_k"], part="winners", by="seq")
    winners = current_rows(spark, folder, ["_k"], part="winners", by="seq")
    write_version(catalog.current_products(t.products, winners), f"{folder}/products")
    return read_version(spark, f"{folder}/products")
