"""Jobs that apply the product change feed to the catalogue.

Each job reads ``products`` and the relevant rows of ``product_changes``,
runs one operator, writes the new table, rejects and summary next to each
other in a fresh run folder, and returns the per-change outcome read back
from what was written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import batches, catalog, changefeed
from shoplens.operators.base import durable
from shoplens.plans.outputs import run_folder, write_frames
from shoplens.sources import files
from shoplens.sources.tables import ShopTables


def _changes(t: ShopTables, op: str) -> DataFrame:
    return t.product_changes.filter(F.col("op") == op)


def _run(spark: SparkSession, job: str, result: catalog.ChangeResult, out: str | None, returned: str) -> DataFrame:
    folder = run_folder(spark, job, out)
    paths = write_frames(result.frames(), folder)
    return spark.read.parquet(paths[returned])


def catalog_bulk_load(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    t = ShopTables(spark, path)
    return _run(spark, "catalog_bulk_load", catalog.bulk_load(t.products, _changes(t, "INSERT")), out, "outcomes")


def catalog_upsert(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    t = ShopTables(spark, path)
    return _run(spark, "catalog_upsert", catalog.upsert(t.products, _changes(t, "UPSERT")), out, "table")


def catalog_update(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    t = ShopTables(spark, path)
    return _run(spark, "catalog_update", catalog.update(t.products, _changes(t, "UPDATE")), out, "table")


def catalog_delete(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    t = ShopTables(spark, path)
    result = catalog.delete(t.products, _changes(t, "DELETE"), [t.order_items, t.reviews, t.sales_transactions])
    return _run(spark, "catalog_delete", result, out, "outcomes")


def catalog_insert_missing(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    t = ShopTables(spark, path)
    return _run(spark, "catalog_insert_missing", catalog.insert_missing(t.products, _changes(t, "INSERT")), out,
                "outcomes")


CHUNK_SEQS = 10_000_000  # of the change feed, applied and recorded at once
PRODUCT_CSV_SCHEMA = "sku string, name string, description string, price decimal(18,2), category_id bigint"


def catalog_csv_load(spark: SparkSession, csv_path: str, out: str | None = None) -> DataFrame:
    """Products parsed from headerless CSV (sku, name, description, price, category_id).

    The schema is declared, never inferred; a record that does not parse
    fails the whole load. Quoted fields may span lines. The records are written
    as a table, which parses every column, and read back.
    """
    records = files.read_csv(spark, csv_path, PRODUCT_CSV_SCHEMA, header=False, multiline=True, fail_fast=True)
    table = f"{run_folder(spark, 'catalog_csv_load', out)}/products"
    files.write_table(records, table)
    return spark.read.parquet(table)


def catalog_patch_apply(spark: SparkSession, path: str, patches: DataFrame, out: str | None = None) -> DataFrame:
    """Apply column patches (``seq, record_id, params``) to products; writes the table, returns the summary."""
    t = ShopTables(spark, path)
    return _run(spark, "catalog_patch_apply", catalog.apply_patches(t.products, patches), out, "summary")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _referenced(t: ShopTables) -> DataFrame:
    return catalog.referenced_ids(t.order_items, t.reviews, t.sales_transactions)


def apply_feed(spark: SparkSession, products: DataFrame, changes: DataFrame, referenced: DataFrame, folder: str,
               chunk_seqs: int | None = None, max_chunks: int | None = None) -> DataFrame:
    """Apply the change feed in ``seq`` chunks, recording progress after each; returns the table.

    Each chunk is applied to the table left by the previous one, which
    equals serial execution of the whole feed. After a chunk its table,
    quarantined changes and per-op counts are written, then one progress
    row (chunk, last applied seq, id base, table location) is committed
    atomically. A rerun with the same ``folder`` starts after the last
    committed chunk; work of a chunk that did not commit is redone in a new
    attempt folder. ``max_chunks`` stops after that many chunks in this run.
    """
    progress = f"{folder}/progress"
    if _exists(spark, progress):
        last = spark.read.parquet(progress).orderBy(F.col("chunk").desc()).first()
        chunk_no, last_seq, base, table_path = last.chunk, last.last_seq, last.next_base, last.table_path
        table = spark.read.parquet(table_path)
    else:
        chunk_no, last_seq, table_path = 0, None, None
        base = int(products.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0])
        table = products
    done = 0
    while max_chunks is None or done < max_chunks:
        rest = changes if last_seq is None else changes.filter(F.col("seq") > last_seq)
        lo, top = rest.agg(F.min("seq"), F.max("seq")).first()
        if lo is None:
            break
        if chunk_seqs is None:
            part, hi = rest, top
        else:
            part = rest.filter(F.col("seq") < lo + chunk_seqs)
            hi = part.agg(F.max("seq")).first()[0]
        result = changefeed.apply_changes(table, part, referenced, base_id=base)
        result.outcomes = durable(result.outcomes)  # read for the quarantine and the counts
        chunk_no += 1
        attempt = f"chunk={chunk_no:06d}-{uuid.uuid4().hex}"
        table_path = f"{folder}/tables/{attempt}"
        result.table.write.mode("errorifexists").parquet(table_path)
        result.quarantine.write.mode("errorifexists").parquet(f"{folder}/quarantine/{attempt}")
        result.counts.write.mode("errorifexists").parquet(f"{folder}/counts/{attempt}")
        base += result.births.count()
        row = spark.createDataFrame([(chunk_no, hi, base, table_path)],
                                    "chunk int, last_seq bigint, next_base bigint, table_path string")
        files.write_table(row, f"{progress}/chunk={chunk_no:06d}", partitions=1)
        last_seq = hi
        table = spark.read.parquet(table_path)
        done += 1
    return table


def committed_chunks(spark: SparkSession, folder: str, part: str) -> DataFrame:
    """The ``quarantine`` or ``counts`` of all committed chunks of a feed; what a stopped run left behind is not read."""
    progress = f"{folder}/progress"
    rows = spark.read.parquet(progress).select("table_path").collect() if _exists(spark, progress) else []
    reader = spark.read.schema(changefeed.PART_SCHEMAS[part])
    return reader.parquet(*[r.table_path.replace("/tables/", f"/{part}/") for r in rows]) if rows else spark.createDataFrame([], changefeed.PART_SCHEMAS[part])


def catalog_apply_changes(spark: SparkSession, path: str, out: str | None = None, chunk_seqs: int | None = CHUNK_SEQS,
                          max_chunks: int | None = None) -> DataFrame:
    """The catalogue after the whole change feed, applied in seq order with serial semantics.

    Progress is recorded after every ``chunk_seqs`` sequence numbers.
    """
    t = ShopTables(spark, path)
    folder = run_folder(spark, "catalog_apply_changes", out)
    return apply_feed(spark, t.products, t.product_changes, _referenced(t), folder, chunk_seqs, max_chunks)


def catalog_apply_changes_counts(spark: SparkSession, path: str, out: str | None = None,
                                 chunk_seqs: int | None = CHUNK_SEQS) -> DataFrame:
    """Hits, misses and rejects per operation over the whole change feed, from all committed chunks."""
    folder = run_folder(spark, "catalog_apply_changes", out)
    catalog_apply_changes(spark, path, folder, chunk_seqs)
    outcome = F.when(F.col("outcome") == "REJECTED", "REJECT").otherwise(F.col("outcome"))
    return committed_chunks(spark, folder, "counts").groupBy("op", outcome.alias("outcome"), "sqlstate").agg(
        F.sum("changes").alias("changes"), F.min("first_seq").alias("first_seq"), F.max("last_seq").alias("last_seq")
    )


def product_history(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Every version of every product over the change feed; writes the history."""
    t = ShopTables(spark, path)
    feed = changefeed.apply_changes(t.products, t.product_changes, _referenced(t))
    paths = write_frames({"history": changefeed.product_versions(feed)}, run_folder(spark, "product_history", out))
    return spark.read.parquet(paths["history"])


def insert_rows(spark: SparkSession, path: str, out: str | None = None, batch_seqs: int = 20) -> DataFrame:
    """INSERT changes in batches of ``batch_seqs`` numbers, each all or nothing; writes the new table."""
    t = ShopTables(spark, path)
    inserts = _changes(t, "INSERT").withColumn("batch", F.floor(F.col("seq") / batch_seqs).cast("bigint"))
    result = batches.insert_batches(t.products, inserts)
    paths = write_frames(result.frames(), run_folder(spark, "insert_rows", out))
    return spark.read.parquet(paths["outcomes"])
