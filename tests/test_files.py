"""CSV round trips, atomic writes, clustered layout, profiles and approximate aggregates."""

import csv
import datetime as dt
import os
import random

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoplens.operators import quality, sketches
from shoplens.sources import files
from shoplens.sources.tables import SCHEMAS, ShopTables


def test_csv_round_trip_keeps_awkward_values(spark, scratch):
    # Made-up rows for the test: commas, quotes, line breaks, padding, NULLs and an empty string.
    rows = [
        (1, 'plain', ' padded ', None),
        (2, 'a, "quoted" value', 'two\nlines', 'x'),
        (3, '', 'tab\there', '"'),
    ]
    df = spark.createDataFrame(rows, "id bigint, a string, b string, c string")
    path = os.path.join(scratch, "out.csv")
    assert files.export_csv(df, path) == 3
    back = files.read_csv(spark, path, "id bigint, a string, b string, c string", header=True)
    got = sorted(tuple(r) for r in back.collect())
    assert got == [(1, "plain", " padded ", None), (2, 'a, "quoted" value', "two\nlines", "x"), (3, None, "tab\there", '"')]


def test_csv_load_fails_on_a_bad_record(spark, scratch):
    path = os.path.join(scratch, "bad.csv")
    with open(path, "w") as f:
        f.write('SKU-1,name,desc,12.50,3\nSKU-2,name,desc,not-a-number,4\n')
    df = files.read_csv(spark, path, "sku string, name string, description string, price decimal(18,2), category_id bigint")
    with pytest.raises(Exception):
        df.collect()


def test_one_file_with_line_breaks_is_parsed_by_many_tasks(spark, scratch):
    """Fields over several lines, some across the cuts between tasks, as Python's csv module reads them."""
    rng = random.Random(4)
    path = os.path.join(scratch, "large.csv")
    pieces = ["word", '"', ",", "\n", "\n\n", "\r\n", '""', " ", "\u00fc", "x" * 300]
    rows = [(i, *("".join(rng.choices(pieces, k=rng.randint(0, 9))) for _ in range(2))) for i in range(3000)]
    rows[1000] = (1000, "line\n" * 2000, 'a "long" field')
    with open(path, "w", newline="") as f:
        csv.writer(f).writerows([("id", "a", "b"), *rows])
    # Many byte ranges, and no merging of small tasks.
    confs = {"spark.sql.files.maxPartitionBytes": "20000", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {k: spark.conf.get(k) for k in confs}
    for k, v in confs.items():
        spark.conf.set(k, v)
    try:
        records = files.csv_records(spark, path, header=True)
        parts = records.groupBy(F.spark_partition_id()).count().collect()
        assert len(parts) >= 4 and max(r["count"] for r in parts) < 1500
        got = files.read_csv(spark, path, "id int, a string, b string", header=True)
        assert sorted(map(tuple, got.collect())) == [(i, a or None, b or None) for i, a, b in rows]
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_csv_with_an_open_quote_or_nothing(spark, scratch):
    path = os.path.join(scratch, "open.csv")
    with open(path, "w") as f:
        f.write('1,"closed"\n2,"never closed\n3,x\n')
    with pytest.raises(ValueError, match="never closed"):
        files.read_csv(spark, path, "id int, a string")
    empty = os.path.join(scratch, "empty.csv")
    open(empty, "w").close()
    assert files.read_csv(spark, empty, "id int, a string").collect() == []


def test_export_of_users_reads_back_equal(spark, sf0001, scratch):
    users = ShopTables(spark, sf0001).shop_users
    path = os.path.join(scratch, "users.csv")
    n = files.export_csv(users, path)
    back = files.read_csv(spark, path, SCHEMAS["shop_users"], header=True)
    assert n == users.count() == back.count()
    blank = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
             for c, t in users.dtypes]
    assert users.select(*blank).exceptAll(back).count() == 0


def test_write_table_is_all_or_nothing(spark, scratch):
    df = spark.range(100).withColumn("v", F.col("id") * 2)
    target = os.path.join(scratch, "t")
    assert files.write_table(df, target, partitions=4) == 100
    assert spark.read.parquet(target).count() == 100
    with pytest.raises(FileExistsError):
        files.write_table(df, target)
    bad = spark.range(10).withColumn("v", F.expr("assert_true(id < 5)"))
    failed = os.path.join(scratch, "failed")
    with pytest.raises(Exception):
        files.write_table(bad, failed)
    assert not os.path.exists(failed)


def test_clustered_orders_skip_files_on_user_lookup(spark, sf001, scratch):
    orders = ShopTables(spark, sf001).shop_orders
    target = os.path.join(scratch, "clustered")
    files.cluster_table(orders, target, "created_at", ["user_id", "created_at"], partitions=16)
    back = spark.read.parquet(target)
    assert back.select(*orders.columns).exceptAll(orders).count() == 0 and back.count() == orders.count()
    all_files = back.select(F.input_file_name()).distinct().count()
    hit_files = back.filter(F.col("user_id") == 42).select(F.input_file_name()).distinct().count()
    scanned = back.filter(F.col("user_id") == 42).inputFiles()
    assert hit_files < all_files and len(scanned) >= hit_files


def _files_to_read(folder, column, low, high):
    """How many files a scan for ``low <= column <= high`` opens by their statistics, and how many there are."""
    hit, names = 0, [n for n in os.listdir(folder) if n.endswith(".parquet")]
    for name in names:
        meta = pq.read_metadata(os.path.join(folder, name))
        at = meta.schema.names.index(column)
        stats = [meta.row_group(i).column(at).statistics for i in range(meta.num_row_groups)]
        hit += any(s.has_min_max and s.min <= high and s.max >= low for s in stats)
    return hit, len(names)


def test_interleaved_table_skips_files_for_either_column(spark, sf001, scratch):
    t, target = ShopTables(spark, sf001), os.path.join(scratch, "products")
    files.interleave_table(t.products, target, ["category_id", "price"], partitions=16)
    assert spark.read.parquet(target).exceptAll(t.products).count() == 0 and spark.read.parquet(target).count() == t.products.count()
    lows = t.products.agg(F.percentile_approx("price", [0.5, 0.55])).first()[0]
    for column, low, high in (("category_id", 14, 14), ("price", *lows)):
        read, all_files = _files_to_read(target, column, low, high)
        assert all_files == 16 and 0 < read <= 8, (column, read)
    dated = os.path.join(scratch, "orders")
    files.interleave_table(t.shop_orders, dated, ["region", "order_date"], partitions=16)
    for column, value in (("region", t.shop_orders.agg(F.max("region")).first()[0]), ("order_date", dt.date(2023, 7, 1))):
        read, _ = _files_to_read(dated, column, value, value)
        assert 0 < read <= 8, (column, read)


def test_profile_counts_rows_and_files(spark, sf0001):
    t = ShopTables(spark, sf0001)
    row = quality.profile_table("order_items", t.order_items).collect()[0]
    assert row.row_count == t.order_items.count()
    assert row.column_count == 5 and row.schema.startswith("id bigint, order_id bigint")
    assert row.file_count >= 1 and row.total_bytes > 0


def test_approx_buyers_within_bounds(spark, sf001):
    orders = ShopTables(spark, sf001).shop_orders
    est = {(r.region, r.month): (r.orders, r.buyers_estimate) for r in sketches.approx_distinct_buyers(orders).collect()}
    exact = orders.groupBy("region", F.trunc(F.to_date("created_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("o"), F.countDistinct("user_id").alias("b"))
    for r in exact.collect():
        o, b = est[(r.region, r.month)]
        assert o == r.o
        assert abs(b - r.b) <= (0.05 * r.b if r.b >= 1000 else 50)


def test_approx_quantiles_rank_within_one_percent(spark, sf001):
    orders = ShopTables(spark, sf001).shop_orders
    got = sketches.approx_order_value_quantiles(orders).collect()
    con = duckdb.connect()
    path = os.path.join(sf001, "shop_orders.parquet")
    for r in got:
        vals = [v for (v,) in con.execute(
            f"SELECT total_amount FROM read_parquet('{path}') WHERE total_amount IS NOT NULL AND "
            f"region IS NOT DISTINCT FROM ? ORDER BY 1", [r.region]).fetchall()]
        assert len(vals) == r.orders
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for v in vals if v < est)
            hi = sum(1 for v in vals if v <= est)
            target = q * len(vals)
            assert est in vals and lo - 0.01 * len(vals) <= target <= hi + 0.01 * len(vals)


def test_profile_of_every_shop_table_counts_rows_and_columns(spark, sf001):
    from shoplens.sources.tables import TABLE_NAMES

    t = ShopTables(spark, sf001)
    got = {r.table_name: (r.row_count, r.column_count) for r in
           quality.profile_tables({name: t.table(name) for name in TABLE_NAMES}).collect()}
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(sf001, f"{name}.parquet")
        rows = con.execute(f"SELECT count(*) FROM read_parquet('{path}')").fetchone()[0]
        cols = len(con.execute(f"SELECT * FROM read_parquet('{path}') LIMIT 0").description)
        assert got[name] == (rows, cols), name
