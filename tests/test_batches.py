"""Batches of inserts, all or nothing, against a serial replay."""

import datetime as dt
import os
import random
from decimal import Decimal

import duckdb
import pytest

from shoplens.plans import catalog as jobs
from shoplens.sources.tables import SCHEMAS


def replay(products, inserts):
    """Outcome rows by batch; ``inserts`` are (seq, sku, name, price)."""
    taken, next_id = {sku for _, sku in products}, max(i for i, _ in products)
    batches, out = {}, {}
    for row in sorted(inserts):
        batches.setdefault(row[0] // 20, []).append(row)
    for batch, rows in sorted(batches.items()):
        own, bad = set(), None
        for seq, sku, name, price in rows:
            state = "23502" if name is None or price is None else "22001" if len(name) > 200 or len(sku or "") > 50 else None
            if state is None and sku is not None and (sku in taken or sku in own):
                state = "23505"
            if state:
                bad = (seq, state)
                break
            own.add(sku)
        if bad:
            out[batch] = (len(rows), "FAILED", *bad, None)
        else:
            taken |= own
            out[batch] = (len(rows), "INSERTED", None, None, next_id + 1)
            next_id += len(rows)
    return out, next_id


def check(spark, folder, out):
    con = duckdb.connect()
    products = con.execute(f"SELECT id, sku FROM read_parquet('{folder}/products.parquet')").fetchall()
    inserts = con.execute(
        f"SELECT seq, sku, name, price FROM read_parquet('{folder}/product_changes.parquet') WHERE op = 'INSERT'").fetchall()
    want, last_id = replay(products, inserts)
    got = {r.batch: tuple(r)[1:] for r in jobs.insert_rows(spark, folder, out).collect()}
    assert got == want
    table = spark.read.parquet(f"{out}/table")
    new = sorted(r.id for r in table.filter(table.id > max(i for i, _ in products)).collect())
    assert new == list(range(last_id - len(new) + 1, last_id + 1))
    assert table.count() == len(products) + len(new)
    return got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_batches_equal_serial_replay(spark, data_root, scratch, folder):
    check(spark, os.path.join(data_root, folder), f"{scratch}/out")


def test_batches_that_depend_on_each_other(spark, scratch):
    rng, day = random.Random(3), dt.datetime(2024, 1, 1)
    products = [(5, "old", "p", None, Decimal(1), None, 1, day)]
    changes = []
    for batch in range(60):
        for seq in range(batch * 20, batch * 20 + rng.randint(1, 4)):
            sku = rng.choice([None, "hot", *(f"s{rng.randint(1, 60)}" for _ in range(6))])
            changes.append((seq, "INSERT", None, sku, "x" * 201 if rng.random() < 0.02 else "n", None, Decimal(1), None, None, day))
    spark.createDataFrame(products, SCHEMAS["products"]).write.parquet(f"{scratch}/products.parquet")
    spark.createDataFrame(changes, SCHEMAS["product_changes"]).write.parquet(f"{scratch}/product_changes.parquet")
    con = duckdb.connect()
    for name in ("products", "product_changes"):
        con.execute(f"COPY (SELECT * FROM read_parquet('{scratch}/{name}.parquet/*.parquet')) TO '{scratch}/{name}-one.parquet'")
    folder = f"{scratch}/tables"
    os.makedirs(folder)
    for name in ("products", "product_changes"):
        os.rename(f"{scratch}/{name}-one.parquet", f"{folder}/{name}.parquet")
    outcomes = {r[1] for r in check(spark, folder, f"{scratch}/out").values()}
    assert outcomes == {"INSERTED", "FAILED"}
