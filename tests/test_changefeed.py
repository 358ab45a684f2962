"""The change feed applied in parallel equals a row-by-row serial replay."""

import datetime as dt
import os
import random
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from shoplens.operators.changefeed import apply_changes, product_versions
from shoplens.sources.tables import SCHEMAS

CONTENT = ["name", "description", "price", "category_id", "stock_quantity"]


def serial_replay(products, changes, refs, base):
    """products: id -> row dict; changes: list of dicts. Returns (table, outcomes, versions)."""
    table = {p["id"]: dict(p) for p in products}
    history = {}  # id -> [from_seq, to_seq, sku, content] of each version

    def record(row, seq):
        own, content = history.setdefault(row["id"], []), tuple(row[k] for k in CONTENT)
        if not own or own[-1][3] != content:
            if own:
                own[-1][1] = seq
            own.append([seq, None, row["sku"], content])

    for p in products:
        record(p, None)
    next_id = base
    out = {}
    for c in sorted(changes, key=lambda c: c["seq"]):
        op, seq, pid, sku = c["op"], c["seq"], c["product_id"], c["sku"]
        if op in ("INSERT", "UPSERT"):
            if c["name"] is None or c["price"] is None:
                out[seq] = ("REJECTED", "23502")
                continue
            if len(c["name"]) > 200 or (sku is not None and len(sku) > 50):
                out[seq] = ("REJECTED", "22001")
                continue
            matches = [p for p in table.values() if sku is not None and p["sku"] == sku]
            if matches and op == "INSERT":
                out[seq] = ("REJECTED", "23505")
            elif matches:
                for p in matches:
                    p.update({k: c[k] for k in CONTENT})
                    record(p, seq)
                out[seq] = ("HIT", None)
            else:
                next_id += 1
                row = {k: c[k] for k in CONTENT}
                row.update(id=next_id, sku=sku, created_at=c["changed_at"])
                row["stock_quantity"] = 0 if row["stock_quantity"] is None else row["stock_quantity"]
                table[next_id] = row
                record(row, seq)
                out[seq] = ("HIT", None)
        elif pid is None or pid not in table:
            out[seq] = ("MISS", None)
        elif op == "UPDATE":
            if c["name"] is None or c["price"] is None:
                out[seq] = ("REJECTED", "23502")
            else:
                table[pid].update({k: c[k] for k in CONTENT})
                record(table[pid], seq)
                out[seq] = ("HIT", None)
        else:
            if pid in refs:
                out[seq] = ("REJECTED", "23503")
            else:
                del table[pid]
                history[pid][-1][1] = seq
                out[seq] = ("HIT", None)
    versions = {(i, n): (a, b, sku, *c) for i, own in history.items() for n, (a, b, sku, c) in enumerate(own, 1)}
    return table, out, versions


def _rows(table):
    cols = ["id", "sku", *CONTENT, "created_at"]
    return sorted(tuple(r[c] for c in cols) for r in table.values())


def _check(spark, products, changes, refs):
    base = max((p["id"] for p in products), default=0)
    want_table, want_out, want_versions = serial_replay(products, changes, refs, base)
    pdf = spark.createDataFrame([tuple(p[c] for c in ["id", "sku", *CONTENT, "created_at"]) for p in products],
                                SCHEMAS["products"])
    cols = ["seq", "op", "product_id", "sku", *CONTENT, "changed_at"]
    cdf = spark.createDataFrame([tuple(c[k] for k in cols) for c in changes], SCHEMAS["product_changes"])
    rdf = spark.createDataFrame([(i,) for i in refs] or [(None,)], "id bigint")
    result = apply_changes(pdf, cdf, rdf)
    got_table = sorted(tuple(r) for r in result.table.collect())
    assert got_table == _rows(want_table)
    got_out = {r.seq: (r.outcome, r.sqlstate) for r in result.outcomes.collect()}
    assert got_out == want_out
    assert {tuple(r)[:2]: tuple(r)[2:] for r in product_versions(result).collect()} == want_versions
    return result


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_equals_serial_replay(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    con = duckdb.connect()

    def rows(sql):
        cur = con.execute(sql)
        names = [x[0] for x in cur.description]
        return [dict(zip(names, r)) for r in cur.fetchall()]

    products = rows(f"SELECT * FROM read_parquet('{d}/products.parquet')")
    changes = rows(f"SELECT * FROM read_parquet('{d}/product_changes.parquet')")
    refs = {r["product_id"] for r in rows(
        f"SELECT product_id FROM read_parquet('{d}/order_items.parquet') UNION "
        f"SELECT product_id FROM read_parquet('{d}/reviews.parquet') UNION "
        f"SELECT product_id FROM read_parquet('{d}/sales_transactions.parquet')")}
    _check(spark, products, changes, refs)


def test_hot_sku_with_deletes_of_new_products(spark):
    rng = random.Random(5)
    t0 = dt.datetime(2024, 1, 1)
    products = [
        {"id": i, "sku": f"S{i % 7}" if i % 5 else None, "name": f"p{i}", "description": None,
         "price": Decimal("1.00") * i, "category_id": 1, "stock_quantity": i, "created_at": t0}
        for i in range(1, 21)
    ]
    changes = []
    for seq in range(1, 700):
        op = rng.choice(["INSERT", "UPSERT", "UPSERT", "UPDATE", "DELETE", "DELETE"])
        sku = "HOT" if rng.random() < 0.35 else rng.choice([None, "S1", "S2", "S9", "N1", "N2"])
        pid = rng.randint(1, 60) if op in ("UPDATE", "DELETE") else None
        name = None if rng.random() < 0.05 else ("x" * 201 if rng.random() < 0.02 else f"n{seq}")
        changes.append({"seq": seq, "op": op, "product_id": pid, "sku": sku if op in ("INSERT", "UPSERT") else None,
                        "name": name, "description": f"d{seq}", "price": Decimal(seq) / 100,
                        "category_id": 2, "stock_quantity": rng.choice([None, 3]),
                        "changed_at": t0 + dt.timedelta(minutes=seq)})
    refs = {2, 3, 25, 31}
    result = _check(spark, products, changes, refs)
    assert result.births.count() > 0
    assert result.counts.filter("outcome = 'HIT'").agg(F.sum("changes")).first()[0] > 0


def test_stopped_feed_resumes_to_the_same_table(spark, sf001, scratch):
    from shoplens.plans import catalog as jobs

    whole = jobs.catalog_apply_changes(spark, sf001, out=os.path.join(scratch, "whole"))
    out = os.path.join(scratch, "chunked")
    jobs.catalog_apply_changes(spark, sf001, out=out, chunk_seqs=300, max_chunks=2)
    progress = spark.read.parquet(os.path.join(out, "progress"))
    assert progress.count() == 2
    resumed = jobs.catalog_apply_changes(spark, sf001, out=out, chunk_seqs=300)
    assert spark.read.parquet(os.path.join(out, "progress")).count() > 2
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, whole.collect()))


def test_counts_cover_the_feed_and_do_not_depend_on_chunks(spark, sf001, scratch):
    from shoplens.plans import catalog as jobs

    whole = jobs.catalog_apply_changes_counts(spark, sf001).collect()
    chunked = jobs.catalog_apply_changes_counts(spark, sf001, os.path.join(scratch, "chunked"), chunk_seqs=500).collect()
    assert sorted(map(str, whole)) == sorted(map(str, chunked))
    assert sum(r.changes for r in whole) == spark.read.parquet(f"{sf001}/product_changes.parquet").count()
    assert {r.outcome for r in whole} == {"HIT", "MISS", "REJECT"}


def test_a_stopped_chunk_leaves_no_second_quarantine(spark, sf001, scratch):
    """A chunk that wrote its parts but not its progress is done again; readers see it once."""
    folder = os.path.join(scratch, "feed")
    from shoplens.plans import catalog as jobs

    jobs.catalog_apply_changes(spark, sf001, folder, chunk_seqs=500, max_chunks=2)
    left = os.path.join(folder, "quarantine", "chunk=000003-stopped")
    spark.read.parquet(os.path.join(folder, "quarantine", "*")).write.parquet(left)
    jobs.catalog_apply_changes(spark, sf001, folder, chunk_seqs=500)
    seqs = [r.seq for r in jobs.committed_chunks(spark, folder, "quarantine").collect()]
    assert len(seqs) == len(set(seqs)) > 0
    whole = os.path.join(scratch, "whole")
    jobs.catalog_apply_changes(spark, sf001, whole)
    assert sorted(seqs) == sorted(r.seq for r in jobs.committed_chunks(spark, whole, "quarantine").collect())


def test_references_are_read_once(spark, scratch):
    """The rounds and the results read what the feed needs to know of them, not the referring table."""
    at = dt.datetime(2024, 1, 1)
    products = spark.createDataFrame([(i, f"s{i}", "n", None, Decimal(1), 1, 1, at) for i in (1, 2)], SCHEMAS["products"])
    changes = spark.createDataFrame([(i, "DELETE", i, *[None] * 6, at) for i in (1, 2)], SCHEMAS["product_changes"])
    spark.range(2, 9).write.parquet(f"{scratch}/referring")
    result = apply_changes(products, changes, spark.read.parquet(f"{scratch}/referring"))
    assert [r.id for r in result.table.collect()] == [2]
    assert not any("referring" in f for frame in (result.table, result.outcomes, result.lives) for f in frame.inputFiles())


def _change(seq, op, product_id=None, sku=None, name="n", price=Decimal(1)):
    return {"seq": seq, "op": op, "product_id": product_id, "sku": sku, "name": name, "description": None, "price": price,
            "category_id": None, "stock_quantity": None, "changed_at": dt.datetime(2024, 1, 1)}


@pytest.mark.parametrize("ids", [[], [1, 2, 3]])
def test_changes_without_keys(spark, ids):
    """Changes that name no product miss, products without a sku are always new, and there may be no products at all."""
    products = [{"id": i, "sku": None if i == 2 else f"S{i}", "name": f"p{i}", "description": None, "price": Decimal(i),
                 "category_id": None, "stock_quantity": None, "created_at": dt.datetime(2023, 1, 1)} for i in ids]
    changes = [
        _change(1, "UPDATE"), _change(2, "DELETE"), _change(3, "INSERT"), _change(4, "UPSERT"), _change(5, "DELETE", 2),
        _change(6, "INSERT", sku="S1"), _change(7, "UPDATE", 1, name=None), _change(8, "DELETE", 1), _change(9, "UPSERT", sku="S1"),
        _change(10, "UPSERT", sku="S1", name="again"), _change(11, "INSERT", price=None), _change(12, "UPDATE", 3), _change(13, "DELETE", 3),
    ]
    _check(spark, products, changes, {3})


def test_contents_are_read_once(spark, scratch):
    """The last write of a product is found by its number; names and descriptions are read only to fill the table."""
    at = dt.datetime(2024, 1, 1)
    spark.createDataFrame([(1, "s1", "n", "d", Decimal(1), 1, 1, at)], SCHEMAS["products"]).write.parquet(f"{scratch}/products")
    changes = [tuple(_change(i, op, 1, "s2").values()) for i, op in enumerate(["UPSERT", "UPDATE", "UPSERT"])]
    spark.createDataFrame(changes, SCHEMAS["product_changes"]).write.parquet(f"{scratch}/changes")
    result = apply_changes(*[spark.read.parquet(f"{scratch}/{t}") for t in ("products", "changes")], spark.range(0))
    plan = result.table._jdf.queryExecution().sparkPlan().toString()
    assert len([line for line in plan.splitlines() if "FileScan" in line and "description#" in line]) == 2


def test_a_repeated_product_id_keeps_its_rows(spark):
    """An id that comes twice gives as many rows whether or not the feed changes it."""
    at = dt.datetime(2024, 1, 1)
    products = [(i, f"s{i}", "n", None, Decimal(1), 1, 1, at) for i in (1, 1, 2, 2)]
    changes = [tuple(_change(1, "UPDATE", 2, name="new").values())]
    result = apply_changes(spark.createDataFrame(products, SCHEMAS["products"]),
                           spark.createDataFrame(changes, SCHEMAS["product_changes"]), spark.range(0))
    assert sorted((r.id, r.name) for r in result.table.collect()) == [(1, "n")] * 4 + [(2, "new")] * 4
