"""All-or-nothing catalogue inserts."""

import datetime as dt
from decimal import Decimal

import pytest

from shoplens.operators import catalog
from shoplens.operators.catalog import BatchRejected, insert_rows
from shoplens.sources.tables import SCHEMAS


def test_insert_rows_is_all_or_nothing(spark):
    t0 = dt.datetime(2024, 1, 1)
    prods = spark.createDataFrame([(1, "A", "a", None, Decimal("1.00"), 3, 5, t0)], SCHEMAS["products"])
    good = [(1, "INSERT", None, "B", "b", None, Decimal("2.00"), 3, None, t0),
            (2, "INSERT", None, "C", "c", None, Decimal("3.00"), 3, 4, t0)]
    table = insert_rows(prods, spark.createDataFrame(good, SCHEMAS["product_changes"]))
    assert sorted((r.id, r.sku, r.stock_quantity) for r in table.collect()) == [(1, "A", 5), (2, "B", 0), (3, "C", 4)]
    bad = good + [(3, "INSERT", None, "A", "dup", None, Decimal("1.00"), 3, 1, t0)]
    with pytest.raises(BatchRejected) as err:
        insert_rows(prods, spark.createDataFrame(bad, SCHEMAS["product_changes"]))
    assert (err.value.seq, err.value.sqlstate) == (3, "23505")



def test_patches_with_values_that_do_not_fit_are_rejected(spark):
    T0 = dt.datetime(2024, 1, 1)
    products = spark.createDataFrame([(i, f"S{i}", "old", None, Decimal("1.00"), 3, 5, T0) for i in (1, 2)], SCHEMAS["products"])
    patches = [(1, 1, {"name": "new", "price": "cheap"}), (2, 1, {"stock_quantity": "7", "id": "9"}), (3, 2, {"price": None, "description": None}),
               (4, 1, {"colour": "red"}), (5, 9, {"name": "x"})]
    result = catalog.apply_patches(products, spark.createDataFrame(patches, "seq long, record_id long, params map<string, string>"))
    rows = {r.id: (r.name, r.price, r.stock_quantity) for r in result.table.collect()}
    assert rows == {1: ("new", Decimal("1.00"), 7), 2: ("old", Decimal("1.00"), 5)}
    assert {(r.seq, r.sqlstate, r.message) for r in result.rejects.collect()} == {
        (1, "22P02", "value does not fit column price"), (2, "42703", "unknown or key column id"),
        (3, "23502", "value does not fit column price"), (4, "42703", "unknown or key column colour"),
    }
