"""Generated tables: sizes, keys, references and independence from partitioning."""

from pyspark.sql import functions as F

from shoplens.sources.generate import FIXED, PER_UNIT, generate_dataset
from shoplens.sources.tables import SCHEMAS


def test_sizes_schemas_and_keys(spark):
    tables = generate_dataset(spark, 0.002, seed=7)
    for name, df in tables.items():
        want = FIXED.get(name) or round(PER_UNIT[name] * 0.002)
        assert df.count() == want, name
        assert df.schema.simpleString() == spark.createDataFrame([], SCHEMAS[name]).schema.simpleString(), name
        assert df.select(df.columns[0]).distinct().count() == want, name
    orders, users, items, products = (tables[t] for t in ("shop_orders", "shop_users", "order_items", "products"))
    assert orders.join(users, orders.user_id == users.id, "left_anti").count() == 0
    assert items.join(orders, items.order_id == orders.id, "left_anti").count() == 0
    assert items.join(products, items.product_id == products.id, "left_anti").count() == 0
    assert items.filter(F.col("product_id") == 1).count() > 0.05 * items.count()


def test_same_rows_whatever_the_partitioning(spark):
    a = generate_dataset(spark, 0.001, seed=3, partitions=1)
    b = generate_dataset(spark, 0.001, seed=3, partitions=7)
    for name in a:
        assert a[name].exceptAll(b[name]).count() == 0, name
    c = generate_dataset(spark, 0.001, seed=4)
    assert a["shop_orders"].exceptAll(c["shop_orders"]).count() > 0
