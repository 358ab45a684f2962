"""The global-order helpers equal plain windows, ties and shuffled input included."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplens.operators.ordering import ntile_of, percent_rank_of, rank_by_value, running_order


def _shuffled_values(spark, n=60000):
    # Grouped input: rows arrive from a shuffle, in no fixed order; values repeat (ties).
    base = spark.range(n).select(
        (F.col("id") % 7919).alias("k"), (F.abs(F.xxhash64("id")) % 500).alias("v")
    )
    return base.groupBy("k").agg(F.sum("v").alias("value"), F.count(F.lit(1)).alias("n")).withColumn(
        "value", F.col("value") % 3000)


def test_running_order_equals_row_number_and_running_sum(spark):
    df = _shuffled_values(spark)
    order = [F.col("value").desc(), F.col("k").asc()]
    got = running_order(df, order, {"cum": F.col("n")}, partitions=6).select("k", "position", "cum")
    w = Window.orderBy(*order)
    want = df.select("k", F.row_number().over(w).alias("position"),
                     F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_rank_by_value_equals_rank_and_range_sum(spark):
    df = _shuffled_values(spark)
    got = rank_by_value(df, "value", descending=True, sums={"cum": F.col("n")}, partitions=5).select(
        "k", "rank", "cum")
    w = Window.orderBy(F.col("value").desc())
    want = df.select("k", F.rank().over(w).alias("rank"),
                     F.sum("n").over(w.rangeBetween(Window.unboundedPreceding, 0)).alias("cum"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_ntile_and_percent_rank_from_positions(spark):
    df = _shuffled_values(spark, 9000)
    order = [F.col("value").desc(), F.col("k").asc()]
    total = df.count()
    got = running_order(df, order, partitions=4).select(
        "k", ntile_of(F.col("position"), F.lit(total), 4).alias("q"))
    want = df.select("k", F.ntile(4).over(Window.orderBy(*order)).alias("q"))
    assert got.exceptAll(want).count() == 0
    ranked = rank_by_value(df, "value", partitions=4).select(
        "k", percent_rank_of(F.col("rank"), F.lit(total)).alias("pr"))
    want_pr = df.select("k", F.percent_rank().over(Window.orderBy(F.col("value").desc())).alias("pr"))
    joined = ranked.join(want_pr.withColumnRenamed("pr", "pr2"), "k")
    assert joined.filter(F.abs(F.col("pr") - F.col("pr2")) > 1e-12).count() == 0


def test_few_rows_take_few_tasks(spark):
    """The number of ranges follows the rows, whatever the session's shuffle partitions are."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2000")
    try:
        placed = running_order(spark.range(100), [F.col("id").desc()])
        assert placed.rdd.getNumPartitions() <= 8
        assert all(r.position == 100 - r.id for r in placed.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
