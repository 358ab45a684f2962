"""What each promotion code sold, and whether the customers it won came back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.numeric import money, ratio_half_up


def promotion_results(orders: DataFrame, return_days: int = 90) -> DataFrame:
    """Sales, cost and new customers per promotion code, cancelled orders left out.

    Codes and statuses are compared in upper case without surrounding spaces;
    blank codes are none. A user is a new customer of the code on their very
    first order (by time, then id), and returned if another order follows
    within ``return_days``. Only the first two orders of a user are looked at,
    which Spark limits before it moves them, so a user with very many orders
    costs no more than any other.
    """
    status, code = F.upper(F.trim("status")), F.upper(F.trim("promo_code"))
    valid = orders.filter(F.coalesce(status != "CANCELLED", F.lit(True))).withColumn("promo_code", F.when(code != "", code))
    nothing = F.lit(0)
    per_code = valid.filter("promo_code is not null").groupBy("promo_code").agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.count_distinct("user_id").alias("customers_count"),
        money(F.coalesce(F.sum("total_amount"), nothing)).alias("revenue"),
        money(F.coalesce(F.sum("discount_applied"), nothing)).alias("discount"),
    )
    place = F.row_number().over(Window.partitionBy("user_id").orderBy("created_at", "id"))
    first_two = valid.select("user_id", "promo_code", "created_at", "id").withColumn("_place", place).filter("_place <= 2")
    users = first_two.groupBy("user_id").agg(
        F.max(F.when(F.col("_place") == 1, F.col("promo_code"))).alias("promo_code"),
        F.min("created_at").alias("_first"),
        F.max(F.when(F.col("_place") == 2, F.col("created_at"))).alias("_second"),
    )
    in_time = F.col("_second") <= F.col("_first") + F.make_dt_interval(F.lit(return_days))
    won = users.filter("promo_code is not null").groupBy("promo_code").agg(
        F.count(F.lit(1)).alias("new_customers"), F.count_if(in_time).alias("returned_customers")
    )
    return per_code.join(won, "promo_code", "left").select(
        *per_code.columns,
        F.coalesce("new_customers", nothing).alias("new_customers"),
        F.coalesce("returned_customers", nothing).alias("returned_customers"),
        ratio_half_up(F.col("returned_customers"), F.col("new_customers"), 2, factor=100).cast("decimal(5,2)").alias("returned_percent"),
    )


PROMOTION_RESULTS_SQL = """
WITH v AS (SELECT *, nullif(upper(trim(promo_code)), '') AS code FROM shop_orders
           WHERE coalesce(upper(trim(status)), '') <> 'CANCELLED'),
f AS (SELECT user_id, arg_min({'code': code, 'id': id, 'at': created_at}, (created_at, id)) AS o FROM v GROUP BY user_id),
n AS (SELECT f.o.code AS code, count(*) AS new_customers,
             count(*) FILTER (EXISTS (SELECT 1 FROM v WHERE v.user_id = f.user_id AND v.id <> f.o.id
                                      AND v.created_at <= f.o.at + INTERVAL 90 DAY)) AS returned
      FROM f GROUP BY 1)
SELECT v.code AS promo_code, count(*) AS orders_count, count(DISTINCT user_id) AS customers_count,
       coalesce(sum(total_amount), 0) AS revenue, coalesce(sum(discount_applied), 0) AS discount,
       coalesce(any_value(n.new_customers), 0) AS new_customers, coalesce(any_value(n.returned), 0) AS returned_customers,
       round(CAST(any_value(n.returned) * 100 AS DECIMAL(38,8)) / any_value(n.new_customers), 2) AS returned_percent
FROM v LEFT JOIN n ON n.code = v.code WHERE v.code IS NOT NULL GROUP BY v.code
"""
