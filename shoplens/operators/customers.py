"""One record per customer: users who registered more than once under one email."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.numeric import money
from shoplens.operators.base import durable

INHERITED = ["name", "phone", "city", "customer_tier"]


@dataclass
class MergedCustomers:
    customers: DataFrame
    ids: DataFrame  # old_id, user_id: every user and the record that stays
    orders: DataFrame
    reviews: DataFrame
    accounts: DataFrame

    def frames(self) -> dict[str, DataFrame]:
        return {"customers": self.customers, "ids": self.ids, "orders": self.orders, "reviews": self.reviews,
                "accounts": self.accounts}


def merge_customers(users: DataFrame, orders: DataFrame, reviews: DataFrame, accounts: DataFrame) -> MergedCustomers:
    """Merge users whose emails agree apart from case and surrounding spaces; the lowest id stays.

    A blank or missing email matches nothing. The merged record takes each
    of ``INHERITED`` from the lowest id that has it, and the earliest
    registration. Orders, reviews and accounts move to the record that stays;
    rows of unknown users are left as they are and count nowhere. Merging the
    result again changes nothing.
    """
    email = F.lower(F.trim("email"))
    # Users without an email are groups of their own, so they never meet in one task.
    alone = F.when(F.coalesce(email, F.lit("")) == "", F.col("id"))
    keyed = users.withColumns({"_email": email, "_alone": alone})
    group = ["_email", "_alone"]
    merged = durable(keyed.groupBy(*group).agg(
        F.min("id").alias("user_id"),
        F.count(F.lit(1)).alias("merged_records"),
        *[F.min(F.when(F.col(c).isNotNull(), F.struct("id", c)))[c].alias(c) for c in INHERITED],
        F.min("registration_date").alias("registration_date"),
    ))
    # Both are read for every table that follows.
    moved = durable(keyed.join(
        merged.filter("merged_records > 1").select("_email", "user_id"), "_email"
    ).filter(F.col("_alone").isNull() & (F.col("id") != F.col("user_id"))).select(F.col("id").alias("old_id"), "user_id"))
    ids = users.select(F.col("id").alias("old_id")).join(moved, "old_id", "left").select(
        "old_id", F.coalesce("user_id", "old_id").alias("user_id")
    )

    def rehomed(table: DataFrame) -> DataFrame:
        new = moved.select(F.col("old_id").alias("user_id"), F.col("user_id").alias("_stays"))
        return table.join(new, "user_id", "left").withColumn("user_id", F.coalesce("_stays", "user_id")).select(*table.columns)

    moved_tables = [rehomed(t) for t in (orders, reviews, accounts)]
    customers = merged
    for table, values in zip(moved_tables, (
        {"orders_count": F.count(F.lit(1)), "total_spent": F.sum("total_amount")},
        {"reviews_count": F.count(F.lit(1))},
        {"accounts_count": F.count(F.lit(1))},
    )):
        customers = customers.join(table.groupBy("user_id").agg(*[v.alias(c) for c, v in values.items()]), "user_id", "left")
    counted = {c: F.coalesce(c, F.lit(0)) for c in ("orders_count", "reviews_count", "accounts_count")}
    customers = customers.withColumns({**counted, "total_spent": money(F.coalesce("total_spent", F.lit(0)))}).select(
        "user_id", "merged_records", F.col("_email").alias("email"), *INHERITED, "registration_date",
        "orders_count", "total_spent", "reviews_count", "accounts_count",
    )
    return MergedCustomers(customers, ids, *moved_tables)


MERGE_CUSTOMERS_SQL = """
WITH u AS (SELECT *, lower(trim(email)) AS e FROM shop_users),
k AS (SELECT *, min(id) OVER (PARTITION BY e, CASE WHEN coalesce(e, '') = '' THEN id END) AS uid FROM u),
g AS (SELECT uid AS user_id, count(*) AS merged_records, any_value(e) AS email,
             arg_min(name, id) FILTER (name IS NOT NULL) AS name, arg_min(phone, id) FILTER (phone IS NOT NULL) AS phone,
             arg_min(city, id) FILTER (city IS NOT NULL) AS city,
             arg_min(customer_tier, id) FILTER (customer_tier IS NOT NULL) AS customer_tier,
             min(registration_date) AS registration_date
      FROM k GROUP BY uid),
o AS (SELECT uid, count(*) AS n, sum(total_amount) AS s FROM shop_orders x JOIN k ON k.id = x.user_id GROUP BY uid),
r AS (SELECT uid, count(*) AS n FROM reviews x JOIN k ON k.id = x.user_id GROUP BY uid),
a AS (SELECT uid, count(*) AS n FROM accounts x JOIN k ON k.id = x.user_id GROUP BY uid)
SELECT g.*, coalesce(o.n, 0) AS orders_count, coalesce(o.s, 0) AS total_spent, coalesce(r.n, 0) AS reviews_count,
       coalesce(a.n, 0) AS accounts_count
FROM g LEFT JOIN o ON o.uid = user_id LEFT JOIN r ON r.uid = user_id LEFT JOIN a ON a.uid = user_id
"""
