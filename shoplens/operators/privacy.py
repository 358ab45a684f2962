"""Erase the personal data of customers who left; their orders and money stay."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.base import durable

CLEARED = ["first_name", "last_name", "phone", "city"]


@dataclass
class Erasure:
    outcomes: DataFrame
    users: DataFrame
    reviews: DataFrame
    transfers: DataFrame

    def frames(self) -> dict[str, DataFrame]:
        return {"outcomes": self.outcomes, "shop_users": self.users, "reviews": self.reviews, "transfers": self.transfers}


def erase_customers(users: DataFrame, reviews: DataFrame, accounts: DataFrame, transfers: DataFrame, requests: DataFrame) -> Erasure:
    """Erase the users whose ids are in ``requests["id"]``, and all who share an email with them.

    Emails agree apart from case and surrounding spaces; blank ones agree with
    none. Name and email become ``erased-<id>``, the other personal columns,
    the texts of the users' reviews and the descriptions of transfers from or
    to their accounts become NULL. No row goes. Returns the new tables and per
    user what was done; a second run changes no table.
    """
    asked = users.join(requests.select("id").distinct(), "id", "left_semi")
    email = F.lower(F.trim("email"))
    emails = asked.select(email.alias("_email")).filter("_email != ''").distinct()
    shared = users.withColumn("_email", email).join(emails, "_email", "left_semi").select("id")
    erased = durable(asked.select("id").union(shared).distinct().withColumn("_erased", F.lit(True)))

    mark = F.concat(F.lit("erased-"), F.col("id"))
    gone = F.coalesce("_erased", F.lit(False))
    marked = users.join(erased, "id", "left").withColumn("_erased", gone)
    values = {c: F.when(~F.col("_erased"), F.col(c)) for c in CLEARED} | {c: F.when(F.col("_erased"), mark).otherwise(F.col(c)) for c in ("name", "email")}
    marked = marked.withColumns(values)

    def cleared(table: DataFrame, text: str, hit: DataFrame, key: str) -> DataFrame:
        """``table`` with ``text`` NULL in the rows whose ``key`` is in ``hit``."""
        joined = table.join(hit.select(key).distinct().withColumn("_hit", F.lit(True)), key, "left")
        return joined.withColumn(text, F.when(F.col("_hit").isNull(), F.col(text))).select(*table.columns)

    theirs = erased.select(F.col("id").alias("user_id"))
    own_accounts = accounts.join(theirs, "user_id", "left_semi").select(F.col("id").alias("_account"), "user_id")
    sides = transfers.filter("description is not null").select("id", F.explode(F.array("from_account_id", "to_account_id")).alias("_account"))
    # A transfer counts once for each erased user on it.
    told = durable(sides.join(own_accounts, "_account").select("id", "user_id").distinct())
    count = lambda rows, name: rows.groupBy(F.col("user_id").alias("id")).agg(F.count(F.lit(1)).alias(name))
    texts = reviews.filter("review_text is not null").join(theirs, "user_id", "left_semi")
    outcomes = marked.join(count(texts, "reviews_cleared"), "id", "left").join(count(told, "transfers_cleared"), "id", "left").select(
        F.col("id").alias("user_id"), F.col("_erased").alias("erased"), "name", "email", *CLEARED,
        F.coalesce("reviews_cleared", F.lit(0)).alias("reviews_cleared"), F.coalesce("transfers_cleared", F.lit(0)).alias("transfers_cleared"),
    )
    return Erasure(
        outcomes, marked.select(*users.columns), cleared(reviews, "review_text", theirs, "user_id"), cleared(transfers, "description", told, "id")
    )


ERASE_CUSTOMERS_SQL = """
WITH u AS (SELECT *, nullif(lower(trim(email)), '') AS e FROM shop_users),
g AS (SELECT id FROM u WHERE is_active = false OR e IN (SELECT e FROM u WHERE is_active = false AND e IS NOT NULL)),
r AS (SELECT user_id, count(*) AS n FROM reviews WHERE review_text IS NOT NULL GROUP BY 1),
t AS (SELECT a.user_id, count(DISTINCT x.id) AS n FROM transfers x JOIN accounts a ON a.id IN (x.from_account_id, x.to_account_id)
      WHERE x.description IS NOT NULL GROUP BY 1),
m AS (SELECT u.*, id IN (SELECT id FROM g) AS erased FROM u)
SELECT m.id AS user_id, erased, CASE WHEN erased THEN 'erased-' || m.id ELSE name END AS name,
       CASE WHEN erased THEN 'erased-' || m.id ELSE email END AS email,
       CASE WHEN NOT erased THEN first_name END AS first_name, CASE WHEN NOT erased THEN last_name END AS last_name,
       CASE WHEN NOT erased THEN phone END AS phone, CASE WHEN NOT erased THEN city END AS city,
       CASE WHEN erased THEN coalesce(r.n, 0) ELSE 0 END AS reviews_cleared,
       CASE WHEN erased THEN coalesce(t.n, 0) ELSE 0 END AS transfers_cleared
FROM m LEFT JOIN r ON r.user_id = m.id LEFT JOIN t ON t.user_id = m.id
"""
