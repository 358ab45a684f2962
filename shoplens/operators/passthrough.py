"""Money that is sent on soon after it arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.numeric import money
from shoplens.operators.admission import keyed_running_sums
from shoplens.operators.ledger import SETTLED


def pass_through_transfers(transfers: DataFrame, hours: int = 24, percent: int = 90) -> DataFrame:
    """Transfers of which the receiver sent on at least ``percent`` within ``hours``.

    Only settled transfers of a positive amount between two accounts count.
    Onward transfers are later than the receipt, by at most ``hours``; one may
    serve several receipts and counts in full for each.

    What an account sends in a span is the difference of two running sums, at
    the end of the span and at its start. So transfers are not paired with each
    other, and the running sums split an account with very many of them.
    """
    valid = transfers.filter(
        (F.col("status") == SETTLED) & (F.col("amount") > 0) & (F.col("from_account_id") != F.col("to_account_id"))
    )
    # At one moment, what is sent comes before where a span starts or ends.
    moment = lambda time, kind: F.struct(time.alias("time"), F.lit(kind).alias("kind"), F.col("id").alias("id"))
    sent, received = F.col("created_at"), F.struct("amount", F.col("created_at").alias("received_at"))
    sends = valid.select(
        F.col("from_account_id").alias("account_id"), moment(sent, 0).alias("_at"), F.lit(None).cast(valid.select(received.alias("r")).schema["r"].dataType).alias("_received"),
        F.col("amount").alias("_amount"), F.lit(1).alias("_one"),
    )
    span = F.array(moment(sent, 1), moment(sent + F.make_dt_interval(hours=F.lit(hours)), 2))
    marks = valid.select(
        F.col("to_account_id").alias("account_id"), F.explode(span).alias("_at"), received.alias("_received"),
        F.lit(0).cast("decimal(18,2)").alias("_amount"), F.lit(0).alias("_one"),
    )
    summed = keyed_running_sums(sends.union(marks), "account_id", "_at", {"_total": F.col("_amount"), "_number": F.col("_one")})
    sign = F.when(F.col("_at.kind") == 2, 1).otherwise(-1)
    spans = summed.filter("_at.kind > 0").groupBy(F.col("_at.id").alias("transfer_id"), "account_id").agg(
        F.first("_received").alias("_received"),
        money(F.sum(sign * F.col("_total"))).alias("sent_on"),
        F.sum(sign * F.col("_number")).alias("onward_transfers"),
        F.min("_number").alias("_before"),
    )
    found = spans.filter(F.col("sent_on") * 100 >= F.col("_received.amount") * percent)
    # The first onward transfer is the next one the account sent.
    numbered = summed.filter("_at.kind = 0").select("account_id", (F.col("_number") - 1).alias("_before"), F.col("_at.time").alias("first_sent_at"))
    return found.join(numbered, ["account_id", "_before"]).select(
        "transfer_id", "account_id", "_received.amount", "_received.received_at", "sent_on", "onward_transfers", "first_sent_at"
    )


PASS_THROUGH_TRANSFERS_SQL = """
WITH t AS (SELECT * FROM transfers WHERE status = 'COMPLETED' AND amount > 0 AND from_account_id <> to_account_id)
SELECT r.id AS transfer_id, r.to_account_id AS account_id, any_value(r.amount) AS amount, any_value(r.created_at) AS received_at,
       sum(s.amount) AS sent_on, count(*) AS onward_transfers, min(s.created_at) AS first_sent_at
FROM t r JOIN t s ON s.from_account_id = r.to_account_id AND s.created_at > r.created_at
                 AND s.created_at <= r.created_at + INTERVAL 24 HOUR
GROUP BY 1, 2 HAVING sum(s.amount) * 10 >= any_value(r.amount) * 9
"""
