"""Monthly account statements from the transfer log.

A running balance needs every transfer of an account in order, and one account
may hold a third of all transfers. The running sums therefore split an account
over several tasks (see :mod:`shoplens.operators.admission`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.numeric import money
from shoplens.operators.admission import keyed_running_sum
from shoplens.operators.ledger import SETTLED


def account_statements(accounts: DataFrame, transfers: DataFrame, status: str = SETTLED) -> DataFrame:
    """Opening and closing balance, money in and out and the lowest balance per account and month.

    Only transfers with ``status`` count. A transfer from an account to
    itself counts once: it adds to both sums and leaves the balance alone.
    ``lowest`` is the smallest balance after any transfer of the month, taken
    by ``created_at``, then ``seq``. Accounts have rows for the months in
    which they moved money; unknown accounts have none.
    """
    nothing = F.lit(0).cast("decimal(18,2)")

    def side(account: str, taken, given):
        return F.struct(F.col(account).alias("account_id"), taken.alias("money_in"), given.alias("money_out"))

    amount = F.col("amount")
    own = F.col("from_account_id") == F.col("to_account_id")
    sides = F.when(own, F.array(side("to_account_id", amount, amount))).otherwise(
        F.array(side("from_account_id", nothing, amount), side("to_account_id", amount, nothing))
    )
    moves = transfers.filter(F.col("status") == status).select("created_at", "seq", "id", F.inline(sides)).select(
        "account_id", F.struct("created_at", "seq", "id").alias("_at"), "money_in", "money_out"
    )
    change = F.col("money_in") - F.col("money_out")
    moves = keyed_running_sum(moves, "account_id", "_at", change, "_balance")
    months = moves.groupBy("account_id", F.trunc("_at.created_at", "month").alias("month")).agg(
        F.min_by(F.col("_balance") - change, "_at").alias("_before"),
        money(F.sum("money_in")).alias("money_in"),
        money(F.sum("money_out")).alias("money_out"),
        F.count(F.lit(1)).alias("transfers_count"),
        F.min("_balance").alias("_low"),
    )
    months = months.join(accounts.select(F.col("id").alias("account_id"), "opening_balance"), "account_id").withColumns({
        "opening": money(F.col("opening_balance") + F.col("_before")), "lowest": money(F.col("opening_balance") + F.col("_low")),
    })
    closing = money(F.col("opening") + F.col("money_in") - F.col("money_out"))
    return months.select(
        "account_id", "month", "opening", "money_in", "money_out", "transfers_count", closing.alias("closing"), "lowest"
    )


ACCOUNT_STATEMENTS_SQL = """
WITH t AS (SELECT * FROM transfers WHERE status = 'COMPLETED'),
m AS (SELECT to_account_id AS account_id, created_at, seq, amount AS i,
             CASE WHEN from_account_id = to_account_id THEN amount ELSE 0 END AS o FROM t
      UNION ALL
      SELECT from_account_id, created_at, seq, 0, amount FROM t WHERE from_account_id <> to_account_id),
b AS (SELECT m.*, a.opening_balance + sum(i - o) OVER (PARTITION BY account_id ORDER BY m.created_at, seq
             ROWS UNBOUNDED PRECEDING) AS balance
      FROM m JOIN accounts a ON a.id = m.account_id)
SELECT account_id, date_trunc('month', created_at)::DATE AS month,
       arg_min(balance - i + o, (created_at, seq)) AS opening, sum(i) AS money_in, sum(o) AS money_out,
       count(*) AS transfers_count, arg_max(balance, (created_at, seq)) AS closing, min(balance) AS lowest
FROM b GROUP BY ALL
"""
