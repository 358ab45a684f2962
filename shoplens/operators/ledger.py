"""The money ledger: postings, balances, history, reconciliation and settlement.

``transfers`` is both the transfer log (COMPLETED and FAILED rows are
settled, DEADLOCK_VICTIM attempts were aborted) and the request queue
(PENDING rows still to settle, in ``seq`` order). Jobs that move money return
an outcome per request plus the new ``accounts`` table and a log of the
entries they made; log ids derive from the request, so a recomputed task
writes the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.admission import admit_in_order
from shoplens.operators.base import durable

SETTLED = "COMPLETED"
MONEY = "decimal(18,2)"


def _sorted_tags(*tags: Column) -> Column:
    """Non-NULL tags sorted and joined by ',' (NULL when there are none)."""
    arr = F.array_sort(F.filter(F.array(*tags), lambda x: x.isNotNull()))
    return F.when(F.size(arr) > 0, F.array_join(arr, ","))


def transfer_postings(transfers: DataFrame, status: str = SETTLED) -> DataFrame:
    """Two postings per settled transfer: a negative WITHDRAWAL and a positive DEPOSIT."""
    sides = F.array(
        F.struct(
            F.col("from_account_id").alias("account_id"),
            (-F.col("amount")).cast(MONEY).alias("amount"),
            F.lit("WITHDRAWAL").alias("posting_type"),
        ),
        F.struct(
            F.col("to_account_id").alias("account_id"),
            F.col("amount").cast(MONEY).alias("amount"),
            F.lit("DEPOSIT").alias("posting_type"),
        ),
    )
    return (
        transfers.filter(F.col("status") == status)
        .select(F.col("id").alias("transfer_id"), F.explode(sides).alias("_p"), "created_at")
        .select("transfer_id", "_p.account_id", "_p.amount", "_p.posting_type", "created_at")
    )


def count_postings_at_least(transfers: DataFrame, threshold: str = "1000.00") -> DataFrame:
    """Per account with postings: all its postings and those with signed amount >= threshold."""
    limit = F.lit(threshold).cast(MONEY)
    return transfer_postings(transfers).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count(F.when(F.col("amount") >= limit, 1)).alias("at_least"),
    )


def account_balances(accounts: DataFrame, account_ids: DataFrame) -> DataFrame:
    """Balances for a table of account ids (``account_id``, repeats once).

    ``found`` is true only for an existing account whose ``is_active`` is
    true; a missing or inactive account gets ``found = false`` and no balance.
    """
    keys = account_ids.select("account_id").filter(F.col("account_id").isNotNull()).distinct()
    acc = accounts.select(F.col("id").alias("account_id"), "is_active", "balance")
    joined = keys.join(acc, "account_id", "left")
    found = F.coalesce(F.col("is_active"), F.lit(False))
    return joined.select("account_id", found.alias("found"), F.when(found, F.col("balance")).alias("balance"))


def transaction_history(transfers: DataFrame, limit: int = 100) -> DataFrame:
    """Each account's latest ``limit`` transfers as sender or receiver, newest first.

    A transfer belongs to its sender (OUT) and receiver (IN), once as SELF
    when they are the same account. The per-account cut is a ``row_number``
    filter, which Spark turns into a partial top-k before the shuffle, so an
    account that sends a third of all transfers ships at most ``limit`` rows
    per map task.
    """
    if limit < 0:
        raise ValueError(f"limit must not be negative: {limit}")
    same = F.col("from_account_id") == F.col("to_account_id")
    sides = F.when(same, F.array(F.struct(F.col("from_account_id").alias("a"), F.lit("SELF").alias("d")))).otherwise(
        F.array(
            F.struct(F.col("from_account_id").alias("a"), F.lit("OUT").alias("d")),
            F.struct(F.col("to_account_id").alias("a"), F.lit("IN").alias("d")),
        )
    )
    rows = transfers.select(
        F.col("id").alias("transfer_id"), "amount", "status", "created_at", F.explode(sides).alias("_s")
    ).select(F.col("_s.a").alias("account_id"), "transfer_id", F.col("_s.d").alias("direction"), "amount", "status",
             "created_at")
    w = Window.partitionBy("account_id").orderBy(F.col("created_at").desc(), F.col("transfer_id").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= limit).drop("_rn")


def reconcile_balances(accounts: DataFrame, transfers: DataFrame) -> DataFrame:
    """Accounts whose stored balance disagrees with opening balance plus settled transfers.

    Issues, sorted and joined by ',': MISMATCH (stored minus expected is not
    zero), NEGATIVE_BALANCE, UNKNOWN_ACCOUNT (named by a settled transfer but
    absent from ``accounts``). Only rows with an issue are returned.
    """
    net = transfer_postings(transfers).groupBy("account_id").agg(F.sum("amount").alias("_net"))
    acc = accounts.select(F.col("id").alias("account_id"), "opening_balance", "balance", F.lit(True).alias("_known"))
    joined = acc.join(net, "account_id", "full_outer")
    expected = (F.col("opening_balance") + F.coalesce(F.col("_net"), F.lit(0))).cast("decimal(38,2)")
    diff = (F.col("actual") - F.col("expected")).cast("decimal(38,2)")
    out = joined.select(
        "account_id", expected.alias("expected"), F.col("balance").alias("actual"), "_known"
    ).withColumn("difference", diff)
    issues = _sorted_tags(
        F.when(F.col("difference") != 0, F.lit("MISMATCH")),
        F.when(F.col("actual") < 0, F.lit("NEGATIVE_BALANCE")),
        F.when(F.col("_known").isNull(), F.lit("UNKNOWN_ACCOUNT")),
    )
    return (
        out.withColumn("issues", issues)
        .filter(F.col("issues").isNotNull())
        .select("account_id", "expected", "actual", "difference", "issues")
    )


@dataclass
class SettlementResult:
    outcomes: DataFrame
    accounts: DataFrame
    log: DataFrame

    def frames(self) -> dict[str, DataFrame]:
        return {"outcomes": self.outcomes, "accounts": self.accounts, "log": self.log}


def log_id(kind: str, request: Column) -> Column:
    """A log entry id derived from the entry kind and the request key."""
    return F.abs(F.xxhash64(F.lit(kind), request))


def settle_transfers(accounts: DataFrame, requests: DataFrame) -> SettlementResult:
    """Settle transfer requests (``seq, id, from_account_id, to_account_id, amount, created_at``).

    Every failed check is collected: SENDER_INVALID or RECEIVER_INVALID (no
    such account, or ``is_active`` not true), SAME_ACCOUNT, BAD_AMOUNT (not
    positive). Valid requests are admitted per sender in ``seq`` order
    against its starting balance; money received in the same batch is not
    spendable, so senders are independent and the result equals serial
    execution. Otherwise INSUFFICIENT_FUNDS.
    """
    acc = accounts.select("id", "is_active", "balance")
    snd = acc.select(F.col("id").alias("from_account_id"), F.col("is_active").alias("_s_ok"),
                     F.col("balance").alias("_s_bal"))
    rcv = acc.select(F.col("id").alias("to_account_id"), F.col("is_active").alias("_r_ok"))
    checked = requests.join(snd, "from_account_id", "left").join(rcv, "to_account_id", "left").withColumn(
        "_reasons",
        _sorted_tags(
            F.when(~F.coalesce(F.col("_s_ok"), F.lit(False)), F.lit("SENDER_INVALID")),
            F.when(~F.coalesce(F.col("_r_ok"), F.lit(False)), F.lit("RECEIVER_INVALID")),
            F.when(F.col("from_account_id") == F.col("to_account_id"), F.lit("SAME_ACCOUNT")),
            F.when(F.col("amount") <= 0, F.lit("BAD_AMOUNT")),
        ),
    )
    valid = checked.filter(F.col("_reasons").isNull())
    admitted = admit_in_order(valid, "from_account_id", "seq", "amount", "_s_bal")
    judged = checked.filter(F.col("_reasons").isNotNull()).withColumn("admitted", F.lit(False)).unionByName(
        admitted
    )
    outcomes = judged.select(
        "seq",
        F.col("id").alias("transfer_id"),
        F.when(F.col("admitted"), F.lit("COMPLETED")).otherwise(F.lit("REJECTED")).alias("outcome"),
        F.when(F.col("admitted"), F.lit(None).cast("string"))
        .otherwise(F.coalesce(F.col("_reasons"), F.lit("INSUFFICIENT_FUNDS")))
        .alias("reasons"),
    )
    done = judged.filter(F.col("admitted"))
    moves = done.select(F.col("from_account_id").alias("id"), (-F.col("amount")).alias("d")).unionByName(
        done.select(F.col("to_account_id").alias("id"), F.col("amount").alias("d"))
    )
    new_accounts = apply_deltas(accounts, moves.groupBy("id").agg(F.sum("d").alias("_delta")))
    log = done.select(
        log_id("MONEY_TRANSFER", F.col("id")).alias("log_id"),
        F.col("id").alias("transfer_id"),
        F.lit("MONEY_TRANSFER").alias("operation_type"),
        "from_account_id",
        "to_account_id",
        "amount",
        "created_at",
    )
    return SettlementResult(outcomes, new_accounts, log)


def apply_deltas(accounts: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add summed ``_delta`` per account ``id`` to ``balance``, keeping the type."""
    balance_type = dict(accounts.dtypes)["balance"]
    joined = accounts.join(deltas, "id", "left")
    return joined.select(
        *[
            (F.col("balance") + F.coalesce(F.col("_delta"), F.lit(0))).cast(balance_type).alias("balance")
            if c == "balance"
            else F.col(c)
            for c in accounts.columns
        ]
    )


@dataclass
class CancelResult:
    outcomes: DataFrame
    orders: DataFrame
    products: DataFrame
    accounts: DataFrame
    log: DataFrame

    def frames(self) -> dict[str, DataFrame]:
        return {"outcomes": self.outcomes, "orders": self.orders, "products": self.products,
                "accounts": self.accounts, "log": self.log}


def cancel_orders(
    orders: DataFrame, order_items: DataFrame, products: DataFrame, accounts: DataFrame, requests: DataFrame
) -> CancelResult:
    """Cancel orders named by ``requests`` (``seq, order_id``) in bulk.

    A request is rejected when its order is unknown or already CANCELLED,
    when an earlier request cancelled the same order, or when the order's
    user has no active account. Otherwise the order total (NULL as 0.00) is
    refunded to the user's active account with the lowest id, the stock of
    every product on its lines (each line id once) rises by the quantity (NULL
    stock from 0), and the order becomes CANCELLED.
    """
    first = requests.groupBy("order_id").agg(F.min("seq").alias("_first"))
    ords = orders.select(F.col("id").alias("order_id"), "user_id", "status", "total_amount")
    refund_to = (
        accounts.filter(F.coalesce(F.col("is_active"), F.lit(False)))
        .groupBy("user_id")
        .agg(F.min("id").alias("_acct"))
    )
    judged = (
        requests.join(first, "order_id", "left")
        .join(ords, "order_id", "left")
        .join(refund_to, "user_id", "left")
        .withColumn(
            "_ok",
            (F.col("seq") == F.col("_first"))
            & F.col("user_id").isNotNull()
            & F.coalesce(F.col("status") != "CANCELLED", F.lit(True))
            & F.col("_acct").isNotNull(),
        )
    )
    # Judged once: every table below is derived from these rows.
    outcomes = durable(judged.select(
        "seq",
        "order_id",
        F.when(F.col("_ok"), F.lit("CANCELLED")).otherwise(F.lit("REJECTED")).alias("outcome"),
        F.when(F.col("_ok"), F.col("_acct")).alias("refund_account_id"),
        F.when(F.col("_ok"), F.coalesce(F.col("total_amount"), F.lit(0).cast(MONEY))).cast(MONEY).alias("refund_amount"),
    ))
    cancelled = outcomes.filter(F.col("outcome") == "CANCELLED")
    new_orders = orders.join(cancelled.select(F.col("order_id").alias("id"), F.lit(True).alias("_c")), "id", "left")
    new_orders = new_orders.select(
        *[F.when(F.col("_c"), F.lit("CANCELLED")).otherwise(F.col("status")).alias("status") if c == "status"
          else F.col(c) for c in orders.columns]
    )
    lines = order_items.join(cancelled.select("order_id"), "order_id", "left_semi").dropDuplicates(["order_id", "id"])
    restock = lines.groupBy(F.col("product_id").alias("id")).agg(F.sum("quantity").alias("_back"))
    new_products = products.join(restock, "id", "left").select(
        *[F.when(F.col("_back").isNull(), F.col("stock_quantity"))
          .otherwise(F.coalesce(F.col("stock_quantity"), F.lit(0)) + F.col("_back")).cast("int").alias("stock_quantity")
          if c == "stock_quantity" else F.col(c) for c in products.columns]
    )
    refunds = cancelled.groupBy(F.col("refund_account_id").alias("id")).agg(F.sum("refund_amount").alias("_delta"))
    new_accounts = apply_deltas(accounts, refunds)
    log = cancelled.select(
        log_id("ORDER_REFUND", F.col("order_id")).alias("log_id"),
        "order_id",
        F.lit("ORDER_REFUND").alias("operation_type"),
        F.col("refund_account_id").alias("account_id"),
        F.col("refund_amount").alias("amount"),
    )
    return CancelResult(outcomes, new_orders, new_products, new_accounts, log)


TRANSFER_POSTINGS_SQL = """
SELECT id AS transfer_id, from_account_id AS account_id, -amount AS amount, 'WITHDRAWAL' AS posting_type, created_at
FROM transfers WHERE status = 'COMPLETED'
UNION ALL
SELECT id, to_account_id, amount, 'DEPOSIT', created_at FROM transfers WHERE status = 'COMPLETED'
"""

COUNT_POSTINGS_AT_LEAST_SQL = """
WITH p AS (SELECT from_account_id AS a, -amount AS v FROM transfers WHERE status = 'COMPLETED'
           UNION ALL SELECT to_account_id, amount FROM transfers WHERE status = 'COMPLETED')
SELECT a AS account_id, count(*) AS postings, count(*) FILTER (WHERE v >= 1000.00) AS at_least FROM p GROUP BY a
"""

ACCOUNT_BALANCES_SQL = """
SELECT k.account_id, coalesce(a.is_active, false) AS found,
       CASE WHEN coalesce(a.is_active, false) THEN a.balance END AS balance
FROM (SELECT DISTINCT from_account_id AS account_id FROM transfers WHERE status = 'PENDING') k
LEFT JOIN accounts a ON a.id = k.account_id
"""

TRANSACTION_HISTORY_SQL = """
WITH s AS (SELECT from_account_id AS account_id, id, CASE WHEN from_account_id = to_account_id THEN 'SELF' ELSE 'OUT' END
                  AS direction, amount, status, created_at FROM transfers
           UNION ALL
           SELECT to_account_id, id, 'IN', amount, status, created_at FROM transfers
           WHERE from_account_id <> to_account_id)
SELECT account_id, id AS transfer_id, direction, amount, status, created_at FROM s
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY created_at DESC, id DESC) <= 100
"""

RECONCILE_BALANCES_SQL = """
WITH net AS (SELECT a, sum(v) AS net FROM (
               SELECT from_account_id AS a, -amount AS v FROM transfers WHERE status = 'COMPLETED'
               UNION ALL SELECT to_account_id, amount FROM transfers WHERE status = 'COMPLETED') GROUP BY a),
ids AS (SELECT id FROM accounts UNION SELECT a FROM net),
r AS (SELECT ids.id AS account_id, acc.opening_balance + coalesce(net.net, 0) AS expected, acc.balance AS actual,
             acc.balance - (acc.opening_balance + coalesce(net.net, 0)) AS difference, acc.id IS NULL AS unknown
      FROM ids LEFT JOIN accounts acc ON acc.id = ids.id LEFT JOIN net ON net.a = ids.id),
t AS (SELECT *, concat_ws(',', CASE WHEN difference <> 0 THEN 'MISMATCH' END,
                          CASE WHEN actual < 0 THEN 'NEGATIVE_BALANCE' END,
                          CASE WHEN unknown THEN 'UNKNOWN_ACCOUNT' END) AS issues FROM r)
SELECT account_id, expected, actual, difference, issues FROM t WHERE issues <> ''
"""

SETTLE_TRANSFERS_SQL = """
WITH RECURSIVE req AS (
  SELECT t.seq, t.id, t.from_account_id AS s, t.amount,
         nullif(concat_ws(',',
           CASE WHEN t.amount <= 0 THEN 'BAD_AMOUNT' END,
           CASE WHEN NOT coalesce(b.is_active, false) THEN 'RECEIVER_INVALID' END,
           CASE WHEN t.from_account_id = t.to_account_id THEN 'SAME_ACCOUNT' END,
           CASE WHEN NOT coalesce(a.is_active, false) THEN 'SENDER_INVALID' END), '') AS reasons,
         a.balance AS bal
  FROM transfers t LEFT JOIN accounts a ON a.id = t.from_account_id LEFT JOIN accounts b ON b.id = t.to_account_id
  WHERE t.status = 'PENDING'),
v AS (SELECT *, row_number() OVER (PARTITION BY s ORDER BY seq) AS rn FROM req WHERE reasons IS NULL),
walk AS (
  SELECT s, rn, seq, amount <= bal AS ok, CASE WHEN amount <= bal THEN bal - amount ELSE bal END AS left_
  FROM v WHERE rn = 1
  UNION ALL
  SELECT v.s, v.rn, v.seq, v.amount <= w.left_, CASE WHEN v.amount <= w.left_ THEN w.left_ - v.amount ELSE w.left_ END
  FROM walk w JOIN v ON v.s = w.s AND v.rn = w.rn + 1)
SELECT req.seq, req.id AS transfer_id, CASE WHEN walk.ok THEN 'COMPLETED' ELSE 'REJECTED' END AS outcome,
       CASE WHEN walk.ok THEN NULL ELSE coalesce(req.reasons, 'INSUFFICIENT_FUNDS') END AS reasons
FROM req LEFT JOIN walk ON walk.seq = req.seq
"""
