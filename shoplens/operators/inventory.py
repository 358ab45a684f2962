"""Stock bookings, basket reservations and order placement in request order.

Single-product bookings are independent per product and use ordered
admission directly. A basket couples products: it commits only if every
line fits, and only a committed basket takes stock. Serial execution is
reproduced exactly in rounds: the baskets are cut into slices of equal size
in request order, and slices replay their own baskets from the stock that
earlier slices leave, as known so far. Only a slice whose starting stock has
changed since its last replay runs again, and when none has, every slice is
exact. Products whose whole demand fits their stock can never refuse a line
and are left out.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.admission import admit_in_order
from shoplens.operators.base import durable
from shoplens.operators.ledger import log_id, apply_deltas
from shoplens.operators.ordering import range_count

AMOUNT = "decimal(38,2)"


@dataclass
class StockResult:
    outcomes: DataFrame
    products: DataFrame
    extra: dict[str, DataFrame]

    def frames(self) -> dict[str, DataFrame]:
        return {"outcomes": self.outcomes, "products": self.products, **self.extra}


def _with_stock(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines with ``_cap``: the product's stock (NULL as 0), NULL for unknown products."""
    stock = products.select(F.col("id").alias("product_id"), F.coalesce("stock_quantity", F.lit(0)).alias("_cap"))
    return lines.join(stock, "product_id", "left")


def _lower_stock(products: DataFrame, taken: DataFrame) -> DataFrame:
    """Subtract ``_take`` per product ``id`` from ``stock_quantity``."""
    joined = products.join(taken, "id", "left")
    return joined.select(
        *[(F.col("stock_quantity") - F.coalesce(F.col("_take"), F.lit(0))).cast("int").alias("stock_quantity")
          if c == "stock_quantity" else F.col(c) for c in products.columns]
    )


def book_stock(products: DataFrame, bookings: DataFrame) -> StockResult:
    """Independent one-product bookings (``item_id, product_id, quantity``) in item order.

    A booking is accepted when its product exists and ``0 < quantity <=``
    the stock left; stock starts at ``stock_quantity`` (NULL as 0). Each
    booking reports the stock left after it (NULL for unknown products).
    """
    req = _with_stock(bookings.select("item_id", "product_id", "quantity"), products)
    after = admit_in_order(req, "product_id", "item_id", "quantity", "_cap",
                           left_column="stock_after").transform(durable)
    outcomes = after.select(
        "item_id", "product_id", F.col("admitted").alias("accepted"), F.col("stock_after").cast("int").alias("stock_after")
    )
    taken = after.filter(F.col("admitted")).groupBy(F.col("product_id").alias("id")).agg(
        F.sum("quantity").alias("_take")
    )
    return StockResult(outcomes, _lower_stock(products, taken), {})


def _slice_replay(request: str, key: str, amount: str):
    """Serial admission of the baskets of each slice, from the stock the slice starts with.

    Rows arrive sorted by (slice, request, key) in Arrow batches that may cut
    a slice or a basket, so the stock left and an unfinished last basket are
    carried into the next batch.
    """

    def decide(pdf: pd.DataFrame, state: dict) -> pd.DataFrame:
        columns = ["_slice", request, key, amount, "_start", "_alone", "_calm"]
        rows = zip(*(pdf[c].tolist() for c in columns))
        fits_out, commit_out = [], []
        for (slice_no, _), basket in groupby(rows, key=itemgetter(0, 1)):
            if slice_no != state["slice"]:
                state["slice"], state["left"] = slice_no, {}
            left, basket = state["left"], list(basket)
            fits = [bool(alone) and a <= left.get(k, start) for _, _, k, a, start, alone, _ in basket]
            ok = all(fits) and bool(basket[0][6])
            if ok:
                for _, _, k, a, start, _, _ in basket:
                    left[k] = left.get(k, start) - a
            fits_out += fits
            commit_out += [ok] * len(fits)
        return pdf.assign(fits=fits_out, _s=commit_out)

    def replay(batches):
        state = {"slice": None, "left": {}}
        carry = None
        for pdf in batches:
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if pdf.empty:
                continue
            last = (pdf["_slice"] == pdf["_slice"].iloc[-1]) & (pdf[request] == pdf[request].iloc[-1])
            carry, ready = pdf[last], pdf[~last]
            if not ready.empty:
                yield decide(ready, state)
        if carry is not None and not carry.empty:
            yield decide(carry, state)

    return replay


def _starting_stock(cells: DataFrame, key: str) -> DataFrame:
    """Add ``_start``: what earlier slices leave of a resource, given what each has taken (``_used``)."""
    before = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("_cap") - F.coalesce(F.sum("_used").over(before), F.lit(0))
    return cells.withColumn("_start", F.greatest(left, F.lit(0)).cast(dict(cells.dtypes)["_cap"]))


def replay_slices(lines: DataFrame, cells: DataFrame, request: str, key: str, amount: str) -> DataFrame:
    """Judge the baskets of each slice of ``lines`` serially from its ``_start`` in ``cells``; adds ``fits`` and ``_s``."""
    fed = lines.join(cells.select(key, "_slice", "_start"), [key, "_slice"])
    schema = ", ".join(f"`{c}` {kind}" for c, kind in fed.dtypes) + ", fits boolean, _s boolean"
    ordered = fed.repartition("_slice").sortWithinPartitions("_slice", request, key)
    return ordered.mapInPandas(_slice_replay(request, key, amount), schema)


def admit_baskets(lines: DataFrame, request: str, key: str, amount: str, capacity: str,
                  slices: int | None = None) -> DataFrame:
    """Serial all-or-nothing admission of baskets, computed in parallel rounds.

    ``lines`` has one row per ``(request, key)``: the ``amount`` asked of
    resource ``key`` and the resource's starting ``capacity`` (NULL for an
    unknown resource). Baskets go in ``request`` order; a line fits when
    ``0 < amount <= capacity`` minus the amounts of earlier committed
    baskets; a basket commits when all its lines fit. Returns the lines with
    ``fits`` and ``committed``.

    Requests are cut into contiguous ranges, the slices, of about equally many
    contended lines: one per 100,000 unless ``slices`` is given. A slice
    replays its baskets serially, in one task that streams its sorted rows. A
    round replays those slices whose starting stock differs from that of their
    last replay, and keeps only what they take of each resource. The first
    slice never runs twice, and slice ``k`` is exact after ``k`` rounds at the
    latest. One last replay of every slice gives the decisions. A hot resource
    is spread over all slices. Resources whose whole demand fits can never
    refuse a line and take no part.
    """
    base = lines.withColumn(
        "_alone", F.coalesce(F.col(capacity).isNotNull() & (F.col(amount) > 0) & (F.col(amount) <= F.col(capacity)),
                             F.lit(False))
    )
    demand = base.filter("_alone").groupBy(key).agg(F.sum(amount).alias("_need"), F.first(capacity).alias("_c"))
    contended = demand.filter(F.col("_need") > F.col("_c")).select(key, F.lit(True).alias("_hot"))
    marked = base.join(contended, key, "left").withColumn("_hot", F.coalesce("_hot", F.lit(False))).transform(durable)
    calm = marked.filter(~F.col("_hot")).withColumn("fits", F.col("_alone"))
    calm_ok = calm.groupBy(request).agg(F.bool_and("fits").alias("_calm"))
    hot = marked.filter("_hot").join(calm_ok, request, "left").withColumn("_calm", F.coalesce("_calm", F.lit(True)))
    slices = range_count(marked.filter("_hot"), slices)
    # Read back from the checkpoint, so that every round sees the same slices.
    hot = hot.repartitionByRange(slices, request).withColumn("_slice", F.spark_partition_id()).transform(durable)
    # First guess: every line that fits alone is taken, as far as the stock goes.
    possible = F.when(F.col("_alone") & F.col("_calm"), F.col(amount)).otherwise(F.lit(0))
    cells = hot.groupBy(key, "_slice").agg(
        F.first(capacity).alias("_cap"), F.sum(possible).alias("_used"), F.first(F.lit(None).cast(dict(hot.dtypes)[capacity])).alias("_seen")
    )
    while True:
        cells = _starting_stock(cells, key).transform(durable)
        # What the last slice takes concerns no other.
        stale = cells.filter(~F.col("_start").eqNullSafe(F.col("_seen")) & (F.col("_slice") < slices - 1))
        stale = stale.select("_slice", F.lit(True).alias("_again")).distinct()
        if stale.isEmpty():
            break
        # One row per slice at most.
        replayed = replay_slices(hot.join(F.broadcast(stale), "_slice"), cells, request, key, amount)
        taken = replayed.filter("_s").groupBy(key, "_slice").agg(F.sum(amount).alias("_taken"))
        cells = cells.join(F.broadcast(stale), "_slice", "left").join(taken, [key, "_slice"], "left").select(
            key, "_slice", "_cap",
            F.when(F.col("_again"), F.coalesce("_taken", F.lit(0))).otherwise(F.col("_used")).alias("_used"),
            F.when(F.col("_again"), F.col("_start")).otherwise(F.col("_seen")).alias("_seen"),
        )
    judged = replay_slices(hot, cells, request, key, amount).transform(durable)
    cols = list(lines.columns)
    statuses = marked.select(request).distinct().join(calm_ok, request, "left").join(
        judged.select(request, "_s").distinct(), request, "left"
    ).select(request, F.coalesce("_s", "_calm", F.lit(True)).alias("committed"))
    out = calm.select(*cols, "fits").unionByName(judged.select(*cols, "fits"))
    return out.join(statuses, request)


def reserve_inventory(products: DataFrame, lines: DataFrame) -> StockResult:
    """Reserve stock for baskets (``request_id, product_id, quantity`` lines) in request order.

    Quantities of one product in one basket are summed. All lines fit:
    SUCCESS and stock falls; some fit: PARTIAL; none: FAILED. Only SUCCESS
    changes stock and writes an inventory lock (RESERVATION) per line.
    """
    basket = lines.groupBy("request_id", "product_id").agg(F.sum("quantity").alias("quantity"))
    judged = admit_baskets(_with_stock(basket, products), "request_id", "product_id", "quantity", "_cap")
    per = judged.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("lines_total"),
        F.count(F.when(F.col("fits"), 1)).alias("lines_fitting"),
        F.bool_and("committed").alias("committed"),
    )
    outcomes = per.select(
        "request_id",
        F.when(F.col("committed"), "SUCCESS").when(F.col("lines_fitting") > 0, "PARTIAL").otherwise("FAILED")
        .alias("status"),
        "lines_total",
        "lines_fitting",
        "committed",
    )
    done = judged.filter(F.col("committed"))
    taken = done.groupBy(F.col("product_id").alias("id")).agg(F.sum("quantity").alias("_take"))
    locks = done.select(
        log_id("RESERVATION", F.concat_ws(":", F.col("request_id"), F.col("product_id"))).alias("lock_id"),
        "request_id",
        "product_id",
        "quantity",
        F.lit("RESERVATION").alias("lock_type"),
    )
    return StockResult(outcomes, _lower_stock(products, taken), {"inventory_locks": locks})


def _resource(kind: str, ident: Column) -> Column:
    return F.concat(F.lit(kind + ":"), ident.cast("string"))


def place_orders(products: DataFrame, accounts: DataFrame, requests: DataFrame, lines: DataFrame) -> StockResult:
    """Admit order requests all or nothing against product stock and account funds.

    ``requests`` has ``request_id, user_id, account_id, created_at``;
    ``lines`` has ``request_id, product_id, quantity``. Checks in turn: the
    order has lines (NO_ITEMS) and an account (NO_ACCOUNT), which is the
    user's own (FOREIGN_ACCOUNT); every product exists (UNKNOWN_PRODUCT); the
    account is active (ACCOUNT_INACTIVE); then,
    in request order, every line fits the stock left (OUT_OF_STOCK) and the
    funds left cover the catalogue price times quantity (INSUFFICIENT_FUNDS).
    Stock and funds are one basket: a request takes both or neither; a line
    fits when ``0 < quantity <=`` the stock left, and the funds when
    ``0 < total <=`` the balance left. A confirmed order gets the request id
    as order id.
    """
    basket = lines.groupBy("request_id", "product_id").agg(F.sum("quantity").alias("quantity"))
    priced = basket.join(
        products.select(F.col("id").alias("product_id"), "price", F.coalesce("stock_quantity", F.lit(0)).alias("_stock")),
        "product_id",
        "left",
    )
    per_req = priced.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count(F.when(F.col("price").isNull(), 1)).alias("_unknown"),
        F.sum(F.col("price") * F.col("quantity")).cast(AMOUNT).alias("_total"),
    )
    acc = accounts.select(F.col("id").alias("account_id"), F.col("is_active").alias("_active"),
                          F.col("balance").alias("_bal"), F.col("user_id").alias("_owner"))
    req = requests.join(per_req, "request_id", "left").join(acc, "account_id", "left")
    pre = (
        F.when(F.coalesce(F.col("_lines"), F.lit(0)) == 0, "NO_ITEMS")
        .when(F.col("account_id").isNull() | F.col("_bal").isNull(), "NO_ACCOUNT")
        .when(~F.col("_owner").eqNullSafe(F.col("user_id")), "FOREIGN_ACCOUNT")
        .when(F.col("_unknown") > 0, "UNKNOWN_PRODUCT")
        .when(~F.coalesce(F.col("_active"), F.lit(False)), "ACCOUNT_INACTIVE")
    )
    req = req.withColumn("_pre", pre)
    eligible = req.filter(F.col("_pre").isNull())
    stock_lines = priced.join(eligible.select("request_id"), "request_id", "left_semi").select(
        "request_id", _resource("P", F.col("product_id")).alias("_key"), F.col("quantity").cast(AMOUNT).alias("_amt"),
        F.col("_stock").cast(AMOUNT).alias("_capacity"), F.lit("OUT_OF_STOCK").alias("_why"),
    )
    fund_lines = eligible.select(
        "request_id", _resource("A", F.col("account_id")).alias("_key"), F.col("_total").alias("_amt"),
        F.col("_bal").cast(AMOUNT).alias("_capacity"), F.lit("INSUFFICIENT_FUNDS").alias("_why"),
    )
    judged = admit_baskets(stock_lines.unionByName(fund_lines), "request_id", "_key", "_amt", "_capacity")
    why = judged.groupBy("request_id").agg(
        F.bool_and("committed").alias("_ok"),
        F.when(F.count(F.when(~F.col("fits") & (F.col("_why") == "OUT_OF_STOCK"), 1)) > 0, F.lit("OUT_OF_STOCK"))
        .when(F.count(F.when(~F.col("fits"), 1)) > 0, F.lit("INSUFFICIENT_FUNDS"))
        .alias("_fail"),
    )
    outcomes = req.join(why, "request_id", "left").select(
        "request_id",
        F.when(F.col("_ok"), "CONFIRMED").otherwise("REJECTED").alias("outcome"),
        F.when(F.col("_ok"), F.lit(None).cast("string")).otherwise(F.coalesce("_pre", "_fail")).alias("reason"),
        F.when(F.col("_ok"), F.col("_total")).alias("total_amount"),
    )
    ok = outcomes.filter(F.col("outcome") == "CONFIRMED").select("request_id", "total_amount")
    ok_req = requests.join(ok, "request_id")
    new_orders = ok_req.select(
        F.col("request_id").alias("id"), "user_id", F.col("total_amount").cast("decimal(18,2)").alias("total_amount"),
        F.lit("CONFIRMED").alias("status"), F.to_date("created_at").alias("order_date"), "created_at",
    )
    new_lines = priced.join(ok.select("request_id"), "request_id", "left_semi").select(
        F.col("request_id").alias("order_id"), "product_id", "quantity", "price"
    )
    taken = new_lines.groupBy(F.col("product_id").alias("id")).agg(F.sum("quantity").alias("_take"))
    paid = ok_req.groupBy(F.col("account_id").alias("id")).agg((-F.sum("total_amount")).alias("_delta"))
    log = ok_req.select(
        log_id("ORDER_PAYMENT", F.col("request_id")).alias("log_id"),
        F.col("request_id").alias("order_id"),
        F.lit("ORDER_PAYMENT").alias("operation_type"),
        "account_id",
        F.col("total_amount").alias("amount"),
    )
    extra = {"orders": new_orders, "order_items": new_lines, "accounts": apply_deltas(accounts, paid), "log": log}
    return StockResult(outcomes, _lower_stock(products, taken), extra)
