"""Apply a whole catalogue change feed in ``seq`` order, as serial execution would.

Rules per change, each against the table left by all earlier changes:

* INSERT: rejected for a NULL name or price (23502), an over-long name or
  sku (22001), or a sku some current product has (23505); else inserted.
* UPSERT: rejected on the same row rules; else it overwrites the content of
  every current product with its sku, or inserts when there is none.
* UPDATE (by id): a miss when the product is not there; rejected (23502)
  when name or price would become NULL; else it overwrites the content.
* DELETE (by id): a miss when the product is not there; rejected (23503)
  while another table refers to it; else deleted.

New products get ids after ``max(id)`` in ``seq`` order, stock NULL as 0 and
``changed_at`` as creation time.

The serial order is reproduced without a serial loop. A product's sku never
changes, so a product lives from its insert until the first DELETE of its
id that no reference blocks. An insert happens exactly when no product with
its sku is alive just before it, and the alive count per sku is a running
sum of births and deaths over ``seq``. Births decide ids, ids decide which
product a DELETE names, deaths decide later births: a fixed point computed
in rounds. Every decision depends only on earlier changes, so the rounds
settle on the serial answer, in practice after very few. Running sums split
a hot sku across range partitions, and all other steps are joins and grouped
aggregates, so no sku or product is handled in a single task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.admission import keyed_running_sum
from shoplens.operators.base import durable
from shoplens.operators.catalog import CONTENT_COLUMNS, FOREIGN_KEY, NOT_NULL, PRODUCT_COLUMNS, UNIQUE, row_rule
from shoplens.operators.ordering import running_order

CHANGE_COLUMNS = ["seq", "op", "product_id", "sku", *CONTENT_COLUMNS, "changed_at"]

# Birth of the products that exist before the feed: earlier than any seq.
BEFORE_FEED = -(2**62)


# What each chunk of a feed reports beside its table.
PART_SCHEMAS = {
    "quarantine": "seq bigint, op string, sqlstate string",
    "counts": "op string, outcome string, sqlstate string, changes bigint, first_seq bigint, last_seq bigint",
}


@dataclass
class FeedResult:
    table: DataFrame
    outcomes: DataFrame  # seq, op, product_id, outcome (HIT, MISS, REJECTED), sqlstate
    births: DataFrame  # seq, id of every inserted product
    lives: DataFrame  # id, sku, birth, death (seqs) of every product, deleted ones too
    writes: DataFrame  # id, seq, content of every applied change and of the rows before the feed
    rounds: int

    @property
    def quarantine(self) -> DataFrame:
        """``seq, op, sqlstate`` of every rejected change."""
        return self.outcomes.filter(F.col("outcome") == "REJECTED").select("seq", "op", "sqlstate")

    @property
    def counts(self) -> DataFrame:
        """``op, outcome, sqlstate, changes, first_seq, last_seq``."""
        return self.outcomes.groupBy("op", "outcome", "sqlstate").agg(
            F.count(F.lit(1)).alias("changes"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")
        )

    def frames(self) -> dict[str, DataFrame]:
        return {"table": self.table, "outcomes": self.outcomes, "quarantine": self.quarantine, "counts": self.counts}


def _initial_births(cand: DataFrame, n0: DataFrame) -> DataFrame:
    """``cand`` with ``_n0``, the products that have its sku before the feed, and ``_first``: is it a birth if nothing is deleted?

    It is for the first candidate of a sku nobody has, and without a sku.
    """
    first = cand.filter(F.col("sku").isNotNull()).groupBy("sku").agg(F.min("seq").alias("_earliest"))
    j = cand.join(n0, "sku", "left").join(first, "sku", "left")
    born = F.col("sku").isNull() | (F.col("_n0").isNull() & (F.col("seq") == F.col("_earliest")))
    return j.select("seq", "op", "product_id", "sku", F.coalesce("_n0", F.lit(0)).alias("_n0"), born.alias("_first"))


def _numbered(births: DataFrame, base_id: int) -> DataFrame:
    """``id, sku, birth`` of the products born at ``births``."""
    # Births are a filter over checkpointed rows: cheap to read again.
    numbered = running_order(births.select("seq", "sku"), [F.col("seq").asc()], position="_pos", materialized=True)
    return numbered.select((F.lit(base_id) + F.col("_pos")).cast("bigint").alias("id"), "sku", F.col("seq").alias("birth"))


def _with_content(writes: DataFrame, changes: DataFrame) -> DataFrame:
    """``id, seq`` and content ``_c`` of ``writes`` (``id, seq, _born``); a product is born with stock 0 where none is given."""
    stock = F.when(F.col("_born"), F.coalesce("stock_quantity", F.lit(0))).otherwise(F.col("stock_quantity"))
    content = F.struct(*[stock.alias(c) if c == "stock_quantity" else F.col(c) for c in CONTENT_COLUMNS])
    return writes.join(changes.select("seq", *CONTENT_COLUMNS), "seq").select("id", "seq", content.alias("_c"))


def apply_changes(
    products: DataFrame,
    changes: DataFrame,
    referenced: DataFrame,
    base_id: int | None = None,
    name_max: int = 200,
    sku_max: int = 50,
) -> FeedResult:
    """Apply ``changes`` to ``products`` in ``seq`` order with serial semantics.

    ``referenced`` holds the product ids (column ``id``) other tables refer
    to. ``base_id`` is the id after which new ids are numbered (by default
    ``max(products.id)``).
    """
    ch = changes.select(*CHANGE_COLUMNS)
    if base_id is None:
        base_id = int(products.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0])
    existing = products.select("id", "sku")
    n0 = existing.filter(F.col("sku").isNotNull()).groupBy("sku").agg(F.count(F.lit(1)).alias("_n0"))
    checked = ch.filter(F.col("op").isin("INSERT", "UPSERT")).withColumn("_rule", row_rule(name_max, sku_max))
    cand = checked.filter(F.col("_rule").isNull()).drop("_rule")
    deletes = ch.filter((F.col("op") == "DELETE") & F.col("product_id").isNotNull()).select("seq", "product_id")
    # A reference blocks every DELETE of its product, so only the others end a life.
    refs = referenced.select(F.col("id").alias("product_id")).join(deletes, "product_id", "left_semi")
    effective = deletes.join(refs, "product_id", "left_anti").transform(durable)
    # Whatever is born, the products from before the feed die at their first such DELETE.
    old_deaths = existing.join(effective.groupBy(F.col("product_id").alias("id")).agg(F.min("seq").alias("death")), "id").transform(durable)

    state = _initial_births(cand, n0).withColumn("born", F.col("_first")).transform(durable)
    # A birth depends only on earlier changes, so the first one that still
    # moves comes later in every round, and the rounds end for any feed.
    rounds = 0
    while True:
        rounds += 1
        new = _numbered(state.filter("born"), base_id)
        new_deaths = new.join(effective.withColumnRenamed("product_id", "id"), "id").filter(F.col("seq") > F.col("birth")).groupBy(
            "id", "sku").agg(F.min("seq").alias("death"))
        deaths = old_deaths.unionByName(new_deaths).transform(durable)
        dying = deaths.filter(F.col("sku").isNotNull())
        marked = state.withColumnRenamed("born", "_was").join(
            dying.select("sku", F.lit(True).alias("_dying")).distinct(), "sku", "left").transform(durable)
        # Where no product of a sku dies, its births are those of a feed without deletes.
        settled = marked.filter(F.col("_dying").isNull()).withColumn("born", F.col("_first"))
        timeline = marked.filter("_dying").withColumn("_d", F.when(F.col("_was"), 1).otherwise(0)).unionByName(
            dying.select("sku", F.col("death").alias("seq"), F.lit(-1).alias("_d")), allowMissingColumns=True)
        summed = keyed_running_sum(timeline, "sku", "seq", F.col("_d"), "_rs").filter("_dying")
        decided = summed.withColumn("born", F.col("_n0") + F.col("_rs") - F.col("_d") == 0).select(*settled.columns).transform(durable)
        state = settled.unionByName(decided)
        if state.filter(F.col("born") != F.col("_was")).isEmpty():
            # The births did not change, so the deaths computed from them stand.
            break
        state = state.drop("_was", "_dying")
    universe = existing.withColumn("birth", F.lit(BEFORE_FEED).cast("bigint")).unionByName(new)
    life = universe.join(deaths.select("id", "death").distinct(), "id", "left").transform(durable)

    # Outcomes of every change.
    lived = life.select(F.col("id").alias("product_id"), "birth", "death")
    alive_at = (F.col("birth") < F.col("seq")) & (F.col("death").isNull() | (F.col("seq") < F.col("death")))
    dies = F.coalesce(F.col("seq") == F.col("death"), F.lit(False)) & (F.col("op") == "DELETE")
    refusal = F.when(F.col("op") == "DELETE", FOREIGN_KEY).when(F.col("_incomplete"), NOT_NULL)
    by_id = ch.filter(F.col("op").isin("UPDATE", "DELETE"))
    named = by_id.filter(F.col("product_id").isNotNull()).select(
        "seq", "op", "product_id", (F.col("name").isNull() | F.col("price").isNull()).alias("_incomplete"))
    named = named.join(lived, "product_id", "left").select(
        "seq", "op", "product_id", F.when(dies, "HIT").when(~F.coalesce(alive_at, F.lit(False)), "MISS")
        .when(refusal.isNotNull(), "REJECTED").otherwise("HIT").alias("outcome"), refusal.alias("_refusal"),
    ).withColumn("sqlstate", F.when(F.col("outcome") == "REJECTED", F.col("_refusal"))).drop("_refusal").transform(durable)
    taken = (F.col("op") == "INSERT") & ~F.col("born")
    fit = state.select("seq", "op", "product_id", F.when(taken, "REJECTED").otherwise("HIT").alias("outcome"),
                       F.when(taken, UNIQUE).alias("sqlstate"))
    unfit = checked.filter(F.col("_rule").isNotNull()).select(
        "seq", "op", "product_id", F.lit("REJECTED").alias("outcome"), F.col("_rule").alias("sqlstate"))
    no_key = by_id.filter(F.col("product_id").isNull()).select(
        "seq", "op", "product_id", F.lit("MISS").alias("outcome"), F.lit(None).cast("string").alias("sqlstate"))
    outcomes = fit.unionByName(unfit).unionByName(named).unionByName(no_key)

    # Content of the products alive at the end: the latest write wins. It is found by its seq alone, then looked up.
    alive = life.filter(F.col("death").isNull()).select("id", "sku", "birth")
    births = new.select("id", F.col("birth").alias("seq"))
    updates = named.filter((F.col("op") == "UPDATE") & (F.col("outcome") == "HIT")).select(F.col("product_id").alias("id"), "seq")
    upserts = state.filter(~F.col("born") & (F.col("op") == "UPSERT")).select("seq", "sku")
    last_upserts = alive.join(upserts.groupBy("sku").agg(F.max("seq").alias("seq")), "sku").filter(
        F.col("seq") > F.col("birth")).select("id", "seq")
    later = last_upserts.unionByName(updates).withColumn("_birth", F.lit(None).cast("bigint"))
    latest = births.withColumn("_birth", F.col("seq")).unionByName(later).groupBy("id").agg(
        F.max("seq").alias("seq"), (F.max("seq") == F.max("_birth")).alias("_born"))
    created = births.join(ch.select("seq", F.col("changed_at").alias("_born_at")), "seq").select("id", "_born_at")
    before = products.drop("sku")
    table = alive.join(before, "id", "left").join(_with_content(latest, ch), "id", "left").join(created, "id", "left").select(
        "id", "sku", *[F.when(F.col("_c").isNull(), F.col(c)).otherwise(F.col(f"_c.{c}")).alias(c) for c in CONTENT_COLUMNS],
        F.coalesce("created_at", "_born_at").alias("created_at"),
    ).select(*PRODUCT_COLUMNS)
    # The table needs only the last upsert of a sku; the history needs each, for every product that had the sku then.
    every_upsert = life.join(upserts, "sku").filter(alive_at).select("id", "seq")
    rewrites = every_upsert.unionByName(updates).withColumn("_born", F.lit(False))
    writes = products.select("id", F.lit(BEFORE_FEED).cast("bigint").alias("seq"), F.struct(*CONTENT_COLUMNS).alias("content")).unionByName(
        _with_content(births.withColumn("_born", F.lit(True)).unionByName(rewrites), ch).withColumnRenamed("_c", "content"))
    return FeedResult(table, outcomes, births, life, writes, rounds)


def product_versions(feed: FeedResult) -> DataFrame:
    """Every version of each product: the changes that began and ended it, and its content.

    A version ends with the next applied change that alters the content, or
    with the product's deletion; ``to_seq`` is NULL while it is current, and
    ``from_seq`` for rows from before the feed. Neighbouring writes are found
    by their place in one global order, so a product that a third of the feed
    changes is spread over tasks like any other.
    """
    order = [F.col("id").asc(), F.col("seq").asc()]
    placed = durable(running_order(feed.writes, order))
    last = placed.select("id", (F.col("position") + 1).alias("position"), F.col("content").alias("_last"))
    begun = placed.join(last, ["id", "position"], "left").filter(
        F.col("_last").isNull() | ~F.col("_last").eqNullSafe(F.col("content"))
    )
    versions = durable(running_order(begun.select("id", "seq", "content"), order))
    following = versions.select("id", (F.col("position") - 1).alias("position"), F.col("seq").alias("_next"))
    first = versions.groupBy("id").agg(F.min("position").alias("_first"))
    return versions.join(following, ["id", "position"], "left").join(first, "id").join(feed.lives, "id").select(
        F.col("id").alias("product_id"),
        (F.col("position") - F.col("_first") + 1).cast("bigint").alias("version"),
        F.when(F.col("seq") != BEFORE_FEED, F.col("seq")).alias("from_seq"),
        F.coalesce("_next", "death").alias("to_seq"),
        "sku",
        "content.*",
    )
