"""Preference pairs for training: one shared prompt, two masked completions.

Each pair of conversations, one chosen and one rejected, shares its first
turns. The longest common prefix is rendered once as the prompt; what
follows on either side is its completion. All of it is built-in functions
over arrays, so no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLES = ("assistant",)  # whose turns are trained on


def render(turn: Column) -> Column:
    """One turn as text, between role marks; what looks like a mark in the turn itself is broken by a backslash."""
    plain = lambda value: F.replace(value, F.lit("<|"), F.lit("<\\|"))
    role, text = plain(F.coalesce(turn["role"], F.lit("unknown"))), plain(F.coalesce(turn["text"], F.lit("")))
    return F.concat(F.lit("<|"), role, F.lit("|>\n"), text, F.lit("<|end|>\n"))


def _completion(turns: Column, shared: Column, roles: tuple[str, ...]) -> Column:
    """The turns after the prefix as (text, trained): only turns of ``roles`` count in the loss."""
    rest = F.slice(turns, shared + 1, F.size(turns))
    return F.transform(
        rest, lambda t: F.struct(render(t).alias("text"), F.coalesce(t["role"].isin(*roles), F.lit(False)).alias("trained"))
    )


def format_preferences(turns: DataFrame, roles: tuple[str, ...] = ROLES) -> DataFrame:
    """Format pairs of conversations for preference training.

    ``turns`` has ``pair_id``, ``chosen`` (true for turns of the chosen
    conversation), ``turn``, ``role`` and ``text``; other columns are
    ignored. Returns per pair: ``pair_id``, ``shared_turns``, ``prompt``,
    and ``chosen`` and ``rejected``, each a list of (text, trained).

    Turns are alike if role and text are (null equals null); a null role is
    rendered as "unknown" and never trained on, a null text as empty. Turns
    of equal number are ordered by role and text, and exact repeats of a turn
    count once. Equal conversations give two empty completions; a missing
    side has none. Rows with a null ``pair_id`` or ``chosen`` are left out.
    """
    turn = F.struct("turn", "role", "text")
    sides = turns.where("pair_id is not null and chosen is not null").groupBy("pair_id").agg(
        F.sort_array(F.collect_set(F.when(F.col("chosen"), turn))).alias("_chosen"),
        F.sort_array(F.collect_set(F.when(~F.col("chosen"), turn))).alias("_rejected"),
    )
    alike = F.zip_with("_chosen", "_rejected", lambda a, b: (
        a.isNotNull() & b.isNotNull() & a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"])
    ))
    # The first place where the sides differ; if there is none, all turns are shared.
    first = F.array_position("_alike", F.lit(False))
    shared = F.when(first > 0, first - 1).otherwise(F.size("_alike")).cast("int")
    sides = sides.withColumn("_alike", alike).withColumn("shared_turns", shared)
    return sides.select(
        "pair_id",
        "shared_turns",
        F.array_join(F.transform(F.slice("_chosen", F.lit(1), F.col("shared_turns")), render), "").alias("prompt"),
        _completion(F.col("_chosen"), F.col("shared_turns"), roles).alias("chosen"),
        _completion(F.col("_rejected"), F.col("shared_turns"), roles).alias("rejected"),
    )
