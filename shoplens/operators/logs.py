"""Log analytics: incident rates, slow statements and lock waits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import ntz, to_datetime, wall_micros
from shoplens.operators.ordering import running_order


def incident_rate(
    transfers: DataFrame, as_of: str, hours: int = 24, status: str = "DEADLOCK_VICTIM"
) -> DataFrame:
    """One row on the attempts with ``status`` in ``[as_of - hours, as_of)``.

    Count, first and last time, mean gap in seconds (the mean of consecutive
    gaps is ``(last - first) / (count - 1)``, NULL below two), rate per hour,
    health by count (0 EXCELLENT, below 5 GOOD, below 20 WARNING, else
    CRITICAL) and trend by rate (below 0.1 STABLE, below 1 MODERATE, else
    CRITICAL). A single aggregate: no sort and no window.
    """
    if hours <= 0:
        raise ValueError(f"hours must be positive: {hours}")
    end_at = to_datetime(as_of)
    end = ntz(end_at)
    start = ntz(end_at - dt.timedelta(hours=hours))
    hits = transfers.filter((F.col("status") == status) & (F.col("created_at") >= start) & (F.col("created_at") < end))
    agg = hits.agg(
        F.count(F.lit(1)).alias("incidents"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    span = wall_micros("last_at") - wall_micros("first_at")
    rate = F.col("incidents") / F.lit(float(hours))
    return agg.select(
        "incidents",
        "first_at",
        "last_at",
        F.when(F.col("incidents") >= 2, span / 1e6 / (F.col("incidents") - 1)).cast("double").alias("mean_gap_seconds"),
        rate.cast("double").alias("rate_per_hour"),
        F.when(F.col("incidents") == 0, "EXCELLENT").when(F.col("incidents") < 5, "GOOD")
        .when(F.col("incidents") < 20, "WARNING").otherwise("CRITICAL").alias("health"),
        F.when(rate < 0.1, "STABLE").when(rate < 1, "MODERATE").otherwise("CRITICAL").alias("trend"),
    )




# Columns named in WHERE and JOIN ... ON clauses: an identifier (optionally
# qualified) followed by a comparison operator.
WHERE_COLUMN_PATTERN = r"(?i)(?:where|and|or)\s+(?:[a-z_][a-z0-9_]*\.)?([a-z_][a-z0-9_]*)\s*(?:=|<|>|<=|>=|<>|!=|\s+in\s|\s+like\s|\s+between\s)"
JOIN_COLUMN_PATTERN = r"(?i)\bon\s+(?:[a-z_][a-z0-9_]*\.)?([a-z_][a-z0-9_]*)\s*="


def statement_form(query: str) -> Column:
    """The statement in lower case with single spaces, comments dropped and values as ``?``."""
    text = F.regexp_replace(F.lower(query), r"--[^\n]*|/\*[\s\S]*?\*/", " ")
    text = F.regexp_replace(text, r"'(?:[^']|'')*'|\$\d+|\b\d+(?:\.\d+)?\b", "?")
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def slow_queries(log: DataFrame, min_ms: float = 100.0, limit: int | None = 20, exclude: list[str] | None = None
                 ) -> DataFrame:
    """Statements of a query log (``query``, ``duration_ms``) whose mean time exceeds ``min_ms``.

    Runs of one statement count together whatever their case, spaces and
    values (see :func:`statement_form`); empty ones are left out. Per
    statement: an MD5 id, calls, mean, total, min and max time, a
    rank by mean time (slowest first), and the distinct columns it filters
    on (WHERE) and joins on (JOIN ... ON). Statements containing any of the
    ``exclude`` substrings are left out. The grouping combines partial
    aggregates per statement, so one statement making up a third of the log
    costs no more than any other.
    """
    if limit is not None and limit < 0:
        raise ValueError(f"limit must not be negative: {limit}")
    rows = log.select(statement_form("query").alias("query"), "duration_ms").filter("query <> '' and duration_ms is not null")
    for pattern in exclude or []:
        rows = rows.filter(~F.col("query").contains(pattern))
    stats = rows.groupBy("query").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("duration_ms").cast("double").alias("total_ms"),
        F.min("duration_ms").cast("double").alias("min_ms"),
        F.max("duration_ms").cast("double").alias("max_ms"),
    ).withColumn("mean_ms", F.col("total_ms") / F.col("calls"))
    slow = stats.filter(F.col("mean_ms") > F.lit(float(min_ms)))
    order = [F.col("mean_ms").desc(), F.col("query").asc()]
    if limit is not None:
        # A distributed top-k; only `limit` rows reach the ranking window.
        ranked = slow.orderBy(*order).limit(limit).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    else:
        ranked = running_order(slow, order, position="rank")
    return ranked.select(
        F.md5("query").alias("query_id"),
        "query",
        "calls",
        F.round("mean_ms", 3).alias("mean_ms"),
        F.round("total_ms", 3).alias("total_ms"),
        F.round("min_ms", 3).alias("min_ms"),
        F.round("max_ms", 3).alias("max_ms"),
        "rank",
        F.array_sort(F.array_distinct(F.regexp_extract_all("query", F.lit(WHERE_COLUMN_PATTERN), 1))).alias(
            "where_columns"),
        F.array_sort(F.array_distinct(F.regexp_extract_all("query", F.lit(JOIN_COLUMN_PATTERN), 1))).alias(
            "join_columns"),
    )


def blocking_pairs(locks: DataFrame, statement_chars: int = 200) -> DataFrame:
    """Each session waiting on a lock, paired with every other active session on the same resource.

    ``locks`` has one row per session and lock in a snapshot. A resource is
    ``lock_type, relation_name, row_key`` (NULL equal to NULL); sessions that
    are idle or in an unknown state take no part. ``wait_ms`` runs from the
    waiter's ``query_start`` to the snapshot, and ``severity`` grades it: over
    60 s CRITICAL, over 30 s HIGH, over 10 s MEDIUM, else or if unknown LOW.
    ``blockers`` counts the waiter's distinct sessions, and ``is_head`` marks the
    one to look at first: a holder, then the one that has run longest.
    """
    resource = ["snapshot_id", "lock_type", "relation_name", "row_key"]
    active = locks.filter("state <> 'idle'")
    cut = lambda c: F.when(F.length(c) > statement_chars, F.concat(F.substring(c, 1, statement_chars), F.lit("..."))).otherwise(F.col(c))
    # A waiter's own session is one of those on the resource.
    sessions = active.groupBy(*resource).agg((F.count_distinct("session_id") - 1).alias("blockers"))
    sessions = sessions.withColumnsRenamed({c: f"_{c}" for c in resource})
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in resource]
    waiting = active.filter(~F.col("granted")).join(sessions, same).select(
        *resource, "blockers", F.col("id").alias("waiting_id"), F.col("session_id").alias("waiting_session"),
        ((wall_micros("snapshot_at") - wall_micros("query_start")).cast("decimal(20,0)") / 1000).cast("decimal(20,3)").alias("wait_ms"),
        cut("query").alias("waiting_query"),
    )
    others = active.select(
        *[F.col(c).alias(f"_{c}") for c in resource], F.col("id").alias("blocking_id"),
        F.col("session_id").alias("blocking_session"), cut("query").alias("blocking_query"), "granted", "query_start",
    )
    pairs = waiting.join(others, [*same, F.col("waiting_session") != F.col("blocking_session")])
    head = Window.partitionBy("waiting_id").orderBy(F.desc("granted"), F.asc_nulls_last("query_start"), "blocking_id")
    wait = F.col("wait_ms")
    return pairs.select(
        "waiting_id", "blocking_id", "waiting_session", "blocking_session", "wait_ms",
        F.when(wait > 60_000, "CRITICAL").when(wait > 30_000, "HIGH").when(wait > 10_000, "MEDIUM").otherwise("LOW").alias("severity"),
        "waiting_query", "blocking_query",
        "blockers",
        (F.row_number().over(head) == 1).alias("is_head"),
    )


BLOCKING_PAIRS_SQL = """
WITH a AS (SELECT * FROM lock_snapshots WHERE state <> 'idle'),
p AS (SELECT w.id AS waiting_id, b.id AS blocking_id, w.session_id AS waiting_session, b.session_id AS blocking_session,
             CAST(date_diff('microsecond', w.query_start, w.snapshot_at) / 1000.0 AS DECIMAL(20,3)) AS wait_ms,
             CASE WHEN length(w.query) > 200 THEN w.query[1:200] || '...' ELSE w.query END AS waiting_query,
             CASE WHEN length(b.query) > 200 THEN b.query[1:200] || '...' ELSE b.query END AS blocking_query,
             b.granted AS holds, b.query_start AS since
      FROM a w JOIN a b ON w.snapshot_id = b.snapshot_id AND w.session_id <> b.session_id
       AND w.lock_type IS NOT DISTINCT FROM b.lock_type AND w.relation_name IS NOT DISTINCT FROM b.relation_name
       AND w.row_key IS NOT DISTINCT FROM b.row_key
      WHERE NOT w.granted)
SELECT waiting_id, blocking_id, waiting_session, blocking_session, wait_ms,
       CASE WHEN wait_ms > 60000 THEN 'CRITICAL' WHEN wait_ms > 30000 THEN 'HIGH' WHEN wait_ms > 10000 THEN 'MEDIUM'
            ELSE 'LOW' END AS severity,
       waiting_query, blocking_query,
       (SELECT count(DISTINCT q.blocking_session) FROM p q WHERE q.waiting_id = p.waiting_id) AS blockers,
       row_number() OVER (PARTITION BY waiting_id ORDER BY holds DESC, since ASC NULLS LAST, blocking_id) = 1 AS is_head
FROM p
"""

INCIDENT_RATE_SQL = """
WITH d AS (SELECT created_at FROM transfers WHERE status = 'DEADLOCK_VICTIM'
           AND created_at >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 24 HOUR
           AND created_at < TIMESTAMP '2025-01-01 00:00:00'),
a AS (SELECT count(*) AS incidents, min(created_at) AS first_at, max(created_at) AS last_at FROM d)
SELECT incidents, first_at, last_at,
       CASE WHEN incidents >= 2 THEN epoch(last_at - first_at) / (incidents - 1) END AS mean_gap_seconds,
       incidents / 24.0 AS rate_per_hour,
       CASE WHEN incidents = 0 THEN 'EXCELLENT' WHEN incidents < 5 THEN 'GOOD' WHEN incidents < 20 THEN 'WARNING'
            ELSE 'CRITICAL' END AS health,
       CASE WHEN incidents / 24.0 < 0.1 THEN 'STABLE' WHEN incidents / 24.0 < 1 THEN 'MODERATE' ELSE 'CRITICAL' END AS trend
FROM a
"""
