"""Streaming jobs equal their batch results, across micro-batches and restarts."""

import os
import shutil
import time

from pyspark.sql import functions as F

from shoplens.plans import streams
from shoplens.streaming import aggregates
from shoplens.streaming import catalog as catalog_stream
from shoplens.streaming.runner import read_version
from tests.compare import assert_same


def _split(spark, folder, table, parts, scratch, order=None):
    """Write ``table`` as ``parts`` files; return their paths in write order."""
    df = spark.read.parquet(os.path.join(folder, f"{table}.parquet"))
    if order is not None:
        df = df.repartitionByRange(parts, order).sortWithinPartitions(order)
    else:
        df = df.repartition(parts)
    staging = os.path.join(scratch, f"{table}-parts")
    df.write.parquet(staging)
    files = sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))
    return [os.path.join(staging, f) for f in files]


def _arrive(files, source, start):
    """Copy files into the watched folder; the source takes them in modification-time order."""
    for i, f in enumerate(files):
        dest = shutil.copy(f, source)
        os.utime(dest, (start + i, start + i))


def _resume(spark, job, folder, table, scratch, parts=6, order=None):
    files = _split(spark, folder, table, parts, scratch, order)
    source = os.path.join(scratch, "source")
    out = os.path.join(scratch, "out")
    os.makedirs(source)
    start = int(time.time()) - 3600
    _arrive(files[: parts // 2], source, start)
    first = job(spark, folder, out=out, source=source, max_files=1)
    assert first.count() > 0
    _arrive(files[parts // 2:], source, start + parts)
    return job(spark, folder, out=out, source=source, max_files=1)


def test_order_revenue_resumes_without_loss_or_double_count(spark, sf001, scratch):
    # Files arrive newest rows first, so most rows come months late; each still counts once.
    got = _resume(spark, streams.order_revenue_stream, sf001, "shop_orders", scratch, order=F.col("created_at").desc())
    assert_same(got, sf001, aggregates.ORDER_REVENUE_STREAM_SQL)
    snapshots = sorted(os.listdir(os.path.join(scratch, "out", "updates_compacted")))
    marks = sorted(int(s.split("=")[1]) for s in snapshots if s.startswith("upto="))
    assert len(marks) == 2 and marks[0] == 2 and marks[1] > 2


def test_transfer_attempts_resume(spark, sf001, scratch):
    # Newest rows first: later files hold attempts of months ago, which count all the same.
    got = _resume(spark, streams.transfer_incident_stream, sf001, "transfers", scratch, order=F.col("created_at").desc())
    assert_same(got, sf001, aggregates.TRANSFER_INCIDENT_STREAM_SQL)


def test_catalog_stream_ignores_older_changes_arriving_later(spark, sf001, scratch):
    got = _resume(spark, streams.catalog_change_stream, sf001, "product_changes", scratch,
                  order=F.col("seq").desc())
    assert_same(got, sf001, catalog_stream.CATALOG_CHANGE_STREAM_SQL)
    quarantine = spark.read.parquet(os.path.join(scratch, "out", "quarantine"))
    assert quarantine.filter(F.col("sqlstate").isNull()).count() == 0


def test_finalized_days_survive_a_restart_without_new_rows(spark, sf001, scratch):
    out = os.path.join(scratch, "rev")
    current = streams.order_revenue_stream(spark, sf001, out=out)
    final = read_version(spark, os.path.join(out, "final")).collect()
    last_day = current.agg(F.max("day")).first()[0]
    assert 0 < len(final) < current.count()
    assert max(r.day for r in final) < last_day
    assert set(final) <= set(current.collect())
    streams.order_revenue_stream(spark, sf001, out=out)
    assert set(read_version(spark, os.path.join(out, "final")).collect()) == set(final)
