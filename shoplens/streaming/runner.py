"""Run a streaming aggregation into a keyed table that survives restarts.

A streaming aggregation in update mode emits, per micro-batch, the keys
whose totals changed with their new totals. Each batch is written to its own
folder ``updates/batch_id=N``, overwritten if the batch runs again after a
failure, so a rerun writes the same rows. The current table is the row of
the latest batch for each key. Offsets and aggregation state live in the
checkpoint folder: a restarted query continues after the last committed
batch, so no row is lost or counted twice. :func:`compact` folds the batches
into a snapshot so reads do not grow with the number of batches.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def stream_table(spark: SparkSession, location: str, schema: str, max_files: int | None = None) -> DataFrame:
    """Read a Parquet table (a file or a folder of files) as a stream with its declared schema.

    A file source watches a folder; a table stored as one file is read by
    watching its folder for that file name only.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(location)


def _batch_writer(folder: str, split: Callable[[DataFrame], dict[str, DataFrame]] | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        parts = split(batch) if split else {"updates": batch}
        for name, df in parts.items():
            df.write.mode("overwrite").parquet(f"{folder}/{name}/batch_id={batch_id}")

    return write


def run_updates(
    aggregated: DataFrame,
    folder: str,
    name: str,
    split: Callable[[DataFrame], dict[str, DataFrame]] | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start ``aggregated`` in update mode, writing each batch below ``folder``.

    With ``available_now`` the query reads what is there and stops
    (the caller waits on it); otherwise it runs every ``processing_time``.
    """
    writer = (
        aggregated.writeStream.queryName(name)
        .outputMode("update")
        .foreachBatch(_batch_writer(folder, split))
        .option("checkpointLocation", f"{folder}/_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _latest_snapshot(spark: SparkSession, folder: str, part: str) -> tuple[str, int] | None:
    fs, root = _fs(spark, f"{folder}/{part}_compacted")
    if not fs.exists(root):
        return None
    marks = [st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory()]
    upto = [int(m.split("=", 1)[1]) for m in marks if m.startswith("upto=")]
    if not upto:
        return None
    last = max(upto)
    return f"{folder}/{part}_compacted/upto={last}", last


def current_rows(spark: SparkSession, folder: str, keys: list[str], part: str = "updates", by: str = "batch_id") -> DataFrame:
    """The latest row per key over all written batches (NULL key values are a group), the largest in ``by``.

    Reads the newest compacted snapshot (see :func:`compact`) and only the
    batch folders written after it, which partition pruning on ``batch_id``
    skips without listing their files.
    """
    updates = spark.read.parquet(f"{folder}/{part}")
    snapshot = _latest_snapshot(spark, folder, part)
    if snapshot is not None:
        path, upto = snapshot
        updates = spark.read.parquet(path).unionByName(updates.filter(F.col("batch_id") > upto))
    values = [c for c in updates.columns if c not in keys and c != "batch_id"]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(by)).alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in values])


def compact(spark: SparkSession, folder: str, keys: list[str], part: str = "updates", by: str = "batch_id") -> None:
    """Write the current rows, with the batch each came from, as a snapshot up to the last batch.

    The snapshot is written to a staging folder and renamed into place, so a
    failed compaction leaves the previous snapshot in use. Batch folders stay
    where they are; reads simply stop looking at those before the snapshot.
    """
    updates = spark.read.parquet(f"{folder}/{part}")
    upto = updates.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return
    snapshot = _latest_snapshot(spark, folder, part)
    if snapshot is not None and snapshot[1] >= upto:
        return
    source = updates
    if snapshot is not None:
        source = spark.read.parquet(snapshot[0]).unionByName(updates.filter(F.col("batch_id") > snapshot[1]))
    values = [c for c in source.columns if c not in keys and c != "batch_id"]
    rows = source.groupBy(*keys).agg(F.max_by(F.struct("batch_id", *values), F.col(by)).alias("_r")).select(
        *keys, *[F.col(f"_r.{c}").alias(c) for c in ["batch_id", *values]])
    target = f"{folder}/{part}_compacted/upto={upto}"
    staging = f"{folder}/{part}_compacted/.staging-{uuid.uuid4().hex}"
    rows.write.mode("errorifexists").parquet(staging)
    fs, src = _fs(spark, staging)
    _, dst = _fs(spark, target)
    if not fs.rename(src, dst):
        raise OSError(f"could not move {staging} to {target}")


def write_final_days(current: DataFrame, horizon: dt.datetime | None, target: str, day: str = "day") -> None:
    """Write the days wholly before ``horizon``; a later run corrects a day that changed after all.

    Each run writes a new version of the whole table (see :func:`write_version`). Without a horizon the table
    stays as it is. Read it with :func:`read_version`.
    """
    if horizon is not None:
        write_version(current.filter(F.col(day) < F.lit(horizon.date())), target)


def write_version(rows: DataFrame, target: str) -> None:
    """Write ``rows`` as the next version below ``target``, renamed into place; a failed write leaves the version before."""
    staging, version = f"{target}/.staging-{uuid.uuid4().hex}", f"{target}/version={_last_version(rows.sparkSession, target) + 1}"
    rows.write.mode("errorifexists").parquet(staging)
    fs, src = _fs(rows.sparkSession, staging)
    if not fs.rename(src, _fs(rows.sparkSession, version)[1]):
        raise OSError(f"could not move {staging} to {version}")


def _last_version(spark: SparkSession, target: str) -> int:
    fs, root = _fs(spark, target)
    names = [st.getPath().getName() for st in fs.listStatus(root)] if fs.exists(root) else []
    return max((int(n.removeprefix("version=")) for n in names if n.startswith("version=")), default=0)


def read_version(spark: SparkSession, target: str) -> DataFrame:
    """The newest version of the table below ``target``."""
    return spark.read.parquet(f"{target}/version={_last_version(spark, target)}").drop("version")
