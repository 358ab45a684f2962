"""Session helpers: a local session for tests and tools, and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "shoplens") -> SparkSession:
    """A local session with the settings every job assumes (UTC, AQE, no web UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def cluster_conf(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings that keep tasks near ``target_partition_bytes`` for an input of ``input_bytes``.

    Scans split files into partitions of the target size; shuffles start
    with enough partitions for the input at that size (at least three waves
    of the cluster's cores), and adaptive execution coalesces small ones and
    splits skewed ones. Pass the result to ``SparkSession.builder.config``.
    """
    if input_bytes < 0 or total_cores <= 0:
        raise ValueError("input_bytes must be >= 0 and total_cores > 0")
    shuffle = max(3 * total_cores, -(-input_bytes // target_partition_bytes))
    target = str(target_partition_bytes)
    return {
        "spark.sql.files.maxPartitionBytes": target,
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": target,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
        "spark.sql.session.timeZone": "UTC",
    }


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Jobs that need durable intermediate state (streaming checkpoints, lineage
    cuts) write below it. It must be a location every executor can reach.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "no checkpoint folder: set spark.checkpoint.dir to a folder every executor can reach"
            )
        # Local mode: executors share this machine, so a fresh local folder is shared.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoplens-ckpt-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")
