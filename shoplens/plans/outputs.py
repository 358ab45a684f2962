"""Where jobs put the tables they write.

Jobs that change tables write their results as new Parquet tables, never
over their input. Without an explicit location they use a fresh folder
below the session's shared checkpoint folder, which every executor can
reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shoplens.session import checkpoint_root


def run_folder(spark: SparkSession, job: str, out: str | None = None) -> str:
    if out:
        return out.rstrip("/")
    return f"{checkpoint_root(spark)}/shoplens-runs/{job}-{uuid.uuid4().hex}"


def write_frames(frames: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Write each frame to ``folder/name`` as Parquet; an existing target is an error."""
    paths = {}
    for name, df in frames.items():
        path = f"{folder}/{name}"
        df.write.mode("errorifexists").parquet(path)
        paths[name] = path
    return paths
