"""Cluster sizing settings."""

import pytest

from shoplens.session import cluster_conf


def test_cluster_conf_sizes_partitions_to_the_input():
    conf = cluster_conf(100 << 40, 8000)  # 100 TiB on 8,000 cores
    assert int(conf["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    assert cluster_conf(1 << 30, 64)["spark.sql.shuffle.partitions"] == "192"
    with pytest.raises(ValueError):
        cluster_conf(1, 0)
