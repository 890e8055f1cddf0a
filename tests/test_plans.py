"""Plan shape: no cartesian products, no Python in the report plans, and results
that do not depend on the number of shuffle partitions."""

from __future__ import annotations

import pytest

from social_signals.plans import  posts
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def test_session_lists_folders_one_task_per_core(spark):
    from social_signals.session import DEFAULT_CONF, LISTING_PARALLELISM
    assert spark.conf.get(LISTING_PARALLELISM) == str(spark.sparkContext.defaultParallelism)
    key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    assert spark.conf.get(key) == DEFAULT_CONF[key]
