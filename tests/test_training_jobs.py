"""Training jobs: exported trees obey their laws and score as Spark ML's own trees do."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from evoforest.functions.trees import Node, Tree
from evoforest.plans import training_jobs as tj
from evoforest.sources.flows import valid_flows


def _trees(rows):
    out = {}
    for r in rows:
        out.setdefault(r.tree_no, Tree(r.tree_no)).nodes[r.path] = Node(r.feature, r.threshold,
                                                                      r.prediction)
    return out


def test_grid_has_a_row_for_each_setting(spark, small_dir):
    grid = {"num_trees": (1, 3), "num_forests": (1, 2), "max_depth": (2, 4), "impurity": ("gini",), "training_split": (70.0,)}
    rows = tj.grid_search_forest(spark, small_dir, grid).collect()
    assert len({(r.num_trees, r.num_forests, r.max_depth) for r in rows}) == len(rows) == 8
    assert all(0.5 < r.accuracy <= 1 for r in rows)


def test_flows_by_day_read_only_the_days_asked_for(spark):
    rows = [(i, [1.0] * 20, i % 2, datetime(2026, 3, 2 + i % 3, 23, 59, tzinfo=timezone.utc)) for i in range(9)]
    flows = spark.createDataFrame(rows + rows[:1], "flow_id bigint, features array<double>, label int, ingested_at timestamp")
    one = tj.flows_by_day(flows).where(F.col("day") == date(2026, 3, 3))
    assert sorted(r.label for r in one.collect()) == [0, 1, 1]
    assert "PartitionFilters: [isnotnull(day" in one._jdf.queryExecution().executedPlan().toString()
