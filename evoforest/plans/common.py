"""Shared inputs of the jobs: the saved-model catalog and the valid labeled flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from evoforest.operators.scoring import ModelCatalog
from evoforest.operators.structure import sound_trees
from evoforest.session import read_table
from evoforest.sources.flows import valid_flows


def load_catalog(spark: SparkSession, base_dir: str) -> ModelCatalog:
    """All saved trees, damaged ones included: these route flows as their nodes say."""
    return ModelCatalog(read_table(spark, base_dir, "trees"), read_table(spark, base_dir, "tree_nodes"))


def load_sound_catalog(spark: SparkSession, base_dir: str) -> ModelCatalog:
    """The saved trees without structural problems."""
    return ModelCatalog(*sound_trees(*[read_table(spark, base_dir, name) for name in ("trees", "tree_nodes", "models")]))


def load_examples(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    return valid_flows(read_table(spark, base_dir, "flows"), columns)


# DuckDB restatements shared by the model jobs. They state the rules in SQL, independently
# of the Spark code: valid flows, and a recursive walk of every flow down every tree.
VALID_FLOWS_SQL = """
SELECT flow_id, any_value(features) AS features, any_value(label) AS label,
       any_value(started_at) AS started_at, any_value(dst_port) AS dst_port,
       any_value(dst_addr) AS dst_addr, any_value(src_addr) AS src_addr
FROM flows
WHERE label BETWEEN 0 AND 13 AND len(features) = 20
  AND len(list_filter(features, lambda x: x IS NULL OR NOT isfinite(x))) = 0
GROUP BY flow_id
"""


def _routed(tree_set: str = "SELECT tree_id FROM trees", flows_sql: str = VALID_FLOWS_SQL,
            nodes: str = "tree_nodes", start: str = "''", prefix: str = "") -> str:
    """CTEs ``v`` (flows to score), ``{prefix}walk`` and ``{prefix}pred(flow_id, tree_id,
    prediction)``: each flow walked down each tree of ``tree_set`` from path ``start``."""
    head = f"WITH RECURSIVE v AS ({flows_sql}),\n" if not prefix else ""
    return head + f"""{prefix}ts AS ({tree_set}),
{prefix}walk(flow_id, tree_id, path) AS (
    SELECT v.flow_id, ts.tree_id, {start} FROM v CROSS JOIN {prefix}ts ts
    UNION ALL
    SELECT w.flow_id, w.tree_id,
           w.path || CASE WHEN v.features[n.feature + 1] <= n.threshold THEN 'L' ELSE 'R' END
    FROM {prefix}walk w
    JOIN {nodes} n ON n.tree_id = w.tree_id AND n.path = w.path
    JOIN v ON v.flow_id = w.flow_id
    WHERE n.feature IS NOT NULL
),
{prefix}pred AS (
    SELECT w.flow_id, w.tree_id, n.prediction
    FROM {prefix}walk w JOIN {nodes} n ON n.tree_id = w.tree_id AND n.path = w.path
    WHERE n.feature IS NULL
)"""


# Every valid flow routed through every saved tree: CTEs v and pred.
ROUTED_CTE = _routed()

# Adds pv(model_id, flow_id, label, prediction, started_at, dst_port): the population vote.
POPULATION_VOTE_CTE = _routed("SELECT tree_id FROM trees WHERE member") + """,
tally AS (
    SELECT t.model_id, p.flow_id, p.prediction, count(*) AS c
    FROM pred p JOIN trees t ON t.tree_id = p.tree_id
    GROUP BY ALL
),
pv AS (
    SELECT w.model_id, w.flow_id, v.label, w.prediction, v.started_at, v.dst_port
    FROM (SELECT * FROM tally
          QUALIFY row_number() OVER (PARTITION BY model_id, flow_id
                                     ORDER BY c DESC, prediction) = 1) w
    JOIN v ON v.flow_id = w.flow_id
)"""
