"""Damaged trees route flows as their nodes say: only a null feature makes a leaf."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from evoforest.operators import scoring
from evoforest.plans.common import load_catalog, load_examples


@pytest.fixture(scope="module")
def damaged_dir(spark, small_dir, tmp_path_factory) -> str:
    """The small tables, with a threshold or a feature missing in some nodes; damage made for the test."""
    target = tmp_path_factory.mktemp("damaged")
    for name in ("flows", "trees", "models", "tree_nodes", "crossover_pairs"):
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        if name == "tree_nodes":
            lot = F.pmod(F.xxhash64("tree_id", "path"), F.lit(40))
            table = (table.withColumn("threshold", F.when(lot != 1, F.col("threshold")))
                     .withColumn("feature", F.when(lot != 2, F.col("feature"))))
        table.write.parquet(f"{target}/{name}.parquet")
    return str(target)


def test_expressions_route_damaged_trees_alike(spark, damaged_dir):
    examples, catalog = load_examples(spark, damaged_dir), load_catalog(spark, damaged_dir)
    small = [e for e in catalog.populations() if len(e.tree_ids) <= 10]
    votes = [{(r["model_id"], r["flow_id"], r["prediction"]) for r in df.collect()} for df in (
        scoring.ensemble_votes(examples, catalog, small, ["model_id"]), scoring.expression_votes(examples, catalog, small))]
    assert votes[0] == votes[1]
