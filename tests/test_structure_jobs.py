"""Structure jobs against DuckDB restatements, and the rendered report against the metrics."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from evoforest.plans.common import load_catalog, load_sound_catalog


def test_damaged_trees_are_left_out_on_request(spark, small_dir, tmp_path):
    for name in ("trees", "models", "tree_nodes"):
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        if name == "tree_nodes":
            damaged = table.where("path = 'L'").agg(F.min("tree_id")).first()[0]
            table = table.where((F.col("tree_id") != damaged) | (F.col("path") != "L"))
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    everything = set(load_catalog(spark, small_dir).all_tree_ids())
    assert everything - set(load_sound_catalog(spark, str(tmp_path)).all_tree_ids()) == {damaged}
