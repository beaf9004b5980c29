"""Evolved populations as complete trees: what a triple promises, the rebuilt tree delivers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from evoforest.operators import scoring
from evoforest.plans import evolution_jobs as ej
from evoforest.plans.common import load_examples


def test_rebuilt_trees_have_their_promised_counts_and_votes(spark, small_dir, tmp_path):
    target = str(tmp_path / "run")
    votes = ej.score_evolved_model(spark, small_dir, out_dir=target)
    nodes = spark.read.parquet(target + "/model/nodes")
    inner = nodes.where("feature IS NOT NULL").select("model_id", "member", F.explode(F.array(
        F.concat("path", F.lit("L")), F.concat("path", F.lit("R")))).alias("path"))
    assert inner.join(nodes, ["model_id", "member", "path"], "left_anti").count() == 0
    assert nodes.count() == nodes.select("model_id", "member", "path").distinct().count()
    # Every rebuilt tree, scored on its own.
    catalog, examples = ej.load_evolved_model(spark, target + "/model"), load_examples(spark, small_dir)
    scored = scoring.tree_fitness(examples, catalog).groupBy("model_id").agg(F.array_sort(F.collect_list("correct")).alias("c"))
    promised = (nodes.where("path = ''").groupBy("model_id").agg(F.array_sort(F.collect_list("correct")).alias("c")))
    assert sorted(map(tuple, scored.collect())) == sorted(map(tuple, promised.collect()))
    # The loaded population votes as the evolution reported for its last generation.
    right = {r["model_id"]: r["n"] for r in votes.join(examples, "flow_id").where("prediction = label")
             .groupBy("model_id").agg(F.count("*").alias("n")).collect()}
    report = ej.evolve_population(spark, small_dir).collect()
    last = {r["model_id"]: r["vote_correct"] for r in sorted(report, key=lambda r: r["generation"])}
    assert right == last
    with pytest.raises(FileExistsError):
        ej.score_evolved_model(spark, small_dir, out_dir=target)
