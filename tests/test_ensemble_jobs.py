"""Experiments, their recorded stages, and the estimator and model behind them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from evoforest.plans import ensemble_jobs as jobs
from evoforest.sources.flows import valid_flows


@pytest.fixture(scope="module")
def flows(spark, small_dir):
    return valid_flows(spark.read.parquet(f"{small_dir}/flows.parquet")).checkpoint()


@pytest.fixture(scope="module")
def small_run(spark, small_dir) -> int:
    valid = jobs.rn.validate_run_args(spark.read.parquet(f"{small_dir}/runs.parquet")).where("valid").collect()
    return min(valid, key=lambda r: (r["num_forests"] < 2, r["generations"] < 2, r["num_trees"] * r["num_forests"] + r["generations"], r["run_id"]))["run_id"]


def figures(stages) -> list[tuple]:
    return [(r["stage_seq"], r["name"], r["n"], r["accuracy"], round(r["weighted_f1"], 9)) for r in stages.orderBy("stage_seq").collect()]


def test_registered_experiment_goes_on_after_a_stop(spark, small_dir, small_run):
    whole = jobs.run_experiment(spark, small_dir, small_run).collect()
    resumed = jobs.resume_experiment(spark, small_dir, small_run).collect()
    assert {(r["run_id"], r["stage_seq"], r["name"], r["n"], r["accuracy"]) for r in whole} == \
           {(r["run_id"], r["stage_seq"], r["name"], r["test_examples"], r["accuracy"]) for r in resumed}
    assert len(resumed) == len(whole) and {r["attempt"] for r in resumed} == {1, 2}


def test_trees_can_be_selected_on_a_validation_share(spark, small_dir, small_run):
    rows = jobs.run_experiment(spark, small_dir, small_run, validation_pct=20).collect()
    assert {(r["run_id"], r["fitness_on"]) for r in rows} == {(small_run, "validation")}


def test_deployed_model_classifies_every_usable_flow(spark, small_dir, small_run, flows):
    found = jobs.deploy_experiment_model(spark, small_dir, small_run)
    assert found.count() == found.select("flow_id").distinct().count() >= flows.count()
    assert found.where("prediction NOT BETWEEN 0 AND 13 OR votes NOT BETWEEN 1 AND members").count() == 0
    joined = flows.join(found, "flow_id")
    right, most = joined.where("label = prediction").count(), flows.groupBy("label").count().agg(F.max("count")).first()[0]
    assert right / flows.count() >= most / flows.count() - 0.05


def test_unseen_flows_change_nothing_but_their_own_figures(spark, small_dir):
    rows = jobs.evolution_on_unseen_flows(spark, small_dir, num_forests=2, generations=2).collect()
    assert {r["name"] for r in rows} == {"RANDOM FOREST 1", "BEST TREES SELECTION MODEL", "GENERATION-2"}
    for r in rows:
        assert 0.5 * r["selection_flows"] < r["selection_correct"] <= r["selection_flows"]
        assert 0.5 * r["unseen_flows"] < r["unseen_correct"] <= r["unseen_flows"]
