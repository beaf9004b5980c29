"""Model scoring jobs against DuckDB restatements of the same rules."""

from __future__ import annotations

import pytest

from evoforest.plans import model_jobs as mj
from tests.oracle import assert_same

CASES = [
    ("predict_trees", mj.predict_trees, mj.PREDICT_TREES_SQL),
    ("tree_fitness", mj.tree_fitness, mj.TREE_FITNESS_SQL),
    ("per_tree_confusion", mj.per_tree_confusion, mj.PER_TREE_CONFUSION_SQL),
    ("population_vote", mj.population_vote, mj.POPULATION_VOTE_SQL),
    ("forest_vote", mj.forest_vote, mj.FOREST_VOTE_SQL),
    ("weighted_vote", mj.weighted_vote, mj.WEIGHTED_VOTE_SQL),
    ("predict_unlabeled", mj.predict_unlabeled, mj.PREDICT_UNLABELED_SQL),
    ("confusion_matrix", mj.confusion_matrix, mj.CONFUSION_MATRIX_SQL),
    ("class_metrics", mj.class_metrics, mj.CLASS_METRICS_SQL),
    ("weighted_metrics", mj.weighted_metrics, mj.WEIGHTED_METRICS_SQL),
    ("attack_detection_rates", mj.attack_detection_rates, mj.ATTACK_DETECTION_RATES_SQL),
    ("top_confusions", mj.top_confusions, mj.TOP_CONFUSIONS_SQL),
    ("accuracy_by_day", mj.accuracy_by_day, mj.ACCURACY_BY_DAY_SQL),
    ("accuracy_by_dst_port", mj.accuracy_by_dst_port, mj.ACCURACY_BY_DST_PORT_SQL),
    ("compare_models", mj.compare_models, mj.COMPARE_MODELS_SQL),
    ("pairwise_tree_agreement", mj.pairwise_tree_agreement, mj.PAIRWISE_TREE_AGREEMENT_SQL),
    ("mislabeled_candidates", mj.mislabeled_candidates, mj.MISLABELED_CANDIDATES_SQL),
    ("forest_stage_metrics", mj.forest_stage_metrics, mj.FOREST_STAGE_METRICS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, small_dir, name, job, sql):
    n = assert_same(job(spark, small_dir), small_dir, sql)
    assert n > 0


def test_expression_and_arrow_votes_agree(spark, small_dir):
    from evoforest.operators import scoring
    from evoforest.plans.common import load_catalog, load_examples
    cat = load_catalog(spark, small_dir)
    ex = load_examples(spark, small_dir)
    small = [e for e in cat.populations() if len(e.tree_ids) <= 10]
    arrow = {(r.model_id, r.flow_id): r.prediction for r in
             scoring.ensemble_votes(ex, cat, small, ["model_id"]).collect()}
    expr = {(r.model_id, r.flow_id): r.prediction for r in
            scoring.expression_votes(ex, cat, small).collect()}
    assert arrow and arrow == expr


def test_vote_plan_scans_once_and_shuffles_once(spark, small_dir):
    df = mj.population_vote(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange hashpartitioning") == 1
    assert "ReadSchema: struct<flow_id:bigint,features:array<double>,label:int>" in plan


def test_predictions_leave_their_flow_one_by_one(spark, small_dir):
    plan = mj.predict_trees(spark, small_dir)._jdf.queryExecution().toString()
    assert "posexplode" in plan and "arrays_zip" not in plan
