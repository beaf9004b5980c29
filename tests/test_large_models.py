"""Large models are scored in chunks, training ignores partitioning, reports may be cut off."""

from __future__ import annotations

from evoforest.operators import metrics, scoring
from evoforest.operators.scoring import ModelCatalog
from evoforest.plans.common import load_catalog, load_examples
from evoforest.session import read_table
from evoforest.sources.reports import MATRIX_TITLE, parse_stage_reports


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_chunks_of_trees_give_the_same_counts_and_votes(spark, small_dir):
    examples, whole = load_examples(spark, small_dir), load_catalog(spark, small_dir)
    parts = ModelCatalog(whole.trees_df, whole.nodes_df, max_nodes=900)
    assert rows(scoring.tree_fitness(examples, parts)) == rows(scoring.tree_fitness(examples, whole))
    assert rows(scoring.population_vote(examples, parts)) == rows(scoring.population_vote(examples, whole))


def test_one_large_ensemble_votes_as_in_one_piece(spark, small_dir, monkeypatch):
    monkeypatch.setattr(scoring, "MAX_PIPED_CHUNKS", 2)
    examples, whole = load_examples(spark, small_dir), load_catalog(spark, small_dir)
    parts = ModelCatalog(whole.trees_df, whole.nodes_df, max_nodes=150)
    largest = max(whole.populations(), key=lambda e: sum(len(t.nodes) for t in whole.compiled(e.tree_ids).values()))
    for weights in (None, {t: t % 7 for t in largest.tree_ids}):
        votes = [scoring.ensemble_votes(examples, c, [largest], ["model_id"], weights=weights) for c in (whole, parts)]
        assert votes[0].dtypes == votes[1].dtypes and rows(votes[0]) == rows(votes[1])


def test_metrics_score_the_flows_once(spark, small_dir):
    votes = scoring.population_vote(load_examples(spark, small_dir), load_catalog(spark, small_dir))
    for job in (metrics.class_metrics, metrics.weighted_metrics):
        assert "MapInArrow" not in job(votes, ["model_id"])._jdf.queryExecution().executedPlan().toString()


def test_a_matrix_counts_when_the_block_is_cut_off_after_it(spark, small_dir):
    head = f"Name=G\nTrainingTime=1\nTestingTime=1\n{MATRIX_TITLE}\n"  # made up for the test
    blocks = {1: head + "5.0  1.0\n2.0  7.0\nAccur", 2: head + "5.0  1.0\n2.0  7", 3: head + "5.0  1.0\n2.0  7.0\n", 4: "Name=G\n"}
    reports = spark.createDataFrame([(1, k, b) for k, b in blocks.items()], "run_id long, stage_seq int, block string")
    found = {r["stage_seq"]: r["matrix"] for r in parse_stage_reports(reports).collect()}
    assert found == {1: [[5, 1], [2, 7]], 2: None, 3: [[5, 1], [2, 7]], 4: None}
    assert parse_stage_reports(read_table(spark, small_dir, "stage_reports")).where("matrix IS NOT NULL").count() > 0
