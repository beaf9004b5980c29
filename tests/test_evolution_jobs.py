"""Evolution jobs against DuckDB restatements, laws and small goldens."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from evoforest.operators.scoring import ModelCatalog
from evoforest.plans import evolution_jobs as ej
from evoforest.plans import model_jobs as mj
from tests.oracle import assert_same, duck_rows

CASES = [
    ("select_best_trees", ej.select_best_trees, ej.SELECT_BEST_TREES_SQL),
    ("graft_subtrees", ej.graft_subtrees, ej.GRAFT_SUBTREES_SQL),
    ("accept_offspring", ej.accept_offspring, ej.ACCEPT_OFFSPRING_SQL),
    ("select_survivors", ej.select_survivors, ej.SELECT_SURVIVORS_SQL),
    ("crossover_counters", ej.crossover_counters, ej.CROSSOVER_COUNTERS_SQL),
    ("descendant_fitness", ej.descendant_fitness, ej.DESCENDANT_FITNESS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, small_dir, name, job, sql):
    assert assert_same(job(spark, small_dir), small_dir, sql) > 0


def test_pick_donors_laws(spark, small_dir):
    a = ej.pick_donors(spark, small_dir, seed=5).toPandas()
    b = ej.pick_donors(spark, small_dir, seed=5).toPandas()
    _, members = duck_rows(small_dir, "SELECT model_id, tree_id FROM trees WHERE member")
    by_model = {}
    for m, t in members:
        by_model.setdefault(m, set()).add(t)
    expected = sum(2 * len(v) for v in by_model.values() if len(v) >= 2)
    assert len(a) == expected
    assert a.sort_values(["tree_id", "side"]).reset_index(drop=True).equals(
        b.sort_values(["tree_id", "side"]).reset_index(drop=True))
    for r in a.itertuples():
        assert r.donor_id != r.tree_id and r.donor_id in by_model[r.model_id]
    seen = set()
    for seed in range(40):
        for r in ej.pick_donors(spark, small_dir, seed=seed).where("model_id = 3001").collect():
            seen.add((r.tree_id, r.donor_id))
    m = by_model[3001]
    assert seen == {(x, y) for x in m for y in m if x != y}


# Made-up golden trees: A = f0<=3 ? (f1<=3 ? 0 : 1) : 2, B = f0<=4 ? 0 : (f1<=4 ? 2 : 1),
# C = f1<=5 ? 0 : 1, over eight hand-made rows.
NODES = [
    (1, "", 0, 3.0, 0), (1, "L", 1, 3.0, 0), (1, "LL", None, None, 0), (1, "LR", None, None, 1),
    (1, "R", None, None, 2),
    (2, "", 0, 4.0, 0), (2, "L", None, None, 0), (2, "R", 1, 4.0, 2), (2, "RL", None, None, 2),
    (2, "RR", None, None, 1),
    (3, "", 1, 5.0, 0), (3, "L", None, None, 0), (3, "R", None, None, 1),
]
ROWS = [(1, 1, 0), (2, 1, 0), (2, 5, 1), (3, 6, 1), (5, 1, 2), (6, 2, 2), (6, 6, 1), (7, 7, 1)]


@pytest.fixture
def golden(spark):
    nodes = spark.createDataFrame(NODES, "tree_id bigint, path string, feature int, "
                                         "threshold double, prediction int")
    trees = spark.createDataFrame([(t, 9, 1, 0, True) for t in (1, 2, 3)],
                                  "tree_id bigint, model_id bigint, forest_no int, "
                                  "generation int, member boolean")
    ex = spark.createDataFrame([(i, [float(a) + 0.0] + [float(b)] + [0.0] * 18, y)
                                for i, (a, b, y) in enumerate(ROWS)],
                               "flow_id bigint, features array<double>, label int")
    return ex, ModelCatalog(trees, nodes)


def test_golden_votes_and_fitness(golden):
    from evoforest.operators import scoring
    ex, cat = golden
    fit = {r.tree_id: r.correct for r in scoring.tree_fitness(ex, cat).collect()}
    assert fit == {1: 6, 2: 6, 3: 5}
    votes = sorted((r.flow_id, r.prediction) for r in scoring.population_vote(ex, cat).collect())
    assert [p for _, p in votes] == [0, 0, 0, 1, 2, 2, 1, 1]
    expr = sorted((r.flow_id, r.prediction)
                  for r in scoring.expression_votes(ex, cat, cat.populations()).collect())
    assert expr == votes


def test_evolve_population_invariants(spark, small_dir):
    rep = ej.evolve_population(spark, small_dir).toPandas()
    _, models = duck_rows(small_dir, "SELECT model_id, generations FROM models")
    _, pv = duck_rows(small_dir, mj.POPULATION_VOTE_SQL.replace(
        "SELECT model_id, flow_id, label, prediction FROM pv",
        "SELECT model_id, count(*) FILTER (WHERE label = prediction) FROM pv GROUP BY 1"))
    gens = dict(models)
    for m, g in rep.groupby("model_id"):
        g = g.sort_values("generation")
        assert list(g["generation"]) == list(range(gens[m] + 1))
        assert g["members"].nunique() == 1
        assert g["best_correct"].is_monotonic_increasing
        assert g["mean_correct"].is_monotonic_increasing
    start = rep[rep.generation == 0].set_index("model_id")["vote_correct"].to_dict()
    assert start == {m: c for m, c in pv}
