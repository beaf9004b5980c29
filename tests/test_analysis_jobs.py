"""Results-archive analysis against DuckDB restatements, plus goldens for recoding and boxes."""

from __future__ import annotations

import numpy as np
import pytest

from evoforest.operators import analysis as an
from evoforest.operators.analysis import exact_quantiles
from evoforest.plans import analysis_jobs as aj
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    ("clean_results", aj.clean_results, aj.CLEAN_RESULTS_SQL),
    ("label_stages", aj.label_stages, aj.LABEL_STAGES_SQL),
    ("select_stages", aj.select_stages, aj.SELECT_STAGES_SQL),
    ("natural_levels", aj.natural_levels, aj.NATURAL_LEVELS_SQL),
    ("accuracy_curve", aj.accuracy_curve, aj.ACCURACY_CURVE_SQL),
    ("box_stats", aj.box_stats, aj.BOX_STATS_SQL),
    ("accuracy_by_stage", aj.accuracy_by_stage, aj.ACCURACY_BY_STAGE_SQL),
    ("accuracy_by_grid", aj.accuracy_by_grid, aj.ACCURACY_BY_GRID_SQL),
    ("accuracy_by_forests", aj.accuracy_by_forests, aj.ACCURACY_BY_FORESTS_SQL),
    ("accuracy_before_after", aj.accuracy_before_after, aj.ACCURACY_BEFORE_AFTER_SQL),
    ("accuracy_by_trees", aj.accuracy_by_trees, aj.ACCURACY_BY_TREES_SQL),
    ("rank_configs", aj.rank_configs, aj.RANK_CONFIGS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, name, job, sql, folder):
    base = f"{data_root().rstrip('/')}/{folder}"
    assert_same(job(spark, base), base, sql)


def test_recoding_golden(spark):
    names = ["RANDOM FOREST 8", "random  foret 3", "GENERATION-46", "G15", "gen 2",
             "BEST TREES SELECTION MODEL", " BTSM ", "RF07", "BASELINE", "Generation - 9"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r.name: (r.stage, r.stage_kind, r.stage_no)
           for r in df.select("name", *[c.alias(a) for c, a in zip(
               an.stage_columns(df.name), ["stage_kind", "stage_no", "stage", "stage_order"])])
           .collect()}
    assert got["RANDOM FOREST 8"] == ("RF8", "forest", 8)
    assert got["random  foret 3"] == ("RF3", "forest", 3)
    assert got["GENERATION-46"] == ("G46", "generation", 46)
    assert got["G15"] == ("G15", "generation", 15)
    assert got[" BTSM "] == ("BTSM", "selection", None)
    assert got["RF07"] == ("RF7", "forest", 7)
    assert got["BASELINE"] == (None, None, None)
    assert got["gen 2"] == (None, None, None)
    again = spark.createDataFrame([(v[0],) for v in got.values() if v[0]], "name string")
    for r in again.select("name", an.stage_columns(again.name)[2].alias("s")).collect():
        assert r.name == r.s
    orders = df.select(an.stage_columns(df.name)[2].alias("s"),
                       an.stage_columns(df.name)[3].alias("o")).where("s is not null").collect()
    ranked = [r.s for r in sorted(orders, key=lambda r: r.o)]
    assert ranked.index("RF8") < ranked.index("BTSM") < ranked.index("G9") < ranked.index("G46")


def test_box_golden(spark):
    vals = [0.50, 0.90, 0.91, 0.92, 0.93, 0.95]
    df = spark.createDataFrame([("a", v) for v in vals], "algo string, accuracy double")
    r = an.box_stats(df, ["algo"]).first()
    assert (r.n, r.outliers) == (6, 1)
    assert r.q1 == pytest.approx(0.9025) and r.median == pytest.approx(0.915)
    assert r.q3 == pytest.approx(0.9275)
    assert (r.whisker_low, r.whisker_high) == (0.90, 0.95)


def test_empty_stage_list(spark, small_dir):
    assert aj.select_stages(spark, small_dir, []).count() == 0


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_quantiles_are_exact(spark, accuracy):
    rng = np.random.default_rng(7)
    groups = {"skewed": rng.lognormal(size=5000), "ties": rng.integers(0, 4, 3001) / 3, "one": np.array([2.5]),
              **{f"few{n}": rng.normal(size=n) for n in range(2, 12)}}
    rows = spark.createDataFrame([(g, float(v)) for g, values in groups.items() for v in values], "g string, v double")
    for r in exact_quantiles(rows.repartition(7), ["g"], "v", [0.0, 0.25, 0.5, 0.75, 1.0], accuracy).collect():
        assert r["n"] == len(groups[r["g"]])
        assert r["quantiles"] == pytest.approx(np.quantile(groups[r["g"]], [0.0, 0.25, 0.5, 0.75, 1.0]))
