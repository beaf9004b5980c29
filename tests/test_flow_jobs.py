"""Flow jobs: SQL restatements where the result is fixed, laws where it is open."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from evoforest.plans import flow_jobs as fj
from evoforest.sources.flows import features_ok
from tests.oracle import assert_same, duck

CASES = [
    ("flow_examples", fj.flow_examples, fj.FLOW_EXAMPLES_SQL),
    ("quarantine_bad_flows", fj.quarantine_bad_flows, fj.QUARANTINE_BAD_FLOWS_SQL),
    ("dedup_flows", fj.dedup_flows, fj.DEDUP_FLOWS_SQL),
    ("feature_quality", fj.feature_quality, fj.FEATURE_QUALITY_SQL),
    ("late_flow_audit", fj.late_flow_audit, fj.LATE_FLOW_AUDIT_SQL),
    ("hot_destination_profile", fj.hot_destination_profile, fj.HOT_DESTINATION_PROFILE_SQL),
    ("class_distribution", fj.class_distribution, fj.CLASS_DISTRIBUTION_SQL),
    ("write_examples", fj.write_examples, fj.WRITE_EXAMPLES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, small_dir, name, job, sql):
    assert assert_same(job(spark, small_dir), small_dir, sql) > 0


def test_odd_tables_match_sql(spark):
    from tests.conftest import data_root
    odd = data_root().rstrip("/") + "/odd"
    for _, job, sql in CASES:
        assert_same(job(spark, odd), odd, sql)


def test_train_test_split_laws(spark, mid_dir):
    a = fj.train_test_split(spark, mid_dir, 70, seed=7)
    b = fj.train_test_split(spark, mid_dir, 70, seed=7)
    valid = duck(mid_dir, f"SELECT count(*) AS n FROM ({fj.FLOW_EXAMPLES_SQL})")["n"][0]
    pa_, pb_ = a.toPandas().set_index("flow_id"), b.repartition(3).toPandas().set_index("flow_id")
    assert len(pa_) == valid and pa_.index.is_unique
    assert (pa_["split"] == pb_.loc[pa_.index, "split"]).all()
    share = (pa_["split"] == "train").mean()
    assert abs(share - 0.70) < 0.01 or valid < 10_000
    c = fj.train_test_split(spark, mid_dir, 70, seed=8).toPandas().set_index("flow_id")
    assert (c.loc[pa_.index, "split"] != pa_["split"]).any()


def test_subsample_laws(spark, mid_dir):
    train = set(fj.train_test_split(spark, mid_dir).where("split = 'train'").toPandas()["flow_id"])
    half = fj.subsample_labeled(spark, mid_dir, 0.5).toPandas()
    assert half["flow_id"].is_unique and set(half["flow_id"]) <= train
    assert abs(len(half) / len(train) - 0.5) < 0.01 or len(train) < 10_000
    full = fj.subsample_labeled(spark, mid_dir, 1.0).toPandas()
    assert set(full["flow_id"]) == train


def test_stratified_split_laws(spark, mid_dir):
    for pct in (70, 33):
        df = fj.stratified_split(spark, mid_dir, pct, seed=3).toPandas()
        assert df["flow_id"].is_unique
        for _, g in df.groupby("label"):
            n = len(g)
            t = (g["split"] == "train").sum()
            assert t in (int(n * pct // 100), -(-n * pct // 100)), (n, t)
            if n >= 2:
                assert 0 < t < n


def test_feature_quantiles_rank_law(spark, small_dir):
    q = fj.feature_quantiles_approx(spark, small_dir).toPandas()
    ex = duck(small_dir, fj.FLOW_EXAMPLES_SQL)
    n = len(ex)
    assert len(q) == 20 * 99
    for f, g in q.groupby("feature"):
        col = ex["features"].map(lambda v: v[f])
        g = g.sort_values("q")
        assert g["value"].is_monotonic_increasing
        for qq, v in zip(g["q"], g["value"]):
            assert (col == v).any()
            rank = (col <= v).sum()
            assert abs(rank - qq * n) <= max(0.001 * n, 1) + (col == v).sum(), (f, qq, rank)


def test_distinct_sources_estimate(spark, small_dir):
    got = fj.distinct_sources_approx(spark, small_dir).toPandas().set_index("dst_addr")
    want = duck(small_dir, f"""
        SELECT dst_addr, count(*) AS flows, count(DISTINCT src_addr) AS sources,
               count(DISTINCT CASE WHEN label <> 0 THEN src_addr END) AS attack_sources
        FROM ({fj.VALID_FLOWS_SQL}) GROUP BY dst_addr""").set_index("dst_addr")
    assert set(got.index) == set(want.index)
    for d, w in want.iterrows():
        g = got.loc[d]
        assert g["flows"] == w["flows"]
        for c in ("sources", "attack_sources"):
            exact = w[c]
            assert abs(g[c] - exact) <= (1 if exact < 20 else 0.05 * exact), (d, c)


def test_validity_of_features_is_compiled_and_exact(spark, capsys):
    good, nan, inf = [1e308, -0.0] * 10, float("nan"), float("inf")
    cases = [(good, True), (None, False), ([], False), (good[1:], False), (good + [1.0], False), ([None] + good[1:], False),
             (good[1:] + [nan], False), ([inf] + good[1:], False), (good[1:] + [-inf], False), ([inf, -inf] * 10, False)]
    rows = spark.createDataFrame(cases, "features array<double>, expected boolean")
    assert [r.ok for r in rows.select(features_ok().alias("ok")).collect()] == [expected for _, expected in cases]
    rows.where(features_ok()).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # The JVM leaves longer methods to its interpreter.
    assert sizes and max(sizes) < 8_000
