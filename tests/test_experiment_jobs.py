"""Run, report and CSV ingest jobs against DuckDB restatements and small goldens."""

from __future__ import annotations

import pytest

from evoforest.plans import experiment_jobs as xj
from evoforest.sources import reports
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    ("validate_run_args", xj.validate_run_args, xj.VALIDATE_RUN_ARGS_SQL),
    ("latest_run_per_output", xj.latest_run_per_output, xj.LATEST_RUN_PER_OUTPUT_SQL),
    ("run_duration_stats", xj.run_duration_stats, xj.RUN_DURATION_STATS_SQL),
    ("parse_stage_reports", xj.parse_stage_reports, xj.PARSE_STAGE_REPORTS_SQL),
    ("stage_timing", xj.stage_timing, xj.STAGE_TIMING_SQL),
    ("results_table", xj.results_table, xj.RESULTS_TABLE_SQL),
    ("best_stage_per_run", xj.best_stage_per_run, xj.BEST_STAGE_PER_RUN_SQL),
    ("generation_gain", xj.generation_gain, xj.GENERATION_GAIN_SQL),
    ("ingest_labeled_csv", xj.ingest_labeled_csv, xj.INGEST_LABELED_CSV_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, name, job, sql, folder):
    base = f"{data_root().rstrip('/')}/{folder}"
    assert_same(job(spark, base), base, sql)


def _expected_from_matrix(m):
    k = len(m)
    n = sum(sum(r) for r in m)
    col = [sum(m[i][j] for i in range(k)) for j in range(k)]
    acc = sum(m[i][i] for i in range(k)) / n
    wp = wr = wf = 0.0
    for i in range(k):
        na, tp = sum(m[i]), m[i][i]
        p = tp / col[i] if col[i] else 0.0
        r = tp / na if na else 0.0
        f = 2 * p * r / (p + r) if p + r else 0.0
        wp, wr, wf = wp + p * na / n, wr + r * na / n, wf + f * na / n
    return acc, wp, wr, wf


def test_recomputed_metrics_match_brute_force(spark, mid_dir):
    got = {(r.run_id, r.stage_seq): r for r in xj.recompute_report_metrics(spark, mid_dir).collect()}
    parsed = [r for r in xj.parse_stage_reports(spark, mid_dir).collect() if r.matrix is not None]
    assert len(got) == len(parsed) > 0
    flags = set()
    for p in parsed:
        g = got[(p.run_id, p.stage_seq)]
        want = _expected_from_matrix(p.matrix)
        have = (g.accuracy_m, g.weighted_precision_m, g.weighted_recall_m, g.weighted_f1_m)
        assert have == pytest.approx(want, rel=1e-12)
        printed = (p.accuracy, p.weighted_precision, p.weighted_recall, p.weighted_f1)
        ok = all(x is not None and abs(x - y) <= 1e-9 * max(abs(x), abs(y))
                 for x, y in zip(printed, want))
        assert g.consistent == ok
        flags.add(ok)
    assert flags == {True, False}


def test_report_parsing_golden(spark):
    # Made-up report blocks: one complete, one cut off in its matrix, one with a NaN value.
    full = ("Name=RANDOM FOREST 2\n\nTrainingTime=1.5\nTestingTime=2.0E-5\n"
            "Confusion matrix (predicted classes are in columns):\n3.0  1.0\n1.0  5.0\n"
            "Accuracy=0.8\nPrecision(0.0)=0.75\nWeightedPrecision=0.8\nWeightedRecall=0.8\n"
            "WeightedF1Score=0.8\nWeightedFalsePositiveRate=0.2\n")
    cut = "Name=GENERATION-3\nTrainingTime=4.0\nTestingTime=1.0\nConfusion matrix (predicted classes are in columns):\n3.0  1.0\n1.0"
    nan = full.replace("WeightedF1Score=0.8", "WeightedF1Score=NaN")
    df = spark.createDataFrame([(1, 1, full), (1, 2, cut), (1, 3, nan), (1, 1, full)],
                               "run_id bigint, stage_seq int, block string")
    got = {r.stage_seq: r for r in reports.parse_stage_reports(df).collect()}
    assert len(got) == 3
    a = got[1]
    assert (a.name, a.training_time, a.testing_time, a.accuracy) == ("RANDOM FOREST 2", 1.5,
                                                                      2.0e-5, 0.8)
    assert a.complete and a.matrix == [[3, 1], [1, 5]]
    b = got[2]
    assert b.name == "GENERATION-3" and b.training_time == 4.0 and b.matrix is None
    assert not b.complete and b.accuracy is None
    assert got[3].weighted_f1 is None and got[3].complete
    rec = {r.stage_seq: r for r in reports.recompute_report_metrics(
        reports.parse_stage_reports(df)).collect()}
    assert rec[1].accuracy_m == pytest.approx(0.8)
