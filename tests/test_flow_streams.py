"""Incremental jobs over a backlog of many capture files. All flows here are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from evoforest.operators import scoring
from evoforest.operators.scoring import ModelCatalog
from evoforest.streaming import flow_streams as fs
from evoforest.streaming.state import VersionedTable

FILES = 120


@pytest.fixture(scope="module")
def backlog(spark, tmp_path_factory) -> str:
    """Files ``f000`` to ``f119``, one a minute; each repeats the flow of the file before and adds its own."""
    start = datetime(2026, 3, 2, tzinfo=timezone.utc)
    rows = [(i, f"f{n:03d}", start + timedelta(minutes=n), start + timedelta(minutes=i), [1.0] * 20, 0)
            for n in range(FILES) for i in (n - 1, n) if i >= 0]
    folder = str(tmp_path_factory.mktemp("backlog") / "files")
    (spark.createDataFrame(rows, "flow_id bigint, capture_file string, ingested_at timestamp, started_at timestamp, "
                                 "features array<double>, label int")
     .repartition(4, "capture_file").write.option("maxRecordsPerFile", 1).parquet(folder))
    return folder


def test_backlog_of_many_files_loads_in_one_batch(spark, backlog, tmp_path):
    examples, log = fs.ingest_capture_files(spark, backlog, str(tmp_path / "ckpt"), str(tmp_path / "out"))
    assert VersionedTable(spark, str(tmp_path / "out/log")).versions() == [0]
    assert sorted(r.flow_id for r in examples.collect()) == list(range(FILES))
    assert sorted((r.capture_file, r.rows, r.loaded) for r in log.collect()) == [
        (f"f{n:03d}", min(n + 1, 2), 1) for n in range(FILES)]


def test_backlog_of_many_files_is_counted_in_one_batch(spark, backlog, tmp_path):
    windows = fs.label_windows(spark, backlog, str(tmp_path / "ckpt"), str(tmp_path / "out")).collect()
    assert VersionedTable(spark, str(tmp_path / "out/windows")).versions() == [0]
    assert len(windows) == FILES // 10 and all((r.label, r.flows, r.bytes) == (0, 10, 20.0) for r in windows)


@pytest.fixture(scope="module")
def scored(spark, tmp_path_factory) -> tuple[str, ModelCatalog]:
    """Flows 0 to 39, each delivered in two files, and two models that call every fourth flow an attack."""
    start = datetime(2026, 3, 2, tzinfo=timezone.utc)
    rows = [(i, f"f{n}", start + timedelta(hours=n), start, "10.0.0.1", [float(i % 4 == 0)] * 20, int(i % 4 == 0))
            for n in range(2) for i in range(40)]
    folder = str(tmp_path_factory.mktemp("scored") / "files")
    spark.createDataFrame(rows, "flow_id bigint, capture_file string, ingested_at timestamp, started_at timestamp, "
                                "dst_addr string, features array<double>, label int").write.parquet(folder)
    trees = spark.createDataFrame([(t, t, None, 0, True) for t in (1, 2)],
                                  "tree_id bigint, model_id bigint, forest_no int, generation int, member boolean")
    nodes = spark.createDataFrame([(t, *node) for t in (1, 2) for node in (("", 0, 0.5, 0), ("L", None, None, 0), ("R", None, None, 1))],
                                  "tree_id bigint, path string, feature int, threshold double, prediction int")
    return folder, ModelCatalog(trees, nodes)


def _remembered(spark, checkpoint: str) -> int:
    """How many flow ids a stream that drops copies keeps in its state."""
    found = spark.read.format("state-metadata").load(checkpoint).where("operatorName = 'dedupe'").first()
    return spark.read.format("statestore").option("operatorId", found.operatorId).load(checkpoint).count()


def test_alerts_remember_only_attacks(spark, scored, tmp_path):
    folder, catalog = scored
    classes = spark.createDataFrame([(0, False), (1, True)], "class_id int, is_attack boolean")
    alerts = fs.attack_alerts(spark, folder, catalog, classes, str(tmp_path / "ckpt"), str(tmp_path / "out"), threshold=10)
    assert [(r.dst_addr, r.attack_flows, r.top_class) for r in alerts.collect()] == [("10.0.0.1", 10, 1)]
    assert _remembered(spark, str(tmp_path / "ckpt")) == 10


def test_copies_are_dropped_after_scoring(spark, scored, tmp_path):
    folder, catalog = scored
    counts = fs.scored_counts(spark, folder, catalog, str(tmp_path / "ckpt"), str(tmp_path / "out"))
    assert sorted((r.model_id, r.prediction, r.flows, r.correct) for r in counts.collect()) == [
        (1, 0, 30, 30), (1, 1, 10, 10), (2, 0, 30, 30), (2, 1, 10, 10)]
    assert _remembered(spark, str(tmp_path / "ckpt")) == 40
    votes = scoring.ensemble_votes(spark.read.parquet(folder), catalog, catalog.populations(), ["model_id"], once_per=["flow_id"])
    assert votes.count() == 80
    plan = votes._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Exchange") < plan.index("MapInArrow")
