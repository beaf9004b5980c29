"""Jobs that train forests on labeled flows and measure them on flows they have not seen.

Several forests on the same flows get seeds of their own. Predictions are the trees' hard majority vote,
made by the Arrow tree scorer, not Spark ML's probability average.
"""

from __future__ import annotations

import itertools
import time
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evoforest.operators import metrics, scoring, splits
from evoforest.operators.scoring import Ensemble, ModelCatalog
from evoforest.operators.training import (ForestParams, export_nodes, fit_forest, fit_laid_out,
                                          forest_seed, training_layout)
from evoforest.session import checkpoint_dir, new_output_dir, read_table, write_mode
from evoforest.sources.flows import NUM_CLASSES, valid_flows

def _train_side(examples: DataFrame, pct: float, seed: int, key: str):
    s = splits.train_test_split(examples, pct, seed, key)
    return s.where(F.col("split") == "train").drop("split"), \
        s.where(F.col("split") == "test").drop("split")


def train_forests(spark: SparkSession, train: DataFrame, params: ForestParams, num_forests: int,
                  seed: int) -> tuple[DataFrame, list[float]]:
    """Pooled node table (forest_no, tree_no, ...) of ``num_forests`` forests, and fit times."""
    return grow_forests(spark, training_layout(train, params.checked().num_classes), params, num_forests, seed)


def grow_forests(spark: SparkSession, laid: DataFrame, params: ForestParams, num_forests: int,
                 seed: int) -> tuple[DataFrame, list[float]]:
    """As ``train_forests``, on rows from ``training_layout``, which several calls can share.

    All forests' trees grow together in one fit, so the passes over the data do not grow with the number of
    forests. Every tree draws its own rows and features, so the forests differ; each counts the same
    share of the fit's time."""
    started = time.perf_counter()
    size = params.num_trees
    together = replace(params, num_trees=size * num_forests, subset_strategy=params.strategy(), seed=forest_seed(seed, 1))
    nodes = export_nodes(spark, fit_laid_out(laid, together))
    took = (time.perf_counter() - started) / num_forests
    place = F.col("tree_no") - 1
    return nodes.select((F.floor(place / size) + 1).cast("int").alias("forest_no"), (place % size + 1).alias("tree_no"),
                        "path", "feature", "threshold", "prediction"), [took] * num_forests


def _catalog(spark, pooled: DataFrame, model_id: int) -> ModelCatalog:
    tree_id = F.shiftleft(F.col("forest_no").cast("bigint"), 32) + F.col("tree_no")
    nodes = pooled.select(tree_id.alias("tree_id"), "path", "feature", "threshold",
                          "prediction").checkpoint()
    trees = (pooled.select("forest_no", "tree_no").distinct()
             .select(tree_id.alias("tree_id"), F.lit(model_id).cast("bigint").alias("model_id"),
                     F.col("forest_no").cast("int"), F.lit(0).alias("generation"),
                     F.lit(False).alias("member"))).checkpoint()
    return ModelCatalog(trees, nodes)


# ---------------------------------------------------------------------------------------
# Registered jobs


def _flow_examples(spark, base_dir):
    return valid_flows(read_table(spark, base_dir, "flows"))


def train_forest(spark: SparkSession, base_dir: str, params: ForestParams = ForestParams(),
                 train_pct: float = 70.0, out_dir: str | None = None) -> DataFrame:
    """One forest trained on the training side of the valid flows, as a written node table."""
    checkpoint_dir(spark)
    train, _ = _train_side(_flow_examples(spark, base_dir), train_pct, params.seed, "flow_id")
    nodes = export_nodes(spark, fit_forest(train, params))
    target = out_dir or new_output_dir(spark, "forest_nodes")
    nodes.write.mode(write_mode(spark, target, False)).parquet(target)
    return spark.read.parquet(target).select("tree_no", "path", "feature", "threshold",
                                             "prediction")


def train_population(spark: SparkSession, base_dir: str, params: ForestParams = ForestParams(),
                     num_forests: int = 3, train_pct: float = 70.0,
                     out_dir: str | None = None) -> DataFrame:
    """Several forests with their own seeds, pooled; each forest is also reported as a stage."""
    checkpoint_dir(spark)
    train, test = _train_side(_flow_examples(spark, base_dir).checkpoint(), train_pct, params.seed, "flow_id")
    pooled, times = train_forests(spark, train, params, num_forests, params.seed)
    target = out_dir or new_output_dir(spark, "population_nodes")
    mode = write_mode(spark, target, False)
    pooled.write.mode(mode).parquet(target + "/nodes")
    nodes = spark.read.parquet(target + "/nodes")
    catalog = _catalog(spark, nodes, 0)
    fv = scoring.ensemble_votes(test, catalog, catalog.forests(), ["model_id", "forest_no"],
                                keep=["label"], keep_schema="label int")
    stage = metrics.weighted_metrics(fv, ["model_id", "forest_no"]).join(
        spark.createDataFrame(list(enumerate(times, 1)), "forest_no int, training_time double"),
        "forest_no")
    stage.write.mode(mode).parquet(target + "/stages")
    return nodes.select("forest_no", "tree_no", "path", "feature", "threshold", "prediction")


def train_evaluate_forest(spark: SparkSession, base_dir: str,
                          params: ForestParams = ForestParams(), train_pct: float = 70.0) -> DataFrame:
    """Split valid flows, train one forest, vote on held-out flows, report per-class metrics."""
    checkpoint_dir(spark)
    train, test = _train_side(_flow_examples(spark, base_dir), train_pct, params.seed, "flow_id")
    pooled, _ = train_forests(spark, train, params, 1, params.seed)
    catalog = _catalog(spark, pooled, 0)
    fv = scoring.ensemble_votes(test, catalog, catalog.forests(), ["model_id", "forest_no"],
                                keep=["label"], keep_schema="label int")
    return metrics.class_metrics(fv, ["forest_no"]).drop("forest_no")


def cross_validate_forest(spark: SparkSession, base_dir: str, k: int = 3,
                          params: ForestParams = ForestParams()) -> DataFrame:
    """k-fold cross-validation of one forest setting: per fold, held-out vote accuracy."""
    checkpoint_dir(spark)
    ex = _flow_examples(spark, base_dir).withColumn(
        "fold", F.pmod(F.xxhash64(F.lit(params.seed), F.lit("fold"), F.col("flow_id")),
                       F.lit(k)).cast("int")).checkpoint()
    rows = []
    for fold in range(k):
        train = ex.where(F.col("fold") != fold)
        held = ex.where(F.col("fold") == fold)
        pooled, _ = train_forests(spark, train, params, 1, params.seed + fold)
        catalog = _catalog(spark, pooled, fold)
        fv = scoring.ensemble_votes(held, catalog, catalog.forests(), ["model_id", "forest_no"],
                                    keep=["label"], keep_schema="label int")
        r = fv.agg(F.count(F.lit(1)).alias("n"),
                   F.count_if(F.col("label") == F.col("prediction")).alias("c")).first()
        rows.append((fold, int(r["n"]), int(r["c"]), r["c"] / r["n"] if r["n"] else None))
    return spark.createDataFrame(rows, "fold int, flows bigint, correct bigint, accuracy double")


def _predict_with_forest(spark: SparkSession, train: DataFrame, test: DataFrame, params: ForestParams) -> DataFrame:
    """``label`` and ``prediction`` of the test rows, by the vote of one forest trained on ``train``."""
    pooled, _ = train_forests(spark, train, params, 1, params.seed)
    catalog = _catalog(spark, pooled, 0)
    return scoring.ensemble_votes(test, catalog, catalog.forests(), ["model_id", "forest_no"],
                                  keep=["label"], keep_schema="label int")


def _hits() -> list[Column]:
    return [F.count(F.lit(1)).alias("flows"), F.count_if(F.col("label") == F.col("prediction")).alias("correct")]


def flows_by_day(flows: DataFrame) -> DataFrame:
    """``features``, ``label`` and UTC ``day`` of arrival of the valid flows, stored in a folder for each day.

    Who asks for some days reads only those."""
    spark = flows.sparkSession
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ingested_at") / 86_400).cast("int"))
    found = valid_flows(flows, ["ingested_at"]).select("features", "label", day.alias("day"))
    stored = new_output_dir(spark, "flows_by_day")
    found.write.partitionBy("day").parquet(stored)
    return spark.read.schema(found.schema).parquet(stored)


def evaluate_next_day(spark: SparkSession, base_dir: str, params: ForestParams = ForestParams()) -> DataFrame:
    """For each day but the first: how a forest trained on all earlier arrivals predicts its flows.

    Days are UTC days of arrival. ``new_class_flows`` have a class that no training flow has;
    ``new_class_flagged`` of them are predicted as some attack rather than as benign."""
    checkpoint_dir(spark)
    examples = flows_by_day(read_table(spark, base_dir, "flows"))
    classes: dict = {}
    for r in examples.groupBy("day", "label").count().collect():
        classes.setdefault(r["day"], {})[r["label"]] = r["count"]
    rows, days = [], sorted(classes)
    for i, today in enumerate(days[1:], 1):
        known = sorted({c for d in days[:i] for c in classes[d]})
        votes = _predict_with_forest(spark, examples.where(F.col("day") < today), examples.where(F.col("day") == today), params)
        new = ~F.col("label").isin(known)
        r = votes.agg(*_hits(), F.count_if(new).alias("new"), F.count_if(new & (F.col("prediction") != 0)).alias("flagged")).first()
        rows.append((today, sum(sum(classes[d].values()) for d in days[:i]), r["flows"], r["correct"],
                     r["correct"] / r["flows"], r["new"], r["flagged"]))
    return spark.createDataFrame(rows, "day date, train_flows bigint, flows bigint, correct bigint, accuracy double, "
                                       "new_class_flows bigint, new_class_flagged bigint")


def labeled_share_curve(spark: SparkSession, base_dir: str, percentages: tuple[int, ...] = (10, 25, 50, 100),
                        seed: int = 42, params: ForestParams = ForestParams()) -> DataFrame:
    """Accuracy on the same test flows when only a share of the training flows is labeled.

    The flows of a smaller share are part of every larger one."""
    checkpoint_dir(spark)
    train, test = _train_side(_flow_examples(spark, base_dir).checkpoint(), 70.0, seed, "flow_id")
    rows = []
    for pct in percentages:
        labeled = splits.subsample(train, pct / 100, seed)
        r = _predict_with_forest(spark, labeled, test, params).agg(*_hits()).first()
        rows.append((pct, labeled.count(), r["flows"], r["correct"], r["correct"] / r["flows"] if r["flows"] else None))
    return spark.createDataFrame(rows, "labeled_pct int, train_flows bigint, test_flows bigint, correct bigint, accuracy double")


DEFAULT_GRID = {"num_trees": (5, 10), "num_forests": (1, 2), "max_depth": (4, 6),
                "impurity": ("gini", "entropy"), "training_split": (70.0, 80.0)}


def grid_search_forest(spark: SparkSession, base_dir: str, grid: dict | None = None,
                       seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Train and evaluate the selected-tree population of every setting of a grid.

    Forests are trained once for each split, depth and impurity, as many and as large as any setting
    needs; smaller settings take their first forests and trees. All settings of a split are scored
    together. Writes one results row per setting (stage BTSM) in the results-archive layout and
    returns the rows read back.
    """
    g = {**DEFAULT_GRID, **(grid or {})}
    checkpoint_dir(spark)
    ex = _flow_examples(spark, base_dir).checkpoint()
    shapes = list(itertools.product(g["max_depth"], g["impurity"]))
    most = max(g["num_forests"])
    rows = []
    for split in g["training_split"]:
        train, test = _train_side(ex, split, seed, "flow_id")
        laid = training_layout(train, NUM_CLASSES)
        pools = []
        for i, (depth, imp) in enumerate(shapes):
            params = ForestParams(num_trees=max(g["num_trees"]), max_depth=depth, impurity=imp, seed=seed)
            pooled, _ = grow_forests(spark, laid, params, most, seed)
            pools.append(pooled.withColumn("forest_no", F.col("forest_no") + i * most))
        catalog = _catalog(spark, reduce(DataFrame.unionByName, pools), 0)
        correct = scoring.fitness_weights(test, catalog, catalog.all_tree_ids())
        forests = {e.key[1]: e.tree_ids for e in catalog.forests()}
        settings, populations = [], []
        for (i, (depth, imp)), nt, nf in itertools.product(enumerate(shapes), g["num_trees"], g["num_forests"]):
            pool = [t for f in range(nf) for t in forests[i * most + f + 1][:nt]]
            best = sorted(pool, key=lambda t: (-correct[t], -t))[:nt]
            populations.append(Ensemble((len(settings),), sorted(best)))
            settings.append((nt, nf, float(split), depth, imp))
        votes = scoring.ensemble_votes(test, catalog, populations, ["model_id"], keep=["label"], keep_schema="label int")
        for r in votes.groupBy("model_id").agg(*_hits()).collect():
            nt, nf, split, depth, imp = settings[r["model_id"]]
            algo = f"{imp}-d{depth}-b{ForestParams.max_bins}-{ForestParams.subset_strategy}"
            rows.append(("BEST TREES SELECTION MODEL", r["correct"] / r["flows"], algo, nt, nf, split, depth, imp))
    out = spark.createDataFrame(rows, "name string, accuracy double, algo string, num_trees int, "
                                      "num_forests int, training_split double, max_depth int, "
                                      "impurity string")
    target = out_dir or new_output_dir(spark, "grid_results")
    out.write.mode(write_mode(spark, target, False)).parquet(target)
    return spark.read.parquet(target)
