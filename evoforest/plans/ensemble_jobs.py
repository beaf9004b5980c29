"""Jobs that train and evolve whole ensembles: experiments, their saved models, and what evolving brings.

An experiment takes the settings of a submitted run and the raw labeled CSV lines. Its stages are
recorded one by one, so it can be stopped at any time and goes on from the last finished stage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from evoforest.classifier import EvolvedForest, EvolvedForestModel
from evoforest.operators import scoring
from evoforest.operators.experiment import Experiment, ExperimentParams, Sides, split_sides
from evoforest.operators.scoring import ModelCatalog
from evoforest.operators.splits import unit_bucket
from evoforest.session import new_output_dir, read_table
from evoforest.sources import csv_lines, runs as rn
from evoforest.sources.flows import usable_flows, valid_flows


def run_settings(runs: DataFrame, run_id: int | None = None) -> Row:
    """The validated settings of one run: the given one, else the latest finished run with valid ones."""
    v = rn.validate_run_args(runs).where("valid")
    finished = runs.where("status = 'finished'").select("run_id", "submitted_at")
    row = (v.where(F.col("run_id") == run_id).first() if run_id is not None
           else v.join(finished, "run_id").orderBy(F.desc("submitted_at"), F.desc("run_id")).first())
    if row is None:
        raise ValueError("no valid run to take settings from")
    return row


def _estimator(s: Row, validation_pct: float = 0.0) -> EvolvedForest:
    return EvolvedForest(idCol="example_id", numTrees=s["num_trees"], numForests=s["num_forests"], generations=s["generations"],
                         maxDepth=s["max_depth"], maxBins=s["max_bins"], impurity=s["impurity"], numClasses=s["num_classes"],
                         featureSubsetStrategy=s["subset_strategy"], trainPct=float(s["training_split"]), validationPct=validation_pct)


def _line_examples(spark: SparkSession, base_dir: str, num_classes: int) -> DataFrame:
    parsed = csv_lines.parse_lines(read_table(spark, base_dir, "flow_lines"), num_classes=num_classes)
    return csv_lines.valid_examples(parsed).withColumn("example_id", F.xxhash64("file_path", "line_no"))


def run_experiment(spark: SparkSession, base_dir: str, run_id: int | None = None, validation_pct: float = 0.0) -> DataFrame:
    """Whole experiment from raw labeled CSV lines with one run's validated settings.

    Ingests ``flow_lines``, takes the settings of ``run_id`` (default: the latest finished run), and
    reports every stage: each forest, the selection and every generation. ``fitness_on`` tells
    which flows the trees were selected on: the test side, or a validation share of the training side.
    """
    s = run_settings(read_table(spark, base_dir, "runs"), run_id)
    model = _estimator(s, validation_pct).fit(_line_examples(spark, base_dir, s["num_classes"]))
    return model.stages.select(F.lit(s["run_id"]).alias("run_id"), "*",
                               F.lit("validation" if validation_pct > 0 else "test").alias("fitness_on"))


def resume_experiment(spark: SparkSession, base_dir: str, run_id: int | None = None, stop_after: int | None = None,
                      path: str | None = None) -> DataFrame:
    """An experiment that stops after stage ``stop_after`` and is then started again.

    By default it stops in the middle of its generations. The second start has nothing but the folder
    ``path`` that the first one wrote. ``attempt`` tells which start finished a stage."""
    s = run_settings(read_table(spark, base_dir, "runs"), run_id)
    path = path or new_output_dir(spark, "experiment")
    if stop_after is None:
        stop_after = s["num_forests"] + 1 + s["generations"] // 2
    for params, end in ((_estimator(s).experiment_params(), stop_after), (None, None)):
        experiment = Experiment(spark, path, params)
        examples = _line_examples(spark, base_dir, experiment.params.forest.num_classes).select("example_id", "features", "label")
        experiment.run(split_sides(examples.checkpoint(), experiment.params, "example_id"), end)
    return experiment.records().select(F.lit(s["run_id"]).alias("run_id"), "stage_seq", "name", "attempt",
                                       F.col("n").alias("test_examples"), "accuracy")


def deploy_experiment_model(spark: SparkSession, base_dir: str, run_id: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Train an experiment's model on CSV lines, save it, and classify all usable flows with the loaded model.

    Writes ``model`` and ``predictions`` under ``out_dir``. Returns for each flow the class that most trees
    predict, how many do, and the number of trees."""
    s = run_settings(read_table(spark, base_dir, "runs"), run_id)
    out = out_dir or new_output_dir(spark, "deployed_model")
    _estimator(s).fit(_line_examples(spark, base_dir, s["num_classes"])).save(f"{out}/model")
    model = EvolvedForestModel.load(f"{out}/model")
    members = model.trees.select("tree_id").distinct().count()
    (model.transform(usable_flows(read_table(spark, base_dir, "flows")).select("flow_id", "features"))
     .select("flow_id", "prediction", F.col("votes").cast("int").alias("votes"), F.lit(members).alias("members"))
     .write.parquet(f"{out}/predictions"))
    return spark.read.parquet(f"{out}/predictions")


def evolution_on_unseen_flows(spark: SparkSession, base_dir: str, seed: int = 42, num_forests: int = 3, generations: int = 15) -> DataFrame:
    """Whether evolving helps: a forest, the selected trees and the evolved ones on flows new to all of them.

    Forests are trained on 60 percent of the valid flows, trees are selected and evolved on 20 percent,
    and the last 20 percent are only predicted. One row per ensemble with its correct flows on both of these."""
    share = unit_bucket("flow_id", seed, "unseen") / 10_000
    part = F.when(share < 60, "train").when(share < 80, "selection").otherwise("unseen")
    params = ExperimentParams(num_forests=num_forests, generations=generations, seed=seed)
    experiment = Experiment(spark, new_output_dir(spark, "experiment"), params)
    flows = valid_flows(read_table(spark, base_dir, "flows")).select("features", "label", part.alias("part")).checkpoint()
    select = flows.where("part = 'selection'")
    experiment.run(Sides(flows.where("part = 'train'"), select, select), together=max(1, generations))
    stages = dict.fromkeys([1, num_forests + 1, experiment.last_stage])
    names = {r["stage_seq"]: r["name"] for r in experiment.records().collect()}
    nodes = reduce(DataFrame.unionByName, [experiment.trees(stage).withColumn("stage", F.lit(stage)) for stage in stages])
    nodes = nodes.withColumn("tree_id", F.xxhash64("stage", "tree_id")).checkpoint()
    trees = nodes.where("path = ''").select("tree_id", F.col("stage").alias("model_id"), F.lit(None).alias("forest_no"),
                                            F.lit(0).alias("generation"), F.lit(True).alias("member"))
    votes = scoring.population_vote(flows.where("part != 'train'"), ModelCatalog(trees, nodes), keep=["part", "label"],
                                    keep_schema="part string, label int")
    right = F.col("label") == F.col("prediction")
    counts = [agg.alias(f"{side}_{name}") for side in ("selection", "unseen") for name, agg in (
        ("flows", F.count_if(F.col("part") == side)), ("correct", F.count_if((F.col("part") == side) & right)))]
    named = spark.createDataFrame([(stage, names[stage]) for stage in stages], "model_id bigint, name string")
    return votes.groupBy("model_id").agg(*counts).join(named, "model_id").drop("model_id").select(
        "name", "selection_flows", "selection_correct", "unseen_flows", "unseen_correct")
