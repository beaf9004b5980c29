"""Jobs that build, score and select offspring of the saved models' populations.

Inputs are the ``flows``, ``models``, ``trees``, ``tree_nodes`` and ``crossover_pairs``
tables under ``base_dir``. The ``*_SQL`` constants restate fixed results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evoforest.operators import evolution as ev
from evoforest.operators.scoring import ModelCatalog, correct_table, population_vote
from evoforest.plans.common import ROUTED_CTE, VALID_FLOWS_SQL, _routed, load_catalog, load_examples
from evoforest.session import new_output_dir, read_table, write_mode
from evoforest.sources.flows import NUM_CLASSES, usable_flows


def _fitness_of(spark, base_dir, catalog, tree_ids):
    return correct_table(load_examples(spark, base_dir), catalog, sorted(tree_ids))


def select_best_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each model's best trained trees by their own correct count: the first population."""
    catalog = load_catalog(spark, base_dir)
    gen0 = [int(r["tree_id"]) for r in catalog.rows if r["generation"] == 0]
    fit = _fitness_of(spark, base_dir, catalog, gen0)
    return ev.select_best_trees(fit, read_table(spark, base_dir, "trees"),
                                read_table(spark, base_dir, "models"))


_FITNESS_CTE = ROUTED_CTE + """,
fit AS (
    SELECT t.tree_id, t.model_id, t.generation, t.member,
           count(v.flow_id) FILTER (WHERE p.prediction = v.label)::BIGINT AS correct
    FROM trees t LEFT JOIN pred p ON p.tree_id = t.tree_id LEFT JOIN v ON v.flow_id = p.flow_id
    GROUP BY ALL
)"""

SELECT_BEST_TREES_SQL = _FITNESS_CTE + """
SELECT model_id, rank::INTEGER AS rank, tree_id, correct FROM (
    SELECT f.model_id, f.tree_id, f.correct, m.num_trees,
           row_number() OVER (PARTITION BY f.model_id ORDER BY f.correct DESC, f.tree_id DESC)
           AS rank
    FROM fit f JOIN models m ON m.model_id = f.model_id WHERE f.generation = 0)
WHERE rank <= num_trees"""


def pick_donors(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """For each member and root side, a seeded random donor among the model's other members."""
    members = read_table(spark, base_dir, "trees").where("member")
    return ev.pick_donors(members, seed)


def graft_subtrees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offspring node tables of the requested exchanges that can be built."""
    trees = read_table(spark, base_dir, "trees")
    nodes = read_table(spark, base_dir, "tree_nodes")
    pairs = ev.clean_pairs(read_table(spark, base_dir, "crossover_pairs"), trees, nodes)
    return ev.graft(pairs, nodes)


_CLEAN_PAIRS_CTE = """
cp AS (SELECT DISTINCT pair_id, model_id, generation, parent_id, donor_id,
              upper(trim(side)) AS side FROM crossover_pairs),
innr AS (SELECT tree_id FROM tree_nodes WHERE path = '' AND feature IS NOT NULL),
ok AS (
    SELECT cp.* FROM cp
    JOIN trees p ON p.tree_id = cp.parent_id AND p.model_id = cp.model_id
    JOIN trees d ON d.tree_id = cp.donor_id AND d.model_id = cp.model_id
    WHERE cp.donor_id IS NOT NULL AND cp.side IN ('L', 'R') AND cp.donor_id <> cp.parent_id
      AND cp.parent_id IN (SELECT tree_id FROM innr) AND cp.donor_id IN (SELECT tree_id FROM innr)
),
child AS (
    SELECT ok.pair_id, n.path, n.feature, n.threshold, n.prediction
    FROM ok JOIN tree_nodes n ON n.tree_id = ok.parent_id WHERE NOT starts_with(n.path, ok.side)
    UNION ALL
    SELECT ok.pair_id, n.path, n.feature, n.threshold, n.prediction
    FROM ok JOIN tree_nodes n ON n.tree_id = ok.donor_id WHERE starts_with(n.path, ok.side)
)"""

GRAFT_SUBTREES_SQL = "WITH" + _CLEAN_PAIRS_CTE + "\nSELECT * FROM child"


def _accepted(spark, base_dir) -> DataFrame:
    trees = read_table(spark, base_dir, "trees")
    nodes = read_table(spark, base_dir, "tree_nodes")
    pairs = ev.clean_pairs(read_table(spark, base_dir, "crossover_pairs"), trees, nodes)
    children = ev.graft(pairs, nodes)
    return ev.accept_offspring(load_examples(spark, base_dir), load_catalog(spark, base_dir),
                               pairs, children)


def accept_offspring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Children scored against their parents; accepted only when strictly better."""
    return _accepted(spark, base_dir)


_ACCEPT_CTE = (ROUTED_CTE + "," + _CLEAN_PAIRS_CTE + "," +
               _routed("SELECT DISTINCT pair_id AS tree_id FROM child",
                       nodes="(SELECT pair_id AS tree_id, * FROM child)", prefix="c") + """,
acc AS (
    SELECT ok.pair_id, ok.model_id, ok.parent_id, ok.donor_id, ok.side,
           (SELECT count(*) FROM pred p JOIN v ON v.flow_id = p.flow_id
            WHERE p.tree_id = ok.parent_id AND p.prediction = v.label)::BIGINT AS parent_correct,
           (SELECT count(*) FROM cpred p JOIN v ON v.flow_id = p.flow_id
            WHERE p.tree_id = ok.pair_id AND p.prediction = v.label)::BIGINT AS child_correct
    FROM ok
)""")

ACCEPT_OFFSPRING_SQL = _ACCEPT_CTE + """
SELECT *, child_correct > parent_correct AS accepted FROM acc"""


def select_survivors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members plus accepted children, cut back to each model's population size."""
    catalog = load_catalog(spark, base_dir)
    members = [int(r["tree_id"]) for r in catalog.rows if r["member"]]
    fit = _fitness_of(spark, base_dir, catalog, members)
    trees = read_table(spark, base_dir, "trees").select("tree_id", "model_id")
    mem = fit.join(trees, "tree_id")
    acc = _accepted(spark, base_dir).where("accepted").select(
        "model_id", "pair_id", F.col("child_correct").alias("correct"))
    return ev.select_survivors(mem, acc, read_table(spark, base_dir, "models"))


SELECT_SURVIVORS_SQL = _ACCEPT_CTE.replace(ROUTED_CTE, _FITNESS_CTE, 1) + """,
cand AS (
    SELECT model_id, tree_id, NULL::BIGINT AS pair_id, correct, 0 AS is_child FROM fit
    WHERE member
    UNION ALL
    SELECT model_id, NULL::BIGINT, pair_id, child_correct, 1 FROM acc
    WHERE child_correct > parent_correct
)
SELECT model_id, rank::INTEGER AS rank, tree_id, pair_id, correct FROM (
    SELECT c.*, m.num_trees, row_number() OVER (
        PARTITION BY c.model_id
        ORDER BY c.correct DESC, c.is_child DESC, c.pair_id DESC NULLS LAST,
                 c.tree_id DESC NULLS LAST) AS rank
    FROM cand c JOIN models m ON m.model_id = c.model_id)
WHERE rank <= num_trees"""


def crossover_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model and ordered member pair: root-side correct counts of the sub's subtrees."""
    return ev.crossover_counters(load_examples(spark, base_dir), load_catalog(spark, base_dir))


_COUNTERS_CTE = f"""
WITH RECURSIVE v AS ({VALID_FLOWS_SQL}),
mem AS (SELECT t.tree_id, t.model_id FROM trees t JOIN tree_nodes n
        ON n.tree_id = t.tree_id AND n.path = '' AND n.feature IS NOT NULL WHERE t.member),
""" + _routed("SELECT tree_id FROM mem", start="'L'", prefix="l") + ",\n" + \
    _routed("SELECT tree_id FROM mem", start="'R'", prefix="r") + """,
dir AS (SELECT v.flow_id, n.tree_id, coalesce(v.features[n.feature + 1] <= n.threshold, false) AS goes_left
        FROM v CROSS JOIN mem JOIN tree_nodes n ON n.tree_id = mem.tree_id AND n.path = ''),
ctr AS (
    SELECT a.model_id, a.tree_id AS root_id, b.tree_id AS sub_id,
           (SELECT count(*) FROM dir d JOIN lpred p ON p.flow_id = d.flow_id
            JOIN v ON v.flow_id = d.flow_id
            WHERE d.tree_id = a.tree_id AND d.goes_left AND p.tree_id = b.tree_id
              AND p.prediction = v.label)::BIGINT AS left_correct,
           (SELECT count(*) FROM dir d JOIN rpred p ON p.flow_id = d.flow_id
            JOIN v ON v.flow_id = d.flow_id
            WHERE d.tree_id = a.tree_id AND NOT d.goes_left AND p.tree_id = b.tree_id
              AND p.prediction = v.label)::BIGINT AS right_correct
    FROM mem a JOIN mem b ON a.model_id = b.model_id
)"""

CROSSOVER_COUNTERS_SQL = _COUNTERS_CTE + "\nSELECT * FROM ctr"


def descendant_fitness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correct count of every tree that exchanges could produce from a model's members."""
    return ev.descendant_fitness(crossover_counters(spark, base_dir))


DESCENDANT_FITNESS_SQL = _COUNTERS_CTE + """
SELECT l.model_id, l.root_id, l.sub_id AS left_id, r.sub_id AS right_id,
       (l.left_correct + r.right_correct)::BIGINT AS correct
FROM ctr l JOIN ctr r ON l.model_id = r.model_id AND l.root_id = r.root_id"""


def _evolve(spark: SparkSession, base_dir: str, generations: int | None, seed: int):
    """The valid flows, the saved models, and every generation evolved from their populations."""
    examples = load_examples(spark, base_dir)
    catalog = load_catalog(spark, base_dir)
    groups = []
    leaf_rows = []
    for e in catalog.populations():
        trees = catalog.compiled(e.tree_ids)
        groups.append((e.key[0], sorted(set(e.tree_ids))))
        leaf_rows += [(e.key[0], t, trees[t].root_is_leaf) for t in sorted(set(e.tree_ids))]
    counters = ev.crossover_counters(examples, catalog, groups).checkpoint()
    start = spark.createDataFrame(leaf_rows, "model_id bigint, tree_id bigint, leaf boolean")
    models = read_table(spark, base_dir, "models")
    return examples, catalog, ev.evolve(counters, start, models, generations, seed).checkpoint()


def evolve_population(spark: SparkSession, base_dir: str, generations: int | None = None,
                      seed: int = 42) -> DataFrame:
    """Evolve every model's population for its number of generations and report each one.

    One row per model and generation (0 is the saved population): members, the best and mean
    member correct counts, children accepted into it, and the hard vote's accuracy.
    """
    examples, catalog, history = _evolve(spark, base_dir, generations, seed)
    stats = history.groupBy("model_id", "generation").agg(
        F.count(F.lit(1)).alias("members"), F.max("correct").alias("best_correct"),
        F.avg("correct").alias("mean_correct"),
        F.count_if((F.col("born") == F.col("generation")) & (F.col("generation") > 0))
        .alias("accepted"))
    cells = ev.generation_confusion(examples, catalog, history, NUM_CLASSES)
    votes = cells.groupBy("model_id", "generation").agg(
        F.sum("n").alias("flows"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0))
        .alias("correct"))
    return (stats.join(votes, ["model_id", "generation"], "left")
            .select("model_id", "generation", "members", "best_correct", "mean_correct",
                    "accepted", F.col("correct").alias("vote_correct"), "flows",
                    F.try_divide(F.col("correct"), F.col("flows")).alias("vote_accuracy")))


def export_evolved_model(spark: SparkSession, base_dir: str, seed: int = 42, out_dir: str | None = None,
                         overwrite: bool = False) -> DataFrame:
    """The population that each model ends with, as complete trees, written and read back.

    Writes ``nodes`` and ``members`` under ``out_dir``. One row per node; ``member`` numbers a model's
    trees, best first, and ``correct`` is how many valid flows the whole tree classifies correctly."""
    _, catalog, history = _evolve(spark, base_dir, None, seed)
    last = Window.partitionBy("model_id")
    population = (history.withColumn("last", F.max("generation").over(last)).where("generation = last")
                  .withColumnRenamed("rank", "member"))
    target = out_dir or new_output_dir(spark, "evolved_model")
    mode = write_mode(spark, target, overwrite)
    ev.evolved_nodes(population, catalog.nodes_df).write.mode(mode).parquet(target + "/nodes")
    (population.select("model_id", "member", "generation", "correct", "root_id", "left_id", "right_id")
     .write.mode(mode).parquet(target + "/members"))
    return spark.read.parquet(target + "/nodes")


def load_evolved_model(spark: SparkSession, path: str) -> ModelCatalog:
    """The trees that ``export_evolved_model`` wrote, ready for scoring."""
    tree_id = F.struct("model_id", "member")
    members = spark.read.parquet(path + "/members")
    # A model-sized table: its rows are numbered in one window.
    numbered = members.select("model_id", "member", "generation", F.row_number().over(Window.orderBy(tree_id))
                              .cast("bigint").alias("tree_id"))
    nodes = spark.read.parquet(path + "/nodes").join(numbered.select("model_id", "member", "tree_id"), ["model_id", "member"])
    return ModelCatalog(numbered.select("tree_id", "model_id", F.lit(None).cast("int").alias("forest_no"), "generation",
                                        F.lit(True).alias("member")),
                        nodes.select("tree_id", "path", "feature", "threshold", "prediction"))


def score_evolved_model(spark: SparkSession, base_dir: str, seed: int = 42, out_dir: str | None = None,
                        overwrite: bool = False) -> DataFrame:
    """Evolve and save each population, load it back, and classify all usable flows, labeled or not."""
    target = out_dir or new_output_dir(spark, "evolved_predictions")
    mode = write_mode(spark, target, overwrite)
    export_evolved_model(spark, base_dir, seed, target + "/model", overwrite)
    votes = population_vote(usable_flows(read_table(spark, base_dir, "flows")), load_evolved_model(spark, target + "/model"))
    votes.select("model_id", "flow_id", "prediction").write.mode(mode).parquet(target + "/predictions")
    return spark.read.parquet(target + "/predictions")
