"""Jobs that score the saved models on the valid labeled flows.

Each job takes ``(spark, base_dir)``, where ``base_dir`` holds the ``flows``, ``trees`` and
``tree_nodes`` tables (plus ``models`` and ``attack_classes`` where named), and returns a
DataFrame. The ``*_SQL`` constants restate what a job returns as DuckDB SQL over the same
tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evoforest.operators import metrics, scoring
from evoforest.plans.common import (POPULATION_VOTE_CTE, ROUTED_CTE, load_catalog,
                                    load_examples)
from evoforest.session import new_output_dir, read_table, write_mode
from evoforest.sources.flows import unlabeled_flows


def predict_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid flow routed through every saved tree: flow_id, tree_id, prediction."""
    return scoring.predict_trees(load_examples(spark, base_dir), load_catalog(spark, base_dir))


PREDICT_TREES_SQL = ROUTED_CTE + "\nSELECT flow_id, tree_id, prediction FROM pred"


def tree_fitness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each saved tree's correct count, the number of valid flows, and its accuracy."""
    return scoring.tree_fitness(load_examples(spark, base_dir), load_catalog(spark, base_dir))


TREE_FITNESS_SQL = ROUTED_CTE + """
SELECT t.tree_id, t.model_id,
       coalesce(sum(CASE WHEN p.prediction = v.label THEN 1 ELSE 0 END), 0)::BIGINT AS correct,
       (SELECT count(*) FROM v)::BIGINT AS total,
       CASE WHEN (SELECT count(*) FROM v) = 0 THEN NULL
            ELSE coalesce(sum(CASE WHEN p.prediction = v.label THEN 1 ELSE 0 END), 0)
                 / (SELECT count(*) FROM v) END AS accuracy
FROM trees t LEFT JOIN pred p ON p.tree_id = t.tree_id LEFT JOIN v ON v.flow_id = p.flow_id
GROUP BY t.tree_id, t.model_id"""


def per_tree_confusion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion cells of every saved tree on the valid flows."""
    return scoring.per_tree_confusion(load_examples(spark, base_dir),
                                      load_catalog(spark, base_dir))


PER_TREE_CONFUSION_SQL = ROUTED_CTE + """
SELECT p.tree_id, v.label, p.prediction, count(*)::BIGINT AS n
FROM pred p JOIN v ON v.flow_id = p.flow_id GROUP BY ALL"""


def population_vote(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard majority vote of each model's current population on every valid flow."""
    return scoring.population_vote(load_examples(spark, base_dir), load_catalog(spark, base_dir))


POPULATION_VOTE_SQL = POPULATION_VOTE_CTE + "\nSELECT model_id, flow_id, label, prediction FROM pv"


def forest_vote(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard majority vote of each trained forest on every valid flow."""
    return scoring.forest_vote(load_examples(spark, base_dir), load_catalog(spark, base_dir))


FOREST_VOTE_CTE = ROUTED_CTE + """,
ftally AS (
    SELECT t.model_id, t.forest_no, p.flow_id, p.prediction, count(*) AS c
    FROM pred p JOIN trees t ON t.tree_id = p.tree_id
    WHERE t.generation = 0 AND t.forest_no IS NOT NULL
    GROUP BY ALL
),
fv AS (
    SELECT w.model_id, w.forest_no, w.flow_id, v.label, w.prediction
    FROM (SELECT * FROM ftally
          QUALIFY row_number() OVER (PARTITION BY model_id, forest_no, flow_id
                                     ORDER BY c DESC, prediction) = 1) w
    JOIN v ON v.flow_id = w.flow_id
)"""

FOREST_VOTE_SQL = FOREST_VOTE_CTE + "\nSELECT model_id, forest_no, flow_id, label, prediction FROM fv"


def weighted_vote(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population vote where each member's vote counts its correct count."""
    return scoring.weighted_population_vote(load_examples(spark, base_dir),
                                            load_catalog(spark, base_dir))


WEIGHTED_VOTE_SQL = ROUTED_CTE + """,
fit AS (
    SELECT p.tree_id, sum(CASE WHEN p.prediction = v.label THEN 1 ELSE 0 END) AS w
    FROM pred p JOIN v ON v.flow_id = p.flow_id GROUP BY p.tree_id
),
classes AS (SELECT range::INTEGER AS c FROM range(14)),
mf AS (
    SELECT DISTINCT t.model_id, p.flow_id
    FROM pred p JOIN trees t ON t.tree_id = p.tree_id WHERE t.member
),
score AS (
    SELECT mf.model_id, mf.flow_id, classes.c,
           coalesce((SELECT sum(fit.w) FROM pred p JOIN trees t ON t.tree_id = p.tree_id
                     JOIN fit ON fit.tree_id = p.tree_id
                     WHERE t.member AND t.model_id = mf.model_id AND p.flow_id = mf.flow_id
                       AND p.prediction = classes.c), 0) AS s
    FROM mf CROSS JOIN classes
)
SELECT s.model_id, s.flow_id, v.label, s.c AS prediction, s.s::BIGINT AS score
FROM (SELECT * FROM score
      QUALIFY row_number() OVER (PARTITION BY model_id, flow_id ORDER BY s DESC, c) = 1) s
JOIN v ON v.flow_id = s.flow_id"""


def predict_unlabeled(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                      overwrite: bool = False) -> DataFrame:
    """Population votes for flows with usable features but no usable label, written as a table."""
    flows = read_table(spark, base_dir, "flows")
    catalog = load_catalog(spark, base_dir)
    votes = scoring.ensemble_votes(unlabeled_flows(flows), catalog, catalog.populations(),
                                   ["model_id"], keep=["flow_id"], keep_schema="flow_id bigint")
    target = out_dir or new_output_dir(spark, "unlabeled_predictions")
    votes.write.mode(write_mode(spark, target, overwrite)).parquet(target)
    return spark.read.parquet(target).select("model_id", "flow_id", "prediction")


PREDICT_UNLABELED_SQL = POPULATION_VOTE_CTE.replace(
    "FROM flows\nWHERE label BETWEEN 0 AND 13 AND len(features) = 20",
    "FROM flows\nWHERE (label IS NULL OR label NOT BETWEEN 0 AND 13) AND len(features) = 20"
) + "\nSELECT model_id, flow_id, prediction FROM pv"


def _population_pairs(spark: SparkSession, base_dir: str, columns=None) -> DataFrame:
    extra = list(columns or [])
    types = {"started_at": "timestamp", "dst_port": "int"}
    schema = ", ".join(["flow_id bigint", "label int"] + [f"{c} {types[c]}" for c in extra])
    return scoring.population_vote(load_examples(spark, base_dir, extra),
                                   load_catalog(spark, base_dir),
                                   keep=["flow_id", "label"] + extra, keep_schema=schema)


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long-form confusion counts of each model's population vote."""
    return metrics.confusion_matrix(_population_pairs(spark, base_dir), ["model_id"])


CONFUSION_MATRIX_SQL = POPULATION_VOTE_CTE + """
SELECT model_id, label, prediction, count(*)::BIGINT AS n FROM pv GROUP BY ALL"""


_CLASS_METRICS_CTE = POPULATION_VOTE_CTE + """,
conf AS (SELECT model_id, label, prediction, count(*) AS n FROM pv GROUP BY ALL),
act AS (SELECT model_id, label AS c, sum(n) AS n_actual,
               sum(CASE WHEN label = prediction THEN n ELSE 0 END) AS tp
        FROM conf GROUP BY ALL),
prd AS (SELECT model_id, prediction AS c, sum(n) AS n_pred FROM conf GROUP BY ALL),
tot AS (SELECT model_id, sum(n) AS big_n FROM conf GROUP BY ALL),
cm0 AS (
    SELECT a.model_id, a.c AS class_id, a.n_actual, a.tp, coalesce(p.n_pred, 0) - a.tp AS fp,
           tot.big_n
    FROM act a LEFT JOIN prd p ON p.model_id = a.model_id AND p.c = a.c
    JOIN tot ON tot.model_id = a.model_id
),
cm1 AS (
    SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
           tp / n_actual AS recall,
           CASE WHEN big_n = n_actual THEN NULL ELSE fp / (big_n - n_actual) END AS fpr
    FROM cm0
),
cm AS (
    SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
                   ELSE 2 * precision * recall / (precision + recall) END AS f1
    FROM cm1
)"""


def class_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model and actual class: precision, recall, false-positive rate and F1."""
    return metrics.class_metrics(_population_pairs(spark, base_dir), ["model_id"])


CLASS_METRICS_SQL = _CLASS_METRICS_CTE + """
SELECT model_id, class_id, n_actual::BIGINT AS n_actual, tp::BIGINT AS tp, fp::BIGINT AS fp,
       precision, recall, fpr, f1 FROM cm"""


def weighted_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model: accuracy and class-weighted precision, recall, F1 and FPR."""
    return metrics.weighted_metrics(_population_pairs(spark, base_dir), ["model_id"])


WEIGHTED_METRICS_SQL = _CLASS_METRICS_CTE + """
SELECT model_id, any_value(big_n)::BIGINT AS n, sum(tp) / any_value(big_n) AS accuracy,
       sum(precision * n_actual / big_n) AS weighted_precision,
       sum(recall * n_actual / big_n) AS weighted_recall,
       sum(f1 * n_actual / big_n) AS weighted_f1,
       CASE WHEN count(*) FILTER (WHERE fpr IS NULL) > 0 THEN NULL
            ELSE sum(fpr * n_actual / big_n) END AS weighted_fpr
FROM cm GROUP BY model_id"""


def attack_detection_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model: attack versus benign detections, misses, false alarms and rates."""
    return metrics.attack_detection_rates(_population_pairs(spark, base_dir),
                                          read_table(spark, base_dir, "attack_classes"))


ATTACK_DETECTION_RATES_SQL = POPULATION_VOTE_CTE + """,
tagged AS (
    SELECT pv.model_id, coalesce(a.is_attack, false) AS la, coalesce(b.is_attack, false) AS pa
    FROM pv LEFT JOIN attack_classes a ON a.class_id = pv.label
    LEFT JOIN attack_classes b ON b.class_id = pv.prediction
),
g AS (
    SELECT model_id,
           count(*) FILTER (WHERE la AND pa)::BIGINT AS detected,
           count(*) FILTER (WHERE la AND NOT pa)::BIGINT AS missed,
           count(*) FILTER (WHERE NOT la AND pa)::BIGINT AS false_alarms,
           count(*) FILTER (WHERE NOT la AND NOT pa)::BIGINT AS true_benign
    FROM tagged GROUP BY model_id
)
SELECT *, CASE WHEN detected + missed = 0 THEN NULL ELSE detected / (detected + missed) END
          AS detection_rate,
       CASE WHEN false_alarms + true_benign = 0 THEN NULL
            ELSE false_alarms / (false_alarms + true_benign) END AS false_alarm_rate
FROM g"""


def top_confusions(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ten most frequent misclassifications of each model's population vote."""
    return metrics.top_confusions(_population_pairs(spark, base_dir), k)


TOP_CONFUSIONS_SQL = POPULATION_VOTE_CTE + """,
off AS (SELECT model_id, label, prediction, count(*) AS n FROM pv
        WHERE label <> prediction GROUP BY ALL)
SELECT model_id, rank::INTEGER AS rank, label, prediction, n::BIGINT AS n FROM (
    SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY n DESC, label, prediction)
           AS rank FROM off) WHERE rank <= 10"""


def accuracy_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population-vote accuracy per model and UTC day of flow start."""
    pairs = _population_pairs(spark, base_dir, ["started_at"])
    # The UTC calendar day, whatever the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_micros("started_at") / 86_400_000_000).cast("int"))
    return (metrics.accuracy_by(pairs.withColumn("day", day), ["model_id", "day"])
            .select("model_id", "day", "flows", "correct", "accuracy"))


ACCURACY_BY_DAY_SQL = POPULATION_VOTE_CTE + """
SELECT model_id, CAST(timezone('UTC', started_at) AS DATE) AS day, count(*)::BIGINT AS flows,
       count(*) FILTER (WHERE prediction = label)::BIGINT AS correct,
       count(*) FILTER (WHERE prediction = label) / count(*) AS accuracy
FROM pv GROUP BY ALL"""


def accuracy_by_dst_port(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population-vote accuracy per model and destination port, with attack counts."""
    pairs = _population_pairs(spark, base_dir, ["dst_port"])
    out = metrics.accuracy_by(pairs, ["model_id", "dst_port"],
                              [F.count_if(F.col("label") != 0).alias("attack_flows")])
    return out.select("model_id", "dst_port", "flows", "correct", "accuracy", "attack_flows")


ACCURACY_BY_DST_PORT_SQL = POPULATION_VOTE_CTE + """
SELECT model_id, dst_port, count(*)::BIGINT AS flows,
       count(*) FILTER (WHERE prediction = label)::BIGINT AS correct,
       count(*) FILTER (WHERE prediction = label) / count(*) AS accuracy,
       count(*) FILTER (WHERE label <> 0)::BIGINT AS attack_flows
FROM pv GROUP BY ALL"""


def compare_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank every saved model by its population vote's accuracy on the same valid flows."""
    pairs = _population_pairs(spark, base_dir)
    acc = pairs.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("flows"),
        F.count_if(F.col("label") == F.col("prediction")).alias("correct"))
    members = (read_table(spark, base_dir, "trees").groupBy("model_id")
               .agg(F.count_if("member").alias("members")))
    models = read_table(spark, base_dir, "models").select("model_id")
    joined = (models.join(members, "model_id", "left").join(acc, "model_id", "left")
              .select("model_id",
                      F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
                      F.coalesce("flows", F.lit(0)).cast("bigint").alias("flows"),
                      F.coalesce("correct", F.lit(0)).cast("bigint").alias("correct")))
    joined = joined.withColumn("accuracy", F.try_divide(F.col("correct"), F.col("flows")))
    # The models table is the small catalog of saved models, so one ranking window is cheap.
    w = Window.orderBy(F.desc_nulls_last("accuracy"), "model_id")
    return joined.withColumn("rank", F.row_number().over(w).cast("int"))


COMPARE_MODELS_SQL = POPULATION_VOTE_CTE + """,
acc AS (SELECT model_id, count(*) AS flows, count(*) FILTER (WHERE label = prediction) AS correct
        FROM pv GROUP BY model_id),
mem AS (SELECT model_id, count(*) FILTER (WHERE member) AS members FROM trees GROUP BY model_id),
j AS (
    SELECT m.model_id, coalesce(mem.members, 0)::BIGINT AS members,
           coalesce(acc.flows, 0)::BIGINT AS flows, coalesce(acc.correct, 0)::BIGINT AS correct,
           CASE WHEN coalesce(acc.flows, 0) = 0 THEN NULL ELSE acc.correct / acc.flows END
           AS accuracy
    FROM models m LEFT JOIN mem ON mem.model_id = m.model_id
    LEFT JOIN acc ON acc.model_id = m.model_id
)
SELECT *, row_number() OVER (ORDER BY accuracy DESC NULLS LAST, model_id)::INTEGER AS rank FROM j"""


def pairwise_tree_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each pair of a model's members agrees, and how often both are right."""
    return scoring.pairwise_tree_agreement(load_examples(spark, base_dir),
                                           load_catalog(spark, base_dir))


PAIRWISE_TREE_AGREEMENT_SQL = ROUTED_CTE + """,
mp AS (SELECT t.model_id, p.flow_id, p.tree_id, p.prediction, v.label
       FROM pred p JOIN trees t ON t.tree_id = p.tree_id JOIN v ON v.flow_id = p.flow_id
       WHERE t.member),
prs AS (SELECT a.model_id, a.tree_id AS tree_a, b.tree_id AS tree_b
        FROM trees a JOIN trees b ON a.model_id = b.model_id AND a.tree_id < b.tree_id
        WHERE a.member AND b.member)
SELECT prs.model_id, prs.tree_a, prs.tree_b,
       count(x.flow_id) FILTER (WHERE x.prediction = y.prediction)::BIGINT AS agree,
       count(x.flow_id) FILTER (WHERE x.prediction = x.label AND y.prediction = y.label)::BIGINT
       AS both_correct,
       CASE WHEN (SELECT count(*) FROM v) = 0 THEN NULL
            ELSE count(x.flow_id) FILTER (WHERE x.prediction = y.prediction)
                 / (SELECT count(*) FROM v) END AS agreement
FROM prs LEFT JOIN mp x ON x.tree_id = prs.tree_a
LEFT JOIN mp y ON y.tree_id = prs.tree_b AND y.flow_id = x.flow_id
GROUP BY ALL"""


def mislabeled_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid flows whose label every member of a model contradicts with one shared class."""
    return scoring.mislabeled_candidates(load_examples(spark, base_dir),
                                         load_catalog(spark, base_dir))


MISLABELED_CANDIDATES_SQL = ROUTED_CTE + """,
mp AS (SELECT t.model_id, p.flow_id, p.prediction
       FROM pred p JOIN trees t ON t.tree_id = p.tree_id WHERE t.member),
big AS (SELECT model_id FROM trees WHERE member GROUP BY model_id HAVING count(*) >= 2)
SELECT mp.model_id, mp.flow_id, any_value(v.label) AS label, min(mp.prediction) AS prediction
FROM mp JOIN big ON big.model_id = mp.model_id JOIN v ON v.flow_id = mp.flow_id
GROUP BY mp.model_id, mp.flow_id
HAVING min(mp.prediction) = max(mp.prediction) AND min(mp.prediction) <> any_value(v.label)"""


def forest_stage_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and weighted metrics of every trained forest's vote."""
    pairs = scoring.forest_vote(load_examples(spark, base_dir), load_catalog(spark, base_dir))
    return metrics.weighted_metrics(pairs, ["model_id", "forest_no"])


FOREST_STAGE_METRICS_SQL = FOREST_VOTE_CTE + """,
conf AS (SELECT model_id, forest_no, label, prediction, count(*) AS n FROM fv GROUP BY ALL),
act AS (SELECT model_id, forest_no, label AS c, sum(n) AS n_actual,
               sum(CASE WHEN label = prediction THEN n ELSE 0 END) AS tp
        FROM conf GROUP BY ALL),
prd AS (SELECT model_id, forest_no, prediction AS c, sum(n) AS n_pred FROM conf GROUP BY ALL),
tot AS (SELECT model_id, forest_no, sum(n) AS big_n FROM conf GROUP BY ALL),
cm0 AS (
    SELECT a.*, coalesce(p.n_pred, 0) - a.tp AS fp, tot.big_n
    FROM act a LEFT JOIN prd p ON p.model_id = a.model_id AND p.forest_no = a.forest_no
                              AND p.c = a.c
    JOIN tot ON tot.model_id = a.model_id AND tot.forest_no = a.forest_no
),
cm1 AS (
    SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
           tp / n_actual AS recall,
           CASE WHEN big_n = n_actual THEN NULL ELSE fp / (big_n - n_actual) END AS fpr
    FROM cm0
),
cm AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
                      ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM cm1)
SELECT model_id, forest_no, any_value(big_n)::BIGINT AS n, sum(tp) / any_value(big_n) AS accuracy,
       sum(precision * n_actual / big_n) AS weighted_precision,
       sum(recall * n_actual / big_n) AS weighted_recall,
       sum(f1 * n_actual / big_n) AS weighted_f1,
       CASE WHEN count(*) FILTER (WHERE fpr IS NULL) > 0 THEN NULL
            ELSE sum(fpr * n_actual / big_n) END AS weighted_fpr
FROM cm GROUP BY model_id, forest_no"""
