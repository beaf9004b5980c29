"""Jobs over the experiment results archive (the ``results`` table under ``base_dir``).

Each returns the table behind one chart of the experiment comparison. The ``*_SQL``
constants restate the results in DuckDB SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evoforest.operators import analysis as an
from evoforest.session import read_table


def _clean(spark, base_dir):
    return an.clean_results(read_table(spark, base_dir, "results"))


def _labeled(spark, base_dir):
    return an.label_stages(_clean(spark, base_dir))


def clean_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """The archive with fixed types and the few bad encodings repaired."""
    return _clean(spark, base_dir)


CLEAN_RESULTS_SQL = r"""
SELECT regexp_replace(name, '^\s+|\s+$', '', 'g') AS name,
       CASE WHEN accuracy BETWEEN 0 AND 1 THEN accuracy END AS accuracy,
       algo, num_trees, num_forests,
       CASE WHEN training_split <= 1 THEN training_split * 100 ELSE training_split END
       AS training_split
FROM results"""

_LABELED_SQL = r"""
WITH c AS (""" + CLEAN_RESULTS_SQL + r"""),
n AS (SELECT *, upper(regexp_replace(name, '\s+', ' ', 'g')) AS norm FROM c),
k AS (
    SELECT *,
        CASE WHEN regexp_matches(norm, '^(?:RANDOM FORES?T ?|RF ?)(\d+)$') THEN 'forest'
             WHEN norm IN ('BEST TREES SELECTION MODEL', 'BTSM') THEN 'selection'
             WHEN regexp_matches(norm, '^(?:GENERATION ?- ?|G ?)(\d+)$') THEN 'generation'
        END AS kind,
        CASE WHEN regexp_matches(norm, '^(?:RANDOM FORES?T ?|RF ?)(\d+)$')
             THEN TRY_CAST(regexp_extract(norm, '^(?:RANDOM FORES?T ?|RF ?)(\d+)$', 1) AS INTEGER)
             WHEN regexp_matches(norm, '^(?:GENERATION ?- ?|G ?)(\d+)$')
             THEN TRY_CAST(regexp_extract(norm, '^(?:GENERATION ?- ?|G ?)(\d+)$', 1) AS INTEGER)
        END AS no
    FROM n
),
s AS (
    SELECT *, CASE WHEN kind = 'forest' AND no IS NOT NULL THEN 'RF' || no
                   WHEN kind = 'selection' THEN 'BTSM'
                   WHEN kind = 'generation' AND no IS NOT NULL THEN 'G' || no END AS stage
    FROM k
),
labeled AS (
    SELECT name, accuracy, algo, num_trees, num_forests, training_split,
           CASE WHEN stage IS NOT NULL THEN kind END AS stage_kind,
           CASE WHEN stage IS NOT NULL THEN no END AS stage_no, stage,
           CASE WHEN stage IS NULL THEN NULL WHEN kind = 'forest' THEN least(no, 999999999)
                WHEN kind = 'selection' THEN 1000000000
                ELSE 1000000001 + least(no, 999999999) END::INTEGER AS stage_order
    FROM s
)"""


def label_stages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned archive with each stage name recoded to RFi, BTSM or Gg and ordered."""
    return _labeled(spark, base_dir)


LABEL_STAGES_SQL = _LABELED_SQL + "\nSELECT * FROM labeled"


def select_stages(spark: SparkSession, base_dir: str,
                  stages: Sequence[str] = ("BTSM", "G15")) -> DataFrame:
    """Archive rows whose recoded stage is in the given list."""
    return an.select_stages(_labeled(spark, base_dir), stages)


SELECT_STAGES_SQL = _LABELED_SQL + """
SELECT name, accuracy, algo, num_trees, num_forests, training_split, stage FROM labeled
WHERE stage IN ('BTSM', 'G15')"""


def natural_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct tree and forest counts in numeric order, for ordering chart axes."""
    return an.natural_levels(_clean(spark, base_dir))


NATURAL_LEVELS_SQL = "WITH c AS (" + CLEAN_RESULTS_SQL + """),
v AS (SELECT DISTINCT 'num_trees' AS field, num_trees AS value FROM c WHERE num_trees IS NOT NULL
      UNION ALL
      SELECT DISTINCT 'num_forests', num_forests FROM c WHERE num_forests IS NOT NULL)
SELECT field, value, dense_rank() OVER (PARTITION BY field ORDER BY value)::INTEGER AS level
FROM v"""


def accuracy_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy per stage of every run series, with the stage order."""
    return an.accuracy_curve(_labeled(spark, base_dir))


ACCURACY_CURVE_SQL = _LABELED_SQL + """
SELECT algo, num_trees, num_forests, training_split, stage, stage_order, accuracy
FROM labeled WHERE stage IS NOT NULL AND accuracy IS NOT NULL"""


def _box_sql(where: str, keys: Sequence[str]) -> str:
    k = ", ".join(keys)
    nn = " AND ".join(f"{c} IS NOT NULL" for c in keys)
    return _LABELED_SQL + f""",
r AS (SELECT {k}, accuracy AS v FROM labeled WHERE accuracy IS NOT NULL AND {nn} AND ({where})),
q AS (SELECT {k}, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM r GROUP BY {k}),
b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT {", ".join("b." + c for c in keys)}, any_value(b.n)::BIGINT AS n, any_value(b.q1) AS q1,
       any_value(b.median) AS median, any_value(b.q3) AS q3,
       min(r.v) FILTER (WHERE r.v BETWEEN b.lo AND b.hi) AS whisker_low,
       max(r.v) FILTER (WHERE r.v BETWEEN b.lo AND b.hi) AS whisker_high,
       count(*) FILTER (WHERE r.v < b.lo OR r.v > b.hi)::BIGINT AS outliers
FROM r JOIN b USING ({k}) GROUP BY {", ".join("b." + c for c in keys)}"""


def box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot statistics of accuracy per algorithm series."""
    return an.box_stats(_labeled(spark, base_dir), ["algo"])


BOX_STATS_SQL = _box_sql("true", ["algo"])


def accuracy_by_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy distribution per stage, tree and forest counts pooled."""
    return an.box_stats(_labeled(spark, base_dir), ["stage"])


ACCURACY_BY_STAGE_SQL = _box_sql("true", ["stage"])


def accuracy_by_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy distribution per training split, tree count and forest count."""
    return an.box_stats(_labeled(spark, base_dir),
                        ["training_split", "num_trees", "num_forests"])


ACCURACY_BY_GRID_SQL = _box_sql("true", ["training_split", "num_trees", "num_forests"])


def accuracy_by_forests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy distribution per training split, stage and forest count."""
    return an.box_stats(_labeled(spark, base_dir), ["training_split", "stage", "num_forests"])


ACCURACY_BY_FORESTS_SQL = _box_sql("true", ["training_split", "stage", "num_forests"])


def accuracy_before_after(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy distribution of the selection stage against generation 15."""
    rows = an.select_stages(_labeled(spark, base_dir), ["BTSM", "G15"])
    return an.box_stats(rows, ["training_split", "stage", "num_forests"])


ACCURACY_BEFORE_AFTER_SQL = _box_sql("stage IN ('BTSM', 'G15')",
                                     ["training_split", "stage", "num_forests"])

EARLY_LATE_STAGES = ["BTSM", "G1", "G2", "G14", "G15"]


def accuracy_by_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy distribution per split, stage and tree count, early and late generations."""
    rows = an.select_stages(_labeled(spark, base_dir), EARLY_LATE_STAGES)
    return an.box_stats(rows, ["training_split", "stage", "num_trees"])


ACCURACY_BY_TREES_SQL = _box_sql("stage IN ('BTSM', 'G1', 'G2', 'G14', 'G15')",
                                 ["training_split", "stage", "num_trees"])


def rank_configs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Algorithm settings ranked by median accuracy after fifteen generations."""
    return an.rank_configs(_labeled(spark, base_dir))


RANK_CONFIGS_SQL = f"""
SELECT algo, num_trees, num_forests, training_split, n, median,
       row_number() OVER (ORDER BY median DESC, algo, num_trees, num_forests,
                          training_split)::INTEGER AS rank
FROM ({_box_sql("stage = 'G15'", ["algo", "num_trees", "num_forests", "training_split"])}) bs"""
