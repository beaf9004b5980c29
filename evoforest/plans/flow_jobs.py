"""Jobs over the labeled flow records: examples, quarantine, profiles, splits and exports.

Each job takes ``(spark, base_dir)`` where ``base_dir`` holds the ``flows`` table (and
``attack_classes`` where named). Jobs that must write a table write it under a fresh folder
of the session's output root (see ``evoforest.session``) unless given ``out_dir``, and return
what they read back. The ``*_SQL`` constants restate the result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evoforest.operators import splits
from evoforest.plans.common import VALID_FLOWS_SQL
from evoforest.session import new_output_dir, read_table, write_mode
from evoforest.sources import flows as fl


def _flows(spark, base_dir):
    return read_table(spark, base_dir, "flows")


def flow_examples(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid labeled examples, written as a table with the rejected-flow counts beside it."""
    flows = _flows(spark, base_dir)
    target = out_dir or new_output_dir(spark, "flow_examples")
    fl.flow_examples(flows).write.mode(write_mode(spark, target + "/examples", False)) \
        .parquet(target + "/examples")
    fl.rejection_counts(flows).write.mode(write_mode(spark, target + "/rejected", False)) \
        .parquet(target + "/rejected")
    return spark.read.parquet(target + "/examples").select("flow_id", "features", "label")


FLOW_EXAMPLES_SQL = f"SELECT flow_id, features, label FROM ({VALID_FLOWS_SQL})"


def quarantine_bad_flows(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         overwrite: bool = False) -> DataFrame:
    """Every distinct unusable flow with all its reasons, written apart from the examples."""
    target = out_dir or new_output_dir(spark, "quarantine")
    fl.quarantine_bad_flows(_flows(spark, base_dir)).write \
        .mode(write_mode(spark, target, overwrite)).parquet(target)
    return spark.read.parquet(target).select("flow_id", "capture_file", "label", "reasons")


QUARANTINE_BAD_FLOWS_SQL = """
WITH d AS (SELECT flow_id, any_value(capture_file) AS capture_file, any_value(label) AS label,
                  any_value(features) AS features FROM flows GROUP BY flow_id),
r AS (
    SELECT flow_id, capture_file, label, list_sort(list_filter([
        CASE WHEN label IS NOT NULL AND label NOT BETWEEN 0 AND 13 THEN 'bad_label' END,
        CASE WHEN features IS NOT NULL
              AND len(list_filter(features, lambda x: x IS NOT NULL AND NOT isfinite(x))) > 0
             THEN 'non_finite' END,
        CASE WHEN features IS NOT NULL
              AND len(list_filter(features, lambda x: x IS NULL)) > 0 THEN 'null_element' END,
        CASE WHEN features IS NULL THEN 'null_features' END,
        CASE WHEN label IS NULL THEN 'null_label' END,
        CASE WHEN features IS NOT NULL AND len(features) <> 20 THEN 'wrong_length' END
    ], lambda x: x IS NOT NULL)) AS reasons
    FROM d
)
SELECT * FROM r WHERE len(reasons) > 0"""


def dedup_flows(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                overwrite: bool = False) -> DataFrame:
    """One row per distinct flow_id with its copy count, written as a table."""
    target = out_dir or new_output_dir(spark, "dedup_flows")
    fl.dedup_flows(_flows(spark, base_dir)).write.mode(write_mode(spark, target, overwrite)) \
        .parquet(target)
    return spark.read.parquet(target).select("flow_id", "capture_file", "started_at",
                                             "dst_addr", "label", "copies")


DEDUP_FLOWS_SQL = """
SELECT flow_id, any_value(capture_file) AS capture_file, any_value(started_at) AS started_at,
       any_value(dst_addr) AS dst_addr, any_value(label) AS label, count(*)::BIGINT AS copies
FROM flows GROUP BY flow_id"""


def feature_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feature position: presence, nulls, NaN, infinities, negatives, zeros and range."""
    return fl.feature_quality(_flows(spark, base_dir))


FEATURE_QUALITY_SQL = """
WITH d AS (SELECT flow_id, any_value(features) AS features FROM flows GROUP BY flow_id),
e AS (SELECT i::INTEGER AS feature,
             CASE WHEN features IS NOT NULL AND len(features) > i THEN features[i + 1] END AS x,
             features IS NOT NULL AND len(features) > i AS present
      FROM d CROSS JOIN range(20) t(i))
SELECT feature, count(*) FILTER (WHERE present)::BIGINT AS present,
       count(*) FILTER (WHERE present AND x IS NULL)::BIGINT AS nulls,
       count(*) FILTER (WHERE isnan(x))::BIGINT AS nans,
       count(*) FILTER (WHERE x = 'Infinity'::DOUBLE)::BIGINT AS pos_inf,
       count(*) FILTER (WHERE x = '-Infinity'::DOUBLE)::BIGINT AS neg_inf,
       count(*) FILTER (WHERE isfinite(x) AND x < 0)::BIGINT AS negatives,
       count(*) FILTER (WHERE isfinite(x) AND x = 0)::BIGINT AS zeros,
       min(x) FILTER (WHERE isfinite(x)) AS min_value,
       max(x) FILTER (WHERE isfinite(x)) AS max_value
FROM e GROUP BY feature"""


def feature_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quantiles 0.01..0.99 of every feature over the valid flows."""
    return fl.feature_quantiles_approx(_flows(spark, base_dir))


def late_flow_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per capture file: rows, late rows, rows starting after arrival, and the largest lag."""
    return fl.late_flow_audit(_flows(spark, base_dir))


LATE_FLOW_AUDIT_SQL = """
WITH l AS (SELECT capture_file,
                  (epoch_us(ingested_at) - epoch_us(started_at)) / 1e6 AS lag FROM flows)
SELECT capture_file, count(*)::BIGINT AS rows, count(*) FILTER (WHERE lag > 7200)::BIGINT AS late,
       count(*) FILTER (WHERE lag < 0)::BIGINT AS future, max(lag)::DOUBLE AS max_lag_s
FROM l GROUP BY capture_file"""


def hot_destination_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Traffic per destination address, exact counts, the most frequent valid class, share."""
    return fl.hot_destination_profile(_flows(spark, base_dir),
                                      read_table(spark, base_dir, "attack_classes"))


HOT_DESTINATION_PROFILE_SQL = """
WITH d AS (SELECT flow_id, any_value(dst_addr) AS dst_addr, any_value(src_addr) AS src_addr,
                  any_value(label) AS label, any_value(features) AS features
           FROM flows GROUP BY flow_id),
t AS (SELECT d.*, (label BETWEEN 0 AND 13 AND len(features) = 20
                   AND len(list_filter(features, lambda x: x IS NULL OR NOT isfinite(x))) = 0)
                  IS TRUE AS valid, coalesce(a.is_attack, false) AS is_attack
      FROM d LEFT JOIN attack_classes a ON a.class_id = d.label),
top AS (SELECT dst_addr, label FROM (
          SELECT dst_addr, label, count(*) AS c FROM t WHERE valid GROUP BY ALL)
        QUALIFY row_number() OVER (PARTITION BY dst_addr ORDER BY c DESC, label) = 1)
SELECT t.dst_addr, count(*)::BIGINT AS flows, count(*) FILTER (WHERE valid)::BIGINT AS valid,
       count(*) FILTER (WHERE valid AND is_attack)::BIGINT AS attacks,
       count(DISTINCT src_addr)::BIGINT AS sources, any_value(top.label) AS top_class,
       count(*) / (SELECT count(*) FROM d) AS share
FROM t LEFT JOIN top ON top.dst_addr = t.dst_addr GROUP BY t.dst_addr"""


def distinct_sources_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per destination: valid flows and estimated distinct (attack) sources."""
    return fl.distinct_sources_approx(_flows(spark, base_dir))


def class_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid flows per class with attack / benign subtotals, a grand total and shares."""
    return fl.class_distribution(_flows(spark, base_dir),
                                 read_table(spark, base_dir, "attack_classes"))


CLASS_DISTRIBUTION_SQL = f"""
WITH v AS ({VALID_FLOWS_SQL}),
j AS (SELECT a.is_attack, a.class_id, a.class_name FROM v JOIN attack_classes a
      ON a.class_id = v.label),
g AS (SELECT is_attack, class_id, CASE WHEN grouping(class_id) = 0 THEN any_value(class_name) END
             AS class_name, count(*)::BIGINT AS flows
      FROM j GROUP BY ROLLUP (is_attack, class_id))
SELECT is_attack, class_id, class_name, flows,
       flows / (SELECT count(*) FROM j) AS share FROM g"""


def train_test_split(spark: SparkSession, base_dir: str, train_pct: float = 70.0,
                     seed: int = 42) -> DataFrame:
    """Valid flows with their side, a seeded hash of flow_id deciding it."""
    ex = fl.valid_flows(_flows(spark, base_dir))
    return splits.train_test_split(ex, train_pct, seed).select("flow_id", "label", "split")


def subsample_labeled(spark: SparkSession, base_dir: str, fraction: float = 0.5,
                      seed: int = 42, train_pct: float = 70.0) -> DataFrame:
    """A seeded fraction of the training flows, the rest left out as unlabeled."""
    ex = fl.valid_flows(_flows(spark, base_dir))
    train = splits.train_test_split(ex, train_pct, seed).where(F.col("split") == "train")
    return splits.subsample(train, fraction, seed).select("flow_id", "label")


def stratified_split(spark: SparkSession, base_dir: str, train_pct: float = 70.0,
                     seed: int = 42) -> DataFrame:
    """Valid flows split so that every class keeps its training share."""
    ex = fl.valid_flows(_flows(spark, base_dir)).select("flow_id", "label")
    return splits.stratified_split(ex, train_pct, seed).select("flow_id", "label", "split")


def examples_csv_schema() -> T.StructType:
    return T.StructType([T.StructField("flow_id", T.LongType())] +
                        [T.StructField(n, T.DoubleType()) for n in fl.FEATURE_NAMES] +
                        [T.StructField("label", T.IntegerType())])


def write_examples(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                   overwrite: bool = False) -> DataFrame:
    """Valid examples as headed CSV (one named column per feature, label last), read back."""
    ex = fl.valid_flows(_flows(spark, base_dir))
    wide = ex.select("flow_id", *[F.col("features").getItem(i).alias(n)
                                  for i, n in enumerate(fl.FEATURE_NAMES)], "label")
    target = out_dir or new_output_dir(spark, "examples_csv")
    wide.write.mode(write_mode(spark, target, overwrite)).option("header", True).csv(target)
    return (spark.read.option("header", True).schema(examples_csv_schema())
            .option("mode", "FAILFAST").csv(target))


WRITE_EXAMPLES_SQL = f"""
SELECT flow_id, {", ".join(f"features[{i + 1}] AS {n}" for i, n in enumerate(fl.FEATURE_NAMES))},
       label FROM ({VALID_FLOWS_SQL})"""
