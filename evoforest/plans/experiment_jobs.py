"""Jobs over experiment bookkeeping: run arguments, stage reports, the results table and raw
labeled CSV exports.

Inputs are the ``runs``, ``stage_reports`` and ``flow_lines`` tables under ``base_dir``.
Jobs that must write tables write them under a fresh folder of the session's output root
unless given ``out_dir``. The ``*_SQL`` constants restate fixed results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evoforest.operators.analysis import stage_columns
from evoforest.session import new_output_dir, read_table, write_mode
from evoforest.sources import csv_lines, reports, runs as rn


def validate_run_args(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run's typed, validated settings, or the first argument that fails."""
    return rn.validate_run_args(read_table(spark, base_dir, "runs"))


_ARGS_CTE = r"""
WITH a AS (SELECT run_id, len(args) AS n, list_transform(args, lambda x: trim(x)) AS t FROM runs),
c AS (
    SELECT run_id, n, t,
        regexp_full_match(t[1], '[0-9]+') AND TRY_CAST(t[1] AS INTEGER) >= 1 AS ok1,
        regexp_full_match(t[2], '[0-9]+') AND TRY_CAST(t[2] AS INTEGER) >= 1 AS ok2,
        regexp_full_match(t[3], '[0-9]+') AND TRY_CAST(t[3] AS INTEGER) >= 1 AS ok3,
        lower(t[4]) IN ('gini', 'entropy') AS ok4,
        regexp_full_match(t[5], '[0-9]+') AND TRY_CAST(t[5] AS INTEGER) BETWEEN 0 AND 30 AS ok5,
        regexp_full_match(t[6], '[0-9]+') AND TRY_CAST(t[6] AS INTEGER) >= 2 AS ok6,
        t[7] <> '' AS ok7, t[8] <> '' AS ok8,
        regexp_full_match(t[9], '[0-9]+') AND TRY_CAST(t[9] AS INTEGER) >= 0 AS ok9,
        lower(t[10]) IN ('auto', 'all', 'sqrt', 'log2', 'onethird') AS ok10,
        regexp_full_match(t[11], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
          AND TRY_CAST(t[11] AS DOUBLE) > 0 AND TRY_CAST(t[11] AS DOUBLE) < 100 AS ok11
    FROM a
),
r AS (
    SELECT *, CASE WHEN n <> 11 THEN 'arity'
        WHEN NOT coalesce(ok1, false) THEN 'num_classes'
        WHEN NOT coalesce(ok2, false) THEN 'num_trees'
        WHEN NOT coalesce(ok3, false) THEN 'num_forests'
        WHEN NOT coalesce(ok4, false) THEN 'impurity'
        WHEN NOT coalesce(ok5, false) THEN 'max_depth'
        WHEN NOT coalesce(ok6, false) THEN 'max_bins'
        WHEN NOT coalesce(ok7, false) THEN 'input_path'
        WHEN NOT coalesce(ok8, false) THEN 'output_name'
        WHEN NOT coalesce(ok9, false) THEN 'generations'
        WHEN NOT coalesce(ok10, false) THEN 'subset_strategy'
        WHEN NOT coalesce(ok11, false) THEN 'training_split' END AS reason
    FROM c
),
va AS (
    SELECT run_id, reason IS NULL AS valid, reason,
        CASE WHEN reason IS NULL THEN t[1]::INTEGER END AS num_classes,
        CASE WHEN reason IS NULL THEN t[2]::INTEGER END AS num_trees,
        CASE WHEN reason IS NULL THEN t[3]::INTEGER END AS num_forests,
        CASE WHEN reason IS NULL THEN lower(t[4]) END AS impurity,
        CASE WHEN reason IS NULL THEN t[5]::INTEGER END AS max_depth,
        CASE WHEN reason IS NULL THEN t[6]::INTEGER END AS max_bins,
        CASE WHEN reason IS NULL THEN t[7] END AS input_path,
        CASE WHEN reason IS NULL THEN t[8] END AS output_name,
        CASE WHEN reason IS NULL THEN t[9]::INTEGER END AS generations,
        CASE WHEN reason IS NULL THEN lower(t[10]) END AS subset_strategy,
        CASE WHEN reason IS NULL THEN t[11]::DOUBLE END AS training_split
    FROM r
)"""

VALIDATE_RUN_ARGS_SQL = _ARGS_CTE + "\nSELECT * FROM va"


def latest_run_per_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each output name, the run whose reports count after restarts and resubmissions."""
    return rn.latest_run_per_output(read_table(spark, base_dir, "runs"))


LATEST_RUN_PER_OUTPUT_SQL = _ARGS_CTE + """
SELECT va.output_name,
       arg_max(va.run_id, (r.status = 'finished', r.submitted_at, va.run_id)) AS chosen_run_id,
       count(*)::BIGINT AS attempts, count(*) FILTER (WHERE r.status = 'finished')::BIGINT
       AS finished
FROM va JOIN runs r ON r.run_id = va.run_id WHERE va.valid GROUP BY va.output_name"""


def run_duration_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run durations and outcomes per status."""
    return rn.run_duration_stats(read_table(spark, base_dir, "runs"))


RUN_DURATION_STATS_SQL = """
WITH f AS (SELECT args, min(submitted_at) AS first_at FROM runs GROUP BY args),
t AS (SELECT r.status, (epoch_us(r.ended_at) - epoch_us(r.submitted_at)) / 1e6 AS d,
             r.submitted_at > f.first_at AS resub
      FROM runs r JOIN f ON f.args = r.args)
SELECT status, count(*)::BIGINT AS runs, count(d)::BIGINT AS with_end,
       quantile_cont(d, 0.5) AS median_s, max(d) AS max_s,
       count(*) FILTER (WHERE resub)::BIGINT AS resubmitted
FROM t GROUP BY status"""


def parse_stage_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stage report block parsed into typed stage metrics and its confusion matrix."""
    return reports.parse_stage_reports(read_table(spark, base_dir, "stage_reports"))


_PARSED_CTE = r"""
WITH b AS (SELECT run_id, stage_seq, any_value(block) AS block FROM stage_reports
           GROUP BY run_id, stage_seq),
p AS (
    SELECT run_id, stage_seq,
        CASE WHEN regexp_matches(block, '^Name=[^\n]*\n')
             THEN trim(regexp_extract(block, '^Name=([^\n]*)\n', 1)) END AS name,
        """ + ",\n        ".join(
    f"""CASE WHEN isnan(TRY_CAST(trim(regexp_extract(block, '(?m)^{k}=([^\\n]*)\\n', 1)) AS DOUBLE))
             THEN NULL ELSE TRY_CAST(trim(regexp_extract(block, '(?m)^{k}=([^\\n]*)\\n', 1))
             AS DOUBLE) END AS {c}""" for k, c in reports.KEYS) + r""",
        regexp_matches(block, '(?m)^WeightedFalsePositiveRate=[^\n]*\n\z') AS complete,
        CASE WHEN regexp_matches(block,
                  '(?s)Confusion matrix \(predicted classes are in columns\):\n(.*?)\nAccuracy=')
             THEN list_transform(string_split(regexp_extract(block,
                  '(?s)Confusion matrix \(predicted classes are in columns\):\n(.*?)\nAccuracy=', 1),
                  chr(10)), lambda r: list_transform(regexp_split_to_array(trim(r), ' +'),
                  lambda x: TRY_CAST(x AS DOUBLE)::BIGINT)) END AS matrix
    FROM b
)"""

PARSE_STAGE_REPORTS_SQL = _PARSED_CTE + "\nSELECT * FROM p"


def recompute_report_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics recomputed from each printed matrix, flagging blocks whose values disagree."""
    return reports.recompute_report_metrics(parse_stage_reports(spark, base_dir))


def stage_timing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: reported stages and training time, from the parsed blocks."""
    return reports.stage_timing(parse_stage_reports(spark, base_dir))


STAGE_TIMING_SQL = _PARSED_CTE + """
SELECT run_id, count(DISTINCT stage_seq)::BIGINT AS stages,
       count(*) FILTER (WHERE complete)::BIGINT AS complete_stages,
       coalesce(sum(training_time), 0.0) AS train_s,
       arg_max(stage_seq, (training_time, -stage_seq)) FILTER (WHERE training_time IS NOT NULL)
         AS slowest_seq,
       max(training_time) AS slowest_s
FROM p GROUP BY run_id"""


def results_frame(stage_reports: DataFrame, runs: DataFrame) -> DataFrame:
    """Each complete reported stage with a numeric accuracy, joined to its run's settings."""
    parsed = reports.parse_stage_reports(stage_reports).where(
        F.col("complete") & F.col("accuracy").isNotNull())
    settings = rn.validate_run_args(runs).where("valid")
    algo = rn.algo_label(F.col("impurity"), F.col("max_depth"), F.col("max_bins"),
                         F.col("subset_strategy"))
    return (parsed.join(settings, "run_id")
            .select("run_id", "stage_seq", "name", "accuracy", algo.alias("algo"), "num_trees",
                    "num_forests", "training_split", "generations"))


RESULTS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("stage_seq", T.IntegerType()),
    T.StructField("name", T.StringType()), T.StructField("accuracy", T.DoubleType()),
    T.StructField("algo", T.StringType()), T.StructField("num_trees", T.IntegerType()),
    T.StructField("num_forests", T.IntegerType()),
    T.StructField("training_split", T.DoubleType()),
    T.StructField("generations", T.IntegerType())])


def results_table(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                  overwrite: bool = False) -> DataFrame:
    """The experiment results table, written as CSV and read back by name with fixed types."""
    df = results_frame(read_table(spark, base_dir, "stage_reports"),
                       read_table(spark, base_dir, "runs"))
    target = out_dir or new_output_dir(spark, "results_table")
    df.write.mode(write_mode(spark, target, overwrite)).option("header", True).csv(target)
    back = spark.read.option("header", True).option("mode", "FAILFAST").csv(target)
    return back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RESULTS_SCHEMA])


RESULTS_TABLE_SQL = _PARSED_CTE + "," + _ARGS_CTE.replace("WITH a AS", "a AS", 1) + """
SELECT p.run_id, p.stage_seq, p.name, p.accuracy,
       concat_ws('-', va.impurity, 'd' || va.max_depth, 'b' || va.max_bins, va.subset_strategy)
       AS algo, va.num_trees, va.num_forests, va.training_split, va.generations
FROM p JOIN va ON va.run_id = p.run_id
WHERE va.valid AND p.complete AND p.accuracy IS NOT NULL"""


def _results(spark, base_dir):
    return results_frame(read_table(spark, base_dir, "stage_reports"),
                         read_table(spark, base_dir, "runs"))


def best_stage_per_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, the stage with the highest reported accuracy (ties to the earlier stage)."""
    r = _results(spark, base_dir)
    best = F.max(F.struct(F.col("accuracy"), -F.col("stage_seq"), F.col("name")))
    return (r.groupBy("run_id").agg(best.alias("b"), F.count(F.lit(1)).alias("stages"))
            .select("run_id", (-F.col("b.col2")).cast("int").alias("stage_seq"),
                    F.col("b.name").alias("name"), F.col("b.accuracy").alias("accuracy"),
                    "stages"))


BEST_STAGE_PER_RUN_SQL = "WITH rt AS (SELECT * FROM (" + RESULTS_TABLE_SQL + """)) SELECT run_id,
       arg_max(stage_seq, (accuracy, -stage_seq)) AS stage_seq,
       arg_max(name, (accuracy, -stage_seq)) AS name, max(accuracy) AS accuracy,
       count(*)::BIGINT AS stages
FROM rt GROUP BY run_id"""


def generation_gain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: last generation's accuracy against the selection stage's."""
    r = _results(spark, base_dir)
    kind, no, _, _ = stage_columns(F.col("name"))
    r = r.select("run_id", "stage_seq", "accuracy", kind.alias("kind"), no.alias("no"))
    sel = (r.where(F.col("kind") == "selection").groupBy("run_id")
           .agg(F.max(F.struct("stage_seq", "accuracy")).alias("s"))
           .select("run_id", F.col("s.accuracy").alias("btsm_accuracy")))
    gen = (r.where(F.col("kind") == "generation").groupBy("run_id")
           .agg(F.max(F.struct("no", "stage_seq", "accuracy")).alias("g"),
                F.max("accuracy").alias("best_generation_accuracy"))
           .select("run_id", F.col("g.no").cast("int").alias("last_generation"),
                   F.col("g.accuracy").alias("last_accuracy"), "best_generation_accuracy"))
    return (sel.join(gen, "run_id")
            .select("run_id", "btsm_accuracy", "last_generation", "last_accuracy",
                    (F.col("last_accuracy") - F.col("btsm_accuracy")).alias("gain"),
                    "best_generation_accuracy"))


def ingest_labeled_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       overwrite: bool = False) -> DataFrame:
    """Parse raw CSV export lines; write valid examples, quarantined lines and line counts."""
    lines = read_table(spark, base_dir, "flow_lines")
    target = out_dir or new_output_dir(spark, "labeled_csv")
    mode = write_mode(spark, target, overwrite)
    staged = new_output_dir(spark, "parsed_lines")
    csv_lines.parse_lines(lines).write.parquet(staged)
    parsed = spark.read.parquet(staged)
    csv_lines.valid_examples(parsed).write.mode(mode).parquet(target + "/examples")
    csv_lines.quarantine(parsed).write.mode(mode).parquet(target + "/quarantine")
    examples = spark.read.parquet(target + "/examples")
    bad = spark.read.parquet(target + "/quarantine")
    counts = (lines.agg(F.count(F.lit(1)).alias("lines_read"))
              .withColumn("valid", F.lit(examples.count()))
              .withColumn("quarantined", F.lit(bad.count())))
    counts.write.mode(mode).parquet(target + "/counts")
    return examples.select("file_path", "line_no", "features", "label")


def ingest_csv_folder(spark: SparkSession, folder: str, out_dir: str | None = None,
                      overwrite: bool = False, on_invalid: str = "quarantine") -> DataFrame:
    """Read every labeled CSV file of a folder, each with its own header, as typed examples.

    Writes ``examples`` (returned: ``file_path, features, label``), ``quarantine`` (invalid lines with
    file and reason) and ``counts`` (lines read, valid and quarantined per file). With ``on_invalid``
    'error' an invalid line fails the job before any example is written."""
    if on_invalid not in ("quarantine", "error"):
        raise ValueError("on_invalid must be 'quarantine' or 'error'")
    target = out_dir or new_output_dir(spark, "csv_folder")
    mode = write_mode(spark, target, overwrite)
    lines = csv_lines.read_folder(spark, folder)
    staged = new_output_dir(spark, "parsed_lines")
    csv_lines.parse_lines(lines).write.parquet(staged)
    parsed = spark.read.parquet(staged)
    bad = parsed.where("reason IS NOT NULL").select("file_path", "line", "reason")
    if on_invalid == "error" and (first := bad.first()):
        raise ValueError(f"invalid line in {first['file_path']}: {first['reason']}")
    parsed.where("reason IS NULL").select("file_path", "features", "label").write.mode(mode).parquet(target + "/examples")
    bad.write.mode(mode).parquet(target + "/quarantine")
    per_file = parsed.groupBy("file_path").agg(F.count_if(F.col("reason").isNull()).alias("valid"),
                                               F.count("reason").alias("quarantined"))
    (lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("lines_read")).join(per_file, "file_path", "left")
     .na.fill(0).write.mode(mode).parquet(target + "/counts"))
    return spark.read.parquet(target + "/examples")


INGEST_LABELED_CSV_SQL = r"""
WITH l AS (SELECT file_path, line_no, regexp_replace(line, '\r$', '') AS t FROM flow_lines),
d AS (SELECT *, list_transform(string_split(t, ','), lambda x: trim(x)) AS f FROM l
      WHERE trim(t) <> '' AND t <> '""" + csv_lines.HEADER + r"""'),
ok AS (
    SELECT * FROM d WHERE len(f) = 21
      AND len(list_filter(f[1:20], lambda x: NOT coalesce(
            regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(TRY_CAST(x AS DOUBLE)), false))) = 0
      AND regexp_full_match(f[21], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND TRY_CAST(f[21] AS DOUBLE) = floor(TRY_CAST(f[21] AS DOUBLE))
      AND TRY_CAST(f[21] AS DOUBLE) BETWEEN 0 AND 13
)
SELECT file_path, line_no, list_transform(f[1:20], lambda x: x::DOUBLE) AS features,
       f[21]::DOUBLE::INTEGER AS label FROM ok"""


GENERATION_GAIN_SQL = r"""
WITH rt AS (SELECT * FROM (""" + RESULTS_TABLE_SQL + r""")),
k AS (SELECT run_id, stage_seq, accuracy,
             upper(regexp_replace(regexp_replace(name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))
             AS norm FROM rt),
c AS (SELECT *, CASE WHEN norm IN ('BEST TREES SELECTION MODEL', 'BTSM') THEN 'selection'
                     WHEN regexp_matches(norm, '^(?:GENERATION ?- ?|G ?)(\d+)$') THEN 'generation'
                END AS kind,
             TRY_CAST(regexp_extract(norm, '^(?:GENERATION ?- ?|G ?)(\d+)$', 1) AS INTEGER) AS no
      FROM k),
s AS (SELECT run_id, arg_max(accuracy, stage_seq) AS btsm FROM c WHERE kind = 'selection'
      GROUP BY run_id),
g AS (SELECT run_id, max(no) AS last_generation, arg_max(accuracy, (no, stage_seq)) AS last_accuracy,
             max(accuracy) AS best FROM c WHERE kind = 'generation' AND no IS NOT NULL
      GROUP BY run_id)
SELECT s.run_id, s.btsm AS btsm_accuracy, g.last_generation, g.last_accuracy,
       g.last_accuracy - s.btsm AS gain, g.best AS best_generation_accuracy
FROM s JOIN g ON g.run_id = s.run_id"""
