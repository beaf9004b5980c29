"""Stage report blocks written by experiment runs, parsed into typed stage metrics.

A block holds ``Key=value`` lines, a confusion-matrix title and one matrix row per actual
class. Runs that stop early leave a last block cut off mid-text, so a value counts only when
its line ends with a newline, and the matrix only when the ``Accuracy=`` line that follows it
is present. Parsing is regular-expression extraction per block: a narrow projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evoforest.operators import metrics

MATRIX_TITLE = "Confusion matrix (predicted classes are in columns):"
KEYS = [("TrainingTime", "training_time"), ("TestingTime", "testing_time"),
        ("Accuracy", "accuracy"), ("WeightedPrecision", "weighted_precision"),
        ("WeightedRecall", "weighted_recall"), ("WeightedF1Score", "weighted_f1"),
        ("WeightedFalsePositiveRate", "weighted_fpr")]


def key_value(block: Column, key: str) -> Column:
    """The number on the newline-terminated ``key=`` line; null if missing, NaN or not a number."""
    raw = F.regexp_extract(block, rf"(?m)^{key}=([^\n]*)\n", 1)
    v = F.trim(raw).try_cast("double")
    return F.when(~F.isnan(v), v)


def matrix(block: Column) -> Column:
    """Printed confusion-matrix rows as ``array<array<bigint>>``, null if cut off.

    The matrix is whole once it has as many finished rows as columns, whatever follows."""
    title = MATRIX_TITLE.replace("(", r"\(").replace(")", r"\)")
    body = F.regexp_extract(block, rf"(?s){title}\n((?:[^\n=]*\n)*)", 1)
    lines = F.filter(F.split(body, "\n"), lambda r: F.trim(r) != "")
    columns = F.size(F.split(F.trim(F.get(lines, F.lit(0))), " +"))
    found = F.size(lines) >= columns
    rows = F.slice(lines, F.lit(1), F.greatest(columns, F.lit(0)))
    parsed = F.transform(rows, lambda r: F.transform(
        F.split(F.trim(r), " +"), lambda x: x.try_cast("double").cast("bigint")))
    return F.when(found, parsed)


def parse_stage_reports(reports: DataFrame) -> DataFrame:
    """One row per (run_id, stage_seq): name, times, accuracy, weighted metrics, matrix."""
    blocks = reports.dropDuplicates(["run_id", "stage_seq"])
    b = F.col("block")
    name = F.when(b.rlike(r"^Name=[^\n]*\n"), F.trim(F.regexp_extract(b, r"^Name=([^\n]*)\n", 1)))
    complete = b.rlike(r"(?m)^WeightedFalsePositiveRate=[^\n]*\n\z")
    return blocks.select(
        "run_id", "stage_seq", name.alias("name"),
        *[key_value(b, k).alias(c) for k, c in KEYS],
        complete.alias("complete"), matrix(b).alias("matrix"))


def matrix_cells(parsed: DataFrame) -> DataFrame:
    """Long-form cells of the printed matrices: row i and column i are the same class."""
    rows = parsed.where(F.col("matrix").isNotNull()).select(
        "run_id", "stage_seq", F.posexplode("matrix").alias("label", "row"))
    return rows.select("run_id", "stage_seq", "label",
                       F.posexplode("row").alias("prediction", "n"))


def recompute_report_metrics(parsed: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Accuracy and weighted metrics recomputed from each printed matrix, and consistency."""
    keys = ["run_id", "stage_seq"]
    cells = matrix_cells(parsed)
    cm = metrics.class_metrics_from_confusion(cells, keys)
    wm = metrics.weighted_from_class_metrics(cm, keys)
    acc = cells.groupBy(*keys).agg(
        (F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0))
         / F.sum("n")).alias("accuracy_m"))
    j = (parsed.where(F.col("matrix").isNotNull()).select(
        *keys, "accuracy", "weighted_precision", "weighted_recall", "weighted_f1")
         .join(acc, keys, "left").join(wm.select(*keys, F.col("weighted_precision")
                                                 .alias("weighted_precision_m"),
                                                 F.col("weighted_recall").alias("weighted_recall_m"),
                                                 F.col("weighted_f1").alias("weighted_f1_m")),
                                       keys, "left"))

    def close(a: str, b: str) -> Column:
        x, y = F.col(a), F.col(b)
        return (x.isNotNull() & y.isNotNull() &
                (F.abs(x - y) <= F.lit(rel_tol) * F.greatest(F.abs(x), F.abs(y))))

    ok = (close("accuracy", "accuracy_m") & close("weighted_precision", "weighted_precision_m") &
          close("weighted_recall", "weighted_recall_m") & close("weighted_f1", "weighted_f1_m"))
    return j.select(*keys, "accuracy_m", "weighted_precision_m", "weighted_recall_m",
                    "weighted_f1_m", F.coalesce(ok, F.lit(False)).alias("consistent"))


def stage_timing(parsed: DataFrame) -> DataFrame:
    """Per run: stages, complete stages, total training time and the slowest stage."""
    slow = F.max(F.when(F.col("training_time").isNotNull(),
                        F.struct(F.col("training_time"), -F.col("stage_seq"))))
    return (parsed.groupBy("run_id")
            .agg(F.count_distinct("stage_seq").alias("stages"),
                 F.count_if("complete").alias("complete_stages"),
                 F.coalesce(F.sum("training_time"), F.lit(0.0)).alias("train_s"),
                 slow.alias("_s"))
            .select("run_id", "stages", "complete_stages", "train_s",
                    (-F.col("_s.col2")).cast("int").alias("slowest_seq"),
                    F.col("_s.training_time").alias("slowest_s")))
