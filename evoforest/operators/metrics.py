"""Classifier evaluation from (label, prediction) pairs.

Every metric derives from the long-form confusion counts, one partially aggregated scan of
the pairs; the per-class and weighted metrics are small joins over those counts (at most
classes x classes cells per group), so they cost nothing next to the scan.

Conventions, the usual multiclass ones: a class that is never predicted has precision 0 and
F1 0; a class predicted but never actual has no row of its own yet counts as an error; the
false-positive rate of a class is undefined (null) when every pair has that label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evoforest.session import checkpoint_dir


def confusion_matrix(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Non-empty confusion cells: by..., label, prediction, n."""
    return (pairs.groupBy(*by, "label", "prediction")
            .agg(F.count(F.lit(1)).alias("n")))


def counted_once(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The confusion cells, written out: metrics read them several times, the pairs only once."""
    checkpoint_dir(pairs.sparkSession)
    return confusion_matrix(pairs, by).checkpoint()


def class_metrics_from_confusion(conf: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per group and actual class: n_actual, tp, fp, precision, recall, fpr, f1."""
    if not by:
        return class_metrics_from_confusion(conf.withColumn("_all", F.lit(0)), ["_all"]) \
            .drop("_all")
    by = list(by)
    actual = (conf.groupBy(*by, "label")
              .agg(F.sum("n").alias("n_actual"),
                   F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n"))
                         .otherwise(0)).alias("tp")))
    predicted = (conf.groupBy(*by, F.col("prediction").alias("label"))
                 .agg(F.sum("n").alias("n_pred")))
    totals = conf.groupBy(*by).agg(F.sum("n").alias("N"))
    joined = actual.join(predicted, by + ["label"], "left").join(totals, by, "inner")
    tp = F.col("tp")
    fp = F.coalesce(F.col("n_pred"), F.lit(0)) - tp
    precision = F.when(tp + fp == 0, F.lit(0.0)).otherwise(F.try_divide(tp, tp + fp))
    recall = F.try_divide(tp, F.col("n_actual"))
    fpr = F.when(F.col("N") == F.col("n_actual"), F.lit(None).cast("double")).otherwise(
        F.try_divide(fp, F.col("N") - F.col("n_actual")))
    out = joined.select(*by, F.col("label").alias("class_id"),
                        F.col("n_actual").cast("bigint").alias("n_actual"),
                        tp.cast("bigint").alias("tp"), fp.cast("bigint").alias("fp"),
                        precision.alias("precision"), recall.alias("recall"),
                        fpr.alias("fpr"), F.col("N").cast("bigint").alias("N"))
    f1 = F.when(F.col("precision") + F.col("recall") == 0, F.lit(0.0)).otherwise(
        F.try_divide(2 * F.col("precision") * F.col("recall"),
                     F.col("precision") + F.col("recall")))
    return out.withColumn("f1", f1)


def class_metrics(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    m = class_metrics_from_confusion(counted_once(pairs, by), by)
    return m.select(*by, "class_id", "n_actual", "tp", "fp", "precision", "recall", "fpr", "f1")


def weighted_from_class_metrics(m: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Accuracy and class-weighted precision, recall, F1 and FPR per group."""
    w = F.try_divide(F.col("n_actual"), F.col("N"))
    aggs = [F.first("N").alias("n"),
            F.try_divide(F.sum("tp"), F.first("N")).alias("accuracy"),
            F.sum(F.col("precision") * w).alias("weighted_precision"),
            F.sum(F.col("recall") * w).alias("weighted_recall"),
            F.sum(F.col("f1") * w).alias("weighted_f1"),
            F.when(F.count_if(F.col("fpr").isNull()) > 0, F.lit(None).cast("double"))
            .otherwise(F.sum(F.col("fpr") * w)).alias("weighted_fpr")]
    grouped = m.groupBy(*by).agg(*aggs) if by else m.agg(*aggs)
    return grouped.select(*by, F.col("n").cast("bigint").alias("n"), "accuracy",
                          "weighted_precision", "weighted_recall", "weighted_f1",
                          "weighted_fpr")


def weighted_metrics(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    conf = counted_once(pairs, by)
    return weighted_from_class_metrics(class_metrics_from_confusion(conf, by), by)


def attack_detection_rates(pairs: DataFrame, attack_classes: DataFrame,
                           by: Sequence[str] = ("model_id",)) -> DataFrame:
    """Attack versus benign collapse of the pairs: detections, misses and false alarms."""
    by = list(by)
    conf = confusion_matrix(pairs, by)
    cls = attack_classes.select("class_id", "is_attack")
    a = F.broadcast(cls.select(F.col("class_id").alias("label"), F.col("is_attack").alias("la")))
    p = F.broadcast(cls.select(F.col("class_id").alias("prediction"),
                               F.col("is_attack").alias("pa")))
    tagged = conf.join(a, "label", "left").join(p, "prediction", "left")
    la = F.coalesce(F.col("la"), F.lit(False))
    pa = F.coalesce(F.col("pa"), F.lit(False))

    def total(c):
        return F.coalesce(F.sum(F.when(c, F.col("n"))), F.lit(0)).cast("bigint")

    g = tagged.groupBy(*by).agg(total(la & pa).alias("detected"),
                                total(la & ~pa).alias("missed"),
                                total(~la & pa).alias("false_alarms"),
                                total(~la & ~pa).alias("true_benign"))
    return g.select(*by, "detected", "missed", "false_alarms", "true_benign",
                    F.try_divide(F.col("detected"), F.col("detected") + F.col("missed"))
                    .alias("detection_rate"),
                    F.try_divide(F.col("false_alarms"),
                                 F.col("false_alarms") + F.col("true_benign"))
                    .alias("false_alarm_rate"))


def top_confusions(pairs: DataFrame, k: int = 10, by: Sequence[str] = ("model_id",)) -> DataFrame:
    """The k most frequent off-diagonal cells per group (a top-k report)."""
    from pyspark.sql import Window
    by = list(by)
    off = confusion_matrix(pairs.where(F.col("label") != F.col("prediction")), by)
    w = Window.partitionBy(*by).orderBy(F.desc("n"), "label", "prediction")
    return (off.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(*by, F.col("rank").cast("int"), "label", "prediction", "n"))


def accuracy_by(pairs: DataFrame, keys: Sequence[str], extra=None) -> DataFrame:
    """flows, correct and accuracy per group of ``keys``."""
    aggs = [F.count(F.lit(1)).alias("flows"),
            F.count_if(F.col("label") == F.col("prediction")).alias("correct")]
    if extra is not None:
        aggs += extra
    g = pairs.groupBy(*keys).agg(*aggs)
    return g.withColumn("accuracy", F.col("correct") / F.col("flows"))
