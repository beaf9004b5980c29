"""Analysis of the experiment results archive: cleaning, stage recoding and box statistics.

Each function is the table behind one chart of an experiment comparison: the archive is
cleaned and its stage names recoded to short ordered labels, then accuracy is summarised
per group with exact, linearly interpolated quartiles and Tukey whiskers. Whiskers are found by joining the per-group quartiles back to
the rows, so every step is a grouped aggregate or a join on the group key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest generation or forest number that still gets a distinct stage_order.
_MAX_STAGE_NO = 999_999_999
_SELECTION_ORDER = 1_000_000_000


def clean_results(results: DataFrame) -> DataFrame:
    """Typed archive rows: trimmed names, accuracies outside [0, 1] as null, splits as percent."""
    acc = F.col("accuracy").cast("double")
    split = F.col("training_split").cast("double")
    return results.select(
        F.regexp_replace(F.col("name"), r"^\s+|\s+$", "").alias("name"),
        F.when(acc.between(0.0, 1.0), acc).alias("accuracy"),
        F.col("algo").cast("string").alias("algo"),
        F.col("num_trees").cast("int").alias("num_trees"),
        F.col("num_forests").cast("int").alias("num_forests"),
        F.when(split <= 1.0, split * 100.0).otherwise(split).alias("training_split"))


def _number(norm: Column, pattern: str) -> Column:
    return F.regexp_extract(norm, pattern, 1).try_cast("int")


def stage_columns(name: Column) -> tuple[Column, Column, Column, Column]:
    """(stage_kind, stage_no, stage, stage_order) of a stage name; null for unknown names.

    Names match ignoring case and runs of spaces: 'RANDOM FOREST n' (or the misspelt
    'RANDOM FORET n') and 'RFn' are forests, 'BEST TREES SELECTION MODEL' and 'BTSM' the
    selection, 'GENERATION-n' and 'Gn' generations. Recoding a label yields itself.
    """
    norm = F.upper(F.regexp_replace(F.regexp_replace(name, r"^\s+|\s+$", ""), r"\s+", " "))
    forest_re = r"^(?:RANDOM FORES?T ?|RF ?)(\d+)$"
    gen_re = r"^(?:GENERATION ?- ?|G ?)(\d+)$"
    is_forest = norm.rlike(forest_re)
    is_sel = norm.isin("BEST TREES SELECTION MODEL", "BTSM")
    is_gen = norm.rlike(gen_re)
    kind = (F.when(is_forest, F.lit("forest")).when(is_sel, F.lit("selection"))
            .when(is_gen, F.lit("generation")))
    no = F.when(is_forest, _number(norm, forest_re)).when(is_gen, _number(norm, gen_re))
    stage = (F.when(is_forest & no.isNotNull(), F.concat(F.lit("RF"), no.cast("string")))
             .when(is_sel, F.lit("BTSM"))
             .when(is_gen & no.isNotNull(), F.concat(F.lit("G"), no.cast("string"))))
    capped = F.least(no, F.lit(_MAX_STAGE_NO))
    order = (F.when(is_forest, capped).when(is_sel, F.lit(_SELECTION_ORDER))
             .when(is_gen, F.lit(_SELECTION_ORDER + 1) + capped))
    known = stage.isNotNull()
    return (F.when(known, kind), F.when(known, no), stage, F.when(known, order).cast("int"))


def label_stages(clean: DataFrame) -> DataFrame:
    kind, no, stage, order = stage_columns(F.col("name"))
    return clean.select("*", kind.alias("stage_kind"), no.alias("stage_no"),
                        stage.alias("stage"), order.alias("stage_order"))


def select_stages(labeled: DataFrame, stages: Sequence[str] = ("BTSM", "G15")) -> DataFrame:
    """Rows whose recoded stage is in ``stages``; unknown stages and other stages dropped."""
    cols = ["name", "accuracy", "algo", "num_trees", "num_forests", "training_split", "stage"]
    if not stages:
        return labeled.where(F.lit(False)).select(*cols)
    return labeled.where(F.col("stage").isin(list(stages))).select(*cols)


def natural_levels(clean: DataFrame) -> DataFrame:
    """Distinct tree and forest counts with their 1-based numeric order."""
    parts = [clean.where(F.col(c).isNotNull()).select(F.lit(c).alias("field"),
                                                      F.col(c).alias("value")).distinct()
             for c in ("num_trees", "num_forests")]
    levels = parts[0].unionByName(parts[1])
    # One row per distinct value: a tiny table, so the ranking window is cheap.
    w = Window.partitionBy("field").orderBy("value")
    return levels.withColumn("level", F.dense_rank().over(w).cast("int"))


def accuracy_curve(labeled: DataFrame) -> DataFrame:
    return (labeled.where(F.col("stage").isNotNull() & F.col("accuracy").isNotNull())
            .select("algo", "num_trees", "num_forests", "training_split", "stage",
                    "stage_order", "accuracy"))


def exact_quantiles(rows: DataFrame, keys: Sequence[str], value: str, quantiles: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """``keys``, ``n`` and ``quantiles array<double>``, exact and linearly interpolated, of each group's values.

    No task holds a group's values: mergeable sketches first give a narrow range around each quantile. Values
    outside it are only counted, and those inside it, a few ten-thousandths, are gone through in order."""
    keys, qs = list(keys), list(quantiles)
    around = [min(1.0, max(0.0, q + side * 2 / accuracy)) for q in qs for side in (-1, 1)]
    sketch = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(value, around, accuracy).alias("around"))
    ranges = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(q).alias("q"), F.col("around")[2 * i].alias("low"),
                                F.col("around")[2 * i + 1].alias("high")) for i, q in enumerate(qs)])
    v, low, high = F.col("v"), F.col("range.low"), F.col("range.high")
    slots = (rows.select(*keys, F.col(value).alias("v")).join(sketch, keys).select(*keys, "n", "v", F.explode(ranges).alias("range"))
             .withColumn("slot", F.when(v < low, float("-inf")).when(v > high, float("inf")).otherwise(v))
             .groupBy(*keys, "n", F.col("range.i").alias("i"), F.col("range.q").alias("q"), "slot")
             .agg(F.count(F.lit(1)).alias("count"), F.min("v").alias("least"), F.max("v").alias("most")))
    # The range can miss the wanted value by one place: then it is the nearest one outside.
    slots = (slots.withColumn("v", F.when(F.col("slot") == float("-inf"), F.col("most")).otherwise(F.col("least")))
             .withColumn("end", F.sum("count").over(Window.partitionBy(*keys, "i").orderBy("slot"))))
    place = F.col("q") * (F.col("n") - 1)

    def at(rank: Column) -> Column:
        return F.max(F.when((rank >= F.col("end") - F.col("count")) & (rank < F.col("end")), F.col("v")))

    found = slots.groupBy(*keys, "n", "i", "q").agg(at(F.floor(place)).alias("below"), at(F.ceil(place)).alias("above"))
    between = F.col("below") + (F.col("above") - F.col("below")) * (place - F.floor(place))
    return found.groupBy(*keys, "n").agg(F.transform(F.sort_array(F.collect_list(F.struct("i", between.alias("v")))), lambda s: s["v"]).alias("quantiles"))


def box_stats(df: DataFrame, keys: Sequence[str], value: str = "accuracy") -> DataFrame:
    """n, quartiles, whiskers at the furthest values within 1.5 IQR, and outlier count."""
    keys = list(keys)
    rows = df.where(F.col(value).isNotNull())
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    rows = rows.select(*keys, F.col(value).cast("double").alias("_v"))
    q = exact_quantiles(rows, keys, "_v", [0.25, 0.5, 0.75]).select(
        *keys, "n", *[F.col("quantiles")[i].alias(c) for i, c in enumerate(("q1", "median", "q3"))])
    lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    bounds = q.select(*keys, lo.alias("_lo"), hi.alias("_hi"))
    inside = (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))
    whiskers = (rows.join(bounds, keys)
                .groupBy(*keys)
                .agg(F.min(F.when(inside, F.col("_v"))).alias("whisker_low"),
                     F.max(F.when(inside, F.col("_v"))).alias("whisker_high"),
                     F.count_if(~inside).alias("outliers")))
    return (q.join(whiskers, keys)
            .select(*keys, F.col("n").cast("bigint"), "q1", "median", "q3", "whisker_low",
                    "whisker_high", F.col("outliers").cast("bigint")))


def rank_configs(labeled: DataFrame, stage: str = "G15") -> DataFrame:
    """Algorithm settings ranked by median accuracy at ``stage``; unique ranks."""
    keys = ["algo", "num_trees", "num_forests", "training_split"]
    rows = labeled.where(F.col("stage") == stage)
    stats = box_stats(rows, keys).select(*keys, "n", "median")
    # One row per distinct setting: a small table, ranked in one window.
    w = Window.orderBy(F.desc("median"), *keys)
    return stats.withColumn("rank", F.row_number().over(w).cast("int"))
