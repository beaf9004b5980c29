"""Experiment run submissions: positional arguments to validated settings, and run outcomes.

A run is submitted with eleven positional arguments. ``validate_run_args`` types and checks
them in order and names the first one that fails, so invalid runs are rejected before any
training starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The positional arguments of a run, in order.
ARG_NAMES = ["num_classes", "num_trees", "num_forests", "impurity", "max_depth", "max_bins",
             "input_path", "output_name", "generations", "subset_strategy", "training_split"]
IMPURITIES = ["gini", "entropy"]
SUBSET_STRATEGIES = ["auto", "all", "sqrt", "log2", "onethird"]

_DIGITS = r"^[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _digits(x: Column, lo: int, hi: int | None = None) -> tuple[Column, Column]:
    v = x.try_cast("int")
    ok = x.rlike(_DIGITS) & v.isNotNull() & (v >= lo)
    if hi is not None:
        ok = ok & (v <= hi)
    return ok, v


def validate_run_args(runs: DataFrame) -> DataFrame:
    """One row per run: valid, the first failing argument as reason, and the typed settings."""
    a = [F.trim(F.try_element_at(F.col("args"), F.lit(i + 1))) for i in range(len(ARG_NAMES))]
    checks: list[tuple[str, Column, Column]] = []
    for i, name in enumerate(ARG_NAMES[:3]):
        ok, v = _digits(a[i], 1)
        checks.append((name, ok, v))
    imp = F.lower(a[3])
    checks.append(("impurity", imp.isin(IMPURITIES), imp))
    checks.append(("max_depth", *_digits(a[4], 0, 30)))
    checks.append(("max_bins", *_digits(a[5], 2)))
    checks.append(("input_path", a[6] != "", a[6]))
    checks.append(("output_name", a[7] != "", a[7]))
    checks.append(("generations", *_digits(a[8], 0)))
    strat = F.lower(a[9])
    checks.append(("subset_strategy", strat.isin(SUBSET_STRATEGIES), strat))
    split = a[10].try_cast("double")
    checks.append(("training_split",
                   a[10].rlike(_DECIMAL) & split.isNotNull() & (split > 0) & (split < 100),
                   split))
    arity = F.size("args") == len(ARG_NAMES)
    reason = F.when(~arity, F.lit("arity"))
    for name, ok, _ in checks:
        reason = reason.when(~F.coalesce(ok, F.lit(False)), F.lit(name))
    out = runs.select("*", reason.alias("reason"))
    valid = F.col("reason").isNull()
    typed = [F.when(valid, v).alias(name) for name, _, v in checks]
    types = {"impurity": "string", "input_path": "string", "output_name": "string",
             "subset_strategy": "string", "training_split": "double"}
    return out.select("run_id", valid.alias("valid"), "reason", *typed).select(
        "run_id", "valid", "reason",
        *[F.col(n).cast(types.get(n, "int")).alias(n) for n in ARG_NAMES])


def latest_run_per_output(runs: DataFrame) -> DataFrame:
    """Per output name: the run whose reports count, attempts and finished attempts.

    The chosen run is the latest-submitted finished run, else the latest valid run; ties go
    to the larger run id. One aggregate per name picks it with a struct maximum.
    """
    checked = validate_run_args(runs).where("valid").select("run_id", "output_name")
    j = checked.join(runs.select("run_id", "status", "submitted_at"), "run_id")
    fin = F.col("status") == "finished"
    return (j.groupBy("output_name")
            .agg(F.max(F.struct(fin.alias("f"), F.col("submitted_at"), F.col("run_id")))
                 .alias("best"),
                 F.count(F.lit(1)).alias("attempts"), F.count_if(fin).alias("finished"))
            .select("output_name", F.col("best.run_id").alias("chosen_run_id"), "attempts",
                    "finished"))


def run_duration_stats(runs: DataFrame) -> DataFrame:
    """Per status: runs, runs with an end, median and longest duration, resubmissions."""
    dur = (F.unix_micros("ended_at") - F.unix_micros("submitted_at")) / 1e6
    first = runs.groupBy("args").agg(F.min("submitted_at").alias("_first"))
    tagged = (runs.join(first, "args")
              .select("status", dur.alias("d"),
                      (F.col("submitted_at") > F.col("_first")).alias("resub")))
    return (tagged.groupBy("status")
            .agg(F.count(F.lit(1)).alias("runs"), F.count("d").alias("with_end"),
                 F.percentile("d", 0.5).alias("median_s"), F.max("d").alias("max_s"),
                 F.count_if("resub").alias("resubmitted")))


def algo_label(impurity: Column, max_depth: Column, max_bins: Column, strategy: Column) -> Column:
    """Series label of a run's algorithm settings: equal settings, equal label."""
    return F.concat_ws("-", impurity, F.concat(F.lit("d"), max_depth.cast("string")),
                       F.concat(F.lit("b"), max_bins.cast("string")), strategy)
