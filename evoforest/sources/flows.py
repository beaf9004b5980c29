"""Labeled flow records: validity, examples, quarantine, deduplication and profiles.

A flow is a usable labeled example when its label is a class id and its feature array has the
fixed width with every element present and finite. Repeated deliveries of a record are exact
copies, so validity is decided per row (a narrow filter) and only the rows that pass are
deduplicated, which keeps the one shuffle of these jobs as small as possible.

The validity test is one sum over the fixed width instead of a higher-order function or a test
per element: it stays inside whole-stage code generation, and the generated method stays small
enough for the JVM to compile.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 20 flow features, in array order (element i is feature index i).
FEATURE_NAMES = [
    "duration_us", "fwd_pkts", "bwd_pkts", "fwd_bytes", "bwd_bytes", "fwd_len_mean",
    "bwd_len_mean", "pkt_len_std", "bytes_per_s", "pkts_per_s", "iat_mean_us", "iat_std_us",
    "syn_flags", "rst_flags", "psh_flags", "ack_flags", "init_win_fwd", "init_win_bwd",
    "active_mean_us", "idle_mean_us",
]
NUM_FEATURES = len(FEATURE_NAMES)
NUM_CLASSES = 14

_INF = float("inf")


def is_finite(x: Column) -> Column:
    """True for a present, finite double."""
    return x.isNotNull() & ~F.isnan(x) & (x != F.lit(_INF)) & (x != F.lit(-_INF))


def features_ok(features: str = "features", width: int = NUM_FEATURES) -> Column:
    """The array has exactly ``width`` elements, all present and finite."""
    arr = F.col(features)
    # Times zero, a finite number is 0, a null stays null, and NaN and the infinities are NaN.
    zero = reduce(add, [F.get(arr, F.lit(i)) * F.lit(0.0) for i in range(width)], F.lit(0.0))
    return F.coalesce((F.size(arr) == width) & (zero == 0), F.lit(False))


def label_ok(label: str = "label", num_classes: int = NUM_CLASSES) -> Column:
    return F.col(label).isNotNull() & F.col(label).between(0, num_classes - 1)


def valid_flows(flows: DataFrame, columns: list[str] | None = None,
                num_classes: int = NUM_CLASSES) -> DataFrame:
    """Distinct valid flows with ``flow_id``, ``features``, ``label`` and any extra ``columns``."""
    cols = ["flow_id", "features", "label"] + [c for c in (columns or []) if c not in
                                               ("flow_id", "features", "label")]
    return (flows.where(label_ok(num_classes=num_classes) & features_ok())
            .select(*cols)
            .dropDuplicates(["flow_id"]))


def usable_flows(flows: DataFrame) -> DataFrame:
    """Distinct flows with usable features, whatever their label."""
    return flows.where(features_ok()).select("flow_id", "features", "label").dropDuplicates(["flow_id"])


def unlabeled_flows(flows: DataFrame, num_classes: int = NUM_CLASSES) -> DataFrame:
    """Distinct flows with usable features whose label is missing or not a class id."""
    return (flows.where(features_ok() & ~label_ok(num_classes=num_classes))
            .select("flow_id", "features", "label")
            .dropDuplicates(["flow_id"]))


def flow_examples(flows: DataFrame) -> DataFrame:
    """One row per valid flow: flow_id, features, label."""
    return valid_flows(flows)


def rejection_reasons(num_classes: int = NUM_CLASSES, width: int = NUM_FEATURES) -> Column:
    """Sorted array of every reason a flow row is not a valid example."""
    arr = F.col("features")
    sized = arr.isNotNull() & (F.size(arr) == width)
    any_null = F.exists(arr, lambda x: x.isNull())
    any_nonfinite = F.exists(arr, lambda x: x.isNotNull() & ~is_finite(x))
    reasons = [
        ("bad_label", F.col("label").isNotNull() & ~F.col("label").between(0, num_classes - 1)),
        ("non_finite", arr.isNotNull() & any_nonfinite),
        ("null_element", arr.isNotNull() & any_null),
        ("null_features", arr.isNull()),
        ("null_label", F.col("label").isNull()),
        ("wrong_length", arr.isNotNull() & ~sized),
    ]
    return F.filter(F.array(*[F.when(c, F.lit(name)) for name, c in reasons]),
                    lambda x: x.isNotNull())


def quarantine_bad_flows(flows: DataFrame) -> DataFrame:
    """Every distinct flow that is not a valid example, with all the reasons it fails."""
    bad = flows.where(~(label_ok() & features_ok()))
    return (bad.select("flow_id", "capture_file", "label", "features")
            .dropDuplicates(["flow_id"])
            .select("flow_id", "capture_file", "label",
                    rejection_reasons().alias("reasons")))


def rejection_counts(flows: DataFrame) -> DataFrame:
    """Number of distinct rejected flows per reason."""
    return (quarantine_bad_flows(flows)
            .select(F.explode("reasons").alias("reason"))
            .groupBy("reason").count())


def dedup_flows(flows: DataFrame) -> DataFrame:
    """One row per distinct flow_id with the number of delivered copies."""
    return (flows.groupBy("flow_id")
            .agg(F.first("capture_file").alias("capture_file"),
                 F.first("started_at").alias("started_at"),
                 F.first("dst_addr").alias("dst_addr"),
                 F.first("label", ignorenulls=False).alias("label"),
                 F.count(F.lit(1)).alias("copies")))


def feature_quality(flows: DataFrame, width: int = NUM_FEATURES) -> DataFrame:
    """Per feature position: presence, nulls, NaN and infinities, negatives, zeros, finite range.

    The distinct flows' arrays are exploded with their positions and aggregated per
    position: a handful of partially aggregated counters, one row per element, so the plan
    stays small however wide the arrays are.
    """
    distinct = flows.select("flow_id", "features").dropDuplicates(["flow_id"])
    cells = (distinct.select(F.posexplode("features").alias("feature", "x"))
             .where(F.col("feature") < width))
    x = F.col("x")
    fin = F.when(is_finite(x), x)
    per_pos = cells.groupBy("feature").agg(
        F.count(F.lit(1)).alias("present"),
        F.count_if(x.isNull()).alias("nulls"),
        F.count_if(x.isNotNull() & F.isnan(x)).alias("nans"),
        F.count_if(x == F.lit(_INF)).alias("pos_inf"),
        F.count_if(x == F.lit(-_INF)).alias("neg_inf"),
        F.count_if(fin < 0).alias("negatives"),
        F.count_if(fin == 0).alias("zeros"),
        F.min(fin).alias("min_value"), F.max(fin).alias("max_value"))
    positions = flows.sparkSession.range(width).select(F.col("id").cast("int").alias("feature"))
    counts = ["present", "nulls", "nans", "pos_inf", "neg_inf", "negatives", "zeros"]
    return (positions.join(per_pos, "feature", "left")
            .select("feature", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
                    "min_value", "max_value"))


def feature_quantiles_approx(flows: DataFrame, width: int = NUM_FEATURES,
                             rel_error: float = 0.0005) -> DataFrame:
    """Approximate quantiles 0.01..0.99 of each feature over valid flows.

    ``percentile_approx`` merges mergeable sketches partially on the map side, so only small
    summaries are shuffled. ``rel_error`` bounds the rank error (accuracy = 1 / rel_error).
    """
    qs = [round(k / 100, 2) for k in range(1, 100)]
    examples = valid_flows(flows)
    accuracy = int(round(1 / rel_error))
    aggs = [F.percentile_approx(F.col("features").getItem(i), qs, accuracy).alias(f"q_{i}")
            for i in range(width)]
    wide = examples.agg(*aggs)
    q_arr = F.array(*[F.lit(q) for q in qs])
    rows = F.array(*[F.struct(F.lit(i).alias("feature"), F.col(f"q_{i}").alias("values"))
                     for i in range(width)])
    return (wide.select(F.inline(rows))
            .select("feature", F.arrays_zip(q_arr.alias("q"), F.col("values").alias("value"))
                    .alias("z"))
            .select("feature", F.inline("z"))
            .select(F.col("feature").cast("int"), F.col("q").cast("double"),
                    F.col("value").cast("double")))


def late_flow_audit(flows: DataFrame, late_after_s: int = 7200) -> DataFrame:
    """Per capture file: rows, late rows, rows starting after their arrival, largest lag."""
    lag = (F.unix_micros(F.col("ingested_at")) - F.unix_micros(F.col("started_at"))) / 1e6
    return (flows.select("capture_file", lag.alias("lag"))
            .groupBy("capture_file")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("lag") > late_after_s).alias("late"),
                 F.count_if(F.col("lag") < 0).alias("future"),
                 F.max("lag").cast("double").alias("max_lag_s")))


def _is_attack_label(attack_classes: DataFrame) -> DataFrame:
    return attack_classes.select(F.col("class_id").alias("label"), "is_attack")


def hot_destination_profile(flows: DataFrame, attack_classes: DataFrame) -> DataFrame:
    """Traffic per destination address, exact counts, with the most frequent valid class.

    The hot destination is handled by partial aggregation: every count here is decomposable,
    and the distinct-source count is planned by Spark as an aggregation on
    (dst_addr, src_addr) first, so no task sees one destination's raw rows.
    """
    distinct = (flows.select("flow_id", "dst_addr", "src_addr", "label", "features")
                .dropDuplicates(["flow_id"]))
    valid = label_ok() & features_ok()
    classes = F.broadcast(_is_attack_label(attack_classes))
    tagged = (distinct.select("dst_addr", "src_addr", "label", valid.alias("valid"))
              .join(classes, "label", "left"))
    per_dst = (tagged.groupBy("dst_addr")
               .agg(F.count(F.lit(1)).alias("flows"),
                    F.count_if("valid").alias("valid"),
                    F.count_if(F.col("valid") & F.coalesce(F.col("is_attack"), F.lit(False)))
                    .alias("attacks"),
                    F.count_distinct("src_addr").alias("sources")))
    per_class = (tagged.where("valid").groupBy("dst_addr", "label").count()
                 .groupBy("dst_addr")
                 .agg(F.max(F.struct(F.col("count"), -F.col("label"))).alias("top")))
    # The grand total is a scalar subquery, not a window over every destination.
    total = distinct.select(F.count(F.lit(1))).scalar()
    return (per_dst.join(per_class, "dst_addr", "left")
            .select("dst_addr", "flows", "valid", "attacks", "sources",
                    (-F.col("top.col2")).cast("int").alias("top_class"),
                    (F.col("flows") / total).alias("share")))


def distinct_sources_approx(flows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per destination: exact valid flow count and HyperLogLog++ estimates of distinct sources.

    The sketches are merged map-side, so the hot destination costs one small sketch per task.
    """
    examples = valid_flows(flows, columns=["dst_addr", "src_addr"])
    return (examples.groupBy("dst_addr")
            .agg(F.count(F.lit(1)).alias("flows"),
                 F.approx_count_distinct("src_addr", rsd).alias("sources"),
                 F.approx_count_distinct(F.when(F.col("label") != 0, F.col("src_addr")), rsd)
                 .alias("attack_sources")))


def class_distribution(flows: DataFrame, attack_classes: DataFrame) -> DataFrame:
    """Valid flows per class, per attack / benign side, and in total, with shares."""
    counts = valid_flows(flows).groupBy("label").count()
    classes = attack_classes.select(F.col("class_id"), "class_name", "is_attack")
    joined = counts.join(F.broadcast(classes), counts.label == classes.class_id)
    rolled = (joined.rollup("is_attack", "class_id")
              .agg(F.sum("count").alias("flows"), F.first("class_name").alias("class_name"),
                   F.grouping_id().alias("gid")))
    total = counts.select(F.sum("count")).scalar()
    return rolled.select(
        "is_attack", "class_id",
        F.when(F.col("gid") == 0, F.col("class_name")).alias("class_name"),
        F.col("flows").cast("bigint").alias("flows"),
        (F.col("flows") / total).alias("share"))
