"""Structured Streaming jobs over arriving flow capture files and report batches.

Every job reads its input folder with the file source, all files that have arrived in one
micro-batch, keeps its progress in a checkpoint folder, and can be run continuously or, as
here, with ``availableNow`` to process what has arrived and stop. Rules that depend on the
order of files are applied inside the batch, so a backlog of many files costs no more batches
than one file.

* ``scored_counts`` and ``attack_alerts`` use Spark's own streaming state: a global
  ``dropDuplicates`` on ``flow_id`` after scoring (state grows with distinct ids, of attacks only for
  the alerts; the RocksDB state store is switched on for it) and a streaming aggregation. Their results are aggregates whose size is
  bounded by the key space (models x hours x classes, destinations x hours x classes), so
  each micro-batch publishes the complete result as a new table version.
* ``label_windows``, ``ingest_capture_files`` and ``merge_stage_results`` need per-file rules
  that the built-in operators do not express exactly (a watermark of all earlier files,
  dedup of only kept rows, a file log as commit marker, an upsert by key). They run in
  ``foreachBatch`` over versioned tables (``streaming.state``) named by batch id, so a batch
  replayed after a stop rewrites the same versions and the results stay exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evoforest.operators import scoring
from evoforest.operators.scoring import ModelCatalog
from evoforest.sources import reports as rp
from evoforest.sources.flows import features_ok, label_ok
from evoforest.streaming.state import VersionedTable

FLOWS_SCHEMA = T.StructType([
    T.StructField("flow_id", T.LongType()), T.StructField("capture_file", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()), T.StructField("started_at", T.TimestampType()),
    T.StructField("src_addr", T.StringType()), T.StructField("src_port", T.IntegerType()),
    T.StructField("dst_addr", T.StringType()), T.StructField("dst_port", T.IntegerType()),
    T.StructField("protocol", T.IntegerType()),
    T.StructField("features", T.ArrayType(T.DoubleType())), T.StructField("label", T.IntegerType())])

REPORTS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("stage_seq", T.IntegerType()),
    T.StructField("written_at", T.TimestampType()), T.StructField("block", T.StringType())])

_HOUR_US = 3_600_000_000
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def file_stream(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The rows of arriving files; a micro-batch holds every file that is new."""
    return spark.readStream.schema(schema).parquet(folder)


def file_order(rows: DataFrame) -> DataFrame:
    """Per capture file of a batch: arrival time, rows, largest start and the file's position.

    One row per file of the batch, so the ordering window is small.
    """
    files = rows.groupBy("capture_file").agg(F.min("ingested_at").alias("_ing"),
                                             F.max("started_at").alias("_mx"),
                                             F.count(F.lit(1)).alias("_rows"))
    w = Window.orderBy("_ing", "capture_file")
    return (files.withColumn("_pos", F.row_number().over(w))
            .withColumn("_prev_mx", F.max("_mx").over(
                w.rowsBetween(Window.unboundedPreceding, -1))))


def first_per_flow(rows: DataFrame) -> DataFrame:
    """Each flow_id's row from its earliest file (``_pos``); copies are identical."""
    w = Window.partitionBy("flow_id").orderBy("_pos")
    return rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def utc_floor(ts: str, unit_us: int):
    """Start of the UTC period of length ``unit_us`` holding ``ts``, whatever the session zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / unit_us).cast("bigint") * unit_us)


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(key):
        spark.conf.set(key, ROCKSDB)


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def scored_counts(spark: SparkSession, landing: str, catalog: ModelCatalog, checkpoint: str,
                  target: str) -> DataFrame:
    """Hourly counts per model and predicted class of the population votes of arriving flows."""
    _use_rocksdb(spark)
    flows = (file_stream(spark, landing, FLOWS_SCHEMA).where(label_ok() & features_ok())
             .select("flow_id", "features", "label", "started_at"))
    votes = scoring.ensemble_votes(flows, catalog, catalog.populations(), ["model_id"],
                                   keep=["flow_id", "label", "started_at"],
                                   keep_schema="flow_id bigint, label int, started_at timestamp",
                                   once_per=["flow_id"])
    counts = (votes.groupBy("model_id", utc_floor("started_at", _HOUR_US).alias("hour"),
                            "prediction")
              .agg(F.count(F.lit(1)).alias("flows"),
                   F.count_if(F.col("label") == F.col("prediction")).alias("correct")))
    table = VersionedTable(spark, target)
    _run(counts.writeStream.outputMode("complete")
         .foreachBatch(lambda df, bid: table.write(df, bid)), checkpoint)
    return table.read()


def attack_alerts(spark: SparkSession, landing: str, catalog: ModelCatalog,
                  attack_classes: DataFrame, checkpoint: str, target: str,
                  model_id: int | None = None, threshold: int = 100) -> DataFrame:
    """Destinations and hours where one model predicts at least ``threshold`` attack flows.

    Each batch publishes the alerts over the threshold and appends the ones that crossed it
    in that batch to an alert log (``<target>/log``).
    """
    _use_rocksdb(spark)
    pops = catalog.populations()
    if model_id is None:
        model_id = min(e.key[0] for e in pops)
    pop = [e for e in pops if e.key[0] == model_id]
    flows = (file_stream(spark, landing, FLOWS_SCHEMA).where(label_ok() & features_ok())
             .select("flow_id", "features", "dst_addr", "started_at"))
    votes = scoring.ensemble_votes(
        flows, catalog, pop, ["model_id"], keep=["flow_id", "dst_addr", "started_at"],
        keep_schema="flow_id bigint, dst_addr string, started_at timestamp")
    attacks = F.broadcast(attack_classes.where("is_attack")
                          .select(F.col("class_id").alias("prediction")))
    # Copies of a flow get the same prediction, so only ids of attacks need to be remembered.
    per_class = (votes.join(attacks, "prediction").dropDuplicates(["flow_id"])
                 .groupBy("dst_addr", utc_floor("started_at", _HOUR_US).alias("hour"),
                          "prediction").agg(F.count(F.lit(1)).alias("n")))
    current = VersionedTable(spark, target + "/current")
    log = VersionedTable(spark, target + "/log")

    def publish(df: DataFrame, bid: int) -> None:
        g = (df.groupBy("dst_addr", "hour")
             .agg(F.sum("n").alias("attack_flows"),
                  F.max(F.struct(F.col("n"), -F.col("prediction"))).alias("top"))
             .where(F.col("attack_flows") >= threshold)
             .select("dst_addr", "hour", F.col("attack_flows").cast("bigint"),
                     (-F.col("top.col2")).cast("int").alias("top_class")))
        before = current.read(before=bid)
        current.write(g, bid)
        fresh = current.read(bid)
        if before is not None:
            fresh = fresh.join(before.select("dst_addr", "hour"), ["dst_addr", "hour"],
                               "left_anti")
        log.write(fresh.withColumn("batch_id", F.lit(bid)), bid)

    _run(per_class.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    return current.read()


def label_windows(spark: SparkSession, landing: str, checkpoint: str, target: str,
                  delay_s: int = 7200, window_s: int = 600) -> DataFrame:
    """Ten-minute counts of labeled flows and bytes, behind a watermark of earlier files.

    Per file, the watermark is the largest ``started_at`` of all earlier files minus
    ``delay_s``; rows below it go to the ``late`` side table; kept valid flows not counted
    before are added to their window. Windows that the new watermark has passed are emitted once to ``emitted``; the returned table has every window, open ones included.
    """
    unit = window_s * 1_000_000
    meta = VersionedTable(spark, target + "/meta")
    seen = VersionedTable(spark, target + "/seen")
    windows = VersionedTable(spark, target + "/windows")
    late = VersionedTable(spark, target + "/late")
    emitted = VersionedTable(spark, target + "/emitted")

    def step(df: DataFrame, bid: int) -> None:
        prev = meta.read(before=bid)
        top = prev.first()["max_started"] if prev is not None else None
        files = file_order(df).checkpoint()
        prev_top = F.lit(top).cast("timestamp")
        earlier = F.greatest(prev_top, F.col("_prev_mx"))
        wm = F.when(earlier.isNotNull(), earlier - F.expr(f"INTERVAL {delay_s} SECONDS"))
        tagged = (df.join(F.broadcast(files.select("capture_file", "_pos", wm.alias("_wm"))),
                          "capture_file")
                  .withColumn("_late", F.coalesce(F.col("started_at") < F.col("_wm"),
                                                  F.lit(False)))).checkpoint()
        late.write(tagged.where("_late").groupBy("capture_file")
                   .agg(F.count(F.lit(1)).alias("dropped")).withColumn("batch_id", F.lit(bid)),
                   bid)
        kept = first_per_flow(tagged.where(~F.col("_late") & F.col("_valid")))
        earlier_ids = [seen.path(v) for v in seen.versions() if v < bid]
        if earlier_ids:
            kept = kept.join(spark.read.parquet(*earlier_ids), "flow_id", "left_anti")
        kept = kept.checkpoint()
        seen.write(kept.select("flow_id"), bid)
        add = (kept.groupBy(utc_floor("started_at", unit).alias("window_start"), "label")
               .agg(F.count(F.lit(1)).alias("flows"),
                    F.sum("_bytes").alias("bytes")))
        old = windows.read(before=bid)
        merged = add if old is None else (
            old.select("window_start", "label", "flows", "bytes").unionByName(add)
            .groupBy("window_start", "label")
            .agg(F.sum("flows").alias("flows"), F.sum("bytes").alias("bytes")))
        batch_top = files.agg(F.max("_mx")).first()[0]
        new_top = max([t for t in (top, batch_top) if t is not None], default=None)
        windows.write(merged, bid)
        if new_top is not None:
            done = F.col("window_start") + F.expr(f"INTERVAL {window_s} SECONDS") <= \
                (F.lit(new_top) - F.expr(f"INTERVAL {delay_s} SECONDS"))
            shown = [emitted.path(v) for v in emitted.versions() if v < bid]
            out = windows.read(bid).where(done)
            if shown:
                out = out.join(spark.read.parquet(*shown).select("window_start", "label"),
                               ["window_start", "label"], "left_anti")
            emitted.write(out.withColumn("batch_id", F.lit(bid)), bid)
        meta.write(spark.createDataFrame([(new_top,)], "max_started timestamp"), bid)

    # The feature arrays stay behind in the scan: windows need only their validity and bytes.
    flows = file_stream(spark, landing, FLOWS_SCHEMA).select(
        "flow_id", "capture_file", "ingested_at", "started_at", "label",
        (label_ok() & features_ok()).alias("_valid"),
        (F.get("features", F.lit(3)) + F.get("features", F.lit(4))).alias("_bytes"))
    _run(flows.writeStream.foreachBatch(step), checkpoint)
    out = windows.read()
    schema = "window_start timestamp, label int, flows bigint, bytes double"
    if out is None:
        return spark.createDataFrame([], schema)
    return out.select("window_start", "label", F.col("flows").cast("bigint"), "bytes")


def ingest_capture_files(spark: SparkSession, landing: str, checkpoint: str,
                         target: str) -> tuple[DataFrame, DataFrame]:
    """Load arriving capture files into an examples table, each file once, with a file log.

    A batch writes its new examples, then its log rows; the log is the commit record, so
    readers only see example parts whose batch is logged and a stop never exposes a partial
    file. Flows already loaded from an earlier file are not loaded again.
    """
    examples = VersionedTable(spark, target + "/examples")
    log = VersionedTable(spark, target + "/log")

    def step(df: DataFrame, bid: int) -> None:
        logged = [log.path(v) for v in log.versions() if v < bid]
        rows = df.select("flow_id", "capture_file", "ingested_at", "started_at", "features",
                         "label")
        if logged:
            rows = rows.join(spark.read.parquet(*logged).select("capture_file"),
                             "capture_file", "left_anti")
        files = file_order(rows).checkpoint()
        new = first_per_flow(rows.where(label_ok() & features_ok())
                             .join(F.broadcast(files.select("capture_file", "_pos")), "capture_file"))
        earlier = [examples.path(v) for v in committed_versions() if v < bid]
        if earlier:
            new = new.join(spark.read.parquet(*earlier).select("flow_id"), "flow_id", "left_anti")
        examples.write(new.select("flow_id", "features", "label", "capture_file"), bid)
        loaded = spark.read.parquet(examples.path(bid)).groupBy("capture_file").agg(
            F.count(F.lit(1)).alias("loaded"))
        entry = (files.join(loaded, "capture_file", "left")
                 .select("capture_file", F.col("_ing").alias("ingested_at"), F.col("_rows").alias("rows"),
                         F.coalesce("loaded", F.lit(0)).cast("bigint").alias("loaded")))
        log.write(entry, bid)

    def committed_versions() -> list[int]:
        return sorted(set(examples.versions()) & set(log.versions()))

    _run(file_stream(spark, landing, FLOWS_SCHEMA).writeStream.foreachBatch(step), checkpoint)
    vs = committed_versions()
    ex_schema = "flow_id bigint, features array<double>, label int"
    ex = (spark.read.parquet(*[examples.path(v) for v in vs]).select("flow_id", "features",
                                                                     "label")
          if vs else spark.createDataFrame([], ex_schema))
    lg = (spark.read.parquet(*[log.path(v) for v in vs])
          if vs else spark.createDataFrame([], "capture_file string, ingested_at timestamp, "
                                               "rows bigint, loaded bigint"))
    return ex, lg


def merge_stage_results(spark: SparkSession, landing: str, checkpoint: str,
                        target: str) -> DataFrame:
    """Upsert parsed stage results by (run_id, stage_seq) as report batches arrive.

    The kept block of a key is the greatest by (complete, written_at, block): a later
    complete block replaces it and an incomplete block never replaces a complete one. The
    choice does not depend on how the input is split into batches, so replays change nothing.
    """
    table = VersionedTable(spark, target)
    keys = ["run_id", "stage_seq"]

    def step(df: DataFrame, bid: int) -> None:
        b = F.col("block")
        complete = b.rlike(r"(?m)^WeightedFalsePositiveRate=[^\n]*\n\z")
        name = F.when(b.rlike(r"^Name=[^\n]*\n"), F.trim(F.regexp_extract(b, r"^Name=([^\n]*)\n", 1)))
        batch = df.select(*keys, "written_at", "block", name.alias("name"),
                          rp.key_value(b, "Accuracy").alias("accuracy"),
                          complete.alias("complete"))
        old = table.read(before=bid)
        both = batch if old is None else old.unionByName(batch)
        best = (both.groupBy(*keys)
                .agg(F.max(F.struct("complete", "written_at", "block", "name", "accuracy"))
                     .alias("k"))
                .select(*keys, "k.written_at", "k.block", "k.name", "k.accuracy", "k.complete"))
        table.write(best, bid)

    _run(file_stream(spark, landing, REPORTS_SCHEMA).writeStream.foreachBatch(step),
         checkpoint)
    out = table.read()
    if out is None:
        return spark.createDataFrame([], "run_id bigint, stage_seq int, name string, "
                                         "accuracy double, complete boolean, "
                                         "written_at timestamp")
    return out.select("run_id", "stage_seq", "name", "accuracy", "complete", "written_at")
