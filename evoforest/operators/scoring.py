"""Scoring saved trees on flows: per-tree predictions, ensemble votes and fitness counters.

Two scoring paths share one model representation (``functions.trees``):

* The default is ``mapInArrow`` over broadcast NumPy node arrays (``functions.tree_arrays``).
  Each task routes a batch through every tree at once and emits either row outputs
  (predictions, votes) or partial counters (correct counts, confusion cells, agreements),
  which Spark then sums with an ordinary partial-plus-final aggregation. Its generated code
  does not grow with the model, so hundreds of trees score in one pass.
* ``expression_votes`` compiles a small ensemble into nested ``CASE WHEN`` expressions that
  stay inside whole-stage code generation; it is meant for a few small trees and is kept
  as an independent check of the Arrow path.

The flows are scanned once per job; the only other shuffles are the deduplication of flows
and the final sums of the small partials.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evoforest.functions.tree_arrays import (PackedTrees, add_votes, leaves, pack, packed_paths, root_left, route,
                                             side_starts, vote)
from evoforest.functions.trees import DEFAULT_MAX_NODES, Tree, collect_trees, tree_chunks
from evoforest.functions.votes import hard_vote
from evoforest.session import checkpoint_dir
from evoforest.sources.flows import NUM_CLASSES


#: Chunks of trees that score a row one after the other in one task, each in a Python process of its own.
MAX_PIPED_CHUNKS = 4


@dataclass
class Ensemble:
    """A named group of trees that vote together (a model's population or one forest)."""

    key: tuple
    tree_ids: list[int]


class ModelCatalog:
    """The saved tree catalog and node tables of one or more models.

    Only the model is read to the driver; flows never are. Models of more than ``max_nodes`` nodes
    are scored in several chunks.
    """

    def __init__(self, trees: DataFrame, nodes: DataFrame, max_nodes: int = DEFAULT_MAX_NODES):
        self.trees_df = trees
        self.nodes_df = nodes
        self.max_nodes = max_nodes
        self.rows = trees.select("tree_id", "model_id", "forest_no", "generation",
                                 "member").collect()
        self._compiled: dict[int, Tree] | None = None

    @property
    def spark(self) -> SparkSession:
        return self.trees_df.sparkSession

    def all_tree_ids(self) -> list[int]:
        return sorted(int(r["tree_id"]) for r in self.rows)

    def model_of(self) -> dict[int, int]:
        return {int(r["tree_id"]): int(r["model_id"]) for r in self.rows}

    def populations(self) -> list[Ensemble]:
        """Each model's members (member true); equal trees each count."""
        out: dict[int, list[int]] = {}
        for r in self.rows:
            if r["member"]:
                out.setdefault(int(r["model_id"]), []).append(int(r["tree_id"]))
        return [Ensemble((m,), sorted(ids)) for m, ids in sorted(out.items())]

    def forests(self) -> list[Ensemble]:
        """Trained forests: trees of one model and forest_no with generation 0."""
        out: dict[tuple, list[int]] = {}
        for r in self.rows:
            if r["generation"] == 0 and r["forest_no"] is not None:
                out.setdefault((int(r["model_id"]), int(r["forest_no"])), []).append(
                    int(r["tree_id"]))
        return [Ensemble(k, sorted(ids)) for k, ids in sorted(out.items())]

    def compiled(self, tree_ids: Sequence[int] | None = None) -> dict[int, Tree]:
        if self._compiled is None:
            self._compiled = collect_trees(self.nodes_df)
        if tree_ids is None:
            return dict(self._compiled)
        return {t: self._compiled.get(t, Tree(t)) for t in tree_ids}


# ---------------------------------------------------------------------------------------
# Arrow engine


def features_matrix(batch: pa.RecordBatch, column: str = "features") -> np.ndarray:
    """The feature arrays of a batch, all of one length, as an ``(n, width)`` float matrix."""
    arr = batch.column(column)
    values = arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    return values.reshape(len(arr), -1)


def _int_list(matrix: np.ndarray, value_type=pa.int32(), null_below: int | None = 0) -> pa.Array:
    n, k = matrix.shape
    flat = matrix.reshape(-1)
    mask = flat < null_below if null_below is not None else None
    values = pa.array(flat, type=value_type, mask=mask)
    offsets = pa.array(np.arange(0, n * k + 1, k, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, values)


def summed_in_tasks(df: DataFrame, count: Callable[[pa.RecordBatch], np.ndarray],
                    emit: Callable[[np.ndarray], dict[str, np.ndarray]], schema: str) -> DataFrame:
    """Counters that every task adds up over its batches and hands on once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                total = count(batch) if total is None else total + count(batch)
        if total is not None:
            yield pa.record_batch({name: pa.array(values) for name, values in emit(total).items()})

    return df.mapInArrow(run, schema)


class ArrowScorer:
    """Trees packed once and broadcast, with mapInArrow jobs over them."""

    def __init__(self, spark: SparkSession, trees: Sequence[Tree],
                 starts: Sequence[str] | None = None):
        self.spark = spark
        self.n_trees = len(trees)
        self.packed: PackedTrees = pack(trees, starts)
        self.bc = spark.sparkContext.broadcast(self.packed)

    def _map(self, df: DataFrame, fn: Callable[[pa.RecordBatch, PackedTrees], dict],
             schema: str) -> DataFrame:
        bc = self.bc
        names = [f.strip().split(" ")[0] for f in schema.split(",")]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            packed = bc.value
            for batch in batches:
                if batch.num_rows == 0:
                    continue
                cols = fn(batch, packed)
                if cols is None:
                    continue
                yield pa.RecordBatch.from_arrays([cols[n] for n in names], names=names)

        return df.mapInArrow(run, schema)

    def predictions(self, df: DataFrame, keep: Sequence[str], keep_schema: str,
                    features: str = "features") -> DataFrame:
        """``keep`` columns plus ``preds array<int>`` (null for an unreachable node)."""
        keep = list(keep)

        def fn(batch, packed):
            out = {k: batch.column(k) for k in keep}
            out["preds"] = _int_list(route(packed, features_matrix(batch, features)))
            return out

        return self._map(df.select(*keep, features), fn, f"{keep_schema}, preds array<int>")

    def votes(self, df: DataFrame, keep: Sequence[str], keep_schema: str,
              groups: Sequence[Sequence[int]], weights: Sequence[Sequence[int]] | None,
              num_classes: int, features: str = "features") -> DataFrame:
        """``keep`` plus ``votes array<int>`` and ``scores array<bigint>``, one per group."""
        keep = list(keep)
        groups = [np.asarray(g, np.int64) for g in groups]
        ws = [np.ones(len(g), np.int64) if weights is None else np.asarray(w, np.int64)
              for g, w in zip(groups, weights or groups)]

        def fn(batch, packed):
            preds = route(packed, features_matrix(batch, features))
            wins, scores = [], []
            for g, w in zip(groups, ws):
                win, score = vote(preds[:, g], w, num_classes)
                wins.append(win)
                scores.append(score)
            out = {k: batch.column(k) for k in keep}
            out["votes"] = _int_list(np.stack(wins, axis=1))
            out["scores"] = _int_list(np.stack(scores, axis=1), pa.int64(), None)
            return out

        return self._map(df.select(*keep, features), fn,
                         f"{keep_schema}, votes array<int>, scores array<bigint>")

    def correct_counts(self, df: DataFrame, label: str = "label",
                       features: str = "features") -> DataFrame:
        """Per tree index ``t``: correct predictions and rows."""
        bc = self.bc

        def count(batch: pa.RecordBatch) -> np.ndarray:
            right = route(bc.value, features_matrix(batch, features)) == batch.column(label).to_numpy(zero_copy_only=False)[:, None]
            return np.stack([right.sum(axis=0), np.full(right.shape[1], len(right))]).astype(np.int64)

        def emit(total: np.ndarray) -> dict:
            return {"t": np.arange(total.shape[1], dtype=np.int32), "correct": total[0], "n": total[1]}

        partial = summed_in_tasks(df.select(label, features), count, emit, "t int, correct bigint, n bigint")
        return partial.groupBy("t").agg(F.sum("correct").alias("correct"),
                                        F.sum("n").alias("total"))

    def confusion_counts(self, df: DataFrame, num_classes: int, label: str = "label",
                         features: str = "features") -> DataFrame:
        """Per tree index, label and prediction: number of rows (non-empty cells)."""
        k, bc = int(num_classes), self.bc

        def count(batch: pa.RecordBatch) -> np.ndarray:
            preds = route(bc.value, features_matrix(batch, features)).astype(np.int64)
            y = batch.column(label).to_numpy(zero_copy_only=False).astype(np.int64)[:, None]
            ok = (preds >= 0) & (preds < k) & (y >= 0) & (y < k)
            code = (np.arange(preds.shape[1]) * k + y) * k + preds
            return np.bincount(code[ok], minlength=preds.shape[1] * k * k)

        partial = summed_in_tasks(df.select(label, features), count, lambda total: confusion_cells(total, k, "t"),
                                  "t int, label int, prediction int, n bigint")
        return partial.groupBy("t", "label", "prediction").agg(F.sum("n").alias("n"))

    def pair_counts(self, df: DataFrame, groups: Sequence[Sequence[int]], label: str = "label",
                    features: str = "features") -> DataFrame:
        """Per group ``g`` and places ``a, b`` in it: rows on which both trees agree, and on which both are right.

        Each class is one matrix product, so memory does not grow with rows times pairs."""
        bc, groups = self.bc, [np.asarray(g, np.int64) for g in groups]

        def count(batch: pa.RecordBatch) -> np.ndarray:
            preds = route(bc.value, features_matrix(batch, features))
            right = (preds == batch.column(label).to_numpy(zero_copy_only=False)[:, None]).astype(np.float32)
            out = []
            for g in groups:
                own = preds[:, g]
                chosen = ((own == c).astype(np.float32) for c in np.unique(own) if c >= 0)
                agree = sum((m.T @ m for m in chosen), np.zeros((len(g), len(g)), np.float32))
                out.append(np.stack([agree, right[:, g].T @ right[:, g], np.full_like(agree, len(own))]).reshape(3, -1))
            return np.rint(np.concatenate(out, axis=1)).astype(np.int64)

        def emit(total: np.ndarray) -> dict:
            return {**_group_places(groups), "agree": total[0], "both_correct": total[1], "n": total[2]}

        partial = summed_in_tasks(df.select(label, features), count, emit, "g int, a int, b int, agree bigint, both_correct bigint, n bigint")
        return partial.where("a < b").groupBy("g", "a", "b").agg(
            F.sum("agree").alias("agree"), F.sum("both_correct").alias("both_correct"), F.sum("n").alias("total"))


def confusion_cells(total: np.ndarray, num_classes: int, key: str) -> dict[str, np.ndarray]:
    """The cells above zero of flat counters ``(key, label, prediction)``."""
    cells, k = np.flatnonzero(total), num_classes
    return {key: (cells // (k * k)).astype(np.int32), "label": (cells // k % k).astype(np.int32),
            "prediction": (cells % k).astype(np.int32), "n": total[cells]}


def _group_places(groups: Sequence[np.ndarray]) -> dict[str, np.ndarray]:
    """Group and both places of every ordered pair within a group."""
    sizes = [len(g) for g in groups]
    return {name: np.concatenate(parts).astype(np.int32) for name, parts in (
        ("g", [np.full(m * m, g) for g, m in enumerate(sizes)]), ("a", [np.repeat(np.arange(m), m) for m in sizes]),
        ("b", [np.tile(np.arange(m), m) for m in sizes]))}


def scorer(catalog: ModelCatalog, order: Sequence[int],
           starts: Sequence[str] | None = None) -> ArrowScorer:
    trees = catalog.compiled(order)
    return ArrowScorer(catalog.spark, [trees[t] for t in order], starts)


def ids_frame(spark: SparkSession, ids: Sequence[int], name: str = "tree_id") -> DataFrame:
    """Small frame of model ids with their position ``t``."""
    return spark.createDataFrame([(i, int(t)) for i, t in enumerate(ids)], f"t int, {name} bigint")


# ---------------------------------------------------------------------------------------
# Jobs


def predict_trees(examples: DataFrame, catalog: ModelCatalog) -> DataFrame:
    """One row per example and tree: flow_id, tree_id, prediction."""
    order = catalog.all_tree_ids()
    scored = scorer(catalog, order).predictions(examples, ["flow_id"], "flow_id bigint")
    ids = F.array(*[F.lit(t).cast("bigint") for t in order])
    return (scored.select("flow_id", F.posexplode("preds").alias("t", "prediction"))
            .select("flow_id", F.get(ids, F.col("t")).alias("tree_id"), "prediction"))


def _classes_of(trees: dict[int, Tree], ids: Sequence[int]) -> list[int]:
    classes: set[int] = set()
    for t in ids:
        classes |= trees[t].leaf_predictions()
    return sorted(classes) or [0]


def ensemble_votes(examples: DataFrame, catalog: ModelCatalog, ensembles: list[Ensemble],
                   key_names: Sequence[str], keep: Sequence[str] = ("flow_id", "label"),
                   keep_schema: str = "flow_id bigint, label int",
                   weights: dict[int, int] | None = None,
                   num_classes: int = NUM_CLASSES, once_per: Sequence[str] = ()) -> DataFrame:
    """One row per ensemble and example: key columns, ``keep`` columns and the vote.

    With ``weights`` each tree's vote counts its weight and the winning sum is ``score``.
    Examples that are equal in the ``once_per`` columns are copies, of which one is returned; they
    are told apart after scoring, so that votes are shuffled instead of feature arrays.
    """
    key_types = ["int" if k == "forest_no" else "bigint" for k in key_names]
    tail = ["prediction"] + (["score"] if weights is not None else [])
    if not ensembles:
        schema = ", ".join([f"{k} {t}" for k, t in zip(key_names, key_types)] +
                           [keep_schema, "prediction int"] +
                           (["score bigint"] if weights is not None else []))
        return examples.sparkSession.createDataFrame([], schema)
    compiled = catalog.compiled()
    # Ensembles vote apart from each other, so they can be scored in groups of bounded size.
    sizes = [sum(len(compiled[t].nodes) for t in e.tree_ids if t in compiled) for e in ensembles]
    if len(ensembles) == 1 and sizes[0] > catalog.max_nodes:
        trees = catalog.compiled(ensembles[0].tree_ids)
        voted = vote_in_chunks(examples.select(*keep, "features"), [trees[t] for t in ensembles[0].tree_ids],
                               None if weights is None else [weights.get(t, 0) for t in ensembles[0].tree_ids], catalog.max_nodes)
        names = [F.lit(v).cast(kind).alias(k) for v, k, kind in zip(ensembles[0].key, key_names, key_types)]
        return _one_of_each(voted.select(*names, *keep, *tail), once_per)
    if len(ensembles) > 1 and sum(sizes) > catalog.max_nodes:
        half = len(ensembles) // 2
        first, second = [ensemble_votes(examples, catalog, part, key_names, keep, keep_schema, weights, num_classes, once_per)
                         for part in (ensembles[:half], ensembles[half:])]
        return first.unionByName(second)
    order = sorted({t for e in ensembles for t in e.tree_ids})
    pos = {t: i for i, t in enumerate(order)}
    trees = catalog.compiled(order)
    max_class = max([num_classes - 1] + [c for t in order for c in trees[t].leaf_predictions()])
    groups = [[pos[t] for t in e.tree_ids] for e in ensembles]
    w = None if weights is None else [[weights.get(t, 0) for t in e.tree_ids] for e in ensembles]
    scored = scorer(catalog, order).votes(examples, list(keep), keep_schema, groups, w,
                                          max_class + 1)
    key_arrays = [F.array(*[F.lit(e.key[i]).cast(key_types[i]) for e in ensembles]).alias(k)
                  for i, k in enumerate(key_names)]
    parts = {"prediction": "votes", "score": "scores"}
    scored = _one_of_each(scored.select(*keep, *[parts[t] for t in tail]), once_per)
    zipped = F.arrays_zip(*key_arrays, *[F.col(parts[t]).alias(t) for t in tail])
    return scored.select(*keep, F.inline(zipped)).select(*key_names, *keep, *tail)


def _one_of_each(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.dropDuplicates(list(keys)) if keys else rows


def vote_in_chunks(rows: DataFrame, trees: Sequence[Tree], weights: Sequence[int] | None = None,
                   max_nodes: int = DEFAULT_MAX_NODES, features: str = "features",
                   names: tuple[str, str] = ("prediction", "score")) -> DataFrame:
    """``rows`` without ``features``, with the prediction (int) of one ensemble and its score (bigint).

    The trees are sent out in chunks of at most ``max_nodes`` nodes. Each chunk adds its votes to the
    classes' scores, which travel with their row, so nothing is shuffled and no chunk depends on the
    ensemble's size. Rows without features have no prediction."""
    spark, chunks = rows.sparkSession, tree_chunks(trees, max_nodes)
    classes = max((c for t in trees for c in t.leaf_predictions()), default=0) + 1
    weights = np.ones(len(trees), np.int64) if weights is None else np.asarray(weights, np.int64)
    keep = [f for f in rows.schema if f.name != features]
    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in keep)
    done = 0
    if len(chunks) > MAX_PIPED_CHUNKS:
        checkpoint_dir(spark)
    out = rows.select(*[F.col(f"`{f.name}`") for f in keep], features)
    for no, chunk in enumerate(chunks, 1):
        bc, own, last = spark.sparkContext.broadcast(pack(chunk)), weights[done:done + len(chunk)], no == len(chunks)
        done += len(chunk)

        def run(batches: Iterator[pa.RecordBatch], bc=bc, own=own, first=no == 1, last=last) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                known = batch.column(features).is_valid().to_numpy(zero_copy_only=False)
                x = features_matrix(batch.filter(pa.array(known)), features) if known.any() else np.empty((0, 1))
                scores = (np.zeros((len(x), classes), np.int64) if first else
                          batch.column("_scores").flatten().to_numpy().reshape(-1, classes)[known].copy())
                add_votes(scores, route(bc.value, x), own)
                columns = [batch.column(f.name) for f in keep]
                if last:
                    win = np.zeros((2, len(known)), np.int64)
                    win[0, known], win[1, known] = scores.argmax(axis=1), scores.max(axis=1)
                    columns += [pa.array(win[0], pa.int32(), mask=~known), pa.array(win[1], pa.int64(), mask=~known)]
                else:
                    every = np.zeros((len(known), classes), np.int64)
                    every[known] = scores
                    columns += [batch.column(features), _int_list(every, pa.int64(), None)]
                yield pa.RecordBatch.from_arrays(columns, [f.name for f in keep] + ([*names] if last else [features, "_scores"]))

        out = out.mapInArrow(run, kept + (f"`{names[0]}` int, `{names[1]}` bigint" if last else f"`{features}` array<double>, _scores array<bigint>"))
        if no % MAX_PIPED_CHUNKS == 0 and not last:
            out = out.checkpoint()
    return out


def population_vote(examples: DataFrame, catalog: ModelCatalog, **kw) -> DataFrame:
    """Hard majority vote of every model's current population, per valid flow."""
    return ensemble_votes(examples, catalog, catalog.populations(), ["model_id"], **kw)


def forest_vote(examples: DataFrame, catalog: ModelCatalog) -> DataFrame:
    """Hard majority vote of every trained forest, per valid flow."""
    return ensemble_votes(examples, catalog, catalog.forests(), ["model_id", "forest_no"])


def correct_table(examples: DataFrame, catalog: ModelCatalog, order: Sequence[int]) -> DataFrame:
    """tree_id, correct, total for the given trees; trees with no rows scored get zeros."""
    trees, counts, done = catalog.compiled(order), None, 0
    for chunk in tree_chunks([trees[t] for t in order], catalog.max_nodes):
        part = ArrowScorer(catalog.spark, chunk).correct_counts(examples).withColumn("t", F.col("t") + done)
        counts, done = part if counts is None else counts.unionByName(part), done + len(chunk)
    ids = ids_frame(catalog.spark, order)
    if counts is None:
        return ids.select("tree_id", F.lit(0).cast("bigint").alias("correct"), F.lit(0).cast("bigint").alias("total"))
    return (ids.join(counts, "t", "left")
            .select("tree_id", F.coalesce("correct", F.lit(0)).cast("bigint").alias("correct"),
                    F.coalesce("total", F.lit(0)).cast("bigint").alias("total")))


def tree_fitness(examples: DataFrame, catalog: ModelCatalog) -> DataFrame:
    """Every saved tree's correct count on valid flows, with the total and accuracy."""
    fit = correct_table(examples, catalog, catalog.all_tree_ids())
    models = catalog.trees_df.select("tree_id", "model_id")
    return (fit.join(models, "tree_id")
            .select("tree_id", "model_id", "correct", "total",
                    F.try_divide(F.col("correct"), F.col("total")).alias("accuracy")))


def fitness_weights(examples: DataFrame, catalog: ModelCatalog,
                    tree_ids: Sequence[int]) -> dict[int, int]:
    """Correct counts of the given trees, as a small driver-side map (vote weights)."""
    order = sorted(set(tree_ids))
    rows = correct_table(examples, catalog, order).collect()
    return {int(r["tree_id"]): int(r["correct"]) for r in rows}


def weighted_population_vote(examples: DataFrame, catalog: ModelCatalog, num_classes: int = NUM_CLASSES) -> DataFrame:
    """Population vote in which every member's vote counts its own correct count.

    Each flow is routed once: a stored matrix keeps what every tree predicts for it, one byte a tree, from which
    first the weights and then the votes are counted."""
    pops, spark = catalog.populations(), catalog.spark
    order = sorted({t for e in pops for t in e.tree_ids})
    trees = catalog.compiled(order)
    classes = max([num_classes - 1, *(c for t in order for c in trees[t].leaf_predictions())]) + 1
    if not order or classes > 255 or sum(len(t.nodes) for t in trees.values()) > catalog.max_nodes:
        weights = fitness_weights(examples, catalog, order)
        return ensemble_votes(examples, catalog, pops, ["model_id"], weights=weights)
    bc = scorer(catalog, order).bc

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                preds = route(bc.value, features_matrix(batch)).astype(np.uint8)  # a missing prediction is class 255
                yield pa.record_batch({"flow_id": batch.column("flow_id"), "label": batch.column("label"),
                                       "preds": pa.array([row.tobytes() for row in preds], pa.binary())})

    def matrix(batch: pa.RecordBatch) -> np.ndarray:
        return np.frombuffer(b"".join(batch.column("preds").to_pylist()), np.uint8).reshape(-1, len(order))

    checkpoint_dir(spark)
    stored = examples.select("flow_id", "label", "features").mapInArrow(predict, "flow_id bigint, label int, preds binary").checkpoint()
    right = summed_in_tasks(
        stored, lambda batch: (matrix(batch) == batch.column("label").to_numpy(zero_copy_only=False)[:, None]).sum(axis=0),
        lambda total: {"t": np.arange(len(total), dtype=np.int32), "correct": total}, "t int, correct bigint")
    weights = np.zeros(len(order), np.int64)
    for r in right.groupBy("t").agg(F.sum("correct").alias("correct")).collect():
        weights[r["t"]] = r["correct"]
    groups = [(e.key[0], np.searchsorted(order, e.tree_ids)) for e in pops]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            preds = matrix(batch)
            for model_id, own in groups:
                win, score = vote(preds[:, own], weights[own], classes)
                yield pa.record_batch({"model_id": pa.array(np.full(len(win), model_id)), "flow_id": batch.column("flow_id"),
                                       "label": batch.column("label"), "prediction": pa.array(win), "score": pa.array(score)})

    return stored.mapInArrow(count, "model_id bigint, flow_id bigint, label int, prediction int, score bigint")


def per_tree_confusion(examples: DataFrame, catalog: ModelCatalog,
                       num_classes: int = NUM_CLASSES) -> DataFrame:
    """Confusion counts of every tree: tree_id, label, prediction, n (non-empty cells)."""
    order = catalog.all_tree_ids()
    trees = catalog.compiled(order)
    k = max([num_classes - 1] + [c for t in order for c in trees[t].leaf_predictions()]) + 1
    cells = scorer(catalog, order).confusion_counts(examples, k)
    ids = ids_frame(catalog.spark, order)
    return (cells.join(F.broadcast(ids), "t")
            .select("tree_id", "label", "prediction", F.col("n").cast("bigint")))


def pairwise_tree_agreement(examples: DataFrame, catalog: ModelCatalog) -> DataFrame:
    """Per model and member pair (tree_a < tree_b): agreements and joint correct counts."""
    pops = catalog.populations()
    order = sorted({t for e in pops for t in e.tree_ids})
    pos = {t: i for i, t in enumerate(order)}
    members = [sorted(set(e.tree_ids)) for e in pops]
    meta = [(g, i, j, e.key[0], a, b) for g, (e, ids) in enumerate(zip(pops, members))
            for i, a in enumerate(ids) for j, b in enumerate(ids) if i < j]
    schema = ("model_id bigint, tree_a bigint, tree_b bigint, agree bigint, "
              "both_correct bigint, agreement double")
    if not meta:
        return catalog.spark.createDataFrame([], schema)
    counts = scorer(catalog, order).pair_counts(examples, [[pos[t] for t in ids] for ids in members])
    names = catalog.spark.createDataFrame(meta, "g int, a int, b int, model_id bigint, tree_a bigint, "
                                                "tree_b bigint")
    return (names.join(counts, ["g", "a", "b"], "left")
            .select("model_id", "tree_a", "tree_b",
                    F.coalesce("agree", F.lit(0)).cast("bigint").alias("agree"),
                    F.coalesce("both_correct", F.lit(0)).cast("bigint").alias("both_correct"),
                    F.try_divide(F.col("agree"), F.col("total")).alias("agreement")))


def mislabeled_candidates(examples: DataFrame, catalog: ModelCatalog) -> DataFrame:
    """Flows whose label all members of a model (two or more) contradict with one class."""
    pops = [e for e in catalog.populations() if len(e.tree_ids) >= 2]
    if not pops:
        return catalog.spark.createDataFrame(
            [], "model_id bigint, flow_id bigint, label int, prediction int")
    order = sorted({t for e in pops for t in e.tree_ids})
    pos = {t: i for i, t in enumerate(order)}
    scored = scorer(catalog, order).predictions(examples, ["flow_id", "label"],
                                                "flow_id bigint, label int")
    p = F.col("preds")
    structs = []
    for e in pops:
        first = F.element_at(p, pos[e.tree_ids[0]] + 1)
        same = F.lit(True)
        for t in e.tree_ids[1:]:
            same = same & (F.element_at(p, pos[t] + 1) == first)
        structs.append(F.struct(F.lit(e.key[0]).cast("bigint").alias("model_id"),
                                (same & (first != F.col("label"))).alias("hit"),
                                first.alias("prediction")))
    return (scored.select("flow_id", "label", F.inline(F.array(*structs)))
            .where("hit").select("model_id", "flow_id", "label", "prediction"))


def expression_votes(examples: DataFrame, catalog: ModelCatalog, ensembles: list[Ensemble],
                     key_name: str = "model_id") -> DataFrame:
    """Hard votes of small ensembles as whole-stage-codegen expressions (no Python)."""
    order = sorted({t for e in ensembles for t in e.tree_ids})
    trees = catalog.compiled(order)
    feats = F.col("features")
    preds: dict[int, Column] = {t: trees[t].expr(feats) for t in order}
    staged = examples.select("flow_id", "label",
                             *[preds[t].alias(f"p_{i}") for i, t in enumerate(order)])
    pos = {t: i for i, t in enumerate(order)}
    structs = [F.struct(F.lit(e.key[0]).cast("bigint").alias(key_name),
                        hard_vote([F.col(f"p_{pos[t]}") for t in e.tree_ids],
                                  _classes_of(trees, e.tree_ids)).alias("prediction"))
               for e in ensembles]
    return (staged.select("flow_id", "label", F.inline(F.array(*structs)))
            .select(key_name, "flow_id", "label", "prediction"))


def root_side_counts(examples: DataFrame, roots: list[Tree], subs: list[Tree],
                     groups: Sequence[Sequence[int]], spark: SparkSession) -> DataFrame:
    """Crossover counters per group of tree indexes.

    For each group (a model's eligible members) and ordered pair (a, b) of its trees:
    ``left_correct`` counts rows that a's root sends left and b's left subtree classifies
    correctly; ``right_correct`` mirrors it on the right. Per batch these are two small
    matrix products, added up within each task and summed by Spark.
    """
    bc = spark.sparkContext.broadcast((pack(roots), pack(subs, side_starts(subs, "L")), pack(subs, side_starts(subs, "R"))))
    groups = [np.asarray(g, np.int64) for g in groups]

    def count(batch: pa.RecordBatch) -> np.ndarray:
        x, y = features_matrix(batch), batch.column("label").to_numpy(zero_copy_only=False)[:, None]
        goes_left = root_left(bc.value[0], x).astype(np.float32)
        sides = [(way, (route(subtrees, x) == y).astype(np.float32)) for way, subtrees in zip((goes_left, 1 - goes_left), bc.value[1:])]
        return np.rint([np.concatenate([(way[:, g].T @ right[:, g]).ravel() for g in groups]) for way, right in sides]).astype(np.int64)

    partial = summed_in_tasks(examples.select("label", "features"), count,
                              lambda total: {**_group_places(groups), "left_correct": total[0], "right_correct": total[1]},
                              "g int, a int, b int, left_correct bigint, right_correct bigint")
    return partial.groupBy("g", "a", "b").agg(F.sum("left_correct").alias("left_correct"),
                                              F.sum("right_correct").alias("right_correct"))


def leaf_class_counts(examples: DataFrame, catalog: ModelCatalog, tree_ids: Sequence[int],
                      num_classes: int = NUM_CLASSES) -> DataFrame:
    """``tree_id, path, label, n``: how many rows of each class end in each leaf.

    Every task adds up its own rows and emits its counts once."""
    spark, trees = catalog.spark, catalog.compiled(tree_ids)
    out = spark.createDataFrame([], "tree_id bigint, path string, label int, n bigint")
    for chunk in tree_chunks([trees[t] for t in tree_ids], catalog.max_nodes):
        places = [(i, t.tree_id, path) for i, (t, path) in
                  enumerate(((t, path) for t in chunk for path in packed_paths(t)), 1)]
        bc = spark.sparkContext.broadcast(pack(chunk))

        def run(batches: Iterator[pa.RecordBatch], bc=bc, size=(len(places) + 1) * num_classes) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(size, np.int64)
            for batch in batches:
                label = batch.column("label").to_numpy(zero_copy_only=False).astype(np.int64)
                cells = leaves(bc.value, features_matrix(batch)) * num_classes + label[:, None]
                counts += np.bincount(cells.ravel(), minlength=size)
            found = np.flatnonzero(counts)
            yield pa.record_batch({"node": pa.array(found // num_classes, pa.int32()),
                                   "label": pa.array(found % num_classes, pa.int32()), "n": pa.array(counts[found])})

        cells = examples.select("label", "features").mapInArrow(run, "node int, label int, n bigint")
        out = out.unionByName(cells.groupBy("node", "label").agg(F.sum("n").alias("n"))
                              .join(spark.createDataFrame(places, "node int, tree_id bigint, path string"), "node").drop("node"))
    return out
