"""Tree of all beginnings that conversations share, to see what a prefix cache would save.

A conversation's turns are cut into blocks of fixed length. Each block has a digest of its turns and
of everything before it, so equal digests mean equal conversations up to there, and one aggregation groups
them. Only where different blocks follow the same beginning are their turns compared, once for each
different block, to find the turn at which they part. Sums over a subtree need no walk through the
tree: every node belongs to the first conversation that goes through it, which adds its nodes' values
to all blocks above them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evoforest.session import checkpoint_dir

BLOCK_TURNS = 4
DIGEST_BYTES = 16
WORD = r"[^\x20\x09-\x0D]+"
_BLOCKS = ("conv_id long, no long, parent binary, key binary, turns array<struct<digest: binary, words: long>>, last boolean")


def _turn_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, digest, words``, so that texts are not shuffled."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    body = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    return turns.select("conv_id", F.lit(1).alias("kind"), "turn", F.substring(F.unhex(F.sha2(body, 256)), 1, DIGEST_BYTES).alias("digest"),
                        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))


def conversation_blocks(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Blocks of turns of every conversation in ``ids``, the first of which begins with the empty root.

    ``parent`` is the ``key`` of the conversation's block before it."""
    roots = ids.select("conv_id", F.lit(0), F.lit(None), F.lit(b""), F.lit(0))
    schema = pa.schema([("conv_id", pa.int64()), ("no", pa.int64()), ("parent", pa.binary()), ("key", pa.binary()),
                        ("turns", pa.list_(pa.struct([("digest", pa.binary()), ("words", pa.int64())]))), ("last", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, no, parent, held, out = None, 0, b"", [], []

        def close(last: bool) -> bytes:
            key = hashlib.sha256(parent + b"".join(d for d, _ in held)).digest()[:DIGEST_BYTES]
            out.append((conv, no, parent, key, [{"digest": d, "words": w} for d, w in held], last))
            return key

        for batch in batches:
            for c, digest, words in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "digest", "words"))):
                if c != conv:
                    if held:
                        close(True)
                    conv, no, parent, held = c, 0, b"", []
                elif len(held) == BLOCK_TURNS:
                    no, parent, held = no + 1, close(False), []
                held.append((digest, words))
            yield pa.record_batch([pa.array([r[i] for r in out], f.type) for i, f in enumerate(schema)], schema=schema)
            out.clear()
        if held:
            close(True)
            yield pa.record_batch([pa.array([r[i] for r in out], f.type) for i, f in enumerate(schema)], schema=schema)

    return (_turn_digests(turns).unionAll(roots).repartition("conv_id")
            .sortWithinPartitions("conv_id", "kind", "turn", "digest").select("conv_id", "digest", "words").mapInArrow(run, _BLOCKS))


def _block_kinds(blocks: DataFrame) -> DataFrame:
    """Each different block once, with the keys of the nodes on its way.

    A block without siblings has its nodes for itself; elsewhere a node's key is the digest up to its turn."""
    kinds = blocks.groupBy("key").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("owner"),
                                      *[F.first(c).alias(c) for c in ("no", "parent", "turns")]).checkpoint()
    alone = kinds.groupBy("parent").agg(F.count("*").alias("n"), F.min("key").alias("key")).where("n = 1").select("key", F.lit(True).alias("alone"))
    begun = "aggregate(slice(turns.digest, 1, t), parent, (all, d) -> concat(all, d))"
    return kinds.join(alone, "key", "left").withColumn("alone", F.col("alone").isNotNull()).withColumn("path", F.expr(
        f"transform(sequence(1, size(turns)), t -> CASE WHEN t = size(turns) THEN key WHEN alone THEN concat(key, CAST(char(t) AS BINARY)) "
        f"ELSE substring(unhex(sha2({begun}, 256)), 1, {DIGEST_BYTES}) END)"))


def _digest_ends(blocks: DataFrame) -> DataFrame:
    """``node, ends_sha256``: digest of the ids of all conversations that end at a node, in ascending order."""
    ids = (blocks.where("last").groupBy("key", F.floor(F.col("conv_id") / 1024).alias("part"))
           .agg(F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for key, part in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
                if key == node:
                    state.update(f",{part}".encode())
                else:
                    done.append((node, state))
                    node, state = key, hashlib.sha256(part.encode())
            yield rows([d for d in done if d[1]])
        if state:
            yield rows([(node, state)])

    def rows(done: list) -> pa.RecordBatch:
        return pa.record_batch([pa.array([n for n, _ in done], pa.binary()), pa.array([s.hexdigest() for _, s in done], pa.string())],
                               ["node", "ends_sha256"])

    return (ids.repartition("key").sortWithinPartitions("key", "part").select("key", "ids")
            .mapInArrow(run, "node binary, ends_sha256 string"))


def conversation_tree(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row for each different beginning of the conversations in ``turns(conv_id, turn, role, text)``.

    ``ids(conv_id)`` names further conversations, which have no turns. A node stands for the first
    ``depth`` turns of its ``n_convs`` conversations; the root has none. It has ``conv_id``, the smallest of
    these; ``parent_conv_id``, the same of its parent; ``n_children``; ``n_leaves``, nodes without children
    in its subtree; ``saved_tokens``, the words that sharing the subtree's turns saves; and ``ends_sha256``,
    a digest of the ids that end here, comma-joined in ascending order.

    Turns stand in ascending order, null first; equal numbers are ordered by content, and repeated rows
    count each. A null role or text is empty. Rows without ``conv_id`` are left out. An empty table gives an
    empty result; further columns are not looked at.
    """
    checkpoint_dir(turns.sparkSession)
    turns = turns.where("conv_id IS NOT NULL")
    known = turns.select("conv_id") if ids is None else turns.select("conv_id").unionAll(ids.where("conv_id IS NOT NULL").select("conv_id"))
    blocks = conversation_blocks(turns, known.distinct()).checkpoint()
    kinds = _block_kinds(blocks).checkpoint()

    steps = kinds.select("*", F.posexplode("path").alias("t", "node")).select(
        "alone", "node", F.when(F.col("t") == 0, F.col("parent")).otherwise(F.expr("path[t - 1]")).alias("above"), "no",
        (F.col("no") * BLOCK_TURNS + F.col("t")).alias("depth"), F.expr("turns[t].words").alias("words"), "n_convs", F.col("owner").alias("conv_id"))
    keys = ["node", "above", "no", "depth", "words"]
    shared = steps.where("NOT alone").groupBy(*keys).agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    nodes = steps.where("alone").select(*keys, "n_convs", "conv_id").unionAll(shared)
    children = nodes.groupBy(F.col("above").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = (nodes.join(children, "node", "left").fillna(0, ["n_children"])
             .withColumn("saved", (F.col("n_convs") - 1) * F.col("words"))
             .withColumn("leaf", (F.col("n_children") == 0).cast("long")).checkpoint())

    own = nodes.groupBy("conv_id", "no").agg(F.sum("saved").alias("saved"), F.sum("leaf").alias("leaves"),
                                             F.collect_list(F.struct("depth", "saved", "leaf")).alias("own"))
    later = Window.partitionBy("conv_id").orderBy(F.desc("no")).rowsBetween(Window.unboundedPreceding, -1)
    below = (blocks.select("conv_id", "no", "key").join(own, ["conv_id", "no"], "left")
             .select("key", "own", *[F.coalesce(F.sum(c).over(later), F.lit(0)).alias(c) for c in ("saved", "leaves")])
             .groupBy("key").agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"), F.first("own", ignorenulls=True).alias("own")))

    def from_here(value: str, later: str) -> F.Column:
        return F.expr(f"{later} + aggregate(filter(coalesce(own, array()), o -> o.depth >= no * {BLOCK_TURNS} + t), 0L, (n, o) -> n + o.{value})")

    parts = (kinds.select("key", "no", "alone", "path").join(below, "key").select("*", F.posexplode("path").alias("t", "node"))
             .select("alone", "node", from_here("saved", "saved").alias("saved_tokens"), from_here("leaf", "leaves").alias("n_leaves")))
    sums = parts.where("alone").drop("alone").unionAll(
        parts.where("NOT alone").groupBy("node").agg(F.sum("saved_tokens"), F.sum("n_leaves")))
    parents = nodes.where("n_children > 0").select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(sums, "node").join(_digest_ends(blocks), "node", "left").join(parents, "above", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
