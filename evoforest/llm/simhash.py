"""Near-duplicate groups by SimHash fingerprints, found with covering bit masks.

A fingerprint has one bit per hash position, set when most word shingles of the text have it
set, so similar texts differ in few bits. Documents link when their fingerprints differ in at
most ``max_bits`` bits, and linked documents form groups.

The search is exact. Bit ``i`` carries a code in ``max_bits + 1`` binary digits, and each of the
``2 ** (max_bits + 1) - 1`` masks leaves out the bits whose code is orthogonal to one non-zero
vector. Any ``max_bits`` codes have such a vector in common, so two fingerprints within the radius
agree on all bits of some mask and meet in that mask's table. In a table, members are not compared pair
by pair: those within the radius share a midpoint, a value half the radius away from each, and
at most a few dozen different fingerprints lie that close to one midpoint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evoforest.llm.batches import text_blocks
from evoforest.llm.components import connected_components
from evoforest.session import checkpoint_dir

BITS = 64
SEED = 42


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text as a signed 64-bit integer; 0 for a text without words.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased. A text of fewer
    words than a shingle is one shingle."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    k = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in
                       zip(starts[:len(words) - k + 1].tolist(), (ends[k - 1:] - 1).tolist())],
                      np.uint64)
    votes = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 200):  # at most 200 ones fit in a byte-wide sum
        bits = np.unpackbits(hashes[part:part + 200].view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        votes += np.add.reduce(bits, axis=0, dtype=np.uint8)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row ``(doc_id, fingerprint)`` per document; the fingerprint is a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            marks = [fingerprint(t, shingle_words) for t in block.column("text").to_pylist()]
            yield pa.record_batch({"doc_id": block.column("doc_id"),
                                   "fingerprint": pa.array(marks, pa.int64())})

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def covering_masks(max_bits: int) -> list[int]:
    """Bit masks such that any ``max_bits`` positions are all outside at least one of them."""
    size = 1 << (max_bits + 1)
    codes = [i % (size - 1) + 1 for i in range(BITS)]
    return [sum(1 << i for i, code in enumerate(codes) if (code & v).bit_count() % 2)
            for v in range(1, size)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def links(marks: DataFrame, max_bits: int = 2) -> DataFrame:
    """Edges ``(hi, lo)`` that connect all fingerprints within ``max_bits`` of each other.

    ``marks`` holds different fingerprints. ``max_bits`` must be even. Not every close pair gets
    an edge, but every close pair is connected, and every edge is a close pair."""
    if max_bits < 0 or max_bits % 2:
        raise ValueError("max_bits must be an even number, 0 or more")
    tables = F.array(*[F.struct(F.lit(n).alias("no"), F.lit(_signed(mask)).alias("mask"))
                       for n, mask in enumerate(covering_masks(max_bits))])
    keys = (marks.select("fingerprint", F.explode(tables).alias("t"))
            .select("fingerprint", "t.no", F.col("fingerprint").bitwiseAND(F.col("t.mask")).alias("key")))
    shared = keys.groupBy("no", "key").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    # Members of a table's bucket differ only in bits outside its mask.
    flips = F.create_map(*[x for n, mask in enumerate(covering_masks(max_bits)) for x in (
        F.lit(n), F.array(*[F.lit(_signed(sum(1 << i for i in bits)))
                            for size in range(max_bits // 2 + 1)
                            for bits in combinations([i for i in range(BITS) if not mask >> i & 1], size)]))])
    near = (keys.join(shared, ["no", "key"])
            .select("fingerprint", F.explode(flips[F.col("no")]).alias("flip"))
            .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("midpoint")))
    return (near.groupBy("midpoint").agg(F.collect_set("fingerprint").alias("all")).where("size(all) > 1")
            .select(F.explode("all").alias("hi"), F.array_min("all").alias("lo"))
            .where("hi > lo").distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 lower-case hex digits) and
    ``component_id``, the smallest id that links of at most ``max_bits`` bits reach.

    Null, empty and blank texts have fingerprint zero and link like any other. Repeated rows are
    kept. An empty table gives an empty result; further columns of ``docs`` are not looked at.
    """
    checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(links(first.select("fingerprint"), max_bits))
    rooted = (first.join(roots, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = rooted.join(groups, "root").select("fingerprint", "component_id")
    return marked.join(members, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0")).alias("fingerprint"),
        "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents whose id is the smallest of their near-duplicate group, unchanged.

    Rows without an id are left out, as they cannot be told apart."""
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi")
