"""Removal of passages that repeat across documents, found by content-defined chunking.

A rolling gear hash over the last 16 bytes decides where a text is cut, so the same passage is
cut at the same places wherever it stands, whatever was inserted before it. A chunk is a
duplicate if a document with a smaller id has a chunk of the same 128-bit digest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evoforest.llm.batches import text_blocks, text_bytes

WINDOW = 16
_GEAR = np.random.default_rng(16).integers(0, 1 << 16, 256, np.uint16)


def chunk_bounds(raw: np.ndarray, offsets: np.ndarray, cut_bits: int = 5) -> np.ndarray:
    """Where the documents of a byte block are cut: sorted ends of chunks, each document's own
    end among them. One place in ``2 ** cut_bits`` is a cut; cuts stand at least ``WINDOW``
    bytes apart and between characters."""
    gear = _GEAR[raw]
    for step in (1, 2, 4, 8):
        gear[step:] += gear[:-step] << np.uint16(step)
    cuts = np.flatnonzero(gear < (1 << (16 - cut_bits))) + 1
    cuts = cuts[cuts < len(raw)]
    cuts = cuts[(raw[cuts] & 0xC0) != 0x80]
    # Cuts near a document's begin depend on the text before it, so they must not displace others.
    cuts = cuts[cuts - offsets[np.searchsorted(offsets, cuts, "right") - 1] >= WINDOW]
    cuts = cuts[np.diff(cuts, prepend=-WINDOW) >= WINDOW]
    return np.union1d(cuts, offsets[1:][np.diff(offsets) > 0])


def _digests(raw: np.ndarray, ends: np.ndarray) -> np.ndarray:
    data, at = raw.tobytes(), ends.tolist()
    digest = xxhash.xxh3_128_digest
    joined = b"".join([digest(data[a:b]) for a, b in zip([0, *at[:-1]], at)])
    return np.frombuffer(joined, np.int64).reshape(-1, 2)


def _chunks(docs: DataFrame, cut_bits: int) -> DataFrame:
    """``(high, low, doc_id)``: the digest of every chunk of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            raw, offsets = text_bytes(block.column("text"))
            if len(raw):
                ends = chunk_bounds(raw, offsets, cut_bits)
                keys = _digests(raw, ends)
                doc = np.searchsorted(offsets, ends, "left") - 1
                yield pa.record_batch({"high": pa.array(keys[:, 0]), "low": pa.array(keys[:, 1]),
                                       "doc_id": block.column("doc_id").take(pa.array(doc))})

    return docs.select("doc_id", "text").mapInArrow(run, "high long, low long, doc_id long")


def _removed(data: bytes, ends: list[int], repeated: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Spans of whole words inside runs of repeated chunks, each at least ``least`` bytes long."""
    spans, start = [], None
    for begin, end, again in zip([0, *ends[:-1]], ends, repeated.tolist()):
        if again and start is None:
            start = begin
        if start is not None and (not again or end == len(data)):
            stop = end if again else begin
            a = start if not start else data.find(b" ", start, stop) + 1 or start
            b = stop if stop == len(data) else data.rfind(b" ", a, stop) + 1 or stop
            if b - a >= least:
                spans.append((a, b))
            start = None
    return spans


def remove_repeated_passages(docs: DataFrame, least_bytes: int = 48, cut_bits: int = 5) -> DataFrame:
    """Cut out of each document what a document with a smaller id also has.

    Returns the rows and columns of ``docs`` with the remaining ``text``, plus ``n_bytes`` (before)
    and ``n_removed``. Stretches under ``least_bytes`` stay, and so may the first and last chunk
    of a passage, which other text shares. A copy of a whole document leaves an empty text; a
    null text stays null. Rows with the same id count as one document. Columns of ``docs`` that
    are themselves called ``n_bytes`` or ``n_removed`` are replaced.
    """
    chunks = _chunks(docs, cut_bits)
    shared = (chunks.groupBy("high", "low")
              .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
              .where("first_id < last_id").drop("last_id"))
    found = (chunks.join(shared, ["high", "low"]).where("doc_id > first_id")
             .groupBy("doc_id").agg(F.collect_set("high").alias("_repeated_chunks"))
             .withColumnRenamed("doc_id", "_found_id"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            texts, sizes, removed = [], [], []
            for text, repeated in zip(block.column("text"), block.column("_repeated_chunks")):
                data = (text.as_py() or "").encode("utf-8")
                spans = []
                if repeated.is_valid and data:
                    raw = np.frombuffer(data, np.uint8)
                    ends = chunk_bounds(raw, np.array([0, len(raw)]), cut_bits)
                    again = np.isin(_digests(raw, ends)[:, 0], repeated.values.to_numpy())
                    spans = _removed(data, ends.tolist(), again, least_bytes)
                keep = [0, *[x for span in spans for x in span], len(data)]
                texts.append(b"".join([data[a:b] for a, b in zip(keep[::2], keep[1::2])]).decode("utf-8")
                             if text.is_valid else None)
                sizes.append(len(data))
                removed.append(sum(b - a for a, b in spans))
            columns = {name: block.column(name) for name in names}
            columns |= {"text": pa.array(texts, pa.string()), "n_bytes": pa.array(sizes, pa.int64()),
                        "n_removed": pa.array(removed, pa.int64())}
            yield pa.record_batch(columns)

    docs = docs.drop("n_bytes", "n_removed")
    names = docs.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    joined = docs.join(found, docs["doc_id"] == found["_found_id"], "left").drop("_found_id")
    return joined.mapInArrow(cut, f"{schema}, n_bytes long, n_removed long")
