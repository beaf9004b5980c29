"""Text quality classifier: logistic regression on hashed word n-grams.

The tokens of a text are its runs of letters and digits and its runs of other printable
characters, as bytes; each token and each pair of neighbours is hashed to one of ``2 ** hash_bits``
weights, all pairs of equal neighbours to the same one. A score is the logistic function of the sparse dot product of the weights with the
text's relative n-gram frequencies. Weights are learned with follow-the-regularised-leader
updates, one document at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evoforest.llm.batches import text_blocks, text_bytes

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_BASE = np.uint64(0x100000001B3)
#: Frequencies are scaled by this, so that weights stay small.
_SCALE = 10.0


@dataclass(frozen=True)
class TrainingParams:
    """``max_rows``: at most so many labelled documents are learned from, those whose hashed ids
    are smallest. ``updates``: the sample is gone through until so many updates are made.
    ``alpha``, ``beta``: step size; ``l1``, ``l2``: regularisation."""
    max_rows: int = 8000
    updates: int = 24000
    hash_bits: int = 18
    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.1


def _token_class() -> np.ndarray:
    kind = np.ones(256, np.uint8)  # 1: letters and digits, 2: other printable, 0: white space
    for code in range(128):
        if not chr(code).isalnum():
            kind[code] = 0 if code <= 32 or code == 127 else 2
    return kind


_KIND = _token_class()


def _powers(n: int) -> np.ndarray:
    """The powers of the hash base up to the n-th, modulo 2**64."""
    out = np.full(n, _BASE)
    out[:1] = 1
    return np.multiply.accumulate(out)


def ngram_features(raw: np.ndarray, offsets: np.ndarray, hash_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of all documents of a byte block, and the document of each."""
    if not len(raw):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    kind = _KIND[raw]
    edge = np.empty(len(raw), bool)
    edge[0] = True
    np.not_equal(kind[1:], kind[:-1], out=edge[1:])
    edge[offsets[:-1][offsets[:-1] < len(raw)]] = True
    starts = np.flatnonzero(edge)
    # The place of each byte in its token weighs it; sums per token are its hash.
    place = np.arange(len(raw)) - np.repeat(starts, np.diff(np.append(starts, len(raw))))
    codes = (raw.astype(np.uint64) + np.uint64(1)) * _powers(int(place.max()) + 1)[place]
    words = np.add.reduceat(codes, starts)
    real = kind[starts] > 0
    words, starts = words[real], starts[real]
    doc = np.searchsorted(offsets, starts, "right") - 1
    # A token that follows itself is one n-gram for all tokens, so repetition is learned as such.
    pairs = np.where(words[:-1] == words[1:], _BASE, words[:-1] * _ODD + words[1:])[doc[:-1] == doc[1:]]
    hashed = np.concatenate([words, pairs]) * _ODD
    hashed = (hashed ^ (hashed >> np.uint64(32))) * _MIX
    return ((hashed >> np.uint64(64 - hash_bits)).astype(np.int64),
            np.concatenate([doc, doc[:-1][doc[:-1] == doc[1:]]]))


def _sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35, 35)))


def learn_weights(features: list[np.ndarray], labels: list[int], params: TrainingParams) -> np.ndarray:
    """Follow-the-regularised-leader logistic regression; the last weight is the intercept."""
    size = (1 << params.hash_bits) + 1
    z, n = np.zeros(size), np.zeros(size)
    rows = []
    for hashed in features:
        index, count = np.unique(hashed, return_counts=True)
        rows.append((np.append(index, size - 1), np.append(_SCALE * count / max(1, len(hashed)), 1.0)))

    def weights(at):
        shrunk = np.sign(z[at]) * params.l1 - z[at]
        rate = (params.beta + np.sqrt(n[at])) / params.alpha + params.l2
        return np.where(np.abs(z[at]) <= params.l1, 0.0, shrunk / rate)

    for _ in range(-(-params.updates // max(1, len(rows)))):
        for (index, value), label in zip(rows, labels, strict=True):
            w = weights(index)
            gradient = (_sigmoid(float(w @ value)) - label) * value
            step = (np.sqrt(n[index] + gradient ** 2) - np.sqrt(n[index])) / params.alpha
            z[index] += gradient - step * w
            n[index] += gradient ** 2
    return weights(slice(None)).astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, params: TrainingParams = TrainingParams()) -> np.ndarray:
    """Learn from the documents that ``labels(doc_id, label)`` names, up to ``params.max_rows``.

    Rows with a null label or id are left out. Without any label every score is one half."""
    chosen = (labels.where("label IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "label").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(params.max_rows))
    bits = params.hash_bits

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            hashed, doc = ngram_features(*text_bytes(block.column("text")), bits)
            order = np.argsort(doc, kind="stable")
            parts = np.split(hashed[order].astype(np.int32),
                             np.cumsum(np.bincount(doc, minlength=block.num_rows))[:-1])
            yield pa.record_batch({"doc_id": block.column("doc_id"), "label": block.column("label"),
                                   "features": pa.array([p.tobytes() for p in parts], pa.binary())})

    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .select("doc_id", F.col("label").cast("int").alias("label"), "text")
              .mapInArrow(run, "doc_id long, label int, features binary"))
    rows = sorted(sample.toArrow().to_pylist(), key=lambda r: (hash(r["doc_id"] * 0x9E3779B1 % 2**32),
                                                              r["doc_id"], r["features"]))
    return learn_weights([np.frombuffer(r["features"], np.int32) for r in rows],
                         [r["label"] for r in rows], params)


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """One row ``(doc_id, score)`` per document; a higher score means that label 1 is likelier.

    Null and empty texts get the score of the intercept alone."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    bits = (len(weights) - 1).bit_length() - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        for block in text_blocks(batches):
            hashed, doc = ngram_features(*text_bytes(block.column("text")), bits)
            total = np.bincount(doc, w[hashed], block.num_rows)
            count = np.maximum(np.bincount(doc, minlength=block.num_rows), 1)
            yield pa.record_batch({"doc_id": block.column("doc_id"),
                                   "score": pa.array(_sigmoid(_SCALE * total / count + float(w[-1])))})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept apart for measuring: a fifth of the ids, by checksum."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3,
                  params: TrainingParams = TrainingParams()) -> DataFrame:
    """Score every document after learning from the labels that are not held out.

    ``labels`` has ``doc_id`` and ``quality`` (1: good, 0: poor). Returns one row per row of
    ``docs``: ``doc_id``, ``held_out``, ``score`` between 0 and 1, and ``predicted``, which is 1
    from ``threshold`` on. Further columns are ignored; an empty table gives an empty result.
    """
    known = labels.where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    return score(docs, train(docs, known, params)).select(
        "doc_id", held_out().alias("held_out"), "score",
        F.when(F.col("score") >= threshold, 1).otherwise(0).alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3,
              params: TrainingParams = TrainingParams()) -> DataFrame:
    """The documents that the classifier accepts, with all their columns."""
    poor = score_quality(docs, labels, threshold, params).where("predicted = 0").select("doc_id").distinct()
    return docs.join(poor, "doc_id", "left_anti")
