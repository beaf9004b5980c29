"""Tokens of whole texts: encoding, a compressed file format for ids, and length statistics.

The file format keeps chunks of whole documents in ascending id order. A chunk's token ids are cut
into blocks of fixed size; a block is transposed into byte planes (all lowest bytes, then all
second bytes, ...) or bit planes, which compress far better than the ids themselves, and each plane
is compressed with zstandard. Beside the planes each chunk has its index: where planes end, which
documents it holds and how many ids each has. Chunks are rows of Parquet files, so Spark writes
them atomically to any store and reads them in parallel.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from evoforest.llm.batches import ENCODED_BYTES, text_blocks
from evoforest.llm.word_cache import WordCache
from evoforest.session import checkpoint_dir

#: Places where the tokenizer's words depend on what stands around them: white space in a row or at the
#: text's end, and marks after other marks.
_JOINED = re.compile(r"\s(?!\S)|(?:[^\w\s]|_)[.,;:!?]\s|\0")


_ASCII = frozenset(map(chr, range(128)))
#: ASCII white space as a space, marks that end a word as a dot, letters, digits and all other bytes of a
#: letter as a, control characters as zero, and the rest as #.
_KINDS = bytes(32 if c in b" \t\n\v\f\r" else 46 if c in b".,;:!?" else 97 if c > 127 or chr(c).isalnum() else 0 if c < 32 else 35
               for c in range(256))


def _has_single_words(text: str) -> bool:
    """Whether ``_JOINED`` finds nothing in a text, mostly without looking at its characters one by one."""
    if not text.isascii() and not all(map(str.isalnum, set(text) - _ASCII)):
        return _JOINED.search(text) is None
    kinds = text.encode().translate(_KINDS)
    return not (kinds[-1:] == b" " or b"  " in kinds or b"#. " in kinds or b".. " in kinds or b"\0" in kinds)


def _split_words(text: str) -> list[str]:
    """The words of a text, each with a space before it but for those that begin with ``\\0``.

    Line ends, and marks at the end of a word, stand alone, so that fewer different words occur."""
    text = text.replace("\n", " \0\n \0")
    for mark in ".,;:!?":
        text = text.replace(f"{mark} ", f" \0{mark} ")
    return f"\0{text}".split(" ")


class TextEncoder:
    """Encodes texts with a byte-level tokenizer, whose words begin at single spaces."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        #: Strings that have an id of their own wherever they stand, also inside a word.
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        #: The tokenizer's letter for each byte.
        self.letters = {b: chr(b) if chr(b).isprintable() and b not in (32, 160, 173) else None for b in range(256)}
        self.letters |= dict(zip([b for b, c in self.letters.items() if c is None], map(chr, range(256, 512))))
        self.words = WordCache(self._encode_word, 600_000)

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<i4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_word(self, word: str) -> bytes:
        """Ids of a word with a space before it, or of one without that begins with ``\\0``."""
        text = word[1:] if word[:1] == "\0" else f" {word}"
        if text.strip(" ").isalpha():  # a word of letters alone is not cut any further
            letters = text.encode().decode("latin-1").translate(self.letters)
            return array("i", [t.id for t in self.model.tokenize(letters)]).tobytes()
        return self._encode_whole([text])[0]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit integers, without special tokens around it."""
        plain = [_has_single_words(t) and not any(a in t for a in self.added) for t in texts]
        return [self.words.encode_text(_split_words(t)) if p else self._encode_whole([t])[0] for t, p in zip(texts, plain)]


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> TextEncoder:
    """One encoder per Python worker, so that tasks after the first find its words known."""
    return TextEncoder(tokenizer_json)


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def pack(ids: np.ndarray, block_ids: int, bit_planes: bool) -> tuple[bytes, list[int]]:
    """Compressed planes of all blocks, and where each plane ends."""
    compress = zstandard.ZstdCompressor(level=3).compress
    planes = []
    for i in range(0, len(ids), block_ids):
        block = ids[i:i + block_ids].astype("<u4").view(np.uint8).reshape(-1, 4)
        if bit_planes:
            block = np.unpackbits(block, axis=1, bitorder="little")
            planes += [compress(np.packbits(p, bitorder="little").tobytes()) for p in block.T]
        else:
            planes += [compress(p.tobytes()) for p in block.T]
    return b"".join(planes), np.cumsum([len(p) for p in planes], dtype=np.int64).tolist()


def unpack(data: bytes, plane_ends: list[int], n_ids: int, block_ids: int, bit_planes: bool) -> np.ndarray:
    """The ids that ``pack`` was given."""
    expand = zstandard.ZstdDecompressor().decompress
    planes = [np.frombuffer(expand(data[a:b]), np.uint8) for a, b in zip([0, *plane_ends], plane_ends)]
    out, width = [], 32 if bit_planes else 4
    for k in range(0, len(planes), width):
        size = min(block_ids, n_ids - k // width * block_ids)
        block = np.stack(planes[k:k + width], axis=1)
        if bit_planes:
            bits = np.unpackbits(np.stack(planes[k:k + width]), axis=1, count=size, bitorder="little")
            block = np.packbits(bits.T, axis=1, bitorder="little")
        out.append(np.ascontiguousarray(block).view("<u4").ravel())
    return np.concatenate(out) if out else np.empty(0, "<u4")


_CHUNKS = ("shard int, before long, doc_ids array<long>, doc_ends array<int>, "
           "block_ids int, bit_planes boolean, plane_ends array<long>, planes binary")


def write_token_files(docs: DataFrame, tokenizer_json: str, path: str, end_id: int = 0,
                      block_ids: int = 1 << 16, bit_planes: bool = False) -> None:
    """Encode the whole texts of ``docs(doc_id, text)`` and write them to a new folder ``path``.

    Documents stand in ascending ``doc_id`` order, each closed by ``end_id``; a null text has that
    id alone. Further columns are not written."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, before = shared_encoder(tokenizer_json), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<i4").tobytes()
        for block in text_blocks(batches, block_bytes=ENCODED_BYTES):
            ids = [x + end for x in encoder.encode([t or "" for t in block.column("text").to_pylist()])]
            ends = np.cumsum([len(x) for x in ids]) // 4
            planes, plane_ends = pack(np.frombuffer(b"".join(ids), "<i4"), block_ids, bit_planes)
            row = {"shard": shard, "before": before, "doc_ids": block.column("doc_id").to_pylist(),
                   "doc_ends": ends.tolist(), "block_ids": block_ids, "bit_planes": bit_planes,
                   "plane_ends": plane_ends, "planes": planes}
            before += int(ends[-1])
            yield pa.RecordBatch.from_pylist([row], schema)

    schema = pa.schema([("shard", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("doc_ends", pa.list_(pa.int32())), ("block_ids", pa.int32()), ("bit_planes", pa.bool_()),
                        ("plane_ends", pa.list_(pa.int64())), ("planes", pa.binary())])
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, _CHUNKS).write.parquet(path))


def _stored_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The written chunks, each with the number of ids in all partitions before its own."""
    chunks = spark.read.schema(_CHUNKS).parquet(path)
    # One row per written partition.
    sizes = chunks.groupBy("shard").agg(F.max(F.col("before") + F.element_at("doc_ends", -1)).alias("size"))
    earlier = sizes.select("shard", (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("shard_start"))
    return chunks.join(F.broadcast(earlier), "shard")


def _stored_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array, list[bytes]]]:
    """Ids, starts and token ids of the documents of each chunk."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            ends = row["doc_ends"]
            data = unpack(row["planes"], row["plane_ends"], ends[-1], row["block_ids"], row["bit_planes"]).tobytes()
            begins, first = [0, *ends[:-1]], row["shard_start"] + row["before"]
            yield (pa.array(row["doc_ids"], pa.int64()), pa.array([first + b for b in begins], pa.int64()),
                   [data[a * 4:b * 4] for a, b in zip(begins, ends)])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (little-endian 32-bit
    integers in a binary column) of every document that ``write_token_files`` wrote."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, starts, ids in _stored_documents(batches):
            yield pa.record_batch([doc_ids, starts, pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])

    return _stored_chunks(spark, path).mapInArrow(run, "doc_id long, start long, ids binary")


def summarise_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per written document its ``start``, number of ids and their CRC-32, to compare stores by."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, starts, ids in _stored_documents(batches):
            yield pa.record_batch([doc_ids, starts, pa.array([len(x) // 4 for x in ids], pa.int64()),
                                   pa.array(map(zlib.crc32, ids), pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return _stored_chunks(spark, path).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_lengths(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``n_tokens``, the encoded length of every document, and nothing else; 0 for a null text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_json)
        for block in text_blocks(batches, block_bytes=ENCODED_BYTES):
            ids = encoder.encode([t or "" for t in block.column("text").to_pylist()])
            yield pa.record_batch({"n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64())})

    return docs.select("text").mapInArrow(run, "n_tokens long")


def context_limits(lengths: DataFrame, bucket: int = 4096) -> DataFrame:
    """What each context limit keeps of the corpus, from the exact histogram of ``n_tokens``.

    One row per length that occurs, taken as limit: ``n_docs`` of that length, ``docs_over`` and
    ``tokens_over`` (documents longer than the limit and their tokens), ``total_docs``,
    ``total_tokens``, ``tokens_kept`` when longer documents are cut at the limit, and ``quantile``,
    the share of documents that fit. The values for any other limit follow from the next smaller
    row. An empty table gives an empty result."""
    histogram = lengths.groupBy(F.col("n_tokens").alias("context_limit")).agg(F.count("*").alias("n_docs"))
    checkpoint_dir(lengths.sparkSession)
    # Small, and read twice below; without the checkpoint all texts would be encoded twice.
    histogram = histogram.withColumn("bucket", F.floor(F.col("context_limit") / bucket)).checkpoint()
    tokens = F.sum(F.col("context_limit") * F.col("n_docs"))
    # Suffix sums in two levels: within a range of lengths, and over the few ranges.
    ranges = histogram.groupBy("bucket").agg(F.sum("n_docs").alias("docs"), tokens.alias("tokens"))
    above = Window.orderBy(F.desc("bucket"))
    every = above.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranges = ranges.select("bucket", *[(F.sum(c).over(above) - F.col(c)).alias(f"{c}_above") for c in ("docs", "tokens")],
                           *[F.sum(c).over(every).alias(f"total_{c}") for c in ("docs", "tokens")])
    longer = Window.partitionBy("bucket").orderBy(F.desc("context_limit"))
    summed = histogram.join(ranges, "bucket").select(
        "context_limit", "n_docs", (F.sum("n_docs").over(longer) - F.col("n_docs") + F.col("docs_above")).alias("docs_over"),
        (tokens.over(longer) - F.col("context_limit") * F.col("n_docs") + F.col("tokens_above")).alias("tokens_over"),
        "total_docs", "total_tokens")
    return summed.select("*", (F.col("total_tokens") - F.col("tokens_over") + F.col("docs_over") * F.col("context_limit")).alias("tokens_kept"),
                         (1 - F.col("docs_over") / F.col("total_docs")).alias("quantile"))
