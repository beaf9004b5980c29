"""Phrases whose words stand together more often than apart (collocations), for each language.

Texts are gathered into blocks of one language. Prefix sums of a polynomial over a block's bytes give
the fingerprint of any run of words by one subtraction and one product (Rabin-Karp), and Spark adds up
the fingerprints' counts over all blocks. Every fingerprint carries the block that it occurs in, so the
frequent ones go back to just these blocks, where their phrases are read from the text and counted as
text: phrases that share a fingerprint are told apart there, and only frequent phrases are ever
written out. Runs of three and four words are looked at only where all pairs in them are frequent.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evoforest.llm.batches import text_blocks
from evoforest.session import new_output_dir

LONGEST = 4
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
#: A-Z in lower case, tabs as spaces, and all characters that end a piece as line ends.
_PLAIN = bytes(10 if chr(c) in ".,;:!?\n\v\f\r" else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))
_GAPS = re.compile(rb" *\n[ \n]*|  +")


def _plain_text(text: str) -> bytes:
    """Pieces of a text, one a line, with single spaces between words."""
    data = text.encode("utf-8", "surrogatepass").translate(_PLAIN)
    return _GAPS.sub(lambda gap: b"\n" if b"\n" in gap[0] else b" ", data).strip(b" \n")


@lru_cache(maxsize=2)
def _all_powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out, out=out)


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers modulo 2**64; tables are kept in sizes that many blocks share."""
    return _all_powers(base, 1 << max(20, n.bit_length()))[:n]


class Fingerprints:
    """Fingerprints of all runs of words within the pieces of a block."""

    def __init__(self, text: bytes, lang: str):
        raw = np.frombuffer(text, np.uint8)
        gap = np.flatnonzero((raw == 32) | (raw == 10))
        self.starts = np.concatenate([[0], gap + 1]) if len(raw) else np.empty(0, np.int64)
        self.ends = np.append(gap, len(raw)) if len(raw) else np.empty(0, np.int64)
        self.piece = np.searchsorted(np.flatnonzero(raw == 10), self.starts)
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        self.sums[1:] = raw
        self.sums[1:] += np.uint64(1)
        self.sums[1:] *= _powers(_BASE, len(raw))
        np.cumsum(self.sums, out=self.sums)
        self.back = _powers(_INVERSE, len(raw))[self.starts]
        self.seed = np.frombuffer(hashlib.blake2b(lang.encode("utf-8", "surrogatepass"), digest_size=8).digest(), np.uint64)[0]

    def of(self, words: int) -> tuple[np.ndarray, np.ndarray]:
        """First word of each run of so many words, and its fingerprint in 48 bits; odd for single words."""
        last = words - 1
        first = np.flatnonzero(self.piece[last:] == self.piece[:len(self.piece) - last])
        mark = (self.sums[self.ends[first + last]] - self.sums[self.starts[first]]) * self.back[first] + self.seed
        mark = (mark ^ (mark >> np.uint64(32))) * np.uint64(_BASE)
        return first, (mark >> np.uint64(16)).view(np.int64) & ~1 | (words == 1)


def _text_blocks_by_language(docs: DataFrame, block_bytes: int) -> DataFrame:
    """``block, lang, words, text``: texts of one language together, and their number of words."""
    schema = pa.schema([("block", pa.int64()), ("lang", pa.string()), ("words", pa.int64()), ("text", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = {}
        sizes: Counter = Counter()
        number = TaskContext.get().partitionId() << 40

        def flush(lang: str) -> Iterator[pa.RecordBatch]:
            nonlocal number
            text = b"\n".join(waiting.pop(lang))
            del sizes[lang]
            start = 0
            while start < len(text):  # phrases end with their piece, so long texts can be cut after one
                end = text.find(b"\n", start + block_bytes)
                part = text[start:end if end >= 0 else len(text)]
                yield pa.record_batch([[number], [lang], [part.count(b" ") + part.count(b"\n") + 1], [part]], schema=schema)
                number, start = number + 1, start + len(part) + 1

        for block in text_blocks(batches, block_bytes=block_bytes):
            for lang, text in zip(block.column("lang").to_pylist(), block.column("text").to_pylist()):
                if text and (data := _plain_text(text)):
                    waiting.setdefault(lang, []).append(data)
                    sizes[lang] += len(data)
                    if sizes[lang] >= block_bytes:
                        yield from flush(lang)
            if sizes.total() > 8 * block_bytes:
                for lang in list(waiting):
                    yield from flush(lang)
        for lang in list(waiting):
            yield from flush(lang)

    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(
        run, "block long, lang string, words long, text binary")


def _frequent(counts: DataFrame, min_count: int) -> DataFrame:
    """``block, mark`` of all fingerprints that occur often enough over all blocks."""
    total = F.sum("n").over(Window.partitionBy("mark"))
    return counts.withColumn("total", total).where(F.col("total") >= min_count).select("block", "mark")


def _marks(block: int, marks: np.ndarray) -> pa.RecordBatch:
    marks, n = np.unique(marks, return_counts=True)
    return pa.record_batch({"mark": marks, "block": np.full(len(marks), block), "n": n})


def phrase_counts(docs: DataFrame, min_count: int = 30, block_bytes: int = 3 << 18) -> tuple[DataFrame, DataFrame]:
    """Counts ``lang, phrase, words, n`` of all phrases of one to four words that occur ``min_count``
    times or more, and ``lang, n``, all words of each language.

    Words are parted by spaces and tabs, phrases do not go beyond ``.,;:!?`` or a line end, A-Z count as
    a-z, and a missing language is ``und``."""
    spark = docs.sparkSession
    path = new_output_dir(spark, "phrase-blocks")
    _text_blocks_by_language(docs, block_bytes).write.parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts")

    def words_and_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, lang, text in zip(*(batch.column(c) for c in ("block", "lang", "text"))):
                prints = Fingerprints(text.as_py(), lang.as_py())
                yield _marks(block.as_py(), np.concatenate([prints.of(1)[1], prints.of(2)[1]]))

    pairs = texts.select("block", "lang", "text").mapInArrow(words_and_pairs, "mark long, block long, n long")
    _frequent(pairs, min_count).write.parquet(f"{path}/short")

    def longer_runs(block: pa.Table, known: pa.Table) -> pa.Table:
        prints = Fingerprints(block["text"][0].as_py(), block["lang"][0].as_py())
        first, marks = prints.of(2)
        frequent = np.zeros(len(prints.starts) + LONGEST, bool)
        frequent[first[np.isin(marks, known["mark"].to_numpy())]] = True
        found = []
        for words in range(3, LONGEST + 1):
            first, marks = prints.of(words)
            found.append(marks[np.all([frequent[first + i] for i in range(words - 1)], axis=0)])
        return pa.Table.from_batches([_marks(block["block"][0].as_py(), np.concatenate(found))])

    short = spark.read.parquet(f"{path}/short")
    by_block = texts.select("block", "lang", "text").groupBy("block")
    longer = by_block.cogroup(short.where("mark & 1 = 0").groupBy("block")).applyInArrow(longer_runs, "mark long, block long, n long")
    _frequent(longer, min_count).write.parquet(f"{path}/long")

    def read_phrases(block: pa.Table, known: pa.Table) -> pa.Table:
        text, lang = block["text"][0].as_py(), block["lang"][0].as_py()
        prints, marks = Fingerprints(text, lang), known["mark"].to_numpy()
        parts = []
        for words in range(1, LONGEST + 1):
            first, own = prints.of(words)
            first = first[np.isin(own, marks)]
            ends = prints.ends[first + words - 1]
            counts = Counter(text[a:b] for a, b in zip(prints.starts[first].tolist(), ends.tolist()))
            parts.append(pa.table([pa.array([lang] * len(counts), pa.string()), pa.array(counts.keys(), pa.binary()),
                                   pa.array([words] * len(counts), pa.int32()), pa.array(counts.values(), pa.int64())],
                                  ["lang", "phrase", "words", "n"]))
        return pa.concat_tables(parts)

    known = short.unionAll(spark.read.parquet(f"{path}/long"))
    phrases = (by_block.cogroup(known.groupBy("block"))
               .applyInArrow(read_phrases, "lang string, phrase binary, words int, n long")
               .groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))
    phrases.select("lang", F.col("phrase").cast("string").alias("phrase"), "words", "n").write.parquet(f"{path}/phrases")
    return spark.read.parquet(f"{path}/phrases"), texts.groupBy("lang").agg(F.sum("words").alias("n"))


def collocations(docs: DataFrame, min_count: int = 30, best: int = 2000, inside_pct: int = 80) -> DataFrame:
    """The ``best`` phrases of two to four words of each language in ``docs(text, lang)``.

    A phrase that occurs ``a`` times is cut in two after each of its words; with ``l`` and ``r`` occurrences
    of the parts its score is ``2000000 * a / (l + r)``, rounded down, and the cut with the lowest score
    counts (the first of equal ones). A phrase is left out when a longer frequent one that contains it occurs
    at least ``inside_pct`` percent as often. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``,
    ``n`` (all words of the language) and ``score``. Null and empty texts have no words, repeated rows
    count each, and an empty table gives an empty result; further columns are not looked at.
    """
    counts, totals = phrase_counts(docs, min_count)
    word = F.split("phrase", " ")
    candidates = counts.where("words > 1").withColumn("word", word)

    def run_of(start: F.Column | int, length: F.Column) -> F.Column:
        return F.array_join(F.slice("word", start, length), " ")

    inner = F.expr("flatten(transform(sequence(2, words - 1), k -> transform(sequence(1, words - k + 1), "
                   "i -> array_join(slice(word, i, k), ' '))))")
    covered = (candidates.where("words > 2").select("lang", "n", F.explode(inner).alias("phrase"))
               .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    parts = [counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(n)) for side, n in (("head", "l"), ("tail", "r"))]
    wide = "CAST({} AS DECIMAL(20))".format
    cuts = (candidates.select("lang", "phrase", "word", F.col("n").alias("a"), "words", F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
            .withColumn("head", run_of(1, F.col("k"))).withColumn("tail", run_of(F.col("k") + 1, F.col("words") - F.col("k")))
            .join(parts[0], ["lang", "head"]).join(parts[1], ["lang", "tail"])
            .withColumn("score", F.expr(f"{wide('a')} * 2000000 div ({wide('l')} + {wide('r')})"))
            .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    kept = (cuts.join(covered, ["lang", "phrase"], "left")
            .where(F.expr(f"longer IS NULL OR {wide('longer')} * 100 < {wide('a')} * {int(inside_pct)}")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
