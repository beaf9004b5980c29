"""Quality rules: counts that give junk away, and how far a text is from its language.

A reference per language holds two histograms over all its documents: the shares of character classes
and those of its common words. A document's own histograms are compared with them by Jensen-Shannon
distance. Short texts differ from any reference by chance alone, so the divergence that a text of the
same length has by chance is taken off first, and texts under a minimum length are not kept at all.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evoforest.llm.batches import text_blocks
from evoforest.session import checkpoint_dir

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
MARKS = b".,;:!?'\"()-"
#: Classes of bytes; continuation bytes belong to the character before them.
_SPACE, _SYMBOL, _MARK, _UPPER, _DIGIT, _LOWER, _OTHER, _CONTINUED = range(8)


def _class_of(code: int) -> int:
    char = chr(code)
    if code >= 128:
        return _CONTINUED if code < 192 else _LOWER
    for kind, chars in ((_SPACE, SPACES), (_SYMBOL, SYMBOLS), (_MARK, MARKS)):
        if code in chars:
            return kind
    return _UPPER if char.isupper() else _DIGIT if char.isdigit() else _LOWER if char.islower() else _OTHER


_CLASSES = bytes(map(_class_of, range(256)))
#: Letters and digits in lower case; all other ASCII characters part words.
_PLAIN = bytes(c if c >= 128 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))


@dataclass(frozen=True)
class RuleParams:
    """``min_words``: shorter texts fail. ``max_repeated``: highest share of words in repeated windows.
    ``max_distance``: highest Jensen-Shannon distance (0 to 1) of either histogram, chance taken off.
    ``common_share``: a word is common when it makes up this share of its language's words.
    ``min_reference_words``, ``min_reference_share``: a language with fewer words, or a smaller share of
    all words, gives no reference, so that there are at most ``1 / min_reference_share`` references."""
    min_words: int = 50
    max_repeated: float = 0.5
    max_distance: float = 0.25
    common_share: float = 0.005
    min_reference_words: int = 10_000
    min_reference_share: float = 0.0001


@dataclass(frozen=True)
class Reference:
    """Shares of character classes and, in the order of ``common`` and then all others, of words."""
    classes: np.ndarray
    common: dict[bytes, int]
    words: np.ndarray


def class_counts(data: bytes) -> np.ndarray:
    kinds = data.translate(_CLASSES)
    return np.array([kinds.count(k) for k in range(_CONTINUED + 1)])


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in a window of three words found twice or more."""
    n = len(words)
    if n < 4:
        return 0
    last = dict(zip(words, range(n)))
    word = np.fromiter(map(last.__getitem__, words), np.int64, n)
    pair = np.unique(word[:-1] * n + word[1:], return_inverse=True)[1]
    _, window, count = np.unique(pair[:-1] * n + word[2:], return_inverse=True, return_counts=True)
    if len(count) == len(window):
        return 0
    found = count[window] > 1
    covered = np.zeros(n, bool)
    for i in range(3):
        covered[i:n - 2 + i] |= found
    return int(covered.sum())


def repeated_lines(data: bytes) -> int:
    lines = [line for line in data.split(b"\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def distance(counts: np.ndarray, reference: np.ndarray) -> float:
    """Jensen-Shannon distance in bits of a histogram from shares, less what chance alone explains."""
    n = counts.sum()
    if not n:
        return 1.0
    own, bits = counts / n, 0.0
    middle = (own + reference) / 2
    for shares in (own, reference):
        some = shares > 0
        bits += float(shares[some] @ np.log2(shares[some] / middle[some])) / 2
    chance = (np.count_nonzero(reference) - 1) / (8 * n * np.log(2))
    return float(np.sqrt(max(0.0, bits - chance)))


def _vocabulary(docs: DataFrame, most: int = 200_000) -> DataFrame:
    """Partial counts ``lang, word, n``; character classes count as words of one byte below the space."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str | None, Counter] = defaultdict(Counter)

        def flush() -> pa.RecordBatch:
            rows = [(lang, word, n) for lang, words in counts.items() for word, n in words.items()]
            counts.clear()
            return pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in
                                    enumerate((pa.string(), pa.binary(), pa.int64()))], ["lang", "word", "n"])

        for block in text_blocks(batches):
            for lang, text in zip(block.column("lang").to_pylist(), block.column("text").to_pylist()):
                data = (text or "").encode("utf-8", "surrogatepass")
                counts[lang].update(data.translate(_PLAIN).split())
                counts[lang].update({bytes([k]): n for k, n in enumerate(class_counts(data).tolist()) if n})
            if sum(map(len, counts.values())) > most:
                yield flush()
        yield flush()

    return docs.select("lang", "text").mapInArrow(run, "lang string, word binary, n long")


def language_references(docs: DataFrame, params: RuleParams = RuleParams()) -> dict[str, Reference]:
    """References of the languages that ``docs(text, lang)`` has enough words of, from all documents.

    Documents without a language take no part."""
    checkpoint_dir(docs.sparkSession)
    counts = (_vocabulary(docs.where("lang IS NOT NULL")).groupBy("lang", "word").agg(F.sum("n").alias("n"))
              .withColumn("is_class", F.col("word") < F.lit(b" ")).checkpoint())
    totals = counts.where("NOT is_class").groupBy("lang").agg(F.sum("n").alias("total"))
    enough = F.greatest(F.lit(params.min_reference_words),
                        F.lit(params.min_reference_share) * counts.where("NOT is_class").select(F.sum("n")).scalar())
    shares = (counts.join(totals.where(F.col("total") >= enough), "lang")
              .where(F.col("is_class") | (F.col("n") >= params.common_share * F.col("total"))))
    found: dict[str, list] = defaultdict(list)
    for row in shares.orderBy("lang", "word").collect():  # at most 1 / common_share words for each language
        found[row["lang"]].append(row)
    references = {}
    for lang, rows in found.items():
        classes = np.zeros(_CONTINUED)
        for row in rows:
            if row["is_class"] and row["word"][0] < _CONTINUED:
                classes[row["word"][0]] = row["n"]
        common = [(bytes(r["word"]), r["n"] / r["total"]) for r in rows if not r["is_class"]]
        words = np.array([share for _, share in common])
        references[lang] = Reference(classes / classes.sum(), {w: i for i, (w, _) in enumerate(common)},
                                     np.append(words, max(0.0, 1 - words.sum())))
    return references


def apply_rules(docs: DataFrame, references: dict[str, Reference], params: RuleParams = RuleParams()) -> DataFrame:
    """Counts and verdict of the whole text of every row of ``docs(doc_id, text, lang)``.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``; ``n_dup_lines``, lines equal to an
    earlier one; ``n_repeat_words``, words in windows of three words that the text repeats;
    ``base_failed``, too short or too repetitive; ``class_distance`` and ``word_distance`` from the
    language's reference; and ``kept``. A document of a language without reference has null distances
    and is judged by the other rules; one without language is compared with the nearest reference.
    A null text counts as empty. Repeated rows each give a row; further columns are not looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(references)

    def judge(text: str | None, lang: str | None) -> tuple:
        data = (text or "").encode("utf-8", "surrogatepass")
        words, classes = data.split(), class_counts(data)
        repeated = repeated_words(words)
        failed = len(words) < params.min_words or repeated > params.max_repeated * len(words)
        known = shared.value
        plain = data.translate(_PLAIN).split()
        nearest = None
        for ref in known.values() if lang is None else [known[lang]] if lang in known else []:
            common = np.zeros(len(ref.words))
            for word, n in Counter(filter(ref.common.__contains__, plain)).items():
                common[ref.common[word]] = n
            common[-1] = len(plain) - common.sum()
            apart = distance(classes[:_CONTINUED], ref.classes), distance(common, ref.words)
            nearest = apart if nearest is None else min(nearest, apart, key=max)
        kept = not failed and (nearest is None or max(nearest) <= params.max_distance)
        return (len(words), int(classes[:_CONTINUED].sum() - classes[_SPACE]), int(classes[_SYMBOL]), repeated_lines(data),
                repeated, failed, *(nearest or (None, None)), kept)

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "class_distance",
             "word_distance", "kept"]
    types = [pa.int64()] * 5 + [pa.bool_()] + [pa.float64()] * 2 + [pa.bool_()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            rows = [judge(t, lang) for t, lang in zip(block.column("text").to_pylist(), block.column("lang").to_pylist())]
            yield pa.record_batch([block.column("doc_id"), *[pa.array(v, t) for v, t in zip(zip(*rows), types)]],
                                  ["doc_id", *names])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang").mapInArrow(
        run, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
             "base_failed boolean, class_distance double, word_distance double, kept boolean")
