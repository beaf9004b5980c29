"""SentencePiece encoding and decoding of whole texts.

An Aho-Corasick automaton over the vocabulary runs once over a word. At each position it gives, by
its output links, every piece that ends there, and the best encoding of the text up to that
position is settled by relaxing over these pieces. For a unigram model the best encoding has the
highest sum of scores. For a merge (BPE) model it is the one that the merges produce: exactly one
piece ends it, namely the one that merging leaves standing beside the piece before it.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator, MutableSequence
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from evoforest.llm.batches import ENCODED_BYTES, text_blocks, text_bytes
from evoforest.llm.word_cache import WordCache

SPACE = "▁"
#: Longest part of a text that is encoded at once, up to the end of its last word.
RUN_CHARS = 1 << 16
#: Texts that are decoded at once.
DECODED_TEXTS = 500
_WORD_END = re.compile(f"[^{SPACE}](?={SPACE})")
_UNKNOWN = -1


def _tables(length: int) -> tuple[MutableSequence[int], MutableSequence[int]]:
    """For each position the piece that ends there, none yet, and its start; compact for long texts."""
    last, begin = [_UNKNOWN], range(-1, length)
    if length > 2 * RUN_CHARS:
        return array("i", last) * (length + 1), array("i", begin)
    return last * (length + 1), list(begin)


class PieceCodec:
    """Encodes texts with the vocabulary of a SentencePiece model."""

    def __init__(self, model: bytes):
        proto = ModelProto.FromString(model)
        kinds = ModelProto.SentencePiece
        self.processor = SentencePieceProcessor(model_proto=model)
        self.merges = proto.trainer_spec.model_type == 2
        self.unknown = self.processor.unk_id()
        self.pieces = [p.piece for p in proto.pieces]
        self.score = {p.piece: p.score for p in proto.pieces if p.type in (kinds.NORMAL, kinds.USER_DEFINED)}
        self.byte_ids = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE}
        self.automaton = ahocorasick.Automaton()
        for i, piece in enumerate(self.pieces):
            if piece in self.score:
                self.automaton.add_word(piece, (i, len(piece), self.score[piece], piece[0] == SPACE))
        self.automaton.make_automaton()
        self.worst = min(self.score.values(), default=0.0) - 10
        self.beside: dict[int, bool] = {}
        self.words = WordCache(self._encode_word)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the characters of two pieces gives these two pieces again."""
        if len(self.beside) > 1_000_000:
            self.beside.clear()
        a, b, score = self.pieces[left], self.pieces[right], self.score.get
        low = float("-inf")
        parts, cut = [*a, *b], len(a)
        joined = [score(x + y, low) for x, y in zip(parts, parts[1:])]
        while (best := max(joined, default=low)) > low:
            i = joined.index(best)
            if i == cut - 1:  # merges across the two pieces
                break
            cut -= i < cut
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del joined[i]
            if i:
                joined[i - 1] = score(parts[i - 1] + parts[i], low)
            if i < len(joined):
                joined[i] = score(parts[i] + parts[i + 1], low)
        apart = self.beside[left * len(self.pieces) + right] = parts == [a, b] and best == low
        return apart

    def _encode_word(self, word: str) -> bytes:
        """Ids of a word with one space mark before it."""
        return array("i", self.encode_piecewise(SPACE + word)).tobytes()

    def _encode_runs(self, text: str) -> bytes:
        """Ids of a normalised text; no piece goes on after the end of a word, so long texts are cut there."""
        ids, start = [], 0
        while start < len(text):
            cut = _WORD_END.search(text, start + RUN_CHARS)
            end = cut.end() if cut else len(text)
            ids.append(np.array(self.encode_piecewise(text[start:end]), "<i4").tobytes())
            start = end
        return b"".join(ids)

    def encode_piecewise(self, text: str) -> list[int]:
        """Ids of a normalised text, in one pass over it."""
        last, begin = (self._relax_merges if self.merges else self._relax_scores)(text)
        ids, end = [], len(text)
        while end:
            piece, start = last[end], begin[end]
            if piece != _UNKNOWN:
                ids.append(piece)
            elif self.byte_ids:
                ids.extend([self.byte_ids[b] for b in reversed(text[start:end].encode("utf-8"))])
            elif not ids or ids[-1] != self.unknown:
                ids.append(self.unknown)
            end = start
        ids.reverse()
        return ids

    def _relax_merges(self, text: str) -> tuple[MutableSequence[int], MutableSequence[int]]:
        """For each position the last piece of the encoding up to it, and where that begins."""
        last, begin = _tables(len(text))
        beside, size = self.beside, len(self.pieces)
        for end, (piece, length, _, opens) in self.automaton.iter(text):
            end += 1
            if last[end] == _UNKNOWN:
                start = end - length
                before = last[start]
                fits = before == _UNKNOWN or opens and text[start - 1] != SPACE or beside.get(before * size + piece)
                if fits or fits is None and self._stay_apart(before, piece):
                    last[end], begin[end] = piece, start
        return last, begin

    def _relax_scores(self, text: str) -> tuple[MutableSequence[int], MutableSequence[int]]:
        last, begin = _tables(len(text))
        best = [0.0]
        found = self.automaton.iter(text)
        match = next(found, None)
        for end in range(1, len(text) + 1):
            best.append(float("-inf"))
            single = False
            while match and match[0] + 1 == end:
                piece, length, score, _ = match[1]
                single |= length == 1
                if best[end - length] + score > best[end]:
                    best[end], last[end], begin[end] = best[end - length] + score, piece, end - length
                match = next(found, None)
            if not single and best[end - 1] + self.worst > best[end]:  # a character outside the vocabulary
                best[end], last[end], begin[end] = best[end - 1] + self.worst, _UNKNOWN, end - 1
        return last, begin

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit integers."""
        texts = [self.processor.normalize(t) for t in texts]
        single = [t[:1] == SPACE and t[-1] != SPACE and SPACE * 2 not in t for t in texts]
        return [self.words.encode_text(t[1:].split(SPACE)) if s else self._encode_runs(t) for t, s in zip(texts, single)]


class PieceDecoder:
    """Turns ids back into texts; all pieces of many texts are looked up and joined at once."""

    def __init__(self, model: bytes):
        proto = ModelProto.FromString(model)
        kinds = ModelProto.SentencePiece
        self.prefix = proto.normalizer_spec.add_dummy_prefix
        self.plain = pa.array([" ⁇ ".encode() if p.type == kinds.UNKNOWN else b"" if p.type == kinds.CONTROL
                               else bytes([int(p.piece[1:-1], 16)]) if p.type == kinds.BYTE
                               else p.piece.replace(SPACE, " ").encode() for p in proto.pieces], pa.large_binary())

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        """The text of each list; null for a null list."""
        lengths = pc.fill_null(ids.value_lengths(), 0).to_numpy(zero_copy_only=False)
        raw, ends = text_bytes(self.plain.take(ids.flatten()))  # all pieces one after the other
        at, data = ends[np.concatenate([[0], np.cumsum(lengths)])].tolist(), raw.tobytes()
        skip = int(self.prefix)
        return [None if unknown else data[a + (skip and data[a:a + 1] == b" "):b].decode("utf-8", "replace")
                for a, b, unknown in zip(at, at[1:], ids.is_null().to_pylist())]


@lru_cache(maxsize=1)
def shared_codec(model: bytes) -> PieceCodec:
    """One codec per Python worker, so that tasks after the first find its words known."""
    return PieceCodec(model)


@lru_cache(maxsize=1)
def shared_decoder(model: bytes) -> PieceDecoder:
    return PieceDecoder(model)


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """All columns of ``docs`` and ``piece_ids``, the ids of the whole ``text``.

    A null text has null ids, an empty one has none. An existing column ``piece_ids`` is replaced.
    ``model`` holds the bytes of a SentencePiece model file."""
    docs = docs.drop("piece_ids")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared_codec(model)
        for block in text_blocks(batches, block_bytes=ENCODED_BYTES):
            texts = block.column("text").to_pylist()
            ids = codec.encode([t or "" for t in texts])
            ends = np.cumsum([0, *map(len, ids)]) // 4
            lists = pa.ListArray.from_arrays(
                pa.array([None if t is None else e for t, e in zip(texts, ends)] + [ends[-1]], pa.int32()),
                pa.array(np.frombuffer(b"".join(ids), "<i4")))
            yield pa.record_batch([*block.columns, lists], [*block.schema.names, "piece_ids"])

    return docs.mapInArrow(run, f"{schema}, piece_ids array<int>")


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``n_pieces``, ``piece_ids`` and the decoded ``text`` of rows with piece ids.

    Null ids give a null text. Texts come back as they were, apart from what the model's own
    normalisation changes and the space mark, which is read as a space."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, DECODED_TEXTS) for i in range(0, batch.num_rows, DECODED_TEXTS)):
                ids = part.column("piece_ids")
                yield pa.record_batch({"doc_id": part.column("doc_id"), "n_pieces": ids.value_lengths(), "piece_ids": ids,
                                       "text": pa.array(shared_decoder(model).decode(ids), pa.string())})

    return encoded.select("doc_id", "piece_ids").mapInArrow(
        run, "doc_id long, n_pieces int, piece_ids array<int>, text string")
