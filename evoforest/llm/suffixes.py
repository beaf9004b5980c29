"""Exact removal of byte strings that an earlier document has, by merged Burrows-Wheeler transforms.

Every string of ``length`` bytes belongs to the bucket of its smallest inner hash, so equal strings
meet in one bucket wherever they stand, and neighbouring strings mostly share their bucket and are
sent as one stretch of text. Stretches whose inner hash no other document has are not sent at all,
and in a bucket, strings that a rolling hash shows to be unique are left out. The rest is split into shards whose suffixes are sorted apart. Their transforms are then merged
by refining how they interleave: one pass puts the suffixes in order of one more leading byte, and
intervals that stay together for ``length`` passes are the repeated strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evoforest.llm.batches import text_blocks, text_bytes

_BASE = 0x100000001B3
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of the inner hash that assigns a string to its bucket.
INNER = 16
#: Bytes of corpus text for each bucket of repeated text, and for each bucket of keys.
BUCKET_BYTES = 4 << 20
KEY_BUCKET_BYTES = 32 << 20


def window_hashes(raw: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each string of ``length`` bytes; later places hold meaningless values."""
    power = raw.astype(np.uint64) + np.uint64(1)
    out, done, size = None, 0, 1
    while True:
        if length & size:
            out = power.copy() if out is None else _beside(out, power, done)
            done += size
        size *= 2
        if size > length:
            return out
        power = _beside(power, power, size // 2)


def _beside(left: np.ndarray, right: np.ndarray, shift: int) -> np.ndarray:
    """Hashes of strings whose first ``shift`` bytes ``left`` describes and the rest ``right``."""
    out = left.copy()
    out[:-shift] += right[shift:] * np.uint64(pow(_BASE, shift, 1 << 64))
    return out


def _least_inside(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values, np.append(values[size:], values[-1:].repeat(size))[:len(values)])
        size *= 2
    rest = width - size
    return np.minimum(values, np.append(values[rest:], values[-1:].repeat(rest))[:len(values)]) if rest else values


def _spread(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all given ranges, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - ends + sizes, sizes)


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of the stretches where ``flags`` holds."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


def sorted_shard(text: np.ndarray, suffixes: np.ndarray, length: int) -> np.ndarray:
    """The suffixes that begin at the given places, in order of their first ``length`` bytes."""
    padded = np.append(text, np.zeros(length, np.uint8))
    words = np.lib.stride_tricks.sliding_window_view(padded, length)[suffixes]
    return suffixes[np.argsort(np.ascontiguousarray(words).view(f"S{length}").ravel(), kind="stable")]


def merge_shards(text: np.ndarray, shards: list[np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes of the shards in order of their first ``length`` bytes, and the number of the
    interval of equal beginnings that each belongs to.

    ``text`` is a row of strings, each closed by a zero byte; a shard holds all suffixes of some of
    them in sorted order. Only the order of the shards among each other is worked out."""
    transforms = [text[s - 1] for s in shards]  # the byte before each suffix; place 0 is never a suffix
    order = np.repeat(np.arange(len(shards), dtype=np.int32), [len(s) for s in shards])
    interval = np.zeros(len(order), np.int32)
    before = np.empty(len(order), np.uint8)
    for _ in range(length):
        for i, transform in enumerate(transforms):
            before[order == i] = transform
        step = np.argsort(before, kind="stable")
        order, interval, symbol = order[step], interval[step], before[step]
        # The end of a string is unlike any other.
        new = (interval[1:] != interval[:-1]) | (symbol[1:] != symbol[:-1]) | (symbol[1:] == 0)
        interval = np.concatenate([[0], np.cumsum(new, dtype=np.int32)])
    merged = np.empty(len(order), np.int64)
    for i, shard in enumerate(shards):
        merged[order == i] = shard
    return merged, interval


def covered_starts(text: np.ndarray, starts: np.ndarray, docs: np.ndarray, length: int, shards: int = 2) -> np.ndarray:
    """Which of the strings at ``starts`` also begin in a document with a smaller id."""
    hashes = window_hashes(text, length)[starts]
    order = np.argsort(hashes, kind="stable")
    first = np.flatnonzero(np.append(True, np.diff(hashes[order]) != 0))
    sizes = np.diff(np.append(first, len(order)))
    shared = np.minimum.reduceat(docs[order], first) < np.maximum.reduceat(docs[order], first)
    likely = np.zeros(len(text) + 1, bool)
    likely[starts[order[np.repeat(shared, sizes)]]] = True
    if not likely.any():
        return np.zeros(len(starts), bool)
    # The likely strings as texts of their own, byte values moved up to free the closing zero.
    begins, ends = _runs(likely)
    lengths = ends - begins + length - 1
    source = _spread(begins, lengths + 1)
    pieces = np.append(np.uint8(0), np.minimum(text[np.minimum(source, len(text) - 1)], 254) + np.uint8(1))
    closes = np.cumsum(lengths + 1)
    pieces[closes] = 0
    bounds = closes[np.linspace(-1, len(closes) - 1, shards + 1).astype(int)]
    bounds[0] = 0
    parts = [np.arange(a + 1, b + 1) for a, b in zip(bounds, bounds[1:]) if b > a]
    merged, interval = merge_shards(pieces, [sorted_shard(pieces, p, length) for p in parts], length)
    owner = np.full(len(text) + 1, np.iinfo(np.int64).max)
    owner[starts] = docs
    place = source[merged - 1]
    real = likely[place] & (closes[np.searchsorted(closes, merged)] - merged >= length)
    earliest = np.full(interval[-1] + 1, np.iinfo(np.int64).max)
    np.minimum.at(earliest, interval[real], owner[place[real]])
    covered = np.zeros(len(text) + 1, bool)
    covered[place[real]] = earliest[interval[real]] < owner[place[real]]
    return covered[starts]


def _first_of_equals(data: bytes, places: np.ndarray, sizes: np.ndarray,
                     ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of stretches: the first of each kind, by document; those that a smaller document has in
    full; and those that the first's own document repeats, with the number of that first one."""
    digest, seen = xxhash.xxh3_128_digest, {}
    first, copies, repeats, originals = [], [], [], []
    begins, ends, owners = places.tolist(), (places + sizes).tolist(), ids.tolist()
    for i in np.argsort(ids, kind="stable").tolist():
        known = seen.setdefault(digest(data[begins[i]:ends[i]]), i)
        if known == i:
            first.append(i)
        elif owners[known] < owners[i]:
            copies.append(i)
        else:
            repeats.append(i)
            originals.append(known)
    return tuple(np.array(x, np.int64) for x in (first, copies, repeats, originals))


def _stretches(block: pa.RecordBatch, length: int) -> tuple[np.ndarray, ...]:
    """The stretches of all texts in a block of rows: all bytes, where each text begins in them, and
    per stretch its begin, its number of strings, its key and the row that it lies in.

    The strings of a stretch share their smallest inner hash, the key. Rows without id have none."""
    raw, offsets = text_bytes(block.column("text"))
    sizes = np.maximum(np.diff(offsets) - length + 1, 0)
    sizes[block.column("doc_id").is_null().to_numpy(zero_copy_only=False)] = 0
    starts, row = _spread(offsets[:-1], sizes), np.repeat(np.arange(len(sizes)), sizes)
    if not len(starts):
        return raw, offsets, starts, starts, np.empty(0, np.uint64), row
    inner = min(INNER, length // 3 + 1)
    key = _least_inside(window_hashes(raw, inner) * _MIX, length - inner + 1)[starts]
    first = np.flatnonzero(np.append(True, (np.diff(key) != 0) | (np.diff(row) != 0)))
    return raw, offsets, starts[first], np.diff(np.append(first, len(starts))), key[first], row[first]


def _by_bucket(key: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """The buckets that keys belong to, each with the places of its keys in ascending order."""
    bucket = (((key * _MIX) >> np.uint64(33)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
    for a, b in zip(edges, edges[1:]):
        yield int(bucket[order[a]]), order[a:b]


def _ids(block: pa.RecordBatch) -> np.ndarray:
    return pc.fill_null(block.column("doc_id"), 0).to_numpy(zero_copy_only=False)


def _shared_keys(docs: DataFrame, length: int, buckets: int) -> DataFrame:
    """``found_id`` and ``keys``: the keys, cut to 32 bits, that a document shares with another one.

    Strings with other keys cannot repeat, so their text need not be sent anywhere. A block sends
    each key once to the key's bucket, however many of its documents have it."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=3).compress
        for block in text_blocks(batches):
            *_, key, row = _stretches(block, length)
            if not len(key):
                continue
            ids, order = _ids(block)[row], np.argsort(key, kind="stable")
            first = np.flatnonzero(np.append(True, np.diff(key[order]) != 0))
            sizes = np.diff(np.append(first, len(order)))
            shared = row[order[first]] != row[order[first + sizes - 1]]
            once = np.sort(order[first])
            parts = [(b, False, once[x]) for b, x in _by_bucket(key[once], buckets)]
            # What documents of this block share is known here; any bucket can pass it on.
            parts.append((int(ids[0]) % buckets, True, np.sort(order[np.repeat(shared, sizes)])))
            rows = [(b, known, compress(np.diff(ids[x], prepend=0).astype("<i8").tobytes()),
                     key[x].astype("<u4").tobytes()) for b, known, x in parts]
            yield pa.record_batch([pa.array([r[i] for r in rows], kind) for i, kind in
                                   enumerate((pa.int64(), pa.bool_(), pa.binary(), pa.binary()))],
                                  ["bucket", "known", "ids", "keys"])

    def meet(group: pa.Table) -> pa.Table:
        expand = zstandard.ZstdDecompressor().decompress
        ids = [np.cumsum(np.frombuffer(expand(x), "<i8")) for x in group["ids"].to_pylist()]
        known = np.repeat(group["known"].to_numpy(), [len(x) for x in ids])
        keys = np.frombuffer(b"".join(group["keys"].to_pylist()), "<u4")
        _, kind, count = np.unique(keys, return_inverse=True, return_counts=True)
        keep = known | (count[kind] > 1)
        return pa.table({"found_id": np.concatenate(ids)[keep], "key": keys[keep].view("<i4")})

    return (docs.mapInArrow(send, "bucket long, known boolean, ids binary, keys binary")
            .groupBy("bucket").applyInArrow(meet, "found_id long, key int")
            .groupBy("found_id").agg(F.collect_set("key").alias("keys")))


def _shared_stretches(docs: DataFrame, length: int, buckets: int) -> DataFrame:
    """Per block of documents and bucket the stretches of text whose keys are among ``keys``.

    Of equal stretches in a block only the one in the smallest document is sent with its text. The
    others are covered by it; they go to any bucket, without text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=3).compress
        for block in text_blocks(batches):
            raw, offsets, begin, count, key, row = _stretches(block, length)
            lists = block.column("keys")
            rows_of = np.repeat(np.arange(len(lists)), pc.fill_null(lists.value_lengths(), 0).to_numpy())
            wanted = (rows_of << 32) + lists.flatten().to_numpy(zero_copy_only=False).view(np.uint32)
            shared = np.isin((row << 32) + key.astype(np.uint32), wanted)
            if not shared.any():
                continue
            begin, count, key, row = begin[shared], count[shared], key[shared], row[shared]
            ids, sizes = _ids(block)[row], count + length - 1
            first, copies, repeats, _ = _first_of_equals(raw.tobytes(), begin, sizes, ids)
            sent = np.sort(np.append(first, repeats))
            parts = [(b, sent[x], True) for b, x in _by_bucket(key[sent], buckets)]
            if len(copies):
                parts.append((int(ids[0]) % buckets, np.sort(copies), False))
            rows = []
            for bucket, x, with_text in parts:
                head = np.stack([np.diff(ids[x], prepend=0), np.diff(begin[x] - offsets[row[x]], prepend=0), count[x]])
                rows.append((bucket, compress(head.astype("<i8").tobytes()),
                             compress(raw[_spread(begin[x], sizes[x])].tobytes()) if with_text else None))
            yield pa.record_batch([pa.array([r[i] for r in rows], kind) for i, kind in
                                   enumerate((pa.int64(), pa.binary(), pa.binary()))], ["bucket", "heads", "texts"])

    return docs.mapInArrow(run, "bucket long, heads binary, texts binary")


def repeated_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """``(doc_id, begin, end)``: stretches of string starts that a document with a smaller id has too."""
    docs = docs.select("doc_id", "text")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(total // BUCKET_BYTES) + 1

    def run(group: pa.Table) -> pa.Table:
        expand = zstandard.ZstdDecompressor().decompress
        heads, texts, covered = [], [], [np.empty((3, 0), np.int64)]
        for head, text in zip(group["heads"].to_pylist(), group["texts"].to_pylist()):
            head = np.frombuffer(expand(head), "<i8").reshape(3, -1)
            (covered if text is None else heads).append(np.vstack([np.cumsum(head[:2], axis=1), head[2:]]))
            texts += [] if text is None else [expand(text)]
        out = [np.stack([h[0], h[1], h[1] + h[2]]) for h in covered]
        if heads:
            ids, begins, counts = np.concatenate(heads, axis=1)
            data = b"".join(texts)
            text = np.frombuffer(data, np.uint8)
            places = np.cumsum(counts + length - 1) - counts - length + 1
            flags = np.zeros(len(text), bool)
            # Of equal stretches only the one in the smallest document is compared with other stretches.
            first, copies, repeats, originals = _first_of_equals(data, places, counts + length - 1, ids)
            flags[_spread(places[copies], counts[copies])] = True
            starts = _spread(places[first], counts[first])
            flags[starts[covered_starts(text, starts, np.repeat(ids[first], counts[first]), length)]] = True
            flags[_spread(places[repeats], counts[repeats])] = flags[_spread(places[originals], counts[originals])]
            a, b = _runs(flags)
            owner = np.searchsorted(places, a, "right") - 1
            out.append(np.stack([ids[owner], begins[owner] + a - places[owner], begins[owner] + b - places[owner]]))
        return pa.table(dict(zip(("doc_id", "begin", "end"), np.concatenate(out, axis=1))))

    keys = _shared_keys(docs, length, int(total // KEY_BUCKET_BYTES) + 1)
    keyed = docs.join(keys, F.col("doc_id") == F.col("found_id"), "left").select("doc_id", "text", "keys")
    return (_shared_stretches(keyed, length, buckets).groupBy("bucket")
            .applyInArrow(run, "doc_id long, begin long, end long"))


def remove_repeated_strings(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also begins in a document
    with a smaller id; overlapping strings count, and all are judged on the texts as given.

    Returns per document ``doc_id``, ``n_bytes``, ``removed`` (an array of ``begin`` and ``end``, in
    bytes, of the maximal removed stretches) and ``kept``, the remaining bytes. A null text is an
    empty one. Ids tell documents apart: repeated rows remove nothing from each other, and a row
    without id keeps its text. Further columns are ignored."""
    spans = (repeated_spans(docs, length).groupBy(F.col("doc_id").alias("found_id"))
             .agg(F.collect_set(F.struct("begin", "end")).alias("starts")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            rows = []
            for doc_id, text, starts in zip(*[block.column(i).to_pylist() for i in range(3)]):
                data, removed = (text or "").encode("utf-8"), []
                for a, b in sorted((s["begin"], s["end"] + length - 1) for s in starts or ()):
                    if removed and a <= removed[-1]["end"]:
                        removed[-1]["end"] = max(b, removed[-1]["end"])
                    else:
                        removed.append({"begin": a, "end": b})
                keep = [0, *[x for r in removed for x in (r["begin"], r["end"])], len(data)]
                rows.append((doc_id, len(data), removed, b"".join([data[a:b] for a, b in zip(keep[::2], keep[1::2])])))
            yield pa.record_batch([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()),
                        ("removed", pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())])
    joined = docs.select("doc_id", "text").join(spans, F.col("doc_id") == F.col("found_id"), "left").select("doc_id", "text", "starts")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, removed array<struct<begin: long, end: long>>, kept binary")
