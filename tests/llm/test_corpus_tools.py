"""The corpus tools against plain restatements on small made-up rows, odd ones included."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Tokenizer

from evoforest.llm import (decontamination, neighbours, page_text, page_tree, quality, sentencepieces, simhash,
                           substrings, suffixes, tokens)
from evoforest.llm.components import connected_components

DOCS = "doc_id long, text string, hash string, n_removed string"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(n))


def odd_texts() -> list[str | None]:
    shared = words(1, 60)
    return [None, "", " ", "one", words(2, 90), words(2, 90), f"{words(3, 30)} {shared} {words(4, 30)}",
            f"{words(5, 25)} {shared} {words(6, 40)}", "a  b \n c ", "日本語 の テキスト é 🙂" * 9, words(7, 6000), "x " * 400]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "other", "other") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame([*rows, rows[6]], DOCS)  # one row twice


def empty(docs):
    return docs.limit(0)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_sentencepiece_ids_equal_the_library_and_decode_back(docs):
    model = sentencepieces.read_model(tokenizer_file("piece_bpe_32k.model"))
    library = SentencePieceProcessor(model_proto=model)
    encoded = sentencepieces.encode_pieces(docs, model)
    for row in encoded.collect():
        assert row["piece_ids"] == (None if row["text"] is None else library.encode(row["text"]))
    for row in sentencepieces.decode_pieces(encoded, model).collect():
        assert row["text"] == odd_texts()[row["doc_id"]]
    assert sentencepieces.encode_pieces(empty(docs), model).count() == 0


def test_long_texts_are_cut_between_words():
    model = sentencepieces.read_model(tokenizer_file("piece_bpe_32k.model"))
    library, codec = SentencePieceProcessor(model_proto=model), sentencepieces.PieceCodec(model)
    text = f"{words(8, 9000)}   {words(9, 30_000)} " * 3 + "ab" * 90_000
    assert np.frombuffer(codec.encode([text])[0], "<i4").tolist() == library.encode(text)


def test_unigram_scores_give_the_library_ids():
    proto = ModelProto.FromString(sentencepieces.read_model(tokenizer_file("piece_bpe_32k.model")))
    proto.trainer_spec.model_type = 1
    rng = random.Random(3)
    for piece in proto.pieces:  # scores without ties, invented for the test
        piece.score = -rng.uniform(4, 16)
    model = proto.SerializeToString()
    library, codec = SentencePieceProcessor(model_proto=model), sentencepieces.PieceCodec(model)
    texts = ["the quick brown fox", "Été à la plage, 12 km", "  two  spaces"]
    assert [np.frombuffer(x, "<i4").tolist() for x in codec.encode(texts)] == library.encode(texts)


def test_leaks_are_found_with_changed_values_and_not_with_contradictory_ones(spark):
    item = "Yesterday Tom Miller bought 12 kg of apples for 30 dollars and gave Anna 5 kg of them before 12 guests came."
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (1, item)], "item_id long, text string")
    changed = "yesterday Bob Fisher bought 7 lb of apples for 19 euros and gave Lisa 2 lb of them before {} guests came"
    docs = spark.createDataFrame([(10, f"{words(1, 50)} {changed.format(7)} {words(2, 3000)}", "x", "x"),
                                  (11, changed.format(8), "x", "x"), (12, item, "x", "x"), (12, item, "x", "x"),
                                  (13, None, "x", "x"), (14, "", "x", "x"), (15, words(3, 80), "x", "x")], DOCS)
    found = {r["doc_id"]: r for r in decontamination.find_leaks(docs, items).collect()}
    assert set(found) == {10, 12} and found[12]["changed_values"] == 0 < found[10]["changed_values"]
    assert {r["doc_id"] for r in decontamination.drop_contaminated(docs, items).collect()} == {11, 13, 14, 15}
    assert decontamination.find_leaks(empty(docs), items).count() == 0
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_leaks_are_found_with_other_names_and_line_breaks_at_sentence_starts(spark):
    item = "Tom has 12 apples. Tom gives 5 to Anna. How many apples does Tom have left?"
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    texts = {1: item.replace("Tom", "Bob"), 2: item.replace(" ", "\n"), 3: item.replace(". How", ": how"),
             4: item.replace("Tom gives", "Bob gives").replace("does Tom", "does Jim"), 5: f"{words(1, 30)}. {item} {words(2, 30)}"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: r["changed_values"] for r in decontamination.find_leaks(docs, items).collect()}
    assert found == {1: 1, 2: 0, 3: 0, 5: 0}


def test_leaks_are_found_after_symbol_units(spark):
    item = "Anna met Tom and Anna paid Tom 40 € for 3 books, then Tom gave Anna 3 more books for 40 € again."
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    texts = {1: f"It grew by 5 % last year. {item}", 2: f"In İzmir it cost 20 € or 7 °C. {item}", 3: item.replace(" €", "€")}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = decontamination.find_leaks(docs, items).collect()
    assert {r["doc_id"]: (r["share"], r["changed_values"]) for r in found} == dict.fromkeys(texts, (1.0, 0))
    sizes = docs.selectExpr("text AS t").select(F.size(decontamination.plain_words(F.col("t"))),
                                                F.size(decontamination.template_words(F.col("t"))))
    assert all(plain == template for plain, template in sizes.collect())


def test_items_shorter_than_a_window_are_found_with_their_own_values(spark):
    items = spark.createDataFrame([(1, "Otters sing at 7"), (2, "purple moss")], "item_id long, text string")
    texts = {1: f"{words(1, 30)}. Otters sing at 7. {words(2, 30)}", 2: f"Rowers sing at 7. {words(3, 30)}",
             3: f"{words(4, 30)} otters sing at 8", 4: f"{words(5, 9)} purple moss {words(6, 9)}", 5: "Purple. Moss", 6: "moss purple"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = decontamination.find_leaks(docs, items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 1), (4, 2), (5, 2)}


def check_repeated_strings(docs, texts: dict[int, bytes], length: int) -> None:
    first: dict[bytes, int] = {}
    for i, data in sorted(texts.items()):
        for p in range(len(data) - length + 1):
            first.setdefault(data[p:p + length], i)
    for row in suffixes.remove_repeated_strings(docs, length).collect():
        data = texts[row["doc_id"]]
        gone = {q for p in range(len(data) - length + 1) if first[data[p:p + length]] < row["doc_id"] for q in range(p, p + length)}
        assert row["kept"] == bytes(b for p, b in enumerate(data) if p not in gone)
        assert sum(r["end"] - r["begin"] for r in row["removed"]) == len(gone)


@pytest.mark.parametrize("length", [20, 50])
def test_repeated_strings_equal_a_direct_search(docs, length):
    check_repeated_strings(docs, {i: (t or "").encode() for i, t in enumerate(odd_texts())}, length)
    assert suffixes.remove_repeated_strings(empty(docs)).count() == 0


def test_strings_repeated_within_and_across_documents(spark):
    rng = np.random.default_rng(5)
    lines = [words(i, 9) for i in range(8)]
    lines += [line[k:] for k, line in zip((7, 19, 31), lines)]
    texts = {i: " ".join(lines[k] for k in rng.integers(0, len(lines), rng.integers(1, 9))) for i in range(60)}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    check_repeated_strings(rows, {i: t.encode() for i, t in texts.items()}, 50)


def test_merged_shards_are_in_suffix_order():
    rng = np.random.default_rng(2)
    strings = [rng.integers(1, 3, n).astype(np.uint8).tobytes() for n in (30, 41, 25, 60)]
    text = np.frombuffer(b"\0" + b"".join(s + b"\0" for s in strings), np.uint8)
    half = 1 + len(strings[0]) + len(strings[1]) + 2
    shards = [suffixes.sorted_shard(text, np.arange(a, b), 12) for a, b in ((1, half), (half, len(text)))]
    merged, interval = suffixes.merge_shards(text, shards, 12)
    keys = [text[i:].tobytes().split(b"\0")[0][:12] for i in merged]
    assert keys == sorted(keys)
    full = [i for i, k in enumerate(keys) if len(k) == 12]
    assert all((keys[a] == keys[b]) == (interval[a] == interval[b]) for a, b in zip(full, full[1:]))


def test_repeated_passages_go_from_later_documents_only(docs):
    shared = words(1, 60)
    rows = {r["doc_id"]: r for r in substrings.remove_repeated_passages(docs).collect()}
    assert [rows[i]["text"] for i in (0, 1, 3, 4, 6, 10)] == [odd_texts()[i] for i in (0, 1, 3, 4, 6, 10)]
    assert rows[5]["text"] == ""
    assert rows[7]["n_removed"] > 0.5 * len(shared) and rows[7]["text"].startswith(words(5, 25))
    assert rows[7]["text"].endswith(words(6, 40)) and rows[7]["hash"] == "other"
    assert substrings.remove_repeated_passages(empty(docs)).count() == 0


def test_chunks_resist_insertions():
    def chunks(text: str) -> set[bytes]:
        data = text.encode()
        ends = substrings.chunk_bounds(np.frombuffer(data, np.uint8), np.array([0, len(data)])).tolist()
        return {data[a:b] for a, b in zip([0, *ends], ends)}

    text = words(9, 2000)
    assert len(chunks(text) - chunks("inserted words " + text)) <= 2


def test_chunks_of_a_text_do_not_depend_on_the_text_before_it():
    text = words(9, 60).encode()
    alone = substrings.chunk_bounds(np.frombuffer(text, np.uint8), np.array([0, len(text)])).tolist()
    for seed in range(200):
        before = words(seed, 20).encode()
        ends = substrings.chunk_bounds(np.frombuffer(before + text, np.uint8), np.array([0, len(before), len(before + text)]))
        assert [e - len(before) for e in ends.tolist() if e > len(before)] == alone


def test_quality_is_learned_and_held_out_rows_are_predicted(spark):
    rows = [(i, words(i, 40) if i % 2 else "!! ".join(words(i, 40).upper().split()), "x", "x") for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None, "x", "x"), (901, "", "x", "x"), rows[0]], DOCS)
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(5, None)], "doc_id long, quality int")
    scored = quality.score_quality(docs, labels).collect()
    assert len(scored) == 303 and all(0 <= r["score"] <= 1 for r in scored)
    tested = [r for r in scored if r["held_out"] and r["doc_id"] < 900]
    assert np.mean([r["predicted"] == r["doc_id"] % 2 for r in tested]) > 0.95
    assert {r["score"] for r in quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert quality.score_quality(empty(docs), labels).count() == 0


@pytest.mark.parametrize("bit_planes", [False, True])
def test_token_files_give_back_every_id_in_order(docs, tmp_path, bit_planes):
    text = tokens.read_tokenizer(tokenizer_file("byte_bpe_50k.json"))
    library = Tokenizer.from_str(text)
    tokens.write_token_files(docs, text, str(tmp_path / "files"), block_ids=1000, bit_planes=bit_planes)
    rows = tokens.read_token_files(docs.sparkSession, str(tmp_path / "files")).orderBy("start").collect()
    start = 0
    for row, doc_id in zip(rows, sorted([*range(len(odd_texts())), 6]), strict=True):
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert (row["doc_id"], row["start"]) == (doc_id, start)
        assert ids == [*library.encode(odd_texts()[doc_id] or "", add_special_tokens=False).ids, 0]
        start += len(ids)
    summary = {r["start"]: (r["n_tokens"], r["ids_crc32"]) for r in
               tokens.summarise_token_files(docs.sparkSession, str(tmp_path / "files")).collect()}
    assert summary == {r["start"]: (len(r["ids"]) // 4, zlib.crc32(r["ids"])) for r in rows}


def test_no_documents_give_no_token_files(docs, tmp_path):
    text = tokens.read_tokenizer(tokenizer_file("byte_bpe_50k.json"))
    tokens.write_token_files(empty(docs), text, str(tmp_path / "files"))
    assert tokens.summarise_token_files(docs.sparkSession, str(tmp_path / "files")).count() == 0


def test_words_are_encoded_as_in_their_text():
    text = tokens.read_tokenizer(tokenizer_file("byte_bpe_50k.json"))
    texts = ["a  b", "x.\n", "\nfoo", "Hi!? yes", "it's, ok", "_. a", "½. b", "é. c", "e\u0301. c", "tab\there, x", " lead", "trail ",
             "a\n\nb", "a,b, c", "1. 2. 3", "a. b. c", "\0, x", "a.\tb", "a \n b", "中。文, x", "x…. y", ".  . .", "one. Two\nthree, four",
             "word, " * 300_000]
    encoder, library = tokens.TextEncoder(text), Tokenizer.from_str(text)
    encoder.words.limit = 5  # words are forgotten and met again
    for one in texts + texts:
        assert np.frombuffer(encoder.encode([one])[0], "<i4").tolist() == library.encode(one, add_special_tokens=False).ids


def test_strings_of_added_tokens_get_their_own_id():
    text = tokens.read_tokenizer(tokenizer_file("byte_bpe_50k.json"))
    texts = ["<|endoftext|>", "one <|endoftext|> two", "one<|endoftext|>two three", "one two three"]
    want = [e.ids for e in Tokenizer.from_str(text).encode_batch(texts, add_special_tokens=False)]
    assert want[0] == [50256]
    assert [np.frombuffer(x, "<i4").tolist() for x in tokens.TextEncoder(text).encode(texts)] == want


def test_context_limits_equal_direct_sums(spark):
    lengths = [0, 0, 3, 3, 5, 9000, 4096, 4095, 12]
    table = spark.createDataFrame([(n,) for n in lengths], "n_tokens long")
    rows = tokens.context_limits(table).collect()
    assert {r["context_limit"] for r in rows} == set(lengths)
    for r in rows:
        limit = r["context_limit"]
        assert r["tokens_kept"] == sum(min(n, limit) for n in lengths)
        assert r["docs_over"] == sum(n > limit for n in lengths) and r["total_tokens"] == sum(lengths)
        assert r["quantile"] == pytest.approx(sum(n <= limit for n in lengths) / len(lengths))
    assert tokens.context_limits(table.limit(0)).count() == 0


def test_main_text_of_known_layouts(spark):
    body = f"<h1>Head &amp; line</h1><p>{words(1, 60)}</p><p><b>{words(2, 50)}<br>next"
    page = ('<html><head><title>t</title></head><body><nav class="menu"><ul><li><a href="/">home</a></li><li><a href="/b">b</a></li></ul></nav>'
            f'<article class="post">{body}</article><div class="comments"><p>{words(3, 20)}</p></div><footer>legal</footer>')
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<script>x"), (1, "u", page)],
                                  "page_id long, url string, html string")
    rows = page_text.extract_text(pages).collect()
    want = {1: f"Head & line\n\n{words(1, 60)}\n\n{words(2, 50)} next"}
    assert len(rows) == 5 and all(r["text"] == want.get(r["page_id"], "") and r["n_chars"] == len(r["text"]) for r in rows)


def test_nothing_is_kept_below_a_left_out_node():
    tree = page_tree.PageTree("<div><p>aaaaaaaaaaaaaaaaaaaaaaaaaaaaaa</p></div><div>bbbbbbbbbb<p>c</p></div>")
    rng = np.random.default_rng(1)
    for _ in range(50):
        kept = page_text.decode(tree, rng.random(len(tree.nodes)))
        assert all(id(n.parent) in kept for n in tree.nodes[1:] if id(n) in kept)


def test_neighbours_reach_the_wanted_recall(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(600, 24)) + rng.integers(0, 4, 600)[:, None]
    vectors[100:150] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (1000, [0.0] * 24), (1100, [float("nan")] * 24), (1200, [None] + [1.0] * 23)]
    table = spark.createDataFrame(rows + odd + rows[:150], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, "vec_id % 100 = 0", cell_rows=100).collect()
    hits = 0
    for q in range(0, 600, 100):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        got = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["score"] for r in got] == pytest.approx(distance[[r["vec_id"] for r in got]])
        hits += len({r["vec_id"] for r in got} & set(np.lexsort((np.arange(600), distance))[:10].tolist()))
    assert len(found) == 60 and hits >= 54
    assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == 100] == list(range(101, 111))
    assert neighbours.nearest(table.limit(0), "true").count() == 0


def test_fingerprint_counts_the_bits_of_all_shingles():
    text = "The cat\tSat on  the mat The cat sat"
    parts = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(parts[i:i + 3]).encode(), 42) for i in range(len(parts) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) % 2 ** 64 == want
    assert simhash.fingerprint(" \n") == simhash.fingerprint(None) == 0


def test_links_connect_exactly_the_close_fingerprints(spark):
    rng = random.Random(6)
    marks = {rng.getrandbits(63) for _ in range(300)}
    for mark in list(marks)[:150]:
        for _ in range(3):
            mark ^= 1 << rng.randrange(63) | 1 << rng.randrange(63)
            marks.add(mark)
    marks = sorted(marks)
    root = {m: m for m in marks}

    def find(m: int) -> int:
        while root[m] != m:
            m = root[m]
        return m

    for i, a in enumerate(marks):
        for b in marks[:i]:
            if (a ^ b).bit_count() <= 2:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    table = spark.createDataFrame([(m,) for m in marks], "fingerprint long")

    got = {r["node"]: r["root"] for r in connected_components(simhash.links(table)).collect()}
    assert {m: got.get(m, m) for m in marks} == {m: find(m) for m in marks}


def test_near_duplicate_groups_of_odd_rows(docs):
    rows = simhash.near_duplicate_groups(docs).collect()
    groups = {r["doc_id"]: r["component_id"] for r in rows}
    assert len(rows) == 13 and groups[1] == groups[2] == groups[0] == 0 and groups[5] == 4 and groups[10] == 10
    assert simhash.keep_one_per_group(docs).where("doc_id IN (4, 5)").select("doc_id").first()[0] == 4
    assert simhash.near_duplicate_groups(empty(docs)).count() == 0
