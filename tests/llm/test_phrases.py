"""Collocations against a plain restatement, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from evoforest.llm import phrases

SCHEMA = "doc_id long, text string, lang string, phrase string"


def expected(rows: list[tuple], least: int, best: int) -> list[tuple]:
    counts: dict = defaultdict(Counter)
    for _, text, lang, _ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts["und" if lang is None else lang].update(
                tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, n in counts.items():
        often = {p for p, a in n.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + k] for p in often for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if 100 * n[p] >= 80 * n[p[i:i + k]]}
        scored = []
        for p in often - inside:
            score, k = min((2_000_000 * n[p] // (n[p[:k]] + n[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -n[p], " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        total = sum(a for p, a in n.items() if len(p) == 1)
        out += [(lang, rank, p.decode(), -a, left, right, total, -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


def made_up_rows() -> list[tuple]:
    rng = random.Random(1)
    words = ["Red", "fox", "é🙂", "the", "of", "x y", "\x01", "#", "moss"]
    texts = [rng.choice(["", " ", "\t"]).join(w + rng.choice([" ", "  ", "\t ", ", ", "\r\n", ".", " "])
                                              for w in rng.choices(words, k=rng.randint(0, 60))) for _ in range(300)]
    rows = [(i, t, rng.choice(["en", None, "", "und"]), "other") for i, t in enumerate(texts)]
    rows += [(400, None, "en", ""), (401, "", "de", ""), (402, " .,\n", "fr", ""), (403, "very long " * 40_000, "en", ""), rows[0]]
    return rows


def test_collocations_equal_a_plain_restatement(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert sorted(map(tuple, phrases.collocations(docs, 5, best=20).collect())) == expected(rows, 5, 20)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_equal_fingerprints_do_not_mix_phrases(spark, monkeypatch):
    monkeypatch.setattr(phrases, "_BASE", 1)  # anagrams collide
    monkeypatch.setattr(phrases, "_INVERSE", 1)
    rows = [(i, "left felt, tac cat, left felt", "en", "") for i in range(3)] + [(9, "felt left", "en", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, phrases.collocations(docs, 2).collect())) == expected(rows, 2, 2000)
