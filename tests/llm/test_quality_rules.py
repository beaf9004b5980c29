"""Quality rules against a plain restatement, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from evoforest.llm import quality_rules

COMMON = ["the", "of", "and", "to", "in"]


def prose(seed: int, n: int) -> str:
    """Invented sentences with common words in them."""
    rng = random.Random(seed)
    words = [rng.choice(COMMON) if rng.random() < 0.4 else "".join(rng.choices("abcdefghilmnorst", k=6)) for _ in range(n)]
    return ". ".join(" ".join(words[i:i + 12]).capitalize() for i in range(0, n, 12)) + "."


def texts() -> list[tuple[str | None, str | None]]:
    good = [(prose(i, 60 + 20 * i), "en") for i in range(40)]
    junk = [(re.sub(r"(\w+)", r"\1###", prose(50, 80)), "en"), (prose(51, 80).upper(), "en"), ("spam " * 90, "en"),
            (" ".join(f"x{i}" for i in range(90)), "en")]
    odd = [(None, "en"), ("", "en"), (" \n\t ", None), (prose(52, 90), None), (prose(53, 90), "xx"), ("a b c a b c\n\n é🙂 \n é🙂 ", "en"),
           ("x y z #|<\r\nx y z #|<\r\n", "en"), (prose(54, 30_000), "en"), ("a a a a", "en")]
    return good + junk + odd + good[:1]


def expected(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    repeated = len({i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)})
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            repeated, len(words) < 50 or 100 * repeated > 50 * len(words))


@pytest.fixture(scope="module")
def judged(spark):
    docs = spark.createDataFrame([(i, t, lang, "other") for i, (t, lang) in enumerate(texts())],
                                 "doc_id long, text string, lang string, kept string")
    params = quality_rules.RuleParams(min_reference_words=1000)
    return quality_rules.apply_rules(docs, quality_rules.language_references(docs, params), params).collect()


def test_counts_equal_a_plain_restatement(judged):
    assert len(judged) == len(texts())
    for row in judged:
        assert tuple(row)[1:7] == expected(texts()[row["doc_id"]][0])


def test_prose_stays_and_junk_goes(judged):
    kept = [r["kept"] for r in sorted(judged, key=lambda r: r["doc_id"])]
    assert all(kept[:40]) and not any(kept[40:44])
    # Without a language the nearest reference counts; a language without reference has base rules only.
    assert kept[47] and kept[48] and judged[48]["word_distance"] is None


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert quality_rules.language_references(docs) == {}
    assert quality_rules.apply_rules(docs, {}).count() == 0
