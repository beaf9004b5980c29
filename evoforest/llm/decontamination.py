"""Find documents that contain benchmark items, also with changed names, numbers or units.

Texts are reduced to templates: numbers, units that follow a number, and capitalised words become
typed placeholders, the rest is lower-cased without punctuation. A capitalised word that begins a
sentence or a line may be a name or any other word, so each text has a second template in which
those are ordinary words. Windows of template words are joined by hash. Where enough of an item's
windows occur in a document, the values behind the placeholders are compared: along one alignment
each value of the item has to stand for one and the same value of the document, as it does in a
re-parameterised question.

Everything is expressed in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evoforest.session import checkpoint_dir

#: Units of measure and money that are recognised after a number.
UNITS = ("mm cm m km in ft mi mg g kg t lb oz ml cl l gal s sec min h hr hrs d ms hz khz mhz ghz "
         "w kw kwh v a j kj cal kcal pa bar k c f % ° € $ £ usd eur gbp cents dollars euros pounds "
         "meters metres kilometers kilometres miles feet inches grams kilograms liters litres "
         "seconds minutes hours days weeks months years degrees percent").split()

#: Placeholders are private-use characters, which ordinary text does not contain.
NAME, NUMBER, UNIT = "\ue001", "\ue002", "\ue003"
_MARKS = f"{NAME}{NUMBER}{UNIT}"
_NAME_PATTERN = rf"\p{{Lu}}(?<![\p{{L}}\p{{N}}{_MARKS}].)\p{{Ll}}+"
_INNER_NAME_PATTERN = rf"\p{{Lu}}(?<=[\p{{L}}\p{{N}}{_MARKS},;:] .)\p{{Ll}}+"
_NUMBER_PATTERN = r"[0-9]+(?:[.,:/][0-9]+)*"
#: A unit that is a symbol is no word of its own, so it joins its number without the space.
_UNIT_PATTERN = (rf"{NUMBER}(?:[\s\p{{Z}}]*[{''.join(u for u in UNITS if not u.isalpha())}]|([\s\p{{Z}}]*)(?i:"
                 + "|".join(sorted(filter(str.isalpha, UNITS), key=len, reverse=True)) + r"))(?![\p{L}\p{N}])")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _split(text: Column) -> Column:
    # The dot above (U+0307) is what lower-casing makes of a part of the Turkish capital i.
    return F.filter(F.split(F.lower(text), rf"[^\p{{L}}\p{{N}}\u0307{_MARKS}]+"), lambda w: w != "")


def plain_words(text: Column) -> Column:
    """The words of a text in lower case; a number with separators is one word, without them."""
    return _split(F.regexp_replace(text, r"(?<=[0-9])[.,:/](?=[0-9])", ""))


def template_words(text: Column, first_words: bool = True) -> Column:
    """The words of a text with placeholders, as many as ``plain_words`` gives.

    Without ``first_words``, capitalised words are names only inside a sentence."""
    text = F.regexp_replace(text, _NUMBER_PATTERN, NUMBER)
    text = F.regexp_replace(text, _UNIT_PATTERN, f"{NUMBER}$1{UNIT}")
    return _split(F.regexp_replace(text, _NAME_PATTERN if first_words else _INNER_NAME_PATTERN, NAME))


def _is_open(word: Column) -> Column:
    return word.rlike(f"[{_MARKS}]")


def window_hashes(words: Column, size: int | Column) -> Column:
    """Hashes of all windows of ``size`` words; a shorter text is one window, none has no window."""
    none = F.array().cast("array<bigint>")
    return _let(words, lambda ws: F.when(F.size(ws) == 0, none).otherwise(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(ws) - size + 1, F.lit(1))),
        lambda i: F.xxhash64(F.slice(ws, i, size)))))


def _small(table: DataFrame, rows: int) -> DataFrame:
    """Broadcast a table of at most ``rows`` rows; join a larger one by shuffling."""
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table


def _index(benchmark: DataFrame, window: int) -> DataFrame:
    """Per item its words and the hashes of its windows in both templates, null for windows of
    placeholders only. ``keys`` tells different windows apart, ``total`` counts them; a window counts
    when the template with fewer placeholders, ``inner``, has a word in it."""
    def closed_hashes(words: str, closed_in: str) -> Column:
        return F.transform(window_hashes(F.col(words), window), lambda h, i: F.when(
            F.exists(F.slice(closed_in, i + 1, window), lambda w: ~_is_open(w)), h))

    words = (benchmark.where("text IS NOT NULL AND item_id IS NOT NULL")
             .select("item_id", template_words(F.col("text")).alias("template"),
                     template_words(F.col("text"), False).alias("inner"), plain_words(F.col("text")).alias("plain"))
             .distinct())
    hashed = words.select("item_id", "template", "plain", closed_hashes("template", "template").alias("hashes"),
                          closed_hashes("inner", "inner").alias("inner_hashes"), closed_hashes("template", "inner").alias("keys"))
    return (hashed.select("*", F.size(F.array_distinct(F.array_compact("keys"))).alias("total"))
            .where("total > 0"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 5, least_share: float = 0.8,
               broadcast_rows: int = 200_000) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    An item counts as contained when a document has at least ``least_share`` of its different
    template windows with consistent values; windows of placeholders only do not count. Returns
    ``doc_id``, ``item_id``, ``share`` and ``changed_values``, how many of the item's values the
    document replaces. An item shorter than a window is found only with its own values, as a few
    words with any values occur everywhere. Null and empty texts match nothing; repeated rows do not
    change the result; further columns are ignored. Tables of up to ``broadcast_rows`` rows are broadcast.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", F.col("text").alias("doc_text")).where("doc_text IS NOT NULL")
    items = _index(benchmark, window).checkpoint()
    keyed = [F.transform(hashes, lambda h, i: F.struct(F.get("keys", i).alias("key"), h.alias("hash")))
             for hashes in ("hashes", "inner_hashes")]
    windows = (items.select("item_id", "total", F.explode(F.concat(*keyed)).alias("w"))
               .select("item_id", "total", "w.*").where("hash IS NOT NULL").distinct())
    # Both templates in one list. No item has the empty word between them.
    words = F.concat(template_words(F.col("doc_text")), F.array(F.lit("")), template_words(F.col("doc_text"), False))
    # One row per window here, not an array of hashes, so that hashing runs as compiled code.
    places = F.explode(F.sequence(F.lit(1), F.size("words")))
    # At most ``window`` numbers: the window's, and the lengths of shorter items.
    sizes = [r["n"] for r in items.select(F.least(F.size("template"), F.lit(window)).alias("n")).distinct().collect()]
    hashes = [F.xxhash64(F.slice("words", F.col("at"), n)) for n in sizes or [window]]
    found = (docs.select("doc_id", words.alias("words"))
             .select("doc_id", "words", places.alias("at"))
             .select("doc_id", (F.explode(F.array(*hashes)) if len(hashes) > 1 else hashes[0]).alias("hash"))
             .join(_small(windows, broadcast_rows), "hash")
             .groupBy("doc_id", "item_id").agg(F.size(F.collect_set("key")).alias("n"), F.max("total").alias("total"))
             .where(F.col("n") >= least_share * F.col("total")).select("doc_id", "item_id").checkpoint())
    pairs = docs.join(_small(found, broadcast_rows), "doc_id").join(items, "item_id")
    return _consistent(pairs, window, least_share)


def _consistent(pairs: DataFrame, window: int, least_share: float) -> DataFrame:
    """Keep the pairs whose windows still suffice without those whose values contradict each other."""
    def values(i: Column, j: Column, doc_words: Column) -> Column:
        return F.filter(F.transform(F.slice("template", j, window), lambda w, k: F.struct(
            w.alias("template"), F.get("plain", j + k - 1).alias("item_value"), F.get(doc_words, i + k).alias("doc_value"))),
            lambda v: _is_open(v["template"]))

    size = F.least(F.size("template"), F.lit(window))

    def matches(hashes: str, words: Column, doc_words: Column) -> Column:
        """Each window of the document that the item has too, and the values in it."""
        return F.transform(
            F.filter(F.transform(window_hashes(words, size), lambda h, i: F.struct(h.alias("hash"), i.alias("at"))),
                     lambda m: F.array_contains(hashes, m["hash"])),
            lambda m: _let(F.array_position(hashes, m["hash"]).cast("int"), lambda j: F.struct(
                F.get("keys", j - 1).alias("key"), (m["at"] - j).alias("shift"), values(m["at"], j, doc_words).alias("values"))))

    both = _let(plain_words(F.col("doc_text")), lambda doc_words: F.concat(
        matches("hashes", template_words(F.col("doc_text")), doc_words),
        matches("inner_hashes", template_words(F.col("doc_text"), False), doc_words)))
    aligned = (pairs.select("doc_id", "item_id", "total", (size < window).alias("short"), F.explode(both).alias("m"))
               .select("doc_id", "item_id", "total", "short", "m.*"))
    alignment = ["doc_id", "item_id", "shift"]
    per_value = (aligned.select(*alignment, F.explode("values").alias("v"))
                 .groupBy(*alignment, F.col("v.item_value").alias("item_value"))
                 .agg(F.min("v.doc_value").alias("low"), F.max("v.doc_value").alias("high")))
    judged = per_value.groupBy(*alignment).agg(
        F.collect_set(F.when(F.col("low") != F.col("high"), F.col("item_value"))).alias("torn"),
        F.count_if((F.col("low") == F.col("high")) & (F.col("low") != F.col("item_value"))).alias("changed"))
    return (aligned.join(judged, alignment, "left")
            .where("torn IS NULL OR NOT exists(values, v -> array_contains(torn, v.item_value))")
            .where("NOT short OR changed IS NULL OR (changed = 0 AND size(torn) = 0)")
            .groupBy("doc_id", "item_id").agg(
                (F.size(F.collect_set("key")) / F.max("total")).alias("share"),
                F.coalesce(F.max("changed"), F.lit(0)).alias("changed_values"))
            .where(F.col("share") >= least_share))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 5, least_share: float = 0.8) -> DataFrame:
    """The documents that contain no benchmark item, unchanged."""
    leaked = find_leaks(docs, benchmark, window, least_share).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti")
