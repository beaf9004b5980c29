"""Main text of web pages: boosted trees judge the nodes, and a joint decision picks the text.

Real pages carry no marks of what their article is, so the classifier learns from pages whose layout
is known: text of a bounded sample of the given pages is set into varied layouts with menus,
notices, adverts, forms, side columns, reader comments and footers. The trees' verdicts on single
nodes are then decoded from the page's root: below a left-out node everything is left out, and
switching between a kept node and a left-out child has a price, so that no lone verdict cuts a
paragraph out of an article.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass
from html import escape

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evoforest.llm.batches import text_blocks
from evoforest.llm.page_tree import Node, PageTree, node_features
from evoforest.session import new_output_dir

SWITCH_PRICE = 6.0


def practice_page(words: list[str], rng: random.Random) -> str:
    """A page with a random layout, its article marked by the attribute ``data-main``."""
    def prose(low: int, high: int) -> str:
        at, size = rng.randrange(len(words)), rng.randint(low, high)
        return escape(" ".join((words[at:] + words)[:size]))

    def element(tag: str, names: list[str], inner: str, main: bool = False) -> str:
        name = rng.choice([*names, f"c{rng.randrange(99)}"])
        place = rng.choice(["class", "class", "id"])
        return f'<{tag} {place}="{name}"{" data-main" if main else ""}>{inner}</{tag}>'

    def links(n: int) -> str:
        return "<ul>" + "".join([f'<li><a href="#">{prose(1, 3)}</a></li>' for _ in range(n)]) + "</ul>"

    def paragraphs(low: int, high: int, size: int = 120) -> str:
        return "".join([f"<p>{prose(3, size)}</p>" for _ in range(rng.randint(low, high))])

    top = [lambda: element(rng.choice(["nav", "div"]), ["menu", "navbar", "main-nav"], links(rng.randint(3, 12))),
           lambda: element(rng.choice(["header", "div"]), ["header", "site-header", "banner"], prose(1, 12)),
           lambda: element("div", ["ad", "ads", "advert", "promo", "sponsored"], prose(4, 30)),
           lambda: element(rng.choice(["div", "aside"]), ["cookie-notice", "notice", "consent", "alert"], f"<p>{prose(5, 40)}</p>"),
           lambda: element("div", ["breadcrumb", "breadcrumbs"], links(3)),
           lambda: element("form", ["search", "login", "subscribe"], f"<p>{prose(2, 12)}</p><input><label>{prose(1, 4)}</label>")]
    low = [lambda: element(rng.choice(["section", "div"]), ["comments", "replies", "discussion"],
                           f"<h3>{prose(1, 3)}</h3>" + "".join([element("div", ["comment", "reply"], paragraphs(1, 3, 60))
                                                               for _ in range(rng.randint(1, 8))])),
           lambda: element(rng.choice(["aside", "div"]), ["sidebar", "related", "widget"],
                           f"<h3>{prose(1, 4)}</h3>" + rng.choice([links(5), paragraphs(1, 3, 30)])),
           lambda: element("div", ["share", "social", "tags"], links(4)), *top[2:]]
    body = f"<h1>{prose(2, 14)}</h1>"
    for _ in range(rng.randint(1, 5)):
        body += paragraphs(1, 5) + rng.choice(["", f"<h2>{prose(1, 8)}</h2>", f"<ul><li>{prose(5, 30)}</li><li>{prose(5, 30)}</li></ul>",
                                               f"<blockquote>{prose(8, 50)}</blockquote>"])
    main = element(rng.choice(["article", "article", "main", "div", "section"]), ["content", "post", "entry", "article-body", "story"], body, True)
    page = "".join([part() for part in rng.sample(top, rng.randint(1, 4))]) + main + "".join([part() for part in rng.sample(low, rng.randint(0, 4))])
    for _ in range(rng.randint(0, 2)):
        page = element("div", ["wrap", "page", "row", "container"], page)
    return f"<html><body>{page}" + element(rng.choice(["footer", "div"]), ["footer", "copyright"], prose(3, 40)) + "</body></html>"


@dataclass
class BoostedTrees:
    """All trees of a boosted model in flat arrays; a leaf points to itself."""
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int

    def probability(self, rows: np.ndarray) -> np.ndarray:
        at = np.repeat(self.roots[None, :], len(rows), axis=0)
        for _ in range(self.depth):
            low = np.take_along_axis(rows, self.feature[at], axis=1) <= self.threshold[at]
            at = np.where(low, self.left[at], self.right[at])
        return 1 / (1 + np.exp(-2 * self.value[at].sum(axis=1)))


def train(pages: DataFrame, sample_pages: int = 400, trees: int = 20, depth: int = 4) -> BoostedTrees | None:
    """Learn from practice pages made from the words of up to ``sample_pages`` pages.

    None if no page has any text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "html"):
            rows, labels = [], []
            for html in block.column("html").to_pylist():
                words = [w for n in PageTree(html).nodes for p in n.parts if isinstance(p, str) for w in p.split()]
                if words:
                    rng = random.Random(len(html))
                    for _ in range(2):
                        tree = PageTree(practice_page(words, rng))
                        for node, row in zip(tree.nodes, node_features(tree)):
                            if node.own:
                                rows.append([float(x) for x in row])
                                labels.append(float(node.main))
            yield pa.record_batch({"label": pa.array(labels, pa.float64()), "row": pa.array(rows, pa.list_(pa.float64()))})

    sample = (pages.select("html").where("html IS NOT NULL").select("html", F.xxhash64("html").alias("place"))
              .orderBy("place", "html").limit(sample_pages).select("html"))
    rows = sample.mapInArrow(run, "label double, row array<double>").select("label", array_to_vector("row").alias("features")).checkpoint()
    if rows.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=1).fit(rows)
    path = new_output_dir(pages.sparkSession, "page-model")
    model.write().save(path)
    nodes = (pages.sparkSession.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
             .select("treeID", "id", "prediction", "leftChild", "rightChild", "split.featureIndex",
                     F.get("split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold")).orderBy("treeID", "id").toPandas())
    place = {key: i for i, key in enumerate(zip(nodes.treeID, nodes.id))}
    inner = (nodes.leftChild >= 0).to_numpy()
    child = [np.array([place[t, c] if c >= 0 else i for i, (t, c) in enumerate(zip(nodes.treeID, nodes[side]))])
             for side in ("leftChild", "rightChild")]
    weights = np.array(model.treeWeights)[nodes.treeID]
    return BoostedTrees(np.where(inner, nodes.featureIndex, 0), np.where(inner, nodes.threshold, 0.0), *child,
                        nodes.prediction.to_numpy() * weights, np.flatnonzero(nodes.id == 0), depth)


def decode(tree: PageTree, probability: np.ndarray) -> set[int]:
    """The nodes to keep, by ``id``: the likeliest choice in which nothing stands under a left-out node."""
    p = np.clip(probability, 1e-3, 1 - 1e-3)
    weight = np.log1p([node.own for node in tree.nodes])
    keep, drop = weight * np.log(p), weight * np.log(1 - p)
    order = {id(node): i for i, node in enumerate(tree.nodes)}
    for i in range(len(tree.nodes) - 1, 0, -1):
        above = order[id(tree.nodes[i].parent)]
        keep[above] += max(keep[i], drop[i] - SWITCH_PRICE)
        drop[above] += drop[i]
    kept = {id(tree.nodes[0])}
    for i, node in enumerate(tree.nodes[1:], 1):
        if id(node.parent) in kept and keep[i] >= drop[i] - SWITCH_PRICE:
            kept.add(id(node))
    return kept


def main_text(html: str | None, model: BoostedTrees | None) -> str:
    """The kept blocks of a page in page order, with an empty line between them."""
    tree = PageTree(html or "")
    if model is None or not tree.nodes[0].size:
        return ""
    kept = decode(tree, model.probability(np.array(node_features(tree), float)))
    blocks, todo = [], [tree.nodes[0]]
    while todo:
        part = todo.pop()
        if isinstance(part, Node):
            if id(part) in kept:
                todo.extend(reversed(part.parts))
        else:
            blocks.append(part)
    return "\n\n".join(blocks)


def extract_text(pages: DataFrame, sample_pages: int = 400) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` of each page and its length ``n_chars``.

    Null, empty and text-free pages give an empty text; repeated rows are kept; further columns are
    ignored. Broken markup is read as browsers would roughly read it."""
    shared = pages.sparkSession.sparkContext.broadcast(train(pages, sample_pages))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "html"):
            texts = [main_text(html, shared.value) for html in block.column("html").to_pylist()]
            yield pa.record_batch({"page_id": block.column("page_id"), "url": block.column("url"),
                                   "text": pa.array(texts, pa.string()),
                                   "n_chars": pa.array([len(t) for t in texts], pa.int64())})

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")
