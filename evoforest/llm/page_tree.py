"""Web pages as trees of block elements, and features of their nodes."""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

#: Elements that format text inside a block; they make no node of their own.
INLINE = set("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
#: Elements whose content is never page text.
HIDDEN = set("script style title noscript template svg textarea select button iframe object".split())
#: Elements that have no content.
VOID = set("area base col embed hr input link meta param source track".split())
#: Elements that end when one like them begins.
SELF_CLOSING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Words in tags, classes, ids and roles that speak for the main text, and against it.
MAIN_WORDS = set("article main content post entry story body text".split())
SIDE_WORDS = set("nav navigation navbar menu header banner footer aside sidebar side ad ads advert adverts advertisement promo "
                 "sponsor sponsored cookie cookies consent notice alert comment comments reply replies discussion form search "
                 "login signup subscribe newsletter share social related recommended widget breadcrumb breadcrumbs pager "
                 "pagination tags copyright legal popup modal".split())
_WORDS = re.compile(r"[a-z]+")
_MARKS = re.compile(r"[.,;:!?]")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")


class Node:
    """A block element. ``parts`` holds its text pieces and child nodes in page order."""

    __slots__ = ("tag", "words", "parent", "parts", "link_chars", "main", "own", "size", "links", "nodes", "before")

    def __init__(self, tag: str, words: set[str], parent: Node | None, main: bool):
        self.tag, self.words, self.parent, self.main = tag, words, parent, main
        self.parts: list[str | Node] = []
        self.link_chars = 0


class PageTree(HTMLParser):
    """Reads a page, however broken, into ``nodes``: all block elements in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("html", set(), None, False)]
        self.open, self.hidden, self.linked = [self.nodes[0]], [], False
        self.feed(html)
        self.close()
        self._measure()

    def handle_starttag(self, tag, attrs):
        if tag in HIDDEN:
            self.hidden.append(tag)
        elif tag in INLINE:
            self.linked = self.linked or tag == "a"
            if tag == "br":
                self.handle_data(" ")
        elif tag not in VOID and not self.hidden:
            while self.open[-1].tag == "p" or self.open[-1].tag in SELF_CLOSING.get(tag, ()):
                self.open.pop()
            attrs = dict(attrs)
            named = " ".join([_CAMEL.sub(" ", attrs.get(a) or "") for a in ("class", "id", "role")])
            above = self.open[-1]
            node = Node(tag, {tag, *_WORDS.findall(named.lower())}, above, above.main or "data-main" in attrs)
            above.parts.append(node)
            self.nodes.append(node)
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        if tag not in HIDDEN:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in HIDDEN:
            if tag in self.hidden:
                del self.hidden[self.hidden.index(tag):]
        elif tag in INLINE:
            self.linked = self.linked and tag != "a"
        else:
            self.linked = False
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i].tag == tag:
                    del self.open[i:]
                    break

    def handle_data(self, data):
        if not self.hidden:
            node = self.open[-1]
            if node.parts and isinstance(node.parts[-1], str):
                node.parts[-1] += data
            else:
                node.parts.append(data)
            if self.linked:
                node.link_chars += len(data)

    def _measure(self) -> None:
        seen = 0
        for node in self.nodes:
            node.parts = [" ".join(p.split()) if isinstance(p, str) else p for p in node.parts]
            node.parts = [p for p in node.parts if p]
            node.own = node.size = sum(len(p) for p in node.parts if isinstance(p, str))
            node.links, node.nodes, node.before = min(node.link_chars, node.own), 1, seen
            seen += node.own
        for node in reversed(self.nodes[1:]):
            above = node.parent
            above.size, above.links, above.nodes = above.size + node.size, above.links + node.links, above.nodes + node.nodes


def node_features(tree: PageTree) -> list[list[float]]:
    """One row of numbers per node: amounts and density of text and links in its subtree, words in
    its attributes and those above it, depth, place in the page, and how it compares to its siblings."""
    total = tree.nodes[0].size + 1
    rows, above = [], {}
    for node in tree.nodes:
        parent = node.parent
        depth, main_above, side_above = above[id(parent)] if parent else (0, 0, 0)
        main, side = len(node.words & MAIN_WORDS), len(node.words & SIDE_WORDS)
        above[id(node)] = depth + 1, main_above + main, side_above + side
        around = parent or node
        blocks = [p for p in around.parts if isinstance(p, Node)]
        own = [p for p in node.parts if isinstance(p, str)]
        rows.append([
            math.log1p(node.own), math.log1p(node.size), math.log1p(node.size / node.nodes),
            node.links / (node.size + 1), node.size / total, node.before / total, depth, len(blocks),
            around.size / (around.nodes * (node.size / node.nodes + 1)), math.log1p(around.size / around.nodes),
            sum([len(_MARKS.findall(p)) for p in own]) * 100 / (node.own + 20),
            main, side, main_above, side_above,
            node.tag in ("h1", "h2", "h3", "h4"), node.tag == "p", node.tag in ("li", "td", "dd")])
    return rows
