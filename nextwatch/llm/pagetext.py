"""The main text of web pages, found by composite text density.

A page is read into its tree of elements.  Parts that are never article text by their tag,
role, or the words of their class or id (menus, page headers and footers, side bars, notices,
adverts, forms, scripts, reader comments) are left out first.  For every other element the
density is its number of characters per tag, raised where few characters and tags belong
to links and lowered where many do.  Text blocks lie side by side in the element that holds the
article, so the element with the largest sum of its children's densities is its core.

An article may go on beside its core.  On the path from the core to the body, the least
density met is the threshold: where children of an element on that path reach it, the
run from the first to the last of them belongs to the text, with the headings before it.  A core
inside an ``article`` or ``main`` element stands for the whole of the nearest one.

Inside the text nothing is dropped but the parts named above and lists made of links only.
A block's white space becomes single spaces, character references are decoded, and blocks
follow each other in page order on lines of their own.  Null and empty pages, and pages without
text, give an empty string.  Unclosed and wrongly nested tags are closed where they must end.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that start and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1
h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
# An element that starts while one of these is open ends it, unless an element of the second group lies between.
IMPLIED_ENDS = {"li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
                "tr": (("tr", "td", "th"), ("table",)), "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")),
                "option": (("option",), ("select",))}
NEVER_TEXT = frozenset("""script style noscript template head title svg math canvas iframe object audio video nav aside footer form
button select textarea input label dialog menu""".split())
NEVER_TEXT_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar toolbar".split())
# Words in a class or id that mark parts other than the article.
NEVER_TEXT_NAMES = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies
consent gdpr notice notification alert nav navbar navigation menu breadcrumb breadcrumbs sidebar footer masthead comments comment
disqus respond replies share sharing social related recommended newsletter subscribe subscription signup login popup modal overlay
widget pagination pager toolbar skip""".split())
# Words that tell the header of an article from that of a page.
ARTICLE_NAMES = frozenset("article content entry post story".split())
HEAD_TAGS = frozenset("base link meta noscript script style template title".split())
WHOLE = frozenset(("article", "main"))
RAW = frozenset("script style title textarea".split())  # their content is no markup
NAMES = re.compile("[a-z]+").findall
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""").match
UNQUOTED_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>").match  # for a quote that nothing closes
ATTRIBUTES = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""").findall


class Element:
    """One element: its place in the tree and the counts of its subtree."""

    __slots__ = ("tag", "parent", "children", "left_out", "whole", "chars", "tags", "link_chars", "link_tags", "chosen")

    def __init__(self, tag: str, parent: Element | None, left_out: bool, whole: bool):
        self.tag, self.parent, self.left_out, self.whole = tag, parent, left_out, whole
        self.children: list[Element] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.chosen = False


class PageTree:
    """Reads a page into elements in page order and pieces of text, each with its element."""

    def __init__(self, html: str):
        self.node = Element("html", None, False, False)
        self.elements = [self.node]
        self.pieces: list[tuple[Element, str | None]] = []  # None: a block starts or ends here
        self.open = Counter()
        self.read(html)

    def read(self, html: str) -> None:
        """Split the page into tags and text; comments and declarations are passed over."""
        at, size = 0, len(html)
        while at < size:
            start = html.find("<", at)
            if start != at:
                self.text(html[at:start if start >= 0 else size])
            if start < 0:
                return
            following = html[start + 1:start + 2]
            if following in ("!", "?"):
                mark = "-->" if html.startswith("<!--", start) else ">"
                end = html.find(mark, start + 2)
                at = end + len(mark) if end >= 0 else size
                continue
            if not (following.isalpha() or following == "/"):
                self.text("<")
                at = start + 1
                continue
            found = TAG(html, start) or UNQUOTED_TAG(html, start)
            if not found:  # nothing ends this tag, or it has no name
                end = html.find(">", start)
                at = end + 1 if end >= 0 else size
                continue
            at, tag = found.end(), found[2].lower()
            if found[1]:
                self.end_tag(tag)
                continue
            self.start_tag(tag, found[3])
            if tag in RAW:
                end = re.compile(f"</{tag}", re.IGNORECASE).search(html, at)
                at = end.start() if end else size

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in ("html", "body"):  # one tree, whatever the page repeats
            if tag == "body":
                self.leave_tag("head")
            return
        if self.open["head"] and tag not in HEAD_TAGS:
            self.leave_tag("head")
        if tag in BLOCKS:
            self.end_open(("p",), ("td", "th", "table", "button"))
        if tag in IMPLIED_ENDS:
            self.end_open(*IMPLIED_ENDS[tag])
        if tag in BLOCKS:
            self.pieces.append((self.node, None))
        elif tag in ("br", "td", "th"):
            self.pieces.append((self.node, " "))
        if tag in VOID:
            self.node.tags += 1
            return
        self.node = self.element(tag, {name.lower(): a or b or c for name, a, b, c in ATTRIBUTES(attributes)} if attributes else {})
        self.open[tag] += 1

    def element(self, tag: str, attrs: dict[str, str]) -> Element:
        parent = self.node
        role = attrs.get("role", "").lower()
        whole = tag in WHOLE or role in WHOLE
        in_article = self.open["article"] or self.open["main"]
        left_out = parent.left_out or tag in NEVER_TEXT or role in NEVER_TEXT_ROLES or "hidden" in attrs
        if not left_out and (in_article or not whole):
            names = NAMES(f"{attrs.get('class', '')} {attrs.get('id', '')}".lower())
            page_header = (tag == "header" or "header" in names) and not in_article and ARTICLE_NAMES.isdisjoint(names)
            left_out = page_header or not NEVER_TEXT_NAMES.isdisjoint(names)
        found = Element(tag, parent, left_out, whole)
        parent.children.append(found)
        self.elements.append(found)
        return found

    def end_open(self, ends: tuple[str, ...], unless: tuple[str, ...]) -> None:
        """Close an open element of ``ends`` with all inside it, if none of ``unless`` lies between."""
        if any(self.open[tag] for tag in ends):
            node = self.node
            while node.parent is not None and node.tag not in unless:
                if node.tag in ends:
                    return self.leave(node)
                node = node.parent

    def leave(self, node: Element) -> None:
        while self.node is not node.parent:
            if self.node.tag in BLOCKS:
                self.pieces.append((self.node, None))
            self.open[self.node.tag] -= 1
            self.node = self.node.parent

    def leave_tag(self, tag: str) -> None:
        if self.open[tag]:
            node = self.node
            while node.tag != tag:
                node = node.parent
            self.leave(node)

    def end_tag(self, tag: str) -> None:
        if tag in ("html", "body") or not self.open[tag]:
            return
        if tag in BLOCKS:
            self.leave_tag(tag)
        else:  # an inline end tag does not end the blocks around it
            node = self.node
            while node.tag != tag and node.tag not in BLOCKS:
                node = node.parent
            if node.tag == tag:
                self.leave(node)

    def text(self, data: str) -> None:
        if not self.node.left_out:
            self.pieces.append((self.node, unescape(data) if "&" in data else data))


def count(tree: PageTree) -> None:
    """Fill in the characters and tags of every subtree, and how many of them belong to links."""
    for node, text in tree.pieces:
        if text:
            node.chars += sum(map(len, text.split()))
    for node in reversed(tree.elements):
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if node.tag in ("ul", "ol") and node.chars == node.link_chars and node.link_tags > 1:
            node.left_out = True
        if node.left_out:
            continue
        if node.parent is not None:
            up = node.parent
            up.chars, up.tags = up.chars + node.chars, up.tags + node.tags + 1
            up.link_chars, up.link_tags = up.link_chars + node.link_chars, up.link_tags + node.link_tags


def density(node: Element, body: Element) -> float:
    """Characters per tag, weighted by how few characters and tags belong to links, here and on the whole page."""
    if not node.chars or node.left_out:
        return 0.0
    tags, links, link_tags = max(node.tags, 1), max(node.link_chars, 1), max(node.link_tags, 1)
    weight = math.log(1 + node.chars / links * tags / link_tags)
    linked = node.chars / max(node.chars - node.link_chars, 1) * node.link_chars + body.link_chars / max(body.chars, 1) * node.chars
    return node.chars / tags * weight / math.log(math.e + math.log(math.e + linked))


def choose(tree: PageTree) -> None:
    """Mark the elements whose subtrees are the article."""
    body = tree.elements[0]
    densities = {node: density(node, body) for node in tree.elements}
    core = max(tree.elements, key=lambda node: 0 if node.left_out else sum(map(densities.__getitem__, node.children)))
    path = [core]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    whole = [node for node in path if node.whole]
    if whole:
        whole[0].chosen = True
        return
    core.chosen = True
    threshold = min(densities[node] for node in path)
    for below, node in zip(path, path[1:]):
        dense = [i for i, child in enumerate(node.children) if child is below or densities[child] >= threshold > 0]
        first, last = dense[0], dense[-1]
        while first and node.children[first - 1].tag in HEADINGS:
            first -= 1
        for child in node.children[first:last + 1]:
            child.chosen = child.chosen or child is not below


def main_text(html: str | None) -> str:
    """The article of one page as plain text."""
    if not html:
        return ""
    tree = PageTree(html)
    count(tree)
    choose(tree)
    for node in tree.elements[1:]:
        node.left_out = node.left_out or node.parent.left_out
        node.chosen = node.chosen or node.parent.chosen
    blocks, block = [], []
    for node, text in [*tree.pieces, (tree.elements[0], None)]:
        if text is None:
            blocks.append(" ".join("".join(block).split()))
            block = []
        elif node.chosen and not node.left_out:
            block.append(text)
    return "\n".join(filter(None, blocks))


def extract_pages(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` without the html but with ``text``, the main text, and ``n_chars``, its length in code points."""
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text, na_action=None)

    kept = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]
    return pages.select(*kept, extract(html_col).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
