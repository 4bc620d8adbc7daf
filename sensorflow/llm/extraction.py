"""The main text of web pages, found where most pages of a host keep it."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.session import pin

#: Elements that begin a new block of text. All others run on within one.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements without an end tag, and those that hold no markup.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
#: Elements that are never part of an article.
DROPPED = frozenset("aside button canvas datalist dialog footer form menu nav noscript object select svg template".split())
#: Roles, and words in classes and ids, that mark the same.
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
WORDS = frozenset(
    "ad ads advert adverts advertisement advertising adsbygoogle banner breadcrumb breadcrumbs comment comments commentlist "
    "consent cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices pager "
    "pagination popup promo promotion related respond share sharing sidebar signup social sponsor sponsored subscribe "
    "subscription toolbar widget widgets".split()
)
#: Words that show that a header belongs to an article, and that a class only tells what a page has.
OWN_HEADER = frozenset("article entry page post story title content".split())
HAS = frozenset("has is no with without".split())

#: Text of this many characters is prose even if it doesn't end like a sentence.
PROSE = 80
#: The most bytes of winning paths that are broadcast, and those of one; beyond that they are joined by host.
BROADCAST_BYTES, ROW_BYTES = 64 << 20, 128
#: Parts of a host's pages where paths are joined by host.
SALTS = 32

_TAG = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|[^\s/>=][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+))?+|=)*+)>"""
)
_LOOSE_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/<>]*+)([^<>]*+)>?")
_NAMES = re.compile(r"""\b(class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>"']++))""", re.I)
_PIECES = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SENTENCE = re.compile(r"""[.!?…。！？:;]["'”’»)\]]*$""")
_ENDS = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>", re.I) for tag in RAW}


@dataclass(slots=True)
class Node:
    """An element: its parent, whether it is left out, and what it holds."""

    tag: str
    parent: int
    path: int
    mark: str = ""
    holds: set[str] = field(default_factory=set)


@dataclass(slots=True)
class Block:
    """A run of text in an element, and how many of its characters are links."""

    node: int
    text: str
    linked: int


def _mark(tag: str, names: dict[str, str]) -> str:
    """Why an element may have to go: "tag", "word", "header" (all but its headings), or "" for none."""
    if tag in ("html", "body", "main"):
        return ""
    if tag in DROPPED or names.get("role", "").lower() in ROLES:
        return "tag"
    mark = "header" if tag == "header" else ""
    for name in f"{names.get('class', '')} {names.get('id', '')}".split():
        words = [x.lower() for x in _PIECES.findall(name)]
        if not words or words[0] in HAS:
            continue
        if "header" in words:
            mark = "header" if OWN_HEADER.intersection(words) else "word"
        if WORDS.intersection(words):
            return "word"
    return mark


def _inner_path(parent: int, tag: str, classes: str) -> int:
    """The path of an element: its ancestors' tags and classes without digits, hashed to an integer."""
    kinds = " ".join(sorted({re.sub(r"\d+", "", x) for x in classes.lower().split()}))
    return xxhash.xxh64_intdigest(f"{parent}/{tag}.{kinds}") >> 1


class Page:
    """The blocks of a page's text, each in its element; markup may be broken anywhere."""

    def __init__(self, html: str):
        self.nodes = [Node("", -1, 0)]
        self.blocks: list[Block] = []
        self._open, self._count = [0], {}
        self._text: list[str] = []
        self._linked = 0
        self._read(html)
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text:
            self._text.append(text)
            if self._count.get("a"):
                self._linked += len(text)

    def _end_block(self) -> None:
        if self._text:
            text = " ".join(unescape("".join(self._text)).split())
            if text:
                self.blocks.append(Block(self._open[-1], text, self._linked))
            self._text, self._linked = [], 0

    def _close(self, tag: str) -> None:
        while self._count.get(tag):
            closed = self.nodes[self._open.pop()].tag
            self._count[closed] -= 1
            if closed == tag:
                return

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self._end_block()
            self._close("p")
        elif tag == "a":
            self._close("a")
        if tag in VOID:
            if tag == "br":
                self._add_text(" ")
            return
        names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _NAMES.finditer(attributes)} if attributes else {}
        mark = _mark(tag, names)
        if mark and tag not in BLOCKS:
            self._end_block()  # what is left out of a line must not be counted with it
        parent = self._open[-1]
        path = self.nodes[parent].path
        self.nodes.append(Node(tag, parent, _inner_path(path, tag, names.get("class", "")) if tag in BLOCKS else path, mark))
        self._open.append(len(self.nodes) - 1)
        self._count[tag] = self._count.get(tag, 0) + 1

    def _end(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
        elif self._count.get(tag) and self.nodes[self._open[-1]].mark:
            self._end_block()
        self._close(tag)

    def _read(self, html: str) -> None:
        at, tags = 0, _TAG
        while (start := html.find("<", at)) >= 0:
            self._add_text(html[at:start])
            after = html[start + 1 : start + 2]
            if after in ("!", "?"):
                comment = html.startswith("<!--", start)
                end = html.find("-->" if comment else ">", start + 2)
                if end < 0:
                    return
                at = end + (3 if comment else 1)
                continue
            found = tags.match(html, start)
            if not found and (after.isalpha() or after == "/"):
                tags = _LOOSE_TAG  # a quote that never ends: from here on a tag ends at the next bracket
                found = tags.match(html, start)
            if not found:
                self._add_text("<")
                at = start + 1
                continue
            at, tag = found.end(), found[2].lower()
            if found[1]:
                self._end(tag)
            elif tag in RAW:
                end = _ENDS[tag].search(html, at)
                if not end:
                    return
                at = end.end()
            else:
                self._start(tag, found[3])
        self._add_text(html[at:])

    def kept(self) -> list[Block]:
        """The blocks outside of menus, adverts and the like."""
        nodes = self.nodes
        for i in range(len(nodes) - 1, 0, -1):
            node = nodes[i]
            inner = node.holds | {node.tag} & {"main", "article", "h1"}
            nodes[node.parent].holds |= inner
        state = [0] * len(nodes)  # 0: kept, 1: only headings, 2: left out
        inside = [False] * len(nodes)
        for i, node in enumerate(nodes[1:], 1):
            above = state[node.parent]
            inside[i] = inside[node.parent] or node.tag in ("article", "main")
            whole_page = "main" in node.holds or (node.tag == "form" and node.holds)
            if above == 2 or (node.mark in ("tag", "word") and not whole_page):
                state[i] = 2
            elif node.mark == "header" and not whole_page:
                state[i] = 1 if inside[i] or node.tag != "header" else 2
            else:
                state[i] = 0 if node.tag in HEADINGS else above
        return [b for b in self.blocks if not state[b.node]]


def _value(block: Block, heading: bool) -> int:
    """How much a block speaks for its containers: prose and headings do, links and short notes speak against."""
    length = len(block.text)
    if 2 * block.linked > length or "©" in block.text:
        return -length
    return length if heading or length >= PROSE or _SENTENCE.search(block.text) else -length


def _scores(page: Page, kept: list[Block]) -> tuple[dict[int, int], dict[int, int]]:
    """The value and the depth of each path to a container; what lies in an article counts as the article."""
    nodes = page.nodes
    worth, within = [0] * len(nodes), [False] * len(nodes)
    for block in kept:
        worth[block.node] += _value(block, nodes[block.node].tag in HEADINGS)
    for i in range(len(nodes) - 1, 0, -1):
        worth[nodes[i].parent] += worth[i]
    scores, depths, depth = {}, {}, [0] * len(nodes)
    for i, node in enumerate(nodes[1:], 1):
        above = nodes[node.parent]
        within[i] = within[node.parent] or above.tag == "article"
        depth[i] = depth[node.parent] + 1
        if node.tag in BLOCKS and node.tag not in ("html", "body") and node.tag not in HEADINGS and node.tag != "p" and not within[i]:
            scores[node.path] = scores.get(node.path, 0) + worth[i]
            depths[node.path] = depth[i]
    return scores, depths


def _best(page: Page, kept: list[Block]) -> tuple[int, int] | None:
    """The path to the containers with the highest value, the deepest of equals, and its value; none if no text speaks for one."""
    scores, depths = _scores(page, kept)
    path = max(scores, key=lambda p: (scores[p], depths[p], p), default=None)
    return (path, scores[path]) if path is not None and scores[path] > 0 else None


def _below(page: Page, kept: list[Block], path: int) -> list[str]:
    held = [False] * len(page.nodes)
    for i, node in enumerate(page.nodes[1:], 1):
        held[i] = held[node.parent] or (node.path == path and node.tag in BLOCKS)
    return [b.text for b in kept if held[b.node]]


def main_text(html: str | None, path: int | None = None) -> str:
    """The blocks of a page's article, one a line: those below ``path``, or else below its own best container."""
    page = Page(html or "")
    kept = page.kept()
    found = _below(page, kept, path) if path is not None else []
    if not found and (best := _best(page, kept)):
        found = _below(page, kept, best[0])
    return "\n".join(found or [b.text for b in kept])


@F.pandas_udf(T.StructType().add("path", T.LongType()).add("score", T.LongType()))
def _vote(pages: pd.Series) -> pd.DataFrame:
    def best(html: str | None) -> tuple:
        page = Page(html or "")
        return _best(page, page.kept()) or (None, None)

    return pd.DataFrame([best(x) for x in pages], columns=["path", "score"]).astype("Int64")


@F.pandas_udf(T.StringType())
def _extract(pages: pd.Series, paths: pd.Series) -> pd.Series:
    return pd.Series([main_text(html, path if path >= 0 else None) for html, path in zip(pages, paths)], dtype=object)


def host(url: Column) -> Column:
    """The host in a URL, in lower case; null if there is none."""
    found = F.lower(F.regexp_extract(url, r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1))
    return F.when(found != "", found)


def host_paths(pages: DataFrame) -> DataFrame:
    """``host``, ``path``: where most pages of each host have their best container (of equals, the higher scores win).

    Votes are added up by host and path before they are compared, so that a host may have any number of pages.
    """
    votes = pages.select(host(F.col("url")).alias("host"), _vote("html").alias("v")).where("host is not null and v.path is not null")
    counted = votes.groupBy("host", "v.path").agg(F.count("*").alias("n"), F.sum("v.score").alias("score"))
    return counted.groupBy("host").agg(F.max_by("path", F.struct("n", "score", "path")).alias("path"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``row`` (the page with all of its columns) and ``text``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments go by
    their elements, classes, ids and roles.  Of the rest, each page's containers are scored and the best
    one votes for its path of tags and classes; text comes from the path that wins among the pages of
    its host.  A page without that path, or without a host, gives the text of its own best container,
    and one without any container all that is left.  Blocks are joined by line ends, with single spaces within.
    Null and empty pages give an empty text; repeated rows are kept and vote each time.
    """
    won = pin(host_paths(pages))
    rows = pages.select(F.struct("*").alias("row"), host(F.col("url")).alias("host"))
    if won.count() * ROW_BYTES <= BROADCAST_BYTES:
        found = rows.join(F.broadcast(won), "host", "left")
    else:  # a host may have a large share of all pages, so its pages are dealt to several tasks
        salted = won.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        salt = F.pmod(F.xxhash64("row.url", "row.html"), F.lit(SALTS)).cast("int")
        found = rows.withColumn("salt", salt).join(salted, ["host", "salt"], "left")
    # No path is told by -1, since integers with gaps would reach Python as floats.
    return found.select("row", _extract("row.html", F.coalesce("path", F.lit(-1))).alias("text"))
