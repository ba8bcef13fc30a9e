"""The article of a web page, found by scoring its element tree.

Each paragraph earns points for its length and its commas and passes them on
to the elements around it, less with distance.  An element's points are
discounted by the share of its text that is links.  The best element, or the
whole article or main element around it, and those siblings that also carry
prose are kept.

Names such as "sidebar" or "comments" are also found on wrappers around whole
pages, so an element goes by its name only if it holds the smaller part of the
page's text.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.arrow import with_text_column

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
                   "footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th "
                   "thead tr ul".split())
#: Elements that never hold article text.
DROPPED = frozenset("aside button canvas dialog footer head iframe input menu nav noscript object option script select "
                    "style svg template textarea title".split())
DROPPED_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split())
#: Words in a class or id that mark an element as something other than the article.
DROPPED_NAMES = frozenset("ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs consent cookie cookies footer "
                          "gdpr hidden login menu modal nav navbar navigation newsletter notice outbrain pager pagination popup promo "
                          "promoted promotion related share sharing sidebar signup social sponsor sponsored subscribe taboola toolbar "
                          "widget".split())
COMMENT_NAMES = frozenset("comment comments disqus replies respond".split())
#: Shares of the page's text, without links, above which an element stays although its name speaks against it.
COMMENTS_STAY, OTHERS_STAY = 0.9, 0.5
#: Words in a class or id, and elements, that speak for the article.
GOOD_NAMES = frozenset("article blog body content entry main page post story text".split())
GOOD_TAGS = {"article": 25.0, "main": 15.0, "section": 3.0, "div": 5.0, "td": 3.0, "blockquote": 3.0}
#: A new element of the first kind ends an open one of the second kind.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}, "tbody": {"thead", "tbody", "tr", "td", "th"}}
PARAGRAPHS = frozenset("p pre td blockquote li dd div section article main body".split())
SPACE = re.compile(r"\s+")
NAME = re.compile(r"[a-z]+")


class Element:
    __slots__ = ("tag", "parent", "children", "weight", "points", "dropped")

    def __init__(self, tag: str, parent: Element | None, weight: float = 0.0, dropped: bool = False):
        self.tag, self.parent, self.children = tag, parent, []
        self.weight, self.points, self.dropped = weight, 0.0, dropped


class TreeBuilder(HTMLParser):
    """Builds the element tree, closing elements where authors leave that out."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None)
        self.open: Counter = Counter()
        self.comments: list[Element] = []
        self.doubtful: list[Element] = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "body"):
            return
        if tag in BLOCKS:
            self._end({"p"}, BLOCKS - {"p"})
        if tag in ENDS:
            self._end(ENDS[tag], {"ul", "ol", "dl", "table"})
        names, given = set(), dict(attrs)
        for key in ("class", "id"):
            names.update(NAME.findall((given.get(key) or "").lower()))
        inside = self._inside({"article", "main"}) if tag == "header" else True
        dropped = tag in DROPPED or not inside or "hidden" in given or given.get("aria-hidden") == "true"
        node = Element(tag, self.at, GOOD_TAGS.get(tag, 0.0) + 25.0 * bool(names & GOOD_NAMES), dropped)
        whole = tag in ("article", "main")
        if "comment" in names if whole else names & COMMENT_NAMES:
            self.comments.append(node)
        elif tag == "form" or given.get("role") in DROPPED_ROLES or names & DROPPED_NAMES and not whole:
            self.doubtful.append(node)
        self.at.children.append(node)
        if tag not in VOID:
            self.at = node
            self.open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body"):
            self._end({tag}, set() if tag in BLOCKS else BLOCKS)

    def handle_data(self, data: str) -> None:
        self.at.children.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections other than character data are comments, as in browsers; the standard parser stops at some."""
        if self.rawdata.startswith("<![CDATA[", i):
            return super().parse_marked_section(i, report)
        return self.parse_bogus_comment(i)

    def _inside(self, tags: set) -> bool:
        node = self.at
        while node is not None and node.tag not in tags:
            node = node.parent
        return node is not None

    def _end(self, tags: set, limits: frozenset | set) -> None:
        """Close the innermost open element of ``tags``, unless one of ``limits`` lies between."""
        if not any(self.open[t] for t in tags):
            return
        node = self.at
        while node.parent is not None:
            if node.tag in tags:
                while self.at is not node.parent:
                    self.open[self.at.tag] -= 1
                    self.at = self.at.parent
                return
            if node.tag in limits:
                return
            node = node.parent


def _walk(root: Element):
    """Elements under ``root`` that aren't dropped, each before and after its content, with texts in between."""
    stack = [(root, True)]
    while stack:
        node, entering = stack.pop()
        yield node, entering
        if entering and isinstance(node, Element):
            stack.append((node, False))
            stack.extend((c, True) for c in reversed(node.children) if isinstance(c, str) or not c.dropped)


def _drop_smaller(root: Element, nodes: list[Element], share: float) -> None:
    """Drop those of ``nodes`` that hold at most ``share`` of the text under ``root``, links left out."""
    chars, links, starts, sizes = 0, 0, {}, {}
    for node, entering in _walk(root):
        if isinstance(node, str):
            chars += len(node.strip()) if entering and not links else 0
        elif entering:
            links += node.tag == "a"
            starts[id(node)] = chars
        else:
            links -= node.tag == "a"
            sizes[id(node)] = chars - starts[id(node)]
    for node in nodes:
        node.dropped = node.dropped or sizes.get(id(node), 0) <= share * chars


def _score(root: Element) -> dict[int, tuple[int, int]]:
    """Give paragraphs' points to the elements around them; returns each element's text and link lengths."""
    sizes, open_sizes, links = {}, [], 0
    for node, entering in _walk(root):
        if isinstance(node, str):
            if entering and (text := node.strip()):
                for size in open_sizes[-1:]:
                    size[0] += len(text)
                    size[1] += len(text) if links else 0
                    size[2] += len(text)
                    size[3] += text.count(",") + text.count("،") + text.count("、")
        elif entering:
            open_sizes.append([0, 0, 0, 0])
            links += node.tag == "a"
        else:
            links -= node.tag == "a"
            chars, linked, own, commas = open_sizes.pop()
            sizes[id(node)] = (chars, linked)
            if open_sizes:
                above = open_sizes[-1]
                above[0] += chars
                above[1] += linked
                if node.tag not in BLOCKS:
                    above[2] += own
                    above[3] += commas
            if node.tag in PARAGRAPHS and own - linked > 0:
                points = (own >= 25) + commas + min(own / 100, 3.0)
                up, level = (node if node.tag not in ("p", "pre", "li", "td", "dd", "blockquote") else node.parent), 1
                while up is not None:
                    up.points += points / (1 if level == 1 else 2 if level == 2 else 3 * (level - 1))
                    up, level = up.parent, level + 1
                    if level > 6:
                        break
    return sizes


def _blocks(roots: list[Element]) -> list[str]:
    out, line = [], []

    def end() -> None:
        if text := SPACE.sub(" ", "".join(line)).strip():
            out.append(text)
        line.clear()

    for root in roots:
        for node, entering in _walk(root):
            if isinstance(node, str):
                if entering:
                    line.append(node)
            elif node.tag in BLOCKS:
                end()
            elif node.tag == "br":
                line.append(" ")
        end()
    return out


def extract_text(html: str) -> str:
    """The article's text, one line for each block of the page."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    _drop_smaller(builder.root, builder.comments, COMMENTS_STAY)
    _drop_smaller(builder.root, builder.doubtful, OTHERS_STAY)
    sizes = _score(builder.root)

    def worth(node: Element) -> float:
        chars, linked = sizes[id(node)]
        return (node.points + node.weight * (node.points > 0)) * (1 - linked / chars) if chars else 0.0

    elements = [n for n, entering in _walk(builder.root) if entering and isinstance(n, Element)]
    best = max(elements, key=worth)
    if worth(best) <= 0 or best.parent is None:
        return "\n".join(_blocks([best if worth(best) > 0 else builder.root]))
    enough, kept = max(10.0, worth(best) / 5), []
    around = best
    while around is not None and around.tag not in ("article", "main"):
        around = around.parent
    best = around or best
    for node in best.parent.children:
        if isinstance(node, Element) and not node.dropped:
            chars, linked = sizes[id(node)]
            prose = node.tag == "p" and linked * 4 < chars and (chars > 80 or linked == 0)
            if node is best or worth(node) >= enough or prose or re.fullmatch("h[1-6]", node.tag):
                kept.append(node)
    return "\n".join(_blocks(kept))


def extract_articles(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with ``into``: the page's main text; empty for a null or empty page and for one without prose."""
    return with_text_column(pages, html, into, T.StringType(),
                            lambda: lambda texts: pa.array([extract_text(t) for t in texts], pa.string()))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_articles(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
