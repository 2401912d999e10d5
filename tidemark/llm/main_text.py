"""Main text of web pages by scoring the containers of their element tree.

Every paragraph earns points for its length and its commas, less the share of it that is links,
and passes them on to its ancestors in falling shares.  The container with most points leads to the
article: the <article> around it or, without one, all readable branches of the page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Markup in the order it must be tried: raw text that holds no tags, comments, tags, a cut-off tag.
MARKUP = re.compile(
    r"<(?P<raw>script|style|textarea|title|iframe|noscript|template|svg)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)(?:>|\Z)",
    re.DOTALL | re.IGNORECASE)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
# Words in class names, ids and roles that mark what is around an article.
AROUND = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|gdpr|"
    r"header|masthead|menu|modal|navbar|navigation|nav|newsletter|notices?|pagination|popup|promo\w*|related|replies|search|share|"
    r"sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widgets?)(?![a-z])", re.IGNORECASE)
DISCUSSION = re.compile(r"(?<![a-z])(?:comments?|disqus|replies)(?![a-z])", re.IGNORECASE)
AROUND_TAGS = frozenset("head nav footer aside button select dialog menu".split())
HEAD_TAGS = frozenset("base head html link meta".split())
# Names such as has-sidebar tell what a container holds, not what it is.
STATES = re.compile(r"(?<![^\s\"'])(?:has|with|no|without|show|hide)[-_][^\s\"']*", re.IGNORECASE)
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
                   "strike strong sub sup time tt u var wbr br input picture source audio video acronym".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = frozenset("p pre blockquote h1 h2 h3 h4 h5 h6 li td th dd dt figcaption".split())
ARTICLES = frozenset(["article", "main"])
# An element that starts closes an open one of these kinds.
ENDS = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"},
        "option": {"option"}}


@dataclass(eq=False)
class Element:
    """A block element; `around` is true inside menus, adverts and other page furniture.

    `sign` is what suggests furniture: its "tag", its "name", that of a "discussion", or nothing.
    `articles` and `mains` count the elements of these kinds that it holds or is.
    """

    tag: str
    parent: Element | None = None
    sign: str = ""
    around: bool = False
    score: float = 0.0
    articles: int = 0
    mains: int = 0


@dataclass
class Block:
    """Text without a block boundary, and how many of its characters are links."""

    element: Element
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def read_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, each with its element; unclosed elements are closed as browsers do."""
    top = Element("html")
    elements = [top]
    block, blocks, in_link, at = Block(top), [], False, 0

    def leave_head() -> None:
        nonlocal top, block
        if top.tag == "head" and top.parent:
            blocks.append(block)
            top = top.parent
            block = Block(top)

    def add(piece: str) -> None:
        if piece:
            if top.tag == "head" and not piece.isspace():
                leave_head()
            block.pieces.append(unescape(piece))
            block.linked += len(piece) if in_link else 0

    for found in MARKUP.finditer(html):
        add(html[at:found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if tag == "a":
            in_link = not found["close"]
        if tag and not found["close"] and tag not in HEAD_TAGS:
            leave_head()
        if not tag or tag in INLINE:
            if tag == "br":
                block.pieces.append(" ")
            continue
        blocks.append(block)
        if found["close"]:
            opened = top
            while opened.parent and opened.tag != tag:
                opened = opened.parent
            if opened.parent:
                top, in_link = opened.parent, False
        elif tag not in ("html", "body"):
            while top.parent and (top.tag == "p" or top.tag in ENDS.get(tag, ())):
                top = top.parent
            if tag not in EMPTY:
                names = " ".join(m[1] for m in NAMED.finditer(found["attributes"])) if found["attributes"] else ""
                top = Element(tag, top, furniture_sign(tag, names, top))
                elements.append(top)
        block = Block(top)
    add(html[at:])
    blocks.append(block)
    for b in blocks:
        b.text = " ".join("".join(b.pieces).split())
    blocks = [b for b in blocks if b.text]
    mark_furniture(elements, blocks)
    return [b for b in blocks if not b.element.around]


def furniture_sign(tag: str, names: str, parent: Element) -> str:
    """What suggests that an element is page furniture."""
    if tag in AROUND_TAGS or tag == "header" and not within(parent):
        return "tag"
    if tag == "main":
        return ""
    names = STATES.sub("", names) if names else ""
    if DISCUSSION.search(names):
        return "discussion"
    return "name" if tag == "form" or AROUND.search(names) else ""


def mark_furniture(elements: list[Element], blocks: list[Block]) -> None:
    """Set `around` for elements in the order they were opened, by structure and never by length.

    Forms and layout wrappers may enclose the whole page, so what holds all of a page's articles,
    or its <main>, is no furniture.  Where names would leave no text at all, as where every
    paragraph is a "widget", they are not heeded, except those of discussions.
    """
    for e in elements:
        e.around = e.sign in ("tag", "discussion") or e.parent is not None and e.parent.around
        e.articles, e.mains = int(e.tag in ARTICLES and not e.sign and not e.around), int(e.tag == "main")
    for e in reversed(elements):
        if e.parent:
            e.parent.articles += e.articles
            e.parent.mains += e.mains
    for heeded in (("tag", "discussion", "name"), ("tag", "discussion")):
        for e in elements:
            wrapper = e.mains or e.sign == "name" and e.articles and e.articles == elements[0].articles
            e.around = e.parent is not None and e.parent.around or e.sign == "tag" or e.sign in heeded and not wrapper
        if not all(b.element.around for b in blocks):
            break


def within(element: Element | None) -> Element | None:
    """The outermost article that holds an element, or is it."""
    found = None
    while element:
        found = element if element.tag in ARTICLES else found
        element = element.parent
    return found


def main_text(html: str | None) -> str:
    """The article of a page: one line per block, without page furniture; empty if there is none."""
    blocks = read_blocks(html or "")
    for b in blocks:
        element = b.element.parent if b.element.tag in PARAGRAPHS and b.element.parent else b.element
        points = 1 + sum(b.text.count(c) for c in ",،、，") + min(len(b.text) / 100, 3)
        points *= 1 - min(1.0, b.linked / len(b.text))
        for share in (1, 0.5, 0.25, 0.125):
            if element is None:
                break
            element.score += points * share
            element = element.parent
    holders = {id(e): e for b in blocks for e in (b.element, b.element.parent) if e and e.score > 0}
    if not holders:
        return ""
    best = max(holders.values(), key=lambda e: e.score)
    article = within(best)
    branches = branches_from(article or best, blocks)
    # Rows, columns and headings beside the best container belong to the article; lists of links do not.
    readable = {id(top) for b, (_, top) in zip(blocks, branches, strict=True)
                if b.element.tag in HEADINGS or b.linked < 0.5 * len(b.text)}
    return "\n".join(b.text for b, (level, top) in zip(blocks, branches, strict=True)
                     if level == 0 or not article and id(top) in readable)


def branches_from(container: Element, blocks: list[Block]) -> list[tuple[int, Element]]:
    """How far up from `container` each block joins its ancestors (0: inside it), and by which child."""
    path = [container]
    while path[-1].parent:
        path.append(path[-1].parent)
    known = {id(e): (level, e) for level, e in enumerate(path)}
    found = []
    for b in blocks:
        passed, at = [], b.element
        while id(at) not in known:
            passed.append(at)
            at = at.parent
        level, top = known[id(at)]
        if passed and at is path[level]:
            top = passed[-1]
        known.update((id(e), (level, top)) for e in passed)
        found.append((level, top))
    return found


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: takes page_id, url and html, returns page_id, url and text.

    A null or empty html gives an empty text.  Each input row gives one row, repeated rows
    included; other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kind}, url string, text string")


def run_html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every page's article and count its characters."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
