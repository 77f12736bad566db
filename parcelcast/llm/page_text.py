"""The main text of web pages, without menus, notices and comments.

A page becomes a tree of elements. Each paragraph passes points for its length
and its commas to the elements around it, fewer the farther away they are, and
an element full of links loses most of its points. The best element and those
beside it that look alike are kept.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelcast.llm.rows import annotate

# Elements of HTML by what they mean for the text of a page.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe xmp noembed noframes".split())
CLUTTER = frozenset(
    "head script style noscript template iframe object embed applet svg canvas audio video map nav aside footer menu dialog "
    "form fieldset button select option optgroup datalist textarea input label title xmp noembed noframes".split()
)
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 "
    "h3 h4 h5 h6 head header hgroup hr html legend li listing main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | frozenset("p pre blockquote li td th dd dt figcaption caption summary address".split())
CONTENT = frozenset("article main".split())
#: What may stand in the head of a page; anything else begins its body.
HEAD_PARTS = frozenset("base link meta noscript script style template title".split())
#: Elements whose end tag may be missing, with the open elements that each of them ends, and where the search for those stops.
ENDS = {
    "li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"),
    "td": ("td th", "table tr"), "th": ("td th", "table tr"), "thead": ("thead tbody tfoot tr td th", "table"),
    "tbody": ("thead tbody tfoot tr td th", "table"), "tfoot": ("thead tbody tfoot tr td th", "table"),
    "option": ("option", "select"), "body": ("head", "html"),
}
ENDS = {tag: (frozenset(ended.split()), frozenset(stop.split())) for tag, (ended, stop) in ENDS.items()}
# Words in the class, id or role of an element that isn't part of the article.
MARKS = frozenset(
    "ad ads alert advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs comment comments complementary "
    "contentinfo consent cookie cookies dialog disqus disclaimer footer gdpr header login masthead menu menus modal nav navbar "
    "navigation newsletter notice notification pager pagination paywall popup promo promotion recommended related reply replies "
    "respond search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar topbar widget widgets".split()
)

#: Before a mark, these describe a layout ("page-with-sidebar"); they don't name a part of it.
LAYOUT = frozenset("no has with without".split())
#: Beside "header", these name the head of an article and not that of a site.
ARTICLE_NAMES = frozenset("article entry post story".split())

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:"[^"]*+"|'[^']*+'|[^'">]++)*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*)>""",
    re.S,
)
ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?(?=[\s/]|$)""", re.I)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


def _marks(attributes: str) -> set[str]:
    """Words in the attributes of an element that say that it is hidden or no part of the article."""
    found = set()
    for name, *values in ATTRIBUTE.findall(attributes):
        value, name = "".join(values), name.lower()
        if name == "hidden" or (name == "aria-hidden" and value.lower() == "true") or (name == "style" and HIDDEN.search(value)):
            found.add("hidden")
        elif name in ("class", "id", "role"):
            for word in value.split():
                parts = [p.lower() for p in NAME_PARTS.findall(word)]
                named = {part for before, part in zip(["", *parts], parts) if part in MARKS and before not in LAYOUT}
                if named == {"header"} and not ARTICLE_NAMES.isdisjoint(parts):
                    named = {"article header"}
                found |= named
    return found


class Element:
    """An element of a page; ``parts`` holds its texts and elements in page order, ``block`` is the block it stands in or is."""

    __slots__ = ("tag", "parent", "block", "parts", "marks", "score", "size", "linked", "links", "commas")

    def __init__(self, tag: str, parent: Element | None, marks: set[str] | None = None) -> None:
        self.tag, self.parent, self.marks = tag, parent, marks
        self.block: Element = self if tag in BLOCKS or parent is None else parent.block
        self.parts: list[str | Element] = []
        self.score = 0.0
        self.size = self.linked = self.links = self.commas = 0

    def link_density(self) -> float:
        return self.linked / self.size if self.size else 0.0

    def is_content(self) -> bool:
        return self.tag in CONTENT and not self.marks


def _place(here: Element, tag: str) -> Element:
    """The element that a new ``tag`` goes into: blocks left open before it end where browsers end them."""
    if here.tag == "head" and tag not in HEAD_PARTS:
        return here.parent
    if tag not in BLOCKS and tag not in ENDS:
        return here
    block = here.block
    if tag in ENDS:
        ended, stop = ENDS[tag]
        outer = None
        while block.parent is not None and block.tag not in stop:
            outer = block if block.tag in ended else outer
            block = block.parent.block
        if outer is not None:
            return outer.parent
        block = here.block
    if block.parent is not None and (block.tag == "p" or (block.tag in HEADINGS and tag in HEADINGS)):
        return block.parent
    return here


def parse(page: str) -> tuple[Element, list[Element]]:
    """The tree of a page and its elements in page order. Missing and wrong end tags are put right as browsers do."""
    root = here = Element("html", None)
    elements = [root]
    at = 0
    while found := TAG.search(page, at):
        if found.start() > at:
            here.parts.append(html.unescape(page[at : found.start()]))
        at = found.end()
        closing, tag, attributes = found.groups()[:3] if found[2] else found.groups()[3:]
        if tag is None or tag.lower() == "html":
            continue
        tag = tag.lower()
        if closing:
            node = here
            while node is not None and node.tag != tag:
                # The end of an inline element doesn't end the block around it.
                node = None if tag not in BLOCKS and node.tag in BLOCKS else node.parent
            here = here if node is None or node.parent is None else node.parent
            continue
        here = _place(here, tag)
        element = Element(tag, here, _marks(attributes) if attributes and tag != "body" else None)
        here.parts.append(element)
        elements.append(element)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID:
            here = element
    here.parts.append(html.unescape(page[at:]))
    return root, elements


def _drop_clutter(elements: list[Element]) -> None:
    """Empty the elements that aren't part of an article by their tag or by their marks.

    An element around the page's article stays whatever it is called, as some
    pages are one large form; so does one that holds the title and most of the
    page's text. The head of an article keeps its headings; beside them it has
    only names and dates.
    """
    around, inside, titled = set(), set(), set()
    length = dict.fromkeys(elements, 0)
    for e in reversed(elements):
        length[e] += sum(len(p) for p in e.parts if isinstance(p, str))
        if e.parent is not None:
            length[e.parent] += length[e]
            if e.tag == "h1" or e in titled:
                titled.add(e.parent)
    around |= {e for e in titled if e.tag != "header" and 2 * length[e] > length[elements[0]]}
    for e in reversed(elements):
        if e.parent is not None and (e.is_content() or e in around):
            around.add(e.parent)
    for e in elements:
        if e.is_content() or e.parent in inside:
            inside.add(e)
        if e.is_content() or e in around:
            continue
        if e.marks == {"article header"} or ((e.tag == "header" or e.marks == {"header"}) and e in inside):
            e.parts = [p for p in e.parts if isinstance(p, Element) and p.tag in HEADINGS | {"hgroup"}]
        elif e.tag in CLUTTER or e.tag == "header" or (e.marks and e.tag not in HEADINGS):
            e.parts = []


def _measure(root: Element) -> list[Element]:
    """Sizes, links and points of what is left of a page; returns its elements, each before those inside it."""
    order, stack = [], [root]
    while stack:
        e = stack.pop()
        order.append(e)
        stack.extend(p for p in reversed(e.parts) if isinstance(p, Element))
    for e in reversed(order):
        own = [p for p in e.parts if isinstance(p, str)]
        e.size += sum(len(p.strip()) for p in own)
        e.commas += sum(p.count(",") for p in own)
        if e.tag == "a":
            e.linked, e.links = e.size, 1
        if e.tag in BLOCKS and e.size and (e.tag in PARAGRAPHS or any(p.strip() for p in own)):
            points = (1 + e.commas + min(e.size / 100, 3)) * (1 - e.link_density())
            if e.tag not in PARAGRAPHS:
                e.score += points
            around, share = e.parent, 1.0
            for distance in (1, 2, 3, 4):
                if around is None:
                    break
                around.score += points * share
                around, share = around.parent, 1 / (2 if distance == 1 else 3 * distance)
        if e.parent is not None:
            e.parent.size += e.size
            e.parent.linked += e.linked
            e.parent.links += e.links
            if e.tag not in BLOCKS:
                e.parent.commas += e.commas
    return order


def _blocks(kept: list[Element]) -> list[str]:
    """The texts of blocks in page order, each with its white space turned into single blanks."""
    blocks, words = [], []

    def end_block() -> None:
        text = " ".join("".join(words).split())
        if text:
            blocks.append(text)
        words.clear()

    for top in kept:
        stack: list[str | Element | None] = [top]
        while stack:
            part = stack.pop()
            if part is None:
                end_block()
            elif isinstance(part, str):
                words.append(part)
            elif part.tag == "br":
                words.append(" ")
            else:
                if part.tag in BLOCKS:
                    end_block()
                    stack.append(None)
                stack.extend(reversed(part.parts))
        end_block()
    return blocks


def _is_menu(e: Element) -> bool:
    """Whether an element is little more than a list of links."""
    return e.tag in BLOCKS and e.tag not in PARAGRAPHS and e.links >= 3 and e.link_density() > 0.8


def main_text(page: str | None) -> str:
    """The article of a page, a line for each block; empty for null and for pages without text."""
    if not page:
        return ""
    root, elements = parse(page)
    _drop_clutter(elements)
    order = _measure(root)
    for e in order:
        if _is_menu(e) and e.parent is not None:
            e.parts = []
    own_score = lambda e: e.score * (1 - e.link_density())
    inside: set[Element] = set()
    for e in order:
        if e.size and (e.is_content() or e.parent in inside):
            inside.add(e)
    best = max((e for e in order if not inside or e in inside), key=own_score)
    # A part of an article stands for all of it.
    around = best
    while around is not None and around.tag != "article":
        around = around.parent
    if around is None and inside:
        around = best
        while not around.is_content():
            around = around.parent
    if around is not None or best.parent is None or best.score <= 0:
        return "\n".join(_blocks([around or (best if best.score > 0 else root)]))
    kept = []
    for e in best.parent.parts:
        if isinstance(e, Element):
            alike = own_score(e) >= max(2.0, 0.2 * best.score)
            written = e.tag in PARAGRAPHS | {"ul", "ol", "dl", "table", "figure"} and e.link_density() < 0.5
            if e is best or alike or written:
                kept.append(e)
    return "\n".join(_blocks(kept))


def extract_text(pages: DataFrame, page: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Add the main text of every page as ``main_text``, beside ``document`` (the input row or its columns ``keep``)."""

    def run(batch: pa.Array) -> list:
        return [pa.array([main_text(page) for page in batch.to_pylist()], pa.string())]

    return annotate(pages, lambda: run, [T.StructField("main_text", T.StringType())], page, keep)


def page_texts(pages: DataFrame) -> DataFrame:
    """Per page: its address, main text and the number of characters in it."""
    found = extract_text(pages, keep=["page_id", "url"])
    return found.select("document.page_id", "document.url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
