"""Main text of web pages by scoring the element tree.

Every paragraph earns points for its length and its commas. It passes them to its ancestors, less at each
step, and an element's sum is discounted by the share of its text that is link text. The best element, or the article or
main element around it, holds the article; siblings that score well themselves, or are long plain paragraphs, belong to
it too. So do headings, short paragraphs and lists beside it, unless they are links or outside the page's article.

Elements that seldom hold an article (navigation, forms and so on), and those whose class or id says that they hold
notices, adverts or comments, are left out with all they contain, unless most of the page's text is inside: such an element
is a frame around the page. Scripts, buttons and hidden elements are always left out.

Tags and attributes end where browsers end them, and reading a page takes time in proportion to its length.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Comments, declarations and tags. A quote opens a value only right after an equals sign; what isn't closed goes on to the end.
TAG = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|(/?)([a-zA-Z][^\s/>]*+)"""
    r"""((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s>]*+))*+)(?:>|\Z))""",
    re.S,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
HIDDEN = re.compile(r"""\b(?:hidden(?=[\s/]|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)
SPACE = re.compile(r"\s+")

# Text inside is never markup.
RAW = frozenset("script style textarea title noscript template iframe xmp svg annotation annotation-xml".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NO_TEXT = frozenset("button select option label menu dialog object canvas audio video".split())
SKIPPED = NO_TEXT | frozenset("nav header footer aside form fieldset".split())
BLOCKS = frozenset(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 head hr html li main "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
PARAGRAPHS = frozenset("p pre h1 h2 h3 h4 h5 h6".split())
PROSE = PARAGRAPHS | {"li", "dt", "dd", "blockquote", "figcaption"}
CLOSES_P = BLOCKS | SKIPPED - {"button", "select", "option", "label", "object", "canvas", "audio", "video"}
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
FRAME = 0.8  # an element with more than this share of the page's text is a frame around it
# Words of class names and ids of elements around an article. Names like has-sidebar tell what an element contains.
CONTAINS = re.compile(r"(?<!\S)(?:has|is|no|with|without)[-_]\S+", re.I)
READERS = re.compile(r"comments?|disqus", re.I)
UNLIKELY = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|header|menu|modal|"
    r"nav\w*|newsletter|notice|pagination|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|"
    r"toolbar|widget)(?=$|[\s_-])",
    re.I,
)


class Element:
    """An element of the page. ``outside`` is the largest share of the page's text with which it is still left out."""

    __slots__ = ("name", "parent", "outside", "hidden", "score", "length", "linked", "inside", "branch", "prose")

    def __init__(self, name: str, parent: Element | None, outside: float = 0.0):
        self.name, self.parent, self.outside, self.hidden = name, parent, outside, False
        self.score = self.length = self.linked = 0.0


def _outside(name: str, attributes: str) -> float:
    """0 for an element that may hold the article, 1 for one that never does."""
    if name in NO_TEXT or attributes and HIDDEN.search(attributes):
        return 1.0
    if name in SKIPPED:
        return FRAME
    if not attributes or name in ("html", "body", "article", "main"):
        return 0.0
    said = CONTAINS.sub("", " ".join(next(filter(None, m), "") for m in NAMED.findall(attributes)))
    found = UNLIKELY.search(said) if said else None
    return 0.0 if not found else 0.99 if READERS.search(found[0]) else FRAME


def _all_blocks(html: str) -> tuple[list[Element], list[tuple[Element, str, int]]]:
    """The elements, and text blocks in page order: the element each is in, its text and the length of its link text."""
    here = Element("", None)
    elements = [here]
    found: list[tuple[Element, str, int]] = []
    pieces: list[str] = []
    linked = links = at = 0

    def end_block() -> None:
        nonlocal linked
        text = SPACE.sub(" ", unescape("".join(pieces))).strip()
        if text:
            found.append((here, text, min(linked, len(text))))
        pieces.clear()
        linked = 0

    def close(names: tuple[str, ...], within: frozenset[str]) -> None:
        """Leave the nearest open element of ``names``, unless one of ``within`` is nearer."""
        nonlocal here
        up = here
        while up.parent is not None and up.name not in names and up.name not in within:
            up = up.parent
        if up.name in names and up.parent is not None:
            here = up.parent

    while at < len(html):
        tag = TAG.search(html, at)
        text = html[at : tag.start() if tag else len(html)]
        if text:
            pieces.append(text)
            linked += len(text) if links else 0
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name in RAW:
            if not tag[1]:
                end = re.compile(rf"</{name}(?:\s[^>]*+)?>", re.I).search(html, at)
                at = end.end() if end else len(html)
            continue
        if name == "a":
            links = 0 if tag[1] else 1
        elif name == "br":
            pieces.append(" ")
        elif name in BLOCKS or name in SKIPPED:
            end_block()
            if tag[1]:
                close((name,), frozenset())
            else:
                if name in CLOSES_P:
                    close(("p",), BLOCKS - {"p"})
                if name in SIBLINGS:
                    close(SIBLINGS[name], frozenset(("ul", "ol", "dl", "table")))
                if name not in VOID:
                    here = Element(name, here, _outside(name, tag[3]))
                    elements.append(here)
    end_block()
    return elements, found


def _measure(elements: list[Element], blocks: list[tuple[Element, str, int]]) -> None:
    """Give every element the length of the text in it and of its link text."""
    for element in elements:
        element.length = element.linked = 0.0
    for element, text, linked in blocks:
        element.length, element.linked = element.length + len(text), element.linked + linked
    for element in reversed(elements[1:]):  # parents come before their children
        element.parent.length += element.length
        element.parent.linked += element.linked


def _blocks(html: str) -> tuple[list[Element], list[tuple[Element, str, int]]]:
    """As ``_all_blocks``, without the blocks in elements that are left out."""
    elements, blocks = _all_blocks(html)
    _measure(elements, blocks)
    whole = elements[0].length - elements[0].linked
    for element in elements[1:]:
        left_out = element.outside == 1 or element.length - element.linked <= element.outside * whole
        element.hidden = element.parent.hidden or element.outside > 0 and left_out
    blocks = [block for block in blocks if not block[0].hidden]
    _measure(elements, blocks)
    return elements, blocks


def _around(element: Element | None, names: tuple[str, ...]) -> Element | None:
    """The nearest element of ``names`` at or above ``element``."""
    while element is not None and element.name not in names:
        element = element.parent
    return element


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, joined by a blank line; empty if there is none."""
    elements, blocks = _blocks(html)
    for element, text, _ in blocks:
        points = 1 + text.count(",") + min(len(text) / 100, 3) if len(text) >= 25 else len(text) / 100
        share, up = 1.0, element
        if element.name in PARAGRAPHS and element.parent is not None:  # the holder of a paragraph gets all its points
            element.score, up = element.score + points, element.parent
        while up is not None and share > 1e-9:
            up.score += points * share
            share, up = share / 2, up.parent

    def worth(e: Element) -> float:
        return e.score * (1 - e.linked / e.length) if e.length else 0.0

    holders = {}
    for element, _, _ in blocks:
        up = element if element.name not in PARAGRAPHS or element.parent is None else element.parent
        while up is not None and id(up) not in holders:
            holders[id(up)] = up
            up = up.parent
    best = max(holders.values(), key=worth, default=None)
    if best is None:
        return ""
    enough = max(10.0, worth(best) * 0.2)
    marked = _around(best, ("article", "main"))
    best = marked or best
    with_short = marked is None or _around(best.parent, ("main",)) is not None

    def is_beside(branch: Element, prose: bool) -> bool:
        """True if a sibling of the container belongs to the article, or the ``prose`` in it does."""
        density = branch.linked / branch.length if branch.length else 1
        plain = density < 0.25
        return worth(branch) >= enough or plain and (branch.name == "p" and branch.length > 80 or with_short and prose)

    for element in elements:  # parents first
        up, top = element.parent, element.parent is not None and element.parent is best.parent
        element.inside = element is best or up is not None and up.inside
        element.branch = element if top else up and up.branch
        element.prose = element.name in PROSE or not top and up is not None and up.prose
    return "\n\n".join(
        text for element, text, _ in blocks if element.inside or element.branch and is_beside(element.branch, element.prose)
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with its main text in ``text``; null html counts as empty, and a page without text gives "".

    Other columns pass through; a column named ``text`` is replaced.
    """

    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array([main_text(h or "") for h in html.to_pylist()], pa.string())

    return pages.withColumn("text", extract("html"))
