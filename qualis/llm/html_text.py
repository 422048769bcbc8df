"""Main text of web pages by composite text density.

Article text is long runs of characters with few tags and few links; menus and
link lists are the opposite. Every element gets a density, its characters per
tag, adjusted by the share of linked text. The densities of an element's
children are summed, and the element with the largest sum holds the article:
unlike the densest element, it is not a single long paragraph. Neighbours on
the way up to the body that are as dense as that way itself belong to it too,
and so do a headline, byline or closing paragraph beside it, until the page's
way up has passed the headline.
"""

from __future__ import annotations

from collections import defaultdict
from html.parser import HTMLParser
from math import e, log

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
                   "figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table "
                   "tbody td tfoot th thead tr ul".split())
# Elements that never hold article text.
DROPPED = frozenset("aside button datalist dialog footer form head iframe input menu nav noscript object script select "
                    "style svg template textarea".split())
DROPPED_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form navigation search".split())
# Of these, the ones that hold no readable text at all.
UNREADABLE = frozenset("datalist head iframe input noscript object script select style svg template textarea".split())
# Words in class names and ids of page furniture and reader comments.
FURNITURE = regex.compile(
    r"(?<![a-z])(ad|ads|advert|adverts|advertisement|banner|breadcrumb|breadcrumbs|comment|comments|consent|cookie|"
    r"cookies|disqus|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|share|sidebar|"
    r"social|sponsor|sponsored|subscribe|toolbar|widget)(?![a-z])", regex.IGNORECASE)
# Lines of text, whose ids and compound class names often come from the words in them.
LINES = frozenset("dd dt figcaption h1 h2 h3 h4 h5 h6 li p td th".split())
# Elements of an article's body that hold blocks of their own.
GROUPS = frozenset("blockquote dl figure ol table ul".split())
COMMENTS = regex.compile(r"comment|disqus", regex.IGNORECASE)
# Names that tell what the page has or lacks, such as has-sidebar or comments-open, not what the element is.
STATE = regex.compile(r"(?:has|have|no|not|with|without|show|hide)[-_].*|.*[-_](?:open|closed|enabled|disabled|on|off)",
                      regex.IGNORECASE)
# An opening tag ends an open element of these kinds, unless a border lies between them.
ENDED_BY = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
            "option": ({"option"}, {"select"})}


class _Element:
    __slots__ = ("tag", "parent", "dropped", "linked", "start", "end", "chars", "tags", "link_chars", "link_tags",
                 "density", "density_sum", "holds_blocks", "holds_lines", "holds_headline", "number", "furniture", "in_comments",
                 "unreadable", "plain")

    def __init__(self, tag: str, parent: "_Element | None", dropped: bool, start: int) -> None:
        self.tag, self.parent, self.dropped, self.start, self.end = tag, parent, dropped, start, start
        self.linked = tag == "a" or parent is not None and parent.linked
        self.chars = self.link_chars = self.density_sum = self.density = 0
        self.tags, self.link_tags, self.holds_blocks = 1, int(tag == "a"), False
        self.holds_lines, self.holds_headline = tag in LINES, tag == "h1"
        self.number, self.furniture, self.in_comments, self.unreadable = 0, False, False, False
        self.plain = 0  # characters outside links, those of dropped elements included


def _furniture_names(tag: str, attributes: dict[str, str | None]) -> str:
    """The class names and id by which the element is page furniture or holds reader comments."""
    if tag in ("html", "body", "main"):
        return ""
    if tag in LINES:
        return " ".join(name for name in (attributes.get("class") or "").split() if FURNITURE.fullmatch(name))
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split()
    kind = COMMENTS if tag == "article" else FURNITURE
    return " ".join(name for name in names if kind.search(name) and not STATE.fullmatch(name))


class _Page(HTMLParser):
    """Elements in the order they close, each with its range in ``pieces`` (texts, and None between blocks).

    ``kept`` holds the numbers of elements, in the order they open, that stay whatever their kind and names.
    """

    def __init__(self, kept: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.kept, self.opened, self.furniture, self.articles = kept, 0, [], []
        self.root = _Element("", None, False, 0)
        self.stack, self.closed, self.pieces = [self.root], [], []
        self.places = defaultdict(list)  # where the stack holds each tag, and any block under ""

    def _close(self) -> None:
        element = self.stack.pop()
        self.places[element.tag].pop()
        if element.tag in BLOCKS:
            self.places[""].pop()
            self.pieces.append(None)
        element.end = len(self.pieces)
        above = element.parent
        above.plain += element.plain
        above.holds_lines |= element.holds_lines
        if not element.dropped:
            for part in ("chars", "tags", "link_chars", "link_tags"):
                setattr(above, part, getattr(above, part) + getattr(element, part))
            above.holds_blocks |= element.tag in BLOCKS or element.holds_blocks
            above.holds_headline |= element.holds_headline
            self.closed.append(element)

    def _close_last(self, tags: set[str], borders: set[str]) -> None:
        """Close the innermost open element of ``tags`` and all within it, unless one of ``borders`` is open inside it."""
        found = max((self.places[tag][-1] for tag in tags if self.places[tag]), default=0)
        if found and found >= max((self.places[tag][-1] for tag in borders if self.places[tag]), default=0):
            while len(self.stack) > found:
                self._close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.pieces.append(None if tag == "hr" else " ")
            return
        if tag in ENDED_BY:
            self._close_last(*ENDED_BY[tag])
        if tag in BLOCKS:
            self._close_last({"p"}, {""})
            self.pieces.append(None)
        above, attributes = self.stack[-1], dict(attrs)
        names = _furniture_names(tag, attributes) if attrs else ""
        hidden = tag != "article" and "hidden" in attributes
        dropped = (tag in DROPPED or bool(names) or hidden or tag != "article" and attributes.get("role") in DROPPED_ROLES
                   or tag == "header" and not self.places["article"] and not self.places["main"])
        self.opened += 1
        element = _Element(tag, above, above.dropped or dropped and self.opened not in self.kept, len(self.pieces))
        element.number, element.furniture = self.opened, dropped
        element.unreadable = above.unreadable or tag in UNREADABLE or hidden
        element.in_comments = above.in_comments or bool(COMMENTS.search(names))
        if not element.unreadable and not element.in_comments:
            if names or tag == "form":
                self.furniture.append(element)
            if tag in ("article", "main"):
                self.articles.append(element)
        for key in (tag, "") if tag in BLOCKS else (tag,):
            self.places[key].append(len(self.stack))
        self.stack.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._close_last({tag}, set() if tag in BLOCKS else {""})

    def handle_data(self, data: str) -> None:
        within = self.stack[-1]
        if not within.unreadable and not within.linked:
            within.plain += len(data.strip())
        if not within.dropped:
            self.pieces.append(data)
            n = len(data) - data.count(" ") if data.isspace() else len(data)
            within.chars += n
            within.link_chars += n * within.linked

    def finish(self) -> None:
        self.close()
        while len(self.stack) > 1:
            self._close()
        self.root.end = len(self.pieces)

    def wrappers(self) -> frozenset[int]:
        """Numbers of the dropped elements that hold the page's article or most of its text.

        Some sites wrap whole pages in a form; one without lines of text is a form to fill in.
        Teasers are articles too, so only those of at least half the longest one's text count.
        """
        longest = max((x.plain for x in self.articles), default=0)
        found = {x.number for x in self.furniture if 2 * x.plain > self.root.plain and (x.tag != "form" or x.holds_lines)}
        for x in self.articles:
            while 2 * x.plain > longest and x.parent is not None:
                x = x.parent
                if x.furniture:
                    found.add(x.number)
        return frozenset(found)


def _density(x: _Element, link_share: float) -> float:
    """Composite text density: characters per tag, lowered as links make up more of the text and tags."""
    if not x.chars:
        return 0.0
    plain = max(1, x.chars - x.link_chars)
    base = log(x.chars / plain * x.link_chars + link_share * x.chars + e)
    return x.chars / x.tags * log(max(1.0, x.chars / max(1, x.link_chars) * x.tags / max(1, x.link_tags))) / log(base + e)


def _is_article_line(x: _Element) -> bool:
    """Whether an element beside the densest one reads as part of the same article: short, and mostly not links."""
    return 2 * x.link_chars < x.chars and (not x.holds_blocks or x.tag in GROUPS)


def main_text(html: str) -> str:
    """The article's text: one line per block, white space collapsed; empty if the page has none."""
    page = _Page()
    page.feed(html)
    page.finish()
    if kept := page.wrappers():
        page = _Page(kept)
        page.feed(html)
        page.finish()
    root = page.root
    link_share = root.link_chars / max(1, root.chars)
    for x in page.closed:  # children close before their parents
        x.density = _density(x, link_share)
        x.parent.density_sum += x.density
    best = max((x for x in [*page.closed, root] if x.holds_blocks), key=lambda x: x.density_sum, default=root)
    way = [best]
    while way[-1].parent is not None and way[-1].tag != "body":
        way.append(way[-1].parent)
    threshold = min((x.density for x in way if x.tag not in ("", "html")), default=0.0)
    top = next((x for x in way if x.tag in ("article", "main")), best)  # an article stays whole
    beside = defaultdict(list)
    for x in page.closed:
        beside[id(x.parent)].append(x)
    chosen, complete = [top], top.tag in ("article", "main") or top.holds_headline
    for below, x in zip(way[way.index(top):], way[way.index(top) + 1:]):
        added = [y for y in beside[id(x)] if y is not below and (y.density >= threshold or not complete and _is_article_line(y))]
        chosen += added
        complete |= any(y.holds_headline for y in added)
    lines = []
    for x in sorted(chosen, key=lambda x: x.start):
        block: list[str] = []
        for piece in [*page.pieces[x.start:x.end], None]:
            if piece is not None:
                block.append(piece)
            elif line := " ".join("".join(block).split()):
                lines.append(line)
                block = []
            else:
                block = []
    return "\n".join(lines)


@F.pandas_udf(T.StringType())
def _main_text(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def extract_text(pages: DataFrame) -> DataFrame:
    """One row per page: its main text and the number of characters in it.

    Reads ``page_id``, ``url`` and ``html``; a null or empty page gives an
    empty text. Menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, styles and reader comments are left out; character references are
    decoded. Returns page_id, url, text, n_chars.
    """
    return pages.select("page_id", "url", _main_text(F.coalesce("html", F.lit(""))).alias("text")) \
                .withColumn("n_chars", F.length("text").cast("long"))
