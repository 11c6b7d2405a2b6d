"""Extract the main text of web pages by deducing the template of each host.

Pages of one host come from one template.  Its tokens are elements in their place on the
page, and the whole text an element holds.  Tokens that occur on the same pages of the host
have the same occurrence vector and form an equivalence class.  Classes that hold an element
on several pages are valid, and as elements stand inside each other, so do their classes:
that is the template.  Where the class of an element also has its text, the template fills
the element itself, as it does a menu or a footer; the others are slots, which pages fill.

A slot's role follows from the elements around it: menus, headers, footers, sidebars,
notices, adverts, forms, scripts, styles and reader comments are dropped, and the rest is
the page's text.  Single headings and paragraphs that the template repeats between a slot's
own text belong to that text, and so does everything in an article.  Text that only copies
of one article share is no template: it has to stand beside different articles.

Occurrence vectors are compared as sums of hashes over pages, so a host may have any number
of pages and none of them meet in one task.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamcast.llm.reputation import url_host
from jamcast.llm.words import map_texts

# Parts into which the pages of a host are dealt when they meet its template.
HOST_PARTS = 16

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements whose text the template may fill as a whole.  Headings, paragraphs and items are part of the text around them.
REGIONS = frozenset("center details div dl fieldset figure menu ol section table ul".split())
# Start tags that end an open paragraph, and the elements that keep end tags inside them from reaching out.
ENDS_PARAGRAPH = REGIONS | frozenset("address article aside blockquote dialog figcaption footer form h1 h2 h3 h4 h5 h6 header hgroup hr main nav p pre search summary".split())
SCOPES = frozenset("button caption object table td template th".split())
TABLE_PARTS = frozenset("table tbody tfoot thead tr td th caption".split())
# Start tags that end an open element of the same kind, unless one of the others stands between them.
ENDS_ITEM = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
}
DROPPED_ELEMENTS = frozenset("head nav header footer aside form script style noscript template iframe object svg button select textarea dialog menu".split())
MAIN_ELEMENTS = frozenset(["article", "main"])
DROPPED_ROLES = frozenset(["navigation", "banner", "contentinfo", "complementary", "search", "form", "alert", "dialog", "menu", "menubar"])
# Words in the class or id of an element that name something other than the article.
DROPPED_WORDS = frozenset((
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo nav navbar navigation menu breadcrumb breadcrumbs "
    "header masthead footer sidebar aside widget related recommended share sharing social newsletter subscribe signup login cookie "
    "cookies consent notice notices alert popup modal overlay comment comments disqus replies form search pagination pager"
).split())
# A name with one of these, such as has-sidebar, tells what an element holds, not what it is.
HOLDING_WORDS = frozenset("has have with without no layout".split())
# Words behind which a name's own word stands: a comment-list is about comments, related-work about work.
FORM_WORDS = frozenset((
    "area bar block body bottom box btn button buttons center col column container content entry group icon icons inner items left line links list "
    "main wrapper outer panel post posts right row section small text title top unit wrap"
).split())
# Elements and names that may stand around a whole page; an article inside them is still the page's.
WRAPPING_ELEMENTS = frozenset(["form", "header", "footer"])
WRAPPING_ROLES = frozenset(["form", "search", "banner", "contentinfo"])
# Comments, sidebars and teasers may be article elements too, but not the page's.
ENCLOSED_WORDS = frozenset("sidebar aside widget related recommended comment comments disqus replies".split())
_NAME_PARTS = re.compile(r"[a-z]+")
_DIGITS = re.compile(r"\d+")

KEPT, WRAPPER, DROPPED = range(3)


def _own_word(name: str) -> str | None:
    """The word that tells what an element is, if its name is a compound."""
    parts = [p for p in _NAME_PARTS.findall(name) if len(p) > 1]
    if not HOLDING_WORDS.isdisjoint(parts):
        return None
    return next((p for p in reversed(parts) if p not in FORM_WORDS), None)


def _drops(tag: str, attributes: dict[str, str | None]) -> int:
    """KEPT, DROPPED, or WRAPPER for an element that is dropped but for an article inside it."""
    role = (attributes.get("role") or "").lower()
    if tag in DROPPED_ELEMENTS - WRAPPING_ELEMENTS or "hidden" in attributes or role in DROPPED_ROLES - WRAPPING_ROLES:
        return DROPPED
    found = WRAPPER if tag in WRAPPING_ELEMENTS or role in WRAPPING_ROLES else KEPT
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
    if tag in ("html", "body", *MAIN_ELEMENTS) or names == " ":
        return found
    for name in re.sub(r"(?<=[a-z])(?=[A-Z])", "-", names).lower().split():
        word = _own_word(name)
        if word in ENCLOSED_WORDS:
            return DROPPED
        if word in DROPPED_WORDS:
            found = WRAPPER
    return found


def token_hash(*parts: object) -> int:
    return xxhash.xxh3_64_intdigest("\0".join(map(str, parts))) - (1 << 63)


class Element:
    """An open element that is not inline, with the inline ones open inside it."""

    __slots__ = "tag", "drops", "main", "place", "region", "inline", "inline_tags", "children"

    def __init__(self, tag: str, drops: int, main: bool, place: int, region: int):
        self.tag, self.drops, self.main, self.region = tag, drops, main, region
        self.place = place  # hash of the names and positions from the page's root to here
        self.inline: list[tuple[str, int]] = []
        self.inline_tags: dict[str, int] = {}
        self.children: dict[str, int] = {}


class Page(HTMLParser):
    """A page as text blocks with the role of their slot, and the regions around them.

    Elements are closed as browsers do it, with a count of the open ones at hand, so time
    grows with the page's length however its tags are mixed up.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[bool, str, int]] = []  # inside a main element, text, region around it
        self.regions: list[list[int]] = []  # place, first block, block behind the last, region around it
        self._open = [Element("", KEPT, False, 0, -1)]
        self._tags: dict[str, int] = defaultdict(int)
        self._scopes: list[dict[str, int]] = [defaultdict(int)]
        self._text: list[str] = []
        self.feed(html)
        self.close()
        self._end_block()
        while len(self._open) > 1:
            self._pop()

    def _state(self) -> int:
        top = self._open[-1]
        return top.inline[-1][1] if top.inline else top.drops

    def _end_block(self) -> None:
        if self._text:
            text = " ".join("".join(self._text).split())
            self._text.clear()
            if text and self._state() == KEPT:
                top = self._open[-1]
                self.blocks.append((top.main, text, top.region))

    def _pop(self) -> None:
        element = self._open.pop()
        self._tags[element.tag] -= 1
        if element.tag in SCOPES:
            self._scopes.pop()
        self._scopes[-1][element.tag] -= 1
        if element.region != self._open[-1].region:
            self.regions[element.region][2] = len(self.blocks)

    def _pop_to(self, tags: set[str] | frozenset[str]) -> None:
        while self._open[-1].tag not in tags:
            self._pop()
        self._pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        if tag in INLINE:
            before = self._state()
            state = max(before, _drops(tag, attributes)) if attrs else before
            if state != before:
                self._end_block()
            elif tag == "br":
                self._text.append(" ")
            if tag not in VOID:
                self._open[-1].inline.append((tag, state))
                count = self._open[-1].inline_tags
                count[tag] = count.get(tag, 0) + 1
            return
        self._end_block()
        if tag in ENDS_PARAGRAPH and self._scopes[-1]["p"]:
            self._pop_to({"p"})
        if tag in ENDS_ITEM:
            same, between = ENDS_ITEM[tag]
            if any(self._tags[t] for t in same):
                found = next((e.tag for e in reversed(self._open) if e.tag in same or e.tag in between), None)
                if found in same:
                    self._pop_to(same)
        if tag in VOID:
            return
        top, dropped = self._open[-1], self._state()
        drops = max(dropped, _drops(tag, attributes) if not (top.main and tag == "header") else KEPT)
        # Teasers inside an article's own boxes are no article of the page.
        if drops == WRAPPER and tag in MAIN_ELEMENTS and not self._tags["article"]:
            drops = KEPT
        place, main, region = 0, top.main or tag in MAIN_ELEMENTS, top.region
        if not main and drops == KEPT:
            # Numbers in names mark single pages, not places of the template.
            names = tag if not attrs or tag in ("html", "body") else _DIGITS.sub("", f"{tag} {attributes.get('class') or ''} {attributes.get('id') or ''}")
            top.children[names] = top.children.get(names, 0) + 1
            place = token_hash(top.place, names, top.children[names])
            if tag in REGIONS:
                self.regions.append([place, len(self.blocks), 0, region])
                region = len(self.regions) - 1
        self._open.append(Element(tag, drops, main, place, region))
        self._tags[tag] += 1
        self._scopes[-1][tag] += 1
        if tag in SCOPES:
            self._scopes.append(defaultdict(int))

    def handle_endtag(self, tag: str) -> None:
        top = self._open[-1]
        if tag in INLINE:
            if top.inline_tags.get(tag):
                before = self._state()
                at = next(i for i in range(len(top.inline) - 1, -1, -1) if top.inline[i][0] == tag)
                after = top.inline[at - 1][1] if at else top.drops
                if after != before:
                    self._end_block()
                for name, _ in top.inline[at:]:
                    top.inline_tags[name] -= 1
                del top.inline[at:]
            return
        self._end_block()
        if self._tags[tag] if tag in TABLE_PARTS else self._scopes[-1][tag]:
            self._pop_to({tag})

    def handle_data(self, data: str) -> None:
        self._text.append(data)

    def region_texts(self) -> list[tuple[int, int, int | None]]:
        """Of every region with text outside main elements: its place, a hash of its text, and the page's longest block if that stands elsewhere."""
        if not self.regions or not self.blocks:
            return []
        longest = max(range(len(self.blocks)), key=lambda i: len(self.blocks[i][1]))
        beside, sums = token_hash(self.blocks[longest][1]), [0]
        # Blocks are numbered inside a region, so equal texts have equal sums wherever they start.
        for i, (_, text, _) in enumerate(self.blocks):
            sums.append((sums[-1] + token_hash(text) * pow(_BASE, i, 1 << 64)) % (1 << 64))
        return [(place, ((sums[end] - sums[first]) * pow(_BASE, -first, 1 << 64)) % (1 << 64) - (1 << 63), None if first <= longest < end else beside)
                for place, first, end, _ in self.regions if end > first]

    def text(self, template: frozenset[int]) -> str:
        """The blocks of the main slots; template holds the places of regions that it fills itself."""
        filled: list[bool] = []
        for place, _, _, around in self.regions:
            filled.append(place in template or around >= 0 and filled[around])
        only_main = any(main for main, *_ in self.blocks)
        return "\n".join(t for main, t, region in self.blocks if main or not only_main and not (region >= 0 and filled[region]))


_BASE = 0x9E3779B97F4A7C15


def deduce_templates(pages: DataFrame) -> DataFrame:
    """Places of the regions that each host's template fills itself: host and template (array of hashes).

    pages: page_id, host, html.  Hosts without such regions have no row.
    """

    def tokens(batch: pa.RecordBatch) -> pa.RecordBatch:
        sums: dict[tuple[str, int, int | None], list] = {}
        for page_id, host, html in zip(*(batch.column(c).to_pylist() for c in ("page_id", "host", "html")), strict=True):
            number = xxhash.xxh3_64_intdigest(f"{page_id}")
            for place, text, beside in Page(html or "").region_texts():
                for token in (None, text):
                    entry = sums.setdefault((host, place, token), [0, 0, 0, beside, beside])
                    entry[0] += 1
                    entry[1] += number >> 33
                    entry[2] += number & 0x7FFFFFFF
                    if beside is not None:
                        entry[3] = beside if entry[3] is None else min(entry[3], beside)
                        entry[4] = beside if entry[4] is None else max(entry[4], beside)
        keys = list(zip(*sums, strict=True)) or [[]] * 3
        values = list(zip(*sums.values(), strict=True)) or [[]] * 5
        return pa.RecordBatch.from_arrays([pa.array(keys[0], pa.string()), *(pa.array(c, pa.int64()) for c in (*keys[1:], *values))],
                                          ["host", "place", "text", "pages", "high", "low", "least", "greatest"])

    found = map_texts(pages.select("page_id", "host", "html"), tokens,
                      "host string, place long, text long, pages long, high long, low long, least long, greatest long", "html")
    vectors = found.groupBy("host", "place", "text").agg(*(F.sum(c).alias(c) for c in ("pages", "high", "low")), F.min("least").alias("least"), F.max("greatest").alias("greatest"))
    # A class has the elements and the texts that occur on the same pages, several at least.
    classes = vectors.filter("pages > 1").groupBy("host", "pages", "high", "low").agg(
        F.collect_list(F.when(F.col("text").isNull(), F.col("place"))).alias("elements"),
        F.collect_list(F.when(F.col("text").isNotNull() & (F.col("least") < F.col("greatest")), F.col("place"))).alias("texts"))
    filled = classes.select("host", F.explode(F.array_intersect("elements", "texts")).alias("place"))
    return filled.groupBy("host").agg(F.collect_list("place").alias("template"))


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every page (page_id, url, html).

    Character references are decoded, white space inside a block is one space, blocks are
    joined by a line feed.  A null or empty html, or one without an article, has an empty
    text.  Pages with a null url count as one host.  A host's pages are dealt to several
    tasks, however many it has.
    """
    part = F.pmod(F.xxhash64("page_id"), F.lit(HOST_PARTS)).cast("int").alias("part")
    known = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"), part)
    templates = deduce_templates(known).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    joined = known.join(templates, ["host", "part"], "left").select("page_id", "url", "html", "template")

    def extract(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [Page(html or "").text(frozenset(template or ())) for html, template in
                 zip(batch.column("html").to_pylist(), batch.column("template").to_pylist(), strict=True)]
        return pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return map_texts(joined, extract, "page_id long, url string, text string", "html")
