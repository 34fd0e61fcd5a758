"""Main text of web pages as the best-scoring contiguous region.

A page is read as a row of words and tags. Words score positive and tags
negative; words in parts that are never content (menus, footers, forms, adverts,
reader comments and the like) score negative too, but inside an article they count
nothing, since they are left out anyway. The contiguous region with the highest sum
is found in one linear scan. It is widened to the edges of the article that it
touches, or else of the container around it, and is the content.

Names such as ``sidebar`` or ``share`` also stand on wrappers of whole pages. No
element that contains the page's longest ``article`` (or ``main``, on pages without)
is left out for its name or kind. Inside an article a name counts only as a whole: a
``notice-period`` is no notice. What is named like a set of links there, such as a
``menu``, is left out only if most of its text is links, and the footer of a quotation
stays with it.

What a tag costs is learned from labelled pages, those whose ``article`` element
marks the content: tags that mostly stand outside of it cost more than others. Tags in excluded parts teach nothing. ``LABELLED_PAGES`` are expected to be used, picked by a hash of the ID.

Each block of text is trimmed, white space in it becomes one space, character
references are decoded, and blocks are joined by two line feeds. Null or empty
pages, and pages without words outside of excluded parts, give an empty text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELLED_PAGES = 2000
WORD_SCORE = 1.0
EXCLUDED_SCORE = -1.0
# Every tag costs a little, and up to this much more if it never occurs in content.
TAG_COST, OUTSIDE_COST = 0.01, 1.0

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|title|textarea|svg|iframe)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z!?][^>]*+>",
    re.I | re.S,
)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
# Names that tell what an element has beside its text, not what it is.
DESCRIBING = re.compile(r"(?<![^\s])(?:has|with|no)[-_]\S+", re.I)
# Elements inside a block of text; all others begin a new block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that hold several blocks of one text.
CONTAINERS = set("article div main section td".split())
# Elements, and words in class, id or role, of parts that are not the article.
EXCLUDED_TAGS = set("aside button datalist dialog fieldset footer form head header menu nav object select".split())
EXCLUDED_NAMES = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog disqus footer header masthead menu modal nav navbar navigation newsletter notice "
    "popup promo related replies search share sharing sidebar social sponsor sponsored subscribe toolbar".split()
)


# Of these, names that text may have too; such parts are links for the most part.
LINK_NAMES = set("breadcrumb breadcrumbs menu nav navbar navigation related search share sharing social toolbar".split())


def _names(attributes: str, in_article: bool = False) -> set[str]:
    """Names in class, id or role of a part that is not the article."""
    names = " ".join("".join(m) for m in NAMED.findall(attributes)) if attributes else ""
    if not names:
        return set()
    if in_article:
        return EXCLUDED_NAMES.intersection(names.lower().split()) - {"header"}
    names = re.sub(r"(?<=[a-z])(?=[A-Z])", " ", DESCRIBING.sub(" ", names)).lower()
    return EXCLUDED_NAMES.intersection(re.findall(r"[a-z]+", names))


def _excluded(tag: str, names: set[str], parent: Element) -> bool:
    if tag in ("html", "body", "article", "main"):
        return False
    if tag in EXCLUDED_TAGS and not (tag == "header" and parent.article):  # there it holds the headline
        return not (tag == "footer" and parent.tag in ("blockquote", "figure"))
    return bool(names)


@dataclass(slots=True)
class Element:
    """An element of a page, with its range of items."""

    tag: str
    parent: Element | None = None
    article: Element | None = None  # the outermost one around it, or itself
    unwanted: bool = False  # by its own kind or name
    excluded: bool = False  # unwanted, or inside of such an element
    foreign: bool = False  # an article that is a comment, a teaser or the like by its name
    if_links: bool = False  # unwanted only if most of its text is links
    start: int = 0
    end: int = 0


def read_page(html: str) -> list[tuple[str, str, Element]]:
    """Tags and texts in page order: ``(tag, text, element)``; one of the first two is empty."""
    items, open_, elements, at = [], [Element("")], [], 0
    for token in TOKEN.finditer(html):
        if token.start() > at:
            items.append(("", html[at : token.start()], open_[-1]))
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        element = open_[-1]
        if token["close"]:
            depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i].tag == tag), None)
            if depth is not None:
                element = open_[depth]
                for closed in open_[depth:]:
                    closed.end = len(items) + 1
                del open_[depth:]
        elif tag not in VOID and not token["attributes"].endswith("/"):
            if tag in ("p", "li") and element.tag == tag:
                open_.pop().end = len(items)
            parent = open_[-1]
            element = Element(tag, parent, parent.article, start=len(items))
            names = _names(token["attributes"], parent.article is not None)
            element.unwanted = _excluded(tag, names, parent)
            element.if_links = bool(parent.article and names and names <= LINK_NAMES and tag not in EXCLUDED_TAGS)
            element.excluded = parent.excluded or element.unwanted
            if tag == "article" and not parent.article:
                element.article = element
            if tag in ("article", "main"):
                element.foreign = bool(_names(token["attributes"], True))
            open_.append(element)
            elements.append(element)
        items.append((tag, "", element))
    if at < len(html):
        items.append(("", html[at:], open_[-1]))
    for element in open_:
        element.end = len(items)
    _free_texts(items, elements)
    _free_article(items, elements)
    return items


def _free_texts(items: list[tuple[str, str, Element]], elements: list[Element]) -> None:
    """Keep parts of an article that are named like a set of links but are mostly text."""
    freed = False
    for element in (e for e in elements if e.if_links):
        links = size = 0
        for _, text, around in items[element.start : element.end]:
            size += len(text.strip())
            while around is not element and around.tag != "a" and around.parent:
                around = around.parent
            links += len(text.strip()) * (around.tag == "a")
        element.unwanted = 2 * links >= size
        freed |= not element.unwanted
    for element in elements if freed else ():
        element.excluded = element.unwanted or element.parent.excluded


def _free_article(items: list[tuple[str, str, Element]], elements: list[Element]) -> None:
    """End the exclusion that the page's article, or else its main part, inherits from its wrappers."""
    found = [e for e in elements if e.article is e] or [e for e in elements if e.tag == "main"]
    if not any(e.excluded for e in found):
        return
    size = [0, *accumulate(len(text.strip()) for _, text, _ in items)]
    element = max(found, key=lambda e: (not e.foreign, size[e.end] - size[e.start]))
    while element:
        element.unwanted = False
        element = element.parent
    for element in elements:
        element.excluded = element.unwanted or element.parent.excluded


def best_region(scores: list[float]) -> tuple[int, int]:
    """The contiguous range with the highest positive sum; the first and longest of equals."""
    best, region, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total < 0:
            total, start = 0.0, i
        total += score
        if total > best or total == best and start == region[0] and best > 0:
            best, region = total, (start, i + 1)
    return region


def widen(items: list[tuple[str, str, Element]], start: int, end: int) -> tuple[int, int]:
    """The region with the whole of the articles at its edges, or of the container around it."""
    kept = [e for _, text, e in items[start:end] if not e.excluded and text.strip()]
    if not kept:
        return start, end
    whole = [e.article for e in (kept[0], kept[-1]) if e.article]
    if not whole:
        around, element = set(), kept[-1]
        while element:
            around.add(id(element))
            element = element.parent
        element = kept[0]
        while element and (id(element) not in around or element.tag not in CONTAINERS):
            element = element.parent
        whole = [element] if element else []
    return min([start, *(e.start for e in whole)]), max([end, *(e.end for e in whole)])


def extract(html: str, tag_costs: dict[str, float]) -> str:
    """The main text of one page."""
    items = read_page(html)
    scores = [
        0.0 if e.excluded and e.article
        else -tag_costs.get(tag, TAG_COST + OUTSIDE_COST / 2) if tag
        else len(text.split()) * (EXCLUDED_SCORE if e.excluded else WORD_SCORE)
        for tag, text, e in items
    ]
    start, end = widen(items, *best_region(scores))
    blocks = [[]]
    for tag, text, element in items[start:end]:
        if tag and tag not in INLINE:
            blocks.append([])
        elif tag == "br":
            blocks[-1].append(" ")
        elif text and not element.excluded:
            blocks[-1].append(text)
    lines = (" ".join(unescape("".join(b)).split()) for b in blocks)
    return "\n\n".join(line for line in lines if line)


def learn_tag_costs(pages: DataFrame, labelled_pages: int = LABELLED_PAGES) -> dict[str, float]:
    """What each tag costs, from a bounded number of pages with an ``article`` element."""

    def count(batches):
        for batch in batches:
            rows = {}
            for html in batch.column("html").to_pylist():
                for tag, _, element in read_page(html):
                    if tag and tag != "article" and not element.excluded:
                        rows.setdefault(tag, [0, 0])[element.article is not None] += 1
            columns = [list(rows), [n[0] for n in rows.values()], [n[1] for n in rows.values()]]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()))], names=["tag", "outside", "inside"])

    labelled = pages.where(F.lower("html").contains("<article"))
    rate = labelled_pages / max(1, labelled.count())
    draw = F.pmod(F.xxhash64("page_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    counts = labelled.where(draw < rate).select("html").mapInArrow(count, "tag string, outside long, inside long")
    # A page has few kinds of tags; the rarest ones are left to the default cost.
    totals = counts.groupBy("tag").agg(F.sum("outside").alias("o"), F.sum("inside").alias("i")).orderBy(F.desc(F.col("o") + F.col("i")), "tag").limit(1000)
    return {"article": TAG_COST} | {
        r["tag"]: TAG_COST + OUTSIDE_COST * max(0, r["o"] - r["i"]) / (r["o"] + r["i"]) for r in totals.collect()
    }


def main_text(pages: DataFrame) -> DataFrame:
    """Each row of ``pages`` as struct ``page``, with its main ``text``."""
    costs = learn_tag_costs(pages)

    @F.arrow_udf("string")
    def text(html: pa.Array) -> pa.Array:
        return pa.array([extract(h.as_py() or "", costs) for h in html], pa.string())

    return pages.select(F.struct("*").alias("page"), text(F.col("html")).alias("text"))
