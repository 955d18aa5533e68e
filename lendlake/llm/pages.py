"""Main text of web pages, by removing what a site repeats around its articles.

Every element subtree outside the article is hashed and counted per host; one that
recurs on several different pages of its host belongs to the site's template and
is deleted.  What a single page can't show by repetition (its menus, adverts,
forms or comments) is recognised by the elements' names, which never remove the
element that holds the page's article.
"""

from __future__ import annotations

import html as entities
import re
from typing import NamedTuple
from urllib.parse import urlsplit

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.frames import blocks

# Pages with different articles on which a subtree must occur to be a template's.
PAGES = 3
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|iframe|svg|object|title|textarea|select)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?][^>]*>", re.I | re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset "
             "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre "
             "section summary table tbody td tfoot th thead tr ul".split())
ENDS_PARAGRAPH = BLOCKS - {"html", "body"}
FURNITURE_TAGS = set("head nav aside footer button menu dialog".split())
# Whole class names, ids and roles.
FURNITURE_NAMES = set(
    "ad ad-banner ad-container ad-slot ads advert adverts advertisement advertising banner breadcrumb breadcrumbs "
    "comment comment-form comment-list comment-section comments comments-area comments-section complementary "
    "contentinfo cookie cookie-banner cookie-consent cookie-notice cookies consent disqus disqus_thread footer "
    "main-menu main-nav masthead menu nav navbar navigation newsletter newsletter-signup notice notices pagination "
    "popup promo promoted promotion related related-articles related-posts related-stories search search-form share "
    "share-buttons sharing sidebar site-footer site-header site-nav skip skip-link social social-links social-share "
    "sponsor sponsored subscribe subscription toolbar topbar widget widget-area widgets".split())


class Element(NamedTuple):
    tag: str
    parent: int
    start: int
    end: int
    article: bool
    furniture: bool


class Page(NamedTuple):
    """Elements in page order and pieces of text: (block number, element, text)."""

    elements: list[Element]
    pieces: list[tuple[int, int, str]]


def _names(attributes: str) -> set[str]:
    found = NAMES.findall(attributes) if "=" in attributes else []
    return {name for values in found for name in "".join(values).lower().split()}


def _furniture(made: list[list], pieces: list[tuple[int, int, str]]) -> None:
    """Mark page furniture and all inside it.  Certain tags always are; forms and named elements are unless
    they hold the page's article (the ``article`` or ``main`` with most text) or, where the page has
    none, most of its text."""
    size = [0] * len(made)
    for _, k, text in pieces:
        size[k] += len(text.strip())
    for k in range(len(made) - 1, 0, -1):
        if made[k][5] != "always":
            size[made[k][1]] += size[k]
    articles = [k for k, e in enumerate(made) if e[0] in ("article", "main") and size[k]]
    holding, k = set(), max(articles, key=lambda k: (size[k], -k), default=-1)
    while k >= 0:
        holding.add(k)
        k = made[k][1]
    for k, e in enumerate(made):
        kept = k in holding or not articles and 2 * size[k] > size[0]
        e[5] = e[1] >= 0 and made[e[1]][5] or e[5] == "always" or e[5] == "named" and not kept


def parse(html: str) -> Page:
    """Lenient parse: unknown end tags are skipped, open elements end with their parent."""
    made: list[list] = [["", -1, 0, len(html), False, ""]]
    pieces, stack, block, at = [], [0], 0, 0
    for m in TOKEN.finditer(html):
        if m.start() > at:
            pieces.append((block, stack[-1], html[at:m.start()]))
        at, tag = m.end(), (m["tag"] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            block += 1
        if m["end"]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if made[stack[k]][0] == tag), 0)
            if depth:
                for k in stack[depth:]:
                    made[k][3] = at
                del stack[depth:]
        elif tag in EMPTY:
            if tag in ("br", "hr"):
                pieces.append((block, stack[-1], " "))
        else:
            closing = "li" if tag == "li" else "p" if tag in ENDS_PARAGRAPH else ""
            open_tags = [made[k][0] for k in stack[-4:]]
            if closing in open_tags[1 if len(stack) <= 4 else 0:]:
                depth = len(stack) - open_tags[::-1].index(closing) - 1
                if not any(made[k][0] in BLOCKS for k in stack[depth + 1:]):
                    for k in stack[depth:]:
                        made[k][3] = m.start()
                    del stack[depth:]
            parent = made[stack[-1]]
            article = parent[4] or tag in ("article", "main")
            furniture = "always" if tag in FURNITURE_TAGS or tag == "header" and not parent[4] else \
                "named" if tag == "form" or not FURNITURE_NAMES.isdisjoint(_names(m["attributes"])) else ""
            made.append([tag, stack[-1], m.start(), len(html), article, furniture])
            stack.append(len(made) - 1)
    if at < len(html):
        pieces.append((block, stack[-1], html[at:]))
    _furniture(made, pieces)
    return Page([Element(*e) for e in made], pieces)


def subtree(html: str, element: Element) -> int:
    """Signed 64-bit hash of an element's markup and text."""
    digest = xxhash.xxh64_intdigest(html[element.start:element.end].encode("utf-8", "surrogatepass"))
    return digest - (1 << 64) if digest >> 63 else digest


def candidates(page: Page) -> list[int]:
    """Block elements that may be a template's: outside the article and below the body.  Page
    furniture is left out anyway and needs no counting."""
    return [k for k, e in enumerate(page.elements)
            if e.tag in BLOCKS and e.tag not in ("html", "body") and not e.article and not e.furniture]


def surroundings(page: Page) -> dict[int, int]:
    """For every candidate the hash of the page's longest paragraph outside it; page
    furniture doesn't count.  Where it differs, the pages differ."""
    longest = sorted(((len(t), t, page.elements[k].start) for _, k, t in page.pieces
                      if not page.elements[k].furniture and not t.isspace()), reverse=True)
    found = {}
    for k in candidates(page):
        e = page.elements[k]
        text = next((t for _, t, start in longest if not e.start <= start < e.end), "")
        found[k] = xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) >> 1
    return found


def joined_blocks(page: Page, dropped: set[int]) -> str:
    """Text of all elements but the dropped ones; one line per block."""
    gone = [False] * len(page.elements)
    for k, e in enumerate(page.elements):
        gone[k] = k in dropped or e.furniture or e.parent >= 0 and gone[e.parent]
    lines: dict[int, list[str]] = {}
    for block, element, text in page.pieces:
        if not gone[element]:
            lines.setdefault(block, []).append(text)
    made = (" ".join(entities.unescape("".join(parts)).split()) for parts in lines.values())
    return "\n".join(line for line in made if line)


def host_of(url: str | None) -> str:
    try:
        return urlsplit(url or "").netloc.lower()
    except ValueError:
        return ""


def template_subtrees(pages: DataFrame, least: int = PAGES) -> DataFrame:
    """``page`` (hash of address and markup) and ``repeated``: the hashes of its subtrees that
    occur on at least ``least`` pages of the host that differ around them."""
    def hashed(batches):
        for block in blocks(batches, "html"):
            rows = []
            for page, url, html in zip(*(block.column(c).to_pylist() for c in ("page", "url", "html"))):
                parsed = parse(html)
                rows += {(page, host_of(url), subtree(html, parsed.elements[k]), body)
                         for k, body in surroundings(parsed).items()}
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.string(), pa.int64(), pa.int64()))],
                names=["page", "host", "subtree", "body"])

    found = pages.mapInArrow(hashed, "page long, host string, subtree long, body long")
    repeated = (found.select("host", "subtree", "body").distinct().groupBy("host", "subtree")
                .agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= least).select("host", "subtree"))
    return (found.select("page", "host", "subtree").distinct().join(repeated, ["host", "subtree"])
            .groupBy("page").agg(F.collect_list("subtree").alias("repeated")))


def main_texts(pages: DataFrame, least: int = PAGES) -> DataFrame:
    """Per row of ``pages``: ``page_id``, ``url``, ``text`` (one line per block of the article,
    empty if there is none) and ``n_chars``.

    NULL markup counts as empty and a NULL address as a host without a name.
    Repeated rows and NULL ids are kept; other columns are ignored.
    """
    whole = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    whole = whole.withColumn("page", F.xxhash64("url", "html"))
    marked = whole.join(template_subtrees(whole.select("page", "url", "html"), least), "page", "left")

    def extract(batches):
        for block in blocks(batches, "html"):
            texts = []
            for html, repeated in zip(block.column("html").to_pylist(), block.column("repeated").to_pylist()):
                page, known = parse(html), set(repeated or ())
                texts.append(joined_blocks(page, {k for k in candidates(page)
                                                  if known and subtree(html, page.elements[k]) in known}))
            yield pa.RecordBatch.from_arrays(
                [block.column("page_id"), block.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return marked.select("page_id", "url", "html", "repeated").mapInArrow(
        extract, f"page_id {kind}, url string, text string, n_chars long")
