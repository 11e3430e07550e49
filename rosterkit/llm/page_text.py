"""Extract the main text of web pages, without what a site repeats on its pages.

Pages are parsed once into blocks of text. Parts that their element or its class
names as menus, adverts and the like are left out at once. For other containers
a hash of the element's whole subtree is kept; Spark counts each hash over the
pages of its host, and subtrees that a good part of them share are a template
of the site and go too.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.llm.batches import in_small_batches
from rosterkit.llm.url_filter import url_parts
from rosterkit.session import materialize

#: A subtree on so many different pages of one host, and on such a share of them,
#: belongs to the site's template.
TEMPLATE_PAGES = 10
TEMPLATE_SHARE = 0.2

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)(?:>|\Z)""", re.S)
_NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements whose content is no markup.
RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br",
}
#: What holds text itself: its names say what the text is about, not that it is none.
TEXT = INLINE | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre"}
#: Text flow and single items: never judged by how often they recur.
FLOW = INLINE | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "html", "body", "article", "main", "figure", "figcaption"} | {
    "li", "tr", "td", "th", "dt", "dd",
}
UNWANTED = {
    "head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "noscript", "template", "svg", "canvas", "object", "audio",
    "video", *RAW,
}
#: Words in class, id or role that mark a part as no article text.
UNWANTED_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "promotion", "banner", "menu", "nav",
    "navbar", "navigation", "breadcrumb", "breadcrumbs", "sidebar", "footer", "masthead", "cookie", "cookies", "consent", "gdpr", "notice",
    "notification", "popup", "modal", "newsletter", "subscribe", "signup", "login", "search", "comment", "comments", "disqus", "replies",
    "social", "share", "sharing", "related", "recommended", "widget", "toolbar", "pager", "pagination", "complementary", "contentinfo",
}


def _unwanted(tag: str, attributes: str, in_main: bool) -> bool:
    if tag in UNWANTED or tag == "header" and not in_main:
        return True
    if not attributes or tag in TEXT or tag in ("html", "body", "article", "main") and "comment" not in attributes:
        return False
    names = {w for m in _NAMED.finditer(attributes) for w in re.findall(r"[a-z]+", (m[1] or m[2] or m[3] or "").lower())}
    return bool(names & UNWANTED_NAMES) or "header" in names and not in_main


def page_blocks(page: str) -> list[tuple[str, list[int]]]:
    """Blocks of text in page order, each with the hashes of the containers
    around it. If the page marks an article or main part, only its blocks."""
    blocks: list[tuple[str, bool, list]] = []
    # An open element: name, unwanted, in the main part, its digest if it is a container.
    stack: list[tuple[str, bool, bool, list | None]] = [("", False, False, None)]
    words: list[str] = []

    def end_block() -> None:
        text = " ".join("".join(words).split())
        words.clear()
        if text:
            blocks.append((text, stack[-1][2], [s[3] for s in stack if s[3]]))
            for s in stack:
                if s[3]:
                    s[3][0].update(text + "\n")

    def close(depth: int) -> None:
        end_block()
        while len(stack) > depth:
            name, _, _, digest = stack.pop()
            if digest:
                digest.append(digest[0].intdigest() >> 1)
                for s in stack:
                    if s[3]:
                        s[3][0].update(f"<{name}>")

    at = 0
    while at < len(page):
        tag = _TAG.search(page, at)
        text = page[at : tag.start() if tag else len(page)]
        if text and not stack[-1][1]:
            words.append(html.unescape(text) if "&" in text else text)
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name == "br" or name == "hr":
            words.append(" ")
        if tag[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if depth and name in INLINE:
                if depth == len(stack) - 1:
                    stack.pop()
            elif depth:
                close(depth)
            continue
        if name in EMPTY:
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name not in INLINE:
            # A new block ends an open paragraph, and an item the item before it.
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] not in INLINE), 0)
            if depth and (stack[depth][0] == "p" or stack[depth][0] == name in ("li", "tr", "td", "th", "dt", "dd", "option")):
                close(depth)
            end_block()
        _, unwanted, in_main, _ = stack[-1]
        unwanted = unwanted or _unwanted(name, tag[3], in_main)
        container = None if unwanted or in_main or name in FLOW else [xxhash.xxh64(name)]
        if name in INLINE and not unwanted:
            continue
        stack.append((name, unwanted, in_main or name in ("article", "main"), container))
    close(1)
    main = any(inside for _, inside, _ in blocks)
    return [(text, [d[1] for d in digests]) for text, inside, digests in blocks if inside or not main]


_SCHEMA = "page_id long, url string, digest long, blocks array<struct<text:string, inside:array<long>>>"


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("text", pa.string()), ("inside", pa.list_(pa.int64()))]))
    for batch in in_small_batches(batches):
        parsed = [page_blocks(page or "") for page in batch.column(2).to_pylist()]
        digests = [xxhash.xxh64("\n".join(t for t, _ in blocks)).intdigest() >> 1 for blocks in parsed]
        blocks = [[{"text": t, "inside": inside} for t, inside in blocks] for blocks in parsed]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(digests, pa.int64()), pa.array(blocks, kind)], ["page_id", "url", "digest", "blocks"]
        )


def main_text(pages: DataFrame, template_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """The article of each page as plain text, one line for each block.

    Takes ``page_id`` (unique), ``url`` and ``html``; other columns are ignored.
    Character references are decoded and white space inside a block becomes one
    space. A subtree counts as a template if ``template_pages`` pages of its host
    with different texts have it, and at least ``TEMPLATE_SHARE`` of all those, so
    copies of a page don't make its article one. Paragraphs, headings, single
    list items, rows and cells, and what a page marks as its article are never
    judged by recurrence. A NULL, empty or textless page gives empty text. Returns ``page_id, url, text``.
    """
    host, _ = url_parts(F.col("url"))
    parsed = materialize(pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(_parse, _SCHEMA))
    inside = F.array_distinct(F.flatten(F.transform("blocks", lambda b: b["inside"])))
    held = parsed.select("page_id", "digest", host.alias("host"), F.explode(inside).alias("subtree"))
    shared = held.select("host", "subtree", "digest").distinct().groupBy("host", "subtree").agg(F.count("*").alias("pages"))
    sites = parsed.select(host.alias("host"), "digest").distinct().groupBy("host").agg(F.count("*").alias("all_pages"))
    common = shared.where(F.col("pages") >= template_pages).join(sites, "host").where(F.col("pages") >= TEMPLATE_SHARE * F.col("all_pages"))
    templates = held.join(common.select("host", "subtree"), ["host", "subtree"])
    # Written first, so that Spark knows its size and needn't shuffle all texts to join a short list.
    gone = materialize(templates.groupBy("page_id").agg(F.collect_set("subtree").alias("gone")))
    kept = F.filter("blocks", lambda b: F.col("gone").isNull() | ~F.arrays_overlap(b["inside"], "gone"))
    return parsed.join(gone, "page_id", "left").select("page_id", "url", F.array_join(F.transform(kept, lambda b: b["text"]), "\n").alias("text"))
