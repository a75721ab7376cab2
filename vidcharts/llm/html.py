"""Extract the main text of web pages by comparing each page with its nearest neighbour.

Pages of one host whose URL paths lie next to each other share their frame: menus,
notices, footers.  Each page's blocks of text are aligned with the neighbour's by
longest common subsequence, and shared blocks are dropped.  A page's own markup has
the last word where it speaks: what it marks as navigation, an advert, a form or
comments goes even if no neighbour has it, and what it marks as the article stays
even if a neighbour carries the same article.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidcharts.llm.columns import add_text_columns, others
from vidcharts.operators.numbering import asc, number_rows

#: Elements whose content is no text of the page.
_HIDDEN = {"script", "style", "noscript", "template", "svg", "math", "head", "iframe", "object", "textarea", "select", "canvas"}
_RAW = {"script", "style", "textarea", "title"}
#: Elements that hold the page's frame.
_FRAME = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button"}
_ARTICLE = {"article", "main"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements within a line of text; any other tag starts a new block.
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br".split())
#: Names in class, id or role that tell of the frame.  A whole name must match: a page "with-sidebar" isn't one.
_BEFORE = "site|page|main|global|top|bottom|left|right|primary|secondary|header|footer|side-?bar|user|post|article|entry|social|cookie|js"
_AFTER = "list|box|bar|wrap|wrapper|area|container|inner|content|section|block|slot|unit|banner|links?|menu|items?|form|text|widget|thread|buttons?|icons?|nav|top|bottom|left|right"
_LAYOUT = r"banner|nav\w*|menus?|breadcrumbs?|header|footer|side-?bar|widget|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe|share|social|pagination|pager|login|search|skip|complementary|contentinfo"
#: The same for parts that hold articles of their own, such as comments and teasers.
_FOREIGN = r"ads?|advert\w*|sponsor\w*|promo\w*|comments?|replies|respond|disqus|related|recommended"


def _names(core: str) -> re.Pattern:
    return re.compile(rf"(?:^|\s)(?:(?:{_BEFORE})[_-])*(?:{core})\d*(?:[_-](?:{_AFTER}|\d+))*(?:$|\s)", re.I)


_LAYOUT_NAMES, _FOREIGN_NAMES = _names(_LAYOUT), _names(_FOREIGN)
_ARTICLE_NAMES = re.compile(r"(?:^|[\s_-])(?:article(?:-?body)?|post-?(?:content|body)|entry-?content|main(?:-?content)?)(?:$|\s)", re.I)
_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>")
_PLAIN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*)>")
_MARKUP = re.compile(r"<[!?/a-zA-Z]")
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_GONE = re.compile(r"\s(?:hidden(?=[\s/=]|$)|aria-hidden\s*=\s*[\"']?true)|display\s*:\s*none", re.I)

#: What the markup says of a text; an article may lie inside an element that only its name marks as layout.
OPEN, ARTICLE, LAYOUT, FRAME = 0, 1, 2, 3


def _role(name: str, attributes: str, outer: int) -> int:
    """Whether the markup marks an element's text as article or frame; the frame of a page covers all inside it."""
    if outer == FRAME or name in _HIDDEN:
        return FRAME
    if name == "header" and outer == ARTICLE:  # an article's own heading
        return ARTICLE
    if name in _FRAME:
        return FRAME
    named = ""
    if attributes and name not in ("html", "body"):
        if _GONE.search(attributes):
            return FRAME
        named = " ".join(next((v for v in found.groups() if v is not None), "") for found in _NAMED.finditer(attributes))
    if _FOREIGN_NAMES.search(named):
        return FRAME
    if name in _ARTICLE or _ARTICLE_NAMES.search(named):
        return ARTICLE
    return LAYOUT if _LAYOUT_NAMES.search(named) else outer


def _markup(page: str) -> Iterator[tuple[int, int, re.Match | None]]:
    """Start and end of each piece of markup, and the match of a tag.

    The time is in proportion to the page's length, however broken it is: after
    a tag whose quotes don't close, quotes no longer hide a ``>``, and once
    none is left, the rest is text.
    """
    at, tag, last = 0, _TAG, page.rfind(">")
    while found := _MARKUP.search(page, at):
        start = found.start()
        if page.startswith("<!--", start):
            end = page.find("-->", start)
            at = len(page) if end < 0 else end + 3
            yield start, at, None
        elif start > last:
            at = page.find("<!--", start)
            if at < 0:
                return
        elif found[0] in ("<!", "<?"):
            cdata = page.find("]]>", start) if page.startswith("<![CDATA[", start) else -1
            at = page.find(">", start) + 1 if cdata < 0 else cdata + 3
            yield start, at, None
        else:
            match = tag.match(page, start)
            if not match and tag is _TAG and page[start + 1] != "/":
                tag = _PLAIN_TAG
                match = tag.match(page, start)
            at = match.end() if match else start + 2
            if match:
                raw = match[2].lower() if match[2].lower() in _RAW and not match[1] else None
                yield start, at, match
                if raw:  # text up to the closing tag, whatever it looks like
                    close = re.compile(rf"</{raw}\s*>", re.I).search(page, at)
                    at = close.start() if close else len(page)


def text_blocks(page: str) -> list[tuple[str, int]]:
    """The page's blocks of text outside its frame, references decoded and white space joined, with their role."""
    blocks: list[tuple[str, int]] = []
    parts: list[str] = []
    stack: list[tuple[str, int]] = []
    open_: Counter[str] = Counter()
    role = OPEN

    def close_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((text, role))
        parts.clear()

    def close(depth: int) -> int:
        outer = stack[depth][1]
        open_.subtract(name for name, _ in stack[depth:])
        del stack[depth:]
        return outer

    at = 0
    for start, end, tag in _markup(page):
        if role < LAYOUT:
            parts.append(page[at:start])
        at = end
        if not tag:
            if page.startswith("<![CDATA[", start) and role < LAYOUT:
                parts.append(html.escape(page[start + 9 : end - 3]))
            continue
        closing, name, attributes = tag.groups()
        name = name.lower()
        if name == "br":
            parts.append("\n")
        if name not in _INLINE:
            close_block()
        new = role
        if closing:
            if open_[name]:
                depth = len(stack) - 1
                while stack[depth][0] != name:
                    depth -= 1
                new = close(depth)
        elif name not in _VOID and (name in _RAW or not attributes.endswith("/")):
            if name in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and stack and stack[-1][0] == name:
                role = close(len(stack) - 1)  # its end tag was left out
            new = _role(name, attributes, role)
            stack.append((name, role))
            open_[name] += 1
        if new != role:
            close_block()
        role = new
    if role < LAYOUT:
        parts.append(page[at:])
    close_block()
    return blocks


def shared_blocks(own: list[int], other: list[int]) -> set[int]:
    """The places in `own` of a longest common subsequence.

    A row of the usual table is one whole number: bit j is 0 where block j of
    `other` makes the subsequence longer.  Only some rows are kept; those between
    them are computed again on the way back.
    """
    known = set(own) & set(other)
    mine, theirs = [i for i, v in enumerate(own) if v in known], [v for v in other if v in known]
    places: dict[int, int] = defaultdict(int)
    for j, value in enumerate(theirs):
        places[value] |= 1 << j
    full, step = (1 << len(theirs)) - 1, math.isqrt(len(mine)) + 1

    def rows(first: int, row: int) -> Iterator[int]:
        for i in mine[first : first + step]:
            hit = row & places[own[i]]
            row = ((row + hit) | (row - hit)) & full
            yield row

    kept = [full]
    for first in range(0, len(mine), step):
        *_, last = rows(first, kept[-1])
        kept.append(last)
    found, j = set(), len(theirs)
    for first in reversed(range(0, len(mine), step)):
        held = [kept[first // step], *rows(first, kept[first // step])]
        for k in range(len(held) - 1, 0, -1):
            while j and held[k] >> (j - 1) & 1:
                j -= 1
            if j and held[k - 1] >> (j - 1) & 1:
                found.add(mine[first + k - 1])
                j -= 1
    return found


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def _host_and_path(url: Column) -> tuple[Column, Column]:
    rest = F.regexp_replace(F.coalesce(url.cast("string"), F.lit("")), r"^(?i:[a-z][a-z0-9+.-]*:)?//", "")
    return F.lower(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def frame_blocks(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """The places of each page's unmarked blocks that it shares with its nearest neighbour, where there are any.

    The neighbour is the page before it in the order of host, path and key, or
    the one after it for a host's first page; a host's only page has none.
    """

    def hashes(own: list[str]):
        found = [[t for t, role in text_blocks(p) if role == OPEN] for p in own]
        return [pa.array([[_digest(t) for t in x] for x in found], pa.list_(pa.int64()))]

    host, path = _host_and_path(F.col(f"`{url}`"))
    listed = pages.select(F.col(f"`{key}`").alias("id"), host.alias("host"), path.alias("path"), F.col(f"`{page}`").alias("page")).where("id is not null")
    listed = add_text_columns(listed, "page", "blocks array<bigint>", hashes, keep=["id", "host", "path"])
    placed = number_rows(listed, [asc(c) for c in ("host", "path", "id", "blocks")], "place").drop("path")
    near = [placed.select((F.col("place") + step).alias("place"), F.col("host").alias("host_of"), F.col("blocks").alias("near")) for step in (1, -1)]
    both = placed
    for name, other in zip(("above", "below"), near):
        other = other.select("place", F.col("host_of").alias(f"host_{name}"), F.col("near").alias(name))
        both = both.join(other, "place", "left")
    chosen = F.when(F.col("host") == F.col("host_above"), F.col("above")).when(F.col("host") == F.col("host_below"), F.col("below"))
    pairs = both.select("id", "blocks", chosen.alias("near")).where(F.arrays_overlap("blocks", "near"))

    def align(batches):
        for batch in batches:
            own, near = batch.column("blocks").to_pylist(), batch.column("near").to_pylist()
            drop = pa.array([sorted(shared_blocks(a, b)) for a, b in zip(own, near)], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), drop], ["id", "shared"])

    shared = pairs.mapInArrow(align, f"id {listed.schema['id'].dataType.simpleString()}, shared array<int>")
    return shared.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("shared"))).alias("shared"))


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """Replace each page's markup by its main text: ``text``, blocks joined by an empty line.

    A page that is NULL or has no main text gets an empty one.  Pages without a
    key or host neighbour keep all that their markup doesn't mark as frame.
    Rows that repeat a key share the blocks to drop.
    """

    def blocks(own: list[str]):
        found = [text_blocks(p) for p in own]
        return pa.array([[t for t, _ in x] for x in found], pa.list_(pa.string())), pa.array([[i for i, (_, r) in enumerate(x) if r == OPEN] for x in found], pa.list_(pa.int32()))

    drop = frame_blocks(pages, key, url, page).select(F.col("id").alias("__id"), "shared")
    kept = [c for c in others(pages, ["text"]) if c != page]
    read = add_text_columns(pages, page, "__blocks array<string>, __open array<int>", blocks, keep=kept)
    joined = read.join(drop, read[f"`{key}`"] == drop["__id"], "left")
    gone = F.transform(F.coalesce("shared", F.array().cast("array<int>")), lambda k: F.get("__open", k))
    text = F.array_join(F.filter("__blocks", lambda _, i: ~F.array_contains(gone, i)), "\n\n")
    return joined.select(*(F.col(f"`{c}`") for c in kept), text.alias("text"))
