"""Main text of web pages, by a decision tree over flat text blocks.

A page becomes a flat list of text blocks.  Each is described by its word count
and link density, those of its neighbours, and whether the markup around it
names an article or something that stands beside one.  A decision tree, trained
on the small table below, tells main text from the rest.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements that end a text block, elements without page text, and those that stand beside an article.
BLOCKS = set("address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form "
             "h1 h2 h3 h4 h5 h6 head header hr html li main nav ol option p pre section select summary table tbody td "
             "tfoot th thead title tr ul".split())
SILENT = set("script style noscript template textarea iframe svg math object head title button select".split())
RAW = set("script style textarea title noscript iframe".split())
BESIDE = set("nav footer aside form menu dialog header".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Words in class, id or role that name something beside the article.
BESIDE_NAMES = set("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                   "disclaimer footer header menu modal nav navbar navigation newsletter notice popup promo related "
                   "respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())

#: A comment, a declaration or a tag.  A tag ends before the next "<" outside quotes, so no part of a broken page is read for every tag.
_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:\"[^\"]*+\"|'[^']*+'|[^'\"<>])*+)>", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


class Block(NamedTuple):
    text: str
    words: int
    link_density: float
    beside: int
    article: int


#: Words and link density of typical neighbours: none, a menu entry, a short line and a paragraph.
NEIGHBOURS = (0, 0.0), (1, 1.0), (6, 0.0), (80, 0.0)
#: Blocks that read alike whatever stands next to them: words, link density, beside, article; then main text or not.
LABELLED_ALONE = [
    ((1, 1.0, 1, 0), 0), ((9, 0.0, 1, 0), 0), ((60, 0.0, 1, 0), 0), ((120, 0.2, 1, 0), 0), ((30, 0.0, 1, 1), 0),
    ((2, 0.0, 1, 1), 0), ((200, 0.0, 1, 1), 0), ((1, 0.0, 0, 1), 1), ((2, 0.0, 0, 1), 1),
    ((3, 0.0, 0, 1), 1), ((4, 0.0, 0, 1), 1), ((5, 0.0, 0, 1), 1), ((6, 0.0, 0, 1), 1), ((8, 0.0, 0, 1), 1), ((90, 0.0, 0, 1), 1),
    ((300, 0.3, 0, 1), 1), ((14, 1.0, 0, 1), 1), ((40, 0.1, 0, 0), 1), ((140, 0.0, 0, 0), 1), ((25, 0.0, 0, 0), 1),
    ((3, 1.0, 0, 0), 0), ((40, 0.8, 0, 0), 0), ((25, 0.9, 0, 0), 0),
]
#: Short lines outside an article, which belong to what they stand next to: words, link density, neighbours before and after.
LABELLED_SHORT = [
    ((9, 0.0, 1, 1.0, 80, 0.0), 1), ((5, 0.0, 80, 0.0, 75, 0.0), 1), ((3, 0.0, 60, 0.0, 6, 0.0), 1), ((6, 0.0, 6, 0.0, 90, 0.0), 1),
    ((4, 0.0, 1, 1.0, 1, 1.0), 0), ((6, 0.0, 3, 1.0, 0, 0.0), 0), ((5, 0.0, 0, 0.0, 2, 1.0), 0), ((7, 0.0, 2, 1.0, 5, 0.0), 0),
]
#: words, link density, words and link density before and after, beside, article.
LABELLED = [((w, d, *before, *after, beside, article), label) for (w, d, beside, article), label in LABELLED_ALONE
            for before in NEIGHBOURS for after in NEIGHBOURS] + [((*x, 0, 0), label) for x, label in LABELLED_SHORT]


def grow_tree(rows: list[tuple[tuple, int]]):
    """A decision tree as nested (feature, bound, tree up to the bound, tree above), with shares of 1 at its leaves."""
    share = sum(label for _, label in rows) / len(rows)
    if share in (0, 1):
        return share
    best = None
    for feature in range(len(rows[0][0])):
        values = sorted({x[feature] for x, _ in rows})
        for low, high in zip(values, values[1:]):
            bound = (low + high) / 2
            sides = [[r for r in rows if (r[0][feature] > bound) == above] for above in (False, True)]
            mixed = 0.0
            for side in sides:
                ones = sum(label for _, label in side) / len(side)
                mixed += len(side) * ones * (1 - ones)
            if best is None or mixed < best[0] - 1e-12:
                best = mixed, feature, bound, sides
    if best is None:
        return share
    _, feature, bound, sides = best
    return feature, bound, grow_tree(sides[0]), grow_tree(sides[1])


TREE = grow_tree(LABELLED)


def is_main(features: tuple, tree=TREE) -> bool:
    while isinstance(tree, tuple):
        feature, bound, low, high = tree
        tree = high if features[feature] > bound else low
    return tree >= 0.5


def _names_beside(attributes: str, article: bool) -> bool:
    """Whether class, id or role name something beside the article; within one, a header holds its headline."""
    return any(word in BESIDE_NAMES and not (article and word == "header") for m in _NAMES.finditer(attributes)
               for word in re.split(r"[^a-z]+", "".join(filter(None, m.groups())).lower()))


def blocks(page: str) -> list[Block]:
    """The visible text blocks of a page, in page order.

    Names such as ``with-sidebar`` also stand on wrappers around the whole page.
    A wrapper that holds the first article or main element is not beside it;
    later articles in a named wrapper are comments or teasers.
    """
    out: list[tuple[Block, int]] = []
    parts: list[str] = []
    opened: list[tuple[str, bool, bool, bool, int]] = []  # name, silent, beside, article, innermost named wrapper
    names: Counter[str] = Counter()  # of the opened elements
    outermost: set[str] = set()
    around = [0]  # the named wrapper around each named wrapper; 0 is none
    layout = {0}  # named wrappers that hold an article, and so do all around them
    nothing = "", False, False, False, 0
    linked, links = 0, 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw and not (opened and opened[-1][1]):
            parts.append(raw)
            if links:
                linked += len(html.unescape(raw).split())

    def flush() -> None:
        nonlocal linked
        words = html.unescape("".join(parts)).split()
        if words:
            _, _, beside, article, wrapper = opened[-1] if opened else nothing
            out.append((Block(" ".join(words), len(words), linked / len(words), int(beside), int(article)), wrapper))
        parts.clear()
        linked = 0

    at = 0
    while (m := _TAG.search(page, at)) is not None:
        add(page[at: m.start()])
        at = m.end()
        name = (m[2] or "").lower()
        if not name:
            continue
        if name in BLOCKS:
            flush()
        elif name == "br":
            parts.append(" ")
        if m[1]:
            if name == "a":
                links = max(0, links - 1)
            while names[name]:
                last = opened.pop()[0]
                names[last] -= 1
                if last == name:
                    break
        elif name == "a":
            links += 1
        elif name in RAW:
            closing = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = closing.end() if closing else len(page)
        elif name not in VOID and (name in BLOCKS or name in BESIDE or name in SILENT or m[3]):
            if name == "p" and opened and opened[-1][0] == "p":
                opened.pop()  # a paragraph ends where the next begins
                names["p"] -= 1
            _, silent, beside, article, wrapper = opened[-1] if opened else nothing
            starts = name in ("article", "main")
            if starts and not beside and name not in outermost:
                outermost.add(name)
                holder = wrapper
                while holder not in layout:
                    layout.add(holder)
                    holder = around[holder]
            # The header of an article holds its headline.
            apart = name in BESIDE and not (name == "header" and article)
            if name not in ("html", "body") and not starts and _names_beside(m[3], article):
                around.append(wrapper)
                wrapper = len(around) - 1
            opened.append((name, silent or name in SILENT, beside or apart, article or starts, wrapper))
            names[name] += 1
    add(page[at:])
    flush()
    return [block._replace(beside=int(block.beside or wrapper not in layout)) for block, wrapper in out]


def main_text(page: str | None) -> str:
    """The main text of a page: its blocks of main text, one on a line; empty for a null page."""
    found = blocks(page or "")
    none = Block("", 0, 0.0, 0, 0)
    kept = []
    for i, b in enumerate(found):
        before, after = found[i - 1] if i else none, found[i + 1] if i + 1 < len(found) else none
        if is_main((b.words, b.link_density, before.words, before.link_density, after.words, after.link_density,
                    b.beside, b.article)):
            kept.append(b.text)
    return "\n".join(kept)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(x.as_py()) for x in batch["html"]]
        yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string()),
                               pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of pages (page_id, url, html); text is empty where there is none."""
    own = pages.select("page_id", "url", "html")
    kinds = {f.name: f.dataType.simpleString() for f in own.schema}
    return own.mapInArrow(_extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")
