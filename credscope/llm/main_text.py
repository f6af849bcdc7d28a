"""Main text of web pages by tag-path ratios.

The visible text of a page is cut into blocks, each with its root-to-leaf path
of block-level tags.  All blocks of one path share that path's ratios: mean
text length and mean punctuation.  Along the page both ratios are smoothed over
neighbouring blocks of one element, fused into one score, and paths above a threshold count as
content.  All of it is returned, wherever it stands, with the headings and short
paragraphs beside it, which ratios alone would lose.  An article element raises
the scores of its paths but does not make them content.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCKS = frozenset(
    "html body article main section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption "
    "blockquote pre figure figcaption header footer nav aside form fieldset address details summary center "
    "dialog menu".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INVISIBLE = frozenset("head title script style noscript template iframe object svg canvas math button select textarea "
                      "audio video".split())
SURROUNDING = frozenset("nav aside footer form dialog menu".split())
SKIPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "notice popup modal overlay newsletter subscribe sidebar menu nav navbar navigation breadcrumb breadcrumbs "
    "share sharing social related recommended footer pagination pager login signup search toolbar masthead".split())
COMMENT_NAMES = frozenset("comment comments disqus replies respond".split())
"""Words of a class, id or role that mark an element as not part of the article; comments may outgrow the article."""
NEGATING_NAMES = frozenset("no not has have with without non hide hidden show off after before".split())
"""Words that give a name beside them another sense, as in ``has-sidebar``."""
MOST = 2 / 3
"""Share of a page's text from which an element is the page itself, whatever it is called."""
ARTICLE = frozenset(("article", "main"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
BOXES = frozenset("html body article main section div aside nav footer form fieldset details center dialog td th".split())
"""Elements that lay out a page; the other block elements mark up text."""
LISTS = frozenset(("ul", "ol", "dl", "table"))

SMOOTHING = (0.25, 0.5, 0.25)
THRESHOLD = 0.3
"""Share of a page's best path score that a path needs to count as content."""
ARTICLE_BONUS = 3
"""Factor on the scores of paths inside an article element."""
ARTICLE_WEIGHT = 10
"""How much more a character of content weighs in an article element when it is settled whether that is the article."""
LINKED = 0.6
"""Share of link text from which a block is a link."""
LINKED_PROSE = 120
"""Characters from which a linked block of an article with punctuation is read as a paragraph."""

_PUNCTUATION = re.compile(r"[,.;:!?…。，、！？；：¿¡]")
_NAME = re.compile(r"[^a-z0-9]+")


_CELLS, _ROWS, _PARTS = frozenset(("td", "th")), frozenset(("tr",)), frozenset(("thead", "tbody", "tfoot", "caption"))
_TERMS = frozenset(("dt", "dd"))
_TABLE, _NOT_LOOSE = frozenset(("table",)), BLOCKS - {"div", "p", "address", "li", "dt", "dd"}
ENDS = {
    # start tag: open elements that it ends, elements beyond which it ends none
    "li": (frozenset(("li",)), _NOT_LOOSE), **dict.fromkeys(_TERMS, (_TERMS, _NOT_LOOSE)),
    **dict.fromkeys(_CELLS, (_CELLS, _TABLE)), "tr": (_ROWS | {"caption"}, _TABLE),
    **dict.fromkeys(_PARTS, (_PARTS, _TABLE)),
}
"""End tags that pages may leave out, besides that of a paragraph, which any block ends."""

SHOWN, MARKED, COMMENTS, HIDDEN = range(4)


def _named(value: str) -> int:
    """What the names of a class, id or role say about an element."""
    for name in value.lower().split():
        words = {w for w in _NAME.split(name) if w and not w.isdigit()}
        unwanted = words & (SKIPPED_NAMES | COMMENT_NAMES)
        if unwanted and words.isdisjoint(NEGATING_NAMES):
            return MARKED if unwanted.isdisjoint(COMMENT_NAMES) else COMMENTS
    return SHOWN


class _Blocks(HTMLParser):
    """Collects (path, element ids of the path, text, characters inside links) for each block of text.

    Elements that are not part of the article are open elements like all others,
    so they end where a browser ends them, with or without an end tag.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, int, int]] = []
        self.hidden = self.links = self.seen = self.linked = 0
        self.text: list[str] = []
        self.blocks: list[tuple[tuple[str, ...], tuple[int, ...], str, int]] = []
        self.marked: dict[int, int] = {}

    def end_block(self) -> None:
        if text := " ".join("".join(self.text).split()):
            path = [e for e in self.stack if e[0] in BLOCKS]
            self.blocks.append((tuple(e[0] for e in path), tuple(e[1] for e in path), text, self.linked))
        self.text, self.linked = [], 0

    def leave(self, tags: frozenset[str], barriers: frozenset[str] = frozenset()) -> None:
        """Close the innermost open element of ``tags`` and all that is open inside it."""
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] in tags:
                if any(e[0] in BLOCKS for e in self.stack[i:]):
                    self.end_block()
                self.hidden -= sum(e[2] == HIDDEN for e in self.stack[i:])
                del self.stack[i:]
                return
            if self.stack[i][0] in barriers:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.text.append(" ")
            return
        if tag in BLOCKS:
            self.end_block()
            self.leave(frozenset(("head",)))
            self.leave(frozenset(("p",)))
            if tag in ENDS:
                self.leave(*ENDS[tag])
        kind = self.kind(tag, attrs)
        if tag == "a":
            self.links += 1
        if kind and tag not in BLOCKS:
            self.text.append(" ")
            kind = HIDDEN
        if kind or self.hidden or tag in BLOCKS:
            self.seen += 1
            self.stack.append((tag, self.seen, kind))
            self.hidden += kind == HIDDEN
            if kind in (MARKED, COMMENTS):
                self.marked[self.seen] = kind

    def kind(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        if tag in INVISIBLE:
            return HIDDEN
        if tag in ("html", "body", *ARTICLE):
            return SHOWN
        kind = MARKED if tag in SURROUNDING or tag == "header" and not any(e[0] in ARTICLE for e in self.stack) else SHOWN
        for name, value in attrs:
            if name == "hidden" or name == "aria-hidden" and value == "true":
                return HIDDEN
            if name == "style" and value and "display:none" in value.replace(" ", "").lower():
                return HIDDEN
            if name in ("class", "id", "role") and value:
                kind = max(kind, _named(value))
        return kind

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in BLOCKS:
            self.end_block()
        self.leave(frozenset((tag,)))

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)
            if self.links:
                self.linked += len(data)

    def shown(self) -> list[tuple[tuple[str, ...], tuple[int, ...], str, int]]:
        """The blocks outside marked elements.

        An element with most of the page's text outside links, and no article beside it, is not left out.
        """
        held: dict[int, int] = defaultdict(int)
        articles: dict[int, int] = defaultdict(int)
        total = in_articles = 0
        for path, ids, text, linked in self.blocks:
            own, article = len(text) - min(linked, len(text)), not ARTICLE.isdisjoint(path)
            total += own
            in_articles += article
            for i in ids:
                if i in self.marked:
                    held[i] += own
                    articles[i] += article
        left_out = {i for i, kind in self.marked.items()
                    if kind == COMMENTS or held[i] <= MOST * total or articles[i] < in_articles}
        return [b for b in self.blocks if left_out.isdisjoint(b[1])]


def _smooth(values: list[float]) -> list[float]:
    padded = [values[0], *values, values[-1]]
    return [sum(w * v for w, v in zip(SMOOTHING, padded[i:i + 3])) for i in range(len(values))]


def _is_link(path: tuple[str, ...], _: tuple[int, ...], text: str, linked: int) -> bool:
    """Whether a block only leads elsewhere; headings and whole paragraphs of an article may be links and text at once."""
    if linked < LINKED * len(text) or path and path[-1] in HEADINGS:
        return False
    return ARTICLE.isdisjoint(path) or len(text) < LINKED_PROSE or len(_PUNCTUATION.findall(text)) < 2


def _without_links(blocks: list[tuple]) -> list[tuple]:
    """The blocks without menus and link lists.  A link alone between two paragraphs of an article is part of it."""
    links = [_is_link(*b) for b in blocks]

    def alone(i: int) -> bool:
        path, ids, _, _ = blocks[i]
        beside = [j for j in (i - 1, i + 1) if 0 <= j < len(blocks)]
        return path[-1:] == ("p",) and not ARTICLE.isdisjoint(path) and len(beside) == 2 \
            and all(not links[j] and blocks[j][0] == path and blocks[j][1][:-1] == ids[:-1] for j in beside)

    return [b for i, b in enumerate(blocks) if not links[i] or alone(i)]


def _boxes(blocks: list[tuple]) -> list[tuple[int, ...]]:
    """For each block the ids down to the element that it stands in, beyond those that only mark up text.

    A cell is passed over for its own text, and an element that holds nothing but a list or table as well.
    """
    mixed = {i for path, ids, _, _ in blocks if LISTS.isdisjoint(path) for i in ids}
    boxes = []
    for path, ids, _, _ in blocks:
        depth = len(path) - (path[-1:] in (("td",), ("th",)))
        while depth and (path[depth - 1] not in BOXES
                         or path[depth - 1] == "div" and ids[depth - 1] not in mixed and not LISTS.isdisjoint(path[depth:])):
            depth -= 1
        boxes.append(ids[:depth])
    return boxes


def _with_companions(blocks: list[tuple], boxes: list[tuple[int, ...]], content: list[bool]) -> list[int]:
    """Positions of all content blocks, and of the headings and short texts that belong to them.

    A heading belongs to the text after it.  Other blocks belong to the content
    if they stand in the same element, or in one around it that is itself within
    the smallest element, or the article, with all of the content.
    """
    own = [box for box, chosen in zip(boxes, content) if chosen]
    articles = [i + 1 for (path, _, _, _), chosen in zip(blocks, content) if chosen
                for i, tag in enumerate(path) if tag in ARTICLE]
    common = min([len(os.path.commonprefix(own)), *articles])
    around = {box[:n] for box in set(own) for n in range(common, len(box) + 1)}
    kept, follows = [], False
    for i in range(len(blocks) - 1, -1, -1):
        heading = blocks[i][0][-1:] and blocks[i][0][-1] in HEADINGS
        chosen = content[i] or boxes[i] in around or heading and follows
        if chosen:
            kept.append(i)
        follows = chosen
    return kept[::-1]


def main_text(html: str) -> str:
    """The article of one page, its blocks joined by line feeds; empty if the page has no text."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    blocks = _without_links(parser.shown())
    if not blocks:
        return ""
    total: dict[tuple, list[float]] = defaultdict(lambda: [0, 0, 0])
    for path, _, text, _ in blocks:
        of = total[path]
        of[0] += 1
        of[1] += len(text)
        of[2] += len(_PUNCTUATION.findall(text))
    boxes = _boxes(blocks)
    fused: dict[tuple, float] = defaultdict(float)
    for _, run in groupby(range(len(blocks)), key=boxes.__getitem__):
        paths = [blocks[i][0] for i in run]
        lengths, marks = (_smooth([total[p][k] / total[p][0] for p in paths]) for k in (1, 2))
        for path, length, mark in zip(paths, lengths, marks):
            fused[path] = max(fused[path], length * (1 + mark))
    inside = [not ARTICLE.isdisjoint(path) for path, _, _, _ in blocks]
    least = THRESHOLD * max(fused.values())
    weight = [sum(len(b[2]) for b, article in zip(blocks, inside) if article == side and fused[b[0]] >= least)
              for side in (False, True)]
    if ARTICLE_WEIGHT * weight[True] >= weight[False] and any(inside):
        least = THRESHOLD / ARTICLE_BONUS * max(fused[b[0]] for b, article in zip(blocks, inside) if article)
        content = [article and fused[b[0]] >= least for b, article in zip(blocks, inside)]
    else:
        content = [fused[b[0]] >= least for b in blocks]
    return "\n".join(blocks[i][2] for i in _with_companions(blocks, boxes, content))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html",
                      keep: tuple[str, ...] = ("url",)) -> DataFrame:
    """The main text of every page: the id, the ``keep`` columns and ``text``.

    One row is returned per input row, repeated rows included.  A null or empty
    page, and a page of markup only, give an empty text.  The whole page is
    read, however long.  Columns other than those named are not read.
    """
    chosen = pages.select(id_col, *keep, F.coalesce(F.col(html_col), F.lit("")).alias("__html"))
    schema = T.StructType([*chosen.schema.fields[:-1], T.StructField("text", T.StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h) for h in batch.column(batch.num_columns - 1).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=schema.names)

    return chosen.mapInArrow(extract, schema)
