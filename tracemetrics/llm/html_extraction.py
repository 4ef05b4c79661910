"""Main text of web pages by minimum-cut labelling of their text blocks.

A classifier of block texts learns from pages that mark their parts: blocks in an
article are content, those in menus, footers and asides are not. What it charges
for each label, and the names of the elements around a block, become the costs of
the block. Neighbouring blocks, and blocks under one parent, pay for disagreeing.
The cheapest labelling is a minimum cut between content (source) and boilerplate
(sink).
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, deque
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemetrics.llm.tables import in_tasks

#: Elements whose text is never shown, or never prose.
UNSEEN = {"script", "style", "noscript", "template", "head", "svg", "annotation", "annotation-xml", "iframe", "object", "canvas", "select", "button", "textarea"}
#: Elements that may stand in a head; any other one ends it, as text does.
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
#: Elements that hold boilerplate by their meaning.
FRAME = {"nav", "footer", "aside", "menu", "dialog"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
          "math", "mfrac", "mi", "mn", "mo", "mover", "mroot", "mrow", "ms", "mspace", "msqrt", "mstyle", "msub", "msubsup", "msup", "mtext", "munder",
          "q", "s", "samp", "semantics", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that an opening tag of the same kind closes.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
BLOCKS_END_P = {"article", "aside", "blockquote", "div", "dl", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "pre", "section", "table", "ul"}
#: Names in class, id or role of what stands beside an article, and of parts of a page's frame, which may also name a wrapper.
BESIDE = ("ads?", r"advert\w*", "comments?", "consent", "cookies?", "disqus", "newsletter", "notices?", "popup", r"promo\w*", r"recommend\w*", "related",
          "replies", "reply", r"sponsor\w*", "subscribe")
LAYOUT = ("banner", "breadcrumbs?", "footer", "header", "menu", r"nav\w*", "share", "sharing", "sidebar", "social", "toolbar", "widget")
_BESIDE, _FRAMED = (re.compile(rf"(?i)(?:^|[\s_-])(?:{'|'.join(names)})(?:$|[\s_-])") for names in (BESIDE, LAYOUT))
#: Names that tell of a page's layout, such as "has-sidebar", and not of the element's own text.
_WRAPPER = re.compile(r"(?i)(?:^|(?<=[\s_-]))(?:has|no|with|without)[_-]\S*")
_TOKEN = re.compile(r"<!--|<(/?)([a-zA-Z][^\s/>]*)((?>=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>|<[!?][^>]*>", re.S)
_NAMES = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
_HIDDEN = re.compile(r"(?i)\shidden(?:\s|=|$)|aria-hidden\s*=\s*.?true|display\s*:\s*none")
_SPACE = re.compile(r"\s+")
_LEGAL = re.compile(r"(?i)(?:©|copyright\b|all rights reserved)")
_ENDS = {tag: re.compile(rf"(?i)</{tag}\s*>") for tag in ("script", "style", "textarea", "noscript")}
#: Elements that are one line or paragraph of their parent's text.
LINES = {"p", "li", "h1", "h2", "h3", "h4", "h5", "h6"}

#: What neighbours, and blocks under one parent, pay for disagreeing; what a block in an article pays for being boilerplate.
NEXT_COST, SIBLING_COST, ARTICLE_COST = 1.0, 0.5, 3.0
#: Cost of calling a block content where its markup says otherwise: more than its text and neighbours can outweigh.
FRAME_COST = 50.0
#: An element that holds one of these parts is a wrapper of the page, whatever its own kind or name.
WRAPS = {"form": {"article", "footer", "header", "layout", "main", "nav"}, "layout": {"article", "footer", "h1", "header", "main", "nav"}, "beside": {"h1", "main"}}


class Block(NamedTuple):
    """A block of text: its parent element, the share of its text in links, and what its markup says (True: content)."""

    text: str
    parent: int
    linked: float
    content: bool | None


def text_blocks(page: str) -> list[Block]:
    """Blocks in page order, without those of forms, unless the form is around the page."""
    # Tag, number, whether in a frame element, whether unseen, and the innermost form or named element around.
    stack: list[tuple[str, int, bool, bool, int]] = [("", 0, False, False, 0)]
    holders: dict[int, tuple[str, int]] = {0: ("", 0)}  # form or named element: kind, the next one around it
    wraps: set[int] = set()  # those that turned out to hold the page
    walked: set[tuple[str, int]] = set()
    found_blocks: list[tuple[str, int, float, bool, bool, int]] = []
    parts: list[str] = []
    linked, links, number, at, in_article = 0, 0, 0, 0, 0

    def close_block() -> None:
        nonlocal linked
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip() if parts else ""
        if text:
            depth = len(stack) - 1
            while depth and (stack[depth][0] in INLINE or stack[depth][0] in LINES):
                depth -= 1
            found_blocks.append((text, stack[depth][1], min(1.0, linked / len(text)), stack[-1][2], in_article > 0, stack[-1][4]))
        parts.clear()
        linked = 0

    def pop_to(depth: int) -> None:
        nonlocal links, in_article
        for tag, *_ in stack[depth:]:
            open_tags[tag] -= 1
            links -= tag == "a"
            in_article -= tag in ("article", "main")
        del stack[depth:]

    def hold(part: str, holder: int) -> None:
        """Tell the elements around that they hold this part of a page."""
        while holder and (part, holder) not in walked:
            walked.add((part, holder))
            kind, outer = holders[holder]
            if part in WRAPS[kind]:
                wraps.add(holder)
            holder = outer

    open_tags: Counter[str] = Counter()
    last = max(page.rfind(">") + 1, page.rfind("<!--") + 4)  # no markup ends after it
    while at <= len(page):
        found = _TOKEN.search(page, at, last)
        chunk = page[at:found.start() if found else len(page)]
        if stack[-1][0] == "head" and chunk.strip():
            pop_to(len(stack) - 1)
        if chunk and not stack[-1][3]:
            parts.append(chunk)
            linked += len(chunk) if links else 0
        if not found:
            break
        at = found.end()
        if found[0] == "<!--":
            end = page.find("-->", at)
            at = end + 3 if end >= 0 else len(page)
        if not found[2]:
            continue
        tag = found[2].lower()
        if tag not in INLINE:
            close_block()
        elif tag == "br":
            parts.append(" ")
        if found[1]:
            if open_tags[tag] > 0:
                pop_to(next(k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag))
            continue
        if stack[-1][0] == "head" and tag not in IN_HEAD:
            pop_to(len(stack) - 1)
        if tag in VOID:
            continue
        closes = SELF_CLOSING.get(tag, {"p"} if tag in BLOCKS_END_P else ())
        if closes and any(open_tags[c] > 0 for c in closes):
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] not in INLINE), 0)
            if depth and stack[depth][0] in closes:
                pop_to(depth)
        names = _WRAPPER.sub("", " ".join(a or b or c for a, b, c in _NAMES.findall(found[3]))) if found[3] and tag not in ("html", "body") else ""
        kind = "form" if tag == "form" else "beside" if names and _BESIDE.search(names) else "layout" if names and _FRAMED.search(names) else ""
        _, _, framed, unseen, holder = stack[-1]
        number += 1
        if kind in ("", "layout"):
            hold(kind or tag, holder)
        if kind:
            holders[number] = (kind, holder)
            holder = number
        framed = framed or tag in FRAME or (tag == "header" and not in_article)
        stack.append((tag, number, framed, unseen or tag in UNSEEN or bool(found[3] and _HIDDEN.search(found[3])), holder))
        open_tags[tag] += 1
        links += tag == "a"
        in_article += tag in ("article", "main")
        if tag in ("script", "style", "textarea", "noscript"):
            end = _ENDS[tag].search(page, at)
            at = end.end() if end else len(page)
            pop_to(len(stack) - 1)
    close_block()
    within: dict[int, set[str]] = {}  # kinds of the elements around that are no wrappers
    for holder, (kind, outer) in holders.items():
        within[holder] = within.get(outer, set()) | ({kind} if kind and holder not in wraps else set())
    return [Block(text, parent, share, False if framed or within[holder] else True if article else None)
            for text, parent, share, framed, article, holder in found_blocks if "form" not in within[holder]]


#: Weights of a block's features before learning: any, length, text in links, an end like a sentence's, a copyright line.
WEIGHTS = (3.5, 1.0, -5.0, 1.0, -2.0)
#: How many blocks the weights above count as; the surest that the classifier may be, in log odds.
PRIOR, SUREST = 20.0, 4.0
#: The classifier learns from about so many pages, and from so many of their blocks at most.
SAMPLE_PAGES, SAMPLE_BLOCKS = 500, 40


def features(block: Block) -> tuple[float, ...]:
    """What the classifier sees of a block: its wording, not its markup."""
    return 1.0, math.log1p(len(block.text)) - 4, block.linked, float(block.text[-1] in ".!?:;\"'»”…"), float(bool(_LEGAL.match(block.text)))


def fitted_weights(seen: np.ndarray, content: np.ndarray) -> tuple[float, ...]:
    """Logistic regression on block features, drawn to WEIGHTS; both labels count the same in total."""
    start = weights = np.array(WEIGHTS)
    if not 0 < content.sum() < len(content):
        return WEIGHTS
    share = np.where(content, 0.5 / content.mean(), 0.5 / (1 - content.mean()))
    loss = lambda w: (share * np.logaddexp(0, np.where(content, -1, 1) * (seen @ w))).sum() + PRIOR / 2 * ((w - start) ** 2).sum()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(seen @ weights, -30, 30)))
        slope = seen.T @ (share * (content - p)) - PRIOR * (weights - start)
        bend = (seen * (share * p * (1 - p))[:, None]).T @ seen + PRIOR * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        while loss(weights + step) > loss(weights) and np.abs(step).max() > 1e-9:
            step = step / 2
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(weights.tolist())


def block_costs(block: Block, weights: tuple[float, ...] = WEIGHTS) -> tuple[float, float]:
    """Cost of calling the block boilerplate and of calling it content."""
    if block.content is False:
        return 0.0, FRAME_COST
    odds = max(-SUREST, min(SUREST, sum(w * x for w, x in zip(weights, features(block)))))
    return math.log1p(math.exp(odds)) + ARTICLE_COST * bool(block.content), math.log1p(math.exp(-odds))


def minimum_cut(costs: list[tuple[float, float]], edges: list[tuple[int, int, float]]) -> list[bool]:
    """True for nodes on the source side: first cost is paid on the sink side, second on the source side.

    Flow through a single node cancels its two costs at once. What is left over is
    sent from one source after another along shortest paths. Once a source finds
    no sink, neither does anything that it reaches, so this is never searched again.
    """
    rest = [a - b for a, b in costs]  # above 0: joined to the source, below: to the sink
    room: list[dict[int, float]] = [{} for _ in costs]
    for a, b, cost in edges:
        room[a][b] = room[a].get(b, 0.0) + cost
        room[b][a] = room[b].get(a, 0.0) + cost
    closed = [False] * len(costs)
    for source in range(len(costs)):
        while rest[source] > 1e-9 and not closed[source]:
            before = {source: -1}
            queue, end = deque(before), -1
            while queue and end < 0:
                a = queue.popleft()
                for b, free in room[a].items():
                    if free > 1e-9 and b not in before and not closed[b]:
                        before[b] = a
                        if rest[b] < -1e-9:
                            end = b
                            break
                        queue.append(b)
            if end < 0:
                for k in before:
                    closed[k] = True
                break
            path = [end]
            while before[path[-1]] >= 0:
                path.append(before[path[-1]])
            flow = min(rest[source], -rest[end], *(room[a][b] for b, a in zip(path, path[1:])))
            rest[source] -= flow
            rest[end] += flow
            for b, a in zip(path, path[1:]):
                room[a][b] -= flow
                room[b][a] += flow
    return closed


def main_text(page: str | None, weights: tuple[float, ...] = WEIGHTS) -> str:
    """Content blocks of one page, joined by blank lines; empty for null or a page without content."""
    blocks = text_blocks(page) if page else []
    edges = [(k, k + 1, NEXT_COST) for k in range(len(blocks) - 1)]
    last: dict[int, int] = {}
    for k, block in enumerate(blocks):
        if block.parent in last:
            edges.append((last[block.parent], k, SIBLING_COST))
        last[block.parent] = k
    content = minimum_cut([block_costs(block, weights) for block in blocks], edges)
    return "\n\n".join(block.text for block, kept in zip(blocks, content) if kept)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for page in batch.column(0).to_pylist():
            marked = [block for block in text_blocks(page or "") if block.content is not None]
            marked = marked[::-(-len(marked) // SAMPLE_BLOCKS) or 1]
            yield pa.RecordBatch.from_arrays([pa.array([features(b) for b in marked], pa.list_(pa.float64())), pa.array([b.content for b in marked], pa.bool_())],
                                             ["seen", "content"])


def learned_weights(pages: DataFrame, html_col: str = "html") -> tuple[float, ...]:
    """The classifier's weights, from a sample of pages of bounded size; WEIGHTS if no page marks its parts."""
    share = SAMPLE_PAGES / max(1, pages.count())
    sample = pages.select(F.col(html_col).cast("string").alias("html")).where(F.pmod(F.xxhash64("html"), F.lit(1 << 30)) < share * (1 << 30)).limit(2 * SAMPLE_PAGES)
    rows = in_tasks(sample, _examples, "seen array<double>, content boolean").collect()
    return fitted_weights(np.array([r.seen for r in rows]), np.array([r.content for r in rows])) if rows else WEIGHTS


def _extract(weights: tuple[float, ...]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                texts = [main_text(page, weights) for page in part.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                                 ["page_id", "url", "text", "n_chars"])

    return run


def extracted_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars (code points).

    White space inside a block becomes one space. Null html, and pages without
    content, have an empty text; rows repeat as given; an empty table gives an
    empty table.
    """
    pages = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("html"))
    return in_tasks(pages, _extract(learned_weights(pages)), "page_id long, url string, text string, n_chars long")
