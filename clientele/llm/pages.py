"""Main text of web pages, separated from boilerplate by a minimum cut.

A page becomes a list of text blocks.  What it costs to call a block content or boilerplate
comes from a classifier of its text and from the elements it lies in; these costs are edges to
the two terminals of a graph.  Blocks that follow each other or lie near each other in the
page's tree are tied by edges that it costs to cut.  The minimum cut labels all blocks at the
least total cost.

The classifier needs no labels by hand: many pages mark their article and their menus with
elements made for that, and from the blocks in these it learns how each kind of text looks.
"""

from __future__ import annotations

import html
import math
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm.common import free_name, read_rows, sliced, widened

#: A comment, a declaration or a tag.  As in browsers, quotes count only after an equals sign.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?>=\s*(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*)?|[^=>])*+)(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?""")
#: Elements whose whole content is never text of the page.
SILENT = {"script", "style", "template", "noscript", "svg", "iframe", "object", "select", "textarea", "button", "title", "canvas"}
#: Elements that do not end a block.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark math mi mn mo mrow msub msup q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BOILERPLATE_TAGS = {"nav", "footer", "aside", "form", "menu", "dialog", "head"}
#: Parts of names that speak for boilerplate anywhere, and those that an article's own parts have as well.
STRONG_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|sidebar|nav\w*|menu|breadcrumbs?|cookies?|consent|popup|modal|comments?|replies|disqus"
    r"|related|recommended|newsletter|subscribe|signup|login|pagination|navigation|complementary|contentinfo)(?:$|[\s_-])", re.I
)
WEAK_NAMES = re.compile(r"(?:^|[\s_-])(?:banner|side|footer|header|masthead|notices?|alert|share|sharing|social|search)(?:$|[\s_-])", re.I)
#: Costs, in hundredths, of what the elements around a block say; most that its text says; ties.
IN_ARTICLE, MARKED, WEAKLY_MARKED, BY_TEXT = 300, -1200, -250, 250
NEXT, SAME_CONTAINER, SAME_PARENT = 60, 60, 20
#: Pages, and characters of each, that the classifier learns from at most.
LEARNED_PAGES, LEARNED_CHARS = 400, 100_000
#: Weights of a block's features if no page marks its parts: long texts with few links are content.
PLAIN = (-2.0, 0.8, -4.0, 1.0)


@dataclass
class Block:
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    container: int = 0
    parent: int = 0
    article: bool = False
    marked: int = 0


def blocks(page: str) -> list[tuple[str, Block]]:
    """Text blocks of a page in order, white space made single spaces, empty ones left out."""
    out, block, stack, link, at, made = [], Block(), [(0, "", False, 0)], False, 0, 0

    def close() -> None:
        nonlocal block
        if text := " ".join(html.unescape("".join(block.parts)).split()):
            out.append((text, block))
        number, _, article, marked = stack[-1]
        block = Block(container=number, parent=stack[-2][0] if len(stack) > 1 else 0, article=article, marked=marked)

    while True:
        tag = MARKUP.search(page, at)
        if text := page[at : tag.start() if tag else len(page)]:
            block.parts.append(text)
            block.linked += link * len(text)
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name in SILENT and not tag[1]:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            block.parts.append(" ")
            continue
        if name == "a":
            link = not tag[1]
        if tag[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][1] == name), 0)
            if depth:
                del stack[depth:]
                close()
            elif name not in INLINE:
                close()
            continue
        hints = {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(tag[3])} if tag[3] else {}
        hidden = "hidden" in hints or hints.get("aria-hidden") == "true" or "display:none" in hints.get("style", "").replace(" ", "")
        names = " ".join(hints.get(k, "") for k in ("class", "id", "role"))
        named = MARKED if hidden or STRONG_NAMES.search(names) else WEAKLY_MARKED if WEAK_NAMES.search(names) else 0
        if name in VOID or name in INLINE and named != MARKED:
            if name not in INLINE:
                close()
            elif name == "br":
                block.parts.append(" ")
            continue
        if name in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and stack[-1][1] == name:
            stack.pop()  # its end tag may be left out
        _, _, article, marked = stack[-1]
        made += 1
        marked = min(marked, named, MARKED if name in BOILERPLATE_TAGS or name == "header" and not article else 0)
        if name in ("article", "main") and named != MARKED:
            article = True
        elif name == "body":
            marked = 0
        stack.append((made, name, article, marked))
        close()
        block.container, block.parent = stack[-2][0], stack[-3][0] if len(stack) > 2 else 0
    close()
    return out


def minimum_cut(source: list[int], sink: list[int], ties: list[tuple[int, int, int]]) -> list[bool]:
    """For each node whether it stays with the source, given terminal capacities and ties."""
    n = len(source)
    edges: list[list] = []  # target, capacity left; its reverse is the neighbour by xor
    out: list[list[int]] = [[] for _ in range(n + 2)]

    def join(a: int, b: int, there: int, back: int) -> None:
        out[a].append(len(edges))
        out[b].append(len(edges) + 1)
        edges.extend(([b, there], [a, back]))

    for i in range(n):
        through = min(source[i], sink[i])  # flows straight through
        if source[i] > through:
            join(n, i, source[i] - through, 0)
        if sink[i] > through:
            join(i, n + 1, sink[i] - through, 0)
    for a, b, c in ties:
        join(a, b, c, c)
    while True:
        level, queue = {n: 0}, deque([n])
        while queue:
            a = queue.popleft()
            for e in out[a]:
                if edges[e][1] and edges[e][0] not in level:
                    level[edges[e][0]] = level[a] + 1
                    queue.append(edges[e][0])
        if n + 1 not in level:
            return [i in level for i in range(n)]
        following, path, a = [0] * (n + 2), [], n
        while True:  # a blocking flow along shortest paths
            if a == n + 1:
                least = min(edges[e][1] for e in path)
                for e in path:
                    edges[e][1] -= least
                    edges[e ^ 1][1] += least
                path, a = [], n
            elif following[a] < len(out[a]):
                e = out[a][following[a]]
                if edges[e][1] and level.get(edges[e][0]) == level[a] + 1:
                    path.append(e)
                    a = edges[e][0]
                else:
                    following[a] += 1
            elif path:
                a = edges[path.pop() ^ 1][0]
                following[a] += 1
            else:
                break


def features(text: str, block: Block) -> tuple[float, ...]:
    """What a block's text alone tells: its length, its share of links, and whether it ends like a sentence."""
    return 1.0, math.log2(text.count(" ") + 2), min(1.0, block.linked / max(1, sum(map(len, block.parts)))), float(text[-1] in ".!?…:;\"”»")


def fit_classifier(pages: list[str]) -> tuple[float, ...]:
    """Weights of the features, by logistic regression over blocks whose elements tell what they are."""
    found = [(features(text, b), b.article) for page in pages for text, b in blocks(page) if b.article != (b.marked == MARKED)]
    x, y = np.array([f for f, _ in found]).reshape(-1, len(PLAIN)), np.array([label for _, label in found], float)
    if not 0 < y.sum() < len(y):
        return PLAIN
    share = np.where(y == 1, 0.5 / y.sum(), 0.5 / (len(y) - y.sum()))  # both kinds count alike
    weights = np.zeros(len(PLAIN))
    for _ in range(25):  # Newton's method, held back by small weights
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (share * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + 0.01 * np.eye(len(PLAIN))
        weights += np.linalg.solve(curve, x.T @ (share * (y - p)) - 0.01 * weights)
    return tuple(weights.tolist())


def ties(found: list[Block]) -> list[tuple[int, int, int]]:
    """Each block's ties to the one before it, and to the last ones in its container and around that."""
    out, inside, below = [], {}, {}
    for i, b in enumerate(found):
        near = {i - 1: NEXT} if i else {}
        for last, strength in ((inside.get(b.container), SAME_CONTAINER), (below.get(b.parent), SAME_PARENT)):
            if last is not None:
                near[last] = near.get(last, 0) + strength
        out += [(j, i, strength) for j, strength in near.items()]
        inside[b.container] = below[b.parent] = i
    return out


def main_text(page: str | None, weights: tuple[float, ...] = PLAIN) -> str:
    """The article of a page, its blocks joined by single spaces; empty if there is none."""
    found = blocks(page or "")
    if not found:
        return ""
    any_article, costs = any(b.article for _, b in found), []
    for text, b in found:
        by_text = 100 * sum(w * f for w, f in zip(weights, features(text, b)))
        by_place = IN_ARTICLE if b.article else -IN_ARTICLE if any_article else 0
        costs.append(round(max(-BY_TEXT, min(BY_TEXT, by_text))) + by_place + b.marked)
    content = minimum_cut([max(0, c) for c in costs], [max(0, -c) for c in costs], ties([b for _, b in found]))
    return " ".join(text for (text, _), keep in zip(found, content) if keep)


def extract_pages(pages: DataFrame, markup: str) -> DataFrame:
    """``pages`` with ``text``, the main text of each, in place of ``markup``.

    The classifier is fitted on the first pages that mark an article, at most so many as set
    above.  Null, empty and textless pages give an empty text.  A column named ``text`` is
    replaced; all others are kept.
    """
    source = F.col(f"`{markup}`")
    marked = pages.where(source.contains("<article") & (F.length(source) <= LEARNED_CHARS)).select(source).limit(LEARNED_PAGES)
    weights = fit_classifier(sorted(r[0] for r in marked.collect()))
    rest = pages.drop(*{markup, "text"})
    rows = pages.select(*[F.col(f"`{c}`") for c in rest.columns], source.alias(free_name(rest, "_markup")))
    schema, n = widened(rest, "text string"), len(rest.columns)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            texts = [main_text(p, weights) for p in batch.column(n).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:n], pa.array(texts, pa.string())], names=schema.names)

    return rows.mapInArrow(extract, schema)


def run_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = extract_pages(read_rows(spark, folder, "pages").select("page_id", "url", "html"), "html")
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))
