"""Main text of web pages by minimum-cut labelling of their blocks.

A page is cut into blocks of text. A classifier gives each block a cost for
being called content and one for being called boilerplate; these are the
capacities to the two terminals of a flow network. Blocks that follow each
other, or that stand next to each other under one element, are joined by
edges that cost something to separate. The minimum cut is the labelling with
the lowest total cost.
"""

from __future__ import annotations

import re
from collections import deque
from html import unescape
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.grouping import content_sample

#: Elements whose text is never shown as text.
UNSEEN = frozenset("script style title textarea noscript template svg iframe object select option button canvas audio video".split())
#: Elements that do not break a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong "
    "sub sup time tt u var wbr br td th".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements, and words in class names and ids, around text that does not belong to an article.
ASIDE = frozenset("nav footer aside form menu dialog header fieldset".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment commenter commentlist comments consent cookie cookies copyright disqus "
    "footer form gdpr header legal login masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted "
    "promotion recommended related reply replies respond responses share sharing sidebar signup social sponsor sponsored subscribe subscription "
    "tags teaser toolbar tracking widget".split()
)
MAIN = frozenset(("article", "main"))
#: Words that make an article an aside if another article of the page holds more text.
LESSER_WORDS = frozenset("ad ads advert comment comments promo promoted recommended related replies reply sponsored teaser widget".split())
#: Elements whose end tag may be missing: what opens them ends the elements named first, but not beyond those named second.
ENDED_BY_NEXT = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr", "caption", "colgroup"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"}), "tbody": ({"thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"}),
}
#: Words that tell an article's header from that of the site.
ARTICLE_WORDS = frozenset("article entry post story".split())
#: How strongly such surroundings speak for or against a block, beside what the classifier says, in log-odds.
SURROUNDINGS = 6.0
#: Cost of separating blocks that follow each other, and neighbours under one element.
FOLLOW, NEIGHBOUR = 0.6, 0.8

_TAG = re.compile(r"""<(/?)([A-Za-z][^\s/>]*+)([^<>"']*+(?:(?:"[^"]*+"|'[^']*+')[^<>"']*+)*+)>""")
_NAMES = re.compile(r"""(?:\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=]|$)|display\s*:\s*none""", re.I)
_END = {name: re.compile(rf"</{name}\b[^>]*>", re.I) for name in ("script", "style", "title", "textarea")}


class Block(NamedTuple):
    """A block's text, what surrounds it (1 article, -1 aside, 0 neither), its element and its features."""

    text: str
    place: int
    parent: int
    features: tuple[float, ...]


class Element(NamedTuple):
    """An element's name, the number of the one around it, whether it is hidden, and the words of its class, id and role."""

    name: str
    outer: int
    hidden: bool
    words: frozenset[str]


def _place(element: Element, outer: int, wraps: bool, lesser: bool) -> int:
    """An aside within an article is an aside; an article's own header belongs to it, and what wraps the page is none.

    The class of an article says what it is about or how the page is laid out.
    Only for articles that are not the page's largest does it tell a comment or
    a teaser.
    """
    if element.hidden:
        return -1
    if element.name in MAIN:
        return -1 if outer < 0 or lesser and element.words & LESSER_WORDS else 1
    if not wraps:
        own = outer > 0 or element.words & ARTICLE_WORDS
        if element.words & ASIDE_WORDS - ({"header"} if own else set()):
            return -1
        if element.name in ASIDE and not (element.name == "header" and own):
            return -1
    return outer


def _places(elements: list[Element], held: list[int]) -> list[int]:
    """Place of every element; ``held`` is the length of the text directly in each.

    What surrounds <main> wraps the page, and so does what surrounds the first
    article, or else the first <h1>, along with most of the text. A box of
    related articles or of comments does not. An article within another that
    holds most of the text elsewhere is a comment, as the standard has it.
    """
    held = list(held)
    for i in range(len(elements) - 1, 0, -1):
        held[elements[i].outer] += held[i]
    first: dict[str, int] = {}
    for i, e in enumerate(elements):
        first.setdefault(e.name, i)
    core = next((name for name in ("main", "article", "h1") if name in first), None)
    wraps = {i for i, e in enumerate(elements) if e.name in ("html", "body")}
    at = elements[first[core]].outer if core else 0
    while at:
        if core == "main" or 2 * held[at] > held[0]:
            wraps.add(at)
        at = elements[at].outer
    largest = max((held[i] for i, e in enumerate(elements) if e.name == "article"), default=0)
    places, around = [0], [0]
    for i, e in enumerate(elements[1:], 1):
        article = around[e.outer]
        around.append(i if e.name == "article" else article)
        if e.name == "article" and article and 2 * held[i] < held[article]:
            places.append(-1)
        else:
            places.append(_place(e, places[e.outer], i in wraps, e.name == "article" and held[i] < largest))
    return places


def _words(attributes: str) -> frozenset[str]:
    return frozenset(w for value in _NAMES.findall(attributes) for w in re.split(r"[^a-z]+", value.lower()))


def blocks(html: str) -> list[Block]:
    """Blocks with text in page order. Unclosed and misplaced tags are tolerated."""
    found: list[Block] = []
    stack = [("", 0, 0, False, False)]  # name, element, number of its block's element, unseen, within a link
    elements, held = [Element("", 0, False, frozenset())], [0]
    open_tags: dict[str, int] = {}
    parts: list[str] = []
    linked = number = at = heading = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(" ".join(parts).split()) if len(parts) == 1 else " ".join("".join(parts).split())
        if text:
            words = text.count(" ") + 1
            stops = sum(map(text.count, ".,;:!?"))
            features = (
                1.0, min(words, 200) ** 0.5 / 5, min(1.0, linked / len(text)), min(stops / words, 1.0), float(text[-1] in ".!?:"), float(heading),
            )
            found.append(Block(text, stack[-1][1], stack[-1][2], features))
            held[stack[-1][1]] += len(text)
        parts.clear()
        linked = 0

    while at < len(html):
        tag = html.find("<", at)
        tag = len(html) if tag < 0 else tag
        if tag > at and not stack[-1][3]:
            text = unescape(html[at:tag])
            parts.append(text)
            linked += len(text) * stack[-1][4]
        if tag == len(html):
            break
        if html.startswith("<!--", tag):
            end = html.find("-->", tag + 4)
            at = len(html) if end < 0 else end + 3
            continue
        m = _TAG.match(html, tag)
        if not m:
            if html[tag + 1 : tag + 2] in ("!", "?", "/") or html[tag + 1 : tag + 2].isalpha():
                end = html.find(">", tag)
                at = len(html) if end < 0 else end + 1
            else:
                if not stack[-1][3]:
                    parts.append("<")
                at = tag + 1
            continue
        at, name, attributes = m.end(), m[2].lower(), m[3]
        if name == "br" or name in ("td", "th"):
            parts.append(" ")
        if name not in INLINE:
            flush()
            heading = int(len(name) == 2 and name[0] == "h" and name[1].isdigit() and not m[1])
        if m[1]:
            if open_tags.get(name):
                while stack[-1][0] != name:
                    open_tags[stack.pop()[0]] -= 1
                open_tags[stack.pop()[0]] -= 1
            continue
        if name in VOID or attributes.endswith("/") and name in UNSEEN:
            continue
        if name in _END:
            end = _END[name].search(html, at)
            at = end.end() if end else len(html)
            continue
        if name not in INLINE and open_tags.get("p") and stack[-1][0] == "p":
            open_tags[stack.pop()[0]] -= 1
        if name in ENDED_BY_NEXT:
            ended, scope = ENDED_BY_NEXT[name]
            if any(map(open_tags.get, ended)):
                top = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] in ended or stack[i][0] in scope), 0)
                if stack[top][0] in ended:
                    while len(stack) > top:
                        open_tags[stack.pop()[0]] -= 1
        _, outer, parent, unseen, link = stack[-1]
        number += 1
        elements.append(Element(name, outer, bool(_HIDDEN.search(attributes)), _words(attributes) if attributes else frozenset()))
        held.append(0)
        own = parent if name in INLINE or name in ("p", "li") else number
        stack.append((name, number, own, unseen or name in UNSEEN, link or name == "a"))
        open_tags[name] = open_tags.get(name, 0) + 1
    flush()
    places = _places(elements, held)
    return [b._replace(place=places[b.place]) for b in found]


def minimum_cut(gain: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes lie on the source side of a minimum cut.

    ``gain`` is each node's capacity from the source less that to the sink,
    ``edges`` have the same capacity both ways. A node whose terminal
    outweighs all its edges is settled at once and passes its pull on; what
    remains is cut by augmenting paths.
    """
    n, gain = len(gain), list(gain)
    near: list[dict[int, float]] = [{} for _ in range(n)]
    for a, b, capacity in edges:
        near[a][b] = near[a].get(b, 0.0) + capacity
        near[b][a] = near[b].get(a, 0.0) + capacity
    side: list[bool | None] = [None] * n
    waiting = deque(range(n))
    while waiting:
        i = waiting.popleft()
        if side[i] is None and abs(gain[i]) >= sum(near[i].values()):
            side[i] = gain[i] > 0
            for j, capacity in near[i].items():
                gain[j] += capacity if side[i] else -capacity
                del near[j][i]
                waiting.append(j)
    rest = [i for i in range(n) if side[i] is None]
    while True:
        came, reached = {i: i for i in rest if gain[i] > 1e-9}, None
        waiting = deque(came)
        while waiting and reached is None:
            i = waiting.popleft()
            for j, capacity in near[i].items():
                if capacity > 1e-9 and j not in came:
                    came[j] = i
                    waiting.append(j)
                    if gain[j] < -1e-9:
                        reached = j
                        break
        if reached is None:
            return [i in came if s is None else s for i, s in enumerate(side)]
        path, flow = [reached], -gain[reached]
        while came[path[-1]] != path[-1]:
            path.append(came[path[-1]])
            flow = min(flow, near[path[-1]][path[-2]])
        flow = min(flow, gain[path[-1]])
        gain[path[-1]] -= flow
        gain[reached] += flow
        for j, i in zip(path, path[1:], strict=False):
            near[i][j] -= flow
            near[j][i] += flow


def main_text(html: str, weights: list[float]) -> str:
    """Text of the blocks labelled as content, one a line."""
    found = blocks(html)
    if not found:
        return ""
    gain = [sum(w * x for w, x in zip(weights, b.features, strict=True)) + SURROUNDINGS * b.place for b in found]
    edges = [(i, i + 1, FOLLOW) for i in range(len(found) - 1)]
    last: dict[int, int] = {}
    for i, b in enumerate(found):
        if b.parent in last:
            edges.append((last[b.parent], i, NEIGHBOUR))
        last[b.parent] = i
    return "\n".join(b.text for b, content in zip(found, minimum_cut(gain, edges), strict=True) if content)


def fit_weights(pages: DataFrame, html_col: str = "html", sample_pages: int = 1000) -> list[float]:
    """Learn from blocks whose elements say what they are how content looks when they do not.

    Logistic regression on the blocks of about ``sample_pages`` pages, at most
    200 of each, chosen by the hash of their text. Both kinds of block weigh
    the same.
    """
    def measure(texts: pa.Array) -> pa.Array:
        marked = ([b for b in blocks(t) if b.place] for t in texts.to_pylist())
        chosen = (sorted(found, key=lambda b: crc32(b.text.encode()))[:200] for found in marked)
        rows = [[[*b.features, float(b.place > 0)] for b in found] for found in chosen]
        return pa.array(rows, pa.list_(pa.list_(pa.float64())))

    sample = content_sample(pages, html_col, sample_pages)
    found = [x for r in sample.select(F.arrow_udf(measure, "array<array<double>>")("text").alias("x")).collect() for x in r.x]
    table = np.array(sorted(found)).reshape(-1, 7)
    x, y = table[:, :-1], table[:, -1]
    weights = np.array([-1.0, 1.5, -3.0, 1.0, 1.0, 0.5])
    if not 0 < y.sum() < len(y):
        return weights.tolist()
    share = np.where(y > 0, 0.5 / y.sum(), 0.5 / (len(y) - y.sum())) * len(y)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (share * (y - p)) - weights
        weights = weights + np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + np.eye(6), slope)
    return weights.tolist()


def extracted(html: Column, weights: list[float]) -> Column:
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py() or "", weights) for p in pages], pa.string())

    return F.arrow_udf(texts, "string")(html)


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", **options) -> DataFrame:
    """Main text of every page: id, address, ``text`` and ``n_chars``, one row per input row.

    Null and empty pages, and pages without content, have an empty text.
    Other columns are ignored.
    """
    text = extracted(F.col(html_col), fit_weights(pages, html_col, **options))
    return pages.select(id_col, url_col, text.alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))
