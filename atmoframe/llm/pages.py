"""Extract the main text of web pages with boosted trees over the features of DOM nodes."""

from __future__ import annotations

import html
import math
import random
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The inside of a tag.  A quote counts only where it opens a whole attribute value; elsewhere it is a character like others.
INSIDE = r"""(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+"""

#: Comments, declarations, elements whose content is no text, and tags.  Of those elements only an svg can close itself.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<svg(?=[\s/])[^>]*+(?<=/)>"
    rf"|<(script|style|noscript|template|textarea|svg|title|select|iframe)(?=[\s/>]){INSIDE}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][a-z0-9:-]*+)({INSIDE}|[^>]*+)>", re.I | re.S)

#: What the end of a page can cut short: a tag, or a comment or element whose content is no text.
UNFINISHED = re.compile(r"<[a-z/!?]", re.I)
CLOSED = re.compile(r"(?:--|</[a-z]+\s*)>\Z", re.I)

#: Elements that start a block of text; all others run on within one.
BLOCKS = frozenset("""html head body main article section div nav header footer aside form fieldset ul ol li dl dt dd table thead
tbody tfoot tr td th caption h1 h2 h3 h4 h5 h6 p blockquote pre figure figcaption address details summary dialog menu hr
button center""".split())

#: A start tag of the key closes an open element of the values within the same list, table or text.
CLOSES = {t: ("p",) for t in BLOCKS - {"button"}} | {
    "li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"), "tr": ("tr", "td", "th", "p"), "td": ("td", "th", "p"),
    "th": ("td", "th", "p")}
#: Attribute words that point to the article and to what surrounds it.
MAIN_WORDS = frozenset("article articlebody content entry post story text body main prose page blog news copy read".split())
OTHER_WORDS = frozenset("""nav navbar navigation menu header masthead footer sidebar side aside rail ad ads advert advertisement
banner sponsor sponsored promo cookie cookies consent notice alert warning popup modal overlay comment comments reply replies
disqus discussion share sharing social related recommended more widget form login signup subscribe newsletter breadcrumb
breadcrumbs pagination pager toolbar copyright legal tags meta skip search""".split())
KINDS = ("article main", "nav menu", "header", "footer", "aside dialog", "form fieldset button", "p blockquote pre", "h1 h2 h3 h4 h5 h6",
         "ul ol li dl dt dd", "table tbody tr td th", "div section")
KIND = {tag: i for i, tags in enumerate(KINDS) for tag in tags.split()}

#: Log probability of deciding nothing about a node.
UNDECIDED = math.log(0.5)


class Page:
    """The block elements of a page in page order, and its blocks of text with the element each lies in.

    Lists hold, for each element: tag, parent, depth, attribute words for and against the article, and the text
    characters, link characters and links directly in it.
    """

    def __init__(self, source: str) -> None:
        self.tag, self.parent, self.depth, self.words = ["html"], [0], [0], [(0, 0)]
        self.chars, self.linked, self.links, self.blocks = [0], [0], [0], []
        stack, run, in_link, last, open_tags = [0], [], False, 0, Counter()
        end = source.rfind(">") + 1  # no tag ends behind it, so none needs to be looked for there
        for m in MARKUP.finditer(source, 0, end):
            if m.start() > last:
                run.append(source[last:m.start()])
                if in_link:
                    self.linked[stack[-1]] += m.start() - last
            last = m.end()
            if not m[3]:
                if last == end and (m[1] or m[0].startswith("<!--")) and not CLOSED.search(m[0][-40:]):
                    last = len(source)
                continue
            tag = m[3].lower()
            if tag == "a":
                in_link = not m[2]
                self.links[stack[-1]] += in_link
            elif tag == "br":
                run.append(" ")
            elif tag in BLOCKS:
                self._end_block(stack[-1], run)
                in_link = False
                if m[2]:
                    while open_tags[tag]:
                        open_tags[closed := self.tag[stack.pop()]] -= 1
                        if closed == tag:
                            break
                    continue
                while len(stack) > 1 and self.tag[stack[-1]] in CLOSES.get(tag, ()):
                    open_tags[self.tag[stack.pop()]] -= 1
                if tag != "hr":
                    self.tag.append(tag)
                    self.parent.append(stack[-1])
                    self.depth.append(len(stack))
                    self.words.append(attribute_words(m[4]) if m[4] else (0, 0))
                    for x in (self.chars, self.linked, self.links):
                        x.append(0)
                    stack.append(len(self.tag) - 1)
                    open_tags[tag] += 1
        cut = UNFINISHED.search(source, max(last, end))
        run.append(source[last:cut.start() if cut else len(source)])
        self._end_block(stack[-1], run)

    def _end_block(self, at: int, run: list[str]) -> None:
        text = "".join(run)
        if text := " ".join((html.unescape(text) if "&" in text else text).split()):
            self.blocks.append((at, text))
            self.chars[at] += len(text)
        run.clear()


#: What is known of attributes met before; pages of a site share theirs.
KNOWN: dict[str, tuple[int, int]] = {}


def attribute_words(attributes: str) -> tuple[int, int]:
    """How many words of class, id and role point to the article, and how many to what surrounds it."""
    if attributes in KNOWN:
        return KNOWN[attributes]
    names = " ".join(re.findall(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", attributes, re.I))
    words = set(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", names).lower()))
    if len(KNOWN) >= 4096:
        KNOWN.clear()
    KNOWN[attributes] = len(words & MAIN_WORDS), len(words & OTHER_WORDS)
    return KNOWN[attributes]


def features(pages: list[Page]) -> np.ndarray:
    """For each node of all pages: kind, attribute words, those of its ancestors, depth, density of the subtree and siblings."""
    rows = []
    for x in pages:
        n, parent = len(x.tag), x.parent
        chars, linked, links, count = x.chars.copy(), x.linked.copy(), x.links.copy(), [1] * n
        for i in range(n - 1, 0, -1):
            p = parent[i]
            chars[p] += chars[i]
            linked[p] += linked[i]
            links[p] += links[i]
            count[p] += count[i]
        seen, place, above = [0] * n, [0] * n, [(0, 0, 0, 0)] * n
        for i in range(1, n):
            p = parent[i]
            place[i] = seen[p]
            seen[p] += 1
            a, kind, words = above[p], KIND.get(x.tag[p], len(KINDS)), x.words[p]
            above[i] = a[0] + words[0], a[1] + words[1], a[2] + (kind == 0), a[3] + (0 < kind < 6)
        rows += [(KIND.get(x.tag[i], len(KINDS)), *x.words[i], *above[i], x.depth[i], chars[i], linked[i], links[i], count[i],
                  chars[parent[i]], place[i], seen[parent[i]]) for i in range(n)]
    raw = np.array(rows, float)
    kinds, (size, linked, links, count, around, place, siblings) = raw[:, 0].astype(int), raw[:, 8:].T
    return np.hstack((np.eye(len(KINDS) + 1)[kinds], raw[:, 1:8], np.stack((
        np.log1p(size), np.log1p(size / count), linked / np.maximum(size, 1), links / count, size / np.maximum(around, 1),
        place / np.maximum(siblings, 1), np.minimum(siblings, 20)), 1)))


@dataclass
class Boosted:
    """Trees of equal depth: at each level below a node, ``x[feature] > cut`` leads to the right."""

    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    depth: int

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        out, rows = np.zeros(len(x)), np.arange(len(x))
        for feature, cut, leaf in self.trees:
            at = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                at = 2 * at + 1 + (x[rows, feature[at]] > cut[at])
            out += leaf[at - len(feature)]
        return out


def boost(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3, bins: int = 16) -> Boosted:
    """Fit trees one after another to the logistic loss that the earlier ones leave, with Newton steps in the leaves."""
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    level = np.stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T, strict=True)], 1)
    made, odds = [], np.zeros(len(x))
    for _ in range(trees):
        p = 1 / (1 + np.exp(-odds))
        pull, weight = y - p, p * (1 - p) + 1e-6
        inner = (1 << depth) - 1
        feature, cut, at = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(len(x), np.int64)
        for node in range(inner):
            rows = np.flatnonzero(at == node)
            best = 1e-6
            for f, e in enumerate(edges):
                g = np.cumsum(np.bincount(level[rows, f], pull[rows], len(e) + 1))
                h = np.cumsum(np.bincount(level[rows, f], weight[rows], len(e) + 1))
                gain = g[:-1] ** 2 / (h[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + 1) - g[-1] ** 2 / (h[-1] + 1)
                if len(e) and gain.max() > best:
                    best, feature[node], cut[node] = gain.max(), f, e[gain.argmax()]
            at[rows] = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
        leaf = np.bincount(at - inner, pull, inner + 1) / (np.bincount(at - inner, weight, inner + 1) + 1) * rate
        made.append((feature, cut, leaf))
        odds += leaf[at - inner]
    return Boosted(made, depth)


def decode(page: Page, odds: np.ndarray) -> list[bool]:
    """Which nodes are main text, so that the choices agree with the trees best and never contradict each other.

    Outside the article a node decides nothing, and text directly in it is left out.  Within the article all is main
    text but whole subtrees that are left out, and within those nothing is main text.
    """
    yes, no = (-np.logaddexp(0, -odds)).tolist(), (-np.logaddexp(0, odds)).tolist()
    out, inside = no.copy(), yes.copy()
    outside = [x if c else UNDECIDED for x, c in zip(no, page.chars, strict=True)]
    for i in range(len(no) - 1, 0, -1):  # a parent comes before its children
        p, a, b, c = page.parent[i], outside[i], inside[i], out[i]
        out[p] += c
        inside[p] += max(b, c)
        outside[p] += max(a, b, c)
    state: list[str] = []
    for i, p in enumerate(page.parent):
        above = state[p] if i else "outside"
        if above == "outside" and outside[i] > max(inside[i], out[i]):
            state.append("outside")
        else:
            state.append("main" if above != "out" and inside[i] > out[i] else "out")
    return [x == "main" for x in state]


def example_pages(n: int = 500, seed: int = 4) -> Iterator[str]:
    """Made-up pages in common layouts, to learn from: main text has words that start with m, all else words that start with x."""
    draw = random.Random(seed)

    def say(kind: str, least: int, most: int) -> str:
        return " ".join(kind + "".join(draw.choices("abcdeimnorst", k=draw.randint(1, 8))) for _ in range(draw.randint(least, most))) + "."

    def links(kind: str, k: int) -> str:
        return "<ul>" + "".join(f'<li><a href="/{i}">{say(kind, 1, 3)}</a></li>' for i in range(k)) + "</ul>"

    pick = draw.choice
    for _ in range(n):
        around = {
            "top": [f"<nav>{links('x', draw.randint(2, 9))}</nav>", f'<div class="{pick(["menu", "navbar", "top-nav", "breadcrumbs"])}">{links("x", 5)}</div>',
                    f"<header><h1>{say('x', 1, 4)}</h1><p>{say('x', 2, 9)}</p></header>", f'<div id="header"><p>{say("x", 1, 12)}</p></div>',
                    f'<div class="{pick(["ad", "ads", "advert", "banner", "sponsored"])}">{say("x", 3, 30)}</div>',
                    f'<div class="{pick(["cookie-notice", "notice", "consent", "alert"])}"><p>{say("x", 8, 40)}</p><button>{say("x", 1, 2)}</button></div>'],
            "in": [f'<div class="{pick(["ad", "advert", "promo"])}">{say("x", 3, 30)}</div>', f'<div class="{pick(["share", "social"])}">{links("x", 3)}</div>',
                   f"<aside><p>{say('x', 5, 40)}</p></aside>", f'<form action="/s"><p>{say("x", 2, 12)}</p><input name="q"></form>',
                   f'<div class="{pick(["related", "newsletter"])}"><h3>{say("x", 1, 3)}</h3><p>{say("x", 4, 30)}</p></div>'],
            "end": [f'<{(t := pick(["section", "div"]))} class="{pick(["comments", "comment-list", "replies"])}"><h2>{say("x", 1, 2)}</h2>'
                    + "".join(f'<div class="comment"><p>{say("x", 5, 60)}</p></div>' for _ in range(draw.randint(1, 5))) + f"</{t}>",
                    f'<{(t := pick(["aside", "div"]))} class="{pick(["sidebar", "side", "widget", "rail"])}"><h3>{say("x", 1, 3)}</h3><p>{say("x", 5, 50)}</p>{links("x", 4)}</{t}>',
                    f"<aside><h3>{say('x', 1, 3)}</h3><p>{say('x', 5, 60)}</p></aside>",
                    f"<footer>{say('x', 3, 40)}</footer>", f'<div class="footer"><p>{say("x", 3, 40)}</p></div>', f"<form><p>{say('x', 3, 20)}</p></form>"]}
        some = {k: [x for x in v if draw.random() < (0.15 if k == "in" else 0.4)] for k, v in around.items()}
        draw.shuffle(some["top"])
        parts = [f"<p>{say('m', 1, 120)}</p>" for _ in range(draw.randint(1, 9))]
        if draw.random() < 0.3:
            parts.append(f"<ul>{''.join(f'<li>{say("m", 2, 20)}</li>' for _ in range(3))}</ul>")
        if draw.random() < 0.2:
            parts.append(f"<blockquote>{say('m', 5, 30)}</blockquote><h2>{say('m', 2, 5)}</h2>")
        if draw.random() < 0.15:
            parts.append(f"<table><tr><td>{say('m', 1, 3)}</td><td>{say('m', 1, 3)}</td></tr></table>")
        for x in some["in"]:
            parts.insert(draw.randint(1, len(parts)), x)
        title = f"<h1>{say('m', 3, 12)}</h1>" if draw.random() < 0.8 else ""
        if draw.random() < 0.25:
            title = f"<header>{title}</header>" if title else ""
        start, end = pick([("<article>", "</article>")] * 3 + [("<main>", "</main>"), ("<main><article>", "</article></main>"),
                          ('<div class="content">', "</div>"), ('<div id="main"><div class="post">', "</div></div>"),
                          ('<div class="entry-content">', "</div>"), ('<section class="story">', "</section>"), ("<div>", "</div>")])
        wrap = pick([("", ""), ("", ""), ('<div id="page">', "</div>"), ('<div class="wrapper"><div>', "</div></div>")])
        yield (f"<html><head><title>{say('x', 2, 5)}</title></head><body>{wrap[0]}{''.join(some['top'])}{start}{title}{''.join(parts)}{end}"
               f"{''.join(some['end'])}{wrap[1]}</body></html>")


def learn(sources: Iterable[str]) -> Boosted:
    """Trees from pages whose main text has words that start with m, and other text words that start with x."""
    pages, labels = [Page(x) for x in sources], []
    for page in pages:
        held = np.zeros((len(page.tag), 2))
        for i, text in page.blocks:
            held[i, int(text.startswith("m"))] += 1
        for i in range(len(held) - 1, 0, -1):
            held[page.parent[i]] += held[i]
        labels.append(np.where(held.min(1) > 0, -1, np.where(held.max(1) > 0, held[:, 1] > 0, -1)))
    x, y = features(pages), np.concatenate(labels)  # -1: holds both kinds of text or none
    return boost(x[y >= 0], y[y >= 0].astype(float))


def extract(pages: DataFrame, trees: Boosted | None = None) -> DataFrame:
    """The main text of each page: page_id, url, text and n_chars.

    References are decoded, white space within a block becomes one space, and blocks are joined by one space in page
    order.  A null or empty page, and one without main text, has an empty text.  Each page is worked on whole and by
    itself; repeated pages are each extracted, and null ids and addresses stay null.
    """
    model = trees or learn(example_pages())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 500) for b in batches for i in range(0, b.num_rows, 500)):
            parsed = [Page(p or "") for p in batch.column("html").to_pylist()]
            odds = np.split(model.log_odds(features(parsed)), np.cumsum([len(p.tag) for p in parsed])[:-1])
            texts = []
            for page, o in zip(parsed, odds, strict=True):
                main = decode(page, o)
                texts.append(" ".join(text for i, text in page.blocks if main[i]))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    found = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(
        read, "page_id bigint, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))
