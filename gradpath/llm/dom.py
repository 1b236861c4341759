"""Block tree of an HTML page, with the features of its nodes."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|textarea|select|title|iframe)\b(?:\"[^\"]*\"|'[^']*'|[^'\"<>])*+>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:\"[^\"]*\"|'[^']*'|[^'\"<>])*+)>"
    r"|</?[a-zA-Z][^<>]*+(?=<)",  # a tag that ends before its >
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_UNFINISHED = re.compile(r"</?[a-zA-Z]")
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
LABEL = re.compile(r'\bdata-main="([01])"')

BLOCKS = frozenset(
    "address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr label legend li main menu nav ol option p pre section summary "
    "table tbody td tfoot th thead tr ul".split())
_VOID = frozenset("br hr img input link meta source area base col embed track wbr".split())
_CLOSED_BY = {"p": BLOCKS - {"button", "label"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
              "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
_FURNITURE = frozenset("nav header footer aside form menu dialog button fieldset".split())
_CONTENT = frozenset("article main".split())

# Parts of class, id and role names that sites give to page furniture and to the main text.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement alert author banner bar bio breadcrumb breadcrumbs button byline caption comment "
    "comments consent cookie cookies copyright disqus footer form gdpr header login masthead menu meta modal nav "
    "navbar navigation newsletter notice overlay pager pagination popup promo promoted recommended related "
    "replies reply search share sharing sidebar signup skip social sponsor sponsored subscribe tags "
    "teaser toolbar topbar tracking warning widget".split())
CONTENT_NAMES = frozenset("article body content entry main page post story text".split())

FEATURES = (
    "furniture tag", "content tag", "heading", "paragraph", "list", "own furniture names", "own content names",
    "furniture above", "content above", "text length", "link share", "text per tag", "depth", "siblings",
    "share of parent", "share of page", "place in page", "punctuation", "words per block", "like siblings",
)


@dataclass(slots=True)
class Node:
    tag: str
    parent: int
    depth: int
    bad: int = 0
    good: int = 0
    label: int | None = None
    chars: int = 0
    link_chars: int = 0
    marks: int = 0
    words: int = 0
    tags: int = 1
    runs: int = 0
    start: int = 0
    children: list[int] = field(default_factory=list)


def parse(page: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """(nodes, runs): the page's block elements in order, and its text runs with their nodes.

    Unclosed and stray tags are mended as browsers do in the common cases.  The
    time is in proportion to the page's length, also for broken pages.
    """
    nodes, runs = [Node("body", -1, 0)], []
    stack, links, pending, at = [0], 0, [], 0
    opened = Counter()  # tags on the stack

    def flush() -> None:
        text = " ".join(html.unescape("".join(pending)).split())
        pending.clear()
        if text:
            runs.append((stack[-1], text))

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            text = page[at : token.start()]
            pending.append(text)
            if links:
                nodes[stack[-1]].link_chars += len(text.strip())
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag == "a":
            links = 0 if token[2] else 1
        elif tag == "br":
            pending.append(" ")
        elif tag in BLOCKS and tag != "body":
            flush()
            if token[2]:
                while opened[tag]:
                    closed = nodes[stack.pop()].tag
                    opened[closed] -= 1
                    if closed == tag:
                        break
                continue
            if len(stack) > 1 and tag in _CLOSED_BY.get(nodes[stack[-1]].tag, ()):
                opened[nodes[stack.pop()].tag] -= 1
            node = Node(tag, stack[-1], len(stack))
            for value in _NAMES.finditer(token[4]):
                names = {x.lower() for x in _PART.findall(value[1] or value[2] or value[3] or "")}
                node.bad += len(names & FURNITURE_NAMES)
                node.good += len(names & CONTENT_NAMES)
            label = LABEL.search(token[4]) if "data-main" in token[4] else None
            node.label = int(label[1]) if label else nodes[stack[-1]].label
            nodes[stack[-1]].children.append(len(nodes))
            nodes.append(node)
            if tag not in _VOID:
                stack.append(len(nodes) - 1)
                opened[tag] += 1
        elif tag == "body":
            label = LABEL.search(token[4])
            nodes[0].label = int(label[1]) if label else nodes[0].label
        elif tag not in _VOID:
            nodes[stack[-1]].tags += 1
    unfinished = _UNFINISHED.search(page, max(at, page.rfind(">") + 1))
    pending.append(page[at : unfinished.start()] if unfinished else page[at:])
    flush()
    return nodes, runs


def features(nodes: list[Node], runs: list[tuple[int, str]]) -> np.ndarray:
    """A row of ``FEATURES`` for every node; text counts cover the node's subtree."""
    place = 0
    for owner, text in runs:
        node = nodes[owner]
        if not node.runs:
            node.start = place
        node.chars += len(text)
        node.runs += 1
        node.words += text.count(" ") + 1
        node.marks += sum(map(text.count, ".,;!?"))
        place += len(text)
    for node in reversed(nodes):
        if node.parent >= 0:
            above = nodes[node.parent]
            if node.runs and (not above.runs or node.start < above.start):
                above.start = node.start
            above.chars += node.chars
            above.link_chars += node.link_chars
            above.marks += node.marks
            above.words += node.words
            above.tags += node.tags
            above.runs += node.runs
    total = max(place, 1)
    rows, context = [], []
    for node in nodes:
        above = nodes[node.parent] if node.parent >= 0 else node
        bad_above, good_above = context[node.parent] if node.parent >= 0 else (0, 0)
        furniture, content = node.tag in _FURNITURE, node.tag in _CONTENT
        context.append((bad_above + furniture + (node.bad > 0), good_above + content + (node.good > 0)))
        chars = max(node.chars, 1)
        rows.append((
            furniture, content, node.tag[0] == "h" and node.tag[1:].isdigit(), node.tag in ("p", "blockquote", "pre"),
            node.tag in ("li", "ul", "ol", "dl"), node.bad, node.good, bad_above, good_above, chars, node.link_chars / chars,
            chars / node.tags, node.depth, len(above.children), node.chars / max(above.chars, 1), node.chars / total,
            node.start / total, node.marks / chars, node.words / max(node.runs, 1),
            sum(nodes[k].tag == node.tag for k in above.children[:50]),
        ))
    return np.array(rows, dtype=np.float64)
