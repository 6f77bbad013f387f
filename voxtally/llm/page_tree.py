"""Web pages as small trees of block elements, and their alignment.

Siblings of one kind are one node, so a page has few nodes however many
paragraphs it holds.  Two trees are aligned by simple tree matching: the
largest set of node pairs of equal kind that keeps parents and order.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache

#: Elements that never hold a page's main text.
_NEVER = frozenset("head script style noscript template nav footer aside menu dialog iframe object svg canvas "
                   "button select textarea audio video".split())
_RAW = frozenset("script style noscript template iframe textarea title".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small "
                    "span strike strong sub sup time tt u var wbr link meta source".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an opening tag of the same group ends.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}
#: Words in class, id or role that mark what readers wrote.
_REPLIES = re.compile(r"(?<![a-z])(?:comments?|disqus|respond|replies)(?![a-z])", re.I)
#: Words there that mark what surrounds the main text, unless it is only said to have them.
_AROUND = re.compile(
    r"(?<![a-z])(?<!has[-_])(?<!with[-_])(?<!no[-_])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|notices?|popup|modal|overlay|"
    r"sidebar|share|sharing|social|related|newsletter|subscribe|breadcrumbs?|menu|nav|"
    r"navbar|navigation|footer|masthead|widget|toolbar|pagination|pager|login|search|contentinfo|complementary)(?![a-z])", re.I)
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+>|[^>]*>)|<[!?][^>]*>", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_DEEPEST = 100

Shape = tuple[tuple[int, str], ...]


def read_page(page: str | None) -> tuple[Shape, list[tuple[int, str]]]:
    """A page's tree, as (parent, kind) of each node, and its text blocks in
    page order with their nodes.  Kinds that begin with ``!`` surround the
    main text; those that begin with ``?`` do so unless they hold nearly all of
    it.  Elements nested more than 100 deep count to the hundredth, or to the
    one of them that surrounds the main text."""
    page = page or ""
    nodes, index = [(-1, "page")], {}
    blocks: list[tuple[int, str]] = []
    stack, parts = [("page", 0)], []
    opened: Counter[str] = Counter()

    def flush() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((stack[-1][1], text))
        parts.clear()

    def close(depth: int) -> None:
        opened.subtract(t for t, _ in stack[depth:])
        del stack[depth:]

    at = 0
    while True:
        found = _TOKEN.search(page, at)
        parts.append(page[at:found.start() if found else len(page)])
        if not found:
            break
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
        if tag in _RAW and not found[1]:
            end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in _INLINE or tag == "br":
            continue
        flush()
        if found[1]:
            if opened[tag] > 0:
                close(next(d for d in range(len(stack) - 1, 0, -1) if stack[d][0] == tag))
            continue
        if stack[-1][0] == "p":
            close(-1)
        ends = _ENDS.get(tag, ())
        while stack[-1][0] in ends:
            close(-1)
        if tag in _VOID:
            continue
        names = " ".join(n.strip("\"'") for n in _NAMES.findall(found[3]))
        named = tag not in ("html", "body", "article", "main")
        mark = ""
        if tag in _NEVER or named and _REPLIES.search(names) or tag == "header" and not (opened["article"] or opened["main"]):
            mark = "!"
        elif tag == "form" or named and tag != "header" and _AROUND.search(names):
            mark = "?"
        above = stack[-1][1]
        if len(stack) > _DEEPEST and (not mark or nodes[above][1][0] in "!?"):
            key = nodes[above]
        else:
            key = (above, mark + tag + "." * bool(names) + re.sub(r"[\d\s|,]+", " ", names).strip())
        if key not in index:
            index[key] = len(nodes)
            nodes.append(key)
        stack.append((tag, index[key]))
        opened[tag] += 1
    flush()
    return tuple(nodes), blocks


def surrounding(tree: Shape, wrappers: set[int] = frozenset()) -> list[bool]:
    """Which nodes surround the main text or lie in such nodes; ``wrappers``
    are marked so, but hold the main text."""
    out: list[bool] = []
    for i, (parent, kind) in enumerate(tree):
        out.append(kind[0] == "!" or kind[0] == "?" and i not in wrappers or parent >= 0 and out[parent])
    return out


def find_wrappers(tree: Shape, lengths: dict[int, int], share: float) -> set[int]:
    """The nodes marked ``?`` that hold at least this share of all text that may
    be main text, given the length of text in each node."""
    never = surrounding(tree, set(range(len(tree))))
    held = [0 if never[i] else lengths.get(i, 0) for i in range(len(tree))]
    for i in range(len(tree) - 1, 0, -1):
        held[tree[i][0]] += held[i]
    return {i for i, (_, kind) in enumerate(tree) if kind[0] == "?" and held[i] and held[i] >= share * held[0]}


@lru_cache(maxsize=4096)
def _paths(tree: Shape) -> frozenset[int]:
    paths: list[int] = []
    for parent, kind in tree:
        paths.append(hash((paths[parent] if parent >= 0 else 0, kind)))
    return frozenset(p for p, outside in zip(paths, surrounding(tree)) if not outside)


def likeness(page: Shape, other: Shape) -> float:
    """Share of the smaller tree's nodes that the other has at the same place,
    surroundings aside."""
    a, b = _paths(page), _paths(other)
    return len(a & b) / min(len(a), len(b))


def write_shape(shape: Shape) -> str:
    """A tree as text."""
    return "|".join(f"{parent},{kind}" for parent, kind in shape)


def read_shape(text: str) -> Shape:
    """The tree behind ``write_shape``."""
    return tuple((int(p), k) for p, _, k in (n.partition(",") for n in text.split("|")))


@lru_cache(maxsize=4096)
def align(page: Shape, other: Shape) -> tuple[int, ...]:
    """For each node of ``page`` its partner in ``other``, or -1."""
    below: list[list[list[int]]] = []
    for shape in (page, other):
        children: list[list[int]] = [[] for _ in shape]
        for i, (parent, _) in enumerate(shape):
            if parent >= 0:
                children[parent].append(i)
        below.append(children)
    memo: dict[tuple[int, int], tuple[int, list[tuple[int, int]]]] = {}

    def match(a: int, b: int) -> int:
        if page[a][1] != other[b][1]:
            return 0
        if (a, b) in memo:
            return memo[a, b][0]
        left, right = below[0][a], below[1][b]
        best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
        for i, x in enumerate(left, 1):
            for j, y in enumerate(right, 1):
                best[i][j] = max(best[i - 1][j], best[i][j - 1], best[i - 1][j - 1] + match(x, y))
        pairs, i, j = [], len(left), len(right)
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                pairs.append((left[i], right[j]))
        memo[a, b] = 1 + best[-1][-1], pairs
        return memo[a, b][0]

    out = [-1] * len(page)
    waiting = [(0, 0)] if match(0, 0) else []
    while waiting:
        a, b = waiting.pop()
        out[a] = b
        waiting += memo[a, b][1]
    return tuple(out)
