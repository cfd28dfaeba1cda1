"""A small forgiving HTML reader, and simple tree matching of two pages."""

from __future__ import annotations

import html
import re
import zlib

# Elements whose content is never text of the page.
_SKIPPED = "script|style|noscript|template|textarea|title|svg|iframe|select|button|object"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_SKIPPED})\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?/]?([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var wbr br".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements nested deeper than this count as part of the one at this depth, as in browsers.
DEEPEST = 150
# An opening tag ends an open element of the same group.
_ENDS = {tag: group for group in ({"p"}, {"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}, {"option"}) for tag in group}


class Node:
    """A block element: its label, the blocks of text directly in it, and its block children.

    ``parts`` holds texts and children in page order.
    """

    __slots__ = ("tag", "names", "parts")

    def __init__(self, tag: str, names: str):
        self.tag, self.names, self.parts = tag, names, []

    @property
    def label(self) -> str:
        return f"{self.tag} {self.names}".strip()


def _close(stack: list[Node], text: list[str], to: int) -> None:
    _flush(stack, text)
    del stack[to:]


def _flush(stack: list[Node], text: list[str]) -> None:
    block = " ".join(html.unescape("".join(text)).split())
    text.clear()
    if block:
        stack[-1].parts.append(block)


def parse(page: str) -> Node:
    """The tree of block elements. Inline elements only add their text; a line break counts as white space."""
    root = Node("page", "")
    stack, text, at = [root], [], 0
    for token in _TOKEN.finditer(page):
        text.append(page[at:token.start()])
        at = token.end()
        tag = (token[2] or "").lower()
        if not tag or token[0][1] in "!?":
            continue
        if tag in _INLINE:
            if tag == "br":
                text.append(" ")
            continue
        if token[0][1] == "/":
            open_at = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag), None)
            if open_at:
                _close(stack, text, open_at)
            else:
                _flush(stack, text)
            continue
        _flush(stack, text)
        ends = _ENDS.get(tag, ())
        if stack[-1].tag in ends or stack[-1].tag == "p":
            stack.pop()
        node = Node(tag, re.sub(r"\d+", "", " ".join(x.strip("\"'") for x in _NAMES.findall(token[3]))).lower())
        if len(stack) > DEEPEST:
            node.parts = stack[-1].parts
        else:
            stack[-1].parts.append(node)
        if tag not in _VOID:
            stack.append(node)
    text.append(page[at:])
    _flush(stack, text)
    return root


def checksum(node: Node) -> int:
    """Checksum of the text directly in the element, 0 without any."""
    own = 0
    for part in node.parts:
        if isinstance(part, str):
            own = zlib.crc32(part.encode("utf-8", "replace"), own or 1)
    return own


def outline(node: Node, members: dict[int, list[Node]] | None = None) -> list:
    """[label, checksums of the own texts, children], with runs of equal siblings folded into one.

    A folded run keeps one checksum per member with text, and it aligns lists of any length.
    ``members`` takes up the elements behind each entry of the outline, by the entry's identity.
    """
    children: list[list] = []
    for part in node.parts:
        if isinstance(part, str):
            continue
        child = outline(part, members)
        if children and _shape(children[-1]) == _shape(child):
            _fold(children[-1], child, members)
        else:
            children.append(child)
    own = checksum(node)
    tree = [node.label, [own] if own else [], children]
    if members is not None:
        members[id(tree)] = [node]
    return tree


def _shape(tree: list) -> tuple:
    return tree[0], tuple(map(_shape, tree[2]))


def _fold(into: list, other: list, members: dict[int, list[Node]] | None) -> None:
    into[1] += other[1]
    if members is not None:
        members[id(into)] += members.pop(id(other))
    for a, b in zip(into[2], other[2], strict=True):
        _fold(a, b, members)


def match(a: list, b: list) -> tuple[int, list[tuple[list, list]]]:
    """Simple tree matching: size of the largest ordered alignment of two outlines, and its node pairs."""
    if a[0] != b[0]:
        return 0, []
    best: list[list[tuple[int, list]]] = [[(0, [])] * (len(b[2]) + 1)]
    for x in a[2]:
        row = [(0, [])]
        for k, y in enumerate(b[2]):
            score, pairs = match(x, y)
            before = best[-1][k]
            row.append(max(best[-1][k + 1], row[k], (before[0] + score, before[1] + pairs), key=lambda z: z[0]))
        best.append(row)
    return best[-1][-1][0] + 1, [(a, b), *best[-1][-1][1]]


def numbered(tree: list) -> dict[int, int]:
    """Place of each node of an outline in document order, by identity."""
    places, queue = {}, [tree]
    while queue:
        node = queue.pop()
        places[id(node)] = len(places)
        queue.extend(reversed(node[2]))
    return places
