"""A small HTML tree for locating nodes inside extraction tasks.

Pages are parsed with the standard library's ``html.parser`` tokenizer and no HTML5
repair: void elements close at once, an end tag closes back to its nearest open match,
stray end tags are ignored. ``script`` and ``style`` hold raw text, never elements, and
their text, like comments, is not part of any element's text. Entities are decoded.

This module only finds nodes and reads their text; it is a per-page helper that runs
inside Spark tasks (see :mod:`outletlens.operators.extract`).
"""

from __future__ import annotations

from html.parser import HTMLParser
from typing import Callable, Iterator

#: Elements that never have content, closed as soon as they open.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
#: Elements whose content is raw text, excluded from element text.
RAW_TEXT_TAGS = frozenset(("script", "style"))

class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    # attributes -------------------------------------------------------------
    def get(self, name: str, default=None):
        return self.attrs.get(name, default)

    def class_tokens(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def has_class(self, token: str) -> bool:
        return token in self.class_tokens()

    def class_is(self, value: str) -> bool:
        """The whole class list equals ``value``, tokens in order."""
        return "class" in self.attrs and " ".join(self.class_tokens()) == value

    def class_contains(self, fragment: str) -> bool:
        return fragment in " ".join(self.class_tokens())

    # navigation ---------------------------------------------------------------
    def descendants(self) -> Iterator["Element"]:
        """Descendant elements in document order, the node itself excluded."""
        stack = list(reversed([c for c in self.children if isinstance(c, Element)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Element)]))

    def find(self, pred: Callable[["Element"], bool]) -> "Element | None":
        for node in self.descendants():
            if pred(node):
                return node
        return None

    def find_all(self, pred: Callable[["Element"], bool]) -> list["Element"]:
        return [node for node in self.descendants() if pred(node)]

    def next_sibling(self):
        """The node right after this one under the same parent (text or element), or None."""
        if self.parent is None:
            return None
        siblings = self.parent.children
        for i, node in enumerate(siblings):
            if node is self:
                return siblings[i + 1] if i + 1 < len(siblings) else None
        return None

    # text ---------------------------------------------------------------------
    def text_nodes(self) -> list[str]:
        """Descendant text nodes in document order."""
        out: list[str] = []
        stack = self.children[::-1]
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                stack.extend(reversed(node.children))
            else:
                out.append(node)
        return out

    def text(self) -> str:
        """All descendant text joined with nothing."""
        return "".join(self.text_nodes())


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.stack = [self.root]
        self.pieces: list[str] = []

    def end_text(self, *_):
        """Close the text node being read: the tokenizer hands out text with a bare ``<`` in pieces."""
        if self.pieces:
            self.stack[-1].children.append("".join(self.pieces))
            self.pieces = []

    handle_comment = handle_decl = handle_pi = unknown_decl = end_text

    def parse_marked_section(self, i, report=1):
        """Skip ``<![...]>``, whatever it holds; the tokenizer refuses unknown names."""
        self.end_text()
        end = self.rawdata.find("]>", i)
        return end + 2 if end >= 0 else self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def close(self):
        super().close()
        self.end_text()

    def handle_starttag(self, tag, attrs):
        self.end_text()
        parent = self.stack[-1]
        values = {}
        for name, value in attrs:
            values[name] = "" if value is None else value
        node = Element(tag, values, parent)
        parent.children.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self.end_text()
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return
        # a stray end tag closes nothing

    def handle_data(self, data):
        if self.stack[-1].tag not in RAW_TEXT_TAGS:
            self.pieces.append(data)


def parse_html(html: str) -> Element:
    """Parse a page into a tree whose root is a ``#document`` node."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


# predicates -------------------------------------------------------------------

def tag_is(tag: str) -> Callable[[Element], bool]:
    return lambda e: e.tag == tag


def tag_class(tag: str | None, token: str) -> Callable[[Element], bool]:
    """Element (of any tag when ``tag`` is None) having ``token`` among its classes."""
    if tag is None:
        return lambda e: e.has_class(token)
    return lambda e: e.tag == tag and e.has_class(token)


def tag_class_is(tag: str | None, value: str) -> Callable[[Element], bool]:
    """Element whose whole class list equals ``value``."""
    if tag is None:
        return lambda e: e.class_is(value)
    return lambda e: e.tag == tag and e.class_is(value)


def strip(text: str) -> str:
    """Trim Unicode whitespace at both ends (same set as the native ``strip_text``)."""
    return text.strip()


def collapse(text: str) -> str:
    """Whitespace runs to one space, ends trimmed (same as native ``collapse_whitespace``)."""
    return " ".join(text.split())
