"""A small document tree for captured HTML, built on the standard library.

Extraction jobs parse each page inside a Spark task (one call per page, in
Arrow batches).  The tree is deliberately tiny: elements with attributes,
children (elements and text strings), a parent link and source offsets, so
that jobs can ask for "the first text node", "the full text" or "the exact
source slice" of an element.

Browsers and lenient parsers repair broken markup; the rules kept here are the
ones the captured pages need: void elements never open, an open ``p`` is
closed by a block-level start tag, ``li``/``dt``/``dd``/``tr``/``td`` close
their open siblings, an end tag closes everything opened after its match and
an end tag with no open match is ignored.  ``script`` and ``style`` content is
raw text, so a ``</p>`` inside a script does not close anything.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

_NEWLINE = re.compile("\n")

# Elements that never have content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)

# Start tags that close an open <p>.
CLOSES_P = frozenset(
    "address article aside blockquote details dialog div dl fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul".split()
)

# Elements a search for an open <p>, <li>, ... does not look past.
SCOPE_TAGS = frozenset("html body table td th button object template".split())

# Start tag -> (tags it closes when open, tags that bound the search).
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table", "tbody", "thead", "tfoot"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select", "datalist"}),
}


class Node:
    """One element: tag, attributes, children, parent and source offsets."""

    __slots__ = ("tag", "attrs", "children", "parent", "inner_start", "inner_end")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None", inner_start: int):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent
        self.inner_start = inner_start
        self.inner_end = inner_start

    def get(self, name: str, default=None):
        return self.attrs.get(name, default)

    @property
    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def elements(self) -> list["Node"]:
        return [c for c in self.children if isinstance(c, Node)]

    def __repr__(self) -> str:
        return f"<{self.tag} {self.attrs}>"


class _TreeBuilder(HTMLParser):
    def __init__(self, text: str):
        super().__init__(convert_charrefs=True)
        self.text = text
        self.line_starts = [0]
        self.line_starts.extend(m.end() for m in _NEWLINE.finditer(text))
        self.root = Node("#document", {}, None, 0)
        self.stack = [self.root]
        self.after_comment = None

    def _offset(self) -> int:
        line, col = self.getpos()
        return self.line_starts[line - 1] + col

    def _close_to(self, index: int, at: int) -> None:
        while len(self.stack) > index:
            node = self.stack.pop()
            node.inner_end = at

    def _find_open(self, tags, bounds) -> int:
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag in tags:
                return i
            if tag in bounds or tag in SCOPE_TAGS:
                return -1
        return -1

    def handle_starttag(self, tag, attrs):
        start = self._offset()
        if tag in CLOSES_P:
            i = self._find_open({"p"}, ())
            if i > 0:
                self._close_to(i, start)
        rule = IMPLIED_END.get(tag)
        if rule is not None:
            i = self._find_open(*rule)
            if i > 0:
                self._close_to(i, start)
        values = {}
        for name, value in attrs:
            if name not in values:
                values[name] = value if value is not None else ""
        end = start + len(self.get_starttag_text() or "")
        node = Node(tag, values, self.stack[-1], end)
        self.stack[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self.stack[-1].tag == tag:
            self.stack[-1].inner_end = self.stack[-1].inner_start
            self.stack.pop()

    def handle_endtag(self, tag):
        at = self._offset()
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                self._close_to(i, at)
                return

    def handle_data(self, data):
        children = self.stack[-1].children
        if children and isinstance(children[-1], str) and self.after_comment is not self.stack[-1]:
            children[-1] += data
        else:
            children.append(data)
        self.after_comment = None

    def handle_comment(self, data):
        """A comment ends the text node before it."""
        self.after_comment = self.stack[-1]

    def finish(self) -> Node:
        self.close()
        self._close_to(1, len(self.text))
        self.root.inner_end = len(self.text)
        return self.root


def parse(text: str) -> Node:
    """Build the tree of one page; never raises on broken markup."""
    builder = _TreeBuilder(text)
    builder.feed(text)
    return builder.finish()


def iter_elements(node: Node):
    """Descendant elements of ``node`` in document order (``node`` excluded)."""
    stack = list(reversed(node.elements()))
    while stack:
        current = stack.pop()
        yield current
        children = current.elements()
        if children:
            stack.extend(reversed(children))


def find_all(node: Node, pred) -> list[Node]:
    return [e for e in iter_elements(node) if pred(e)]


def find_first(node: Node, pred) -> Node | None:
    for e in iter_elements(node):
        if pred(e):
            return e
    return None


def ancestors(node: Node):
    current = node.parent
    while current is not None and current.tag != "#document":
        yield current
        current = current.parent


def full_text(node: Node, skip: frozenset = frozenset()) -> str:
    """All descendant text in document order; ``skip`` names elements left out."""
    parts: list[str] = []
    stack = [node]
    while stack:
        current = stack.pop()
        if isinstance(current, str):
            parts.append(current)
        elif current is node or current.tag not in skip:
            stack.extend(reversed(current.children))
    return "".join(parts)


def own_text(node: Node) -> str | None:
    """The first text node directly inside ``node``."""
    for child in node.children:
        if isinstance(child, str):
            return child
    return None


def text_nodes(node: Node) -> list[str]:
    """The text nodes directly inside ``node``."""
    return [c for c in node.children if isinstance(c, str)]


def text_before_first_child(node: Node) -> str | None:
    """Text of ``node`` that comes before its first child element."""
    first = node.children[0] if node.children else None
    return first if isinstance(first, str) else None


def inner_html(text: str, node: Node) -> str:
    return text[node.inner_start:node.inner_end]


# Class predicates: the three match modes the sites' selectors use.
def has_class_token(name: str):
    return lambda e: name in e.classes


def has_class_exact(value: str):
    return lambda e: e.attrs.get("class") == value


def has_class_containing(part: str):
    return lambda e: part in (e.attrs.get("class") or "")


def is_tag(tag: str, pred=None):
    if pred is None:
        return lambda e: e.tag == tag
    return lambda e: e.tag == tag and pred(e)
