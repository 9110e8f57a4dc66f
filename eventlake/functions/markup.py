"""A small HTML reader on the standard library's ``html.parser``.

Spark has no HTML tokenizer, and ``xpath`` functions reject ordinary,
unclosed HTML.  This module turns one document into a light element tree so
the feed jobs can pick elements (cards, microdata scopes, script blocks) and
their text.  It runs inside Arrow-batched tasks; every rule that decides a
listing's values stays in Spark column expressions.

Tree rules follow common lenient HTML readers: an end tag closes the most
recent open element of that name (stray end tags are ignored), void elements
close at once, and text inside ``script``, ``style``, ``template``, ``rt`` and
``rp`` or in comments never counts as visible text.
"""

from __future__ import annotations

import html
import re
from html.parser import HTMLParser
from urllib.parse import unquote

# Elements that never have content.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source track wbr "
    "basefont bgsound command frame image isindex nextid spacer".split()
)
# Elements whose text is not part of the visible text of a page.
HIDDEN_TEXT_ELEMENTS = frozenset(["script", "style", "template", "rt", "rp"])


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: "Element | None") -> None:
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    # -- navigation -------------------------------------------------------
    def descendants(self):
        """Elements below this one in document order (this one excluded)."""
        stack = [iter(self.children)]
        while stack:
            for child in stack[-1]:
                if isinstance(child, Element):
                    yield child
                    stack.append(iter(child.children))
                    break
            else:
                stack.pop()

    def ancestors(self):
        node = self.parent
        while node is not None:
            yield node
            node = node.parent

    def find(self, predicate) -> "Element | None":
        for el in self.descendants():
            if predicate(el):
                return el
        return None

    def find_all(self, predicate) -> list["Element"]:
        return [el for el in self.descendants() if predicate(el)]

    # -- attributes -------------------------------------------------------
    def classes(self) -> list[str]:
        return self.attrs.get("class", "").split()

    def has_class(self, name: str) -> bool:
        return name in self.classes()

    # -- text -------------------------------------------------------------
    def text_pieces(self) -> list[str]:
        pieces: list[str] = []
        stack = [iter(self.children)]
        while stack:
            for child in stack[-1]:
                if isinstance(child, Element):
                    stack.append(iter(child.children))
                    break
                if isinstance(child, str) and not isinstance(child, HiddenText):
                    pieces.append(child)
            else:
                stack.pop()
        return pieces

    def text(self, separator: str = " ") -> str:
        """Visible text of this element, pieces joined by ``separator``."""
        return separator.join(self.text_pieces())

    def string(self) -> str | None:
        """The element's content when it is a single run of text (raw for scripts)."""
        if len(self.children) == 1 and isinstance(self.children[0], str):
            return str(self.children[0])
        if len(self.children) == 1 and isinstance(self.children[0], Element):
            return self.children[0].string()
        return None


class HiddenText(str):
    """Text that is kept in the tree but is not visible text."""


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("[document]", {}, None)
        self.open: list[Element] = [self.root]
        self.pending: list[str] = []

    def _flush(self) -> None:
        if self.pending:
            text = "".join(self.pending)
            self.pending = []
            current = self.open[-1]
            hidden = any(el.tag in HIDDEN_TEXT_ELEMENTS for el in self.open)
            current.children.append(HiddenText(text) if hidden else text)

    def handle_starttag(self, tag, attrs):
        self._flush()
        attr_map: dict[str, str] = {}
        for key, value in attrs:
            attr_map[key] = "" if value is None else value
        el = Element(tag, attr_map, self.open[-1])
        self.open[-1].children.append(el)
        if tag in VOID_ELEMENTS:
            return
        self.open.append(el)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self._flush()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        self.pending.append(data)

    def handle_comment(self, data):  # like a declaration, not text, but it parts the text around it
        self._flush()

    handle_decl = handle_pi = unknown_decl = handle_comment

    def close(self):
        super().close()
        self._flush()


def parse_html(document: str) -> Element:
    """Parse a possibly broken HTML document into an element tree."""
    builder = _TreeBuilder()
    try:
        builder.feed(document)
        builder.close()
    except Exception:  # a malformed tail leaves the tree read so far
        builder._flush()
    return builder.root


class _TextCollector(HTMLParser):
    """Visible text pieces of a document, in order, without building a tree.

    Follows the same open-element rules as the tree builder, so the pieces
    (and which of them are hidden) are exactly those of ``parse_html(doc).text()``.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[str] = []
        self.hidden_depth = 0
        self.pieces: list[str] = []
        self.pending: list[str] = []

    def _flush(self) -> None:
        if self.pending:
            if not self.hidden_depth:
                self.pieces.append("".join(self.pending))
            self.pending = []

    def handle_starttag(self, tag, attrs):
        self._flush()
        if tag in VOID_ELEMENTS:
            return
        self.open.append(tag)
        if tag in HIDDEN_TEXT_ELEMENTS:
            self.hidden_depth += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self._flush()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i] == tag:
                closed = self.open[i:]
                del self.open[i:]
                self.hidden_depth -= sum(1 for t in closed if t in HIDDEN_TEXT_ELEMENTS)
                return

    def handle_data(self, data):
        self.pending.append(data)

    def handle_comment(self, data):  # like a declaration, not text, but it parts the text around it
        self._flush()

    handle_decl = handle_pi = unknown_decl = handle_comment

    def close(self):
        super().close()
        self._flush()


# Tags that only part or format visible text, with at most quoted attributes.
TEXT_TAG = re.compile(
    r"</?(?:a|b|br|div|em|h[1-6]|i|li|ol|p|span|strong|td|tr|u|ul)(?: [a-zA-Z][a-zA-Z-]*=\"[^\"<>]*\")* ?/?>"
)


def visible_text(document: str) -> str:
    """All visible text pieces of an HTML fragment joined by one space."""
    pieces = TEXT_TAG.split(document)
    if not any("<" in piece for piece in pieces):  # nothing is hidden, so the text is what the tags part
        return " ".join([html.unescape(piece) for piece in pieces if piece])
    collector = _TextCollector()
    try:
        collector.feed(document)
        collector.close()
    except Exception:  # a malformed tail leaves the text read so far
        collector._flush()
    return " ".join(collector.pieces)


def markup_to_text(value: str | None) -> str | None:
    """Percent-decode (``+`` stays), read as HTML and decode entities once more.

    Returns the joined text before white-space cleaning; ``None`` for a null
    or empty input.
    """
    if not value:
        return None
    return html.unescape(visible_text(unquote(value)))


def decode_entities(value: str | None) -> str | None:
    """Decode HTML character references the way an HTML5 parser accepts them."""
    if value is None:
        return None
    return html.unescape(value)
