"""Parse HTML into a tree of block elements whose leaves are blocks of visible text.

The parser tolerates any malformed markup: missing end tags are inferred, unmatched ones are ignored, and elements
still open at the end of input are closed. It runs in linear time and has no limit on nesting depth.
"""

from __future__ import annotations

import functools
import html
import re
from collections import defaultdict
from typing import NamedTuple

# Bit flags derived from a node's tag and attributes.
NODE_FLAGS = (
    TEXT,
    PARAGRAPH,
    TITLE,
    HEADING,
    LIST,
    ITEM,
    TABLE,
    ARTICLE,
    MAIN,
    HEADER,
    CLUTTER,
    CONTENT,
    CONTROLS,
    LINK,
    UNSEEN,
) = tuple(1 << bit for bit in range(15))

_BLOCK_TAG_FLAGS = {
    tag: flag
    for flag, tags in {
        PARAGRAPH: "blockquote figcaption p pre",
        TITLE: "h1",
        HEADING: "h2 h3 h4 h5 h6",
        LIST: "dl ol ul",
        ITEM: "dd dt li",
        TABLE: "caption table tbody td tfoot th thead tr",
        ARTICLE: "article",
        MAIN: "main",
        HEADER: "header",
        CLUTTER: "aside dialog fieldset footer form menu nav",
        0: "address center details div figure hgroup hr legend section summary",
    }.items()
    for tag in tags.split()
}
_VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist label object option select svg template video".split()
)
_CONTROL_TAGS = frozenset("button input select textarea".split())
# Open blocks that each start tag implicitly closes. Any block tag closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}
_TAGS_CLOSED_BY = {
    tag: frozenset(["p", *_IMPLIED_END_TAGS.get(tag, "").split()])
    for tag in _BLOCK_TAG_FLAGS
}

# Keywords in class names, ids and roles that indicate main content, headers and boilerplate.
_CONTENT_WORDS = frozenset(
    "article blog body content entry main post prose story text".split()
)
_HEADER_WORDS = frozenset("head header".split())
_CLUTTER_WORDS = frozenset(
    """ad ads adsbygoogle adv advert advertisement advertising adverts alert aside banner bottom breadcrumb breadcrumbs
    comment commentlist comments complementary consent contentinfo cookie cookies copyright crumbs dialog disclaimer
    discussion disqus feedback foot footer gdpr legal login masthead menu menubar modal nav navbar navigation newsletter
    notice notification overlay pager pagination paywall popular popup promo promoted promotion rail recommended
    related replies reply respond responses search share sharing side sidebar signup skip social sponsor sponsored
    subscribe subscription tags teaser toolbar topbar topnav trending widget widgets""".split()
)

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_TOKEN_RE = re.compile(
    rf"""((?:[^<]++|<(?![a-z/!?]))++)
    | <(script|style|title|textarea|noscript|iframe)(?![^\s/>]){_ATTRIBUTES_PATTERN}(?:(?<=/)>|.*?(?:</\2[^>]*+>?|\Z))
    | <(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?
    | <!--(?:-?>|.*?(?:--!?>|\Z)) | <[^>]*+>?""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_STATE_CLASS_RE = re.compile(r"(?<![\w-])(?:category|has|is|no|tag|with)[-_][\w-]+")
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Node(NamedTuple):
    """An element or text block. ``parent`` is an index into the page's node list, where index 0 is the root."""

    parent: int
    depth: int
    marks: int
    style: str
    text: str = ""
    link_chars: int = 0


class _OpenElement(NamedTuple):
    """An open element's tag, the node index of its nearest block, and the flags that its text inherits."""

    tag: str
    block: int
    marks: int


def parse_html(page: str) -> list[Node]:
    """Parse a page into nodes in document order, omitting elements without visible text."""
    builder = _DomBuilder()
    for text, _, closing, tag, attributes in _TOKEN_RE.findall(page):
        if text:
            builder.add_text(text)
        elif closing:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    return builder.finish()


class _DomBuilder:
    def __init__(self) -> None:
        self._nodes = [Node(0, 0, 0, "")]
        self._open = [_OpenElement("", 0, 0)]
        self._blocks = [0]
        self._places: defaultdict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = 0
        self._shared_marks = -1
        self._after_break = False

    def add_text(self, text: str) -> None:
        flags = self._open[-1].marks
        if flags & UNSEEN:
            return
        self._pieces.append(text := _unescape(text))
        if not text.isspace():
            self._link_chars += len(text.strip()) if flags & LINK else 0
            self._shared_marks, self._after_break = self._shared_marks & flags, False

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAG_FLAGS:
            self._end_text()
            while self._open[self._blocks[-1]].tag in _TAGS_CLOSED_BY[tag]:
                self._close_from(self._blocks[-1])
        elif tag == "br":
            self._break_line()
        elif tag == "a":
            self.end(tag)
        parent = self._open[-1]
        if tag in _CONTROL_TAGS:
            block = self._nodes[parent.block]
            self._nodes[parent.block] = block._replace(marks=block.marks | CONTROLS)
        if (
            tag in _VOID_TAGS
            or tag not in _BLOCK_TAG_FLAGS
            and attributes.endswith("/")
        ):
            return

        flags, style = _classify_element(tag, attributes)
        self._places[tag].append(len(self._open))
        if tag in _BLOCK_TAG_FLAGS:
            self._blocks.append(len(self._open))
            self._open.append(
                _OpenElement(
                    tag, len(self._nodes), (parent.marks | flags) & (LINK | UNSEEN)
                )
            )
            self._nodes.append(Node(parent.block, len(self._blocks) - 1, flags, style))
        else:
            self._open.append(_OpenElement(tag, parent.block, parent.marks | flags))

    def end(self, tag: str) -> None:
        stack_indices = self._places[tag]
        if stack_indices and (
            tag in _BLOCK_TAG_FLAGS
            or tag in _HIDDEN_TAGS
            or stack_indices[-1] > self._blocks[-1]
        ):
            self._close_from(stack_indices[-1])

    def finish(self) -> list[Node]:
        self._end_text()
        self._close_from(1)
        return self._nodes

    def _break_line(self) -> None:
        """Treat one ``<br>`` as whitespace and two in a row as a paragraph break."""
        if self._after_break:
            self._end_text()
        self._pieces.append(" ")
        self._after_break = True

    def _close_from(self, stack_index: int) -> None:
        while len(self._open) > stack_index:
            if self._blocks[-1] == len(self._open) - 1:
                self._end_text()
                self._blocks.pop()
                if self._open[-1].block == len(self._nodes) - 1:
                    self._nodes.pop()
            self._places[self._open.pop().tag].pop()

    def _end_text(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            flags = TEXT | self._shared_marks & CLUTTER
            link_chars = min(self._link_chars, len(text))
            self._nodes.append(
                Node(
                    self._open[-1].block, len(self._blocks), flags, "", text, link_chars
                )
            )
        self._pieces, self._link_chars, self._shared_marks = [], 0, -1


def _unescape(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # Character references with thousands of digits exceed Python's int parsing limit and are not valid code points.
        return html.unescape(re.sub(r"&#[0-9]{1000,};?", "�", text))


@functools.lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[int, str]:
    """Return an element's flags and style key (tag and first class), which siblings from the same template share."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_RE.findall(attributes)
    }
    names = _STATE_CLASS_RE.sub(
        "",
        " ".join(attrs.get(name, "") for name in ("class", "id", "role", "itemprop")),
    )
    words = {word.lower() for word in _NAME_WORD_RE.findall(names)}
    flag_conditions = {
        CONTENT: words & _CONTENT_WORDS,
        HEADER: words & _HEADER_WORDS,
        CLUTTER: words & _CLUTTER_WORDS,
        LINK: tag == "a" and "href" in attrs,
        UNSEEN: tag in _HIDDEN_TAGS
        or "hidden" in attrs
        or _HIDDEN_STYLE_RE.search(attrs.get("style", "")),
    }
    flags = _BLOCK_TAG_FLAGS.get(tag, 0) | sum(
        flag for flag, applies in flag_conditions.items() if applies
    )
    return flags, " ".join([tag, *attrs.get("class", "").split()[:1]])
