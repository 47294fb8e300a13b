"""A minimal HTML parser for finding elements and their text in the extraction jobs' Python workers.

Spark has no reader for non-XML markup. This parser tolerates unclosed and void tags, and ignores
elements and text inside scripts, styles and comments.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape

from terroir.functions.text import WHITE_SPACE

_TAG_BODY = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|(script|style)(?=[\s/>]){_TAG_BODY}.*?(?:</\1\b[^>]*+>|\Z)"
    rf"|(/?[a-z][^\s/>]*+{_TAG_BODY})>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
# Very long numeric entities can exceed Python's integer parsing limit, and are not valid code points anyway.
_OVERLONG_ENTITY = re.compile(r"&#[0-9]{100,};?")
_TAG_NAME = re.compile(r"/?([^\s/]+)", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# A block start tag closes an open paragraph, and an inline end tag never closes a block.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body dd div dl dt fieldset figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main nav ol p pre section table td th tr ul".split()
)
# Maps each start tag to the elements with optional end tags that it implicitly closes.
_IMPLIED_END_TAGS = dict.fromkeys(_BLOCK_TAGS, ("p",)) | {
    "li": ("p", "li"),
    **dict.fromkeys(("dd", "dt"), ("p", "dd", "dt")),
    **dict.fromkeys(("td", "th"), ("p", "td", "th")),
    "tr": ("p", "td", "th", "tr"),
}


@dataclass(slots=True)
class Element:
    """An HTML element, with the index ranges of its descendants and text nodes within the page."""

    tag: str
    attributes: dict[str, str]
    classes: list[str]
    first_child: int
    first_piece: int
    end_child: int | None = None
    end_piece: int | None = None


class Page:
    """A parsed HTML page, stored as flat lists of elements and text nodes in document order."""

    def __init__(self, html: str):
        tokens = _MARKUP.split(_OVERLONG_ENTITY.sub("\N{REPLACEMENT CHARACTER}", html))
        self._pieces: list[str] = tokens[::3]
        self.elements: list[Element] = _build_elements(tokens[2::3])

    def inside(self, element: Element) -> list[Element]:
        """Return all descendants of an element."""
        return self.elements[element.first_child : element.end_child]

    def text(self, element: Element | None) -> str | None:
        """Return an element's text with whitespace preserved and entities decoded."""
        return None if element is None else "".join(self._text_pieces(element))

    def trimmed_text(self, element: Element | None, separator: str) -> str | None:
        """Return an element's trimmed, non-empty text nodes, joined by `separator`."""
        if element is None:
            return None
        return separator.join(
            filter(
                None, [node.strip(WHITE_SPACE) for node in self._text_pieces(element)]
            )
        )

    def _text_pieces(self, element: Element) -> Iterable[str]:
        return map(unescape, self._pieces[element.first_piece : element.end_piece])


def filter_by_attribute(
    elements: list[Element], name: str, value: str
) -> list[Element]:
    """Return the elements whose attribute `name` equals `value`."""
    return [element for element in elements if element.attributes.get(name) == value]


def filter_by_class(
    elements: list[Element], class_name: str, tag: str | None = None
) -> list[Element]:
    """Return the elements with the given CSS class, optionally restricted to `tag`."""
    return [
        element
        for element in elements
        if class_name in element.classes and tag in (None, element.tag)
    ]


def first(elements: Iterable[Element]) -> Element | None:
    """Return the first element, or None if there are none."""
    return next(iter(elements), None)


def _build_elements(raw_tags: list[str | None]) -> list[Element]:
    """Build elements and their index ranges from a page's tags. Comments and scripts are None in `raw_tags`."""
    parsed_tags = {raw_tag: _parse_tag(raw_tag) for raw_tag in set(raw_tags) if raw_tag}
    elements, open_elements = [], []
    # Track the stack depths of open elements by tag, and of open blocks, so end tags never need to search the stack.
    tag_depths, block_depths = defaultdict(list), [-1]

    def close_tag(tag: str, text_index: int, across_blocks: bool = False) -> None:
        if tag_depths[tag] and (
            across_blocks or tag_depths[tag][-1] >= block_depths[-1]
        ):
            for _ in range(len(open_elements) - tag_depths[tag][-1]):
                element = open_elements.pop()
                element.end_child, element.end_piece = len(elements), text_index
                if tag_depths[element.tag].pop() == block_depths[-1]:
                    block_depths.pop()

    for text_index, raw_tag in enumerate(raw_tags, start=1):
        if not raw_tag:
            continue
        tag, attributes, classes, is_self_closing = parsed_tags[raw_tag]
        if raw_tag[0] == "/":
            close_tag(tag, text_index, tag in _BLOCK_TAGS)
            continue
        for implied_tag in _IMPLIED_END_TAGS.get(tag, ()):
            close_tag(implied_tag, text_index)
        elements.append(
            Element(tag, attributes, classes, len(elements) + 1, text_index)
        )
        tag_depths[tag].append(len(open_elements))
        if tag in _BLOCK_TAGS:
            block_depths.append(len(open_elements))
        open_elements.append(elements[-1])
        if is_self_closing:
            close_tag(tag, text_index)
    return elements


def _parse_tag(raw_tag: str) -> tuple[str, dict[str, str], list[str], bool]:
    name_match = _TAG_NAME.match(raw_tag)
    attributes, unquoted = {}, ""
    for attribute, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(
        raw_tag, name_match.end()
    ):
        attributes.setdefault(
            attribute.lower(), unescape(double_quoted or single_quoted or unquoted)
        )
    tag = name_match[1].lower()
    # A trailing slash after an unquoted attribute value is part of that value.
    return (
        tag,
        attributes,
        attributes.get("class", "").split(),
        tag in _VOID_TAGS or (raw_tag[-1] == "/" and not unquoted),
    )
