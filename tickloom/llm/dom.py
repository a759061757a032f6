"""A lenient parser that reduces HTML to a tree of block elements and their text."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

# Block elements that contain text, and layout containers for other blocks. All other elements are treated as inline.
TEXT_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote ul ol dl figure figcaption caption summary".split()
)
LAYOUT_TAGS = frozenset(
    "div section article main nav aside header footer form fieldset dialog menu address center details hgroup "
    "table thead tbody tfoot tr td th".split()
)
# Elements whose content is never rendered as page text.
_SKIPPED_TAGS = frozenset(
    "script style title textarea noscript template iframe svg select button object canvas video audio".split()
)
# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search for them.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
# Elements nested deeper than this only act as block separators. Their text is preserved.
_MAX_DEPTH = 100

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"<(?:(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)|!--.*?(?:-->|\Z)|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
_SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE) for tag in _SKIPPED_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# A decimal character reference. Eight digits already exceed the Unicode range, and int() rejects thousands of digits.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_NOT_DISPLAYED = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class TextBlock:
    """Text between two block boundaries, with the number of characters inside links."""

    text: str
    link_chars: int

    @property
    def prose(self) -> int:
        """The number of characters outside links, or 0 if links make up at least half of the block."""
        return (
            len(self.text) - self.link_chars
            if 2 * self.link_chars < len(self.text)
            else 0
        )


@dataclass(slots=True)
class Element:
    """A block element. `names` holds its classes, id and role, each split into lowercase words with digits removed."""

    tag: str
    names: tuple[tuple[str, ...], ...] = ()
    is_hidden: bool = False
    children: list[Element | TextBlock] = field(default_factory=list)


def parse_html(source: str) -> Element:
    """Parse any text as HTML. Missing end tags are implied, unmatched ones are ignored, and `<br>` ends a block."""
    source = _DECIMAL_REFERENCE.sub(r"&#\1", source)
    stack, text_parts = [Element("body")], []
    position, link_chars, in_link, unclosed_tags = 0, 0, False, set()

    def flush_block() -> None:
        nonlocal link_chars
        if text := " ".join("".join(text_parts).split()):
            stack[-1].children.append(TextBlock(text, min(link_chars, len(text))))
        text_parts.clear()
        link_chars = 0

    while position < len(source):
        markup = _MARKUP.search(source, position)
        if text := source[position : markup.start() if markup else None]:
            text_parts.append(html.unescape(text))
            link_chars += len(text) * in_link
        if not markup:
            break
        position = markup.end()
        is_end_tag, tag, attributes = markup.groups("")
        tag = tag.lower()
        if tag in TEXT_TAGS or tag in LAYOUT_TAGS:
            if text_parts:
                flush_block()
            if is_end_tag:
                in_link = False
                _close_element(stack, {tag}, ())
            else:
                _open_element(
                    stack,
                    (
                        Element(tag, *_parse_attributes(attributes))
                        if attributes
                        else Element(tag)
                    ),
                )
        elif tag == "a":
            in_link = not is_end_tag
        elif tag in ("br", "hr"):
            flush_block()
        elif (
            tag in _SKIPPED_TAG_END_PATTERNS
            and not is_end_tag
            and not attributes.endswith("/")
            and tag not in unclosed_tags
        ):
            if end_match := _SKIPPED_TAG_END_PATTERNS[tag].search(source, position):
                position = end_match.end()
            elif tag in ("script", "style"):
                break
            else:
                unclosed_tags.add(tag)
    flush_block()
    return stack[0]


def _open_element(stack: list[Element], element: Element) -> None:
    if stack[-1].tag in ("p", "h1", "h2", "h3", "h4", "h5", "h6"):
        stack.pop()
    if element.tag in _IMPLIED_END_TAGS:
        _close_element(stack, *_IMPLIED_END_TAGS[element.tag])
    if len(stack) < _MAX_DEPTH:
        stack[-1].children.append(element)
        stack.append(element)


def _close_element(
    stack: list[Element], tags: set[str], boundary_tags: set[str] | tuple[()]
) -> None:
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag in tags:
            del stack[depth:]
            return
        if stack[depth].tag in boundary_tags:
            return


def _parse_attributes(attributes: str) -> tuple[tuple[tuple[str, ...], ...], bool]:
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(key, "") for key in ("class", "id", "role")).split()
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _NOT_DISPLAYED.search(values.get("style", ""))
    )
    return tuple(
        tuple(part.lower() for part in _NAME_PARTS.findall(name)) for name in names
    ), bool(is_hidden)
