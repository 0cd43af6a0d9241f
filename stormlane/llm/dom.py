"""A lenient HTML parser that builds a tree of block elements and their visible text. Malformed input never raises."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

from stormlane.session import register_pickle_by_value

register_pickle_by_value(__name__)

# HTML tags grouped by their role in text extraction. Unlisted tags are treated as inline.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption caption address".split()
)
_CONTAINER_TAGS = frozenset(
    "div section article main table tbody thead tfoot tr td th center details summary".split()
)
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
_SKIPPED_TAGS = frozenset(
    "script style title noscript template textarea select button svg iframe object canvas".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}
_BLOCK_TAGS = PROSE_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS
# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies share sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
# Elements nested beyond this depth still split text blocks but are not added to the tree.
_MAX_DEPTH = 100

_MARKUP_RE = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*)>?|!--.*?(?:-->|\Z)|[!?/][^>]*>?)""",
    re.DOTALL,
)
_NAME_ATTRIBUTE_RE = re.compile(
    r"""\s(class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_HIDDEN_ATTRIBUTE_RE = re.compile(
    r"""display\s*:\s*none|(?:^|["'])\s*hidden(?:=|\s*/?$|\s+[\w-]+=)""", re.IGNORECASE
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?:[\s/][^>]*)?(?:>|\Z)", re.IGNORECASE)
    for tag in _SKIPPED_TAGS
}


class TextBlock(NamedTuple):
    """Text between two block boundaries, with its page, position and number of characters inside links."""

    page: int
    position: int
    text: str
    linked: int


class Element:
    """A block element.

    ``label`` is the tag plus its first class or id, with digits removed. ``is_furniture`` flags boilerplate.
    """

    __slots__ = ("tag", "label", "is_furniture", "children", "blocks")

    def __init__(self, tag: str, label: str, is_boilerplate: bool = False):
        self.tag = tag
        self.label = label
        self.is_furniture = is_boilerplate
        self.children: list[Element] = []
        self.blocks: list[TextBlock] = []


def parse_html(markup: str, page: int = 0) -> Element:
    """Parse a page into an element tree, decoding character references and collapsing whitespace."""
    stack, text_buffer = [Element("", "")], []
    link_chars, in_link, position, hidden_tag, unclosed_tags = 0, False, 0, None, set()

    def flush_block() -> None:
        nonlocal link_chars
        if text := " ".join("".join(text_buffer).split()):
            stack[-1].blocks.append(
                TextBlock(page, position, text, min(link_chars, len(text)))
            )
        text_buffer.clear()
        link_chars = 0

    while match := _MARKUP_RE.search(markup, position):
        start, end = match.span()
        if start > position and not hidden_tag:
            text_buffer.append(html.unescape(markup[position:start]))
            link_chars += in_link * (start - position)
        position = end
        closing, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag in _BLOCK_TAGS:
            hidden_tag = None
            if text_buffer:
                flush_block()
            if closing:
                in_link = False
                _close_element(stack, tag)
            else:
                _open_element(stack, tag, attributes)
        elif tag == "a":
            in_link = not closing and "href" in attributes.lower()
        elif tag == "br":
            text_buffer.append(" ")
        elif tag == "hr":
            flush_block()
        elif closing:
            hidden_tag = None if tag == hidden_tag else hidden_tag
        elif (
            tag in _SKIPPED_TAGS
            and tag not in unclosed_tags
            and not attributes.endswith("/")
        ):
            if end_tag := _END_TAG_PATTERNS[tag].search(markup, position):
                position = end_tag.end()
            elif tag in ("script", "style"):
                position = len(markup)
            else:
                unclosed_tags.add(tag)
        elif (
            attributes
            and tag not in _VOID_TAGS
            and _HIDDEN_ATTRIBUTE_RE.search(attributes)
        ):
            hidden_tag = hidden_tag or tag
    text_buffer.append(html.unescape(markup[position:]))
    position += 1
    flush_block()
    return stack[0]


def _open_element(stack: list[Element], tag: str, attributes: str) -> None:
    while stack[-1].tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
        stack.pop()
    if len(stack) > _MAX_DEPTH:
        return
    label = tag
    boilerplate_markers = {tag} & _BOILERPLATE_TAGS
    if attributes:
        values = [
            value.strip("\"' ").lower()
            for _, value in sorted(_NAME_ATTRIBUTE_RE.findall(attributes))
        ]
        if values and values[0]:
            label += "." + re.sub(r"\d+|\s.*", "", values[0])
            # Ignore names such as "has-sidebar", which describe the element's context rather than the element itself.
            filtered_names = re.sub(
                r"\b(has|with|no|tag|category)-\S+", "", " ".join(values)
            )
            boilerplate_markers |= _BOILERPLATE_NAMES.intersection(
                re.findall("[a-z]+", filtered_names)
            )
        if _HIDDEN_ATTRIBUTE_RE.search(attributes):
            boilerplate_markers.add("hidden")
    if boilerplate_markers == {"header"} and any(
        ancestor.tag == "article" for ancestor in stack
    ):
        # A header inside an article contains its title, so it is not boilerplate.
        boilerplate_markers.clear()
    element = Element(
        tag, label + "!" * bool(boilerplate_markers), bool(boilerplate_markers)
    )
    stack[-1].children.append(element)
    stack.append(element)


def _close_element(stack: list[Element], tag: str) -> None:
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag == tag:
            del stack[depth:]
            return
