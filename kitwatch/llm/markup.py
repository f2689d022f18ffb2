"""Strip the markup from a web page and return its text as lines separated by blank lines.

Each text block becomes one line. Blank lines replace the markup, so their count measures the
distance between two blocks. Elements marked as boilerplate, such as menus and ads, are removed
along with their text. Malformed markup is parsed in linear time, following browser behavior where
it affects the result.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

# HTML tags, grouped by how the parser treats them.
_RAW_TEXT_TAGS = "script style title textarea noscript noframes iframe".split()
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PROSE_TAGS = set("p h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = set("article body center div main section td".split())
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_WIDGET_TAGS = set(
    "audio button canvas datalist label object select svg template video".split()
)
_BLOCK_TAGS = (_PROSE_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS) | set(
    "address blockquote caption dd details dl dt fieldset figcaption figure hgroup hr legend li ol "
    "pre summary table th tr ul".split()
)
# Headings within the content, where a "header" class does not indicate boilerplate.
_HEADING_TAGS = set("caption dt h1 h2 h3 h4 h5 h6 summary th thead tr".split())
# Heading tags that usually act as the page header when outside an article or main element.
_PAGE_HEADING_TAGS = set("h1 tr".split())
# Source code tags, where a class such as "comment" is for syntax highlighting.
_CODE_TAGS = set("code pre".split())
# Maps a start tag to the open elements it implicitly closes, innermost first.
_IMPLIED_END_TAGS = {
    "a": ("a",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in a class, id or role that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner "
    "breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "copyright dialog footer gdpr header masthead menu menubar modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar".split()
)
# Prefixes of modifier classes, such as "has-sidebar", that do not indicate boilerplate.
_QUALIFIERS = set("category has no tag with without".split())

# A block with more than this fraction of its text in links is treated as a menu.
MAX_LINK_DENSITY = 0.7

# Unclosed constructs match to the end of the input, so no part of a page is scanned twice.
_REST_OF_TAG = r"""(?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?)?)*"""
_MARKUP = re.compile(
    rf"<(?:({'|'.join(_RAW_TEXT_TAGS)})(?=[\s/>]){_REST_OF_TAG}(?:(?<=/)>|.*?(?:</\1(?=[\s/>])[^>]*>?|\Z))"
    rf"|(/?)([a-z][^\s/>]*)({_REST_OF_TAG})>?"
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*|'[^']*|\S*)["']?)?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Truncate to eight digits: that already exceeds the Unicode range, and int() rejects thousands.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Line(NamedTuple):
    """A text block and the number of blank lines before it.

    ``strand`` is a grouping key shared by lines in the same container, or in sibling containers
    with the same tag and class. ``standing`` is the content priority: 2 inside an article, 1 inside
    the main element and 0 otherwise.
    """

    text: str
    blanks: int
    strand: object
    standing: int
    is_headline: bool


@dataclass(slots=True, eq=False)
class _Element:
    name: str
    parent: _Element | None = None
    # The nearest enclosing block tag, container and boilerplate element; each may be this element.
    block: str = ""
    division: _Element | None = None
    furniture: _Element | None = None
    strand: object = None
    standing: int = 0
    in_link: bool = False
    in_code: bool = False
    unseen: bool = False
    # Content stats: a container counts its own lines, and boilerplate counts all descendant text.
    lines: int = 0
    chars: int = 0
    holds_headline: bool = False


def strip_markup(page: str, border: int) -> list[Line]:
    """The lines of a page, with character references decoded and white space made single.

    ``border`` blank lines set an article apart, and so a division with several lines outside one.
    Markup inside an article leaves none.
    """
    blocks, boilerplate = _parse_blocks(page)
    stripped = _select_boilerplate(boilerplate, sum(len(text) for text, _, _ in blocks))
    lines, blanks = [], 0
    for text, link_chars, element in blocks:
        in_article = element.standing == 2
        is_boilerplate = element.furniture in stripped and not _is_article_headline(
            element, stripped
        )
        is_menu = link_chars > MAX_LINK_DENSITY * len(text) and not (
            in_article and element.block in _PROSE_TAGS
        )
        if not text:
            if element.parent.standing < 2:
                blanks += border if in_article or element.lines > 1 else 1
        elif is_boilerplate or is_menu:
            blanks += 0 if in_article else 1
        else:
            if lines and blanks and not in_article:
                blanks = _count_blank_lines_before(lines[-1], element, blanks, border)
            is_headline = element.block == "h1"
            lines.append(
                Line(text, blanks, element.strand, element.standing, is_headline)
            )
            blanks = 0
    return lines


def _count_blank_lines_before(
    prev_line: Line, element: _Element, blanks: int, border: int
) -> int:
    """Adjust the gap to keep a container's lines together and a headline with the text below it."""
    if element.strand == prev_line.strand and element.division.name not in ("", "body"):
        return 0
    if element.block == "h1":
        return border
    return 0 if prev_line.is_headline and blanks <= border + 1 else blanks


def _is_article_headline(element: _Element, stripped: set[_Element]) -> bool:
    """Return whether the element is the headline in an article's own header."""
    header_parent = element.furniture.parent
    return (
        element.block == "h1"
        and header_parent.standing == 2
        and header_parent.furniture not in stripped
    )


def _select_boilerplate(candidates: list[_Element], page_chars: int) -> set[_Element]:
    """Select the boilerplate elements to strip.

    A form, or a non-header element containing the headline, is kept if it wraps most of the page's
    text and is not inside a stripped element.
    """
    for element in reversed(candidates):
        if ancestor := element.parent.furniture:
            ancestor.chars += element.chars
            ancestor.holds_headline |= element.holds_headline
    stripped = set()
    for element in candidates:
        may_wrap_content = element.name == "form" or (
            element.holds_headline and element.name != "header"
        )
        if (
            element.parent.furniture in stripped
            or not may_wrap_content
            or 2 * element.chars <= page_chars
        ):
            stripped.add(element)
    return stripped


def _parse_blocks(page: str) -> tuple[list[tuple[str, int, _Element]], list[_Element]]:
    """Parse a page into ``(text, link_chars, element)`` blocks and a list of boilerplate elements.

    Container boundaries are emitted as blocks with empty text.
    """
    current = _Element("")
    current.division = current
    blocks, boilerplate, open_counts = [], [], Counter()
    text_buffer, link_chars, text_element = [], 0, current

    def flush_block() -> None:
        nonlocal link_chars
        if text := " ".join("".join(text_buffer).split()):
            blocks.append((text, link_chars, text_element))
            text_element.division.lines += 1
            if text_element.furniture:
                text_element.furniture.chars += len(text)
                text_element.furniture.holds_headline |= text_element.block == "h1"
        text_buffer.clear()
        link_chars = 0

    def close_element(name: str) -> None:
        nonlocal current
        while open_counts[name]:
            closed, current = current, current.parent
            open_counts[closed.name] -= 1
            if text_buffer and closed.name in _BLOCK_TAGS:
                flush_block()
            if closed.division is closed:
                blocks.append(("", 0, closed))
            if closed.name == name:
                return

    parts = _MARKUP.split(page)
    tags = zip(parts[2::5], parts[3::5], parts[4::5])
    for text, (is_end_tag, name, attributes) in zip(
        parts[::5], [*tags, (None, None, None)]
    ):
        if text and not current.unseen:
            if "&" in text:
                text = html.unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text))
            text_buffer.append(text)
            link_chars += len(text.strip()) if current.in_link else 0
            text_element = current
        if not name:
            continue
        name = name.lower()
        if text_buffer and (name in _BLOCK_TAGS or name == "br"):
            flush_block()
        if is_end_tag:
            close_element(name)
            continue
        if name in _BLOCK_TAGS and current.block in _PROSE_TAGS:
            close_element(current.block)
        for implied_tag in _IMPLIED_END_TAGS.get(name, ()):
            if implied_tag in (current.name, current.block):
                close_element(implied_tag)
        if name not in _VOID_TAGS and not (
            name in _WIDGET_TAGS and attributes.endswith("/")
        ):
            current = _open(name, attributes, current)
            open_counts[name] += 1
            if current.division is current:
                blocks.append(("", 0, current))
            if current.furniture is current:
                boilerplate.append(current)
    flush_block()
    return blocks, boilerplate


def _open(name: str, attributes: str, parent: _Element) -> _Element:
    css_class, is_boilerplate, is_hidden, is_link, priority = _classify_start_tag(
        name, attributes, parent.standing > 0
    )
    is_boilerplate &= name in _BLOCK_TAGS or not parent.in_code
    element = _Element(
        name,
        parent,
        name if name in _BLOCK_TAGS else parent.block,
        parent.division,
        parent.furniture,
        parent.strand,
        max(priority, parent.standing),
        is_link or parent.in_link,
        name in _CODE_TAGS or parent.in_code,
        # Inline boilerplate, such as a share button, is dropped without splitting the line.
        is_hidden or parent.unseen or (is_boilerplate and name not in _BLOCK_TAGS),
    )
    # A nested article is treated as a comment on the outer article.
    if is_boilerplate or (name == "article" and parent.standing == 2):
        element.furniture = element
    if name in _CONTAINER_TAGS:
        element.division = element
        element.strand = (
            (parent, name, css_class) if css_class or name == "section" else element
        )
    return element


@lru_cache(maxsize=1024)
def _classify_start_tag(
    name: str, attributes: str, in_content: bool
) -> tuple[str, bool, bool, bool, int]:
    """Return a start tag's CSS class, its boilerplate, hidden and link flags, and its priority."""
    attr_values = {
        key.lower(): value.lstrip("\"'")
        for key, value in _ATTRIBUTE.findall(attributes)
    }
    css_class = attr_values.get("class", "")
    role = attr_values.get("role", "")
    labels = f"{css_class} {role} {'' if name in _PROSE_TAGS else attr_values.get('id', '')}".split()
    label_tokens = (
        [token.lower() for token in _NAME_PART.findall(label)] for label in labels
    )
    is_content_heading = name in _HEADING_TAGS and (
        in_content or name not in _PAGE_HEADING_TAGS
    )
    keywords = (
        BOILERPLATE_KEYWORDS - {"header"}
        if is_content_heading
        else BOILERPLATE_KEYWORDS
    )
    is_boilerplate = name in _BOILERPLATE_TAGS or (
        name not in ("html", "body", "main")
        and any(
            keywords.intersection(tokens) and tokens[0] not in _QUALIFIERS
            for tokens in label_tokens
        )
    )
    is_hidden = (
        name in _WIDGET_TAGS
        or "hidden" in attr_values
        or bool(_HIDDEN_STYLE.search(attr_values.get("style", "")))
    )
    is_article = (
        "article" in (name, role) or attr_values.get("itemprop") == "articleBody"
    )
    priority = 2 if is_article else int("main" in (name, role))
    return (
        css_class,
        is_boilerplate,
        is_hidden,
        name == "a" and "href" in attr_values,
        priority,
    )
