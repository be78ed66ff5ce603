"""Tokenize HTML into a flat list of tags and text, annotated with context from the enclosing elements."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

# As in a browser, an unclosed comment, script or tag extends to the end of the page. This keeps the scan linear.
_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
      | (script|style|title|textarea|noscript|template|iframe)(?=[\s>])[^>]*+(?<!/).*?(?:</\1[^>]*+(?:>|\Z)|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{64,};?")

# HTML tag names, grouped by role.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article aside body dialog div footer form header html main menu nav section".split()
)
BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | frozenset(
        "address blockquote br caption center dd details dl dt fieldset figcaption figure hgroup hr legend li ol p pre "
        "summary table tbody td tfoot th thead tr ul".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
} | dict.fromkeys(("td", "th"), {"td", "th", "tr"})
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)

# Keywords in class names, IDs and roles that indicate boilerplate or article content.
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog discussion foot footer gdpr header "
    "login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended "
    "related replies reply respond search share sharing side sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
_ARTICLE_NAMES = frozenset("article entry post story".split())
_MAIN_NAMES = frozenset("content main".split())
_DESCRIPTIVE_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

# Bit flags for `Element.marks`, from weakest to strongest signal that an element contains the article.
MAIN_MARK, NAMED_MARK, ARTICLE_MARK = 1, 2, 4


@dataclass(slots=True, eq=False)
class Element:
    """An open element. `block` and `furniture` are its nearest block and boilerplate ancestors, including itself."""

    name: str
    marks: int = 0
    in_link: bool = False
    block: "Element | None" = None
    furniture: "Element | None" = None


class Token(NamedTuple):
    """A tag of `element` if `text` is None, otherwise a child text node. Tokens on the same line share `line`."""

    element: Element
    line: int
    text: str | None = None
    n_words: int = 0


def tokenize(page: str) -> list[Token]:
    """Split possibly malformed HTML into tags and decoded text, skipping scripts, styles, the title and comments."""
    tokens = []
    stack = _OpenElementStack()
    line = 0
    position = 0
    for match in _MARKUP_PATTERN.finditer(page):
        if match.start() > position:
            tokens.append(_text_token(page[position : match.start()], stack.top, line))
        position = match.end()
        _, closing, name, attributes = match.groups()
        if name:
            name = name.lower()
            line += name in BLOCK_TAGS
            if element := (
                stack.close(name) if closing else stack.open(name, attributes)
            ):
                tokens.append(Token(element, line))
    if position < len(page):
        tokens.append(_text_token(page[position:], stack.top, line))
    return tokens


class _OpenElementStack:
    """Tracks the open elements at the current position and handles HTML's optional end tags."""

    def __init__(self):
        self.top = Element("body")
        self.top.block = self.top
        self._elements = [self.top]
        self._by_name = defaultdict(list)

    def open(self, name: str, attributes: str) -> Element:
        if name in BLOCK_TAGS and name != "br":
            while (block_name := self.top.block.name) == "p" or name in _CLOSED_BY.get(
                block_name, ()
            ):
                self.close(block_name)
        elif name == "a":
            self.close(name)
        parent = self.top
        element = Element(
            name,
            parent.marks,
            parent.in_link or name == "a",
            parent.block,
            parent.furniture,
        )
        if name in BLOCK_TAGS:
            element.block = element
        _classify_element(
            element,
            attributes,
            in_code=bool(self._by_name["pre"] or self._by_name["code"]),
        )
        if name not in _VOID_TAGS and not (attributes.endswith("/") and name != "a"):
            self._elements.append(element)
            self._by_name[name].append(element)
            self.top = element
        return element

    def close(self, name: str) -> Element | None:
        if not self._by_name[name]:
            return None
        element = self._by_name[name][-1]
        if (
            name in BLOCK_TAGS
            or element.block is self.top.block
            or element.furniture is element
        ):
            while self._by_name[self._elements[-1].name].pop() is not element:
                self._elements.pop()
            self._elements.pop()
            self.top = self._elements[-1]
        return element


def _classify_element(element: Element, attributes: str, in_code: bool) -> None:
    """Mark the element as boilerplate or article content based on its tag and attributes."""
    name = element.name
    keywords = set()
    is_hidden = False
    if attributes and name not in ("html", "body") and not in_code:
        for key, *values in _ATTRIBUTE_PATTERN.findall(attributes):
            key, value = key.lower(), "".join(values)
            # Ignore heading and link IDs: they repeat the element's text rather than describe the page layout.
            if (
                key in ("class", "role", "itemprop")
                or key == "id"
                and name not in HEADING_TAGS
                and name != "a"
            ):
                labels = " ".join(
                    label
                    for label in value.split()
                    if not label.startswith(_DESCRIPTIVE_PREFIXES)
                )
                keywords.update(
                    part.lower() for part in _NAME_PART_PATTERN.findall(labels)
                )
            is_hidden |= (
                key == "hidden"
                or key == "style"
                and bool(_HIDDEN_STYLE_PATTERN.search(value))
            )
    boilerplate_hints = (keywords & _BOILERPLATE_NAMES) | ({name} & _BOILERPLATE_TAGS)
    # An article's own header contains its headline, so it is not boilerplate.
    if (
        is_hidden
        or boilerplate_hints
        and not (
            boilerplate_hints == {"header"}
            and (element.marks >= NAMED_MARK or keywords & _ARTICLE_NAMES)
        )
    ):
        element.furniture = element
    if name == "article":
        element.marks |= ARTICLE_MARK
    elif name in CONTAINER_TAGS or name == "td":
        element.marks |= NAMED_MARK * bool(keywords & _ARTICLE_NAMES)
        element.marks |= MAIN_MARK * bool(name == "main" or keywords & _MAIN_NAMES)


def _text_token(raw_text: str, element: Element, line: int) -> Token:
    text = (
        html.unescape(_OVERLONG_CHARREF_PATTERN.sub("�", raw_text))
        if "&" in raw_text
        else raw_text
    )
    return Token(element, line, text, len(text.split()))
