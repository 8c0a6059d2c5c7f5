"""Tokenize a web page into tags and text runs, each classified by the page zone it appears in."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

WORDS = "words"
# Page zones: prose, links outside prose, site boilerplate, and everything else.
PROSE = "prose"
LINK = "link"
FURNITURE = "furniture"
PLAIN = "plain"

# HTML tags, ARIA roles and common class and id names, grouped by the type of content they indicate.
HIDDEN_TAGS = frozenset(
    "audio canvas iframe noscript object script style svg template title video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
PROSE_TAGS = frozenset("blockquote dd figcaption h1 h2 h3 h4 h5 h6 p pre".split())
LIST_TAGS = frozenset(
    "caption dl dt figure hr li ol table tbody td tfoot th thead tr ul".split()
)
LAYOUT_TAGS = frozenset(
    "address article body center details div fieldset head html main section summary".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
CONTROL_TAGS = frozenset("button label select textarea".split())
BLOCK_TAGS = PROSE_TAGS | LIST_TAGS | LAYOUT_TAGS | BOILERPLATE_TAGS
BOILERPLATE_NAMES = frozenset("""
    ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies reply search share sidebar social sponsor sponsored subscribe widget
    """.split())
_ARTICLE_NAME = re.compile(
    r"(?<!\S)(article|content|entry|main|post|story)([-_]?(body|content|text))?(?!\S)",
    re.I,
)
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())


@dataclass(eq=False)
class Element:
    """An HTML element. ``words`` and ``has_headline`` include its descendants."""

    name: str
    parent: Element | None
    is_unseen: bool = False
    is_furniture: bool = False
    is_article: bool = False
    has_headline: bool = False
    words: int = 0
    zone: str = PLAIN


@dataclass
class Token:
    """A tag such as ``p`` or ``/p``, or a text run of kind ``words``. ``block`` is its block index in the page."""

    kind: str
    element: Element
    block: int
    text: str = ""
    size: int = 1


def tokenize(html: str) -> list[Token]:
    """Return the page's visible tokens. Unclosed and unmatched tags are tolerated, as in a browser."""
    parser = _PageParser()
    parser.feed(html)
    parser.close()
    root, *elements = parser.elements
    for element in reversed(elements):
        element.parent.words += element.words
        element.parent.has_headline |= element.has_headline
    for element in elements:
        element.zone = _classify_zone(element, root.words)
    return parser.tokens


def _classify_zone(element: Element, page_word_count: int) -> str:
    parent_zone = element.parent.zone
    # An element with the headline and most of the words is a page wrapper, not boilerplate, regardless of its name.
    is_wrapper = element.has_headline and 2 * element.words > page_word_count
    is_heading = element.has_headline and element.parent.is_article
    if parent_zone == FURNITURE or (
        element.is_furniture and not is_wrapper and not is_heading
    ):
        return FURNITURE
    if parent_zone == PLAIN and element.name in PROSE_TAGS:
        return PROSE
    return LINK if parent_zone == PLAIN and element.name == "a" else parent_zone


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.current = Element("", None)
        self.elements = [self.current]
        self.tokens: list[Token] = []
        self.open_names: Counter[str] = Counter()
        self.block = 0
        self.after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and self.open_names["p"] and not self.current.is_unseen:
            self._leave("p")
        if tag == self.current.name and tag in _IMPLICITLY_CLOSED_TAGS:
            self._leave(tag)
        element = _build_element(
            tag, {name: value or "" for name, value in attrs}, self.current
        )
        self.elements.append(element)
        # A single <br> is whitespace; two in a row end the block.
        self._add_tag(
            tag, element, tag in BLOCK_TAGS or (tag == "br" and self.after_break)
        )
        self.after_break |= tag == "br"
        if tag not in VOID_TAGS:
            self.current = element
            self.open_names[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.open_names[tag]:
            self._add_tag(f"/{tag}", self._leave(tag), tag in BLOCK_TAGS)

    def handle_data(self, data: str) -> None:
        if not self.current.is_unseen:
            word_count = len(data.split())
            self.current.words += word_count
            self.after_break &= not word_count
            self.tokens.append(Token(WORDS, self.current, self.block, data, word_count))

    def _add_tag(self, kind: str, element: Element, ends_block: bool) -> None:
        if not element.is_unseen:
            self.block += ends_block
            self.tokens.append(
                Token(kind, element, self.block, " " if kind == "br" else "")
            )

    def _leave(self, tag: str) -> Element:
        """Close and return the innermost open element with this tag, also closing its open descendants."""
        while True:
            closed, self.current = self.current, self.current.parent
            self.open_names[closed.name] -= 1
            if closed.name == tag:
                return closed


def _build_element(tag: str, attributes: dict[str, str], parent: Element) -> Element:
    names = " ".join(
        attributes[key]
        for key in ("class", "id", "role", "itemprop")
        if key in attributes
    )
    is_hidden = "hidden" in attributes or (
        "style" in attributes and bool(_HIDING_STYLE.search(attributes["style"]))
    )
    name_parts = (
        () if tag in ("html", "body") else map(str.lower, _NAME_PART.findall(names))
    )
    return Element(
        tag,
        parent,
        is_unseen=parent.is_unseen or tag in HIDDEN_TAGS or is_hidden,
        is_furniture=tag in BOILERPLATE_TAGS
        or tag in CONTROL_TAGS
        or not BOILERPLATE_NAMES.isdisjoint(name_parts),
        is_article=tag in ("article", "main") or bool(_ARTICLE_NAME.search(names)),
        has_headline=tag == "h1",
    )
