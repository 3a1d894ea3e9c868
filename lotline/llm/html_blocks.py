"""Segment an HTML page into blocks of visible text, annotated with features from the markup."""

import re
import zlib
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by their role in a page.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea "
    "title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = frozenset("article body center div form html main section td".split())
_BLOCK_TAGS = (_HEADING_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS).union(
    "address blockquote caption dd details dl dt fieldset figcaption figure hgroup hr legend li ol "
    "p pre summary table tbody tfoot th thead tr ul".split()
)

# The open elements that each start tag implicitly closes. Any block tag also closes an open `p`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that identify the article, the page header and other boilerplate.
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())
_HEADER_KEYWORDS = frozenset("banner head header masthead topbar".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert aside breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog discussion foot "
    "footer gdpr menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply search share sharing side sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split()
)

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LAYOUT_NAME = re.compile(r"(?<![a-z])(?:has|no|with|without)[-_]\S*")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LETTER_OR_DIGIT = re.compile(r"\w")


class Block(NamedTuple):
    """A contiguous block of visible text.

    Attributes:
        text: The decoded text, trimmed and with whitespace collapsed.
        path: A hash of the tags and classes on its DOM path, ignoring digits in class names.
        is_headline: Whether it is inside an `h1`.
        is_links: Whether all of its words are link text.
        is_furniture: Whether the markup marks it as boilerplate, such as a menu, ad or comment.
        in_article: Whether its section is marked as an article.
        section_path: The path hash of its section, which is the enclosing article or else the
            nearest container with more than one block.
        section_start: The index of the section's first block.
        section_end: The index of the first block after the section.
        layout: The path hash of its article, or else of the nearest element that is a container or
            a block with a class.
    """

    text: str
    path: int
    is_headline: bool
    is_links: bool
    is_furniture: bool
    in_article: bool
    section_path: int
    section_start: int
    section_end: int
    layout: int


def parse_blocks(html: str) -> list[Block]:
    """Parse a page into blocks in document order, tolerating malformed HTML. `br` ends a block."""
    parser = _BlockParser()
    parser.feed(html)
    return parser.finish()


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: "_Element | None" = None
    kind: str = ""
    path: int = 0
    layout: int = 0
    unseen: bool = False
    in_link: bool = False
    in_code: bool = False
    start: int = 0
    end: int = 0
    holds: set[str] = field(default_factory=set)
    block: "_Element | None" = None
    article: "_Element | None" = None
    section: "_Element | None" = None
    in_header: bool = False
    in_furniture: bool = False

    def settle(self) -> None:
        """Resolve the inherited context. The page must be fully parsed and the parent resolved."""
        parent, descendants = self.parent, self.holds
        # A wrapper named "sidebar-left", or a form around the page, may contain the main content.
        has_main_content = "main" in descendants or (
            "h1" in descendants
            and (
                "article" in descendants
                or ("p" in descendants and self.kind != "header")
            )
        )
        kind = "" if has_main_content and self.kind != "article" else self.kind
        is_reply = (
            self.tag == "article"
            and parent.article is not None
            and "h1" not in descendants
        )
        self.in_furniture = parent.in_furniture or kind == "furniture" or is_reply
        self.in_header = parent.in_header or kind == "header"
        self.article = parent.article or (self if kind == "article" else None)
        is_multi_block_container = (
            self.tag in _CONTAINER_TAGS and self.end - self.start > 1
        )
        self.section = self.article or (
            self if is_multi_block_container else parent.section
        )


@lru_cache(maxsize=4096)
def _classify_element(tag: str, names: str) -> str:
    """Classify an element by its tag and its class, id and role names.

    Returns "furniture" (boilerplate), "header", "article" or an empty string.
    """
    words = {word.lower() for word in _NAME_WORD.findall(_LAYOUT_NAME.sub("", names))}
    if tag in ("html", "body", "main") or tag in _HEADING_TAGS:
        return ""
    if words & _BOILERPLATE_KEYWORDS or (tag in _BOILERPLATE_TAGS and tag != "header"):
        return "furniture"
    if tag == "article":
        return "article"
    is_header = (
        tag == "header" or words & _HEADER_KEYWORDS
    ) and not words & _ARTICLE_KEYWORDS
    return "header" if is_header else ""


@lru_cache(maxsize=4096)
def _hash_dom_path(parent_path: int, tag: str, classes: str) -> int:
    return zlib.crc32(
        " ".join([tag, *_NAME_WORD.findall(classes)]).encode(), parent_path
    )


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        root = _Element("")
        root.block = root.section = root
        self._root = self._current = root
        self._open_tags = Counter()
        self._elements: list[_Element] = []
        self._texts: list[tuple[str, _Element, bool]] = []
        self._pending: list[str] = []
        self._has_link = self._has_prose = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS
        if (is_block or tag == "br") and not self._current.unseen:
            self._end_block()
        if is_block and not (self._current.unseen and not self._current.block.unseen):
            while (
                block := self._current.block
            ).tag == "p" or block.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(block)
        if tag not in _VOID_TAGS:
            self._open(tag, dict(attrs), is_block)

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        element = self._current
        while element.tag != tag:
            # A misnested inline tag must not close the block elements inside it.
            if (
                element.block is element
                and tag not in _BLOCK_TAGS
                and tag not in _INVISIBLE_TAGS
            ):
                return
            element = element.parent
        if element.block is element and not element.parent.unseen:
            self._end_block()
        self._close(element)

    def handle_data(self, data: str) -> None:
        if self._current.unseen:
            return
        self._pending.append(data)
        if self._current.in_link:
            self._has_link = True
        elif _LETTER_OR_DIGIT.search(data):
            self._has_prose = True

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do; the base class raises on unknown section types."""
        return self.parse_bogus_comment(i, report)

    def updatepos(self, i: int, j: int) -> int:
        """Disable the base class's line number tracking, which is unused here."""
        return j

    def finish(self) -> list[Block]:
        self.close()
        self._end_block()
        while self._current is not self._root:
            self._close(self._current)
        self._root.end = len(self._texts)
        for element in self._elements:
            element.settle()
        return [self._described(*raw_block) for raw_block in self._texts]

    @staticmethod
    def _described(text: str, element: _Element, is_link_only: bool) -> Block:
        section = element.section
        in_article = element.article is not None
        is_title = in_article and element.tag in _HEADING_TAGS
        is_boilerplate = element.in_furniture or (element.in_header and not is_title)
        flags = (
            element.tag == "h1",
            is_link_only and not is_title,
            is_boilerplate,
            in_article,
        )
        layout = section.path if in_article else element.layout
        return Block(
            text, element.path, *flags, section.path, section.start, section.end, layout
        )

    def _open(
        self, tag: str, attributes: dict[str, str | None], is_block: bool
    ) -> None:
        parent = self._current
        classes = attributes.get("class") or ""
        kind = _classify_element(
            tag,
            f"{classes} {attributes.get('id') or ''} {attributes.get('role') or ''}",
        )
        element = _Element(tag, parent, path=parent.path, start=len(self._texts))
        element.block = element if is_block else parent.block
        element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        element.in_code = parent.in_code or tag in ("code", "pre")
        element.unseen = (
            parent.unseen
            or tag in _INVISIBLE_TAGS
            or "hidden" in attributes
            or bool(_INVISIBLE_STYLE.search(attributes.get("style") or ""))
            or (kind == "furniture" and not is_block and not element.in_code)
        )
        if is_block:
            element.kind = kind
            element.path = _hash_dom_path(parent.path, tag, classes)
            element.layout = (
                element.path
                if classes or tag in _CONTAINER_TAGS
                else parent.block.layout
            )
        self._elements.append(element)
        self._open_tags[tag] += 1
        self._current = element

    def _close(self, outermost: _Element) -> None:
        while self._current is not outermost.parent:
            element, self._current = self._current, self._current.parent
            element.end = len(self._texts)
            self._open_tags[element.tag] -= 1
            self._current.holds |= element.holds
            if element.tag in ("article", "h1", "main", "p"):
                self._current.holds.add(element.tag)

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pending).split()):
            self._texts.append(
                (text, self._current.block, self._has_link and not self._has_prose)
            )
        self._pending = []
        self._has_link = self._has_prose = False
