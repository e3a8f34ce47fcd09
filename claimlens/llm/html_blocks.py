"""Parse an HTML page into text blocks with features for boilerplate classification."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

# Elements that end one block and begin another.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("article body center div form main section td".split())

# Tags and class, id or role keywords that identify boilerplate or article content.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog footer form gdpr "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "related replies reply search share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
ARTICLE_TAGS = frozenset("article main".split())
ARTICLE_KEYWORDS = frozenset("article content entry main post story".split())

# A class such as ``has-sidebar`` or ``tag-social`` describes the page, not the element.
MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Block(NamedTuple):
    """A run of text between block-level tags.

    ``in_furniture`` flags blocks inside a boilerplate element. ``article_side`` is 1 inside an
    element marked up as the article, -1 outside it, and 0 if the page has none. ``in_bulk`` flags
    blocks in the smallest container holding most of the page's non-link, non-boilerplate words.
    """

    text: str
    words: int
    link_density: float
    is_heading: int
    in_furniture: int
    article_side: int
    in_bulk: int


BLOCK_SCHEMA = """struct<text: string, words: long, link_density: double, is_heading: int,
    in_furniture: int, article_side: int, in_bulk: int>"""


@dataclass
class _Element:
    """An HTML element and its name tokens, spanning the block range ``[first, end)``."""

    tag: str
    names: set[str]
    first: int
    is_unread: bool
    end: int = 0


def parse_text_blocks(html: bytes) -> list[Block]:
    """Return the visible blocks in document order, with entities decoded and whitespace collapsed.

    Malformed markup is tolerated. A single ``<br>`` becomes a space, and two in a row end a block.
    """
    parser = _BlockParser()
    # Browsers treat marked sections as comments, but some HTMLParser versions raise on them.
    parser.feed(html.decode("utf-8-sig", errors="replace").replace("<![", "<!-["))
    parser.close()
    n_blocks = len(parser.texts)

    def build_block_mask(elements: Iterable[_Element]) -> list[int]:
        depth_deltas = [0] * (n_blocks + 1)
        for element in elements:
            depth_deltas[element.first] += 1
            depth_deltas[element.end] -= 1
        return [int(depth > 0) for depth in accumulate(depth_deltas[:n_blocks])]

    def exceeds_fraction(weights: Iterable[float], fraction: float) -> list[bool]:
        """Return whether each element holds more than ``fraction`` of the total block weight."""
        cumsum = list(accumulate(weights, initial=0))
        return [
            cumsum[e.end] - cumsum[e.first] > fraction * cumsum[-1]
            for e in parser.elements
        ]

    non_link_words = [
        words * (1 - density)
        for words, density in zip(parser.words, parser.link_densities)
    ]
    title_flags = exceeds_fraction(
        build_block_mask(e for e in parser.elements if e.tag == "h1"), 0
    )
    # An element with an h1 and most of the text wraps the article, so its keywords are ignored.
    boilerplate_mask = build_block_mask(
        element
        for element, has_title, has_most_text in zip(
            parser.elements, title_flags, exceeds_fraction(non_link_words, 0.5)
        )
        if element.tag in BOILERPLATE_TAGS
        or element.names & BOILERPLATE_KEYWORDS
        and not (has_title and has_most_text)
    )
    content_words = [
        words * (1 - is_boilerplate)
        for words, is_boilerplate in zip(non_link_words, boilerplate_mask)
    ]
    content_elements = [
        element
        for element, has_content in zip(
            parser.elements, exceeds_fraction(content_words, 0)
        )
        if has_content
    ]
    articles = [e for e in content_elements if e.tag in ARTICLE_TAGS]
    articles = articles or [e for e in content_elements if e.names & ARTICLE_KEYWORDS]
    article_sides = [
        2 * inside - 1 if articles else 0 for inside in build_block_mask(articles)
    ]
    main_containers = [
        element
        for element, has_most_content in zip(
            parser.elements, exceeds_fraction(content_words, 0.5)
        )
        if has_most_content
        and element.tag in CONTAINER_TAGS
        and element.end - element.first > 1
    ]
    heading_mask = build_block_mask(e for e in parser.elements if e.tag in HEADING_TAGS)
    container_mask = (
        build_block_mask(main_containers[:1]) if main_containers else [1] * n_blocks
    )
    columns = (
        parser.texts,
        parser.words,
        parser.link_densities,
        heading_mask,
        boilerplate_mask,
        article_sides,
        container_mask,
    )
    return list(map(Block, *columns))


class _BlockParser(HTMLParser):
    """Collects text blocks, and block-level ``elements`` in post-order (children first)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.texts: list[str] = []
        self.words: list[int] = []
        self.link_densities: list[float] = []
        self.elements: list[_Element] = []
        self._stack = [_Element("", set(), 0, False)]
        self._open = Counter([""])
        self._parts: list[str] = []
        self._linked_words = 0
        self._in_link = self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._close_implied(tag)
        if not self._stack[-1].is_unread:
            if tag in BLOCK_TAGS or tag == "br" and self._after_break:
                self._end_block()
            elif tag == "br":
                self._parts.append(" ")
                self._after_break = True
        if tag not in VOID_TAGS:
            self._push(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS and not self._stack[-1].is_unread:
            self._end_block()
        if self._open[tag]:
            while self._pop().tag != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_unread:
            self._parts.append(data)
            self._after_break = self._after_break and data.isspace()
            self._linked_words += len(data.split()) if self._in_link else 0

    def close(self) -> None:
        super().close()
        self._end_block()
        self.handle_endtag("")

    def _close_implied(self, tag: str) -> None:
        """Apply implied end tags: close an open paragraph and a sibling list item or table cell."""
        if self._open["p"] and not any(map(self._open.get, IGNORED_TAGS)):
            self.handle_endtag("p")
        if tag in ("li", "dd", "dt", "td", "th") and self._stack[-1].tag == tag:
            self.handle_endtag(tag)

    def _push(self, tag: str, attrs: dict[str, str]) -> None:
        is_hidden = "hidden" in attrs or bool(
            HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
        )
        is_ignored = (
            self._stack[-1].is_unread
            or tag in IGNORED_TAGS
            or is_hidden
            and tag != "body"
        )
        names = self._names(tag, attrs) if tag in BLOCK_TAGS else set()
        self._stack.append(_Element(tag, names, len(self.texts), is_ignored))
        self._open[tag] += 1
        self._in_link = "href" in attrs if tag == "a" else self._in_link

    def _names(self, tag: str, attrs: dict[str, str]) -> set[str]:
        if tag in ("body", "main"):
            return {tag}
        attr_text = MODIFIER_CLASS_PATTERN.sub(
            "", " ".join(attrs.get(a, "") for a in ("class", "id", "role"))
        )
        names = {tag, *map(str.lower, NAME_TOKEN_PATTERN.findall(attr_text))}
        # An article's header holds its title; any other header is treated as the page masthead.
        in_article = names & ARTICLE_KEYWORDS or any(
            self._open[name] for name in ARTICLE_TAGS
        )
        return names | {"masthead"} if "header" in names and not in_article else names

    def _pop(self) -> _Element:
        element = self._stack.pop()
        self._open[element.tag] -= 1
        self._in_link = self._in_link and element.tag != "a"
        if element.tag in BLOCK_TAGS and not element.is_unread:
            self._end_block()
            element.end = len(self.texts)
            self.elements.append(element)
        return element

    def _end_block(self) -> None:
        if words := "".join(self._parts).split():
            self.texts.append(" ".join(words))
            self.words.append(len(words))
            self.link_densities.append(min(self._linked_words / len(words), 1.0))
        self._parts, self._linked_words, self._after_break = [], 0, False
