"""Extract the visible text of a web page as one line per block, classified by its markup."""

from __future__ import annotations

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tag groups: void elements, elements with no visible text, and blocks that start a new line.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HIDDEN_TAGS = set(
    "button iframe noscript script select style svg template textarea title".split()
)
_HEADING_AND_PARAGRAPH_TAGS = set("h1 h2 h3 h4 h5 h6 p".split())
_IMPLICITLY_CLOSED_TAGS = set("dd dt li td th".split())
_PROSE_TAGS = (
    _HEADING_AND_PARAGRAPH_TAGS
    | _IMPLICITLY_CLOSED_TAGS
    | {"blockquote", "figcaption", "pre"}
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = set(
    "address article body br caption center details div dl fieldset figure hr html main ol "
    "section summary table tr ul".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
# Keywords in class, id and role attributes that indicate boilerplate.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu nav navbar navigation "
    "newsletter notice pagination popup promo related share sidebar social sponsor sponsored "
    "subscribe".split()
)
_LAYOUT_KEYWORDS = {"has", "no", "with"}
_ANYWHERE, _IN_MAIN, _IN_ARTICLE = range(3)
# An article or main element with less than this fraction of the text is treated as a teaser.
_MIN_ARTICLE_FRACTION = 0.1


class LineRole(IntEnum):
    """Classification of a line based on markup alone. ``FURNITURE`` means boilerplate."""

    FURNITURE = 0
    UNMARKED = 1
    ARTICLE = 2


def extract_page_lines(html: str) -> tuple[list[str], bytes]:
    """Return a page's decoded, whitespace-normalized lines and the `LineRole` of each."""
    parser = _LineParser()
    parser.feed(html)
    parser.close()
    sizes = Counter()
    for text, element in parser.lines:
        sizes[element.region] += 0 if element.is_furniture else len(text)
    min_size = _MIN_ARTICLE_FRACTION * sizes.total()
    content_region = max(
        (region for region in sizes if sizes[region] > min_size), default=_ANYWHERE
    )

    def classify(element: _Element) -> LineRole:
        if element.is_furniture or (
            element.region < content_region and element.block != "h1"
        ):
            return LineRole.FURNITURE
        is_prose = content_region == _IN_ARTICLE and element.block in _PROSE_TAGS
        return LineRole.ARTICLE if is_prose else LineRole.UNMARKED

    return [text for text, _ in parser.lines], bytes(
        classify(element) for _, element in parser.lines
    )


class _Element(NamedTuple):
    """An open element, including the state inherited from its ancestors."""

    tag: str
    block: str
    region: int
    is_furniture: bool
    is_hidden: bool


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.lines: list[tuple[str, _Element]] = []
        self._stack = [_Element("", "", _ANYWHERE, False, False)]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._words_are_linked: set[bool] = set()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._stack[-1].is_hidden:
            self._end_line()
            if tag != "br" and self._stack[-1].block == "p":
                self.handle_endtag("p")
            if (
                tag in _IMPLICITLY_CLOSED_TAGS
                and self._stack[-1].block in _IMPLICITLY_CLOSED_TAGS
            ):
                self.handle_endtag(self._stack[-1].block)
        if tag not in _VOID_TAGS:
            self._stack.append(_make_child_element(self._stack[-1], tag, dict(attrs)))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        remaining = self._open[tag] - 1
        while self._open[tag] > remaining >= 0:
            if self._stack[-1].tag in _BLOCK_TAGS and not self._stack[-1].is_hidden:
                self._end_line()
            self._open[self._stack.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_hidden:
            self._parts.append(data)
            if any(map(str.isalnum, data)):
                self._words_are_linked.add(self._open["a"] > 0)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do. Some versions of the base class raise an error."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        """Flush, discarding any unterminated tag or comment the base class might emit as text."""
        if re.match("<[A-Za-z/!?]", self.rawdata):
            self.reset()
        super().close()
        self._end_line()

    def _end_line(self) -> None:
        """Flush the line. Link-only blocks are boilerplate, except for headings and paragraphs."""
        if text := " ".join("".join(self._parts).split()):
            element = self._stack[-1]
            if (
                self._words_are_linked == {True}
                and element.block not in _HEADING_AND_PARAGRAPH_TAGS
            ):
                element = element._replace(is_furniture=True)
            self.lines.append((text, element))
        self._parts, self._words_are_linked = [], set()


def _make_child_element(
    parent: _Element, tag: str, attributes: dict[str, str | None]
) -> _Element:
    _, block, region, is_boilerplate, is_hidden = parent
    style = (attributes.get("style") or "").replace(" ", "")
    is_hidden = (
        is_hidden
        or tag in _HIDDEN_TAGS
        or "hidden" in attributes
        or "display:none" in style
    )
    if tag == "main" or attributes.get("role") == "main":
        region = max(region, _IN_MAIN)
        is_boilerplate = False
    elif tag in _BLOCK_TAGS and tag not in ("html", "body"):
        region = _IN_ARTICLE if tag == "article" else region
        is_boilerplate = is_boilerplate or _is_boilerplate_element(
            tag, attributes, region
        )
    return _Element(
        tag, tag if tag in _BLOCK_TAGS else block, region, is_boilerplate, is_hidden
    )


def _is_boilerplate_element(
    tag: str, attributes: dict[str, str | None], region: int
) -> bool:
    """Check for boilerplate markup. Headers in main or article hold the title, so are exempt."""
    names = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role")
    ).lower()
    keywords = {tag} & _BOILERPLATE_TAGS
    for name in names.split():
        parts = re.split("[-_]+", name)
        if _LAYOUT_KEYWORDS.isdisjoint(parts):
            keywords.update((parts[0], parts[-1]))
    if region != _ANYWHERE:
        keywords.discard("header")
    return not (
        keywords.isdisjoint(_BOILERPLATE_TAGS)
        and keywords.isdisjoint(_BOILERPLATE_KEYWORDS)
    )
