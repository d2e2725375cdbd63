"""Parse an HTML page into text lines using the standard library's event-based parser.

No DOM tree is built. A *line* is the text between two block boundaries, and references only its
enclosing containers.
"""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by their role in a page.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
CONTAINER_TAGS = BOILERPLATE_TAGS | frozenset(
    "article body center div main section td".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset("blockquote p pre".split())
BLOCK_TAGS = (
    CONTAINER_TAGS
    | PARAGRAPH_TAGS
    | frozenset(
        "address br caption dd details dl dt fieldset figcaption figure hgroup hr legend li ol "
        "section summary table th tr ul".split()
    )
)
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"td", "th", "tr"},
}
IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}}
# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr "
    "header masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related replies reply share sharing side sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
# Keywords indicating that a name such as "has-sidebar" describes layout, not boilerplate.
LAYOUT_WORDS = frozenset("and category closed has no open tag with without".split())

_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, repr=False, slots=True)
class Container:
    """An element that may contain an article. It spans ``lines[first:stop]``."""

    tag: str
    names: str
    parent: "Container | None"
    first: int
    stop: int = 0


class Line(NamedTuple):
    """A block of text and the number of tags seen since the previous line.

    ``heading`` is the heading level, or 0 for other text. ``in_furniture`` flags boilerplate, and
    ``article`` is the nearest enclosing ``<article>`` element.
    """

    text: str
    n_tags: int
    link_share: float
    heading: int
    in_paragraph: bool
    in_furniture: bool
    article: Container | None
    container: Container


class _OpenElement(NamedTuple):
    """An open element and the state its text inherits from it and its ancestors."""

    tag: str
    block: str
    unseen: bool
    in_link: bool
    in_content: bool
    heading: int
    in_paragraph: bool
    in_furniture: bool
    article: Container | None
    container: Container


def parse_lines(html: str, trust_names: bool = True) -> list[Line]:
    """Return the lines of a page in document order, tolerating malformed markup.

    If ``trust_names`` is false, form tags, classes and ids do not mark an element as boilerplate.
    """
    parser = _LineParser(trust_names)
    parser.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html))
    parser.close()
    return parser.lines


class _LineParser(HTMLParser):
    def __init__(self, trust_names: bool):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self._trust_names = trust_names
        self._names_furniture = lru_cache(None)(_names_furniture)
        root = Container("body", "", None, 0)
        self._open = [
            _OpenElement("", "", False, False, False, 0, False, False, None, root)
        ]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._n_tags = self._n_link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and not self._open[-1].unseen:
            self._end_line()
        if tag in BLOCK_TAGS and tag != "br":
            while self._open[-1].block in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                self._close(self._open[-1].block)
        self._n_tags += 1
        if tag not in VOID_TAGS:
            self._open.append(self._enter(tag, dict(attrs)))
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._n_tags += 1
        if self._n_open[tag]:
            self._close(tag)
        elif tag in ("p", "br") and not self._open[-1].unseen:
            self._end_line()

    def handle_data(self, data: str) -> None:
        current = self._open[-1]
        if not current.unseen:
            self._pieces.append(data)
            self._n_link_chars += current.in_link * len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class may raise instead."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        for element in self._open:
            element.container.stop = len(self.lines)

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> _OpenElement:
        parent = self._open[-1]
        is_block = tag in BLOCK_TAGS
        is_hidden = tag in INVISIBLE_TAGS
        is_boilerplate = tag in BOILERPLATE_TAGS and (
            tag != "form" or self._trust_names
        )
        # A header inside the content holds the headline, so it is not boilerplate.
        is_boilerplate &= not (tag == "header" and parent.in_content)
        if tag == "article" and parent.article:
            # Treat nested articles as comments once the outer article has more than one line.
            is_boilerplate = len(self.lines) - parent.article.first > 1
        if attributes and tag not in ("html", "body", "main"):
            is_hidden |= (
                "hidden" in attributes or attributes.get("aria-hidden") == "true"
            )
            is_hidden |= bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
            names = " ".join(
                attributes.get(name) or "" for name in ("class", "id", "role")
            )
            if self._trust_names and self._names_furniture(names, parent.in_content):
                is_boilerplate = is_block
                is_hidden |= not (is_block or parent.in_paragraph)
        container = parent.container
        if tag in CONTAINER_TAGS:
            container = Container(
                tag, attributes.get("class") or "", container, len(self.lines)
            )
        return _OpenElement(
            tag,
            tag if is_block else "" if tag in INVISIBLE_TAGS else parent.block,
            parent.unseen or is_hidden,
            parent.in_link
            or (tag == "a" and "href" in attributes and parent.block != "h1"),
            parent.in_content or tag in ("article", "main"),
            int(tag[1]) if tag in HEADING_TAGS else 0 if is_block else parent.heading,
            parent.in_paragraph or tag in PARAGRAPH_TAGS,
            is_boilerplate or (parent.in_furniture and tag != "main"),
            container if tag == "article" else parent.article,
            container,
        )

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any unclosed elements inside it."""
        while True:
            element = self._open[-1]
            if element.tag in BLOCK_TAGS and not element.unseen:
                self._end_line()
            if element.tag in CONTAINER_TAGS:
                element.container.stop = len(self.lines)
            self._n_open[self._open.pop().tag] -= 1
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            current = self._open[-1]
            link_density = min(self._n_link_chars / len(text), 1)
            context = (
                current.heading,
                current.in_paragraph,
                current.in_furniture,
                current.article,
                current.container,
            )
            self.lines.append(Line(text, self._n_tags, link_density, *context))
            self._n_tags = 0
        self._pieces, self._n_link_chars = [], 0


def _names_furniture(names: str, in_content: bool) -> bool:
    for name in names.split():
        parts = {part.lower() for part in _NAME_PART.findall(name)}
        if in_content:
            parts.discard("header")
        if parts & BOILERPLATE_WORDS and not parts & LAYOUT_WORDS:
            return True
    return False
