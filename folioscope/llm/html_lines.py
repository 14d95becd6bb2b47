"""Parse HTML into block-level text lines with tag and link character counts, using the standard library parser."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BLOCK_TAGS = (
    HEADING_TAGS
    | _BOILERPLATE_TAGS
    | frozenset(
        """address article blockquote caption center dd details div dl dt fieldset figcaption figure hgroup hr li main ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
    )
)

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLICIT_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICIT_END_TAGS["tr"] = {"tr", "td", "th"}

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot footer gdpr header
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo recommended related replies reply
    share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_STATE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|no|with|tag|category)[-_]\S*")
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Block:
    """A block-level element spanning the half-open line range [`first`, `end`)."""

    def __init__(
        self,
        tag: str,
        kind: str,
        parent: "Block | None",
        is_boilerplate: bool,
        first: int,
    ):
        self.tag = tag
        self.kind = kind
        self.parent = parent
        self.is_furniture = is_boilerplate
        self.first = self.end = first


class Line(NamedTuple):
    text: str
    tags: int
    link_characters: int
    block: Block


def parse_lines(html: str) -> tuple[list[Line], list[Block]]:
    """Return a page's lines and blocks in document order. The first block is the root and spans the whole page."""
    parser = _LineParser()
    parser.feed(html)
    parser.close()
    return parser.lines, parser.blocks


def _has_boilerplate_keyword(attributes: dict[str, str | None]) -> bool:
    names = _STATE_CLASS_PATTERN.sub(
        "", " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    )
    return any(
        word.lower() in _BOILERPLATE_KEYWORDS for word in _WORD_PATTERN.findall(names)
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = attributes.get("style") or ""
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(style))
    )


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines = []
        self.blocks = [Block("body", "", None, False, 0)]
        self._block = self.blocks[0]
        self._open = []
        self._open_tags = Counter()
        self._pieces = []
        self._tags = 0
        self._link_characters = 0
        self._unread_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            while self._block.tag == "p" or self._block.tag in _IMPLICIT_END_TAGS.get(
                tag, ()
            ):
                self.handle_endtag(self._block.tag)
        if tag in _BLOCK_TAGS or tag == "br":
            self._end_line()
        self._tags += 1
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        attributes = dict(attrs)
        # Avoid false keyword matches: heading ids repeat the heading text, and classes in code blocks name token types.
        has_keyword = (
            attrs
            and tag not in HEADING_TAGS
            and not self._open_tags["pre"]
            and _has_boilerplate_keyword(attributes)
        )
        is_skipped = bool(
            tag in _SKIPPED_TAGS
            or attrs
            and _is_hidden(attributes)
            or has_keyword
            and tag not in _BLOCK_TAGS
        )
        if tag in _BLOCK_TAGS:
            is_boilerplate = tag in _BOILERPLATE_TAGS or bool(has_keyword)
            self._block = Block(
                tag,
                attributes.get("class") or "",
                self._block,
                is_boilerplate,
                len(self.lines),
            )
            self.blocks.append(self._block)
        self._open.append((tag, is_skipped))
        self._open_tags[tag] += 1
        self._unread_depth += is_skipped

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._unread_depth:
            self._pieces.append(data)
            self._link_characters += len(data.strip()) if self._open_tags["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat marked sections as bogus comments. HTML has none, and the base class raises on unknown ones."""
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        super().close()
        self._end_line()
        while self._open:
            self._close_innermost()
        self.blocks[0].end = len(self.lines)

    def _close_innermost(self) -> str:
        tag, is_skipped = self._open.pop()
        self._open_tags[tag] -= 1
        self._unread_depth -= is_skipped
        if tag in _BLOCK_TAGS:
            self._end_line()
            self._block.end, self._block = len(self.lines), self._block.parent
        return tag

    def _end_line(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.lines.append(
                Line(
                    text, self._tags, min(self._link_characters, len(text)), self._block
                )
            )
            self._tags = 0
        self._pieces, self._link_characters = [], 0
