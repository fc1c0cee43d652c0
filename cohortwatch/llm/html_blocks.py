"""Parse an HTML page into text blocks and their enclosing elements."""

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

# Container tags define a page region; block tags start a new text block.
CONTAINER_TAGS = frozenset("article body div main td".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (CONTAINER_TAGS | HEADING_TAGS).union(
    "address aside blockquote caption center dd details dialog dl dt fieldset figcaption figure footer form header "
    "hgroup li menu nav ol p pre section summary table th tr ul".split()
)
# Void elements have no content; skipped elements contain no readable page text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class, id or role keywords that mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright footer masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe toolbar".split()
)
# These keywords indicate a comment thread, except on a ``<section>``.
_THREAD_WORDS = frozenset("discussion responses".split())
# Generic position and container words: ``related-posts`` is boilerplate, but ``related-work`` may not be.
_LAYOUT_WORDS = frozenset(
    "area articles bar block body bottom box buttons container content form inner item items left links list main "
    "page panel post posts primary reader right section site slot stories text top user widget wrap wrapper".split()
)

_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_FRAGMENT_LINK = re.compile(r"#\w")

_COMMENT = re.compile(r"<!--(-?>|.*?--!?\s*>)", re.DOTALL)
_MARKUP = re.compile(r"<[A-Za-z/!?]")
# Eight digits already exceed the Unicode range, and Python refuses to parse integers with thousands of digits.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class BoilerplateHint(IntEnum):
    """How strongly an element's markup indicates boilerplate."""

    NONE, PART_OF_NAME, NAME, TAG = range(4)


class Element(NamedTuple):
    """A block element. ``parent`` indexes the page's elements; ``step`` is its path segment (tag and names)."""

    tag: str
    parent: int = 0
    step: str = ""
    hint: BoilerplateHint = BoilerplateHint.NONE


class Block(NamedTuple):
    element: int
    text: str
    link_chars: int


class _OpenElement(NamedTuple):
    """An entry in the stack of open elements, with the index of the block element that owns its text."""

    tag: str
    element: int
    unread: bool = False


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return a page's block elements and text blocks, both in document order. Element 0 is the document root."""
    parser = _BlockParser()
    parser.feed(_DECIMAL_REFERENCE.sub(r"&#\1", html))
    parser.close()
    return parser.elements, parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements, self.blocks = [Element("")], []
        self._open = [_OpenElement("", 0)]
        self._open_tags = Counter()
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        self._in_code = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        attributes = dict(attrs)
        if tag == "br":
            self._pieces.append(" ")
        elif tag == "a":
            self._in_link = "href" in attributes and not _FRAGMENT_LINK.match(
                attributes["href"] or ""
            )
        elif tag == "code":
            self._in_code = True
        elif (tag in _BLOCK_TAGS or tag == "hr") and not self._open[-1].unread:
            self._end_block()
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_innermost()
        if tag not in _VOID_TAGS and tag != "html":
            self._enter(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        self._in_link, self._in_code = (
            self._in_link and tag != "a",
            self._in_code and tag != "code",
        )
        if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
            tag = self._open[-1].tag
        remaining = self._open_tags[tag] - 1
        while 0 <= remaining < self._open_tags[tag]:
            self._close_innermost()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unread:
            self._pieces.append(data)
            if self._in_link and self._open[-1].tag != "h1":
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the inherited method rejects unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def parse_comment(self, i: int, report: int = 1) -> int:
        """Skip a comment, also accepting malformed terminators that browsers allow, as in ``<!-->``."""
        comment = _COMMENT.match(self.rawdata, i)
        return comment.end() if comment else -1

    def close(self) -> None:
        """Finish parsing and flush the last block.

        As in browsers, an unterminated tag or comment consumes the remaining input. Retrying from each ``<``
        would take quadratic time.
        """
        if not _MARKUP.match(self.rawdata):
            super().close()
        self._end_block()

    def _enter(self, tag: str, attributes: dict) -> None:
        parent = self._open[-1]
        names = {
            key: _tokenize_attribute(attributes.get(key))
            for key in ("class", "role", "id")
        }
        in_content = bool(self._open_tags["article"] or self._open_tags["main"])
        hint = _get_boilerplate_hint(
            tag,
            [name for attr_names in names.values() for name in attr_names],
            in_content,
        )
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style") or ""
        )
        # Inside code, class names such as ``comment`` are only used for syntax highlighting.
        is_inline_boilerplate = (
            tag not in _BLOCK_TAGS
            and hint >= BoilerplateHint.NAME
            and not (self._in_code or self._open_tags["pre"])
        )
        if parent.unread or tag in _SKIPPED_TAGS or is_hidden or is_inline_boilerplate:
            self._open.append(_OpenElement(tag, parent.element, unread=True))
        elif tag in _BLOCK_TAGS:
            # An id distinguishes regions, but on a heading or list item it is only a link target.
            step_names = (
                names["class"]
                + names["role"]
                + (names["id"] if tag in CONTAINER_TAGS or hint else [])
            )
            self._open.append(_OpenElement(tag, len(self.elements)))
            self.elements.append(
                Element(
                    tag,
                    parent.element,
                    ".".join([tag, *sorted(map("-".join, step_names))]),
                    hint,
                )
            )
        else:
            return
        self._open_tags[tag] += 1

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(Block(self._open[-1].element, text, self._link_chars))
        self._pieces, self._link_chars = [], 0

    def _close_innermost(self) -> None:
        if not self._open[-1].unread:
            self._end_block()
            self._in_link = self._in_code = False
        self._open_tags[self._open.pop().tag] -= 1


def _tokenize_attribute(attribute: str | None) -> list[list[str]]:
    """Split each name in a class, role or id attribute into lowercase words."""
    return (
        [[word.lower() for word in _WORD.findall(name)] for name in attribute.split()]
        if attribute
        else []
    )


def _get_boilerplate_hint(
    tag: str, names: list[list[str]], in_content: bool
) -> BoilerplateHint:
    if tag in ("body", "main"):
        return BoilerplateHint.NONE
    if tag in _BOILERPLATE_TAGS or (
        (tag == "header" or ["header"] in names) and not in_content
    ):
        return BoilerplateHint.TAG
    hint = BoilerplateHint.NAME if tag == "form" else BoilerplateHint.NONE
    for words in map(set, names):
        matches = words & _BOILERPLATE_WORDS | (
            set() if tag == "section" else words & _THREAD_WORDS
        )
        if matches:
            hint = max(
                hint,
                (
                    BoilerplateHint.NAME
                    if words - matches <= _LAYOUT_WORDS
                    else BoilerplateHint.PART_OF_NAME
                ),
            )
    return hint
