"""Tokenise an HTML page into block-level start tags, end tags and the text between them.

Each token is a hash that includes the path from the root, so the same tag or text at a different
path gets a different token. Parsing is lenient, because crawled pages often contain unclosed, stray
or truncated tags.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

# Container tags delimit sections of the page; flow tags are blocks within running text.
_CONTAINER_TAGS = frozenset(
    "article aside center dialog div footer form header main menu nav".split()
)
_FLOW_TAGS = frozenset(
    "address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "hgroup legend li ol p pre section summary table td th tr ul".split()
)
LAYOUT_TAGS = frozenset(["div", "td"])
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Open elements that each start tag implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr", "td", "th"},
}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}}

# Tags, and words in the class, id and role attributes, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies share sidebar "
    "social sponsor sponsored subscribe".split()
)
# Class names such as "has-sidebar" describe an element's context or topic, not its role.
_NON_ROLE_PREFIXES = ("has-", "with-", "no-", "layout-", "tag-", "category-")

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|title|textarea)(?=[\s/>]).*?(?:</\1[^>]*+>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    rf"|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL | re.IGNORECASE,
)
# Inline elements whose contents are not body text.
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
_NAMING_ATTRIBUTES = re.compile(
    r"""\s(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*))""", re.I
)
_HIDDEN = re.compile(
    r"""\shidden(?![^\s=/])|aria-hidden=["']?true|display:\s*none""", re.I
)
_NAME_WORDS = re.compile(r"(?<![a-z0-9])([a-z]+)\d?(?![a-z0-9])")
# Matches per-page ids such as the 12345 in "post-12345", but not the 8 in "column-8", which is
# part of the role.
_SERIAL_NUMBER = re.compile(r"(?<=[-_])\d{3,}")
# Python refuses to parse integers with thousands of digits, so numeric references are truncated.
# Eight digits already exceed the Unicode range.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*+")


def _decode_entities(raw_text: str) -> str:
    return unescape(
        _LONG_REFERENCE.sub(r"&#\1", raw_text) if "&#" in raw_text else raw_text
    )


def _hash_token(content: str, seed: int) -> int:
    return xxh3_64_intdigest(content.encode(), seed) >> 1


@dataclass(slots=True, eq=False)
class Element:
    """A block element. ``token`` identifies its start tag and path; ``token ^ 1`` its end tag."""

    tag: str
    token: int
    parent: Element | None = None
    named: bool = False
    furniture: bool = False
    in_article: bool = False
    texts: int = 0
    bare_boxes: int = 0

    def holds_a_part(self) -> bool:
        """Return whether this is a container, not a flow block or unnamed wrapper of one text."""
        if self.tag in LAYOUT_TAGS:
            return self.named or self.texts > 1
        return self.tag not in _FLOW_TAGS or (self.tag == "section" and self.named)


@dataclass(slots=True)
class Block:
    """A text block.

    ``place`` is its index in the token sequence, ``holder`` is its parent element and ``linked``
    is the number of characters inside links.
    """

    place: int
    text: str
    holder: Element
    linked: int


@dataclass
class Page:
    """A parsed page: its ``tokens`` and text ``blocks``, both in document order."""

    tokens: list[int] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)


class _PageParser:
    def __init__(self):
        self.page, self._open = Page(), Element("body", 0)
        self._open_tags: dict[str, int] = {}
        self._parts: list[str] = []
        self._linked, self._silent = 0, None
        self._in_link = self._after_break = False

    def text(self, raw_text: str) -> None:
        if not self._silent:
            self._parts.append(text := _decode_entities(raw_text))
            self._linked += len(text.strip()) if self._in_link else 0
            self._after_break = self._after_break and text.isspace()

    def tag(self, is_end_tag: bool, name: str, attributes: str) -> None:
        if self._silent:
            self._silent = None if is_end_tag and name == self._silent else self._silent
        elif name in _FLOW_TAGS or name in _CONTAINER_TAGS:
            self._end_text()
            self._end(name) if is_end_tag else self._start(name, attributes)
        elif name == "a":
            self._in_link = not is_end_tag
        elif name == "hr" or (name == "br" and self._after_break):
            self._end_text()
        elif name == "br":
            self._parts.append(" ")
            self._after_break = True

    def silence_until_end_of(self, name: str) -> None:
        self._silent = self._silent or name

    def finish(self) -> Page:
        self._end_text()
        while self._open.parent:
            self._close()
        return self.page

    def _end_text(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.page.blocks.append(
                Block(len(self.page.tokens), text, self._open, self._linked)
            )
            self.page.tokens.append(_hash_token(text, self._open.token ^ 1))
            self._open.texts += 1
            self._in_link = False
        self._parts, self._linked = [], 0

    def _start(self, name: str, attributes: str) -> None:
        while self._open.tag == "p" or self._open.tag in _IMPLIED_END_TAGS.get(
            name, ()
        ):
            self._close()
        parent, role, is_hidden = self._open, "", False
        if attributes:
            attr_values = (
                " ".join(map("".join, _NAMING_ATTRIBUTES.findall(attributes)))
                .lower()
                .split()
            )
            role = " ".join(
                value
                for value in attr_values
                if not value.startswith(_NON_ROLE_PREFIXES)
            )
            is_hidden = bool(_HIDDEN.search(attributes))
        is_named = bool(role)
        role_words = _NAME_WORDS.findall(role)
        if name in LAYOUT_TAGS and not is_named:
            # Unnamed layout elements can only be distinguished by their sibling index.
            role, parent.bare_boxes = str(parent.bare_boxes), parent.bare_boxes + 1
        is_boilerplate_tag = name in _BOILERPLATE_TAGS and not (
            name == "header" and parent.in_article
        )
        # <main> does not inherit the flag: its wrapper may be named after a sidebar it also contains.
        inherits_boilerplate = parent.furniture and name != "main"
        self._open = Element(
            name,
            _hash_token(f"{name} {_SERIAL_NUMBER.sub('', role)}", parent.token),
            parent,
            named=is_named,
            furniture=inherits_boilerplate
            or is_boilerplate_tag
            or is_hidden
            or bool(_BOILERPLATE_WORDS & set(role_words)),
            in_article=parent.in_article or name == "article",
        )
        self._open_tags[name] = self._open_tags.get(name, 0) + 1
        self.page.tokens.append(self._open.token)

    def _end(self, name: str) -> None:
        if name in HEADING_TAGS and self._open.tag in HEADING_TAGS:
            self._close()
        elif self._open_tags.get(name):
            while self._close() != name:
                pass

    def _close(self) -> str:
        closed, self._open = self._open, self._open.parent
        self._open.texts += closed.texts
        self._open_tags[closed.tag] -= 1
        self.page.tokens.append(closed.token ^ 1)
        return closed.tag


def read_page(html: str) -> Page:
    """Parse HTML into tokens and text blocks, decoding entities and collapsing whitespace."""
    parser, parts = _PageParser(), _MARKUP.split(html)
    tag_names = [name and name.lower() for name in parts[3::5]]
    last_end_idx = {
        name: i
        for i, name in enumerate(tag_names)
        if name in _IGNORED_TAGS and parts[5 * i + 2]
    }
    parser.text(parts[0])
    tags = zip(parts[2::5], tag_names, parts[4::5], parts[5::5])
    for i, (closing_slash, name, attributes, text) in enumerate(tags):
        if (
            not closing_slash
            and i < last_end_idx.get(name, 0)
            and not attributes.endswith("/")
        ):
            parser.silence_until_end_of(name)
        elif name:
            parser.tag(bool(closing_slash), name, attributes)
        if text:
            parser.text(text)
    return parser.finish()
