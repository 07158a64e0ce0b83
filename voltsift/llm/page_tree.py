"""Parse a web page into a tree of blocks and flag boilerplate based on its markup."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML elements, grouped by how they affect text extraction.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup hr legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr "
    "ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object script select style svg template textarea title "
    "video".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLICIT_CLOSE_RULES = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class/id keywords that indicate boilerplate rather than main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies copyright disqus footer header masthead menu modal nav navigation newsletter notice "
    "pagination popup promo related replies reply respond responses share sharing sidebar signup social sponsor "
    "sponsored subscribe".split()
)
# Suffixes appended to a keyword without a separator, as in "commentlist" or "navbar".
_CONTAINER_SUFFIX = re.compile(r"(?:area|bar|block|box|list|slot|unit|wrap|wrapper)$")
_CONTENT_HEADER = re.compile(r"(?:article|entry|post|story)[-_]*header", re.IGNORECASE)
# Modifier classes such as "has-sidebar" or "tag-social" describe a property of an element, not its role.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Node:
    """A block element, or an untagged run of text and inline markup between block boundaries.

    ``place`` is its index in document order, ``look`` its CSS class, ``furniture`` whether it is boilerplate,
    ``titled`` whether it contains a main heading or region, and ``opening`` its first text run. The counts
    initially exclude descendants.
    """

    tag: str
    parent: Node | None
    place: int
    look: str = ""
    furniture: bool = False
    is_header: bool = False
    titled: bool = False
    opening: Node | None = None
    parts: list[str] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0

    def path(self) -> Iterator[Node]:
        """Yield this node and its ancestors, up to the body."""
        node = self
        while node:
            yield node
            node = node.parent


def parse_blocks(html: str) -> list[Node]:
    """Return the page's nodes in document order, body first. Parsing accepts any input and is non-recursive."""
    parser = _BlockParser()
    # Unlike browsers, Python's parser fails on unknown marked sections and oversized numeric character references.
    parser.feed(_OVERSIZED_CHAR_REF.sub("\ufffd", html).replace("<![", "<!-["))
    parser.close()
    return parser.nodes


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("body", None, 0)]
        self._block, self._run = self.nodes[0], None
        self._stack: list[tuple[str, bool]] = []
        self._open: Counter[str] = Counter()
        self._hiding = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        attributes = {name: value or "" for name, value in attrs}
        if tag == "a":
            self.handle_endtag("a")
            if "href" not in attributes:
                return
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._run = None
            while (
                self._block.tag == "p"
                or self._block.tag in _IMPLICIT_CLOSE_RULES.get(tag, ())
            ):
                self.handle_endtag(self._block.tag)
        if tag in _VOID_TAGS:
            return self.handle_data(" ") if tag == "br" else None
        signals = _get_boilerplate_signals(tag, attributes)
        is_header = signals == {"header"}
        is_boilerplate = bool(signals) and not (
            is_header and self._heads_content(attributes)
        )
        is_hidden = (
            tag in _IGNORED_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        )
        # Keep inline markup inside a paragraph as part of its text, even if it has boilerplate signals.
        is_hidden |= (
            is_boilerplate
            and not is_block
            and self._block.tag not in ("p", "pre", "li", *HEADINGS)
        )
        self._stack.append((tag, is_hidden))
        self._open[tag] += 1
        self._hiding += is_hidden
        if is_block:
            self._block = self._add(tag)
            self._block.look, self._block.furniture = (
                attributes.get("class", ""),
                is_boilerplate,
            )
            self._block.is_header = is_header
        elif tag == "a" and not self._hiding:
            self._run = self._run or self._add("")
            self._run.tags += 1
            self._run.link_tags += 1

    def handle_endtag(self, tag: str) -> None:
        """Close the innermost open element with this tag and its descendants. Unmatched end tags are ignored."""
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            closed_tag, is_hidden = self._stack.pop()
            self._open[closed_tag] -= 1
            self._hiding -= is_hidden
            if closed_tag in _BLOCK_TAGS:
                self._block, self._run = self._block.parent, None

    def handle_data(self, data: str) -> None:
        if self._hiding or not (self._run or data.strip()):
            return
        self._run = self._run or self._add("")
        self._run.parts.append(data)
        self._run.chars += len(data.strip())
        self._run.link_chars += len(data.strip()) if self._open["a"] else 0

    def _add(self, tag: str) -> Node:
        self.nodes.append(Node(tag, self._block, len(self.nodes)))
        return self.nodes[-1]

    def _heads_content(self, attributes: dict[str, str]) -> bool:
        """Return whether a header at the current position is a content header rather than the site banner."""
        in_content = any(self._open[name] for name in ("article", "main", "section"))
        return in_content or bool(_CONTENT_HEADER.search(attributes.get("class", "")))


def _get_boilerplate_signals(tag: str, attributes: dict[str, str]) -> set[str]:
    signals = {tag} & _BOILERPLATE_TAGS
    if attributes and tag not in HEADINGS:
        class_and_id = _MODIFIER_CLASS.sub(
            "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
        )
        words = [
            word.lower()
            for word in (
                *_NAME_WORD.findall(class_and_id),
                attributes.get("aria-label", ""),
            )
        ]
        signals |= _BOILERPLATE_KEYWORDS.intersection(
            [*words, *(_CONTAINER_SUFFIX.sub("", word) for word in words)]
        )
        signals |= {attributes.get("role")} & _BOILERPLATE_ROLES
    return signals
