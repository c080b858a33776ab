"""Split an HTML page into text blocks, each with the hash of its enclosing element subtree."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
import xxhash

# Elements are classified by tag, ARIA role, or keywords in their class or id.
INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s
    samp small span strike strong sub sup time tt u var""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template textarea
    title video""".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog menu menubar navigation
    search""".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement banner breadcrumb breadcrumbs consent cookie cookies footer
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related share
    sidebar social sponsor sponsored subscribe teaser widget""".split()
)
COMMENT_WORDS = frozenset("comment comments replies reply".split())
ARTICLE_WORDS = frozenset("article entry post story".split())

# Maps a start tag to the open elements it implicitly closes, as their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
    "body": {"head"},
}
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes like "has-sidebar" describe an element's contents, not the element itself.
_MODIFIER = re.compile(r"(?<![a-z])(?:has|with|no)[-_]\S*")

# Page zones, ordered from least to most likely to be main content. A page-wide wrapper can look
# like boilerplate, so an article nested in boilerplate ranks above plain boilerplate.
IN_FURNITURE, IN_WRAPPED_ARTICLE, IN_BODY, IN_MAIN, IN_ARTICLE = range(5)

BLOCK_FIELDS = "text string, subtree long, place long, zone int, link_chars int"
_BLOCK = pa.struct(
    {
        "text": pa.string(),
        "subtree": pa.int64(),
        "place": pa.int64(),
        "zone": pa.int32(),
        "link_chars": pa.int32(),
    }
)


@dataclass
class _Element:
    tag: str
    place: int
    zone: int
    hidden: bool
    content: list[str] = field(default_factory=list)
    blocks: list[dict] = field(default_factory=list)


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


class _BlockParser(HTMLParser):
    """Tracks the stack of open elements as a browser would, without building a DOM tree."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[dict] = []
        self._open = [_Element("", 0, IN_BODY, False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link, self._link_chars = False, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE_TAGS:
            self._in_link |= tag == "a" and any(name == "href" for name, _ in attrs)
        elif tag in NON_TEXT_TAGS:
            self._push(_Element(tag, 0, IN_FURNITURE, True))
        elif tag in ("br", "hr"):
            self._end_block()
        elif tag not in VOID_TAGS:
            self._end_block()
            while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._pop()
            self._push(_create_child_element(self._open[-1], tag, dict(attrs)))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._open_tags[tag]:
            while self._pop().tag != tag:
                pass
        elif tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].hidden:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment start, as browsers do, since HTML has no marked sections."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # Avoid emitting a truncated tag or comment at the end of the page as text.
        if not re.match("<[A-Za-z/!?]", self.rawdata):
            super().close()
        while self._open:
            self._pop()

    def _push(self, element: _Element) -> None:
        self._open.append(element)
        self._open_tags[element.tag] += 1

    def _pop(self) -> _Element:
        self._end_block()
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.content:
            self._in_link = False
            subtree_hash = _hash("\n".join([element.tag, *element.content]))
            for block in element.blocks:
                block["subtree"] = subtree_hash
            if self._open:
                self._open[-1].content.append(f"\t{subtree_hash}")
        return element

    def _end_block(self) -> None:
        element = self._open[-1]
        if element.hidden or not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            path_hash = element.place
            zone = element.zone
            link_chars = self._link_chars
            self.blocks.append(
                {
                    "text": text,
                    "place": path_hash,
                    "zone": zone,
                    "link_chars": link_chars,
                }
            )
            element.blocks.append(self.blocks[-1])
            element.content.append(text)
        self._pieces, self._link_chars = [], 0


def _create_child_element(
    parent: _Element, tag: str, attributes: dict[str, str | None]
) -> _Element:
    if tag in ("html", "body"):
        return _Element(tag, 0, parent.zone, parent.hidden)
    class_and_id = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
    words = [
        word.lower() for word in _NAME_WORD.findall(_MODIFIER.sub("", class_and_id))
    ]
    style = (attributes.get("style") or "").replace(" ", "")
    # User comments are often marked up as articles and can be longer than the main content.
    is_main_content = tag == "main" or (
        tag == "article" and not ARTICLE_WORDS.isdisjoint(words)
    )
    is_comment = not is_main_content and not COMMENT_WORDS.isdisjoint(words)
    hidden = (
        parent.hidden or is_comment or "hidden" in attributes or "display:none" in style
    )
    zone = _classify_zone(parent.zone, tag, attributes.get("role"), words)
    return _Element(tag, _hash(f"{parent.place} {tag} {words[:1]}"), zone, hidden)


def _classify_zone(
    parent_zone: int, tag: str, role: str | None, words: list[str]
) -> int:
    is_boilerplate = role in BOILERPLATE_ROLES or not BOILERPLATE_WORDS.isdisjoint(
        words
    )
    if "main" in (tag, role):
        return max(parent_zone, IN_MAIN)
    if "article" in (tag, role):
        # Treat an article nested in another article as a user comment.
        is_main_content = parent_zone in (IN_BODY, IN_MAIN) and not is_boilerplate
        return IN_ARTICLE if is_main_content else IN_WRAPPED_ARTICLE
    is_site_header = (
        parent_zone == IN_BODY
        and "header" in (tag, *words)
        and ARTICLE_WORDS.isdisjoint(words)
    )
    return (
        IN_FURNITURE
        if tag in BOILERPLATE_TAGS or is_boilerplate or is_site_header
        else parent_zone
    )


def extract_blocks(html: str) -> list[dict]:
    """Return the page's visible text blocks in document order.

    ``subtree`` hashes the tags and text under the innermost block element enclosing ``text``, and
    ``place`` hashes that element's DOM path. ``link_chars`` counts the characters inside links.
    """
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    return parser.blocks


def page_blocks(pages: pa.Array) -> pa.Array:
    return pa.array(
        [extract_blocks(html) for html in pages.to_pylist()], pa.list_(_BLOCK)
    )
