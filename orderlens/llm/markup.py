"""Parse possibly malformed HTML into leaf text blocks, each with features of its tag path."""

import html
import re
import zlib
from collections import Counter
from typing import NamedTuple

# Elements whose content is treated as neither visible text nor markup.
_SKIPPED_TAGS_PATTERN = "iframe|noscript|script|style|template|textarea|title"
_TOKEN = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
    |({_SKIPPED_TAGS_PATTERN})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>|\Z)
    |[!?][^>]*>?
    |(/?)([a-z][^\s/>]*)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"']+))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Class names that describe a page's state or topic rather than the element.
_MODIFIER = re.compile(r"(?<![\w-])(?:category|has|is|no|tag|with)[-_][\w-]*")

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small
    span strike strong sub sup time tt u var wbr""".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements implicitly closed by a sibling with the same tag, and those allowed inside a paragraph.
_SIBLING_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())
_PHRASING_TAGS = _INLINE_TAGS | frozenset(
    "audio button canvas label object picture select svg video".split()
)
# Elements that group paragraphs without starting a new container.
_GROUPING_TAGS = frozenset("blockquote dl figure ol ul".split())
_SECTION_TAGS = frozenset("article aside footer header main nav section".split())
# Tags, and words in ids, classes and roles, that indicate boilerplate rather than main content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button dialog footer form header label menu nav select svg video".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright foot footer gdpr header
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies reply share sharing side sidebar signup social sponsor sponsored subscribe toolbar
    topbar widget""".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())

# A tag path is a bitset. The low bits hash its plain tags, the next hash its id, class and role
# words, and the top three flag boilerplate, article and content elements.
PLAIN_BITS = 48
NAME_BITS = 45
PATH_BITS = PLAIN_BITS + NAME_BITS + 3
FURNITURE, ARTICLE, CONTENT = (1 << bit for bit in range(PATH_BITS - 3, PATH_BITS))


class Block(NamedTuple):
    """A run of text without block-level tags, with its link density and tag path.

    ``climb`` is the number of levels ascended in the tree between the previous block and this one.
    Blocks whose elements are siblings have the same ``container``.
    """

    text: str
    linked: float
    path: int
    climb: int
    tag: str
    container: int


def extract_leaf_blocks(page: str | None) -> list[Block]:
    """Return a page's blocks in order, with HTML entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parts = _TOKEN.split(page or "")
    parser.text(parts[0])
    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.text(text)
    parser.end_block()
    return parser.blocks


class _BlockParser:
    """Tracks a page's open elements. Unmatched end tags are ignored and missing ones are implied."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._stack = [("", 0)]
        self._numbers, self._elements = [0, 0], 0
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link = False
        self._linked = 0
        self._depth = self._lowest = 1

    def text(self, text: str) -> None:
        self._pieces.append(text := html.unescape(text))
        self._linked += self._in_link * len(text)

    def open(self, tag: str, attributes: str) -> None:
        self._in_link |= tag == "a"
        if tag in _VOID_TAGS or (tag == "svg" and attributes.endswith("/")):
            self._pieces.append("" if tag in _INLINE_TAGS else " ")
            return
        attribute_words = _names(attributes) if attributes else set()
        if (
            tag in _INLINE_TAGS
            and attribute_words.isdisjoint(_BOILERPLATE_WORDS)
            and not self._open.get(tag)
        ):
            return
        self.end_block()
        if self._stack[-1][0] == "p" and tag not in _PHRASING_TAGS:
            self._leave("p")
        if self._stack[-1][0] == tag and tag in _SIBLING_CLOSED_TAGS:
            self._leave(tag)
        parent_tag, path = self._stack[-1]
        if tag in _HEADING_TAGS and parent_tag == "header" and path & ARTICLE:
            path = self._stack[-2][1]
        elif tag == "main":
            path &= ~FURNITURE
        self._stack.append((tag, path | _element_feature_bits(tag, attribute_words)))
        self._open[tag] += 1
        self._elements += 1
        self._numbers.append(
            self._numbers[-1] if tag in _GROUPING_TAGS else self._elements
        )

    def close(self, tag: str) -> None:
        if self._open.get(tag):
            self.end_block()
            self._leave(tag)
        elif tag in ("br", "p"):
            self._pieces.append(" ")
        self._in_link &= tag in _INLINE_TAGS and tag != "a"

    def end_block(self) -> None:
        raw_text = "".join(self._pieces)
        if text := " ".join(raw_text.split()):
            tag, path = self._stack[-1]
            link_density = self._linked / len(raw_text)
            levels_ascended = self._depth - self._lowest
            self.blocks.append(
                Block(text, link_density, path, levels_ascended, tag, self._numbers[-2])
            )
            self._depth = self._lowest = len(self._stack)
        self._pieces, self._linked = [], 0

    def _leave(self, tag: str) -> None:
        popped_tag = None
        while popped_tag != tag:
            popped_tag, _ = self._stack.pop()
            self._open[popped_tag] -= 1
            self._numbers.pop()
        self._lowest = min(self._lowest, len(self._stack))


def _names(attributes: str) -> set[str]:
    """Extract the words in an element's id, classes and role, adding "popup" if it is hidden."""
    words = set()
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            words.update(map(str.lower, _NAME_WORD.findall(_MODIFIER.sub("", value))))
        elif name == "hidden" or (
            name == "style" and "display:none" in value.replace(" ", "")
        ):
            words.add("popup")
    return words


def _element_feature_bits(tag: str, attribute_words: set[str]) -> int:
    if tag in ("body", "head", "html"):
        return 0
    bits = (
        1 << zlib.crc32(b"div" if tag in _SECTION_TAGS else tag.encode()) % PLAIN_BITS
    )
    if tag in _SECTION_TAGS:
        attribute_words = attribute_words | {tag}
    for word in attribute_words:
        bits |= 1 << PLAIN_BITS + zlib.crc32(word.encode()) % NAME_BITS
    if tag in _BOILERPLATE_TAGS or not attribute_words.isdisjoint(_BOILERPLATE_WORDS):
        return bits | FURNITURE
    return (
        bits
        | ARTICLE * (tag == "article")
        | CONTENT * (not attribute_words.isdisjoint(_CONTENT_WORDS))
    )
