"""Parse a web page into text blocks, each annotated with its DOM position and markup metadata."""

import re
import zlib
from collections import Counter, defaultdict
from html import unescape
from typing import NamedTuple

import pyarrow as pa

# HTML elements grouped by rendering: block-level, void (no content), and not rendered as text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noframes noscript object script select style svg template textarea title video".split()
)
# Tags, ARIA roles, and class name or id tokens that mark the boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist
    comments consent cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo related replies reply share sharing sidebar signup social sponsor sponsored
    subscribe toolbar topbar""".split()
)

# Matches a comment, declaration or tag; an unterminated one extends to the end of the page. The standard library's
# parser is not used because it fails on some malformed declarations and takes quadratic time on others.
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
# Maps an open element to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {"p": BLOCK_TAGS, "li": {"li"}, "tr": {"tr"}}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("dd", "dt"), {"dd", "dt"}) | dict.fromkeys(
    ("td", "th"), {"td", "th", "tr"}
)
# Classes such as "has-sidebar" or "tag-social" are modifiers and do not identify the element's role.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*"
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_SERIAL_NUMBER_PATTERN = re.compile(r"[-_][0-9]+")
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
_MENU_LINK_DENSITY = 0.8
_CACHED_LABELS, _LONGEST_CACHED_LABEL = 4096, 512
# Use a plain dict: this module is pickled by value for the executors, which `functools.lru_cache` does not support.
_label_cache: dict[tuple[str, str, bool], tuple[bytes, bool]] = {}


class Block(NamedTuple):
    """One line of a page's text. Depths are the number of open elements, counted from the root."""

    text: str
    slot: int  # hash of the DOM path (tags and classes), stable across pages that share a template
    container: int  # sequential ID of the parent element within the page
    depth: int
    shared_depth: (
        int  # depth of the lowest common ancestor of this block and the previous one
    )
    article_depth: int  # depth of the innermost element marked as an article, or 0 if there is none
    in_main: (
        bool  # whether the block is inside an article element or the page's main region
    )
    heading: int  # heading level starting at 1, or 0 if not a heading
    furniture: bool


_ARROW_TYPES = {str: pa.string(), int: pa.int64(), bool: pa.bool_()}
BLOCKS_TYPE = pa.list_(
    pa.struct(
        [
            (name, _ARROW_TYPES[field_type])
            for name, field_type in Block.__annotations__.items()
        ]
    )
)


class _Element(NamedTuple):
    tag: str = ""
    number: int = 0
    slot: int = 0
    block_depth: int = 0
    article_depth: int = 0
    in_main: bool = False
    furniture: int = 0  # ID (`number`) of the innermost element marked as boilerplate
    hidden: bool = False
    link: bool = False


def _parse_label(tag: str, label: str, in_main: bool) -> tuple[bytes, bool]:
    """Return an element's DOM path segment and whether its tag, classes or id mark it as boilerplate."""
    label = _SERIAL_NUMBER_PATTERN.sub("", _DESCRIPTIVE_CLASS_PATTERN.sub("", label))
    tokens = [part.lower() for part in _NAME_PART_PATTERN.findall(label)]
    boilerplate_markers = BOILERPLATE_NAMES.intersection(tokens) | BOILERPLATE_TAGS & {
        tag
    }
    if in_main or not {"article", "entry", "post"}.isdisjoint(tokens):
        boilerplate_markers -= {"header"}
    return f"{tag} {label}".encode() if tag in BLOCK_TAGS else b"", bool(
        boilerplate_markers
    )


def _parse_label_cached(tag: str, label: str, in_main: bool) -> tuple[bytes, bool]:
    """Memoize `_parse_label`, since a site reuses the same few labels on all its pages."""
    if not (parsed := _label_cache.get((tag, label, in_main))):
        parsed = _parse_label(tag, label, in_main)
        if len(_label_cache) >= _CACHED_LABELS:
            _label_cache.clear()
        if len(tag) + len(label) <= _LONGEST_CACHED_LABEL:
            _label_cache[tag, label, in_main] = parsed
    return parsed


class _BlockParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self.furniture_of_block: list[int] = []
        self.possible_wrappers: set[int] = set()
        self._open = [_Element()]
        self._depths_of_tag = defaultdict(list)
        self._elements = 0
        self._pieces: list[tuple[str, _Element]] = []
        self._shared_depth = 0

    def read(self, html: str) -> None:
        """Parse a whole page into `self.blocks`."""
        pos = 0
        while match := _MARKUP_PATTERN.search(html, pos):
            (start, end), (closing_slash, tag, attribute_text) = (
                match.span(),
                match.groups(""),
            )
            if start > pos:
                self._add_text(html[pos:start])
            pos, tag = end, tag.lower()
            if closing_slash:
                self._end_tag(tag)
            elif tag in HIDDEN_TAGS and attribute_text.endswith("/"):
                continue
            elif tag in _RAW_TEXT_END_PATTERNS:
                pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
            elif tag:
                self._start_tag(tag, attribute_text)
        self._add_text(html[pos:])
        self._end_block()

    def _start_tag(self, tag: str, attribute_text: str) -> None:
        if tag in BLOCK_TAGS:
            while tag not in VOID_TAGS and tag in _IMPLICITLY_CLOSED_BY.get(
                self._open[self._open[-1].block_depth].tag, ()
            ):
                self._close(self._open[-1].block_depth)
            if not self._open[-1].hidden:
                self._end_block()
        if tag not in VOID_TAGS:
            self._depths_of_tag[tag].append(len(self._open))
            raw_attributes = (
                _ATTRIBUTE_PATTERN.findall(attribute_text) if attribute_text else ()
            )
            self._open.append(
                self._new_element(
                    tag,
                    {
                        name.lower(): value.strip("\"'")
                        for name, value in raw_attributes
                    },
                )
            )

    def _end_tag(self, tag: str) -> None:
        depths = self._depths_of_tag[tag]
        if depths and (
            tag in BLOCK_TAGS
            or tag in HIDDEN_TAGS
            or depths[-1] > self._open[-1].block_depth
        ):
            self._close(depths[-1])
        elif tag == "p":
            self._end_block()

    def _add_text(self, raw_text: str) -> None:
        if raw_text and not self._open[-1].hidden:
            self._pieces.append((unescape(raw_text), self._open[-1]))

    def _end_block(self) -> None:
        """Flush the buffered text into a new block, unless it is blank."""
        if not self._pieces:
            return
        fragments, self._pieces = self._pieces, []
        text = _normalize_whitespace("".join([data for data, _ in fragments]))
        if not text:
            return
        depth = fragments[0][1].block_depth
        element = self._open[depth]
        parent = self._open[max(depth - 1, 0)]
        link_chars = sum([len(data.strip()) for data, node in fragments if node.link])
        is_menu = (
            link_chars >= _MENU_LINK_DENSITY * len(text)
            and not element.article_depth
            and element.tag not in ("h1", "h2")
        )
        dom_position = (
            element.slot,
            parent.number,
            depth,
            self._shared_depth,
            element.article_depth,
            element.in_main,
        )
        self.blocks.append(
            Block(text, *dom_position, _HEADING_LEVELS.get(element.tag, 0), is_menu)
        )
        self.furniture_of_block.append(
            min([node.furniture for data, node in fragments if data.strip()])
        )
        self._shared_depth = depth

    def _close(self, depth: int) -> None:
        if depth <= self._open[-1].block_depth and not self._open[depth].hidden:
            self._end_block()
        while len(self._open) > depth:
            self._depths_of_tag[self._open.pop().tag].pop()
        self._shared_depth = min(self._shared_depth, depth - 1)

    def _new_element(self, tag: str, attributes: dict[str, str]) -> _Element:
        self._elements += 1
        parent = self._open[-1]
        element_id = self._elements
        depth = len(self._open)
        role = attributes.get("role")
        label = (
            ""
            if tag in ("html", "body")
            else f"{attributes.get('class', '')} {attributes.get('id', '')}"
        )
        path_segment, has_boilerplate_marker = _parse_label_cached(
            tag, label, parent.in_main
        )
        is_boilerplate = has_boilerplate_marker or role in BOILERPLATE_ROLES
        if is_boilerplate and (tag == "form" or tag not in BOILERPLATE_TAGS):
            self.possible_wrappers.add(element_id)
        is_article = (
            "article" in (tag, role) or attributes.get("itemprop") == "articleBody"
        )
        is_main = "main" in (tag, role)
        is_block = tag in BLOCK_TAGS
        return _Element(
            tag,
            element_id,
            zlib.crc32(path_segment, parent.slot) if is_block else parent.slot,
            depth if is_block else parent.block_depth,
            depth if is_article else parent.article_depth,
            parent.in_main or is_main or is_article,
            0 if is_main else element_id if is_boilerplate else parent.furniture,
            parent.hidden or _is_hidden(tag, attributes),
            parent.link or tag == "a" and "href" in attributes,
        )


def _normalize_whitespace(text: str) -> str:
    # Space is the only printable whitespace character, so most lines can skip the split and join.
    text = text.strip()
    return text if text.isprintable() and "  " not in text else " ".join(text.split())


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    style = attributes.get("style")
    return (
        tag in HIDDEN_TAGS
        or "hidden" in attributes
        or bool(style and _HIDDEN_STYLE_PATTERN.search(style))
    )


def parse_blocks(html: str) -> list[Block]:
    """Return a page's visible blocks in order, with character references decoded and whitespace collapsed.

    Malformed or truncated markup is tolerated. Scripts, styles, controls and hidden elements produce no text.
    """
    parser = _BlockParser()
    parser.read(_OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    annotated_blocks = list(zip(parser.blocks, parser.furniture_of_block, strict=True))
    text_lengths = Counter()
    for block, boilerplate_id in annotated_blocks:
        text_lengths[boilerplate_id] += len(block.text)
    # A form or a class like "sidebar-layout" can wrap the whole page; keep it if it has the headline and most text.
    headline_wrapper_ids = parser.possible_wrappers & {
        boilerplate_id
        for block, boilerplate_id in annotated_blocks
        if block.heading == 1
    }
    content_ids = {0} | {
        boilerplate_id
        for boilerplate_id in headline_wrapper_ids
        if text_lengths[boilerplate_id] > 2 * text_lengths[0]
    }
    return [
        block if boilerplate_id in content_ids else Block(*block[:-1], furniture=True)
        for block, boilerplate_id in annotated_blocks
    ]
