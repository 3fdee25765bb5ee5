"""Parse an HTML page into a sequence of visible text blocks, each with its ancestor tag path.

A path is a bitmask, so an element's path combines its parent's bits with its own at any depth. The
bits encode the open tags, the leaf tag containing the text, the hashed class and id words, and the
roles hinted at by those tags and words. An element with conflicting hints is flagged as mixed and
contributes no other hints.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Sequence
from functools import lru_cache
from html import unescape
from itertools import chain
from typing import NamedTuple

BLOCK_TAGS = """
    address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
# Maps each page role to the tag names and class, id and role attribute words that hint at it.
ROLE_HINTS = {
    "content": "article content entry main post prose story",
    "header": "branding header logo masthead topbar",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination skip tags toolbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": (
        "aside complementary popular rail recommended related share side sidebar social widget"
    ),
    "notice": "alert banner consent cookie cookies dialog gdpr modal notice overlay paywall popup",
    "advert": "ad ads adsbygoogle advert advertisement advertising promo sponsor sponsored",
    "form": "button form label login newsletter search signup subscribe",
    "comments": "comment comments discussion feedback reactions replies reply respond responses",
}
# Class names with these prefixes describe an element's state or topic rather than its role.
STATE_PREFIXES = ("category", "has", "no", "tag", "topic", "with", "without")
_HASHED_NAME_BITS = 32

_BIT_NAMES = [
    *(f"in {tag}" for tag in [*BLOCK_TAGS, "a"]),
    *(f"leaf {tag}" for tag in BLOCK_TAGS),
    *(f"hint {role}" for role in ROLE_HINTS),
    *(f"name {bucket}" for bucket in range(_HASHED_NAME_BITS)),
    "hint furniture",
    "hint mixed",
    "inset",
    "nearest furniture",
    "nearest content",
]
BIT = {name: 1 << index for index, name in enumerate(_BIT_NAMES)}

_LEAF_BITS = sum(BIT[f"leaf {tag}"] for tag in BLOCK_TAGS)
_NEAREST_BITS = BIT["nearest furniture"] | BIT["nearest content"]
_HIDDEN = 1 << len(BIT)
_ROLE_OF = {word: role for role, words in ROLE_HINTS.items() for word in words.split()}
_BLOCKS = frozenset(BLOCK_TAGS)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_CELL_TAGS = {"td", "th"}
_SEPARATORS = ("", " ", "\n")
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "tr": {"tr", *_CELL_TAGS},
    **dict.fromkeys(_CELL_TAGS, _CELL_TAGS),
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
}

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | [!?][^>]*+>?
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*+>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python cannot parse integers with thousands of digits; eight already exceed the Unicode range.
_LONG_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*+", re.ASCII)


class Block(NamedTuple):
    """A run of text between block tags. An inline ad (the ``inset`` bit) forms its own block.

    Attributes:
        text: Non-empty text, with character references decoded and whitespace collapsed.
        path: Bitmask of the ``BIT`` flags that apply to the entire text.
        link_share: Link density, i.e. the fraction of the text inside links.
        depth: Number of enclosing block elements.
        common_depth: Number of enclosing block elements shared with the previous block.
        parent: ID of the parent of the block element that contains the text.
        gap: Separator from the preceding text: a newline, or a space or empty string at the
            boundary of an inline ad.
    """

    text: str
    path: int
    link_share: float
    depth: int
    common_depth: int
    parent: int
    gap: str


def page_blocks(html: str | None) -> list[Block]:
    """Return a page's visible blocks in order, parsing malformed HTML on a best-effort basis."""
    parser = _BlockParser()
    parts = _MARKUP.split(html or "")
    parser.add_text(parts[0].removeprefix("\N{BYTE ORDER MARK}"))
    for slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.blocks


def joined_text(blocks: Sequence[Block], kept: Sequence[bool]) -> str:
    """Join the text of the kept blocks in order. Dropping an inline ad does not split its line."""
    parts, separator = [], ""
    for block, is_kept in zip(blocks, kept):
        separator = max(separator, block.gap, key=_SEPARATORS.index)
        if is_kept:
            parts += separator, block.text
            separator = ""
    return "".join(parts[1:])


def infer_label_from_markup(block: Block) -> bool | None:
    """Return whether a block is main text, or None if its markup hints are absent or conflict."""
    in_content = bool(block.path & BIT["hint content"])
    if block.path & BIT["nearest furniture"]:
        return False
    if block.path & BIT["hint mixed"]:
        return None
    if block.path & (BIT["hint furniture"] | BIT["hint header"]):
        return None if in_content else False
    return True if block.path & BIT["in article"] and block.link_share < 0.5 else None


class _BlockParser:
    """Tracks the stack of open elements and splits the text at block tags."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._tags, self._paths = [""], [0]
        self._places = defaultdict(list)
        # The (stack index, element ID) of each open block element.
        self._open_blocks = [(0, 0), (0, 0)]
        self._block_elements = self._common_depth = self._inset = 0
        self._gap = "\n"
        self._pieces, self._path, self._linked = [], -1, 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCKS:
            self.end_block()
            to_close = _IMPLICITLY_CLOSED_TAGS.get(tag, ())
            while (
                open_tag := self._tags[self._open_blocks[-1][0]]
            ) == "p" or open_tag in to_close:
                self._close_from(self._open_blocks[-1][0])
        if tag in _VOID_TAGS or attributes.endswith("/") and tag != "a":
            if tag == "br":
                self.add_text(" ")
            return
        if tag in _BLOCKS:
            self._block_elements += 1
            self._open_blocks.append((len(self._tags), self._block_elements))
        set_mask, clear_mask = _element_bits(tag, attributes)
        self._places[tag].append(len(self._tags))
        self._tags.append(tag)
        self._paths.append(self._paths[-1] & ~clear_mask | set_mask)

    def close(self, tag: str) -> None:
        indices = self._places[tag]
        if tag in _BLOCKS:
            self.end_block()
        if indices and (
            tag in _BLOCKS
            or tag in _NON_TEXT_TAGS
            or indices[-1] > self._open_blocks[-1][0]
        ):
            self._close_from(indices[-1])

    def add_text(self, text: str) -> None:
        path = self._paths[-1]
        if path & _HIDDEN:
            return
        if path & BIT["inset"] != self._inset:
            self._end_leaf()
            self._inset ^= BIT["inset"]
        if "&" in text:
            text = unescape(_LONG_REFERENCE.sub(r"&#\1", text))
        self._pieces.append(text)
        if not text.isspace():
            self._path &= path
            self._linked += len(text) if path & BIT["in a"] else 0

    def end_block(self) -> None:
        self._end_leaf()
        self._gap = "\n"

    def _end_leaf(self) -> None:
        if not self._pieces:
            return
        raw_text = "".join(self._pieces)
        self._gap = self._gap or " " * raw_text[:1].isspace()
        if text := " ".join(raw_text.split()):
            depth = len(self._open_blocks) - 2
            parent = self._open_blocks[-2][1]
            position = depth, self._common_depth, parent, self._gap
            self.blocks.append(
                Block(text, self._path, self._linked / len(raw_text), *position)
            )
            self._common_depth, self._gap = depth, " " * raw_text[-1].isspace()
        self._pieces, self._path, self._linked = [], -1, 0

    def _close_from(self, stack_index: int) -> None:
        while len(self._tags) > stack_index:
            self._places[self._tags.pop()].pop()
            self._paths.pop()
        while self._open_blocks[-1][0] >= stack_index:
            self._open_blocks.pop()
            self._common_depth = min(self._common_depth, len(self._open_blocks) - 2)


def _element_bits(tag: str, attributes: str) -> tuple[int, int]:
    """Return the bits an element sets in its inherited path, and the bits it clears first."""
    names, hidden = "", tag in _NON_TEXT_TAGS
    for name, value in _ATTRIBUTE.findall(attributes) if attributes else ():
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            names += " " + value
        elif name == "hidden" or name == "style" and _INVISIBLE_STYLE.search(value):
            hidden = True
    if tag in ("html", "body"):
        return _tag_and_name_bits(tag, "", False)
    return _tag_and_name_bits(tag, names, hidden)


@lru_cache(maxsize=4096)
def _tag_and_name_bits(tag: str, names: str, hidden: bool) -> tuple[int, int]:
    tokenized = [
        [word.lower() for word in _NAME_WORD.findall(name)] for name in names.split()
    ]
    tokenized = [
        words for words in tokenized if words and words[0] not in STATE_PREFIXES
    ]
    hints = [
        {_ROLE_OF[word] for word in words if word in _ROLE_OF}
        for words in [[tag], *tokenized]
    ]
    roles = set().union(*hints)
    is_boilerplate = bool(roles - {"content", "header"})
    flags = {f"in {tag}", f"leaf {tag}"}
    flags |= {
        f"name {zlib.crc32(word.encode()) % _HASHED_NAME_BITS}"
        for word in chain(*tokenized)
    }
    if is_boilerplate and {"content"} in hints and hints[0] <= {"content"}:
        flags.add("hint mixed")
    else:
        flags |= {f"hint {role}" for role in roles}
        if is_boilerplate:
            flags |= {"hint furniture", "nearest furniture"}
        elif "content" in roles:
            flags.add("nearest content")
        if "advert" in roles and tag not in _BLOCKS:
            flags.add("inset")
    set_mask = sum(BIT.get(name, 0) for name in flags) | (_HIDDEN if hidden else 0)
    cleared_groups = (
        group for group in (_LEAF_BITS, _NEAREST_BITS) if set_mask & group
    )
    return set_mask, sum(cleared_groups)
