"""Parse HTML, including malformed markup, into a balanced stream of block tags and text."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from html import unescape

from zaranda.llm.main_text import HEADING_TAGS, is_boilerplate
from zaranda.llm.wrappers import TEXT, Slot, Term

# HTML elements grouped by rendering behaviour: non-rendered, line break and block-level.
_NON_RENDERED_TAGS = frozenset(
    "iframe noscript script style template textarea title".split()
)
_BREAK_TAGS = frozenset({"br", "hr"})
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup li main menu nav ol p pre section summary table td
    th tr ul""".split()
)
# Void elements and elements whose tags are optional.
_NON_CONTENT_TAGS = frozenset(
    "area base body col embed head html img input link meta source track wbr".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"td", "th", "tr"},
}
_IMPLIED_END_TAGS |= dict.fromkeys(["td", "th"], {"td", "th"}) | dict.fromkeys(
    HEADING_TAGS, HEADING_TAGS
)
# Terms are traversed recursively, so deeply nested pages keep only their outermost and innermost
# levels intact. Non-semantic containers in between are flattened into their parent.
_OUTER_LEVELS, _INNER_LEVELS = 64, 16
_CONTENT_TAGS = HEADING_TAGS | {"article", "main", "p"}

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|<!--.*?(?:-->|\Z)|<[!?][^>]*>?",
    re.S,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names that do not describe an element's purpose: generated names, topic tags and layout states.
_IGNORED_NAME_PATTERN = re.compile(
    r"\b[A-Za-z]*\d+[A-Za-z][A-Za-z\d]*|\b(?:category|tag|has|no|with)-\S*"
)


def parse_page(html: str, numbered: bool = False) -> tuple[Term, list[str]]:
    """Return a wrapper matching only this page, and the page's text blocks in document order.

    Character references are decoded and whitespace is collapsed to single spaces.
    If ``numbered`` is set, each slot records the index of its block.
    """
    parser, pos = _PageParser(numbered), 0
    while match := _MARKUP_PATTERN.search(html, pos):
        if match.start() > pos:
            parser.add_text(html[pos : match.start()])
        closing, tag, attributes = match.groups("")
        tag, pos = tag.lower(), match.end()
        if closing:
            parser.close(tag)
        elif tag in _NON_RENDERED_TAGS:
            end_match = re.compile(f"</{tag}", re.I).search(html, pos)
            pos = end_match.start() if end_match else len(html)
        elif tag:
            parser.open(tag, attributes)
    parser.add_text(html[pos:])
    return parser.finish(), parser.blocks


def _build_label(tag: str, attributes: str) -> str:
    """Build a label from the tag and its class, id and role words, omitting page-specific numbers."""
    names = set()
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "role") or name == "id" and tag not in HEADING_TAGS:
            names.update(
                map(
                    str.lower,
                    _NAME_WORD_PATTERN.findall(_IGNORED_NAME_PATTERN.sub(" ", value)),
                )
            )
        elif (
            name == "hidden" or name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            names.add("hidden")
    return ".".join([tag, *sorted(names)])


def _is_semantic_label(label: str) -> bool:
    return label.partition(".")[0] in _CONTENT_TAGS or is_boilerplate(label)


def _tree_height(terms: Sequence[Term]) -> int:
    return max(
        (1 + _tree_height(term.children) for term in terms if not term.slot), default=0
    )


def _flatten_terms(
    terms: Sequence[Term], max_depth: int, in_furniture: bool = False
) -> Iterator[Term]:
    """Flatten terms to ``max_depth`` semantic levels plus one boilerplate level, keeping all text."""
    for term in terms:
        if term.slot:
            yield term
        elif max_depth and _is_semantic_label(term.label):
            yield Term(term.label, tuple(_flatten_terms(term.children, max_depth - 1)))
        elif not in_furniture and is_boilerplate(term.label):
            yield Term(
                term.label, tuple(_flatten_terms(term.children, 0, in_furniture=True))
            )
        else:
            yield from _flatten_terms(term.children, max_depth, in_furniture)


@dataclass
class _OpenElement:
    """An open element, whose terms begin at ``start`` and nest ``height`` elements deep."""

    tag: str
    label: str
    start: int = 0
    height: int = 0
    pieces: list[str] = field(default_factory=list)
    link_chars: int = 0


class _PageParser:
    """Builds a page's term tree and text blocks using a stack of open elements."""

    def __init__(self, numbered: bool) -> None:
        self.blocks: list[str] = []
        self._open = [_OpenElement("#page", "page")]
        self._open_tags: Counter[str] = Counter()
        self._terms: list[Term] = []
        self._numbered, self._in_link = numbered, False

    def add_text(self, raw_text: str) -> None:
        element, text = self._open[-1], unescape(raw_text)
        element.pieces.append(text)
        if self._in_link:
            element.link_chars += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end_element()
            self._end_block()
            self._begin_element(
                tag, _build_label(tag, attributes) if attributes else tag
            )
        elif tag in _BREAK_TAGS:
            self._end_block()
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag not in _NON_CONTENT_TAGS and not attributes.endswith("/"):
            if is_boilerplate(label := _build_label(tag, attributes)):
                self._begin_element(tag, label)

    def close(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif open_count := self._open_tags.get(tag):
            while self._open_tags[tag] == open_count:
                self._end_element()
        elif tag in _BLOCK_TAGS:
            self._end_block()

    def finish(self) -> Term:
        while len(self._open) > 1:
            self._end_element()
        self._end_block()
        return Term(self._open[0].label, tuple(self._terms))

    def _begin_element(self, tag: str, label: str) -> None:
        self._open.append(_OpenElement(tag, label, len(self._terms)))
        self._open_tags[tag] += 1

    def _end_element(self) -> None:
        self._end_block()
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.start == len(self._terms):
            return
        height = element.height
        should_flatten = len(self._open) >= _OUTER_LEVELS and height >= _INNER_LEVELS
        if not should_flatten or _is_semantic_label(element.label):
            children = tuple(self._terms[element.start :])
            if should_flatten:
                children = tuple(_flatten_terms(children, _INNER_LEVELS // 2))
                height = _tree_height(children)
            self._terms[element.start :] = [Term(element.label, children)]
            height += 1
        self._open[-1].height = max(self._open[-1].height, height)

    def _end_block(self) -> None:
        element = self._open[-1]
        if element.pieces and (text := " ".join("".join(element.pieces).split())):
            block_indices = (len(self.blocks),) if self._numbered else ()
            link_chars = min(element.link_chars, len(text))
            slot = Slot(
                1, len(text), link_chars, zlib.crc32(text.encode()), block_indices
            )
            self._terms.append(Term(TEXT, (), False, slot))
            self.blocks.append(text)
        element.pieces, element.link_chars = [], 0
