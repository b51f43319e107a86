"""Wrapper induction: union-free regular expressions over the tags and text of a page template.

Following Crescenzi, Mecca and Merialdo (2001), each page starts as a wrapper that matches only
itself, and aligning two wrappers generalises them. Mismatched text becomes a slot, terms with
different counts become a repeat group, and terms found on only one side become optional. Tags are
balanced, so the expression is a tree: an element's children are the terms between its two tags.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

TEXT, REPEAT = "#text", "+"


class Slot(NamedTuple):
    """Statistics for the texts at one position. ``constant`` is their checksum if all are equal."""

    seen: int
    chars: int
    link_chars: int
    constant: int | None
    blocks: tuple[int, ...] = ()

    def joined(self, other: Slot) -> Slot:
        """Return this slot merged with ``other``."""
        return Slot(
            self.seen + other.seen,
            self.chars + other.chars,
            self.link_chars + other.link_chars,
            self.constant if self.constant == other.constant else None,
            self.blocks + other.blocks,
        )


class Term(NamedTuple):
    """A wrapper node: an element, a ``TEXT`` with its slot, or a ``REPEAT`` group of its children.

    ``seen`` counts the page elements or text nodes merged into the term.
    """

    label: str
    children: tuple[Term, ...] = ()
    optional: bool = False
    slot: Slot | None = None
    seen: int = 1

    def __str__(self) -> str:
        inner = "".join(map(str, self.children))
        if self.label == REPEAT:
            return f"({inner}){'*' if self.optional else '+'}"
        if self.slot:
            pattern = "#slot" if self.slot.constant is None else TEXT
        else:
            pattern = f"<{self.label}>{inner}</{self.label}>"
        return f"({pattern})?" if self.optional else pattern

    def size(self) -> int:
        """Count the terms in this subtree, including this one."""
        return 1 + sum(map(Term.size, self.children))

    def to_json(self) -> str:
        """Serialise the wrapper to JSON for storage."""
        return json.dumps(self, separators=(",", ":"))

    @classmethod
    def from_json(cls, json_str: str) -> Term:
        """Deserialise a wrapper written by :meth:`to_json`."""

        def build(
            label: str, children: list, optional: bool, slot: list | None, seen: int
        ) -> Term:
            child_terms = tuple(build(*child) for child in children)
            return cls(label, child_terms, optional, slot and Slot(*slot[:-1]), seen)

        return build(*json.loads(json_str))


def generalise(left: Term, right: Term) -> Term:
    """Merge two wrappers with the same label into one that matches everything either matches."""
    optional = left.optional or right.optional
    seen = left.seen + right.seen
    if left.slot:
        return Term(TEXT, (), optional, left.slot.joined(right.slot), seen)
    if left.label == REPEAT:
        return _build_repeat_term([left, right])._replace(optional=optional)
    return Term(
        left.label, _align_terms(left.children, right.children), optional, None, seen
    )


def iter_members(terms: Sequence[Term]) -> Iterator[Term]:
    """Yield the terms in order, flattening each repeat group into its children."""
    for term in terms:
        yield from term.children if term.label == REPEAT else (term,)


def _align_terms(left: Sequence[Term], right: Sequence[Term]) -> tuple[Term, ...]:
    labels = [term.label for term in left]
    if REPEAT not in labels and labels == [term.label for term in right]:
        return tuple(map(generalise, left, right))

    groups = _find_repeat_groups(left, right)
    left, right = _collapse_repeats(left, groups), _collapse_repeats(right, groups)
    keys = [
        [groups.get(_leading_label(term), term.label) for term in side]
        for side in (left, right)
    ]
    if keys[0] == keys[1]:
        return tuple(map(generalise, left, right))
    terms = []
    for opcode, i1, i2, j1, j2 in SequenceMatcher(None, *keys).get_opcodes():
        if opcode == "equal":
            terms += map(generalise, left[i1:i2], right[j1:j2])
        else:
            terms += (
                term._replace(optional=True) for term in (*left[i1:i2], *right[j1:j2])
            )
    return tuple(terms)


def _leading_label(term: Term) -> str:
    return term.children[0].label if term.label == REPEAT else term.label


def _find_repeat_groups(left: Sequence[Term], right: Sequence[Term]) -> dict[str, str]:
    """Map each repeating label to a group name shared by all labels that repeat together."""
    left_counts, right_counts = (
        Counter(map(_leading_label, side)) for side in (left, right)
    )
    # Skip labels that are missing from one side, as they may be distinct parts of another layout.
    groups = {
        label: label
        for label, n in left_counts.items()
        if right_counts[label] not in (0, n)
    }

    def merge_groups(terms: Sequence[Term]) -> bool:
        labels = [term.label for term in iter_members(terms)]
        names = {groups.get(label) for label in labels}
        if len(names) == 1 and None not in names:
            return False
        labels += [label for label, name in groups.items() if name in names]
        groups.update(dict.fromkeys(labels, labels[0]))
        return True

    for term in (*left, *right):
        if term.label == REPEAT:
            merge_groups([term])
    while any(
        merge_groups(side[span])
        for side in (left, right)
        for span in _find_group_spans(side, groups)
    ):
        continue
    return groups


def _find_group_spans(terms: Sequence[Term], groups: dict[str, str]) -> list[slice]:
    """Return non-overlapping slices, each from the first to the last term of a repeat group."""
    names = [groups.get(_leading_label(term)) for term in terms]
    ends = {name: i + 1 for i, name in enumerate(names)}
    spans = []
    for i, name in enumerate(names):
        if name is not None and (not spans or i >= spans[-1].stop):
            spans.append(slice(i, ends[name]))
    return spans


def _collapse_repeats(terms: Sequence[Term], groups: dict[str, str]) -> list[Term]:
    collapsed = list(terms)
    for span in reversed(_find_group_spans(terms, groups)):
        collapsed[span] = [_build_repeat_term(terms[span])]
    return collapsed


def _build_repeat_term(span: Sequence[Term]) -> Term:
    """Build a repeat group whose members are optional unless each repetition has all, in order."""
    terms, by_label = list(iter_members(span)), {}
    for term in terms:
        by_label.setdefault(term.label, []).append(term)
    is_regular = [term.label for term in terms] == list(by_label) * (
        len(terms) // len(by_label)
    )
    is_regular &= all(
        len(term.children) == len(by_label) for term in span if term.label == REPEAT
    )
    body = map(_generalise_all, by_label.values())
    body = tuple(term if is_regular else term._replace(optional=True) for term in body)
    return Term(REPEAT, body, all(term.optional for term in span))


def _generalise_all(terms: Sequence[Term]) -> Term:
    if len(terms) == 1:
        return terms[0]
    mid = len(terms) // 2
    return generalise(_generalise_all(terms[:mid]), _generalise_all(terms[mid:]))
