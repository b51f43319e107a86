"""Look up a single page's layout in its host's wrapper."""

from __future__ import annotations

from functools import cached_property
from itertools import groupby
from operator import itemgetter

from zaranda.llm.main_text import count_content_chars
from zaranda.llm.wrappers import REPEAT, Slot, Term, iter_members

_OTHERS_LABEL = "#others"


class LayoutIndex:
    """A wrapper indexed by label, so per-page lookup cost is independent of the number of layouts."""

    def __init__(self, wrapper: Term) -> None:
        self._term = wrapper

    def of(self, *elements: Term) -> Term:
        """Return the wrapper pruned to the labels in ``elements``, preserving host-level counts.

        A single optional placeholder slot represents the non-boilerplate text of the pruned terms.
        """
        if all(child.slot for child in self._term.children):
            return self._term
        children_by_label: dict[str, list[Term]] = {}
        for element in elements:
            for child in element.children:
                children_by_label.setdefault(child.label, []).append(child)
        matches = sorted(
            entry
            for label in children_by_label
            for entry in self._places.get(label, ())
        )
        children = []
        for child_pos, entries in groupby(matches, itemgetter(0)):
            terms = tuple(
                subindex.of(*children_by_label[subindex._term.label])
                for _, _, subindex in entries
            )
            child = self._term.children[child_pos]
            children.append(
                child._replace(children=terms) if child.label == REPEAT else terms[0]
            )
        if pruned_chars := self._inner_chars - sum(
            subindex._chars for _, _, subindex in matches
        ):
            children.append(
                Term(_OTHERS_LABEL, (), True, Slot(1, pruned_chars, 0, None))
            )
        return self._term._replace(children=tuple(children))

    @cached_property
    def _places(self) -> dict[str, list[tuple[int, int, LayoutIndex]]]:
        entries_by_label = {}
        for child_pos, child in enumerate(self._term.children):
            for member_pos, member in enumerate(iter_members([child])):
                entries_by_label.setdefault(member.label, []).append(
                    (child_pos, member_pos, LayoutIndex(member))
                )
        return entries_by_label

    @cached_property
    def _chars(self) -> int:
        return count_content_chars(self._term)

    @cached_property
    def _inner_chars(self) -> int:
        return sum(
            subindex._chars
            for entries in self._places.values()
            for _, _, subindex in entries
        )
