"""Identify the wrapper slots that contain a page's main article."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from zaranda.llm.wrappers import REPEAT, Slot, Term, iter_members

HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))
_PROSE_TAGS = HEADING_TAGS | {"p"}
_CONTAINER_TAGS = frozenset("center div form main page section table td tr".split())

# Tags, roles and class name keywords that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts aside banner breadcrumb breadcrumbs
    button comment comments complementary consent contentinfo cookie cookies dialog disqus footer
    form gdpr header hidden masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies reply select share sidebar social sponsor sponsored subscribe svg
    toolbar widget""".split()
)
# Text must occur at least this many times, always unchanged, to count as template text.
_MIN_TEMPLATE_OCCURRENCES = 4
_MENU_LINK_DENSITY = 0.8


def is_boilerplate(label: str) -> bool:
    """Return whether an element's label marks it as boilerplate, such as a menu or an advert."""
    return not _BOILERPLATE_KEYWORDS.isdisjoint(label.split("."))


def count_content_chars(term: Term) -> int:
    """Count a term's non-link characters across all pages, or 0 if it cannot contain an article."""
    return (
        0
        if is_boilerplate(term.label) and not any(_iter_titles(term))
        else _chars(term)
    )


class _Region(NamedTuple):
    """The part of a term that is present on the current page, excluding boilerplate.

    ``weight`` is the mean length of its variable, non-link text over the host's pages that contain
    it, so rare and common layouts are weighted equally. ``displaced`` is the mean text length of
    the terms that replace it on other pages.
    """

    tag: str
    parts: list[_Region]
    weight: float
    has_title: bool
    optional: bool
    slot: Slot | None = None
    displaced: float = 0.0


def find_main_blocks(wrapper: Term, texts: Sequence[str]) -> list[int]:
    """Return the sorted indices of the text blocks in the wrapper's article slots.

    Among the regions that contain blocks, the article is the one that varies most across the
    host's pages. Slots within it that are identical or link-only on every page are treated as
    template text and also excluded.
    """
    page = _build_region(wrapper, _mean_chars(wrapper), optional=False, turns=1.0)
    slots = list(
        _slots(
            _find_article(page, texts) or _find_densest_region(page),
            "page",
            always=True,
        )
    )
    static_flags = [
        always and _is_template_text(slot) and tag != "h1"
        for slot, tag, always in slots
    ]
    sizes = [slot.chars for slot, _, _ in slots]
    # If most of the text is static, the pages are duplicates and no template can be inferred.
    has_template = 2 * sum(
        size for size, is_static in zip(sizes, static_flags) if is_static
    ) < sum(sizes)
    block_indices = []
    for (slot, tag, always), is_static in zip(slots, static_flags):
        is_menu = (
            always
            and tag not in _PROSE_TAGS
            and slot.link_chars > _MENU_LINK_DENSITY * slot.chars
        )
        if not is_menu and not (is_static and has_template):
            block_indices += slot.blocks
    return sorted(block_indices)


def _is_template_text(slot: Slot) -> bool:
    return slot.constant is not None and slot.seen >= _MIN_TEMPLATE_OCCURRENCES


def _chars(term: Term) -> int:
    return (
        term.slot.chars - term.slot.link_chars
        if term.slot
        else sum(map(_chars, term.children))
    )


def _expected_repetitions(member: Term, parent: Term) -> float:
    """Estimate how many times ``member`` occurs in a parent element that contains it."""
    return max(1.0, member.seen / parent.seen)


def _mean_chars(term: Term) -> float:
    """Return the mean non-link text length per occurrence, counting only slots that have blocks."""
    if term.slot:
        return _chars(term) / term.seen if term.slot.blocks else 0.0
    return sum(
        _expected_repetitions(member, term) * _mean_chars(member)
        for member in iter_members(term.children)
    )


def _contains_blocks(term: Term) -> bool:
    return (
        bool(term.slot.blocks)
        if term.slot
        else any(map(_contains_blocks, term.children))
    )


def _iter_titles(term: Term) -> Iterator[Term]:
    if term.label.partition(".")[0] in ("h1", "main"):
        yield term
    else:
        for child in term.children:
            yield from _iter_titles(child)


def _contains_title(term: Term) -> bool:
    return any(map(_contains_blocks, _iter_titles(term)))


def _build_region(
    term: Term, page_chars: float, optional: bool, turns: float
) -> _Region:
    if term.slot:
        weight = (
            turns * _mean_chars(term) * (0.01 if _is_template_text(term.slot) else 1.0)
        )
        return _Region(term.label, [], weight, False, optional, term.slot)
    present_members, absent_chars = [], 0
    for child in term.children:
        for member in child.children if child.label == REPEAT else (child,):
            if _contains_blocks(member):
                present_members.append((member, child.optional or member.optional))
            else:
                absent_chars += count_content_chars(member)
    parts = []
    for member, is_optional in present_members:
        repetitions = turns * _expected_repetitions(member, term)
        # Apparent boilerplate, such as a form or a "sidebar-layout" class, may wrap the whole page.
        if not is_boilerplate(member.label) or (
            _contains_title(member)
            and 2 * repetitions * _mean_chars(member) > page_chars
        ):
            part = _build_region(member, page_chars, is_optional, repetitions)
            if absent_chars and member.seen < term.seen:
                part = part._replace(
                    displaced=turns * absent_chars / (term.seen - member.seen)
                )
            parts.append(part)
    tag = term.label.partition(".")[0]
    is_title = tag == "h1" and any(
        part.slot and not _is_template_text(part.slot) for part in parts
    )
    has_title = is_title or any(part.has_title for part in parts)
    return _Region(tag, parts, sum(part.weight for part in parts), has_title, optional)


def _find_article(page: _Region, texts: Sequence[str]) -> _Region | None:
    """Return the highest-weight non-teaser ``article`` element, preferring those with a title."""

    def iter_outermost_articles(region: _Region) -> Iterator[_Region]:
        if region.tag == "article":
            yield region
        else:
            for part in region.parts:
                yield from iter_outermost_articles(part)

    def count_page_chars(region: _Region, only_optional: bool = False) -> float:
        return sum(
            len(texts[index]) * (1 - slot.link_chars / slot.chars)
            for slot, _, always in _slots(region, region.tag, always=True)
            if not _is_template_text(slot) and not (always and only_optional)
            for index in slot.blocks
        )

    def is_teaser(article: _Region) -> bool:
        """Check for low host-level weight, or little text relative to this page's optional content."""
        if 4 * article.weight <= page.weight:
            return True
        return 4 * count_page_chars(article) < count_page_chars(
            page, only_optional=True
        )

    candidates = (
        article
        for article in iter_outermost_articles(page)
        if article.has_title or not is_teaser(article)
    )
    return max(
        candidates,
        key=lambda article: (article.has_title, article.weight),
        default=None,
    )


def _find_densest_region(region: _Region) -> _Region:
    """Descend into the container with the title or most of the text, stopping before prose is lost."""

    def is_prose(part: _Region) -> bool:
        return part.tag in _PROSE_TAGS and (
            part.has_title or 100 * part.weight > region.weight
        )

    while not any(map(is_prose, region.parts)):
        containers = [part for part in region.parts if part.tag in _CONTAINER_TAGS]
        if region.has_title:
            candidates = [
                part
                for part in containers
                if part.has_title and 4 * part.weight > region.weight
            ]
        else:
            candidates = [
                part for part in containers if 3 * part.weight > 2 * region.weight
            ]
        if len(candidates) != 1:
            break
        # If pages without this container have little text in its place, the article is outside it.
        is_extra = candidates[0].optional and candidates[0].displaced <= 2 * (
            region.weight - candidates[0].weight
        )
        if is_extra and not region.has_title:
            break
        region = candidates[0]
    return region


def _slots(
    region: _Region, parent_tag: str, always: bool
) -> Iterator[tuple[Slot, str, bool]]:
    """Yield each slot, its parent tag and whether it is present in the region on every page."""
    if region.slot:
        yield region.slot, parent_tag, always
    for part in region.parts:
        yield from _slots(part, region.tag, always and not part.optional)
