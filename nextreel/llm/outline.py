"""Select the main article from a page's content regions and refine its boundaries.

Reader comments and sidebars can have the same text density as the article, so page structure is
used instead: the article follows the headline and is not one of a series of entries with bylines.
"""

import re
from collections import Counter, defaultdict

import numpy as np

from nextreel.llm.html_lines import Container, Line

# Weights for scoring candidate containers. They apply, in order, to content outside paragraphs and
# headings, in an <article> or <main> element, directly under a headline, and in a bylined entry.
BARE_TEXT_WEIGHT = 0.4
ARTICLE_WEIGHT = 4
HEADLINE_WEIGHT = 4
ENTRY_WEIGHT = 0.2
# Fraction of the best container's content score that a classless sibling needs to be merged in.
SIBLING_SHARE = 0.4
# Shorter lines are treated as labels, such as bylines or dates, rather than prose.
MIN_PROSE_CHARS = 80
# Maximum number of lines from a headline to the start of its prose.
LEAD_LINES = 5

# Headings of comment and related-article sections, in English, German, French and Spanish.
_APPENDIX_HEADING = re.compile(
    r"[\d\W]*(?:(?:readers?'?|user|no)\s)?"
    r"(?:comments?|replies|responses|leave a (?:comment|reply)"
    r"|related(?: articles| posts| stories)?|(?:leser)?kommentare?|ähnliche artikel"
    r"|commentaires?|articles similaires|comentarios?|artículos relacionados)[\d\W]*",
    re.IGNORECASE,
)


def mark_appendices_as_boilerplate(lines: list[Line]) -> list[Line]:
    """Return the lines with sections under headings like "12 comments" marked as boilerplate.

    A section ends with its container, or at a heading of equal or higher rank in that container.
    """
    marked_lines = []
    appendix_container = None
    level = 0
    for index, line in enumerate(lines):
        starts_new_section = (
            line.container is appendix_container and 0 < line.heading <= level
        )
        if appendix_container and (
            starts_new_section or index >= appendix_container.stop
        ):
            appendix_container = None
        if (
            not appendix_container
            and line.heading > 1
            and _APPENDIX_HEADING.fullmatch(line.text)
        ):
            appendix_container = _skip_wrapper(line.container)
            level = line.heading
        marked_lines.append(
            line._replace(in_furniture=True) if appendix_container else line
        )
    return marked_lines


class Outline:
    """A page's lines, with masks for text (not boilerplate or navigation) and content regions."""

    def __init__(self, lines: list[Line], is_text: np.ndarray, in_region: np.ndarray):
        self._lines, self._is_text = lines, is_text
        self._amounts: dict[Container, float] = defaultdict(float)
        self._chars: Counter[tuple[Container, bool]] = Counter()
        for index in np.flatnonzero(in_region).tolist():
            line = lines[index]
            container = _get_content_container(lines[index])
            self._amounts[container] += len(line.text) * (
                1 if line.in_paragraph else BARE_TEXT_WEIGHT
            )
            self._chars[container, line.in_paragraph] += len(line.text)
        self._openings = self._find_openings()

    def article(self) -> np.ndarray:
        """Return a boolean mask of the lines that belong to the article."""
        headlined_containers = {
            _get_content_container(self._lines[index])
            for index in self._openings.values()
        }
        best = max(
            self._amounts,
            key=lambda c: self._amounts[c] * self._weight(c, c in headlined_containers),
        )
        mask = np.zeros(len(self._lines), bool)
        mask[best.first : best.stop] = True
        if best.tag == "article":
            return mask
        headline_index = self._headline_of(best)
        # A short section may fall below the threshold but still belong to the article.
        sections = {line.container for line in self._lines if line.heading}
        for candidate in {c for c in sections if c.parent is best.parent} | set(
            self._amounts
        ):
            if self._continues(candidate, best, headline_index):
                mask[candidate.first : candidate.stop] = True
        if headline_index is not None:
            mask[
                _get_content_container(
                    self._lines[headline_index]
                ).first : headline_index
            ] = False
            mask[headline_index : best.first] = True
        if self._is_in_paragraphs(best):
            self._trim_loose_ends(mask, best)
        return mask

    def _find_openings(self) -> dict[int, int]:
        """Map the index of each ``<h1>`` followed by prose to the index of its first prose line."""
        prose_starts, headline_index = {}, None
        for index in np.flatnonzero(self._is_text).tolist():
            line = self._lines[index]
            if line.heading == 1:
                headline_index = index
            elif headline_index is not None and _is_prose(line):
                if index - headline_index <= LEAD_LINES:
                    prose_starts[headline_index] = index
                headline_index = None
        return prose_starts

    def _weight(self, container: Container, has_headline: bool) -> float:
        weight = ARTICLE_WEIGHT if container.tag in ("article", "main") else 1
        if has_headline:
            return weight * HEADLINE_WEIGHT
        return weight * (ENTRY_WEIGHT if self._is_signed(container) else 1)

    def _is_signed(self, container: Container) -> bool:
        """Return whether a container is small and starts with a byline, as a comment does."""
        first_line = self._lines[container.first]
        is_small = container.stop - container.first <= LEAD_LINES
        return (
            is_small
            and not first_line.in_paragraph
            and len(first_line.text) < MIN_PROSE_CHARS
        )

    def _headline_of(self, best: Container) -> int | None:
        """Find the headline that starts ``best``, or else the last preceding one in an ancestor."""
        prose_indices = (
            i for i in range(best.first, best.stop) if self._is_own_prose(i, best)
        )
        prose_start = next(prose_indices, best.stop)
        for index in reversed(self._openings):
            if (
                index < prose_start
                and _skip_wrapper(self._lines[index].container).stop >= best.stop
            ):
                gap_is_text = self._is_text[index : best.first]
                return index if np.count_nonzero(~gap_is_text) < LEAD_LINES else None
        return None

    def _is_own_prose(self, index: int, container: Container) -> bool:
        line = self._lines[index]
        if (
            line.container is container
            or line.in_paragraph
            or not self._is_in_paragraphs(container)
        ):
            return self._is_text[index] and _is_prose(line)
        return False

    def _is_in_paragraphs(self, container: Container) -> bool:
        return self._chars[container, True] > self._chars[container, False]

    def _continues(
        self, candidate: Container, best: Container, headline_index: int | None
    ) -> bool:
        """Return whether ``candidate`` continues the article whose main container is ``best``."""
        has_enough_content = (
            self._amounts[candidate] >= SIBLING_SHARE * self._amounts[best]
        )
        best_has_headline = headline_index is not None and headline_index >= best.first
        if (candidate.tag, candidate.names) != (best.tag, best.names):
            return (
                candidate is best.parent
                and has_enough_content
                and not best_has_headline
            )
        if best.names:
            return True
        if candidate.parent is not best.parent or self._is_signed(candidate):
            return False
        level = self._lines[candidate.first].heading
        is_all_text = self._is_text[candidate.first : candidate.stop].all()
        if (
            headline_index is not None
            and candidate.stop <= headline_index
            and level != 1
        ):
            return False
        if best.tag == "section":
            return is_all_text or (has_enough_content and not best_has_headline)
        if best_has_headline:
            return has_enough_content and is_all_text
        return has_enough_content or (is_all_text and level > 1)

    def _trim_loose_ends(self, mask: np.ndarray, best: Container) -> None:
        """Trim single-line divs of bare text from both ends of a paragraph-based article."""
        indices = np.flatnonzero(mask & self._is_text).tolist()
        for scan_order in (indices, reversed(indices)):
            for index in scan_order:
                line = self._lines[index]
                container = self._lines[index].container
                if (
                    line.in_paragraph
                    or container is best
                    or container.tag != "div"
                    or container.stop - container.first > 1
                ):
                    break
                mask[index] = False


def _is_prose(line: Line) -> bool:
    return not line.heading and len(line.text) >= MIN_PROSE_CHARS


def _get_content_container(line: Line) -> Container:
    return line.article or _skip_wrapper(line.container)


def _skip_wrapper(container: Container) -> Container:
    """Return the container or its nearest ancestor that is not just a single-line wrapper."""
    while (
        container.parent
        and container.stop - container.first == 1
        and container.tag != "main"
    ):
        container = container.parent
    return container
