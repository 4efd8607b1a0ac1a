"""Extract the main text of web pages using line-block text density.

Removing markup and boilerplate leaves one line per block. Text length is summed over a sliding window of lines, and a
text span runs until that sum drops to zero or its layout box ends. The highest-scoring span is the seed of the
article, and other dense spans are added based on their own density and position.

An article may have many gaps, such as link lists. Tags can bridge these gaps and extend a span to the boundaries of
its element, but tags alone never select content where the density scan finds no text.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.frames import sanitize_text
from tickerloom.llm.html_lines import NO_HEADING, Line, extract_lines
from tickerloom.llm.line_blocks import (
    Span,
    covered,
    bounding_span,
    innermost_spans,
    outermost_spans,
    find_dense_spans,
    make_range_sum,
)

# Score multiplier for text inside <article> or <main> when selecting the seed.
_MAIN_CONTENT_WEIGHT = 4

# A dense span far from the article needs a total weight of at least this multiple of the surge threshold.
_DISTANT_SURGE_FACTOR = 3


def main_text(html: str, window: int = 3, surge: int = 200) -> str:
    """Return the main text of an HTML page, one block per line.

    A span is dense if any window in it reaches ``surge`` characters, excluding link text. The best span is always kept,
    however short the article, along with every line of its enclosing ``<article>`` or ``<main>``, or else the
    title and all sections of its box. Other spans are evaluated independently of the best span's score.
    """
    lines, boxes = extract_lines(html, window, surge)
    boundaries = (boundary for box in boxes for boundary in (box.first, box.stop))
    parts = list(
        _merge_article_spans(
            find_dense_spans([line.weight for line in lines], boundaries, window),
            boxes,
            len(lines),
        )
    )
    if not parts:
        return ""
    best = max(
        parts, key=lambda part: part.mass * (_MAIN_CONTENT_WEIGHT if part.name else 1)
    )
    titled_parts = (
        part for part in parts if part.name and _get_top_heading(lines, [part]) == "h1"
    )
    seeds = [primary := max(titled_parts, key=lambda part: part.mass, default=best)]
    # If the element contains little more than the title, look for the body in the span that follows it.
    if (
        primary.peak < surge
        and best.first == primary.stop
        and primary.name not in ("", best.name)
    ):
        seeds += [best] * _is_article_text(best, surge, is_near=bool(best.name))
    expanded = [
        (_select_article_spans if seed.name else _select_container_spans)(
            lines, boxes, parts, seed, surge
        )
        for seed in seeds
    ]
    region = [span for spans in expanded for span in spans]
    keep_mask = covered(
        [*_find_preceding_title(lines, parts, bounding_span(region)), *region],
        len(lines),
    )
    return "\n".join(line.text for line, count in zip(lines, keep_mask) if count)


def extract_main_text(pages: DataFrame, window: int = 3, surge: int = 200) -> DataFrame:
    """Return ``page_id``, ``url`` and the ``text`` extracted from ``html`` for each page. See ``main_text``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    Null, empty or boilerplate-only HTML produces an empty string. Malformed markup is parsed on a best-effort basis,
    and long pages are not truncated. Ties between spans go to the first one. Ids and URLs are passed through,
    so nulls and duplicate rows are preserved. Extra columns are ignored, and empty input returns no rows.
    No shuffle is required.
    """

    @F.arrow_udf("STRING")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html.as_py(), window, surge) for html in html_batch], pa.string()
        )

    return pages.select("page_id", "url", extract(sanitize_text("html")).alias("text"))


def _merge_article_spans(
    text_spans: Iterable[Span], boxes: list[Span], n_lines: int
) -> Iterator[Span]:
    """Yield the text spans, merged per outermost <article>. A <main> with no <article> is treated as an article."""
    articles = [box for box in boxes if box.name == "article"]
    article_coverage = make_range_sum(covered(articles, n_lines))
    semantic_boxes = outermost_spans(
        articles
        + [box for box in boxes if box.name == "main" and not article_coverage(box)]
    )
    box_by_line = innermost_spans(semantic_boxes, n_lines)
    for parent, run in groupby(text_spans, key=lambda span: box_by_line[span.first]):
        children = list(run)
        peak = max(span.peak for span in children)
        total_weight = sum(span.mass for span in children)
        yield from (
            [parent._replace(peak=peak, mass=total_weight)] if parent.name else children
        )


def _is_article_text(part: Span, surge: int, is_near: bool) -> bool:
    """Return whether a span is article text. Nearby spans must be dense or long; distant spans must be both."""
    return (any if is_near else all)(
        [part.peak >= surge, part.mass >= _DISTANT_SURGE_FACTOR * surge]
    )


def _select_article_spans(
    lines: list[Line], boxes: list[Span], parts: list[Span], seed: Span, surge: int
) -> list[Span]:
    """Select the seed, dense spans with the same tag and heading level and, if it has no <h1>, its <main>'s prose."""
    level = _get_top_heading(lines, [seed])
    peers = [
        part
        for part in parts
        if part.name == seed.name and _get_top_heading(lines, [part]) == level
    ]
    region = [
        seed,
        *(part for part in peers if _is_article_text(part, surge, is_near=False)),
    ]
    main = next((box for box in boxes if box.name == "main" and box.holds(seed)), None)
    if level == "h1" or not main:
        return region
    main_parts = [part for part in parts if main.holds(part)]
    title = next(
        (
            part
            for part in main_parts
            if part.first < seed.first and _get_top_heading(lines, [part]) == "h1"
        ),
        None,
    )
    if not title:
        return region + [
            part
            for part in main_parts
            if not part.name and _is_article_text(part, surge, is_near=True)
        ]
    sections = (
        part
        for part in main_parts
        if not part.name or _get_top_heading(lines, [part]) <= level
    )
    return [
        *region,
        title,
        *(
            part
            for part in sections
            if part.first > title.first and _has_prose(lines, part)
        ),
    ]


def _select_container_spans(
    lines: list[Line], boxes: list[Span], parts: list[Span], seed: Span, surge: int
) -> list[Span]:
    """Select an untagged article's container and dense spans outside it, bridging gaps to spans in the same box."""
    container = _find_article_container(lines, boxes, parts, seed, surge)
    box_by_line = innermost_spans(boxes, len(lines))
    container_boxes = set(box_by_line[container.first : container.stop])
    search_range = next(
        (box for box in boxes if box.is_labelled_article and box.holds(container)),
        Span(0, len(lines)),
    )
    if _get_top_heading(lines, [container]) == "h1":
        search_range = Span(container.first, search_range.stop)
    region = [container]
    for part in parts:
        is_near = box_by_line[part.first] in container_boxes
        if (
            not part.name
            and search_range.holds(part)
            and _is_article_text(part, surge, is_near)
        ):
            region.append(bounding_span([container, part]) if is_near else part)
    return region


def _find_preceding_title(
    lines: list[Line], parts: list[Span], region: Span
) -> list[Span]:
    """Return the span preceding ``region`` if it starts with an <h1> and the region does not start with a heading."""

    def get_leading_heading(span: Span) -> str:
        return next(
            line.heading for line in lines[span.first : span.stop] if line.weight
        )

    preceding = [part for part in parts if part.stop <= region.first][-1:]
    return [
        part
        for part in preceding
        if get_leading_heading(part) == "h1" and not get_leading_heading(region)
    ]


def _has_prose(lines: list[Line], part: Span) -> bool:
    return any(
        line.weight and not line.heading for line in lines[part.first : part.stop]
    )


def _get_top_heading(lines: list[Line], parts: Iterable[Span]) -> str:
    headings = (
        line.heading for part in parts for line in lines[part.first : part.stop]
    )
    return min(filter(None, headings), default=NO_HEADING)


def _iter_prose_parts(
    lines: list[Line], spans: list[Span], seed: Span, surge: int
) -> Iterator[Span]:
    """Yield the seed, plus any siblings of it or its ancestors that contain prose or a possible title."""
    for part in outermost_spans(
        span for span in spans if span is seed or not span.holds(seed)
    ):
        body_lines = [
            line for line in lines[part.first : part.stop] if not line.heading
        ]
        weight = sum(line.weight for line in body_lines)
        is_title = part.first < seed.first and (
            not body_lines or _get_top_heading(lines, [part]) == "h1"
        )
        if (
            part is seed
            or is_title
            or weight >= surge
            or 2 * weight > sum(len(line.text) for line in body_lines)
        ):
            yield part


def _starts_section(lines: list[Line], part: Span, title_level: str) -> bool:
    return part.name == "section" or "" < lines[part.first].heading <= max(
        title_level, "h2"
    )


def _iter_adjacent_parts(
    lines: list[Line], previous: Span, parts: Iterable[Span]
) -> Iterator[Span]:
    """Yield parts outwards from ``previous`` while each is contiguous or starts a section after a link list."""
    for part in parts:
        if (
            part.first != previous.stop
            and part.stop != previous.first
            and not _starts_section(lines, part, NO_HEADING)
        ):
            return
        yield (previous := part)


def _is_article_section(
    lines: list[Line], box: Span, title_level: str, siblings: list[Span], in_box: bool
) -> bool:
    """Return whether a box is one section among its siblings rather than the whole article."""
    if box.name == "section":
        return True
    if title_level == "h1":
        siblings = [
            part
            for part in siblings
            if part.first >= box.stop or lines[part.first].heading == "h1"
        ]
        if box.is_labelled_article:
            return any(part.is_labelled_article for part in siblings)
    has_paragraphs = any(
        part.stop - part.first > 1 or lines[part.first].block == "p"
        for part in siblings
    )
    return (has_paragraphs and (in_box or title_level != "h1")) or any(
        _starts_section(lines, part, title_level) for part in siblings
    )


def _find_article_container(
    lines: list[Line], boxes: list[Span], text_spans: list[Span], seed: Span, surge: int
) -> Span:
    """Return the line range of the untagged article that contains the seed.

    Inside a <main>, the range runs from the first prose span to the last. Otherwise it expands through ancestor boxes
    while the next one is labelled as an article or adds the title or more sections. The page root also contains
    everything outside the article, so only adjacent parts are added at that level.
    """
    ancestors = [box for box in boxes if box.holds(seed) and box.name != "body"]
    parts = list(_iter_prose_parts(lines, boxes + text_spans, seed, surge))
    title_level = _get_top_heading(lines, [seed])
    if main := next((box for box in ancestors if box.name == "main"), None):
        return bounding_span([part for part in parts if main.holds(part)])
    starts = [part.first for part in parts]
    page, inner, selected = Span(0, len(lines)), seed, [seed]
    for box in [*ancestors, page]:
        before = parts[
            bisect_left(starts, box.first) : bisect_left(starts, inner.first)
        ]
        after = parts[bisect_left(starts, inner.stop) : bisect_left(starts, box.stop)]
        siblings = [
            *_iter_adjacent_parts(lines, inner, reversed(before)),
            *_iter_adjacent_parts(lines, inner, after),
        ]
        lacks_title = box is not page and (
            title_level == NO_HEADING or _get_top_heading(lines, before) < title_level
        )
        should_expand = inner is seed or lacks_title or box.is_labelled_article
        if (
            (before or after)
            and not should_expand
            and not _is_article_section(
                lines, inner, title_level, siblings, box is not page
            )
        ):
            break
        selected += siblings if box is page else before + after
        inner = box
        title_level = min(title_level, _get_top_heading(lines, before))
        if box.is_labelled_article:
            selected.append(box)
    return Span(
        min(part.first for part in selected), max(part.stop for part in selected)
    )
