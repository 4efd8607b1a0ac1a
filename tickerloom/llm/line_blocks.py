"""Span utilities and text density over sliding windows of a page's lines."""

from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, groupby, pairwise
from typing import NamedTuple


class Span(NamedTuple):
    """A half-open line range covering an HTML element or, if ``name`` is empty, a run of text.

    For a run of text, ``peak`` is the maximum window sum and ``mass`` is the total line weight.
    """

    first: int
    stop: int
    name: str = ""
    is_labelled_article: bool = False
    peak: int = 0
    mass: int = 0

    def holds(self, other: "Span") -> bool:
        return self.first <= other.first and other.stop <= self.stop


def window_sums(weights: list[int], window: int) -> list[int]:
    """Return the rolling sum ending at each line, followed by the partial windows past the last line."""
    prefix_sums = [0, *accumulate(weights + [0] * (window - 1))]
    return [
        prefix_sums[end] - prefix_sums[max(end - window, 0)]
        for end in range(1, len(prefix_sums))
    ]


def find_dense_spans(
    weights: list[int], boundaries: Iterable[int], window: int
) -> Iterator[Span]:
    """Yield a span for each run of non-zero window sums. Windows never cross a boundary."""
    for start, stop in pairwise(sorted({0, len(weights), *boundaries})):
        run_end = start
        for has_text, run in groupby(
            window_sums(weights[start:stop], window), key=bool
        ):
            sums = list(run)
            run_start, run_end = run_end, run_end + len(sums)
            if has_text:
                yield Span(
                    run_start,
                    run_end - window + 1,
                    peak=max(sums),
                    mass=sum(sums) // window,
                )


def make_surge_predicate(
    weights: list[int], window: int, surge: int
) -> Callable[[Span], bool]:
    """Build an O(1) predicate for whether any window sum within a span reaches the ``surge`` threshold."""
    total_weight = make_range_sum(weights)
    count_surges = make_range_sum(
        total >= surge for total in window_sums(weights, window)
    )

    def has_surge(span: Span) -> bool:
        if span.stop - span.first < window:
            return total_weight(span) >= surge
        return count_surges(Span(span.first + window - 1, span.stop)) > 0

    return has_surge


def make_range_sum(values: Iterable[int]) -> Callable[[Span], int]:
    """Build a function that sums per-line values over any span in O(1)."""
    prefix_sums = [0, *accumulate(values)]
    return lambda span: prefix_sums[span.stop] - prefix_sums[span.first]


def covered(spans: Iterable[Span], size: int) -> list[int]:
    """Count the spans covering each of ``size`` lines, with one extra entry for the end position."""
    deltas = [0] * (size + 1)
    for span in spans:
        deltas[span.first] += 1
        deltas[span.stop] -= 1
    return list(accumulate(deltas))


def outermost_spans(spans: Iterable[Span]) -> list[Span]:
    """Return the spans not nested in any other, in document order. For identical ranges, keep the first."""
    outer = []
    for span in sorted(spans, key=lambda span: (span.first, -span.stop)):
        if not outer or span.first >= outer[-1].stop:
            outer.append(span)
    return outer


def innermost_spans(spans: Iterable[Span], size: int) -> list[Span]:
    """Return the smallest nested span containing each of ``size`` lines, defaulting to the whole page."""
    pending = sorted(spans, key=lambda span: (-span.first, span.stop))
    stack = [Span(0, size)]
    innermost = []
    for line in range(size):
        while stack[-1].stop <= line:
            stack.pop()
        while pending and pending[-1].first == line:
            stack.append(pending.pop())
        innermost.append(stack[-1])
    return innermost


def bounding_span(spans: list[Span]) -> Span:
    return Span(min(span.first for span in spans), max(span.stop for span in spans))
