"""Convert HTML to one line of text per block element, removing markup and boilerplate.

Lines are split on tags rather than source line breaks, so minified and indented pages produce the same output.
Tags and labels (class, id, role) only flag an element as a boilerplate candidate. Its text decides if it is removed.
"""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

from tickerloom.llm.line_blocks import (
    Span,
    covered,
    make_range_sum,
    make_surge_predicate,
)

# HTML tags grouped by their role in text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_MAIN_CONTENT_TAGS = frozenset("article main".split())
_LAYOUT_TAGS = frozenset("article body center div main section td".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CONTROL_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_ITEM_TAGS = frozenset("dd dt li td th tr".split())
_OTHER_BLOCK_TAGS = frozenset(
    "address blockquote br caption details dl figcaption figure hr ol p pre summary table ul".split()
)
_BLOCK_TAGS = (
    _HEADING_TAGS | _LAYOUT_TAGS | _BOILERPLATE_TAGS | _ITEM_TAGS | _OTHER_BLOCK_TAGS
)

# On these elements and their descendants, classes and ids are only used for styling or as link anchors.
_LABEL_EXEMPT_TAGS = _HEADING_TAGS | {"code", "pre"}

# Heading levels are compared by tag name. This sentinel for non-heading text sorts after all of them.
NO_HEADING = "h7"

# Boilerplate confidence levels. Examples, in order: "related-work", "related-posts", "post-comments", <nav> or an ad.
_VAGUE, _LIKELY, _FIRM, _SURE = range(1, 5)

# Class, id and role tokens that indicate ads, unambiguous boilerplate, and possible boilerplate.
_ADVERT_LABELS = frozenset(
    "ad ads adsense advert adverts advertisement advertising sponsor sponsored".split()
)
_STRONG_BOILERPLATE_LABELS = frozenset(
    """breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright disqus footer
    gdpr masthead modal navbar newsletter pager pagination popup replies reply sidebar signup subscribe
    topbar""".split()
)
_WEAK_BOILERPLATE_LABELS = frozenset(
    """alert banner dialog disclaimer header menu nav navigation notice promo related share sharing social toolbar
    widget""".split()
)

# Tokens that only describe the position or structure of a boilerplate element.
_GENERIC_LABELS = frozenset(
    """area articles bar block bottom box buttons container icons inner item left links list main page post posts
    primary right section site stories top wrap wrapper""".split()
)

# Tokens that change a label's meaning: "has-sidebar", "tag-cookies", "comments-open", "entry-header".
_NEGATING_LABELS = frozenset(
    "category closed disabled enabled has no open tag with without".split()
)
_ARTICLE_LABELS = frozenset("article content entry post story".split())

# Headings that introduce reader comments or teasers for other pages.
_COMMENTS_HEADING_RE = re.compile(
    r"(\d+ |leave a )?(?:reader )?(?:comments?|reply|replies|responses|kommentare|commentaires|comentarios)( \(\d+\))?",
    re.IGNORECASE,
)
_TEASER_HEADING_RE = re.compile(
    r"(more|related) (articles|news|posts|stories)|most read|read next", re.IGNORECASE
)

_MARKUP_RE = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
      | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_LABEL_WORD_RE = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+")
_OVERLONG_CHAR_REF_RE = re.compile(r"&#[0-9]{100,};?")


class Line(NamedTuple):
    """The text of one block element. ``weight`` is the text length excluding link text."""

    text: str
    weight: int
    heading: str = ""
    block: str = ""


def extract_lines(html: str, window: int, surge: int) -> tuple[list[Line], list[Span]]:
    """Return the page's non-boilerplate lines and the layout boxes that contain them, innermost first."""
    page = _LineExtractor(html)
    asides = list(_find_aside_spans(page))
    drop_mask = covered(
        [*asides, *_find_boilerplate_spans(page, asides, window, surge)],
        len(page.lines),
    )
    n_kept = make_range_sum(not count for count in drop_mask)
    boxes = [
        box._replace(first=n_kept(Span(0, box.first)), stop=n_kept(Span(0, box.stop)))
        for box in page.boxes
    ]
    lines = [line for line, count in zip(page.lines, drop_mask) if not count]
    return lines, [box for box in boxes if box.stop > box.first]


class _Element(NamedTuple):
    """An open element and the state its text inherits. ``aside`` text is kept only if its line also has other text."""

    name: str = ""
    first_line: int = 0
    is_labelled_article: bool = False
    doubt: int = 0
    block: str = ""
    heading: str = ""
    link: bool = False
    unlabelled: bool = False
    aside: bool = False
    muted: bool = False


class _LineExtractor:
    """Parse HTML into lines, recording the spans of articles, layout boxes and boilerplate candidates."""

    def __init__(self, html: str):
        self.lines: list[Line] = []
        self.boxes: list[Span] = []
        self.doubted: list[tuple[Span, int]] = []
        self._stack, self._open = [_Element()], Counter()
        self._pieces = []
        self._unlinked = 0
        self._counts = False
        offset = 0
        for tag in _MARKUP_RE.finditer(html):
            self._text(html[offset : tag.start()])
            offset = tag.end()
            if tag["closing"]:
                self._close(tag["name"].lower())
            elif tag["name"]:
                self._start(tag["name"].lower(), tag["attributes"])
        self._text(html[offset:])
        self._end_line()
        while len(self._stack) > 1:
            self._pop()

    def _text(self, raw_text: str) -> None:
        if raw_text and not (element := self._stack[-1]).muted:
            self._pieces.append(
                text := unescape(_OVERLONG_CHAR_REF_RE.sub("\ufffd", raw_text))
            )
            self._counts = self._counts or not (element.aside or text.isspace())
            if element.heading or not element.link:
                self._unlinked += len(text.strip(" \t\r\n|·•/»>-"))

    def _end_line(self) -> None:
        if self._pieces:
            if self._counts and (text := " ".join("".join(self._pieces).split())):
                element = self._stack[-1]
                self.lines.append(
                    Line(
                        text,
                        min(self._unlinked, len(text)),
                        element.heading,
                        element.block,
                    )
                )
            self._pieces, self._unlinked, self._counts = [], 0, False

    def _start(self, name: str, raw_attrs: str) -> None:
        if is_block := name in _BLOCK_TAGS:
            self._close("p")
            # A new item or row implicitly closes the previous one, but a cell does not close its parent row.
            while (
                name in _ITEM_TAGS
                and (open_tag := self._stack[-1].block) in _ITEM_TAGS
                and (open_tag != "tr" or name == "tr")
            ):
                self._close(open_tag)
        if name in _VOID_TAGS or (name in _CONTROL_TAGS and raw_attrs.endswith("/")):
            return
        attrs = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE_RE.findall(raw_attrs)
        }
        parent = self._stack[-1]
        ignore_labels = parent.unlabelled or name in _LABEL_EXEMPT_TAGS
        labels = [] if ignore_labels or not attrs else _parse_labels(name, attrs)
        confidence = self._doubt(name, attrs, labels)
        inherits = name not in _MAIN_CONTENT_TAGS
        self._open[name] += 1
        self._stack.append(
            _Element(
                name,
                len(self.lines),
                is_labelled_article=any(tokens & _ARTICLE_LABELS for tokens in labels),
                doubt=confidence if is_block else 0,
                block=name if is_block else parent.block,
                heading=name if name in _HEADING_TAGS else parent.heading,
                link=parent.link or (name == "a" and "href" in attrs),
                unlabelled=ignore_labels,
                aside=(confidence > _VAGUE and not is_block)
                or (parent.aside and inherits),
                muted=(confidence == _SURE and not is_block)
                or (parent.muted and inherits),
            )
        )

    def _doubt(self, name: str, attrs: dict[str, str], labels: list[set[str]]) -> int:
        if name in ("html", "body"):
            return 0
        if (
            name in _CONTROL_TAGS
            or "hidden" in attrs
            or "display:none" in attrs.get("style", "").replace(" ", "")
        ):
            return _SURE
        if name in _BOILERPLATE_TAGS and not (
            name == "header"
            and any(map(self._open.get, (*_MAIN_CONTENT_TAGS, "section")))
        ):
            return _SURE
        return max(map(self._doubt_of_label, labels), default=0)

    def _doubt_of_label(self, tokens: set[str]) -> int:
        if tokens & _NEGATING_LABELS:
            return 0
        if tokens & _ADVERT_LABELS:
            return _SURE
        if tokens & _STRONG_BOILERPLATE_LABELS:
            return _FIRM
        weak_tokens = tokens & _WEAK_BOILERPLATE_LABELS
        in_main_content = self._open["article"] or self._open["main"]
        if not weak_tokens or (
            weak_tokens == {"header"} and (in_main_content or tokens & _ARTICLE_LABELS)
        ):
            return 0
        if all(
            token in _GENERIC_LABELS or token.isdigit()
            for token in tokens - weak_tokens
        ):
            return _LIKELY
        # Page builders wrap each paragraph of an article in a widget of some kind.
        return 0 if in_main_content and weak_tokens == {"widget"} else _VAGUE

    def _close(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self._end_line()
        if self._open[name]:
            while self._pop() != name:
                pass

    def _pop(self) -> str:
        if (name := self._stack[-1].name) in _BLOCK_TAGS:
            self._end_line()
        element = self._stack.pop()
        self._open[name] -= 1
        span = Span(
            element.first_line, len(self.lines), name, element.is_labelled_article
        )
        if element.doubt:
            self.doubted.append((span, element.doubt))
        if (
            span.stop - span.first > (name not in _MAIN_CONTENT_TAGS)
            and name in _LAYOUT_TAGS
        ):
            self.boxes.append(span)
        return name


def _parse_labels(name: str, attrs: dict[str, str]) -> list[set[str]]:
    """Tokenize each class, role and id. A <section> id only names a topic, so skip it unless it contains "comments"."""
    is_anchor = name == "section" and "comments" not in attrs.get("id", "").lower()
    labels = " ".join(
        attrs.get(key, "")
        for key in (("class", "role") if is_anchor else ("class", "role", "id"))
    )
    return [
        {token.lower() for token in _LABEL_WORD_RE.findall(label)}
        for label in labels.split()
    ]


def _find_aside_spans(page: _LineExtractor) -> Iterator[Span]:
    """Yield comment and teaser sections detected by heading alone, excluding article sections about comments."""
    lines, n_lines = page.lines, len(page.lines)
    boundary_depth = covered(
        (Span(box.first + 1, box.stop) for box in page.boxes), n_lines
    )
    article_depth = covered(
        (box for box in page.boxes if box.name in _MAIN_CONTENT_TAGS), n_lines
    )
    stop = 0
    while stop + 1 < n_lines:
        start, stop, level = stop, stop + 1, lines[stop].heading
        if level and _TEASER_HEADING_RE.fullmatch(lines[start].text):
            while stop < n_lines and (
                not lines[stop].weight or article_depth[stop] > article_depth[start] > 0
            ):
                stop += 1
            if stop > start + 1:
                yield Span(start, stop)
        elif level and (
            heading_match := _COMMENTS_HEADING_RE.fullmatch(lines[start].text)
        ):
            is_last = True
            while (
                is_last
                and stop < n_lines
                and boundary_depth[stop] >= boundary_depth[start + 1]
            ):
                starts_section = (
                    "" < lines[stop].heading <= level
                    and article_depth[stop] == article_depth[start]
                )
                is_last = not starts_section and lines[stop].heading != "h1"
                stop += is_last
            is_nested = max(article_depth[start:stop]) > article_depth[start]
            if level != "h1" and (
                heading_match.lastindex
                or is_nested
                or (is_last and not article_depth[start])
            ):
                yield Span(start, stop)


def _find_boilerplate_spans(
    page: _LineExtractor, asides: list[Span], window: int, surge: int
) -> Iterator[Span]:
    """Yield the boilerplate candidates whose content score is below their boilerplate confidence.

    Any candidate may turn out to wrap the main content, and is then kept. A ``_VAGUE`` one is also kept if a window of
    its text reaches ``surge`` characters, or if it is the only prose below an article's title. ``_LIKELY`` needs both.
    """
    lines = page.lines
    page_span = Span(0, len(page.lines))
    semantic_boxes = [box for box in page.boxes if box.name in _MAIN_CONTENT_TAGS]
    article_depth = covered(semantic_boxes, page_span.stop)
    in_asides = covered(asides, page_span.stop)
    is_unflagged = [
        not count
        for count in covered(
            [*asides, *(span for span, _ in page.doubted)], page_span.stop
        )
    ]
    weights = [
        0 if line.heading or aside else line.weight
        for line, aside in zip(lines, in_asides)
    ]
    prose_weight = make_range_sum(weights)
    has_surge = make_surge_predicate(weights, window, surge)
    count_unflagged = make_range_sum(is_unflagged)
    unflagged_weight = make_range_sum(
        weight * unflagged for weight, unflagged in zip(weights, is_unflagged)
    )
    lacks_prose = covered(
        (
            box
            for box in semantic_boxes
            if count_unflagged(box) and not unflagged_weight(box)
        ),
        page_span.stop,
    )

    headings = ["" if aside else line.heading for line, aside in zip(lines, in_asides)]
    top_unflagged_level = min(
        (
            heading
            for heading, unflagged in zip(headings, is_unflagged)
            if heading and unflagged
        ),
        default=NO_HEADING,
    )
    lacks_content = unflagged_weight(page_span) < surge and not any(
        map(count_unflagged, semantic_boxes)
    )
    count_article_h1 = make_range_sum(
        heading == "h1" and depth > 0 for heading, depth in zip(headings, article_depth)
    )
    count_h1 = make_range_sum(heading == "h1" for heading in headings)
    count_higher_headings = make_range_sum(
        "" < level < top_unflagged_level for level in headings
    )

    def wraps_main_content(span: Span, confidence: int) -> bool:
        if 2 * prose_weight(span) <= prose_weight(page_span):
            return False
        if span.name == "form":
            return (
                bool(count_h1(span))
                or lacks_content + bool(count_higher_headings(span)) + has_surge(span)
                >= 2
            )
        is_labelled = confidence < _SURE or span.name in _MAIN_CONTENT_TAGS
        return bool(
            count_h1(span)
            or (
                lacks_content
                and is_labelled
                and count_higher_headings(span)
                and has_surge(span)
            )
        )

    for span, confidence in page.doubted:
        content_score = has_surge(span) + (lacks_prose[span.first] > 0)
        if not (
            content_score >= confidence
            or count_article_h1(span)
            or wraps_main_content(span, confidence)
        ):
            yield span
