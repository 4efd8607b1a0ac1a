"""All pages in this module, including the malformed ones, are synthetic test data."""

import html
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import to_multiset, make_pages_df, random_text
from tickerloom.llm import line_blocks
from tickerloom.llm.main_text import extract_main_text, main_text
from tickerloom.llm.queries import page_texts

BLOCKS = [
    "A title",
    random_text(1, 60),
    "Short.",
    random_text(2, 40),
    random_text(3, 50),
    "The end.",
]
PARAGRAPHS = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
ARTICLE_HTML = f"<h1>{BLOCKS[0]}</h1>{PARAGRAPHS}"
LINK_LIST_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{random_text(n, 3)}</a>' for n in range(6))
    + "</ul>"
)
BOILERPLATE_TEXT = random_text(9, 14)

# HTML for three consecutive zero-weight blocks, paired with their extracted lines.
ZERO_WEIGHT_BLOCKS = {
    "links": (
        "<ul>"
        + "".join(f'<li><a href="#{name}">{name}</a></li>' for name in "abc")
        + "</ul>",
        list("abc"),
    ),
    "dashes": ("<table><tr><td>-<td>-<td>-</table>", list("---")),
}

LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1><nav>{LINK_LIST_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f"<aside><p>{random_text(8, 400)}</aside></main><form><label>Mail</label><input></form><footer>{BOILERPLATE_TEXT}</footer>",
    "labelled boxes": f'<div id="cookieNotice">{BOILERPLATE_TEXT}</div><div class="wrap has-sidebar"><div>{ARTICLE_HTML}'
    f'<div class="share-bar">{BOILERPLATE_TEXT}</div></div><div id="comments"><p>{random_text(7, 40)}<p>{BOILERPLATE_TEXT}</div></div>',
    "no labels": f"<div>{LINK_LIST_HTML}</div><div>{BOILERPLATE_TEXT}</div><div>{ARTICLE_HTML}</div><div><h3>More</h3>{LINK_LIST_HTML}</div>"
    f"<div><div><p>Someone<p>{BOILERPLATE_TEXT}</div><div><p>Another<p>{BOILERPLATE_TEXT}</div></div><div>{BOILERPLATE_TEXT}</div>",
    "title apart": f"<div>{LINK_LIST_HTML}</div><div><h1>{BLOCKS[0]}</h1><div>{PARAGRAPHS}</div></div><div>{BOILERPLATE_TEXT}</div>",
    "misleading labels": f'<div class="with-sidebar"><div class="entry-header"><h2>{BLOCKS[0]}</h2></div>{PARAGRAPHS}'
    f'<div class="post-comments">{random_text(7, 400)}</div></div>',
    "table": f"<table><tr><td>{LINK_LIST_HTML}<td>{ARTICLE_HTML}<tr><td>{BOILERPLATE_TEXT}</table>",
    "flat": f"{LINK_LIST_HTML}{ARTICLE_HTML}{LINK_LIST_HTML}<p>{BOILERPLATE_TEXT}",
    "form around all": f"<form><div class=menu>{LINK_LIST_HTML}</div><div>{ARTICLE_HTML}</div><div class=footer>{BOILERPLATE_TEXT}</div></form>",
    "unclosed menu": f"<nav>{LINK_LIST_HTML}<article>{ARTICLE_HTML}</article><footer>{BOILERPLATE_TEXT}",
    "comments as articles": f"<article>{ARTICLE_HTML}</article><article><p>{random_text(7, 500)}</article>",
    "furniture inside": f"<article><header><h1>{BLOCKS[0]}</h1></header>"
    + "".join(
        f'<section><p>{block}<span class="ad">Buy</span></p><div class="ad">{BOILERPLATE_TEXT}</div></section>'
        for block in BLOCKS[1:]
    )
    + f"<footer>{BOILERPLATE_TEXT}</footer></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("indented", [False, True])
def test_extracts_article_from_each_layout(layout, indented):
    page = f'<!DOCTYPE html><html><head><title>T</title><script>x="</p>"</script></head><body>{LAYOUTS[layout]}'

    assert (
        main_text(page.replace("><", ">\n  <") if indented else page).split("\n")
        == BLOCKS
    )


@pytest.mark.parametrize("element", ["article", "main"])
@pytest.mark.parametrize("kind", ZERO_WEIGHT_BLOCKS)
def test_tagged_article_is_not_split_by_zero_weight_blocks(element, kind):
    gap, lines = ZERO_WEIGHT_BLOCKS[kind]
    content = f"{gap}<h1>T</h1><p>intro</p>{gap}<p>{random_text(4, 5000)}</p><aside>{BOILERPLATE_TEXT}</aside>{gap}<p>End.</p>{gap}"

    text = main_text(
        f"{LINK_LIST_HTML}<{element}>{content}</{element}>{LINK_LIST_HTML}<p>{BOILERPLATE_TEXT}"
    )

    assert text.split("\n") == [
        *lines,
        "T",
        "intro",
        *lines,
        random_text(4, 5000),
        *lines,
        "End.",
        *lines,
    ]


def test_title_is_only_used_to_choose_between_articles():
    gap, lines = ZERO_WEIGHT_BLOCKS["links"]
    page = f"<main><article><h1>T</h1>{gap}{PARAGRAPHS}</article><article><p>{random_text(7, 500)}</article></main>"

    assert main_text(page).split("\n") == ["T", *lines, *BLOCKS[1:]]


@pytest.mark.parametrize(
    "frame",
    ["<main><h1>T</h1><p>intro</p>{}</main>", "<main><h1>T</h1><p>intro</main>{}"],
)
def test_includes_article_title_from_main_element(frame):
    page = frame.format(f"<article><h2>Part</h2>{PARAGRAPHS}</article>")

    assert main_text(page).split("\n") == ["T", "intro", "Part", *BLOCKS[1:]]


@pytest.mark.parametrize("teaser_words", [14, 60])
def test_keeps_entire_main_element_and_drops_teaser_article(teaser_words):
    gap, lines = ZERO_WEIGHT_BLOCKS["links"]
    page = f"<main>{ARTICLE_HTML}{gap}<p>More.</p></main><article><p>{random_text(9, teaser_words)}</article>"

    assert main_text(page).split("\n") == [*BLOCKS, *lines, "More."]


@pytest.mark.parametrize("lengths", [(50, 300, 80), (3000, 5, 80), (5, 50, 3000)])
@pytest.mark.parametrize(
    "section",
    [
        "<section><h2>{}</h2><p>{}</p></section>",
        "<div><h2>{}</h2><p>{}</p></div>",
        "<section><div><div><p>{}<p>{}</div></div></section>",
        "<div><p>{}<p>{}</div>",
    ],
)
@pytest.mark.parametrize(
    "frame",
    [
        "{}",
        '<div class="post">{}</div>',
        LAYOUTS["no labels"].replace(ARTICLE_HTML, "{}"),
        f"<div>{LAYOUTS['no labels']}</div>".replace(ARTICLE_HTML, "{}"),
        f'<div><div class="post">{{}}</div><div><h2>About</h2><p>{BOILERPLATE_TEXT}</div></div>',
    ],
    ids=[
        "no box",
        "one box",
        "among others",
        "wrapped among others",
        "beside a column",
    ],
)
def test_untagged_article_keeps_sections_of_uneven_length(frame, section, lengths):
    parts = [
        (f"Part {n}", random_text(n, word_count))
        for n, word_count in enumerate(lengths)
    ]
    page = "<body>" + frame.format(
        "<h1>T</h1>" + "".join(section.format(*part) for part in parts)
    )

    assert main_text(page).split("\n") == [
        "T",
        *(line for part in parts for line in part),
    ]


@pytest.mark.parametrize(
    "page",
    [
        f"<div><div>{ARTICLE_HTML}</div><div><p>Last<p>words.</div></div>",
        f'<div class="post"><div>{ARTICLE_HTML}</div><p>Last<p>words.</div>',
        f"<div>{ARTICLE_HTML}</div><div><h2>Last</h2><p>words.</div>",
    ],
    ids=["boxes", "loose paragraphs", "no box"],
)
def test_keeps_trailing_text_when_title_is_in_longest_section(page):
    assert main_text(page).split("\n") == [*BLOCKS, "Last", "words."]


@pytest.mark.parametrize("kind", ZERO_WEIGHT_BLOCKS)
def test_untagged_article_keeps_zero_weight_blocks(kind):
    gap, lines = ZERO_WEIGHT_BLOCKS[kind]
    content = (
        f"<h1>T</h1><p>intro</p>{gap}<p>{random_text(4, 5000)}</p>{gap}<p>End.</p>"
    )
    expected = ["T", "intro", *lines, random_text(4, 5000), *lines, "End."]

    assert (
        main_text(f"{LINK_LIST_HTML}<div>{content}</div><p>{BOILERPLATE_TEXT}").split(
            "\n"
        )
        == expected
    )
    assert (
        main_text(
            f'{LINK_LIST_HTML}<div class="post">{content}{gap}</div><p>{BOILERPLATE_TEXT}'
        ).split("\n")
        == expected + lines
    )


def test_keeps_single_closing_paragraph_in_article_container():
    assert main_text(
        f"<div><div>{ARTICLE_HTML}</div><p>Last.</p></div><div>{BOILERPLATE_TEXT}</div>"
    ).split("\n") == [*BLOCKS, "Last."]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from([0, 0, 0, 3, 40, 90]), max_size=24),
    st.sets(st.integers(0, 24)),
    st.integers(1, 4),
)
def test_dense_spans_and_surge_predicate_match_brute_force(weights, boundaries, window):
    size, runs = len(weights), []
    for line in (line for line, weight in enumerate(weights) if weight):
        if (
            runs
            and line - runs[-1][-1] <= window
            and not any(runs[-1][-1] < boundary <= line for boundary in boundaries)
        ):
            runs[-1].append(line)
        else:
            runs.append([line])

    def max_window_sum(first: int, stop: int) -> int:
        return max(
            (
                sum(weights[line : min(line + window, stop)])
                for line in range(first, stop)
            ),
            default=0,
        )

    dense_spans = line_blocks.find_dense_spans(
        weights, [boundary for boundary in boundaries if boundary <= size], window
    )
    has_surge = line_blocks.make_surge_predicate(weights, window, 100)

    assert [(span.first, span.stop, span.peak, span.mass) for span in dense_spans] == [
        (
            run[0],
            run[-1] + 1,
            max_window_sum(run[0], run[-1] + 1),
            sum(weights[line] for line in run),
        )
        for run in runs
    ]
    spans = [
        line_blocks.Span(first, stop)
        for stop in range(size + 1)
        for first in range(stop + 1)
    ]
    assert [has_surge(span) for span in spans] == [
        max_window_sum(span.first, span.stop) >= 100 for span in spans
    ]


def test_extracts_no_text_when_window_sums_are_zero(sample_corpus, monkeypatch):
    pages = [
        *pq.read_table(f"{sample_corpus}/pages.parquet")["html"].to_pylist(),
        *LAYOUTS.values(),
    ]
    assert all(map(main_text, pages))

    monkeypatch.setattr(
        line_blocks,
        "window_sums",
        lambda weights, window: [0] * (len(weights) + window - 1),
    )

    assert not any(map(main_text, pages))


@pytest.mark.parametrize("words", [5, 600, 900, 20_000])
@pytest.mark.parametrize(
    "ending", [random_text(5, 30), random_text(5, 300)], ids=["dense", "long"]
)
def test_keeps_dense_span_regardless_of_adjacent_span_length(words, ending):
    gap, lines = ZERO_WEIGHT_BLOCKS["links"]

    text = main_text(
        f"<body><h1>T</h1><p>{random_text(4, words)}</p>{gap}<p>{ending}</p>{LINK_LIST_HTML}<p>{BOILERPLATE_TEXT}"
    )

    assert text.split("\n") == ["T", random_text(4, words), *lines, ending]


@pytest.mark.parametrize("words", [300, 20_000])
def test_keeps_dense_span_in_separate_container_only_if_long(words):
    page = f"<div><h1>T</h1><p>{random_text(4, words)}</div>{LINK_LIST_HTML}<div><p>Then<p>{{}}</div>"

    assert main_text(page.format(random_text(5, 30))).split("\n") == [
        "T",
        random_text(4, words),
    ]
    assert main_text(page.format(random_text(5, 200))).split("\n") == [
        "T",
        random_text(4, words),
        "Then",
        random_text(5, 200),
    ]


@pytest.mark.parametrize(
    "page",
    [
        '<article class="post comments-open">{title}{text}</article>',
        '<article class="post sponsored">{title}{text}</article>',
        "<form>{links}<div>{title}{text}</div></form>",
        "<form><div>{title}{text}</div></form>{links}<div>{noise} {noise}</div>",
        "<main><header>{title}</header>{text}</main>",
        '<div class="content-sidebar-wrap"><div>{title}{text}</div><div class="sidebar"><p>{noise}</div></div>',
        '<article>{title}<div class="text-widget">{text}</div></article>',
        '<article>{title}<div class="widget">{text}</div><div class="share">{noise}</div></article>',
        '<article>{title}{text}<div class="related-posts"><p>{reply}</div></article>',
        "<article>{title}{text}<h3>Comments</h3><article><h2>A</h2>{reply}</article><article>Hi</article></article>",
        "<article>{title}{text}<section><h2>2 Comments</h2><p>{reply}<p>Hi</section></article>",
        "<div>{title}{text}<h2>Comments</h2><p>{reply}</div>",
        "<main>{links}<article>{title}{text}</article><h2>More stories</h2>{links}</main>",
        "<main><h3>Topics</h3>{links}<article>{title}{text}</article><div><p>Elsewhere</p>{links}</div></main>",
        "<main><article>{title}{text}</article><h2>Read next</h2><article><h2>Next</h2><p>{reply}</article></main>",
    ],
)
def test_separates_article_without_h1_from_boilerplate(page):
    body = page.format(
        title=f"<h2>{BLOCKS[0]}</h2>",
        text=PARAGRAPHS,
        links=LINK_LIST_HTML,
        noise=BOILERPLATE_TEXT,
        reply=random_text(7, 400),
    )

    assert (
        main_text(
            f"<nav>{LINK_LIST_HTML}</nav>{body}<footer>{BOILERPLATE_TEXT}</footer>"
        ).split("\n")
        == BLOCKS
    )


@pytest.mark.parametrize("frame", ["article", "main", "div"])
@pytest.mark.parametrize(
    "part, lines",
    [
        (
            f'<section id="related-work"><h2>Work</h2><p>{random_text(5, 4500)}</section>',
            ["Work", random_text(5, 4500)],
        ),
        (
            '<section id="cookies"><h2>Cookies</h2><p>Bake them.</section>',
            ["Cookies", "Bake them."],
        ),
        (
            f'<div class="share-prices"><p>{random_text(5, 40)}</div>',
            [random_text(5, 40)],
        ),
        (
            '<h2 id="social-history">Past</h2><h2 class="section-header">Now</h2>',
            ["Past", "Now"],
        ),
        ('<pre>a = 1 <span class="token comment"># one</span></pre>', ["a = 1 # one"]),
        (
            '<p>Please <b class="notice">mind</b> this.<p><a class="share">Share</a>',
            ["Please mind this."],
        ),
        (
            "<h2>Comments</h2><p>They start with #.<h2>Loops</h2>",
            ["Comments", "They start with #.", "Loops"],
        ),
        (f"<h3>Related stories</h3>{LINK_LIST_HTML}", []),
    ],
    ids=[
        "long section",
        "short section",
        "prose",
        "headings",
        "code",
        "inline",
        "on comments",
        "teasers",
    ],
)
def test_keeps_article_text_with_boilerplate_like_labels(frame, part, lines):
    assert main_text(f"<{frame}>{ARTICLE_HTML}{part}<p>Last.</{frame}>").split(
        "\n"
    ) == [*BLOCKS, *lines, "Last."]


def test_deeply_nested_sections_are_all_kept():
    assert main_text("<div><p>a<p>b" * 30_000).split("\n") == ["a", "b"] * 30_000


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>a &amp;lt; b&nbsp;&#233;&#x1F600; \n\t<b>c</b>d<br>e",
            "a &lt; b é😀 cd\ne",
        ),
        (
            '<P title="a>b">1 < 2 <!-- <p>no --> &lt;i&gt;<STYLE>p{}</STYLE>',
            "1 < 2 <i>",
        ),
        (
            '<p>before<p><a href="/">only a link</a><p>after',
            "before\nonly a link\nafter",
        ),
        (
            f"<nav>{LINK_LIST_HTML}</nav><article>Hi</article><div>{BOILERPLATE_TEXT}</div>".replace(
                "Hi", "<h1>Hi</h1>"
            ),
            "Hi",
        ),
        (
            f"<nav>{LINK_LIST_HTML}</nav><footer>{BOILERPLATE_TEXT}</footer><p hidden>x",
            "",
        ),
        ("<p>cut off <a href='", "cut off"),
        ("<p>a<script>never closed", "a"),
        ("&#" + "9" * 5000 + ";", "\ufffd"),
    ],
)
def test_handles_markup_and_character_references(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    "unit",
    ["<div>", "<b>", "</i>", "<", "<a x='", "<!--", "<li><i>", "<article>x", "<p>word"],
)
def test_long_malformed_pages_parse_in_linear_time(unit):
    assert len(main_text(unit * 100_000)) <= 500_000


def test_preserves_edge_case_rows(spark):
    rows = [
        (1, "u", None),
        (2, None, ""),
        (None, "u", "<p>a"),
        (3, "u", "<p>b"),
        (3, "u", "<p>b"),
        (4, "u", random_text(1, 99_000)),
    ]

    assert to_multiset(extract_main_text(make_pages_df(spark, rows))) == Counter(
        (page_id, url, (page_html or "").removeprefix("<p>"))
        for page_id, url, page_html in rows
    )
    assert extract_main_text(make_pages_df(spark, [])).isEmpty()


def test_extracts_exact_article_text_from_sample_pages(spark, sample_corpus):
    expected = Counter()
    for page in pq.read_table(f"{sample_corpus}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block).split())
                    for block in re.split("<[^>]*>", article)
                ),
            )
        )
        expected[page["page_id"], page["url"], text, len(text)] += 1

    assert to_multiset(page_texts(spark, sample_corpus)) == expected
