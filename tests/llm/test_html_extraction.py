"""Tests for main content extraction on hand-written synthetic pages and held-out layouts."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assaylake.llm.html_blocks import Page
from assaylake.llm.html_extraction import extract_text, train_extractor
from assaylake.llm.html_layouts import generate_synthetic_pages
from tests.helpers import make_df, get_query_plan, collect_sorted_tuples
from tests.llm.corpus import SCHEMAS

ARTICLE_TEXT = [
    "Otters return to the river",
    "After twenty years, otters have been seen again below the old mill, the wardens report.",
    "Cleaner water is the likeliest cause. Fish have come back, and the otters followed them.",
    "So far, so good.",
]
HEADLINE = f"<h1>{ARTICLE_TEXT[0]}</h1>"
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in ARTICLE_TEXT[1:])
LINKS = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/about>About us</a></ul>"
READER_COMMENT = "<p>I saw one there last week, and my neighbour says that she has seen two of them.</p>"
HTML_FRAGMENTS = [
    *'< > </ p h1 main a li &# ; = " <!-- x script'.split(),
    *"<title> </title> <header> </header> <h2> </h2> <article> <a> Comments".split(),
    " ",
]


@pytest.fixture(scope="module")
def extractor(spark, data_dir):
    return train_extractor(spark.read.parquet(f"{data_dir}/pages.parquet"))


def extract_texts(extractor, *pages):
    return extractor.extract(pa.array(pages)).to_pylist()


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a &amp;lt; b&#33; &copy;&nbsp; c", ["a &lt; b! © c"]),
        ("<P>un<B>bro</B>ken<br>line\n\t two<p>next", ["unbroken line two", "next"]),
        (
            '<script>s = "<p>no</p>"</script><style>p{}</style><title>no</title>yes',
            ["yes"],
        ),
        ("a<!-- <p>no --> < b<div>c</div>d<!-- never closed", ["a < b", "c", "d"]),
        ('<p title="1 > 0">a</p></span></div><p>b<a href="cut', ["a", "b"]),
        (
            '<p hidden>no</p><div style="display: none"><p>no</div><button>no</button>yes',
            ["yes"],
        ),
        ("<![if x]><?php ?><table><tr><td>a<td>b<tr><td>c</table>", ["a", "b", "c"]),
        ("<div>" * 20_000 + "deep &#" + "9" * 5000, ["deep \N{REPLACEMENT CHARACTER}"]),
        (
            "<p class=hidden>no<p class='hidden md:block'>a<i class='x sr-only'>no</i>",
            ["a"],
        ),
    ],
    ids=range(9),
)
def test_blocks_contain_visible_text(markup, blocks):
    assert [block.text for block in Page(markup).blocks] == blocks


@pytest.mark.parametrize(
    "markup",
    [
        f"<header><h1>The Daily Pond</h1></header><nav>{LINKS}</nav><main><article><header>"
        f"{HEADLINE}</header>{BODY}<footer>Filed under rivers</footer></article>"
        f"<section id=comments><article>{READER_COMMENT * 9}</article></section></main>"
        f"<aside><article>{READER_COMMENT}</article></aside><footer>&copy; The Daily Pond</footer>",
        f"<div class=cookieBanner>We use cookies.</div><div id=top-menu>{LINKS}</div>"
        f"<div class='post tag-ads'>{HEADLINE}<div class=ad-slot>Buy a new boat today.</div>{BODY}"
        f"<form><p>Get our letter every week.</p></form></div><div class=comment>{READER_COMMENT}</div>",
        f"<body class=has-sidebar><form><div class=with-ads><div>{LINKS}</div><div class=content>"
        f"{HEADLINE}{BODY}</div><div class=sidebar>{READER_COMMENT}</div></div></form></body>",
        f"<div>{LINKS}</div><div><div>{HEADLINE}{BODY}</div><div><h3>Related</h3>{LINKS}</div>"
        "</div><div>&copy; The Daily Pond. All rights reserved.</div>",
        f"<table><tr><td>{LINKS}</td><td>{HEADLINE}{BODY}</td></tr></table>",
        f"{HEADLINE}{BODY}",
    ],
    ids=["tags", "classes", "wrapped", "unnamed", "table", "bare"],
)
def test_extracts_only_article_text(extractor, markup):
    assert extract_texts(extractor, markup) == ["\n\n".join(ARTICLE_TEXT)]


TEASER = "<article><h3><a href=/>Herons nest again</a></h3><p>Two pairs were seen.</p></article>"
LINK_ROW = " | ".join(f"<a href=/>{name}</a>" for name in ("Up", "Top", "Map", "FAQ"))
UNUSUAL_MARKUP = {
    "headline_in_page_header": f"<title>{ARTICLE_TEXT[0]} &ndash; Pond</title><nav>{LINKS}</nav>"
    f"<div class=page-header>{HEADLINE}</div><div class=content>{BODY}</div>",
    "h2_in_own_header": "<header><h1>The Daily Pond</h1></header>"
    f"<article><header><h2>{ARTICLE_TEXT[0]}</h2></header>{BODY}</article>",
    "h2_in_named_header": f"<div class=post><div class=post-header><h2>{ARTICLE_TEXT[0]}</h2></div>{BODY}",
    "comments_without_a_box": f"<main>{HEADLINE}{BODY}<h3>4 Comments</h3>{READER_COMMENT * 4}</main>",
    "menus_without_a_name": f"<main><div>{LINK_ROW}</div>{HEADLINE}{BODY}<div>{LINKS}</div></main>",
    "no_boxes": f"{LINK_ROW}<hr>{HEADLINE}{BODY}<hr><p>Copyright 2020 The Daily Pond</p>",
    "joined_names": f"<div id=topnav>{LINKS}</div><div id=maincontent>{HEADLINE}"
    f"<div class=adbox>{READER_COMMENT}</div>{BODY}<div class=commentlist>{READER_COMMENT * 4}</div></div>",
    "screen_reader_labels": f"<main>{HEADLINE}<div aria-label=Advertisement>{READER_COMMENT}</div>{BODY}"
    f"<section aria-label='Reader comments'>{READER_COMMENT}</section></main>",
    "captions": f"<main>{HEADLINE}{BODY}<div><h3>Related</h3>{LINKS}</div>"
    f"<section><h2>9 comments</h2>{READER_COMMENT * 9}</section></main>",
    "comments_beside": f"<article>{HEADLINE}{BODY}</article><article>{READER_COMMENT * 9}</article>",
    "comments_within": f"<article>{HEADLINE}{BODY}<article>{READER_COMMENT}</article></article>",
    "only_teasers_are_articles": f"<div class=story>{HEADLINE}{BODY}</div><div>{TEASER * 3}</div>",
    "headline_outside": f"<main>{HEADLINE}<article>{BODY}</article></main>",
    "states": f"<article class='comments-open share-enabled'>{HEADLINE}{BODY}</article>"
    f"<div class=comments>{READER_COMMENT * 9}</div>",
    "no_h1": f"<div class=sidebar-right><div><h2>{ARTICLE_TEXT[0]}</h2>{BODY}</div>"
    f"<div class=sidebar>{READER_COMMENT}</div></div>",
    "advert_in_a_line": f"<article>{HEADLINE}"
    + BODY.replace("cause. ", "cause. <span class=ad><b>Buy</b> a boat.</span>"),
}


@pytest.mark.parametrize("markup", UNUSUAL_MARKUP.values(), ids=UNUSUAL_MARKUP)
def test_extracts_article_from_unusual_markup(extractor, markup):
    assert extract_texts(extractor, markup) == ["\n\n".join(ARTICLE_TEXT)]


@pytest.mark.parametrize(
    "section",
    [
        f"<section><h2>Related work</h2>{READER_COMMENT}</section>",
        f"<section aria-label='Comments on the new law'>{READER_COMMENT}</section>",
        f"<div class='address shadow loading'>{READER_COMMENT}</div>",
        "<div><table><tr><th>Comments<td>Seen twice.</table></div>",
    ],
    ids=["heading", "label", "names", "table"],
)
def test_keeps_content_that_resembles_boilerplate(extractor, section):
    expected = [*ARTICLE_TEXT, *(block.text for block in Page(section).blocks)]
    markup = f"<article>{HEADLINE}{BODY}{section}</article>"
    assert extract_texts(extractor, markup) == ["\n\n".join(expected)]


@pytest.mark.parametrize(
    "title", ["", "The Daily Pond", f"The Daily Pond: {ARTICLE_TEXT[0]}"]
)
def test_site_name_is_not_extracted_as_headline(extractor, title):
    markup = f"<title>{title}</title><header><h1>The Daily Pond</h1></header><main>{BODY}</main>"
    assert extract_texts(extractor, markup) == ["\n\n".join(ARTICLE_TEXT[1:])]


def test_comment_section_ends_at_next_heading_of_same_level(extractor):
    markup = f"<article>{HEADLINE}{BODY}<h2>Comments</h2>{READER_COMMENT}<h2>Outlook</h2>{BODY}</article>"
    assert extract_texts(extractor, markup) == [
        "\n\n".join([*ARTICLE_TEXT, "Outlook", *ARTICLE_TEXT[1:]])
    ]


def test_page_without_article_returns_empty_text(extractor):
    markup = f"<nav>{LINKS}</nav><div class=comments>{READER_COMMENT}</div><footer>Bye.</footer>"
    assert extract_texts(extractor, markup, "", "<p> </p>") == ["", "", ""]


def test_preserves_plain_text_pages(extractor):
    assert extract_texts(
        extractor, ARTICLE_TEXT[1], f"<p>{ARTICLE_TEXT[3]}", "word"
    ) == [ARTICLE_TEXT[1], ARTICLE_TEXT[3], "word"]


def test_precision_and_recall_on_held_out_layouts(extractor):
    pages, expected_texts = zip(*generate_synthetic_pages(200, seed=1))
    n_correct = n_extracted = n_expected = 0
    for extracted, expected in zip(extract_texts(extractor, *pages), expected_texts):
        extracted = set(extracted.split("\n\n"))
        expected = set(expected.split("\n\n"))
        n_correct += len(extracted & expected)
        n_extracted = n_extracted + len(extracted)
        n_expected = n_expected + len(expected)
    assert n_correct >= 0.98 * max(n_extracted, n_expected)


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(extractor, fragments):
    (text,) = extract_texts(extractor, "".join(fragments))
    assert text == text.strip()


def test_extraction_follows_training_labels_without_shuffle(spark):
    markup = "<article><p>Story {0}.</p></article><aside><p>Remark {0}.</p></aside>"
    rows = [(i, f"Remark {i}.", markup.format(i)) for i in range(10)]
    pages_df = make_df(spark, SCHEMAS["pages"], rows).withColumnRenamed("url", "wanted")
    result_df = extract_text(
        pages_df, train_extractor(pages_df, "wanted", n_practice_pages=0)
    )
    assert collect_sorted_tuples(result_df, "text") == collect_sorted_tuples(
        pages_df, "wanted"
    )
    assert "Exchange" not in get_query_plan(result_df)
