import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedscope.llm import html_extraction, jobs
from feedscope.llm.html_extraction import extract_main_text
from feedscope.llm.html_pages import Page
from feedscope.llm.html_templates import get_main_text
from tests.llm.support import prose, rows_of
from tests.support import make_df

PAGE_SCHEMA = "page_id long, url string, html string, text int, host string"


def unlabelled_page(number: int) -> tuple[str, str]:
    """Return synthetic HTML with no semantic layout hints, and its article text. Page 0 has the shortest article."""
    title = prose(4, (number, "title"))
    paragraphs = [prose(3 + 30 * bool(number), (number, n)) for n in range(1 + number)]
    comments = "".join(
        f'<div class="k"><p>{prose(25, (number, "said", n))}</p></div>'
        for n in range(number % 3 * 2)
    )
    markup = f"""<html><body><div class="a"><a href="/">Home</a> <a href="/{number}">{prose(1, number)}</a></div>
        <div class="b"><div class="c"><h1>{title}</h1><p>{"</p><p>".join(paragraphs)}</p>
        <p>Thank you for reading this site.</p><div class="d"><a href="/n">{prose(5, (number, "next"))}</a></div>
        {comments}</div><div class="e"><p>{prose(20, (number, "offer"))}</p></div></div><p>Made by Example</p>"""
    return markup, "\n".join([title, *paragraphs])


@pytest.mark.parametrize(
    "markup, expected",
    [
        ("", ""),
        ("plain &lt;b&gt; 1 < 2 &#x41;&amp;amp;", "plain <b> 1 < 2 A&amp;"),
        ("<P> a\n <B>b</B>c<p>d<br>e<ul><li>f<li>g</ul>h", "a bc\nd\ne\nf\ng\nh"),
        (
            '<title>t</title><script>"</p><p>x"</script><style>p{}</style><!-- <p>y --><p title="a>b">z<script>w',
            "z",
        ),
        (
            "<header>h</header><nav>n</nav><p>a<button>b</button></p><aside>s</aside><footer>f</footer>",
            "a",
        ),
        (
            '<p>a <span class="ad"><span>b</span>c</span> d</p><p hidden>e</p><div id="userComments">f</div>',
            "a d",
        ),
        (
            "<p>x</p><article><header><h1>t</h1></header><p><a href=x>l</a></p><article>c</article></article>",
            "t\nl",
        ),
        (
            '<form><div class="sidebar-layout"><h1>t</h1><p>the article</p><form>f</form></div></form>',
            "t\nthe article",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        ("a&#" + "9" * 5000 + ";", "a\ufffd"),
    ],
    ids=range(10),
)
def test_extracts_main_text_without_template(markup, expected):
    assert get_main_text(Page(markup), {}) == expected


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            '< > / " = x <p> </p> <div> </div> <li> <tr> <h1> <article> <svg> <a <!-- &'.split()
        )
    )
)
def test_parser_handles_malformed_html(tokens):
    text = get_main_text(Page("".join(tokens)), {})
    assert text == text.strip()


@pytest.mark.parametrize("broadcast_bytes", [2**20, -1])
def test_infers_host_template_from_pages(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(
        html_extraction, "MAX_BROADCAST_TEMPLATE_BYTES", broadcast_bytes
    )
    cases = [
        (number, f"https://One.example:8{number}/p", *unlabelled_page(number))
        for number in range(9)
    ]
    assert get_main_text(Page(cases[1][2]), {}) != cases[1][3]
    dup_text = prose(40, "copy")
    long_text = prose(200_000, "long")
    cases += [
        (
            20,
            "http://copies.example/",
            f"<nav>n</nav><div><h1>T</h1><p>{dup_text}</div>",
            f"T\n{dup_text}",
        )
    ] * 5
    cases += [
        (None, None, f"<p>{long_text}", long_text),
        (21, "no host", "<p>a", "a"),
        (22, "http://one.example", None, ""),
    ]
    extracted_df = extract_main_text(
        make_df(spark, [(*case[:3], 0, "clash") for case in cases], PAGE_SCHEMA)
    )
    assert extracted_df.columns == ["page_id", "url", "host", "text"]
    assert rows_of(extracted_df) == sorted(
        ((page_id, url, "clash", text) for page_id, url, _, text in cases), key=repr
    )


def extract_single_host_texts(spark, markups) -> list[str]:
    rows = [
        (page_id, f"https://one.example/{page_id}", markup, 0, "")
        for page_id, markup in enumerate(markups)
    ]
    return [
        row.text
        for row in extract_main_text(make_df(spark, rows, PAGE_SCHEMA))
        .orderBy("page_id")
        .collect()
    ]


@pytest.mark.parametrize("copies", [4, 10, 22])
@pytest.mark.parametrize(
    "varied",
    [
        None,
        prose(5, (4, "next")),
        prose(20, (4, "offer")),
        prose(4, (4, "title")),
        prose(33, (4, 2)),
    ],
    ids=["nothing", "link", "sidebar", "title", "paragraph"],
)
def test_preserves_text_of_duplicates_with_article_specific_element(
    spark, copies, varied
):
    markup, text = unlabelled_page(4)
    article = markup.replace("</h1>", '</h1><h2 id="setup">Setup</h2>'), text.replace(
        "\n", "\nSetup\n", 1
    )
    cases = [unlabelled_page(number) for number in range(31 - copies) if number != 4]
    for copy_index in range(copies):
        cases.append(
            [
                (
                    part.replace(varied, prose(5, (copy_index, "varied")))
                    if varied
                    else part
                )
                for part in article
            ]
        )
    assert extract_single_host_texts(spark, [markup for markup, _ in cases]) == [
        text for _, text in cases
    ]


def test_trailing_sections_of_near_duplicates_are_not_classified_as_comments(spark):
    (markup, text), sections = unlabelled_page(3), [
        prose(20, (number, "section")) for number in range(2)
    ]
    markup = markup.replace(
        "<p>Thank",
        "".join(f"<section>{section}</section>" for section in sections) + "<p>Thank",
    )
    cases = [unlabelled_page(number) for number in range(4, 14)]
    cases += [
        (
            markup.replace(prose(20, (3, "offer")), prose(20, n)),
            "\n".join([text, *sections]),
        )
        for n in range(5)
    ]
    assert extract_single_host_texts(spark, [markup for markup, _ in cases]) == [
        text for _, text in cases
    ]


def test_short_quotation_in_duplicate_pages_is_not_classified_as_boilerplate(spark):
    quotation, cases = prose(10, "quotation"), [
        unlabelled_page(number) for number in range(12)
    ]
    for number in (4, 5):
        markup, text = cases[number]
        markup_with_quote = markup.replace(
            "</h1>", f"</h1><blockquote>{quotation}</blockquote>"
        )
        cases[number] = markup_with_quote, text.replace("\n", f"\n{quotation}\n", 1)
    cases += [cases[4]] * 5
    assert extract_single_host_texts(spark, [markup for markup, _ in cases]) == [
        text for _, text in cases
    ]


def test_removes_boilerplate_shared_by_subset_of_articles(spark):
    markups, expected_texts = map(list, zip(*map(unlabelled_page, range(12))))
    markups[1::2] = [
        page.replace("</h1>", '</h1><p class="n">This post has paid links.</p>')
        for page in markups[1::2]
    ]
    assert extract_single_host_texts(spark, markups) == expected_texts


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_df(spark, [], PAGE_SCHEMA)).count() == 0


def test_page_texts_job_extracts_full_text_of_sample_articles(spark, sample_dir):
    expected = []
    for page_id, url, markup in spark.read.parquet(
        f"{sample_dir}/pages.parquet"
    ).collect():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert sorted(jobs.page_texts(spark, sample_dir).collect()) == sorted(expected)
