import html
import re
import time
from collections import Counter

import pytest

from lodgebook.llm.html_blocks import extract_text_blocks
from lodgebook.llm.html_extraction import (
    extract_main_text,
    labelled_blocks,
    train_block_classifier,
)
from tests.llm.corpus import documents, read_input_rows, random_words

# Synthetic pages with layouts that do not appear in the training data.
ARTICLE = [
    "A headline",
    " ".join(random_words(1, 40)),
    "Short.",
    " ".join(random_words(2, 25)),
    "The end.",
]
BODY = f"<h1>{ARTICLE[0]}</h1>" + "".join(
    f"<p>{paragraph}</p>" for paragraph in ARTICLE[1:]
)
LINKS = "<ul>" + "<li><a href='/x'>Some section</a>" * 4 + "</ul>"
BOILERPLATE_PARAGRAPH = f"<p>{' '.join(random_words(3, 60))}</p>"
LAYOUTS = {
    "semantic": f"<header>Us</header><nav>{LINKS}</nav><main><article>{BODY}</article><aside>{BOILERPLATE_PARAGRAPH}</aside></main>",
    "comments inside": f"<article>{BODY}<div class='readerComments'><h3>Replies</h3>{BOILERPLATE_PARAGRAPH * 5}</div></article>",
    "classes": f"<div class=cookie-bar>{BOILERPLATE_PARAGRAPH}</div><div class='entry-content'>{BODY}</div><div id=sidebar>{BOILERPLATE_PARAGRAPH}",
    "wrapped in a form": f"<form><div class='page has-sidebar'><div id='nav'>{LINKS}</div><div id='main'>{BODY}</div>",
    "unmarked": f"<div>{LINKS}</div><div>Buy now, pay later</div><div>{BODY}</div><div>{LINKS}</div><div>(c) Us</div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>Hosted by <a href='/host'>a provider</a></table>",
}


@pytest.fixture(scope="module")
def classifier():
    return train_block_classifier(labelled_blocks())


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_from_unseen_layouts(classifier, layout):
    assert classifier.main_texts([LAYOUTS[layout]]) == ["\n".join(ARTICLE)]


def test_boilerplate_only_page_yields_empty_text(classifier):
    assert classifier.main_texts(
        [
            f"<header><h1>Our site</h1>{BOILERPLATE_PARAGRAPH}</header><footer>Us</footer>"
        ]
    ) == [""]


def test_extracted_text_matches_article_element_of_input_pages(classifier, data_root):
    pages = [row["html"] for row in read_input_rows(data_root, "pages", "sf0.1")]

    def extract_article(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    assert (
        sum(
            text != extract_article(page)
            for page, text in zip(pages, classifier.main_texts(pages))
        )
        == 0
    )


def test_leave_one_page_out_accuracy_exceeds_90_percent():
    examples, num_correct = labelled_blocks(), 0
    for held_out_page in {row[0] for row in examples}:
        _, labels, fragments = zip(
            *(row for row in examples if row[0] == held_out_page)
        )
        extracted = train_block_classifier(
            row for row in examples if row[0] != held_out_page
        ).main_texts(["".join(fragments)])
        blocks = extract_text_blocks("".join(fragments))
        num_correct += sum(
            (block.text in extracted[0].split("\n")) == label
            for block, label in zip(blocks, labels)
        )
    assert num_correct > 0.9 * len(examples)


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            "<p>a&nbsp;&amp;\n b&#233;&#x21; &amp;lt; &bogus;</p>",
            ["a & bé! &lt; &bogus;"],
        ),
        ("<P>un<b>bro</B>ken<br>line<p>next", ["unbroken line", "next"]),
        (
            '<script>var t="</p><p>";</SCRIPT ><style>p{}</style><!-- <p>no --><title>no</title>yes',
            ["yes"],
        ),
        ('<p title="a > b">1 < 2 and 3 > 2</p></div></span>', ["1 < 2 and 3 > 2"]),
        (
            "<div hidden><p>no</div><svg/><button>no</button><p style='display: none'>no<p>yes<!-- cut off",
            ["yes"],
        ),
        ("<p>&#" + "9" * 5000 + ";", ["�"]),
    ],
    ids=range(6),
)
def test_html_parsing_matches_browser_behaviour(page, expected):
    assert [block.text for block in extract_text_blocks(page)] == expected


@pytest.mark.parametrize(
    "unit",
    ["<div>x", "<b></i>", "<!--", "<a href='", "<script ", "<a b=\"c' ", "<b><p></b>"],
)
def test_pathological_pages_take_linear_time(unit):
    start_time = time.process_time()
    extract_text_blocks(unit * 30_000)
    assert time.process_time() - start_time < 5


def test_handles_edge_case_rows(spark):
    page = LAYOUTS["semantic"]
    long_page = "<article>" + "<p>again and again</p>" * 30_000
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{LINKS}"),
        (None, page),
        (4, page),
        (4, page),
        (5, long_page),
    ]
    expected_texts = [
        "",
        "",
        "",
        *["\n".join(ARTICLE)] * 3,
        "\n".join(["again and again"] * 30_000),
    ]
    result = extract_main_text(
        documents(spark, rows, "text", "n_chars", names=("page_id", "html"))
    )
    expected = [(row[0], text, len(text)) for row, text in zip(rows, expected_texts)]
    assert Counter(map(tuple, result.drop("html").collect())) == Counter(expected)
    assert extract_main_text(documents(spark, [], names=("page_id", "html"))).isEmpty()
