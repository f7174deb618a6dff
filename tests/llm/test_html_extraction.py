import re
import time
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm import queries
from barloom.llm.html_blocks import compute_block_features, extract_text_blocks
from barloom.llm.html_examples import generate_labelled_pages
from barloom.llm.html_extraction import extract_main_text, main_text, train_block_tree
from tests.compare import assert_same_rows
from tests.llm import corpora

FIRST, SECOND, CHATTER = (corpora.prose(seed, 40) for seed in range(3))
MENU_HTML = (
    '<a href="/">Home</a> <a href="/news">News</a> <a href="/about">About us</a>'
)

# Synthetic pages with layouts that the decision tree was not trained on.
LAYOUTS = {
    "semantic": f"""<body class="has-sidebar"><header><h1>The Site</h1>{MENU_HTML}</header><div class="cookieBar">{CHATTER}
        </div><main><article><h1>A title</h1><p>{FIRST}<div class="ad-slot">{CHATTER}</div><p>{SECOND}
        <footer>Filed under things</footer></article><section id="comments"><article><p>{CHATTER}</article></section>
        </main><aside>{CHATTER}</aside><form><label>Your mail</label><button>Send</button></form>""",
    "classes": f"""<div id="menu">{MENU_HTML}</div><div class="post tag-ads"><h1>A title</h1><div>{FIRST}</div>
        <div style="display: none">{CHATTER}</div><div>{SECOND}</div></div><div class="box">{CHATTER}</div>""",
    "table": f"""<table><tr><td>{MENU_HTML}<tr><td><h1>A title</h1><p>{FIRST}<p>{SECOND}<tr><td>{MENU_HTML}
        <tr><td>All rights reserved</table>""",
    "inside a form": f"<form><nav>{MENU_HTML}</nav><article><h1>A title</h1><p>{FIRST}</p><p>{SECOND}</p></article></form>",
}


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(generate_labelled_pages(spark))


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, html in corpora.read_parquet_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        parts = re.split("<[^>]*>", re.search("<article>(.*)</article>", html, re.S)[1])
        text = "\n\n".join(
            " ".join(unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.extract_pages(spark, sample_dir), expected)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_generalizes_to_unseen_layouts(tree, layout):
    assert main_text(LAYOUTS[layout], tree) == f"A title\n\n{FIRST}\n\n{SECOND}"


def test_held_out_accuracy_with_and_without_markup_hints(spark, tree):
    pages = generate_labelled_pages(spark, count=600, seed=1).collect()
    pages_without_hints = [
        page
        for page in pages
        if not any(
            any(row[6:8])
            for row in compute_block_features(extract_text_blocks(page.html))
        )
    ]
    assert len(pages_without_hints) > 30
    for subset, min_accuracy in ((pages, 0.99), (pages_without_hints, 0.97)):
        extracted_words = " ".join(
            main_text(page.html, tree) for page in subset
        ).split()
        assert extracted_words.count("story") > min_accuracy * max(
            len(extracted_words), sum(page.main_text.count("story") for page in subset)
        )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a<b>b</b>\n c<br>d&nbsp;&amp;lt; &#x1F642; &copy</p>",
            ["ab c d &lt; 🙂 ©"],
        ),
        ('<script>x = "</p><p>y"</SCRIPT ><style>p{}</style>a<!-- <p>b -->c', ["ac"]),
        ('<p title="a > b">1 < 2<p>cut <a href="off', ["1 < 2", "cut"]),
        (
            "</div></p>a<svg><title/><text>b</text></svg><template><p>c</template><p hidden>d<p>e",
            ["a", "e"],
        ),
        (f"&#{'9' * 5000};&#{'0' * 5000}65;", ["�A"]),
    ],
    ids=["inline", "raw text", "cut off", "hidden", "long references"],
)
def test_extracts_blocks_from_edge_case_markup(html, blocks):
    assert [block.text for block in extract_text_blocks(html)] == blocks


def test_features_describe_a_block_and_its_neighbours():
    blocks = extract_text_blocks(
        '<nav><a href="/">a b</a></nav><article><h1>c</h1>d e f <a href="/">g</a></article>'
    )
    assert compute_block_features(blocks) == [
        (2, 1.0, 0, 0.0, 1, 0.0, -1, True, False),
        (1, 0.0, 2, 1.0, 4, 0.25, 1, False, True),
        (4, 0.25, 1, 0.0, 0, 0.0, 1, False, False),
    ]


@pytest.mark.parametrize(
    "piece",
    [
        "<div>",
        "<b></i>",
        "<a ",
        "<a x='",
        "<!--",
        "<",
        "&",
        "<a = ",
        "<script></script ",
    ],
)
def test_parses_pathological_html_in_linear_time(piece):
    start = time.process_time()
    extract_text_blocks(piece * 100_000)
    assert time.process_time() - start < 5


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from([*"<>/=\"' &#;!-", "p", "a", "script", "nav", "href"])
        | st.text(max_size=3)
    )
)
def test_block_whitespace_is_normalized_for_any_input(fragments):
    assert all(
        block.text.split(" ") == block.text.split()
        for block in extract_text_blocks("".join(fragments))
    )


def test_handles_edge_case_pages(spark, tree):
    article = f"<article>{f'<p>{FIRST}' * 10_000}"
    rows = [
        (1, None),
        (2, ""),
        (None, f"<nav>{MENU_HTML}</nav>"),
        (3, article),
        (3, article),
    ]
    pages = corpora.with_conflicting_columns(
        corpora.create_documents_df(spark, rows, "page_id bigint, html string")
    )
    extracted = extract_main_text(pages.withColumn("text", pages.page_id), tree)
    article_text = "\n\n".join([FIRST] * 10_000)
    assert_same_rows(
        extracted.select("page_id", "text"),
        [(1, ""), (2, ""), (None, ""), (3, article_text), (3, article_text)],
    )
    corpora.assert_conflicting_columns_preserved(extracted)
    assert extract_main_text(pages.limit(0), tree).collect() == []


def test_training_rejects_input_without_text(spark):
    with pytest.raises(ValueError, match="no text"):
        train_block_tree(
            corpora.create_documents_df(
                spark, [(None, None)], "html string, main_text string"
            )
        )
