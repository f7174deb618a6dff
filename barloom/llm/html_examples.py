"""Generate the default training data for the block classifier.

Synthetic pages are assembled from hand-labelled templates of common layouts. In a template, ``[+a-b]`` expands to
between a and b words of article text, and ``[-a-b]`` does the same for boilerplate. Pages use semantic elements and
class names for all, some or none of their sections, so the decision tree cannot rely on markup alone.
"""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.frames import create_literal_df
from barloom.llm.html_blocks import extract_text_blocks

PLACEHOLDER_WORDS = {"+": "story", "-": "filler"}
LINK = '<a href="/">'

MENU = "<ul>" + f"<li>{LINK}[-1-3]</a></li>" * 3 + "</ul>"
# Boilerplate templates as (wrapper tag, content). The tag is used only on pages with semantic markup.
BOILERPLATE_PARTS = (
    ("nav", MENU),
    ("header", f"<h1>{LINK}[-1-4]</a></h1><p>[-2-9]</p>{MENU}"),
    ('div class="breadcrumbs"', f"{LINK}[-1-2]</a> {LINK}[-1-3]</a> [-1-2]"),
    ('div class="ad"', "[-1-14]"),
    ('div id="cookie-notice"', f"<p>[-6-14] {LINK}[-1-3]</a></p>"),
    (
        "aside",
        f"<h3>[-1-4]</h3><p>{LINK}[-4-12]</a></p><p>{LINK}[-4-12]</a> [-1-3]</p>",
    ),
    ("form", "<p>[-2-10]</p><label>[-1-3]</label>"),
    ("footer", f"<p>{LINK}[-1-2]</a> {LINK}[-1-3]</a></p><p>[-3-14]</p>"),
)
# Long boilerplate that can be distinguished from article text only by its markup.
LONG_BOILERPLATE_PARTS = (
    (
        'section class="comments"',
        "<h3>[-1-3]</h3><p>[-1-150]</p><p>[-1-400]</p><p>[-1-150]</p>",
    ),
    ("aside", "<p>[-10-300]</p>"),
    ('div class="sponsored"', "[-1-120]"),
    ("footer", "[-1-200]"),
)
# A site name looks like an article title, so these headers are used only with semantic markup.
PAGE_HEADERS = (("header", "<h1>[-1-8]</h1>"), ("header", f"<h1>[-1-8]</h1>{MENU}"))
ARTICLE_PARTS = (
    "<p>[+18-400]</p>",
    "<p>[+18-200]</p><p>[+1-17]</p><p>[+18-200]</p>",
    f"<p>[+12-80] {LINK}[+1-8]</a> [+6-60]</p>",
    "<h2>[+1-10]</h2><p>[+18-200]</p>",
)
# Templates that can be classified only inside an article with semantic markup.
MARKED_ARTICLE_PARTS = (
    "<p>[+1-20]</p>",
    "<ul><li>[+1-12]</li><li>[+1-12]</li><li>[+1-12]</li></ul>",
    f"<p>[+2-8] {LINK}[+1-5]</a></p>",
    f"<p>{LINK}[-1-10]</a></p>",
)


def generate_labelled_pages(
    spark: SparkSession, count: int = 300, seed: int = 0
) -> DataFrame:
    """Generate synthetic pages with ``html`` and ``main_text`` columns. Blank lines separate ``main_text`` blocks."""
    rng = random.Random(seed)
    pages = (_fill_placeholders(_generate_layout(rng), rng) for _ in range(count))
    return create_literal_df(
        spark,
        ((html, _extract_article_text(html)) for html in pages),
        "html string, main_text string",
    )


def _extract_article_text(html: str) -> str:
    return "\n\n".join(
        block.text
        for block in extract_text_blocks(html)
        if PLACEHOLDER_WORDS["+"] in block.text
    )


def _generate_layout(rng: random.Random) -> str:
    article_tag = rng.choice(("article", "main", 'div class="post"', "div", "td"))
    is_article_marked = article_tag not in ("div", "td")
    is_boilerplate_marked = rng.random() < 0.6

    def sample_boilerplate(count: int, marked: bool) -> str:
        parts = (
            BOILERPLATE_PARTS
            + (LONG_BOILERPLATE_PARTS if marked or is_article_marked else ())
            + (PAGE_HEADERS if marked else ())
        )
        return "".join(
            _wrap_in_tag(tag if marked else "div", body)
            for tag, body in rng.sample(parts, count)
        )

    body = rng.choices(
        ARTICLE_PARTS + (MARKED_ARTICLE_PARTS if is_article_marked else ()),
        k=rng.randint(1, 8),
    )
    if rng.random() < 0.4:
        body.insert(
            rng.randint(1, len(body)),
            sample_boilerplate(1, marked=True).replace("h1>", "h4>"),
        )
    titles = ["<h1>[+1-20]</h1>", ""]
    if is_article_marked:
        titles += [
            f"<h1>{LINK}[+1-20]</a></h1>",
            "<header><h1>[+1-20]</h1><p>[-2-8]</p></header>",
        ]
    prefix, suffix = (
        sample_boilerplate(rng.randint(0, 3), is_boilerplate_marked) for _ in range(2)
    )
    if rng.random() < 0.15:
        return prefix + titles[0] + _wrap_in_tag(article_tag, "".join(body)) + suffix
    return (
        prefix + _wrap_in_tag(article_tag, rng.choice(titles) + "".join(body)) + suffix
    )


def _wrap_in_tag(tag: str, body: str) -> str:
    return f"<{tag}>{body}</{tag.split()[0]}>"


def _fill_placeholders(layout: str, rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        min_words = int(match[2])
        max_words = int(match[3])
        return " ".join(
            [PLACEHOLDER_WORDS[match[1]]]
            * round(min_words * (max_words / min_words) ** rng.random())
        )

    return re.sub(r"\[([+-])(\d+)-(\d+)]", expand_placeholder, layout)
