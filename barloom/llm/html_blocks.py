"""Parse an HTML page into a flat list of text blocks and compute shallow features for each block and its neighbours.

Parsing takes linear time on any input. Unclosed tags, unmatched tags and truncated pages are tolerated.
"""

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "placement",
    "in_furniture",
    "is_title",
)

# Context bit flags that text inherits from its enclosing elements. FURNITURE marks boilerplate.
LINK, HIDDEN, FURNITURE, MAIN, ARTICLE, TITLE = (1 << bit for bit in range(6))

# HTML tags grouped by how the parser handles them.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br button cite code data del dfn em font i img input ins kbd label mark nobr picture "
    "q ruby s samp small source span strike strong sub sup svg time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
TAG_ROLES = {
    **dict.fromkeys(
        ("aside", "dialog", "footer", "form", "header", "menu", "nav"), FURNITURE
    ),
    **dict.fromkeys(NON_TEXT_TAGS, HIDDEN),
    "article": ARTICLE,
    "main": MAIN,
    "h1": TITLE,
}
RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?:[\s/][^>]*)?(?:>|\Z)|\Z", re.I)
    for name in ("iframe", "noscript", "script", "style", "textarea", "title")
}

# Keywords in a class, id or role that identify a page section. Names with a modifier keyword describe state instead.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog footer header login masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies share sidebar signup social sponsor sponsored subscribe "
    "widget".split()
)
ARTICLE_KEYWORDS = frozenset("article entry post story".split())
MAIN_KEYWORDS = frozenset("content main".split())
MODIFIER_KEYWORDS = frozenset("category has no tag with".split())

MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|(?:[!?]|/(?![a-z]))[^>]*+>?"""
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.I | re.S | re.A,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)


class Block(NamedTuple):
    """Text between two block-level tags, with whitespace collapsed and character references decoded."""

    text: str
    words: int
    link_density: float
    context: int


def extract_text_blocks(html: str) -> list[Block]:
    """Return the visible text blocks of a page in document order."""
    blocks = []
    fragments = []
    link_word_count = 0
    block_context = 0
    for text, context in _iter_text_fragments(html):
        if text is not None:
            fragments.append(text)
            link_word_count += len(text.split()) if context & LINK else 0
            block_context = context
        elif fragments:
            if words := "".join(fragments).split():
                blocks.append(
                    Block(
                        " ".join(words),
                        len(words),
                        min(1.0, link_word_count / len(words)),
                        block_context,
                    )
                )
            fragments, link_word_count = [], 0
    return blocks


def compute_block_features(blocks: list[Block]) -> list[tuple[float, ...]]:
    """Return a feature tuple for each block, in ``FEATURES`` order.

    ``placement`` is 1 inside the content region and -1 outside it. The content region is the section marked as the
    article, falling back to the main section. If the page marks neither, ``placement`` is 0.
    """
    content_flags = {
        block.context & flag
        for block in blocks
        if not block.context & FURNITURE
        for flag in (MAIN, ARTICLE)
    }
    content_flag = max(content_flags, default=0)
    empty_block = Block("", 0, 0.0, 0)
    return [
        (
            *(
                value
                for b in (block, prev_block, next_block)
                for value in (b.words, b.link_density)
            ),
            content_flag and (1 if block.context & content_flag else -1),
            bool(block.context & FURNITURE),
            bool(block.context & TITLE),
        )
        for prev_block, block, next_block in zip(
            [empty_block, *blocks], blocks, [*blocks[1:], empty_block]
        )
    ]


class _OpenElementStack:
    """Track the open elements and the context flags that apply inside each one."""

    def __init__(self):
        self._stack, self._counts = [("", 0)], Counter()

    @property
    def context(self) -> int:
        return self._stack[-1][1]

    def open(self, name: str, role: int) -> None:
        if name == "a" or (
            name in IMPLICITLY_CLOSED_TAGS and self._stack[-1][0] == name
        ):
            self.close(name)
        # Reset the boilerplate flag, since some sites wrap the whole page in a form or leave their header unclosed.
        resets_boilerplate = name == "main" or (
            name == "article" and self._counts["form"]
        )
        self._stack.append(
            (name, self.context & ~(FURNITURE if resets_boilerplate else 0) | role)
        )
        self._counts[name] += 1

    def close(self, name: str) -> None:
        while self._counts.get(name):
            closed_name, _ = self._stack.pop()
            self._counts[closed_name] -= 1
            if closed_name == name:
                return


def _iter_text_fragments(html: str) -> Iterator[tuple[str | None, int]]:
    """Yield ``(text, context)`` for each visible text fragment, and ``(None, 0)`` at each block boundary."""
    open_elements, pos = _OpenElementStack(), 0
    while pos < len(html):
        tag_match = MARKUP_PATTERN.search(html, pos)
        start, end = tag_match.span() if tag_match else (len(html), len(html))
        if start > pos and not open_elements.context & HIDDEN:
            yield _decode_entities(html[pos:start]), open_elements.context
        pos = end
        if not tag_match or not tag_match[2]:
            continue
        is_closing = tag_match[1]
        name = tag_match[2].lower()
        attributes = tag_match[3]
        if name in RAW_TEXT_END_PATTERNS:
            pos = (
                pos
                if is_closing or attributes.endswith("/")
                else RAW_TEXT_END_PATTERNS[name].search(html, pos).end()
            )
            continue
        if not open_elements.context & HIDDEN:
            if name == "br":
                yield " ", open_elements.context
            elif name not in INLINE_TAGS:
                yield None, 0
                open_elements.close("p")
        if is_closing or name == "p":
            open_elements.close(name)
        if (
            not is_closing
            and name not in VOID_TAGS
            and not (attributes.endswith("/") and name != "a")
        ):
            open_elements.open(
                name,
                (
                    _get_element_role(name, attributes)
                    if attributes
                    else TAG_ROLES.get(name, 0)
                ),
            )
    yield None, 0


def _decode_entities(text: str) -> str:
    # Truncate numeric references: int() rejects thousands of digits, and eight already exceed the Unicode range.
    return unescape(
        re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text) if "&#" in text else text
    )


def _get_element_role(name: str, attributes: str) -> int:
    attr_values = {
        key.lower(): "".join(value)
        for key, *value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    role = TAG_ROLES.get(name, 0)
    if name in ("html", "body", "main"):
        return role
    if (
        "hidden" in attr_values
        or "display:none" in attr_values.get("style", "").replace(" ", "").lower()
    ):
        return HIDDEN
    inferred_role = _infer_role_from_names(
        " ".join(attr_values.get(key, "") for key in ("class", "id", "role"))
    )
    if name in INLINE_TAGS:
        return role | (
            LINK if "href" in attr_values or inferred_role == FURNITURE else 0
        )
    return role | inferred_role


@lru_cache(maxsize=4096)
def _infer_role_from_names(names: str) -> int:
    word_sets = (
        {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)}
        for name in names.split()
    )
    words = set().union(
        *(word_set for word_set in word_sets if not word_set & MODIFIER_KEYWORDS)
    )
    role_keywords = (
        (FURNITURE, BOILERPLATE_KEYWORDS),
        (ARTICLE, ARTICLE_KEYWORDS),
        (MAIN, MAIN_KEYWORDS),
    )
    return next((role for role, keywords in role_keywords if words & keywords), 0)
