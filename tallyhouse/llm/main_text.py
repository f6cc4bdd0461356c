"""Main content extraction from web pages by scoring the DOM tree.

Elements marked as boilerplate are removed. Each remaining paragraph is scored by length and comma
count, and its score propagates to its ancestors with decreasing weight. Container scores are then
discounted by link density. The top-scoring container is kept, along with siblings that score high
enough relative to it or contain prose.
"""

import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tallyhouse.llm.page_tree import HEADING_TAGS, TextBlock, Element, parse_page
from tallyhouse.llm.workers import prepare_workers

# Tags and roles of elements that are never part of an article's text.
_INVISIBLE_TAGS = set(
    """head title script style noscript template svg canvas iframe object audio video button select
    textarea""".split()
)
_BOILERPLATE_TAGS = set("nav menu aside header footer form dialog".split())
_BOILERPLATE_ROLES = set(
    """navigation menu menubar banner contentinfo complementary search dialog alertdialog
    alert""".split()
)
# Keywords matched against class and id attributes. Boilerplate words always indicate boilerplate;
# layout words do so only when no content word is present.
_BOILERPLATE_WORDS = set(
    """ad ads advert adverts advertisement sponsor sponsored promo comment comments reply replies
    discussion cookie cookies consent notice newsletter subscribe signup related recommended share
    social breadcrumb breadcrumbs pagination popup modal footer""".split()
)
_LAYOUT_WORDS = set(
    "nav navbar navigation menu sidebar widget header masthead banner".split()
)
_CONTENT_WORDS = set("article content main post entry story body".split())
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Text in these tags is scored as a paragraph of the enclosing container.
_PARAGRAPH_TAGS = HEADING_TAGS | set(
    "p pre blockquote ul ol li dl dt dd figure figcaption".split()
)
_MENU_TAGS = set("ul ol div section table".split())
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_CONTENT_BONUS = 1.5
# Siblings also need a minimum score: next to a short article, even a notice would meet the ratio.
_SIBLING_SHARE, _SIBLING_POINTS = 0.2, 5
_PROSE_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.7


class _Paragraph(NamedTuple):
    box: Element
    text: str
    linked: int


def extract_main_text(
    pages: DataFrame, html_column: str = "html", text_column: str = "text"
) -> DataFrame:
    """Replace the HTML column with its main text, overwriting ``text_column`` if it exists.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single
    space. Null, empty and boilerplate-only pages yield an empty string. Each page is parsed
    independently, with no length or depth limit. Ties between containers go to the first one.
    """
    prepare_workers(pages.sparkSession)

    @arrow_udf("string")
    def extract_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            [html_to_main_text(html or "") for html in batch.to_pylist()], pa.string()
        )

    html = pages[html_column]
    return pages.withColumn(text_column, extract_udf(html.cast("string"))).drop(html)


def html_to_main_text(html: str) -> str:
    elements, blocks = parse_page(html)
    paragraphs = _build_paragraphs(blocks, _find_boilerplate(elements))
    if not paragraphs:
        return ""
    link_density = _compute_link_densities(elements, paragraphs)
    scores = _score_elements(paragraphs, link_density)
    best = _find_enclosing_article(max(scores, key=scores.get), scores)

    selected = {best} | {
        sibling
        for sibling in link_density
        if sibling.parent is best.parent
        and _should_include_sibling(sibling, best, scores, link_density)
    }
    for element in elements:
        is_menu = (
            element.tag in _MENU_TAGS
            and link_density.get(element, 0) > _MENU_LINK_DENSITY
        )
        if element.parent in selected and not is_menu:
            selected.add(element)
    return (
        " ".join(p.text for p in paragraphs if p.box in selected)
        if scores[best] > 0
        else ""
    )


def _extract_name_words(element: Element) -> set[str]:
    names = (
        f"{element.attributes.get('class') or ''} {element.attributes.get('id') or ''}"
    )
    # Ignore modifiers such as "has-sidebar" or "tag-social", which don't indicate an element's role.
    names = re.sub(r"\b(has|with|no|tag|category)-\S+", "", names)
    return {word.lower() for word in _NAME_WORD_PATTERN.findall(names)}


def _has_boilerplate_markers(element: Element) -> bool:
    if element.tag in _BOILERPLATE_TAGS:
        return True
    if not element.attributes or element.tag in ("html", "body"):
        return False
    words = _extract_name_words(element)
    return bool(
        element.attributes.get("role") in _BOILERPLATE_ROLES
        or words & _BOILERPLATE_WORDS
        or (words & _LAYOUT_WORDS and not words & _CONTENT_WORDS)
    )


def _is_invisible(element: Element) -> bool:
    style = element.attributes.get("style")
    hidden = "hidden" in element.attributes or (
        style and _HIDDEN_STYLE_PATTERN.search(style)
    )
    return bool(hidden) or element.tag in _INVISIBLE_TAGS


def _find_boilerplate(elements: list[Element]) -> set[Element]:
    """Return the elements to exclude, ignoring boilerplate markers on main content wrappers."""
    h1_ancestors, wrappers = set(), set()
    for element in reversed(elements):
        if element.tag == "h1" or element in h1_ancestors:
            h1_ancestors.add(element.parent)
        is_content_root = element in h1_ancestors and element.tag in ("article", "form")
        if is_content_root or element.tag == "main" or element in wrappers:
            wrappers.update((element, element.parent))

    excluded = set()
    for element in elements:
        parent = element.parent
        # Keep an article's headline even though the rest of its header is excluded.
        is_headline = element.tag in HEADING_TAGS and parent.tag == "header"
        if is_headline and parent.parent.tag in ("article", "main"):
            parent = parent.parent
        is_boilerplate = element not in wrappers and _has_boilerplate_markers(element)
        if parent in excluded or is_boilerplate or _is_invisible(element):
            excluded.add(element)
    return excluded


def _build_paragraphs(
    blocks: list[TextBlock], excluded: set[Element]
) -> list[_Paragraph]:
    paragraphs = []
    for block in blocks:
        fragments = [
            (element, text) for element, text in block.pieces if element not in excluded
        ]
        if block_text := " ".join("".join(text for _, text in fragments).split()):
            link_length = sum(
                len(" ".join(text.split())) + 1 for e, text in fragments if e.in_link
            )
            paragraphs.append(
                _Paragraph(block.box, block_text, min(link_length, len(block_text)))
            )
    return paragraphs


def _compute_link_densities(
    elements: list[Element], paragraphs: list[_Paragraph]
) -> dict[Element, float]:
    """Return the ratio of link text to total text for each element that contains text."""
    text_lengths, link_lengths = Counter(), Counter()
    for paragraph in paragraphs:
        text_lengths[paragraph.box] += len(paragraph.text)
        link_lengths[paragraph.box] += paragraph.linked
    for element in reversed(elements[1:]):
        if element in text_lengths:
            text_lengths[element.parent] += text_lengths[element]
            link_lengths[element.parent] += link_lengths[element]
    return {
        element: link_lengths[element] / text_lengths[element]
        for element in text_lengths
    }


def _score_elements(
    paragraphs: list[_Paragraph], link_density: dict[Element, float]
) -> dict[Element, float]:
    raw_scores = Counter()
    for container, text, link_length in paragraphs:
        score = 1 + sum(map(text.count, ",，、،")) + len(text) / 100
        score *= 1 - link_length / len(text)
        while container.tag in _PARAGRAPH_TAGS:
            container = container.parent.box
        for weight in _ANCESTOR_WEIGHTS:
            raw_scores[container] += weight * score
            if not container.parent:
                break
            container = container.parent.box
    return {
        element: score
        * (1 - link_density[element])
        * (_CONTENT_BONUS if _is_content(element) else 1)
        for element, score in raw_scores.items()
    }


def _is_content(element: Element) -> bool:
    content_words = element.attributes and _extract_name_words(element) & _CONTENT_WORDS
    return bool(content_words) or element.tag in ("article", "main")


def _find_enclosing_article(best: Element, scores: dict[Element, float]) -> Element:
    """Return the nearest ``<article>`` enclosing ``best`` if it has a score, otherwise ``best``."""
    ancestor = best
    while ancestor and ancestor.tag != "article":
        ancestor = ancestor.parent
    return ancestor if ancestor in scores else best


def _should_include_sibling(
    sibling: Element,
    best: Element,
    scores: dict[Element, float],
    link_density: dict[Element, float],
) -> bool:
    if best.tag in ("article", "main") and sibling.tag != best.tag:
        return False
    if sibling.tag in _PARAGRAPH_TAGS:
        return link_density[sibling] < _PROSE_LINK_DENSITY
    css_class = best.attributes.get("class")
    if css_class and css_class == sibling.attributes.get("class"):
        return link_density[sibling] < _MENU_LINK_DENSITY
    return scores.get(sibling, 0) >= max(_SIBLING_SHARE * scores[best], _SIBLING_POINTS)
