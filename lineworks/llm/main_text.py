"""Main text extraction from web pages by scoring DOM elements.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestors with decreasing
weight. An element's score is then discounted by its link density. The highest-scoring container is selected,
along with any siblings that appear to continue the article.
"""

from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.llm.corpus import read_table
from lineworks.llm.page_tree import HEADING_TAGS, Element, Paragraph, parse_page
from lineworks.llm.tasks import make_text_udf

# Tags and labels (words in class, id and role attributes) that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_LABELS = frozenset(
    "adsbygoogle advert advertisement advertising adverts alertdialog breadcrumb breadcrumbs comment commentlist "
    "comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus gdpr "
    "newsletter notice pager pagination popup promo recommended related replies reply respond sponsor sponsored "
    "subscribe".split()
)
# Weaker boilerplate signals: sites also put these on whole-page wrappers, as in `<div class="with-sidebar">`.
LAYOUT_TAGS = frozenset("form header".split())
LAYOUT_LABELS = frozenset(
    "ad ads alert aside banner foot footer header masthead menu modal nav navbar navigation overlay rail search share "
    "sharing side sidebar signup social toolbar topbar widget".split()
)
# Labels that indicate article content.
CONTENT_LABELS = frozenset("article body content entry main post story text".split())

ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
CONTENT_BONUS = 25
TITLE_FACTOR = 2
# To qualify by score, a sibling must reach both this minimum and this fraction of the best container's score.
MIN_SIBLING_SCORE = 10
SIBLING_SCORE_RATIO = 0.2
SHORT_PARAGRAPH_CHARS = 25

_INLINE_BOILERPLATE_LABELS = frozenset(
    "ad ads adsbygoogle advert advertisement promo share sponsor sponsored".split()
)
_PROSE_TAGS = HEADING_TAGS | frozenset("blockquote dl figure ol p pre table ul".split())
_PROSE_PART_TAGS = _PROSE_TAGS | frozenset(
    "caption dd dt figcaption li tbody tfoot thead tr".split()
)
_LINK_LIST_TAGS = frozenset("div dl ol section table ul".split())


def main_text(html: Column | str) -> Column:
    """Extract the article text from an HTML column.

    Markup, menus, headers, footers, sidebars, notices, adverts, forms and comments are removed. Character references
    are decoded, whitespace within a block is collapsed, and blocks are joined in document order with a single space.
    The result is an empty string for null or empty HTML and for pages without an article. Each page is parsed
    independently and in full, with no limit on length or nesting depth.
    """
    extract = make_text_udf(
        lambda pages: pa.array(map(extract_main_text, pages.to_pylist()), pa.string()),
        "string",
    )
    return extract(F.make_valid_utf8(F.coalesce(html, F.lit(""))))


def extract_main_text(html: str) -> str:
    """Extract the article text from a single page. See `main_text`."""
    elements, paragraphs = parse_page(html, _INLINE_BOILERPLATE_LABELS)
    paragraphs = _remove_boilerplate(elements, paragraphs)
    chars = _subtree_sums(
        elements, ((paragraph.element, len(paragraph.text)) for paragraph in paragraphs)
    )
    link_chars = _subtree_sums(
        elements,
        ((paragraph.element, paragraph.link_chars) for paragraph in paragraphs),
    )
    link_density = {
        element: link_chars[element] / max(chars[element], 1) for element in elements
    }
    title_parents = {
        paragraph.element.parent
        for paragraph in paragraphs
        if paragraph.element.tag == "h1"
    }
    scores = {
        element: (
            score * (TITLE_FACTOR if element in title_parents else 1)
            + _content_bonus(element)
        )
        * (1 - link_density[element])
        for element, score in _score_elements(paragraphs, ANCESTOR_WEIGHTS).items()
    }
    if not any(scores.values()):
        return ""
    selected = _select_article_elements(
        max(scores, key=scores.get),
        _score_elements(paragraphs, [1]),
        chars,
        link_density,
    )
    for element in elements:
        if element.parent in selected and not (
            element.tag in _LINK_LIST_TAGS and link_density[element] > 0.5
        ):
            selected.add(element)
    return " ".join(
        paragraph.text for paragraph in paragraphs if paragraph.element in selected
    )


def _subtree_sums(elements: list[Element], element_values) -> Counter:
    sums = Counter()
    for element, value in element_values:
        sums[element] += value
    for element in reversed(elements[1:]):
        sums[element.parent] += sums[element]
    return sums


def _remove_boilerplate(
    elements: list[Element], paragraphs: list[Paragraph]
) -> list[Paragraph]:
    prose_chars = _subtree_sums(
        elements, ((p.element, len(p.text) - p.link_chars) for p in paragraphs)
    )
    landmark_counts = _subtree_sums(
        elements, ((el, el.tag in ("article", "main", "h1")) for el in elements)
    )
    main_counts = _subtree_sums(elements, ((el, el.tag == "main") for el in elements))
    title_counts = _subtree_sums(elements, ((el, el.tag == "h1") for el in elements))

    def is_boilerplate(element: Element) -> bool:
        if main_counts[element] or (element.tag == "article" and title_counts[element]):
            return False
        if element.tag in BOILERPLATE_TAGS or element.labels & BOILERPLATE_LABELS:
            return True
        if element.tag in LAYOUT_TAGS or (
            element.labels & LAYOUT_LABELS and element.tag not in HEADING_TAGS
        ):
            ratio = prose_chars[element] / max(prose_chars[elements[0]], 1)
            return not (
                ratio > 0.5
                if landmark_counts[element]
                else ratio > 0.9 and prose_chars[element] > 500
            )
        return False

    dropped, in_article, in_article_header = set(), set(), set()
    for element in elements[1:]:
        if element.parent in dropped or is_boilerplate(element):
            dropped.add(element)
        elif _content_bonus(element) or element.parent in in_article:
            in_article.add(element)
        is_header = element.parent in in_article and "header" in {
            element.tag,
            *element.labels,
        }
        if (
            is_header or element.parent in in_article_header
        ) and not element.labels & BOILERPLATE_LABELS:
            in_article_header.add(element)
    # Keep the headings in an article's own header, but not its byline or date.
    dropped -= {element for element in in_article_header if element.tag in HEADING_TAGS}
    return [paragraph for paragraph in paragraphs if paragraph.element not in dropped]


def _score_elements(
    paragraphs: list[Paragraph], ancestor_weights: Sequence[float]
) -> Counter:
    """Add each paragraph's score to its container and ancestors, scaled by `ancestor_weights` (container first)."""
    scores = Counter()
    for paragraph in paragraphs:
        length = len(paragraph.text)
        element = paragraph.element
        length_weight = (
            1 if element.tag == "h1" else min(length / SHORT_PARAGRAPH_CHARS, 1)
        )
        paragraph_score = length_weight * (
            1 + paragraph.text.count(",") + min(length / 100, 3)
        )
        container = (
            element
            if element.children or not element.parent or _content_bonus(element)
            else element.parent
        )
        for ancestor_weight in ancestor_weights:
            scores[container] += paragraph_score * ancestor_weight
            if not (container := container.parent):
                break
    return scores


def _content_bonus(element: Element) -> float:
    is_content = element.tag in ("article", "main") or (
        element.labels & CONTENT_LABELS and element.tag not in _PROSE_TAGS
    )
    return CONTENT_BONUS if is_content else 0


def _select_article_elements(
    best: Element, direct_scores: Counter, chars: Counter, link_density: dict
) -> set[Element]:
    """Select the best container and its similar siblings.

    If they cover all of their parent's text, repeat from the parent, which may be one of several article sections.
    """
    article = best
    while article and article.tag != "article":
        article = article.parent
    best = article or best
    while best.parent:
        selected = {
            best,
            *_find_similar_siblings(best, direct_scores, chars, link_density),
        }
        covers_parent = (
            sum(chars[element] for element in selected) == chars[best.parent]
        )
        if best.tag in ("article", "main") or not (
            covers_parent or best.tag in _PROSE_PART_TAGS
        ):
            return selected
        best = best.parent
    return {best}


def _find_similar_siblings(
    best: Element, direct_scores: Counter, chars: Counter, link_density: dict
) -> list[Element]:
    """Find siblings that continue the best container: standalone prose elements or containers of the same type.

    When the markup is ambiguous, a container must qualify on the score of its direct paragraphs. This excludes
    comment threads, where each comment is nested in its own wrapper.
    """
    min_score = max(MIN_SIBLING_SCORE, SIBLING_SCORE_RATIO * direct_scores[best])

    def is_continuation(sibling: Element) -> bool:
        same_markup = (sibling.tag, sibling.classes) == (best.tag, best.classes)
        if best.tag in ("article", "main"):
            return same_markup and direct_scores[sibling] >= min_score
        if sibling.tag in _PROSE_TAGS:
            return sibling.tag in HEADING_TAGS or chars[sibling] > 80
        is_strong_match = same_markup and bool(best.classes or best.tag == "section")
        return is_strong_match or (
            direct_scores[sibling] >= min_score
            and (same_markup or _content_bonus(sibling) > 0)
        )

    return [
        sibling
        for sibling in best.parent.children
        if link_density[sibling] < 0.25 and is_continuation(sibling)
    ]


def query_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in characters."""
    texts_df = read_table(spark, data_dir, "pages").select(
        "page_id", "url", main_text("html").alias("text")
    )
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))
