"""Extract the main text of web pages using tag-path ratios.

The blocks of an article share a few root-to-leaf tag paths with a high text and punctuation density.
Each path's ratios are fused into one score, the scores are smoothed across related paths, and blocks
whose paths reach a threshold are kept as content. See Wu, Li, Hu and Wu, "Web news extraction via
path ratios", CIKM 2013. Pages are processed independently, so no shuffle is needed.
"""

import re
from collections import defaultdict
from collections.abc import Callable
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from edulake.llm.arrays import make_batched_udf
from edulake.llm.html_blocks import HEADING_TAGS, Block, Element, parse_blocks

# Tags, and keywords in class names, ids and roles, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot footer header hidden"
    " masthead menu modal nav navbar navigation newsletter notice pagination popup promo recommended related replies"
    " reply responses share sharing side sidebar signup social sponsor sponsored subscribe teaser topbar widget".split()
)
# Headings that start a boilerplate section.
_BOILERPLATE_HEADING = re.compile(
    r"(\d+ |reader |user )?comments?( \(\d+\))?|leave a (comment|reply)|related (articles|posts|stories)|advertisement",
    re.IGNORECASE,
)
# Classes such as "has-sidebar" and "tag-cookies" describe an element's contents or topic, not its role.
_QUALIFIER = re.compile(r"\b(category|has|no|tag|with|without)[-_]\S+")
_LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？،؟।]")
# Page layout tags. All other tags only structure the text.
_ARTICLES = ("article", "main")
_BOXES = ("div", "td")

_MARKED_WEIGHT = 32.0
_DECAY_PER_CONTAINER = 0.25
_MAX_LINK_SHARE = 0.8


def extract_main_text(pages: DataFrame, *, threshold: float = 0.5) -> DataFrame:
    """Add or replace the ``text`` column with the main text of each full ``html`` page.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in document order, separated by blank lines. A path counts as content if its smoothed score is at
    least ``threshold`` times the page's highest score. Null, empty and boilerplate-only pages produce
    an empty string. Each row is processed independently, including duplicates.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html or "", threshold) for html in html_batch.to_pylist()],
            pa.string(),
        )

    return pages.withColumn("text", make_batched_udf(extract_batch, "string")("html"))


def main_text(html: str, threshold: float = 0.5) -> str:
    elements, blocks = parse_blocks(html)
    blocks = _remove_boilerplate(elements, blocks)
    titles = [
        block.element
        for block in blocks
        if block.element.tag == "h1" and block.link_share < 1
    ]
    paths = _tag_paths(elements, titles)
    scores = _smooth_scores(
        elements,
        paths,
        _fused_ratios(blocks, paths, _element_weights(elements, titles)),
    )
    min_score = threshold * max(scores.values())

    # Iterate in reverse, since a heading may sit just outside the container of the text it introduces.
    content, in_content = [], False
    for block in reversed(blocks):
        is_heading = in_content and block.element.tag in HEADING_TAGS
        in_content = (
            scores[paths[block.element]]
            >= min_score * (_DECAY_PER_CONTAINER if is_heading else 1)
            > 0
        )
        if in_content:
            content.append(block.text)
    return "\n\n".join(reversed(content))


def _is_container(element: Element) -> bool:
    """Return whether the element is a layout container.

    A ``div`` or ``td`` with a single block counts as a paragraph, unless it is a direct child of the body.
    A ``section`` is a container only if it is a direct child of the body with a class, a title and text.
    """
    if element.tag == "section":
        return (
            bool(element.classes)
            and element.parent.tag == "body"
            and element.has_title
            and element.blocks > 2
        )
    return (
        element.tag in _ARTICLES
        or element.tag in _BOXES
        and (element.blocks > 1 or element.parent.tag == "body")
    )


def _tag_paths(elements: list[Element], titles: list[Element]) -> dict[Element, int]:
    """Map each element to a tag-path id.

    A path segment is a tag and its classes. Containers with no classes, or with a title, get a unique path.
    """
    path_ids = {}
    paths = {}
    title_parents = {title.parent for title in titles}
    for position, element in enumerate(elements):
        segment = (
            position
            if _is_container(element)
            and (element in title_parents or not element.classes)
            else element.classes
        )
        paths[element] = path_ids.setdefault(
            (paths.get(element.parent), element.tag, segment), len(path_ids)
        )
    return paths


def _fused_ratios(
    blocks: list[Block], paths: dict[Element, int], weights: dict[Element, float]
) -> dict[int, float]:
    """Score each path by its text length times its punctuation count, excluding links.

    The score is the geometric mean of the per-block and per-parent products, scaled by the element weight.
    """
    blocks_by_path = defaultdict(list)
    for block in blocks:
        blocks_by_path[paths[block.element]].append(block)
    scores = {}
    for path, group in blocks_by_path.items():
        length = sum(len(block.text) * (1 - block.link_share) for block in group)
        n_punctuation = 1 + sum(
            len(_PUNCTUATION.findall(block.text)) * (1 - block.link_share)
            for block in group
        )
        n_parents = len({block.element.parent for block in group})
        ratio_product = (
            length
            / len(group)
            * n_punctuation
            / len(group)
            * length
            / n_parents
            * n_punctuation
            / n_parents
        )
        scores[path] = ratio_product**0.5 * max(
            weights[block.element] for block in group
        )
    return scores


def _smooth_scores(
    elements: list[Element], paths: dict[Element, int], raw_scores: dict[int, float]
) -> dict[int, float]:
    """Propagate scores to related paths, so that headings and lists score like their sibling paragraphs.

    Scores propagate towards the root, decaying at each container boundary. Every path then takes the
    highest score of its prefixes. The body is a common ancestor, so containers do not inherit its score.
    """
    scores = defaultdict(float, raw_scores)
    body, *descendants = elements
    for element in reversed(descendants):
        propagated_score = scores[paths[element]] * (
            _DECAY_PER_CONTAINER if _is_container(element) else 1
        )
        if element.tag == "div" and element.parent.tag == "article":
            propagated_score = scores[paths[element]]
        scores[paths[element.parent]] = max(
            scores[paths[element.parent]], propagated_score
        )
    for element in descendants:
        if element.parent is not body or not _is_container(element):
            scores[paths[element]] = max(
                scores[paths[element]], scores[paths[element.parent]]
            )
    return {path: scores[path] for path in paths.values()}


def _element_weights(
    elements: list[Element], titles: list[Element]
) -> dict[Element, float]:
    """Weight elements using the page's semantic markup.

    If any articles have a title, everything outside them gets zero weight. Otherwise, articles and
    containers with a title are boosted.
    """
    nearest_article = _find_nearest_ancestors(
        elements, lambda element: element.tag in _ARTICLES
    )
    nearest_container = _find_nearest_ancestors(elements, _is_container)
    if titled_articles := {nearest_article[title] for title in titles} - {None}:
        return {
            element: float(ancestor is not None)
            for element, ancestor in _find_nearest_ancestors(
                elements, titled_articles.__contains__
            ).items()
        }
    titled_ancestor = _find_nearest_ancestors(
        elements, {nearest_container[title] for title in titles}.__contains__
    )
    return {
        element: (
            _MARKED_WEIGHT
            if nearest_article[element] or titled_ancestor[element]
            else 1.0
        )
        for element in elements
    }


def _remove_boilerplate(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Filter out blocks marked as boilerplate, and link-heavy blocks other than paragraphs and headings."""
    text_length = defaultdict(float)
    for block in blocks:
        text_length[block.element] += len(block.text) * (1 - block.link_share)
    for element in reversed(elements):
        text_length[element.parent] += text_length[element]

    boilerplate_sections = _find_boilerplate_by_heading(elements, blocks)
    paragraph_parents = {
        element.parent
        for element in elements
        if element.tag == "p" and element.parent.tag != "body"
    }
    nearest_article = _find_nearest_ancestors(
        elements, lambda element: element.tag in _ARTICLES
    )

    def get_boilerplate_markers(element: Element) -> set[str]:
        # A wrapper with a title and much of the text is content, even if it is a form or has the class "sidebar-left".
        is_large = (
            element.tag in _ARTICLES or 4 * text_length[element] > text_length[None]
        )
        if (
            element.has_title
            and is_large
            and element.tag not in _BOILERPLATE_TAGS - {"form"}
        ):
            return set()
        outer_article = nearest_article.get(element.parent)
        if (
            element in boilerplate_sections
            or element.tag == "article"
            and outer_article
            and outer_article.tag == "article"
        ):
            return {"comment"}
        words = {
            word.lower()
            for word in _LABEL_WORD.findall(_QUALIFIER.sub("", element.labels))
        }
        return words & _BOILERPLATE_WORDS | {element.tag} & _BOILERPLATE_TAGS

    markers = {element: get_boilerplate_markers(element) for element in elements}
    nearest_boilerplate = _find_nearest_ancestors(
        elements, lambda element: bool(markers[element] - {"header"})
    )
    nearest_header = _find_nearest_ancestors(
        elements, lambda element: "header" in markers[element]
    )

    def is_content_heading(element: Element) -> bool:
        is_only_title = (
            element.tag == "h1"
            and nearest_header[element].parent in paragraph_parents
            and not has_title_outside_header
        )
        return (
            is_only_title
            or element.tag in HEADING_TAGS
            and bool(nearest_article[element])
        )

    has_title_outside_header = any(
        element.tag == "h1" and not nearest_header[element] for element in elements
    )
    return [
        block
        for block in blocks
        if not nearest_boilerplate[block.element]
        and (not nearest_header[block.element] or is_content_heading(block.element))
        and (
            block.link_share <= _MAX_LINK_SHARE
            or block.element.tag == "p"
            or block.element.tag in HEADING_TAGS
        )
    ]


def _find_boilerplate_by_heading(
    elements: list[Element], blocks: list[Block]
) -> set[Element]:
    """Return the divs and sections that have no title and start with a heading such as "12 comments"."""
    headings = {
        block.element
        for block in blocks
        if block.element.tag in HEADING_TAGS
        and _BOILERPLATE_HEADING.fullmatch(block.text)
    }
    return {
        element
        for element, next_element in pairwise(elements)
        if next_element in headings
        and next_element.parent is element
        and element.tag in ("div", "section")
        and not element.has_title
    }


def _find_nearest_ancestors(
    elements: list[Element], predicate: Callable[[Element], bool]
) -> dict[Element, Element | None]:
    """Map each element to its nearest ancestor (including itself) that satisfies ``predicate``, or to None."""
    ancestors = {}
    for element in elements:
        ancestors[element] = (
            element if predicate(element) else ancestors.get(element.parent)
        )
    return ancestors
