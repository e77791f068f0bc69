"""Main content extraction from HTML using composite text density (Sun, Song and Liao, SIGIR 2011).

Elements that the markup identifies as boilerplate are removed first. Each remaining element gets a
density score: characters per tag, penalized for link text. The container with the largest sum of
child densities is the article root. The minimum density on the path from that container to the
body is the threshold that other parts of the article must reach.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame

from slopeworks.llm.batches import add_text_columns
from slopeworks.llm.html_tree import HEADING_TAGS, HIDDEN_TAGS, Element, Page

# Tags, ARIA roles, and class or id keywords that identify boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement promo sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    """banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header masthead
    menu modal nav navbar navigation newsletter notice pagination popup related replies share
    sidebar social subscribe toolbar widget""".split()
)
# Elements that can contain a whole article, unlike a paragraph, a list or a quotation.
CONTAINER_TAGS = frozenset("article body center div form main section td".split())
# Containers that explicitly mark the main content.
SEMANTIC_CONTENT_TAGS = frozenset(["article", "main"])

# Lower bound, because the formula divides by a term that goes to zero with the page's link density.
MIN_LINK_DENSITY = 0.1
# Fraction of the best density sum that another container needs to be included in the article.
MIN_CONTENT_FRACTION = 0.5
# Score multiplier for containers marked as main content, so that a short article still ranks first.
SEMANTIC_TAG_WEIGHT = 4

_HIDING_STYLE = re.compile(
    r"(?i)(?<!-)(?:display\s*+:\s*+none|visibility\s*+:\s*+hidden)"
)


def with_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add a ``text`` column with each page's main content, replacing any column of that name.

    Blocks appear in document order, separated by a blank line, and whitespace within a block is
    collapsed to one space. Null, empty and boilerplate-only pages produce an empty string.
    There is no limit on page length or nesting depth, and density ties go to the first container.
    Duplicate rows are preserved, and an empty input returns an empty DataFrame.
    """
    return add_text_columns(
        pages,
        html_col,
        lambda markup: [[extract_main_text(page) for page in markup.tolist()]],
        "text string",
    )


def extract_main_text(html: str) -> str:
    page = Page(html)
    all_counts = _compute_subtree_counts(page, [True] * len(page.elements))
    content_mask = _non_boilerplate_mask(page.elements, all_counts)
    link_density = max(
        all_counts[0].link_chars / max(all_counts[0].chars, 1), MIN_LINK_DENSITY
    )
    selected = _select_article_elements(
        page.elements, _compute_subtree_counts(page, content_mask), link_density
    )
    texts = (
        (block, text)
        for idx, block, text in page.texts
        if content_mask[idx] and selected[idx]
    )
    blocks = (
        "".join(text for _, text in parts)
        for _, parts in groupby(texts, lambda t: t[0])
    )
    return "\n\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


@dataclass(slots=True)
class SubtreeCounts:
    """Counts for an element's subtree. ``own_chars`` covers only the element's direct text."""

    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    links: int = 0
    own_chars: int = 0
    titles: int = 0
    headings: int = 0

    def density(self, link_density: float) -> float:
        """Return the composite text density, given the page's fraction of link text."""
        if not self.chars:
            return 0.0
        tags = max(self.tags, 1)
        link_penalty = (
            self.chars / max(self.chars - self.link_chars, 1) * self.link_chars
        )
        base = math.log(link_penalty + link_density * self.chars + math.e)
        text_to_link_ratio = (
            (self.chars + 1)
            / max(self.link_chars, 1)
            * max(tags / max(self.links, 1), 1)
        )
        return self.chars / tags * math.log(text_to_link_ratio, base)


def _compute_subtree_counts(
    page: Page, include_mask: list[bool]
) -> list[SubtreeCounts]:
    counts = [SubtreeCounts() for _ in page.elements]
    for idx, _, text in page.texts:
        counts[idx].own_chars += include_mask[idx] and len(text.strip())
    for idx in reversed(range(len(counts))):
        element, subtree = page.elements[idx], counts[idx]
        subtree.chars += subtree.own_chars
        subtree.titles += element.tag in ("h1", "main")
        subtree.headings += element.tag in HEADING_TAGS
        if element.tag == "a" and "href" in element.attributes:
            subtree.link_chars, subtree.links = subtree.chars, subtree.links + 1
        if idx and include_mask[idx]:
            parent = counts[element.parent]
            parent.chars += subtree.chars
            parent.tags += subtree.tags + 1
            parent.link_chars += subtree.link_chars
            parent.links += subtree.links
            parent.titles += subtree.titles
            parent.headings += subtree.headings
    return counts


def _non_boilerplate_mask(
    elements: list[Element], counts: list[SubtreeCounts]
) -> list[bool]:
    wrappers = _find_article_wrappers(elements, counts)
    content_mask, in_article = [True], [False]
    for idx, element in enumerate(elements[1:], 1):
        in_article.append(
            element.tag in SEMANTIC_CONTENT_TAGS or in_article[element.parent]
        )
        block_tag = elements[element.block].tag
        in_running_text = element.block != idx and (
            block_tag == "pre"
            or (block_tag not in CONTAINER_TAGS and counts[element.block].own_chars > 0)
        )
        keywords = ADVERT_WORDS if in_running_text else BOILERPLATE_WORDS
        content_mask.append(
            content_mask[element.parent]
            and not _is_hidden(element)
            and (
                idx in wrappers
                or not _is_boilerplate(element, keywords, in_article[-1])
            )
        )
    return content_mask


def _find_article_wrappers(
    elements: list[Element], counts: list[SubtreeCounts]
) -> set[int]:
    """Find the containers that wrap the article, even if they are forms or named "has-sidebar".

    A wrapper contains the longest semantically marked article or all of its titles, or contains any
    title and most of the page's text. For a form, containing every heading also counts as a title.
    """
    titled_articles = [
        i
        for i, subtree in enumerate(counts)
        if subtree.titles and elements[i].tag in SEMANTIC_CONTENT_TAGS
    ]
    article_idx = max(titled_articles, key=lambda i: counts[i].chars, default=0)
    n_titles = (
        counts[article_idx].titles - (elements[article_idx].tag == "main")
        if article_idx
        else 0
    )
    outer_wrappers = set(_path_to_body(elements, article_idx))
    inner_wrappers = {article_idx}
    for idx, (element, subtree) in enumerate(zip(elements, counts)):
        if element.parent in inner_wrappers and subtree.titles == n_titles > 0:
            inner_wrappers.add(idx)
        form_has_all_headings = (
            element.tag == "form" and subtree.headings == counts[0].headings > 0
        )
        if (subtree.titles or form_has_all_headings) and 2 * subtree.chars > counts[
            0
        ].chars:
            outer_wrappers.add(idx)
    return {
        idx
        for idx in outer_wrappers | inner_wrappers
        if elements[idx].tag in CONTAINER_TAGS
    }


def _path_to_body(elements: list[Element], idx: int) -> list[int]:
    path = [idx]
    while path[-1]:
        path.append(elements[path[-1]].parent)
    return path


def _is_hidden(element: Element) -> bool:
    style = element.attributes.get("style")
    hidden_by_style = bool(style and _HIDING_STYLE.search(style))
    return (
        element.tag in HIDDEN_TAGS or "hidden" in element.attributes or hidden_by_style
    )


def _is_boilerplate(
    element: Element, keywords: frozenset[str], in_article: bool
) -> bool:
    markers = {element.tag} & BOILERPLATE_TAGS
    if attributes := element.attributes:
        names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
        words = re.findall(
            "[A-Z]?[a-z]+|[A-Z]+", names if element.tag not in HEADING_TAGS else ""
        )
        markers |= keywords.intersection(map(str.lower, words))
        markers |= BOILERPLATE_ROLES.intersection(
            (attributes.get("role") or "").lower().split()
        )
    # Keep a header inside an article, since it contains the title.
    return bool(markers - {"header"} if in_article else markers)


def _select_article_elements(
    elements: list[Element], counts: list[SubtreeCounts], link_density: float
) -> list[bool]:
    """Return a mask of the elements that belong to the article."""
    densities = [subtree.density(link_density) for subtree in counts]
    density_sums = {
        idx: SubtreeCounts(counts[idx].own_chars).density(link_density)
        for idx, element in enumerate(elements)
        if element.tag in CONTAINER_TAGS
    }
    for element, density in zip(elements[1:], densities[1:]):
        if element.parent in density_sums:
            density_sums[element.parent] += density
    in_article = [False]
    for element in elements[1:]:
        in_article.append(
            element.tag in SEMANTIC_CONTENT_TAGS or in_article[element.parent]
        )
    best_idx = max(
        density_sums,
        key=lambda idx: density_sums[idx]
        * (SEMANTIC_TAG_WEIGHT if in_article[idx] else 1),
    )
    path = _path_to_body(elements, best_idx)
    threshold = min(densities[idx] for idx in path)
    article_root = next(
        (idx for idx in path if elements[idx].tag == "article"), best_idx
    )

    is_dense, selected = [True], [article_root == 0]
    for idx, element in enumerate(elements[1:], 1):
        is_dense.append(is_dense[element.parent] and densities[idx] >= threshold)
        subtree, is_sibling = (
            counts[idx],
            article_root and element.parent == elements[article_root].parent,
        )
        has_high_score = (
            is_dense[idx]
            and density_sums.get(idx, 0)
            >= MIN_CONTENT_FRACTION * density_sums[best_idx]
            and idx not in path
        )
        is_title = is_sibling and element.tag in HEADING_TAGS and idx < article_root
        is_similar_sibling = is_sibling and _are_similar_elements(
            element, elements[article_root]
        )
        extends_article = elements[article_root].tag != "article" and (
            has_high_score or is_title or is_similar_sibling
        )
        is_menu = (
            not is_dense[idx]
            and subtree.links > 2
            and subtree.link_chars > 0.9 * subtree.chars
        )
        selected.append(
            idx == article_root
            or bool(extends_article or selected[element.parent])
            and not is_menu
        )
    return selected


def _are_similar_elements(left: Element, right: Element) -> bool:
    """Check whether two elements are both sections, or have the same tag and non-empty class."""
    class_name = left.attributes.get("class")
    same_class = bool(class_name) and class_name == right.attributes.get("class")
    return left.tag == right.tag and (left.tag == "section" or same_class)
