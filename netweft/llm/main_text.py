"""Extract the main text of a web page by scoring its DOM tree.

Paragraphs are scored by length and comma count, and their scores propagate to their ancestors.
Each container's score is discounted by its link density. The top-scoring container is kept, along
with any siblings that appear to belong to the same article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, length

from netweft.llm.html_tree import HEADING_TAGS, Element, Page
from netweft.llm.runtime import ship_library

# Tags, ARIA roles and class/id keywords that identify boilerplate.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas datalist dialog footer menu nav object select svg template "
    "video".split()
)
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_COMMENT_AND_RELATED_KEYWORDS = set(
    "comment comments discussion disqus recommended related replies reply respond responses".split()
)
_BOILERPLATE_KEYWORDS = _COMMENT_AND_RELATED_KEYWORDS | set(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs "
    "consent cookie cookies copyright disclaimer foot footer gdpr login masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo share sharing side sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_KEYWORDS = set("article body content entry main post story text".split())
_ARTICLE_TAGS = {"article", "main"}
_PARAGRAPH_TAGS = HEADING_TAGS | {
    "p",
    "pre",
    "li",
    "dd",
    "dt",
    "blockquote",
    "figcaption",
}
_GROUPING_TAGS = set("blockquote dl figure header hgroup ol table ul".split())

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS_PATTERN = re.compile(r"\b(?:has|no|with|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# Matches comment section headings in English, German, French and Spanish.
_COMMENT_HEADING_PATTERN = re.compile(
    r"(\d+ |reader )?(comments?|replies|responses|kommentare|commentaires|comentarios)( \(\d+\))?",
    re.I,
)

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 3, 1 / 6, 1 / 9)
_SIBLING_SCORE_RATIO = 0.2
_LINK_DENSITY_THRESHOLD = 0.5


class _Paragraph(NamedTuple):
    holder: Element
    text: str
    link_chars: int


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the `html` column with `text` (the extracted article) and `n_chars` (its length).

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single
    space in document order. Null or empty pages and pages without an article produce an empty
    string. Existing `text` and `n_chars` columns are overwritten; other columns are preserved. Each
    row is parsed independently and in full, with no shuffle, even if its HTML is very long,
    malformed or deeply nested.
    """
    ship_library(pages.sparkSession)

    @arrow_udf("string")
    def extract_article_udf(html_batch: pa.Array) -> pa.Array:
        decoded = (
            (html.as_py() or b"").decode(errors="replace") for html in html_batch
        )
        return pa.array([extract_article(html) for html in decoded], pa.string())

    with_text = pages.withColumn(
        "text", extract_article_udf(col("html").cast("binary"))
    )
    return with_text.drop("html").withColumn("n_chars", length("text").cast("long"))


def extract_article(html: str) -> str:
    """Extract the article text from a single HTML page."""
    tree = _ScoredTree(Page(html.removeprefix("\N{BYTE ORDER MARK}")))
    content_elements = tree.kept_elements()
    return " ".join(
        paragraph.text
        for paragraph in tree.paragraphs
        if paragraph.holder in content_elements
    )


class _ScoredTree:
    def __init__(self, page: Page) -> None:
        self.elements = page.elements
        self.paragraphs = list(_iter_paragraphs(page, _find_boilerplate(page)))
        self.chars = dict.fromkeys(page.elements, 0)
        self.link_chars, self.points = self.chars.copy(), self.chars.copy()
        for block_element, text, link_chars in self.paragraphs:
            self.chars[block_element] += len(text)
            self.link_chars[block_element] += link_chars
            comma_count = text.count(",") + text.count("，") + text.count("、")
            paragraph_score = (
                min(len(text) / 25, 1) + comma_count + min(len(text) / 100, 3)
            )
            for weight, container in zip(
                _ANCESTOR_WEIGHTS, _iter_containers(block_element)
            ):
                self.points[container] += weight * paragraph_score
        for element in reversed(page.elements[1:]):
            self.chars[element.parent] += self.chars[element]
            self.link_chars[element.parent] += self.link_chars[element]

    def link_density(self, element: Element) -> float:
        return self.link_chars[element] / max(self.chars[element], 1)

    def score(self, element: Element) -> float:
        content_score = self.points[element]
        if content_score and _is_article(element):
            content_score = 1.5 * content_score + 10
        elif content_score and _extract_name_tokens(element) & _ARTICLE_KEYWORDS:
            content_score = 1.25 * content_score + 5
        return content_score * (1 - self.link_density(element))

    def kept_elements(self) -> set[Element]:
        """Return the top container, related siblings and their descendants, minus link lists."""
        top_candidate = max(self.elements, key=self.score)
        if self.score(top_candidate) <= 0:
            return set()
        sibling_threshold = _SIBLING_SCORE_RATIO * self.score(top_candidate)
        top_candidate = next(
            (
                ancestor
                for ancestor in _iter_self_and_ancestors(top_candidate)
                if ancestor.tag == "article"
            ),
            top_candidate,
        )
        has_article_tag = top_candidate.tag == "article"
        while (
            top_candidate.parent
            and self.chars[top_candidate.parent] == self.chars[top_candidate]
        ):
            top_candidate = top_candidate.parent
        max_subtree_score = {element: self.score(element) for element in self.elements}
        for element in reversed(self.elements[1:]):
            max_subtree_score[element.parent] = max(
                max_subtree_score[element.parent], max_subtree_score[element]
            )

        def is_article_continuation(sibling: Element) -> bool:
            if self.link_density(sibling) >= _LINK_DENSITY_THRESHOLD:
                return False
            has_same_markup = sibling.tag == top_candidate.tag and _extract_name_tokens(
                sibling
            ) == _extract_name_tokens(top_candidate)
            if has_article_tag or top_candidate.tag == "main":
                return (
                    has_same_markup and max_subtree_score[sibling] >= sibling_threshold
                )
            if sibling.tag in _PARAGRAPH_TAGS | _GROUPING_TAGS:
                return True
            if has_same_markup and (
                _extract_name_tokens(top_candidate) or top_candidate.tag == "section"
            ):
                return True
            return max_subtree_score[sibling] >= max(sibling_threshold, 5)

        content_elements = {top_candidate}
        for element in self.elements[1:]:
            if element.parent is top_candidate.parent and is_article_continuation(
                element
            ):
                content_elements.add(element)
            elif element.parent in content_elements and not self._is_link_list(element):
                content_elements.add(element)
        return content_elements

    def _is_link_list(self, element: Element) -> bool:
        is_list_container = element.tag in ("div", "ol", "section", "table", "ul")
        return (
            is_list_container and self.link_density(element) > _LINK_DENSITY_THRESHOLD
        )


def _find_boilerplate(page: Page) -> set[Element]:
    """Return the elements whose markup identifies them as boilerplate, and their descendants."""
    main_containers = _find_elements_containing(
        page, "main"
    ) | _find_elements_containing(page, "h1") & _find_elements_containing(page, "p")
    article_containers = _find_elements_containing(page, "article")
    boilerplate = _find_comment_sections(page) - main_containers
    article_elements = set()
    for element in page.elements[1:]:
        tokens = _extract_name_tokens(element)
        attributes = element.attributes
        if (
            _is_article(element)
            or tokens & _ARTICLE_KEYWORDS
            or element.parent in article_elements
        ):
            article_elements.add(element)
        # Forms and boilerplate classes can wrap the whole layout, so keep any around the article.
        is_likely_boilerplate = element.tag == "form" or tokens & _BOILERPLATE_KEYWORDS
        wraps_content = (
            element in main_containers
            or element in article_containers
            and not tokens & _COMMENT_AND_RELATED_KEYWORDS
        )
        if (
            element.parent in boilerplate
            or element.tag in _BOILERPLATE_TAGS
            or attributes.get("role") in _BOILERPLATE_ROLES
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
            or (
                (element.tag == "header" or "header" in tokens)
                and element not in article_elements
            )
            or (is_likely_boilerplate and not wraps_content)
        ):
            boilerplate.add(element)
    return boilerplate


def _find_elements_containing(page: Page, tag: str) -> set[Element]:
    """Return all elements with the given tag, and their ancestors."""
    matches = set()
    for element in reversed(page.elements[1:]):
        if element.tag == tag or element in matches:
            matches |= {element, element.parent}
    return matches


def _find_comment_sections(page: Page) -> set[Element]:
    """Return the sections that start with a heading like "3 comments"."""
    first_children = {
        child for previous, child in pairwise(page.elements) if child.parent is previous
    }
    return {
        block.holder.parent
        for block in page.blocks
        if block.holder.tag in HEADING_TAGS
        and block.holder in first_children
        and block.holder.parent.tag in ("div", "section")
        and _COMMENT_HEADING_PATTERN.fullmatch(
            "".join(text for text, _ in block.fragments).strip()
        )
    }


def _iter_paragraphs(page: Page, excluded: set[Element]) -> Iterator[_Paragraph]:
    link_elements = set()
    for element in page.elements:
        if (
            element.parent in link_elements
            or element.tag == "a"
            and "href" in element.attributes
        ):
            link_elements.add(element)
    for block in page.blocks:
        fragments = [
            (text, element)
            for text, element in block.fragments
            if element not in excluded
        ]
        if text := " ".join("".join(text for text, _ in fragments).split()):
            link_text = " ".join(
                text for text, element in fragments if element in link_elements
            )
            yield _Paragraph(
                block.holder, text, min(len(" ".join(link_text.split())), len(text))
            )


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _iter_containers(element: Element) -> Iterator[Element]:
    return islice(
        _iter_self_and_ancestors(element), element.tag in _PARAGRAPH_TAGS, None
    )


def _is_article(element: Element) -> bool:
    return (
        element.tag in _ARTICLE_TAGS or element.attributes.get("role") in _ARTICLE_TAGS
    )


def _extract_name_tokens(element: Element) -> set[str]:
    if not element.attributes:
        return set()
    # A heading's id is usually a slug of its text and does not indicate its role.
    name_attributes = ("class",) if element.tag in HEADING_TAGS else ("class", "id")
    names = " ".join(
        element.attributes.get(attribute, "") for attribute in name_attributes
    )
    return {
        token.lower()
        for token in _NAME_TOKEN_PATTERN.findall(_STATE_CLASS_PATTERN.sub("", names))
    }
