"""Extract the main text of web pages by scoring their element trees.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestors
with decreasing weight. A container's score is discounted by its link density and by a boilerplate
penalty (``suspicion``) based on its names and position. The article is the top-scoring container,
together with any siblings that appear to continue it.

Only elements explicitly marked up as hidden or boilerplate are removed before scoring. A class name
never removes an inline element or the top container, and removes a block only if it scores too low.
"""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from barsieve.llm.batches import sliced_udf
from barsieve.llm.html_names import get_element_hints
from barsieve.llm.html_tree import HEADING_TAGS, Element, Page

# Tags and ARIA roles that explicitly mark boilerplate.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer header label menu nav object select svg template
    video""".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_PARAGRAPH_TAGS = HEADING_TAGS | {
    "p",
    "pre",
    "li",
    "dd",
    "dt",
    "address",
    "figcaption",
    "caption",
}
_PROSE_TAGS = _PARAGRAPH_TAGS | {
    "blockquote",
    "dl",
    "figure",
    "hgroup",
    "ol",
    "table",
    "ul",
}
_ENTRY_TAGS = frozenset({"div", "li"})
_LIST_TAGS = frozenset({"dl", "ol", "ul"})
_COMMAS = ",،、，"

# Fraction of a paragraph's score added to its container, the container's parent, and so on.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Score multiplier for containers with a content hint, and an additional bonus for ``article`` tags.
_CONTENT_HINT_WEIGHT = 1.5
_ARTICLE_SCORE = 10
# Minimum fraction of the top score for a similar sibling, or any other, to be included.
_SIMILAR_SIBLING_SCORE_RATIO = 0.2
_OTHER_SIBLING_SCORE_RATIO = 0.5
# Minimum score to keep a block with a penalty of 0.5: a long sentence, or more for a ``div``.
_PROSE_SCORE = 2
_SUSPECT_DIV_SCORE = 8
_MENU_LINK_DENSITY = 0.6
_BYLINE_CHARS = 50


class _Block(NamedTuple):
    box: Element
    text: str
    link_chars: int


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` by applying `parse_main_text` to each full ``html``, in one pass with no shuffle.

    Null or empty pages, and pages without an article, produce an empty string. Each row is
    processed independently, including duplicates and rows without an id, with no limit on length or
    nesting depth. Other columns pass through, but an existing ``text`` column is overwritten. Empty
    input produces empty output.
    """

    def extract_batch(html: pa.Array) -> pa.Array:
        return pa.array(
            [parse_main_text(page or "") for page in html.to_pylist()], pa.string()
        )

    return pages.withColumn("text", sliced_udf(extract_batch, "string")("html"))


def parse_main_text(html: str) -> str:
    """Return the article's text blocks in document order, one per line, with whitespace collapsed."""
    page = Page(html)
    blocks = _extract_blocks(page, _find_explicit_boilerplate(page))
    article = _PageScorer(page, blocks).article() if blocks else ()
    return "\n".join(block.text for block in blocks if block.box in article)


def _find_explicit_boilerplate(page: Page) -> set[Element]:
    """Return the subtrees that are hidden, or marked by tag or role as menus, footers and so on."""
    main_counts = _count_tag_in_subtrees(page, "main")
    h1_counts = _count_tag_in_subtrees(page, "h1")
    in_article = _select_subtrees(page, lambda element: element.tag == "article")

    def is_boilerplate(element: Element) -> bool:
        tag, attrs = element.tag, element.attributes
        is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
        if is_hidden or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")):
            return True
        if not (tag in _BOILERPLATE_TAGS or attrs.get("role") in _BOILERPLATE_ROLES):
            return False
        is_content = element in in_article or get_element_hints(element).claims
        is_content_header = is_content and (h1_counts[element] or tag == "header")
        in_section = (
            element.parent.tag == "section"
            or get_element_hints(element.parent).is_story
        )
        is_section_header = tag == "header" and in_section
        return not (
            main_counts[element]
            or is_content_header
            or is_section_header
            or element.box.tag == "pre"
        )

    return _select_subtrees(page, is_boilerplate)


def _extract_blocks(page: Page, boilerplate: set[Element]) -> list[_Block]:
    blocks = []
    for block in page.blocks:
        runs = [run for run in block if run.element not in boilerplate]
        if text := " ".join("".join(run.text for run in runs).split()):
            link_chars = sum(
                len(run.text.strip()) for run in runs if run.element.in_link
            )
            blocks.append(_Block(runs[0].element.box, text, min(link_chars, len(text))))
    return blocks


def _score_text(text: str) -> float:
    return (
        min(len(text) / 25, 1)
        + sum(map(text.count, _COMMAS))
        + min(len(text) // 100, 3)
    )


class _PageScorer:
    """Scores a page's elements using metrics aggregated over each element's subtree."""

    def __init__(self, page: Page, blocks: list[_Block]) -> None:
        self.page, self.blocks = page, blocks
        self.chars = _subtree_sums(
            page, ((block.box, len(block.text)) for block in blocks)
        )
        self.linked = _subtree_sums(
            page, ((block.box, block.link_chars) for block in blocks)
        )
        self.earned = _subtree_sums(
            page, ((block.box, _score_text(block.text)) for block in blocks)
        )
        self.titles = _subtree_sums(
            page, ((box, 1) for box, _, _ in blocks if box.tag == "h1")
        )
        self.boxes = [
            e for e in page.elements if e.box is e and e.parent and self.chars[e]
        ]
        self.in_article = _select_subtrees(
            page, lambda element: element.tag == "article"
        )
        self.first_block: dict[Element, int] = {}
        for index, (element, _, _) in enumerate(blocks):
            while element and element not in self.first_block:
                self.first_block[element], element = index, element.parent
        self.vouchers = _subtree_sums(
            page, ((e, 1) for e in self.boxes if get_element_hints(e).vouches)
        )
        self.suspicion = Counter({box: self._suspicion(box) for box in self.boxes})
        self.suspicion |= Counter(self._after_the_story())

    def article(self) -> set[Element]:
        """Return the elements that contain the article text."""
        scores = self._scores()
        top_candidate = max(scores, key=scores.get)
        container = self._whole_article(top_candidate)
        top_score = max(scores[top_candidate], 1)
        siblings = [
            e
            for e in self.page.elements
            if e.parent is container.parent
            and self._link_density(e) < (1 if e.tag == "p" else 0.25)
        ]
        selected = {
            e
            for e in siblings
            if _is_article_continuation(e, container, scores.get(e, 0) / top_score)
        }
        if self._is_headed_story(container):
            selected = {element for element in selected if element.tag != "h1"}
        article = _select_subtrees(
            self.page,
            {container, *selected, *self._title(container, siblings)}.__contains__,
        )

        contains_top = _subtree_sums(self.page, [(top_candidate, 1)])
        article -= _select_subtrees(
            self.page,
            lambda e: e in article and not contains_top[e] and self._is_weak(e),
        )
        return article - self._menus(article)

    def _menus(self, article: set[Element]) -> set[Element]:
        """Return link-heavy elements, except paragraphs, tables and lists that are part of the prose."""
        n_links = _count_tag_in_subtrees(self.page, "a")
        prose_indices = [
            index
            for index, (box, text, link_chars) in enumerate(self.blocks)
            if box in article
            and box.tag not in HEADING_TAGS
            and 2 * link_chars < len(text)
        ]

        def is_menu(element: Element) -> bool:
            if (
                n_links[element] < 2
                or self._link_density(element) <= _MENU_LINK_DENSITY
            ):
                return False
            start = self.first_block[element]
            if not prose_indices or element.tag not in _LIST_TAGS:
                return (
                    not prose_indices
                    or element.tag != "li"
                    and self.blocks[start].box.tag in _ENTRY_TAGS
                )
            prev_block = self.blocks[start - 1]
            has_intro = prev_block.box.tag in HEADING_TAGS or prev_block.text.endswith(
                ":"
            )
            return not (
                prose_indices[0] < start and (start < prose_indices[-1] or has_intro)
            )

        return _select_subtrees(
            self.page, lambda element: element in article and is_menu(element)
        )

    def _link_density(self, element: Element) -> float:
        return self.linked[element] / max(self.chars[element], 1)

    def _suspicion(self, box: Element) -> float:
        """Return a block's boilerplate penalty, from 0 to 1, based on its tag, classes and id."""
        hints = get_element_hints(box)
        has_title = self.titles[box]
        # Per the HTML standard, a nested article is related content, such as a user comment.
        is_comment = box.tag == "article" and box.parent in self.in_article
        penalty = 1 if is_comment or box.tag == "form" else hints.doubt
        if not penalty or has_title and (box in self.in_article or hints.claims):
            return 0
        start = self.first_block[box]
        if box.parent.tag == "article" and start == self.first_block[box.parent]:
            if self.blocks[start].box.tag in HEADING_TAGS or box.tag == "header":
                return 0
        # A form around the whole page, or a "widget" that contains the post, is only a wrapper.
        has_most_text = 2 * self.chars[box] > self.chars[self.page.elements[0]]
        has_content = (self.vouchers[box] or hints.claims) and not (
            is_comment or hints.replies
        )
        return 0 if has_most_text and (has_title or has_content) else penalty

    def _after_the_story(self) -> Iterable[Element]:
        """Yield the non-content elements that follow the page's only complete article.

        If the article has no strong content hint, only elements structured like comment threads
        are yielded.
        """
        if not (article := self._story()):
            return
        ancestors = _subtree_sums(self.page, [(article.parent, 1)])
        start = self.first_block[article]
        threads = None if get_element_hints(article).vouches else self._threads()
        for box in self.boxes:
            if (
                ancestors[box.parent]
                and self.first_block[box] > start
                and not self.titles[box]
            ):
                is_continuation = (
                    box.tag in _PROSE_TAGS
                    or get_element_hints(box).claims
                    and box.tag != "article"
                )
                is_article_candidate = self.vouchers[box] and not self.titles[article]
                if not (is_continuation or is_article_candidate) and (
                    threads is None or threads[box]
                ):
                    yield box

    def _story(self) -> Element | None:
        """Return the unique innermost block with a title and prose, or else the only article or post."""
        paragraphs = (
            block for block in self.blocks if block.box.tag not in HEADING_TAGS
        )
        prose_scores = _subtree_sums(
            self.page, ((box, _score_text(text)) for box, text, _ in paragraphs)
        )
        candidates = [
            box
            for box in self.boxes
            if prose_scores[box] >= 1 and not self.suspicion[box]
        ]
        candidates = [box for box in candidates if box.parent not in self.in_article]
        titled = [box for box in candidates if self.titles[box]]
        if innermost := set(titled) - {box.parent.box for box in titled}:
            return innermost.pop() if len(innermost) == 1 else None
        articles = [
            box
            for box in candidates
            if box.tag == "article" or self._is_headed_story(box)
        ]
        return articles[0] if len(articles) == 1 else None

    def _threads(self) -> Counter:
        """Count the comment threads in each subtree.

        A thread is three or more similar siblings that each start with a short line, such as an
        author name, followed by more text.
        """
        post_counts = Counter()
        for box in self.boxes:
            first_block = self.blocks[self.first_block[box]]
            is_byline = (
                len(first_block.text) < _BYLINE_CHARS
                and first_block.box.tag not in HEADING_TAGS
            )
            if (
                is_byline
                and self.chars[box] > len(first_block.text)
                and box.tag in _ENTRY_TAGS
            ):
                post_counts[box.parent, box.attributes.get("class")] += 1
        return _subtree_sums(
            self.page, ((parent, 1) for (parent, _), n in post_counts.items() if n > 2)
        )

    def _is_headed_story(self, box: Element) -> bool:
        return (
            get_element_hints(box).is_story
            and self.blocks[self.first_block[box]].box.tag in HEADING_TAGS
        )

    def _scores(self) -> dict[Element, float]:
        """Score the candidate containers. A ``div`` with only one text block counts as a paragraph."""
        raw_scores = Counter()
        for box, text, _ in self.blocks:
            text_score = _score_text(text)
            is_text_only_div = box.tag == "div" and self.chars[box] == len(text)
            if (
                box.tag in _PARAGRAPH_TAGS
                or is_text_only_div
                and not get_element_hints(box).claims
            ):
                text_score = text_score * (1 - self.suspicion[box])
                box = box.parent.box
            for weight in _ANCESTOR_WEIGHTS:
                raw_scores[box] += text_score * weight
                if box.parent is None:
                    break
                text_score = text_score * (1 - self.suspicion[box])
                box = box.parent.box

        cumulative_penalty, scores = Counter(), {}
        for box in self.boxes:
            cumulative_penalty[box] = (
                cumulative_penalty[box.parent.box] + self.suspicion[box]
            )
        for box, score in raw_scores.items():
            if get_element_hints(box).claims:
                score *= _CONTENT_HINT_WEIGHT
            if box.tag == "article":
                # If the title is elsewhere this may be a teaser, so the bonus at most doubles its score.
                has_title_elsewhere = (
                    self.titles[self.page.elements[0]] and not self.titles[box]
                )
                score += (
                    min(score, _ARTICLE_SCORE)
                    if has_title_elsewhere
                    else _ARTICLE_SCORE
                )
            scores[box] = _dampen_score(
                score * (1 - self._link_density(box)), cumulative_penalty[box]
            )
        return scores

    def _is_weak(self, element: Element) -> bool:
        """Return whether an element of the article scores too low to offset its boilerplate penalty."""
        penalty = self.suspicion[element]
        threshold = _SUSPECT_DIV_SCORE if element.tag == "div" else _PROSE_SCORE
        score = self.earned[element] * (1 - self._link_density(element))
        return score * (1 - penalty) < penalty * threshold

    def _whole_article(self, element: Element) -> Element:
        """Expand a section or list to its outermost enclosing article, or climb through its wrappers."""
        if element in self.in_article:
            while element.parent in self.in_article:
                element = element.parent
            return element
        while element.parent and (
            element.tag in _PROSE_TAGS
            or self.chars[element.parent] == self.chars[element]
        ):
            element = element.parent
        return element

    def _title(self, container: Element, siblings: list[Element]) -> list[Element]:
        """Return the nearest preceding sibling with a title, unless that is likely the site name."""
        if self.titles[container] or container not in siblings:
            return []
        if (
            self._is_headed_story(container)
            and not get_element_hints(container.parent).vouches
        ):
            return []
        return [e for e in siblings[: siblings.index(container)] if self.titles[e]][-1:]


def _dampen_score(score: float, penalty: float) -> float:
    """Apply the boilerplate penalty. At 1, a hundred paragraphs score about as much as an unpenalized one."""
    dampened = math.log2(1 + score) / 3 * 0.25 ** max(penalty - 1, 0)
    return dampened if penalty >= 1 else score + penalty * (dampened - score)


def _is_article_continuation(
    sibling: Element, container: Element, relative_score: float
) -> bool:
    """Return whether a sibling of the top container belongs to the same article."""
    if container.tag in ("article", "main") or sibling.tag == "article":
        return (
            sibling.tag == container.tag
            and relative_score >= _SIMILAR_SIBLING_SCORE_RATIO
        )
    css_class = container.attributes.get("class")
    same_tag_and_class = (sibling.tag, sibling.attributes.get("class")) == (
        container.tag,
        css_class,
    )
    if (
        sibling.tag in _PROSE_TAGS
        or same_tag_and_class
        and (css_class or container.tag == "section")
    ):
        return True
    is_similar = same_tag_and_class or get_element_hints(sibling).claims
    return relative_score >= (
        _SIMILAR_SIBLING_SCORE_RATIO if is_similar else _OTHER_SIBLING_SCORE_RATIO
    )


def _count_tag_in_subtrees(page: Page, tag: str) -> Counter:
    return _subtree_sums(
        page, ((element, 1) for element in page.elements if element.tag == tag)
    )


def _subtree_sums(page: Page, element_values) -> Counter:
    """Sum the values of ``(element, value)`` pairs over each element's subtree, including itself."""
    sums = Counter()
    for element, value in element_values:
        sums[element] += value
    for element in reversed(page.elements):
        if element in sums and element.parent:
            sums[element.parent] += sums[element]
    return sums


def _select_subtrees(page: Page, predicate: Callable[[Element], bool]) -> set[Element]:
    """Return the elements that match ``predicate``, along with all their descendants."""
    selected = set()
    for element in page.elements:
        if element.parent in selected or predicate(element):
            selected.add(element)
    return selected
