"""Infer an element's role in the page from its tag, classes and id."""

import re
from typing import NamedTuple

from barsieve.llm.html_tree import HEADING_TAGS, Element

# Keywords in a class or id that indicate boilerplate, user comments or main content.
_BOILERPLATE_PATTERN = re.compile(
    r"""ads?|advert\w*|banner|breadcrumbs?|consent|cookies?|foot|footer|gdpr|header|masthead
    |menu|modal|nav|navbar|navigation|newsletter|notices?|pager|pagination|popup|promo|related
    |share|sharing|side|sidebar|signup|social|sponsor\w*|subscribe|toolbar|topbar|widget""",
    re.VERBOSE,
)
_COMMENT_WORDS = frozenset(
    "comment comments commentlist replies reply responses".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTENT_WORDS = _ARTICLE_WORDS | {"body", "content", "main", "text"}
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class ElementHints(NamedTuple):
    """Content and boilerplate signals derived from an element's tag, classes and id.

    ``claims`` is a weak content hint, for which any content keyword in a class or id is enough.
    ``vouches`` is a strong one, for which a whole name must consist of content keywords.
    ``doubt``, from 0 to 1, is the highest ratio of boilerplate keywords among the names.
    """

    claims: bool
    vouches: bool
    is_story: bool
    replies: bool
    doubt: float


def get_element_hints(element: Element) -> ElementHints:
    """Return an element's cached hints. A heading's id only repeats its text, so it is ignored."""
    if element.reading is None:
        attrs = element.attributes
        element_id = "" if element.tag in HEADING_TAGS else attrs.get("id", "")
        tag = "main" if attrs.get("role") == "main" else element.tag
        element.reading = _compute_hints(tag, attrs.get("class", ""), element_id)
    return element.reading


def _compute_hints(tag: str, classes: str, element_id: str) -> ElementHints:
    word_sets = [
        set(map(str.lower, _WORD_PATTERN.findall(name)))
        for name in (*classes.split(), element_id)
    ]
    has_strong_hint = tag in ("article", "main") or any(
        words and words <= _CONTENT_WORDS for words in word_sets
    )
    ratios = [_boilerplate_ratio(words - _CONTENT_WORDS) for words in word_sets]
    # Alongside a class like "post", a class like "has-comments" is only a modifier. Similarly, a
    # section id like "side-effects" usually describes the topic rather than the layout.
    if has_strong_hint:
        ratios = [ratio == 1 for ratio in ratios]
    elif tag != "div" and ratios[-1] < 1 and _COMMENT_WORDS.isdisjoint(word_sets[-1]):
        ratios[-1] = 0
    is_comment = any(
        ratio and words & _COMMENT_WORDS
        for words, ratio in zip(word_sets, ratios, strict=True)
    )
    return ElementHints(
        claims=has_strong_hint or any(words & _CONTENT_WORDS for words in word_sets),
        vouches=has_strong_hint,
        is_story=tag == "article"
        or any(words and words <= _ARTICLE_WORDS for words in word_sets),
        replies=is_comment,
        doubt=1 if is_comment else max(ratios),
    )


def _boilerplate_ratio(words: set[str]) -> float:
    n_matches = sum(
        word in _COMMENT_WORDS or bool(_BOILERPLATE_PATTERN.fullmatch(word))
        for word in words
    )
    return n_matches / max(len(words), 1)
