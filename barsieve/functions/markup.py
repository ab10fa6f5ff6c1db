"""Spark SQL expression builders that extract elements from flat HTML using regular expressions.

Tag matching ignores case and attributes. An element matches only if it closes before another
element with the same tag opens, so when the same tag is nested only the innermost elements match.
"""

import re

_TAG_PATTERN = "<[^>]*>"
_ENTITY_DECODER = "org.apache.commons.text.StringEscapeUtils"


def _until_tag_pattern(tag_start: str) -> str:
    """Build a regex that matches up to the next ``tag_start`` tag without backtracking."""
    return f"(?:[^<]++|<(?!{tag_start}))*+"


def _element_pattern(tag: str, attributes: str = "[^>]*+") -> str:
    content = _until_tag_pattern(rf"/?{tag}\b")
    return rf"(?i)<{tag}\b{attributes}>({content})</{tag}\s*>"


def elements(html: str, tag: str) -> str:
    """Extract the inner HTML of every ``tag`` element, in document order."""
    return f"regexp_extract_all({html}, r'{_element_pattern(tag)}')"


def extract_divs(html: str, css_class: str) -> str:
    """Extract the inner HTML of every div whose class attribute is exactly ``css_class``."""
    class_pattern = r"\s+".join(re.escape(name) for name in css_class.split())
    attributes = (
        rf"[^>]*?\sclass\s*=\s*[\x22\x27]\s*(?-i:{class_pattern})\s*[\x22\x27][^>]*"
    )
    return f"regexp_extract_all({html}, r'{_element_pattern('div', attributes)}')"


def extract_table_rows(html: str) -> str:
    """Extract the rows of the first tbody, or an empty array if it is missing or unclosed."""
    first_tbody_pattern = (
        r"(?i)\A" + _until_tag_pattern(r"tbody\b") + _element_pattern("tbody")
    )
    return elements(f"regexp_extract({html}, r'{first_tbody_pattern}')", "tr")


def strip_tags(html: str) -> str:
    """Remove all tags from an element's content."""
    return f"regexp_replace({html}, '{_TAG_PATTERN}', '')"


def clean_numeric_cell(html: str) -> str:
    """Remove tags, thousands separators, plus and percent signs, and whitespace from a cell."""
    return rf"regexp_replace({html}, r'{_TAG_PATTERN}|[,+%\s\h]', '')"


def text(html: str) -> str:
    """Strip tags and decode HTML entities using Commons Text, which is bundled with Spark."""
    escaped = f"replace({strip_tags(html)}, '&apos;', '&#39;')"
    decoded = f"try_reflect('{_ENTITY_DECODER}', 'unescapeHtml4', {escaped})"
    return f"coalesce(IF(contains({html}, '&'), {decoded}, NULL), {strip_tags(html)})"
