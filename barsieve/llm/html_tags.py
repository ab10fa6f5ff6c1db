"""A lenient, linear-time HTML tokenizer."""

import re
from collections.abc import Iterator
from html import unescape

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z)) | <(?:[!?]|/(?![a-z]))[^>]*>?
      | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_TERMINATED_ENTITY_PATTERN = re.compile(r"&#?\w+;")
_LONG_NUMERIC_ENTITY_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Elements whose content is neither parsed as markup nor rendered as page text.
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.I) for tag in _RAW_TEXT_TAGS
}


def tokenize_html(html: str) -> Iterator[tuple[str | None, bool, str]]:
    """Yield ``(tag, is_closing, attribute_text)`` for tags and ``(None, False, text)`` for text.

    Comments, declarations, scripts, styles and titles are skipped.
    """
    position = 0
    while match := _MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            yield None, False, html[position : match.start()]
        position = match.end()
        closing_slash, tag, attribute_text = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag not in _RAW_TEXT_END_PATTERNS:
            yield tag, bool(closing_slash), attribute_text
        elif not closing_slash and not attribute_text.endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
    if position < len(html):
        yield None, False, html[position:]


def decode(text: str) -> str:
    """Decode character references. Out-of-range code points become U+FFFD."""
    return (
        unescape(_LONG_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text))
        if "&" in text
        else text
    )


def attributes(text: str) -> dict[str, str]:
    """Parse a tag's attributes, keyed by lowercase name. For duplicates, the first value is kept."""
    return {
        name.lower(): _TERMINATED_ENTITY_PATTERN.sub(
            lambda match: decode(match[0]), "".join(values)
        )
        for name, *values in reversed(_ATTRIBUTE_PATTERN.findall(text))
    }
