"""Synthetic test texts and pure-Python reference versions of the text operations."""

import random
import re

SYLLABLES = "th er on an re he in ed nd ha at en es of or nt ea ti é ß".split()

# Synthetic texts covering unusual whitespace, casing, combining marks, scripts and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two\tWORDS \n",
    "no\N{NO-BREAK SPACE}break\N{LINE SEPARATOR}here\x1c\x85 \x00",
    "Cafe\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}İSTANBUL ΟΔΟΣ ẞ ÉCOLE école",
    "it's we'LL 'd!'s 1234 ½ 漢字かな 🙂🙂 a</w>",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>",
    "same line\n\nsame line\n \n \nsame line\r\n# <b> & | $5 * 9%",
]


def words(seed, count):
    """Generate ``count`` random pseudo-words from the given seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed, count):
    return " ".join(words(seed, count))


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_split(text):
    return split((text or "").encode().lower().decode())


def make_edge_case_rows():
    """Build (doc_id, text) rows from `EDGE_CASE_TEXTS`.

    Also includes very long texts, a duplicate row, a duplicate ID and a null ID.
    """
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, generate_text(50, 60_000)),
        (51, "x" * 30_000),
    ]
    return [
        *rows,
        (52, generate_text(52, 80)),
        (52, generate_text(52, 80)),
        (52, "other"),
        (None, generate_text(53, 70)),
    ]


def to_sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)
