"""Format conversations as losslessly parseable training texts, using built-in Spark functions.

    conversation = begin turn*
    turn         = opening body closing      (the delimiter pair identifies the role)
    body         = any text without a control string

Each turn is rendered, parsed back and compared with its source. On a mismatch, it is rendered again
with stronger escaping. Escaping inserts a backslash after the first character of a control string,
so escaped text contains nothing that a tokenizer would treat as a special token.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    get,
    isnull,
    lit,
    octet_length,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_url_decode,
    url_encode,
    when,
    xxhash64,
)

from barsieve.llm.frames import bind_once, null_to_empty

# Escaping levels: first the control strings, then also those that already look escaped.
_ESCAPE_STEPS = ("", r"\\*+")


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of a chat format.

    A role without its own marks uses ``other``, with its percent-encoded name as the first line.
    """

    begin: str = "<s>"
    roles: tuple[tuple[str, str, str], ...] = (
        ("system", "[SYS]", "[/SYS]"),
        ("user", "[INST]", "[/INST]"),
        ("assistant", "[REPLY]", "</s>"),
    )
    other: tuple[str, str] = ("[TURN]", "[/TURN]")

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            is_prefix = (
                sum(candidate.startswith(control) for candidate in self.controls) > 1
            )
            if (
                len(control) < 2
                or "\\" in control
                or first_chars & set(control[1:])
                or is_prefix
            ):
                raise ValueError(
                    f"control string {control!r} cannot be told apart or escaped"
                )
        if len({self.other, *(role[1:] for role in self.roles)}) <= len(self.roles):
            raise ValueError("each role needs its own pair of marks")

    @property
    def controls(self) -> list[str]:
        """Every control string, once."""
        delimiters = (delimiter for role in self.roles for delimiter in role[1:])
        return sorted({self.begin, *self.other, *delimiters})

    def render(self, role: Column, text: Column) -> Column:
        """Render one turn with the minimum escaping needed to parse back to ``role`` and ``text``."""
        expected = array(struct(role.alias("role"), text.alias("text")))
        opening, closing = self.marks(role)

        def keep_if_round_trips(turn: Column) -> Column:
            return when(self.parse(concat(lit(self.begin), turn)) == expected, turn)

        escaped = [
            regexp_replace(text, self._starter(pattern), r"$0\\")
            for pattern in _ESCAPE_STEPS
        ]
        candidates = [
            bind_once(concat(opening, body, closing), keep_if_round_trips)
            for body in (text, *escaped)
        ]
        return coalesce(
            *candidates, raise_error("a turn does not parse back under any escaping")
        )

    def marks(self, role: Column) -> tuple[Column, Column]:
        """Return the opening and closing delimiters for a turn with the given ``role``."""
        opening = concat(lit(self.other[0]), url_encode(role), lit("\n"))
        closing = lit(self.other[1])
        for name, role_opening, role_closing in self.roles:
            opening = when(role == name, role_opening).otherwise(opening)
            closing = when(role == name, role_closing).otherwise(closing)
        return opening, closing

    def unescape(self, body: Column) -> Column:
        """Recover the original text from a turn's escaped body."""
        unescaped = regexp_replace(body, "(" + self._starter(r"\\++") + r")\\", "$1")
        return when(body.contains("\\"), unescaped).otherwise(body)

    def parse(self, rendered: Column) -> Column:
        """Return each turn's ``role`` and ``text``, or null if ``rendered`` violates the grammar."""
        control_pattern = "|".join(map(re.escape, self.controls))
        tokens = struct(
            regexp_extract_all(rendered, lit(control_pattern), 0).alias("marks"),
            split(rendered, control_pattern).alias("gaps"),
        )
        return bind_once(
            tokens, lambda bound: self._conversation(bound["marks"], bound["gaps"])
        )

    def _conversation(self, delimiters: Column, segments: Column) -> Column:
        """Parse the turns. Segment i precedes delimiter i, and the last follows the last delimiter."""

        def parse_turn(opening: Column, i: Column) -> Column:
            closing = get(delimiters, 2 * i + 2)
            body = get(segments, 2 * i + 2)
            return when(
                get(segments, 2 * i + 3) == "", self._turn(opening, closing, body)
            )

        has_valid_start = (
            (get(delimiters, 0) == self.begin)
            & (get(segments, 0) == "")
            & (get(segments, 1) == "")
        )
        turns = transform(F.filter(delimiters, lambda _, i: i % 2 == 1), parse_turn)
        return bind_once(
            turns,
            lambda parsed: when(has_valid_start & ~exists(parsed, isnull), parsed),
        )

    def _turn(self, opening: Column, closing: Column, body: Column) -> Column:
        def build_turn(role: Column, text: Column) -> Column:
            return struct(role.alias("role"), self.unescape(text).alias("text"))

        header = substring_index(body, "\n", 1)
        role = try_url_decode(header)
        content = substr(body, F.length(header) + 2)
        is_other = (opening == self.other[0]) & (closing == self.other[1])
        turn = when(
            is_other & body.contains("\n") & role.isNotNull(), build_turn(role, content)
        )
        for name, role_opening, role_closing in self.roles:
            turn = turn.when(
                (opening == role_opening) & (closing == role_closing),
                build_turn(lit(name), body),
            )
        return turn

    def _starter(self, escape_pattern: str) -> str:
        """Matches the first character of a control string whose rest follows after ``gap``."""
        return "|".join(
            f"{re.escape(c[0])}(?={escape_pattern}{re.escape(c[1:])})"
            for c in self.controls
        )


DEFAULT_TEMPLATE = ChatTemplate()


def format_turns(
    turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Add each turn's rendered ``piece`` without grouping. A null role or text becomes empty.

    A conversation's text is the template's ``begin`` followed by its pieces, so this output also
    works for conversations too long to fit in one row.
    """
    filled = turns.withColumns({name: null_to_empty(name) for name in ("role", "text")})
    return filled.withColumn("piece", template.render(col("role"), col("text")))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    trained_role: str = "assistant",
) -> DataFrame:
    """Return one row per ``conv_id`` with its ``text`` and the ``loss_spans`` of ``trained_role``.

    Each span has a zero-based ``start`` and a ``length``, in both code points and UTF-8 bytes. The
    final text is parsed and validated against the source turns' hashes; a mismatch fails the job.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and text. Duplicate rows are
    all rendered. A null role or text is treated as empty, and rows with a null id form a single
    conversation. Texts are never truncated, so each conversation must fit in one row; otherwise use
    `format_turns`. Other columns are ignored, and empty input yields empty output. Turns are
    rendered map-side and then shuffled once.
    """
    role, text = col("role"), col("text")
    rendered = format_turns(turns.select("conv_id", "turn", role, text), template)
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), role, text
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    opening, closing = template.marks(role)

    span_fields = []
    for prefix, length_fn in (("", F.length), ("byte_", octet_length)):
        piece_offset = F.sum(length_fn("piece")).over(cumulative_window) - length_fn(
            "piece"
        )
        start = length_fn(lit(template.begin)) + piece_offset + length_fn(opening)
        length = length_fn("piece") - length_fn(opening) - length_fn(closing)
        span_fields += [
            start.cast("int").alias(f"{prefix}start"),
            length.alias(f"{prefix}length"),
        ]
    source_hash = xxhash64(role, text).alias("source")
    is_trained = (role == trained_role).alias("is_trained")
    part = struct(struct(*span_fields).alias("span"), "piece", source_hash, is_trained)
    with_spans = rendered.select("conv_id", part.alias("part"))
    grouped = with_spans.groupBy("conv_id").agg(
        sort_array(collect_list("part")).alias("parts")
    )

    def validate_round_trip(full_text: Column) -> Column:
        error = raise_error("a conversation does not parse back to its turns")
        parsed_hashes = transform(
            template.parse(full_text), lambda turn: xxhash64(turn)
        )
        return when(parsed_hashes == col("parts.source"), full_text).otherwise(error)

    full_text = concat(lit(template.begin), array_join("parts.piece", ""))
    trained_parts = F.filter("parts", lambda part: part["is_trained"])
    return grouped.select(
        "conv_id",
        bind_once(full_text, validate_round_trip).alias("text"),
        trained_parts["span"].alias("loss_spans"),
    )


def extract_loss_texts(
    text: Column, spans: Column, template: ChatTemplate = DEFAULT_TEMPLATE
) -> Column:
    """Extract the unescaped text of each of the loss ``spans`` in a formatted conversation."""

    def extract_spans(text_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            body = substr(text_bytes, span["byte_start"] + 1, span["byte_length"]).cast(
                "string"
            )
            return bind_once(body, template.unescape)

        return transform(spans, extract_span)

    return bind_once(text.cast("binary"), extract_spans)
