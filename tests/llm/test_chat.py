"""Test that formatted conversations parse back to their turns. All conversations are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from barsieve.llm.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    format_conversations,
    extract_loss_texts,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SHARED_END_TOKEN_TEMPLATE = ChatTemplate(
    "<|bos|>",
    (("user", "<|user|>\n", "<|end|>"), ("assistant", "<|bot|>\n", "<|end|>")),
    ("<|other|>", "<|end|>"),
)


def collect_conversations(turns_df, template=DEFAULT_TEMPLATE):
    text = col("text")
    conversations_df = format_conversations(turns_df, template).withColumns(
        {
            "turns": template.parse(text),
            "loss": extract_loss_texts(text, col("loss_spans"), template),
        }
    )
    return {row.conv_id: row for row in conversations_df.collect()}


def test_escapes_only_text_that_conflicts_with_control_strings(frame):
    rows = [
        (1, 0, "user", r"C:\é [x]"),
        (1, 1, "assistant", "a</s>"),
        (1, 2, "user", r"<\/s></s>"),
    ]
    actual = collect_conversations(frame(TURNS_SCHEMA, rows))[1]
    assert (
        actual.text
        == r"<s>[INST]C:\é [x][/INST][REPLY]a<\/s></s>[INST]<\\/s><\/s>[/INST]"
    )
    assert actual.loss_spans == [(31, 6, 32, 6)]


@pytest.mark.parametrize(
    "template", [DEFAULT_TEMPLATE, SHARED_END_TOKEN_TEMPLATE], ids=["default", "shared"]
)
def test_adversarial_turns_round_trip(frame, template):
    rng = random.Random(0)
    fragments = [part for c in template.controls for part in (c, c[0], c[1:], c[:-1])]
    fragments += [f"{control[0]}\\{control[1:]}" for control in template.controls]
    fragments += ["\\", "\\\\", "\n", " ", "🙂", "$0", "%"]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    conversations = [
        [
            (
                rng.choice(["user", "assistant", "system", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(5)
        ]
        for _ in range(150)
    ]
    rows = [
        (n, i, *turn)
        for n, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    actual = collect_conversations(
        frame(TURNS_SCHEMA, rng.sample(rows, len(rows))), template
    )
    for n, turns in enumerate(conversations):
        assert actual[n].turns == turns
        assert actual[n].loss == [text for role, text in turns if role == "assistant"]
        assert sum(map(actual[n].text.count, template.controls)) == 1 + 2 * len(turns)
        for start, length, byte_start, byte_length in actual[n].loss_spans:
            span_bytes = actual[n].text.encode()[byte_start : byte_start + byte_length]
            assert actual[n].text[start : start + length] == span_bytes.decode()


def test_handles_nulls_ties_duplicates_and_long_texts(frame):
    long_text = "[INST] é " * 50_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    rows += [(None, 0, "assistant", long_text)] * 2
    actual = collect_conversations(
        frame(TURNS_SCHEMA, rows).selectExpr("*", "1 AS piece", "2 AS parts")
    )
    assert actual[1].turns == [("user", "a"), ("user", "b"), ("", ""), ("user", "last")]
    assert (actual[1].loss, actual[None].loss) == ([], [long_text, long_text])
    assert collect_conversations(frame(TURNS_SCHEMA, [])) == {}


def test_parse_returns_null_for_malformed_text(frame):
    malformed = [
        "",
        "[INST]a[/INST]",
        "<s>[INST]a",
        "<s>[INST]a</s>",
        "<s>x[INST]a[/INST]",
        None,
    ]
    malformed += [
        "<s>[INST]a[/INST]x",
        "<s>[TURN]no name[/TURN]",
        "<s>[TURN]%\n[/TURN]",
        "<s><s>",
    ]
    texts_df = frame("text string", [(text,) for text in [*malformed, "<s>"]])
    parsed = texts_df.select(DEFAULT_TEMPLATE.parse(col("text"))).collect()
    assert parsed == [(None,)] * len(malformed) + [([],)]


@pytest.mark.parametrize("begin", ["", "<<s>", "[INST", "<\\s>"])
def test_rejects_ambiguous_template(begin):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(begin=begin)


def test_formatting_uses_one_shuffle_and_no_python_udfs(frame, capsys):
    format_conversations(frame(TURNS_SCHEMA, [(1, 0, "user", "hi")])).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
