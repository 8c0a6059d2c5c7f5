"""Tests for chat formatting. All turns are synthetic, and many imitate template markers."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from duebook.llm.chat import (
    LOOKALIKES_ESCAPED,
    MARKERS_ESCAPED,
    VERBATIM,
    ChatTemplate,
    format_conversations,
)
from duebook.llm.queries import compute_chat_digests
from tests.llm.corpus import by_id, uses_python_udf, table, with_clashing_columns

SCHEMA = "conv_id long, turn long, role string, text string"
DEFAULT_TEMPLATE = ChatTemplate()
CUSTOM_TEMPLATE = ChatTemplate(
    {"user": ("<|u|>", "<|/u|>"), "assistant": ("{a}", "$end")}, ("(r", "^^", "r)")
)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected_digests(turns):
    loss_text = "".join(text for role, text in turns if role == "assistant")
    return (
        len(turns),
        sha256("".join(f"{role}\n{text}\n" for role, text in turns)),
        len(loss_text),
        sha256(loss_text),
    )


def generate_adversarial_conversations(template):
    rng = random.Random(3)
    lookalikes = [
        marker[0] + "\\" * count + marker[1:]
        for marker in template.markers
        for count in (1, 2)
    ]
    partial_markers = [
        part for marker in template.markers for part in (marker[:2], marker[1:])
    ]
    fragments = [*template.markers, *lookalikes, *partial_markers, *"\\ \n\r<[é😀"]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 4)))

    def random_turn():
        return (
            rng.choice(["system", "user", "assistant", "assistant", random_text()]),
            random_text(),
        )

    return {
        conv_id: [random_turn() for _ in range(rng.randint(1, 4))]
        for conv_id in range(600)
    }


def conversations_to_rows(conversations):
    return [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]


def test_uses_minimum_escape_level_per_conversation(spark):
    conversations = {
        0: [
            ("system", "Be brief."),
            ("user", "a\\b <b> [1]"),
            ("assistant", "é😀"),
            ("tool", ""),
        ],
        1: [("user", "</s>[INST] ok [/INST]"), ("assistant", "[INST]")],
        2: [("assistant", "<\\s> <s>")],
    }
    actual = by_id(
        format_conversations(table(spark, conversations_to_rows(conversations), SCHEMA))
    )
    assert [
        (actual[conv_id].text, actual[conv_id].escape_level) for conv_id in range(3)
    ] == [
        (
            "<<SYS>> Be brief. <</SYS>>[INST] a\\b <b> [1] [/INST]<s> é😀 </s>[ROLE] tool [SAYS]  [/ROLE]",
            VERBATIM,
        ),
        (
            "[INST] <\\/s>[\\INST] ok [\\/INST] [/INST]<s> [\\INST] </s>",
            MARKERS_ESCAPED,
        ),
        ("<s> <\\\\s> <\\s> </s>", LOOKALIKES_ESCAPED),
    ]
    assert [
        actual[0].text[start : start + length] for start, length in actual[0].loss_spans
    ] == ["é😀"]


@pytest.mark.parametrize("template", [DEFAULT_TEMPLATE, CUSTOM_TEMPLATE])
def test_adversarial_turns_round_trip_without_injecting_markers(spark, template):
    conversations = generate_adversarial_conversations(template)
    formatted = format_conversations(
        table(spark, conversations_to_rows(conversations), SCHEMA), template
    )
    actual = by_id(formatted.withColumn("turns", template.parse(F.col("text"))))
    marker_pattern = re.compile("|".join(map(re.escape, template.markers)))
    for conv_id, turns in conversations.items():
        assert list(map(tuple, actual[conv_id].turns)) == turns
        assert len(marker_pattern.findall(actual[conv_id].text)) == sum(
            3 - (role in template.roles) for role, _ in turns
        )


def test_parsed_output_digests_match_source(spark):
    conversations = generate_adversarial_conversations(DEFAULT_TEMPLATE) | {
        -1: [("assistant", f"<s>{i}") for i in range(1_000)]
    }
    digests = compute_chat_digests(
        table(spark, conversations_to_rows(conversations)[::-1], SCHEMA)
    )
    assert not uses_python_udf(digests)
    assert {conv_id: row[1:5] for conv_id, row in by_id(digests).items()} == {
        conv_id: expected_digests(turns) for conv_id, turns in conversations.items()
    }


def test_parser_returns_null_for_malformed_text(spark):
    texts = [
        "x<s> a </s>",
        "<s> a </s>x",
        "<s> a",
        "<s> a [/INST]",
        "<s> [INST] </s>",
        "<s>a</s>",
        None,
    ]
    parsed = table(spark, enumerate(texts)).select(
        DEFAULT_TEMPLATE.parse(F.col("text"))
    )
    assert [row[0] for row in parsed.collect()] == [None] * len(texts)


def test_splits_long_conversation_into_parts_losslessly(spark):
    df = table(spark, [(1, i, "user", str(i)) for i in range(10)], SCHEMA)
    parts = format_conversations(df, turns_per_part=4).orderBy("part").collect()
    assert (
        len(parts) == 3
        and "".join(part.text for part in parts)
        == format_conversations(df).first().text
    )


def test_digests_parse_parts_before_shuffling_by_conversation(spark):
    digests = compute_chat_digests(
        table(spark, [(1, i, "assistant", str(i)) for i in range(600)], SCHEMA)
    )
    plan = digests._jdf.queryExecution().executedPlan().toString()
    shuffles = list(re.finditer(r"Exchange hashpartitioning\((.*), \d+\)", plan))
    assert [shuffle[1].count("#") for shuffle in shuffles] == [1, 2]
    assert shuffles[0].end() < plan.index("Generate inline") < shuffles[1].start()
    assert digests.first()[1:5] == expected_digests(
        [("assistant", str(i)) for i in range(600)]
    )


def test_handles_edge_case_rows(spark):
    long_text = "< [x \\ </s>" * 50_000
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, -3, None, None),
        (None, 0, "assistant", None),
        (2, 0, "assistant", long_text),
    ]
    actual = by_id(
        compute_chat_digests(with_clashing_columns(table(spark, rows, SCHEMA)))
    )
    assert {conv_id: row[1:5] for conv_id, row in actual.items()} == {
        1: expected_digests(
            [
                ("", ""),
                ("user", "a"),
                ("user", "a"),
                ("user", "b"),
                ("assistant", "last"),
            ]
        ),
        None: expected_digests([("assistant", "")]),
        2: expected_digests([("assistant", long_text)]),
    }
    assert format_conversations(table(spark, [], SCHEMA)).count() == 0


@pytest.mark.parametrize(
    "markers", [("<a>", "<a>"), ("<a>", "<<a>>"), ("<a >", "</a>"), ("<", "</a>")]
)
def test_rejects_ambiguous_or_unescapable_markers(markers):
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate({"user": markers})
