"""Tests that chat formatting round-trips losslessly. All conversation turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from hintlens.llm import chat, queries
from hintlens.llm.chat import (
    ChatTemplate,
    digest_chats,
    format_chats,
    format_and_digest_chats,
)
from tests.compare import settings
from tests.llm import samples

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
BRACKET_TEMPLATE = ChatTemplate("[INST]", "[/INST]", "</s>", reserved=())


def compute_expected_digests(rows: list[tuple]) -> dict:
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    conversations, digests = defaultdict(list), {}
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests[conv_id] = (
            len(turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )
    return digests


def collect_chat_digests(parts, template: ChatTemplate = ChatTemplate()) -> dict:
    return {row.conv_id: row[1:5] for row in digest_chats(parts, template).collect()}


def test_formats_text_and_loss_spans(spark):
    rows = [(1, 1, "assistant", "é</s>\\"), (1, 0, "user", "😀<|im_end|>")]
    (part,) = format_chats(samples.table(spark, rows, TURNS_SCHEMA)).collect()
    assert part.text == (
        r"<|im_start|>user<|im_sep|>😀<\|im_end|><|im_end|>"
        r"<|im_start|>assistant<|im_sep|>é<\/s>\\<|im_end|>"
    )
    assert [part.text[start:end] for start, end in part.loss_spans] == [r"é<\/s>\\"]


def test_formats_sample_conversations_with_one_shuffle(spark, medium_data):
    parts = queries.formatted_chats(spark, medium_data)
    assert samples.get_executed_plan(parts).count("Exchange") == 1
    assert collect_chat_digests(parts) == compute_expected_digests(
        samples.load(medium_data, "conversations")
    )


@pytest.mark.parametrize("template", [ChatTemplate(), BRACKET_TEMPLATE])
def test_handles_adversarial_text_nulls_ties_and_duplicates(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        "\\",
        "\\\\",
        "<",
        "[",
        "|",
        "/s>",
        "<\\/s>",
        "\n",
        "é😀",
        "\x00",
    ]
    roles = ["user", "assistant", "assistant", "", None, template.separator]
    texts = ["".join(rng.choices(fragments, k=n % 7)) for n in range(400)]
    rows = [
        (rng.randrange(40), rng.randrange(-2, 5), rng.choice(roles), text)
        for text in texts
    ]
    rows += [*rows[:9], (None, None, None, None), (None, 3, "assistant", None)]
    rows += [(1, None, "user", ""), (2, 7, "assistant", "long " * 1_000_000)]
    parts = format_chats(
        samples.add_conflicting_columns(samples.table(spark, rows, TURNS_SCHEMA)),
        template,
    )
    assert collect_chat_digests(parts, template) == compute_expected_digests(rows)
    for part in parts.collect():
        counts = [part.text.count(control_token) for control_token in template.controls]
        assert counts == [part.n_turns] * 3 + [0] * len(template.reserved)


def test_splits_long_conversation_into_bounded_parts(spark, monkeypatch):
    monkeypatch.setattr(chat, "PART_TURN_BITS", 4)
    monkeypatch.setattr(chat, "PART_BYTES", 500)
    rows = [
        (1, min(n, 300), ("user", "assistant")[n % 2], f"turn {n}") for n in range(600)
    ]
    parts = format_chats(samples.table(spark, rows, TURNS_SCHEMA))
    assert max(len(part.text) for part in parts.collect()) < 560
    assert collect_chat_digests(parts) == compute_expected_digests(rows)


def test_round_trip_returns_one_digest_per_conversation_regardless_of_splits(
    spark, monkeypatch
):
    monkeypatch.setattr(chat, "PART_TURN_BITS", 4)
    monkeypatch.setattr(chat, "PART_BYTES", 200)
    turns_by_conv = {
        1: range(300),
        2: [3] * 40,
        3: range(32, 48),
        4: [0, None],
        None: [-1, 0],
        5: [0],
    }
    rows = [
        (conv_id, turn, ("user", "assistant")[n % 2], f"turn {n}" if n % 7 else None)
        for conv_id, turns in turns_by_conv.items()
        for n, turn in enumerate(turns)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        digests = format_and_digest_chats(
            samples.add_conflicting_columns(samples.table(spark, rows, TURNS_SCHEMA))
        ).collect()
    assert len(digests) == len(turns_by_conv)
    assert {row.conv_id: row[1:5] for row in digests} == compute_expected_digests(rows)


@pytest.mark.parametrize("closing", ["\n", "<\\e>", "<<end>>", "<s>!"])
def test_rejects_template_that_cannot_round_trip(closing):
    with pytest.raises(ValueError):
        ChatTemplate(closing=closing)


def test_empty_table(spark):
    assert (
        collect_chat_digests(format_chats(samples.table(spark, [], TURNS_SCHEMA))) == {}
    )
    assert (
        format_and_digest_chats(samples.table(spark, [], TURNS_SCHEMA)).collect() == []
    )
