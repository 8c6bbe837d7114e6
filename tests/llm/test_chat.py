"""Tests for chat event replay and template rendering. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from lakecourier.llm import chat, queries
from tests.llm.corpus import edge_case_texts

EVENTS_SCHEMA = """conv_id bigint, turn bigint, message_id int, seq bigint, kind string, role string,
    text string, step string"""
MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string, part string"


def log(spark, events: list[tuple]):
    """Build an out-of-order log containing each `(turn, seq, kind, role, text)` event twice."""
    rows = [(1, turn, 0, *rest, "extra") for turn, *rest in events * 2]
    return spark.createDataFrame(
        random.Random(1).sample(rows, len(rows)), EVENTS_SCHEMA
    )


def test_replay_applies_deltas_edits_regenerations_and_deletes(spark):
    events = [
        *((0, 1, "start", "user", "Helo"), (0, 9, "edit", None, "Hello")),
        *((1, 2, "start", "assistant", None), (1, 3, "delta", None, "Bad")),
        (1, 10, "regenerate", None, None),
        *((1, 11, "delta", None, "la"), (1, 12, "delta", None, "la")),
        *((2, 13, "start", "user", "oops"), (2, 14, "delete", None, None)),
        *(
            (3, 16, "delta", "user", "b"),
            (3, 16, "delta", None, "a"),
            (3, 17, "typing", None, "x"),
        ),
        *((None, None, "start", None, None), (4, 20, None, "user", "lost")),
    ]
    messages_df = (
        chat.replay_events(log(spark, events))
        .orderBy("turn")
        .select("turn", "role", "text")
    )
    assert messages_df.collect() == [
        (None, None, ""),
        (0, "user", "Hello"),
        (1, "assistant", "lala"),
        (3, "user", "ab"),
    ]


def test_random_log_matches_reference_replay(spark):
    rng = random.Random(3)
    kinds = ["delta"] * 5 + [*chat.RESET_EVENTS, "typing"]
    keys = [
        (conv, turn, rng.randrange(2))
        for conv in (None, 1, 2, 3)
        for turn in (0, 1, 1, 255)
    ]
    keys += [
        (1, 256, 0),
        (2, None, 0),
        (None, 900, 0),
        (4, -1, 0),
        (4, 0, 0),
        (5, 300, 0),
    ]
    roles = [None, "user", "assistant"]
    texts = [None, "a", "é ", "</turn>\n", "&lt;"]
    events = [
        (
            *rng.choice(keys),
            seq,
            rng.choice(kinds),
            rng.choice(roles),
            rng.choice(texts),
            "",
        )
        for seq in range(500)
    ]
    role_by_key = {}
    text_by_key = {}
    turns_by_conv = {}
    for key, (kind, role, text) in (
        (e[:3], e[4:7]) for e in events if e[4] != "typing"
    ):
        role_by_key[key] = role or role_by_key.get(key, "")
        previous_text = text_by_key.pop(key, "")
        if kind != "delete":
            text_by_key[key] = (previous_text if kind == "delta" else "") + (text or "")
    for key, text in text_by_key.items():
        turns_by_conv.setdefault(key[0], []).append(
            (key[1] is None, key[1], role_by_key[key], text)
        )

    events_df = spark.createDataFrame(rng.sample(events * 2, 1000), EVENTS_SCHEMA)
    actual = {
        row.conv_id: row[1:5]
        for row in queries.conversation_digests(events_df).collect()
    }
    assert actual.keys() == turns_by_conv.keys()
    for conv_id, turns in turns_by_conv.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        assert actual[conv_id] == (len(turns), digests[0], len(loss_text), digests[1])


def test_replay_and_rendering_share_one_shuffle(spark):
    formatted_df = chat.format_event_log(log(spark, [(0, 1, "start", "user", "a")]))
    assert (
        formatted_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )


def test_renders_chat_template_and_loss_mask(spark):
    turns = [(1, 1, "assistant", "a < b & </turn>", ""), (1, 0, "user", "😀", "")]
    row = chat.render_conversations(
        spark.createDataFrame(turns, MESSAGES_SCHEMA)
    ).first()
    assert row.formatted == (
        '<turn role="user">\n😀</turn>\n<turn role="assistant">\na < b & &lt;/turn></turn>\n'
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "a < b & &lt;/turn>"
    ]


def test_arbitrary_text_and_roles_round_trip(spark):
    rng = random.Random(2)
    fragments = [
        "&",
        "lt;",
        "amp;",
        "quot;",
        "<",
        "/turn>",
        "turn",
        ' role="',
        '">',
        "\n",
        "\\",
        "😀",
    ]
    texts = [
        *edge_case_texts(),
        *("".join(rng.choices(fragments, k=9)) for _ in range(400)),
    ]
    roles = [
        rng.choice(["user", "assistant", None, text and text[:9]]) for text in texts
    ]
    turns = [
        (None, i, role, text, "") for i, (role, text) in enumerate(zip(roles, texts))
    ]
    rendered_df = chat.render_conversations(
        spark.createDataFrame(turns, MESSAGES_SCHEMA), turns_per_part=50
    )
    formatted = F.col("formatted")
    parsed_columns = chat.parse_turns(formatted), chat.extract_loss_text(
        formatted, F.col("loss_spans")
    )
    rows = rendered_df.orderBy("part").select(*parsed_columns).collect()
    assert [len(row[0]) for row in rows] == [50] * 8 + [11]
    expected = [(role or "", text or "") for role, text in zip(roles, texts)]
    assert [turn for row in rows for turn in row[0]] == expected
    assert "".join(row[1] for row in rows) == "".join(
        t for r, t in expected if r == "assistant"
    )


def test_preserves_duplicate_and_null_turns(spark):
    turns = [
        (1, 0, "user", "b", ""),
        (1, 0, "user", "a", ""),
        (1, None, "user", "c", ""),
    ] * 2
    rendered_df = chat.render_conversations(
        spark.createDataFrame(turns, MESSAGES_SCHEMA)
    )
    actual = dict(
        rendered_df.select(
            "part", chat.parse_turns(F.col("formatted"))["text"]
        ).collect()
    )
    assert actual == {0: ["a", "a", "b", "b"], None: ["c", "c"]}


def test_digests_cover_all_parts_of_long_conversation(spark):
    events = [
        (i, i, "start", ["user", "assistant"][i % 2], f"é{i}") for i in range(600)
    ]
    row = queries.conversation_digests(log(spark, events)).first()
    transcript = "".join(f"{role}\n{text}\n" for *_, role, text in events)
    loss_text = "".join(text for *_, text in events[1::2])
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    ]
    assert row[:5] == (1, 600, digests[0], len(loss_text), digests[1])
    assert queries.conversation_digests(log(spark, [])).collect() == []
