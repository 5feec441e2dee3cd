import hashlib
import json
import random

from pyspark.sql import functions as F

from lapwright.llm.chat import (
    ChatTemplate,
    audit_chats,
    group_conversation_parts,
    format_chats,
)
from lapwright.llm.chat_layouts import TurnSpec, normalize_turns, extract_field_paths
from tests.llm.support import table

# All conversation turns in this module are synthetic test data.
EXCHANGE = [("user", "Hi"), ("assistant", "Hello")]
MIXED_CONTENT_TURNS = [
    ("system", '[{"text": "x"}]'),
    ("user", [{"text": "H"}, "i", {"image": 1}]),
    EXCHANGE[1],
    ("x", None),
]
HISTORY = [["Hi", "Hello"], {"role": "tool", "content": "42"}]
RECORD_CASES = [
    (
        {"messages": [{"role": role, "content": text} for role, text in EXCHANGE]},
        "messages",
        EXCHANGE,
    ),
    ({"messages": [{"content": None, "role": None}]}, "messages", [("", "")]),
    (
        {"messages": [{"role": "user", "content": [{"text": "H"}, {"text": "i"}]}]},
        "message_parts",
        EXCHANGE[:1],
    ),
    (
        {"id": 3, "conversations": [{"from": "gpt", "value": "Hello"}]},
        "speakers",
        EXCHANGE[1:],
    ),
    (
        {"dialogue": {"turns": [{"speaker": "tool", "utterance": "42"}]}},
        "dialogue",
        [("tool", "42")],
    ),
    ({"instruction": "Hi", "input": "", "output": "Hello"}, "instruction", EXCHANGE),
    (
        {"instruction": "Add", "input": "1", "output": "Hello"},
        "instruction",
        [("user", "Add\n\n1"), EXCHANGE[1]],
    ),
    (
        {"system": "Be kind", "prompt": "Hi", "completion": "Hello"},
        "completion",
        [("system", "Be kind"), *EXCHANGE],
    ),
    (
        {"question": {"text": "Hi"}, "answer": {"text": "Hello", "votes": [1]}},
        "question",
        EXCHANGE,
    ),
    (
        {
            "messages": [
                {"role": role, "content": content}
                for role, content in MIXED_CONTENT_TURNS
            ]
        },
        "message_parts",
        [MIXED_CONTENT_TURNS[0], ("user", 'Hi{"image":1}'), EXCHANGE[1], ("x", "")],
    ),
    (
        {"history": HISTORY, "instruction": "Hi", "output": "Hello"},
        "instruction",
        [*EXCHANGE, ("tool", "42"), *EXCHANGE],
    ),
    ({"history": [], "prompt": "Hi", "completion": "Hello"}, "completion", EXCHANGE),
    ({"title": "no chat"}, None, None),
    ("{not json", None, None),
    (None, None, None),
]


def to_json_record(turns):
    return json.dumps(
        {"messages": [{"role": role, "content": text} for role, text in turns]}
    )


def test_detects_layout_from_schema_fingerprint(spark):
    texts = [
        json.dumps(record) if isinstance(record, dict) else record
        for record, _, _ in RECORD_CASES
    ]
    records = table(spark, enumerate(texts), "row long, record string").selectExpr(
        "*", "1 AS turns", "2 AS paths"
    )
    actual = format_chats(records).orderBy("row").collect()
    assert [
        (row.layout, row.turns and list(map(tuple, row.turns))) for row in actual
    ] == [case[1:] for case in RECORD_CASES]
    assert actual[0].fingerprint == actual[1].fingerprint != actual[2].fingerprint
    assert (
        actual[0].formatted
        == "<|start|>user<|message|>Hi<|end|><|start|>assistant<|message|>Hello<|end|>"
    )
    assert [
        actual[0].formatted[start:stop] for start, stop in actual[0].loss_spans
    ] == ["Hello"]
    assert (actual[-1].formatted, actual[-1].loss_spans, actual[-1].paths) == (
        None,
        None,
        2,
    )


def test_extracts_field_paths_and_supports_custom_layout(spark):
    record = '{"b": {"c": [{"d": 1}, {"e": null}]}, "a": "Hi"}'
    assert extract_field_paths(record) == ["a", "b.c[].d", "b.c[].e"]
    actual = normalize_turns(
        table(spark, [(record,)], "record string"), {"own": [TurnSpec("user", "a")]}
    ).first()
    assert (actual.layout, list(map(tuple, actual.turns))) == ("own", EXCHANGE[:1])


def test_adversarial_text_round_trips_through_template(spark):
    template, rng = ChatTemplate(), random.Random(0)
    fragments = [
        template.start,
        template.message,
        template.end,
        *template.reserved,
        "<|",
        "end|>",
    ]
    fragments += "\\\\<[|>$\n\0😀é "

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = [
        [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(1 + n % 6)
        ]
        for n in range(300)
    ]
    chats += [[("assistant", "long </s> " * 300_000)], chats[0]]
    formatted_chats = format_chats(
        table(
            spark,
            list(enumerate(map(to_json_record, chats))),
            "conv_id long, record string",
        )
    )
    text_col = F.col("formatted")
    spans_col = F.col("loss_spans")
    round_trip_columns = [
        text_col,
        template.parse(text_col),
        template.trained_text(text_col, spans_col),
    ]
    actual = formatted_chats.orderBy("conv_id").select(*round_trip_columns).collect()
    for (formatted_text, turns, trained_text), chat in zip(actual, chats, strict=True):
        assert list(map(tuple, turns)) == chat
        assert trained_text == "".join(
            content for role, content in chat if role == "assistant"
        )
        assert formatted_text.count(template.end) == len(chat) and not any(
            token in formatted_text for token in template.reserved
        )


def test_audit_concatenates_conversation_parts(spark):
    later_turns = [("assistant", "😀</s>")]
    rows = [
        (1, 1, to_json_record(later_turns)),
        (1, 0, to_json_record(EXCHANGE)),
        (None, 0, to_json_record(EXCHANGE + later_turns)),
    ]
    rows.append((1, 2, None))
    actual = audit_chats(
        format_chats(table(spark, rows, "conv_id long, part long, record string"))
    ).collect()
    transcript = "".join(f"{role}\n{text}\n" for role, text in EXCHANGE + later_turns)
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, "Hello😀</s>")
    ]
    assert [row[1:5] for row in actual] == [(3, digests[0], 10, digests[1])] * 2


def test_groups_turns_into_parts_and_breaks_ties_deterministically(spark, tiny_tasks):
    rows = [(1, turn // 2, "user", f"{turn:02d}") for turn in range(30)] + [
        (1, None, None, None)
    ] * 11
    turns = table(
        spark,
        [*rows[::-1], (None, 0, "a", "b")],
        "conv_id long, turn int, role string, text string",
    )
    parts = (
        group_conversation_parts(turns.selectExpr("*", "1 AS before"), 4)
        .orderBy("conv_id", "part")
        .collect()
    )
    assert [len(part.messages) for part in parts] == [1, *[4] * 10, 1]
    messages = [tuple(message) for part in parts for message in part.messages]
    assert messages == [
        ("a", "b"),
        *((role or "", text or "") for *_, role, text in rows),
    ]

    tied_rows = [
        (conv_id, 0, to_json_record([turn]))
        for conv_id in (1, -1)
        for turn in EXCHANGE[::conv_id]
    ]
    first_audit, second_audit = audit_chats(
        format_chats(table(spark, tied_rows, "conv_id long, part long, record string"))
    ).collect()
    assert first_audit[1:] == second_audit[1:]


def test_empty_table(spark):
    assert (
        audit_chats(
            format_chats(table(spark, [], "conv_id long, part long, record string"))
        ).collect()
        == []
    )
