"""Templates against written-out results; all chat turns are made up for the test."""

from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from returnlens.llm import chat

PARTS = st.sampled_from([*chat.CONTROLS, "\\", "<", "|turn|>", "/s>", "a", "\n", "é", "[", "INST]"])


@given(st.lists(PARTS, max_size=12).map("".join))
def test_escape_is_reversible_and_leaves_no_control_string(text):
    escaped = chat.escape(text)
    assert chat.unescape(escaped) == text
    assert not any(c in escaped for c in chat.CONTROLS)


def render(template, messages):
    return list(chat.compile_template(template)(messages))


def test_template_language():
    template = (
        "{{ 'A' + 'b' | trim }}{% if 'x' == 'y' %}no{% elif not ('' or '') %}-{% else %}no{% endif %}"
        "{% for message in messages %}{% if loop.first and message.role != 'bot' %}[{% elif loop.last %}]{% endif %}"
        "{% generation %}{{ message.text | trim }}{% endgeneration %}{% endfor %}."
    )
    assert chat.parse(template)[0] == ("text", "Ab-")
    assert "".join(t for t, _ in render(template, [("me", " 1 "), ("bot", "2"), ("me", "3")])) == "Ab-[12]3."
    assert "".join(t for t, m in render(template, [("me", " 1 "), ("bot", "2")]) if m) == "12"
    assert "".join(t for t, _ in render(template, [])) == "Ab-."


@pytest.mark.parametrize(
    "template",
    ["{{ message.__class__ }}", "{{ open }}", "{{ 'a' | system }}", "{% import os %}", "{% if 'a' %}", "{{ 'a' 'b' }}", "{{ }}", "{{ ('a' }}", "{{ 1 }}", "{% for x in y %}{% endfor %}"],
)
def test_templates_reach_nothing_else(template):
    with pytest.raises(chat.TemplateError):
        chat.parse(template)


@pytest.mark.parametrize("part_chars", [20, 1 << 20])
def test_conversations_keep_text_and_mask(spark, monkeypatch, part_chars):
    monkeypatch.setattr(chat, "PART_CHARS", part_chars)
    control = "".join(chat.CONTROLS) + "\\"
    rows = [
        (1, 2, "assistant", control), (1, 1, "user", "hi"), (1, 3, "assistant", None), (1, 4, "assistant", "ünd 😀"),
        (2, 1, None, None), (3, 1, "assistant", "x" * 300_000), (4, 1, "user", "again"), (4, 1, "user", "again"),
    ]
    table = spark.createDataFrame([(*r, 9) for r in rows], "conv_id bigint, turn bigint, role string, text string, n_turns int")
    got = {}
    for r in sorted(chat.format_conversations(table).collect(), key=lambda r: (r["conv_id"], r["part"])):
        got.setdefault(r["conv_id"], []).append(r)
    assert set(got) == {1, 2, 3, 4}
    for conv_id, parts in got.items():
        assert [r["part"] for r in parts] == list(range(len(parts)))
        turns = [(role or "", text or "") for c, _, role, text in sorted(rows, key=lambda r: r[:2]) if c == conv_id]
        escaped = [(role, chat.escape(text)) for role, text in turns]
        assert "".join(r["text"] for r in parts) == "".join(f"<|turn|>{role}<|text|>{text}<|end|>" for role, text in escaped)
        learnt = [r["text"][s["start"] : s["end"]] for r in parts for s in r["learnt"]]
        assert learnt == [text for role, text in escaped if role == "assistant" and text]
        whole, heard = [], []
        chunks = (chunk for r in parts for chunk in chat.chunks_of(r["text"], r["learnt"]))
        assert list(chat.read_back(chunks, heard.append, whole.append)) == turns
        assert "".join(heard) == "".join(text for role, text in turns if role == "assistant")
    assert (len(got[1]) > 1) == (part_chars == 20)
    assert chat.format_conversations(table.limit(0)).count() == 0
