"""Conversations from event logs. All turns here are made up for the test."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from loadline.llm.chat import conversation_digests, format_conversations, parse, render, unescape

EVENTS = "conv_id long, seq long, message long, kind string, role string, text string"
BITS = ["<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "\\", "<", "[", "/", "s>", "SYS>>", "\n", "é", "a"]
TEXT = st.lists(st.sampled_from(BITS), max_size=8).map("".join)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "", "tool", "<s>"]), TEXT), max_size=5))
def test_rendering_can_be_read_back(turns):
    turns = [{"role": r, "text": t} for r, t in turns]
    out = render(turns)
    assert parse(out["formatted"]) == turns
    assert [unescape(out["formatted"][s["start"] : s["end"]]) for s in out["loss"]] == [t["text"] for t in turns if t["role"] == "assistant"]


def test_events_fold_into_final_messages(spark):
    log = [
        (1, 1, 1, "open", "user", None),
        (1, 2, 1, "delta", None, "Hel"),
        (1, 3, 1, "delta", None, "lo"),
        (1, 3, 1, "delta", None, "lo"),
        (1, 4, 2, "open", "assistant", None),
        (1, 5, 2, "delta", None, "wrong"),
        (1, 6, 2, "regenerate", None, None),
        (1, 7, 2, "delta", None, "right "),
        (1, 8, 2, "delta", None, "answer"),
        (1, 9, 1, "edit", None, "Hi"),
        (1, 10, 1, "delta", None, "!"),
        (2, 1, 1, "open", None, None),
        (None, None, None, None, None, None),
    ]
    shuffled = spark.createDataFrame(log[::-1], EVENTS).repartition(4)
    got = {r.conv_id: r for r in format_conversations(shuffled).collect()}
    assert got[1].formatted == "[INST]Hi![/INST]right answer</s>"
    assert [tuple(x) for x in got[1].loss] == [(16, 28)]
    assert parse(got[2].formatted) == parse(got[None].formatted) == [{"role": "", "text": ""}]
    digests = {r.conv_id: r for r in conversation_digests(shuffled).collect()}
    assert digests[1].turns_sha256 == hashlib.sha256(b"user\nHi!\nassistant\nright answer\n").hexdigest()
    assert (digests[1].n_turns, digests[1].loss_chars) == (2, 12)
    assert digests[1].loss_sha256 == hashlib.sha256(b"right answer").hexdigest()
    assert format_conversations(shuffled.limit(0)).count() == 0
