"""Rebuilds conversations from their event logs and renders them for training."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks around the text of each role; other roles are written out between the first two marks.
OTHER, END = "<s>", "</s>"
MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("", END)}

#: A mark, with backslashes after its first character where it was escaped.
CONTROL = re.compile(r"([<\[])(\\*)(/?s>|</?SYS>>|/?INST\])")
TURN = re.compile(r"<<SYS>>(?P<system>.*?)<</SYS>>|\[INST\](?P<user>.*?)\[/INST\]|<s>(?P<role>.*?)<s>(?P<other>.*?)</s>|(?P<assistant>.*?)</s>", re.DOTALL)

TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def escape(text: str) -> str:
    """Break every mark in a text with one more backslash, so that none is left."""
    return CONTROL.sub(r"\1\2\\\3", text)


def unescape(text: str) -> str:
    return CONTROL.sub(lambda m: m[1] + m[2][1:] + m[3], text)


def final_messages(events: DataFrame) -> DataFrame:
    """Fold an event log into conversations: ``conv_id`` and ``turns``, an array of (role, text).

    ``events`` has ``conv_id``, ``seq``, ``message``, ``kind``, ``role`` and ``text``. An
    ``open`` event starts a message and names its role, ``delta`` adds text, ``edit``
    replaces the text so far, ``regenerate`` discards it. Messages are folded one by
    one before conversations are gathered, and follow each other by ``message``.

    An event delivered twice counts once. Null text is empty, a null role an empty
    role, and a null kind counts as ``delta``. Messages without an ``open`` event have
    an empty role.
    """
    log = F.array_sort(F.array_distinct(F.collect_list(F.struct("seq", "kind", "role", "text"))))
    messages = events.groupBy("conv_id", "message").agg(log.alias("log"))
    numbered = F.transform("log", lambda e, i: F.when(e.kind.isin("open", "edit", "regenerate"), i).otherwise(0))
    last_start = F.array_max(numbered)
    kept = F.slice("log", last_start + 1, F.size("log"))
    text = F.array_join(F.transform(kept, lambda e: F.coalesce(e.text, F.lit(""))), "")
    role = F.coalesce(F.array_max(F.transform("log", lambda e: F.when(e.kind == "open", e.role))), F.lit(""))
    turns = messages.select("conv_id", F.struct("message", role.alias("role"), text.alias("text")).alias("turn"))
    ordered = F.array_sort(F.collect_list("turn"))
    return turns.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"))


def render(turns: list[dict]) -> dict:
    """One conversation's text, with the spans of assistant texts, which a model is trained on."""
    parts, loss, at = [], [], 0
    for turn in turns:
        role, text = turn["role"] or "", escape(turn["text"] or "")
        before, after = MARKS.get(role) or (f"{OTHER}{escape(role)}{OTHER}", END)
        if role == "assistant":
            loss.append({"start": at, "end": at + len(text)})
        parts += [before, text, after]
        at += len(before) + len(text) + len(after)
    return {"formatted": "".join(parts), "loss": loss}


def parse(formatted: str) -> list[dict]:
    """The turns of a rendered conversation."""
    out = []
    for found in TURN.finditer(formatted):
        kind = found.lastgroup
        role = unescape(found["role"]) if kind == "other" else kind
        out.append({"role": role, "text": unescape(found[kind])})
    return out


RENDERED = pa.struct([("formatted", pa.string()), ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


def rendered(turns: Column) -> Column:
    """Conversations as (formatted, loss): the text, and the spans of assistant texts in code points."""

    @F.arrow_udf("struct<formatted:string,loss:array<struct<start:long,end:long>>>")
    def column(values: pa.Array) -> pa.Array:
        return pa.array([render(x or []) for x in values.to_pylist()], RENDERED)

    return column(turns)


def parsed(formatted: Column) -> Column:
    """The turns (role, text) of rendered conversations."""

    @F.arrow_udf("array<struct<role:string,text:string>>")
    def column(values: pa.Array) -> pa.Array:
        return pa.array([parse(x or "") for x in values.to_pylist()], TURNS)

    return column(formatted)


def under_loss(formatted: Column, loss: Column) -> Column:
    """All text that the loss spans cover, unescaped span by span."""

    @F.arrow_udf("string")
    def column(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(["".join(unescape(t[s["start"] : s["end"]]) for s in own) for t, own in zip(texts.to_pylist(), spans.to_pylist(), strict=True)], pa.string())

    return column(formatted, loss)


def format_conversations(events: DataFrame) -> DataFrame:
    """Rebuild and render every conversation: ``conv_id``, ``formatted`` and ``loss``."""
    return final_messages(events).select("conv_id", rendered(F.col("turns")).alias("out")).select("conv_id", "out.*")


def conversation_digests(events: DataFrame) -> DataFrame:
    """Digests of each rendered conversation, all read back from its text.

    ``turns_sha256`` covers role, line break, text, line break for each turn, and
    ``loss_chars`` and ``loss_sha256`` all text that the loss spans cover.
    """
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return (
        format_conversations(events)
        .select("conv_id", parsed(F.col("formatted")).alias("turns"), under_loss(F.col("formatted"), F.col("loss")).alias("learnt"), F.length("formatted").cast("long").alias("formatted_chars"))
        .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"), F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"), "formatted_chars")
    )
