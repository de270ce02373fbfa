"""Chat transcripts from event logs, and their rendering for training.

A chat service logs events, not final texts: a message starts, its text streams in as deltas, a
user edits it, or the model drops an answer and generates it again.  ``fold_events`` deals the log
by conversation, sorts it by sequence number and replays it into the final messages, holding one conversation at a time.

The template marks turns with control strings.  Where a text itself contains a control string, of this
template or of other common ones, one backslash is put after its first character, and one more for each that is
there already; taking one away restores the text exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

#: Control strings that may not stand in a text: <| <s> </s> [INST] [/INST], with any backslashes after the first character.
CONTROL = r"(\\*)(\||/?s>|/?INST\])"
_PLAIN, _ESCAPED = re.compile(r"([<\[])" + CONTROL), re.compile(r"([<\[])\\" + CONTROL)
_RENDERED = re.compile(re.escape(TURN) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.DOTALL)

#: The role whose texts a model learns to write.
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def render(messages: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and the spans of the texts to learn from in it."""
    parts, spans, at = [], [], 0
    for role, text in messages:
        head, body = TURN + escape(role) + TEXT, escape(text)
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) messages of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _RENDERED.findall(formatted)]


def _replay(messages: dict[int, list[str]], roles: dict[int, str], message: int, kind: str, role: str | None, text: str | None) -> None:
    """Applies one event; one of an unknown kind changes nothing."""
    parts = messages.setdefault(message, [])
    if kind == "start":
        roles[message] = role or ""
    elif kind == "delta":
        parts.append(text or "")
    elif kind == "edit":
        parts[:] = [text or ""]
    elif kind == "regenerate":
        parts.clear()


def fold_events(events: DataFrame) -> DataFrame:
    """(conv_id, n_turns, formatted, loss_spans) of every conversation in an event log.

    Events have ``conv_id``, ``seq``, ``message`` (its place in the conversation), ``kind`` (start, delta,
    edit or regenerate), ``role`` and ``text``.  Null texts and roles count as empty; events without a
    conversation id form one conversation.  Events with equal ``seq`` apply by message, kind and text.
    """
    columns = ["conv_id", "seq", "message", "kind", "role", "text"]

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, begun = None, False
        messages: dict[int, list[str]] = {}
        roles: dict[int, str] = {}

        def finished() -> dict:
            final = [(roles.get(m, ""), "".join(messages[m])) for m in sorted(messages)]
            formatted, spans = render(final)
            return {"conv_id": current, "n_turns": len(final), "formatted": formatted, "loss_spans": [{"start": a, "end": b} for a, b in spans]}

        for batch in batches:
            done = []
            for conv, message, kind, role, text in zip(*(batch[c].tolist() for c in ("conv_id", "message", "kind", "role", "text")), strict=True):
                conv = None if pd.isna(conv) else conv
                if begun and conv != current:
                    done.append(finished())
                    messages, roles = {}, {}
                current, begun = conv, True
                _replay(messages, roles, message, kind, role, text)
            if done:
                yield pd.DataFrame(done)
        if begun:
            yield pd.DataFrame([finished()])

    log = events.select(columns).where(F.col("message").isNotNull())
    ordered = log.repartition("conv_id").sortWithinPartitions("conv_id", "seq", "message", "kind", "text")
    named = ordered.withColumn("conv_id", F.col("conv_id").cast("string"))  # numbers beside nulls would lose their last digits in pandas
    folded = named.mapInPandas(fold, "conv_id string, n_turns long, formatted string, loss_spans array<struct<start: long, end: long>>")
    return folded.withColumn("conv_id", F.col("conv_id").cast("long"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of the turns and of the texts under the loss mask, read from formatted conversations."""

    @F.pandas_udf("turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def digest(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, learned in zip(texts, spans, strict=True):
            turns = "".join(f"{role}\n{said}\n" for role, said in parse(text))
            loss = "".join(unescape(text[s["start"] : s["end"]]) for s in learned)
            rows.append((hashlib.sha256(turns.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(text)))
        return pd.DataFrame(rows, columns=["turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    read = formatted.select("conv_id", "n_turns", digest("formatted", "loss_spans").alias("read"))
    return read.select("conv_id", "n_turns", "read.*")
