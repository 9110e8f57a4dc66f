"""Chat conversations as training text, with any template and without looking inside it.

A template is a function from a list of messages to text.  It is called with one
message more each time; what its output gains is the new turn's text.  A stand-in for
the message shows where its words lie within that.  If earlier output changes when a
message is added, the template rewrites history, and the turn says so.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.session import ship_to_workers

Messages = list[tuple[str, str]]
BLOCK_TURNS = 32  # rendered in one go if the template is turn-local; long conversations are spread over many tasks
CONTEXT_TURNS = 4  # earlier turns that a block's first ones are rendered after
STAND_IN = "\ue000"  # a private-use character
_TURN = re.compile(r"<\|im_start\|>((?:[^\\\n]|\\.)*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """Breaks up control strings, which begin with ``<|``; ``unescape`` restores the text."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def marked_turns(messages: Messages) -> str:
    """The default template: each turn between start and end marks, control strings in texts escaped."""
    return "".join(
        "<|im_start|>" + escape(role).replace("\n", "\\\n") + "\n" + escape(text) + "<|im_end|>\n" for role, text in messages
    )


def read_marked_turns(formatted: str) -> Messages:
    """The messages of a text that ``marked_turns`` wrote."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _render_block(template: Callable[[Messages], str]):
    def render(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["position"])
        messages: Messages = []
        before, out = "", []
        for turn in block.itertuples(index=False):
            after = template([*messages, (turn.role, turn.text)])
            if not turn.context:
                shared = len(before)
                rewrites = not after.startswith(before)
                if rewrites:
                    shared = next((i for i, (a, b) in enumerate(zip(before, after)) if a != b), min(len(before), len(after)))
                probe = template([*messages, (turn.role, STAND_IN)])
                start = probe.find(STAND_IN, min(shared, len(probe)))
                length = len(after) - len(probe) + 1 if start >= 0 else 0
                start = max(start - shared, 0)
                out.append((turn.conv_id, turn.position, turn.role, after[shared:], start, start + length, rewrites))
            messages.append((turn.role, turn.text))
            before = after
        return pd.DataFrame(out, columns=["conv_id", "position", "role", "piece", "text_start", "text_end", "rewrites_history"])

    return render


def format_conversations(
    turns: DataFrame, template: Callable[[Messages], str] = marked_turns, turn_local: bool | None = None
) -> DataFrame:
    """Render ``turns(conv_id, turn, role, text)`` with a template; one row a turn.

    * ``position``: place in the conversation from 0, by turn, then role and text,
    * ``piece``: what the turn adds to the formatted conversation, which is all its pieces in order,
    * ``text_start``, ``text_end``: where the message's own words lie in ``piece``,
    * ``in_loss``: true for assistant turns, whose words a model is trained on,
    * ``rewrites_history``: true if the template changed earlier output at this turn; the pieces
      of such a conversation do not add up, and it should be left out or formatted whole.

    A turn is rendered after all earlier ones, by one task a conversation.  ``turn_local`` declares that
    what a turn adds depends on it and at most ``CONTEXT_TURNS`` turns before it, and that nothing earlier
    changes; blocks of a long conversation are then rendered apart.  It holds for the default template
    and is not assumed of others.  Null roles and texts count as empty, turns without a number
    come first, repeated rows are turns of their own, and rows without a ``conv_id`` form one conversation.
    """
    ship_to_workers("eventlake.llm.chat_format")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    ).withColumn("position", F.row_number().over(order).cast("long") - 1)
    if turn_local is None:
        turn_local = template is marked_turns
    if not turn_local:
        return _rendered(rows.withColumns({"block": F.lit(0).cast("long"), "context": F.lit(False)}), template)
    block = F.expr(f"position div {BLOCK_TURNS}")
    follows = F.col("position") % BLOCK_TURNS >= BLOCK_TURNS - CONTEXT_TURNS
    places = F.when(follows, F.array(F.struct(block.alias("block"), F.lit(False).alias("context")), F.struct((block + 1).alias("block"), F.lit(True).alias("context"))))
    places = places.otherwise(F.array(F.struct(block.alias("block"), F.lit(False).alias("context"))))
    return _rendered(rows.select("conv_id", "position", "role", "text", F.inline(places)), template)


def _rendered(placed: DataFrame, template: Callable[[Messages], str]) -> DataFrame:
    return (
        placed.groupBy("conv_id", "block")
        .applyInPandas(
            _render_block(template),
            "conv_id long, position long, role string, piece string, text_start long, text_end long, rewrites_history boolean",
        )
        .withColumn("in_loss", F.col("role") == "assistant")
    )


def _digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Reads formatted conversations back, turn by turn, and sums each one up."""
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    current = None

    def close(c: dict) -> pd.DataFrame:
        row = (c["id"], c["turns"], c["all"].hexdigest(), c["loss_chars"], c["loss"].hexdigest(), c["chars"])
        return pd.DataFrame([row], columns=columns).astype({"conv_id": "Int64"})

    for batch in batches:
        done = []
        for conv_id, piece, start, end, in_loss in zip(*(batch[c] for c in ("conv_id", "piece", "text_start", "text_end", "in_loss"))):
            conv_id = None if pd.isna(conv_id) else int(conv_id)
            if current is None or current["id"] != conv_id:
                if current is not None:
                    done.append(close(current))
                current = {"id": conv_id, "turns": 0, "all": hashlib.sha256(), "loss": hashlib.sha256(), "loss_chars": 0, "chars": 0}
            for role, text in read_marked_turns(piece):
                current["turns"] += 1
                current["all"].update(f"{role}\n{text}\n".encode("utf-8", "replace"))
            if in_loss:
                learned = unescape(piece[start:end])
                current["loss"].update(learned.encode("utf-8", "replace"))
                current["loss_chars"] += len(learned)
            current["chars"] += len(piece)
        if done:
            yield pd.concat(done)
    if current is not None:
        yield close(current)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Reads the output of ``format_conversations`` back and describes each conversation in one row.

    ``n_turns`` and ``turns_sha256`` cover all turns (role, newline, text, newline), ``loss_chars`` and
    ``loss_sha256`` the words a model is trained on, ``formatted_chars`` the formatted text.  A digest
    follows the order of turns, so one task reads a conversation, as a stream in constant memory.
    """
    ship_to_workers("eventlake.llm.chat_format")
    return (
        formatted.repartition("conv_id")
        .sortWithinPartitions("conv_id", "position")
        .select("conv_id", "piece", "text_start", "text_end", "in_loss")
        .mapInPandas(
            _digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
        )
    )
