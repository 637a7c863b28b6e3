"""Training text from chat logs that are kept as events.

A chat service logs what happens to a message, not its final text: answers
arrive as streamed pieces, users edit what they wrote, answers are generated
again. The final messages are rebuilt by folding each message's events in
order and are then rendered with a turn template and a loss mask.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The template: START role SEPARATOR text END for each turn.
START, SEPARATOR, END = "<|im_start|>", " <|im_sep|>", " <|im_end|>"
#: Strings that mean something to the template or to tokenizers. Inside a text
#: they get a backslash before them.
CONTROLS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
_CONTROL = r"\\*(?:" + "|".join(re.sub(r"([|\[\]])", r"\\\1", c) for c in CONTROLS) + ")"


def escape(text: Column) -> Column:
    """Put one more backslash before each control string."""
    return F.regexp_replace(text, f"({_CONTROL})", r"\\$1")


def unescape(text: Column) -> Column:
    """Take one backslash from before each control string; undoes ``escape``."""
    return F.regexp_replace(text, rf"\\({_CONTROL})", "$1")


def final_messages(events: DataFrame) -> DataFrame:
    """(conv_id, message, role, text) of every message after all its events.

    ``events`` has conv_id, message (orders the messages of a conversation),
    seq (orders the events of a message), role, kind and text. Kinds:
    ``delta`` adds its text at the end, ``edit`` replaces the text, and
    ``regenerate`` empties it to start again. An event of another or no kind
    changes nothing. An event logged twice counts once. Events with the same
    seq apply in the order of kind and text. A NULL text is empty; a message's
    role is that of its last event that has one, or empty. NULL ids are ids
    like any other. Other columns are not read.
    """
    known = F.col("kind").isin("delta", "edit", "regenerate")
    folded = events.groupBy("conv_id", "message").agg(
        F.sort_array(F.collect_set(F.when(known, F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text")))))
        .alias("events"), F.max_by("role", F.when(F.col("role").isNotNull(), F.struct("seq", "role"))).alias("role"))
    last_reset = F.array_max(F.transform("events", lambda e, i: F.when(e["kind"] != "delta", i + 1).otherwise(1)))
    rest = F.slice("events", F.coalesce(last_reset, F.lit(1)), F.greatest(F.size("events"), F.lit(1)))
    text = F.array_join(F.transform(rest, lambda e: F.when(e["kind"] == "regenerate", "").otherwise(e["text"])), "")
    return folded.select("conv_id", "message", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))


def render_chats(events: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """(conv_id, segments): each conversation as segments (text, loss) that
    make up the training text when joined; ``loss`` marks what a model is to
    learn, the texts of role ``learn_from``.

    Messages are rebuilt by ``final_messages``, spread over tasks by message,
    before a conversation comes together. Control strings inside roles and
    texts are escaped, so the turns can be read back with ``read_turns``.
    """
    def segment(text, loss):
        return F.struct(text.alias("text"), loss.alias("loss"))

    def turn(m):
        head = F.concat(F.lit(START), m["role"], F.lit(SEPARATOR))
        return F.array(segment(head, F.lit(False)), segment(m["text"], m["learn"]), segment(F.lit(END), F.lit(False)))

    message = F.struct("message", escape(F.col("role")).alias("role"), escape(F.col("text")).alias("text"),
                       (F.col("role") == learn_from).alias("learn"))
    turns = final_messages(events).groupBy("conv_id").agg(F.sort_array(F.collect_list(message)).alias("turns"))
    return turns.select("conv_id", F.flatten(F.transform("turns", turn)).alias("segments"))


def formatted(segments: Column) -> Column:
    """The whole training text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(text: Column) -> Column:
    """The (role, text) turns of a training text."""
    def turn(part):
        head = F.substring_index(part, SEPARATOR, 1)
        body = F.substr(part, F.char_length(head) + len(SEPARATOR) + 1)
        return F.struct(unescape(F.substr(head, F.lit(len(START) + 1))).alias("role"), unescape(body).alias("text"))

    parts = F.split(text, re.sub(r"([|])", r"\\\1", END))
    return F.transform(F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0))), turn)
