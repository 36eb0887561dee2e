"""Write conversations in a chat template, with SQL functions only.

A conversation's turns are put in order, neighbouring turns of one speaker become one block, and
each block is written between marks::

    [INST]user[/INST]first text<s>second text</s>[INST]assistant[/INST]reply</s>

Texts may hold such marks themselves.  They get a backslash behind their first character, so no
text can end its own turn or begin another one, and reading the conversation takes it out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks before a speaker's name, before the texts, between two texts and after the last one.
SPEAKER, TEXTS, NEXT, END = "[INST]", "[/INST]", "<s>", "</s>"
#: What follows the first character of any mark.
REST = r"/?(?:INST\]|s>)"

#: The role whose texts a model learns to write.
LEARNED = "assistant"


def escape(text: Column) -> Column:
    """The text with one more backslash in everything that is a mark but for its backslashes."""
    return F.regexp_replace(text, rf"([\[<])(\\*{REST})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([\[<])\\(\\*{REST})", "$1$2")


def blocks(turns: Column) -> Column:
    """Neighbouring turns of one role as structs of the ``role`` and its ``texts``, in order."""
    place = F.sequence(F.lit(0), F.size(turns) - 1)
    starts = F.filter(place, lambda i: (i == 0) | (turns[i]["role"] != turns[F.greatest(i - 1, F.lit(0))]["role"]))

    def block(start: Column, number: Column) -> Column:
        end = F.coalesce(F.get(starts, number + 1), F.size(turns))
        return F.struct(turns[start]["role"].alias("role"),
                        F.slice(turns["text"], start + 1, end - start).alias("texts"))

    return F.transform(starts, block)


def segments(block: Column) -> Column:
    """A block's marks and texts as structs of ``text`` and ``loss``: is the text to be learned?"""
    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    head = segment(F.concat(F.lit(SPEAKER), escape(block["role"]), F.lit(TEXTS)), F.lit(False))
    texts = F.transform(block["texts"], lambda text, i: F.array(
        segment(F.when(i == 0, "").otherwise(NEXT), F.lit(False)),
        segment(escape(text), block["role"] == LEARNED)))
    return F.concat(F.array(head), F.flatten(texts), F.array(segment(F.lit(END), F.lit(False))))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``segments``; joined, their texts are the formatted conversation.

    ``turns`` holds conv_id, turn, role and text; other columns aren't read.  Segments with ``loss``
    are the learned role's texts and nothing else, so a training job can mask the others.

    Turns without a number come first; equal numbers are ordered by role and text, and repeated rows
    stay.  A null role or text counts as empty.  Rows without a conv_id form one conversation.  An
    empty table gives no rows.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .select("conv_id", blocks(F.col("turns")).alias("blocks"))
            .select("conv_id", F.flatten(F.transform("blocks", segments)).alias("segments")))


def formatted(segments: Column) -> Column:
    """The whole conversation as one string."""
    return F.array_join(segments["text"], "")


def learned_text(segments: Column) -> Column:
    """All texts under the loss mask, as they were before formatting, with nothing between them."""
    kept = F.filter(segments, lambda segment: segment["loss"])
    return F.array_join(F.transform(kept, lambda segment: unescape(segment["text"])), "")


def read_turns(conversation: Column) -> Column:
    """The turns of a formatted conversation, as structs of ``role`` and ``text``."""
    def quoted(mark: str) -> str:
        return rf"\Q{mark}\E"

    def turns(block: Column) -> Column:
        parts = F.split(block, quoted(TEXTS), 2)
        role = unescape(F.substring(parts[0], len(SPEAKER) + 1, 2**31 - 1))
        return F.transform(F.split(parts[1], quoted(NEXT)),
                           lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    written = F.split(conversation, quoted(END))
    return F.flatten(F.transform(F.slice(written, 1, F.size(written) - 1), turns))
