"""Chat training examples by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are context, and only its
own text is trainable. Turns are written as ``### role: text</turn>``; backslashes and the marks
``###`` and ``</turn>`` inside texts are escaped, so an example can be read back into its turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPLY_ROLE = "assistant"
TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"
#: What stands for each control string inside texts and roles; the backslash comes first.
ESCAPES = {"\\": "\\s", "###": "\\h", "</turn>": "\\e", ":": "\\c"}


def escaped(text: Column) -> Column:
    for plain, code in ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    """Undo :func:`escaped`; every backslash of an escaped text begins a code, and its own code comes last."""
    for plain, code in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def prefix_target_examples(conversations: DataFrame) -> DataFrame:
    """One row per assistant turn of ``conversations`` (conv_id, turn, role, text).

    * example: 0, 1, ... within the conversation;
    * text: the formatted turns up to and including this reply;
    * target_start, target_chars: the reply's text inside ``text`` in code points, start from 0;
    * final: whether the example holds the whole conversation.

    A conversation that does not end with an assistant turn has one more row with all its turns
    and nothing to train on (target_chars 0), so no turn is lost. Turns are ordered by turn, then by
    role and text; a null turn comes first, null roles and texts read as empty, and repeated rows
    are repeated turns. One conversation is put together in one task.
    """
    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    ordered = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    written = ordered.select(
        "conv_id",
        F.transform("turns", lambda t: t["role"] == REPLY_ROLE).alias("replies"),
        F.transform("turns", lambda t: F.length(escaped(t["text"]))).alias("chars"),
        F.transform(
            "turns",
            lambda t: F.concat(F.lit(TURN_START), escaped(t["role"]), F.lit(ROLE_END), escaped(t["text"]), F.lit(TURN_END)),
        ).alias("written"),
    )
    last = F.size("replies") - 1
    ends = F.filter(F.sequence(F.lit(0), last), lambda i: F.get("replies", i) | (i == last))
    examples = written.select("*", F.posexplode(ends).alias("example", "end"))
    chars = F.when(F.get("replies", F.col("end")), F.get("chars", F.col("end"))).otherwise(0)
    return examples.select(
        "conv_id",
        "example",
        F.array_join(F.slice("written", F.lit(1), F.col("end") + 1), "").alias("text"),
        chars.cast("long").alias("target_chars"),
        (F.col("end") == last).alias("final"),
    ).select(
        "conv_id",
        "example",
        "text",
        (F.length("text") - len(TURN_END) - F.col("target_chars")).alias("target_start"),
        "target_chars",
        "final",
    )


def turns_of(text: Column) -> Column:
    """The turns of a formatted text as an array of (role, text)."""
    written = F.split(text, TURN_END)
    headless = F.transform(F.slice(written, F.lit(1), F.size(written) - 1), lambda t: F.substr(t, F.lit(len(TURN_START) + 1)))

    def turn(t: Column) -> Column:
        colon = F.instr(t, ROLE_END)
        return F.struct(
            unescaped(F.substr(t, F.lit(1), colon - 1)).alias("role"),
            unescaped(F.substr(t, colon + len(ROLE_END))).alias("text"),
        )

    return F.transform(headless, turn)


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Per conversation what its examples hold, read back from their texts.

    n_turns and turns_sha256 (role, newline, text, newline per turn) come from the final example;
    loss_chars and loss_sha256 cover the trainable texts of all examples in order, unescaped;
    formatted_chars is the length of all examples together.
    """
    target = unescaped(F.substr("text", F.col("target_start") + 1, F.col("target_chars")))
    parts = examples.select(
        "conv_id",
        F.struct("example", target.alias("target")).alias("part"),
        F.when(F.col("final"), F.col("text")).alias("whole"),
        F.length("text").alias("chars"),
    )
    gathered = parts.groupBy("conv_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("part")), lambda part: part["target"]), "").alias("loss"),
        turns_of(F.get(F.collect_list("whole"), F.lit(0))).alias("turns"),
        F.sum("chars").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return gathered.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
