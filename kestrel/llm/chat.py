"""Formats conversations for training a chat model, one example per reply.

A turn is written as ``<turn role>``, its text and ``</turn>``. The characters
``&``, ``<`` and ``>`` of roles and texts are written as ``&amp;``, ``&lt;`` and
``&gt;``, so no text can forge a mark, and reading the format gives back every
text exactly.

Each assistant turn becomes an example of its own: everything before it is
context, and only the reply is trained on. The examples of a conversation
are prefixes of one string, so they are kept as positions in it; writing
every prefix out would take space with the square of the number of turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSISTANT = "assistant"
END = "</turn>\n"


def escape(text: Column) -> Column:
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("&"), F.lit("&amp;"))
    return F.replace(F.replace(text, F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))


def unescape(text: Column) -> Column:
    text = F.replace(F.replace(text, F.lit("&gt;"), F.lit(">")), F.lit("&lt;"), F.lit("<"))
    return F.replace(text, F.lit("&amp;"), F.lit("&"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One formatted string per conversation, with the place of each reply.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are
    ordered by ``turn``; equal or missing numbers are ordered by role and
    text, and repeated rows are turns of their own. A null text or role
    counts as empty; rows without ``conv_id`` form one conversation.

    Returns ``conv_id``, ``formatted`` and ``replies``: for each assistant
    turn, in order, the characters before its text and those of its text.
    A conversation is one string by definition, so it must fit in a task.
    """
    written = turns.select("conv_id", "turn", (F.col("role") == ASSISTANT).alias("is_reply"),
                           F.concat(F.lit("<turn "), escape(F.col("role")), F.lit(">\n")).alias("head"),
                           escape(F.col("text")).alias("text"))
    size = F.length("head") + F.length("text") + len(END)
    before = Window.partitionBy("conv_id").orderBy("turn", "head", "text").rowsBetween(Window.unboundedPreceding, -1)
    placed = written.withColumn("at", F.coalesce(F.sum(size).over(before), F.lit(0)))
    grouped = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("at", "head", "text", "is_reply"))).alias("turns"))
    return grouped.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["text"], F.lit(END))), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["is_reply"]), lambda t: F.struct(
            (t["at"] + F.length(t["head"])).alias("context_chars"), F.length(t["text"]).alias("reply_chars"))).alias("replies"))


def reply_examples(conversations: DataFrame, with_context: bool = True) -> DataFrame:
    """One training example per assistant turn of the formatted conversations.

    ``context`` is everything before the reply and ``reply`` the only text to
    train on, both still escaped. Without ``with_context`` the context is left
    as the number of its characters in the conversation's string.
    """
    spots = F.transform("replies", lambda r: F.struct(
        r["context_chars"].alias("context_chars"),
        F.substring("formatted", r["context_chars"].cast("int") + 1, r["reply_chars"].cast("int")).alias("reply")))
    if with_context:
        return (conversations.select("conv_id", "formatted", F.posexplode(spots).alias("example", "e"))
                .select("conv_id", "example", F.substring("formatted", F.lit(1), F.col("e.context_chars").cast("int")).alias("context"),
                        "e.reply"))
    return conversations.select("conv_id", F.posexplode(spots).alias("example", "e")).select("conv_id", "example", "e.*")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted string, as an array of role and text."""
    parts = F.split(formatted, END)
    read = lambda p: F.struct(unescape(F.substring_index(F.substring(p, 7, 1 << 30), ">\n", 1)).alias("role"),
                              unescape(F.substring(p, F.instr(p, ">\n") + 2, F.lit(1 << 30))).alias("text"))
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), read)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Sizes and digests of each formatted conversation, read back from the output.

    ``turns_sha256`` covers role and text of all turns, ``loss_sha256`` the
    replies under the loss mask, each once and in order. A conversation
    without an assistant turn has an empty loss text.
    """
    whole = format_conversations(turns)
    replies = (reply_examples(whole, with_context=False).groupBy("conv_id")
               .agg(F.array_sort(F.collect_list(F.struct("example", unescape(F.col("reply")).alias("text")))).alias("r"))
               .select(F.col("conv_id").alias("reply_conv"), F.array_join("r.text", "").alias("loss")))
    read = read_turns(F.col("formatted"))
    lines = F.transform(read, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.coalesce("loss", F.lit(""))
    return (whole.join(replies, F.col("conv_id").eqNullSafe(F.col("reply_conv")), "left")
            .select("conv_id", F.size(read).cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                    F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
