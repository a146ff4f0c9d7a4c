"""Format conversations as marked-up text that parses back to exactly the same turns.

A turn is written as ``<|im_start|>role\\ntext<|im_end|>\\n``.  Every turn is
parsed again and compared with its source; where they differ, the content is
escaped and tried again.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Stands for a line break inside an escaped role.
BREAK = "<|n|>"


def escape(text: Column) -> Column:
    """Put one more backslash between "<" and "|", so that no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo ``escape``; a text without escapes stays as it is."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation, an array of structs ``role, text``.

    A turn begins behind a start mark; its role ends at the first line break
    and its text at the next end mark.
    """
    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring_index(F.substring(part, F.length(role) + 2, F.length(part)), END, 1)
        return F.struct(unescape(F.replace(role, F.lit(BREAK), F.lit("\n"))).alias("role"),
                        unescape(text).alias("text"))

    parts = F.split(formatted, r"\Q" + START + r"\E")
    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format rows of ``conv_id, turn, role, text`` as one row for each conversation.

    Returns ``conv_id`` and ``segments``, an array of structs ``text, loss``:
    joined, the texts are the formatted conversation, and ``loss`` marks the
    texts of assistant turns, the part that a model learns to write.  Turns
    follow ``turn``, repeated ones also role and text.  Null roles and texts
    are empty; rows without conv_id form one conversation.  A conversation is
    one string in the result, so it must fit in a row (2 GB).
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    tries = [(role, text), (role, escape(text)),
             (F.replace(escape(role), F.lit("\n"), F.lit(BREAK)), escape(text))]
    source = F.array(F.struct(role.alias("role"), text.alias("text")))
    chosen = F.coalesce(
        *(F.when(parse(render(r, t)) == source, F.struct(r.alias("role"), t.alias("text"))) for r, t in tries),
        F.raise_error(F.lit("a turn does not parse back to its source")).cast("struct<role:string,text:string>"))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), chosen.alias("written"))
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "text", "written")))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(F.concat(F.lit(START), t.written.role, F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
        F.struct(t.written.text.alias("text"), (t.role == "assistant").alias("loss")),
        F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("loss")))))
    return rows.groupBy("conv_id").agg(ordered.alias("turns")).select("conv_id", segments.alias("segments"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescape(s.text)), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Counts and hashes read back from the output of ``format_conversations``.

    ``turns_sha256`` covers role, line break, text, line break of each parsed
    turn; ``loss_chars`` and ``loss_sha256`` cover the text under the loss mask.
    """
    read = conversations.select("conv_id", formatted_text(F.col("segments")).alias("formatted"),
                                loss_text(F.col("segments")).alias("loss"))
    return (read.withColumn("turns", parse(F.col("formatted")))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
                        t.role, F.lit("\n"), t.text, F.lit("\n"))), "").cast("binary"), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"),
                    F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
