"""Conversations as training examples: one for each reply, with all earlier turns as its context.

A turn is written ``<|role|>user<|text|>Hello<|end|>``. Everything here is made of SQL functions.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.session import shuffle_partitions

ROLE = "<|role|>"
TEXT = "<|text|>"
END = "<|end|>"

# The first character of a control string, however often it has been escaped. Control strings are
# whatever starts with "<|", and <s>, </s>, [INST] and [/INST], which common tokenizers reserve.
_CONTROL_TOKEN_PATTERN = r"(<(?=\\*(?:\||/?s>))|\[(?=\\*/?INST\]))"


def escape(text: Column) -> Column:
    """Disarm control strings by a backslash after their first character; all else stays."""
    return F.regexp_replace(text, _CONTROL_TOKEN_PATTERN, r"$1\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, _CONTROL_TOKEN_PATTERN + r"\\", "$1")


def expand_replies(
    turns: DataFrame, keep_unanswered: bool = False, examples_per_task: int = 256
) -> DataFrame:
    """One example for each assistant turn among the rows of ``conv_id, turn, role, text``.

    Returns ``conv_id``, the ``example``'s number from 0, ``is_last`` and ``text``: the formatted
    conversation up to the end of that reply. Only the characters from ``loss_start`` up to
    ``loss_end``, the reply's own text, are to be trained on. With ``keep_unanswered``, turns after
    the last reply make one more example, with nothing to train on, so that no turn is lost.

    Every row is a turn, repeated ones too. A null ``turn`` comes last, and ties are ordered by role
    and text. A null role or text is empty, and rows with a null ``conv_id`` are one conversation.
    Other columns are dropped, nothing is truncated, and an empty table gives no example.

    A conversation's last example holds all of it, so it must fit one value. Its examples together
    grow with the square of its length. They are made only after the shuffle, and a conversation
    with more than ``examples_per_task`` of them is spread over several tasks.
    """
    transcripts = _format_transcripts(turns, keep_unanswered)
    lengths = turns.groupBy("conv_id").agg(
        F.count_if(_is_assistant_turn()).alias("replies")
    )
    blocks = transcripts.withColumn("first", F.lit(0))
    if not lengths.filter(F.col("replies") >= examples_per_task).isEmpty():
        is_long = F.size("targets") > examples_per_task
        firsts = F.sequence(F.lit(0), F.size("targets") - 1, F.lit(examples_per_task))
        dealt = (
            transcripts.filter(is_long)
            .withColumn("first", F.explode(firsts))
            .withColumn(
                "targets", F.slice("targets", F.col("first") + 1, examples_per_task)
            )
            .repartition(shuffle_partitions(turns.sparkSession), "conv_id", "first")
        )
        blocks = blocks.filter(~is_long).unionByName(dealt)
    return blocks.select("*", F.posexplode("targets").alias("place", "target")).select(
        "conv_id",
        (F.col("first") + F.col("place")).alias("example"),
        (F.col("first") + F.col("place") + 1 == F.col("n_examples")).alias("is_last"),
        F.left("transcript", "target.end").alias("text"),
        "target.loss_start",
        "target.loss_end",
    )


def parse_turns(text: Column) -> Column:
    """The ``role`` and ``text`` of each turn of a formatted example, as they were given."""

    def parse(turn: Column) -> Column:
        role = F.substr(F.substring_index(turn, TEXT, 1), F.lit(len(ROLE) + 1))
        said = F.substring_index(turn, TEXT, -1)
        return F.struct(unescape(role).alias("role"), unescape(said).alias("text"))

    return F.transform(F.array_remove(F.split(text, re.escape(END)), ""), parse)


def extract_target_text() -> Column:
    """The text under an example's loss mask, as it was given."""
    start = F.col("loss_start")
    return unescape(F.substr("text", start + 1, F.col("loss_end") - start))


def _format_transcripts(turns: DataFrame, keep_unanswered: bool) -> DataFrame:
    """Each conversation formatted once, with the ``targets`` at which its examples end."""
    filled = turns.select("conv_id", "turn", "role", "text").fillna(
        "", ["role", "text"]
    )
    in_order = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    written = filled.select(
        "conv_id",
        F.row_number().over(in_order).alias("number"),
        F.lead(F.lit(False), 1, True).over(in_order).alias("is_final"),
        _is_assistant_turn().alias("is_reply"),
        "role",
        "text",
    ).withColumn("text", escape(F.col("text")))
    piece = F.concat(
        F.lit(ROLE), escape(F.col("role")), F.lit(TEXT), "text", F.lit(END)
    )
    so_far = Window.partitionBy("conv_id").orderBy("number")
    placed = written.withColumn("piece", piece).withColumn(
        "end", F.sum(F.length("piece")).over(so_far).cast("int")
    )
    loss_end = F.col("end") - len(END)
    loss_start = loss_end - F.when(F.col("is_reply"), F.length("text")).otherwise(0)
    target = F.struct("end", loss_start.alias("loss_start"), loss_end.alias("loss_end"))
    ends_example = F.col("is_reply") | (F.col("is_final") & keep_unanswered)
    pieces = F.sort_array(F.collect_list(F.struct("number", "piece")))["piece"]
    return (
        placed.groupBy("conv_id")
        .agg(
            F.concat_ws("", pieces).alias("transcript"),
            F.sort_array(F.collect_list(F.when(ends_example, target))).alias("targets"),
        )
        .withColumn("n_examples", F.size("targets"))
    )


def _is_assistant_turn() -> Column:
    return F.col("role") == "assistant"
