"""Chat formatting: one training example for each assistant turn.

An example holds all turns up to and including the reply it trains. Its text
marks every turn as ``<|turn|>role<|says|>text<|end|>``, and only the characters
of the last reply count towards the loss. Turns after the last reply, and
conversations without one, give an example that trains nothing, so no turn is
lost. Everything here is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"

# What follows the first character of a control string: this template's
# markers, and those of other common chat templates.
_CONTROL = r"\||/?s>|/?INST\]|/?SYS>>"


def escape(text: Column) -> Column:
    """Break up control strings: a backslash goes behind their first character.
    One that has backslashes there gets one more, so ``unescape`` restores any
    text."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_CONTROL})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_CONTROL})", "$1$2$3")


def training_examples(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                      text_col: str = "text") -> DataFrame:
    """``conv_id``, ``example`` (from 1), ``text``, ``loss_start`` (from 0) and
    ``loss_length`` in characters.

    Turns are ordered by ``turn``, those without a number first; equal numbers
    are ordered by role and text. A null role or text counts as empty, repeated
    rows are turns of their own, and rows without a conversation id form one
    conversation."""
    said = F.struct(F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                    F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    talks = turns.groupBy(F.col(conv_col).alias("conv_id")).agg(F.sort_array(F.collect_list(said)).alias("turns"))
    marked = F.transform("turns", lambda t: F.struct(
        (t["role"] == "assistant").alias("reply"), F.concat(F.lit(TURN), escape(t["role"]), F.lit(SAYS)).alias("head"),
        escape(t["text"]).alias("text")))
    last = F.size("turns")
    targets = F.filter(F.sequence(F.lit(1), last), lambda i: (i == last) | F.element_at("turns", i)["reply"])
    examples = (talks.select("conv_id", marked.alias("turns"))
                .select("conv_id", "turns", F.posexplode(targets).alias("example", "upto")))
    shown = F.array_join(F.transform(F.slice("turns", 1, F.col("upto")), lambda t: F.concat(t["head"], t["text"], F.lit(END))), "")
    target = F.element_at("turns", F.col("upto"))
    length = F.when(target["reply"], F.length(target["text"])).otherwise(0)
    return (examples.select("conv_id", (F.col("example") + 1).alias("example"), shown.alias("text"), length.alias("loss_length"))
            .select("conv_id", "example", "text",
                    (F.length("text") - len(END) - F.col("loss_length")).alias("loss_start"), "loss_length"))


def turns_of(text: Column) -> Column:
    """Read the turns back from an example: an array of (role, text)."""
    parts = F.split(text, r"<\|end\|>")
    parts = F.slice(parts, 1, F.size(parts) - 1)
    return F.transform(parts, lambda p: F.struct(
        unescape(F.regexp_extract(p, r"(?s)^<\|turn\|>(.*?)<\|says\|>", 1)).alias("role"),
        unescape(F.regexp_extract(p, r"(?s)<\|says\|>(.*)$", 1)).alias("text")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Check sums of what ``training_examples`` wrote, read back from its text:
    one row a conversation with its turns, the text under the loss mask and the
    characters of all its examples."""
    trained = unescape(F.expr("substring(text, loss_start + 1, loss_length)"))
    read = examples.groupBy("conv_id").agg(
        turns_of(F.max_by("text", "example")).alias("turns"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("example", trained.alias("text")))), lambda t: t["text"]), "").alias("trained"),
        F.sum(F.length("text").cast("long")).alias("formatted_chars"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                       "formatted_chars")
