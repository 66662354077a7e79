"""Chat formatting: one training example per assistant turn.

An example is everything said before an assistant turn, then that reply, and only
the reply is trained on.  ``target_examples`` writes every example out in full, which takes
space with the square of a conversation's replies.  The texts are prefixes of one another, so
``example_segments`` can hold the same examples in the space of the conversation: each row
stores only what its example adds to the one before.

Turns read ``[INST]role[/INST]text</s>``.  The same strings inside a role or text get a
backslash after their first character, which reading back removes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TARGET = "assistant"


def escape(text: Column) -> Column:
    """``text`` with its control strings broken up."""
    return F.regexp_replace(text, r"([\[<])(\\*)(/?INST\]|/s>)", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text given to ``escape``."""
    return F.regexp_replace(text, r"([\[<])\\(\\*)(/?INST\]|/s>)", "$1$2$3")


def example_segments(turns: DataFrame) -> DataFrame:
    """One row per assistant turn of ``turns`` (``conv_id, turn, role, text``), without its context.

    Returns ``conv_id, example, segment, has_reply, reply_start, reply_chars``: the formatted
    text since the previous example, and where in it the trained reply lies.  Turns after
    the last reply form a row without a reply.  Null roles and texts are empty; rows of
    equal ``turn`` follow role and text; repeated rows stay.
    """
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    replies = F.sum((F.col("role") == TARGET).cast("int")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    said = F.struct(F.col("place"), F.col("role"), escape(F.col("text")).alias("said"))
    parts = (
        rows.select("*", F.row_number().over(order).alias("place"), F.coalesce(replies, F.lit(0)).alias("example"))
        .groupBy("conv_id", "example")
        .agg(F.array_sort(F.collect_list(said)).alias("said"))
    )
    text = F.array_join(
        F.transform("said", lambda t: F.concat(F.lit("[INST]"), escape(t["role"]), F.lit("[/INST]"), t["said"], F.lit("</s>"))), ""
    )
    last = F.element_at("said", -1)
    reply = F.when(last["role"] == TARGET, F.length(last["said"])).otherwise(0)
    return parts.select(
        "conv_id", "example", text.alias("segment"), (last["role"] == TARGET).alias("has_reply"), reply.alias("reply_chars")
    ).withColumn(
        "reply_start", F.length("segment") - F.length(F.lit("</s>")) - F.col("reply_chars")
    )


def target_examples(turns: DataFrame) -> DataFrame:
    """One row per assistant turn of ``turns`` (``conv_id, turn, role, text``): ``conv_id, example, context, reply``.

    ``context`` holds all turns before the reply and the mark that opens it; ``reply`` is the
    text to train on.  Turns after the last reply, or a conversation without one, form a last
    row whose reply is null, so nothing said is lost.  Null roles and texts are empty; rows of
    equal ``turn`` follow role and text; repeated rows stay; an empty table gives no rows.
    """
    before = Window.partitionBy("conv_id").orderBy("example").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.array_join(F.collect_list("segment").over(before), "")
    return example_segments(turns).withColumn("earlier", earlier).select(
        "conv_id",
        "example",
        F.when(F.col("has_reply"), F.concat("earlier", F.expr("substring(segment, 1, reply_start)")))
        .otherwise(F.concat("earlier", "segment"))
        .alias("context"),
        F.when(F.col("has_reply"), F.expr("substring(segment, reply_start + 1, reply_chars)")).alias("reply"),
    )


def read_back(examples: DataFrame) -> DataFrame:
    """Per conversation, digests of the turns and of the trained text found in its examples.

    The last example holds the whole conversation; every example brings its own reply.
    """
    text = F.concat("context", F.coalesce(F.concat("reply", F.lit("</s>")), F.lit("")))
    whole = (
        examples.withColumn("text", text)
        .groupBy("conv_id")
        .agg(
            F.max_by("text", "example").alias("formatted"),
            F.array_sort(F.collect_list(F.struct("example", F.coalesce("reply", F.lit("")).alias("reply")))).alias("parts"),
            F.sum(F.length("text")).alias("size"),
        )
    )
    turns = F.split(F.expr("substring(formatted, 1, length(formatted) - 4)"), "</s>")
    role_and_text = F.transform(
        turns,
        lambda t: F.concat(
            unescape(F.regexp_extract(t, r"(?s)^\[INST\](.*?)\[/INST\]", 1)), F.lit("\n"),
            unescape(F.regexp_extract(t, r"(?s)^\[INST\].*?\[/INST\](.*)$", 1)), F.lit("\n"),
        ),
    )
    trained = F.transform("parts", lambda p: unescape(p["reply"]))
    return (
        whole.select("conv_id", role_and_text.alias("turns"), F.array_join(trained, "").alias("trained"), "size")
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join("turns", "").cast("binary"), 256).alias("turns_sha256"),
            F.length("trained").cast("long").alias("loss_chars"),
            F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
            F.col("size").cast("long").alias("formatted_chars"),
        )
    )
