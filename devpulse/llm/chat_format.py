"""Chat transcripts as supervised examples: one example per assistant turn.

Every assistant turn becomes its own example: all turns before it are context
and only its own text is trainable. The markers below delimit turns; a text or
role that contains one of them has a backslash put inside it, which
``unescape`` takes out again, so the formatted text always parses back.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BEGIN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
# Strings that chat templates read as control: <|...|> markers, <s>, </s>, [INST] and [/INST].
_CONTROL = r"\|(?:turn|says|end|im_start|im_end|endoftext|startoftext|system|user|assistant)\||/?s>|/?INST\]"
_PLAIN = rf"([<\[])(\\*)({_CONTROL})"
_ESCAPED = rf"([<\[])\\(\\*)({_CONTROL})"


def escape(text: Column) -> Column:
    """``text`` with a backslash inside every control string (one more where some are there already)."""
    return F.regexp_replace(text, _PLAIN, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def prefix_target_examples(conversations: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                           role: str = "role", text: str = "text", target_role: str = "assistant") -> DataFrame:
    """One row per assistant turn, plus one untrained row for turns after the last of them.

    Columns: the conversation id; ``example`` (position of its last turn, from
    1); ``formatted`` (context and reply); ``loss_start`` and ``loss_chars``,
    the code points of ``formatted`` that are trainable (start from 1, length
    0 in the untrained row); ``complete``, true in the one example that holds
    the whole conversation.

    Rows are ordered by turn, then role, then text, a NULL first; a NULL role
    or text counts as empty; repeated rows are repeated turns; rows whose
    conversation id is NULL form one conversation. Other columns are ignored.
    """
    rows = conversations.select(
        F.col(conversation).alias("conv"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    head = F.concat(F.lit(BEGIN), escape(F.col("role")), F.lit(SAYS))
    body = escape(F.col("text"))
    rows = rows.select("*", head.alias("head"), body.alias("body"))
    rows = rows.withColumn("rendered", F.concat("head", "body", F.lit(END)))
    in_order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.select(
        "conv", "rendered", F.row_number().over(in_order).alias("at"),
        F.sum(F.length("rendered").cast("long")).over(so_far).alias("stop"),
        F.length("body").alias("chars"), (F.col("role") == target_role).alias("target"))
    span = F.struct(F.col("at").alias("example"), F.col("stop"), F.col("chars"), F.col("target"))
    whole = placed.groupBy("conv").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "rendered"))), lambda t: t["rendered"]),
                     "").alias("full"),
        F.max(span).alias("last"), F.collect_list(F.when(F.col("target"), span)).alias("targets"))
    spans = F.when(F.col("last.target"), F.col("targets")).otherwise(F.array_append("targets", F.col("last")))
    examples = whole.select("conv", "full", "last", F.explode(spans).alias("s"))
    marker = len(END)
    return examples.select(
        F.col("conv").alias(conversation), F.col("s.example").alias("example"),
        F.substring(F.col("full"), F.lit(1), F.col("s.stop").cast("int")).alias("formatted"),
        (F.col("s.stop") - marker - F.col("s.chars") + 1).alias("loss_start"),
        F.when(F.col("s.target"), F.col("s.chars")).otherwise(0).cast("long").alias("loss_chars"),
        (F.col("s.example") == F.col("last.example")).alias("complete"))


def transcript_digests(examples: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Read examples back into one row per conversation: turn count and SHA-256 digests of turns and targets.

    ``turns_sha256`` covers role, newline, text, newline of every turn;
    ``loss_sha256`` covers the trainable texts, unescaped, one after another;
    ``formatted_chars`` counts the code points of all examples.
    """
    loss = unescape(F.substring(F.col("formatted"), F.col("loss_start").cast("int"), F.col("loss_chars").cast("int")))
    rows = examples.select(
        F.col(conversation).alias("conv"), F.when(F.col("complete"), F.col("formatted")).alias("whole"),
        F.struct("example", F.when(F.col("loss_chars") > 0, loss).otherwise("").alias("said")).alias("loss"),
        F.length("formatted").cast("long").alias("chars"))
    each = rows.groupBy("conv").agg(F.max("whole").alias("whole"), F.sort_array(F.collect_list("loss")).alias("loss"),
                                    F.sum("chars").alias("formatted_chars"))
    turns = F.split(F.regexp_replace("whole", r"<\|end\|>\z", ""), r"<\|end\|>")
    said = F.array_join(F.transform("loss", lambda x: x["said"]), "")

    def plain(t: Column) -> Column:
        parts = F.split(F.substring(t, F.lit(len(BEGIN) + 1), F.length(t)), r"<\|says\|>")
        return F.concat(unescape(parts[0]), F.lit("\n"), unescape(parts[1]), F.lit("\n"))

    return each.select("conv", turns.alias("turns"), said.alias("said"), "formatted_chars").select(
        F.col("conv").alias(conversation), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", plain), "").cast("binary"), 256).alias("turns_sha256"),
        F.length("said").cast("long").alias("loss_chars"), F.sha2(F.col("said").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars")
