"""Format conversations as training examples, one per assistant turn, using only Spark built-ins.

Each turn is formatted as ``<|role|>ROLE<|text|>TEXT<|end|>`` plus a newline. Anything in a role or
text that resembles a control token, even if already escaped, gets a backslash after its first
character. This prevents turn injection and keeps the escaping reversible.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsgauge.llm.corpus import select_columns, sanitize_text

ROLE_MARK = "<|role|>"
TEXT_MARK = "<|text|>"
END_MARK = "<|end|>\n"

# Long conversations are split across tasks in chunks of this many examples.
EXAMPLES_PER_TASK = 32

# Matches after a control token's opening bracket. Covers our tokens and those of common tokenizers.
_CONTROL_TOKEN_LOOKAHEAD = r"(?=\\*+(?:\||/?s>|/?SYS>>|/?INST\]))"


def escape(text: Column) -> Column:
    """Escape all control tokens in the text."""
    return F.regexp_replace(text, rf"([<\[]){_CONTROL_TOKEN_LOOKAHEAD}", r"$1\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, rf"([<\[])\\{_CONTROL_TOKEN_LOOKAHEAD}", "$1")


def _format_turn(turn: Column) -> Column:
    role = escape(turn["role"])
    text = escape(turn["text"])
    return F.concat(F.lit(ROLE_MARK), role, F.lit(TEXT_MARK), text, F.lit(END_MARK))


def parse_turns(example: Column) -> Column:
    """Parse a formatted example back into its original ``(role, text)`` turns."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(F.substring_index(turn, TEXT_MARK, 1), ROLE_MARK, -1)
        text = F.substring_index(turn, TEXT_MARK, -1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(
        F.array_remove(F.split(example, re.escape(END_MARK)), ""), parse_turn
    )


def loss_mask_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(F.expr("substring(text, loss_start + 1, loss_end - loss_start)"))


def _group_conversations(
    turns: DataFrame, target_role: str, keep_unanswered: bool
) -> DataFrame:
    """Collect each conversation's ``formatted`` turns and the ``targets`` that end its examples."""
    sortable_turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )

    def build_target(turn: Column, index: Column) -> Column:
        return F.struct(
            (index + 1).alias("n_turns"),
            (turn["role"] == target_role).alias("trainable"),
            (index + 1 == F.size("turns")).alias("is_whole"),
        )

    def should_keep(target: Column) -> Column:
        return target["trainable"] | (target["is_whole"] & F.lit(keep_unanswered))

    return (
        select_columns(turns, "conv_id", "turn", "role", "text")
        .groupBy("conv_id")
        .agg(
            F.sort_array(F.collect_list(sortable_turn)).alias("turns"),
            F.count("*").alias("length"),
        )
        .select(
            "conv_id",
            "length",
            F.transform("turns", _format_turn).alias("formatted"),
            F.filter(F.transform("turns", build_target), should_keep).alias("targets"),
        )
    )


def _split_long_conversations(conversations: DataFrame) -> DataFrame:
    """Repartition long conversations by chunks of targets, as their output grows quadratically."""
    chunks_sql = (
        f"transform(sequence(1, greatest(1, size(targets)), {EXAMPLES_PER_TASK}),"
        f" first -> slice(targets, first, {EXAMPLES_PER_TASK}))"
    )
    is_long = F.col("length") > 2 * EXAMPLES_PER_TASK
    chunked = (
        conversations.filter(is_long)
        .selectExpr(
            "conv_id", "formatted", f"posexplode({chunks_sql}) AS (run, targets)"
        )
        .withColumn(
            "formatted", F.expr("slice(formatted, 1, array_max(targets.n_turns))")
        )
        .repartition("conv_id", "run")
    )
    return (
        conversations.filter(~is_long).drop("length").unionByName(chunked.drop("run"))
    )


def build_chat_examples(
    turns: DataFrame, target_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Build one example per ``target_role`` turn from ``(conv_id, turn, role, text)`` rows.

    Each example has ``conv_id``, ``n_turns`` and the formatted ``text`` of the first ``n_turns``
    turns. The loss mask covers only the last turn's text: code points ``[loss_start, loss_end)``.
    ``is_whole`` flags examples that contain the full conversation. With ``keep_unanswered``, a
    conversation that ends on another role also yields a full example, with an empty mask and
    ``trainable`` set to false, so that no turn is lost.

    Each conversation is collected into one row, no larger than its last example, and is never
    truncated. Null roles and texts become empty strings. Turns are sorted by number (nulls last),
    then role and text, and are not deduplicated. Rows with a null ``conv_id`` form one
    conversation. Empty input produces empty output. Extra columns are ignored.
    """
    examples = (
        _split_long_conversations(
            _group_conversations(turns, target_role, keep_unanswered)
        )
        .select("conv_id", "formatted", F.inline("targets"))
        .withColumn("text", F.expr("concat_ws('', slice(formatted, 1, n_turns))"))
        .withColumn("loss_end", F.length("text") - len(END_MARK))
    )
    terminated_reply = F.substring_index(
        F.expr("formatted[n_turns - 1]"), TEXT_MARK, -1
    )
    mask_len = F.when(
        F.col("trainable"), F.length(terminated_reply) - len(END_MARK)
    ).otherwise(0)
    return examples.withColumn("loss_start", F.col("loss_end") - mask_len).select(
        "conv_id", "n_turns", "text", "loss_start", "loss_end", "trainable", "is_whole"
    )
