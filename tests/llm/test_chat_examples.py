"""Exact round-trip tests for chat examples. All conversations are synthetic."""

import re
from collections import defaultdict
from random import Random

from pyspark.sql import functions as F

from newsgauge.llm.chat_examples import escape, build_chat_examples, unescape
from newsgauge.llm.corpus import CONVERSATIONS
from newsgauge.llm.queries import chat_round_trip
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, sha256_hex, make_df, stored

ADVERSARIAL_TOKENS = r"<| <|text|> <|role|> < | \ \ /s> s> [ INST] /INST]".split()
ADVERSARIAL_TOKENS += ["<|end|>\n", "\U0001f600"]


def test_builds_one_example_per_reply_with_loss_on_reply_only(spark):
    turns = enumerate(zip(["user", "assistant"] * 3, ["é?", "A", "</s>", "BB", "ok"]))
    df = make_df(spark, CONVERSATIONS, [(1, index, *turn) for index, turn in turns])
    first, second = build_chat_examples(df).orderBy("n_turns").collect()
    assert (
        first.text
        == "<|role|>user<|text|>é?<|end|>\n<|role|>assistant<|text|>A<|end|>\n"
    )
    assert second.text.startswith(first.text + "<|role|>user<|text|><\\/s><|end|>\n")
    assert [row.text[row.loss_start : row.loss_end] for row in (first, second)] == [
        "A",
        "BB",
    ]
    [unanswered] = (
        build_chat_examples(df, keep_unanswered=True).filter("is_whole").collect()
    )
    assert (unanswered.n_turns, unanswered.trainable, unanswered.loss_start) == (
        5,
        False,
        unanswered.loss_end,
    )


def test_escape_handles_all_special_tokens_and_is_reversible(spark):
    rng = Random(12)
    texts = [
        "".join(rng.choices([*ADVERSARIAL_TOKENS, "<SYS>>", "$1"], k=12))
        for _ in range(3000)
    ]
    texts.append("<" + "\\" * 50_000 + "|")
    escaped = escape(F.col("text"))
    df = spark.createDataFrame(zip(texts), "text string").select(
        escaped, unescape(escaped)
    )
    escaped_texts, restored_texts = zip(*df.collect())
    assert list(restored_texts) == texts
    assert not any(
        re.search(r"<\||</?s>|\[/?INST]|<<SYS>>", text) for text in escaped_texts
    )


def test_conversations_round_trip_through_examples(spark, sample_dir):
    rng = Random(13)
    rows = stored(sample_dir, CONVERSATIONS, *CONVERSATIONS.columns)
    for _ in range(900):
        conv_id = rng.choice(
            [-1, None, rng.randrange(-150, -1), rng.randrange(-150, -1)]
        )
        role = rng.choice(["user", "assistant", "assistant", "", None, "a<|text|>\n"])
        text = rng.choice(
            [*EDGE_CASE_TEXTS, *["".join(rng.choices(ADVERSARIAL_TOKENS, k=5))] * 6]
        )
        rows += [(conv_id, rng.choice([None, *range(9)]), role, text)] * rng.choice(
            [1, 1, 2]
        )
    rows.append((-200, 0, "assistant", "é" * 1_000_000))

    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))

    def build_expected_row(conv_id, turns: list) -> tuple:
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        replies = [text for *_, role, text in sorted(turns) if role == "assistant"]
        loss_text = "".join(replies)
        return (
            conv_id,
            len(turns),
            sha256_hex(transcript),
            len(loss_text),
            sha256_hex(loss_text),
            len(replies),
        )

    report = chat_round_trip(make_df(spark, CONVERSATIONS, rows))
    assert_same_rows(
        report.drop("formatted_chars"),
        [build_expected_row(*c) for c in conversations.items()],
    )
    assert "Python" not in get_physical_plan(report)


def test_empty_input_returns_no_rows(spark):
    assert chat_round_trip(make_df(spark, CONVERSATIONS, [])).collect() == []
