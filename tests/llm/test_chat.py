"""Tests that each reply yields one example and conversations round-trip. Turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import chat
from shelfcast.llm.queries import audit_examples
from tests.llm.support import normalize_rows, with_extra_columns
from tests.support import create_df

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
EDGE_CASE_TURNS = [
    (1, 1, "assistant", "</s>[INST] ok [/INST]<|end|><|role|>user<|text|><\\|end|><"),
    (1, 0, "user", None),
    (1, 2, "user", "no answer follows"),
    (2, 0, "user", "never answered"),
    (3, None, "assistant", "🙂 last"),
    (3, 0, None, "|end|>\n"),
    (3, 5, "assistant", "twice"),
    (3, 5, "assistant", "twice"),
    (3, 5, "<|text|>", "a tie"),
    (None, 0, "assistant", ""),
    (4, 0, "assistant", "long " * 200_000),
    *((5, n, ["user", "assistant"][n % 2], f"turn {n}") for n in range(41)),
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_audit(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        turns = [turn[2:] for turn in sorted(turns)]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        target_text = "".join(text for role, text in turns if role == "assistant")
        yield conv_id, len(turns), sha256(transcript), len(target_text), sha256(
            target_text
        )


def test_each_reply_yields_one_example_with_prior_turns_as_context(spark):
    roles = ["user", "assistant", "user", "assistant", "user"]
    turns_df = create_df(
        spark, [(1, n, role, f"t{n}") for n, role in enumerate(roles)], SCHEMA
    )
    first, second = chat.expand_replies(turns_df).orderBy("example").collect()
    assert (
        first.text == "<|role|>user<|text|>t0<|end|><|role|>assistant<|text|>t1<|end|>"
    )
    assert second.text == first.text + first.text.replace("0", "2").replace("1", "3")
    assert [row.text[row.loss_start : row.loss_end] for row in (first, second)] == [
        "t1",
        "t3",
    ]
    assert (first.is_last, second.is_last) == (False, True)


@pytest.mark.parametrize("examples_per_task", [256, 2])
def test_edge_case_conversations_round_trip_for_any_task_size(spark, examples_per_task):
    turns_df = with_extra_columns(
        create_df(spark, EDGE_CASE_TURNS, SCHEMA), "end", "piece", "example"
    )
    audit_df = audit_examples(
        chat.expand_replies(turns_df.repartition(3), True, examples_per_task)
    )
    assert normalize_rows(row[:5] for row in audit_df.collect()) == normalize_rows(
        reference_audit(EDGE_CASE_TURNS)
    )


def test_escaping_removes_control_tokens_and_is_reversible(spark):
    rng = random.Random(0)
    parts = ["<", "[", "\\", "|", "/", "s>", "INST]", "x", "$1"]
    texts = [("".join(rng.choices(parts, k=8)),) for _ in range(3000)] + [
        ("a < b [c] \\n",)
    ]
    escaped = chat.escape(F.col("text"))
    df = create_df(spark, texts, "text string").select(
        "text", escaped, chat.unescape(escaped)
    )
    for text, escaped_text, restored in df.collect():
        assert restored == text and not re.search(r"<\||</?s>|\[/?INST\]", escaped_text)
    assert escaped_text == text


def test_plan_has_one_shuffle_and_no_python_udfs(spark, plan_of):
    plan = plan_of(
        audit_examples(
            chat.expand_replies(create_df(spark, EDGE_CASE_TURNS[:3], SCHEMA))
        )
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan
    assert chat.expand_replies(create_df(spark, [], SCHEMA)).collect() == []
