"""Tests for reply tree path selection and chat formatting, using synthetic conversations."""

import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from lotline.llm.chat_template import ChatTemplate
from lotline.llm.reply_trees import to_reply_chains, format_reply_trees
from tests.llm.texts import prose, with_conflicting_columns
from tests.support import configured, get_physical_plan, recorded_plans, table

MESSAGES_SCHEMA = "tree_id long, message_id long, parent_id long, score double, role string, text string"
TEMPLATE = ChatTemplate()


def collect_rendered_turns(rendered_df):
    turns = TEMPLATE.read_turns("formatted").alias("turns")
    loss_texts = TEMPLATE.read_loss_texts("formatted", "loss_spans").alias("learned")
    return rendered_df.select("*", turns, loss_texts).collect()


@pytest.mark.parametrize("crowded_messages", [1_000, 65])
def test_top_paths_match_brute_force_traversal(spark, crowded_messages):
    rng, rows = random.Random(3), []
    for tree_id, (size, max_lookback) in enumerate(
        [(1, 1), (70, 1), (60, 3), (80, 80)]
    ):
        for i in range(size):
            parent_id = rng.randrange(max(i - max_lookback, 0), i) if i else None
            role = rng.choice(["user", "assistant"])
            rows.append(
                (
                    tree_id,
                    i,
                    parent_id,
                    float(rng.randrange(3)),
                    role,
                    f"é{tree_id}.{i}",
                )
            )

    expected = {}
    rows_by_id = {row[:2]: row for row in rows}
    for tree_id in range(4):
        parent_ids = {row[2] for row in rows if row[0] == tree_id}
        paths = [
            [row] for row in rows if row[0] == tree_id and row[1] not in parent_ids
        ]
        for path in paths:
            while path[0][2] is not None:
                path.insert(0, rows_by_id[tree_id, path[0][2]])
        paths.sort(
            key=lambda p: (-sum(row[3] for row in p) / len(p), -len(p), p[-1][1])
        )
        for branch, path in enumerate(paths[:3], 1):
            expected[tree_id, branch] = [row[4:] for row in path]

    messages_df = with_conflicting_columns(table(spark, MESSAGES_SCHEMA, rows))
    actual = collect_rendered_turns(
        format_reply_trees(messages_df, branches=3, crowded_messages=crowded_messages)
    )
    assert {(row.tree_id, row.branch): row.turns for row in actual} == expected
    for row in actual:
        assert row.learned == [text for role, text in row.turns if role == "assistant"]


@pytest.mark.parametrize("crowded_messages", [1_000, 0])
def test_handles_orphans_cycles_duplicates_and_nulls(spark, crowded_messages):
    rows = [
        (1, 1, 99, None, None, None),
        (1, 2, 1, 1.0, "assistant", "worse"),
        *[(1, 2, 1, 2.0, "assistant", "</s>")] * 2,
        (2, 1, 2, 0.0, "user", "in a circle"),
        (2, 2, 1, 0.0, "user", "in a circle"),
        (2, 3, 2, 0.0, "user", "below a circle"),
        (3, 1, 1, 0.0, "user", "its own parent"),
        (None, 1, None, 0.0, "user", "no tree"),
        (4, None, None, 0.0, "user", "no id"),
    ]
    messages_df = table(spark, MESSAGES_SCHEMA, rows)
    assert format_reply_trees(
        messages_df, crowded_messages=crowded_messages
    ).collect() == [
        (1, 1, 2, 1.0, r"<s><|says|></s><s>assistant<|says|><\/s></s>", [(35, 5)])
    ]


def test_linear_conversations_preserve_all_rows(spark):
    long_text = prose(1, 200_000)
    turns = [
        ("user", "😀"),
        ("user", "😀"),
        ("assistant", long_text),
        ("a\n<s>", ""),
        ("user", "z"),
    ]
    rows = [(7, turn, *message) for turn, message in zip([0, 0, 4, 9, None], turns)]
    conversations_df = table(
        spark, "conv_id long, turn long, role string, text string", rows[::-1]
    )
    (actual,) = collect_rendered_turns(
        format_reply_trees(to_reply_chains(conversations_df))
    )
    assert (actual.turns, actual.learned) == (turns, [long_text])


def test_long_thread_with_missing_parent_is_not_truncated(spark):
    rows = [(1, i, i - 1, 1.0, "user", str(i)) for i in range(21)]
    (actual,) = collect_rendered_turns(
        format_reply_trees(table(spark, MESSAGES_SCHEMA, rows))
    )
    assert (actual.score, actual.turns) == (1.0, [row[4:] for row in rows])


def test_linear_conversation_text_is_scanned_and_shuffled_once(spark, corpus):
    chains_df = to_reply_chains(spark.read.parquet(f"{corpus}/conversations.parquet"))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with recorded_plans(spark) as intermediate_plans:
            rendered_df = format_reply_trees(chains_df)
        final_plan = get_physical_plan(rendered_df)
    text_scan_pattern = re.compile(r"FileScan parquet \[[^]]*text#")
    assert intermediate_plans and not any(
        map(text_scan_pattern.search, intermediate_plans)
    )
    plan_above_scan, _ = text_scan_pattern.split(final_plan)
    assert plan_above_scan.count("Exchange") == 1


def test_loss_mask_round_trips_for_long_conversation(spark):
    texts = [f"{turn}\r\n</s>" + "é😀x" * (turn % 97) for turn in range(60_000)]
    rows = [(1, turn, "assistant", text) for turn, text in enumerate(texts)]
    turns_df = table(spark, "conv_id long, turn long, role string, text string", rows)
    (actual,) = collect_rendered_turns(TEMPLATE.render(turns_df, ["conv_id"]))
    assert actual.learned == texts


def test_escaping_round_trips_and_leaves_no_control_strings(spark):
    fragments = ["<", "\\", "/s>", "s>", "[", "INST]", "|says|>", "x"]
    texts_df = table(
        spark, "text string", [("".join(p),) for p in product(fragments, repeat=4)]
    )
    escaped_df = texts_df.withColumn("escaped", TEMPLATE.escape("text"))
    for text, escaped, unescaped in escaped_df.select(
        "*", TEMPLATE.unescape(F.col("escaped"))
    ).collect():
        assert unescaped == text
        assert not any(control in escaped for control in TEMPLATE.controls)
        if not any(control in text.replace("\\", "") for control in TEMPLATE.controls):
            assert escaped == text


@pytest.mark.parametrize("control", ["<<SYS>>", "<s>x", "#", "<\\a"])
def test_rejects_ambiguous_control_strings(control):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(reserved=(control,))


def test_empty_input_returns_no_conversations(spark):
    assert format_reply_trees(table(spark, MESSAGES_SCHEMA, [])).collect() == []
