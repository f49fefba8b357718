"""Tests for aggregating and rendering chat event logs. All conversations are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col

from scorekeep.llm.chat import ChatTemplate, format_chats
from tests.llm.support import capture_plan, generate_text, with_conflicting_columns

EVENT_LOG_SCHEMA = (
    "conv_id BIGINT, turn BIGINT, message_id BIGINT, seq BIGINT, kind STRING, role STRING, "
    "text STRING"
)


def collect_conversations(spark, events, template=ChatTemplate(), **options):
    """Format the events and return the turns and masked texts of each conversation."""
    events_df = with_conflicting_columns(
        spark.createDataFrame(events, EVENT_LOG_SCHEMA)
    )
    parts_df = format_chats(events_df, template, **options).orderBy("part")
    masked_col = template.masked_texts(col("formatted"), col("loss_spans"))
    conversations = {}
    parsed_df = parts_df.select(
        "conv_id", template.turns(parts_df.formatted), masked_col
    )
    for conv_id, turns, texts in parsed_df.collect():
        all_turns, all_texts = conversations.setdefault(conv_id, ([], []))
        all_turns += map(tuple, turns)
        all_texts += texts
    return conversations


def replay_in_order(events):
    messages = {}
    for conv_id, turn, _, _, kind, role, text in sorted(
        set(events), key=lambda event: event[3]
    ):
        _, prev_text, deleted = messages.get((conv_id, turn), (None, "", False))
        is_delta = kind == "delta"
        messages[conv_id, turn] = (
            role,
            prev_text * is_delta + text,
            deleted if is_delta else kind == "delete",
        )
    conversations = {}
    for (conv_id, _), (role, text, deleted) in sorted(messages.items()):
        if not deleted:
            conversations.setdefault(conv_id, ([], []))[0].append((role, text))
            conversations[conv_id][1].extend([text] * (role == "assistant"))
    return conversations


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("[TURN]", "[SAYS]", "[/TURN]", reserved=("</s>",))],
)
def test_out_of_order_events_with_control_strings_match_ordered_replay(spark, template):
    rng = random.Random(3)
    fragments = [
        *template.controls,
        "<",
        "[",
        "\\",
        "/s>",
        "/TURN]",
        "\n",
        "$1",
        "😀",
        "ok ",
    ]
    kinds = ["delta"] * 8 + ["start", "edit", "regenerate", "delete"]
    events = []
    for seq in range(3000):
        turn = rng.randrange(-5, 25)
        text = "".join(rng.choices(fragments, k=rng.randrange(4)))
        role = ["user", "assistant", f"tool{template.closing}\n"][turn % 3]
        events.append((rng.randrange(10), turn, 0, seq, rng.choice(kinds), role, text))
    events += events[::7]
    rng.shuffle(events)
    assert collect_conversations(
        spark, events, template, turns_per_part=4
    ) == replay_in_order(events)


def test_renders_escaped_text_and_loss_spans(spark):
    events = [
        (1, 0, 0, 0, "start", "user", "a</s>"),
        (1, 1, 0, 1, "start", "assistant", "[INST]"),
    ]
    (part,) = format_chats(spark.createDataFrame(events, EVENT_LOG_SCHEMA)).collect()
    assert part.formatted == r"<s>user<|says|>a<\/s></s><s>assistant<|says|>[\INST]</s>"
    assert [part.formatted[start:end] for start, end in part.loss_spans] == [r"[\INST]"]


def test_handles_nulls_ties_and_long_text(spark):
    long_text = generate_text(1, 100_000)
    events = [
        (None, None, 1, 1, "start", "assistant", long_text),
        (None, 0, 2, 2, "start", "user", "b"),
        (None, 0, 3, 3, "start", "user", "a"),
        (None, 0, 4, 4, "start", "user", "a"),
        (None, 1, None, None, "start", None, None),
        (None, 2, 5, 5, "start", "assistant", "draft"),
        (None, 2, 5, 6, "regenerate", None, None),
        (None, 2, 5, 7, None, None, "no kind"),
        (None, 2, 5, 8, "typing", None, "unknown kind"),
    ]
    user_turns = [("user", "a"), ("user", "a"), ("user", "b")]
    turns = [*user_turns, ("", ""), ("assistant", ""), ("assistant", long_text)]
    assert collect_conversations(spark, events) == {None: (turns, ["", long_text])}


def test_empty_log_returns_no_conversations(spark):
    assert collect_conversations(spark, []) == {}


def test_plan_has_one_shuffle_and_no_python_udfs(spark, capsys):
    plan = capture_plan(
        format_chats(
            spark.createDataFrame([(1, 1, 1, 1, "edit", "", "")], EVENT_LOG_SCHEMA)
        ),
        capsys,
    )
    assert plan.count("Exchange") == 1 and not re.search(
        "EvalPython|InPandas|InArrow", plan
    )


def test_rejects_control_strings_that_can_overlap():
    with pytest.raises(ValueError, match="confused"):
        ChatTemplate(reserved=("<<SYS>>",))
