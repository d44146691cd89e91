"""All conversations in these tests are synthetic."""

import random
import re

from pyspark.sql.functions import lit

from swaymeter.llm.chat import (
    KINDS,
    replay_events,
    format_event_log,
    parse_turns,
    render_conversations,
    unescape,
)
from swaymeter.sources.tables import create_small_dataframe
from tests.llm.corpus import get_formatted_plan, collect_sorted_records
from tests.support import collect_sorted_rows

EVENTS_SCHEMA = "conv_id bigint, seq bigint, message_no bigint, kind string, role string, text string"
MESSAGES_SCHEMA = "conv_id bigint, message_no bigint, role string, text string"


def replayed(log: list[tuple]) -> list[tuple]:
    """Apply one conversation's events sequentially and return the resulting messages."""
    messages = {}
    for conv_id, _, message_no, kind, role, text in log:
        if kind == "regenerate":
            messages = {
                other_no: message
                for other_no, message in messages.items()
                if other_no < message_no
            }
        if kind == "delete":
            del messages[message_no]
        else:
            messages[message_no] = (
                conv_id,
                message_no,
                role,
                messages[message_no][3] + text if kind == "delta" else text,
            )
    return sorted(messages.values())


def test_out_of_order_and_duplicate_events_match_sequential_replay(spark):
    rng, events, expected = random.Random(0), [], []
    for conv_id in range(30):
        log = []
        for seq in range(80):
            active_numbers = [message_no for _, message_no, _, _ in replayed(log)]
            kind = rng.choices(KINDS, [8, 8, 2, 1, 1])[0] if active_numbers else "open"
            message_no = (
                max(active_numbers, default=-1) + 1
                if kind == "open"
                else rng.choice(active_numbers[-6:])
            )
            log.append(
                (
                    conv_id,
                    seq,
                    message_no,
                    kind,
                    ["user", "assistant"][message_no % 2],
                    f"{seq} ",
                )
            )
        events += log + rng.sample(log, 20)
        expected += replayed(log)
    rng.shuffle(events)
    assert (
        collect_sorted_rows(
            replay_events(
                create_small_dataframe(spark, events, EVENTS_SCHEMA).repartition(3),
                part_messages=4,
            )
        )
        == expected
    )


def test_escaping_prevents_turn_injection_and_loss_mask_covers_assistant_turns(spark):
    rng = random.Random(1)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<",
        "|",
        "\\",
        "n",
        "\n",
        "<\\|",
        "😀",
        "assistant",
    ]
    turns = [
        (
            rng.choice(["user", "assistant", "".join(rng.choices(fragments, k=3))]),
            "".join(rng.choices(fragments, k=n % 9)),
        )
        for n in range(300)
    ]
    turns.append(("assistant", "long " * 100_000))
    messages = create_small_dataframe(
        spark, [(1, n, *turn) for n, turn in enumerate(turns)], MESSAGES_SCHEMA
    )
    parts = collect_sorted_records(
        render_conversations(messages.repartition(3), part_messages=50), "part"
    )
    loss_texts = [
        unescape(part["text"][span["start"] : span["end"]])
        for part in parts
        for span in part["loss_spans"]
    ]
    assert [part["n_turns"] for part in parts] == [50] * 6 + [1]
    assert list(parse_turns("".join(part["text"] for part in parts))) == turns
    assert loss_texts == [text for role, text in turns if role == "assistant"]


def test_renders_chat_template_with_loss_spans(spark):
    log = [
        (1, 1, 0, "open", "user", "Hi"),
        (1, 2, 1, "open", "assistant", "a"),
        (1, 3, 1, "delta", None, "<|b"),
    ]
    (row,) = collect_sorted_records(
        format_event_log(create_small_dataframe(spark, log, EVENTS_SCHEMA)), "conv_id"
    )
    assert (
        row["text"]
        == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\na<\\|b<|im_end|>\n"
    )
    assert row["loss_spans"] == [{"start": 52, "end": 57}]


def test_text_is_shuffled_only_once(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    formatted = format_event_log(
        create_small_dataframe(spark, [(1, 1, 0, "open", "user", "Hi")], EVENTS_SCHEMA)
    )
    shuffle_inputs = re.findall(
        r"Exchange\nInput \[\d+\]: (.*)", get_formatted_plan(formatted)
    )
    assert (
        sum(
            bool(re.search("text|steps|body|buf", columns))
            for columns in shuffle_inputs
        )
        == 1
    )


def test_replay_handles_nulls_ties_and_empty_log(spark):
    log = [
        (None, 1, 0, "delta", None, None),
        (1, None, 0, "open", "user", "x"),
        (1, 1, None, "open", "user", "x"),
    ]
    log += [(1, 1, 0, None, "user", "x"), (1, 1, 0, "like", "user", "x")]
    log += [
        (2, 5, 0, "delta", "user", "c"),
        (2, 5, 0, "delta", "user", "b"),
        (2, 5, 0, "open", "user", "z"),
    ]
    events = create_small_dataframe(spark, log, EVENTS_SCHEMA).withColumns(
        {name: lit(7) for name in ("steps", "part", "conversation")}
    )
    assert collect_sorted_rows(replay_events(events)) == [
        (None, 0, "", ""),
        (2, 0, "user", "zbc"),
    ]
    assert format_event_log(events.limit(0)).count() == 0


def test_rendering_handles_nulls_ties_extra_columns_and_empty_input(spark):
    rows = [(1, 0, "user", "b"), (1, 0, "user", "a"), (1, 0, None, None)]
    rows += [(1, None, "user", "c"), (None, 0, "user", "d")]
    messages = create_small_dataframe(spark, rows, MESSAGES_SCHEMA).withColumn(
        "part", lit("mine")
    )
    rendered = collect_sorted_rows(
        render_conversations(messages).select("conv_id", "part", "text")
    )
    assert [
        (conv_id, part, list(parse_turns(text))) for conv_id, part, text in rendered
    ] == [
        (None, 0, [("user", "d")]),
        (1, None, [("user", "c")]),
        (1, 0, [("", ""), ("user", "a"), ("user", "b")]),
    ]
    assert render_conversations(messages.limit(0)).count() == 0
