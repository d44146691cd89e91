"""Convert a chat service's event log into training text with a loss mask.

The log has one row per event: ``conv_id``, ``seq`` (its order in the conversation), ``message_no`` (the position of
the message it applies to), ``kind``, ``role`` and ``text``. The event kinds are:

- ``open``: start a message from ``role`` with ``text``
- ``delta``: append streamed ``text`` to the message
- ``edit``: replace the message's content with ``text``
- ``regenerate``: restart the message with ``text`` and discard any later messages opened so far
- ``delete``: remove the message
"""

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    expr,
    greatest,
    isnotnull,
    length,
    lit,
    replace,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from swaymeter.llm.text import null_to_empty

OPEN, DELTA, EDIT, REGENERATE, DELETE = KINDS = (
    "open",
    "delta",
    "edit",
    "regenerate",
    "delete",
)
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Split conversations into parts of this many message numbers so that no task holds all of a very long conversation.
MESSAGES_PER_PART = 256

_MESSAGE_COLUMNS = ("message_no", "role", "text")
_EVENT_COLUMNS = ("seq", "kind", *_MESSAGE_COLUMNS)
# Order matters. After escaping, no text contains "<|" and no role contains a newline.
_TEXT_ESCAPES = (("\\", "\\\\"), ("<|", "<\\|"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", "\\n"))


def replay_events(
    events: DataFrame, part_messages: int = MESSAGES_PER_PART
) -> DataFrame:
    """Replay the log and return the final messages: ``conv_id``, ``message_no``, ``role`` and ``text``.

    Events are deduplicated. Distinct events with the same ``seq`` are applied in ``KINDS`` order, then by role and
    text. Null text is treated as empty. A message takes its last non-null role (empty if there is none) and does not
    require an ``open`` event. Events with a null ``seq`` or ``message_no``, or a null or unknown kind, are dropped.
    Rows with a null ``conv_id`` form one conversation. Other columns are ignored. An empty log yields no messages.
    """
    return _replay(_assign_parts(events, _EVENT_COLUMNS, part_messages)).select(
        "part.conv_id", *_MESSAGE_COLUMNS
    )


def render_conversations(
    messages: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    part_messages: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Render each conversation as ChatML, with ``<|im_start|>role\\ntext<|im_end|>\\n`` per turn.

    Returns ``conv_id``, ``part``, ``n_turns``, ``text`` and ``loss_spans``: the zero-based ``start`` and ``end`` code
    point offsets of the message bodies from ``loss_roles``. Concatenate the parts in order to get a full conversation;
    nearly all have a single part. Backslashes and ``<|`` inside a turn are escaped to prevent turn marker injection,
    and :func:`parse_turns` recovers the turns exactly. Null roles and texts are treated as empty, texts are never
    split or truncated, and messages with the same ``message_no`` are ordered by role and text.
    """
    return _render(_assign_parts(messages, _MESSAGE_COLUMNS, part_messages), loss_roles)


def format_event_log(
    events: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    part_messages: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Combine :func:`replay_events` and :func:`render_conversations`, shuffling the texts only once."""
    return _render(
        _replay(_assign_parts(events, _EVENT_COLUMNS, part_messages)), loss_roles
    )


def unescape(text: str) -> str:
    return re.sub(
        r"\\([\\|n])", lambda match: "\n" if match[1] == "n" else match[1], text
    )


def parse_turns(text: str) -> Iterator[tuple[str, str]]:
    """Yield the role and text of each turn in a rendered conversation."""
    for turn in text.split(TURN_START)[1:]:
        role, _, body = turn.removesuffix(TURN_END).partition("\n")
        yield unescape(role), unescape(body)


def _assign_parts(
    df: DataFrame, columns: Sequence[str], part_messages: int
) -> DataFrame:
    part = struct("conv_id", expr(f"message_no DIV {part_messages:d}").alias("part"))
    return df.select(part.alias("part"), *columns)


def _replay(events: DataFrame) -> DataFrame:
    kind, steps = col("kind"), col("steps")
    events = events.where(
        isnotnull("seq") & isnotnull("message_no") & kind.isin(*KINDS)
    )
    kind_no = array_position(lit(list(KINDS)), kind).alias("kind_no")
    step = struct("seq", kind_no, "kind", "role", null_to_empty("text").alias("text"))

    def get_last_event(*kinds: str) -> Column:
        return try_element_at(
            F.filter(steps, lambda step: step.kind.isin(*kinds)), lit(-1)
        )

    def get_prior_regeneration(window: WindowSpec) -> Column:
        return F.max("regenerated_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    # The final text is the last non-delta event's text followed by all subsequent deltas.
    start_pos = array_max(
        transform(steps, lambda step, i: when(step.kind != DELTA, i + 1).otherwise(1))
    )
    messages = (
        events.repartition("part")
        .groupBy("part", "message_no")
        .agg(sort_array(collect_set(step)).alias("steps"))
        .select(
            "part",
            "message_no",
            null_to_empty(try_element_at(array_compact(steps.role), lit(-1))).alias(
                "role"
            ),
            concat_ws("", F.slice(steps.text, start_pos, size(steps))).alias("text"),
            get_last_event(OPEN, EDIT, REGENERATE, DELETE)
            .kind.eqNullSafe(DELETE)
            .alias("is_deleted"),
            coalesce(get_last_event(OPEN, REGENERATE).seq, steps[0].seq).alias(
                "begun_at"
            ),
            get_last_event(REGENERATE).seq.alias("regenerated_at"),
        )
    )
    # The only state a part needs from earlier parts is the seq of their latest regeneration.
    earlier_parts_regen_seq = get_prior_regeneration(
        Window.partitionBy("part.conv_id").orderBy("part.part")
    )
    inherited = (
        events.groupBy("part")
        .agg(F.max(when(kind == REGENERATE, col("seq"))).alias("regenerated_at"))
        .select("part", earlier_parts_regen_seq.alias("inherited"))
        .where("inherited IS NOT NULL")
    )
    same_part_regen_seq = get_prior_regeneration(
        Window.partitionBy("part").orderBy("message_no")
    )
    return (
        messages.join(inherited, "part", "left")
        .withColumn("abandoned_until", greatest("inherited", same_part_regen_seq))
        .where(
            "NOT is_deleted AND (abandoned_until IS NULL OR begun_at > abandoned_until)"
        )
    )


def _render(messages: DataFrame, loss_roles: Sequence[str]) -> DataFrame:
    role = null_to_empty("role")
    turns = col("turns")
    header = concat(lit(TURN_START), _escape(role, _ROLE_ESCAPES), lit("\n")).alias(
        "head"
    )
    body = _escape(null_to_empty("text"), _TEXT_ESCAPES).alias("body")
    turn_window = Window.partitionBy("part").orderBy("message_no", "head", "body")
    total_length = F.sum(length("head") + length("body") + len(TURN_END))
    end = total_length.over(
        turn_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - len(TURN_END)
    span = when(
        col("has_loss"), struct((col("end") - length("body")).alias("start"), "end")
    )
    turn = struct(
        "end", concat("head", "body", lit(TURN_END)).alias("text"), span.alias("span")
    )
    return (
        messages.select(
            "part", "message_no", header, body, role.isin(*loss_roles).alias("has_loss")
        )
        .withColumn("end", end)
        .groupBy("part")
        .agg(count("*").alias("n_turns"), sort_array(collect_list(turn)).alias("turns"))
        .withColumns(
            {"text": concat_ws("", turns.text), "loss_spans": array_compact(turns.span)}
        )
        .select("part.*", "n_turns", "text", "loss_spans")
    )


def _escape(text: Column, escapes: Sequence[tuple[str, str]]) -> Column:
    for raw, escaped in escapes:
        text = replace(text, lit(raw), lit(escaped))
    return text
