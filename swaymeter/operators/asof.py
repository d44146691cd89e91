"""As-of join: match each row to the latest row of another table at or before its timestamp."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lead,
    row_number,
    shiftright,
    struct,
    unix_micros,
    zeroifnull,
)

from swaymeter.functions.time import MICROS, time_bucket_index
from swaymeter.operators.ordering import with_running_aggregate
from swaymeter.sources.scratch import materialize, materialize_with_max

# A slot is a time bucket of about 18 minutes.
SLOT_MICROS = 1 << 30
# Each join compares a left row with at most 2 ** FANOUT_BITS spans.
FANOUT_BITS = 6
_RUN_NO = "_run_no"


def count_rows_by_slot(df: DataFrame, by: str, on: str) -> DataFrame:
    """Count rows per key and time ``slot``, as ``n_rows``."""
    return df.groupBy(
        by, time_bucket_index(on, SLOT_MICROS / MICROS).alias("slot")
    ).agg(count("*").alias("n_rows"))


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: str,
    left_on: str,
    right_on: str,
    *,
    tie_break: str | None = None,
    require_key: bool = False,
    keys: DataFrame | None = None,
    census: DataFrame | None = None,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    Ties between right rows are resolved by the highest ``tie_break``. The right columns are null
    for unmatched rows; with ``require_key``, keys missing from the right side are dropped.
    ``keys``, a table with one row per key, is also inner-joined, at no extra cost on the left side.
    Pass the left side's :func:`count_rows_by_slot` result as ``census`` to avoid a scan.

    The left side is never grouped by key alone. Time is bucketed into slots, and each slot with left
    rows is split into spans, the validity intervals of the right rows. This allows an equi-join on
    key and slot, so a hot key is spread over as many tasks as it has slots. Slots with many spans use
    a tree search: rows first look up their run of consecutive spans in an index of only those slots.
    """
    right_cols = [name for name in right.columns if name != by]
    precedence = dict.fromkeys(
        [right_on, *([tie_break] if tie_break else []), *right_cols]
    )
    changes = (
        right.dropna(subset=[by, right_on])
        .groupBy(by, right_on)
        .agg(F.max(struct(*precedence)).alias("row"))
    )
    slots = (
        (count_rows_by_slot(left, by, left_on) if census is None else census)
        .select(by, "slot")
        .dropna()
    )

    events = materialize(_build_span_events(slots, changes))
    spans = _build_spans(events, by)
    if require_key:
        spans = spans.join(events.where("row IS NOT NULL").select(by).distinct(), by)
    spans, max_span_no = materialize_with_max(
        spans if keys is None else spans.join(keys, by), "span_no"
    )

    left_cols = [left[name] for name in left.columns]
    indexed = left
    for bits in reversed(range(FANOUT_BITS, max_span_no.bit_length(), FANOUT_BITS)):
        runs = materialize(_merge_spans_into_runs(spans, by, bits))
        indexed = _join_to_spans(indexed, runs, by, left_on, "left").select(
            *left_cols, zeroifnull(runs.span_no).alias(_RUN_NO)
        )
    return _join_to_spans(
        indexed,
        spans,
        by,
        left_on,
        "left" if keys is None and not require_key else "inner",
    ).select(
        *left_cols,
        *[spans.latest[name].alias(name) for name in right_cols],
        *[spans[name] for name in ([] if keys is None else keys.drop(by).columns)],
    )


def _build_span_events(slots: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the events that start a span: each change, with its ``row``, and the start of each slot."""
    by, time_col, _ = changes.columns
    slot = time_bucket_index(time_col, SLOT_MICROS / MICROS)
    start = unix_micros(time_col)
    change_events = changes.select(by, slot.alias("slot"), start.alias("start"), "row")
    return change_events.unionByName(
        slots.withColumn("start", col("slot") * SLOT_MICROS), allowMissingColumns=True
    )


def _build_spans(events: DataFrame, by: str) -> DataFrame:
    """Build spans for slots that have a slot-start event, each with the ``latest`` row as of the span's start."""
    # A slot-start event sorts before a change with the same timestamp.
    order = ["start", col("row").isNotNull()]
    events = with_running_aggregate(
        events,
        "latest",
        "max",
        col("row"),
        keys=[by],
        order=order,
        bucket=shiftright("slot", 8),
    )
    slot_window = Window.partitionBy(by, "slot").orderBy(*order)
    return events.select(
        by,
        "slot",
        "start",
        coalesce(
            lead("start").over(slot_window), (col("slot") + 1) * SLOT_MICROS
        ).alias("end"),
        "latest",
        row_number().over(slot_window).alias("span_no"),
        first(col("row").isNull()).over(slot_window).alias("opened"),
    ).where("opened")


def _merge_spans_into_runs(spans: DataFrame, by: str, bits: int) -> DataFrame:
    """Merge each run of ``2 ** bits`` spans into one span, omitting each slot's first (and usually only) run."""
    return (
        spans.where(col("span_no") >= 1 << bits)
        .groupBy(by, "slot", shiftright("span_no", bits).alias("span_no"))
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )


def _join_to_spans(
    df: DataFrame, spans: DataFrame, by: str, on: str, how: str
) -> DataFrame:
    """Join each row to the span containing its timestamp, searching only within its run if one is assigned."""
    time = unix_micros(df[on])
    slot = time_bucket_index(on, SLOT_MICROS / MICROS)
    conditions = [
        df[by] == spans[by],
        slot == spans.slot,
        spans.start <= time,
        time < spans.end,
    ]
    if _RUN_NO in df.columns:
        conditions.append(df[_RUN_NO] == shiftright(spans.span_no, FANOUT_BITS))
    return df.join(spans, conditions, how)
