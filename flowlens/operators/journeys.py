"""Journey flow: what clients do in the steps after an anchor event, or before it.

A client's events are ordered by time with a unique tiebreak. Runs of the same
event collapse to their first row, and each client's first row is lost by the
collapse rule (its predecessor is missing, so "differs from the previous event"
is not true); ``keep_first=True`` keeps it. Null names and the row after a null
are dropped for the same reason. After the collapse, every anchor row that is
followed by ``depth`` rows of the same client, none of them an anchor, starts a
path ``anchor, x_2, y_3, ...``; read backwards, ``depth`` non-anchor rows
followed by an anchor give a lead-up path ``x_1, y_2, ..., anchor``. Node names
carry their layer, which keeps the graph acyclic, and every layer's link
weights sum to the number of paths.

All steps are built on :mod:`flowlens.operators.sequence`, so no client's
history has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.operators.sequence import in_order, neighbours


@dataclass(frozen=True)
class EventSequence:
    """Column roles of an event sequence: key columns, event name, time and unique tiebreak.

    ``copies`` says that an event can come several times as equal rows, which then count once.
    """

    by: tuple[str, ...]
    event: str
    time: str
    tiebreak: str
    copies: bool = False

    @property
    def order(self) -> list[str]:
        return [*self.by, self.time, self.tiebreak]


TRACKER = EventSequence(by=("clid",), event="event_name", time="derived_tstamp", tiebreak="row_id")


def _is(c: Column, anchor: str) -> Column:
    return F.coalesce(c == F.lit(anchor), F.lit(False))


def with_previous_event(
    df: DataFrame,
    seq: EventSequence = TRACKER,
    anchor: str = "boot",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``former_event``, ``is_target`` (1 for the anchor) and ``former_target``.

    The former columns are null on a key's first row.
    """
    near = neighbours(in_order(df, seq.order, num_partitions, seq.copies), seq.by, [seq.event], [-1], {-1: "_prev"})
    prev = F.col("_prev")
    return near.select(
        *[c for c in df.columns],
        prev.getField(seq.event).alias("former_event"),
        F.when(_is(F.col(seq.event), anchor), 1).otherwise(0).alias("is_target"),
        F.when(prev.isNotNull(), F.when(_is(prev.getField(seq.event), anchor), 1).otherwise(0)).alias("former_target"),
    )


def collapse_repeats(
    df: DataFrame,
    seq: EventSequence = TRACKER,
    keep_first: bool = False,
    num_partitions: int | None = None,
    only: str | None = None,
) -> DataFrame:
    """Keep the first row of each run of equal events.

    A row is kept when its predecessor of the same key exists and both names
    are non-null and differ. With ``keep_first`` a key's first row is kept
    too when its name is non-null. With ``only`` just the runs of that event
    collapse; all other rows with a predecessor stay, null names included.
    """
    near = neighbours(in_order(df, seq.order, num_partitions, seq.copies), seq.by, [seq.event], [-1], {-1: "_prev"})
    name = F.col(seq.event)
    prev = F.col("_prev")
    prev_name = prev.getField(seq.event)
    if only is None:
        differs = name.isNotNull() & prev_name.isNotNull() & (name != prev_name)
    else:
        differs = ~(_is(name, only) & _is(prev_name, only))
    keep = differs | (prev.isNull() & name.isNotNull()) if keep_first else prev.isNotNull() & differs
    return near.where(keep).select(*df.columns)


def anchor_context(
    collapsed: DataFrame,
    seq: EventSequence = TRACKER,
    depth: int = 3,
    num_partitions: int | None = None,
    with_time: bool = False,
    ordered: bool = False,
) -> DataFrame:
    """Collapsed rows with the ``depth`` kept rows before and after each one.

    Adds struct columns ``prev1..prevD`` and ``next1..nextD`` holding the
    neighbour's event name, and its time with ``with_time`` (null when the
    key has no such row). ``ordered`` says that the rows come straight from
    :func:`collapse_repeats`, which leaves them sorted, so they are not sorted again.
    """
    stored = collapsed.checkpoint() if ordered else in_order(collapsed, seq.order, num_partitions, seq.copies)
    offsets = [*range(-depth, 0), *range(1, depth + 1)]
    fields = [seq.event, seq.time] if with_time else [seq.event]
    return neighbours(stored, seq.by, fields, offsets)


def _name(col: str, seq: EventSequence) -> Column:
    return F.col(col).getField(seq.event)


def proximity_flags(context: DataFrame, seq: EventSequence = TRACKER, anchor: str = "boot", depth: int = 3) -> DataFrame:
    """Add ``is_k_near`` (the row ``k`` back is the anchor) and their OR ``is_target_near``."""
    flags = [F.when(_is(_name(f"prev{k}", seq), anchor), 1).otherwise(0).alias(f"is_{k}_near") for k in range(1, depth + 1)]
    out = context.select("*", *flags)
    return out.withColumn("is_target_near", F.greatest(*[F.col(f"is_{k}_near") for k in range(1, depth + 1)]))


def label_anchor_window(flagged: DataFrame, seq: EventSequence = TRACKER, anchor: str = "boot") -> DataFrame:
    """Keep anchors and rows within the window after one, labelled ``is_target`` or ``near_target``."""
    is_anchor = _is(F.col(seq.event), anchor)
    return flagged.where(is_anchor | (F.col("is_target_near") == 1)).withColumn(
        "label", F.when(is_anchor, F.lit("is_target")).otherwise(F.lit("near_target"))
    )


def follower_runs(
    context: DataFrame, seq: EventSequence = TRACKER, anchor: str = "boot", depth: int = 3, lengths: Sequence[int] = (2,)
) -> DataFrame:
    """Runs of followers that stand directly one after another, for each of ``lengths``.

    A follower is a row other than the anchor, at most ``depth`` rows after one. Runs overlap and
    need not start right after the anchor. Returns ``start_row_id``, the key, ``length`` and the
    names as ``steps``. ``context`` must reach ``depth`` rows, and no length may be above it.
    """
    if not all(1 <= length <= depth for length in lengths):
        raise ValueError("a run has between 1 and depth steps")

    def run(length: int) -> Column:
        steps = [F.col(seq.event), *[_name(f"next{k}", seq) for k in range(1, length)]]
        # The last step must be near the anchor as well, so the anchor is that much nearer to the first.
        complete = reduce(or_, [_is(_name(f"prev{k}", seq), anchor) for k in range(1, depth - length + 2)])
        for step in steps:
            complete = complete & step.isNotNull() & ~_is(step, anchor)
        return F.when(complete, F.struct(F.lit(length).alias("length"), F.array(*steps).alias("steps")))

    runs = F.filter(F.array(*map(run, lengths)), lambda r: r.isNotNull())
    return context.select(F.col(seq.tiebreak).alias("start_row_id"), *[F.col(c) for c in seq.by], F.inline(runs))


def anchor_paths(
    context: DataFrame, seq: EventSequence = TRACKER, anchor: str = "boot", depth: int = 3, also: Column | None = None
) -> DataFrame:
    """One row per complete path: an anchor followed by ``depth`` non-anchor rows of its key.

    ``path`` is ``[anchor, x_2, y_3, ...]`` with each follower suffixed by its
    layer; ``also`` is an extra condition a path's row must meet.
    """
    nexts = [_name(f"next{k}", seq) for k in range(1, depth + 1)]
    complete = _is(F.col(seq.event), anchor) if also is None else _is(F.col(seq.event), anchor) & also
    for n in nexts:
        complete = complete & n.isNotNull() & ~_is(n, anchor)
    path = F.array(F.col(seq.event), *[F.concat(n, F.lit(f"_{k + 2}")) for k, n in enumerate(nexts)])
    return context.where(complete).select(
        F.col(seq.tiebreak).alias("anchor_row_id"), *[F.col(c) for c in seq.by], path.alias("path")
    )


def session_paths(
    context: DataFrame, seq: EventSequence = TRACKER, anchor: str = "boot", depth: int = 3, gap_minutes: int = 30
) -> DataFrame:
    """Complete anchor paths whose every step follows the one before within ``gap_minutes``.

    ``context`` must come from :func:`anchor_context` with ``with_time``. A
    longer pause ends the session, so a path never joins two visits.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    times = [F.col(seq.time)] + [F.col(f"next{k}").getField(seq.time) for k in range(1, depth + 1)]
    within = F.lit(True)
    for earlier, later in zip(times, times[1:]):
        within = within & F.coalesce(later <= earlier + gap, F.lit(False))
    return anchor_paths(context, seq, anchor, depth, also=within)


def lead_up_paths(context: DataFrame, seq: EventSequence = TRACKER, anchor: str = "pay_success", depth: int = 3) -> DataFrame:
    """One row per complete lead-up: ``depth`` non-anchor rows of a key followed by the anchor.

    ``path`` is ``[x_1, y_2, ..., anchor]``: each earlier step suffixed by its
    layer, the anchor last and bare, so the graph reads towards the anchor.
    """
    prevs = [_name(f"prev{k}", seq) for k in range(depth, 0, -1)]
    complete = _is(F.col(seq.event), anchor)
    for p in prevs:
        complete = complete & p.isNotNull() & ~_is(p, anchor)
    path = F.array(*[F.concat(p, F.lit(f"_{k + 1}")) for k, p in enumerate(prevs)], F.col(seq.event))
    return context.where(complete).select(
        F.col(seq.tiebreak).alias("anchor_row_id"), *[F.col(c) for c in seq.by], path.alias("path")
    )


def flow_links(paths: DataFrame, group_by: tuple[str, ...] = ()) -> DataFrame:
    """Weighted links ``source -> target`` over all paths, optionally per group.

    Identical paths are counted first, so the link explosion works on distinct
    paths and the count is combined map-side before any shuffle.
    """
    grouped = paths.groupBy(*group_by, "path").agg(F.count(F.lit(1)).alias("_paths"))
    pairs = F.arrays_zip(F.slice("path", 1, F.size("path") - 1).alias("source"), F.slice("path", 2, F.size("path")).alias("target"))
    links = grouped.select(*group_by, "_paths", F.inline(pairs))
    return links.groupBy(*group_by, "source", "target").agg(F.sum("_paths").cast("long").alias("value"))


def flow_nodes(paths: DataFrame) -> DataFrame:
    """Distinct node names per layer (1 = anchor)."""
    return (
        paths.select(F.posexplode("path").alias("pos", "name"))
        .select((F.col("pos") + 1).cast("int").alias("layer"), "name")
        .distinct()
    )


def journey_paths(
    events: DataFrame,
    seq: EventSequence = TRACKER,
    anchor: str = "boot",
    depth: int = 3,
    keep_first: bool = False,
    num_partitions: int | None = None,
    only: str | None = None,
) -> DataFrame:
    """Collapse, look ahead and return the complete anchor paths of ``events``."""
    collapsed = collapse_repeats(events, seq, keep_first, num_partitions, only)
    context = anchor_context(collapsed, seq, depth, num_partitions, ordered=True)
    return anchor_paths(context, seq, anchor, depth)
