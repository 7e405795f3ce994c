"""What happens within visits: every event's place in its visit, payment chances, recurring patterns."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.operators.spread import tasks_for

LOCAL_EVENTS = 1_000_000  # the rests of visits after a pattern are searched in one task up to this many events


def visit_events(
    events: DataFrame, client: str, ts: str, key: str, event: str, goal: str, keep: Sequence[str] = (), gap_minutes: int = 30
) -> DataFrame:
    """Every event with its place in its visit; visits are those of :func:`flowlens.operators.metrics.sessions`.

    Adds ``visit_no``; ``former``, the event before it in the visit, null for the first; ``last``, whether
    the visit ends with it; and ``reached``, whether the visit had a ``goal`` event before. Repeated
    deliveries of a key count once; events without a client or time are left out. Events are put in order by
    client and slots of time as long as the gap, so that all events of a slot belong to one visit. The slots of
    a client are then linked, so no task holds a busy client's history. The number of tasks follows that of the
    events.
    """
    tasks = tasks_for(events)
    slot = F.window(ts, f"{gap_minutes} minutes")["start"].alias("_slot")
    timed = events.where(F.col(ts).isNotNull()).select(client, ts, key, event, *keep, slot)
    # The join below takes no nulls. As they go here, its two sides read the same shuffled events.
    dealt = timed.where(F.col(client).isNotNull() & F.col("_slot").isNotNull()).repartition(tasks, client, "_slot")
    within = Window.partitionBy(client, "_slot").orderBy(ts, key)
    is_goal = F.coalesce(F.col(event) == goal, F.lit(False)).cast("int")
    once = dealt.withColumn("_same", F.lag(key).over(within)).where(~F.col("_same").eqNullSafe(F.col(key))).drop("_same")
    placed = once.select(
        "*",
        F.lag(event).over(within).alias("_former"),
        (F.row_number().over(within) == 1).alias("_first"),
        F.lead(F.lit(True), 1, False).over(within).alias("_more"),
        F.coalesce(F.sum(is_goal).over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_goals"),
    )
    # Copies of an event change none of these figures.
    slots = dealt.groupBy(client, "_slot").agg(
        F.min(ts).alias("_start"), F.max(ts).alias("_end"), F.max_by(event, F.struct(ts, key)).alias("_exit"), F.max(is_goal).alias("_reached")
    ).repartition(tasks, client)
    in_order = Window.partitionBy(client).orderBy("_slot")
    goes_on = F.coalesce(F.col("_start") <= F.lag("_end").over(in_order) + F.expr(f"INTERVAL {gap_minutes} MINUTES"), F.lit(False))
    linked = slots.withColumn("_goes_on", goes_on).withColumn("visit_no", F.sum((~F.col("_goes_on")).cast("int")).over(in_order))
    visit = Window.partitionBy(client, "visit_no").orderBy("_slot")
    linked = linked.select(
        client, "_slot", "visit_no",
        F.lag("_exit").over(visit).alias("_before"),
        F.lead(F.lit(True), 1, False).over(visit).alias("_continued"),
        F.coalesce(F.sum("_reached").over(visit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_reached"),
    )
    return placed.join(linked.repartition(tasks, client, "_slot"), [client, "_slot"]).select(
        client, "visit_no", ts, key, event, *keep,
        F.when(F.col("_first"), F.col("_before")).otherwise(F.col("_former")).alias("former"),
        (~F.col("_more") & ~F.col("_continued")).alias("last"),
        (F.col("_goals") + F.col("_reached") > 0).alias("reached"),
    )


def goal_effects(steps: DataFrame, event: str, goal: str) -> DataFrame:
    """How likely each event leads to ``goal``, and what share of all goals would go without it.

    ``steps`` are the rows of :func:`visit_events`. Up to its goal a visit is taken as a Markov chain that
    ends at the goal or without it. The counts of neighbouring events are one row per pair of event names,
    small whatever the number of visits, and the chain is solved on them. Per event: ``steps``,
    ``goal_chance``, and ``removal_effect``, which is null if no visit reaches the goal.
    """
    before = steps.where(~F.col("reached"))
    pairs = before.groupBy("former", event).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("last") & (F.col(event) != goal)).alias("ends")).collect()
    names = sorted({r[event] for r in pairs} - {goal})
    at = {name: i for i, name in enumerate([*names, goal])}
    size = len(names)
    moves, paid, ends, starts = np.zeros((size, size)), np.zeros(size), np.zeros(size), np.zeros(size + 1)
    for row in pairs:
        if row[event] != goal:
            ends[at[row[event]]] += row["ends"]
        if row["former"] is None:
            starts[at[row[event]]] += row["n"]
        elif row[event] == goal:
            paid[at[row["former"]]] += row["n"]
        else:
            moves[at[row["former"]], at[row[event]]] += row["n"]
    total = moves.sum(axis=1) + paid + ends
    arrivals = moves.sum(axis=0) + starts[:-1]
    result = "event_name string, steps long, goal_chance double, removal_effect double"
    if not size:
        return steps.sparkSession.createDataFrame([], result)
    visits = np.linalg.inv(np.eye(size) - moves / total[:, None])  # expected visits to each event from each event
    chance = np.clip(visits @ (paid / total), 0.0, 1.0)
    start = starts / starts.sum()
    overall = float(start[:-1] @ chance + start[-1])
    passed = (start[:-1] @ visits) / np.diag(visits)  # the chance of ever getting to each event
    rows = [(name, int(arrivals[i]), float(chance[i]), float(passed[i] * chance[i] / overall) if overall else None) for i, name in enumerate(names)]
    return steps.sparkSession.createDataFrame(rows, result)


def visit_patterns(steps: DataFrame, client: str, order: Sequence[str], event: str, least_share: float) -> DataFrame:
    """Ordered patterns of two or more events, others between them allowed, found in ``least_share`` of all visits.

    Repeats of an event directly after one another count once. Sequences are mined by PrefixSpan, which
    extends each frequent pattern only within the rests of the visits that contain it. One task takes all
    rests of a pattern only if they hold at most ``LOCAL_EVENTS`` events; longer ones are counted where they lie.
    """
    changed = steps.where(~F.col(event).eqNullSafe(F.col("former")))
    names = F.transform(F.array_sort(F.collect_list(F.struct(*order, event))), lambda e: F.array(e[event]))
    sequences = changed.groupBy(client, "visit_no").agg(names.alias("sequence")).select("sequence").checkpoint()
    total = sequences.count()
    if not total:
        return steps.sparkSession.createDataFrame([], "pattern string, length int, visits long, share double")
    # The search keeps patterns found in ceil(minSupport * total) visits; half a visit less guards against rounding up.
    least = max(0.0, (np.ceil(round(least_share * total, 6)) - 0.5) / total)
    search = PrefixSpan(minSupport=float(least), maxPatternLength=2**31 - 1, maxLocalProjDBSize=LOCAL_EVENTS, sequenceCol="sequence")
    found = search.findFrequentSequentialPatterns(sequences)
    return found.where(F.size("sequence") > 1).select(
        F.array_join(F.flatten("sequence"), " > ").alias("pattern"), F.size("sequence").alias("length"), F.col("freq").alias("visits"), (F.col("freq") / total).alias("share")
    )
