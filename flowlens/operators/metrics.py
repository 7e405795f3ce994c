"""Product metrics: activity, funnels, cohorts, churn, experiments and value scores.

Every per-client quantity is an aggregate combined map-side, so a client that
produces a large share of all events contributes one partial row per task.
Joins are between per-client tables (one row per client), except the funnel
steps, whose large side is the step's events; adaptive execution splits a
skewed client there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.columns import normalized_status, truncate_ntz, week_start
from flowlens.operators.sequence import dense_index
from flowlens.operators.spread import tasks_for


def unique_events(events: DataFrame, key: str = "event_id") -> DataFrame:
    """One row per event id; repeated deliveries are exact copies, so any copy is kept."""
    return events.dropDuplicates([key])


def paid_only(purchases: DataFrame, status: str = "status", amount: str | None = "amount") -> DataFrame:
    """Purchases whose status reads ``paid`` after trimming and case folding (and with an amount)."""
    cond = normalized_status(status) == F.lit("paid")
    if amount is not None:
        cond = cond & F.col(amount).isNotNull()
    return purchases.where(cond)


FUNNEL_SALTS = 8


def daily_activity(events: DataFrame, client: str, ts: str) -> DataFrame:
    """Per calendar day: distinct active clients and number of events."""
    return (
        events.where(F.col(ts).isNotNull())
        .groupBy(F.to_date(ts).alias("day"))
        .agg(F.count_distinct(client).alias("active_clients"), F.count(F.lit(1)).alias("event_count"))
    )


def feature_reach(events: DataFrame, client: str, feature: str) -> DataFrame:
    """Per feature: distinct clients, events and reach over all distinct clients."""
    everyone = events.agg(F.count_distinct(client)).scalar()
    return (
        events.where(F.col(feature).isNotNull())
        .groupBy(feature)
        .agg(F.count_distinct(client).alias("clients"), F.count(F.lit(1)).alias("event_count"))
        .withColumn("reach", F.col("clients") / everyone)
    )


def funnel(events: DataFrame, client: str, ts: str, event: str, steps: Sequence[str]) -> DataFrame:
    """Clients reaching each ordered step; step k counts from the time step k-1 was reached.

    A client reaches step 1 at its earliest step-1 event and step k at its
    earliest step-k event at or after it reached step k-1. Repeated deliveries
    change nothing. A step's events are spread over ``FUNNEL_SALTS`` parts per
    client, so one client with very many events is not one task. Each step's table
    (one row per client) is checkpointed to the shared work folder, so step k
    reads the events once and the stored step k-1, not the whole chain again.
    """
    timed = events.where(F.col(ts).isNotNull() & F.col(event).isin(list(steps))).select(client, ts, event)
    reached = (
        timed.where(F.col(event) == steps[0]).groupBy(client).agg(F.min(ts).alias("_at"))
    ).checkpoint()
    counts = [reached.agg(F.count(F.lit(1)).alias("clients")).select(F.lit(1).alias("step"), "clients")]
    for k, name in enumerate(steps[1:], start=2):
        step_events = timed.where(F.col(event) == name).withColumn("_salt", F.pmod(F.xxhash64(ts), F.lit(FUNNEL_SALTS)).cast("int"))
        before = reached.select(client, F.col("_at").alias("_prev"), F.explode(F.sequence(F.lit(0), F.lit(FUNNEL_SALTS - 1))).alias("_salt"))
        reached = (
            step_events.join(before, [client, "_salt"])
            .where(F.col(ts) >= F.col("_prev"))
            .groupBy(client, "_salt")
            .agg(F.min(ts).alias("_at"))
            .groupBy(client)
            .agg(F.min("_at").alias("_at"))
        ).checkpoint()
        counts.append(reached.agg(F.count(F.lit(1)).alias("clients")).select(F.lit(k).alias("step"), "clients"))
    table = counts[0]
    for other in counts[1:]:
        table = table.unionByName(other)
    names = F.element_at(F.array(*[F.lit(s) for s in steps]), F.col("step"))
    first = table.where(F.col("step") == 1).select("clients").scalar()
    return table.select(
        F.col("step").cast("int").alias("step"),
        names.alias("event_name"),
        F.col("clients").cast("long").alias("clients"),
        F.try_divide(F.col("clients"), first).cast("double").alias("share_of_first"),
    )


def first_activity(events: DataFrame, client: str, ts: str) -> DataFrame:
    """Per client, the earliest non-null timestamp as ``first_ts``."""
    return events.where(F.col(ts).isNotNull()).groupBy(client).agg(F.min(ts).alias("first_ts"))


def sessions(events: DataFrame, client: str, ts: str, key: str, event: str, goal: str, gap_minutes: int = 30) -> DataFrame:
    """Visits of each client: a visit ends when the next event comes more than ``gap_minutes`` later.

    Events are ordered by ``ts`` and ``key``; repeated deliveries of a key are exact copies and count
    once, and events without a time are left out. Hours are split into visits on their own, and the
    parts are then joined across hours, so no task needs more than an hour of one client's events and
    a busy client costs a few rows per hour after that. The number of tasks follows that of the events.
    """
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    tasks = tasks_for(events)
    hour = Window.partitionBy(client, "_hour").orderBy(ts, key)
    timed = events.where(F.col(ts).isNotNull()).select(client, ts, key, event, truncate_ntz(ts, "hour").alias("_hour"))
    dealt = timed.repartition(tasks, client, "_hour")
    once = dealt.withColumn("_before", F.lag(key).over(hour)).where(~F.col("_before").eqNullSafe(F.col(key)))
    starts = F.when(F.col(ts) > F.lag(ts).over(hour) + gap, 1).otherwise(0)
    place = F.struct(ts, key)
    parts = (
        once.withColumn("_start", starts)
        .withColumn("_part", F.sum("_start").over(hour))
        .groupBy(client, "_hour", "_part")
        .agg(
            F.min(ts).alias("start_time"), F.max(ts).alias("end_time"), F.count(F.lit(1)).alias("events"),
            F.min_by(event, place).alias("entry_event"), F.max_by(event, place).alias("exit_event"),
            F.max(F.coalesce(F.col(event) == goal, F.lit(False))).alias("paid"),
        )
        .repartition(tasks, client)
    )
    in_order = Window.partitionBy(client).orderBy("start_time")
    new_visit = F.when(F.col("start_time") <= F.lag("end_time").over(in_order) + gap, 0).otherwise(1)
    return (
        parts.withColumn("_start", new_visit)
        .withColumn("visit_no", F.sum("_start").over(in_order))
        .groupBy(client, "visit_no")
        .agg(
            F.min_by("entry_event", "start_time").alias("entry_event"), F.max_by("exit_event", "start_time").alias("exit_event"),
            F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
            F.sum("events").alias("events"), F.max("paid").alias("paid"),
        )
        .select(client, "visit_no", "start_time", "end_time", "events", "entry_event", "exit_event", "paid")
    )


def weekly_retention(events: DataFrame, client: str, ts: str) -> DataFrame:
    """Share of each weekly cohort active in each following week (weeks start on Monday)."""
    timed = events.where(F.col(ts).isNotNull())
    cohorts = first_activity(timed, client, ts).select(client, week_start("first_ts").alias("cohort_week"))
    active = timed.select(client, week_start(ts).alias("week")).distinct()
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = (
        active.join(cohorts, client)
        .select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"), client)
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("active_clients"))
    )
    return offsets.join(sizes, "cohort_week").select(
        "cohort_week",
        "week_offset",
        "active_clients",
        "cohort_size",
        (F.col("active_clients") / F.col("cohort_size")).alias("retention"),
    )


def new_vs_returning(events: DataFrame, client: str, ts: str) -> DataFrame:
    """Each day's active clients split into first-time and returning ones."""
    timed = events.where(F.col(ts).isNotNull())
    first = first_activity(timed, client, ts).select(client, F.to_date("first_ts").alias("first_day"))
    active = timed.select(client, F.to_date(ts).alias("day")).distinct()
    is_new = F.col("day") == F.col("first_day")
    return (
        active.join(first, client)
        .groupBy("day")
        .agg(F.count_if(is_new).alias("new_clients"), F.count_if(~is_new).alias("returning_clients"))
    )


def churn(events: DataFrame, client: str, ts: str, as_of: str, gap_days: int) -> DataFrame:
    """Per client: last activity, whole days inactive up to ``as_of`` and a churn flag."""
    last = events.where(F.col(ts).isNotNull()).groupBy(client).agg(F.max(ts).alias("last_active"))
    days = F.datediff(F.to_date(F.lit(as_of)), F.to_date("last_active")).cast("int")
    return last.select(client, "last_active", days.alias("days_inactive"), (days >= gap_days).alias("churned"))


def kpi_rollup(events: DataFrame, levels: Sequence[str], client: str, value: str) -> DataFrame:
    """Event KPIs for every prefix of ``levels`` down to the grand total.

    ``level`` is the number of grouping columns kept; grouped-away columns are
    null, and a null key at the deepest level stays its own group.
    """
    v = F.when(~F.isnan(value), F.col(value))
    gid = F.grouping_id(*levels)
    level = F.lit(len(levels))
    for i in range(len(levels)):
        level = level - F.when(gid.bitwiseAND(1 << i) > 0, 1).otherwise(0)
    return events.rollup(*levels).agg(
        level.cast("int").alias("level"),
        F.count(F.lit(1)).alias("event_count"),
        F.count_distinct(client).alias("clients"),
        F.coalesce(F.sum(v), F.lit(0.0)).alias("total_duration"),
    ).select("level", *levels, "event_count", "clients", "total_duration")


def two_proportion_test(
    assignments: DataFrame,
    purchases: DataFrame,
    client: str = "client_id",
    control: str = "control",
    treatment: str = "treatment",
) -> DataFrame:
    """Conversion per experiment arm with a pooled two-proportion z statistic.

    A client counts in an arm when all its non-null arm values in that
    experiment agree; it converts with a paid purchase at or after its first
    assignment. Purchases are reduced to each client's latest paid time first,
    so the join is one row per client on both sides.
    """
    members = (
        assignments.groupBy("experiment", client)
        .agg(F.array_distinct(F.collect_set("arm")).alias("_arms"), F.min("assigned_at").alias("_start"))
        .where(F.size("_arms") == 1)
        .select("experiment", client, F.col("_arms")[0].alias("arm"), "_start")
    )
    last_paid = paid_only(purchases, amount=None).groupBy(client).agg(F.max("paid_at").alias("_last_paid"))
    arms = (
        members.join(last_paid, client, "left")
        .groupBy("experiment", "arm")
        .agg(
            F.count(F.lit(1)).alias("clients"),
            F.count_if(F.col("_last_paid") >= F.col("_start")).alias("converters"),
        )
        .withColumn("rate", F.col("converters") / F.col("clients"))
    )

    def side(name: str, col: str) -> Column:
        return F.sum(F.when(F.col("arm") == name, F.col(col)))

    pooled = arms.groupBy("experiment").agg(
        side(treatment, "clients").alias("_nt"),
        side(control, "clients").alias("_nc"),
        side(treatment, "converters").alias("_xt"),
        side(control, "converters").alias("_xc"),
    )
    p = (F.col("_xt") + F.col("_xc")) / (F.col("_nt") + F.col("_nc"))
    se = F.sqrt(p * (F.lit(1) - p) * (F.lit(1.0) / F.col("_nt") + F.lit(1.0) / F.col("_nc")))
    z = F.when(se > 0, (F.col("_xt") / F.col("_nt") - F.col("_xc") / F.col("_nc")) / se)
    return arms.join(pooled.select("experiment", z.alias("z_score")), "experiment").select(
        "experiment", "arm", "clients", "converters", "rate", "z_score"
    )


def ntile_scores(df: DataFrame, order: Sequence[Column], groups: int, out: str, n: int | None = None) -> DataFrame:
    """Cut rows in ``order`` into ``groups`` near-equal groups, larger groups first.

    The first group scores ``groups`` and the last 1. Positions come from the
    distributed index, so no task sorts all rows; ``n`` is the row count when
    the caller knows it.
    """
    idx = f"_{out}_idx"
    n = F.lit(df.count() if n is None else n)
    ranked = dense_index(df, list(order), idx)
    q = F.floor(n / groups)
    r = n - q * groups
    big = r * (q + 1)
    g = F.when(F.col(idx) < big, F.floor(F.col(idx) / (q + 1))).otherwise(r + F.floor((F.col(idx) - big) / q))
    return ranked.withColumn(out, (F.lit(groups) - g).cast("int")).drop(idx)


def rfm(purchases: DataFrame, client: str, as_of: str) -> DataFrame:
    """Recency, frequency and monetary value per paying client with quintile scores.

    Money is summed as decimals, so that equal totals tie whatever order they were paid in.
    """
    paid = paid_only(purchases)
    base = paid.groupBy(client).agg(
        F.datediff(F.to_date(F.lit(as_of)), F.to_date(F.max("paid_at"))).cast("int").alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(F.col("amount").cast("decimal(28,6)")).cast("double").alias("monetary"),
    )
    # One row per client; each score step is stored so the next one starts from it.
    base = base.checkpoint()
    n = base.count()
    c = F.col(client).asc()
    scored = ntile_scores(base, [F.col("recency_days").asc(), c], 5, "r_score", n).checkpoint()
    scored = ntile_scores(scored, [F.col("frequency").desc(), c], 5, "f_score", n).checkpoint()
    return ntile_scores(scored, [F.col("monetary").desc(), c], 5, "m_score", n)


def month_number(ts: Column) -> Column:
    """Months since year 0 of a timestamp, for month differences."""
    return F.year(ts) * 12 + F.month(ts)


def cohort_ltv(profiles: DataFrame, purchases: DataFrame, client: str = "client_id") -> DataFrame:
    """Cumulative revenue per client of each first-seen month cohort by months since joining.

    Paid revenue is summed per client and month before it meets the profiles,
    so the join sees at most one row per client and month.
    """
    cohorts = profiles.select(client, F.date_format("first_seen", "yyyy-MM").alias("cohort_month"),
                              month_number(F.col("first_seen")).alias("_m0"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_clients"))
    monthly = (
        paid_only(purchases)
        .groupBy(client, month_number(F.col("paid_at")).alias("_m"))
        .agg(F.sum("amount").alias("_rev"))
    )
    by_offset = (
        monthly.join(cohorts, client)
        .select("cohort_month", (F.col("_m") - F.col("_m0")).cast("int").alias("month_offset"), "_rev")
        .where(F.col("month_offset") >= 0)
        .groupBy("cohort_month", "month_offset")
        .agg(F.sum("_rev").alias("revenue"))
    )
    grid = by_offset.groupBy("cohort_month").agg(F.max("month_offset").alias("_max")).select(
        "cohort_month", F.explode(F.sequence(F.lit(0), F.col("_max"))).alias("month_offset")
    )
    w = Window.partitionBy("cohort_month").orderBy("month_offset").rowsBetween(Window.unboundedPreceding, 0)
    full = grid.join(by_offset, ["cohort_month", "month_offset"], "left").join(sizes, "cohort_month")
    return full.select(
        "cohort_month",
        F.col("month_offset").cast("int").alias("month_offset"),
        "cohort_clients",
        F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"),
    ).withColumn("cumulative_revenue", F.sum("revenue").over(w)).withColumn(
        "ltv", F.col("cumulative_revenue") / F.col("cohort_clients")
    )


def campaign_summary(purchases: DataFrame, client: str = "client_id") -> DataFrame:
    """Paid orders, revenue, buyers and refund share per campaign (null is one campaign)."""
    status = normalized_status("status")
    paid = status == "paid"
    refunded = status == "refunded"
    out = purchases.groupBy("campaign").agg(
        F.count_if(paid).alias("paid_count"),
        F.coalesce(F.sum(F.when(paid, F.col("amount"))), F.lit(0.0)).alias("revenue"),
        F.count_distinct(F.when(paid, F.col(client))).alias("buyers"),
        F.count_if(refunded).alias("refunded_count"),
    )
    return out.withColumn(
        "refund_share", F.try_divide(F.col("refunded_count"), F.col("paid_count") + F.col("refunded_count")).cast("double")
    )


def daily_revenue(purchases: DataFrame) -> DataFrame:
    """Paid revenue and orders for every day from the first to the last purchase day, with a running total.

    The calendar spans the purchases' own days, so the running-total window
    runs over one row per day, not over purchases.
    """
    span = purchases.agg(F.min(F.to_date("paid_at")).alias("lo"), F.max(F.to_date("paid_at")).alias("hi")).first()
    first, last = F.lit(span["lo"]).cast("date"), F.lit(span["hi"]).cast("date")
    spark = purchases.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(first, last)).alias("day"))
    sums = paid_only(purchases).groupBy(F.to_date("paid_at").alias("day")).agg(
        F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("order_count")
    )
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        days.join(sums, "day", "left")
        .select(
            "day",
            F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"),
            F.coalesce(F.col("order_count"), F.lit(0)).cast("long").alias("order_count"),
        )
        .withColumn("running_revenue", F.sum("revenue").over(w))
    )


def linear_forecast(daily: DataFrame, horizon: int = 7) -> DataFrame:
    """Least-squares line through daily revenue and its forecast for the next ``horizon`` days."""
    # The daily table has one row per day, so the whole fit is one small aggregate.
    first = F.min("day").over(Window.partitionBy())
    fit = (
        daily.select("day", "revenue", first.alias("_first"))
        .select("_first", F.datediff("day", "_first").alias("x"), "revenue")
        .groupBy("_first")
        .agg(
            F.regr_slope("revenue", "x").alias("slope"),
            F.regr_intercept("revenue", "x").alias("intercept"),
            F.max("x").alias("_last"),
        )
    )
    ahead = fit.select(
        "_first", "slope", "intercept", F.explode(F.sequence(F.col("_last") + 1, F.col("_last") + horizon)).alias("x")
    )
    return ahead.select(
        F.date_add(F.col("_first"), F.col("x")).alias("day"),
        F.col("x").cast("int").alias("x"),
        (F.col("intercept") + F.col("slope") * F.col("x")).alias("forecast"),
        "slope",
        "intercept",
    )
