"""Outcomes over time and between groups: time to first purchase, adjusted experiments, seasonal forecasts, churn."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.operators.metrics import paid_only
from flowlens.operators.spread import tasks_for

BACKTEST_WEEKS = 4
CHURN_LESSONS = 3  # earlier periods that the churn model learns from
CHURN_HISTORY = 6  # periods before a date in which it looks at a client's habits
Z_95 = 1.96


def first_purchase_curve(profiles: DataFrame, purchases: DataFrame, group: str, first_day: str, last_day: str) -> DataFrame:
    """Share of new clients who have bought by each day since they joined (Kaplan-Meier), per ``group``.

    New clients are those first seen between the two days, both included. Who hasn't bought by the last
    day counts as long as they were watched, so late joiners don't lower the share. One row per group
    (null being one) and day with a first purchase.
    """
    end = F.date_add(F.to_date(F.lit(last_day)), 1)
    new = profiles.where((F.col("first_seen") >= F.to_date(F.lit(first_day))) & (F.col("first_seen") < end)).select("client_id", group, "first_seen")
    paid = paid_only(purchases, amount=None).where(F.col("paid_at") < end).select("client_id", "paid_at")
    bought = new.join(paid, "client_id").where("paid_at >= first_seen").groupBy("client_id").agg(F.min("paid_at").alias("bought"))
    until = F.to_date(F.coalesce(F.col("bought"), F.lit(last_day).cast("timestamp_ntz")))
    days = new.join(bought, "client_id", "left").select(group, F.datediff(until, F.to_date("first_seen")).alias("day"), F.col("bought").isNotNull().alias("bought"))
    ended = days.groupBy(group, "day").agg(F.count(F.lit(1)).alias("_ended"), F.count_if("bought").alias("buyers"))
    # One row per group and day from here on.
    by_day = Window.partitionBy(group).orderBy("day")
    at_risk = F.sum("_ended").over(Window.partitionBy(group).orderBy(F.desc("day")))
    left = ended.withColumn("at_risk", at_risk).withColumn("_stay", 1 - F.col("buyers") / F.col("at_risk"))
    return left.withColumn("bought_share", 1 - F.product("_stay").over(by_day)).where("buyers > 0").select(group, "day", "at_risk", "buyers", "bought_share")


def earlier_events(members: DataFrame, events: DataFrame) -> DataFrame:
    """Per experiment and client, ``x``, the number of distinct events before the client's ``_start``.

    Copies of an event are dropped first, in as many tasks as the events need. The members of a task are
    then looked up in memory, one row per client and experiment, so events are never sorted.
    """
    dealt = events.select("client_id", "event_id", "event_time").repartition(tasks_for(events), "client_id", "event_id")
    once = dealt.groupBy("client_id", "event_id").agg(F.min("event_time").alias("_at")).select("client_id", "_at")
    before = once.join(members.hint("shuffle_hash"), "client_id").where("_at < _start")
    return before.groupBy("experiment", "client_id").agg(F.count(F.lit(1)).alias("x"))


def adjusted_test(assignments: DataFrame, purchases: DataFrame, events: DataFrame) -> DataFrame:
    """Conversion per experiment arm, adjusted for each client's number of events before the experiment (CUPED).

    Clients, arms and conversion are those of :func:`flowlens.operators.metrics.two_proportion_test`.
    What earlier activity explains of a client's result is taken off, which keeps the mean of the whole
    experiment and never raises its variance.
    """
    members = (
        assignments.groupBy("experiment", "client_id")
        .agg(F.min("arm").alias("arm"), F.max("arm").alias("_other"), F.min("assigned_at").alias("_start"))
        .where("arm = _other")
        .drop("_other")
        .checkpoint()
    )
    last_paid = paid_only(purchases, amount=None).groupBy("client_id").agg(F.max("paid_at").alias("_last_paid"))
    active = earlier_events(members, events)
    y = F.coalesce(F.col("_last_paid") >= F.col("_start"), F.lit(False)).cast("double")
    results = members.join(last_paid, "client_id", "left").join(active, ["experiment", "client_id"], "left")
    results = results.select("experiment", "arm", y.alias("y"), F.coalesce(F.col("x"), F.lit(0)).cast("double").alias("x")).checkpoint()

    theta = F.coalesce(F.covar_pop("x", "y") / F.nullif(F.var_pop("x"), F.lit(0.0)), F.lit(0.0))
    whole = results.groupBy("experiment").agg(theta.alias("_theta"), F.avg("x").alias("_mean_x"))
    arms = results.groupBy("experiment", "arm").agg(
        F.count(F.lit(1)).alias("clients"), F.avg("y").alias("rate"), F.var_samp("y").alias("variance"),
        F.avg("x").alias("_x"), F.var_samp("x").alias("_var_x"), F.covar_samp("x", "y").alias("_cov"),
    )
    adjusted = F.col("variance") + F.col("_theta") ** 2 * F.col("_var_x") - 2 * F.col("_theta") * F.col("_cov")
    arms = arms.join(whole, "experiment").withColumns({
        "adjusted_rate": F.col("rate") - F.col("_theta") * (F.col("_x") - F.col("_mean_x")),
        "adjusted_variance": F.when(F.col("variance").isNotNull(), F.greatest(adjusted, F.lit(0.0))),
    })
    both = Window.partitionBy("experiment")

    def of(arm: str, value: str):
        return F.max(F.when(F.col("arm") == arm, F.col(value))).over(both)

    arms = arms.withColumn("_error", F.col("adjusted_variance") / F.col("clients"))
    error = F.sqrt(of("treatment", "_error") + of("control", "_error"))
    z = (of("treatment", "adjusted_rate") - of("control", "adjusted_rate")) / F.nullif(error, F.lit(0.0))
    return arms.select("experiment", "arm", "clients", "rate", "adjusted_rate", "variance", "adjusted_variance", z.alias("z_score"))


def _fitted(days: np.ndarray, revenue: np.ndarray, ahead: np.ndarray, weekdays: bool) -> np.ndarray:
    """Least-squares forecast by a line over day numbers, with or without an effect for each weekday."""

    def design(x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(x)), x, *((x % 7 == k) for k in range(1, 7 * weekdays))]).astype(float)

    return design(ahead) @ np.linalg.lstsq(design(days), revenue, rcond=None)[0]


def seasonal_forecast(purchases: DataFrame, group: str, horizon: int = 28) -> DataFrame:
    """Daily revenue of each ``group`` for the next ``horizon`` days: a trend and an effect for each weekday.

    Every group spans the days from the first to the last purchase of the table. The last
    ``BACKTEST_WEEKS`` weeks are each forecast from the days before; ``lower`` and ``upper`` follow from
    the root mean square of these errors, ``backtest_error``. ``line_error`` is the same for a straight
    line. A table of fewer than 14 days before the weeks held back gives no rows.
    """
    span = purchases.agg(F.min(F.to_date("paid_at")).alias("first"), F.max(F.to_date("paid_at")).alias("last")).first()
    schema = f"{group} string, day date, forecast double, lower double, upper double, backtest_error double, line_error double"
    count = (span["last"] - span["first"]).days + 1 if span["first"] else 0
    if count < 7 * BACKTEST_WEEKS + 14:
        return purchases.sparkSession.createDataFrame([], schema)
    start = span["first"]
    daily = paid_only(purchases).groupBy(group, F.datediff(F.to_date("paid_at"), F.lit(start)).alias("at")).agg(F.sum("amount").alias("revenue"))

    def forecast(earned: pd.DataFrame) -> pd.DataFrame:
        days, revenue = np.arange(count), np.zeros(count)
        revenue[earned["at"]] = earned["revenue"]
        errors = []
        for weekdays in (True, False):
            held_back = [np.arange(count - 7 * k, count - 7 * (k - 1)) for k in range(1, BACKTEST_WEEKS + 1)]
            missed = [revenue[week] - _fitted(days[: week[0]], revenue[: week[0]], week, weekdays) for week in held_back]
            errors.append(float(np.sqrt(np.mean(np.square(missed)))))
        expected = _fitted(days, revenue, np.arange(count, count + horizon), True)
        return pd.DataFrame({
            group: earned[group].iloc[0],
            "day": [start + dt.timedelta(days=count + k) for k in range(horizon)],
            "forecast": expected,
            "lower": expected - Z_95 * errors[0],
            "upper": expected + Z_95 * errors[0],
            "backtest_error": errors[0],
            "line_error": errors[1],
        })

    return daily.groupBy(group).applyInPandas(forecast, schema)


def churn_risk(events: DataFrame, client: str, time: str, date: str, days: int = 14) -> DataFrame:
    """The chance that each client active in the ``days`` before ``date`` has no event in the ``days`` from it on.

    A logistic regression learns from the same question asked at up to ``CHURN_LESSONS`` earlier dates,
    each ``days`` before the next. It sees on which days a client was active in the ``CHURN_HISTORY``
    periods before a date. Later events only decide ``churned``. Repeated events and events without a
    time change nothing. Where nobody left or nobody stayed at the earlier dates, ``risk`` is the
    smoothed share of those who left.
    """
    at = F.lit(date).cast("timestamp_ntz")
    before = events.where((F.col(time) < at) & (F.col(time) >= at - F.make_dt_interval(F.lit(days * (CHURN_LESSONS + CHURN_HISTORY)))))
    # One row per client and day from here on, with the number of hours in which the client was active.
    hour = F.call_function("shiftleft", F.lit(1), F.hour(time))
    active = before.groupBy(client, F.datediff(at, F.to_date(time)).alias("_day")).agg(F.bit_count(F.bit_or(hour)).alias("_hours")).checkpoint()
    reach = active.agg(F.max("_day")).first()[0] or 0
    asked = active.select(client, "_day", "_hours", F.explode(F.sequence(F.lit(0), F.lit(CHURN_LESSONS))).alias("_lesson"))
    # Days before each date; the day of the date itself is 0 and later ones are negative.
    asked = asked.withColumn("_ago", F.col("_day") - days * F.col("_lesson")).where(F.col("_ago").between(1 - days, days * CHURN_HISTORY))

    def count(last: int) -> Column:
        return F.count_if(F.col("_ago").between(1, last))

    watched = F.least(F.lit(reach) - days * F.col("_lesson"), F.lit(days * CHURN_HISTORY))
    habits = asked.groupBy(client, "_lesson").agg(
        F.log(F.min(F.when(F.col("_ago") > 0, F.col("_ago")))).alias("_last"),
        F.log1p(count(days // 2)).alias("_half"),
        F.log1p(count(days)).alias("_period"),
        F.log1p(F.sum(F.when(F.col("_ago").between(1, days), F.col("_hours")))).alias("_busy"),
        F.log(count(days * CHURN_HISTORY) / F.any_value(watched)).alias("_usual"),
        (F.count_if(F.col("_ago") <= 0) == 0).cast("double").alias("_left"),
    ).where("_period > 0").checkpoint()

    now = habits.where("_lesson = 0")
    # An earlier date teaches something only if the events reach back over a whole period before it.
    lessons = habits.where((F.col("_lesson") > 0) & ((F.col("_lesson") + 1) * days <= reach))
    known = lessons.agg(F.count(F.lit(1)).alias("clients"), F.coalesce(F.sum("_left"), F.lit(0.0)).alias("left")).first()
    if 0 < known.left < known.clients:
        features = VectorAssembler(inputCols=["_last", "_half", "_period", "_busy", "_usual"], outputCol="_features")
        solver = LogisticRegression(featuresCol="_features", labelCol="_left", probabilityCol="_chance", regParam=1e-3)
        scored = solver.fit(features.transform(lessons)).transform(features.transform(now))
        scored = scored.select(client, vector_to_array("_chance")[1].alias("risk"))
    else:
        scored = now.select(client, F.lit((known.left + 1) / (known.clients + 2)).alias("risk"))
    stayed = events.where((F.col(time) >= at) & (F.col(time) < at + F.make_dt_interval(F.lit(days)))).select(client).distinct()
    return scored.join(stayed.withColumn("_stayed", F.lit(True)), client, "left").select(client, "risk", F.col("_stayed").isNull().alias("churned"))
