"""Visits, payment chances, purchase curves, adjusted experiments and forecasts on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from flowlens.operators import spread, visits
from flowlens.operators.outcomes import adjusted_test, churn_risk, earlier_events, first_purchase_curve, seasonal_forecast
from flowlens.operators.visits import goal_effects, visit_events, visit_patterns
from flowlens.plans.outcomes import client_churn_risk

PURCHASE = "purchase_id long, client_id string, paid_at timestamp_ntz, amount double, status string, campaign string"


def _steps(spark, visits: dict[str, list[list[str]]], minutes: int = 20):
    """Each client's visits, an hour apart, with an event every ``minutes``; every third delivery comes twice."""
    rows, key = [], 0
    for client, lists in visits.items():
        at = dt.datetime(2024, 3, 1, 22, 50)
        for names in lists:
            for name in names:
                key += 1
                rows += [(client, at, key, name)] * (1 + (key % 3 == 0))
                at += dt.timedelta(minutes=minutes)
            at += dt.timedelta(hours=1)
    df = spark.createDataFrame(rows, "client string, at timestamp_ntz, key long, event string").repartition(3)
    return visit_events(df, "client", "at", "key", "event", "pay")


VISITS = {"x": [["a", "pay", "b", "pay", "a"], ["a", "b", "pay"]], "y": [["b"], ["a"]]}


def test_events_know_their_place_in_a_visit(spark):
    got = _steps(spark, VISITS).orderBy("key").select("client", "visit_no", "event", "former", "last", "reached").collect()
    expected = []
    for client, visits in VISITS.items():
        for n, names in enumerate(visits, 1):
            for i, name in enumerate(names):
                expected.append((client, n, name, names[i - 1] if i else None, i == len(names) - 1, "pay" in names[:i]))
    assert [tuple(r) for r in got] == expected


def test_visits_of_odd_events_take_one_shuffle_of_the_events(spark):
    # Made-up events at times that meet the gap of 30 minutes exactly or miss it by a microsecond.
    rng, start, gap = random.Random(5), dt.datetime(1969, 12, 31, 20), dt.timedelta(minutes=30)
    steps = [dt.timedelta(0), dt.timedelta(minutes=7), gap, gap + dt.timedelta(microseconds=1), dt.timedelta(hours=3)]
    expected, rows, key = [], [], 0
    for client in ("x", "y", "z"):
        at, no, names = start, 1, []
        for i in range(60):
            step, name = rng.choice(steps) if i else steps[0], rng.choice(["a", "b", "pay", None])
            at, key = at + step, key + 1
            if step > gap:
                expected[-1][-2], no, names = True, no + 1, []
            expected.append([client, no, key, name, names[-1] if names else None, i == 59, "pay" in names])
            names.append(name)
            rows += [(client, at, key, name)] * rng.choice([1, 1, 3])
    rows += [(None, start, 900, "a"), ("x", None, 901, "a")]
    df = spark.createDataFrame(rows, "client string, at timestamp_ntz, key long, event string").repartition(3)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        got = visit_events(df, "client", "at", "key", "event", "pay").drop("at")
        assert sorted(map(list, got.collect()), key=lambda r: r[2]) == expected
        plan = got._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # The events once; then one row for each client and slot, to the client and back.
    assert len(re.findall(r"\+- Exchange hashpartitioning", plan)) == 3


def test_payment_chances_of_a_chain_of_three_events(spark):
    got = {r.event_name: tuple(r)[1:] for r in goal_effects(_steps(spark, VISITS), "event", "pay").collect()}
    # From b every other way pays; from a a third pays, a third ends and a third goes to b. Half of all visits pay.
    assert got == {"a": (3, pytest.approx(1 / 2), pytest.approx(3 / 4)), "b": (2, pytest.approx(1 / 2), pytest.approx(1 / 2))}


def test_payment_chances_without_payments(spark):
    got = goal_effects(_steps(spark, {"x": [["a", "b"]]}), "event", "pay").collect()
    assert sorted(map(tuple, got)) == [("a", 1, 0.0, None), ("b", 1, 0.0, None)]
    assert goal_effects(_steps(spark, VISITS).limit(0), "event", "pay").count() == 0


def test_patterns_match_brute_force(spark):
    rng = random.Random(4)
    visits = {f"c{i}": [rng.choices("aabcd", k=rng.randint(1, 9)) for _ in range(3)] for i in range(20)}
    got = visit_patterns(_steps(spark, visits, 5), "client", ["at", "key"], "event", 0.25).collect()
    flat = [[n for i, n in enumerate(v) if not i or v[i - 1] != n] for lists in visits.values() for v in lists]

    def within(pattern, names) -> bool:
        rest = iter(names)
        return all(name in rest for name in pattern)

    level, expected = [(n,) for n in "abcd"], {}
    while level:
        counts = {p + (n,): sum(within(p + (n,), v) for v in flat) for p in level for n in "abcd"}
        level = [p for p, n in counts.items() if n >= 0.25 * len(flat)]
        expected |= {" > ".join(p): (len(p), counts[p], pytest.approx(counts[p] / len(flat))) for p in level}
    assert {r.pattern: tuple(r)[1:] for r in got} == expected and len(expected) > 12


def test_long_visits_are_searched_where_they_lie(spark, monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 10)
    steps = _steps(spark, {f"c{i}": [list("abcab")] for i in range(12)}, 5)
    assert steps.rdd.getNumPartitions() == 8  # 60 events, 20 of them delivered twice
    together = visit_patterns(steps, "client", ["at", "key"], "event", 0.5).collect()
    monkeypatch.setattr(visits, "LOCAL_EVENTS", 1)
    apart = visit_patterns(steps, "client", ["at", "key"], "event", 0.5).collect()
    assert sorted(apart) == sorted(together) and ("a > b > c > a > b", 5, 12, 1.0) in [tuple(r) for r in apart]


def test_purchase_curve_counts_clients_who_have_not_bought(spark):
    day = dt.datetime(2024, 3, 1, 12)
    joined = {"a": 0, "b": 0, "c": 0, "d": 8, "e": 0, "old": -9}
    profiles = spark.createDataFrame([(c, "web", day + dt.timedelta(days=d)) for c, d in joined.items()], "client_id string, channel string, first_seen timestamp_ntz")
    bought = [("a", 1), ("a", 3), ("b", 4), ("c", -1), ("c", 5), ("e", 20), ("old", 2)]
    purchases = spark.createDataFrame([(i, c, day + dt.timedelta(days=d), None, " PAID", None) for i, (c, d) in enumerate(bought)], PURCHASE)
    got = first_purchase_curve(profiles, purchases, "channel", "2024-03-01", "2024-03-11").orderBy("day").collect()
    # d is watched for two days only, e buys too late to be on record.
    assert [tuple(r)[1:4] for r in got] == [(1, 5, 1), (4, 3, 1), (5, 2, 1)]
    assert [r.bought_share for r in got] == pytest.approx([1 - 4 / 5, 1 - 4 / 5 * 2 / 3, 1 - 4 / 5 * 2 / 3 / 2])


def test_adjusting_keeps_the_effect_and_lowers_the_variance(spark):
    rng, start = random.Random(6), dt.datetime(2024, 4, 1)
    members, purchases, events = [], [], []
    for i in range(400):
        active, treated = i % 2, rng.random() < 0.5
        members.append((f"c{i}", "x", "treatment" if treated else "control", start))
        if rng.random() < 0.1 + 0.6 * active + 0.2 * treated:
            purchases.append((i, f"c{i}", start + dt.timedelta(days=1), 1.0, "paid", None))
        events += [(1000 * i + k, f"c{i}", start - dt.timedelta(hours=k + 1)) for k in range(10 * active + rng.randint(0, 2))]
    frames = [
        spark.createDataFrame(members, "client_id string, experiment string, arm string, assigned_at timestamp_ntz"),
        spark.createDataFrame(purchases, PURCHASE),
        spark.createDataFrame(events + events[:50], "event_id long, client_id string, event_time timestamp_ntz"),
    ]
    got = {r.arm: r for r in adjusted_test(*frames).collect()}
    treated, control = got["treatment"], got["control"]
    assert 0.1 < treated.adjusted_rate - control.adjusted_rate < 0.3
    assert treated.adjusted_variance < 0.8 * treated.variance and treated.z_score == control.z_score > 3


def test_earlier_events_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 10)
    members = spark.sql("SELECT 'x' experiment, 'c' || id client_id, timestamp_ntz'2024-04-02 00:00:00' _start FROM range(3)")
    events = spark.sql("SELECT id % 60 event_id, 'c' || id % 3 client_id, timestamp_ntz'2024-04-01 00:00:00' + make_dt_interval(0, id % 60) event_time FROM range(90)")
    got = earlier_events(members, events)  # every other event has a copy, and 24 of 60 happen on the first day
    assert {(r.client_id, r.x) for r in got.collect()} == {("c0", 8), ("c1", 8), ("c2", 8)}
    assert re.search(r"hashpartitioning\(client_id#\d+, event_id#\d+L, 9\)", got._jdf.queryExecution().executedPlan().toString())


def test_forecast_beats_a_line_on_seasonal_revenue(spark):
    rng, start = random.Random(8), dt.datetime(2024, 1, 1)
    days = [(i, "c", start + dt.timedelta(days=i), 100 + i + 80 * (i % 7 == 5) + rng.random(), "paid", None) for i in range(70)]
    days += [(100, "c", start, 3.0, "refunded", "never paid")]
    got = seasonal_forecast(spark.createDataFrame(days, PURCHASE), "campaign").orderBy("day").collect()
    assert len(got) == 28 and got[0].campaign is None and got[0].day == dt.date(2024, 3, 11)
    assert got[0].backtest_error < 1 < 20 < got[0].line_error
    for i, r in enumerate(got, 70):
        truth = 100.5 + i + 80 * (i % 7 == 5)
        assert r.forecast == pytest.approx(truth, abs=1) and r.lower < r.forecast < r.upper
    few = spark.createDataFrame(days[:41], PURCHASE)
    assert seasonal_forecast(few, "campaign").count() == 0 == seasonal_forecast(few.where(F.lit(False)), "campaign").count()


def _daily_events(spark, last_days: dict[str, int], every: dict[str, int], extra=()):
    """Made-up clients, each active at 9:05 ``every`` so many days until its last day, counted from 1 January."""
    start = dt.datetime(2024, 1, 1, 9, 5)
    rows = [(c, start + dt.timedelta(days=d)) for c, last in last_days.items() for d in range(0, last + 1, every[c])]
    return spark.createDataFrame(rows + list(extra), "client string, at timestamp_ntz")


def test_clients_who_come_rarely_are_at_risk(spark):
    rng = random.Random(3)
    every = {f"c{i}": 1 if i % 2 else 9 for i in range(80)}
    # Frequent clients stay to the end; most of the others leave at some time.
    last_days = {c: 100 if step == 1 else rng.randint(30, 100) for c, step in every.items()}
    events = _daily_events(spark, last_days, every)
    got = {r.client: r for r in churn_risk(events, "client", "at", "2024-03-20").collect()}
    day = 79  # 20 March
    active = {c for c in every if any(day - 14 <= d < day for d in range(0, last_days[c] + 1, every[c]))}
    assert set(got) == active
    for c in active:
        assert got[c].churned == (not any(day <= d < day + 14 for d in range(0, last_days[c] + 1, every[c])))
    often, seldom = ([got[c].risk for c in active if every[c] == step] for step in (1, 9))
    assert 0 <= max(often) < min(seldom) <= 1

    later = events.where("at < '2024-03-20'")
    again = {r.client: r for r in churn_risk(later.union(later), "client", "at", "2024-03-20").collect()}
    assert all(again[c].churned and again[c].risk == pytest.approx(got[c].risk) for c in active)


def test_churn_risk_without_earlier_periods(spark):
    none = _daily_events(spark, {}, {})
    assert churn_risk(none, "client", "at", "2024-03-20").collect() == []
    two = _daily_events(spark, {}, {}, [("a", dt.datetime(2024, 3, 19, 23, 59)), ("b", dt.datetime(2024, 3, 6)), ("a", dt.datetime(2024, 3, 20)), ("c", dt.datetime(2024, 3, 5, 23)), ("d", None)])
    assert sorted(map(tuple, churn_risk(two, "client", "at", "2024-03-20").collect())) == [("a", 0.5, False), ("b", 0.5, True)]


def test_churn_risk_tells_who_leaves(spark, sf_dir):
    rows = [(r.risk, r.churned) for r in client_churn_risk(spark, sf_dir).collect()]
    left, stayed = ([risk for risk, churned in rows if churned is side] for side in (True, False))
    right = sum((a > b) + (a == b) / 2 for a in left for b in stayed) / (len(left) * len(stayed))
    assert right >= 0.75
