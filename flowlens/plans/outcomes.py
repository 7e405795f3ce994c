"""Outcome jobs: time to first purchase, adjusted experiments, seasonal revenue forecasts and churn risk.

Each function takes ``(spark, base_dir)``. The ``*_SQL`` constants state the same results in plain SQL
(DuckDB dialect); tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.operators import outcomes as O
from flowlens.plans.common import load

FIRST_DAY, LAST_DAY = "2024-03-01", "2024-05-31"  # the days whose purchases are on record
CHURN_DATE = "2024-05-18"  # the last day whose next two weeks are on record


def first_purchase_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per acquisition channel, the share of new clients who have bought by each day since they joined."""
    return O.first_purchase_curve(load(spark, base_dir, "client_profiles"), load(spark, base_dir, "purchases"), "channel", FIRST_DAY, LAST_DAY)


def ab_test_adjusted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversion per experiment arm, adjusted for each client's activity before the experiment."""
    return O.adjusted_test(*[load(spark, base_dir, t) for t in ("experiment_assignments", "purchases", "app_events")])


def campaign_revenue_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each campaign's daily revenue for the next four weeks, with error bands measured on past weeks."""
    return O.seasonal_forecast(load(spark, base_dir, "purchases"), "campaign")


def client_churn_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chance that each active client goes quiet in the next two weeks, beside whether it did."""
    return O.churn_risk(load(spark, base_dir, "app_events"), "client_id", "event_time", CHURN_DATE)


FIRST_PURCHASE_CURVE_SQL = f"""
WITH new AS (SELECT * FROM client_profiles WHERE CAST(first_seen AS DATE) BETWEEN '{FIRST_DAY}' AND '{LAST_DAY}'),
watched AS (
    SELECT n.client_id, any_value(n.channel) AS channel, count(p.client_id) > 0 AS bought,
        date_diff('day', CAST(any_value(n.first_seen) AS DATE), CAST(coalesce(min(p.paid_at), TIMESTAMP '{LAST_DAY}') AS DATE)) AS day
    FROM new n LEFT JOIN purchases p ON p.client_id = n.client_id AND lower(trim(p.status)) = 'paid'
        AND p.paid_at >= n.first_seen AND CAST(p.paid_at AS DATE) <= '{LAST_DAY}'
    GROUP BY n.client_id
),
days AS (SELECT DISTINCT channel, day FROM watched WHERE bought),
counted AS (
    SELECT d.channel, d.day, count(*) AS at_risk, count(*) FILTER (w.bought AND w.day = d.day) AS buyers
    FROM days d JOIN watched w ON w.channel IS NOT DISTINCT FROM d.channel AND w.day >= d.day GROUP BY ALL
)
SELECT c.channel, c.day, c.at_risk, c.buyers, 1 - product(1 - b.buyers / b.at_risk) AS bought_share
FROM counted c JOIN counted b ON b.channel IS NOT DISTINCT FROM c.channel AND b.day <= c.day GROUP BY ALL"""

AB_TEST_ADJUSTED_SQL = """
WITH members AS (
    SELECT experiment, client_id, min(arm) AS arm, min(assigned_at) AS start
    FROM experiment_assignments GROUP BY ALL HAVING count(DISTINCT arm) = 1
),
results AS (
    SELECT experiment, arm, (SELECT count(DISTINCT event_id) FROM app_events e WHERE e.client_id = m.client_id AND e.event_time < m.start)::DOUBLE AS x,
        EXISTS (SELECT 1 FROM purchases p WHERE p.client_id = m.client_id AND lower(trim(status)) = 'paid' AND paid_at >= m.start)::INT::DOUBLE AS y
    FROM members m
),
theta AS (SELECT experiment, coalesce(covar_pop(x, y) / nullif(var_pop(x), 0), 0) AS theta, avg(x) AS mean_x FROM results GROUP BY 1),
arms AS (
    SELECT experiment, arm, count(*) AS clients, avg(y) AS rate, avg(y - theta * (x - mean_x)) AS adjusted_rate,
        var_samp(y) AS variance, var_samp(y - theta * (x - mean_x)) AS adjusted_variance
    FROM results JOIN theta USING (experiment) GROUP BY ALL
)
SELECT a.*, (t.adjusted_rate - c.adjusted_rate) / nullif(sqrt(t.adjusted_variance / t.clients + c.adjusted_variance / c.clients), 0) AS z_score
FROM arms a LEFT JOIN arms t ON t.experiment = a.experiment AND t.arm = 'treatment'
    LEFT JOIN arms c ON c.experiment = a.experiment AND c.arm = 'control'"""
