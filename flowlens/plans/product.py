"""Product analysis jobs: activity KPIs, funnel, retention, churn, experiments, revenue and value.

Each function takes ``(spark, base_dir)`` and reads the app event, purchase,
profile and experiment tables from there. The ``*_SQL`` constants state the
same results in plain SQL (DuckDB dialect); tests compare the two.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators import metrics as M
from flowlens.operators import ordering
from flowlens.operators.sequence import dense_index
from flowlens.plans.common import load, save_table, tracker_events

AS_OF = "2024-06-01"
CHURN_GAP_DAYS = 14
FUNNEL_STEPS = ["boot", "product_view", "add_cart", "checkout", "pay_success"]


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "app_events")


def _unique_timed_events(spark: SparkSession, base_dir: str) -> DataFrame:
    events = _events(spark, base_dir).where(F.col("event_time").isNotNull())
    return M.unique_events(events)


def daily_active_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct active clients and events per day."""
    return M.daily_activity(_unique_timed_events(spark, base_dir), "client_id", "event_time")


def feature_usage_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clients, events and reach per event name."""
    events = M.unique_events(_events(spark, base_dir))
    return M.feature_reach(events, "client_id", "event_name").select("event_name", "clients", "event_count", "reach")


def conversion_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clients passing each ordered step from boot to payment."""
    return M.funnel(_events(spark, base_dir), "client_id", "event_time", "event_name", FUNNEL_STEPS)


def weekly_retention_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each weekly cohort still active in each following week."""
    return M.weekly_retention(_events(spark, base_dir), "client_id", "event_time")


def new_vs_returning_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each day's active clients split into new and returning."""
    return M.new_vs_returning(_events(spark, base_dir), "client_id", "event_time")


def churned_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days since last activity and a churn flag per client."""
    return M.churn(_events(spark, base_dir), "client_id", "event_time", AS_OF, CHURN_GAP_DAYS)


def kpi_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event KPIs from all apps down to app and platform."""
    events = M.unique_events(_events(spark, base_dir))
    return M.kpi_rollup(events, ["app_name", "platform"], "client_id", "duration")


def ab_test_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase conversion per experiment arm with a two-proportion z statistic."""
    return M.two_proportion_test(load(spark, base_dir, "experiment_assignments"), load(spark, base_dir, "purchases"))


def channel_activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clients, active clients and paying clients per acquisition channel."""
    profiles = load(spark, base_dir, "client_profiles").select("client_id", "channel")
    active = _events(spark, base_dir).select("client_id").distinct().withColumn("_active", F.lit(True))
    payers = M.paid_only(load(spark, base_dir, "purchases"), amount=None).select("client_id").distinct()
    payers = payers.withColumn("_payer", F.lit(True))
    joined = profiles.join(active, "client_id", "left").join(payers, "client_id", "left")
    return (
        joined.groupBy("channel")
        .agg(
            F.count(F.lit(1)).alias("clients"),
            F.count_if(F.col("_active").isNotNull()).alias("active_clients"),
            F.count_if(F.col("_payer").isNotNull()).alias("payers"),
        )
        .withColumn("pay_rate", F.col("payers") / F.col("clients"))
    )


def _client_values(spark: SparkSession, base_dir: str) -> DataFrame:
    profiles = load(spark, base_dir, "client_profiles").select("client_id", "channel", "first_seen")
    events = M.unique_events(_events(spark, base_dir)).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct(F.to_date("event_time")).alias("active_days")
    )
    paid = M.paid_only(load(spark, base_dir, "purchases")).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("paid_orders"), F.sum("amount").alias("paid_amount")
    )
    return profiles.join(events, "client_id", "left").join(paid, "client_id", "left").select(
        "client_id",
        "channel",
        "first_seen",
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        F.coalesce("active_days", F.lit(0)).cast("long").alias("active_days"),
        F.coalesce("paid_orders", F.lit(0)).cast("long").alias("paid_orders"),
        F.coalesce("paid_amount", F.lit(0.0)).alias("paid_amount"),
    )


def client_value_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per client, activity and spending together."""
    return _client_values(spark, base_dir)


def client_personas_kmeans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five behavioural personas from activity and spending, by k-means on scaled features.

    Features: log event count, active days, paid orders, log paid amount and
    days since first seen. Each persona is numbered 0-4; the persona centre in
    original units is attached so a reader can name it.
    """
    values = _client_values(spark, base_dir).withColumn(
        "tenure_days", F.datediff(F.to_date(F.lit(AS_OF)), F.to_date("first_seen")).cast("double")
    )
    features = values.select(
        "*",
        F.log1p("events").alias("f_events"),
        F.col("active_days").cast("double").alias("f_days"),
        F.col("paid_orders").cast("double").alias("f_orders"),
        F.log1p("paid_amount").alias("f_amount"),
        F.col("tenure_days").alias("f_tenure"),
    )
    cols = ["f_events", "f_days", "f_orders", "f_amount", "f_tenure"]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(k=5, seed=42, featuresCol="_features", predictionCol="persona", maxIter=30),
        ]
    )
    clustered = pipeline.fit(features).transform(features)
    centres = clustered.groupBy("persona").agg(
        F.count(F.lit(1)).alias("persona_size"),
        F.avg("events").alias("persona_mean_events"),
        F.avg("paid_amount").alias("persona_mean_paid"),
    )
    return clustered.join(F.broadcast(centres), "persona").select(
        "client_id", "channel", "events", "active_days", "paid_orders", "paid_amount", "tenure_days",
        F.col("persona").cast("int").alias("persona"), "persona_size", "persona_mean_events", "persona_mean_paid",
    )


def rfm_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per paying client with quintile scores."""
    return M.rfm(load(spark, base_dir, "purchases"), "client_id", AS_OF).select(
        "client_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score"
    )


def cohort_lifetime_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative revenue per client of each first-seen month cohort by months since joining."""
    return M.cohort_ltv(load(spark, base_dir, "client_profiles"), load(spark, base_dir, "purchases"))


def campaign_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, buyers and refund share per campaign."""
    return M.campaign_summary(load(spark, base_dir, "purchases"))


def daily_revenue_running_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily paid revenue with its running total."""
    return M.daily_revenue(load(spark, base_dir, "purchases"))


def revenue_trend_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linear trend of daily revenue and its forecast for the next seven days."""
    return M.linear_forecast(M.daily_revenue(load(spark, base_dir, "purchases")), 7)


def purchases_sorted(spark: SparkSession, base_dir: str) -> DataFrame:
    """All purchases in a total order by amount, largest first, missing amounts last."""
    purchases = load(spark, base_dir, "purchases").select("purchase_id", "client_id", "amount", "paid_at")
    order = [F.col("amount").desc_nulls_last(), F.col("paid_at").asc(), F.col("purchase_id").asc()]
    return ordering.sort_rows(purchases, order, "pos").select("pos", "purchase_id", "client_id", "amount")


def purchase_sample_fraction(spark: SparkSession, base_dir: str) -> DataFrame:
    """An exact-size random tenth of the purchases, repeatable for the seed."""
    return ordering.sample_fraction(load(spark, base_dir, "purchases"), ["purchase_id"], 0.1, seed=42)


def _tracker_index(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = tracker_events(spark, base_dir).select("row_id", "clid", "derived_tstamp")
    return dense_index(rows, ["derived_tstamp", "row_id"], "row_index").select("row_index", "row_id", "clid", "derived_tstamp")


def event_row_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracker rows numbered densely from 0 by time, then row id."""
    return _tracker_index(spark, base_dir)


def event_row_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracker rows at index positions 1000 to 1999, end inclusive."""
    rows = tracker_events(spark, base_dir).select("row_id", "clid", "derived_tstamp")
    return ordering.slice_rows(rows, ["derived_tstamp", "row_id"], 1000, 1999).select("row_index", *rows.columns)


def event_row_drop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracker rows without index label 0; the others keep their labels."""
    return ordering.drop_rows(_tracker_index(spark, base_dir), "row_index", [0])


def client_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every client's visits, parted by more than 30 minutes without an event."""
    return M.sessions(_events(spark, base_dir), "client_id", "event_time", "event_id", "event_name", "pay_success")


def clean_event_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """One standardised row per usable event, stored as a table; the others are stored apart with the reason.

    Copies of an event are equal, so events are judged before copies go.
    """
    events = load(spark, base_dir, "app_events")
    name = F.lower(F.trim("event_name"))
    reason = F.when(F.col("event_time").isNull(), "no time").when(F.coalesce(name, F.lit("")) == "", "no name")
    judged = events.withColumn("reason", reason)
    save_table(judged.where("reason IS NOT NULL").dropDuplicates(["event_id"]), "event_quarantine")
    duration = F.when(~F.isnan("duration") & (F.col("duration") >= 0), F.col("duration"))
    usable = judged.where("reason IS NULL").drop("reason").withColumns({"event_name": name, "duration": duration})
    return save_table(usable.dropDuplicates(["event_id"]), "clean_events")


_PAID = "lower(trim(status)) = 'paid'"
_UNIQUE_TIMED = """events AS (
    SELECT * FROM app_events WHERE event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_id) = 1
)"""

DAILY_ACTIVE_CLIENTS_SQL = f"""
WITH {_UNIQUE_TIMED}
SELECT CAST(event_time AS DATE) AS day, count(DISTINCT client_id) AS active_clients, count(*) AS event_count
FROM events GROUP BY 1"""

FEATURE_USAGE_REACH_SQL = """
WITH events AS (SELECT * FROM app_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_id) = 1)
SELECT event_name, count(DISTINCT client_id) AS clients, count(*) AS event_count,
       count(DISTINCT client_id) / (SELECT count(DISTINCT client_id) FROM events) AS reach
FROM events WHERE event_name IS NOT NULL GROUP BY event_name"""

CONVERSION_FUNNEL_SQL = f"""
WITH {_UNIQUE_TIMED},
s1 AS (SELECT client_id, min(event_time) AS t FROM events WHERE event_name = 'boot' GROUP BY 1),
s2 AS (SELECT e.client_id, min(e.event_time) AS t FROM events e JOIN s1 USING (client_id)
       WHERE e.event_name = 'product_view' AND e.event_time >= s1.t GROUP BY 1),
s3 AS (SELECT e.client_id, min(e.event_time) AS t FROM events e JOIN s2 USING (client_id)
       WHERE e.event_name = 'add_cart' AND e.event_time >= s2.t GROUP BY 1),
s4 AS (SELECT e.client_id, min(e.event_time) AS t FROM events e JOIN s3 USING (client_id)
       WHERE e.event_name = 'checkout' AND e.event_time >= s3.t GROUP BY 1),
s5 AS (SELECT e.client_id, min(e.event_time) AS t FROM events e JOIN s4 USING (client_id)
       WHERE e.event_name = 'pay_success' AND e.event_time >= s4.t GROUP BY 1),
c AS (
    SELECT 1 AS step, 'boot' AS event_name, (SELECT count(*) FROM s1) AS clients
    UNION ALL SELECT 2, 'product_view', (SELECT count(*) FROM s2)
    UNION ALL SELECT 3, 'add_cart', (SELECT count(*) FROM s3)
    UNION ALL SELECT 4, 'checkout', (SELECT count(*) FROM s4)
    UNION ALL SELECT 5, 'pay_success', (SELECT count(*) FROM s5)
)
SELECT CAST(step AS INTEGER) AS step, event_name, clients,
       CASE WHEN (SELECT clients FROM c WHERE step = 1) = 0 THEN NULL
            ELSE clients / (SELECT clients FROM c WHERE step = 1) END AS share_of_first
FROM c"""

WEEKLY_RETENTION_COHORTS_SQL = """
WITH timed AS (SELECT client_id, event_time FROM app_events WHERE event_time IS NOT NULL),
cohort AS (SELECT client_id, CAST(date_trunc('week', min(event_time)) AS DATE) AS cohort_week FROM timed GROUP BY 1),
active AS (SELECT DISTINCT client_id, CAST(date_trunc('week', event_time) AS DATE) AS week FROM timed),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohort GROUP BY 1)
SELECT c.cohort_week, CAST((a.week - c.cohort_week) / 7 AS INTEGER) AS week_offset,
       count(*) AS active_clients, s.cohort_size, count(*) / s.cohort_size AS retention
FROM active a JOIN cohort c USING (client_id) JOIN sizes s USING (cohort_week)
GROUP BY c.cohort_week, a.week, s.cohort_size"""

NEW_VS_RETURNING_DAILY_SQL = """
WITH timed AS (SELECT client_id, event_time FROM app_events WHERE event_time IS NOT NULL),
first AS (SELECT client_id, CAST(min(event_time) AS DATE) AS first_day FROM timed GROUP BY 1),
active AS (SELECT DISTINCT client_id, CAST(event_time AS DATE) AS day FROM timed)
SELECT day, count(*) FILTER (WHERE day = first_day) AS new_clients,
       count(*) FILTER (WHERE day <> first_day) AS returning_clients
FROM active JOIN first USING (client_id) GROUP BY day"""

CHURNED_CLIENTS_SQL = f"""
SELECT client_id, max(event_time) AS last_active,
       CAST(DATE '{AS_OF}' - CAST(max(event_time) AS DATE) AS INTEGER) AS days_inactive,
       DATE '{AS_OF}' - CAST(max(event_time) AS DATE) >= {CHURN_GAP_DAYS} AS churned
FROM app_events WHERE event_time IS NOT NULL GROUP BY client_id"""

KPI_ROLLUP_SQL = """
WITH events AS (SELECT * FROM app_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_id) = 1)
SELECT CAST(2 - grouping(app_name) - grouping(platform) AS INTEGER) AS level, app_name, platform,
       count(*) AS event_count, count(DISTINCT client_id) AS clients,
       coalesce(sum(CASE WHEN isnan(duration) THEN NULL ELSE duration END), 0) AS total_duration
FROM events GROUP BY ROLLUP (app_name, platform)"""

AB_TEST_CONVERSION_SQL = f"""
WITH members AS (
    SELECT experiment, client_id, min(arm) AS arm, min(assigned_at) AS start
    FROM experiment_assignments GROUP BY experiment, client_id
    HAVING count(DISTINCT arm) = 1
),
paid AS (SELECT client_id, max(paid_at) AS last_paid FROM purchases WHERE {_PAID} GROUP BY 1),
arms AS (
    SELECT experiment, arm, count(*) AS clients,
           count(*) FILTER (WHERE p.last_paid >= m.start) AS converters
    FROM members m LEFT JOIN paid p USING (client_id) GROUP BY experiment, arm
),
pooled AS (
    SELECT experiment,
           sum(clients) FILTER (WHERE arm = 'treatment') AS nt, sum(clients) FILTER (WHERE arm = 'control') AS nc,
           sum(converters) FILTER (WHERE arm = 'treatment') AS xt, sum(converters) FILTER (WHERE arm = 'control') AS xc
    FROM arms GROUP BY experiment
),
z AS (
    SELECT experiment, (xt + xc) / (nt + nc) AS p, xt / nt AS rt, xc / nc AS rc, nt, nc FROM pooled
)
SELECT a.experiment, a.arm, a.clients, a.converters, a.converters / a.clients AS rate,
       CASE WHEN z.p * (1 - z.p) * (1.0 / z.nt + 1.0 / z.nc) > 0
            THEN (z.rt - z.rc) / sqrt(z.p * (1 - z.p) * (1.0 / z.nt + 1.0 / z.nc)) END AS z_score
FROM arms a JOIN z USING (experiment)"""

CHANNEL_ACTIVITY_SUMMARY_SQL = f"""
WITH active AS (SELECT DISTINCT client_id FROM app_events),
payers AS (SELECT DISTINCT client_id FROM purchases WHERE {_PAID})
SELECT p.channel, count(*) AS clients, count(a.client_id) AS active_clients, count(y.client_id) AS payers,
       count(y.client_id) / count(*) AS pay_rate
FROM client_profiles p LEFT JOIN active a USING (client_id) LEFT JOIN payers y USING (client_id)
GROUP BY p.channel"""

CLIENT_VALUE_SUMMARY_SQL = f"""
WITH events AS (SELECT * FROM app_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_id) = 1),
e AS (SELECT client_id, count(*) AS events, count(DISTINCT CAST(event_time AS DATE)) AS active_days
      FROM events GROUP BY 1),
b AS (SELECT client_id, count(*) AS paid_orders, sum(amount) AS paid_amount FROM purchases
      WHERE {_PAID} AND amount IS NOT NULL GROUP BY 1)
SELECT p.client_id, p.channel, p.first_seen, coalesce(e.events, 0) AS events,
       coalesce(e.active_days, 0) AS active_days, coalesce(b.paid_orders, 0) AS paid_orders,
       coalesce(b.paid_amount, 0) AS paid_amount
FROM client_profiles p LEFT JOIN e USING (client_id) LEFT JOIN b USING (client_id)"""

_RFM_BASE = f"""base AS (
    SELECT client_id, CAST(DATE '{AS_OF}' - CAST(max(paid_at) AS DATE) AS INTEGER) AS recency_days,
           count(*) AS frequency, CAST(sum(CAST(amount AS DECIMAL(28, 6))) AS DOUBLE) AS monetary
    FROM purchases WHERE {_PAID} AND amount IS NOT NULL GROUP BY client_id
)"""

RFM_SCORES_SQL = f"""
WITH {_RFM_BASE}
SELECT client_id, recency_days, frequency, monetary,
       CAST(6 - ntile(5) OVER (ORDER BY recency_days, client_id) AS INTEGER) AS r_score,
       CAST(6 - ntile(5) OVER (ORDER BY frequency DESC, client_id) AS INTEGER) AS f_score,
       CAST(6 - ntile(5) OVER (ORDER BY monetary DESC, client_id) AS INTEGER) AS m_score
FROM base"""

COHORT_LIFETIME_VALUE_SQL = f"""
WITH cohorts AS (
    SELECT client_id, strftime(first_seen, '%Y-%m') AS cohort_month,
           year(first_seen) * 12 + month(first_seen) AS m0 FROM client_profiles
),
sizes AS (SELECT cohort_month, count(*) AS cohort_clients FROM cohorts GROUP BY 1),
rev AS (
    SELECT c.cohort_month, CAST(year(p.paid_at) * 12 + month(p.paid_at) - c.m0 AS INTEGER) AS month_offset,
           sum(p.amount) AS revenue
    FROM purchases p JOIN cohorts c USING (client_id)
    WHERE {_PAID.replace("status", "p.status")} AND p.amount IS NOT NULL
      AND year(p.paid_at) * 12 + month(p.paid_at) - c.m0 >= 0
    GROUP BY 1, 2
),
grid AS (
    SELECT cohort_month, CAST(unnest(range(0, max(month_offset) + 1)) AS INTEGER) AS month_offset
    FROM rev GROUP BY cohort_month
)
SELECT g.cohort_month, g.month_offset, s.cohort_clients, coalesce(r.revenue, 0) AS revenue,
       sum(coalesce(r.revenue, 0)) OVER (PARTITION BY g.cohort_month ORDER BY g.month_offset) AS cumulative_revenue,
       sum(coalesce(r.revenue, 0)) OVER (PARTITION BY g.cohort_month ORDER BY g.month_offset) / s.cohort_clients AS ltv
FROM grid g LEFT JOIN rev r USING (cohort_month, month_offset) JOIN sizes s USING (cohort_month)"""

CAMPAIGN_REVENUE_SQL = """
WITH p AS (SELECT *, lower(trim(status)) AS s FROM purchases)
SELECT campaign, count(*) FILTER (WHERE s = 'paid') AS paid_count,
       coalesce(sum(amount) FILTER (WHERE s = 'paid'), 0) AS revenue,
       count(DISTINCT client_id) FILTER (WHERE s = 'paid') AS buyers,
       count(*) FILTER (WHERE s = 'refunded') AS refunded_count,
       CASE WHEN count(*) FILTER (WHERE s IN ('paid', 'refunded')) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE s = 'refunded') / count(*) FILTER (WHERE s IN ('paid', 'refunded')) END
           AS refund_share
FROM p GROUP BY campaign"""

_DAILY = f"""days AS (
    SELECT CAST(unnest(range(min(CAST(paid_at AS DATE)), max(CAST(paid_at AS DATE)) + INTERVAL 1 DAY, INTERVAL 1 DAY))
           AS DATE) AS day
    FROM purchases
),
sums AS (
    SELECT CAST(paid_at AS DATE) AS day, sum(amount) AS revenue, count(*) AS order_count
    FROM purchases WHERE {_PAID} AND amount IS NOT NULL GROUP BY 1
),
daily AS (
    SELECT d.day, coalesce(s.revenue, 0) AS revenue, coalesce(s.order_count, 0) AS order_count
    FROM days d LEFT JOIN sums s USING (day)
)"""

DAILY_REVENUE_RUNNING_TOTAL_SQL = f"""
WITH {_DAILY}
SELECT day, revenue, order_count, sum(revenue) OVER (ORDER BY day) AS running_revenue FROM daily"""

REVENUE_TREND_FORECAST_SQL = f"""
WITH {_DAILY},
xy AS (SELECT day - (SELECT min(day) FROM daily) AS x, revenue FROM daily),
fit AS (SELECT regr_slope(revenue, x) AS slope, regr_intercept(revenue, x) AS intercept, max(x) AS last FROM xy)
SELECT CAST((SELECT min(day) FROM daily) + CAST(x AS INTEGER) AS DATE) AS day, CAST(x AS INTEGER) AS x,
       intercept + slope * x AS forecast, slope, intercept
FROM (SELECT unnest(range(last + 1, last + 8)) AS x, slope, intercept FROM fit)"""

PURCHASES_SORTED_SQL = """
SELECT row_number() OVER (ORDER BY amount DESC NULLS LAST, paid_at, purchase_id) - 1 AS pos,
       purchase_id, client_id, amount
FROM purchases"""

_TRACKER_INDEX = """indexed AS (
    SELECT row_number() OVER (ORDER BY derived_tstamp, row_id) - 1 AS row_index,
           row_id, decode(clid) AS clid, derived_tstamp
    FROM tracker_export
)"""

EVENT_ROW_INDEX_SQL = f"WITH {_TRACKER_INDEX} SELECT * FROM indexed"

EVENT_ROW_SLICE_SQL = f"WITH {_TRACKER_INDEX} SELECT * FROM indexed WHERE row_index BETWEEN 1000 AND 1999"

EVENT_ROW_DROP_SQL = f"WITH {_TRACKER_INDEX} SELECT * FROM indexed WHERE row_index <> 0"

CLIENT_SESSIONS_SQL = """
WITH once AS (SELECT DISTINCT ON (event_id) * FROM app_events WHERE event_time IS NOT NULL),
marked AS (
    SELECT *, event_time > lag(event_time) OVER w + INTERVAL 30 MINUTE AS later FROM once
    WINDOW w AS (PARTITION BY client_id ORDER BY event_time, event_id)
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (later) OVER (PARTITION BY client_id ORDER BY event_time, event_id) AS visit_no FROM marked
)
SELECT client_id, visit_no, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS events,
    list(event_name ORDER BY event_time, event_id)[1] AS entry_event,
    list(event_name ORDER BY event_time, event_id)[-1] AS exit_event,
    coalesce(bool_or(event_name = 'pay_success'), false) AS paid
FROM numbered GROUP BY client_id, visit_no"""

CLEAN_EVENT_TABLE_SQL = """
SELECT DISTINCT ON (event_id) * REPLACE (
    lower(trim(event_name)) AS event_name, CASE WHEN NOT isnan(duration) AND duration >= 0 THEN duration END AS duration)
FROM app_events WHERE event_time IS NOT NULL AND trim(event_name) <> ''"""
