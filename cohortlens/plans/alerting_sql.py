"""DuckDB reference queries for the alerting jobs. Alert states are evaluated at every tick."""

from cohortlens.plans.monitoring_sql import (
    COUNTED_REQUESTS,
    LATEST_TS,
    READINGS,
    floor_to_window,
)

_BREACH_CONDITION = "if(comparator = 'lt', reading < threshold, reading > threshold)"

THRESHOLD_BREACHES = f"""
WITH alerts AS (
    SELECT *, {LATEST_TS} AS evaluated_at
    FROM alert_rules, (SELECT DISTINCT instance FROM metric_samples) WHERE NOT is_paused),
newest AS (
    SELECT series, instance, arg_max(value, ts) AS reading, max(ts) AS reading_ts
    FROM ({READINGS}) GROUP BY ALL)
SELECT rule_id, a.instance, a.series, threshold, severity, evaluated_at, reading, reading_ts,
       CASE WHEN reading IS NULL THEN 'no_data' WHEN {_BREACH_CONDITION} THEN 'breach' ELSE 'ok' END
           AS verdict
FROM alerts a LEFT JOIN newest n ON a.series = n.series AND a.instance = n.instance
                                AND reading_ts > evaluated_at - to_seconds(lookback_seconds)
"""

_TICK_STATES = f"""
WITH ticks AS (
    SELECT instance, unnest(generate_series(first_tick, {LATEST_TS}, INTERVAL 5 SECOND)) AS tick
    FROM (SELECT instance, {floor_to_window("make_timestamp(epoch_us(min(ts)) + 4999999)", 5)} AS first_tick
          FROM metric_samples GROUP BY instance)),
seen AS (
    SELECT t.*, if(r.ts > tick - to_seconds(lookback_seconds), r.value, NULL) AS reading
    FROM (SELECT * FROM ticks, alert_rules WHERE NOT is_paused) t
    ASOF LEFT JOIN ({READINGS}) r
        ON t.series = r.series AND t.instance = r.instance AND t.tick >= r.ts),
tested AS (SELECT *, coalesce({_BREACH_CONDITION}, no_data_state = 'Alerting') AS breach FROM seen),
runs AS (
    SELECT *,
           count(*) FILTER (NOT breach) OVER (PARTITION BY rule_id, instance ORDER BY tick)
               AS run
    FROM tested),
held AS (
    SELECT *, min(tick) OVER (PARTITION BY rule_id, instance, run, breach) AS breach_since
    FROM runs),
states AS (
    SELECT *, CASE WHEN breach AND tick >= breach_since + to_seconds(hold_seconds) THEN 'Alerting'
                   WHEN breach THEN 'Pending'
                   WHEN reading IS NULL THEN 'NoData' ELSE 'Normal' END AS state
    FROM held)
SELECT *, lag(state) OVER by_tick AS previous_state, lead(state) OVER by_tick AS state_after
FROM states WINDOW by_tick AS (PARTITION BY rule_id, instance ORDER BY tick)
"""

ALERT_STATE_CHANGES = f"""
SELECT rule_id, instance, tick, state, previous_state, reading, severity
FROM ({_TICK_STATES}) WHERE state IS DISTINCT FROM previous_state
"""

ALERT_EPISODES = f"""
SELECT rule_id, instance, min(tick) AS fired_at, severity, breach_since,
       max(tick + INTERVAL 5 SECOND) FILTER (state_after <> 'Alerting') AS resolved_at,
       max(state_after) FILTER (state_after <> 'Alerting') AS next_state,
       count(*) AS alerting_ticks, count(*) - count(reading) AS no_data_ticks,
       if(comparator = 'lt', min(reading), max(reading)) AS worst_reading
FROM ({_TICK_STATES}) WHERE state = 'Alerting'
GROUP BY rule_id, instance, severity, comparator, breach_since
"""

REQUESTS_DURING_ALERTS = f"""
SELECT rule_id, e.instance, fired_at, resolved_at, count(request_id) AS requests,
       count(*) FILTER (status = 'error') AS errors, avg(latency) AS mean_latency_seconds,
       max(latency) AS max_latency_seconds
FROM ({ALERT_EPISODES}) e
LEFT JOIN ({COUNTED_REQUESTS}) r
    ON r.instance = e.instance AND ts >= fired_at AND ts < coalesce(resolved_at, 'infinity')
GROUP BY ALL
"""
